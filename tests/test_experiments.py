"""Tests for learning curves, permutation importance and the run log against saved models and predictions."""

import json

import numpy as np
import pandas as pd
import pytest

from ledgersieve.models.diagnostics import is_plateau
from ledgersieve.queries.tables import load


def test_plateau_requires_ten_rounds_without_improvement_above_tolerance():
    assert not is_plateau([1.0] * 10)
    assert is_plateau([2.0, 1.0, *[1 - 5e-8] * 10])
    assert not is_plateau([1.0, 1 - 2e-7, *[3.0] * 9])
