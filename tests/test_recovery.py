"""Test that plans using salting, sampling or row numbering stay correct when Spark recomputes stages."""

import pytest

from ledgersieve.queries.catalog import all_queries
from ledgersieve.queries.statements import render_statement
from tests.comparing import assert_same_table, run_sql


@pytest.mark.parametrize("name", ["build_feature_table", "strict_ranking", "pr_curve"])
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, awkward_dir, large_table_plans, lost_shuffle_outputs, name
):
    assert_same_table(
        all_queries()[name](spark, awkward_dir).toArrow(),
        run_sql(render_statement(name), awkward_dir),
    )
