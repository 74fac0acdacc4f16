"""Deterministic pseudorandom values, log-odds conversion and prior-shift correction."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, isnan, lit, shiftrightunsigned, when, xxhash64

from ledgersieve.validation import require_rate

# Probabilities are clipped to [epsilon, 1 - epsilon] before conversion to odds.
PROBABILITY_EPSILON = 1e-12


def sigmoid(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability. Extreme values saturate at exactly 0 or 1 without raising."""
    return 1.0 / (1.0 + exp(-log_odds))


def uniform_hash(seed: float, value: Column) -> Column:
    """Hash ``seed`` and ``value`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(float(seed)), value), 11) / 2.0**53


def shift_prior(probability: Column, pi_train: float, pi_deploy: float) -> Column:
    """Adjust a probability from the training fraud rate ``pi_train`` to the deployment rate ``pi_deploy``."""
    require_rate(pi_train, "pi_train")
    require_rate(pi_deploy, "pi_deploy")
    return shift_rate(probability, pi_train, pi_deploy)


def shift_rate(probability: Column, old_rate: float, new_rate: float) -> Column:
    """Like :func:`shift_prior`, but for observed rates. A rate of 0 or 1 yields the limiting value, 0 or 1.

    If the rates are equal, the probability is only clipped.
    """
    low = PROBABILITY_EPSILON
    high = 1 - PROBABILITY_EPSILON
    # Propagate nulls and NaN so that downstream score validation still detects them.
    clipped = when(~isnan(probability) & (probability > high), high).when(
        probability < low, low
    )
    clipped = clipped.otherwise(probability)
    if {old_rate, new_rate} & {0, 1}:
        return (
            clipped
            if old_rate == new_rate
            else 0 * clipped + float(new_rate > old_rate)
        )
    odds = _odds(clipped) * (_odds(new_rate) / _odds(old_rate))
    return odds / (1.0 + odds)


def _odds(probability: Column | float) -> Column | float:
    return probability / (1.0 - probability)
