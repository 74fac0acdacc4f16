"""Batch evaluation of a table of requests across models, scores, policies, budgets and costs."""

from collections.abc import Callable, Sequence
from functools import cache, partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, lit, when

from ledgersieve.functions.probability import shift_rate
from ledgersieve.operators.budgets import (
    Budget,
    ReviewOutcome,
    apply_thresholds,
    spend_budgets,
)
from ledgersieve.operators.curves import find_min_cost_thresholds
from ledgersieve.operators.decisions import (
    CONFUSION_COLUMNS,
    CONFUSION_SCHEMA,
    Costs,
    with_decision_metrics,
)
from ledgersieve.operators.scores import DEFAULT_TIE_BREAKERS, Scores, select_scores
from ledgersieve.plans.evaluation import COST_THRESHOLD, POLICIES, Policy, fraud_rates
from ledgersieve.session import run_concurrently
from ledgersieve.sources.predictions import (
    LOGISTIC,
    RAW_SCORE,
    SCORE_COLUMNS,
    PredictionFolder,
)
from ledgersieve.sources.storage import create_local_df, write_table

# Batch size. Requests in the same batch share scans of the predictions.
REQUESTS_PER_PAGE = 64

DEFAULT_SETTINGS = {
    "model": LOGISTIC,
    "score_col": Policy.score_col,
    "policy": Policy.name,
    "k_frac": Policy.k_frac,
    "cost_fp": Costs.false_alarm,
    "cost_fn": Costs.missed_fraud,
    "adjust_prior": Policy.adjust_prior,
}

_OUTCOME_SCHEMA = f"setting_id bigint, cost_fp double, cost_fn double, threshold double, {CONFUSION_SCHEMA}"


class _EvaluationRequest(NamedTuple):
    setting_id: int
    model: str
    policy: Policy
    rates: tuple[float, float] | None

    @property
    def series_name(self) -> tuple:
        """The key of the request's score series. Requests with the same key share a series."""
        return self.model, self.policy.score_col, self.rates

    @property
    def budget(self) -> Budget | None:
        if self.policy.name == COST_THRESHOLD:
            return None
        return Budget(self.series_name, self.policy.name, self.policy.k_frac)


def validate_requests(settings: DataFrame) -> DataFrame:
    """Fill in defaults and add a ``status`` column with ``ok`` or the request's first validation error."""
    model, score_col, policy, adjust_prior = map(
        col, ("model", "score_col", "policy", "adjust_prior")
    )
    model_has_score = lit(False)
    for model_name, columns in SCORE_COLUMNS.items():
        model_has_score |= (model == model_name) & score_col.isin(*columns)
    rate_out_of_range = expr(
        "least(pi_train, pi_deploy) <= 0 OR greatest(pi_train, pi_deploy) >= 1"
    )
    status = (
        when(~model.isin(*SCORE_COLUMNS), "bad_model")
        .when(~model_has_score, "bad_score")
        .when(~policy.isin(*POLICIES), "bad_policy")
        .when(
            (policy != COST_THRESHOLD) & expr("k_frac <= 0 OR k_frac > 1"), "bad_budget"
        )
        .when(adjust_prior & (score_col == RAW_SCORE), "prior_on_raw_score")
        .when(adjust_prior & rate_out_of_range, "bad_prior")
        .otherwise("ok")
    )
    filled_df = settings.withColumns(
        {name: coalesce(name, lit(value)) for name, value in DEFAULT_SETTINGS.items()}
    )
    return filled_df.withColumn("status", status)


def evaluate_requests(
    settings: DataFrame, predictions: PredictionFolder, out: str
) -> DataFrame:
    """Write the test metrics of valid requests to ``results``, and invalid requests to ``refused``."""
    spark = settings.sparkSession
    validated_df = validate_requests(settings)
    get_observed_rates = cache(
        lambda model: fraud_rates(**predictions.read_splits(model))
    )
    counts = create_local_df(spark, [], _OUTCOME_SCHEMA)
    for batch in batched(
        validated_df.filter("status = 'ok'").toLocalIterator(), REQUESTS_PER_PAGE
    ):
        requests = [_to_request(row, get_observed_rates) for row in batch]
        rows = [
            (
                request.setting_id,
                request.policy.costs.false_alarm,
                request.policy.costs.missed_fraud,
                *outcome,
            )
            for request, outcome in _compute_outcomes(requests, predictions).items()
        ]
        counts = counts.union(create_local_df(spark, rows, _OUTCOME_SCHEMA))

    write_table(validated_df.filter("status != 'ok'"), f"{out}/refused")
    metrics = with_decision_metrics(counts, costs=None).hint("rebalance")
    results = metrics.select(
        "setting_id", "threshold", *CONFUSION_COLUMNS, "cost", "savings"
    )
    return write_table(results, f"{out}/results")


def _to_request(
    row: Row, get_observed_rates: Callable[[str], tuple[float, float]]
) -> _EvaluationRequest:
    """Convert a validated row to a request. For prior correction, missing fraud rates default to the observed rates."""
    rates = None
    if row.adjust_prior:
        rates = (
            row.pi_train or get_observed_rates(row.model)[0],
            row.pi_deploy or get_observed_rates(row.model)[1],
        )
    policy = Policy(
        row.policy, row.score_col, row.k_frac, Costs(row.cost_fp, row.cost_fn)
    )
    return _EvaluationRequest(row.setting_id, row.model, policy, rates)


def _compute_outcomes(
    requests: Sequence[_EvaluationRequest], predictions: PredictionFolder
) -> dict[_EvaluationRequest, ReviewOutcome]:
    if not requests:
        return {}
    budget_requests = [request for request in requests if request.budget]
    threshold_requests = [request for request in requests if not request.budget]
    test_scores = _load_scores(requests, predictions, "test")
    budget_outcomes, thresholds = run_concurrently(
        test_scores.spark,
        [
            partial(
                spend_budgets,
                test_scores,
                [request.budget for request in budget_requests],
            ),
            partial(_tune_thresholds, threshold_requests, predictions),
        ],
    )
    outcomes = {request: budget_outcomes[request.budget] for request in budget_requests}
    return outcomes | dict(
        zip(threshold_requests, apply_thresholds(test_scores, thresholds), strict=True)
    )


def _tune_thresholds(
    requests: Sequence[_EvaluationRequest], predictions: PredictionFolder
) -> list[tuple[tuple, float]]:
    """Return each request's series and minimum-cost validation threshold. Requests for the same series share a grid."""
    if not requests:
        return []
    series_costs = [(request.series_name, request.policy.costs) for request in requests]
    best_thresholds = find_min_cost_thresholds(
        _load_scores(requests, predictions, "valid"), series_costs
    )
    return [
        (request.series_name, best.threshold)
        for request, best in zip(requests, best_thresholds, strict=True)
    ]


def _load_scores(
    requests: Sequence[_EvaluationRequest], predictions: PredictionFolder, split: str
) -> Scores:
    scores_by_series = {}
    for series_name, request in {
        request.series_name: request for request in requests
    }.items():
        df = select_scores(
            predictions.read(request.model, split),
            request.policy.score_col,
            DEFAULT_TIE_BREAKERS,
        )
        scores_by_series[series_name] = (
            df.withColumn("score", shift_rate(col("score"), *request.rates))
            if request.rates
            else df
        )
    return Scores(scores_by_series)
