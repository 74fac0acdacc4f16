"""Command-line interface: ``python -m ledgersieve <job>``. Each command runs one job and prints its summary."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ledgersieve.models.calibration import CALIBRATORS
from ledgersieve.models.trees import TreeOptions
from ledgersieve.operators.audits import audit_leakage
from ledgersieve.operators.budgets import SWEEP_BUDGETS, evaluate_budgets
from ledgersieve.operators.decisions import Costs
from ledgersieve.operators.events import SAMPLE_SEED, preview
from ledgersieve.operators.feed import to_messages
from ledgersieve.operators.profiles import feature_quality_metrics, top_event_types
from ledgersieve.operators.reconciliation import audit_stored_features
from ledgersieve.plans.evaluation import POLICIES, Policy, evaluate
from ledgersieve.plans.experiments import (
    log_run,
    rank_features,
    read_log,
    fit_with_learning_curve,
)
from ledgersieve.plans.features import (
    backfill_features,
    daily_totals,
    store_features,
    store_snapshot,
)
from ledgersieve.plans.ingest import ingest_csv, ingest_table, ingest_usable_files
from ledgersieve.plans.maintenance import (
    FeatureStore,
    merge_feed,
    refresh_history,
    write_events,
    write_history,
)
from ledgersieve.plans.release import (
    FINAL_POLICY,
    package_release,
    run_release,
    write_daily_queues,
)
from ledgersieve.plans.requests import evaluate_requests
from ledgersieve.plans.scoring import score_deliveries, score_table
from ledgersieve.plans.selection import C_GRID, search_regularization, run_walk_forward
from ledgersieve.plans.training import (
    TrainingOptions,
    calibrate_predictions,
    train_models,
)
from ledgersieve.plans.triage import run_triage
from ledgersieve.queries.catalog import all_queries
from ledgersieve.session import build_session
from ledgersieve.sources.daily_table import DailyTable, events_on
from ledgersieve.sources.predictions import (
    LOGISTIC,
    MAIN_SCORE,
    RAW_SCORE,
    TREES,
    PredictionFolder,
)
from ledgersieve.sources.storage import read_table, require_disjoint_paths, write_table
from ledgersieve.streaming import feed, predictions
from ledgersieve.streaming.live_triage import triage_live
from ledgersieve.streaming.runtime import (
    DELIVERY_SCHEMA,
    RAW_SCHEMA,
    prediction_schema,
    read_stream,
)
from ledgersieve.streaming.velocity import track_receiver_velocity

Arguments = argparse.Namespace
Argument = tuple[str, dict[str, Any]]
Job = Callable[[SparkSession, Arguments], DataFrame]

_COMMANDS: dict[str, tuple[Job, list[Argument]]] = {}
_FEED_JOBS = {
    "events": feed.ingest_events,
    "profile": feed.profile_hours,
    "labels": feed.track_labels,
}


def _option(flag: str, text: str, **settings: Any) -> Argument:
    return flag, {"help": text, **settings}


def _flag_option(flag: str, text: str) -> Argument:
    return _option(flag, text, action="store_true")


def _numeric_option(flag: str, text: str, default: float | None = None) -> Argument:
    return _option(
        flag, text, type=int if isinstance(default, int) else float, default=default
    )


def _register_command(usage: str, *options: Argument) -> Callable[[Job], Job]:
    """Register a job as a subcommand. ``usage`` is the command name followed by its positional path arguments."""
    name, *paths = usage.split()

    def register(job: Job) -> Job:
        _COMMANDS[name] = job, [
            *options,
            *[(path.lower(), {"metavar": path}) for path in paths],
        ]
        return job

    return register


_PARQUET_OPTION = _flag_option("--parquet", "SOURCE is Parquet, not CSV")
_SEPARATOR_OPTION = _option(
    "--separator", "of the CSV files, instead of the one that each header shows"
)
_BUDGET_OPTION = _numeric_option(
    "--k-frac", "share of rows to review", FINAL_POLICY.k_frac
)
_TRIGGER_INTERVAL_OPTION = _option(
    "--every", "keep running, with a batch this often, such as '1 minute'"
)
_THRESHOLD_OPTION = _option(
    "--threshold", "the lowest score that deserves a review", type=float, required=True
)
_COST_OPTIONS = (
    _numeric_option("--cost-fp", "price of a false alarm", Costs.false_alarm),
    _numeric_option("--cost-fn", "price of a missed fraud", Costs.missed_fraud),
)
_SCORE_OPTIONS = (
    _option(
        "--model", "whose predictions to read", choices=MAIN_SCORE, default=LOGISTIC
    ),
    _option("--valid", "another table of validation predictions in PREDICTIONS"),
    _option("--test", "another table of test predictions in PREDICTIONS"),
    _option(
        "--score",
        "score column, instead of p_cal for the logistic model and s_raw for trees",
    ),
    _flag_option("--adjust-prior", "correct probabilities for a new fraud rate"),
    _numeric_option(
        "--pi-train", "old fraud rate, instead of that of the validation rows"
    ),
    _numeric_option("--pi-deploy", "new fraud rate, instead of that of the test rows"),
)
_TREE_OPTIONS = (
    _numeric_option(
        "--max-trees", "the number of trees to grow", TreeOptions.max_trees
    ),
    _flag_option("--balance-classes", "weight the frauds up when growing trees"),
    _option(
        "--rows-per-class",
        "grow the trees on about this many rows of a larger class",
        type=int,
    ),
)
_TRAINING_OPTIONS = (
    _option(
        "--quantiles",
        "where validation and test start",
        nargs=2,
        type=float,
        default=TrainingOptions.quantiles,
    ),
    _numeric_option(
        "--c", "inverse strength of the logistic penalty", TrainingOptions.c
    ),
    _numeric_option(
        "--max-iterations",
        "the most passes of the logistic fit",
        TrainingOptions.max_iterations,
    ),
    _option(
        "--calibration",
        "of the logistic model",
        choices=CALIBRATORS,
        default=TrainingOptions.calibration,
    ),
    *_TREE_OPTIONS,
    *_COST_OPTIONS,
)


@_register_command(
    "ingest SOURCE OUT",
    _PARQUET_OPTION,
    _SEPARATOR_OPTION,
    _flag_option(
        "--single-line",
        "no record spans lines, so that a large file can be read by many tasks",
    ),
    _flag_option(
        "--quarantine",
        "check comma-separated files line by line, and load those without a bad line",
    ),
    _numeric_option("--sample-frac", "share of rows to keep", 1.0),
    _numeric_option("--seed", "seed of the sample", SAMPLE_SEED),
)
def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load CSV exports or a Parquet table into OUT/raw and OUT/events."""
    if args.parquet:
        load = ingest_table
    elif args.quarantine:
        load = partial(ingest_usable_files, separator=args.separator or ",")
    else:
        load = partial(
            ingest_csv, separator=args.separator, multiline=not args.single_line
        )
    return top_event_types(
        load(spark, args.source, args.out, args.sample_frac, args.seed)
    )


@_register_command("inspect TABLE")
def _inspect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the schema and first rows of an events, feature or prediction table."""
    df = read_table(spark, args.table)
    df.printSchema()
    return preview(df)


@_register_command("features EVENTS OUT")
def _features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the feature table from stored events."""
    require_disjoint_paths(spark, args.events, args.out)
    return store_features(read_table(spark, args.events), args.out).agg(
        *feature_quality_metrics()
    )


@_register_command(
    "backfill EVENTS OUT",
    _option("--first-day", "first date to write", type=datetime.date.fromisoformat),
    _option("--last-day", "last date to write", type=datetime.date.fromisoformat),
    _flag_option("--redo", "also rewrite finished days"),
)
def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill the feature table by day, skipping completed partitions."""
    require_disjoint_paths(spark, args.events, args.out)
    events = read_table(spark, args.events)
    all_days = not (args.first_day or args.last_day)
    backfill_features(
        events,
        args.out,
        args.first_day,
        args.last_day,
        undated=all_days,
        redo=args.redo,
    )
    return daily_totals(DailyTable(spark, args.out).read()).orderBy("event_date")


@_register_command("snapshot EVENTS OUT")
def _snapshot(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a snapshot of each account's current history features."""
    require_disjoint_paths(spark, args.events, args.out)
    return (
        store_snapshot(read_table(spark, args.events), args.out).groupBy("side").count()
    )


@_register_command(
    "audit EVENTS",
    _option("--features", "instead, reconcile this stored model table with the events"),
)
def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check for data leakage: an event's history must exclude the event itself and simultaneous events."""
    events = read_table(spark, args.events)
    return (
        audit_stored_features(read_table(spark, args.features), events)
        if args.features
        else audit_leakage(events)
    )


@_register_command(
    "merge DELIVERIES TABLE",
    _option("--create-from", "first replace TABLE by these events", metavar="EVENTS"),
)
def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge delivered messages into a date-partitioned events table."""
    if args.create_from:
        require_disjoint_paths(spark, args.create_from, args.table)
        write_events(read_table(spark, args.create_from), args.table)
    return (
        merge_feed(DailyTable(spark, args.table), _read_messages(spark, args))
        .groupBy("change")
        .count()
    )


@_register_command(
    "maintain DELIVERIES STORE",
    _option("--create-from", "first fill STORE from these events", metavar="EVENTS"),
)
def _maintain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge delivered messages into STORE/events and rebuild the affected partitions of STORE/features."""
    store = FeatureStore(spark, args.store)
    if args.create_from:
        require_disjoint_paths(spark, args.create_from, args.store)
        store.create(read_table(spark, args.create_from))
    affected_days = store.apply(_read_messages(spark, args))
    return daily_totals(events_on(store.features.read(), affected_days)).orderBy(
        "event_date"
    )


@_register_command(
    "refresh EVENTS DELIVERIES TABLE",
    _flag_option("--create", "first replace TABLE by the history of EVENTS"),
)
def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh a daily history table with late-arriving transactions and report what was stale."""
    events = read_table(spark, args.events)
    if args.create:
        require_disjoint_paths(spark, args.events, args.table)
        write_history(events, args.table)
    return refresh_history(
        DailyTable(spark, args.table), events, _read_messages(spark, args)
    )


@_register_command(
    "train TABLE OUT",
    _option(
        "--models",
        "which to train",
        nargs="+",
        choices=MAIN_SCORE,
        default=list(MAIN_SCORE),
    ),
    *_TRAINING_OPTIONS,
)
def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train on a feature table and write models and predictions."""
    metrics = train_models(
        read_table(spark, args.table),
        args.out,
        args.models,
        _build_training_options(args),
    )
    return metrics.orderBy("model", "score_col", "split")


@_register_command("experiment TABLE LOG", *_TRAINING_OPTIONS)
def _experiment(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train both models, tune their thresholds, append the run to LOG and compare it with previous runs."""
    log_run(
        read_table(spark, args.table),
        args.table,
        args.log,
        _build_training_options(args),
    )
    runs = read_log(spark, args.log).orderBy(desc("run_id"), "model")
    return runs.select(
        "run_id",
        "model",
        "threshold",
        "valid_cost",
        "test_cost",
        "pr_auc_valid",
        "pr_auc_test",
    )


@_register_command("learning-curve TABLE MODEL", *_TREE_OPTIONS)
def _learning_curve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit and save the tree model, and show its metrics per round, latest first."""
    curve = fit_with_learning_curve(
        read_table(spark, args.table),
        args.model,
        TrainingOptions(trees=_build_tree_options(args)),
    )
    return curve.orderBy(desc("round"))


@_register_command("importance TABLE MODEL")
def _importance(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank a saved model's features by permutation importance (drop in average precision) on TABLE."""
    return rank_features(read_table(spark, args.table), args.model)


@_register_command(
    "calibrate PREDICTIONS OUT",
    _option("--method", "kind of map", choices=CALIBRATORS, default="sigmoid"),
)
def _calibrate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Calibrate raw tree scores to probabilities; write OUT/calibrator and the calibrated OUT/test."""
    splits = PredictionFolder(spark, args.predictions).read_splits(TREES)
    calibrated = calibrate_predictions(
        splits["valid"], splits["test"], args.method, f"{args.out}/calibrator"
    )
    return preview(write_table(calibrated, f"{args.out}/test"))


@_register_command(
    "search TABLE MODEL",
    _option("--cs", "inverse strengths to try", nargs="+", type=float, default=C_GRID),
)
def _search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Tune the logistic model's regularization on the validation period and save the best model."""
    return search_regularization(read_table(spark, args.table), args.model, args.cs)


@_register_command("backtest TABLE OUT", _BUDGET_OPTION, *_COST_OPTIONS)
def _backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a four-fold walk-forward backtest, training a logistic model on the data before each fold."""
    decisions = run_walk_forward(
        read_table(spark, args.table),
        args.out,
        k_frac=args.k_frac,
        costs=_build_costs(args),
    )
    return (
        decisions.groupBy("fold", "flagged", "y_true")
        .count()
        .orderBy("fold", "flagged", "y_true")
    )


@_register_command("score TABLE MODEL OUT")
def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score a feature table with a saved model."""
    require_disjoint_paths(spark, args.table, args.out)
    return preview(score_table(read_table(spark, args.table), args.model, args.out))


@_register_command("score-feed EVENTS DELIVERIES MODEL OUT", _BUDGET_OPTION)
def _score_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score delivered transactions that are not in EVENTS and queue the riskiest for review."""
    scores = score_deliveries(
        read_table(spark, args.events),
        _read_messages(spark, args),
        args.model,
        args.out,
        args.k_frac,
    )
    return scores.filter("flagged = 1").orderBy("rank")


@_register_command(
    "evaluate PREDICTIONS OUT",
    _option(
        "--policy", "how scores become reviews", choices=POLICIES, default=Policy.name
    ),
    _numeric_option("--k-frac", "share of rows to review", Policy.k_frac),
    *_SCORE_OPTIONS,
    *_COST_OPTIONS,
)
def _evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate one policy and write its curves."""
    policy = replace(_build_scoring_policy(args), name=args.policy, k_frac=args.k_frac)
    return evaluate(*_read_valid_and_test(spark, args), policy, args.out)


@_register_command("evaluate-many SETTINGS PREDICTIONS OUT")
def _evaluate_many(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate every valid request in a settings table."""
    folder = PredictionFolder(spark, args.predictions)
    return evaluate_requests(
        read_table(spark, args.settings), folder, args.out
    ).orderBy("setting_id")


@_register_command(
    "sweep PREDICTIONS",
    _option(
        "--k-fracs",
        "shares of rows to review",
        nargs="+",
        type=float,
        default=SWEEP_BUDGETS,
    ),
    *_SCORE_OPTIONS,
    *_COST_OPTIONS,
)
def _sweep(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate strict top-k review at several budgets."""
    valid, test = _read_valid_and_test(spark, args)
    policy = _build_scoring_policy(args).with_observed_rates(valid, test)
    test = policy.corrected(test, policy.score_col)
    return evaluate_budgets(test, policy.score_col, args.k_fracs, costs=policy.costs)


@_register_command("package PREDICTIONS OUT", _BUDGET_OPTION, *_COST_OPTIONS)
def _package(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the review queue and the final report."""
    test = PredictionFolder(spark, args.predictions).read(TREES, "test")
    return package_release(test, args.out, _build_final_policy(args)).orderBy("rank")


@_register_command("daily-queues TABLE OUT", _BUDGET_OPTION)
def _daily_queues(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite the review queue for each day present in a table of tree predictions."""
    require_disjoint_paths(spark, args.table, args.out)
    queues = write_daily_queues(
        read_table(spark, args.table),
        args.out,
        replace(FINAL_POLICY, k_frac=args.k_frac),
    )
    return queues.groupBy("event_date").count().orderBy("event_date")


@_register_command("release PREDICTIONS OUT")
def _release(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate both models, then write the review queue and the final report."""
    return run_release(PredictionFolder(spark, args.predictions), args.out)


@_register_command(
    "triage SOURCE OUT",
    _PARQUET_OPTION,
    _SEPARATOR_OPTION,
    _BUDGET_OPTION,
    *_TREE_OPTIONS,
    *_COST_OPTIONS,
)
def _triage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run every stage from raw transactions to the review queue, resuming an interrupted run."""
    options = TrainingOptions(trees=_build_tree_options(args))
    queue = run_triage(
        spark,
        args.source,
        args.out,
        options,
        _build_final_policy(args),
        not args.parquet,
        args.separator,
    )
    return queue.orderBy("rank")


@_register_command(
    "stream-feed DELIVERIES OUT",
    _option("keep", "the table to keep", choices=_FEED_JOBS),
    _TRIGGER_INTERVAL_OPTION,
)
def _stream_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Maintain a table of events, hourly profiles or latest labels from a message stream."""
    return _FEED_JOBS[args.keep](
        read_stream(spark, args.deliveries, DELIVERY_SCHEMA), args.out, args.every
    ).finish()


@_register_command("stream-velocity SOURCE OUT", _TRIGGER_INTERVAL_OPTION)
def _stream_velocity(spark: SparkSession, args: Arguments) -> DataFrame:
    """Track each receiver's rolling counts and amount from a stream of raw transactions."""
    return track_receiver_velocity(
        read_stream(spark, args.source, RAW_SCHEMA), args.out, args.every
    ).finish()


@_register_command("stream-score SOURCE MODEL OUT", _TRIGGER_INTERVAL_OPTION)
def _stream_score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score a stream of feature rows, inferring the schema from existing files in SOURCE."""
    stream = read_stream(spark, args.source, read_table(spark, args.source).schema)
    return predictions.score_stream(stream, args.model, args.out, args.every).finish()


@_register_command(
    "stream-alerts SOURCE OUT", _THRESHOLD_OPTION, _TRIGGER_INTERVAL_OPTION
)
def _stream_alerts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Emit one alert per incoming tree prediction at or above the threshold."""
    stream = read_stream(spark, args.source, prediction_schema(RAW_SCORE))
    return predictions.emit_alerts(
        stream, RAW_SCORE, args.threshold, args.out, args.every
    ).finish()


@_register_command(
    "stream-queue SOURCE OUT",
    _numeric_option("--capacity", "reviews per hour", predictions.HOURLY_CAPACITY),
    _TRIGGER_INTERVAL_OPTION,
)
def _stream_queue(spark: SparkSession, args: Arguments) -> DataFrame:
    """Maintain hourly review queues of the highest-scoring incoming tree predictions."""
    stream = read_stream(spark, args.source, prediction_schema(RAW_SCORE))
    return predictions.maintain_hourly_queues(
        stream, RAW_SCORE, args.out, args.capacity, args.every
    ).finish()


@_register_command("stream-cost SOURCE OUT", *_COST_OPTIONS, _TRIGGER_INTERVAL_OPTION)
def _stream_cost(spark: SparkSession, args: Arguments) -> DataFrame:
    """Monitor the cost and calibration of incoming logistic predictions over sliding day windows."""
    score_col = MAIN_SCORE[LOGISTIC]
    stream = read_stream(spark, args.source, prediction_schema(score_col))
    return predictions.monitor_policy_cost(
        stream, score_col, args.out, _build_costs(args), every=args.every
    ).finish()


@_register_command(
    "stream-triage EVENTS DELIVERIES MODEL OUT",
    _THRESHOLD_OPTION,
    _BUDGET_OPTION,
    _TRIGGER_INTERVAL_OPTION,
)
def _stream_triage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Triage each incoming message under a running budget; EVENTS is the history before the feed."""
    deliveries = read_stream(spark, args.deliveries, DELIVERY_SCHEMA)
    history = read_table(spark, args.events)
    job = triage_live(
        deliveries,
        history,
        args.model,
        args.threshold,
        args.out,
        args.k_frac,
        args.every,
    )
    return job.finish().groupBy("decision").count()


@_register_command(
    "query DATA_DIR",
    _option(
        "name", "as listed by --list-queries", choices=all_queries(), metavar="NAME"
    ),
)
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a directory of standard tables."""
    return all_queries()[args.name](spark, args.data_dir)


def _read_messages(spark: SparkSession, args: Arguments) -> DataFrame:
    return to_messages(read_table(spark, args.deliveries))


def _read_valid_and_test(spark: SparkSession, args: Arguments) -> list[DataFrame]:
    folder = PredictionFolder(spark, args.predictions)
    return [
        (
            read_table(spark, f"{args.predictions}/{name}")
            if name
            else folder.read(args.model, split)
        )
        for split, name in (("valid", args.valid), ("test", args.test))
    ]


def _build_costs(args: Arguments) -> Costs:
    return Costs(args.cost_fp, args.cost_fn)


def _build_tree_options(args: Arguments) -> TreeOptions:
    return TreeOptions(
        args.max_trees,
        balance_classes=args.balance_classes,
        rows_per_class=args.rows_per_class,
    )


def _build_training_options(args: Arguments) -> TrainingOptions:
    return TrainingOptions(
        tuple(args.quantiles),
        args.c,
        args.max_iterations,
        args.calibration,
        _build_tree_options(args),
        _build_costs(args),
    )


def _build_scoring_policy(args: Arguments) -> Policy:
    prior_options = {
        "adjust_prior": args.adjust_prior,
        "pi_train": args.pi_train,
        "pi_deploy": args.pi_deploy,
    }
    return Policy(
        score_col=args.score or MAIN_SCORE[args.model],
        costs=_build_costs(args),
        **prior_options,
    )


def _build_final_policy(args: Arguments) -> Policy:
    return replace(FINAL_POLICY, k_frac=args.k_frac, costs=_build_costs(args))


class _ListQueriesAction(argparse.Action):
    def __call__(self, parser: argparse.ArgumentParser, *_: Any) -> None:
        print(
            "\n".join(
                f"{name:32} {query.__doc__}" for name, query in all_queries().items()
            )
        )
        parser.exit()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands, using the library's defaults."""
    parser = argparse.ArgumentParser(
        prog="ledgersieve", description="Fraud triage on Spark."
    )
    parser.add_argument(
        "--list-queries",
        action=_ListQueriesAction,
        nargs=0,
        help="show what each ready-made query is for",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for flag, settings in arguments:
            subparser.add_argument(flag, **settings)
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.job(build_session(), args).show(truncate=False)
