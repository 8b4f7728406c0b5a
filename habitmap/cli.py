"""Command-line interface with one subcommand per job. Run `python -m habitmap --help` for a list."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from habitmap.errors import HabitmapError
from habitmap.operators.centers import Centers, assign, center_set, filter_valid_vectors
from habitmap.operators.scoring import cluster_thresholds
from habitmap.plans import (
    cell_jobs,
    csv_jobs,
    exports,
    history,
    scoring_jobs,
    vector_profiles,
)
from habitmap.plans.family_export import export_families
from habitmap.plans.k_sweep import sweep_k
from habitmap.plans.labelling import label_activity
from habitmap.plans.layouts import LAYOUT_SETTINGS, profile_layouts, score_layouts
from habitmap.plans.model import DEFAULT_SETTINGS, ProfileModel, ProfileSettings
from habitmap.plans.per_account import profile_accounts
from habitmap.plans.profile_state import ProfileState
from habitmap.plans.refresh import refresh_profile
from habitmap.plans.training import profile_table
from habitmap.queries.catalogue import QUERIES
from habitmap.schemas import ARRIVAL_SCHEMA, CELL_SCHEMA, DAY_SLOTS, FEED_SCHEMA
from habitmap.session import build_session
from habitmap.sources.csv_exports import KEY_COLUMNS
from habitmap.sources.tables import read_csv, write_table
from habitmap.streaming import alerts, ingest, learning, monitors, retraining
from habitmap.streaming.runner import read_stream

Command = Callable[[SparkSession, Namespace], StreamingQuery | None]

OPTIONS = {
    "--keys": {"nargs": "+", "default": [], "help": "the columns that identify a row"},
    "--features": {
        "nargs": "+",
        "help": "the columns to profile (default: all other numbers)",
    },
    "--csv": {
        "action": "store_true",
        "help": "the source is CSV with one header, not Parquet",
    },
    "--k-range": {
        "nargs": 2,
        "type": int,
        "metavar": ("LOW", "HIGH"),
        "help": "clusters to try",
    },
    "--seed": {"type": int, "help": "seed of samples and start centres (default: 1)"},
    "--min-density": {
        "type": int,
        "help": "members needed for a threshold (default: 10)",
    },
    "--alpha": {
        "type": float,
        "help": "weight of the mean distance in a threshold (default: 1.5)",
    },
    "--distance": {
        "choices": ["squared", "euclidean"],
        "help": "unit of distances and scores",
    },
    "--missing": {
        "choices": ["drop", "median", "error"],
        "help": "what to do about gaps",
    },
    "--start": {"choices": ["random", "fixed"], "help": "how start centres are chosen"},
    "--strict": {
        "action": "store_true",
        "help": "stop on input that would be quarantined",
    },
    "--store": {
        "required": True,
        "help": "the cell table that the profile is published to",
    },
    "--model": {"required": True, "help": "the model.json of a training run"},
    "--models": {"required": True, "help": "the output folder of profile-any-csv"},
    "--families": {"nargs": "+", "help": "the families to export (default: all)"},
    "--history": {"required": True, "help": "the Parquet table of earlier rows"},
    "--accounts": {
        "required": True,
        "help": "the Parquet table of the account directory",
    },
    "--centers": {
        "required": True,
        "help": "a Parquet table of center_id, center_set and center",
    },
    "--center-set": {
        "default": "main",
        "help": "which set of centres to use (default: main)",
    },
    "--interval": {
        "help": "keep running at this pace, such as '1 minute' (default: catch up)"
    },
    "--name": {
        "required": True,
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "%(choices)s",
    },
}
RULE_OPTIONS = ("--min-density", "--alpha")
SETTING_OPTIONS = ("--k-range", "--seed", *RULE_OPTIONS)
CENTER_OPTIONS = ("--centers", "--center-set")

COMMANDS: dict[Command, tuple[str, ...]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand that takes a source, an output directory and `options`."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


@command(*SETTING_OPTIONS, "--strict")
def profile_csv(spark: SparkSession, args: Namespace) -> None:
    """Profile a directory of CSV exports."""
    csv_jobs.profile_exports(
        spark, args.source, args.output, _build_settings(args), args.strict
    )


@command("--keys", *SETTING_OPTIONS)
def profile_any_csv(spark: SparkSession, args: Namespace) -> None:
    """Profile CSV files with arbitrary numeric columns, training one model per column layout."""
    settings = _build_settings(args, LAYOUT_SETTINGS)
    profile_layouts(spark, args.source, args.output, args.keys or KEY_COLUMNS, settings)


@command("--models", "--keys")
def score_any_csv(spark: SparkSession, args: Namespace) -> None:
    """Score each CSV file with the saved model for its column layout."""
    score_layouts(
        spark, args.source, args.models, args.output, args.keys or KEY_COLUMNS
    )


@command(*SETTING_OPTIONS, "--store", "--strict")
def profile_cells(spark: SparkSession, args: Namespace) -> None:
    """Profile a table of login cells and publish the result to the cell store."""
    cells_df = spark.read.parquet(args.source)
    settings = _build_settings(args, cell_jobs.CELL_SETTINGS)
    cell_jobs.profile_cells(
        cells_df, args.store, args.output, settings, strict=args.strict
    )


@command(*SETTING_OPTIONS)
def profile_each_account(spark: SparkSession, args: Namespace) -> None:
    """Build a separate profile for each account in the typed history table."""
    profile_accounts(
        spark.read.parquet(args.source), args.output, _build_settings(args)
    )


@command(*SETTING_OPTIONS)
def label(spark: SparkSession, args: Namespace) -> None:
    """Label each record in the typed history table with its cluster; resumes interrupted runs."""
    label_activity(spark.read.parquet(args.source), args.output, _build_settings(args))


@command(
    "--keys",
    "--features",
    "--csv",
    *SETTING_OPTIONS,
    "--distance",
    "--missing",
    "--start",
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train on any numeric table, and save the model and its profile."""
    source_df = (
        read_csv(spark, args.source) if args.csv else spark.read.parquet(args.source)
    )
    profile_table(
        source_df, args.keys, args.features, args.output, _build_settings(args)
    )


@command("--model", "--keys", "--csv")
def score(spark: SparkSession, args: Namespace) -> None:
    """Score any table with a saved model. Without keys, score it as deduplicated arrivals."""
    source_df = (
        read_csv(spark, args.source) if args.csv else spark.read.parquet(args.source)
    )
    if args.keys:
        scoring_jobs.score_table(source_df, args.keys, args.model, args.output)
    else:
        scoring_jobs.score_arrivals(source_df, args.model, args.output)


@command()
def check_csv(spark: SparkSession, args: Namespace) -> None:
    """Report validation errors and column types for each CSV export in a directory."""
    csv_jobs.check_exports(spark, args.source, args.output)


@command()
def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load a directory of CSV exports into a typed table, replacing earlier loads of its files."""
    csv_jobs.load_exports(spark, args.source, args.output)


@command("--strict")
def load_cells(spark: SparkSession, args: Namespace) -> None:
    """Pivot a table of login cells into a wide table."""
    cell_jobs.export_wide(spark.read.parquet(args.source), args.output, args.strict)


@command("--families")
def load_families(spark: SparkSession, args: Namespace) -> None:
    """Pivot each column family of a cell table into a wide table with all its qualifiers."""
    export_families(spark.read.parquet(args.source), args.output, args.families)


@command()
def export_cleaned(spark: SparkSession, args: Namespace) -> None:
    """Export the typed history table with outliers replaced by medians."""
    exports.export_cleaned(spark.read.parquet(args.source), args.output)


@command()
def export_scores(spark: SparkSession, args: Namespace) -> None:
    """Export the principal component scores of the typed history table as CSV."""
    exports.export_scores(spark.read.parquet(args.source), args.output)


@command()
def export_cells(spark: SparkSession, args: Namespace) -> None:
    """Export the typed history table as integer cells for a bulk load."""
    exports.export_cells(spark.read.parquet(args.source), args.output)


@command("--history")
def merge_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Merge an arrivals table into the stored history, which is initialized on the first run."""
    table_path = f"{args.output}/activity"
    history.initialize_history(spark.read.parquet(args.history), table_path)
    history.merge_arrivals(spark.read.parquet(args.source), table_path)


@command("--history")
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Refit the model in the output directory on the history merged with an arrivals table."""
    history_df = spark.read.parquet(args.history)
    arrivals_df = spark.read.parquet(args.source)
    write_table(
        refresh_profile(history_df, arrivals_df, args.output), f"{args.output}/changes"
    )


@command("--k-range", "--seed")
def sweep(spark: SparkSession, args: Namespace) -> None:
    """Select the number of clusters for a table of day vectors; resumes interrupted runs."""
    vectors_df = filter_valid_vectors(spark.read.parquet(args.source), DAY_SLOTS)
    settings = _build_settings(args)
    sweep_k(vectors_df, ["vector_id"], args.output, settings.ks, settings.seed)


@command(*CENTER_OPTIONS, *RULE_OPTIONS)
def profile_vectors(spark: SparkSession, args: Namespace) -> None:
    """Profile day vectors against the given centres, and quarantine sparse clusters for review."""
    vectors_df = spark.read.parquet(args.source)
    centers = _load_centers(spark, args)
    vector_profiles.write_profile(
        vectors_df, centers, args.output, _build_settings(args).rule
    )
    vector_profiles.quarantine_sparse_clusters(
        vectors_df, centers, args.output, _build_settings(args).rule
    )


@command("--store")
def score_published(spark: SparkSession, args: Namespace) -> None:
    """Score a table of new day vectors against the profile published to a cell store."""
    feed_df = spark.read.parquet(args.source)
    store_df = spark.read.parquet(args.store)
    scored_df = scoring_jobs.score_with_published_profile(
        feed_df, store_df, DAY_SLOTS, args.output
    )
    write_table(scored_df, f"{args.output}/scored")


@command("--history", *CENTER_OPTIONS, *RULE_OPTIONS)
def score_vectors(spark: SparkSession, args: Namespace) -> None:
    """Score a table of new day vectors against thresholds computed from the history."""
    feed_df = spark.read.parquet(args.source)
    centers = _load_centers(spark, args)
    thresholds_df = _compute_thresholds(spark, args, centers)
    scoring_jobs.score_feed(feed_df, centers, thresholds_df, f"{args.output}/verdicts")


@command("--history", *CENTER_OPTIONS, *RULE_OPTIONS)
def merge_vectors(spark: SparkSession, args: Namespace) -> None:
    """Merge new day vectors into a stored profile, built from the history on the first run."""
    state = ProfileState(spark, f"{args.output}/state")
    state.start(spark.read.parquet(args.history), _load_centers(spark, args))
    state.merge(spark.read.parquet(args.source))
    write_table(state.profile(_build_settings(args).rule), f"{args.output}/profile")


@command("--interval")
def stream_csv(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Ingest CSV exports as they land, and maintain their daily totals."""
    return ingest.start_export_ingest(spark, args.source, args.output, args.interval)


@command("--interval")
def stream_cells(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep a wide table in sync with the cell store's write log."""
    cells_df = read_stream(spark, args.source, CELL_SCHEMA)
    return ingest.start_wide_table(cells_df, args.output, args.interval)


@command("--model", "--interval")
def stream_score(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score the arrivals stream with a saved model."""
    arrivals_df = read_stream(spark, args.source, ARRIVAL_SCHEMA)
    return alerts.start_delivery_scoring(
        arrivals_df, args.model, args.output, args.interval
    )


@command("--model", "--history", "--interval")
def stream_retrain(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score the arrivals stream, and retrain the model when drift is detected."""
    arrivals_df = read_stream(spark, args.source, ARRIVAL_SCHEMA)
    history_df = spark.read.parquet(args.history)
    return retraining.start_retraining(
        arrivals_df, history_df, args.model, args.output, args.interval
    )


@command("--model", "--interval")
def stream_breaches(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Count incoming values that are missing or outside a saved model's outlier fences."""
    arrivals_df = read_stream(spark, args.source, ARRIVAL_SCHEMA)
    fences = ProfileModel.load(spark, args.model).fences
    return monitors.start_breach_counts(arrivals_df, fences, args.output, args.interval)


@command("--interval")
def stream_quartiles(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain approximate weekly outlier fences for the incoming measures."""
    arrivals_df = read_stream(spark, args.source, ARRIVAL_SCHEMA)
    return monitors.start_weekly_fences(arrivals_df, args.output, args.interval)


@command("--history", "--accounts", *CENTER_OPTIONS, *RULE_OPTIONS, "--interval")
def stream_alerts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Emit one alert per anomalous day vector."""
    centers = _load_centers(spark, args)
    accounts_df = spark.read.parquet(args.accounts)
    thresholds_df = _compute_thresholds(spark, args, centers)
    feed_df = read_stream(spark, args.source, FEED_SCHEMA)
    return alerts.start_alerts(
        feed_df, centers, thresholds_df, accounts_df, args.output, args.interval
    )


@command(*CENTER_OPTIONS, "--interval")
def stream_windows(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain cluster profiles of the day vectors over sliding seven-day windows."""
    feed_df = read_stream(spark, args.source, FEED_SCHEMA)
    return monitors.start_window_profiles(
        feed_df, _load_centers(spark, args), args.output, args.interval
    )


@command("--interval")
def stream_components(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain the principal components of all day vectors received so far."""
    feed_df = read_stream(spark, args.source, FEED_SCHEMA)
    return learning.start_component_refresh(
        feed_df, DAY_SLOTS, args.output, args.interval
    )


@command(*CENTER_OPTIONS, "--interval")
def stream_centers(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update a set of cluster centres from incoming day vectors."""
    feed_df = read_stream(spark, args.source, FEED_SCHEMA)
    return learning.start_center_updates(
        feed_df, _load_centers(spark, args), args.output, args.interval
    )


@command("--name")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of login tables, and write the result to output/NAME."""
    write_table(QUERIES[args.name](spark, args.source), f"{args.output}/{args.name}")


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = argparse.ArgumentParser(
        "habitmap", description="Profile and score login behaviour."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        subparser.add_argument("source", help="the table or folder to read")
        subparser.add_argument(
            "output", help="the folder below which the results are written"
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command, awaiting termination if it starts a streaming query."""
    if streaming_query := args.command(spark, args):
        streaming_query.awaitTermination()


def main() -> None:
    args = parse_arguments()
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("habitmap").setLevel(logging.INFO)
    with build_session(f"habitmap {args.command.__name__}") as spark:
        try:
            run(spark, args)
        except HabitmapError as error:
            sys.exit(f"{type(error).__name__}: {error}")


def _build_settings(
    args: Namespace, defaults: ProfileSettings = DEFAULT_SETTINGS
) -> ProfileSettings:
    overrides = {name: getattr(args, name, None) for name in vars(defaults)}
    if getattr(args, "k_range", None):
        overrides["ks"] = range(args.k_range[0], args.k_range[1] + 1)
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _load_centers(spark: SparkSession, args: Namespace) -> Centers:
    return center_set(spark.read.parquet(args.centers), args.center_set, DAY_SLOTS)


def _compute_thresholds(
    spark: SparkSession, args: Namespace, centers: Centers
) -> DataFrame:
    assignments_df = assign(spark.read.parquet(args.history), centers)
    return cluster_thresholds(assignments_df, _build_settings(args).rule)
