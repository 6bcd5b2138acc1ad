"""The command line: ``python -m riskframe <command>``. Each command runs one job of the library."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from riskframe.features.one_hot import MAX_LEVELS
from riskframe.jobs.backtest import run_backtest
from riskframe.jobs.comparison import run_comparison, run_search
from riskframe.jobs.exploration import run_exploration
from riskframe.jobs.portfolio import run_portfolio_risk
from riskframe.jobs.scoring import run_scoring
from riskframe.jobs.training import OUTLIER_SCOPES, TrainingOptions, run_training
from riskframe.lending import OUTLIER_BOUNDS
from riskframe.models.boosting import BoostingSettings
from riskframe.models.forest import ForestSettings
from riskframe.models.tuning import BOOSTING_SPACE, FOREST_SPACE
from riskframe.plans.catalog import get_named_queries
from riskframe.reporting import log
from riskframe.session import build_session
from riskframe.sources import csv_files
from riskframe.sources.tables import (
    DEFAULT_BATCH_LIMIT,
    infer_csv_layout,
    read_data,
    stream_parquet,
)
from riskframe.streaming.ingest import LoanIngestTable
from riskframe.streaming.scoring import start_scoring

MAX_DISPLAY_ROWS = 60
SEARCH_SPACES = {
    "boosting": (BoostingSettings, BOOSTING_SPACE),
    "forest": (ForestSettings, FOREST_SPACE),
}


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train boosted trees on a table or on CSV files, and measure them."""
    options = TrainingOptions(
        target=args.target,
        classes=None if args.classes is None else tuple(args.classes),
        key=args.key,
        train_share=args.train_share,
        bounds=_resolve_outlier_bounds(args),
        outlier_scope=args.outlier_scope,
        trees=BoostingSettings(
            **{each.name: getattr(args, each.name) for each in fields(BoostingSettings)}
        ),
        model_path=args.model,
        show_samples=args.show_samples,
    )
    return run_training(spark, args.data, options).metrics


def score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a table or CSV files with a saved model."""
    return run_scoring(spark, args.model, args.data, _resolve_outlier_bounds(args))


def explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the statistics, frequencies, histograms and correlations of a loan history."""
    return run_exploration(spark, args.data, args.report)["field_overview"]


def compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare a network, boosted trees and a random forest on a loan history."""
    return run_comparison(
        read_data(spark, args.data), args.report, max_levels=args.max_levels
    )


def search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune a tree model by cross-validated random search, and save the best."""
    settings, space = SEARCH_SPACES[args.learner]
    loans = read_data(spark, args.data)
    base = settings(seed=args.seed)
    return run_search(
        loans, args.model, base, space, args.trials, args.folds, args.max_levels
    ).trials


def portfolio(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Total the expected charge-offs of the running loans by grade, and write each loan's probability."""
    return run_portfolio_risk(read_data(spark, args.data), args.table)


def backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score each year's loans by a model of the earlier years, and write each loan's probability."""
    return run_backtest(read_data(spark, args.data), args.table)


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV exports of loans into a new typed table. The result is the malformed records."""
    _, malformed = csv_files.load_files(
        spark, args.data, args.table, infer_csv_layout(spark, args.data)
    )
    return malformed


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take in the CSV exports, in the standard loan layout, that have arrived since the last run."""
    intake = LoanIngestTable(spark, args.table)
    reader = spark.readStream.options(**DEFAULT_BATCH_LIMIT)
    layout = replace(csv_files.LOAN_LAYOUT, checks_headers=True)
    intake.start(
        csv_files.stream_files(reader, args.data, layout), args.interval
    ).awaitTermination()
    return intake.ledger()


def score_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the loan versions that have arrived in a parquet folder since the last run."""
    start_scoring(
        stream_parquet(spark, args.data), args.model, args.table, args.interval
    ).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of tables."""
    return get_named_queries()[args.name](spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Credit-risk analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the named queries.").set_defaults(job=None)

    def add(job: Callable, *paths: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for path in paths:
            command.add_argument(f"--{path}", required=True, metavar="PATH")
        command.add_argument(
            "--output",
            metavar="PATH",
            help="write the result as parquet instead of showing it",
        )
        return command

    training = add(train, "data")
    scoring = add(score, "model", "data")
    _add_training_options(training)
    for command in (training, scoring):
        choice = command.add_mutually_exclusive_group()
        choice.add_argument(
            "--bound",
            action="append",
            type=_bound,
            metavar="COLUMN=MAX",
            help="replaces the defaults",
        )
        choice.add_argument("--keep-outliers", action="store_true")

    add(explore, "data", "report")
    searching = add(search, "data", "model")
    for command in (add(compare, "data", "report"), searching):
        command.add_argument(
            "--max-levels",
            type=int,
            default=MAX_LEVELS,
            help="the most levels to one-hot encode",
        )
    searching.add_argument("learner", choices=SEARCH_SPACES)
    for name, default in (
        ("trials", 60),
        ("folds", 3),
        ("seed", BoostingSettings.seed),
    ):
        searching.add_argument(
            f"--{name}", type=int, default=default, help="default: %(default)s"
        )

    for job in (portfolio, backtest, load):
        add(job, "data", "table")
    for command in (
        add(ingest, "data", "table"),
        add(score_feed, "model", "data", "table"),
    ):
        command.add_argument(
            "--interval",
            help="keep running and look for more at this interval, e.g. '1 minute'",
        )
    add(query, "data").add_argument("name", choices=get_named_queries(), metavar="name")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(arguments)
    if args.job is None:
        for name, function in get_named_queries().items():
            print(f"{name}: {function.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.job(build_session(f"riskframe-{args.job.__name__}"), args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"riskframe: {error}\n")
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS)


def _add_training_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--model",
        metavar="PATH",
        help="save the model here, superseding an earlier one",
    )
    command.add_argument(
        "--classes",
        nargs="*",
        help="the values of the target to tell apart; none means all",
    )
    command.add_argument(
        "--outlier-scope", choices=OUTLIER_SCOPES, default=TrainingOptions.outlier_scope
    )
    command.add_argument(
        "--show-samples", action="store_true", help="show ten test predictions"
    )
    defaults = {
        name: getattr(TrainingOptions, name)
        for name in ("target", "key", "train_share")
    }
    for name, default in (
        defaults | {each.name: each.default for each in fields(BoostingSettings)}
    ).items():
        option = f"--{name.replace('_', '-')}"
        command.add_argument(
            option, type=type(default), default=default, help="default: %(default)s"
        )


def _bound(text: str) -> tuple[str, float]:
    try:
        column, limit = text.rsplit("=", 1)
        return column, float(limit)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text} is not a column and its largest value, such as dti=50"
        ) from None


def _resolve_outlier_bounds(args: argparse.Namespace) -> dict[str, float]:
    return {} if args.keep_outliers else dict(args.bound or OUTLIER_BOUNDS)
