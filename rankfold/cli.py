"""Run the study, or one of its stages. Every command resumes from what its output folder holds."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rankfold.models import LEARNERS
from rankfold.operators.folds import FoldConfig
from rankfold.operators.portfolios import WEIGHTINGS, PortfolioConfig
from rankfold.plans.characteristics import store_csv_delivery, store_spliced
from rankfold.plans.landing import describe, land_sources
from rankfold.plans.panel import PanelOptions
from rankfold.plans.study import lag_folder, report_period, run_study
from rankfold.session import start_session
from rankfold.settings import EARLY_WINDOW, STUDY_WINDOW, DateWindow
from rankfold.sources import RawTables
from rankfold.sources.csv_files import CsvLines
from rankfold.storage import Workspace

_COMMANDS = {
    "land": "store returns, CSV characteristics, macro predictors, the risk-free rate and the market",
    "splice": "continue the first vendor's characteristics with the second vendor's signals",
    "study": "run everything: land, splice, build panels, refit the models yearly and report",
    "report": "write the reports again from stored predictions, fitting nothing",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rankfold", description=__doc__)
    add_arg = parser.add_argument
    add_arg(
        "command",
        choices=_COMMANDS,
        help="; ".join(f"{name}: {text}" for name, text in _COMMANDS.items()),
    )
    add_arg("--data", required=True, help="folder of the raw tables")
    add_arg(
        "--out",
        required=True,
        help="output folder, on storage that all executors share",
    )
    add_arg(
        "--start",
        type=date.fromisoformat,
        default=STUDY_WINDOW.start,
        help="first day of the sample",
    )
    add_arg(
        "--end",
        type=date.fromisoformat,
        nargs="+",
        default=[EARLY_WINDOW.end, STUDY_WINDOW.end],
        help="last days",
    )
    add_arg("--models", nargs="+", choices=LEARNERS, default=list(LEARNERS))
    add_arg(
        "--characteristics",
        nargs="+",
        help="the characteristics to use, in order (default: every numeric column)",
    )
    add_arg(
        "--min-stocks",
        type=int,
        default=PanelOptions.min_stocks,
        help="months with fewer stocks are dropped",
    )
    add_arg(
        "--first-test-year",
        type=int,
        help="default: the year after the training and validation years",
    )
    add_arg(
        "--train-years",
        type=int,
        default=FoldConfig.train_years,
        help="training years of the first fold",
    )
    add_arg("--validation-years", type=int, default=FoldConfig.validation_years)
    add_arg(
        "--weighting",
        choices=WEIGHTINGS,
        default=PortfolioConfig.weighting,
        help="of the stocks in a bucket",
    )
    add_arg(
        "--buckets",
        type=int,
        default=PortfolioConfig.n_buckets,
        help="how many to sort the stocks into",
    )
    add_arg("--long", type=int, help="the bucket to buy (default: the highest)")
    add_arg(
        "--short", type=int, default=PortfolioConfig.short, help="the bucket to sell"
    )
    add_arg(
        "--csv",
        help="folder of the first vendor's CSV files, to use in place of its tables",
    )
    add_arg(
        "--signal-lag",
        type=int,
        default=0,
        help="months by which to delay the second vendor's signals",
    )
    add_arg(
        "--skip-landing", action="store_true", help="use the landed tables as they are"
    )
    add_arg(
        "--recompute",
        action="store_true",
        help="refit models even if their predictions are stored",
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    """Run a command and return its summary DataFrames."""
    raw = RawTables(spark, args.data)
    workspace = Workspace(spark, args.out)
    windows = [DateWindow(args.start, end) for end in args.end]
    portfolio = PortfolioConfig(args.buckets, args.weighting, args.long, args.short)
    if args.csv:
        raw.characteristic_lines = CsvLines(spark, args.csv)
    if args.command == "land":
        window = DateWindow(args.start, max(args.end))
        return [
            describe(
                land_sources(
                    raw, workspace, window, characteristics=args.characteristics
                )
            )
        ]
    if args.command == "report":
        report_args = args.models, portfolio, args.signal_lag
        return [
            report_period(raw, workspace, window, *report_args).summary
            for window in windows
        ]
    if args.csv:
        raw.characteristics = store_csv_delivery(
            raw.characteristic_lines, workspace, args.characteristics
        )
    if args.command == "splice":
        lag_workspace = lag_folder(workspace, args.signal_lag)
        store_spliced(raw, lag_workspace, lag_months=args.signal_lag)
        return [lag_workspace.table("splice_coverage").read()]
    summary_df = run_study(
        raw,
        workspace,
        windows,
        args.models,
        options=PanelOptions(
            characteristics=args.characteristics, min_stocks=args.min_stocks
        ),
        rule=FoldConfig(
            args.train_years,
            args.validation_years,
            first_test_year=args.first_test_year,
        ),
        portfolio=portfolio,
        signal_lag=args.signal_lag,
        skip_landing=args.skip_landing,
        recompute=args.recompute,
    )
    return [summary_df]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rankfold").setLevel(logging.INFO)
    for summary_df in run(SparkSession.getActiveSession() or start_session(), args):
        summary_df.show(200, truncate=False)
