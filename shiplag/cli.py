"""Command-line interface with one subcommand per job, all operating on a single workspace directory."""

import argparse
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import functions as F

from shiplag.plans.intake import audit_history, run_intake
from shiplag.plans.lifecycle import explore, prepare_feed, run_lifecycle, summarise
from shiplag.plans.score import run_scoring
from shiplag.plans.update import run_update
from shiplag.plans.version_logs import version_history
from shiplag.plans.workspace import Workspace
from shiplag.schemas import BATCH_NO, SHOP_EXPORT_SCHEMAS
from shiplag.session import build_session
from shiplag.settings import Settings, load_settings
from shiplag.sources.csv import write_csv
from shiplag.sources.tables import CsvExports, read_order_records
from shiplag.streaming.inbox import FileStreamSource
from shiplag.streaming.orders import retrain_on_batches, take_in_batches

ROWS_SHOWN = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job. On missing or invalid input, print a one-line error and return exit code 1."""
    args = _parser().parse_args(argv)
    try:
        settings = load_settings(args.settings) if args.settings else Settings()
        args.job(Workspace(build_session(), args.workspace, settings), args)
    except (OSError, ValueError) as exc:
        print(f"shiplag: {exc}", file=sys.stderr)
        return 1
    return 0


def _run_prepare(workspace: Workspace, args: argparse.Namespace) -> None:
    """Build the labelled order table from the shop's CSV exports and cut its new orders into batches."""
    prepare_feed(workspace, _build_csv_exports(args), args.mask_rate)
    print(workspace.feed_path)


def _run_explore(workspace: Workspace, args: argparse.Namespace) -> None:
    """Write the exploration report."""
    metrics_df = explore(workspace, args.source, args.report_name, args.top_segments)
    metrics_df.orderBy("section", "figure").show(ROWS_SHOWN, truncate=False)


def _run_update(workspace: Workspace, args: argparse.Namespace) -> None:
    """Take in the next batch and train a new model version."""
    feed_df = read_order_records(workspace.spark, args.feed or workspace.feed_path)
    job = run_intake if args.no_training else run_update
    batch_no = job(workspace, feed_df, max_batches=None if args.all else 1)
    if batch_no is None:
        print("No batch is pending.")
        return
    history_df = audit_history(workspace)
    if not args.no_training:
        history_df = history_df.join(version_history(workspace), BATCH_NO, "left")
    history_df.filter(F.col(BATCH_NO) == batch_no).show(truncate=False, vertical=True)


def _run_follow(workspace: Workspace, args: argparse.Namespace) -> None:
    """Update from whole batches as they arrive in a folder."""
    source = FileStreamSource(
        args.inbox, workspace.path("stream_checkpoint"), interval=args.interval
    )
    job = take_in_batches if args.no_training else retrain_on_batches
    job(source, workspace).awaitTermination()


def _run_score(workspace: Workspace, args: argparse.Namespace) -> None:
    """Predict long deliveries for a CSV file of orders, with the best model version."""
    print(run_scoring(workspace, args.requests, multiline=not args.single_line).path)


def _run_summary(workspace: Workspace, args: argparse.Namespace) -> None:
    """Summarise the logs and the model registry."""
    summarise(workspace, args.history, args.registry).show(
        ROWS_SHOWN, truncate=False, vertical=True
    )


def _run_export(workspace: Workspace, args: argparse.Namespace) -> None:
    """Write the accumulated training table as CSV, in purchase time order."""
    accumulated_df = workspace.accumulated.read(workspace.committed_batch())
    path = workspace.path("accumulated.csv")
    if accumulated_df is None:
        raise FileNotFoundError(f"No batch has been taken in at {workspace.root}")
    write_csv(
        accumulated_df.orderBy(
            F.asc_nulls_last(workspace.settings.quality.time_column)
        ),
        path,
    )
    print(path)


def _run_lifecycle(workspace: Workspace, args: argparse.Namespace) -> None:
    """Prepare, explore, update on every batch, score and summarise."""
    run_lifecycle(workspace, _build_csv_exports(args), args.requests).summary.show(
        truncate=False, vertical=True
    )


def _build_csv_exports(args: argparse.Namespace) -> CsvExports:
    return CsvExports(args.exports, dict(args.file), args.multiline)


def _parse_file_override(text: str) -> tuple[str, str]:
    table, _, filename = text.partition("=")
    if table not in SHOP_EXPORT_SCHEMAS or not filename:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=NAME with a table out of {', '.join(SHOP_EXPORT_SCHEMAS)}"
        )
    return table, filename


def _add_export_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("exports", help="folder with the seven CSV exports")
    add_repeatable = partial(parser.add_argument, action="append", default=[])
    add_repeatable(
        "--file",
        type=_parse_file_override,
        metavar="TABLE=NAME",
        help="an export's own file name",
    )
    add_repeatable(
        "--multiline",
        choices=SHOP_EXPORT_SCHEMAS,
        metavar="TABLE",
        help="an export whose fields may hold line breaks",
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shiplag", description="Order analytics and long-delivery prediction."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Callable[[Workspace, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "workspace", help="folder for the tables, models, logs and reports"
        )
        subparser.add_argument(
            "--settings", help="TOML file that overrides the default settings"
        )
        subparser.set_defaults(job=job)
        return subparser

    prepare_parser = add_command("prepare", _run_prepare)
    _add_export_arguments(prepare_parser)
    prepare_parser.add_argument(
        "--mask-rate",
        type=float,
        default=0.0,
        help="share of some columns to blank at random",
    )

    explore_parser = add_command("explore", _run_explore)
    explore_parser.add_argument(
        "--source", help="order records to explore instead of the workspace's feed"
    )
    explore_parser.add_argument("--report-name", default="exploration")
    explore_parser.add_argument("--top-segments", type=int, default=15)

    update_parser = add_command("update", _run_update)
    update_parser.add_argument(
        "--feed", help="batched order records to read instead of the workspace's feed"
    )
    update_parser.add_argument(
        "--all", action="store_true", help="take in every pending batch"
    )

    follow_parser = add_command("follow", _run_follow)
    follow_parser.add_argument("inbox", help="folder in which Parquet files arrive")
    follow_parser.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )

    score_parser = add_command("score", _run_score)
    score_parser.add_argument("requests", help="CSV file or folder to score")
    score_parser.add_argument(
        "--single-line",
        action="store_true",
        help="no field holds a line break, so files can be split",
    )

    summary_parser = add_command("summary", _run_summary)
    summary_parser.add_argument(
        "--history", help="logs to read instead of the workspace's"
    )
    summary_parser.add_argument(
        "--registry", help="registry to read instead of the workspace's"
    )

    add_command("export", _run_export)

    lifecycle_parser = add_command("lifecycle", _run_lifecycle)
    _add_export_arguments(lifecycle_parser)
    lifecycle_parser.add_argument("requests", help="CSV file or folder to score")

    for ingest_parser in (update_parser, follow_parser):
        ingest_parser.add_argument(
            "--no-training",
            action="store_true",
            help="only check, clean and merge the data",
        )
    return parser
