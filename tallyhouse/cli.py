"""The command line: ingest deliveries, build the models, check them and show the latest days."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import SparkSession

from tallyhouse import paths
from tallyhouse.functions.parsing import TIME_FORMATS
from tallyhouse.ingest.deliveries import Deliveries
from tallyhouse.ingest.loading import describe_refusal, ingest, open_source
from tallyhouse.models.daily_sales import LOOKBACK_DAYS, get_latest_days
from tallyhouse.models.relations import DAILY_SALES
from tallyhouse.plans.build import build_models
from tallyhouse.plans.sales_run import RunSettings, check_warehouse, run_sales
from tallyhouse.plans.withdrawal import Batch, roll_back_batch
from tallyhouse.quality import fact_gate
from tallyhouse.sources.compaction import TARGET_FILE_BYTES, compact
from tallyhouse.sources.exports import EXPORTED_LINES, LOOKBACK, export_changes
from tallyhouse.sources.raw_table import RawTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.customers import CustomerHistoryStream
from tallyhouse.streaming.ingest import IngestStream, LoadMonitorStream
from tallyhouse.streaming.landing import CsvLanding, LineLanding
from tallyhouse.streaming.sales import DailySalesStream, LateLineStream, NetSalesStream

logger = logging.getLogger(__name__)

_STREAM_JOBS = {
    job.name: job
    for job in (
        IngestStream,
        LoadMonitorStream,
        DailySalesStream,
        NetSalesStream,
        LateLineStream,
        CustomerHistoryStream,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a batch was rejected or a check failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(options.log_level)
    warehouse = Warehouse(
        _get_or_create_session(), options.warehouse, options.namespace
    )
    try:
        succeeded = options.command(warehouse, options)
    except FileNotFoundError as exc:
        logger.error("There is nothing to ingest at %s", exc)
        succeeded = False
    return 0 if succeeded else 1


def _get_or_create_session() -> SparkSession:
    """Return the active SparkSession, or create one with a persistent Hive catalog."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName("tallyhouse")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .enableHiveSupport()
        .getOrCreate()
    )


def _cmd_run(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    return run_sales(
        warehouse, _build_run_settings(options), _build_source(warehouse, options)
    ).succeeded


def _cmd_ingest(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    return ingest(
        warehouse, _build_source(warehouse, options), options.reload
    ).succeeded


def _cmd_build(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    build_models(warehouse, options.lookback_days, options.full_refresh)
    return True


def _cmd_check(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    check_results = check_warehouse(warehouse, _build_run_settings(options))
    for result in check_results:
        result.rows.show(result.rows.count(), truncate=False)
    return all(result.passed for result in check_results)


def _cmd_report(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    fact_table = warehouse.table(DAILY_SALES)
    if not fact_table.exists():
        logger.error("%s has not been built yet", fact_table.name)
        return False
    get_latest_days(fact_table.read(), options.days).show(options.days)
    return True


def _cmd_describe(warehouse: Warehouse, _: argparse.Namespace) -> bool:
    for table in warehouse.stored_tables():
        print(f"{table.name}: {table.relation.description or ''}")
        descriptions = table.column_descriptions()
        for column, data_type in table.read().dtypes:
            print(
                f"  {column:<16} {data_type:<14} {descriptions[column] or ''}".rstrip()
            )
    return True


def _cmd_stream(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    job = _STREAM_JOBS[options.job](warehouse)
    landing_cls = CsvLanding if isinstance(job, IngestStream) else LineLanding
    landing = landing_cls(warehouse.spark, options.landing, options.files_per_batch)
    job.start(landing.stream(), options.every).awaitTermination()
    return True


def _cmd_refusals(warehouse: Warehouse, _: argparse.Namespace) -> bool:
    rejected_df = RawTable(warehouse).log().where("outcome = 'refused'")
    for batch in rejected_df.orderBy(
        "load_date", "source", "load_id"
    ).toLocalIterator():
        print(describe_refusal(batch))
    return True


def _cmd_withdraw(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    roll_back_batch(
        warehouse, Batch(options.load_date, options.source, options.load_id)
    )
    return True


def _cmd_compact(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    compact(RawTable(warehouse), options.target_bytes)
    return True


def _cmd_export(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    export_run = export_changes(warehouse, timedelta(days=options.lookback_days))
    print(f"Stored export_run {export_run} in {warehouse.table(EXPORTED_LINES).name}")
    return True


def _cmd_unused(warehouse: Warehouse, _: argparse.Namespace) -> bool:
    for table in warehouse.stored_tables():
        for folder in table.unused_folders():
            print(folder)
    return True


def _build_source(warehouse: Warehouse, options: argparse.Namespace) -> Deliveries:
    spark, path = warehouse.spark, options.source
    if options.batch_per == "source" or not paths.exists(spark, path):
        now = datetime.combine(options.today, datetime.now().time())
        deliveries = open_source(
            spark, path, options.allow_synthetic, options.synthetic_rows, now
        )
    elif options.batch_per == "file":
        deliveries = Deliveries.from_files(spark, path, options.today)
    else:
        deliveries = Deliveries.from_nightly_folders(spark, path)
    formats = [fmt for fmt in TIME_FORMATS if fmt.name in options.time_format]
    return deliveries.with_spellings(formats, options.null_value)


def _build_run_settings(options: argparse.Namespace) -> RunSettings:
    setting_fields = RunSettings.__annotations__
    return RunSettings(
        **{
            name: value
            for name, value in vars(options).items()
            if name in setting_fields
        }
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    add = common_parser.add_argument
    add("--warehouse", required=True, help="the folder that holds the tables")
    add("--namespace", default="analytics", help="the prefix of the layers' databases")
    add(
        "--today",
        type=date.fromisoformat,
        default=date.today(),
        help="the night of this run",
    )
    add("--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"])

    source_parser = argparse.ArgumentParser(add_help=False)
    add = source_parser.add_argument
    add("source", help="a CSV file or a folder of them")
    add(
        "--batch-per",
        choices=["source", "file", "night"],
        default="source",
        help="what loads wholly or not at all; a night is a load_date=YYYY-MM-DD subfolder",
    )
    add(
        "--time-format",
        action="append",
        default=[],
        choices=[fmt.name for fmt in TIME_FORMATS],
        help="a spelling of times to accept besides ISO 8601; repeatable",
    )
    add(
        "--null-value",
        action="append",
        default=[],
        help="text that means null; repeatable",
    )
    add(
        "--allow-synthetic",
        action="store_true",
        help="invent lines if the source is absent",
    )
    add("--synthetic-rows", type=int, default=5000, help="how many lines to invent")

    models_parser = argparse.ArgumentParser(add_help=False)
    add = models_parser.add_argument
    add("--full-refresh", action="store_true", help="recompute every day of the fact")
    add("--lookback-days", type=int, default=LOOKBACK_DAYS, help="the late-data window")

    checks_parser = argparse.ArgumentParser(add_help=False)
    add = checks_parser.add_argument
    add(
        "--recent-days",
        type=int,
        default=fact_gate.RECENT_DAYS,
        help="the fact's greatest age",
    )
    add(
        "--reconciled-days",
        type=int,
        default=fact_gate.RECONCILED_DAYS,
        help="days to reconcile",
    )
    add(
        "--revenue-tolerance",
        type=Decimal,
        default=fact_gate.REVENUE_TOLERANCE,
        help="per day",
    )

    parser = argparse.ArgumentParser("tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, handler, parents, help_text in (
        (
            "run",
            _cmd_run,
            [source_parser, models_parser, checks_parser],
            "ingest, build and check",
        ),
        (
            "ingest",
            _cmd_ingest,
            [source_parser],
            "clean, validate and append deliveries",
        ),
        ("build", _cmd_build, [models_parser], "bring the models up to date"),
        ("check", _cmd_check, [checks_parser], "test the stored models"),
        ("report", _cmd_report, [], "show the latest days of the fact"),
        (
            "describe",
            _cmd_describe,
            [],
            "show the stored tables with their columns and descriptions",
        ),
        (
            "stream",
            _cmd_stream,
            [],
            "run a streaming job on the files that arrive in a folder",
        ),
        ("refusals", _cmd_refusals, [], "list every refused batch with its problems"),
        (
            "withdraw",
            _cmd_withdraw,
            [],
            "take a loaded batch back out of the raw table and the fact",
        ),
        ("compact", _cmd_compact, [], "merge the raw table's small files"),
        (
            "export",
            _cmd_export,
            [],
            "store the line versions that no earlier export has",
        ),
        (
            "unused",
            _cmd_unused,
            [],
            "list the folders that no table points at any more",
        ),
    ):
        subparsers.add_parser(
            name, parents=[common_parser, *parents], help=help_text
        ).set_defaults(command=handler)
    subparsers.choices["ingest"].add_argument(
        "--reload",
        action="store_true",
        help="also append batches that were loaded before",
    )
    subparsers.choices["report"].add_argument(
        "--days", type=int, default=10, help="how many to show"
    )
    add = subparsers.choices["withdraw"].add_argument
    add("load_date", type=date.fromisoformat, help="the batch's night")
    add("source", help="the batch's source, as the load log spells it")
    add(
        "--load-id",
        help="only what this load appended, if the batch was loaded in several",
    )
    add = subparsers.choices["compact"].add_argument
    add(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the file size to aim for",
    )
    add = subparsers.choices["export"].add_argument
    add(
        "--lookback-days",
        type=float,
        default=LOOKBACK.days,
        help="how late a version may arrive",
    )
    add = subparsers.choices["stream"].add_argument
    add("job", choices=_STREAM_JOBS)
    add(
        "landing",
        help="the folder to watch: CSV files for ingest, Parquet lines for the others",
    )
    add(
        "--every",
        help='an interval such as "5 minutes"; without it, stop once caught up',
    )
    add("--files-per-batch", type=int, help="the most files to take at a time")
    return parser
