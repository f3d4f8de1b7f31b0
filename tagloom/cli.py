"""Command-line interface: one subcommand per schedulable job, plus `query` for running reports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module
from pkgutil import iter_modules

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tagloom import queries, schemas
from tagloom.models.hosted import HostedModel
from tagloom.models.service import ModelService
from tagloom.models.stand_ins import COPY_STUB_MODEL, REQUEST_STUB_MODEL
from tagloom.operators.attribution import SheetLocation
from tagloom.operators.prompts import GROUP_TEMPLATE
from tagloom.operators.upsert import RepeatedKey
from tagloom.plans import (
    copywriting,
    daily,
    erasure,
    group_sync,
    landing,
    rematch,
    scheduled,
)
from tagloom.session import build_session
from tagloom.sources.access_log import read_access_log
from tagloom.sources.dataset import Dataset
from tagloom.sources.feed_csv import MalformedFeed
from tagloom.sources.store import Store
from tagloom.sources.table import Table
from tagloom.streaming.jobs import JOBS

logger = logging.getLogger("tagloom")

_ADOPTABLE = ("marketing_groups", "run_status", "customer_tags", "assignment_log")
_USER_ERRORS = (
    MalformedFeed,
    rematch.NoCompletedDay,
    RepeatedKey,
    FileNotFoundError,
    FileExistsError,
    AnalysisException,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in the `queries` package that take `spark` and `data_dir`, keyed by name."""
    modules = (
        import_module(f"{queries.__name__}.{module_info.name}")
        for module_info in iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 0 on success, 1 on failure or rejected input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    try:
        options.run(
            SparkSession.getActiveSession()
            or build_session(f"tagloom {options.command}"),
            options,
        )
    except _USER_ERRORS as error:
        logger.error("%s", error)
        return 1
    except Py4JJavaError as java_error:
        # Spark has already logged the stack trace; the root cause identifies the offending record or file.
        cause = java_error.java_exception
        while cause.getCause():
            cause = cause.getCause()
        logger.error("%s", cause)
        return 1
    return 0


def _init(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialize a store from existing Parquet tables without copying them."""
    Store(spark, options.store).adopt(Dataset(spark, options.data), *options.tables)


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the daily job for one CSV delivery, or for all pending deliveries in a landing folder or a loaded table."""
    store = Store(spark, options.store)
    rules_and_groups = (
        spark.read.schema(schemas.TAG_RULES).parquet(options.rules),
        store.marketing_groups.read(),
    )
    if options.csv:
        daily.run_daily(store, options.csv, *rules_and_groups, options.run_time)
    elif options.table:
        daily.catch_up(
            store,
            spark.read.schema(schemas.FEATURE_FEED).parquet(options.table),
            *rules_and_groups,
        )
    elif rejected := landing.segment_landed_files(
        store, options.landing, *rules_and_groups
    ).refused:
        raise MalformedFeed(f"{len(rejected)} deliveries were refused.")


def _process(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge new sheets from a landing folder and segment its feed if new. Already processed files are skipped."""
    rules_df = spark.read.schema(schemas.TAG_RULES).parquet(options.rules)
    events_df = read_access_log(spark, options.access_log)
    store = Store(spark, options.store)
    location = SheetLocation(options.bucket, options.log_name)
    logger.info(
        "%s",
        scheduled.process_new_files(
            store, options.landing, rules_df, events_df, options.run_time, location
        ),
    )


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase customers from the stored tables and print the stale version folders that still need to be deleted."""
    for folder in erasure.erase_customers(
        Store(spark, options.store), spark.read.parquet(options.ids)
    ).stale:
        print(folder)


def _rematch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rematch the latest completed day against the current groups; also refresh all copy if a model is given."""
    store = Store(spark, options.store)
    if options.endpoint or options.stand_in:
        copywriting.rematch_with_fresh_copy(
            store, _create_model_service(options, COPY_STUB_MODEL), options.run_time
        )
    else:
        rematch.rematch_latest(store, options.run_time)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill assignments for every completed day using the current groups."""
    rematch.backfill_assignments(Store(spark, options.store))


def _sync_groups(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge an edited CSV sheet into the catalogue, and log each changed cell with its author."""
    upload = group_sync.load_sheet(
        spark, options.sheet, options.object_name, options.run_time
    )
    events_df = read_access_log(spark, options.access_log)
    location = SheetLocation(options.bucket, options.log_name)
    if group_sync.sync_groups(
        Store(spark, options.store), upload, events_df, location
    ).refused_uploads:
        raise RepeatedKey(f"{options.sheet} names a group more than once.")


def _refresh_copy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Regenerate marketing copy with a model for the selected groups, or for all groups."""
    service = _create_model_service(options, COPY_STUB_MODEL)
    refreshed_df = copywriting.refresh_copy(
        Store(spark, options.store), service, options.groups, options.template
    )
    refreshed_df.groupBy("outcome").count().show()


def _batch_infer(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run batch inference on JSON requests from a stored table or plain Parquet."""
    table = Table(spark, options.requests)
    requests_df = (
        table.read() if table.exists() else spark.read.parquet(options.requests)
    )
    copywriting.run_batch_inference(
        requests_df,
        options.output,
        _create_model_service(options, REQUEST_STUB_MODEL),
        options.key,
    )


def _answer_requests(spark: SparkSession, options: argparse.Namespace) -> None:
    """Enqueue one request per customer and completed day, and run inference on the pending requests."""
    store = Store(spark, options.store)
    service = _create_model_service(options, REQUEST_STUB_MODEL)
    copywriting.process_customer_requests(
        store, store.customer_tags.read(), store.run_status.read(), service
    )


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that processes new files in the input tables."""
    writer = JOBS[options.job](
        Store(spark, options.store), Dataset(spark, options.data)
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the first rows of a stored table, or export the whole table to plain Parquet."""
    _write_or_show(Store(spark, options.store).table(options.name).read(), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query (see `list`) on a folder of input tables."""
    _write_or_show(named_queries()[options.name](spark, options.data), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=60)


def _create_model_service(
    options: argparse.Namespace, stub_service: ModelService
) -> ModelService:
    if options.stand_in:
        return stub_service
    model = HostedModel(
        options.endpoint,
        options.requests_per_minute,
        token_variable=options.token_variable,
    )
    return model.service(options.edition)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError(
            "the time needs an offset, as in 2025-03-06T06:10+08:00"
        )
    return timestamp


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tagloom", description="Customer tagging and marketing groups on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    now = datetime.now(UTC)

    def add_command(
        name: str, handler: Callable, store: bool = True, timed: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if store:
            subparser.add_argument(
                "--store", required=True, help="the folder of the stored tables"
            )
        if timed:
            subparser.add_argument(
                "--run-time",
                type=_instant,
                default=now,
                help="ISO time with an offset; default now",
            )
        return subparser

    init_parser = add_command("init", _init)
    init_parser.add_argument(
        "--data", required=True, help="a folder with <table>.parquet"
    )
    init_parser.add_argument(
        "--tables", nargs="+", choices=_ADOPTABLE, default=_ADOPTABLE[:1]
    )

    daily_parser = add_command("daily", _daily)
    daily_parser.add_argument(
        "--run-time",
        type=_instant,
        help="for --csv; default: today's unfinished run, or now",
    )
    daily_parser.add_argument(
        "--rules", required=True, help="the tag rules, as Parquet"
    )
    source_group = daily_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--csv", help="one delivery: a file, or a folder of files"
    )
    source_group.add_argument(
        "--landing", help="a folder of delivery=<epoch microseconds> folders"
    )
    source_group.add_argument(
        "--table", help="loaded feed rows with received_at, as Parquet"
    )

    _add_model_options(
        add_command("rematch", _rematch, timed=True), now, required=False
    )
    add_command("backfill", _backfill)

    sync_parser = add_command("sync-groups", _sync_groups)
    sync_parser.add_argument(
        "--run-time",
        type=_instant,
        help="when the sheet was received; default: when its file changed",
    )
    sync_parser.add_argument("--sheet", required=True, help="the CSV file")
    sync_parser.add_argument(
        "--object-name", required=True, help="its name in the bucket"
    )

    process_parser = add_command("process", _process, timed=True)
    process_parser.add_argument(
        "--landing",
        required=True,
        help="a folder with features.csv and uploads/received=<time>",
    )
    process_parser.add_argument(
        "--rules", required=True, help="the tag rules, as Parquet"
    )
    for merge_parser in (sync_parser, process_parser):
        merge_parser.add_argument(
            "--access-log", required=True, help="the exported access log, as JSON lines"
        )
        merge_parser.add_argument("--bucket", default=SheetLocation.bucket)
        merge_parser.add_argument("--log-name", default=SheetLocation.log_name)

    add_command("erase", _erase).add_argument(
        "--ids", required=True, help="Parquet with a cust_uuid column"
    )

    refresh_parser = add_command("refresh-copy", _refresh_copy)
    refresh_parser.add_argument(
        "--groups", nargs="*", default=[], help="group ids; default all"
    )
    refresh_parser.add_argument(
        "--template",
        default=GROUP_TEMPLATE,
        help="the prompt, with {column} for a group's values",
    )
    _add_model_options(refresh_parser, now, required=True)

    infer_parser = add_command("batch-infer", _batch_infer, store=False)
    infer_parser.add_argument(
        "--requests", required=True, help="a table with a key and a request column"
    )
    infer_parser.add_argument("--key", default="request_id")
    infer_parser.add_argument(
        "--output", required=True, help="the folder of the response table"
    )
    _add_model_options(infer_parser, now, required=True)
    _add_model_options(
        add_command("answer-requests", _answer_requests), now, required=True
    )

    follow_parser = add_command("follow", _follow)
    follow_parser.add_argument("job", choices=JOBS)
    follow_parser.add_argument(
        "--data", required=True, help="a folder with <table>.parquet"
    )
    follow_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; default: catch up once",
    )

    show_parser = add_command("show", _show)
    show_parser.add_argument("name", help="the table")
    show_parser.add_argument("--output", help="a new folder for the copy")

    query_parser = add_command("query", _query, store=False)
    query_parser.add_argument("name", choices=named_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="a folder with <table>.parquet"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; default: print the first rows",
    )

    subparsers.add_parser("list", help="Name the queries and say what each does.")
    return parser


def _add_model_options(
    parser: argparse.ArgumentParser, now: datetime, required: bool
) -> None:
    model_group = parser.add_mutually_exclusive_group(required=required)
    model_group.add_argument("--endpoint", help="the URL of a hosted model")
    model_group.add_argument(
        "--stand-in",
        action="store_true",
        help="answer with digests of the prompts, for a trial store",
    )
    parser.add_argument(
        "--requests-per-minute", type=float, default=HostedModel.requests_per_minute
    )
    parser.add_argument(
        "--token-variable",
        help="the executors' environment variable that holds a bearer token",
    )
    parser.add_argument(
        "--edition",
        default=f"{now:%Y%m%d}",
        help="answers are reused within it; default today",
    )
