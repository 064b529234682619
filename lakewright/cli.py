"""Land, validate, join and publish delivered files with Spark, and report on the resulting tables."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewright import schemas
from lakewright.operators.flatten import MAX_COLUMNS
from lakewright.plans.booking import queries as booking_queries
from lakewright.plans.booking.layers import PUBLISHED_SCHEMA, run_group_booking
from lakewright.plans.categories import queries as category_queries
from lakewright.plans.categories.documents import DOCUMENT_VERSION_KEY
from lakewright.plans.categories.flatten import flatten_folder
from lakewright.plans.shop import queries as shop_queries
from lakewright.plans.video import queries as video_queries
from lakewright.plans.video.cleanse import cleanse_statistics, compact_statistics
from lakewright.plans.video.raw_files import RawFileCleanser, register_raw_statistics
from lakewright.plans.video.statistics import REGIONS
from lakewright.plans.warehouse import queries as warehouse_queries
from lakewright.plans.warehouse.config import WarehouseConfig
from lakewright.plans.warehouse.load import OnBadFile, load_new_files
from lakewright.session import build_session
from lakewright.sinks.catalog import describe_table
from lakewright.sinks.folders import WriteMode
from lakewright.sinks.publication import RETAINED_PUBLICATIONS, publish_folder
from lakewright.sources.files import stream_files
from lakewright.sources.tables import (
    create_empty_dataframe,
    read_parquet,
    stream_parquet,
)
from lakewright.streaming import booking, categories, shop, video
from lakewright.streaming.job import StreamJob

Query = Callable[[SparkSession, str], DataFrame]

# Streaming jobs whose only input is one Parquet folder, with the schema of that input.
SINGLE_INPUT_STREAMS = {
    "stream-movement-dedup": (booking.MovementDedup, schemas.BOOKING_MOVEMENTS),
    "stream-hourly-error-rate": (booking.HourlyErrorRate, schemas.BOOKING_MOVEMENTS),
    "stream-request-state": (booking.RequestState, schemas.BOOKING_MOVEMENTS),
    "stream-request-sessions": (booking.RequestSessions, schemas.BOOKING_MOVEMENTS),
    "stream-cleanse-statistics": (video.BookmarkedCleansing, schemas.VIDEO_STATISTICS),
    "stream-daily-totals": (video.DailyTotals, schemas.VIDEO_STATISTICS),
}


class JobFailedError(Exception):
    """Raised when a job finishes unsuccessfully and should be reported to the scheduler as failed."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command specified in ``argv`` and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakewright").setLevel(logging.INFO)
    try:
        args.run(build_session(f"lakewright {args.command}"), args)
    except JobFailedError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def queries() -> dict[str, Query]:
    """Return the reports, checks and models that run on a folder of input tables, keyed by name."""
    modules = (
        booking_queries,
        warehouse_queries,
        shop_queries,
        category_queries,
        video_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each command's help text is the docstring of its handler or job class."""
    parser = ArgumentParser(prog="lakewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, doc_source: object = None, **required_options: str
    ) -> ArgumentParser:
        doc = inspect.getdoc(doc_source or handler)
        subparser = subparsers.add_parser(
            name,
            help=doc.partition("\n")[0],
            description=doc,
            formatter_class=RawDescriptionHelpFormatter,
        )
        for option, help_text in required_options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        subparser.set_defaults(run=handler)
        return subparser

    _add_batch_jobs(add_command)
    _add_streams(add_command)

    query = add_command(
        "query", _query, data_dir="folder that holds each input table as <name>.parquet"
    )
    query.add_argument(
        "name", choices=queries(), metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    query.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(function)}"
        for name, function in queries().items()
    )
    return parser


def _add_batch_jobs(add_command: Callable[..., ArgumentParser]) -> None:
    exports = {
        name: f"folder of CSV files with the {name}"
        for name in ("requests", "movements", "airports")
    }
    job = add_command(
        "group-booking",
        _group_booking,
        **exports,
        lake="folder of the layers",
        table="table to replace",
    )
    job.add_argument(
        "--files", type=int, help="number of files per curated and functional folder"
    )

    job = add_command(
        "publish", _publish, folder="folder of Parquet files", table="table to replace"
    )
    job.add_argument(
        "--schema",
        help="columns such as 'id bigint, day date'; by default those of the group bookings",
    )
    job.add_argument(
        "--keep",
        type=int,
        default=RETAINED_PUBLICATIONS,
        help="number of publications to keep",
    )

    job = add_command(
        "warehouse-load",
        _warehouse_load,
        config="JSON file with the folders and tables",
    )
    job.add_argument(
        "--on-bad-file", choices=list(map(str, OnBadFile)), default=OnBadFile.ROLL_BACK
    )

    job = add_command(
        "cleanse-statistics",
        _cleanse,
        source_table="raw table, partitioned by region",
        target="folder",
    )
    job.add_argument("--regions", nargs="+", default=REGIONS)
    job.add_argument("--files", type=int, help="number of files per region")

    job = add_command(
        "cleanse-raw-files",
        _cleanse_files,
        target="folder for the cleansed and the broken records",
    )
    job.add_argument(
        "--csv-folder", help="folder of region=<code> folders of CSV files"
    )
    job.add_argument(
        "--source-table",
        help="catalog table of that folder; it is registered if both are given",
    )
    job.add_argument("--regions", nargs="+", default=REGIONS)
    job.add_argument(
        "--trim",
        action="store_true",
        help="ignore white space around numbers and flags",
    )

    job = add_command(
        "compact-statistics", _compact, folder="folder of cleansed statistics"
    )
    job.add_argument("--max-rows-per-file", type=int, default=100_000)

    job = add_command(
        "flatten-categories",
        _flatten,
        folder="folder of JSON documents",
        table="table to write",
    )
    _add_category_options(job)
    job.add_argument(
        "--partition-by", nargs="+", help="partition columns, such as region"
    )
    job.add_argument(
        "--fail-on-unreadable",
        action="store_true",
        help="write nothing if a document is unreadable",
    )


def _add_streams(add_command: Callable[..., ArgumentParser]) -> None:
    def add_stream(
        name: str, handler: Callable, job_type: type[StreamJob], **required_options: str
    ) -> ArgumentParser:
        subparser = add_command(
            name,
            handler,
            job_type,
            **required_options,
            root="folder for the job's tables and checkpoint",
        )
        subparser.add_argument(
            "--every",
            help="keep running, with a batch at an interval such as '1 minute'",
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="most input files that one batch takes"
        )
        return subparser

    input_help = "folder in which Parquet files arrive"
    for name, (job_type, _) in SINGLE_INPUT_STREAMS.items():
        add_stream(name, _single_input_stream, job_type, input=input_help)

    inputs = {
        "requests": input_help,
        "movements": input_help,
        "airports": "Parquet airport list",
    }
    add_stream(
        "stream-group-booking",
        _group_booking_stream,
        booking.GroupBookingStream,
        **inputs,
    )

    inputs = {
        "input": input_help,
        "products": "Parquet products",
        "territories": "Parquet territories",
    }
    add_stream("stream-daily-revenue", _revenue_stream, shop.DailyRevenue, **inputs)

    job = add_stream(
        "stream-sales-files",
        _sales_stream,
        shop.SalesFileStaging,
        input="folder in which CSV files arrive",
    )
    job.add_argument(
        "--ledger", help="Parquet ledger of the files that were loaded before"
    )

    inputs = {
        "input": "folder in which JSON documents arrive",
        "table": "table to write",
    }
    _add_category_options(
        add_stream(
            "stream-categories", _category_stream, categories.CategoryArrivals, **inputs
        )
    )


def _add_category_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--mode", choices=list(map(str, WriteMode)), default=WriteMode.APPEND
    )
    parser.add_argument("--target", help="folder for a new table's Parquet files")
    parser.add_argument(
        "--evolving-schema",
        action="store_true",
        help="take the columns from the documents",
    )
    parser.add_argument(
        "--max-columns",
        type=int,
        default=MAX_COLUMNS,
        help="further members go to a map column",
    )


def _get_category_options(args: Namespace) -> dict:
    return {
        "path": args.target,
        "evolving": args.evolving_schema,
        "max_columns": args.max_columns,
    }


def _group_booking(spark: SparkSession, args: Namespace) -> None:
    """Process the booking exports through the landing, curated and functional layers, and publish the result."""
    folders = (args.requests, args.movements, args.airports)
    published_df = run_group_booking(
        spark, *folders, args.lake, args.table, files=args.files
    )
    print(f"{args.table}: {published_df.count()} rows")


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Replace a table with a folder's Parquet files using a declared schema. Do nothing if there are no files."""
    schema = StructType.fromDDL(args.schema) if args.schema else PUBLISHED_SCHEMA
    if publish_folder(spark, args.folder, args.table, schema, args.keep):
        print(f"{args.table}: {spark.table(args.table).count()} rows")
    else:
        print(f"{args.folder} holds no Parquet files; {args.table} is unchanged")


def _warehouse_load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files not yet in the ledger into the warehouse, enforcing types, keys and referential integrity."""
    load = load_new_files(
        spark,
        WarehouseConfig.from_json(Path(args.config).read_text()),
        args.on_bad_file,
    )
    load.table_report().show(truncate=False)
    if load.faulty_files:
        for title, df in {
            "refused files": load.refused_files(),
            **load.findings(),
        }.items():
            print(f"{title}:")
            df.show(truncate=60)
    if load.rolled_back:
        raise JobFailedError(
            f"nothing was loaded because of {load.faulty_files} bad files"
        )


def _cleanse(spark: SparkSession, args: Namespace) -> None:
    """Append the raw video statistics of some regions to a typed Parquet folder, partitioned by region."""
    cleansed_df = cleanse_statistics(
        spark, args.source_table, args.target, args.regions, files=args.files
    )
    cleansed_df.groupBy("region").count().show()


def _cleanse_files(spark: SparkSession, args: Namespace) -> None:
    """Cleanse unprocessed raw CSV files of video statistics, and quarantine invalid records."""
    if not (args.csv_folder or args.source_table):
        raise JobFailedError("name the raw files with --csv-folder or --source-table")
    if args.csv_folder and args.source_table:
        register_raw_statistics(spark, args.csv_folder, args.source_table)
    folder = args.csv_folder or describe_table(spark, args.source_table)["location"]
    job = RawFileCleanser(spark, folder, args.target, args.regions, args.trim)
    run_filter = f"run_number = {job.run()}"
    valid_count, invalid_count = (
        df.where(run_filter).count() for df in (job.cleansed(), job.quarantine())
    )
    print(
        f"{args.target}: {valid_count} sound and {invalid_count} broken records added"
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files created by appends to the cleansed statistics folder."""
    compact_statistics(
        spark, args.folder, max_rows_per_file=args.max_rows_per_file
    ).show()


def _flatten(spark: SparkSession, args: Namespace) -> None:
    """Flatten nested category documents into a table with one row per item."""
    options = {
        "partition_by": args.partition_by,
        "fail_on_unreadable": args.fail_on_unreadable,
    }
    items_df = flatten_folder(
        spark,
        args.folder,
        args.table,
        args.mode,
        **options,
        **_get_category_options(args),
    )
    print(f"{args.table}: {items_df.count()} rows")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, check or model on a folder of input tables."""
    result_df = queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _single_input_stream(spark: SparkSession, args: Namespace) -> None:
    job_type, schema = SINGLE_INPUT_STREAMS[args.command]
    input_df = stream_parquet(
        spark, args.input, schema, files_per_batch=args.files_per_batch
    )
    job_type(spark, args.root).start(input_df, args.every).awaitTermination()


def _group_booking_stream(spark: SparkSession, args: Namespace) -> None:
    events_df = booking.booking_events(
        stream_parquet(
            spark,
            args.requests,
            schemas.BOOKING_REQUESTS,
            files_per_batch=args.files_per_batch,
        ),
        stream_parquet(
            spark,
            args.movements,
            schemas.BOOKING_MOVEMENTS,
            files_per_batch=args.files_per_batch,
        ),
    )
    airports_df = read_parquet(spark, args.airports, schemas.AIRPORTS)
    booking.GroupBookingStream(spark, args.root, airports_df).start(
        events_df, args.every
    ).awaitTermination()


def _revenue_stream(spark: SparkSession, args: Namespace) -> None:
    products_df = read_parquet(spark, args.products, schemas.SHOP_PRODUCTS)
    territories_df = read_parquet(spark, args.territories, schemas.SHOP_TERRITORIES)
    sales_df = stream_parquet(
        spark, args.input, schemas.SHOP_SALES, files_per_batch=args.files_per_batch
    )
    shop.DailyRevenue(spark, args.root, products_df, territories_df).start(
        sales_df, args.every
    ).awaitTermination()


def _sales_stream(spark: SparkSession, args: Namespace) -> None:
    schema = schemas.LOAD_LEDGER
    ledger_df = (
        read_parquet(spark, args.ledger, schema)
        if args.ledger
        else create_empty_dataframe(spark, schema)
    )
    files_df = stream_files(spark, args.input, files_per_batch=args.files_per_batch)
    shop.SalesFileStaging(spark, args.root, ledger_df).start(
        files_df, args.every
    ).awaitTermination()


def _category_stream(spark: SparkSession, args: Namespace) -> None:
    files_df = stream_files(
        spark, args.input, with_content=True, files_per_batch=args.files_per_batch
    )
    job = categories.CategoryArrivals(
        spark, args.root, args.table, args.mode, **_get_category_options(args)
    )
    job.start(
        files_df.toDF(*DOCUMENT_VERSION_KEY, "body"), args.every
    ).awaitTermination()
