"""Run a job, a stream or a query. Jobs print their counters as one line of JSON."""

import inspect
import json
import logging
from argparse import SUPPRESS, ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gleanhouse import schemas
from gleanhouse.jobs import (
    collection,
    enqueue,
    exchange,
    forum,
    news,
    queues,
    ridership,
    sentiment,
    setup,
    warehouse,
    weather,
)
from gleanhouse.plans.discovery import build_forum_flow, build_news_flow
from gleanhouse.plans.queue import COLLECTING, PENDING
from gleanhouse.plans.sites import DEFAULT_FORUM, Forum
from gleanhouse.queries.directory import QUERIES
from gleanhouse.session import build_session
from gleanhouse.sources.database import Database
from gleanhouse.sources.store import TableStore
from gleanhouse.streaming import ingest
from gleanhouse.streaming.discovery import stream_links
from gleanhouse.streaming.runner import read_parquet_stream
from gleanhouse.streaming.warehouse import stream_stores
from gleanhouse.streaming.weather import stream_conditions, stream_hourly

JOBS = {
    "enqueue": enqueue.enqueue_sweeps,
    "backfill": enqueue.enqueue_backfill,
    "ingest-news": news.ingest_articles,
    "drain-news": news.drain_in_batches,
    "crawl-news": news.crawl_news,
    "ingest-threads": forum.ingest_threads,
    "crawl-threads": forum.crawl_threads,
    "retry-threads": forum.retry_threads,
    "discover-topics": enqueue.discover_topics,
    "ingest-topics": forum.ingest_topics,
    "crawl-topics": forum.crawl_topics,
    "backfill-topics": forum.backfill_from_archive,
    "collect": collection.collect_pages,
    "claim-all": collection.claim_pending,
    "note-loads": collection.note_loads,
    "finish": collection.finish_collecting,
    "apply-changes": queues.apply_status_changes,
    "claim": queues.claim_batches,
    "record-fetches": queues.record_fetches,
    "retry-failed": queues.retry_failed,
    "recover": queues.recover_stranded,
    "purge": queues.purge_finished,
    "load-rides": ridership.load_rides,
    "report-rides": ridership.report_year,
    "build-warehouse": warehouse.build_warehouse,
    "append-delivery": warehouse.append_delivery,
    "merge-delivery": warehouse.refresh_marts,
    "find-stores": warehouse.look_up_stores,
    "load-weather": weather.load_weather,
    "attach-weather": warehouse.attach_weather,
    "train-sentiment": sentiment.train_model,
    "score-comments": sentiment.score_comments,
    "sql": setup.run_sql,
    "set-up-catalog": setup.set_up_catalog,
    "export-table": exchange.export_table,
    "import-table": exchange.import_table,
    "compact": exchange.compact_table,
}
STREAMS = {
    "stream-links": (stream_links, schemas.LIST_CAPTURES),
    "stream-news": (ingest.stream_articles, schemas.PAGE_CAPTURES),
    "stream-threads": (ingest.stream_threads, schemas.PAGE_CAPTURES),
    "stream-topics": (ingest.stream_topics, schemas.PAGE_CAPTURES),
    "stream-weather": (stream_hourly, schemas.WEATHER_PAYLOADS),
    "stream-conditions": (stream_conditions, schemas.WEATHER_PAYLOADS),
    "stream-stores": (stream_stores, schemas.STORE_ODS),
}

# A command exposes the options whose names match its function's parameters.
OPTIONS: dict[str, dict[str, Any]] = {
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "stamp for changed rows (default: now)",
    },
    "flow": {"choices": ["news", "forum"], "help": "whose list pages to read"},
    "forum": {
        "nargs": 2,
        "metavar": ("URL", "TITLE_SUFFIX"),
        "help": "the forum to crawl",
    },
    "duplicate_limit": {
        "type": int,
        "help": "known links on one page that end a sweep",
    },
    "case_blind": {
        "action": "store_true",
        "help": "ignore case, accents and trailing spaces",
    },
    "status": {
        "choices": [PENDING, COLLECTING],
        "help": "take pending or fetched rows",
    },
    "changes": {"help": "Parquet file or folder of reported status changes"},
    "table": {
        "choices": schemas.TABLES,
        "metavar": "NAME",
        "help": "the table to work on",
    },
    "source_type": {"help": "the flow whose queue rows to take"},
    "offset": {"type": int, "help": "pending rows to pass over"},
    "offsets": {"type": int, "nargs": "+", "help": "one offset per fetcher"},
    "batch_size": {"type": int, "help": "pending rows to take"},
    "batches": {"type": int, "help": "number of commits"},
    "retry_limit": {"type": int, "help": "most retries of one row"},
    "patience": {
        "type": lambda minutes: timedelta(minutes=int(minutes)),
        "metavar": "MINUTES",
        "help": "how long a fetcher may hold a row",
    },
    "before": {
        "type": datetime.fromisoformat,
        "help": "delete rows finished before this time",
    },
    "csv_folder": {"help": "folder of delivered CSV files"},
    "multi_line": {
        "action": "store_true",
        "help": "allow line breaks in fields; a task per file",
    },
    "address": {
        "nargs": "+",
        "help": "province, then optionally county, district, category code",
    },
    "box": {"nargs": 4, "type": Decimal, "metavar": ("WEST", "EAST", "SOUTH", "NORTH")},
    "year": {"type": int, "help": "the year to report on"},
    "line": {"help": "the subway line to total"},
    "layers": {
        "nargs": "+",
        "choices": list(warehouse.LAYERS),
        "help": "the layers to build",
    },
    "delivery": {"help": "the delivery's quarter, as YYYYMM"},
    "hold_out_every": {
        "type": int,
        "help": "hold out comments whose id is a multiple of this",
    },
    "use_saved_model": {"action": "store_true", "help": "don't train afresh"},
    "statement": {"help": "the Spark SQL to run"},
    "namespace": {"help": "the catalog namespace to fill"},
    "database": {
        "type": Database,
        "metavar": "JDBC_URL",
        "help": "a database all executors reach",
    },
    "every": {
        "help": "poll at this interval, such as '1 minute' (default: stop when idle)"
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("gleanhouse").setLevel(logging.INFO)
    spark = spark or build_session(options["master"])
    command = options["command"]
    if command == "query":
        _write_or_show(QUERIES[options["name"]](spark, options["input"]), options)
        return
    store = TableStore(spark, options["store"], options["input"])
    if "changes" in options:
        options["changes"] = spark.read.parquet(options["changes"])
    if command in JOBS:
        result_df, counts = JOBS[command](
            store, **_kwargs_from_options(JOBS[command], options)
        )
        _write_or_show(result_df, options)
        if counts:
            print(json.dumps(counts))
    else:
        start_stream, table = STREAMS[command]
        stream_df = read_parquet_stream(
            spark, options["arrivals"], table, options["files_per_batch"]
        )
        start_stream(
            store, stream_df, **_kwargs_from_options(start_stream, options)
        ).awaitTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gleanhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL (default: that of spark-submit)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    query_parser = subparsers.add_parser(
        "query",
        help="Compute a report, or see what a job would do.",
        epilog="\n".join(
            f"{name}\n    {_docstring_summary(QUERIES[name])}"
            for name in sorted(QUERIES)
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--input", required=True, help="folder of NAME.parquet input tables"
    )
    _add_output_options(query_parser, show=20)

    for name, job in JOBS.items():
        _add_output_options(
            _add_command(subparsers, name, job), show=20 if name == "sql" else 0
        )
    for name, (start_stream, table) in STREAMS.items():
        stream_parser = _add_command(subparsers, name, start_stream)
        stream_parser.add_argument(
            "--arrivals", required=True, help=f"where {table.name} files arrive"
        )
        stream_parser.add_argument(
            "--files-per-batch", type=int, help="most files in one micro-batch"
        )
    return parser


def _add_command(subparsers, name: str, function: Callable) -> ArgumentParser:
    parser = subparsers.add_parser(
        name,
        help=_docstring_summary(function),
        description=_docstring_summary(function),
    )
    parser.add_argument(
        "--store", required=True, help="folder of the tables that jobs write"
    )
    parser.add_argument("--input", help="folder of NAME.parquet input tables")
    parameters = inspect.signature(function).parameters
    for option in filter(OPTIONS.__contains__, parameters):
        required = (
            parameters[option].default is inspect.Parameter.empty
            and option != "run_time"
        )
        flag = f"--{option.replace('_', '-')}"
        parser.add_argument(
            flag, required=required, default=SUPPRESS, **OPTIONS[option]
        )
    if "flow" in parameters:
        parser.add_argument("--forum", default=SUPPRESS, **OPTIONS["forum"])
        parser.add_argument("--case-blind", **OPTIONS["case_blind"])
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition(".")[0] + "."


def _add_output_options(parser: ArgumentParser, show: int) -> None:
    parser.add_argument(
        "--output", help="write all result rows to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=show, help="or print so many of them"
    )


def _kwargs_from_options(function: Callable, options: dict[str, Any]) -> dict[str, Any]:
    """Build the function's kwargs from the parsed options; other parameters keep their defaults."""
    site = Forum(*options.get("forum", DEFAULT_FORUM))
    values = {
        "run_time": datetime.now().replace(microsecond=0),
        **options,
        "forum": site,
    }
    if "flow" in values:
        flow = build_news_flow() if values["flow"] == "news" else build_forum_flow(site)
        values["flow"] = flow.case_blind() if values["case_blind"] else flow
    if "table" in values:
        values["table"] = schemas.TABLES[values["table"]]
    accepted_options = OPTIONS.keys() & inspect.signature(function).parameters.keys()
    return {name: value for name, value in values.items() if name in accepted_options}


def _write_or_show(df: DataFrame, options: dict[str, Any]) -> None:
    if options["output"]:
        df.write.parquet(options["output"])
    elif options["show"]:
        df.show(options["show"], truncate=60)
