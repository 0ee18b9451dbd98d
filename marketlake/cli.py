"""The command line: run the warehouse once, keep it current as a stream, or compute a report."""

from __future__ import annotations

import argparse
import inspect
import logging
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from marketlake.catalog import discover_queries
from marketlake.functions.clock import utc_now
from marketlake.operators.validation import MIN_SCORE
from marketlake.plans.gold import RefreshScope
from marketlake.plans.landing import FetchError
from marketlake.plans.medallion import run_batch
from marketlake.plans.quality import GatePolicy, QualityGateError
from marketlake.schemas import API_PAGES
from marketlake.session import build_session
from marketlake.sources.responses import read_response_files
from marketlake.sources.store import TableStore
from marketlake.sources.tables import MAX_BATCH_BYTES, read_pages
from marketlake.sources.warehouse import ClockError
from marketlake.streaming.layers import follow_pages
from marketlake.streaming.runner import run_available_now, stream_table

log = logging.getLogger("marketlake")


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> None:
    response_reader = partial(read_response_files, source_name=options.responses_from)
    result = run_batch(
        spark,
        options.input,
        options.warehouse,
        options.clock or utc_now(),
        options.min_score,
        gate=options.gate,
        scope=options.scope,
        require_pages=options.require_pages,
        page_reader=response_reader if options.responses_from else read_pages,
    )
    total_count, valid_count = result.quality[:2] if result.quality else (0, 0)
    date_count = len(result.gold_dates)
    print(
        f"run {result.run_id}: {valid_count} of {total_count} quotes valid, report dates refreshed: {date_count}"
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    source_name = options.responses_from
    max_bytes = options.max_batch_bytes
    if source_name:
        pages_df = read_response_files(
            spark, options.input, source_name, stream=True, max_bytes=max_bytes
        )
    else:
        pages_df = stream_table(spark, options.input, API_PAGES, max_bytes)
    store = TableStore(spark, options.warehouse, opening=options.input)
    writer = follow_pages(pages_df, store, options.min_score)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query_kwargs = {"warehouse": options.warehouse} if options.warehouse else {}
    result_df = discover_queries()[options.name](spark, options.input, **query_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every query")

    ingest_parser = argparse.ArgumentParser(add_help=False)
    ingest_parser.add_argument(
        "input", help="folder with the saved pages and any opening tables"
    )
    ingest_parser.add_argument(
        "warehouse", help="folder that the tables are written to"
    )
    ingest_parser.add_argument(
        "--min-score", type=float, default=MIN_SCORE, help="the quality gate"
    )
    ingest_parser.add_argument(
        "--responses-from",
        metavar="SOURCE",
        help="read INPUT/*.json, one response per file, under this source name",
    )

    run_parser = subparsers.add_parser(
        "run", parents=[ingest_parser], help="one scheduled run of all stages"
    )
    run_parser.add_argument(
        "--clock", type=datetime.fromisoformat, help="time of the run (default: now)"
    )
    run_parser.add_argument(
        "--gate", type=GatePolicy, choices=list(GatePolicy), default=GatePolicy.HALT
    )
    run_parser.add_argument(
        "--scope",
        type=RefreshScope,
        choices=list(RefreshScope),
        default=RefreshScope.TOUCHED_DATES,
    )
    run_parser.add_argument(
        "--require-pages",
        action="store_true",
        help="fail if no usable new page has arrived",
    )
    run_parser.set_defaults(action=_run_pipeline)

    stream_parser = subparsers.add_parser(
        "stream", parents=[ingest_parser], help="follow pages as they arrive"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '10 minutes'"
    )
    stream_parser.add_argument(
        "--max-batch-bytes",
        type=int,
        default=MAX_BATCH_BYTES,
        help="input per micro-batch",
    )
    stream_parser.set_defaults(action=_run_stream)

    query_parser = subparsers.add_parser("query", help="compute one query")
    query_parser.add_argument("name", metavar="NAME", help="see the list command")
    query_parser.add_argument("input", help="folder with the input tables")
    query_parser.add_argument(
        "--warehouse", help="the warehouse to read from or write to"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result (default: print the top)"
    )
    query_parser.set_defaults(action=_run_query)
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 3 on a quality gate failure or 4 if no pages are usable."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    queries = discover_queries()
    if options.command == "list":
        for name, query_fn in queries.items():
            print(f"{name:28}{inspect.getdoc(query_fn).splitlines()[0]}")
        return 0
    if options.command == "query":
        if options.name not in queries:
            parser.error(f"unknown query {options.name!r}; see the list command")
        accepts_warehouse = (
            "warehouse" in inspect.signature(queries[options.name]).parameters
        )
        if options.warehouse and not accepts_warehouse:
            parser.error(f"{options.name} reads only the input folder")

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        options.action(build_session(), options)
    except (QualityGateError, FetchError) as error:
        log.error("%s", error)
        return 3 if isinstance(error, QualityGateError) else 4
    except (FileNotFoundError, ClockError) as error:
        parser.error(str(error))
    return 0
