"""The command line: ``python -m tallyhouse COMMAND --warehouse LOCATION ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.catalog import discover_queries
from tallyhouse.model import (
    LANDING,
    LOAD_TEST_PREFIX,
    SOURCE_COLLECTION,
    SOURCE_DATABASE,
)
from tallyhouse.plans import (
    backout,
    backup,
    batch,
    daily_sales,
    direct_load,
    erasure,
    landing,
    purge,
    recovery,
    repair,
    silver,
    verdicts,
)
from tallyhouse.reports.batches import recorded_checks
from tallyhouse.session import build_session
from tallyhouse.sources.documents import (
    FILE_FORMATS,
    read_document_lines,
    read_documents,
    stream_documents,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import alerts, ingest, live_sales, sessions

STREAMS = {
    "landing": ingest.start_landing,
    "routing": ingest.start_routing,
    "star": live_sales.start_star,
    "daily-sales": live_sales.start_daily_sales,
    "stock-levels": live_sales.start_stock_levels,
    "quality-monitor": alerts.start_quality_monitor,
    "resubmission-alerts": alerts.start_resubmission_alerts,
    "sessions": sessions.start_sessions,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if a batch or a verification failed, otherwise 0."""
    options = _build_parser().parse_args(arguments)
    return (
        options.command(
            Warehouse(build_session(options.master), options.warehouse), options
        )
        or 0
    )


def run(warehouse: Warehouse, options: Namespace) -> int:
    """Load the documents as one audited batch, through bronze, silver, the star and the checks."""
    names = {
        "source_database": options.database,
        "source_collection": options.collection,
    }
    return _report_outcomes(
        [
            batch.run_batch(
                warehouse,
                _read_source_documents(warehouse, options),
                raise_on_failed_checks=False,
                **names,
            )
        ]
    )


def resume(warehouse: Warehouse, options: Namespace) -> int:
    """Finish the batches that stopped halfway, each from its last completed stage."""
    batches = verdicts.close_batches(warehouse) + recovery.resume_batches(warehouse)
    return _report_outcomes(batch.outcomes(warehouse, batches))


def replay(warehouse: Warehouse, options: Namespace) -> None:
    """Repair silver by cleaning the finished batches again."""
    silver.replay_batches(warehouse).groupBy("target", "action").count().show()


def back_out(warehouse: Warehouse, options: Namespace) -> None:
    """Take batches out of the star again; by default those that failed their checks."""
    backout.back_out_batches(
        warehouse, options.batch_ids or backout.failed_batches(warehouse)
    )


def repair_star(warehouse: Warehouse, options: Namespace) -> None:
    """Restore lost facts and correct altered ones from silver."""
    repair.repair_star(warehouse)
    repair.repair_outcomes(warehouse.snapshot()).groupBy("action").count().show()


def erase(warehouse: Warehouse, options: Namespace) -> None:
    """Write a successor of the warehouse without the names and contacts of some customers."""
    customers = warehouse.spark.read.text(options.customers).toDF("customer_id")
    erasure.erase_customers(
        warehouse.snapshot(), Warehouse(warehouse.spark, options.to), customers
    )


def checks(warehouse: Warehouse, options: Namespace) -> None:
    """Show the check results as they were recorded at load time."""
    _save_or_show(
        recorded_checks(warehouse.snapshot(), options.latest).orderBy(
            "run_no", "line_no"
        ),
        options,
    )


def load_direct(warehouse: Warehouse, options: Namespace) -> None:
    """Load the documents straight into the star under the forgiving rules."""
    source_system = f"{options.database}.{options.collection}"
    job = direct_load.load_directly(
        warehouse, _read_source_documents(warehouse, options), source_system
    )
    print(
        f"job {job.job_id}: records_processed={job.records_processed}, error_count={job.error_count}"
    )


def land(warehouse: Warehouse, options: Namespace) -> None:
    """Write documents to the landing collection, replacing those with the same order id."""
    result = landing.replace_documents(
        warehouse,
        _read_source_documents(warehouse, options),
        options.prefix,
        options.reset,
    )
    print(f"{result.written} documents written")


def purge_orders(warehouse: Warehouse, options: Namespace) -> None:
    """Take the orders whose id has a prefix out of every layer."""
    purge.purge_orders(warehouse, options.prefix).show()


def refresh_summary(warehouse: Warehouse, options: Namespace) -> None:
    """Start or refresh the daily sales summary."""
    daily_sales.refresh_summary(warehouse)


def compact(warehouse: Warehouse, options: Namespace) -> None:
    """Rewrite a table that a stream has left in many small folders."""
    with warehouse.transaction() as tx:
        tx.replace(options.table, tx.table(options.table))


def back_up(warehouse: Warehouse, options: Namespace) -> int:
    """Copy the current version of all tables to a new location, and verify the copy."""
    tables = backup.warehouse_backup(
        warehouse.spark, options.warehouse, options.to
    ).collect()
    for name, source_rows, copied_rows, verified in sorted(tables):
        print(
            f"{name}: {copied_rows} of {source_rows} rows, {'verified' if verified else 'DIFFERENT'}"
        )
    return 0 if all(table.verified for table in tables) else 1


def unused_folders(warehouse: Warehouse, options: Namespace) -> None:
    """List the data folders that the current version no longer reads."""
    for folder in backup.unused_folders(warehouse.snapshot()):
        print(folder)


def stream(warehouse: Warehouse, options: Namespace) -> None:
    """Process the document files that have arrived in a folder since the last time."""
    documents = stream_documents(
        warehouse.spark, options.source, options.format, options.files_per_increment
    )
    STREAMS[options.name](documents, warehouse, options.every).awaitTermination()


def query(warehouse: Warehouse, options: Namespace) -> None:
    """Run a report, or try a job on a branch; the warehouse itself stays as it is."""
    function = discover_queries()[options.name]
    parameters = inspect.signature(function).parameters
    settings = {}
    for name, _, text in (setting.partition("=") for setting in options.set):
        if name not in list(parameters)[2:]:
            raise SystemExit(f"{options.name} has no parameter {name}")
        settings[name] = (
            json.loads(text)
            if isinstance(parameters[name].default, (int, float))
            else text
        )
    _save_or_show(function(warehouse.spark, options.warehouse, **settings), options)


def sql(warehouse: Warehouse, options: Namespace) -> None:
    """Run Spark SQL over the warehouse's tables."""
    warehouse.snapshot().register_views()
    _save_or_show(warehouse.spark.sql(options.statement), options)


def _read_source_documents(warehouse: Warehouse, options: Namespace) -> DataFrame:
    if options.source is None:
        return warehouse.table(LANDING).drop("order_id")
    if options.format == "lines":
        return read_document_lines(warehouse.spark, options.source)
    return read_documents(warehouse.spark, options.source, options.format)


def _report_outcomes(outcomes: Sequence[batch.BatchOutcome]) -> int:
    for outcome in outcomes:
        print(outcome)
        if not outcome.succeeded:
            print(outcome.error_message, file=sys.stderr)
    return 0 if all(outcome.succeeded for outcome in outcomes) else 1


def _save_or_show(result: DataFrame, options: Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common, source, result = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    common.add_argument(
        "--warehouse", required=True, help="folder or URI of the warehouse"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    source.add_argument(
        "--source", help="files of order documents; by default the landing collection"
    )
    source.add_argument("--format", choices=[*FILE_FORMATS, "lines"], default="parquet")
    source.add_argument(
        "--database",
        default=SOURCE_DATABASE,
        help="the source's database, for the audit",
    )
    source.add_argument(
        "--collection",
        default=SOURCE_COLLECTION,
        help="the source's collection, for the audit",
    )
    result.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    result.add_argument("--rows", type=int, default=20, help="rows to show otherwise")

    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="A layered warehouse for retail orders."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        subparser = commands.add_parser(
            name, help=purpose, description=purpose, parents=[common, *shared]
        )
        subparser.set_defaults(command=command)
        return subparser

    add(run, source)
    add(resume)
    add(replay)
    add(back_out).add_argument("batch_ids", nargs="*", metavar="BATCH_ID")
    add(repair_star)
    erasing = add(erase)
    erasing.add_argument(
        "--customers", required=True, help="text files with one customer id per line"
    )
    erasing.add_argument("--to", required=True, help="where to write the successor")
    add(checks, result).add_argument(
        "--latest", action="store_true", help="only the batch that started last"
    )
    add(load_direct, source)
    replacing = add(land, source)
    replacing.add_argument(
        "--prefix", default=LOAD_TEST_PREFIX, help="start of a load-test order's id"
    )
    replacing.add_argument(
        "--reset", action="store_true", help="first delete the orders with that prefix"
    )
    add(purge_orders).add_argument("--prefix", default=LOAD_TEST_PREFIX)
    add(refresh_summary)
    add(compact).add_argument("table")
    add(back_up).add_argument("--to", required=True)
    add(unused_folders)
    streaming = add(stream)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--source",
        required=True,
        help="folder in which files of order documents arrive",
    )
    streaming.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    streaming.add_argument("--files-per-increment", type=int)
    streaming.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    querying = add(query, result)
    querying.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    querying.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    add(sql, result).add_argument("statement")
    return parser
