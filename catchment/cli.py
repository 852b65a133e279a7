"""Build a retail warehouse and ask it where to open the next store."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from catchment.business import DEFAULT_AS_OF
from catchment.catalog import QUERIES
from catchment.gold.tables import DAILY_MARTS, MARTS
from catchment.incremental.crm_upsert import upsert_crm_load
from catchment.incremental.loads import apply_load_once
from catchment.incremental.pos_merge import merge_pos_load
from catchment.plans.bronze_load import LOAD_REPORT, export_sources, load_bronze
from catchment.plans.daily_load import load_delivery, get_warehouse_status
from catchment.plans.gold_refresh import compute_dated_control_totals, refresh_gold
from catchment.plans.layers import AS_OF_SETTING, open_layers
from catchment.plans.silver_load import reconcile_row_counts, load_silver
from catchment.plans.warehouse_refresh import (
    STAGES,
    refresh_warehouse,
    get_table_row_counts,
)
from catchment.quality.assessment import assess_quality
from catchment.quality.checks import build_checked_layers
from catchment.session import build_session
from catchment.sources.schemas import get_raw_table_name, get_raw_schema
from catchment.sources.tables import read_extracts, read_map_extracts
from catchment.sources.warehouse import Warehouse
from catchment.streaming.daily_revenue import start_daily_revenue
from catchment.streaming.quality_monitor import start_quality_monitor
from catchment.streaming.silver_pos import start_silver_pos
from catchment.streaming.till_feed import read_pos_stream

Command = Callable[[Warehouse, Namespace], None]

MERGE_FUNCTIONS = {"pos": merge_pos_load, "crm": upsert_crm_load}
STREAMS = ("silver_pos", "daily_revenue", "quality_monitor")
MAX_DISPLAY_ROWS = 50


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command; by default the one on the process's command line, on a new session."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, function in QUERIES.items():
            print(f"{name}: {function.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("catchment").setLevel(logging.INFO)
    options.run(Warehouse(spark or build_session(), options.folder), options)


def _refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Run or resume the whole refresh, from CSV files to gold."""
    refresh_warehouse(options.source, warehouse, options.as_of, options.last_stage)
    if options.last_stage == STAGES[-1]:
        get_table_row_counts(warehouse).show(MAX_DISPLAY_ROWS, truncate=False)


def _daily(warehouse: Warehouse, options: Namespace) -> None:
    """Load one CSV delivery of till lines and customers, and rebuild the daily marts."""
    load_delivery(options.delivery, warehouse, options.as_of)
    _status(warehouse, options)


def _status(warehouse: Warehouse, options: Namespace) -> None:
    """Show the date, row count and control total of the marts, till lines and customers."""
    get_warehouse_status(warehouse).show(truncate=False)


def _maps(warehouse: Warehouse, options: Namespace) -> None:
    """Store the positions of own stores, rival stores and towns."""
    warehouse.maps.store(**read_map_extracts(warehouse.spark, options.source))


def _export(extracts: Warehouse, options: Namespace) -> None:
    """Save a folder of Parquet extracts as the CSV files that a refresh reads."""
    export_sources(read_extracts(extracts.spark, extracts.folder), options.to)


def _bronze(warehouse: Warehouse, options: Namespace) -> None:
    """Load the CSV files into bronze."""
    load_bronze(options.source, warehouse.bronze)[LOAD_REPORT].show(truncate=False)


def _silver(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild silver from bronze."""
    bronze = open_layers(warehouse.spark, warehouse.folder).bronze
    silver = load_silver(bronze, warehouse.silver, options.as_of, debug=options.debug)
    reconcile_row_counts(silver).show(truncate=False)


def _quality(warehouse: Warehouse, options: Namespace) -> None:
    """Run the quality suite and store its report."""
    layers = open_layers(warehouse.spark, warehouse.folder)
    checked = build_checked_layers(layers.bronze, layers.silver, options.as_of)
    chosen = [layer for layer in checked if options.layer in (None, layer.name)]
    assess_quality(chosen, warehouse.quality)["scorecard"].show(
        truncate=False, vertical=True
    )


def _gold(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the marts from silver."""
    marts = DAILY_MARTS if options.daily else tuple(MARTS)
    gold = refresh_gold(
        warehouse.silver.snapshot(), warehouse.gold, options.as_of, marts=marts
    )
    compute_dated_control_totals(gold).show(truncate=False)


def _merge(warehouse: Warehouse, options: Namespace) -> None:
    """Add one Parquet load to bronze and merge it into silver."""
    table = get_raw_table_name(options.table)
    load_no = options.load_no
    load = warehouse.spark.read.schema(get_raw_schema(table)).parquet(options.load)
    apply_load_once(
        warehouse.bronze,
        options.table,
        load_no,
        lambda change: change.append(table, load),
    )
    MERGE_FUNCTIONS[options.table](load, warehouse.silver, load_no)


def _stream(warehouse: Warehouse, options: Namespace) -> None:
    """Run a streaming job on the till feed: into silver, or into a layer of the job's name."""
    feed = read_pos_stream(warehouse.spark, options.inbox, options.files_per_batch)
    layer = warehouse.layer(options.job)
    if options.job == "silver_pos":
        query = start_silver_pos(
            feed, warehouse.silver, options.every, warehouse.bronze
        )
    elif options.job == "daily_revenue":
        query = start_daily_revenue(feed, layer, options.every)
    else:
        stores = open_layers(warehouse.spark, warehouse.folder).bronze["stores_raw"]
        query = start_quality_monitor(feed, stores, layer, options.every)
    query.awaitTermination()


def _compact(warehouse: Warehouse, options: Namespace) -> None:
    """Merge the small folders that loads and streams have added to a layer."""
    with warehouse.layer(options.layer).change() as change:
        for table in change:
            change.compact(table)


def _superseded(warehouse: Warehouse, options: Namespace) -> None:
    """List the folders of a layer that its latest version no longer uses."""
    print(*warehouse.layer(options.layer).superseded_folders(), sep="\n")


def _query(warehouse: Warehouse, options: Namespace) -> None:
    """Run a query on a warehouse or on a folder of Parquet extracts."""
    if options.as_of:
        warehouse.spark.conf.set(AS_OF_SETTING, options.as_of.isoformat())
    query = QUERIES[options.name]
    extras = (
        {"output": options.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    result = query(warehouse.spark, warehouse.folder, **extras)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="catchment", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries.")

    def command(run: Command, dated: bool = False) -> Callable:
        options = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        options.set_defaults(run=run)
        options.add_argument(
            "folder", help="the warehouse, or a folder of extracts to read"
        )
        if dated:
            options.add_argument(
                "--as-of", type=date.fromisoformat, default=DEFAULT_AS_OF
            )
        return options.add_argument

    option = command(_refresh, dated=True)
    option("--source", required=True, help="the folder with one <table>.csv per source")
    option(
        "--last-stage", choices=STAGES, default=STAGES[-1], help="stop after this stage"
    )

    option = command(_daily)
    option("--delivery", required=True, help="the folder with the day's CSV files")
    option(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        help="the day that they complete",
    )

    command(_status)
    command(_maps)(
        "--source", required=True, help="the folder with their Parquet extracts"
    )
    command(_export)("--to", required=True, help="a new folder for the CSV files")
    command(_bronze)(
        "--source", required=True, help="the folder with one <table>.csv per source"
    )
    command(_silver, dated=True)(
        "--debug", action="store_true", help="log what needs repair"
    )
    command(_quality, dated=True)(
        "--layer", choices=("bronze", "silver"), help="check only this"
    )
    command(_compact)("layer", help="such as silver; stop any stream into it first")
    command(_superseded)("layer", help="such as bronze, silver or gold")

    option = command(_gold, dated=True)
    option(
        "--daily", action="store_true", help=f"refresh only {' and '.join(DAILY_MARTS)}"
    )

    option = command(_merge)
    option("table", choices=MERGE_FUNCTIONS)
    option(
        "--load", required=True, help="the Parquet file or folder with the new raw rows"
    )
    option(
        "--load-no",
        required=True,
        type=int,
        help="a load with a known number is skipped",
    )

    option = command(_stream)
    option("job", choices=STREAMS)
    option(
        "--inbox", required=True, help="the folder that Parquet till files arrive in"
    )
    option("--every", help="keep running, with a batch every '5 minutes' for instance")
    option("--files-per-batch", type=int)

    option = command(_query)
    option("name", choices=QUERIES, metavar="name", help="see the list command")
    option(
        "--as-of", type=date.fromisoformat, help="by default that of the last refresh"
    )
    option("--output", help="the warehouse for the tables that the query stores")
    option("--save", help="write the whole result to this new Parquet folder")
    return parser
