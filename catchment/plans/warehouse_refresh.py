"""End-to-end warehouse refresh: CSV files to bronze, silver, quality report and gold."""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.gold.tables import MARTS
from catchment.operators.combine import union_all
from catchment.plans.bronze_load import load_bronze
from catchment.plans.gold_refresh import refresh_gold
from catchment.plans.silver_load import load_silver
from catchment.quality.assessment import assess_quality
from catchment.quality.checks import build_checked_layers
from catchment.sources.layer import Layer
from catchment.sources.schemas import RAW_COLUMNS, SILVER_COLUMNS
from catchment.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "quality", "gold")


def refresh_warehouse(
    source_folder: str, warehouse: Warehouse, as_of: date, last_stage: str = STAGES[-1]
) -> list[str]:
    """Run the stages through ``last_stage``, each reading the stored output of earlier stages.

    A call with the same source and date as an unfinished run resumes it; any other call starts a
    new run. Each stage commits its layer atomically with the run id, so a failure cannot leave a
    stage published but not marked complete. Quality issues are reported but do not block the gold
    stage. Returns the stages executed by this call.
    """
    runs = warehouse.layer("runs")
    run_id = _start_or_resume_run(
        runs, {"source": str(source_folder), "as_of": as_of.isoformat()}
    )
    read_bronze = warehouse.bronze.snapshot
    read_silver = warehouse.silver.snapshot
    jobs = {
        "bronze": lambda layer: load_bronze(source_folder, layer, run_id),
        "silver": lambda layer: load_silver(read_bronze(), layer, as_of, run_id=run_id),
        "quality": lambda layer: assess_quality(
            build_checked_layers(read_bronze(), read_silver(), as_of), layer, run_id
        ),
        "gold": lambda layer: refresh_gold(read_silver(), layer, as_of, run_id=run_id),
    }
    executed_stages = []
    for stage in STAGES[: STAGES.index(last_stage) + 1]:
        layer = warehouse.layer(stage)
        if executed_stages or layer.snapshot().notes.get("run_id") != run_id:
            log.info("Running stage %s.", stage)
            jobs[stage](layer)
            executed_stages.append(stage)
        runs.note(last_finished_stage=stage)
    return executed_stages


def get_table_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every bronze, silver and gold table in a refreshed warehouse."""
    tables_by_layer = {"bronze": RAW_COLUMNS, "silver": SILVER_COLUMNS, "gold": MARTS}
    snapshots = {layer: warehouse.layer(layer).snapshot() for layer in tables_by_layer}
    return union_all(
        snapshots[layer][table].agg(
            F.lit(layer).alias("layer"),
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for layer, tables in tables_by_layer.items()
        for table in tables
    )


def _start_or_resume_run(runs: Layer, request: dict[str, str]) -> str:
    last_run = runs.snapshot().notes
    if (
        last_run.get("request") == request
        and last_run["last_finished_stage"] != STAGES[-1]
    ):
        return last_run["run_id"]
    run_id = uuid.uuid4().hex
    runs.note(request=request, run_id=run_id, last_finished_stage=None)
    return run_id
