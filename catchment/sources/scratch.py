"""Intermediate tables in the cluster's shared checkpoint folder.

Each application creates its own subfolder there and deletes only that subfolder on exit.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from catchment.sources.files import StoragePath

_app_scratch_folders: dict[str, str] = {}
_scratch_folder_lock = threading.Lock()
_scoped_scratch_paths: ContextVar[list[StoragePath] | None] = ContextVar(
    "scratch tables", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is accessible to all executors until the application exits."""
    root = get_scratch_root(spark)
    with _scratch_folder_lock:
        if root not in _app_scratch_folders:
            folder = StoragePath(spark, root) / f"catchment-{uuid.uuid4().hex}"
            folder.make_temporary_folder()
            _app_scratch_folders[root] = str(folder)
    return f"{_app_scratch_folders[root]}/{prefix}-{uuid.uuid4().hex}"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the system temp folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return checkpoint_dir or tempfile.gettempdir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in shared storage and read it back.

    Use it for a result that is read several times or feeds a loop. Unlike a cache, it survives
    executor loss and truncates the lineage. It also gives the optimizer the actual size, so a
    join broadcasts the table only if it is small and can otherwise split its skewed partitions.
    """
    return _store(_scoped_scratch_paths.get(), rows)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized in the block on exit, so that they don't accumulate.

    Yields a function like ``materialize`` for results that must outlive the block.
    """
    materialize_in_parent = partial(_store, _scoped_scratch_paths.get())
    scratch_paths: list[StoragePath] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield materialize_in_parent
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            path.remove()


def _store(scope: list[StoragePath] | None, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "scratch")
    if scope is not None:
        scope.append(StoragePath(spark, folder))
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
