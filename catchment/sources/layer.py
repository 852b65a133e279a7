"""A versioned folder of Parquet tables with atomic multi-table commits.

New data is always written to new folders. It becomes visible when a small numbered manifest that
lists each table's folders is renamed into place, so readers always see a consistent snapshot,
and a job that fails midway leaves the layer unchanged::

    <layer>/manifests/00000007.json
    <layer>/<table>/<random id>/part-*.parquet

Committed folders are immutable and are never deleted here. A layer supports one writer at a time.
"""

import copy
import json
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catchment.operators.codebook import Codebook
from catchment.session import small_tasks
from catchment.sources.files import StoragePath
from catchment.sources.tables import Tables, create_small_dataframe

_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""

# Up to this many partitions (the default spark.shuffle.sort.bypassMergeThreshold), a task streams
# rows to its shuffle files. Above it, rows are buffered uncompressed and large inputs spill.
_STREAMED_PARTITIONS = 200


class ConcurrentChangeError(RuntimeError):
    """Another job committed to the layer while this one was writing."""


class Snapshot(Tables):
    """The tables of a layer at one version, isolated from later commits."""

    def __init__(self, spark: SparkSession, folder: str, version: int, manifest: dict):
        self.spark = spark
        self.folder = folder
        self.version = version
        self._manifest = manifest
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    @property
    def notes(self) -> dict:
        """Metadata committed with the tables, such as the loads applied so far."""
        return self._manifest["notes"]

    def __getitem__(self, table: str) -> DataFrame:
        df = self.read(table)
        visible_columns = self._manifest["tables"][table].get("visible")
        return df.selectExpr(*visible_columns) if visible_columns else df

    def __contains__(self, table: object) -> bool:
        return table in self._manifest["tables"]

    def __iter__(self) -> Iterator[str]:
        return iter(self._manifest["tables"])

    def __len__(self) -> int:
        return len(self._manifest["tables"])

    def schema(self, table: str) -> StructType:
        """Return a table's stored schema, including hidden columns."""
        return StructType.fromJson(self._manifest["tables"][table]["schema"])

    def partitions(self, table: str) -> list[str]:
        """Return a table's partition values."""
        return list(self._manifest["tables"][table]["partitions"])

    def folders(self, table: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the data folders of a table, or of the given partitions."""
        paths = self._manifest["tables"][table]["partitions"]
        selected = paths if partitions is None else partitions
        return [
            f"{self.folder}/{path}"
            for value in selected
            for path in paths.get(value, [])
        ]

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, or the given partitions, including hidden columns."""
        schema = self.schema(table)
        folders = self.folders(table, partitions)
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        # Reuse the DataFrame: listing daily folders takes a Spark job, and they are immutable.
        cache_key = (schema.json(), *folders)
        if cache_key not in self._opened:
            self._opened[cache_key] = self.spark.read.schema(schema).parquet(*folders)
        return self._opened[cache_key].toDF(*schema.names)

    def register_views(self, prefix: str) -> None:
        """Register every table as a temporary view named ``<prefix>_<table>``."""
        for table, df in self.items():
            df.createOrReplaceTempView(f"{prefix}_{table}")


class Change(Snapshot):
    """The uncommitted next version of a layer. Reads include its pending writes."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.spark, base.folder, base.version + 1, copy.deepcopy(base._manifest)
        )
        self._written: list[str] = []
        self._lock = threading.Lock()

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``."""
        self.drop(table)
        self.append(table, df)

    def append(
        self, table: str, df: DataFrame, partition: str = _UNPARTITIONED
    ) -> None:
        """Append rows to a table."""
        path = self._new_path(table)
        df.write.parquet(f"{self.folder}/{path}")
        self._add(table, df.schema, {partition: path})

    def replace_several(
        self,
        df: DataFrame,
        destination: Column,
        table_columns: Mapping[str, Sequence[str]],
        sort_by: Sequence[str] = (),
    ) -> None:
        """Overwrite several tables in one pass over ``df``.

        ``destination`` gives each row's target table, and ``table_columns`` each table's columns.
        Sorting within files lets later filters on ``sort_by`` skip most Parquet pages.
        """
        routed_df = df.withColumn(_PARTITION_COLUMN, destination).sortWithinPartitions(
            _PARTITION_COLUMN, *sort_by
        )
        self.drop(*table_columns)
        self._write_routed(routed_df, table_columns)

    def replace_partitions(
        self,
        df: DataFrame,
        destination: Column,
        partition: Column,
        overwrite_partitions: Mapping[str, Iterable[str]],
        codebook: Codebook | None = None,
    ) -> None:
        """Write rows to their ``destination`` tables, partitioned by ``partition`` as a string.

        ``overwrite_partitions`` lists the partitions to overwrite for every destination; all other
        partitions keep their files. Partition values must be valid in a file name. A ``codebook``
        reduces the shuffle size without changing the stored data.
        """
        for table, values in overwrite_partitions.items():
            for value in values if table in self else ():
                self._manifest["tables"][table]["partitions"].pop(value, None)
        routed_df = df.select(
            F.concat_ws(".", destination, partition).alias(_PARTITION_COLUMN), "*"
        )
        table_columns = dict.fromkeys(overwrite_partitions, df.columns)
        spark = df.sparkSession
        # Rebalancing yields few files per partition, and still splits large ones across tasks.
        if not codebook:
            num_partitions = min(
                int(spark.conf.get("spark.sql.shuffle.partitions")),
                _STREAMED_PARTITIONS,
            )
            self._write_routed(
                routed_df.hint("rebalance", num_partitions, _PARTITION_COLUMN),
                table_columns,
            )
            return
        # Each split of a shuffle partition writes one file per partition value in it, so start a
        # large write with as many shuffle partitions as the bypass merge threshold allows.
        encoded_df = codebook.encode(routed_df).hint(
            "rebalance", _STREAMED_PARTITIONS, _PARTITION_COLUMN
        )
        # Use small tasks: the writer sorts decoded rows, over ten times their shuffled size.
        with small_tasks(spark):
            self._write_routed(codebook.decode(encoded_df), table_columns)

    def compact(self, table: str) -> None:
        """Compact each partition that appends have spread over several folders into one folder."""
        partitions = self._manifest["tables"][table]["partitions"]
        for value, paths in partitions.items():
            if len(paths) > 1:
                path = self._new_path(table)
                self.read(table, [value]).hint("rebalance").write.parquet(
                    f"{self.folder}/{path}"
                )
                partitions[value] = [path]

    def show_only(self, table: str, columns: Sequence[str]) -> None:
        """Expose only ``columns`` when the table is accessed as ``snapshot[table]``."""
        self._manifest["tables"][table]["visible"] = list(columns)

    def drop(self, *tables: str) -> None:
        """Drop tables from the new version; earlier versions keep their files."""
        for table in tables:
            self._manifest["tables"].pop(table, None)

    def _write_routed(
        self, df: DataFrame, table_columns: Mapping[str, Sequence[str]]
    ) -> None:
        path = self._new_path(next(iter(table_columns)))
        df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.folder}/{path}")
        partition_paths: dict[str, dict[str, str]] = {
            table: {} for table in table_columns
        }
        for name in StoragePath(self.spark, f"{self.folder}/{path}").names():
            table, _, value = name.removeprefix(f"{_PARTITION_COLUMN}=").partition(".")
            partition_paths[table][value] = f"{path}/{name}"
        for table, columns in table_columns.items():
            self._add(
                table,
                StructType([df.schema[name] for name in columns]),
                partition_paths[table],
            )

    def _new_path(self, parent: str, prefix: str = "") -> str:
        path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self._written.append(path)
        return path

    def _add(
        self, table: str, schema: StructType, partition_paths: Mapping[str, str]
    ) -> None:
        with self._lock:
            entry = self._manifest["tables"].setdefault(table, {"partitions": {}})
            entry["schema"] = schema.toNullable().jsonValue()
            for value, path in partition_paths.items():
                entry["partitions"].setdefault(value, []).append(path)

    def _publish(self) -> None:
        temp_manifest = StoragePath(self.spark, self.folder) / self._new_path(
            "manifests", prefix="_"
        )
        temp_manifest.write_text(json.dumps(self._manifest))
        if not temp_manifest.rename(
            _manifest_path(self.spark, self.folder, self.version)
        ):
            self._discard()
            raise ConcurrentChangeError(
                f"{self.folder} already has a version {self.version}."
            )

    def _discard(self) -> None:
        for path in self._written:
            StoragePath(self.spark, f"{self.folder}/{path}").remove()


class Layer:
    """A versioned set of tables in a folder, which is created by the first change."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def snapshot(self) -> Snapshot:
        """Return the latest committed version, or an empty snapshot if there is none."""
        manifests = StoragePath(self.spark, f"{self.folder}/manifests").names()
        if not manifests:
            return Snapshot(self.spark, self.folder, 0, {"tables": {}, "notes": {}})
        version = int(manifests[-1].removesuffix(".json"))
        manifest = json.loads(
            _manifest_path(self.spark, self.folder, version).read_text()
        )
        return Snapshot(self.spark, self.folder, version, manifest)

    @contextmanager
    def change(self, **notes: object) -> Iterator[Change]:
        """Commit the block's writes as one new version, or roll back if the block raises."""
        change = Change(self.snapshot())
        change.notes.update(notes)
        try:
            yield change
        except BaseException:
            change._discard()
            raise
        change._publish()

    def store(self, **tables: DataFrame) -> Snapshot:
        """Overwrite the named tables atomically and return the new version."""
        with self.change() as change:
            for table, df in tables.items():
                change.replace(table, df)
        return change

    def note(self, **notes: object) -> None:
        """Commit metadata without changing any table."""
        with self.change(**notes):
            pass

    def superseded_folders(self) -> list[str]:
        """List the data folders unreferenced by the latest version, for a retention job to delete.

        Active readers may still need them, and they include an active writer's uncommitted folders.
        """
        snapshot = self.snapshot()
        root = StoragePath(self.spark, self.folder)
        referenced = {
            folder for table in snapshot for folder in snapshot.folders(table)
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for table in snapshot:
            for path in (
                f"{self.folder}/{table}/{name}" for name in (root / table).names()
            ):
                partitions = (
                    StoragePath(self.spark, path).names()
                    if path in referenced_parents
                    else []
                )
                candidates += [f"{path}/{partition}" for partition in partitions] or [
                    path
                ]
        return [folder for folder in candidates if folder not in referenced]


def _manifest_path(spark: SparkSession, folder: str, version: int) -> StoragePath:
    return StoragePath(spark, f"{folder}/manifests/{version:08d}.json")
