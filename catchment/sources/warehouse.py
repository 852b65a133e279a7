"""Storage layout of the warehouse."""

from pyspark.sql import SparkSession

from catchment.sources.layer import Layer
from catchment.sources.scratch import new_scratch_path


class Warehouse:
    """The layers under one root folder, by default a temporary one in the checkpoint folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "warehouse"))
        self.bronze = self.layer("bronze")
        self.silver = self.layer("silver")
        self.quality = self.layer("quality")
        self.gold = self.layer("gold")
        self.maps = self.layer("maps")

    def layer(self, name: str) -> Layer:
        """Return the named layer. Independently scheduled jobs each commit to their own layer."""
        return Layer(self.spark, f"{self.folder}/{name}")
