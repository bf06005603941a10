"""Setting up (and resetting) the ingest environment under one root.

Tables, their checkpoints and stored schemas live together in a generation
folder ``<root>/gen-<n>``.  A reset starts the next generation: the catalog
tables, also those that another process made, are dropped and re-created over fresh folders, the streams start from
new checkpoints, so every landing file is ingested again exactly once.  After the
switch, the generation before it is deleted with its checkpoints and schemas if
the same ``Environment`` made it; others are left for the operator to remove.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from gustline.plans.tables import load_power
from gustline.sources import fs
from gustline.sources.files import create_typed_table
from gustline.streaming.medallion import Medallion
from gustline.streaming.status import load_new_files


@dataclass
class Environment:
    root: str
    landing: str
    status_dir: str
    power_json: str
    status_table: str = "turbine_status"
    power_table: str = "turbine_power"
    _made: set = field(default_factory=set, repr=False)

    @property
    def _marker(self) -> str:
        return f"{self.root}/CURRENT"

    def generation(self, spark: SparkSession) -> int:
        text = fs.read_text(spark, self._marker)
        return int(text) if text else 0

    def tables(self, spark: SparkSession) -> str:
        return f"{self.root}/gen-{self.generation(spark)}"

    def power_path(self, spark: SparkSession) -> str:
        return f"{self.tables(spark)}/{self.power_table}"

    def status_path(self, spark: SparkSession) -> str:
        return f"{self.tables(spark)}/{self.status_table}"

    def medallion(self, spark: SparkSession) -> Medallion:
        return Medallion(self.tables(spark), self.landing, lambda: spark.table(self.status_table))

    def setup(self, spark: SparkSession, reset: bool = False) -> bool:
        """Reset when asked or when the power table is missing; returns whether it reset."""
        if not reset and fs.exists(spark, f"{self.power_path(spark)}/_SUCCESS"):
            if not spark.catalog.tableExists(self.status_table):
                spark.catalog.createTable(self.status_table, path=self.status_path(spark), source="parquet")
            return False
        before = self.tables(spark)
        if fs.exists(spark, self._marker) or fs.exists(spark, self.tables(spark)):
            fs.write_text(spark, self._marker, str(self.generation(spark) + 1))
        for table in (self.power_table, self.status_table, *self.medallion(spark).names.values()):
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        load_power(spark, self.power_json, self.power_path(spark), self.power_table)
        create_typed_table(spark, self.status_table, "id int, status string", self.status_path(spark))
        load_new_files(spark, self.status_table, self.status_dir)
        self._made.add(self.tables(spark))
        if before in self._made and before != self.tables(spark):
            fs.delete_folder(spark, before)
            self._made.remove(before)
        return True

    def ingest(self, spark: SparkSession):
        """Run the medallion ingest in the current generation; returns the gold rows."""
        m = self.medallion(spark)
        m.run(spark)
        return m.read(spark, "gold")
