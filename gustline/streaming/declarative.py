"""The declarative twin of the ingest: four tables with named expectations.

One stream over the landing folder drives every stage inside each micro-batch:

* bronze: every parsed line; ``correct_schema`` (``_rescued_data IS NULL``) warns;
* silver: readings with an id and nothing rescued, a fixed column list with the
  id as an int; ``valid_id`` (``id IS NOT NULL``) warns;
* gold: silver left-joined to the status table; ``valid_id``
  (``status IS NOT NULL``) drops the readings without a status;
* status: the status folder's new files, loaded before gold runs.

Each stage writes the batch into its own partition with overwrite and its
pass/fail counts into the metrics table under the same batch id, so a replayed
batch replaces its rows and its metrics rather than doubling them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from gustline.functions import landing as L
from gustline.functions.turbine import SENSORS, turbine_id_as_int
from gustline.operators.labelling import label_readings
from gustline.operators.quality import Expectation, apply_expectations, metric_rows, read_metrics, summarize_metrics, write_batch_metrics
from gustline.sources.files import STATUS_SCHEMA
from gustline.streaming.ingest import (
    LINE_NO,
    bronze_schema,
    SOURCE_FILE,
    SchemaWidened,
    landing_stream,
    numbered_batch,
    stored_extra_columns,
    widen,
)
from gustline.streaming.layers import Layer, run_available
from gustline.streaming.status import ingest_status

CORRECT_SCHEMA = Expectation("correct_schema", "_rescued_data IS NULL", "warn")
VALID_ID = Expectation("valid_id", "id IS NOT NULL", "warn")
KNOWN_STATUS = Expectation("valid_id", "status IS NOT NULL", "drop")

COMMENTS = {
    "bronze": "every landing line once; what did not fit the schema is in _rescued_data",
    "silver": "readings that parsed in full and name a turbine; id is an int",
    "status": "last delivered health status files, each taken once",
    "gold": "silver readings of turbines with a known status",
}


def silver_columns(bronze: DataFrame) -> DataFrame:
    """Silver's fixed columns from bronze rows that have an id and nothing rescued."""
    kept = bronze.filter(F.col("ID").isNotNull() & F.col(L.RESCUED).isNull())
    return kept.select(
        *[F.col(c) for c in SENSORS],
        turbine_id_as_int(F.col("ID")).alias("id"),
        F.col("SPEED"),
        F.col("TIMESTAMP"),
        F.col(L.RESCUED),
    )


@dataclass
class QualityPipeline:
    root: str
    landing: str
    status_dir: str
    evolve: bool = True
    max_files_per_trigger: int = 1000
    prefix: str = "turbine_"
    suffix: str = ""

    def layer(self, stage: str) -> Layer:
        return Layer(self.root, f"{self.prefix}{stage}{self.suffix}")

    @property
    def metrics_path(self) -> str:
        return f"{self.root}/_quality_metrics"

    def run(self, spark: SparkSession) -> None:
        """One incremental run: status first, then the landing stream through bronze, silver and gold."""
        bronze, silver, gold, status = (self.layer(s) for s in ("bronze", "silver", "gold", "status"))
        ingest_status(spark, self.status_dir, status)
        while True:
            extras = stored_extra_columns(spark, bronze)
            handle = self._batch_handler(spark, extras)
            stream = landing_stream(spark, self.landing, self.max_files_per_trigger)
            try:
                run_available(stream, handle, bronze.checkpoint)
                break
            except Exception as error:
                if SchemaWidened.MARKER not in str(error):
                    raise
        self.register(spark)

    def _batch_handler(self, spark: SparkSession, extras: list):
        bronze, silver, gold, status = (self.layer(s) for s in ("bronze", "silver", "gold", "status"))

        def handle(batch: DataFrame, batch_id: int) -> None:
            with numbered_batch(batch, extras if self.evolve else None) as (lines, _, _, fresh):
                if fresh and widen(spark, bronze, lines, extras, order=[SOURCE_FILE, LINE_NO]):
                    raise SchemaWidened(SchemaWidened.MARKER)
                parsed = L.parse_lines(lines, extra_columns=extras, keep=[SOURCE_FILE, LINE_NO]).persist()
                rows = []
                b_rows, b_obs = apply_expectations(parsed, [CORRECT_SCHEMA], "bronze")
                bronze.write_batch(b_rows, batch_id)
                rows += metric_rows(bronze.name, [CORRECT_SCHEMA], b_obs, batch_id)
                s_rows, s_obs = apply_expectations(silver_columns(parsed), [VALID_ID], "silver")
                silver.write_batch(s_rows, batch_id)
                rows += metric_rows(silver.name, [VALID_ID], s_obs, batch_id)
                labels = status.read(spark) if status.exists(spark) else spark.createDataFrame([], STATUS_SCHEMA)
                joined = label_readings(silver_columns(parsed), labels, key="id")
                g_rows, g_obs = apply_expectations(joined, [KNOWN_STATUS], "gold")
                gold.write_batch(g_rows, batch_id)
                rows += metric_rows(gold.name, [KNOWN_STATUS], g_obs, batch_id)
                write_batch_metrics(spark, rows, self.metrics_path, batch_id)
                parsed.unpersist()

        return handle

    def schemas(self, spark: SparkSession) -> dict:
        """Current columns of the four tables (bronze from its stored schema)."""
        bronze = bronze_schema(stored_extra_columns(spark, self.layer("bronze")))
        silver = silver_columns(spark.createDataFrame([], bronze)).schema
        gold = StructType(list(silver.fields) + [StructField("status", StringType())])
        status = StructType([StructField("id", IntegerType()), StructField("status", StringType())])
        return {"bronze": bronze, "silver": silver, "gold": gold, "status": status}

    def read(self, spark: SparkSession, stage: str) -> DataFrame:
        """Rows of ``stage`` (bronze, silver, gold or status) read with its known schema."""
        return self.layer(stage).read(spark, schema=self.schemas(spark)[stage])

    def register(self, spark: SparkSession) -> None:
        """Name the four tables in the catalog with their comments, and the metrics as a view."""
        schemas = self.schemas(spark)
        for stage, comment in COMMENTS.items():
            self.layer(stage).register(spark, schemas[stage], comment)
        self.metrics(spark).createOrReplaceTempView(f"{self.prefix}quality_metrics")

    def metrics(self, spark: SparkSession) -> DataFrame:
        """Passed and failed counts per table and expectation, summed over batches."""
        return summarize_metrics(read_metrics(spark, self.metrics_path))
