"""Jobs over the run and promotion tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import registry as R
from gustline.session import prepare
from gustline.sources.tables import read_table

BEST_RUN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY f2_label0 DESC, run_id) AS INTEGER) AS rank, run_id,
       f2_label0, model_path
FROM (SELECT * FROM model_runs
      WHERE status = 'FINISHED' AND model_tag = 'turbine_gbt' AND f2_label0 > 0.8
      ORDER BY f2_label0 DESC, run_id LIMIT 3) t
"""

PROMOTE_MODEL_SQL = """
SELECT name, version, run_id,
       CASE WHEN version = max(version) OVER (PARTITION BY name) THEN 'Production' ELSE 'Archived' END AS stage
FROM (SELECT name, run_id,
             CAST(row_number() OVER (PARTITION BY name ORDER BY requested_at, run_id) AS BIGINT) AS version
      FROM model_promotions) v
"""


def best_run(spark: SparkSession, folder: str, tag: str = "turbine_gbt") -> DataFrame:
    """Up to three best finished runs of ``tag`` whose f2_label0 passes 0.8."""
    return R.best_runs(read_table(prepare(spark), folder, "model_runs"), tag)


def promote_model(spark: SparkSession, folder: str) -> DataFrame:
    """Model versions and stages derived from the promotion requests."""
    return R.model_versions(read_table(prepare(spark), folder, "model_promotions"))
