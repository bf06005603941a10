import pytest
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import functions as F
from gustline.plans import modelling_inputs as M


def test_label_index_matches_string_indexer(spark, small):
    f = M.features(spark, small)
    ours = {r.status: r.label for r in M.index_status_label(spark, small).collect()}
    model = StringIndexer(inputCol="status", outputCol="label", stringOrderType="frequencyDesc").fit(f)
    assert ours == {s: float(i) for i, s in enumerate(model.labels)}


@pytest.fixture(scope="module")
def banded(spark):
    """Rows whose label changes with each tenth of the one feature."""
    rows = spark.range(600).select((F.floor(F.col("id") / 60) % 2).cast("double").alias("label"), (F.col("id") / 600).alias("x"))
    return VectorAssembler(inputCols=["x"], outputCol="features").transform(rows).repartition(6).persist()
