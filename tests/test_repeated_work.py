"""Jobs that are run again, stopped half-way, or given many equal rows."""

import pytest
from pyspark.sql import functions as F

from gustline.functions.landing import parse_lines
from gustline.functions.turbine import turbine_id_as_int
from gustline.operators.features import hash_split
from gustline.sources import fs
from gustline.sources.files import create_typed_table
from gustline.streaming import status


def test_copies_are_split_by_the_weights(spark):
    rows = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("x"), F.lit("a").alias("s"))
    split = hash_split(rows, seed=5).persist()
    assert split.groupBy("x", "s").count().exceptAll(rows.groupBy("x", "s").count()).isEmpty()
    for part, n in ((split, 30_000), (split.where("x = 0"), 10_001)):
        test = part.where("split = 'test'").count()
        assert abs(test - 0.1 * n) <= 3 * (0.09 * n) ** 0.5 + 1
    again = hash_split(rows.repartition(7), seed=5)
    assert again.exceptAll(split).isEmpty()


def test_a_load_stopped_after_its_log_is_finished_once(spark, scratch, monkeypatch):
    spark.createDataFrame([(1, "healthy"), (2, None)], "id int, status string").write.parquet(f"{scratch}/drop")
    create_typed_table(spark, "test_stopped_load", "id int, status string", f"{scratch}/table")
    move = fs.move_files

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(fs, "move_files", stop)
    with pytest.raises(InterruptedError):
        status.load_new_files(spark, "test_stopped_load", f"{scratch}/drop")
    monkeypatch.setattr(fs, "move_files", move)
    for _ in range(2):
        status.load_new_files(spark, "test_stopped_load", f"{scratch}/drop")
        assert sorted(r.id for r in spark.table("test_stopped_load").collect()) == [1, 2]


def test_landing_values_at_the_edges(spark):
    ids = spark.createDataFrame([("\t7 ",), ("\n8.0\r",)], "raw string").select(turbine_id_as_int(F.col("raw")))
    assert [r[0] for r in ids.collect()] == [7, 8]
    # Made-up lines: an offset in hours, and a number after a bare minus infinity.
    lines = ['{"TIMESTAMP": "2026-03-01T10:00:00+01"}', '{"AN3": -Infinity, "odd": 3.170000e+01}']
    rows = parse_lines(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    assert rows[0]["_rescued_data"] is None and rows[0]["TIMESTAMP"] is not None
    assert "3.170000e+01" in rows[1]["_rescued_data"]
