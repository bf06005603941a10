"""The plans Spark picks: pruned scans, pushed filters, broadcast joins, and the shuffle fallback."""

import contextlib
import io
from collections import Counter

import pytest

from gustline.operators import dashboards as D
from gustline.operators.labelling import clean_readings, label_readings
from gustline.operators.quality import Expectation, ExpectationFailed, apply_expectations, metric_rows
from gustline.plans import dashboards as P


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_fleet_status_prunes_pushes_and_broadcasts(spark, small):
    plan = _plan(P.fleet_status(spark, small))
    assert "ReadSchema: struct<ID:double>" in plan
    assert "PushedFilters: [IsNotNull(ID)]" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_daily_speed_reads_three_columns(spark, small):
    plan = _plan(P.daily_avg_speed(spark, small))
    assert "ReadSchema: struct<ID:double,TIMESTAMP:timestamp,SPEED:double>" in plan


def test_wind_rose_reads_three_power_columns(spark, small):
    plan = _plan(P.wind_rose(spark, small))
    assert "ReadSchema: struct<power:float,wind_speed:float,wind_direction:float>" in plan


def test_join_without_broadcast_gives_the_same_gold(spark, odd):
    readings = clean_readings(spark.read.parquet(f"{odd}/sensor_readings.parquet"))
    status = spark.read.parquet(f"{odd}/turbine_status.parquet")
    broadcast = label_readings(readings, status)
    shuffled = label_readings(readings, status, row_limit=0)
    key = ["reading_id", "source_file", "status"]
    assert Counter(map(tuple, broadcast.select(key).collect())) == Counter(map(tuple, shuffled.select(key).collect()))
    assert sorted(map(tuple, D.fleet_status(readings, status, row_limit=0).select("status", "c").collect()), key=str) == sorted(
        map(tuple, D.fleet_status(readings, status).select("status", "c").collect()), key=str
    )


def test_fail_expectation_stops(spark):
    # made-up rows, one without an id
    df = spark.createDataFrame([(1,), (None,)], "id int")
    checks = [Expectation("has_id", "id IS NOT NULL", "fail")]
    rows, obs = apply_expectations(df, checks)
    rows.count()
    with pytest.raises(ExpectationFailed):
        metric_rows("t", checks, obs, 0)
