"""Edge cases of the dashboard and registry rules, on small made-up rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gustline.functions import turbine as T
from gustline.operators import dashboards as D
from gustline.operators import registry as R

UTC = dt.timezone.utc


def test_dashboard_sectors(spark):
    cases = [(0.0, "S"), (11.99, "S"), (12.0, "NNE"), (32.99, "NNE"), (33.0, "S"), (33.5, "S"), (34.0, "NE"),
             (169.0, "S"), (192.0, "SSW"), (347.9, "NNW"), (348.0, "S"), (349.0, "S"), (360.0, "S"), (None, "S")]
    df = spark.createDataFrame(cases, "deg float, want string")
    got = df.select("want", T.dashboard_sector(F.col("deg")).alias("got")).collect()
    assert all(r.want == r.got for r in got), got


def test_compass_sectors(spark):
    cases = [(0.0, "N"), (360.0, "N"), (11.24, "N"), (11.25, "NNE"), (348.74, "NNW"), (348.75, "N"),
             (180.0, "S"), (90.0, "E"), (None, None)]
    df = spark.createDataFrame(cases, "deg double, want string")
    got = df.select("want", T.compass_sector(F.col("deg")).alias("got")).collect()
    assert all(r.want == r.got for r in got), got


def test_power_output_keeps_timestamp_grain(spark):
    # made-up power rows: two slots on one day, one slot with only null power
    rows = [(1, dt.datetime(2026, 3, 1, 0, 0, tzinfo=UTC), 1.0), (2, dt.datetime(2026, 3, 1, 0, 0, tzinfo=UTC), 2.0),
            (1, dt.datetime(2026, 3, 1, 0, 10, tzinfo=UTC), 4.0), (1, dt.datetime(2026, 3, 2, 0, 10, tzinfo=UTC), None)]
    power = spark.createDataFrame(rows, "turbine_id bigint, date timestamp, power float")
    slots = sorted((r.date.isoformat(), r.power) for r in D.power_output(power).collect())
    assert slots == [("2026-03-01", 3.0), ("2026-03-01", 4.0), ("2026-03-02", None)]
    days = sorted((r.date.isoformat(), r.power) for r in D.power_output(power, daily=True).collect())
    assert days == [("2026-03-01", 7.0), ("2026-03-02", None)]


def test_forecast_accuracy_rules(spark):
    rows = [("damaged", "1.0"), ("healthy", "0.0"), ("healthy", None), (None, "0.0"), ("damaged", "0.0")]
    df = spark.createDataFrame(rows, "status string, status_forecast string").withColumn("ID", F.lit(1.0))
    assert D.forecast_accuracy(df).first().accuracy == pytest.approx(60.0)
    empty = spark.createDataFrame([], "status string, status_forecast string")
    assert D.forecast_accuracy(empty).first().accuracy is None


def _silver(spark, rows):
    return spark.createDataFrame(rows, "ID double, TIMESTAMP timestamp, SPEED double")


def test_fleet_status_conflicting_and_missing_status(spark):
    # made-up readings and labels: turbine 1 has two statuses, turbine 3 none, turbine 4 a null one
    t = dt.datetime(2026, 3, 1, tzinfo=UTC)
    silver = _silver(spark, [(1.0, t, 1.0), (1.0, t, 2.0), (3.0, t, 1.0), (4.0, t, 1.0), (2.0, t, 1.0)])
    status = spark.createDataFrame([(1, "healthy"), (1, "damaged"), (2, "healthy"), (2, "healthy"), (4, None), (9, "damaged")], "id int, status string")
    got = {r.status: r.c for r in D.fleet_status(silver, status).collect()}
    assert got == {"healthy": 2, "damaged": 1, None: 2}
    assert D.gold_row_count(silver, status).first().rows == 2 * 2 + 1 + 1 + 2


def test_daily_speed_nan_and_null_days(spark):
    t1, t2 = dt.datetime(2026, 3, 1, 5, tzinfo=UTC), dt.datetime(2026, 3, 2, 5, tzinfo=UTC)
    silver = _silver(spark, [(1.0, t1, 1.0), (1.0, t1, float("nan")), (2.0, t2, None), (2.0, None, 4.0), (3.0, None, 2.0)])
    status = spark.createDataFrame([(3, "healthy"), (3, "damaged")], "id int, status string")
    got = {r.date: r.avg_speed for r in D.daily_avg_speed(silver, status).collect()}
    assert math.isnan(got[dt.date(2026, 3, 1)])
    assert got[dt.date(2026, 3, 2)] is None
    assert got[None] == pytest.approx((4.0 + 2.0 + 2.0) / 3)
    by_status = {(r.date, r.status): (r.avg_speed, r.readings) for r in D.daily_avg_speed(silver, status, by_status=True).collect()}
    assert by_status[(None, "healthy")] == (2.0, 1) and by_status[(None, None)] == (4.0, 1)


def test_best_runs_gate_and_order(spark):
    runs = spark.createDataFrame(
        [("b", "turbine_gbt", "FINISHED", 0.9, "p/b"), ("a", "turbine_gbt", "FINISHED", 0.9, "p/a"),
         ("c", "turbine_gbt", "FINISHED", 0.95, "p/c"), ("d", "turbine_gbt", "FINISHED", 0.8, "p/d"),
         ("e", "turbine_gbt", "FAILED", 0.99, "p/e"), ("f", "turbine_gbt", "FINISHED", None, None),
         ("g", "baseline", "FINISHED", 0.99, "p/g"), ("h", "turbine_gbt", "FINISHED", 0.85, "p/h")],
        "run_id string, model_tag string, status string, f2_label0 double, model_path string",
    )
    got = [(r["rank"], r.run_id) for r in R.best_runs(runs).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]
    assert R.best_runs(runs, tag="nothing").count() == 0


def test_model_versions_ties_and_repeats(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [("m", "r2", t), ("m", "r1", t), ("m", "r1", t + dt.timedelta(days=1)), ("n", "r9", t)]
    got = sorted(tuple(r) for r in R.model_versions(spark.createDataFrame(rows, "name string, run_id string, requested_at timestamp")).collect())
    assert got == [("m", 1, "r1", "Archived"), ("m", 2, "r2", "Archived"), ("m", 3, "r1", "Production"), ("n", 1, "r9", "Production")]
