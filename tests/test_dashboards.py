import pytest

from gustline.plans import dashboards as P
from tests.compare import assert_same

CASES = [
    (P.gold_row_count, P.GOLD_ROW_COUNT_SQL),
    (P.daily_avg_speed, P.DAILY_AVG_SPEED_SQL),
    (P.daily_avg_speed_by_status, P.DAILY_AVG_SPEED_BY_STATUS_SQL),
    (P.fleet_status, P.FLEET_STATUS_SQL),
    (P.power_output, P.POWER_OUTPUT_SQL),
    (P.power_output_daily, P.POWER_OUTPUT_DAILY_SQL),
    (P.wind_rose, P.WIND_ROSE_SQL),
    (P.wind_rose_corrected, P.WIND_ROSE_CORRECTED_SQL),
    (P.wind_rose_by_status, P.WIND_ROSE_BY_STATUS_SQL),
    (P.power_curve_gap, P.POWER_CURVE_GAP_SQL),
    (P.power_forecast_error, P.POWER_FORECAST_ERROR_SQL),
    (P.duplicate_deliveries, P.DUPLICATE_DELIVERIES_SQL),
    (P.sensor_drift_daily, P.SENSOR_DRIFT_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_dashboard_matches_sql(spark, job, sql, which, request):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_approx_fleet_status_within_five_percent(spark, medium):
    from tests.compare import duck

    got = {r["status"]: r["c_approx"] for r in P.approx_fleet_status(spark, medium).collect()}
    _, exact = duck(medium, P.APPROX_FLEET_STATUS_EXACT_SQL)
    assert set(got) == {s for s, _ in exact}
    for status, c in exact:
        assert abs(got[status] - c) <= 0.05 * c


def test_power_prediction_view_registers_sql_view(spark, small):
    df = P.power_prediction_view(spark, small)
    assert spark.catalog.tableExists("turbine_power_prediction")
    assert df.count() == spark.read.parquet(f"{small}/power_readings.parquet").count()


def test_late_readings_match_exact_median(spark, small):
    import math
    from collections import defaultdict

    got = {r.source_file: r for r in P.late_readings_by_file(spark, small).collect()}
    times = defaultdict(list)
    for r in spark.read.parquet(f"{small}/sensor_readings.parquet").select("source_file", "TIMESTAMP").collect():
        if r.TIMESTAMP is not None:
            times[r.source_file].append(r.TIMESTAMP.timestamp())
    assert set(got) == set(times)
    for f, ts in times.items():
        ts.sort()
        median = ts[math.ceil(0.5 * len(ts)) - 1]
        late = sum(1 for t in ts if (median - t) / 3600 > 1.0)
        row = got[f]
        assert row.readings == len(ts) and row.late == late
        assert abs(row.median_time.timestamp() - median) < 1e-3
        assert row.max_hours_late == pytest.approx(max(0.0, (median - ts[0]) / 3600))
