import pytest

from gustline.plans import inputs, reports
from tests.compare import assert_same


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_daily_report_matches_sql(spark, small, odd, name):
    folder = {"sf0.001": small, "odd": odd}[name]
    assert_same(reports.turbine_daily_report(spark, folder), folder, reports.TURBINE_DAILY_REPORT_SQL)


def test_rows_delivered_again_change_nothing(spark, odd):
    readings, power = inputs.readings(spark, odd), inputs.power(spark, odd)
    for report, rows in ((reports.daily_vibration, readings), (reports.daily_energy, power)):
        once, twice = (sorted(map(str, report(r).drop("avg_speed", "vibration_rms", "energy_kwh", "expected_kwh").collect())) for r in (rows, rows.union(rows)))
        assert once == twice
