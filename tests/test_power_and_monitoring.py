import math

import pytest
from pyspark.sql import functions as F

from gustline.functions.turbine import SENSORS
from gustline.plans import inputs, power


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_predicted_power_beats_the_curve_and_is_never_missing(spark, small, odd, name):
    folder = {"sf0.001": small, "odd": odd}[name]
    rows = power.predict_power(spark, folder)
    late = inputs.power(spark, folder).where(F.col("date") >= F.lit(power.POWER_CUTOFF))
    columns = ["turbine_id", "date", F.coalesce(F.nanvl("power", F.lit(-1.0)), F.lit(-2.0))]
    assert rows.select(columns).exceptAll(late.select(columns)).isEmpty() and rows.count() == late.count()
    assert rows.where("predicted_power IS NULL OR isnan(predicted_power)").isEmpty()
    if name == "odd":
        return  # too few rows to learn from
    known = "power IS NOT NULL AND NOT isnan(power)"
    error = rows.where(known).agg(F.avg(F.abs(F.col("power") - F.col("predicted_power")))).first()[0]
    curve = late.where(known).agg(F.avg(F.abs(F.col("power") - F.col("theoretical_power_curve")))).first()[0]
    assert error <= 0.8 * curve
