import datetime as dt

from gustline.functions.turbine import SENSORS
from gustline.streaming.vibration import HourlyVibration

SCHEMA = "reading_id bigint, source_file string, ID double, TIMESTAMP timestamp, " + ", ".join(f"{c} double" for c in [*SENSORS, "SPEED"])


def reading(number, file, turbine, hour, value, speed=1.0):
    time = dt.datetime(2026, 3, 1, hour, 30, tzinfo=dt.timezone.utc) if hour is not None else None
    return (number, file, turbine, time, value, *[None] * 7, speed)


def test_late_and_repeated_readings_in_any_batches(spark, scratch):
    # Made-up readings; 1 and 2 come again with other values, 4 is late, 5 has no turbine at first.
    files = [
        [reading(1, "a", 7.0, 1, 3.0), reading(2, "a", 7.0, 1, 4.0, float("nan")), reading(5, "a", None, 1, 9.0)],
        [reading(1, "b", 7.0, 2, 100.0), reading(3, "b", 7.0, 2, float("nan"), None), reading(5, "b", 7.0, 1, 9.0)],
        [reading(2, "c", 7.0, 1, 100.0), reading(4, "c", 7.0, 1, 5.0, 4.0), reading(6, "c", 7.0, None, 5.0)],
    ]
    results = []
    for i, batches in enumerate([files, [files[0] + files[1], files[2]], [sum(files, [])]]):
        stream = HourlyVibration(f"{scratch}/{i}/tables", f"{scratch}/{i}/landing")
        for rows in batches:
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(stream.landing)
            stream.run(spark, SCHEMA)
            stream.run(spark, SCHEMA)  # nothing new: nothing changes
            assert stream.read(spark).count() > 0
        results.append(sorted((r.hour.hour, r.readings, r.avg_speed, r.vibration_rms) for r in stream.read(spark).collect()))
    assert results[0] == results[1] == results[2]
    (_, first, speed, level), (_, second, no_speed, no_level) = results[0]
    assert (first, speed, round(level**2, 9)) == (3, 2.5, round(50 / 3, 9))
    assert (second, no_speed, no_level) == (1, None, None)
