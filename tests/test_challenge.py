import pytest
from gustline.plans import challenge, inputs


def test_both_models_are_tested_on_later_readings(spark, small):
    rows = {r.role: r for r in challenge.challenge_production_model(spark, small).collect()}
    known = challenge.timed_rows(inputs.gold(spark, small))
    for role, until in (("champion", "2026-03-30"), ("challenger", "2026-04-20")):
        assert rows[role].train_rows == known.where(f"TIMESTAMP < '{until}'").count()
        assert rows[role].test_rows == known.where("TIMESTAMP >= '2026-04-20'").count()
        assert rows[role].accuracy >= 0.8
    better = rows["challenger"].f2_label0 > max(0.8, rows["champion"].f2_label0)
    assert (rows["champion"].stage, rows["challenger"].stage) == (("Archived", "Production") if better else ("Production", "None"))


def test_a_task_trains_on_a_bounded_number_of_rows(spark):
    rows = spark.range(0, 1000, 1, 2)
    dealt = challenge.in_parts(rows, 100)
    assert dealt.rdd.getNumPartitions() == 10 and dealt.count() == 1000
    assert challenge.in_parts(rows, 500) is rows
