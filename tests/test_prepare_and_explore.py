import math

import numpy as np
import pytest

from gustline.plans import explore as E
from gustline.plans import modelling_inputs as M
from gustline.plans import registry as R
from tests.compare import assert_same, duck

SQL_CASES = [
    (M.silver_clean, M.SILVER_CLEAN_SQL),
    (M.label_left_join, M.LABEL_LEFT_JOIN_SQL),
    (M.label_required_join, M.LABEL_REQUIRED_JOIN_SQL),
    (M.index_status_label, M.INDEX_STATUS_LABEL_SQL),
    (M.scale_sensor_features, M.SCALE_SENSOR_FEATURES_SQL),
    (M.limit_training_rows, M.LIMIT_TRAINING_ROWS_SQL),
    (E.pair_regression, E.PAIR_REGRESSION_SQL),
    (R.best_run, R.BEST_RUN_SQL),
    (R.promote_model, R.PROMOTE_MODEL_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, job, sql, which, request):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_feature_table_is_registered(spark, small):
    df = M.feature_table_build(spark, small)
    assert spark.catalog.tableExists("turbine_gold_for_ml")
    assert_same(df, small, M.FEATURE_ROWS_SQL)


def test_label_required_join_counts_violations(spark, small):
    from gustline.plans import inputs

    rows, obs = M.label_required(inputs.gold(spark, small))
    kept = rows.count()
    metrics = obs.get
    _, total = duck(small, f"SELECT count(*) FROM ({M.LABEL_LEFT_JOIN_SQL}) g")
    assert metrics["__rows"] == total[0][0]
    assert metrics["__rows"] - metrics["passed_0"] == total[0][0] - kept


def test_split_is_complete_repeatable_and_order_free(spark, medium):
    a = M.train_test_split(spark, medium)
    n = a.count()
    test_n = a.filter("split = 'test'").count()
    assert abs(test_n - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1
    shuffled = a.drop("split").repartition(7).orderBy("AN5")
    from gustline.operators.features import hash_split

    b = hash_split(shuffled, (0.9, 0.1), 5)
    key = ["AN3", "AN4", "AN5", "AN6", "AN7", "AN8", "AN9", "AN10", "Speed", "status", "split"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))


def _exact_density(values, h, grid):
    z = (grid[:, None] - values[None, :]) / h
    return np.exp(-0.5 * z * z).sum(axis=1) / (len(values) * h * math.sqrt(2 * math.pi))


def test_density_1d_close_to_brute_force(spark, small):
    got = E.density_1d(spark, small).toPandas()
    _, rows = duck(small, f"SELECT AN3, SPEED FROM ({M.LABEL_LEFT_JOIN_SQL}) g")
    for col, idx in (("AN3", 0), ("SPEED", 1)):
        v = np.array([r[idx] for r in rows if r[idx] is not None and not math.isnan(r[idx])])
        h = v.std(ddof=1) * len(v) ** (-1 / 5)
        part = got[got.column == col].sort_values("x")
        assert len(part) == 256
        grid = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 256)
        assert np.allclose(part.x.values, grid)
        exact = _exact_density(v, h, grid)
        assert np.max(np.abs(part.density.values - exact)) <= 0.01 * exact.max()


def test_density_2d_close_to_brute_force(spark, small):
    got = E.density_2d(spark, small).toPandas().sort_values(["x", "y"])
    _, rows = duck(small, f"SELECT AN3, SPEED FROM ({M.LABEL_LEFT_JOIN_SQL}) g")
    pairs = np.array([r for r in rows if None not in r and not any(math.isnan(x) for x in r)])
    a, b = pairs[:, 0], pairs[:, 1]
    n = len(a)
    ha, hb = a.std(ddof=1) * n ** (-1 / 6), b.std(ddof=1) * n ** (-1 / 6)
    gx = np.linspace(a.min() - 3 * ha, a.max() + 3 * ha, 64)
    gy = np.linspace(b.min() - 3 * hb, b.max() + 3 * hb, 64)
    ka = np.exp(-0.5 * ((gx[:, None] - a[None, :]) / ha) ** 2)
    kb = np.exp(-0.5 * ((gy[:, None] - b[None, :]) / hb) ** 2)
    exact = (ka @ kb.T) / (n * ha * hb * 2 * math.pi)
    assert len(got) == 64 * 64
    dens = got.density.values.reshape(64, 64)
    assert np.max(np.abs(dens - exact)) <= 0.01 * exact.max()


def test_sensor_quantiles_rank_error(spark, small):
    got = {r["column"]: r for r in E.sensor_quantiles(spark, small).collect()}
    _, rows = duck(small, "SELECT AN3, AN4, AN5, AN6, AN7, AN8, AN9, AN10, SPEED FROM sensor_readings")
    names = ["AN3", "AN4", "AN5", "AN6", "AN7", "AN8", "AN9", "AN10", "SPEED"]
    for i, c in enumerate(names):
        v = np.sort([r[i] for r in rows if r[i] is not None and not math.isnan(r[i])])
        assert got[c]["n"] == len(v)
        for p, key in ((0.01, "p01"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            q = got[c][key]
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            target = p * len(v)
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1


def test_label_required_join_records_violations(spark, small):
    rows = M.label_required_join(spark, small)
    folder = rows.inputFiles()[0].rsplit("/turbine_gold/", 1)[0]
    from gustline.operators.quality import read_metrics

    m = read_metrics(spark, f"{folder}/_quality_metrics").first()
    _, total = duck(small, f"SELECT count(*) FROM ({M.LABEL_LEFT_JOIN_SQL}) g")
    assert (m.table_name, m.constraint_name, m.action) == ("turbine_gold", "valid_id", "drop")
    assert m.passed == rows.count() and m.failed == total[0][0] - rows.count()
