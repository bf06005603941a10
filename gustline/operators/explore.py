"""Exploration statistics: the numbers behind the pair-plot of AN3, speed and status.

Densities use a Gaussian kernel with Scott's bandwidth.  Values are first
counted in narrow bins (a fraction of the bandwidth wide) with an ordinary
``groupBy``, so the data is read once and only bin counts are shuffled.  Each
bin then contributes to the grid points within eight bandwidths of it (the
kernel beyond that is below 1e-14 of its peak), computed from the grid index
without any join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.turbine import SENSORS

_REACH = 8.0
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def _valid(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def _phi(z):
    return F.lit(_INV_SQRT_2PI) * F.exp(F.lit(-0.5) * z * z)


def _axis(stats, name, dims, points, bins_per_h):
    n, s, lo, hi = stats[f"{name}_n"], stats[f"{name}_s"], stats[f"{name}_lo"], stats[f"{name}_hi"]
    if not n or s is None or s == 0 or math.isnan(s):
        return None
    h = s * n ** (-1.0 / (dims + 4))
    start = lo - 3 * h
    step = (hi + 3 * h - start) / (points - 1)
    return {"n": n, "h": h, "start": start, "step": step, "points": points, "width": h / bins_per_h, "lo": lo}


def _stats(df, columns):
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}_n"),
            F.stddev_samp(c).alias(f"{c}_s"),
            F.min(c).alias(f"{c}_lo"),
            F.max(c).alias(f"{c}_hi"),
        ]
    return df.agg(*aggs).first().asDict()


def _grid_reach(center, axis, prefix):
    """Explode the grid indices within reach of a bin centre; adds ``{prefix}_i`` and ``{prefix}_x``."""
    first = F.greatest(F.lit(0), F.ceil((center - F.lit(_REACH * axis["h"] + axis["start"])) / F.lit(axis["step"])))
    last = F.least(
        F.lit(axis["points"] - 1), F.floor((center + F.lit(_REACH * axis["h"] - axis["start"])) / F.lit(axis["step"]))
    )
    return first.cast("int"), last.cast("int")


def _indices(first, last):
    """Grid indices first..last, empty when the bin reaches no grid point."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def density_1d(values: DataFrame, columns=("AN3", "SPEED"), points: int = 256, bins_per_h: int = 50) -> DataFrame:
    """Kernel density of each column on ``points`` grid points: (column, x, density).

    All columns share one pass for their ranges and one for their bins.  Columns
    without spread have no density and are left out.
    """
    valid = values.select(*(F.when(_valid(c), F.col(c).cast("double")).alias(c) for c in columns))
    stats = _stats(valid, columns)
    axes = {c: axis for c in columns if (axis := _axis(stats, c, 1, points, bins_per_h))}
    if not axes:
        return values.sparkSession.createDataFrame([], "column string, x double, density double")

    def of(name: str):
        """That number of the row's column."""
        return F.element_at(F.create_map(*(F.lit(v) for c, a in axes.items() for v in (c, float(a[name])))), F.col("column"))

    each = [F.struct(F.lit(c).alias("column"), F.floor((F.col(c) - a["lo"]) / a["width"]).alias("b")) for c, a in axes.items()]
    bins = valid.select(F.inline(F.array(*each))).where("b IS NOT NULL").groupBy("column", "b").agg(F.count(F.lit(1)).alias("k"))
    bins = bins.select("column", "k", (of("lo") + (F.col("b") + 0.5) * of("width")).alias("c"))
    low = F.greatest(F.lit(0), F.ceil((F.col("c") - _REACH * of("h") - of("start")) / of("step"))).cast("int")
    high = F.least(F.lit(points - 1), F.floor((F.col("c") + _REACH * of("h") - of("start")) / of("step"))).cast("int")
    x = of("start") + F.col("i") * of("step")
    spread = bins.select("column", "k", "c", F.explode(_indices(low, high)).alias("i"))
    dens = spread.groupBy("column", "i").agg(F.sum(F.col("k") * _phi((x - F.col("c")) / of("h"))).alias("w"))
    names = F.array(*(F.lit(c) for c in axes))
    grid = values.sparkSession.range(points).select(F.col("id").cast("int").alias("i"), F.explode(names).alias("column"))
    return grid.join(dens, ["column", "i"], "left").select(
        "column", x.alias("x"), F.coalesce(F.col("w") / (of("n") * of("h")), F.lit(0.0)).alias("density")
    )


def density_2d(values: DataFrame, x_col: str = "AN3", y_col: str = "SPEED", points: int = 64, bins_per_h: int = 20) -> DataFrame:
    """Joint kernel density of two columns on a ``points`` x ``points`` grid: (x, y, density)."""
    pairs = values.select(F.col(x_col).cast("double").alias("a"), F.col(y_col).cast("double").alias("b")).filter(
        _valid("a") & _valid("b")
    )
    stats = _stats(pairs, ["a", "b"])
    ax = _axis(stats, "a", 2, points, bins_per_h)
    bx = _axis(stats, "b", 2, points, bins_per_h)
    spark = values.sparkSession
    if ax is None or bx is None:
        return spark.createDataFrame([], "x double, y double, density double")
    n = stats["a_n"]
    bins = pairs.groupBy(
        F.floor((F.col("a") - F.lit(ax["lo"])) / F.lit(ax["width"])).alias("ba"),
        F.floor((F.col("b") - F.lit(bx["lo"])) / F.lit(bx["width"])).alias("bb"),
    ).agg(F.count(F.lit(1)).alias("k"))
    ca = F.lit(ax["lo"]) + (F.col("ba") + F.lit(0.5)) * F.lit(ax["width"])
    cb = F.lit(bx["lo"]) + (F.col("bb") + F.lit(0.5)) * F.lit(bx["width"])
    fa, la = _grid_reach(ca, ax, "x")
    fb, lb = _grid_reach(cb, bx, "y")
    # Weights factor per axis: sum the x-kernel per (x index, y bin) first, then spread over y.
    along_x = bins.select(
        F.col("bb"), F.col("k"), ca.alias("ca"), F.explode(_indices(fa, la)).alias("i")
    )
    xg = F.lit(ax["start"]) + F.col("i") * F.lit(ax["step"])
    partial = along_x.groupBy("i", "bb").agg(F.sum(F.col("k") * _phi((xg - F.col("ca")) / F.lit(ax["h"]))).alias("wx"))
    along_y = partial.select("i", "wx", cb.alias("cb"), F.explode(_indices(fb, lb)).alias("j"))
    yg = F.lit(bx["start"]) + F.col("j") * F.lit(bx["step"])
    dens = along_y.groupBy("i", "j").agg(
        (F.sum(F.col("wx") * _phi((yg - F.col("cb")) / F.lit(bx["h"]))) / F.lit(n * ax["h"] * bx["h"])).alias("density")
    )
    grid = spark.range(points * points).select(
        (F.col("id") / points).cast("int").alias("i"), (F.col("id") % points).cast("int").alias("j")
    )
    full = grid.join(dens, ["i", "j"], "left")
    return full.select(
        (F.lit(ax["start"]) + F.col("i") * F.lit(ax["step"])).alias("x"),
        (F.lit(bx["start"]) + F.col("j") * F.lit(bx["step"])).alias("y"),
        F.coalesce(F.col("density"), F.lit(0.0)).alias("density"),
    )


def pair_regression(values: DataFrame, a: str = "AN3", b: str = "SPEED") -> DataFrame:
    """Least-squares line and R^2 of each column on the other (one aggregate pass)."""
    pairs = values.select(F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b")).filter(
        _valid("a") & _valid("b")
    )

    def fit(x, y):
        return [
            F.regr_count(y, x).cast("bigint"),
            F.regr_slope(y, x),
            F.regr_intercept(y, x),
            F.when((F.var_pop(x) > 0) & (F.var_pop(y) > 0), F.pow(F.corr(x, y), 2)),
        ]

    fa, fb = fit(F.col("a"), F.col("b")), fit(F.col("b"), F.col("a"))
    names = ["n", "slope", "intercept", "r2"]
    row = pairs.agg(*[e.alias(f"ab_{k}") for e, k in zip(fa, names)], *[e.alias(f"ba_{k}") for e, k in zip(fb, names)])
    first = F.struct(F.lit(a).alias("x_column"), F.lit(b).alias("y_column"), *[F.col(f"ab_{k}").alias(k) for k in names])
    second = F.struct(F.lit(b).alias("x_column"), F.lit(a).alias("y_column"), *[F.col(f"ba_{k}").alias(k) for k in names])
    return row.select(F.inline(F.array(first, second)))


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def quantiles(values: DataFrame, columns=tuple(SENSORS) + ("SPEED",), probs=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of each column (nulls and NaN ignored), one sketch pass.

    ``accuracy`` 10000 bounds the rank error to 1/10000 of the count.
    """
    aggs = []
    for c in columns:
        v = F.when(_valid(c), F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"{c}__n"), F.percentile_approx(v, list(probs), accuracy).alias(f"{c}__q")]
    row = values.agg(*aggs)
    labels = ["p" + f"{int(round(p * 100)):02d}" for p in probs]
    structs = []
    for c in columns:
        fields = [F.lit(c).alias("column"), F.col(f"{c}__n").cast("bigint").alias("n")]
        fields += [F.col(f"{c}__q")[i].alias(lbl) for i, lbl in enumerate(labels)]
        structs.append(F.struct(*fields))
    return row.select(F.inline(F.array(*structs)))
