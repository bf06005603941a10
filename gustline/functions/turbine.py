"""Column functions for turbine readings, power and forecasts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight vibration channels, the model's features.
SENSORS = ["AN3", "AN4", "AN5", "AN6", "AN7", "AN8", "AN9", "AN10"]

# Fields of a reading as the landing JSON carries them, with their types.
READING_FIELDS = [
    ("ID", "double"),
    ("TIMESTAMP", "timestamp"),
    *[(name, "double") for name in SENSORS],
    ("SPEED", "double"),
    ("TORQUE", "double"),
]

# Typed sensor_readings columns (the bronze shape without lineage columns).
READING_COLUMNS = ["reading_id", "source_file"] + [name for name, _ in READING_FIELDS]

# Dashboard figures shown beside the aggregates; fixed numbers of the fleet
# report, not measurements.
MAX_POTENTIAL_KW = 4130
INSTANT_ENERGY = 387
FLEET_SIZE_FOR_AVERAGE = 501
EFFICIENCY_IMPACT = "3.2"
FLEET_SIZE = 502

# Compass sectors of the wind-rose dashboard, as (label, lower bound, upper
# bound) in degrees, each half-open [lower, upper).  North is written as
# [349, 11), which no direction satisfies, and every direction outside the
# other fifteen ranges (gaps, >= 348, < 12, null) falls into the final 'S'.
DASHBOARD_SECTORS = [
    ("N", 349, 11),
    ("NNE", 12, 33),
    ("NE", 34, 56),
    ("ENE", 57, 78),
    ("E", 79, 101),
    ("ESE", 102, 123),
    ("SE", 124, 146),
    ("SSE", 147, 168),
    ("S", 169, 191),
    ("SSW", 192, 213),
    ("SW", 214, 236),
    ("WSW", 237, 258),
    ("W", 259, 281),
    ("WNW", 282, 303),
    ("NW", 304, 326),
    ("NNW", 327, 348),
]
DASHBOARD_FALLBACK_SECTOR = "S"

# Sixteen equal compass points, clockwise from north.
COMPASS_POINTS = [
    "N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
    "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW",
]

# The text the forecast column holds for the damaged class.
DAMAGED_FORECAST = "1.0"


def turbine_id_as_int(raw: Column) -> Column:
    """Turbine id sent as a number or text -> int, truncated toward zero.

    '7', '7.0' and 7.0 give 7.  Junk text, null and values outside the int
    range give null instead of failing the query (ANSI casts would throw).
    Plain numbers are cut at the point, which is exact for any number of
    digits; exponent forms go through double.
    """
    text = F.regexp_replace(raw.cast("string"), r"^\s+|\s+$", "")
    whole = F.regexp_extract(text, r"^[+]?(-?[0-9]*)([.][0-9]*)?$", 1)
    plain = text.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")
    exponent = text.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)[eE][+-]?[0-9]+$")
    as_double = F.when(exponent, text.try_cast("double"))
    truncated = F.when(as_double >= 0, F.floor(as_double)).otherwise(F.ceil(as_double))
    return F.when(plain, F.when(whole.isin("", "-"), 0).otherwise(whole.try_cast("int"))).when(
        exponent & (F.abs(as_double) < 2**31 + 1), truncated.try_cast("int")
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp; the session time zone must be UTC."""
    return F.to_date(ts)


def decode_forecast(forecast: Column) -> Column:
    """'1.0' -> 'damaged'; anything else, null included -> 'healthy'."""
    return F.when(forecast == F.lit(DAMAGED_FORECAST), F.lit("damaged")).otherwise(
        F.lit("healthy")
    )


def dashboard_sector(degrees: Column) -> Column:
    """Compass label with the dashboard's own range tests (see DASHBOARD_SECTORS)."""
    expr = None
    for label, low, high in DASHBOARD_SECTORS:
        test = (degrees >= F.lit(low)) & (degrees < F.lit(high))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(DASHBOARD_FALLBACK_SECTOR))


def compass_sector(degrees: Column) -> Column:
    """Label of the 22.5-degree sector centred on each compass point; null stays null."""
    index = F.floor(F.pmod(degrees.cast("double") + F.lit(11.25), F.lit(360.0)) / F.lit(22.5))
    labels = F.array(*[F.lit(p) for p in COMPASS_POINTS])
    return F.when(degrees.isNotNull(), F.element_at(labels, (index + 1).cast("int")))


def sensors_struct() -> Column:
    """The eight vibration channels packed into one struct argument."""
    return F.struct(*[F.col(c) for c in SENSORS])


def is_complete(numeric, others=()) -> Column:
    """True when no column in ``numeric`` is null or NaN and no column in ``others`` is null."""
    test = F.lit(True)
    for name in numeric:
        c = F.col(name)
        test = test & c.isNotNull() & ~F.isnan(c)
    for name in others:
        test = test & F.col(name).isNotNull()
    return test
