"""Parsing landing JSON lines into typed reading columns without losing bad data.

A line becomes a map of key -> original value text; it has to be exactly one
JSON object, with nothing before or after it but white space.  Field names match
the expected reading fields ignoring case.  A value conforms when it is null, a
JSON number, or text that reads as a number (NaN allowed, empty text not); the
timestamp must be ISO-8601 text with date and time, read as UTC when it has no
zone.

``_rescued_data`` keeps what did not fit, so nothing is silently dropped: it
is null when every key is known and every value conforms, otherwise a JSON
object, sorted by key, of the unknown keys and failing values as their text.
A line that does not parse gives null fields and ``{"_raw": <line>}``.

With schema evolution, keys outside the expected fields become extra string
columns (the value's JSON text, strings without quotes) instead of being
rescued.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.turbine import READING_FIELDS

RAW_KEY = "_raw"
RESCUED = "_rescued_data"
CORRUPT_KEY = "_corrupt_record"

# Text that reads as a number, and as a date with a time.
NUMBER = r"^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$"
TIMESTAMP = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*$"
# A number outside quotes, after any text and whole strings before it.
_BARE_NUMBER = r'\G((?:[^"0-9-]++|-(?![0-9])|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _sql_list(names) -> str:
    return ", ".join("'" + n.replace("'", "''") + "'" for n in names)


def stripped(value: Column) -> Column:
    """The line without leading and trailing white space."""
    return F.trim(value, F.lit(" \t\n\x0b\f\r"))


def is_blank(value: Column) -> Column:
    return value.rlike(r"^\s*$")


def _marked_array(line: Column, kind: str = "string") -> Column:
    """The line read as an array's element in front of a closing mark.

    Content after the object breaks the array or adds elements.
    """
    return F.from_json(
        F.concat(F.lit("["), line, F.lit(',{"":""}]')), f"array<map<string,{kind}>>", {"allowSingleQuotes": "false"}
    )


def _only_object(array: Column) -> Column:
    return F.when(F.size(array) == 2, F.get(array, F.lit(0)))


def _one_object(line: Column, kind: str = "string") -> Column:
    """The line as a map to values of a kind; null unless it is one JSON object and nothing else."""
    return _only_object(_marked_array(line, kind))


def as_map(value: Column) -> Column:
    """The line as a map of key -> original value text; null when it is not a JSON object.

    The JSON reader rewrites numbers (``6.320000e-01`` as ``0.632``), so they are
    quoted first.  Objects and arrays keep the text of the plain reading.
    """
    line = stripped(value)
    return _exact_values(line, _one_object(line), _one_object(_numbers_quoted(line)))


def _numbers_quoted(line: Column) -> Column:
    return F.regexp_replace(line, F.lit(_BARE_NUMBER), F.lit('$1"$2"'))


def _exact_values(line: Column, plain: Column, quoted: Column) -> Column:
    """:func:`as_map` from the line's reading as it is and the one with its numbers quoted."""
    nested = F.transform_values(
        quoted, lambda k, v: F.when(v.rlike(r"^[\[{]"), F.try_element_at(plain, k)).otherwise(v)
    )
    exact = F.when(line.rlike(r"^\{[^\[{]*$"), quoted).otherwise(nested)
    return F.when(plain.isNotNull(), F.coalesce(exact, plain))


def _number_sql(v: str) -> str:
    # Non-standard NaN/Infinity tokens arrive from the JSON reader wrapped in quotes.
    return (
        f"CASE WHEN {v} RLIKE r'{NUMBER}' THEN try_cast({v} AS DOUBLE) "
        f"WHEN {v} RLIKE '^\"(NaN|[+-]?Infinity)\"$' THEN try_cast(regexp_replace({v}, '\"', '') AS DOUBLE) END"
    )


def _timestamp_sql(v: str) -> str:
    return f"CASE WHEN {v} RLIKE r'{TIMESTAMP}' THEN try_cast({v} AS TIMESTAMP) END"


def _first_value(m: str, name: str) -> str:
    return f"try_element_at(map_values(map_filter({m}, (k, v) -> lower(k) = '{name.lower()}')), 1)"


def _rescued_sql(fields, extra_columns) -> str:
    """``_rescued_data`` from the line, its map, lower-case keys, first values (``__<field>``) and typed fields."""
    numeric = [n.lower() for n, kind in fields if kind == "double"]
    stamps = [n.lower() for n, kind in fields if kind == "timestamp"]
    known = _sql_list([n.lower() for n, _ in fields] + [c.lower() for c in extra_columns])
    keep = [f"NOT (lower(k) IN ({known}))"]
    if numeric:
        keep.append(f"(lower(k) IN ({_sql_list(numeric)}) AND v IS NOT NULL AND {_number_sql('v')} IS NULL)")
    if stamps:
        keep.append(f"(lower(k) IN ({_sql_list(stamps)}) AND v IS NOT NULL AND {_timestamp_sql('v')} IS NULL)")
    # Most lines have each key once, all known and with values that fit; only the others are searched entry by entry.
    fits = [f"size(array_intersect(__keys, array({known}))) = size(__keys)"]
    fits += [f"(`__{n}` IS NULL OR `{n}` IS NOT NULL)" for n, kind in fields if kind in ("double", "timestamp")]
    entries = f"array_sort(map_entries(map_filter(__m, (k, v) -> {' OR '.join(keep)})))"
    # Each entry is rendered on its own so repeated keys can never collide.
    entry_json = "regexp_replace(regexp_replace(to_json(map(e.key, e.value)), '^[{]', ''), '[}]$', '')"
    return (
        f"CASE WHEN __m IS NULL THEN to_json(map('{RAW_KEY}', __line)) WHEN {' AND '.join(fits)} THEN NULL "
        f"ELSE nullif(concat('{{', array_join(transform({entries}, e -> {entry_json}), ','), '}}'), '{{}}') END"
    )


def line_parser(keep, value: str = "value", extra_columns=(), fields=READING_FIELDS) -> Callable[[DataFrame], DataFrame]:
    """:func:`parse_lines` for many frames: the expressions are built once.

    What several columns need is a column of an earlier step, so that it is worked out once for each line.
    """
    filled = ~is_blank(F.col(value))
    kept = [F.col(c) for c in keep]
    line, text = F.col("__line"), F.col("__text")

    def first(name: str) -> Column:
        at = F.array_position("__keys", F.lit(name.lower())).cast("int") - 1
        return F.get(F.map_values("__m"), at)

    def typed(name: str, kind: str) -> Column:
        sql = {"double": _number_sql, "timestamp": _timestamp_sql}.get(kind, lambda v: f"CAST({v} AS {kind})")
        return F.expr(sql(f"`__{name}`")).alias(name)

    names, extras = [n for n, _ in fields], [F.col(f"`{c}`") for c in extra_columns]
    staged, raw = [*kept, line, F.col("__m"), F.col("__keys")], [F.col(f"`__{n}`") for n in names]
    steps = (
        [*kept, F.col(value).alias("__line"), stripped(F.col(value)).alias("__text")],
        [*kept, line, text, _marked_array(text).alias("__plain"), _marked_array(_numbers_quoted(text)).alias("__quoted")],
        [*kept, line, text, _only_object(F.col("__plain")).alias("__plain"), _only_object(F.col("__quoted")).alias("__quoted")],
        [*kept, line, _exact_values(text, F.col("__plain"), F.col("__quoted")).alias("__m")],
        [*kept, line, F.col("__m"), F.transform(F.map_keys("__m"), F.lower).alias("__keys")],
        [*staged, *(first(n).alias(f"__{n}") for n in names), *(first(c).alias(c) for c in extra_columns)],
        [*staged, *raw, *(typed(*field) for field in fields), *extras],
        [*kept, *(F.col(f"`{n}`") for n in names), *extras, F.expr(_rescued_sql(fields, extra_columns)).alias(RESCUED)],
    )

    def parse(lines: DataFrame) -> DataFrame:
        rows = lines.filter(filled)
        for columns in steps:
            rows = rows.select(*columns)
        return rows

    return parse


def parse_lines(lines: DataFrame, value: str = "value", extra_columns=(), keep=None, fields=READING_FIELDS) -> DataFrame:
    """Typed reading rows from landing lines; blank lines are skipped.

    ``keep`` lists the input columns carried through (default: all but ``value``).
    """
    keep = [c for c in lines.columns if c != value] if keep is None else list(keep)
    return line_parser(keep, value, extra_columns, fields)(lines)


def key_types(lines: DataFrame, value: str = "value", keep=()) -> DataFrame:
    """One row per key of each parsable line: (kept columns, key, kind, first).

    ``first`` is false for a key that the line has before in another case.

    ``kind`` is number, string, boolean, null or other (objects and arrays);
    unparsable non-blank lines give one row with key ``_corrupt_record`` and
    kind ``corrupt``.
    """
    typed = _one_object(stripped(F.col(value)), "variant")
    staged = lines.filter(~is_blank(F.col(value))).select(*[F.col(c) for c in keep], typed.alias("__m"))
    kinds = F.transform_values(F.col("__m"), lambda k, v: F.schema_of_variant(v))
    exploded = staged.select(
        *[F.col(c) for c in keep],
        F.when(F.col("__m").isNull(), F.map_from_arrays(F.array(F.lit(CORRUPT_KEY)), F.array(F.lit("CORRUPT"))))
        .otherwise(kinds)
        .alias("__t"),
    ).select(
        *[F.col(c) for c in keep],
        F.transform(F.map_keys("__t"), lambda k: F.lower(k)).alias("__keys"),
        F.posexplode("__t").alias("__at", "key", "__type"),
    )
    t = F.upper(F.col("__type"))
    kind = (
        F.when(t == "CORRUPT", F.lit("corrupt"))
        .when(t.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"), F.lit("number"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lit("other"))
    )
    first = F.array_position("__keys", F.lower("key")) == F.col("__at") + 1
    return exploded.select(*[F.col(c) for c in keep], "key", kind.alias("kind"), first.alias("first"))


def preferred_spelling(keyed: DataFrame, group_col: str = "key_lower", spelling_col: str = "key") -> DataFrame:
    """Per case-insensitive key, its most frequent spelling (ties: the smallest)."""
    counts = keyed.groupBy(group_col, spelling_col).agg(F.count(F.lit(1)).alias("__n"))
    best = counts.groupBy(group_col).agg(
        F.min_by(F.col(spelling_col), F.struct(-F.col("__n"), F.col(spelling_col))).alias("name")
    )
    return best


def column_types(typed: DataFrame) -> DataFrame:
    """``column_name, data_type`` per key of ``key_types`` rows, keys compared ignoring case.

    The type is double when every non-null value is a JSON number, boolean when
    every one is a boolean, else string; the name is the most frequent spelling.
    """
    typed = typed.filter(F.col("kind") != "corrupt").withColumn("key_lower", F.lower("key"))
    kinds = typed.groupBy("key_lower").agg(
        F.count_if(~F.col("kind").isin("null", "number")).alias("non_numbers"),
        F.count_if(~F.col("kind").isin("null", "boolean")).alias("non_booleans"),
    )
    data_type = F.when(F.col("non_numbers") == 0, "double").when(F.col("non_booleans") == 0, "boolean").otherwise("string")
    return preferred_spelling(typed).join(kinds, "key_lower").select(
        F.col("name").alias("column_name"), data_type.alias("data_type")
    )


def typed_columns(lines: DataFrame, columns, value: str = "value") -> DataFrame:
    """Parsable lines as columns ``[(name, type)]``, matched to keys ignoring case; what does not fit is null."""
    keys = lines.select(as_map(F.col(value)).alias("__m")).filter("__m IS NOT NULL")
    return keys.select(
        *(F.expr(_first_value("__m", n.replace("'", "\\'"))).try_cast(t).alias(n) for n, t in columns)
    )


def has_other_keys(value: Column, extra_columns=(), fields=READING_FIELDS) -> Column:
    """Whether the line has a key outside ``fields`` and ``extra_columns``, compared ignoring case."""
    known = [n.lower() for n, _ in fields] + [c.lower() for c in extra_columns]
    keys = F.map_keys(_one_object(stripped(value), "variant"))
    return F.coalesce(F.exists(keys, lambda k: ~F.lower(k).isin(known)), F.lit(False))


def new_keys(lines: DataFrame, order=(), value: str = "value", fields=READING_FIELDS) -> list:
    """Keys outside ``fields`` (compared ignoring case), each named by its first spelling.

    "First" follows ``order`` (for example file name, line number); the result
    is schema-sized (one name per new key), so it is brought to the driver.
    """
    known = [n.lower() for n, _ in fields]
    typed = key_types(lines, value=value, keep=list(order))
    fresh = typed.filter((F.col("kind") != "corrupt") & ~F.lower(F.col("key")).isin(known))
    rank = F.struct(*[F.col(c) for c in order], F.col("key")) if order else F.struct(F.col("key"))
    firsts = fresh.groupBy(F.lower(F.col("key")).alias("k")).agg(
        F.min_by(F.col("key"), rank).alias("name"), F.min(rank).alias("first")
    )
    return [r["name"] for r in firsts.coalesce(1).sortWithinPartitions("first").collect()]
