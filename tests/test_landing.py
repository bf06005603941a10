import json
import math

import pytest

from gustline.functions import landing as L
from tests import landing_rules as R


def _lines(spark, folder):
    return [(r.file_name, r.line_no, r.value) for r in spark.read.parquet(f"{folder}/reading_lines.parquet").collect()]


def _check(spark, folder, got_rows, extras=(), only_rescued=False):
    expected = {}
    for f, n, v in _lines(spark, folder):
        parsed = R.parse(v, extras)
        if parsed is None:
            continue
        if only_rescued and parsed[2] is None:
            continue
        expected[(f, n)] = parsed
    got = {(r["file_name"], r["line_no"]): r for r in got_rows}
    assert set(got) == set(expected)
    for key, (fields, _, rescued) in expected.items():
        row = got[key]
        for name in R.FIELDS:
            want = fields[name]
            if name == "TIMESTAMP":
                have = row[name].replace(tzinfo=None) if row[name] is not None else None
                assert have == want, (key, name, have, want)
            else:
                assert R.same_number(row[name], want), (key, name, row[name], want)
        have_rescued = json.loads(row["_rescued_data"]) if row["_rescued_data"] else None
        if rescued is not None and "_raw" in rescued:
            assert have_rescued == rescued, key
        elif rescued is None:
            assert have_rescued is None, (key, have_rescued)
        else:
            assert list(have_rescued) == list(rescued), key
            assert have_rescued == rescued, key


def test_turbine_id_edge_values(spark):
    from pyspark.sql import functions as F

    from gustline.functions.turbine import turbine_id_as_int

    cases = [("7", 7), ("7.0", 7), (" 7.9 ", 7), ("-7.9", -7), ("bad", None), ("", None), (None, None),
             ("NaN", None), ("1e3", 1000), ("2147483648", None), ("-2147483648", -2147483648),
             ("6.9999999", 6), ("7d", None), ("0x1p3", None), ("2147483647.9999999", 2147483647), (".5", 0), ("-0.9", 0),
             ("7.000000e+00", 7), ("1e40", None)]
    df = spark.createDataFrame(cases, "raw string, want int")
    got = df.select("want", turbine_id_as_int(F.col("raw")).alias("id")).collect()
    assert all(r.want == r.id for r in got), got


def test_a_line_is_read_once_as_it_is_and_once_with_quoted_numbers(spark):
    # Lines made up for the test: repeated, unknown, nested and failing values beside a line that fits.
    rows = [('{"ID":7,"AN3":NaN}',), ('{"an3":1,"AN3":"x"}',), ('{"x":[1.50],"ID":"a"}',), ('{"ID":01}',)]
    parsed = L.parse_lines(spark.createDataFrame(rows, "value string"))
    rescued = [r[L.RESCUED] for r in parsed.collect()]
    assert rescued == [None, '{"AN3":"x"}', '{"ID":"a","x":"[1.5]"}', '{"_raw":"{\\"ID\\":01}"}']
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2
