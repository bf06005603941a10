import json
import os
from gustline.streaming.layers import Layer


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def _reading(i, **extra):
    # made-up sensor reading for the test
    row = {"ID": i % 5, "TIMESTAMP": f"2026-03-01T00:00:{i % 60:02d}Z", "AN3": i / 10, "SPEED": 1.5}
    row.update(extra)
    return json.dumps(row)


def test_replayed_batch_replaces_itself(spark, scratch):
    layer = Layer(f"{scratch}/t", "x")
    df = spark.createDataFrame([(1,), (2,)], "v int")
    layer.write_batch(df, 0)
    layer.write_batch(df, 0)
    layer.write_batch(df, 1)
    assert layer.read(spark).count() == 4
