import math
from collections import Counter


def _bag(df):
    return Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


def test_load_new_files_once_and_by_name(spark, scratch):
    from gustline.sources.files import create_typed_table
    from gustline.streaming.status import load_new_files

    # made-up status drops; the second one spells the columns in upper case and in another order
    spark.createDataFrame([(1, "healthy"), (1, "healthy"), (2, None)], "id int, status string").coalesce(1).write.parquet(f"{scratch}/drop/a")
    create_typed_table(spark, "test_status_once", "id int, status string", f"{scratch}/table")
    assert load_new_files(spark, "test_status_once", f"{scratch}/drop") == 1
    assert load_new_files(spark, "test_status_once", f"{scratch}/drop") == 0
    spark.createDataFrame([("damaged", 3)], "STATUS string, ID int").coalesce(1).write.parquet(f"{scratch}/drop/b")
    assert load_new_files(spark, "test_status_once", f"{scratch}/drop") == 1
    got = sorted(tuple(r) for r in spark.table("test_status_once").collect())
    assert got == sorted([(1, "healthy"), (1, "healthy"), (2, None), (3, "damaged")])
