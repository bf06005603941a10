import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from tests.llm.conftest import prose

BENCHMARK = prose(77, 40)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up labels, benchmark items and documents; among these are nulls, repeated rows and a column named as a score."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    good, poor = ([prose(seed, 90) for seed in range(20)], ["BUY NOW!!! $$$ 100% >>> " * 12 + str(i) for i in range(20)])
    texts = [*good, *poor, None, "", good[3], good[4] + " end", f"{prose(60, 50)} {BENCHMARK} {prose(61, 50)}", good[5]]
    rows = [(i, t, ["web", None, "books"][i % 3], 1.0) for i, t in enumerate(texts)]
    rows.append(rows[-1])
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _quality double")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 20)) for i in range(0, 40, 2)] + [(1, None), (None, 1)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, BENCHMARK), (None, None), (2, "")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs


def ids(rows):
    return sorted(r.doc_id for r in rows.select("doc_id").collect())


def test_each_stage_decides_on_its_own_rows(spark, tables):
    folder, docs = tables
    kept = P.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns and kept.where("_quality <> 1").isEmpty()
    assert set(range(20)) <= set(ids(kept)) and not set(ids(kept)) & set(range(20, 40))

    one = P.keep_one_of_similar(spark, docs.where("doc_id < 20 OR doc_id >= 40"), folder)
    assert ids(one) == [*range(20), 40, 44] and one.columns == docs.columns  # 40 and 41 are both empty

    clean = P.drop_benchmark(spark, docs, folder)
    assert ids(clean) == sorted([*range(44), 45, 45]) and clean.columns == docs.columns

    mixed = P.mix(spark, one, folder)
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(ids(one)) - {40}

    records = P.write_records(spark, docs, folder)
    assert ids(records) == ids(docs) and records.where("n_tokens < 1").isEmpty()
    assert ids(records.where("n_tokens = 1")) == [40, 41]


def test_no_documents(spark, tables):
    folder, docs = tables
    for name, stage in P.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_whole_pipeline(spark, tables):
    folder, _ = tables
    assert set(ids(P.run(spark, folder).where(F.col("n_tokens") > 1))) <= set(range(20))
