from labelloop.llm.documents import (
    doc_key,
    sample_by_hash,
    materialize,
    get_consistent_labels,
)
from tests.helpers import assert_same_rows, make_dataframe
from tests.llm.corpus import documents


def test_doc_key_sorts_by_id_and_distinguishes_texts(spark):
    rows = [(None, "a"), (None, "b"), (7, "a"), (7, "a"), (7, "b"), (-1, None)]
    keyed_df = (
        documents(spark, rows).select("doc_id", doc_key()).distinct().orderBy("doc")
    )
    assert [row.doc_id for row in keyed_df.collect()] == [-1, 7, 7, None, None]


def test_excludes_null_conflicting_and_unmatched_labels(spark):
    docs_df = documents(spark, [(n, "text") for n in (1, 1, 2, 3, 4)])
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 1),
        (None, 0),
    ]
    valid_labels_df = get_consistent_labels(
        docs_df, make_dataframe(spark, labels, "doc_id long, label int"), "label"
    )
    assert_same_rows(valid_labels_df.collect(), [(1, True), (2, False)])


def test_sample_by_hash_selects_rows_with_lowest_hashes(spark):
    df = spark.range(50_000)
    expected = (
        df.selectExpr("id", "xxhash64(id) AS lot").orderBy("lot").select("id").take(300)
    )
    assert sample_by_hash(df, 300, "id").collect() == expected
    assert sample_by_hash(spark.range(5), 300, "id").count() == 5


def test_materialize_preserves_session_config(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    with materialize(spark.range(3), "numbers") as df:
        assert df.count() == 3
    assert spark.conf.get(config_key) == original_value
