from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from labelloop.llm.token_files import read_token_files
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

SCHEMA = "doc_id long, text string, source string"
ITEM = prose("item", 30)
CLEAN_ROWS = [(i, prose(i, 60), "web" if i % 5 < 3 else "books") for i in range(100)]
LOW_QUALITY_ROWS = [
    (100 + i, prose(f"junk {i}", 60).replace(" ", "### "), "web") for i in range(10)
]
DUPLICATE_ROWS = [
    (200 + i, CLEAN_ROWS[i][1].replace(" ", "  "), "books") for i in range(10)
]
CONTAMINATED_ROWS = [
    (300 + i, f"{prose(f'leak {i}', 60)} {ITEM}", "books") for i in range(5)
]


def write_tables(spark, tables_dir, rows):
    documents(spark, rows, SCHEMA).write.parquet(str(tables_dir / "documents.parquet"))
    labelled_ids = [*range(40), *range(100, 106)]
    labels = {"doc_id": labelled_ids, "quality": [int(i < 100) for i in labelled_ids]}
    pq.write_table(pa.table(labels), tables_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tables_dir / "benchmark.parquet"
    )
    return str(tables_dir)


def test_stages_drop_expected_rows_and_encode_remaining_documents(spark, tmp_path):
    tables_dir = write_tables(
        spark,
        tmp_path,
        CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS,
    )
    docs, removed = spark.read.parquet(f"{tables_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, tables_dir).write.parquet(f"{tables_dir}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{tables_dir}/{name}")
        assert docs.dtypes == input_docs.dtypes
        removed.append(sorted(row[:3] for row in input_docs.exceptAll(docs).collect()))
    assert removed[:3] == [LOW_QUALITY_ROWS, DUPLICATE_ROWS, CONTAMINATED_ROWS]
    assert 10 <= len(removed[3]) <= 11
    assert sum(source == "web" for *_, source in removed[3]) >= 7

    result = corpus_pipeline.run(spark, tables_dir, f"{tables_dir}/tokens").collect()
    assert_same_rows([row[:1] for row in result], docs.select("doc_id").collect())
    assert_same_rows(
        read_token_files(spark, f"{tables_dir}/tokens", with_ids=False).collect(),
        result,
    )


@pytest.mark.parametrize(
    "rows", [[], [(*row, str(row[0])) for row in EDGE_CASE_ROWS] + CLEAN_ROWS]
)
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows):
    tables_dir = write_tables(spark, tmp_path, rows)
    result = corpus_pipeline.run(spark, tables_dir).orderBy("start").collect()
    assert bool(result) == bool(rows)
    assert all(a.start + a.n_tokens == b.start for a, b in zip(result, result[1:]))


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [900, 901, 902, 903, 906, 907, None]),
        ("simhash_near_dedup", [901, 902, 908, None, 2**62]),
        ("benchmark_decontamination", []),
        ("token_output", []),
    ],
)
def test_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, dropped):
    rows = [(*row, None) for row in EDGE_CASE_ROWS]
    tables_dir = write_tables(spark, tmp_path, rows)
    result = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, rows, SCHEMA), tables_dir
    )
    retained_ids = [row.doc_id for row in result.collect()]
    assert Counter(retained_ids + dropped) == Counter(row[0] for row in rows)


def test_mix_sources_handles_edge_cases_in_isolation(spark):
    rows = [(*row, None) for row in EDGE_CASE_ROWS] + CLEAN_ROWS
    mixed = corpus_pipeline.mix_sources(spark, documents(spark, rows, SCHEMA), "")
    row_counts = Counter(row[:3] for row in mixed.collect())
    assert row_counts and all(
        row[1].strip() and n == rows.count(row) for row, n in row_counts.items()
    )
