import pyarrow.parquet as pq
import pytest

from labelloop import runtime
from labelloop.llm.decontamination import drop_contaminated, flag_contamination
from labelloop.llm.queries import benchmark_contamination
from tests.helpers import assert_same_rows, make_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, assert_jvm_only, documents, prose

BENCHMARK_SCHEMA = "item_id long, text string"
# Synthetic benchmark data.
QUESTION_TEMPLATE = (
    "{} walks along the river for {} {} every morning, while {} rides a bicycle for {} {} on the "
    "road. How much farther than {} does {} get if nobody stops on the way?"
)
PASSAGE = prose("passage", 40) + " straße"
BENCHMARK = [
    (
        1,
        QUESTION_TEMPLATE.format(
            "Alice", 3, "miles", "Bob", 12, "miles", "Alice", "Bob"
        ),
    ),
    (2, PASSAGE),
    (7, PASSAGE),
    (3, "which planet has seven moons?"),
    (4, "too short"),
    (5, None),
    (6, ""),
]
QUESTION_VARIANT = QUESTION_TEMPLATE.format(
    "Chen", "4.5", "km", "Dora", "twenty", "km", "Chen", "Dora"
)
CONTAMINATION_CASES = {
    1: (BENCHMARK[0][1], 1),
    2: (QUESTION_VARIANT, 1),
    3: (PASSAGE.upper(), 2),
    4: (PASSAGE.title().replace(" ", ", "), 2),
    5: (" ".join(PASSAGE.split()[10:23]), 2),
    6: ("Which planet has seven moons", 3),
    7: (
        QUESTION_TEMPLATE.format(
            "alice", 8, "km", "bob", 9, "km", "alice", "bob"
        ).lower(),
        1,
    ),
    8: (
        QUESTION_TEMPLATE.format("Chen", 4, "km", "Dora", 20, "hours", "Eve", "Finn"),
        None,
    ),
    9: (" ".join(PASSAGE.split()[10:20]), None),
    10: ("too short", None),
    11: (" ".join(reversed(PASSAGE.split())), None),
}
ROWS = [
    (i, f"{prose(i, 30)} {text} {prose(-i, 30)}")
    for i, (text, _) in CONTAMINATION_CASES.items()
]
EXPECTED = [(i, item_id) for i, (_, item_id) in CONTAMINATION_CASES.items()]


@pytest.mark.parametrize("max_broadcast", [runtime.MAX_BROADCAST_KEYS, 0])
def test_flags_only_copies_and_consistent_rewrites(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_KEYS", max_broadcast)
    extra_rows = [
        ROWS[1],
        (None, PASSAGE),
        (909, PASSAGE),
        (20, f"{prose(20, 30_000)} {PASSAGE}"),
    ]
    docs_df = documents(spark, ROWS + EDGE_CASE_ROWS + extra_rows)
    flagged_df = flag_contamination(
        docs_df, make_dataframe(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    result = flagged_df.collect()
    expected = (
        EXPECTED
        + [(i, None) for i, _ in EDGE_CASE_ROWS]
        + [(2, 1), (None, 2), (909, 2), (20, 2)]
    )
    assert_same_rows([(row.doc_id, row.item_id) for row in result], expected)
    assert all(
        row.contaminated == (row.n_items == 1) == bool(row.item_id) for row in result
    )
    match_stats = {row.doc_id: (row.coverage, row.n_changed_slots) for row in result}
    assert (match_stats[1], match_stats[2], match_stats[3]) == (
        (1.0, 0),
        (1.0, 8),
        (1.0, 0),
    )
    assert_jvm_only(flagged_df)


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs_df = documents(spark, ROWS)
    clean_df = drop_contaminated(
        docs_df, make_dataframe(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        i for i, item_id in EXPECTED if not item_id
    ]


def test_empty_corpus_or_benchmark_flags_nothing(spark):
    assert (
        flag_contamination(
            documents(spark, []), make_dataframe(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    result = flag_contamination(
        documents(spark, ROWS), make_dataframe(spark, [], BENCHMARK_SCHEMA)
    ).collect()
    assert [row.contaminated for row in result] == [False] * len(ROWS)


def test_query_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    dataset_dir = sample_dir.parent / "sf0.01"
    items = [
        text.casefold()
        for text in pq.read_table(dataset_dir / "benchmark.parquet")["text"].to_pylist()
    ]
    rows = pq.read_table(dataset_dir / "documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"].casefold() for row in rows}
    expected_ids = {
        i for i, text in texts.items() if any(item in text for item in items)
    }
    flagged_rows = (
        benchmark_contamination(spark, str(dataset_dir))
        .filter("contaminated")
        .collect()
    )
    assert expected_ids and {row.doc_id for row in flagged_rows} == expected_ids
