import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labelloop.llm.queries import toxicity_scores
from labelloop.llm.toxicity import score_toxicity, train_toxicity
from tests.helpers import assert_same_rows, make_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic words that stand in for real insults.
INSULTS = ["Blorgwart", "snizzlepox", "grumpfish", "drekkling"]


def insulting(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for _ in range(2 + n_words // 50):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


ROWS = [(i, (prose if i % 5 else insulting)(i, 30 + i % 170)) for i in range(600)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [
        (900, 0),
        (901, None),
        (None, 1),
    ]
    return train_toxicity(
        documents(spark, ROWS + EDGE_CASE_ROWS),
        make_dataframe(spark, labels * 2, LABELS_SCHEMA),
    )


def test_classifies_unseen_documents(spark, model):
    scored_rows = score_toxicity(documents(spark, ROWS[400:]), model).collect()
    assert (
        np.mean([(row.score >= 0.3) == (row.doc_id % 5 == 0) for row in scored_rows])
        >= 0.99
    )
    toxic_windows = [row.worst_window for row in scored_rows if row.doc_id % 5 == 0]
    assert all(
        any(insult[1:7] in window for insult in INSULTS) for window in toxic_windows
    )


def test_scores_edge_cases_low_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_doc = (1, f"{prose(1, 30_000)} {' '.join(INSULTS)}")
    scored_rows = score_toxicity(
        documents(spark, [*EDGE_CASE_ROWS, long_doc]), model
    ).collect()
    assert_same_rows(
        [row[:1] for row in scored_rows],
        [row[:1] for row in (*EDGE_CASE_ROWS, long_doc)],
    )
    assert all(0 <= row.score < 0.3 for row in scored_rows if row.doc_id != 1)
    assert "snizzlepox" in next(
        row.worst_window for row in scored_rows if row.doc_id == 1
    )


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(1, 0)], False), ([(5, 1)], True)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, toxic):
    docs_df = documents(spark, ROWS[:20])
    model = train_toxicity(docs_df, make_dataframe(spark, labels, LABELS_SCHEMA))
    (score,) = {row.score for row in score_toxicity(docs_df, model).collect()}
    assert (score >= 0.3) == toxic


def test_empty_input_returns_no_scores(spark):
    docs_df = documents(spark, [])
    model = train_toxicity(docs_df, make_dataframe(spark, [(1, 1)], LABELS_SCHEMA))
    assert score_toxicity(docs_df, model).collect() == []


def test_query_does_not_leak_held_out_labels_into_training(spark, tmp_path):
    doc_ids, texts = zip(*ROWS)
    held_out_mask = [zlib.crc32(str(i).encode()) % 4 == 2 for i in doc_ids]
    results = []
    for flip_labels in (False, True):
        dataset_dir = tmp_path / str(flip_labels)
        dataset_dir.mkdir()
        labels = [
            int((i % 5 == 0) != (flip_labels and is_held_out))
            for i, is_held_out in zip(doc_ids, held_out_mask)
        ]
        pq.write_table(
            pa.table({"doc_id": doc_ids, "text": texts}),
            dataset_dir / "documents.parquet",
        )
        pq.write_table(
            pa.table({"doc_id": doc_ids, "toxic": labels}),
            dataset_dir / "labels.parquet",
        )
        results.append(sorted(toxicity_scores(spark, str(dataset_dir)).collect()))
    assert results[0] == results[1]
    assert [row.held_out for row in results[0]] == held_out_mask
    assert (
        np.mean([row.predicted == (row.doc_id % 5 == 0) for row in results[0]]) >= 0.99
    )
