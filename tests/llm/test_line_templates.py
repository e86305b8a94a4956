from collections import Counter

import pyarrow.parquet as pq
import pytest

from labelloop.llm.line_templates import RecurringLines, TemplateConfig
from labelloop.llm.queries import drop_template_lines
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose


def page(i):
    """Return (line, is_boilerplate) pairs for a synthetic page."""
    return [
        ("Accept all  cookies" if i % 2 else " Accept all cookies\r", True),
        (prose(i, 12), False),
        (
            f"Posted by {prose(i, 1)} in the {'news sport art'.split()[i % 3]} section today",
            True,
        ),
        (f"Posted by {prose(f'other {i}', 6)}", False),
        ("", False),
        (
            f"2024-01-{i:02} INFO request {i * 37} served from {prose(f'host {i}', 1)} cache",
            True,
        ),
        (f"{i} {i * 3} {i * 7}", False),
        (
            (
                f"shared with one other {prose(i // 2, 1)}"
                if i < 4
                else prose(f"end {i}", 5)
            ),
            False,
        ),
    ]


PAGES = [(i, "\n".join(line for line, _ in page(i))) for i in range(12)]


@pytest.fixture(scope="module")
def lines(spark):
    single_doc_repeats = [(20, "only here\n" * 9), *[(21, "one row many times")] * 6]
    footers = [
        (None, "Accept all cookies"),
        (909, f"{prose(0, 30_000)}\nAccept all cookies"),
    ]
    return RecurringLines(
        documents(spark, PAGES + EDGE_CASE_ROWS + single_doc_repeats + footers)
    )


def test_templates_replace_variable_fields_with_wildcards(lines):
    assert sorted(lines.templates().collect()) == [
        ("<*> INFO request <*> served from <*> cache", 12),
        ("Accept all cookies", 14),
        ("Posted by <*> in the <*> section today", 12),
    ]


def test_drops_only_lines_matching_recurring_templates(lines):
    cleaned_pages = [
        (
            i,
            "\n".join(line for line, is_boilerplate in page(i) if not is_boilerplate),
            8,
            [0, 2, 5],
        )
        for i in range(12)
    ]
    unchanged_rows = [
        *EDGE_CASE_ROWS,
        (20, "only here\n" * 9),
        *[(21, "one row many times")] * 6,
    ]
    expected_unchanged = [
        (i, text, 0 if text is None else text.count("\n") + 1, [])
        for i, text in unchanged_rows
    ]
    cleaned_footers = [(None, "", 1, [0]), (909, prose(0, 30_000), 2, [1])]
    assert_same_rows(
        lines.drop().collect(), cleaned_pages + expected_unchanged + cleaned_footers
    )


def test_keep_first_preserves_lines_in_first_document(spark):
    config = TemplateConfig(min_documents=4, keep_first=True)
    result = (
        RecurringLines(documents(spark, PAGES), config)
        .drop()
        .orderBy("doc_id")
        .collect()
    )
    assert [row.dropped_lines for row in result] == [
        [],
        *[[0, 2, 5, 7]] * 3,
        *[[0, 2, 5]] * 8,
    ]


def test_empty_input_returns_no_templates(spark):
    lines = RecurringLines(documents(spark, []))
    assert lines.drop().collect() == lines.templates().collect() == []


def test_query_drops_all_frequent_lines_and_few_others(spark, sample_dir):
    dataset_dir = sample_dir.parent / "sf0.01"
    texts = pq.read_table(dataset_dir / "documents.parquet")["text"].to_pylist()
    doc_frequencies = Counter(
        line for text in texts for line in set(text.split("\n")) if line.strip()
    )
    cleaned_rows = drop_template_lines(spark, str(dataset_dir)).collect()
    remaining_lines = {line for row in cleaned_rows for line in row.text.split("\n")}
    frequent_lines = {line for line, count in doc_frequencies.items() if count >= 5}
    assert frequent_lines and not frequent_lines & remaining_lines
    assert len(doc_frequencies.keys() - frequent_lines - remaining_lines) < 0.01 * len(
        doc_frequencies
    )
