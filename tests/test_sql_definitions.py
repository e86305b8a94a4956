"""Parity tests between Spark queries and their DuckDB SQL definitions."""

import duckdb
import pytest

from labelloop.queries import (
    deliveries,
    features,
    history,
    scoring,
    search,
    selection,
    sets,
    text,
    topic,
)
from labelloop.schemas import TABLES
from tests import made_up
from tests.helpers import assert_same_rows, get_physical_plan, parametrize_queries

SQL_DEFINITIONS = {
    deliveries.read_posts_csv: deliveries.VALID_POSTS_SQL,
    deliveries.csv_load_report: deliveries.CSV_LOAD_REPORT_SQL,
    deliveries.infer_csv_types: deliveries.CSV_TYPES_SQL,
    deliveries.csv_round_trip: deliveries.CSV_ROUND_TRIP_SQL,
    deliveries.ingest_pool: deliveries.INGESTED_POOL_SQL,
    deliveries.stream_ingest_pool: deliveries.POOL_BY_FILE_SQL,
    deliveries.export_search_corpus: deliveries.SEARCH_CORPUS_SQL,
    sets.export_label_file: sets.LABEL_FILE_SQL,
    sets.exclude_held_out: sets.EXCLUDE_HELD_OUT_SQL,
    sets.set_overlap: sets.SET_OVERLAP_SQL,
    sets.class_balance: sets.CLASS_BALANCE_SQL,
    sets.attach_labels: sets.ATTACH_LABELS_SQL,
    sets.stream_attach_labels: sets.MATCHED_LABELS_SQL,
    sets.label_coverage: sets.LABEL_COVERAGE_SQL,
    sets.labelling_backlog: sets.LABELLING_BACKLOG_SQL,
    sets.grow_training_set: sets.GROWN_TRAINING_SET_SQL,
    topic.decode_messages: topic.DECODE_MESSAGES_SQL,
    topic.consume_topic: topic.LATEST_POSTS_SQL,
    topic.consume_topic_restart: topic.POST_DELIVERIES_SQL,
    topic.upsert_test_index: topic.MERGED_TEST_INDEX_SQL,
    topic.audit_test_index: topic.AUDIT_TEST_INDEX_SQL,
    topic.stream_topic_traffic: topic.HOURLY_TRAFFIC_SQL,
    history.learning_curve: history.LEARNING_CURVE_SQL,
    history.record_metrics: history.LATEST_METRICS_SQL,
    history.compare_runs: history.COMPARE_RUNS_SQL,
    text.strip_tags: text.STRIP_TAGS_SQL,
    text.strip_urls: text.STRIP_URLS_SQL,
    text.name_emoticons: text.NAME_EMOTICONS_SQL,
    text.expand_slang: text.EXPAND_SLANG_SQL,
    text.strip_punctuation_lowercase: text.STRIP_PUNCTUATION_LOWERCASE_SQL,
    text.clean_text: text.CLEAN_TEXT_SQL,
    text.reload_cleaner: text.CLEAN_PAGES_SQL,
    text.tokenize_posts: text.TOKENIZE_POSTS_SQL,
    text.remove_stop_words: text.REMOVE_STOP_WORDS_SQL,
    text.lexicon_usage: text.LEXICON_USAGE_SQL,
    features.hashed_term_counts: features.HASHED_TERM_COUNTS_SQL,
    features.idf_weights: features.IDF_WEIGHTS_SQL,
    features.stream_idf_weights: features.RUNNING_WEIGHTS_SQL,
    features.featurize_posts: features.FEATURIZE_POSTS_SQL,
    features.featurize_with_shared_idf: features.SHARED_WEIGHT_FEATURES_SQL,
    features.export_dense_features: features.DENSE_FEATURES_SQL,
    features.bucket_collisions: features.BUCKET_COLLISIONS_SQL,
    search.build_search_index: search.SEARCH_INDEX_SQL,
    search.search_posts: search.SEARCH_POSTS_SQL,
    search.search_batch: search.SEARCH_BATCH_SQL,
    search.search_stored_index: search.SEARCH_BATCH_SQL,
    search.stream_search_index: search.CURRENT_POSTINGS_SQL,
    scoring.score_pool: scoring.SCORE_POOL_SQL,
    scoring.evaluate_saved_models: scoring.SAVED_MODEL_METRICS_SQL,
    scoring.accuracy_by_uncertainty: scoring.ACCURACY_BY_UNCERTAINTY_SQL,
    scoring.prediction_changes: scoring.PREDICTION_CHANGES_SQL,
    scoring.stream_score_posts: scoring.MESSAGE_SCORES_SQL,
    scoring.stream_most_uncertain: scoring.SHORTLIST_SQL,
    scoring.stream_evaluate: scoring.RUNNING_METRICS_SQL,
    selection.rank_labelling_queue: selection.LABELLING_QUEUE_SQL,
    selection.select_most_uncertain: selection.MOST_UNCERTAIN_SQL,
    selection.select_by_quota: selection.SELECT_BY_QUOTA_SQL,
    selection.partition_pool: selection.PARTITION_POOL_SQL,
    selection.label_next_batch: selection.NEXT_BATCH_SQL,
}
UNSCALABLE_NODES = ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def data_dir(tables, sample_tables, tmp_path_factory):
    """Write the sample tables plus synthetic edge-case rows and return the directory."""
    combined_tables = {
        name: sample_tables[name] + rows for name, rows in tables.items()
    }
    return made_up.write(combined_tables, tmp_path_factory.mktemp("mixed"))


@pytest.fixture(scope="module")
def empty_dir(tables, tmp_path_factory):
    """Return a data directory where every table except ``saved_models`` is empty."""
    empty_tables = {
        name: rows if name == "saved_models" else [] for name, rows in tables.items()
    }
    return made_up.write(empty_tables, tmp_path_factory.mktemp("empty"))


def assert_matches_sql(result_df, query, input_dir):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'")
    expected = connection.sql(SQL_DEFINITIONS[query])
    assert result_df.columns == expected.columns
    assert not [
        node for node in UNSCALABLE_NODES if node in get_physical_plan(result_df)
    ]
    assert_same_rows(result_df.collect(), expected.fetchall())


@parametrize_queries(*SQL_DEFINITIONS)
def test_query_matches_sql(result, query, data_dir):
    assert_matches_sql(result, query, data_dir)


@parametrize_queries(
    deliveries.ingest_pool,
    features.idf_weights,
    scoring.evaluate_saved_models,
    scoring.prediction_changes,
    scoring.stream_evaluate,
    search.search_posts,
    selection.rank_labelling_queue,
    selection.select_most_uncertain,
)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), query, empty_dir)
