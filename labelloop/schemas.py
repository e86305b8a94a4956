"""Table schemas and shared class label values."""

NEGATIVE = 0.0
POSITIVE = 4.0
HAS_CLASS = f"target IN ({NEGATIVE}D, {POSITIVE}D)"

# Maps CSV and JSON field names to column names, in file order.
FIELD_COLUMNS = {
    "target": "target",
    "id": "id",
    "date": "post_date",
    "flag": "flag",
    "user": "user_name",
    "text": "text",
}

CONTENT_COLUMNS = ("post_date", "flag", "user_name", "text")
POST_COLUMNS = ("id", *CONTENT_COLUMNS)
LABELLED_COLUMNS = ("id", "target", *CONTENT_COLUMNS)
LABEL_COLUMNS = ("id", "user_name", "target")

POSTS = "id bigint, post_date string, flag string, user_name string, text string"
LABELLED_POSTS = "id bigint, target double, post_date string, flag string, user_name string, text string"
LABELS = "id bigint, user_name string, target double"
MESSAGES = (
    "message_id bigint, sent_at timestamp_ntz, arrived_at timestamp_ntz, payload string"
)
METRICS = "acc double, f1_neg double, f1_pos double, loss double"
METRIC_WRITES = f"n_new_samples bigint, write_id bigint, run_id bigint, {METRICS}"
MODELS = "model_id bigint, intercept double, weights array<double>"

TABLES = {
    "pool_posts": POSTS,
    "init_posts": LABELLED_POSTS,
    "test_posts": LABELLED_POSTS,
    "post_labels": LABELS,
    "pool_arrivals": "id bigint, arrived_at timestamp_ntz",
    "label_arrivals": f"{LABELS}, arrived_at timestamp_ntz",
    "corpus_lines": "line_id bigint, file_name string, raw_line string",
    "topic_messages": MESSAGES,
    "metric_writes": METRIC_WRITES,
    "saved_models": MODELS,
    "search_requests": "request_id bigint, query_text string",
    "slang_terms": "entry_id bigint, term string, expansion string",
    "emoticons": "entry_id bigint, symbol string, meaning string",
    "stop_words": "word string",
    "pages": "page_id bigint, url string, html string",
}
