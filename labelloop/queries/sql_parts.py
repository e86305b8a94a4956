"""DuckDB SQL fragments shared by the query definitions."""

WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
CURRENT_MODEL = "(SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1)"

CONFUSION_REPORT = """
    count(target) AS n_test,
    count(*) FILTER (target = 4 AND prediction = 4) AS tp,
    count(*) FILTER (target = 0 AND prediction = 4) AS fp,
    count(*) FILTER (target = 4 AND prediction = 0) AS fn,
    count(*) FILTER (target = 0 AND prediction = 0) AS tn,
    (tp + tn) / nullif(n_test, 0) AS acc,
    coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0) AS f1_neg,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_pos,
    avg(-ln(least(greatest(if(target = 4, p_positive, 1 - p_positive), 1e-15), 1 - 1e-15)))
        FILTER (target IS NOT NULL) AS loss
"""


def without_tags(text: str) -> str:
    """Return an expression that strips markup tags from ``text``."""
    return rf"regexp_replace({text}, '<[^>\n]*>', '', 'g')"


def without_urls(text: str) -> str:
    """Return an expression that strips URLs from ``text``."""
    return rf"regexp_replace({text}, '(https?://|www\.)[^{WHITE_SPACE}]+', '', 'g')"


def with_named_emoticons(text: str, lookup_table: str = "emoticons") -> str:
    """Return an expression that replaces emoticons with their names from ``lookup_table``."""
    replacements = f"(SELECT list([symbol, 'EMOJI' || meaning] ORDER BY entry_id) FROM {lookup_table})"
    return (
        f"list_reduce(list_concat([[{text}]], {replacements}), "
        "lambda so_far, rewrite: [replace(so_far[1], rewrite[1], rewrite[2])])[1]"
    )


def words(text: str) -> str:
    """Return an expression that splits ``text`` into words on whitespace."""
    return f"regexp_extract_all({text}, '[^{WHITE_SPACE}]+')"


def expanded(table: str, text: str) -> str:
    """Return a subquery that expands the slang in ``text`` into a new ``expanded`` column."""
    return f"""(
    SELECT * EXCLUDE (words, slang), CASE WHEN words IS NOT NULL THEN coalesce(
        array_to_string([coalesce(slang[upper(word)], word) FOR word IN words], ' '), ''
    ) END AS expanded
    FROM (
        SELECT *, {words(text)} AS words, (
            SELECT map(list(term), list(newest))
            FROM (SELECT term, arg_max(expansion, entry_id) AS newest FROM slang_terms GROUP BY 1)
        ) AS slang
        FROM {table}
    ))"""


def strip_punctuation(text: str) -> str:
    """Return an expression that strips ASCII punctuation from ``text``."""
    return f"regexp_replace({text}, '[[:punct:]]', '', 'g')"


def cleaned(table: str, text: str = "text") -> str:
    """Return a subquery that adds the cleaned text as a ``text_clean`` column."""
    preprocessed = with_named_emoticons(without_urls(without_tags(text)))
    return f"""(
    SELECT * EXCLUDE (expanded), lower({strip_punctuation("expanded")}) AS text_clean
    FROM {expanded(table, preprocessed)})"""


def tokenized(table: str) -> str:
    """Return a subquery that cleans the text and adds a ``tokens`` column."""
    return rf"""(
    SELECT *, CASE
        WHEN coalesce(text_clean, '') = '' THEN ['']
        WHEN regexp_full_match(text_clean, '[\t-\r ]+') THEN []
        ELSE regexp_split_to_array(regexp_replace(text_clean, '[\t-\r ]+$', ''), '[\t-\r ]')
    END AS tokens
    FROM {cleaned(table)})"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::HUGEINT * {factor} % {2**32})"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"((({value})::HUGEINT * {2**32 + 1}) // {2 ** (32 - bits)} % {2**32})"


def _mix_block(index: str) -> str:
    digits = " || ".join(
        f"substr(digits, 8 * ({index}) + {offset}, 2)" for offset in (7, 5, 3, 1)
    )
    block = f"('0x0' || {digits})::BIGINT"
    return _multiply_uint32(
        _rotate_left_uint32(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )


def hashed_tokens(table: str) -> str:
    """Return a subquery that assigns each token occurrence to its MurmurHash3 bucket.

    ``table`` must have the columns ``row_no`` and ``tokens``. The result has one row per
    occurrence, with the columns ``row_no``, ``token`` and ``bucket``.
    """
    hash_update = (
        f"({_rotate_left_uint32('xor(state, block)', 13)} * 5 + {0xE6546B64}) % {2**32}"
    )
    return f"""(
    WITH occurrences AS (SELECT row_no, unnest(tokens) AS token FROM {table}),
    encoded AS (
        SELECT DISTINCT token, hex(encode(token)) AS digits, strlen(token) AS n FROM occurrences
    ),
    absorbed AS (
        SELECT token, xor(xor(list_reduce(
            list_prepend(42::HUGEINT, [{_mix_block("i")} FOR i IN range(n // 4)]),
            lambda state, block: {hash_update}
        ), {_mix_block("n // 4")}), n) AS h FROM encoded
    ),
    mixed AS (SELECT token, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM absorbed),
    remixed AS (SELECT token, {_multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM mixed),
    signed AS (SELECT token, xor(h, h >> 16) - (h >> 31) * {2**32} AS h FROM remixed)
    SELECT row_no, token, ((h % 1000 + 1000) % 1000)::INT AS bucket
    FROM occurrences JOIN signed USING (token))"""


def counted(name: str, table: str) -> str:
    """Return three CTEs that compute TF-IDF statistics for a table of posts.

    ``<name>_rows`` numbers its rows, ``<name>_cells`` has the ``tf`` of each row and bucket, and
    ``<name>_weights`` has the ``df`` and ``idf`` of each bucket.
    """
    return f"""
    {name}_rows AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {tokenized(table)}),
    {name}_cells AS MATERIALIZED (
        SELECT row_no, bucket, count(*)::INT AS tf FROM {hashed_tokens(f"{name}_rows")} GROUP BY ALL
    ),
    {name}_weights AS (
        SELECT bucket, n_rows, df, ln((n_rows + 1) / (df + 1)) AS idf
        FROM (
            SELECT range::INT AS bucket, count(row_no) AS df,
                   (SELECT count(*) FROM {name}_rows) AS n_rows
            FROM range(1000) LEFT JOIN {name}_cells ON range = {name}_cells.bucket
            GROUP BY range
        )
    )"""


def scored(name: str, idf_source: str, models: str = CURRENT_MODEL) -> str:
    """Return a subquery with the ``model_id`` and scores for each row and model.

    ``name`` and ``idf_source`` are prefixes of ``counted`` CTEs, which supply the rows to score
    and the IDF weights respectively.
    """
    return f"""(
    WITH coefficients AS (
        SELECT model_id, unnest(weights) AS weight, unnest(range(1000)) AS bucket FROM {models}
    ),
    sums AS (
        SELECT row_no, model_id, sum(tf * idf * weight ORDER BY bucket) AS total
        FROM {name}_cells JOIN {idf_source}_weights USING (bucket) JOIN coefficients USING (bucket)
        GROUP BY ALL
    )
    SELECT * EXCLUDE (intercept, total), intercept + coalesce(total, 0) AS z,
           1 / (1 + exp(-z)) AS p_positive, if(z > 0, 4, 0)::DOUBLE AS prediction,
           round(least(p_positive, 1 - p_positive), 9) AS uncertainty
    FROM (SELECT {name}_rows.*, model_id, intercept FROM {name}_rows, {models})
    LEFT JOIN sums USING (row_no, model_id))"""


def search_terms(text: str) -> str:
    """Return an expression that extracts a list of lowercase search terms from ``text``."""
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{Nd}}]+')"
