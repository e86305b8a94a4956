"""Text cleaning and tokenization queries. Unless noted, each returns one row per pool row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from labelloop.functions import text as T
from labelloop.operators import cleaning
from labelloop.operators.cleaning import TextCleaner
from labelloop.queries import sql_parts as sql
from labelloop.queries.inputs import load_featurizer
from labelloop.scratch import new_scratch_path
from labelloop.sources.lexicon import read_lexicon, read_stop_words
from labelloop.sources.tables import read_table, read_texts


def strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup tags from post text."""
    pool = read_table(spark, data_dir, "pool_posts")
    return pool.select("id", T.strip_tags(pool.text).alias("stripped"))


STRIP_TAGS_SQL = f"SELECT id, {sql.without_tags('text')} AS stripped FROM pool_posts"


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip URLs from post text."""
    pool = read_table(spark, data_dir, "pool_posts")
    return pool.select("id", T.strip_urls(pool.text).alias("stripped"))


STRIP_URLS_SQL = f"SELECT id, {sql.without_urls('text')} AS stripped FROM pool_posts"


def name_emoticons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace emoticons with words so they are not lost when punctuation is stripped."""
    pool = read_texts(spark, data_dir, "pool_posts")
    replaced = T.replace_emoticons(pool.text, read_lexicon(spark, data_dir).emoticons)
    return pool.select("id", replaced.alias("named"))


NAME_EMOTICONS_SQL = (
    f"SELECT id, {sql.with_named_emoticons('text')} AS named FROM pool_posts"
)


def expand_slang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand chat abbreviations in post text."""
    pool = read_texts(spark, data_dir, "pool_posts")
    expanded = T.expand_slang(pool.text, read_lexicon(spark, data_dir).slang)
    return pool.select("id", expanded.alias("expanded"))


EXPAND_SLANG_SQL = f"SELECT id, expanded FROM {sql.expanded('pool_posts', 'text')}"


def strip_punctuation_lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip ASCII punctuation from post text and return original-case and lowercase versions."""
    pool = read_table(spark, data_dir, "pool_posts")
    stripped = pool.select("id", T.strip_punctuation(pool.text).alias("unpunctuated"))
    return stripped.withColumn("lowered", lower("unpunctuated"))


STRIP_PUNCTUATION_LOWERCASE_SQL = f"""
SELECT id, {sql.strip_punctuation("text")} AS unpunctuated, lower(unpunctuated) AS lowered
FROM pool_posts
"""


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all six cleaning steps to post text."""
    cleaner = TextCleaner(read_lexicon(spark, data_dir))
    return cleaner.transform(read_texts(spark, data_dir, "pool_posts")).select(
        "id", "text_clean"
    )


CLEAN_TEXT_SQL = f"SELECT id, text_clean FROM {sql.cleaned('pool_posts')}"


def reload_cleaner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a ``TextCleaner`` with its params, then use it to clean each web page."""
    cleaner_path = new_scratch_path(spark, "cleaner")
    TextCleaner(
        read_lexicon(spark, data_dir), inputCol="html", outputCol="page_clean"
    ).save(cleaner_path)
    cleaned = TextCleaner.load(cleaner_path).transform(
        read_texts(spark, data_dir, "pages")
    )
    return cleaned.select("page_id", "url", "page_clean")


CLEAN_PAGES_SQL = f"""
SELECT page_id, url, text_clean AS page_clean FROM {sql.cleaned("pages", "html")}
"""


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and tokenize post text."""
    pool = read_texts(spark, data_dir, "pool_posts")
    return load_featurizer(spark, data_dir).tokenize(pool).select("id", "tokens")


TOKENIZE_POSTS_SQL = f"SELECT id, tokens FROM {sql.tokenized('pool_posts')}"


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each post's tokens and count how many were removed."""
    filtered = T.without_stop_words(col("tokens"), read_stop_words(spark, data_dir))
    return (
        tokenize_posts(spark, data_dir)
        .withColumn("filtered", filtered)
        .selectExpr("id", "filtered", "size(tokens) - size(filtered) AS n_removed")
    )


REMOVE_STOP_WORDS_SQL = f"""
SELECT id, [token FOR token IN tokens IF NOT list_contains(stop_list, token)] AS filtered,
       (len(tokens) - len(filtered))::INT AS n_removed
FROM (
    SELECT *, (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stop_list
    FROM ({TOKENIZE_POSTS_SQL})
)
"""


def lexicon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of match counts per emoticon and slang entry, to identify unused entries."""
    return cleaning.lexicon_usage(
        read_texts(spark, data_dir, "pool_posts"),
        read_table(spark, data_dir, "emoticons"),
        read_table(spark, data_dir, "slang_terms"),
    )


LEXICON_USAGE_SQL = f"""
WITH stripped AS (SELECT {sql.without_urls(sql.without_tags("text"))} AS text FROM pool_posts),
emoticon_hits AS (
    SELECT turn.entry_id, len(string_split(
        {sql.with_named_emoticons("text", "emoticons WHERE emoticons.entry_id < turn.entry_id")},
        turn.symbol
    )) - 1 AS hits
    FROM emoticons AS turn LEFT JOIN stripped ON true
),
named AS (
    SELECT row_number() OVER () AS row_no, {sql.with_named_emoticons("text")} AS text FROM stripped
),
slang_hits AS (
    SELECT row_no, entry_id
    FROM (SELECT row_no, upper(unnest({sql.words("text")})) AS term FROM named)
    JOIN (SELECT term, max(entry_id) AS entry_id FROM slang_terms GROUP BY term) USING (term)
)
SELECT 'emoticon' AS kind, entry_id, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       count(*) FILTER (hits > 0) AS n_rows
FROM emoticon_hits GROUP BY entry_id
UNION ALL
SELECT 'slang', entry_id, count(row_no), count(DISTINCT row_no)
FROM slang_terms LEFT JOIN slang_hits USING (entry_id) GROUP BY entry_id
"""
