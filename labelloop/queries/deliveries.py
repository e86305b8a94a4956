"""Queries that ingest the CSV files archived in ``corpus_lines`` and export CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from labelloop.operators.deliveries import infer_types
from labelloop.operators.messages import decode
from labelloop.plans import ingest
from labelloop.queries.inputs import new_stream_config, new_scratch_table
from labelloop.schemas import LABELLED_COLUMNS
from labelloop.scratch import new_scratch_path
from labelloop.sources import csv_files
from labelloop.sources.tables import read_table, read_texts
from labelloop.sources.topics import FolderTopic
from labelloop.streaming.pool import ingest_arriving_files

_CSV_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 6)

VALIDATED_LINES_SQL = rf"""
SELECT *, CASE
    WHEN raw_line IN ('', 'target,id,date,flag,user,text') THEN 'skipped'
    WHEN NOT regexp_full_match(raw_line, '{_CSV_RECORD_PATTERN}') THEN 'malformed'
    WHEN NOT regexp_full_match(fields[2], '[0-9]{{1,18}}') THEN 'bad_id'
    WHEN NOT regexp_full_match(fields[1], '([0-9]+(\.[0-9]+)?)?') THEN 'bad_target'
    ELSE 'valid'
END AS verdict, verdict NOT IN ('skipped', 'malformed') AS well_formed
FROM (
    SELECT *, [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN [parts.a, parts.b, parts.c, parts.d, parts.e, parts.f]
    ] AS fields
    FROM (
        SELECT *, regexp_extract(raw_line, '^{_CSV_RECORD_PATTERN}$', ['a', 'b', 'c', 'd', 'e', 'f']) AS parts
        FROM corpus_lines
    )
)
"""


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived corpus to CSV files and read their raw lines."""
    folder = new_scratch_path(spark, "delivery")
    csv_files.restore_files(read_table(spark, data_dir, "corpus_lines"), folder)
    return csv_files.read_lines(spark, folder)


def read_posts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid CSV lines into typed posts."""
    return ingest.load_posts(
        read_delivered_lines(spark, data_dir), new_scratch_table(spark, "quarantine")
    )


VALID_POSTS_SQL = f"""
SELECT try_cast(fields[2] AS BIGINT) AS id, try_cast(fields[1] AS DOUBLE) AS target,
       nullif(fields[3], '') AS post_date, nullif(fields[4], '') AS flag,
       nullif(fields[5], '') AS user_name, nullif(fields[6], '') AS text
FROM ({VALIDATED_LINES_SQL}) WHERE verdict = 'valid'
"""


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's line counts by validation result."""
    lines = read_texts(spark, data_dir, "corpus_lines")
    return ingest.validate_delivery(lines, new_scratch_table(spark, "quarantine"))


CSV_LOAD_REPORT_SQL = f"""
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (verdict = 'skipped') AS n_skipped,
       count(*) FILTER (verdict = 'malformed') AS n_malformed,
       count(*) FILTER (verdict = 'bad_id') AS n_bad_id,
       count(*) FILTER (verdict = 'bad_target') AS n_bad_target,
       count(*) FILTER (verdict = 'valid') AS n_valid
FROM ({VALIDATED_LINES_SQL}) GROUP BY file_name
"""


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field types per file to reveal schema mismatches between files."""
    return infer_types(read_texts(spark, data_dir, "corpus_lines"))


CSV_TYPES_SQL = rf"""
SELECT file_name, field, count(value) AS n_values, CASE
    WHEN bool_and(regexp_full_match(value, '-?[0-9]{{1,18}}')) THEN 'bigint'
    WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'double'
    ELSE 'string'
END AS inferred_type
FROM (
    SELECT file_name, unnest(['target', 'id', 'date', 'flag', 'user', 'text']) AS field,
           nullif(unnest(if(well_formed, fields, [])), '') AS value
    FROM ({VALIDATED_LINES_SQL})
)
GROUP BY file_name, field
"""


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial training set to CSV and read it back. Empty strings become null."""
    folder = new_scratch_path(spark, "csv")
    csv_files.write_posts(read_table(spark, data_dir, "init_posts"), folder)
    return csv_files.read_posts(spark, folder)


CSV_ROUND_TRIP_SQL = """
SELECT id, target, nullif(post_date, '') AS post_date, nullif(flag, '') AS flag,
       nullif(user_name, '') AS user_name, nullif(text, '') AS text
FROM init_posts
"""


def ingest_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into a pool table, excluding labels, and return its contents."""
    return ingest.load_pool(
        read_delivered_lines(spark, data_dir),
        new_scratch_table(spark, "pool"),
        new_scratch_table(spark, "quarantine"),
    )


def stream_ingest_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the files into a pool table in two batches, restarting the query between them."""
    lines = read_table(spark, data_dir, "corpus_lines")
    input_path, pool_path, quarantine_path = (
        new_scratch_path(spark, name) for name in ("inbox", "pool", "rejects")
    )
    stream_config = new_stream_config(spark)
    file_hash = F.hash("file_name").cast("bigint")
    midpoint = lines.agg((F.min(file_hash) + F.max(file_hash)) / 2).first()[0]
    for batch_filter in (file_hash <= lit(midpoint), file_hash > lit(midpoint)):
        csv_files.restore_files(lines.filter(batch_filter), input_path)
        line_stream = csv_files.stream_lines(spark, input_path)
        raw_pool = ingest_arriving_files(
            line_stream, pool_path, quarantine_path, stream_config
        )
    return raw_pool


POOL_BY_FILE_SQL = f"""
SELECT file_name, nullif(fields[2], '') AS id, nullif(fields[3], '') AS post_date,
       nullif(fields[4], '') AS flag, nullif(fields[5], '') AS user_name,
       nullif(fields[6], '') AS text
FROM ({VALIDATED_LINES_SQL}) WHERE well_formed
"""

INGESTED_POOL_SQL = f"SELECT * EXCLUDE (file_name) FROM ({POOL_BY_FILE_SQL})"


def export_search_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into a search table via JSON Lines and return its contents."""
    return ingest.export_for_search(
        read_delivered_lines(spark, data_dir),
        new_scratch_path(spark, "json-lines"),
        new_scratch_table(spark, "search"),
        new_scratch_table(spark, "quarantine"),
    )


SEARCH_CORPUS_SQL = f"""
SELECT fields[1] AS target, fields[2] AS id, fields[3] AS post_date, fields[4] AS flag,
       fields[5] AS user_name, fields[6] AS text
FROM ({VALIDATED_LINES_SQL}) WHERE well_formed
"""


def publish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid CSV lines to a topic and return each payload with its decoded post."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    ingest.publish(
        read_delivered_lines(spark, data_dir),
        topic,
        new_scratch_table(spark, "quarantine"),
    )
    return decode(topic.read(spark)).select("payload", *LABELLED_COLUMNS)
