"""CSV ingestion jobs. Invalid lines are written to a quarantine table.

``lines`` has the columns ``file_name`` and ``raw_line``, as returned by ``csv_files.read_lines``.
"""

from pyspark.sql import DataFrame

from labelloop.operators import deliveries
from labelloop.runtime import run_in_parallel
from labelloop.schemas import FIELD_COLUMNS
from labelloop.sources.tables import Table
from labelloop.sources.topics import Topic


def load_posts(
    lines: DataFrame, quarantine: Table, *passthrough_cols: str
) -> DataFrame:
    """Quarantine invalid lines and parse the rest as typed posts, ``passthrough_cols`` first."""
    quarantine.replace(deliveries.rejected_lines(lines, typed=True))
    return deliveries.parse_typed_posts(lines, *passthrough_cols)


def validate_delivery(lines: DataFrame, quarantine: Table) -> DataFrame:
    """Quarantine invalid lines and return each file's line counts by validation result."""
    quarantine.replace(deliveries.rejected_lines(lines, typed=True))
    return deliveries.build_load_report(lines)


def load_pool(lines: DataFrame, pool: Table, quarantine: Table) -> DataFrame:
    """Overwrite the pool with the well-formed records, excluding targets, and read it back."""
    raw_pool, _ = run_in_parallel(
        lines.sparkSession,
        lambda: pool.replace(deliveries.parse_unlabelled_records(lines)),
        lambda: quarantine.replace(deliveries.rejected_lines(lines, typed=False)),
    )
    return raw_pool


def validate_pool(
    raw_pool: DataFrame, quarantine: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the pool's deduplicated, typed posts and the rows quarantined for an invalid id.

    A table with numeric ids is treated as an existing pool, so its ``copies`` count towards the
    IDF weights. Raw records with string ids count once per post.
    """
    is_valid = deliveries.has_valid_id()
    rejected = quarantine.replace(raw_pool.filter(~is_valid))
    posts = deliveries.deduplicate_posts(raw_pool.filter(is_valid))
    return (
        posts.drop("copies") if ("id", "string") in raw_pool.dtypes else posts
    ), rejected


def publish(lines: DataFrame, topic: Topic, quarantine: Table) -> None:
    """Publish each valid line to a topic as a JSON message."""
    topic.publish(load_posts(lines, quarantine))


def export_for_search(
    lines: DataFrame, json_folder: str, search_table: Table, quarantine: Table
) -> DataFrame:
    """Export well-formed lines as JSON Lines with string fields and load them into a search table."""
    spark = lines.sparkSession
    documents = deliveries.parse_string_records(lines).toDF(*FIELD_COLUMNS)
    exported, _ = run_in_parallel(
        spark,
        lambda: Table(json_folder, "json", {"mode": "FAILFAST"}).replace(documents),
        lambda: quarantine.replace(deliveries.rejected_lines(lines, typed=False)),
    )
    loaded = search_table.replace(exported.toDF(*FIELD_COLUMNS.values()))
    n_written, n_loaded = run_in_parallel(
        spark, spark.read.text(json_folder).count, loaded.count
    )
    if n_loaded != n_written:
        raise RuntimeError(
            f"{n_written} documents were exported, but {n_loaded} were loaded"
        )
    return loaded
