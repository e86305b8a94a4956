"""Parse and validate the raw lines of a CSV delivery into posts, rejected lines and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from labelloop import schemas
from labelloop.functions import csv_lines
from labelloop.schemas import FIELD_COLUMNS, POST_COLUMNS


def validate_lines(lines: DataFrame, *, typed: bool) -> DataFrame:
    """Add the status of each ``raw_line`` as ``verdict``; ``typed`` also checks ids and targets."""
    return lines.withColumn("verdict", csv_lines.verdict(col("raw_line"), typed=typed))


def rejected_lines(lines: DataFrame, *, typed: bool) -> DataFrame:
    """Return the lines to quarantine, with their ``verdict``."""
    validated = validate_lines(lines, typed=typed)
    return validated.filter(~col("verdict").isin(csv_lines.VALID, csv_lines.SKIPPED))


def parse_string_records(
    lines: DataFrame, *keep: str, typed: bool = False
) -> DataFrame:
    """Parse each valid line into its six raw string fields, preceded by the ``keep`` columns."""
    valid_lines = lines.select(*keep, "raw_line").filter(
        csv_lines.verdict(col("raw_line"), typed=typed) == csv_lines.VALID
    )
    parsed = valid_lines.select(
        *keep, csv_lines.fields(col("raw_line")).alias("fields")
    )
    field_exprs = [
        f"fields[{i}] AS {column}" for i, column in enumerate(FIELD_COLUMNS.values())
    ]
    return parsed.selectExpr(*keep, *field_exprs)


def parse_unlabelled_records(lines: DataFrame, *keep: str) -> DataFrame:
    """Parse well-formed lines as unchecked strings without the target. Empty values become null."""
    values = [f"nullif({column}, '') AS {column}" for column in POST_COLUMNS]
    return parse_string_records(lines, *keep).selectExpr(*keep, *values)


def parse_typed_posts(lines: DataFrame, *keep: str) -> DataFrame:
    """Parse valid lines into the labelled posts schema. Empty values become null."""
    values = [
        expr(f"nullif({field.name}, '')").try_cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schemas.LABELLED_POSTS)
    ]
    return parse_string_records(lines, *keep, typed=True).select(*keep, *values)


def has_valid_id() -> Column:
    """Check whether a stored ``id`` of any type matches the CSV id format; never returns null."""
    id_string = coalesce(col("id").cast("string"), lit(""))
    return id_string.rlike(rf"^{csv_lines.ID_DIGITS}\z")


def deduplicate_posts(records: DataFrame) -> DataFrame:
    """Deduplicate stored rows by numeric id and return typed posts. All ids must be valid.

    Keeps the first row ordered by author, text, date and flag, ascending with nulls last.
    ``copies`` is the number of input rows with that id.
    """
    sort_columns = ("user_name", "text", "post_date", "flag")
    sort_keys = [
        f"{name} IS NULL AS no_{name}, string({name}) AS {name}"
        for name in sort_columns
    ]
    return (
        records.groupBy(col("id").cast("bigint").alias("id"))
        .agg(
            expr(f"min(struct({', '.join(sort_keys)})) AS post"),
            count("*").alias("copies"),
        )
        .select("id", *(f"post.{name}" for name in schemas.CONTENT_COLUMNS), "copies")
    )


def build_load_report(lines: DataFrame) -> DataFrame:
    """Count the lines in each file, in total and by validation status."""
    counts = [
        expr(f"count_if(verdict = '{status}') AS n_{status}")
        for status in csv_lines.LINE_STATUSES
    ]
    validated = validate_lines(lines, typed=True)
    return validated.groupBy("file_name").agg(count("*").alias("n_lines"), *counts)


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every non-empty value, per file and field."""
    field_names = list(FIELD_COLUMNS)
    # Treat rejected and skipped lines as empty values so that every file appears in the result.
    values = when(
        col("verdict") == csv_lines.VALID, csv_lines.fields(col("raw_line"))
    ).otherwise(array_repeat(lit(""), len(field_names)))
    exploded = validate_lines(lines, typed=False).select(
        "file_name", posexplode(values).alias("position", "value")
    )
    is_non_empty = col("value") != ""
    widest_type_index = F.max(
        when(is_non_empty, csv_lines.narrowest_type_index(col("value")))
    )
    inferred_type = coalesce(
        get(lit(list(csv_lines.TYPES)), widest_type_index), lit("string")
    )
    summary = exploded.groupBy("file_name", "position").agg(
        count_if(is_non_empty).alias("n_values"), inferred_type.alias("inferred_type")
    )
    field = get(lit(field_names), col("position"))
    return summary.select(
        "file_name", field.alias("field"), "n_values", "inferred_type"
    )
