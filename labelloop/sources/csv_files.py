"""CSV I/O for posts: raw deliveries, read line by line, and datasets written by this module."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    when,
)
from pyspark.sql.types import StructField, StructType

from labelloop import folders, schemas
from labelloop.schemas import FIELD_COLUMNS

# Embedded quotes are doubled and whitespace is preserved. The fixed line separator keeps carriage
# returns inside values from being rewritten.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Enough decimal places to write any double without scientific notation, which deliveries forbid.
_DECIMAL_FORMAT = "0.0" + "#" * 339
# Spark's placeholder for a null or empty partition value.
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def write_posts(posts: DataFrame, folder: str) -> None:
    """Write the available post columns as CSV with headers, overwriting existing output."""
    folders.require_overwritable_path(posts.sparkSession, folder)
    if "target" in posts.columns:
        posts = posts.withColumn(
            "target", expr(f"format_number(target, '{_DECIMAL_FORMAT}')")
        )
    fields = {
        name: column
        for name, column in FIELD_COLUMNS.items()
        if column in posts.columns
    }
    records = posts.select(*fields.values()).toDF(*fields)
    records.write.options(**_CSV_OPTIONS).csv(folder, mode="overwrite")


def read_posts(
    spark: SparkSession,
    folder: str,
    schema: str = schemas.LABELLED_POSTS,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files written by ``write_posts``, failing on malformed records.

    With ``multi_line``, values may span lines, but each file is then read by a single task.
    """
    struct = StructType.fromDDL(schema)
    fields = {
        name: column for name, column in FIELD_COLUMNS.items() if column in struct.names
    }
    csv_schema = StructType(
        [StructField(name, struct[c].dataType) for name, c in fields.items()]
    )
    records = spark.read.options(**_CSV_OPTIONS).csv(
        folder, csv_schema, multiLine=multi_line, mode="FAILFAST", enforceSchema=False
    )
    return records.toDF(*fields.values()).select(*struct.names)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line of a delivery as ``file_name`` and ``raw_line``. Large files are split.

    ``line_id`` orders the lines by file and by position within the file.
    """
    lines = spark.read.text(folder, recursiveFileLookup=True)
    line_id = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("serial"),
    )
    return lines.select(
        line_id.alias("line_id"), _file_name_column(), col("value").alias("raw_line")
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream each line of the files arriving in a folder as ``file_name`` and ``raw_line``."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **folders.ANY_FILE_AGE
    )
    lines = reader.text(folder, recursiveFileLookup=True)
    return lines.select(_file_name_column(), col("value").alias("raw_line"))


def restore_files(lines: DataFrame, folder: str) -> None:
    """Append an archived delivery, stored as one row per line, to a folder of CSV files.

    Each file becomes a ``file_name=<name>`` partition, with several part files if it is too large
    for one task to write. The line readers in this module report the original file name.
    """
    # Readers strip a byte order mark at the start of a part file. Prepend a newline to preserve it.
    line = regexp_replace("raw_line", f"^(?={_BYTE_ORDER_MARK})", "\n")
    rebalanced = lines.select("file_name", line).hint("rebalance", "file_name")
    rebalanced.write.partitionBy("file_name").mode("append").text(folder)


def _file_name_column() -> Column:
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    name = replace(substring_index(folder, "=", -1), lit(_DEFAULT_PARTITION_NAME))
    # Decode twice: the name was escaped as a partition value and again as part of a URI.
    for _ in range(2):
        name = try_url_decode(replace(name, lit("+"), lit("%2B")))
    original_name = when(folder.startswith("file_name="), name)
    return coalesce(original_name, "_metadata.file_name").alias("file_name")
