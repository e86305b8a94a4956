"""Path inspection and validation helpers built on the Hadoop FileSystem API."""

from pyspark.sql import SparkSession

# By default, the file stream source ignores files more than a week older than the newest file.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def locate(spark: SparkSession, location: str):
    """Return the Hadoop file system and fully qualified path for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of everything under a folder."""
    file_system, path = locate(spark, location)
    return file_system.getContentSummary(path).getLength()


def count_files(spark: SparkSession, pattern: str) -> int:
    """Count the files that match a glob pattern."""
    file_system, path = locate(spark, pattern)
    return len(file_system.globStatus(path) or [])


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of folders that match a glob pattern and have a ``_SUCCESS`` marker."""
    file_system, path = locate(spark, f"{pattern}/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(path) or []
    ]


def require_new_path(spark: SparkSession, location: str) -> None:
    """Raise if the path exists, so that a long job fails fast rather than at its final write."""
    file_system, path = locate(spark, location)
    if file_system.exists(path):
        raise ValueError(f"{location} exists already; name a new folder")


def require_overwritable_path(spark: SparkSession, location: str) -> None:
    """Raise if the path contains anything other than output from a previous Spark write."""
    file_system, path = locate(spark, location)
    if not file_system.exists(path):
        return
    n_output_files = count_files(spark, f"{location}/{{part-*,_*,.*.crc}}")
    if n_output_files < len(file_system.listStatus(path)):
        raise ValueError(
            f"{location} holds more than earlier output, so it is not replaced"
        )


def require_disjoint_paths(spark: SparkSession, *locations: str) -> None:
    """Raise if any paths are equal or nested, since overwriting one would corrupt the other."""
    prefixes = sorted(
        locate(spark, path)[1].toString().rstrip("/") + "/" for path in locations
    )
    for parent, child in zip(prefixes, prefixes[1:]):
        if child.startswith(parent):
            raise ValueError(
                f"{child} lies within {parent}; give each a folder of its own"
            )
