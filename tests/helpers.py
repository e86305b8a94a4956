"""Test helpers for building small DataFrames and comparing rows."""

import math

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from tests.brute_force import fit_exact_model


def parametrize_queries(*queries):
    """Parametrize a test to run once for each query."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def make_dataframe(spark, rows, schema):
    """Create a multi-partition DataFrame from tuples."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def make_posts(spark, n_posts, n_partitions):
    """Create evenly partitioned synthetic posts with alternating classes."""
    return spark.range(0, n_posts, numPartitions=n_partitions).selectExpr(
        "id",
        "id % 2 * 4D AS target",
        "'ann' AS user_name",
        "concat('w', id % 7) AS text",
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _same(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_near_optimum(row, train_examples, test_examples, c=0.01):
    """Check the row's objective and metrics, where present, against the exact model and return it."""
    exact_model = fit_exact_model(train_examples, c)
    expected = exact_model.metrics(test_examples) | {
        "objective": exact_model.objective(train_examples, c)
    }
    tolerances = {"objective": {"rel": 1e-5}, "loss": {"rel": 5e-3}}
    for name in expected.keys() & row.asDict().keys():
        expected_value = pytest.approx(
            expected[name], **tolerances.get(name, {"abs": 0.02})
        )
        assert (
            row[name] == expected_value
        ), f"{name} is {row[name]}, not {expected_value}"
    return exact_model


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark):
    """Return the number of input rows read so far by the tasks of a local session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    executor_source = context.env().metricsSystem().getSourcesByName("executor").head()
    return executor_source.METRIC_INPUT_RECORDS_READ().getCount()


def _sort_key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, (list, tuple)):
        return (1, tuple(map(_sort_key, value)))
    return (1, round(value, 6) if isinstance(value, float) else value)


def _same(a, b):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_same, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
