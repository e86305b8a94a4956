import os
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import spark_partition_id

from labelloop.runtime import build_session
from labelloop.schemas import TABLES
from labelloop.scratch import new_scratch_path
from tests import made_up
from tests.brute_force import ReferencePipeline


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def sample_tables(sample_dir):
    return {
        name: pq.read_table(sample_dir / f"{name}.parquet").to_pylist()
        for name in TABLES
    }


@pytest.fixture(scope="session")
def tables():
    return made_up.tables()


@pytest.fixture(scope="session")
def data_dir(tables, tmp_path_factory):
    return made_up.write(tables, tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def world(tables):
    return ReferencePipeline(tables)


@pytest.fixture
def side_outputs(spark):
    """Return a function listing the scratch tables with a given label written during the test."""
    scratch_dir = Path(urlparse(new_scratch_path(spark, "any")).path).parent
    existing = set(scratch_dir.iterdir())
    return lambda label: [
        str(path) for path in set(scratch_dir.glob(f"{label}-{'?' * 12}")) - existing
    ]


@pytest.fixture
def solver_tasks(monkeypatch):
    """Record the row count per partition for every fit run on the test's own thread."""
    row_counts = []
    original_fit = LogisticRegression.fit
    test_thread = threading.current_thread()

    def fit_spy(estimator, df):
        if threading.current_thread() is test_thread:
            row_counts.append(
                [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
            )
        return original_fit(estimator, df)

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    return row_counts


@pytest.fixture(scope="module")
def running_queries(request, spark, data_dir):
    """Start the queries whose ``result`` the module's selected tests need, and yield their futures.

    On tiny tables a query's runtime is mostly Spark overhead, so running concurrently saves minutes.
    """
    queries = [
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    thread_pool = ThreadPoolExecutor(5)
    yield {query: thread_pool.submit(query, spark, data_dir) for query in queries}
    thread_pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query):
    """Return the result of the query given by the test's ``parametrize_queries`` mark."""
    return running_queries[query].result()
