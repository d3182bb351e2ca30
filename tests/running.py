"""Running many queries at once. On small tables none of them keeps the cores busy alone."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from pitwall.queries import streams
from pitwall.scratch import scratch_scope
from pitwall.session import session_settings

# Session settings that a cluster may well have and that no result may depend on.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_queries_concurrently(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_dir: str,
    settings: Mapping[str, str],
) -> Iterator[dict[Callable, Future[pa.Table]]]:
    """The body of a fixture that starts the `query` of every selected test that uses it, each in a new session."""

    def run(query: Callable) -> pa.Table:
        session = spark.newSession()
        with session_settings(session, settings), scratch_scope(session):
            before = session.conf.getAll
            rows = query(session, data_dir).toArrow()
            assert (
                session.conf.getAll == before
            ), "the query left the session's settings changed"
            return rows

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    batch_pool = ThreadPoolExecutor(4)
    stream_pool = ThreadPoolExecutor(1)
    yield {
        query: (
            stream_pool if query.__module__ == streams.__name__ else batch_pool
        ).submit(run, query)
        for query in dict.fromkeys(test.callspec.params["query"] for test in tests)
    }
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)
