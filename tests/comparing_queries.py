"""Run query checks concurrently. Spark is mostly idle on small tables, so threads save time."""

from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

from skytally.queries import Query, all_queries
from tests.comparing import assert_matches_sql, get_reference_sql

QUERIES = all_queries()

# (query name, data directory)
QueryCase = tuple[str, str]


@contextmanager
def checks_under_way(
    spark: SparkSession,
    cases: Iterable[QueryCase],
    queries: Mapping[str, Query] = QUERIES,
) -> Iterator[dict[QueryCase, Future]]:
    """Submit one check per case to a thread pool and yield the futures, keyed by case.

    A check fails if the query's result differs from that of its reference SQL. If the query has
    no reference SQL, the future resolves to the collected rows.
    """

    def run_check(name: str, data_dir: str) -> list | None:
        result_df = queries[name](spark, data_dir)
        sql = get_reference_sql(queries[name])
        return (
            assert_matches_sql(result_df, sql, data_dir) if sql else result_df.collect()
        )

    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(run_check, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
