"""Run predefined queries against the sample, edge-case and empty databases."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from tests import odd_shop
from tests.support import (
    as_if_large,
    assert_scalable_plan,
    guarded_writes,
    run_sql,
    settings,
)

_MAX_CONCURRENT_QUERIES = 5


class ShopData:
    """Query runner for one database folder. Queries run concurrently, as they mostly wait on data this small."""

    def __init__(self, spark: SparkSession, folder: Path, pool: ThreadPoolExecutor):
        self._spark = spark
        self.folder = folder
        self._pool = pool
        self._results: dict[Callable, Future] = {}

    def start(self, queries: Iterable[Callable]) -> None:
        for query in queries:
            if query not in self._results:
                self._results[query] = self._pool.submit(self._run, query)

    def result(self, query: Callable) -> pa.Table:
        self.start([query])
        return self._results[query].result()

    def sql(self, statement: str) -> pa.Table:
        return run_sql(self.folder, statement)

    def _run(self, query: Callable) -> pa.Table:
        df = query(self._spark, str(self.folder))
        assert_scalable_plan(df)
        return df.toArrow()


@contextmanager
def prepared(
    request, spark: SparkSession, folder: Path, spare: Path
) -> Iterator[ShopData]:
    """Set up the requested database. The edge-case one also uses large-data settings and a DST time zone."""
    with ExitStack() as stack:
        if request.param == "sample":
            stack.enter_context(guarded_writes())
        elif request.param == "odd":
            folder = odd_shop.write_edge_case_tables(spare, folder)
            stack.enter_context(as_if_large(spark))
            stack.enter_context(
                settings(spark, {"spark.sql.session.timeZone": "America/New_York"})
            )
        elif request.param == "empty":
            folder = odd_shop.write_empty_tables(spare, folder)
        pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
        stack.callback(pool.shutdown, cancel_futures=True)
        data = ShopData(spark, folder, pool)
        data.start(_selected_queries(request))
        yield data


def _selected_queries(request) -> Iterable[Callable]:
    """Yield the `query` parameter of each test in the requesting module that will run on this database."""
    for item in request.session.items:
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if item.module is request.module and params.get("shop_data") == request.param:
            if "query" in params:
                yield params["query"]
