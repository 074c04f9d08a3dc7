"""Live answers of the feeds' services, as a Spark data source.

Each input partition is one year of one collection run.  Its task asks for the year's
number of records and then for its pages, or, for the census, for numbered pages until
one says that it is the last.  Every answer becomes a row, failed tries included, shaped
like the answers that ``sources.services`` and ``plans.publication`` read.  These decide
which runs have all that they need, so a live run and a recorded one are judged alike.

The services are reached through ``connect(run_id, feed)``, which returns a function from
a query string to ``(status, body)``; ``url_connector`` makes one for web addresses.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from labourlens.sinks.tableset import TableSet
from labourlens.sources.api_pages import CENSUS_FEED, CENSUS_PAGE_CAP, PAGE_SIZE
from labourlens.sources.services import CENSUS_PAGE_SIZE, FIRST_YEAR, TRIES, YEAR_FILTER

Ask = Callable[[str], tuple[int, str | None]]
Connect = Callable[[int, str], Ask]

#: What a run is: when it starts says up to which year it asks.
RUNS_SCHEMA = "run_id bigint, feed string, run_at timestamp"
#: Stored table of all live answers.
ANSWERS = "service_answers"
#: Room for the answers of one year in their ids.
_YEAR_ROOM = 1 << 20


def url_connector(base_urls: dict[str, str], timeout: float = 30.0) -> Connect:
    """Connects to web services that answer GET requests for ``<base_url>?<request>``."""

    def connect(run_id: int, feed: str) -> Ask:
        import http.client
        import urllib.error
        import urllib.parse
        import urllib.request

        def ask(request: str) -> tuple[int, str | None]:
            query = urllib.parse.quote(request, safe="&=")
            try:
                with urllib.request.urlopen(f"{base_urls[feed]}?{query}", timeout=timeout) as response:
                    return response.status, response.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as error:
                return error.code, None
            except (OSError, http.client.HTTPException):
                return 0, None

        return ask

    return connect


@dataclass
class RunYear(InputPartition):
    """One year that a run asks for, and the first id for its answers."""

    run_id: int
    feed: str
    year: int
    first_id: int


class AnswersReader(DataSourceReader):
    def __init__(self, connect: Connect, options: dict[str, str]) -> None:
        self.connect = connect
        self.runs = json.loads(options["runs"])
        self.first_id = int(options.get("first_id", 0))
        self.wait = float(options.get("wait", 1.0))

    def partitions(self) -> list[RunYear]:
        years = [(run_id, feed, year) for run_id, feed, last in self.runs for year in range(last, FIRST_YEAR[feed] - 1, -1)]
        return [RunYear(*year, self.first_id + number * _YEAR_ROOM) for number, year in enumerate(years)]

    def read(self, partition: RunYear) -> Iterator[tuple]:
        ask, next_id = self.connect(partition.run_id, partition.feed), partition.first_id
        requests = _census_requests(partition.year) if partition.feed == CENSUS_FEED else _monthly_requests(partition.feed, partition.year)
        request = next(requests)
        while True:
            page = None
            for attempt in range(TRIES):
                if attempt:
                    time.sleep(self.wait * attempt)
                status, body = ask(request)
                yield next_id, partition.run_id, request, status, body
                next_id += 1
                page = _counted(status, body)
                if page is not None:
                    break
            if page is None:
                return  # the run lacks this answer and fails, so more pages of the year are of no use
            try:
                request = requests.send(page)
            except StopIteration:
                return


def _counted(status: int, body: str | None) -> dict | None:
    """The answer's object if it counts."""
    try:
        page = json.loads(body) if status == 200 and body else None
    except ValueError:
        return None
    return page if isinstance(page, dict) else None


def _monthly_requests(feed: str, year: int) -> Iterator[str]:
    """Requests for a year of a monthly feed; each gets the answer to the one before."""
    where = YEAR_FILTER[feed] % year
    counted = yield f"limit=1&offset=0&where={where}"
    try:
        total = int(counted.get("total_count") or 0)
    except (TypeError, ValueError):
        total = 0
    for offset in range(0, total, PAGE_SIZE):
        yield f"limit={PAGE_SIZE}&offset={offset}&where={where}"


def _census_requests(year: int) -> Iterator[str]:
    for number in range(1, CENSUS_PAGE_CAP + 1):
        page = yield f"maxResult={CENSUS_PAGE_SIZE}&page={number}&startPeriod={year}&endPeriod={year}"
        paging = page.get("paging")
        if not isinstance(paging, dict) or paging.get("isLast") is not False:
            return


def answers_source(connect: Connect) -> type[DataSource]:
    """Data source ``live_answers`` over the services that ``connect`` reaches.

    Options: ``runs``, a JSON list of ``[run_id, feed, last_year]``; ``first_id``, above
    all ids given before; ``wait``, seconds before the second try of a request, growing
    with each further one.
    """

    class LiveAnswers(DataSource):
        @classmethod
        def name(cls) -> str:
            return "live_answers"

        def schema(self) -> str:
            return "answer_id bigint, run_id bigint, request string, status int, body string"

        def reader(self, schema) -> DataSourceReader:
            return AnswersReader(connect, self.options)

    return LiveAnswers


def collect_answers(tables: TableSet, runs: DataFrame, connect: Connect, parallel: int = 8, wait: float = 1.0) -> DataFrame:
    """Ask the services for what ``runs (run_id, feed, run_at)`` need and store it; returns all stored answers.

    A run that has answers in ``tables`` is never asked for again.  At most
    ``parallel`` years are read at a time, which bounds the load on the services.
    The runs are asked for in groups of ``parallel``, so that no task gets longer with their number.
    """
    spark: SparkSession = tables.spark
    change = tables.change()
    known = change.read(ANSWERS)
    new, first_id = runs, 0
    if known is not None:
        new = runs.join(known.select("run_id").distinct(), "run_id", "left_anti")
        first_id = (known.agg(F.max("answer_id")).first()[0] or 0) + 1
    # A few values for each run: what the scan's partitions are planned from.
    planned = [list(row) for row in new.select("run_id", "feed", F.year("run_at")).collect()]
    if planned or known is None:
        spark.dataSource.register(answers_source(connect))
        for start in range(0, max(len(planned), 1), parallel):
            group = planned[start : start + parallel]
            scan = spark.read.format("live_answers").options(runs=json.dumps(group), first_id=first_id, wait=wait).load()
            scan.coalesce(parallel).write.parquet(change.append_to(ANSWERS))
            first_id += _YEAR_ROOM * sum(max(last - FIRST_YEAR[feed] + 1, 0) for _, feed, last in group)
        change.commit()
    return tables.read(ANSWERS)
