"""Collection of the four feeds from what their services answer.

A run asks a monthly feed's service, year by year, for its number of records and
then for pages of 100; it asks the census for numbered pages until one says that it
is the last.  A request is tried up to three times, until an answer counts: status
200 and a JSON object.  A run needs all its answers.  If one is missing, or a census
year has no last page among the first 500, the run fails and gives no records.

The plan of requests is a DataFrame, and so are the answers.  Which answer serves a
request is settled on narrow columns, so that only the pages that are used ever move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labourlens.sources.api_pages import CENSUS_FEED, CENSUS_PAGE_CAP, PAGE_SIZE

CENSUS_PAGE_SIZE = 1000
TRIES = 3
#: First year that a run asks for.
FIRST_YEAR = {"benefits": 1995, "offers": 1995, "jobseekers": 1995, "census": 2020}
#: How each monthly service filters a year.
YEAR_FILTER = {"benefits": "year(annee_mois) = %d", "offers": "date LIKE '%d%%'", "jobseekers": "date LIKE '%d%%'"}
NO_COUNT, NO_PAGE, CAPPED = "count", "page", "cap"


def page_request(feed: Column, year: Column, page: Column, size: Column) -> Column:
    """Query string for one page: of a monthly feed by the offset of its first record, of the census by number."""
    period = F.format_string("maxResult=%d&page=%d&startPeriod=%d&endPeriod=%d", size, page, year, year)
    request = F.when(feed == CENSUS_FEED, period)
    for name, year_filter in YEAR_FILTER.items():
        request = request.when(feed == name, F.format_string(f"limit=%d&offset=%d&where={year_filter}", size, page, year))
    return request


def counted_answers(answers: DataFrame, tries: int = TRIES) -> DataFrame:
    """The answer that each request of a run gets: ``run_id, request, answer_id, total, is_last``.

    Only the first ``tries`` answers are ever asked for.  A missing count is 0, and
    a page that doesn't say is the last.
    """
    said = F.from_json("body", "struct<total_count: string, paging: struct<isLast: boolean>>")
    counts = (F.col("status") == 200) & F.json_object_keys("body").isNotNull()
    narrow = answers.select("run_id", "request", "answer_id", F.coalesce(counts, F.lit(False)).alias("counts"), said.alias("said"))
    successive = Window.partitionBy("run_id", "request").orderBy("answer_id")
    asked = narrow.withColumn("try", F.row_number().over(successive)).where((F.col("try") <= tries) & F.col("counts"))
    return asked.groupBy("run_id", "request").agg(F.min_by(F.struct("answer_id", "said"), "answer_id").alias("_first")).select(
        "run_id",
        "request",
        F.col("_first.answer_id").alias("answer_id"),
        F.coalesce(F.col("_first.said.total_count").try_cast("bigint"), F.lit(0)).alias("total"),
        F.coalesce("_first.said.paging.isLast", F.lit(True)).alias("is_last"),
    )


def plan_and_match(runs: DataFrame, counted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pages that every run's years need, and the years that fail.

    Pages are ``run_id, year, answer_id``; failures ``run_id, year, reason``.
    """
    first_year = F.create_map(*[F.lit(x) for pair in FIRST_YEAR.items() for x in pair])[F.col("feed")]
    last_year = F.year("run_at")
    years = runs.where(last_year >= first_year).select("run_id", "feed", F.explode(F.sequence(first_year, last_year)).alias("year"))
    of_run = ["run_id", "request"]

    monthly = years.where(F.col("feed") != CENSUS_FEED)
    count_request = page_request(F.col("feed"), F.col("year"), F.lit(0), F.lit(1))
    totals = monthly.withColumn("request", count_request).join(counted, of_run, "left")
    offsets = F.sequence(F.lit(0).cast("bigint"), F.col("total") - 1, F.lit(PAGE_SIZE).cast("bigint"))
    offset_pages = totals.where("total > 0").select("run_id", "feed", "year", F.explode(offsets).alias("page"))
    offset_request = page_request(F.col("feed"), F.col("year"), F.col("page"), F.lit(PAGE_SIZE))
    offset_pages = offset_pages.withColumn("request", offset_request).join(counted.select(*of_run, "answer_id"), of_run, "left")

    pages = F.explode(F.sequence(F.lit(1), F.lit(CENSUS_PAGE_CAP)))
    numbered = years.where(F.col("feed") == CENSUS_FEED).select("run_id", "feed", "year", pages.alias("page"))
    census_request = page_request(F.col("feed"), F.col("year"), F.col("page"), F.lit(CENSUS_PAGE_SIZE))
    numbered = numbered.withColumn("request", census_request).join(counted, of_run, "left")
    limits = numbered.groupBy("run_id", "year").agg(
        F.min(F.when(F.col("is_last"), F.col("page"))).alias("last_page"), F.min(F.when(F.col("answer_id").isNull(), F.col("page"))).alias("missing")
    )
    whole = F.coalesce(F.col("last_page") < F.coalesce("missing", F.lit(CENSUS_PAGE_CAP + 1)), F.lit(False))
    cut = limits.where(~whole).select("run_id", "year", F.when(F.col("missing").isNull(), CAPPED).otherwise(NO_PAGE).alias("reason"))
    census_pages = numbered.join(limits.where(whole).select("run_id", "year", "last_page"), ["run_id", "year"]).where("page <= last_page")

    used = offset_pages.where("answer_id IS NOT NULL").select("run_id", "year", "answer_id").unionByName(
        census_pages.select("run_id", "year", "answer_id")
    )
    failed = lambda rows, reason: rows.where("answer_id IS NULL").select("run_id", "year", F.lit(reason).alias("reason"))
    return used, failed(totals, NO_COUNT).unionByName(failed(offset_pages, NO_PAGE)).unionByName(cut)


def collect_runs(runs: DataFrame, answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collect every run ``(run_id, feed, run_at)`` from ``answers (answer_id, run_id, request, status, body)``.

    Returns the runs that fail, ``run_id, failed_year, reason`` for the latest year
    that made them fail, and the records of all others, ``run_id, feed, run_at,
    answer_id, position, record``, with their text and their repeats.
    """
    used, failures = plan_and_match(runs, counted_answers(answers))
    failed = failures.groupBy("run_id").agg(F.max("year").alias("failed_year"), F.max_by("reason", "year").alias("reason"))
    good = used.join(failed.select("run_id"), "run_id", "left_anti").join(runs.select("run_id", "feed", "run_at"), "run_id")
    envelope = F.from_json("body", "struct<results: array<string>, observations: array<string>>")
    listed = F.when(F.col("feed") == CENSUS_FEED, envelope["observations"]).otherwise(envelope["results"])
    pages = answers.select("answer_id", "body").join(good.drop("year"), "answer_id")
    records = pages.select("run_id", "feed", "run_at", "answer_id", F.posexplode(listed).alias("position", "record"))
    return failed, records.withColumn("record", F.coalesce("record", F.lit("null")))
