"""Choosing which fetch of a page the ingest uses.

A page URL can be fetched many times (partial copies during a game, retries,
exact repeats); one showcase URL alone can hold a large share of all fetches.
The choice is made on the narrow columns only: a partial-then-final
aggregation per URL (the hot URL is collapsed map-side before the shuffle),
followed by a filter on the unique ``fetch_id`` where the bodies are read.  Only
chosen bodies of small tables travel through a shuffle, spread evenly by fetch id
rather than by URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A table start tag anywhere in the body.
TABLE_TAG = r"(?i)<table[\s>/]"


def spread_pages(pages: DataFrame, scan: DataFrame) -> DataFrame:
    """Parsing pages is CPU-bound, so the bodies must reach every core.

    ``scan`` is the plain scan of the fetch table that ``pages`` come from, so
    counting its partitions runs nothing.  A large table already arrives in
    many splits and is left as it is; a small one (a single row group) is
    spread by the unique fetch id over the default parallelism, which keeps a
    URL with many copies from landing in one task.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    if scan.isStreaming or scan.rdd.getNumPartitions() >= parallelism:
        return pages
    return pages.repartition(parallelism, "fetch_id")


def chosen_only(bodies: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``bodies`` whose fetch_id is in ``chosen``, filtered where they are read.

    The ids go to every executor: they take about a ten-thousandth of the
    pages' size, while a merge would shuffle and sort the pages themselves.
    """
    return bodies.join(F.broadcast(chosen.select("fetch_id")), "fetch_id", "left_semi")


def good_fetch(df: DataFrame) -> DataFrame:
    return df.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def has_table(html_col="html"):
    return F.coalesce(F.col(html_col).rlike(TABLE_TAG), F.lit(False))


def _pick_latest(candidates: DataFrame, extra_aggs=()) -> DataFrame:
    """Per page_url the latest fetched_at, ties to the larger fetch_id."""
    return candidates.groupBy("page_url").agg(
        F.max(F.struct("fetched_at", "fetch_id")).alias("pick"), *extra_aggs
    )


def _good_copies(game_pages: DataFrame) -> DataFrame:
    """The narrow columns of the fetches that ``good_fetch`` keeps."""
    return game_pages.select(
        "page_url", "fetched_at", "fetch_id", "http_status",
        F.col("html").isNotNull().alias("has_html"),
    ).where((F.col("http_status") == 200) & F.col("has_html"))


def latest_good_pages(game_pages: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """The chosen copy of every page URL, or of those in ``wanted(page_url)``, with its body.

    One row per page_url that has a status-200 fetch with a body.
    Columns: page_url, fetch_id, fetched_at, html.
    """
    picks = _pick_latest(_good_copies(game_pages))
    if wanted is not None:
        picks = picks.join(wanted, "page_url", "left_semi")
    bodies = good_fetch(game_pages).select("fetch_id", "page_url", "fetched_at", "html")
    return spread_pages(chosen_only(bodies, picks.select("pick.fetch_id")), bodies)


def latest_page_copy(game_pages: DataFrame) -> DataFrame:
    """Per box-score URL: the chosen fetch, how often the URL was fetched, and
    whether the chosen body has any table element."""
    # The joins drop fetches without a URL.  Leaving them out here gives every use of
    # the choice one plan, so Spark makes it once.
    with_url = game_pages.where(F.col("page_url").isNotNull())
    counts = with_url.groupBy("page_url").agg(F.count(F.lit(1)).alias("fetches"))
    picks = _pick_latest(_good_copies(with_url))
    chosen = picks.select(
        "page_url",
        F.col("pick.fetch_id").alias("fetch_id"),
        F.col("pick.fetched_at").alias("fetched_at"),
    )
    # The table test reads whole bodies, so it runs on the chosen copies only:
    # the semi-join filters the bodies before the expression is evaluated.
    tables = chosen_only(good_fetch(game_pages).select("fetch_id", "html"), chosen).select(
        "fetch_id", has_table().alias("has_tables"))
    return (
        chosen.join(tables, "fetch_id", "inner")
        .join(counts, "page_url", "inner")
        .select("page_url", "fetch_id", "fetched_at", "fetches", "has_tables")
    )


def latest_season_pages(season_pages: DataFrame) -> DataFrame:
    """The latest copy of each season schedule page (ties to the larger fetch_id)."""
    picks = _pick_latest(season_pages.select("page_url", "fetched_at", "fetch_id"))
    bodies = season_pages.select("fetch_id", "page_url", "fetched_at", "html")
    return spread_pages(chosen_only(bodies, picks.select("pick.fetch_id")), bodies)
