"""Streaming score timelines: every change of a game's score while its page is polled.

Each micro-batch reads the scores off its fetches and writes them to a folder
named by the batch id, so a replayed batch rewrites its own scores.  The timeline
follows from all scores in order of their fetches, wherever they arrived: a late
fetch takes its place and can add, move or remove changes.

A page polled for a whole season must not end up in one task.  So changes are
first found within each hour of a page, where most fetches repeat the score
before; only the rest meet in the page's own order.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .ingest import fetch_stream
from .live_scores import snapshots

ORDER = ["fetched_at", "fetch_id"]


def _changes(scores: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows that show another score than the row before with the same keys."""
    before = F.lag(F.struct("home_score", "away_score")).over(Window.partitionBy(*keys).orderBy(*ORDER))
    marked = scores.withColumn("_before", before)
    return marked.where(~F.struct("home_score", "away_score").eqNullSafe(F.col("_before"))).drop("_before")


def score_timeline(scores: DataFrame) -> DataFrame:
    """page_url, seq, changed_at, home_score, away_score and is_final of every change of a score.

    ``scores`` has page_url, fetch_id, fetched_at, home_score and away_score; rows
    without both scores are skipped.
    """
    known = scores.dropna(subset=["home_score", "away_score"])
    hourly = _changes(known.withColumn("_hour", F.date_trunc("hour", "fetched_at")), "page_url", "_hour")
    own = Window.partitionBy("page_url").orderBy(*ORDER)
    changes = _changes(hourly, "page_url").withColumns({
        "seq": F.row_number().over(own),
        "is_final": F.lead("fetch_id").over(own).isNull(),
    })
    return changes.select("page_url", "seq", F.col("fetched_at").alias("changed_at"), "home_score", "away_score", "is_final")


def run_score_timeline(spark: SparkSession, data_dir: str, root: str, files_per_batch: int | None = 1,
                       source_dir: str | None = None, pattern: str = "game_pages*.parquet") -> str:
    """Drains the fetch stream into the log of scores under ``root``."""
    schema = read_table(spark, data_dir, "game_pages").schema
    stream = fetch_stream(spark, source_dir or data_dir, pattern, schema, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        snapshots(batch).write.mode("overwrite").parquet(os.path.join(root, "scores", f"batch_id={batch_id}"))

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return root


def current_timeline(spark: SparkSession, root: str) -> DataFrame:
    return score_timeline(spark.read.parquet(os.path.join(root, "scores")))
