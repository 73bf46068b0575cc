"""Readers for the raw input tables of a data folder (one Parquet file or folder each)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("game_pages", "season_pages", "game_log", "team_codes", "matchups")

# Tables with a whole web page in a row.  Spark reads 4,096 rows at once by default,
# which for pages is hundreds of megabytes in each task.
PAGE_TABLES = ("game_pages", "season_pages")
PAGES_PER_READ = 256
READ_ROWS = "spark.sql.parquet.columnarReaderBatchSize"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table; filters and projections are pushed into the scan.

    For tables of pages, the session is set to read fewer rows at once.
    """
    if name in PAGE_TABLES and int(spark.conf.get(READ_ROWS)) > PAGES_PER_READ:
        spark.conf.set(READ_ROWS, PAGES_PER_READ)
    return spark.read.parquet(table_path(data_dir, name))
