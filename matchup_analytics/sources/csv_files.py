"""CSV interchange: schedule and game files as plain text tables.

Game CSV files written at different times can carry different columns (for
example one column per starter slot), and Spark's CSV reader matches columns
by position.  Files are therefore grouped by their header line (only the first
line of each file is read to do so), each group is read with its own header,
and the groups are unioned by column name, missing columns as null.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.columns import parse_int, parse_number

SCHEDULE_CSV_COLUMNS = ["season", "week", "date", "time", "away_team", "home_team", "game_url"]
MISSING = "N/A"


def _all_text(columns) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def read_schedule_csv(spark: SparkSession, path: str) -> DataFrame:
    """Schedule CSV (season, week, date, time, away_team, home_team, game_url).

    A week that is not a whole number (a named knockout round) becomes null
    and the row stays, with the label kept in ``week_label``.
    """
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"')
    # Without a schema all columns are text, found by their names in the header.
    raw = reader.csv(path).select(*SCHEDULE_CSV_COLUMNS)
    return raw.select(
        parse_int("season").alias("season"),
        F.col("week").alias("week_label"),
        parse_int("week").alias("week"),
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
        "time", "away_team", "home_team", "game_url",
    )


def write_schedule_csv(schedule: DataFrame, path: str) -> None:
    """Fixtures as CSV, with the week's label as ``week``; text is quoted, so it comes back unchanged."""
    rows = schedule.withColumn("week", F.col("week_label")).select(*SCHEDULE_CSV_COLUMNS)
    rows.write.options(header=True, quote='"', escape='"', quoteAll=True, ignoreLeadingWhiteSpace=False,
                       ignoreTrailingWhiteSpace=False, emptyValue="").csv(path)


def write_csv(df: DataFrame, path: str, partition_by: str | None = "season") -> None:
    """Writes a table as CSV with a header, one folder per season."""
    writer = df.write.mode("overwrite").option("header", True).option("nullValue", "")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def csv_files(spark: SparkSession, root: str) -> list[str]:
    """Every ``.csv`` file under ``root``, found through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)
    found, it = [], fs.listFiles(base, True)
    while it.hasNext():
        p = it.next().getPath().toString()
        if p.endswith(".csv"):
            found.append(p)
    return sorted(found)


def header_line(spark: SparkSession, path: str) -> str:
    """The first line of one file (a few bytes read on the driver)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(conf).open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def read_games_csv(spark: SparkSession, root: str, typed_like: DataFrame | None = None) -> DataFrame:
    """Game rows from the CSV files under ``root`` whose columns may differ,
    unioned by name; folder partitions such as ``season=2012`` become columns.

    ``N/A`` and empty cells are null.  With ``typed_like``, columns are cast
    to that frame's types (leniently: a bad number becomes null); other
    columns stay text.  Duplicated rows are kept.
    """
    groups: dict[str, list[str]] = {}
    for path in csv_files(spark, root):
        groups.setdefault(header_line(spark, path), []).append(path)
    frames = []
    for header, files in groups.items():
        names = next(csv.reader([header]))
        frames.append(
            spark.read.option("header", True).option("nullValue", MISSING).option("basePath", root)
            .schema(_all_text(names)).csv(files)
        )
    if not frames:
        raise ValueError("no CSV files to read")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    if typed_like is not None:
        types = {f.name: f.dataType for f in typed_like.schema.fields}
        cols = []
        for c in out.columns:
            t = types.get(c)
            if t is None or isinstance(t, StringType):
                cols.append(F.nullif(F.col(c), F.lit("")).alias(c))
            elif t.typeName() in ("integer", "long", "short"):
                cols.append(parse_int(c).cast(t).alias(c))
            elif t.typeName() in ("double", "float"):
                cols.append(parse_number(c).cast(t).alias(c))
            else:
                cols.append(F.col(c).try_cast(t).alias(c))
        out = out.select(*cols)
    return out
