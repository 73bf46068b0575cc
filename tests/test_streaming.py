"""Streaming jobs end where their batch counterparts do, whatever the arrival order."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from matchup_analytics.plans.ingest import built_games
from matchup_analytics.plans.reports import incremental_game_ingest_compaction
from matchup_analytics.sources.pages import latest_page_copy
from matchup_analytics.sources.tables import read_table


def split_fetches(src: str, parts: int) -> str:
    """Writes the fetches as ``parts`` files, newest fetches first, so that
    older copies of a page arrive after newer ones."""
    table = pq.read_table(os.path.join(src, "game_pages.parquet"))
    order = sorted(range(table.num_rows), key=lambda i: table.column("fetched_at")[i].as_py(), reverse=True)
    folder = tempfile.mkdtemp(prefix="fetch-stream-")
    size = -(-len(order) // parts)
    for p in range(parts):
        chunk = table.take(order[p * size:(p + 1) * size])
        pq.write_table(chunk, os.path.join(folder, f"part-{p:03d}.parquet"))
    return folder


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def stream_source(sf_dir):
    return split_fetches(sf_dir, 4)


def test_picks_of_a_folder_of_files_are_compacted(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="fetch-folder-")
    os.rename(split_fetches(small_dir, 3), os.path.join(folder, "game_pages.parquet"))
    for name in ("season_pages", "team_codes"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    cols = ["fetch_id", "fetched_at"]
    found = rows(incremental_game_ingest_compaction(spark, folder), ["game_url", *cols])
    assert found and found == rows(latest_page_copy(read_table(spark, small_dir, "game_pages")), ["page_url", *cols])
