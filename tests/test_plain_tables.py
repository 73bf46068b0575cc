"""Tables of plain markup are read like those that need the whole parser, and pages a few at a time."""

from __future__ import annotations

import pyarrow as pa
import pytest

from matchup_analytics.operators import html_tables
from matchup_analytics.operators.html_tables import TableCollector, extract_tables

# Made-up cells: entities, links, empty values and rows that are skipped.
ROWS = """<tr><th data-stat="name"> A &amp; B <span>c</span></th><td data-value="1.50">1.5</td></tr>
<tr class="thead"><th>name</th><td>skipped</td></tr><tr class="x hidden"><td>9</td><td>9</td></tr><tr><td></td><td> </td></tr>
<tr><td><a href="/p?a=1&b=2">Lee &lt;3</a>, <a href="/q">Kim</a></td><td data-value="">7</td></tr>"""
TABLE = f"""<table id="t"><caption>T</caption><thead><tr><th data-stat="n">N</th><th></th><td>no</td></tr></thead>
<tbody>{ROWS}</tbody><tfoot><tr><td>sum</td></tr></tfoot></table>"""


@pytest.mark.parametrize("mode", ["stats", "text"])
def test_plain_tables_are_read_like_others(monkeypatch, mode):
    page = f"<html><body><p>x</p>{TABLE}<table><tr><td>no section</td></tr></table></body></html>"
    found = extract_tables(page, mode)
    assert found[1][0]["headers"] == ["n", "Column_1"]
    monkeypatch.setattr(TableCollector, "_read_plain", lambda *_: None)
    assert found == extract_tables(page, mode)


def test_plain_tables_need_no_parser_callbacks(monkeypatch):
    def fail(*_):
        raise AssertionError("a cell went through the parser")

    monkeypatch.setattr(html_tables, "_Cell", fail)
    assert extract_tables(TABLE)[1][0]["rows"] == [["A & B c", "1.50"], ["Lee <3, Kim", ""]]


def test_rows_of_bare_cells_are_read_in_one_step(monkeypatch):
    # Made-up cells: values given apart, padding, and brackets inside an attribute.
    row = '<tr><th data-stat="a"> x </th><td data-value=" 1.50" data-stat="b">1.5</td><td></td></tr>'
    nested = '<tr><td title="a>b">y</td><td><b>2</b> z</td><td data-value="">3</td></tr>'
    page = f'<table id="t"><tbody>{row * 2}{nested}</tbody></table>'
    expected = [["x", " 1.50", ""]] * 2 + [["y", "2 z", ""]]
    taken, bare = [], html_tables._bare_cells
    monkeypatch.setattr(html_tables, "_bare_cells", lambda r: taken.append(bare(r)) or taken[-1])
    assert extract_tables(page)[1][0]["rows"] == expected
    assert taken == [*expected[:2], None]
    monkeypatch.setattr(TableCollector, "_read_plain", lambda *_: None)
    assert extract_tables(page)[1][0]["rows"] == expected


def test_tables_of_many_pages_leave_in_small_batches():
    n = 100
    pages = pa.RecordBatch.from_pydict({"page_url": [f"u{i}" for i in range(n)], "fetch_id": list(range(n)), "html": [TABLE] * n})
    sizes = [b.num_rows for b in html_tables._parse_batches([pages], "stats")]
    assert sum(sizes) == n and max(sizes) <= html_tables.PAGES_AT_ONCE
