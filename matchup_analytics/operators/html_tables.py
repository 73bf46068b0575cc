"""HTML tables of fetched pages, extracted in Arrow batches.

Spark has no HTML reader (its ``xpath`` needs well-formed XML), so this is the
one Python stage of the ingest: ``mapInArrow`` runs the standard library's
``html.parser`` over a batch of pages and emits every table of a page as
plain arrays of strings.  Everything after it (fitting headers, pivoting
labels, parsing numbers) is Spark SQL.

Two reading modes:

* ``stats`` (box scores): a cell is its ``data-value`` attribute, else its
  trimmed text; rows of class ``thead`` or ``hidden`` and all-empty rows are
  skipped; a table without rows is left out, and a later table with the same
  id replaces an earlier one.
* ``text`` (schedule pages): a cell is its trimmed text; only ``thead`` rows
  are skipped; each cell also reports the text of its first direct ``<a>``
  child, which is where team names live.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

TABLE_TYPE = StructType([
    StructField("pos", IntegerType()),
    StructField("table_id", StringType()),
    StructField("headers", ArrayType(StringType())),
    StructField("rows", ArrayType(ArrayType(StringType()))),
    StructField("links", ArrayType(ArrayType(StringType()))),
])

PARSED_SCHEMA = StructType([
    StructField("page_url", StringType()),
    StructField("fetch_id", StringType()),
    StructField("n_tables", IntegerType()),
    StructField("error", StringType()),
    StructField("tables", ArrayType(TABLE_TYPE)),
])

_SECTIONS = {"thead", "tbody", "tfoot"}

# Pages whose tables a task holds as Python objects, which take many times the size of the page.
PAGES_AT_ONCE = 16

# A run of text and of plain, well-formed tags that neither open nor close a
# table.  Where such a run has no bearing on a wanted table, it is passed over
# in one match; any other markup goes through the parser.
_PLAIN_TAGS = "t[dhr]|a|b|br|caption|col|colgroup|div|em|h[1-6]|i|img|li|ol|p|small|span|strong|sup|tbody|tfoot|thead|ul"
_PLAIN_RUN = re.compile(
    rf"""[^<]*+(?:<(?:/(?:{_PLAIN_TAGS})|(?:{_PLAIN_TAGS})(?:[ \t\r\n]++[a-z][a-z0-9_-]*+="[^"]*+")*+[ \t\r\n]*+)>[^<]*+)*+"""
)

# Tables of plain markup, where every section, row and cell is closed by its own
# tag, are read by these expressions.  Any other table goes through the parser.
_ATTRS = r'(?:[ \t\r\n]++[a-z][a-z0-9_-]*+="[^"]*+")*+[ \t\r\n]*+'
_TABLE_START = re.compile(rf"(?:[^<]++|</?(?:caption|colgroup|col){_ATTRS}>)*+")
_SECTION_START = re.compile(rf"<(thead|tbody|tfoot){_ATTRS}>[^<]*+")
_ATTR = re.compile(r'([a-z][a-z0-9_-]*+)="([^"]*+)"')
_TAG = re.compile(rf"</?[a-z]++{_ATTRS}>")
_LINK = re.compile(rf"<a{_ATTRS}>([^<]*+)</a>")
_BARE_CELL = re.compile(r">([^<>]*+)</t[dh]>")
_BARE_VALUE = re.compile(r'[ \t\r\n]data-value="([^"<>]++)"[^<>]*+>[^<>]*+</t[dh]>|>([^<>]*+)</t[dh]>')


def _row_patterns(content: str) -> tuple[re.Pattern, re.Pattern]:
    """A row (its attributes and cells) and a cell (tag, attributes and content)."""
    cell = rf"<t(?:d{_ATTRS}>{content}</td>|h{_ATTRS}>{content}</th>)[^<]*+"
    return (re.compile(rf"<tr({_ATTRS})>[^<]*+((?:{cell})*+)</tr>[^<]*+"),
            re.compile(rf"<(t[dh])({_ATTRS})>({content})</t[dh]>"))


# In ``text`` mode a cell's own links count, so its elements must not be nested.
_FLAT = "|".join(rf"{tag}{_ATTRS}>[^<]*+</{tag}>" for tag in ("a", "b", "em", "i", "small", "span", "strong", "sup"))
_PLAIN_ROWS = {
    "stats": _row_patterns(rf"[^<]*+(?:</?(?:a|b|br|em|i|small|span|strong|sup){_ATTRS}>[^<]*+)*+"),
    "text": _row_patterns(rf"[^<]*+(?:<(?:{_FLAT})[^<]*+)*+"),
}


def _bare_cells(row: str) -> list[str] | None:
    """The values of a row's cells if these hold nothing but text, else None."""
    if "&" in row:
        return None
    given = row.count("data-value")
    if given:
        found = _BARE_VALUE.findall(row)
        cells = [value or text.strip() for value, text in found]
        if given != sum(1 for value, _ in found if value):
            return None
    else:
        cells = [text.strip() for text in _BARE_CELL.findall(row)]
    # Two tags a cell: so no cell has elements inside, and no attribute has angle brackets.
    return cells if row.count("<") == row.count(">") == 2 * len(cells) else None


def _plain_text(content: str) -> str:
    if "&" not in content:
        return (_TAG.sub("", content) if "<" in content else content).strip()
    return "".join(map(unescape, _TAG.split(content))).strip()


class _Cell:
    __slots__ = ("tag", "attrs", "parts", "link_parts", "link_depth", "depth", "link_done")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.parts = []
        self.link_parts = None
        self.link_depth = None
        self.depth = 0
        self.link_done = False


class _Table:
    __slots__ = ("pos", "table_id", "headers", "rows", "links", "section", "row", "row_class",
                 "row_links", "row_section", "cell")

    def __init__(self, pos, table_id):
        self.pos = pos
        self.table_id = table_id
        self.headers = []
        self.rows = []
        self.links = []
        self.section = None
        self.row = None
        self.row_class = ""
        self.row_links = []
        self.row_section = None
        self.cell = None

    def name(self) -> str:
        return self.table_id if self.table_id is not None else f"Table_{self.pos}"


class TableCollector(HTMLParser):
    """Collects the tables of one page while the standard parser walks it.

    Where the markup is plain, a table is read by regular expressions, and what
    lies outside of tables is passed over.  With ``wanted`` ids that goes for
    other tables too, so only wanted tables come out complete.
    """

    def __init__(self, mode: str = "stats", wanted=None):
        super().__init__(convert_charrefs=True)
        self.mode = mode
        self.wanted = wanted
        self.stack: list[_Table] = []
        self.done: list[_Table] = []
        self.count = 0

    # -- cells and rows -------------------------------------------------
    def _close_cell(self, t: _Table):
        cell = t.cell
        if cell is None:
            return
        t.cell = None
        text = "".join(cell.parts).strip()
        if t.section == "thead":
            stat = cell.attrs.get("data-stat")
            if cell.tag == "th" or stat is not None:
                name = stat or text or f"Column_{len(t.headers)}"
                t.headers.append(name)
            return
        if t.row is None:
            return
        if self.mode == "stats" and "data-value" in cell.attrs:
            value = cell.attrs.get("data-value") or ""
        else:
            value = text
        t.row.append(value)
        link = None if cell.link_parts is None else "".join(cell.link_parts).strip()
        t.row_links.append(link)

    def _close_row(self, t: _Table):
        self._close_cell(t)
        row = t.row
        if row is None:
            return
        links = t.row_links
        t.row = None
        klass = t.row_class or ""
        if t.row_section != "tbody":
            return
        if "thead" in klass:
            return
        if self.mode == "stats":
            if "hidden" in klass or not any(row):
                return
        t.rows.append(row)
        t.links.append(links)

    # -- plain markup -----------------------------------------------------
    def _pass_over(self, end: int) -> int:
        """Where to go on after a tag that ends at ``end``."""
        if end < 0 or self.cdata_elem:
            return end
        if self.stack and (not self.wanted or self.stack[-1].name() in self.wanted):
            return end
        return _PLAIN_RUN.match(self.rawdata, end).end()

    def _read_plain(self, t: _Table, at: int) -> int | None:
        """Reads a table of plain markup whose content starts at ``at``.

        Returns where its end tag starts, or None (and leaves ``t`` as it is)
        if the parser has to read it.
        """
        page = self.rawdata
        row_pattern, cell_pattern = _PLAIN_ROWS[self.mode]
        stats = self.mode == "stats"
        headers, rows, links = [], [], []
        at = _TABLE_START.match(page, at).end()
        while section := _SECTION_START.match(page, at):
            name, at = section[1], section.end()
            while row := row_pattern.match(page, at):
                at = row.end()
                if name == "tfoot":
                    continue
                if name == "tbody" and stats and not row[1] and (values := _bare_cells(row[2])) is not None:
                    if any(values):
                        rows.append(values)
                    continue
                cells = cell_pattern.findall(page, *row.span(2))
                if name == "thead":
                    for tag, attrs, content in cells:
                        if "&" in attrs:
                            return None
                        stat = dict(_ATTR.findall(attrs)).get("data-stat")
                        if tag == "th" or stat is not None:
                            headers.append(stat or _plain_text(content) or f"Column_{len(headers)}")
                    continue
                if "&" in row[1]:
                    return None
                klass = dict(_ATTR.findall(row[1])).get("class", "") if row[1] else ""
                if "thead" in klass or (stats and "hidden" in klass):
                    continue
                values = []
                for _, attrs, content in cells:
                    if stats and "data-value" in attrs:
                        if "&" in attrs:
                            return None
                        value = dict(_ATTR.findall(attrs)).get("data-value")
                        if value is not None:
                            values.append(value)
                            continue
                    values.append(_plain_text(content) if "<" in content or "&" in content else content.strip())
                if stats and not any(values):
                    continue
                rows.append(values)
                if not stats:
                    found = [_LINK.search(content) for _, _, content in cells]
                    links.append([unescape(link[1]).strip() if link else None for link in found])
            if not page.startswith(f"</{name}>", at):
                return None
            at = _TABLE_START.match(page, at + len(name) + 3).end()
        if not page.startswith("</table>", at):
            return None
        t.headers, t.rows, t.links = headers, rows, links
        return at

    def parse_starttag(self, i):
        count = self.count
        end = super().parse_starttag(i)
        if end > 0 and self.count > count and self.stack and self.stack[-1].pos == count:
            t = self.stack[-1]
            if not self.wanted or t.name() in self.wanted:
                return self._read_plain(t, end) or end
        return self._pass_over(end)

    def parse_endtag(self, i):
        return self._pass_over(super().parse_endtag(i))

    def updatepos(self, i, j):
        return j  # line numbers are not needed

    # -- parser callbacks -----------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag == "table":
            t = _Table(self.count, dict(attrs).get("id"))
            self.count += 1
            self.stack.append(t)
            return
        if not self.stack:
            return
        t = self.stack[-1]
        if tag in _SECTIONS:
            self._close_row(t)
            t.section = tag
        elif tag == "tr":
            self._close_row(t)
            t.row = []
            t.row_links = []
            t.row_section = t.section
            t.row_class = dict(attrs).get("class") or ""
        elif tag in ("td", "th"):
            self._close_cell(t)
            t.cell = _Cell(tag, dict(attrs))
        elif t.cell is not None:
            cell = t.cell
            cell.depth += 1
            if tag == "a" and cell.depth == 1 and not cell.link_done and cell.link_parts is None:
                cell.link_parts = []
                cell.link_depth = 1

    def handle_startendtag(self, tag, attrs):
        if tag in ("table", "tr", "td", "th") or tag in _SECTIONS:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if not self.stack:
            return
        t = self.stack[-1]
        if tag == "table":
            self._close_row(t)
            self.stack.pop()
            self.done.append(t)
        elif tag in _SECTIONS:
            self._close_row(t)
            t.section = None
        elif tag == "tr":
            self._close_row(t)
        elif tag in ("td", "th"):
            self._close_cell(t)
        elif t.cell is not None:
            cell = t.cell
            if tag == "a" and cell.link_parts is not None and not cell.link_done and cell.depth == cell.link_depth:
                cell.link_done = True
            cell.depth = max(0, cell.depth - 1)

    def handle_data(self, data):
        if not self.stack:
            return
        cell = self.stack[-1].cell
        if cell is None:
            return
        cell.parts.append(data)
        if cell.link_parts is not None and not cell.link_done:
            cell.link_parts.append(data)

    def finish(self):
        self.close()
        while self.stack:
            t = self.stack.pop()
            self._close_row(t)
            self.done.append(t)
        self.done.sort(key=lambda t: t.pos)
        return self.done


def extract_tables(html: str, mode: str = "stats", wanted=None):
    """Tables of one page: (number of table elements, list of table dicts).

    With ``wanted`` ids, only these tables are listed.
    """
    collector = TableCollector(mode, wanted)
    collector.feed(html)
    tables = collector.finish()
    out = {}
    for t in tables:
        table_id = t.name()
        if (wanted and table_id not in wanted) or (mode == "stats" and not t.rows):
            continue
        entry = {
            "pos": t.pos,
            "table_id": table_id,
            "headers": t.headers,
            "rows": t.rows,
            "links": t.links if mode == "text" else None,
        }
        if mode == "stats":
            # A later table with the same id replaces an earlier one.
            out.pop(table_id, None)
            out[table_id] = entry
        else:
            out.setdefault(table_id, entry)
    return collector.count, list(out.values())


def _survives(table) -> bool:
    """A table keeps its rows when none is longer than the first."""
    rows = table["rows"]
    return bool(rows) and all(len(r) <= len(rows[0]) for r in rows)


def _parse_one(body, mode, wanted=None, whole_if_none=True):
    """Tables of one page.  With ``wanted`` ids, other tables are left out unless
    no wanted table survives (and ``whole_if_none``), so a page whose only valid
    tables are other ones is still seen to have one."""
    n, found = extract_tables(body or "", mode, wanted)
    if wanted and whole_if_none and not any(_survives(t) for t in found):
        return extract_tables(body or "", mode)
    return n, found


def _parse_batches(batches, mode, carry=(), wanted=None, whole_if_none=True):
    arrow_schema = pa.schema([
        ("page_url", pa.string()),
        ("fetch_id", pa.string()),
        ("n_tables", pa.int32()),
        ("error", pa.string()),
        ("tables", pa.list_(pa.struct([
            ("pos", pa.int32()),
            ("table_id", pa.string()),
            ("headers", pa.list_(pa.string())),
            ("rows", pa.list_(pa.list_(pa.string()))),
            ("links", pa.list_(pa.list_(pa.string()))),
        ]))),
    ])
    for batch in (b.slice(i, PAGES_AT_ONCE) for b in batches for i in range(0, b.num_rows, PAGES_AT_ONCE)):
        urls = batch.column("page_url").to_pylist()
        ids = batch.column("fetch_id").to_pylist()
        bodies = batch.column("html").to_pylist()
        n_tables, errors, tables = [], [], []
        for body in bodies:
            try:
                n, found = _parse_one(body, mode, wanted, whole_if_none)
                n_tables.append(n)
                errors.append(None)
                tables.append(found)
            except Exception as exc:  # a page that cannot be read is quarantined
                n_tables.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
                tables.append([])
        arrays = [
            pa.array(urls, pa.string()),
            pa.array([None if i is None else str(i) for i in ids], pa.string()),
            pa.array(n_tables, pa.int32()),
            pa.array(errors, pa.string()),
            pa.array(tables, arrow_schema.field("tables").type),
        ]
        names = list(arrow_schema.names)
        for name in carry:
            arrays.append(batch.column(name))
            names.append(name)
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def parse_pages(pages: DataFrame, mode: str = "stats", carry=(), only_tables=None,
                whole_if_none: bool = True) -> DataFrame:
    """Tables of every page in ``pages(page_url, fetch_id, html)``.

    One row per page: page_url, fetch_id (as text), n_tables (table elements
    seen), error (why the page could not be read, else null), tables, and the
    ``carry`` columns of the input unchanged.

    With ``only_tables`` the other tables are left out, except on a page where
    none of these survives (unless ``whole_if_none`` is False): so a page has a
    surviving table exactly when its full parse has one.
    """
    carry = list(carry)
    cols = ["page_url", pages["fetch_id"].cast("string").alias("fetch_id"), "html"]
    wanted = frozenset(only_tables or ())
    src = pages.select(*cols, *carry)
    schema = StructType(PARSED_SCHEMA.fields + [pages.schema[c] for c in carry])
    return src.mapInArrow(lambda it: _parse_batches(it, mode, carry, wanted, whole_if_none), schema)
