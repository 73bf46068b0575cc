"""Source divergence audit: how the vocabulary of each source departs from its language's.

Partitions fold whole documents into stripes: a hash table from each term to the
number of its documents and its count in each source.  A full table is handed to
Spark and begun anew, so its size doesn't grow with the partition.  Spark adds up
equal entries, and the merged stripes give the divergences directly: all sources
of a language stand side by side in a term's stripe.

Shares are whole numbers out of SCALE, smoothed by one occurrence per term, and a
divergence is the chi-square distance of two shares, rounded down.  All of it is
integer arithmetic, so results don't depend on the order of work.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchup_analytics.llm.text_arrays import slices
from matchup_analytics.session import stage_table
from matchup_analytics.sources.tables import read_table

#: Terms in a task's stripes before they are handed on.
STRIPES = 200_000
#: Up to so many pairs of language and source, their totals are sent to every executor.
BROADCAST_SOURCES = 100_000
SCALE_STEPS = 3
#: Shares are parts of a billion.
SCALE = 1000**SCALE_STEPS
#: Terms are runs of ASCII letters and non-ASCII characters; a space stands for every other byte.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


class Stripes:
    """Terms of each language with their counts by source; the count of source None is that of documents."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.terms = defaultdict(partial(defaultdict, partial(defaultdict, int)))

    def __len__(self) -> int:
        return sum(map(len, self.terms.values()))

    def add(self, text: bytes, lang: str, source: str) -> None:
        own = self.terms[lang]
        for key in (None, source):
            own[None][key] += 0  # the source exists, even without terms
        for term, n in Counter(text.translate(_TERM_BYTES).split()).items():
            stripe = own[term]
            stripe[None] += 1  # first, as batches() expects
            stripe[source] += n

    def batches(self) -> Iterator[pa.RecordBatch]:
        """A row for each source of each term; the first of a term has its number of documents, the others 0."""
        for lang, own in self.terms.items():
            sizes = np.array([len(stripe) for stripe in own.values()])
            counts = np.array([n for stripe in own.values() for n in stripe.values()], dtype=np.int64)
            first = np.cumsum(sizes) - sizes
            documents = np.zeros(len(counts), dtype=np.int64)
            documents[first + 1] = counts[first]
            terms = pa.array(list(own), pa.binary()).cast(pa.string())
            columns = [
                pa.repeat(lang, len(counts) - len(own)),
                terms.take(pa.array(np.repeat(np.arange(len(own)), sizes - 1))),
                pa.array([s for stripe in own.values() for s in stripe if s is not None], pa.string()),
                pa.array(np.delete(documents, first)),
                pa.array(np.delete(counts, first)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "source", "documents", "n"])


def term_stripes(docs: DataFrame) -> DataFrame:
    """lang, term, documents and counts, an array of (source, n), for every term.

    The row with a null term lists all sources of the language, with n = 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = Stripes()
        for part in (p for batch in batches for p in slices(batch)):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            for text, lang, source in zip(texts, part.column("lang").to_pylist(), part.column("source").to_pylist()):
                stripes.add(text, lang, source)
                if len(stripes) >= STRIPES:
                    yield from stripes.batches()
                    stripes.clear()
        yield from stripes.batches()

    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    parts = filled.mapInArrow(run, "lang string, term string, source string, documents long, n long")
    # Entries are added up before they meet in their term's stripe, so a common word costs a row per source.
    entries = parts.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
    return entries.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("counts")
    )


def _shares(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """1 + floor(SCALE * counts / totals) for counts up to totals, in steps that stay within 64 bits."""
    shares, rest = np.zeros_like(counts), counts
    for _ in range(SCALE_STEPS):
        part, rest = np.divmod(rest * 1000, totals)
        shares = shares * 1000 + part
    return shares + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _divergences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances of each term's shares, and for each pair of sources the sum over the terms at hand."""
    names = ["lang", "source", "part", "item", "value"]
    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique():
            rows = batch.filter(pc.equal(langs, lang))
            groups = rows.column("groups")[0].values
            sources, totals = groups.field("source"), groups.field("total").to_numpy()
            vocabulary = rows.column("vocabulary")[0].as_py()
            counts = rows.column("counts")
            flat = counts.flatten()
            found = np.zeros((len(rows), len(sources)), dtype=np.int64)
            place = np.repeat(np.arange(len(rows)), pc.list_value_length(counts).to_numpy())
            found[place, pc.index_in(flat.field("source"), value_set=sources).to_numpy()] = flat.field("n").to_numpy()
            real = rows.column("term").is_valid().to_numpy(zero_copy_only=False)
            terms, found = rows.column("term").filter(pa.array(real)), found[real]
            # Without any kept term there is nothing to divide, and all sums are 0.
            own = _shares(found + 1, np.maximum(totals + vocabulary, 1))
            common = _shares(found.sum(axis=1) + 1, max(int(totals.sum()) + vocabulary, 1))[:, None]

            place, source = np.nonzero((found > 0) & (own > common))
            values = _distance(own, common)[place, source]
            columns = [pa.repeat(lang, len(place)), sources.take(pa.array(source)), pa.repeat("term", len(place)), terms.take(pa.array(place)), pa.array(values)]
            yield pa.RecordBatch.from_arrays(columns, names)

            for k, name in enumerate(sources):
                values = _distance(own[:, [k]], own).sum(axis=0, dtype=np.int64)
                others = np.delete(np.arange(len(sources)), k)
                columns = [pa.repeat(lang, len(others)), pa.repeat(name, len(others)), pa.repeat("pair", len(others)), sources.take(pa.array(others)), pa.array(values[others])]
                yield pa.RecordBatch.from_arrays(columns, names)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(docs: DataFrame, min_documents: int = 3, top: int = 200) -> DataFrame:
    """How far each source's vocabulary lies from others: lang, source, part, item, value, rank.

    ``docs`` has text, lang and source; nulls are read as empty strings, and other
    columns are ignored.  A language keeps the terms found in ``min_documents`` of
    its documents; a repeated row is another document.  Part ``pair`` has each
    other source of the language as item, and the distance of their shares summed
    over all kept terms (0 if there are none).  Part ``term`` has the terms that
    the source uses more than its language does, up to rank ``top``.  Equal values
    are ranked by the bytes of the item.
    """
    kept = F.col("term").isNull() | (F.col("documents") >= min_documents)
    stripes = stage_table(term_stripes(docs).where(kept), "term-stripes")
    totals = stripes.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("total"))
    sizes = stripes.groupBy("lang").agg(F.count("term").alias("vocabulary"))
    groups = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups"))
    groups = stage_table(groups.join(sizes, "lang"), "source-totals")
    few = (groups.agg(F.sum(F.size("groups"))).first()[0] or 0) <= BROADCAST_SOURCES
    joined = stripes.join(F.broadcast(groups) if few else groups, "lang")
    joined = joined.select("lang", "term", "counts", "groups", "vocabulary")
    schema = "lang string, source string, part string, item string, value long"
    found = stage_table(joined.mapInArrow(_divergences, schema), "divergences")
    terms = _ranked(found.where("part = 'term'")).where(F.col("rank") <= top)
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    return _ranked(pairs).unionByName(terms)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergences between the sources of all documents, within each language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
