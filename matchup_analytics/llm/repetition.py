"""Quality rules: how much of a text lies inside repeated lines and n-grams.

Rolling hashes of several n-gram lengths, taken over the words of a slice of
texts at once, show which windows occur more than once in their text.  The
characters inside such windows, as a share of all characters in words, tell
repetitive pages from prose.  Each text is judged by itself: no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matchup_analytics.llm.text_arrays import Texts, mix, range_sums, repeated, slices, texts_of
from matchup_analytics.sources.tables import read_table

#: n-gram length -> largest share of a text's characters inside repeated n-grams.
NGRAM_LIMITS = {5: 0.30, 8: 0.25, 13: 0.25}
#: Largest share of characters inside lines that repeat an earlier line.
LINE_LIMIT = 0.30
#: Most markup symbols per word.
SYMBOL_LIMIT = 0.10
MIN_WORDS = 10

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

REPORT = pa.schema(
    [("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64())]
    + [("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64())]
    + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("dup_line_share", pa.float64())]
    + [(f"dup_{n}gram_share", pa.float64()) for n in NGRAM_LIMITS]
)


def _in_repeats(texts: Texts, n: int) -> np.ndarray:
    """Marks the words inside n-word windows found twice or more in their text."""
    keys, first = texts.shingles(n)
    first = first[repeated(mix(keys + texts.word_text[first].astype(np.uint64)))[0]]
    depth = np.zeros(len(texts.word_text) + 1, dtype=np.int64)
    np.add.at(depth, first, 1)
    np.add.at(depth, first + n, -1)
    return np.cumsum(depth[:-1]) > 0


def _repeated_lines(texts: Texts, char_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines with a word that equal an earlier line, and their characters in words."""
    n_texts = len(texts.offsets) - 1
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([texts.offsets[1:], breaks]))
    chars = char_sums[ends] - char_sums[starts]
    starts, ends, chars = starts[chars > 0], ends[chars > 0], chars[chars > 0]
    text = np.searchsorted(texts.offsets, starts, side="right") - 1
    again = repeated(mix(texts.hashes(starts, ends) + text.astype(np.uint64)))[1]
    count = np.bincount(text[again], minlength=n_texts)
    return count, np.bincount(text[again], weights=chars[again], minlength=n_texts)


def measure(column: pa.Array) -> pa.RecordBatch:
    """The REPORT columns for a column of texts."""
    texts = texts_of(column)
    in_word = ~texts.space & ((texts.data & 0xC0) != 0x80)  # first bytes of code points
    char_sums = np.concatenate([[0], np.cumsum(in_word)])
    starts, ends = texts.word_bounds
    word_chars = char_sums[ends] - char_sums[starts]
    n_words, chars = np.diff(texts.word_offsets), range_sums(in_word, texts.offsets)
    symbols = range_sums(_SYMBOL[texts.data], texts.offsets)
    dup_lines, dup_line_chars = _repeated_lines(texts, char_sums)
    marks = {n: _in_repeats(texts, n) for n in {5, *NGRAM_LIMITS}}
    repeat_words = range_sums(marks[5], texts.word_offsets)
    failed = (n_words < MIN_WORDS) | (100 * repeat_words > 20 * n_words)
    all_chars = np.maximum(chars, 1)
    line_share = dup_line_chars / all_chars
    shares = {n: range_sums(word_chars * marks[n], texts.word_offsets) / all_chars for n in NGRAM_LIMITS}
    kept = ~failed & (line_share <= LINE_LIMIT) & (symbols <= SYMBOL_LIMIT * n_words)
    for n, limit in NGRAM_LIMITS.items():
        kept &= shares[n] <= limit
    columns = [n_words, chars, symbols, dup_lines, repeat_words, failed, kept, line_share]
    arrays = [pa.array(c, t) for c, t in zip([*columns, *shares.values()], REPORT.types, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=REPORT)


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row per document with its repetition measures and verdict.

    ``docs`` has doc_id and text; other columns are ignored, repeated rows give
    repeated results.  A null or blank text has no words: its counts and shares
    are 0, and it fails the base rule (fewer than MIN_WORDS words).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                report = measure(part.column("text"))
                names = ["doc_id", *report.schema.names]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *report.columns], names)

    types = {pa.int64(): "long", pa.bool_(): "boolean", pa.float64(): "double"}
    fields = ", ".join(f"{f.name} {types[f.type]}" for f in REPORT)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {fields}")


def keep_clean(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes the quality rules, all columns unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(measure(part.column("text")).column("kept"))

    return docs.mapInArrow(run, docs.schema)


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and quality verdict of every document."""
    return repetition_report(read_table(spark, data_dir, "documents"))
