"""Column expressions for text that run inside the JVM."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a lookup table for each key, and in all at most (1.4 MB).
KEY_BITS = 32
MAX_TABLE_BITS = 10_000_000
#: Seven bits share a byte, whose value stays in the ASCII range, which ``ascii`` reads.
_BYTE_BITS = 7
_WORD_BITS = 8 * _BYTE_BITS


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character keeps its form and place."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; null has none."""
    spaced = F.regexp_replace(lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    words = F.array_remove(F.split(spaced, " "), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def _places(key: Column, size: Column) -> list[Column]:
    """Four places below ``size`` for a 64-bit hash, from its two halves."""
    low, high = key.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(key, 32)
    return [F.pmod(low + high * k, size).cast("int") for k in range(4)]


def lookup_table(keys: DataFrame) -> Column:
    """A table of the 64-bit hashes in the only column of ``keys``.

    ``may_hold`` tests membership with it: never false for a member, true for
    one in 5,000 other keys.  The table grows with the keys up to
    MAX_TABLE_BITS, from where on more others pass (one in eighty at a million
    keys), so an exact join has to follow.
    """
    words = min(KEY_BITS * keys.count(), MAX_TABLE_BITS) // _WORD_BITS + 1
    places = F.explode(F.array(*_places(F.col(keys.columns[0]), F.lit(words * _WORD_BITS))))
    found = keys.select(places.alias("place")).groupBy(F.expr(f"place div {_WORD_BITS}").alias("word"))
    table = bytearray(words * 8)
    for word, bits in found.agg(F.expr(f"bit_or(shiftleft(1L, place % {_WORD_BITS}))").alias("bits")).collect():
        for k in range(8):
            table[8 * word + k] = bits >> _BYTE_BITS * k & 127
    return F.lit(table)


def may_hold(table: Column, key: Column) -> Column:
    """Whether a hash may be among the keys of a lookup table."""

    def is_set(place: Column) -> Column:
        at = F.floor(place / _BYTE_BITS).cast("int")
        byte = F.ascii(F.substring(table, at + 1, F.lit(1)).cast("string"))
        return F.getbit(byte, place % _BYTE_BITS) == 1

    size = F.octet_length(table) * _BYTE_BITS
    # The array of one key keeps its hash from being computed for every place.
    return F.exists(F.array(key), lambda k: reduce(and_, map(is_set, _places(k, size))))


def running_sums(numbers: Column) -> Column:
    """The sum of each entry and all entries before it.

    Each round adds the sums that end 1, 2, 4, ... entries earlier, so the work
    hardly grows faster than the array.
    """
    rounds = F.ceil(F.log2(F.size(numbers).cast("double"))).cast("int")
    steps = F.when(F.size(numbers) > 1, F.sequence(F.lit(0), rounds - 1)).otherwise(F.array().cast("array<int>"))

    def add(sums: Column, k: Column) -> Column:
        step = F.pow(F.lit(2.0), k).cast("int")
        return F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - step), F.lit(0)))

    return F.aggregate(steps, numbers, add)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of the frame has it."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
