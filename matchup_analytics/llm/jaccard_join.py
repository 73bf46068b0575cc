"""N-gram Jaccard join: groups of documents whose word shingles largely agree.

Texts become sets of hashed shingles; equal sets are joined first.  Two sets
above the similarity share a shingle among the first few of each, in any fixed
order, so only sets that meet there are compared.  Frequent shingles come last
in that order, which keeps common phrases from bringing strangers together.

Sets that meet are compared through signature trees.  A node of the tree holds
the bitmaps of its sets, OR-combined, and their range of sizes; node pairs whose
largest possible overlap is too small are dropped with all sets below them.
What remains is compared exactly.  Links lead to components, never to lists of
all pairs, so a group of n copies costs n rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup_analytics.llm.components import connected_components
from matchup_analytics.llm.text_arrays import mix, slices, texts_of
from matchup_analytics.session import stage_table
from matchup_analytics.sources.tables import read_table

#: A shingle is frequent if it makes up this share of all; so there are five million at most.
FREQUENT_SHARE = 2e-7
FREQUENT_LEAST = 20
#: Groups above this size are dealt out over several tasks.
GROUP_SIZE = 2000
#: Sets below one leaf of a signature tree, and nodes below an inner node.
FAN = 16
#: Bits of a membership filter: 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26


def _shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted; a text of fewer words is one shingle."""
    texts = texts_of(column, lower=True)
    keys, first = texts.shingles(n)
    ends = np.searchsorted(first, texts.word_offsets)
    words = texts.word_hashes
    for i in range(len(column)):
        if ends[i] < ends[i + 1]:
            yield np.unique(keys[ends[i] : ends[i + 1]])
            continue
        own = words[texts.word_offsets[i] : texts.word_offsets[i + 1]]
        whole = np.uint64(len(own))
        for word in own:
            whole = mix(np.array([whole], dtype=np.uint64) + word)[0]
        yield np.array([whole] if len(own) else [], dtype=np.uint64)


def _set_key(tokens: np.ndarray) -> int:
    """A 64-bit hash of a set of shingles."""
    return int(mix(np.array([mix(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))]))[0].astype(np.int64))


def _bitmap(tokens: np.ndarray, room: int = 1) -> bytes:
    """One bit per shingle, in a power of two of at least 64 bits and ``room`` for each shingle."""
    bits = np.zeros(room * max(64, 1 << (len(tokens) - 1).bit_length()), dtype=bool)
    bits[(tokens >> np.uint64(20)) & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The least overlap that a set of this size has with any set it links to."""
    return (percent * size + 99) // 100


def _frequent(docs: DataFrame, n: int) -> DataFrame:
    """Shingles found in FREQUENT_SHARE of all places, counted over the whole corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for part in slices(batch) for s in _shingle_sets(part.column("text"), n)]
            tokens, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
            again = counts > 1
            # Those found once in a batch are only counted: a frequent one returns in most batches.
            token = np.append(tokens[again].view(np.int64), 0)
            count = np.append(counts[again], 0)
            total = np.append(np.zeros(again.sum(), np.int64), counts.sum())
            yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(count), pa.array(total)], ["token", "n", "total"])

    counted = docs.select("text").mapInArrow(run, "token long, n long, total long")
    counted = stage_table(counted.groupBy("token").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "shingle-counts")
    total = counted.agg(F.sum("total")).first()[0] or 0
    return counted.where(F.col("n") >= max(FREQUENT_LEAST, total * FREQUENT_SHARE)).select("token")


def _sketches(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, set_key, size, bitmap and first shingles (in the common order) of each text."""
    found = _frequent(docs, n).toArrow()["token"].to_numpy()  # 8 bytes each, at most 1 / FREQUENT_SHARE
    frequent = docs.sparkSession.sparkContext.broadcast(np.sort(found.view(np.uint64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        for batch in batches:
            for part in slices(batch):
                keys, sizes, bitmaps, firsts = [], [], [], []
                for tokens in _shingle_sets(part.column("text"), n):
                    keys.append(_set_key(tokens))
                    sizes.append(len(tokens))
                    bitmaps.append(_bitmap(tokens) if len(tokens) else b"")
                    late = common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] == tokens if len(common) else np.zeros(len(tokens), bool)
                    ordered = np.concatenate([tokens[~late], tokens[late]])
                    firsts.append(ordered[: len(tokens) - _needed(len(tokens), percent) + 1].view(np.int64) if len(tokens) else [])
                columns = [part.column("doc_id"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bitmaps, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_key", "size", "bitmap", "firsts"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, set_key long, size long, bitmap binary, firsts array<long>"
    return stage_table(docs.select("doc_id", "text").mapInArrow(run, schema), "shingle-sketches")


class KeyFilter:
    """Tells which 64-bit keys may be among those of a table, to leave out others before a shuffle.

    Never wrong about a member.  The more keys the table has, the more others
    pass too, so an exact join has to follow.
    """

    def __init__(self, keys: DataFrame) -> None:
        place = F.col(keys.columns[0]).bitwiseAND(F.lit(FILTER_BITS - 1))
        bits = keys.select(F.shiftright(place, 6).alias("word"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
        words = bits.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
        table = np.zeros(FILTER_BITS // 64, dtype=np.int64)
        table[words["word"].to_numpy()] = words["bits"].to_numpy()
        self._table = keys.sparkSession.sparkContext.broadcast(table)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys & (FILTER_BITS - 1)
        return (self._table.value[place >> 6] >> (place & 63)) & 1 == 1


def _held(sets: DataFrame, keys: KeyFilter) -> DataFrame:
    """set_key and shingles of the sets that may be in ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keys.may_hold(batch.column("set_key").to_numpy())))

    return sets.select("set_key", "shingles").mapInArrow(run, "set_key long, shingles array<long>")


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, cut so that no group is divided."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key).to_numpy()
        if not len(values):
            continue
        cut = int(np.searchsorted(values, values[-1]))
        if cut or (rest and rest[-1].column(key)[-1].as_py() != values[0]):
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)]).combine_chunks()
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest).combine_chunks()


def _fold(bits: np.ndarray, width: int) -> np.ndarray:
    """Bitmaps brought down to ``width`` 64-bit words by OR-ing their parts."""
    return np.bitwise_or.reduce(bits.reshape(len(bits), -1, width), axis=1)


class Signatures:
    """A signature tree over sets, each given by its size and bitmap, sorted by size."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray) -> None:
        self.levels = [(sizes, sizes, bits)]  # least size, largest size, bitmap
        while len(self.levels[-1][0]) > 1:
            low, high, bits = self.levels[-1]
            starts = np.arange(0, len(low), FAN)
            self.levels.append((low[starts], np.maximum.reduceat(high, starts), np.bitwise_or.reduceat(bits, starts)))

    def pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of sets that may link: both trees are walked down together, pair by pair of nodes."""
        a = b = np.zeros(1, dtype=np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            low, high, bits = self.levels[level]
            keep = a <= b if level else a < b
            a, b = a[keep], b[keep]
            kept = []
            for start in range(0, len(a), 1 << 16):
                x, y = a[start : start + (1 << 16)], b[start : start + (1 << 16)]
                # The smaller set needs this share of the larger, and each bit that the
                # other side lacks stands for at least one shingle that it lacks.
                near = 100 * high[x] >= percent * low[y]
                if not level:
                    need = -(-percent * (low[x] + low[y]) // (100 + percent))
                    alone_x = np.bitwise_count(bits[x] & ~bits[y]).sum(axis=1, dtype=np.int64)
                    alone_y = np.bitwise_count(bits[y] & ~bits[x]).sum(axis=1, dtype=np.int64)
                    near &= (low[x] - alone_x >= need) & (low[y] - alone_y >= need)
                else:
                    common = np.bitwise_count(bits[x] & bits[y]).sum(axis=1, dtype=np.int64)
                    least_bits = self._least_bits(level)
                    need = _needed(np.maximum(low[x], low[y]), percent)
                    # A set in x keeps at most the common bits; the rest of its bits are missing in y.
                    near &= high[x] - np.maximum(least_bits[x] - common, 0) >= need
                kept.append(np.flatnonzero(near) + start)
            keep = np.concatenate([np.zeros(0, np.int64), *kept])
            a, b = a[keep], b[keep]
            if level:
                below = len(self.levels[level - 1][0])
                step = np.arange(FAN)
                a = np.repeat((a[:, None] * FAN + step).ravel(), FAN)
                b = np.tile((b[:, None] * FAN + step)[:, None, :], (1, FAN, 1)).ravel()
                inside = (a < below) & (b < below)
                a, b = a[inside], b[inside]
        return a, b

    def _least_bits(self, level: int) -> np.ndarray:
        """For each node, the fewest bits that any of its sets has."""
        counts = np.bitwise_count(self.levels[0][2]).sum(axis=1, dtype=np.int64)
        for _ in range(level):
            counts = np.minimum.reduceat(counts, np.arange(0, len(counts), FAN))
        return counts


def _may_link(sizes: np.ndarray, bitmaps: list[bytes], parts: np.ndarray, percent: int) -> np.ndarray:
    """Marks the sets of a group that may link with one of another part."""
    order = np.argsort(sizes, kind="stable")
    marked = np.zeros(len(sizes), dtype=bool)
    widths = np.array([len(b) // 8 for b in bitmaps])[order]
    # Widths are sizes rounded up to a power of two, and linked sizes differ by this factor at most.
    reach = 1 << (-(-100 // percent) - 1).bit_length()
    for width in np.unique(widths):
        own = order[(widths >= width) & (widths <= reach * width)]
        if len(own) > 1:
            bits = np.concatenate([_fold(np.frombuffer(bitmaps[i], np.uint64)[None, :], width) for i in own])
            a, b = Signatures(sizes[own], bits).pairs(percent)
            apart = parts[own[a]] != parts[own[b]]
            marked[own[a[apart]]] = marked[own[b[apart]]] = True
    return marked


def _near_members(members: DataFrame, percent: int) -> DataFrame:
    """The rows of ``members`` whose set may link with one of another part in its bucket.

    ``members`` has bucket, set_key, part, size and bitmap; the last two are dropped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "bucket"):
            buckets, parts, sizes = (table[c].to_numpy() for c in ("bucket", "part", "size"))
            bitmaps = table["bitmap"].to_pylist()
            starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
            marked = np.zeros(len(buckets), dtype=bool)
            for a, b in zip(starts, [*starts[1:], len(buckets)]):
                marked[a:b] = _may_link(sizes[a:b], bitmaps[a:b], parts[a:b], percent)
            yield from table.select(["bucket", "set_key", "part"]).filter(pa.array(marked)).to_batches()

    rows = members.select("bucket", "set_key", "part", "size", "bitmap")
    rows = rows.repartition("bucket").sortWithinPartitions("bucket")
    return rows.mapInArrow(run, "bucket long, set_key long, part long")


def _distinct_groups(members: DataFrame) -> DataFrame:
    """bucket and members (their number): of groups with the same members, one stays."""
    groups = members.groupBy("bucket").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("set_key")).alias("key")
    )
    groups = groups.where("members > 1").groupBy("members", "key").agg(F.min("bucket").alias("bucket"))
    return groups.select("bucket", "members")


def _merged_groups(members: DataFrame) -> DataFrame:
    """bucket, set_key and part, with groups that largely overlap made one.

    Near-copies meet in many groups with nearly the same members, and each group
    needs its members' shingles.  Groups with the same smallest member are merged
    where that takes no more comparisons than they take apart.  No pair is lost.
    """
    groups = members.groupBy("bucket").agg(F.min("set_key").alias("lead"), F.count("*").alias("n"))
    led = members.join(groups.select("bucket", "lead"), "bucket")
    merged = led.select("lead", "set_key", "part").distinct()
    apart = groups.groupBy("lead").agg(F.sum(F.col("n") * F.col("n")).alias("pairs"))
    sizes = merged.groupBy("lead").agg(F.count("*").alias("n")).join(apart, "lead")
    leads = sizes.where((F.col("n") <= GROUP_SIZE) & (F.col("n") * F.col("n") <= F.col("pairs"))).select("lead")
    merged = merged.join(leads, "lead").select(F.col("lead").alias("bucket"), "set_key", "part")
    return merged.unionByName(led.join(leads, "lead", "left_anti").select("bucket", "set_key", "part"))


def _postings(sets: DataFrame, buckets: KeyFilter) -> DataFrame:
    """bucket, set_key and part for each first shingle that may be in ``buckets``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = batch.column("firsts")
            found = firsts.flatten().to_numpy()
            keys = np.repeat(batch.column("set_key").to_numpy(), np.diff(firsts.offsets.to_numpy()))
            kept = buckets.may_hold(found)
            columns = [pa.array(c[kept]) for c in (found, keys, keys)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "set_key", "part"])

    return sets.select("set_key", "firsts").mapInArrow(run, "bucket long, set_key long, part long")


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """bucket, set_key, part and members: sets that share a first shingle and may link."""
    groups = stage_table(_distinct_groups(sets.select(F.explode("firsts").alias("bucket"), "set_key")), "shingle-groups")
    members = _postings(sets, KeyFilter(groups.select("bucket"))).join(groups, "bucket")
    # Large groups are copies of one text for the most part, and go on as they are.
    large = members.where(F.col("members") > GROUP_SIZE).select("bucket", "set_key", "part")
    small = members.where(F.col("members") <= GROUP_SIZE).join(sets.select("set_key", "size", "bitmap"), "set_key")
    near = stage_table(_near_members(small, percent).unionByName(large), "near-sets")
    return stage_table(near.join(_distinct_groups(near), "bucket"), "near-groups")


def _links_in_group(keys: np.ndarray, parts: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Exact links that join the sets of a group, leaving out those inside one known part."""
    sizes = np.array([len(s) for s in sets])
    tokens, ends = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])
    links, open_sets = [], np.arange(len(sets))
    while len(open_sets):
        part = parts[open_sets[0]]
        queue = list(open_sets[parts[open_sets] == part])
        open_sets = open_sets[parts[open_sets] != part]
        while queue and len(open_sets):
            one = queue.pop()
            fits = (100 * sizes[open_sets] >= percent * sizes[one]) & (100 * sizes[one] >= percent * sizes[open_sets])
            others = open_sets[fits]
            if not len(others):
                continue
            rows = np.concatenate([np.arange(ends[i], ends[i + 1]) for i in others])
            places = np.minimum(np.searchsorted(sets[one], tokens[rows]), sizes[one] - 1)
            shared = np.add.reduceat(sets[one][places] == tokens[rows], np.r_[0, np.cumsum(sizes[others])[:-1]], dtype=np.int64)
            linked = others[100 * shared >= percent * (sizes[others] + sizes[one] - shared)]
            links.extend((int(keys[one]), int(keys[i])) for i in linked)
            joined = np.isin(parts[open_sets], parts[linked])
            queue.extend(open_sets[joined])
            open_sets = open_sets[~joined]
    return links


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of each ``bucket``; members has bucket, set_key, part and shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "bucket"):
            buckets, keys, parts = (table[c].to_numpy() for c in ("bucket", "set_key", "part"))
            shingles = table["shingles"].combine_chunks()
            flat, ends = shingles.values.to_numpy().view(np.uint64), shingles.offsets.to_numpy()
            starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
            links = []
            for a, b in zip(starts, [*starts[1:], len(buckets)]):
                own = [flat[ends[i] : ends[i + 1]] for i in range(a, b)]
                links += _links_in_group(keys[a:b], parts[a:b], own, percent)
            columns = [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    rows = members.select("bucket", "set_key", "part", "shingles")
    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a long, b long")


def _near_sets(docs: DataFrame, sketches: DataFrame, first: DataFrame, n: int) -> DataFrame:
    """The sets in ``first``, each computed from one text, with shingles and bitmaps with more room.

    Texts aren't shuffled: those that no set needs are left out where they are read.
    """
    wanted = sketches.join(first.select("set_key"), "set_key", "left_semi").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    chosen = KeyFilter(wanted.select(F.xxhash64("doc_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.filter(pa.array(chosen.may_hold(batch.column("doc_key").to_numpy())))):
                sets = list(_shingle_sets(part.column("text"), n))
                columns = [
                    pa.array([_set_key(s) for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_bitmap(s, room=8) if len(s) else b"" for s in sets], pa.binary()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["set_key", "size", "bitmap", "shingles"])

    texts = docs.select(F.xxhash64("doc_id").alias("doc_key"), "text")
    shingles = texts.mapInArrow(run, "set_key long, size long, bitmap binary, shingles array<long>")
    # Several texts may give one set; one row of each stays.
    return stage_table(shingles.dropDuplicates(["set_key"]).join(first, "set_key"), "near-shingles")


def link_documents(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: doc_id, n_shingles, set_key and component_id.

    ``docs`` has doc_id and text; other columns are ignored.  Documents link if
    their sets of distinct n-word shingles (words between white space, A-Z in
    lower case) have a Jaccard similarity of ``percent`` or more.  The component
    is the smallest doc_id reachable by links.  A text of fewer words is one
    shingle; a null or blank text has none and is linked with nothing.  Repeated
    rows give repeated results.  Sets are told apart by 64-bit hashes.
    """
    sketches = _sketches(docs, n, percent)
    filled = sketches.where("size > 0")
    sets = stage_table(filled.select("set_key", "size", "bitmap", "firsts").dropDuplicates(["set_key"]), "shingle-sets")
    near = _meetings(sets, percent)

    # First every set meets the others of its largest group only.  Large groups are
    # dealt out, with one common member that can tie the shares together.
    main = near.groupBy("set_key").agg(F.max(F.struct("members", "bucket")).alias("g")).select("set_key", "g.*")
    common = main.groupBy("bucket").agg(F.min("set_key").alias("common"))
    shares = F.ceil(F.col("members") / GROUP_SIZE).cast("int")
    own = F.array(F.pmod(F.xxhash64("set_key"), shares.cast("long")).cast("int"))
    share = F.when(F.col("set_key") == F.col("common"), F.sequence(F.lit(0), shares - 1)).otherwise(own)
    first = main.join(common, "bucket").select("set_key", F.transform(share, lambda k: F.xxhash64("bucket", k)).alias("buckets"))
    shingles = _near_sets(docs, sketches, stage_table(first, "first-groups"), n)
    first = shingles.select(F.explode("buckets").alias("bucket"), "set_key", F.col("set_key").alias("part"), "shingles")
    links = stage_table(_links(first, percent), "links")
    known = stage_table(connected_components(links), "parts")

    # Then all groups whose members aren't yet in one part, share against share.  The
    # larger bitmaps rule out most sets that are similar, but not enough.
    members = near.drop("part").join(known.withColumnRenamed("node", "set_key"), "set_key", "left")
    members = members.withColumn("part", F.coalesce("component", "set_key"))
    divided = members.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high")
    mine = F.pmod(F.xxhash64("set_key"), shares.cast("long")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), shares - 1), lambda k: F.xxhash64("bucket", F.least(mine, k), F.greatest(mine, k)))
    second = members.join(divided.select("bucket"), "bucket").select(F.explode(meets).alias("bucket"), "set_key", "part")
    second = stage_table(_merged_groups(stage_table(second, "open-groups")), "open-groups")
    second = _near_members(second.join(shingles.select("set_key", "size", "bitmap"), "set_key"), percent)
    second = stage_table(second, "near-sets")
    second = stage_table(second.join(_distinct_groups(second).select("bucket"), "bucket"), "near-sets")
    # Most sets are in one part by now; their shingles aren't shuffled again.
    second = second.join(_held(shingles, KeyFilter(second.select("set_key"))), "set_key")
    more = _links(second, percent).unionByName(known.select(F.col("node").alias("a"), F.col("component").alias("b")))
    parts = connected_components(more)

    joined = sketches.select("doc_id", "size", "set_key").join(parts.withColumnRenamed("node", "set_key"), "set_key", "left")
    joined = joined.select("doc_id", "size", "set_key", F.coalesce("component", "set_key").alias("part"))
    least = joined.where("size > 0").groupBy("part").agg(F.min("doc_id").alias("least"))
    # Texts without words share a set, but no component.
    return (
        joined.withColumn("part", F.when(F.col("size") > 0, F.col("part")))
        .join(least, "part", "left")
        .select("doc_id", F.col("size").alias("n_shingles"), "set_key", F.coalesce("least", "doc_id").alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, all columns unchanged.

    The row with the group's smallest id stays; nulls come first.  Rows are told
    apart by id and text together, so a text isn't lost because its id repeats
    that of a copy.  Of rows equal in both, one stays.  Documents without words
    all stay.
    """
    key = F.xxhash64("doc_id", "text")
    linked = link_documents(docs.select(key.alias("doc_id"), "text"), n, percent).where("n_shingles > 0")
    linked = linked.groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("part"), F.count("*").alias("rows"))
    ids = docs.select(key.alias("key"), F.struct("doc_id", key.alias("key")).alias("place")).distinct()
    linked = stage_table(linked.join(ids, "key"), "near-duplicates")
    first = linked.groupBy("part").agg(F.min("place").alias("first"))
    drop = linked.join(first, "part").where("key <> first.key").select("key")
    kept = docs.join(drop, F.xxhash64(docs["doc_id"], docs["text"]) == drop["key"], "left_anti")
    again = linked.where("rows > 1").select("key")
    if again.isEmpty():
        return kept
    same = F.xxhash64(kept["doc_id"], kept["text"]) == again["key"]
    return kept.join(again, same, "left_anti").unionByName(kept.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return link_documents(docs, n=4, percent=85).drop("set_key")
