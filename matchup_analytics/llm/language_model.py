"""Language-model scores from a small transformer over subword ids, and word counts.

Every word has two subword ids, for its first and its last bytes.  The network
reads the ids of the words before and predicts the first id of the next word,
as a distribution over all ids.  Words that begin with the same id share its
probability by their counts over all training documents:

    P(word | context) = P(id | context) * base(word) / base(id)

The counts come from the whole corpus.  They are gathered by word and brought
back to chunks of documents, so no task holds more than a chunk's words.  The
network starts from a fit to a small sample.  Then every part of the corpus
trains it further on all its texts, and the results are averaged by size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchup_analytics.llm.sampling import fold
from matchup_analytics.llm.text_arrays import Texts, slices, texts_of
from matchup_analytics.session import stage_table
from matchup_analytics.sources.tables import read_table

#: Bytes of text in one chunk of documents, about.
CHUNK_BYTES = 12 << 20
#: Documents that the network starts from, and characters of each.
SAMPLE = 3000
SAMPLE_CHARS = 4000
PIECES = 4096
PIECE_BYTES = 3
GROUP = 64  # ids in one group of the softmax
#: Words scored at once, and words before them that each block can see at least.
BLOCK = 16
WIDTH = 16
HIDDEN = 32
END = 0  # piece of the text's end; its hash is that of no word
START = 1
SMOOTHING = 0.1


def _pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of each word: its first and its last bytes."""
    starts, ends = texts.word_bounds
    first = texts.hashes(starts, np.minimum(starts + PIECE_BYTES, ends))
    last = texts.hashes(np.maximum(ends - PIECE_BYTES, starts), ends)
    return tuple((2 + h % np.uint64(PIECES - 2)).astype(np.int64) for h in (first, last))


@dataclass
class Tokens:
    """Words of a slice of texts, each text closed by an end."""

    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Tokens:
        n = len(texts.offsets) - 1
        offsets = texts.word_offsets + np.arange(n + 1)
        place = np.arange(len(texts.word_text)) + texts.word_text
        rows = []
        for values, end in zip((texts.word_hashes, *_pieces(texts)), (np.uint64(0), END, END)):
            row = np.full(offsets[-1], end, dtype=values.dtype)
            row[place] = values
            rows.append(row)
        return cls(*rows, offsets)


@dataclass
class Blocks:
    """Tokens in rows of BLOCK, with the BLOCK words before each row; texts never share a row."""

    first: np.ndarray  # rows x 2 BLOCK input ids: the words before the scored ones
    last: np.ndarray
    visible: np.ndarray  # inputs inside the text
    place: np.ndarray  # where each token stands among all scored places

    @classmethod
    def of(cls, tokens: Tokens) -> Blocks:
        sizes = np.diff(tokens.offsets)
        rows = -(-sizes // BLOCK)
        row_ends = np.cumsum(rows)
        text = np.repeat(np.arange(len(sizes)), sizes)
        within = np.arange(len(text)) - tokens.offsets[text]
        place = (row_ends - rows)[text] * BLOCK + within
        inputs = []
        for values in (tokens.first, tokens.last):
            # The input at a place is the token before it.
            flat = np.full((row_ends[-1] if len(rows) else 0) * BLOCK, START, dtype=np.int64)
            inner = within > 0
            flat[place[inner]] = values[np.flatnonzero(inner) - 1]
            own = flat.reshape(-1, BLOCK)
            inputs.append(np.concatenate([np.roll(own, 1, axis=0), own], axis=1))
        visible = np.ones((len(inputs[0]), 2 * BLOCK), dtype=bool)
        visible[(row_ends - rows)[rows > 0], :BLOCK] = False
        return cls(*inputs, visible, place)


_CAUSAL = np.arange(2 * BLOCK) <= np.arange(BLOCK)[:, None] + BLOCK


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b as a single product of two matrices, which is faster than one for each block."""
    return (a.reshape(-1, a.shape[-1]) @ b).reshape(*a.shape[:-1], b.shape[-1])


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum over all places of the outer products of two arrays' last dimensions."""
    return a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])


def _sums(a: np.ndarray) -> np.ndarray:
    """Sums along the last dimension, as a product, which is faster than ``sum`` for short rows."""
    return a @ np.ones(a.shape[-1], dtype=a.dtype)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities along the last dimension, written over ``logits``."""
    logits -= logits.max(axis=-1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= _sums(logits)[..., None]
    return logits


def _log_chosen(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log of one probability of each row."""
    logits -= logits.max(axis=-1, keepdims=True)
    found = logits[np.arange(len(logits)), chosen]
    return found - np.log(_sums(np.exp(logits, out=logits)))


@dataclass
class Attention:
    """One transformer layer over subword ids: causal self-attention, a feed-forward layer and a softmax over all ids.

    The softmax has two levels: it gives the id's group, then the id among the
    members of that group.  Ids of similar frequency share a group.
    """

    ranks: np.ndarray  # id -> GROUP * its group + its place there
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, piece_counts: np.ndarray) -> Attention:
        ranks = np.empty(PIECES, dtype=np.int64)
        ranks[np.argsort(-piece_counts, kind="stable")] = np.arange(PIECES)
        rng = np.random.default_rng(11)
        shapes = {"first": (PIECES, WIDTH), "last": (PIECES, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH)}
        shapes |= {"v": (WIDTH, WIDTH), "distance": (3 * BLOCK,), "up": (WIDTH, HIDDEN), "threshold": (HIDDEN,)}
        shapes |= {"down": (HIDDEN, WIDTH), "groups": (WIDTH, PIECES // GROUP), "members": (PIECES, WIDTH)}
        weights = {k: (rng.normal(size=s) * 0.2).astype(np.float32) for k, s in shapes.items()}
        # Before any training, ids are about as likely as they are frequent.
        counts = np.sort(piece_counts)[::-1] + SMOOTHING
        weights["group_bias"] = np.log(counts.reshape(-1, GROUP).sum(axis=1) / counts.sum()).astype(np.float32)
        weights["member_bias"] = np.log(counts / counts.mean()).astype(np.float32)
        return cls(ranks, weights)

    def forward(self, first: np.ndarray, last: np.ndarray, visible: np.ndarray) -> dict[str, np.ndarray]:
        """The state ``y`` that predicts the id at each scored place, and what led to it."""
        w = self.weights
        x = w["first"].take(first, axis=0)
        x += w["last"].take(last, axis=0)
        own = x[:, BLOCK:]
        q, k, v = _times(own, w["q"]), _times(x, w["k"]), _times(x, w["v"])
        distance = np.maximum(np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK), 0)
        scores = q @ k.transpose(0, 2, 1)
        scores *= np.float32(WIDTH**-0.5)
        scores += np.where(_CAUSAL, w["distance"][distance], np.float32(-1e9))
        scores += np.where(visible, np.float32(0), np.float32(-1e9))[:, None, :]
        a = _softmax(scores)
        h = a @ v + own
        inner = np.maximum(_times(h, w["up"]) + w["threshold"], 0)
        y = h + _times(inner, w["down"])
        return {"x": x, "q": q, "k": k, "v": v, "a": a, "h": h, "inner": inner, "y": y, "distance": distance}

    def _by_group(self, ranks: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Members of each group that occurs, and the places of its ids in ``ranks``."""
        groups = (ranks // GROUP).astype(np.int16)  # short integers are sorted in linear time
        order = np.argsort(groups, kind="stable")
        ends = np.cumsum(np.bincount(groups, minlength=PIECES // GROUP))
        for group, (start, end) in enumerate(zip([0, *ends], ends)):
            if end > start:
                yield slice(group * GROUP, (group + 1) * GROUP), order[start:end]

    def gradients(self, first: np.ndarray, last: np.ndarray, visible: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss; a target of -1 isn't scored."""
        w, f = self.weights, self.forward(first, last, visible)
        scored = np.flatnonzero(target.ravel() >= 0)
        ranks = self.ranks[target.ravel()[scored]]
        y = f["y"].reshape(-1, WIDTH)[scored]
        share = np.float32(1 / max(len(scored), 1))
        d = _softmax(y @ w["groups"] + w["group_bias"])
        d[np.arange(len(d)), ranks // GROUP] -= 1
        d *= share
        g = {"groups": y.T @ d, "group_bias": d.sum(axis=0)}
        g |= {name: np.zeros_like(w[name]) for name in ("members", "member_bias")}
        dscored = d @ w["groups"].T
        for members, places in self._by_group(ranks):
            own = y.take(places, axis=0)
            d = _softmax(own @ w["members"][members].T + w["member_bias"][members])
            d[np.arange(len(d)), ranks[places] % GROUP] -= 1
            d *= share
            g["members"][members], g["member_bias"][members] = d.T @ own, d.sum(axis=0)
            dscored[places] += d @ w["members"][members]
        dy = np.zeros_like(f["y"])
        dy.reshape(-1, WIDTH)[scored] = dscored
        dinner = _times(dy, w["down"].T) * (f["inner"] > 0)
        g |= {"down": _products(f["inner"], dy), "up": _products(f["h"], dinner), "threshold": dinner.sum(axis=(0, 1))}
        dh = dy + _times(dinner, w["up"].T)
        da, dv = dh @ f["v"].transpose(0, 2, 1), f["a"].transpose(0, 2, 1) @ dh
        da -= _sums(da * f["a"])[..., None]
        ds = np.multiply(da, f["a"], out=da)
        g["distance"] = np.bincount(f["distance"].ravel(), weights=ds.sum(axis=0).ravel(), minlength=3 * BLOCK)
        ds *= np.float32(WIDTH**-0.5)
        dq, dk = ds @ f["k"], ds.transpose(0, 2, 1) @ f["q"]
        x, own = f["x"], f["x"][:, BLOCK:]
        g |= {"q": _products(own, dq), "k": _products(x, dk), "v": _products(x, dv)}
        dx = _times(dk, w["k"].T) + _times(dv, w["v"].T)
        dx[:, BLOCK:] += _times(dq, w["q"].T) + dh
        for name, ids in (("first", first), ("last", last)):
            ids = ids.astype(np.int16).ravel()
            order = np.argsort(ids, kind="stable")
            starts = np.flatnonzero(np.diff(ids[order], prepend=-1))
            g[name] = np.zeros_like(w[name])
            g[name][ids[order[starts]]] = np.add.reduceat(dx.reshape(-1, WIDTH).take(order, axis=0), starts)
        return g

    def train(self, texts: Texts, steps: int | None = None, batch: int = 128, rate: float = 0.02) -> int:
        """Adam steps over random blocks of the texts, or over each block once; returns the number of blocks."""
        tokens = Tokens.of(texts)
        blocks = Blocks.of(tokens)
        target = np.full(len(blocks.first) * BLOCK, -1)
        target[blocks.place] = tokens.first
        target = target.reshape(-1, BLOCK)
        rng = np.random.default_rng(5)
        if steps is None:
            order = rng.permutation(len(target))
            batches = [order[i : i + batch] for i in range(0, len(order), batch)]
        else:
            batches = [rng.integers(0, len(target), batch) for _ in range(steps)]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step, own in enumerate(batches, 1):
            now = rate * (1 - step / (len(batches) + 1))
            for name, g in self.gradients(blocks.first[own], blocks.last[own], blocks.visible[own], target[own]).items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                change = np.sqrt(square[name] * np.float32(1 / (1 - 0.99**step)))
                change += np.float32(1e-8)
                np.divide(mean[name], change, out=change)
                change *= np.float32(now / (1 - 0.9**step))
                self.weights[name] -= change
        return len(target)

    def id_scores(self, tokens: Tokens) -> np.ndarray:
        """log10 P(first subword id | context) of each token."""
        w, blocks = self.weights, Blocks.of(tokens)
        scores = np.zeros(len(tokens.first), dtype=np.float32)
        ranks = self.ranks[tokens.first]
        states = np.empty((len(blocks.first) * BLOCK, WIDTH), dtype=np.float32)
        for i in range(0, len(blocks.first), 512):
            part = slice(i, i + 512)
            found = self.forward(blocks.first[part], blocks.last[part], blocks.visible[part])["y"]
            states[i * BLOCK : (i + len(found)) * BLOCK] = found.reshape(-1, WIDTH)
        states = states[blocks.place]
        for i in range(0, len(states), 8192):
            part = slice(i, i + 8192)
            scores[part] = _log_chosen(states[part] @ w["groups"] + w["group_bias"], ranks[part] // GROUP)
        for members, places in self._by_group(ranks):
            logits = states[places] @ w["members"][members].T + w["member_bias"][members]
            scores[places] += _log_chosen(logits, ranks[places] % GROUP)
        return scores / np.log(10)


def _chunked(docs: DataFrame, folds: int, held_out: int) -> DataFrame:
    """doc_id, text, held_out and chunk, a number for documents that are scored together."""
    own = F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // CHUNK_BYTES + 1)).cast("int")
    return docs.select("doc_id", "text", own.alias("held_out"), chunk.alias("chunk"))


def _word_counts(docs: DataFrame) -> DataFrame:
    """chunk, word, piece, n (training tokens in a part of the chunk) and total (in all chunks)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for part in slices(batch):
                tokens = Tokens.of(texts_of(part.column("text"), lower=True))
                sizes = np.diff(tokens.offsets)
                learned = ~np.repeat(part.column("held_out").to_numpy(zero_copy_only=False), sizes)
                chunk = np.repeat(part.column("chunk").to_numpy(), sizes)
                parts.append((chunk, tokens.hashes, tokens.first, learned))
            chunks, words, pieces, learned = (np.concatenate(c) for c in zip(*parts))
            for chunk in np.unique(chunks):
                own = chunks == chunk
                names, index, inverse = np.unique(words[own], return_index=True, return_inverse=True)
                counts = np.bincount(inverse, weights=learned[own]).astype(np.int64)
                columns = [np.full(len(names), chunk), names.view(np.int64), pieces[own][index].astype(np.int32), counts]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["chunk", "word", "piece", "n"])

    counts = docs.repartition("chunk").mapInArrow(run, "chunk int, word long, piece int, n long")
    same = Window.partitionBy("word")
    return counts.select("*", F.sum("n").over(same).alias("total"), F.count("*").over(same).alias("parts"))


def _train_on_all(network: Attention, docs: DataFrame) -> None:
    """Trains the network on every text of ``docs``: each partition on its own, then averaged by blocks."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Attention(shared.value.ranks, {k: v.copy() for k, v in shared.value.weights.items()})
        blocks = 0
        for batch in batches:
            for part in slices(batch):
                blocks += own.train(texts_of(part.column("text"), lower=True), batch=512, rate=0.004)
        if blocks:
            flat = np.concatenate([v.ravel() for v in own.weights.values()]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array([blocks]), pa.array([(flat * blocks).tobytes()])], ["blocks", "weights"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, blocks = 0.0, 0
        for row in (r for batch in batches for r in batch.to_pylist()):
            total = total + np.frombuffer(row["weights"])
            blocks += row["blocks"]
        if blocks:
            yield pa.RecordBatch.from_arrays([pa.array([blocks]), pa.array([total.tobytes()])], ["blocks", "weights"])

    schema = "blocks long, weights binary"
    networks = stage_table(docs.select("text").mapInArrow(run, schema), "networks")
    # Tasks add up the networks they read, and one adds up these sums, so the driver gets a single one.
    found = networks.mapInArrow(add, schema).repartition(1).mapInArrow(add, schema).first()
    if found:
        ends = np.cumsum([v.size for v in network.weights.values()])[:-1]
        parts = np.split((np.frombuffer(found.weights) / found.blocks).astype(np.float32), ends)
        network.weights = {k: p.reshape(v.shape) for (k, v), p in zip(network.weights.items(), parts)}


def score_documents(docs: DataFrame, folds: int = 10, held_out: int = 0) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    ``docs`` has doc_id and text; other columns are ignored.  Tokens are the
    words between white space, with A-Z in lower case, and an end.  The base
    score sums log10 of smoothed word frequencies; the score is the model's
    log10 probability of the text.  Documents of the held-out fold aren't
    learned from.  A null or blank text is an end only, and repeated rows give
    repeated results.  Words are told apart by 64-bit hashes.
    """
    docs = _chunked(docs, folds, held_out)
    counts = stage_table(_word_counts(docs), "word-counts")
    known = F.when(F.col("total") > 0, 1 / F.col("parts"))
    total, distinct = counts.agg(F.sum("n"), F.sum(known)).first()
    total, distinct = int(total or 0), round(distinct or 0)
    pieces, words = np.zeros(PIECES), np.zeros(PIECES)
    for row in counts.groupBy("piece").agg(F.sum("n").alias("n"), F.sum(known).alias("words")).collect():  # PIECES rows at most
        pieces[row.piece], words[row.piece] = row.n, row.words or 0

    network = Attention.new(pieces)
    learned = docs.where("not held_out and text is not null")
    share = min(1.0, SAMPLE / max(learned.count(), 1))
    sample = learned.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = [r.text for r in sample.select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).collect()]
    if texts:
        network.train(texts_of(pa.array(texts, pa.string()), lower=True), steps=500)
    _train_on_all(network, learned)
    floor = total + SMOOTHING * (distinct + 1)
    # An id weighs as much as its words and one unknown word, so that their probabilities add up to its own.
    id_base = np.log10((pieces + SMOOTHING * (words + 1)) / floor)
    shared = docs.sparkSession.sparkContext.broadcast((network, id_base))

    def run(texts: pa.Table, counts: pa.Table) -> pa.Table:
        network, id_base = shared.value
        words = counts["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        words, totals = words[order], counts["total"].to_numpy()[order]
        parts = []
        for batch in texts.combine_chunks().to_batches():
            for part in slices(batch):
                tokens = Tokens.of(texts_of(part.column("text"), lower=True))
                c = totals[np.searchsorted(words, tokens.hashes)]
                base = np.log10((c + SMOOTHING) / floor)
                context = network.id_scores(tokens) - id_base[tokens.first]
                starts, sizes = tokens.offsets[:-1], np.diff(tokens.offsets)
                sums = [np.add.reduceat(x, starts) for x in (base, base + context)]
                found = np.add.reduceat((c > 0).astype(np.int64), starts)
                columns = [part.column("doc_id"), part.column("held_out"), sizes, found, np.full(len(sizes), total), *sums]
                parts.append(pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], names))
        return pa.Table.from_batches(parts, schema) if parts else schema.empty_table()

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    arrow_id = pa.string() if id_type == "string" else pa.int32() if id_type == "int" else pa.int64()
    kinds = [arrow_id, pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    result = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.groupBy("chunk").cogroup(counts.select("chunk", "word", "total").groupBy("chunk")).applyInArrow(run, result)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the others."""
    return score_documents(read_table(spark, data_dir, "documents"))
