"""Language identification from character n-grams.

A multinomial logistic regression on TF-IDF weights of byte 2- and 3-grams, in
hashed slots.  It is trained on a bounded sample with the follow-the-
regularised-leader rule, whose elastic-net penalties leave most weights at
zero, and calibrated with a temperature on sample documents kept aside.
Every text is scored whole: its logits are means over all of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup_analytics.llm.sampling import fold, label_sample
from matchup_analytics.llm.text_arrays import Texts, range_sums, slices, texts_of
from matchup_analytics.sources.tables import read_table

SLOTS = 1 << 15
#: Documents of each language that the model learns from.
SAMPLE = 1000
UNKNOWN = "und"

_ALPHA, _BETA, _L1, _L2, _EPOCHS = 0.5, 1.0, 0.02, 0.01, 3


def _ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the n-grams that start at each byte; those across two texts are slot 0."""
    data = np.append(texts.data, [32, 32]).astype(np.uint32)
    pairs = data[:-2] * np.uint32(256) + data[1:-1]
    triples = pairs * np.uint32(256) + data[2:]
    slots = [((x * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int32) for x in (pairs, triples)]
    for size, own in zip((2, 3), slots):
        for k in range(1, size):
            ends = texts.offsets[1:] - k
            own[ends[ends >= 0]] = 0
    return slots[0], slots[1]


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # slots x languages, times the inverse document frequency
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: Texts) -> np.ndarray:
        slots = _ngrams(texts)
        size = np.maximum(np.diff(texts.offsets), 1)
        columns = [sum(range_sums(w[s], texts.offsets) for s in slots) / size for w in self.weights.T.copy()]
        return (np.stack(columns, axis=1) + self.bias) / self.temperature

    def probabilities(self, texts: Texts) -> np.ndarray:
        return _softmax(self.logits(texts))


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """How many texts of ``docs`` hold each slot, and the number of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(SLOTS + 1, dtype=np.int64)  # the last one counts texts
        for batch in batches:
            for part in slices(batch):
                texts = texts_of(part.column("text"), lower=True)
                pairs, triples = _ngrams(texts)
                for a, b in zip(texts.offsets[:-1], texts.offsets[1:]):
                    found[np.unique(np.concatenate([pairs[a:b], triples[a:b]]))] += 1
                found[SLOTS] += part.num_rows
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["slot", "n"])

    found = np.zeros(SLOTS + 1)
    counts = docs.select("text").mapInArrow(run, "slot long, n long")
    for row in counts.groupBy("slot").agg(F.sum("n").alias("n")).collect():  # SLOTS + 1 rows at most
        found[row.slot] = row.n
    return found[:SLOTS], int(found[SLOTS])


def train(texts: list[str], labels: list[str], found: np.ndarray, total: int) -> LanguageModel:
    """Fits the model; every fifth text only sets the temperature.

    ``found`` of ``total`` texts hold each slot, in the whole training corpus.
    """
    languages = sorted(set(labels))
    rows = []
    for text in texts:
        slots = np.concatenate(_ngrams(texts_of(pa.array([text]), lower=True)))
        index, count = np.unique(slots, return_counts=True)
        rows.append((index, count / max(len(slots) / 2, 1)))
    idf = np.log((1 + total) / (1 + found)) + 1
    scale = 30.0  # brings shares of n-grams to the size of usual features
    k = len(languages)
    z, n, weights = np.zeros((SLOTS, k)), np.zeros((SLOTS, k)), np.zeros((SLOTS, k))
    bias = np.zeros(k)
    learned = [i for i in range(len(rows)) if i % 5 or len(rows) < 10]
    order = np.random.default_rng(7)
    for _ in range(_EPOCHS):
        for i in order.permutation(learned):
            index, value = rows[i]
            x = value * idf[index] * scale
            error = _softmax(x @ weights[index] + bias)
            error[languages.index(labels[i])] -= 1
            gradient = x[:, None] * error
            squares = n[index] + gradient**2
            z[index] += gradient - (np.sqrt(squares) - np.sqrt(n[index])) / _ALPHA * weights[index]
            n[index] = squares
            own = z[index]
            weights[index] = np.where(
                np.abs(own) <= _L1, 0, (np.sign(own) * _L1 - own) / ((_BETA + np.sqrt(squares)) / _ALPHA + _L2)
            )
            bias -= 0.01 * error
    model = LanguageModel(languages, (weights * idf[:, None] * scale).astype(np.float32), bias)
    aside = [i for i in range(len(rows)) if i % 5 == 0]
    logits = np.concatenate([model.logits(texts_of(pa.array([texts[i]]), lower=True)) for i in aside])
    right = np.array([languages.index(labels[i]) for i in aside])

    def loss(t: float) -> float:
        return -np.log(_softmax(logits / t)[np.arange(len(right)), right] + 1e-12).mean()

    model.temperature = min(np.geomspace(1, 10, 31), key=loss)
    return model


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` (doc_id, text, held_out) as doc_id, held_out, lang_pred and score.

    A text that is null or has no letter is ``und`` with score 0; so is every
    text if there is no model, because no document has a known language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch):
                known = np.array([_has_letter(t.as_py()) for t in part.column("text")]) & (model is not None)
                names, scores = np.full(part.num_rows, UNKNOWN, dtype=object), np.zeros(part.num_rows)
                if known.any():
                    p = model.probabilities(texts_of(part.column("text"), lower=True))
                    names[known] = np.array(model.languages, dtype=object)[p.argmax(axis=1)][known]
                    scores[known] = p.max(axis=1)[known]
                columns = [part.column("doc_id"), part.column("held_out"), pa.array(names, pa.string()), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", "held_out")
    return rows.mapInArrow(run, f"doc_id {id_type}, held_out boolean, lang_pred string, score double")


def identify_languages(docs: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Learns from the texts with a language outside the held-out fold, and labels all texts.

    ``docs`` has doc_id, text and lang; other columns are ignored, and repeated
    rows give repeated results.
    """
    own = F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", own.alias("held_out"))
    known = docs.where("not held_out and doc_id is not null and text is not null")
    rows = label_sample(known, "lang", SAMPLE).select("text", "lang").collect()
    model = None
    if rows:
        found, total = document_frequencies(known.where("lang is not null"))
        model = train([r.text for r in rows], [r.lang for r in rows], found, total)
    return predict_languages(docs, model)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(read_table(spark, data_dir, "documents"))
