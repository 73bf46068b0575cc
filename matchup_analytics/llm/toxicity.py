"""Toxicity: severity grades from a cumulative-link ordinal regression.

Labels only say whether a text is toxic.  A toxic sample document is severe if
it holds more of the words typical of toxic texts than the median toxic document,
else mild.  The regression has one weight for each feature, shared by
the thresholds between the ordered grades: P(grade > k) = sigmoid(w x - t_k).
Features say which words, and which beginnings of words, a text holds.  Only features typical of toxic texts take part, and an L1 penalty
drops more of them, so long texts stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup_analytics.llm.sampling import label_sample
from matchup_analytics.llm.text_arrays import Texts, mix, slices, texts_of
from matchup_analytics.session import stage_table
from matchup_analytics.sources.tables import read_table

#: Bytes at the start of a word that count as a feature, for compounds and inflections.
PREFIX = 5
#: Labelled documents of each class that the model learns from.
SAMPLE = 4000
GRADES = 3
#: Standard deviations by which a feature must be more frequent in toxic documents.
CLEARLY = 5.0
_L1, _PULL, _STEPS = 0.0005, 5.0, 300


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words without punctuation around them, and of their beginnings, with their texts."""
    starts, ends = texts.word_bounds
    letter = ((texts.data | 32) >= 97) & ((texts.data | 32) <= 122) | (texts.data >= 128)
    for _ in range(2):  # two signs at most on either side
        starts = starts + (~letter[np.minimum(starts, len(letter) - 1)] & (starts < ends - 1)) if len(starts) else starts
        ends = ends - (~letter[ends - 1] & (starts < ends - 1)) if len(ends) else ends
    whole = texts.hashes(starts, ends)
    head = mix(texts.hashes(starts, np.minimum(starts + PREFIX, ends)) + np.uint64(1))
    return np.concatenate([whole, head]), np.tile(texts.word_text, 2)


@dataclass
class SeverityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one between each grade and the next

    def __post_init__(self) -> None:
        self.slots = np.zeros(1 << 16, dtype=bool)  # tells most other words apart quickly
        self.slots[self.features & np.uint64(0xFFFF)] = True

    def above(self, texts: Texts) -> np.ndarray:
        """P(grade > k) for each text and threshold; each feature counts once a text."""
        hashes, text = _features(texts)
        near = self.slots[hashes & np.uint64(0xFFFF)]
        hashes, text = hashes[near], text[near]
        place = np.minimum(np.searchsorted(self.features, hashes), max(len(self.features) - 1, 0))
        known = self.features[place] == hashes if len(self.features) else np.zeros(0, dtype=bool)
        size = max(len(self.features), 1)
        pairs = np.unique(text[known] * size + place[known])
        n = len(texts.offsets) - 1
        score = np.bincount(pairs // size, weights=self.weights[pairs % size], minlength=n)
        return _sigmoid(score[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _typical(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Marks the features found clearly more often in toxic documents than in clean ones."""
    bad = np.bincount(columns, weights=toxic[rows])
    clean = np.bincount(columns, weights=1 - toxic[rows])
    n_bad, n_clean = toxic.sum(), (1 - toxic).sum()
    both = (bad + clean) / len(toxic)
    noise = np.sqrt(both * (1 - both) * (1 / n_bad + 1 / n_clean)) + 1e-9
    return (bad / n_bad - clean / n_clean) / noise > CLEARLY


def _grades(rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """0 for clean documents, and 1 or 2 for toxic ones by how many typical features they hold."""
    found = np.bincount(rows, minlength=len(toxic))
    return np.where(toxic == 1, 1 + (found > np.median(found[toxic == 1])), 0)


def train(features: list[np.ndarray], toxic: np.ndarray) -> SeverityModel:
    """Fits weights and thresholds by proximal gradient steps with momentum.

    ``features`` holds the distinct feature hashes of each document.  Without
    both classes no weight can be learned, and every text gets grade 0.
    """
    if len(set(toxic)) < 2:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([5.0, 6.0]))
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    names, columns = np.unique(np.concatenate(features), return_inverse=True)
    typical = _typical(rows, columns, toxic)
    kept = typical[columns]
    rows, names, columns = rows[kept], names[typical], (np.cumsum(typical) - 1)[columns[kept]]
    grade = _grades(rows, toxic)
    balance = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) / len(toxic)
    weights, ahead, thresholds = np.zeros(len(names)), np.zeros(len(names)), np.array([1.0, 3.0])
    spread = np.sqrt(np.bincount(columns, weights=balance[rows], minlength=len(names))) + 1e-3
    rate = 2.0 / spread / np.sqrt(np.bincount(rows, minlength=1).max() + 1)
    # The penalty chooses the features; the second half then fits the rest without it.
    for step in range(2 * _STEPS):
        penalty = _L1 if step < _STEPS else _L1 / 100
        score = np.bincount(rows, weights=ahead[columns], minlength=len(toxic))
        above = _sigmoid(score[:, None] - thresholds)
        # P(grade = g) is the difference of neighbouring probabilities.
        edges = np.column_stack([np.ones(len(toxic)), above, np.zeros(len(toxic))])
        slopes = edges * (1 - edges)
        own = np.arange(len(toxic))
        p = np.maximum(edges[own, grade] - edges[own, grade + 1], 1e-9)
        error = balance * (slopes[own, grade + 1] - slopes[own, grade]) / p
        gradient = np.bincount(columns, weights=error[rows], minlength=len(names))
        moved = ahead - rate * gradient
        moved = np.maximum(moved - rate * penalty, 0)  # a typical word never makes a text milder
        if step >= _STEPS:
            moved[weights == 0] = 0
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
        upper = balance[:, None] * slopes[:, 1:-1] / p[:, None]
        at = np.arange(GRADES - 1)
        pull = (upper * (grade[:, None] == at + 1)).sum(axis=0) - (upper * (grade[:, None] == at)).sum(axis=0)
        thresholds = np.sort(thresholds - _PULL * pull)
    used = weights != 0
    return SeverityModel(names[used], weights[used], thresholds)


def _sample_features(docs: DataFrame) -> DataFrame:
    """label and the distinct feature hashes of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, text = _features(texts_of(part.column("text"), lower=True))
                own = [np.unique(hashes[text == i]).view(np.int64) for i in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(own, pa.list_(pa.int64()))], ["label", "features"])

    return docs.select("text", "label").mapInArrow(run, "label int, features array<long>")


def grade_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, severity (expected grade, 0 to 2), grade and toxic.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0, 1 or null);
    other columns are ignored.  The grade counts the thresholds that a text more
    likely passes than not, and a text of grade 1 or more is toxic.  Null and
    blank texts have no features; repeated rows give repeated results.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where("label in (0, 1)")
    chosen = stage_table(label_sample(known, "label", SAMPLE), "toxicity-labels")
    rows = _sample_features(docs.select("doc_id", "text").join(chosen, "doc_id")).toArrow()
    toxic = rows["label"].to_numpy().astype(float)
    model = train([np.array(f, dtype=np.int64).view(np.uint64) for f in rows["features"].to_pylist()], toxic)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                above = shared.value.above(texts_of(part.column("text"), lower=True))
                grade = (above >= 0.5).sum(axis=1)
                columns = [part.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(grade, pa.int32()), pa.array(grade > 0)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "severity", "grade", "toxic"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, severity double, grade int, toxic boolean")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How severely toxic each document is, learned from the labelled ones."""
    return grade_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
