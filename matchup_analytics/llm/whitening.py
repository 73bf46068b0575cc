"""Embedding whitening: uncorrelated components of unit variance, by shifted CholeskyQR.

The centred vectors X are never gathered.  Each pass sums the Gram matrix of the
current rows over the cluster, factors it as R'R on the driver, and the next pass
divides the rows by that R through a triangular solve, which brings them closer to
orthogonal columns.  A small shift of the diagonal keeps every factor well defined,
also where dimensions are constant or depend on each other.  The product of the
factors has the singular values and right vectors of X, so its decomposition, a
matrix of dimensions by dimensions, gives the whitening components to double
precision: no product of nearly equal numbers of all rows is ever inverted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup_analytics.session import stage_table
from matchup_analytics.sources.tables import read_table

#: Passes of orthogonalisation; the third only mends rounding errors of the second.
PASSES = 3
#: Entries of a block of vectors that is worked on at once.
BLOCK_ENTRIES = 1 << 20
#: Components below this share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-20
_LARGEST_LONG = float(2**63)


def scaled_entries(vector: Column, scale: int) -> Column:
    """floor(scale * entry) of each entry; null for a vector that is null or holds null, NaN or infinity.

    Results are held within 32 bits.
    """
    limit = 2**31 - 1
    whole = F.transform(
        vector,
        lambda c: F.greatest(F.lit(-limit), F.least(F.lit(limit), F.floor(c.cast("double") * scale))).cast("int"),
    )
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, whole)


def _blocks(column: pa.Array, dimensions: int) -> Iterator[np.ndarray]:
    """The vectors of an Arrow list column as matrices of about BLOCK_ENTRIES."""
    values = column.flatten().to_numpy().reshape(-1, dimensions)
    step = max(1, BLOCK_ENTRIES // dimensions)
    for start in range(0, len(values), step):
        yield values[start : start + step]


def _total(vectors: DataFrame, dimensions: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure(block)`` over all blocks of vectors, as a flat array.

    Partitions add up their blocks and Spark adds up the partitions, so the
    driver gets one array, whatever the number of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in _blocks(batch.column(0), dimensions):
                part = measure(block).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["cell", "value"])

    cells = vectors.mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.toArrow().sort_by("cell")["value"].to_numpy()


def _divide(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """rows times the inverse of an upper triangular factor, solved column by column."""
    solved = np.empty_like(rows)
    for k in range(len(factor)):
        solved[:, k] = (rows[:, k] - solved[:, :k] @ factor[:k, k]) / factor[k, k]
    return solved


@dataclass
class Whitening:
    """Centre and components of a set of vectors; components are columns, by falling variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.sums)

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.sums / self.n

    def project(self, vectors: np.ndarray, components: int) -> np.ndarray:
        """Vectors along the first components, each with variance 1 over the fitted set."""
        return self.centred(vectors) @ self.components[:, :components] / np.sqrt(self.variances[:components])

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Exact sums of (n * x - sum)**2; a masked entry doesn't fit into 64 bits."""
        about = (self.centred(vectors) ** 2).sum(axis=1) * float(self.n) ** 2
        # Overflows wrap around and cancel out wherever the result itself fits.
        apart = np.int64(self.n) * vectors.astype(np.int64) - self.sums
        return np.ma.masked_array((apart * apart).sum(axis=1), about >= _LARGEST_LONG)


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Whitening of the vectors in the only column of ``vectors``, an array of integers.

    All rows count, repeated ones too, and need one length.  Directions without
    variance have no component.  None for an empty table.
    """
    first = vectors.first()
    if first is None:
        return None
    d = len(first[0])
    sums = _total(vectors, d, lambda x: np.append(x.sum(axis=0, dtype=np.int64), len(x)), "long")
    fitted = Whitening(int(sums[-1]), sums[:-1], np.zeros(0), np.zeros((d, 0)))
    factors: list[np.ndarray] = []

    def gram(block: np.ndarray) -> np.ndarray:
        rows = fitted.centred(block)
        for factor in factors:
            rows = _divide(rows, factor)
        return rows.T @ rows

    whole = np.eye(d)
    for _ in range(PASSES):
        square = _total(vectors, d, gram, "double").reshape(d, d)
        shift = 11 * d * (d + 1) * np.finfo(float).eps * np.trace(square)
        if not shift:
            return fitted
        factors.append(np.linalg.cholesky(square + shift * np.eye(d)).T)
        whole = factors[-1] @ whole
    _, lengths, directions = np.linalg.svd(whole)
    variances = lengths**2 / fitted.n
    kept = variances > LEAST_VARIANCE * variances[0]
    return Whitening(fitted.n, fitted.sums, variances[kept], directions[kept].T)


def identity_error(vectors: DataFrame, fitted: Whitening, components: int) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""

    def products(block: np.ndarray) -> np.ndarray:
        rows = fitted.project(block, components)
        return rows.T @ rows

    covariance = _total(vectors, fitted.dimensions, products, "double") / fitted.n
    return float(np.abs(covariance - np.eye(components).ravel()).max())


def whiten(rows: DataFrame, fitted: Whitening, components: int) -> DataFrame:
    """vec_id, deviation and ``whitened``, the first components of each row's vector ``x``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in _blocks(batch.column("x"), fitted.dimensions):
                whitened = fitted.project(block, components)
                ends = np.arange(len(block) + 1, dtype=np.int32) * whitened.shape[1]
                columns = [
                    batch.column("vec_id").slice(done, len(block)),
                    pa.array(fitted.deviations(block)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel())),
                ]
                done += len(block)
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    id_type = rows.schema["vec_id"].dataType.simpleString()
    return rows.select("vec_id", "x").mapInArrow(run, f"vec_id {id_type}, deviation long, whitened array<double>")


def whiten_embeddings(embeddings: DataFrame, scale: int = 256, components: int = 4) -> DataFrame:
    """Per embedding and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``embeddings`` has vec_id and embedding; other columns are ignored.  Entries
    are scaled and rounded down to integers.  Rows whose embedding is null, empty
    or holds null, NaN or infinity are left out, and so are those of another
    length than most distinct vectors have (of two such lengths, the larger
    counts).  The components are fitted on each distinct vector once, and applied
    to every row, repeated ones too.  Where the vectors vary in fewer directions,
    there are fewer components.  ``deviation`` is the exact sum of
    (n * x - sum of all x)**2 over the dimensions, null beyond 64 bits;
    ``explained`` is the component's share of the variance.
    """
    rows = embeddings.select("vec_id", scaled_entries(F.col("embedding"), scale).alias("x")).where("size(x) > 0")
    distinct = stage_table(rows.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    length = lengths["d"] if lengths else 0
    distinct = distinct.where(F.size("x") == length)
    fitted = fit_whitening(distinct)
    found = min(components, len(fitted.variances)) if fitted else 0
    if not found:
        none = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return embeddings.sparkSession.createDataFrame([], none)
    error = identity_error(distinct, fitted, found)
    shares = F.array(*(F.lit(float(v)) for v in fitted.variances[:found] / fitted.variances.sum()))
    whitened = whiten(rows.where(F.size("x") == length), fitted, found)
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten_embeddings(read_table(spark, data_dir, "embeddings"))
