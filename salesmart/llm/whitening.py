"""Whitening of embeddings by their principal components, for tables of any number of rows.

The leading eigenvectors of the covariance come from subspace iteration. Each
pass over the rows multiplies the covariance with a narrow block of vectors; a
recurrence of such passes evaluates a Chebyshev polynomial that stays small on
the unwanted part of the spectrum and grows fast beyond it. Between
polynomials the block is made orthonormal and rotated to the best eigenvectors
that it holds, until their residuals certify them. Only blocks of (numbers per
vector) x (vectors of the block) leave the tasks, never rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import stored

#: Components returned, and vectors of the block for each of them.
COMPONENTS, WIDER = 32, 1.5
#: Degree of the polynomial, and polynomials tried at most.
DEGREE, MOST_ROUNDS = 8, 60
#: Length of V q - e q, against the largest eigenvalue, at which a component is certified.
RESIDUAL = 1e-12
#: Share of the largest eigenvalue below which a component has no variance to scale.
NO_VARIANCE = 1e-10
#: Vectors become whole numbers: so many steps for each 1, counted from so far below 0.
STEPS, SHIFT = 64, 1_000_000


@dataclass
class Components:
    """Unit eigenvectors (a column each) by falling eigenvalue, with what is needed to apply them."""

    vectors: np.ndarray
    values: np.ndarray
    rows: int
    sums: np.ndarray
    trace: float


def whole_vectors(embeddings: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(vec_id, x): each vector as whole numbers, floor(STEPS c) + SHIFT for each number c.

    Left out are vectors that are null or empty or hold a null, infinite or
    undefined number, and those of another length than most (of lengths
    equally frequent, the smallest counts).
    """
    rows = embeddings.select(F.col(id_column).alias("vec_id"), F.col(column).alias("x"))
    whole = F.transform("x", lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)
    sound = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where(F.when(F.size("x") > 0, sound).otherwise(False)).select("vec_id", whole.alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.col("count").desc(), "length").first()
    return rows.where(F.size("x") == (lengths["length"] if lengths else 0))


def _centred(batch: pa.RecordBatch, rows: int, sums: np.ndarray) -> np.ndarray:
    """``rows`` times each vector's distance from the mean, exact in whole numbers."""
    x = batch.column("x")
    return x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1) * rows - sums


def _covariance_times(vectors: DataFrame, rows: int, sums: np.ndarray, block: np.ndarray) -> np.ndarray:
    """V times ``block`` in one pass: every task adds up its own rows, then the tasks' sums are added place by place."""
    shared = vectors.sparkSession.sparkContext.broadcast((sums, block))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, block = shared.value
        total = np.zeros_like(block)
        for batch in batches:
            centred = _centred(batch, rows, sums) / rows
            total += centred.T @ (centred @ block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "part"])

    parts = vectors.select("x").mapInArrow(add, "place long, part double")
    found = parts.groupBy("place").agg(F.sum("part").alias("part")).toArrow().sort_by("place")["part"].to_numpy()
    shared.destroy()
    return found.reshape(block.shape) / rows


def leading_components(vectors: DataFrame, most: int = COMPONENTS, seed: int = 11) -> Components:
    """The leading eigenvectors of the covariance of whole-number ``vectors``, at most ``most`` of them.

    Components without variance are left out, so fewer rows than dimensions,
    equal rows and empty tables give fewer components or none. A vector's
    first number other than 0 by size decides its sign.
    """
    totals = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).cast("long").alias("sum"), F.count("*").alias("rows"))
    found = totals.orderBy("pos").collect()
    size, rows, sums = len(found), found[0]["rows"] if found else 0, np.array([r["sum"] for r in found], np.int64)
    if not size:
        return Components(np.zeros((0, 0)), np.zeros(0), rows, sums, 0.0)

    def times(block: np.ndarray) -> np.ndarray:
        return _covariance_times(vectors, rows, sums, block)

    offset = F.transform("x", lambda x, i: F.pow((x * rows - F.get(F.lit(sums.tolist()), i)) / rows, F.lit(2)))
    trace = vectors.agg(F.sum(F.aggregate(offset, F.lit(0.0), lambda a, b: a + b))).first()[0] / rows
    wide = min(size, int(most * WIDER) + 1)
    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, wide)))[0]
    low, before = np.inf, np.inf
    for _ in range(MOST_ROUNDS):
        product = times(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        order = np.argsort(-values)
        values, block, product = values[order], block @ turn[:, order], product @ turn[:, order]
        residual = np.linalg.norm(product - block * values, axis=0)[:most].max() / max(values[0], 1e-300)
        # Rounding ends the progress a little above the aim when vectors are long.
        if residual <= RESIDUAL or (residual < 1e3 * RESIDUAL and residual > before / 2):
            break
        before = residual
        # An eigenvalue below this range grows too, shows up here in the next round, and widens the range.
        low = max(0.0, min(low, values[-1]) - 0.02 * (values[0] - values[-1]))
        block = np.linalg.qr(_filtered(times, block, product, low, values[-1], values[0]))[0]
    else:
        raise ArithmeticError(f"the components did not settle: residual {residual:.1e}")
    kept = np.flatnonzero(values[:most] > NO_VARIANCE * max(values[0], trace / size))
    vectors_kept = block[:, kept]
    largest = vectors_kept[np.abs(vectors_kept).argmax(axis=0), np.arange(len(kept))]
    return Components(vectors_kept * np.sign(largest), values[kept], rows, sums, trace)


def _filtered(times, block: np.ndarray, product: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of V times ``block``, small between ``low`` and ``high`` and about 1 at ``top``.

    ``product`` is V times ``block``. Each further degree takes one pass.
    """
    middle, half = (high + low) / 2, max((high - low) / 2, 1e-12 * top)
    scale = first = half / (top - middle)
    now = (product - middle * block) * (scale / half)
    for _ in range(DEGREE - 1):
        scale_next = 1 / (2 / first - scale)
        block, now = now, 2 * scale_next / half * (times(now) - middle * now) - scale * scale_next * block
        scale = scale_next
    return now


def whiten(vectors: DataFrame, components: Components) -> DataFrame:
    """Each vector's whitened components: one row per vector and component.

    Columns: vec_id, component (from 1), n (vectors fitted), deviation (the
    sum over dimensions of (n x - sum)^2; null beyond 64 bits), whitened,
    explained (the component's share of all variance) and identity_error (the
    largest entry of the whitened covariance minus the identity, measured in
    a pass of its own).
    """
    if not len(components.values):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    scaled = components.vectors / np.sqrt(components.values)
    again = scaled.T @ _covariance_times(vectors, components.rows, components.sums, scaled)
    error = float(np.abs(again - np.eye(len(again))).max())
    shared = vectors.sparkSession.sparkContext.broadcast((components, scaled))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, scaled = shared.value
        k = scaled.shape[1]
        for whole in batches:
            for begin in range(0, len(whole), 4096):
                batch = whole.slice(begin, 4096)
                centred, n = _centred(batch, found.rows, found.sums), len(batch)
                fits = (centred.astype(float) ** 2).sum(axis=1) < 2.0**63
                deviation = pa.array((centred * centred).sum(axis=1), mask=~fits)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").take(pa.array(np.repeat(np.arange(n), k))),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)),
                        pa.array(np.full(n * k, found.rows)),
                        deviation.take(pa.array(np.repeat(np.arange(n), k))),
                        pa.array((centred / found.rows @ scaled).ravel()),
                        pa.array(np.tile(found.values / found.trace, n)),
                        pa.array(np.full(n * k, error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(apply, WHITENED)


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten_embeddings(embeddings: DataFrame, most: int = COMPONENTS, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Fit the leading components to all sound vectors of a table and whiten each of them; see :func:`whiten`."""
    vectors = stored(whole_vectors(embeddings, id_column, column), "vectors")
    return whiten(vectors, leading_components(vectors, most))
