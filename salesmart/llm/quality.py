"""A classifier of text quality: logistic regression over hashed word n-grams.

Runs of letters and digits are words, and so are runs of punctuation. A word
that repeats the one before it counts as one and the same mark, whatever it
is, so repetition is learned once and not for every word. Single words and
pairs of neighbours are hashed to the places of one weight vector. Training
follows the regularised leader: each weight has its own step size and stays
exactly 0 until its evidence outweighs the penalty, so a text's score is a
short sparse dot product.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import NOT_ALPHANUMERIC, SPACES, Words, in_slices, mix

#: Labelled documents used for training, at most, of each label.
SAMPLE = 6_000
#: Places of the weight vector.
PLACES = 1 << 18
#: Step size and its offset, penalties on the sum of absolute weights and of squares.
RATE, OFFSET, ABSOLUTE, SQUARED = 2.0, 1.0, 0.05, 0.01
EPOCHS = 4

_REPEATED = np.uint64(0x5851F42D4C957F2D)
_PUNCTUATION_ONLY = bytes(b for b in range(256) if b not in NOT_ALPHANUMERIC or b in SPACES or b < 0x20)


@dataclass
class Model:
    """Trained weights and the score in log-odds of a text without words."""

    weights: np.ndarray
    intercept: float


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and value of each distinct n-gram, by text.

    The value grows with the logarithm of the count, and the squares of a
    text's values add up to 1.
    """
    kinds = [Words(texts, NOT_ALPHANUMERIC, lower=True), Words(texts, _PUNCTUATION_ONLY)]
    order = np.argsort(np.concatenate([x.start for x in kinds]), kind="stable")
    text = np.concatenate([x.text_of_word() for x in kinds])[order]
    word = np.concatenate([x.hashes() for x in kinds])[order]
    inside = text[1:] == text[:-1]
    word[1:][inside & (word[1:] == word[:-1])] = _REPEATED
    pair = mix(word[:-1], 1) + word[1:]
    found = np.concatenate([word, mix(pair[inside], 2)]) & np.uint64(PLACES - 1)
    owner = np.concatenate([text, text[1:][inside]])
    keys, count = np.unique(owner * PLACES + found.astype(np.int64), return_counts=True)
    owner, value = keys // PLACES, np.log1p(count)
    length = np.sqrt(np.bincount(owner, value * value, minlength=1))
    return owner, keys % PLACES, value / length[owner]


def log_odds(model: Model, texts: pa.Array) -> np.ndarray:
    owner, place, value = ngrams(texts)
    return np.bincount(owner, model.weights[place] * value, minlength=len(texts)) + model.intercept


def train(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, seed: int = 3) -> Model:
    """Fit a model to labelled texts, each given as the places and values of its n-grams.

    The last place of the vector belongs to the intercept, which every text
    has with a value of 1.
    """
    total, squares = np.zeros((2, PLACES + 1))
    random = np.random.default_rng(seed)

    def weights(at) -> np.ndarray:
        beyond = np.maximum(np.abs(total[at]) - ABSOLUTE, 0)
        return -np.sign(total[at]) * beyond / ((OFFSET + np.sqrt(squares[at])) / RATE + SQUARED)

    rows = [(np.append(place, PLACES), np.append(value, 1.0)) for place, value in rows]
    for _ in range(EPOCHS):
        for i in random.permutation(len(rows)):
            at, value = rows[i]
            now = weights(at)
            gradient = (_probability(now @ value) - good[i]) * value
            grown = squares[at] + gradient * gradient
            total[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / RATE * now
            squares[at] = grown
    final = weights(slice(None))
    return Model(final[:-1], float(final[-1]))


def _probability(logit):
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_classifier(documents: DataFrame, labels: DataFrame) -> Model:
    """Train on a bounded sample of the documents that ``labels`` (doc_id, quality) marks 0 or 1.

    The sample holds, of each label, the ``SAMPLE`` ids with the smallest
    hashes. A doc_id labelled both ways counts as bad. The tasks turn whole
    texts into n-grams, and only those reach the driver. Without labelled
    documents every text scores 0.5.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
    known = known.agg(F.min("quality").cast("double").alias("good"))
    bad, good = (known.where(F.col("good") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for x in (0, 1))
    rows = documents.select("doc_id", "text").join(F.broadcast(bad.union(good)), "doc_id").select("doc_id", "text", "good")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, "text"):
                owner, place, value = ngrams(part.column("text"))
                ends = pa.array(np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (place.astype(np.int32), value.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("good"), *lists], ["doc_id", "good", "place", "value"])

    found = rows.mapInArrow(counted, "doc_id long, good double, place array<int>, value array<float>").toArrow()
    found = found.combine_chunks().sort_by("doc_id")
    features = [(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(found["place"], found["value"])]
    return train(features, found["good"].to_numpy())


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """Score every text of ``documents``, 1 being good: doc_id and score, one row per row.

    A null text counts as an empty one. Other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, "text"):
                found = _probability(log_odds(shared.value, part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
