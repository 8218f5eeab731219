"""A convolutional classifier of toxic texts, trained with numpy on labelled documents.

A word is the sum of two hashed embeddings, one for the whole word and one for
its first letters, so inflected forms of a word share what is learned. Filters
over one, two and three consecutive words respond to each place of a text, the
strongest response of each filter is kept, and a logistic layer turns these
into a score. The score depends on the text alone. Whether a score rejects a
document is decided by a threshold calibrated for the document's language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import NOT_ALPHANUMERIC, Words, in_slices

#: Labelled documents used for training, at most: toxic ones and others.
TOXIC_SAMPLE, CLEAN_SAMPLE = 2_500, 5_000
#: Rows of each embedding table, numbers per word, first bytes of a word that make its stem.
ROWS, WIDTH, STEM_BYTES = 1 << 15, 8, 5
#: Words per filter, and filters of each width.
FILTER_WORDS, FILTERS = (1, 2, 3), 6
EPOCHS, BATCH, RATE = 3, 64, 0.05
#: Threshold for languages without enough labelled documents to calibrate one.
DEFAULT_THRESHOLD = 0.3


@dataclass
class Model:
    """Trained weights: ``word`` and ``stem`` embeddings, filters by width, and the logistic layer."""

    word: np.ndarray
    stem: np.ndarray
    filters: list[np.ndarray]  # (words, WIDTH, FILTERS) for each width
    bias: np.ndarray
    weight: np.ndarray  # the last number is the intercept
    scale: np.ndarray  # slope and intercept that calibrate the logit
    thresholds: dict[str, float]


def word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of each word in the two embedding tables, and where each text begins (one more entry for the end)."""
    mask, word, stem, counts = np.uint64(ROWS - 1), [], [], [[0]]
    for part in in_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        words = Words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
        word.append((words.hashes() & mask).astype(np.int32))
        stem.append((words.hashes(STEM_BYTES) & mask).astype(np.int32))
        counts.append(words.per_text())
    none = [np.zeros(0, np.int32)]
    return np.concatenate(none + word), np.concatenate(none + stem), np.cumsum(np.concatenate(counts))


def _responses(model: Model, word: np.ndarray, stem: np.ndarray) -> list[np.ndarray]:
    """Each filter's response at each word where a window of its width begins."""
    embedded = model.word[word] + model.stem[stem]
    out = []
    for i, filters in enumerate(model.filters):
        n = len(embedded) - len(filters) + 1
        out.append(sum(embedded[k : n + k] @ w for k, w in enumerate(filters)) + model.bias[i] if n > 0 else np.zeros((0, FILTERS), np.float32))
    return out


def pooled(model: Model, word: np.ndarray, stem: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The strongest response of each filter in each text, at least 0; texts shorter than a filter give 0."""
    best = np.zeros((len(begin) - 1, len(model.filters), FILTERS), dtype=np.float32)
    for i, (width, response) in enumerate(zip(FILTER_WORDS, _responses(model, word, stem))):
        for cross in range(1, width):  # windows that run into the next text
            at = begin[1:-1] - cross
            response[at[(at >= 0) & (at < len(response))]] = 0
        full = np.flatnonzero(np.diff(begin) >= width)
        if len(full):
            best[full, i] = np.maximum(np.maximum.reduceat(response, begin[full]), 0)
    return best.reshape(len(best), -1)


def scores(model: Model, texts: pa.Array) -> np.ndarray:
    """Probability that each text is toxic; texts without words get the score of no response at all."""
    best = pooled(model, *word_rows(texts))
    logit = best @ model.weight[:-1] + model.weight[-1]
    return 1 / (1 + np.exp(-np.clip(model.scale[0] * logit + model.scale[1], -30, 30)))


def _log_odds(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How much likelier a toxic document holds each table row than another one, as a bounded logarithm."""
    count = np.ones((2, ROWS))
    for found, label in zip(rows, toxic):
        count[int(label), np.unique(found)] += 1
    share = count / (np.bincount(toxic, minlength=2)[:, None] + 2)
    return np.clip(np.log(share[1] / share[0]), -1, 4).astype(np.float32)


def train(texts: pa.Array, toxic: np.ndarray, lang: np.ndarray, toxic_share: float, seed: int = 5) -> Model:
    """Fit a model to labelled texts by gradient descent on the log loss.

    A fifth of the texts is held back to calibrate the scores, weighted to
    ``toxic_share`` of toxic texts, and then the threshold of each language.
    """
    random = np.random.default_rng(seed)
    word, stem, begin = word_rows(texts)
    cut = [slice(a, b) for a, b in zip(begin, begin[1:])]
    held = random.random(len(cut)) < 0.2
    fit = np.flatnonzero(~held)

    def small(*shape: int) -> np.ndarray:
        return random.normal(0, 0.1, shape).astype(np.float32)

    model = Model(
        small(ROWS, WIDTH), small(ROWS, WIDTH), [small(w, WIDTH, FILTERS) for w in FILTER_WORDS],
        np.zeros((len(FILTER_WORDS), FILTERS), np.float32), np.zeros(len(FILTER_WORDS) * FILTERS + 1, np.float32),
        np.array([1.0, 0.0]), {},
    )
    # The first number of each embedding starts from word counts; the first filters start by reading it.
    model.word[:, 0] = _log_odds([word[cut[i]] for i in fit], toxic[fit])
    model.stem[:, 0] = _log_odds([stem[cut[i]] for i in fit], toxic[fit])
    for filters in model.filters:
        filters[:, 0, 0] = 0.5
    model.weight[: -1 : FILTERS] = 0.3
    model.weight[-1] = -2
    steps = {id(x): np.full(x.shape, 1e-2, np.float32) for x in (model.word, model.stem, model.bias, model.weight, *model.filters)}

    def descend(x: np.ndarray, at, gradient: np.ndarray) -> None:
        past = steps[id(x)]
        past[at] += gradient * gradient
        x[at] -= RATE * gradient / np.sqrt(past[at])

    for _ in range(EPOCHS):
        random.shuffle(fit)
        for i in range(0, len(fit), BATCH):
            _step(model, [(word[cut[j]], stem[cut[j]]) for j in fit[i : i + BATCH]], toxic[fit[i : i + BATCH]], descend)
    _calibrate(model, texts.filter(pa.array(held)), toxic[held], lang[held], toxic_share)
    return model


def _step(model: Model, batch: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, descend) -> None:
    """One gradient step; only the places with the strongest responses pass a gradient back."""
    best = np.zeros((len(batch), len(FILTER_WORDS), FILTERS), np.float32)
    where = np.zeros(best.shape, np.int64)
    for d, (word, stem) in enumerate(batch):
        for i, response in enumerate(_responses(model, word, stem)):
            if len(response):
                where[d, i] = response.argmax(axis=0)
                best[d, i] = np.maximum(response.max(axis=0), 0)
    flat = best.reshape(len(batch), -1)
    error = 1 / (1 + np.exp(-np.clip(flat @ model.weight[:-1] + model.weight[-1], -30, 30))) - toxic
    back = (error[:, None] * model.weight[:-1]).reshape(best.shape) * (best > 0) / len(batch)
    grown = {id(x): [] for x in (model.word, model.stem)}
    for i, filters in enumerate(model.filters):
        gradient = np.zeros_like(filters)
        d, f = np.nonzero(back[:, i])
        if not len(d):
            continue
        for k in range(len(filters)):
            for table, part in ((model.word, 0), (model.stem, 1)):
                rows = np.array([batch[x][part][where[x, i, y] + k] for x, y in zip(d, f)])
                np.add.at(gradient[k].T, f, back[d, i, f][:, None] * table[rows])
                grown[id(table)].append((rows, back[d, i, f][:, None] * filters[k].T[f]))
        descend(filters, slice(None), gradient)
    descend(model.bias, slice(None), back.sum(axis=0))
    descend(model.weight, slice(None), np.append(error @ flat, error.sum()).astype(np.float32) / len(batch))
    for table in (model.word, model.stem):
        if grown[id(table)]:
            rows, gradients = (np.concatenate(x) for x in zip(*grown[id(table)]))
            distinct, inverse = np.unique(rows, return_inverse=True)
            total = np.zeros((len(distinct), WIDTH), np.float32)
            np.add.at(total, inverse, gradients)
            descend(table, distinct, total)


def _calibrate(model: Model, texts: pa.Array, toxic: np.ndarray, lang: np.ndarray, toxic_share: float) -> None:
    if not len(toxic) or toxic.min() == toxic.max():
        return
    logit = pooled(model, *word_rows(texts)) @ model.weight[:-1] + model.weight[-1]
    weight = np.where(toxic == 1, toxic_share / toxic.mean(), (1 - toxic_share) / (1 - toxic.mean()))
    for _ in range(300):  # gradient descent on two numbers, held near the uncalibrated logit
        error = weight * (1 / (1 + np.exp(-np.clip(model.scale[0] * logit + model.scale[1], -30, 30))) - toxic)
        model.scale -= 0.1 * np.array([(error * logit).mean() + 0.01 * (model.scale[0] - 1), error.mean()])
    score = 1 / (1 + np.exp(-np.clip(model.scale[0] * logit + model.scale[1], -30, 30)))
    for name in {x for x in lang if x is not None}:
        mine = lang == name
        if (toxic[mine] == 1).sum() >= 20:
            model.thresholds[name] = _threshold(score[mine], toxic[mine], weight[mine])


def _threshold(score: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The middle of the thresholds that give the best F1."""
    tried = np.linspace(0.05, 0.95, 91)
    hit = np.array([(weight * toxic * (score >= t)).sum() for t in tried])
    said = np.array([(weight * (score >= t)).sum() for t in tried])
    f1 = 2 * hit / (said + (weight * toxic).sum())
    return float(np.median(tried[f1 >= f1.max() - 1e-9]))


def fit_classifier(documents: DataFrame, labels: DataFrame) -> Model:
    """Train on a bounded sample of the documents that ``labels`` (doc_id, toxic) marks 0 or 1.

    The sample holds the labelled ids with the smallest hashes, up to
    ``TOXIC_SAMPLE`` toxic and ``CLEAN_SAMPLE`` other ones. A doc_id labelled
    both ways counts as toxic. Without labels of both kinds no model can be
    trained, and every text gets the same low score.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    shares = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    sample = [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for label, most in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))
    ]
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None).cast("string")
    rows = (
        documents.select("doc_id", "text", lang.alias("lang"))
        .join(F.broadcast(sample[0].union(sample[1])), "doc_id")
        .select("doc_id", "text", "lang", "toxic")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("text", "ascending")])
        .combine_chunks()
    )
    toxic = rows["toxic"].to_numpy().astype(np.int64)
    if len(set(toxic)) < 2:
        nothing = np.zeros((ROWS, WIDTH), np.float32)
        filters = [np.zeros((w, WIDTH, FILTERS), np.float32) for w in FILTER_WORDS]
        size = len(FILTER_WORDS) * FILTERS
        return Model(nothing, nothing, filters, np.zeros((len(filters), FILTERS)), np.append(np.zeros(size), -4.0), np.array([1.0, 0.0]), {})
    texts = rows["text"].combine_chunks()
    return train(texts, toxic, rows["lang"].to_numpy(), shares[1] / (shares[0] + shares[1]))


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """Score every text of ``documents``: doc_id and score, one row per row.

    A null text counts as an empty one. Other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, "text"):
                found = scores(shared.value, part.column("text")).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def remove_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those whose score reaches the threshold of their language, all columns kept.

    Each row is judged by its own text. Rows without a language, or with one
    that has too few labels, are held against ``DEFAULT_THRESHOLD``.
    """
    model = fit_classifier(documents, labels)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names, schema = documents.columns, documents.schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, "text"):
                found = shared.value
                lang = part.column("lang").to_pylist() if "lang" in names else [None] * len(part)
                least = np.array([found.thresholds.get(x, DEFAULT_THRESHOLD) for x in lang])
                yield part.filter(pa.array(scores(found, part.column("text")) < least))

    return documents.mapInArrow(keep, schema)
