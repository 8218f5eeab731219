"""Near-duplicate documents by SetSketch registers, candidate bands and exact confirmation.

A document is the set of its distinct five-word shingles. Each set gets a
SetSketch: per register, the smallest of the set's hash values, turned into an
exponential variable and rounded to an exponentially spaced, truncated integer
scale. The sketch of a union is the register-wise maximum, and two sets agree
in a register with a probability close to their Jaccard similarity, so bands of
registers collect likely pairs. Within such a collection the sketches'
likelihood rules out unlikely pairs and the full sets decide the rest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.tables import stored
from salesmart.llm.words import Words, in_slices, mix, text_windows

SHINGLE_WORDS = 5
#: 24 bands of 4 registers: a pair of similarity 0.8 misses every band once in 300,000 times.
BANDS, BAND_REGISTERS = 24, 4
#: Scale of the registers: base, rate of the exponential variables, largest value.
BASE, RATE, TOP = 1.001, 20.0, 65535
#: A pair is dismissed unread when its estimate lies this many standard errors below the threshold.
ERRORS = 5.0
#: Shingles and texts that are compared in one task at a time, at most (one long text excepted).
BLOCK_SHINGLES, BLOCK_TEXTS = 2_000_000, 4_096

_MULTIPLIERS = np.random.default_rng(11).integers(0, 2**63, BANDS * BAND_REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and where each text's begin (one more entry for the end).

    A text with fewer words than a shingle has its whole word sequence as its
    only shingle; a text without words has none.
    """
    words = Words(texts, lower=True)
    hashes = words.hashes()
    start, shingles = text_windows(words, hashes, size)
    text = words.text_of_word()[start]
    for short in range(1, size):
        at = np.flatnonzero(words.per_text() == short)
        if len(at):
            first = words.text_word[at]
            whole = hashes[first] * np.uint64(short)
            for k in range(1, short):
                whole = mix(whole, k) + hashes[first + k]
            text, shingles = np.append(text, at), np.append(shingles, whole)
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    text, shingles = text[new], shingles[new]
    return shingles, np.searchsorted(text, np.arange(len(texts) + 1))


def registers(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """SetSketch of each non-empty set, one row of registers each; sketches of parts merge by maximum."""
    smallest = np.empty((len(begin), len(_MULTIPLIERS)), dtype=np.uint64)
    for i, multiplier in enumerate(_MULTIPLIERS):
        smallest[:, i] = np.minimum.reduceat(shingles * multiplier, begin)
    waiting = -np.log1p(-(smallest + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(waiting) / np.log(BASE)), 0, TOP).astype(np.uint16)


def likeliest_similarity(a: np.ndarray, b: np.ndarray, size_a: float, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sketch ``a`` to each row of ``b``, given the sets' sizes.

    Larger, equal and smaller registers follow a trinomial whose likelihood
    has its maximum at the root of a quadratic.
    """
    m = a.shape[-1]
    larger, equal = (a > b).sum(axis=1), (a == b).sum(axis=1)
    smaller = m - larger - equal
    u = size_a / (size_a + size_b)
    v = 1 - u
    half = u * u * (equal + smaller) + v * v * (equal + larger)
    return (half - np.sqrt(np.maximum(half * half - 4 * u * u * v * v * m * equal, 0))) / (2 * u * v * m)


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in in_slices(batch, "text"):
            shingles, begin = shingle_sets(part.column("text"))
            size = np.diff(begin)
            full = np.flatnonzero(size)
            bands = np.zeros((len(size), BANDS), dtype=np.int64)
            same = np.zeros((2, len(size)), dtype=np.uint64)
            if len(full):
                sketch = registers(shingles, begin[full]).reshape(len(full), BANDS, BAND_REGISTERS).astype(np.uint64)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
                for i in range(BAND_REGISTERS):
                    key = mix(key * np.uint64(TOP + 2) + sketch[:, :, i], 1)
                bands[full] = key.view(np.int64)
                for i in range(2):  # equal sets have equal sums
                    same[i][full] = np.add.reduceat(mix(shingles, i + 1), begin[full])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(size, pa.int64()),
                    pa.array(same[0].view(np.int64)),
                    pa.array(same[1].view(np.int64)),
                    pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel()), BANDS).cast(pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "same_a", "same_b", "bands"],
            )


def _slices(values: np.ndarray, begin: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of chosen rows after one another, and where each row's begin."""
    size = begin[rows + 1] - begin[rows]
    starts = np.cumsum(size) - size
    return values[np.repeat(begin[rows] - starts, size) + np.arange(size.sum())], starts


def linked_groups(shingles: np.ndarray, begin: np.ndarray, percent: int) -> np.ndarray:
    """Per set, the index of the first set of its component under exact links of at least ``percent`` % similarity.

    Grows one component at a time: sets not yet reached are compared with
    each reached one, first by sketch, then by counting common shingles.
    """
    n, size = len(begin) - 1, np.diff(begin)
    sketch = registers(shingles, begin[:-1])
    universe, ids = np.unique(shingles, return_inverse=True)
    present = np.zeros(len(universe), dtype=np.int32)
    least = percent / 100 - ERRORS * np.sqrt(percent / 100 * (1 - percent / 100) / sketch.shape[1])
    group, left = np.arange(n), np.arange(n)
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            x = reached.pop()
            likely = left[
                (100 * np.minimum(size[left], size[x]) >= percent * np.maximum(size[left], size[x]))
                & (likeliest_similarity(sketch[x], sketch[left], size[x], size[left]) >= least)
            ]
            if not len(likely):
                continue
            mine = ids[begin[x] : begin[x + 1]]
            present[mine] = 1
            theirs, starts = _slices(ids, begin, likely)
            common = np.add.reduceat(present[theirs], starts)
            present[mine] = 0
            linked = likely[100 * common >= percent * (size[likely] + size[x] - common)]
            group[linked] = first
            reached.extend(linked)
            left = np.setdiff1d(left, linked, assume_unique=True)
    return group


def _confirm_rows(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Link the texts of each block; rows arrive sorted by block."""

    def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        doc_id = table["doc_id"].to_numpy()
        sets = [shingle_sets(part.column("text")) for b in table.to_batches() for part in in_slices(b, "text")]
        sizes = np.concatenate([np.diff(begin) for _, begin in sets])
        doc_id, sizes = doc_id[sizes > 0], sizes[sizes > 0]
        begin = np.concatenate([[0], np.cumsum(sizes)])
        group = linked_groups(np.concatenate([s for s, _ in sets]), begin, percent)
        linked = np.flatnonzero(group != np.arange(len(group)))
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_id[linked], pa.int64()), pa.array(doc_id[group[linked]], pa.int64())], ["a", "b"]
        )

    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        block = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1), len(block)]
        for a, b in zip(cuts, cuts[1:]):
            if b == a:
                continue
            if held and block[a] != key:
                yield links(held)
                held = []
            key = block[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield links(held)


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    ``documents`` needs doc_id and text. Two documents are linked when their
    sets share at least ``percent`` % of their union. Returns one row per
    row of ``documents``: doc_id, n_shingles, component_id (the smallest
    doc_id of its group) and kept (whether it is that document).

    Equal sets are handled as one from the start, so any number of exact
    copies costs one comparison. Texts that meet in a band form a cluster;
    a cluster too large for one task is cut into blocks and each pair of
    blocks is compared in a task of its own, so no link is lost and no pairs
    are listed.

    A null or empty text has no shingles and is linked with nothing. Rows
    that repeat a doc_id are one document with several texts. A row without
    doc_id joins the group of an equal text, else it has a null component
    and is kept. Other columns are ignored.
    """
    sketched = stored(
        documents.select("doc_id", "text").mapInArrow(
            _sketch_rows, "doc_id long, n_shingles long, same_a long, same_b long, bands array<long>"
        ),
        "sketches",
    )
    named = sketched.where("n_shingles > 0 and doc_id is not null")
    first = named.groupBy("same_a", "same_b").agg(
        F.min("doc_id").alias("first"), F.max("n_shingles").alias("size"), F.any_value("bands").alias("bands")
    )

    # Texts that meet in a band hang on the smallest of them; the band's minimum is combined before the shuffle.
    keyed = first.select("first", F.explode("bands").alias("band"))
    hubs = keyed.groupBy("band").agg(F.min("first").alias("hub"), F.count("*").alias("met")).where("met > 1")
    meetings = keyed.join(hubs, "band").where("first != hub").select("first", "hub")
    clusters = connected_components(meetings)

    # Clusters become blocks of bounded size; each pair of blocks is one unit of comparison.
    members = stored(
        first.groupBy(F.col("first").alias("node")).agg(F.max("size").alias("size")).join(clusters, "node"), "members"
    )
    parts = F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).cast("int")
    blocks = members.join(members.groupBy("root").agg(parts.alias("parts")), "root")
    mine = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    blocks = blocks.select("node", "root", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    blocks = blocks.select(
        F.col("node").alias("doc_id"),
        F.xxhash64("root", F.least("mine", "other"), F.greatest("mine", "other")).alias("block"),
    )
    # The list of clustered texts grows with the corpus, so this join is planned alike at every size.
    texts = documents.select("doc_id", "text").join(blocks.hint("merge"), "doc_id")
    confirmed = (
        texts.repartition("block")
        .sortWithinPartitions("block", "doc_id")
        .mapInArrow(partial(_confirm_rows, percent=percent), "a long, b long")
    )
    groups = connected_components(confirmed)

    return (
        sketched.join(first.select("same_a", "same_b", "first"), ["same_a", "same_b"], "left")
        .join(groups.withColumnsRenamed({"node": "first", "root": "group"}), "first", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("group", "first")).alias("_group"))
        .select("doc_id", "n_shingles", F.coalesce("_group", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def keep_one_of_each(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``documents`` with only the first document of each group of near duplicates, all columns kept."""
    kept = near_duplicates(documents, percent).where("kept").select("doc_id").distinct()
    named = documents.join(kept.hint("merge"), "doc_id", "left_semi").select(*documents.columns)
    return named.unionByName(documents.where("doc_id is null"))
