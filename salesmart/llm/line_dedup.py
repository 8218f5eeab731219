"""Removing lines that repeat, exactly or nearly, anywhere in a collection of documents.

Lines are compared as sets of character shingles. A line's signature holds the
minimums of many hash functions over all its shingles, whatever its length, and
two lines agree in a minimum with a probability of their Jaccard similarity.
Lines that meet in a band of minimums form a group, and the full sets of every
two lines of a group are compared unless links join them already or one set is
too large for the other. One line of each connected component stays.

Signatures and comparisons run over many lines at once in numpy; everything
else is DataFrame operations.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.tables import stored
from salesmart.llm.words import in_slices, mix

#: Characters per shingle.
SHINGLE = 5
#: Hash functions, and minimums per band. Each minimum is in two bands, with its neighbours and with others at equal
#: distances; a pair of similarity 0.8 misses every band about 8 times in 1,000, one of 0.85 once.
MINIMUMS, BAND_MINIMUMS = 40, 5
#: Lines and characters that are compared in one group at a time, at most (one long line excepted).
BLOCK_LINES, BLOCK_CHARACTERS = 2_048, 1_000_000
#: Characters that are hashed at a time, about: few enough for their hashes to stay in the processor's cache.
CACHED_CHARACTERS = 1 << 16
#: Characters of whole blocks that are compared at a time, about.
LINKED_CHARACTERS = 1 << 17
#: Share of common shingles from which two lines count as the same.
LEAST_SIMILARITY = 0.8

_MULTIPLIERS = np.random.default_rng(23).integers(0, 2**63, MINIMUMS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHARACTERS = np.random.default_rng(29).integers(0, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def line_shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each line's shingles in lower case, repeats included, and where each line's begin (and the end).

    A line shorter than a shingle is its only shingle. Lines aren't empty.
    """
    low = pc.utf8_lower(lines)
    length = pc.utf8_length(low).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.frombuffer("".join(low.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    codes = np.append(codes, np.zeros(SHINGLE - 1, np.uint64))
    first = np.cumsum(length) - length
    hashes = sum(codes[k : len(codes) - SHINGLE + 1 + k] * _CHARACTERS[k] for k in range(SHINGLE))
    for size in range(1, SHINGLE):  # what follows a short line isn't part of it
        at = first[length == size]
        hashes[at] = sum(codes[at + k] * _CHARACTERS[k] for k in range(size))
    count = np.maximum(length - SHINGLE + 1, 1)
    begin = np.append(0, np.cumsum(count))
    return mix(hashes[np.repeat(first - begin[:-1], count) + np.arange(begin[-1])]), begin


def signatures(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over each line's shingles, a row per line."""
    least = np.empty((len(begin) - 1, len(_MULTIPLIERS)), np.uint64)
    for i, multiplier in enumerate(_MULTIPLIERS):
        least[:, i] = np.minimum.reduceat(shingles * multiplier, begin[:-1])
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """A hash of each band of each signature."""
    apart = MINIMUMS // BAND_MINIMUMS
    layouts = [least.reshape(-1, apart, BAND_MINIMUMS), least.reshape(-1, BAND_MINIMUMS, apart).transpose(0, 2, 1)]
    members = np.concatenate(layouts, axis=1)
    keys = np.broadcast_to(np.arange(2 * apart, dtype=np.uint64), members.shape[:2])
    for i in range(BAND_MINIMUMS):
        keys = mix(keys + members[:, :, i], 1)
    return keys.view(np.int64)


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(band, key) for each band of each line, once for lines that repeat within a slice."""
    for batch in batches:
        for part in in_slices(batch, "line"):
            part = part.take(pa.array(np.unique(part.column("key").to_numpy(), return_index=True)[1]))
            few = in_slices(part, "line", CACHED_CHARACTERS)
            bands = np.concatenate([band_keys(signatures(*line_shingles(x.column("line")))) for x in few])
            keys = np.repeat(part.column("key").to_numpy(), bands.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(bands.ravel()), pa.array(keys)], ["band", "key"])


def _shared_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of bands that hold several lines, once each, from whole bands sorted by band and key."""
    held, held_shared = np.zeros((0, 2), np.int64), np.zeros(0, bool)
    for batch in batches:
        rows = np.concatenate([held, np.stack([batch.column(x).to_numpy() for x in ("band", "key")], axis=1)])
        if not len(rows):
            continue
        rows = rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))]
        same = rows[1:, 0] == rows[:-1, 0]
        shared = np.append(held_shared if len(held) else False, same) | np.append(same, False)
        yield _band_batch(rows[:-1][shared[:-1]])
        held, held_shared = rows[-1:], shared[-1:]
    yield _band_batch(held[held_shared])


def _band_batch(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows[:, i]) for i in (0, 1)], ["band", "key"])


def linked_lines(group: np.ndarray, shingles: np.ndarray, begin: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all lines of a group that are alike, directly or through others; lines are sorted by group.

    In each round every group compares one line with the others that it may
    still join. Linked lines and lines that nothing links yet take turns, so
    the fewer of the two decide how many rounds it takes.
    """
    n = len(begin) - 1
    # Shingles are numbered once, apart for each group, so a comparison only looks up which numbers the other line has.
    ordinal = np.cumsum(np.append(False, group[1:] != group[:-1]))
    room, half = np.uint64(n.bit_length()), np.uint64(32)
    count = np.diff(begin)
    met = (shingles ^ np.repeat(mix(ordinal.astype(np.uint64) + np.uint64(1)), count)) >> room << room
    met |= np.repeat(np.arange(n, dtype=np.uint64), count)
    met.sort()
    met = met[np.append(True, met[1:] != met[:-1])]
    number = np.cumsum(np.append(False, met[1:] >> room != met[:-1] >> room)).astype(np.uint64)
    owned = np.sort(((met & ((np.uint64(1) << room) - np.uint64(1))) << half) | number)
    begin = np.searchsorted(owned, np.arange(n + 1, dtype=np.uint64) << half)
    owned = (owned & np.uint64(2**32 - 1)).astype(np.int64)
    size = np.diff(begin)
    marked = np.zeros(int(number[-1]) + 1, np.uint8)

    def numbers(lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shingles of these lines, one line after the other, and where each line's begin."""
        starts = np.cumsum(size[lines]) - size[lines]
        return owned[np.repeat(begin[lines] - starts, size[lines]) + np.arange(size[lines].sum())], starts

    def in_common(pivots: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many shingles each other line shares with the pivot of its group."""
        mine, _ = numbers(pivots)
        marked[mine] = 1
        theirs, starts = numbers(others)
        common = np.add.reduceat(marked[theirs], starts, dtype=np.int64)
        marked[mine] = 0
        return common

    waiting, joins, found = np.zeros(n, bool), np.zeros(n, bool), [np.zeros((2, 0), np.int64)]
    left = np.arange(n)  # linked lines that wait for their turn, and lines that nothing links yet
    linked_first = True
    while len(left):
        cuts = np.flatnonzero(np.append(True, ordinal[left][1:] != ordinal[left][:-1]))
        ripe = waiting[left]
        turn = np.minimum.reduceat(np.where(ripe == linked_first, 0, n) + np.arange(len(left)), cuts) % n
        linked_first = not linked_first
        pivots = left[turn]
        pivot = np.repeat(pivots, np.diff(np.append(cuts, len(left))))
        likely = ~(ripe & waiting[pivot]) & (left != pivot) & (np.minimum(size[left], size[pivot]) >= least * np.maximum(size[left], size[pivot]))
        # Only what joins the lines that wait may wait with them.
        joins[pivots] = waiting[pivots] | ~np.logical_or.reduceat(ripe, cuts)
        a, b = pivot[likely], left[likely]
        if len(a):
            common = in_common(pivots, b)
            alike = common >= least * (size[a] + size[b] - common)
            a, b = a[alike], b[alike]
            waited = waiting[b]
            joins[a[waited]] = True
            needed = ~waited  # and one link to the lines that wait, which are linked already
            needed[np.flatnonzero(waited)[np.unique(a[waited], return_index=True)[1]]] = True
            found.append(np.stack([a[needed], b[needed]]))
            waiting[b[joins[a]]] = True
        left = left[left != pivot]
        # A group is done when nothing is left to link.
        open_groups = np.zeros(int(ordinal[-1]) + 1, bool)
        open_groups[ordinal[left[~waiting[left]]]] = True
        left = left[open_groups[ordinal[left]]]
    return tuple(np.concatenate(found, axis=1))


def _link_rows(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links between the lines of each block, many whole blocks at a time; rows arrive sorted by block."""

    def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        key = table["key"].to_numpy()
        a, b = linked_lines(table["block"].to_numpy(), *line_shingles(table["line"].combine_chunks()), least)
        return pa.RecordBatch.from_arrays([pa.array(key[a], pa.int64()), pa.array(key[b], pa.int64())], ["a", "b"])

    held, size = [], 0
    for batch in batches:
        for part in in_slices(batch, "line", LINKED_CHARACTERS):
            block = part.column("block").to_numpy()
            last = int(np.flatnonzero(block == block[-1])[0])  # this block may go on in the next part
            if size > LINKED_CHARACTERS and (last or block[0] != held[-1].column("block")[-1].as_py()):
                yield links([*held, part.slice(0, last)])
                held, size, part = [], 0, part.slice(last)
            held.append(part)
            size += pc.sum(pc.binary_length(part.column("line"))).as_py() or 0
    if held:
        yield links(held)


def similar_lines(lines: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """(node, root) for each distinct line that is alike another one, directly or through others.

    ``lines`` holds key (a hash of the line) and line, repeats allowed. Bands
    go through one shuffle of two numbers a row and are never stored whole.
    Near copies mostly meet in several bands with the same
    others; one of these bands is compared. A band too large for one task is
    cut into blocks, and each pair of blocks is compared.
    """
    bands = lines.select("key", "line").mapInArrow(_band_rows, "band long, key long")
    dealt = bands.repartition("band").sortWithinPartitions("band", "key")
    shared = stored(dealt.mapInArrow(_shared_bands, "band long, key long"), "line-meetings")
    # What repeats grows with the corpus, so these joins are planned alike at every size.
    asked = shared.select("key").distinct()
    texts = lines.select("key", "line").join(asked.hint("merge"), "key", "left_semi")
    texts = stored(texts.groupBy("key").agg(F.first("line").alias("line")), "line-texts")

    sized = shared.join(texts.select("key", F.length("line").alias("characters")), "key")
    met = sized.groupBy("band").agg(
        F.count("*").alias("n"), F.sum("characters").alias("characters"),
        F.bit_xor(F.xxhash64("key")).alias("same_a"), F.bit_xor(F.xxhash64("key", F.lit(1))).alias("same_b"),
    )
    met = met.where("n > 1").groupBy("same_a", "same_b", "n", "characters").agg(F.min("band").alias("band"))
    parts = F.ceil(F.greatest(F.col("n") / BLOCK_LINES, F.col("characters") / BLOCK_CHARACTERS)).cast("int")
    blocks = shared.join(met.select("band", parts.alias("parts")), "band")
    mine = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    blocks = blocks.select("key", "band", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    blocks = blocks.select("key", F.xxhash64("band", F.least("mine", "other"), F.greatest("mine", "other")).alias("block"))
    compared = texts.join(blocks, "key").select("key", "block", "line").repartition("block").sortWithinPartitions("block", "key")
    return connected_components(compared.mapInArrow(partial(_link_rows, least=least), "a long, b long"))


def repeated_lines(documents: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """(doc_id, repeated_places): the lines of each document that repeat an earlier one, counted from 0.

    The first line of a component, by doc_id and place, stays. Lines of white
    space alone never count as repeated. Documents without repeated lines are
    left out, as are rows without doc_id or text.
    """
    lines = documents.where("doc_id is not null and text is not null").select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    lines = lines.where(F.btrim("line", F.lit(" \t\r\x0b\f")) != "").withColumn("key", F.xxhash64("line"))
    groups = similar_lines(lines, least)

    places = lines.select("key", "doc_id", "place")
    firsts = places.groupBy("key").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("times"))
    firsts = stored(firsts.join(groups.withColumnRenamed("node", "key"), "key", "left").where("times > 1 or root is not null"), "line-groups")
    of_group = firsts.where("root is not null").groupBy("root").agg(F.min("first").alias("group_first"))
    kept = firsts.join(of_group, "root", "left").select("key", F.coalesce("group_first", "first").alias("kept"))
    again = places.join(kept, "key").where(F.struct("doc_id", "place") != F.col("kept"))
    return again.groupBy("doc_id").agg(F.collect_set("place").alias("repeated_places"))


def remove_repeated_lines(documents: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``documents`` with only the first of each group of equal or similar lines, all columns kept.

    A text whose every line repeats becomes empty; null texts, and rows
    without doc_id, stay as they are. Rows that repeat a doc_id lose the same
    places. An ``n_chars`` column is brought up to date.
    """
    gone = repeated_lines(documents, least).withColumnRenamed("doc_id", "repeating_id")
    own, id_ = F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("own"), documents["doc_id"].alias("own_id")
    joined = documents.select(own, id_).join(gone.hint("merge"), F.col("own_id") == F.col("repeating_id"), "left")
    text, places = F.col("own.text"), F.col("repeated_places")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(places, i)), "\n")
    changes = {"text": F.when(places.isNull(), text).otherwise(left)}
    if "n_chars" in documents.columns:
        n_chars = F.when(places.isNull(), F.col("own.n_chars")).otherwise(F.length(left))
        changes["n_chars"] = n_chars.cast(documents.schema["n_chars"].dataType)
    return joined.select(*[changes.get(c, F.col("own").getField(c)).alias(c) for c in documents.columns])
