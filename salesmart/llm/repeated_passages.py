"""Removing passages that already occur earlier in a collection of documents.

Any two places that share 20 words also share a ten-word block that starts at
a multiple of ten in one of them. So only such non-overlapping blocks are
indexed, and every rolling ten-word window of every document is probed against
them. Hits are anchors: around them, 20-word windows are compared across
documents, and runs of repeated windows make up the maximal exact repeats.

Documents are dealt into packets of a few megabytes. A packet sends hashes as
packed arrays to the part of the index that owns them and gets bits or
positions back, so the text itself is shuffled once, whatever repeats.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import text_bytes
from salesmart.llm.words import Words, in_slices, text_windows

#: Words of the shortest passage that counts as repeated.
WINDOW = 20
#: Bytes of text in a packet, and in the documents whose hashes one part of the index holds, about.
PACKET_BYTES, INDEX_BYTES = 4 << 20, 12 << 20


class Packet:
    """The documents of one packet in order of doc_id, and the hashes of their windows."""

    def __init__(self, table: pa.Table, size: int):
        self.table = table.sort_by([("doc_id", "ascending")]).combine_chunks()
        self.parts = [
            Words(part.column("text")) for batch in self.table.to_batches() for part in in_slices(batch, "text")
        ]
        first, place, found, self.n_words = [], [], [], 0
        for words in self.parts:
            start, hashes = text_windows(words, words.hashes(), size)
            first.append(start + self.n_words)
            place.append(start - words.text_word[words.text_of_word()[start]])
            found.append(hashes)
            self.n_words += len(words)
        none = np.zeros(0, np.int64)
        #: Index in the packet of each window's first word, its index in the document, and the window's hash.
        self.first = np.concatenate([none, *first])
        self.place = np.concatenate([none, *place])
        self.hashes = np.concatenate([none.astype(np.uint64), *found])

    def doc_ids(self, word: np.ndarray) -> np.ndarray:
        """The doc_id (the largest number where it is null) of each word index."""
        ids = pc.fill_null(self.table["doc_id"], 2**63 - 1).to_numpy()
        ends = np.cumsum(np.concatenate([p.per_text() for p in self.parts]))
        return ids[np.searchsorted(ends, word, "right")]


def _owners(sorted_hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where the hashes of each part of the index begin; parts own equal ranges of hash values."""
    bounds = [np.uint64(i * 2**64 // parts) for i in range(parts)]
    return np.append(np.searchsorted(sorted_hashes, np.array(bounds, dtype=np.uint64)), len(sorted_hashes))


def _pack(ascending: np.ndarray) -> bytes:
    """Differences in byte planes: mostly zeros, which the shuffle's compression removes."""
    return np.diff(ascending, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel())


PROBES = "owner int, packet int, hashes binary, blocks binary, several binary"


def _probe(table: pa.Table, parts: int, half: int) -> pa.Table:
    """Each distinct rolling window of a packet: whether it is an indexed block here, and whether it repeats here."""
    packet = Packet(table, half)
    distinct, inverse, count = np.unique(packet.hashes, return_inverse=True, return_counts=True)
    block = np.zeros(len(distinct), dtype=bool)
    block[inverse[packet.place % half == 0]] = True
    at = _owners(distinct, parts)
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(at, at[1:])) if b > a]
    return pa.table(
        {
            "owner": pa.array([i for i, _, _ in rows], pa.int32()),
            "packet": pa.array([table["packet"][0].as_py()] * len(rows), pa.int32()),
            # Half of the hash is enough to find anchors; whole windows are compared afterwards.
            "hashes": pa.array([distinct[a:b].astype(np.uint32).tobytes() for _, a, b in rows], pa.binary()),
            "blocks": pa.array([np.packbits(block[a:b]).tobytes() for _, a, b in rows], pa.binary()),
            "several": pa.array([np.packbits(count[a:b] > 1).tobytes() for _, a, b in rows], pa.binary()),
        }
    )


def _bits(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=n).view(bool)


def _find_anchors(table: pa.Table) -> pa.Table:
    """Which probed windows are an indexed block somewhere and occur at a second place."""
    hashes = [np.frombuffer(x, np.uint32) for x in table["hashes"].to_pylist()]
    sizes = [len(x) for x in hashes]
    distinct, inverse, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    anchor, several = np.zeros(len(distinct), bool), count > 1
    for name, flags in (("blocks", anchor), ("several", several)):
        marked = np.concatenate([_bits(x, n) for x, n in zip(table[name].to_pylist(), sizes)])
        flags[inverse[marked]] = True
    found = np.split((anchor & several)[inverse], np.cumsum(sizes)[:-1])
    return pa.table(
        {"packet": table["packet"], "owner": table["owner"], "anchors": pa.array([np.packbits(x).tobytes() for x in found], pa.binary())}
    )


WINDOWS = "owner int, packet int, hashes binary, doc_ids binary, places binary"


def _extend(table: pa.Table, anchors: pa.Table, parts: int, size: int) -> pa.Table:
    """The whole windows around a packet's anchors: the first of each kind, and places already known to repeat."""
    half = size // 2
    empty = pa.table({name: pa.array([], kind) for name, kind in zip(
        ("owner", "packet", "hashes", "doc_ids", "places"), (pa.int32(), pa.int32(), *[pa.binary()] * 3))})
    if not len(table) or not len(anchors):
        return empty
    packet = Packet(table, half)
    distinct, inverse = np.unique(packet.hashes, return_inverse=True)
    at, anchor = _owners(distinct, parts), np.zeros(len(distinct), bool)
    for owner, bits in zip(anchors["owner"].to_pylist(), anchors["anchors"].to_pylist()):
        anchor[at[owner] : at[owner + 1]] = _bits(bits, at[owner + 1] - at[owner])
    marked = np.zeros(packet.n_words + size + 1, dtype=np.int64)
    marked[packet.first[anchor[inverse]] + 1] = 1
    marked = np.cumsum(marked)

    whole = Packet(table, size)
    near = marked[whole.first + size - half + 1] > marked[whole.first]
    first, hashes = whole.first[near], whole.hashes[near]
    distinct, index = np.unique(hashes, return_index=True)
    again = np.ones(len(first), dtype=bool)
    again[index] = False
    doc_ids, at = whole.doc_ids(first), _owners(distinct, parts)
    rows = [(parts, b"", b"", _pack(first[again]))] if again.any() else []
    for owner, (a, b) in enumerate(zip(at, at[1:])):
        if b > a:
            ordered = np.sort(index[a:b])
            rows.append((owner, hashes[ordered].tobytes(), _pack(doc_ids[ordered]), _pack(first[ordered])))
    number = table["packet"][0].as_py()
    return pa.table(
        {
            # What is known to repeat needs no comparison; it passes through any part of the index.
            "owner": pa.array([number % parts if r[0] == parts else r[0] for r in rows], pa.int32()),
            "packet": pa.array([number] * len(rows), pa.int32()),
            **{name: pa.array([r[i] for r in rows], pa.binary()) for i, name in enumerate(("hashes", "doc_ids", "places"), 1)},
        }
    )


def _find_repeats(table: pa.Table) -> pa.Table:
    """The places whose window occurs in a document with a smaller doc_id, or repeats inside its packet."""
    columns = [table[name].to_pylist() for name in ("hashes", "doc_ids", "places")]
    hashes = [np.frombuffer(x, np.uint64) for x in columns[0]]
    doc_ids = np.concatenate([_unpack(x) for x in columns[1]])
    _, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
    earliest = np.full(inverse.max(initial=-1) + 1, 2**63 - 1)
    np.minimum.at(earliest, inverse, doc_ids)
    later = np.split(doc_ids > earliest[inverse], np.cumsum([len(x) for x in hashes])[:-1])
    places = [_pack(_unpack(p)[late]) if len(late) else p for p, late in zip(columns[2], later)]
    return pa.table({"packet": table["packet"], "places": pa.array(places, pa.binary())})


RESULT = "doc_id long, n_words long, n_removed long, text string"


def _remove(table: pa.Table, repeats: pa.Table, size: int) -> pa.Table:
    """Each document's words outside repeated windows, joined by one space."""
    names = ["doc_id", "n_words", "n_removed", "text"]
    if not len(table):
        return pa.table({n: pa.array([], t) for n, t in zip(names, (pa.int64(), pa.int64(), pa.int64(), pa.string()))})
    packet = Packet(table, size)
    covered = np.zeros(packet.n_words + 1, dtype=np.int64)
    for places in repeats["places"].to_pylist():
        first = _unpack(places)
        np.add.at(covered, first, 1)
        np.add.at(covered, first + size, -1)
    removed, n_words, n_removed, texts, done = np.cumsum(covered) > 0, [], [], [], 0
    for words in packet.parts:
        gone = removed[done : done + len(words)]
        done += len(words)
        total = np.concatenate([[0], np.cumsum(gone)])
        n_words.append(words.per_text())
        n_removed.append(total[words.text_word[1:]] - total[words.text_word[:-1]])
        start, end = words.start[~gone], words.end[~gone]
        edges = np.zeros(len(words.data) + 1, dtype=np.int8)
        edges[start] += 1
        edges[end + 1] -= 1  # with the one byte that follows a word, made a space
        keep = np.cumsum(edges[:-1], dtype=np.int8).view(bool)
        data = words.data.copy()
        data[end] = 0x20
        bounds = np.concatenate([[0], np.cumsum(keep)])[words.text_byte]
        data = data[keep].tobytes()
        texts += [data[a : max(a, b - 1)] for a, b in zip(bounds, bounds[1:])]
    columns = [packet.table["doc_id"], np.concatenate(n_words), np.concatenate(n_removed), pa.array(texts, pa.binary()).cast(pa.string())]
    return pa.table(dict(zip(names, columns)))


def remove_repeated_passages(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """Remove every word covered by a window of ``size`` words that starts earlier in the collection too.

    ``documents`` needs doc_id and text; words are separated by ASCII white
    space and compared unchanged. "Earlier" means a smaller doc_id, or an
    earlier start in the same document, judged on the texts as given. Returns
    one row per row of ``documents``: doc_id, n_words, n_removed and text, the
    remaining words joined by one space.

    A null or empty text has no words and comes back empty. Of rows that
    repeat a doc_id, all but one count as later; rows without doc_id come
    after all others. ``size`` must be even.
    """
    if size % 2:
        raise ValueError("size must be even")
    total = text_bytes(documents)
    packets, parts = total // PACKET_BYTES + 1, total // INDEX_BYTES + 1
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packet = F.pmod(F.xxhash64("doc_id"), F.lit(packets)).cast("int").alias("packet")
    # One exchange carries the texts and serves all three passes over them.
    dealt = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", packet).repartition(tasks, "packet")

    def replies(rows: DataFrame):
        return rows.repartition(tasks, "packet").groupBy("packet")

    probes = dealt.groupBy("packet").applyInArrow(lambda t: _probe(t, parts, size // 2), PROBES)
    anchors = probes.groupBy("owner").applyInArrow(_find_anchors, "packet int, owner int, anchors binary")
    windows = (
        dealt.groupBy("packet").cogroup(replies(anchors)).applyInArrow(lambda a, b: _extend(a, b, parts, size), WINDOWS)
    )
    repeats = windows.groupBy("owner").applyInArrow(_find_repeats, "packet int, places binary")
    return dealt.groupBy("packet").cogroup(replies(repeats)).applyInArrow(lambda a, b: _remove(a, b, size), RESULT)
