"""The tree of all beginnings of conversations, with what is known of each beginning.

Every beginning has a key: hashes of its turns and their places, combined, so
a longer beginning's key follows from a shorter one's. Each task builds a
z-fast trie of the conversations it holds. The trie stores compacted nodes
only, by the key at the depth of their range that is divisible by the highest
power of two, and finds where a conversation leaves the tree in a number of
lookups that grows with the logarithm of its length. The tasks' tries are then
expanded to one row per beginning and added up by key, so conversations may
lie in any task, whatever they share.

Long conversations are cut into segments, which hang on the key of all turns
before them. Nothing grows with the length of a conversation, or with the
number of conversations that share a turn, but numbers of rows.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.llm.tables import stored
from salesmart.operators.ordering import number_rows

#: Turns of a conversation that one row holds at most.
SEGMENT = 1 << 14
#: Turns after which a task hands over its trie and begins a new one.
TASK_TURNS = 500_000
#: Ids that are written to one piece of the text that is hashed.
PIECE_IDS = 10_000
#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

KEY_BYTES = 16
_NOTHING = hashlib.sha256(b"").hexdigest()


class Node:
    """A run of beginnings that the same conversations share: the depths from ``low`` + 1 to ``high``.

    ``path`` holds the keys of a conversation that passes here, and ``words``
    the words of its turns, both from depth ``base`` on.
    """

    __slots__ = ("above", "low", "high", "base", "path", "words", "members", "smallest")

    def __init__(self, above: "Node | None", low: int, high: int, base: int, path: bytes, words: np.ndarray):
        self.above, self.low, self.high, self.base, self.path, self.words = above, low, high, base, path, words
        self.members, self.smallest = 0, None

    def key(self, depth: int) -> bytes:
        return _key(self.path, depth - self.base)

    def count(self, members: int, smallest: int | None) -> None:
        if members:
            self.members += members
            self.smallest = smallest if self.smallest is None else min(self.smallest, smallest)


def _key(path: bytes, i: int) -> bytes:
    return path[KEY_BYTES * i : KEY_BYTES * (i + 1)]


def handle_depth(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """Compacted nodes by handle, for conversations given as the keys of their beginnings."""

    def __init__(self):
        self.nodes: list[Node] = []
        self.handles: dict[bytes, Node] = {}
        #: Nodes by their first key, to go on from the node above, and tops by the key that they begin with.
        self.firsts: dict[bytes, Node] = {}
        self.tops: dict[bytes, Node] = {}

    def insert(self, paths: dict[tuple[int, bytes], tuple[np.ndarray, int, int]]) -> None:
        """Add a batch: for each (base, path) its turns' words, the number of such conversations and the smallest id."""
        for (base, path), (words, members, smallest) in paths.items():
            end = base + len(path) // KEY_BYTES - 1
            top = self.tops.get(path[:KEY_BYTES])
            if top is None:
                top = self.tops[path[:KEY_BYTES]] = Node(None, base - 1, base, base, path, words)
                self.nodes.append(top)
            node, depth = self.exit_of(top, path, end)
            if depth < node.high:
                node = self._split(node, depth)
            if depth < end:
                node = self._add(Node(node, depth, end, base, path, words))
            node.count(members, smallest)

    def exit_of(self, top: Node, path: bytes, end: int) -> tuple[Node, int]:
        """The node in whose range a conversation leaves the trie, and the depth of the last beginning they share."""
        node, low, high, base = top, top.high, end, top.base
        while low < high:
            depth = handle_depth(low, high)
            found = self.handles.get(_key(path, depth - base))
            if found is None:
                high = depth - 1
            elif found.high <= end and found.key(found.high) == _key(path, found.high - base):
                node, low = found, found.high
            else:
                return found, self._shared(found, path, depth, end)
        if node.high < end:
            found = self.firsts.get(_key(path, node.high + 1 - base))
            if found is not None:
                return found, self._shared(found, path, node.high + 1, end)
        return node, node.high

    @staticmethod
    def _shared(node: Node, path: bytes, known: int, end: int) -> int:
        """The last depth of a node's range at which a path has the same key; they agree at ``known``."""
        most = min(node.high, end)
        while known < most:
            middle = (known + most + 1) // 2
            if node.key(middle) == _key(path, middle - node.base):
                known = middle
            else:
                most = middle - 1
        return known

    def _add(self, node: Node) -> Node:
        self.nodes.append(node)
        self.firsts[node.key(node.low + 1)] = node
        self.handles[node.key(handle_depth(node.low, node.high))] = node
        return node

    def _split(self, node: Node, depth: int) -> Node:
        """Cut a node's range after ``depth``; returns the new node that holds the upper part."""
        del self.handles[node.key(handle_depth(node.low, node.high))]
        upper = self._add(Node(node.above, node.low, depth, node.base, node.path, node.words))
        node.above, node.low = upper, depth
        self.firsts[node.key(depth + 1)] = node
        self.handles[node.key(handle_depth(depth, node.high))] = node
        return upper

    def expanded(self) -> Iterator[tuple]:
        """A row per beginning: key, depth, words of its last turn, members, smallest, and keys 1, 2, 4, ... turns above.

        The top of a segment belongs to the segment before it and gives no
        row, but for the beginning without turns.
        """
        for node in sorted(self.nodes, key=lambda x: -x.high):
            if node.above is not None:
                node.above.count(node.members, node.smallest)
            for depth in range(node.low + 1, node.high + 1):
                if depth > node.base or not depth:
                    steps = [1 << i for i in range((depth - node.base).bit_length())]
                    words = int(node.words[depth - node.base - 1]) if depth else 0
                    yield node.key(depth), depth, words, node.members, node.smallest, [node.key(depth - s) for s in steps]


_NODES = "key binary, depth long, words long, n_convs long, conv_id long, above array<binary>"
_ARROW_NODES = pa.schema([
    ("key", pa.binary()), ("depth", pa.int64()), ("words", pa.int64()), ("n_convs", pa.int64()), ("conv_id", pa.int64()),
    ("above", pa.list_(pa.binary())),
])


def _build_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie, turns = ZFastTrie(), 0
    for batch in batches:
        paths: dict[tuple[int, bytes], tuple[np.ndarray, int, int]] = {}
        for conv, base, start, codes, words in zip(*(batch.column(x) for x in ("conv_id", "base", "start", "codes", "words"))):
            keys = np.concatenate([start.values.to_numpy(), codes.values.to_numpy()]).reshape(-1, 2)
            path = np.bitwise_xor.accumulate(keys, axis=0).astype(">i8").tobytes()
            conv, at = conv.as_py(), (base.as_py(), path)
            counts, members, smallest = paths.get(at) or (words.values.to_numpy(), 0, conv)
            paths[at] = counts, members + 1, min(smallest, conv)
            turns += len(keys)
        trie.insert(paths)
        if turns > TASK_TURNS:
            yield from _rows(trie)
            trie, turns = ZFastTrie(), 0
    yield from _rows(trie)


def _rows(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    for row in trie.expanded():
        rows.append(row)
        if len(rows) == 10_000:
            yield pa.RecordBatch.from_pylist([dict(zip(_ARROW_NODES.names, x)) for x in rows], _ARROW_NODES)
            rows = []
    yield pa.RecordBatch.from_pylist([dict(zip(_ARROW_NODES.names, x)) for x in rows], _ARROW_NODES)


def key_of(a: Column, b: Column) -> Column:
    """The key that two 64-bit hashes make."""
    return F.to_binary(F.concat(*[F.lpad(F.hex(x), 16, "0") for x in (a, b)]), F.lit("hex"))


def placed_turns(turns: DataFrame, *more: str) -> DataFrame:
    """conv_id, the columns ``more`` and each turn's place in its conversation, from 1.

    Turns are ordered by turn, null first; ties by role and text, which count
    as empty where null. Rows are dealt by ranges of this order, so a
    conversation of any length is numbered by many tasks.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"), *more,
    )
    numbered = number_rows(rows, ["conv_id", "turn", "a", "b"], "row")
    first = numbered.groupBy("conv_id").agg(F.min("row").alias("first"))
    place = (F.col("row") - F.col("first") + 1).alias("place")
    return numbered.join(first, "conv_id").select("conv_id", place, "a", "b", "words", *more)


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None, segment: int = SEGMENT) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), and the empty one.

    ``conversations`` may list further ids (conv_id), which have no turns.
    Null roles and texts count as empty; rows without conv_id are left out.
    Two turns are the same if role and text are.

    Columns: conv_id (smallest member, a member being a conversation that
    begins so), depth (turns), parent_conv_id (null for the empty beginning),
    n_convs (members), n_children, n_leaves (beginnings below, or this one,
    that none continues), saved_tokens (over this beginning and all below, the
    members but one times the words of the last text) and ends_sha256 (of the
    ids, ascending and comma-joined, of conversations that end here). Without
    conversations there are no rows.
    """
    placed = placed_turns(turns).select(
        "conv_id", "place", F.floor((F.col("place") - 1) / segment).alias("segment"), "words",
        F.xxhash64("place", "a").alias("a"), F.xxhash64("place", "b").alias("b"),
    )
    placed = stored(placed, "turns")
    part = placed.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(F.struct("place", "a", "b", "words"))).alias("turns"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")
    )
    before = W.partitionBy("conv_id").orderBy("segment").rowsBetween(W.unboundedPreceding, -1)
    start = F.array(*[F.coalesce(F.bit_xor(x).over(before), F.lit(0)) for x in ("a", "b")])
    segments = part.select(
        "conv_id", (F.col("segment") * segment).alias("base"), start.alias("start"),
        F.flatten(F.transform("turns", lambda x: F.array(x["a"], x["b"]))).alias("codes"), F.col("turns.words").alias("words"),
    )
    ends = placed.groupBy("conv_id").agg(key_of(F.bit_xor("a"), F.bit_xor("b")).alias("key"))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        silent = silent.join(ends.select("conv_id"), "conv_id", "left_anti")
        none = F.array().cast("array<long>")
        segments = segments.union(silent.select("conv_id", F.lit(0).cast("long"), F.array(F.lit(0).cast("long"), F.lit(0).cast("long")), none, none))
        ends = ends.union(silent.select("conv_id", key_of(F.lit(0), F.lit(0))))

    found = segments.mapInArrow(_build_tries, _NODES)
    nodes = stored(
        found.groupBy("key").agg(
            F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
            F.first("words").alias("words"), F.first("above").alias("above"),
        ),
        "prefixes",
    )
    below = nodes.where("depth > 0").groupBy(F.get("above", F.lit(0)).alias("key")).agg(F.count("*").alias("n_children"))
    counted = stored(nodes.join(below, "key", "left").fillna(0, ["n_children"]), "prefixes")
    parents = counted.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    rows = counted.withColumn("parent", F.when(F.col("depth") > 0, F.get("above", F.lit(0)))).drop("above", "words")
    return (
        rows.join(parents, "parent", "left")
        .join(_subtree_sums(counted, segment), "key")
        .join(_digests(ends), "key", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256"),
        )
    )


def _subtree_sums(nodes: DataFrame, segment: int) -> DataFrame:
    """key, n_leaves and saved_tokens, summed over each beginning and all below it.

    In round i every beginning's sum covers the 2^i depths from its own on
    and is added to that of the beginning 2^i turns above, so the rounds grow
    with the logarithm of the depth. Segments are summed from the deepest one
    up, as a segment's tops add to the last beginnings of the one above.
    """
    names = ("n_leaves", "saved_tokens")
    saved = ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    own = nodes.select("key", "depth", "above", (F.col("n_children") == 0).cast("long").alias("n_leaves"), saved)
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    done, carried = None, None

    def plus(rows: DataFrame, more: DataFrame) -> DataFrame:
        more = more.groupBy("to").agg(*[F.sum(x).alias(f"more_{x}") for x in names]).withColumnRenamed("to", "key")
        return rows.join(more, "key", "left").select("key", "depth", "above", *[(F.col(x) + F.coalesce(f"more_{x}", F.lit(0))).alias(x) for x in names])

    for i in reversed(range(max(0, deepest - 1) // segment + 1)):
        base = i * segment
        rows = own.where(F.col("depth").between(base + 1 if i else 0, base + segment))
        rows = rows if carried is None else plus(rows, carried)
        for k in range(min(segment, deepest - base).bit_length()):
            # In later segments, the way up ends below the top, which belongs to the segment above.
            reach = F.col("depth") - (1 << k) >= (base + 1 if i else 0)
            rows = stored(rows, "sums")
            rows = plus(rows, rows.where(reach).select(F.get("above", F.lit(k)).alias("to"), *names))
        rows = stored(rows, "sums")
        carried = rows.where(F.col("depth") == base + 1).select(F.get("above", F.lit(0)).alias("to"), *names)
        done = rows if done is None else done.union(rows)
    return done.select("key", *names)


def _digests(ends: DataFrame) -> DataFrame:
    """For each key of ``ends`` (conv_id, key), the SHA-256 of its ids, ascending and comma-joined.

    Ids are dealt by ranges and joined to pieces of text where they lie; the
    task that hashes a key reads its pieces one after the other.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()
            cuts = [0, *[i for i in range(1, len(keys)) if keys[i] != keys[i - 1]], len(keys)]
            cuts = sorted({*cuts, *range(0, len(keys), PIECE_IDS)})
            parts = [(keys[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*parts), (pa.binary(), pa.int64(), pa.string()))], ["key", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if key == now:
                    digest.update(b"," + ids.encode())
                    continue
                if now is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = key, hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        if now is not None:
            yield _digest_rows([(now, digest.hexdigest())])

    dealt = ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").select("key", "conv_id")
    found = dealt.mapInArrow(pieces, "key binary, first long, ids string")
    found = found.repartition("key").sortWithinPartitions("key", "first").select("key", "ids")
    return found.mapInArrow(digests, "key binary, ends_sha256 string")


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in rows], pa.binary()), pa.array([x[1] for x in rows], pa.string())], ["key", "ends_sha256"])
