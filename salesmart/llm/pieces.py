"""Encoding texts as SentencePiece pieces and back, with the N best segmentations.

A text's possible segmentations form a lattice of pieces. A forward Viterbi
pass finds the best score of reaching each place. A backward A* search from the
end uses these scores as its estimate of what remains; since they are exact,
the first N complete paths it finds are the N best. No piece runs across the
beginning of a word, so words are segmented one by one and remembered.
"""

import heapq
import math
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import in_slices

SPACE = "▁"
#: Segmentations per text, and words that a worker remembers from earlier texts.
BEST, REMEMBERED = 4, 300_000
#: Words of one length are segmented together from this number on, at most so many at once, up to this length.
FEWEST_TOGETHER, MOST_TOGETHER, LONGEST_TOGETHER = 16, 100_000, 48
#: How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Leading bits of a hash that a first, cheap test for being a piece looks at.
FILTER_BITS = 20

# Powers of an odd number and of its inverse modulo 2^64, from the power 0 on, for hashing parts of words.
_POWERS, _INVERSE = (
    np.cumprod(np.append(np.uint64(1), np.full(255, base, np.uint64)))
    for base in (0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64))
)


class Pieces:
    """The pieces of a SentencePiece model with their scores.

    Models of the BPE type store merge ranks instead of log-probabilities;
    a piece of rank r then counts as having a probability in proportion to
    1 / (r + 2), as word frequencies roughly do.
    """

    def __init__(self, texts: list[str], scores: list[float], byte_ids: list[int], unknown_id: int):
        self.texts, self.byte_ids, self.unknown_id = texts, byte_ids, unknown_id
        if scores and min(scores) < -1000:
            scores = [-math.log(2 - x) for x in scores]
        self.known = {text: (score, _packed([i])) for i, (text, score) in enumerate(zip(texts, scores)) if text}
        self.unknown_score = min((score for score, _ in self.known.values()), default=0.0) - UNKNOWN_PENALTY
        self.longest = max(map(len, self.known), default=1)
        if any(SPACE in text.lstrip(SPACE) or "\n" in text[:-1] or "\n" in text[1:] for text in self.known):
            raise ValueError("a piece runs across a space or line feed")
        #: Every proper ending of a piece; a longer piece can only end where one of these does.
        self.tails = {text[i:] for text in self.known for i in range(1, len(text))}
        #: The place of each remembered word in the arrays that follow: where its ids begin, its score, and what its
        #: second best segmentation costs.
        self.words: dict[str, int] = {}
        self.forget()
        self.ranked: dict[str, list[tuple[float, tuple[int, ...]]]] = {}

    @classmethod
    def load(cls, path: str) -> "Pieces":
        """Read the pieces of a model file; control, byte and unknown pieces are never matched in text."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        byte_ids = [i for i in ids if model.is_byte(i)]
        return cls(["" if s else model.id_to_piece(i) for i, s in zip(ids, special)], [model.get_score(i) for i in ids], byte_ids, model.unk_id())

    def forget(self) -> None:
        self.words.clear()
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)
        self.scores, self.costs = np.zeros((2, 0))

    def segment(self, word: str) -> tuple[bytes, float, float]:
        """The best segmentation of a word: ids as 32-bit integers, score, and what the second best costs."""
        known, tails = self.known, self.tails
        best, second, back, pieces = [0.0], [-math.inf], [0], [()]
        for end in range(1, len(word) + 1):
            first = runner_up = -math.inf
            begin, chosen = end - 1, None
            for start in range(end - 1, max(end - self.longest, 0) - 1, -1):
                text = word[start:end]
                piece = known.get(text)
                if piece:
                    reached = best[start] + piece[0]
                    if reached > first:
                        runner_up = first if first > second[start] + piece[0] else second[start] + piece[0]
                        first, begin, chosen = reached, start, piece
                    elif reached > runner_up:
                        runner_up = reached
                elif start == end - 1:
                    piece = self.unknown(text)
                    first, runner_up, chosen = best[start] + piece[0], second[start] + piece[0], piece
                if text not in tails:
                    break
            best.append(first)
            second.append(runner_up)
            back.append(begin)
            pieces.append(chosen[1])
        ids, at = [], len(word)
        while at:
            ids.append(pieces[at])
            at = back[at]
        return b"".join(ids[::-1]), best[-1], best[-1] - second[-1]

    @cached_property
    def _hashed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, score and id of each piece, by hash, and whether any piece's hash begins with given bits."""
        rows = sorted((int(_prefix_hashes([text])[-1, 0]), score, ids) for text, (score, ids) in self.known.items())
        ids = np.frombuffer(b"".join([x[2] for x in rows]), np.int32)
        hashes, possible = np.array([x[0] for x in rows], np.uint64), np.zeros(1 << FILTER_BITS, bool)
        possible[hashes >> np.uint64(64 - FILTER_BITS)] = True
        return hashes, np.array([x[1] for x in rows]), ids, possible

    def learn(self, words: set[str]) -> None:
        """Segment and remember many new words at once, those of one length together; see :meth:`segment`."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        parts, rest = [], []
        for length, alike in by_length.items():
            if length > LONGEST_TOGETHER or len(alike) < FEWEST_TOGETHER:
                rest += alike
                continue
            for begin in range(0, len(alike), MOST_TOGETHER):
                some = alike[begin : begin + MOST_TOGETHER]
                covered, *part = self._segment_alike(some, length)
                parts.append(([some[i] for i in np.flatnonzero(covered)], *part))
                rest += [some[i] for i in np.flatnonzero(~covered)]
        if rest:
            ids, scores, costs = zip(*map(self.segment, rest))
            parts.append((rest, np.frombuffer(b"".join(ids), np.int32), np.array([len(x) // 4 for x in ids]), scores, costs))
        self.words.update(zip(chain.from_iterable(x[0] for x in parts), range(len(self.words), len(self.words) + len(words))))
        self.ids, counts, self.scores, self.costs = (
            np.concatenate([old, *(x[i] for x in parts)])
            for i, old in enumerate((self.ids, np.diff(self.starts), self.scores, self.costs), 1)
        )
        self.starts = np.append(0, np.cumsum(counts))

    def _segment_alike(self, words: list[str], length: int) -> tuple[np.ndarray, ...]:
        """Which words have a piece for each of their characters, and these words' ids, numbers of ids, scores and costs."""
        hashes, scores, ids, possible = self._hashed
        sums, n = _prefix_hashes(words), len(words)
        best, second = np.full((2, length + 1, n), -np.inf)
        best[0] = 0
        back, piece = np.zeros((2, length + 1, n), np.int32)
        covered = np.ones(n, bool)
        for end in range(1, length + 1):
            # From the shortest piece to the longest, as segment() does: of equal scores, the first one stays.
            for start in range(end - 1, max(end - self.longest, 0) - 1, -1):
                asked = (sums[end] - sums[start]) * _INVERSE[start]
                known = np.flatnonzero(possible[asked >> np.uint64(64 - FILTER_BITS)] & (best[start] > -np.inf))
                asked = asked[known]
                at = np.minimum(np.searchsorted(hashes, asked), len(hashes) - 1)
                found = hashes[at] == asked
                known, at = known[found], at[found]
                if start == end - 1:
                    single = np.zeros(n, bool)
                    single[known] = True
                    covered &= single
                if not len(known):
                    continue
                score = scores[at]
                reached, before = best[start, known] + score, best[end, known]
                second[end, known] = np.maximum(
                    np.minimum(before, reached), np.maximum(second[end, known], second[start, known] + score)
                )
                better = reached > before
                changed = known[better]
                best[end, changed], back[end, changed], piece[end, changed] = reached[better], start, at[better]
        whole = np.flatnonzero(covered)
        at, steps = np.full(len(whole), length, np.int32), [np.zeros(0, np.int32)] * (not len(whole))
        while at.any():
            steps.append(np.where(at > 0, ids[piece[at, whole]], -1))
            at = back[at, whole]
        order = np.array(steps[::-1]).T
        score = best[length, whole]
        return covered, order[order >= 0].astype(np.int32), (order >= 0).sum(axis=-1), score, score - second[length, whole]

    def unknown(self, character: str) -> tuple[float, bytes]:
        """The score and ids of a character that no piece covers: its bytes, if the model has pieces for them."""
        if len(self.byte_ids) != 256:
            return self.unknown_score, _packed([self.unknown_id])
        return self.unknown_score, _packed([self.byte_ids[b] for b in character.encode("utf-8", "surrogatepass")])

    def edges(self, word: str) -> list[list[tuple[int, float, bytes]]]:
        """For each place of a word, the pieces that end there: where they begin, their score and ids."""
        found: list[list[tuple[int, float, bytes]]] = [[]]
        for end in range(1, len(word) + 1):
            starts = range(max(0, end - self.longest), end)
            here = [(start, *self.known[word[start:end]]) for start in starts if word[start:end] in self.known]
            if word[end - 1] not in self.known:
                here.append((end - 1, *self.unknown(word[end - 1])))
            found.append(here)
        return found

    def best_segmentations(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word, best first, as (score, ids)."""
        edges = self.edges(word)
        forward = [0.0]
        for here in edges[1:]:
            forward.append(max(forward[start] + score for start, score, _ in here))
        found: list[tuple[float, tuple[int, ...]]] = []
        # An entry: the negated score of the whole path, the place, a tie-breaker, the score so far, the pieces so
        # far. Of paths that score alike (to six decimals), the one nearest to the beginning goes on first, so
        # that repetitive words don't fan out.
        waiting, serial = [(-round(forward[-1], 6), len(word), 0, 0.0, None)], 0
        while waiting and len(found) < n:
            _, at, _, behind, pieces = heapq.heappop(waiting)
            if not at:
                ids = []
                while pieces:
                    ids.append(pieces[0])
                    pieces = pieces[1]
                found.append((behind, tuple(np.frombuffer(b"".join(ids), np.int32).tolist())))
                continue
            for start, score, piece in edges[at]:
                serial += 1
                whole = -round(forward[start] + score + behind, 6)
                heapq.heappush(waiting, (whole, start, serial, score + behind, (piece, pieces)))
        return found

    def split(self, texts: list[str]) -> list[list[str]]:
        """The words of each text, all of them learned and remembered until the next call, however many they are."""
        found = [_WORDS.findall((" " + text).replace(" ", SPACE)) if text else [] for text in texts]
        distinct = set(chain.from_iterable(found))
        new = distinct.difference(self.words)
        if len(self.words) + len(new) > REMEMBERED:
            self.forget()
            new = distinct
        self.learn(new)
        return found

    def encode(self, words: list[str], n: int = 1) -> tuple[bytes, float, list[tuple[float, list[tuple[int, int, tuple[int, ...]]]]]]:
        """The best ids and score of a text given as words, and its next best segmentations as (score, edits of the best ids).

        The ``n`` best segmentations of a text can only differ in the n - 1
        words whose second-best segmentation costs least. An edit (start,
        length, ids) replaces that part of the best ids.
        """
        if not words:
            return b"", 0.0, []
        at = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        begin, count, costs = self.starts[at], self.starts[at + 1] - self.starts[at], self.costs[at]
        starts = np.append(0, np.cumsum(count))
        data = self.ids[np.repeat(begin - starts[:-1], count) + np.arange(starts[-1])].tobytes()
        total = float(self.scores[at].sum())
        if n < 2:
            return data, total, []
        likely = np.sort(np.argpartition(costs, n - 2)[: n - 1]) if len(costs) >= n else np.arange(len(costs))
        ranked: list[tuple[float, list]] = [(0.0, [])]
        for i in likely:
            choices = self.ranked.get(words[i]) or self.best_segmentations(words[i], n)
            if len(self.ranked) < REMEMBERED:
                self.ranked[words[i]] = choices
            place = int(starts[i]), int(starts[i + 1] - starts[i])
            ranked = heapq.nsmallest(
                n,
                [
                    (loss + choices[0][0] - score, edits + [(*place, ids)] * (k > 0))
                    for loss, edits in ranked
                    for k, (score, ids) in enumerate(choices)
                ],
                key=lambda x: x[0],
            )
        return data, total, [(total - loss, edits) for loss, edits in ranked[1:]]

    @cached_property
    def _bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all pieces after one another, and where each piece's begin."""
        found = [text.replace(SPACE, " ").encode() for text in self.texts]
        for value, i in enumerate(self.byte_ids):
            found[i] = bytes([value])
        return np.frombuffer(b"".join(found), np.uint8), np.append(0, np.cumsum([len(x) for x in found]))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the space that encoding puts before the first word."""
        data, starts = self._bytes
        begin, count = starts[ids], starts[ids + 1] - starts[ids]
        ends = np.cumsum(count)
        places = np.repeat(begin - ends + count, count) + np.arange(count.sum())
        return data[places[1:]].tobytes().decode("utf-8", "replace")


def _prefix_hashes(words: list[str]) -> np.ndarray:
    """For words of one length, the hashes of their first 0, 1, 2, ... characters: a row for each number of characters."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1).T
    sums = np.zeros((len(codes) + 1, len(words)), np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _POWERS[: len(codes), None], axis=0, out=sums[1:])
    return sums


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


_WORDS = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")

RESULT = (
    "doc_id long, ids array<int>, score double, "
    "next_best array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>, decodes boolean"
)
_EDIT = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
_NEXT = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT))]))


def encode_documents(documents: DataFrame, model_path: str, n: int = BEST) -> DataFrame:
    """Encode every text with the pieces of a model: one row per row of ``documents``.

    Columns: doc_id, ids and score of the best segmentation, next_best (the
    following ``n`` - 1, as edits of ids) and decodes (whether decoding ids
    gives the text back). Texts are not normalised, so they come back as they
    are, except that a space-like piece mark (U+2581) comes back as a space.
    A null or empty text has no ids. The model is read by the driver and sent
    to the workers; its size doesn't depend on the texts.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Pieces.load(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for batch in batches:
            for part in in_slices(batch, "text"):
                texts = [x or "" for x in part.column("text").to_pylist()]
                found = [pieces.encode(words, n) for words in pieces.split(texts)]
                ids = np.frombuffer(b"".join([x[0] for x in found]), np.int32)
                ends = np.concatenate([[0], np.cumsum([len(x[0]) // 4 for x in found])]).astype(np.int32)
                more = [
                    [{"score": score, "edits": [dict(zip(("start", "length", "ids"), e)) for e in edits]} for score, edits in x[2]]
                    for x in found
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                        pa.array([x[1] for x in found]),
                        pa.array(more, _NEXT),
                        pa.array([pieces.decode(ids[a:b]) == text for a, b, text in zip(ends, ends[1:], texts)]),
                    ],
                    ["doc_id", "ids", "score", "next_best", "decodes"],
                )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, RESULT)
