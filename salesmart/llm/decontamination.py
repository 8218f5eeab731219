"""Finding and removing training documents that repeat passages of test sets.

The words of each shard of documents get a suffix array: the places where a
test passage could begin, sorted by the words that follow. Every suffix of
every test item is then looked up in it by binary search. This yields the
places that repeat a whole window of test words and, for each test item, its
longest verbatim match. Nothing is shuffled: each shard is read once and the
test words travel to it in blocks of bounded size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import NOT_ALPHANUMERIC, Words, in_slices

#: Consecutive words that count as a repeated passage; a shorter test item counts whole.
WINDOW = 10
#: Words of test items that are held in memory at a time.
BLOCK_WORDS = 1_000_000
#: Pairs of a test suffix and a place repeating it that are held at a time, at most (one suffix excepted).
BLOCK_PAIRS = 1_000_000


class ItemWords:
    """A block of test items as word numbers, with each window-long suffix ready for lookup.

    Numbers follow the order of the vocabulary and start at 1; a suffix key
    is ``WINDOW`` numbers in big-endian bytes, so that comparing keys as
    bytes compares suffixes word by word. Items shorter than a window are
    padded with zeros.
    """

    def __init__(self, items: pa.Table, window: int = WINDOW):
        self.window = window
        words = Words(items["text"].combine_chunks(), NOT_ALPHANUMERIC, lower=True)
        self.vocabulary, numbers = np.unique(words.hashes(), return_inverse=True)
        counts = words.per_text()
        # One zero after each item ends every comparison there.
        self.numbers = np.zeros(len(numbers) + len(counts) + window, dtype=np.uint32)
        self.numbers[np.arange(len(numbers)) + words.text_of_word()] = numbers + 1
        first = words.text_word[:-1] + np.arange(len(counts))
        suffixes = np.maximum(counts - window + 1, np.minimum(counts, 1))
        item = np.repeat(np.arange(len(counts)), suffixes)
        self.start = np.repeat(first - (np.cumsum(suffixes) - suffixes), suffixes) + np.arange(len(item))
        self.item_start = first[item]
        self.item_ids, number = np.unique(items["item_id"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        self.item = number[item]
        self.length = np.minimum(counts, window)[item]
        self.keys = suffix_keys(self.numbers, self.start, self.length, window)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers of hashed words, 0 for words that no item has."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), dtype=np.uint32)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(np.uint32)


def suffix_keys(numbers: np.ndarray, start: np.ndarray, length: np.ndarray | int, window: int) -> np.ndarray:
    """The next ``window`` word numbers from each start as one comparable byte string, zero beyond ``length``."""
    steps = np.arange(window)
    key = np.where(steps < np.reshape(length, (-1, 1)), numbers[start[:, None] + steps], 0)
    return np.ascontiguousarray(key.astype(">u4")).view(f"S{4 * window}").ravel()


class Shard:
    """The suffix array of a run of documents, over the places where a test passage may begin."""

    def __init__(self, words: Words, hashes: np.ndarray, test: ItemWords):
        window, texts = test.window, words.per_text()
        # A zero after each document, as in the test items.
        self.numbers = np.zeros(len(words) + len(texts) + window, dtype=np.uint32)
        self.place = np.arange(len(words)) + words.text_of_word()
        self.numbers[self.place] = test.number(hashes)
        known = np.concatenate([[0], np.cumsum(self.numbers > 0)])
        self.suffixes = {}
        for length in np.unique(test.length):
            at = np.arange(len(self.numbers) - window)
            at = at[known[at + length] - known[at] == length]
            keys = suffix_keys(self.numbers, at, int(length), window)
            order = np.argsort(keys, kind="stable")
            self.suffixes[length] = at[order], keys[order]

    def repeated(self, test: ItemWords) -> tuple[np.ndarray, np.ndarray]:
        """(place, length) of every repeated window, each distinct one looked up once."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for length, (at, keys) in self.suffixes.items():
            asked = np.unique(test.keys[test.length == length])
            low, high = np.searchsorted(keys, asked, "left"), np.searchsorted(keys, asked, "right")
            edges = np.bincount(low, minlength=len(at) + 1) - np.bincount(high, minlength=len(at) + 1)
            place = at[np.cumsum(edges)[:-1] > 0]
            found.append((place, np.full(len(place), length, np.int64)))
        return tuple(np.concatenate(x) for x in zip(*found))

    def matches(self, test: ItemWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(test suffix, place) where a match begins, by binary search for each test suffix, in bounded blocks.

        Pairs that only continue a match from the word before are left out.
        """
        for length, (at, keys) in self.suffixes.items():
            asked = np.flatnonzero(test.length == length)
            low = np.searchsorted(keys, test.keys[asked], "left")
            count = np.searchsorted(keys, test.keys[asked], "right") - low
            asked, low, count = asked[count > 0], low[count > 0], count[count > 0]
            cuts = np.flatnonzero(np.diff(np.cumsum(count) // BLOCK_PAIRS)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(asked)]):
                begin = np.cumsum(count[a:b]) - count[a:b]
                suffix = np.repeat(asked[a:b], count[a:b])
                place = at[np.repeat(low[a:b] - begin, count[a:b]) + np.arange(len(suffix))]
                # A zero stands before each text but the first of all, where index -1 is a zero too.
                mine = test.numbers[test.start[suffix] - 1]
                new = (mine == 0) | (mine != self.numbers[place - 1])
                yield suffix[new], place[new]


def match_lengths(test: ItemWords, shard: Shard, suffix: np.ndarray, place: np.ndarray) -> np.ndarray:
    """How many words each test suffix and place have in common from there on."""
    length = test.length[suffix].astype(np.int64)
    going = np.arange(len(suffix))
    while len(going):
        mine = test.numbers[test.start[suffix[going]] + length[going]]
        going = going[(mine > 0) & (mine == shard.numbers[place[going] + length[going]])]
        length[going] += 1
    return length


RESULT = (
    "doc_id long, n_words long, n_hit long, item_ids array<string>, "
    "longest array<struct<item_id: string, item_word: int, doc_word: int, words: int>>"
)


def longest_matches(test: ItemWords, shard: Shard, text_start: np.ndarray) -> np.ndarray:
    """Per text and test item with a repeated window, the longest match: rows of text, item, length, place, suffix.

    Of equally long matches the first place in the text counts, then the first in the item.
    """
    best = np.zeros((5, 0), dtype=np.int64)
    for suffix, place in shard.matches(test):
        text = np.searchsorted(text_start, place, "right") - 1
        rows = np.stack([text, test.item[suffix], match_lengths(test, shard, suffix, place), place, suffix])
        rows = np.concatenate([best, rows], axis=1)
        rows = rows[:, np.lexsort((rows[4], rows[3], -rows[2], rows[1], rows[0]))]
        new = np.ones(rows.shape[1], dtype=bool)
        new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        best = rows[:, new]
    return best.T


def _search(batches: Iterator[pa.RecordBatch], blocks: list) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in in_slices(batch, "text"):
            words = Words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
            hashes, n = words.hashes(), len(part)
            hit = np.zeros(len(words) + n + 1, dtype=np.int64)
            longest: list[dict] = [{} for _ in range(n)]
            begin = words.text_word[:-1] + np.arange(n)
            for block in blocks:
                test = block.value
                shard = Shard(words, hashes, test)
                place, length = shard.repeated(test)
                if not len(place):
                    continue
                np.add.at(hit, place, 1)
                np.add.at(hit, place + length, -1)
                for text, item, size, at, suffix in longest_matches(test, shard, begin).tolist():
                    name = str(test.item_ids[item])
                    if name not in longest[text] or longest[text][name][3] < size:
                        longest[text][name] = name, int(test.start[suffix] - test.item_start[suffix]), int(at - begin[text]), size
            covered = np.concatenate([[0], np.cumsum(np.cumsum(hit) > 0)])
            counts = words.per_text()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(covered[begin + counts] - covered[begin], pa.int64()),
                    pa.array([sorted(found) for found in longest], pa.list_(pa.string())),
                    pa.array(
                        [[dict(zip(("item_id", "item_word", "doc_word", "words"), x)) for x in found.values()] for found in longest],
                        pa.list_(
                            pa.struct(
                                [("item_id", pa.string()), ("item_word", pa.int32()), ("doc_word", pa.int32()), ("words", pa.int32())]
                            )
                        ),
                    ),
                ],
                ["doc_id", "n_words", "n_hit", "item_ids", "longest"],
            )


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[pa.Table]:
    """The distinct test items in runs of a bounded number of words (one item at least)."""
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("string"), "text")
    held, size = [], 0
    for row in items.distinct().toLocalIterator():
        held.append(row.asDict())
        size += len(row["text"]) // 4 + 1
        if size >= block_words:
            yield pa.Table.from_pylist(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_pylist(held)


def repeated_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Which documents repeat passages of which test items, how much of them, and the longest matches.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text. Words
    are runs of digits, letters and characters beyond ASCII, with A-Z in lower
    case. A passage is ``window`` consecutive words of an item, or the whole
    of a shorter item. Returns one row per row of ``documents``: doc_id,
    n_words, n_hit (words inside a repeated passage), item_ids (sorted as
    text) and longest (per item, its longest verbatim match in the document:
    first word in the item and in the document, and length in words).

    Texts that are null or have no words match nothing, on either side;
    repeated items count once; with no items, nothing is hit.
    """
    session = documents.sparkSession
    blocks = [session.sparkContext.broadcast(ItemWords(block, window)) for block in _blocks(benchmark, block_words)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search(batches, blocks)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, RESULT)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` without those that repeat a passage of a test item, all columns kept."""
    found = repeated_passages(documents.where("doc_id is not null"), benchmark, window)
    hit = found.where("n_hit > 0").select("doc_id").distinct()
    return documents.join(hit, "doc_id", "left_anti").select(*documents.columns)
