"""Benchmark passages inside documents, found by q-gram filtering and banded alignment.

A passage of m characters that a document repeats with at most k edits shares at
least m - q + 1 - k * q of its q-grams, and all of them lie within k diagonals of
each other (a diagonal is the place in the document less the place in the
passage). Shared q-grams are therefore counted in overlapping bands of diagonals;
only bands that reach the bound are aligned, and the alignment decides.

Items are looked for as a whole and in pieces, which are short enough that every
copied run of ``2 * PIECE`` characters holds one.

Texts are compared as lower-case letters and digits with one space between words,
so case, punctuation and line breaks do not hide a passage.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.llm.common import annotate, quoted

Q = 8
EDIT_PERCENT = 8
MIN_PASSAGE = 48          # shorter items must occur word for word
PIECE = 120               # a copied part of an item is found by pieces of this length
MAX_PASSAGE = 400         # longer items are looked for in overlapping passages of this length
BLOCK_CHARS = 4_000_000   # benchmark text sent to the tasks at a time
_SLICE = 1 << 20          # document characters searched at a time
_SPACE = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _plain_signs() -> np.ndarray:
    table = np.full(0x110000, _SPACE, dtype=np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalnum():
            table[point] = ord(char.lower()[0])
    return table


def plain_text(text: str | None) -> np.ndarray:
    """The text's letters and digits in lower case, everything between them as one space."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    signs = _plain_signs()[points]
    keep = signs != _SPACE
    keep[1:] |= signs[:-1] != _SPACE
    signs = signs[keep]
    return signs[:-1] if len(signs) and signs[-1] == _SPACE else signs


def qgrams(signs: np.ndarray, length: int = Q) -> np.ndarray:
    """A hash for each run of ``length`` signs."""
    size = len(signs) - length + 1
    total = np.zeros(max(size, 0), dtype=np.uint64)
    if size > 0:
        for place in range(length):
            total *= _BASE
            total += signs[place:size + place]
    return total


def edits_in_band(passage: np.ndarray, region: np.ndarray, width: int) -> int:
    """Fewest edits that turn the passage into a part of ``region`` starting within its first ``width`` signs.

    Only diagonals 0 to ``width`` are computed; gaps before and after the part are free.
    """
    far = len(passage) + 1
    padded = np.full(len(passage) + width + 1, 0xFFFFFFFF, dtype=np.uint32)
    padded[:min(len(region), len(padded))] = region[:len(padded)]
    diagonals = np.arange(width + 1)
    costs = np.zeros(width + 1, dtype=np.int64)
    for row, sign in enumerate(passage):
        step = costs + (padded[row:row + width + 1] != sign)
        step[:-1] = np.minimum(step[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(step - diagonals) + diagonals
    return int(min(costs.min(), far))


def _whole_words(signs: np.ndarray) -> np.ndarray:
    """The signs with a space at either end, so that every word has one on both sides."""
    return np.pad(signs, 1, constant_values=_SPACE)


class ShortItems:
    """Items that must occur exactly, as whole words; found by how they begin."""

    def __init__(self):
        self.items: dict[int, dict[int, list[tuple[int, np.ndarray]]]] = {}

    def add(self, item: int, signs: np.ndarray) -> None:
        words = _whole_words(signs)
        length = min(len(words), Q)
        self.items.setdefault(length, {}).setdefault(int(qgrams(words, length)[0]), []).append((item, words))

    def search(self, signs: np.ndarray) -> set[int]:
        found = set()
        for length, begins in self.items.items():
            grams = qgrams(signs, length)
            at = np.flatnonzero(np.isin(grams, np.fromiter(begins, dtype=np.uint64, count=len(begins))))
            order = at[np.argsort(grams[at], kind="stable")]
            kinds, first = np.unique(grams[order], return_index=True)
            for kind, places in zip(kinds, np.split(order, first[1:])):
                for item, words in begins[int(kind)]:
                    left = places[places + len(words) <= len(signs)]
                    for offset, sign in enumerate(words):
                        left = left[signs[left + offset] == sign]
                    if len(left):
                        found.add(item)
        return found


class PassageIndex:
    """The q-grams of a block of benchmark items, with the places where they occur."""

    def __init__(self, items: list[tuple[int, str]]):
        self.passages, self.items, self.short = [], [], ShortItems()
        for item, text in items:
            signs = plain_text(text)
            if len(signs) < MIN_PASSAGE:
                if len(signs):
                    self.short.add(item, signs)
                continue
            last = max(len(signs) - MAX_PASSAGE, 0)
            passages = [signs[start:start + MAX_PASSAGE] for start in sorted({*range(0, last, MAX_PASSAGE // 2), last})]
            if len(signs) >= 2 * PIECE:
                passages += [signs[start:start + PIECE] for start in range(0, len(signs) - PIECE + 1, PIECE)]
            self.passages += passages
            self.items += [item] * len(passages)
        grams = [qgrams(p) for p in self.passages]
        every = np.concatenate([*grams, np.empty(0, dtype=np.uint64)])
        order = np.argsort(every, kind="stable")
        self.grams, self.first = np.unique(every[order], return_index=True)
        self.first = np.append(self.first, len(every))
        sizes = [len(g) for g in grams]
        self.owner = np.repeat(np.arange(len(grams)), sizes)[order]
        self.place = np.concatenate([np.arange(n) for n in sizes] + [np.empty(0, dtype=np.int64)])[order]
        self.edits = np.array([len(p) * EDIT_PERCENT // 100 for p in self.passages], dtype=np.int64)
        self.bound = np.maximum(np.array(sizes, dtype=np.int64) - Q * self.edits, 1)
        # A bit per hash prefix settles most q-grams without a search.
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.grams >> np.uint64(42)] = True

    def search(self, text: str | None) -> list[tuple[int, int]]:
        """Items found in the text, each with the fewest edits of its longest passage there, by item id."""
        signs = plain_text(text)
        found: dict[int, tuple[int, int]] = {}
        for start in range(0, len(signs), _SLICE):
            # Slices overlap by more than a passage with all its edits.
            self._search(signs[start:start + _SLICE + 2 * MAX_PASSAGE], found)
        if self.short.items and len(signs):
            words = _whole_words(signs)
            for start in range(0, len(words), _SLICE):
                for item in self.short.search(words[start:start + _SLICE + MAX_PASSAGE]):
                    found.setdefault(item, (0, 0))
        return [(item, edits) for item, (_, edits) in sorted(found.items())]

    def _search(self, signs: np.ndarray, found: dict[int, tuple[int, int]]) -> None:
        grams = qgrams(signs)
        at = np.flatnonzero(self.seen[grams >> np.uint64(42)])
        if not len(at) or not len(self.grams):
            return
        where = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[where] == grams[at]
        at, where = at[real], where[real]
        times = self.first[where + 1] - self.first[where]
        entry = np.repeat(self.first[where] - np.cumsum(times) + times, times) + np.arange(times.sum())
        owner = self.owner[entry]
        diagonal = np.repeat(at, times) - self.place[entry] + MAX_PASSAGE  # never negative
        step = self.edits[owner] + 1
        for shift in (0, 1):  # bands two steps wide that overlap by one step
            band = (diagonal + shift * step) // (2 * step)
            keys, counts = np.unique(owner * (1 << 32) + band, return_counts=True)
            enough = counts >= self.bound[keys >> 32]
            for key in keys[enough]:
                self._align(signs, int(key >> 32), int(key & 0xFFFFFFFF), shift, found)

    def _align(self, signs: np.ndarray, owner: int, band: int, shift: int,
               found: dict[int, tuple[int, int]]) -> None:
        item, length = self.items[owner], len(self.passages[owner])
        if item in found and -found[item][0] > length:
            return
        edits = int(self.edits[owner])
        step = edits + 1
        low = band * 2 * step - shift * step - MAX_PASSAGE - edits
        begin = max(low, 0)
        passage = self.passages[owner]
        width = low + 2 * step + 2 * edits - begin
        region = signs[begin:begin + len(passage) + width + 1]
        if low < 0:  # the passage may begin before the text: align from diagonals below zero
            region = np.concatenate((np.full(-low, 0xFFFFFFFE, dtype=np.uint32), region))
            width = 2 * step + 2 * edits
        cost = edits_in_band(passage, region, width)
        if cost <= edits:
            found[item] = min((-length, cost), found.get(item, (0, 0)))


def benchmark_blocks(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> list[PassageIndex]:
    """Indexes of at most ``BLOCK_CHARS`` characters each; items without id or text are left out."""
    blocks, block, size = [], [], 0
    rows = benchmark.select(quoted(item_col).alias("item"), quoted(text_col).alias("text")).dropna().distinct()
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > BLOCK_CHARS:
            blocks.append(PassageIndex(block))
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    return [*blocks, PassageIndex(block)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``leaks`` to every row: the benchmark items its text repeats, as (item_id, edits).

    An item counts when the text holds it, or one of its passages of
    ``MAX_PASSAGE`` or ``PIECE`` characters, with at most ``EDIT_PERCENT`` edits
    per 100 characters. So every run of ``2 * PIECE`` characters copied from an
    item is found. Items of under ``MIN_PASSAGE`` characters count when the text
    holds exactly their words, in order and with none between. NULL and
    empty texts have no leaks. A benchmark larger than a block is searched
    block by block.
    """
    leak = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("edits", T.IntegerType())])
    columns = list(docs.columns if keep is None else keep)
    marked, names = docs, []
    for number, block in enumerate(benchmark_blocks(benchmark, item_col, item_text_col)):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def start(shared=shared):
            index = shared.value
            return lambda texts: [[[{"item_id": i, "edits": e} for i, e in index.search(t.as_py())] for t in texts]]

        name = f"leaks of block {number}"
        carried = list(dict.fromkeys([*columns, text_col, *names]))
        marked = annotate(marked, [text_col], T.StructType([T.StructField(name, T.ArrayType(leak))]), start, carried)
        names.append(name)
    leaks = F.array_sort(F.array_distinct(F.concat(*[quoted(n) for n in names])))
    return marked.select(*[quoted(c) for c in columns if c != "leaks"], leaks.alias("leaks"))
