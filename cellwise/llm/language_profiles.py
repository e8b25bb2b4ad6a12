"""Language identification by rank-order profiles of letter n-grams.

A language's profile is the list of its most frequent 1- to 3-grams, in order
of frequency over all training texts. A text gets its own list in the same way;
its distance to a language is the sum of how far each n-gram is out of place,
with a fixed penalty for n-grams the profile lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.llm.common import annotate, map_batches, quoted
from cellwise.llm.tally import Tally

PROFILE_SIZE = 300
MAX_LANGUAGES = 2_000
UNKNOWN = "und"
LOW_SHARE = 0.05      # of a language's own texts score below the level its limit is taken from
LIMIT_MARGIN = 0.7    # of that level, as scores of short texts scatter
_BITS = 21            # a code point takes 21 bits, so three fit in a long
_GAP = 1              # stands for whatever lies between words
_SLICE = 1 << 20      # n-grams counted at a time
_FLUSH = 2_000_000    # distinct n-grams a task holds before it passes its counts on


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, its lower-case letter, or the gap sign if it is no letter."""
    table = np.full(0x110000, _GAP, dtype=np.int64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(char.lower()[0])
    return table


def letter_sequence(text: str) -> np.ndarray:
    """Lower-case letters with one gap sign before, between and after words."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = np.concatenate(([_GAP], _letters()[points], [_GAP]))
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != _GAP) | (codes[:-1] != _GAP)
    return codes[keep]


def ngrams(sequence: np.ndarray) -> Iterator[np.ndarray]:
    """All n-grams inside words (a gap may begin or end one), a slice of the text at a time."""
    for start in range(0, len(sequence), _SLICE):
        piece = sequence[start:start + _SLICE + 2]
        single = piece[:_SLICE]
        double = (piece[:-1] << _BITS | piece[1:])[:_SLICE]
        triple = (piece[:-2] << 2 * _BITS | piece[1:-1] << _BITS | piece[2:])[:_SLICE]
        yield np.concatenate((single[single != _GAP], double, triple[piece[1:-1][:_SLICE] != _GAP]))


def ngram_counts(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams and their counts."""
    if len(sequence) <= _SLICE:
        return np.unique(next(ngrams(sequence)), return_counts=True)
    tally = Tally()
    for grams in ngrams(sequence):
        tally.add(grams)
    return tally.take()


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, most frequent first.

    Counts cover every row with a text and a language. Equal counts are ordered
    by n-gram, so the profiles do not depend on how rows are partitioned.
    """
    def count(batches):
        tallies: dict[str, Tally] = {}
        waiting: dict[str, list[np.ndarray]] = {}

        def settle(lang):
            for grams in ngrams(np.concatenate(waiting.pop(lang))):
                tallies.setdefault(lang, Tally()).add(grams)

        def rows(lang):
            grams, counts = tallies.pop(lang).take()
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int64()),
                                               pa.array(counts, pa.int64())], names=["lang", "gram", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                # Texts are counted together; each begins and ends with a gap.
                waiting.setdefault(lang, []).append(letter_sequence(text.as_py()))
                if sum(map(len, waiting[lang])) >= _SLICE:
                    settle(lang)
            for lang in list(waiting):
                settle(lang)
                if tallies[lang].size > _FLUSH:
                    yield rows(lang)
        for lang in list(tallies):
            yield rows(lang)

    labelled = docs.select(quoted(lang_col).cast("string").alias("lang"), quoted(text_col).alias("text")).dropna()
    totals = (map_batches(labelled, count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (totals.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= size)
           .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "gram"))).alias("grams")))
    rows = top.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in column {lang_col}")
    return {row["lang"]: [g["gram"] for g in row["grams"]] for row in rows}


class ProfileIndex:
    """All profiles side by side: the rank of each known n-gram in each language."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.size = size
        self.langs = sorted(lang for lang, grams in profiles.items() if grams)
        self.grams = np.unique(np.array([g for lang in self.langs for g in profiles[lang]], dtype=np.int64))
        self.ranks = np.full((len(self.langs), len(self.grams)), -1, dtype=np.int64)
        for row, lang in enumerate(self.langs):
            self.ranks[row, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def identify(self, text: str | None) -> tuple[str, float]:
        sequence = letter_sequence(text or "")
        if len(sequence) < 2 or not self.langs:
            return UNKNOWN, 0.0
        grams, counts = ngram_counts(sequence)
        grams = grams[np.lexsort((grams, -counts))[:self.size]]
        places = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        ranks = np.where(self.grams[places] == grams, self.ranks[:, places], -1)
        out_of_place = np.where(ranks >= 0, np.abs(ranks - np.arange(len(grams))), self.size).sum(axis=1)
        best = int(np.argmin(out_of_place))
        return self.langs[best], 1.0 - float(out_of_place[best]) / (self.size * len(grams))


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from the whole text alone.

    ``score`` is 1 when the text's n-grams stand exactly where the chosen
    profile has them and 0 when it knows none. A NULL text, one without letters,
    or an empty set of profiles gives ``und`` and 0; equal distances give the
    language that sorts first.
    """
    def start():
        index = ProfileIndex(profiles)

        def compute(texts):
            found = [index.identify(t.as_py()) for t in texts]
            return [[f[0] for f in found], [f[1] for f in found]]
        return compute

    outputs = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return annotate(docs, [text_col], outputs, start, keep)


def learn_limits(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text",
                 lang_col: str = "lang") -> dict[str, float]:
    """The least score by which a text passes as each language, from all texts recognised as what they are marked."""
    marked = docs.select(quoted(lang_col).cast("string").alias("lang"), quoted(text_col).alias("text")).dropna()
    levels = (identify_language(marked, profiles, keep=["lang"]).filter("lang = lang_pred").groupBy("lang")
              .agg(F.percentile_approx("score", LOW_SHARE).alias("level")).collect())
    return {row["lang"]: LIMIT_MARGIN * row["level"] for row in levels}


def in_known_language(limits: dict[str, float]) -> Column:
    """Whether ``lang_pred`` has a limit that ``score`` reaches."""
    if not limits:
        return F.lit(False)
    limit = F.try_element_at(F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]), F.col("lang_pred"))
    return F.col("score") >= limit
