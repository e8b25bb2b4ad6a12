"""Text probability by logistic mixing of hashed-context bit predictors.

Every byte is predicted bit by bit. Six predictors look up how often the bit was
0 or 1 after the last 0 to 4 bytes, and after the beginning of the present word,
in tables addressed by a hash of the context. Their log-odds are added with
weights; which set of weights applies depends on the bit's place in the byte
and on what the word so far and the last four bytes tell. While a text is read, the sum is refined: several strengths of the mixed log-odds
compete, and each is believed as far as it has predicted the text so far.

The tables come from counts over all training text, which Spark gathers and adds
up; their size has a fixed bound, so they can go to every task. A bit's own occurrence is
taken out of the counts while weights are fitted, as if it were still to come.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from cellwise.llm.common import annotate, map_batches, quoted, stored
from cellwise.llm.tally import Tally

ORDERS = 6                                # 0 to 4 bytes, then the word so far
TABLE_BITS = (9, 17, 19, 20, 21, 23)      # slots of each order's table, as powers of two
GATES = 8 * 6                             # sets of weights
FREQUENT_GRAMS = 1 << 20                  # byte grams whose probability is computed beforehand
GRAMS_PER_TASK = 250_000
FREQUENT_WORDS = 1 << 18                  # words whose counts go to every task; the others are joined
STRENGTHS = np.array([0.5, 0.75, 1.0, 1.25], dtype=np.float32)
PASSES = 3
_PRIOR = np.float32(0.04)
_CHUNK = 1 << 11                          # grams mixed at a time, few enough for the processor's cache
_SLICE = 1 << 20
_FLUSH = 4_000_000
_CACHE_BITS = 21
_STARTS = np.concatenate(([0], np.cumsum([1 << b for b in TABLE_BITS])))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LN10 = float(np.log(10.0))
_WORD, _GRAM = 0, 1
_IS_GAP = np.isin(np.arange(256), list(b"\0 \t\n\v\f\r"))


def plain_bytes(text: str | None) -> bytes:
    """The words in UTF-8, A-Z in lower case, with one space between them.

    How a text is laid out in lines and blanks therefore has no part in its probability.
    """
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())


def word_hashes(raw: bytes) -> np.ndarray:
    words = raw.split()
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words)).view(np.int64)


def byte_grams(raw: bytes) -> Iterator[np.ndarray]:
    """For each byte and the end sign (0), the byte with what comes before it, as one number.

    That is the five bytes before it, and up to two more of the same word.
    """
    for start in range(0, len(raw) + 1, _SLICE):
        before = raw[max(start - 7, 0):start].rjust(7, b"\0")
        piece = np.frombuffer(before + (raw[start:start + _SLICE] + b"\0")[:_SLICE], dtype=np.uint8)
        size = len(piece) - 7
        places = np.arange(len(piece))
        gap = np.maximum.accumulate(np.where(_IS_GAP[piece], places, 0))[6:-1]
        within = places[6:-1] - gap  # bytes of the present word before this one
        grams = np.zeros(size, dtype=np.uint64)
        for place in range(8):
            signs = piece[place:place + size]
            grams = grams << np.uint64(8) | (signs if place > 1 else np.where(within > 6 - place, signs, 0))
        yield grams.view(np.int64)


def gather_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Counts of all words and byte grams of the texts: ``kind``, ``key``, ``n``."""
    def count(batches):
        tallies = (Tally(), Tally())

        def rows(kind):
            keys, counts = tallies[kind].take()
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind), pa.int32()), pa.array(keys),
                                               pa.array(counts)], names=["kind", "key", "n"])

        for batch in batches:
            waiting, size = [], 0
            for text in batch.column(0):
                raw = plain_bytes(text.as_py())
                waiting.append(word_hashes(raw))
                size += len(waiting[-1])
                if size > _SLICE:
                    tallies[_WORD].add(np.concatenate(waiting))
                    waiting, size = [], 0
                for grams in byte_grams(raw):
                    tallies[_GRAM].add(grams)
            if waiting:
                tallies[_WORD].add(np.concatenate(waiting))
            for kind in (_WORD, _GRAM):
                if tallies[kind].size > _FLUSH:
                    yield rows(kind)
        for kind in (_WORD, _GRAM):
            yield rows(kind)

    return (map_batches(docs.select(quoted(text_col)), count, "kind int, key long, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def _contexts(grams: np.ndarray) -> Iterator[np.ndarray]:
    """The context each predictor sees."""
    before = grams >> np.uint64(8)
    for order in range(ORDERS - 1):
        yield before & np.uint64((1 << 8 * order) - 1)
    word = before
    for place in range(6, -1, -1):
        at_gap = _IS_GAP[(before >> np.uint64(8 * place)) & np.uint64(0xFF)]
        word = np.where(at_gap, before & np.uint64((1 << 8 * (place + 1)) - 1), word)
    yield word


def bit_slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table slots (8 bits x grams x orders) and bit values (8 x grams) of the last byte of each gram.

    A context has one run of 16 slots for the byte's first half and one for
    its second after each first half, so a look-up stays within a run.
    """
    grams = grams.view(np.uint64)
    last = (grams & np.uint64(0xFF)).astype(np.int64)
    halves = last >> 4, last & 15
    nodes = [[(1 << bit) | (half >> (4 - bit)) for bit in range(4)] for half in halves]  # known bits after a 1
    slots = np.empty((8, len(grams), ORDERS), dtype=np.int64)
    for order, context in enumerate(_contexts(grams)):
        for second in (0, 1):
            run = context * np.uint64(17) + (halves[0] + 1 if second else np.zeros_like(last)).astype(np.uint64)
            if order > 1:
                run = (run + np.uint64(order)) * _MIX
                run = ((run ^ (run >> np.uint64(29))) * _MIX) >> np.uint64(68 - TABLE_BITS[order])
            begin = (run << np.uint64(4)).astype(np.int64) + _STARTS[order]
            for bit in range(4):
                slots[4 * second + bit, :, order] = begin + nodes[second][bit]
    return slots, (last >> np.arange(7, -1, -1)[:, None]) & 1


def build_tables(grams: DataFrame) -> np.ndarray:
    """How often each slot's bit was 0 and 1, from all byte grams with their counts.

    Counts too large for 16 bits are scaled down in pairs, which keeps their odds.
    """
    def spread(batches):
        slots, counts = [], []

        def rows():
            keys, where = np.unique(np.concatenate(slots), return_inverse=True)
            sums = np.bincount(where, np.concatenate(counts), len(keys)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums)], names=["key", "n"])

        held = 0
        for batch in batches:
            keys, times = (batch.column(c).to_numpy() for c in range(2))
            for start in range(0, len(keys), 1 << 14):
                places, bits = bit_slots(keys[start:start + (1 << 14)])
                values = np.repeat(np.broadcast_to(times[start:start + (1 << 14)], bits.shape)[..., None], ORDERS, 2)
                unique, where = np.unique(places * 2 + bits[..., None], return_inverse=True)
                slots.append(unique)
                counts.append(np.bincount(where.ravel(), values.ravel(), len(unique)))
                held += len(unique)
            if held > _FLUSH:
                yield rows()
                slots, counts, held = [], [], 0
        if slots:
            yield rows()

    sums = map_batches(grams, spread, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    tables = np.zeros(2 * int(_STARTS[-1]), dtype=np.float32)
    tables[sums.column("key").to_numpy()] = sums.column("n").to_numpy()
    pairs = tables.reshape(-1, 2)
    pairs /= np.maximum(pairs.max(axis=1, keepdims=True) / 65_000, 1)
    return np.ascontiguousarray(np.ceil(pairs).astype(np.uint16).T)


@dataclass
class MixingModel:
    """Each slot's log-odds of a 1 and the weights of each gate."""

    odds: np.ndarray
    weights: np.ndarray   # (gates, predictors)

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Natural log of the last byte's probability after its context, for each strength."""
        slots, bits = bit_slots(grams)
        odds = self.odds[slots].astype(np.float32)
        mixed = np.einsum("bgo,bgo->bg", odds, self.weights[_gates(odds)])
        against = np.clip(np.where(bits == 1, -mixed, mixed), -60, 60)
        return -np.stack([np.log1p(np.exp(against * strength)).sum(axis=0) for strength in STRENGTHS], axis=1)


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-odds of a 1 from how often 0 and 1 were seen; 0 where nothing was."""
    return np.log((ones + _PRIOR) / (zeros + _PRIOR), dtype=np.float32)


def _gates(odds: np.ndarray) -> np.ndarray:
    """The set of weights for each bit.

    It depends on the bit's place in the byte, on how sure the word so far makes
    it, and on whether the last four bytes were seen before.
    """
    sure = np.abs(odds[..., -1])
    state = (sure > 1).astype(np.uint8) + (sure > 4) + np.uint8(3) * (odds[..., -2] != 0)
    return state + np.arange(0, GATES, GATES // 8, dtype=np.uint8)[:, None]


def _newton_sums(tables: np.ndarray, weights: np.ndarray, grams: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Gradient and curvature of the training likelihood for each gate's weights."""
    zeros, ones = tables
    sums = np.zeros((GATES, ORDERS + 1, ORDERS))
    for start in range(0, len(grams), _CHUNK):
        slots, bits = bit_slots(grams[start:start + _CHUNK])
        # The bit itself is taken out, as if it were still to come.
        odds = log_odds(np.maximum(zeros[slots] - (1 - bits)[..., None].astype(np.float32), 0),
                        np.maximum(ones[slots] - bits[..., None].astype(np.float32), 0))
        gates = _gates(odds)
        guess = 1 / (1 + np.exp(-np.clip(np.einsum("bgo,bgo->bg", odds, weights[gates]), -30, 30)))
        count = times[start:start + _CHUNK].astype(np.float32)
        slope, bend = (count * (bits - guess)).ravel(), (count * guess * (1 - guess)).ravel()
        odds, order = odds.reshape(-1, ORDERS), np.argsort(gates.ravel(), kind="stable")
        for gate, rows in zip(*_runs(gates.ravel()[order], order)):
            votes = odds[rows]
            sums[gate, 0] += slope[rows] @ votes
            sums[gate, 1:] += (votes * bend[rows, None]).T @ votes
    return sums


def _runs(values: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    distinct, first = np.unique(values, return_index=True)
    return distinct, np.split(order, first[1:])


def fit_weights(grams: DataFrame, tables: np.ndarray, passes: int = PASSES) -> MixingModel:
    """Fit each gate's weights on all byte grams by Newton steps; tasks return sums of fixed size."""
    fitted = np.full((GATES, ORDERS), 1.0 / ORDERS, dtype=np.float32)
    shared = grams.sparkSession.sparkContext.broadcast(tables)
    for _ in range(passes):
        weights = fitted

        def add_up(batches):
            total = np.zeros((GATES, ORDERS + 1, ORDERS))
            for batch in batches:
                total += _newton_sums(shared.value, weights, batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                             names=["cell", "value"])

        cells = map_batches(grams, add_up, "cell long, value double").groupBy("cell").agg(
            F.sum("value").alias("value")).toArrow()
        total = np.zeros(GATES * (ORDERS + 1) * ORDERS)
        total[cells.column("cell").to_numpy()] = cells.column("value").to_numpy()
        total = total.reshape(GATES, ORDERS + 1, ORDERS)
        step = np.linalg.solve(total[:, 1:] + np.eye(ORDERS), total[:, 0, :, None])[..., 0]
        fitted = (weights + np.clip(step, -1, 1)).astype(np.float32)
    shared.destroy()
    return MixingModel(log_odds(*tables).astype(np.float16), fitted)


class TextScorer:
    """Log-probability of texts; that of the most frequent grams is computed once, on the driver."""

    def __init__(self, model: MixingModel, frequent: np.ndarray):
        """``frequent`` holds grams, most frequent first."""
        self.model = model
        self._frequent = frequent[::-1]  # where two grams share a place, the more frequent one takes it
        self._known = self._compute(self._frequent).astype(np.float16)

    def prepare(self) -> TextScorer:
        """Spread the frequent grams over a table; each task does this for itself."""
        self._keys = np.full(1 << _CACHE_BITS, -1, dtype=np.int64)
        self._values = np.zeros((1 << _CACHE_BITS, len(STRENGTHS)), dtype=np.float32)
        places = self._places(self._frequent)
        self._keys[places], self._values[places] = self._frequent, self._known
        return self

    @staticmethod
    def _places(grams: np.ndarray) -> np.ndarray:
        return ((grams.view(np.uint64) * _MIX) >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)

    def _compute(self, grams: np.ndarray) -> np.ndarray:
        values = np.empty((len(grams), len(STRENGTHS)), dtype=np.float32)
        for start in range(0, len(grams), _CHUNK):
            values[start:start + _CHUNK] = self.model.log_probabilities(grams[start:start + _CHUNK])
        return values

    def _look_up(self, grams: np.ndarray) -> np.ndarray:
        places = self._places(grams)
        values = np.take(self._values, places, axis=0)
        missing = np.flatnonzero(self._keys[places] != grams)
        fresh, where = np.unique(grams[missing], return_inverse=True)
        values[missing] = np.take(self._compute(fresh), where, axis=0)
        return values

    def log10_probabilities(self, texts: list[bytes]) -> list[float]:
        """Each strength starts with equal belief; belief follows what it has predicted of the text."""
        totals = np.zeros((len(texts), len(STRENGTHS)))
        waiting, owners, size = [], [], 0

        def settle():
            values = self._look_up(np.concatenate(waiting))
            begins = np.concatenate(([0], np.cumsum([len(w) for w in waiting])[:-1]))
            np.add.at(totals, owners, np.add.reduceat(values, begins, dtype=np.float64))

        for number, raw in enumerate(texts):
            for grams in byte_grams(raw):
                waiting.append(grams)
                owners.append(number)
                size += len(grams)
                if size >= _SLICE:
                    settle()
                    waiting, owners, size = [], [], 0
        if waiting:
            settle()
        return (np.logaddexp.reduce(totals - np.log(len(STRENGTHS)), axis=1) / _LN10).tolist()


def _most_frequent(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    top = counts.orderBy(F.desc("n"), "key").limit(limit).toArrow()
    return top.column("key").to_numpy(), top.column("n").to_numpy()


def score_texts(docs: DataFrame, learns: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with models of the rows for which column ``learns`` is true.

    Returns per row the id, ``learns``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (a
    smoothed word-frequency model) and ``score`` (the mixing model's
    probability of the text and its end), both log10, and ``bits_per_byte``. A NULL text
    counts as empty. Rows that repeat an id are scored one by one.
    """
    spark = docs.sparkSession
    rows = docs.select(quoted(id_col).alias("id"), quoted(learns).alias("learns"), quoted(text_col).alias("text"))
    taught = rows.filter("learns")
    counts = stored(gather_counts(taught, "text"), "text-counts")
    words, grams = (counts.filter(F.col("kind") == kind).select("key", "n") for kind in (_WORD, _GRAM))
    n_texts = taught.count()
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    train_tokens, distinct = n_words + n_texts, distinct + (n_texts > 0)
    log_total = float(np.log10(train_tokens + 0.5 * (distinct + 1)))

    # Grams with the same last bytes meet the same slots, so each task adds up most of its own.
    parts = grams.count() // GRAMS_PER_TASK + 1
    grams = stored(grams.repartition(parts, F.col("key").bitwiseAND(0xFFFF00)), "byte-grams")
    model = fit_weights(grams, build_tables(grams))
    scorer = TextScorer(model, _most_frequent(grams, FREQUENT_GRAMS)[0])
    known, times = _most_frequent(words, FREQUENT_WORDS)
    order = np.argsort(known)
    shared = spark.sparkContext.broadcast((scorer, known[order], np.log10(times[order] + 0.5)))

    outputs = T.StructType([
        T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("n_frequent", T.LongType()), T.StructField("frequent_score", T.DoubleType()),
        T.StructField("score", T.DoubleType()), T.StructField("rare", T.ArrayType(T.LongType()))])

    def start():
        scorer, keys, logs = shared.value
        scorer.prepare()

        def compute(texts):
            made, raws = [], [plain_bytes(text.as_py()) for text in texts]
            for raw, score in zip(raws, scorer.log10_probabilities(raws)):
                hashes = word_hashes(raw)
                at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                hit = keys[at] == hashes if len(keys) else np.zeros(len(hashes), dtype=bool)
                made.append((len(raw), len(hashes) + 1, int(hit.sum()), float(logs[at[hit]].sum()),
                             score, hashes[~hit]))
            return [list(column) for column in zip(*made)] if made else [[]] * len(outputs)
        return compute

    scored = annotate(rows.withColumn("row", F.monotonically_increasing_id()), ["text"], outputs, start,
                      ["id", "learns", "row"])
    scored = stored(scored, "text-scores")
    # Words beyond the frequent ones meet their counts in a join, so none is left out.
    rare = (scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
            .groupBy("row").agg(F.count("n").alias("n_rare"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score")))
    none = F.lit(0)
    end_known, end_score = int(n_texts > 0), float(np.log10(n_texts + 0.5))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), F.col("learns").alias(learns), "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", none) + end_known).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rare_score", none) + end_score
         - F.col("n_tokens") * log_total).alias("base_score"),
        "score", (-F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))
