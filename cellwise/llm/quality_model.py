"""Text quality by a factorisation machine.

A text is described by its hashed words, by statistics of its structure
(shares of letters, capitals, symbols, repeated lines and so on, each in
bands) and by its length. Every feature has a weight and a short factor vector;
the product of two features' vectors is the weight of their meeting in one text.
The sum over all pairs comes from the square of the sum less the sum of squares,
so a text is scored in time linear in its features.

The model is fitted on at most ``MAX_SAMPLE`` labelled rows, taken by a hash of
their ids; scoring covers every row and whole texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.llm.common import annotate, quoted

MAX_SAMPLE = 20_000
WORD_SLOTS = 1 << 16
BANDS = 16
FACTORS = 8
KEEP_SCORE = 0.3

_BYTE_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"\n",
               b" \t\r\x0b\x0c", b".,;:'\"()-", b"!?", bytes(range(0x80, 0x100)))
_N_STATISTICS = len(_BYTE_KINDS) + 5
N_FEATURES = WORD_SLOTS + _N_STATISTICS * BANDS


def _kind_table() -> np.ndarray:
    table = np.full(256, len(_BYTE_KINDS), dtype=np.uint8)  # the rest: symbols and control signs
    for kind, members in enumerate(_BYTE_KINDS):
        table[list(members)] = kind
    return table


_KIND_OF_BYTE = _kind_table()


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text; a NULL text counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.lower().split()
    slots, times = np.unique(np.fromiter(map(crc32, words), dtype=np.int64, count=len(words)) % WORD_SLOTS,
                             return_counts=True)
    values = 1.0 + np.log(times)
    if len(values):
        values /= math.sqrt(float(values @ values))
    kinds = np.bincount(_KIND_OF_BYTE[np.frombuffer(raw, dtype=np.uint8)], minlength=len(_BYTE_KINDS) + 1)
    lines = raw.split(b"\n")
    shares = [*(kinds / max(len(raw), 1)),
              len(slots) / max(len(words), 1),
              1.0 - len(set(lines)) / len(lines),
              min(len(raw) / max(len(words), 1) / 32.0, 1.0),
              min(math.log2(len(raw) + 1) / 24.0, 1.0)]
    # The square root spreads small shares, where most of the difference lies.
    bands = np.minimum((np.sqrt(shares) * BANDS).astype(np.int64), BANDS - 1)
    structure = WORD_SLOTS + np.arange(_N_STATISTICS) * BANDS + bands
    return np.concatenate((slots, structure)), np.concatenate((values, np.full(_N_STATISTICS, 0.5)))


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray   # one per feature
    factors: np.ndarray   # FACTORS per feature

    def margin(self, index: np.ndarray, value: np.ndarray) -> float:
        """The log-odds of one text."""
        scaled = self.factors[index] * value[:, None]
        pairs = 0.5 * float((scaled.sum(axis=0) ** 2 - (scaled ** 2).sum(axis=0)).sum())
        return self.bias + float(self.weights[index] @ value) + pairs

    def probability(self, text: str | None) -> float:
        return 1.0 / (1.0 + math.exp(-max(-30.0, min(30.0, self.margin(*text_features(text))))))


def fit_machine(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12,
                batch: int = 256, rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fit by mini-batch gradient steps with a per-weight step size.

    Without examples of both labels, every text gets the share of good labels
    seen (one half if there are none).
    """
    rng = np.random.default_rng(seed)
    share = (float(labels.sum()) + 0.5) / (len(labels) + 1.0)
    model = FactorisationMachine(math.log(share / (1 - share)), np.zeros(N_FEATURES),
                                 rng.normal(0, 0.01, (N_FEATURES, FACTORS)))
    if len(set(labels.tolist())) < 2:
        model.factors[:] = 0
        return model
    seen_w, seen_f = np.full(N_FEATURES, 1e-6), np.full((N_FEATURES, FACTORS), 1e-6)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            index = np.concatenate([examples[r][0] for r in rows])
            value = np.concatenate([examples[r][1] for r in rows])[:, None]
            sizes = [len(examples[r][0]) for r in rows]
            begins = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            scaled = model.factors[index] * value
            sums = np.add.reduceat(scaled, begins)
            squares = np.add.reduceat(scaled ** 2, begins)
            margin = (model.bias + np.add.reduceat(model.weights[index] * value[:, 0], begins)
                      + 0.5 * (sums ** 2 - squares).sum(axis=1))
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]) / len(rows)
            spread = np.repeat(error, sizes)[:, None] * value
            touched, where = np.unique(index, return_inverse=True)
            step_w = np.bincount(where, spread[:, 0], len(touched)) + decay * model.weights[touched]
            step_f = decay * model.factors[touched]
            np.add.at(step_f, where, spread * (np.repeat(sums, sizes, axis=0) - scaled))
            seen_w[touched] += step_w ** 2
            seen_f[touched] += step_f ** 2
            model.weights[touched] -= rate * step_w / np.sqrt(seen_w[touched])
            model.factors[touched] -= 0.2 * rate * step_f / np.sqrt(seen_f[touched])
            model.bias -= rate * float(error.sum())
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample: int = MAX_SAMPLE) -> FactorisationMachine:
    """Fit the machine on the texts of at most ``sample`` labelled ids.

    Rows without id or label teach nothing; an id labelled more than once
    counts as good if any of its labels says so.
    """
    marks = (labels.select(quoted(id_col).alias("id"), quoted(label_col).alias("label")).dropna()
             .groupBy("id").agg(F.max("label").alias("label"))
             .orderBy(F.xxhash64("id"), "id").limit(sample))
    texts = docs.select(quoted(id_col).alias("id"), quoted(text_col).alias("text"))
    outputs = T.StructType([T.StructField("index", T.ArrayType(T.IntegerType())),
                            T.StructField("value", T.ArrayType(T.FloatType()))])

    def start():
        def compute(column):
            made = [text_features(t.as_py()) for t in column]
            return [[m[0] for m in made], [m[1] for m in made]]
        return compute

    # The sample is bounded, so it goes to the texts and no text is shuffled.
    taught = annotate(texts.join(F.broadcast(marks), "id"), ["text"], outputs, start, ["id", "label"])
    rows = taught.orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()
    examples = [example for chunk in rows.to_batches() for example in _examples(chunk)]
    return fit_machine(examples, (rows.column("label").to_numpy() > 0).astype(float))


def _examples(rows: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """The rows' features as views of the Arrow data."""
    ends = rows.column("index").offsets.to_numpy()
    begin = ends[0]
    index, value = (rows.column(c).flatten().to_numpy() for c in ("index", "value"))
    return [(index[a:b], value[a:b]) for a, b in zip(ends[:-1] - begin, ends[1:] - begin)]


def score_quality(docs: DataFrame, model: FactorisationMachine, text_col: str = "text",
                  threshold: float = KEEP_SCORE, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (the probability of good quality) and ``predicted`` (1 from ``threshold`` on) to every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # N_FEATURES fixes its size

    def start():
        machine = shared.value

        def compute(texts):
            scores = [machine.probability(t.as_py()) for t in texts]
            return [scores, [int(s >= threshold) for s in scores]]
        return compute

    outputs = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return annotate(docs, [text_col], outputs, start, keep)
