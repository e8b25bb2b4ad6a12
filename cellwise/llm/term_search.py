"""Ranked search for the terms of many queries in one scan of the texts, without an index of them.

The terms of all queries go into one automaton, each between two guards that
stand for term borders, so a match is always a whole term. A first scan counts
in how many documents each term occurs; a second one scores the documents and
keeps the best of each query within its task, so only those are shuffled.
Queries are dealt out to blocks of bounded size, each with scans of its own.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.llm.common import map_batches, quoted, stored

RESULTS = 20
BLOCK_QUERIES = 2048             # per automaton
BLOCK_BYTES = 8 << 20            # of query texts per automaton; a longer text has one of its own
_STEP = 128                      # documents scored at a time

#: Letters, digits and all characters beyond ASCII belong to terms, the rest parts them; A-Z count as a-z.
_FOLDED = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or b"").translate(_FOLDED).split()


@dataclass
class Block:
    """Queries that are searched for together: their terms, and where each term is wanted how often."""

    items: list
    terms: list[bytes]
    starts: np.ndarray           # of each term's entries in ``wanted`` and ``times``
    wanted: np.ndarray
    times: np.ndarray
    weights: np.ndarray | None = field(default=None)

    @classmethod
    def of(cls, queries: Iterable[tuple[object, bytes | None]]) -> Block:
        items, entries = [], {}
        for item, text in queries:
            for term, times in Counter(terms(text)).items():
                entries.setdefault(term, []).append((len(items), times))
            items.append(item)
        places = [place for found in entries.values() for place in found]
        wanted, times = np.array(places, dtype=np.int64).reshape(-1, 2).T
        starts = np.cumsum([0, *map(len, entries.values())])
        return cls(items, list(entries), starts, wanted, times)

    def scanner(self) -> Callable[[bytes | None], tuple[int, list[int], list[int]]]:
        """A function that gives a text's number of terms, the block's terms in it and their counts."""
        import ahocorasick
        automaton = ahocorasick.Automaton()
        for place, term in enumerate(self.terms):
            automaton.add_word(f" {term.decode('latin-1')} ", place)
        if self.terms:
            automaton.make_automaton()

        def scan(text):
            folded = (text or b"").translate(_FOLDED)
            # One character per byte. A border between two terms is a guard for both of them.
            counts = Counter(place for _, place in automaton.iter(f" {folded.decode('latin-1')} ")) if self.terms else {}
            return len(folded.split()), list(counts), list(counts.values())
        return scan


def _count_documents(texts: DataFrame, block: Block) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and per term of the block the documents that hold it."""
    shared = texts.sparkSession.sparkContext.broadcast(block)

    def run(batches):
        scan = shared.value.scanner()
        holders = np.zeros(len(shared.value.terms), dtype=np.int64)
        documents = length = 0
        for batch in batches:
            for text in batch.column(0):
                n, places, _ = scan(text.as_py())
                documents, length = documents + (n > 0), length + n
                holders[places] += 1
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_pydict({"term": np.append(held, [-1, -2]),
                                          "n": np.append(holders[held], [documents, length])})

    counted = (map_batches(texts.select("text"), run, "term long, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    shared.unpersist()
    counts = dict(zip(counted.column("term").to_pylist(), counted.column("n").to_pylist()))
    return counts.get(-1, 0), counts.get(-2, 0), np.array([counts.get(i, 0) for i in range(len(block.terms))], "int64")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per column the ``k`` highest scores, equal ones by smaller id."""
    order = np.lexsort((ids, -scores), axis=0)[:k]
    return np.take_along_axis(scores, order, axis=0), np.take_along_axis(ids, order, axis=0)


def _score_documents(texts: DataFrame, block: Block, documents: int, length: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents per query: ``item``, ``id`` and ``score``."""
    shared = texts.sparkSession.sparkContext.broadcast(block)

    def run(batches):
        block = shared.value
        scan, items = block.scanner(), len(block.items)
        best = np.zeros((0, items), dtype=np.int64), np.zeros((0, items), dtype=np.int64)
        for batch in batches:
            for start in range(0, len(batch), _STEP):
                part = batch.slice(start, _STEP)
                ids = part.column(0).to_numpy()
                scores = np.zeros((len(part), items), dtype=np.int64)
                for row, text in zip(scores, part.column(1)):
                    n, places, tf = scan(text.as_py())
                    if not places:
                        continue
                    places, tf = np.array(places), np.array(tf)
                    norm = 75 + 25 * n * documents // length
                    value = block.weights[places] * (1_000_000_000 * tf // (1000 * tf + 12 * norm))
                    spread = block.starts[places + 1] - block.starts[places]
                    entries = np.arange(spread.sum()) + np.repeat(
                        block.starts[places] - np.cumsum(spread) + spread, spread)
                    np.add.at(row, block.wanted[entries], np.repeat(value, spread) * block.times[entries])
                ids = np.broadcast_to(ids[:, None], scores.shape)
                best = _best(np.concatenate((best[0], scores)), np.concatenate((best[1], ids)), k)
        rank, item = np.nonzero(best[0] > 0)
        yield pa.RecordBatch.from_pydict({"item": item, "id": best[1][rank, item], "score": best[0][rank, item]})

    return map_batches(texts, run, "item long, id long, score long")


def _blocks(queries: DataFrame) -> Iterable[Block]:
    """The queries in blocks that fit the bounds, each read for itself."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    total = queries.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    parts = max(1, -(-2 * total[0] // BLOCK_QUERIES), -(-2 * total[1] // BLOCK_BYTES)) if total[0] > 1 else 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    for place in range(parts):
        block, held = [], 0
        for row in queries.filter(part == place).orderBy("item", "text").toLocalIterator():
            text = None if row.text is None else row.text.encode()
            if block and (len(block) >= BLOCK_QUERIES or held + len(text or b"") > BLOCK_BYTES):
                yield Block.of(block)
                block, held = [], 0
            block.append((row.item, text))
            held += len(text or b"")
        if block:
            yield Block.of(block)


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", query_col: str = "text", k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents of each query: the query's id, ``rank``, the document's id and ``score``.

    A document scores for each term it shares with a query, repeats in the
    query included: more for terms that few documents hold and that are
    frequent in a short document. Equal scores go by the smaller id; documents
    without a common term are left out, so a query may have fewer results or
    none. NULL and empty texts have no terms. Document ids must be whole
    numbers; rows without an id count for the frequencies but are not found,
    rows that repeat one are found each for itself.
    Rows of queries that repeat id and text count once, different texts of one
    id are ranked separately. Other columns of both tables play no part.
    """
    texts = docs.select(quoted(id_col).cast("long").alias("id"), quoted(text_col).cast("binary").alias("text"))
    asked = stored(queries.select(quoted(item_col).alias("item"), quoted(query_col).alias("text")).distinct(), "queries")
    schema = T.StructType([T.StructField("place", T.LongType()), T.StructField("item", asked.schema["item"].dataType)])
    found = []
    for block in _blocks(asked):
        documents, length, holders = _count_documents(texts, block)
        block.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holders],
                                 dtype=np.int64)
        scored = _score_documents(texts.filter("id is not null"), block, documents, length, k)
        best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        ranked = stored(scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k), "ranked")
        names = docs.sparkSession.createDataFrame(list(enumerate(block.items)), schema)
        found.append(ranked.withColumnRenamed("item", "place").join(names, "place"))
    if not found:
        found = [docs.sparkSession.createDataFrame([], schema).withColumns(
            {"id": F.lit(0).cast("long"), "score": F.lit(0).cast("long"), "rank": F.lit(0)})]
    results = found[0]
    for more in found[1:]:
        results = results.unionByName(more)
    return results.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
