"""How the tokens of a byte-level and of a piece vocabulary line up over a corpus.

Both tokenizers cut the same bytes. Where both end a token, a group ends; each
token of one side in a group is linked with each of the other. Links are then
counted over the whole corpus without holding them in memory:

1. Tasks cut and align their texts and collect (pair of ids, document) records.
   At a bound they write them out as a run, sorted by pair and split by radix of
   the byte-level id, compressed with zstd.
2. The runs' counts per pair go through k-way merges, as many passes as the
   number of runs needs. Merged counts come in order of the byte-level id, so
   each id's highest count is known where its stretch ends.
3. The runs are read again beside the merged counts, and what each document's
   links contribute streams back to it.

No step gathers the records of one pair, so frequent tokens burden no task.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import uuid
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.llm.common import map_batches, map_groups, quoted, scratch_folder, stored
from cellwise.llm.token_counts import entry_bytes

RADIXES = 64
RUN_RECORDS = 1 << 20      # per run, besides those of the document that completes it
FAN_IN = 64                # runs merged at a time
BLOCK_PAIRS = 1 << 22      # merged pairs sent to the tasks at a time
_ID = (1 << 32) - 1

#: How byte-level tokenizers part a text before they merge: endings, words, numbers, other signs, white space.
_PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = 10_000       # white space in a row that the faster encoder's patterns may not bear
_SUMS = ("n_a", "n_b", "n_groups", "n_links")
_COUNTS = T.StructType([T.StructField("run", T.LongType()), T.StructField("radix", T.LongType()),
                        T.StructField("pairs", T.ArrayType(T.LongType())),
                        T.StructField("counts", T.ArrayType(T.LongType()))])


class _Aligner:
    """Cuts a text with both tokenizers and lines the tokens up."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer
        ranks = byte_ranks(definition)
        self._letters = Encoding("letters", pat_str=_PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self._spacious = Tokenizer.from_str(definition)
        self._spacious.encode_special_tokens = True
        self._pieces = SentencePieceProcessor(model_proto=model)
        self._a = [b""] * (max(ranks.values()) + 1)
        for token, place in ranks.items():
            self._a[place] = token
        self._b = [bytes([int(piece[3:-1], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()
                   for i, piece in enumerate(map(self._pieces.id_to_piece, range(self._pieces.get_piece_size())))]
        self._sizes_a, self._sizes_b = (np.array(list(map(len, side)), dtype=np.int64) for side in (self._a, self._b))
        self._b = np.array(self._b, dtype=object)
        # An id in the listing of groups, by whether it is the last of its side in the group; NULs fill up short ones.
        self._listed = np.array([b"%d%c" % (i, end) for side, last in ((self._a, b"|"), (self._b, b";"))
                                 for i in range(len(side)) for end in (b",", last)])

    def __call__(self, text: str | None) -> tuple[tuple[int, int, int, int, str], np.ndarray, np.ndarray]:
        """Tokens of each side, groups, links and the groups' digest; the distinct linked pairs and their links."""
        nothing = (0, 0, 0, 0, ""), np.empty(0, np.int64), np.empty(0, np.int64)
        if not text:
            return nothing
        data = b" " + text.encode()
        if len(text) > _LONG_SPACE and re.search(r"\s{%d}" % _LONG_SPACE, text):
            a = self._spacious.encode(" " + text, add_special_tokens=False).ids
        else:
            a = self._letters.encode_to_numpy(" " + text, disallowed_special=())
        a, b = np.asarray(a, dtype=np.int64), np.array(self._pieces.encode(text), dtype=np.int64)
        ends_a, ends_b = np.cumsum(self._sizes_a[a]), np.cumsum(self._sizes_b[b])
        # Byte-level tokens can only leave bytes out; pieces may also change them.
        if not len(a) or ends_a[-1] != len(data) or b"".join(self._b[b].tolist()) != data:
            return nothing
        borders = ends_a[ends_b[np.searchsorted(ends_b, ends_a)] == ends_a]
        groups_a, groups_b = np.searchsorted(borders, ends_a), np.searchsorted(borders, ends_b)
        pairs, links = _linked(groups_a, a, groups_b, b, len(borders))
        return ((len(a), len(b), len(borders), int(links.sum()), self._digest(groups_a, a, groups_b, b)), pairs, links)

    def _digest(self, groups_a, a, groups_b, b) -> str:
        """SHA-256 of the groups as ``a1,a2|b1;a3|b2,b3``."""
        listed = np.empty(len(a) + len(b), dtype=np.int64)
        listed[np.arange(len(a)) + np.searchsorted(groups_b, groups_a)] = (
            2 * a + np.append(groups_a[1:] != groups_a[:-1], True))
        listed[np.arange(len(b)) + np.searchsorted(groups_a, groups_b, "right")] = (
            2 * (b + len(self._a)) + np.append(groups_b[1:] != groups_b[:-1], True))
        return hashlib.sha256(self._listed[listed].tobytes().translate(None, b"\0")[:-1]).hexdigest()


def byte_ranks(definition: str) -> dict[bytes, int]:
    """The tokens of a byte-level JSON definition with their ids, which must rank them in order of merging.

    Tokens and ids are then all that is needed to encode; other definitions are refused.
    """
    parts = json.loads(definition)
    splitter, model = parts["pre_tokenizer"] or {}, parts["model"]
    merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if (parts["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"]
            or not splitter["use_regex"] or merged != sorted(merged)):
        raise ValueError("not a plain byte-level tokenizer with ids in order of merging")
    return {entry_bytes(entry): place for entry, place in model["vocab"].items()}


def _linked(groups_a, a, groups_b, b, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of ids that share a group, sorted, and how many links each has.

    Repeats of an id within a group are counted before the sides are combined,
    so a long group of few different tokens stays small.
    """
    a, times_a = np.unique(groups_a << 32 | a, return_counts=True)
    b, times_b = np.unique(groups_b << 32 | b, return_counts=True)
    of_b = np.bincount(b >> 32, minlength=groups)
    partners = of_b[a >> 32]
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) + np.repeat((np.cumsum(of_b) - of_b)[a >> 32] - np.cumsum(partners) + partners, partners)
    pairs, place = np.unique((a[left] & _ID) << 32 | b[right] & _ID, return_inverse=True)
    links = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(links, place, times_a[left] * times_b[right])
    return pairs, links


def _write_run(run: int, held: list[tuple[np.ndarray, np.ndarray]]) -> dict[str, list]:
    """The records of a run's documents, one row per radix, in order of pairs."""
    pairs, links = np.concatenate([p for p, _ in held]), np.concatenate([n for _, n in held])
    places = np.repeat(np.arange(len(held)), [len(p) for p, _ in held])
    order = np.argsort(pairs, kind="stable")
    radix = (pairs[order] >> 32) % RADIXES
    rows = {name: [] for name in ("run", "radix", "pairs", "counts", "places", "links")}
    for part in np.unique(radix):
        chosen = order[radix == part]
        found, counts = np.unique(pairs[chosen], return_counts=True)
        for name, value in zip(rows, (run, part, found, counts, places[chosen], links[chosen])):
            rows[name].append(value)
    return rows


def _align(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """One row per document (``radix`` is NULL) with its own figures, and the rows of the runs."""
    shared, limit = docs.sparkSession.sparkContext.broadcast((definition, model)), RUN_RECORDS
    schema = T.StructType([
        T.StructField("run", T.LongType()), T.StructField("place", T.LongType()), docs.schema["id"],
        *[T.StructField(name, T.LongType()) for name in _SUMS], T.StructField("groups_sha256", T.StringType()), *_COUNTS[1:],
        T.StructField("places", T.ArrayType(T.LongType())), T.StructField("links", T.ArrayType(T.LongType()))])

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type
        types = {field.name: to_arrow_type(field.dataType) for field in schema}

        def rows(columns, size):
            return pa.RecordBatch.from_arrays(
                [columns[n] if isinstance(columns.get(n), pa.Array) else
                 pa.array(columns[n], t) if n in columns else pa.nulls(size, t) for n, t in types.items()],
                names=list(types))

        align, name, held, size = _Aligner(*shared.value), _new_name(), [], 0
        for batch in batches:
            found = []
            for text in batch.column(1):
                figures, pairs, links = align(text.as_py())
                found.append((name, len(held), *figures))
                held.append((pairs, links))
                size += len(pairs)
                if size >= limit:
                    records = _write_run(name, held)
                    yield rows(records, len(records["run"]))
                    name, held, size = _new_name(), [], 0
            columns = dict(zip(("run", "place", *_SUMS, "groups_sha256"), map(list, zip(*found))))
            if found:
                yield rows(columns | {"id": batch.column(0)}, len(batch))
        if size:
            records = _write_run(name, held)
            yield rows(records, len(records["run"]))

    return map_batches(docs, run, schema)


def _new_name() -> int:
    return uuid.uuid4().int >> 65


def _merge(runs: pa.Table) -> pa.Table:
    """Merge the sorted counts of several runs of one radix into one run."""
    streams = [zip(pairs.values.to_numpy().tolist(), counts.values.to_numpy().tolist())
               for pairs, counts in zip(runs.column("pairs"), runs.column("counts"))]
    pairs, counts = array("q"), array("q")
    last = None
    for pair, n in heapq.merge(*streams):
        if pair == last:
            counts[-1] += n
        else:
            pairs.append(pair)
            counts.append(n)
            last = pair
    return pa.table({"run": runs.column("part")[:1], "radix": runs.column("radix")[:1],
                     "pairs": pa.array([np.frombuffer(pairs, np.int64)], pa.list_(pa.int64())),
                     "counts": pa.array([np.frombuffer(counts, np.int64)], pa.list_(pa.int64()))})


def _count_pairs(runs: DataFrame) -> DataFrame:
    """In how many documents each pair is linked: one row per radix, in order of pairs."""
    counts, left = runs.select(*_COUNTS.names), runs.select("run").distinct().count()
    while True:
        left = -(-left // FAN_IN)
        dealt = counts.withColumn("part", F.pmod(F.xxhash64("run"), F.lit(max(left, 1))))
        counts = stored(map_groups(dealt, ("radix", "part"), _merge, _COUNTS), "pair-counts")
        if left <= 1:
            return counts


def _contributions(runs: DataFrame, merged: DataFrame) -> DataFrame:
    """What each run's documents get from the merged counts: ``n_best`` and ``count_sum`` by run and place."""
    found = merged.toArrow()
    pairs, counts = (np.concatenate([row.values.to_numpy() for row in found.column(name)]) for name in ("pairs", "counts"))
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order]
    starts = np.flatnonzero(np.append(True, pairs[1:] >> 32 != pairs[:-1] >> 32))
    highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.append(starts, len(pairs))))
    shared = runs.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest))

    def run(batches):
        pairs, counts, best = shared.value
        name, sums = None, None
        for batch in batches:
            for row in range(len(batch)):
                of, *columns = (column[row] for column in batch.columns)
                own, holders, places, links = (column.values.to_numpy() for column in columns)
                if of.as_py() != name:
                    if sums is not None:
                        yield _summed(name, sums)
                    name, sums = of.as_py(), np.zeros((2, 0), dtype=np.int64)
                if places.max() >= sums.shape[1]:
                    sums = np.pad(sums, ((0, 0), (0, places.max() + 1 - sums.shape[1])))
                at = np.repeat(np.searchsorted(pairs, own), holders)
                np.add.at(sums[0], places, links * best[at])
                np.add.at(sums[1], places, links * counts[at])
        if sums is not None:
            yield _summed(name, sums)

    return map_batches(runs.select("run", "pairs", "counts", "places", "links"), run,
                       "run long, place long, n_best long, count_sum long")


def _summed(name: int, sums: np.ndarray) -> pa.RecordBatch:
    places = np.flatnonzero(sums[1])
    return pa.RecordBatch.from_pydict({"run": np.full(len(places), name), "place": places,
                                       "n_best": sums[0][places], "count_sum": sums[1][places]})


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """How each document's tokens line up between two vocabularies, one row per input row.

    ``byte_file`` is a byte-level JSON definition (side A), ``piece_file`` a
    piece model that puts a space before each text (side B); A gets that space
    too. Both are read here and sent to the tasks. Special tokens in a text are
    ordinary text.

    Columns: the id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is held by as many documents as any pair of its
    A id), ``count_sum`` (documents that hold the pair, summed over links) and
    ``groups_sha256`` of the groups' ids. NULL and empty texts, and texts that a
    side changes before it cuts them, have no tokens: zeros and an empty digest.
    Rows that repeat an id or have none are documents of their own.
    """
    with open(byte_file, encoding="utf-8") as source:
        definition = source.read()
    byte_ranks(definition)     # refuses others before any text is read
    with open(piece_file, "rb") as source:
        model = source.read()
    spark = docs.sparkSession
    narrow = docs.select(quoted(id_col).alias("id"), quoted(text_col).alias("text"))
    aligned, folder = _align(narrow, definition, model), scratch_folder(spark, "alignment")
    aligned.write.option("compression", "zstd").parquet(folder)
    aligned = spark.read.schema(aligned.schema).parquet(folder)
    runs, documents = aligned.filter("radix is not null"), aligned.filter("radix is null")

    merged = _count_pairs(runs)
    sizes = merged.select("radix", F.size("pairs").alias("n")).orderBy("radix").collect()
    blocks, room = [], 0
    for radix, n in sizes:
        if n > room:
            blocks.append([])
            room = BLOCK_PAIRS
        blocks[-1].append(radix)
        room -= n
    links = spark.createDataFrame([], "run long, place long, n_best long, count_sum long")
    for block in blocks:
        chosen = F.col("radix").isin(block)
        links = links.unionByName(_contributions(runs.filter(chosen), merged.filter(chosen)))
    sums = links.groupBy("run", "place").agg(*[F.sum(c).alias(c) for c in ("n_best", "count_sum")])
    return documents.join(sums, ["run", "place"], "left").select(
        F.col("id").alias(id_col), *_SUMS, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")],
        "groups_sha256")
