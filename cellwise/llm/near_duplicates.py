"""Near-duplicate groups of documents by min-max hashing.

Documents with equal shingle sets form a class and go on as one. The classes'
min-max signatures are cut into bands; classes that share a band may be
similar. Inside a band's bucket not every pair is compared: the best-connected
members serve as hubs, and every member is compared with them on full shingle
sets. The original of a group of copies shares more bands with the rest than
any copy does, so hubs link groups of any size with a few comparisons per
member. Members of buckets that still differ in component go through an exact
filter: similar sets must share one of their rarest shingles. Each such shingle
first gets a hub of its own, which links groups that one bucket mixes; then all
its holders that still differ in component are compared. The number of passes
is fixed, so a group's bucket rows grow no faster than the group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.llm import shingles
from cellwise.llm.common import annotate, id_marks, marked, quoted, stored
from cellwise.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
HUBS = 4               # per bucket
MAX_COUNTERS = 1 << 25 # of shingles; with more shingles than that, rare ones are told apart less well


def _sketch(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Per row: set size, the set's fingerprint and the band keys."""
    outputs = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("f1", T.LongType()),
                            T.StructField("f2", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])

    def start():
        def compute(texts):
            rows = []
            for text in texts:
                found = shingles.shingle_set(text.as_py(), words)
                rows.append((len(found), *shingles.fingerprint(found),
                             shingles.band_keys(found) if len(found) else []))
            return [list(column) for column in zip(*rows)] if rows else [[], [], [], []]
        return compute

    narrow = docs.select(quoted(id_col).alias("id"), quoted(text_col).alias("text"))
    return annotate(narrow, ["text"], outputs, start, ["id"])


def _shingle_sets(docs: DataFrame, id_col: str, text_col: str, words: int, ids: DataFrame) -> DataFrame:
    """The shingle sets of the documents in ``ids``, and of few others.

    The ids go to every task as a table of bits, so texts need neither a
    shuffle nor a way back from the Python workers.
    """
    narrow = docs.select(quoted(id_col).alias("id"), quoted(text_col).alias("text"))
    shared = id_marks(ids)

    def start():
        marks = shared.value

        def compute(slots, texts):
            return [[shingles.shingle_set(text.as_py(), words).view("int64") if likely else None
                     for likely, text in zip(marked(marks, slots).tolist(), texts)]]
        return compute

    outputs = T.StructType([T.StructField("shingles", T.ArrayType(T.LongType()))])
    return annotate(narrow.withColumn("slot", F.xxhash64("id")), ["slot", "text"], outputs, start,
                    ["id"]).filter("shingles is not null")


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Pairs of the hubs of each bucket with its other members, each pair once."""
    hubs = members.filter(F.col("rank") <= HUBS).select("key", F.col("id").alias("hub"))
    return (members.join(hubs, "key").filter("id != hub")
            .select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct())


def _labelled(rows: DataFrame, components: DataFrame) -> DataFrame:
    """``rows`` with the component of their ``id``, which is the id itself where nothing is linked with it."""
    return rows.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _uncompared(members: DataFrame, components: DataFrame) -> DataFrame:
    """The ids of members that were no hubs, of buckets where such members differ in component."""
    waiting = members.filter((F.col("n") > HUBS + 1) & (F.col("rank") > HUBS)).select("key", "id")
    apart = (_labelled(waiting, components).groupBy("key")
             .agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("key"))
    return waiting.join(apart, "key", "left_semi").select("id").distinct()


def _rare_shingles(docs: DataFrame, percent: int) -> DataFrame:
    """The shingles of each set of which a similar set must hold one, if another set may have them.

    ``place`` is a shingle's position in its set, rarest first. Shingles are
    counted in a table of bounded size; where two share a counter they pass for
    less rare, which costs comparisons but never loses a pair.
    """
    total = docs.agg(F.coalesce(F.sum(F.size("shingles")), F.lit(0))).first()[0]
    size = min(max(1 << (4 * total).bit_length(), 1 << 12), MAX_COUNTERS)
    words = (docs.select(F.explode("shingles").alias("shingle"))
             .groupBy(F.col("shingle").bitwiseAND(size - 1).alias("slot"))
             .agg(F.least(F.count(F.lit(1)), F.lit(255)).alias("n")).groupBy(F.shiftright("slot", 3).alias("place"))
             .agg(F.expr("bit_or(shiftleft(n, int(slot & 7) * 8))").alias("counts")).toArrow())
    counters = np.zeros(size >> 3, dtype=np.int64)
    counters[words.column("place").to_numpy()] = words.column("counts").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(counters.view(np.uint8))

    def start():
        table = shared.value

        def compute(sets):
            keys, places = [], []
            for found in sets:
                found = found.values.to_numpy()
                count = table[found & (size - 1)]
                first = np.lexsort((found, count))[:len(found) - -(-percent * len(found) // 100) + 1]
                place = np.flatnonzero(count[first] > 1)
                keys.append(found[first[place]])
                places.append(place)
            return [keys, places]
        return compute

    outputs = T.StructType([T.StructField("keys", T.ArrayType(T.LongType())),
                            T.StructField("places", T.ArrayType(T.LongType()))])
    rare = annotate(docs.withColumn("size", F.size("shingles")), ["shingles"], outputs, start, ["id", "size"])
    return rare.select("id", "size", F.inline(F.arrays_zip("keys", "places")).alias("shingle", "place"))


def _holders(rare: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of ``rare`` whose shingle several components hold, with its ``largest`` component and a hub from that."""
    rare = _labelled(rare.select("id", "size", "shingle", "place"), components)
    largest = (rare.groupBy("shingle", "component")
               .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "size", "place")).alias("hub"))
               .groupBy("shingle").agg(F.max_by(F.struct("component", "hub"), "n").alias("most"),
                                       F.count(F.lit(1)).alias("n"))
               .filter("n > 1").select("shingle", F.col("most.component").alias("largest"), "most.hub"))
    return rare.join(largest, "shingle")


def _enough(one: str, other: str, percent: int) -> Column:
    """Whether two sets may be similar by what follows a common shingle.

    Up to their first common shingle, rarest first, two sets have nothing in
    common; what follows it must be enough for both.
    """
    return F.expr(f"least({one}.size - {one}.place, {other}.size - {other}.place) * {100 + percent}"
                  f" >= ({one}.size + {other}.size) * {percent}")


def _rare_hub_pairs(holders: DataFrame, percent: int) -> DataFrame:
    """Pairs of each rare shingle's hub with its holders of other components whose sets may be similar."""
    return (holders.alias("one").filter(F.expr("component != largest") & _enough("one", "hub", percent))
            .select(F.greatest("id", "hub.id").alias("a"), F.least("id", "hub.id").alias("b")).distinct())


def _rare_pairs(holders: DataFrame, percent: int) -> DataFrame:
    """All pairs of holders of a rare shingle, of different components, whose sets may be similar."""
    # Members of a shingle's largest component need no comparison with each other.
    one, other = holders.filter("component != largest").drop("hub").alias("one"), holders.drop("hub").alias("other")
    once = F.expr("one.component != other.component and (other.component = other.largest or one.id > other.id)")
    return (one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & once & _enough("one", "other", percent))
            .select(F.greatest("one.id", "other.id").alias("a"), F.least("one.id", "other.id").alias("b")).distinct())


def _similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(one, "a").join(other, "b")
            .select("a", "b", common.alias("common"), (F.size("sa") + F.size("sb") - common).alias("union"))
            .filter(100 * F.col("common") >= percent * F.col("union")).select("a", "b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per input row: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of ``words``-word shingles share
    at least ``percent`` of the union. ``component_id`` is the smallest id that
    links reach; ``kept`` marks the rows that have it. Texts without words are
    linked with nothing. Rows that repeat an id stand for one document, linked
    by any of their texts. Rows without an id stay alone: no component, kept.
    """
    sketches = stored(_sketch(docs, id_col, text_col, words), "sketches")
    linkable = sketches.filter("id is not null and n_shingles > 0")
    classes = stored(linkable.groupBy("f1", "f2").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")),
                     "classes")
    leaders = linkable.join(classes.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    banded = leaders.select("id", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"),
                                       F.count(F.lit(1)).alias("n")).filter("low != high").select("key", "n")
    members = stored(banded.join(shared, "key"), "buckets")
    weight = members.groupBy("id").agg(F.sum("n").alias("weight"))
    best = Window.partitionBy("key").orderBy(F.desc("weight"), "id")
    members = stored(members.join(weight, "id").withColumn("rank", F.row_number().over(best)).drop("weight"), "buckets")

    sets = stored(_shingle_sets(docs, id_col, text_col, words, members.select("id").distinct()), "sets")

    # Texts that share an id hold their classes together.
    links = (linkable.join(classes.filter("n > 1"), ["f1", "f2"]).filter("id != first")
             .select(F.col("id").alias("a"), F.col("first").alias("b")))
    same_id = linkable.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select("id")
    links = links.join(same_id, F.col("a") == F.col("id"), "left_semi").distinct()

    links = links.unionByName(stored(_similar_pairs(_hub_pairs(members), sets, percent), "links"))
    components = connected_components(links)
    live = stored(_uncompared(members, components), "live")
    if not live.isEmpty():
        rare = stored(_rare_shingles(stored(sets.join(live, "id"), "uncompared"), percent), "rare")
        for pairs in (_rare_hub_pairs, _rare_pairs):
            rare = stored(_holders(rare, components), "rare")
            links = links.unionByName(stored(_similar_pairs(pairs(rare, percent), sets, percent), "links"))
            components = connected_components(links)

    named = classes.join(components, F.col("first") == F.col("id"), "left").select(
        "f1", "f2", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return (sketches.drop("bands").join(named, ["f1", "f2"], "left")
            .withColumn("component", F.when(F.col("id").isNotNull(), component))
            .select(F.col("id").alias(id_col), "n_shingles", F.col("component").alias("component_id"),
                    F.col("id").eqNullSafe(F.col("component")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Keep one document of each group, with all its columns; repeated rows of an id go too."""
    judged = stored(near_duplicates(docs, id_col, text_col, words, percent), "judged").withColumnRenamed(id_col, "id")
    repeated = judged.filter("id is not null").groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("kept").alias("kept")).filter("rows > 1")
    leave = stored(judged.filter("not kept").select("id").unionByName(repeated.select("id")).distinct(), "leave")
    rows = docs.select(*[quoted(c).alias(f"c{i}") for i, c in enumerate(docs.columns)])
    key = f"c{docs.columns.index(id_col)}"
    kept = rows.join(leave, F.col(key) == leave["id"], "left_anti")
    if not repeated.isEmpty():
        chosen = repeated.filter("kept").select("id")
        kept = kept.unionByName(rows.join(chosen, F.col(key) == chosen["id"], "left_semi").dropDuplicates([key]))
    return kept.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])
