"""Draw a training mixture of a given size from a tree of sources with target weights.

The token budget goes down the tree (say domain, language, source), at each
node in proportion to its children's weights. A child that cannot fill its share
takes what it has; its siblings divide the rest by their weights. Only what a
whole family cannot supply is left to the parent's siblings.

A leaf's budget is spent in epochs. Each epoch puts the leaf's documents in a new
seeded order; whole epochs are read in full, and the last one up to the budget.
The end of that prefix is a single key per leaf, so documents are chosen by a
comparison, without sorting or moving texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwise.llm.common import quoted, stored

MAX_LEAVES = 100_000
SLOTS = 4096            # parts of a leaf's order that are summed before one of them is sorted

Path = tuple[str | None, ...]


@dataclass(frozen=True)
class Mixture:
    """Target weights by tree path; a node without an entry weighs ``default_weight``."""

    weights: Mapping[Path, float]
    tokens: int
    max_epochs: int = 4
    default_weight: float = 1.0
    seed: int = 0

    def weight(self, path: Path) -> float:
        return max(float(self.weights.get(path, self.default_weight)), 0.0)


def divide(budget: float, capacities: Sequence[float], weights: Sequence[float]) -> list[float]:
    """Shares of ``budget`` by weight, none above its capacity; what one leaves, the others divide."""
    shares = [0.0] * len(capacities)
    order = sorted((i for i in range(len(capacities)) if weights[i] > 0 and capacities[i] > 0),
                   key=lambda i: capacities[i] / weights[i])
    open_weight = sum(weights[i] for i in order)
    for i in order:  # those that fill up first come first
        shares[i] = min(capacities[i], budget * weights[i] / open_weight)
        budget -= shares[i]
        open_weight = max(open_weight - weights[i], weights[i] * 1e-12)
    return shares


def leaf_budgets(leaves: Mapping[Path, int], mixture: Mixture) -> dict[Path, int]:
    """Tokens to draw from each leaf, given the tokens each holds."""
    capacity: dict[Path, float] = {}
    children: dict[Path, set[Path]] = {}
    for leaf, tokens in leaves.items():
        open_path = all(mixture.weight(leaf[:n]) > 0 for n in range(1, len(leaf) + 1))
        for n in range(len(leaf), -1, -1):
            capacity[leaf[:n]] = capacity.get(leaf[:n], 0) + (tokens * mixture.max_epochs if open_path else 0)
            if n:
                children.setdefault(leaf[:n - 1], set()).add(leaf[:n])
    budgets: dict[Path, float] = {(): min(float(mixture.tokens), capacity.get((), 0.0))}
    waiting: list[Path] = [()]
    while waiting:
        node = waiting.pop()
        below = sorted(children.get(node, ()), key=lambda path: (path[-1] is not None, path[-1] or ""))
        shares = divide(budgets[node], [capacity[c] for c in below], [mixture.weight(c) for c in below])
        budgets.update(zip(below, shares))
        waiting += below
    return {leaf: int(budgets[leaf] + 1e-6) for leaf in leaves}


def count_tokens(text: Column) -> Column:
    """Words of the whole text; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _order(identity: Column, seed: Column) -> Column:
    """A document's place in a seeded order, as a number from 0 on."""
    return F.shiftrightunsigned(F.xxhash64(identity, seed), 1)


def draw_mixture(docs: DataFrame, levels: Sequence[str], mixture: Mixture, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The drawn documents with all their columns, ``tokens`` and ``epochs`` (how often each is read).

    ``levels`` names the tree's columns from the top; NULL is a value of its
    own. The order depends on the id alone, so rows that repeat an id, and all
    rows without one, are drawn together; where the budget ends inside such a
    group, the group stays out of the last epoch. Input columns called
    ``tokens`` or ``epochs`` are replaced.
    """
    spark = docs.sparkSession
    level_columns = [quoted(c).cast("string").alias(f"level{i}") for i, c in enumerate(levels)]
    names = [f"level{i}" for i in range(len(levels))]
    identity = F.coalesce(quoted(id_col).cast("string"), F.lit(""))
    measured = stored(docs.select(*level_columns, identity.alias("id"), count_tokens(quoted(text_col)).alias("tokens")),
                      "tokens")
    totals = measured.groupBy(*names).agg(F.sum("tokens").alias("tokens")).limit(MAX_LEAVES + 1).collect()
    if len(totals) > MAX_LEAVES:
        raise ValueError(f"the mixture tree has more than {MAX_LEAVES} leaves")
    leaves = {tuple(row[n] for n in names): row["tokens"] for row in totals}
    plan = [(*leaf, budget // max(leaves[leaf], 1), budget % max(leaves[leaf], 1))
            for leaf, budget in leaf_budgets(leaves, mixture).items()]
    fields = ", ".join(f"{n} string" for n in names)
    planned = F.broadcast(spark.createDataFrame(plan, f"{fields}, full long, rest long"))  # MAX_LEAVES rows at most

    seed = F.col("full") + F.lit(mixture.seed * 1_000_003)
    ordered = (_join_levels(measured, planned, names).filter("rest > 0")
               .withColumn("key", _order(F.col("id"), seed)).withColumn("slot", F.col("key") % SLOTS))
    by_slot = Window.partitionBy(*names).orderBy("slot")
    slots = (ordered.groupBy(*names, "rest", "slot").agg(F.sum("tokens").alias("tokens"))
             .withColumn("upto", F.sum("tokens").over(by_slot))
             .filter("upto > rest").groupBy(*names)
             .agg(F.min(F.struct("slot", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left"))).alias("end")))
    cut = F.broadcast(slots.select(*names, F.col("end.slot").alias("end_slot"), F.col("end.left").alias("left")))
    by_key = Window.partitionBy(*names).orderBy("key")
    ends = (_join_levels(ordered, cut, names).filter("slot = end_slot")
            .groupBy(*names, "end_slot", "left", "key").agg(F.sum("tokens").alias("tokens"))
            .withColumn("upto", F.sum("tokens").over(by_key))
            .groupBy(*names, "end_slot").agg(F.max(F.when(F.col("upto") <= F.col("left"), F.col("key"))).alias("end_key")))
    chosen = _join_levels(planned, stored(ends, "prefix-ends"), names)

    own = [c for c in docs.columns if c not in ("tokens", "epochs")]
    rows = docs.select(*[quoted(c).alias(f"c{i}") for i, c in enumerate(own)], *level_columns,
                       identity.alias("id"), count_tokens(quoted(text_col)).alias("tokens"))
    key = _order(F.col("id"), seed)
    slot = key % SLOTS
    in_prefix = (slot < F.col("end_slot")) | ((slot == F.col("end_slot")) & (key <= F.col("end_key")))
    epochs = F.col("full") + F.when(in_prefix, 1).otherwise(0)
    return (_join_levels(rows, F.broadcast(chosen), names).withColumn("epochs", epochs.cast("int"))
            .filter("epochs > 0")
            .select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(own)], "tokens", "epochs"))


def _join_levels(rows: DataFrame, leaves: DataFrame, names: list[str]) -> DataFrame:
    """Left join on the tree's columns in which NULL equals NULL."""
    renamed = leaves.select(*[F.col(n).alias(f"{n}_") if n in names else F.col(n) for n in leaves.columns])
    match = F.lit(True)
    for name in names:
        match &= rows[name].eqNullSafe(renamed[f"{name}_"])
    return rows.join(renamed, match, "left").drop(*[f"{n}_" for n in names])
