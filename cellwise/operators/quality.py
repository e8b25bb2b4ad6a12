"""Named data-quality rules ("expectations").

A rule is a boolean SQL predicate over a cleansed row.  A ``drop`` rule
removes failing rows; a ``warn`` rule keeps them and only counts the
violation.  A row passes a rule only when the predicate is TRUE, so a NULL
predicate counts as a failure.  Every rule is evaluated over all rows of the
dataset before any row is dropped.

Counting happens in the same pass that writes the cleansed table
(``DataFrame.observe``) or, as a standalone report, in a single aggregation
per dataset; neither brings rows to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

DROP = "drop"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


@dataclass(frozen=True)
class RuleSet:
    dataset: str
    rules: tuple[Rule, ...]

    @property
    def drop_rules(self) -> tuple[Rule, ...]:
        return tuple(r for r in self.rules if r.action == DROP)

    @property
    def warn_rules(self) -> tuple[Rule, ...]:
        return tuple(r for r in self.rules if r.action == WARN)

    def keep(self) -> Column:
        """TRUE for rows passing every drop rule."""
        return _all(self.drop_rules)

    def clean(self) -> Column:
        """TRUE for rows passing every rule, drop and warn."""
        return _all(self.rules)

    def failed_drop_rules(self) -> Column:
        """Names of the failed drop rules in rule order, joined by ', '."""
        parts = [F.when(~r.passes(), F.lit(r.name)) for r in self.drop_rules]
        return F.concat_ws(", ", *parts)


def _all(rules: tuple[Rule, ...]) -> Column:
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.passes()
    return cond


def apply_drop_rules(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Keep the rows that pass every drop rule (warned rows flow on)."""
    return df.filter(rules.keep())


def observe_rules(df: DataFrame, rules: RuleSet) -> tuple[DataFrame, Observation]:
    """Attach rule counters to ``df``; they fill when an action runs over it.

    Counted: ``rows`` (input), ``pass__<rule>`` per rule, ``kept`` (passes
    all drop rules) and ``warned`` (kept but fails a warn rule).  Place this
    before the drop filter so every rule sees every input row.
    """
    obs = Observation(f"expectations_{rules.dataset}")
    return df.observe(obs, *_counters(rules)), obs


def count_rules(df: DataFrame, rules: RuleSet) -> dict[str, int]:
    """The counters of ``observe_rules`` from a pass of its own.

    For writes that shuffle: once rows turn out to be missing after a shuffle,
    the plan drops the steps before it, and observed counters never arrive.
    """
    return df.agg(*_counters(rules)).first().asDict()


def _counters(rules: RuleSet) -> list[Column]:
    exprs = [F.count(F.lit(1)).alias("rows")]
    exprs += [F.count_if(r.passes()).alias(f"pass__{r.name}") for r in rules.rules]
    exprs.append(F.count_if(rules.keep()).alias("kept"))
    exprs.append(F.count_if(rules.keep() & ~rules.clean()).alias("warned"))
    return exprs


def metrics_rows(rules: RuleSet, observed: dict) -> list[tuple[str, str, str, int, int]]:
    """Turn observed counters into (dataset, rule, action, passed, failed) rows."""
    total = int(observed["rows"])
    out = []
    for r in rules.rules:
        passed = int(observed[f"pass__{r.name}"])
        out.append((rules.dataset, r.name, r.action, passed, total - passed))
    return out


def expectation_counts(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Passed and failed rows per rule of one dataset, in one aggregation.

    ``df`` is the projected, pre-drop dataset.  Output columns: dataset,
    rule, action, passed, failed (one row per rule, in rule order).
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(r.passes()).alias(f"p{i}") for i, r in enumerate(rules.rules)]
    counted = df.agg(*aggs)
    stacked = ", ".join(
        f"{i}, '{r.name}', '{r.action}', p{i}" for i, r in enumerate(rules.rules))
    return (counted
            .selectExpr("rows", f"stack({len(rules.rules)}, {stacked}) AS (ord, rule, action, passed)")
            .select(F.lit(rules.dataset).alias("dataset"), "ord", "rule", "action",
                    F.col("passed").cast("bigint").alias("passed"),
                    (F.col("rows") - F.col("passed")).cast("bigint").alias("failed")))


def rejected_rows(df: DataFrame, rules: RuleSet, id_column: str) -> DataFrame:
    """Rows removed by drop rules, with the names of the rules they fail.

    Output columns: dataset, record_id (the row's own id, NULL when
    missing), failed_rules.  Rows passing every drop rule never appear.
    """
    return (df.filter(~rules.keep())
            .select(F.lit(rules.dataset).alias("dataset"),
                    F.col(id_column).cast("bigint").alias("record_id"),
                    rules.failed_drop_rules().alias("failed_rules")))
