"""Allow and block rules for URLs, matched by a sorted sweep over host intervals.

A rule names a host and a path prefix (``example.net/en/``). It fits the host
and all its subdomains when the URL's path starts with the rule's path. Hosts
are keyed by their labels in reverse order (``net.example.``), so everything
below a host is one interval of keys and intervals only nest. A sweep over the
sorted interval ends keeps the stack of rules in force; between two ends the
stack does not change. URLs are merged with these ends in key order, each URL
taking the stack of the last end before it.

The rule list is small next to the URLs (at most ``MAX_RULES``), so every group
of URLs is merged with all of it. That leaves URLs free to be dealt evenly over
tasks: a host with a third of all rows is no heavier than any other.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwise.llm.common import quoted

MAX_RULES = 100_000
GROUPS_PER_PARTITION = 16


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is ``host/path``; ``verdict`` is ``allow`` or ``block``."""

    pattern: str
    verdict: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0].lower()

    @property
    def path(self) -> str:
        host, slash, path = self.pattern.partition("/")
        return slash + path


def url_host(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """The text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """``blog.example.net`` as ``net.example.blog.``; NULL for an empty host."""
    return F.when(host != "", F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def sweep_rules(rules: Iterable[UrlRule]) -> list[tuple[str, list[tuple[str, str, str]]]]:
    """Interval ends in key order, each with the rules in force from there on, longest first."""
    by_key: dict[str, list[UrlRule]] = {}
    for rule in dict.fromkeys(rules):
        if rule.host:
            by_key.setdefault(".".join(reversed(rule.host.split("."))) + ".", []).append(rule)
    if sum(map(len, by_key.values())) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} URL rules")
    ends: dict[str, list[UrlRule]] = {}
    stack: list[tuple[str, list[UrlRule]]] = []

    def close_until(key: str | None) -> None:
        while stack and (key is None or not key.startswith(stack[-1][0])):
            closed = stack.pop()[0]
            # '/' follows '.', so this is the first key after everything below the host.
            ends[closed[:-1] + "/"] = stack[-1][1] if stack else []

    for key in sorted(by_key, key=lambda k: k.encode("utf-8")):
        close_until(key)
        active = (stack[-1][1] if stack else []) + by_key[key]
        stack.append((key, active))
        ends[key] = active
    close_until(None)
    order = sorted(ends.items(), key=lambda e: e[0].encode("utf-8"))
    return [(key, [(r.path, r.pattern, r.verdict) for r in sorted(
        active, key=lambda r: (-len(r.pattern), -len(r.host), r.pattern, r.verdict))]) for key, active in order]


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], url_col: str = "url", id_col: str = "page_id",
               default: str = "allow") -> DataFrame:
    """One row per input row: the id, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides; of equally long ones, that with the
    longer host, then the smaller pattern. URLs without ``://`` and NULL URLs
    have an empty host and path, fit no rule and get ``default``. Repeated
    rows are judged alike and all returned; other columns are ignored.
    """
    spark = pages.sparkSession
    ends = sweep_rules(rules)
    groups = GROUPS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    url = quoted(url_col)
    urls = (pages.select(quoted(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
            .select((F.monotonically_increasing_id() % groups).alias("group"), host_key(F.col("host")).alias("key"),
                    F.lit(1).alias("kind"), "id", "host", "path"))
    active_type = "array<struct<path:string,rule:string,verdict:string>>"
    starts = spark.createDataFrame(ends, f"key string, active {active_type}")
    starts = (starts.crossJoin(F.broadcast(spark.range(groups).withColumnRenamed("id", "group")))
              .select("group", "key", F.lit(0).alias("kind"), "active"))
    in_order = Window.partitionBy("group").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    merged = urls.unionByName(starts, allowMissingColumns=True).withColumn(
        "active", F.last("active", ignorenulls=True).over(in_order))
    fitting = F.get(F.filter("active", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    return (merged.filter(F.col("kind") == 1).withColumn("hit", fitting)
            .select(F.col("id").alias(id_col), "host", "path", F.col("hit.rule").alias("rule"),
                    F.coalesce("hit.verdict", F.lit(default)).alias("verdict")))
