"""Operators with one right answer, compared with brute force on small and on odd tables."""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cellwise.llm import cover_tree, jobs, near_duplicates, url_rules, warc_archive
from cellwise.operators import components


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


@pytest.fixture(params=["tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_nearest_vectors_match_brute_force(spark, folder):
    vectors = {r.vec_id: [math.floor(256 * float(x)) for x in r.embedding] for r in table(spark, folder, "embeddings")
               if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}
    expected = set()
    for query in (i for i in vectors if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, folder).collect()} == expected


def test_nearest_vectors_odd_rows(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (4, None), (5, [None, 1.0]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (None, [9.0, 9.0]), (8, [1.0]), (2, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    found = cover_tree.top_matches(vectors, F.col("vec_id") == 1, k=5, scale=1).collect()
    assert [tuple(r) for r in sorted(found)] == [(1, 1, 2, 1), (1, 2, 3, 1), (1, 3, 8, 1)]
    assert cover_tree.top_matches(vectors.limit(0), F.col("vec_id") == 1).count() == 0


def shingled(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def test_near_duplicate_groups_match_brute_force(spark, folder):
    sets = {r.doc_id: shingled(r.text) for r in table(spark, folder, "documents")}
    holders = defaultdict(list)
    for doc, found in sets.items():
        for shingle in found:
            holders[shingle].append(doc)
    group = {doc: doc for doc in sets}

    def top(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    for doc, found in sets.items():
        for other, common in Counter(o for s in found for o in holders[s] if o < doc).items():
            if 100 * common >= 80 * (len(found) + len(sets[other]) - common):
                low, high = sorted((top(doc), top(other)))
                group[high] = low
    expected = {(doc, len(found), top(doc), top(doc) == doc) for doc, found in sets.items()}
    assert {tuple(r) for r in jobs.near_duplicate_groups(spark, folder).collect()} == expected


def test_near_duplicates_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(3, text), (5, text.upper()), (9, text + " more"), (1, None), (2, ""), (4, "two words"), (6, "TWO words"),
            (3, text), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("clash"))
    judged = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert judged == {(3, 3, True), (5, 3, False), (9, 3, False), (1, 1, True), (2, 2, True), (4, 4, True),
                      (6, 4, False), (None, None, True)}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 3, 4]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_inside_a_family_of_templates(spark):
    """Any two of 80 texts are 79% alike; ten pairs share three words more and reach 80%."""
    template = [f"common{i}" for i in range(268)]
    rows = []
    for i in range(80):
        extra = [f"pair{i // 2}x{j}" if 40 <= i < 60 else f"own{i}x{j}" for j in range(3)]
        rows.append((i, " ".join(template + extra + [f"own{i}x{j}" for j in range(3, 36)])))
    judged = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in judged} == {i: i - i % 2 if 40 <= i < 60 else i for i in range(80)}


def test_near_duplicates_compare_a_large_family_in_few_passes(spark, monkeypatch):
    """Any two of 200 texts are 79% alike; half of them have a partner that reaches 80%."""
    compared = []

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar_pairs(pairs, *rest)

    similar_pairs = near_duplicates._similar_pairs
    monkeypatch.setattr(near_duplicates, "_similar_pairs", counted)
    template = [f"common{i}" for i in range(268)]
    rows = []
    for i in range(200):
        extra = [f"pair{i // 2}x{j}" if i % 4 < 2 else f"own{i}x{j}" for j in range(3)]
        rows.append((i, " ".join(template + extra + [f"own{i}x{j}" for j in range(3, 36)])))
    judged = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in judged} == {i: i - i % 2 if i % 4 < 2 else i for i in range(200)}
    assert len(compared) <= 3 and sum(compared) < 200 * 20


def test_components_of_a_chain_and_a_ring(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, 101), (101, 102), (102, 100)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {**{i: 10 for i in range(10, 41)}, 100: 100, 101: 100, 102: 100}


def test_archives_round_trip(spark, folder):
    payloads = {r.page_id: (r.html or "").encode() for r in table(spark, folder, "pages")}
    first = {}
    for page, payload in sorted(payloads.items()):
        first.setdefault(payload, page)
    expected = {(page, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(),
                 "response" if first[p] == page else "revisit", None if first[p] == page else first[p])
                for page, p in payloads.items()}
    assert {tuple(r)[:5] for r in jobs.archived_pages(spark, folder).collect()} == expected


def test_archived_payloads_and_selected_reads(spark, tmp_path):
    rows = [(1, "http://a.example/", "x\r\n\r\ny"), (2, "http://a.example/\nFake: field", "same"), (3, None, "same"),
            (4, "http://b.example/é", None), (5, "", "é" * 100_000), (None, "http://c.example/", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = tmp_path.as_uri()
    index = warc_archive.write_archives(pages, folder, min_revisit_bytes=4)
    read = {r.page_id: r for r in warc_archive.read_archives(index, folder).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload and bytes(r.payload).decode()) for i, r in read.items()} == {
        1: ("response", None, "x\r\n\r\ny"), 2: ("response", None, "same"), 3: ("revisit", 2, None),
        4: ("response", None, b""), 5: ("response", None, "é" * 100_000), None: ("revisit", 2, None)}
    assert [r.page_id for r in warc_archive.read_archives(index.filter("page_id = 5"), folder).collect()] == [5]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://a.net/x?y", "a.net", "/x", "net/", "block"),
    ("HTTP://Sub.Example.NET/en/a#b", "sub.example.net", "/en/a", "example.net/en/", "allow"),
    ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
    ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://x.example.com/a://b.net/", "x.example.com", "/a://b.net/", None, "allow"),
    ("a.net/x", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
])
def test_url_verdicts(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "clash")], "page_id long, url string, host string")
    assert [tuple(r) for r in url_rules.judge_urls(pages, jobs.URL_RULES).collect()] == [(1, host, path, rule, verdict)]


def test_url_rules_nest(spark):
    rules = [url_rules.UrlRule(p, v) for p, v in (
        ("com/", "block"), ("a.com/", "allow"), ("b.a.com/", "block"), ("b.a.com/x/", "allow"), ("c.com/", "allow"))]
    urls = {"http://z.com/": "com/", "http://a.com/": "a.com/", "http://q.b.a.com/y": "b.a.com/",
            "http://b.a.com/x/1": "b.a.com/x/", "http://bb.a.com/": "a.com/", "http://c.com/": "c.com/",
            "http://a-b.com/": "com/"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge_urls(pages, rules).collect()
    assert {r.page_id: r.rule for r in found} == dict(enumerate(urls.values()))
