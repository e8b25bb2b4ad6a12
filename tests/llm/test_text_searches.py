"""Token counts, ranked search and token alignment against plain restatements."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellwise.llm import jobs, term_search, token_alignment, token_counts


@pytest.fixture(params=["tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def texts_of(spark, folder, name="documents"):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(
        {"documents": "doc_id", "benchmark": "item_id"}[name], "text").collect()]


@pytest.fixture(scope="module")
def word_tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(jobs.tokenizer_path("word_bpe_49k.json"))


def test_token_counts_equal_the_tokenizer(spark, folder, word_tokenizer):
    expected = set()
    for doc, text in texts_of(spark, folder):
        n = len(word_tokenizer.encode(text or "", add_special_tokens=False).ids)
        expected.add((doc, len((text or "").encode()), n, n > 2048))
    assert {tuple(r) for r in jobs.token_counts(spark, folder).collect()} == expected


def test_token_counts_of_odd_texts(spark, word_tokenizer):
    # Made up for the test: special tokens, white space beyond ASCII, joined accents, letters that fold to others.
    texts = ["", " \n", "x<|endoftext|>y <|ENDOFTEXT|>", "a b　c\u0085d \x1cx", "é ́e ΟΔΟΣ İ",
             "it's IT'S 1234 ٣½ 日本語 😀", "long " * 50_000, "x" * 20_000]
    rows = [(i, text) for i, text in enumerate([*texts, texts[2]])] + [(99, None), (None, "one word")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_tokens", F.lit("clash"))
    path = jobs.tokenizer_path("word_bpe_49k.json")
    counted = token_counts.count_tokens(docs, path)
    expected = Counter((i, len(word_tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    assert Counter((r.doc_id, r.n_tokens) for r in counted.collect()) == expected
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_token_counts_refuse_a_tokenizer_that_keeps_white_space(spark):
    with pytest.raises(ValueError, match="white space"):
        token_counts.count_tokens(spark.createDataFrame([("a",)], "text string"),
                                  jobs.tokenizer_path("byte_bpe_50k.json"))


def ranked(docs, items, k=20):
    """The search restated: every item against every document."""
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]

    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    expected = set()
    for item, text in items:
        scores = []
        for doc, found in counted:
            m = 75 + 25 * found.total() * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * found[t] // (1000 * found[t] + 12 * m)) for t in terms(text) if found[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        expected |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return expected


def test_benchmark_search_matches_brute_force(spark, folder):
    found = [tuple(r) for r in jobs.benchmark_search(spark, folder).collect()]
    assert len(found) == len(set(found))
    assert set(found) == ranked(texts_of(spark, folder), texts_of(spark, folder, "benchmark"))


def test_search_odd_rows_and_blocks(spark, monkeypatch):
    docs = [(1, "Red fox, red FOX"), (2, "red fox red fox"), (3, None), (4, ""), (5, "éa é a foxes"), (6, "-- !"),
            (None, "red hen"), (7, "hen " * 30_000), (8, "fox fox")]
    items = [("a", "fox red red"), ("b", "É é"), ("c", None), ("d", ""), ("e", "absent"), ("f", "hen"), (None, "a"),
             ("g", "FOX fox")]
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash"))
    asked = spark.createDataFrame(items + items[:1], "item_id string, text string")
    expected = ranked(docs, items)
    assert {tuple(r) for r in term_search.search(rows, asked).collect()} == expected
    monkeypatch.setattr(term_search, "BLOCK_QUERIES", 2)
    assert {tuple(r) for r in term_search.search(rows, asked).collect()} == expected
    assert term_search.search(rows.limit(0), asked).count() == 0
    assert term_search.search(rows, asked.limit(0)).count() == 0


def aligned(docs):
    """The alignment restated with sets of byte offsets and all links of each group."""
    import hashlib

    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    letters = Tokenizer.from_file(jobs.tokenizer_path("byte_bpe_50k.json"))
    letters.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=jobs.tokenizer_path("piece_bpe_32k.model"))
    found = []
    for doc, text in docs:
        encoding = letters.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, token_counts.entry_bytes(token)) for i, token in zip(encoding.ids, encoding.tokens)]
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode())
             for i, p in ((i, pieces.id_to_piece(i)) for i in pieces.encode(text or ""))]
        if not text or not (b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode()):
            found.append((doc, 0, 0, [], ""))
            continue
        groups, left, right, end_a, end_b, rest = [], [], [], 0, 0, list(b)
        for i, token in a:
            left.append(i)
            end_a += len(token)
            while rest and end_b < end_a:
                right.append(rest[0][0])
                end_b += len(rest.pop(0)[1])
            if end_a == end_b:
                groups.append((left, right))
                left, right = [], []
        listed = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        found.append((doc, len(a), len(b), groups, hashlib.sha256(listed.encode()).hexdigest()))
    links = [[(x, y) for left, right in groups for x in left for y in right] for *_, groups, _ in found]
    count = Counter(pair for pairs in links for pair in set(pairs))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(n, best.get(x, 0))
    return Counter((doc, n_a, n_b, len(groups), len(pairs), sum(count[p] == best[p[0]] for p in pairs),
                    sum(count[p] for p in pairs), digest)
                   for (doc, n_a, n_b, groups, digest), pairs in zip(found, links))


def test_token_alignment_matches_brute_force(spark, folder):
    assert Counter(tuple(r) for r in jobs.token_alignment(spark, folder).collect()) == aligned(texts_of(spark, folder))


def test_token_alignment_of_odd_texts_in_many_runs_and_blocks(spark, monkeypatch):
    # Made up for the test.
    docs = [(1, None), (2, ""), (3, " "), (4, "a▁b"), (5, "日本語 😀 é é"), (6, "<|endoftext|> <s> <unk> <0x41>"),
            (7, "  two  spaces\n\n\tlines "), (8, "same text"), (8, "same text"), (None, "same text"), (9, "ab" * 9_000),
            (10, "word " * 9_000), (11, "\x00 \x01"), (12, "a" + " " * 600_000 + "b"), *[(i, f"item {i} of the list") for i in range(20, 60)]]
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumn("run", F.lit("clash"))
    files = jobs.tokenizer_path("byte_bpe_50k.json"), jobs.tokenizer_path("piece_bpe_32k.model")
    for name, value in (("RUN_RECORDS", 20), ("FAN_IN", 4), ("BLOCK_PAIRS", 30)):
        monkeypatch.setattr(token_alignment, name, value)
    found = token_alignment.align_tokens(rows.repartition(3), *files)
    assert Counter(tuple(r) for r in found.collect()) == aligned(docs)
    assert token_alignment.align_tokens(rows.limit(0), *files).count() == 0
