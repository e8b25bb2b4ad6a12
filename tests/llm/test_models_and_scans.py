"""Learned operators against held-out rows; scans and mixtures against planted cases."""

from __future__ import annotations

import math
import random
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellwise.llm import decontamination, jobs, language_profiles, licence_sentences, mixture, quality_model


def test_word_scores_match_brute_force(spark, odd):
    texts = {r.doc_id: (r.text or "").encode().lower().split()
             for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    held = {doc for doc in texts if crc32(str(doc).encode()) % 5 == 1}
    counts = Counter(w for doc, words in texts.items() if doc not in held for w in [*words, "end"])
    total = math.log10(counts.total() + 0.5 * (len(counts) + 1))
    for row in jobs.text_probabilities(spark, odd).collect():
        words = [*texts[row.doc_id], "end"]
        assert row.held_out == (row.doc_id in held)
        assert (row.n_tokens, row.train_tokens) == (len(words), counts.total())
        assert row.n_known == sum(w in counts for w in words)
        assert row.base_score == pytest.approx(sum(math.log10(counts[w] + 0.5) - total for w in words))
        assert row.score < 0
        assert row.bits_per_byte < 4 or len(words) < 20


def test_languages_of_held_out_documents(spark, sf001):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held = [r for r in jobs.document_languages(spark, sf001).collect() if r.held_out]
    assert all(0 <= r.score <= 1 for r in held)
    assert sum(r.lang_pred == known[r.doc_id] for r in held) >= 0.98 * len(held)


def test_language_of_odd_rows(spark):
    rows = [(1, "the cat and the hat", "en"), (2, "le chat et le chapeau", "fr"), (3, None, "en"), (4, "", None),
            (5, "123 !?", "fr"), (6, "the hat " * 200_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    profiles = language_profiles.learn_profiles(docs)
    found = {r.doc_id: r.lang_pred for r in language_profiles.identify_language(docs, profiles).collect()}
    assert found == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "und", 6: "en"}
    assert {r.lang_pred for r in language_profiles.identify_language(docs, {}).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    held = [r for r in jobs.document_quality(spark, sf001).collect() if r.held_out and labels.get(r.doc_id) is not None]
    good, bad = ([r.score for r in held if labels[r.doc_id] == mark] for mark in (1, 0))
    assert sum(g > b for g in good for b in bad) >= 0.95 * len(good) * len(bad)
    assert all(r.predicted == (r.score >= 0.3) for r in held)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    model = quality_model.learn_quality(docs, labels)
    assert {r.score for r in quality_model.score_quality(docs, model).collect()} == {0.5}


def test_planted_benchmark_passages(spark):
    """The texts are random words made up for the test."""
    words = random.Random(5)
    line = lambda n: " ".join("".join(words.choices("abcdefghijklmnop", k=words.randint(2, 9))) for _ in range(n))
    item, long_item = line(30), line(300)
    changed = item[:40] + "x" + item[41:90] + item[92:]
    rows = [(1, line(50) + " " + item + " " + line(50)), (2, item.upper().replace(" ", "\n")), (3, changed),
            (4, line(400)), (5, line(20) + long_item[500:1200]), (6, None), (7, ""), (8, item[:len(item) // 2]),
            (9, line(200_000) + " " + item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("leaks", F.lit("clash"))
    items = spark.createDataFrame([(10, item), (11, long_item), (12, None), (13, "too short")],
                                  "item_id long, text string")
    found = {r.doc_id: {leak.item_id for leak in r.leaks} for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {1: {10}, 2: {10}, 3: {10}, 4: set(), 5: {11}, 6: set(), 7: set(), 8: set(), 9: {10}}
    assert decontamination.find_leaks(docs, items.limit(0)).filter("size(leaks) > 0").count() == 0


def test_copied_parts_and_short_benchmark_items():
    """The texts are random words made up for the test."""
    words = random.Random(6)
    line = lambda n: " ".join("".join(words.choices("abcdefghijklmnop", k=words.randint(2, 9))) for _ in range(n))
    long_item, middle_item = line(200), line(60)
    index = decontamination.PassageIndex([(1, long_item), (2, middle_item), (3, "Who wrote Qufz?"), (4, "Zyx"), (5, "?!")])
    for start in range(0, 700, 37):
        assert index.search(f"{line(30)} {long_item[start:start + 240]} {line(30)}") == [(1, 0)]
    assert index.search(line(9) + middle_item[60:300]) == [(2, 0)]
    assert index.search("so: who  wrote QUFZ") == [(3, 0)]
    assert index.search("who wrote qufzen, zyxt") == []
    assert index.search("zyx") == [(4, 0)]
    assert index.search(line(300)) == []


def test_licences(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
           "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
           "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
           "following conditions:")
    notice = ("The above copyright notice and this permission notice shall be included in all copies or substantial "
              "portions of the Software.")
    rows = [(1, f"{mit}\n\n{notice}"), (2, f"{notice}\n\n{mit}"), (3, "Text\nReleased under the MIT License.\nMore"),
            (4, "Licensed under the Apache License, Version 2.0."), (5, "No licence here."), (6, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licence_sentences.scan_licences(docs).collect()}
    assert found == {1: ["MIT"], 2: [], 3: ["MIT"], 4: ["Apache-2.0"], 5: [], 6: [], 7: []}


def test_shortages_go_to_siblings_first():
    leaves = {("web", "en"): 10, ("web", "de"): 1000, ("books", "en"): 1000}
    target = mixture.Mixture({("web",): 1, ("books",): 1}, tokens=200, max_epochs=1)
    assert mixture.leaf_budgets(leaves, target) == {("web", "en"): 10, ("web", "de"): 90, ("books", "en"): 100}
    scarce = {("web", "en"): 10, ("web", "de"): 20, ("books", "en"): 1000}
    assert mixture.leaf_budgets(scarce, target) == {("web", "en"): 10, ("web", "de"): 20, ("books", "en"): 170}


def test_drawn_mixture_meets_its_budgets(spark):
    rows = [(i, "word " * 10, "a" if i % 3 else None) for i in range(300)] + [(None, None, "a"), (7, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("tokens", F.lit("clash"))
    target = mixture.Mixture({}, tokens=3500, max_epochs=4, seed=3)
    drawn = mixture.draw_mixture(docs, ["source"], target)
    spent = {r.source: r.t for r in drawn.groupBy("source").agg(F.sum(F.col("tokens") * F.col("epochs")).alias("t"))
             .collect()}
    assert 1740 <= spent["a"] <= 1750 and 1740 <= spent[None] <= 1750
    assert sorted(map(str, drawn.collect())) == sorted(map(str, mixture.draw_mixture(docs, ["source"], target).collect()))
    assert mixture.draw_mixture(docs.limit(0), ["source"], target).count() == 0


def test_junk_and_unlearned_languages_are_dropped(spark, sf001):
    """The random letters are made up for the test; the Finnish text is from the declaration of human rights."""
    letters = random.Random(7)
    finnish = ("Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki "
               "ja omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.")
    odd_ones = [(-1 - i, "".join(letters.choices("abcdefghijklmnopqrstuvwxyz     ", k=100 * (i + 1))), "en")
                for i in range(10)] + [(-11, finnish, "en"), (-12, "12 34", "en")]
    clean = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").filter("length(text) > 50")
    docs = clean.unionByName(spark.createDataFrame(odd_ones, "doc_id long, text string, lang string"))
    kept = corpus_pipeline.known_language(spark, docs, sf001)
    assert kept.filter("doc_id < 0").count() == 0
    assert kept.count() == clean.count()


def test_pipeline_keeps_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("score", F.lit("clash"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.schema.names == docs.schema.names
        assert 0.6 * docs.count() < kept.count() <= docs.count(), name
        docs = corpus_pipeline.stored(kept, name)
    assert corpus_pipeline.weighted_mixture(spark, docs, odd).count() > 0
