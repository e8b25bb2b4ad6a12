"""Prepare training documents: five stages from raw text to a weighted mixture.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns the documents it keeps. ``run`` stores the result of each
stage, so that a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwise.llm import decontamination, language_profiles, near_duplicates, quality_model
from cellwise.llm.common import keep_rows, read_table, stored
from cellwise.llm.jobs import mix_documents


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those unlike any language the documents are marked with."""
    profiles = language_profiles.learn_profiles(docs)
    limits = language_profiles.learn_limits(docs, profiles)
    return keep_rows(docs, lambda rows, name: language_profiles.identify_language(rows, profiles, name("text")),
                     language_profiles.in_known_language(limits))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the quality model, fitted on the labelled ones, rejects."""
    model = quality_model.learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return keep_rows(docs, lambda rows, name: quality_model.score_quality(rows, model, name("text")), "predicted = 1")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    items = read_table(spark, sf_dir, "benchmark")
    return keep_rows(docs, lambda rows, name: decontamination.find_leaks(rows, items, name("text")), "size(leaks) = 0")


def weighted_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents to the target weights, with the number of epochs each is read."""
    return mix_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("mixture", weighted_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
