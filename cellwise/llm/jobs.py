"""Jobs over a folder of tables: each applies one operator to a whole table.

Every job takes the session and the folder and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm import (
    context_mixing, cover_tree, decontamination, language_profiles, licence_sentences, mixture, near_duplicates,
    quality_model, term_search, url_rules, warc_archive,
)
from cellwise.llm.common import fold, read_table, scratch_folder
from cellwise.llm.token_alignment import align_tokens
from cellwise.llm.token_counts import count_tokens

URL_RULES = (
    url_rules.UrlRule("net/", "block"),
    url_rules.UrlRule("example.net/en/", "allow"),
    url_rules.UrlRule("example.com/de/", "block"),
    url_rules.UrlRule("org/fr/", "allow"),
)

#: Half of the tokens from long documents, most of them English; sources count alike.
TRAINING_MIXTURE = mixture.Mixture(
    weights={
        ("long",): 0.5, ("short",): 0.5,
        ("long", "en"): 0.55, ("long", "de"): 0.15, ("long", "fr"): 0.15, ("long", "es"): 0.15,
        ("short", "en"): 0.4, ("short", "de"): 0.2, ("short", "fr"): 0.2, ("short", "es"): 0.2,
    },
    tokens=0, max_epochs=4, default_weight=0.1, seed=11)
LONG_WORDS = 1000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return cover_tree.top_matches(vectors, F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"), words=4, percent=80)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to web archives and read back."""
    folder = scratch_folder(spark, "warc")
    index = warc_archive.write_archives(read_table(spark, sf_dir, "pages"), folder)
    return warc_archive.read_archives(index, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_rules.judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences each document states."""
    return licence_sentences.scan_licences(read_table(spark, sf_dir, "documents"))


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's probability under models of the documents outside a held-out fifth."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", (fold("doc_id", 5) != 1).alias("learns"))
    scored = context_mixing.score_texts(docs, "learns")
    return scored.withColumn("held_out", ~F.col("learns")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def training_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents drawn to half the corpus's tokens, balanced over length, language and source."""
    return mix_documents(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "domain", "lang", "source", "tokens", "epochs")


def mix_documents(docs: DataFrame) -> DataFrame:
    """Draw half of ``docs``'s tokens by ``TRAINING_MIXTURE``; adds ``domain``, ``tokens`` and ``epochs``."""
    words = mixture.count_tokens(F.col("text"))
    total = docs.agg(F.coalesce(F.sum(words), F.lit(0))).first()[0]
    target = mixture.Mixture(**{**TRAINING_MIXTURE.__dict__, "tokens": total // 2})
    placed = docs.withColumn("domain", F.when(words >= LONG_WORDS, "long").otherwise("short"))
    return mixture.draw_mixture(placed, ("domain", "lang", "source"), target)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    profiles = language_profiles.learn_profiles(docs.filter("not held_out"))
    return language_profiles.identify_language(docs, profiles, keep=["doc_id", "held_out"])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from labels outside a held-out fifth."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    labels = read_table(spark, sf_dir, "labels").filter(fold("doc_id", 5) != 0)
    model = quality_model.learn_quality(docs, labels)
    return quality_model.score_quality(docs, model, keep=["doc_id", "held_out"])


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, with the items."""
    found = decontamination.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"),
                                       keep=["doc_id"])
    return found.filter(F.size("leaks") > 0).select("doc_id", F.col("leaks.item_id").alias("item_ids"), "leaks")


def token_counts(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How many tokens each document has, and whether they exceed a context of 2,048.

    ``tokenizers`` is the folder of tokenizer files, by default ``TOKENIZER_DIR``.
    """
    return count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizers),
                        keep=["doc_id"])


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by its terms."""
    return term_search.search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def token_alignment(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How each document's tokens line up between a byte-level and a piece vocabulary.

    ``tokenizers`` is the folder of tokenizer files, by default ``TOKENIZER_DIR``.
    """
    return align_tokens(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizers),
                        tokenizer_path("piece_bpe_32k.model", tokenizers))
