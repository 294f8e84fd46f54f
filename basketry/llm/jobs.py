"""The corpus operators over a folder of stored tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.tables import read_table

from . import (decontamination, fill_in_middle, filter_audit, kd_shards, language, mixing, personal_data,
               repeats, simhash, suffix_tree, token_counts, toxicity, vectors)
from .storage import stored


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document under the 50k byte-level vocabulary of $TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.token_counts(read_table(spark, folder, "documents"), vocabulary)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    sizes = stored(docs.select("doc_id", "source", mixing.n_words().alias("size")), "document-sizes")
    taken = mixing.with_copies(sizes, mixing.source_plan(sizes))
    return taken.select("doc.doc_id", "doc.size", "plan.source_size", "plan.target",
                        (F.col("doc.size") * F.col("copies")).alias("taken"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of near-equal bytes."""
    return kd_shards.shard_assignment(read_table(spark, folder, "documents"), 16)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash of four-word shingles and its group at four or fewer differing bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_bits=4)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them, held out of the profiles, measures how well."""
    docs = read_table(spark, folder, "documents")
    held_out = language.fold(4) == 2
    profiles = language.language_profiles(docs.where(~held_out))
    return (language.languages(docs, profiles)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its edits."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data.personal_data(read_table(spark, folder, "documents"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a word model; a seventh of them are held out of its training."""
    held_out = language.fold(7) == 2
    scores = suffix_tree.scores(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of at least 0.98."""
    return vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"), 0.98)


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 20-word sequences that start earlier in the corpus."""
    left = repeats.without_repeats(read_table(spark, folder, "documents"), 20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters keep and remove per source, in every order in which they can run."""
    return filter_audit.filter_audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def train_to_fill_in(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle form and of the text rebuilt from it."""
    out = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"))
    back = fill_in_middle.restored(F.col("form"), F.col("output"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; a third of the labels are held out to measure how well."""
    held_out = language.fold(3) == 1
    scores = toxicity.toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
