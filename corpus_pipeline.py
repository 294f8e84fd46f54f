"""From raw documents to training shards, in five stored stages.

Texts without a language go, one document of each group of near-duplicates stays, documents
that hold benchmark items go, sources are mixed to their target weights, and what is
left is cut into shards of near-equal size. Each stage reads what the one before it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import decontamination, kd_shards, language, mixing, simhash
from basketry.llm.storage import stored
from basketry.sources.tables import read_table


#: Bytes of text in a shard.
SHARD_BYTES = 256 << 20


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.with_known_language(docs, language.language_profiles(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.without_near_duplicates(docs, shingle=4, max_bits=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    sizes = stored(docs.select("doc_id", "source", mixing.n_words().alias("size")), "document-sizes")
    return mixing.mixed(docs, mixing.source_plan(sizes))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return kd_shards.kd_sharded(docs, target_bytes=SHARD_BYTES)


STAGES = [("language", identify_language), ("near-duplicates", drop_near_duplicates), ("decontamination", decontaminate),
          ("mixing", mix_sources), ("sharding", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the sharded corpus as stored."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
