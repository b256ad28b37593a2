"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import exact_dedup, mixing, packing, simhash, toxicity
from freightlens.llm.common import stored, table
from freightlens.llm.queries import TOXIC_FROM


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity limit; learns from the folder's labels.

    Null and empty texts are scored like any other; equal texts share their fate.
    """
    model = toxicity.learn(docs, table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest doc_id; null and empty texts are equal."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, one with the smallest doc_id; texts without words are one group."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of the sources takes them, in the order of its schedule; a null source is one source."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's tokens in the training sequences; each copy has its own, a null text is its end alone."""
    return packing.pack(packing.token_pieces(docs, packing.tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stage's result stored before the next begins."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
