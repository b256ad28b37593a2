"""The corpus operators over the tables in a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import exact_dedup, html_text, language_id, language_model, license_scan, mixing, packing, simhash, toxicity
from freightlens.llm import sharding, vector_search
from freightlens.llm.common import held_out, table

TOXIC_FROM = 0.7  # score from which a document counts as toxic


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a language model; a seventh of the documents is held out."""
    docs, out = table(spark, folder, "documents"), held_out(F.col("doc_id"), 7, 2)
    model = language_model.learn(docs.where(~out), language_model.piece_vocabulary_path())
    return language_model.score(docs, model).withColumns(
        {"held_out": held_out(F.col("doc_id"), 7, 2), "train_tokens": F.lit(model.tokens).cast("long")}
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, and where."""
    return table(spark, folder, "documents").select("doc_id", license_scan.licences(F.col("text")).alias("found")).select("doc_id", "found.*")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a third of the languages given is held out to judge the guesses by."""
    docs, out = table(spark, folder, "documents"), held_out(F.col("doc_id"), 3, 1)
    model = language_id.learn(docs.where(~out))
    return docs.select("doc_id", out.alias("held_out"), language_id.language(F.col("text"), model).alias("m")).select(
        "doc_id", "held_out", F.col("m.lang").alias("lang_pred"), "m.score", "m.ambiguous"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector."""
    return vector_search.top_k(table(spark, folder, "embeddings"), F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)), 20)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is; a third of the labels is held out to judge the scores by."""
    docs, out = table(spark, folder, "documents"), held_out(F.col("doc_id"), 3, 1)
    model = toxicity.learn(docs.where(~out), table(spark, folder, "labels").where(~out))
    return docs.select("doc_id", out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("m")).select(
        "doc_id", "held_out", "m.score", (F.col("m.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "m.abuse", "m.misspelled", "m.quotation",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it stays."""
    return exact_dedup.exact_groups(table(spark, folder, "documents").select("doc_id", "text"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    found = simhash.near_groups(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies", "slots"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(packing.token_pieces(table(spark, folder, "documents"), packing.tokenizer_path()))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, and its place there; 24 shards hold equal bytes."""
    return sharding.sharded(table(spark, folder, "documents"), 24).select(
        "doc_id",
        sharding.record_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
