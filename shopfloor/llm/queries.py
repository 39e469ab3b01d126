"""The operators applied to the tables of a folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import (
    hamming_search,
    minhash_dedup,
    mixing,
    quality,
    sentencepiece_codec,
    simhash_dedup,
    substring_dedup,
    suffix_dedup,
    token_alignment,
    toxicity,
)
from shopfloor.operators.ids import assign_ids


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words left after passages of 50 words that earlier documents hold are removed."""
    out = substring_dedup.remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"), length=50)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), F.size("removed").cast("long").alias("n_spans"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the bytes left after every string of 400 bytes that occurs twice is removed."""
    out = suffix_dedup.remove_repeated_strings(table(spark, folder, "documents").select("doc_id", "text"), length=400)
    return out.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how likely it is toxic, by a grammar fitted on two thirds of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    known = table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.score(docs, toxicity.fit(docs, known), threshold=0.7)
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def source_weights(docs: DataFrame) -> DataFrame:
    """Each source with the weight 1, 2 or 3 in turn, in code-point order, the nameless one last."""
    names = docs.select("source").distinct().withColumn("last", F.struct(F.col("source").isNull(), "source"))
    return assign_ids(names, "last", "place", 0).select("source", (F.col("place") % 3 + 1).cast("double").alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that a mix of all sources by weight takes from it."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix(docs, source_weights(docs), most=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, whether it is good text, by its own features and its source and language.

    A source stands for a host and its languages for the paths below it.  A third of
    the labels is held out, as for toxicity.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    known = table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id")))
    out = quality.classify(docs, quality.fit(docs, known), F.col("source"), F.col("lang"))
    return out.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "text_score", "host_quality", "path_quality", "score", "predicted")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors nearest to every fiftieth vector, by the signs of their dimensions."""
    codes = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), hamming_search.sign_words(F.col("embedding")).alias("code"))
    return hamming_search.nearest(codes, codes.where("id % 50 = 0"), k=10)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the smallest id of its group of near duplicates."""
    out = simhash_dedup.near_duplicate_groups(table(spark, folder, "documents").select("doc_id", "text"), shingle=3)
    return out.select("doc_id", "fingerprint", "component_id")


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the smallest id of its group of texts that share 85 % of their shingles of five words."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return minhash_dedup.near_duplicate_groups(docs, shingle=5, percent=85)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how the tokens of a byte-level tokenizer and of a SentencePiece model line up."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    pieces = sentencepiece_codec.read_model(default_model())
    aligned = token_alignment.align(table(spark, folder, "documents").select("doc_id", "text"), byte_level, pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    short = aligned.withColumn("groups_sha256", digest).drop("text", "groups")
    return token_alignment.rate_links(short, byte_level, pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its tokens, and whether decoding them gives the text back."""
    model = sentencepiece_codec.read_model(default_model())
    out = sentencepiece_codec.encode(table(spark, folder, "documents").select("doc_id", "text"), model, decoded=True)
    return out.select("doc_id", "n_tokens", "token_ids", F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("round_trip"))


def default_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
