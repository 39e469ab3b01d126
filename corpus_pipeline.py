"""The corpus pipeline: from raw documents to tokens.

Each stage takes what the one before it kept, as a table with the columns of
``documents``.  The last returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import mixing, sentencepiece_codec, simhash_dedup, suffix_dedup, toxicity
from shopfloor.llm.queries import default_model, source_weights, table
from shopfloor.session import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity grammar rejects."""
    known = table(spark, sf_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.score(docs, toxicity.fit(docs, known), threshold=0.7).where("predicted = 0").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, a null id last.

    Of rows with one id, a hash of their content decides, so that the choice does
    not depend on their order; of rows equal in all columns, any one stays.
    """
    groups = simhash_dedup.near_duplicate_groups(docs, shingle=3).select(*COLUMNS, "component_root")
    rows = stored(groups.withColumn("row", F.monotonically_increasing_id()), "near-duplicates")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(*COLUMNS), "row")
    first = rows.groupBy("component_root").agg(F.min(rank).alias("first")).select("first.row")
    return rows.join(first, "row", "left_semi").select(*COLUMNS)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove strings of 400 bytes that occur twice; characters cut in half go too."""
    cut = suffix_dedup.remove_repeated_strings(docs, length=400, whole_characters=True)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept_bytes").cast("string"))
    return cut.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources by weight does."""
    mixed = mixing.mix(docs, source_weights(docs), most=3).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of each document."""
    model = sentencepiece_codec.read_model(default_model())
    return sentencepiece_codec.encode(docs, model).select("doc_id", "source", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_strings),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
