"""Turn the documents table into training tokens, in five stages.

Each stage reads what the one before it kept, as Parquet, and all but the last
return the columns of documents. Rows without an id go through as documents of
their own that are like no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm import language_id, near_duplicates, repeated_passages, sentencepiece_codec, source_mix
from ticketlake.llm.common import read_documents, tokenizer_path
from ticketlake.session import scratch_path

# Texts less like every profile than this are in no known language. Known ones score 0.4 and more.
MIN_LANGUAGE_SCORE = 0.2
# Shorter repeats are common phrases; fifty words are longer.
PASSAGE_BYTES = 200


def _whole(docs: DataFrame) -> Column:
    """A row as one value, so that columns which a stage adds can't clash with its own."""
    return F.struct(*(docs[c] for c in docs.columns)).alias("doc")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language that the labels name."""
    judged = language_id.identify_language(docs.select(_whole(docs), "text"), language_id.learn_profiles(docs))
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return judged.where(known).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once if its row is repeated."""
    kept = near_duplicates.near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    kept = docs.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("doc"))
    return kept.select("doc.*").unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document with nothing left goes."""
    left = repeated_passages.remove_repeats(docs.where("doc_id is not null"), PASSAGE_BYTES, whole_characters=True)
    # Repeated rows all have the same result, which each of them is joined with once.
    left = left.select("doc_id", F.decode("kept", "UTF-8").alias("left")).dropDuplicates(["doc_id"])
    # The text is dropped before the join, which then moves only what is left of it.
    rest = docs.select(_whole(docs.drop("text", "n_chars")), "doc_id", "text")
    rows = rest.drop("text").join(left, "doc_id").unionByName(rest.where("doc_id is null").withColumnRenamed("text", "left"))
    changed = {"text": F.col("left"), "n_chars": F.length("left").cast("long")}
    return rows.where(F.length(F.trim("left")) > 0).select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    # Rows are taken by id, so those without get one from their text.
    keyed = docs.select(_whole(docs), F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), "source", "text")
    return source_mix.take_copies(keyed.drop("text"), source_mix.mix_sources(keyed)).select("doc.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document in the mix."""
    return sentencepiece_codec.encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("sentencepiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded documents."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
