"""Token totals by source, language and tokenizer version, kept current by signed changes.

Every document is tokenized once, when it arrives or changes. A batch of
changes is reduced to signed sums (inserts count up, deletes count down, a
revised count does both), and the totals are the sum over all batches. No
batch reads the corpus again.

A batch is appended to the ledger under its id. Each attempt to write it
carries an attempt id and the number of its rows, and readers take one
complete attempt for each batch: a retry after a lost executor or driver
never counts twice, and a half-written attempt never counts at all.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.common import read_documents, tokenizer_path
from ticketlake.session import checkpointed, scratch_path

# Splits text into the pieces that byte-pair merges may not cross.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space of this length is encoded apart from the text around it: the splitter can't take runs of a million.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

# Batches that a whole table is loaded in.
LOAD_BATCHES = 4
GROUP = ("source", "lang", "tokenizer")
LEDGER_SCHEMA = ("batch_id string, attempt string, attempt_rows long, source string, lang string, "
                 "tokenizer string, documents long, tokens long")


@lru_cache(maxsize=4)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _token_count(encoding, text: str) -> int:
    """Tokens of a text. As the splitter would, the last character of a long white space goes with what follows."""
    count, at = 0, 0
    for space in _LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        count += len(encoding.encode_ordinary(text[at : space.start()])) + len(encoding._encode_single_piece(text[space.start() : end]))
        at = end
    return count + len(encoding.encode_ordinary(text[at:]))


def count_tokens(docs: DataFrame, rank_file: str, version: str | None = None) -> DataFrame:
    """``doc_id, source, lang, tokenizer, n_tokens`` for every document.

    A null or empty text has 0 tokens. ``version`` names the tokenizer in the
    totals and defaults to the name of its rank file.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(rank_file)
        for texts in batches:
            yield texts.map(lambda t: _token_count(encoding, t) if t else 0).astype("int64")

    name = version or os.path.splitext(os.path.basename(rank_file))[0]
    return docs.select("doc_id", "source", "lang", F.lit(name).alias("tokenizer"), tokens("text").alias("n_tokens"))


def signed_changes(inserted: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
    """Net documents and tokens per source, language and tokenizer version.

    Both inputs hold document counts as ``count_tokens`` gives them. A revised
    document is in both: in ``deleted`` with its old count, source and language
    and in ``inserted`` with the new ones. Repeated rows count as often as they
    occur; null sources and languages are groups of their own. Groups whose
    change is zero are left out.
    """
    signed = inserted.select(*GROUP, "n_tokens", F.lit(1).alias("sign"))
    if deleted is not None:
        signed = signed.unionByName(deleted.select(*GROUP, "n_tokens", F.lit(-1).alias("sign")))
    sums = signed.groupBy(*GROUP).agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens"))
    return sums.where((F.col("documents") != 0) | (F.col("tokens") != 0))


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    """Rows of one complete attempt per batch; empty before the first commit."""
    try:
        log = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)
    complete = log.groupBy("batch_id", "attempt").agg(
        F.count("*").alias("found"), F.max("attempt_rows").alias("expected")).where("found = expected")
    chosen = complete.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return log.join(chosen, ["batch_id", "attempt"], "left_semi")


def commit_batch(changes: DataFrame, path: str, batch_id: str) -> bool:
    """Add one batch of signed changes to the ledger at ``path``.

    Returns False, and writes nothing, if the batch is in the ledger already.
    """
    spark = changes.sparkSession
    if not _ledger(spark, path).where(F.col("batch_id") == batch_id).isEmpty():
        return False
    changes = checkpointed(changes)
    changes.select(
        F.lit(batch_id).alias("batch_id"), F.lit(uuid.uuid4().hex).alias("attempt"),
        F.lit(changes.count()).cast("long").alias("attempt_rows"), *GROUP, "documents", "tokens",
    ).write.mode("append").parquet(path)
    return True


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """Current ``source, lang, tokenizer, documents, tokens`` from all committed batches."""
    sums = _ledger(spark, path).groupBy(*GROUP).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where((F.col("documents") != 0) | (F.col("tokens") != 0))


def corpus_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the documents table from a new ledger that followed every document's changes.

    Each document arrives as a draft, the first half of its text, in one of
    several batches. Half of the documents are then revised to their full text;
    the drafts of the others are deleted, and their full texts arrive later. The
    revision is committed again, as after a lost answer, and counts once.
    """
    ledger, ranks = scratch_path(spark, "token-ledger"), tokenizer_path("byte_bpe_50k.tiktoken")
    docs = read_documents(spark, tables_dir)
    half = F.ceil(F.length("text") / 2).cast("int")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(LOAD_BATCHES))
    drafts = checkpointed(count_tokens(docs.withColumn("text", F.left("text", half)), ranks).withColumn("part", part))
    full = checkpointed(count_tokens(docs, ranks).withColumn("part", part))
    revised = F.col("part") < LOAD_BATCHES // 2
    for i in range(LOAD_BATCHES):
        commit_batch(signed_changes(drafts.where(F.col("part") == i)), ledger, f"drafts {i}")
    revision = signed_changes(full.where(revised), drafts.where(revised))
    commit_batch(revision, ledger, "revision")
    commit_batch(signed_changes(drafts.limit(0), drafts.where(~revised)), ledger, "deletion")
    commit_batch(signed_changes(full.where(~revised)), ledger, "full texts")
    commit_batch(revision, ledger, "revision")
    return token_totals(spark, ledger)
