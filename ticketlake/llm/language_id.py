"""Language identification by rank-order n-gram profiles.

A language's profile is its most frequent character n-grams in order of
frequency. A document is ranked the same way, and goes to the language whose
profile is nearest by out-of-place distance: the sum, over the document's
n-grams, of how far each stands from its place in the profile.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.llm.common import read_documents
from ticketlake.session import checkpointed

PROFILE_SIZE = 400
# Different texts that a language's profile is learned from, about at most.
TRAINING_DOCUMENTS = 50_000
UNDETERMINED = "und"
_SPACE = 32


class Profile(NamedTuple):
    """A language's n-grams in key order, each with its rank by frequency."""

    lang: str
    grams: np.ndarray
    ranks: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point 2 for a letter, 1 for a mark, else 0."""
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        kinds[code] = {"L": 2, "M": 1}.get(unicodedata.category(chr(code))[0], 0)
    return kinds


def _grams(text: str) -> np.ndarray:
    """Keys of all n-grams of one to three characters, words padded with spaces.

    Only letters and marks count; everything between words is one space. A
    text without letters has no n-grams.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    kinds = _letters()[codes]
    if not (kinds == 2).any():
        return np.empty(0, np.int64)
    codes = np.concatenate([[_SPACE], np.where(kinds > 0, codes, _SPACE), [_SPACE]]).astype(np.int64)
    space = codes == _SPACE
    codes = codes[~(space & np.concatenate([[False], space[:-1]]))]
    pairs = codes[:-1] << 21 | codes[1:]
    return np.concatenate([codes[codes != _SPACE], pairs, pairs[:-1] << 21 | codes[2:]])


def _ranked(text: str, size: int) -> np.ndarray:
    """The text's most frequent n-grams, most frequent first, ties by key."""
    grams, counts = np.unique(_grams(text), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE, documents: int = TRAINING_DOCUMENTS) -> list[Profile]:
    """One profile per distinct non-null ``lang``, from the n-grams of its texts.

    A language with up to ``documents`` different texts is learned from all of
    them, a larger one from about that many, taken by a hash of the text.
    Copies of a text count once. Rows without text or label are skipped.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    sizes = checkpointed(labelled.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("n")))
    place = F.pmod("hash", F.lit(1 << 52)) / float(1 << 52)
    labelled = labelled.join(F.broadcast(sizes), "lang").where(place * F.col("n") < documents).select("lang", "text").distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for begin in range(0, len(texts), 500):
                    grams = np.concatenate([_grams(t) for t in texts.iloc[begin : begin + 500]])
                    grams, counts = np.unique(grams, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    counts = labelled.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # A limit on the row number itself lets every task drop rare n-grams before the shuffle by language.
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("row", row_number).where(F.col("row") <= size).select("lang", "gram", (F.col("row") - 1).alias("rank")).toPandas()
    return [Profile(lang, p["gram"].to_numpy(), p["rank"].to_numpy()) for lang, p in top.sort_values("gram").groupby("lang")]


def _nearest(text: str | None, profiles: list[Profile], size: int) -> tuple[str, float]:
    ranked = _ranked(text, size) if text else np.empty(0, np.int64)
    if not len(ranked) or not profiles:
        return UNDETERMINED, 0.0
    places, distances = np.arange(len(ranked)), []
    for p in profiles:
        at = np.minimum(np.searchsorted(p.grams, ranked), len(p.grams) - 1)
        distances.append(np.where(p.grams[at] == ranked, np.minimum(np.abs(p.ranks[at] - places), size), size).sum())
    best = int(np.argmin(distances))
    return profiles[best].lang, 1.0 - float(distances[best]) / (size * len(ranked))


def identify_language(docs: DataFrame, profiles: list[Profile], size: int = PROFILE_SIZE) -> DataFrame:
    """The rows of ``docs`` with ``lang_pred`` and ``score`` added.

    Only the text is read. ``score`` is 1 for a document ranked exactly like
    the profile and 0 for one that shares none of its n-grams. A text that is
    null or has no letter is ``und`` with score 0; of equally near languages
    the first by name wins.
    """

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_nearest(t, profiles, size) for t in texts], columns=["lang", "score"])

    return docs.withColumn("lang_pred", nearest("text")).withColumns(
        {"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang")})


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all documents that profiles are never learned from; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from the labelled documents that are not held out, and judge all."""
    docs = read_documents(spark, tables_dir)
    profiles = learn_profiles(docs.where(~held_out()))
    judged = identify_language(docs.select("doc_id", "text"), profiles)
    return judged.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
