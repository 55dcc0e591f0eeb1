"""Merkle fingerprints of documents: sections, their paragraphs, and pieces of those.

A text is cut into sections at blank lines, into paragraphs at line breaks and
into pieces at punctuation, or after 24 characters without any. Every
character belongs to one piece. A node's hash covers the hashes below it, so
equal roots mean equal texts, and where roots differ the branches that differ
lead to the edit.

A fingerprint is one string: ``root|section;section...``, a section being
``hash/paragraph,paragraph...`` and a paragraph ``hash=`` with eight digits
for each piece.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.llm.common import read_documents

_SECTION_END = r"(?<=\n\n)(?!\n)"
_PARAGRAPH_END = r"(?<=\n)"
_PIECE = r"(?s)[^.,!?]{1,24}[.,!?\s]*|[.,!?]+"


def _hash(parts: Column) -> Column:
    return F.sha2(F.concat_ws("", parts), 256)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text has that of an empty one."""

    def paragraph(p: Column) -> Column:
        pieces = F.transform(F.regexp_extract_all(p, F.lit(_PIECE), F.lit(0)), lambda x: F.sha2(x, 256))
        return F.transform(F.array(pieces), lambda h: F.struct(
            _hash(h).alias("hash"), F.concat_ws("", F.transform(h, lambda x: F.left(x, F.lit(8)))).alias("pieces")))[0]

    def section(s: Column) -> Column:
        paragraphs = F.transform(F.split(s, _PARAGRAPH_END), paragraph)
        return F.transform(F.array(paragraphs), lambda p: F.struct(_hash(p["hash"]).alias("hash"), F.concat_ws(",", F.transform(
            p, lambda x: F.concat(F.left(x["hash"], F.lit(16)), F.lit("="), x["pieces"]))).alias("paragraphs")))[0]

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), _SECTION_END), section)
    return F.transform(F.array(sections), lambda s: F.concat(_hash(s["hash"]), F.lit("|"), F.concat_ws(";", F.transform(
        s, lambda x: F.concat(F.left(x["hash"], F.lit(16)), F.lit("/"), x["paragraphs"])))))[0]


def _paragraphs(fp: Column) -> Column:
    return F.regexp_extract_all(fp, F.lit(r"[0-9a-f]{16}=[0-9a-f]*"), F.lit(0))


def _pieces(fp: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(fp, F.lit(r"(?:=|\G(?<!^))([0-9a-f]{8})"), F.lit(1)))


def likeness(a: Column, b: Column) -> Column:
    """Share of common pieces in two fingerprints: 1 for equal roots, 0 for nothing in common."""
    pair = F.array(F.struct(_pieces(a).alias("a"), _pieces(b).alias("b")))
    shared = F.transform(pair, lambda p: 2.0 * F.size(F.array_intersect(p["a"], p["b"])) / F.greatest(F.size(p["a"]) + F.size(p["b"]), F.lit(1)))[0]
    return F.when(F.substring_index(a, "|", 1) == F.substring_index(b, "|", 1), 1.0).otherwise(shared)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Places (from 1) of the paragraphs of ``a`` that ``b`` does not have; empty for equal roots."""
    found = F.transform(_paragraphs(a), lambda p, i: F.struct((i + 1).alias("place"), (~F.array_contains(_paragraphs(b), p)).alias("new")))
    places = F.transform(F.filter(found, lambda x: x["new"]), lambda x: x["place"])
    return F.when(F.substring_index(a, "|", 1) == F.substring_index(b, "|", 1), F.array().cast("array<int>")).otherwise(places)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``fingerprint`` column."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def _range_number(key: Column, cuts: list) -> Column:
    """How many of the sorted ``cuts`` are below ``key``, found in two steps of about their square root."""
    if not cuts:
        return F.lit(0)
    width = math.isqrt(len(cuts)) + 1
    groups = [cuts[i : i + width] for i in range(0, len(cuts), width)]

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda c: c < key))

    group = below(F.array(*(F.lit(g[-1]) for g in groups)))
    within = below(F.get(F.array(*(F.array(*map(F.lit, g)) for g in groups)), group))
    return F.when(group == len(groups), len(cuts)).otherwise(group * width + within)


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller key, after the smallest the largest.

    Keys are cut into ranges of about equal counts. The largest row of a range
    is sent to the range above it as well (from the top range to the lowest),
    where it follows that range's smallest row; so ranges are ordered apart.
    Rows without a key are left out; rows that share a key follow each other.
    """
    rows = rows.where(F.col(key).isNotNull())
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(F.percentile_approx(key, [i / n for i in range(1, n)], 100 * n)).first()[0] if n > 1 else []
    cuts = sorted(set(cuts or []))
    own = _range_number(F.col(key), cuts)
    largest = rows.groupBy(own.alias("own")).agg(F.max(key).alias("top")).orderBy("own").collect()
    above = [r["own"] for r in largest[1:] + largest[:1]]
    follows = F.when(F.col(key).isin([r["top"] for r in largest]), own)
    followed = F.element_at(F.create_map(*(F.lit(x) for r, to in zip(largest, above) for x in (r["own"], to))), follows) if largest else F.lit(None).cast("int")
    copies = F.array_compact(F.array(
        F.struct(own.alias("range"), F.lit(False).alias("extra")),
        F.when(followed.isNotNull(), F.struct(followed.alias("range"), F.lit(True).alias("extra")))))
    placed = rows.select("*", F.inline(copies)).repartitionById(len(cuts) + 1, F.col("range"))
    order = Window.partitionBy("range").orderBy("extra", F.desc(key))
    placed = placed.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return placed.where(~F.col("extra")).drop("range", "extra")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint the documents table and an edited copy of every text.

    The edit replaces the last half of a text's characters by the first ones of
    the next document. ``near_edited`` and ``near_next`` compare a fingerprint
    with that of the edited text and that of the next document. A document
    without an id has no place in the order: an empty one follows it.
    """
    docs = read_documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = fingerprint_documents(docs)
    without_id = docs.where("doc_id is null").withColumns({"next_text": F.lit(""), "next_fingerprint": fingerprint(F.lit(""))})
    docs = with_next(docs, "doc_id", ["text", "fingerprint"]).unionByName(without_id)
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.left("text", n_chars - half), F.left("next_text", half))
    docs = docs.select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    docs = docs.select("*", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("edited_fingerprint"))
    return docs.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
