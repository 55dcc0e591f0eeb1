"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should enter the mix ``target / source size``
times, which is rarely a whole number. Rounding each document alone would
leave a source's total to chance. Here the fractions are rounded in pairs:
mass moves from one document to the other, in a random direction that keeps
both expectations, until one of them is whole. The other goes on with what
is left.

Groups of about 64 documents are folded this way, their residuals are grouped
and folded again, and so on up a tree. Each level keeps documents of like
size together, so what remains at the top is one document for each source and
power of two. These are settled largest first, each so that the smaller ones
can still make up the difference.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.llm.common import read_documents
from ticketlake.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
_FAN_IN = 64
_ITEM = "struct<doc_id:{id},source:string,size:long,copies:long,part:double>"


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE,
                   max_copies: float = MAX_COPIES) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code point order (null last) take the weights in turn and share
    ``share`` times the total size. None gets more than ``max_copies`` times
    its own size; what exceeds that is shared among the others by weight. In
    the end every source has the smaller of its limit and one common level
    times its weight, so the level follows from sorting sources by the level
    at which they are full.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_copies))
    everyone, earlier = Window.partitionBy(), Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) * float(share) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    sources = sources.withColumn("level", left / open_weight)
    fits = F.col("level") * F.col("weight") <= F.col("limit")
    level = F.coalesce(F.max(F.when(fits, F.col("level"))).over(everyone), F.lit(float("inf")))
    return sources.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def _coin(*keys: Column) -> Column:
    """A number in [0, 1) that only depends on the keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / float(1 << 52)


def _with_part(item: Column, part: Column) -> Column:
    """The item with a new fraction, set to 0 or 1 where only rounding errors separate it."""
    return item.withField("part", F.when(part < 1e-9, 0.0).when(part > 1 - 1e-9, 1.0).otherwise(part))


def _transfer(state: Column, b: Column, seed: int) -> Column:
    """Move mass between the residual and ``b`` until one is whole; keep the other."""
    a = state["rest"]
    up = F.least((1 - a["part"]) * a["size"], b["part"] * b["size"])
    down = F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])
    moved = F.when(_coin(a["doc_id"], b["doc_id"], F.lit(seed)) * (up + down) < down, up).otherwise(-down)
    pair = F.array(_with_part(a, a["part"] + moved / a["size"]), _with_part(b, b["part"] - moved / b["size"]))
    whole = F.when(pair[0]["part"].isin(0.0, 1.0), 0).otherwise(1)
    return F.transform(F.array(F.struct(pair.alias("pair"), whole.alias("whole"))), lambda p: F.struct(
        p["pair"][1 - p["whole"]].alias("rest"), F.array_append(state["done"], p["pair"][p["whole"]]).alias("done")))[0]


def _settle(state: Column, item: Column, seed: int) -> Column:
    """Round one document so that the smaller ones after it can still make up the rest."""
    smaller = state["smaller"] - item["size"]
    over, short = item["size"] - state["need"], state["need"] - smaller
    take = F.when((over <= 0) & (short <= 0), _coin(item["doc_id"], F.lit(seed)) < item["part"]).when(
        (over > 0) & (short > 0), over < short).otherwise(over <= 0)
    take = F.when((over > 0) & (short <= 0), False).when((over <= 0) & (short > 0), True).otherwise(take).cast("double")
    return F.struct((state["need"] - take * item["size"]).alias("need"), smaller.alias("smaller"),
                    F.array_append(state["done"], item.withField("part", take)).alias("done"))


def round_copies(items: DataFrame, seed: int = 0) -> DataFrame:
    """``items`` (doc_id, source, size, copies, part) with every ``part`` 0 or 1.

    Within a source, the sum of ``size * part`` stays as it was but for the
    document settled last. The same rows give the same result in any order.
    """
    kind = _ITEM.format(id=dict(items.dtypes)["doc_id"])
    empty = F.array().cast(f"array<{kind}>")
    items = items.select(F.struct("doc_id", "source", "size", "copies", "part").cast(kind).alias("item"))
    levels = max(1, math.ceil(math.log(max(items.count(), 2), _FAN_IN)))
    size_class = F.floor(F.log2("item.size"))
    place = F.pmod(F.xxhash64("item.doc_id", F.lit(seed)), F.lit(_FAN_IN**levels))
    items, settled = items.select("item", "item.source", size_class.alias("class"), place.alias("place")), []
    for level in range(levels):
        items = items.withColumn("place", F.floor(F.col("place") / _FAN_IN))
        groups = items.groupBy("source", "class", "place").agg(F.array_sort(F.collect_list("item")).alias("items"))
        start = F.struct(F.col("items")[0].alias("rest"), empty.alias("done"))
        folded = F.aggregate(F.slice("items", 2, F.size("items")), start, lambda s, x: _transfer(s, x, seed + level))
        groups = checkpointed(groups.select("source", "class", "place", folded.alias("folded")))
        settled.append(groups.select(F.inline("folded.done")))
        items = groups.select(F.col("folded.rest").alias("item"), "source", "class", "place")
    tops = items.groupBy("source").agg(
        F.reverse(F.array_sort(F.collect_list(F.struct("item.size", "item.doc_id", "item")))).alias("tops"))
    tops = tops.select(F.transform("tops", lambda t: t["item"]).alias("items"))
    total = lambda value: F.aggregate("items", F.lit(0.0), lambda s, x: s + value(x))
    start = F.struct(total(lambda x: x["size"] * x["part"]).alias("need"), total(lambda x: x["size"]).alias("smaller"), empty.alias("done"))
    last = tops.select(F.inline(F.aggregate("items", start, lambda s, x: _settle(s, x, seed), lambda s: s["done"])))
    for part in settled:
        last = last.unionByName(part)
    return last


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE,
                max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every document.

    ``copies`` says how often the mix takes the document. Rows with one id and
    source are one document, whose size is that of all its rows. Each row without
    an id is a document of its own. A document without words carries no mass and
    is rounded alone.
    """
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    sizes = docs.select("doc_id", unnamed.alias("hash"), "source", word_count(F.col("text")).alias("size")).groupBy(
        "doc_id", "hash", "source").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    documents = F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(1).cast("int")
    sizes = sizes.select("*", F.explode(F.sequence(F.lit(1), documents)).alias("nth")).select(
        F.struct("doc_id", "hash", "nth").alias("doc_id"), "source", (F.col("size") / documents).cast("long").alias("size"))
    sizes = checkpointed(sizes)
    targets = checkpointed(source_targets(sizes, weights, share, max_copies))
    same = sizes["source"].eqNullSafe(targets["source"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    items = sizes.join(targets, same).select(
        "doc_id", sizes["source"], "size", F.floor(rate + 1e-9).alias("copies"), F.greatest(rate - F.floor(rate + 1e-9), F.lit(0.0)).alias("part"))
    light = items.where("size = 0").withColumn("part", (_coin(F.col("doc_id"), F.lit(seed)) < F.col("part")).cast("double"))
    taken = round_copies(items.where("size > 0"), seed).unionByName(light)
    return taken.join(targets, taken["source"].eqNullSafe(targets["source"])).select(
        "doc_id.doc_id", taken["source"], "size", "source_size", "target", (F.col("copies") + F.col("part")).cast("long").alias("copies"))


def take_copies(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes it. Rows need an id; those without are left out."""
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    same = (F.col("doc.doc_id") == F.col("doc_id")) & F.col("doc.source").eqNullSafe(F.col("source"))
    taken = rows.join(mix.where("copies > 0").select("doc_id", "source", "copies"), same)
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the whole documents table, in words taken per document."""
    mix = mix_sources(read_documents(spark, tables_dir))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
