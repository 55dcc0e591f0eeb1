"""Near-duplicate embeddings, compared in tiles along their principal components.

Vectors are scaled to length one and rotated so that their leading dimensions
hold most of what tells them apart. Two vectors of cosine ``t`` are at most
``sqrt(2 - 2t)`` apart, in the first dimension too, so each strip of that
width is compared with itself and the next one only. A tile multiplies a few
dimensions at a time. What the rest can still add is bounded by the lengths of
the remaining parts, and a pair is given up as soon as it cannot reach the
threshold. Pairs that stay are decided by their cosine on the vectors as given.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.llm.links import LINKS_SCHEMA, component_summary, tile_links
from ticketlake.session import checkpointed
from ticketlake.sources.tables import read_table

THRESHOLD = 0.98
# Vectors that the rotation is fitted on. It decides how early pairs are given up, not the result.
ROTATION_VECTORS = 10_000
BLOCK = 1024
_STEP = 16
_PAIRS = 50_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, by their largest value first so that squares stay in range."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_rotations(vectors: DataFrame, sample: int = ROTATION_VECTORS) -> dict[int, np.ndarray]:
    """Principal axes for each vector length that occurs among ``sample`` vectors chosen by hash."""
    rows = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(sample).toPandas()["vector"]
    found = {}
    for size, same in rows.groupby(rows.map(len)):
        units = _unit(np.stack(same.to_list()))
        found[int(size)] = np.linalg.eigh(np.cov(units.T, bias=True).reshape(size, size))[1][:, ::-1].copy()
    return found


def _rotated(vectors: np.ndarray, rotations: dict[int, np.ndarray]) -> np.ndarray:
    units = _unit(vectors)
    axes = rotations.get(units.shape[1])
    return units if axes is None else units @ axes


def _linked(vectors: np.ndarray, split: int, threshold: float, rotations: dict[int, np.ndarray]) -> np.ndarray:
    """Which of the first ``split`` vectors reach the threshold with which of the others (or of all)."""
    units, first = _rotated(vectors, rotations), 0 if split == len(vectors) else split
    left, right, size = units[:split], units[first:], units.shape[1]
    lengths = np.sqrt(np.cumsum((units**2)[:, ::-1], axis=1)[:, ::-1])
    product, at = np.zeros((len(left), len(right))), 0
    alive = np.ones(product.shape, bool)
    while at < size and alive.mean() > 0.02:
        product += left[:, at : at + _STEP] @ right[:, at : at + _STEP].T
        at += _STEP
        if at < size:
            alive = product + lengths[:split, at, None] * lengths[None, first:, at] >= threshold - 1e-9
        else:
            alive = product >= threshold - 1e-9
    rows, columns = np.nonzero(alive)
    # Scaled by powers of two, which changes no cosine, so that squares stay in range.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    linked = np.zeros(product.shape, bool)
    for begin in range(0, len(rows), _PAIRS):
        i, j = rows[begin : begin + _PAIRS], columns[begin : begin + _PAIRS]
        a, b = vectors[i], vectors[first + j]
        cosine = np.einsum("ij,ij->i", a, b) / np.sqrt(np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b))
        linked[i, j] = cosine >= threshold
    if split == len(vectors):
        np.fill_diagonal(linked, False)
    return linked


def near_duplicates(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Vectors of one label and size are linked from a cosine of ``threshold`` on.
    A vector without a label, or one that is null, all zero or has null or
    non-finite components links with nothing. ``component_id`` is the smallest
    vec_id that links lead to, itself included, and ``kept`` marks the vector
    that has this id. Ids are unique whole numbers, and repeated rows count as
    copies of each other. A row without an id links with nothing: it is kept, and
    its ``component_id`` is null.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", vector.alias("vector"))
    without_id = rows.where("vec_id is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    rows = rows.where("vec_id is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    rows = rows.withColumn("same", F.when(usable, F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.col("vector").cast("array<string>")), 256)))
    classes = checkpointed(rows.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")))

    rotations, width = fit_rotations(classes), math.sqrt(max(2 - 2 * threshold, 1e-6)) + 1e-6

    @F.pandas_udf("int")
    def strip(vectors: pd.Series) -> pd.Series:
        return vectors.map(lambda v: math.floor(_rotated(v[None, :], rotations)[0, 0] / width)).astype("int32")

    placed = checkpointed(classes.withColumn("size", F.size("vector")).withColumn("strip", strip("vector")))
    strips = placed.groupBy("label", "size", "strip").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    order = Window.partitionBy("label", "size").orderBy("strip")
    beside = lambda column, by: F.when(column("strip").over(order) == F.col("strip") + by, column("blocks").over(order)).otherwise(0)
    strips = strips.select("*", beside(F.lag, -1).alias("before"), beside(F.lead, 1).alias("after"))
    placed = placed.join(strips, ["label", "size", "strip"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))

    def tiles(count: str, make) -> Column:
        blocks = F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(blocks, make)

    tile = lambda low, i, high, j, right: F.struct(low.alias("low"), i.alias("i"), high.alias("high"), j.alias("j"), right.alias("right"))
    here, block = F.col("strip"), F.col("block")
    targets = F.concat(
        tiles("blocks", lambda x: tile(here, F.least(block, x), here, F.greatest(block, x), block > x)),
        tiles("after", lambda x: tile(here, block, here + 1, x, F.lit(False))),
        tiles("before", lambda x: tile(here - 1, x, here, block, F.lit(True))))
    spread = placed.select("label", "size", "id", "copies", "vector", F.inline(targets))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("right", kind="stable")
        split, only = int((~group["right"]).sum()), group.iloc[0]
        if split in (0, len(group)) and (only["low"], only["i"]) != (only["high"], only["j"]):
            return pd.DataFrame({"id": [], "n_links": [], "root": []}, dtype="int64")
        linked = _linked(np.stack(group["vector"].to_list()), split, threshold, rotations)
        return tile_links(linked, group["id"].to_numpy(), group["copies"].to_numpy(), split)

    links = spread.groupBy("label", "size", "low", "i", "high", "j").applyInPandas(compare, LINKS_SCHEMA)
    found = component_summary(links)
    # Links are joined to the classes before their copies are, which would all meet under one id.
    members = rows.select("vec_id", "same").join(classes.select("same", "id", "copies").join(found, "id", "left"), "same", "left")
    component = F.coalesce("component", "id", "vec_id")
    return members.select(
        "vec_id", (F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept")).unionByName(without_id)


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates of the whole embeddings table."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
