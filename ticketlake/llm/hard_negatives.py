"""Hard negatives for contrastive training: other labels that score almost like a positive.

Anchors are compared with all vectors in tiles: a part of the vectors with a block
of anchors. A tile sorts its vectors into buckets by length, longest first, and
keeps each bucket's coordinates as sorted lists. For an anchor, the score that a
vector still has to reach becomes an angle. That angle limits the value of every
coordinate, most tightly where the anchor's own value is large. The vectors
within the limits of these focus coordinates are looked up in the sorted lists,
and only they are scored. A bucket too short for the score is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.session import checkpointed

# Scores are inner products of components times this, rounded down: whole numbers, alike on every machine.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative's score lies between these percentages of the positive's.
BAND = (30, 90)
# Components that a tile holds of its vectors, and of its anchors.
TILE_VALUES = 2**20
BUCKET = 1024
FOCUS = 6


def _quantised(vectors: pd.Series) -> np.ndarray:
    return np.floor(SCALE * np.stack(vectors.to_list()).astype(float))


def _scores(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products; those beyond 64 bits become the nearest 64-bit number."""
    if np.abs(vectors).max(initial=0) * np.abs(anchor).sum() < 2**53:
        return (vectors @ anchor).astype(np.int64)
    whole = [int(x) for x in anchor]
    products = [sum(int(x) * y for x, y in zip(v, whole)) for v in vectors]
    return np.array([min(max(p, -(2**63)), 2**63 - 1) for p in products], np.int64)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids; of equal ones those with the smallest ids."""
    if len(scores) > k:
        among = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[among], ids[among]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


class _Bucket:
    """Vectors of similar length with their unit coordinates in sorted lists."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max()
        self.units = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.values = np.take_along_axis(self.units, self.order, axis=0)

    def candidates(self, unit: np.ndarray, length: float, least: float) -> np.ndarray:
        """Positions of the vectors that may score ``least`` or more with an anchor of this direction and length."""
        everything = np.arange(len(self.ids))
        if least <= 0 or length == 0:
            return everything
        cosine = least / (length * self.longest) - 1e-9 if self.longest else 2
        if cosine > 1:
            return everything[:0]
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        angle, within = np.arccos(np.clip(unit[focus], -1, 1)), np.arccos(cosine)
        low, high = np.cos(np.minimum(angle + within, np.pi)) - 1e-9, np.cos(np.maximum(angle - within, 0)) + 1e-9
        spans = [(np.searchsorted(self.values[:, f], a), np.searchsorted(self.values[:, f], b, "right")) for f, a, b in zip(focus, low, high)]
        start, end = min(spans, key=lambda span: span[1] - span[0])
        if end - start == len(self.ids):
            return everything
        found = self.order[start:end, focus[spans.index((start, end))]]
        near = self.units[found[:, None], focus]
        return found[((near >= low) & (near <= high)).all(axis=1)]


def _buckets(vectors: pd.DataFrame) -> Iterator[_Bucket]:
    for _, same in vectors.groupby(vectors["vector"].map(len)):
        values = _quantised(same["vector"])
        lengths = np.linalg.norm(values, axis=1)
        for at in np.split(np.argsort(-lengths, kind="stable"), range(BUCKET, len(same), BUCKET)):
            yield _Bucket(same["vec_id"].to_numpy()[at], same["label"].to_numpy()[at], values[at], lengths[at])


def _tile_positives(vectors: pd.DataFrame, anchors: pd.DataFrame, k: int) -> Iterator[tuple]:
    """``anchor_id, other_id, score`` of the tile's best vectors with the anchor's label."""
    buckets = list(_buckets(vectors))
    for anchor, label, q in zip(anchors["vec_id"], anchors["label"], map(lambda v: _quantised(pd.Series([v]))[0], anchors["vector"])):
        length = float(np.linalg.norm(q))
        best = np.empty(0, np.int64), np.empty(0, np.int64)
        for bucket in buckets:
            if bucket.vectors.shape[1] == len(q):
                at = bucket.candidates(q / max(length, 1), length, best[0][-1] if len(best[0]) == k else -np.inf)
                at = at[(bucket.labels[at] == label) & (bucket.ids[at] != anchor)]
                best = _first(np.append(best[0], _scores(bucket.vectors[at], q)), np.append(best[1], bucket.ids[at]), k)
        yield from ((anchor, other, score) for score, other in zip(*best))


def _tile_negatives(vectors: pd.DataFrame, anchors: pd.DataFrame, k: int, band: tuple[int, int]) -> Iterator[tuple]:
    """``anchor_id, positive_id, other_id, score`` of the tile's best vectors of other labels in each positive's band."""
    buckets = list(_buckets(vectors))
    for anchor, label, q, positives in zip(
            anchors["vec_id"], anchors["label"], map(lambda v: _quantised(pd.Series([v]))[0], anchors["vector"]), anchors["positives"]):
        length = float(np.linalg.norm(q))
        # Per positive: its id, the lowest and highest score allowed, and the best so far.
        wanted = [[p["id"], -(-band[0] * int(p["score"]) // 100), band[1] * int(p["score"]) // 100, (np.empty(0, np.int64), np.empty(0, np.int64))]
                  for p in positives if p["score"] >= 0]
        for bucket in buckets:
            if wanted and bucket.vectors.shape[1] == len(q):
                least = min(max(low, best[0][-1]) if len(best[0]) == k else low for _, low, _, best in wanted)
                at = bucket.candidates(q / max(length, 1), length, least)
                at = at[bucket.labels[at] != label]
                scores = _scores(bucket.vectors[at], q)
                for pair in wanted:
                    fits = (scores >= pair[1]) & (scores <= pair[2])
                    pair[3] = _first(np.append(pair[3][0], scores[fits]), np.append(pair[3][1], bucket.ids[at[fits]]), k)
        yield from ((anchor, positive, other, score) for positive, _, _, best in wanted for score, other in zip(*best))


def _in_tiles(vectors: DataFrame, anchors: DataFrame, compare, names: list[str], *options) -> DataFrame:
    """Apply ``compare`` to every part of the vectors with every block of anchors."""
    blocks = lambda rows: max(1, -(-(rows.agg(F.sum(F.size("vector"))).first()[0] or 0) // TILE_VALUES))
    parts, waves = blocks(vectors), blocks(anchors)
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    left = vectors.select("*", own(parts).alias("part")).select("*", every(waves).alias("wave"))
    right = anchors.select("*", own(waves).alias("wave")).select("*", every(parts).alias("part"))

    def tile(vectors: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(compare(vectors, anchors, *options) if len(vectors) and len(anchors) else [], columns=names, dtype="int64")

    return left.groupBy("part", "wave").cogroup(right.groupBy("part", "wave")).applyInPandas(tile, ", ".join(f"{n} long" for n in names))


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, band: tuple[int, int] = BAND,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``embeddings`` has ``vec_id, embedding, label``. An anchor's positives are the
    highest-scoring other vectors of its label. For each of them, the result has the
    highest-scoring vectors of other labels whose score lies in the ``band``, if
    there are any; a positive with a negative score has none. Equal scores are
    ordered by vec_id. Rows without an id or a label, and vectors that are null or
    have null or non-finite components, take no part. Vectors of different sizes
    are not compared. Repeated rows count once; ids are otherwise unique.
    """
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long"), "label", vector.alias("vector"), is_anchor.alias("is_anchor"))
    rows = checkpointed(rows.dropDuplicates(["vec_id", "label", "vector"]))
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    best = _ranked(_in_tiles(rows, anchors, _tile_positives, ["anchor_id", "other_id", "score"], positives), ["anchor_id"], positives)
    best = best.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives"))
    anchors = checkpointed(anchors.join(best, anchors["vec_id"] == best["anchor_id"]).drop("anchor_id"))

    names = ["anchor_id", "positive_id", "other_id", "score"]
    found = _ranked(_in_tiles(rows, anchors, _tile_negatives, names, negatives, band), ["anchor_id", "positive_id"], negatives)
    scores = anchors.select(F.col("vec_id").alias("anchor_id"), F.inline("positives")).withColumnsRenamed({"id": "positive_id", "score": "positive_score"})
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
