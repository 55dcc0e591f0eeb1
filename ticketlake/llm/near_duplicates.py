"""Near-duplicate documents: a Jaccard join on word n-grams by MinHash banding.

Documents with equal n-gram sets are one class, compared once. A class is
signed with MinHash values in bands; classes that agree in a band are
candidates. The numbers of bands and rows follow from the recall wanted at the
threshold. Candidates are verified on their full n-gram sets: in the cluster of
all that hang together, or band by band where a cluster is a long chain. Large
groups are cut into blocks whose pairs go to different tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.common import read_documents
from ticketlake.llm.links import LINKS_SCHEMA, component_summary, tile_links
from ticketlake.operators.components import connected_components
from ticketlake.session import checkpointed

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
# MinHash values per document, at most.
MAX_HASHES = 160
# Documents in one block of a group.
BLOCK = 512
_COLUMNS = 4096


def choose_bands(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows that find a pair at the threshold with this probability.

    More rows mean fewer false candidates, so it is the most that the number of
    hash values allows.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows))) if threshold < 1 else 1
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("this recall needs more hash values")
    return best


def _ngram_sets(texts: pd.Series, words: int) -> Iterator[np.ndarray]:
    """Hashes of each text's distinct word n-grams, sorted.

    Words are what white space separates. A text of fewer words is one n-gram,
    and a null or blank text has none.
    """
    for text in texts:
        found = text.split() if text else []
        if not found:
            yield np.zeros(0, np.uint64)
            continue
        hashes = pd.util.hash_array(np.array(found, object))
        n = max(len(hashes) - words + 1, 1)
        grams = np.zeros(n, np.uint64)
        for i in range(min(words, len(hashes))):
            grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[i : i + n]
        yield np.unique(grams)


def _signature(grams: np.ndarray, factors: np.ndarray, rows: int) -> list[int]:
    """One hash for each band of MinHash values."""
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(grams), _COLUMNS):
        mixed = grams[begin : begin + _COLUMNS, None] * factors
        lowest = np.minimum(lowest, (mixed ^ (mixed >> np.uint64(32))).min(axis=0))
    bands = lowest.reshape(-1, rows)
    key = np.zeros(len(bands), np.uint64)
    for row in range(rows):
        key = (key ^ (key >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) + bands[:, row]
    return key.view(np.int64).tolist()


def _compare(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links among the documents of a tile, from the sizes of their common n-gram sets."""
    tile = tile.drop_duplicates("id").sort_values("block", kind="stable")
    blocks, n = tile["block"].to_numpy(), len(tile)
    split = int((blocks == blocks[0]).sum())
    if split == n and tile["i"].iloc[0] != tile["j"].iloc[0]:
        return pd.DataFrame({"id": [], "n_links": [], "root": []}, dtype="int64")
    sets = [np.frombuffer(g, np.uint64) for g in tile["grams"]]
    sizes = np.array([len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(n), sizes), seen[column] > 1
    renumbered = np.cumsum(seen > 1) - 1
    owner, column = owner[shared], renumbered[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    first = 0 if split == n else split
    common = np.zeros((split, n - first), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(column, [begin, begin + _COLUMNS]))
        has = np.zeros((n, _COLUMNS), np.float32)
        has[owner[part], column[part] - begin] = 1
        common += has[:split] @ has[first:].T
    linked = common / (sizes[:split, None] + sizes[None, first:] - common.astype(np.float64)) >= threshold
    if split == n:
        np.fill_diagonal(linked, False)
    if tile["band"].iloc[0] > 0:
        # Pairs that share an earlier band are counted there.
        for values in np.stack(tile["earlier"]).T:
            linked &= values[:split, None] != values[None, first:]
    return tile_links(linked, tile["id"].to_numpy(), tile["copies"].to_numpy(), split)


def compared_groups(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """``id, groups``: where each document is compared, as structs ``(band, value, blocks)``.

    ``members`` has ``id, band, value, root, n`` for the documents that share a
    band's value with others, ``n`` with it and ``root`` the smallest of them;
    ``clusters`` has the component that these form. A cluster is one group, with
    band -1, unless its shared values make groups that need fewer copies of
    n-gram sets. So the work on a chain grows with its length, not the square.
    """
    def blocks(n: str) -> Column:
        return F.ceil(F.col(n) / BLOCK).cast("int")

    by_band = members.where("id = root").join(clusters, "id").groupBy("component").agg(F.sum(F.col("n") * blocks("n")).alias("sets"))
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n")).join(by_band, "component")
    planned = clusters.join(sizes.select("component", "n", (F.col("sets") < F.col("n") * blocks("n")).alias("chained")), "component")
    whole = planned.where("not chained").select("id", F.lit(-1).alias("band"), F.col("component").alias("value"), "n")
    apart = members.join(planned.where("chained").select("id"), "id").select("id", "band", "value", "n")
    return whole.unionByName(apart).groupBy("id").agg(F.collect_list(F.struct("band", "value", blocks("n").alias("blocks"))).alias("groups"))


def near_duplicates(docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``doc_id, class_id, n_links`` for every document.

    ``n_links`` counts the other documents whose word n-gram sets have a
    Jaccard similarity of ``threshold`` or more, ``class_id`` is the smallest
    doc_id that links lead to, itself included. Texts that are null or blank
    link with nothing, and so do rows without an id, whose ``class_id`` is null.
    Ids are unique whole numbers, and repeated rows count as copies of each other.
    """
    bands, rows = choose_bands(threshold, recall)
    factors = np.random.default_rng(4).integers(1, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    without_id = docs.where("doc_id is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    docs = docs.where("doc_id is not null")

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, grams in zip(batch["doc_id"], _ngram_sets(batch["text"], words)):
                if len(grams):
                    found.append((doc_id, hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), _signature(grams, factors, rows)))
                else:
                    found.append((doc_id, None, None))
            yield pd.DataFrame(found, columns=["doc_id", "same", "bands"])

    signed = checkpointed(docs.mapInPandas(sign, "doc_id long, same binary, bands array<long>"))
    classes = checkpointed(signed.where("same is not null").groupBy("same").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.min_by("bands", "doc_id").alias("bands")))
    banded = classes.select("id", F.posexplode("bands").alias("band", "value"))
    met = banded.groupBy("band", "value").agg(F.min("id").alias("root"), F.count("*").alias("n")).where("n > 1")
    members = checkpointed(banded.join(met, ["band", "value"]))
    clusters = checkpointed(connected_components(members.select("id", "root")))

    @F.pandas_udf("binary")
    def ngrams(texts: pd.Series) -> pd.Series:
        return pd.Series([g.tobytes() for g in _ngram_sets(texts, words)], dtype=object)

    texts = compared_groups(members, clusters).join(classes.select("id", "copies", "bands"), "id").join(docs.withColumnRenamed("doc_id", "id"), "id")
    sets = texts.select("id", "copies", "bands", "groups", ngrams("text").alias("grams")).select("id", "copies", "bands", "grams", F.inline("groups"))
    tiles = sets.select(
        "id", "copies", "grams", "band", "value", F.when(F.col("band") > 0, F.slice("bands", 1, F.col("band"))).alias("earlier"),
        F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    ).withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("other")
    links = tiles.groupBy("band", "value", "i", "j").applyInPandas(lambda tile: _compare(tile, threshold), LINKS_SCHEMA)
    found = component_summary(links)

    # Links are joined to the classes before their copies are, which would all meet under one id.
    linked = classes.select("same", "id", "copies").join(found, "id", "left")
    result = signed.join(linked, "same", "left").select(
        "doc_id", F.coalesce("component", "id", "doc_id").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"))
    return result.unionByName(without_id)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole documents table."""
    return near_duplicates(read_documents(spark, tables_dir))
