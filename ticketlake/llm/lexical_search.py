"""Ranked lexical search of many queries at once, sharing the work on common terms.

Queries of one kind have many terms in common. Each batch of documents adds up
the scores of a shared set of terms once, and every query that has the set
takes the sum from there. The sets come from the queries: terms are ordered by
the number of queries that have them, and neighbours that occur together in
more than one query become a node of their own, again and again. Queries then
combine the nodes of this graph.

Scores are BM25 in whole numbers, so that they don't depend on the order in
which terms are added.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.llm.common import read_documents
from ticketlake.session import checkpointed
from ticketlake.sources.tables import read_table

TOP = 10
# Text of the queries that one pass over the documents answers. A longer query has a pass of its own.
PASS_BYTES = 4 * 2**20
_CELLS = 2**21
_PIECE = 2**20
_ROWS = 500
# Term characters are ASCII letters and digits and everything beyond ASCII. All other bytes become spaces.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def term_counts(text: str) -> Counter[bytes]:
    """How often each term occurs in a text, as UTF-8 with A to Z in lower case."""
    data, counts, at = text.encode().translate(_TERM_BYTES), Counter(), 0
    while at < len(data):
        end = data.find(b" ", at + _PIECE)
        end = len(data) if end < 0 else end
        counts.update(data[at:end].split())
        at = end
    return counts


def share_terms(queries: list[list[int]], n_terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Nodes that add up two others, and the nodes that each query is the sum of.

    Nodes below ``n_terms`` are the terms; the others are numbered in the order
    returned, so a node comes after its parts.
    """
    spread = Counter(t for terms in queries for t in set(terms))
    queries = [sorted(terms, key=lambda t: (-spread[t], t)) for terms in queries]
    nodes: dict[tuple[int, int], int] = {}
    while True:
        pairs = Counter(pair for q in queries for pair in set(zip(q, q[1:])))
        if not pairs or max(pairs.values()) == 1:
            return list(nodes), queries
        for i, q in enumerate(queries):
            shorter, at = [], 0
            while at < len(q):
                pair = tuple(q[at : at + 2])
                if pairs[pair] > 1:
                    shorter.append(nodes.setdefault(pair, n_terms + len(nodes)))
                else:
                    shorter.append(q[at])
                at += 2 if pairs[pair] > 1 else 1
            queries[i] = shorter


def count_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: number of all terms, and the given terms that occur, for documents with terms."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                rows = batch.iloc[at : at + _ROWS]
                found = [(c.total(), [(terms[t], n) for t, n in c.items() if t in terms]) for c in map(term_counts, rows["text"])]
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].to_numpy(), "n": [n for n, _ in found],
                    "terms": [[t for t, _ in some] for _, some in found], "counts": [[n for _, n in some] for _, some in found]})

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, terms array<int>, counts array<long>"
    return docs.where("text is not null").select("doc_id", "text").mapInPandas(count, schema).where("n > 0")


def _best_of_pass(docs: DataFrame, queries: dict[object, list[bytes]], item_type: str, top: int) -> DataFrame:
    """``item_id, doc_id, score``: the best documents that each task found for these queries."""
    items, terms = list(queries), {t: i for i, t in enumerate(sorted(set().union(*queries.values())))}
    nodes, sums = share_terms([[terms[t] for t in q] for q in queries.values()], len(terms))
    counted = checkpointed(count_terms(docs, terms))
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(terms))], np.int64)
    rows_at_once = max(1, _CELLS // (len(terms) + len(nodes) + len(items)))

    def scores(rows: pd.DataFrame) -> np.ndarray:
        length = np.array([100 - 75 + 75 * n * n_docs // n_terms for n in rows["n"].tolist()])
        row = np.repeat(np.arange(len(rows)), rows["terms"].map(len))
        term, tf = np.concatenate(rows["terms"].to_list()), np.concatenate(rows["counts"].to_list())
        values = np.zeros((len(terms) + len(nodes), len(rows)), np.int64)
        values[term, row] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[row]))
        for node, (left, right) in enumerate(nodes, len(terms)):
            np.add(values[left], values[right], out=values[node])
        return np.stack([values[q].sum(axis=0) for q in sums])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best, least = pd.DataFrame({"item": [], "doc_id": [], "score": []}, dtype="int64"), np.ones(len(items), np.int64)
        for batch in batches:
            for at in range(0, len(batch), rows_at_once):
                rows = batch.iloc[at : at + rows_at_once]
                found = scores(rows)
                item, row = np.nonzero(found >= least[:, None])
                new = pd.DataFrame({"item": item, "doc_id": rows["doc_id"].to_numpy()[row], "score": found[item, row]})
                best = pd.concat([best, new] if len(best) else [new]).sort_values(["item", "score", "doc_id"], ascending=[True, False, True])
                best = best.groupby("item").head(top)
                full = best.groupby("item")["score"].agg(["size", "min"]).query("size == @top")
                least[full.index] = full["min"]
        yield pd.DataFrame({"item_id": [items[i] for i in best["item"]], "doc_id": best["doc_id"].to_numpy(), "score": best["score"].to_numpy()})

    found = counted.where("doc_id is not null and size(terms) > 0").select("doc_id", "n", "terms", "counts")
    return found.mapInPandas(search, f"item_id {item_type}, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` best documents for each query (``item_id, text``).

    A term counts as often as the query has it. Equal scores are ordered by
    doc_id, and documents without a common term are not returned, so a query may
    have fewer rows or none. Null texts have no terms. Documents without an id
    count in the statistics but are not returned; repeated documents are ranked
    one by one. Equal rows of ``queries`` count once, and different texts with one
    id are one query. Queries without an id are left out.
    """
    queries = queries.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    passes = -(-queries.select(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // PASS_BYTES)
    item_type = queries.schema["item_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item_id {item_type}, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    for i in range(passes):
        terms: dict[object, list[bytes]] = {}
        for item_id, text in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect():
            terms.setdefault(item_id, []).extend(term_counts(text).elements())
        terms = {item_id: q for item_id, q in terms.items() if q}
        if terms:
            found = found.unionByName(_best_of_pass(docs, terms, item_type, top))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents most like each benchmark item, to find test questions in training text."""
    return search(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
