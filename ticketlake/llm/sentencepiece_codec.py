"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

A merge-based encoding is the one way to cut a text into pieces of the
vocabulary in which every two neighbours would also be left apart if they stood
alone. So the encoding is a best path, where a pair of neighbours weighs 0 if it
holds and minus infinity if not, and paths over a long text can be put together
from paths over its chunks.

The state at a chunk's boundary is the piece that reaches up to or over it. Each
chunk yields its transfer matrix: which states at its end can be reached from
which at its start. Neighbouring matrices are combined, a few at a time and round by
round, until one is left for the whole text. Going back through the rounds fixes the
state at each boundary. Then every chunk is traced back on its own.
All of this gives exactly the pieces that the library gives for the whole text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.common import read_documents, tokenizer_path
from ticketlake.session import checkpointed

# Texts of more characters are encoded in chunks.
GIANT_CHARS = 100_000
CHUNK_CHARS = 20_000
# Neighbouring matrices that one step of a round combines.
FAN_IN = 32
# Rows that a Python worker holds at a time. Texts and their ids are far larger than the values that Spark's default is meant for.
ROWS_PER_BATCH = 500
# Neighbours that a worker remembers.
_KNOWN_PAIRS = 200_000
_START = -2
_UNKNOWN = -1
_TRANSFERS = "array<struct<entry:long,leave:long>>"
_CHUNKS = "array<struct<no:int,context:string,begin:int,size:int>>"


class _Vocabulary:
    """A model's pieces, and whether two of them hold as neighbours."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte, self.model.is_unused)
        self.pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not any(kind(i) for kind in special)}
        self.longest = max(map(len, self.ids))
        self.known: dict[tuple[int, int], bool] = {}
        # A character that no piece holds keeps what follows apart from the space put before a text.
        used = set("".join(self.ids))
        self.barrier = next(c for c in "\n\ue000\uf8ff" if c not in used and c in self.model.normalize(c))
        self.barrier_ids = len(self.model.encode(self.barrier))

    def inner(self, text: str) -> list[int]:
        """Ids of a text as they are inside a longer one."""
        return self.model.encode(self.barrier + text)[self.barrier_ids :]

    def hold(self, a: int, b: int) -> bool:
        if a < 0 or b < 0:
            return True
        if (a, b) not in self.known:
            if len(self.known) > _KNOWN_PAIRS:
                self.known.clear()
            self.known[a, b] = self.inner(self.pieces[a] + self.pieces[b]) == [a, b]
        return self.known[a, b]

    def at(self, text: str, start: int) -> list[tuple[int, int]]:
        """``(piece, end)`` for every piece that starts here; an unknown character is a piece of its own."""
        found = [(self.ids[text[start:end]], end) for end in range(start + 1, min(start + self.longest, len(text)) + 1)
                 if text[start:end] in self.ids]
        return found if found and found[0][1] == start + 1 else [(_UNKNOWN, start + 1), *found]


@lru_cache(maxsize=2)
def _vocabulary(model_file: str) -> _Vocabulary:
    return _Vocabulary(model_file)


def _state(piece: int, over: int) -> int:
    return (piece - _START) << 16 | over


class _Chunk:
    """All paths through one chunk. ``context`` also has the characters that pieces across its ends need."""

    def __init__(self, vocabulary: _Vocabulary, context: str, begin: int, size: int):
        self.vocabulary, self.context, self.begin, self.end = vocabulary, context, begin, begin + size
        #: By place: the pieces that end there, each with its start and the entry states (as bits) that lead to it.
        self.ending: dict[int, list[tuple[int, int, int]]] = {}
        self.entries = [(_START, begin)] if begin == 0 else [
            (piece, end) for start in range(begin) for piece, end in vocabulary.at(context, start) if end >= begin]
        for bit, (piece, end) in enumerate(self.entries):
            self.ending.setdefault(end, []).append((piece, -1, 1 << bit))
        for place in range(begin, self.end):
            before = self.ending.get(place)
            if before:
                for piece, end in vocabulary.at(context, place):
                    origins = 0
                    for last, _, bits in before:
                        if vocabulary.hold(last, piece):
                            origins |= bits
                    if origins:
                        self.ending.setdefault(end, []).append((piece, place, origins))

    def transfers(self) -> list[tuple[int, int]]:
        """Pairs of an entry state and an exit state that a path joins."""
        return [(_state(piece, end - self.begin), _state(last, place - self.end))
                for place in range(self.end, len(self.context) + 1) for last, start, bits in self.ending.get(place, ()) if start >= 0
                for bit, (piece, end) in enumerate(self.entries) if bits >> bit & 1]

    def trace(self, entry: int, leave: int) -> list[int]:
        """Piece ids on the path between two boundary states, unknown characters as bytes."""
        bit = next(1 << i for i, (piece, end) in enumerate(self.entries) if _state(piece, end - self.begin) == entry)
        place = self.end + (leave & 0xFFFF)
        piece, start, _ = next(x for x in self.ending[place] if x[1] >= 0 and x[2] & bit and _state(x[0], place - self.end) == leave)
        path = []
        while start >= 0:
            path.append(self._ids(piece, start))
            follower, place = piece, start
            piece, start, _ = next(x for x in self.ending[place] if x[2] & bit and self.vocabulary.hold(x[0], follower))
        return [i for ids in reversed(path) for i in ids]

    def _ids(self, piece: int, start: int) -> list[int]:
        return [piece] if piece >= 0 else self.vocabulary.inner(self.context[start])


def _cut(text: str, vocabulary: _Vocabulary, size: int) -> list[tuple[int, str, int, int]]:
    """Chunks of a normalized text; the last takes what would be shorter than a piece."""
    margin = vocabulary.longest
    starts = [s for s in range(0, len(text), size) if s == 0 or len(text) - s >= margin]
    return [(no, text[max(s - margin, 0) : e + margin], min(s, margin), e - s)
            for no, (s, e) in enumerate(zip(starts, [*starts[1:], len(text)]))]


def _combined(matrices: list[set[tuple[int, int]]]) -> set[tuple[int, int]]:
    """The transfer matrix of neighbouring parts as one: max-plus products, with weights of 0 for the pairs given."""
    product = matrices[0]
    for matrix in matrices[1:]:
        follow: dict[int, list[int]] = {}
        for entry, leave in matrix:
            follow.setdefault(entry, []).append(leave)
        product = {(entry, leave) for entry, middle in product for leave in follow.get(middle, ())}
    return product


def _path(matrices: list[set[tuple[int, int]]], entry: int, leave: int) -> list[tuple[int, int]]:
    """The states that the path between two outer states enters and leaves each part in."""
    reached, steps = {entry}, []
    for matrix in matrices:
        steps.append([pair for pair in matrix if pair[0] in reached])
        reached = {to for _, to in steps[-1]}
    path = []
    for pairs in reversed(steps):
        path.append((next(start for start, to in pairs if to == leave), leave))
        leave = path[-1][0]
    return path[::-1]


def _matrices(parts: pd.DataFrame) -> list[set[tuple[int, int]]]:
    return [{(pair["entry"], pair["leave"]) for pair in pairs} for pairs in parts["transfers"]]


def _boundary_states(matrices: DataFrame, fan_in: int) -> DataFrame:
    """``row, no, entry, leave``: the states that a text's path enters and leaves each chunk in."""

    def combine(parts: pd.DataFrame) -> pd.DataFrame:
        product = _combined(_matrices(parts.sort_values("no")))
        return pd.DataFrame({"row": parts["row"].iloc[:1], "no": parts["no"].iloc[:1] // fan_in,
                             "transfers": [[{"entry": a, "leave": b} for a, b in product]]})

    def part_states(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("no")
        path = _path(_matrices(parts), parts["entry"].iloc[0], parts["leave"].iloc[0])
        return parts[["row", "no"]].assign(entry=[a for a, _ in path], leave=[b for _, b in path])

    above = F.floor(F.col("no") / fan_in).cast("int")
    rounds = [checkpointed(matrices)]
    while not rounds[-1].where("no > 0").isEmpty():
        rounds.append(checkpointed(rounds[-1].groupBy("row", above.alias("above")).applyInPandas(combine, f"row long, no int, transfers {_TRANSFERS}")))
    # A whole text is entered before its first piece and left where a piece ends with it.
    whole = F.filter("transfers", lambda x: (x["entry"] == _state(_START, 0)) & (x["leave"].bitwiseAND(0xFFFF) == 0))[0]
    states = rounds.pop().select("row", "no", whole["entry"].alias("entry"), whole["leave"].alias("leave"))
    for parts in reversed(rounds):
        outer = states.withColumnRenamed("no", "above")
        states = parts.withColumn("above", above).join(outer, ["row", "above"]).groupBy("row", "above").applyInPandas(
            part_states, "row long, no int, entry long, leave long")
    return states


def _encode_giants(docs: DataFrame, model_file: str, chunk_chars: int, fan_in: int) -> DataFrame:
    """Rows of ``doc`` (a struct with its text) with the ids of the text."""

    @F.pandas_udf(_CHUNKS)
    def cut(texts: pd.Series) -> pd.Series:
        v = _vocabulary(model_file)
        return texts.map(lambda t: [dict(zip(("no", "context", "begin", "size"), c)) for c in _cut(v.model.normalize(t), v, chunk_chars)])

    @F.pandas_udf(_TRANSFERS)
    def transfers(context: pd.Series, begin: pd.Series, size: pd.Series) -> pd.Series:
        v = _vocabulary(model_file)
        return pd.Series([[{"entry": a, "leave": b} for a, b in _Chunk(v, *c).transfers()] for c in zip(context, begin, size)])

    @F.pandas_udf("array<int>")
    def trace(context: pd.Series, begin: pd.Series, size: pd.Series, entry: pd.Series, leave: pd.Series) -> pd.Series:
        v = _vocabulary(model_file)
        return pd.Series([np.array(_Chunk(v, *c).trace(a, b), np.int32) for *c, a, b in zip(context, begin, size, entry, leave)])

    docs = checkpointed(docs.withColumn("row", F.monotonically_increasing_id()))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = checkpointed(docs.select("row", F.inline(cut("doc.text"))).repartition(n, "row", "no"))
    matrices = chunks.select("row", "no", transfers("context", "begin", "size").alias("transfers"))
    traced = chunks.join(_boundary_states(matrices, fan_in), ["row", "no"]).select("row", "no", trace("context", "begin", "size", "entry", "leave").alias("ids"))
    ids = traced.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("no", "ids"))).alias("parts"))
    ids = ids.select("row", F.flatten("parts.ids").alias("ids"))
    return docs.join(ids, "row").select("doc", "ids")


def encode(docs: DataFrame, model_file: str, giant_chars: int = GIANT_CHARS, chunk_chars: int = CHUNK_CHARS,
           fan_in: int = FAN_IN) -> DataFrame:
    """``doc, ids, lossless``: each row of ``docs`` as a struct, the piece ids of its ``text``, and whether they decode to it.

    An empty text has no ids and a null text has null; both are lossless. Works
    for models of the merge-based kind. Sets the session's Arrow batches to
    ``ROWS_PER_BATCH`` rows, which bounds the memory of Python workers.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)

    # One function encodes and decodes: two would need two Python workers, each with the vocabulary, for every core.
    @F.pandas_udf("ids array<int>, lossless boolean")
    def coded(texts: pd.Series) -> pd.DataFrame:
        model = _vocabulary(model_file).model
        ids, lossless = [], []
        for text in texts:
            found = None if text is None else model.encode(text)
            ids.append(None if found is None else np.array(found, np.int32))
            lossless.append(found is None or model.decode(found) == text)
        return pd.DataFrame({"ids": ids, "lossless": lossless})

    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    giant = F.coalesce(F.length("doc.text") > giant_chars, F.lit(False))
    usual = rows.where(~giant).select("doc", coded("doc.text").alias("coded")).select("doc", "coded.ids", "coded.lossless")
    giants = _encode_giants(rows.where(giant), model_file, chunk_chars, fan_in)
    return usual.unionByName(giants.withColumn("lossless", decode(F.col("ids"), model_file).eqNullSafe(F.col("doc.text"))))


def decode(ids, model_file: str):
    """Column of the text that piece ids stand for; null for null.

    It is the text encoded, but for what the model itself does not keep, such as
    the sign that it writes for a space.
    """

    @F.pandas_udf("string")
    def text(batch: pd.Series) -> pd.Series:
        model = _vocabulary(model_file).model
        return batch.map(lambda x: None if x is None else model.decode(np.asarray(x).tolist()))

    return text(ids)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids, lossless``; the last says whether decoding gives the text back."""
    encoded = encode(docs.select("doc_id", "text"), model_file)
    return encoded.select("doc.doc_id", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_tokens"), "ids", "lossless")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of the whole documents table, decoded again as a check."""
    return encode_documents(read_documents(spark, tables_dir), tokenizer_path("piece_bpe_32k.model"))
