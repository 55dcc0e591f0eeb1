"""Remove passages that an earlier document holds, found by sorting suffixes to a fixed depth.

Only the first ``length`` bytes of a suffix decide whether it starts a
repeat, so suffixes are sorted no deeper, most significant digit first, and a
digit's pass only goes on with groups that more than one document is in.

The first digit is the *anchor* of a window: of all short strings in it, the
one with the smallest hash. Equal windows have equal anchors, and neighbouring
windows mostly share theirs, so the first pass sorts one row per anchor
instead of one per byte. The second digit is everything that the windows of
an anchor cover. Where it is equal too, all those windows are repeats. Only
anchors whose surroundings differ between documents, as at the ends of a
passage, go to the last pass, which sorts their windows one by one. Its equal
groups, with those of the second pass, are exactly the repeated windows.

Digits are compared by hashes of 80 bits or more. Rows are packed into arrays
per group of digits or documents, and each task reduces its own repeats
before anything is shuffled, so a passage in a third of all documents adds
one entry per task to its group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.common import read_documents, text_bytes
from ticketlake.session import checkpointed

REPEAT_BYTES = 50
# Text in one group of documents.
GROUP_BYTES = 8_000_000
# Groups of documents for each group of digits, which take less memory and pack better in longer arrays.
_GROUPS_PER_KEY_GROUP = 2
# Text whose anchors are found together; longer documents are cut, with an overlap.
_BLOCK_BYTES = 1 << 18
_PLACE_BITS = 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
_PACKED = "bucket int, kind string, data binary"

# A run of bytes in a document, and for the sorting passes two digits: the
# anchor's hash and that of the text from start to end.
_RUN = np.dtype([("doc", "<i8"), ("start", "<i8"), ("end", "<i8")])
_DIGITS = np.dtype([("key", "<u8"), ("around", "<u8"), *_RUN.descr])
_WIDTHS = {"key": 5, "around": 6, "doc": 8, "start": 8}


def _pack(rows: np.ndarray) -> bytes:
    """Columns byte by byte, places as differences, so that shuffle files compress well.

    A run's length is folded into its start: lengths differ little, and the two
    numbers mostly fit in the bytes of one.
    """
    lengths = rows["end"] - rows["start"]
    least, span = lengths.min(), np.ptp(lengths) + 1
    columns = {name: rows[name] for name in rows.dtype.names if name != "end"}
    columns["doc"] = np.diff(rows["doc"], prepend=0)
    columns["start"] = np.diff(rows["start"], prepend=0) * span + lengths - least
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8)[:, : _WIDTHS[n]].T.tobytes() for n, c in columns.items()]
    return b"".join([np.array([least, span]).tobytes(), *planes])


def _unpack(parts: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    names = [name for name in dtype.names if name != "end"]
    found = [np.zeros(0, dtype)]
    for data in parts:
        least, span = np.frombuffer(data, np.int64, 2)
        n, at = (len(data) - 16) // sum(_WIDTHS[name] for name in names), 16
        rows = np.zeros(n, dtype)
        for name in names:
            column = np.zeros((n, 8), np.uint8)
            column[:, : _WIDTHS[name]] = np.frombuffer(data, np.uint8, n * _WIDTHS[name], at).reshape(_WIDTHS[name], n).T
            rows[name], at = column.view(dtype[name])[:, 0], at + n * _WIDTHS[name]
        lengths = rows["start"] % span + least
        rows["doc"], rows["start"] = np.cumsum(rows["doc"]), np.cumsum(rows["start"] // span)
        rows["end"] = rows["start"] + lengths
        found.append(rows)
    return np.concatenate(found)


def _packed(rows: np.ndarray, buckets: np.ndarray, kind: str) -> pd.DataFrame:
    """One packed row per bucket that has any."""
    order = np.argsort(buckets, kind="stable")
    rows, buckets = rows[order], buckets[order]
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    return pd.DataFrame({"bucket": buckets[starts].astype(np.int32), "kind": kind,
                         "data": [_pack(part) for part in np.split(rows, starts[1:])] if len(rows) else []})


def _doc_bucket(doc, n: int):
    """Group of a document; the large prime keeps ids with a common factor apart. Also takes a Spark column."""
    return F.pmod(F.pmod(doc, F.lit(1_000_003)), F.lit(n)).cast("int") if isinstance(doc, Column) else doc % 1_000_003 % n


def _key_bucket(keys: np.ndarray, groups: int) -> np.ndarray:
    return (keys >> np.uint64(24)).astype(np.int64) % -(-groups // _GROUPS_PER_KEY_GROUP)


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _substring_hashes(text: np.ndarray):
    """A function that hashes substrings by start and end, from sums over prefixes."""
    size = max(1 << _PLACE_BITS, 1 << len(text).bit_length())
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[text] * _powers(_BASE, size)[: len(text)], out=sums[1:])
    unshift = _powers(pow(_BASE, -1, 1 << 64), size)

    def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (sums[ends] - sums[starts]) * unshift[starts]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))

    return hashes


def _anchors(pieces: list[tuple[int, int, bytes]], length: int) -> np.ndarray:
    """Anchors of all windows of ``length`` bytes in pieces of ``(document, offset, bytes)``."""
    text = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
    if len(text) < length:
        return np.zeros(0, _DIGITS)
    short = length * 2 // 5
    sizes = np.array([len(p[2]) for p in pieces])
    ends = np.cumsum(sizes)
    hashes = _substring_hashes(text)
    at = np.arange(len(text) - short + 1)
    places = np.uint64((1 << _PLACE_BITS) - 1)
    keys = hashes(at, at + short)
    # The smallest hash in each window, with its place in the lower bits.
    smallest, done, width = keys & ~places | at.astype(np.uint64), 1, length - short + 1
    while done < width:
        step = min(done, width - done)
        smallest, done = np.minimum(smallest[:-step], smallest[step:]), done + step
    windows = np.arange(len(smallest))
    piece = np.repeat(np.arange(len(pieces)), sizes)[: len(windows)]
    inside = windows + length <= ends[piece]
    windows, smallest, piece = windows[inside], smallest[inside], piece[inside]
    if not len(windows):
        return np.zeros(0, _DIGITS)
    first = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    last = np.append(first[1:], len(windows)) - 1
    start, end, piece = windows[first], windows[last] + length, piece[first]
    rows = np.zeros(len(first), _DIGITS)
    rows["key"] = keys[(smallest[first] & places).astype(np.int64)] & np.uint64((1 << 40) - 1)
    rows["around"] = hashes(start, end) >> np.uint64(16)
    rows["doc"] = np.array([p[0] for p in pieces])[piece]
    offset = np.array([p[1] for p in pieces])[piece] - (ends - sizes)[piece]
    rows["start"], rows["end"] = start + offset, end + offset
    return rows


def _pieces(docs: Iterator[tuple[int, bytes]], length: int) -> Iterator[tuple[int, int, bytes]]:
    for doc, text in docs:
        for begin in range(0, max(len(text) - length + 1, 0), _BLOCK_BYTES):
            yield doc, begin, text[begin : begin + _BLOCK_BYTES + length - 1]


def _all_anchors(docs: Iterator[tuple[int, bytes]], length: int) -> Iterator[np.ndarray]:
    """Anchors of many documents, for about ``GROUP_BYTES`` of text at a time."""
    block, found, in_block, in_found = [], [], 0, 0
    for piece in _pieces(docs, length):
        block.append(piece)
        in_block += len(piece[2])
        if in_block >= _BLOCK_BYTES:
            found.append(_anchors(block, length))
            block, in_block, in_found = [], 0, in_found + in_block
        if in_found >= GROUP_BYTES:
            yield np.concatenate(found)
            found, in_found = [], 0
    yield np.concatenate([*found, _anchors(block, length)])


def _sorted(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows in order of their digits, where equal digits begin, and the first document that has them."""
    rows = rows[np.lexsort((rows["start"], rows["doc"], rows["around"], rows["key"]))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows["key"][1:] != rows["key"][:-1]) | (rows["around"][1:] != rows["around"][:-1])
    return rows, new, rows["doc"][np.flatnonzero(new)][np.cumsum(new) - 1] if len(rows) else rows["doc"]


def _merged(rows: np.ndarray) -> np.ndarray:
    """The same bytes in as few runs as possible, by document and place."""
    runs = np.zeros(len(rows), _RUN)
    for name in _RUN.names:
        runs[name] = rows[name]
    runs = runs[np.lexsort((runs["start"], runs["doc"]))]
    if not len(runs):
        return runs
    first_of_doc = np.concatenate([[True], runs["doc"][1:] != runs["doc"][:-1]])
    # Ends only grow within a document; a jump per document keeps them apart.
    jump = (np.cumsum(first_of_doc) - 1) * (int(runs["end"].max()) + 1)
    reach = np.maximum.accumulate(runs["end"] + jump)
    new = np.concatenate([[True], runs["start"][1:] + jump[1:] > reach[:-1]]) | first_of_doc
    merged = runs[new]
    merged["end"] = (reach - jump)[np.append(np.flatnonzero(new)[1:], len(runs)) - 1]
    return merged


def _by_place(rows: np.ndarray) -> np.ndarray:
    return rows[np.lexsort((rows["start"], rows["doc"]))]


def _of_document(rows: np.ndarray, doc: int) -> np.ndarray:
    """The part of rows in document order that is about one document."""
    return rows[slice(*np.searchsorted(rows["doc"], [doc, doc + 1]))]


def _windows(anchors: np.ndarray, block: np.ndarray, begin: int, length: int) -> np.ndarray:
    """Every window of the anchors, with its own hash; the block starts at ``begin`` in its document."""
    counts = anchors["end"] - anchors["start"] - length + 1
    windows = np.repeat(anchors, counts)
    windows["start"] += np.arange(len(windows)) - np.repeat(np.cumsum(counts) - counts, counts)
    windows["end"] = windows["start"] + length
    hashes = _substring_hashes(block)(windows["start"] - begin, windows["end"] - begin)
    windows["around"] = hashes >> np.uint64(16)
    return windows


def _repeats(docs: DataFrame, length: int, groups: int) -> DataFrame:
    """Packed runs of repeated bytes, in buckets of documents; ``docs`` has bucket, doc_id and bytes."""

    def sort_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = (pair for batch in batches for pair in zip(batch["doc_id"], batch["bytes"]))
        for rows in _all_anchors(texts, length):
            rows, _, first = _sorted(rows)
            runs, rows = _merged(rows[rows["doc"] > first]), _by_place(rows[rows["doc"] == first])
            yield _packed(runs, _doc_bucket(runs["doc"], groups), "run")
            yield _packed(rows, _key_bucket(rows["key"], groups), "digits")

    def sort_surroundings(group: pd.DataFrame) -> pd.DataFrame:
        digits = group["kind"] == "digits"
        rows, new, first = _sorted(_unpack(group["data"][digits], _DIGITS))
        if not len(rows):
            return group
        runs = _merged(rows[rows["doc"] > first])
        # Only anchors with several surroundings, in several documents, need a closer look.
        new_key = np.concatenate([[True], rows["key"][1:] != rows["key"][:-1]])
        starts, key = np.flatnonzero(new_key), np.cumsum(new_key) - 1
        several = np.add.reduceat(new.astype(int), starts) > 1
        several &= np.maximum.reduceat(rows["doc"], starts) > np.minimum.reduceat(rows["doc"], starts)
        rest = _by_place(rows[(rows["doc"] == first) & several[key]])
        return pd.concat([group[~digits], _packed(runs, _doc_bucket(runs["doc"], groups), "run"),
                          _packed(rest, _doc_bucket(rest["doc"], groups), "digits")])

    def cut_windows(texts: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        rows, found = _by_place(_unpack(group["data"], _DIGITS)), [np.zeros(0, _DIGITS)]
        for doc, text in zip(texts["doc_id"], texts["bytes"]):
            anchors = _of_document(rows, doc)
            for begin in range(0, len(text), _BLOCK_BYTES):
                block = text[begin : begin + _BLOCK_BYTES + 2 * length]
                inside = (anchors["start"] >= begin) & (anchors["start"] < begin + _BLOCK_BYTES) & (anchors["end"] <= begin + len(block))
                if inside.any():
                    found.append(_windows(anchors[inside], np.frombuffer(block, np.uint8), begin, length))
        rows = np.concatenate(found)
        return _packed(rows, _key_bucket(rows["key"], groups), "digits")

    def sort_windows(group: pd.DataFrame) -> pd.DataFrame:
        rows, _, first = _sorted(_unpack(group["data"], _DIGITS))
        runs = _merged(rows[rows["doc"] > first])
        return _packed(runs, _doc_bucket(runs["doc"], groups), "run")

    by_anchor = docs.select("doc_id", "bytes").mapInPandas(sort_anchors, _PACKED)
    sorted_once = checkpointed(by_anchor.groupBy("bucket").applyInPandas(sort_surroundings, _PACKED))
    unsettled = sorted_once.where("kind = 'digits'").groupBy("bucket")
    windows = docs.groupBy("bucket").cogroup(unsettled).applyInPandas(cut_windows, _PACKED)
    return sorted_once.where("kind = 'run'").unionByName(windows.groupBy("bucket").applyInPandas(sort_windows, _PACKED))


def _whole_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The run without characters that it only covers in part."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES, whole_characters: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document.

    ``kept`` is the text in UTF-8 without the bytes that lie in any string of
    ``length`` bytes which also starts in a document with a smaller id;
    ``n_spans`` counts the maximal runs removed. With ``whole_characters`` a
    character stays if a run covers only some of its bytes, so that ``kept`` is
    valid UTF-8. A null text is empty. Repeats within one document stay. Ids are whole numbers and must be unique for
    different texts; equal rows are each returned with the same result. A row
    without an id keeps its whole text and takes nothing from others.
    """
    if length < 16:
        raise ValueError("repeats of fewer than 16 bytes are not supported")
    groups = text_bytes(docs) // GROUP_BYTES + 1
    doc_id = F.col("doc_id").cast("long")
    docs = docs.select(
        _doc_bucket(doc_id, groups).alias("bucket"), doc_id.alias("doc_id"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("bytes"))
    none = F.lit(0).cast("long")
    without_id = docs.where("doc_id is null").select(
        "doc_id", F.length("bytes").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), F.col("bytes").alias("kept"))
    docs = docs.where("doc_id is not null")

    def cut(texts: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        runs, rows = _merged(_unpack(group["data"], _RUN)), []
        for doc, text in zip(texts["doc_id"], texts["bytes"]):
            mine = _of_document(runs, doc)
            kept, at = [], 0
            for start, end in mine[["start", "end"]].tolist():
                if whole_characters:
                    start, end = _whole_characters(text, start, end)
                kept.append(text[at:start])
                at = end
            kept = b"".join([*kept, text[at:]])
            rows.append((doc, len(text), len(text) - len(kept), len(mine), kept))
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    runs = _repeats(docs, length, groups)
    return docs.groupBy("bucket").cogroup(runs.groupBy("bucket")).applyInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").unionByName(without_id)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text of the documents table, as sizes and a SHA-256 digest."""
    left = remove_repeats(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
