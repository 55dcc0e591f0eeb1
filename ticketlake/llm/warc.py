"""Deduplicated WARC archives: a repeated payload is stored once and revisited.

Headers are shuffled by payload digest to find the first page of each
payload. That page becomes a response record with the payload; every other
one becomes a revisit record that names it. Reading joins the revisits back
to their responses.

Archives are ``.warc.gz`` files in which every record is a gzip member of its
own, so that a reader can start at any of them. Tasks write and read them
through Arrow's file systems, one record at a time.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections import Counter
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.common import text_bytes
from ticketlake.session import checkpointed, path_exists, scratch_path
from ticketlake.sources.tables import read_table

# Payloads of fewer bytes are stored again each time; a reference would be as long.
MIN_REVISIT_BYTES = 100
# Bytes of pages that go to one archive, before compression.
FILE_BYTES = 128 << 20
_BREAK = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = ("record_id string, record_type string, page_id string, url string, refers_to_record string, "
                  "payload_bytes long, payload_digest string, payload string")


def resolve_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES, partitions: int | None = None) -> DataFrame:
    """``page_id, url, html, digest, original_id, original_url`` for every page.

    Among equal payloads of at least ``min_bytes`` the page with the smallest
    id is the original. ``original_id`` is null for it, for shorter payloads
    and for pages without an id. A null html is an empty payload. Repeated
    rows of an original page are originals too. With ``partitions`` the result has
    that many or, if larger, the session's number, and equal rows are in the same one.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha2(F.encode(payload, "UTF-8"), 256).alias("digest"))
    # Only headers meet by digest: the payloads of a very common page stay apart.
    headers = checkpointed(pages.where((F.octet_length("html") >= min_bytes) & F.col("page_id").isNotNull()).select("page_id", "url", "digest"))
    first = headers.groupBy("digest").agg(F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("copies"))
    revisits = headers.join(first.where("copies > 1"), "digest").where("page_id != first.page_id").select(
        "page_id", "digest", F.col("first.page_id").alias("original_id"), F.col("first.url").alias("original_url")).distinct()
    if partitions:
        pages = pages.repartition(partitions, "page_id", "digest")  # which the join keeps, so that payloads are shuffled once
    return pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "original_id", "original_url")


def _record_uuid(page_id: Column, written: str) -> Column:
    """The UUID of a page's record with its payload, the same whenever a task that writes it is repeated."""
    return F.regexp_replace(F.md5(F.concat_ws(" ", page_id.cast("string"), F.lit(written), F.col("digest"))), r"^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def _urn(record_uuid: Column) -> Column:
    return F.concat(F.lit("<urn:uuid:"), record_uuid, F.lit(">"))


def _uri(url: Column, page_id: Column) -> Column:
    """The URL without white space and control characters, or a URN where there is none."""
    clean = F.regexp_replace(url, r"[\x00-\x20\x7F]", "")
    return F.when(F.length(clean) > 0, clean).otherwise(F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit(""))))


def _fields(**fields: Column) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(name.replace("_", "-") + ": "), value, F.lit(_BREAK)), F.lit(""))
                      for name, value in fields.items()))


def write_archives(pages: DataFrame, path: str, written: datetime | None = None, file_bytes: int = FILE_BYTES) -> int:
    """Write ``pages`` (page_id, url, html) as WARC 1.1 files to the new folder ``path``; returns the number of records.

    ``path`` must be one that Arrow can open, such as a shared folder, HDFS or
    an object store. Each task writes one archive, for up to about ``file_bytes`` of pages.
    Revisits are those of ``resolve_revisits``. Every record has an id of its
    own, those of repeated rows too.
    """
    if path_exists(pages.sparkSession, path):
        raise FileExistsError(path)
    filesystem, folder = FileSystem.from_uri(path)
    filesystem.create_dir(folder)
    date = (written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("original_id").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(_BREAK * 2))
    records = resolve_revisits(pages, partitions=text_bytes(pages, "html") // file_bytes + 1).withColumn("block", F.concat(http, F.when(revisit, "").otherwise(F.col("html"))))
    head = _fields(
        WARC_Type=F.when(revisit, "revisit").otherwise("response"),
        WARC_Date=F.lit(date),
        WARC_Target_URI=_uri(F.col("url"), F.col("page_id")),
        WARC_Payload_Digest=F.concat(F.lit("sha256:"), F.col("digest")),
        WARC_Profile=F.when(revisit, _REVISIT_PROFILE),
        WARC_Refers_To=F.when(revisit, _urn(_record_uuid(F.col("original_id"), date))),
        WARC_Refers_To_Target_URI=F.when(revisit, _uri(F.col("original_url"), F.col("original_id"))),
        Page_ID=F.col("page_id").cast("string"),
        Content_Type=F.lit("application/http; msgtype=response"),
        Content_Length=F.octet_length("block").cast("string"),
    )
    records = records.select(_record_uuid(F.col("page_id"), date).alias("uuid"), F.concat(head, F.lit(_BREAK), "block", F.lit(_BREAK * 2)).alias("rest"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, folder = FileSystem.from_uri(path)
        name = f"part-{TaskContext.get().partitionId():06}.warc.gz"
        # Readers skip names that begin like this, so a lost task leaves nothing that counts.
        unfinished, seen = f"{folder}/_{uuid.uuid4().hex}-{name}", Counter()
        with filesystem.open_output_stream(unfinished, compression=None) as out:
            for batch in batches:
                for first_id, rest in zip(batch["uuid"], batch["rest"]):
                    record_id = uuid.uuid5(uuid.UUID(first_id), str(seen[first_id])) if seen[first_id] else first_id
                    seen[first_id] += 1
                    out.write(gzip.compress(f"WARC/1.1{_BREAK}WARC-Record-ID: <urn:uuid:{record_id}>{_BREAK}{rest}".encode(), 6, mtime=0))
        # A task that is repeated gets the same records, so a file of that name is as good.
        if filesystem.get_file_info(f"{folder}/{name}").type == FileType.NotFound:
            filesystem.move(unfinished, f"{folder}/{name}")
        else:
            filesystem.delete_file(unfinished)
        yield pd.DataFrame({"records": [seen.total()]})

    return records.mapInPandas(write, "records long").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


def _parse(stream, payloads: bool) -> Iterator[tuple]:
    """Rows of ``_RECORD_SCHEMA`` for the response and revisit records of one archive."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            continue  # the line breaks between records
        head = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        payload = block.partition(b"\r\n\r\n")[2]
        original = head["warc-type"] == "response"
        yield (head["warc-record-id"], head["warc-type"], head.get("page-id"), head["warc-target-uri"],
               head.get("warc-refers-to"), len(payload) if original else None,
               hashlib.sha256(payload).hexdigest() if original else None, payload.decode() if original and payloads else None)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``.

    ``refers_to`` is the page a revisit refers to. Size, digest and (with
    ``payloads``) the payload itself are computed from the stored bytes; a
    revisit has those of its response.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch["path"]:
                rows = []
                filesystem, name = FileSystem.from_uri(file)
                with filesystem.open_input_stream(name, compression=None) as packed, gzip.open(packed) as stream:
                    for row in _parse(stream, payloads):
                        rows.append(row)
                        if len(rows) == 1000:
                            yield pd.DataFrame(rows, columns=columns)
                            rows = []
                yield pd.DataFrame(rows, columns=columns)

    columns = [field.split()[0] for field in _RECORD_SCHEMA.split(", ")]
    files = spark.read.format("binaryFile").load(path).select("path")
    records = files.mapInPandas(parse, _RECORD_SCHEMA)
    if not payloads:
        records = checkpointed(records)
    stored = records.where("record_type = 'response'")
    found = stored.select(F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"),
                          "payload_bytes", "payload_digest", "payload")
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest", "payload").join(
        found, "refers_to_record", "left")
    return stored.withColumn("refers_to", F.lit(None).cast("string")).unionByName(revisits).drop("refers_to_record")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole pages table and describe each page as read back."""
    path = scratch_path(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path, payloads=False).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))
