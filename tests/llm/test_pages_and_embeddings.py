"""Archives, URL verdicts and embedding links, on small rows with odd cases among them."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlake.llm import embedding_duplicates, url_filter, warc

# Made-up pages; the long one occurs three times.
LONG = "<p>" + "é\r\n\r\nWARC/1.1\r\n" * 20
PAGES = [(5, "http://a.example.org/x", LONG), (3, "http://b.example.org/\r\nX: y", LONG), (9, None, LONG), (1, "", "short"),
         (2, "u", "short"), (4, "u", None), (7, "u", "x" * 100), (8, "u", "x" * 99)]


def test_archives_give_every_page_back(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc")
    got = {int(r.page_id): r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert len(got) == len(PAGES)
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        copy = page_id in (5, 9)
        r = got[page_id]
        assert (r.payload, r.payload_bytes, r.payload_digest) == (html or "", len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "3") if copy else ("response", None))
    [file] = [row.path for row in spark.read.format("binaryFile").load(f"{scratch}/warc").select("path").collect()]
    assert file.endswith(".warc.gz")
    data, members = open(file.removeprefix("file:"), "rb").read(), []
    while data:
        member = zlib.decompressobj(wbits=31)
        members.append(member.decompress(data))
        data = member.unused_data
    assert len(members) == len(PAGES) and all(m.startswith(b"WARC/1.1\r\n") for m in members)
    assert sum(b"\r\nWARC-Type: response\r\n" in m for m in members) == len(PAGES) - 2
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, f"{scratch}/warc")


def test_archives_of_no_pages(spark, scratch):
    """Also with columns that share names with the archive's own."""
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumns({"digest": F.lit(1), "original_id": F.lit(2)})
    assert warc.write_archives(pages.limit(0), f"{scratch}/none") == 0
    assert warc.read_archives(spark, f"{scratch}/none").isEmpty()
    assert warc.write_archives(pages, f"{scratch}/some") == len(PAGES)


def test_archives_keep_payloads_of_one_page_id_apart(spark, scratch):
    texts = ["a" * 200, "b" * 300]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[0]), (3, texts[1]), (3, texts[1]), (None, texts[0]), (None, "other " * 50)]
    pages = spark.createDataFrame([(i, "u", text) for i, text in rows], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc", file_bytes=700)
    got = warc.read_archives(spark, f"{scratch}/warc").collect()
    assert len({r.record_id for r in got}) == len(rows)
    assert sorted(str((r.page_id and int(r.page_id), r.payload)) for r in got) == sorted(map(str, rows))
    assert sum(r.record_type == "revisit" and r.refers_to == "1" for r in got) == 3


def test_url_parts_and_rules(spark):
    cases = {
        "http://X.Example.NET/en/a?b#c": ("x.example.net", "/en/a", "example.net/en/", "allow"),
        "https://shop.net/en/": ("shop.net", "/en/", "net/", "block"),
        "http://example.com/de/x": ("example.com", "/de/x", "example.com/de/", "block"),
        "http://anexample.com/de/x": ("anexample.com", "/de/x", None, None),
        "http://a.org/fr/?q=://z/": ("a.org", "/fr/", "org/fr/", "allow"),
        "http://shop.net": ("shop.net", "", None, None),
        "ftp://h#/x": ("h", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0)).isEmpty()
    assert {r.verdict for r in url_filter.judge_urls(pages.where("url is null")).collect()} == {"allow"}


def test_grams_of_urls(spark):
    """Also of a path far longer than any that a quadratic method could take."""
    rows = [("é🙂b", "/a"), ("", "/" + "ab" * 300_000)]
    got = spark.createDataFrame(rows, "host string, path string").select(
        url_filter._grams("host", 3).alias("host"), F.size(url_filter._grams("path", 4)).alias("n")).collect()
    assert [(r.host, r.n) for r in got] == [(["host:é🙂b"], 0), ([], 600_001 - 3)]


def test_embedding_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 16)  # so that strips have several blocks
    rnd = np.random.default_rng(7)
    centres = rnd.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] + rnd.normal(size=24) * rnd.choice([0.05, 0.2, 1])).tolist(), int(i % 12 % 2)) for i in range(200)]
    rows += [(200, rows[7][1], 1), (201, [x * 3 for x in rows[7][1]], 1), (202, rows[7][1], 0), (203, rows[7][1], None),
             (204, None, 1), (205, [0.0] * 24, 1), (206, [float("nan")] * 24, 1), (207, [None, *rows[7][1][1:]], 1), (208, [], 1), (209, [1.0], 1)]
    rows += [(210, [x * 1e200 for x in rows[7][1]], 1), (211, [x * 1e-200 for x in rows[7][1]], 1)]
    vectors = {i: np.array(v, float) / max(map(abs, v)) for i, v, label in rows if v and None not in v and label is not None and np.isfinite(v).all() and any(v)}
    labels = {i: label for i, _, label in rows}

    def near(i, j):
        a, b = vectors[i], vectors[j]
        return i != j and labels[i] == labels[j] and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98

    linked = {i: {j for j in vectors if near(i, j)} if i in vectors else set() for i in labels}
    assert sum(map(len, linked.values())) > 100
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_duplicates.near_duplicates(frame).collect()}
    for i in labels:
        group, new = {i}, {i}
        while new:
            new = set().union(*(linked[j] for j in new)) - group
            group |= new
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (len(linked[i]), min(group), i == min(group)), i
    assert embedding_duplicates.near_duplicates(frame.limit(0)).isEmpty()
