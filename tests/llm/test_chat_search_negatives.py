"""Chat transcripts, lexical search and hard negatives against plain Python, on small odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from ticketlake.llm import chat_format, hard_negatives, lexical_search

# Made-up chat texts, some of which look like marks of a template.
TEXTS = ["hi", "", None, "a\nb\n", "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nx", "<\\\\|im_end|>", "<\\s>[\\\\INST]", "é🙂" * 500, "[[INST]<<s>"]


def replay(log):
    """Messages of one conversation, from its events in order."""
    messages = {}
    for _, message, kind, role, text in log:
        if kind == "regenerate":
            messages = {m: v for m, v in messages.items() if m < message}
        role = role if role is not None else messages.get(message, (None, ""))[0] if kind == "delta" else None
        before = messages.get(message, (None, ""))[1] if kind == "delta" else ""
        messages[message] = role, before + (text or "")
    return [messages[m] for m in sorted(messages)]


def test_logs_become_transcripts_that_read_back(spark):
    rnd, logs = random.Random(5), defaultdict(list)
    for conv in range(60):
        for seq in range(rnd.randint(1, 25)):
            kind = rnd.choice(["delta"] * 4 + ["edit", "regenerate"])
            logs[conv].append((seq, rnd.randint(0, 4), kind, rnd.choice(["user", "assistant", "tool use", "assistant"]), rnd.choice(TEXTS)))
    logs[60] = [(0, 0, "delta", None, None)]
    rows = [(conv, *event, "extra") for conv, log in logs.items() for event in log]
    rnd.shuffle(rows)
    events = spark.createDataFrame(rows + rows[:40], "conv_id long, seq long, message long, kind string, role string, text string, turns string")
    formatted = chat_format.format_log(events).cache()
    got = {r.conv_id: r for r in formatted.withColumn("read", chat_format.read_turns()).collect()}
    assert set(got) == set(logs)
    for conv, log in logs.items():
        turns = [(role or "", text) for role, text in replay(log)]
        assert [(t.role, t.text) for t in got[conv].read] == turns
        assert [t.learned for t in got[conv].read] == [text if role == "assistant" else "" for role, text in turns]
        assert got[conv].formatted.count(chat_format.START) == len(turns)
        bodies = re.sub(r"<\|im_start\|>[^\n]*\n|<\|im_end\|>\n", "", got[conv].formatted)
        assert not any(mark in bodies for mark in chat_format.CONTROL_STRINGS)
    digests = {r.conv_id: r for r in chat_format.transcript_digests(formatted).collect()}
    assert digests[60].n_turns == 1 and digests[60].loss_chars == 0
    assert chat_format.format_log(events.limit(0)).isEmpty()


def ranked(docs, items, top=10):
    """Every document scored for every item, from the definition."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = lambda text: Counter(re.sub("[A-Z]", lambda x: x.group().lower(), t) for t in term.findall(text or ""))
    counts = [(i, terms(t)) for i, t in docs if terms(t)]
    n, size = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    result = []
    for item, text in items:
        scored = []
        for i, c in counts:
            length = 100 - 75 + 75 * c.total() * n // size
            part = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
            scored.append((-sum(k * part(t) for t, k in terms(text).items()), i))
        result += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scored if s[0] < 0)[:top], 1)]
    return sorted(result)


def test_search_matches_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_PIECE", 64)  # so that most texts are counted in pieces
    monkeypatch.setattr(lexical_search, "_CELLS", 600)
    rnd = random.Random(2)
    words = ["The", "river", "rIVER", "naïve", "Ünder", "x1", "glass-house", "seven", "it's", "🙂", "ÀB", "night", "42"]
    some = lambda most: " ".join(rnd.choice(words) for _ in range(rnd.randint(1, most)))
    docs = [(i, some(60)) for i in range(150)] + [(150, None), (151, ""), (152, "--- !"), (153, "the " * 30_000)]
    docs += [(200 + i, "seven river nights in a glass house") for i in range(30)] + [docs[7]]
    items = [(i, some(12)) for i in range(20)] + [(20, None), (21, "?"), (22, "unheard"), (23, "river river RIVER the")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    queries = spark.createDataFrame([(*i, 1) for i in items + items[:3]], "item_id long, text string, rank int")
    want = ranked(docs, items)
    assert sorted(map(tuple, lexical_search.search(frame, queries).collect())) == want
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 300)
    assert sorted(map(tuple, lexical_search.search(frame, queries).collect())) == want
    assert lexical_search.search(frame.limit(0), queries).isEmpty()
    assert lexical_search.search(frame, queries.limit(0)).isEmpty()


def test_shared_terms_are_added_once():
    queries = [[0, 1, 2, 3], [0, 1, 2, 4], [2, 1, 0, 0], [5]]
    nodes, sums = lexical_search.share_terms(queries, 6)
    parts = {i: Counter([i]) for i in range(6)}
    for i, (a, b) in enumerate(nodes, 6):
        parts[i] = parts[a] + parts[b]
    assert [sum((parts[n] for n in q), Counter()) for q in sums] == [Counter(q) for q in queries]
    assert len(nodes) + sum(len(q) - 1 for q in sums) < sum(len(q) - 1 for q in queries)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BUCKET", 16)
    monkeypatch.setattr(hard_negatives, "TILE_VALUES", 800)  # so that there are several tiles
    rnd = np.random.default_rng(4)
    centres = rnd.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] * rnd.choice([0.1, 1, 3]) + rnd.normal(size=12) * 0.3).tolist(), "ab"[i % 6 % 2]) for i in range(240)]
    rows += [(300 + i, rows[12][1], "ab"[i % 2]) for i in range(20)]
    rows += [(340, None, "a"), (350, [float("nan")] * 12, "a"), (360, [None, *rows[0][1][1:]], "a"), (370, rows[0][1], None), (None, rows[0][1], "a"),
             (380, [0.0] * 12, "b"), (390, [], "a"), (400, [1.0, 2.0], "a"), (401, [1.0, 1.0], "a"), (402, [1.0, 0.5], "b"),
             (410, [1e12, 3.0], "b"), (411, [1e12, 5.0], "b"), (412, [5e11, 7.0], "a")]
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if i is not None and v is not None and label and all(x is not None and math.isfinite(x) for x in v)]
    want = set()
    for anchor, q, label in usable:
        if anchor % 10:
            continue
        cut = lambda s: min(max(s, -(2**63)), 2**63 - 1)
        scored = sorted((-cut(sum(a * b for a, b in zip(q, v))), i, other) for i, v, other in usable if len(v) == len(q) and i != anchor)
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            want |= {(anchor, i, rank, s[1], -positive, -s[0]) for rank, s in enumerate(fits, 1)}
    frame = spark.createDataFrame([(*r, 0) for r in rows + rows[:30]], "vec_id long, embedding array<double>, label string, rank int")
    got = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(want) > 500 and set(map(tuple, got)) == want
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).isEmpty()
