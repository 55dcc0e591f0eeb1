"""Corpus operators against brute force, on small rows with odd cases among them."""

from __future__ import annotations

import hashlib
import os
import random
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticketlake.llm import fingerprints, language_id, near_duplicates, repeated_passages, sentencepiece_codec, source_mix, token_counts
from ticketlake.llm.common import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, bucket string"


def invented_texts() -> list[str | None]:
    """Made-up texts: shared passages, copies, near copies, ties, accents, and none at all."""
    rnd = random.Random(3)
    words = ["thé", "of", "naïve", "river", "stone", "möge", "night", "🙂", "and", "under", "glass", "seven"]
    passage = " ".join(rnd.choice(words) for _ in range(40))
    texts: list[str | None] = [" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 90))) + "." for _ in range(40)]
    texts += [f"{t} {passage}\n\n{t[::-1]}" for t in texts[:12]]
    texts += [texts[20], texts[20], texts[21].replace("river", "rivers", 1), None, None, "", " \n", "a", "a" * 400, "a" * 300, "12 34"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(invented_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "fr", None)[i % 3], (None, "b", "a", "ä")[i % 4], None, "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("length", [50, 200])
def test_repeats_match_brute_force(docs, texts, length):
    first: dict[bytes, int] = {}
    for i, t in texts.items():
        data = (t or "").encode()
        for at in range(len(data) - length + 1):
            first.setdefault(data[at : at + length], i)
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs, length).collect()}
    assert len(got) == len(texts)
    for i, t in texts.items():
        data = (t or "").encode()
        removed = [False] * len(data)
        for at in range(len(data) - length + 1):
            if first[data[at : at + length]] < i:
                removed[at : at + length] = [True] * length
        kept = bytes(b for b, gone in zip(data, removed) if not gone)
        spans = sum(gone and not before for before, gone in zip([False, *removed], removed))
        assert (bytes(got[i].kept), got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (kept, len(data), sum(removed), spans)


def test_repeats_can_keep_whole_characters(docs):
    kept = repeated_passages.remove_repeats(docs, 50, whole_characters=True).collect()
    assert all(bytes(r.kept).decode() is not None for r in kept)


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {}
    for i, t in texts.items():
        words = (t or "").split()
        sets[i] = {tuple(words[a : a + 5]) for a in range(max(len(words) - 4, 1))} if words else set()
    linked = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8} for i in sets}
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    for i in texts:
        group, new = {i}, {i}
        while new:
            new = set().union(*(linked[j] for j in new)) - group
            group |= new
        assert (got[i].class_id, got[i].n_links) == (min(group), len(linked[i])), i


def test_long_chain_of_similar_texts(spark, monkeypatch):
    """Each text shares most words with its neighbours only, and all hang together."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    n, used = 1000, []
    grouped = near_duplicates.compared_groups

    def counted(members, clusters):
        groups = grouped(members, clusters)
        used.append(groups.select(F.inline("groups")).agg(F.sum("blocks"), F.min("band")).first())
        return groups

    monkeypatch.setattr(near_duplicates, "compared_groups", counted)
    chain = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(2 * i, 2 * i + 100))) for i in range(n)], "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(chain, recall=0.99999).collect()}
    # Of 96 n-grams, two are new with each step: five steps away, 86 of 106 are shared.
    assert got == {i: (0, min(i, 5) + min(n - 1 - i, 5)) for i in range(n)}
    sets, first_band = used[0]
    assert first_band >= 0 and sets < n * 40 < n * n / 16


def test_bands_reach_the_recall():
    for threshold in (0.5, 0.8, 0.95):
        bands, rows = near_duplicates.choose_bands(threshold, 0.99)
        assert 1 - (1 - threshold**rows) ** bands >= 0.99


def test_mix_meets_targets_and_reruns_agree(spark):
    rnd = random.Random(1)
    rows = [(i, " ".join(["w"] * rnd.choice([0, 1, 5, 30, 200])), "en", rnd.choice(["hot", "hot", "b", None, "é"]), None, "", "")
            for i in range(800)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = source_mix.mix_sources(docs)
    result = sorted((r.doc_id, r.copies) for r in mix.collect())
    assert result == sorted((r.doc_id, r.copies) for r in source_mix.mix_sources(docs.repartition(7)).collect())
    assert len(result) == 800 and {c for _, c in result} <= {0, 1, 2}
    totals = mix.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target"),
                                       F.max("source_size").alias("size")).collect()
    assert len(totals) == 4
    for t in totals:
        # Half the largest document, where a source lacks sizes that make up the difference.
        assert abs(t.taken - t.target) <= 100 and t.target <= 2 * t.size
    assert abs(sum(t.target for t in totals) - 1.5 * sum(t.size for t in totals)) < 1e-3
    taken = Counter(r.doc_id for r in source_mix.take_copies(docs, mix).collect())
    assert taken == Counter({i: c for i, c in result if c})


def test_excess_over_a_source_limit_is_shared_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    assert got["a"] == 20 and got[None] == 0
    assert got["b"] == pytest.approx((315 - 20) / 3) and got["c"] == pytest.approx((315 - 20) * 2 / 3)


def test_codec_agrees_with_the_library_at_any_chunk_size(docs, texts):
    model_file = tokenizer_path("piece_bpe_32k.model")
    model = sentencepiece_codec._vocabulary(model_file).model
    for size, fan_in in ((40, 3), (10_000, 32)):
        got = {r.doc.doc_id: r.ids for r in sentencepiece_codec.encode(docs, model_file, size, size, fan_in).collect()}
        assert got == {i: None if t is None else model.encode(t) for i, t in texts.items()}
    assert sentencepiece_codec.encode_documents(docs, model_file).where("not lossless").isEmpty()


def test_languages_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    judged = language_id.document_languages(spark, mid_dir).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, n = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_languages_match_brute_force(spark):
    # Made-up languages: words over overlapping alphabets, with marks, digits and signs between them.
    rnd, size = random.Random(3), 40
    letters = {"a": "abcdeé", "b": "cdefgh", "c": "ghijkа\u0301"}
    word = lambda lang: "".join(rnd.choices(letters[lang], k=rnd.randint(1, 6)))
    rows = [(i, rnd.choice([" ", " 7, ", "--"]).join(word(lang) for _ in range(rnd.choice([1, 5, 40]))).title(), lang)
            for i, lang in enumerate(rnd.choices("abc", k=90))]
    rows += [(90, "12 -- 7", "a"), (91, "", "b"), (92, None, "c"), (93, "ghgh " * 5000, None)]

    def ranked(texts):
        counts = Counter()
        for text in texts:
            kinds = [unicodedata.category(c)[0] for c in text.lower()]
            if "L" in kinds:
                padded = " " + " ".join("".join(c if k in "LM" else " " for c, k in zip(text.lower(), kinds)).split()) + " "
                counts.update(padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1) if padded[i : i + n] != " ")
        return sorted(counts, key=lambda gram: (-counts[gram], len(gram), gram))[:size]

    places = {lang: {g: i for i, g in enumerate(ranked({t for _, t, of in rows if of == lang and t}))} for lang in "abc"}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify_language(docs, language_id.learn_profiles(docs, size), size).collect()}
    for i, text, _ in rows:
        grams = ranked([text or ""])
        if grams:
            far, lang = min((sum(min(abs(places[of].get(g, 2 * size) - at), size) for at, g in enumerate(grams)), of) for of in "abc")
            assert (got[i].lang_pred, got[i].score) == (lang, pytest.approx(1 - far / (size * len(grams))))
        else:
            assert (got[i].lang_pred, got[i].score) == ("und", 0)


def test_rare_languages_are_learned_from_all_their_texts(spark):
    # Made-up texts: many in one language, a few in another script, and one delivered as often as all others together.
    rnd = random.Random(5)
    common = [(" ".join(rnd.choice(["river", "stone", "night", "glass"]) + str(i) for _ in range(9)), "en") for i in range(3000)]
    rare = [("река камень", "ru"), ("ночь стекло", "ru"), ("семь рек", "ru")]
    docs = spark.createDataFrame([*common, *rare, *[("zebra", "en")] * 3000], "text string, lang string")
    profiles = {p.lang: p for p in language_id.learn_profiles(docs, documents=100)}
    alone = language_id.learn_profiles(spark.createDataFrame(rare, "text string, lang string"))[0]
    assert set(profiles) == {"en", "ru"}
    assert profiles["ru"].grams.tolist() == alone.grams.tolist() and profiles["ru"].ranks.tolist() == alone.ranks.tolist()
    judged = language_id.identify_language(docs.where("lang = 'ru'"), list(profiles.values()))
    assert judged.where("lang_pred != 'ru' or score < 0.2").isEmpty()
    with_copies, without = (language_id.learn_profiles(d, documents=100)[0] for d in (docs, docs.distinct()))
    assert with_copies.grams.tolist() == without.grams.tolist() and with_copies.ranks.tolist() == without.ranks.tolist()


def test_texts_without_letters_are_undetermined(docs, texts):
    profiles = language_id.learn_profiles(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_language(docs, profiles).collect()}
    for i, t in texts.items():
        assert (got[i] == ("und", 0.0)) == (not any(c.isalpha() for c in t or ""))
    assert {r.lang_pred for r in language_id.identify_language(docs, []).collect()} == {"und"}


def test_fingerprints_of_edited_texts(spark, texts, tmp_path):
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark, str(tmp_path)).collect()}
    ids = sorted(texts, reverse=True)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, following = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (got[i].fingerprint == got[i].edited_fingerprint) == (text == edited)
        assert (got[i].fingerprint == got[after].fingerprint) == (text == following)
        assert 0 <= got[i].near_edited <= 1 and (text != following or got[i].near_next == 1)
    long = max(range(40), key=lambda i: len(texts[i]))
    assert got[long].near_edited > 0.3 > got[long].near_next


@pytest.mark.parametrize("partitions", [1, 2, 7, 40])
def test_next_rows_at_any_number_of_ranges(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        keys = sorted({k * k % 1009 for k in range(300)}, reverse=True)
        rows = fingerprints.with_next(spark.createDataFrame([(k, str(k)) for k in keys], "doc_id long, text string"), "doc_id", ["text"])
        sizes = rows.groupBy(F.spark_partition_id()).count().collect()
        assert {r.doc_id: r.next_text for r in rows.collect()} == {a: str(b) for a, b in zip(keys, keys[1:] + keys[:1])}
        assert len(sizes) >= min(partitions, 40) * 0.9 and max(r["count"] for r in sizes) <= 2 * len(keys) / partitions + 2
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_changed_paragraphs_are_located(spark):
    pair = spark.createDataFrame([("one\ntwo\n\nthree\nfour", "one\n2\n\nthree\nfour")], "a string, b string")
    a, b = (fingerprints.fingerprint(F.col(c)) for c in "ab")
    places, none = pair.select(a.alias("a"), b.alias("b")).select(
        fingerprints.changed_paragraphs(F.col("a"), F.col("b")), fingerprints.changed_paragraphs(F.col("a"), F.col("a"))).first()
    assert places == [2] and none == []


def test_token_ledger_counts_each_batch_once(spark, docs, texts, scratch):
    ledger, ranks = f"{scratch}/ledger", tokenizer_path("byte_bpe_50k.tiktoken")
    counts = token_counts.count_tokens(docs, ranks, "v1")
    assert token_counts.commit_batch(token_counts.signed_changes(counts), ledger, "load")
    assert not token_counts.commit_batch(token_counts.signed_changes(counts), ledger, "load")
    old = counts.where("doc_id < 20")
    new = token_counts.count_tokens(docs.where("doc_id < 10").withColumn("text", F.upper("text")), ranks, "v1")
    assert token_counts.commit_batch(token_counts.signed_changes(new, old), ledger, "revision")
    # An attempt that lost a task: it says that it has two rows.
    spark.createDataFrame([("broken", "x", 2, "a", "en", "v1", 5, 5)], token_counts.LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    left = counts.where("doc_id >= 20").unionByName(new)
    want = {(r.source, r.lang): (r.documents, r.tokens) for r in token_counts.signed_changes(left).collect()}
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in token_counts.token_totals(spark, ledger).collect()} == want


def test_totals_after_all_changes_equal_a_recount(spark, docs, scratch, monkeypatch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    commits, commit = [], token_counts.commit_batch

    def noted(changes, path, batch_id):
        signs = changes.agg(F.min("tokens"), F.max("tokens")).first()
        commits.append((batch_id, commit(changes, path, batch_id), signs[0] < 0, signs[1] > 0))
        return commits[-1][1]

    monkeypatch.setattr(token_counts, "commit_batch", noted)
    totals = token_counts.corpus_token_totals(spark, scratch).collect()
    recount = token_counts.signed_changes(token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.tiktoken"))).collect()
    assert {tuple(r) for r in totals} == {tuple(r) for r in recount} and len(totals) == len(recount)
    ids = [batch_id for batch_id, *_ in commits]
    assert len(set(ids)) > 4 and [done for _, done, *_ in commits] == [i not in ids[:n] for n, i in enumerate(ids)]
    assert len(set(ids)) < len(ids) and any(down and not up for _, _, down, up in commits)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert repeated_passages.remove_repeats(none).isEmpty() and near_duplicates.near_duplicates(none).isEmpty()
    assert source_mix.mix_sources(none).isEmpty() and fingerprints.with_next(none, "doc_id", ["text"]).isEmpty()
    assert language_id.identify_language(none, language_id.learn_profiles(none)).isEmpty()
    assert sentencepiece_codec.encode(none, tokenizer_path("piece_bpe_32k.model")).isEmpty()


def test_long_white_space_is_counted_like_short(spark):
    path, letters = tokenizer_path("byte_bpe_50k.tiktoken"), "some words"
    encoding = token_counts._encoding(path)
    for text in (f"{letters}{' ' * 3000}{letters}", f"{letters}{'\n' * 2001}", f"{' ' * 1500}\n{letters}\t {letters}{' \n' * 900}x"):
        assert token_counts._token_count(encoding, text) == len(encoding.encode_ordinary(text))
    rows = [(1, letters + " " * 2_000_000 + letters), (2, "\n" * 2_000_000), (3, None)]
    docs = spark.createDataFrame([(*r, "s", "en") for r in rows], "doc_id long, text string, source string, lang string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert got[1] > 4 and got[2] > 0 and got[3] == 0


def test_rows_without_an_id_are_mixed_one_by_one(spark):
    # Made-up sources: rows without an id, some with equal texts, beside documents that have one.
    docs = spark.range(600).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).alias("doc_id"), F.concat(F.lit("word "), F.col("id") % 250).alias("text"),
        F.when(F.col("id") < 400, "b").otherwise("a").alias("source"))
    mix = source_mix.mix_sources(docs)
    rows = mix.collect()
    assert len(rows) == 600 and sum(r.doc_id is None for r in rows) == 400 and {r["size"] for r in rows} == {2}
    taken = Counter()
    for r in rows:
        taken[r.source, r.target] += r.copies * r["size"]
    assert all(abs(total - target) <= 2 for (_, target), total in taken.items())
