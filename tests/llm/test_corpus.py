"""Corpus operators against brute force on small made-up tables, with the odd rows that corpora have."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeris.llm import fingerprints, line_dedup, mixing, near_duplicates, top_k, toxicity, warc

DOCS = "doc_id long, text string, source string, rank int"


def _shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, size, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    draw = random.Random(size)
    word = lambda: draw.choice("ab") + str(draw.randint(0, 400))
    base = [word() for _ in range(120)]
    edited = [[w if draw.random() > rate else word() for w in base] for rate in [0.02, 0.05, 0.08] * 25]
    texts = [" ".join(t) for t in [*edited, *([word() for _ in range(60)] for _ in range(20))]]
    texts += ["A b\tc", "a B c", "a", "a", "", None, " \n", "é x", texts[0], texts[0].upper()]
    found = {r.doc_id: r for r in near_duplicates.group_near_duplicates(spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], DOCS), size).collect()}
    sets, group = [_shingles(t, size) for t in texts], list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert [(found[i].n_shingles, found[i].component_id, found[i].kept) for i in range(len(texts))] == [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_near_duplicates_without_rows_and_keys(spark):
    assert near_duplicates.group_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = spark.createDataFrame([(None, "a b c", "s", 1), (1, "a b c", "s", 1)], DOCS)
    assert {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.group_near_duplicates(rows).collect()} == {(None, None, True), (1, 1, True)}


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATES", 100)
    vectors = np.random.default_rng(1).integers(-300, 300, (400, 8))
    vectors[50:80] = vectors[50]  # ties
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (902, []), (903, [1, 2])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = top_k.top_k(table.where("id % 50 = 0"), table, 5).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 400, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert [tuple(r) for r in found] == expected


def test_top_k_reads_until_few_candidates_are_left():
    vectors, ids = np.random.default_rng(2).integers(-300, 300, (1000, 64)).astype(float), np.arange(1000)
    left = top_k.remainder(ids, vectors, ids[:20], vectors[:20], 5)
    best = np.argsort(-(vectors[:20] @ vectors.T + np.where(ids[:20, None] == ids, -np.inf, 0)), axis=1)[:, :5]
    assert left.sum(axis=1).max() <= 20 and np.take_along_axis(left, best, axis=1).all()


def test_archives_survive_records_inside_payloads(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "PART_BYTES", 20_000)
    # Made-up payloads that hold whole records, openings and line breaks.
    inner = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    texts = ["a" * 2000, "a" * 2000, None, "", f"x{inner}y{inner}", inner * 3, "WARC/1.0\r\n", "a" * 999, "a" * 999, inner * 200]
    texts += [f"q{i}" * 700 + inner for i in range(30)]
    pages = spark.createDataFrame([(i, "u\r\n", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        warc.write_archives(pages.coalesce(2), f"{scratch}/warc", "2025-01-01T00:00:00Z")
        found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        payload = (text or "").encode()
        kind = ("revisit", 1) if i == 0 else ("response", None)
        assert (found[i].payload_bytes, found[i].payload_digest, found[i].record_type, found[i].refers_to) == (len(payload), hashlib.sha1(payload).hexdigest(), *kind)


def test_mixing_meets_targets(spark):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randint(0, 60), draw.choice(["a", "a", "a", "b", "é", None]), 1) for i in range(1500)] + [(9000, None, "z", 1), (9001, "one", "tiny", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.draw(docs).collect()
    assert len(found) == len(rows) and sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.draw(docs).collect()), key=str)
    by = defaultdict(list)
    for r in found:
        assert r.size == len((rows[r.doc_id][1] if r.doc_id < 9000 else [None, "one"][r.doc_id - 9000] or "").split()) and 0 <= r.copies <= 3
        by[r.source].append(r)
    assert sum(v[0].target for v in by.values()) == pytest.approx(sum(r.size for r in found))
    assert by["tiny"][0].target == 3 and by["z"][0].target == 0
    levels = {s: by[s][0].target / w for s, w in (("a", 1), ("b", 2), ("é", 2), (None, 3)) if by[s][0].target < 3 * by[s][0].source_size}
    assert max(levels.values()) == pytest.approx(min(levels.values()))
    for rows_ in (by["a"], by["b"], by[None]):
        assert sum(r.size * r.copies for r in rows_) == pytest.approx(rows_[0].target, rel=0.02)
    clashing = docs.withColumns({c: F.lit(c) for c in ("copies", "size", "target", "key", "before")})
    assert mixing.mix(clashing).columns == clashing.columns and mixing.mix(clashing).count() == mixing.mix(docs).count()
    assert mixing.mix(docs).count() == sum(r.copies for r in found) and mixing.mix(docs).columns == docs.columns


def test_boilerplate_goes_and_copies_stay(spark):
    menu = "Home | About"
    rows = [(i, f"own {i}\n{menu}\nmore {i}", f"site{i % 6}", 1) for i in range(12)]
    rows += [(100 + i, "copied one\ncopied two\ncopied three", f"site{i}", 1) for i in range(6)]
    rows += [(200, None, "site1", 1), (201, "", None, 1), (202, "\n \n", "site2", 1)]
    found = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[0] == rows[0][1]
    assert all(found[i] == f"own {i}\nmore {i}" for i in range(1, 12))
    assert all(found[i] == t for i, t, _, _ in rows[12:]) and len(found) == len(rows)


def _without_boilerplate(spark, rows):
    return {r.doc_id: r.text for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}


def test_boilerplate_of_several_lines_goes(spark):
    menu = "Home | About\nNews | Sport\nHelp | Contact\nSign in"
    rows = [(i, f"{menu}\nown {i}\nmore {i}\n{menu.lower()}", f"site{i % 6}", 1) for i in range(12)]
    found = _without_boilerplate(spark, rows)
    assert found == {0: rows[0][1]} | {i: f"own {i}\nmore {i}" for i in range(1, 12)}


def test_copies_do_not_outvote_boilerplate(spark):
    draw = random.Random(7)
    words = lambda n: [f"w{draw.randint(0, 5000)}" for _ in range(n)]
    rows = [(i, f"own {i}\nAll rights reserved", f"site{i % 6}", 1) for i in range(20)]
    rows += [(100 + i, "copied one\nAll rights reserved\ncopied two", f"site{i % 6}", 1) for i in range(300)]
    # Edited copies: each has other words in a few places of its last line.
    shared, last = [" ".join(words(40)) for _ in range(3)], words(60)
    rows += [(1000 + i, "\n".join([*shared, " ".join(w if draw.random() > 0.05 else f"new{i}" for w in last)]), f"site{i % 6}", 1) for i in range(100)]
    found = _without_boilerplate(spark, rows)
    assert all(found[i] == f"own {i}" for i in range(1, 20))
    assert all(found[100 + i] == "copied one\ncopied two" for i in range(300))
    assert all(found[i] == text for i, text, _, _ in rows[320:])


@pytest.mark.parametrize("looked_up", [0, line_dedup.MOST_LOOKED_UP])
@pytest.mark.parametrize("copies", [300, 1500])
def test_number_of_edited_copies_does_not_matter(spark, copies, looked_up, monkeypatch):
    monkeypatch.setattr(line_dedup, "MOST_LOOKED_UP", looked_up)
    draw = random.Random(copies)
    words = lambda n: [f"w{draw.randint(0, 5000)}" for _ in range(n)]
    page = lambda lines: [words(10) for _ in range(lines)]
    edited = lambda page, extra, i: "\n".join([*(" ".join(w if draw.random() > 0.04 else f"new{i}" for w in line) for line in page), extra])
    one, two, three = page(12), page(12), page(12)
    rows = [(i, f"{' '.join(words(30))}\nContact us", f"site{i % 6}", 1) for i in range(30)]
    rows += [(100 + i, edited(one, "Contact us", i), f"site{i % 6}", 1) for i in range(copies)]
    # A sentence that two articles share is no boilerplate, however often they were copied.
    rows += [(5000 + i, edited((two, three)[i % 2], "He said so himself", i), f"site{i % 7}", 1) for i in range(100)]
    found = _without_boilerplate(spark, rows)
    assert not any("Contact us" in found[i] for i, *_ in rows[1 : 30 + copies])
    assert all(found[i] == text for i, text, _, _ in [rows[0], *rows[30 + copies :]])


def test_boilerplate_between_blank_lines_goes(spark):
    rows = [(i, f"own {i}\n\nSubscribe to our letter\n\nmore {i}", f"site{i % 6}", 1) for i in range(12)]
    assert _without_boilerplate(spark, rows) == {0: rows[0][1]} | {i: f"own {i}\n\n\nmore {i}" for i in range(1, 12)}


def test_fingerprints_estimate_and_merge(spark):
    draw = random.Random(5)
    words = [str(draw.random()) for _ in range(3000)]
    one, other, part = " ".join(words[:2000]), " ".join(words[1000:]), " ".join(words[:500])
    table = spark.createDataFrame([(one, other, part, "", None)], "a string, b string, c string, d string, e string")
    sketch = {c: fingerprints.fingerprint(c) for c in "abcde"}
    row = table.select(
        fingerprints.resemblance(sketch["a"], sketch["b"]), fingerprints.containment(sketch["c"], sketch["a"]), fingerprints.distinct_shingles(sketch["a"]),
        fingerprints.resemblance(sketch["d"], sketch["e"]), fingerprints.resemblance(sketch["a"], sketch["d"]), fingerprints.merge(sketch["a"], sketch["c"]) == sketch["a"], F.size(sketch["d"]),
    ).first()
    assert row[0] == pytest.approx(1 / 3, abs=0.13) and row[1] == pytest.approx(1, abs=0.3) and row[2] == pytest.approx(1996, rel=0.3)
    assert tuple(row[3:]) == (1.0, 0.0, True, 0)


def test_compared_editions_equal_shared_shingles(spark):
    draw = random.Random(7)
    texts = [" ".join(str(draw.randint(0, 10**6)) for _ in range(n)) for n in (60, 90, 100, 4, 0, 120)]
    edited = [t[: len(t) // 2] + " and something else" for t in texts]
    # Texts of at most 120 words have fewer shingles than a fingerprint holds, but both together may have more.
    rows = [(i, t, e, texts[i - 1], "extra") for i, (t, e) in enumerate(zip(texts, edited))]
    table = spark.createDataFrame(rows, "doc_id long, text string, edited string, next string, own string").drop("own")
    found = fingerprints.compare_editions(table.select("doc_id", "text", "edited", fingerprints.fingerprint("next").alias("next_fingerprint")))
    for row, (i, text, changed, _, _) in zip(found.orderBy("doc_id").collect(), rows):
        one, other = _shingles(text, 5), _shingles(changed, 5)
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert len(row.fingerprint) == 16 * len(one) and row.near_next == 0
        assert row.near_edited == pytest.approx(len(one & other) / len(one | other), abs=0 if len(one | other) <= fingerprints.SIZE else 0.13)


def test_toxicity_on_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.train(docs, labels.where(~toxicity.held_out("doc_id")))
    scored = toxicity.score_documents(docs, model).join(labels, "doc_id").where(toxicity.held_out("doc_id")).collect()
    clean, toxic = ([r.score for r in scored if r.toxic == t] for t in (0, 1))
    assert np.mean([s >= 0.5 for s in clean]) < 0.05 and np.mean(toxic) > np.mean(clean) + 0.3
    # Made-up sentences around an insult that the labelled documents hold, plain and disguised.
    made = spark.createDataFrame([(0, "what an idiot this is"), (1, "what an i-d-i-o-t"), (2, "an i d i o t here"), (3, "nice words only"), (4, None), (5, "")], "doc_id long, text string")
    assert [r.predicted for r in toxicity.score_documents(made, model).orderBy("doc_id").collect()] == [1, 1, 1, 0, 0, 0]
    untaught = toxicity.train(docs.limit(0), labels)
    assert toxicity.score_documents(made, untaught).where("predicted = 1").count() == 0
