"""The manifest against a plain recursive tree."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from aeris.llm import manifest

DOCS = "doc_id long, text string, source string, path string, digest int"


def _digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _prove(nodes):
    """The top of a run of digests, and the siblings of each on its way there."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(place):
            run = range(p - p % 3, min(p - p % 3 + 3, len(nodes)))
            paths[i] += [nodes[j] for j in run if j != p]
        nodes, place = [_digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [p // 3 for p in place]
    return nodes[0], paths


def test_manifest_equals_a_recursive_tree(spark):
    draw = random.Random(1)
    # Made-up rows: one large group, groups of one, a NULL group, an empty name, repeated rows and keys.
    sizes = {"a": 250, None: 28, "": 9, "é": 10, "z": 1, "Z": 3, "b": 2}
    rows = [(draw.randint(0, 150) if draw.random() > 0.02 else None, draw.choice(["x\ny", None, "", "é" * draw.randint(1, 5)]), s, "p", 1) for s, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    found = manifest.build(docs.select("doc_id", "source", manifest.row_digest("doc_id", "source", "text").alias("leaf"), F.lit("?").alias("top")))
    found = found.select("doc_id", "source", "leaf", "subroot", "root", manifest.proof_digest().alias("proof"), manifest.fold("leaf").alias("folded"), manifest.fold("top").alias("other"))
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {s: sorted(((-1 if k is None else k), _digest(value(k), value(s), value(t))) for k, t, g, *_ in rows if g == s) for s in sizes}
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: _prove([leaf for _, leaf in groups[s]]) for s in names}
    root, above = _prove([tops[s][0] for s in names])
    expected = sorted(
        (k, str(s), leaf, tops[s][0], root, _digest(*path, *above[i]), root)
        for i, s in enumerate(names)
        for (k, leaf), path in zip(groups[s], tops[s][1], strict=True)
    )
    rows = found.collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, str(r.source), *tuple(r)[2:7]) for r in rows) == expected
    assert all(r.other != root for r in rows)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "a", "f")], "doc_id long, source string, leaf string")
    assert [tuple(r) for r in manifest.build(one).collect()] == [(1, "a", "f", "f", "f", [])]
    assert manifest.build(one.limit(0)).count() == 0
