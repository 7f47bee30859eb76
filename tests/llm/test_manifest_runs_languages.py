"""Manifests, runs of repeated words and languages on small tables, made up for the tests, against plain Python versions."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from affinity.llm import languages, manifest, periodic_runs

SCHEMA = "doc_id long, lang string, text string, tree string, f0 int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def proofs(nodes):
    """Root over the digests ``nodes``, and each one's siblings, run by run of eight."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for first in runs:
            run = nodes[first : first + 8]
            for i in range(len(run)):
                for leaf in under[first + i]:
                    paths[leaf].append((run[:i], run[i + 1 :]))
        nodes, under = [sha(*nodes[i : i + 8]) for i in runs], [sum(under[i : i + 8], []) for i in runs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"b": 1}, {None: 9, "b": 8, "é": 1}, {None: 1, "a": 513, "b": 64}, {"a": 4100, "z": 512}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(i * 7 + g, lang, None if i % 5 == 0 else f"Text {i % 3}", "x", i) for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    changed = F.when(F.col("f0") % 4 == 1, manifest.leaf("doc_id", F.lower("text")))
    got = {r.leaf: r for r in manifest.prove(docs, "lang", "doc_id", manifest.leaf("doc_id", "text"), changed).collect()}
    assert len(got) == len(rows)

    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [proofs([sha(written(r[0]), written(r[2])) for r in groups[name]]) for name in names]
    root, tops = proofs([tree[0] for tree in trees])
    for name, (subroot, paths), top in zip(names, trees, tops):
        for row, path in zip(groups[name], paths):
            path = path + top
            now = sha(written(row[0]), written(row[2].lower() if row[4] % 4 == 1 and row[2] else row[2]))
            for before, after in path:
                now = sha(*before, now, *after)
            found = got[sha(written(row[0]), written(row[2]))]
            siblings = sha(*[digest for before, after in path for digest in before + after])
            assert (found.key, found.subroot, found.root, found.proof_sha256, found.folded_root) == (row[0], subroot, root, siblings, now)


def test_a_version_copies_only_the_ancestors_of_its_leaf():
    tree = manifest.grow([sha(str(i)) for i in range(70)], 3)
    version = manifest.changed_version(tree, manifest.turns(20, 3), sha("new"))
    assert version.digest == manifest.grow([sha("new" if i == 20 else str(i)) for i in range(70)], 3).digest
    nodes = lambda node: {id(node)}.union(*map(nodes, node.children))
    assert len(nodes(version) - nodes(tree)) == 4


def test_manifest_of_odd_rows(spark):
    assert manifest.prove(spark.createDataFrame([], SCHEMA), "lang", "doc_id", manifest.leaf("text"), F.lit(None).cast("string")).collect() == []
    rows = [(None, None, None, None, None), (None, None, "é" * 200_000, None, 1), (3, "en", "", None, 1), (3, "en", "", None, 1), (3, "en", "a", None, 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = manifest.prove(docs, "lang", "doc_id", manifest.leaf("doc_id", "text"), F.lit(None).cast("string")).collect()
    assert len(got) == 5 and {r.root for r in got} == {r.folded_root for r in got} and len({r.root for r in got}) == 1


def runs_of(words):
    """All runs by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_equal_a_comparison_at_every_distance(spark):
    draw = random.Random(3)
    rows = []
    for i in range(1500):
        words = [draw.choice("aAébc"[: draw.choice([1, 2, 3, 5])]) for _ in range(draw.choice([0, 1, 5, 6, 7, 30, 90]))]
        for _ in range(draw.choice([0, 1, 2])):
            period, start = draw.randint(1, 7), draw.randint(0, len(words))
            for j in range(start, min(len(words), start + period * draw.randint(4, 7))):
                words[j] = words[start + (j - start) % period]
        rows.append((i, "x", draw.choice(["", " ", "\n"]) + draw.choice([" ", "\t\n"]).join(words) + draw.choice(["", " "]), "t", i))
    rows += [(None, None, None, None, None), (1, None, "é " * 30_000, None, None), (1, None, "a b c " * 9_000 + "d", None, None)]
    got = periodic_runs.collapse(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(got) == len(rows) and got[0].doc.asDict().keys() == {"doc_id", "lang", "tree", "f0"}
    texts = {(r[0], r[4]): r[2] for r in rows[:-2]}
    for row in got:
        key = (row.doc.doc_id, row.doc.f0)
        if key == (1, None):
            continue
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[key] or "")
        runs = runs_of(words)
        assert [(r["start"], r["period"], r["length"]) for r in row.runs] == runs
        repeated = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in repeated)
    long = sorted((r.text, tuple(r.runs[0])) for r in got if r.doc.doc_id == 1 and r.doc.f0 is None)
    assert long == [("a b c d", (0, 27_000, 3)), ("é", (0, 30_000, 1))]
    assert periodic_runs.collapse(spark.createDataFrame([], SCHEMA)).collect() == []


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " * 6 + "y " * 6), (2, "a b " * 4 + "c"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_runs.report(docs).collect()}
    assert tuple(got[1])[1:6] == (2, 0, 6, 1, 6000) and got[1].runs_sha256 == sha("0,6,1\n6,6,1\n") and got[1].collapsed_sha256 == sha("x y")
    assert tuple(got[2])[1:6] == (1, 0, 8, 2, 4000) and got[2].collapsed_sha256 == sha("a b c")
    assert tuple(got[3]) == (3, 0, None, None, None, None, sha(""), sha(""))


@pytest.mark.parametrize("number", [0, 1, 2, 3, 5, 9, 40])
def test_codewords_are_far_apart(number):
    code = languages.codewords(number)
    assert code.shape[0] == number
    if number > 1:
        apart = min((code[i] != code[j]).sum() for i in range(number) for j in range(i))
        assert apart >= code.shape[1] / 4 and (np.abs(code.sum(axis=0)) < number).all()


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    model = languages.train(docs, F.col("doc_id") % 4 != 2)
    found = languages.predict(docs.where("doc_id % 4 = 2"), model).where("doc.lang is not null and lang_pred <> 'und'")
    right, number = found.agg(F.avg((F.col("doc.lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert number > 100 and right > 0.98


def test_languages_of_odd_rows(spark):
    # Invented languages that share no letter.
    rows = [(i, name, " ".join(letters[(i + j) % 3] * 3 for j in range(20)), "x", i) for i in range(20) for name, letters in (("one", "abc"), ("two", "def"), ("three", "ñöé"))]
    docs = spark.createDataFrame(rows + [(99, None, "abc", None, 0), (98, "none", None, None, 0)], SCHEMA)
    model = languages.train(docs, F.lit(True))
    assert model.languages == ["one", "three", "two"]
    odd = [(1, "ABC cab"), (2, "Ñé ö"), (3, None), (4, ""), (5, "12 !?"), (6, "xyz"), (7, "fed " * 50_000), (None, "abc"), (None, "abc")]
    got = languages.predict(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert sorted((r.doc.doc_id or 0, r.lang_pred) for r in got if r.doc.doc_id != 6) == [
        (0, "one"), (0, "one"), (1, "one"), (2, "three"), (3, "und"), (4, "und"), (5, "und"), (7, "two")
    ]
    assert {r.doc.doc_id for r in got if r.ambiguous} == {6} and all(0 <= r.score <= 1 for r in got)
    # Equal rows get equal answers, whatever stands beside them.
    assert len({(r.lang_pred, r.score) for r in got if r.doc.doc_id is None}) == 1
    untaught = languages.train(docs.where("lang is null"), F.lit(True))
    assert {r.lang_pred for r in languages.predict(docs, untaught).collect()} == {"und"}
    assert languages.predict(spark.createDataFrame([], SCHEMA), model).collect() == []
