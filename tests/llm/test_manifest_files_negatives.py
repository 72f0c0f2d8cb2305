"""Merkle manifests, token files and hard negatives against plain code, on small rows made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pytest

from tidemark.llm import merkle, token_files
from tidemark.llm.bpe import vocabulary
from tidemark.llm.hard_negatives import CoverTree, hard_negatives, quantised

TEXTS = [None, "", " \n ", "é日本 😀", "word " * 4000, "a line\nand another", "a line\nand another"]


def documents(spark, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long, path string, `a.b` int, __at int"
    return spark.createDataFrame([(*row, "clash", 1, 2) for row in rows], schema)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root of a list of digests, and the siblings of each leaf, by level."""
    paths = [[] for _ in leaves]
    nodes = [(leaf, [k]) for k, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        merged = []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for k, (_, under) in enumerate(run):
                for leaf in under:
                    paths[leaf].append(("".join(n for n, _ in run[:k]), "".join(n for n, _ in run[k + 1:])))
            merged.append((digest(*(n for n, _ in run)), [leaf for _, under in run for leaf in under]))
        nodes = merged
    return nodes[0][0], paths


@pytest.mark.parametrize("levels", [1, 7])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3 ** levels)
    sources = [None, "", "b", "é", *["a"] * 30]
    rows = [(k, TEXTS[k % len(TEXTS)], "en" if k % 5 else None, sources[k % len(sources)], k) for k in range(120)]
    rows += [(None, None, None, "b", None), rows[7], rows[7]]
    found = merkle.manifest(documents(spark, rows).repartition(5), also={"text_size": merkle.F.length("text")}).collect()
    trees = {}
    for doc_id, text, lang, source, n_chars in rows:
        texts = [None if value is None else str(value) for value in (doc_id, source, lang, n_chars, text)]
        leaf = digest(*("-" if value is None else f"{len(value.encode())}:{value}" for value in texts))
        trees.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf))
    keys = sorted(trees, key=lambda key: (key is not None, (key or "").encode()))
    built = [plain_tree([leaf for _, _, leaf in sorted(trees[key])]) for key in keys]
    root, tops = plain_tree([subroot for subroot, _ in built])
    expected = [(leaf, subroot, root, own + top) for key, (subroot, paths), top in zip(keys, built, tops)
                for (_, _, leaf), own in zip(sorted(trees[key]), paths)]
    assert sorted((r["leaf"], r["subroot"], r["root"], [tuple(at) for at in r["path"]]) for r in found) == sorted(expected)
    assert merkle.manifest(documents(spark, rows).limit(0)).count() == 0


def test_only_unchanged_rows_fold_into_the_root(spark):
    docs = documents(spark, [(k, f"text {k}", "en", "web", k) for k in range(50)])
    changed = merkle.F.when(merkle.F.col("doc_id") == 17, "another text").otherwise(merkle.F.col("text"))
    fields = [merkle.F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    rows = merkle.manifest(docs, also={"found": merkle.row_digest(*fields, changed)})
    bad = rows.where(merkle.folded("found", "path") != merkle.F.col("root")).collect()
    assert [row["doc_id"] for row in bad] == [17]
    assert rows.where(merkle.folded("leaf", "path") != merkle.F.col("root")).isEmpty()


def test_token_files_give_back_every_id(spark, tmp_path):
    from tokenizers import Tokenizer

    name = vocabulary("byte_bpe_50k.json")
    rows = [(k * 7 % 101, TEXTS[k % len(TEXTS)], "en", "web", k) for k in range(101)] + [(3, "the same id again", "en", "web", 0)]
    docs = documents(spark, rows).repartition(6)
    token_files.write_token_files(docs, name, f"{tmp_path}/ids", end=2)
    found = token_files.read_token_files(spark, f"{tmp_path}/ids")
    tokenizer, start, last = Tokenizer.from_file(name), 0, -1
    texts = sorted((doc_id, text or "") for doc_id, text, *_ in rows)
    for row in sorted(found.collect(), key=lambda row: row["start"]):
        assert row["start"] == start and row["doc_id"] >= last
        start, last = start + len(row["ids"]), row["doc_id"]
        assert row["ids"][-1] == 2
        texts.remove((row["doc_id"], tokenizer.decode(row["ids"][:-1])))
    assert not texts
    for row, same in zip(token_files.id_digests(found).orderBy("start").collect(), found.orderBy("start").collect()):
        assert (row["n_tokens"], row["ids_crc32"]) == (len(same["ids"]), zlib.crc32(np.array(same["ids"], "<u4").tobytes()))
    some = token_files.read_token_files(spark, f"{tmp_path}/ids", [3, 50, 999])
    assert sorted(row["doc_id"] for row in some.collect()) == [3, 3, 50]
    token_files.write_token_files(docs.limit(0), name, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("kind", ["scattered", "clustered", "copies"])
def test_cover_tree_finds_the_best_of_each_window(kind):
    rng = np.random.default_rng(5)
    rows = np.floor(rng.normal(size=(3000, 8)) * 100)
    if kind == "clustered":
        rows = np.floor(rng.normal(size=(12, 8)) * 500)[rng.integers(12, size=3000)] + np.floor(rows / 20)
    if kind == "copies":
        rows[200:] = rows[0]
    tree, ids = CoverTree(rows), rng.permutation(3000)
    for query in rows[:20]:
        allowed, scores = rng.random(3000) < 0.9, rows @ query
        windows = np.array([[-np.inf, np.inf], [scores.max() * 0.3, scores.max() * 0.9], [5.0, 4.0], [0, 0]])
        for (low, high), (at, points) in zip(windows, tree.best(query, allowed, ids, windows, 10)):
            fit = np.flatnonzero(allowed & (scores >= low) & (scores <= high))
            best = fit[np.lexsort((ids[fit], -scores[fit]))][:10]
            assert at.tolist() == best.tolist() and points.tolist() == scores[best].tolist()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.hard_negatives.BLOCK", 60)
    monkeypatch.setattr("tidemark.llm.hard_negatives.ANCHORS", 4)
    rng = random.Random(2)
    rows = [(k, [rng.gauss(0, 1) for _ in range(4)], k % 3) for k in range(200)]
    rows += [(300 + k, rows[0][1], k % 3) for k in range(9)]
    odd = [(400, None, 1), (401, [1.0, None, 0.0, 0.0], 1), (402, [float("nan")] * 4, 1), (403, [1.0] * 4, None), (404, [], 1),
           (410, [1.0, 2.0], 1), (411, [1.0, 1.0], 2)]
    frame = spark.createDataFrame([(*row, "clash") for row in rows + odd], "vec_id long, embedding array<float>, label int, row string")
    found = sorted(tuple(row) for row in hard_negatives(quantised(frame), "vec_id % 20 = 0", 3, 4).collect())
    ids, labels = np.array([row[0] for row in rows]), np.array([row[2] for row in rows])
    whole = np.floor(np.array([row[1] for row in rows], dtype=np.float32).astype(float) * 256).astype(int)
    expected = []
    for k in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[k]
        order = np.lexsort((ids, -scores))
        for p in [p for p in order if labels[p] == labels[k] and p != k][:3]:
            fit = [n for n in order if labels[n] != labels[k] and 30 * scores[p] <= 100 * scores[n] <= 90 * scores[p]][:4]
            expected += [(ids[k], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(fit, 1)]
    assert found == sorted(expected)
    assert hard_negatives(quantised(frame.limit(0)), "vec_id % 20 = 0").count() == 0
