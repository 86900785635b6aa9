"""The Merkle manifest against a tree that is built node by node; all rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from inboxlens.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Top of the nodes, and for each the levels of (run, place in it) up to the top."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, path in enumerate(paths):
            start = at[k] // 16 * 16
            path.append((nodes[start:start + 16], at[k] - start))
            at[k] //= 16
        nodes = [h(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows, change):
    """(id, leaf, subroot, root, proof, folded root) of (id, source, lang, n_chars, text) rows."""
    def leaf(row):
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row), leaf(change(row)), row[0]))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    tops = [tree([x[2] for x in sorted(sources[s], key=lambda x: x[:4])]) for s in order]
    root, over = tree([top for top, _ in tops])
    result = []
    for source, (top, paths), above in zip(order, tops, over):
        for (_, _, own, found, doc_id), path in zip(sorted(sources[source], key=lambda x: x[:4]), paths):
            others, folded = [], found
            for run, k in path + above:
                others += run[:k] + run[k + 1:]
                folded = h(*run[:k], folded, *run[k + 1:])
            result.append((doc_id, own, top, root, h(*others), folded, folded == root))
    return result


@pytest.mark.parametrize("height", [1, 3])  # small superblocks make trees of several
def test_every_row_is_proven(spark, height):
    sizes = {None: 17, "": 1, "a": 700, "B": 257, "é": 16, **{f"s{k}": 2 for k in range(20)}}
    rows, doc_id = [], 0
    for source, size in sizes.items():
        for k in range(size):
            doc_id += 7
            rows.append((doc_id, source, [None, "en"][k % 2], k, [f"Text {k}", None, "", "ünï Ä x", "low " * 50][k % 5]))
    rows += [rows[30], rows[30], (rows[40][0], "a", "en", 1, "Another"), (None, "a", None, None, None), (2 ** 60 + 1, "a", "en", 2, "Big")]

    def change(row):
        text = row[4]
        return row if text is None or (row[0] or 0) % 3 else (*row[:4], "".join(c.lower() if c < "\x7f" else c for c in text))

    docs = spark.createDataFrame([(*r, "x", 0) for r in rows],
                                 "doc_id long, source string, lang string, n_chars int, text string, node string, at int").repartition(6)
    text = F.when(F.coalesce(F.col("doc_id"), F.lit(0)) % 3 == 0, F.translate("text", "TBA", "tba")).otherwise(F.col("text"))
    found = manifest.build_manifest(docs, found={"text": text}, height=height).drop("source").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected(rows, change), key=repr)
    assert {r.verified for r in found} == {True, False}
    assert all(r.verified for r in manifest.build_manifest(docs).collect())


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "s", "en", 3, "Abc")], "doc_id long, source string, lang string, n_chars long, text string")
    (row,) = manifest.build_manifest(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == h("1:1", "1:s", "2:en", "1:3", "3:Abc")
    assert row.proof_sha256 == h("")
    assert manifest.build_manifest(docs.limit(0)).count() == 0
