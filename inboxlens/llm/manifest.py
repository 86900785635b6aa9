"""A Merkle tree over a dataset: one root digest that vouches for every row, with a proof for each.

Every row is a leaf.  The leaves of a source form a tree, ordered by id, and the
tops of these trees form one more, ordered by source.  At each level runs of 16
consecutive nodes become the digest of their concatenation, until one is left.

A task reduces a superblock of 4096 leaves to its top.  The tops are reduced in
the same way, so the nodes outside a superblock that its proofs need take one row.
That row and the leaves are then cogrouped: one function call rebuilds the tree
below, joins the proofs and folds them up to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.llm.tables import stored

RUN = 16
#: Levels of a superblock, which so has 16 ** 3 leaves.
LEVELS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOPS = "tree long, at long, size long, node string"
PROOFS = "id string, source string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
#: ``above`` holds, level by level, the digests left and right of a node's ancestor in its run.
PATHS = "tree long, at long, top string, above array<struct<left string, right string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add tree (a number for each group, ascending with it), at (place in the group from 0) and size (of the group).

    Rows are sorted over all tasks; only the counts of each task are added up, so a group may be of any size.
    """
    kept = rows.columns
    ordered = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                     .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
             .select(F.col(group).alias("_group"), F.col("_part").alias("_of"), "_first",
                     F.min("_first").over(whole).alias("tree"), F.sum("_n").over(whole).alias("size"),
                     F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    joined = ordered.join(parts, (F.col("_part") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group")))
    return stored(joined.select(*kept, "tree", (F.col("_before") + F.col("_row") - F.col("_first")).alias("at"), "size"))


def levels_of(nodes: Sequence[str], size: int, height: int) -> list[list[str]]:
    """The nodes of one superblock in a tree of ``size`` nodes, and up to ``height`` levels above them."""
    levels = [list(nodes)]
    while size > 1 and len(levels) <= height:
        below = levels[-1]
        levels.append([digest("".join(below[k:k + RUN])) for k in range(0, len(below), RUN)])
        size = -(-size // RUN)
    return levels


def siblings(levels: list[list[str]], k: int) -> list[tuple[str, str]]:
    """What stands left and right of the ancestors of node ``k`` in their runs, from below."""
    found = []
    for level in levels[:-1]:
        run = k - k % RUN
        found.append(("".join(level[run:k]), "".join(level[k + 1:run + RUN])))
        k //= RUN
    return found


def _top(height: int, nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("at")
    first = nodes.iloc[0]
    top = levels_of(nodes["node"], first["size"], height)[-1][0]
    block = RUN ** height
    return pd.DataFrame({"tree": [first["tree"]], "at": [first["at"] // block], "size": [-(-first["size"] // block)],
                         "node": [top]})


def _extend(height: int, nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    nodes, above = nodes.sort_values("at"), outer.iloc[0]
    levels = levels_of(nodes["node"], nodes["size"].iloc[0], height)
    paths = [[{"left": a, "right": b} for a, b in siblings(levels, k)] + list(above["above"]) for k in range(len(nodes))]
    return pd.DataFrame({"tree": nodes["tree"], "at": nodes["at"], "top": above["top"], "above": paths})


def _prove(height: int, leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    leaves, above = leaves.sort_values("at"), outer.iloc[0]
    levels = levels_of(leaves["node"], leaves["size"].iloc[0], height)
    shared = [(x["left"], x["right"]) for x in above["above"]]
    proofs, folded = [], []
    for k, node in enumerate(leaves["found"]):
        path = siblings(levels, k) + shared
        proofs.append(digest("".join(left + right for left, right in path)))
        for left, right in path:
            node = digest(left + node + right)
        folded.append(node)
    return pd.DataFrame({"id": leaves["id"], "source": leaves["source"], "leaf": leaves["node"], "subroot": above["subroot"], "root": above["top"],
                         "proof_sha256": proofs, "folded_root": folded})


def _superblock(height: int) -> Column:
    return F.floor(F.col("at") / RUN ** height)


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top of every superblock, as a node of a much smaller tree."""
    return stored(nodes.select("tree", "at", "size", "node").groupBy("tree", _superblock(height)).applyInPandas(partial(_top, height), TOPS))


def paths(nodes: DataFrame, height: int) -> DataFrame:
    """For each node (tree, at, size, node): the top of its tree and the siblings on the way there."""
    if nodes.where("size > 1").isEmpty():
        return nodes.select("tree", "at", F.col("node").alias("top"), F.array().cast("array<struct<left string, right string>>").alias("above"))
    outer = paths(_tops(nodes, height), height)
    return stored(nodes.groupBy("tree", _superblock(height)).cogroup(outer.groupBy("tree", "at"))
                  .applyInPandas(partial(_extend, height), PATHS))


def build_manifest(docs: DataFrame, found: dict[str, Column] | None = None, fields: Sequence[str] = FIELDS,
                   id_column: str = "doc_id", source_column: str = "source", height: int = LEVELS) -> DataFrame:
    """One row per document: doc_id, source, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``found`` names columns whose value a later reader sees differently; the
    proof of such a row is folded from what the reader sees, and ``verified``
    tells whether that leads to ``root``.  ``proof_sha256`` is the digest of all
    siblings up to the root.  Null ids and sources come first; repeated ids are
    ordered by leaf, and every row is a leaf of its own.  ``subroot`` is a lone
    leaf itself.  Columns that ``fields`` does not name take no part.  An empty
    table gives no rows.
    """
    claimed = [(found or {}).get(name, F.col(name)) for name in fields]
    rows = stored(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                              row_digest(*[F.col(name) for name in fields]).alias("node"), row_digest(*claimed).alias("found")))
    leaves = numbered(rows, "source", "id", "node", "found")
    outer = paths(_tops(leaves, height), height)

    subroots = outer.where("at = 0").select(F.lit(0).alias("all"), F.col("tree").alias("of"), F.col("top").alias("node"))
    sources = numbered(subroots, "all", "of")
    over = sources.select("of", "at", F.col("node").alias("subroot")).join(
        paths(sources, height).select("at", "top", F.col("above").alias("over")), "at")
    outer = outer.drop("top").join(over.drop("at"), F.col("tree") == F.col("of")).select(
        "tree", "at", "subroot", "top", F.concat("above", "over").alias("above"))

    # As text, since pandas would turn whole numbers beside nulls into floating-point ones.
    leaves = leaves.withColumn("id", F.col("id").cast("string"))
    proven = leaves.groupBy("tree", _superblock(height)).cogroup(outer.groupBy("tree", "at")).applyInPandas(
        partial(_prove, height), PROOFS)
    return proven.select(F.col("id").cast(docs.schema[id_column].dataType).alias("doc_id"), "source", "leaf", "subroot", "root",
                         "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
