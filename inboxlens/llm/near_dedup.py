"""Near-duplicate detection: MinHash bands, sequential Bayesian checks, exact comparison.

1. Documents with one and the same shingle set collapse to their smallest id.
2. Signatures are cut into bands; documents that agree on a band share a bucket.
   In every bucket all members are compared with one hub, so a bucket of any
   size costs one pair for each member.
3. A pair's signature is read batch by batch.  It is dropped as soon as the
   posterior probability that it is similar enough falls below ``miss``, and
   the survivors are compared on their full shingle sets.
4. Links make components.  In buckets that still hold several components, the
   signatures and then the shingle sets of members of different components are
   compared block by block; only similar pairs leave the task.  So no candidate pair that could
   still join two components is left out, and linked ones are not listed again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm import words
from inboxlens.llm.tables import stored

BANDS, ROWS = 36, 6
BATCH = 24
#: Members of a bucket that one task compares with as many others at a time, on average.
BLOCK_MEMBERS = 200
#: Their shingles together, also on average; very long texts so get smaller blocks.
BLOCK_SHINGLES = 2_000_000
HASHES = BANDS * ROWS
_SEEDS = np.random.default_rng(3)
_MULTIPLY = _SEEDS.integers(1, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_ADD = _SEEDS.integers(0, 1 << 32, HASHES, dtype=np.uint32)
SIGNATURES = "doc_id long, n_shingles long, set_high long, set_low long, signature binary, bands array<long>"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles of ``size`` words, A to Z in lower case.

    A shorter text is one shingle; one without words has none.
    """
    for block in words.blocks(texts, lower=True):
        word = block.hashes()
        for a, b in zip(block.bounds[:-1], block.bounds[1:]):
            n = max(b - a - size + 1, 1) if b > a else 0
            own = word[a:b]
            shingle = np.full(n, min(b - a, size), np.uint64)
            for k in range(min(size, b - a)):
                shingle = words.mix(shingle * np.uint64(words.BASE) + own[k:k + n])
            yield np.unique(shingle)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a non-empty shingle set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(low), 128):
        np.minimum(least, (low[k:k + 128, None] * _MULTIPLY + _ADD).min(0), out=least)
    return least


def _sign(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        rows = []
        for doc_id, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), size)):
            if not len(shingles):
                rows.append((doc_id, 0, None, None, None, None))
                continue
            least = signature(shingles)
            keys = band
            for k in range(ROWS):
                keys = words.mix(keys * np.uint64(words.BASE) + least[k::ROWS])
            whole = words.mix(shingles).sum(), words.mix(~shingles).sum()
            rows.append((doc_id, len(shingles), *(int(x.view(np.int64)) for x in whole),
                         least.astype("<u2").tobytes(), keys.view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())))],
            ["doc_id", "n_shingles", "set_high", "set_low", "signature", "bands"])


def least_matches(similarity: float, miss: float) -> list[int]:
    """For each number of batches read, the fewest matching hashes at which a pair may go on.

    With a uniform prior, the similarity of a pair with m matches in n hashes
    follows Beta(m + 1, n - m + 1).
    """
    grid = (np.arange(2000) + 0.5) / 2000
    limits = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            scale = lgamma(n + 2) - lgamma(m + 1) - lgamma(n - m + 1)
            density = np.exp(scale + m * np.log(grid) + (n - m) * np.log(1 - grid)) / 2000
            if density[grid >= similarity].sum() >= miss:
                limits.append(m)
                break
    return limits


def likely(left: np.ndarray, right: np.ndarray, limits: list[int]) -> np.ndarray:
    """Which signature pairs (rows of both) stay above the limits, batch by batch."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), int)
    for k, limit in enumerate(limits):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches[alive] += (left[alive, part] == right[alive, part]).sum(1)
        alive = alive[matches[alive] >= limit]
    found = np.zeros(len(left), bool)
    found[alive] = True
    return found


def _prune(limits: list[int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), "<u2").reshape(-1, HASHES) for k in (2, 3))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(
            pa.array(likely(left, right, limits)))


def _compare(size: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for left, right in zip(shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size)):
            both = len(np.intersect1d(left, right, assume_unique=True))
            linked.append(100 * both >= percent * (len(left) + len(right) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _add_sets(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with their shingle sets, cut to 32 bits for each shingle."""
    for batch in batches:
        sets = [np.unique(s.astype(np.uint32)).tobytes() for s in shingle_sets(batch.column(1), size)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sets, pa.binary())], ["doc_id", "text", "shingles"])


def _cross(limits: list[int], percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs between two blocks that belong to different components and are similar, but for cut shingles that agree."""
    for batch in batches:
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for row in range(len(batch)):
            sides = []
            for side in (batch.column(k)[row].as_py() for k in (0, 1)):
                sets = [np.frombuffer(m["shingles"], np.uint32) for m in side]
                sides.append((np.array([m["doc_id"] for m in side]), np.array([m["component"] for m in side]),
                              np.frombuffer(b"".join(m["signature"] for m in side), "<u2").reshape(-1, HASHES), sets,
                              np.array([len(s) for s in sets])))
            (ids, parts, signs, sets, sizes), (other_ids, other_parts, other_signs, other_sets, other_sizes) = sides
            for k in range(len(ids)):
                near = np.flatnonzero(other_parts != parts[k])
                near = near[likely(np.broadcast_to(signs[k], (len(near), HASHES)), other_signs[near], limits)]
                if not len(near):
                    continue
                shingles = np.concatenate([other_sets[i] for i in near])
                found = sets[k][np.minimum(np.searchsorted(sets[k], shingles), sizes[k] - 1)] == shingles
                both = np.add.reduceat(found, np.cumsum(other_sizes[near]) - other_sizes[near], dtype=np.int64)
                near = near[100 * both >= (percent - 1) * (sizes[k] + other_sizes[near] - both)]
                a.append(np.minimum(ids[k], other_ids[near]))
                b.append(np.maximum(ids[k], other_ids[near]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component) of every id in the links (a, b): the smallest id that it is connected to.

    Each round gives every id the smallest label among its neighbours, hands
    that on to the id its old label named, and then follows labels of labels,
    so long chains shrink by half.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.col("a")).alias("component"))
    while True:
        near = labels.select(F.col("doc_id").alias("b"), F.col("component").alias("near"))
        nearest = both.join(near, "b").groupBy(F.col("a").alias("doc_id")).agg(F.min("near").alias("near"))
        heard = labels.join(nearest, "doc_id").withColumn("near", F.least("component", "near"))
        told = heard.where("near < component").groupBy(F.col("component").alias("doc_id")).agg(F.min("near").alias("told"))
        round_ = stored(heard.join(told, "doc_id", "left").select("doc_id", "component", F.least("near", "told").alias("next")))
        if round_.where("next < component").isEmpty():
            return round_.select("doc_id", "component")
        roots = round_.select(F.col("doc_id").alias("next"), F.col("next").alias("component"))
        labels = round_.select("doc_id", "next").join(roots, "next").select("doc_id", "component")


def _beside(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """Pairs (a, b) with a column of both documents."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("doc_id").alias(side), F.col(value).alias(f"{value}_{side}")), side)
    return pairs.select("a", "b", f"{value}_a", f"{value}_b")


def facing_blocks(blocks: DataFrame) -> DataFrame:
    """(left, right): the members of every two blocks of a bucket, and of each block with itself.

    The pairs of a large bucket are listed by number and dealt to all tasks before their members join them.
    """
    alone = blocks.where("blocks = 1").select(F.col("members").alias("left"), F.col("members").alias("right"))
    large = blocks.where("blocks > 1")
    pairs = large.select("bucket", "block", F.explode(F.sequence("block", F.col("blocks") - 1)).alias("other"))
    left = pairs.join(large.select("bucket", "block", F.col("members").alias("left")), ["bucket", "block"])
    right = large.select("bucket", F.col("block").alias("other"), F.col("members").alias("right"))
    return alone.unionByName(left.join(right, ["bucket", "other"]).select("left", "right"))


def near_duplicates(docs: DataFrame, similarity: int = 80, shingle_words: int = 5, miss: float = 1e-6,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their shingle sets share at least
    ``similarity`` percent of their union; ``component_id`` is the smallest id
    that links lead to and ``kept`` says that it is the document's own.  Texts
    that are null or have no words have no shingles and no links.  Ids are
    integers and name one text each; repeated rows all appear.  An empty table
    gives no rows.  ``miss`` is the posterior probability of a link at which a
    candidate pair is given up.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signed = stored(docs.mapInArrow(partial(_sign, shingle_words), SIGNATURES))
    # Here and below, an aggregate is stored before it is joined: the join then has shuffles of its own, whose hot keys Spark can split.
    sets = stored(signed.where("n_shingles > 0").groupBy("set_high", "set_low").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1").drop("n"))
    members = stored(signed.select("doc_id", "n_shingles", "set_high", "set_low").join(sets, ["set_high", "set_low"], "left")
                     .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")))

    first = members.where("doc_id = first_id and n_shingles > 0").select("doc_id").distinct()
    banded = stored(signed.select("doc_id", "n_shingles", "bands").join(first, "doc_id", "left_semi")
                    .select("doc_id", "n_shingles", F.explode("bands").alias("bucket")))
    # Exclusive or with the bucket's random key makes another member the hub of every bucket.
    mixed = F.col("doc_id").bitwiseXOR(F.col("bucket"))
    hubs = stored(banded.groupBy("bucket").agg(F.min(mixed).alias("low"), F.max(mixed).alias("high"))
                  .where("low < high").select("bucket", F.col("low").bitwiseXOR(F.col("bucket")).alias("hub")))
    buckets = stored(banded.join(hubs, "bucket"))
    involved = stored(buckets.select("doc_id").distinct())
    signatures = stored(signed.select("doc_id", "signature").join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    texts = stored(docs.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(
        partial(_add_sets, shingle_words), "doc_id long, text string, shingles binary"))
    limits = least_matches(similarity / 100, miss)

    def linked(likely_pairs: DataFrame) -> DataFrame:
        return stored(_beside(likely_pairs, texts, "text").mapInArrow(
            partial(_compare, shingle_words, similarity), "a long, b long"))

    stars = buckets.where("doc_id != hub").select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
    links = linked(_beside(stars.distinct(), signatures, "signature").mapInArrow(partial(_prune, limits), "a long, b long"))

    labels = stored(buckets.select("doc_id", "n_shingles", "bucket").join(components(links), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")))
    apart = stored(labels.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                F.greatest(F.count(F.lit(1)) / BLOCK_MEMBERS, F.sum("n_shingles") / BLOCK_SHINGLES).alias("size"))
                   .where("low < high").select("bucket", F.ceil("size").alias("blocks")))
    blocks = stored(labels.join(apart, "bucket").join(signatures, "doc_id").join(texts.select("doc_id", "shingles"), "doc_id")
                    .groupBy("bucket", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"))
                    .agg(F.collect_list(F.struct("doc_id", "component", "signature", "shingles")).alias("members")))
    more = linked(facing_blocks(blocks).mapInArrow(partial(_cross, limits, similarity), "a long, b long").distinct())

    found = members.join(components(links.union(more)).withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    component = F.coalesce("component", "first_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
