"""Exact search for the vectors with the highest inner products, by a three-phase uniform threshold.

A score is the sum of partial scores, one for each block of dimensions.  Queries and
vectors meet chunk by chunk, and every chunk has a list of partial scores for each block.

1. Each chunk gathers the best entries of its lists and completes their scores.  Where
   k entries reach a score, so do the k best of the whole table.
2. The highest such score of a query is its cutoff.  An entry at or above the
   cutoff has an equal share of it, or more, in one list at least.  All other
   entries are passed over, as are those whose known parts leave too little.
3. The scores of the rest are completed, and the ones that reach the cutoff are ranked.

Only cutoffs and final scores are shuffled, never lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.llm.tables import stored
from inboxlens.llm.vectors import usable, whole_numbers

#: Vectors of a chunk and queries that meet it at once.
VECTORS, QUERIES = 4096, 512
#: Lists that a score is the sum of.
LISTS = 2
#: Below every score, and still so after the lists' shares of it are added up.
NONE = -(1 << 62)


def _pack(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of id, vector and cutoff in chunks of ``size``."""
    for batch in batches:
        for part in (batch.slice(k, size) for k in range(0, len(batch), size)):
            values = whole_numbers(part.column(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([part.column(2).to_pylist()], pa.list_(pa.int64())),
                 pa.array([values.shape[1]], pa.int32()), pa.array([values.tobytes()], pa.binary())],
                ["ids", "cutoffs", "width", "data"])


def packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows of id, vector and cutoff as one column ``name`` of chunks."""
    chunks = rows.mapInArrow(partial(_pack, size), "ids array<long>, cutoffs array<long>, width int, data binary")
    return stored(chunks.select(F.struct("*").alias(name)))


def partial_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """One matrix of exact partial scores (queries by vectors) for each list."""
    width = min(queries.shape[1], vectors.shape[1])
    most = [int(np.abs(side).max(initial=0)) for side in (queries, vectors)]
    # Products of floating-point matrices are much faster, and exact below 2**53.
    kind = np.float64 if width * most[0] * most[1] < 1 << 53 else np.int64
    edges = [width * k // LISTS for k in range(LISTS + 1)]
    return [(queries[:, a:b].astype(kind) @ vectors[:, a:b].astype(kind).T).astype(np.int64) for a, b in zip(edges, edges[1:])]


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """(query ids, cutoffs, vector ids, partial scores) of each pair of chunks; a query's own entries have the score NONE."""
    for batch in batches:
        for pair in zip(*(column.to_pylist() for column in batch.columns)):
            queries, vectors = (np.frombuffer(side["data"], np.int32).reshape(len(side["ids"]), side["width"]) for side in pair)
            lists = partial_scores(queries, vectors)
            ids, others = (np.array(side["ids"], np.int64) for side in pair)
            for scores in lists:
                scores[ids[:, None] == others] = NONE // LISTS
            yield ids, np.array([NONE if c is None else c for c in pair[0]["cutoffs"]], np.int64), others, lists


def _cutoffs(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phase 1: a score that k entries of the chunk reach, for each query."""
    for ids, _, others, lists in _meetings(batches):
        if len(others) < k:
            continue
        best = np.sort(np.hstack([np.argpartition(scores, -k, 1)[:, -k:] for scores in lists]), 1)
        scores = sum(np.take_along_axis(part, best, 1) for part in lists)
        scores[:, 1:][best[:, 1:] == best[:, :-1]] = NONE  # found in both lists
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.partition(scores, -k, 1)[:, -k])], ["id", "cutoff"])


def _sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phases 2 and 3: the entries that reach the cutoff, with their scores."""
    for ids, cutoffs, others, lists in _meetings(batches):
        share = -(-cutoffs // LISTS)[:, None]
        query, other = np.nonzero(np.logical_or.reduce([scores >= share for scores in lists]))
        known = [np.maximum(scores[query, other], share[query, 0]) for scores in lists]
        open_ = sum(known) >= cutoffs[query]
        query, other = query[open_], other[open_]
        scores = sum(part[query, other] for part in lists)
        reach = (scores >= cutoffs[query]) & (ids[query] != others[other])
        yield pa.RecordBatch.from_arrays([pa.array(ids[query[reach]]), pa.array(others[other[reach]]), pa.array(scores[reach])],
                                         ["query_id", "vec_id", "score"])


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner products for each query: query_id, rank (from 1), vec_id, score.

    Components count as floor(256 * x) and equal scores go to the smaller id.  A
    query never finds rows with its own id; with fewer than ``k`` others it gets
    them all.  Rows without an id or a vector, or with a null, infinite or undefined
    component, take no part.  Vectors of unequal length are compared over the
    shorter one.  Repeated rows are found as often as they occur; an id that repeats among the
    queries is one query, with its largest vector.  Empty tables give no rows.
    """
    def rows(table: DataFrame) -> DataFrame:
        return table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where(
            F.col("id").isNotNull() & usable(F.col("vector")))

    no_cutoff = F.lit(None).cast("long").alias("cutoff")
    asked = stored(rows(queries).groupBy("id").agg(F.max("vector").alias("vector")))
    chunks = packed(rows(vectors).select("*", no_cutoff), VECTORS, "vectors")
    first = packed(asked.select("*", no_cutoff), QUERIES, "queries").crossJoin(chunks)
    cutoffs = first.mapInArrow(partial(_cutoffs, k), "id long, cutoff long").groupBy("id").agg(F.max("cutoff").alias("cutoff"))
    second = packed(asked.join(cutoffs, "id", "left").select("id", "vector", "cutoff"), QUERIES, "queries").crossJoin(chunks)
    found = second.mapInArrow(_sufficient, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
