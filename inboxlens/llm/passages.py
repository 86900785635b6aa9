"""Removal of long passages that an earlier document already holds, over a compacted De Bruijn graph.

The windows of ``window`` consecutive words are the edges of the graph.  Runs of
neighbouring windows that share their smallest half-window, the anchor, form a
path and are stored as one row: about one for every thirteen words.

* An anchor whose path is the same everywhere does not branch.  Its whole path
  is repeated or new at once.
* Where paths of one anchor differ, each distinct path is read again at the
  coordinates of its first document and compared window by window.

Equal content means equal hashes of both the anchor and the path or window, 128
bits in all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm import words
from inboxlens.llm.tables import stored

WINDOW = 50
TRACES = ("doc_id long, n_words long, words_sha256 string, anchors array<long>, paths array<long>, "
          "starts array<int>, sizes array<int>")


def _digest(parts: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(parts)).hexdigest()


def paths_of(block: words.Block, window: int) -> tuple[np.ndarray, ...]:
    """(text, anchor, path, start, size) of every path: ``size`` windows from word ``start`` of the text."""
    word, half = block.hashes(), window // 2
    if len(word) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    at = np.arange(len(word) - half + 1)
    halves = words.run_hashes(word, at, at + half)
    anchor = sliding_window_view(halves, window - half + 1).argmin(1) + at[:len(word) - window + 1]
    text = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
    first = np.flatnonzero(text[:len(anchor)] == text[window - 1:])  # windows that lie inside one text
    begins = np.flatnonzero(np.diff(anchor[first], prepend=-1) != 0)
    size = np.diff(begins, append=len(first))
    start = first[begins]
    path = words.run_hashes(word, start, start + size + window - 1)
    return text[start], halves[anchor[start]].view(np.int64), path.view(np.int64), start - block.bounds[text[start]], size


def _trace(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros((5, 0), np.int64)]
        for block in words.blocks(batch.column(1)):
            found.append(np.stack(paths_of(block, window)))
            found[-1][0] += block.row
        text, *values = np.concatenate(found, 1)
        offsets = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)), pa.int32())
        split = [(t.as_py() or "").encode().split() for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(len, split), pa.int64()), pa.array(map(_digest, split), pa.string()),
             *(pa.ListArray.from_arrays(offsets, pa.array(v, kind)) for v, kind in zip(
                 values, (pa.int64(), pa.int64(), pa.int32(), pa.int32())))],
            ["doc_id", "n_words", "words_sha256", "anchors", "paths", "starts", "sizes"])


def _open(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the wanted paths of each text."""
    for batch in batches:
        rows = [np.zeros((5, 0), np.int64)]
        wanted = batch.column(2).to_pylist()
        for block in words.blocks(batch.column(1)):
            word = block.hashes()
            for k in range(len(block.bounds) - 1):
                of = wanted[block.row + k]
                anchor, path, start, size = (np.array([p[c] for p in of]) for c in ("anchor", "path", "start", "size"))
                nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                at = block.bounds[k] + np.repeat(start, size) + nth
                rows.append(np.stack([np.full(len(at), batch.column(0)[block.row + k].as_py()), np.repeat(anchor, size),
                                      np.repeat(path, size), nth, words.run_hashes(word, at, at + window).view(np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if k == 3 else pa.int64()) for k, c in enumerate(np.concatenate(rows, 1))],
                                         ["source", "anchor", "path", "nth", "edge"])


def _cut(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for text, runs in zip(batch.column(1), batch.column(2).to_pylist()):
            split = text.as_py().encode().split()
            change = np.zeros(len(split) + 1, np.int64)
            np.add.at(change, [r["first"] for r in runs], 1)
            np.add.at(change, [r["last"] + window for r in runs], -1)
            kept.append(b" ".join([split[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string())], ["doc_id", "kept_text"])


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, words_sha256, kept_text.

    A word goes if it lies in a window of ``window`` consecutive words that also
    starts in a document with a smaller id.  Windows are judged on the input.
    ``kept_text`` holds the kept words, joined by one space; it is null where
    the document keeps all its words, whose digest in that form is
    ``words_sha256``.  Null counts as empty.  Ids are integers and name one text
    each; repeated rows are all returned.  A row without an id keeps its words and
    takes none from others.  An empty table gives no rows.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    traces = stored(docs.mapInArrow(partial(_trace, window), TRACES))
    paths = traces.where("doc_id is not null").select("doc_id", F.inline(F.arrays_zip("anchors", "paths", "starts", "sizes"))).toDF(
        "doc_id", "anchor", "path", "start", "size")
    # Stored, so that the join has a shuffle of its own and Spark can split an anchor found everywhere.
    anchors = stored(paths.groupBy("anchor").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"),
                                                 F.min("path").alias("low"), F.max("path").alias("high"))
                     .where("source < last").select("anchor", "source", F.expr("low < high").alias("branches")))
    shared = stored(paths.join(anchors, "anchor"))

    branching = shared.where("branches")
    distinct = branching.groupBy("anchor", "path").agg(F.min(F.struct("doc_id", "start", "size")).alias("of"))
    wanted = distinct.groupBy("of.doc_id").agg(F.collect_list(F.struct("anchor", "path", "of.start", "of.size")).alias("wanted"))
    texts = stored(docs.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    edges = stored(texts.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(
        partial(_open, window), "source long, anchor long, path long, nth int, edge long"))
    earliest = edges.groupBy("anchor", "edge").agg(F.min("source").alias("earliest"))
    sources = stored(edges.join(earliest, ["anchor", "edge"]).groupBy("anchor", "path")
                     .agg(F.collect_list(F.struct("nth", "earliest")).alias("windows")))

    def run(first, last):
        return F.struct(first.alias("first"), last.alias("last"))

    whole = shared.where("not branches and doc_id > source").select(
        "doc_id", F.array(run(F.col("start"), F.col("start") + F.col("size") - 1)).alias("runs"))
    single = branching.join(sources, ["anchor", "path"]).select("doc_id", F.transform(
        F.filter("windows", lambda w: w["earliest"] < F.col("doc_id")),
        lambda w: run(F.col("start") + w["nth"], F.col("start") + w["nth"])).alias("runs")).where(F.size("runs") > 0)
    gone = whole.union(single).groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    cut = texts.join(gone, "doc_id").select("doc_id", "text", "runs").mapInArrow(partial(_cut, window), "doc_id long, kept_text string")
    return traces.select("doc_id", "n_words", "words_sha256").join(cut, "doc_id", "left")
