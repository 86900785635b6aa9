"""Pack tokenised documents into fixed-length training sequences.

Only the histogram of piece lengths reaches the driver.  There, patterns of one
to three lengths that fill a sequence exactly get repeat counts by non-negative
least squares against the histogram; the counts are rounded and what is left is
packed greedily, again by length.  Pieces then find their sequence by their rank
among the pieces of the same length.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.tables import running_total, stored

#: Split pattern that belongs to the byte-level BPE vocabulary.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPECIAL = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024
#: White space inside a text that is too long for the split pattern's stack.
LONG_SPACE = 50_000
_LONG_SPACE = regex.compile(rf"\p{{White_Space}}{{{LONG_SPACE},}}+")
#: Rows that one task ranks at a time, on average.
BLOCK_ROWS = 100_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE encoding of a rank file."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text of any length.

    White space before a word is one part up to its last character, so a long
    run can be cut there without changing the ids.
    """
    cuts = [m.end() - 1 for m in _LONG_SPACE.finditer(text) if m.end() < len(text)] if len(text) > LONG_SPACE else []
    return np.concatenate([encoding.encode_to_numpy(text[a:b], allowed_special="all")
                           for a, b in pairwise([0, *cuts, len(text)])])


def token_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32.

    A document is its token ids and an end-of-document id.  One that is longer
    than ``length`` is cut so that every piece but the first is full.  Null
    counts as empty.  ``vocabulary`` is the path of a rank file.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(encoding, text.as_py() or ""), END_OF_DOCUMENT).astype("<u4")
                total = len(ids)
                at = [0, *range(total % length or length, total, length), total]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(at, at[1:]))]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
                                             .astype({"doc_id": "Int64", "piece": "int32"}), preserve_index=False)

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(cut, PIECES)


def full_patterns(length: int) -> np.ndarray:
    """All ways to fill a sequence with one to three pieces, as rows of three lengths (0: none)."""
    a = np.arange(length // 3 + 1)
    first = np.repeat(a, [(length - x) // 2 - x + 1 for x in a])
    second = first + np.concatenate([np.arange((length - x) // 2 - x + 1) for x in a])
    return np.stack([first, second, length - first - second], 1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Repeat counts >= 0 of the patterns whose lengths come closest to the histogram, by projected gradients."""
    wanted = histogram.astype(float)
    wanted[0] = 0
    uses = np.bincount(patterns.ravel(), minlength=len(wanted))
    uses[0] = 0
    rate = 1 / (3 * max(uses.max(), 1))
    x = y = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        error = sum(np.bincount(patterns[:, k], y, len(wanted)) for k in range(3)) - wanted
        error[0] = 0
        new = np.maximum(y - rate * error[patterns].sum(1), 0)
        following = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        y, x, momentum = new + (momentum - 1) / following * (new - x), new, following
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences each makes; together they use up the histogram.

    ``histogram[n]`` is the number of pieces of n tokens; the last entry belongs
    to the length of a sequence.  The work depends on that length alone.
    """
    length, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    plan = []
    patterns = full_patterns(length)
    sums = np.floor(np.cumsum(fit_repeats(patterns, left)) + 0.5).astype(np.int64)
    repeats = np.diff(sums, prepend=0)
    for k in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
        lengths = [int(n) for n in patterns[k] if n]
        times = min(int(repeats[k]), *(int(left[n]) // lengths.count(n) for n in lengths))
        if times:
            plan.append((lengths, times))
            for n in lengths:
                left[n] -= times
    while left[1:].any():
        lengths, free = [], length
        rest = left.copy()
        while free and (fitting := np.flatnonzero(rest[1:free + 1])).size:
            n = int(fitting[-1]) + 1
            count = int(min(free // n, rest[n]))
            lengths += [n] * count
            rest[n] -= count
            free -= n * count
        times = min(int(left[n]) // lengths.count(n) for n in set(lengths))
        plan.append((lengths, times))
        for n in lengths:
            left[n] -= times
    return plan


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces that have doc_id, piece and length.

    Pieces in a sequence follow each other without gaps from offset 0.  Equal
    rows are packed one by one.  An empty table gives no rows.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``length`` rows
    histogram = np.array([counts.get(n, 0) for n in range(length + 1)])
    slots, taken, sequence = [], [0] * (length + 1), 0
    for lengths, times in plan_sequences(histogram):
        offset = 0
        for n in lengths:
            slots.append((n, taken[n], taken[n] + times, sequence - taken[n], offset))
            taken[n] += times
            offset += n
        sequence += times
    # One row for each place in a pattern: bounded by the sequence length, not by the corpus.
    places = pieces.sparkSession.createDataFrame(
        pd.DataFrame(slots, columns=["of_length", "low", "high", "shift", "offset"]).astype("int64"),
        "of_length long, low long, high long, shift long, offset long")
    blocks = int(histogram.sum()) // BLOCK_ROWS + 1
    ranked = running_total(
        pieces.withColumn("_one", F.lit(1)).withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks))),
        ["length"], "_block", ["doc_id", "piece"], "_one", "_rank")
    placed = ranked.join(F.broadcast(places), (F.col("length") == F.col("of_length"))
                         & (F.col("_rank") >= F.col("low")) & (F.col("_rank") < F.col("high")))
    return placed.select(*pieces.columns, (F.col("_rank") + F.col("shift")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Tokenise, cut and pack whole documents: the columns of ``token_pieces``, sequence_id and offset."""
    return pack(stored(token_pieces(docs, vocabulary, length, id_column, text_column)), length)
