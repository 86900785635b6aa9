"""Text quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features describe characters and words of the
line and of the lines next to it; a transition weight ties neighbouring labels.
A document's score is the mean probability of its lines to be good, weighted by
their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm import words

#: Labelled documents that training uses at most; their ids' hashes choose them.
TRAINING_DOCS = 4000
#: Line places (documents times longest document) that are worked on at once.
PLACES = 100_000
_CLASSES = [np.isin(np.arange(256), list(of)) for of in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"#*$%&|<>=~^_+@/\\{}[]", b"!?", b".,;:'\"()-")]


@dataclass
class LineModel:
    """``weights`` of the standardised features for the good label; ``ties`` of (label before, label)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    ties: np.ndarray


def line_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, a row of features for each line, and the lines' lengths in bytes (at least 1)."""
    for block in words.blocks(texts):
        breaks = np.flatnonzero(block.data == 10)
        begin = np.sort(np.concatenate([block.edges[:-1], breaks + 1]))
        end = np.sort(np.concatenate([breaks, block.edges[1:]]))
        size = np.maximum(end - begin, 1)

        def shares(marked: np.ndarray, low: np.ndarray, high: np.ndarray, of: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(marked)])
            return (total[high] - total[low]) / of

        low, high = np.searchsorted(block.start, begin), np.searchsorted(block.start, end)
        count = np.maximum(high - low, 1)
        word = block.hashes()
        stutter = np.concatenate([[False], word[1:] == word[:-1]])[:len(word)]
        own = np.stack([*(shares(of[block.data], begin, end, size) for of in _CLASSES), shares(stutter, low, high, count),
                        shares(block.end - block.start, low, high, count), np.log1p(high - low)], 1)
        first = np.searchsorted(breaks, block.edges) + np.arange(len(block.edges))
        for a, b in zip(first[:-1], first[1:]):
            around = np.pad(own[a:b], ((1, 1), (0, 0)))
            yield np.hstack([own[a:b], around[:-2], around[2:]]).astype(np.float32), size[a:b]


def chain_marginals(push: np.ndarray, lengths: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over padded chains.

    ``push[i, t]`` is the log weight of the good label at line t of chain i.
    Gives the probabilities of the good label and the expected label pairs.
    """
    n, longest = push.shape
    odds = np.stack([np.ones_like(push), np.exp(np.clip(push, -30, 30))], 2)
    odds /= odds.sum(2, keepdims=True)
    tie = np.exp(ties)
    ahead, behind = np.empty_like(odds), np.ones_like(odds)
    ahead[:, 0] = odds[:, 0]
    for t in range(1, longest):
        ahead[:, t] = (ahead[:, t - 1] @ tie) * odds[:, t]
        ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        inside = (t < lengths)[:, None]
        after = odds[:, t] * behind[:, t]
        step = after @ tie.T
        behind[:, t - 1] = np.where(inside, step / step.sum(1, keepdims=True), 1)
        joint = ahead[:, t - 1, :, None] * tie * after[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True) * inside[:, :, None]).sum(0)
    both = ahead * behind
    return both[:, :, 1] / both.sum(2), pairs


def _padded(rows: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(positions, lengths, values) of groups of similar length, filled up with zeros."""
    lengths = np.array([len(r) for r in rows])
    order = np.argsort(-lengths, kind="stable")
    while len(order):
        longest = lengths[order[0]]
        group, order = np.split(order, [max(1, PLACES // longest)])
        values = np.zeros((len(group), longest, *rows[0].shape[1:]), np.float32)
        for k, i in enumerate(group):
            values[k, :lengths[i]] = rows[i]
        yield group, lengths[group], values


def fit_chain(lines: list[np.ndarray], labels: np.ndarray, steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Maximum likelihood by gradient steps (Adam); every line has its document's label."""
    stacked = np.concatenate(lines)
    mean, scale = stacked.mean(0), stacked.std(0) + 1e-3
    groups = [(labels[at][:, None] * inside, inside, lengths, ((values - mean) / scale * inside[..., None]))
              for at, lengths, values in _padded(lines) for inside in [np.arange(values.shape[1]) < lengths[:, None]]]
    size = stacked.shape[1]
    state = np.zeros(size + 5)
    moment, power = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        slope = -decay * state * len(stacked)
        for good, inside, lengths, values in groups:
            seen, pairs = chain_marginals(values @ state[:size] + state[size], lengths, state[size + 1:].reshape(2, 2))
            error = (good - seen) * inside
            same = np.array([((1 - good[:, 0]) * (lengths - 1)).sum(), 0, 0, (good[:, 0] * (lengths - 1)).sum()])
            slope += np.concatenate([np.tensordot(error, values, 2), [error.sum()], same - pairs.ravel()])
        slope /= len(stacked)
        moment, power = 0.9 * moment + 0.1 * slope, 0.99 * power + 0.01 * slope ** 2
        state = state + rate * moment / (1 - 0.9 ** step) / (np.sqrt(power / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(mean, scale, state[:size + 1], state[size + 1:].reshape(2, 2))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features.ravel() for features, _ in line_features(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float32()))], ["label", "features"])


def training_lines(labelled: DataFrame, text_column: str, label_column: str, id_column: str, training_docs: int) -> DataFrame:
    """Label and line features of the chosen documents."""
    known = labelled.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"), F.col(text_column).alias("text"))
    chosen = known.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(training_docs)
    sample = known.join(F.broadcast(chosen), "id", "left_semi").dropDuplicates(["id"]).select("label", "text")
    return sample.repartition(labelled.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        _features, "label int, features array<float>")


def fit_line_quality(labelled: DataFrame, text_column: str = "text", label_column: str = "quality",
                     id_column: str = "doc_id", training_docs: int = TRAINING_DOCS) -> LineModel | None:
    """Learn from at most ``training_docs`` labelled documents (1 good, 0 bad); None if there are none.

    Ids are chosen before their texts are read.  Repeated ids count once, rows without an id not at all.
    """
    rows = training_lines(labelled, text_column, label_column, id_column, training_docs).toArrow()
    if not len(rows):
        return None
    width = 3 * (len(_CLASSES) + 3)
    lines = [np.array(r, np.float32).reshape(-1, width) for r in rows["features"].to_pylist()]
    return fit_chain(lines, rows["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: LineModel | None, text_column: str = "text") -> DataFrame:
    """Add score (0 to 1, higher is better) and predicted (1 if score >= 0.5) to every row.

    Columns of those names are replaced.  Null counts as an empty text, which is
    one empty line.  Without a model every score is 0.5.
    """
    kept = docs.drop("score", "predicted")
    place = kept.columns.index(text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(len(batch), 0.5)
            if model and len(batch):
                push, sizes = zip(*(((f - model.mean) / model.scale @ model.weights[:-1] + model.weights[-1], size)
                                    for f, size in line_features(batch.column(place))))
                for at, lengths, values in _padded(list(push)):
                    good, _ = chain_marginals(values.astype(float), lengths, model.ties)
                    for k, i in enumerate(at):
                        scores[i] = np.average(good[k, :lengths[k]], weights=sizes[i])
            scores = np.clip(scores, 0, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             [*batch.schema.names, "score", "predicted"])

    return kept.mapInArrow(score, kept.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema)
