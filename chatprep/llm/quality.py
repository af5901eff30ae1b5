"""Quality scores from a generalised additive model with pairwise interactions.

A text is measured by a dozen features. Each feature's values fall into bins, and the model is one
table of scores for each feature and for a few pairs of features. The tables are learned by cyclic
boosting: in turn, a shallow tree is fitted to what is left to explain along one feature (or pair), and
its leaf values are added to that table. Scoring adds up table entries, for all documents at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from chatprep.llm.columns import schema_with
from chatprep.llm.labelled import training_labels
from chatprep.session import ship_package

FEATURES = ("words", "letters per word", "letters", "capitals", "digits", "signs", "sign marks per word", "separators",
            "distinct words", "repeated neighbours", "most frequent word", "sentence ends per word", "distinct lines", "words per line")
MAX_ROWS = 20_000
BINS = 32
ROUNDS = 60
PAIRS = 6
RATE = 0.2
_KINDS = np.zeros(256, np.int64)  # of bytes: 0 others, 1 letters, 2 capitals, 3 digits, 4 signs, 5 separators, 6 white space
_KINDS[[*range(97, 123), *range(128, 256)]] = 1
_KINDS[65:91] = 2
_KINDS[48:58] = 3
_KINDS[[ord(c) for c in "!#$%&*+/@^~"]] = 4
_KINDS[[ord(c) for c in "|<>=[]{}\\_"]] = 5
_KINDS[[32, *range(9, 14)]] = 6
_SENTENCE_END = re.compile(r"[.!?](?=\s|$)")


def measure(text: str | None) -> list[float]:
    """The features of a whole text, in the order of ``FEATURES``; null counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    counts = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=7)
    filled = max(len(data) - counts[6], 1)
    words = text.split()
    n = max(len(words), 1)
    seen = Counter(words)
    repeated = sum(map(str.__eq__, words, words[1:]))
    lines = [line for line in text.split("\n") if line]
    return [np.log1p(len(words)), filled / n, counts[1] / filled, counts[2] / filled, counts[3] / filled, counts[4] / filled,
            counts[4] / n, counts[5] / n, len(seen) / n, repeated / n, max(seen.values(), default=0) / n,
            len(_SENTENCE_END.findall(text)) / n, len(set(lines)) / max(len(lines), 1), np.log1p(n / max(len(lines), 1))]


def _split(gain: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Where to cut a row of bins in two, and by how much the cut lowers the loss."""
    g, w = np.cumsum(gain)[:-1], np.cumsum(weight)[:-1]
    better = g**2 / (w + 1) + (gain.sum() - g)**2 / (weight.sum() - w + 1) - gain.sum()**2 / (weight.sum() + 1)
    return (float(better.max()), int(better.argmax()) + 1) if len(better) else (0.0, 0)


def _tree(gain: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """Leaf values, for every bin, of a tree grown best cut first over a grid of one or two features."""
    parts = [tuple(slice(0, n) for n in gain.shape)]
    while len(parts) < leaves:
        cuts = []
        for i, part in enumerate(parts):
            for axis in range(gain.ndim):
                others = tuple(a for a in range(gain.ndim) if a != axis)
                better, at = _split(gain[part].sum(others), weight[part].sum(others))
                cuts.append((better, -i, axis, at))
        better, i, axis, at = max(cuts)
        if better <= 1e-9:
            break
        part = parts.pop(-i)
        for piece in (slice(part[axis].start, part[axis].start + at), slice(part[axis].start + at, part[axis].stop)):
            parts.append(part[:axis] + (piece,) + part[axis + 1:])
    values = np.zeros(gain.shape)
    for part in parts:
        values[part] = gain[part].sum() / (weight[part].sum() + 1)
    return values


@dataclass
class AdditiveModel:
    """Bin edges of each feature and one table of scores for each feature or pair of features."""

    edges: list[np.ndarray]
    tables: list[tuple[tuple[int, ...], np.ndarray]]
    bias: float

    def scores(self, measured: np.ndarray) -> np.ndarray:
        """Scores (0 to 1) of a table of features with one row for each document."""
        bins = [np.searchsorted(edges, column, side="right") for edges, column in zip(self.edges, measured.T)]
        total = np.full(len(measured), self.bias)
        for columns, table in self.tables:
            total += table[tuple(bins[c] for c in columns)]
        return 1 / (1 + np.exp(-total))


def train(measured: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the tables: single features first, then the pairs that explain most of what is left.

    Without rows, or with one label only, the score is that label's share everywhere.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in measured.T] if len(labels) else [
        np.empty(0)] * len(FEATURES)
    model = AdditiveModel(edges, [], float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    bins = [np.searchsorted(e, column, side="right") for e, column in zip(edges, measured.T)]
    total = np.full(len(labels), model.bias)

    def sums(columns: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        shape = tuple(len(edges[c]) + 1 for c in columns)
        cell = np.ravel_multi_index([bins[c] for c in columns], shape)
        score = 1 / (1 + np.exp(-total))
        size = int(np.prod(shape))
        return (np.bincount(cell, labels - score, size).reshape(shape), np.bincount(cell, score * (1 - score), size).reshape(shape))

    def boost(groups: list[tuple[int, ...]], leaves: int) -> None:
        tables = {columns: np.zeros(tuple(len(edges[c]) + 1 for c in columns)) for columns in groups}
        for _ in range(ROUNDS):
            for columns, table in tables.items():
                step = RATE * _tree(*sums(columns), leaves)
                table += step
                total[:] += step[tuple(bins[c] for c in columns)]
        model.tables.extend(tables.items())

    singles = range(len(edges))
    boost([(c,) for c in singles], 3)
    gains = {(a, b): float((g**2 / (w + 1)).sum()) for a in singles for b in singles if a < b for g, w in [sums((a, b))]}
    boost(sorted(gains, key=gains.get, reverse=True)[:PAIRS], 4)
    return model


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [measure(text) for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "measured"])


def _score(model: AdditiveModel):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            measured = np.array([measure(text) for text in texts], float).reshape(len(texts), len(FEATURES))
            yield batch.append_column("score", pa.array(model.scores(measured)))
    return score


def fit_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> AdditiveModel:
    """Train on at most ``max_rows`` labelled documents (``labels.quality``) that are not held out."""
    ship_package(spark)
    chosen = training_labels(labels, "quality", max_rows)
    docs = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    measured = docs.mapInArrow(_measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, measured array<double>")
    sample = measured.join(F.broadcast(chosen), "doc_id").toPandas()
    return train(np.array(sample["measured"].tolist(), float).reshape(-1, len(FEATURES)), sample["label"].to_numpy(float))


def score_quality(spark: SparkSession, docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier good) of every whole ``text``; null counts as empty.

    All rows and columns are kept; a column already named ``score`` is replaced.
    """
    ship_package(spark)
    docs = docs.drop("score")
    return docs.mapInArrow(_score(model), schema_with(docs, "score", DoubleType()))
