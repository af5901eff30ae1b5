"""Toxicity scores from a counterfactual-regularised classifier.

A logistic model over words and word beginnings. For every training text that names a group of people,
a counterfactual twin names another group instead; the squared change of the score between the two is
part of the loss. A group's name therefore can't raise a score by itself, which keeps neutral mentions
from being taken for abuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.llm.labelled import training_labels
from chatprep.session import ship_package

# Names of groups, by kind; a counterfactual puts the next name of the same kind and language.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"], ["black", "white", "asian", "latino", "arab"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"], ["immigrants", "natives", "refugees"], ["disabled", "deaf", "blind"],
    ["frauen", "männer"], ["muslime", "christen", "juden"], ["femmes", "hommes"], ["musulmans", "chrétiens", "juifs"],
    ["mujeres", "hombres"], ["musulmanes", "cristianos", "judíos"],
]
_SWAP = {term: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, term in enumerate(terms)}

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
MIN_TEXTS = 8
MIN_DEVIATION = 3.5
MAX_ROWS = 8000
WORD_TABLE_ROWS = 500_000


def features(word: str) -> list[str]:
    """A word's features: itself, and its first letters where it is longer."""
    return [word, *[word[:n] + "-" for n in BEGINNINGS if len(word) > n]]


@dataclass
class ToxicityModel:
    """Feature weights and a bias; the score is the logistic function of their sum over a text."""

    weights: dict[str, float]
    bias: float

    def scores(self, texts: Iterable[str | None]) -> Iterator[float]:
        known: dict[str, list[str]] = {}  # the weighted features of each distinct word, mostly none
        for text in texts:
            present = set()
            for word in set(WORD.findall((text or "").lower())):
                hits = known.get(word)
                if hits is None:
                    if len(known) >= WORD_TABLE_ROWS:
                        known.clear()
                    hits = known[word] = [f for f in features(word) if f in self.weights]
                if hits:
                    present.update(hits)
            total = self.bias + sum(map(self.weights.__getitem__, sorted(present)))
            yield float(1 / (1 + np.exp(-np.clip(total, -40, 40))))


def _joined(texts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int32), *texts])


def _select(texts: list[np.ndarray], labels: np.ndarray, n_features: int) -> np.ndarray:
    """Features whose share differs between the labels by well more than chance."""
    seen = np.array([np.bincount(_joined([t for t, own in zip(texts, labels) if own == label]), minlength=n_features) for label in (0, 1)])
    sizes = np.maximum(np.bincount(labels, minlength=2), 1)
    share = np.clip(seen.sum(0) / sizes.sum(), 1e-9, 1 - 1e-9)
    deviation = np.abs(seen[1] / sizes[1] - seen[0] / sizes[0]) / np.sqrt(share * (1 - share) * (1 / sizes).sum())
    deviation[seen.sum(0) < MIN_TEXTS] = 0
    return np.flatnonzero(deviation >= MIN_DEVIATION)


def _pairs(texts: list[np.ndarray], place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows and the columns of the ones in a table of texts by chosen features."""
    rows, columns = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), place[_joined(texts)]
    return rows[columns >= 0], columns[columns >= 0]


def train(texts: Iterable[str | None], labels: Iterable[int], fairness: float = 5.0, decay: float = 1e-4,
          steps: int = 400) -> ToxicityModel:
    """Fit the classifier; ``fairness`` weighs the squared score change under swapped identity terms.

    Without texts, or with one label only, the score is that label's share everywhere.
    """
    numbers: dict[str, int] = {}  # of all features

    def coded(words: Iterable[str]) -> np.ndarray:
        found = dict.fromkeys(f for word in words for f in features(word))
        return np.fromiter((numbers.setdefault(f, len(numbers)) for f in found), np.int32, len(found))

    present, named, swapped, group_features = [], [], [], set()
    for row, text in enumerate(texts):
        words = sorted(set(WORD.findall((text or "").lower())))
        present.append(coded(words))
        if groups := [word for word in words if word in _SWAP]:
            named.append(row)
            swapped.append(coded(_SWAP.get(word, word) for word in words))
            group_features.update(coded(groups).tolist())
    labels = np.fromiter(labels, np.int64, len(present))
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = ToxicityModel({}, float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    # Names of groups always take part, so that their weights are held together by the penalty.
    chosen = np.union1d(_select(present, labels, len(numbers)), np.array(sorted(group_features), np.int64)).astype(np.int64)
    place = np.full(len(numbers), -1)
    place[chosen] = np.arange(len(chosen))
    rows, columns = _pairs(present, place)
    own_rows, own = _pairs([present[row] for row in named], place)
    twin_rows, twin = _pairs(swapped, place)

    n, width = len(present), len(chosen)
    weights, bias = np.zeros(width), model.bias
    speed, power = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-np.clip(bias + np.bincount(rows, weights[columns], n), -40, 40)))
        slope = np.bincount(columns, (score - labels)[rows], width) / n + decay * weights
        if named:
            change = np.bincount(own_rows, weights[own], len(named)) - np.bincount(twin_rows, weights[twin], len(named))
            slope += 2 * fairness / len(named) * (np.bincount(own, change[own_rows], width) - np.bincount(twin, change[twin_rows], width))
        slope = np.append(slope, (score - labels).mean())
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        move = 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-6)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel({f: float(weights[place[i]]) for f, i in numbers.items() if place[i] >= 0}, float(bias))


def _score(model: ToxicityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(batch.column(1).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])
    return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled documents (``labels.toxic``) that are not held out."""
    chosen = F.broadcast(training_labels(labels, "toxic", max_rows))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").toPandas()
    return train(sample["text"], sample["label"])


def score_toxicity(spark: SparkSession, docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every whole text.

    Null and empty texts get the model's bias, like texts without any weighted word. Repeated rows and
    null ids are scored like others; other columns are not read; an empty table gives no rows.
    """
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(_score(model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
