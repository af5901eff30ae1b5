"""Document fingerprints by winnowing.

Every run of ``GRAM`` code points is hashed; of each ``WINDOW`` consecutive hashes the smallest is
selected, the rightmost of equal ones. Any passage of ``GRAM + WINDOW - 1`` code points that two texts
share therefore gives them at least one selected hash in common, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from chatprep.llm.words import mix
from chatprep.session import ship_package

GRAM = 12
WINDOW = 8  # short, so that half of a text of a few dozen characters is still recognised
BLOCK_CHARS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


def _over_spans(values: np.ndarray, length: int, join) -> np.ndarray:
    """``join`` over each ``length`` consecutive values, from results over doubled spans.

    The last step joins two spans that may overlap; the result depends on nothing but the values.
    """
    span = 1
    while span * 2 <= length:
        values = join(values[:-span], values[span:])
        span *= 2
    rest = length - span
    return join(values[:-rest], values[rest:]) if rest else values


def _gram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """32-bit hashes of all runs of ``length`` code points."""
    return mix(_over_spans(codes.astype(np.uint64) + _BASE, length, lambda a, b: (a ^ (a >> np.uint64(29))) * _BASE + b)) >> np.uint64(32)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in code points, rising) and 32-bit hashes of the selected grams.

    A text shorter than a gram is one gram; a text with fewer grams than a window is one window. The
    empty text has none. Long texts are worked through in overlapping blocks with the same result.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    gram = min(gram, len(codes))
    n_grams = len(codes) - gram + 1
    if not len(codes):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    window = min(window, n_grams)
    chosen = []
    for start in range(0, n_grams - window + 1, BLOCK_CHARS):
        stop = min(start + BLOCK_CHARS + window - 1, n_grams)
        hashes = _gram_hashes(codes[start:stop + gram - 1], gram)
        places = np.arange(start, stop, dtype=np.uint64)
        # Hash above, inverted place below: the smallest key is the rightmost of the smallest hashes.
        chosen.append(_over_spans(hashes << np.uint64(32) | (_LOW - places), window, np.minimum))
    keys = np.concatenate(chosen)
    keys = keys[np.append(True, keys[1:] != keys[:-1])]  # places never fall, so repeats are neighbours
    return (_LOW - (keys & _LOW)).astype(np.int64), keys >> np.uint64(32)


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """Share of the smaller fingerprint's distinct hashes that the other one has too, from 0 to 1.

    Two empty fingerprints are alike (1); an empty one and another are not (0).
    """
    one, two = np.unique(one), np.unique(two)
    if not len(one) or not len(two):
        return float(len(one) == len(two))
    return len(np.intersect1d(one, two, assume_unique=True)) / min(len(one), len(two))


@lru_cache(maxsize=4)  # neighbouring rows often hold one text twice
def _winnowed(text: str) -> tuple[np.ndarray, np.ndarray]:
    return winnow(text)


def _written(text: str) -> str:
    places, hashes = _winnowed(text)
    return " ".join(map("%08x@%d".__mod__, zip(hashes.tolist(), places.tolist())))


def _fingerprints(columns: dict[str, str], alike: dict[str, tuple[str, str]]):
    used = [*dict.fromkeys([*columns, *(name for pair in alike.values() for name in pair)])]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part, prints, near = batch.slice(at, 100), {name: [] for name in columns}, {name: [] for name in alike}
                for row in zip(*[part.column(name).to_pylist() for name in used]):
                    texts = {name: text or "" for name, text in zip(used, row)}
                    for name, found in prints.items():
                        found.append(_written(texts[name]))
                    for name, (one, two) in alike.items():
                        near[name].append(likeness(_winnowed(texts[one])[1], _winnowed(texts[two])[1]))
                part = part.select([c for c in part.schema.names if c not in used])
                for name, values in prints.items():
                    part = part.append_column(columns[name], pa.array(values, pa.string()))
                for name, values in near.items():
                    part = part.append_column(name, pa.array(values, pa.float64()))
                yield part
    return add


def fingerprint_texts(spark: SparkSession, df: DataFrame, columns: dict[str, str], alike: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by their fingerprints; ``columns`` maps each text's name to the new name.

    A fingerprint lists the selected grams as ``hash@place`` in order of place. ``alike`` names columns to
    add with the likeness of two texts' fingerprints; its texts are dropped, too. Equal texts have equal
    fingerprints; null and empty texts have an empty one. All rows and other columns are kept, but for
    those that have a new column's name.
    """
    ship_package(spark)
    alike = alike or {}
    used = {*columns, *(name for pair in alike.values() for name in pair)}
    df = df.drop(*[name for name in (*columns.values(), *alike) if name not in used])
    kept = [f for f in df.schema.fields if f.name not in used]
    schema = StructType([*kept, *[StructField(name, StringType()) for name in columns.values()], *[StructField(name, DoubleType()) for name in alike]])
    return df.mapInArrow(_fingerprints(columns, alike), schema)
