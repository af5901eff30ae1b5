"""Token encoding and decoding through tables of distinct words.

For vocabularies whose tokens never span white space. Texts are split into words at white space; each
task keeps a table of the distinct words it has met, encodes a word when it first occurs, and joins the
ids back at each of its positions. Decoding joins ids with the vocabulary's table of pieces. Texts
are never shuffled: a table of all words of a corpus, joined by position, would move every word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType
from tokenizers import Tokenizer

from chatprep.llm.columns import schema_with
from chatprep.session import ship_package

VOCABULARY = "word_bpe_49k.json"
WORD_TABLE_ROWS = 600_000
ROWS_AT_ONCE = 500

# The white space of the vocabulary's split pattern. str.split() also splits at U+001C-001F.
_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizers JSON file at ``path``, by default the word-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _tokenizer(vocabulary: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(text: str) -> list[str]:
    return [w for w in _SPACE.split(text) if w] if _SEPARATORS.search(text) else text.split()


class _WordTable(dict):
    """Numbers the distinct words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _encode(vocabulary: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary)
        table, ids, starts = _WordTable(), np.empty(0, np.int32), np.zeros(1, np.int64)  # starts: of each word's ids
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                if len(table) > WORD_TABLE_ROWS:
                    table, ids, starts = _WordTable(), ids[:0], starts[:1]
                texts = [split_words(text or "") for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, texts)])
                words = np.fromiter(map(table.__getitem__, chain.from_iterable(texts)), np.int64, ends[-1])
                new = [coded.ids for coded in tokenizer.encode_batch_fast(
                    list(islice(table, len(starts) - 1, None)), add_special_tokens=False)]
                ids = np.concatenate([ids, np.fromiter(chain.from_iterable(new), np.int32)])
                starts = np.concatenate([starts, starts[-1] + np.cumsum([*map(len, new)], dtype=np.int64)])
                counts = starts[words + 1] - starts[words]
                before = np.append(0, np.cumsum(counts))
                places = np.arange(before[-1]) + np.repeat(starts[words] - before[:-1], counts)
                yield part.append_column("ids", pa.ListArray.from_arrays(before[ends].astype(np.int32), ids[places]))
    return encode


def _decode(vocabulary: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary)
        pieces = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.large_string())
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = part.column("ids")
                offsets = pc.subtract(pa.array(ids.offsets), ids.offsets[0])
                words = pa.ListArray.from_arrays(offsets, pieces.take(ids.flatten()))
                yield part.append_column("decoded", pc.fill_null(pc.binary_join(words, pa.scalar(" ", pa.large_string())), "").cast(pa.string()))
    return decode


def encode_texts(spark: SparkSession, df: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``ids``, the token ids of each whole ``text``, as the vocabulary's tokenizer gives them.

    Special tokens are added nowhere but recognized where a text spells them. Null and empty texts get
    an empty array. All rows and columns are kept; a column already named ``ids`` is replaced.
    """
    ship_package(spark)
    df = df.drop("ids")
    return df.mapInArrow(_encode(vocabulary), schema_with(df, "ids", ArrayType(IntegerType())))


def decode_ids(spark: SparkSession, df: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the pieces of each row's ``ids`` joined by spaces, special tokens included.

    The vocabulary defines no other decoder, so word-end marks stay. Null and empty arrays give an
    empty text. All rows and columns are kept; a column already named ``decoded`` is replaced.
    """
    ship_package(spark)
    df = df.drop("decoded")
    return df.mapInArrow(_decode(vocabulary), schema_with(df, "decoded", StringType()))
