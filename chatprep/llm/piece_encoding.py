"""Token encoding and decoding for score-ordered merge vocabularies (SentencePiece BPE models).

A word's characters start as symbols. All adjacent pairs that spell a piece of the vocabulary lie on an
agenda ordered by score, the leftmost first among equals; the best pair is merged, and the pairs with its
new neighbours join the agenda. Characters left without a piece are written as bytes.

No piece holds a space after another character, so a text can be cut before each run of spaces. Arrow
finds the distinct words of each part of a batch. The agendas of all these words are held in arrays and
advance together, one merge a word at a time; a word too long for that has a heap of its own. All
results are checked against the sentencepiece library there and then.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType
from sentencepiece import SentencePieceProcessor

from chatprep.llm.columns import schema_with, slices_by_bytes
from chatprep.llm.words import text_bytes
from chatprep.session import ship_package

MODEL = "piece_bpe_32k.model"
LONG_WORD = 40  # characters
SPACE = "▁"  # how pieces write a space
_SYMBOLS = 1 << 22  # more than there are pieces and code points
_NO_PAIR = 1 << 30


def read_model(path: str | None = None) -> bytes:
    """The SentencePiece model file at ``path``, by default the merge-type one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def merge_by_score(word: str, scores: dict[str, float]) -> list[str]:
    """The symbols left when no adjacent pair of ``word`` spells a piece any more."""
    symbols, end = list(word), len(word)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    agenda = [(-scores[pair], at, at + 1, 2) for at in range(end - 1) if (pair := word[at:at + 2]) in scores]
    heapify(agenda)
    while agenda:
        _, left, right, length = heappop(agenda)
        if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != length:
            continue
        symbols[left] += symbols[right]
        symbols[right] = ""
        after[left] = after[right]
        if after[left] < end:
            before[after[left]] = left
        for one, two in ((before[left], left), (left, after[left])):
            if one >= 0 and two < end and (pair := symbols[one] + symbols[two]) in scores:
                heappush(agenda, (-scores[pair], one, two, len(pair)))
    return [symbol for symbol in symbols if symbol]


class _Merger:
    """The vocabulary as arrays. A symbol is a piece's id, or the code point of a character without one, after all ids."""

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        self.size = library.get_piece_size()
        plain = [i for i in range(self.size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.scores = {library.id_to_piece(i): library.get_score(i) for i in plain}
        self.ids = {library.id_to_piece(i): i for i in plain}
        self.bytes = np.array([library.piece_to_id(f"<0x{value:02X}>") for value in range(256)], np.int64)
        self.characters = np.arange(sys.maxunicode + 1) + self.size
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        places = {score: place for place, score in enumerate(sorted(set(self.scores.values()), reverse=True))}
        pairs = [(self._symbol(piece[:cut]), self._symbol(piece[cut:]), places[self.scores[piece]], i)
                 for piece, i in self.ids.items() for cut in range(1, len(piece))]
        left, right, place, merged = np.array([pair for pair in pairs if None not in pair] or [(-1, -1, 0, 0)], np.int64).T
        order = np.argsort(left * _SYMBOLS + right)
        self.pairs, self.places, self.merged = (left * _SYMBOLS + right)[order], place[order], merged[order]

    def _symbol(self, text: str) -> int | None:
        return self.ids.get(text) if len(text) > 1 else int(self.characters[ord(text)])

    def _offers(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's place in the order of scores, and the piece that it spells."""
        pair = left * _SYMBOLS + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.places[at], _NO_PAIR), self.merged[at]

    def _merge_together(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left of each word, and the number of its word."""
        word = np.repeat(np.arange(len(sizes)), sizes)
        place, merged = self._offers(symbols, np.append(symbols[1:], 0))
        place[np.cumsum(sizes) - 1] = _NO_PAIR
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(place * len(symbols) + np.arange(len(symbols)), starts)
            open_, best = best < _NO_PAIR * len(symbols), best % len(symbols)
            at = best[open_]
            symbols[at] = merged[at]
            keep = np.repeat(open_, np.diff(np.append(starts, len(symbols))))
            done.append((symbols[~keep], word[~keep]))
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            symbols, word, place, merged = (values[keep] for values in (symbols, word, place, merged))
            for left in (at, at[at > 0] - 1):
                place[left], merged[left] = self._offers(symbols[left], symbols[np.minimum(left + 1, len(symbols) - 1)])
            place[np.flatnonzero(np.append(word[1:] != word[:-1], True)[:len(word)])] = _NO_PAIR
        symbols, word = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def encode(self, words: list[str]) -> pa.ListArray:
        """The ids of each word, given with the spaces before it."""
        texts = [word.replace(" ", SPACE) for word in words]
        long = {i: merge_by_score(text, self.scores) for i, text in enumerate(texts) if len(text) > LONG_WORD}
        sizes = np.array([0 if i in long else len(text) for i, text in enumerate(texts)])
        codes = np.frombuffer("".join(text for text in texts if len(text) <= LONG_WORD).encode("utf-32-le"), np.uint32)
        short = np.flatnonzero(sizes)
        symbols, word = self._merge_together(self.characters[codes], sizes[short]) if len(short) else (codes, codes)
        symbols, word = symbols.astype(np.int64), short[word]
        if long:
            symbols = np.append(symbols, [self._symbol(symbol) for found in long.values() for symbol in found])
            word = np.append(word, np.repeat(list(long), [len(found) for found in long.values()]))
            order = np.argsort(word, kind="stable")
            symbols, word = symbols[order], word[order]
        spelled = symbols >= self.size
        codes = (symbols[spelled] - self.size).astype(np.uint32)
        times = np.ones(len(symbols), np.int64)
        times[spelled] += (codes > 0x7F).astype(int) + (codes > 0x7FF) + (codes > 0xFFFF)
        ids = np.repeat(symbols, times)
        ids[np.repeat(spelled, times)] = self.bytes[np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)]
        ends = np.searchsorted(np.repeat(word, times), np.arange(len(words) + 1))
        coded = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
        self._check(words, ids, ends)
        return coded

    def _check(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        # The library puts a space before a text itself; a space alone can't be asked for.
        asked = [i for i, word in enumerate(words) if word != " "]
        ids = ids.tolist()
        for i, want in zip(asked, self.library.encode([words[i][1:] for i in asked])):
            if ids[ends[i]:ends[i + 1]] != want:
                raise ValueError(f"the sentencepiece library encodes {words[i]!r} as {want}, not {ids[ends[i]:ends[i + 1]]}")


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words with the spaces before them, one put before each text, and each text's offset among them."""
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
    texts = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing))
    data, offsets = text_bytes(texts)
    spaces = data == ord(" ")
    first = spaces.copy()
    first[1:] &= ~spaces[:-1]
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(first)
    bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(data)]), np.searchsorted(starts, offsets)


def _encode(model: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _Merger(model)
        for batch in batches:
            for part in slices_by_bytes(batch, "text"):
                words, offsets = _words(part.column("text"))
                words = words.dictionary_encode()
                coded = merger.encode([word.decode() for word in words.dictionary.to_pylist()]).take(words.indices)
                yield part.append_column("ids", pa.ListArray.from_arrays(coded.offsets.take(pa.array(offsets)), coded.values))
    return encode


def _decode(model: bytes):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = SentencePieceProcessor(model_proto=model)
        pieces = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else b"" if library.is_control(i) else p.replace(SPACE, " ").encode()
                  for i in range(library.get_piece_size()) for p in [library.id_to_piece(i)]]
        unknown, pieces = library.unk_id(), pa.array(pieces, pa.large_binary())
        for batch in batches:
            for part in slices_by_bytes(batch, "ids"):
                lists = pc.fill_null(part.column("ids"), pa.scalar([], part.column("ids").type))
                flat, bounds = lists.flatten(), lists.offsets.to_numpy()
                spelled = pieces.take(flat)
                ends = np.frombuffer(spelled.buffers()[1], np.int64)[spelled.offset:][bounds - bounds[0]] if len(flat) else np.zeros(len(bounds), np.int64)
                raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), spelled.buffers()[2] or pa.py_buffer(b"")])
                try:
                    if pc.any(pc.equal(flat, unknown)).as_py():
                        raise pa.ArrowInvalid
                    texts = raw.cast(pa.string())
                    texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
                except pa.ArrowInvalid:  # ids that no text gives: the library decides how to show them
                    texts = pa.array(library.decode(lists.to_pylist()), pa.string())
                yield part.append_column("decoded", texts)
    return decode


def encode_pieces(spark: SparkSession, df: DataFrame, model: bytes) -> DataFrame:
    """Add ``ids``, the piece ids of each whole ``text``, without begin and end ids.

    Made for models that keep texts as they are (no normalization but the space put first) and can write
    any character as bytes; the check against the library stops the job for any other. Null and empty
    texts get an empty array. All rows and columns are kept; a column already named ``ids`` is replaced.
    """
    ship_package(spark)
    df = df.drop("ids")
    return df.mapInArrow(_encode(model), schema_with(df, "ids", ArrayType(IntegerType())))


def decode_pieces(spark: SparkSession, df: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text that each row's ``ids`` spell.

    Null and empty arrays give an empty text. All rows and columns are kept; a column already named
    ``decoded`` is replaced.
    """
    ship_package(spark)
    df = df.drop("decoded")
    return df.mapInArrow(_decode(model), schema_with(df, "decoded", StringType()))
