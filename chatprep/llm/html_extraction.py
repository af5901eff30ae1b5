"""Main text of web pages from a recurrent block labeller.

A page is read as a sequence of text blocks. Each block becomes a vector of hashed element names on its
path, hashed words and a few measures; a bidirectional LSTM reads the sequence and labels every block
as main text or not with the whole page as context. The labeller is trained on invented pages that
cover common layouts; it is small, so training takes seconds and happens once in a process.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from chatprep.llm.columns import schema_with, slices_by_bytes
from chatprep.llm.html_blocks import Block, read_blocks
from chatprep.llm.words import hash_words
from chatprep.session import ship_package

PATH_SLOTS, WORD_SLOTS, MEASURES = 128, 32, 6
WIDTH = PATH_SLOTS + WORD_SLOTS + MEASURES
UNITS = 12
BLOCKS_AT_ONCE = 1 << 14  # of padded pages; a longer page is labelled alone
_ENDS = (".", "!", "?", "…", "。")


@lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH_SLOTS, np.float32)
    out[[zlib.crc32(part.encode("utf-8", "replace")) % PATH_SLOTS for part in path]] = 1
    return out


def vectorize(pages: list[list[Block]]) -> list[np.ndarray]:
    """For each page, one row for each block."""
    blocks = [block for page in pages for block in page]
    if not blocks:
        return [np.zeros((0, WIDTH), np.float32) for _ in pages]
    words, offsets = hash_words(pa.array([block.text for block in blocks], pa.large_string()))
    counts = np.diff(offsets)
    slots = np.repeat(np.arange(len(blocks)) * WORD_SLOTS, counts) + (words % np.uint64(WORD_SLOTS)).astype(np.int64)
    bags = np.bincount(slots, minlength=len(blocks) * WORD_SLOTS).reshape(-1, WORD_SLOTS) / np.maximum(counts, 1)[:, None]
    measures = [(1, np.log1p(len(block.text)) / 5, block.linked, block.text.endswith(_ENDS), len(block.path) / 10, count < 4)
                for block, count in zip(blocks, counts.tolist())]
    rows = np.concatenate([np.stack([_path_vector(block.path) for block in blocks]), bags, np.array(measures)], axis=1).astype(np.float32)
    return np.split(rows, np.cumsum([len(page) for page in pages])[:-1])


class BlockLabeller:
    """Bidirectional LSTM with one logistic output for each block."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)

        def matrix(rows: int, columns: int) -> np.ndarray:
            return (rng.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)

        self.weights = {"out": matrix(2 * UNITS + WIDTH, 1) * 0.1}
        for way in ("forward", "backward"):
            self.weights[way] = matrix(WIDTH + UNITS, 4 * UNITS)

    @staticmethod
    def _turned(lengths: np.ndarray, steps: int) -> np.ndarray:
        """For each step and page, the step that it has when the page is read backward."""
        step = np.arange(steps)[:, None]
        return np.where(step < lengths, lengths - 1 - step, step)

    def _run(self, x: np.ndarray, weights: np.ndarray, trace: list | None = None) -> np.ndarray:
        steps, pages, _ = x.shape
        gates_x = x @ weights[:WIDTH]
        state, cell = np.zeros((2, pages, UNITS), np.float32)
        out = np.zeros((steps, pages, UNITS), np.float32)
        for t in range(steps):
            gates = gates_x[t] + state @ weights[WIDTH:]
            take, keep, show = np.split(1 / (1 + np.exp(-gates[:, :3 * UNITS])), 3, axis=1)
            new = np.tanh(gates[:, 3 * UNITS:])
            before, earlier = cell, state
            cell = keep * cell + take * new
            state = show * np.tanh(cell)
            out[t] = state
            if trace is not None:
                trace.append((take, keep, show, new, before, cell, earlier))
        return out

    def _back(self, x: np.ndarray, weights: np.ndarray, trace: list, slope_out: np.ndarray) -> np.ndarray:
        """Gradient of the weights from the slopes of the outputs, through time."""
        slope = np.zeros_like(weights)
        slope_state, slope_cell = np.zeros_like(slope_out[0]), np.zeros_like(slope_out[0])
        for t in reversed(range(len(x))):
            take, keep, show, new, before, cell, earlier = trace[t]
            slope_state = slope_state + slope_out[t]
            squashed = np.tanh(cell)
            slope_cell = slope_cell + slope_state * show * (1 - squashed**2)
            gates = np.concatenate([slope_cell * new * take * (1 - take), slope_cell * before * keep * (1 - keep),
                                    slope_state * squashed * show * (1 - show), slope_cell * take * (1 - new**2)], axis=1)
            slope[:WIDTH] += x[t].T @ gates
            slope[WIDTH:] += earlier.T @ gates
            slope_state, slope_cell = gates @ weights[WIDTH:].T, slope_cell * keep
        return slope

    def _batch(self, pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(page) for page in pages])
        x = np.zeros((lengths.max(), len(pages), WIDTH), np.float32)
        for i, page in enumerate(pages):
            x[:len(page), i] = page
        return x, lengths

    def _context(self, x, lengths, traces=(None, None)):
        turned, columns = self._turned(lengths, len(x)), np.arange(x.shape[1])
        ahead = self._run(x, self.weights["forward"], traces[0])
        behind = self._run(x[turned, columns], self.weights["backward"], traces[1])[turned, columns]
        seen = np.concatenate([ahead, behind, x], axis=2)
        return seen, 1 / (1 + np.exp(-(seen @ self.weights["out"])[:, :, 0]))

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, how likely each of its blocks is main text."""
        out = [np.zeros(0, np.float32)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if len(page)), key=lambda i: len(pages[i]))
        while order:
            # Longest first; the pages after it are padded to its length.
            at_once = max(1, BLOCKS_AT_ONCE // len(pages[order[-1]]))
            chosen, order = order[-at_once:], order[:-at_once]
            x, lengths = self._batch([pages[i] for i in chosen])
            _, chance = self._context(x, lengths)
            for column, i in enumerate(chosen):
                out[i] = chance[:lengths[column], column]
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 12, rate: float = 0.01) -> BlockLabeller:
        rng = np.random.default_rng(1)
        speed = {k: np.zeros_like(w) for k, w in self.weights.items()}
        power = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), 16):
                chosen = order[at:at + 16]
                x, lengths = self._batch([pages[i] for i in chosen])
                wanted = np.zeros(x.shape[:2], np.float32)
                for column, i in enumerate(chosen):
                    wanted[:lengths[column], column] = labels[i]
                traces = ([], [])
                seen, chance = self._context(x, lengths, traces)
                error = np.where(np.arange(len(x))[:, None] < lengths, chance - wanted, 0)[:, :, None] / lengths.sum()
                slopes = {"out": np.einsum("tpk,tpo->ko", seen, error)}
                back = error @ self.weights["out"].T
                turned, columns = self._turned(lengths, len(x)), np.arange(x.shape[1])
                slopes["forward"] = self._back(x, self.weights["forward"], traces[0], back[:, :, :UNITS])
                slopes["backward"] = self._back(x[turned, columns], self.weights["backward"], traces[1],
                                                back[:, :, UNITS:2 * UNITS][turned, columns])
                step += 1
                for k, slope in slopes.items():
                    speed[k] = 0.9 * speed[k] + 0.1 * slope
                    power[k] = 0.99 * power[k] + 0.01 * slope**2
                    self.weights[k] -= (rate * speed[k] / (1 - 0.9**step) / (np.sqrt(power[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
        return self


# Layouts of the invented training pages: elements around main text, and around everything else.
_MAIN = ["article", "main", "main/article", 'div class="content"', 'div id="main-content"', 'div class="post-body"', 'div class="entry-content"',
         'section class="story"', 'div class="article-text"', 'div role="main"', 'div id="content"/div class="text"', ""]
_TOP = ["nav", 'div class="menu"', "header", 'header/nav', 'div id="header"', 'ul class="breadcrumbs"', 'div class="topbar"', 'div class="navigation"',
        'div class="cookie-notice"', 'div class="banner"', 'div class="ad"', 'div class="notice"', 'form class="search"', 'div role="navigation"']
_INNER = ["aside", 'div class="ad"', 'div class="advert"', 'div class="share"', 'div class="related"', 'form class="newsletter"', 'figure class="promo"',
          'div class="advertisement"', 'div class="sponsored"', "form"]
_BOTTOM = ["footer", 'div id="footer"', 'section class="comments"', 'div id="comments"/div class="comment"', 'aside class="sidebar"', 'div class="sidebar"',
           'div class="related"', 'div class="ad"', 'div class="copyright"', 'form class="subscribe"', 'ol class="comment-list"', 'div class="cookie-consent"',
           'div class="popup"', 'div class="widget"', 'div role="contentinfo"', 'section id="reader-comments"/article class="comment"']
_HINTS = "cookie cookies accept subscribe newsletter login search menu home contact privacy copyright rights reserved reply comment share advertisement".split()
_MARK = "\ue000"  # a private character that marks main text in an invented page


def _invented_page(rng: random.Random) -> str:
    def words(count: int, hints: float = 0.0) -> str:
        return " ".join(rng.choice(_HINTS) if rng.random() < hints else "".join(rng.choices("aeinorsthldu", k=rng.randint(2, 9))) for _ in range(count))

    def inside(layout: str, content: str) -> str:
        parts = [part for part in layout.split("/") if part]
        return "".join(f"<{part}>" for part in parts) + content + "".join(f"</{part.split()[0]}>" for part in reversed(parts))

    def other(layouts: list[str]) -> str:
        layout = rng.choice(layouts)
        if "comment" in layout or rng.random() < 0.4:
            tag = rng.choice(["p", "div", "span"])
            text = "".join(f"<{tag}>{words(rng.randint(2, 50), 0.1)}.</{tag}>" for _ in range(rng.randint(1, 5)))
        elif rng.random() < 0.7:
            text = "<ul>" + "".join(f'<li><a href="/">{words(rng.randint(1, 3), 0.2)}</a></li>' for _ in range(rng.randint(2, 8))) + "</ul>"
        else:
            text = words(rng.randint(2, 20), 0.3) + rng.choice(["", "."])
        return inside(layout, text)

    title = words(rng.randint(3, 10))
    body = [f"<h1>{_MARK}{title}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice([1, 2, 4, 8, 16])):
        tag = rng.choice(["p"] * 8 + ["h2", "h3", "blockquote", "pre", "div", "ul/li", "ol/li", "table/tr/td", "figure/figcaption", ""])
        body.append(inside(tag, f"{_MARK}{words(rng.choice([1, 3, 10, 40, 80]))}{rng.choice(['.', '.', '.', ''])}") + ("<br><p>" if not tag else ""))
        if rng.random() < 0.08:
            body.append(other(_INNER))
    top = "".join(other(_TOP) for _ in range(rng.randint(0, 3)))
    bottom = "".join(other(_BOTTOM) for _ in range(rng.randint(0, 3)))
    main = inside(rng.choice(_MAIN), "".join(body) + (other(_BOTTOM) if rng.random() < 0.1 else ""))
    page = inside(rng.choice(["", "", 'div class="wrapper"', 'div id="page"', 'div class="container"']), top + main + bottom)
    return f"<html><head><title>{title}</title></head><body>{page}</body></html>"


@lru_cache(maxsize=2)
def trained_labeller(pages: int = 1200, seed: int = 3) -> BlockLabeller:
    """A labeller fitted on invented pages; the same arguments give the same weights."""
    rng = random.Random(seed)
    invented = [read_blocks(_invented_page(rng)) for _ in range(pages)]
    labels = [np.array([_MARK in block.text for block in blocks], np.float32) for blocks in invented]
    for block in (block for blocks in invented for block in blocks):
        block.text = block.text.replace(_MARK, "")
    return BlockLabeller().fit(vectorize(invented), labels)


def _extract(labeller: BlockLabeller):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "html"):
                pages = [read_blocks(html) for html in part.column("html").to_pylist()]
                chances = labeller.label(vectorize(pages))
                texts = ["\n\n".join(block.text for block, chance in zip(blocks, own) if chance >= 0.5) for blocks, own in zip(pages, chances)]
                yield part.drop_columns(["html"]).append_column("text", pa.array(texts, pa.string()))
    return extract


def extract_main_text(spark: SparkSession, pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """Replace each page's ``html`` by its main ``text``.

    The text joins the blocks labelled as main text in page order by empty lines; each block has its
    white space normalized and its character references decoded. It is empty for null and empty
    pages and for pages without main text. All rows and other columns are kept; a column already
    named ``text`` is replaced.
    """
    ship_package(spark)
    pages = pages.drop("text")
    return pages.mapInArrow(_extract(labeller or trained_labeller()), schema_with(pages.drop("html"), "text", StringType()))
