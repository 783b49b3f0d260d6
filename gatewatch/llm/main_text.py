"""The main text of web pages, found by a recurrent labeller of text blocks.

A page is read as a sequence of blocks: runs of text between block-level
tags.  Each block is a vector of the tags and class names around it and of
its words, hashed to fixed widths.  A bidirectional LSTM, written in numpy,
reads the whole sequence and says of every block whether it belongs to the
article.

The labels it learns from come with the layout: texts of sampled pages are
set into page frames of many styles, whose parts are known to be article or
not.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.llm.common import hashed_sample

BREAKING = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead title tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: What follows a tag's name.  Quotes count only where a value begins, as browsers read them.
ATTRIBUTES = r"""(?:[\s/]+|[^\s/>][^\s/>=]*(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)?)?)*+"""
#: Comments, elements without text of the page and tags.  Of these elements only an svg can close itself.
TOKEN = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))|<svg(?=[\s/]){ATTRIBUTES}(?<=/)>"""
    r"""|<(script|style|template|noscript|svg|iframe|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"""
    rf"""|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})>|<(?:[!?]|/(?![a-z]))[^>]*>""", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

PATH_WIDTH, WORD_WIDTH, HIDDEN = 96, 32, 24


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  # tags and class names around the text, outermost first


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, character references decoded and white space reduced to single spaces."""
    found, parts, open_ = [], [], []

    def close() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            found.append(Block(text, tuple(name for _, names in open_ for name in names)))
        parts.clear()

    at = 0
    for token in TOKEN.finditer(page):
        parts.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag in BREAKING:
            close()
        elif tag == "br":
            parts.append(" ")
        if not tag or tag in EMPTY:
            continue
        # A paragraph or list item ends where the next one begins.
        depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
        if depth is not None and (token[2] or tag in ("p", "li") and depth >= len(open_) - 3):
            del open_[depth:]
        if not token[2]:
            names = " ".join(x for groups in NAMES.findall(token[4]) for x in groups)
            open_.append((tag, [tag, *re.findall(r"[a-z]+", names.lower())]))
    parts.append(page[at:])
    close()
    return found


def features(page: list[Block]) -> np.ndarray:
    """One row per block: its path and words, hashed, and a few measures of its text."""
    out = np.zeros((len(page), PATH_WIDTH + WORD_WIDTH + 3), dtype=np.float32)
    for row, block in zip(out, page):
        for name in block.path:
            row[zlib.crc32(name.encode()) % PATH_WIDTH] = 1
        words = block.text.split(" ")
        hashes = np.fromiter((zlib.crc32(word.encode("utf-8", "replace")) for word in words), np.int64, len(words))
        counts = np.bincount(hashes % WORD_WIDTH, minlength=WORD_WIDTH)
        row[PATH_WIDTH:-3] = counts / np.sqrt((counts ** 2).sum())
        row[-3:] = np.log1p(len(words)) / 5, block.text.endswith((".", "!", "?")), "a" in block.path
    return out


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        width = PATH_WIDTH + WORD_WIDTH + 3
        normal = lambda *shape: (rng.normal(size=shape) * 0.1).astype(np.float32)
        self.weights = [normal(width + HIDDEN + 1, 4 * HIDDEN), normal(width + HIDDEN + 1, 4 * HIDDEN), normal(2 * HIDDEN + 1)]
        for gates in self.weights[:2]:
            gates[-1, HIDDEN:2 * HIDDEN] = 1  # remember at first

    @staticmethod
    def _read(gates: np.ndarray, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction; ``x`` is steps x pages x width, ``real`` marks steps that aren't padding."""
        ready = x @ gates[:x.shape[2]] + gates[-1]
        h = c = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
        states, trace = np.empty((*x.shape[:2], HIDDEN), dtype=np.float32), []
        for t in range(len(x)):
            z = ready[t] + h @ gates[x.shape[2]:-1]
            sigmoid = 1 / (1 + np.exp(-z[:, :3 * HIDDEN]))
            i, f, o = np.split(sigmoid, 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN:])
            before, was = h, c
            c = (f * c + i * g) * real[t]
            h = o * np.tanh(c) * real[t]
            states[t] = h
            trace.append((before, was, i, f, o, g, c))
        return states, trace

    def _outputs(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, tuple]:
        ahead, first = self._read(self.weights[0], x, real)
        back, second = self._read(self.weights[1], x[::-1], real[::-1])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return 1 / (1 + np.exp(-(both @ self.weights[2][:-1] + self.weights[2][-1]))), (both, first, second)

    @staticmethod
    def _slope(gates: np.ndarray, x: np.ndarray, real: np.ndarray, trace: list, into: np.ndarray) -> np.ndarray:
        """Backpropagation through time; ``into`` is the loss's slope by the states."""
        slope = np.zeros_like(gates)
        dh = dc = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
        for t in range(len(x) - 1, -1, -1):
            before, was, i, f, o, g, c = trace[t]
            dh = (dh + into[t]) * real[t]
            tanh = np.tanh(c)
            dc = (dc + dh * o * (1 - tanh ** 2)) * real[t]
            dz = np.concatenate([dc * g * i * (1 - i), dc * was * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
            slope[:x.shape[2]] += x[t].T @ dz
            slope[x.shape[2]:-1] += before.T @ dz
            slope[-1] += dz.sum(axis=0)
            dh, dc = dz @ gates[x.shape[2]:-1].T, dc * f
        return slope

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 8, rate: float = 0.01, seed: int = 0) -> None:
        """Adam on the cross-entropy of all blocks."""
        rng = np.random.default_rng(seed)
        means, squares, step = [0.0] * 3, [0.0] * 3, 0
        for _ in range(rounds):
            for batch in np.array_split(rng.permutation(len(pages)), -(-len(pages) // 32)):
                x, real = _padded([pages[i] for i in batch])
                y, _ = _padded([labels[i][:, None] for i in batch])
                chances, (both, first, second) = self._outputs(x, real)
                error = (chances - y[:, :, 0]) * real[:, :, 0] / real.sum()
                into = error[:, :, None] * self.weights[2][:-1]
                slopes = [self._slope(self.weights[0], x, real, first, into[:, :, :HIDDEN]),
                          self._slope(self.weights[1], x[::-1], real[::-1], second, into[::-1, :, HIDDEN:]),
                          np.append(np.tensordot(error, both, 2), error.sum())]
                step += 1
                for k, slope in enumerate(slopes):
                    means[k] = 0.9 * means[k] + 0.1 * slope
                    squares[k] = 0.99 * squares[k] + 0.01 * slope ** 2
                    self.weights[k] -= (rate * means[k] / (1 - 0.9 ** step) / (np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-6)
                                        ).astype(np.float32)

    def article(self, pages: list[list[Block]]) -> list[list[str]]:
        """The texts of each page's article blocks."""
        out: list[list[str]] = [[] for _ in pages]
        order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
        while order:
            # Pages of similar length are read together, so that little is padding.
            longest = len(pages[order[-1]])
            count = max(1, min(64, 20_000 // longest))
            batch, order = order[-count:], order[:-count]
            chances, _ = self._outputs(*_padded([features(pages[i]) for i in batch]))
            for column, i in enumerate(batch):
                out[i] = [block.text for block, chance in zip(pages[i], chances[:, column]) if chance >= 0.5]
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), dtype=np.float32)
    real = np.zeros((*x.shape[:2], 1), dtype=np.float32)
    for column, page in enumerate(pages):
        x[:len(page), column] = page
        real[:len(page), column] = 1
    return x, real


#: Elements that hold an article, and those around or inside it that don't belong to it.
ARTICLES = ("article", "main", 'div class="content"', 'div class="post-body"', 'div id="article"', 'div class="entry-content"',
            'section class="story"', 'div class="main-text"', 'td class="content"', "div", "section", "")
BEFORE = ("nav", "header", 'div class="menu"', 'ul class="navigation"', 'div id="header"', 'div class="cookie-notice"',
          'div class="breadcrumb"', 'div class="ad"', 'div class="banner"', 'div class="notice"', 'form class="search"', 'div role="navigation"')
AFTER = ("footer", "aside", 'div class="sidebar"', 'div id="footer"', 'div class="ad"', 'div class="advert"', 'div class="related"',
         'section class="comments"', 'div id="comments"', 'div class="comment"', 'form class="newsletter"', "form", 'div class="share"',
         'div class="copyright"', 'div class="popup"')


def framed_page(texts: list[str], rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """The texts as an article in a page frame drawn at random, and which blocks are the article."""
    short = lambda: " ".join(rng.choice(texts).split()[:rng.integers(1, 12)])
    whole = lambda: texts[rng.integers(len(texts))]

    def part(element: str, article: bool) -> str:
        inside = [f"<{tag}>{html.escape(text)}</{tag}>" for tag, text in (
            [(rng.choice(["h1", "h2"]), short())] * int(rng.integers(2))
            + [(rng.choice(["p", "p", "p", "p", "h2", "li", "blockquote"]), whole()) for _ in range(rng.integers(1, 12))] if article else
            [(rng.choice(["li", "p", "a", "span", "div", "h3"]), short() if rng.random() < 0.7 else whole()) for _ in range(rng.integers(1, 6))])]
        if article and rng.random() < 0.3:
            inside.insert(rng.integers(len(inside) + 1), part(rng.choice(AFTER[4:]), False))
        return f"<{element}>{''.join(inside)}</{element.split(' ')[0]}>" if element else "".join(inside)

    parts = [part(rng.choice(BEFORE), False) for _ in range(rng.integers(0, 4))]
    middle = part(rng.choice(ARTICLES), True)
    parts += [middle, *(part(rng.choice(AFTER), False) for _ in range(rng.integers(0, 4)))]
    title = f"<head><title>{html.escape(short())}</title></head>"
    before = len(blocks(title + "<body>" + "".join(parts[:parts.index(middle)])))
    page = blocks(title + "<body>" + "".join(parts) + "</body>")
    own = len(blocks("<body>" + middle))
    other = {name for element in AFTER[4:] for name in re.findall(r"[a-z]+", element)[2:] or ["form"]}
    labels = np.array([before <= i < before + own and other.isdisjoint(block.path) for i, block in enumerate(page)], dtype=np.float32)
    return page, labels


def trained_labeller(pages: list[str], frames: int = 1500, seed: int = 0) -> BlockLabeller:
    """Train on ``frames`` page frames filled with the texts of ``pages``."""
    rng = np.random.default_rng(seed)
    texts = [[block.text for block in page] for page in map(blocks, pages)]
    texts = [t for t in texts if t] or [["Some words.", "More words in a line."]]
    made = [framed_page(texts[rng.integers(len(texts))], rng) for _ in range(frames)]
    labeller = BlockLabeller(seed)
    labeller.train([features(page) for page, _ in made], [labels for _, labels in made])
    return labeller


def main_texts(pages: DataFrame, sample_pages: int = 300, longest: int = 20_000, id_column: str = "page_id",
               url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: its article's blocks in page order, joined by empty lines.

    The labeller is trained on the texts of up to ``sample_pages`` pages of
    up to ``longest`` characters, chosen by a hash.  A null page and one
    without an article give an empty text.

    Returns ``page_id, url, text, n_chars``.
    """
    source = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(F.col(id_column).cast("string").alias("page_id"), F.col(url_column).alias("url"), source.alias("html"))
    sample = (rows.where(F.char_length("html").between(1, longest)).select("html"))
    sample = hashed_sample(sample, "html", sample_pages).toPandas()["html"]
    labeller = pages.sparkSession.sparkContext.broadcast(trained_labeller(sample.tolist()))  # a fixed number of weights

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):  # bounds the memory of parsed pages
                part = batch.iloc[start:start + 500]
                texts = ["\n\n".join(article) for article in labeller.value.article([blocks(page) for page in part["html"]])]
                yield part[["page_id", "url"]].assign(text=texts, n_chars=[len(text) for text in texts])

    found = rows.mapInPandas(extract, "page_id string, url string, text string, n_chars long")
    return found.withColumn("page_id", F.col("page_id").cast(pages.schema[id_column].dataType))
