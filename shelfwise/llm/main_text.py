"""The main text of web pages, by a recurrent labeller that reads a page as a sequence of blocks.

A page is cut into blocks at its block-level tags.  Each block is a vector of its tag path, its
hashed words, its length and its share of link text; a bidirectional LSTM (numpy) reads the whole
sequence and says for each block whether it belongs to the article.

Nobody labels pages by hand here.  The labeller learns from layouts composed of the corpus's own
text: articles between menus, notices, adverts, forms, side bars, reader comments and footers, under
the container names that sites commonly use or under none, so that it has to weigh markup, words and
surroundings together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from .words import hashes, in_parts, split_words

UNSEEN = {"head", "script", "style", "noscript", "template", "iframe", "object", "svg", "select", "option", "textarea"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# Containers of each part of a page in the training layouts: tag path steps as (tag, class words).
ARTICLE = ["article", "article", "main", "main article", "div content", "div article body", "div post", "div entry content", "section story", "div main text"]
OTHER = {
    "menu": ["nav", "nav", "div nav", "ul menu", "div menu", "header nav", "div breadcrumb"],
    "header": ["header", "div header", "div masthead", "div banner"],
    "sidebar": ["aside", "aside", "div sidebar", "div related", "div widget"],
    "notice": ["div notice", "div cookie", "div cookie banner", "div consent", "div newsletter", "div popup"],
    "advert": ["div ad", "div ad", "div ads", "div advert", "div sponsored", "aside ad", "div promo"],
    "form": ["form", "form", "div search form", "form subscribe", "div login form"],
    "comments": ["div comments", "section comments", "div comment", "ol comments comment", "div responses", "ul comment list"],
    "footer": ["footer", "footer", "div footer", "div copyright", "div legal"],
}
STEPS, WORDS, WIDTH, HIDDEN = 2048, 4096, 8, 16


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    link_share: float


class _Blocks(HTMLParser):
    """Cuts a page into blocks of text with their tag paths.

    Each open tag holds the path down to it, without repeated steps, so that the time for a page does not
    grow with the number of tags left open around a block.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.n_open = Counter()
        self.parts: list[str] = []
        self.linked = self.hidden = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = self.open[-1][1] if self.open else ()
            self.blocks.append(Block(text, path, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def _close(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.hidden -= tag in UNSEEN
            self.links -= tag == "a"
            self.n_open[tag] -= 1
        del self.open[at:]

    def _end_head(self) -> None:
        """Pages may leave out </head>; whatever cannot stand in a head ends it."""
        if self.open and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag not in INLINE:
            if tag == "br":
                self.parts.append(" ")
                return
            self.end_block()
            for at in range(len(self.open) - 1, -1, -1):  # a new block ends an open paragraph
                if self.open[at][0] == "p" or self.open[at][0] == tag == "li":
                    self._close(at)
                    break
                if self.open[at][0] not in INLINE:
                    break
        if tag in VOID:
            return
        path = self.open[-1][1] if self.open else ()
        if tag not in INLINE:
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            for mark in "-_./":
                names = names.replace(mark, " ")
            steps = dict.fromkeys((tag, *(f".{name}" for name in names.lower().split())))
            path += tuple(step for step in steps if step not in path)
        self.open.append((tag, path))
        self.n_open[tag] += 1
        self.hidden += tag in UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if not self.n_open[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


class Labeller:
    """A bidirectional LSTM over block vectors with one sigmoid output per block."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        size = 2 * WIDTH + 3
        self.p = {"steps": rng.normal(0, 0.3, (STEPS, WIDTH)), "words": rng.normal(0, 0.1, (WORDS, WIDTH))}
        for way in "fb":
            self.p[f"{way}w"] = rng.normal(0, 0.25, (size + HIDDEN, 4 * HIDDEN))
            self.p[f"{way}b"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)  # remember at first
        self.p["ow"], self.p["ob"] = rng.normal(0, 0.3, 2 * HIDDEN), np.zeros(1)

    @staticmethod
    def numbers(blocks: list[Block]) -> dict[str, np.ndarray]:
        """Hashed path steps and words of all blocks, flat, with their bounds, and plain measures."""
        words, bounds = split_words(pa.array([b.text for b in blocks], pa.string()))
        steps = np.array([crc32(s.encode()) % STEPS for b in blocks for s in b.path or ("",)], np.int64)
        n_steps = np.array([max(len(b.path), 1) for b in blocks])
        n_words = np.diff(bounds)
        closed = np.array([b.text[-1] in ".!?" for b in blocks], float)
        plain = np.stack([np.log1p(n_words) / 4, [b.link_share for b in blocks], closed], 1)
        return {
            "steps": steps, "step_of": np.repeat(np.arange(len(blocks)), n_steps), "n_steps": n_steps,
            "words": (hashes(words) % np.uint64(WORDS)).astype(np.int64),
            "word_of": np.repeat(np.arange(len(blocks)), n_words), "n_words": n_words, "plain": plain,
        }

    def vectors(self, x: dict[str, np.ndarray]) -> np.ndarray:
        steps = np.add.reduceat(self.p["steps"][x["steps"]], np.cumsum(x["n_steps"]) - x["n_steps"])
        words = np.add.reduceat(self.p["words"][x["words"]], np.cumsum(x["n_words"]) - x["n_words"])
        return np.concatenate(
            [steps / np.sqrt(x["n_steps"])[:, None], words / np.sqrt(x["n_words"])[:, None], x["plain"]], 1
        )

    def _read(self, way: str, vectors: np.ndarray, order: list[np.ndarray]) -> tuple[np.ndarray, list]:
        """Hidden states of every block, read in steps: ``order[t]`` are the blocks at step t, those of
        pages that still go on first."""
        out, kept = np.zeros((len(vectors), HIDDEN)), []
        h = c = np.zeros((len(order[0]), HIDDEN))
        for at in order:
            x = np.concatenate([vectors[at], h[: len(at)]], 1)
            z = x @ self.p[f"{way}w"] + self.p[f"{way}b"]
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g, before = np.tanh(z[:, 3 * HIDDEN :]), c[: len(at)]
            c = f * before + i * g
            t = np.tanh(c)
            h = out[at] = o * t
            kept.append((x, i, f, o, g, before, t))
        return out, kept

    def chances(self, x: dict[str, np.ndarray], lengths: np.ndarray) -> np.ndarray:
        """For each block of pages with ``lengths`` blocks, the probability that it is main text."""
        vectors = self.vectors(x)
        states = [self._read(way, vectors, order)[0] for way, order in zip("fb", _orders(lengths), strict=True)]
        return _sigmoid(np.concatenate(states, 1) @ self.p["ow"] + self.p["ob"])

    def gradients(self, x: dict[str, np.ndarray], lengths: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        vectors, orders = self.vectors(x), _orders(lengths)
        reads = [self._read(way, vectors, order) for way, order in zip("fb", orders, strict=True)]
        states = np.concatenate([r[0] for r in reads], 1)
        off = (_sigmoid(states @ self.p["ow"] + self.p["ob"]) - wanted) / len(wanted)
        grads = {name: np.zeros_like(value) for name, value in self.p.items()}
        grads["ow"], grads["ob"] = off @ states, off.sum(keepdims=True)
        into = np.zeros_like(vectors)
        for side, (way, order) in enumerate(zip("fb", orders, strict=True)):
            out = off[:, None] * self.p["ow"][side * HIDDEN : (side + 1) * HIDDEN]
            dh = dc = np.zeros((0, HIDDEN))
            for at, (x_in, i, f, o, g, before, t) in zip(order[::-1], reads[side][1][::-1], strict=True):
                more = np.zeros((len(at) - len(dh), HIDDEN))
                dh = out[at] + np.concatenate([dh, more])
                dc = np.concatenate([dc, more]) + dh * o * (1 - t * t)
                dz = np.concatenate(
                    [dc * g * i * (1 - i), dc * before * f * (1 - f), dh * t * o * (1 - o), dc * i * (1 - g * g)], 1
                )
                grads[f"{way}w"] += x_in.T @ dz
                grads[f"{way}b"] += dz.sum(0)
                back = dz @ self.p[f"{way}w"].T
                into[at] += back[:, : vectors.shape[1]]
                dh, dc = back[:, vectors.shape[1] :], dc * f
        np.add.at(grads["steps"], x["steps"], (into[:, :WIDTH] / np.sqrt(x["n_steps"])[:, None])[x["step_of"]])
        np.add.at(grads["words"], x["words"], (into[:, WIDTH : 2 * WIDTH] / np.sqrt(x["n_words"])[:, None])[x["word_of"]])
        return grads

    def fit(self, pages: list[tuple[list[Block], list[int]]], rounds: int, rate: float = 0.02, batch: int = 32) -> None:
        """Adam steps over the pages, ``rounds`` times."""
        mean, spread = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step, ready = 0, []
        for at in range(0, len(pages), batch):
            part = pages[at : at + batch]
            ready.append(
                (self.numbers([b for blocks, _ in part for b in blocks]), np.array([len(b) for b, _ in part]),
                 np.array([y for _, labels in part for y in labels], float))
            )
        for _ in range(rounds):
            for x, lengths, wanted in ready:
                step += 1
                for name, grad in self.gradients(x, lengths, wanted).items():
                    mean[name] += 0.1 * (grad - mean[name])
                    spread[name] += 0.01 * (grad * grad - spread[name])
                    ahead = mean[name] / (1 - 0.9**step)
                    self.p[name] -= rate * ahead / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _orders(lengths: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Which blocks are read at each step, forwards and backwards; longer pages stand first."""
    starts = np.cumsum(lengths) - lengths
    pages = np.argsort(-lengths, kind="stable")
    pages = pages[lengths[pages] > 0]
    steps = [pages[: np.searchsorted(-lengths[pages], -t)] for t in range(int(lengths.max(initial=0)))]
    return (
        [starts[p] + t for t, p in enumerate(steps)],
        [starts[p] + lengths[p] - 1 - t for t, p in enumerate(steps)],
    )


def training_layouts(texts: list[str], n_pages: int, seed: int = 7) -> list[tuple[list[Block], list[int]]]:
    """Pages composed of ``texts`` in varied layouts, each block with its label (1: main text)."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[int(rng.integers(len(options)))]

    def path(container: str, leaf: str) -> tuple[str, ...]:
        tag, *names = container.split()
        return tuple(dict.fromkeys(["html", "body", *(["div"] * int(rng.random() < 0.3)), tag, *(f".{n}" for n in names), leaf]))

    def part(kind: str) -> list[Block]:
        container, out = pick(OTHER[kind]), []
        for _ in range(int(rng.integers(1, 9 if kind == "menu" else 4))):
            words = pick(texts).split()
            if kind != "comments":
                at = int(rng.integers(len(words)))
                words = words[at : at + int(rng.integers(1, 4 if kind == "menu" else 16))]
            leaf = "li" if kind == "menu" else pick(["p", "div", "p", "li"])
            link = 1.0 if kind == "menu" else float(rng.random() < 0.2)
            out.append(Block(" ".join(words), path(container, pick([leaf, leaf, container.split()[0]])), link))
        return out

    pages = []
    for _ in range(n_pages):
        inside = pick(ARTICLE)
        body = [(Block(" ".join(pick(texts).split()[:12]), path(inside, pick(["h1", "h1", "h2"])), 0.0), 1)]
        for _ in range(int(rng.integers(1, 12))):
            words = pick(texts)
            if rng.random() < 0.1:  # articles may say one thing over and over
                words = " ".join([*words.split()[:3], *[pick(words.split())] * int(rng.integers(1, 200))])
            if rng.random() < 0.1:
                body += [body[-1]] * int(rng.integers(1, 6))
            body.append((Block(words, path(inside, pick(["p", "p", "p", "p", "li", "blockquote", "h2"])), float(rng.random() < 0.03)), 1))
            if rng.random() < 0.06:
                kind = pick(["advert", "notice", "form", "sidebar"])
                body += [(b._replace(path=tuple(dict.fromkeys([*path(inside, "div"), *b.path]))), 0) for b in part(kind)]
        before = [(b, 0) for kind in ("header", "notice", "menu", "advert", "form") if rng.random() < 0.5 for b in part(kind)]
        after = [(b, 0) for kind in ("comments", "sidebar", "advert", "form", "footer") if rng.random() < 0.5 for b in part(kind)]
        blocks, labels = zip(*before, *body, *after, strict=True)
        pages.append((list(blocks), list(labels)))
    return pages


def learn_labeller(pages: DataFrame, html_column: str = "html", max_pages: int = 200, n_layouts: int = 600) -> Labeller:
    """A labeller trained on ``n_layouts`` layouts made of the blocks of ``max_pages`` pages.

    Without any text in those pages the labeller stays untrained.
    """
    sample = pages.where(F.length(html_column) > 0).select(html_column).limit(max_pages).collect()
    texts = sorted({b.text for row in sample for b in page_blocks(row[0]) if len(b.text) > 20})
    labeller = Labeller()
    if texts:
        labeller.fit(training_layouts(texts, n_layouts), rounds=12)
    return labeller


def _extract(labeller: Labeller, html_column: str, text_column: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, html_column):
            pages = [page_blocks(html) for html in batch.column(html_column).to_pylist()]
            blocks = [b for page in pages for b in page]
            lengths = np.array([len(page) for page in pages])
            main = labeller.chances(labeller.numbers(blocks), lengths) >= 0.5 if blocks else np.zeros(0, bool)
            ends = np.cumsum(lengths)
            texts = [
                " ".join(b.text for b, kept in zip(page, main[end - len(page) : end], strict=True) if kept)
                for page, end in zip(pages, ends, strict=True)
            ]
            kept = [name for name in batch.schema.names if name not in (html_column, text_column)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(texts, pa.string())], names=[*kept, text_column]
            )

    return run


def main_text(pages: DataFrame, labeller: Labeller, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the article of each page as ``text_column`` in place of its markup.

    Blocks are trimmed, have single spaces inside and are joined by single spaces in page order.  A
    null or empty page, or one without an article, has an empty text.
    """
    kept = [f for f in pages.schema.fields if f.name not in (html_column, text_column)]
    return pages.mapInArrow(
        _extract(labeller, html_column, text_column), T.StructType([*kept, T.StructField(text_column, T.StringType())])
    )
