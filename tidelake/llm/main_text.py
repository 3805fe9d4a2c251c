"""Extract the main text of web pages with a recurrent network that labels their text blocks.

A page is a sequence of blocks: text without block elements inside. Each is described by the names
on its path through the page (elements, classes, ids, roles), by hashed words and by a few figures
such as its share of links. A bidirectional LSTM (numpy) reads all blocks of a page in both
directions, so that each is judged by what stands before and after it, however long the page is.
The network is trained on pages whose article is known, made from the caller's own texts.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from html import unescape
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.page_layouts import make_page
from tidelake.llm.texts import with_text_column
from tidelake.session import read_table

#: Comments, elements whose content is never running text, and tags. An open one reaches to the end.
MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)
    |<(?P<raw>script|style|title|textarea|iframe|xmp)\b(?:=\s*"[^"]*+"?|=\s*'[^']*+'?|[^>=]++|=)*+>?.*?(?:</(?P=raw)[^>]*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:=\s*"[^"]*+"?|=\s*'[^']*+'?|[^>=]++|=)*+)>?
    |<[!?/][^>]*>?""",
    re.S | re.X | re.I,
)
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that don't end a block, those that have no content, and those that the next of their kind ends.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base col embed hr input link meta param source track".split())
REPEATED = set("li dt dd tr td th option".split())

#: Buckets of hashed words, and units of the network in each direction.
WORD_BUCKETS, UNITS = 64, 16
#: How much of a path's description each further element keeps.
FADE = 0.8
#: Blocks that are described at once; longer pages are read in several parts.
BLOCKS_AT_ONCE = 20_000
#: Pages whose texts training uses (pages up to LONGEST characters), and pages made from them.
SAMPLE_PAGES, LONGEST, MADE_PAGES = 200, 200_000, 3000


class Path:
    """An element within its parents. Equal openings in the same place share one, with its description."""

    def __init__(self, names: dict[str, int], name: str = "", parent: Path | None = None, words: list[str] = ()):
        self.names, self.name, self.parent, self.within = names, name, parent, {}
        self.words = words
        self.vector = np.zeros(len(names), np.float32) if parent is None else parent.vector * np.float32(FADE)
        for word in words:
            if word in names:
                self.vector[names[word]] = 1

    def open(self, name: str, rest: str) -> Path:
        found = self.within.get((name, rest))
        if found is None:
            named = (w.lower() for parts in NAMING.findall(rest) for w in NAME_WORD.findall("".join(parts)))
            found = self.within[name, rest] = Path(self.names, name, self, [name, *named])
        return found


def page_blocks(source: str | None, root: Path) -> list[tuple[str, Path, float, int]]:
    """The text blocks of a page: text, path, share of it in links, and place in the source."""
    source = source or ""
    blocks, parts, linked, link, at, begin, path, opened = [], [], 0, False, 0, 0, root, Counter()

    def finish():
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, path, min(1.0, linked / len(text)), begin))

    for tag in MARKUP.finditer(source):
        if tag.start() > at:
            if not parts:
                begin = at
            parts.append(source[at : tag.start()])
            linked += link * (tag.start() - at)
        at = tag.end()
        name = tag["name"]
        if not name:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                link = not tag["end"]
            elif name == "br" and parts:
                parts.append(" ")
            continue
        if parts:
            finish()
        parts, linked, link = [], 0, False
        if tag["end"]:
            while opened[name]:
                opened[path.name] -= 1
                done, path = path.name == name, path.parent
                if done:
                    break
        elif name not in EMPTY:
            while path.name == "p" or path.name == name and name in REPEATED:
                opened[path.name] -= 1
                path = path.parent
            path = path.open(name, tag["rest"])
            opened[name] += 1
    if at < len(source):
        begin = begin if parts else at
        parts.append(source[at:])
    finish()
    return blocks


def described(blocks: list[tuple[str, Path, float, int]]) -> np.ndarray:
    """What the network sees of each block: its path, its words and some figures."""
    count = len(blocks)
    words = [text.lower().split() for text, *_ in blocks]
    sizes = np.array([len(w) for w in words], np.float32)
    buckets = np.fromiter((crc32(w.encode("utf-8", "replace")) % WORD_BUCKETS for each in words for w in each), np.int64)
    hashed = np.bincount(np.repeat(np.arange(count), sizes.astype(np.int64)) * WORD_BUCKETS + buckets, minlength=count * WORD_BUCKETS).reshape(count, -1)
    chars = np.array([len(text) for text, *_ in blocks], np.float32)
    figures = [np.log1p(chars) / 5, np.log1p(sizes) / 3, [link for _, _, link, _ in blocks], [text[-1] in ".!?…:" for text, *_ in blocks], np.ones(count)]
    return np.hstack([np.stack([path.vector for _, path, _, _ in blocks]), hashed / np.linalg.norm(hashed, axis=1)[:, None], np.array(figures).T]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def reading_order(sizes: np.ndarray, first: int, last: int, back: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of blocks in the order of steps ``first`` to ``last``, and how many pages take part in each.

    Pages lie one after the other, longest first; a step takes one block of each that still has any.
    """
    steps = np.arange(first, min(last, sizes[0]))
    pages = np.searchsorted(-sizes, -steps)
    which = np.arange(pages.sum()) - np.repeat(np.cumsum(pages) - pages, pages)
    step, end = np.repeat(steps, pages), np.cumsum(sizes)
    return (end[which] - 1 - step if back else end[which] - sizes[which] + step), pages


class BlockLabeller:
    """A bidirectional LSTM over the blocks of pages, and a logistic unit that reads both directions."""

    def __init__(self, names: dict[str, int], seed: int = 7):
        random, inputs = np.random.default_rng(seed), len(names) + WORD_BUCKETS + 5
        self.names = names
        self.weights = {}
        for side in (0, 1):
            self.weights["in", side] = random.normal(0, 0.1, (inputs, 4 * UNITS))
            self.weights["again", side] = random.normal(0, 0.2, (UNITS, 4 * UNITS))
            self.weights["bias", side] = np.repeat([0.0, 1.0, 0.0, 0.0], UNITS)
        self.weights["out"], self.weights["level"] = random.normal(0, 0.2, 2 * UNITS), np.zeros(1)
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def read(self, describe, sizes: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Both directions' states at each block. ``describe`` gives the inputs of some rows."""
        states = np.empty((sizes.sum(), 2 * UNITS), np.float32)
        for side in (0, 1):
            held, cell = (np.zeros((len(sizes), UNITS), np.float32) for _ in range(2))
            again, own = self.weights["again", side], slice(side * UNITS, (side + 1) * UNITS)
            for first in range(0, sizes[0], window := max(1, BLOCKS_AT_ONCE // len(sizes))):
                rows, pages = reading_order(sizes, first, first + window, bool(side))
                gates, at = describe(rows) @ self.weights["in", side] + self.weights["bias", side], 0
                for n in pages.tolist():
                    total = gates[at : at + n] + held[:n] @ again
                    let, new = sigmoid(total[:, : 3 * UNITS]), np.tanh(total[:, 3 * UNITS :])
                    before = held[:n].copy(), cell[:n].copy()
                    cell[:n] = let[:, UNITS : 2 * UNITS] * cell[:n] + let[:, :UNITS] * new
                    shown = np.tanh(cell[:n])
                    held[:n] = let[:, 2 * UNITS :] * shown
                    states[rows[at : at + n], own] = held[:n]
                    if tape is not None:
                        tape.append((side, rows[at : at + n], let, new, shown, *before))
                    at += n
        return states

    def probability(self, describe, sizes: np.ndarray) -> np.ndarray:
        """The chance that each block belongs to the article; ``sizes`` are the pages' blocks, longest first."""
        return sigmoid(self.read(describe, sizes) @ self.weights["out"] + self.weights["level"])

    def slopes(self, seen: np.ndarray, sizes: np.ndarray, article: np.ndarray) -> dict:
        """How the error on some pages changes with each weight; blocks of short pages count more."""
        tape: list = []
        states = self.read(lambda rows: seen[rows], sizes, tape)
        error = (sigmoid(states @ self.weights["out"] + self.weights["level"]) - article) / np.repeat(np.sqrt(sizes), sizes) / np.sqrt(sizes).sum()
        found = {k: np.zeros_like(v) for k, v in self.weights.items()}
        found["out"], found["level"] = states.T @ error, error.sum(keepdims=True)
        wanted = error[:, None] * self.weights["out"]
        gates, last = np.empty((2, len(seen), 4 * UNITS), np.float32), None
        for side, rows, let, new, shown, held, cell in reversed(tape):
            if side != last:
                later_held, later_cell, last = (*np.zeros((2, len(sizes), UNITS), np.float32), side)
            n, (take, keep, give) = len(rows), np.split(let, 3, axis=1)
            of_held = wanted[rows, side * UNITS : (side + 1) * UNITS] + later_held[:n]
            of_cell = later_cell[:n] + of_held * give * (1 - shown**2)
            gate = np.hstack([of_cell * new * take * (1 - take), of_cell * cell * keep * (1 - keep), of_held * shown * give * (1 - give), of_cell * take * (1 - new**2)])
            gates[side, rows] = gate
            found["again", side] += held.T @ gate
            later_held[:n], later_cell[:n] = gate @ self.weights["again", side].T, of_cell * keep
        for side in (0, 1):
            found["in", side], found["bias", side] = seen.T @ gates[side], gates[side].sum(0)
        return found


def train(texts: list[str], pages: int = MADE_PAGES, rounds: int = 6, rate: float = 0.01) -> BlockLabeller:
    """A labeller taught on ``pages`` pages made of ``texts``; the same texts give the same labeller."""
    rng = random.Random(7)
    made = [make_page(rng, texts or ["Text."]) for _ in range(pages)]
    root, named = Path({}), Counter()
    for source, _ in made:
        held = set()
        for _, path, _, _ in page_blocks(source, root):
            while path.parent:
                held.update(path.words)
                path = path.parent
        named.update(held)
    names = {w: i for i, w in enumerate(sorted(w for w, n in named.items() if n >= pages / 250))}
    net, root, lessons = BlockLabeller(names), Path(names), []
    for source, article in made:
        if blocks := page_blocks(source, root):
            lessons.append((described(blocks), np.array([any(a <= at < b for a, b in article) for *_, at in blocks], np.float32)))
    moved, size = ({k: np.zeros_like(v) for k, v in net.weights.items()} for _ in range(2))
    step, steps = 0, rounds * -(-len(lessons) // 32)
    for _ in range(rounds):
        rng.shuffle(lessons)
        for at in range(0, len(lessons), 32):
            part = sorted(lessons[at : at + 32], key=lambda x: -len(x[1]))
            slopes = net.slopes(np.vstack([x for x, _ in part]), np.array([len(y) for _, y in part]), np.concatenate([y for _, y in part]))
            step += 1
            for k, slope in slopes.items():
                moved[k] = 0.9 * moved[k] + 0.1 * slope
                size[k] = 0.99 * size[k] + 0.01 * slope**2
                net.weights[k] -= (rate * (1 - step / (steps + 1)) * moved[k] / (1 - 0.9**step) / (np.sqrt(size[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


def main_texts(sources: list[str | None], net: BlockLabeller) -> list[str]:
    """The main text of each page: its article's blocks, one a line; empty if there are none."""
    root = Path(net.names)
    pages = [page_blocks(source, root) for source in sources]
    order = sorted((i for i, blocks in enumerate(pages) if blocks), key=lambda i: -len(pages[i]))
    texts, at = [""] * len(sources), 0
    while at < len(order):
        part = order[at : at + max(1, BLOCKS_AT_ONCE // len(pages[order[at]]))]
        at += len(part)
        blocks = [b for i in part for b in pages[i]]
        if len(blocks) <= BLOCKS_AT_ONCE:
            seen = described(blocks)
            describe = seen.__getitem__
        else:
            def describe(rows, blocks=blocks):
                return described([blocks[i] for i in rows])
        sizes = np.array([len(pages[i]) for i in part])
        kept = iter(net.probability(describe, sizes) > 0.5)
        for i in part:
            texts[i] = "\n".join([text for (text, *_), keep in zip(pages[i], kept) if keep])
    return texts


def train_on_pages(pages: DataFrame, column: str = "html") -> BlockLabeller:
    """A labeller taught with the texts of at most ``SAMPLE_PAGES`` of ``pages``, drawn by hash."""
    drawn = pages.where(F.length(column).between(1, LONGEST)).select(F.xxhash64(column).alias("draw"), F.col(column).alias("source"))
    least = [draw for (draw,) in drawn.select("draw").distinct().orderBy("draw").limit(SAMPLE_PAGES).collect()]
    sample = drawn.where(F.col("draw") <= least[-1]).groupBy("draw").agg(F.min("source").alias("source")).collect() if least else []
    root = Path({})
    return train([text for _, source in sorted(sample) for text, *_ in page_blocks(source, root)])


def with_main_text(pages: DataFrame, net: BlockLabeller, column: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with ``name``, the main text of the source in ``column``, in place of that column.

    A page that is null, empty or without an article has an empty text. Repeated rows stay, and so
    do all other columns but one that is called ``name``.
    """
    shared = pages.sparkSession.sparkContext.broadcast(net)
    keep = [c for c in pages.columns if c != column]
    return with_text_column(pages, keep, name, "string", lambda: lambda sources: main_texts(sources, shared.value), column)


def pages_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages, train_on_pages(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
