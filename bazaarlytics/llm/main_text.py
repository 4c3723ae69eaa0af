"""Main text of web pages: a recurrent network labels every text block of a page.

A page is a sequence of blocks, the runs of text between block-level tags.  A bidirectional
LSTM reads the sequence both ways and judges each block in the light of the whole page.  It
sees the block's tag path (names, classes and ids of the enclosing elements, hashed), its
hashed words, its length and its share of link text.

The network learns from page layouts put together at random: texts of a bounded sample of
the given pages are placed into containers named as web pages commonly name them, and a
container's kind gives the label.  The pages themselves need no labels.

Scripts, styles and the page head are never text.  A null or empty page gives an empty text,
and so does a page without any block judged as main text.
"""

from __future__ import annotations

import html as entities
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlytics.llm.sampling import bounded_sample
from bazaarlytics.sources.sinks import saved

PATH_ROWS = 256
WORD_ROWS = 32
HIDDEN = 16
SAMPLE_PAGES = 300
SAMPLE_TEXTS = 4000  # blocks of the sampled pages to learn from
SAMPLE_CHARACTERS = 20_000  # longer blocks aren't learned from
TRAINING_PAGES = 1500
BATCH_CELLS = 1 << 14
BATCH_BLOCKS = 1 << 12

# Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the same kind ends.
SELF_CLOSING = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
# What may stand in a paragraph's place and so ends it.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

# Containers as web pages commonly name them: tag, class.
MAIN_CONTAINERS = [
    ("article", ""), ("main", ""), ("div", "content"), ("div", "article-body"), ("div", "post"), ("section", "entry-content"), ("div", "story"), ("div", "main-text"), ("article", "post"),
]
OTHER_CONTAINERS = {
    "menu": [("nav", ""), ("div", "menu"), ("ul", "navigation"), ("div", "navbar"), ("nav", "breadcrumb"), ("div", "nav")],
    "header": [("header", ""), ("div", "header"), ("div", "site-header"), ("div", "masthead"), ("div", "top-bar")],
    "footer": [("footer", ""), ("div", "footer"), ("div", "site-footer"), ("div", "copyright")],
    "sidebar": [("aside", ""), ("div", "sidebar"), ("div", "widget"), ("div", "related"), ("section", "recommended"), ("div", "side")],
    "notice": [("div", "cookie"), ("div", "cookie-banner"), ("div", "consent"), ("div", "notice"), ("div", "newsletter"), ("div", "popup"), ("div", "alert")],
    "advert": [("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "sponsored"), ("div", "promo"), ("aside", "advertisement"), ("div", "banner")],
    "form": [("form", ""), ("form", "search"), ("form", "login"), ("div", "subscribe-form"), ("form", "contact")],
    "comments": [("div", "comments"), ("section", "comment-list"), ("div", "comment"), ("ol", "replies"), ("section", "comments"), ("div", "disqus")],
    "share": [("div", "share"), ("div", "social"), ("ul", "tags")],
}
INNER_TAGS = {"menu": ["li", "a", "ul li"], "form": ["p", "button", "label", "div", "option"], "comments": ["p", "li", "div", "p"], "sidebar": ["li", "p", "h3", "div"]}

# A quote opens a value only after an equals sign; elsewhere in a tag it is a stray one.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>|<(script|style|noscript|template|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_PART = re.compile(r"[a-z]+")


def _row(token: str, rows: int) -> int:
    return zlib.crc32(token.encode()) % rows


@lru_cache(maxsize=1 << 16)
def _word_row(word: str) -> int:
    return _row(word, WORD_ROWS)


def element_rows(tag: str, names: str = "") -> int:
    """Input rows of an element, as bits: its tag, and each word of its classes and ids.

    A path is the union of its elements' rows, so it takes the same room however deep the elements are nested.
    """
    rows = 1 << _row(f"<{tag}", PATH_ROWS)
    for part in _PART.findall(names.lower()):
        rows |= 1 << _row(part, PATH_ROWS)
    return rows


@dataclass
class Block:
    text: str
    path: int
    link_share: float


def split_blocks(page: str) -> list[Block]:
    """A page's text blocks in order, with character references decoded and white space folded."""
    blocks: list[Block] = []
    stack: list[tuple[str, int]] = [("", 0)]
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    linked = links = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(entities.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, stack[-1][1], min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        closing, tag, rest = token[2], token[3], token[4]
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                parts.append(token[0])
                linked += len(token[0]) * (links > 0)
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                links = max(0, links + (-1 if closing else 1))
            elif tag == "br":
                parts.append(" ")
            continue
        flush()
        links = 0
        if closing:
            ended = None if open_tags[tag] else tag
            while ended != tag:
                ended, _ = stack.pop()
                open_tags[ended] -= 1
            continue
        if stack[-1][0] == "p" and tag in ENDS_PARAGRAPH or stack[-1][0] in SELF_CLOSING.get(tag, "").split():
            open_tags[stack.pop()[0]] -= 1
        if tag not in VOID:
            names = " ".join(_NAMES.findall(rest)) if "=" in rest else ""
            stack.append((tag, stack[-1][1] | element_rows(tag, names)))
            open_tags[tag] += 1
    flush()
    return blocks


def block_inputs(blocks: list[Block]) -> np.ndarray:
    """A row per block: tag path, words, length, share of link text, and a constant."""
    x = np.zeros((len(blocks), PATH_ROWS + WORD_ROWS + 4), np.float32)
    for k, block in enumerate(blocks):
        x[k, :PATH_ROWS] = np.unpackbits(np.frombuffer(block.path.to_bytes(PATH_ROWS // 8, "little"), np.uint8), bitorder="little")
        words = block.text.split()
        x[k, PATH_ROWS : PATH_ROWS + WORD_ROWS] = np.bincount([_word_row(w) for w in words], minlength=WORD_ROWS) / len(words)
        x[k, -4:] = np.log1p(len(block.text)) / 8, block.link_share, block.text[-1] in ".!?", 1
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, inputs: int, seed: int = 3) -> "BlockLabeller":
        random = np.random.default_rng(seed)
        weights = {"out": random.normal(0, 0.2, 2 * HIDDEN + 1)}
        for side in "fb":
            weights[f"x{side}"] = random.normal(0, inputs**-0.5, (inputs, 4 * HIDDEN))
            weights[f"h{side}"] = random.normal(0, HIDDEN**-0.5, (HIDDEN, 4 * HIDDEN))
        return cls(weights)

    def _run(self, gates_in: np.ndarray, mask: np.ndarray, side: str) -> list[tuple]:
        """One direction over (time, pages, 4 * HIDDEN); padding leaves the state as it is."""
        h = c = np.zeros((gates_in.shape[1], HIDDEN))
        steps = []
        for t in range(len(gates_in)) if side == "f" else range(len(gates_in) - 1, -1, -1):
            z = gates_in[t] + h @ self.weights[f"h{side}"]
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g, m = np.tanh(z[:, 3 * HIDDEN :]), mask[t][:, None]
            new = f * c + i * g
            steps.append((t, h, c, i, f, o, g, new))
            h, c = np.where(m, o * np.tanh(new), h), np.where(m, new, c)
            steps[-1] += (h,)
        return steps

    def logits(self, x: np.ndarray, mask: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Logits of blocks (time, pages, inputs)."""
        states = np.zeros((*mask.shape, 2 * HIDDEN + 1))
        states[:, :, -1] = 1
        for k, side in enumerate("fb"):
            steps = self._run(x @ self.weights[f"x{side}"], mask, side)
            for step in steps:
                states[step[0], :, k * HIDDEN : (k + 1) * HIDDEN] = step[-1]
            if trace is not None:
                trace[side] = steps
        if trace is not None:
            trace["states"] = states
        return states @ self.weights["out"]

    def slopes(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss by back-propagation through time."""
        trace: dict = {}
        error = np.where(mask, _sigmoid(self.logits(x, mask, trace)) - labels, 0) / mask.sum()
        out = {"out": np.einsum("tp,tph->h", error, trace["states"])}
        for k, side in enumerate("fb"):
            w = self.weights[f"h{side}"]
            out[f"h{side}"], gates = np.zeros_like(w), np.zeros((*mask.shape, 4 * HIDDEN))
            dh, dc = np.zeros((2, mask.shape[1], HIDDEN))
            for t, h, c, i, f, o, g, new, _ in reversed(trace[side]):
                m = mask[t][:, None]
                dh = dh + error[t][:, None] * self.weights["out"][k * HIDDEN : (k + 1) * HIDDEN]
                squashed = np.tanh(new)
                dn = np.where(m, dc + dh * o * (1 - squashed**2), 0)
                dz = np.concatenate([dn * g * i * (1 - i), dn * c * f * (1 - f), np.where(m, dh * squashed * o * (1 - o), 0), dn * i * (1 - g**2)], 1)
                gates[t] = dz
                out[f"h{side}"] += h.T @ dz
                dh, dc = np.where(m, dz @ w.T, dh), np.where(m, dn * f, dc)
            out[f"x{side}"] = np.einsum("tpi,tpg->ig", x, gates, optimize=True)
        return out

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is main text."""
        result = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while order:
            take = max(1, min(len(order), BATCH_CELLS // len(pages[order[-1]])))
            chosen, order = order[-take:], order[:-take]
            x, mask = _padded([pages[k] for k in chosen])
            main = self.logits(x, mask) > 0
            for column, k in enumerate(chosen):
                result[k] = main[: len(pages[k]), column]
        return result


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], bool)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, True
    return x, mask


def made_up_page(texts: list[str], random: np.random.Generator) -> tuple[list[Block], list[int]]:
    """A random page layout filled with the given texts, and its blocks' labels."""
    pick = lambda options: options[random.integers(len(options))]
    body = element_rows("html") | element_rows("body") | (element_rows("div", pick(["", "page", "wrapper", "container"])) if random.random() < 0.5 else 0)
    blocks, labels = [], []

    def other(around: int) -> None:
        kind = pick(list(OTHER_CONTAINERS))
        path = around | element_rows(*pick(OTHER_CONTAINERS[kind]))
        long = kind in ("comments", "sidebar", "advert", "notice", "footer") and random.random() < 0.6
        for _ in range(random.integers(1, 8 if kind in ("menu", "comments") else 4)):
            text = pick(texts) if long else " ".join(pick(texts).split()[: random.integers(1, 6)])
            inner = pick(INNER_TAGS.get(kind, ["p", "div", "span"])).split()
            rows = reduce(or_, (element_rows(t) for t in inner if t not in INLINE), path)
            blocks.append(Block(text, rows, float(kind in ("menu", "share") or random.random() < 0.2)))
            labels.append(0)

    for _ in range(random.integers(0, 5)):
        other(body)
    main = body | element_rows(*pick(MAIN_CONTAINERS))
    if random.random() < 0.2:
        main |= element_rows("div", pick(["", "text", "inner"]))
    if random.random() < 0.8:
        blocks.append(Block(" ".join(pick(texts).split()[:12]), main | (element_rows("header") if random.random() < 0.2 else 0) | element_rows("h1"), 0.0))
        labels.append(1)
    for _ in range(random.integers(0, 14)):
        if random.random() < 0.06:
            other(main)
        text = pick(texts) if random.random() < 0.8 else " ".join(pick(texts).split()[: random.integers(1, 9)])
        blocks.append(Block(text, main | element_rows(pick(["p"] * 8 + ["h2", "h3", "li", "blockquote", "pre", "td", "div"])), float(random.random() < 0.05)))
        labels.append(1)
    for _ in range(random.integers(0, 5)):
        other(body)
    return blocks, labels


def train(texts: list[str], pages: int = TRAINING_PAGES, epochs: int = 4, seed: int = 5) -> BlockLabeller:
    """Learn from made-up layouts of the texts with Adam."""
    random = np.random.default_rng(seed)
    texts = texts or ["text"]
    made = [p for p in (made_up_page(texts, random) for _ in range(pages)) if p[0]]
    inputs = [block_inputs(blocks) for blocks, _ in made]
    model = BlockLabeller.new(inputs[0].shape[1])
    first, second = ({k: np.zeros_like(w) for k, w in model.weights.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(made))
        for rows in np.array_split(order, max(1, len(order) // 32)):
            x, mask = _padded([inputs[k] for k in rows])
            labels = np.zeros(mask.shape)
            for column, k in enumerate(rows):
                labels[: len(made[k][1]), column] = made[k][1]
            step += 1
            for name, slope in model.slopes(x, mask, labels).items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope**2 - second[name])
                model.weights[name] -= 0.01 * first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
    return model


def sample_texts(pages: DataFrame, id_column: str, html: str) -> list[str]:
    """At most ``SAMPLE_TEXTS`` different whole blocks of at most ``SAMPLE_PAGES`` pages."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.column(0):
                yield pa.record_batch([pa.array([b.text for b in split_blocks(page.as_py()) if len(b.text) <= SAMPLE_CHARACTERS], pa.string())], ["block"])

    sample = bounded_sample(pages, id_column, SAMPLE_PAGES).select(F.coalesce(F.col(html).cast("string"), F.lit("")))
    blocks = saved(sample.mapInArrow(split, "block string").distinct())
    return sorted(row["block"] for row in bounded_sample(blocks, "block", SAMPLE_TEXTS).collect())


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: the id and URL columns, and text (blocks joined by line breaks).

    The network is trained first, on texts of a bounded sample of the pages.
    """
    model = pages.sparkSession.sparkContext.broadcast(train(sample_texts(pages, id_column, html)))

    def main_texts(pages: list[list[Block]]) -> pa.Array:
        labels = model.value.label([block_inputs(blocks) for blocks in pages])
        return pa.array(["\n".join(b.text for b, main in zip(own, of) if main) for own, of in zip(pages, labels)], pa.string())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting: list[list[Block]] = []
            n = 0
            for row, page in enumerate(batch.column(2), 1):
                waiting.append(split_blocks(page.as_py()))
                n += len(waiting[-1])
                if n >= BATCH_BLOCKS or row == batch.num_rows:
                    ids = batch.slice(row - len(waiting), len(waiting))
                    yield pa.record_batch([ids.column(0), ids.column(1), main_texts(waiting)], [id_column, url, "text"])
                    waiting, n = [], 0

    kind = pages.schema[id_column].dataType.simpleString()
    page = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column), F.col(url).cast("string").alias(url), page.alias("html"))
    return rows.mapInArrow(extract, f"`{id_column}` {kind}, `{url}` string, text string")
