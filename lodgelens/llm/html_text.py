"""Extract the main text of web pages with gradient-boosted trees over DOM nodes.

Each element is described by its tag, the words in its class, id and role,
its depth, its place among its siblings, and the amount and link share of
the text below it.  Boosted trees give the odds that it belongs to the
article.  Taken alone these judgements can contradict each other, such as a
kept paragraph inside a rejected menu, so the page is decoded as a whole:
nothing below a rejected element is kept, and of all such choices the
likeliest one is taken.

The trees are trained by Spark on pages composed here from parts whose role
is known.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.common import read_table, slices, with_workers

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>", re.DOTALL)
MARKS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template iframe textarea title svg select button".split())
CODE = frozenset(("script", "style"))  # without an end tag, these go on to the end of the page
BLOCKS = frozenset("address article aside blockquote body dd div dl dt fieldset figcaption figure footer form h1 h2 h3 "
                   "h4 h5 h6 header hr html li main nav ol p pre section table tbody td tfoot th thead tr ul".split())
# An opening tag ends an open element of these kinds, unless one of the others lies between.
CLOSES = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("article aside body div footer form header main nav section table ul ol dl td th".split())

TAGS = ("article", "main", "section", "div", "p", "h1", "ul", "nav", "header", "footer", "aside", "form")
ROLES = {
    "content": "article content post entry story text body main page prose",
    "menu": "nav navigation menu breadcrumb breadcrumbs tabs pagination links topbar toc",
    "header": "header masthead logo branding top",
    "footer": "footer copyright legal bottom colophon",
    "sidebar": "sidebar aside widget related recommended rail popular trending share social",
    "advert": "ad ads advert advertisement sponsor sponsored promo banner",
    "notice": "cookie consent notice alert popup modal gdpr newsletter subscribe paywall",
    "form": "form search login signup contact",
    "comments": "comment comments reply replies discussion respond disqus",
}
_WORD_ROLE = {word: i for i, words in enumerate(ROLES.values()) for word in words.split()}


@dataclass
class Element:
    tag: str
    parent: int
    marks: str = ""
    text: int = 0  # characters below this element
    linked: int = 0  # of these, inside links
    elements: int = 1
    children: list[int] = field(default_factory=list)


def parse(page: str) -> tuple[list[Element], list[tuple[int, str | None]]]:
    """Elements in page order, and the flow: pieces of text with their element; None marks a block edge.

    Text and inline elements directly in the body form paragraphs of their own.
    """
    nodes = [Element("html", -1)]
    flow: list[tuple[int, str | None]] = []
    stack, at = [0], 0
    left_open: set[str] = set()
    places: dict[str, list[int]] = {}  # where the stack has open elements of each tag

    def close(to: int) -> None:
        while len(stack) > to:
            tag = nodes[stack.pop()].tag
            places[tag].pop()
            if tag in BLOCKS:
                flow.append((stack[-1], None))

    def open_element(tag: str, marks: str = "") -> None:
        if tag in BLOCKS:
            flow.append((stack[-1], None))
        elif len(stack) == 1:
            open_element("p")
        nodes.append(Element(tag, stack[-1], marks))
        nodes[stack[-1]].children.append(len(nodes) - 1)
        places.setdefault(tag, []).append(len(stack))
        stack.append(len(nodes) - 1)

    def last(tags) -> int:
        """The place of the innermost open element of these tags, or 0."""
        return max((places[tag][-1] for tag in tags if places.get(tag)), default=0)

    while True:
        match = TOKEN.search(page, at)
        text = page[at:match.start() if match else len(page)]
        if text:
            if len(stack) == 1 and not text.isspace():
                open_element("p")
            flow.append((stack[-1], html.unescape(text)))
        if not match:
            break
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if match[1]:
            if place := last((tag,)):
                close(place)
            continue
        if tag in RAW:
            # One that begins again before it ends, or never ends, was left open: only its tag is skipped.
            follows = "/" if tag in CODE else "/?"
            if tag in CODE or not match[0].endswith("/>") and tag not in left_open:
                end = re.compile(f"<{follows}{re.escape(tag)}(?![^\\s/>])[^>]*>", re.IGNORECASE).search(page, at)
                if end and end[0][1] == "/":
                    at = end.end()
                elif tag in CODE:
                    at = len(page)
                elif not end:
                    left_open.add(tag)
            continue
        if tag in VOID:
            flow.append((stack[-1], None if tag == "hr" else " "))
            continue
        ended = last(CLOSES.get(tag, ()) + (("p",) if tag in BLOCKS else ()))
        if ended and ended >= last(SCOPES):
            close(ended)
        open_element(tag, " ".join(filter(None, sum(MARKS.findall(match[3]), ()))).lower())
    for i, text in flow:
        if text:
            nodes[i].text += len(text.strip())
    for i in range(len(nodes) - 1, 0, -1):
        node, parent = nodes[i], nodes[nodes[i].parent]
        if node.tag == "a":
            node.linked = node.text
        parent.text += node.text
        parent.linked += node.linked
        parent.elements += node.elements
    return nodes, flow


def features(nodes: list[Element]) -> np.ndarray:
    """One row of features per element."""
    out = np.zeros((len(nodes), len(TAGS) + 2 * len(ROLES) + 10))
    roles, whole = len(TAGS), max(nodes[0].text, 1)
    depth = [0] * len(nodes)
    for i, node in enumerate(nodes):
        row = out[i]
        if node.tag in TAGS:
            row[TAGS.index(node.tag)] = 1
        for word in (node.tag, *re.split(r"[^a-z]+", node.marks)):
            if word in _WORD_ROLE:
                row[roles + _WORD_ROLE[word]] = 1
        base = roles + 2 * len(ROLES)
        if i:
            parent = nodes[node.parent]
            depth[i] = depth[node.parent] + 1
            above = out[node.parent]
            row[roles + len(ROLES):base] = np.maximum(above[roles:roles + len(ROLES)], above[roles + len(ROLES):base])
            row[base + 6:base + 8] = len(parent.children), node.text / max(parent.text, 1)
            row[base + 8] = parent.linked / max(parent.text, 1)
        row[base:base + 6] = (depth[i], np.log1p(node.text), node.linked / max(node.text, 1), node.text / node.elements,
                              len(node.children), node.text / whole)
        row[base + 9] = node.tag in ("p", "h1", "h2", "h3", "blockquote", "pre")
    return out


def decode(nodes: list[Element], odds: np.ndarray) -> np.ndarray:
    """The likeliest labelling in which nothing below a rejected element is kept."""
    keep = -np.logaddexp(0, -odds)
    drop = -np.logaddexp(0, odds)
    for i in range(len(nodes) - 1, 0, -1):
        keep[nodes[i].parent] += max(keep[i], drop[i])
        drop[nodes[i].parent] += drop[i]
    kept = np.ones(len(nodes), bool)  # the root is no part of the question
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and keep[i] >= drop[i]
    return kept


def render(nodes: list[Element], flow: list[tuple[int, str | None]], kept: np.ndarray) -> str:
    """Kept text by blocks: white space inside a block becomes one space, blocks one line each."""
    blocks, current = [], []
    for i, text in [*flow, (0, None)]:
        if text is None:
            if line := " ".join("".join(current).split()):
                blocks.append(line)
            current = []
        elif kept[i]:
            current.append(text)
    return "\n".join(blocks)


def composed_page(draw: random.Random) -> tuple[str, list[bool]]:
    """A page of parts with known roles, and for each element in page order whether it is kept."""
    kept: list[bool] = []
    words = "the a market river of stone winter house and letter garden in old road to town is was".split()

    def text(low: int, high: int) -> str:
        return " ".join(draw.choices(words, k=draw.randint(low, high)))

    def element(tag: str, good: bool, inside, marks: str = "") -> str:
        kept.append(good)
        return f"<{tag}{f' class={chr(34)}{marks}{chr(34)}' if marks else ''}>{inside()}</{tag}>"

    def links(good: bool = False) -> str:
        return element("ul", good, lambda: "".join(
            element("li", good, lambda: element("a", good, lambda: text(1, 3))) for _ in range(draw.randint(2, 8))))

    def paragraphs(good: bool, count: int, low: int = 1, longest: int = 0) -> str:
        def one() -> str:
            kind, high = draw.random(), longest or draw.choice([6, 30, 100, 600])
            if good and kind > 0.94:  # a paragraph that is one link
                return element("p", good, lambda: element("a", good, lambda: text(3, 20)))
            inner = (lambda: element("b", good, lambda: text(low, high))) if kind < 0.25 else \
                (lambda: text(low, high) + element("a", good, lambda: text(1, 3))) if kind < 0.4 else \
                (lambda: text(low, high))
            return element("p", good, inner)
        return "".join(one() for _ in range(count))

    def part(role: str) -> str:
        tag = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form"}.get(role, "div")
        plain = draw.random() < 0.5
        marks = "" if plain and tag != "div" else draw.choice(ROLES[role].split())
        if role in ("menu", "sidebar") and draw.random() < 0.7:
            inside = links
        elif role == "comments":
            inside = lambda: "".join(element("div", False, lambda: paragraphs(False, draw.randint(1, 3), 3, 50), "comment")
                                     for _ in range(draw.randint(1, 6)))
        elif draw.random() < 0.5:
            inside = lambda: text(2, 30)
        else:
            inside = lambda: paragraphs(False, draw.randint(1, 3), 2, 25)
        return element("div" if plain and marks else tag, False, inside, marks)

    def article() -> str:
        def inside() -> str:
            title = element(draw.choice(["h1", "h2"]), True, lambda: text(2, 12)) if draw.random() < 0.9 else ""
            lead = paragraphs(True, draw.choice([1, 1, 2, 4, 12]), longest=draw.choice([0, 0, 6]))
            extra = part(draw.choice(["advert", "sidebar", "comments", "notice"])) if draw.random() < 0.25 else ""
            points = element("ul", True, lambda: "".join(element("li", True, lambda: text(3, 20)) for _ in range(3))) \
                if draw.random() < 0.2 else ""
            return title + lead + extra + points + paragraphs(True, draw.choice([0, 0, 1, 3]))
        kind = draw.random()
        if kind < 0.3:
            return element(draw.choice(["article", "main"]), True, inside)
        if kind < 0.5:
            return element("div", True, inside, draw.choice(ROLES["content"].split()))
        if kind < 0.7:  # a name that tells nothing, or none, perhaps twice
            return element("div", True, lambda: element("div", True, inside) if kind < 0.6 else inside(),
                           draw.choice(["", "x1", "col", "css-7a"]))
        if kind < 0.9:
            return inside()
        if not wrapped:
            kept.append(True)  # the paragraph that text in the body forms
        return " <br> ".join(text(10, 60) for _ in range(draw.randint(1, 6)))

    busy = draw.choice([0, 0.3, 0.6])  # how much there is around the article
    before = [r for r in ("notice", "header", "menu", "advert", "form") if draw.random() < busy]
    after = [r for r in ("comments", "sidebar", "form", "advert", "footer") if draw.random() < busy]
    wrapped = draw.random() < 0.3
    whole = lambda: "".join(part(r) for r in before) + article() + "".join(part(r) for r in after)
    if wrapped:
        return element("div", True, whole, draw.choice(["", "page", "wrapper", "container"])), kept
    return whole(), kept


@dataclass
class BoostedTrees:
    """Trees as arrays: feature, threshold and children of each node; leaves point to themselves."""

    feature: list[np.ndarray]
    threshold: list[np.ndarray]
    child: list[np.ndarray]
    value: list[np.ndarray]
    depth: int

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, threshold, child, value in zip(self.feature, self.threshold, self.child, self.value):
            at = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                at = child[at, (x[rows, feature[at]] > threshold[at]).astype(np.int8)]
            total += value[at]
        return 2 * total


def train(spark: SparkSession, pages: int = 900, trees: int = 20, depth: int = 5, seed: int = 11) -> BoostedTrees:
    """Fit boosted trees on composed pages."""
    draw, rows = random.Random(seed), []
    for _ in range(pages):
        page, kept = composed_page(draw)
        nodes, _ = parse(page)
        rows += [(float(k), Vectors.dense(x)) for k, x in zip(kept, features(nodes)[1:])]
    data = spark.createDataFrame(rows, ["label", "features"]).coalesce(2)
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed).fit(data)
    out = BoostedTrees([], [], [], [], depth)
    for tree, weight in zip(fitted.trees, fitted.treeWeights):
        feature, threshold, child, value = [], [], [], []

        def add(node) -> int:
            me = len(feature)
            feature.append(0), threshold.append(np.inf), child.append([me, me]), value.append(node.prediction() * weight)
            if node.subtreeDepth():
                feature[me], threshold[me] = node.split().featureIndex(), node.split().threshold()
                child[me] = [add(node.leftChild()), add(node.rightChild())]
            return me

        add(tree._java_obj.rootNode())
        for to, column in zip((out.feature, out.threshold, out.child, out.value), (feature, threshold, child, value)):
            to.append(np.array(column))
    return out


def extract_text(pages: DataFrame, keys: list[str], page: str = "html", model: BoostedTrees | None = None) -> DataFrame:
    """``keys`` and ``text``, the main text of each page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks follow each other in page order, one per line.  A NULL
    or empty page, or one without an article, gives an empty text.
    """
    model = model or train(pages.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "page")):
            parsed = [parse(value or "") for value in batch.column("page").to_pylist()]
            odds = model.odds(np.concatenate([features(nodes) for nodes, _ in parsed]))
            texts, start = [], 0
            for nodes, flow in parsed:
                texts.append(render(nodes, flow, decode(nodes, odds[start:start + len(nodes)])))
                start += len(nodes)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), pa.array(texts, pa.string())],
                                             [*keys, "text"])

    schema = ", ".join(f"`{k}` {pages.schema[k].dataType.simpleString()}" for k in keys)
    return with_workers(pages).select(*keys, F.col(page).alias("page")).mapInArrow(compute, f"{schema}, text string")


def run_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    texts = extract_text(read_table(spark, root, "pages"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))
