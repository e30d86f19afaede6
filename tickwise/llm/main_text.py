"""Extract the main text of web pages with boosted trees over their nodes.

Each page becomes a tree of elements.  Boosted trees judge every node by where
the page's text lies, by links, and by the words in attributes, whose weight is
learned too.  One pass over the page then picks the most likely choice in which
nothing below a dropped node is kept.

Pages that mark their content with <article> or <main> are the examples to learn
from.  These tags are hidden from the trees, so that what is learned holds for
pages without them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE = 400                # pages learned from
TREES, DEPTH, RATE = 30, 3, 0.3

# a tag ends at the first > outside a value; only a quote right after = opens a quoted value
_TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)
    ((?:[^>=]++|=(?:\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*))?)*+)>|<[!?][^>]*>""", re.S | re.X)
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Elements without content, elements whose content isn't page text, and inline elements.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HIDDEN = frozenset("script style title head noscript template svg textarea select button iframe object".split())
#: Hidden elements with nothing but text inside, which last to the page's end if they aren't closed.
_RAW = frozenset("script style title textarea iframe".split())
_INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small
span strike strong sub sup time tt u var wbr""".split())
#: What an opening tag closes when it is still open.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
#: Elements that HTML gives a role beside the content.
_BESIDE = frozenset("aside dialog footer form header menu nav".split())
#: Words that often name page furniture.  They count as if seen outside the content of a few pages; examples outweigh them.
HINTS = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
footer header login menu nav navbar newsletter notice pagination popup promo recommended related replies share sidebar social
sponsored subscribe toolbar widget""".split())
HINT_PAGES = 20


class Node:
    """An element with its text runs and children in page order."""

    __slots__ = ("attributes", "children", "links", "number", "parent", "parts", "size", "tag", "tags")

    def __init__(self, tag: str, parent: Node | None, attributes: str = ""):
        self.tag, self.parent, self.attributes = tag, parent, attributes
        self.children: list[Node] = []
        self.parts: list[str | Node] = []
        self.size = self.links = self.tags = self.number = 0


def parse(html: str) -> list[Node]:
    """The page's block elements, parents first.  Inline elements belong to their block."""
    node = root = Node("html", None)
    nodes, at, link = [root], 0, 0
    unclosed: set[str] = set()
    opened = Counter()
    last = html.rfind(">")          # no tag ends after it
    while at <= last and (m := _TOKEN.search(html, at)):
        if m.start() > at:
            _add_text(node, html[at:m.start()], link)
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in _HIDDEN and not m[1]:
            at = _after_hidden(html, tag, m[3], at, unclosed)
        elif tag in _INLINE:
            node.tags += 1
            link = link + (-1 if m[1] else 1) if tag == "a" else link
            link = max(0, link)
            if tag == "br":
                node.parts.append(" ")
        elif m[1]:
            if opened[tag]:
                while node.tag != tag:
                    opened[node.tag] -= 1
                    node = node.parent
                opened[tag] -= 1
                node, link = node.parent, 0
        elif tag not in _VOID and tag not in ("html", "body"):
            link = 0
            closed = ["p"], _CLOSES.get(tag, ()), ["tr"] if tag == "tr" else ()
            for names in closed:
                if node.tag in names:
                    opened[node.tag] -= 1
                    node = node.parent
            child = Node(tag, node, m[3])
            child.number = len(node.children)
            node.children.append(child)
            node.parts.append(child)
            nodes.append(child)
            opened[tag] += 1
            node = child
    _add_text(node, html[at:], link)
    return nodes


def _after_hidden(html: str, tag: str, attributes: str, at: int, unclosed: set[str]) -> int:
    """Where the page goes on after a hidden element whose opening tag ends at ``at``.

    Of an element that isn't closed only the tag is skipped, as the page's text may follow.  ``unclosed`` collects
    the names of which no tag follows.
    """
    if tag == "svg" and attributes.endswith("/"):
        return at
    if tag not in unclosed:
        # a button, select or svg that starts before the last one ended shows that the last one wasn't closed
        opening = "/?" if tag in ("button", "select", "svg") else "/"
        end = re.compile(f"<({opening}){re.escape(tag)}(?![\\w-])[^>]*>", re.I).search(html, at)
        if end and end[1]:
            return end.end()
        if not end:
            unclosed.add(tag)
    if tag in _RAW:
        return len(html)
    if tag in ("head", "object", "noscript", "template") and "body" not in unclosed:
        body = re.compile("<body", re.I).search(html, at)       # these end where the body starts, if not closed
        if body:
            return body.start()
        unclosed.add("body")
    return at


def _add_text(node: Node, text: str, link: int) -> None:
    if text:
        node.parts.append(text)
        size = len(text) if len(text) > 40 else len(text.strip())
        node.size += size
        node.links += size if link else 0


def _words(node: Node) -> set[str]:
    """Words in the element's class, id and role, and its tag if it stands for a role beside the content."""
    named = " ".join(_NAMED.findall(node.attributes)) if node.attributes else ""
    words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", named).lower()))
    return words | {f"<{node.tag}>"} if node.tag in _BESIDE else words


def _totals(nodes: list[Node], values: list[int]) -> dict[int, int]:
    """The sum of ``values`` over each node's subtree."""
    total = {id(n): v for n, v in zip(nodes, values, strict=True)}
    for n in reversed(nodes[1:]):
        total[id(n.parent)] += total[id(n)]
    return total


def _core(nodes: list[Node]) -> Node | None:
    """The <article> or <main> that holds the page's content, if it has one with a quarter of the text at least."""
    size = _totals(nodes, [n.size for n in nodes])
    marked = [n for n in nodes if n.tag in ("article", "main")]
    articles = [n for n in marked if n.tag == "article"]
    most = max(marked, key=lambda n: size[id(n)], default=None)
    article = max(articles, key=lambda n: size[id(n)], default=None)
    core = article if article and 2 * size[id(article)] > size[id(most)] else most
    return core if core and 4 * size[id(core)] >= size[id(nodes[0])] else None


def examples(nodes: list[Node]) -> np.ndarray | None:
    """What a page with marked content teaches: 1 for its content, 0 for nodes outside it and for elements inside with
    another role, -1 for what is wrapped around it.  None if the page marks no content."""
    core = _core(nodes)
    if core is None:
        return None
    found = {id(core): 1}
    while core := core.parent:
        found[id(core)] = -1
    for n in nodes:
        if id(n) not in found:
            found[id(n)] = int(found[id(n.parent)] == 1 and n.tag not in _BESIDE and n.tag != "article")
    return np.array([found[id(n)] for n in nodes])


def word_weights(pages: list[tuple[list[Node], np.ndarray]]) -> dict[str, float]:
    """Log odds that an element so named belongs to the content, by the number of pages that say so."""
    seen = {1: Counter(), 0: Counter(dict.fromkeys([*HINTS, *(f"<{t}>" for t in _BESIDE)], HINT_PAGES))}
    for nodes, labels in pages:
        for side, count in seen.items():
            count.update(set().union(*(_words(n) for n, label in zip(nodes, labels, strict=True) if label == side)))
    return {w: float(np.clip(np.log((seen[1][w] + 1) / (seen[0][w] + 1)), -3, 3)) for w in {*seen[0], *seen[1]}}


def features(nodes: list[Node], weights: dict[str, float], named: dict[int, float] | None = None) -> np.ndarray:
    """One row for each node; sizes count the whole subtree.

    ``named`` replaces the weight of some nodes' words.
    """
    size, links, tags = (_totals(nodes, values) for values in (
        [n.size for n in nodes], [n.links for n in nodes], [n.tags + 1 for n in nodes]))
    whole = max(1, size[id(nodes[0])])
    rows, above = [], {}
    for n in nodes:
        key, parent = id(n), id(n.parent)
        own = sum(weights.get(w, 0.0) for w in _words(n)) if n.attributes or n.tag in _BESIDE else 0.0
        own = (named or {}).get(key, own)
        # text directly in the children: high where paragraphs follow each other
        flow = sum(c.size - c.links for c in n.children) / whole
        worst, share, stream = above.get(parent, (0.0, 1.0, 0.0))
        held = size[key] / whole
        if own * (1 - held) < worst:        # a bad name says less about what holds most of the page
            worst, share = own * (1 - held), held
        above[key] = worst, share, max(stream, flow)
        rows.append((own, worst, share, stream, flow, size[key] / whole, links[key] / max(1, size[key]),
                     size[key] / tags[key], size.get(parent, whole) / whole,
                     links.get(parent, 0) / max(1, size.get(parent, 0))))
    return np.array(rows, np.float32)


class BoostedTrees:
    """Gradient boosting for the log loss; all nodes of a level split on one threshold each."""

    def __init__(self, weights: dict[str, float] | None = None) -> None:
        self.start, self.trees, self.weights = 0.0, [], weights or {}

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean(), 0.01, 0.99)
        self.start = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(c, np.linspace(0.03, 0.97, 24))) for c in x.T]
        binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=True)])
        score = np.full(len(y), self.start)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-score))
            slope, bend = y - p, p * (1 - p)
            leaf, splits = np.zeros(len(y), np.int64), []
            for level in range(DEPTH):
                column, cut = np.zeros(1 << level, np.int64), np.full(1 << level, np.inf)
                for k in range(1 << level):
                    rows = np.flatnonzero(leaf == k)
                    best = 1e-6
                    for j, c in enumerate(cuts):
                        g = np.bincount(binned[j, rows], slope[rows], len(c) + 1).cumsum()
                        h = np.bincount(binned[j, rows], bend[rows], len(c) + 1).cumsum()
                        gain = g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                        i = int(gain[:-1].argmax())
                        if gain[i] > best:
                            best, column[k], cut[k] = gain[i], j, c[i]
                leaf = 2 * leaf + (x[np.arange(len(y)), column[leaf]] > cut[leaf])
                splits.append((column, cut))
            total = np.bincount(leaf, slope, 1 << DEPTH) / (np.bincount(leaf, bend, 1 << DEPTH) + 1)
            self.trees.append((splits, RATE * total))
            score += RATE * total[leaf]
        return self

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds that a node is content."""
        score, rows = np.full(len(x), self.start), np.arange(len(x))
        for splits, values in self.trees:
            leaf = np.zeros(len(x), np.int64)
            for column, cut in splits:
                leaf = 2 * leaf + (x[rows, column[leaf]] > cut[leaf])
            score += values[leaf]
        return score


def choose(nodes: list[Node], margin: np.ndarray) -> set[int]:
    """Nodes to keep: the likeliest choice in which a kept node's parents are kept.

    A node is worth its own log odds and what its children are worth if kept;
    a subtree worth nothing is dropped whole.
    """
    worth = {id(n): float(m) for n, m in zip(nodes, margin, strict=True)}
    for n in reversed(nodes[1:]):
        worth[id(n.parent)] += max(0.0, worth[id(n)])
    kept = {id(nodes[0])}
    for n in nodes[1:]:
        if id(n.parent) in kept and worth[id(n)] > 0:
            kept.add(id(n))
    return kept


def page_text(nodes: list[Node], kept: set[int]) -> str:
    """Blocks of the kept nodes in page order, white space folded, one line each."""
    blocks, waiting = [], [(nodes[0], 0, [])]
    while waiting:
        node, i, run = waiting.pop()
        while i < len(node.parts) and isinstance(node.parts[i], str):
            run.append(node.parts[i])
            i += 1
        line = " ".join(unescape("".join(run)).split())
        if line:
            blocks.append(line)
        if i < len(node.parts):
            waiting.append((node, i + 1, []))
            if id(node.parts[i]) in kept:
                waiting.append((node.parts[i], 0, []))
    return "\n".join(blocks)


def learn_pages(pages: DataFrame, sample: int = SAMPLE) -> BoostedTrees:
    """Trees learned from ``sample`` different pages at most, chosen by a hash of the html.

    Copies are merged and most pages ruled out before any page leaves its
    executor, so what reaches the driver doesn't grow with the table.
    """
    hashed = pages.where("html is not null").select("html", F.xxhash64("html").alias("hash"))
    different = hashed.agg(F.approx_count_distinct("hash")).first()[0]
    chance = F.pmod("hash", F.lit(1 << 40)) / (1 << 40)
    chosen = (hashed.where(chance < 2 * sample / max(1, different)).groupBy("hash").agg(F.min("html").alias("html"))
              .orderBy("hash").limit(sample).collect())
    return learn_trees([parse(r["html"]) for r in chosen])


def _with_replies(nodes: list[Node], labels: np.ndarray, other: list[Node], share: float) -> tuple[list[Node], np.ndarray]:
    """The page with a comment block: one or more paragraphs of another page's content, up to ``share`` of its own."""
    core = _core(nodes)
    block = Node("div", core.parent, " class=comments")
    added, room = [block], share * _totals(nodes, [n.size for n in nodes])[id(core)]
    for found in sorted(_core(other).children, key=lambda n: n.size):
        if 0 < found.size <= room or len(added) == 1:
            reply = Node(found.tag, block)
            reply.size, reply.links, reply.tags = found.size, found.links, found.tags
            room -= reply.size
            added.append(reply)
    block.children = added[1:]
    return nodes + added, np.concatenate([labels, np.zeros(len(added), int)])


def learn_trees(pages: list[list[Node]]) -> BoostedTrees:
    """Trees learned from the pages that mark their content.

    Each page is shown four times: as it is, without the words in attributes, with
    words of furniture on its content, and with a comment block.  So words decide
    where the page's structure doesn't, and only there.  SHORT_PAGES are added.
    """
    pages = [*pages, *map(parse, SHORT_PAGES)]
    marked = [(nodes, found) for nodes in pages if (found := examples(nodes)) is not None]
    weights = word_weights(marked)
    x, y = [], []
    for i, (nodes, labels) in enumerate(marked):
        core = _core(nodes)
        longer, known = _with_replies(nodes, labels, marked[i - 1][0], 0.1 + i % 5 / 10)
        x.append(features(longer, weights))
        y.append(known != 0)
        for named in ({}, {id(n): 0.0 for n in nodes}, {id(core): -3.0}):
            x.append(features(nodes, weights, named))
            y.append(labels != 0)
    return BoostedTrees(weights).fit(np.concatenate(x), np.concatenate(y).astype(np.float64))


_MENU = "<nav><ul>" + "<li><a href=/>Some topic</a></li>" * 5 + "</ul></nav>"
#: Short articles between links and notes, which few sites have enough of to learn from.
SHORT_PAGES = [f"<body>{_MENU}<div>A short note on the page</div><article><h1>Headline of it</h1>"
               f"{('<p>' + 'Some words. ' * words + '</p>') * paragraphs}</article><div>Another note on the page</div>"
               f"<footer>All rights reserved</footer>" for words in range(1, 11) for paragraphs in range(2, 8)]


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``text``, the main text of each page's ``html``, empty if there is none or html is NULL.

    A column already called ``text`` is replaced.
    """
    kept = pages.drop("text")
    schema = T.StructType([*kept.schema.fields, T.StructField("text", T.StringType())])
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 100):
                part = batch.slice(i, 100)
                parsed = [parse(h or "") for h in part.column("html").to_pylist()]
                margins = np.split(shared.value.margin(np.concatenate([features(n, shared.value.weights) for n in parsed])),
                                   np.cumsum([len(n) for n in parsed])[:-1])
                texts = [page_text(n, choose(n, m)) for n, m in zip(parsed, margins, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, "text"])

    return kept.mapInArrow(run, schema)
