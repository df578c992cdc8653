"""Main text of web pages, by a graphical model on the tree of their elements.

Every element is either content or frame (menus, adverts, notices, comments). What an
element is called, holds and links to speaks for one of the two, and so does the state
of its parent. Messages passed up and down the tree give each element's exact
probability of being content. The model learns from pages that name their article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import column
from shelfrank.llm.words import text_slices

# Names of elements, and words in their class, id and role, that tell what they hold.
FRAME_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
MAIN_TAGS = {"article", "main"}
FRAME_WORDS = set(
    """ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies copyright dialog disclaimer footer form header legal login masthead menu modal nav navbar navigation
    newsletter notice notification pagination popup promo promotion recommended related reply replies respond search share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
MAIN_WORDS = {"article", "content", "entry", "main", "post", "story"}
PROSE_TAGS = {"p", "blockquote", "pre", "h1", "h2", "h3", "h4", "h5", "h6", "figcaption", "td", "dd"}
LIST_TAGS = {"ul", "ol", "li", "dl", "dt"}
INLINE_TAGS = set("a abbr b bdi bdo cite code data dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
EMPTY_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose inside is never text of the page; that of the first ones is not even markup.
RAW_TAGS = {"script", "style", "textarea", "title", "iframe", "noscript", "xmp"}
UNREAD_TAGS = RAW_TAGS | {"button", "select", "svg", "template", "object", "canvas", "audio", "video"}
# A start tag ends open elements of these kinds, if only inline elements lie between.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}}

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>""")
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SENTENCE = re.compile(r"[.!?…。]")

# What speaks for content: weights before learning, which learning is held close to.
FEATURES = {
    "any": -0.5,
    "named as frame": -9.0,
    "named as main": 3.0,
    "prose element": 0.5,
    "link": -0.5,
    "list": -0.5,
    "length of own text": 0.5,
    "share of subtree in links": -1.5,
    "sentences": 0.5,
}
# Log potentials of (parent, child), each frame or content: for blocks, for blocks whose nearest named
# surroundings are frame or main text, and for inline elements.
COUPLING = [
    [[1.0, -1.0], [-2.0, 2.0]],
    [[3.0, -3.0], [-1.0, 1.0]],
    [[1.0, -1.0], [-3.5, 3.5]],
    [[3.0, -3.0], [-3.0, 3.0]],
]
IN_MAIN, INLINE = 2, 3


def _named(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element's tag, class, id or role says that it is frame, or main text."""
    words = {w.lower() for found in NAMES.findall(attributes) for w in WORD.findall("".join(found))} if "=" in attributes else set()
    frame = tag in FRAME_TAGS or not words.isdisjoint(FRAME_WORDS)
    return frame, not frame and (tag in MAIN_TAGS or not words.isdisjoint(MAIN_WORDS))


class Forest:
    """The element trees of several pages. An element comes before all that it holds."""

    def __init__(self) -> None:
        self.parent: list[int] = []
        self.depth: list[int] = []
        self.end: list[int] = []  # the first element behind all that an element holds
        self.flags: list[tuple[bool, ...]] = []  # named as frame, named as main, prose, link, list
        self.named: list[int] = []  # what the nearest named element says, itself included: frame 0, main 1, none -1
        self.kind: list[int] = []  # of its coupling with its parent
        self.texts: list[list[tuple[int, str]]] = []  # of each page: element and text, -1 for a gap

    def add(self, page: str) -> None:
        """Parse a page, well-formed or not."""
        texts: list[tuple[int, str]] = []
        self.texts.append(texts)
        stack: list[tuple[int, str]] = []
        open_tags: dict[str, int] = {}

        def push(tag: str, attributes: str) -> None:
            above = stack[-1][0] if stack else -1
            around = self.named[above] if stack else -1
            frame, main = _named(tag, attributes)
            self.parent.append(above)
            self.depth.append(len(stack))
            self.end.append(0)
            self.flags.append((frame, main, tag in PROSE_TAGS, tag == "a", tag in LIST_TAGS))
            self.named.append(0 if frame else 1 if main else around)
            self.kind.append(INLINE if tag in INLINE_TAGS else around + 1)
            stack.append((len(self.parent) - 1, tag))
            open_tags[tag] = open_tags.get(tag, 0) + 1

        def pop() -> str:
            i, tag = stack.pop()
            self.end[i] = len(self.parent)
            open_tags[tag] -= 1
            return tag

        def end_implied(kinds: set[str]) -> None:
            while any(open_tags.get(k) for k in kinds):
                k = len(stack) - 1
                while stack[k][1] in INLINE_TAGS:
                    k -= 1
                if k < 0 or stack[k][1] not in kinds:
                    return
                while len(stack) > k:
                    pop()

        push("", "")
        at = 0
        while at < len(page):
            start = page.find("<", at)
            start = len(page) if start < 0 else start
            if start > at:
                text = page[at:start]
                texts.append((stack[-1][0], text) if not text.isspace() else (-1, " "))
            if start == len(page):
                break
            if page.startswith("<!--", start):
                at = page.find("-->", start + 2) + 3
                if at == 2:
                    break
                continue
            found = TAG.match(page, start)
            if not found:
                if page[start + 1 : start + 2] in ("!", "?", "/"):
                    at = page.find(">", start) + 1 or len(page)
                elif page[start + 1 : start + 2].isalpha():
                    break  # a tag that never ends
                else:
                    texts.append((stack[-1][0], "<"))
                    at = start + 1
                continue
            at = found.end()
            closing, tag, attributes = found[1], found[2].lower(), found[3]
            if tag not in INLINE_TAGS:
                texts.append((-1, " "))
            if closing:
                if open_tags.get(tag):
                    while pop() != tag:
                        pass
            elif tag in EMPTY_TAGS:
                continue
            elif tag in UNREAD_TAGS:
                last = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
                if last or tag in RAW_TAGS:
                    at = last.end() if last else len(page)
            else:
                if tag not in INLINE_TAGS:
                    end_implied(ENDS.get(tag, {"p"}))
                push(tag, attributes)
        while stack:
            pop()

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Parent, depth, features and kind of coupling of every element."""
        n = len(self.parent)
        flags = np.array(self.flags, float).reshape(n, 5)
        own, sentences = np.zeros(n), np.zeros(n)
        for texts in self.texts:
            for i, text in texts:
                if i >= 0:
                    own[i] += len(text)
                    sentences[i] = sentences[i] or SENTENCE.search(text) is not None
        end = np.array(self.end, np.int64)
        # Text inside links: each link's whole subtree, counted once where links are nested.
        edges = np.zeros(n + 1)
        links = np.flatnonzero(flags[:, 3])
        np.add.at(edges, links, 1)
        np.add.at(edges, end[links], -1)
        linked = own * (np.cumsum(edges)[:-1] > 0)
        within = [np.append(0, np.cumsum(x)) for x in (own, linked)]
        total, in_links = (c[end] - c[:-1] for c in within)
        features = [np.ones(n), *flags.T, np.log1p(own) / 5, in_links / np.maximum(total, 1), sentences]
        return np.array(self.parent), np.array(self.depth), np.stack(features, axis=1), np.array(self.kind)


def _either(x: np.ndarray, axis: int) -> np.ndarray:
    """Log of a sum of two exponentials along an axis."""
    return np.logaddexp(*np.moveaxis(x, axis, 0))


class PageModel:
    """Weights of the features and potentials of parents and children."""

    def __init__(self) -> None:
        self.weights = np.array(list(FEATURES.values()))
        self.coupling = np.array(COUPLING)

    def marginals(self, parent: np.ndarray, depth: np.ndarray, features: np.ndarray, kind: np.ndarray):
        """Probability of content of each element, and of each state of its parent and itself."""
        up = np.zeros((len(parent), 2))
        up[:, 1] = features @ self.weights
        pull = self.coupling[kind]
        message = np.zeros((len(parent), 2))
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        for level in reversed(levels[1:]):
            message[level] = _either(pull[level] + up[level][:, None, :], 2)
            np.add.at(up, parent[level], message[level])
        belief = up.copy()
        pairs = np.zeros((len(parent), 2, 2))
        for level in levels[1:]:
            rest = belief[parent[level]] - message[level]
            pairs[level] = pull[level] + rest[:, :, None] + up[level][:, None, :]
            belief[level] = _either(pairs[level], 1)
        scale = _either(belief, 1)
        pairs = np.exp(pairs - scale[:, None, None])
        pairs[levels[0]] = 0
        return np.exp(belief[:, 1] - scale), pairs

    def train(self, forest: Forest, steps: int = 150, pace: float = 0.1, hold: float = 0.0005) -> PageModel:
        """Adam on the likelihood of the labels that the pages' own names give.

        An element is content if the nearest named one of its ancestors, itself included, is
        named as main text. Pages are learned from twice, the second time without their names
        for main text, since many pages have none.
        """
        parent, depth, features, kind = forest.arrays()
        label = (np.array(forest.named) == 1).astype(int)
        nameless = features.copy()
        nameless[:, 2] = 0
        n = len(parent)
        parent = np.concatenate([parent, np.where(parent < 0, -1, parent + n)])
        depth, label = np.tile(depth, 2), np.tile(label, 2)
        kind = np.concatenate([kind, np.where(kind == IN_MAIN, 0, kind)])
        features = np.concatenate([features, nameless])
        start = np.concatenate([self.weights, self.coupling.ravel()])
        value, first, second = start.copy(), np.zeros(len(start)), np.zeros(len(start))
        child = np.flatnonzero(parent >= 0)
        seen = np.zeros(self.coupling.shape)
        np.add.at(seen, (kind[child], label[parent[child]], label[child]), 1)
        for step in range(1, steps + 1):
            content, pairs = self.marginals(parent, depth, features, kind)
            expected = np.stack([pairs[kind == k].sum(axis=0) for k in range(len(seen))])
            slope = np.concatenate([features.T @ (content - label), (expected - seen).ravel()]) / len(parent)
            slope += hold * (value - start)
            first += 0.1 * (slope - first)
            second += 0.001 * (slope * slope - second)
            value -= pace * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            self.weights, self.coupling = value[: len(self.weights)], value[len(self.weights) :].reshape(seen.shape)
        return self


def train_pages(pages: DataFrame, *, page_id: str = "page_id", page: str = "html", sample: int = 400) -> PageModel:
    """Train on about ``sample`` pages, chosen by a hash of their id; those that name no main text teach nothing.

    With none left, the model keeps the weights that it starts from.
    """
    n = pages.count()
    chosen = F.pmod(F.xxhash64(column(pages, page_id)), F.lit(1_000_000)) < F.lit(1_000_000 * min(1.0, sample / max(n, 1)))
    found = pages.where(chosen).select(column(pages, page).cast("string").alias("html")).limit(2 * sample).toArrow()
    forest = Forest()
    for text in found.column("html").to_pylist():
        one = Forest()
        one.add(text or "")
        if any(flags[1] for flags in one.flags):
            forest.add(text)
    return PageModel().train(forest) if forest.parent else PageModel()


def main_text(page: Column, model: PageModel) -> Column:
    """Main text of a column of whole pages: a struct of text and score.

    Character references are decoded, white space becomes one space, and blocks follow each
    other in page order with a space between. The score is the mean probability with which the
    page's characters were kept or left out. A null or empty page has an empty text and score 0.
    """

    @F.arrow_udf("text string, score double")
    def extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for whole in columns:
            kept: list[str] = []
            scores: list[float] = []
            for part in text_slices(pa.RecordBatch.from_arrays([whole], ["html"]), 0):
                forest = Forest()
                for text in part.column(0).to_pylist():
                    forest.add(text or "")
                content = model.marginals(*forest.arrays())[0]
                sure = np.maximum(content, 1 - content).tolist()
                content = (content >= 0.5).tolist()
                for texts in forest.texts:
                    chosen = "".join([t for i, t in texts if i < 0 or content[i]])
                    kept.append(" ".join((html.unescape(chosen) if "&" in chosen else chosen).split()))
                    sizes = [(len(t), sure[i]) for i, t in texts if i >= 0]
                    scores.append(sum(n * p for n, p in sizes) / max(sum(n for n, _ in sizes), 1))
            yield pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(scores, pa.float64())], ["text", "score"])

    return extract.asNondeterministic()(page.cast("string"))
