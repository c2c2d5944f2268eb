"""Main text of web pages, by a linear-chain conditional random field over the leaf blocks of the page tree.

A leaf block is the text between two block-level tags. Its features are the tags, classes and ids above it and the
look of its text; the chain adds that main blocks follow main blocks. Labels are decoded by Viterbi.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = set("head script style noscript template title svg iframe object select textarea".split())
_IN_HEAD = set("base link meta noscript script style template title".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


class _Blocks(HTMLParser):
    """Collects (text, names above it, characters inside links) for each leaf block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found, self.open, self.parts, self.linked = [], [], [], 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            names = {name for tag, own in self.open if tag not in _INLINE for name in own}
            self.found.append((text, names, self.linked))
        self.parts, self.linked = [], 0

    def _close(self, tags: set[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] not in _INLINE and self.open[i][0] != "p":
                return

    def _end_head(self) -> None:
        """Close a head whose end tag was left out, as content that cannot stand in it begins."""
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def _end_drawing(self) -> None:
        """Close a drawing that was left open, as a block that cannot stand in it begins."""
        names = [tag for tag, _ in self.open]
        if "svg" in names and "foreignobject" not in names:
            del self.open[names.index("svg") :]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._end_head()
        if tag in _ENDS_PARAGRAPH:
            self._end_drawing()
        if tag in _INLINE:
            if tag == "br":
                self.parts.append(" ")
        else:
            self.flush()
            if tag in _ENDS_PARAGRAPH:
                self._close({"p"})
            if tag in _CLOSES:
                self._close(_CLOSES[tag])
        if tag not in _EMPTY:
            words = re.findall(r"[a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())
            self.open.append((tag, {f"<{tag}>", *words}))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if tag in _INLINE and self.open[i][0] not in _INLINE:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not any(tag in _UNSEEN for tag, _ in self.open):
            self.parts.append(data)
            if any(tag == "a" for tag, _ in self.open):
                self.linked += len(data)


def leaf_blocks(html: str) -> list[tuple[str, set[str], int]]:
    """The visible leaf blocks of a page, in page order, white space turned into single spaces."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.found


def _features(block: tuple[str, set[str], int]) -> list[str]:
    text, names, linked = block
    return [*names, "any", f"length {min(len(text).bit_length(), 9)}", f"links {min(3 * linked // len(text), 3)}", "sign" if text[0] in "©®" else "plain"]


@dataclass
class Extractor:
    """Weight of every feature for a main block, and of each step between other (0) and main (1) blocks."""

    weights: dict[str, float]
    steps: np.ndarray

    def main_blocks(self, blocks: list[tuple[str, set[str], int]]) -> list[int]:
        """The most likely labels of a page's blocks (Viterbi)."""
        (aa, ab), (ba, bb) = self.steps.tolist()
        other, main, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            gain = sum(self.weights.get(name, 0.0) for name in _features(block))
            if i:
                back.append((int(ba + main > aa + other), int(bb + main > ab + other)))
                other, main = max(aa + other, ba + main), max(ab + other, bb + main)
            main += gain
        labels = [int(main > other)] if blocks else []
        for came in reversed(back):
            labels.append(came[labels[-1]])
        return labels[::-1]

    def text(self, html: str | None) -> str:
        blocks = leaf_blocks(html or "")
        return "\n\n".join(block[0] for block, main in zip(blocks, self.main_blocks(blocks)) if main)


def fit_extractor(pages: Iterable[tuple[str, list[bool]]], epochs: int = 12, rate: float = 0.2) -> Extractor:
    """Maximise the likelihood of labelled pages (html, label of each leaf block) by gradient ascent."""
    model = Extractor({}, np.zeros((2, 2)))
    pages = [([_features(b) for b in leaf_blocks(html)], np.array(labels, dtype=int)) for html, labels in pages]
    for epoch in range(epochs):
        speed = rate / (1 + 0.3 * epoch)
        for rows, labels in pages:
            gains = [sum(model.weights.get(name, 0.0) for name in row) for row in rows]
            ahead, back = [np.array([0.0, gains[0]])], [np.zeros(2)]
            for gain in gains[1:]:
                ahead.append(np.logaddexp.reduce(ahead[-1][:, None] + model.steps, axis=0) + [0.0, gain])
            for gain in gains[:0:-1]:
                back.append(np.logaddexp.reduce(model.steps + back[-1] + [0.0, gain], axis=1))
            back, total = back[::-1], np.logaddexp.reduce(ahead[-1])
            slopes = np.zeros((2, 2))
            for i, row in enumerate(rows):
                error = labels[i] - np.exp(ahead[i][1] + back[i][1] - total)
                for name in row:
                    model.weights[name] = model.weights.get(name, 0.0) * (1 - 1e-4) + speed * error
                if i:
                    slopes -= np.exp(ahead[i - 1][:, None] + model.steps + back[i] + [0.0, gains[i]] - total)
                    slopes[labels[i - 1], labels[i]] += 1
            model.steps += speed * slopes / len(rows)
    model.weights = {name: float(weight) for name, weight in model.weights.items()}
    return model


# Building blocks of the labelled pages: what surrounds an article, and what can stand inside it without belonging
# to it. TEXT stands for a sentence or more, WORD for a word or two, REPLIES for a usual name of reader comments.
_REPLIES = ("comments", "comment-list", "commentlist", "replies", "responses", "discussion", "disqus_thread", "reader-comments", "respond", "feedback")
_AROUND = (
    '<nav><ul><li><a href="#">WORD</a></li><li><a href="#">WORD</a></li><li><a href="#">WORD</a></li></ul></nav>',
    '<div class="menu"><a href="#">WORD</a></div>', '<header><p>WORD</p></header>', '<div id="header"><div>TEXT</div></div>',
    '<aside><h3>WORD</h3><p>TEXT</p></aside>', '<div class="sidebar"><p>TEXT</p><ul><li><a href="#">TEXT</a></li></ul></div>',
    '<div class="ad">TEXT</div>', '<div class="advert ads">TEXT</div>', '<div class="promo banner sponsored">TEXT</div>',
    '<div class="cookie notice" role="alert"><p>TEXT</p></div>', '<form><label>WORD</label><p>TEXT</p><button>WORD</button></form>',
    '<div class="newsletter subscribe"><p>TEXT</p></div>', '<section class="comments" id="comments"><h2>WORD</h2><p>TEXT</p><div class="comment"><p>TEXT</p></div></section>',
    '<ol class="REPLIES"><li><p>TEXT</p></li><li>TEXT</li></ol>', '<div id="REPLIES"><h3>WORD</h3><p>TEXT</p><p>TEXT</p></div>',
    '<section class="REPLIES"><article><header>WORD</header><p>TEXT</p></article></section>', '<ul class="REPLIES"><li class="comment reply"><div>TEXT</div></li></ul>',
    '<div class="related share social"><a href="#">TEXT</a></div>', '<footer>&copy; WORD. TEXT</footer>', '<div class="footer"><p>TEXT</p></div>',
)
_ARTICLES = (
    ("<article>", "</article>"), ("<main><article>", "</article></main>"), ('<div class="content">', "</div>"),
    ('<main class="main">', "</main>"), ('<div id="main"><div class="post entry">', "</div></div>"), ('<section class="article body">', "</section>"),
)
_INSIDE = ("<p>TEXT</p>",) * 6 + ("<h2>WORD</h2>", "<ul><li>TEXT</li></ul>", "<blockquote><p>TEXT</p></blockquote>", "<p>WORD</p>", "<pre>TEXT</pre>", "<table><tr><td>WORD</td></tr></table>", "<div>TEXT</div>",
    '<p><a href="#">TEXT</a></p>', '<p><a href="#">WORD</a></p>', '<ul><li><a href="#">TEXT</a></li></ul>')


def labelled_pages(count: int = 600, seed: int = 0) -> list[tuple[str, list[bool]]]:
    """Pages put together from the parts above, with the label of each leaf block."""
    random, pages = np.random.default_rng(seed), []

    def filled(part: str) -> str:
        part = part.replace("REPLIES", str(random.choice(_REPLIES)))
        part = re.sub("TEXT", lambda _: " ".join(["word"] * int(random.geometric(0.03))) + ".", part)
        return re.sub("WORD", lambda _: "word" * int(random.integers(1, 4)), part)

    for _ in range(count):
        start, end = _ARTICLES[random.integers(len(_ARTICLES))]
        parts = [(p, False) for p in random.choice(_AROUND, random.integers(0, 5))] + [(start + "<h1>WORD</h1>", True)]
        for p in random.choice(_INSIDE, random.integers(1, 12)):
            parts.append((p, True))
            if random.random() < 0.12:
                parts.append((random.choice(_AROUND), False))
        parts += [(end, True)] + [(p, False) for p in random.choice(_AROUND, random.integers(0, 5))]
        html, labels = "", []
        for part, main in parts:
            part = filled(str(part))
            html += part
            labels += [main] * len(leaf_blocks(part))
        pages.append((f"<html><body>{html}</body></html>", labels))
    return pages


def extract_text(pages: DataFrame, model: Extractor | None = None) -> DataFrame:
    """`pages` (html) with all columns and `text`, the main blocks joined by blank lines.

    Whole pages are read. Null and empty pages, and those without a main block, have an empty text; broken markup is
    read as far as it goes; repeated rows are all returned; a column `text` is replaced. Without a model, one is
    trained on `labelled_pages`.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or fit_extractor(labelled_pages()))

    @F.pandas_udf("string")
    def main_text(html: pd.Series) -> pd.Series:
        return pd.Series([shared.value.text(h) for h in html], dtype=object)

    return pages.withColumn("text", main_text("html"))
