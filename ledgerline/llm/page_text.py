"""Main text of web pages by message passing on the tree of elements.

Every block element is a variable, main text or not, in a tree-structured
graphical model. What an element looks like (tag, class and id words, length
and links of its own text) speaks for or against it, and potentials tie each
element to its parent. Sum-product messages run from the leaves to the root and
back, and each element's marginal then rests on the whole page. All potentials
are counted on labelled pages.
"""

from __future__ import annotations

import html as html_lib
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.labelled_pages import LABELLED_PAGES
from ledgerline.session import ship_python_code

#: A quote opens a value only right behind an equals sign; elsewhere it is a character like any other.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|<[!?/][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"(class|id|data-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NAME = re.compile(r"[a-z]+")
#: Elements whose content is not markup, and of these the ones never shown as text of the page.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: An element that ends when one of the named elements starts inside it.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
             "option": {"option"}}
_SMOOTHING = 0.3


class Element:
    __slots__ = ("tag", "names", "label", "parent", "length", "linked")

    def __init__(self, tag, names, label, parent):
        self.tag, self.names, self.label, self.parent = tag, names, label, parent
        self.length = self.linked = 0

    def signs(self) -> list[str]:
        size = min(3, len(str(self.length))) if self.length else 0
        links = round(2 * self.linked / self.length) if self.length else 0
        return [f"tag {self.tag}", f"size {size}", f"links {links}", *(f"name {n}" for n in self.names)]


def read_page(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """A page's block elements, parents first, and its runs of text as ``(element, text)`` in page order.

    Unclosed and wrongly nested elements are tolerated. An empty run marks the border of a block.
    """
    elements, runs = [Element("page", (), "rest", -1)], []
    # No tag ends behind the last of these, so none is searched there, nor in a comment left open.
    last = page.rfind(">") + 1
    opened = page.find("<!--", last)
    page = page if opened < 0 else page[:opened]
    open_blocks, links, at = [0], 0, 0
    while True:
        m = _MARKUP.search(page, at, last)
        text = page[at:m.start() if m else len(page)]
        if text:
            runs.append((open_blocks[-1], text))
            size = len(text.strip())
            elements[open_blocks[-1]].length += size
            elements[open_blocks[-1]].linked += size if links else 0
        if not m:
            return elements, runs
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            if at == last and m[0].startswith("<!--") and not m[0].endswith("-->"):
                return elements, runs
            continue
        if tag == "a":
            links = 0 if m[1] else 1
        if tag == "br":
            runs.append((open_blocks[-1], " "))
        if tag in _INLINE or tag in _VOID and tag != "hr":
            continue
        if tag in _RAW:
            if not m[1] and not m[3].endswith("/"):
                end = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        runs.append((open_blocks[-1], ""))
        if m[1]:
            for depth in range(len(open_blocks) - 1, 0, -1):
                if elements[open_blocks[depth]].tag == tag:
                    del open_blocks[depth:]
                    break
            continue
        if tag == "hr":
            continue
        top = elements[open_blocks[-1]].tag
        if top == "p" or tag in _ENDED_BY.get(top, ()):
            open_blocks.pop()
        found = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(m[3])} if m[3] else {}
        names = tuple(set(_NAME.findall(f"{found.get('class', '')} {found.get('id', '')}".lower())))
        parent = open_blocks[-1]
        elements.append(Element(tag, names, found.get("data-label", elements[parent].label), parent))
        open_blocks.append(len(elements) - 1)


def fit_page_model(pages=LABELLED_PAGES) -> dict:
    """Log odds of each sign for main text, and the parent-child potentials, counted on labelled pages."""
    signs, totals, ties = (Counter(), Counter()), [0, 0], np.full((2, 2), _SMOOTHING)
    for page in pages:
        elements, _ = read_page(page)
        for e in elements:
            main = int(e.label == "main")
            totals[main] += 1
            signs[main].update(e.signs())
            if e.parent >= 0:
                ties[int(elements[e.parent].label == "main"), main] += 1
    odds = {s: float(np.log((signs[1][s] + _SMOOTHING) / (totals[1] + 2 * _SMOOTHING))
                     - np.log((signs[0][s] + _SMOOTHING) / (totals[0] + 2 * _SMOOTHING))) for s in signs[0] | signs[1]}
    return {"odds": odds, "ties": (ties / ties.sum(axis=1, keepdims=True)).tolist()}


def main_marginals(elements: list[Element], model: dict) -> list[float]:
    """The probability of each element to be main text, by one upward and one downward pass of messages."""
    odds, ((rr, rm), (mr, mm)) = model["odds"], model["ties"]
    # A pair is kept as (rest, main), scaled to a sum of 1.
    belief = []
    for e in elements:
        x = 2.718281828459045 ** max(-30.0, min(30.0, sum(odds.get(s, 0.0) for s in e.signs())))
        belief.append((1 / (1 + x), x / (1 + x)))
    up = [(0.5, 0.5)] * len(elements)
    for i in range(len(elements) - 1, 0, -1):
        r, m = belief[i]
        a, b = r * rr + m * rm, r * mr + m * mm
        up[i] = (a / (a + b), b / (a + b))
        p = elements[i].parent
        a, b = belief[p][0] * up[i][0], belief[p][1] * up[i][1]
        belief[p] = (a / (a + b), b / (a + b))
    for i in range(1, len(elements)):
        p = elements[i].parent
        a, b = belief[p][0] / max(up[i][0], 1e-300), belief[p][1] / max(up[i][1], 1e-300)
        a, b = a / (a + b), b / (a + b)
        r, m = belief[i][0] * (a * rr + b * mr), belief[i][1] * (a * rm + b * mm)
        belief[i] = (r / (r + m), m / (r + m))
    return [m for _, m in belief]


def main_text(page: str | None, model: dict) -> str:
    """The text of all elements that are more likely main text than not, blocks joined by one space."""
    if not page:
        return ""
    elements, runs = read_page(page)
    wanted = [m > 0.5 for m in main_marginals(elements, model)]
    blocks, block = [], []
    for element, text in runs:
        if not text:
            blocks.append("".join(block))
            block = []
        elif wanted[element]:
            block.append(text)
    blocks.append("".join(block))
    return " ".join(t for t in (" ".join(html_lib.unescape(b).split()) for b in blocks) if t)


def main_text_of(pages: DataFrame, html_col: str = "html", labelled_pages=LABELLED_PAGES) -> Column:
    """The main text of each whole page; empty for null pages and pages without any."""
    ship_python_code()
    model = fit_page_model(labelled_pages)

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, model) for page in column], dtype="object")

    return extract(pages[html_col])
