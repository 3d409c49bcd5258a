"""The main text of web pages, found by composite text density.

Menus, page headers and footers, sidebars, notices, adverts, forms, scripts, styles
and reader comments are left out by their elements, roles and class names. A name does not
count where the main text can only be inside that element. For every
other node, characters per tag, lowered by its share of links, give a density. The
node whose children have the largest sum of densities is the heart of the page; an
article or main element that holds it takes its place. The thinnest node on the way from
the heart up to the body sets a threshold. The result is the heart, those neighbours on
that way that are at least as dense, and every other article with a part that is. Without an
article or main element, headings on the way and the heart's own neighbours stay, too, even
short ones, unless they are mostly links.

Character references are decoded and white space within a block becomes one space;
blocks follow each other in page order, one per line. A null or empty page, or one
without text, gives an empty text. Markup that is not closed ends where its parent does.
Repeated rows give the same text.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A comment, a declaration, or a tag with its attributes. No part is tried in two ways, and a tag ends before the
#: next one begins, so that the time for a page without closing brackets grows with its length only.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+(?=>)|[^<>]*+)>""", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCK = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never belong to the main text.
ASIDE = RAW | {"head", "nav", "footer", "aside", "button", "select", "menu", "dialog", "svg", "object", "audio", "video", "canvas"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
#: Words that mark such parts when a class name or id consists of them, and words that may stand beside them.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsored sponsor promo banner sidebar menu nav navbar navigation breadcrumb breadcrumbs"
    " cookie cookies consent notice popup modal newsletter subscribe share sharing social related comment comments disqus reply replies footer masthead".split()
)
NEUTRAL_NAMES = set("area articles bar block body box button buttons container content item items left links list post posts reader readers right section stories thread top bottom user users widget wrapper".split())
#: What an opening tag closes when it is still open, up to the elements that shield it.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
ENDS_PARAGRAPH = BLOCK - {"body", "caption", "head", "html", "tbody", "td", "tfoot", "th", "thead", "tr"}
SHIELDS = {"table", "td", "th", "button", "object", "caption"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
WORD = re.compile(r"[a-z0-9]+")


class Page:
    """The nodes of a page in the order in which they open, and its blocks of text.

    ``blocks`` holds each block's innermost node and its pieces of text with their nodes.
    """

    def __init__(self, source: str):
        self.tags, self.parents, self.aside, self.named = ["#root"], [0], [False], [False]
        self.chars, self.link_chars, self.own = [0], [0], [0]
        self.blocks: list[tuple[int, list[tuple[int, str]]]] = []
        self._open, self._text = [0], []
        self._depths: dict[str, list[int]] = defaultdict(list)  # where open elements lie in _open, by name
        self._read(source)
        if any(self.named):
            self._leave_out_named()

    def _read(self, source: str) -> None:
        position = 0
        while True:
            found = MARKUP.search(source, position)
            self._add_text(source[position : found.start() if found else len(source)])
            if not found:
                break
            position = found.end()
            name = (found[2] or "").lower()
            if found[1]:
                self._close(name)
            elif name:
                if name in RAW:
                    end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, position)
                    position = end.end() if end else len(source)
                else:
                    self._start(name, found[3])
        self._flush()

    def _add_text(self, text: str) -> None:
        if text and not self.aside[self._open[-1]]:
            text = html.unescape(text) if "&" in text else text
            count, node = len(text.strip()), self._open[-1]
            self._text.append((node, text))
            self.own[node] += count
            self.chars[node] += count
            self.link_chars[node] += count if self._depths["a"] else 0

    def _flush(self) -> None:
        """End the current block."""
        if self._text:
            self.blocks.append((self._open[-1], self._text))
            self._text = []

    def _start(self, name: str, attributes: str) -> None:
        if name in ("html", "body") and self._depths[name]:
            return
        if name in BLOCK:
            self._flush()
        if name in ENDS_PARAGRAPH:
            self._end({"p"}, SHIELDS)
        if name in CLOSES:
            self._end(*CLOSES[name])
        if name == "br":
            self._text.append((self._open[-1], " "))
        parent = self._open[-1]
        self.tags.append(name)
        self.parents.append(parent)
        within = self._depths["article"] or self._depths["main"]
        self.aside.append(self.aside[parent] or name in ASIDE or name == "header" and not within)
        self.named.append(not self.aside[-1] and name not in ("html", "body", "main") and (name == "form" or self._is_named(attributes)))
        for values in (self.chars, self.link_chars, self.own):
            values.append(0)
        if name not in VOID and not attributes.endswith("/"):
            self._depths[name].append(len(self._open))
            self._open.append(len(self.tags) - 1)

    def _is_named(self, attributes: str) -> bool:
        """Whether a role, or a whole class name or id, marks an aside."""
        for key, value in ATTRIBUTE.findall(attributes) if "=" in attributes else ():
            for name in value.lower().strip("\"'").split():
                if key.lower() == "role":
                    if name in ASIDE_ROLES:
                        return True
                    continue
                words = [word for word in WORD.findall(name) if word not in NEUTRAL_NAMES and not word.isdigit()]
                if words and ASIDE_NAMES.issuperset(words):
                    return True
        return False

    def _leave_out_named(self) -> None:
        """Make asides of the elements named so, unless the main text must be in them."""
        count = len(self.tags)
        chars, articles, hidden = self.own[:], [0] * count, [False] * count
        free = clear = 0
        for node in range(1, count):
            hidden[node] = hidden[self.parents[node]] or self.named[node] or self.aside[node]
            articles[node] = int(self.tags[node] in ("article", "main") and not self.aside[node])
            if not hidden[node]:
                free += self.own[node]
                clear += articles[node]
        for node in range(count - 1, 0, -1):
            chars[self.parents[node]] += chars[node]
            articles[self.parents[node]] += articles[node]
        outer = [k for k in range(1, count) if self.named[k] and not hidden[self.parents[k]]]
        largest = max(outer, key=lambda k: (articles[k] > 0, chars[k]), default=0)
        for node in range(1, count):
            needed = not clear and (articles[node] or 10 * free < chars[node]) and (node == largest or 2 * chars[node] > chars[0])
            self.aside[node] = self.aside[node] or self.aside[self.parents[node]] or self.named[node] and not needed

    def _end(self, names: set[str], shields: set[str]) -> None:
        """Close the outermost open element of ``names`` that nothing shields."""
        if any(self._depths[name] for name in names):
            shield = max((self._depths[name][-1] for name in shields if self._depths[name]), default=0)
            found = [self._depths[name] for name in names]
            inside = [depths[k] for depths in found if (k := bisect_right(depths, shield)) < len(depths)]
            if inside:
                self._cut(min(inside))

    def _close(self, name: str) -> None:
        if name in BLOCK:
            self._flush()
        if self._depths[name]:
            self._cut(self._depths[name][-1])

    def _cut(self, depth: int) -> None:
        for node in self._open[depth:]:
            self._depths[self.tags[node]].pop()
        del self._open[depth:]


def density(chars: int, tags: int, link_chars: int, link_tags: int, link_share: float) -> float:
    """Characters per tag, lowered where links make up much of them."""
    if not chars:
        return 0.0
    base = math.log(chars / max(chars - link_chars, 1) * link_chars + link_share * chars + math.e)
    return chars / max(tags, 1) * math.log(max(chars / max(link_chars, 1) * max(tags, 1) / max(link_tags, 1), 1.0)) / base


def main_text(source: str | None) -> str:
    """The main text of a page."""
    page = Page(source or "")
    count = len(page.tags)
    chars, link_chars = page.chars, page.link_chars
    tags, link_tags = [0] * count, [0] * count
    for node in range(count - 1, 0, -1):
        parent = page.parents[node]
        if not page.aside[node]:
            chars[parent] += chars[node]
            link_chars[parent] += link_chars[node]
            tags[parent] += tags[node] + 1
            link_tags[parent] += link_tags[node] + (page.tags[node] == "a")
    share = link_chars[0] / max(chars[0], 1)
    dense = [density(chars[k], tags[k], link_chars[k], link_tags[k], share) if not page.aside[k] else 0.0 for k in range(count)]
    sums = [density(own, 1, 0, 0, share) for own in page.own]
    for node in range(1, count):
        sums[page.parents[node]] += dense[node]
    heart = max((k for k in range(count) if not page.aside[k]), key=lambda k: (sums[k], -k))
    path = [heart]
    while path[-1]:
        path.append(page.parents[path[-1]])
    upper = [node for node in path if page.tags[node] not in ("#root", "html")]
    limit = min((dense[node] for node in upper), default=0.0)
    holders = [node for node in path if page.tags[node] == "article"] or [node for node in path if page.tags[node] == "main"]
    widest = holders[-1] if holders else heart
    beside = set(path[path.index(widest) + 1 :]).intersection(upper)
    densest = dense[:]
    for node in range(count - 1, 0, -1):
        densest[page.parents[node]] = max(densest[page.parents[node]], densest[node])

    def belongs(k: int) -> bool:
        if page.tags[k] == "article" and densest[k] >= limit:
            return True
        if page.parents[k] not in beside:
            return False
        near = not holders and (page.parents[k] == page.parents[widest] or page.tags[k] in HEADINGS)
        return dense[k] >= limit or near and 2 * link_chars[k] <= chars[k]

    on_path = set(path)
    kept = {widest} | {k for k in range(1, count) if k not in on_path and belongs(k)}
    inside = [False] * count
    for node in range(count):
        inside[node] = node in kept or (node > 0 and inside[page.parents[node]])
    texts = (" ".join("".join(text for k, text in pieces if not page.aside[k]).split()) for node, pieces in page.blocks if inside[node])
    return "\n".join(text for text in texts if text)


def _main_texts(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(page) for page in pages], dtype=object)


def extract_text(page: Column) -> Column:
    """The main text of a column of pages."""
    return F.pandas_udf(_main_texts, "string")(page)
