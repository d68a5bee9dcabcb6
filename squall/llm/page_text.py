"""Visible text of web pages, laid out as a reader sees it.

Tags build a stack of open elements, with the end tags that HTML lets authors
leave out. Hidden elements are skipped as a whole; everything else is rendered:
blocks on lines of their own, paragraphs apart, lists with markers and indents,
and table cells aligned in columns."""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.tables import per_batch

TAG = re.compile(r"<!--(?:.*?-->|.*)|<(/?)([A-Za-z][^\s/>]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
HIDDEN_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
SPACES = re.compile(r"[ \t\n\r\f]+")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
INVISIBLE = {"script", "style", "template", "noscript", "iframe", "noembed", "noframes", "title", "datalist", "svg", "canvas", "audio", "video", "object"}
APART = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "table", "ul", "ol", "dl", "figure", "hr"}
BLOCKS = APART | {"address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset",
                  "figcaption", "footer", "form", "header", "html", "legend", "li", "main", "menu", "nav", "option", "section", "summary", "tr"}
# An opening tag ends these elements where they are still open, looking no further out than the bounds.
IMPLIED_END = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
               "option": ({"option"}, {"select"}), "tr": ({"tr", "td", "th", "caption"}, {"table"}),
               "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
IMPLIED_END |= {t: ({"tr", "td", "th", "caption", "thead", "tbody", "tfoot"}, {"table"}) for t in ("thead", "tbody", "tfoot")}
IMPLIED_END["body"] = ({"head"}, {"template"})
SCOPE = {"table", "td", "th", "caption", "html"}
ALIGN_CHARS = 60
DEEPEST_INDENT = 16


class Box:
    """Text that flows into lines; ``gap`` is the number of line ends still owed."""

    def __init__(self):
        self.parts, self.gap, self.space, self.indent, self.marker = [], 0, False, 0, ""

    def end_line(self, gap: int = 1) -> None:
        if self.parts or self.marker:
            self.gap = max(self.gap, gap)
        self.space = False

    def write(self, text: str) -> None:
        if self.gap or not self.parts:
            pad = "  " * min(self.indent, DEEPEST_INDENT)
            self.parts.append("\n" * (self.gap if self.parts else 0) + pad + self.marker)
            self.gap, self.marker = 0, ""
        elif self.space:
            self.parts.append(" ")
        self.space = False
        self.parts.append(text)

    def flow(self, text: str) -> None:
        words = SPACES.sub(" ", text)
        if words[:1] == " ":
            self.space = bool(self.parts) and not self.gap
        if core := words.strip(" "):
            self.write(core)
            self.space = words[-1] == " "

    def text(self) -> str:
        return "".join(self.parts)


def aligned(rows: list[list[str]]) -> str:
    """Cells in columns two spaces apart. Cells longer than ``ALIGN_CHARS`` push
    their own line out instead of widening the column for all."""
    widths: list[int] = []
    split = [[c.split("\n") for c in row] for row in rows]
    for row in split:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max([widths[i], *(len(line) for line in cell if len(line) <= ALIGN_CHARS)])
    lines = []
    for row in split:
        for k in range(max(map(len, row), default=0)):
            lines.append("  ".join((c[k] if k < len(c) else "").ljust(widths[i]) for i, c in enumerate(row)).rstrip())
    return "\n".join(lines)


class Page:
    """Open elements and, for each table cell, a box of its own."""

    def __init__(self):
        self.box, self.open, self.boxes, self.tables, self.lists = Box(), [], [], [], []
        self.hidden, self.preformatted = 0, 0
        self.count = Counter()

    def start(self, tag: str, attributes: str) -> None:
        ends, bounds = IMPLIED_END.get(tag, (None, None))
        if ends:
            self.close_through(ends, bounds)
        if tag in BLOCKS and tag not in ("html", "body"):
            self.close_through({"p"}, SCOPE)
        named = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(attributes)} if attributes.strip(" /") else {}
        # What may stand in a head is invisible by itself; anything else there is already the body, with or without </head>.
        hidden = tag != "head" and (tag in INVISIBLE or "hidden" in named or bool(HIDDEN_STYLE.search(named.get("style", ""))))
        if tag in VOID:
            if not (hidden or self.hidden):
                self.void(tag, named)
            return
        self.open.append((tag, hidden))
        self.count[tag] += 1
        self.hidden += hidden
        if self.hidden:
            return
        if tag == "table":
            self.box.end_line(2)
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            self.boxes.append(self.box)
            self.box = Box()
        elif tag in BLOCKS:
            self.box.end_line(2 if tag in APART and not (tag in ("ul", "ol") and self.lists) else 1)
        if tag in ("ul", "ol", "menu"):
            self.lists.append(int(named.get("start", "1")) if tag == "ol" and named.get("start", "1").isascii() and named.get("start", "1").isdigit() else 1 if tag == "ol" else None)
            self.box.indent += len(self.lists) > 1
        elif tag == "li":
            self.box.marker = "- "
            if self.lists and self.lists[-1] is not None:
                self.box.marker = f"{self.lists[-1]}. "
                self.lists[-1] += 1
        elif tag == "pre":
            self.preformatted += 1

    def void(self, tag: str, named: dict[str, str]) -> None:
        if tag == "br":
            self.box.end_line(min(self.box.gap + 1, 2))
        elif tag == "hr":
            self.box.end_line(2)
        elif tag == "img" and named.get("alt"):
            self.box.flow(named["alt"])
        elif tag == "input" and named.get("type", "text").lower() in ("text", "submit", "button", "reset") and named.get("value"):
            self.box.flow(named["value"])

    def close_through(self, tags: set[str], bounds: set[str]) -> None:
        """Closes the outermost open element of ``tags`` inside the nearest bound."""
        found = None
        for i in range(len(self.open) - 1, -1, -1) if any(self.count[t] for t in tags) else ():
            if self.open[i][0] in tags:
                found = i
            elif self.open[i][0] in bounds:
                break
        while found is not None and len(self.open) > found:
            self.end()

    def finish(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1) if self.count[tag] else ():
            if self.open[i][0] == tag:
                while len(self.open) > i:
                    self.end()
                return
            if self.open[i][0] in SCOPE and tag not in ("table", "tr", "thead", "tbody", "tfoot", "html", "body"):
                return

    def end(self) -> None:
        tag, hidden = self.open.pop()
        self.count[tag] -= 1
        if self.hidden:
            self.hidden -= hidden
            return
        if tag in ("td", "th") and self.tables:
            cell, self.box = self.box.text(), self.boxes.pop()
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append(cell)
        elif tag == "table":
            if text := aligned(self.tables.pop()):
                self.box.write(text)
            self.box.end_line(2)
        elif tag in BLOCKS:
            if tag == "li":
                self.box.marker = ""
            self.box.end_line(2 if tag in APART and not (tag in ("ul", "ol") and len(self.lists) > 1) else 1)
        if tag in ("ul", "ol", "menu"):
            self.lists.pop()
            self.box.indent = max(0, self.box.indent - (len(self.lists) > 0))
        elif tag == "pre":
            self.preformatted -= 1

    def characters(self, text: str) -> None:
        if self.hidden or not text:
            return
        text = html.unescape(text) if "&" in text else text
        if self.preformatted:
            if text.strip("\n"):
                self.box.write(text.strip("\n") if not self.box.parts or self.box.gap else text)
        else:
            self.box.flow(text)


def is_self_closed(attributes: str) -> bool:
    """Whether a tag ends in a slash that is not part of an unquoted value."""
    return attributes.endswith("/") and not any(m[4] and m.end() == len(attributes) for m in ATTRIBUTE.finditer(attributes))


def visible_text(source: str) -> str:
    """All visible text of an HTML document."""
    page, at, last = Page(), 0, source.rfind(">") + 1
    while m := TAG.search(source, at, max(last, at)):
        page.characters(source[at:m.start()])
        at = m.end()
        if not (name := m[2] or m[5]):
            continue
        tag = name.lower()
        if m[1] or m[4]:
            page.finish(tag)
            continue
        attributes = m[3] or m[6] or ""
        if (tag == "svg" or page.count["svg"]) and is_self_closed(attributes):
            continue  # an empty element; outside of drawings the slash means nothing
        page.start(tag, attributes)
        if tag in RAW:
            close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(source, at)
            page.characters(source[at:close.start() if close else len(source)])
            at = close.end() if close else len(source)
            page.finish(tag)
    page.characters(source[at:])
    while page.open:
        page.end()
    return page.box.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html; other
    columns are ignored). A null or empty html gives an empty text."""
    def of(batch):
        texts = [visible_text(h) if h else "" for h in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        per_batch(of), "page_id long, url string, text string")
