"""Visible text of HTML pages, laid out as a browser would part it."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NEVER_SHOWN = frozenset(
    "head script style template noscript title datalist object iframe annotation annotation-xml "
    "mphantom defs desc metadata symbol clippath".split()
)
# Elements that may stand in the head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Drawings and formulas, in which a slash closes a tag.
FOREIGN = frozenset({"svg", "math"})
# Elements set apart by an empty line, and those that merely start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = SPACED | frozenset(
    "address article aside body dd details div dt fieldset figcaption footer form header html "
    "legend li main nav option section summary text".split()
)
# Open elements that a start tag closes, and the elements beyond which it closes nothing.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"td", "th", "tr", "caption"}, {"table"}),
    "thead": ({"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}, {"table"}),
}
HIDING_STYLE = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)
GAP = re.compile(r"[ \t\n\r\f]+")


class Node:
    """An element with its children: strings and further elements."""

    __slots__ = ("attributes", "children", "foreign", "tag")

    def __init__(self, tag: str, attributes: dict[str, str | None], foreign: bool = False):
        self.tag, self.attributes, self.children = tag, attributes, []
        self.foreign = foreign or tag in FOREIGN

    def hidden(self) -> bool:
        a = self.attributes
        return (
            self.tag in NEVER_SHOWN
            or "hidden" in a
            or (self.tag == "input" and (a.get("type") or "").lower() == "hidden")
            or bool(HIDING_STYLE.search(a.get("style") or ""))
        )


class TreeBuilder(HTMLParser):
    """Builds a tree of nodes and supplies the end tags that HTML lets authors leave out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]

    def _close(self, tags: set[str], limits: set[str]) -> None:
        """Close the outermost open element among ``tags``, looking no further than ``limits``."""
        found = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in limits:
                break
            if self.open[i].tag in tags:
                found = i
        if found:
            del self.open[found:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])
        elif tag in BLOCKS:
            self._close({"p"}, {"td", "th", "li", "table", "div", "button"})
        if tag == "body":
            self._close({"head"}, set())
        elif tag not in IN_HEAD:
            self._end_head()
        node = Node(tag, dict(attrs), self.open[-1].foreign)
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def _end_head(self) -> None:
        """Close the head if it is the innermost open element."""
        if self.open[-1].tag == "head":
            self.open.pop()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open[-1].foreign:
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        limits = {"table"} if tag in IMPLIED_ENDS else {"td", "th"} if tag != "table" else set()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in limits:
                return

    def handle_data(self, data: str) -> None:
        if GAP.sub("", data):
            self._end_head()
        if self.open[-1].tag == "pre" and not self.open[-1].children:
            # A line break right after the start tag doesn't count.
            data = data.removeprefix("\r").removeprefix("\n")
        self.open[-1].children.append(data)


class Page:
    """Lines of text under construction, with white space collapsed between words."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.prefix = ""

    def write(self, text: str) -> None:
        text = GAP.sub(" ", text)
        if text[:1] == " " and (not self.line or self.line[-1][-1:] == " "):
            text = text[1:]
        if text:
            self.line.append(text)

    def write_as_is(self, text: str) -> None:
        """Keep all white space, line breaks included."""
        first, *others = text.replace("\r\n", "\n").split("\n")
        self.line.append(first)
        for other in others:
            self.lines.append((self.prefix + "".join(self.line)).rstrip())
            self.prefix = " " * len(self.prefix)
            self.line = [other]

    def end_line(self) -> None:
        text = "".join(self.line).rstrip(" ")
        if text:
            self.lines.append(self.prefix + text)
            self.prefix = " " * len(self.prefix)
        self.line = []

    def blank_line(self) -> None:
        self.end_line()
        if self.lines and self.lines[-1]:
            self.lines.append("")

    def text(self) -> str:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return "\n".join(self.lines)


class Table:
    """Rows of cells under construction; cells over several columns or rows leave blanks beside them."""

    def __init__(self):
        self.rows: list[list[str]] = []
        # For each column, the first row that no earlier cell reaches into.
        self.free_from: dict[int, int] = {}

    def add(self, cell: str, columns: int, rows: int) -> None:
        if not self.rows:
            self.rows.append([])
        row, at = self.rows[-1], len(self.rows) - 1
        while self.free_from.get(len(row), 0) > at:
            row.append("")
        for column in range(len(row), len(row) + columns):
            self.free_from[column] = at + rows
        row += [cell, *[""] * (columns - 1)]


def _span(node: Node, name: str) -> int:
    """How many columns or rows a cell covers, at most as many as browsers allow."""
    value = (node.attributes.get(name) or "").strip()
    return min(max(int(value), 1), 1000) if value.isascii() and value.isdigit() and len(value) < 10 else 1


def aligned_rows(rows: list[list[str]]) -> list[str]:
    """Rows of cells as lines, with each column padded to its widest cell."""
    widths = [0] * max(map(len, rows), default=0)
    for row in rows:
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], len(cell))
    return ["  ".join(c.ljust(w) for c, w in zip(row, widths, strict=False)).rstrip() for row in rows]


def render(root: Node) -> str:
    """Text of all visible nodes below ``root``, without recursion, however deep they lie."""
    pages, tables, lists, open_pre = [Page()], [], [], 0
    todo: list[tuple[Node | str, bool]] = [(root, True)]
    while todo:
        node, entering = todo.pop()
        page = pages[-1]
        if isinstance(node, str):
            if open_pre:
                page.write_as_is(node)
            else:
                page.write(node)
            continue
        tag = node.tag
        if entering:
            if node.hidden():
                continue
            todo.append((node, False))
            todo.extend((child, True) for child in reversed(node.children))
        if tag == "pre":
            open_pre += 1 if entering else -1
        if tag == "br" and entering:
            if open_pre:
                page.write_as_is("\n")
            else:
                page.end_line()
        elif tag == "img" and entering:
            page.write(node.attributes.get("alt") or "")
        elif tag in ("td", "th") and tables:
            if entering:
                pages.append(Page())
            else:
                text = " ".join(pages.pop().text().split())
                tables[-1].add(text, _span(node, "colspan"), _span(node, "rowspan"))
        elif tag == "tr" and tables:
            if entering:
                tables[-1].rows.append([])
        elif tag == "table":
            page.blank_line()
            if entering:
                tables.append(Table())
            else:
                for line in aligned_rows([row for row in tables.pop().rows if any(row)]):
                    page.line.append(line)
                    page.end_line()
                page.blank_line()
        elif tag in ("ul", "ol"):
            page.end_line()
            if entering:
                lists.append([tag, 0, page.prefix])
            elif lists:
                page.prefix = lists.pop()[2]
            if len(lists) == entering:
                page.blank_line()
        elif tag == "li":
            page.end_line()
            if entering and lists:
                lists[-1][1] += 1
                mark = f"{lists[-1][1]}. " if lists[-1][0] == "ol" else "- "
                page.prefix = " " * len(lists[-1][2]) + mark
        elif tag in SPACED and not lists:
            page.blank_line()
        elif tag in BLOCKS:
            page.end_line()
    return pages[0].text()


def page_text(html: str | None) -> str:
    """All visible text of an HTML page; NULL and empty pages have none."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return render(builder.root)


def visible_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id`` and ``text`` of every page.

    Headings, paragraphs, lists and tables are set apart by empty lines, list items carry
    their bullet or number, and table cells are aligned in columns. Preformatted text keeps its
    white space. Scripts, styles,
    the head and elements hidden by attribute or inline style are left out. Broken markup
    is read as far as it goes. NULL pages give an empty text. Other columns are
    ignored, and repeated rows are each returned.
    """

    @F.pandas_udf(T.StringType())
    def text(html: pd.Series) -> pd.Series:
        return html.map(page_text)

    return pages.select(F.col(id_col).alias("page_id"), text(F.col(html_col)).alias("text"))
