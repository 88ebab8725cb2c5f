"""Visible text of web pages, laid out as a reader sees it.

The page's tags build a tree of open elements, with the end tags that HTML lets authors leave
out. Elements that are not shown (scripts, styles, hidden parts) give no text. Blocks start on
lines of their own, paragraphs and the like with an empty line between them; list items carry
their mark and are indented by depth; the cells of a table stand in aligned columns.

Defined results for odd input: a null or empty page gives an empty text; tags that are never
closed end with the page; broken markup is read as text or skipped, never refused.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trueledger.sources import read_table

#: Elements without content.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not shown.
UNSEEN = set("head script style template noscript title datalist iframe object audio video canvas".split())
#: Elements in a line whose end also ends the blocks left open in them.
ENCLOSING = set("select svg".split())
#: Parts of a drawing that are not drawn themselves.
UNDRAWN = set("desc defs metadata symbol".split())
#: Elements that may stand in a page's head; any other start tag ends it.
HEAD = set("head title meta link style script base template noscript".split())
#: Blocks with an empty line around them, and blocks on a line of their own.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr article section fieldset".split())
BLOCKS = SPACED | set("html body div li dt dd tr td th caption thead tbody tfoot header footer main nav aside address form figcaption details summary legend center option optgroup textarea text".split())
#: Start tags that end an open element, and the elements that it must not lie outside of.
CLOSES = {
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
}
#: A paragraph ends where one of these blocks starts, unless one of the others lies between.
ENDS_PARAGRAPH = BLOCKS - set("html body td th tr caption thead tbody tfoot legend summary option optgroup textarea text".split())
HOLDS_PARAGRAPH = set("td th caption object".split())
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
SPACES = re.compile(r"[ \t\n\r\f]+")
#: Wider cells are not padded, so that one long cell doesn't blow up a column.
WIDEST, COLUMNS = 60, 100


class Flow:
    """Text of one block formatting context: the page, or a cell."""

    def __init__(self):
        self.parts, self.breaks, self.space, self.indent, self.mark = [], 0, False, "", ""

    def new_line(self, breaks: int) -> None:
        """Asks for a line end (1) or an empty line (2) before the next text."""
        self.breaks, self.space = max(self.breaks, breaks), False

    def write(self, text: str, kept: bool = False) -> None:
        """Adds text; runs of white space become one space unless they are ``kept``."""
        if kept:
            text = text.replace("\n", "\n" + self.indent)
        else:
            words = SPACES.sub(" ", text)
            before, after = words[:1] == " ", words[-1:] == " "
            text = words.strip(" ")
            if not text:
                self.space |= before
                return
            if (before or self.space) and self.parts and not self.breaks:
                self.parts.append(" ")
            self.space = after
        if self.breaks or not self.parts:
            self.parts.append(("\n" * self.breaks if self.parts else "") + self.indent[: len(self.indent) - len(self.mark)] + self.mark)
            self.breaks, self.mark = 0, ""
        self.parts.append(text)

    def text(self) -> str:
        return "".join(self.parts).strip("\n")


def table_text(rows: list[list[str]]) -> str:
    """Cells in columns two spaces apart; a cell of several lines takes several lines of its row."""
    widths: dict[int, int] = {}
    split = [[cell.split("\n") for cell in row] for row in rows]
    for row in split:
        for k, cell in enumerate(row):
            widths[k] = max([widths.get(k, 0), *(len(line) for line in cell if len(line) <= WIDEST)])
    lines = []
    for row in split:
        for n in range(max(map(len, row), default=0)):
            own = [(cell[n] if n < len(cell) else "").ljust(widths[k]) for k, cell in enumerate(row)]
            lines.append("  ".join(own).rstrip())
    return "\n".join(lines)


class Element:
    """An open element: its tag, whether it is unseen, and what its end has to restore."""

    __slots__ = ("tag", "unseen", "kept", "indent", "count", "flow", "rows", "span")

    def __init__(self, tag: str, unseen: bool, kept: bool, indent: str):
        self.tag, self.unseen, self.kept, self.indent = tag, unseen, kept, indent
        self.count, self.flow, self.rows, self.span = None, None, None, 1


class Page(HTMLParser):
    """Builds the tree of open elements and writes visible text as it is met."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.flow, self.inside = [Element("", False, False, "")], Flow(), {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD and self.inside.get("head"):
            self.close_elements({"head"}, set())
        if tag in CLOSES:
            self.close_elements(*CLOSES[tag])
        if tag in ENDS_PARAGRAPH:
            self.close_elements({"p"}, HOLDS_PARAGRAPH)
        above = self.open[-1]
        if tag == "br" and not above.unseen:
            # a second break in a row leaves an empty line
            self.flow.new_line(min(self.flow.breaks + 1, 2))
        if tag in VOID:
            if tag == "hr" and not above.unseen:
                self.flow.new_line(2)
            return
        named = {name: value or "" for name, value in attrs}
        unseen = above.unseen or tag in UNSEEN or (tag in UNDRAWN and bool(self.inside.get("svg"))) or "hidden" in named or bool(HIDDEN_STYLE.search(named.get("style", "")))
        element = Element(tag, unseen, above.kept or tag in ("pre", "textarea"), self.flow.indent)
        if not unseen:
            self.begin(element, named)
        self.open.append(element)
        self.inside[tag] = self.inside.get(tag, 0) + 1

    def begin(self, element: Element, named: dict[str, str]) -> None:
        """Layout at the start of a visible element."""
        tag, flow = element.tag, self.flow
        table = next((e for e in reversed(self.open) if e.rows is not None), None) if self.inside.get("table") else None
        if tag in ("td", "th") and table:
            element.flow, self.flow = flow, Flow()
            span = named.get("colspan", "")
            element.span = min(max(int(span), 1), COLUMNS) if span.isascii() and span.isdigit() and len(span) < 4 else 1
            if not table.rows:
                table.rows.append([])
            return
        if tag == "tr" and table:
            table.rows.append([])
            return
        if tag in BLOCKS:
            nested = tag in ("ul", "ol") and (self.inside.get("ul") or self.inside.get("ol"))
            flow.new_line(2 if tag in SPACED and not nested else 1)
        if tag == "table":
            element.rows = []
        elif tag == "ol":
            start = named.get("start", "")
            element.count = int(start) - 1 if start.isascii() and start.isdigit() and len(start) < 10 else 0
        elif tag == "li":
            owner = next((e for e in reversed(self.open) if e.tag in ("ul", "ol")), None)
            if owner is not None and owner.count is not None:
                owner.count += 1
            flow.mark = "- " if owner is None or owner.count is None else f"{owner.count}. "
            flow.indent += " " * len(flow.mark)
        elif tag in ("option", "optgroup") and named.get("label"):
            flow.write(named["label"])
            flow.new_line(1)
            element.unseen = tag == "option"  # its label is shown in place of its text
        elif tag in ("blockquote", "dd"):
            flow.indent += "  "

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self.inside.get("p"):
            self.flow.new_line(2)
        elif tag in BLOCKS or tag in UNSEEN or tag in ENCLOSING:
            self.close_elements({tag}, {"table"} if tag not in ("table", "body", "html") and self.inside.get("table") else set())
        else:
            self.close_elements({tag}, BLOCKS)

    def close_elements(self, tags: set[str], bounds: set[str]) -> None:
        """Ends the elements down to the outermost one of ``tags`` within the nearest of ``bounds``."""
        if not any(self.inside.get(tag) for tag in tags):
            return
        last = None
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                last = k
                if len(tags) == 1:
                    break
            elif self.open[k].tag in bounds:
                break
        while last is not None and len(self.open) > last:
            self.end(self.open.pop())

    def end(self, element: Element) -> None:
        """Layout at the end of an element."""
        tag = element.tag
        self.inside[tag] -= 1
        if element.unseen:
            return
        if element.flow is not None:
            cell, self.flow = self.flow.text(), element.flow
            table = next(e for e in reversed(self.open) if e.rows is not None)
            table.rows[-1] += [cell, *[""] * (element.span - 1)]
            return
        if element.rows is not None:
            text = table_text([row for row in element.rows if any(row)])
            if text:
                self.flow.write(text, kept=True)
        if tag in BLOCKS and not (tag == "tr" and self.inside.get("table")):
            nested = tag in ("ul", "ol") and (self.inside.get("ul") or self.inside.get("ol"))
            self.flow.new_line(2 if tag in SPACED and not nested else 1)
            self.flow.indent = element.indent
            if tag == "li":
                self.flow.mark = ""

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not data.isspace():
            self.close_elements({"head"}, set())
        if not self.open[-1].unseen:
            self.flow.write(data, self.open[-1].kept)

    def text(self) -> str:
        while len(self.open) > 1:
            self.end(self.open.pop())
        return self.flow.text()


def page_text(html: str | None) -> str:
    """Visible text of one page."""
    page = Page()
    page.feed(html or "")
    page.close()
    return page.text()


def visible_text(html: Column | str) -> Column:
    """Visible text of each whole page."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([page_text(html) for html in pages], dtype=object)

    return extracted(html)


def page_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address and visible text of every page."""
    return read_table(spark, data_dir, "pages").select("page_id", "url", visible_text("html").alias("text"))
