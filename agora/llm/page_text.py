"""The visible text of HTML pages, laid out as a reader sees it.

A tree builder follows the tags, adds the ones that HTML lets authors leave
out, and lays out what they hold: blocks on lines of their own, paragraphs
apart, list items marked and indented, table cells in columns. Tables that hold
paragraphs or lists, as for a page's layout, give one cell after the other.
Scripts, styles and hidden elements give no text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.shipping import ship_task_code

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
# What follows a tag's name. Possessive, so that a page without an end is read once and not tried again.
REST = re.compile(r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
INVISIBLE = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "datalist"}
# Parts of drawings and formulas that browsers don't show where they stand.
UNSEEN = {"svg": {"defs", "symbol", "clippath", "mask", "marker", "pattern"}, "math": {"annotation", "annotation-xml"}}
# Their content is text up to the end tag, whatever it holds.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Line breaks around a block: 1 starts a new line, 2 leaves an empty one.
BLOCKS = dict.fromkeys(
    ("address", "article", "aside", "body", "caption", "center", "dd", "details", "div", "dt", "fieldset", "figcaption",
     "figure", "footer", "form", "header", "html", "legend", "li", "main", "nav", "option", "section", "select",
     "summary", "tr"), 1
) | dict.fromkeys(("blockquote", "dl", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "ol", "p", "pre", "table", "ul"), 2)
# A start tag closes these open elements, unless one of the second set lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": ({"tr", "caption"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
SCOPES = {"table", "td", "th", "caption", "button", "html", "foreignobject"}
MAY_HIDE = re.compile("hidden|style", re.I)
ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
SPACES = re.compile(r"[ \t\n\r\f]+")
ROWS_PER_BATCH = 200
NEW_LINE = 0  # ends a line of preformatted text, also an empty one
DEEPEST = 100  # items and cells within each other that are laid out; deeper ones give their text alone
MOST_COLUMNS = 1000
WIDEST = 80  # characters of a cell that others in its column are aligned to


class Exact(str):
    """Text whose spaces stay as they are."""

    __slots__ = ()


class Element:
    """An open element.

    ``parts`` holds text, numbers of line breaks, and finished lines (as
    tuples). Most elements add to the parts of the one around them; items and
    cells (``framed``) have their own, to be laid out when they close.

    ``inside`` is "svg" in a drawing, which shows only what its text elements
    hold, "text" in those, "math" in a formula, and empty elsewhere.
    """

    __slots__ = ("tag", "shown", "visible", "kept_spaces", "inside", "parts", "frame", "depth", "after", "rows", "count",
                 "blocks", "spans")

    def __init__(self, tag: str, around: Element | None = None, framed: bool = True):
        self.tag, self.shown, self.visible, self.kept_spaces, self.inside = tag, True, True, False, ""
        if around:
            self.shown, self.visible, self.kept_spaces = around.shown, around.visible, around.kept_spaces
        self.parts: list = [] if framed else around.parts
        self.frame = self if framed else around.frame
        self.depth = 0 if not around else around.depth + framed
        self.after: int | None = None  # line breaks when it closes
        self.rows: list[list[Cell]] = []
        self.count = 0
        self.blocks = False
        self.spans = (1, 1)


class Cell(NamedTuple):
    lines: list[str]
    across: int
    down: int


class Stack:
    """Open elements, with the places of each tag, so that finding one takes no search."""

    def __init__(self):
        self.elements = [Element("")]
        self.places: dict[str, list[int]] = {}

    @property
    def top(self) -> Element:
        return self.elements[-1]

    def push(self, element: Element) -> None:
        self.places.setdefault(element.tag, []).append(len(self.elements))
        self.elements.append(element)

    def nearest(self, tags: set[str] | tuple[str, ...]) -> int:
        """The place of the innermost open element of ``tags``; 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def close(self, tags: set[str], limits: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all inside it, if no limit lies between."""
        place = self.nearest(tags)
        if place and place >= self.nearest(limits):
            self.close_to(place)

    def close_to(self, place: int) -> None:
        while len(self.elements) > place:
            element = self.elements.pop()
            self.places[element.tag].pop()
            if element.shown:
                self._lay_out(element)

    def _lay_out(self, element: Element) -> None:
        """Hand what a closed element holds to the one around it."""
        parts, tag = self.top.parts, element.tag
        if element.rows:
            parts += _table(element.rows)
        if element.parts is not parts:
            lines = _lines(element.parts)
            if tag in ("td", "th"):
                if not element.blocks:
                    lines = [" ".join(line.strip() for line in lines if line.strip())]
                self.elements[self.nearest(("table",))].rows[-1].append(Cell(lines, *element.spans))
                return
            mark = "  "
            if tag == "li":
                self.top.count += 1
                mark = f"{self.top.count}. " if self.top.tag == "ol" else "- "
            first = mark + lines[0] if lines else mark
            parts += [1, (first,), *((" " * len(mark) + line if line else "",) for line in lines[1:]), 1]
        elif element.after is not None:
            parts.append(element.after)
        elif tag == "mtd":
            parts.append(" ")


def _values(attributes: str) -> dict[str, str]:
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))
    return values


def _hide(element: Element, attributes: str) -> None:
    """Apply the attribute ``hidden`` and the style; what only isn't visible can hold elements that are."""
    if not MAY_HIDE.search(attributes):
        return
    values = _values(attributes)
    style: dict[str, str] = {}
    for rule in html.unescape(values.get("style", "")).lower().split(";"):
        name, _, value = rule.partition(":")
        if "!" in value or "!" not in style.get(name.strip(), ""):  # !important outdoes later rules
            style[name.strip()] = value
    shown = {name: value.partition("!")[0].strip() for name, value in style.items()}
    if "hidden" in values or shown.get("display") == "none":
        element.shown = False
    if shown.get("visibility") in ("hidden", "collapse", "visible"):
        element.visible = shown["visibility"] == "visible"


def _span(values: dict[str, str], name: str) -> int:
    digits = re.match(r"\s*([0-9]{1,4})", values.get(name, ""))
    return min(max(int(digits[1]), 1), MOST_COLUMNS) if digits else 1


def _inside(parent: str, tag: str) -> str:
    if tag in ("svg", "math"):
        return tag
    return "text" if parent == "svg" and tag == "text" else "" if tag == "foreignobject" else parent


def _lines(parts: list) -> list[str]:
    """Join text to lines, with the most line breaks asked for between two pieces."""
    lines: list[str] = []
    current: list[str] = []
    breaks = 0

    def add(line: str) -> None:
        nonlocal breaks
        if lines and breaks > 1 and lines[-1]:
            lines.append("")
        lines.append(line)
        breaks = 0
        current.clear()

    def finish() -> None:
        text = "".join(current)
        if text.strip():
            first, last = isinstance(current[0], Exact), isinstance(current[-1], Exact)
            text = text if first else text.lstrip(" ")
            add(text if last else text.rstrip(" "))
        current.clear()

    for part in parts:
        if isinstance(part, str):
            current.append(part)
        elif part == NEW_LINE:
            add("".join(current))
        else:
            finish()
            if isinstance(part, tuple):
                add(part[0])
            else:
                breaks = max(breaks, part)
    finish()
    return lines


def _table(rows: list[list[Cell]]) -> list:
    """Rows of cells in aligned columns; a row with a cell of several lines has its cells one below the other."""
    placed, widths, taken = [], [0], {}
    for row in rows:
        column, cells = 0, []
        for cell in row:
            while taken.get(column):
                column += 1
            cells.append((column, cell))
            across = min(cell.across, max(1, MOST_COLUMNS - column))
            if cell.down > 1:
                taken |= dict.fromkeys(range(column, column + across), cell.down)
            column += across
            widths += [0] * (column - len(widths))
            if across == 1 and len(cell.lines) == 1 and len(cell.lines[0]) <= WIDEST:
                widths[column - 1] = max(widths[column - 1], len(cell.lines[0]))
        taken = {k: n - 1 for k, n in taken.items() if n > 1}
        placed.append(cells)
    begins = [0, *accumulate(width + 2 for width in widths)]
    found: list = [1]
    for cells in placed:
        if any(len(cell.lines) > 1 for _, cell in cells):
            for _, cell in cells:
                found += [*((line,) for line in cell.lines), 1]
            continue
        line = ""
        for column, cell in cells:
            if cell.lines and cell.lines[0]:
                line = (line + "  " if line else "").ljust(min(begins[column], len(line) + 2 + WIDEST * (column + 1))) + cell.lines[0]
        if line:
            found.append((line,))
    return found


def _open(stack: Stack, tag: str, attributes: str) -> None:
    around = stack.top
    cell = tag in ("td", "th") and stack.nearest(("table",))
    framed = (bool(cell) or tag in ("li", "dd")) and around.depth < DEEPEST
    element = Element(tag, around, framed)
    unseen = tag in INVISIBLE or tag in UNSEEN.get(around.inside, ())
    element.inside = _inside(around.inside, tag)
    element.kept_spaces |= tag in ("pre", "textarea")
    element.shown &= not unseen
    _hide(element, attributes)
    if element.shown:
        if cell:
            table = stack.elements[cell]
            if not table.rows:
                table.rows.append([])
            if "span" in attributes.lower():
                values = _values(attributes)
                element.spans = _span(values, "colspan"), _span(values, "rowspan")
        elif tag == "tr" and stack.nearest(("table",)):
            stack.elements[stack.nearest(("table",))].rows.append([])
        elif not framed:
            element.after = 1 if element.inside and tag in ("text", "mtr") else BLOCKS.get(tag)
            if tag in ("ul", "ol") and stack.nearest(("li",)):
                element.after = 1
            if element.after is not None:
                element.parts.append(element.after)
        if tag in BLOCKS and around.frame is not element:
            around.frame.blocks = True
    stack.push(element)


def visible_text(page: str | None) -> str:
    """All visible text of a page, in time that grows with its length, however broken it is.

    A null or empty page has none. Broken markup is read as browsers do, but
    a quote that never ends doesn't swallow the rest of the page.
    """
    page = page or ""
    stack = Stack()
    at, quotes = 0, True
    while at < len(page):
        begin = page.find("<", at)
        end = begin if begin >= 0 else len(page)
        if end > at:
            _say(stack.top, page[at:end])
        if begin < 0:
            break
        found = TAG.match(page, begin)
        if not found:
            closing = "-->" if page.startswith("<!--", begin) else ">" if page[begin + 1 : begin + 2] in ("!", "?") else ""
            if closing:
                end = page.find(closing, begin + 2)
                at = end + len(closing) if end >= 0 else len(page)
            else:
                _say(stack.top, "<")
                at = begin + 1
            continue
        rest = REST.match(page, found.end()) if quotes else None
        if rest:
            attributes, at = rest[1], rest.end()
        else:
            quotes = False
            end = page.find(">", found.end())
            if end < 0:
                break
            attributes, at = page[found.end() : end], end + 1
        tag = found[2].lower()
        if found[1]:
            if tag == "p" and not stack.nearest(("p",)):
                stack.top.parts.append(2)
            elif tag != "br":
                stack.close({tag}, SCOPES - {tag} if tag not in SCOPES and tag != "body" else set())
            else:
                stack.top.parts.append(1)
            continue
        if tag in CLOSES:
            stack.close(*CLOSES[tag])
        elif tag in BLOCKS:
            stack.close({"p"}, SCOPES)
            if stack.top.tag == "head":
                stack.close({"head"}, set())
        top = stack.top
        if tag == "br":
            if top.kept_spaces:
                top.parts.append(NEW_LINE)
            else:
                top.parts.append(2 if top.parts and top.parts[-1] in (1, 2) else 1)
        elif tag in VOID:
            if tag == "hr":
                top.parts.append(2)
        elif not (top.inside and attributes.endswith("/")):  # only drawings and formulas have tags that close themselves
            _open(stack, tag, attributes)
            if tag in ("pre", "textarea") and page.startswith("\n", at):
                at += 1
            if tag in RAW:
                close = re.compile(f"</{re.escape(tag)}[\\s/>]", re.I).search(page, at)
                stop = close.start() if close else len(page)
                _say(stack.top, page[at:stop])
                at = stop
    stack.close_to(1)
    return "\n".join(_lines(stack.top.parts)).strip("\n")


def _say(element: Element, text: str) -> None:
    if not (element.shown and element.visible) or element.inside == "svg":
        return
    text = html.unescape(text)
    parts = element.parts
    if element.kept_spaces:
        for k, line in enumerate(text.split("\n")):
            parts += ([NEW_LINE] if k else []) + [Exact(line)] * bool(line)
        return
    text = SPACES.sub(" ", text)
    if text == " " and parts and not isinstance(parts[-1], str):
        return
    if parts and isinstance(parts[-1], str) and parts[-1].endswith(" "):
        text = text.lstrip(" ")
    if text:
        parts.append(text)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """All columns of ``pages`` but the markup, plus ``text``; one pass without a shuffle.

    ``text`` replaces a column of that name. Repeated rows give equal texts;
    an empty table gives none.
    """
    ship_task_code("agora.llm.page_text")
    others = [c for c in pages.columns if c not in (html_col, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(first, ROWS_PER_BATCH)
                texts = pa.array([visible_text(page) for page in part.column(len(others)).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], [*others, "text"])

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.select(*others).schema)
    return pages.select(*others, F.col(html_col).cast("string")).mapInArrow(run, f"{columns}text string")
