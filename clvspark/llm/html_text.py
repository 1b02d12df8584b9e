"""The visible text of web pages, laid out as a browser would order it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.llm.text import decode

#: Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is plain characters up to their end tag.
RAW = frozenset("script style textarea title iframe xmp noembed noframes".split())
#: Elements that a browser doesn't display.
UNSEEN = frozenset("head script style template noscript title iframe noembed noframes datalist object audio video canvas".split())
#: Parts of a drawing that are not displayed where they stand.
UNDRAWN = frozenset("defs symbol clippath mask pattern marker metadata desc".split())
#: Elements that end a drawing left open.
ENDS_DRAWING = frozenset(
    "b big blockquote br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 hr i img li listing menu meta nobr ol p pre ruby s small span "
    "strong strike sub sup table tt u ul var".split()
)
#: Elements that begin on a new line.
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html legend li main menu nav ol option p pre section summary table ul".split()
)
#: Blocks with an empty line before and after.
SPACED = frozenset("blockquote dl fieldset figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())
#: An opening tag ends these open elements, unless one of the second set lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
}
#: These end an open paragraph.
_END_P = BLOCK - {"body", "html", "option", "legend", "summary"}
_P_SCOPE = {"table", "td", "th", "button", "body"}
#: Deeper elements add their text to this level, hidden ones none, so that no nesting is too deep to lay out.
DEEPEST = 120

#: Columns that one cell may span by the HTML standard.
WIDEST_SPAN = 1000

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*?)>|<[!?/][^>]*+>", re.S)
_ATTRIBUTE = re.compile(r"([^\s/=]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"']\S*+))?)?")
_COMMENT = re.compile(r"/\*.*?\*/", re.S)
_NUMBER = re.compile(r"\s*(\d{1,18})")
_BLANKS = re.compile(r"[ \t\r\n\f]+")


class Element:
    """``space`` is "svg" within a drawing, "text" within a text of one, else empty."""

    __slots__ = ("tag", "attributes", "children", "space")

    def __init__(self, tag: str, attributes: str = "", space: str = ""):
        self.tag, self.attributes, self.children, self.space = tag, {}, [], space
        for name, *values in _ATTRIBUTE.findall(attributes):
            self.attributes.setdefault(name.lower(), unescape("".join(values)))

    def number(self, name: str, default: int) -> int:
        found = _NUMBER.match(self.attributes.get(name, ""))
        return int(found[1]) if found else default

    def style(self) -> dict[str, str]:
        """Inline properties; the last one of a name counts, unless an earlier one is important."""
        found = {name: self.attributes[name].strip().lower() for name in ("display", "visibility") if self.space and name in self.attributes}
        important = set()
        for part in _COMMENT.sub("", self.attributes.get("style", "")).lower().split(";"):
            name, _, value = part.partition(":")
            name, (value, mark, _) = name.strip(), value.partition("!")
            if value.strip() and (mark or name not in important):
                found[name] = value.strip()
                if mark:
                    important.add(name)
        return found


def _space(parent: Element, tag: str) -> str:
    if tag == "svg":
        return "svg"
    if not parent.space or tag == "foreignobject":
        return ""
    return "text" if tag == "text" else parent.space


def parse(html: str) -> Element:
    """Build the tree of a page; missing end tags are implied as browsers do."""
    root = Element("html")
    stack, at, size = [root], 0, len(html)

    def end(tags: set[str], scope: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                del stack[i:]
                return
            if stack[i].tag in scope:
                return

    while at < size:
        found = _TAG.search(html, at)
        if not found:
            stack[-1].children.append(unescape(html[at:]))
            break
        if found.start() > at:
            stack[-1].children.append(unescape(html[at : found.start()]))
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if tag == "p" and all(e.tag != "p" for e in stack):
                stack[-1].children.append(Element("p"))
            end({tag}, {"table"} if tag not in ("table", "body", "html") else set())
            continue
        if tag in ("html", "body"):
            continue
        while stack[-1].space and tag in ENDS_DRAWING:
            stack.pop()
        if tag in ENDS:
            end(*ENDS[tag])
        if tag in _END_P:
            end({"p"}, _P_SCOPE)
        if stack[-1].tag == "head" and tag not in ("meta", "link", "base") and tag not in RAW | {"noscript", "template"}:
            stack.pop()
        parent = stack[-1]
        element = Element(tag, found[3], _space(parent, tag))
        parent.children.append(element)
        if (parent.space or tag == "svg") and found[3].endswith("/"):
            continue
        if tag in RAW:
            close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
            text = html[at : close.start() if close else size]
            element.children.append(unescape(text) if tag in ("textarea", "title") else text)
            at = close.end() if close else size
        elif tag not in VOID:
            if len(stack) >= DEEPEST and not (tag == "text" and parent.space == "svg"):
                element = Element(tag, found[3], element.space)
                element.children = parent.children if _visible(element) else []
            stack.append(element)
    return root


class _Page:
    """Collect lines; blanks collapse, and an empty line is kept only between blocks."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._parts: list[str] = []
        self._gap = False

    def write(self, text: str) -> None:
        self._parts.append(text)

    def end_line(self, forced: bool = False) -> None:
        line = _BLANKS.sub(" ", "".join(self._parts)).strip(" ")
        self._parts = []
        if line or forced:
            self.put([line])

    def put(self, lines: list[str]) -> None:
        if self._gap and self.lines:
            self.lines.append("")
        self._gap = False
        self.lines.extend(lines)

    def gap(self) -> None:
        self.end_line()
        self._gap = True


def _visible(element: Element) -> bool:
    if element.tag in UNSEEN or element.space and element.tag in UNDRAWN or element.tag == "dialog" and "open" not in element.attributes:
        return False
    if not element.attributes:
        return True
    style = element.style()
    display = style.get("display", "none" if "hidden" in element.attributes else "")
    return display != "none" and style.get("visibility") not in ("hidden", "collapse")


def _render(element: Element, page: _Page) -> None:
    closed = element.tag == "details" and "open" not in element.attributes
    number = element.number("start", 1)
    for child in element.children:
        if isinstance(child, str):
            if not closed and element.space != "svg":
                page.write(child)
            continue
        tag = child.tag
        if not _visible(child) or closed and tag != "summary":
            continue
        if tag == "br":
            page.end_line(forced=True)
            continue
        if tag not in BLOCK:
            apart = tag in ("td", "th") or tag == "text" and child.space
            if apart:
                page.write(" ")
            _render(child, page)
            if apart:
                page.write(" ")
            continue
        page.gap() if tag in SPACED and element.tag != "li" else page.end_line()
        if tag == "li":
            number = child.number("value", number)
            mark = f"{number}. " if element.tag == "ol" else "- "
            number += 1
            inner = _lines(child)
            page.put([(mark if i == 0 else " " * len(mark) if x else "") + x for i, x in enumerate(inner)])
        elif tag in ("dd", "blockquote"):
            page.put(["  " + x if x else "" for x in _lines(child)])
        elif tag == "pre":
            page.put(_characters(child).strip("\n").split("\n"))
        elif tag == "table":
            page.put(_table(child))
        else:
            _render(child, page)
        page.gap() if tag in SPACED and element.tag != "li" else page.end_line()


def _lines(element: Element) -> list[str]:
    page = _Page()
    _render(element, page)
    page.end_line()
    return page.lines


def _characters(element: Element) -> str:
    children = (c for c in element.children if element.space != "svg" or not isinstance(c, str))
    return "".join(c if isinstance(c, str) else "\n" if c.tag == "br" else _characters(c) if _visible(c) else "" for c in children)


def _table(table: Element) -> list[str]:
    """Cells side by side, every column as wide as its widest cell."""
    out: list[str] = []
    rows: list[list[list[str]]] = []

    def walk(element: Element) -> None:
        loose = Element("div")
        below: dict[int, int] = {}  # columns that a cell of an earlier row still fills, and for how many rows
        for child in element.children:
            if isinstance(child, str):
                loose.children.append(child)
            elif not _visible(child):
                continue
            elif child.tag in ("thead", "tbody", "tfoot"):
                walk(child)
            elif child.tag == "tr":
                cells: list[list[str]] = []
                for cell in child.children:
                    if isinstance(cell, str):
                        loose.children.append(cell)
                    elif cell.tag in ("td", "th"):
                        while below.get(len(cells)):
                            below[len(cells)] -= 1
                            cells.append([])
                        first, spanned = len(cells), max(1, min(cell.number("colspan", 1), WIDEST_SPAN))
                        below |= {first + i: cell.number("rowspan", 1) - 1 for i in range(spanned) if cell.number("rowspan", 1) > 1}
                        cells.append(_lines(cell) if _visible(cell) else [])
                        cells.extend([] for _ in range(spanned - 1))
                    else:
                        loose.children.append(cell)
                below = {column: left - (column >= len(cells)) for column, left in below.items() if left}
                rows.append(cells)
            else:
                loose.children.append(child)
        out.extend(_lines(loose))  # captions and misplaced text stand before the table

    walk(table)
    widths = [max((len(line) for row in rows if i < len(row) for line in row[i]), default=0) for i in range(max(map(len, rows), default=0))]
    # Where padding would outweigh the text many times, the widest columns hold paragraphs and stay unpadded.
    held, height = sum(len(line) for row in rows for cell in row for line in cell), sum(max(map(len, row), default=0) for row in rows)
    while sum(widths) * height > 20_000 + 20 * held:
        widths[widths.index(max(widths))] = 0
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            out.append(" | ".join((cell[k] if k < len(cell) else "").ljust(w) for cell, w in zip(row, widths)).rstrip())
    return out


def visible_text(html: str) -> str:
    return "\n".join(_lines(parse(html))).strip("\n")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [None if h.as_py() is None else visible_text(decode(h.as_py())) for h in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page_id", "text"])


def page_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """All text that a browser would show, with its layout in plain characters.

    Blocks begin on new lines, paragraphs and headings have an empty line
    around them, list items a dash or number, nested lists an indent, and table
    cells stand in aligned columns. Drawings give their texts. Scripts, styles,
    comments and elements hidden by attribute or inline style are left out;
    nothing else is.

    Returns one row per input row: ``page_id, text``. Null pages give null,
    empty ones an empty text; broken markup is read as browsers repair it.
    Repeated rows are kept; other columns are ignored.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(html_col).cast("binary").alias("html"))
    return rows.mapInArrow(_extract, "page_id long, text string")
