"""Visible text of web pages, laid out as a reader sees it.

A tree is built with the end tags that HTML implies; what a page hides is skipped; the
rest is rendered with block spacing, list markers and aligned table cells.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, declarations, and tags with quoted attributes.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-zA-Z][^>]*(?:>|\Z)|</[^>]*(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_SPACE = re.compile(r"[ \t\n\r\f]+")
_HIDING_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\b", re.I)

RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset(
    "head title script style template noscript iframe noembed noframes object audio video canvas svg math "
    "datalist area base link meta param source track".split()
)
# Inputs whose value a browser does not write out.
SILENT_INPUTS = frozenset("hidden checkbox radio password file color range image".split())
# Blank lines before and after a block.
BLOCKS = dict.fromkeys(
    "html body div section article header footer main nav aside address form fieldset legend center details summary "
    "dialog figcaption hgroup search li dt dd tr caption option optgroup textarea".split(),
    0,
) | dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol dl menu dir blockquote figure pre listing table hr".split(), 1)
CLOSES_PARAGRAPH = frozenset(BLOCKS) - frozenset("html body tr caption option optgroup legend textarea".split())
LISTS = frozenset("ul ol menu dir".split())
CELLS = frozenset("td th".split())
PREFORMATTED = frozenset("pre listing textarea".split())
SECTIONS = frozenset("thead tbody tfoot".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A start tag ends these open elements, unless one of the second set is in between.
IMPLIED_ENDS = {
    "li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}), "td": (CELLS, {"tr", "table"}), "th": (CELLS, {"tr", "table"}),
    "thead": (SECTIONS | {"tr", "caption", "colgroup"}, {"table"}), "tbody": (SECTIONS | {"tr", "caption", "colgroup"}, {"table"}),
    "tfoot": (SECTIONS | {"tr", "caption", "colgroup"}, {"table"}), "body": ({"head"}, set()),
} | {h: (HEADINGS, {"div", "section", "article", "td", "th", "li", "table"}) for h in HEADINGS}
# An end tag does not reach past these.
SCOPES = {"li": LISTS, "p": {"td", "th", "table", "li"}, "td": {"table"}, "th": {"table"}, "tr": {"table"}}
DEFAULT_SCOPE = frozenset({"td", "th", "table"})


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    def hidden(self) -> bool:
        """Whether a browser would leave it out."""
        at = self.attributes
        return self.tag in HIDDEN or "hidden" in at or bool(_HIDING_STYLE.search(at.get("style", "")))

    def shown(self) -> list[Element | str]:
        """The children that are on the page: a closed list of options shows only the chosen one's text."""
        at = self.attributes
        if self.tag != "select" or "multiple" in at or _whole_number(at.get("size", ""), 1) > 1:
            return self.children
        groups = [self, *(child for child in self.children if isinstance(child, Element) and child.tag == "optgroup")]
        options = [child for group in groups for child in group.children if isinstance(child, Element) and child.tag == "option"]
        chosen = [option for option in options if "selected" in option.attributes][-1:] or options[:1]
        return chosen[0].children if chosen else []


def _whole_number(text: str, default: int) -> int:
    return int(text) if re.fullmatch(r"-?[0-9]{1,9}", text) else default


def _attributes(source: str) -> dict[str, str]:
    if not source.strip(" /\t\n\r\f"):
        return {}
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), unescape(next(filter(None, values), "")))
    return found


def build_tree(html: str) -> Element:
    """Parse ``html`` leniently; every input gives a tree."""
    root = Element("html")
    stack, at = [root], 0
    opened: Counter[str] = Counter()

    def end(tags, scope) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                opened.subtract(element.tag for element in stack[depth:])
                del stack[depth:]
                return
            if stack[depth].tag in scope:
                return

    while at < len(html):
        markup = _MARKUP.search(html, at)
        if not markup:
            stack[-1].children.append(unescape(html[at:]))
            break
        if markup.start() > at:
            stack[-1].children.append(unescape(html[at : markup.start()]))
        at = markup.end()
        tag = (markup[2] or "").lower()
        if not tag:
            continue
        if markup[1]:
            end({tag}, SCOPES.get(tag, DEFAULT_SCOPE - {tag}))
            continue
        if tag in ("html", "body") and any(open_.tag == "body" for open_ in stack):
            continue
        if tag in CLOSES_PARAGRAPH:
            end({"p"}, DEFAULT_SCOPE | {"li"})
        if tag in IMPLIED_ENDS:
            tags, scope = IMPLIED_ENDS[tag]
            end(tags, scope)
            if tag in SECTIONS:
                end(SECTIONS, {"table"})
            elif tag == "tr":
                end({"caption", "colgroup"}, {"table"})
        if tag == "html":
            continue
        element = Element(tag, _attributes(markup[3]))
        stack[-1].children.append(element)
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            inside = html[at : close.start() if close else len(html)]
            element.children.append(unescape(inside).strip("\r\n") if tag == "textarea" else inside)
            at = close.end() if close else len(html)
        elif tag not in VOID:
            stack.append(element)
            opened[tag] += 1
    return root


class Flow:
    """Lines of text that blocks, list markers and tables are set into."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = False
        self.gap = 0
        self.indents: list[str] = []
        self.marker = ""

    def inline(self, text: str) -> None:
        """Running text: white space collapses, also across elements."""
        words = _SPACE.sub(" ", text)
        if words[:1] == " ":
            self.space, words = True, words[1:]
        if not words:
            return
        if self.space and self.line:
            self.line.append(" ")
        self.space = words[-1] == " "
        self.line.append(words[:-1] if self.space else words)

    def end_line(self, always: bool = False) -> None:
        """Finish the line if it has text; ``always`` also an empty one."""
        if self.line or always:
            self.put("".join(self.line))
        self.line, self.space = [], False

    def put(self, line: str) -> None:
        if self.gap and self.lines:
            self.lines.extend([""] * self.gap)
        self.gap = 0
        indent = "".join(self.indents)
        if self.marker:
            indent, self.marker = indent[: len(indent) - len(self.marker)] + self.marker, ""
        self.lines.append((indent + line).rstrip())

    def block(self, gap: int) -> None:
        """Begin or end a block with at least ``gap`` blank lines."""
        self.end_line()
        self.gap = max(self.gap, gap)

    def preformatted(self, text: str) -> None:
        first, *rest = text.split("\n")
        self.line.append(first)
        for line in rest:
            self.end_line(always=True)
            self.line.append(line)


@dataclass
class Cell:
    lines: list[str]
    columns: int = 1
    rows: int = 1


def _placed(rows: list[list[Cell]]) -> Iterator[list[tuple[int, Cell]]]:
    """Each row's cells with their first column; an empty cell stands where one from above reaches down."""
    reaching: dict[int, Cell] = {}
    for row in rows:
        placed, column = [], 0
        for cell in row:
            while column in reaching:
                above = reaching[column]
                placed.append((column, Cell([], above.columns)))
                column += above.columns
            placed.append((column, cell))
            column += cell.columns
        yield placed
        reaching = {c: Cell([], above.columns, above.rows - 1) for c, above in reaching.items() if above.rows > 1}
        reaching |= {c: Cell([], cell.columns, cell.rows - 1) for c, cell in placed if cell.rows > 1}


def _table_lines(rows: list[list[Cell]]) -> list[str]:
    """The lines of a table with every column as wide as its widest cell."""
    placed = list(_placed(rows))
    widths: dict[int, int] = {}
    for column, cell in (at for row in placed for at in row):
        if cell.columns == 1:
            widths[column] = max(widths.get(column, 0), max(map(len, cell.lines), default=0))
    out = []
    for row in placed:
        for k in range(max((len(cell.lines) for _, cell in row), default=0)):
            cells = []
            for column, cell in row:
                width = sum(widths.get(c, 0) for c in range(column, column + cell.columns)) + 3 * (cell.columns - 1)
                cells.append((cell.lines[k] if k < len(cell.lines) else "").ljust(width))
            out.append(" | ".join(cells).rstrip())
    return out


def render(root: Element) -> str:
    """The text of a tree.  Walks it with a stack of its own, so depth is no limit."""
    flows, tables, lists, pre = [Flow()], [], [], 0
    steps: list[tuple[str, Element | str]] = [("open", root)]
    while steps:
        step, node = steps.pop()
        flow = flows[-1]
        if isinstance(node, str):
            (flow.preformatted if pre else flow.inline)(node)
            continue
        tag = node.tag
        if step == "open":
            if node.hidden() or (tag == "input" and node.attributes.get("type", "").lower() in SILENT_INPUTS):
                continue
            if tag in CELLS and tables:
                flows.append(Flow())
            elif tag == "br":
                flow.end_line(always=True)
            elif tag == "img":
                flow.inline(node.attributes.get("alt", ""))
            elif tag == "input":
                flow.inline(node.attributes.get("value") or node.attributes.get("placeholder", ""))
            elif tag in BLOCKS:
                flow.block(0 if tag in LISTS and lists else BLOCKS[tag])
            if tag == "tr" and tables:
                tables[-1].append([])
            elif tag == "table":
                tables.append([])
            elif tag in LISTS:
                lists.append([tag == "ol", _whole_number(node.attributes.get("start", ""), 1)])
            elif tag == "li":
                ordered, number = lists[-1] if lists else (False, 0)
                if lists:
                    lists[-1][1] += 1
                flow.marker = f"{number}. " if ordered else "- "
                flow.indents.append(" " * len(flow.marker))
            elif tag in ("dd", "blockquote"):
                flow.indents.append("  ")
            elif tag in PREFORMATTED:
                pre += 1
            steps.append(("close", node))
            steps += [("open", child) for child in reversed(node.shown())]
            continue
        if tag in CELLS and tables:
            flow.end_line()
            flows.pop()
            if not tables[-1]:
                tables[-1].append([])
            columns, rows = (_whole_number(node.attributes.get(name, ""), 1) for name in ("colspan", "rowspan"))
            # A cell that spans 0 rows reaches down to the last one.
            tables[-1][-1].append(Cell(flow.lines, min(max(columns, 1), 1000), 65534 if rows == 0 else max(rows, 1)))
        elif tag in BLOCKS:
            flow.end_line()
        if tag == "table":
            for line in _table_lines(tables.pop()):
                flow.put(line)
        elif tag in LISTS:
            lists.pop()
        elif tag in ("li", "dd", "blockquote"):
            flow.indents.pop()
            flow.marker = ""
        elif tag in PREFORMATTED:
            pre -= 1
        if tag in BLOCKS:
            flow.block(0 if tag in LISTS and lists else BLOCKS[tag])
    flows[0].end_line()
    return "\n".join(flows[0].lines).strip("\n")


def page_text(html: str | None) -> str:
    """All visible text of a page; empty for an empty or missing page."""
    return render(build_tree(html)) if html else ""


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Visible text of every page: ``page_id``, ``url`` and ``text``.

    A null or empty page has an empty text; broken markup still gives the text that a
    browser would show; repeated rows are each extracted.  Other columns are not read.
    """

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([page_text(html) for html in batch], dtype=object)

    return pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), text(F.col(html_col)).alias("text"))
