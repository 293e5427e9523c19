"""Visible text of web pages, laid out as a reader sees it.

A page is read tag by tag into a stack of open elements. Missing end tags are
implied as browsers do, hidden elements are left out, blocks are set apart,
list items get their markers and table cells are aligned in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.llm.tables import read_table, text_or_empty

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("audio canvas datalist head iframe noscript object script style svg template title video".split())
SPACED = frozenset("article blockquote dl fieldset figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
BLOCKS = SPACED | frozenset("address aside body caption center dd details dialog div dt figcaption footer form header "
                            "hgroup hr legend li main menu nav optgroup option section summary tbody tfoot thead tr".split())
# A start tag ends open elements of these kinds, unless a border lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tfoot": ({"thead", "tbody", "caption"}, {"table"}),
    "body": ({"head"}, set()), "option": ({"option"}, {"select"}),
}
P_BORDERS = frozenset("td th table button caption object".split())
DEEPEST = 16  # further lists are not indented more, and tables flow as text
MOST_PADDING = 20  # tables that alignment would make longer than this times their text are not aligned
MOST_COLUMNS = 1000  # that a cell can span, or cells of earlier rows reach down into

_STYLE = re.compile(r"\b(display|visibility)\s*:\s*([a-z-]+)", re.IGNORECASE)
_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
_NOT_RULES = re.compile(r"/\*.*?\*/|@[^{};]*(?:;|\{(?:[^{}]*\{[^{}]*\})*[^{}]*\})", re.DOTALL)
_SELECTOR = re.compile(r"[.#]?[\w-]+")
_SPACES = re.compile(r"[ \t\n\f\r]+")


class Flow:
    """Lines of text that grow as blocks, breaks and words arrive."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = 0  # blank lines due before the next text
        self.indents = [""]  # of the open lists and quotes, each with those around it
        self.marker = ""

    def text(self, data: str, keep_space: bool = False) -> None:
        if keep_space:
            first, *rest = data.split("\n")
            self._put(first)
            for part in rest:
                self.break_line()
                self._put(part)
            return
        data = _SPACES.sub(" ", data)
        if not self.line or self.line[-1].endswith(" "):
            data = data.lstrip(" ")
        self._put(data)

    def _put(self, data: str) -> None:
        if data:
            self.line.append(data)

    def end_line(self, gap: int = 0) -> None:
        """End the line if it has text; ``gap`` blank lines follow at least."""
        if self.line:
            self.break_line()
        self.gap = max(self.gap, gap)

    def break_line(self) -> None:
        line, self.line = "".join(self.line).rstrip(), []
        if line or self.marker:
            self.lines += [""] * (self.gap if self.lines else 0)
            self.gap = 0
            self.lines.append((self.indents[-2 if self.marker else -1] + self.marker + line).rstrip())
            self.marker = ""
        elif self.lines:
            self.gap += 1

    def indent(self, by: str) -> None:
        self.indents.append(self.indents[-1] + (by if len(self.indents) <= DEEPEST else ""))

    def rows(self, lines: list[str]) -> None:
        for line in lines:
            self.line = [line]
            self.break_line()


Cell = tuple[list[str], int, int]  # lines, columns and rows


@dataclass
class Element:
    tag: str
    flow: Flow
    gone: bool  # with all inside it
    veiled: bool  # unless an element inside is made visible again
    keep_space: bool
    number: int = 0  # of the last list item
    span: tuple[int, int] = (1, 1)
    rows: list[list[Cell]] = field(default_factory=list)  # of a table

    @property
    def unseen(self) -> bool:
        return self.gone or self.veiled


def placed(rows: list[list[Cell]]) -> list[list[tuple[int, int, list[str]]]]:
    """First column, column after the last, and lines of every cell. Cells that
    reach down from earlier rows push others to the right."""
    taken: dict[int, int] = {}  # columns, and the row in which each is free again
    out = []
    for number, row in enumerate(rows):
        column, cells = 0, []
        for lines, wide, tall in row:
            while taken.get(column, 0) > number:
                column += 1
            cells.append((column, column + wide, lines))
            if tall > 1:
                taken.update((c, number + tall) for c in range(column, min(column + wide, MOST_COLUMNS)))
            column += wide
        out.append(cells)
    return out


def aligned(rows: list[list[Cell]]) -> list[str]:
    """Table rows as lines, with every column starting at one place."""
    grid = placed(rows)
    starts = sorted({start for cells in grid for start, _, _ in cells})
    number = {start: i for i, start in enumerate(starts)}
    widths: dict[tuple[int, int], int] = {}  # from one start to the next that a cell leaves free
    height = text = 0
    for cells in grid:
        height += max((len(lines) for _, _, lines in cells), default=0)
        for start, end, lines in cells:
            key = bisect_left(starts, end), number[start]
            widths[key] = max(widths.get(key, 0), max(map(len, lines), default=0))
            text += sum(map(len, lines))
    places = [0] * (len(starts) + 1)
    for after, start in sorted(widths):
        places[start] = max(places[start], places[start - 1] if start else 0)
        places[after] = max(places[after], places[start] + widths[after, start] + 2)
    if len(starts) > 1 and places[len(starts) - 1] * height > MOST_PADDING * (text + 1000):
        places = [0] * len(places)
    out = []
    for cells in grid:
        for k in range(max((len(lines) for _, _, lines in cells), default=0)):
            line = ""
            for start, _, lines in cells:
                if k < len(lines) and lines[k]:
                    line = line.ljust(max(places[number[start]], len(line) + 2 if line else 0)) + lines[k]
            out.append(line.rstrip())
    return out


def _number(given: str | None, default: int) -> int:
    return int(given) if given and re.fullmatch(r"\s*-?[0-9]{1,9}\s*", given) else default


class Renderer(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Flow()
        self.stack = [Element("", self.page, False, False, False)]
        self.open: defaultdict[str, list[int]] = defaultdict(list)  # places in the stack by tag
        self.rules: dict[str, str] = {}  # what style sheets say of a tag, .class or #id

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end({"p"}, P_BORDERS)
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in ("td", "th") and (owner := self._nearest("tr", "table")) and owner.tag == "table":
            self.handle_starttag("tr", [])
        top = self.stack[-1]
        if tag == "br":
            if not top.unseen:
                top.flow.break_line()
            return
        given = dict(attrs)
        look = self._look(tag, given)
        gone = top.gone or tag in UNSEEN or look.get("display") == "none" or "hidden" in given and "display" not in look
        veiled = look.get("visibility", "hidden" if top.veiled else "") in ("hidden", "collapse")
        element = Element(tag, top.flow, gone, veiled, top.keep_space or tag in ("pre", "textarea"))
        if tag in BLOCKS and not element.unseen:
            top.flow.end_line(self._gap(tag))
        if tag in VOID:
            return
        self.open[tag].append(len(self.stack))
        self.stack.append(element)
        if gone:
            return
        if tag in ("td", "th") and 0 < len(self.open["table"]) <= DEEPEST:
            element.flow = Flow()
            element.span = (min(max(_number(given.get("colspan"), 1), 1), MOST_COLUMNS),
                            max(_number(given.get("rowspan"), 1), 1))
        elif tag == "tr" and (table := self._nearest("table")):
            table.rows.append([])
        elif tag == "ol":
            element.number = _number(given.get("start"), 1) - 1
        elif tag == "li":
            owner, marker = self._nearest("ol", "ul", "menu"), "- "
            if owner and owner.tag == "ol":
                owner.number = _number(given.get("value"), owner.number + 1)
                marker = f"{owner.number}. "
            element.flow.marker = "" if veiled else marker
            element.flow.indent(" " * len(marker))
        elif tag in ("blockquote", "dd"):
            element.flow.indent("  ")

    def _look(self, tag: str, given: dict[str, str | None]) -> dict[str, str]:
        """Display and visibility by the style sheets and the element itself."""
        styles = [given.get("style") or ""]
        if self.rules:
            names = [tag, *("." + c for c in (given.get("class") or "").split()), "#" + (given.get("id") or "")]
            styles = [self.rules.get(name, "") for name in names] + styles
        return {name.lower(): value.lower() for style in styles if style for name, value in _STYLE.findall(style)}

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # as browsers do, "/>" does not end an element

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        elif self.open[tag]:
            self._end({tag}, set() if tag in ("table", "body", "html") else {"table", "td", "th"} - {tag})

    def handle_data(self, data: str) -> None:
        top = self.stack[-1]
        if not top.unseen:
            top.flow.text(data, top.keep_space)
        elif top.tag == "style":
            for selectors, style in _RULE.findall(_NOT_RULES.sub("", data)):
                for selector in map(str.strip, selectors.split(",")):
                    if _STYLE.search(style) and _SELECTOR.fullmatch(selector):
                        self.rules[selector] = self.rules.get(selector, "") + ";" + style

    def _last(self, tags) -> int:
        """Place of the nearest open element of these, 0 if there is none."""
        return max((self.open[tag][-1] for tag in tags if self.open[tag]), default=0)

    def _nearest(self, *tags: str) -> Element | None:
        """The nearest open element of these, within the table cell at hand."""
        at = self._last(tags)
        return self.stack[at] if at and at >= self._last(("table",)) else None

    def _gap(self, tag: str) -> int:
        """Blank lines around a block; lists inside a list item have none."""
        return int(tag in SPACED and not (tag in ("ul", "ol") and self.open["li"]))

    def _end(self, tags: set[str], borders: set[str] | frozenset[str]) -> None:
        """Close the nearest open element of ``tags`` with all inside it."""
        at = self._last(tags)
        if at and at > self._last(borders):
            while len(self.stack) > at:
                self._pop()

    def _pop(self) -> None:
        element = self.stack.pop()
        self.open[element.tag].pop()
        if element.gone:
            return
        flow, tag = element.flow, element.tag
        if tag in BLOCKS and not element.veiled:
            flow.end_line(self._gap(tag))
        if tag in ("td", "th") and flow is self.stack[-1].flow:
            flow.text(" ")
        elif tag in ("td", "th"):
            flow.end_line()
            table = self._nearest("table")
            if table and table.rows:
                table.rows[-1].append((flow.lines, *element.span))
        elif tag == "table":
            flow.rows(aligned(element.rows))
            flow.end_line(1)
            flow.gap = max(flow.gap, 1)
        elif tag == "li":
            if flow.marker:  # an empty item still shows its marker
                flow.break_line()
            flow.indents.pop()
        elif tag in ("blockquote", "dd"):
            flow.indents.pop()

    def finish(self) -> str:
        self.close()
        while len(self.stack) > 1:
            self._pop()
        self.page.end_line()
        return "\n".join(self.page.lines)


def visible_text(html: str) -> str:
    renderer = Renderer()
    renderer.feed(html)
    return renderer.finish()


def with_visible_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the visible text of each. Null and empty pages have an
    empty text, broken markup is read as browsers do, and an existing column of
    that name is replaced."""
    @F.arrow_udf("string")
    def render(pages: pa.Array) -> pa.Array:
        return pa.array([visible_text(p.as_py()) for p in pages], type=pa.string())

    return pages.withColumn(into, render(text_or_empty(html_col)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every page."""
    return with_visible_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html")).drop("html")
