"""The visible text of a web page, laid out as a reader sees it.

Tags are put on a tree with the end tags that HTML lets authors leave out.
Elements that a browser does not show are skipped.  Every other text is kept:
blocks stand on lines of their own with a blank line where a browser leaves
space, list items carry their marks, and table cells are aligned.

Null pages give null, pages without visible text give an empty text.  The text
of closed ``details`` is kept, since a reader can open it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--.*?(?:-->|\Z) | <[!?][^>]*> |
    <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*) (?P<rest>(?>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)|[^>]*)>""",
                  re.DOTALL | re.VERBOSE)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_SPACE = re.compile(r"[ \t\n\r\f]+")
_STYLE_COMMENT, _BRACE = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL), re.compile(r"([^{}]*)([{}])")
_SHOWING = re.compile(r"(?:^|[;\s])(display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?", re.IGNORECASE)
_FEATURE = re.compile(r"(min|max)-width\s*:\s*([\d.]+)\s*(px|r?em)")
_SELECTOR = re.compile(r"[\w-]*(?:[.#][\w-]+)?")

_words = lambda names: frozenset(names.split())
VOID = _words("area base br col embed hr img input link meta param source track wbr")
# Their content is text up to the end tag, whatever it looks like.
RAW = _words("script style textarea title xmp iframe noembed noframes")
NOT_SHOWN = _words("head title script style template noscript iframe object audio video canvas svg datalist "
                   "noembed noframes textarea")
SPACED = _words("p h1 h2 h3 h4 h5 h6 ul ol menu dl blockquote pre table figure hr fieldset")
BLOCKS = SPACED | _words("address article aside body details dialog div dd dt figcaption footer form header html "
                         "legend li main nav search section summary caption tr option")
# A start tag ends open elements of the first set, but none outside an element of the second.
_CELL, _ROW = _words("td th"), _words("td th tr caption")
_INDENTED = _words("li blockquote")
IMPLIED_ENDS = {name: (_words("p"), _words("td th table caption button")) for name in BLOCKS - {"html", "body", "tr"}}
IMPLIED_ENDS |= {
    "li": (_words("li p"), _words("ul ol menu td th table")),
    "dt": (_words("dt dd p"), _words("dl td th table")), "dd": (_words("dt dd p"), _words("dl td th table")),
    "option": (_words("option"), _words("select")), "td": (_CELL, _words("tr table")), "th": (_CELL, _words("tr table")),
    "tr": (_ROW, _words("table")), "body": (_words("head"), _words("table")),
    **{name: (_ROW | _words("thead tbody tfoot"), _words("table")) for name in ("thead", "tbody", "tfoot")}}

# List items and quotations are indented up to this depth.
MAX_DEPTH = 100
# Pixels of the screen that style rules are read for.
SCREEN_WIDTH = 1280


def _on_screen(condition: str) -> bool:
    """Whether a media query holds on a wide screen; conditions of other kinds count as not met."""
    for query in condition.lower().split(","):
        kind = query.strip().removeprefix("only ").removeprefix("not ")
        met = not kind.startswith(("print", "speech"))
        for part in re.findall(r"\(([^()]*)\)", query):
            width = _FEATURE.match(part.strip())
            pixels = float(width[2]) * (1 if width[3] == "px" else 16) if width else 0
            met &= bool(width) and (pixels <= SCREEN_WIDTH if width[1] == "min" else pixels >= SCREEN_WIDTH)
        if met != query.strip().startswith("not "):
            return True
    return False


def style_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Selectors and declarations of a style sheet that hold on a wide screen."""
    open_blocks: list[tuple[str, bool]] = []
    for text, brace in _BRACE.findall(_STYLE_COMMENT.sub("", sheet)):
        holds = not open_blocks or open_blocks[-1][1]
        if brace == "{":
            head = text.rsplit(";", 1)[-1].strip()
            if head.startswith("@"):
                holds &= (_on_screen(head[6:]) if head.lower().startswith("@media")
                          else head.lower().startswith(("@supports", "@layer")))
            open_blocks.append((head, holds))
        elif open_blocks:
            head, _ = open_blocks.pop()
            if holds and not head.startswith("@"):
                yield head, text


class Box:
    """Lines of text in the making: a page, a list item, a quotation or a table cell."""

    def __init__(self, depth: int = 0):
        self.depth, self.lines, self.parts, self.rows = depth, [], [], None
        self.space = self.nested = False

    def write(self, text: str, keep_lines: bool) -> None:
        if keep_lines:
            *lines, text = text.split("\n")
            for line in lines:
                self.parts.append(line)
                self.end_line(empty=True)
            self.parts.append(text)
        else:
            text = _SPACE.sub(" ", text)
            if text[:1] == " " and (not self.parts or self.parts[-1][-1:] == " "):
                text = text[1:]
            if text:
                self.parts.append(text)

    def end_line(self, empty: bool = False) -> None:
        line = "".join(self.parts).rstrip()
        self.parts = []
        if line or empty:
            self.add([line])

    def add(self, lines: list[str]) -> None:
        if self.space and self.lines and lines:
            self.lines.append("")
        self.space = self.space and not lines
        self.lines += lines

    def end_block(self, spaced: bool) -> None:
        self.end_line()
        self.space |= spaced and bool(self.lines)


def _grid(rows: list[list[tuple[Box, int, int]]]) -> list[list[list[str]]]:
    """The lines of each cell by row and column; spanned places are empty."""
    grid, spanned = [], Counter()
    for cells in rows:
        row: list[list[str]] = []
        for box, columns, down in cells:
            while spanned[len(row)]:
                spanned[len(row)] -= 1
                row.append([])
            for column in range(len(row), len(row) + columns):
                spanned[column] += down - 1
            row += [box.lines] + [[]] * (columns - 1)
        for column in [c for c in spanned if c >= len(row) and spanned[c]]:
            spanned[column] -= 1
        grid.append(row)
    return grid


def _padded_width(lengths: list[int]) -> int:
    """The widest cell of a column, leaving out the few that would fill the others with mostly space."""
    lengths = sorted(lengths)
    while len(lengths) * lengths[-1] > 1000 + 10 * sum(lengths):
        lengths.pop()
    return lengths[-1]


def table_lines(rows: list[list[tuple[Box, int, int]]]) -> list[str]:
    """Rows with aligned cells.  Tables that only serve the layout are written cell after cell."""
    if any(box.nested for row in rows for box, _, _ in row) or all(len(row) < 2 for row in rows):
        # Deep tables pass their lines on at every level, so they are added as whole lists.
        together: list[str] = []
        for row in rows:
            for box, _, _ in row:
                together += box.lines
        return together
    grid = _grid(rows)
    lengths: dict[int, list[int]] = {}
    for row in grid:
        for column, lines in enumerate(row):
            lengths.setdefault(column, []).extend([max(map(len, lines), default=0)])
    width = {column: _padded_width(own) for column, own in lengths.items()}
    return ["  ".join(cell.ljust(width[column]) for column, cell in enumerate(line)).rstrip()
            for row in grid for line in zip_longest(*row, fillvalue="")]


def _hides(value: str) -> bool:
    return value.lower() in ("none", "hidden", "collapse")


class Page:
    """The tree under construction: the open elements, and the box that text goes to."""

    def __init__(self) -> None:
        self.box = Box()
        # Open elements: name, whether shown, the box outside, the mark of a list item, whether text can be seen.
        self.open: list[tuple[str, bool, Box, str, bool]] = []
        self.names: Counter[str] = Counter()
        self.numbers: list[int | None] = []
        # By property and selector: how much the last rule weighs, and whether it hides.
        self.rules: dict[str, dict[str, tuple[tuple, bool]]] = {"display": {}, "visibility": {}}
        self.n_rules = 0

    def shown(self) -> bool:
        return not self.open or self.open[-1][1]

    def text(self, text: str) -> None:
        if text and (not self.open or self.open[-1][1] and self.open[-1][4]):
            self.box.write(unescape(text), bool(self.names["pre"]))

    def style(self, sheet: str) -> None:
        """Remember what a style sheet hides and shows by plain selectors; weightier and later rules win."""
        for selectors, rule in style_rules(sheet):
            for kind, value, important in _SHOWING.findall(rule):
                rules = self.rules[kind.lower()]
                for selector in selectors.lower().split(","):
                    if _SELECTOR.fullmatch(selector := selector.strip()):
                        weight = (bool(important), "#" in selector, "." in selector, selector[:1].isalpha())
                        if selector not in rules or weight >= rules[selector][0][:4]:
                            self.n_rules += 1
                            rules[selector] = (*weight, self.n_rules), _hides(value)

    def _styled(self, name: str, rest: str) -> tuple[bool, bool | None]:
        """Whether an element is displayed, and whether its text can be seen; None is as outside."""
        if name in NOT_SHOWN:
            return False, None
        selectors, found = {name}, {"display": [], "visibility": []}
        if "=" in rest or "hidden" in rest:
            own = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(rest)}
            if "hidden" in own:
                return False, None
            for kind, value, important in _SHOWING.findall(own.get("style", "")):
                found[kind.lower()].append(((bool(important), 2), _hides(value)))
            for mark, kinds in ((".", own.get("class", "").split()), ("#", [own.get("id", "")])):
                selectors |= {base + mark + kind.lower() for kind in kinds for base in ("", name)}
        for kind, rules in self.rules.items():
            if rules:
                found[kind] += [rules[s] for s in selectors if s in rules]
        hidden = {kind: max(rules)[1] if rules else None for kind, rules in found.items()}
        return not hidden["display"], None if hidden["visibility"] is None else not hidden["visibility"]

    def start(self, name: str, rest: str) -> None:
        if name in IMPLIED_ENDS:
            self._imply_ends(*IMPLIED_ENDS[name])
        displayed, seen = self._styled(name, rest)
        shown = self.shown() and displayed
        seen = seen if seen is not None else not self.open or self.open[-1][4]
        if shown and name == "br":
            self.box.end_line(empty=True)
        elif shown and name in BLOCKS:
            self.box.end_block(name in SPACED and not (name in ("ul", "ol") and self.names["li"]))
        if name in VOID:
            return
        outside, mark = self.box, ""
        if shown and name in ("ul", "ol", "menu"):
            self.numbers.append(0 if name == "ol" else None)
        if shown and name == "li":
            mark = "- " * seen
            if self.numbers and self.numbers[-1] is not None:
                self.numbers[-1] += 1
                mark = f"{self.numbers[-1]}. " * seen
        if shown and (name == "table" or name in _CELL or name in _INDENTED and outside.depth < MAX_DEPTH):
            if name in _CELL and outside.rows is None:
                outside.end_block(False)
            self.box = Box(outside.depth + (name in _INDENTED))
            if name == "table":
                self.box.rows, outside.nested = [], True
        elif mark:
            self.box.parts.append(mark)
        if shown and name == "tr" and self.box.rows is not None:
            self.box.rows.append([])
        if name in _CELL and outside.rows is not None:
            spans = dict(re.findall(r"(colspan|rowspan)\s*=\s*[\"']?(\d{1,3})", rest.lower())) if "span" in rest else {}
            mark = f"{max(1, int(spans.get('colspan', 1)))} {max(1, int(spans.get('rowspan', 1)))}"
        self.open.append((name, shown, outside, mark, seen))
        self.names[name] += 1

    def _imply_ends(self, ended: frozenset[str], within: frozenset[str]) -> None:
        if any(self.names[name] for name in ended):
            outermost = None
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in within:
                    break
                if self.open[at][0] in ended:
                    outermost = at
            while outermost is not None and len(self.open) > outermost:
                self._close()

    def end(self, name: str) -> None:
        if not self.names[name]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == name:
                break
            # An end tag within a table's cell cannot close what is outside.
            if self.open[at][0] in _CELL and name not in ("table", "tr", "thead", "tbody", "tfoot", "td", "th"):
                return
        if name in BLOCKS or name in _CELL or not any(x[0] in BLOCKS or x[0] in _CELL for x in self.open[at:]):
            while len(self.open) > at:
                self._close()
        elif self.open[at][1] or not self.open[at - 1][1]:
            # An inline element that was closed too late: what it holds stays open.
            del self.open[at]
            self.names[name] -= 1
        else:
            while len(self.open) > at:
                self._close()

    def _close(self) -> None:
        name, shown, outside, mark, _ = self.open.pop()
        self.names[name] -= 1
        if not shown:
            return
        if name in ("ul", "ol", "menu"):
            self.numbers.pop()
        box = self.box
        if box is outside:
            if name in BLOCKS:
                box.end_block(name in SPACED and not (name in ("ul", "ol") and self.names["li"]))
            return
        box.end_line()
        self.box = outside
        if name in _CELL and outside.rows is not None:
            columns, down = map(int, mark.split())
            if not outside.rows:
                outside.rows.append([])
            outside.rows[-1].append((box, min(columns, 100), down))
        elif name == "table":
            outside.add(box.lines + table_lines(box.rows))
            outside.end_block(True)
        elif name == "li":
            outside.add([(mark if not i else " " * len(mark) * bool(line)) + line
                         for i, line in enumerate(box.lines or [""] * bool(mark))])
        else:
            outside.add(["  " * (name == "blockquote") * bool(line) + line for line in box.lines])
            outside.end_block(name in SPACED)

    def finish(self) -> str:
        while self.open:
            self._close()
        self.box.end_line()
        return "\n".join(self.box.lines).strip("\n")


def page_text(html: str) -> str:
    """Lay out one page."""
    page, at = Page(), 0
    # What starts after the last tag's end is text, and need not be searched for tags.
    last = html.rfind(">") + 1
    while tag := _TAG.search(html, at, last):
        page.text(html[at:tag.start()])
        at = tag.end()
        if not tag["name"]:
            if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                return page.finish()
            continue
        name = tag["name"].lower()
        if tag["end"]:
            page.end(name)
            continue
        page.start(name, tag["rest"])
        if name in RAW:
            end = re.compile(rf"</{name}\b", re.IGNORECASE).search(html, at)
            stop = end.start() if end else len(html)
            if name == "style":
                page.style(html[at:stop])
            at = stop
    page.text(html[at:].partition("<!--")[0])
    return page.finish()


def visible_text(html: Column) -> Column:
    """The visible text of each page."""
    return F.arrow_udf(lambda pages: pa.array(
        (None if page is None else page_text(page) for page in pages.to_pylist()), pa.string(), size=len(pages)),
        "string")(html)
