"""Visible text of web pages, laid out as a browser would.

Tags build a tree, with the end tags that HTML lets authors leave out. Every element is laid out when
it ends, from what its children left: inline text runs on, blocks start new lines, list items get a
bullet or number, and the cells of a table line up in columns; long cells are wrapped within theirs.
Elements that a browser doesn't show leave nothing.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import chain, zip_longest
from textwrap import TextWrapper

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cytospark.llm.tables import by_text_size, read_table

# Names as the HTML standard has them.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title".split())
UNSEEN = set("head script style title template noscript iframe object svg datalist".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure form fieldset".split())
BLOCKS = SPACED | set(
    "html body div section article aside nav header footer main address li dt dd tr td th caption thead tbody tfoot"
    " figcaption details summary option legend hr".split()
)
CELLS = {"td", "th"}
#: What a start tag ends if it is still open, and the element that this doesn't reach beyond.
ENDS = (
    {tag: ({"p"}, {"table", "td", "th", "button", "object"}) for tag in BLOCKS - {"html", "body", "option", "caption"} - CELLS}
    | {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"})}
    | {"td": (CELLS, {"table", "tr"}), "th": (CELLS, {"table", "tr"}), "tr": ({"tr"}, {"table"})}
    | {tag: ({"thead", "tbody", "tfoot", "tr"}, {"table"}) for tag in ("thead", "tbody", "tfoot")}
    | {"body": ({"head"}, set())}
)
#: An end tag doesn't end elements outside these.
SCOPES = {"table", "td", "th"}
#: Cells are wrapped at spaces to this width. A column is wider only for a longer word.
WIDEST = 40
#: Lists are indented up to this many characters, however deep they are.
MOST_INDENT = 64
#: The most columns and rows that a cell spans in browsers.
MOST_COLUMNS, MOST_ROWS = 1000, 65534

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_NUMBER = re.compile(r"\s*(-?\d{1,9})(?!\d)")
#: Lines from the first mark to its second are indented by the character code after the first.
_INDENT = re.compile("\1(.)|\2|\n", re.S)
_UNUSED = str.maketrans("", "", "\0\1\2")
_SPACE = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Block:
    """Finished lines; ``spaced`` ones keep an empty line before and after."""

    text: str
    spaced: bool


@dataclass
class Cell:
    text: str
    columns: int
    rows: int


@dataclass
class Element:
    tag: str
    unseen: bool = False  # with all that it holds
    veiled: bool = False  # but for elements in it that are made visible again
    keep_space: bool = False
    number: int = 0  # of a list's next item; columns of a cell
    height: int = 1  # rows of a cell
    parts: list = field(default_factory=list)  # inline text, "\n" for a line break, or Blocks
    rows: list[list[Cell]] = field(default_factory=list)  # of a table; of a row, its cells


def _attributes(text: str) -> dict[str, str]:
    """Values by lower-case name; of attributes with the same name the first counts."""
    out: dict[str, str] = {}
    for m in _ATTRIBUTE.finditer(text):
        out.setdefault(m[1].lower(), unescape(m[2] or m[3] or m[4] or ""))
    return out


def _hidden(attributes: dict[str, str]) -> tuple[bool, str]:
    """Whether the element and all in it are not shown, and its own ``visibility`` if it has one."""
    style = {}
    for declaration in _COMMENT.sub("", attributes.get("style", "")).lower().split(";"):
        name, _, value = declaration.partition(":")
        value, important, _ = value.partition("!")
        name = name.strip()
        if important or not style.get(name, ("", ""))[1]:
            style[name] = value.strip(), important
    return "hidden" in attributes or style.get("display", ("",))[0] == "none", style.get("visibility", ("",))[0]


def _lay_out(parts: list, keep_space: bool = False) -> str:
    """Join inline text to lines and put blocks below each other."""
    out: list[str] = []
    line: list[str] = []
    gap = False

    def end_line() -> None:
        nonlocal gap
        text = "".join(line)
        lines = [text.strip("\n")] if keep_space else [_SPACE.sub(" ", x).strip() for x in text.split("\0")]
        line.clear()
        if text := "\n".join(lines).replace("\0", "\n").strip("\n"):
            out.append("\n" + text if gap and out else text)
            gap = False

    for part in parts:
        if isinstance(part, str):
            line.append(part)
            continue
        end_line()
        if part.text:
            out.append("\n" + part.text if (gap or part.spaced) and out else part.text)
            gap = part.spaced
    end_line()
    return "\n".join(out)


def _indented(text: str) -> str:
    """Indent list items as marked, all levels at once."""
    out, at, widths, total = [], 0, [], 0
    for m in _INDENT.finditer(text):
        out.append(text[at : m.start()])
        at = m.end()
        if m[1]:
            widths.append(ord(m[1]))
            total += widths[-1]
        elif m[0] == "\2":
            total -= widths.pop()
        else:
            # Empty lines stay empty.
            out.append("\n" if text[at : at + 1] == "\n" else "\n" + " " * min(total, MOST_INDENT))
    return "".join([*out, text[at:]])


def _grid(rows: list[list[Cell]]) -> list[list[str]]:
    """Texts by column. Where a cell spans several rows or columns, its text stands in the first."""
    out: list[list[str]] = []
    taken: dict[int, int] = {}  # rows that cells from above still fill, by column
    for row in rows:
        line: dict[int, str] = {}
        below, column = {c: n - 1 for c, n in taken.items() if n > 1}, 0
        for cell in row:
            while column in taken:
                column += 1
            line[column] = cell.text
            if cell.rows > 1:
                below |= dict.fromkeys(range(column, column + cell.columns), cell.rows - 1)
            column += cell.columns
        taken = below
        if any(line.values()):
            out.append([line.get(c, "") for c in range(max(line) + 1)])
    return out


def _wrapped(cell: str) -> list[str]:
    """The cell's lines, broken at spaces."""
    return TextWrapper(WIDEST, break_long_words=False, break_on_hyphens=False).wrap(cell) if len(cell) > WIDEST else [cell]


def _aligned(table: list[list[Cell]]) -> str:
    rows = _grid(table)
    if all(len(row) == 1 for row in rows):
        return "\n".join(row[0] for row in rows)  # nothing to line up with, as in nested layout tables
    wrapped = [[_wrapped(c) for c in row] for row in rows]
    width = [max(map(len, chain.from_iterable(column))) for column in zip_longest(*wrapped, fillvalue=[""])]
    lines = (line for row in wrapped for line in zip_longest(*row, fillvalue=""))
    return "\n".join("  ".join(c.ljust(w) for c, w in zip(line, width, strict=False)).rstrip() for line in lines)


def _finish(done: Element, parent: Element) -> None:
    """Lay out an element that has ended and hand the result to its parent."""
    tag = done.tag
    if done.unseen:
        return
    if tag not in BLOCKS:
        parent.parts += done.parts
        parent.rows += done.rows
        return
    text = _lay_out(done.parts, done.keep_space and tag == "pre")
    if tag in CELLS and parent.tag == "tr":
        parent.rows.append([Cell(_SPACE.sub(" ", _indented(text)), min(max(done.number, 1), MOST_COLUMNS), done.height)])
    elif tag == "tr":
        cells = [c for cell in done.rows for c in cell]
        parent.rows.append(([Cell(text, 1, 1)] if text else []) + cells)
    elif tag in ("thead", "tbody", "tfoot") and parent.tag == "table":
        parent.rows += done.rows
        parent.parts.append(Block(text, False))
    else:
        rows = _aligned(done.rows) if done.rows else ""
        text = "\n".join(filter(None, (text, rows)))
        if tag == "li" and text:
            mark = f"{parent.number}. " if parent.tag == "ol" else "- "
            parent.number += 1
            text = f"{mark}\1{chr(len(mark))}{text}\2"
        parent.parts.append(Block(text, tag in SPACED and not (tag in ("ul", "ol") and parent.tag == "li")))


class _Open:
    """The open elements, and where those of each tag are."""

    def __init__(self) -> None:
        self.stack = [Element("html")]
        self.at: dict[str, list[int]] = defaultdict(list)

    def push(self, element: Element) -> None:
        self.at[element.tag].append(len(self.stack))
        self.stack.append(element)

    def last(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element with one of ``tags``, else 0."""
        return max((self.at[t][-1] for t in tags if self.at.get(t)), default=0)

    def close_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            done = self.stack.pop()
            self.at[done.tag].pop()
            _finish(done, self.stack[-1])


def visible_text(page: str | None) -> str:
    """The text that a reader of the page sees. Broken markup is read as browsers do: open elements
    end with the page, unknown end tags are skipped, and a tag that never ends is left out."""
    page = (page or "").translate(_UNUSED)
    elements = _Open()
    stack = elements.stack
    at, end = 0, page.rfind(">") + 1

    def seen() -> bool:
        return not (stack[-1].unseen or stack[-1].veiled)

    def add(text: str) -> None:
        if text and seen():
            stack[-1].parts.append(unescape(text).translate(_UNUSED))

    while m := _TAG.search(page, at, end):
        add(page[at : m.start()])
        at = m.end()
        if not m[2]:
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                at = len(page)  # a comment without an end hides the rest
            continue
        tag = m[2].lower()
        if m[1]:
            depth = elements.last([tag])
            if depth and (depth >= elements.last(SCOPES) or tag in ("table", "tr", "thead", "tbody", "tfoot")):
                elements.close_to(depth)
            continue
        closes, within = ENDS.get(tag, ((), ()))
        while (depth := elements.last(closes)) > elements.last(within):
            elements.close_to(depth)
        if tag == "br" and seen():
            stack[-1].parts.append("\0")
        elif tag == "hr" and seen():
            stack[-1].parts.append(Block("", False))
        if tag in VOID or tag in ("html", "body"):
            continue
        top = stack[-1]
        attributes = _attributes(m[3])
        number = _NUMBER.match(attributes.get("start" if tag == "ol" else "colspan", ""))
        rows = _NUMBER.match(attributes.get("rowspan", "")) if tag in CELLS else None
        gone, visibility = _hidden(attributes)
        veiled = visibility in ("hidden", "collapse") or (top.veiled and visibility != "visible")
        element = Element(tag, top.unseen or tag in UNSEEN or gone, veiled, top.keep_space or tag == "pre", int(number[1]) if number else 1)
        if rows and int(rows[1]) >= 0:
            element.height = int(rows[1]) or MOST_ROWS  # 0: down to the end of the table
        elements.push(element)
        if tag in RAW:  # no tags within, up to the element's own end
            close = re.compile(f"</{tag}", re.I).search(page, at)
            add(page[at : close.start() if close else len(page)])
            at = close.start() if close else len(page)
    rest = page[at:]
    cut = re.search("<[a-zA-Z/!?]", rest)
    add(rest[: cut.start()] if cut else rest)
    elements.close_to(1)
    root = stack[0]
    return _indented("\n".join(filter(None, (_lay_out(root.parts), _aligned(root.rows) if root.rows else ""))))


def _extract(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = [visible_text(page) for page in batch.column("html").to_pylist()]
    return pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(texts, pa.string())], ["page_id", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id`` and the visible ``text`` of each row of ``pages``, taken from ``html``.

    A null or empty page has an empty text. Ids may be null or repeat; other columns are not read.
    """
    html = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["html"])
    return html.mapInArrow(by_text_size(_extract, "html"), "page_id long, text string")


def visible_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    return page_texts(read_table(spark, data_dir, "pages"))
