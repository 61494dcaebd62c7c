"""Text of web pages as a browser lays it out.

A tolerant parser builds the element tree, closing elements whose end tags
are implied.  What is never shown (head, scripts, templates, hidden elements)
is skipped.  The rest is rendered: blocks on lines of their own, paragraphs
and headings with a blank line between them, list items with bullets or
numbers and indentation, table cells in aligned columns, preformatted text as
it stands.  Labels of drawings, buttons and parts of formulas stand in the line,
as does what form fields are filled with.  Of closed details only the summary is
shown.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset(
    "head title script style template noembed noframes datalist iframe object audio video canvas".split()
)
#: What a drawing or formula only describes or keeps for reuse.
HIDDEN_FOREIGN = frozenset("desc metadata defs symbol clippath mask pattern marker annotation annotation-xml".split())
#: Parts of formulas that are set above, below or beside each other.
APART = frozenset("mfrac msup msub msubsup munder mover munderover mroot mmultiscripts mtable mtr mlabeledtr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section "
    "summary table tbody td tfoot th thead tr ul caption".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote ul ol dl pre table figure hr menu dir".split())
LISTS = frozenset(["ul", "ol", "menu", "dir"])
ENDS_PARAGRAPH = BLOCKS - frozenset("body html li td th tr tbody thead tfoot caption dd dt option optgroup legend".split())
#: An element closes the open ones on the left side of its entry, unless one on the right side is met first.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
    "select": ({"select"}, set()),
    "input": ({"select"}, set()),
    "textarea": ({"select"}, set()),
}
_BARRIERS = frozenset(["table", "td", "th", "caption", "html", "button", "object", "select"])
#: Nothing in these ends an element around them.
_SEALED = frozenset(["template", "foreignobject"])
#: Elements that don't end the head.
IN_HEAD = frozenset("html head base link meta title style script template noscript noframes".split())
#: Parts of drawings and formulas that hold HTML.
HOLDS_HTML = frozenset("foreignobject desc title mi mo mn ms mtext annotation-xml".split())
FIELDS = frozenset(["select", "optgroup", "option"])
#: Elements whose attributes matter when they are rendered.
_KEEPS_ATTRIBUTES = FIELDS | {"td", "th", "li"}
#: Inputs that show no text of their own.
_WORDLESS = frozenset("hidden password checkbox radio file image range color".split())
#: HTML elements that end a drawing or formula left open.
ENDS_FOREIGN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta "
    "nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_REMOVED = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(hidden|collapse|visible)\b", re.I)
#: Elements nested deeper than this join their parent, as in browsers.
DEEPEST = 256


class Element:
    __slots__ = ("tag", "children", "start", "hidden", "foreign", "attributes", "unseen", "closed")

    def __init__(self, tag: str, start: int = 1, hidden: bool = False, foreign: bool = False) -> None:
        self.tag, self.start = tag, start
        self.hidden = hidden  # itself or by an element around it
        self.foreign = foreign  # part of a drawing or formula
        self.unseen = False  # keeps its place, and parts of it can be visible again
        self.closed = False  # details that show their summary only
        self.attributes: dict[str, str | None] = {}
        self.children: list[Element | str] = []

    @property
    def holds_foreign(self) -> bool:
        return self.foreign and self.tag not in HOLDS_HTML


class TreeBuilder(HTMLParser):
    """Builds the tree of what a page shows.

    Hidden elements are opened and closed like all others, but their parents
    don't list them."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "title", "textarea", "iframe", "noembed", "noframes")

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._leave_head()
        if tag in ("html", "body"):
            return
        if tag in ENDS_FOREIGN:
            while self.open[-1].holds_foreign:
                self.open.pop()
        foreign = tag in ("svg", "math") or self.open[-1].holds_foreign
        if not foreign:
            if tag in ENDS_PARAGRAPH:
                self._end({"p"}, _BARRIERS)
            if tag in IMPLIED_ENDS:
                self._end(*IMPLIED_ENDS[tag])
        found, parent = dict(attrs), self.open[-1]
        style = found.get("style") or ""
        hidden = tag in HIDDEN or "hidden" in found or bool(_REMOVED.search(style)) or (tag == "dialog" and "open" not in found)
        if parent.closed:
            hidden = hidden or tag != "summary" or any(isinstance(c, Element) for c in parent.children)
        hidden = hidden or (foreign and tag in HIDDEN_FOREIGN)
        element = Element(tag, _number(found.get("start"), 1), hidden or parent.hidden, foreign)
        visibility = _VISIBILITY.findall(style)
        element.unseen = visibility[-1].lower() != "visible" if visibility else parent.unseen
        element.closed = tag == "details" and "open" not in found
        if tag in _KEEPS_ATTRIBUTES:
            element.attributes = found
        if tag == "input" and not element.unseen and (found.get("type") or "").lower() not in _WORDLESS:
            element.children.append(found.get("value") or "")
        if foreign and tag == "text":
            parent.children += [" ", element, " "] if not hidden else []
        elif not hidden or (tag == "option" and parent.tag in FIELDS):  # a closed list shows its selected option even if that is hidden
            if parent.tag in APART and parent.children:
                parent.children.append(" ")
            parent.children.append(element)
        if tag not in VOID and len(self.open) < (2 * DEEPEST if element.hidden else DEEPEST):
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """The slash closes drawings, formulas and their parts; it means nothing in HTML."""
        foreign = tag in ("svg", "math") or (self.open[-1].holds_foreign and tag not in ENDS_FOREIGN)
        depth = len(self.open)
        self.handle_starttag(tag, attrs)
        if foreign:
            del self.open[depth:]
        elif tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.open[-1].children.append(Element("br"))
        elif tag not in ("html", "body"):
            inline = tag not in BLOCKS and tag not in _BARRIERS
            self._end({tag}, frozenset() if tag in ("table", "html") else _BARRIERS - {tag}, inline)

    def _leave_head(self) -> None:
        """The end tag of the head is optional: text and what can't be in a head end it."""
        if self.open[-1].tag in ("head", "noscript") and "head" in [e.tag for e in self.open[-2:]]:
            self._end({"head"}, frozenset())

    def _end(self, tags: set[str], barriers: frozenset[str] | set[str], inline: bool = False) -> None:
        """Closes everything from the outermost of ``tags`` that is open within the barriers.

        If that is ``inline``, blocks that began in it stay open, unless it hid them."""
        at = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                at = i
            elif self.open[i].tag in barriers or self.open[i].tag in _SEALED:
                break
            if at is not None and len(tags) == 1:
                break
        if at is None:
            return
        hides = self.open[at].hidden and not self.open[at - 1].hidden
        if inline and not hides and any(e.tag in BLOCKS for e in self.open[at + 1 :]):
            del self.open[at]
        else:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        parent = self.open[-1]
        if parent.unseen or parent.closed:
            return
        if parent.tag in ("textarea", "title"):
            data = unescape(data)  # the parser leaves these two as they are
        if parent.holds_foreign and not any(e.tag in ("text", "math") for e in self.open):
            return  # a drawing shows only the text of its labels
        if parent.holds_foreign and parent.tag != "text" and not data.strip():
            return
        parent.children.append(data)

    # A page is parsed in one go, so a comment or tag without an end holds the rest of it.
    def _or_rest(self, end: int) -> int:
        return end if end >= 0 else len(self.rawdata)

    def parse_comment(self, i: int, report: bool = True) -> int:
        return self._or_rest(super().parse_comment(i, report))

    def parse_starttag(self, i: int) -> int:
        return self._or_rest(super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self._or_rest(super().parse_endtag(i))

    def close(self) -> None:
        super().close()
        if self.cdata_elem and self.rawdata:  # a field that is left open holds the rest of the page
            self.handle_data(self.rawdata)


def _number(text: str | None, otherwise: int) -> int:
    return int(text) if text and re.fullmatch(r"\s*-?[0-9]{1,9}\s*", text) else otherwise


class _Lines:
    """Collects lines, with at most one blank line between blocks."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.gap = False

    def text(self, text: str) -> None:
        self.parts.append(text)

    def end_line(self, keep_empty: bool = False) -> None:
        line = _SPACE.sub(" ", "".join(self.parts)).strip(" ")
        self.parts.clear()
        if line or keep_empty:
            self.add([line])

    def add(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines.extend(lines)

    def space(self) -> None:
        self.end_line()
        self.gap = True


def text_width(text: str) -> int:
    """Columns that a text takes in a fixed-width font."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 1 + (unicodedata.east_asian_width(c) in "WF") for c in text)


def _render(element: Element, out: _Lines) -> None:
    number = element.start
    for child in element.children:
        if isinstance(child, str):
            out.text(child)
            continue
        tag = child.tag
        if tag == "br":
            out.end_line(keep_empty=True)
        elif tag == "table":
            out.space()
            out.add(_table(child))
            out.gap = True
        elif tag == "pre":
            out.space()
            out.add(_raw(child).removeprefix("\n").rstrip("\n").split("\n"))
            out.gap = True
        elif tag in ("select", "textarea"):
            lines = [] if child.unseen else _field(child)
            if len(lines) == 1:
                out.text(lines[0])
            elif lines:
                out.end_line()
                out.add(lines)
        elif tag in ("li", "dd", "blockquote"):
            (out.space if tag == "blockquote" else out.end_line)()
            mark = "  "
            if tag == "li":
                number = _number(child.attributes.get("value"), number)
                mark = f"{number}. " if element.tag == "ol" else "- "
                number += 1
            inner = _block(child)
            if inner:
                out.add([mark + inner[0], *[" " * len(mark) + x if x else x for x in inner[1:]]])
            out.gap = tag == "blockquote"
        elif tag in BLOCKS:
            spaced = tag in SPACED and not (tag in LISTS and element.tag == "li")
            (out.space if spaced else out.end_line)()
            _render(child, out)
            (out.space if spaced else out.end_line)()
        else:
            _render(child, out)


def _block(element: Element) -> list[str]:
    out = _Lines()
    _render(element, out)
    out.end_line()
    while out.lines and not out.lines[-1]:
        out.lines.pop()
    return out.lines


def _field(field: Element) -> list[str]:
    """The lines that a form field shows: a text as it stands, all options of
    a list box, or the selected option of a closed list."""
    if field.tag == "textarea":
        text = "".join(c for c in field.children if isinstance(c, str)).removeprefix("\n").rstrip("\n")
        return text.split("\n") if text.strip() else []
    size = field.attributes.get("size") or ""
    is_box = "multiple" in field.attributes or (re.fullmatch("[0-9]{1,9}", size) is not None and int(size) > 1)
    lines: list[str] = []
    selected: list[str] = []
    free: list[str] = []

    def gather(element: Element, disabled: bool) -> None:
        for child in element.children:
            if isinstance(child, str):
                continue
            off = disabled or "disabled" in child.attributes
            label = child.attributes.get("label") or ""
            if child.tag == "option":
                label = label or " ".join(_raw(child).split())
                if "selected" in child.attributes:
                    selected.append(label)
                if not off:
                    free.append(label)
            if not child.hidden:
                lines.append(label)
            if child.tag != "option":
                gather(child, off)

    gather(field, False)
    return [x for x in (lines if is_box else selected[-1:] or free[:1]) if x]


def _raw(element: Element) -> str:
    if element.tag in ("select", "textarea"):
        return "\n".join(_field(element))
    return "".join(c if isinstance(c, str) else "\n" if c.tag == "br" else _raw(c) for c in element.children)


def _table(table: Element) -> list[str]:
    """Rows of cells in aligned columns; a caption and stray text come first.
    Cells that span columns or rows keep others out of them."""
    rows: list[list[tuple[int, int, list[str]]]] = []  # first column, end column and lines of each cell
    taken: dict[int, int] = {}  # the row up to which a column belongs to a cell further up
    before = Element("caption")

    def add(cell: Element) -> None:
        column = rows[-1][-1][1] if rows[-1] else 0
        while taken.get(column, 0) >= len(rows):
            column += 1
        across = min(max(_number(cell.attributes.get("colspan"), 1), 1), 1000)
        down = _number(cell.attributes.get("rowspan"), 1)
        if down != 1:
            end = len(rows) + (down if 0 < down < 65534 else 65534) - 1
            taken.update(dict.fromkeys(range(column, column + across), end))
        rows[-1].append((column, column + across, _block(cell)))

    def gather(element: Element) -> None:
        for child in element.children:
            if isinstance(child, str) or child.tag not in ("tr", "thead", "tbody", "tfoot", "td", "th"):
                if isinstance(child, str) and not child.strip():
                    continue
                before.children.append(child)
            elif child.tag in ("td", "th"):
                if element.tag != "tr" and not rows:
                    rows.append([])
                add(child)
            else:
                if child.tag == "tr":
                    rows.append([])
                else:
                    taken.clear()  # cells end with their part of the table
                gather(child)

    gather(table)
    # Only columns in which a cell begins take room.
    used = sorted({column for row in rows for column, _, _ in row})
    widths = [0] * len(used)
    cells = [[(bisect_left(used, a), bisect_left(used, b), lines) for a, b, lines in row] for row in rows]
    for first, end, lines in sorted((c for row in cells for c in row), key=lambda c: c[1] - c[0]):
        room = sum(widths[first:end]) + 2 * (end - first - 1)
        widths[end - 1] += max(0, max(map(text_width, lines), default=0) - room)
    places = [0, *accumulate(w + 2 for w in widths)]
    out = _block(before)
    for row in cells:
        for k in range(max((len(lines) for *_, lines in row), default=0)):
            line, at = [], 0
            for first, _, lines in row:
                if k < len(lines) and lines[k]:
                    line.append(" " * (places[first] - at) + lines[k])
                    at = places[first] + text_width(lines[k])
            out.append("".join(line).rstrip())
    return out


def page_text(html: str | None) -> str:
    """The visible text of one page; empty for a null one."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return "\n".join(_block(builder.root))


def visible_text(html: Column) -> Column:
    """The visible text of each page; null and empty pages have an empty one."""
    return F.arrow_udf(lambda pages: pa.array([page_text(p.as_py()) for p in pages], pa.string()), "string")(html)
