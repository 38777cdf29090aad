"""Parse HTML into a tree of visible content, inserting implied tags and dropping hidden nodes."""

import re
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass, field, replace
from html import unescape

# Element categories from the HTML standard.
VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
RAW_TEXT_TAGS = {
    *"iframe noembed noframes noscript script style textarea title xmp".split()
}
HIDDEN_TAGS = {
    *"audio canvas datalist defs desc iframe noembed noframes noscript object rp".split(),
    *"script style template title video".split(),
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LIST_TAGS = {"dir", "menu", "ol", "ul"}
BLOCK_TAGS = {
    *HEADING_TAGS,
    *LIST_TAGS,
    *"address article aside blockquote center dd details dialog div dl dt fieldset".split(),
    *"figcaption figure footer form header hgroup hr legend li listing main nav p pre".split(),
    *"search section summary table xmp".split(),
}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"tbody", "tfoot", "thead"}
TABLE_CONTAINER_TAGS = {"table", "tr", *ROW_GROUP_TAGS}
TABLE_PART_TAGS = {"caption", "tr", *CELL_TAGS, *ROW_GROUP_TAGS}
SCOPE_TAGS = {"button", "caption", "object", "table", "template", *CELL_TAGS}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAG_RULES = {
    "a": ({"a"}, BLOCK_TAGS | SCOPE_TAGS),
    "dd": ({"dd", "dt"}, SCOPE_TAGS | {"dl"}),
    "dt": ({"dd", "dt"}, SCOPE_TAGS | {"dl"}),
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    "optgroup": ({"optgroup"}, {"select"}),
    "option": ({"option"}, {"select"}),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
    "table": ({"table"}, CELL_TAGS | {"caption"}),
}

# Content nested deeper than this is kept but flattened, as in browsers.
MAX_DEPTH = 200

# Every alternative can match to the end of the input, which keeps scanning linear.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_PROPERTY = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align)\s*:\s*([\w-]+)"
)


@dataclass(slots=True)
class Element:
    """An element with its attributes, the style properties that affect text, and its children."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)
    displayed: bool = True
    visible: bool = True


class Page:
    """A parsed HTML page with its ``title`` and the visible body content under ``root``."""

    def __init__(self, html: str):
        tokens = list(_tokenize(html))
        raw_texts = [(tag, text) for kind, tag, text in tokens if kind == "raw"]
        self.title = next((text for tag, text in raw_texts if tag == "title"), "")
        self.root = Element("body")
        self._sheet = _parse_style_rules(
            "".join(text for tag, text in raw_texts if tag == "style")
        )
        self._open = [self.root]
        self._open_tags = Counter()
        for kind, tag, text in tokens:
            if tag in ("html", "head", "body"):
                continue
            if kind == "start":
                self._start(tag, text)
            elif kind == "end":
                self._end(tag)
            elif self._open[-1].visible:
                self._add(text, None)

    def _start(self, tag: str, attr_text: str) -> None:
        if tag in TABLE_PART_TAGS:
            if not self._open_tags["table"]:
                return
            parent_tags = (
                TABLE_CONTAINER_TAGS
                if tag in CELL_TAGS
                else ROW_GROUP_TAGS if tag == "tr" else ()
            )
            while (
                self._open[-1].tag != "table" and self._open[-1].tag not in parent_tags
            ):
                self._pop()
            if tag in CELL_TAGS and self._open[-1].tag != "tr":
                self._start("tr", "")
        if tag in IMPLIED_END_TAG_RULES:
            self._close(*IMPLIED_END_TAG_RULES[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._pop()
        element = self._element(tag, attr_text)
        element.displayed = element.displayed and self._add(element, tag)
        is_foreign = (
            tag in ("svg", "math") or self._open_tags["svg"] or self._open_tags["math"]
        )
        if tag not in VOID_TAGS and not (is_foreign and attr_text.endswith("/")):
            self._open.append(element)
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "br":
            self._start("br", "")
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close({tag}, {"table"})
        elif tag in BLOCK_TAGS or tag in SCOPE_TAGS or tag in HIDDEN_TAGS:
            boundary_tags = (
                IMPLIED_END_TAG_RULES[tag][1]
                if tag in IMPLIED_END_TAG_RULES
                else SCOPE_TAGS
            )
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else {tag}, boundary_tags
                )
                and tag == "p"
            ):
                self._add(Element("p"), "p")
        elif not self._close({tag}, BLOCK_TAGS | SCOPE_TAGS) and (
            depth := self._find({tag}, SCOPE_TAGS)
        ):
            # Misnested tags: an inline element opened outside a block is closed inside it. The
            # block stays open, and content after it is appended to the inline element's parent.
            self._open[depth] = replace(self._open[depth - 1], tag="")
            self._open_tags.update({tag: -1, "": 1})

    def _element(self, tag: str, attr_text: str) -> Element:
        attr_matches = reversed(_ATTRIBUTE.findall(attr_text))
        attributes = {
            name.lower(): _unescape_text("".join(value))
            for name, *value in attr_matches
        }
        hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        style = {"display": "none"} if hidden else {}
        if self._sheet:
            class_selectors = [
                f".{name}" for name in attributes.get("class", "").split()
            ]
            for selector in ["", *class_selectors, f"#{attributes.get('id', '')}"]:
                style |= self._sheet.get(selector, {}) | self._sheet.get(
                    tag + selector, {}
                )
        if "style" in attributes:
            style.update(_PROPERTY.findall(attributes["style"].lower()))
        displayed = tag not in HIDDEN_TAGS and style.get("display") != "none"
        visibility = {"visible": True, "hidden": False, "collapse": False}
        visible = visibility.get(style.get("visibility"), self._open[-1].visible)
        return Element(tag, attributes, style, [], displayed, visible)

    def _add(self, node: Element | str, tag: str | None) -> bool:
        """Add a node to the tree unless its parent hides it. Return whether it was added."""
        parent = self._open[-1]
        collapsed = (
            parent.tag == "details"
            and "open" not in parent.attributes
            and tag != "summary"
        )
        if not parent.displayed or collapsed:
            return False
        self._open[min(len(self._open), MAX_DEPTH) - 1].children.append(node)
        return True

    def _find(self, tags: Set[str], boundary_tags: Set[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        if any(self._open_tags[tag] for tag in tags):
            for depth in reversed(range(len(self._open))[-MAX_DEPTH:]):
                if self._open[depth].tag in tags:
                    return depth
                if self._open[depth].tag in boundary_tags:
                    break
        return 0

    def _close(self, tags: Set[str], boundary_tags: Set[str]) -> bool:
        depth = self._find(tags, boundary_tags)
        while 0 < depth < len(self._open):
            self._pop()
        return depth > 0

    def _pop(self) -> None:
        self._open_tags[self._open.pop().tag] -= 1


def _tokenize(html: str) -> Iterator[tuple[str, str | None, str]]:
    """Yield (kind, tag, text) tokens. For a start tag, the text is its raw attribute string."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield "text", None, _unescape_text(html[position : match.start()])
        position = match.end()
        if match["tag"]:
            tag = match["tag"].lower()
            yield "end" if match["end"] else "start", tag, match["rest"]
            if tag in ("listing", "pre", "textarea") and not match["end"]:
                position += html.startswith("\n", position)
            if tag in RAW_TEXT_TAGS and not match["end"]:
                content = html[position : _RAW_END[tag].search(html, position).start()]
                position += len(content)
                yield "raw", tag, (
                    _unescape_text(content) if tag in ("textarea", "title") else content
                )
    yield "text", None, _unescape_text(html[position:])


def _unescape_text(text: str) -> str:
    """Decode character references, guarding against Python's limit on integer digits."""
    return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text)) if "&" in text else text


def _parse_style_rules(stylesheet: str) -> dict[str, dict[str, str]]:
    """Return text-related CSS properties by selector, skipping rules in at-rules like @media."""
    rules, depth, selectors = {}, 0, ""
    parts = re.split(r"([{}])", re.sub(r"(?s)/\*.*?(?:\*/|\Z)", "", stylesheet))
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2]
        elif (
            brace == "}"
            and depth == 1
            and (properties := _PROPERTY.findall(text.lower()))
        ):
            for selector in filter(None, map(str.strip, selectors.split(","))):
                rules.setdefault(selector, {}).update(properties)
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)
    return rules
