"""Lenient HTML parser that builds a tree of block elements and their text for content extraction."""

import html
import re
from collections import Counter
from zlib import crc32

# Bit flags for ``Node.marks``, recording which landmarks occur in a node's subtree.
HEADLINE, ARTICLE, MAIN = 1, 2, 4

# Standard HTML tag names, grouped by role.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
PROSE_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav search".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | PROSE_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= set(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol pre summary".split()
)
_BLOCK_TAGS |= set("tfoot th thead ul".split())
_WIDGET_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
_LANDMARK_FLAGS = {"h1": HEADLINE, "article": ARTICLE, "main": MAIN}
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role attribute that identify an element as an advert or other boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup related replies share "
    "sidebar social subscribe".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Elements nested deeper than this still delimit text blocks, but don't get their own node.
_MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
           | (iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTES = re.compile("class|hidden|id|style", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Node:
    """A block element with ``children``, or a block of ``text``. ``plain`` counts the characters outside links.

    ``names`` holds the tokens of its class, id and role, and ``label`` distinguishes it from other kinds of sibling.
    ``slot`` is a hash of the label path from the root, so it is the same for equivalent positions across pages.
    """

    def __init__(self, tag: str, attributes: str = "", text: str = "", plain: int = 0):
        self.tag, self.text, self.plain = tag, text, plain
        self.label, self.names, self.hidden = (
            _parse_attributes(tag, attributes) if attributes else (tag, (), False)
        )
        self.children: list[Node] = []
        self.marks = _LANDMARK_FLAGS.get(tag, 0)
        self.slot = 0
        self.weight = 0.0


def _parse_attributes(tag: str, attributes: str) -> tuple[str, tuple[str, ...], bool]:
    """Return an element's label, its name tokens and whether it is hidden.

    The label omits classes after the first and digits in the id, which tend to vary between pages. Ids of prose
    elements are ignored because a heading's id repeats its text.
    """
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    identifier = (
        "" if tag in PROSE_TAGS else "-".join(_NAME_WORD.findall(values.get("id", "")))
    )
    raw_names = f"{values.get('class', '')} {identifier} {values.get('role', '')}"
    label = " ".join([tag, *raw_names.split()[:1]])
    names = tuple(word.lower() for word in _NAME_WORD.findall(raw_names))
    return (
        label,
        names,
        "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", ""))),
    )


def _is_hidden_or_advert(node: Node) -> bool:
    return node.hidden or not _ADVERT_WORDS.isdisjoint(node.names)


class _TreeBuilder:
    """Builds the block tree, flattening inline elements to text so that unclosed or misnested ones are harmless."""

    def __init__(self):
        self._open = [Node("page")]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._in_link = False
        self._after_break = False
        # The inline element being skipped: its tag, that tag's nesting count, and the enclosing block's depth.
        self._muted_tag = ""
        self._muted_count = 0
        self._muted_depth = 0

    def text(self, text: str) -> None:
        if self._muted_count:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
        self._pieces.append(text)
        self._after_break &= text.isspace()
        if self._in_link:
            self._linked_chars += len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close()
            if len(self._open) < _MAX_DEPTH:
                self._open.append(Node(tag, attributes))
                self._open_tags[tag] += 1
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_text()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif self._muted_count:
            self._muted_count += tag == self._muted_tag
        elif (
            tag in _WIDGET_TAGS
            or _RELEVANT_ATTRIBUTES.search(attributes)
            and _is_hidden_or_advert(Node(tag, attributes))
        ):
            if (
                tag not in _VOID_TAGS
                and tag not in _DOCUMENT_TAGS
                and not attributes.endswith("/")
            ):
                self._muted_tag, self._muted_count, self._muted_depth = (
                    tag,
                    1,
                    len(self._open),
                )
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
            if self._open_tags[tag]:
                while self._close().tag != tag:
                    pass
        elif self._muted_count:
            self._muted_count -= tag == self._muted_tag
        elif tag == "a":
            self._in_link = False

    def finish(self) -> Node:
        self._end_text()
        while len(self._open) > 1:
            self._close()
        return self._open[0]

    def _add(self, node: Node) -> None:
        parent = self._open[-1]
        parent.children.append(node)
        parent.plain += node.plain
        parent.marks |= node.marks

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add(
                    Node(
                        "text", text=text, plain=max(len(text) - self._linked_chars, 0)
                    )
                )
            self._pieces, self._linked_chars = [], 0

    def _close(self) -> Node:
        node = self._open.pop()
        self._open_tags[node.tag] -= 1
        if len(self._open) < self._muted_depth:
            self._muted_count = 0
        if len(node.children) == 1 and node.children[0].tag == "text":
            node.text = node.children.pop().text
        if node.text or node.children:
            self._add(node)
        return node


def _is_boilerplate(node: Node, in_article: bool, page_chars: int) -> bool:
    """Return whether the node is hidden, or is marked up as boilerplate and does not wrap the article."""
    indicators = _BOILERPLATE_WORDS.intersection(
        node.names
    ) | _BOILERPLATE_TAGS.intersection([node.tag])
    if node.hidden or not indicators:
        return node.hidden
    is_article_header = indicators == {"header"} and (
        in_article or not _ARTICLE_WORDS.isdisjoint(node.names)
    )
    if node.marks & HEADLINE and (node.marks & ARTICLE or is_article_header):
        return False
    may_wrap_article = (
        node.tag in CONTAINER_TAGS
        and node.marks & HEADLINE
        and 2 * node.plain > page_chars
    )
    return not (may_wrap_article or node.marks & MAIN)


def _prune_boilerplate(node: Node, in_article: bool, page_chars: int) -> None:
    in_article = in_article or node.tag in ("article", "main")
    content_children, node.marks = [], _LANDMARK_FLAGS.get(node.tag, 0)
    for child in node.children:
        if not _is_boilerplate(child, in_article, page_chars):
            child.slot = crc32(child.label.encode(), node.slot)
            if child.children:
                _prune_boilerplate(child, in_article, page_chars)
            if child.text or child.children:
                content_children.append(child)
                node.marks |= child.marks
    node.children = content_children


def parse(page: str) -> Node:
    """Parse a page into a block tree, dropping scripts, styles, hidden elements and marked-up boilerplate.

    Character references are decoded. Whitespace and a single ``<br>`` within a block collapse to one space, and two
    consecutive ``<br>`` tags end the block. Accepts any string and runs in linear time.
    """
    builder, offset = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > offset:
            builder.text(page[offset : markup.start()])
        offset = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(page[offset:])
    root = builder.finish()
    _prune_boilerplate(root, False, root.plain)
    return root
