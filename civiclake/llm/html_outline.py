"""Tokenize an HTML page into a sequence of block-level tags and text blocks.

Each token is a hash. A tag token (the element's role) hashes the DOM path of tag names and classes,
so the same tag at different paths has different roles. A text token hashes the text and its
element's role. Tag tokens are even and text tokens are odd. Common cases of malformed markup are
handled with browser-style error recovery.
"""

import html
import re
from dataclasses import dataclass, field

import xxhash

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Page-specific numbers in a class or id, e.g. "post-1234".
SERIAL_NUMBER = re.compile(r"[-_]\d+\b|\d{4,}")
# CSS classes that describe a state or topic rather than the element's purpose, e.g. "has-sidebar".
MODIFIER = re.compile(r"\b(?:has|with|no|is|tag|category)[-_]\S*")
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# End tags of raw text elements, whose content is neither markup nor rendered as page text.
RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea")
}
CONTAINERS = frozenset("article center div form main section td".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select"
    " svg template video".split()
)
TEXT_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 li"
    " ol p pre summary table th tr ul".split()
)
BLOCK_TAGS = CONTAINERS | BOILERPLATE_TAGS | TEXT_TAGS
ALLOWED_IN_PARAGRAPH = frozenset(
    "audio button canvas iframe noscript object select svg video".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or ARIA role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies dialog disclaimer foot footer"
    " header masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo related replies reply share sharing side sidebar signup social sponsor sponsored"
    " subscribe topbar widget".split()
)
# Limit nesting depth, as browsers do; text beyond the limit attaches to the deepest element.
MAX_DEPTH = 256


@dataclass(eq=False)
class Element:
    """A block-level element spanning token positions ``start`` to ``end``."""

    tag: str
    name: str
    role: int
    start: int
    parent: "Element | None" = None
    article: "Element | None" = None
    furniture: bool = False
    end: int = 0
    children: dict[str, int] = field(default_factory=dict)

    def slot(self) -> "Element":
        """Return the enclosing article, or else the nearest non-paragraph container."""
        if self.article:
            return self.article
        element = self
        while element.parent and (
            element.tag not in CONTAINERS or element._is_paragraph()
        ):
            element = element.parent
        return element

    def _is_paragraph(self) -> bool:
        is_leaf = self.tag == "div" and not self.children
        is_paragraph_wrapper = self.name == "div" and self.children == {"p": 1}
        is_repeated = self.parent.children[self.name] > 1
        return is_repeated and (
            is_leaf or is_paragraph_wrapper or self.tag == "section"
        )


@dataclass(eq=False)
class Block:
    """A run of text between block-level tags, with its position in the token sequence."""

    text: str
    position: int
    element: Element
    only_links: bool


class Outline:
    """A parsed page, with its ``tokens``, ``elements`` and ``blocks`` in document order."""

    def __init__(self, page: str):
        root = Element("", "", role=0, start=0)
        self.tokens = [root.role]
        self.elements = [root]
        self.blocks = []
        self._open, self._pending = [root], []
        self._in_link = self._linked = self._unlinked = False
        position = 0
        while match := MARKUP.search(page, position):
            (start, end), (closing_slash, name, raw_attributes) = (
                match.span(),
                match.groups(""),
            )
            if start > position:
                self._text(page[position:start])
            position, tag = end, name.lower()
            if closing_slash:
                self._end_tag(tag)
            elif tag in RAW_END:
                position = RAW_END[tag].search(page, position).start()
            elif tag:
                self._start_tag(tag, raw_attributes)
        self._text(page[position:])
        self._close_from(0)
        for element in self.elements[1:]:
            element.furniture |= element.parent.furniture

    def _text(self, text: str) -> None:
        text = html.unescape(text)
        self._pending.append(text)
        if self._in_link:
            self._linked = True
        elif not self._unlinked:
            self._unlinked = any(map(str.isalnum, text))

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in raw_attributes.lower()
        elif tag == "br":
            self._pending.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in BLOCK_TAGS and not (tag == "svg" and raw_attributes.endswith("/")):
            self._end_block()
            tags_to_close = (
                ()
                if tag in ALLOWED_IN_PARAGRAPH
                else ("p", *IMPLIED_END_TAGS.get(tag, ()))
            )
            while self._open[-1].tag in tags_to_close:
                self._close_from(len(self._open) - 1)
            if len(self._open) < MAX_DEPTH:
                matches = ATTRIBUTE.findall(raw_attributes) if raw_attributes else ()
                self._enter(
                    tag, {name.lower(): "".join(value) for name, *value in matches}
                )

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        class_or_id = attributes.get("class") or attributes.get("id")
        name = (
            f"{tag}.{SERIAL_NUMBER.sub('', MODIFIER.sub('', class_or_id)).strip()}"
            if class_or_id
            else tag
        )
        sibling_idx = parent.children[name] = parent.children.get(name, 0) + 1
        # Cells and divs with no class or id can only be distinguished by their sibling index.
        path_segment = f"{name} {sibling_idx}" if name in ("td", "div") else name
        role = _hash_token(path_segment, parent.role)
        element = Element(tag, name, role, len(self.tokens), parent, parent.article)
        if attributes or tag not in TEXT_TAGS:
            element.furniture = _is_boilerplate(
                tag, attributes, parent.article is not None
            )
            if tag == "article" or attributes.get("itemprop") == "articleBody":
                element.article = parent.article or element
        # Clear false boilerplate flags on ancestors: some sites wrap the whole page in a form,
        # or name a wrapper after the sidebar it contains.
        if tag in ("main", "article", "h1"):
            is_main_content = tag == "main" or (
                tag == "h1" and parent.article is not None
            )
            for ancestor in self._open:
                ancestor.furniture &= not (is_main_content or ancestor.tag == "form")
        self._open.append(element)
        self.elements.append(element)
        self.tokens.append(element.role)

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS:
            depth = len(self._open) - 1
            while depth and self._open[depth].tag != tag:
                depth -= 1
            self._close_from(depth or len(self._open))

    def _close_from(self, depth: int) -> None:
        self._end_block()
        self._in_link = False
        while len(self._open) > depth:
            element = self._open.pop()
            element.end = len(self.tokens)
            self.tokens.append(element.role | 2)

    def _end_block(self) -> None:
        if not self._pending:
            return
        if text := " ".join("".join(self._pending).split()):
            element = self._open[-1]
            only_links = self._linked and not self._unlinked
            self.blocks.append(Block(text, len(self.tokens), element, only_links))
            self.tokens.append(_hash_token(text, element.role) | 1)
        self._pending, self._linked, self._unlinked = [], False, False


def _hash_token(text: str, role: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), role) >> 3 << 2


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    markers = {tag} & BOILERPLATE_TAGS
    if attributes:
        names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        markers |= BOILERPLATE_WORDS & set(
            map(str.lower, NAME_WORD.findall(MODIFIER.sub("", names)))
        )
        if "hidden" in attributes or INVISIBLE.search(attributes.get("style", "")):
            return True
    # Inside an article, keep the header for its headline and treat nested articles as comments.
    return (
        bool(markers - {"header"} or tag == "article") if in_article else bool(markers)
    )
