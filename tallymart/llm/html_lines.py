"""Parse a page's visible text into lines, one per block, with metadata from the markup.

Parsing is as lenient as a browser's: tags may be unclosed, closed twice or truncated.
"""

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape
from typing import NamedTuple

# A line's role according to the markup: boilerplate, unspecified or article content.
FURNITURE, UNMARKED, ARTICLE = range(3)

_IN_MAIN, _IN_ARTICLE = 1, 2
# Separates content wrappers from site headers, which also have a title but less text than this.
_MIN_WRAPPED_TEXT_LENGTH = 200


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


_BLOCK_TAGS = _word_set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul"""
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _word_set(
    "iframe noembed noframes noscript script style textarea title"
)
_HIDDEN_TAGS = _word_set(
    "audio button canvas datalist object select svg template video"
)
_CLOSED_BY_SIBLING = _word_set("a dd dt li td th tr")
# Tags, and keywords in a class, id or role, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = _word_set("aside dialog footer form header menu nav")
_BOILERPLATE_KEYWORDS = _word_set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer footer header masthead menu menubar modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply respond search share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget"""
)
# A class such as "has-sidebar" or "tag-cookies" describes an element without naming its purpose.
_MODIFIER_KEYWORDS = _word_set("category has layout no tag with without")
_ARTICLE_KEYWORDS = _word_set("article entry post story")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|\Z)
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Eight digits already exceed the maximum code point, and Python won't parse thousands of digits.
_SURPLUS_DIGITS = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Line(NamedTuple):
    """A block's text, `role` and position in the DOM.

    `joint` is the depth of the lowest common ancestor of this line and the previous one.
    `place` is a DOM path ID, shared by lines with the same chain of tags and classes.
    """

    text: str
    role: int
    is_heading: bool
    joint: int
    place: int


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors.

    `furniture` is the path ID (`place`) of the innermost enclosing boilerplate element, or 0.
    """

    tag: str = ""
    place: int = 0
    unseen: bool = False
    furniture: int = 0
    scope: int = 0
    heading: str = ""
    linked: bool = False


class _Block(NamedTuple):
    text: str
    element: _Element
    all_links: bool
    joint: int


def _is_boilerplate(tag: str, attributes: dict[str, str], in_content: bool) -> bool:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    word_sets = [{part.lower() for part in _NAME_PART.findall(name)} for name in names]
    signals = {
        w
        for words in word_sets
        if not words & _MODIFIER_KEYWORDS
        for w in words & _BOILERPLATE_KEYWORDS
    }
    signals |= _BOILERPLATE_TAGS & {tag}
    if in_content or any(words & _ARTICLE_KEYWORDS for words in word_sets):
        signals.discard("header")
    return bool(signals) and tag not in ("html", "body")


def _open_element(
    parent: _Element, tag: str, attribute_text: str, path_ids: dict
) -> _Element:
    attributes = {
        k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attribute_text)
    }
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = tag == "article" or attributes.get("role") == "article"
    path_id = path_ids.setdefault(
        (parent.place, tag, attributes.get("class")), len(path_ids) + 1
    )
    boilerplate_id = (
        path_id
        if _is_boilerplate(tag, attributes, bool(parent.scope))
        else parent.furniture
    )
    return _Element(
        tag,
        place=path_id if tag in _BLOCK_TAGS else parent.place,
        unseen=parent.unseen or is_hidden or tag in _HIDDEN_TAGS,
        # The main element is never boilerplate, however it or its ancestors are named.
        furniture=0 if is_main else boilerplate_id,
        scope=max(parent.scope, _IN_MAIN * is_main, _IN_ARTICLE * is_article),
        heading=tag if tag in ("h1", "h2") else parent.heading,
        linked=parent.linked or tag == "a" and "href" in attributes,
    )


class _ParserState:
    """The stack of open elements and the blocks parsed so far for one page."""

    def __init__(self):
        self.blocks: list[_Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._places = {}
        self._pieces: list[tuple[str, _Element]] = []
        self._joint = 0

    def text(self, text: str) -> None:
        if text and not self._open[-1].unseen:
            self._pieces.append(
                (unescape(_SURPLUS_DIGITS.sub(r"&#\1", text)), self._open[-1])
            )

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        boilerplate_id = self._open[-1].furniture
        if any(
            text.strip() and element.furniture == boilerplate_id
            for text, element in fragments
        ):
            fragments = [
                fragment
                for fragment in fragments
                if fragment[1].furniture == boilerplate_id
            ]
        elements = [element for text, element in fragments if text.strip()]
        if elements:
            text = " ".join("".join(text for text, _ in fragments).split())
            link_flags = [
                element.linked
                for text, element in fragments
                if any(map(str.isalnum, text))
            ]
            self.blocks.append(
                _Block(
                    text, elements[0], any(link_flags) and all(link_flags), self._joint
                )
            )
            self._joint = len(self._open)

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end("p")
        if tag in _CLOSED_BY_SIBLING and self._open[-1].tag == tag:
            self.end(tag)
        if tag == "br":
            self.text(" ")
        elif tag not in _VOID_TAGS and not (
            tag in _HIDDEN_TAGS and attribute_text.endswith("/")
        ):
            self._open.append(
                _open_element(self._open[-1], tag, attribute_text, self._places)
            )
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break
        self._joint = min(self._joint, len(self._open))


def _parse_blocks(html: str) -> list[_Block]:
    parser = _ParserState()
    position = int(html.startswith("\ufeff"))
    while match := _MARKUP.search(html, position):
        parser.text(html[position : match.start()])
        position = match.end()
        closing = match[1]
        tag = (match[2] or "").lower()
        attribute_text = match[3]
        if closing:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                html, position
            )
            position = end_match.start() if end_match else len(html)
        elif tag:
            parser.start(tag, attribute_text)
    parser.text(html[position:])
    parser.end_block()
    return parser.blocks


def _classify_blocks(blocks: Sequence[_Block]) -> list[int]:
    """Return the role of each block.

    If the page has an article or main element, everything outside it is boilerplate. Otherwise,
    link-only blocks are.
    """
    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.element.furniture] += (
            0 if block.all_links else len(block.text)
        )
    # A form, or a wrapper with a misleading name, may contain the title and the article itself.
    wrapper_ids = {0} | {
        title.furniture
        for title in (
            block.element for block in blocks if block.element.heading == "h1"
        )
        if text_lengths[title.furniture]
        > max(text_lengths[0], 0 if title.scope else _MIN_WRAPPED_TEXT_LENGTH)
    }
    scope = max(
        (b.element.scope for b in blocks if b.element.furniture in wrapper_ids),
        default=0,
    )

    def classify(block: _Block) -> int:
        if block.element.furniture not in wrapper_ids or block.element.scope != scope:
            return FURNITURE
        if scope:
            return ARTICLE
        return FURNITURE if block.all_links else UNMARKED

    return list(map(classify, blocks))


def text_lines(html: str) -> list[Line]:
    """Return a page's blocks in order, with HTML entities decoded and whitespace collapsed."""
    blocks = _parse_blocks(html)
    return [
        Line(
            block.text,
            role,
            bool(block.element.heading),
            block.joint,
            block.element.place,
        )
        for block, role in zip(blocks, _classify_blocks(blocks))
    ]
