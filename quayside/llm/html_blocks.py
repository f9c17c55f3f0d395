"""Parse HTML into text blocks, each labeled with its path of block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements, and elements that contain no body text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles, and class or id tokens that identify boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe widget".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class TagPath:
    """A group of elements that share the same path of tags and class names. Each article gets its own path.

    ``furniture`` counts the boilerplate elements (menus, ads, etc.) along the path, and ``article`` is the
    innermost ``<article>`` on it.
    """

    tag: str = ""
    parent: "TagPath | None" = None
    furniture: int = 0
    article: "TagPath | None" = None
    children: dict[tuple, "TagPath"] = field(default_factory=dict)


class Block(NamedTuple):
    path: TagPath
    text: str
    link_chars: int


class _Element(NamedTuple):
    tag: str
    path: TagPath
    block_depth: int
    silent: bool
    in_link: bool


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Parse a page into its tag paths (parents first) and text blocks (in document order).

    Character references are decoded, and whitespace within a block is collapsed. A ``<br>`` or ``<hr>`` ends a
    block. Hidden elements are skipped. Unmatched end tags are ignored, and missing ones are inferred.
    """
    parser = _BlockParser()
    # Browsers treat marked sections as comments, whereas HTMLParser raises on unrecognized ones.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.paths, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.paths, self.blocks = [TagPath()], []
        self._open = [_Element("", self.paths[0], 0, False, False)]
        self._open_tags = Counter()
        self._parts, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS:
            return
        if is_block:
            self._end_implied(tag)

        attributes, parent = dict(attrs), self._open[-1]
        tokens = (
            _tokenize_names(attributes.get("class"))
            | _tokenize_names(attributes.get("id"))
            if attrs
            else frozenset()
        )
        is_boilerplate = _is_boilerplate(
            tag, attributes.get("role"), tokens, parent.path.article is not None
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        skip_text = parent.silent or is_hidden or tag in _NON_TEXT_TAGS
        if is_block:
            path = self._path(parent.path, tag, tokens, is_boilerplate)
            element = _Element(tag, path, len(self._open), skip_text, parent.in_link)
        else:
            # Exempt code, since syntax highlighters also use classes such as "comment".
            skip_text = skip_text or (
                is_boilerplate
                and not self._open_tags["pre"]
                and not self._open_tags["code"]
            )
            in_link = parent.in_link or (tag == "a" and "href" in attributes)
            element = _Element(tag, parent.path, parent.block_depth, skip_text, in_link)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._end_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.silent:
            self._parts.append(data)
            self._link_chars += len(data) if element.in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(self._open[-1].path, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _end_innermost(self) -> str:
        if self._open[-1].tag in _BLOCK_TAGS:
            self.end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _end_implied(self, tag: str) -> None:
        """Close open block elements that cannot contain ``tag``."""
        while (current := self._open[-1]).path.tag in (
            "p",
            *HEADING_TAGS,
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            while len(self._open) > current.block_depth:
                self._end_innermost()

    def _path(
        self, parent: TagPath, tag: str, tokens: frozenset, is_boilerplate: bool
    ) -> TagPath:
        key = (tag, tokens, is_boilerplate, len(self.paths) if tag == "article" else 0)
        if key not in parent.children:
            path = parent.children[key] = TagPath(
                tag, parent, parent.furniture + is_boilerplate, parent.article
            )
            if tag == "article":
                path.article = path
            elif tag == "main":
                path.furniture = 0
            self.paths.append(path)
        return parent.children[key]


def _tokenize_names(names: str | None) -> frozenset:
    """Split class names or an id into lowercase tokens, skipping state modifiers such as ``has-sidebar``."""
    filtered = [
        name
        for name in (names or "").split()
        if not name.startswith(("has-", "no-", "with-", "tag-", "category-"))
    ]
    return frozenset(token.lower() for token in _NAME_WORD.findall(" ".join(filtered)))


def _is_boilerplate(
    tag: str, role: str | None, tokens: frozenset, in_article: bool
) -> bool:
    markers = (
        (tokens & _BOILERPLATE_WORDS)
        | ({tag} & _BOILERPLATE_TAGS)
        | ({role} & _BOILERPLATE_ROLES)
    )
    is_article_header = in_article and markers == {"header"}
    is_comment = in_article and tag == "article"
    return is_comment or (
        bool(markers) and not is_article_header and tag not in ("html", "body")
    )
