"""Parse an HTML page into a flat list of text blocks, each with text and markup features.

Tags are tokenised with a single regex, because `html.parser` raises errors on some malformed pages and takes
quadratic time on others.
"""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Matches a comment, a tag (capturing slash, name and attributes) or a declaration. Unclosed markup consumes the rest.
_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
        | (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
        | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes script style textarea title".split()
}
# Python rejects integer strings with thousands of digits. Eight digits already exceed the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("p blockquote pre figcaption caption dd dt".split())
_OTHER_BLOCK_TAGS = frozenset(
    "address article aside body br center details dialog div dl fieldset figure footer form header hgroup hr html "
    "legend li main menu nav ol search section summary table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _HEADING_TAGS | _PROSE_TAGS | _OTHER_BLOCK_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "a": ("a",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
} | dict.fromkeys(("td", "th", "tr"), ("td", "th"))

# Tags, and keywords in roles, class names and ids, that commonly mark an element as boilerplate or content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply search share sharing side sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
# Class names that describe the page or its topic, not the element: "has-sidebar", "tag-ads".
_PAGE_MODIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|no|layout|tag|category)[-_]\S+"
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

UNMARKED, IN_MAIN, IN_ARTICLE = range(3)


class Block(NamedTuple):
    """A text block. Densities are fractions of its characters; `furniture_density` counts those in boilerplate markup."""

    text: str
    words: int
    link_density: float
    furniture_density: float
    container: int
    in_header: bool
    is_heading: bool
    is_prose: bool


class _Scope(NamedTuple):
    """An open element and the state inherited by the text inside it."""

    tag: str = ""
    block_depth: int = 0
    hidden: bool = False
    in_link: bool = False
    in_furniture: bool = False
    in_form: bool = False
    container: int = UNMARKED
    in_header: bool = False
    is_heading: bool = False
    is_prose: bool = False

    def enter(self, tag: str, attributes: dict[str, str]) -> "_Scope":
        attribute_words = _extract_attribute_words(tag, attributes)
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        is_main = tag == "main" or attributes.get("role") == "main"
        # Treat a nested article as a user comment.
        is_comment = tag == "article" and self.container == IN_ARTICLE
        is_boilerplate = (
            is_comment
            or tag in _BOILERPLATE_TAGS
            or not attribute_words.isdisjoint(_BOILERPLATE_KEYWORDS)
        )
        container = (
            IN_ARTICLE
            if is_article
            else IN_MAIN if is_main or attribute_words & _CONTENT_KEYWORDS else UNMARKED
        )
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        # Main content resets inherited flags, since a whole page may be wrapped in a form or an unclosed menu or header.
        return _Scope(
            tag,
            self.block_depth + (tag in _BLOCK_TAGS),
            self.hidden or bool(is_hidden),
            self.in_link or tag == "a" and "href" in attributes,
            (self.in_furniture or is_boilerplate) and not is_main,
            (self.in_form or tag == "form") and not (is_main or is_article),
            max(self.container, container),
            (self.in_header or tag == "header" or "header" in attribute_words)
            and not (is_main or is_article),
            self.is_heading or tag in _HEADING_TAGS,
            tag in _PROSE_TAGS if tag in _BLOCK_TAGS else self.is_prose,
        )


def _extract_attribute_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the words in an element's role, class and id. Skip html, body and headings, where they carry no signal."""
    attribute_text = " ".join(
        filter(None, map(attributes.get, ("role", "class", "id")))
    )
    if not attribute_text or tag in ("html", "body") or tag in _HEADING_TAGS:
        return set()
    return {
        word.lower()
        for word in _IDENTIFIER_WORD_PATTERN.findall(
            _PAGE_MODIFIER_PATTERN.sub("", attribute_text)
        )
    }


class _BlockParser:
    """Tracks the stack of open elements and collects the page's text into `blocks`."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._scopes = [_Scope()]
        self._opened_at: dict[str, list[int]] = defaultdict(list)
        self._runs: list[tuple[str, _Scope]] = []

    def start_element(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            if tag != "br" and not (
                self._scopes[-1].hidden and self._scopes[-1].tag != "p"
            ):
                self._close("p", across_blocks=False)
            self._end_visible_block()
        for sibling in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(sibling, across_blocks=False)
        if tag not in _VOID_TAGS:
            self._opened_at[tag].append(len(self._scopes))
            self._scopes.append(self._scopes[-1].enter(tag, attributes))

    def end_element(self, tag: str) -> None:
        self._close(
            tag, across_blocks=tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS or tag == "a"
        )
        if tag in _BLOCK_TAGS:
            self._end_visible_block()

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._scopes[-1].hidden:
            self._runs.append(
                (
                    unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", raw_text)),
                    self._scopes[-1],
                )
            )

    def end_block(self) -> None:
        runs, self._runs = self._runs, []
        if words := "".join(text for text, _ in runs).split():
            run_lengths = [(len(text.strip()), scope) for text, scope in runs]
            total_chars = sum(length for length, _ in run_lengths)
            link_chars = sum(length for length, scope in run_lengths if scope.in_link)
            boilerplate_chars = sum(
                length
                for length, scope in run_lengths
                if scope.in_furniture or scope.in_form
            )
            _, dominant_scope = max(run_lengths)
            markup_features = (
                dominant_scope.container,
                dominant_scope.in_header,
                dominant_scope.is_heading,
                dominant_scope.is_prose,
            )
            self.blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    link_chars / total_chars,
                    boilerplate_chars / total_chars,
                    *markup_features,
                )
            )

    def _end_visible_block(self) -> None:
        if self._runs and not self._scopes[-1].hidden:
            self.end_block()

    def _close(self, tag: str, across_blocks: bool) -> None:
        """Close the innermost open `tag` and any unclosed descendants."""
        if open_depths := self._opened_at[tag]:
            depth = open_depths[-1]
            if (
                across_blocks
                or self._scopes[depth].block_depth == self._scopes[-1].block_depth
            ):
                while len(self._scopes) > depth:
                    self._opened_at[self._scopes.pop().tag].pop()


def parse_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, with entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(html, position):
        parser.add_text(html[position : markup.start()])
        is_end_tag, name, raw_attributes = markup.groups("")
        tag, position = name.lower(), markup.end()
        if tag in _RAW_TEXT_ENDS and not (is_end_tag or raw_attributes.endswith("/")):
            position = _RAW_TEXT_ENDS[tag].search(html, position).end()
        elif tag and not is_end_tag:
            attributes = {
                key.lower(): value.strip("\"'")
                for key, value in _ATTRIBUTE.findall(raw_attributes)
            }
            parser.start_element(tag, attributes)
        if (
            is_end_tag
            or raw_attributes.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        ):
            parser.end_element(tag)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks
