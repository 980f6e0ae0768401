"""Tokenize HTML into tags and text runs, each annotated with its context in the page."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Page zones that a token can belong to.
ARTICLE = "article"
OUTSIDE = "outside"  # outside the page's article
UNMARKED = "unmarked"  # on a page without article markup
BOILERPLATE = "furniture"
INSET = "inset"  # boilerplate inside the article

# Block elements end a text block, void elements have no end tag, and the rest contain boilerplate.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer foot
    footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share side sidebar social sponsor sponsored subscribe toolbar topbar
    """.split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ROLE_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" or "category-social" do not describe the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without|category|tag)[-_]\S*"
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True)
class Token:
    """A tag named `element` or, if `text` is set, a text run inside that element."""

    zone: str
    element: str
    text: str | None = None
    words: int = 0

    @property
    def feature(self) -> tuple[str, bool, str]:
        return self.zone, self.text is None, self.element

    @property
    def count(self) -> int:
        return 1 if self.text is None else self.words


class _OpenElement(NamedTuple):
    name: str
    holder: str  # nearest enclosing link or block element
    furniture: str | None  # element that marked this subtree as boilerplate
    landmark: str | None
    first_token: int
    words_before: int


class _PageState:
    """Parser state: the tokens emitted so far and the stack of open elements."""

    def __init__(self) -> None:
        self.tokens: list[Token] = []
        self.landmarks: list[tuple[int, int, int]] = []
        self._stack = [_OpenElement("", "body", None, None, 0, 0)]
        self._open_names: Counter[str] = Counter()
        self._words = 0

    def text(self, raw_text: str) -> None:
        text = (
            unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        parent = self._stack[-1]
        word_count = len(text.split())
        self._words += 0 if parent.furniture else word_count
        zone = BOILERPLATE if parent.furniture else UNMARKED
        self.tokens.append(Token(zone, parent.holder, text, word_count))

    def start(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS and name != "br":
            self.end("p")
        if name in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].name == name:
            self.end(name)
        parent = self._stack[-1]
        role = _classify_element(name, attributes)
        landmark = role if role != BOILERPLATE else None
        # Some sites wrap the whole page in a form.
        inherited_root = (
            None if landmark and parent.furniture == "form" else parent.furniture
        )
        boilerplate_root = (
            name
            if role == BOILERPLATE and inherited_root in (None, "form")
            else inherited_root
        )
        self._tag(name, boilerplate_root)
        if (
            name not in _VOID_TAGS
            and not attributes.endswith(('"/', " /"))
            and attributes != "/"
        ):
            container = name if name == "a" or name in BLOCK_TAGS else parent.holder
            element = _OpenElement(
                name,
                container,
                boilerplate_root,
                landmark,
                len(self.tokens),
                self._words,
            )
            self._stack.append(element)
            self._open_names[name] += 1

    def end(self, name: str) -> None:
        """Close the innermost open element with this name and any unclosed descendants."""
        target_depth = self._open_names[name] - 1
        while self._open_names[name] > target_depth >= 0:
            closed = self._stack.pop()
            self._open_names[closed.name] -= 1
            if closed.landmark and (word_count := self._words - closed.words_before):
                # Prefer an article to its enclosing main element unless it is a small part of it.
                score = word_count * (4 if closed.landmark == "article" else 1)
                self.landmarks.append((score, closed.first_token, len(self.tokens)))
            self._tag(closed.name, closed.furniture)

    def finish(self) -> None:
        while len(self._stack) > 1:
            self.end(self._stack[-1].name)

    def _tag(self, name: str, boilerplate_root: str | None) -> None:
        # Emit only the two outer tags of a boilerplate subtree, so nested markup adds no penalty.
        if not (boilerplate_root and self._stack[-1].furniture):
            element = name if name in BLOCK_TAGS or name == "a" else "inline"
            self.tokens.append(
                Token(BOILERPLATE if boilerplate_root else UNMARKED, element)
            )


def tokenize(html: str) -> list[Token]:
    """Tokenize any string as HTML in linear time, skipping comments, scripts and styles."""
    page, position = _PageState(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            page.text(html[position : match.start()])
        position = match.end()
        if match[2]:
            page.end(match[3].lower())
        elif match[3]:
            page.start(match[3].lower(), match[4])
    page.text(html[position:])
    page.finish()
    if page.landmarks:
        _, start, end = max(page.landmarks)
        for i, token in enumerate(page.tokens):
            if start <= i < end:
                token.zone = ARTICLE if token.zone == UNMARKED else INSET
            elif token.zone == UNMARKED:
                token.zone = OUTSIDE
    return page.tokens


def iter_text_blocks(tokens: Iterable[Token]) -> Iterator[tuple[str, int, int]]:
    """Yield the text and token range of each block, excluding boilerplate."""
    text_runs: list[str] = []
    start = 0
    for i, token in enumerate([*tokens, Token(UNMARKED, "body")]):
        if token.text is None and token.element in BLOCK_TAGS:
            if text_runs and (text := " ".join("".join(text_runs).split())):
                yield text, start, i
            text_runs, start = [], i + 1
        elif token.text and token.zone not in (BOILERPLATE, INSET):
            text_runs.append(token.text)


def _classify_element(name: str, attributes: str) -> str | None:
    """Classify an element as BOILERPLATE, "article" or "main", or return None if none applies."""
    keywords: set[str] = set()
    if attributes and name not in ("html", "body", "main"):
        attribute_values = _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(_ROLE_ATTRIBUTE_PATTERN.findall(attributes))
        )
        keywords = {
            word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", attribute_values)
        }
    if name in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_KEYWORDS:
        return BOILERPLATE
    if name in ("article", "main"):
        return name
    return next(
        (role for role in ("article", "main") if f'role="{role}"' in attributes), None
    )
