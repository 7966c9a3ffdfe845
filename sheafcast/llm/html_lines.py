"""Parse HTML into one line per text block, with blank lines where the markup was dense."""

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass, field
from functools import cache
from html import unescape
from itertools import pairwise
from typing import NamedTuple

_ATTRIBUTES_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_TOKEN_RE = re.compile(
    rf"""
      (?P<text>(?:[^<]++|<(?![!?/a-z]))++)
    | <!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>
    | <[^>]*+>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TITLE_TEXT_RE = re.compile(r">([^<]*)")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Decimal character references over eight digits are invalid anyway, and int() rejects thousands of digits.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by layout and content type.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELL_TAGS = frozenset(["td", "th"])
_PROSE_TAGS = frozenset(
    """p pre li dt dd caption figcaption summary address legend blockquote figure details hgroup ul ol dl table thead
    tbody tfoot tr""".split()
)
CONTAINER_TAGS = frozenset(
    "html body main article section div header footer nav aside form fieldset dialog center menu".split()
)
_BLOCK_TAGS = HEADING_TAGS | CELL_TAGS | _PROSE_TAGS | CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "template svg canvas object audio video select option button label datalist".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer dialog menu".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# ARIA roles and class/id keywords that indicate boilerplate. Strong keywords are web jargon; the rest are
# common words that could also name an article's topic.
_BOILERPLATE_ROLES = frozenset(
    "banner navigation complementary contentinfo search menu dialog alert alertdialog".split()
)
_STRONG_BOILERPLATE_WORDS = frozenset(
    """nav navbar breadcrumb breadcrumbs pagination pager toolbar masthead topbar footer sidebar widget ad ads advert
    adverts advertisement adsbygoogle promo sponsored popup modal newsletter subscribe signup comment comments
    disqus""".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    """navigation menu foot copyright side aside rail related recommended teaser share sharing social advertising
    banner sponsor cookie cookies consent gdpr notice disclaimer login search reply replies respond
    discussion""".split()
)
# Position prefixes and container suffixes joined to those keywords in names such as "topnav" and "commentsection".
_POSITION_WORDS = "top bottom left right site main sub user".split()
_CONTAINER_WORDS = """area articles bar block box buttons container form icons links list posts section slot stories tools
    unit wrap wrapper""".split()
_AFFIX_RE = re.compile(
    f"^({'|'.join(_POSITION_WORDS)})(?=.)|(?<=.)({'|'.join(_CONTAINER_WORDS)})$"
)
_ARTICLE_WORDS = frozenset("article post entry story".split())
_BODY_WORDS = frozenset("body content text".split())
# Modifier classes such as "has-sidebar" or "tag-social" describe an element without identifying its role.
_MODIFIER_WORDS = frozenset(
    "has with without no is tag category layout enabled disabled".split()
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the line range [``first``, ``end``); ``parent`` is its enclosing block.

    Boilerplate has three confidence levels: ``furniture`` is certain from the tag or role, ``suspect`` is inferred
    from the class, id or position, and ``doubtful`` is inferred from a single, possibly ambiguous keyword.
    Similarly, ``content`` is declared by the markup, while ``named_body`` and ``named_title`` are inferred from
    names like "post-title".
    """

    tag: str
    parent: "Element | None" = None
    first: int = 0
    end: int = 0
    classes: str = ""
    silent: bool = False
    in_link: bool = False
    in_article: bool = False
    furniture: bool = False
    suspect: bool = False
    doubtful: bool = False
    content: bool = False
    named_body: bool = False
    named_title: bool = False

    @property
    def block(self) -> "Element":
        """This element if it is block-level, otherwise its enclosing block."""
        return self if self.tag in _BLOCK_TAGS else self.parent


@dataclass(slots=True)
class Line:
    """A line of decoded, whitespace-normalized text and the block that contains it.

    ``is_menu`` marks lines that are mostly links. ``attributed`` marks lines with a link, citation or timestamp,
    as in a byline. A timestamp on its own sets ``is_time`` instead, since it usually starts a live blog entry.
    """

    text: str
    holder: Element
    is_menu: bool = False
    attributed: bool = False
    is_time: bool = False


@dataclass
class Page:
    """A parsed page: its lines and blocks in document order, and the text of its ``<title>``."""

    lines: list[Line] = field(default_factory=list)
    blocks: list[Element] = field(default_factory=list)
    title: str = ""


class _NameHints(NamedTuple):
    """Hints about an element's role, derived from its classes and id."""

    furniture: bool
    header: bool
    doubtful: bool
    article: bool
    body: bool
    title: bool


def parse_html(html: str) -> Page:
    """Parse a page in linear time, inferring missing end tags and ignoring unmatched ones."""
    parser = _PageParser()
    for token in _TOKEN_RE.finditer(html):
        text, raw_tag, closing, tag, attributes = token.groups()
        if text:
            parser.add_text(text)
        elif closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        elif (
            raw_tag
            and raw_tag.lower() == "title"
            and (title_match := _TITLE_TEXT_RE.search(token[0]))
        ):
            parser.page.title = parser.page.title or " ".join(
                _decode_entities(title_match[1]).split()
            )
    return parser.finish()


class _PageParser:
    def __init__(self):
        self.open = [Element("html")]
        self.page = Page(blocks=list(self.open))
        self.n_open = Counter()
        # Cache per instance: a module-level cached function can't be unpickled on executors without this package.
        self.naming = cache(_classify_names)
        self.pending: list[str] = []
        self.link_chars = 0
        self.time_chars = 0
        self.n_links = 0
        self.attributed = False

    def add_text(self, text: str) -> None:
        if not self.open[-1].silent:
            self.pending.append(_decode_entities(text))
            if self.open[-1].in_link:
                self.link_chars += _count_alphanumerics(self.pending[-1])
            if self.n_open["time"]:
                self.time_chars += _count_alphanumerics(self.pending[-1])

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr") and not self.open[-1].silent:
            self._break_line()
        if tag == "button" and not any(map(str.strip, self.pending)):
            self._break_line(leave_blank=True)
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag in _NON_TEXT_TAGS and attributes.endswith("/"))
        ):
            return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            while (
                open_tag := self.open[-1].block.tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.end(open_tag)
            # <main> never belongs inside these elements, so any that are still open are missing an end tag.
            for unclosed_tag in (
                ("nav", "header", "aside", "footer") if tag == "main" else ()
            ):
                self.end(unclosed_tag)
            self._break_line(leave_blank=tag in CONTAINER_TAGS)
        elif tag == "a":
            self.end("a")
        parent = self.open[-1]
        element = Element(tag, parent.block, len(self.page.lines))
        self._describe(element, parent, attributes)
        self.open.append(element)
        self.n_open[tag] += 1
        self.n_links += element.in_link and not parent.in_link
        self.attributed |= not element.silent and (
            element.in_link or tag in ("cite", "time")
        )
        if is_block:
            self.page.blocks.append(element)

    def end(self, tag: str) -> None:
        if self.n_open[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self._break_line()

    def finish(self) -> Page:
        while self.open:
            self._close_innermost()
        return self.page

    def _close_innermost(self) -> str:
        element = self.open[-1]
        if element.block is element:
            self._break_line(leave_blank=element.tag in CONTAINER_TAGS)
        element.end = len(self.page.lines)
        self.n_open[self.open.pop().tag] -= 1
        return element.tag

    def _break_line(self, leave_blank: bool = False) -> None:
        text = " ".join("".join(self.pending).split())
        block = self.open[-1].block
        if text or leave_blank:
            in_prose = (
                block.tag == "p"
                or block.tag in HEADING_TAGS
                or (block.tag in CELL_TAGS and block.in_article)
            )
            has_link = self.n_links > 0 or self.link_chars > 0
            is_link_dense = (
                bool(text)
                and has_link
                and 3 * self.link_chars >= 2 * _count_alphanumerics(text)
            )
            is_menu = is_link_dense and not (in_prose and self.n_links <= 1)
            is_time = 0 < self.time_chars == _count_alphanumerics(text)
            self.page.lines.append(
                Line(text, block, is_menu, self.attributed and not is_time, is_time)
            )
        (
            self.pending,
            self.link_chars,
            self.time_chars,
            self.n_links,
            self.attributed,
        ) = ([], 0, 0, 0, False)

    def _describe(self, element: Element, parent: Element, attribute_text: str) -> None:
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_RE.findall(attribute_text)
        }
        tag = element.tag
        role = attributes.get("role", "").lower()
        element.classes = attributes.get("class", "")
        # Ignore the class and id of inline elements, so they never remove text from a line, and of elements in
        # code listings, where classes are used for syntax highlighting.
        use_names = tag in _BLOCK_TAGS and not (
            self.n_open["pre"] or self.n_open["code"]
        )
        names = (element.classes, attributes.get("id", "")) if use_names else ("", "")
        hints = self.naming(*names, may_be_prose=parent.in_article or tag == "section")
        element.in_article = (
            parent.in_article or tag in ("article", "main") or hints.article
        )
        element.named_body, element.named_title = hints.body, hints.title
        outside_article = not element.in_article
        element.content = (
            tag in ("main", "article")
            or role == "main"
            or attributes.get("itemprop") == "articleBody"
        )
        element.furniture = (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or (tag == "header" and outside_article)
        )
        # By HTML convention, a nested <article> is a comment on the outer one.
        suspect_by_tag = tag == "form" or (
            tag == "article" and self.n_open["article"] > 0
        )
        element.suspect = suspect_by_tag or (
            tag not in HEADING_TAGS
            and (hints.furniture or (hints.header and outside_article))
        )
        element.doubtful = tag in CONTAINER_TAGS and hints.doubtful
        is_inline_boilerplate = element.furniture and tag not in _BLOCK_TAGS
        element.silent = (
            parent.silent
            or tag in _NON_TEXT_TAGS
            or _is_hidden(attributes)
            or is_inline_boilerplate
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true"
    )
    return has_hidden_attribute or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text)) if "&" in text else text


def _count_alphanumerics(text: str) -> int:
    return sum(map(str.isalnum, text))


def _classify_names(classes: str, element_id: str, may_be_prose: bool) -> _NameHints:
    """Derive role hints from an element's classes and id.

    A class indicates boilerplate if it contains a strong keyword or consists only of keywords. An id must consist
    only of keywords. Ids within an article often repeat a section heading, so with ``may_be_prose`` a single weak
    keyword is not enough.
    """
    *class_names, id_words = names = [
        _split_name(name) for name in [*classes.split(), element_id]
    ]
    words = set().union(*names)
    class_matches = any(
        _STRONG_BOILERPLATE_WORDS.intersection(name)
        or _matches_only_keywords(name, _BOILERPLATE_WORDS)
        for name in class_names
    )
    id_matches = _matches_only_keywords(id_words, _BOILERPLATE_WORDS) and (
        len(id_words) > 1
        or id_words[0] in _STRONG_BOILERPLATE_WORDS
        or not may_be_prose
    )
    article_suffixes = {
        word
        for name in names
        for prev_word, word in pairwise(name)
        if prev_word in _ARTICLE_WORDS
    }
    return _NameHints(
        furniture=class_matches or id_matches,
        header=any(_matches_only_keywords(name, {"header"}) for name in names),
        doubtful=bool(words & _BOILERPLATE_WORDS) or "header" in words,
        article=bool(words & _ARTICLE_WORDS),
        body=bool(article_suffixes & _BODY_WORDS),
        title="title" in article_suffixes,
    )


def _split_name(name: str) -> list[str]:
    words = [part.lower() for part in _NAME_PART_RE.findall(name)]
    stems = [
        word if word in _BOILERPLATE_WORDS else _AFFIX_RE.sub("", word)
        for word in words
    ]
    return stems if _MODIFIER_WORDS.isdisjoint(words) else []


def _matches_only_keywords(name_words: list[str], keywords: Set[str]) -> bool:
    """Return whether a name has one or more keywords and nothing else, ignoring position, container and article words."""
    significant_words = set(name_words).difference(
        _POSITION_WORDS, _CONTAINER_WORDS, _ARTICLE_WORDS
    )
    return bool(significant_words) and significant_words <= keywords
