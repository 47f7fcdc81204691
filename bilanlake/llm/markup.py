"""Tokenize possibly malformed HTML into a balanced stream of block-level tags and text."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

from bilanlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Inline elements do not start a new text block; void elements have no content.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr"
    " optgroup option picture q rp rt ruby s samp select small source span strike strong sub sup"
    " time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>, headings and <head>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dd", "dt"},
    "dd": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLOSED_BY_ANY_BLOCK = HEADING_TAGS | {"head", "p"}

# Tags and class, id or role keywords that identify boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!no-)(?<!with-)"
    r"(?:ad|advert|advertisement|banner|breadcrumb|comment|complementary|consent|contentinfo"
    r"|cookie|footer|header|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup"
    r"|promo|related|share|sidebar|social|sponsor|sponsored|subscribe|widget)s?(?![a-z])"
)

# Full captions that introduce a comment section, an ad or related links.
BOILERPLATE_CAPTION = re.compile(
    r"(?:(?:[0-9]+ |reader )?(?:comentarios?|commentaires?|comments?|kommentare?)"
    r"|[0-9]+ (?:replies|reply|responses?)|leave a (?:comment|reply)"
    r"|advertisement|anzeige|publicidad|publicité|sponsored"
    r"|related (?:articles|posts|stories))(?: \([0-9]+\))?:?",
    re.IGNORECASE,
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(iframe|noscript|script|style|svg|template|textarea|title)(?=[\s/>])
      (?:[^>]*/>|.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?][^>]*+(?:>|\Z)
    | \Z""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


class StartTag(NamedTuple):
    """The start tag of a block-level element.

    ``label`` combines the tag with its first class, id or role name, excluding digits.
    ``furniture`` is true for boilerplate or hidden elements.
    """

    tag: str
    label: str
    furniture: bool


class Text(NamedTuple):
    """A block's decoded text with whitespace collapsed, and its count of link characters."""

    text: str
    link_chars: int


END_TAG = None
Token = StartTag | Text | None


def tokenize(html: str) -> Iterator[Token]:
    """Yield a balanced token stream in which every ``StartTag`` has a matching ``END_TAG``.

    Scripts, styles, comments and form controls are skipped.
    """
    stack, open_counts = [], Counter()

    def close_element() -> Token:
        open_counts[stack.pop()] -= 1
        return END_TAG

    for token in _iter_raw_tokens(html):
        if isinstance(token, Text):
            yield token
        elif isinstance(token, StartTag):
            implied_end_tags = _IMPLIED_END_TAGS.get(token.tag, ())
            while stack and (
                stack[-1] in _CLOSED_BY_ANY_BLOCK or stack[-1] in implied_end_tags
            ):
                yield close_element()
            stack.append(token.tag)
            open_counts[token.tag] += 1
            yield token
        else:
            remaining = open_counts[token] - 1
            while open_counts[token] > remaining >= 0:
                yield close_element()
    yield from [END_TAG] * len(stack)


def _iter_raw_tokens(html: str) -> Iterator[StartTag | Text | str]:
    """Yield text, start tags and end tag names in document order, without balancing them."""
    fragments = []
    link_chars = 0
    in_link = False
    position = 0
    skip_depth, skipped_tag, in_code = 0, "", False
    for match in _MARKUP.finditer(html):
        if match.start() > position and not skip_depth:
            fragments.append(_decode_entities(html[position : match.start()]))
            link_chars += len(fragments[-1]) * in_link
        position = match.end()
        _, slash, tag, attributes = match.groups("")
        tag = tag.lower()
        # In code blocks, a class such as "comment" is syntax highlighting, not boilerplate.
        in_code = not slash if tag in ("code", "pre") else in_code

        if tag == "br":
            fragments.append(" ")
        elif tag in _INLINE_TAGS:
            in_link = not slash if tag == "a" else in_link
            can_skip = not (skip_depth or slash or in_code or tag in _VOID_TAGS)
            if skip_depth and tag == skipped_tag:
                skip_depth += -1 if slash else 1
            elif can_skip and _parse_start_tag(tag, attributes).furniture:
                skip_depth, skipped_tag = 1, tag
        elif tag or not match[0]:
            if text := " ".join("".join(fragments).split()):
                yield Text(text, min(link_chars, len(text)))
            fragments = []
            link_chars = 0
            skip_depth = 0
            in_link = in_link and not slash
            if tag and tag not in _VOID_TAGS:
                yield tag if slash else _parse_start_tag(tag, attributes)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, replacing oversized numeric references with U+FFFD.

    Python refuses to parse integers with thousands of digits, which are invalid code points anyway.
    """
    if "&#" in text:
        text = re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text)
    return unescape(text)


def _parse_start_tag(tag: str, attributes: str) -> StartTag:
    if not attributes or tag in ("html", "body", "main"):
        return StartTag(tag, tag, tag in _BOILERPLATE_TAGS)
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    has_boilerplate_name = tag not in HEADING_TAGS and bool(
        _BOILERPLATE_NAME.search(names)
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or is_hidden or has_boilerplate_name
    return StartTag(
        tag,
        ".".join([tag, *re.findall("[a-z][a-z_-]{0,30}", names)[:1]]),
        is_boilerplate,
    )
