"""Extract the main text of web pages using wrapper induction over all pages of each host.

Each task aligns its input pages into one wrapper (page template) per host, so only wrappers are
shuffled. These partial wrappers are merged in a two-stage salted aggregation. Each page is then
matched against its host's wrapper to locate the main content and identify template text and links.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from bilanlake.llm.expressions import null_to_empty
from bilanlake.llm.markup import BOILERPLATE_CAPTION, HEADING_TAGS, tokenize
from bilanlake.llm.partitioning import unique_column_name, broadcast_or_salted_join
from bilanlake.llm.url_filter import url_host
from bilanlake.llm.wrappers import (
    GROUP,
    MIN_FIXED_PAGES,
    PAGE,
    TEXT,
    Node,
    Steps,
    iter_slot_blocks,
    checksum,
    descendants,
    from_json,
    generalised,
    build_page_wrapper,
    to_json,
    run_trampoline,
)
from bilanlake.session import register_pickle_by_value
from bilanlake.sources.scratch import materialize

register_pickle_by_value(__name__)

# Template text must appear on at least this fraction of a host's pages with the same layout.
MIN_FIXED_SHARE = 0.2
MAX_LINK_SHARE = 0.7
# Typical maximum lengths, in characters, used to tell names, bylines and teasers from articles.
MAX_NAME_CHARS = 40
MAX_BYLINE_CHARS = 80
MAX_TEASER_CHARS = 200
# A sibling container continues the body if it has at least this fraction of its prose length.
MIN_CONTINUATION = 0.3

_SALT_BUCKETS = 1024
_MAX_HOSTS_IN_MEMORY = 256
_WRAPPER_SCHEMA = "host string, wrapper string"
_CONTAINER_TAGS = frozenset(
    ["article", "body", "div", "html", "main", "section", "td", PAGE]
)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one JSON ``wrapper`` per non-empty ``host`` from pages (url, html)."""
    host_pages = pages.select(
        url_host(null_to_empty("url")).alias("host"),
        null_to_empty("html").alias("html"),
    )
    wrappers = host_pages.filter("host != ''").mapInArrow(_align_pages, _WRAPPER_SCHEMA)
    for n_buckets in (_SALT_BUCKETS, 1):
        salt = pmod(xxhash64("wrapper"), lit(n_buckets))
        partitioned = wrappers.repartition("host", salt).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = partitioned.mapInArrow(_align_wrappers, _WRAPPER_SCHEMA)
    return materialize(wrappers, "wrappers")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add ``text`` to pages (url, html): the article's blocks in document order, one per line.

    HTML entities are decoded and whitespace within a block, including ``<br>``, is collapsed to one
    space. Wrappers are inferred from the pages unless ``wrappers`` is provided. A page without a
    wrapper (e.g. with a null URL) is processed on its own. Null or empty html, or a page without an
    article, gives an empty string. Duplicate rows are preserved, and an existing ``text`` column is
    overwritten.
    """
    host_col = unique_column_name(pages, "site")
    wrapper_col = unique_column_name(pages, "wrapper")
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    joined = broadcast_or_salted_join(
        pages.withColumn(host_col, url_host(null_to_empty("url"))),
        wrappers.select("host", "wrapper").toDF(host_col, wrapper_col),
        host_col,
        spread_by=["url", "html"],
    )

    @arrow_udf("string")
    def extract_texts(htmls: pa.Array, wrapper_jsons: pa.Array) -> pa.Array:
        load_wrapper = lru_cache(_MAX_HOSTS_IN_MEMORY)(
            lambda text: text and from_json(text)
        )
        texts = (
            extract_page_text(html.as_py(), load_wrapper(wrapper.as_py()))
            for html, wrapper in zip(htmls, wrapper_jsons)
        )
        return pa.array(texts, pa.string())

    return joined.withColumn(
        "text", extract_texts(null_to_empty("html"), wrapper_col)
    ).drop(host_col, wrapper_col)


def extract_page_text(html: str, wrapper: Node | None) -> str:
    """Return the page's title and its text blocks in the wrapper's highest-scoring region."""
    page = build_page_wrapper(tokenize(html), keep_text=True)
    matched = generalised(wrapper, page) if wrapper else page
    matched = run_trampoline(_validate_boilerplate_flags(matched, matched))
    region = max(_score_regions(matched), key=lambda candidate: candidate.score)
    fingerprint = _fingerprint_article(
        region.article or region.body, region.body, matched
    )
    article = region.article or _with_title_and_continuations(
        region.body, region.parent, fingerprint
    )
    title = _find_title(article, matched, fingerprint)
    fingerprint = fingerprint._replace(
        title=frozenset(
            _lengths_by_checksum(slot for slot in title if slot.constant is None)
        )
    )

    slots = list(_iter_content_nodes(article, region.body))
    non_template_slots = [
        slot for slot in slots if not _is_template_text(slot, fingerprint)
    ]
    if 2 * sum(slot.chars for slot in non_template_slots) > sum(
        slot.chars for slot in slots
    ):
        slots = non_template_slots
    blocks = {block for slot in slots + title for block in iter_slot_blocks(slot)}
    return "\n".join(text for _, text in sorted(blocks))


class _ArticleFingerprint(NamedTuple):
    """Fingerprint for detecting duplicates of the current article: prose block lengths by checksum,
    the number of wrapper pages with the same layout, and title checksums."""

    prose: dict[int, int]
    pages: int
    title: frozenset[int] = frozenset()


def _fingerprint_article(article: Node, body: Node, page: Node) -> _ArticleFingerprint:
    n_pages = min(page.matches, body.matches) - 1
    slots = list(_iter_content_nodes(article, body))
    return _ArticleFingerprint(
        _lengths_by_checksum(
            [slot for slot in slots if not _is_common(slot, n_pages)] or slots
        ),
        n_pages,
    )


def _lengths_by_checksum(slots: Iterable[Node]) -> dict[int, int]:
    return {
        checksum(text): len(text)
        for slot in slots
        for _, text in iter_slot_blocks(slot)
    }


def _validate_boilerplate_flags(node: Node, page: Node) -> Steps[Node]:
    """Clear the boilerplate flag (``furniture``) on elements that contain the main content."""
    if (
        node.absent
        or not node.children
        or (node.furniture and not _contains_main_content(node, page))
    ):
        return node
    children = []
    for child in node.children:
        children.append(
            (yield _validate_boilerplate_flags(child, page))
            if child.children
            else child
        )
    return node._replace(furniture=False, children=tuple(children))


def _contains_main_content(node: Node, page: Node) -> bool:
    """Check for main-content tags, or for the page's top heading along with most of its prose."""
    tags = {descendant.tag for descendant in descendants(node)}
    if "main" in tags or {"article", "h1"} <= tags:
        return True
    if tags.isdisjoint(HEADING_TAGS) or not (
        node.tag in _CONTAINER_TAGS or node.tag == "form"
    ):
        return False
    chars_per_page = _mean_prose_chars(node) * max(node.matches / page.matches, 1)
    if (
        chars_per_page <= MAX_TEASER_CHARS
        or chars_per_page <= _mean_prose_chars(page) / 2
    ):
        return False
    fingerprint = _fingerprint_article(node, node, page)
    heading = _find_top_heading(node, fingerprint)
    return heading is not None and (
        heading[0] == "h1" or heading == _find_top_heading(page, fingerprint)
    )


def _find_top_heading(
    node: Node, fingerprint: _ArticleFingerprint
) -> tuple[str, int] | None:
    """Return the tag and position of the first highest-level heading, ignoring template text."""
    headings = (
        (heading.tag, position)
        for heading in descendants(node)
        if heading.tag in HEADING_TAGS
        for slot in heading.children
        if slot.label == TEXT and not _is_template_text(slot, fingerprint)
        for position, text in iter_slot_blocks(slot)
        if not BOILERPLATE_CAPTION.fullmatch(text)
    )
    return min(headings, default=None)


class _Region(NamedTuple):
    """A scored container with its parent and its enclosing ``article`` element, if any."""

    score: float
    body: Node
    parent: Node
    article: Node | None


def _score_regions(page: Node) -> Iterator[_Region]:
    """Score the page's containers by prose length per match, boosted by article markup signals."""
    stack = [(page, page, None)]
    while stack:
        node, parent, article = stack.pop()
        article = article or (node if node.tag == "article" else None)
        if _is_container(node) and node.blocks is not None:
            signals = [article, node.tag == "main", _has_title(node, parent)]
            score = (
                _count_prose_chars(node) / node.matches * 4 ** sum(map(bool, signals))
            )
            yield _Region(score, node, parent, article)
        for child in reversed(node.children):
            if child.children and not (child.furniture or child.absent):
                stack.append((child, node, article))


def _has_title(node: Node, parent: Node) -> bool:
    """Check whether a container has an ``h1`` child, or is repeated and directly follows one."""
    if node.repeated and any(
        a.tag == "h1" and b is node for a, b in pairwise(parent.children)
    ):
        return True
    return any(child.tag == "h1" for child in node.children)


def _with_title_and_continuations(
    body: Node, parent: Node, fingerprint: _ArticleFingerprint
) -> Node:
    """If the title is a sibling of the body, group both with any lead and continuation siblings."""

    def is_title(node: Node) -> bool:
        while node.tag == "div" and len(node.children) == 1:
            node = node.children[0]
        return node.tag in ("h1", "h2") and not any(
            _is_template_text(child, fingerprint) for child in node.children
        )

    def is_continuation(node: Node) -> bool:
        min_chars = MIN_CONTINUATION * _count_prose_chars(body) / body.matches
        return (
            _is_container(node) and _count_prose_chars(node) / node.matches >= min_chars
        )

    if any(node.tag == "h1" for node in body.children) or not any(
        map(is_title, parent.children)
    ):
        return body
    parts = (
        node for node in parent.children if is_title(node) or is_continuation(node)
    )
    lead_paragraphs = (
        node
        for previous, node in pairwise(parent.children)
        if is_title(previous)
        and node.tag == "p"
        and _mean_prose_chars(node) > MAX_BYLINE_CHARS
    )
    return Node(GROUP, (body, *parts, *lead_paragraphs))


def _count_prose_chars(node: Node) -> float:
    """Count non-link characters, excluding boilerplate and nested containers. Recurring text counts
    once, and list items that look like comments (starting with an author name) are skipped.
    """
    total, matches, stack = 0, node.matches, [node]
    while stack:
        node = stack.pop()
        if node.label == TEXT:
            total += (node.chars - node.link_chars) / _count_recurrences(node, matches)
        elif not (
            node.tag == "li" and len(node.children) > 1 and _starts_with_name(node)
        ):
            stack += [
                child
                for child in node.children
                if not (child.furniture or _is_container(child))
            ]
    return total


def _count_recurrences(slot: Node, container_matches: int) -> float:
    """Count how often a slot's text recurs, discounting exact duplicates of a few pages."""
    if slot.seen is None:
        return 1
    if len(slot.seen.pages) >= MIN_FIXED_PAGES:
        return slot.matches
    return len(slot.seen.pages) * max(slot.matches / container_matches, 1)


def _mean_prose_chars(node: Node) -> float:
    """Return an element's mean prose length per match, including nested containers."""
    return (
        sum(
            _count_prose_chars(slot) for slot in descendants(node) if slot.label == TEXT
        )
        / node.matches
    )


def _iter_content_nodes(node: Node, body: Node) -> Iterator[Node]:
    stack = [node]
    while stack:
        node = stack.pop()
        if node.label == TEXT and not _is_link(node):
            yield node
        for child in node.children:
            if not (child.furniture or _is_comment_or_teaser(child, body)):
                stack.append(child)


def _is_comment_or_teaser(node: Node, body: Node) -> bool:
    """Check whether a repeated container is a comment or teaser. Article sections start with a
    heading; comments start with a name or are ``article`` elements; teasers are short and start
    with a link."""
    if not (node.repeated and _is_container(node)) or any(
        descendant is body for descendant in descendants(node)
    ):
        return False
    if node.tag == "article" or _starts_with_name(node):
        return True
    starts_with_link = any(map(_is_link, descendants(_first_content_node(node))))
    return starts_with_link and _mean_prose_chars(node) <= MAX_TEASER_CHARS


def _first_content_node(node: Node) -> Node:
    """Return the heading or text node that an element starts with."""
    while node.children and node.tag not in HEADING_TAGS:
        node = node.children[0]
    return node


def _starts_with_name(node: Node) -> bool:
    first = _first_content_node(node)
    return first.label == TEXT and first.chars <= MAX_NAME_CHARS * first.matches


def _find_title(
    article: Node, page: Node, fingerprint: _ArticleFingerprint
) -> list[Node]:
    """Find the article's ``h1``, else the page's first, else an ``h2`` in the article header."""
    headers = (node for node in article.children[:1] if node.tag == "header")
    return (
        list(
            _iter_headings(
                article, "h1", article.tag not in (PAGE, "html", "body"), fingerprint
            )
        )
        or list(_iter_headings(page, "h1", False, fingerprint))[:1]
        or [
            slot
            for header in headers
            for slot in _iter_headings(
                header, "h2", article.tag == "article", fingerprint
            )
        ]
    )


def _iter_headings(
    node: Node, tag: str, in_article: bool, fingerprint: _ArticleFingerprint
) -> Iterator[Node]:
    """Yield heading text nodes. Outside the article, skip constant ones as likely site names."""
    stack = [(child, node, False) for child in reversed(node.children)]
    while stack:
        node, parent, in_header = stack.pop()
        if node.label == TEXT and node.blocks and parent.tag == tag:
            is_site_name = _is_template_text(node, fingerprint) or (
                in_header and node.constant is not None
            )
            if in_article or not is_site_name:
                yield node
        elif "header" in node.label or not node.furniture:
            stack += [
                (child, node, in_header or node.furniture)
                for child in reversed(node.children)
            ]


def _is_container(node: Node) -> bool:
    """Check for a container. Repeated sections and repeated text-only elements are excluded, as
    they count toward their parent's content."""
    if node.tag not in _CONTAINER_TAGS:
        return False
    is_plain = node.tag == "section" or all(
        child.label == TEXT for child in node.children
    )
    return not (node.repeated and is_plain)


def _is_link(slot: Node) -> bool:
    return slot.link_chars > MAX_LINK_SHARE * slot.chars


def _is_common(slot: Node, n_pages: int) -> bool:
    """Check whether a slot's text recurs on enough distinct pages. The current page counts once."""
    if slot.seen is None or len(slot.seen.pages) < MIN_FIXED_PAGES:
        return False
    return slot.matches - (not slot.absent) >= MIN_FIXED_SHARE * n_pages


def _is_template_text(slot: Node, fingerprint: _ArticleFingerprint) -> bool:
    """Treat common text as template text unless it always co-occurs with this article's title or
    most of its prose. In that case its pages are duplicates, even if they differ elsewhere.
    """
    if not _is_common(slot, fingerprint.pages) or (
        fingerprint.title and fingerprint.title <= slot.seen.company
    ):
        return False
    shared_chars = sum(
        fingerprint.prose[digest]
        for digest in slot.seen.company.intersection(fingerprint.prose)
    )
    return 2 * shared_chars <= sum(fingerprint.prose.values())


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge_wrappers_by_host(
        (host, build_page_wrapper(tokenize(html)))
        for host, html in _iter_row_pairs(batches)
    )


def _align_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge_wrappers_by_host(
        (host, from_json(text)) for host, text in _iter_row_pairs(batches)
    )


def _iter_row_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    return ((a.as_py(), b.as_py()) for batch in batches for a, b in zip(*batch.columns))


def _merge_wrappers_by_host(
    host_wrappers: Iterator[tuple[str, Node]],
) -> Iterator[pa.RecordBatch]:
    """Merge wrappers by host, keeping every node. Input sorted by host yields one wrapper per host.

    Wrappers with similar page counts are merged pairwise to avoid traversing an ever-growing
    wrapper once per page.
    """
    stacks_by_host: dict[str, list[Node]] = {}

    def build_batch() -> pa.RecordBatch:
        wrapper_jsons = pa.array(
            (
                to_json(reduce(generalised, wrappers))
                for wrappers in stacks_by_host.values()
            ),
            pa.string(),
        )
        return pa.record_batch(
            {
                "host": pa.array(stacks_by_host.keys(), pa.string()),
                "wrapper": wrapper_jsons,
            }
        )

    for host, wrapper in host_wrappers:
        if host not in stacks_by_host and len(stacks_by_host) == _MAX_HOSTS_IN_MEMORY:
            yield build_batch()
            stacks_by_host.clear()
        stack = stacks_by_host.setdefault(host, [])
        while stack and stack[-1].matches < 2 * wrapper.matches:
            wrapper = generalised(stack.pop(), wrapper)
        stack.append(wrapper)
    yield build_batch()
