"""Wrapper induction: infer union-free regular expressions over a site's tags, as in RoadRunner
(Crescenzi, Mecca and Merialdo, 2001).

Each page yields an initial wrapper. Aligning two wrappers resolves each mismatch: differing texts
become a slot, a node found on only one side becomes optional, and consecutive similar nodes become
a repeated group. The result is also a wrapper, so partial results from tasks can be merged.
"""

import json
import zlib
from collections.abc import Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple, TypeVar
from weakref import WeakKeyDictionary

from bilanlake.llm.markup import (
    BOILERPLATE_CAPTION,
    HEADING_TAGS,
    StartTag,
    Text,
    Token,
)
from bilanlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

PAGE, TEXT, GROUP, ANY_ORDER = "#page", "#text", "#group", "#any-order"

MAX_GROUP = 4
MAX_WIDTH = 32
# Minimum number of distinct pages on which a text must be identical to qualify as template text.
MIN_FIXED_PAGES = 5

Result = TypeVar("Result")
Steps = Generator[Generator, Any, Result]


@dataclass(frozen=True)
class Sightings:
    """Occurrences of a text. ``pages`` holds checksums of up to ``MIN_FIXED_PAGES`` distinct pages
    containing it; ``company`` holds checksums of the texts that co-occur with it on every page.
    """

    pages: tuple[int, ...]
    company: frozenset[int]
    _joined: WeakKeyDictionary = field(
        default_factory=WeakKeyDictionary, compare=False, repr=False
    )

    def joined(self, other: "Sightings") -> "Sightings":
        """Merge with ``other``. The result is cached and shared by texts from the same pages."""
        if other is self:
            return self
        if (merged := self._joined.get(other)) is None:
            pages = sorted({*self.pages, *other.pages})[:MIN_FIXED_PAGES]
            merged = self._joined[other] = Sightings(
                tuple(pages), self.company & other.company
            )
        return merged


class Node(NamedTuple):
    """An element, group or text node of a wrapper, with counts aggregated over all its matches."""

    label: str
    children: tuple["Node", ...] = ()
    furniture: bool = False
    optional: bool = False
    repeated: bool = False
    matches: int = 1
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None  # Checksum of the text, if identical across all matches
    blocks: tuple | None = (
        None  # Text blocks matched in the current page; None if absent from it
    )
    seen: Sightings | None = None  # Set only for constant text

    @property
    def tag(self) -> str:
        """The tag part of the label, without the ``.name`` suffix."""
        return self.label.partition(".")[0]

    @property
    def absent(self) -> bool:
        """Whether this is an element or text node that is missing from the current page."""
        return self.blocks is None and self.label not in (GROUP, ANY_ORDER)

    def __str__(self) -> str:
        """Format the wrapper in regular expression notation."""
        return run_trampoline(_format_node(self))


def run_trampoline(steps: Steps[Result]) -> Result:
    """Run a recursive generator on an explicit stack, as pages may nest past the recursion limit.

    Each generator yields its recursive calls and receives their results through ``send``.
    """
    stack, result = [steps], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def checksum(text: str) -> int:
    """Return the CRC-32 checksum that identifies a text in a wrapper."""
    return zlib.crc32(text.encode())


def build_page_wrapper(tokens: Iterable[Token], keep_text: bool = False) -> Node:
    """Build the wrapper for one page, preserving each element's label at any nesting depth."""
    tokens = list(tokens)
    texts = [token.text for token in tokens if isinstance(token, Text)]
    occurrences = Sightings(
        (checksum("\n".join(texts)),), frozenset(map(checksum, texts))
    )
    stack: list[tuple[StartTag, list[Node]]] = [(StartTag(PAGE, PAGE, False), [])]
    element_blocks = () if keep_text else None

    def close_element() -> Node:
        start_tag, nodes = stack.pop()
        children = (
            run_trampoline(_collapse_tandem_repeats(nodes))
            if len(nodes) > 1
            else tuple(nodes)
        )
        return Node(
            start_tag.label, children, start_tag.furniture, blocks=element_blocks
        )

    for position, token in enumerate(tokens):
        if isinstance(token, Text):
            if not stack[-1][1] and BOILERPLATE_CAPTION.fullmatch(token.text):
                _mark_captioned_box(stack)
            slot = Node(
                TEXT,
                chars=len(token.text),
                link_chars=token.link_chars,
                constant=checksum(token.text),
                blocks=(position, token.text) if keep_text else None,
                seen=occurrences,
            )
            stack[-1][1].append(slot)
        elif isinstance(token, StartTag):
            stack.append((token, []))
        else:
            element = close_element()
            stack[-1][1].append(element)
    return close_element()


def generalised(one: Node, other: Node) -> Node:
    """Merge two wrappers with the same label into one that matches anything either matches."""
    return run_trampoline(_merge_nodes(one, other))


def iter_slot_blocks(slot: Node) -> Iterator[tuple[int, str]]:
    """Yield a slot's (position, text) pairs, which are stored nested to avoid copying on merge."""
    stack = [slot.blocks]
    while stack:
        if item := stack.pop():
            if isinstance(item[0], int):
                yield item
            else:
                stack += item


def descendants(node: Node) -> Iterator[Node]:
    """Yield the node and all its descendants, depth first."""
    stack = [node]
    while stack:
        yield (node := stack.pop())
        stack += node.children


def to_json(wrapper: Node) -> str:
    """Serialize a wrapper for shuffling and storage as a flat list of nodes with their child
    counts, plus a lookup table of ``Sightings`` that the nodes reference by index."""
    rows, occurrence_ids = [], {}
    for label, children, *rest, seen in descendants(wrapper):
        rows.append(
            (
                label,
                len(children),
                *rest,
                seen and occurrence_ids.setdefault(seen, len(occurrence_ids)),
            )
        )
    occurrences = [(seen.pages, sorted(seen.company)) for seen in occurrence_ids]
    return json.dumps([rows, occurrences], separators=(",", ":"))


def from_json(text: str) -> Node:
    """Deserialize a wrapper written by ``to_json``."""
    rows, raw_occurrences = json.loads(text)
    occurrences = [
        Sightings(tuple(pages), frozenset(shared_texts))
        for pages, shared_texts in raw_occurrences
    ]
    stack: list[Node] = []
    for label, child_count, *rest, occurrence_id in reversed(rows):
        start = len(stack) - child_count
        seen = None if occurrence_id is None else occurrences[occurrence_id]
        stack[start:] = [Node(label, tuple(stack[start:]), *rest, seen)]
    return stack[0]


def _format_node(node: Node) -> Steps[str]:
    child_exprs = []
    for child in node.children:
        child_exprs.append((yield _format_node(child)))
    if node.label == TEXT:
        body = "#slot" if node.constant is None else "#fixed"
    else:
        body = f"{'' if node.label.startswith('#') else node.label}({' '.join(child_exprs)})"
    return body + [["", "+"], ["?", "*"]][node.optional][node.repeated]


def _mark_captioned_box(stack: list[tuple[StartTag, list[Node]]]) -> None:
    """Mark a container as boilerplate if it starts with the caption, as text or a subheading."""
    depth = -2 if stack[-1][0].tag in HEADING_TAGS - {"h1"} else -1
    container, children = stack[depth]
    if container.tag in ("div", "section") and not children:
        stack[depth] = (container._replace(furniture=True), children)


def _node_kind(node: Node) -> tuple[str, bool]:
    return node.label, node.furniture


def _similarity(one: Node, other: Node) -> float:
    """Return 0 for different node kinds, otherwise 1 plus the Jaccard similarity of their child
    and grandchild labels."""
    if _node_kind(one) != _node_kind(other):
        return 0
    left_labels, right_labels = (
        {
            descendant.label
            for child in node.children
            for descendant in (child, *child.children)
        }
        for node in (one, other)
    )
    return 1 + (
        len(left_labels & right_labels) / len(left_labels | right_labels)
        if left_labels != right_labels
        else 1
    )


def _is_similar(one: Node, other: Node) -> bool:
    """Check whether two nodes are of the same kind. Unnamed containers have generic labels, so
    their content must also be similar."""
    if one.label in ("div", "td", "tr", GROUP):
        return _similarity(one, other) > 1.7
    return _node_kind(one) == _node_kind(other)


def _all_similar(left: Sequence[Node], right: Sequence[Node]) -> bool:
    return len(left) == len(right) and all(map(_is_similar, left, right))


def _merge_nodes(one: Node, other: Node) -> Steps[Node]:
    if one.label == ANY_ORDER:
        children = (yield from _build_unordered_group([one, other])).children
    elif _all_similar(one.children, other.children):
        children = yield from _merge_pairwise(one.children, other.children)
    else:
        children = yield from _align_sequences(one.children, other.children)
    return _summed(one, other, children)


def _summed(one: Node, other: Node, children: tuple[Node, ...] = ()) -> Node:
    blocks = tuple(item for item in (one.blocks, other.blocks) if item is not None)
    is_constant = one.constant is not None and one.constant == other.constant
    return Node(
        one.label,
        children,
        one.furniture,
        one.optional or other.optional,
        one.repeated or other.repeated,
        one.matches + other.matches,
        one.chars + other.chars,
        one.link_chars + other.link_chars,
        one.constant if is_constant else None,
        blocks or None,
        one.seen.joined(other.seen) if is_constant else None,
    )


def _merge_pairwise(
    left: Sequence[Node], right: Sequence[Node]
) -> Steps[tuple[Node, ...]]:
    merged = []
    for left_node, right_node in zip(left, right):
        merged.append(
            _summed(left_node, right_node)
            if left_node.label == TEXT
            else (yield _merge_nodes(left_node, right_node))
        )
    return tuple(merged)


def _align_sequences(
    left: Sequence[Node], right: Sequence[Node]
) -> Steps[tuple[Node, ...]]:
    """Align two sequences by maximum similarity and merge them. Unmatched nodes become optional."""
    if any(node.label == ANY_ORDER for node in (*left, *right)):
        return ((yield from _build_unordered_group([*left, *right])),)

    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_node in enumerate(left):
        for j, right_node in enumerate(right):
            match_score = scores[i][j] + _similarity(left_node, right_node)
            scores[i + 1][j + 1] = max(match_score, scores[i][j + 1], scores[i + 1][j])

    reversed_nodes, i, j = [], len(left), len(right)
    while i or j:
        if j and scores[i][j] == scores[i][j - 1]:
            j -= 1
            reversed_nodes.append(right[j]._replace(optional=True))
        elif scores[i][j] == scores[i - 1][j]:
            i -= 1
            reversed_nodes.append(left[i]._replace(optional=True))
        else:
            i, j = i - 1, j - 1
            reversed_nodes.append((yield _merge_nodes(left[i], right[j])))
    return (yield from _collapse_tandem_repeats(reversed_nodes[::-1]))


def _collapse_tandem_repeats(nodes: Sequence[Node]) -> Steps[tuple[Node, ...]]:
    """Collapse tandem repeats. A result longer than ``MAX_WIDTH`` becomes ``(a? b? ...)+``."""
    collapsed: list[Node] = []
    for node in nodes:
        collapsed.append(node)
        while len(collapsed) > 1 and (yield from _collapse_trailing_repeat(collapsed)):
            continue
    return (
        tuple(collapsed)
        if len(collapsed) <= MAX_WIDTH
        else ((yield from _build_unordered_group(collapsed)),)
    )


def _collapse_trailing_repeat(nodes: list[Node]) -> Steps[bool]:
    """Collapse one trailing tandem repeat in place and return whether one was found."""
    if _is_similar(*nodes[-2:]):
        nodes[-2:] = [(yield _merge_nodes(*nodes[-2:]))._replace(repeated=True)]
        return True
    for width in range(2, min(MAX_GROUP, len(nodes) - 1) + 1):
        tail, previous = nodes[-width:], nodes[-width - 1]
        if previous.label == GROUP and _all_similar(previous.children, tail):
            nodes[-width - 1 :] = [
                (yield _merge_nodes(previous, Node(GROUP, tuple(tail))))
            ]
            return True
        if _all_similar(nodes[-2 * width : -width], tail):
            children = yield from _merge_pairwise(nodes[-2 * width : -width], tail)
            nodes[-2 * width :] = [Node(GROUP, children, repeated=True)]
            return True
    return False


def _build_unordered_group(nodes: Sequence[Node]) -> Steps[Node]:
    nodes_by_kind: dict[tuple[str, bool], Node] = {}
    stack = list(nodes)
    while stack:
        node = stack.pop()
        if node.label in (GROUP, ANY_ORDER):
            stack += node.children
        else:
            existing = nodes_by_kind.get(_node_kind(node))
            nodes_by_kind[_node_kind(node)] = (
                (yield _merge_nodes(existing, node)) if existing else node
            )
    children = tuple(
        nodes_by_kind[kind]._replace(optional=True) for kind in sorted(nodes_by_kind)
    )
    matches = max((node.matches for node in children), default=1)
    return Node(ANY_ORDER, children, repeated=True, matches=matches)
