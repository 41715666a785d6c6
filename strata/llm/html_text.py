"""Main text of web pages by minimum cut.

A page is cut into text blocks.  For each block a linear classifier over its surroundings, links and
length says what it costs to call it content or boilerplate; these costs are the capacities to the two
terminals of a graph.  Blocks next to each other, and blocks of one parent element, are tied by
smoothness edges.  The cheapest cut between the terminals labels all blocks at once, so a doubtful block
goes with its neighbours.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from strata.llm.common import with_text_columns

# Comments, declarations, tags with quoted attributes, and text.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.DOTALL
)
# What follows the last tag; it has the groups of a tag, which stay empty.
_TEXT = re.compile(r"<!--.*|[^<]+|<()()", re.DOTALL)
# The same where a quote is left open: the next ">" ends a tag.
_LOOSE_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|[^<]+|<", re.DOTALL)
_HINTS = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")
# Elements whose content is never shown as text, read up to their end tag.
_UNREAD = frozenset("script style noscript template textarea title iframe svg select head object video audio canvas math".split())
_RAW = frozenset("script style textarea title iframe".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time "
    "tt u var br wbr img".split()
)
_BOILERPLATE_TAGS = frozenset("nav footer aside form menu button dialog".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments commentlist consent cookie "
    "cookies copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices overlay "
    "pagination pager popup promo promoted promotion recommended related reply replies respond search share sharing sidebar signup "
    "social sponsor sponsored sponsors subscribe subscription tags toolbar widget widgets".split()
)
# Of these, names of what others wrote or pay for; it is never the page's own text, however much of it there is.
_FOREIGN_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense comment comments commentlist consent cookie cookies disqus notice notices "
    "promo promoted promotion reply replies respond sponsor sponsored sponsors".split()
)
# "has-sidebar" or "page-with-comments" tells how a page is laid out.
_LAYOUT_WORDS = frozenset("has with without no".split())
# Elements of these names have a header of their own.
_POST_NAMES = frozenset("article entry post story".split())
_CONTENT_NAMES = frozenset("article body content entry main post story text".split())
#: Costs of the classifier, in favour of content where positive.
WEIGHTS = {
    "base": -0.5, "boilerplate": -8.0, "header": -5.0, "article": 4.0, "content name": 2.5, "paragraph": 1.0, "links": -4.0, "links in article": -3.0,
    "list item": -0.5, "word": 0.04,
}
#: A form with this share of a page's unlinked text wraps the page.
_WRAPPER_SHARE = 0.75
#: Words beyond this number say no more about a block.
_TELLING_WORDS = 40
_NEXT_EDGE, _PARENT_EDGE = 0.6, 0.6


@dataclass
class Block:
    """A run of text between block-level tags."""

    parent: int
    element: int
    weight: float = 0.0
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    in_article: bool = False

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _names(attributes: str) -> set[str]:
    found = set()
    for word in " ".join(a or b or c for a, b, c in _HINTS.findall(attributes)).split():
        parts = {part.lower() for part in _NAME_PARTS.findall(word)}
        found |= parts - _BOILERPLATE_NAMES if parts & _LAYOUT_WORDS else parts
    return found


def _element_weight(tag: str, names: set[str], around: set[str], inside: frozenset[str], wraps: bool) -> tuple[float, frozenset[str]]:
    """What an element adds to the classifier for the blocks in it; each kind of hint counts once."""
    kinds = set()
    if not wraps and (tag in _BOILERPLATE_TAGS or names & _BOILERPLATE_NAMES):
        kinds.add("boilerplate")
    elif tag == "header" and "article" not in inside and not (names | around) & _POST_NAMES:
        kinds.add("header")
    if "boilerplate" not in inside | kinds:
        if tag in ("article", "main"):
            kinds.add("article")
        elif names & _CONTENT_NAMES and tag != "body":
            kinds.add("content name")
    if tag in ("p", "h1", "h2", "h3", "blockquote", "pre"):
        kinds.add("paragraph")
    if tag == "li":
        kinds.add("list item")
    fresh = kinds - inside
    return sum(WEIGHTS[k] for k in fresh), inside | fresh


def _weigh(blocks: list[Block], elements: list[tuple[int, str, set[str]]]) -> None:
    """Set the classifier weight of every block from the elements (parent, tag, names) around it.

    Names and forms say nothing about elements that wrap the page or its article.
    """
    unlinked = [0] * len(elements)
    for block in blocks:
        unlinked[block.element] += max(0, len(block.text()) - block.linked)
    for i in range(len(elements) - 1, 0, -1):
        unlinked[elements[i][0]] += unlinked[i]
    wraps = {
        i for i, (_, tag, _) in enumerate(elements) if tag in ("html", "body") or tag == "form" and unlinked[i] > _WRAPPER_SHARE * unlinked[0]
    }
    named, foreign = [False], [False]
    for parent, tag, names in elements[1:]:
        named.append(named[parent] or tag != "body" and bool(names & _BOILERPLATE_NAMES))
        foreign.append(foreign[parent] or tag != "body" and bool(names & _FOREIGN_NAMES))
    for kind in ("article", "main"):
        # Comments and teasers may be articles too; the longest one outside of boilerplate is the page's own.
        own = [i for i, (_, tag, _) in enumerate(elements) if tag == kind and not foreign[i]]
        at = max(own, key=lambda i: (not named[i], unlinked[i]), default=0)
        while at:
            wraps.add(at)
            at = elements[at][0]
    weights = [(WEIGHTS["base"], frozenset())]
    for i, (parent, tag, names) in enumerate(elements[1:], 1):
        before, inside = weights[parent]
        weight, inside = _element_weight(tag, names, elements[parent][2], inside, i in wraps and (tag == "form" or tag not in _BOILERPLATE_TAGS))
        weights.append((before + weight, inside))
    for block in blocks:
        block.weight, inside = weights[block.element]
        block.in_article = "article" in inside


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order; unclosed and stray tags are tolerated.

    Each part of a page is read once: where a tag does not end, quotes count no longer, and after the last ">" there are no tags.
    """
    blocks: list[Block] = []
    # Tag and number of each open element, and the number of the block-level one around it.
    open_: list[tuple[str, int, int]] = [("", 0, 0)]
    opened: Counter[str] = Counter()
    elements: list[tuple[int, str, set[str]]] = [(0, "", set())]
    current: Block | None = None
    links = at = unread = 0
    token_at, last = _TOKEN.match, page.rfind(">")
    while match := token_at(page, at) if at <= last else _TEXT.match(page, at):
        if match.group() == "<" and token_at != _LOOSE_TOKEN.match and page[at + 1 : at + 3].strip("/")[:1].isalpha():
            token_at = _LOOSE_TOKEN.match
            continue
        at = match.end()
        closing, tag = match.group(1), (match.group(2) or "").lower()
        if not tag:
            token = match.group()
            if unread or token.startswith(("<!", "<?")):
                continue
            if current is None:
                if token.isspace():
                    continue
                current = Block(open_[-1][2], open_[-1][1])
                blocks.append(current)
            text = html.unescape(token) if "&" in token else token
            current.parts.append(text)
            current.linked += len(text) if links else 0
            continue
        if tag == "br" or tag not in _INLINE:
            if tag != "br":
                current = None
            elif current:
                current.parts.append(" ")
        if tag in _VOID:
            continue
        if closing:
            if not opened[tag]:
                continue
            while True:
                name = open_.pop()[0]
                opened[name] -= 1
                links -= name == "a"
                unread -= name in _UNREAD
                if name == tag:
                    break
            continue
        if tag not in _INLINE and open_[-1][0] in ("p", tag) and open_[-1][0] in ("p", "li", "dt", "dd", "td", "th", "tr", "option"):
            opened[open_.pop()[0]] -= 1
        if match.group(3).endswith("/") and tag not in _INLINE and tag in _UNREAD:
            continue
        if tag == "body":
            while open_[-1][0] == "head":
                opened[open_.pop()[0]] -= 1
                unread -= 1
        elements.append((open_[-1][1], tag, _names(match.group(3)) if "=" in match.group(3) else set()))
        open_.append((tag, len(elements) - 1, open_[-1][2] if tag in _INLINE else len(elements) - 1))
        opened[tag] += 1
        links += tag == "a"
        unread += tag in _UNREAD
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
    _weigh(blocks, elements)
    return [b for b in blocks if b.text()]


def content_preference(block: Block) -> float:
    """How much cheaper it is to call a block content than boilerplate."""
    text = block.text()
    linked = min(1.0, block.linked / max(1, len(text)))
    links = WEIGHTS["links in article" if block.in_article else "links"]
    return block.weight + links * linked + WEIGHTS["word"] * min(text.count(" ") + 1, _TELLING_WORDS)


def minimum_cut(preference: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes lie on the content side of the cheapest cut.

    A positive preference is the capacity from the content terminal, a negative one that to the boilerplate
    terminal.  Nodes whose preference outweighs all their edges keep it in any cheapest cut; they are settled
    first, and flow is sent through the rest.
    """
    count = len(preference)
    near: list[dict[int, float]] = [{} for _ in range(count)]
    for (a, b), capacity in edges.items():
        near[a][b] = near[a].get(b, 0) + capacity
        near[b][a] = near[b].get(a, 0) + capacity
    left, label = list(preference), [False] * count
    settled, todo = [False] * count, deque(range(count))
    while todo:
        i = todo.popleft()
        if settled[i] or abs(left[i]) < sum(near[i].values()):
            continue
        settled[i], label[i] = True, left[i] > 0
        for j, capacity in near[i].items():
            left[j] += capacity if label[i] else -capacity
            del near[j][i]
            todo.append(j)
        near[i] = {}
    core = [i for i in range(count) if not settled[i]]
    if core:
        content, boilerplate = count, count + 1
        flow = {i: dict(near[i]) for i in core} | {content: {}, boilerplate: {}}
        for i in core:
            flow[i][boilerplate], flow[content][i] = max(0.0, -left[i]), max(0.0, left[i])
            flow[i][content], flow[boilerplate][i] = 0.0, 0.0
        while True:
            came, queue = {content: content}, deque([content])
            while queue and boilerplate not in came:
                i = queue.popleft()
                for j, capacity in flow[i].items():
                    if capacity > 1e-9 and j not in came:
                        came[j] = i
                        queue.append(j)
            if boilerplate not in came:
                break
            path, j = [], boilerplate
            while j != content:
                path.append((came[j], j))
                j = came[j]
            least = min(flow[a][b] for a, b in path)
            for a, b in path:
                flow[a][b] -= least
                flow[b][a] += least
        for i in core:
            label[i] = i in came
    return label


def main_text(page: str) -> str:
    """The content blocks of a page, one to a line."""
    blocks = blocks_of(page)
    edges: dict[tuple[int, int], float] = {}
    last_of: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = _NEXT_EDGE
        if block.parent in last_of:
            pair = (last_of[block.parent], i)
            edges[pair] = edges.get(pair, 0) + _PARENT_EDGE
        last_of[block.parent] = i
    keep = minimum_cut([content_preference(b) for b in blocks], edges)
    return "\n".join([b.text() for b, k in zip(blocks, keep, strict=True) if k])


def extract_main_text(pages: DataFrame, markup: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text`` (the main text of the whole page, empty if there is none) and ``n_chars`` (its code points).

    A null page counts as empty.  Existing columns of these names are replaced.
    """

    def extract(values: list[bytes]) -> list:
        texts = [main_text(v.decode("utf-8", "replace")) for v in values]
        return [texts, list(map(len, texts))]

    return with_text_columns(pages, markup, "text string, n_chars long", extract, keep)
