"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is read as a sequence of text blocks. For each block a classifier weighs evidence
from its place in the page and its wording, which gives the cost of calling it content
and the cost of calling it boilerplate. Blocks that follow each other and blocks of one
container tend to be alike, so separating them has a cost too. The labelling with the
least total cost is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.tables import read_table

PIECES = re.compile(
    r"""(?P<text>[^<]+)
    |<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|noscript|template|iframe|object|svg|select|textarea|button)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)
    |(?P<sign><)""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag ends an open element of these kinds.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}

# Evidence, positive for content. That of the container outweighs any wording and neighbours.
CONTAINER = {"article": 12.0, "main": 8.0, "h1": 2.0, "h2": 1.5, "h3": 1.5}
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?=$|[\s_-])", re.IGNORECASE)
BOILERPLATE_TAGS = frozenset("nav footer header aside form menu dialog fieldset".split())
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|popup|modal|overlay|nav\w*|"
    r"breadcrumbs?|side-?bar|footer|masthead|site-?header|comments?|comment-?list|disqus|repl(?:y|ies)|share|sharing|"
    r"related|recommend\w*|newsletter|subscribe|sign-?up|pagination|pager|complementary|contentinfo|navigation)(?=$|[\s_-])",
    re.IGNORECASE,
)
# Names that a section of an article may have for what it is about; there they are evidence like any other.
TOPIC_NAMES = re.compile(
    r"(?:^|[\s_-])(?:banner|notice|menu|social|subscription|login|search|widget|tags|copyright|legal|disclaimer)(?=$|[\s_-])",
    re.IGNORECASE,
)
# What a publishing system knows about an article, not what the element is.
SUBJECTS = re.compile(r"(?:^|(?<=\s))(?:category|tag|topic|author|format|status|type)-\S+", re.IGNORECASE)
# Final for all that is inside. The weaker sign, a name or a form around half the page, gives way to an article or main element.
BOILERPLATE, LIKELY_BOILERPLATE = -40.0, -39.0
IN_LINKS = -6.0
PER_WORD, MOST_WORDS = 0.1, 40
BIAS = -1.0
TOPIC = -0.25

# Costs of separating blocks that follow each other, and blocks of one container.
ADJACENT, SAME_CONTAINER = 0.5, 1.5


@dataclass
class Element:
    tag: str
    number: int
    evidence: float
    container: int  # number of the innermost container, this element or one around it
    at: int  # place of the innermost element that isn't inline, this one or one around it


@dataclass
class Block:
    container: int
    evidence: float
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _evidence(tag: str, attributes: str, around: float) -> float:
    """What being inside this element says, given what is around it."""
    if around <= BOILERPLATE:
        return around
    names, hidden = "", False
    if attributes.strip(" /"):
        values = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
        names = SUBJECTS.sub("", " ".join(values.get(name, "") for name in ("class", "id", "role")))
        hidden = "hidden" in values or values.get("aria-hidden", "").lower() == "true" or NOT_DISPLAYED.search(values.get("style", ""))
    content = max(around, CONTAINER.get(tag, 0.0), CONTAINER["main"] if CONTENT_NAMES.search(names) else 0.0)
    if tag in ("html", "body"):  # their names tell of the page's layout
        return content
    in_article = around >= CONTAINER["article"]
    if hidden or (tag in BOILERPLATE_TAGS and tag != "form" and not (tag == "header" and in_article)):
        return BOILERPLATE
    if tag == "form" or BOILERPLATE_NAMES.search(names):
        return BOILERPLATE if in_article else LIKELY_BOILERPLATE
    if around == LIKELY_BOILERPLATE and tag not in ("article", "main"):
        return around
    if TOPIC_NAMES.search(names) and tag not in ("article", "main"):
        return TOPIC if in_article else LIKELY_BOILERPLATE
    return around if around == TOPIC else content


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, with their evidence."""
    open_elements = [Element("", 0, 0.0, 0, 0)]
    open_tags: Counter[str] = Counter()
    block = Block(0, 0.0)
    blocks, number, links = [], 0, 0

    def next_block() -> None:
        nonlocal block
        if block.parts:
            blocks.append(block)
        block = Block(open_elements[-1].container, open_elements[-1].evidence)

    def close(at: int) -> None:
        nonlocal links
        links -= sum(e.tag == "a" for e in open_elements[at:])
        open_tags.subtract(e.tag for e in open_elements[at:])
        del open_elements[at:]

    for m in PIECES.finditer(page):
        if text := m["text"] or m["sign"]:
            text = html.unescape(text) if "&" in text else text
            block.parts.append(text)
            block.linked += len(text) if links else 0
        elif m["tag"]:
            tag = m["tag"].lower()
            if tag == "br":
                block.parts.append("\n")
                continue
            if m["close"]:
                if open_tags[tag]:
                    close(next(i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i].tag == tag))
                if tag not in INLINE:
                    next_block()
                continue
            if tag not in INLINE:
                ends = ENDS.get(tag, {"p"})
                at, i = len(open_elements), open_elements[-1].at
                while open_elements[i].tag in ends:
                    at, i = i, open_elements[i - 1].at
                close(at)
            if tag not in VOID:
                number += 1
                around, inline = open_elements[-1], tag in INLINE
                evidence = _evidence(tag, m["attributes"], around.evidence)
                container = around.container if inline or tag == "p" else number
                open_elements.append(Element(tag, number, evidence, container, around.at if inline else len(open_elements)))
                open_tags[tag] += 1
                links += tag == "a"
            if tag not in INLINE:
                next_block()
    next_block()
    for b in blocks:
        b.text = " ".join("".join(b.parts).split())
    return [b for b in blocks if b.text]


def content_cost(block: Block) -> float:
    """How much likelier a block is content than boilerplate; negative for boilerplate."""
    length = sum(map(len, block.parts))
    words = min(block.text.count(" ") + 1, MOST_WORDS)
    return BIAS + block.evidence + IN_LINKS * block.linked / length + PER_WORD * words


def minimum_cut(weights: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The labels with the least total cost: true for nodes on the content side.

    A positive weight is the cost of calling a node boilerplate, a negative one that of
    calling it content; an edge costs its capacity if it separates two nodes.
    """
    room: list[dict[int, float]] = [{} for _ in weights]
    for (a, b), capacity in edges.items():
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    excess = list(weights)
    # A node whose own weight outweighs all its edges has its label for certain; what it
    # adds to its neighbours' weights replaces its edges.
    fixed: dict[int, bool] = {}
    waiting = deque(range(len(weights)))
    while waiting:
        a = waiting.popleft()
        if a in fixed or abs(excess[a]) < sum(room[a].values()) or not excess[a]:
            continue
        fixed[a] = excess[a] > 0
        for b, capacity in room[a].items():
            del room[b][a]
            excess[b] += capacity if fixed[a] else -capacity
            waiting.append(b)
        room[a] = {}
    content: set[int] = set()
    sources = deque(a for a, x in enumerate(excess) if a not in fixed and x > 0)
    while sources:  # augment along shortest paths from content to boilerplate
        if excess[sources[0]] <= 0:
            sources.popleft()
            continue
        came = {sources[0]: sources[0]}
        waiting, end = deque(came), None
        while waiting and end is None:
            a = waiting.popleft()
            for b, capacity in room[a].items():
                if capacity > 1e-9 and b not in came and b not in content:
                    came[b] = a
                    waiting.append(b)
                    if excess[b] < 0:
                        end = b
                        break
        if end is None:  # nor does any later path lead on from here
            content.update(came)
            sources.popleft()
            continue
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        amount = min(excess[path[-1]], -excess[end], *(room[a][b] for a, b in steps))
        excess[path[-1]] -= amount
        excess[end] += amount
        for a, b in steps:
            room[a][b] -= amount
            room[b][a] += amount
    return [fixed.get(a, a in content) for a in range(len(weights))]


def main_text(page: str | None) -> str:
    """The content blocks of a page, in order, joined by one space; empty if there are none.

    Where no block is long enough to stand out, those without any sign of boilerplate are the content.
    """
    blocks = blocks_of(page or "")
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = ADJACENT
        if block.container in last:
            pair = last[block.container], i
            edges[pair] = edges.get(pair, 0.0) + SAME_CONTAINER
        last[block.container] = i
    is_content = minimum_cut([content_cost(b) for b in blocks], edges)
    if not any(is_content):
        is_content = [b.evidence >= 0 and 2 * b.linked < sum(map(len, b.parts)) for b in blocks]
    return " ".join(b.text for b, content in zip(blocks, is_content) if content)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the main text of every page.

    Needs page_id, url and html; other columns are ignored. Null and empty pages, and
    pages without content, give an empty text; repeated rows give repeated results.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(2)], pa.string())
            yield pa.record_batch([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages and its length in code points."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
