"""The main text of web pages by minimum cut.

A page is a row of text blocks. A classifier prices each block as content and
as boilerplate from its tags, names, links and length. Blocks next to each
other, and blocks under the same element, pay for being labelled differently,
so a short paragraph goes with the long ones around it. The cheapest labelling
is a minimum cut between two terminals, found by maximum flow.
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

from tallybook.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside form button dialog menu head".split())
CONTENT_TAGS = frozenset("article main".split())
# Words in a class, id or role that name a part around the article.
COMMENT_NAMES = frozenset("comment comments disqus reply replies respond".split())
BOILERPLATE_NAMES = COMMENT_NAMES | frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie cookies copyright disclaimer footer gdpr header
    login masthead menu modal nav navbar navigation newsletter notice notices notification pagination popup promo promotion reader related
    search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split()
)

# Prices in the classifier: evidence for content is positive.
PRIOR = 0.3
IN_CONTENT = 3.0
IN_BOILERPLATE = -9.0
ALL_LINKS = -2.0
PER_WORD, MOST_WORDS = 0.04, 50
NEXT_BLOCK = 0.3
SAME_PARENT = 0.6
#: Capacities below this are rounding errors.
EXACT = 1e-9


@dataclass
class Block:
    """A run of text between block-level tags. Blocks of the same ``around``
    stand in elements next to each other, such as the paragraphs of a section."""

    around: int
    in_content: bool
    in_boilerplate: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


@dataclass(frozen=True)
class Element:
    """An open element, with what it takes over from those around it."""

    tag: str = ""
    number: int = 0
    around: int = 0
    in_content: bool = False
    #: In a part that is never the article: by its tag, hidden, or comments.
    never: bool = False
    #: In a part whose name speaks against it.
    named: bool = False

    def inner(self, tag: str, attributes: str, number: int) -> Element:
        """The element that opens inside this one.

        A header inside an article holds its title. Names on the page's body,
        on an article and on what holds an article speak of the layout or the
        subject, so they don't count there; those of comments do.
        """
        never = self.never or tag in BOILERPLATE_TAGS and not (self.in_content and tag == "header")
        words: set[str] = set()
        for m in ATTRIBUTE.finditer(attributes):
            name, value = m[1].lower(), m[2] or m[3] or m[4] or ""
            if name == "hidden" or name == "aria-hidden" and value == "true":
                never = True
            elif name in ("class", "id", "role"):
                words.update(x.lower() for x in NAME_PART.findall(value))
        if tag in ("html", "body"):
            words.clear()
        never = never or not COMMENT_NAMES.isdisjoint(words)
        named = tag not in CONTENT_TAGS and (self.named or not BOILERPLATE_NAMES.isdisjoint(words))
        own = (self.number, self.around) if tag in INLINE else (number, self.number)
        return Element(tag, *own, self.in_content or tag in CONTENT_TAGS, never, named)


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order. Unclosed elements end with the
    element around them; a paragraph ends where the next one starts."""
    stack, open_tags = [Element()], Counter()
    found: list[Block] = []
    fresh, number, at = True, 0, 0

    def text(part: str) -> None:
        nonlocal fresh
        if fresh:
            if not part.strip():
                return
            of = stack[-1]
            found.append(Block(of.around, of.in_content, of.never or of.named))
            fresh = False
        found[-1].parts.append(part)
        if open_tags["a"]:
            found[-1].linked += len(part)

    def close(tag: str) -> None:
        while open_tags[tag]:
            last = stack.pop().tag
            open_tags[last] -= 1
            if last == tag:
                break

    for m in TOKEN.finditer(page):
        if m.start() > at:
            text(page[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag not in INLINE:
            fresh = True
        if m[2]:
            close(tag)
        elif tag not in VOID:
            if tag == "p" and any(x.tag == "p" for x in stack[-3:]):
                close("p")
            number += 1
            stack.append(stack[-1].inner(tag, m[4], number))
            open_tags[tag] += 1
    if at < len(page):
        text(page[at:])
    return found


def evidence(block: Block, text: str) -> float:
    """How much the classifier takes a block for content."""
    score = PRIOR + PER_WORD * min(MOST_WORDS, text.count(" ") + 1)
    score += ALL_LINKS * min(1.0, block.linked / max(1, len(text)))
    return score + IN_CONTENT * block.in_content + IN_BOILERPLATE * block.in_boilerplate


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source. A positive gain is the capacity from
    the source, a negative one that to the sink; edges hold in both ways.

    A node whose gain outweighs all its edges is settled at once, and its edges
    become gains of its neighbours. Only the nodes left, short runs on most
    pages, take part in the flow.
    """
    gains = list(gains)
    room: list[dict[int, float]] = [{} for _ in gains]
    for a, b, cost in edges:
        room[a][b] = room[b][a] = room[a].get(b, 0.0) + cost
    with_source: list[bool | None] = [None] * len(gains)
    work = list(range(len(gains)))
    while work:
        node = work.pop()
        if with_source[node] is not None or abs(gains[node]) < sum(room[node].values()):
            continue
        with_source[node] = gains[node] > 0
        for other, cost in room[node].items():
            gains[other] += cost if gains[node] > 0 else -cost
            del room[other][node]
            work.append(other)
        room[node] = {}

    # Each source node sends its gain to the nearest nodes that lead to the sink.
    for start in range(len(gains)):
        while with_source[start] is None and gains[start] > EXACT:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for other, left in room[node].items():
                    if left > EXACT and other not in came and with_source[other] is None:
                        came[other] = node
                        queue.append(other)
                        if gains[other] < -EXACT:
                            end = other
                            break
            if end is None:  # nothing reached from here leads to the sink
                for node in came:
                    with_source[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path, strict=False))
            flow = min(gains[start], -gains[end], *(room[a][b] for a, b in steps))
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
            gains[start] -= flow
            gains[end] += flow
    return [bool(x) for x in with_source]


def main_text(page: str) -> str:
    """The text of the blocks labelled as content, joined by one space."""
    found = [(b, t) for b in blocks_of(page) if (t := b.text)]
    if not found:
        return ""
    gains = [evidence(b, t) for b, t in found]
    edges = [(i - 1, i, NEXT_BLOCK) for i in range(1, len(found))]
    last: dict[int, int] = {}
    for i, (b, _) in enumerate(found):
        if b.around in last:
            edges.append((last[b.around], i, SAME_PARENT))
        last[b.around] = i
    return " ".join(t for (_, t), keep in zip(found, minimum_cut(gains, edges), strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars. Null and empty pages,
    and pages of boilerplate only, have an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p) if p else "" for p in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    plain = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return plain.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main texts of the pages table."""
    return extract_main_text(read_table(spark, root, "pages"))
