"""Main text of web pages by minimum cut.

A page is cut into blocks of text.  What surrounds a block and what it is made
of says how costly it is to call it content or boilerplate.  Blocks that follow
each other or share a parent element are costly to tell apart, the more so the
closer they lie in the document tree.  The labelling with the least total cost
is a minimum cut between a content terminal and a boilerplate terminal, found
by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict, deque
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .memory import small_batches

#: Comments, raw-text elements with all they hold, declarations, and tags (name, attributes).
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|title|textarea|select|iframe)\b[^<>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^<>]*+>|<(?P<end>/?)(?P<name>[a-z][^\s/<>]*+)(?P<rest>[^<>\"']*+(?:(?:\"[^\"]*+\"|'[^']*+')[^<>\"']*+)*+)>|</?[a-z][^<>]*+>",
    re.IGNORECASE | re.DOTALL)
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
DRAWING_END = re.compile(r"</svg\s*>", re.IGNORECASE)
SPACE = re.compile(r"\s+")

#: Elements that don't end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meta link nobr q rp rt ruby s samp "
                   "small span strike strong sub sup svg time tt u var wbr "
                   # Formulas
                   "annotation annotation-xml maction math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow "
                   "ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
#: Inline elements that part the words around them.
SPACED = frozenset("br annotation annotation-xml mspace mtd mtr".split())
VOID = frozenset("area base col embed hr param source track wbr".split())
#: Elements whose start or whose parent's end closes an open one of the same name.
IMPLIED_END = frozenset("p li dt dd tr td th option".split())
#: Elements whose start closes an open paragraph, and those that a paragraph around them survives.
ENDS_PARAGRAPH = frozenset("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                           "header hgroup hr li listing main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul xmp".split())
HOLDS_PARAGRAPH = frozenset("button caption marquee object table td th".split())
#: Cost of calling a block inside such an element content (positive) or boilerplate (negative).
ELEMENT_COST = {"nav": 8, "header": 6, "footer": 8, "aside": 8, "form": 8, "button": 8, "dialog": 8, "menu": 8, "head": 20,
                "article": -5, "main": -3}
#: The same by names in an element's class, id or role.
NAME_COST = {
    8: "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs sidebar "
       "footer cookie cookies consent gdpr notice popup modal overlay newsletter subscribe subscription signup login share sharing social related "
       "recommended comment comments commentlist disqus replies reply respond widget toolbar pagination pager search complementary contentinfo masthead",
    -4: "article content post entry story main body text",
}
COST_OF_NAME = {word: cost for cost, words in NAME_COST.items() for word in words.split()}
#: Words that leave the meaning of a compound name to its other words, as in site-footer or post-comments.
PLAIN = frozenset("site page global top bottom left right primary secondary inner outer wrapper wrap container box block area bar section list item items "
                  "links link buttons button icons title header body main post posts article articles entry form".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Characters outside links from which a text can show that the form around it frames the page.
RUNNING_TEXT = 200
ADJACENT, SIBLING = 0.6, 0.8


@dataclass(slots=True)
class Block:
    """A run of text, how much of it is links, and its place in the tree: the
    numbers of the element around it and of that one's parent, how many
    elements are around it, and how many of these the block before has too."""

    text: str
    linked: int
    element: int
    parent: int
    depth: int
    shared: int
    cost: float = 0.0

    @property
    def running(self) -> int:
        """Characters outside links."""
        return max(0, len(self.text) - self.linked)


@dataclass(slots=True)
class Element:
    """An element, the number of the one around it, the open paragraph that a
    block element inside would close, and the outermost article around it."""

    name: str
    cost: float
    parent: int
    paragraph: int
    article: int


def name_cost(name: str) -> int:
    """Cost of one class, id or role.  A compound name counts if all its words
    agree: cookie-notice is boilerplate, has-sidebar and related-work are not."""
    words = [w for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if w]
    telling = [w for i, w in enumerate(words) if w not in PLAIN and not (i and w in ("content", "text"))]
    costs = {COST_OF_NAME.get(w, 0) for w in telling} or {min((COST_OF_NAME.get(w, 0) for w in words), default=0)}
    return costs.pop() if len(costs) == 1 else 0


def frames(found: list[Block], elements: list[Element]) -> set[int]:
    """Numbers of the elements that frame the page's own text, whatever their
    names say: those around a main element, those around the longest article
    if it has more text than any block outside it, and forms around navigation,
    a footer or the longest text."""
    out: set[int] = set()
    climbed: dict[bool, set[int]] = {True: set(), False: set()}

    def add_around(number: int, forms_only: bool) -> None:
        while (number := elements[number].parent) >= 0 and number not in climbed[forms_only]:
            climbed[forms_only].add(number)
            if not forms_only or elements[number].name == "form":
                out.add(number)

    articles: dict[int, int] = {}
    seen: set[int] = set()
    for block in found:
        article = elements[block.element].article
        if article >= 0:
            articles[article] = articles.get(article, 0) + block.running
        number = block.element
        while number >= 0 and number not in seen:
            seen.add(number)
            e = elements[number]
            # What lies inside an article says nothing about the page.
            if e.article in (-1, number) and e.name in ("main", "nav", "footer"):
                add_around(number, e.name != "main")
            number = e.parent
    if articles:
        own = max(articles, key=articles.__getitem__)
        if articles[own] > max((b.running for b in found if elements[b.element].article != own), default=0):
            add_around(own, False)
    longest = max(found, key=lambda b: b.running, default=None)
    if longest is not None and longest.running >= RUNNING_TEXT:
        if elements[longest.element].name == "form":
            out.add(longest.element)
        add_around(longest.element, True)
    return out


def blocks(page: str) -> list[Block]:
    """The blocks of a page in its order.  Entities are decoded and white
    space becomes one space; elements that are never closed end with their parent."""
    found: list[Block] = []
    elements = [Element("", 0.0, -1, -1, -1)]
    # Numbers of the open elements, and the places there of those of each name.
    stack, places = [0], defaultdict(list)
    parts: list[str] = []
    linked = at = 0
    # The fewest elements that were open since the last block.
    shared = 0
    in_link, drawings = False, True

    def close(place: int) -> None:
        nonlocal shared
        while len(stack) > place:
            places[elements[stack.pop()].name].pop()
        shared = min(shared, place)

    def flush() -> None:
        nonlocal linked, shared
        if parts:
            text = SPACE.sub(" ", "".join(parts)).strip()
            if text:
                found.append(Block(text, linked, stack[-1], elements[stack[-1]].parent, len(stack), shared))
                shared = len(stack)
            parts.clear()
        linked = 0

    while m := TOKEN.search(page, at):
        if m.start() > at:
            text = html.unescape(page[at : m.start()])
            parts.append(text)
            if in_link:
                linked += len(text)
        at = m.end()
        name = m["name"]
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                in_link = not m["end"]
            elif name in SPACED:
                parts.append(" ")
            elif name == "svg" and drawings and not m["end"] and not m["rest"].endswith("/"):
                # A drawing that is never closed loses its tags only.
                drawings = DRAWING_END.search(page, at)
                at = drawings.end() if drawings else at
            continue
        flush()
        if m["end"]:
            if places[name]:
                close(places[name][-1])
            continue
        if name in ENDS_PARAGRAPH and elements[stack[-1]].paragraph >= 0:
            close(places["p"][-1])
        if name in VOID or m["rest"].endswith("/") and name not in ELEMENT_COST:
            continue
        if name in IMPLIED_END and elements[stack[-1]].name == name:
            close(len(stack) - 1)
        cost = float(ELEMENT_COST.get(name, 0))
        if m["rest"] and name not in ("body", "html"):
            for kind, *names in NAMED.findall(m["rest"]):
                # A heading's id only repeats its words.
                for word in "".join(names).split() if kind.lower() != "id" or name not in HEADINGS else ():
                    own = name_cost(word)
                    cost = max(cost, own) if own > 0 else cost or own
        if name == "header" and (places["article"] or places["main"]):
            cost = 0.0
        parent, number = stack[-1], len(elements)
        paragraph = number if name == "p" else -1 if name in HOLDS_PARAGRAPH else elements[parent].paragraph
        article = elements[parent].article
        if article < 0 and name == "article" and cost < 0:
            article = number
        elements.append(Element(name, cost, parent, paragraph, article))
        places[name].append(len(stack))
        stack.append(number)
    if at < len(page):
        parts.append(html.unescape(page[at:]))
    flush()
    framing = frames(found, elements)
    # What is inside boilerplate is boilerplate too, unless that only frames the page.
    worst, best = [0.0], [0.0]
    for number, e in enumerate(elements[1:], 1):
        cost = e.cost if e.cost < 0 or number not in framing else 0.0
        worst.append(max(worst[e.parent], cost))
        best.append(min(best[e.parent], cost))
    for block in found:
        block.cost = worst[block.element] or best[block.element]
    return found


def content_cost(block: Block) -> float:
    """How much more it costs to call a block content than boilerplate.  Long
    text outside links counts against what the elements around it say."""
    links = block.linked / max(1, len(block.text))
    length = min(len(block.text), 400) / 400
    around = max(block.cost - min(block.running, 600) / 100, 0.0) if block.cost > 0 else block.cost
    return around + (3.0 * links if links > 0.5 else 0.0) - 0.5 - length


def edges(found: list[Block]) -> list[tuple[int, int, float]]:
    """Costs of telling blocks apart: between neighbours by how much of their
    tree paths they share, and between each block and the next in its parent."""
    out, last = [], {}
    for i, block in enumerate(found):
        if i:
            out.append((i - 1, i, ADJACENT * block.shared / max(found[i - 1].depth, block.depth)))
        parent = max(block.parent, 0)
        if last.get(parent, i - 1) != i - 1:
            out.append((last[parent], i, SIBLING))
        last[parent] = i
    return out


def cheapest_labels(costs: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """Which blocks are content in a labelling of least cost.

    A block whose own cost outweighs all its links has the same label in every
    such labelling; it is fixed, and its links become costs of its neighbours.
    What remains is cut by maximum flow: each block that would rather be content
    sends its cost along shortest paths to blocks that would rather not.  Where
    no path is left, all that it still reaches is content, and no later path
    leads there.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, w in links:
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + w
    costs, label = list(costs), [None] * len(costs)
    todo = list(range(len(costs)))
    while todo:
        i = todo.pop()
        if label[i] is None and abs(costs[i]) >= sum(near[i].values()):
            label[i] = costs[i] < 0
            for j, w in near[i].items():
                costs[j] += -w if label[i] else w
                del near[j][i]
                todo.append(j)
            near[i] = {}
    room = [dict(n) for n in near]
    for start in [i for i, x in enumerate(label) if x is None and costs[i] < 0]:
        while label[start] is None and costs[start] < -1e-9:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                a = queue.popleft()
                for b, r in room[a].items():
                    if r > 1e-9 and b not in came and label[b] is None:
                        came[b] = a
                        if costs[b] > 1e-9:
                            end = b
                            break
                        queue.append(b)
            if end is None:
                for i in came:
                    label[i] = True
                break
            path, b = [], end
            while b != start:
                path.append((came[b], b))
                b = came[b]
            flow = min(-costs[start], costs[end], *(room[a][b] for a, b in path))
            costs[start] += flow
            costs[end] -= flow
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
    return [bool(x) for x in label]


def main_text(page: str) -> str:
    """The page's content blocks, joined by one space."""
    found = blocks(page)
    kept = cheapest_labels([content_cost(b) for b in found], edges(found))
    return " ".join(b.text for b, keep in zip(found, kept) if keep)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` without ``html_col`` and with its main text in ``text_col``,
    which replaces a column of that name.  Null and empty pages, and pages
    without content, have an empty text.  Repeated rows stay."""
    run = F.pandas_udf(lambda pages: pages.map(main_text).astype(object), "string")
    found = run(F.coalesce(html_col, F.lit("")))
    return small_batches(pages).withColumn("_text", found).drop(html_col, text_col).withColumnRenamed("_text", text_col)
