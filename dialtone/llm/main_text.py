"""The article inside an HTML page, by a minimum cut between content and boilerplate.

A page is read into blocks of text.  A linear classifier over a block's
surroundings, links and wording gives the cost of calling it content or
boilerplate.  Blocks that follow each other, and blocks in the same container,
are joined by edges whose cost is due when they are labelled differently; it
falls with the distance in the document tree.  The cheapest labelling is a
minimum cut, so a short line between paragraphs goes with them and a long one
in a menu goes with the menu.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody "
    "td tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN_TAGS = frozenset("head iframe noscript object script style svg template textarea title".split())
RAW_TAGS = frozenset("iframe noscript script style template textarea title".split())  # text up to their own end tag
PARAGRAPH_ENDS = BLOCK_TAGS - {"body", "html", "button", "option", "select"}

# What surrounding tags, roles, and words in class and id names say about a block, in log odds of being content.
TAG_COSTS = {"article": 6, "main": 4, "h1": 3, "h2": 1, "h3": 1, "h4": 1, "h5": 1, "h6": 1, "p": 1,
             "nav": -9, "footer": -9, "aside": -9, "menu": -9, "header": -5,
             "dialog": -9, "button": -9, "select": -9}
NAME_COSTS = {
    "article": 4, "content": 2, "entry": 2, "main": 2, "post": 2, "story": 2,
    "ad": -12, "ads": -12, "advert": -12, "advertisement": -12, "banner": -12, "breadcrumb": -12, "breadcrumbs": -12,
    "comment": -14, "comments": -14, "consent": -12, "cookie": -12, "cookies": -12, "disqus": -14, "footer": -12,
    "menu": -12, "modal": -12, "nav": -12, "navbar": -12, "navigation": -12, "newsletter": -12, "notice": -12, "popup": -12,
    "promo": -12, "related": -12, "replies": -14, "reply": -14, "responses": -14, "search": -12, "share": -12, "sharing": -12,
    "sidebar": -12, "social": -12, "sponsored": -12, "subscribe": -12, "toolbar": -12, "widget": -12,
}
ROLE_NAMES = {"navigation": "nav", "contentinfo": "footer", "complementary": "sidebar", "search": "search", "banner": "banner",
              "main": "main", "dialog": "modal", "alert": "notice"}
# Class names that tell how a page looks or what it is about, such as has-sidebar or comments-open, say nothing about the text inside.
STATES = frozenset("category has is no tag tagged theme with without".split()), frozenset("active closed disabled enabled off on open visible".split())
FORM = -9  # for a form, unless it encloses the article
LEFT_OVER = 0.1  # less than this share of what reads as content outside all boilerplate: some of that encloses the article
START, LINKED, LONG, SENTENCE = -1.0, -4.0, 1.5, 1.0
BESIDE, TOGETHER = 1.5, 0.5  # costs of different labels for neighbours, and for blocks of one container

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/><]*)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>|/?[a-zA-Z][^<>]*>)""", re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
QUOTED = re.compile(r"""=\s*(?:"[^"]*"|'[^']*')""")
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.I)
UNDISPLAYED = re.compile(r"""\bstyle\s*=\s*(?:"[^"]*|'[^']*)display\s*:\s*none""", re.I)
WORD = re.compile(r"[a-z]+")


@dataclass(slots=True, eq=False)
class Node:
    """`cost`: what speaks for the node and those around it; `against`: what its own tag and names say against it."""

    tag: str
    parent: "Node | None"
    depth: int
    cost: float
    linked: bool
    unseen: bool = False
    against: float = 0.0
    doubtful: "Node | None" = None  # the innermost node, itself included, that something speaks against
    form: "Node | None" = None  # the innermost form around the node, or the node itself


@dataclass(slots=True)
class Block:
    node: Node
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _said_by(name: str) -> set[str]:
    """The words of a class or id name that tell what is inside."""
    found = WORD.findall(name)
    return set() if not found or found[0] in STATES[0] or found[-1] in STATES[1] else set(found)


def _node(tag: str, attributes: str, parent: Node) -> Node:
    own = TAG_COSTS.get(tag, 0)
    names, hidden = 0, 0
    # what html and body say holds for the whole page, so it does not tell its blocks apart
    if tag not in ("html", "body") and ("=" in attributes or "hidden" in attributes):
        said = set()
        for key, value in NAMES.findall(attributes):
            value = value.strip("\"'").lower()
            said.update([ROLE_NAMES.get(value, "")] if key.lower() == "role" else chain.from_iterable(map(_said_by, value.split())))
        costs = [NAME_COSTS[n] for n in said if n in NAME_COSTS]
        if costs:
            names = min(costs) if min(costs) < 0 else max(costs)
        if HIDDEN.search(QUOTED.sub("", attributes)) or UNDISPLAYED.search(attributes):
            hidden = -14
    node = Node(tag, parent, parent.depth + 1, parent.cost + max(0, own) + max(0, names) + hidden, parent.linked or tag == "a",
                parent.unseen or tag in UNSEEN_TAGS, min(0, own) + min(0, names), parent.doubtful, parent.form)
    if node.against:
        node.doubtful = node
    if tag == "form":
        node.form = node
    return node


def blocks(page: str) -> list[Block]:
    """The page's visible blocks of text in order, each with its place in the document tree."""
    here = root = Node("", None, 0, 0.0, False)
    block, out, at, opened = Block(root), [], 0, Counter()

    def add(text: str) -> None:
        if text and not text.isspace():
            text = html.unescape(text)
            if here.linked:
                block.linked += len(text)
        block.parts.append(text)

    def close(node: Node) -> None:
        nonlocal block
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            out.append(block)
        block = Block(node)

    while found := TAG.search(page, at):
        add(page[at: found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if opened[tag]:
                while here.tag != tag:
                    opened[here.tag] -= 1
                    here = here.parent
                opened[tag] -= 1
                here = here.parent
            if tag in BLOCK_TAGS:
                close(here)
            continue
        if tag in RAW_TAGS:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in PARAGRAPH_ENDS:
            node = here if opened["p"] else root
            while node.parent and (node.tag == "p" or node.tag not in BLOCK_TAGS):
                if node.tag == "p":
                    while here is not node.parent:
                        opened[here.tag] -= 1
                        here = here.parent
                    break
                node = node.parent
        if tag == "br":
            block.parts.append(" ")
        if tag not in VOID_TAGS:
            here = _node(tag, found[3], here)
            opened[tag] += 1
        if tag in BLOCK_TAGS:
            close(here)
    add(page[at:])
    close(root)
    return [b for b in out if not b.node.unseen]


def content_cost(block: Block) -> float:
    """Log odds that a block is content, forms and doubtful nodes around it left aside."""
    n = len(block.text)
    return (START + block.node.cost + LINKED * min(1.0, block.linked / n) + LONG * min(1.0, n / 200)
            + SENTENCE * (block.text[-1] in ".!?\"'”’…"))


def _around(node: Node, kind: str) -> Iterator[Node]:
    """The forms or the doubtful nodes around a node, from the innermost on."""
    while found := getattr(node, kind):
        yield found
        node = found.parent


def _enclosing(found: list[Block], costs: list[float]) -> set[Node]:
    """Doubtful nodes that hold the article.

    Where next to nothing outside all doubtful nodes reads as content, the
    one with the most such text inside is not boilerplate after all, the outermost
    one first.  What is doubtful further inside, a menu or the comments, stays so.
    """
    cleared: set[Node] = set()
    readable = [(len(b.text), list(_around(b.node, "doubtful"))) for b, c in zip(found, costs, strict=True) if c > 0]
    every = sum(n for n, _ in readable)
    while True:
        held, free = Counter(), 0
        for n, nodes in readable:
            left = [node for node in nodes if node not in cleared]
            held.update(dict.fromkeys(left, n))
            free += 0 if left else n
        if free > LEFT_OVER * every or not held:
            return cleared
        cleared.add(max(held, key=lambda node: (held[node], -node.depth)))


def content_costs(found: list[Block]) -> list[float]:
    """Log odds that each block is content.

    A form counts against its blocks, unless it holds most of what else reads
    as content: then it encloses the article, as one around a whole page does.
    Other doubtful nodes count unless they enclose the article.
    """
    costs, held, every = [content_cost(b) for b in found], Counter(), 0
    cleared = _enclosing(found, costs)
    costs = [c + sum(d.against for d in _around(b.node, "doubtful") if d not in cleared) for b, c in zip(found, costs, strict=True)]
    for block, cost in zip(found, costs, strict=True):
        if cost > 0:
            every += len(block.text)
            held.update({f: len(block.text) for f in _around(block.node, "form")})
    return [c + FORM * sum(2 * held[f] <= every for f in _around(b.node, "form")) for b, c in zip(found, costs, strict=True)]


def _distance(a: Node, b: Node) -> int:
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def minimum_cut(terminal: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """For each node whether it stays with the source.

    A positive `terminal` capacity ties a node to the source, a negative one to
    the sink; `edges` are undirected.  Nodes tied more strongly than all their
    edges together keep that side in every minimum cut, so they are settled
    first and hand their edges on to their neighbours.  What remains is
    solved by augmenting paths, found level by level.
    """
    near: list[dict[int, float]] = [{} for _ in terminal]
    for (a, b), c in edges.items():
        near[a][b] = near[a].get(b, 0) + c
        near[b][a] = near[b].get(a, 0) + c
    pull, side = list(terminal), [None] * len(terminal)
    todo = deque(range(len(terminal)))
    while todo:
        i = todo.popleft()
        if side[i] is None and abs(pull[i]) >= sum(near[i].values()):
            side[i] = pull[i] > 0
            for j, c in near[i].items():
                del near[j][i]
                pull[j] += c if side[i] else -c
                todo.append(j)
            near[i] = {}
    rest = [i for i, s in enumerate(side) if s is None]
    source, sink = -1, -2
    flow: dict[int, dict[int, float]] = {i: dict(near[i]) for i in rest}
    flow[source], flow[sink] = {i: pull[i] for i in rest if pull[i] > 0}, {}
    for i in rest:
        flow[i][source], flow[i][sink] = 0.0, max(0.0, -pull[i])
    while rest:
        # levels by distance from the source, then as many augmenting paths along them as there are
        level, queue = {source: 0}, deque([source])
        while queue:
            i = queue.popleft()
            for j, c in flow[i].items():
                if c > 1e-9 and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if sink not in level:
            for i in rest:
                side[i] = i in level
            break
        arcs, path = {i: list(flow[i]) for i in level}, [source]
        while path:
            i = path[-1]
            if i == sink:
                steps = list(pairwise(path))
                least = min(flow[a][b] for a, b in steps)
                for a, b in steps:
                    flow[a][b] -= least
                    flow[b][a] = flow[b].get(a, 0.0) + least
                full = next(k for k, (a, b) in enumerate(steps) if flow[a][b] <= 1e-9)
                del path[full + 1:]
                continue
            while arcs[i] and not (flow[i][arcs[i][-1]] > 1e-9 and level.get(arcs[i][-1]) == level[i] + 1):
                arcs[i].pop()
            if arcs[i]:
                path.append(arcs[i][-1])
            else:
                path.pop()
                if path:
                    arcs[path[-1]].pop()
    return side


def extract(page: str) -> str:
    """The main text: its blocks, white space made single, joined by line ends."""
    found = blocks(page)
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        if i:
            edges[i - 1, i] = BESIDE / (1 + _distance(found[i - 1].node, block.node))
        container = id(block.node.parent)
        if last.get(container, i - 1) < i - 1:
            edges[last[container], i] = TOGETHER
        last[container] = i
    kept = minimum_cut(content_costs(found), edges)
    return "\n".join(b.text for b, k in zip(found, kept, strict=True) if k)


def main_texts(pages: DataFrame) -> DataFrame:
    """Per row of `pages` (page_id, url, html): page_id, url, text and n_chars.

    A null or empty page, and one without content, has an empty text.  Pages
    are read whole; repeated rows each get their text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(h or "") for h in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kept = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return kept.mapInArrow(run, "page_id long, url string, text string, n_chars long")
