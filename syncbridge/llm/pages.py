"""Main text of web pages by wrapper induction.

Pages of one host come from one template. Each page is aligned with a reference
page of its host by simple tree matching, which finds the largest set of nodes
that pair up in order below pairs of the same tag. A node whose text is the same on
nearly all pages belongs to the template, the others are slots with content. Comments,
notices and adverts vary as well and are told by their names. Other names that say what a
part is for decide where the template can't, as on a host's only page.
"""

from __future__ import annotations

import pickle
import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = frozenset("head title script style noscript template form nav footer aside button select textarea iframe svg canvas object dialog menu".split())
HIDDEN_BLOCKS = frozenset("form nav footer aside dialog menu".split())
IN_HEAD = frozenset("title script style noscript template meta link base".split())
# Parts that are probably no content by their class, id or role.
HIDDEN_NAMES = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|"
                          r"cookies?|consent|notice|newsletter|subscribe|popup|modal|comments?|replies|related|share|social|"
                          r"navigation|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
# Parts that are no content however much their text varies from page to page.
SURE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsored|sidebar|cookies?|consent|notice|newsletter|related)(?:$|[\s_-])", re.I)
# Reader comments and parts of them, but no element that only says whether it has some.
COMMENT_NAMES = re.compile(r"(?:^|\s)(?!(?:has|no|with|show|hide|allow)[_-])(?:[\w-]*[_-])?(?:comments?|replies)"
                           r"(?:[_-](?:area|body|box|container|content|item|list|section|text|thread|wrap\w*|\d+))*(?=$|\s)", re.I)
BLOCKS = frozenset("html body main article section div header p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
                   "blockquote pre figure figcaption address hr details summary fieldset center".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element of the second kind ends where one of the first begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}

# Elements that can hold the content of a page; the first four do, whatever their name.
CONTENT = ("html", "body", "main", "article", "section", "div")
# A template text stands on nine tenths of a host's pages. Where fewer pages than this
# vote, they may be copies of one another, so the block with most of the text is content.
TEMPLATE_SHARE = 0.9
MIN_PAGES = 10
# Reference pages are sent to every executor up to this size in all; beyond it the pages are joined by host.
BROADCAST_BYTES = 64 << 20
# The parts that tell one layout of a host from another.
LAYOUT = r"<(main|article|aside|section|nav|header|footer)\b"


class Node:
    """An element: its tag, its child elements, and its text in pieces, which the children split.

    ``named`` says how surely its name is one of a part without content, ``hidden`` that
    it never has any; ``inner`` counts open elements of the same tag that have no node.
    ``size`` counts the nodes of its tree, and trees of equal ``shape`` have the same tags throughout.
    """

    __slots__ = ("tag", "children", "texts", "order", "named", "hidden", "inner", "size", "shape")

    def __init__(self, tag: str, named: int = 0, hidden: bool = False):
        self.tag, self.children, self.texts, self.order = tag, [], [], -1
        self.named, self.hidden, self.inner = named, hidden, 0

    def measure(self) -> None:
        self.size = 1 + sum([child.size for child in self.children])
        self.shape = hash((self.tag, *[child.shape for child in self.children]))


HINTED, SURE, COMMENT = 1, 2, 3


def _named(value: str) -> int:
    """What a class, id or role says of a part: 0 if nothing."""
    if COMMENT_NAMES.search(value):
        return COMMENT
    return (SURE if SURE_NAMES.search(value) else HINTED) if HIDDEN_NAMES.search(value) else 0


class _Builder(HTMLParser):
    """Builds the tree of block elements and named ones; other inline elements only add text to the block around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]

    def updatepos(self, i, j):
        """Line numbers aren't needed, and counting them takes time."""
        return j

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close("head")
        if tag in BLOCKS or tag in HIDDEN_BLOCKS:
            self._end(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in EMPTY or tag == "html":
            return
        hidden = tag in HIDDEN or tag == "header" and not any(node.tag in ("article", "main") for node in self.open)
        named = max((_named(value) for name, value in attrs if name in ("class", "id", "role") and value), default=0)
        if hidden or named or tag in BLOCKS:
            node = Node(tag, named, hidden)
            if not hidden or tag in BLOCKS or tag in HIDDEN_BLOCKS:
                self.open[-1].children.append(node)  # the text around it stays apart
            self.open.append(node)
        else:
            for node in reversed(self.open):
                if node.tag == tag:
                    node.inner += 1
                if node.tag in BLOCKS:
                    break

    def _close(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                if self.open[i].inner:
                    self.open[i].inner -= 1
                else:
                    del self.open[i:]
                break
            if tag not in BLOCKS and tag not in HIDDEN and self.open[i].tag in BLOCKS:
                break

    def _end(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == "p":
                del self.open[i:]
            elif self.open[i].tag not in BLOCKS and not self.open[i].hidden:
                continue
            break
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in ENDS.get(tag, ()):
                del self.open[i:]
                break
            if self.open[i].tag in HOLDERS.get(tag, BLOCKS):
                break

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self._close("head")
        node = self.open[-1]
        if not node.texts or node.texts[-1][0] != len(node.children):
            node.texts.append((len(node.children), []))
        node.texts[-1][1].append(data)


def parse(html: str) -> Node:
    """The tree of a page, nodes numbered in page order; markup that isn't closed ends where its parent does."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    todo, number, nodes = [builder.root], 0, []
    while todo:
        node = todo.pop()
        nodes.append(node)
        node.order, number = number, number + 1
        if node.hidden:
            node.tag, node.children, node.texts = "hidden", [], []
        node.texts = [(at, " ".join("".join(parts).split())) for at, parts in node.texts]
        todo += reversed(node.children)
    for node in reversed(nodes):
        node.measure()
    return builder.root


def packed(page: Node) -> bytes:
    """A tree as bytes, so that pages are parsed only once."""
    todo, nodes = [page], []
    while todo:
        node = todo.pop()
        nodes.append((node.tag, node.named, len(node.children), node.texts))
        todo += reversed(node.children)
    data = pickle.dumps(nodes)
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> Node:
    """The tree that :func:`packed` was given."""
    nodes = pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True))
    done: list[Node] = []
    for order in range(len(nodes) - 1, -1, -1):  # so the children of a node are complete before it
        tag, named, count, texts = nodes[order]
        node = Node(tag, named)
        node.order, node.texts = order, texts
        node.children = done[:-count - 1:-1]
        del done[len(done) - count:]
        node.measure()
        done.append(node)
    return done[0]


def _matching(a: Node, b: Node, known: dict):
    """Find the largest matching of two trees of one tag: yields pairs of children to get their weight, returns its own.

    It depends on the shapes of the trees alone, so ``known`` gets by both shapes the
    weight and the places of the children that pair up. Children of equal shape at
    both ends pair up in every largest matching. The others are all compared with each other.
    """
    left, right = a.children, b.children
    ends = min(len(left), len(right))
    begin = next((i for i in range(ends) if left[i].shape != right[i].shape), ends)
    end = next((i for i in range(ends - begin) if left[-1 - i].shape != right[-1 - i].shape), ends - begin)
    chosen = [(i, i) for i in range(begin)] + [(len(left) - 1 - i, len(right) - 1 - i) for i in range(end)]
    weight = 1 + sum(left[i].size for i, _ in chosen)
    left, right = left[begin:len(left) - end], right[begin:len(right) - end]
    if left and right:
        kinds = {node.shape: node for node in right}
        numbers = {shape: i for i, shape in enumerate(kinds)}
        columns = np.array([numbers[node.shape] for node in right])
        weights: dict[int, np.ndarray] = {}
        above, steps = np.zeros(len(right) + 1, np.int64), []
        for x in left:
            if x.shape not in weights:
                own = []
                for y in kinds.values():
                    own.append(x.size if x.shape == y.shape else 0 if x.tag != y.tag else
                               known[x.shape, y.shape][0] if (x.shape, y.shape) in known else (yield x, y))
                weights[x.shape] = np.array(own)[columns]
            row = np.maximum(above, np.concatenate(([0], above[:-1] + weights[x.shape])))
            row = np.maximum.accumulate(row)
            # Two bits a pair are enough to find the way back.
            steps.append((np.packbits(row == above), np.packbits(row[1:] == row[:-1])))
            above = row
        weight += int(above[-1])
        i, j = len(left), len(right)
        while i and j:
            up, back = steps[i - 1]
            if up[j >> 3] >> (7 - (j & 7)) & 1:
                i -= 1
            elif back[(j - 1) >> 3] >> (7 - ((j - 1) & 7)) & 1:
                j -= 1
            else:
                i, j = i - 1, j - 1
                chosen.append((begin + i, begin + j))
    known[a.shape, b.shape] = weight, chosen
    return weight


def matched(a: Node, b: Node) -> tuple[int, dict]:
    """Size of the largest matching of two trees, and by shapes the matching of each pair of trees looked at."""
    if a.tag != b.tag:
        return 0, {}
    known: dict = {}
    open_pairs, weight = [_matching(a, b, known)], None
    while open_pairs:  # instead of recursion, since pages can be nested thousands of levels deep
        try:
            x, y = open_pairs[-1].send(weight)
            open_pairs.append(_matching(x, y, known))
            weight = None
        except StopIteration as done:
            open_pairs.pop()
            weight = done.value
    return weight, known


def aligned(reference: Node, page: Node) -> list[tuple[Node, Node]]:
    """Pairs of nodes of two pages that take the same place in their template."""
    _, known = matched(reference, page)
    todo, found = [(reference, page)], []
    while todo:
        a, b = todo.pop()
        found.append((a, b))
        if a.shape == b.shape:
            todo += zip(a.children, b.children)
        else:
            todo += [(a.children[i], b.children[j]) for i, j in known[a.shape, b.shape][1]]
    return found


def _is_comment(node: Node) -> bool:
    return node.named == COMMENT and node.tag not in CONTENT[:3]


def _main_block(page: Node) -> set[int]:
    """The smallest element that holds more than half of the text of the page, comments left out, and the elements around it."""
    nodes, todo = [], [page]
    while todo:
        nodes.append(todo.pop())
        todo += nodes[-1].children
    size: dict = {}
    for node in reversed(nodes):
        size[node.order] = 0 if _is_comment(node) else sum(len(text) for _, text in node.texts) + sum(size[child.order] for child in node.children)
    path, node = {page.order}, page
    while node := next((child for child in node.children if child.tag in CONTENT and 2 * size[child.order] > size[page.order]), None):
        path.add(node.order)
    return path


def without_content(page: Node, pairs: list[tuple[Node, Node]] = (), votes: dict[int, int] | None = None) -> frozenset[int]:
    """Nodes whose text is no content.

    ``votes`` has, by node of the reference, 0 if its text varies, 1 if it is constant
    on few pages and 2 if on many. Comments, notices, adverts and the like go by their name,
    whatever the vote; other names count where there is no vote. The main block never goes.
    """
    known = {b.order: votes[a.order] if _text(a) == _text(b) else 0 for a, b in pairs if a.order in votes}
    main, dropped = _main_block(page), set()
    todo = [(page, 0, False)]
    while todo:
        node, named, inside = todo.pop()
        if _is_comment(node) or node.tag not in CONTENT[:4] and node.order not in main:
            named = max(named, node.named)
        inside = inside or node.order in main and not any(child.order in main for child in node.children)
        vote = known.get(node.order)
        if named >= SURE or (named if vote is None else vote == 2 or vote == 1 and (named or not inside)):
            dropped.add(node.order)
        todo += [(child, named, inside) for child in node.children]
    return frozenset(dropped)


def main_text(page: Node, template: frozenset[int] = frozenset()) -> str:
    """Texts of all blocks outside of the template, in page order; within the article if the page marks one."""
    todo, holders = [page], {"article": [], "main": []}
    while todo:
        node = todo.pop()
        if node.tag in holders and not _is_comment(node):
            holders[node.tag].append(node)
        elif not _is_comment(node):
            todo += reversed(node.children)
    blocks: dict[tuple[int, int], list[str]] = {}  # by the element and the number of blocks in it before the text

    def walk(tops: list[Node]) -> None:
        stack: list = [(top, None) for top in reversed(tops)]
        while stack:
            item, block = stack.pop()
            if isinstance(item, str):
                blocks.setdefault(block, []).append(item)
                continue
            places = [block if block and item.tag not in BLOCKS else (item.order, 0)]
            for i, child in enumerate(item.children, 1):
                places.append(places[-1] if child.tag not in BLOCKS and child.tag != "hidden" else (item.order, i))
            own = {} if item.order in template else dict(item.texts)
            for i in range(len(item.children), -1, -1):
                if i < len(item.children):
                    stack.append((item.children[i], places[i]))
                if own.get(i):
                    stack.append((own[i], places[i]))

    walk(holders["article"] or holders["main"] or [page])
    return "\n\n".join(map(" ".join, blocks.values()))


def _text(node: Node) -> str:
    return "\n".join(text for _, text in node.texts if text)


def main_texts(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: id, url, ``text`` and its length ``n_chars``.

    Pages of a host that are built of the same parts have one layout. Its reference is
    the page with the smallest id that isn't empty; every other page of the layout votes
    on which of its texts are constant. Copies of the reference don't vote. A null or
    empty page has an empty text; pages without a url form a host.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    parts = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(html_col, F.lit(""))), F.lit(LAYOUT), F.lit(1)))
    # The layout is part of the name of the host from here on.
    given = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.concat_ws(" ", host, F.array_join(parts, " ")).alias("host"),
                         F.xxhash64(html_col).alias("mark"), (F.trim(F.coalesce(html_col, F.lit(""))) == "").alias("blank"), F.col(html_col).alias("page"))

    def read(batches):
        for batch in batches:
            trees = pa.array([packed(parse(html.as_py() or "")) for html in batch.column("page")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], trees], names=batch.schema.names)

    rows = given.mapInArrow(read, given.withColumn("page", F.lit(b"")).schema).checkpoint()
    references = (rows.where("not blank").groupBy("host").agg(F.min(F.struct("id", "mark", "page")).alias("first"))
                  .select("host", F.col("first.page").alias("reference"), F.col("first.mark").alias("first")).checkpoint())
    small = (references.agg(F.sum(F.octet_length("reference") + F.octet_length("host") + 64)).first()[0] or 0) <= BROADCAST_BYTES

    def sent(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if small else table

    paired = rows.join(sent(references), "host")

    def vote(batches):
        parsed: dict = {}
        for batch in batches:
            hosts, nodes, same = [], [], []
            for host, page, reference in zip(*(column.to_pylist() for column in batch.columns)):
                if parsed.get("of") != reference:
                    parsed = {"of": reference, "tree": unpacked(reference)}
                for a, b in aligned(parsed["tree"], unpacked(page)):
                    if text := _text(a):
                        hosts.append(host)
                        nodes.append(a.order)
                        same.append(text == _text(b))
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(nodes, pa.int32()), pa.array(same, pa.bool_())], names=["host", "node", "same"])

    votes = (paired.where("mark != first").select("host", "page", "reference").mapInArrow(vote, "host string, node int, same boolean")
             .groupBy("host", "node").agg(F.count("*").alias("pages"), F.count_if("same").alias("same"))
             .withColumn("vote", F.when(F.col("same") < TEMPLATE_SHARE * F.col("pages"), 0).when(F.col("pages") < MIN_PAGES, 1).otherwise(2)))
    # A node and its vote go into one number.
    templates = references.join(votes.groupBy("host").agg(F.collect_list(F.col("node") * 3 + F.col("vote")).alias("nodes")), "host", "left")

    def extract(batches):
        parsed: dict = {}
        for batch in batches:
            texts = []
            for data, reference, nodes in zip(*(batch.column(name).to_pylist() for name in ("page", "reference", "nodes"))):
                page, pairs = unpacked(data), ()
                if nodes:
                    if parsed.get("of") != (reference, nodes):
                        parsed = {"of": (reference, nodes), "tree": unpacked(reference), "votes": {node // 3: node % 3 for node in nodes}}
                    pairs = aligned(parsed["tree"], page)
                texts.append(main_text(page, without_content(page, pairs, parsed.get("votes"))))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])

    schema = rows.select("id", "url", F.lit("").alias("text")).schema
    wanted = rows.join(sent(templates), "host", "left").select(
        "id", "url", "page", F.when(F.col("nodes").isNotNull(), F.col("reference")).alias("reference"), "nodes")
    return (wanted.mapInArrow(extract, schema)
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("bigint").alias("n_chars")))
