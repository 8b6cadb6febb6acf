"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

# Elements whose content is never text of the page.
SKIPPED = frozenset("head script style noscript template svg math iframe object canvas audio video "
                    "select button textarea datalist".split())
# Those of them whose content is no markup: without a closing tag they reach to the page's end.
RAW = frozenset("script style noscript iframe textarea".split())
# Elements that hold something beside the article.
ASIDE = frozenset("nav footer aside form dialog menu".split())
# Words in class, id or role that name such a part.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo nav navbar "
    "navigation menu sidebar footer breadcrumb breadcrumbs comment comments disqus cookie cookies "
    "consent notice notices alert popup modal newsletter subscribe signup login search share "
    "sharing social related recommended widget toolbar masthead complementary contentinfo "
    "header form pagination pager copyright legal gdpr".split())
# Those of them that may as well name a part of the article, such as "share-price" or "legal-history":
# inside an article they count only for parts made of links.
LOOSE_NAMES = frozenset("search share sharing social related header form copyright legal toolbar widget".split())
# Names of readers' comments.
_REPLIES = re.compile(r"(?i)comment|repl(?:y|ies)|respon[ds]|discussion|feedback|talkback")
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 "
    "h4 h5 h6 header hgroup hr html li main ol p pre section summary table tbody td tfoot th thead "
    "tr ul br caption legend".split()) | ASIDE
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an equal or listed opening tag closes without a closing tag of their own.
CLOSES = {tag: frozenset(shut.split()) for tag, shut in {
    "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th",
    "option": "option"}.items()}
CLOSES |= {tag: frozenset(["p"]) for tag in BLOCKS - {"br", "li", "dt", "dd", "tr", "td", "th"}}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)"
    r"(?P<attrs>(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*>?", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")


class _Node:
    """An element: its place in the page's pieces of text and its counts."""

    __slots__ = ("tag", "parent", "first", "last", "aside", "named", "loose", "linked", "inside", "chars",
                 "tags", "links", "link_tags", "density", "sum")

    def __init__(self, tag: str, parent: _Node | None, first: int, aside: bool = False,
                 named: bool = False, loose: bool = False):
        self.tag, self.parent, self.first, self.last = tag, parent, first, first
        self.aside, self.named, self.loose = aside, named, loose
        self.linked = tag == "a" or bool(parent and parent.linked)
        self.inside = tag in ("article", "main") or bool(parent and parent.inside)
        self.chars = self.tags = self.links = self.link_tags = 0
        self.density = self.sum = 0.0


def _parse(html: str) -> tuple[list[_Node], list[str | None], list[_Node]]:
    """The page's elements in page order, its pieces of text, and each piece's element.

    A None piece is a block boundary.
    """
    root = node = _Node("html", None, 0)
    nodes, pieces, owners = [root], [], []
    at, size = 0, len(html)
    opened, unclosed = Counter(), set()  # open elements by tag; tags that no closing tag follows

    def text(piece: str) -> None:
        if piece:
            pieces.append(unescape(piece) if "&" in piece else piece)
            owners.append(node)

    def brk() -> None:
        pieces.append(None)
        owners.append(node)

    while at < size:
        found = _TOKEN.search(html, at)
        if not found:
            text(html[at:])
            break
        text(html[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            brk()
        if found["end"]:
            while opened[tag]:  # else a closing tag without its opening
                done, node = node, node.parent
                done.last = len(pieces)
                opened[done.tag] -= 1
                if done.tag == tag:
                    break
            continue
        if tag in SKIPPED:
            if tag in ("svg", "math") and found["attrs"].endswith("/"):
                continue
            shut = tag not in unclosed and re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            if not shut:
                unclosed.add(tag)
            if shut:
                at = shut.end()
            elif tag in RAW:
                at = size
            continue
        shuts = CLOSES.get(tag, ())
        while node.tag in shuts:
            node.last = len(pieces)
            opened[node.tag] -= 1
            node = node.parent
        names = " ".join(_NAMES.findall(found["attrs"])).lower() if found["attrs"] else ""
        told = ASIDE_NAMES.intersection(_WORD.findall(names)) if names and tag != "body" else ()
        replies = bool(names and tag not in ("body", "article", "main") and _REPLIES.search(names))
        named = tag == "form" or bool(told) or replies
        loose = tag != "form" and not replies and LOOSE_NAMES.issuperset(told)
        aside = tag in ASIDE and tag != "form"
        if tag == "header" and not aside:  # a header is the article's own only inside it
            aside = not node.inside
        child = _Node(tag, node, len(pieces), aside, named, loose)
        nodes.append(child)
        if tag in VOID or found["attrs"].endswith("/") and tag not in BLOCKS:
            continue
        node = child
        opened[tag] += 1
    while node:
        node.last = len(pieces)
        node = node.parent
    return nodes, pieces, owners


def _mark_asides(nodes: list[_Node], pieces: list[str | None], owners: list[_Node]) -> None:
    """Sets ``aside`` for all that lies in an aside by tag, or by name without the page's text.

    A name may also be that of a frame around the article, such as "content-sidebar-wrap". So an
    element with most of the text outside links is no aside by name; on a page with article or
    main elements, only the text in them counts. Inside an article, a loose name counts only for a
    part with at least as much text in links as outside.
    """
    for node in nodes:
        node.aside = node.aside or bool(node.parent and node.parent.aside)
    every = [len("".join(piece.split())) if piece and not owner.aside else 0 for piece, owner in zip(pieces, owners)]
    sizes = [0 if owner.linked else size for size, owner in zip(every, owners)]
    articles = [size if owner.inside else 0 for size, owner in zip(sizes, owners)]
    upto = [0, *accumulate(articles if any(articles) else sizes)]
    plain, whole = [0, *accumulate(sizes)], [0, *accumulate(every)]
    within = lambda sums, node: sums[node.last] - sums[node.first]
    for node in nodes:
        told = node.named and 2 * within(upto, node) <= upto[-1]
        if told and node.loose and node.parent and node.parent.inside:
            told = 2 * within(plain, node) <= within(whole, node)
        node.aside = node.aside or bool(node.parent and node.parent.aside) or told


def main_text(html: str | None) -> str:
    """The article of one page, one line per block; "" if the page has no text.

    Every element gets its characters per tag, adjusted for links: text inside links counts
    against it. An element's density sum is that of its children together; the element with
    the greatest sum holds the article. The threshold is the least density on the path from
    there up to the body: parts of the chosen element below it are dropped if most of their
    text is links and no article element holds them, and blocks outside it that reach it are kept, as are headings beside the
    path. Parts that say by tag, class, id or role that they are menus, notices, adverts, forms
    or comments take no part; a class, id, role or form tag says nothing on an element with most
    of the page's text. White space inside a block becomes one space.
    """
    nodes, pieces, owners = _parse(html or "")
    _mark_asides(nodes, pieces, owners)
    for piece, owner in zip(pieces, owners):
        if piece and not owner.aside:
            owner.chars += (n := len("".join(piece.split())))
            owner.links += n * owner.linked
    for node in reversed(nodes):
        if node.parent and not node.aside:
            up = node.parent
            up.chars += node.chars
            up.links += node.links
            up.tags += node.tags + 1
            up.link_tags += node.link_tags + (node.tag == "a")
        plain = node.chars - node.links
        node.density = plain / max(1, node.tags) * (plain / node.chars) if node.chars else 0.0
        if node.parent and not node.aside:
            node.parent.sum += node.density
    whole = [n for n in nodes if not n.aside]
    best = max(whole, key=lambda n: n.sum)
    if not best.chars:
        return ""
    path, least = [best], best.density
    while path[-1].parent:
        path.append(path[-1].parent)
        least = min(least, path[-1].density)
    # The text of the chosen element's siblings in one article belongs to it.
    whole = next((n for n in path if n.tag in ("article", "main")), None)
    if not whole:
        body = next((n for n in path if n.tag == "body"), path[-1])
        whole = body if best.chars < 0.5 * body.chars else best
    frames = set(path[path.index(whole) + 1:])
    kept = {None: False}
    for node in nodes:
        up = node.parent
        if node.aside or (node.tag in BLOCKS and node.density < least and node.links > 0.5 * node.chars
                          and not node.inside):
            kept[node] = False
        elif node is whole or kept[up]:
            kept[node] = True
        elif node in frames or node.tag not in BLOCKS:
            kept[node] = False
        else:
            kept[node] = node.density >= least or node.tag in HEADINGS and up in frames

    lines, block = [], []
    for piece, owner in zip([*pieces, None], [*owners, whole]):
        if piece is not None:
            if not owner.aside:
                block.append((piece, owner))
            continue
        if block and not kept[block[0][1]]:  # text beside other blocks counts as a block of its own
            plain, links = (sum(len("".join(p.split())) for p, o in block if o.linked == link)
                            for link in (False, True))
            if not plain or plain * plain / (plain + links) < least:
                block = []
        lines.append(" ".join("".join(p for p, _ in block).split()))
        block = []
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages (page_id, url, html)``.

    NULL or empty html gives the empty text; repeated rows and NULL ids stay as they are,
    other columns are ignored. Pages are worked on one by one, each whole.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html) for html in batch.pop("html")]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    rows = pages.select("page_id", "url", "html")
    kinds = dict(rows.dtypes)
    return rows.mapInPandas(extract, f"page_id {kinds['page_id']}, url string, text string, "
                                     "n_chars long")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
