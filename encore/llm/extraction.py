"""Main text of web pages by consensus among the pages of a host.

A page's text is all that does not stand in menus, adverts and the like.  Names of classes only hint at those: pages also
name wrappers by what they hold, and many names say nothing.  So the pages of a host decide together, in two ways:

* Every page votes for the innermost container that holds all its plain text, as a generalised path of tags and classes.
  The path with most votes tells where the articles of a host stand, so that a page with little text or a long comment
  section follows the layout its neighbours show.
* A container that holds the same text on most of a host's different pages is a menu, a footer or a notice, whatever its
  name.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.flat import slices
from encore.session import Scratch

#: Comments, elements without readable text, then any tag with its name and attributes.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|noscript|template|svg|iframe|object|textarea|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][\w:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>
    |<[/!?][^>]*>""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SPACE = re.compile(r"[ \t-\r]+")
CONTAINERS = frozenset(
    "body div section article main aside nav header footer form table td ul ol dl figure details dialog menu".split()
)
#: Tags that end a block of text; all others stand inside one.
BREAKS = CONTAINERS | frozenset(
    "html head p h1 h2 h3 h4 h5 h6 li dt dd tr th tbody thead tfoot caption blockquote pre hr address figcaption "
    "summary fieldset legend option".split()
)
#: Elements that stand beside the article.
SIDE_TAGS = frozenset("nav header footer aside menu dialog".split())
#: Words in class, id or role names that may mark text beside the article; pages also name wrappers by what they hold.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer header masthead menu modal nav navbar navigation newsletter notice notices notification popup "
    "promo promotion related replies responses share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split()
)
#: Elements that hold an article.
ARTICLE_TAGS = frozenset(["article", "main"])
#: The host's path shows where a page's article stands if it holds this share of the page's text.
MIN_SHARE = 0.1
#: Different pages of a host that it takes to tell repeated text, and the greatest share of different texts among them.
MIN_PAGES, MAX_TEXTS = 5, 0.25


@dataclass
class Node:
    """A container: its generalised path, and whether it or one around it stands beside the article.

    ``place`` is a hash of the path with its names as they are.

    ``named`` tells that it is a form or has a name with a side word, which alone does not decide.
    """

    tag: str
    path: str
    parent: int
    side: bool
    named: bool
    place: int = 0
    chars: int = 0


@dataclass
class Page:
    """Containers and text blocks of one page, in page order."""

    nodes: list[Node] = field(default_factory=lambda: [Node("", "", -1, False, False)])
    blocks: list[tuple[str, int]] = field(default_factory=list)
    #: Characters of each block that stand outside links.
    unlinked: list[int] = field(default_factory=list)

    def _sums(self, lengths: list[int]) -> list[int]:
        """For each container the sum over the blocks inside that do not stand beside the article."""
        sums = [0] * len(self.nodes)
        for (_, at), length in zip(self.blocks, lengths, strict=True):
            if not self.nodes[at].side:
                sums[at] += length
        for i in range(len(self.nodes) - 1, 0, -1):  # children come after their parent
            sums[self.nodes[i].parent] += sums[i]
        return sums

    def _wrappers(self, host_path: str | None) -> set[str]:
        """Paths of named containers that hold the article, as most of the page's text outside links is inside.

        A page's ``article`` or ``main`` elsewhere shows that such a container is a long comment section or the like.
        So does text at the host's path, where a name says nothing else.
        """
        held, tags = Counter(), {}
        sums = self._sums(self.unlinked)
        for node, chars in zip(self.nodes, sums, strict=True):
            held[node.path] += chars
            if node.named:
                tags[node.path] = node.tag
        large = [path for path in tags if 2 * held[path] > sums[0]]
        articles = {n.path + "/" for n in self.nodes if n.tag in ARTICLE_TAGS and not n.named and not n.side}
        at_host = {f"{host_path}/"} if host_path and held[host_path] >= MIN_SHARE * sums[0] else set()

        def wraps(path: str) -> bool:
            names = [re.findall("[a-z]+", name) for name in path.rsplit("/", 1)[1].split(".")[1:]]
            only_side = any(words and SIDE_WORDS.issuperset(words) for words in names)
            apart = [a for a in (articles | at_host if only_side else articles) if not f"{path}/".startswith(a)]
            return tags[path] in ARTICLE_TAGS or not apart or any(a.startswith(f"{path}/") for a in apart)

        return {path for path in large if wraps(path)}

    def prints(self) -> dict[int, int]:
        """A hash of the text at each place, which joins containers in one place; place 0 is the whole page."""
        texts: list[list[str]] = [[] for _ in self.nodes]
        for text, at in self.blocks:
            while at >= 0:
                texts[at].append(text)
                at = self.nodes[at].parent
        joined: dict[int, list[str]] = {}
        for node, held in zip(self.nodes, texts, strict=True):
            if held:
                joined.setdefault(node.place, []).extend(held)
        return {place: _hash("\n".join(held)) for place, held in joined.items()}

    def settle(self, host_path: str | None, repeated: frozenset[int]) -> None:
        """Decide which containers stand beside the article, and count the plain text of all."""
        for node in self.nodes[1:]:
            node.side |= self.nodes[node.parent].side or node.place in repeated
        wrappers = self._wrappers(host_path)
        for node in self.nodes[1:]:  # a parent comes before its children
            node.side |= self.nodes[node.parent].side or (node.named and node.path not in wrappers)
        for node, held in zip(self.nodes, self._sums([len(text) for text, _ in self.blocks]), strict=True):
            node.chars = held

    def vote(self) -> str | None:
        """The path of the innermost containers that hold all plain text; null without any."""
        held = Counter()
        for node in self.nodes:
            if node.chars and not node.side:
                held[node.path] += node.chars
        return max((path for path, chars in held.items() if chars == self.nodes[0].chars), key=len, default=None)

    def text(self) -> str:
        """All blocks that do not stand beside the article."""
        return "\n".join(text for text, at in self.blocks if not self.nodes[at].side)


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(errors="surrogatepass"), digest_size=8).digest(), "little", signed=True)


def parse(html: str, host_path: str | None = None, repeated: frozenset[int] = frozenset()) -> Page:
    """Read a page leniently: unknown, unclosed and stray tags are allowed.

    ``repeated`` has the places of containers that hold the same text on most pages of the host.
    """
    page, open_nodes, held, last = Page(), [0], [], 0
    in_link, linked = False, 0  # a link ends with its block, so that an unclosed one does not cover the page

    def flush() -> None:
        nonlocal in_link, linked
        text = SPACE.sub(" ", unescape("".join(held))).strip(" ")
        held.clear()
        if text:
            page.blocks.append((text, open_nodes[-1]))
            page.unlinked.append(max(len(text) - linked, 0))
        in_link, linked = False, 0

    for found in MARKUP.finditer(html):
        held.append(html[last : found.start()])
        if in_link:
            linked += found.start() - last
        last = found.end()
        name = found[3]
        if name is None:
            continue
        name = name.lower()
        if name not in BREAKS:
            if name == "br":
                held.append(" ")
            elif name == "a":
                in_link = not found[2]
            continue
        flush()
        if name not in CONTAINERS:
            continue
        if found[2]:
            for k in range(len(open_nodes) - 1, 0, -1):
                if page.nodes[open_nodes[k]].tag == name:
                    del open_nodes[k:]
                    break
            continue
        words = " ".join(a or b or c for a, b, c in NAMES.findall(found[4])).lower() if found[4] else ""
        parent = page.nodes[open_nodes[-1]]
        side = parent.side or name in SIDE_TAGS
        named = name == "form" or (name != "body" and not SIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", words)))
        label = ".".join([name, *sorted(set(re.sub(r"[\d/]+", "0", words).split()))])
        place = _hash(f"{parent.place}/{name}.{words}")
        page.nodes.append(Node(name, f"{parent.path}/{label}", open_nodes[-1], side, named, place))
        open_nodes.append(len(page.nodes) - 1)
    held.append(html[last:])
    flush()
    page.settle(host_path, repeated)
    return page


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's vote for a path, and a hash of the text in each of its containers."""
    for whole in batches:
        for batch in slices(whole, "html"):
            rows = []
            for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
                page = parse(html.as_py() or "")
                rows.append((host, page.vote(), None, None))
                rows += [(host, None, place, text) for place, text in page.prints().items()]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = (pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["host", "path", "place", "print"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "html"):
            layouts = zip(batch["html"], batch["path"], batch["repeated"], strict=True)
            texts = [parse(html.as_py() or "", path.as_py(), frozenset(places.as_py() or ())).text()
                     for html, path, places in layouts]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )


def host_layouts(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Per host the path where its articles stand and the places whose text repeats; ``rows`` has host and html."""
    found = rows.select("host", "html").mapInArrow(_votes, "host string, path string, place long, print long")
    found = scratch.materialise(found.groupBy("host", "path", "place", "print").agg(F.count(F.lit(1)).alias("votes")), "votes")
    paths = found.filter("path is not null").groupBy("host").agg(F.max(F.struct("votes", "path")).alias("best"))
    texts = found.filter("place is not null").groupBy("host", "place").agg(
        F.count(F.lit(1)).alias("texts"), F.sum("votes").alias("pages"))
    hosts = texts.filter("place = 0").select("host", F.col("texts").alias("all_texts"), F.col("pages").alias("all_pages"))
    # copies of a page count once, so that an article which many pages share is no repeated text
    different = F.col("pages") * F.col("all_texts") / F.col("all_pages")
    repeated = texts.filter("place <> 0").join(hosts, "host").filter(
        (F.col("all_texts") >= MIN_PAGES) & (different >= MIN_PAGES) & (F.col("texts") <= MAX_TEXTS * different))
    places = repeated.groupBy("host").agg(F.collect_list("place").alias("repeated"))
    # stored, so that Spark knows its size and sends it to all tasks only where it is small
    return scratch.materialise(hosts.select("host").join(paths, "host", "left").join(places, "host", "left").select(
        "host", "best.path", "repeated"), "layouts")


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page; ``pages`` has page_id, url and html.

    Returns a row per page: ``page_id``, ``url``, ``text`` (blocks joined by line breaks; empty where a page has no
    text outside menus and the like) and ``n_chars``.  Null html counts as empty; pages without a host vote together.
    Of tied paths the last in code-point order wins.  Repeated rows vote each time, but repeated text is told by different
    pages only.  An empty table gives an empty result, and other columns are left aside.
    """
    scratch = Scratch(pages.sparkSession, "extraction")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    rows = rows.withColumn("host", url_host(F.col("url")))
    layouts = host_layouts(rows, scratch)
    kind = rows.schema["page_id"].dataType.simpleString()
    chosen = rows.join(layouts, "host", "left").select("page_id", "url", "html", "path", "repeated")
    texts = chosen.mapInArrow(_texts, f"page_id {kind}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
