"""Extract the main text of web pages by comparing pages of the same site.

The pages of a host are merged into a style tree, whose nodes are element
paths such as ``body/div.menu/ul/li``.  A node whose text is the same on most
pages has a low entropy and is part of the site's frame; a node with different
text everywhere is content.  The fewer blocks a host has of a node, the more the
merged tree of all hosts counts.

Frames can differ on every page too, as adverts and reader comments do, and an
article may be printed twice.  So an element that states its purpose (``nav``,
``article``, ``class=advert``) weighs on the importance of what it holds.  An
element around the whole article states nothing, whatever it is called.
Branches of low importance are then removed from each page.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import settle

#: The entropy over all hosts counts as much as this many blocks of a host's own.
COMMON_BLOCKS = 30
LEAST_IMPORTANCE = 0.3
TREE_ROWS = 100_000

#: Elements whose content is never text of the page.
_HIDDEN = "script|style|head|template|noscript|svg|math|iframe|object|select|textarea|title"
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({_HIDDEN})\b(?:[^>"']|"[^"]*"|'[^']*')*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>|<[!?][^>]*>|([^<]+|<)""",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of them starts beside them.
_SIBLINGS = {**{x: ("p",) for x in "p div ul ol dl table h1 h2 h3 h4 h5 h6 pre blockquote section article aside nav header footer form main hr figure address".split()}, "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p"), "option": ("option",)}
_BOUNDARY = frozenset("article aside body div footer form header main nav ol section table td th ul".split())

#: Names of elements, classes, ids and roles that mark a site's frame.
FRAME = (
    "nav navbar navigation menu menubar breadcrumb breadcrumbs footer aside sidebar form search login button dialog modal popup "
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice alert newsletter subscribe "
    "share sharing social related recommended comment comments respond reply replies pagination pager widget copyright"
).split()
#: Names that do so outside an article only.
HEAD = ["header", "masthead"]
#: ``has-sidebar`` and the like speak of something beside the element.
_PART = r"(?:^|(?<![-_ .](?:no))(?<![-_ .](?:has))(?<![-_ .](?:with))[-_ .])"


def _named(names: list[str]) -> re.Pattern:
    return re.compile(rf"{_PART}(?:{'|'.join(names)})(?=$|[-_ .])", re.IGNORECASE)


_FRAME, _HEAD = _named(FRAME), _named(HEAD)


@lru_cache(1 << 14)
def _purpose(element: str) -> str:
    """What the names of one element say: ``article``, ``frame``, ``head`` or nothing."""
    tag, _, names = element.partition(".")
    if tag in ("html", "body"):
        return ""
    if tag in ("article", "main"):  # only a whole name outweighs the element itself
        return "frame" if {*names.lower().split()} & {*FRAME} else "article"
    return "frame" if _FRAME.search(element) else "head" if _HEAD.search(element) else ""


def mark_nodes(paths: set[str]) -> dict[str, str]:
    """What the elements around each node of a page say about it: ``+`` for an article, ``-`` for a frame, or nothing."""
    nodes = {path: path.split("/") for path in paths}
    says = {path: [_purpose(x) for x in node] for path, node in nodes.items()}
    articles = {tuple(node[: len(node) - says[path][::-1].index("article")]) for path, node in nodes.items() if "article" in says[path]}

    def mark(node: list[str], says: list[str]) -> str:
        for i, said in enumerate(says):
            if said == "frame" or said == "head" and "article" not in says[:i]:
                around = tuple(node[: i + 1])
                if not articles or any(x[: i + 1] != around for x in articles):
                    return "-"
        return "+" if "article" in says else ""

    return {path: mark(node, says[path]) for path, node in nodes.items()}


def page_blocks(page: str) -> list[tuple[str, str]]:
    """(path, text) of each block of text of a page, in page order.

    White space within a block becomes one space and character references are
    decoded.  Missing end tags end where browsers end them.
    """
    path: list[tuple[str, str]] = []
    blocks: list[tuple[str, str]] = []
    text: list[str] = []

    def close() -> None:
        if text:
            if words := " ".join(html.unescape("".join(text)).split()):
                blocks.append(("/".join(name for _, name in path), words))
            text.clear()

    for token in _TOKEN.finditer(page):
        _, ends, tag, attributes, characters = token.groups()
        if characters:
            text.append(characters)
        elif tag:
            tag = tag.lower()
            if tag in _INLINE:
                continue
            if tag == "br":
                text.append(" ")
                continue
            close()
            if ends:
                if any(tag == open_tag for open_tag, _ in path):
                    while path.pop()[0] != tag:
                        pass
                continue
            if tag in _EMPTY:
                continue
            for at in range(len(path) - 1, -1, -1):
                if path[at][0] in _SIBLINGS.get(tag, ()):
                    del path[at:]
                elif path[at][0] in _BOUNDARY:
                    break
            names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes))
            path.append((tag, f"{tag}.{names}".replace("/", " ") if names else tag))
    close()
    return blocks


def _marked_blocks(page: str | None) -> list[tuple[str, str]]:
    """The blocks of a page, each path with its mark before it."""
    blocks = page_blocks(page or "")
    marks = mark_nodes({path for path, _ in blocks})
    return [(marks[path] + path, text) for path, text in blocks]


def _tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, path, text, n): how often a node has a text, which is given by its hash."""
    counts: Counter = Counter()

    def rows() -> pa.RecordBatch:
        keys = [pa.array(x, t) for x, t in zip(zip(*counts), (pa.string(), pa.string(), pa.int64()))]
        return pa.RecordBatch.from_arrays([*keys, pa.array(list(counts.values()), pa.int64())], ["host", "path", "text", "n"])

    for batch in batches:
        for host, page in zip(batch.column("host"), batch.column("html")):
            host = host.as_py()
            counts.update((host, path, _digest(text)) for path, text in _marked_blocks(page.as_py()))
            if len(counts) >= TREE_ROWS:
                yield rows()
                counts.clear()
    if counts:
        yield rows()


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _entropy(tree: DataFrame, *node: str) -> DataFrame:
    """The entropy of each node's texts, 0 if they are all equal and 1 if they all differ."""
    texts = tree.groupBy(*node, "text").agg(F.sum("n").alias("n"))
    sums = texts.groupBy(*node).agg(F.sum("n").alias("blocks"), F.sum(F.col("n") * F.log("n")).alias("within"))
    return sums.select(*node, "blocks", F.when(F.col("blocks") > 1, 1 - F.col("within") / (F.col("blocks") * F.log("blocks"))).otherwise(1.0).alias("entropy"))


def frame_branches(pages: DataFrame) -> DataFrame:
    """The paths of low importance of each host: (host, frame)."""
    tree = settle(pages.select("host", "html").mapInArrow(_tree, "host string, path string, text long, n long"))
    own = _entropy(tree, "host", "path")
    everywhere = _entropy(tree, "path").select("path", F.col("entropy").alias("common"))
    nodes = own.join(everywhere, "path")
    entropy = (F.col("entropy") * F.col("blocks") + F.col("common") * COMMON_BLOCKS) / (F.col("blocks") + COMMON_BLOCKS)
    importance = F.when(F.col("path").startswith("-"), entropy / 4).when(F.col("path").startswith("+"), (1 + entropy) / 2).otherwise(entropy)
    return nodes.where(importance < LEAST_IMPORTANCE).groupBy("host").agg(F.collect_list("path").alias("frame"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, frame in zip(batch.column("html"), batch.column("frame")):
            dropped = set(frame.as_py() or ())
            texts.append("\n".join(text for path, text in _marked_blocks(page.as_py()) if path not in dropped))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: (page_id, url, text), its blocks joined by line feeds.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Pages without a host in
    ``url`` form a site of their own.  A null or empty page has an empty text.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    sited = pages.select("page_id", "url", "html", host.alias("host"))
    frames = settle(frame_branches(sited))
    return sited.join(frames, "host", "left").select("page_id", "url", "html", "frame").mapInArrow(_extract, "page_id long, url string, text string")
