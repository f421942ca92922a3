"""Extract the main text of web pages with the help of other pages of the same host.

Pages of a host share a template.  Each page's containers are scored by all text in them outside links, and
the page votes for the generalised path (tags and classes, without numbers) of the best.  The path with most
votes on a host is then used for all its pages, so a page with a short article and a long advert is read
like its neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.small_tables import broadcast_if_small

TEXTS = "page_id long, url string, text string, n_chars long"

_SKIPPED = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|title|select|textarea|button)\b.*?(?:</\1\s*>|\Z)",
    re.IGNORECASE | re.DOTALL)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_CONTAINERS = frozenset(
    "html body article main section div nav header footer aside form ul ol dl table tbody tr td th dialog menu".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split())
_PARTS = frozenset("ul ol dl table tbody tr th".split())
_NEARLY_ALL = 0.9
_NEVER_MAIN = frozenset("nav footer aside form dialog menu".split())
_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|replies|disqus|sidebar|side|widget|related|"
    r"cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|breadcrumbs?|menu|nav\w*|footer|header|"
    r"search|login|pagination|pager)(?:$|[\s_-])", re.IGNORECASE)
#: Names with such a part tell how a page is laid out (``no-sidebar``, ``comments-open``), not what an element is.
_LAYOUT = re.compile(r"(?:^|[_-])(?:has|no|not|with|without|open|closed|enabled|disabled)(?:$|[_-])", re.IGNORECASE)
#: Inside an article a name only counts if it has no other words than these beside one from above: ``related-posts``
#: is aside, ``related-work`` is a chapter.
_PLAIN = frozenset(
    "area bar block box button buttons container content form inline item items left link links list message panel post posts"
    " right section site slot stories top unit wrap wrapper".split())
#: A section's id inside an article is where links to a chapter lead, so only these words say that it is aside.
_NEVER_CHAPTER = re.compile(r"(?:ads?|advert\w*|comments?|replies|disqus|sidebar|newsletter|breadcrumbs?)(?:$|[_-])", re.IGNORECASE)


def attributes(tag: str) -> dict[str, str]:
    """The class, id and role in the text of a tag, where it has them; the first of each counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(tag):
        if name.lower() in ("class", "id", "role"):
            found.setdefault(name.lower(), "".join(values))
    return found


def named_aside(names: dict[str, str], tag: str = "", in_article: bool = False) -> bool:
    """Whether a class, id or role of an element means something beside the main text."""
    for kind, values in names.items():
        for name in values.split():
            if not _ASIDE.search(name) or _LAYOUT.search(name):
                continue
            if not in_article:
                return True
            if kind == "id" and tag == "section" and not _NEVER_CHAPTER.match(name):
                continue
            if all(part in _PLAIN or _ASIDE.search(part) for part in re.split(r"[\d_-]+", name.lower()) if part):
                return True
    return False


class Container(NamedTuple):
    """An open element: its tag, generalised path, the path of the article it is in, and whether it is aside."""

    tag: str
    path: str
    article: str | None
    aside: bool


class Block(NamedTuple):
    container: Container
    text: str
    linked: int


def text_blocks(html: str) -> list[Block]:
    """Blocks of visible text in page order, with character references decoded and white space made single.

    Unclosed, crossed and cut-off tags are tolerated: an end tag closes the innermost element of its name.
    """
    rest = _SKIPPED.sub(" ", html)
    opened = [Container("", "", None, False)]
    blocks: list[Block] = []
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(opened[-1], text, linked))
        pieces.clear()
        linked = 0

    for tag in _TAG.finditer(rest):
        if tag.start() > at:
            pieces.append(rest[at:tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "a":
            in_link = not tag[1]
        if not name or name in _INLINE:
            continue
        end_block()
        if name not in _CONTAINERS:
            continue
        if tag[1]:
            depth = next((k for k in range(len(opened) - 1, 0, -1) if opened[k].tag == name), None)
            if depth:
                del opened[depth:]
        elif not tag[3].endswith("/"):
            named = attributes(tag[3])
            names = " ".join(named.values())
            above = opened[-1]
            path = f"{above.path}/{name}" + "".join(f".{n}" for n in sorted(re.sub(r"[\d/]+", "", names).lower().split()))
            main = name in ("article", "main") or "main" in names.split()
            whole = name in ("html", "body") or (main and above.article is None)
            aside = above.aside or name in _NEVER_MAIN or (not whole and named_aside(named, name, above.article is not None)) or (
                name == "header" and above.article is None)
            article = above.article or (path if not aside and main else None)
            opened.append(Container(name, path, article, aside))
    pieces.append(rest[at:])
    end_block()
    return blocks


def best_path(blocks: list[Block]) -> str | None:
    """The path of the article if the page has one, else of the deepest container with nearly all text outside links.

    A container's text includes that of all containers in it.  Lists, tables, elements that are repeated and
    those with text beside them in a container below the body are parts of a text, so the one around is taken.
    """
    articles: Counter[str] = Counter()
    inside: Counter[str] = Counter()
    holders: dict[str, set[int]] = {}
    for container, text, linked in blocks:
        if container.aside:
            continue
        score = max(0, len(text) - 2 * linked)
        if container.article:
            articles[container.article] += score * 3
            continue
        if score:
            holders.setdefault(container.path, set()).add(id(container))
        steps = container.path.split("/")
        for depth in range(1, len(steps) + 1):
            inside["/".join(steps[:depth])] += score
    if articles and (best := max(articles, key=lambda path: (articles[path], path))) and articles[best] >= inside[""]:
        return best
    if not inside:
        return None
    tag = {path: path.rsplit("/", 1)[-1].split(".")[0] for path in inside}
    beside = tuple(path + "/" for path in holders if tag[path] not in ("", "html", "body"))
    whole = [path for path in inside if inside[path] >= _NEARLY_ALL * inside[""] and len(holders.get(path, ())) < 2
             and tag[path] not in _PARTS and not path.startswith(beside)]
    return max(whole, key=lambda path: (path.count("/"), path))


def main_text(html: str | None, path: str | None) -> str:
    """Text of the containers at ``path`` and in them, or at the page's own best path if it has none there."""
    blocks = [block for block in text_blocks(html or "") if not block.container.aside]

    def at(wanted: str | None) -> list[str]:
        return [text for container, text, _ in blocks
                if wanted is not None and (container.path == wanted or container.path.startswith(wanted + "/"))]

    return " ".join(at(path) or at(best_path(blocks)))


def host_paths(pages: DataFrame) -> DataFrame:
    """The path that most pages of each host vote for (columns host, path); ties go to the later path."""

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: Counter[tuple[str, str]] = Counter()
            for host, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (path := best_path(text_blocks(html or ""))) is not None:
                    votes[host, path] += 1
            yield pa.RecordBatch.from_arrays([
                pa.array([host for host, _ in votes], pa.string()), pa.array([path for _, path in votes], pa.string()),
                pa.array(list(votes.values()), pa.int64())], names=["host", "path", "votes"])

    counted = pages.select("host", "html").mapInArrow(vote, "host string, path string, votes long")
    return (counted.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
            .groupBy("host").agg(F.max(F.struct("votes", "path")).alias("best")).select("host", "best.path"))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page (columns :data:`TEXTS`), empty where there is none.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are left out,
    by their tags and class names.  Blocks are joined by one space.  Null pages are empty; pages without a
    url are taken as one host.  Repeated pages give repeated rows and vote each.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    read = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    paths = broadcast_if_small(host_paths(read))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, path) for html, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return read.join(paths, "host", "left").select("page_id", "url", "html", "path").mapInArrow(extract, TEXTS)
