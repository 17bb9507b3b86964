"""Main text of web pages by the container that a host's pages agree on.

Pages of a host share a template.  Each page scores its containers: the square
of the running text inside, divided by all text inside, links and boilerplate
included, which favours the container that holds all of the article and little
else.  Containers vote under a generalised path of tags and classes, in which
digits count as one; Spark adds the votes of each host.  Then every page is
extracted again with its host's winning path, or, where it lacks that path,
with its own best one.

Menus, headers, footers, sidebars, notices, adverts, forms and reader comments
are told by their tags and by words in their class, id and role.  Such a word can
also describe a wrapper ("has-sidebar") or a chapter ("related-work"), so the
pages of a host vote on each container with such words too: one that is named
after them ("comments", "left-sidebar") is content only where pages have no
running text besides it, and any other only if it holds most of the host's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.session import materialize

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']+|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"(?<![^\s\"'/])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")
#: Elements that hold blocks; their order makes the path.
_CONTAINERS = frozenset("html body main article section div td table tbody tr ul ol dl center header footer nav aside "
                        "form dialog menu head details fieldset blockquote figure button".split())
#: Elements that begin and end a block of text without being containers.
_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr address figcaption th caption thead tfoot summary legend option".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BOILERPLATE_TAGS = frozenset("head nav header footer aside form dialog menu button fieldset".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices popup modal overlay newsletter subscribe subscription sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs header masthead footer comment comments disqus replies respond share sharing social related recommended "
    "widget toolbar pagination pager login search complementary contentinfo".split())
_COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
_LINK_WORDS = frozenset("related recommended".split())
_NEVER_BOILERPLATE = frozenset("html body main article".split())
#: Words that say where a container is or what shape it has, and so leave the meaning of its other words alone.
_PLACE_WORDS = frozenset(
    "left right top bottom upper lower first last primary secondary main site page global sticky fixed area bar block box "
    "button buttons column container content entries form group inner items item links list outer panel posts section "
    "text thread wrap wrapper".split())
#: Words that say what a container goes with: "no-sidebar", "comments-open".
_STATE_WORDS = frozenset("has no with without not hide layout free open closed enabled disabled".split())
#: Characters of running text, headings aside, that can be an article of their own; any can that are marked up as one.
_ARTICLE_LENGTH = 25
#: Containers on a smaller share of a host's pages are judged page by page, which bounds what a host's pages agree on.
_HOST_SHARE = 0.01


class _Element:
    __slots__ = ("tag", "path", "parent", "good", "total", "dropped", "marks", "sure", "vote")

    def __init__(self, tag: str, path: str, parent: int = 0, dropped: bool = False,
                 marks: frozenset[str] = frozenset(), sure: bool = False):
        self.tag, self.path, self.parent, self.dropped, self.marks, self.sure = tag, path, parent, dropped, marks, sure
        self.good = self.total = self.vote = 0


@lru_cache(maxsize=10_000)
def _label(tag: str, attributes: str) -> tuple[str, frozenset[str], bool]:
    """Generalised name of an element, its boilerplate words, and whether it is named after them."""
    words, sure, names = set(), False, ""
    for match in _ATTRIBUTE.finditer(attributes):
        value = (match[2] or match[3] or match[4] or "").lower()
        for name in value.split():
            parts = set(re.findall(r"[a-z]+", name))
            words |= parts
            sure |= (not parts.isdisjoint(_BOILERPLATE_WORDS) and parts.isdisjoint(_STATE_WORDS)
                     and (parts <= _BOILERPLATE_WORDS | _PLACE_WORDS or not parts.isdisjoint(_COMMENT_WORDS)))
        if match[1].lower() == "class":
            names = "".join("." + re.sub(r"\d+", "0", name) for name in value.split())
    marks = frozenset() if tag in _NEVER_BOILERPLATE else _BOILERPLATE_WORDS & words
    return tag + names, marks, bool(marks) and sure


def _drop_marked(elements: list[_Element], found: list[tuple[tuple[int, ...], str, int, int]],
                 agreed: dict[str, bool]) -> None:
    """Drop the containers whose boilerplate words hold true, with all inside.

    ``agreed`` has the host's decisions by path; where there is none, the page's own vote counts.
    """
    running, length, articles = [0] * len(elements), [0] * len(elements), [0] * len(elements)
    # Nearest container around each that is named boilerplate, and running text by that container.
    named, prose = [0] * len(elements), [0] * len(elements)
    inside = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        named[i] = i if e.sure else named[e.parent]
        inside[i] = inside[e.parent] or elements[e.parent].tag in ("article", "main")
        at = e.parent
        while at and e.tag in ("article", "main") and elements[at].tag not in ("article", "main"):
            articles[at] += 1
            at = elements[at].parent
    for around, text, plain, sentences in found:
        deepest = around[-1]
        if not elements[deepest].dropped:
            marked_up = inside[deepest] or elements[deepest].tag in ("article", "main")
            prose[named[deepest]] += max(sentences, _ARTICLE_LENGTH) if sentences and marked_up else sentences
            for at in around:
                running[at] += plain
                length[at] += len(text)
    besides = [0] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        if e.sure:
            above = named[e.parent]
            besides[i] = besides[above] + prose[above]
            e.vote = 1 if besides[i] < _ARTICLE_LENGTH and running[i] else -1
        elif e.marks:
            e.vote = 2 * running[i] - running[0]
        content = agreed.get(e.path, e.vote > 0)
        if not e.sure:
            # Several articles are teasers; a chapter has running text, a list of other pages has links.
            content |= articles[i] == 1 or inside[i] and e.marks <= _LINK_WORDS and 2 * running[i] > length[i]
        e.dropped |= elements[e.parent].dropped or bool(e.marks) and not content


def parse(page: str, agreed: dict[str, bool] | None = None) -> tuple[list[_Element], list[tuple[tuple[int, ...], str]]]:
    """Containers of a page, and its kept blocks with the containers around each.

    ``agreed`` tells by path which containers with boilerplate words are content on this host.
    """
    elements = [_Element("", "", False)]
    stack, found, pieces = [0], [], []
    link = linked = 0
    heading = False

    def end_block() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", "".join(pieces)).strip() if pieces else ""
        if text:
            plain = max(0, len(text) - linked)
            found.append((tuple(stack), text, plain, 0 if heading else plain))
        pieces.clear()
        linked = 0

    done = 0
    for token in _TOKEN.finditer(page):
        if token.start() > done:
            text = unescape(page[done:token.start()])
            pieces.append(text)
            linked += len(text) if link else 0
        done = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            link = 0 if token[2] else 1
        elif tag == "br":
            pieces.append("\n")
        elif tag in _BLOCKS:
            end_block()
            heading = not token[2] and tag in _HEADINGS
        elif tag in _CONTAINERS:
            end_block()
            heading = False
            if not token[2]:
                name, marks, sure = _label(tag, token[4])
                above = stack[-1]
                stack.append(len(elements))
                elements.append(_Element(tag, f"{elements[above].path}/{name}", above,
                                         tag in _BOILERPLATE_TAGS or elements[above].dropped, marks, sure))
            else:
                opened = next((i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]].tag == tag), None)
                if opened:
                    del stack[opened:]
                    link = 0
    if done < len(page):
        pieces.append(unescape(page[done:]))
    end_block()
    if any(e.marks for e in elements):
        _drop_marked(elements, found, agreed or {})
    blocks = []
    for around, text, plain, _ in found:
        dropped = elements[around[-1]].dropped
        for at in around:
            elements[at].total += len(text)
            elements[at].good += 0 if dropped else plain
        if not dropped:
            blocks.append((around, text))
    return elements, blocks


def scores(elements: list[_Element]) -> dict[str, float]:
    """Score of each path of a page; elements with the same path count together."""
    sums: dict[str, list[int]] = {}
    for e in elements:
        if e.good and not e.dropped:
            both = sums.setdefault(e.path, [0, 0])
            both[0] += e.good
            both[1] += e.total
    return {path: good * good / total * (1.2 if path.rpartition("/")[2].partition(".")[0] in ("article", "main") else 1)
            for path, (good, total) in sums.items()}


def best(scored: dict[str, float]) -> str:
    return min(scored, key=lambda path: (-scored[path], len(path), path), default="")


def extract(page: str | None, path: str | None, agreed: dict[str, bool] | None = None) -> str:
    """The blocks inside the containers at ``path``, or at the page's own best path if it has none there."""
    elements, blocks = parse(page or "", agreed)
    chosen = {i for i, e in enumerate(elements) if e.path == path and e.good and not e.dropped}
    if not chosen:
        own = best(scores(elements))
        chosen = {i for i, e in enumerate(elements) if e.path == own}
    return "\n".join(text for around, text in blocks if not chosen.isdisjoint(around))


def host(url: str) -> Column:
    """Lower-case host name of a URL; empty if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(F.col(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit(""))


def host_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """What the pages of every host agree on: rows ``(host, path, agreed)``.

    ``path`` has the main text.  ``agreed`` lists containers with boilerplate
    words by path, and whether they are content.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, page in zip(*(column.to_pylist() for column in batch.columns)):
                elements = parse(page or "")[0]
                rows.append((name, "", None, None, 1))
                rows += [(name, path, round(score * 1000), None, 0) for path, score in scores(elements).items()]
                marked: dict[str, int] = {}
                for e in elements:
                    if e.vote:
                        marked[e.path] = marked.get(e.path, 0) + e.vote
                rows += [(name, path, None, content, 1) for path, content in marked.items()]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["host", "path", "votes", "content", "pages"])

    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
    votes = pages.select(host(url).alias("host"), html).mapInArrow(
        vote, "host string, path string, votes long, content long, pages long")
    # Written once, as the votes are read three times and pages are slow to parse.
    sums = materialize(votes.groupBy("host", "path").agg(*[F.sum(c).alias(c) for c in ("votes", "content", "pages")]), "votes")
    winners = sums.groupBy("host").agg(
        F.min_by("path", F.when(F.col("votes").isNotNull(), F.struct(-F.col("votes"), F.length("path"), "path"))).alias("path"),
        F.max(F.when(F.col("path") == "", F.col("pages"))).alias("of"))
    marked = sums.where("content IS NOT NULL").select("host", F.col("path").alias("at"), "content", "pages")
    common = marked.join(winners.select("host", "of"), "host").where(F.col("pages") >= F.col("of") * _HOST_SHARE)
    agreed = common.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("at", F.col("content") > 0))).alias("agreed"))
    return winners.drop("of").join(agreed, "host", "left")


def main_text(pages: DataFrame, url: str = "url", html: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in ``output``: blocks in page order, one to a line.

    A null or empty page, and one without running text, has the empty string.
    Pages without a host vote together.  Every row comes back once; a column
    named like ``output`` is replaced, and names that begin with ``__host`` are
    taken.
    """
    # As a table its size is known: where it is small, Spark broadcasts it and leaves the pages in their place.
    paths = materialize(host_paths(pages, url, html), "host-paths").toDF("__host", "__host_path", "__host_agreed")

    @F.udf("string", useArrow=True)
    def extracted(page, path, agreed):
        return extract(page, path, agreed)

    placed = pages.withColumn("__host", host(url)).join(paths, "__host", "left")
    return placed.withColumn(output, extracted(F.col(html), F.col("__host_path"), F.col("__host_agreed"))).drop(
        "__host", "__host_path", "__host_agreed")
