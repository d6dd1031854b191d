"""Extract the main text of web pages and leave out what a site repeats on them.

Every page is split into elements, and the content of each is hashed. An element whose hash recurs on
many different pages of a host belongs to the site's template and is removed with all it holds. Since
a host may have few pages, elements that say what they are (menus, forms, adverts, comments) go too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetlens.session import written

# An element is part of the template when it stands on this many different pages of its host.
LEAST_PAGES = 5
# Up to 2^GROUP_BITS pages that hold the same element are looked up together.
GROUP_BITS = 10

# The last alternative is a tag that the end of the page cuts off.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>|</?[a-zA-Z][^<>]*\Z""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template svg annotation".split())
INLINE = frozenset(
    "math mi mn mo ms mtext mrow mfrac msqrt mroot msub msup msubsup munder mover munderover semantics a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption li dt dd td th".split())
# An opening tag that ends an open element of the same kind.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NOT_TEXT = frozenset("head nav aside footer button select dialog menu object audio video canvas".split()) | RAW
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
# Class names and ids of these words mark an element as something other than the article, also with
# words for a part of a page beside them.
MARKS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs sidebar "
    "footer cookie cookies consent notice notices alert popup modal newsletter subscribe signup login share sharing social related "
    "comment comments respond disqus".split()
)
PLACES = frozenset(
    "site page global top bottom left right inner outer main primary secondary wrapper wrap container box block section area bar list links "
    "link item items widget slot unit panel post entry article header content buttons button form signup thread articles posts stories reading topics js".split()
)
READER = frozenset("comment comments respond disqus".split())


@dataclass
class _Element:
    tag: str
    first: int
    dropped: bool
    place: int
    frame: bool
    parts: list[str]


class Page:
    """Blocks of text of a page, and the elements that hold them with the hash of their content.

    Menus, comments and the like are left out at once. Forms and elements with a telling class name are
    left out too, unless they frame the page's article: some sites wrap every page in a form.
    """

    def __init__(self, html: str):
        # Start, text, place: 1 in main plus 2 in an article plus 4 in the only article.
        self.blocks: list[tuple[int, str, int]] = []
        self.elements: list[tuple[int, int, int]] = []  # hash, first and last token
        self._at = 0  # tokens so far: tags and blocks
        self._open: list[_Element] = []
        self._parts: list[str] = []
        self._piece: list[str] = []
        self._frames: list[tuple[int, int, str]] = []  # first and last token and tag of what may be left out
        self._stories: list[int] = []  # first tokens of articles and main elements
        self._articles = 0
        self._parse(html)
        self.blocks = self._within_article()

    def _within_article(self) -> list[tuple[int, str, int]]:
        """Blocks that no frame leaves out."""
        told = [block for block in self.blocks if block[2]] or self.blocks
        most = sum(len(text) for _, text, _ in told) / 2
        gone = []
        for first, last, tag in self._frames:
            frames = any(first < story < last for story in self._stories) if self._stories else tag == "form"
            if not frames or sum(len(text) for start, text, _ in told if first <= start < last) <= most:
                gone.append((first, last))
        kept, until, gone = [], 0, sorted(gone, reverse=True)
        for start, text, place in self.blocks:
            while gone and gone[-1][0] <= start:
                until = max(until, gone.pop()[1])
            if start >= until:
                kept.append((start, text, place | 4 if self._articles == 1 and place & 2 else place))
        return kept

    def _parse(self, html: str) -> None:
        at = 0
        while match := TAG.search(html, at):
            self._text(html[at : match.start()])
            at = match.end()
            tag = (match[2] or "").lower()
            if not tag:
                continue
            if match[1]:
                self._close({tag})
            elif tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif tag in VOID:
                if tag in INLINE:
                    self._piece.append(" " if tag == "br" else "")
                else:
                    self._break()
            else:
                self._start(tag, match[3])
        self._text(html[at:])
        self._close(None)
        self._break()

    def _text(self, text: str) -> None:
        if text:
            self._piece.append(unescape(text) if "&" in text else text)

    def _break(self) -> None:
        """End the block of text."""
        text = " ".join("".join(self._piece).split())
        self._piece.clear()
        if text:
            if not (self._open and self._open[-1].dropped):
                self.blocks.append((self._at, text, self._open[-1].place if self._open else 0))
            self._at += 1
            (self._open[-1].parts if self._open else self._parts).append(text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ENDS and any(x.tag in ENDS[tag] for x in self._open):
            self._close(ENDS[tag], within={"ul", "ol", "dl", "table", "article", "section", "div"})
        if tag not in INLINE:
            self._break()
        dropped, place = (self._open[-1].dropped, self._open[-1].place) if self._open else (False, 0)
        place |= {"article": 2, "main": 1}.get(tag, 0)
        frame = False
        if not dropped:
            dropped, frame = self._marked(tag, attributes) if attributes.strip() else (False, False)
            dropped = dropped or tag in NOT_TEXT or (tag == "header" and not place)
            frame = frame or tag == "form"
            if dropped or frame:
                self._break()
            elif tag in ("article", "main"):
                self._stories.append(self._at)
                self._articles += tag == "article"
        self._open.append(_Element(tag, self._at, dropped, place, frame, [tag]))
        self._at += 1

    @staticmethod
    def _marked(tag: str, attributes: str) -> tuple[bool, bool]:
        """Whether attributes say that an element is no part of an article, or at least not likely one."""
        likely = False
        for name, *values in ATTRIBUTE.findall(attributes):
            for value in "".join(values).lower().split():
                words = set(re.split(r"[^a-z]+", value)) - {"", "x"}
                if name.lower() == "role":
                    if value in ROLES:
                        return True, False
                elif tag not in ("html", "body", "main") and words & MARKS and words <= MARKS | PLACES:
                    if words & READER:
                        return True, False
                    likely |= tag != "article" or bool(words & {"ad", "advert", "sponsored"})
        return False, likely

    def _close(self, tags: set[str] | None, within: set[str] = frozenset()) -> None:
        """Close the innermost open element of these tags and all inside it (all elements for None)."""
        depth = 0
        if tags is not None:
            for depth in range(len(self._open) - 1, -1, -1):
                if self._open[depth].tag in tags:
                    break
                if self._open[depth].tag in within:
                    return
            else:
                return
        while len(self._open) > depth:
            element = self._open[-1]
            if element.tag not in INLINE or element.dropped or element.frame:
                self._break()
            self._open.pop()
            # A hash of the element's own text and the hashes of what it holds.
            mark = _hash("\n".join(element.parts))
            (self._open[-1].parts if self._open else self._parts).append(str(mark))
            if element.frame:
                self._frames.append((element.first, self._at, element.tag))
            holds_text = self.blocks and self.blocks[-1][0] >= element.first
            if (element.tag not in INLINE or element.dropped) and holds_text and (element.place < 2 or element.tag not in PROSE):
                self.elements.append((mark, element.first, self._at))


def main_part(blocks: list[tuple[int, str, int]]) -> str:
    """The text of the main part of a page: its only article, or articles, or longer text beside those.

    Articles in a main element come with what stands beside them there, such as a headline. Text
    outside articles is that of main elements unless the page has more elsewhere.
    """
    size = [0] * 4
    for _, text, place in blocks:
        size[place & 3] += len(text)
    if any(place & 4 for _, _, place in blocks) or size[2] + size[3] >= max(size[:2]):
        places = {2, 3} | ({1} if size[3] else set())
    else:
        places = {1} if size[1] >= size[0] else {0, 1}
    return "\n\n".join(text for _, text, place in blocks if place & 3 in places)


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def host(url: str) -> Column:
    """The host in a column of URLs, "" where there is none."""
    return F.lower(F.coalesce(F.try_parse_url(url, F.lit("HOST")), F.lit("")))


def _keyed(pages: DataFrame) -> DataFrame:
    """Pages with a hash of their row, by which a second reading finds what the first one learnt."""
    return pages.select(F.xxhash64("page_id", "url", "html").alias("page"), F.col("page_id").cast("long"), "url", "html")


def parse(pages: DataFrame) -> DataFrame:
    """Hashes of every page: of its row as ``page``, all its blocks as ``content``, its elements as ``marks``.

    Texts are not kept; reading and parsing pages twice costs less than writing and moving them.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Page(html.as_py() or "") for html in batch.column(3)]
            content = [_hash("\n".join(text for _, text, _ in page.blocks)) for page in found]
            marks = [[mark for mark, _, _ in page.elements] for page in found]
            columns = [*batch.columns[:3], pa.array(content, pa.int64()), pa.array(marks, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "page", "host", "content", "marks"])

    known = _keyed(pages).select(F.monotonically_increasing_id().alias("row"), "page", host("url").alias("host"), "html")
    return written(known.mapInArrow(parsed, "row long, page long, host string, content long, marks array<long>"), "page-elements")


def templates(parsed: DataFrame) -> DataFrame:
    """Hashes of the elements of each page that recur on its host: ``page`` and the array ``template``.

    Pages with the same blocks are copies of one article and count once, so an article that a site
    shows under many addresses is not taken for its template. Pages without such elements have no row.
    """
    seen = parsed.select("row", "page", "host", "content", F.explode(F.array_distinct("marks")).alias("mark"))
    seen = seen.withColumn("of_host", F.xxhash64("host", "mark"))
    common = seen.select("of_host", "content").distinct().groupBy("of_host").agg(F.count("*").alias("n"))
    common = written(common.filter(F.col("n") >= LEAST_PAGES).select("of_host"), "site-elements")
    # Neighbouring pages are grouped, so that an element on all pages of a large host has few rows to join.
    grouped = seen.groupBy("of_host", "mark", F.shiftright("row", GROUP_BITS).alias("_group")).agg(F.collect_list("page").alias("_pages"))
    hits = grouped.join(common, "of_host").select(F.explode("_pages").alias("page"), "mark")
    return hits.groupBy("page").agg(F.collect_set("mark").alias("template"))


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and its length ``n_chars``.

    Blocks are joined in page order by an empty line; white space inside a block is one space. Null
    and empty pages, and pages without an article, give an empty text. Pages without a readable host
    share the host "". Repeated rows are extracted each on their own.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html, template in zip(batch.column(2), batch.column(3).to_pylist(), strict=True):
                page, known = Page(html.as_py() or ""), frozenset(template or ())
                gone = [(first, last) for mark, first, last in page.elements if mark in known]
                found.append(main_part([x for x in page.blocks if not any(first <= x[0] < last for first, last in gone)]))
            columns = [batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    joined = _keyed(pages).join(templates(parse(pages)), "page", "left").select("page_id", "url", "html", "template")
    return joined.mapInArrow(texts, "page_id long, url string, text string, n_chars long")
