"""Extracts the main text of web pages, with the help of each host's page template.

Pages of one host are made from a template.  Its tokens, elements at their place and
texts at theirs, show in how they occur: tokens with the same count on every page
form an equivalence class.  A class is valid when enough of the host's different
articles have it and it holds elements as well as texts.  Valid classes nest by their
pages: the outermost, found on every page, runs through the articles too, and its texts,
such as "Share this page", belong to the template wherever their place recurs.  Inner
classes give texts of the template around the articles only, so a paragraph that many
articles share stays.  What remains are the slots that each page fills.

Of the slots, those count that lie in the page's article, or anywhere if no element
is marked as one, and not in menus, page headers, footers, sidebars, notices,
adverts, forms or reader comments.  Names such as "has-sidebar" on an element around
the longest article say nothing about that article.

Defined results: a null or empty page has the empty text; hosts with few pages have
no template; pages with equal article text count once for the template, so an article
under many URLs stays; a null URL is a host.  Pages of any length are read whole, in time
that grows with their length; elements nested over 100 deep share the place of the 100th.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.llm.texts import column, from_texts, texts_of
from ranklake.llm.url_filter import host_of
from ranklake.session import stash

#: Elements whose content is not text of the page.
DROPPED = set("script style noscript template title textarea iframe svg select object".split())
NAME = re.compile(r"/?([a-zA-Z][^\s/>]*)")
#: What ends a tag, or begins a quoted value in it.
IN_TAG = re.compile(r""">|=\s*(["'])""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr img".split()
)
#: Elements that end an open paragraph, or an open item of their own kind.
CLOSES = {name: {name} for name in "li dt dd tr td th option".split()}
ASIDE = set("nav footer aside form button menu dialog head".split())
#: Words in an element's class, id or role that mark it as beside the main text.
ADVERTS = set("ad ads advert adverts advertisement banner promo sponsored".split())
ASIDE_NAMES = ADVERTS | set(
    "alert breadcrumb breadcrumbs comment comments consent cookie cookies discussion footer menu modal nav navbar "
    "navigation newsletter notice notification popup related replies responses share sidebar social subscribe".split()
)
#: Words that may stand beside these in one name; with any other word, as in "related-work", it says nothing.
BESIDE_NAMES = set(
    "area articles aside bar block bottom box button buttons container form icons inner item items left links list "
    "main media message outer page panel posts primary right secondary section sign signup site slot stories thread "
    "top unit up widget widgets wrap wrapper".split()
)
MAIN = {"article", "main"}
#: Elements whose names describe the page, not a part beside its main text.
WHOLE = MAIN | {"html", "body"}


#: Tokens of pages that leave a task together.
TOKENS_AT_ONCE = 50_000


class Named:
    """An element whose names mark it as beside the main text, and the nearest such element around it."""

    def __init__(self, around: Named | None):
        self.around = around


class Article:
    """An outermost article, or a main element for what lies in no article."""

    def __init__(self, name: str, around: Named | None):
        self.name, self.around = name, around


class Block(NamedTuple):
    """An element or a text at its place."""

    place: str
    #: Empty for elements.
    text: str
    article: Article | None
    #: Whether a tag such as nav marks it as beside the main text.
    aside: bool
    named: Named | None


class Tag(NamedTuple):
    """A tag, or a comment or dropped element without a name, and where it starts and ends."""

    start: int
    end: int
    name: str = ""
    closes: bool = False
    attributes: str = ""


def tags(page: str) -> Iterator[Tag]:
    """The markup of a page in one pass, whatever it holds.

    A tag that never ends is text, like a lone "<"; a comment or dropped element that
    never ends takes the rest of the page.
    """
    last = {quote: page.rfind(quote) for quote in "\"'"}
    at = page.find("<")
    while at >= 0:
        name = NAME.match(page, at + 1)
        if page.startswith(("!", "?"), at + 1):
            mark = "-->" if page.startswith("!--", at + 1) else ">"
            end = page.find(mark, at + 2)
            end = len(page) if end < 0 else end + len(mark)
            yield Tag(at, end)
        elif name:
            found = IN_TAG.search(page, name.end())
            while found and found[1]:
                # A quote that is never closed is no quote.
                closed = found.end() <= last[found[1]]
                found = IN_TAG.search(page, page.find(found[1], found.end()) + 1 if closed else found.end())
            if not found:
                return
            end, closes, word = found.end(), page[at + 1] == "/", name[1].lower()
            if word in DROPPED and not closes:
                if word != "svg" or page[end - 2] != "/":
                    close = re.compile(rf"</{word}(?![^\s/>])[^>]*>?", re.IGNORECASE).search(page, end)
                    end = close.end() if close else len(page)
                yield Tag(at, end)
            else:
                yield Tag(at, end, word, closes, page[name.end() : end - 1])
        else:
            end = at + 1
        at = page.find("<", end)


def marked(attributes: str, inline: bool) -> bool:
    """Whether an element's names mark it as beside the main text; a part of a line only as an advert."""
    for found in NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            words = {word for word in re.split(r"[^a-z]+", name) if word}
            if words & (ADVERTS if inline else ASIDE_NAMES) and words <= ASIDE_NAMES | BESIDE_NAMES:
                return True
    return False


def blocks(page: str) -> Iterator[Block]:
    """Each element and text block of a page."""
    # Of each open element: its name, place, article, whether it is aside, by name, and whether its text is hidden.
    stack: list[tuple[str, str, Article | None, bool, Named | None, bool]] = [("", "", None, False, None, False)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    at = 0

    def text_block() -> Iterator[Block]:
        words = " ".join("".join(parts).split())
        parts.clear()
        if words:
            yield Block(stack[-1][1], words, *stack[-1][2:5])

    def close(depth: int) -> None:
        opened.subtract(entry[0] for entry in stack[depth:])
        del stack[depth:]

    for tag in tags(page):
        if tag.start > at and not stack[-1][5]:
            parts.append(html.unescape(page[at : tag.start]))
        at, name = tag.end, tag.name
        if not name:
            continue
        inline = name in INLINE
        if name in ("br", "td", "th"):
            parts.append(" ")
        elif not inline:
            yield from text_block()
        if name in VOID:
            continue
        if tag.closes:
            if opened[name] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name))
            continue
        if not inline:
            while stack[-1][0] in INLINE or stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(name, ()):
                close(len(stack) - 1)
        _, place, article, aside, named, hidden = stack[-1]
        if name in MAIN and (article is None or article.name == "main" and name == "article"):
            article = Article(name, named)
        aside = aside or name in ASIDE or name == "header" and article is None
        if name not in WHOLE and marked(tag.attributes, inline):
            named, hidden = (named, True) if inline else (Named(named), hidden)
        if not inline:
            place = f"{place}/{name}" if len(stack) < 100 else place
            yield Block(place, "", article, aside, named)
        stack.append((name, place, article, aside, named, hidden))
        opened[name] += 1
    if not stack[-1][5]:
        parts.append(html.unescape(page[at:]))
    yield from text_block()


def token(place: str, text: str) -> int:
    """An element or text at its place, as a signed 64-bit hash."""
    return xxhash.xxh3_64_intdigest(f"{place}\n{text}".encode("utf-8", "surrogatepass")) - (1 << 63)


def main_blocks(found: Iterable[Block]) -> list[Block]:
    """The texts of a page's article, or of the whole page, without those beside the main text."""
    texts = [block for block in found if block.text and not block.aside]
    lengths: Counter[Article] = Counter()
    for block in texts:
        if block.article and block.named is block.article.around:
            lengths[block.article] += len(block.text)
    around: set[Named | None] = {None}
    named = max(lengths, key=lengths.__getitem__).around if lengths else None
    while named:
        around.add(named)
        named = named.around
    texts = [block for block in texts if block.named in around]
    return [block for block in texts if block.article] or texts


def main_text(page: str, template: set[int]) -> str:
    """The page's main text, without texts of the template."""
    return "\n\n".join(block.text for block in main_blocks(blocks(page)) if token(block.place, block.text) not in template)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each token of a page: whether it is an element and in an article, the page's article, and a hash of that and the token's count."""
    schema = pa.schema(
        [("host", pa.string()), ("token", pa.int64()), ("element", pa.bool_()), ("inside", pa.bool_()), ("article", pa.int64()), ("seen", pa.int64())]
    )
    for batch in batches:
        rows = []
        for host, page in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
            found = list(blocks(page.decode()))
            counts = Counter((block.place, block.text, block.article is not None) for block in found)
            article = "\n\n".join(block.text for block in main_blocks(found)).encode("utf-8", "surrogatepass")
            digest = xxhash.xxh3_64_digest(article)
            own = int.from_bytes(digest, "big", signed=True)
            for (place, text, inside), count in counts.items():
                seen = xxhash.xxh3_64_intdigest(digest + str(count).encode()) - (1 << 63)
                rows.append((host, token(place, text), not text, inside, own, seen))
            if len(rows) >= TOKENS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def templates(pages: DataFrame, min_pages: int = 5, min_share: float = 0.5) -> DataFrame:
    """``host`` and ``template``, the tokens of its template's texts, from rows of ``host`` and ``html``."""
    fields = "host string, token bigint, element boolean, inside boolean, article bigint, seen bigint"
    seen = pages.select("host", "html").mapInArrow(_occurrences, fields)
    # One count stands for all pages with the same article.
    once = seen.groupBy("host", "token", "element", "article").agg(F.min("seen").alias("seen"), F.max("inside").alias("inside"))
    # The set of (article, count) pairs is a token's occurrence vector; its exclusive-or stands for it.
    vectors = once.groupBy("host", "token", "element").agg(
        F.bit_xor("seen").alias("vector"), F.count("*").alias("pages"), F.max("inside").alias("inside")
    )
    vectors = stash(vectors.where(F.col("pages") >= min_pages), "html-vectors")
    hosts = vectors.groupBy("host").agg(F.max("pages").alias("of_pages"))
    # Classes nest by their pages.  The outermost, on every page, runs through the articles; inner ones frame them.
    of_template = ~F.col("element") & (~F.col("inside") | (F.col("pages") == F.col("of_pages")))
    classes = vectors.join(hosts, "host").groupBy("host", "vector").agg(
        F.max(F.col("pages") >= min_share * F.col("of_pages")).alias("common"),
        F.bool_or("element").alias("framed"),
        F.collect_set(F.when(of_template, F.col("token"))).alias("texts"),
    )
    valid = classes.where(F.col("framed") & F.col("common"))
    return valid.groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("template"))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Every row's ``page_id``, ``url`` and main ``text``."""
    url = column(url_col).cast("string")
    rows = pages.select(
        column(id_col).alias("page_id"), url.alias("url"), host_of(url).alias("host"), column(html_col).alias("html")
    )
    known = stash(templates(rows), "html-templates")

    def compute(batch: list[bytes], tokens: list[list[int] | None]) -> tuple[list[str]]:
        return ([main_text(page.decode(), set(own or ())) for page, own in zip(batch, tokens)],)

    joined = rows.join(known, "host", "left")
    return from_texts(joined, ["page_id", "url"], "html", "text string", compute, beside=["template"])
