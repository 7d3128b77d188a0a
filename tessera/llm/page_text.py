"""Main text of web pages, with one wrapper inferred for each host.

A page is read as a stream of block tags and text slots. Neighbouring repeats of a group become one
repeated group, so that a menu of three links and one of nine look alike. The streams of a host are then
aligned one after the other: what only some of them have becomes optional. The result is an
expression without alternatives, such as ``<body> (<nav!> (<li> # </li>)+ </nav>)? <article> ...``.
Parts whose element or names show that they are no main text (menus, forms, adverts, comments and the like) are marked ``!``.

Each slot of the wrapper has a place, the elements around it. The texts that the pages of a host have there tell what it is for: the
articles are where the most text lies that changes from page to page, and outside articles a slot that never changes is furniture.

Equal streams of a host count once before they are aligned, and a host with many different streams is
aligned in parts first, so no task sees all pages of a large host.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tessera.functions.ranking import join_on
from tessera.session import store_step
from tessera.sources.tables import read_table

# Elements that end the text block before them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose text is never main text.
NOT_TEXT = frozenset("aside dialog fieldset footer form head menu nav".split())
# Words in class, id or role that mark such elements, if the name has no other word but those that describe its form.
NOT_TEXT_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer login menu modal nav navbar navigation newsletter notice notices popup promo recommended related share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
FORM_NAMES = frozenset(
    "area articles bar block body bottom box buttons col column container content first form global group head icons inner item items "
    "last left level links list main media module outer page panel posts primary reader right row section secondary site slot stories "
    "text thread top unit user wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An element of these ends an open one of the same kind.
SELF_ENDING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Where the articles of a host can be: in elements of these names, the innermost counting, or elsewhere in the page.
REGIONS = ("article", "main", "body")
LONGEST_GROUP = 12
# Streams that one task aligns.
STREAMS = 256
# A text outside articles that so many pages of a host share, and no page has otherwise, is furniture.
FIXED_PAGES = 5

# What these elements hold is never read as tags; without an end, they last to the end of the page.
_RAW = "script|style|title|textarea|iframe|noscript"
# Left out with all they hold, if they end.
DROPPED = frozenset("button canvas object select svg template".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({_RAW})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.IGNORECASE)


def _is_marked(name: str, attributes: str, stack: list[str]) -> bool:
    if name in NOT_TEXT or (name == "header" and "article" not in stack):
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    if _HIDDEN.search(attributes):
        return True
    if name in HEADINGS and ("article" in stack or "main" in stack):
        return False
    for match in _NAMES.finditer(attributes):
        for label in (match[1] or match[2] or match[3] or "").lower().split():
            words = {w for w in re.split(r"[\W_\d]+", label) if w}
            telling = words - FORM_NAMES
            if telling and telling <= NOT_TEXT_NAMES or words == {"header"} and "article" not in stack:
                return True
    return False


def read_blocks(page: str) -> Iterator[tuple[str, tuple[str, ...] | None]]:
    """Tags as ``<name>`` and ``</name>``, and text blocks, each with the open elements around it (None for tags)."""
    stack: list[str] = []
    pieces: list[str] = []

    def flush():
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield text, tuple(stack)

    def close(names):
        while stack:
            last = stack.pop()
            yield f"</{last}>", None
            if last.rstrip("!") in names:
                return

    position = 0
    endless: set[str] = set()
    while token := _TOKEN.search(page, position):
        pieces.append(page[position : token.start()])
        position = token.end()
        name = (token[3] or "").lower()
        if name in DROPPED and not token[2] and name not in endless and not token[4].endswith("/"):
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.IGNORECASE).search(page, position)
            if end:
                position = end.end()
            else:
                endless.add(name)
            continue
        if name == "br":
            pieces.append(" ")
        if name not in BLOCKS:
            # A marked inline element would need its own end; its text stays.
            continue
        yield from flush()
        open_names = [s.rstrip("!") for s in stack]
        if token[2]:
            if name in open_names:
                yield from close({name})
            continue
        if open_names and open_names[-1] == "p":
            yield from close({"p"})
        ends = SELF_ENDING.get(name, ())
        if stack and stack[-1].rstrip("!") in ends:
            yield from close(ends)
        if name != "hr":
            stack.append(name + "!" * _is_marked(name, token[4] or "", stack))
            yield f"<{stack[-1]}>", None
    pieces.append(page[position:])
    yield from flush()


def fold(items: list[str]) -> list[str]:
    """Replace neighbouring repeats of a group of items by one repeated group, shortest groups first."""
    for size in range(1, LONGEST_GROUP + 1):
        out, i = [], 0
        while i < len(items):
            group = items[i : i + size]
            end = i + size
            while items[end : end + size] == group:
                end += size
            if end > i + size:
                body = "".join(group)
                out.append(body if size == 1 and body.endswith(")+") else f"({body})+")
                i = end
            else:
                out.append(items[i])
                i += 1
        items = out
    return items


def stream_of(blocks: Iterable[tuple[str, tuple[str, ...] | None]]) -> str:
    """The folded tags and slots of a page, separated by spaces."""
    return " ".join(fold([tag if around is None else "#" for tag, around in blocks]))


def page_stream(page: str | None) -> str:
    return stream_of(read_blocks(page or ""))


def _plain(item: str) -> str:
    """An item without its marks for optional and repeated parts."""
    item = item.removesuffix("?")
    return item[1:-2] if item.endswith(")+") else item


def _with_groups(items: list[str], bodies: set[str]) -> list[str]:
    """Write a group that other streams repeat as repeated, where this one has it once."""
    out, i = [], 0
    while i < len(items):
        text, end = items[i], i + 1
        while text not in bodies and end < len(items) and any(b.startswith(text) for b in bodies):
            text += items[end]
            end += 1
        found = text in bodies
        out.append(f"({text})+" if found else items[i])
        i = end if found else i + 1
    return out


def align(streams: list[str]) -> str:
    """One expression for all streams: items that only some have are optional (``?``)."""
    split = [stream.split() for stream in sorted(streams)]
    bodies = {_plain(item) for items in split for item in items if item.removesuffix("?").endswith(")+")}
    wrapper, *others = [_with_groups(items, bodies) for items in split]
    for other in others:
        merged: list[str] = []
        matcher = SequenceMatcher(None, [_plain(x) for x in wrapper], [_plain(x) for x in other], autojunk=False)
        for kind, a, b, c, d in matcher.get_opcodes():
            if kind == "equal":
                for x, y in zip(wrapper[a:b], other[c:d]):
                    optional = x.endswith("?") or y.endswith("?")
                    merged.append(max(x.removesuffix("?"), y.removesuffix("?"), key=lambda i: i.endswith(")+")) + "?" * optional)
            else:
                merged += [x.removesuffix("?") + "?" for x in wrapper[a:b] + other[c:d]]
        wrapper = merged
    return " ".join(wrapper)


def places_of(wrapper: str) -> list[str]:
    """The place of every slot of a wrapper: the elements around it, from the outermost."""
    stack, places = [], []
    for tag in re.findall(r"#|</?[^<>]+>", wrapper):
        if tag == "#":
            places.append("/".join(stack))
        elif tag[1] != "/":
            stack.append(tag[1:-1])
        elif tag[2:-1] in stack:
            while stack.pop() != tag[2:-1]:
                pass
    return places


def _region(place: str) -> str:
    return next((e for e in reversed(place.split("/")) if e in REGIONS[:2]), "body")


def region_of(wrapper: str, sizes: dict[str, int] | None = None) -> str:
    """Where the articles of a host are: in the region whose slots hold the most changing text.

    ``sizes`` has the characters of changing text by place; without it, every slot counts the same.
    """
    found: dict[str, int] = {}
    for place in dict.fromkeys(places_of(wrapper)) if sizes is not None else places_of(wrapper):
        if "!" not in place:
            found[_region(place)] = found.get(_region(place), 0) + (1 if sizes is None else sizes.get(place, 0))
    return max(REGIONS, key=lambda r: found.get(r, 0)) if found else ""


def main_text(page: str | None, region: str, furniture: frozenset[str] = frozenset()) -> str:
    """Text blocks in ``region`` of the page and outside marked elements, with an empty line between them.

    A page that has most of its text in another region, or none in this one, gives the text there. Outside articles, slots in
    ``furniture`` (places whose text never changes) are left out.
    """
    kept: dict[str, list[str]] = {}
    for text, around in read_blocks(page or ""):
        place = "!" if around is None else "/".join(around)
        if "!" not in place:
            where = _region(place)
            if where == "article" or place not in furniture:
                kept.setdefault(where, []).append(text)
    sizes = {r: sum(map(len, texts)) for r, texts in kept.items()}
    largest = max(sizes, key=sizes.get, default="")
    chosen = region if 2 * sizes.get(region, 0) >= sizes.get(largest, 0) else largest
    return "\n\n".join(kept.get(chosen, []))


SLOT = StructType().add("place", StringType()).add("text", LongType()).add("size", LongType())
PARSED = StructType().add("stream", StringType()).add("slots", ArrayType(SLOT))


@F.pandas_udf(PARSED)
def _parse(pages: pd.Series) -> pd.DataFrame:
    rows = []
    for page in pages:
        blocks = list(read_blocks(page))
        texts: dict[str, list[str]] = {}
        for text, around in blocks:
            if around is not None and not any(e.endswith("!") for e in around):
                texts.setdefault("/".join(around), []).append(text)
        slots = [{"place": p, "text": xxhash.xxh3_64_intdigest("\n".join(t)) >> 1, "size": sum(map(len, t))} for p, t in texts.items()]
        rows.append((stream_of(blocks), slots))
    return pd.DataFrame(rows, columns=["stream", "slots"])


@F.pandas_udf(StringType())
def _align(groups: pd.Series) -> pd.Series:
    return groups.map(lambda streams: align(list(streams)))


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series, wrappers: pd.Series, slots: pd.Series) -> pd.Series:
    known: dict = {}
    texts = []
    for page, wrapper, host_slots in zip(pages, wrappers, slots):
        if wrapper not in known:
            found = [] if host_slots is None else host_slots
            sizes = {s["place"]: s["size"] for s in found if not s["fixed"]}
            known[wrapper] = region_of(wrapper or "", sizes or None), frozenset(s["place"] for s in found if s["fixed"])
        texts.append(main_text(page, *known[wrapper]))
    return pd.Series(texts, dtype=object)


def host_of(url):
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\w+://([^/?#]+)", 1))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``pages``: ``url``, ``html``. Returns ``host``, ``wrapper`` and ``slots``: by place, the characters of text there, and ``fixed`` where at
    least ``FIXED_PAGES`` pages have the same text. Pages without a host share one wrapper."""
    parsed = store_step(pages.select(
        host_of(F.col("url")).alias("host"), _parse(F.coalesce("html", F.lit(""))).alias("page")
    ).select("host", "page.*"), "page_text")
    same = (F.min("text") == F.max("text")) & (F.count("*") >= FIXED_PAGES)
    slots = parsed.select("host", F.inline("slots")).groupBy("host", "place").agg(F.sum("size").alias("size"), same.alias("fixed")).groupBy(
        "host"
    ).agg(F.collect_list(F.struct("place", "size", "fixed")).alias("slots"))
    streams = store_step(parsed.select("host", "stream").distinct(), "page_text")
    while True:
        counts = streams.groupBy("host").agg(F.count("*").alias("n"))
        last = counts.filter(F.col("n") > STREAMS).isEmpty()
        part = F.pmod(F.xxhash64("stream"), F.ceil(F.col("n") / STREAMS)).alias("part")
        groups = streams.join(counts, "host").groupBy("host", part).agg(F.collect_set("stream").alias("streams"))
        streams = store_step(groups.select("host", _align("streams").alias("stream")), "page_text")
        if last:
            return streams.withColumnRenamed("stream", "wrapper").join(slots, "host", "left")


def extract_texts(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``, ``html``): its main text and the length of it.

    Null and empty pages have an empty text. Repeated pages are read each, and very long ones whole.
    """
    pages = pages.select("page_id", "url", "html")
    wrappers = store_step(infer_wrappers(pages), "page_text")
    joined = join_on(pages.withColumn("host", host_of(F.col("url"))), wrappers, ["host"], "left")
    texts = joined.select("page_id", "url", _main_text(F.coalesce("html", F.lit("")), "wrapper", "slots").alias("text"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page of the folder."""
    return extract_texts(read_table(spark, base, "pages"))
