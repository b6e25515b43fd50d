"""Main text of web pages.

Marked-up noise (menus, headers with the headlines in them, forms, scripts, notices and so on)
is skipped, unless it wraps the main element.  The text of ``article`` and ``main`` elements is
kept as it is, also where other pages reprint it; what stands in ``main`` beside a longer
``article`` is not part of it.
Pages without such an element are compared with all others of their host: every run of
words is dealt by its hash, so that its copies meet wherever they stand, and runs that
several pages hold are boilerplate.  The blocks' remaining words are the text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palate.llm.tables import bound_batches, read_table, saved

MAIN = {"article", "main"}
NOISE = {
    "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "noscript", "template",
    "iframe", "svg", "canvas", "object",
}
NOISE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|popup|modal|newsletter|"
    r"subscribe|comments?|replies|sidebar|menu|navigation|nav|breadcrumbs?|share|social|related|footer|header)(?:$|[\s_-])",
    re.I,
)
# Inside a main element, names such as "share-prices" are the article's own: only those made up
# of noise and these words are noise.
PARTS = re.compile(
    r"(?:area|bar|block|bottom|box|buttons?|container|content|form|icons?|inner|items?|links?|lists?|media|outer|panel|"
    r"posts?|section|slot|stories|story|top|unit|widget|wrap|wrapper|\d+)$",
    re.I,
)
NOISE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
TAG = re.compile(
    r"<!--.*?(?:-->|$)|<(?P<raw>script|style|textarea|title)\b.*?(?:</(?P=raw)\s*>|$)"
    # As in browsers, a tag or quoted value that is never closed reaches to the end of the page.
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:\"[^\"]*(?:\"|$)|'[^']*(?:'|$)|[^'\">])*+)(?:>|$)|<[/!?][^>]*(?:>|$)",
    re.I | re.S,
)
# Start tags that end an open element whose end tag is left out: the elements that they
# end, and those that they do not look beyond.
CELLS = ({"td", "th"}, {"tr", "table"})
ITEMS = ({"dt", "dd"}, {"dl"})
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ITEMS, "dd": ITEMS, "td": CELLS, "th": CELLS, "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
ENDS_P = {
    "address", "article", "aside", "blockquote", "details", "dialog", "div", "dl", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre",
    "section", "table", "ul",
}
KEEPS_P = {"button", "table", "td", "th", "object", "template"}
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _is_noise_name(value: str, strict: bool) -> bool:
    """Whether a class or id names noise; if ``strict``, only by all parts of a word."""
    if not strict or not NOISE_NAMES.search(value):
        return NOISE_NAMES.search(value) is not None
    words = ([p for p in re.split("[_-]+", word) if p] for word in value.split())
    return any(
        any(map(NOISE_NAMES.search, parts)) and all(NOISE_NAMES.search(p) or PARTS.match(p) for p in parts)
        for parts in words
    )


def _is_noise(name: str, rest: str, strict: bool) -> bool:
    if name in NOISE:
        return True
    if name in ("main", "html", "body"):
        return False
    for key, *values in NAMED.findall(rest) if rest else ():
        value = "".join(values)
        if value.lower() in NOISE_ROLES if key.lower() == "role" else _is_noise_name(value, strict):
            return True
    return False


def element_ends(tags: list[re.Match], size: int) -> dict[int, tuple[int, int]]:
    """Per start tag, by its place in ``tags``: the place of the first tag after its element
    and where the element ends in the page of ``size`` characters."""
    ends: dict[int, tuple[int, int]] = {}
    places: list[int] = []
    names: list[str] = []
    opened: Counter[str] = Counter()

    def close(which: set[str], within: set[str], before: tuple[int, int], own: tuple[int, int]) -> None:
        if not any(opened[name] for name in which):
            return
        for i in range(len(names) - 1, -1, -1):
            if names[i] in which:
                ends.update(dict.fromkeys(places[i:], before))
                ends[places[i]] = own
                opened.subtract(names[i:])
                del places[i:], names[i:]
                return
            if names[i] in within:
                return

    for at, tag in enumerate(tags):
        name = (tag["name"] or "").lower()
        before = (at, tag.start())
        if not name:
            continue
        if tag["close"]:
            close({name}, set(), before, (at + 1, tag.end()))
            continue
        if name in ENDS_P:
            close({"p"}, KEEPS_P, before, before)
        if name in ENDS:
            close(*ENDS[name], before, before)
        if name not in VOID:
            places.append(at)
            names.append(name)
            opened[name] += 1
    ends.update(dict.fromkeys(places, (len(tags), size)))
    return ends


def page_blocks(page: str | None) -> tuple[bool, list[str]]:
    """Whether the page has a main element, and the blocks of it, or else of the page."""
    blocks: list[tuple[str, str]] = []  # the kind of main element around a block, and its text
    parts: list[str] = []
    at = 0
    page = page or ""
    tags = list(TAG.finditer(page))
    ends = element_ends(tags, len(page))
    names = {i: tags[i]["name"].lower() for i in ends}
    inside = Counter()
    noise: set[int] = set()
    main_end = 0
    for i in sorted(ends):
        if _is_noise(names[i], tags[i]["rest"], strict=i < main_end):
            noise.add(i)
        elif names[i] in MAIN:
            main_end = max(main_end, ends[i][0])
    mains = sorted(i for i in ends if names[i] in MAIN and i not in noise)

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(("article" if inside["article"] else "main" if inside["main"] else "", text))

    place = 0
    while place < len(tags):
        tag = tags[place]
        parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if place in noise and bisect(mains, place) == bisect(mains, ends[place][0] - 1):
            flush()
            place, at = ends[place]
            continue
        if name and name not in INLINE:
            flush()
            if name in MAIN:
                inside[name] = max(0, inside[name] + (-1 if tag["close"] else 1))
        place += 1
    parts.append(page[at:])
    flush()
    sizes = Counter()
    for kind, text in blocks:
        sizes[kind] += len(text)
    wanted = {"article"} if sizes["article"] > sizes["main"] else MAIN if mains else {""}
    return bool(mains), [text for kind, text in blocks if kind in wanted]


def read_blocks(page: Column) -> Column:
    """Struct of ``has_main`` and ``blocks`` of a page's html; null has no blocks."""

    @F.arrow_udf("has_main boolean, blocks array<string>")
    def read(pages: pa.Array) -> pa.Array:
        found = [page_blocks(p) for p in pages.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.bool_()), pa.array([f[1] for f in found], pa.list_(pa.string()))],
            ["has_main", "blocks"],
        )

    return read(page)


def run_hashes(words: list[str], run: int) -> list[int]:
    """A signed 64-bit hash of the ``run`` words from each word on that has so many."""
    texts = (" ".join(words[i : i + run]) for i in range(len(words) - run + 1))
    return [h - (1 << 64) if h >> 63 else h for h in map(xxhash.xxh3_64_intdigest, texts)]


def without_runs(text: str, common: set[int], run: int) -> str:
    """The text without the words of runs whose hash is in ``common``."""
    words, kept, covered = text.split(" "), [], 0
    hashes = run_hashes(words, run)
    for i, word in enumerate(words):
        if i < len(hashes) and hashes[i] in common:
            covered = i + run
        if i >= covered:
            kept.append(word)
    return " ".join(kept)


def common_runs(texts: DataFrame, run: int, min_pages: int) -> DataFrame:
    """``host, digest, common`` per row of ``texts`` (host, digest, text; all different) with
    hashes of runs that ``min_pages`` texts of its host hold, or all of a host's texts if it
    has fewer, but at least two."""

    @F.arrow_udf("array<long>")
    def runs_of(texts: pa.Array) -> pa.Array:
        return pa.array([list(set(run_hashes(t.split(" "), run))) for t in texts.to_pylist()], pa.list_(pa.int64()))

    runs = saved(texts.select("host", "digest", F.explode(runs_of("text")).alias("run")), "runs")
    held = runs.groupBy("host", "run").agg(F.count(F.lit(1)).alias("pages")).where("pages > 1")
    small = texts.groupBy("host").agg(F.count(F.lit(1)).alias("size")).where(F.col("size").between(2, min_pages - 1))
    few = held.where(F.col("pages") < min_pages).join(small, "host").where("pages = size")
    common = held.where(F.col("pages") >= min_pages).select("host", "run").unionByName(few.select("host", "run"))
    return runs.join(common, ["host", "run"]).groupBy("host", "digest").agg(F.collect_list("run").alias("common"))


def main_text(pages: DataFrame, run: int = 8, min_pages: int = 5) -> DataFrame:
    """``page_id, url, text`` per row of ``pages`` (page_id, url, html).

    Pages of a host with the same text count as one, so that copies of a page do not
    make its text boilerplate.
    """
    bound_batches(pages.sparkSession)
    read = saved(pages.select("page_id", "url", read_blocks(F.col("html")).alias("page")).select("page_id", "url", "page.*"), "pages")
    read = read.select("page_id", "url", "has_main", F.array_join("blocks", " ").alias("text"))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1)), F.lit(""))
    loose = read.where("NOT has_main").withColumns({"host": host, "digest": F.sha2("text", 256)})
    texts = loose.groupBy("host", "digest").agg(F.min("text").alias("text"))

    @F.arrow_udf("string")
    def clean(texts: pa.Array, common: pa.Array) -> pa.Array:
        found = zip(texts.to_pylist(), common.to_pylist())
        return pa.array([without_runs(t, set(c), run) if c else t for t, c in found], pa.string())

    cleaned = loose.join(common_runs(texts, run, min_pages), ["host", "digest"], "left")
    return read.where("has_main").select("page_id", "url", "text").unionByName(
        cleaned.select("page_id", "url", clean("text", "common").alias("text"))
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
