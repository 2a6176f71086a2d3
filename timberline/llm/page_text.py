"""Main text of web pages by wrapper induction.

Pages of one host come from a few templates. Pages whose text lies in the same frames
(:data:`FRAMES`) have one shape, and each frequent shape is a template of its own;
pages of rare shapes go with the host's most frequent one. Each page's tree of elements
is aligned with that of its template's first page by simple tree matching; copies count
once, and pages without text don't count. Nodes whose text stays
the same across these pages are template; the rest are slots. Parts whose element or
name says that they are menus, adverts, forms, comments and the like are left out.
The element that holds most of the text of the slots is the host's core. Titles and
leads often stand beside it, so the main text of a page is what the core holds there,
and all but the host's constant texts in the smallest element that holds every slot.
A core that is an ``article`` or ``main`` stands for itself. A page without the core
falls back on its own ``article`` or ``main``, and then on its body without the
host's constant texts.

Character references are decoded and white space within a block becomes one space.
Blocks are joined by line feeds. Null or empty pages have an empty text. Rows
without ``page_id`` are left out; repeated rows give repeated results. A missing
or odd ``url`` counts as a host of its own.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm import blocks

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>",
    re.S,
)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements without an end tag, those whose content is no markup, and those that begin a new block.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style title textarea iframe noembed noframes xmp".split())
BLOCK = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary"
    " table tbody tfoot thead tr ul caption".split()
)
_CLOSING = {tag: re.compile(f"</{tag}", re.I) for tag in RAW}
#: Elements that are never main text.
ASIDE = set(
    "head nav footer aside form script style title textarea iframe noscript template button select svg menu dialog"
    " noembed noframes xmp object canvas audio video".split()
)
#: Words in a class, id or role that name such parts.
NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr"
    " notice notices alert popup modal overlay newsletter subscribe subscription signup login sidebar widget widgets"
    " related recommended comment comments disqus replies share sharing social nav navbar navigation menu breadcrumb"
    " breadcrumbs footer contentinfo complementary search toolbar pagination pager".split()
)
HEADER_NAMES = {"header", "masthead", "topbar"}
#: Elements that an opening tag ends, and where the search for them stops.
ENDS = {
    **dict.fromkeys(BLOCK - {"html", "body", "tbody", "tfoot", "thead", "tr", "option", "optgroup", "caption"}, {"p"}),
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
SCOPES = set("html body table ul ol dl div article section main td th blockquote nav aside footer header form".split())
#: Levels of elements that are aligned; text further down counts for the last of them.
LEVELS = 48
#: Elements whose nesting, down to a few levels, makes a page's shape.
FRAMES = set("body article main section div table center".split())
FRAME_LEVELS = 4
#: A frequent shape has so many pages, and at least this share of its host's.
SHAPE_PAGES, SHAPE_SHARE = 3, 0.05


@lru_cache(1 << 14)
def _kind(tag: str, attributes: str, inside: bool) -> tuple[str, bool]:
    """An element's label, and whether it is no main text."""
    named = " ".join(x[1] or x[2] or x[3] for x in _NAMED.findall(attributes)) if "=" in attributes else ""
    if not named:
        return tag, tag in ASIDE or (tag == "header" and not inside)
    parts = set(re.split(r"[^a-z0-9]+", named.lower()))
    header = (tag == "header" or bool(parts & HEADER_NAMES)) and not inside
    return f"{tag}.{named}", tag in ASIDE or header or (tag not in ("html", "body") and bool(parts & NAMES))


def events(page: str) -> Iterator[tuple]:
    """("open", label, tag, aside), ("close", number of elements) and ("text", text) in page order."""
    stack: list[str] = []
    inside = place = 0
    while found := _TOKEN.search(page, place):
        if found.start() > place:
            yield "text", page[place : found.start()]
        place = found.end()
        end, tag = found[1] or found[4], (found[2] or found[5] or "").lower()
        if not tag:
            continue
        count = 0
        if end:
            if stack and stack[-1] == tag:
                count = 1
            elif tag in stack:
                count = stack[::-1].index(tag) + 1
        elif tag in ENDS:
            ending = ENDS[tag]
            for depth, name in enumerate(reversed(stack), 1):
                if name in ending:
                    count = depth
                elif name in SCOPES:
                    break
        if count:
            if inside:
                inside -= sum(x in ("article", "main") for x in stack[-count:])
            del stack[-count:]
            yield "close", count
        elif end and tag in BLOCK:
            yield "close", 0
        if end:
            continue
        attributes = found[3] or found[6] or ""
        label, aside = _kind(tag, attributes, inside > 0)
        yield "open", label, tag, aside
        if tag in VOID:
            yield "close", 1
            continue
        stack.append(tag)
        inside += tag in ("article", "main")
        if tag in RAW:
            stop = _CLOSING[tag].search(page, place)
            place = stop.start() if stop else len(page)
    if place < len(page):
        yield "text", page[place:]


def _framed(frame: tuple[str, ...], label: str, tag: str) -> tuple[str, ...]:
    return (*frame, label) if tag in FRAMES and len(frame) < FRAME_LEVELS else frame


def shape_of(frames: set[tuple[str, ...]]) -> int:
    """Checksum of the frames that hold text; 0 without any."""
    return crc32(repr(sorted(frames)).encode(errors="replace")) if frames else 0


def outline(page: str) -> tuple[list, int]:
    """The page's elements as nested lists, and its shape; asides have no text.

    Each has its label, checksum and length of the own text, children, checksum of its
    structure (the labels in it), number of elements in it, and length of all text in it.
    """
    root: list = ["", 0, 0, [], 0, 0, 0]
    stack, aside = [root], 0
    frames: list[tuple[str, ...]] = [()]
    filled = set()
    for event in events(page):
        if event[0] == "text":
            text = "" if aside else " ".join(unescape(event[1]).split())
            if text:
                node = stack[min(len(stack), LEVELS) - 1]
                node[1] = crc32(text.encode(errors="replace"), node[1])
                node[2] += len(text)
                filled.add(frames[-1])
        elif event[0] == "open":
            node = [event[1], 0, 0, [], 0, 0, 0]
            frames.append(_framed(frames[-1], event[1], event[2]))
            if len(stack) < LEVELS:
                stack[-1][3].append(node)
            stack.append(node)
            aside += bool(aside or event[3])
        else:
            del stack[len(stack) - event[1] :], frames[len(frames) - event[1] :]
            aside = max(0, aside - event[1])
    _sum_up(root)
    return root, shape_of(filled)


def _sum_up(node: list) -> None:
    node[4], node[5] = crc32(node[0].encode(errors="replace")), 1
    node[6] = node[2]
    for child in node[3]:
        _sum_up(child)
        node[6] += child[6]
        node[4] = crc32(child[4].to_bytes(4), node[4])
        node[5] += child[5]
    node[4] = crc32(b")", node[4])


def align(page: list, first: list, found: list[tuple[int, bool, int, int]]) -> None:
    """Simple tree matching: append what each pair of the best match has.

    That is the number of the first page's node, whether the text is the same, and the
    lengths of the page's own text there and of that in children without a partner.
    """
    known: dict[tuple[int, int], tuple[int, list]] = {}

    def match(a: list, b: list) -> tuple[int, list]:
        if not a[3] or not b[3]:
            return 1, []
        key = (id(a), id(b))
        if key not in known:
            # Equal subtrees at either end match each other.
            x, y, low, high = a[3], b[3], 0, 0
            most = min(len(x), len(y))
            while low < most and x[low][4] == y[low][4]:
                low += 1
            while high < most - low and x[-1 - high][4] == y[-1 - high][4]:
                high += 1
            pairs = [*zip(x[:low], y[:low]), *zip(x[len(x) - high :], y[len(y) - high :])]
            x, y, total = x[low : len(x) - high], y[low : len(y) - high], 1 + sum(p[5] for p, _ in pairs)
            if x and y:
                best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
                for i, p in enumerate(x, 1):
                    row, above = best[i], best[i - 1]
                    for j, q in enumerate(y, 1):
                        row[j] = max(row[j - 1], above[j], above[j - 1] + match(p, q)[0] if p[0] == q[0] else 0)
                i, j = len(x), len(y)
                total += best[i][j]
                while i and j:
                    if best[i][j] == best[i - 1][j]:
                        i -= 1
                    elif best[i][j] == best[i][j - 1]:
                        j -= 1
                    else:
                        i, j = i - 1, j - 1
                        pairs.append((x[i], y[j]))
            known[key] = total, pairs
        return known[key]

    todo = [(page, first, 0)]
    while todo:
        a, b, number = todo.pop()
        pairs = match(a, b)[1]
        alone = a[6] - a[2] - sum(p[6] for p, _ in pairs)
        found.append((number, a[1] == b[1] and a[2] == b[2], a[2], alone))
        if pairs:
            places, at = {}, number + 1
            for child in b[3]:
                places[id(child)] = at
                at += child[5]
            todo += [(p, q, places[id(q)]) for p, q in pairs]


def wrapper(first: list, counts: dict[int, dict[str, int]]) -> tuple[str, str, list[int]]:
    """Paths of the core and of the smallest element with all slots, and the checksums of constant texts."""
    constant, paths, at = [], [], -1

    def walk(node: list, path: str) -> int:
        """Length of the text that all pages have in slots below a node."""
        nonlocal at
        at += 1
        here = counts.get(at, {"aligned": 0, "same": 0, "own": 0, "alone": 0})
        fixed = here["aligned"] > 1 and 2 * here["same"] > here["aligned"]
        if fixed and node[2]:
            constant.append(node[1])
        place = len(paths)
        paths.append((path, 0))
        size = (0 if fixed else here["own"]) + here["alone"] + sum(walk(x, f"{path}/{x[0]}" if path else x[0]) for x in node[3])
        paths[place] = (path, size)
        return size

    total = walk(first, "")
    tag = lambda path: path.rpartition("/")[2].partition(".")[0]
    holders = [x for x, size in paths if size >= 0.7 * total > 0 and tag(x) in ("article", "main", "div", "section", "td", "center")]
    semantic = [x for x in holders if tag(x) in ("article", "main")]
    if semantic:
        return semantic[0], semantic[0], constant
    whole = [x for x, size in paths if size == total > 0 and tag(x) in BLOCK]
    return (holders or whole or [""])[-1], (whole or [""])[-1], constant


def main_text(page: str, wrappers: dict[int, tuple[str, str, frozenset[int]]]) -> str:
    """Text of the core and what varies beside it, or of the page's own article, or of its body without constant texts.

    ``wrappers`` has those of the host by shape; number -1 is for all other shapes.
    """
    found: list[tuple[str, str, bool]] = []
    held: list[str] = []
    stack: list[tuple[str, bool, bool, bool, tuple[str, ...]]] = [("", False, False, True, ())]
    filled = set()

    def end_block() -> None:
        if not held:
            return
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            found.append((text, *stack[-1][:2]))
            filled.add(stack[-1][4])

    for event in events(page):
        if event[0] == "text":
            if not stack[-1][2]:
                held.append(event[1])
        elif event[0] == "open":
            _, label, tag, aside = event
            if tag in BLOCK or aside:
                end_block()
            elif tag in ("br", "td", "th"):
                held.append(" ")
            path, semantic, hidden, _, frame = stack[-1]
            path = f"{path}/{label}" if path else label
            stack.append((path, semantic or tag in ("article", "main"), hidden or aside, aside or tag in BLOCK, _framed(frame, label, tag)))
        else:
            if held and (not event[1] or any(x[3] for x in stack[-event[1] :])):
                end_block()
            del stack[len(stack) - event[1] :]
    end_block()

    core, content, constant = wrappers.get(shape_of(filled)) or wrappers.get(-1, ("", "", frozenset()))
    varies = lambda text: crc32(text.encode(errors="replace")) not in constant
    within = lambda path, element: path == element or path.startswith(f"{element}/")
    if core and any(within(path, core) for _, path, _ in found):
        kept = [x for x, path, _ in found if within(path, core) or ((not content or within(path, content)) and varies(x))]
    else:
        kept = [x for x, _, semantic in found if semantic] or [x for x, _, _ in found if varies(x)]
    return "\n".join(kept)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""
    blocks.small_batches(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host")
    )

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [outline(x) for x in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "host": batch["host"],
                    "page_id": batch["page_id"],
                    "shape": pa.array([x for _, x in made], pa.int64()),
                    "outline": pa.array([json.dumps(x) for x, _ in made], pa.string()),
                }
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int, int], list[int]] = defaultdict(lambda: [0, 0, 0, 0])
        opened = lru_cache(64)(json.loads)
        for batch in batches:
            for name, template, page, first in zip(*(batch[x].to_pylist() for x in ("host", "template", "outline", "first")), strict=True):
                found: list[tuple[int, bool, int, int]] = []
                align(json.loads(page), opened(first), found)
                for node, same, own, alone in found:
                    counts = sums[name, template, node]
                    counts[0] += 1
                    counts[1] += same
                    counts[2] += own
                    counts[3] += alone
            if len(sums) > 1_000_000:
                yield tabled(sums)
                sums.clear()
        yield tabled(sums)

    def tabled(sums: dict) -> pa.RecordBatch:
        rows = [(*key, *counts) for key, counts in sums.items()]
        kinds = {"host": pa.string(), "template": pa.int64(), "node": pa.int32()} | dict.fromkeys(measures, pa.int64())
        return pa.RecordBatch.from_pydict({n: pa.array([r[i] for r in rows], k) for i, (n, k) in enumerate(kinds.items())})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for template, main, first, counts in zip(*(batch[x].to_pylist() for x in ("template", "main", "first", "counts")), strict=True):
                made = wrapper(json.loads(first), {x["node"]: x for x in counts})
                rows.append(json.dumps([[template, -1] if template == main else [template], *made]))
            yield pa.RecordBatch.from_pydict({"host": batch["host"], "wrapper": pa.array(rows, pa.string())})

    measures = ("aligned", "same", "own", "alone")
    outlined = blocks.stored(
        pages.select("host", "page_id", "html")
        .mapInArrow(outlines, "host string, page_id long, shape long, outline string")
        .where("shape != 0")
        .groupBy("host", "shape", "outline")
        .agg(F.min("page_id").alias("page_id")),
        "outlines",
    )
    shapes = blocks.stored(
        outlined.groupBy("host", "shape").agg(
            F.count("*").alias("n"), F.min_by("outline", F.struct("page_id", "outline")).alias("first")
        ),
        "shapes",
    )
    hosts = shapes.groupBy("host").agg(F.sum("n").alias("pages"), F.max(F.struct("n", "shape")).alias("most"))
    frequent = (F.col("n") >= SHAPE_PAGES) & (F.col("n") >= SHAPE_SHARE * F.col("pages"))
    templates = blocks.stored(
        shapes.join(hosts, "host")
        .where(frequent | (F.col("shape") == F.col("most.shape")))
        .select("host", F.col("shape").alias("template"), F.col("most.shape").alias("main"), "n", "first"),
        "templates",
    )
    # Where no shape is frequent, the host's only template takes all of its pages.
    aligned = outlined.join(templates, "host").where((F.col("shape") == F.col("template")) | (F.col("n") < SHAPE_PAGES))
    counts = (
        aligned.select("host", "template", "outline", "first")
        .mapInArrow(compare, "host string, template long, node int, aligned long, same long, own long, alone long")
        .groupBy("host", "template", "node")
        .agg(*(F.sum(x).alias(x) for x in measures))
    )
    # A template has as many counts as its first page has elements, and a host has few templates.
    by_template = counts.groupBy("host", "template").agg(F.collect_list(F.struct("node", *measures)).alias("counts"))
    wrappers = blocks.stored(
        by_template.join(templates, ["host", "template"])
        .select("host", "template", "main", "first", "counts")
        .mapInArrow(learn, "host string, wrapper string")
        .groupBy("host")
        .agg(F.concat(F.lit("["), F.array_join(F.collect_list("wrapper"), ","), F.lit("]")).alias("wrappers")),
        "wrappers",
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(256)
        def opened(wrappers: str | None) -> dict[int, tuple[str, str, frozenset[int]]]:
            listed = json.loads(wrappers or "[]")
            return {x: (core, content, frozenset(constant)) for own, core, content, constant in listed for x in own}

        for batch in batches:
            texts = [main_text(page, opened(x)) for page, x in zip(batch["html"].to_pylist(), batch["wrappers"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_pydict({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})

    return (
        pages.join(wrappers, "host", "left")
        .select("page_id", "url", "html", "wrappers")
        .mapInArrow(extract, "page_id long, url string, text string")
    )


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page with its number of characters."""
    found = page_texts(blocks.read(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
