"""Main text of web pages by wrapper induction.

Every page is cut into blocks of text, each in a slot of the page's tree of elements; siblings of one kind share a
slot.  The trees of the pages of a host are aligned with the host's most frequent tree by simple tree matching, and each
slot is judged over all distinct pages of the host.  A text that stands in a slot on nearly all of them is template.
So is a slot whose text mostly lies in elements made for menus, adverts, comments and the like: these vary from page
to page, and the names of elements and classes are the evidence for them.  All other slots are content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.stored import stored
from tradelens.llm.url_filter import url_host
from tradelens.llm.words import pieces

#: Comments, elements whose content is not text, tags, and a tag that the end of the page cuts off.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select|button|object|canvas)\b[^>]*>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?>[^>\"']+|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
UNSEEN = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*hidden)")

#: Elements that start a block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split())
#: Elements that another one of their group ends, if they are still open in the same parent.
ENDED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                 "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that never hold the article.
BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog".split())
#: Class names, ids and roles of parts that are not the article; a name may go on after them, as in ``comment-list``.
COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie "
    "cookies footer gdpr header login masthead menu nav navbar navigation newsletter notice notices pagination popup "
    "promo related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Of these also names that end with them, as ``main-nav``, unless they begin with one of the second list.
PLACE_WORDS = frozenset("banner breadcrumb breadcrumbs comments footer header menu nav navbar navigation sidebar toolbar".split())
OWN_PARTS = frozenset("article content entry has no page post story with without".split())
#: Elements whose names tell nothing of the kind: the page, and running text.
UNNAMED = frozenset("html body p h1 h2 h3 h4 h5 h6 pre blockquote td th li dt dd".split())
#: In an article these hold its headline.
HEADLINE = frozenset({"header"})
#: Elements nested deeper share the slot of the element around them.
DEEPEST = 100
#: A slot is template if one text stands in it on this share of the host's distinct pages, of which there are at least so many.
CONSTANT_SHARE, CONSTANT_PAGES = 0.8, 5


@dataclass(eq=False)
class Slot:
    """A place in a page's tree, shared by siblings of one kind."""

    kind: str
    parts: dict[str, Slot] = field(default_factory=dict)
    number: int = 0

    def part(self, kind: str) -> Slot:
        return self.parts.setdefault(kind, Slot(kind))


@dataclass
class Region:
    """An element that is probably not the article, unless it holds the article or most of the page's text."""

    comments: bool
    article: bool = False
    size: int = 0


@dataclass
class Element:
    """An open element: what it is, its slot, whether it is boilerplate or in an article, and the regions around it."""

    name: str
    slot: Slot
    skipped: bool
    article: bool
    regions: tuple[Region, ...]


def named_boilerplate(name: str, labels: dict[str, str]) -> set[str]:
    """The words in an element's class names, id and role that speak of boilerplate."""
    found = set()
    for label in f"{labels.get('class', '')} {labels.get('id', '')} {labels.get('role', '')}".split():
        parts = [part for part in re.split(r"[^a-z]+", label) if part]
        if name in UNNAMED:
            parts = parts if len(parts) == 1 and name not in ("html", "body") else []
        found.update(part for part in parts[:1] if part in BOILERPLATE_WORDS)
        found.update(part for part in parts[-1:] if part in PLACE_WORDS and parts[0] not in OWN_PARTS)
    return found


def page_blocks(page: str) -> tuple[str, list[tuple[int, str, bool]]]:
    """A page's tree as text, and its blocks of text: slot number, text, and whether the block seems to be boilerplate.

    If the page has an ``article`` or else a ``main`` element, all that lies outside seems so.
    """
    root = Slot("")
    stack = [Element("", root, False, False, ())]
    still_open: Counter[str] = Counter()
    blocks: list[tuple[Element, str]] = []
    words: list[str] = []

    def close() -> str:
        name = stack.pop().name
        still_open[name] -= 1
        return name

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split()) if words else ""
        if text:
            blocks.append((stack[-1], text))
            if not stack[-1].skipped:
                for region in stack[-1].regions:
                    region.size += len(text)
        words.clear()

    at = 0
    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            words.append(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            words.append(" ")
        if name not in BLOCKS:
            continue
        end_block()
        if tag["close"]:
            if still_open[name]:
                while close() != name:
                    pass
            continue
        if stack[-1].name == "p":
            close()
        while stack[-1].name in ENDED_BY_NEXT.get(name, ()):
            close()
        if name == "hr":
            continue
        labels = {key.lower(): value.strip("\"'").lower() for key, value in reversed(ATTRIBUTE.findall(tag["attributes"]))} \
            if tag["attributes"] else {}
        kind = ".".join([name, *re.findall(r"[a-z_-]+", labels.get("class", ""))[:3]])
        evidence = named_boilerplate(name, labels) if labels else set()
        outer = stack[-1]
        inside = outer.article
        skipped = name in BOILERPLATE_TAGS and not (inside and name in HEADLINE)
        skipped |= "hidden" in labels or labels.get("aria-hidden") == "true" or bool(UNSEEN.search(labels.get("style", "")))
        if name in ("article", "main") and not skipped and not evidence:
            while stack[-1].skipped and stack[-1].name in ("nav", "header", "menu"):  # never closed
                close()
            outer = stack[-1]
            inside = inside or name == "article"
            for region in outer.regions:
                region.article |= not region.comments
        regions = outer.regions
        if name == "form" or evidence:
            regions = (*regions, Region(not COMMENT_WORDS.isdisjoint(evidence)))
        slot = outer.slot.part(kind) if len(stack) <= DEEPEST else outer.slot
        stack.append(Element(name, slot, skipped or outer.skipped, inside, regions))
        still_open[name] += 1
    words.append(page[at:])
    end_block()

    tree = []
    waiting = [(root, 0)]
    while waiting:
        slot, depth = waiting.pop()
        slot.number = len(tree)
        tree.append(f"{depth}:{slot.kind}")
        waiting += [(part, depth + 1) for part in reversed(slot.parts.values())]

    half = sum(len(text) for place, text in blocks if not (
        place.skipped or any(region.comments for region in place.regions))) / 2
    marked = any(region.article for place, _ in blocks for region in place.regions) or \
        any(place.article for place, _ in blocks)

    def seems_boilerplate(place: Element) -> bool:
        return place.skipped or not all(
            region.article or not (marked or region.comments) and region.size > half for region in place.regions)

    judged = [(place, text, seems_boilerplate(place)) for place, text in blocks]
    if any(place.article and not skip for place, _, skip in judged):
        judged = [(place, text, skip or not place.article) for place, text, skip in judged]
    return " ".join(tree), [(place.slot.number, text, skip) for place, text, skip in judged]


def aligned_slots(tree: str, model: str) -> list[int]:
    """For each slot of ``tree`` its counterpart in ``model`` by simple tree matching, or -1.

    Two trees match if their roots are of one kind; their parts are then matched in order, so that the
    number of matched slots is as large as possible.
    """
    slots, models = _tree(tree), _tree(model)
    found = [-1] * len(slots)
    weights: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def weight(a: int, b: int) -> int:
        if slots[a][0] != models[b][0]:
            return 0
        if (a, b) not in weights:
            left, right = slots[a][1], models[b][1]
            best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
            for i, x in enumerate(left):
                for j, y in enumerate(right):
                    best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + weight(x, y))
            i, j, pairs = len(left), len(right), []
            while i and j:
                if best[i][j] == best[i - 1][j]:
                    i -= 1
                elif best[i][j] == best[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    pairs.append((left[i], right[j]))
            weights[a, b] = 1 + best[-1][-1], pairs
        return weights[a, b][0]

    weight(0, 0)
    matched = [(0, 0)]
    while matched:
        a, b = matched.pop()
        found[a] = b
        matched += weights[a, b][1]
    return found


def _tree(text: str) -> list[tuple[str, list[int]]]:
    """The kind and the parts of each slot."""
    slots: list[tuple[str, list[int]]] = []
    path: list[int] = []
    for entry in text.split(" "):
        depth, _, kind = entry.partition(":")
        del path[int(depth):]
        if path:
            slots[path[-1]][1].append(len(slots))
        path.append(len(slots))
        slots.append((kind, []))
    return slots


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns ``page_id``, ``url`` and
    ``text``, one row for each row of ``pages``: the blocks of the article in page order, one on each line, with
    character references decoded and white space turned into single spaces.  The text is empty for a null or empty
    page and for one without content.  Pages without a host count as pages of one host.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "html"):
            trees, blocks = zip(*[page_blocks(page or "") for page in part.column("html").to_pylist()], strict=True)
            blocks = [[{"slot": slot, "text": text, "skip": skip} for slot, text, skip in own] for own in blocks]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), part.column("host"), pa.array(trees, pa.string()),
                 pa.array(blocks, pa.list_(pa.struct([("slot", pa.int32()), ("text", pa.string()), ("skip", pa.bool_())])))],
                ["page_id", "url", "host", "tree", "blocks"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [aligned_slots(tree, model) for tree, model in
                     zip(batch.column("tree").to_pylist(), batch.column("model").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), batch.column("tree"), pa.array(slots, pa.list_(pa.int32()))],
                ["host", "tree", "slots"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    parsed = stored(pages.select("page_id", "url", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"), "html")
                    .mapInArrow(parse, f"page_id {id_type}, url string, host string, tree string, "
                                       "blocks array<struct<slot int, text string, skip boolean>>"), "parsed_pages")
    trees = parsed.groupBy("host", "tree").count()
    models = trees.groupBy("host").agg(F.max_by("tree", F.struct("count", "tree")).alias("model"))
    aligned = stored(trees.join(models, "host").select("host", "tree", "model")
                     .mapInArrow(align, "host string, tree string, slots array<int>"), "aligned_trees")
    placed = parsed.join(aligned, ["host", "tree"])
    marks = F.transform("blocks", lambda block: F.struct(
        F.get(F.col("slots"), block["slot"]).alias("slot"), F.xxhash64(block["text"]).alias("text"),
        F.length(block["text"]).alias("size"), block["skip"].alias("skip")))
    # Copies of a page say nothing about its host's template, so each content counts once.
    contents = stored(placed.select("host", marks.alias("marks")).distinct(), "page_contents")
    judged = slot_verdicts(contents)

    def is_content(block: Column) -> Column:
        slot = F.get(F.col("slots"), block["slot"])
        constant = F.exists("constant", lambda c: (c["slot"] == slot) & (c["text"] == F.xxhash64(block["text"])))
        return ~F.when(slot >= 0, F.array_contains("dropped", slot) | constant).otherwise(block["skip"])

    content = F.transform(F.filter("blocks", is_content), lambda block: block["text"])
    return placed.join(stored(judged, "page_templates"), "host", "left").select(
        "page_id", "url", F.array_join(content, "\n").alias("text"))


def slot_verdicts(contents: DataFrame) -> DataFrame:
    """For each host the slots that are template, ``dropped``, and texts that are so in their slot, ``constant``.

    ``contents`` has the ``marks`` of each distinct page: slot, hash and size of the text, and whether it seems to be
    boilerplate.  A slot goes if most of its text on all pages seems so.  The slot with the most other text holds the
    articles, and no text in it counts as constant.
    """
    texts = contents.select("host", F.explode("marks").alias("mark")).where("mark.slot >= 0").groupBy(
        "host", "mark.slot", "mark.text").agg(F.count("*").alias("count"), F.sum("mark.size").alias("size"),
                                              F.sum(F.when(F.col("mark.skip"), F.col("mark.size")).otherwise(0)).alias("skipped"))
    slots = texts.groupBy("host", "slot").agg(
        F.max(F.struct("count", "text")).alias("most"), F.sum("count").alias("all"),
        (2 * F.sum("skipped") > F.sum("size")).alias("skip"), F.sum(F.col("size") - F.col("skipped")).alias("kept"))
    hosts = slots.groupBy("host").agg(F.collect_list(F.struct("kept", "slot", "skip", "most", "all")).alias("slots"))
    pages = F.col("pages")
    constant = F.filter("slots", lambda s: (s["slot"] != F.array_max("slots")["slot"]) & (pages >= CONSTANT_PAGES) & (
        s["most"]["count"] >= CONSTANT_SHARE * F.greatest(s["all"], pages)))
    return hosts.join(contents.groupBy("host").agg(F.count("*").alias("pages")), "host").select(
        "host", F.transform(F.filter("slots", lambda s: s["skip"]), lambda s: s["slot"]).alias("dropped"),
        F.transform(constant, lambda s: F.struct(s["slot"].alias("slot"), s["most"]["text"].alias("text"))).alias("constant"))


def article_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page of a table folder, with its length."""
    return main_text(spark.read.parquet(f"{tables}/pages.parquet")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
