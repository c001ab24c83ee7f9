"""Main text of web pages by deducing the template that pages of a site share.

Pages of one host are filled-in copies of a template. The tags that occur exactly once
in most pages, told apart by the tags they stand in, and in the same order, are the
template's root; a few pages that are built differently do not change it. What stands
between the root's tags are the slots that hold the data. Within a slot, the tags that occur
equally often on every page form a class: a list of records, or a part that some pages lack.
A class counts if its tags keep one order and if it lies within one slot of the classes
around it; its own slots are searched in the same way.

A slot belongs to the main text if the template puts it in an article or main element,
or, where a site marks none, if it is the slot with the most text outside links; classes
within it that hold little but links on all pages together are menus. Parts
that HTML or their names declare to be menus, headers, footers, adverts, forms,
comments and the like are left out; nothing is dropped for being repeated. A frame around the main text is no such part, whatever its name,
and inside an article a name counts only if it leaves no doubt (an advert, a comment) or if
most pages of the site have a frame like it.

A host with very many pages is dealt into groups of bounded size, each of which deduces
the template anew; every page is extracted.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.storage import stored
from shopledger.llm.workers import send_package

#: Pages of a host that deduce their template together.
GROUP = 64
#: Share of the text in links from which on a repeated part is a menu.
MENU = 0.8
_MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content is no text of the page.
SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "textarea", "select", "button"}
#: Those whose content is no markup; without a closing tag they go on to the end of the page.
RAW = {"script", "style", "noscript", "iframe", "textarea"}
_CLOSING = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in SILENT | {"title"}}
#: Elements that a head may hold; any other one, or text, ends it.
HEAD = {"head", "title", "base", "link", "meta", "script", "style", "noscript", "template"}
#: Elements that frame a part of the page.
FRAMES = {"html", "body", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "ul", "ol", "dl", "table", "figure", "dialog", "menu", "details", "fieldset"}
#: Elements that end a block of text without framing a part.
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "figcaption", "blockquote", "pre", "address", "hr", "summary", "legend"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
MINOR = {"nav", "footer", "aside", "form", "dialog", "menu", "header", "fieldset"}
MINOR_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "replies", "reply", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget", "complementary", "contentinfo", "search", "alert", "modal",
}
#: Names that leave no doubt, on any element and on a single page as well.
PLAIN_NAMES = {"ad", "ads", "advert", "advertisement", "sponsored", "comment", "comments", "newsletter", "cookie", "cookies"}
MAIN = {"article", "main"}


@dataclass
class Page:
    """A page as the tags that frame it, in order, and the text blocks that follow each."""

    tags: list[str] = field(default_factory=list)  # each with the frames it stands in
    frames: list[tuple[str, str]] = field(default_factory=list)  # kind and name of the frames that say what they hold
    blocks: list[tuple[int, str, tuple[int, ...], int]] = field(default_factory=list)  # tag, text, its frames, characters in links

    def parts(self, shared: set[str]) -> list[tuple[int, str, bool, bool, int]]:
        """Tag, text, whether it is minor, whether it is in a main element, and characters in links of each block.

        ``shared`` has the names of frames that the site's template repeats.
        """
        minor: list[set[int]] = []
        inner: list[int] = []
        for _, _, frames, _ in self.blocks:
            mains = [f for f in frames if self.frames[f][0] == "main"]
            inner.append(mains[-1] if mains else -1)
            minor.append({f for f in frames if self._is_minor(f, mains, shared)})
        weights = [max(0, len(text) - 2 * linked) for _, text, _, linked in self.blocks]
        while around := self._wrapper(minor, inner, weights):
            minor = [m - around for m in minor]
        return [(tag, text, bool(m), k >= 0, linked) for (tag, text, _, linked), m, k in zip(self.blocks, minor, inner)]

    def _is_minor(self, frame: int, mains: list[int], shared: set[str]) -> bool:
        kind, name = self.frames[frame]
        if kind == "header":  # inside an article it holds the title, not the site's
            return not mains or frame < mains[-1]
        return kind in ("minor", "form", "plain") or (kind == "named" and (not mains or frame < mains[0] or name in shared))

    def _wrapper(self, minor: list[set[int]], inner: list[int], weights: list[int]) -> set[int]:
        """Frames taken for minor that in truth stand around the main text."""
        free = sum(w for w, m in zip(weights, minor) if not m)
        held: Counter[frozenset[int]] = Counter()
        elements: Counter[tuple[int, frozenset[int]]] = Counter()
        for m, k, w in zip(minor, inner, weights):
            if m and k > max(m):
                elements[k, frozenset(m)] += w
            elif m:
                held[frozenset({min(m)})] += w
        (_, around), most = max(elements.items(), key=lambda x: x[1], default=((0, frozenset()), 0))
        if most > free:
            return set(around)
        around, most = max(held.items(), key=lambda x: x[1], default=(frozenset(), 0))
        named = all(self.frames[f][0] in ("form", "named", "plain", "header") for f in around)
        return set(around) if named and not free and 2 * most > sum(weights) else set()


def _kind(tag: str, attributes: str) -> str:
    """What a frame says of its content: main, header, form, minor (by its element), plain or named (by its names) or nothing."""
    if tag in MAIN:
        return "main"
    if tag in MINOR:
        return tag if tag in ("header", "form") else "minor"
    if tag in ("html", "body") or not attributes:
        return ""
    names = " ".join("".join(x) for x in _NAMES.findall(attributes))
    if PLAIN_NAMES.intersection(names.lower().split()):
        return "plain"
    found = MINOR_NAMES.intersection(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))
    return ("header" if found == {"header"} else "named") if found else ""


def read_page(source: str) -> Page:
    """Split a page into framing tags and text blocks; unclosed elements end with their frame."""
    page, stack, parts = Page(), [], []
    at, in_head, linked, in_link = 0, False, 0, False
    unclosed: set[str] = set()
    own: int | None = None  # frame made by the name of the block at hand

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            frames = tuple(f for _, f, _ in stack if f >= 0) + ((own,) if own is not None else ())
            page.blocks.append((len(page.tags) - 1, text, frames, linked))
        linked = 0

    while found := _MARKUP.search(source, at):
        text, at = source[at : found.start()], found.end()
        if text:
            in_head = in_head and text.isspace()
            parts.append(text)
            linked += len(text) * in_link
        tag = (found[2] or "").lower()
        if not tag:
            continue
        closing = found[1] == "/"
        if tag == "head":
            in_head = not closing
            continue
        in_head = in_head and tag in HEAD
        if tag in SILENT or (tag == "title" and in_head):
            parts.append(" ")
            if closing or found[3].endswith("/") or tag in unclosed:
                continue
            if end := _CLOSING[tag].search(source, at):
                at = end.end()
            elif tag in RAW:
                at = len(source)
            else:
                unclosed.add(tag)
        elif tag in FRAMES:
            flush()
            own = None
            if closing:
                if depth := next((k for k in range(len(stack), 0, -1) if stack[k - 1][0] == tag), 0):
                    page.tags.append(f"/{stack[depth - 1][2]}")
                    del stack[depth - 1 :]
            else:
                names = " ".join(sorted("".join(x) for x in _NAMES.findall(found[3]))) if found[3] else ""
                path = f"{stack[-1][2] if stack else ''}>{tag}.{names}"
                kind = _kind(tag, found[3])
                stack.append((tag, len(page.frames) if kind else -1, path))
                if kind:
                    page.frames.append((kind, f"{tag}.{names}"))
                page.tags.append(path)
        elif tag in BLOCKS:
            flush()
            own = None
            if not closing and found[3] and _kind(tag, found[3]) == "plain":
                own = len(page.frames)
                page.frames.append(("plain", tag))
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not closing
    parts.append(source[at:])
    flush()
    return page


def root_template(pages: list[Page]) -> set[str]:
    """Tags that occur once in most pages and stand in the same order in most of them."""
    once = Counter(tag for page in pages for tag, n in Counter(page.tags).items() if n == 1)
    root = {tag for tag, n in once.items() if 2 * n > len(pages)}
    # The page with most of these tags gives their order; others may lack some or be built differently.
    place = {t: k for k, t in enumerate(t for t in max(pages, key=lambda p: len(root.intersection(p.tags))).tags if t in root)}
    # Tags that most pages put elsewhere are content that only happens to occur once.
    moved: Counter[str] = Counter()
    for page in pages:
        last, late = -1, set()
        for tag in page.tags:
            if tag in place:
                if place[tag] < last:
                    late.add(tag)
                else:
                    last = place[tag]
        moved.update(late)
    return {t for t in place if 2 * moved[t] <= len(pages)}


def _in_order(tags: list[list[int]]) -> list[list[int]]:
    """Those of a class's tags, given by their places, that come in the same order in each of its instances."""
    chain = tags[:1]
    for places in tags[1:]:
        after = all(a < b for a, b in zip(chain[-1], places, strict=True))
        if after and all(b < a for a, b in zip(chain[0][1:], places, strict=False)):  # before the next instance
            chain.append(places)
    return chain


def nested_slots(pages: list[Page], root: set[str]) -> list[list[tuple[str, ...]]]:
    """The slots around what follows each tag of each page, the root's slot first.

    Tags in the same slots that occur equally often in each instance of these form a class,
    if at least two pages have it. Tags that break its order are left out, and so is a class
    that crosses the slots of a wider one. Each class found tells the tags in its slots
    apart from others, so the rest is counted anew until no class is left.
    """
    numbers = count()
    tags, owner, slots, instance = [], [], [], []  # of every tag on all pages, one after the other
    for k, page in enumerate(pages):
        slot, number = "", next(numbers)
        for tag in page.tags:
            if tag in root:
                slot, number = tag, next(numbers)
            tags.append(tag)
            owner.append(k)
            slots.append((slot,))
            instance.append(number)
    free = [k for k, tag in enumerate(tags) if tag not in root]
    while free:
        places: defaultdict[tuple, list[int]] = defaultdict(list)
        for k in free:
            places[tags[k], slots[k]].append(k)
        classes: defaultdict[tuple[int, ...], list[list[int]]] = defaultdict(list)
        for at in places.values():
            classes[tuple([instance[k] for k in at])].append(at)
        chains = [c for c in map(_in_order, classes.values()) if len(c) > 1 and owner[c[0][0]] != owner[c[0][-1]]]
        taken: set[int] = set()
        for chain in sorted(chains, key=lambda c: sum(c[0]) - sum(c[-1])):  # the widest first
            copies = list(zip(*chain, strict=True))
            if any(instance[k] != instance[copy[0]] for copy in copies for k in copy):
                continue
            for copy in copies:
                taken.update(copy)
                for start, end in pairwise(copy):
                    number = next(numbers)
                    for k in range(start, end):
                        slots[k] += (tags[start],)
                        instance[k] = number
        if not taken:
            break
        free = [k for k in free if k not in taken]
    found = iter(slots)
    return [[next(found) for _ in page.tags] for page in pages]


def extract(sources: list[str]) -> list[str]:
    """Main texts of pages of one site, in their order; blocks are two line breaks apart."""
    distinct = {x: read_page(x) for x in sources}
    pages = [distinct[x] for x in sources]
    filled = [p for p in pages if p.tags]
    root = root_template(filled) if filled else set()
    named = Counter(name for p in distinct.values() for name in {name for kind, name in p.frames if kind == "named"})
    shared = {name for name, n in named.items() if n >= max(2, len(distinct) / 2)}
    nested = dict(zip(distinct, nested_slots(list(distinct.values()), root), strict=True))
    weight: Counter[str] = Counter()
    length: Counter[tuple[str, ...]] = Counter()
    links: Counter[tuple[str, ...]] = Counter()
    placed = []
    for source, page in zip(sources, pages, strict=True):
        blocks = [(nested[source][k] if k >= 0 else ("",), *rest) for k, *rest in page.parts(shared)]
        placed.append(blocks)
        for slots, text, minor, main, linked in blocks:
            weight[slots[0]] += 0 if minor else max(0, len(text) - 2 * linked)
            for depth in range(2, len(slots) + 1) if not minor and not main else ():
                length[slots[:depth]] += len(text)
                links[slots[:depth]] += linked
    menus = {part for part, n in length.items() if links[part] > MENU * n}
    slotted = []
    for blocks in placed:
        in_menu = [not main and any(slots[:depth] in menus for depth in range(2, len(slots) + 1)) for slots, _, _, main, _ in blocks]
        if all(left_out or block[2] for left_out, block in zip(in_menu, blocks, strict=True)):  # a page of links is no menu
            in_menu = [False] * len(blocks)
        slotted.append([(slots[0], text, minor or out, main, linked) for (slots, text, minor, main, linked), out in zip(blocks, in_menu, strict=True)])
    marked = {name for blocks in slotted for name, _, minor, main, _ in blocks if main and not minor}
    best = max(weight, key=weight.__getitem__, default="")
    out = []
    for blocks in slotted:
        major = [b for b in blocks if not b[2]]
        own = any(main for _, _, _, main, _ in major)
        chosen = marked | {best}
        if not any(b[0] in chosen for b in major):  # the page does not follow the template
            chosen = {max(major, key=lambda b: len(b[1]) - 2 * b[4])[0]} if major else chosen
        out.append("\n\n".join(text for name, text, _, main, _ in major if (main if own else name in chosen)))
    return out


def main_text(pages: DataFrame, group: int = GROUP) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Pages without a host in their URL
    form a site of their own kind; a null or empty page has the empty text.
    """
    send_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    read = pages.select("page_id", "url", "html", host.alias("host"))
    sizes = stored(read.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / group).alias("groups")), "extraction-hosts")
    dealt = read.join(sizes, "host").select(
        "page_id", "url", "html", F.xxhash64("host", F.pmod(F.xxhash64("url", "page_id"), "groups")).alias("site")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[-1]["site"] != row["site"]:
                    yield _extracted(held)
                    held = []
                held.append(row)
        if held:
            yield _extracted(held)

    return dealt.repartition("site").sortWithinPartitions("site", "page_id").mapInArrow(run, "page_id long, url string, text string")


def _extracted(rows: list[dict]) -> pa.RecordBatch:
    texts = extract([r["html"] or "" for r in rows])
    return pa.RecordBatch.from_arrays(
        [pa.array([r["page_id"] for r in rows], pa.int64()), pa.array([r["url"] for r in rows], pa.string()), pa.array(texts, pa.string())],
        ["page_id", "url", "text"],
    )
