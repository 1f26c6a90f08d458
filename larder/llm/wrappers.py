"""Main-text extraction by wrapper induction.

Pages on the same host share templates. Simple tree matching aligns each page's DOM tree with a
*wrapper*, the merged tree of the preceding pages, and maps each node to a *slot* in that wrapper.

- Text that appears in a slot on nearly all of its pages is template; the rest is varying text.
- Ads, menus and comments vary too, so a slot also counts as template if its markup identifies it as
  boilerplate, or if its text across all pages is mostly links.
- A slot that repeats within a page, each time with a byline, holds posts. A thread of posts after
  a titled article is dropped, regardless of its length.
- The article is the region of the page whose slots hold most of the varying text.

Pages are parsed once, in batches of bounded size. Only a host's distinct shapes, which contain no
text, are shuffled to one task to build its wrapper. Slot statistics are then computed per batch
and summed per host, so the output does not depend on how the pages were partitioned.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest, xxh3_128_hexdigest

from larder.llm.batches import Columns, map_batches, rows_to_columns
from larder.llm.corpus import extract_host
from larder.llm.dom import HEADING_TAGS, TEXT_TAG, Node, parse
from larder.llm.words import encode_utf8
from larder.operators.ordering import top_per_group
from larder.operators.partitioning import repartition_by_key, repartition_small_scan
from larder.operators.summary import Summary
from larder.workspace import materialize

MAX_BATCH_BYTES = 8 * 1024 * 1024
MAX_BATCH_PAGES = 256

# Text is constant if it appears on at least this fraction of its slot's pages. The minimum page
# count is higher inside a marked article, since a few versions of one article also share text.
_CONSTANT_TEXT_THRESHOLD = 0.8
_FEWEST_PAGES, _FEWEST_ARTICLES = 2, 4
_LINK_DENSITY_THRESHOLD = 0.5
_ARTICLE_TEXT_THRESHOLD = 0.6
_MAX_BYLINE_CHARS = 48

# Tags for running text, as opposed to layout regions.
_PROSE_TAGS = HEADING_TAGS | {
    TEXT_TAG,
    "blockquote",
    "dl",
    "figure",
    "ol",
    "p",
    "pre",
    "ul",
}

# Tags that can wrap a user post, and tags that identify the element as an article section instead.
_POST_TAGS = frozenset({"article", "div", "li", "section"})
_EDITORIAL_TAGS = frozenset({"figure", "h1", "h2", "h3"})

_SLOT_KEYS = ["host", "slot"]
# Must match the field order of ``Slot``.
_COUNT_COLUMNS = ("pages", "chars", "link_chars", "varying_chars", "fillings", "posts")
_PARSED_SCHEMA = (
    "page_id bigint, url string, host string, layout string, shape string, content string, "
    "outline string, texts string"
)
_SLOT_STATS_SCHEMA = "host string, slot int, text string, pages bigint, chars bigint, link_chars bigint, posts int"
_WEIGHTS_SCHEMA = "host string, slot int, varying_chars bigint, fillings bigint"


def extract_main_text(
    pages: DataFrame,
    cohort_pages: int = MAX_BATCH_PAGES,
    cohort_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, with a blank line between blocks.

    Null or empty html and template-only pages produce ''. If a page has no URL or is the only one
    on its host, only its own markup is used. Duplicate pages count once in template detection, but
    each gets an output row. Ids are passed through. Pages are never truncated, and empty input
    returns no rows. ``cohort_pages`` and ``cohort_bytes`` only limit the batch size within a task.
    """
    row_hash = F.xxhash64("page_id", "url", "html")
    pages = pages.select(F.col("page_id").cast("bigint"), "url", encode_utf8("html"))
    pages = pages.withColumn(
        "host", F.coalesce(extract_host("url"), row_hash.cast("string"))
    )

    def apply_batched(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in _split_batches(batches, cohort_pages, cohort_bytes):
                yield rows_to_columns(func(batch.to_pylist()))

        return map_batches(df, process_partition, schema)

    parsed = materialize(
        apply_batched(
            repartition_small_scan(pages, "page_id"), _parse_pages, _PARSED_SCHEMA
        ),
        "zstd",
    )
    outlines = parsed.select("host", "layout", "outline")
    slot_map = _align_by_host(parsed)

    sort_order = [F.asc_nulls_last("page_id"), "layout", "outline"]
    deduped = top_per_group(parsed, ["host", "content"], sort_order, 1).select(
        outlines.columns
    )
    stats = _aggregate_slot_stats(
        apply_batched(
            _with_slots(deduped, slot_map), _compute_slot_stats, _SLOT_STATS_SCHEMA
        )
    )

    weights = apply_batched(
        _with_slots(outlines, slot_map, stats), _compute_slot_weights, _WEIGHTS_SCHEMA
    )
    weights = weights.groupBy(*_SLOT_KEYS).agg(
        *_sum_columns("varying_chars", "fillings")
    )
    stats = Summary.store(weights.join(stats.frame, _SLOT_KEYS, "left"))

    pages_with_slots = _with_slots(parsed.drop("shape", "content"), slot_map, stats)
    return apply_batched(
        pages_with_slots, _extract_pages, "page_id bigint, url string, text string"
    )


def extract_host_texts(pages: Iterable[str]) -> list[str]:
    """Induce a wrapper from one host's pages and use it to extract each page's main text."""
    wrapper, shapes = Slot("body"), {}
    layouts: dict[Shape, Layout] = {}
    seen, aligned_pages = set(), []
    for html in pages:
        tree = _build_page_tree(parse(html), shapes)
        if tree.shape not in layouts:
            layouts[tree.shape] = _merge(wrapper, tree.shape, {})
        page = _assign_slots(tree, layouts[tree.shape])
        aligned_pages.append(page)
        if (content := tuple(run.node.text for run in page.runs())) not in seen:
            seen.add(content)
            _update_slot_stats(page)
    for page in aligned_pages:
        _drop_template(page, in_article=False)
    for page in aligned_pages:
        _update_slot_weights(page)
    return [
        "\n\n".join(run.node.text for run in _find_article(page).runs())
        for page in aligned_pages
    ]


@dataclass(frozen=True, eq=False)
class Shape:
    """A tree's structure without its text, with same-shaped siblings collapsed into one child."""

    label: str
    children: tuple[Shape, ...]


@dataclass(eq=False)
class Slot:
    """A wrapper node, with statistics on its content across distinct pages."""

    label: str
    children: list[Slot] = field(default_factory=list)
    pages: int = 0
    texts: Counter[str] = field(default_factory=Counter)
    chars: int = 0
    link_chars: int = 0
    varying_chars: int = 0
    fillings: int = 0
    holds_posts: bool = False

    @property
    def usual_chars(self) -> float:
        """The mean length of the varying text in this slot's subtree."""
        return self.varying_chars / self.fillings


# A shape's slot, paired with the layouts of its children.
Layout = tuple[Slot, dict[Shape, "Layout"]]


@dataclass(slots=True)
class _PageNode:
    """A page's DOM node with its shape and, once aligned, its slot."""

    node: Node
    shape: Shape | None
    children: list[_PageNode]
    chars: int
    slot: Slot | None = None

    def walk(self) -> Iterator[_PageNode]:
        yield self
        for child in self.children:
            yield from child.walk()

    def runs(self) -> list[_PageNode]:
        return [part for part in self.walk() if part.node.tag == TEXT_TAG]


def simple_tree_matching(slot: Slot, shape: Shape, cache: dict) -> tuple[int, tuple]:
    """Return the size of the maximum top-down, order-preserving matching and its child pairs.

    The two roots must have the same label. ``cache`` memoizes the results for pairs of subtrees.
    """
    if (slot, shape) not in cache:
        common_labels = {c.label for c in slot.children} & {
            c.label for c in shape.children
        }
        child_shapes = [
            child for child in shape.children if child.label in common_labels
        ]
        # Each dynamic programming cell holds a score and a linked list of its matched pairs.
        prev_row = [(0, None)] * (len(child_shapes) + 1)
        for child_slot in (
            child for child in slot.children if child.label in common_labels
        ):
            row = [(0, None)]
            for column, child_shape in enumerate(child_shapes):
                best = (
                    prev_row[column + 1]
                    if prev_row[column + 1][0] >= row[-1][0]
                    else row[-1]
                )
                if child_slot.label == child_shape.label:
                    score = (
                        prev_row[column][0]
                        + simple_tree_matching(child_slot, child_shape, cache)[0]
                    )
                    if score > best[0]:
                        best = (score, (child_slot, child_shape, prev_row[column][1]))
                row.append(best)
            prev_row = row
        (score, link), pairs = prev_row[-1], []
        while link:
            pairs.append(link[:2])
            link = link[2]
        cache[slot, shape] = (score + 1, tuple(reversed(pairs)))
    return cache[slot, shape]


def _build_page_tree(node: Node, shapes: dict[tuple, Shape]) -> _PageNode:
    """Build a page tree, collapsing boilerplate elements to leaves unless they wrap the article.

    The leaves are kept so that they still anchor the alignment.
    """
    is_leaf = node.is_furniture and not _wraps_article(node)
    children = (
        [] if is_leaf else [_build_page_tree(child, shapes) for child in node.children]
    )
    key = (node.label, tuple(dict.fromkeys(child.shape for child in children)))
    shape = shapes.get(key) or shapes.setdefault(key, Shape(*key))
    return _PageNode(node, shape, children, len(node.text))


def _wraps_article(node: Node) -> bool:
    """Return whether a form or generic container holds ``<main>``, or a title with prose."""
    if node.tag not in ("div", "form", "section"):
        return False
    tags, stack = set(), list(node.children)
    while stack:
        if not (descendant := stack.pop()).is_furniture:
            tags.add(descendant.tag)
            stack += descendant.children
    return "main" in tags or {"article" if node.tag != "form" else "p", "h1"} <= tags


def _merge(slot: Slot, shape: Shape, cache: dict) -> Layout:
    """Merge a shape into the wrapper, adding a slot for each unmatched child after its predecessor."""
    matched = {
        child: child_slot
        for child_slot, child in simple_tree_matching(slot, shape, cache)[1]
    }
    layouts, position = {}, 0
    for child in shape.children:
        if child in matched:
            position = slot.children.index(matched[child], position)
        else:
            slot.children.insert(position, Slot(child.label))
        layouts[child] = _merge(slot.children[position], child, cache)
        position += 1
    return slot, layouts


def _assign_slots(part: _PageNode, layout: Layout) -> _PageNode:
    part.slot, child_layouts = layout
    for child in part.children:
        _assign_slots(child, child_layouts[child.shape])
    return part


def _update_slot_stats(page: _PageNode) -> None:
    runs = page.runs()
    for slot in {run.slot for run in runs}:
        slot.pages += 1
    for slot, text in {(run.slot, run.node.text) for run in runs}:
        slot.texts[text] += 1
    for run in runs:
        run.slot.chars += run.chars
        run.slot.link_chars += run.node.link_chars
    _mark_posts(page)


def _mark_posts(part: _PageNode) -> None:
    children_by_slot = defaultdict(list)
    for child in part.children:
        if child.node.tag in _POST_TAGS:
            children_by_slot[child.slot].append(child)
        if child.children:
            _mark_posts(child)
    for slot, siblings in children_by_slot.items():
        slot.holds_posts = (
            slot.holds_posts or len(siblings) > 1 and all(map(_has_byline, siblings))
        )


def _has_byline(part: _PageNode) -> bool:
    """Return whether the node starts or ends with a short, non-heading line in a separate slot."""
    runs = part.runs()
    if not runs or any(
        descendant.node.tag in _EDITORIAL_TAGS for descendant in part.walk()
    ):
        return False
    body = max(runs, key=lambda run: run.chars)
    candidates = (run for run in (runs[0], runs[-1]) if run.slot is not body.slot)
    return any(run.chars <= _MAX_BYLINE_CHARS for run in candidates)


def _drop_template(part: _PageNode, in_article: bool) -> None:
    """Prune the tree in place, keeping only varying text and the elements that contain it."""
    in_article |= part.node.is_article
    min_pages = _FEWEST_ARTICLES if in_article else _FEWEST_PAGES
    varying_children = []
    for child in part.children:
        slot = child.slot
        if child.node.tag != TEXT_TAG:
            _drop_template(child, in_article)
            is_varying = bool(child.children)
        else:
            is_constant = slot.texts[child.node.text] >= max(
                min_pages, _CONSTANT_TEXT_THRESHOLD * slot.pages
            )
            allow_links = (
                part.node.tag in HEADING_TAGS or in_article and part.node.tag == "p"
            )
            is_link_dense = (
                slot.link_chars > _LINK_DENSITY_THRESHOLD * slot.chars
                and not allow_links
            )
            is_varying = not (is_constant or is_link_dense)
        if is_varying:
            varying_children.append(child)
    part.children = varying_children


def _update_slot_weights(part: _PageNode) -> int:
    chars = part.chars + sum(map(_update_slot_weights, part.children))
    part.slot.varying_chars += chars
    part.slot.fillings += 1
    return chars


def _find_article(part: _PageNode) -> _PageNode:
    """Descend into the region with the most text on average, until that would split the article."""
    while part.children:
        part.children = _drop_comment_threads(part.children)
        article_children = [
            c for c in part.children if any(n.node.is_article for n in c.walk())
        ]
        if part.node.tag == "article" or part.node.is_article and not article_children:
            break
        mean_chars = {
            id(c): c.slot.usual_chars for c in article_children or part.children
        }
        largest = max(
            article_children or part.children, key=lambda child: mean_chars[id(child)]
        )
        siblings = [child for child in part.children if child is not largest]
        is_dominant = mean_chars[id(largest)] >= _ARTICLE_TEXT_THRESHOLD * sum(
            mean_chars.values()
        )
        if article_children:
            regions = [largest] if is_dominant else article_children
        elif is_dominant and not any(
            child.node.tag in _PROSE_TAGS for child in part.children
        ):
            regions = [
                largest,
                *(child for child in siblings if _is_continuation(largest, child)),
            ]
        else:
            break
        if not any(map(_has_title, regions)):
            regions += filter(_has_title, siblings)
        if len(regions) > 1:
            part.children = [
                c for c in part.children if any(c is region for region in regions)
            ]
            break
        part = largest
    return part


def _drop_comment_threads(regions: list[_PageNode]) -> list[_PageNode]:
    """Drop regions after a titled article that are mostly posts shorter than it on average."""
    content_regions, article_chars = [], 0.0
    for region in regions:
        if article_chars and 2 * _count_post_chars(
            region, article_chars
        ) > _count_chars(region):
            continue
        content_regions.append(region)
        if (
            region.node.tag not in _PROSE_TAGS
            and _has_title(region)
            and len(region.runs()) > 1
        ):
            article_chars = region.slot.usual_chars
    return content_regions


def _count_post_chars(part: _PageNode, max_post_chars: float) -> int:
    if part.slot.holds_posts and part.slot.usual_chars < max_post_chars:
        return _count_chars(part)
    return sum(_count_post_chars(child, max_post_chars) for child in part.children)


def _count_chars(part: _PageNode) -> int:
    return sum(run.chars for run in part.runs())


def _is_continuation(region: _PageNode, sibling: _PageNode) -> bool:
    """Return whether two siblings are sections of one text. Bare containers must share a slot too."""
    if region.node.label in ("div", "table", "td", "tr"):
        return sibling.slot is region.slot
    return sibling.node.label == region.node.label


def _has_title(part: _PageNode) -> bool:
    return any(descendant.node.tag == "h1" for descendant in part.walk())


def _align_by_host(parsed: DataFrame) -> DataFrame:
    """Map each node index (``place``) of each distinct ``layout`` to its host wrapper's ``slot``."""
    shapes = parsed.groupBy("host", "layout", "shape").agg(
        F.min("page_id").alias("first")
    )
    shapes = repartition_by_key(shapes, "host")
    shapes = shapes.sortWithinPartitions("host", F.asc_nulls_last("first"), "layout")
    aligned = map_batches(
        shapes, _align_shapes, "host string, layout string, slots array<int>"
    )
    return materialize(aligned).select(
        "host", "layout", F.posexplode("slots").alias("place", "slot")
    )


def _aggregate_slot_stats(batch_stats: DataFrame) -> Summary:
    """Sum slot statistics per host, and collect the ``texts`` frequent enough to be constant."""
    sums = batch_stats.groupBy(*_SLOT_KEYS, "text").agg(
        *_sum_columns("pages", "chars", "link_chars", "posts")
    )
    sums = materialize(
        sums.filter(F.col("text").isNull() | (F.col("pages") >= _FEWEST_PAGES))
    )
    stats = Summary.store(sums.filter("text IS NULL").drop("text"))
    texts = sums.filter("text IS NOT NULL").selectExpr(
        *_SLOT_KEYS, "text", "pages AS seen"
    )
    texts = stats.join_to(texts, _SLOT_KEYS).filter(
        F.col("seen") >= _CONSTANT_TEXT_THRESHOLD * F.col("pages")
    )
    text_counts = F.map_from_entries(F.collect_list(F.struct("text", "seen")))
    texts = texts.groupBy(*_SLOT_KEYS).agg(F.to_json(text_counts).alias("texts"))
    return Summary.store(stats.frame.join(texts, _SLOT_KEYS, "left"))


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _with_slots(
    pages: DataFrame, slot_map: DataFrame, stats: Summary | None = None
) -> DataFrame:
    """Add a JSON ``slots`` column with each page's node-to-slot mapping and available statistics."""
    slots = stats.join_to(slot_map, _SLOT_KEYS, "left") if stats else slot_map
    defaults = {"place": 0, "slot": 0, "texts": "{}"} | dict.fromkeys(_COUNT_COLUMNS, 0)
    values = (
        F.coalesce(name, F.lit(default)) if name in slots.columns else F.lit(default)
        for name, default in defaults.items()
    )
    entries = F.collect_list(F.concat_ws(",", *values))
    slots_json = F.concat(F.lit("[["), F.array_join(entries, "],["), F.lit("]]"))
    layouts = slots.groupBy("layout").agg(slots_json.alias("slots"))
    return Summary.store(layouts).join_to(pages, ["layout"])


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Recursively halve each batch until it fits ``max_rows`` and ``max_bytes``, or is a single row."""
    for batch in batches:
        if (mid := len(batch) // 2) and (
            len(batch) > max_rows or batch.nbytes > max_bytes
        ):
            yield from _split_batches([batch[:mid], batch[mid:]], max_rows, max_bytes)
        else:
            yield batch


def _parse_pages(batch: list[dict]) -> Iterator[tuple]:
    """Parse each page into its shape, its texts, and an outline with texts replaced by digests."""
    shapes, cache = {}, {}
    for page in batch:
        tree = _build_page_tree(parse(page["html"].decode(errors="replace")), shapes)
        if tree.shape not in cache:
            cache[tree.shape] = _to_json(_shape_to_list(tree.shape)), _number_nodes(
                tree.shape, count()
            )
        shape, node_indices = cache[tree.shape]
        texts = _to_json([run.node.text for run in tree.runs()])
        layout_hash = xxh3_128_hexdigest((shape + page["host"]).encode())
        content_hash = xxh3_128_hexdigest(texts.encode())
        outline = _to_json(_to_outline(tree, node_indices))
        yield page["page_id"], page["url"], page[
            "host"
        ], layout_hash, shape, content_hash, outline, texts


def _align_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge shapes sorted by host into wrappers, keeping only the current wrapper in memory."""
    host = None
    for batch in _split_batches(batches, MAX_BATCH_PAGES, MAX_BATCH_BYTES):
        rows = []
        for row in batch.to_pylist():
            if row["host"] != host:
                host, wrapper, slot_ids = row["host"], Slot("body"), {}
            layout = _merge(wrapper, _shape_from_list(json.loads(row["shape"])), {})
            slots = [
                slot_ids.setdefault(slot, len(slot_ids))
                for slot in _iter_slots_preorder(layout)
            ]
            rows.append((host, row["layout"], slots))
        yield rows_to_columns(rows)


def _compute_slot_stats(batch: list[dict]) -> Iterator[tuple]:
    """Yield a totals row with null text for each slot, plus a row for each of its distinct texts."""
    slots = {}
    for page in _restore_page_trees(batch, slots):
        _update_slot_stats(page)
    for key, slot in slots.items():
        yield *key, None, slot.pages, slot.chars, slot.link_chars, int(slot.holds_posts)
        yield from (
            (*key, text, n_pages, 0, 0, 0) for text, n_pages in slot.texts.items()
        )


def _compute_slot_weights(batch: list[dict]) -> Iterator[tuple]:
    slots = {}
    for page in _restore_page_trees(batch, slots):
        _drop_template(page, in_article=False)
        _update_slot_weights(page)
    return ((*key, slot.varying_chars, slot.fillings) for key, slot in slots.items())


def _extract_pages(batch: list[dict]) -> Iterator[tuple]:
    for row, page in zip(batch, _restore_page_trees(batch, {})):
        text_by_digest = dict(
            zip((run.node.text for run in page.runs()), json.loads(row["texts"]))
        )
        _drop_template(page, in_article=False)
        text = "\n\n".join(
            text_by_digest[run.node.text] for run in _find_article(page).runs()
        )
        yield row["page_id"], row["url"], text


def _restore_page_trees(
    batch: list[dict], slots: dict[tuple[str, int], Slot]
) -> Iterator[_PageNode]:
    """Rebuild each page's tree from its outline, adding the slots it uses to ``slots``."""
    layouts = defaultdict(dict)
    for row in batch:
        if not (slot_map := layouts[row["layout"]]):
            for node_index, slot_id, texts, n_pages, *counts, posts in json.loads(
                row["slots"]
            ):
                if (key := (row["host"], slot_id)) not in slots:
                    slots[key] = Slot(
                        "", [], n_pages, Counter(texts), *counts, posts > 0
                    )
                slot_map[node_index] = slots[key]
        yield _from_outline(json.loads(row["outline"]), slot_map)


def _to_json(value: list) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _shape_to_list(shape: Shape) -> list:
    return [shape.label, *map(_shape_to_list, shape.children)]


def _shape_from_list(listed: list) -> Shape:
    return Shape(listed[0], tuple(map(_shape_from_list, listed[1:])))


def _number_nodes(shape: Shape, counter: Iterator[int]) -> tuple[int, dict]:
    """Number the nodes of a shape in preorder."""
    return next(counter), {
        child: _number_nodes(child, counter) for child in shape.children
    }


def _iter_slots_preorder(layout: Layout) -> Iterator[Slot]:
    yield layout[0]
    for child in layout[1].values():
        yield from _iter_slots_preorder(child)


def _to_outline(part: _PageNode, node_indices: tuple[int, dict]) -> list:
    node, (index, child_indices) = part.node, node_indices
    if node.tag == TEXT_TAG:
        return [
            index,
            TEXT_TAG,
            xxh3_64_hexdigest(node.text.encode()),
            part.chars,
            node.link_chars,
        ]
    return [
        index,
        node.tag,
        node.is_article,
        *(_to_outline(c, child_indices[c.shape]) for c in part.children),
    ]


def _from_outline(outline: list, slot_map: dict[int, Slot]) -> _PageNode:
    if outline[1] == TEXT_TAG:
        index, tag, digest, chars, link_chars = outline
        return _PageNode(
            Node(tag, tag, text=digest, link_chars=link_chars),
            None,
            [],
            chars,
            slot_map[index],
        )
    index, tag, is_article, *child_outlines = outline
    children = [_from_outline(child, slot_map) for child in child_outlines]
    return _PageNode(
        Node(tag, tag, is_article=is_article), None, children, 0, slot_map[index]
    )
