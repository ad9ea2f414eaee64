"""Extract article text from web pages by inferring each host's template.

Based on Arasu and Garcia-Molina, "Extracting structured data from web pages", SIGMOD 2003. Tokens
that a template emits together occur equally often on every page of a host, so tokens with the same
occurrence vector form an equivalence class. A large, frequent class is valid if its tokens are
consistently ordered and each run is nested within a single gap of the enclosing classes. The nested
valid classes form the template: its text is boilerplate, and the remaining content fills its slots.
The article slot is the one with the most text on most pages.

Occurrence vectors are aggregated as additive fingerprints and pages are validated independently,
so a host's pages are never collected into a single task. Template size is bounded by
``1 / min_page_fraction`` times the host's mean token count per page.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from itertools import batched, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from civiclake.functions.sql import aliased_exprs
from civiclake.llm.corpus import saved
from civiclake.llm.html_outline import Block, Element, Outline
from civiclake.llm.words import slice_text_batches

HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"

# Tolerate a few malformed or truncated pages when validating a class.
MIN_AGREEMENT = 0.8
HEADLINE_FACTOR = 4
MENU_TAGS = ("", "li", "dd", "div", "td")

LONG_LIST_TYPE = pa.list_(pa.int64())
OUTLINES_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "page": pa.int32(),
        "tokens": LONG_LIST_TYPE,
        "texts": LONG_LIST_TYPE,
        "slots": LONG_LIST_TYPE,
        "weights": LONG_LIST_TYPE,
    }
)
PAGE_ANALYSIS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "nested": pa.list_(
            pa.struct(
                {"class": pa.int64(), "parent": pa.int64(), "tokens": LONG_LIST_TYPE}
            )
        ),
        "votes": pa.list_(pa.struct({"slot": pa.int64(), "won": pa.bool_()})),
    }
)


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Extract the article ``text`` for each row of ``page_id``, ``url`` and ``html``.

    ``templates`` is the output of ``infer_templates``, which runs on ``pages`` by default. Text is
    taken from the article slot, excluding template text, link lists, and elements that are hidden
    or marked as menus, ads, comments, etc. Without a template, every container is a slot, and
    extraction uses an ``article`` element or falls back to the highest-weighted slot, with ties
    going to the first. Character references are decoded, whitespace is collapsed, and blocks are
    joined with a space.

    Null or empty HTML produces empty text; long HTML is not truncated. A null URL has no template.
    Ids may be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    host_templates = infer_templates(pages) if templates is None else templates
    template_text_expr = (
        "filter(flatten(classes.tokens), token -> token % 2 = 1) AS fixed"
    )
    return (
        _with_host(pages)
        .join(
            host_templates.selectExpr("host", template_text_expr, "article_slots"),
            "host",
            "left",
        )
        .mapInArrow(_extract_article_batches, "page_id long, url string, text string")
    )


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_page_fraction: float = 0.1
) -> DataFrame:
    """Return the valid ``classes`` and the ``article_slots`` of each ``host`` that has a template.

    Each class has its ordered ``tokens``, its ``parent`` class and its page count, ``pages``. It
    must occur on at least ``min_pages`` pages and ``min_page_fraction`` of the host's pages.
    """
    keyed_pages = _with_host(pages).selectExpr(
        "host", "hash(page_id, url, html) AS page", "html"
    )
    outlines = saved(
        keyed_pages.where("host != ''").mapInArrow(
            _parse_outlines, from_arrow_schema(OUTLINES_SCHEMA)
        )
    ).rows
    classes = saved(
        _find_equivalence_classes(outlines, min_pages, min_page_fraction)
    ).rows
    outer_first_sort_key = "struct(-pages, occurrences, -size(tokens), class, tokens)"
    classes_by_host = classes.groupBy("host").agg(
        *aliased_exprs(found=f"sort_array(collect_list({outer_first_sort_key}))")
    )
    candidates = saved(
        classes_by_host.selectExpr("host", "found.class", "found.tokens AS members")
    ).rows
    page_analysis = saved(
        outlines.join(candidates, "host").mapInArrow(
            _analyse_pages, from_arrow_schema(PAGE_ANALYSIS_SCHEMA)
        )
    ).rows

    valid_classes = (
        page_analysis.selectExpr("host", "inline(nested)")
        .groupBy("host", "class", "tokens")
        .agg(*aliased_exprs(agreeing="count(*)", parent="mode(parent, true)"))
        .join(classes.select("host", "class", "pages"), ["host", "class"])
        .where(f"agreeing >= {MIN_AGREEMENT} * pages")
        .groupBy("host")
        .agg(
            *aliased_exprs(
                classes="sort_array(collect_list(struct(class, parent, pages, tokens)))"
            )
        )
    )
    article_slots = (
        page_analysis.selectExpr("host", "inline(votes)")
        .groupBy("host", "slot")
        .agg(*aliased_exprs(wins="count_if(won)", pages="count(*)"))
        .where(f"2 * wins > pages AND pages >= {min_pages}")
        .groupBy("host")
        .agg(*aliased_exprs(article_slots="sort_array(collect_list(slot))"))
    )
    return saved(valid_classes.join(article_slots, "host", "left")).rows


def _with_host(pages: DataFrame) -> DataFrame:
    host_col = regexp_extract(lower("url"), HOST_PATTERN, 1).alias("host")
    html_col = coalesce("html", lit("")).alias("html")
    return pages.select(col("page_id").cast("long"), "url", host_col, html_col)


def _find_equivalence_classes(
    outlines: DataFrame, min_pages: int, min_page_fraction: float
) -> DataFrame:
    # Sum the page hash over all occurrences so identical occurrence vectors share a fingerprint.
    occurrences = outlines.selectExpr("host", "explode(tokens) AS token", "page")
    distinct_page_tokens = outlines.selectExpr(
        "host", "explode(array_distinct(tokens))", "NULL"
    )
    host_page_counts = outlines.groupBy("host").agg(
        *aliased_exprs(host_pages="count(*)")
    )
    return (
        occurrences.union(distinct_page_tokens)
        .groupBy("host", "token")
        .agg(
            *aliased_exprs(
                vector="sum(page)",
                occurrences="count(page)",
                pages="count_if(page IS NULL)",
            )
        )
        .where(f"pages >= {min_pages}")
        .join(host_page_counts, "host")
        .where(f"pages >= {min_page_fraction} * host_pages")
        .groupBy("host", "vector", "occurrences", "pages")
        .agg(collect_list("token").alias("tokens"))
        # Require a tag token: repeated text without its own markup is a quote, not template text.
        .where("exists(tokens, token -> token % 2 = 0)")
        .withColumn("class", xxhash64("vector", "occurrences", "pages"))
    )


def _parse_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "html"):
        rows = []
        for row in batch.to_pylist():
            outline = Outline(row["html"])
            weighted_blocks = list(_iter_weighted_blocks(outline))
            rows.append(
                {
                    "host": row["host"],
                    "page": row["page"],
                    "tokens": outline.tokens,
                    "texts": [block.position for block, _, _ in weighted_blocks],
                    "slots": [slot.start for _, slot, _ in weighted_blocks],
                    "weights": [weight for _, _, weight in weighted_blocks],
                }
            )
        yield pa.RecordBatch.from_pylist(rows, OUTLINES_SCHEMA)


def _find_article_elements(outline: Outline) -> list[Element]:
    return [e for e in outline.elements if e.article is e and not e.furniture]


def _iter_weighted_blocks(outline: Outline) -> Iterator[tuple[Block, Element, int]]:
    """Yield each candidate content block, its slot and the weight it adds to that slot."""
    content_blocks = [
        block
        for block in outline.blocks
        if not (block.element.furniture or block.only_links)
    ]
    if _find_article_elements(outline):
        content_blocks = [block for block in content_blocks if block.element.article]
    headline_slots = {
        block.element.slot() for block in content_blocks if _is_headline(block)
    }
    for block in content_blocks:
        slot = block.element.slot()
        has_headline_boost = slot in headline_slots and not _is_headline(block)
        yield block, slot, len(block.text) * (
            HEADLINE_FACTOR if has_headline_boost else 1
        )


def _analyse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the properly nested classes on each page and vote for its highest-weighted slot."""
    for batch in batches:
        rows = []
        for row_idx, host in enumerate(batch["host"].to_pylist()):
            tokens, text_positions, slots, weights, class_ids = (
                _to_int_list(batch[name][row_idx])
                for name in ("tokens", "texts", "slots", "weights", "class")
            )
            class_members = zip(
                class_ids, batch["members"][row_idx].values, strict=True
            )
            class_by_token = {
                token: class_id
                for class_id, members in class_members
                for token in _to_int_list(members)
            }
            slot_weights = Counter()
            for position, slot, weight in zip(
                text_positions, slots, weights, strict=True
            ):
                slot_weights[slot] += (
                    0 if tokens[position] in class_by_token else weight
                )
            top_roles = {
                tokens[slot] for slot, weight in slot_weights.most_common(1) if weight
            }
            roles = {tokens[slot] for slot in slot_weights} & class_by_token.keys()
            votes = [(role, role in top_roles) for role in roles]
            nested_classes = list(
                _find_nested_classes(tokens, class_ids, class_by_token)
            )
            rows.append({"host": host, "nested": nested_classes, "votes": votes})
        yield pa.RecordBatch.from_pylist(rows, PAGE_ANALYSIS_SCHEMA)


def _find_nested_classes(
    tokens: Sequence[int], class_ids: Sequence[int], class_by_token: dict[int, int]
) -> Iterator[tuple[int, int | None, list[int]]]:
    """Yield (class id, parent id, token order) for each ordered, nested class on a page."""
    positions_by_class = defaultdict(list)
    for position, token in enumerate(tokens):
        positions_by_class[class_by_token.get(token)].append(position)
    # Innermost gap enclosing each position, as (class id, position of the gap's opening token).
    gaps = [(None, None)] * len(tokens)
    for class_id in filter(positions_by_class.__contains__, class_ids):
        sequence = [tokens[position] for position in positions_by_class[class_id]]
        order = sequence[: len(set(sequence))]
        runs = list(batched(positions_by_class[class_id], len(order)))
        if sequence != order * len(runs) or any(
            len({gaps[p] for p in run}) > 1 for run in runs
        ):
            continue
        yield class_id, gaps[runs[0][0]][0], order
        for run in runs:
            enclosing_gap = gaps[run[0]]
            for left, right in pairwise(run):
                for position in range(left + 1, right):
                    if gaps[position] == enclosing_gap:
                        gaps[position] = class_id, left


def _extract_article_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "html"):
        pages = zip(
            batch["html"].to_pylist(),
            batch["fixed"],
            batch["article_slots"],
            strict=True,
        )
        texts = [
            _extract_article_text(
                Outline(page),
                set(_to_int_list(template_tokens)),
                set(_to_int_list(slots)),
            )
            for page, template_tokens, slots in pages
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _extract_article_text(
    outline: Outline, template_tokens: Collection[int], article_slots: Collection[int]
) -> str:
    def is_page_specific(block: Block) -> bool:
        return outline.tokens[block.position] not in template_tokens

    page_specific_weights = Counter()
    total_weights = Counter()
    for block, slot, weight in _iter_weighted_blocks(outline):
        page_specific_weights[slot] += weight * is_page_specific(block)
        total_weights[slot] += weight
    # Skip the root: every page has one, so it only qualifies when it has the highest weight.
    inferred_slots = [
        e for e in outline.elements[1:] if e.role in article_slots and not e.furniture
    ]
    candidates = (
        inferred_slots or _find_article_elements(outline) or list(total_weights)
    )
    if not candidates:
        return ""
    slot = max(candidates, key=lambda e: (page_specific_weights[e], total_weights[e]))
    slot_blocks = _get_content_blocks(outline, *_get_slot_span(outline, slot))
    has_headline = any(map(_is_headline, slot_blocks))
    # An article served at many URLs on one host looks like template text, including its headline.
    is_mirrored = not page_specific_weights[slot] and (
        has_headline or not inferred_slots
    )
    article_blocks = (
        slot_blocks if is_mirrored else list(filter(is_page_specific, slot_blocks))
    )
    if article_blocks and slot.parent and not has_headline:
        preceding_blocks = _get_content_blocks(
            outline, slot.parent.start, slot_blocks[0].position
        )
        article_blocks[:0] = [
            block
            for block in preceding_blocks
            if _is_headline(block) and is_page_specific(block)
        ][-1:]
    return " ".join(block.text for block in article_blocks)


def _get_slot_span(outline: Outline, slot: Element) -> tuple[int, int]:
    """Return a slot's start and end positions; its text may span siblings with the same role."""
    if slot.tag == "article":
        return slot.start, slot.end
    siblings = [
        e for e in outline.elements if e.role == slot.role and e.parent is slot.parent
    ]
    return siblings[0].start, siblings[-1].end


def _get_content_blocks(outline: Outline, start: int, end: int) -> list[Block]:
    return [
        block
        for block in outline.blocks
        if start < block.position < end
        and not block.element.furniture
        and not (block.only_links and block.element.tag in MENU_TAGS)
    ]


def _is_headline(block: Block) -> bool:
    return block.element.tag == "h1"


def _to_int_list(values: pa.ListScalar) -> list[int]:
    return values.values.to_numpy().tolist() if values.is_valid else []
