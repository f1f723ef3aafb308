"""Main-text extraction: infer a wrapper per host from all its pages, then apply it to each page."""

from __future__ import annotations

import json
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from matinee.functions.binding import evaluate_once
from matinee.llm import html_outline, wrappers
from matinee.llm.columns import pack_rows, unpack_rows
from matinee.llm.corpus import sanitize_text
from matinee.llm.html_alignment import align_slot_terms
from matinee.llm.html_content import extract_article_text
from matinee.llm.html_outline import OUTLINE_TYPE, OutlineEntry
from matinee.llm.html_tokens import parse_page
from matinee.llm.wrappers import FURNITURE, HINT, Node, Term
from matinee.operators.skew import (
    LookupTable,
    lookup_join,
    lookup_join_all,
    row_bytes,
    ensure_parallelism,
)
from matinee.sources.files import Location
from matinee.sources.scratch import (
    materialize,
    observe,
    create_scratch_folder,
    scratch_scope,
)

# Minimum number of times a text must appear in its slot to qualify as template text.
_MIN_TEMPLATE_REPEATS = 3
# Template text must appear in at least this fraction of the articles that have its container.
_MIN_TEMPLATE_SHARE = 1 / 3
# If less than this fraction of text varies, the pages are duplicates and cannot reveal a template.
_MIN_VARYING_SHARE = 0.1

_CLASSIFICATION_COLUMNS = ("required", "weight", "is_furniture")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a wrapper for each `host` in the `url` column from the full `html` of all its pages.

    A wrapper has one row per `slot`, with its `parent`, `label`, exact totals, and its `position`,
    `optional` and `repeat` in the parent's expression, plus one row with the `digest` of each
    template text in a slot. The result matches `wrappers.infer_wrapper` on all the host's pages,
    but uses per-slot alignment and partial aggregation, so no task has to hold an entire host and
    no host is truncated.
    """
    return _build_wrappers(_align_outlines(_build_outlines(pages)))


def extract_articles(
    pages: DataFrame, site_wrappers: DataFrame | None = None
) -> DataFrame:
    """Add `text`, each page's article, and `n_chars`, its length in code points.

    `site_wrappers` may come from an earlier crawl; by default they are inferred from `pages`. Each
    page is matched against its host's expression, which assigns its text nodes to slots. Text that
    recurs in its slot across the host is treated as boilerplate, as are link-heavy slots and
    elements marked as menus, headers, footers, sidebars, notices, ads, forms or comments. A name
    that only hints at boilerplate counts if it appears in enough of the host's articles.

    The article is the container with most of the remaining text, where a repeated group counts once
    and an optional container has half weight; ties go to the first container. Its blocks are joined
    with blank lines, character references are decoded and whitespace is collapsed to single spaces.

    Every input row is returned regardless of its id, and empty input gives empty output. A null
    `html` gives an empty `text`. Pages without a host share one wrapper, and an unmatched page
    falls back to a wrapper inferred from itself. Hosts with fewer than three pages, or with only
    duplicates of one page, are classified by markup and weight alone.
    """

    @arrow_udf("string")
    def extract_text(
        htmls: pa.Array, layouts: pa.Array, templates: pa.Array
    ) -> pa.Array:
        def extract_page_text(
            html: str, layout: str | None, template: list[int] | None
        ) -> str:
            page = parse_page(html)
            nodes = list(page.walk()) if template else []
            return extract_article_text(
                page, get_wrapper(layout), {nodes[i] for i in template or ()}
            )

        get_wrapper = lru_cache(256)(_parse_wrapper)
        columns = (column.to_pylist() for column in (htmls, layouts, templates))
        return pa.array(list(map(extract_page_text, *columns)), pa.string())

    folder = create_scratch_folder(pages.sparkSession, "layouts")
    # Clean up the intermediate outlines and counts before any shuffle of the full pages.
    with scratch_scope(pages.sparkSession):
        outlines = _align_outlines(_build_outlines(pages), site_wrappers)
        if site_wrappers is None:
            site_wrappers = _build_wrappers(outlines)
        with_layout = outlines.withColumn(
            "slots", evaluate_once(sort_array(array_distinct("nodes.slot")))
        )
        with_layout = with_layout.withColumn("layout", xxhash64("slots"))
        page_lookup = _persist_lookup_table(
            _find_template_positions(with_layout, site_wrappers), "page", folder
        )
        layout_lookup = _persist_lookup_table(
            _build_layouts(with_layout, site_wrappers), "layout", folder
        )
    rows = lookup_join_all(
        pack_rows(ensure_parallelism(pages), page=_page()), [page_lookup], "left"
    )
    text = extract_text(sanitize_text("row.html"), "wrapper", "template")
    rows = lookup_join_all(rows, [layout_lookup], "left").select(
        "row", evaluate_once(text).alias("text")
    )
    return unpack_rows(rows, text=col("text"), n_chars=length("text").cast("bigint"))


def _persist_lookup_table(df: DataFrame, key: str, folder: Location) -> LookupTable:
    observed_df, observation = observe(df, size=F.sum(row_bytes(df)))
    observed_df.write.parquet(str(folder / key))
    persisted_df = folder.spark.read.schema(df.schema).parquet(str(folder / key))
    return LookupTable(persisted_df, [key], observation.get["size"] or 0)


def _parse_wrapper(layout: str | None) -> Node | None:
    """Deserialize a partial wrapper from the JSON produced by `_build_layouts`."""
    rows = json.loads(layout or "[]")
    nodes = {None: Node("", [])} | {row["slot"]: Node(row["label"], []) for row in rows}
    for row in rows:
        node = nodes[row["slot"]]
        node.term = Term(*map(row.get, Term._fields))
        node.required, node.weight, node.is_furniture = (
            row[name] for name in _CLASSIFICATION_COLUMNS
        )
        nodes[row.get("parent")].children.append(node)
    return next(iter(nodes[None].children), None)


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page and materialize its `nodes` without their text content."""

    @arrow_udf(from_arrow_type(OUTLINE_TYPE))
    def build_outline(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
        parsed = map(parse_page, htmls.to_pylist())
        return pa.array(
            list(map(html_outline.outline, hosts.to_pylist(), parsed)), OUTLINE_TYPE
        )

    nodes = build_outline(_url_host(), sanitize_text("html")).alias("nodes")
    sources = ensure_parallelism(pages.select("url", "html"))
    return materialize(
        sources.select(_url_host().alias("host"), _page().alias("page"), nodes)
    )


def _align_outlines(
    outlines: DataFrame, site_wrappers: DataFrame | None = None
) -> DataFrame:
    """Merge anonymous siblings into one slot unless their count is constant across the host.

    Merging also aligns their children with each other, so each nesting level needs its own pass.
    """

    @arrow_udf(from_arrow_type(OUTLINE_TYPE))
    def merge_slots(nodes: pa.Array, uneven_slots: pa.Array) -> pa.Array:
        pages = ([OutlineEntry(**node) for node in page.as_py()] for page in nodes)
        slots = (set(slot_ids or ()) for slot_ids in uneven_slots.to_pylist())
        return pa.array(
            list(map(html_outline.with_shared_slots, pages, slots)), OUTLINE_TYPE
        )

    while True:
        siblings = (
            _explode_nodes(outlines)
            .where("alike > 0")
            .withColumn("slot", expr("slot - place"))
        )
        if site_wrappers is None:
            needs_merge = expr("min(alike) < max(alike) AND max(place) > 0").alias(
                "is_uneven"
            )
            slots = siblings.groupBy("slot").agg(needs_merge)
        else:
            slots = site_wrappers
        uneven_slots = materialize(slots.where("is_uneven").select("slot"))
        if uneven_slots.isEmpty():
            return outlines
        pending = lookup_join(
            siblings.where("place = 1").select("page", "slot"), uneven_slots, ["slot"]
        )
        pending = materialize(
            pending.groupBy("page").agg(collect_set("slot").alias("uneven"))
        )
        if pending.isEmpty():
            return outlines
        rows = lookup_join(outlines, pending, ["page"], "left")
        outlines = materialize(
            rows.select("host", "page", merge_slots("nodes", "uneven").alias("nodes"))
        )


def _build_wrappers(outlines: DataFrame) -> DataFrame:
    slots, texts = _classify_template_texts(outlines)
    varying_stats = texts.groupBy("slot").agg(
        expr("sum(chars) FILTER (WHERE NOT is_template)").alias("varying_chars"),
        expr("sum(link_chars) FILTER (WHERE NOT is_template)").alias(
            "varying_link_chars"
        ),
        expr("sum(count) FILTER (WHERE NOT is_template)").alias("varying_count"),
    )
    terms = materialize(align_slot_terms(outlines))
    required_counts = (
        terms.where("NOT optional").groupBy(col("parent").alias("slot")).count()
    )
    for slot_attrs in (
        varying_stats,
        terms.drop("parent"),
        required_counts.toDF("slot", "required"),
    ):
        slots = slots.join(slot_attrs, "slot", "left")
    slots = materialize(slots.fillna({"required": 0}))

    is_text = col("label") == wrappers.TEXT_LABEL
    is_link_heavy = expr("2 * link_chars > chars")
    is_body = is_text & ~is_link_heavy & (col("role") >= html_outline.UNMARKED)
    varying_chars, total_chars = (
        F.sum(when(is_body, col(name))) for name in ("varying_chars", "chars")
    )
    host_stats = slots.groupBy("host").agg(
        F.max("articles").alias("host_articles"),
        (
            zeroifnull(varying_chars) >= _MIN_VARYING_SHARE * zeroifnull(total_chars)
        ).alias("pages_differ"),
    )

    avg_chars = when(
        col("pages_differ"),
        expr("(varying_chars - varying_link_chars) / varying_count"),
    ).otherwise(expr("(chars - link_chars) / count"))
    min_articles = greatest(
        _MIN_TEMPLATE_SHARE * col("host_articles"), lit(_MIN_TEMPLATE_REPEATS)
    )
    is_confirmed_hint = col("label").endswith(HINT) & (col("articles") >= min_articles)
    is_boilerplate = col("label").endswith(FURNITURE) | (
        is_confirmed_hint & ~col("label").rlike(r"^h\d")
    )
    classified = lookup_join(slots, host_stats, ["host"]).select(
        *"host slot parent label place is_uneven count chars link_chars pages_differ".split(),
        *Term._fields,
        "required",
        greatest(avg_chars, lit(1.0)).alias("weight"),
        when(is_text, is_link_heavy).otherwise(is_boilerplate).alias("is_furniture"),
    )
    eligible_slots = classified.where(is_text & col("pages_differ")).select(
        "host", "slot"
    )
    template = lookup_join(
        texts.where("is_template").select("slot", "digest"), eligible_slots, ["slot"]
    )
    return materialize(
        classified.drop("pages_differ").unionByName(template, allowMissingColumns=True)
    )


def _classify_template_texts(outlines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return totals per slot, and totals per distinct text in each slot with an `is_template` flag.

    Template text appears in at least three distinct articles, and in at least `_MIN_TEMPLATE_SHARE`
    of the articles that have its container. Recurring variants that alternate in one slot count
    toward that fraction together.
    """
    nodes = _explode_nodes(_with_article_hashes(outlines))
    article_count = least(count_distinct("title"), count_distinct("body")).alias(
        "articles"
    )
    slots = _aggregate_slot_stats(nodes, article_count)
    texts = _aggregate_text_stats(nodes, article_count)

    is_recurring = col("articles") >= _MIN_TEMPLATE_REPEATS
    recurring_ratio = F.sum(when(is_recurring, col("articles"))) / F.sum("articles")
    recurring_slots = (
        texts.groupBy("slot")
        .agg(recurring_ratio.alias("recurring"))
        .where("recurring > 0")
    )
    # Paragraphs directly under an article element are content, unless all of them recur.
    candidates = slots.join(recurring_slots, "slot").where(
        f"role != {html_outline.PARAGRAPH} OR recurring = 1"
    )
    container_counts = slots.selectExpr("slot AS container", "articles AS reached")
    candidates = lookup_join(candidates, container_counts, ["container"])
    candidates = candidates.selectExpr(
        "slot", "reached", "recurring * articles AS together"
    )
    is_frequent = greatest("articles", "together") >= _MIN_TEMPLATE_SHARE * col(
        "reached"
    )
    is_template = coalesce(is_recurring & is_frequent, lit(False))
    return slots, lookup_join(texts, candidates, ["slot"], "left").withColumn(
        "is_template", is_template
    )


def _with_article_hashes(outlines: DataFrame) -> DataFrame:
    """Add hashes of each page's `title` and `body`; duplicate articles share at least one.

    The body is the article element's text, falling back to all text not marked as boilerplate. The
    body hash also replaces a title that is missing or has low cardinality, such as the site name.
    """

    def filter_texts(condition: str, field: str = "digest") -> Column:
        return expr(
            f"filter(nodes, n -> n.digest IS NOT NULL AND n.role {condition}).{field}"
        )

    article_texts = filter_texts(f">= {html_outline.IN_ARTICLE}")
    is_title = f"= {html_outline.TITLE}"
    body = when(size(article_texts) > 0, article_texts).otherwise(
        filter_texts(f"= {html_outline.UNMARKED}")
    )
    hashed = outlines.withColumns(
        {
            "body": xxhash64(body),
            "title": xxhash64(filter_texts(is_title)),
            "title_slot": xxhash64(
                "host", array_distinct(filter_texts(is_title, "slot"))
            ),
        }
    )
    title_counts = hashed.groupBy("title_slot").agg(
        count_distinct("title").alias("titles")
    )
    title = when(col("titles") >= _MIN_TEMPLATE_REPEATS, col("title")).otherwise(
        col("body")
    )
    return lookup_join(hashed, title_counts, ["title_slot"]).withColumn("title", title)


def _aggregate_slot_stats(nodes: DataFrame, *extra_aggs: Column) -> DataFrame:
    attribute_aggs = (F.max(n).alias(n) for n in "parent container place role".split())
    is_uneven = (F.min("alike") < F.max("alike")).alias("is_uneven")
    by_slot = nodes.groupBy("host", "slot", "label")
    return materialize(by_slot.agg(*attribute_aggs, is_uneven, *_sizes(), *extra_aggs))


def _aggregate_text_stats(nodes: DataFrame, article_count: Column) -> DataFrame:
    """Aggregate totals and article counts per distinct text in each slot.

    Most texts occur once, so only repeated texts are shuffled with their article hashes.
    """
    keys = ["slot", "digest"]
    texts = nodes.where("digest IS NOT NULL")
    totals = materialize(texts.groupBy(keys).agg(*_sizes()))
    repeated = lookup_join(
        texts, totals.where("count > 1").select(keys), keys, "left_semi"
    )
    repeated_stats = materialize(repeated.groupBy(keys).agg(*_sizes(), article_count))
    return repeated_stats.unionByName(
        totals.where("count = 1").withColumn("articles", col("count"))
    )


def _sizes() -> list[Column]:
    return [
        count("*").alias("count"),
        *(F.sum(n).alias(n) for n in ("chars", "link_chars")),
    ]


def _build_layouts(outlines: DataFrame, site_wrappers: DataFrame) -> DataFrame:
    """Serialize the sorted wrapper rows of each `layout` (set of slots) to a JSON `wrapper`."""
    layout_slots = (
        outlines.select("layout", "slots")
        .distinct()
        .withColumn("slot", explode("slots"))
    )
    fields = (*Term._fields, "slot", "parent", "label", *_CLASSIFICATION_COLUMNS)
    slots = site_wrappers.where("digest IS NULL").select(*fields)
    rows = lookup_join(layout_slots.drop("slots"), slots, ["slot"])
    sorted_slots = sort_array(collect_list(struct(*fields)))
    return rows.groupBy("layout").agg(to_json(sorted_slots).alias("wrapper"))


def _find_template_positions(
    outlines: DataFrame, site_wrappers: DataFrame
) -> DataFrame:
    """Return each distinct page's `layout` and the positions of its `template` text nodes."""
    keys = ["slot", "digest"]
    nodes = posexplode(arrays_zip("nodes.slot", "nodes.digest")).alias("at", "node")
    texts = outlines.select("page", nodes).select("page", "at", "node.*").dropna()
    matched = lookup_join(
        texts, site_wrappers.where("digest IS NOT NULL").select(keys), keys, "left_semi"
    )
    combined = outlines.select("page", "layout").unionByName(
        matched.select("page", "at"), True
    )
    template = collect_set("at").alias("template")
    return combined.groupBy("page").agg(F.max("layout").alias("layout"), template)


def _explode_nodes(outlines: DataFrame) -> DataFrame:
    """Return one row per node, with its position `at` and its `parent` and `container` slot IDs."""

    def resolve_slot_ids(node: Column) -> Column:
        parent, container = (
            get("nodes", node[name])["slot"] for name in ("parent", "container")
        )
        return node.withField("parent", parent).withField("container", container)

    page_cols = outlines.drop("nodes").columns
    rows = outlines.select(
        *page_cols, posexplode(transform("nodes", resolve_slot_ids)).alias("at", "node")
    )
    return rows.select(*page_cols, "at", "node.*")


def _page() -> Column:
    return unhex(sha2(concat_ws("/", _url_host(), sanitize_text("html")), 256))


def _url_host() -> Column:
    return lower(
        regexp_extract(sanitize_text("url"), r"^[^/]*//(?:[^/@]*@)?([^/:?#]*)", 1)
    )
