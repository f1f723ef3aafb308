"""Detect license texts and notices by word-bigram Dice coefficient, using only Spark built-ins."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    explode,
    expr,
    flatten,
    forall,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from matinee.functions.binding import let, evaluate_once
from matinee.llm.columns import large_literal, named_struct, pack_rows, unpack_rows
from matinee.llm.corpus import sanitize_text
from matinee.llm.license_templates import default_templates
from matinee.operators.skew import ensure_parallelism

_TEMPLATES_TYPE = (
    "array<struct<license: string, bigrams: array<bigint>, length: int, "
    "opening: array<bigint>, ending: array<bigint>, naming: array<bigint>>>"
)
_SENTENCE_END = r"(?<=[.!?;])\s"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add the `licenses` detected in each `text`, plus the `license` and `dice` of the best match.

    `templates` are (license name, template text) pairs. Documents and templates are tokenized into
    lowercase words and numbers, so layout, comment markers and punctuation are ignored. A license is
    usually a small part of a document, so matching runs on passages: each line, sentence and
    paragraph, each run of lines resembling a template, and the whole text. A passage matches the
    template with the highest Dice coefficient, provided it is at least `min_dice`. Two lossless
    filters skip most comparisons: a prefix filter (the text or passage must contain a prefix bigram
    of some template) and a length filter (the template's size must allow it to reach `min_dice`).

    A license can also start or end within a line or sentence, so each template is also compared with
    a sliding window of the same word count. Titles name the license at the start and notices at the
    end, so a window must contain a bigram from both the first and the last fifth of its template.
    Among overlapping windows only the best is kept, and it is dropped if a passage shares at least as
    many bigrams with the same license. Both passages and windows must contain every bigram that the
    template encloses in « and ».

    `licenses` holds the best match per license, with its `dice`, the number of `shared` bigrams and
    its zero-based `first_line` and `last_line`. Matches are sorted by `shared` descending, with ties
    broken by `dice`, then name. Null or empty text yields no matches and a null `license` and `dice`.
    Rows are scanned independently, regardless of id, and matching needs no shuffle. Empty input
    returns an empty DataFrame.
    """
    compiled = _compile_templates(
        docs.sparkSession, default_templates() if templates is None else templates
    )
    vocabulary = {bigram for template in compiled for bigram in template["bigrams"]}
    prefixes = {
        bigram
        for template in compiled
        for bigram in _prefix_bigrams(template["bigrams"], min_dice)
    }

    def build_prefix_filter(bigrams: str) -> str:
        return f"exists({bigrams}, bigram -> {_build_in_predicate('bigram', prefixes)})"

    lines = transform(split("text", "\n"), _parse_line)
    nonempty_lines = F.filter(lines, lambda line: size(line["words"]) > 0)
    known_bigrams = (
        f"filter(line.bigrams, bigram -> {_build_in_predicate('bigram', vocabulary)})"
    )
    line_flags = expr(
        f"transform(lines, line -> 2 * size({known_bigrams}) >= size(line.bigrams))"
    )
    candidates = expr(
        f"filter(passages, passage -> {build_prefix_filter('passage.bigrams')})"
    )
    template_array = large_literal(compiled, _TEMPLATES_TYPE)
    matches = transform(
        candidates, lambda passage: _best_match(passage, template_array, min_dice)
    )
    hits = "transform(bigrams, (bigram, at) -> struct(at, bigram))"
    hits = expr(
        f"filter({hits}, hit -> {_build_in_predicate('hit.bigram', vocabulary)})"
    )
    windows = let(
        hits,
        lambda hits: _best_windows(hits, size("bigrams"), template_array, min_dice),
    )
    all_matches = _merge_window_matches(col("matches"), col("windows"), col("lines"))
    steps = {
        "bigrams": let(_tokenize(col("text")), _hash_bigrams),
        "lines": when(expr(build_prefix_filter("bigrams")), nonempty_lines),
        "passages": let(line_flags, lambda flags: _split_passages(col("lines"), flags)),
        "matches": array_compact(matches),
        "windows": when(col("lines").isNotNull(), windows),
        "found": coalesce(_best_per_license(all_matches), array()),
    }
    rows = pack_rows(ensure_parallelism(docs), text=sanitize_text())
    for name, value in steps.items():
        rows = rows.withColumn(name, evaluate_once(value))
    best = get("found", 0)
    return unpack_rows(
        rows, license=best["license"], dice=best["dice"], licenses=col("found")
    )


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute each template's distinct bigrams, longest first, with the same tokenizer as documents."""
    pairs = spark.range(1).select(
        explode(large_literal(list(templates), "array<array<string>>"))
    )

    def rank_bigrams(words: Column) -> Column:
        def with_size(bigram: Column, i: Column) -> Column:
            return named_struct(
                size=F.length(words[i]) + F.length(words[i + 1]), bigram=bigram
            )

        return array_distinct(
            sort_array(transform(_hash_bigrams(words), with_size), False)["bigram"]
        )

    words = _tokenize(col("col")[1])
    names = regexp_extract_all(col("col")[1], lit("«([^»]*)»"), 1)
    name_bigrams = flatten(
        transform(names, lambda name: let(_tokenize(name), _hash_bigrams))
    )
    rows = pairs.select(
        col("col")[0], let(words, rank_bigrams), let(words, _hash_bigrams), name_bigrams
    )
    return [
        {
            "license": name,
            "bigrams": bigrams,
            "length": len(ordered_bigrams),
            "opening": ordered_bigrams[: max(len(ordered_bigrams) // 5, 1)],
            "ending": ordered_bigrams[-max(len(ordered_bigrams) // 5, 1) :],
            "naming": required_bigrams,
        }
        for name, bigrams, ordered_bigrams, required_bigrams in rows.collect()
        if bigrams
    ]


def _prefix_bigrams(bigrams: list[int], min_dice: float) -> list[int]:
    """Return a prefix long enough that the remaining bigrams alone cannot reach `min_dice`."""
    min_shared = math.ceil(len(bigrams) * min_dice / (2 - min_dice) - 1e-9)
    return bigrams[: len(bigrams) - min_shared + 1]


def _build_in_predicate(name: str, hashes: set[int]) -> str:
    literals = ", ".join(f"{value}L" for value in sorted(hashes))
    return f"{name} IN ({literals})" if hashes else "false"


def _tokenize(text: Column) -> Column:
    normalized = replace(lower(text), lit("licence"), lit("license"))
    return array_remove(split(normalized, r"[^\p{L}\p{N}]+"), "")


def _hash_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return transform(next_words, lambda next_word, i: xxhash64(words[i], next_word))


def _parse_line(text: Column, number: Column) -> Column:
    def build_line(words: Column) -> Column:
        return named_struct(
            number=number, text=text, words=words, bigrams=_hash_bigrams(words)
        )

    return let(_tokenize(text), build_line)


def _split_passages(lines: Column, is_template_like: Column) -> Column:
    """Split a text into passages, each with its distinct bigrams and line range."""

    def build_passage(words: Column, first: Column, last: Column) -> Column:
        return named_struct(
            first=lines[first]["number"],
            last=lines[last]["number"],
            bigrams=array_distinct(let(words, _hash_bigrams)),
        )

    def build_span(first: Column, last: Column) -> Column:
        return build_passage(
            flatten(F.slice(lines, first + 1, last - first + 1)["words"]), first, last
        )

    indices = transform(lines, lambda _, i: i)

    def split_runs(joins_next: Callable[[Column], Column]) -> Column:
        def is_run_end(i: Column) -> Column:
            return ~coalesce(joins_next(i), lit(False))

        run_starts = F.filter(indices, lambda i: is_run_end(i - 1))
        return zip_with(run_starts, F.filter(indices, is_run_end), build_span)

    def split_sentences(i: Column) -> Column:
        sentences = split(lines[i]["text"], _SENTENCE_END)
        return transform(
            sentences, lambda sentence: build_passage(_tokenize(sentence), i, i)
        )

    return concat(
        transform(indices, lambda i: build_span(i, i)),
        flatten(transform(indices, split_sentences)),
        split_runs(
            lambda i: get(lines, i)["number"] + 1 == get(lines, i + 1)["number"]
        ),
        split_runs(lambda i: get(is_template_like, i) & get(is_template_like, i + 1)),
        array(build_span(lit(0), size(lines) - 1)),
    )


def _best_match(passage: Column, templates: Column, min_dice: float) -> Column:
    """Return the best template match for a passage, or null if none reaches `min_dice`."""
    bigrams = passage["bigrams"]

    def dice(n_shared: Column, template: Column) -> Column:
        return 2 * n_shared / (size(bigrams) + size(template["bigrams"]))

    def passes_length_filter(template: Column) -> Column:
        return (
            dice(least(size(bigrams), size(template["bigrams"])), template) >= min_dice
        )

    def score_template(template: Column) -> Column:
        def build_match(n_shared: Column) -> Column:
            return named_struct(
                dice=dice(n_shared, template),
                shared=n_shared,
                license=template["license"],
                first_line=passage["first"],
                last_line=passage["last"],
            )

        n_shared = size(array_intersect(template["bigrams"], bigrams))
        return when(_has_license_name(bigrams, template), let(n_shared, build_match))

    best = array_max(
        transform(F.filter(templates, passes_length_filter), score_template)
    )
    return let(best, lambda match: when(match["dice"] >= min_dice, match))


def _has_license_name(bigrams: Column, template: Column) -> Column:
    return forall(template["naming"], lambda bigram: array_contains(bigrams, bigram))


def _best_windows(
    hits: Column, n_bigrams: Column, templates: Column, min_dice: float
) -> Column:
    """Greedily select non-overlapping matching windows, highest score first.

    `hits` holds the text's bigrams that occur in any template, with their positions.
    """

    def filter_templates(hit_bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            n_shared = size(array_intersect(template["bigrams"], hit_bigrams))
            has_min_overlap = n_shared >= _min_shared_bigrams(template, min_dice)
            return (template["length"] <= n_bigrams) & has_min_overlap

        return F.filter(templates, is_candidate)

    def add_if_disjoint(acc: Column, window: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return (other["first"] <= window["last"]) & (
                window["first"] <= other["last"]
            )

        return when(exists(acc, overlaps), acc).otherwise(concat(array(window), acc))

    candidates = let(array_distinct(hits["bigram"]), filter_templates)
    windows = transform(
        candidates, lambda tmpl: _find_matching_windows(hits, n_bigrams, tmpl, min_dice)
    )
    ranked = sort_array(flatten(windows), False)
    return let(
        ranked, lambda ranked: aggregate(ranked, F.slice(ranked, 1, 0), add_if_disjoint)
    )


def _min_shared_bigrams(template: Column, min_dice: float) -> Column:
    min_shared = ceil(size(template["bigrams"]) * min_dice / (2 - min_dice) - 1e-9)
    return greatest(min_shared.cast("int"), lit(1))


def _find_matching_windows(
    hits: Column, n_bigrams: Column, template: Column, min_dice: float
) -> Column:
    """Return the sliding windows over the `bigrams` column that match a template.

    `first` and `last` are the positions of each window's first and last shared bigram.
    """
    length = template["length"]
    min_shared = _min_shared_bigrams(template, min_dice)

    def find_starts(positions: Column) -> Column:
        """Return the start offset of every window that covers enough hit `positions` to match."""

        def starts_for_hit(position: Column, index: Column) -> Column:
            min_end = get(positions, index + min_shared - 1)
            low = greatest(min_end - length + 1, get(positions, index - 1) + 1, lit(0))
            high = least(position, n_bigrams - length)
            return when(min_end.isNotNull() & (low <= high), sequence(low, high))

        return flatten(array_compact(transform(positions, starts_for_hit)))

    def score_window(start: Column) -> Column:
        def build_match(window: Column, common: Column) -> Column:
            total_size = size(array_distinct(window)) + size(template["bigrams"])
            first, last = (
                array_position(window, element_at(common, i)) for i in (1, -1)
            )
            match = named_struct(
                dice=2 * size(common) / total_size,
                shared=size(common),
                license=template["license"],
                first=(start + first - 1).cast("int"),
                last=(start + last - 1).cast("int"),
            )
            has_start, has_end = (
                arrays_overlap(common, template[key]) for key in ("opening", "ending")
            )
            return when(
                has_start & has_end & _has_license_name(common, template), match
            )

        def match_template(window: Column) -> Column:
            common = array_intersect(window, template["bigrams"])
            return let(common, lambda common: build_match(window, common))

        return let(F.slice("bigrams", start + 1, length), match_template)

    template_hits = F.filter(
        hits, lambda hit: array_contains(template["bigrams"], hit["bigram"])
    )
    scored = transform(let(template_hits["at"], find_starts), score_window)
    return F.filter(scored, lambda window: window["dice"] >= min_dice)


def _merge_window_matches(matches: Column, windows: Column, lines: Column) -> Column:
    """Append the windows that share more bigrams with their license than any passage match does."""

    def is_uncovered(window: Column) -> Column:
        def covers(match: Column) -> Column:
            return (match["license"] == window["license"]) & (
                match["shared"] >= window["shared"]
            )

        return ~exists(matches, covers)

    def map_to_lines(word_to_line: Column) -> Column:
        def to_match(window: Column) -> Column:
            return named_struct(
                **{name: window[name] for name in ("dice", "shared", "license")},
                first_line=word_to_line[window["first"]],
                last_line=word_to_line[window["last"] + 1],
            )

        return transform(F.filter(windows, is_uncovered), to_match)

    line_numbers = transform(
        lines, lambda line: array_repeat(line["number"], size(line["words"]))
    )
    return concat(matches, let(flatten(line_numbers), map_to_lines))


def _best_per_license(matches: Column) -> Column:
    def deduplicate_by_license(ranked: Column) -> Column:
        names = ranked["license"]
        positions = transform(
            array_distinct(names), lambda name: array_position(names, name)
        )
        return transform(
            positions, lambda position: element_at(ranked, position.cast("int"))
        )

    keyed = transform(
        matches, lambda match: named_struct(key=match["shared"], match=match)
    )
    return let(sort_array(keyed, False)["match"], deduplicate_by_license)
