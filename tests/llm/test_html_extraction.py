import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import queries, wrappers
from matinee.llm.corpus import read_table
from matinee.llm.html_content import extract_article_text
from matinee.llm.html_extraction import extract_articles, infer_wrappers
from matinee.llm.html_tokens import parse_page
from tests.llm.support import (
    preserves_conflicting_columns,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, records, collect_sorted_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTML_FRAGMENTS = [
    "<div>",
    "</div>",
    "<p>",
    "<h2>",
    "</h2>",
    "<ul>",
    "</ul>",
    "<li>",
    "<hr>",
    "text",
]

# Synthetic site templates: one with semantic markup and two without.
SEMANTIC_TEMPLATE = """<html><head><title>{title}</title><script>if (a<b) x="</p>"</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookieNotice"><p>{noise}</div>
<nav>{menu}</nav><div class="content-sidebar-wrap"><main><article><header><h1>{title}</h1>
<p>by someone</header>{body}<div class="ad-slot">{noise}</div><form><p>{noise}</form></article>
<section class="comments">{comments}</section></main><aside><p>{noise}</aside></div>
<footer>{noise}</footer></body></html>"""
NON_SEMANTIC_TEMPLATE = """<div class="k1">{menu}</div><div class="zq"><p>{legal}</p><p>{legal}!</p></div>
<div class="w"><div class="t"><h1>{title}</h1></div><div class="b">{body}
<div class="u">Sign up for our letter</div></div><div class="x">{noise}</div></div>
<div class="c">{comments}</div><div class="f">(c) {legal}</div>"""
TABLE_LAYOUT_TEMPLATE = """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}</table><div>{legal}</div>"""


def sentence(count, seed):
    return " ".join(words(count, seed))


def page(layout, seed):
    """Render a page from a layout and return its HTML and expected article text."""
    blocks = [
        sentence(6, seed),
        *(sentence(60, 100 * seed + i) for i in range(3 + seed % 3)),
    ]
    comment = '<div class="i"><h4>reader</h4><p>{}</p></div>'
    source = layout.format(
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        menu="".join(f'<li><a href="/{word}">{word}</a>' for word in words(9, seed)),
        comments="".join(
            comment.format(sentence(25, -seed - i)) for i in range(seed % 4)
        ),
        noise=sentence(9, seed + 50),
        legal=sentence(300, 0),
    )
    return source, "\n\n".join(blocks)


def extract_single_page(source):
    return extract_article_text(parse_page(source), None)


def create_pages_df(spark, sites):
    """Create a pages DataFrame with one host per list of (html, article) pairs."""
    rows = [
        (f"//site{n}.example", source)
        for n, site in enumerate(sites)
        for source, _ in site
    ]
    return spark.createDataFrame(
        [(page_id, *row) for page_id, row in enumerate(rows)], PAGE_SCHEMA
    )


def find_extraction_mismatches(spark, *sites):
    actual = collect_sorted_tuples(
        extract_articles(create_pages_df(spark, sites)), "page_id", "text"
    )
    expected = [article for site in sites for _, article in site]
    return [
        page_id
        for (page_id, text), article in zip(actual, expected, strict=True)
        if text != article
    ]


def letters(number):
    return "".join(chr(ord("k") + int(digit)) for digit in str(number))


def test_mismatches_become_optional_and_repeated_groups():
    samples = [
        "<h1>a</h1><dl><dt>b<dd>c<dt>d<dd>e</dl><p>f",
        "<dl><dt>g<dd>h</dl><p>i<p>j",
    ]
    wrapper = wrappers.infer_wrapper(list(map(parse_page, samples)))
    assert (
        wrappers.to_regex(wrapper)
        == "<body>(<h1>#</>)?<dl>(<dt>#</><dd>#</>)+</>(<p>#</>)+</>"
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=12).map("".join),
        min_size=2,
        max_size=5,
    )
)
def test_wrapper_matches_training_pages_and_rejects_regex_mismatches(sources):
    held_out_page, *pages = map(parse_page, sources)
    wrapper = wrappers.infer_wrapper(pages)
    pattern = re.compile(wrappers.to_regex(wrapper))
    assert all(pattern.fullmatch(wrappers.to_regex(tree)) for tree in pages)
    assert all(wrappers.match(tree, wrapper) for tree in pages)
    assert pattern.fullmatch(wrappers.to_regex(held_out_page)) or not wrappers.match(
        held_out_page, wrapper
    )


def test_extracts_articles_from_all_layouts(spark, any_limits):
    layouts = [SEMANTIC_TEMPLATE, NON_SEMANTIC_TEMPLATE, TABLE_LAYOUT_TEMPLATE]
    pages = {
        page_id: page(layouts[page_id % 3], page_id // 3 + 1) for page_id in range(24)
    }
    rows = [
        (n, f"https://site{n % 3}.example/", source) for n, (source, _) in pages.items()
    ]
    result_df = extract_articles(spark.createDataFrame(rows, PAGE_SCHEMA))
    assert collect_sorted_tuples(result_df, "page_id", "text") == [
        (n, article) for n, (_, article) in pages.items()
    ]


def test_stored_wrappers_handle_new_pages_and_unknown_hosts(spark):
    training_rows = [
        (n, "http://a.example/", page(NON_SEMANTIC_TEMPLATE, n)[0]) for n in range(1, 6)
    ]
    (known, known_text), (unknown, unknown_text) = page(NON_SEMANTIC_TEMPLATE, 9), page(
        SEMANTIC_TEMPLATE, 9
    )
    new_df = spark.createDataFrame(
        [(1, "http://A.example:80", known), (2, "//b", unknown)], PAGE_SCHEMA
    )
    stored = infer_wrappers(spark.createDataFrame(training_rows, PAGE_SCHEMA))
    assert collect_sorted_tuples(
        extract_articles(new_df, stored), "page_id", "text"
    ) == [(1, known_text), (2, unknown_text)]


def test_large_wrappers_still_detect_boilerplate(spark):
    padding = "".join(f'<div class="{letters(n)}"></div>' for n in range(2100))
    large_layout_site = [page(padding + NON_SEMANTIC_TEMPLATE, n) for n in range(1, 6)]
    multi_layout_site = [
        page(f'<div class="{letters(n // 3)}">{NON_SEMANTIC_TEMPLATE}</div>', n)
        for n in range(3, 453)
    ]
    assert find_extraction_mismatches(spark, large_layout_site, multi_layout_site) == []


def test_stored_slots_match_local_alignment_of_all_pages(spark):
    rng = random.Random(1)
    sites = [
        [("".join(rng.choices(HTML_FRAGMENTS, k=30)), None) for _ in range(5)]
        for _ in range(40)
    ]
    expected = [
        (
            f"site{n}.example",
            node.label,
            node.count,
            node.chars,
            *(node.term or [None] * 3),
        )
        for n, site in enumerate(sites)
        for node in wrappers.infer_wrapper(
            [parse_page(source) for source, _ in site]
        ).walk()
    ]
    slots = infer_wrappers(create_pages_df(spark, sites)).filter("digest IS NULL")
    actual = collect_sorted_tuples(
        slots, "host", "label", "count", "chars", *wrappers.Term._fields
    )
    assert_same_rows(actual, expected)
    assert any(
        optional and repeat not in (None, pos) for *_, pos, optional, repeat in actual
    )


def test_optional_and_repeated_groups_affect_container_selection(spark):
    def make_blocks(count, seed):
        return [sentence(40, seed + i) for i in range(count)]

    def make_div(css_class, texts):
        return f'<div class="{css_class}"><p>{"<p>".join(texts)}</div>'

    def make_site(make_sibling):
        pages = [
            (
                make_div("a", make_blocks(3, 10 * n)) + make_sibling(n),
                make_blocks(3, 10 * n),
            )
            for n in range(4)
        ]
        return [(source, "\n\n".join(texts)) for source, texts in pages]

    with_optional = make_site(
        lambda n: make_div("b", make_blocks(4, 100 + 10 * n)) * (n % 2)
    )
    seeds = (50, 60, 70)
    with_repeated = make_site(
        lambda n: "<div>"
        + "".join(make_div("b", make_blocks(2, 99 * n + k)) for k in seeds)
    )
    with_required = make_site(lambda n: make_div("b", make_blocks(4, 100 + 10 * n)))
    assert find_extraction_mismatches(
        spark, with_optional, with_repeated, with_required
    ) == [8, 9, 10, 11]


def test_query_requires_alignment(spark, data_root, monkeypatch):
    monkeypatch.setattr(wrappers, "align", None)
    with pytest.raises(Exception, match="not callable"):
        queries.page_articles(spark, str(data_root / "sf0.001"))


@pytest.mark.parametrize("depth", [0, 100, 5000])
def test_extraction_is_independent_of_nesting_depth(depth):
    source, article = page(SEMANTIC_TEMPLATE, 3)
    assert extract_single_page("<div>" * depth + source) == article


def test_long_attributes_and_class_names_are_not_truncated():
    assert (
        extract_single_page(f'<p data-x="{"<b>no</b> hidden " * 70_000}">Text')
        == "Text"
    )
    assert extract_single_page("<p>Text" + "<a x='<a y=\"' " * 100_000) == "Text"
    suffixes = ("story", "legal")
    parsed = parse_page(
        "".join(f'<div class="{"long-" * 20}{suffix}"></div>' for suffix in suffixes)
    )
    assert len({child.label for child in parsed.children}) == 2


def test_keeps_content_with_boilerplate_like_markup(spark):
    cases = {
        '<article><h1>T</h1><section id="social-security"><p>a</section><p>b c': "T|a|b c",
        '<article><h2 id="binary-search">T</h2><p>a b<h2 id="search">U</h2><p>c': "T|a b|U|c",
        '<article><pre>x <span class="comment"># why</span></pre>': "x # why",
        "<form><nav>Home</nav><div><h2>T</h2><p>a b</div><footer>c</footer></form>": "T|a b",
        "<form><nav>Home</nav><article><p>a b</article><form>Name</form></form>": "a b",
    }
    single_page_sites = [
        [(source, text.replace("|", "\n\n"))] for source, text in cases.items()
    ]
    promo_site = [
        page(SEMANTIC_TEMPLATE.replace("ad-slot", "acme-promo"), n) for n in range(1, 5)
    ]
    assert find_extraction_mismatches(spark, *single_page_sites, promo_site) == []


def test_selects_first_container_when_scores_tie():
    assert (
        extract_single_page(
            '<div class="a"><p>one<p>two</div><div class="b"><p>six<p>ten'
        )
        == "one\n\ntwo"
    )


def test_notice_is_boilerplate_regardless_of_variant_count(spark):
    def make_variant_page(variant, seed):
        layout = NON_SEMANTIC_TEMPLATE.replace(
            "{legal}", sentence(300, 10_000 + variant)
        )
        return page(layout.replace("our letter", f"letter {variant}"), seed)

    def make_unique_notice_page(seed):
        source, article = page(
            NON_SEMANTIC_TEMPLATE.replace("our letter", f"day {seed}"), seed
        )
        return source, f"{article}\n\nSign up for day {seed}"

    variant_sites = [
        [make_variant_page(n % n_variants, n + 1) for n in range(3 * n_variants)]
        for n_variants in (20, 70)
    ]
    skewed_site = [
        make_unique_notice_page(n) if n <= 15 else page(NON_SEMANTIC_TEMPLATE, n)
        for n in range(1, 61)
    ]
    assert find_extraction_mismatches(spark, *variant_sites, skewed_site) == []


def test_keeps_lists_and_quotes_duplicated_across_articles(spark):
    def make_page_with_quote(layout, seed, noise_seed):
        extra = "<ul><li>one<li>two</ul><blockquote>a quote</blockquote>"
        layout = layout.replace("{body}", "{body}" + extra).replace(
            "{noise}", sentence(9, noise_seed)
        )
        source, article = page(layout, seed)
        return source, article + "\n\none\n\ntwo\n\na quote"

    sites = []
    for layout in (SEMANTIC_TEMPLATE, NON_SEMANTIC_TEMPLATE):
        unique_pages = [page(layout, n) for n in range(1, 21)]
        sites.append(unique_pages + [make_page_with_quote(layout, 30, 0)] * 3)
        sites.append(
            unique_pages
            + [make_page_with_quote(layout, 30, noise_seed) for noise_seed in range(45)]
        )
        sites.append(
            unique_pages + [make_page_with_quote(layout, n, n) for n in range(30, 33)]
        )
    assert find_extraction_mismatches(spark, *sites) == []


def test_duplicate_articles_and_repeated_paragraphs_are_not_boilerplate(spark):
    duplicates = [(f"title {n}", "same", "text") for n in range(9)]
    repetitive_articles = [(f"title {n}", *[f"line {n}"] * 9) for n in range(3)]
    for articles, extra in ((duplicates, ""), (repetitive_articles, "<ul><li>item {}")):
        sources = [
            f"<h1>{title}</h1><p>{'<p>'.join(body)}{extra.format(title)}"
            for title, *body in articles
        ]
        pages = list(map(parse_page, sources))
        text = extract_article_text(pages[0], wrappers.infer_wrapper(pages))
        assert text.startswith("\n\n".join(articles[0]))
        result_df = extract_articles(create_pages_df(spark, [zip(sources, articles)]))
        assert collect_sorted_tuples(result_df, "page_id", "text")[0] == (0, text)


def test_keeps_prose_in_slot_that_holds_links_on_other_pages():
    listings = [f"<p><a href=/>{sentence(40, seed)}</a>" for seed in range(5)]
    pages = list(map(parse_page, ["<p>an article", *listings]))
    assert [
        extract_article_text(tree, wrappers.infer_wrapper(pages)) for tree in pages[:2]
    ] == ["an article", ""]


def test_extracts_article_with_topic_classes_and_linked_title():
    source = '<article class="tag-social has-comments"><header><h1><a href=/>Title</a></header>'
    assert extract_single_page(source + "<p>Text") == "Title\n\nText"


def test_blocks_are_decoded_and_normalized():
    source = """<ARTICLE><p title="a>b"> x &amp;lt; <b>y</b>z&nbsp;\n &#x1F600;<br>1 < 2
    <!-- <p>no --><ul><li>one<li>two <a href=/>link</a> three</ul><p> <p hidden>no</p>
    a<br> <br>b<style>p{}"""
    assert (
        extract_single_page(source)
        == "x &lt; yz 😀 1 < 2\n\none\n\ntwo link three\n\na\n\nb"
    )


def test_query_returns_text_of_each_article_element(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for page_id, url, source in collect_sorted_tuples(
        read_table(spark, data_dir, "pages")
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(queries.page_articles(spark, data_dir)) == expected


def test_preserves_edge_case_rows(spark):
    blocks = [sentence(20, seed) for seed in range(20_000)]
    # The last three pages are intentionally malformed.
    cases = [
        (None, None, ""),
        (None, "", ""),
        ("no host", "plain text", "plain text"),
        ("http://a/", "<p>" + "<p>".join(blocks), "\n\n".join(blocks)),
        ("http://b/", "<div>" * 5000 + "deep", "deep"),
        ("http://c/", "<p>cut</p></div><a href='", "cut"),
        ("http://d/", "<p>kept" + "<!--" * 100_000, "kept"),
    ]
    rows = [
        (None if i < 2 else 1, url, source)
        for i, (url, source, _) in enumerate(cases * 3)
    ]
    actual = records(
        extract_articles(
            add_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
        )
    )
    assert sorted(row["text"] for row in actual) == sorted(
        text for *_, text in cases * 3
    )
    assert preserves_conflicting_columns(actual)
    assert records(extract_articles(spark.createDataFrame([], PAGE_SCHEMA))) == []
