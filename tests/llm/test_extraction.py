"""Test main-text extraction, and tree matching against a naive reference. All pages and sites here are synthetic."""

import html
import random
import re

import pytest

from rollbook.llm import queries
from rollbook.llm.alignment import LabelTree, match_trees, labels_compatible
from rollbook.llm.dom import Label
from rollbook.llm.wrappers import extract_main_text
from tests.comparing import assert_rows, collect_rows, session_settings
from tests.llm.samples import make_df, generate_text, read_rows

PAGES_SCHEMA = "page_id long, url string, html string"

# Layouts with progressively less semantic markup to identify the main content.
LAYOUTS = [
    """<header><h1>Site</h1></header><nav>{noise}</nav><main><article><header><h1>{title}</h1></header>{body}
    <div class="share-bar">{noise}</div></article><section id="comments"><article>{noise} {noise}</article></section>
    </main><aside>{noise}</aside><form>{noise}</form><footer>{noise}</footer>""",
    """<form><div class="page has-sidebar"><div class="cookieNotice">{noise}</div><div class="story n{number}">
    <h1>{title}</h1>{body}<span class=ad>{noise}</span></div><div class="sidebar">{noise}</div></div></form>""",
    """<div>Welcome to a site with a long and wordy banner that is the same on every single page</div>{optional}
    <div><a href=/1>{noise}</a></div><div><h1>{title}</h1>{body}<p>Thanks for reading.</p></div>
    <div>Legal words</div>""",
    """<table><tr><td>Fixed menu<td><h2>{title}</h2>{body}<div class=q1>Fixed box</div><td><ul><li>{noise}</ul>
    <tr><td>Fixed foot</table>""",
]


def make_site_page(layout: str, number: int) -> tuple[str, str]:
    title, *paragraphs = generate_text(number, 4), *(
        generate_text(100 * number + n, 30) for n in range(2 + number % 3)
    )
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs) + "</p>"
    banner = "<div>Sale this week</div>" * (number % 2)
    page = layout.format(
        title=title,
        body=body,
        noise=generate_text(-number - 0.5, 8),
        number=number,
        optional=banner,
    )
    return page, " ".join([title, *paragraphs])


def extract_site_texts(spark, *sites: list[str]) -> list[list[str]]:
    rows = [
        (n, f"http://site{site}.io/", page)
        for site, pages in enumerate(sites)
        for n, page in enumerate(pages)
    ]
    text_by_page = {
        row[:2]: row[2]
        for row in collect_rows(extract_main_text(make_df(spark, rows, PAGES_SCHEMA)))
    }
    return [
        [text_by_page[n, f"http://site{site}.io/"] for n in range(len(pages))]
        for site, pages in enumerate(sites)
    ]


def test_tree_matchings_are_valid_and_match_reference_size():
    def max_match_size(
        a: LabelTree, b: LabelTree, a_nodes: list[int], b_nodes: list[int]
    ) -> int:
        if not a_nodes or not b_nodes:
            return 0
        i, j = a_nodes[0], b_nodes[0]
        pair_score = labels_compatible(a.labels[i], b.labels[j]) and 1 + max_match_size(
            a, b, a.children[i], b.children[j]
        )
        skip_score = max(
            max_match_size(a, b, a_nodes[1:], b_nodes),
            max_match_size(a, b, a_nodes, b_nodes[1:]),
        )
        return max(
            pair_score + max_match_size(a, b, a_nodes[1:], b_nodes[1:]), skip_score
        )

    def make_random_tree(size: int) -> LabelTree:
        labels = [
            Label(rng.choice("ppd"), 0, rng.choice([(), (), (), ("x",), ("x", "y")]))
            for _ in range(size)
        ]
        return LabelTree(
            [Label("body"), *labels],
            [-1, *(rng.randint(0, node) // 2 for node in range(size))],
        )

    rng = random.Random(0)
    for _ in range(500):
        a, b = make_random_tree(rng.randint(0, 14)), make_random_tree(
            rng.randint(0, 14)
        )
        matching = match_trees(a, b)
        assert (
            len(set(matching.values()))
            == len(matching)
            == max_match_size(a, b, [0], [0])
        )
        for i, j in matching.items():
            child_matches = [
                matching[child] for child in a.children[i] if child in matching
            ]
            assert labels_compatible(a.labels[i], b.labels[j]) and child_matches == [
                n for n in b.children[j] if n in child_matches
            ]


@pytest.mark.parametrize("pages_per_batch", [4, 64, 10_000])
def test_learns_wrapper_per_host_regardless_of_batch_size(spark, pages_per_batch):
    cases = [
        (n, f"http://site{n % 4}.io/{n}", *make_site_page(LAYOUTS[n % 4], n // 4))
        for n in range(240)
    ]
    pages = make_df(spark, [row[:3] for row in cases], PAGES_SCHEMA).selectExpr(
        "*", "1 AS site", "2 AS text"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": pages_per_batch}
    ):
        assert_rows(
            extract_main_text(pages), [(n, url, text) for n, url, _, text in cases]
        )


def test_removes_boilerplate_from_rare_layouts_of_large_host(spark):
    common = "<div class=news><h1>{title}</h1>{body}<p>See you soon.</p></div>"
    other_class = (
        "<div class=recipe><h1>{title}</h1>{body}<p>Enjoy your meal.</p></div>"
    )
    unique_class = (
        "<center class='post %s'><h1>{title}</h1>{body}<p>That is all.</p></center>"
    )
    one_off_variant = common.replace("{body}", "<section>{body}</section>")
    layouts = (
        [common] * 600
        + [LAYOUTS[2], other_class] * 12
        + [unique_class % name for name in "abcdefgh"]
    )
    cases = [
        (n, f"http://site.io/{n}", *make_site_page(layout, n))
        for n, layout in enumerate([*layouts, one_off_variant])
    ]
    cases += [cases[0], (None, "http://site.io/", None, "")]
    pages = make_df(spark, [row[:3] for row in cases], PAGES_SCHEMA)
    assert_rows(extract_main_text(pages), [(n, url, text) for n, url, _, text in cases])


def test_handles_host_with_mixed_layouts_and_opaque_class_names(spark):
    layouts = [
        "<div class=c1>{noise}</div><div class=c2><h1>{title}</h1>{body}</div><div class=c3><div>{noise}</div></div>",
        "<p>{noise}</p><center><h1>{title}</h1><section>{body}</section><div>{noise}</div></center>",
        "<table><tr><td>{noise}<td><h2>{title}</h2>{body}</table>",
    ]
    pages, texts = zip(
        *(make_site_page(layouts[number % 3], number) for number in range(12))
    )
    assert extract_site_texts(spark, pages) == [list(texts)]


def test_locates_short_article_using_other_pages_of_host(spark):
    layout = "<div>{noise}</div><div>{body}</div>"
    pages = [make_site_page(layout, number)[0] for number in range(5)] + [
        layout.format(noise=generate_text(9, 8), body="<p>Hi")
    ]
    assert extract_site_texts(spark, pages)[0][-1] == "Hi"


def test_unmarked_boilerplate_is_detected_only_by_alignment(spark):
    pages = [make_site_page(LAYOUTS[2], number)[0] for number in range(6)]
    single_page_texts, multi_page_texts = extract_site_texts(spark, pages[:1], pages)
    assert "Thanks" in single_page_texts[0] and "Thanks" not in multi_page_texts[0]


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_boilerplate(spark):
    article = f"<p>{generate_text(1, 40)}<p>{generate_text(2, 40)}"
    cases = [
        (tag, endings)
        for tag in ("article", "div")
        for endings in (["End"] * 8, [f"End {n}" for n in range(8)])
    ]
    sites = (
        [
            f"<nav>{n}</nav><{tag}>{article}<p>{end}</{tag}>"
            for n, end in enumerate(ends)
        ]
        for tag, ends in cases
    )
    assert extract_site_texts(spark, *sites) == [
        [f"{generate_text(1, 40)} {generate_text(2, 40)} {end}" for end in ends]
        for _, ends in cases
    ]


def test_link_and_attribute_heuristics_preserve_article_text(spark):
    content_parts = [
        "<p>See <a href=/a>the full report on county school finance {n}</a> today.</p>",
        "<ul><li>See <a href=/a>the full report on county school finance {n}</a>.</ul>",
        '<p>The <span class="share-price">price of {n}</span> rose on <a class="social" href=x>social media</a>.</p>',
        '<section id="related-work"><p>Work {n}.</p></section><section id="social-impact"><p>Impact {n}.</p></section>',
        '<div class="share"><p>A share of {n}.</p></div><p class="notice">They gave <b class=ad>notice</b> {n}.</p>',
        "<section><h2>Radio {n}</h2><p>On {n}.</section><section id=advertisement><h2>Ads {n}</h2><p>Of {n}.</section>",
    ]
    boilerplate = """<div class=ad-slot><p>Buy {n}</p></div><div class=share-bar>Share {n}</div>
        <div><a href=x>On {n}</a></div><ul class=related-posts><li><a href=x>Other {n}</a></ul>
        <section id=comments><p>First {n}!</section>"""
    cases = [
        (tag, part, size)
        for part in content_parts
        for tag, size in [("article", 1), ("article", 6), ("div", 6)]
    ]

    def make_article(part: str, n: int) -> str:
        return f"<h1>Title {n}</h1><p>{generate_text(n, 30)}</p>{part.format(n=n)}"

    def strip_tags(markup: str) -> str:
        return " ".join(
            re.sub("<[^>]*>", " ", re.sub(r"</?(a|b|span)\b[^>]*>", "", markup)).split()
        )

    sites = (
        [f"<{tag}>{make_article(part + boilerplate, n)}</{tag}>" for n in range(size)]
        for tag, part, size in cases
    )
    assert extract_site_texts(spark, *sites) == [
        [strip_tags(make_article(part, n)) for n in range(size)]
        for _, part, size in cases
    ]


def test_extraction_is_independent_of_dom_depth_and_width(spark):
    post = "<div class='post has-comments'><p>The story.</div><div class=sidebar>Aside</div>"
    article = "<article><header><h1>Title</h1>By me</header><p>The story.</article>"
    deep_sites = [
        ["<div>" * depth + markup] * 2
        for depth in (1, 99, 100, 20_000)
        for markup in (post, article)
    ]
    widths = (46, 47, 48, 49, 5000)
    wide_sites = [
        [f"<div>{'<p>Line.' * width}<p class=next><a href=2>next page</a></div>"]
        for width in widths
    ]
    expected = [["The story."] * 2, ["Title The story."] * 2] * 4 + [
        [" ".join(["Line."] * width)] for width in widths
    ]
    assert extract_site_texts(spark, *deep_sites, *wide_sites) == expected


def test_handles_edge_case_pages(spark):
    long_text = generate_text(1, 100_000)
    cases = [
        (None, ""),
        ("", ""),
        ("plain\n text", "plain text"),
        (
            "<title>T</title><script>a='</p>'</script><p>a&amp;b&#233;<b>c<br>d<p>e<!-- f --><p hidden>g",
            "a&béc d e",
        ),
        ("<![if x]><p>a</i></p></div>b&#" + "9" * 5000 + ";", "a b�"),
        (
            "<div class='post has-comments'><h2 id=social-life>a</h2><p>bcd</div><p class=comment>e",
            "a bcd",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<h2>a</h2><div>b</div>" * 3000, " ".join(["a b"] * 3000)),
        (f"<article><p>{long_text}", long_text),
    ]
    pages = make_df(
        spark, [(n, None, page) for n, (page, _) in enumerate(cases)] * 2, PAGES_SCHEMA
    )
    assert_rows(
        extract_main_text(pages),
        [(n, None, text) for n, (_, text) in enumerate(cases)] * 2,
    )


def extract_article_text(page: str) -> str:
    return " ".join(
        html.unescape(
            re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
        ).split()
    )


def test_alignment_extracts_sample_articles_without_semantic_markup(spark, data_dir):
    rows = read_rows(str(data_dir / "sf0.1"), "pages", "page_id", "url", "html")
    expected = {n: extract_article_text(page) for n, _, page in rows}
    tag_pattern = (
        r"<(/?)(?:article|main|nav|aside|header|footer|form|section|div)\b[^>]*>"
    )
    stripped_pages = make_df(
        spark,
        [(n, url, re.sub(tag_pattern, r"<\1div>", page)) for n, url, page in rows],
        PAGES_SCHEMA,
    )
    correct_aligned, correct_unaligned = (
        sum(
            text == expected[n] for n, _, text in collect_rows(extract_main_text(pages))
        )
        for pages in (
            stripped_pages,
            stripped_pages.selectExpr("page_id", "'' AS url", "html"),
        )
    )
    assert correct_aligned >= 0.995 * len(rows) and len(
        rows
    ) - correct_unaligned > 10 * (len(rows) - correct_aligned)


def test_page_texts_match_sample_articles_exactly(spark, data_dir):
    for folder in (str(data_dir / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")):
        texts = [
            (n, url, extract_article_text(page))
            for n, url, page in read_rows(folder, "pages", "page_id", "url", "html")
        ]
        assert_rows(
            queries.page_texts(spark, folder), [(*row, len(row[2])) for row in texts]
        )
