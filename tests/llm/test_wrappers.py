"""Tests for main text extraction by wrapper induction. All pages are synthetic."""

from collections import Counter

import pytest

from larder.llm.wrappers import (
    Shape,
    Slot,
    extract_main_text,
    extract_host_texts,
    simple_tree_matching,
)
from tests.llm.corpora import pages, generate_text

LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><style>p {{}}</style>
        <script>var t = "</p>";</script></head><body class="has-sidebar"><header><h1>Site</h1>
        </header><nav>{links}</nav><!-- <p>old</p> --><div class="ad">{advert}</div><main><article>
        <header><h1>{title}</h1></header>{body}<aside>{advert}</aside><form><label>Mail</label>
        </form><section id="comments"><article>{comments}</article></section></article></main>
        <footer>{advert}</footer></body></html>""",
    "meaningless classes": """<div class="k1">The Daily Site</div><div class="q"><ul>{links}</ul>
        </div><div class="w"><div class="x"><h1>{title}</h1>{body}<p>Follow us for more!</p></div>
        <div class="y"><p>{advert}</p></div><div class="z">{comments}</div></div>
        <div class="k2">We use biscuits.</div>""",
    "bare table": """<TABLE><TR><TD>Welcome<TR><TD><UL>{links}</UL><TD><H1>{title}</H1>{body}
        <TD>{advert}<TR><TD>All our own work</TABLE>""",
    "title apart": """<form id="page"><div class="t"><h1>{title}</h1></div><div class="b">{body}
        </div><div class="c">{advert}</div></form>""",
}


def page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a generated page and its expected article text."""
    title = generate_text(seed, 4)
    paragraphs = [generate_text(100 * seed + n, 40) for n in range(1, 3 + seed % 4)]
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        links="".join(
            f'<li><a href="/{n}">{generate_text(seed + n, 2)}</a>'
            for n in range(seed % 5)
        ),
        advert=generate_text(7000 + seed, 8),
        comments=f"<div><b>reader</b><p>{generate_text(8000 + seed, 15)}</p></div>"
        * (seed % 3),
    )
    return html, "\n\n".join([title, *paragraphs])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    htmls, articles = zip(*(page(layout, seed) for seed in range(1, 13)))
    assert extract_host_texts(htmls) == list(articles)


@pytest.mark.parametrize(
    "post",
    [
        "<div><div>{name} wrote</div><p>{text}</p></div>",
        '<li><p>{text}</p><div><a href="/u">{name}</a></div></li>',
        "<article><h4>{name}</h4><p>{text}</p></article>",
    ],
)
def test_excludes_unmarked_comment_thread_longer_than_article(post):
    htmls, articles = [], []
    for n in range(12):
        title = generate_text(n, 4)
        body = generate_text(100 + n, 90)
        posts = (
            post.format(name=generate_text(n * k, 1), text=generate_text(n * k, 40))
            for k in range(3 * n)
        )
        htmls.append(
            f"<div><h1>{title}</h1><p>{body}</p></div><div>{''.join(posts)}</div>"
        )
        articles.append(f"{title}\n\n{body}")
    assert extract_host_texts(htmls) == articles


@pytest.mark.parametrize(("heading", "lead_words"), [("h2", 70), ("div", 10)])
def test_article_sections_are_not_classified_as_comments(heading, lead_words):
    htmls, articles = [], []
    for n in range(12):
        title = generate_text(n, 4)
        lead = generate_text(100 + n, lead_words)
        sections = [
            (generate_text(200 + 9 * n + k, 2), generate_text(400 + 9 * n + k, 60))
            for k in range(4)
        ]
        body = "".join(
            f"<div><{heading}>{subtitle}</{heading}><p>{text}</p></div>"
            for subtitle, text in sections
        )
        htmls.append(f"<div><h1>{title}</h1><p>{lead}</p></div><div>{body}</div>")
        articles.append(
            "\n\n".join(
                [title, lead, *(text for section in sections for text in section)]
            )
        )
    assert extract_host_texts(htmls) == articles


def test_detecting_unmarked_boilerplate_requires_multiple_pages():
    htmls = [page("meaningless classes", seed)[0] for seed in (1, 2)]
    assert "Follow us" in extract_host_texts(htmls[:1])[0]
    assert "Follow us" not in extract_host_texts(htmls)[0]


def test_duplicate_pages_and_shared_passages_are_not_classified_as_boilerplate():
    html, article = page("semantic", 1)
    assert extract_host_texts([html] * 9) == [article] * 9
    bodies = [
        [generate_text(n, 9), *["A popular quotation."] * (n % 2)] for n in range(20)
    ]
    htmls = ["<article><p>" + "<p>".join(body) for body in bodies]
    assert extract_host_texts(htmls) == ["\n\n".join(body) for body in bodies]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a\n\t&amp;lt; <b>b</b>c&#233;<br>d &copy; </p>", "a &lt; bcé d ©"),
        (
            "<p><b>one<br><p>two</i></div><ul><li>x<li>y</ul>tail",
            "one\n\ntwo\n\nx\n\ny\n\ntail",
        ),
        (
            '<p title="a > b">1 < 2 <span hidden>no <span>no</span> no</span>ok',
            "1 < 2 ok",
        ),
        (
            '<p>See <a href="/x">this</a> for more.<div style="display:none">x',
            "See this for more.",
        ),
        ("<p>cut<script>never closed", "cut"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<" * 100_000, "<" * 100_000),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=lambda value: value[:12],
)
def test_handles_markup_edge_cases(html, text):
    assert extract_host_texts([html]) == [text]


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    large_subtree = Slot("b", [Slot("x"), Slot("y")])
    wrapper = Slot("root", [Slot("a"), Slot("b"), large_subtree, Slot("c")])
    moved_subtree = Shape("b", (Shape("x", ()), Shape("y", ())))
    tree = Shape("root", (moved_subtree, Shape("a", ()), Shape("c", ())))
    score, pairs = simple_tree_matching(wrapper, tree, {})
    assert score == 5 and pairs[0] == (large_subtree, moved_subtree)


def test_induces_wrappers_per_host_and_splits_large_hosts_into_cohorts(spark):
    sites = [("big", "meaningless classes", 90), ("small", "bare table", 6)]
    cases = [
        (page_id, f"https://{host}.example/{page_id}", *page(layout, page_id))
        for host, layout, count in sites
        for page_id in range(1, count)
    ]
    long_text = generate_text(1, 100_000)
    cases += [
        cases[0],
        (None, None, *page("semantic", 3)),
        (0, "long", f"<p>{long_text}", long_text),
    ]
    cases += [(500, "https://big.example/", None, ""), (501, None, "", "")]
    result_df = extract_main_text(
        pages(spark, [case[:3] for case in cases]), cohort_pages=30
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*c[:2], c[3]) for c in cases
    )


@pytest.mark.parametrize("cohort_pages", [1, 8, 256])
def test_extracts_rare_layout_regardless_of_cohort_size(spark, cohort_pages):
    layouts = ["semantic"] * 60 + ["meaningless classes"] * 4
    cases = [
        (n, f"https://big.example/{n}", *page(layout, n))
        for n, layout in enumerate(layouts, 1)
    ]
    result_df = extract_main_text(
        pages(spark, [case[:3] for case in cases]), cohort_pages
    )
    assert {row.page_id: row.text for row in result_df.collect()} == {
        c[0]: c[3] for c in cases
    }


def test_cohort_extraction_matches_whole_host_extraction(spark_at_scale):
    htmls = [page(layout, seed)[0] for seed in range(1, 13) for layout in LAYOUTS]
    htmls += [*htmls[:5], "<div>" * 5000 + "deep", ""]
    rows = [
        (page_id, "https://big.example/", html) for page_id, html in enumerate(htmls)
    ]
    result_df = extract_main_text(pages(spark_at_scale, rows), cohort_bytes=4096)
    assert [row.text for row in sorted(result_df.collect())] == extract_host_texts(
        htmls
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).count() == 0
