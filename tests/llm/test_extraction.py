"""Tests that articles embedded in synthetic page templates are extracted exactly."""

from __future__ import annotations

import html
import json
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hustings.llm.extraction import infer_templates, extract_main_text, page_texts
from hustings.llm.markup import tokenize
from hustings.llm.templates import Template
from hustings.operators.frames import create_local_df
from tests.llm.corpus import (
    assert_passed_through,
    sort_rows,
    prose,
    count_column_shuffles,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, get_sample_dir

SCHEMA = "url string, html string"


def _make_article_lines(n: int) -> list[str]:
    """Return the lines of article ``n``. Some articles are shorter than any ad; some share a line."""
    lengths = [2] if n % 5 == 0 else [40] * (1 + n % 3)
    lines = [f"{prose((n, k), length)} <&> é" for k, length in enumerate(lengths)]
    return [
        prose(("title", n), 3),
        *lines,
        *["A line that many articles quote."] * (n % 3 == 0),
    ]


def _make_body_html(n: int, notice: str = "") -> str:
    title, *lines = map(html.escape, _make_article_lines(n))
    return f"<h1>{title}</h1>{notice}" + "".join(f"<p>{line}" for line in lines)


def _make_opaque_page(n: int) -> str:
    """Build a page with no semantic tags or class names to separate content from boilerplate."""
    comments = "".join(
        f"<div class=k7><p>{prose((n, c, 0), 25)}</div>" for c in range(n % 7)
    )
    offer = "<div class=k5><p>Only this week: half price.</div>" * (n % 2)
    advert = f"<div class=k4>{prose(('ad', n), 9)}</div>"
    return (
        (
            f"<body class=page-{n}><div class=k1><a href=/>Home</a> Welcome to our site</div>"
            f"<div class=k2>{prose(('side', n), 30)}</div>"
            f"<div class=kc>{_make_body_html(n, f'<p>Please support us.</p>{advert}')}{offer}</div>"
            f"<div class=kd>{comments}</div><div class=ke>{prose('legal text', 400)}</div>"
        )
        .replace("k2", "kb")
        .replace("k4", "kf")
        .replace("k5", "kg")
    )


def _make_column_layout_page(n: int) -> str:
    return f"<div>Menu</div><div>{_make_body_html(n)}</div><div>{prose(('foot', n), 20)}</div>"


def test_templates_separate_article_from_boilerplate(spark, no_broadcast):
    layouts_by_host = {
        "a.example": [_make_opaque_page],
        "b.example": [_make_column_layout_page],
        "c.example": [_make_opaque_page, _make_column_layout_page],
    }
    pages = [
        (
            f"https://{host}/{n}",
            layouts[n // 15 % len(layouts)](n),
            "\n".join(_make_article_lines(n)),
        )
        for host, layouts in layouts_by_host.items()
        for n in range(30)
    ]
    pages += [pages[1]] * 40
    pages += [
        (f"http://same.example/{n}", f"<!--{n}--><p>One text", "One text")
        for n in range(6)
    ]
    pages += [
        (None, "<p>No address", "No address"),
        (None, None, ""),
        (pages[0][0], "", ""),
    ]
    pages_df = add_conflicting_columns(
        create_local_df(spark, [page[:2] for page in pages], SCHEMA)
    )
    extracted_df = extract_main_text(pages_df)
    assert sort_rows(
        extracted_df.select("url", "text", "n_chars").collect()
    ) == sort_rows((url, text, len(text)) for url, _, text in pages)
    assert_passed_through(extracted_df)
    assert Template(None).extract(tokenize(pages[1][1].encode())) != pages[1][2]


def test_rare_layouts_on_large_host_get_separate_templates(spark, no_broadcast):
    def add_site_wrapper(page: str) -> str:
        return f"<div class=top>Our site</div><div class=rest>{page}</div>"

    rare_page_ids = {"a": range(20), "b": [n for n in range(1, 24, 2) if n % 7]}
    pages = [
        (f"http://{host}/{n}", wrap(layout(n)), "\n".join(_make_article_lines(n)))
        for host, wrap in (("a", str), ("b", add_site_wrapper))
        for layout, page_ids in (
            (_make_opaque_page, rare_page_ids[host]),
            (_make_column_layout_page, range(100, 400)),
        )
        for n in page_ids
    ]
    extracted_df = extract_main_text(
        create_local_df(spark, [page[:2] for page in pages], SCHEMA)
    )
    assert collect_sorted_rows(extracted_df.select("url", "text")) == sorted(
        (url, text) for url, _, text in pages
    )


# Layouts that put a title and three paragraphs in multiple slots or in misleadingly named ones.
SPLIT_CONTENT_TEMPLATES = [
    "<main><h1>{}</h1><div class=lead><p>{}</div><div class=body><p>{}<p>{}</div></main>",
    "<main><h1>{}</h1><div class=ka>{}</div><div class=kb><p>{}<p>{}</div>{replies}</main>",
    "<main><div class=lead><h1>{}</h1><p>{}</div><div class=body><p>{}<p>{}</div>{teaser}</main>",
    "<div class=post><h1>{}</h1><section id=a><p>{}</section><section id=b><p>{}</section>"
    "<section id=c><p>{}</section></div>{teaser}",
    "<section id=a><h1>{}</h1><p>{}</section><section id=b>{}</section><section id=c>{}</section>",
    "<div class=post><header><h1>{}</h1></header><div class=ka><p>{}</div><div class=kb><p>{}<p>{}"
    "</div></div>{teaser}",
    "<article><h1>{}</h1><p>{}<section id=related-work><p>{}</section><section id=social-impact>"
    "<p>{}</section><div class=related-posts>{teaser}</div><div class=reader-comments>{replies}"
    "</div></article>",
    "<article><h1>{}</h1><div class=text-widget><p>{}<p>{}<p>{}</div></article>"
    "<div class=sidebar><div class=text-widget>{teaser}</div></div>",
    "<article><h1>{}</h1><div class=widget><p>{}<p>{}<p>{}</div><div class=share>{teaser}</div>",
    "<div class='layout sidebar-right'><div class=post><h1>{}</h1><p>{}<p>{}<p>{}</div>"
    "<div class=sidebar>{teaser}</div></div>",
    "<div class='post comments-open header-fixed'><h1>{}</h1><p>{}<p>{}<p>{}</div>"
    "<div id=comments>{replies}</div>",
]


def test_extracts_all_article_slots_regardless_of_name(spark):
    pages = []
    for (host, layout), n in product(enumerate(SPLIT_CONTENT_TEMPLATES), range(30)):
        blocks = [
            prose(n, 4),
            *(prose((n, k), 3 if n % 10 == 0 else 20 + n * k) for k in range(3)),
        ]
        replies = "".join(
            f"<div class=kr><p>{prose((n, c, 0), 25)}</div>" for c in range(n % 4)
        )
        teaser = f"<div class=kt><p>{prose(('teaser', n), 15)}</div>"
        page = layout.format(*blocks, replies=replies, teaser=teaser)
        pages.append(
            (f"http://{host}/{n}", f"<div>Our site</div>{page}", "\n".join(blocks))
        )
    extracted_df = extract_main_text(
        create_local_df(spark, [page[:2] for page in pages], SCHEMA)
    )
    assert collect_sorted_rows(extracted_df.select("url", "text")) == sorted(
        (url, text) for url, _, text in pages
    )


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    pages = [
        _make_opaque_page(n) if n % 4 else _make_column_layout_page(n)
        for n in range(60)
    ]
    role_counts = [
        Counter(token.role for token in tokenize(page.encode())) for page in pages
    ]
    expected = defaultdict(set)
    for role in set().union(*role_counts):
        vector = [page_counts[role] for page_counts in role_counts]
        # A role that occurs k times on every page containing it counts as k single-occurrence roles.
        multiplicity = max(vector) if len(set(vector) - {0}) == 1 else 1
        if sum(map(bool, vector)) >= 6:
            expected[tuple(n // multiplicity for n in vector)].add(role)

    templates_df = infer_templates(
        create_local_df(spark, [("http://a/", p) for p in pages], SCHEMA)
    )
    actual = defaultdict(set)
    for token in json.loads(templates_df.filter("layout = -1").first().template)[
        "tokens"
    ]:
        actual[token["group"]].add(token["role"])
    assert len(expected) > 4
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )


def test_precomputed_template_applies_to_unseen_page(spark):
    training_df = create_local_df(
        spark, [(f"http://a/{n}", _make_opaque_page(n)) for n in range(20)], SCHEMA
    )
    unseen_df = create_local_df(
        spark, [("http://A/new", _make_opaque_page(55))], SCHEMA
    )
    assert extract_main_text(
        unseen_df, infer_templates(training_df)
    ).first().text == "\n".join(_make_article_lines(55))


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<title>T</title><script>x='</p><p>'</script><style>p{}</style><!-- <p> -->a",
            "a",
        ),
        (
            "<p> a\n<b>b</b>c&nbsp;&amp;lt; &#233;<br>d<p title='>'>1 < 2",
            "a bc &lt; é\nd\n1 < 2",
        ),
        (
            "<header><h1>Site</h1></header><nav>Menu</nav><article><header><h1>Title</h1>By me"
            "</header><p>Text <span class=ad>Buy</span><a href=x>here</a><div id=cookie-notice>"
            "OK?</div><ul><li>one<li>two</ul><table><tr><td>x<td>y</table><form>Mail</form>"
            "<p hidden>no<article>A reader's very long reply</article></article><aside>More",
            "Title\nText here\none\ntwo\nx\ny",
        ),
        ("<form><div class=has-sidebar><main><p>Inside</main></div></form>", "Inside"),
        ("<div class=sidebar-left><article><h1>A</h1><h2 id=related-work>B", "A\nB"),
        ("<header><h1>Site</h1></header><p>Bare text", "Bare text"),
        ("<div id=a><header><h1>Title</h1></header><p>Text</div>", "Title\nText"),
        ("<div id=a><h1>A</h1>Brief</div><div id=b>A longer one</div>", "A\nBrief"),
        (
            "<h1>Title</h1><div class=a><p>The body of the text</div>",
            "Title\nThe body of the text",
        ),
        ("<div id=a><p>First</div><div id=b><p>Equal</div>", "First"),
        (f"<p>&#{'9' * 5_000};", "\ufffd"),
        ("<div class=ad>Buy this</div><article></article>", ""),
        ("<div>" * 20_000 + "deep" + "<a href='" * 20_000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_single_page_without_template(page, text):
    assert Template(None).extract(tokenize(page.encode())) == text


TAGS = [
    f"<{slash}{tag}>"
    for tag in "div p li td tr b article h1 main".split()
    for slash in ("", "/")
]


@given(st.lists(st.sampled_from([*TAGS, "x", "<", "&#x0;", "<!--", "'"])))
def test_handles_malformed_html(fragments):
    text = Template(None).extract(tokenize("".join(fragments).encode()))
    assert text == text.strip() and "\n\n" not in text


def test_extracts_article_text_from_sample_pages(spark, no_broadcast):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    sample_dir = get_sample_dir("sf0.01")
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    extracted_df = page_texts(spark, sample_dir).select("page_id", "text")
    assert collect_sorted_rows(extracted_df) == sorted(
        (page.page_id, extract_article_text(page.html)) for page in pages
    )
    assert count_column_shuffles("html", extracted_df) == 0
