"""Test main text extraction on the sample pages and on synthetic sites with and without semantic markup."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallgrove.llm.html_blocks import extract_content_blocks
from tallgrove.llm.jobs import html_extraction
from tallgrove.llm.main_text import BoilerplateConfig, extract_main_text
from tests.llm.support import (
    collect_by_key,
    make_df_with_conflicting_columns,
    generate_text,
)
from tests.support import load_rows, get_physical_plan

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_texts_by_page(spark, rows, config=BoilerplateConfig()) -> dict:
    return {
        row.page_id: row.text
        for row in extract_main_text(
            make_df_with_conflicting_columns(spark, rows, PAGE_SCHEMA), config
        ).collect()
    }


def to_html_paragraphs(lines) -> str:
    return "".join(f"<p>{line}</p>" for line in lines)


def test_job_extracts_exact_article_text_and_parses_each_page_once(spark, small_tables):
    result_df = html_extraction(spark, small_tables)
    rows_by_page = collect_by_key(result_df, "page_id")
    for page in load_rows(small_tables, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", article)
                ),
            )
        )
        assert tuple(rows_by_page[page["page_id"]].values()) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )
    assert (
        get_physical_plan(result_df).split("Initial Plan")[0].count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n &amp;&#x41;&nbsp;&lt;i&gt;<p>1 < 2<br>next",
            ["a bc &A <i>", "1 < 2", "next"],
        ),
        (
            '<script>x="</p><p>no"</script><STYLE>p{}</style><!-- <p>no -->yes<a title="a>b">!</a>',
            ["yes!"],
        ),
        (
            "<title>no</title><header>no</header><nav>no</nav><p>yes<aside>no</aside><form>no</form>",
            ["yes"],
        ),
        (
            '<div class="cookieNotice">no</div><div id=comments><p>no</div><p hidden>no<p class="read">yes',
            ["yes"],
        ),
        (
            '<div class="page has-sidebar"><p>yes <span class="ad">no</span><button>no</button> too',
            ["yes too"],
        ),
        (
            "<form><nav>no</nav><article><h1>yes</h1><p>too</article></form>",
            ["yes", "too"],
        ),
        (
            "<article><header><h1>yes</h1><p>no</p></header><ul><li>a<li>b</ul><footer>no",
            ["yes", "a", "b"],
        ),
        (f"&#{'9' * 5_000};&#1114112;", ["\ufffd\ufffd"]),
        ("</div><p>yes<script>never closed <p>no", ["yes"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_blocks_from_malformed_and_semantic_html(page, blocks):
    assert [block.text for block in extract_content_blocks(page)] == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'& a!",
                "<p>",
                "</p>",
                "<div ",
                "<!--",
                "<article>",
                "<h1>",
                "<li>",
                "&#0;",
            ]
        )
    )
)
def test_blocks_are_non_empty_and_whitespace_normalized(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in extract_content_blocks("".join(fragments))
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 40_000])
def test_removes_boilerplate_by_frequency_without_semantic_markup(spark, shard_bytes):
    articles = {
        page_id: [
            generate_text((page_id, "title"), 5),
            *(generate_text((page_id, i), 25) for i in range(3)),
        ]
        for page_id in range(120)
    }
    for page_id in range(0, 120, 5):
        articles[page_id].insert(
            2, generate_text("a line that many articles quote", 12)
        )
    rows = [
        (
            page_id,
            f"https://site.example/{page_id}",
            f"<div><div>{generate_text('welcome', 150)} today is day {page_id}</div><div>{generate_text(page_id % 4, 90)}</div>"
            f"<div><h2>{title}</h2>{to_html_paragraphs(body)}<p>Tell a friend</p></div><div>{generate_text('legal', 200)}</div></div>",
        )
        for page_id, (title, *body) in articles.items()
    ]
    expected = {page_id: "\n".join(lines) for page_id, lines in articles.items()}
    assert (
        extract_texts_by_page(spark, rows, BoilerplateConfig(shard_bytes=shard_bytes))
        == expected
    )


def test_removes_boilerplate_inside_article_only_on_host_that_repeats_it(spark):
    subscribe_prompt = generate_text("please subscribe", 12)
    hosts = ["a.example"] * 10 + ["b.example"]
    rows = [
        (
            page_id,
            f"http://{host}/",
            f"<article>{to_html_paragraphs([generate_text(page_id, 40), subscribe_prompt])}</article>",
        )
        for page_id, host in enumerate(hosts)
    ]
    assert extract_texts_by_page(spark, rows) == {
        page_id: generate_text(page_id, 40) + f"\n{subscribe_prompt}" * (page_id == 10)
        for page_id in range(11)
    }


@pytest.mark.parametrize("shard_pages", [3, 1_000])
def test_removes_section_boilerplate_only_from_that_section(spark, shard_pages):
    notice = generate_text("notice", 12)
    quote = generate_text("quote", 12)
    bodies = {
        page_id: [
            generate_text(page_id, 40),
            *[quote] * (page_id < 7),
            *[notice] * (2 <= page_id <= 10),
        ]
        for page_id in range(40)
    }
    pages = [
        ("fr" if page_id < 10 else "en", lines) for page_id, lines in bodies.items()
    ]
    # Duplicate pages are counted once per section they appear in.
    pages += [("fr", bodies[0])] * 10 + [
        ("en", bodies[page_id]) for page_id in range(2, 7)
    ]
    rows = [
        (
            page_id,
            f"http://a.example/{section}/{page_id}?from=/x/",
            f"<article>{to_html_paragraphs(lines)}</article>",
        )
        for page_id, (section, lines) in enumerate(pages)
    ]
    expected = [
        "\n".join(line for line in lines if (section, line) != ("fr", notice))
        for section, lines in pages
    ]
    assert extract_texts_by_page(
        spark, rows, BoilerplateConfig(shard_pages=shard_pages)
    ) == dict(enumerate(expected))


@pytest.mark.parametrize(
    ("shard_pages", "min_pages"), [(1, 2), (7, 2), (7, 80), (1_000, 2)]
)
def test_distinct_page_counts_are_exact_regardless_of_sharding(
    spark, shard_pages, min_pages
):
    line_on_80_pages = generate_text("just site-wide", 12)
    line_on_79_pages = generate_text("one page short", 12)
    lines = {
        page_id: [
            generate_text(page_id, 60),
            *[line_on_79_pages] * (page_id < 79),
            *[line_on_80_pages] * (page_id >= 20),
        ]
        for page_id in range(100)
    }
    lines |= dict.fromkeys(range(100, 150), lines[0])
    rows = [
        (
            page_id,
            f"http://a.example/{page_id}",
            f"<article>{to_html_paragraphs(lines[page_id])}</article>",
        )
        for page_id in lines
    ]
    expected = {
        page_id: "\n".join(line for line in lines[page_id] if line != line_on_80_pages)
        for page_id in lines
    }
    assert (
        extract_texts_by_page(
            spark, rows, BoilerplateConfig(min_pages=min_pages, shard_pages=shard_pages)
        )
        == expected
    )


def test_removes_rotating_ads_in_dedicated_slot_and_keeps_shared_paragraphs(spark):
    articles = {
        page_id: [
            generate_text((page_id, "own"), 40),
            generate_text((page_id % 3, "quoted"), 10),
        ]
        for page_id in range(12)
    }

    def render_page(page_id):
        body = "".join(
            f'<div class="t1">{to_html_paragraphs([line])}</div>'
            for line in articles[page_id]
        )
        return f'<article>{body}<div class="t2">{to_html_paragraphs([generate_text(page_id % 4, 30)])}</div></article>'

    rows = [
        (page_id, "http://a.example/", render_page(page_id)) for page_id in articles
    ]
    assert extract_texts_by_page(spark, rows) == {
        page_id: "\n".join(lines) for page_id, lines in articles.items()
    }


@pytest.mark.parametrize("shard_pages", [10, 1_000])
def test_removes_ads_shared_by_two_pages_regardless_of_unrelated_pages_on_host(
    spark, shard_pages
):
    def make_row(page_id, article, ad_text=""):
        page = f'<article><div class="t1"><p>{article}</div><div class="t2"><p>{ad_text}</div></article>'
        return page_id, f"http://a.example/{page_id}", page

    # Pages 12 to 23 are duplicates of the first twelve.
    articles = {page_id: generate_text(page_id % 12, 60) for page_id in range(24)}
    unrelated = {page_id: generate_text(page_id, 60) for page_id in range(24, 313)}
    rows = [
        make_row(page_id, text, generate_text(("advert", page_id % 6), 20))
        for page_id, text in articles.items()
    ]
    config = BoilerplateConfig(shard_pages=shard_pages)
    assert extract_texts_by_page(spark, rows, config) == articles
    assert (
        extract_texts_by_page(
            spark, rows + [make_row(*item) for item in unrelated.items()], config
        )
        == articles | unrelated
    )


def test_keeps_article_text_of_exact_and_near_duplicates(spark):
    lines = [generate_text(i, 30) for i in range(3)]
    exact_duplicates = [
        (page_id, "http://a.example/", f"<div>{to_html_paragraphs(lines)}</div>")
        for page_id in range(10)
    ]
    near_duplicates = [
        (
            page_id,
            "http://b.example/",
            f"<article>{to_html_paragraphs([*lines, page_id])}</article>",
        )
        for page_id in range(10, 20)
    ]
    texts = extract_texts_by_page(spark, exact_duplicates + near_duplicates)
    assert texts == {
        page_id: "\n".join(lines + [str(page_id)] * (page_id >= 10))
        for page_id in range(20)
    }


def test_extracts_article_despite_misleading_markup(spark):
    body = generate_text("body", 80)
    teaser = f"<article>{generate_text('teaser', 10)}</article>"
    layouts = [
        f"<main><h1>Title</h1><p>By someone</p><article><p>{body}</p></article>{teaser}</main>",
        f'<div class="sidebar-left"><nav>menu</nav><h1>Title</h1><p>By someone<p>{body}</div>',
        f"<div><h1>Title</h1><p>By someone<p>{body}</div><div>{teaser}</div>",
    ]
    rows = [
        (page_id, f"http://site{page_id}.example/", page)
        for page_id, page in enumerate(layouts)
    ]
    assert extract_texts_by_page(spark, rows) == dict.fromkeys(
        range(3), f"Title\nBy someone\n{body}"
    )


def test_handles_edge_case_rows(spark):
    long_article_lines = [generate_text(i, 100) for i in range(2_000)]
    rows = [
        (1, None, None),
        (2, "no scheme", ""),
        (3, "http://a.example/", "<nav>only a menu</nav>"),
        (
            4,
            "http://b.example/",
            "<div>" * 5_000 + to_html_paragraphs(long_article_lines),
        ),
        (5, "http://c.example/", "<article>first</article><article>other</article>"),
        (None, None, "plain text"),
    ]
    assert extract_texts_by_page(spark, rows) == {
        1: "",
        2: "",
        3: "",
        4: "\n".join(long_article_lines),
        5: "first",
        None: "plain text",
    }
    assert (
        extract_main_text(
            make_df_with_conflicting_columns(spark, [rows[4]] * 3, PAGE_SCHEMA)
        ).count()
        == 3
    )
    assert extract_texts_by_page(spark, []) == {}
