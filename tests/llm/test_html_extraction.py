"""Test main-text extraction on pages held out from decision tree training. All pages are synthetic."""

import html
import re
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellmeter.llm import queries
from cellmeter.llm.html_blocks import BlockFeatures, MarkupHint
from cellmeter.llm.html_examples import generate_example_blocks
from cellmeter.llm.html_extraction import (
    default_tree,
    extract_main_text,
    extract_page_blocks,
    train_block_tree,
)
from tests.llm.corpus import make_df, sorted_rows, generate_text, stored

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
OTHER = generate_text(3, 50)
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/c>Contact</a></ul>"


def pages(spark, rows):
    return make_df(
        spark, rows, {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    )


@pytest.mark.parametrize(
    "page",
    [
        f"""<body class="has-sidebar"><header><h1>Site</h1><nav>{MENU}</nav></header>
            <div id="cookieBanner"><p>{OTHER}</p><button>OK</button></div>
            <main><article class="post tag-social"><header><h1>Title</h1></header><p>{FIRST}
            <div class="ad-slot">{OTHER}</div><p>Short.<p>{SECOND}<footer>Share this</footer>
            <section class="comments"><article><div class="content"><p>{OTHER}</p></div></article></section>
            </article><form><label>{OTHER}</label><textarea>x</textarea></form></main>
            <aside><article><p>{OTHER}</p></article></aside><footer><p>{OTHER}</p></footer>""",
        f"""<div id=top-menu>{MENU}</div><div class="layout with-sidebar"><div class="entry-content">
            <h2>Title</h2><div>{FIRST}</div><div>Short.</div><div>{SECOND}</div></div>
            <div class="sidebar"><p>{OTHER}</p></div></div><div class="x1"><p>{OTHER}</p></div>""",
        f"""<table><tr><td>{MENU}<td><h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}</table>
            <div><a href=/p>Privacy</a> | <a href=/t>Terms</a></div><div>All rights reserved</div>""",
        f"""<form><nav>{MENU}</nav><article><h1>Title</h1><p><b>{FIRST}<p>Short.</b><p hidden>{OTHER}
            <p>{SECOND}<script>if (a<b) document.write("</p><p>x")</script><!-- <p>y --><a href="/cut""",
        f"""<div class="page sidebar-left"><div class="main-header"><h2>Site</h2></div><div class=a1><p>{OTHER[:150]}
            </div><div class=a2><h1>Title</h1><p>{FIRST}<p>Short.<div class=promo>{OTHER}</div><p>{SECOND}</div>
            <div class=a3><h3>3 replies</h3>{f"<div><b>Ann</b><p>{OTHER[:200]}</div>" * 3}</div></div>""",
        f"""<div class=cookies><p>{OTHER}</div><div><h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}</div>
            <div id=comments>{f"<p>{OTHER} {OTHER}" * 9}</div><footer><p>{OTHER}</footer>""",
    ],
    ids=["semantic", "named", "bare", "broken", "misnamed", "unmarked article"],
)
def test_extracts_only_article_text(page):
    assert (
        default_tree().main_text(page.encode()) == f"Title\n{FIRST}\nShort.\n{SECOND}"
    )


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<article><p> a\n\t<i>b</i>c&nbsp;&amp;lt; &#x1F600;<br>d < e </p><p> </p><pre>f\n g</pre></article>"
    assert default_tree().main_text(page.encode()) == "a bc &lt; 😀 d < e\nf g"


def test_markup_hints_take_precedence_over_numeric_features():
    stats = list(product([0, 1, 3, 10, 30, 100, 5000], [0.0, 0.4, 1.0]))
    for current, before, after, tag_flags in product(
        stats[3:], stats, stats, [(True, False), (False, True), (False, False)]
    ):
        for beside_most_text in (False, True):
            block = BlockFeatures(
                *current,
                *before,
                *after,
                *tag_flags,
                MarkupHint.CONTENT,
                beside_most_text,
            )
            assert default_tree().accepts(block)
            assert not default_tree().accepts(
                block._replace(marking=MarkupHint.FURNITURE)
            )


def test_accuracy_on_held_out_layouts():
    held_out = list(generate_example_blocks(pages=150, seed=1))
    assert sum(
        default_tree().accepts(features) == label for features, label in held_out
    ) > 0.98 * len(held_out)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? <p> </p> <li> <b> </b> <td> <a <svg/> &# & ; 9 x ' -- ]".split()
        )
    )
)
def test_parses_arbitrary_markup(parts):
    assert "\n\n" not in default_tree().main_text("".join(parts).encode())


def test_handles_edge_case_and_very_long_pages(spark):
    nested_html = (
        "<article>" + "<div><b>word</i></p>" * 30_000 + "&#" + "9" * 5000 + ";"
    )
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", f"<nav>{MENU}</nav>")] * 2,
        (3, "u", nested_html),
    ]
    expected = [
        (1, None, ""),
        (None, "u", ""),
        *[(2, "u", "")] * 2,
        (3, "u", "word\n" * 30_000 + "�"),
    ]
    assert sorted_rows(extract_main_text(pages(spark, rows)).collect()) == sorted_rows(
        expected
    )


def test_trains_tree_from_labelled_blocks(spark):
    pages_df = pages(
        spark,
        [
            (i, None, f"<p>skip {i}</p><p><a href=/>link</a></p><p>keep {i}</p>")
            for i in range(9)
        ],
    )
    labelled_df = extract_page_blocks(pages_df).withColumn(
        "is_main", F.col("text").startswith("keep")
    )
    extracted_df = extract_main_text(
        pages_df, train_block_tree(labelled_df, max_blocks=25)
    )
    assert [row.text for row in extracted_df.collect()] == [
        f"keep {i}" for i in range(9)
    ]
    assert train_block_tree(labelled_df.limit(0)).main_text(b"<nav>all</nav>") == "all"


def test_query_returns_article_text_for_each_page(spark, large_dir):
    def extract_article_text(page):
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            re.sub("<[^>]*>?", "", block)
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in stored(large_dir, "pages", "page_id", "html")
    }
    rows = queries.page_main_text(spark, large_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
