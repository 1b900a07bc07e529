"""Tests for HTML text extraction. All pages, comments and malformed markup are synthetic."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_sorted,
    conflicting_columns_preserved,
    prose,
    with_conflicting_columns,
)
from tillstream.llm.html_extraction import (
    extract_main_text,
    main_text,
    smooth,
    two_means_threshold,
)
from tillstream.llm.queries import page_texts

TITLE = "A headline"
BLOCKS = [prose(1, 60), "Short.", prose(2, 40), "The end."]
ARTICLE = "\n\n".join([TITLE, *BLOCKS])

PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS)
LINKS = "".join(f'<li><a href="/{n}">{prose(n, 3)}</a></li>' for n in range(8))
UNRELATED_TEXT = prose(3, 25)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav>
        <main><article><header><h1>{TITLE}</h1><p>By someone</p></header>{PARAGRAPHS}
        <footer>{UNRELATED_TEXT}</footer></article>
        <section id="comments"><article><p>{prose(4, 300)}</p></article></section></main>
        <aside><p>{UNRELATED_TEXT}</p></aside><form><label>{UNRELATED_TEXT}</label></form><footer>{UNRELATED_TEXT}</footer>""",
    "named": f"""<body class="has-sidebar"><div class="cookieNotice">{UNRELATED_TEXT}</div>
        <div class="page with-sidebar"><div class="post tag-social"><h1>{TITLE}</h1>
        <p>{BLOCKS[0]}<span class="ad">Buy</span><div class="ad-slot"><p>{UNRELATED_TEXT}</p></div>
        <p>{BLOCKS[1]}<ul>{LINKS}</ul><p>{BLOCKS[2]}<p hidden>{UNRELATED_TEXT}<p>{BLOCKS[3]}</div>
        <div id="sidebar">{UNRELATED_TEXT}</div></div><div class="comment-list">{prose(4, 300)}</div>""",
    "unnamed": f"""<div><ul>{LINKS}</ul></div><div><p>{UNRELATED_TEXT}</p></div>
        <div><h1>{TITLE}</h1>{PARAGRAPHS}</div><div><h3>More</h3><ul>{LINKS}</ul></div>
        <div><div><b>Ann</b><p>{UNRELATED_TEXT}</p></div><div><b>Bo</b><p>{UNRELATED_TEXT}</p></div></div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><h2>{TITLE}</h2>{"<br><br>".join(BLOCKS)}
        <tr><td><small>All</small> <i>rights</i> <b>reserved</b></table>""",
    "sections": f"""<div><ul>{LINKS}</ul></div><div><h1>{TITLE}</h1>
        <section><p>{BLOCKS[0]}<p>{BLOCKS[1]}</section><section><p>{BLOCKS[2]}<p>{BLOCKS[3]}""",
    "wrapped": f"<form><article><h1>{TITLE}</h1>{PARAGRAPHS}</article><p>{UNRELATED_TEXT}</p></form>",
    "misnamed": f"""<div class="content-sidebar-wrap"><div><h1>{TITLE}</h1>{PARAGRAPHS}</div>
        <div class="sidebar"><p>{prose(4, 300)}</p></div></div>""",
    "nested": f"""<div><h1>{TITLE}</h1>{PARAGRAPHS}<p>{"<a href=x>Share</a> " * 4}</p>
        <div><div><b>Ann</b><p>{UNRELATED_TEXT}</p></div><div><b>Bo</b><p>{UNRELATED_TEXT}</p></div></div></div>""",
    "boxed": f"""<div><h1>{TITLE}</h1>{"".join(f"<div><p>{block}</div>" for block in BLOCKS)}</div>
        <div><h3>About</h3><p>{UNRELATED_TEXT}</p></div>""",
    "bare": f"<h1>{TITLE}</h1>{PARAGRAPHS}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = f'<head><title>{UNRELATED_TEXT}</title><style>p {{}}</style><script>"<p>{UNRELATED_TEXT}"</script></head>'
    assert main_text(f"<!DOCTYPE html><html>{head}{LAYOUTS[layout]}") == ARTICLE


def test_decodes_html_entities_and_collapses_whitespace():
    html = "<p> Fish&nbsp;&amp;\n\t<a href=x>ch</a><b>ips</b><br>&#233;&lt;p&gt;<!-- no --><p> "
    assert main_text(html) == "Fish & chips é<p>"


def test_smoothing_preserves_constant_signal_and_spreads_impulse():
    assert smooth(np.full(3, 2.0), 1.0) == pytest.approx([2, 2, 2])
    assert smooth(np.eye(15)[7], 1.0)[6:9] == pytest.approx(
        [0.242, 0.399, 0.242], abs=0.001
    )


def test_threshold_separates_low_density_without_splitting_high_density():
    assert two_means_threshold(np.array([0.0, 1.0, 5.0, 7.0])) == 3.0
    assert two_means_threshold(np.array([5.0, 7.0])) == 3.0


MARKUP = "<p> </p> <div> </div> <li> <td> <tr> <article> </article> <section> <h1> <nav> <a href=x>"
MARKUP += " <br> <svg> </svg> <script> <![x <!-- <? < & &#99999999; word \n <div/> <body> </html>"


@given(st.lists(st.sampled_from(MARKUP.split(" "))).map(" ".join))
def test_handles_malformed_markup(html):
    assert all(block == block.strip() for block in main_text(html).split("\n\n"))


def test_handles_edge_case_rows(spark):
    paragraphs = [prose(seed, 12) for seed in range(20_000)]
    pages = [
        (None, ""),
        ("", ""),
        ("<nav>Home</nav><script>1</script>", ""),
        ("plain 😀 text", "plain 😀 text"),
        ("plain 😀 text", "plain 😀 text"),
        ("<div><b>" * 20_000 + "deep", "deep"),
        (f"<p>a&#{'9' * 5000};", "a\N{REPLACEMENT CHARACTER}"),
        ("<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    rows = [(page_id, html) for page_id, (html, _) in enumerate(pages)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text", "url"
    )
    actual = collect_sorted(extract_main_text(pages_df), "page_id")
    assert [(row.text, row.n_chars) for row in actual] == [
        (text, len(text)) for _, text in pages
    ]
    assert conflicting_columns_preserved(actual, "url")
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_strips_markup_and_footers(spark, data_root):
    actual = page_texts(spark, f"{data_root}/sf0.01").collect()
    assert all(
        row.text and "</" not in row.text and "·" not in row.text for row in actual
    )
