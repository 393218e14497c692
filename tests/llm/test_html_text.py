"""All pages in this file are synthetic, including their comments and ads."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelake.llm.html_text import cluster_threshold, extract_main_text, with_main_text
from tests.llm.made_up import sorted_rows, generate_text, table, with_clashing_columns

RNG = random.Random(14)
ONE, TWO, THREE = (generate_text(RNG, count) for count in (70, 50, 90))
BODY = f"""<h1>The  title</h1><p>{ONE}<p>Yes.</p><h2>Fish &amp; chips&#x21;</h2><ul><li>first<li>se<b>cond</b></ul>
<p>{TWO}\n <a href="/x">a link</a>,<br>and more</p><blockquote><p>{THREE}</p></blockquote><p>End.</p>"""
EXPECTED_TEXT = f"The title\n\n{ONE}\n\nYes.\n\nFish & chips!\n\nfirst\n\nsecond\n\n{TWO} a link, and more\n\n{THREE}\n\nEnd."
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(RNG, 2)}</a></li>' for n in range(6))
    + "</ul>"
)
HEAD = '<head><title>Site</title><style>p{margin:0}</style><script>var t="</p><p>no";</script></head>'
REPLIES = "".join(
    f"<div><div><b>reader {n}</b> <i>today</i></div><p>{generate_text(RNG, 60)}</p></div>"
    for n in range(8)
)
FILLER = generate_text(RNG, 25)

LAYOUTS = {
    "semantic": f"""<html>{HEAD}<body><header><h1>Site</h1><nav>{MENU}</nav></header><div role="alert">{FILLER}</div>
        <main><article>{BODY}<footer>{FILLER}</footer></article><section id="comments">{REPLIES}</section></main>
        <aside><p>{FILLER}</p></aside><form><label>{FILLER}</label><button>Go</button></form><footer>{FILLER}""",
    "named divisions": f"""{HEAD}<div class="page has-sidebar"><div id="topMenu">{MENU}</div><div class="text">{BODY}
        <div class="ad-slot">{FILLER}</div><p hidden>{FILLER}</p></div><div class="sidebar"><p>{FILLER}</div></div>""",
    "nameless divisions": f"""{HEAD}<div><div>{MENU}</div><div><span>{generate_text(RNG, 9)}</span></div><div>{BODY}</div>
        <div>{REPLIES}</div><div>{MENU}<p>{generate_text(RNG, 8)}</p></div></div>""",
    "layout table": f"<table><tr><td>{MENU}<td>{BODY}<td><b>Buy</b> now<tr><td>{generate_text(RNG, 6)}</table>",
    "no frame": f"<body><div><b>Site</b></div>{MENU}{BODY}{MENU}<div><small>{generate_text(RNG, 5)}</small></div></body>",
    "form around all": f"<body><form><nav>{MENU}</nav><div>{BODY}</div><footer>{FILLER}</footer></form></body>",
    "menu never closed": f"<body><nav>{MENU}<main>{BODY}{MENU}</main>",
    "replies as articles": f"<article>{BODY}</article><ol class='comment-list'><li><article>{REPLIES}</article></ol>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_main_text(LAYOUTS[layout]) == EXPECTED_TEXT


def test_extracts_all_article_sections():
    sections = "".join(
        f'<div class="part"><h2>Part</h2><p>{text}</p></div>'
        for text in (ONE, TWO, THREE, "Short.")
    )
    expected = "\n\n".join(f"Part\n\n{text}" for text in (ONE, TWO, THREE, "Short."))
    assert (
        extract_main_text(f"<div>{MENU}</div><div>{sections}</div><div>{MENU}</div>")
        == expected
    )


SPLIT_LAYOUTS = {
    "lead and body": '<div><div class="lead">{}</div><div class="body">{}</div></div>',
    "nested parts": '<div class="lead"><div>{}</div></div><div class="body"><div><div>{}</div></div></div>',
    "advert between": f'<div class="lead">{{}}</div><div class="ad"><p>{FILLER}</p></div><div class="body">{{}}</div>',
    "sibling articles": "<article>{}</article><article>{}</article>",
    "one part without a frame": '{}<div class="body">{}</div>',
}


@pytest.mark.parametrize("split", SPLIT_LAYOUTS)
@pytest.mark.parametrize("order", [1, -1])
def test_extracts_text_split_across_containers(split, order):
    parts = [["Opening.", ONE, TWO], [THREE, TWO, ONE, "End."]][::order]
    content_html = SPLIT_LAYOUTS[split].format(
        *("".join(f"<p>{paragraph}</p>" for paragraph in part) for part in parts)
    )
    page = f"<body><div>{MENU}</div>{content_html}<div>{REPLIES}</div><footer>{FILLER}</footer></body>"
    assert extract_main_text(page) == "\n\n".join(parts[0] + parts[1])


def test_keeps_title_inside_article_header():
    page = f"<article><header><h1>Title</h1><p>Share this</p></header><p>{ONE}</p></article>"
    assert extract_main_text(page) == f"Title\n\n{ONE}"


def test_threshold_minimises_within_cluster_variance():
    values = np.random.default_rng(15).exponential(size=40)

    def within_cluster_sse(threshold):
        return sum(
            cluster.var() * len(cluster)
            for cluster in (values[values < threshold], values[values >= threshold])
        )

    assert cluster_threshold(values) == min(np.sort(values)[1:], key=within_cluster_sse)


HTML_FRAGMENTS = "< > </ <p> </p> <div> </div> <a href=x> </a> <li> <td> <svg> <br/> <![x]> <!-- --> <main> <nav>".split()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *HTML_FRAGMENTS,
                " ",
                "\n",
                "w",
                "&#xD800;",
                "<article>",
                "<span hidden>",
                "<script>",
            ]
        )
    )
)
def test_malformed_html_yields_normalised_text(fragments):
    text = extract_main_text("".join(fragments))
    assert not text.encode() or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_handles_null_empty_deeply_nested_and_long_pages(spark):
    rows = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{MENU}</nav><article></article><footer>{FILLER}</footer>", ""),
        *[(None, "bare  text", "bare text")] * 2,
        (4, "<div>" * 20_000 + "deep", "deep"),
        (
            5,
            f"<nav>{MENU}</nav><article>{f'<p>{ONE}</p>' * 6000}</article>",
            "\n\n".join([ONE] * 6000),
        ),
    ]
    pages = with_clashing_columns(
        table(spark, rows, "page_id BIGINT, html STRING, expected STRING")
    )
    actual = with_main_text(pages.withColumn("text", pages.page_id)).selectExpr(
        "page_id", "text = expected"
    )
    assert sorted_rows(actual) == sorted_rows((row[0], True) for row in rows)
