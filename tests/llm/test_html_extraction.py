"""Test minimum cuts against exhaustive search, and text extraction on synthetic pages."""

from collections import Counter
from itertools import product
from random import Random

import pytest

from matchlake.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from matchlake.llm.min_cut import find_min_cut_labels
from tests.llm.building import to_multiset

FIRST_PARAGRAPH = "The harbour froze over in January, and the ferries stayed at their moorings for six weeks."
SECOND_PARAGRAPH = (
    "Islanders walked to the mainland instead, pulling their shopping home on sledges."
)
COMMENT_TEXT = "I remember that winter very well, and I must say that this piece gets most of it wrong."
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport")
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Why?</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Ice\n{FIRST_PARAGRAPH}\nWhy?\n{SECOND_PARAGRAPH}"

PAGES = {
    "semantic tags": f"""<!DOCTYPE html><html><head><title>Ice</title><style>p {{}}</style>
        <script>let end = "</p>";</script></head><body class="comments-open">
        <header><h1>Gazette</h1><nav><ul>{NAV_LINKS}</ul></nav></header><!-- <p>{COMMENT_TEXT}</p> -->
        <main><article><header><h1>Ice</h1></header><p>{FIRST_PARAGRAPH}<div class="ad-slot">{COMMENT_TEXT}</div>
        <p>Why?<aside>{COMMENT_TEXT}</aside><p>{SECOND_PARAGRAPH}<footer>Filed under weather</footer></article>
        <section id="comments">{f"<article><p>{COMMENT_TEXT}</p></article>" * 9}</section></main>
        <form><label>Mail</label><input><button>Send</button></form><footer>{COMMENT_TEXT}</footer>""",
    "named classes": f"""<div id="cookieNotice"><p>{COMMENT_TEXT}</p></div><div class="page has-sidebar">
        <ul class="menu">{NAV_LINKS}</ul><div class="post"><h1>Ice</h1><div class="entry-content">{BODY}
        </div></div><div class="sidebar"><p>{COMMENT_TEXT}</p></div></div>""",
    "meaningless classes": f"""<div class="a1"><ul>{NAV_LINKS}</ul></div>
        <div class="b2"><h1>Ice</h1>{BODY}
        </div><div class="c3"><div class="d4"><p>{COMMENT_TEXT}</p></div><div class="d4"><p>{COMMENT_TEXT}</p>
        </div></div><div class="e5">&copy; 2001 Gazette</div>""",
    "a layout table": f"""<TABLE><TR><TD><UL>{NAV_LINKS}</UL>
        <TD><H1>Ice</H1>{FIRST_PARAGRAPH}<BR><BR>Why?<BR>{SECOND_PARAGRAPH}
        <TR><TD COLSPAN=2>Contact us</TABLE>""",
    "a page-wide form": f"<form><ul>{NAV_LINKS}</ul><article><h1>Ice</h1>{BODY}</article></form>",
    "sections": f"""<ul>{NAV_LINKS}</ul><div><section><h1>Ice</h1><p>{FIRST_PARAGRAPH}</p></section>
        <section><h2>Why?</h2><p>{SECOND_PARAGRAPH}</p></section></div><div>Imprint</div>""",
}


def test_min_cut_matches_exhaustive_search():
    rng = Random(5)
    for _ in range(300):
        scores = [rng.randint(-9, 9) for _ in range(rng.randint(2, 7))]
        edges = [
            (*rng.sample(range(len(scores)), 2), rng.randrange(7)) for _ in range(8)
        ]

        def compute_cost(labels) -> tuple[int, int]:
            unary_cost = sum(
                abs(score)
                for score, label in zip(scores, labels)
                if label != (score > 0)
            )
            return unary_cost + sum(
                weight for a, b, weight in edges if labels[a] != labels[b]
            ), sum(labels)

        best = min(product([False, True], repeat=len(scores)), key=compute_cost)
        assert find_min_cut_labels(scores, edges) == list(best)


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(name):
    assert extract_page_text(PAGES[name]) == ARTICLE_TEXT


def test_keeps_link_block_only_between_content_blocks():
    link = '<p><a href="/map">A map of the route</a></p>'
    assert (
        extract_page_text(
            f"<div><p>{FIRST_PARAGRAPH}</p>{link}<p>{SECOND_PARAGRAPH}</p></div>"
        ).count("\n")
        == 2
    )
    assert (
        extract_page_text(
            f"<div><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><div>{link}</div>"
        ).count("\n")
        == 1
    )


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp; &lt;p&gt; &amp;amp; &#233;&#x1F600;",
            "a bc <p> &amp; é😀",
        ),
        ("<p title='a > b'>1 < 2 <3</p></div></span>", "1 < 2 <3"),
        (
            "<p>one<span hidden>secret</span> <svg><text>x</text></svg>two<img alt=no>",
            "one two",
        ),
        ("<p>left<script>if (a<b) write('<p>')", "left"),
        ("<p>cut off <a href='", "cut off"),
        ("<p>&#" + "9" * 5_000 + ";", "�"),
    ],
    ids=range(6),
)
def test_strips_markup_and_decodes_entities_once(inside, text):
    assert extract_page_text(f"<article>{inside}") == text


def test_fitted_classifier_handles_typical_and_edge_case_pages(spark):
    large_page = (
        "<article>" + "<div>" * 5_000 + "".join(f"<p>Line {n}." for n in range(20_000))
    )
    cases = [(html, ARTICLE_TEXT) for html in PAGES.values()] * 2
    cases += [(None, ""), ("", ""), ("<" * 9, "<" * 9)]
    cases += [
        (f"<nav>{NAV_LINKS}</nav>", ""),
        (large_page, "\n".join(f"Line {n}." for n in range(20_000))),
    ]
    rows = [(i % 6 or None, None, html, "mine") for i, (html, _) in enumerate(cases)]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )

    weights = fit_block_classifier(pages)
    assert weights != PRIOR_WEIGHTS == fit_block_classifier(pages.limit(0))
    expected = [(row[0], None, text, len(text)) for row, (_, text) in zip(rows, cases)]
    assert to_multiset(extract_main_text(pages, weights)) == Counter(expected)
