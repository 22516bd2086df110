"""Test text extraction on every combination of synthetic article body and page layout."""

import pytest

from matchlake.llm.html_extraction import extract_page_text

TITLE = "The winter in which the harbour froze"
FIRST_PARAGRAPH = "The harbour froze over in January, and the ferries stayed at their moorings for six weeks."
SECOND_PARAGRAPH = (
    "Islanders walked to the mainland instead, pulling their shopping home on sledges."
)
COMMENT_TEXT = "I remember that winter very well, and I must say that this piece gets most of it wrong."
NUMERIC_VALUES = [str(number) for number in range(5, 35)]

NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "Sport")
)
COMMENT_HTML = f"<b>Reader</b><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p>"


def wrap_in_tags(tag: str, texts: list[str]) -> str:
    return "".join(f"<{tag}>{text}</{tag.split()[0]}>" for text in texts)


# Each value is (HTML following the article title, expected lines of extracted text).
BODIES = {
    "paragraphs": (
        wrap_in_tags("p", [FIRST_PARAGRAPH, "Why?", SECOND_PARAGRAPH]),
        [FIRST_PARAGRAPH, "Why?", SECOND_PARAGRAPH],
    ),
    "line breaks": (
        f"{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "plain divisions": (
        wrap_in_tags("div", [FIRST_PARAGRAPH, "Why?", SECOND_PARAGRAPH]),
        [FIRST_PARAGRAPH, "Why?", SECOND_PARAGRAPH],
    ),
    "wrapped paragraphs": (
        f'<div class="t"><p>{FIRST_PARAGRAPH}</p></div><h2>Why?</h2><div class="t"><p>{SECOND_PARAGRAPH}</p></div>',
        [FIRST_PARAGRAPH, "Why?", SECOND_PARAGRAPH],
    ),
    "a closing list": (
        f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><ul>{wrap_in_tags('li', NUMERIC_VALUES)}</ul>",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH, *NUMERIC_VALUES],
    ),
    "a table": (
        f"<p>{FIRST_PARAGRAPH}</p><table><caption>Days</caption><tr>{wrap_in_tags('th', NUMERIC_VALUES[:15])}</tr>"
        f"<tbody><tr>{wrap_in_tags('td', NUMERIC_VALUES[15:])}</tr></tbody></table><p>{SECOND_PARAGRAPH}</p>",
        [FIRST_PARAGRAPH, "Days", *NUMERIC_VALUES, SECOND_PARAGRAPH],
    ),
    "a box of links": (
        f'<p>{FIRST_PARAGRAPH}</p><div class="x"><ul>{NAV_LINKS}</ul></div><blockquote>{SECOND_PARAGRAPH}</blockquote>',
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
}

LAYOUTS = {
    "semantic tags": f"""<header><h1>Gazette</h1></header><nav><ul>{NAV_LINKS}</ul></nav>
        <main><article><h1>{TITLE}</h1>BODY</article><aside>{COMMENT_TEXT}</aside></main>""",
    "meaningless classes": f"""<div class="a"><ul>{NAV_LINKS}</ul></div><div class="b">{COMMENT_TEXT}</div>
        <div class="c"><h1>{TITLE}</h1>BODY</div><div>{wrap_in_tags('div class="d"', [COMMENT_HTML] * 5)}</div>""",
    "comments as articles": f"""<article><h1>{TITLE}</h1>BODY
        <section>{wrap_in_tags("article", [COMMENT_HTML * 9, COMMENT_HTML])}</section></article>""",
    "teasers as articles": f"""<main><article><h1>{TITLE}</h1>BODY</article>
        <div>{wrap_in_tags("article", [f"<h3>Thaw</h3><p>{COMMENT_TEXT}</p>"] * 3)}</div></main>""",
    "comments under a heading": f"""<div><h1>{TITLE}</h1>BODY</div>
        <div><h3>40 Comments</h3>{wrap_in_tags("p", [COMMENT_TEXT] * 40)}</div>""",
    "a wrapper named for its layout": f"""<div class="site sidebar-right"><ul class="menu">{NAV_LINKS}
        </ul><div><h1>{TITLE}</h1>BODY</div><div class="sidebar">{COMMENT_HTML}</div></div>""",
    "an article named for its state": f"""<article class="post comments-open"><h1>{TITLE}</h1>BODY
        </article><div id="comments">{COMMENT_HTML * 9}</div>""",
    "an unmarked page in a form": f"<form><ul>{NAV_LINKS}</ul><div><h1>{TITLE}</h1>BODY</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("body", BODIES)
def test_extracts_full_article_without_boilerplate(layout, body):
    markup, expected_lines = BODIES[body]
    assert extract_page_text(LAYOUTS[layout].replace("BODY", markup)).split("\n") == [
        TITLE,
        *expected_lines,
    ]


def test_site_name_is_not_extracted_as_title():
    article = (
        f"<div><h2>{TITLE}</h2><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>"
    )
    page = f"<div><h1>Gazette</h1></div><div><ul>{NAV_LINKS}</ul></div>{article}"
    assert extract_page_text(page).split("\n") == [
        TITLE,
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize("frame", ["nav", 'div class="navbar"', "header"])
def test_returns_empty_text_for_page_without_article(frame):
    header_html = wrap_in_tags(frame, [f"<h1>Gazette</h1><ul>{NAV_LINKS}</ul>"])
    assert (
        extract_page_text(
            f'{header_html}<div class="cookies">{COMMENT_TEXT}</div><footer>{COMMENT_TEXT}</footer>'
        )
        == ""
    )
