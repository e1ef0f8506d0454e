import html
import re

import pytest

from shiplag.llm import queries
from shiplag.llm.main_text import (
    BlockLabel,
    extract_main_text,
    propagate_labels,
    extract_page_text,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, data_dir, make_df

# All pages, notices and reader comments here are synthetic test data.
PROSE = " ".join(
    [
        "The river rose in the night and by the morning it was at the doors of the old town."
    ]
    * 3
)
MORE_PROSE = PROSE.replace("river", "lake")
KEYWORDS = "cheap shoes, red shoes, running shoes, winter boots, sandals, slippers, sneakers, laces"
FURNITURE = [
    f"<nav>{PROSE}</nav>",
    f"<aside><p>{PROSE}</aside>",
    f"<footer>{PROSE}</footer>",
    f"<form><label>{PROSE}</label><input name=q></form>",
    f'<div class="box cookie-notice">{PROSE}</div>',
    f'<div id="topAd"><p>{PROSE}</p></div>',
    f'<div role="complementary">{PROSE}</div>',
    f'<section id="comments"><h2>Comments</h2><article><p>{PROSE}</p></article></section>',
    f'<div style="display: none">{PROSE}</div>',
    f'<script>var text = "</p>{PROSE}";</script><style>p {{}}</style><!-- {PROSE} -->',
    '<ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul>',
]


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
@pytest.mark.parametrize("furniture", FURNITURE, ids=range(len(FURNITURE)))
def test_removes_boilerplate_around_and_within_article(wrapper, furniture):
    article = (
        f"<h1>Flood</h1><p>{PROSE}</p>{furniture}<p>{MORE_PROSE}<p>Yes.<p>{PROSE}</p>"
    )
    page = f"<html><head><title>Site</title></head><body>{furniture}<{wrapper}>{article}</{wrapper}>{furniture}"
    assert extract_page_text(page).split("\n") == [
        "Flood",
        PROSE,
        MORE_PROSE,
        "Yes.",
        PROSE,
    ]


def test_falls_back_to_density_heuristics_without_semantic_markup():
    links = '<div><a href="/">Home</a> | <a href="/b">Blog</a></div>'
    page = f"{links}<div>Welcome!</div>{links}<div>{PROSE}</div><div>{KEYWORDS}</div><div>Since 1999</div>"
    assert extract_page_text(page) == PROSE


def test_article_tag_keeps_blocks_without_stop_words_but_teasers_are_ignored():
    assert (
        extract_page_text(
            f"<article><header><h1><a href=/>T</a></h1></header><p>{KEYWORDS}</article>"
        )
        == f"T\n{KEYWORDS}"
    )
    assert (
        extract_page_text(
            f"<div class='has-sidebar'>{PROSE}</div><article><a href=/next>Next</a></article>"
        )
        == PROSE
    )


@pytest.mark.parametrize(
    "opening",
    [
        "<form id=page><div>",
        '<div class="layout sidebar-right"><article>',
        '<article class="post comments-open">',
    ],
)
def test_keeps_article_inside_wrapper_that_resembles_boilerplate(opening):
    page = f"<nav>{KEYWORDS}</nav>{opening}<h1>Flood</h1><p>{PROSE}</p><div class=ad>{KEYWORDS}</div><p>{MORE_PROSE}"
    assert extract_page_text(page).split("\n") == ["Flood", PROSE, MORE_PROSE]


def test_boilerplate_with_own_title_is_not_treated_as_article_wrapper():
    assert (
        extract_page_text(
            f"<header><h1>Site</h1><p>{PROSE}</header><div>{MORE_PROSE}</div>"
        )
        == MORE_PROSE
    )
    assert (
        extract_page_text(
            f"<div class=masthead><h1>Site</h1>Since 1999</div><div>{PROSE}</div>"
        )
        == PROSE
    )
    assert (
        extract_page_text(
            f"<div class=sidebar><h1>Us</h1>{MORE_PROSE}</div><h1>Flood</h1>{PROSE}"
        )
        == f"Flood\n{PROSE}"
    )


def test_infers_article_from_element_with_title_and_most_text():
    article = f"<div><h1>Flood</h1><p>{PROSE}<p>{KEYWORDS}<p>{PROSE}<p>The end.</div>"
    page = f"<div><p>{MORE_PROSE}</div>{article}<div>Since 1999</div>"
    assert extract_page_text(page).split("\n") == [
        "Flood",
        PROSE,
        KEYWORDS,
        PROSE,
        "The end.",
    ]


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    "heading",
    ["Comments", "2 comments", "Kommentare (3)", '1 reply to "Flood"', "Add a reply"],
)
def test_removes_comment_section_identified_only_by_heading(wrapper, heading):
    comments = f"<h3>{heading}</h3><h4>A reader</h4><p>{MORE_PROSE}</p>"
    assert (
        extract_page_text(
            f"<{wrapper}><h1>Flood</h1><p>{PROSE}</p>{comments}</{wrapper}>"
        )
        == f"Flood\n{PROSE}"
    )


@pytest.mark.parametrize(
    "heading",
    ["Comments in Python", "3 responses to rising water", "<a href=#c>3 comments</a>"],
)
def test_keeps_text_after_headings_that_only_mention_comments(heading):
    assert extract_page_text(
        f"<article><h1>Flood</h1><p>{PROSE}<h2>{heading}</h2><p>{MORE_PROSE}"
    ).endswith(MORE_PROSE)


def test_short_blocks_inherit_label_of_nearest_classified_neighbour():
    labels = {
        "C": BlockLabel.CONTENT,
        "B": BlockLabel.BOILERPLATE,
        "l": BlockLabel.LIKELY,
        "s": BlockLabel.SHORT,
    }
    for initial, expected in [
        ("sCsCssB", "CCCCCBB"),
        ("BslsB", "BBBBB"),
        ("BsslssC", "BBCCCCC"),
        ("", ""),
    ]:
        assert propagate_labels(
            [labels[code] for code in initial], BlockLabel.BOILERPLATE
        ) == [labels[code] for code in expected]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p> caf&eacute; &amp;lt;\n &#x41;<b>B</b>&nbsp;c <br>d<br> <br>e",
            "café &lt; AB c d\ne",
        ),
        (
            "<p>one</i></div><![bogus[ x ]]> <span class=ad>Buy!</span>two < three",
            "one two < three",
        ),
        (
            "<ul><li class=ad>Buy!<li>one<ul><li>two</ul></ul><p class=ad>Buy!<p>three",
            "one\ntwo\nthree",
        ),
        ("<p>See <a href=/x>this</a> page for more", "See this page for more"),
    ],
)
def test_handles_html_entities_whitespace_and_malformed_markup(markup, expected):
    assert extract_page_text(f"<article>{markup}</article>") == expected


def test_extracts_exactly_the_article_blocks_from_sample_pages(spark):
    input_dir, expected = data_dir("sf0.01"), []
    for page_id, url, page in queries.read_table(spark, input_dir, "pages").collect():
        blocks = re.split(
            r"<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.html_extraction(spark, input_dir), expected)


def test_edge_case_pages_return_non_null_text(spark):
    schema = "page_id bigint, html string, text string"
    nested_html = f"<div><p>{PROSE}" * 12_000
    rows = [
        (None, None, "old"),
        (1, "", "old"),
        (2, PROSE, None),
        (2, PROSE, None),
        (3, nested_html, None),
    ]
    actual_df = extract_main_text(
        with_conflicting_columns(make_df(spark, schema, rows))
    ).select("page_id", "text")
    assert_same_rows(
        actual_df,
        [(None, ""), (1, ""), (2, PROSE), (2, PROSE), (3, "\n".join([PROSE] * 12_000))],
    )
    assert extract_main_text(make_df(spark, schema, [])).collect() == []
