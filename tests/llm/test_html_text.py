"""Tests for main text extraction on synthetic pages, with and without semantic markup."""

import pytest

from emberline.llm.html_blocks import parse_blocks
from emberline.llm.html_text import extract_main_text, extract_main_blocks
from emberline.sources.tables import create_small_dataframe
from tests.llm.corpora import executed_plan, with_conflicting_columns

MEDIUM_TEXT = "The river rose in the night, and by morning it had covered all of the lower fields."
LONG_TEXT = (
    f"{MEDIUM_TEXT} The farmers were not surprised, for it does so in most years. "
    "They had moved their sheep to the hills a week before."
)
OTHER_LONG_TEXT = LONG_TEXT.replace("river", "lake")
NAV_LINKS_HTML = '<div><a href="/">Home</a> | <a href="/news">News</a></div>'
KEYWORD_SPAM = "cheap shoes boots sandals trainers slippers laces polish insoles socks outlet discount sale"


def extract_block_texts(html):
    return [block.text for block in extract_main_blocks(html)]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a <b>bo</b>ld\n\t&amp;&nbsp; &#233;&#xE9;&eacute; &lt;p&gt; &amp;lt;</p>",
            ["a bold & ééé <p> &lt;"],
        ),
        ("<p><b>one<br><p>two<br>more<br> <br>three", ["one", "two more", "three"]),
        (
            '<script>var t="</p>";</script><style>p{}</style><title>t</title><!-- <p>x</p> -->a',
            ["a"],
        ),
        (
            '<p title="a > b">x <span hidden>y</span><i style="display: none">y</i> z',
            ["x z"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", ["a", "b", "c", "d"]),
        ("</div></p>1 < 2 <![odd[ x ]]> R&D", ["1 < 2 R&D"]),
        ("<p>kept<a href='/cut", ["kept"]),
        ("<p>kept<!-- cut", ["kept"]),
        ("<p>&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(9),
)
def test_parse_blocks(html, expected):
    assert [block.text for block in parse_blocks(html)] == expected


def test_short_blocks_are_classified_by_context_without_semantic_markup():
    page = f"""{NAV_LINKS_HTML}<div>Sign in</div>{NAV_LINKS_HTML}<h1>Flood</h1><div>{LONG_TEXT}</div><div>It rained.</div><div>{OTHER_LONG_TEXT}</div>
        <div>Then it stopped.</div><div>{MEDIUM_TEXT}</div><div>Share this</div>{NAV_LINKS_HTML}<div>{MEDIUM_TEXT}</div>
        <div>{KEYWORD_SPAM}</div><div>All rights reserved</div>"""
    assert extract_block_texts(page) == [
        "Flood",
        LONG_TEXT,
        "It rained.",
        OTHER_LONG_TEXT,
        "Then it stopped.",
        MEDIUM_TEXT,
    ]


def test_keeps_prose_on_short_page_without_semantic_markup():
    assert extract_block_texts(
        f"{NAV_LINKS_HTML}<h2>Flood</h2><p>{MEDIUM_TEXT}</p>{NAV_LINKS_HTML}"
    ) == ["Flood", MEDIUM_TEXT]


def test_removes_boilerplate_even_when_it_contains_prose():
    boilerplate_elements = [
        f"<{tag}><p>{OTHER_LONG_TEXT}</p></{tag}>"
        for tag in ("nav", "aside", "footer", "form")
    ]
    boilerplate_attrs = [
        'class="top ad"',
        'id="cookieNotice"',
        'role="banner"',
        'class="related_posts"',
    ]
    boilerplate = "".join(
        [
            *boilerplate_elements,
            *(
                f"<div {attr}><div>{OTHER_LONG_TEXT}</div></div>"
                for attr in boilerplate_attrs
            ),
        ]
    )
    comments = (
        f'<section id="comments"><article><p>{OTHER_LONG_TEXT}</p></article></section>'
    )
    for wrapper in ("article", "div"):
        page = f"<header>{OTHER_LONG_TEXT}</header><{wrapper}><p>{LONG_TEXT}</p>{boilerplate}<p>Yes.<p>{LONG_TEXT}</{wrapper}>{comments}"
        assert extract_block_texts(page) == [LONG_TEXT, "Yes.", LONG_TEXT]


def test_keeps_short_and_non_prose_blocks_inside_article_tag():
    article = f'<header><h1>Flood</h1></header><p class="ad">Buy<p>{KEYWORD_SPAM}<p>{LONG_TEXT}</p>{NAV_LINKS_HTML}<p>End.</p>'
    content = f"<p>{MEDIUM_TEXT}</p><article>{article}</article>"
    page = (
        f'<body class="sidebar"><form><div class="has-sidebar">{content}</div></form>'
    )
    assert extract_block_texts(page) == ["Flood", KEYWORD_SPAM, LONG_TEXT, "End."]


def test_keeps_prose_outside_article_tag():
    outside = f"<h2>River</h2><p>{LONG_TEXT}</p>{NAV_LINKS_HTML}<p>Sign in</p>"
    assert extract_block_texts(
        f"<article><p>{LONG_TEXT}<p>{OTHER_LONG_TEXT}</article>{outside}"
    ) == [LONG_TEXT, OTHER_LONG_TEXT, "River", LONG_TEXT]
    assert extract_block_texts(
        f"<p>{MEDIUM_TEXT}</p>{NAV_LINKS_HTML}<article>Ten tips</article>"
    ) == [MEDIUM_TEXT]


def test_stop_word_filter_applies_inside_article():
    assert extract_block_texts(
        f"<main><p>{LONG_TEXT}</p>{NAV_LINKS_HTML}<p>{KEYWORD_SPAM}</p></main>"
    ) == [LONG_TEXT]
    assert extract_block_texts(
        f"<main><p>{LONG_TEXT}</p>{NAV_LINKS_HTML}<p>{MEDIUM_TEXT}</p></main>"
    ) == [LONG_TEXT, MEDIUM_TEXT]


def test_keeps_article_in_language_without_known_stop_words():
    finnish = "Joki nousi yöllä, ja aamuun mennessä vesi oli peittänyt kaikki alavat pellot sekä kylän ainoan tien."
    assert extract_block_texts(
        f"<main><p>{finnish}<p>{MEDIUM_TEXT}</p>{NAV_LINKS_HTML}<p>{finnish}</main>"
    ) == [finnish, MEDIUM_TEXT, finnish]


def test_teasers_are_not_treated_as_main_content():
    assert extract_block_texts(
        f"<div>{LONG_TEXT}</div>{NAV_LINKS_HTML}<article>Ten tips</article><article>More tips</article>"
    ) == [LONG_TEXT]


def test_dataframe_with_edge_case_long_nested_and_duplicate_pages(spark):
    pages = [
        None,
        "",
        NAV_LINKS_HTML,
        "<main>😀é</main>",
        "<main>😀é</main>",
        f"<div><p>{LONG_TEXT}" * 20_000,
    ]
    pages_df = create_small_dataframe(
        spark, [(None, html) for html in pages], "page_id long, html string"
    )
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df, "text", "n_chars")
    )
    assert (
        "Exchange" not in executed_plan(extracted_df)
        and executed_plan(extracted_df).count("main_text") == 1
    )
    expected = ["", "", "", "😀é", "😀é", "\n\n".join([LONG_TEXT] * 20_000)]
    assert extracted_df.select("text", "n_chars").collect() == [
        (text, len(text)) for text in expected
    ]


def test_empty_input(spark):
    assert extract_main_text(create_small_dataframe(spark, [], "html string")).isEmpty()
