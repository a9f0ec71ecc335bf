import html
import re
import time

import pytest

from tallyhouse.llm.examples.pages import generate_labelled_pages
from tallyhouse.llm.html_blocks import parse_blocks
from tallyhouse.llm.html_text import extract_main_text
from tallyhouse.llm.reports import main_texts
from tallyhouse.session import create_local_dataframe
from tests.llm.helpers import (
    assert_no_shuffle,
    collect_by_id,
    read_rows,
    with_clashing_columns,
)

# The pages and their reader comments are synthetic test data.
FIRST_PARAGRAPH = (
    "The harbour was quiet when the first boats came in, and by noon the whole town had gathered on the "
    "pier to see what they had caught."
)
SECOND_PARAGRAPH = (
    "Nobody could remember a better season, although the older captains insisted that the fish had been "
    "larger and the winters colder when they were young."
)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/sport'>Sport</a></ul>"
COMMENT = (
    "I was there as well and I can only say that the article gets nearly everything wrong, as this paper "
    "always does when it writes about us."
)

PAGES = {
    "semantic tags": (
        f"<header><h1>Daily Example</h1></header><nav>{MENU}</nav>"
        "<div class='cookie-banner'>We use cookies.</div><main>"
        f"<article><h1>Good catch</h1><p>{FIRST_PARAGRAPH}<aside>Read also</aside><h2>Why?</h2><p>Luck."
        "<ul><li>Cod<li>Herring</ul>"
        "<div class='ad'>Buy nets now</div><form><label>Your email</label><button>Send</button></form>"
        f"<p>See <a href='/r'>the full report</a>.</p><section id='comments'><article><p>{COMMENT}</article></section>"
        "</article></main><footer>&copy; Example</footer>",
        [
            "Good catch",
            FIRST_PARAGRAPH,
            "Why?",
            "Luck.",
            "Cod",
            "Herring",
            "See the full report.",
        ],
    ),
    "class names": (
        f"<body class='has-sidebar'><form><div id='topMenu'>{MENU}</div><div role='main'><div class='post tag-ads'>"
        f"<h2 id='related-work'>Good catch</h2>{FIRST_PARAGRAPH}<br>Yes.</div>"
        f"<div class='comment-list'><p>{COMMENT}</p></div></div>"
        f"<div class='sidebar'><p>{COMMENT}</p></div></form>",
        ["Good catch", FIRST_PARAGRAPH, "Yes."],
    ),
    "bare divs": (
        f"<div>{MENU}</div><div><h1>Good catch</h1><p>{FIRST_PARAGRAPH}</p><p>It was.</p><p>{SECOND_PARAGRAPH}</p></div>"
        f"<div>{MENU}</div><div>Example Ltd</div>",
        ["Good catch", FIRST_PARAGRAPH, "It was.", SECOND_PARAGRAPH],
    ),
    "furniture only": (f"<nav>{MENU}</nav><footer>{COMMENT}</footer>", []),
    "empty": ("", []),
    "null": (None, []),
    "very long": (
        "<article>" + f"<p>{FIRST_PARAGRAPH}<div>" * 20_000,
        [FIRST_PARAGRAPH] * 20_000,
    ),
}


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "a &amp;amp; &#x1F600;&nbsp; &eacute\n\tb &unknown; &lt;p&gt;",
            ["a &amp; 😀 é b &unknown; <p>"],
        ),
        ("<p>un<b>bro</b>ken<p><i>open<br>line", ["unbroken", "open", "line"]),
        (
            "<title>t</title>a<script>'</p><p>x'</script><!-- <p>c --><style>p{}</style>b",
            ["ab"],
        ),
        (
            "<p hidden>no<p>yes <span style='display: none'>no</span><img alt='a > b'>1 < 2",
            ["yes 1 < 2"],
        ),
        ("<table><tr><td>a<td>b</table></div></b>cut <a href='", ["a", "b", "cut"]),
        (
            "<![odd]]><?xml?><svg><text>no</text></svg><noscript><p>no</noscript>yes",
            ["yes"],
        ),
        ("a&#" + "9" * 5000 + ";b&#" + "0" * 5000 + "65;", ["a\ufffdbA"]),
    ],
    ids=range(7),
)
def test_parses_blocks_from_malformed_html(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


@pytest.mark.parametrize(
    "run",
    [
        "<",
        "<a ",
        "<a b='",
        "<!--",
        "<b>",
        "</p>",
        "<div><a href=x>",
        "&",
        "<p a",
        "<script>",
    ],
)
def test_parses_long_malformed_html_in_linear_time(run):
    start_time = time.process_time()
    parse_blocks(run * 50_000)
    assert time.process_time() - start_time < 5


def test_extracts_main_text_from_handwritten_pages(spark):
    rows = [(name, page, "old") for name, (page, _) in PAGES.items()] * 2
    pages_df = with_clashing_columns(
        create_local_dataframe(spark, rows, "name string, html string, text string")
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == pages_df.columns
    assert_no_shuffle(extracted_df)
    assert [row.text.splitlines() for row in extracted_df.collect()] == [
        blocks for _, blocks in PAGES.values()
    ] * 2
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_exact_match_rate_on_held_out_pages(spark):
    pages_df = create_local_dataframe(
        spark, generate_labelled_pages(200, seed=99), "html string, main_text string"
    )
    assert extract_main_text(pages_df).filter("text = main_text").count() >= 180


def test_extracts_exact_article_text_from_corpus_pages(spark, corpus_dir):
    expected = {}
    for page in read_rows(corpus_dir, "pages"):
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
        expected[page["page_id"]] = (page["page_id"], page["url"], text, len(text))
    assert collect_by_id(main_texts(spark, corpus_dir)) == expected
