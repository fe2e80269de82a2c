"""Tests for main text extraction on unseen pages. The hand-written pages are synthetic."""

import html
import re

import pytest

from basketwise.llm.extraction import extract_main_text, fit_block_tree
from basketwise.llm.html_blocks import extract_blocks
from basketwise.llm.jobs import page_texts
from basketwise.llm.labelled_pages import generate_labelled_pages
from tests.compare import rows
from tests.llm.texts import stored

FIRST_PARAGRAPH = (
    "The ferry will run every hour from May, the harbour office said on Monday. " * 3
    + "End."
)
SECOND_PARAGRAPH = (
    "Tickets are sold on board and cost the same as they did last year. " * 2 + "End."
)
ARTICLE_HTML = f"<h1>Ferry returns</h1><p>{FIRST_PARAGRAPH}</p><h2>Fares</h2><p>{SECOND_PARAGRAPH}<p>Dogs ride free."
ARTICLE_TEXT = (
    f"Ferry returns\n{FIRST_PARAGRAPH}\nFares\n{SECOND_PARAGRAPH}\nDogs ride free."
)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News"))
    + "</ul>"
)
READER_COMMENT = "I have taken this ferry for twenty years and it was never once on time, so we shall see."
COOKIE_NOTICE = (
    "We use cookies to improve this site, and by going on you agree to that."
)

LAYOUTS = {
    "semantic": f"<header><h1>Bay Post</h1><nav>{MENU}</nav></header><main><article>{ARTICLE_HTML}"
    f"<aside><p>{READER_COMMENT}</aside><footer>Filed under boats</footer></article><section id=comments>"
    f"<article><p>{READER_COMMENT}</article></section></main>"
    f"<form><p>{COOKIE_NOTICE}</form><footer>{COOKIE_NOTICE}</footer>",
    "classes": f'<body class="sidebar-left"><div class="cookieBanner">{COOKIE_NOTICE}</div>{MENU}'
    f'<div class="page has-sidebar"><div id="content">{ARTICLE_HTML}<div class="ad">Buy boats</div></div>'
    f'<div class="comment-list"><p>{READER_COMMENT}</div></div><div id="footer">{COOKIE_NOTICE}</div>',
    "unnamed": f"<div>{MENU}</div><div>{COOKIE_NOTICE}</div><div>{ARTICLE_HTML}</div><div>{MENU}</div>"
    "<div>Copyright Bay Post</div>",
    "headline apart": f"{MENU}<div>{ARTICLE_HTML.replace('</h1>', '</h1><div>')}</div></div>{MENU}",
    "unnamed comments": f"<div>{ARTICLE_HTML}</div><div><h3>Replies</h3><div><p>{READER_COMMENT}</div></div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<tr><td>Copyright Bay Post</table>",
    "inside a form": f"<form><nav>{MENU}</nav><article>{ARTICLE_HTML}</article><p>Sign in</form>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_labelled_pages(spark))


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>a<b>b</b> &amp;lt;\n&#233;&#x1F600;&nbsp; c<p>d", ["ab &lt; é😀 c", "d"]),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        (
            "<script>x='</p>'</script><STYLE>p{}</style><!-- <p>no -->yes<title>no</title>",
            ["yes"],
        ),
        ('<p title="a>b">1 < 2</x></p></p><![odd]>3', ["1 < 2", "3"]),
        (
            "<div hidden>no</div><p style='display: none'>no</p><svg/>yes<select><option>no",
            ["yes"],
        ),
        ("kept<!-- never closed <p>no", ["kept"]),
        (f"&#{'9' * 5000};", ["�"]),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000 + "<a " * 50_000, ["deep"]),
    ],
    ids=range(8),
)
def test_extracts_text_blocks(markup, texts):
    assert [block.text for block in extract_blocks(markup)] == texts


def test_link_density_counts_words():
    (block,) = extract_blocks('<p>one <a href="/">two three</a> <a name="x">four</a>')
    assert (block.words, block.link_density) == (4, 0.5)


def test_extracts_articles_from_sample_pages(spark, medium_shop):
    def get_article(markup):
        fragments = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(f).split()) for f in fragments))
        )

    pages = sorted(stored(medium_shop, "pages", "page_id", "url", "html"))
    expected = [
        (i, url, get_article(markup), len(get_article(markup)))
        for i, url, markup in pages
    ]
    assert rows(page_texts(spark, medium_shop)) == expected


def test_extracts_main_text_from_unseen_layouts(spark, tree):
    pages = spark.createDataFrame(list(LAYOUTS.items()), "layout string, html string")
    text_by_layout = dict(rows(extract_main_text(pages, tree), "layout", "text"))
    assert text_by_layout == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_precision_and_recall_on_held_out_pages(spark, tree):
    held_out_df = (
        generate_labelled_pages(spark, 900)
        .offset(600)
        .withColumnRenamed("text", "wanted")
    )
    text_pairs = rows(extract_main_text(held_out_df, tree), "text", "wanted")
    extracted_words, expected_words = (
        " ".join(texts).split() for texts in zip(*text_pairs)
    )
    assert extracted_words.count("story") >= 0.98 * max(
        len(extracted_words), len(expected_words)
    )


def test_tree_fits_training_labels(spark):
    pages = [(f"<p>keep {n}<p>{'drop ' * 30}", f"keep {n}") for n in range(20)] + [
        (None, None)
    ]
    labelled_df = spark.createDataFrame(pages, "html string, text string")
    result = extract_main_text(labelled_df, fit_block_tree(labelled_df))
    assert sorted(row.text for row in result.collect()) == sorted(
        text or "" for _, text in pages
    )
    with pytest.raises(ValueError, match="no text"):
        fit_block_tree(labelled_df.limit(0))


def test_handles_edge_case_pages(spark, tree):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000
    data = [(1, None), (2, ""), (3, MENU), (3, MENU), (None, "<p"), (4, long_page)]
    pages = spark.createDataFrame(data, "page_id long, html string").selectExpr(
        "*", "0 text", "0 page"
    )
    assert rows(extract_main_text(pages, tree), "page_id", "text") == [
        *((page_id, "") for page_id in (None, 1, 2, 3, 3)),
        (4, "\n".join([FIRST_PARAGRAPH] * 20_000)),
    ]
    assert extract_main_text(pages.limit(0), tree).isEmpty()
