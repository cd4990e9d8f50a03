"""Test main text extraction on synthetic sites, with and without semantic boilerplate markup."""

import html
import re

import pytest

from tests.llm import texts
from tillcast.llm import jobs
from tillcast.llm.style_tree import extract_main_text
from tillcast.sources.tables import create_small_dataframe

PAGES_SCHEMA = "page_id long, url string, html string"
MARKUP_CASES = {
    None: "",
    "": "",
    "<nav>Home</nav><script>if (a < b) x('</p>')</script><!-- note -->": "",
    "bare  text &amp; &#x41;&nbsp;&eacute;": "bare text & A é",
    "<title>T</title><p>un<b>closed<p>next<br>line</i></div>": "unclosed\nnext\nline",
    "<![odd]><p hidden>no<p style='display: none'>no<p>yes <span class=ad>buy</span>": "yes",
    "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>": "a\nb\nc\nd\ne",
    "<div class='has-sidebar'><p>text</p><form>Name</form><aside>more</aside></div>": "text",
    "<header>Site</header><div>Teaser</div><article><header><h1>Title</h1></header>"
    "<p>See <a href=x>this</a>.<p>Twice<p>Twice<section id=comments><article>First!</article>"
    "</section></article><div role=contentinfo>Legal</div>": "Title\nSee this.\nTwice\nTwice",
    "<form><div><article>story</article></div><aside><article>ad</article></aside></form>": "story",
    "<div>" * 3_000 + "deep": "deep",
    "<p>many" * 50_000: "\n".join(["many"] * 50_000),
}


def run_extraction(spark, rows):
    pages = texts.with_conflicting_columns(
        create_small_dataframe(spark, rows, PAGES_SCHEMA), "text", "layout"
    )
    return extract_main_text(pages.repartition(3))


def make_article_blocks(seed):
    return [
        texts.random_text(seed, 5),
        "Ingredients",
        texts.random_text(seed + 1000, 60),
    ]


def make_non_semantic_page(page_id, blocks):
    return f"""<div><div>Welcome to the best kitchen on the web, visitor {page_id}</div>
        <div>All our recipes are tested by people who cook every day</div>
        <div>{texts.random_text(-page_id - 1, 1)}</div></div>
        <div><div><a href=/>{texts.random_text(page_id + 500, 6)}</a></div>
        <div><h1>{"<p>".join(blocks)}<div>Print this recipe</div></div></div>
        <div>Written in a small town, all rights reserved</div>"""


@pytest.mark.parametrize("shuffled", [False, True])
def test_entropy_detects_boilerplate_without_semantic_markup(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("large_data")
    rows = [
        (
            n,
            f"https://Cook.test:80/{n}",
            make_non_semantic_page(n, make_article_blocks(n)),
        )
        for n in range(60)
    ]
    rows += [(99, "http://other.test/", "<div>Print this recipe</div>")]
    actual = dict(run_extraction(spark, rows).select("page_id", "text").collect())
    assert actual == {n: "\n".join(make_article_blocks(n)) for n in range(60)} | {
        99: "Print this recipe"
    }


def test_duplicate_page_content_is_not_treated_as_boilerplate(spark):
    page = "<nav>Menu</nav>" + "".join(
        f"<div>{block}</div>" for block in make_article_blocks(1)
    )
    actual = run_extraction(spark, [(None, "http://a.test/", page)] * 20).collect()
    assert [row.text for row in actual] == ["\n".join(make_article_blocks(1))] * 20


def test_handles_edge_case_markup_on_pages_without_host(spark):
    rows = [
        (n, None if n % 2 else "no url", page) for n, page in enumerate(MARKUP_CASES)
    ]
    expected = [
        (n, url, MARKUP_CASES[page], len(MARKUP_CASES[page])) for n, url, page in rows
    ]
    assert texts.collect_sorted_rows(run_extraction(spark, rows)) == texts.sort_rows(
        expected
    )


def test_extracts_article_text_from_sample_dataset(spark, medium_dir):
    expected = {}
    for page in jobs.read_table(spark, medium_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        expected[page.page_id] = "\n".join(filter(None, blocks))
    assert (
        dict(jobs.page_texts(spark, medium_dir).select("page_id", "text").collect())
        == expected
    )


def test_handles_empty_input(spark):
    assert run_extraction(spark, []).collect() == []
