import html
import re

import pytest
from pyspark.sql import functions as F

from lotlake.llm.dom import Page
from lotlake.llm.queries import main_texts
from lotlake.llm.style_tree import extract_main_text
from lotlake.session import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_prose, stored_rows


def run_text_extraction(spark, rows) -> list[tuple]:
    pages = create_small_dataframe(spark, rows, "page_id long, url string, html string")
    pages = pages.withColumns(
        {name: F.lit(1) for name in ("text", "layout", "salt", "blocks")}
    )
    return [
        (row.page_id, row.text)
        for row in extract_main_text(pages.repartition(3)).collect()
    ]


def make_unmarked_page(page_id: int) -> str:
    """Build a page whose boilerplate is detectable only by repetition across the site."""
    return (
        "<div><div>Welcome to our site</div>"
        f"<div><div><p>{generate_prose(page_id, 20)}<p>Read on<p>{generate_prose(-page_id - 99, 9)}</div>"
        f"<div><p>{generate_prose(1000, 25)}<p>Visitor {page_id}</div></div>"
        f"<div>Printed in shop {page_id % 2}</div></div>"
    )


def content(page_id: int) -> str:
    return f"{generate_prose(page_id, 20)}\nRead on\n{generate_prose(-page_id - 99, 9)}"


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a  <b>b</b>c<br>d\n e<p>&lt;f&gt; &amp;amp; &#233;",
            ["a bc d e", "<f> &amp; é"],
        ),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>x --><STYLE>p{}</STYLE>y",
            ["y"],
        ),
        (
            '<a title="1 > 0">1 < 2</a></i></div><ul><li>x<li>y</ul>z',
            ["1 < 2", "x", "y", "z"],
        ),
        ("<table><tr><td>a<td>b<tr><th>c</table><hr>d", ["a", "b", "c", "d"]),
        (
            "<p hidden>x<p>a<button>x</button><svg/>b<span style='display: none'>x",
            ["ab"],
        ),
        ("<b><p>a</b>b</p>c<!-- open", ["ab", "c"]),
        ("<div>" * 5000 + "deep<p class='", ["deep"]),
    ],
    ids=range(7),
)
def test_parses_blocks_from_malformed_html(markup, blocks):
    assert [block.text for block in Page(markup, "site").blocks] == blocks


@pytest.mark.usefixtures("like_a_cluster")
def test_detects_boilerplate_per_host_using_only_entropy(spark):
    rows = [
        (n, f"https://me@BIG.example:80/{n}", make_unmarked_page(n)) for n in range(29)
    ]
    rows += [(29, "big.example?page=29", make_unmarked_page(29))]
    rows += [(50, "http://other.example/", "<div><div>Welcome to our site</div></div>")]
    expected = [(n, content(n)) for n in range(30)] + [(50, "Welcome to our site")]
    assert_same_rows(run_text_extraction(spark, rows), expected)


def test_style_variation_increases_subtree_importance(spark):
    def make_page(page_id: int, css_class: str) -> str:
        subtree = f"<p>{'x' * 60}<p class='{css_class}'>{page_id:040d}"
        return f"<div>{generate_prose(page_id, 200, 200)}</div><div>{subtree}</div>"

    rows = [(n, "http://fixed.example", make_page(n, "same")) for n in range(10)]
    rows += [(n, "http://free.example", make_page(n, "k" * n)) for n in range(10, 20)]
    assert {
        n for n, text in run_text_extraction(spark, rows) if f"{n:040d}" in text
    } == set(range(10, 20))


def test_detects_non_repeating_boilerplate_from_markup(spark):
    markup = (
        "<form class='has-sidebar'><header><h1>Site</h1></header><div class=cookieNotice>Yes?</div>"
        "<div><a href=/>Home</a> <a href=/b>More</a></div><article><header><h1>Title</h1></header>"
        f"<p>{generate_prose(1, 25)}<ul><li><a href=/s>Source</a></ul><div class='ad-3'>Buy</div></article>"
        "<section id=comments><article>First!</article></section><aside>Tip</aside><footer>Bye"
    )
    assert run_text_extraction(spark, [(1, None, markup)]) == [
        (1, f"Title\n{generate_prose(1, 25)}\nSource")
    ]


def test_handles_edge_case_rows_and_duplicate_pages(spark):
    long_text = generate_prose(1, 50_000)
    page = f"<nav>Menu</nav><div>{generate_prose(2, 20)}</div>"
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "http://[", "bare"),
        (3, "a.example", "<nav>x"),
    ]
    rows += [(4, "http://long.example", "<p>" + long_text.replace("\n", "<p>"))]
    rows += [(5, "http://copies.example", page)] * 3 + [
        (6, "http://copies.example/b", page)
    ]
    expected = [
        (1, ""),
        (2, ""),
        (None, "bare"),
        (3, ""),
        (4, long_text),
        (6, generate_prose(2, 20)),
    ]
    assert_same_rows(
        run_text_extraction(spark, rows), expected + [(5, generate_prose(2, 20))] * 3
    )
    assert run_text_extraction(spark, []) == []


def test_extracts_exact_article_text_from_sample(spark, large_zone):
    expected = []
    for page_id, url, markup in stored_rows(
        large_zone, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(main_texts(spark, large_zone).collect(), expected)
