"""Test main text extraction on synthetic pages, with and without semantic markup."""

import html
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from swellcast.llm import queries
from swellcast.llm.html_blocks import parse_page
from swellcast.llm.site_templates import extract_main_text, main_text
from tests.llm.texts import make_df, make_random_text

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("plain &amp; simple", "plain & simple"),
        ("<p> a\n\tb<b>c</b> &#233;&lt;i&gt;<p>&nbsp;<p>d", "a bc é<i>\nd"),
        (
            "<title>t</title><script>var t='</p>'</script><style>p{}</style><!-- c -->x",
            "x",
        ),
        ("<p><b>open<br><p>next</b> part</p></div></i>", "open\nnext part"),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<header><h1>Site</h1></header><nav>m</nav><p>story goes on<footer>f",
            "story goes on",
        ),
        (
            "<p>x<article><header><h1>H</h1></header><p>y</p><aside>z</aside></article>",
            "H\ny",
        ),
        (
            "<main><p>y<form><p>Sign up</form><div class='ad-slot'>buy</div></main><p>x",
            "y",
        ),
        (
            "<article>y</article><section id=userComments><article>me too</article></section>",
            "y",
        ),
        (
            "<div class='has-sidebar shadow'>y <i class=ad>buy</i></div><p hidden>z<p>w",
            "y\nw",
        ),
        ("<form><h1>Head</h1><p>all of the page</p></form>", "Head\nall of the page"),
        (
            "<div><a>Home</a> | <a>About</a></div><p>See <a>this</a> for more",
            "See this for more",
        ),
        (
            "<article><h1>H</h1>y<article>reply</article></article><article>teaser",
            "H\ny",
        ),
        (
            "<div><h1>H</h1><div><p>the<p>body</div><p>end</div><p>buy",
            "H\nthe\nbody\nend",
        ),
        ("<![bogus]><?xml?><p a='>'>x</p><", "x\n<"),
        pytest.param("<div>" * 5_000 + "deep", "deep", id="deep"),
    ],
)
def test_extracts_main_text_from_single_page(source, expected):
    assert main_text(parse_page(source)) == (expected, 0)


def make_non_semantic_page(visit_id, body):
    """Build a page with no semantic markup to identify the article."""
    return (
        f"<div data-visit={visit_id}><div>Welcome to our site</div><div>Since 1999</div></div>"
        f"<div><p>{body}</p><div>Please tell your friends</div></div>"
    )


def test_template_removal_is_scoped_per_host(spark, no_broadcasts):
    with_boilerplate = (
        "Welcome to our site\nSince 1999\n{}\nPlease tell your friends".format
    )
    long_text = make_random_text("long", 60_000)
    cases = [
        *(
            (
                f"http://Big.net/{n}",
                make_non_semantic_page(n, f"story {n}"),
                f"story {n}",
            )
            for n in range(6)
        ),
        ("http://big.net/long", make_non_semantic_page(0, long_text), long_text),
        (
            "http://small.net/",
            make_non_semantic_page(0, "story 0"),
            with_boilerplate("story 0"),
        ),
        *[
            (
                "http://copies.net/",
                make_non_semantic_page(0, "same"),
                with_boilerplate("same"),
            )
        ]
        * 4,
        *((None, make_non_semantic_page(n, n), with_boilerplate(n)) for n in range(4)),
        *(
            (
                f"http://news.net/{n}",
                f"<article><p>{n}<p>{quote}<p>Follow us",
                f"{n}\n{quote}",
            )
            for n, quote in enumerate("aaabb")
        ),
        *(
            (
                f"http://plain.net/{n}",
                f"<div>menu {n % 3}</div><div><p>{n}<p>{n % 2}!<p>{n}?",
                text,
            )
            for n in range(9)
            for text in [f"{n}\n{n % 2}!\n{n}?"]
        ),
        *(
            ("http://big.net/null", None, ""),
            ("http://big.net/empty", "", ""),
            (None, None, ""),
        ),
    ]
    rows = [(page_id, url, source) for page_id, (url, source, _) in enumerate(cases)]
    pages = make_df(spark, rows, PAGE_SCHEMA).withColumns(
        {"host": lit("mine"), "text": lit("old")}
    )
    actual = extract_main_text(pages).orderBy("page_id").collect()
    assert [(row.text, row.n_chars) for row in actual] == [
        (text, len(text)) for *_, text in cases
    ]
    assert (actual[0].n_template_blocks, actual[0].host) == (3, "mine")


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_query_extracts_article_text(spark, data_dir, stored_rows):
    rows_by_id = {
        row.page_id: row for row in queries.page_texts(spark, data_dir).collect()
    }
    for page_id, source in stored_rows("pages", "page_id", "html"):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert rows_by_id[page_id].text == "\n".join(filter(None, blocks))


def test_query_detects_all_menus_repeated_within_a_host(spark, data_dir, stored_rows):
    rows_by_id = {
        row.page_id: row for row in queries.page_texts(spark, data_dir).collect()
    }
    menus = {
        page_id: (url.split("/")[2], re.search("<nav>.*</nav>", source, re.DOTALL)[0])
        for page_id, url, source in stored_rows("pages", "page_id", "url", "html")
    }
    counts = Counter(menus.values())
    templated_page_ids = [
        page_id for page_id, menu in menus.items() if counts[menu] >= 3
    ]
    assert templated_page_ids
    assert all(
        rows_by_id[n].n_template_blocks >= menus[n][1].count("<li>")
        for n in templated_page_ids
    )
