"""Tests for HTML main text extraction. All pages and user comments are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainlake.llm import queries
from chainlake.llm.html_extraction import (
    select_host_paths,
    extract_main_text,
    extract_page_text,
)
from tests.llm.corpus import random_words, table, add_conflicting_columns
from tests.support import data_dir, rows

SCHEMA = "page_id long, url string, html string"
ONE, TWO, ASIDE = (
    " ".join(random_words(seed, count)) for seed, count in ((1, 60), (2, 50), (3, 12))
)
BODY = f"<h1>Title</h1><p>{ONE}<p>{TWO}"
LINKS = "<ul><li><a href=/a>Home page</a><li><a href=/b>About us</a></ul>"

LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<section id=comments><article><p>{ONE * 9}</article></section></main><footer>{ASIDE}",
    f"<div class=x1>{LINKS}</div>"
    f"<div class=x2><div class=q>{BODY}</div><div class=r>{ASIDE}</div></div>",
    f"<table><tr><td>{LINKS}<td>{BODY}<td>{ASIDE}<tr><td>{ASIDE}</table>",
    f"<div><div>{LINKS}</div><div>{BODY}</div><div><p>{ASIDE}</div></div>",
    f"<body class=has-sidebar>{LINKS}{BODY}<div class=cookieNotice>{ASIDE}</div>",
    f"<form><div class=sidebar-layout><main>{BODY}</main><aside>{ONE}</aside></div></form>",
    f"<article><header><h1>Title</h1><p>By someone</header><section><p>{ONE}</section>"
    f"<div class='ad-slot'>{ASIDE}</div><form><p>Sign up<input></form><p hidden>x</p>"
    f"<section><p>{TWO}<button>Like</button></section></article>",
    f"<div class=post><h1>Title</h1><div class=words>{ONE}<br> <br>{TWO}</div></div>",
    f"<div class=x><h1>Title</h1><div class=entry-content><p>{ONE}<p>{TWO}</div></div>",
    f"<div class=post><h2>Title</h2><div class=body><p>{ONE}<p>{TWO}</div></div>",
    f"<div class=layout-sidebar><div>{BODY}</div><div class=side>{ONE}</div></div>",
    f"<article class='post comments-enabled'><template><p>x</template>{BODY}</article>"
    f"<div class=comments><div class=post><h2>Re</h2><p>{ONE * 9}</div></div>",
    f"<div class=story><div>Title</div><div>{ONE}</div><div>{TWO}</div></div>",
]


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_extracts_main_text_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout])[0] == f"Title\n\n{ONE}\n\n{TWO}"


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = (
        "<!DOCTYPE html><TITLE>no</TITLE><article><P title='a>b'>Fish &amp;\n\t<B>chi</b>ps&#33; "
        "&lt;p&gt; 1 < 2<br>next<!-- <p>no --><script>let p = '</p>'</script><style>p{}</style>"
        "<ul><li>one<li><a href=x>two</a></ul><table><tr><td>a<td>b</table><p>&nbsp;</article>"
    )
    assert (
        extract_page_text(page)[0]
        == "Fish & chips! <p> 1 < 2 next\n\none\n\ntwo\n\na\n\nb"
    )


@pytest.mark.parametrize(
    "junk", ["<div>", "<b>", "</p>", "<a href='", "<!--", "<", "&#1", "9"]
)
def test_parses_long_malformed_markup_in_one_pass(junk):
    assert extract_page_text(f"<article><p>{ONE} &#1{junk * 30_000}")[0].startswith(ONE)


TAGS = "p div li td tr a b header h1 article form main span svg br".split()
MARKUP = [
    template % tag
    for tag in TAGS
    for template in ("<%s>", "</%s>", "<%s class=header>")
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*MARKUP, *["word "] * 20])))
def test_arbitrary_nesting_yields_only_input_words(fragments):
    words = extract_page_text("".join(fragments))[0].split()
    assert set(words) <= {"word"} and len(words) <= fragments.count("word ")


def make_blog_page(post_id, article, comments):
    return (
        f"<div class='k-{post_id} tag-{article[:4]}'><p>{article}</div>"
        f"<div class=z><p>{comments}</div>"
    )


def test_host_level_paths_override_misdetected_main_content(spark):
    misleading_page = make_blog_page(9, "Short.", ONE)
    input_rows = [
        *(
            (n, f"https://www.blog.example/{n}", make_blog_page(n, ONE, ASIDE))
            for n in range(4)
        ),
        *(
            (n, f"https://blog.example/{n}", f"<div class=gallery>{TWO}</div>")
            for n in (4, 4)
        ),
        (5, "http://me@BLOG.example:80/?x", misleading_page),
        (6, "https://other.example/", misleading_page),
        (7, None, misleading_page),
        (8, "https://blog.example/", None),
        (None, "no url", "<nav>menu</nav>"),
    ]
    pages = add_conflicting_columns(
        table(spark, SCHEMA, input_rows), "host", "text", "winners"
    )
    paths = select_host_paths(pages)
    assert rows(paths) == [("blog.example", ["body>div.k-#", "body>div.gallery"])]
    actual = rows(extract_main_text(pages, paths), "page_id", "text", "n_chars")
    expected_texts = ["", *[ONE] * 4, TWO, TWO, "Short.", ONE, ONE, ""]
    assert [row[1:] for row in actual] == [(text, len(text)) for text in expected_texts]


def test_empty_input_returns_no_rows(spark):
    assert rows(extract_main_text(table(spark, SCHEMA, []))) == []


def test_query_returns_article_text_for_each_page(spark):
    sf_dir, expected = data_dir("sf0.01"), []
    for page in pq.read_table(f"{sf_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", "", part)) for part in article.split("<p>")
        )
        text = "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(queries.page_texts(spark, sf_dir).drop("path")) == sorted(expected)
