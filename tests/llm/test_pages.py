"""Main text of page layouts whose containers are named like page parts, and of very long or deep pages.

All pages here are made up for the tests.
"""

import time

import pytest

from tabml.llm.page_text import extract_main_text
from tabml.llm.page_wrappers import fold, locate, merge, parse

ARTICLE = "<article><h1>Title</h1><p>First words.</p><h2>Part</h2><p>Second words.</p></article>"
TEXT = "Title First words. Part Second words."
MENU = "<nav><ul><li><a href=/>Home</a></li></ul></nav>"
SIDE = "<div class=sidebar><p>Other things to read.</p></div>"
COMMENTS = f"<div id=comments><h3>Comments</h3><article class=comment><p>{'I do not agree. ' * 40}</p></article></div>"
FOOT = "<footer><p>Copyright</p></footer>"

LAYOUTS = [
    f"<body class='single right-sidebar comments-open'>{MENU}{ARTICLE}{SIDE}{COMMENTS}{FOOT}</body>",
    f"<body>{MENU}<div class='content-with-sidebar'>{ARTICLE}{SIDE}</div>{COMMENTS}{FOOT}</body>",
    f"<body><form id=aspnetForm>{MENU}{ARTICLE}{SIDE}{COMMENTS}{FOOT}</form></body>",
    f"<body class='no-ads'>{MENU}<div>{ARTICLE[9:-10]}</div>{SIDE}{FOOT}</body>",
    f"<div>{'<div>' * 300}{ARTICLE}{'</div>' * 300}</div>{FOOT}",
]


def test_layout_names_do_not_hide_the_article(spark):
    rows = [(i, f"https://site{i}.example/a", html) for i, html in enumerate(LAYOUTS)]
    rows.append((len(rows), "https://deep.example/a", f"<div><article>{'<div>' * 300}<p>deep</p>{'</div>' * 300}<p>after</p></article></div>{FOOT}"))
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(4)] == [TEXT] * 4
    assert TEXT in got[4] and got[5] == "deep after"


def test_text_that_all_pages_share_does_not_pass_for_the_article(spark):
    notice = f"<div class=x><p>{'We moved to a new address. ' * 30}</p></div>"
    rows = [(i, "https://same.example/", f"<body>{notice}<div class=y><p>Story number {i} is told here.</p></div></body>") for i in range(5)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story number {i} is told here." for i in range(5)}


@pytest.mark.parametrize("part", ["<h2>Part</h2><p>some words</p>", "<h2>a</h2><p>b</p><ul><li>c</li></ul><p>d</p>x"])
def test_recurring_siblings_become_one_group(part):
    html = f"<article>{part * 20_000}</article>"
    start = time.monotonic()
    tree, blocks = parse(html)
    wrapper = fold(tree)
    places = locate(wrapper, tree)
    again = merge(wrapper, fold(parse(f"<article>{part}</article>")[0]))
    assert time.monotonic() - start < 30
    assert len(places) == len(blocks) and min(places) >= 0
    assert len(set(places)) <= 4 and min(locate(again, tree)) >= 0
