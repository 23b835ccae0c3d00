"""Article text from pages made up for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from feedtally.llm.html_text import extract_main_text, main_text

STORY = "<p>It rained, and then it rained again, for days.</p><p>Nobody minded.</p>"
TEXT = "It rained, and then it rained again, for days.\nNobody minded."


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<html><body></body></html>", ""),
        ("just text &amp; no tags", "just text & no tags"),
        (f"<nav><a>Home</a></nav><article>{STORY}</article><footer>&copy; someone, somewhere, 2020</footer>", TEXT),
        (f"<div id='top-menu'>Home, about, contact</div><div>{STORY}</div><div class=ad>Buy, buy, buy</div>", TEXT),
        (f"<body class='has-sidebar'><div>{STORY}</div><aside>More, more, more news</aside>", TEXT),
        (f"<div><h1>Rain</h1>{STORY}</div><ol class=comment-list><li><p>Great, great, great, great text</ol>", "Rain\n" + TEXT),
        (f"<main>{STORY}<form><p>Mail, name, and so on</p><input></form></main>", TEXT),
        ("<article><p>One  <b>two</b>\n&#116;hree&nbsp;<br>four<p>five<script>var a='<p>no</p>'</script></article>", "One two three four\nfive"),
        ("<div><ul><li>one, two<li>three</ul><table><tr><td>a<td>b</table></div>", "one, two\nthree\na\nb"),
        (f"<div>{STORY}<p>Cut off in the mid", TEXT + "\nCut off in the mid"),
        (f"<div>{'<div>' * 3000}{STORY}", TEXT),
        (f"<!-- <p>hidden</p> --><div>{STORY}</div></div></p></section>", TEXT),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_siblings_of_the_article_belong_to_it():
    part = "<p>Some words, some more words, and a few that follow them in the end.</p>" * 3
    assert main_text(f"<body><section>{part}</section><section>{part}</section></body>").count("\n") == 5


@pytest.mark.parametrize("tag", ["article", "div"])
def test_sections_that_wrap_their_paragraphs_stay_together(tag):
    parts = [f"Part {i} of the story, with a few words." for i in range(12)]
    for some in (parts[:2], parts):
        sections = "".join(f"<section><div><p>{part}</p></div></section>" for part in some)
        assert main_text(f"<body><{tag}>{sections}</{tag}></body>") == "\n".join(some)


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_short_blocks_beside_the_text_stay(tag):
    long = "It rained, and then it rained again, for days. " * 20
    page = f"<{tag}><h1>Rain</h1><p>A short lead.</p><div>{long}</div><h2>Bring</h2><ul><li>boots<li>a hat</ul></{tag}>"
    text = f"Rain\nA short lead.\n{long.strip()}\nBring\nboots\na hat"
    assert main_text(f"<body><ul><li><a>Home</a><li><a>About us</a></ul>{page}</body>") == text


def test_links_stay_only_within_an_article_element():
    long = "It rained, and then it rained again, for days. " * 20
    parts = f"<div>{long}</div><ul><li><a>Rain in May</a><li><a>Rain in June</a></ul>"
    assert main_text(f"<article>{parts}</article>").endswith("\nRain in May\nRain in June")
    assert main_text(f"<div>{parts}</div>") == long.strip()


def test_every_page_has_a_text(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/odd/pages.parquet")
    found = pages.select("html", extract_main_text(F.col("html")).alias("text"))
    assert found.filter("text is null").isEmpty()
    assert found.filter("html is not null and text = ''").isEmpty()


@pytest.mark.parametrize(
    "page",
    [
        f"<article class='post category-social tag-search'>{STORY}</article>",
        f"<div class='post category-social tag-search has-sidebar comments-open'>{STORY}</div>",
        f"<div class=header>News, weather, and sports</div><div>{STORY}</div><div class=copyright>By us, in 2020</div>",
        f"<div class=site-header>News, weather</div><div>{STORY}</div><div class=post-comments><p>Great, great, great</div>",
    ],
)
def test_names_are_read_as_a_whole(page):
    assert main_text(f"<body>{page}</body>") == TEXT


def test_an_article_keeps_its_own_header():
    article = f"<article><header class=header><h1>Rain</h1></header>{STORY}</article>"
    assert main_text(f"<header><h1>The Daily Rain</h1></header>{article}") == "Rain\n" + TEXT


def test_deep_pages_take_linear_time():
    began = time.process_time()
    assert main_text("<div>word " * 50_000).count("word") == 50_000
    assert main_text("<div><a>" * 50_000 + STORY) is not None
    assert time.process_time() - began < 10
