"""Generated pages: everything between an article's first and last line stays, furniture goes."""

import random
import time

import pytest
from tastemap.llm import html_text

FURNITURE = ["<nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>Blog</a></li></ul></nav>", "<aside><p>Buy this now.</p></aside>", "<div class='ad'>An advert.</div>"]


def paragraph(choose):
    return " ".join("".join(choose.choices("abcdefgh", k=choose.randint(2, 9))) for _ in range(30))


@pytest.mark.parametrize("holder", ["article", "div", "section", "main"])
def test_links_and_short_lines_between_paragraphs_stay(holder):
    choose = random.Random(holder)
    for _ in range(40):
        blocks, expected = [], []
        for i in range(choose.randint(2, 6)):
            text = paragraph(choose)
            blocks.append(f"<p>{text}</p>")
            expected.append(text)
            links = [f"Reference {i}.{j}" for j in range(choose.choice([0, 0, 2, 4, 9]))]
            blocks.append("<ul>" + "".join(f"<li><a href='/{link}'>{link}</a></li>" for link in links) + "</ul>")
            expected += links
            blocks += choose.sample(FURNITURE, choose.randint(0, 1))
        blocks.append("<p>The end.</p>")
        page = f"<body>{FURNITURE[0]}<{holder}>{''.join(blocks)}</{holder}><footer><p>Imprint and rights.</p></footer></body>"
        assert html_text.main_text(page) == "\n".join([*expected, "The end."])


def test_teasers_inside_the_page_do_not_join_the_article():
    choose = random.Random(1)
    story = [paragraph(choose) for _ in range(4)]
    cards = "".join(f"<article><a href='/{i}'>Other story</a></article>" for i in range(4))
    page = f"<article>{''.join(f'<p>{p}</p>' for p in story[:2])}{cards}{''.join(f'<p>{p}</p>' for p in story[2:])}</article>"
    assert html_text.main_text(page) == "\n".join(story)


@pytest.mark.parametrize("page", ["<a " * 200_000, "<div>" * 60_000 + "</p>" * 60_000, "text " * 100_000 + "<!-- open"])
def test_long_broken_pages_take_no_quadratic_time(page):
    begun = time.monotonic()
    html_text.main_text(page)
    assert time.monotonic() - begun < 20


def test_text_behind_the_last_tag():
    assert html_text.main_text("<p>One line.</p>Another <!-- no text") == "One line.\nAnother"
    assert html_text.main_text("<p>One line.</p><script>if (a > b) no()") == "One line."


def test_repeated_and_missing_pages(spark):
    pages = spark.createDataFrame([(1, "u", "<p>Text</p>", "x")] * 2 + [(2, None, None, "x")], "page_id long, url string, html string, text string")
    rows = sorted(tuple(r) for r in html_text.extract_pages(pages).collect())
    assert rows == [(1, "u", "Text", 4)] * 2 + [(2, None, "", 0)]
    assert html_text.extract_pages(pages.where("false")).count() == 0
