"""Main text of made-up pages of many layouts."""

from __future__ import annotations

import pytest

from tessera.llm import page_text

STORY = "<p>" + "The story goes on. " * 8 + "</p>"
TEXT = ("The story goes on. " * 8).strip()


@pytest.mark.parametrize("page, text", [
    ("<article><h1>A</h1><button-group>x</button-group><p>b</p></article>", "A\n\nx\n\nb"),
    ("<article><p>a</p><svg/><p>b<svg viewBox='0 0 1 1'><title>t</title></svg>c</p></article>", "a\n\nbc"),
    ("<article><p>a<button>Buy</button></p><select><option>x</select><p>b<canvas><p>c</article>", "a\n\nb\n\nc"),
    (f"<main>{STORY}</main><article><p>A teaser</p></article>", TEXT),
    (f"<main>{STORY}<article><p>A teaser</p></article></main>", TEXT),
    ('<article><p>a</p><div class="share-price">Rose 3%</div></article>', "a\n\nRose 3%"),
    ('<article><p>a</p><div class="share-buttons big">Send</div><ul class="nav-list"><li>n</ul></article>', "a"),
    ('<article><p>a</p><section id="comments"><h2>2 comments</h2><p>me too</p></section></article>', "a"),
    ('<article><p>a</p><article class="comment"><p>me too</p></article></article>', "a"),
    ('<article><h2 id="related-work">Related</h2><section id="social-policy"><p>b</p></section></article>', "Related\n\nb"),
    ("<article><p>a</p><script>'</p>'</script ><textarea><p>t</textarea><p>b<script>x", "a\n\nb"),
    ("&lt;b&gt; alone", "<b> alone"),
    ("", ""), (None, ""),
])
def test_articles_are_whole_and_alone(page, text):
    assert page_text.main_text(page, "article") == text


def test_places_of_slots():
    wrapper = "<body> (<nav!> (<li!> # </li!>)+ </nav!>)? <article> (<p> # </p>)+? # </article> </body>"
    assert page_text.places_of(wrapper) == ["body/nav!/li!", "body/article/p", "body/article"]
    assert page_text.region_of(wrapper) == "article"
    assert page_text.region_of("<body> # <main> # </main> </body>", {"body": 10, "body/main": 900}) == "main"


def test_slots_that_never_change_are_furniture(spark, monkeypatch):
    """Plain elements without telling names: only the pages of the host together show what is main text."""
    monkeypatch.setattr(page_text, "STREAMS", 3)
    page = "<body><div><b>All rights reserved</b></div>%s<table><tr><td>%s</table></body>"
    rows = [(k, f"http://H.example/{k}", page % (f"<p>Text {k}</p>" * (k % 5 + 1), "<hr>" * k)) for k in range(12)]
    rows += [(50, "http://other.example/", page % ("<p>Text</p>", "")), (51, None, None), (51, None, None), (52, "x", "")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_texts(table).collect()}
    assert got == {k: "\n\n".join([f"Text {k}"] * (k % 5 + 1)) for k in range(12)} | {
        50: "All rights reserved\n\nText", 51: "", 52: ""
    }
    assert page_text.extract_texts(table.limit(0)).count() == 0
