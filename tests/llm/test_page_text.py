"""Main texts of made-up pages with different layouts."""

import pytest
from pyspark.sql import functions as F

from cabtrail.llm.page_text import main_text, page_texts

STORY = ["A headline", "It began, as such things do, on a Monday.", "Nobody was surprised, least of all the cat."]
COMMENT = "<p>Great read, thanks, really, I mean it, truly, one of the best, if not the best.</p>" * 5


def paragraphs(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p class=lead>{b}</p>" for b in blocks[1:])


@pytest.mark.parametrize("page", [
    "<nav><a href=/>Home</a></nav><article>{}</article><footer>Imprint, terms, jobs</footer>",
    "<div id=top-menu><ul><li><a>Home</a><li><a>News</a></ul></div><div id=content>{}</div><div class='ad'>Buy, now, cheap, shoes</div>",
    "<main><header>{}</header><form>Name, mail, <input><button>Send</button></form></main><aside><p>Read, this, too</p></aside>",
    "<div class=page>{}<div class='cookie-notice'><p>We use cookies, sorry, really.</p></div><section id=comments>" + COMMENT + "</section></div>",
    "<article>{}<section class='article-comments'>" + COMMENT + "</section></article>",
    "<table><tr><td><a>One</a><td>{}<td><a>Two</a></table><script>if (a < b) '</p>'</script><style>p {{}}</style>",
])
def test_articles_without_what_is_around_them(page):
    assert main_text(f"<html><head><title>Site</title></head><body>{page.format(paragraphs(STORY))}</body></html>") == "\n\n".join(STORY)


def test_sections_of_unequal_length_stay_together():
    long, short = "<p>Many words, in a row, fill this part.</p>" * 20, "<p>The end.</p>"
    text = main_text(f"<article><div>{long}</div><div>{short}</div></article>")
    assert text.endswith("\n\nThe end.") and text.count("\n\n") == 20


def test_characters_white_space_and_broken_markup():
    assert main_text("<p>a &lt;b&gt; &amp; &eacute;&#33;\n\t c<br>d<p>e <b>f</b>g<p don't>h") == "a <b> & é! c d\n\ne fg\n\nh"
    assert main_text("<p>kept<!-- never closed <p>lost") == "kept"
    assert main_text("<div class=comments><p>only this</div>") == "only this"
    assert main_text("") == main_text("<nav>menu</nav>") == ""
    assert main_text("<div>" * 30000 + "deep" + "</b>" * 30000) == "deep"


def test_odd_rows(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p>x"), (3, "u", "<p>x"), (None, "u", "<p>" + "word, " * 50000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("older column"))
    found = page_texts(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((r.n_chars, r.text[:1]) for r in found.collect()) == [(0, ""), (0, ""), (1, "x"), (1, "x"), (299999, "w")]
    assert page_texts(pages.limit(0)).count() == 0

