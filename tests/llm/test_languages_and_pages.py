"""Cases that a word list or a sample of rows alone would get wrong. All texts and pages are made up."""

import pytest
from pyspark.sql import functions as F

from eventlens.llm.extract import main_text
from eventlens.llm.language import fit_language_filters, identify_language

STORY = [f"Paragraph {i} of a made-up story goes on for a while, " + "and then it goes on for longer still. " * 5 for i in range(5)]
ARTICLE = "".join(f"<p>{p}</p>" for p in STORY)
MENU = "<ul class=menu>" + "<li><a href=x>Home page</a></li>" * 6 + "</ul>"
COMMENTS = "<div class=comments>" + "<p>I liked this story a lot, thank you for writing it all down.</p>" * 30 + "</div>"
LINKS = "<ul>" + "<li><a href=x>Read this other story of ours as well</a></li>" * 8 + "</ul>"


@pytest.mark.parametrize("page", [
    f"<div class='content has-sidebar'>{ARTICLE}</div>{COMMENTS[:200]}</div>",
    f"<form>{MENU}{ARTICLE}{COMMENTS[:600]}</div></form>",
    f"<nav>{MENU}<article>{ARTICLE}</article>",
    f"{MENU}<article>{ARTICLE}</article>{COMMENTS}",
    f"<article>{ARTICLE}{LINKS}</article>{COMMENTS}",
    f"<footer>{'A long notice about the use of this site. ' * 9}</footer><article>{ARTICLE}</article>",
])
def test_the_story_and_nothing_else(page):
    assert main_text(f"<html><body>{page}</body></html>").split("\n") == [p.strip() for p in STORY]


def test_ratio_decides_inside_an_article():
    dense = "<div>" + "<b>up</b> <i>to</i> <b>date</b> " * 12 + "</div>"
    listed = "<div>" + "<a href=x>One of many other stories</a> " * 12 + "</div>"
    page = f"<article>{ARTICLE}<section>{{}}</section></article>"
    assert "up to date" in main_text(page.format(dense))
    assert main_text(page.format(listed)) == main_text(page.format(""))


def test_a_language_of_one_repeated_text_is_learned(spark):
    english = [(f"the weather of day {i} was fine and the people went out to the river", "en") for i in range(300)]
    for text in ("dnes je venku hezky a lide jdou k rece", "tanaan on kaunis ilma ja ihmiset menevat joelle", "i dag er vejret godt og folk gar til aen"):
        labelled = spark.createDataFrame([*english, *[(text, "xx")] * 900], "text string, lang string")
        filters = fit_language_filters(labelled, sample_per_language=60)
        found = identify_language(labelled.withColumn("doc_id", F.monotonically_increasing_id()), filters).groupBy("lang_pred").count()
        assert {r["lang_pred"]: r["count"] for r in found.collect()} == {"en": 300, "xx": 900}
