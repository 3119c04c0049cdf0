"""Page texts on pages made up for the test."""

import time

from ordersmith.llm import pages


def extracted(spark, htmls):
    rows = [(i, f"https://cook.example/{i}", h, "x") for i, h in enumerate(htmls)]
    df = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    return [r.text for r in pages.extract_pages(df).orderBy("page_id").collect()]


def test_frames_inside_an_article_go_and_its_headings_stay(spark):
    recipe = (
        "<body><article><h1>Dish {0}</h1><div class='ad'>Buy pans {0}</div><h2>Ingredients</h2><p>{0} onions and salt</p>"
        "<div class='cookie-notice'>We store {0} cookies</div><h2 id='cookies'>Method</h2><p>Fry them for {0} minutes.</p>"
        "<section id='related-work'>See dish {0}b.</section><form>Your vote {0}</form>"
        "<div class='comments'><p>Reader {0} likes this very, very much and says so at great length, again and again.</p></div>"
        "</article></body>"
    )
    got = extracted(spark, [recipe.format(i) for i in range(12)])
    assert got == [
        f"Dish {i}\nIngredients\n{i} onions and salt\nMethod\nFry them for {i} minutes.\nSee dish {i}b." for i in range(12)
    ]


def test_a_deeply_nested_page_takes_seconds(spark):
    start = time.process_time()
    deep = "<div>" * 50_000 + "inner<script>no text</script>" + "</div>" * 50_000 + "<p>after</p>"
    assert pages.main_text(pages.Page(deep)) == "inner\nafter"
    assert pages.main_text(pages.Page("<div>x" * 50_000)).count("x") == 50_000
    assert time.process_time() - start < 30
