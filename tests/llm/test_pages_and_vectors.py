"""Article extraction, vector search and components on small rows built here."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from labourlens.llm import extract, graph, neighbours


def page(title: str, body: str, menu: str) -> str:
    return (
        f'<html><head><title>{title}</title></head><body><ul class="menu"><li>{menu}</ul><div class="main"><p>Daily Gazette since 1990</p>'
        f'<div class="story"><h1>{title}</h1><p>{body}</div></div><div id="comments"><p>first!</p></div><footer>&copy;</footer></body></html>'
    )


def test_template_text_goes_and_slots_stay(spark):
    rows = [(i, "http://News.example/a", page(f"T{i}", f"a{i}&amp;b <b>{i}</b>x<br>y", f"m{i}")) for i in range(40)]
    rows += [(90, None, None), (91, "no url", ""), (92, "http://other.example", page("One", "page", "m")), (93, "http://x.example", "<p>open <i>text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("template", F.lit(1))
    got = {r.page_id: r.text for r in extract.extract_articles(pages).collect()}
    assert got[7] == "T7 a7&b 7x y"
    assert (got[90], got[91], got[93]) == ("", "", "open text")
    assert got[92] == "Daily Gazette since 1990 One page"  # too few pages to know the template
    assert extract.extract_articles(pages.limit(0)).count() == 0


def test_marked_article_without_its_other_parts():
    html = "<nav>n</nav><article><header>h</header><h1>A  b</h1><script>s('</p>')</script><p>c<form>f</form><aside>s</aside></article><p>after"
    assert extract.article_text(html) == "A b c"


def test_article_inside_a_part_named_after_its_sidebar():
    comments = '<div id="comments"><article>first!</article></div>'
    assert extract.article_text(f"<div class='content has-sidebar'><p>menu</p><article>the story</article></div>{comments}") == "the story"
    assert extract.article_text(f"<p>the story</p>{comments}") == "the story"


def test_deeply_nested_pages(spark):
    deep = lambda i: "<div>" * 5000 + f"story {i}" + "</div>" * 5000
    pages = spark.createDataFrame([(f"http://deep.example/{i}", deep(i)) for i in range(4)], "url string, html string")
    assert sorted(r["text"] for r in extract.extract_articles(pages).collect()) == [f"story {i}" for i in range(4)]


def unnamed(i: int, story: str, news: str = "") -> tuple[int, str, str]:
    """A page without telling elements or names; some pages have a block more above the story."""
    extra = "<div><p>Just in</p></div>" if i % 3 == 0 else ""
    html = f"<div><p>Home, Politics, Sport</p></div>{extra}<div><p>{news}</p></div><div><h1>Story {i}</h1><p>{story}</p></div><div><p>Printed in town</p></div>"
    return i, "http://plain.example/", html


def texts(spark, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r["page_id"]: r["text"] for r in extract.extract_articles(pages, **options).collect()}


def test_template_alone_finds_the_article(spark):
    rows = [unnamed(i, f"On day {i} it rained. " * 9) for i in range(30)]
    story = ("On day 4 it rained. " * 9).strip()
    assert texts(spark, rows)[4] == f"Story 4 {story}"
    assert texts(spark, rows, least=31)[4] == f"Home, Politics, Sport Story 4 {story} Printed in town"


def test_article_that_all_pages_of_a_host_share_stays(spark):
    story = "The same story everywhere. " * 9
    rows = [(i, "http://copy.example/", f"<nav>menu {i}</nav><div><h1>One</h1><p>{story}</p></div><div class='ad'>ad {i}</div>") for i in range(30)]
    assert set(texts(spark, rows).values()) == {f"One {story.strip()}"}


def test_part_with_most_of_the_text_is_the_article_whatever_its_name(spark):
    rows = [(i, "http://s.example/", f"<div class='social'><p>{f'Long story {i}. ' * 9}</p></div><div class='social'><p>Follow {i}</p></div>") for i in range(9)]
    assert texts(spark, rows)[5] == ("Long story 5. " * 9).strip()


def test_long_lists_are_aligned(spark):
    line = lambda i, j: f"<li>{f'<b>{i}</b>' if (i * j) % 7 == 1 else ''}row {i} {j}" if j else "<li>Table of rows"
    rows = [(i, "http://list.example/", f"<ul>{''.join(line(i, j) for j in range(10_000))}</ul>") for i in range(4)]
    got = texts(spark, rows)
    assert got[2].startswith("row 2 1 row 2 2") and got[2].endswith("row 2 9999")


def test_alignment_pairs_most_elements():
    tree = lambda html: extract.Tree(extract.Page(html).layout())
    # Elements by page order: the list of the second page follows a paragraph that the first doesn't have.
    matches = extract.align(tree("<ul><li>a<li>b</ul><p>c"), tree("<p>x</p><ul><li>a<li>b<li>c</ul><p>d"))
    assert matches == {0: 0, 2: 1, 3: 2, 4: 3, 6: 4}


def test_other_columns_keep_their_names(spark):
    pages = spark.createDataFrame([("http://a.example", "<p>hi", 1, 2, 3, 4)], "url string, html string, site int, template int, text int, `a.b` int")
    got = extract.extract_articles(pages)
    assert got.columns == ["url", "site", "template", "a.b", "text"]
    assert tuple(got.first()) == ("http://a.example", 1, 2, 4, "hi")


def test_vector_search_with_factor_one_is_exact(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 8)).astype(np.float32)
    vectors[100:400] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=7, factor=1, shard_rows=300).collect()
    got = {}
    for row in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(row.query_id, []).append(row.vec_id)
    exact = vectors.astype(float)
    for query in range(0, 900, 20):
        scores = np.round(exact @ exact[query], 9)
        assert got.pop(query) == [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:7]
    assert not got
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3), (160, 159), (160, 159)]
    got = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 161)}
