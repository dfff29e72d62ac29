"""Page texts, shards and neighbours on small tables with known answers."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesprep.llm import neighbours, pages, sharding
from salesprep.llm.common import saved


def test_site_template_goes_and_prose_stays(spark):
    """Invented pages: the box differs from page to page in nothing, the article does."""
    page = (
        "<title>t</title><div class='cookie-bar'>ok?</div><div>All rights <b>reserved</b></div>"
        "<div><p>Text {0} &amp; more<br>text<p>again {0}</div><script>'<p>no</p>'</script><footer>end"
    )
    rows = [(i, f"https://A.example/{i}", page.format(i)) for i in range(6)]
    rows += [(7, "https://b.example/", page.format(7)), (8, None, None), (9, "x", ""), (9, "x", "")]
    article = "<nav>menu</nav><article><h1>Head</h1><p>Same words</p><ul><li>one<li>two</ul></article><p>outside"
    rows += [(20 + i, "http://c.example/x", article) for i in range(8)]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = sorted((r.page_id, r.text) for r in got)
    want = [(i, f"Text {i} & more text\n\nagain {i}") for i in range(6)]
    want += [(7, "All rights reserved\n\nText 7 & more text\n\nagain 7"), (8, ""), (9, ""), (9, "")]
    assert texts == want + [(20 + i, "Head\n\nSame words\n\none\n\ntwo") for i in range(8)]


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<a href='/'>", "<body>", ""])
def test_a_head_may_lack_its_end_tag(start):
    page = f"<html><head><meta charset=utf-8><title>t</title><style>p {{}}</style>\n{start}The text"
    assert pages.Page(page).text() == "The text"


def test_names_leave_out_whole_menus_only():
    """Invented pages: a word within a class name says little, and the article stays in any box."""
    story = "<p>" + "A long story. " * 9 + "</p>"
    text = pages.Page(story).text()
    for kept in (
        "<article class='post category-social'>{}</article>",
        "<article class='sponsored'>{}</article>",
        "<div class='elementor-widget-container'>{}</div>",
        "<div class='widget'><div><article>{}</article></div></div>",
        "<div class='page with-sidebar'>{}</div>",
    ):
        assert pages.Page(kept.format(story)).text() == text
    assert pages.Page(f"<h2 id='related-work'>Related</h2>{story}").text() == f"Related\n\n{text}"
    comments = "<div id='comments-area'><ol><li><article class='comment'>So true</article></ol></div>"
    for box in (comments, "<ul class='menu'><li>Home</ul>", "<div class='ad-slot-3'>Buy</div>", "<div role=navigation>Up</div>"):
        assert pages.Page(f"<div>{story}</div>{box}").text() == text


def test_a_form_around_the_page_keeps_its_story():
    """Invented pages, the first as sites have it that put each page into one form."""
    story, login = "<p>" + "A long story. " * 9 + "</p>", "<form><p>Name</p><input><button>Log in</button></form>"
    text = pages.Page(story).text()
    assert pages.Page(f"<body><form id=page><nav>Home</nav>{story}<button>Go</button></form>").text() == text
    assert pages.Page(f"<body>{story}{login}").text() == text
    assert pages.Page(f"<body>{story}<section id='reader-comments'><p>So true, all of it</p></section>").text() == text


def test_template_is_what_a_good_part_of_a_site_shares(spark):
    """Invented pages: a few of many share a box, and all share a menu, a notice and a heading."""
    menu = "<div><ul><li><a href=/>Home</a><li><a href=/b>Blog</a></ul></div><div>All rights reserved</div>"
    page = menu + "<section><h2>Ingredients</h2></section><p>Text {}</p>{}"
    rows = [(i, "https://a.example/", page.format(i, "<div>See part two</div>" if i < 6 else "")) for i in range(60)]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = {i: f"Ingredients\n\nText {i}" + "\n\nSee part two" * (i < 6) for i in range(60)}
    assert {r.page_id: r.text for r in got} == want


@pytest.mark.parametrize("most_parts", [pages.BROADCAST_PARTS, 0])
def test_counts_alone_find_menus_and_footers(spark, monkeypatch, most_parts):
    """Invented pages without telling names, whose menus, boxes and footers all differ in their words."""
    monkeypatch.setattr(pages, "BROADCAST_PARTS", most_parts)
    story = "<h1>Head {0}</h1><div class=intro>Intro {0}</div><p>" + "The story of {0}. " * 9 + "</p>"
    rows = []
    for i in range(12):
        menu = "".join(f"<li><a href=/{n}>Topic {i} {n}</a>" for n in range(2 + i % 3))
        page = f"<nav><ul>{menu}</ul></nav><div class=x{i}>Buy {i}</div>{story.format(i)}<footer>Page {i} of us</footer>"
        rows.append((i, "https://a.example/", page))
        rows.append((100 + i, "https://b.example/", f"<h1>Saying</h1><div class=x>A short saying, number {i}</div>"))
        rows.append((200 + i, "https://c.example/", f"<div class=x><ul>{menu}</ul></div>"))
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))
    got = {r.page_id: r.text for r in pages.main_text(table, by_name=False).collect()}
    for i in range(12):
        assert got[i] == pages.Page(story.format(i)).text()
        assert got[100 + i] == f"Saying\n\nA short saying, number {i}"
        assert got[200 + i].startswith(f"Topic {i} 0")


def test_many_open_elements_take_little_time():
    """Invented page with thousands of tags that never end, and a very long text."""
    text = pages.Page("<p>" + "<span>a<hr>" * 5000 + "<p>" + "word " * 400_000).text()
    assert text.startswith("a\n\na") and text.count("word") == 400_000


def test_a_story_outside_articles_stays():
    """Invented page: many teasers together are longer than the story, none of them alone."""
    teasers = "".join(f"<article><h3>Next {i}</h3><p>Read this too</p></article>" for i in range(20))
    text = pages.Page("<div><p>" + "The story. " * 20 + f"</p></div>{teasers}").text()
    assert text.startswith("The story. The story.") and text.endswith("Next 19\n\nRead this too")
    assert pages.Page("<p>Up</p><article><p>The story</p></article>").text() == "The story"


def test_shards_are_even_and_keep_groups(spark):
    draw = random.Random(1)
    rows = [(i, draw.randint(1, 3000), f"own {i}") for i in range(3000)]
    rows += [(10_000 + i, 500, f"group {i % 40}") for i in range(400)]
    rows += [(20_000 + i, 900, "most") for i in range(3000)]  # more than three shards hold
    docs = saved(spark.createDataFrame(rows, "doc_id long, size long, link string").withColumn("shard", F.lit(99)))
    got = sharding.shard_documents(docs, "doc_id", "size", ["link"]).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and len(sizes) == 8 and sizes.max() < 1.01 * sizes.min()
    assert all(sorted(own) == list(range(len(own))) for _, own in got.groupby("shard")["slot"])
    spread = got[got["link"].str.startswith("group")].groupby("link")["shard"].nunique()
    assert (spread == 1).mean() > 0.9
    assert sharding.shard_documents(saved(docs.limit(0)), "doc_id", "size", ["link"]).count() == 0


@pytest.mark.parametrize("n_groups", [150, 4000])
def test_groups_stay_whole_where_they_fill_the_shards(spark, n_groups):
    draw = random.Random(n_groups)
    sizes = [draw.randint(100, 3000) for _ in range(n_groups)]
    rows = [(3 * i + n, size, f"group {i}") for i, size in enumerate(sizes) for n in range(3)]
    rows += [(100_000 + i, sum(sizes) // 10_000, f"own {i}") for i in range(300)]  # one part in a hundred
    docs = saved(spark.createDataFrame(rows, "doc_id long, size long, link string"))
    got = sharding.shard_documents(docs, "doc_id", "size", ["link"]).toPandas()
    loads = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and len(loads) == 8 and loads.max() < 1.01 * loads.min()
    spread = got.groupby("link")["shard"].nunique()
    assert (spread > 1).sum() <= (7 if n_groups == 150 else 0)  # the last large ones may find no room


def test_no_division_cuts_fewer_links(spark):
    """Small groups with missing and repeated ids, against every even division of them."""
    groups = [3, 3, 2, 2, 1, 1]
    rows = [(None if g == 1 else g, 10, f"group {g}") for g, n in enumerate(groups) for _ in range(n)]
    docs = saved(spark.createDataFrame(rows, "doc_id long, size long, link string"))
    got = [(r.link, r.shard) for r in sharding.shard_documents(docs, "doc_id", "size", ["link"], shards=2).collect()]

    def cut(places: list[tuple[str, int]]) -> int:
        return sum(a[0] == b[0] and a[1] != b[1] for a, b in combinations(places, 2))

    links = sorted(link for link, _ in got)
    halves = combinations(range(len(rows)), len(rows) // 2)
    best = min(cut([(link, int(i in half)) for i, link in enumerate(links)]) for half in map(set, halves))
    assert len(got) == len(rows) and sum(shard for _, shard in got) == len(rows) // 2 and cut(got) == best


def test_propagation_alone_brings_groups_together(spark):
    """Groups scattered over full shards: nearly all meet, and no shard outgrows its quota."""
    rows = [(g, s, 10 + g % 7) for g in range(6000) for s in {g % 4, g * 7 // 5 % 4, g // 3 % 4}]
    cells = spark.createDataFrame(rows, "__link long, shard int, bytes long")
    quota = sum(size for _, _, size in rows) / 4
    got = sharding._propagated(cells, [0.0] * 4, quota).toPandas()
    assert got["bytes"].sum() == 4 * quota
    assert got.groupby("shard")["bytes"].sum().max() < 1.01 * max(quota, cells.groupBy("shard").sum("bytes").toPandas().iloc[:, 1].max())
    assert (got.groupby("__link").size() == 1).mean() > 0.9


def test_full_shards_let_documents_change_places():
    """A circle of moves between full shards is granted, a move that leaves no room is not."""
    wishes = pd.DataFrame([(0, 1, 3, 5), (1, 2, 3, 5), (2, 0, 9, 5)], columns=["shard", "wish", "turn", "bytes"])
    circle = {(i, j): turns for i, j, turns in sharding._let_through(wishes, np.array([10.0, 10, 10]), 10)}
    assert circle[0, 1] > 3 and circle[1, 2] > 3 and circle[2, 0] > 9
    alone = sharding._let_through(wishes[:1], np.array([10.0, 10, 10]), 10)
    assert alone == []


@pytest.mark.parametrize("slice_rows", [neighbours.SLICE, 7])
def test_neighbours_against_all_rows(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(neighbours, "SLICE", slice_rows)
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(1500, 8)).round(1)
    vectors[100:160] = vectors[100]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [None] * 8), (2080, [1.0])]
    again = rows[:90] * 2  # queries and neighbours that stand three times
    table = spark.createDataFrame(rows + odd + again, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    assert set(got["query_id"]) == set(range(0, 1500, 20))
    assert len(got) == 750 and not got.duplicated(["query_id", "vec_id"]).any()
    found = 0
    for query, own in got.groupby("query_id"):
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        assert own.sort_values("rank")["score"].tolist() == away[own.sort_values("rank")["vec_id"]].tolist()
        away[query] = np.inf
        found += len(set(own["vec_id"]) & set(np.lexsort((np.arange(1500), away))[:10]))
    assert found >= 0.9 * 10 * got["query_id"].nunique()
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("scale", [1.0, 1e-3, 1e160])
def test_distances_of_a_slice_are_exact(scale):
    """Far from the origin, with equal vectors, a repeated id and squares that overflow."""
    vectors = (np.random.default_rng(8).integers(0, 4, size=(600, 3)) + 1000.0) * scale
    rows = pd.DataFrame({"id": np.arange(600) // 2 * 2, "vector": list(vectors)})
    asked = rows[:300:2].rename(columns={"id": "query"})
    got = neighbours._nearest(asked, rows, 10)
    with np.errstate(over="ignore"):
        for query, vector in zip(asked["query"], asked["vector"], strict=True):
            others = {(float(np.sqrt(((v - vector) ** 2).sum())), i, tuple(v)) for i, v in zip(rows["id"], vectors, strict=True) if i != query}
            want = [(i, away) for away, i, _ in sorted(others)[:10] if away < np.inf]
            own = got[got["query"] == query]
            assert list(zip(own["id"], own["score"], strict=True)) == want


def test_a_query_visits_enough_leaves_for_all_its_neighbours():
    tree = neighbours.Tree(np.random.default_rng(5).normal(size=(2000, 4)))
    sizes = {leaf: leaf % 3 for leaf in range(tree.leaves)}  # hardly any rows, some leaves without
    leaves = tree.visited(np.zeros(4), 2, 11, sizes)
    assert 11 <= sum(sizes[leaf] for leaf in leaves) <= 12
    assert len(tree.visited(np.zeros(4), 2, 11, {leaf: 50 for leaf in range(tree.leaves)})) == 2
    assert len(tree.visited(np.zeros(4), 2, 11, {0: 1})) == tree.leaves
