"""Main texts of pages made up for the test, with and without markup that names their parts."""

import random
from collections import Counter

import pytest

from regmarket.llm import webpages


@pytest.mark.parametrize("html,text", [
    ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<body><nav>menu</nav><article><h1>A</h1><p>b<b>c</b>\n  d&nbsp;e<br>f<p>g</article><footer>x</footer>", "A bc d e f g"),
    ("<article><p><b>One.<br><p>Two.</p><p>Three</p></article><div>after</div>", "One. Two. Three"),
    ('<div class="ad">buy</div><p>text</p><div id="comments"><p>first!</p></div><form>mail</form>', "text"),
    ('<script>if (a < b) "</p>"</script><p>x<!-- no <p> -->y</p><style>p{}</style>', "xy"),
    ("<article><header><h1>T</h1></header>a<aside>no</aside><section class='reader-comments'>c</section></article>", "T a"),
    ("<ul><li>a<li>b</ul><table><tr><td>1<td>2</table>", "a b 1 2"),
    ("<p title='a > b'>quoted</p> 1 < 2 &lt;b&gt;", "quoted 1 < 2 <b>"),
    ("<main><p>m</p></main><p>outside</p>", "m"), ("<p>" * 3000 + "deep", "deep"), ("<div>" * 3000 + "deep", "deep"),
    ("<article class='article comment-count'>kept</article>", "kept"), ("</p></div>a<b", "a<b"),
    ("<p>cut off<a href='x", "cut off"), ("<p>cut off</di", "cut off"), ("<p>cut off<!-- no", "cut off"),
    ("<span>" * 50_000 + "deep", "deep"), ("<font>x" * 20_000 + "</p>" * 20_000, "x" * 20_000), ("<a b='" * 30_000, ""),
    ("<div class='content-sidebar-wrap'><article>kept</article></div><div>x</div>", "kept"),
    ("<div class='has-sidebar'><p>kept</p></div>", "kept"), ("<div class='elementor-widget widget'><p>kept</p></div>", "kept"),
    ("<form id='page'><div class='sidebar'><main>kept</main></div></form>", "kept"),
    ("<div class='sidebar'><article>teaser</article></div><div>the text itself</div>", "the text itself"),
    ("<div id='comments'><article class='comment-body'>a long answer</article></div><p>text</p>", "text"),
    ("<article>" * 20_000 + "deep", "deep"),
    ("<article><h2>A</h2>one</article><p>between</p><article><h2>B</h2>two, longer</article>", "A one B two, longer"),
    ("<article>text</article><article class='teaser'>a longer teaser</article><article class='comment'>first!</article>", "text"),
])
def test_main_text(html, text):
    assert webpages.main_text(html, set()) == text


def test_elements_that_a_site_repeats_are_deleted(spark, prose):
    rows, texts = [], {}
    for n in range(40):
        body = f"{prose(20, seed=n)} {prose(15, seed=100 + n)}"
        first, second = body[:60].strip(), body[60:].strip()
        texts[n] = f"{first} {second}"
        site = n % 2
        frame = f"<div><p>Welcome to site {site}</p><span>Enjoy</span></div>"
        rows.append((n, f"http://host{site}.test/{n}?q", f"<body>{frame}<div><p>{first}</p><p>{second}</p></div><div>All rights {site}</div>", "x"))
    shared = "<article><p>One article</p><div>in parts</div></article>"
    rows += [(100 + n, f"https://copies.test/{n}", f"<p>{n}</p>{shared}", "x") for n in range(20)]
    rows += [(200, None, None, "x"), (201, "nonsense", "", "x"), (202, None, "<p>a</p>", "x"), (202, None, "<p>a</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = [(row.page_id, row.text) for row in webpages.extracted(pages).collect()]
    expected = list(texts.items()) + [(100 + n, "One article in parts") for n in range(20)]
    assert sorted(got) == sorted(expected + [(200, ""), (201, ""), (202, "a"), (202, "a")])
    assert webpages.extracted(pages).columns == ["page_id", "url", "host", "text"]
    assert webpages.extracted(pages.limit(0)).count() == 0


@pytest.mark.parametrize("tag", ["article", "section"])
def test_what_near_copies_share_is_kept(spark, prose, tag):
    def page(n, headline, body):
        return n, f"http://news.test/{n}", f"<{tag}><h1>{headline}</h1>{body}</{tag}>"
    one = f"<div><p>{prose(40, seed=1)}</p></div>"
    several = "".join(f"<div><p>{prose(25, seed=n)}</p></div>" for n in (2, 3, 4))
    rows = [page(n, prose(5, seed=10 + n), one if n < 10 else several) for n in range(20)]
    rows += [page(n, prose(5, seed=10 + n), f"<div>{prose(40, seed=100 + n)}</div><div>Read on at news.test</div>") for n in range(20, 30)]
    got = dict(webpages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    assert got == {n: webpages.main_text(html, set()).removesuffix(" Read on at news.test") for n, _, html in rows}


def test_repeated_paragraphs_inside_articles_are_deleted(spark, prose):
    rows = [(n, f"http://news.test/{n}", f"<article><p>{prose(30, seed=n)}</p><p>Subscribe to our newsletter</p>"
             f"<table><tr><td>Size {n}<td>Yes<td>Write to us about this</table></article>") for n in range(9)]
    got = webpages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect()
    assert dict(got) == {n: f"{prose(30, seed=n)} Size {n} Yes" for n in range(9)}


def test_templates_of_a_part_of_a_large_host_are_deleted(spark, prose):
    def page(n):
        folder, extra = ("help/", "<p>Ask our help desk</p>") if n < 5 else ("", "<p>Posted by the editors</p>") if n < 30 else ("", "")
        return n, f"http://large.test/{folder}{n}", f"<article><p>{prose(30, seed=n)}</p>{extra}</article>"
    pages = spark.createDataFrame(map(page, range(400)), "page_id long, url string, html string")
    assert dict(webpages.extracted(pages).select("page_id", "text").collect()) == {n: prose(30, seed=n) for n in range(400)}


def test_recipes_keep_what_they_have_in_common(spark, prose):
    """Made-up recipes of one host: equal headings and items stay, and so does a closing paragraph of a few."""
    def page(n):
        end = "<p>This recipe comes from a reader of ours</p>" if n < 3 else ""
        return n, f"http://cook.test/{n}", (f"<nav>all recipes</nav><article><h1>{prose(3, seed=n)}</h1><h2>Ingredients</h2><ul><li>2 eggs<li>"
                                            f"{prose(4, seed=50 + n)}</ul><h2>Method</h2><p>{prose(30, seed=90 + n)}</p>{end}</article>")
    rows = [page(n) for n in range(12)]
    got = dict(webpages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    assert got == {n: webpages.main_text(html, set()) for n, _, html in rows}
    assert all("Ingredients 2 eggs" in text and " Method " in text for text in got.values())


def test_templates_equal_a_plain_count(spark):
    """Pages of a made-up host without articles, whose blocks recur at random, against counting in Python."""
    rng = random.Random(8)
    blocks = {n: [f"block {k} with some text" for k in range(30) if rng.random() < (0.02, 0.1, 0.6)[k % 3]] for n in range(80)}
    rows = [(n, f"http://plain.test/{n}", f"<div><p>{'own text ' * 20}{n}</p>" + "".join(f"<p>{one}</p>" for one in some) + "</div>")
            for n, some in blocks.items()]
    times = Counter(one for some in blocks.values() for one in some)
    repeated = {one for one, count in times.items() if count >= webpages.ENOUGH_PAGES or count >= max(webpages.MIN_PAGES, 0.1 * len(rows))}
    got = dict(webpages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    assert 0 < len(repeated) < len(times)
    assert got == {n: " ".join([f"{'own text ' * 20}{n}", *[one for one in some if one not in repeated]]) for n, some in blocks.items()}
