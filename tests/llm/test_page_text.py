"""Main text of pages made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from dealerlens.llm.page_text import blocks, extract_pages, host_templates, main_text

PAGE = """<!DOCTYPE html><html class="no-nav"><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head>
<body class="has-sidebar"><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="cookie-notice"><p>Accept</p></div>
<div id="sidebar"><p>Side</p></div><div class=ad>Buy</div><article><h1>A &amp; B</h1><p><b>One
  two</b>,<br>three<p>Fo<i>ur</i> &lt;5&nbsp;<form><input>Send</form></article><section class="comments"><article>Nice!</article></section>
<footer>&copy; x</footer>"""


def test_article_only():
    assert main_text(PAGE) == "A & B\n\nOne two, three\n\nFour <5"


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("no markup at all") == "no markup at all"
    assert main_text("<main><p>a</p></main><p>b</p>") == "a"
    assert main_text("<article><p>cut off <foot") == "cut off"
    assert main_text("<p>1 < 2 and 3 > 2</p><script>never closed") == "1 < 2 and 3 > 2"
    assert main_text('<article><p title="a > b">x</p></article>') == "x"
    assert len(main_text("<article>" + "<p>word</p>" * 20000)) == 20000 * 6 - 2


def test_wrappers_and_teasers_take_no_article():
    story = "<p>A story of some length.</p>"
    assert main_text(f'<div class="content has-sidebar"><article>{story}</article><div class="sidebar">Side</div></div>') == "A story of some length."
    assert main_text(f'<div id="page" class="widget no-comments">{story}</div><div class="ad">Buy</div>') == "A story of some length."
    assert main_text(f"<form><div>{story}</div></form><nav>{'Menu ' * 50}</nav>") == "A story of some length."
    assert main_text(f"<div>{story}</div><article>Teaser</article>") == "A story of some length.\n\nTeaser"
    assert main_text(f'<div class="ad">{"Buy this now. " * 9}</div><article>{story}</article>') == "A story of some length."
    assert main_text(f'<article>{story}</article><div class="comments">{"<p>Nice story!</p>" * 9}</div>') == "A story of some length."


def test_text_on_all_pages_of_a_host_is_template(spark):
    def page(k):
        return f"<article><p>Story {k}</p><p>Shared {k % 2}</p><p>Read more on our site</p></article>"

    rows = [(k, f"https://A.example/{k}", page(k), 1) for k in range(40)]
    rows += [(100 + k, f"https://b.example/{k}", page(1), 1) for k in range(40)]  # copies of one page
    rows += [(200, None, page(5), 1), (201, "not a url", None, 1), (202, "https://c.example", page(6), 1)]
    found = {r["page_id"]: r for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, host int")).collect()}
    assert len(found) == len(rows)
    assert found[3]["text"] == "Story 3\n\nShared 1" and found[3]["n_chars"] == 17
    assert found[105]["text"] == "Story 1\n\nShared 1\n\nRead more on our site"
    assert found[200]["text"].endswith("our site") and found[202]["text"].endswith("our site") and found[201]["text"] == ""


def test_pages_without_the_template_leave_it_to_the_others(spark):
    def page(k):
        return f"<div><p>Story {k}</p><p>All rights reserved</p>{'<p>Members only</p>' if k % 4 else ''}</div>"

    rows = [(k, f"https://a.example/{k}", page(k)) for k in range(40)]
    rows += [(50, "https://a.example/null", None), (51, "https://a.example/empty", ""), (52, "https://a.example/gone", "<p>Not found</p>")]
    found = {r["page_id"]: r["text"] for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Story {k}" for k in range(40)} | {50: "", 51: "", 52: "Not found"}


def test_headings_that_recur_in_articles_stay_and_menus_go(spark):
    def page(k):
        return (
            f"<body><div><p>Home</p><p>Shop</p></div><div><h1>Dish {k}</h1><section><h2>Ingredients</h2><ul><li>Salt</li><li>{k} eggs</li></ul></section>"
            f"<div><p>We use your data</p></div><section><h2>Method</h2><p>Stir {k} times.</p></section></div><div><p>Imprint</p></div></body>"
        )

    rows = [(100 * n + k, f"https://n{n}.example/{k}", page(k)) for n in (1, 4, 30) for k in range(n)]
    found = {r["page_id"]: r["text"] for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found.pop(100) == main_text(page(0))  # a single page has no template
    assert found == {i: f"Dish {i % 100}\n\nIngredients\n\nSalt\n\n{i % 100} eggs\n\nMethod\n\nStir {i % 100} times." for i in found}


def test_hosts_of_near_copies_keep_their_articles(spark):
    story = "".join(f"<p>Part {k} of the same story.</p>" for k in range(5))
    rows = [(k, "https://a.example/", f"<article><h1>Story</h1>{story}<p>Copy {k}</p></article>") for k in range(12)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r["text"] == main_text(rows[r["page_id"]][2]) for r in found) and len(found) == 12


def test_templates_equal_those_of_whole_occurrence_vectors(spark):
    rng = random.Random(5)
    rows = []
    for host in range(12):
        for _ in range(rng.choice([1, 3, 4, 6, 20])):
            texts = [f"<p>{t}</p>" for t, share in zip("abcdefgh", [1, 1, 0.9, 0.8, 0.7, 0.6, 0.5, 0.2], strict=True) if rng.random() < share]
            menu = "<div>x</div><div>y</div><div>y</div>" if rng.random() < 0.8 else ""
            rows.append((f"h{host}", menu + "".join(texts) + f"<p>{rng.randrange(30)}</p>"))
    rows += rows[:9] + [("h0", None), ("h1", ""), (None, "<p>a</p>")]
    expected = {}
    for host in {h for h, _ in rows}:
        pages = {tuple(sorted(Counter(b.token for b in blocks(html or "")).items())) for h, html in rows if h == host} - {()}
        classes = defaultdict(set)
        for token in {t for page in pages for t, _ in page}:
            classes[tuple(dict(page).get(token, 0) for page in pages)].add(token)
        for vector, tokens in classes.items():
            covered = sum(times > 0 for times in vector)
            if covered >= 3 and covered > len(pages) / 2 and covered >= len(pages) / 2 + len(pages) ** 0.5 / len(tokens):
                expected.setdefault(host, set()).update(tokens)
    found = host_templates(spark.createDataFrame(rows, "host string, html string")).collect()
    assert {r["host"]: {t % 2**64 for t in r["template"]} for r in found} == expected and len(expected) > 5


def test_no_pages(spark):
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
