"""Main text of made-up pages, as a reader would copy it."""

from __future__ import annotations

from recruitflow.llm.html_extraction import extract_main_text

WORDS = "Some running text of the article, long enough to count."


def page(body: str) -> str:
    return ("<!DOCTYPE html><html><head><title>No</title><style>p{}</style>"
            "<script>var t='</p>';</script></head><body><nav><ul><li><a href='/'>No menu</a></li></ul></nav>"
            f"<header class=top>No header</header>{body}<footer>&copy; No footer</footer></body></html>")


def test_extracts_articles(spark):
    cases = {
        page(f"<article><h1>Head</h1><p><b>{WORDS}<br><p>A &amp; B&lt;\n\t c</p></article>"):
            f"Head {WORDS} A & B< c",
        page(f"<div class='post-12'><p>{WORDS}</p><!-- no --><p>in<i>li</i>ne</p>"
             "<div class='comments'><p>No comment that is also rather long, really very long indeed.</p></div>"
             "<form><p>No form</p></form></div><aside>No side</aside>"): f"{WORDS} inline",
        page(f"<div class='ad'>No advert</div><main><section><p>{WORDS}</p></section><section><p>Two "
             f"{WORDS}</p></section><section><p>Three {WORDS}</p></section></main>"):
            f"{WORDS} Two {WORDS} Three {WORDS}",
        page(f"<article><p>{WORDS}</p><p>cut")[:-len("<footer>&copy; No footer</footer></body></html>")]
        + "<p clas": f"{WORDS} cut",
        "": "", "<p": "", "plain words": "plain words",
    }
    rows = [(i, f"http://host{i}.example/a", html, "x") for i, html in enumerate(cases)]
    rows += [(90, None, None, None), (91, None, next(iter(cases)), None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, main_text string")
    found = {r.row.page_id: r.main_text for r in extract_main_text(pages).collect()}
    for number, text in enumerate(cases.values()):
        assert found[number] == text
    assert (found[90], found[91]) == ("", next(iter(cases.values())))
    assert extract_main_text(pages.limit(0)).count() == 0


def test_a_host_outvotes_a_page_with_a_long_side_text(spark):
    usual = page(f"<div class='story'><p>{WORDS}</p></div><div class='extra'><p>short</p></div>")
    odd = page(f"<div class='story'><p>Brief.</p></div><div class='extra'><p>{WORDS * 3}</p></div>")
    rows = [(i, "https://news.example/" + str(i), usual) for i in range(5)] + [(9, "https://news.example/9", odd)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    assert {r.row.page_id: r.main_text for r in found.collect()}[9] == "Brief."


def test_wrappers_named_after_a_sidebar_or_comments_keep_their_article(spark):
    comments = f"<div class='comments-area'><article class='comment'><p>{'No comment. ' * 20}</p></article></div>"
    bodies = [f"<div class='content-sidebar-wrap'><main><article><p>{WORDS}</p></article></main></div>",
              f"<div class='sidebar'><main><p>{WORDS}</p></main></div>",
              f"<div class='has-sidebar'><article><p>{WORDS}</p></article><div class='sidebar'>No side</div></div>",
              f"<div class='no-comments'><div class='story'><p>{WORDS}</p></div></div>",
              f"<div class='has-sidebar'><div class='story'><p>{WORDS}</p></div>{comments}</div>",
              f"<div class='story'><p>{WORDS}</p></div>{comments}"]
    rows = [(i, f"http://host{i}.example/a", page(body)) for i, body in enumerate(bodies)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.row.page_id: r.main_text for r in found} == dict.fromkeys(range(len(bodies)), WORDS)


def test_nothing_of_the_article_is_lost(spark):
    long = "A sentence that makes this part far longer than all the rest. " * 15
    cases = {
        f"<div class='page'><h1>Head</h1><div class='body'><p>{WORDS}</p></div></div>": f"Head {WORDS}",
        f"<main><h1>Head</h1><article><p>{WORDS}</p></article></main>": f"Head {WORDS}",
        f"<article><p>Before</p><blockquote>{long}</blockquote><p>After</p></article>": f"Before {long}After",
        f"<div><p>Before</p><blockquote>{long}</blockquote><p>After</p></div>": f"Before {long}After",
        f"<article><p>Before</p><table><tr><td>{long}<td>x</table><p>After</p></article>": f"Before {long}x After",
        f"<article><p>{WORDS}</p><figure><img src=a><figcaption>Caption</figcaption></figure></article>":
            f"{WORDS} Caption",
        f"<article><p>{WORDS}</p><p class='share-price'>Up 3 %</p></article>": f"{WORDS} Up 3 %",
        "<article><p><a href=/a>All of this</a> <a href=/b>is links.</a></p></article>": "All of this is links.",
        f"<p>Two short</p><p>sentences.</p><div class='has-sidebar'><p>{long}</p></div>": f"Two short sentences. {long.strip()}",
        f"<article><div class='header'><h1 class='header'>Head</h1></div><p>{WORDS}</p></article>": f"Head {WORDS}",
        f"<div role='main'><section><p>{WORDS}</p></section><div><p>More</p></div></div>": f"{WORDS} More",
        f"<div class='right-sidebar'><h1>Head</h1><p>{WORDS}</p></div>": f"Head {WORDS}",
        f"<article><p>{WORDS}</p><div class='post-comments'>No</div><div id='related-posts'>No</div>"
        "<ul class='share-buttons'><li>No</ul><div role='navigation'>No</div></article><p>No copyright</p>": WORDS,
    }
    rows = [(i, f"http://host{i}.example/a", page(html)) for i, html in enumerate(cases)]
    rows += rows[:3]
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert len(found) == len(rows)
    texts = {r.row.page_id: r.main_text for r in found}
    for number, (html, text) in enumerate(cases.items()):
        assert texts[number] == text.strip(), html
