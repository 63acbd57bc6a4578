"""Main text of invented pages, in several templates."""

from __future__ import annotations

from ledgerflow.llm.page_text import align, blocks, expression, extract_text, flat, nested, page_wrapper

ARTICLE = ("<!DOCTYPE html><html><head><title>T {0}</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
           "<nav><ul><li><a href='/a'>Menu {0}</a></li><li><a>b</a></li></ul></nav><!-- ad --><div class='ad'>Buy {0}</div>"
           "<article><h1>Title&nbsp;{0} &amp; more</h1><p><b>Lead {0}<br><p>Second\n  part {0}</p><p>Under one licence.</p>"
           "<div class='comments'><p>First! {0}</p></div></article><footer>&copy; me {0}</footer></body></html>")
PLAIN = ("<body><div id=top class='site-header'>Site name</div><div class='wrap'><div class='content'><h2>Head {0}</h2>"
         "<div>Text {0} with a <a href=x>link</a>. A long enough sentence of the article itself.</div>"
         "<p>More {0}, and some more words here.</p></div><div class='side-bar sidebar'>Others {0}</div></div>"
         "<div>All rights reserved by the owner</div><form>Name <input></form><div class='cookie-notice'>Cookies {0}</div>")


def test_templates(spark):
    pages = [(i, f"https://a.org/{i}", ARTICLE.format(i)) for i in range(8)]
    pages += [(10 + i, f"http://b.org/{i}", PLAIN.format(i)) for i in range(8)]
    pages += [(20, None, None), (21, "x", ""), (22, "http://c.org", "just text &lt;b&gt;"), (23, "http://c.org/", "<p>open <"),
              (0, "https://a.org/0", ARTICLE.format(0)), (None, "https://a.org/9", "<article><p>é&#233;</article>")]
    rows = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)).collect()
    assert len(rows) == len(pages)
    text = {r.page_id: r.text for r in rows}
    for i in range(8):
        assert text[i] == f"Title {i} & more\n\nLead {i}\n\nSecond part {i}\n\nUnder one licence."
        assert text[10 + i] == (f"Head {i}\n\nText {i} with a link. A long enough sentence of the article itself.\n\n"
                                f"More {i}, and some more words here.")
    assert (text[20], text[21], text[22], text[23], text[None]) == ("", "", "just text <b>", "open <", "éé")
    assert all(r.n_chars == len(r.text) for r in rows)


def test_long_texts_that_begin_alike_are_no_template(spark):
    same = "This report begins with the same words on each page. " * 6
    pages = [(i, f"http://d.org/{i}", f"<body><div class=content><p>{same}It ends with {i}.</p></div><div>{same}</div></body>")
             for i in range(8)]
    rows = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {i: f"{same}It ends with {i}." for i in range(8)}


def test_wrapper_is_a_union_free_expression():
    one = "<div><h1>A</h1><p>x</p><p>y</p><i>Same</i></div>"
    two = "<div><h1>B</h1><ul><li>1</li></ul><p>z</p></div>"
    wrapper = align(page_wrapper(blocks(one)), page_wrapper(blocks(two)))
    assert expression(wrapper) == ('<div><h1>#PCDATA</h1>(<ul><li>"1"</li></ul>)?(<p>#PCDATA</p>)+("Same")?</div>')


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def texts(spark, page: str) -> dict[int, str]:
    """Main text of eight pages of one template."""
    pages = [(i, f"http://e.org/{i}", page.format(i)) for i in range(8)]
    return {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}


STORY = "Story {0} is told in this sentence, which is long enough for an article. And so is the next one of story {0}."


def test_names_alone_remove_no_article(spark):
    for page in (
            "<div class='content-sidebar-wrap'><main><h1>T {0}</h1><p>" + STORY + "</p></main><div class=sidebar>Other {0}</div></div>",
            "<div class='has-sidebar'><article><h1>T {0}</h1><p>" + STORY + "</p></article></div><div class=comments>" + STORY * 3 + "</div>",
            "<article><div class='elementor-widget elementor-widget-heading'><h1>T {0}</h1></div><div class='elementor-widget'>"
            + STORY + "</div><div class='elementor-widget elementor-widget-comments'>First {0}</div></article>"):
        assert texts(spark, page) == {i: f"T {i}\n\n{STORY.format(i)}" for i in range(8)}


def test_title_and_lead_beside_the_longest_part(spark):
    page = "<div class=post><h1>Title {0}</h1><p>Lead {0}</p><div class=entry><p>" + STORY * 5 + "</p></div></div>"
    assert texts(spark, page) == {i: f"Title {i}\n\nLead {i}\n\n{(STORY * 5).format(i)}" for i in range(8)}


def test_texts_that_articles_share_stay(spark):
    page = ("<div>Site name</div><div class=post><h1>Dish {0}</h1><h2>Ingredients</h2><p>" + STORY + "</p><h2>Summary</h2>"
            "<ul><li>End {0}</li></ul><p>Enjoy!</p></div><div>All rights reserved</div>")
    assert texts(spark, page) == {
        i: f"Dish {i}\n\nIngredients\n\n{STORY.format(i)}\n\nSummary\n\nEnd {i}\n\nEnjoy!" for i in range(8)}
    assert set(texts(spark, "<nav>Menu</nav><div class=post><h1>Same</h1><p>One article.</p></div>").values()) == {"Same\n\nOne article."}


def test_deeply_nested_pages(spark):
    deep = 10_000
    page = "<body><h1>Head {0}</h1>" + "<div>" * deep + "<article><p>" + STORY + "</p></article>" + "</div>" * deep
    assert texts(spark, page) == {i: STORY.format(i) for i in range(8)}
    plain = "<div class=a>" * deep + STORY
    assert texts(spark, plain) == {i: STORY.format(i) for i in range(8)}


def test_numbered_elements_align():
    def page(i):
        return f"<div id='post-{i}' class='post css-{i}x{i}y entry{i}'><h1>T {i}</h1><div id=p{i}-body><p>{i}</p></div></div><div class=ad{i}>x</div>"
    wrapper = page_wrapper(blocks(page(0)))
    for i in range(1, 50):
        wrapper = align(wrapper, page_wrapper(blocks(page(i))))
    assert expression(wrapper) == ('<div.post.post.css.entry><h1>#PCDATA</h1><div.p-body><p>#PCDATA</p></div.p-body>'
                                   '</div.post.post.css.entry><div.ad>"x"</div.ad>')
    assert nested(flat(wrapper)) == wrapper
