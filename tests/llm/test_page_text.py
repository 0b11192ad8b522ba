import html
import re

from viewlens.llm.page_text import extract_pages, main_text, page_texts

# Made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T {0}</title><style>p{{}}</style></head><body>
<header class="top">Site</header><nav><ul><li>Menu</li></ul></nav><div class="cookie-notice">Accept?</div>
<div class='story'><h1>Title {0}</h1><p>First &amp; <b>bo</b>ld<br>line {0} &lt;tag&gt;<p>Second
 \t one<script>var a = "</p>";</script><!-- <p>hidden --><div class="ad box">Buy</div><form>Name <input></form></div>
<aside>More</aside><div id="comments"><p>Nice post {0}</p></div><footer>&copy; 2020</footer></body></html>"""


def test_slot_of_the_template(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i), "old") for i in range(5)]
    rows += [(10, "http://b.example/", "<p>Only <i>this</i></p>x", "old"), (11, None, None, "old"), (12, "", "", "old"),
             (13, "http://a.example/x", "<nav>menu</nav><article>Cut off <b", "old"), (14, "http://a.example/y", "a < b", "old"),
             (15, "http://a.example/z", "<div>" * 3000 + "deep" + "<p>x" * 3000, "old")]
    got = {r.page_id: r for r in extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert len(got) == len(rows)
    for i in range(5):
        assert got[i].text == f"Title {i}\n\nFirst & bold line {i} <tag>\n\nSecond one"
    assert got[10].text == "Only this\n\nx" and got[11].text == "" == got[12].text
    assert got[13].text == "Cut off" and got[14].text == "a < b" and got[15].text.startswith("deep\n\nx\n\nx")
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_names_around_the_article_keep_it():
    article = "<p>The article has more words than what surrounds it.</p>"
    text = "The article has more words than what surrounds it."
    for page in (f'<body class="home no-sidebar"><div>{article}</div></body>', f"<body class='widget'>{article}</body>",
                 f'<h1>T</h1><div class="elementor-widget-container">{article}</div>',
                 f'<body><form id="aspnetForm"><nav>Menu</nav><div>{article}</div></form></body>',
                 f'<div class="widget"><article>{article}</article></div><div class="site-footer">Imprint</div>'):
        assert main_text(page, None).removeprefix("T\n\n") == text
    comments = '<div id="comments"><article class="comment">' + "Long comment. " * 20 + "</article></div>"
    assert main_text(f"<article>{article}</article>{comments}", None) == text
    assert main_text("<nav>Menu</nav>", None) == ""


def test_names_of_parts_inside_the_article():
    # Made up for the test, after names that common site software gives.
    text = "The article has more words than what stands around it, and then some more."
    chrome = ("post-comments comments-area comments-section article-comments cookie-banner-wrapper "
              "cookie-notice cookie-consent-container entry-share post-share-buttons social-links article-social "
              "related-posts post-related newsletter-box inline-newsletter ad-wrapper ad_container ads advertisement "
              "sponsored-links left-sidebar post-navigation main-menu mobile-menu breadcrumb breadcrumbs-container "
              "page-footer entry-footer promo-box footer-widget site-nav popup-inner subscribe-panel")
    own = ("content post-content entry-content no-sidebar has-sidebar comments-open text-widget elementor-widget-text "
           "editor-notice wp-block-group story-body section-inner advance navigate-text menu-free-text ad-free-reading "
           "wp-block-media-text columns is-style-banner with-comments")
    for name in chrome.split():
        assert main_text(f'<article><p>{text}</p><div class="{name}">Part</div></article>', None) == text, name
    for name in own.split():
        assert main_text(f'<article><p>{text}</p><div class="{name}">Part</div></article>', None) == f"{text}\n\nPart", name


def test_articles_keep_what_they_share_and_their_headers(spark):
    page = ("<html><body><div class='top'>Site name</div><article><div><section><div><div><header><h1>Title {0}</h1></header>"
            "</div></div></section></div><div class='lead'>This is part of a series.</div><p>Text {0}</p></article></body></html>")
    long = " ".join(f"class{i}" for i in range(40))
    parts = f"<html><body><div class='{long} a'>Same on all pages</div><div class='{long} b'>Own long text of page {{0}}</div></body></html>"
    rows = [(i, "http://a.example/", page.format(i)) for i in (1, 2)] + [(i, "http://b.example/", parts.format(i)) for i in (3, 4)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        1: "Title 1\n\nThis is part of a series.\n\nText 1", 2: "Title 2\n\nThis is part of a series.\n\nText 2",
        3: "Own long text of page 3", 4: "Own long text of page 4"}


def test_all_slots_of_a_host(spark):
    # Made up for the test: two kinds of pages; those of the second also hold a slot of the first.
    first = ('<html><body><h1>Title {0}</h1><div class="hello">Welcome!</div><div class="intro">Intro {0}</div>'
             '<div class="content"><p>Content {0} is long</p></div></body></html>')
    second = '<html><body><div class="intro">Intro {0}</div><div class="recipe">Recipe {0} is long</div></body></html>'
    rows = [(i, "http://a.example/", (first if i < 4 else second).format(i)) for i in range(7)]
    rows += [(i, "http://copies.example/", f"<html><body><div>Same text</div><p>{i}</body></html>") for i in (7, 8)]
    got = {r.page_id: r.text for r in extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Title {i}\n\nIntro {i}\n\nContent {i} is long" for i in range(4)},
                   **{i: f"Intro {i}\n\nRecipe {i} is long" for i in range(4, 7)},
                   **{i: f"Same text\n\n{i}" for i in (7, 8)}}


def test_unclosed_quotes_stay_fast():
    assert main_text('<a "' * 20000, None) == ""


def test_articles_of_the_crawl(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = page_texts(spark, folder).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search(r"<article>(.*?)(</article>|$)", pages[row.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"</?b>|<br>", " ", part)).split())
                  for part in re.split(r"</?(?:p|h1)>", article)]
        assert row.text == "\n\n".join(b for b in blocks if b)


def test_no_pages(spark):
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
