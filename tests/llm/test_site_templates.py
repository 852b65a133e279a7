"""Tests that site templates and marked boilerplate are removed and article text is preserved.

All pages are synthetic.
"""

import html
import re
from collections import Counter

from catchment.llm.queries import page_main_texts, read_table
from catchment.llm.site_templates import extract_main_text
from catchment.sources.tables import create_small_dataframe
from tests.llm.corpus import TextGenerator, collect_sorted


def collect_main_text(spark, pages):
    rows = ((page_id, *page) for page_id, page in enumerate(pages))
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    )
    return collect_sorted(extract_main_text(pages_df), "text", key="page_id")


def test_removes_unmarked_template_only_on_host_where_it_recurs(spark):
    articles = [TextGenerator(seed).text(30) for seed in range(6)]
    template = '<div id="t{}"><div>Open <b>daily</b></div></div><div><p>{}</div><div>Since 1999</div>'
    urls = [
        "http://A.test/1",
        "https://a.test/2",
        "http://a.test/3",
        "http://b.test/",
        None,
        "x",
    ]
    pages = [
        (url, template.format(n, article))
        for n, (url, article) in enumerate(zip(urls, articles))
    ]
    full_texts = [f"Open daily {article} Since 1999" for article in articles]
    assert collect_main_text(spark, pages) == articles[:3] + full_texts[3:]


def test_keeps_quotations_and_duplicate_articles_but_removes_sitewide_boilerplate(
    spark,
):
    articles = [TextGenerator(seed).text(20) for seed in range(10)]
    articles = [f"{article}<p>A famous line." for article in articles[:4]] + articles[
        4:
    ]
    articles += articles[-1:] * 30
    pages = [
        ("http://a.test/", f"<article><p>{article}<p>Tell a friend")
        for article in articles
    ]
    assert collect_main_text(spark, pages) == [
        article.replace("<p>", " ") for article in articles
    ]


def test_removes_section_boilerplate_only_within_that_section(spark):
    articles = [TextGenerator(seed).text(20) for seed in range(41)]
    urls = [f"http://a.test/{'fr' if n < 10 else 'en'}/{n}" for n in range(40)]
    urls.append("http://b.test/fr/1")
    ids_with_boilerplate = {*range(11), 40}
    bodies = [
        article + "<p>Abonnez-vous" * (n in ids_with_boilerplate)
        for n, article in enumerate(articles)
    ]
    pages = [(url, f"<article><p>{body}") for url, body in zip(urls, bodies)]
    full_texts = [body.replace("<p>", " ") for body in bodies]
    assert collect_main_text(spark, pages) == articles[:10] + full_texts[10:]


def test_single_pages_and_malformed_markup(spark):
    cases = {
        "<title>T</title><style>p{}</style><SCRIPT>s='</p><p>x'</SCRIPT ><p>a<!-- <p>b -->c": "ac",
        "<p> a \n b&amp;c&#233;&lt;i&gt;</p><p></p><p>d<br>e<b>f</b> 1 < 2": "a b&cé<i> d ef 1 < 2",
        '<p title="a>b">text</p></div></p>more<p class="': "text more",
        "<header>Site</header><nav>x</nav><main><header><h1>T</h1></header>y</main>z": "T y",
        '<article>a<span class="ad">b<span>c</span>d</span><form>e</form>f</article>g': "a f",
        '<article>a</article><div id="comments"><article>b</article></div>': "a",
        '<div class="has-sidebar"><h1>T</h1><p class="sidebar">s</p><aside>t</aside></div>': "T",
        '<ul><li><a href="/">Home</a><li class="ad">x<li>y <a>z</a></ul><p hidden>h': "y z",
        '<p class="cookieBanner">x<p><a>Home</a> | <a>About</a><div>y</div>': "y",
        "<div><h1>T</h1><p>the story</div><div><p>hi</div>": "T the story",
        '<div class="s"><h1>T</h1><p>long</div><div>x</div><div class="s">end</div>': "T long end",
        "<nav>x</nav><article></article><div>y</div>": "",
        "<div>" * 5000 + "deep": "deep",
        "&#" + "9" * 5000 + ";": "\ufffd",
        "<p>long " * 100_000: " ".join(["long"] * 100_000),
        "plain": "plain",
        "": "",
        None: "",
    }
    pages = [(f"http://site{i}.test/", page) for i, page in enumerate(cases)]
    assert collect_main_text(spark, pages) == list(cases.values())


def test_query_extracts_article_text_from_sample(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    expected = []
    for page in collect_sorted(
        read_table(spark, input_dir, "pages"), "html", key="page_id"
    ):
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        expected.append(
            " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        )
    rows = sorted(page_main_texts(spark, input_dir).collect())
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in expected
    ]

    ((largest_host, _),) = Counter(row.url.split("/")[2] for row in rows).most_common(1)
    rows = [row for row in rows if row.url.split("/")[2] == largest_host]
    assert sum(r.n_template_blocks for r in rows) > sum(
        r.n_furniture_blocks for r in rows
    )
