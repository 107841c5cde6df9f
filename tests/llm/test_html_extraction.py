"""Tests that the minimum cut is optimal and separates articles from boilerplate. All pages are synthetic."""

import html
import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from deedflow.llm.html_blocks import BLOCK_SCHEMA, page_blocks
from deedflow.llm.html_extraction import extract_main_text, fit_block_weights
from deedflow.llm.html_marks import PRIOR_LOG_ODDS
from deedflow.llm.min_cut import find_source_partition
from deedflow.llm.queries import page_texts
from tests.llm.support import generate_text
from tests.support import assert_same_rows, column

FIRST, SECOND, NOISE = (f"{generate_text(seed, 40)}." for seed in range(3))
BODY = f"<p>{FIRST}</p><p>Yes</p><p>{SECOND}</p>"
ARTICLE_HTML = f"<h1>Title</h1>{BODY}"
ARTICLE_TEXT = f"Title\n{FIRST}\nYes\n{SECOND}"
UNTITLED_ARTICLE_HTML = ARTICLE_HTML.replace("h1>", "h2>")
COMMENT_HTML = f"<div><div>A reader</div><p>{NOISE}</p></div>"
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>News of the day</a><li><a href=/c>About</a></ul>"
SENTENCE = """Acme's <span class=share-price>3 dollar</span> close and its <a class=related-topic href=/m>merger</a>
    surprised <span class=search-highlight>many</span>."""
TOPICS = ("side effects", "binary search", "social impact", "cookie dough")
SECTIONS = "".join(
    f"<section id={name.replace(' ', '-')}><h2>{name}</h2><p>It varies.</section>"
    for name in TOPICS
)

EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    f"<nav>{NAV_LINKS_HTML}</nav><footer>{NOISE}</footer>": "",
    f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}</main><aside><article><p>{NOISE}</article></aside>": ARTICLE_TEXT,
    f"<div class=cookieBanner>{NOISE}</div><div id=content>{ARTICLE_HTML}</div><div>{NOISE}</div>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}{NAV_LINKS_HTML}<section id=comments><article><p>{NOISE * 9}</article></section></article>": ARTICLE_TEXT,
    f"<body class=sidebar><form><div class='page has-sidebar'><article>{ARTICLE_HTML}</article></div></form>": ARTICLE_TEXT,
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><p>© Site</p><p><a href=/t>Terms</a></p></div>": ARTICLE_TEXT,
    f"<div>{NOISE}</div><div>{ARTICLE_HTML * 3}</div><div>{COMMENT_HTML * 4}</div>": "\n".join(
        [ARTICLE_TEXT] * 3
    ),
    f"<div>{ARTICLE_HTML}<h2 id=search>Search</h2><ul><li>Milk<li>Tea</ul></div>": f"{ARTICLE_TEXT}\nSearch\nMilk\nTea",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>": ARTICLE_TEXT,
    "<article><header><h1>T</h1></header><div class=ad>Buy</div><p>No<div class=ad>Buy</div></article>": "T\nNo",
    "<article><p>a<b>b</b> &amp;lt; &#233;&nbsp;\n c<script>x = '</p>'</script><!-- d --><p hidden>e": "ab &lt; é c",
    "<article><p><b>one<br><p>two<form><label>Mail</label></form><![odd[x]]><p>three<a hr": "one\ntwo\nthree",
    "<article>" + "<div><p>Deep." * 20_000: "\n".join(["Deep."] * 20_000),
    FIRST: FIRST,
    # Wrappers and article content whose tag, class or id looks like boilerplate.
    f"<div class=content-sidebar-wrap><div class=content>{UNTITLED_ARTICLE_HTML}</div><div class=sidebar>{NOISE}": ARTICLE_TEXT,
    f"<article class='post comments-open'>{UNTITLED_ARTICLE_HTML}</article><footer>{NOISE}</footer>": ARTICLE_TEXT,
    f"<form><div>{NAV_LINKS_HTML}</div><article>{UNTITLED_ARTICLE_HTML}</article></form>": ARTICLE_TEXT,
    f"<div class=post>{UNTITLED_ARTICLE_HTML}</div><div class=sidebar><article><p>{NOISE * 9}</article></div>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<pre>x = 1 <span class=comment># why</span></pre></article>": f"{ARTICLE_TEXT}\nx = 1 # why",
    f"<main><h1><a class=header href=#t>T</a></h1><table><tr class=header><th>A<tr><td>{FIRST}": f"T\nA\n{FIRST}",
    f"<h1>Title</h1><div class=entry-content><p>{FIRST}<p>Yes<p>{SECOND}</div><div><p>{NOISE}</div>": ARTICLE_TEXT,
    f"<div><h1>Site</h1></div><div class=post>{UNTITLED_ARTICLE_HTML}</div>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<p>{SENTENCE}</article>": f"{ARTICLE_TEXT}\nAcme's 3 dollar close and its merger surprised many.",
    f"<article>{ARTICLE_HTML}{SECTIONS}</article>": "\n".join(
        [ARTICLE_TEXT, *(f"{name}\nIt varies." for name in TOPICS)]
    ),
    f"<main><h1>Title</h1><div class=elementor-widget>{BODY}</div></main>": ARTICLE_TEXT,
    f"<div>{NAV_LINKS_HTML}</div><div class='widget Blog'>{UNTITLED_ARTICLE_HTML}</div><div class=widget>{NOISE}</div>": ARTICLE_TEXT,
    f"<main><header><h1>Title</h1></header>{BODY}</main>": ARTICLE_TEXT,
    f"<main><header><h1>Title</h1></header><article>{BODY}</article></main>": ARTICLE_TEXT,
    f"<div class=post-header><h1>Title</h1></div><div class=post-content>{BODY}</div>": ARTICLE_TEXT,
    f"<div><div class=post-header><h1>Title</h1></div><div>{BODY}</div></div>": ARTICLE_TEXT,
    f"<div class=site-header><h1>Site</h1></div><div>{UNTITLED_ARTICLE_HTML}</div>": ARTICLE_TEXT,
    # Boilerplate inside the article, with a multi-word class name or in an inline element.
    f"<article>{ARTICLE_HTML}<div class=ad-slot>{NOISE}</div><p><span class=sponsored>{NOISE}</span></article>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<div class=share-buttons>{NAV_LINKS_HTML}</div><div class=social-share>Like</div></article>": ARTICLE_TEXT,
    # Articles of any length, and teasers wrapped in <article> tags.
    f"<article><p>Short news.</p></article>{COMMENT_HTML * 30}": "Short news.",
    f"<article><h3><a href=/next>Teaser</a></h3><p>More</p></article><div>{ARTICLE_HTML}</div>": ARTICLE_TEXT,
    # Boilerplate identifiable only by its heading, label or position.
    f"<article>{ARTICLE_HTML}<section><h2>Comments</h2>{COMMENT_HTML}</section><p>End.</article>": f"{ARTICLE_TEXT}\nEnd.",
    f"<main>{ARTICLE_HTML}<h3>3 Kommentare</h3>{COMMENT_HTML * 3}</main>": ARTICLE_TEXT,
    f"<div>{ARTICLE_HTML}<div><h3>Related articles</h3><p><a href=/a>One</a> {NOISE}</p></div></div>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<h2>Comments</h2><p>Use #.<h2>Loops</h2>": f"{ARTICLE_TEXT}\nComments\nUse #.\nLoops",
    f"<article><div>Advertisement</div>{ARTICLE_HTML}<section aria-label='Reader comments'>{COMMENT_HTML}</section>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}</article><article><h3><a href=/next>Teaser</a></h3><p>{NOISE}</p></article>": ARTICLE_TEXT,
}
FRAGMENTS = (
    "<p>|</p>|<li>|<td>|</div>|<div>|<svg>|<a href>|<![|<!|<?|&#x;|<|>|x|x|\x1c|<h1>|<h2>|Comments|<main>|<article>|"
    "</article>|<header>|<form>|<b class=ad>|<div id=side-x>|<div class=post>|<div class>"
)


def extract_texts(spark, pages, **kwargs):
    pages_df = spark.createDataFrame(
        list(enumerate(pages)), "page_id bigint, html string"
    )
    return column(extract_main_text(pages_df, **kwargs), "text", "page_id")


@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 5)), max_size=14
    ),
)
@settings(deadline=None, max_examples=300)
def test_min_cut_returns_smallest_optimal_source_partition(gains, edges):
    def objective(labels):
        cut_cost = sum(capacity for u, v, capacity in edges if labels[u] != labels[v])
        return sum(
            gain for gain, selected in zip(gains, labels) if selected
        ) - cut_cost, -sum(labels)

    assert tuple(find_source_partition(gains, edges)) == max(
        product((False, True), repeat=7), key=objective
    )


@given(st.lists(st.sampled_from(FRAGMENTS.split("|")), min_size=4))
@settings(deadline=None, max_examples=1500)
def test_arbitrary_markup_parses_into_non_blank_blocks(fragments):
    assert all(text.strip() for text, *_ in page_blocks("".join(fragments)))


def test_query_returns_only_article_text(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = spark.read.parquet(f"{medium_dir}/pages.parquet").collect()
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(page_texts(spark, medium_dir), expected)


def test_extracts_layouts_in_isolation_and_within_larger_corpus(spark, medium_dir):
    corpus_pages = column(spark.read.parquet(f"{medium_dir}/pages.parquet"), "html")
    assert (
        dict(zip(EXPECTED_TEXT_BY_HTML, extract_texts(spark, EXPECTED_TEXT_BY_HTML)))
        == EXPECTED_TEXT_BY_HTML
    )
    assert (
        dict(
            zip(
                EXPECTED_TEXT_BY_HTML,
                extract_texts(spark, [*EXPECTED_TEXT_BY_HTML, *corpus_pages * 20]),
            )
        )
        == EXPECTED_TEXT_BY_HTML
    )


def test_smoothing_keeps_link_block_between_content_blocks(spark):
    page = f"<div><p>{FIRST}</p><p><a href=/x>Source</a></p><p>{SECOND}</p></div>"
    assert extract_texts(spark, [page]) == [f"{FIRST}\nSource\n{SECOND}"]
    assert extract_texts(spark, [page], smoothness=0) == [f"{FIRST}\n{SECOND}"]


def test_smoothing_overrides_misleading_class_name(spark):
    page = f"<article><p>{FIRST}</p><p class=share-price>Up 3%</p><p>{SECOND}</p></article>"
    assert extract_texts(spark, [page]) == [f"{FIRST}\nUp 3%\n{SECOND}"]
    assert extract_texts(spark, [page], smoothness=0) == [f"{FIRST}\n{SECOND}"]


def test_fitting_reduces_penalty_for_class_name_used_on_articles(spark):
    page = f"<main><div class=elementor-widget>{BODY}</div><div class=share-buttons>{NAV_LINKS_HTML}</div></main>"
    blocks_df = spark.createDataFrame(
        [(block,) for block in page_blocks(page) * 100], f"block {BLOCK_SCHEMA}"
    )
    fitted_log_odds = dict(zip(PRIOR_LOG_ODDS, fit_block_weights(blocks_df).marks))
    assert (
        fitted_log_odds["part widget"]
        > PRIOR_LOG_ODDS["part widget"]
        == fitted_log_odds["part share"]
    )
