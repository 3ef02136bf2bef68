"""Test main text extraction by per-host consensus. All pages and hosts are synthetic."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flawtrail.llm.main_text import extract_main_text
from flawtrail.llm.outline import PageOutline
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_df

LONG_TEXT = "Many more words than the story has. " * 20
FRAGMENTS = [
    *'<>"=/ x',
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<svg>",
    "</svg>",
    "<b class=ad>",
    "</b>",
    "<li>",
    "<!--",
]


def pages(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def own_text(html: str) -> str:
    page = PageOutline(html)
    return page.text(filter(None, [page.best()]))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<article><h1>Title</h1><p><b>one\n two<br><p>th<i>re</i>e</article>",
            "Title\none two\nthree",
        ),
        ("<p>A &amp; B&nbsp;&#233;&am", "A & B é&am"),
        (
            '<title>T</title><script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            f"<header>{LONG_TEXT}</header><nav>{LONG_TEXT}</nav><div>Story</div><aside>{LONG_TEXT}</aside><footer>{LONG_TEXT}",
            "Story",
        ),
        (
            f'<div class="post">Story<div class="ad-slot">{LONG_TEXT}</div></div><div id="userComments">{LONG_TEXT}</div>',
            "Story",
        ),
        (
            f'<article>Story<form><label>{LONG_TEXT}</label></form><p class="cookie-notice">{LONG_TEXT}<p>End',
            "Story\nEnd",
        ),
        (
            '<p>Read <span class="ad">buy <span>it</span> now</span>on <button>Like</button>here',
            "Read on here",
        ),
        (
            f"<article><header><h1>T</h1></header><section>{LONG_TEXT}</section><section>End",
            f"T\n{LONG_TEXT.strip()}\nEnd",
        ),
        (
            '<form><div class="sidebar-layout"><main><ul><li>a<li>b</ul></main></div></form>',
            "a\nb",
        ),
        (
            '<div><a href="/">Home and many other links</a></div><div>Short story</div><p hidden>No',
            "Short story",
        ),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";", "deep �"),
        ("<nav>Only a menu</nav>", ""),
    ],
    ids=range(12),
)
def test_extracts_text_blocks_from_single_page(html, text):
    assert own_text(html) == text


STORY = "<h2>Title</h2><p>The story itself.</p>"
LAYOUTS = {
    f'<div class="site right-sidebar"><article>{STORY}</article><div class="sidebar">{LONG_TEXT}</div></div>©': "",
    f'<div class="site right-sidebar"><div>{STORY}</div><div id="sidebar">{LONG_TEXT}</div></div>': "",
    f'<article class="post comments-open">{STORY}<ol class="comment-list"><li><article>{LONG_TEXT}</article></ol>': "",
    '<div class="content-sidebar-wrap"><div class="post"><h1>Title</h1>The story itself.</div></div>': "",
    f'<article>{STORY}<h2 id="related-work">Work</h2><section id="social-impact">Impact</section>': "\nWork\nImpact",
    f'<article>{STORY}<section id="market-share">Share</section><div class="share-buttons">Tweet</div>': "\nShare",
    "<header>Site</header><main><header><h1>Title</h1></header><p>The story itself.</main>": "",
    f'<div class="post">{STORY}<pre>x <span class="hljs-comment"># why</span></pre>': "\nx # why",
    f'<div class="post">{STORY}<table><tr class="header"><th>Name</table></div>': "\nName",
    f'<article>{STORY}<a class="ad" href="/buy">Buy now</a><a class="more" href="/ad">On</a></article>': "\nOn",
    f'<div>{STORY}</div><div class="related-posts"><article>A teaser that is longer than the story</article>': "",
}


def test_keeps_text_when_wrappers_or_content_have_boilerplate_names(spark):
    rows = [
        (page_id, f"https://{page_id}.example/{slug}", html)
        for page_id, html in enumerate(LAYOUTS)
        for slug in "ab"
    ]
    expected = [
        (page_id, f"Title\nThe story itself.{LAYOUTS[html]}")
        for page_id, _, html in rows
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages(spark, rows)), "page_id", "text")
        == expected
    )


def test_consensus_matches_naive_vote_count_including_ties(spark):
    rng, rows = Random(0), []
    for page_id in range(150):
        divs = [
            f'<div class="{name}">{name * 9**rank}</div>'
            for rank, name in enumerate(rng.sample("abcde", 3))
        ]
        rows.append(
            (page_id, f"https://{min(page_id % 30, 20)}.example/", "".join(divs))
        )
    outlines = [(url, PageOutline(html)) for _, url, html in rows]
    expected = []
    num_ties = 0
    for page_id, (url, page) in enumerate(outlines):
        votes = Counter(
            other_page.best().path
            for other_url, other_page in outlines
            if other_url == url
        )
        candidates = [
            container
            for container in page.containers
            if votes[container.path] >= max(2, votes.total() / 5)
        ]
        selected = max(
            candidates,
            key=lambda container: (votes[container.path], container.path),
            default=page.best(),
        )
        num_ties += [votes[container.path] for container in candidates].count(
            votes[selected.path]
        ) > 1
        expected.append((page_id, page.text([selected]), bool(candidates)))
    assert (
        collect_sorted_rows(
            extract_main_text(pages(spark, rows)), "page_id", "text", "by_consensus"
        )
        == expected
    )
    assert num_ties


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_parser_handles_malformed_html(fragments):
    assert "\n\n" not in own_text("".join(fragments))


def test_host_consensus_overrides_incorrect_page_level_selection(spark):
    def make_html(page_id: int, content: str, comments: str) -> str:
        return f'<div class="c-{page_id} left">{content}</div><div class="right">{comments}</div>'

    misleading_html = make_html(9, "Brief.", LONG_TEXT)
    rows = [
        (
            page_id,
            f"https://News.example/{page_id}",
            make_html(page_id, LONG_TEXT, "Hi"),
        )
        for page_id in range(4)
    ]
    rows += [
        (4, "http://me@news.example:80/x", misleading_html),
        (5, "https://alone.example/", misleading_html),
    ]
    rows += [
        (6, None, misleading_html),
        (7, "https://news.example/other", "<main>Another template</main>"),
    ]
    assert collect_sorted_rows(
        extract_main_text(pages(spark, rows)).filter("page_id > 3").drop("url")
    ) == [
        (4, "Brief.", "div.c-#.left", True),
        (5, LONG_TEXT.strip(), "div.right", False),
        (6, LONG_TEXT.strip(), "div.right", False),
        (7, "Another template", "main", False),
    ]


def test_falls_back_to_marked_content_when_consensus_container_is_empty(spark):
    variants = [
        "<article>Rare template</article>",
        '<div class="post">Marked by class</div>',
        "<main><div><div><div>Deep inside</div></div></div></main>",
        f'<article>Brief.</article><div class="right">{LONG_TEXT}</div>',
        f'<div class="right">{LONG_TEXT}</div><aside><article>Teaser</article></aside>',
        "",
    ]
    html_pages = [f'<div class="left"></div>{variant}' for variant in variants] + [
        f'<div class="left">{LONG_TEXT}</div>'
    ] * 20
    rows = [
        (page_id, f"https://news.example/{page_id}", html)
        for page_id, html in enumerate(html_pages)
    ]
    assert collect_sorted_rows(
        extract_main_text(pages(spark, rows)).filter("page_id < 6").drop("url")
    ) == [
        (0, "Rare template", "article", False),
        (1, "Marked by class", "div.post", False),
        (2, "Deep inside", "main", False),
        (3, "Brief.", "article", False),
        (4, "", "div.left", True),
        (5, "", "div.left", True),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_html = "<article>" + "<p>word</p>" * 200_000
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "a.example", "text"),
        (2, "a.example", "text"),
        (3, "::", long_html),
    ]
    assert collect_sorted_rows(
        extract_main_text(pages(spark, rows)), "page_id", "url", "text"
    ) == [
        (None, None, ""),
        *rows[1:4],
        (3, "::", "\n".join(["word"] * 200_000)),
    ]
    assert extract_main_text(pages(spark, [])).collect() == []
