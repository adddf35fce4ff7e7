"""Tests for wrapper induction and text extraction. All pages are synthetic, and many are deliberately malformed."""

import html
import random
import re

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    random_words,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, rows
from wiredesk.llm import wrappers
from wiredesk.llm.dom import parse
from wiredesk.llm.queries import page_texts
from wiredesk.llm.wrappers import (
    extract_main_text,
    induce_wrappers,
    match_trees,
    build_skeleton,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_texts(spark, pages: list[tuple]) -> list[str]:
    pages_df = make_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        text
        for _, text in sorted(
            rows(extract_main_text(pages_df).select("page_id", "text"))
        )
    ]


def random_sentence(seed: int, n_words: int = 12) -> str:
    return " ".join(random_words(seed, n_words))


def test_extracts_article_text_from_stored_pages(spark, medium_data):
    expected = []
    for page in read_rows(medium_data, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        texts = [
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        ]
        text = "\n\n".join(filter(None, texts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, medium_data), expected)


def test_learns_template_without_semantic_markup(spark, monkeypatch, either_join):
    monkeypatch.setattr(wrappers, "PAGES_PER_SHARD", 10)
    pages, expected = [], []
    for n in range(40):
        blocks = [random_sentence(100 * n + k) for k in range(2 + n % 4)] + [
            "A line of many articles."
        ] * (n % 3 == 0)
        body = "".join(f"<p>{block}</p>" for block in blocks[1:])
        optional_banner = "<div>Closed on holidays</div>" * (n % 2)
        page = (
            f"<div class=a><h1>The Daily Example</h1></div>{optional_banner}<div class=b><div class=c><h1>{blocks[0]}</h1>"
            f"<div class=d>Print this page</div>{body}<p>Tell your friends.</p></div>"
            f"<div class=e>{random_sentence(-n - 5000, 5)}</div></div><div class=f>{random_sentence(9999, 150)}</div>"
        )
        pages.append((f"https://news.example/{n}", page))
        expected.append("\n\n".join(blocks))
    *same_host_texts, other_host_text = extract_texts(
        spark, [*pages, ("https://other.example/", pages[0][1])]
    )
    assert same_host_texts == expected and other_host_text != expected[0]


def test_learns_separate_template_for_small_section_of_large_host(spark):
    def make_page(n: int, in_section: bool, extra_html: str = "") -> tuple[str, str]:
        comments = (
            f"<div class=v><h3>Your views</h3><p>{random_sentence(n + 9000)}</p></div>"
        )
        boilerplate = (
            f"<p>Prices may change.</p>{comments}"
            if in_section
            else "<div class=d>Print this page</div>"
        )
        body = f"<h1>{random_sentence(n)}</h1><p>{random_sentence(n + 5000, 40)}</p>"
        return (
            f"s://news.example/{n}",
            f"<div class=c>{body}{boilerplate}</div>{extra_html}",
        )

    pages = [make_page(n, in_section=n < 8) for n in range(1000)] + [
        make_page(1000, False, "<div class=rare>x</div>")
    ]
    expected = [
        f"{random_sentence(n)}\n\n{random_sentence(n + 5000, 40)}" for n in range(1001)
    ]
    assert extract_texts(spark, pages) == expected

    *train_pages, unseen_page = [(page_id, *page) for page_id, page in enumerate(pages)]
    extracted_df = extract_main_text(
        make_df(spark, [unseen_page], PAGES_SCHEMA),
        induce_wrappers(make_df(spark, train_pages, PAGES_SCHEMA)),
    )
    assert rows(extracted_df.select("text")) == [(expected[-1],)]


def test_oversized_host_wrappers_are_joined_by_layout(spark, monkeypatch):
    monkeypatch.setattr(wrappers, "MAX_HOST_WRAPPER_BYTES", 0)
    template = (
        "<div class=c><h1>{}</h1><p>{}</p><div class=d>Print this page</div></div>"
    )
    blocks = [(random_sentence(n), random_sentence(n + 5000, 40)) for n in range(12)]
    train_pages = [
        (n, f"s://news.example/{n}", template.format(*blocks[n])) for n in range(11)
    ]
    unseen_page = (
        11,
        "s://news.example/11",
        template.format(*blocks[11]) + "<div class=rare>x</div>",
    )
    extracted_df = extract_main_text(
        make_df(spark, [*train_pages, unseen_page], PAGES_SCHEMA),
        induce_wrappers(make_df(spark, train_pages, PAGES_SCHEMA)),
    )
    assert_same_rows(
        extracted_df.select("page_id", "text"), enumerate(map("\n\n".join, blocks))
    )


def test_removes_unlabeled_comments_and_ads_even_when_longer_than_article(spark):
    pages, expected = [], []
    for n in range(20):
        title, *paragraphs = [
            random_sentence(100 * n + k, 30 if n else 3) for k in range(3 + n % 3)
        ]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        comments = "".join(
            f"<div class=x9><p>{random_sentence(-10 * n - k - 5000, 20)}</p></div>"
            for k in range(4)
        )
        ad = (
            f"<div class=x5><div>Paid for</div><p>{random_sentence(n + 9000)}</p></div>"
        )
        layouts = {
            "boxes": f"<div class=x1><div class=x2><h1>{title}</h1>{body}</div><div class=x3>{comments}</div></div>",
            "inline": f"<div><h1>{title}</h1>{ad}{body}<div class=x3><h3>Your views</h3>{comments}</div></div>",
            "table": f"<table><tr><td><a href=a>{random_sentence(n)}</a><td><h1>{title}</h1>{'<br> <br>'.join(paragraphs)}",
        }
        pages += [(f"s://{host}.example/{n}", page) for host, page in layouts.items()]
        expected += ["\n\n".join([title, *paragraphs])] * len(layouts)
    assert extract_texts(spark, pages) == expected


def test_duplicate_pages_and_coincidental_matches_are_not_boilerplate(spark):
    def make_page(*blocks: str) -> str:
        return "<article>" + "".join(f"<p>{block}" for block in blocks)

    duplicate_pages = [
        ("s://copies.example/", f"<div class=story>{random_sentence(1, 99)}</div>")
    ] * 8
    overlapping_pages = [
        ("s://pair.example/", make_page("Same start.", random_sentence(n)))
        for n in (2, 3)
    ]
    assert extract_texts(spark, duplicate_pages + overlapping_pages) == [
        random_sentence(1, 99)
    ] * 8 + [f"Same start.\n\n{random_sentence(n)}" for n in (2, 3)]


def test_page_without_host_uses_only_markup_heuristics(spark):
    boilerplate = (
        "<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class='cookie-notice'>Cookies</div>"
        "<div id=topAd>Buy</div><div role=navigation>Up</div><form><label>Name<input></form><aside>More</aside>"
    )
    comments = f"<section class=comments><article><p>{random_sentence(1, 200)}</article></section>"
    cases = {
        f"{boilerplate}<main><article><header><h1>T</h1></header><p>x<div class=ad>Buy</div>{comments}": "T\n\nx",
        "<article><p>a <b>b<i>c</b>d</i><br>e\n\t f<p>&lt;p&gt; &amp;amp; &#233;&#x1F6A8;&nbsp;&am": (
            "a bcd e f\n\n<p> &amp; é🚨 &am"
        ),
        "<article>a<ul><li>b<li><a href=x>c</a></ul>d<table><tr><td>e<td>f</table></p></div>g": "\n\n".join(
            "abcdefg"
        ),
        "<title>t</title><STYLE>p{}</STYLE><p title='>'>a<script>'</p>'</script><!-- <p> -->b<button>c</button> < d": (
            "ab < d"
        ),
        "<p>a<span hidden>b<span>c</span>d</span><svg/>e<p style='display: none'>f<p>g<select>h<p>i": "ae\n\ng\n\ni",
        "<form class=has-sidebar><h1>T</h1><p>text</p><div class=sidebar>s</div></form>": "T\n\ntext",
        "<h1>T</h1><div><a href=a>menu</a></div><article><p>text</p></article>": "T\n\ntext",
        "<div class=post-header><h1>T</h1></div><div class=body><p>some much longer text</p></div>": (
            "T\n\nsome much longer text"
        ),
        "plain text": "plain text",
        "<p>cut <a href='off": "cut",
        f"<p>&#{'9' * 5000};": "�",
        "<script>never closed": "",
        "": "",
        None: "",
    }
    assert extract_texts(spark, [(None, page) for page in cases]) == list(
        cases.values()
    )


def test_long_and_deeply_nested_pages_are_not_truncated(spark):
    def make_long_page(prefix: str) -> str:
        return "<article>" + "".join(
            f"<h2>{prefix}{n}</h2><p>{prefix}{n}" for n in range(10_000)
        )

    pages = [
        make_long_page("a"),
        make_long_page("b"),
        "<article>" + "<div>x" * 50_000,
        "<article>" + "<div>y" * 50_000,
    ]
    texts = extract_texts(spark, [("s://long.example/", page) for page in pages])
    assert [len(text.split("\n\n")) for text in texts] == [
        20_000,
        20_000,
        50_000,
        50_000,
    ]


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    pages_df = with_conflicting_columns(
        make_df(spark, [(None, "s://a/", "<p>x")] * 2, PAGES_SCHEMA)
    ).selectExpr("*", "1 AS text")
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == [
        "page_id",
        "url",
        "html",
        *CONFLICTING_COLUMNS,
        "text",
    ]
    assert rows(extracted_df.select("text")) == [("x",)] * 2
    assert (
        induce_wrappers(make_df(spark, [], PAGES_SCHEMA)).isEmpty()
        and extract_main_text(make_df(spark, [], PAGES_SCHEMA)).isEmpty()
    )


@pytest.mark.parametrize("seed", range(20))
def test_tree_matching_finds_optimal_score(seed):
    rng = random.Random(seed)

    def random_markup(depth: int) -> str:
        tags = rng.choices(["div", "section"], k=rng.randint(0, 4) * (depth < 3))
        return "".join(
            f"<{tag}>{random_markup(depth + 1)}</{tag}>" for tag in tags
        ) or rng.choice("xyz")

    def score_trees(a, b) -> int:
        return (
            (1 + bool(a[1].keys() & b[1].keys()) + score_children(a[2], b[2]))
            if a[0] == b[0]
            else 0
        )

    def score_children(left, right) -> int:
        if not left or not right:
            return 0
        match_score = score_trees(left[0], right[0]) + score_children(
            left[1:], right[1:]
        )
        return max(
            match_score,
            score_children(left[1:], right),
            score_children(left, right[1:]),
        )

    a, b = (build_skeleton(parse(random_markup(0))) for _ in range(2))
    score, pairs = match_trees(a, b)
    assert (
        score
        == score_trees(a, b)
        == sum(1 + bool(x[1].keys() & y[1].keys()) for x, y in pairs)
    )


@pytest.mark.parametrize("before, after", [(100, 100), (40, 300), (300, 40)])
def test_tree_matching_aligns_blocks_at_large_offsets(before, after):
    def make_siblings(name: str, count: int) -> str:
        return "".join(f"<div class={name}{n}>{name}</div>" for n in range(count))

    a = build_skeleton(parse(make_siblings("a", before) + make_siblings("same", 3)))
    b = build_skeleton(parse(make_siblings("same", 3) + make_siblings("b", after)))
    assert match_trees(a, b)[0] == match_trees(b, a)[0] == 1 + 3 * 2
