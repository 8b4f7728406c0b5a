"""All sites, pages and reader comments in this module are synthetic test data."""

import html
import re
import time
from collections import Counter

import pytest

from habitmap.llm import queries
from habitmap.llm.html_extraction import extract_main_text
from habitmap.llm.markup import Page, parse
from habitmap.llm.templates import Template
from tests.llm.support import frame, prose, read_stored_rows

SCHEMA = "page_id bigint, url string, html string"
LONG_TEXT = prose(60, seed=0)
SINGLE_PAGES = {
    "": "",
    "plain < text &amp;amp; &#233;&nbsp;&lt;b&gt;": "plain < text &amp; é <b>",
    "<p>a<b>b</b>\n c<br>d<br><br>e<P>f</div><p title='>'>g": "ab c d\n\ne\n\nf\n\ng",
    "<title>t</title><script>'</p>'</script><!-- <p>c --><style>s</style><p>x<!-- open": "x",
    "<nav>menu</nav><footer>foot</footer><form><label>name</label>go</form>": "",
    "<div class='page has-sidebar tag-cookies'>recipe<p class=cookie-note>yes?</div>": "recipe",
    "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>": "one\n\ntwo\n\na\n\nb\n\nc",
    f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header><div><p>{LONG_TEXT}"
    "<div class='ad-slot'>buy</div><p hidden>secret<p>the <span class=ad>buy</span> end</div>"
    f"<section id=comments><p>{LONG_TEXT} {LONG_TEXT}</section></article>": f"Title\n\n{LONG_TEXT}\n\nthe end",
    f"<form class='with-sidebar'><div class=a><h1>Title</h1></div><div class=b><p>{LONG_TEXT}"
    "<ul><li><a href=x>more</a></ul></div><div class=c>teaser</div></form>": f"Title\n\n{LONG_TEXT}",
}


def unmarked_page(number: int) -> tuple[str, str]:
    """Return a page with no boilerplate hints in its tags or class names, and its article text."""
    blocks = [
        prose(4, number),
        *(prose(3 + 25 * (number % 3), 50 * n + number) for n in (1, 2)),
    ]
    comments = "".join(
        f"<div class=u><div class=v>reader {n}</div><p>{prose(15, 900 + number + n)}</div>"
        for n in range(number % 4)
    )
    page = (
        f"<div class=q><a href=/>Home</a> <a href=/{number}>{prose(2, 500 + number)}</a></div>"
        f"<div class=r><p>We use biscuits. {LONG_TEXT} {LONG_TEXT}</div>"
        f"<div class='s post-{number}'><h1>{blocks[0]}</h1><p>{blocks[1]}</p>"
        f"<p>Sign up for our letter!</p><p>{blocks[2]}</p>"
        f"<div class=t><h3>What readers say</h3>{comments}</div></div>"
        f"<div class=w><p>{prose(20, 700 + number)}</div><div class=x>All rights reserved</div>"
    )
    return page, "\n\n".join(blocks)


@pytest.mark.parametrize("page", SINGLE_PAGES, ids=range(len(SINGLE_PAGES)))
def test_falls_back_to_page_structure_without_template(page):
    assert Template([]).main_text(parse(page)) == SINGLE_PAGES[page]


@pytest.mark.parametrize(
    "piece", ["<div>", "<a b='", "<!--", "<script ", "</p>x", "<li><b>", "<"]
)
def test_processes_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    Template([]).main_text(parse(piece * 50_000))
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    "tokens, valid",
    [
        pytest.param("a x y x y b c", "abcxy", id="nested"),
        pytest.param("a y x b c", "abc", id="out of order"),
        pytest.param("a x b y c", "abc", id="overlapping"),
        pytest.param("a x y c", "xy", id="incomplete"),
    ],
)
def test_only_ordered_and_nested_classes_are_valid(tokens, valid):
    defaults = {"tag": None, "parent": None, "prose": 0}
    template = Template(
        [[defaults | {"role": role} for role in roles] for roles in ("abc", "xy")]
    )
    assert template.valid_tokens(Page(tokens=tokens.split())) == set(valid)


@pytest.mark.parametrize("large", [False, True])
def test_template_removes_boilerplate_missed_by_single_page_extraction(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    pages, articles = zip(*map(unmarked_page, range(24)))
    assert Template([]).main_text(parse(pages[0])) != articles[0]
    rows = [
        (n, f"http://site{n % 2}.example/{n}", page) for n, page in enumerate(pages)
    ]
    actual = sorted(extract_main_text(frame(spark, rows, SCHEMA)).collect())
    assert tuple(row.text for row in actual) == articles


def make_layout_pages(
    layout: str, numbers: range, renamed_classes: str = "qrstuvwx"
) -> list[tuple[str, str]]:
    """Return (page, article) pairs whose boilerplate and `renamed_classes` vary by `layout`."""
    pages = []
    for page, article in map(unmarked_page, numbers):
        page = re.sub(f"(class='?)([{renamed_classes}])", rf"\1{layout}\2", page)
        pages.append(
            (re.sub("(biscuits|letter|readers|rights)", rf"{layout} \1", page), article)
        )
    return pages


def assert_articles_on_one_host(spark, pages: list[tuple[str, str]]) -> None:
    rows = [(n, f"http://large.example/{n}", page) for n, (page, _) in enumerate(pages)]
    actual = sorted(extract_main_text(frame(spark, rows, SCHEMA)).collect())
    assert [row.text for row in actual] == [article for _, article in pages]


@pytest.mark.parametrize("name", ["story", "r"], ids=["own markup", "shared markup"])
def test_learns_template_for_rare_layout_on_large_host(spark, name):
    articles = [prose(200, 2000 + n) for n in range(300)]
    common_pages = [
        (f"<div class={name}><p>{article}</div>", article) for article in articles
    ]
    assert_articles_on_one_host(spark, [*map(unmarked_page, range(12)), *common_pages])


@pytest.mark.parametrize("renamed", ["qrstuvwx", "x"])
def test_learns_templates_for_six_equally_common_layouts(spark, renamed):
    layouts = (
        make_layout_pages(x, range(8 * n, 8 * n + 8), renamed)
        for n, x in enumerate("bcefgh")
    )
    assert_articles_on_one_host(spark, [page for layout in layouts for page in layout])


def test_duplicate_articles_with_rare_markup_are_not_treated_as_layout(spark):
    page, article = unmarked_page(40)
    quote_page = page.replace(
        "<div class=t>", "<blockquote>So it goes.</blockquote><div class=t>"
    )
    duplicates = [
        quote_page.replace(prose(20, 740), prose(20, 800 + n)) for n in range(3)
    ]
    expected = [(duplicate, f"{article}\n\nSo it goes.") for duplicate in duplicates]
    assert_articles_on_one_host(spark, [*map(unmarked_page, range(30)), *expected])


def test_preserves_text_of_repeated_content_and_edge_case_rows(spark):
    duplicate_page = f"<nav>menu</nav><div><h1>Title</h1><p>{LONG_TEXT}</div>"
    huge_text = prose(200_000, seed=1)
    rows = [(1, "http://copies.example/", duplicate_page, f"Title\n\n{LONG_TEXT}")] * 5
    for n in range(10):
        blocks = [prose(30, n), *["A line that many articles quote."] * (n > 2)]
        rows.append(
            (
                n,
                "http://quotes.example/",
                "<p>" + "<p>".join(blocks),
                "\n\n".join(blocks),
            )
        )
    rows += [
        (None, None, "<p>no address", "no address"),
        (20, "http://quotes.example/", None, ""),
    ]
    rows += [
        (21, "no host", "", ""),
        (22, "http://huge.example", f"<p>{huge_text}", huge_text),
    ]
    actual = extract_main_text(
        frame(spark, [row[:3] for row in rows], SCHEMA)
    ).collect()
    assert Counter(actual) == Counter(
        (page_id, url, text) for page_id, url, _, text in rows
    )


def test_extracts_articles_from_sample_pages(spark, sample_tables):
    expected = {}
    for page_id, page_html in read_stored_rows(
        sample_tables, "pages", "page_id", "html"
    ):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(" ".join(block) for block in blocks if block)
        expected[page_id] = text, len(text)
    rows = queries.page_texts(spark, sample_tables).collect()
    assert {row.page_id: (row.text, row.n_chars) for row in rows} == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(frame(spark, [], SCHEMA)).isEmpty()
