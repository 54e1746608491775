from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.operators import pages
from gleanery.operators.fields import (
    attribute,
    collapsed,
    every,
    first,
    table_grid,
    packed,
    text,
    trimmed,
    verbatim,
)
from gleanery.operators.markup import ROOT, Page
from gleanery.sources.landing import SCHEMAS
from tests.support import assert_rows_equal, make_fetch, get_final_plan, collect_tuples


def read(field, html):
    return field.read(Page(html), ROOT)


def extract_cell_texts(html):
    return [
        [cell and cell[1] for cell in row]
        for row in read(first("table", table_grid()), html)
    ]


@pytest.mark.parametrize(
    "style, expected",
    [
        (verbatim, " a < b\xa0 c  &lt; "),
        (trimmed, "a < b\xa0 c  &lt;"),
        (collapsed, "a < b c &lt;"),
        (packed, "a < bc&lt;"),
    ],
)
def test_text_styles(style, expected):
    html = "<!DOCTYPE html><P> a < b&nbsp;<b> c <!-- <p>x --><script>'</p>'</script><style>p{}</style> &amp;lt; </p>"
    assert read(text("p", style), html) == expected


@pytest.mark.parametrize(
    "selector, expected",
    [
        ("a", "123"),
        ("div a", "12"),
        ("div>a", "1"),
        ("div.x.y > span a", "2"),
        (".xy a", ""),
        ("#first", "1"),
        ("a[href]", "13"),
        ("a[href^='/p?q=1 ']", "1"),
        ("A[HREF$=.csv]", "1"),
        ("a[href='']", "3"),
    ],
)
def test_selectors(selector, expected):
    html = "<DIV class='y z x'><A id=first HREF='/p?q=1 .csv' href=no>1</A><span><a>2</a></span></div><a href>3</a>"
    assert "".join(read(every(selector, text()), html)) == expected


@pytest.mark.parametrize(
    "selector", ["a, b", "a + b", "li:first-child", "a[href*=x]", ">"]
)
def test_unsupported_selectors_raise_before_any_job_runs(selector):
    with pytest.raises(ValueError):
        text(selector)


def test_omitted_end_tags_are_inferred():
    assert read(every("li", text()), "<ul><li>a<ol><li>b<li>c</ol>d<li><b>e</ul>f") == [
        "abcd",
        "b",
        "c",
        "e",
    ]
    assert read(every("p", text()), "<div><p><b>a<br>b<p>c</i></div>d") == ["ab", "c"]
    assert extract_cell_texts("<table><tr><td>a<th>b<tr><td>c") == [["a", "b"], ["c"]]


# The markup below is intentionally malformed.
@pytest.mark.parametrize(
    "damage",
    ["<![if x]>", "<![nonsense]>", "<![", "<a href='", "</", "&#" + "9" * 5000 + ";"],
)
def test_malformed_markup_does_not_raise(damage):
    assert read(text("h1"), f"<h1>kept</h1>{damage}") == "kept"


class ReferenceHTMLParser(HTMLParser):
    """Collect the start tags and visible text of a page using the standard library parser."""

    def __init__(self, html):
        super().__init__()
        self.starts, self.text = [], ""
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.starts.append(
            (tag, next((value or "" for name, value in attrs if name == "x"), None))
        )

    def handle_data(self, data):
        self.text += "" if self.cdata_elem else data


FRAGMENTS = [
    *[
        "text",
        " ",
        "\n",
        "1 < 2",
        ">",
        "&amp;",
        "&#x27;",
        "&nosuch;",
        "누수",
        '"',
        "'",
        "=",
    ],
    *[
        "<p>",
        "</p>",
        "<BR/>",
        "<td x>",
        "<a x=1 x=2>",
        "<A X = 'a>b'>",
        '<i y="\'" x="&lt;">',
        "<a x=/b/>",
        "</A >",
    ],
    *[
        "<!-- <p> -->",
        "<!DOCTYPE html>",
        "<?xml ?>",
        "<script>a<b>'</p>'</script>",
        "<STYLE x=''>p{}</style >",
        "<scripts>",
    ],
]


@settings(max_examples=500, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_tags_and_text_match_stdlib_parser(html):
    page = Page(html)
    reference = ReferenceHTMLParser(html)
    assert [
        (tag, page.attribute(index, "x"))
        for index, tag in enumerate(page.tags)
        if tag.isalpha()
    ] == reference.starts
    assert verbatim(page.text_nodes(ROOT)) == reference.text


UNCLOSED_TAGS = ["<a name=x>", "<p>", "<b>", "<span>", "<font>"]
UNMATCHED_END_TAGS = [
    "</a>",
    "</p>",
    "</b>",
    "</span>",
    "</font>",
    "</li>",
    "</section>",
]
MALFORMED_HTML_STRATEGY = st.lists(
    st.sampled_from(
        [*UNCLOSED_TAGS, *UNMATCHED_END_TAGS, "<br>", "<ul><li>item</ul>", "one", "two"]
    )
).map("".join)


@settings(max_examples=500, database=None)
@given(
    MALFORMED_HTML_STRATEGY,
    MALFORMED_HTML_STRATEGY,
    MALFORMED_HTML_STRATEGY,
    st.sampled_from(["article", "div", "main", "dd", "td"]),
)
def test_block_text_is_unaffected_by_unclosed_and_unmatched_tags(
    prefix, inner_html, suffix, tag
):
    assert (
        read(text(tag, verbatim), f"{prefix}<{tag}>{inner_html}</{tag}>{suffix}")
        == ReferenceHTMLParser(inner_html).text
    )


def test_inline_element_closes_at_end_tag_inside_nested_block():
    html = "<a>one<div>two</a>three</div>four"
    assert (read(text("a"), html), read(text("div"), html)) == ("onetwo", "twothree")


def test_extract_supports_site_specific_fields(spark):
    html = "<h1>one</h1><h2>two</h2>"
    pages_df = spark.createDataFrame(
        [(site, html) for site in ("a", "b", "c", None)], "site string, html string"
    )
    result_df = pages.extract(
        pages_df, title={"a": text("h1"), "b": text("h2")}, whole=text()
    )
    assert collect_tuples(result_df) == [
        (*row, "onetwo")
        for row in [("a", "one"), ("b", "two"), ("c", None), (None, None)]
    ]


def test_deep_nesting_preserves_text():
    html = "<article>" + "<div><b><a>x</a></b></stray>" * 50_000 + "</article>y"
    assert read(text("article"), html) == "x" * 50_000


def test_query_parameters_are_not_decoded_as_entities():
    assert (
        read(attribute("a", "href"), "<a href='?a=1&copy=2&region=3&amp;b=&#52;'>")
        == "?a=1&copy=2&region=3&b=4"
    )


def test_cell_spans_can_overlap_and_are_clipped_at_last_row():
    html = """<table><tr><td>a<td rowspan=9>b<td colspan=0>c<td colspan=1001 rowspan=3>d
        <tr><td colspan=3>e<td colspan=x>f<tr></table>"""
    assert extract_cell_texts(html) == [
        ["a", "b", "c", "d"],
        ["e", "b", "e", "d", "f"],
        [None, "b", None, "d"],
    ]


def test_nested_table_rows_are_extracted_separately(spark):
    html = "<table><tr><th>a<table><tr><td>b</table><td>c</table>"
    cells_df = pages.extract_table_cells(
        spark.createDataFrame([(html,), (None,)], "html string")
    )
    assert_rows_equal(
        cells_df, [(1, 1, 1, True, "ab"), (1, 1, 2, False, "c"), (2, 1, 1, False, "b")]
    )


def test_extract_latest_selects_by_time_then_id_without_shuffling_html(spark):
    fetches = [
        make_fetch("s", "u", "<p>tied</p>", "2024-01-02T00:00"),
        make_fetch("s", "u", "<p>latest</p>", "2024-01-02T00:00"),
        make_fetch("s", "u", "<p>older</p>", "2024-01-01T00:00"),
        make_fetch("s", "u", None, "2024-01-03T00:00"),
        make_fetch("s", "failed", None),
    ]
    latest_df = pages.extract_latest(
        spark.createDataFrame(fetches, SCHEMAS["crawl_pages"]), body=text("p")
    )
    assert collect_tuples(latest_df.select("url", "body")) == [("u", "latest")]
    assert "Exchange" not in get_final_plan(latest_df).split("MapInArrow")[1]


def test_defaults_apply_to_missing_but_not_empty_elements(spark):
    df = spark.createDataFrame(
        [(1, "<title></title><html lang=ko>"), (2, "plain"), (3, None)],
        "id int, html string",
    )
    result_df = pages.page_fields(
        df,
        {"title": text("title"), "lang": attribute("html", "lang")},
        {"title": "No title"},
    )
    assert_rows_equal(
        result_df, [(1, "", "ko"), (2, "No title", None), (3, "No title", None)]
    )


def test_invalid_utf8_does_not_fail_the_job(spark):
    latin1_df = spark.createDataFrame([(b"<p>caf\xe9",)], "raw binary").selectExpr(
        "string(raw) AS html"
    )
    assert_rows_equal(
        pages.extract(latin1_df, body=text("p")), [("caf\N{REPLACEMENT CHARACTER}",)]
    )


def test_link_filters(spark):
    html = "<a href=a.csv>1</a><a name=x></a><nav><a href='/data/b.csv'>2</a><a href='/data/?page=07'> 3 </a></nav>"
    df = spark.createDataFrame([("http://h/dir/", html)], "url string, html string")

    def collect_links(**filters):
        return collect_tuples(
            pages.page_links(df, **filters).select("link_no", "anchor_text", "page_no")
        )

    assert collect_links(selector="nav a") == [(1, "2", None), (2, "3", 7)]
    assert collect_links(prefix="http://h/data/", suffix=".csv") == [(2, "2", None)]
