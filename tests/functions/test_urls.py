from urllib.parse import urljoin

from pyspark.sql.functions import array, col, lit

from gleanery.functions.urls import (
    last_segment,
    get_query_parameter,
    resolve_url,
    sort_query_parameters,
    url_host,
    set_query_parameter,
)
from tests.support import evaluate_expression

BASE_URL = "http://a/b/c/d;p?q"


def resolve_links(spark, links, base_url=BASE_URL):
    return evaluate_expression(
        spark, "href string", links, resolve_url(lit(base_url), col("href"))
    )


def test_resolve_url_matches_urljoin_on_rfc_3986_examples(spark):
    links = """g:h g ./g g/ /g //g ?y g?y #s g#s g?y#s ;x g;x g;x?y#s . ./ .. ../ ../g ../.. ../../ ../../g ../../../g
        /./g /../g g. .g g.. ..g ./../g ./g/. g/./h g/../h g;x=1/./y g;x=1/../y g?y/./x g?y/../x g#s/../x""".split()
    assert resolve_links(spark, ["", *links]) == [
        urljoin(BASE_URL, link) for link in ["", *links]
    ]


def test_resolve_url_normalizes_only_dot_segments(spark):
    cases = {
        "#": BASE_URL + "#",
        "?": "http://a/b/c/d;p?",
        "x//y": "http://a/b/c/x//y",
        "HTTP://Host/a/../b%7e c": "HTTP://Host/b%7e c",
        "\xa0 /누수\n": "http://a/누수",
        "mailto:someone/../x": "mailto:someone/../x",
        None: None,
    }
    assert resolve_links(spark, cases) == list(cases.values())
    assert resolve_links(spark, ["g", "../g"], "http://a?x/y#z") == ["http://a/g"] * 2


def test_resolve_url_returns_null_for_malformed_host(spark):
    cases = {
        "http://[bad": None,
        "//a]/x": None,
        "http://[name]/": None,
        "//[::1]:80/x": "http://[::1]:80/x",
    }
    assert resolve_links(spark, [*cases, "/x[1]"]) == [*cases.values(), "http://a/x[1]"]


def test_get_query_parameter_returns_first_exact_name_match(spark):
    cases = {
        "/?page=2&page=3": "2",
        "/?xpage=1&pages=1&page=4#5": "4",
        "/?page&page=1": "",
        "/#?page=1": None,
        "/page=1": None,
    }
    assert evaluate_expression(
        spark, "url string", cases, get_query_parameter(col("url"), "page")
    ) == list(cases.values())


def test_url_host_and_last_segment(spark):
    cases = {
        "https://me@Host:8/a/b.csv?x=/y#/z": ["Host", "b.csv"],
        "https://host": ["host", ""],
        "//h/a/": ["h", ""],
    }
    url_parts = array(url_host(col("url")), last_segment(col("url")))
    assert evaluate_expression(spark, "url string", cases, url_parts) == list(
        cases.values()
    )


def test_set_and_sort_query_parameters(spark):
    urls = ["/a", "/a?subpage=1&page=1&b=2#top", "/a?z=1&&b", None]
    updated_urls = evaluate_expression(
        spark,
        "url string",
        urls,
        set_query_parameter(col("url"), lit("page"), lit("2")),
    )
    assert updated_urls == [
        "/a?page=2",
        "/a?subpage=1&page=2&b=2",
        "/a?z=1&b&page=2",
        None,
    ]
    normalized_urls = evaluate_expression(
        spark, "url string", urls[1:3], sort_query_parameters(col("url"))
    )
    assert normalized_urls == ["/a?b=2&page=1&subpage=1", "/a?b&z=1"]
