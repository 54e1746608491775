"""URL filter tests. All URLs and rules are synthetic."""

import random
import re
from urllib.parse import quote, unquote

import pytest
from pyspark.sql.functions import lit

from gleanery.llm.queries import url_verdicts
from gleanery.llm.url_filter import classify_urls, create_rule_table
from gleanery.operators import joins
from tests.llm.samples import with_conflicting_columns
from tests.support import (
    assert_query_matches_sql,
    assert_rows_equal,
    assert_scalable_plan,
    get_final_plan,
    with_row_numbers,
)

RESULT_COLS = ["url", "host", "path", "rule", "verdict"]
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "x:///en/",
    "http://NET",
    "http://net/",
    "http://.net/",
    "h://planet/",
]
EDGE_CASE_URLS += [
    "http://É.Example.NET/EN/",
    "http://example.net/en",
    "http://example.net?/en/",
    "http://a.net#/en/",
]
EDGE_CASE_URLS += ["a?b://x.org/fr/\n://y.net/", "http://example.net:80/en/"]
EDGE_CASE_URLS += [f"h://{'a.' * 50_000}example.net{'/en' * 50_000}"]


def brute_force_match_rules(url, rules, default="allow"):
    address = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = address.partition("/")
    host, path = host.encode().lower().decode(), slash + rest
    matches = [
        (
            len(rule_host + rule_path),
            verdict == "block",
            len(rule_host),
            rule_host + rule_path,
            verdict,
        )
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return url, host, path, *max(matches, default=(None, default))[-2:]


def reference_normalize_url(url):
    def percent_decode(text, delimiters):
        return "".join(
            quote(char, safe="") if char in delimiters else char
            for char in unquote(text)
        )

    scheme, _, rest = (
        re.sub("[\t\r\n]", "", url or "").replace("\\", "/").strip(" ").partition("://")
    )
    host, _, path = re.split(
        "[?#]", rest if set(scheme) & set(":/") else rest.lstrip("/")
    )[0].partition("/")
    host = percent_decode(
        re.sub(r":[0-9]*\Z", "", host.rpartition("@")[2]), "/?#"
    ).lower()
    segments, resolved_segments = percent_decode(path, "?#").split("/"), []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment not in ("", "."):
            resolved_segments.append(segment)
    trailing_slash = [""] if segments[-1] in ("", ".", "..") else []
    return "/".join(
        [
            "h:/",
            ".".join(re.findall("[^.。．｡]+", host)),
            *resolved_segments,
            *trailing_slash,
        ]
    )


def pages(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )


def table(spark, rules):
    return spark.createDataFrame(
        rules, "verdict string, host string, path string"
    ).withColumn("digest", lit(0))


@pytest.mark.parametrize("prefix_bytes, broadcast_rows", [(4, 10_000), (1, 0)])
def test_verdicts_match_brute_force(
    spark, as_if_large, monkeypatch, prefix_bytes, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(prefix_bytes)

    def generate_host_and_path(min_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(min_labels, 4))
        )
        return host, "".join(["/", *rng.choices("/xy🙂", k=7)][: rng.randint(0, 8)])

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(2)) for _ in range(400)
    ]
    urls = [
        "http://" + "".join(generate_host_and_path(0)) + rng.choice(["", "?/x", "#y"])
        for _ in range(3000)
    ]
    classified_df = assert_scalable_plan(
        classify_urls(
            pages(spark, urls), table(spark, rules), prefix_bytes=prefix_bytes
        )
    )
    expected = [brute_force_match_rules(url, rules) for url in urls]
    assert (
        100 < len({row[3] for row in expected})
        and sum(row[3] is None for row in expected) > 100
    )
    assert_rows_equal(classified_df.select(RESULT_COLS), expected)


def test_equal_length_rules_prefer_block_then_longer_host(spark):
    lines = [
        "allow a.b/",
        "block b/xx",
        "allow b/yy",
        "",
        "# a remark",
        "allow c/",
        "block C/",
        "allow c/",
    ]
    urls = ["h://a.b/xx", "h://a.b/yy", "h://c/", "h://d/"]
    classified_df = classify_urls(
        pages(spark, urls), create_rule_table(spark, lines), default="block"
    )
    expected = [("b/xx", "block"), ("a.b/", "allow"), ("c/", "block"), (None, "block")]
    assert_rows_equal(classified_df.select("rule", "verdict"), expected)


def test_classifies_edge_case_rows_and_preserves_input_columns(spark):
    rules = [
        ("block", "net", "/"),
        ("allow", "example.net", "/en/"),
        ("block", "org", ""),
    ]
    edge_case_rules = [
        ("block", None, "/"),
        ("block", "", "/"),
        (None, "planet", "/"),
        ("block", "ORG", None),
    ]
    pages_df = pages(spark, EDGE_CASE_URLS * 2)
    classified_df = classify_urls(pages_df, table(spark, rules[:2] + edge_case_rules))
    assert classified_df.columns == [*pages_df.columns, "path", "verdict"]
    assert_rows_equal(
        classified_df.select(*RESULT_COLS, "row"),
        [(*brute_force_match_rules(url, rules), "clash") for url in EDGE_CASE_URLS * 2],
    )


def test_handles_empty_pages_or_rules(spark):
    assert classify_urls(
        pages(spark, []), create_rule_table(spark, ["block net/"])
    ).isEmpty()
    classified_df = classify_urls(
        pages(spark, ["h://net/"]), create_rule_table(spark, [])
    )
    assert_rows_equal(
        classified_df.select(RESULT_COLS), [("h://net/", "net", "/", None, "allow")]
    )


@pytest.mark.parametrize(
    "rule", [("deny", "net", "/"), ("block", "net/en", "/"), ("block", "net", "en/")]
)
@pytest.mark.parametrize("canonical", [False, True])
def test_rejects_malformed_rule(spark, rule, canonical):
    with pytest.raises(ValueError, match="not a rule"):
        classify_urls(pages(spark, []), table(spark, [rule]), canonical=canonical)


def test_canonicalization_prevents_obfuscated_urls_from_bypassing_rules(spark, land):
    obfuscated_urls = [
        "h://me:pw@example.com/de/",
        "h://example.com:8080/de/",
        "h://example.com./de/",
        "h://example。com/de/",
    ]
    obfuscated_urls += [
        "h://%45xample.com/de/",
        "h://example.com/%64e/",
        "h://example.com//de/",
        "h://exam\tple.com/de/",
    ]
    obfuscated_urls += [
        "h://example.com/en/%2e%2E/de/",
        "h:\\\\example.com\\de\\",
        "h:///example.com/de/",
        "h://a.net",
    ]
    obfuscated_urls += ["h://a.org/~me/"]
    allowed_urls = [
        "h://example.com@a.org/de/",
        "h://example.com/%2564e/",
        "h://example.com%2Fde/",
        "h://example.com/DE/",
    ]
    tables_dir = land(
        pages=with_row_numbers(
            [{"url": url} for url in obfuscated_urls + allowed_urls], "page_id"
        )
    )
    rules = "block example.com/de/", "block net/", "block A.org./%7Eme/"
    assert url_verdicts(spark, tables_dir, rules).where("verdict = 'block'").isEmpty()
    blocked_df = (
        url_verdicts(spark, tables_dir, rules, canonical=True)
        .where("verdict = 'block'")
        .select("page_id")
    )
    assert_rows_equal(
        blocked_df, [(page_id,) for page_id, _ in enumerate(obfuscated_urls, 1)]
    )


def test_canonical_verdicts_match_reference_normalization(spark):
    rng = random.Random(0)
    rules = [("block", "a", "/"), ("allow", "a", "/a"), ("block", "é", "/")]
    parts = [
        *"aaaAÉ..////\\@:8+% \t。?",
        "..",
        "/../",
        "/./",
        "%2e",
        "%2F",
        "%3f",
        "%23",
        "%61",
        "%C3%A9",
        "%ff",
        "%20",
    ]
    urls = EDGE_CASE_URLS + [
        "http://" + "".join(rng.choices(parts, k=rng.randrange(12)))
        for _ in range(4000)
    ]
    expected = [
        (url, *brute_force_match_rules(reference_normalize_url(url), rules)[1:])
        for url in urls
    ]
    assert {row[3] for row in expected} == {None, "a/", "a/a", "é/"}
    classified_df = assert_scalable_plan(
        classify_urls(pages(spark, urls), table(spark, rules), canonical=True)
    )
    assert_rows_equal(classified_df.select(RESULT_COLS), expected)


def test_loads_large_rule_list_from_file(spark, land, tmp_path):
    (tmp_path / "rules.txt").write_text(
        "".join(f"block site{i}.example\r\n" for i in range(0, 100_000, 2))
    )
    tables_dir = land(
        pages=with_row_numbers(
            [{"url": f"http://www.site{i}.example"} for i in range(1, 9)], "page_id"
        )
    )
    classified_df = url_verdicts(spark, tables_dir, rule_files=str(tmp_path))
    assert "html" not in get_final_plan(classified_df)
    assert_rows_equal(
        classified_df.where("verdict = 'block'").select("page_id"),
        [(2,), (4,), (6,), (8,)],
    )


def test_verdicts_match_sql_on_full_table_and_edge_case_urls(spark, data_dir, land):
    for tables_dir in (
        data_dir,
        land(
            pages=with_row_numbers([{"url": url} for url in EDGE_CASE_URLS], "page_id")
        ),
    ):
        assert_query_matches_sql(spark, url_verdicts, tables_dir)
