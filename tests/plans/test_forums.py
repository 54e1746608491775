import re
from datetime import date, datetime, timedelta

import pytest

from gleanery import scratch
from gleanery.plans.forums import queries, storage
from gleanery.registry import get_all_queries, get_equivalent_sql
from gleanery.sources.landing import read_table
from gleanery.sources.versions import scan_current_version
from tests.support import (
    assert_query_matches_sql,
    assert_rows_equal,
    make_fetch,
    get_final_plan,
    with_row_numbers,
    list_part_files,
    collect_tuples,
    read_output_csv,
)


def post(date_text, title="아이오닉 누수", forum="forum_a", **overrides):
    """Build a forum post record. All posts and comments in this module are synthetic test data."""
    return {
        "forum": forum,
        "collected_at": datetime(2024, 1, 31),
        "date_text": date_text,
        "title": title,
    } | overrides


POSTS = with_row_numbers(
    [
        post("2024.01.05 (금)", time_text="23:59", comments="one\ntwo"),
        post(
            "2024.01.05 (금)",
            time_text="23:59",
            comments="",
            collected_at=datetime(2024, 2, 1),
        ),
        post("2024.01.02", time_text="24:00", body=""),
        post("2024.01.02", time_text="24:00"),
        post("2023.02.29", None, body='가람ev "소음"\r\n누수 \\'),
        post("2024-01-05 10:00:00", None, body="누수"),
        post(
            "2023-1-5 10:00:00",
            " 누벨gt ",
            "forum_b",
            body="방전, 진동",
            collected_at=datetime(2024, 3, 1, 1, 1, 1, 1),
        ),
        post("2024.01.05", "누", "forum_c", body="수", comments="누수"),
        post("No date_time", "No title", "forum_c"),
        post(None, "", "forum_c"),
    ]
)
QUERIES_WITH_SQL = [
    query
    for query in get_all_queries().values()
    if query.__module__ == queries.__name__ and get_equivalent_sql(query)
]


@pytest.fixture(scope="module")
def collected(land):
    return land(forum_posts=POSTS)


@pytest.fixture(scope="module")
def crawl(land):
    def make_listing_row_a(post_id, title):
        return f"<tr itemtype='x/Article'><td><a class=bsubject href='view?No={post_id}'> {title} </a><a class=bsubject>"

    def make_listing_row_c(post_id):
        return f"<tr class=ub-content><td class=gall_tit><a href='/board/view/?id=garage&amp;no={post_id}'>"

    def make_comment_c(date_html):
        return (
            f"<li class=ub-content><div class=cmt_txtbox> a <b>b</b></div>{date_html}"
        )

    listing_a = "".join(
        make_listing_row_a(*entry)
        for entry in [
            (1, "누수"),
            (1, "누수"),
            (2, "누수"),
            (3, "other"),
            (4, ""),
            (5, ""),
        ]
    )
    comments = make_comment_c("") + make_comment_c(
        "<span class=date_time> 01.05 <i>10:00</i></span>"
    )
    links = (
        "<em>30</em><a href='?page=12'> 12 </a><a href='?page=2'>2</a><a>1234567890</a>"
    )
    pager = f"<div class='bottom_paging_box iconpaging'>{links}</div>"
    replies = "<dd id=small_cmt_1>x<dd id=small_cmt_2><dd>no"
    pages_a = {
        "list": f"<table>{listing_a}<tr><td><a class=bsubject href=notice></table>",
        "view?No=1": "<span class=countGroup>1|2024.01.05 (금) 10:00</span>" + replies,
        "view?No=2": "<span class=countGroup>2024.01.04(목)09:00</span>",
        "view?No=3": "Too many requests",
        "view?No=4": None,
    }
    pages_c = {
        "board/lists/?page=1": "<table>"
        + "".join(map(make_listing_row_c, (1, 2, 3)))
        + "</table>"
        + pager,
        "board/lists/?page=2": "<a class='sp_pagingicon page_next'>",
        "board/view/?id=garage&no=1": f"<span class=title_subject> a <b>b</b></span><ul class=cmt_list>{comments}</ul>",
        "board/view/?id=garage&no=2": "<span class=gall_date title=''></span><div class=write_div></div>",
        "board/view/?id=garage&no=3": "<span class=gall_date>01.05</span>",
    }
    pages_by_site = {"forum_a": pages_a, "forum_c": pages_c}
    return land(
        crawl_pages=[
            make_fetch(site, f"https://f/{url}", html)
            for site in pages_by_site
            for url, html in pages_by_site[site].items()
        ]
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_queries_match_sql_on_edge_case_posts(spark, collected, query):
    assert_query_matches_sql(spark, query, collected)


def test_strict_mode_raises_on_unparseable_date(spark, land):
    assert (
        queries.forum_post_times(
            spark, land(forum_posts=POSTS[:4]), strict=True
        ).count()
        == 4
    )
    with pytest.raises(Exception, match="unreadable post date: 2023.02.29"):
        queries.forum_post_times(
            spark, land(forum_posts=POSTS[:5]), strict=True
        ).collect()


def test_forum_a_missing_fields_default_to_empty_strings(spark, crawl, tmp_path):
    posts_df = queries.forum_a_extract(spark, crawl, str(tmp_path)).drop(
        "listing_url", "post_url"
    )
    duplicate_rows = [("2024.01.05", "10:00", "누수", "", "x\n")] * 2
    assert_rows_equal(
        posts_df,
        [
            *duplicate_rows,
            ("2024.01.04", "09:00", "누수", "", ""),
            ("", "", "other", "", ""),
        ],
    )
    assert (
        list_part_files(tmp_path)[0]
        .read_bytes()
        .startswith(b"\xef\xbb\xbflisting_url,")
        and len(read_output_csv(tmp_path)) == 4
    )


def test_forum_c_uses_placeholders_and_drops_pages_missing_timestamp_attribute(
    spark, crawl
):
    posts_df = queries.forum_c_extract(spark, crawl).drop("listing_url", "post_url")
    assert_rows_equal(
        posts_df,
        [
            ("a b", "No date_time", "No content", "01.05 10:00: ab"),
            ("No title", "", "", None),
        ],
    )


def test_comments_are_numbered_without_gaps(spark, crawl):
    expected = [
        ("forum_a", 1, None, "x"),
        ("forum_a", 2, None, ""),
        ("forum_c", 1, "01.05 10:00", "ab"),
    ]
    assert_rows_equal(queries.forum_comment_rows(spark, crawl).drop("url"), expected)


def test_pager_counts_and_unfetched_posts(spark, crawl):
    assert_rows_equal(
        queries.forum_pager_counts(spark, crawl).drop("url"), [(12, False), (0, False)]
    )
    expected_unfetched = [
        ("forum_a", "https://f/view?No=4", 1, 1),
        ("forum_a", "https://f/view?No=5", 1, 0),
    ]
    assert_rows_equal(queries.forum_unfetched_posts(spark, crawl), expected_unfetched)


def test_unfetched_listings_preserve_search_keyword(spark, land):
    listing_a = "<table><tr itemtype=/Article><td><a class=bsubject href=view>"
    links = "".join(
        f"<a href='?{query_string}'>"
        for query_string in (
            "page=2&amp;pos=1",
            "page=1&amp;pos=2",
            "page=3&amp;pos=1#x",
        )
    )
    pages = {
        ("forum_a", "s_key=a+b&page=1"): listing_a,
        ("forum_a", "s_key=a+b&page=2"): listing_a,
        ("forum_a", "s_key=done"): listing_a,
        ("forum_a", "page=2&s_key=done"): "<table>",
        (
            "forum_b",
            "page=9&s_keyword=%EB%88%84",
        ): "<table><tr class='ub-content us-post'><td><a class=subject href=x>",
        ("forum_b", "page=1&s_keyword=failed"): None,
        (
            "forum_c",
            "page=1&pos=1&s_keyword=k",
        ): f"<div class='bottom_paging_box iconpaging'>{links}",
        ("forum_c", "s_keyword=k&page=1&pos=2"): "",
        ("forum_c", "page=2&pos=1&s_keyword=other"): "",
        ("forum_c", "page=3&pos=1&s_keyword=k"): None,
    }
    tables = land(
        crawl_pages=[
            make_fetch(site, f"https://f/?{query_string}", html)
            for (site, query_string), html in pages.items()
        ]
    )
    expected = [
        ("forum_a", "https://f/?s_key=a+b&page=3", "a b", 3, 1, 0),
        ("forum_b", "https://f/?page=10&s_keyword=%EB%88%84", "누", 10, 1, 0),
        ("forum_b", "https://f/?page=1&s_keyword=failed", "failed", 1, 0, 1),
        ("forum_c", "https://f/?page=2&pos=1&s_keyword=k", "k", 2, 1, 0),
        ("forum_c", "https://f/?page=3&pos=1&s_keyword=k", "k", 3, 1, 1),
    ]
    assert_rows_equal(queries.forum_unfetched_listings(spark, tables), expected)


@pytest.mark.parametrize(
    "query", [queries.forum_comment_rows, queries.forum_unfetched_posts]
)
def test_html_is_scanned_once_across_all_forums(spark, crawl, monkeypatch, query):
    plans, original_save = [], scratch._save
    monkeypatch.setattr(
        scratch,
        "_save",
        lambda df, path: plans.append(get_final_plan(df)) or original_save(df, path),
    )
    plans.append(get_final_plan(query(spark, crawl)))
    assert len(re.findall(r"FileScan parquet \[[^]]*html", "".join(plans))) == 1


def test_unclosed_anchor_does_not_truncate_post_body(spark, land):
    listing_html = "<table><tr itemtype=/Article><td><a class=bsubject href=post>"
    post_html = "<a name=top><div class=bodyCont>see <a href=y>this</a> leak</div>"
    tables = land(
        crawl_pages=[
            make_fetch("forum_a", "https://f/", listing_html),
            make_fetch("forum_a", "https://f/post", post_html),
        ]
    )
    assert_rows_equal(
        queries.forum_a_extract(spark, tables).select("body"), [("seethisleak",)]
    )


def test_topic_report_resumes_from_any_stage_without_source_pages(
    spark, crawl, land, tmp_path
):
    expected = [("누수", "https://f/view?No=2", date(2024, 1, 4), 2, 1, 1)]
    assert_rows_equal(queries.forum_topic_report(spark, crawl, str(tmp_path)), expected)
    for stage in ("transform", "load", "report"):
        assert_rows_equal(
            queries.forum_topic_report(spark, land(), str(tmp_path), start_at=stage),
            expected,
        )
    assert_rows_equal(
        scan_current_version(spark, str(tmp_path / "posts")).select("post_id"),
        [(1,), (2,), (3,), (4,)],
    )


def test_append_to_history_is_noop_for_empty_input(spark, tmp_path):
    history_dir = tmp_path / "history"
    posts_df = spark.createDataFrame([("u",)], "post_url string")
    assert (
        storage.append_to_history(posts_df.limit(0), str(history_dir)).isEmpty()
        and not history_dir.exists()
    )
    storage.append_to_history(posts_df, str(history_dir))
    files_before = list_part_files(history_dir)
    assert (
        storage.append_to_history(posts_df.limit(0), str(history_dir)).count() == 1
        and list_part_files(history_dir) == files_before
    )


def test_table_load_overwrites_on_rerun_and_sorts_csv_oldest_first(
    spark, collected, tmp_path, as_if_large
):
    for _ in range(2):
        assert queries.forum_table_load(spark, collected, str(tmp_path)).count() == len(
            POSTS
        )
    assert [
        int(row["row_no"]) for row in read_output_csv(tmp_path / "dated_posts")
    ] == [7, 3, 4, 1, 2, 5, 6, 8, 9, 10]


def test_incremental_load_replay_restores_only_missing_rows(
    spark, collected, tmp_path, as_if_large
):
    expected = collect_tuples(
        queries.forum_incremental_load(spark, collected, str(tmp_path))
    )
    *remaining_files, largest_file = sorted(
        list_part_files(tmp_path), key=lambda part_file: part_file.stat().st_size
    )
    largest_file.unlink()
    assert_rows_equal(
        queries.forum_incremental_load(spark, collected, str(tmp_path)), expected
    )
    assert all(part_file.exists() for part_file in remaining_files)


def test_issue_alerts_fire_once_per_spike_and_ignore_steady_volume_and_duplicates(
    spark, land, tmp_path
):
    def date_at(offset_days):
        return date(2024, 1, 1) + timedelta(offset_days)

    daily_counts = [8] * 20 + [40, 60, 8]
    posts = [
        post(f"{date_at(offset):%Y.%m.%d}", body=str(i))
        for offset, count in enumerate(daily_counts)
        for i in range(count)
    ]
    posts += [
        post("2024.01.10", "가람EV 소음", comments="x\n" * comment_count)
        for comment_count in range(4)
    ]
    scores_df = queries.forum_issue_alerts(
        spark, land(forum_posts=with_row_numbers(posts)), str(tmp_path)
    )
    assert scores_df.count() == 24 and scores_df.where("score >= 3").count() == 2
    alerts_df = scan_current_version(spark, str(tmp_path / "issue_alerts"))
    assert_rows_equal(alerts_df, [("아이오닉", "누수", date_at(20), 40, 0, 4.0)])
