"""Check queries with no SQL equivalent against brute-force reference implementations on the same tables."""

import csv
import json
import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise, product
from urllib.parse import parse_qs, parse_qsl, urljoin, urlsplit

import numpy as np
import pandas as pd
import pytest

from gleanery.plans.forums.queries import forum_issue_daily_mentions
from gleanery.registry import get_all_queries, get_equivalent_sql
from gleanery.sources.landing import get_table_path
from tests.models import sites
from tests.models.geography import (
    ReferenceRoadNetwork,
    find_dense_clusters,
    is_valid,
    find_pairs_within,
)
from tests.models.html import latest, parse_html, build_table_grid
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    prefetch_query_results,
    stored,
)

FORUMS = ["forum_a", "forum_b", "forum_c"]
DAY_PART_NAMES = ["Night", "Morning", "Day", "Evening"]


@pytest.fixture(scope="module")
def run(spark, data_dir):
    queries_without_sql = {
        name: query
        for name, query in get_all_queries().items()
        if not get_equivalent_sql(query)
    }
    yield from prefetch_query_results(spark, data_dir, queries_without_sql)


@pytest.fixture(scope="module")
def fetches(data_dir):
    return stored(data_dir, "crawl_pages")


@pytest.fixture(scope="module")
def positions(data_dir):
    return sites.parse_geocoded_positions(stored(data_dir, "geocodes"))


@pytest.fixture(scope="module")
def clean_trips(data_dir):
    trips = pd.read_parquet(get_table_path(data_dir, "taxi_trips")).dropna()
    return trips[
        (trips.trip_distance > 0)
        & (trips.tpep_dropoff_datetime > trips.tpep_pickup_datetime)
    ]


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def get_first_listing_per_place(data_dir, kind):
    rows = sorted(stored(data_dir, "places"), key=lambda row: -row["row_no"])
    return {row["place_id"]: row for row in rows if row["kind"] == kind}


def get_query_param(url, name):
    return parse_qs(urlsplit(url).query, keep_blank_values=True).get(name, [None])[0]


class TestWeather:
    @pytest.fixture
    def hours(self, fetches, clean_trips):
        pickup_counts = Counter(
            (time.date(), time.hour) for time in clean_trips.tpep_pickup_datetime
        )
        return [
            reading
            | {
                "pickup_hour": hour,
                "trip_count": pickup_counts[reading["weather_date"], hour],
            }
            for reading in sites.weather(fetches)
            for hour in range(24)
            if reading["city"] == "port-velmar"
            and DAY_PART_NAMES[hour // 6] == reading["day_part"]
        ]

    @pytest.fixture
    def parts(self, hours):
        groups = group_rows(hours, "weather_date", "day_part").values()
        return [
            rows[0] | {"trip_count": sum(row["trip_count"] for row in rows)}
            for rows in groups
        ]

    def test_extract(self, run, fetches):
        assert_rows_equal(run("weather_extract"), sites.weather(fetches))

    def test_hourly_demand(self, run, hours):
        assert_rows_equal(run("weather_hourly_demand"), hours)

    def test_day_part_demand(self, run, parts):
        assert_rows_equal(run("weather_day_part_demand"), parts)

    def test_demand_correlation(self, run, parts):
        long_df = pd.DataFrame(parts).rename(
            columns={"temp_c": "temp", "trip_count": "trips"}
        )
        wide_df = long_df.pivot(
            index="weather_date", columns="day_part", values=["temp", "trips"]
        ).astype(float)
        wide_df.columns = [
            f"{day_part.lower()}_{measure}" for measure, day_part in wide_df.columns
        ]
        corr = wide_df.corr().astype(object).replace({np.nan: None})
        expected = [
            (a, b, int((wide_df[a] + wide_df[b]).count()), corr[a][b])
            for a, b in product(wide_df, wide_df)
        ]
        assert_rows_equal(run("weather_demand_correlation"), expected)

    def test_demand_linear_fit(self, run, parts):
        expected = []
        for day_part, rows in pd.DataFrame(parts).dropna().groupby("day_part"):
            slope, intercept = np.polyfit(rows.temp_c, rows.trip_count, 1)
            mse = np.mean((rows.trip_count - slope * rows.temp_c - intercept) ** 2)
            expected.append(
                (
                    day_part,
                    len(rows),
                    slope,
                    intercept,
                    mse**0.5,
                    1 - mse / np.var(rows.trip_count),
                )
            )
        assert_rows_equal(run("weather_demand_fit"), expected)


class TestPages:
    def test_book_text(self, run, fetches):
        books = latest(fetches, "books").values()
        assert_rows_equal(
            run("book_text_extract"),
            [book | {"page_text": book["page"].text.strip()} for book in books],
        )

    def test_book_word_count(self, run, fetches):
        word_counts = Counter(
            word
            for book in latest(fetches, "books").values()
            for word in book["page"].text.split()
        )
        assert_rows_equal(run("book_word_count"), word_counts.items())

    def test_links(self, run, fetches):
        expected = []
        for fetch in fetches:
            links = [
                link
                for link in parse_html(fetch["html"] or "").all("a")
                if link.get("href") is not None
            ]
            for link_no, link in enumerate(links, 1):
                url = urljoin(fetch["url"], link.get("href").strip())
                page = get_query_param(url, "page") or ""
                url_parts = urlsplit(url).path.rpartition("/")[2], (
                    int(page) if re.fullmatch("[0-9]{1,9}", page) else None
                )
                expected.append(
                    (fetch["fetch_id"], link_no, link.text.strip(), url, *url_parts)
                )
        assert_rows_equal(run("page_links"), expected)

    def test_table_cells(self, run, fetches):
        expected = [
            (
                fetch["fetch_id"],
                table_no,
                *cell_position,
                cell.tag == "th",
                cell.collapsed,
            )
            for fetch in fetches
            for table_no, table in enumerate(
                parse_html(fetch["html"] or "").all("table"), 1
            )
            for cell_position, cell in build_table_grid(table).items()
        ]
        assert_rows_equal(run("page_table_cells"), expected)

    def test_fields(self, run, data_dir):
        expected = []
        for row in stored(data_dir, "pages"):
            title, heading, html, article = map(
                parse_html(row["html"] or "").one, ("title", "h1", "html", "article")
            )
            texts = sites.packed(title, "No title"), sites.packed(heading, None)
            expected.append(
                (
                    row["page_id"],
                    *texts,
                    html and html.get("lang"),
                    sites.packed(article, "No content"),
                )
            )
        assert_rows_equal(run("page_fields"), expected)

    def test_articles(self, run, data_dir):
        web_pages = [
            row | {"site": "web", "fetch_id": row["page_id"]}
            for row in stored(data_dir, "pages")
        ]
        news_pages = sorted(
            stored(data_dir, "news_pages"),
            key=lambda row: (row["fetched_at"], row["fetch_id"]),
        )
        assert_rows_equal(
            run("news_article_load"),
            sites.articles(
                [*news_pages, *sorted(web_pages, key=lambda row: row["fetch_id"])]
            ),
        )


class TestIncidents:
    @pytest.fixture
    def incidents(self, fetches, positions):
        return list(
            sites.parse_typed_incidents(
                latest(fetches, "incidents").values(), positions
            )
        )

    def test_extract(self, run, fetches):
        assert_rows_equal(
            run("incident_extract"),
            sites.parse_incident_reports(latest(fetches, "incidents").values()),
        )

    def test_table_load(self, run, incidents):
        assert_rows_equal(
            run("incident_table_load").drop("operations", "timestamp_text"), incidents
        )

    @pytest.fixture
    def current(self, incidents):
        oldest_first = sorted(
            incidents,
            key=lambda report: (
                report["fetched_at"],
                report["fetch_id"],
                report["row_pos"],
            ),
        )
        return {
            report["incident_id"]: report
            for report in oldest_first
            if report["incident_id"] is not None
        }.values()

    def test_upsert(self, run, current):
        assert_rows_equal(run("incident_upsert"), current)

    def test_hotspots(self, run, current, data_dir):
        stops = stored(data_dir, "bus_stops")
        expected = []
        for members in find_dense_clusters(current, 0.5, 20):
            min_id = min(member["incident_id"] for member in members)
            centre = max(
                members,
                key=lambda member: (member["nearby_weight"], -member["incident_id"]),
            )
            victims = [
                sum(member[name] or 0 for member in members)
                for name in ("victims_killed", "victims_injured")
            ]
            path_ids = {
                stop["path_id"] for _, stop, _ in find_pairs_within(members, stops, 0.5)
            }
            expected.append(
                (
                    min_id,
                    len(members),
                    centre["latitude"],
                    centre["longitude"],
                    *victims,
                    len(path_ids),
                )
            )
        assert_rows_equal(run("incident_hotspot_report"), expected)

    def test_crawl_coverage(self, run, fetches):
        pages = latest(fetches, "incidents")
        daily_counts = defaultdict(lambda: np.zeros(3, int))
        for url, fetch in pages.items():
            day = sites.try_parse_date(get_query_param(url, "day") or "", "%Y-%m-%d")
            if day and get_query_param(url, "page") is None:
                last_page_links = [
                    link
                    for link in fetch["page"].all("a")
                    if link.get("title") == "Go to last page"
                ]
                cells = [
                    td.collapsed
                    for table in fetch["page"].all("table", "responsive")
                    for td in table.all("td")
                ]
                page_count = (
                    int(get_query_param(last_page_links[0].get("href"), "page")) + 1
                    if last_page_links
                    else int(cells != ["No Available Data"])
                )
                daily_counts[day] += (
                    1,
                    page_count,
                    sum(
                        f"{url}&page={page}" not in pages
                        for page in range(1, page_count)
                    ),
                )
        date_range = [
            min(daily_counts) + timedelta(offset)
            for offset in range((max(daily_counts) - min(daily_counts)).days + 1)
        ]
        assert_rows_equal(
            run("incident_crawl_coverage"),
            [(day, *daily_counts[day].tolist()) for day in date_range],
        )

    def test_alerts(self, run, fetches, positions, data_dir):
        pages = [
            fetch for fetch in fetches if fetch["site"] == "incidents" and fetch["html"]
        ]
        reports = [
            report
            for report in sites.parse_typed_incidents(pages, positions)
            if report["incident_id"] is not None
        ]
        nearby_pairs = sorted(
            find_pairs_within(
                get_first_listing_per_place(data_dir, "home").values(), reports, 0.5
            ),
            key=lambda pair: -pair[2],
        )
        alerts = {
            (home["place_id"], report["incident_id"]): km
            for home, report, km in nearby_pairs
        }
        assert_rows_equal(
            run("incident_alert_stream"), [(*key, km) for key, km in alerts.items()]
        )

    def test_listing_surroundings(self, run, fetches, positions, incidents, data_dir):
        listings = {
            listing["address"]: listing
            for listing in sites.listings(fetches, positions)
            if is_valid(listing)
        }
        path_ids = defaultdict(set)
        distances = defaultdict(list)
        incident_ids = defaultdict(set)
        for listing, stop, km in find_pairs_within(
            listings.values(), stored(data_dir, "bus_stops"), 0.5
        ):
            path_ids[listing["address"]].add(stop["path_id"])
            distances[listing["address"]].append(km)
        for listing, incident, _ in find_pairs_within(
            listings.values(), incidents, 0.5
        ):
            incident_ids[listing["address"]].add(incident["incident_id"])
        expected = [
            (
                address,
                len(path_ids[address]),
                min(distances[address], default=None),
                len(incident_ids[address] - {None}),
            )
            for address in listings
        ]
        assert_rows_equal(run("listing_surroundings"), expected)


class TestListings:
    def test_neighborhood_slugs(self, run, fetches):
        assert_rows_equal(run("neighborhood_slugs"), sites.parse_neighborhoods(fetches))

    @pytest.mark.parametrize("name", ["listing_extract", "listing_geocode"])
    def test_listings(self, run, fetches, positions, name):
        assert_rows_equal(run(name), sites.listings(fetches, positions))

    def test_geocode_backlog(self, run, fetches, positions, data_dir):
        requests = group_rows(stored(data_dir, "geocodes"), "address")
        expected = []
        for address, listing_count in Counter(
            listing["address"] for listing in sites.listings(fetches, positions)
        ).items():
            if address is not None and address not in positions:
                request_times = [
                    request["requested_at"] for request in requests[(address,)]
                ]
                expected.append(
                    (
                        address,
                        listing_count,
                        len(request_times),
                        max(request_times, default=None),
                    )
                )
        assert_rows_equal(run("geocode_backlog"), expected)


class TestForums:
    @pytest.mark.parametrize("site", FORUMS)
    def test_posts(self, run, fetches, site):
        assert_rows_equal(run(f"{site}_extract"), sites.forum_posts(fetches, site))

    def test_comments(self, run, fetches):
        expected = [
            (site, url, comment_no, *comment)
            for site in FORUMS
            for url, fetch in latest(fetches, site).items()
            for comment_no, comment in enumerate(
                sites.extract_forum_comments(site, fetch["page"]), 1
            )
        ]
        assert_rows_equal(run("forum_comment_rows"), expected)

    def test_pager_counts(self, run, fetches):
        expected = []
        for url, fetch in latest(fetches, "forum_c").items():
            pager = fetch["page"].one("div", "bottom_paging_box", "iconpaging")
            if urlsplit(url).path == "/board/lists/" and pager:
                page_numbers = [
                    int(link.text)
                    for link in pager.all("a")
                    if link.text.strip().isdigit()
                ]
                expected.append(
                    (
                        url,
                        max([1, *page_numbers]),
                        bool(pager.one("a", "sp_pagingicon", "page_next")),
                    )
                )
            elif urlsplit(url).path == "/board/lists/":
                expected.append((url, 0, False))
        assert_rows_equal(run("forum_pager_counts"), expected)

    def test_unfetched_posts(self, run, fetches):
        attempts = Counter((fetch["site"], fetch["url"]) for fetch in fetches)
        link_counts = Counter()
        for site in FORUMS:
            pages = latest(fetches, site)
            for url, fetch in pages.items():
                post_urls = [
                    urljoin(url, link.get("href"))
                    for link in sites.extract_forum_links(site, fetch["page"])
                ]
                link_counts.update(
                    (site, post_url) for post_url in post_urls if post_url not in pages
                )
        assert_rows_equal(
            run("forum_unfetched_posts"),
            [(*key, count, attempts[key]) for key, count in link_counts.items()],
        )

    def test_unfetched_listings(self, run, fetches):
        def make_search_key(site, url, **overrides):
            return site, frozenset(
                (dict(parse_qsl(urlsplit(url).query)) | overrides).items()
            )

        discovered, fetched = set(), set()
        for site, keyword_param in zip(FORUMS, ("s_key", "s_keyword", "s_keyword")):
            searches = [
                fetch
                for fetch in fetches
                if fetch["site"] == site
                and get_query_param(fetch["url"], keyword_param)
            ]
            discovered |= {make_search_key(site, fetch["url"]) for fetch in searches}
            for url, fetch in latest(searches, site).items():
                fetched.add(make_search_key(site, url))
                if site != "forum_c" and sites.extract_forum_links(site, fetch["page"]):
                    discovered.add(
                        make_search_key(
                            site, url, page=str(int(get_query_param(url, "page")) + 1)
                        )
                    )
                elif pager := fetch["page"].one(
                    "div", "bottom_paging_box", "iconpaging"
                ):
                    discovered |= {
                        make_search_key(
                            site,
                            a.get("href"),
                            s_keyword=get_query_param(url, keyword_param),
                        )
                        for a in pager.all("a")
                    }
        rows = collect_dicts(run("forum_unfetched_listings"))
        assert Counter(
            make_search_key(row["site"], row["listing_url"]) for row in rows
        ) == Counter(discovered - fetched)
        assert all(
            row["keyword"] in dict(parse_qsl(row["listing_url"])).values()
            for row in rows
        )

    def test_history_append(self, run, fetches, data_dir):
        existing = [
            post | {"post_url": None}
            for post in stored(data_dir, "forum_posts")
            if post["forum"] == "forum_c"
        ]
        incoming = [
            post | {"row_no": None} for post in sites.forum_posts(fetches, "forum_c")
        ]
        expected = [
            {name: None if value == "" else value for name, value in post.items()}
            for post in existing + incoming
        ]
        assert_rows_equal(run("forum_history_append"), expected)

    def test_topic_report(self, run, fetches):
        posts_by_title = defaultdict(set)
        for post in sites.forum_posts(fetches, "forum_a"):
            day = sites.try_parse_date(post["date_text"], "%Y.%m.%d")
            if day and ("누수" in post["title"] or "누수" in post["body"]):
                posts_by_title[post["title"]].add((day, post["post_url"]))
        earliest_posts = {title: min(posts) for title, posts in posts_by_title.items()}
        days = [day for day, _ in earliest_posts.values()]
        expected = [
            (
                title,
                url,
                day,
                len(posts_by_title[title]),
                days.count(day),
                sum(other <= day for other in days),
            )
            for title, (day, url) in earliest_posts.items()
        ]
        assert_rows_equal(run("forum_topic_report"), expected)

    def test_issue_similarity(self, run, spark, data_dir):
        daily_mentions = sorted(
            collect_dicts(forum_issue_daily_mentions(spark, data_dir)),
            key=lambda row: row["post_date"],
        )
        counts = {
            issue: [row["posts"] for row in rows]
            for issue, rows in group_rows(daily_mentions, "model", "defect").items()
        }
        normalized_series = {
            issue: [posts / max(series) for posts in series]
            for issue, series in counts.items()
        }

        def compute_dtw_distance(a, b):
            costs = defaultdict(lambda: np.inf, {(-1, -1): 0.0})
            for (i, x), (j, y) in product(enumerate(a), enumerate(b)):
                costs[i, j] = abs(x - y) + min(
                    costs[i - 1, j], costs[i, j - 1], costs[i - 1, j - 1]
                )
            return costs[len(a) - 1, len(b) - 1]

        expected = []
        for issue, series in normalized_series.items():
            distances = {
                other: compute_dtw_distance(series, normalized_series[other])
                for other in normalized_series
                if other != issue
            }
            ranked = sorted(
                distances, key=lambda other: (round(distances[other], 9), other)
            )
            expected += [
                (*issue, *other, distances[other], rank)
                for rank, other in enumerate(ranked, 1)
            ]
        assert_rows_equal(run("forum_issue_similarity"), expected)


class TestPress:
    @pytest.fixture
    def covering(self, run):
        articles = collect_dicts(run("news_article_load").where("site <> 'web'"))
        texts = [
            f"{article['title'] or ''}\n{article['body']}".upper()
            for article in articles
        ]
        return lambda issue: [
            article
            for article, text in zip(articles, texts)
            if all(word in text for word in issue)
        ]

    @staticmethod
    def dates(articles):
        return sorted(
            {
                article["published_at"].date()
                for article in articles
                if article["published_at"]
            }
        )

    def test_news_impact(self, run, spark, data_dir, covering):
        expected = []
        for issue, days in group_rows(
            collect_dicts(forum_issue_daily_mentions(spark, data_dir)),
            "model",
            "defect",
        ).items():
            start_date, news_date = min(day["post_date"] for day in days), min(
                self.dates(covering(issue)), default=None
            )
            before = [
                day["posts"]
                for day in days
                if not news_date or day["post_date"] < news_date
            ]
            after = [
                day["posts"]
                for day in days
                if news_date and day["post_date"] >= news_date
            ]
            rates = [
                sum(counts) / len(counts) if counts else None
                for counts in (before, after)
            ]
            expected.append(
                (
                    *issue,
                    start_date,
                    news_date,
                    news_date and (news_date - start_date).days,
                    sum(before),
                    sum(after),
                    *rates,
                )
            )
        assert_rows_equal(run("issue_news_impact"), expected)

    def test_monitor_report(self, run, covering):
        ranked = sorted(
            collect_dicts(run("forum_issue_similarity")),
            key=lambda pair: pair["similarity_rank"],
        )
        pairs_by_issue = group_rows(ranked, "model", "defect")
        expected = []
        for issue, days in group_rows(
            collect_dicts(run("forum_issue_alerts")), "model", "defect"
        ).items():
            alert_dates = [day["post_date"] for day in days if day["is_alert"]]
            articles = covering(issue)
            similar_issues = [
                {"model": pair["other_model"], "defect": pair["other_defect"]}
                for pair in pairs_by_issue[issue][:3]
            ]
            mention_stats = sum(day["posts"] for day in days), max(
                day["score"] for day in days
            )
            alert_stats = (
                len(alert_dates),
                max(alert_dates, default=None),
                similar_issues if alert_dates else [],
            )
            expected.append(
                (
                    *issue,
                    *mention_stats,
                    *alert_stats,
                    len(articles),
                    self.dates(articles),
                )
            )
        assert_rows_equal(run("issue_monitor_report"), expected)


class TestRoads:
    @pytest.fixture
    def roads(self, data_dir):
        return ReferenceRoadNetwork(
            stored(data_dir, "road_nodes"), stored(data_dir, "road_edges")
        )

    @pytest.fixture
    def routes(self, data_dir):
        stops = sorted(
            filter(is_valid, stored(data_dir, "bus_stops")),
            key=lambda stop: stop["row_no"],
        )
        return {
            path_id: route for (path_id,), route in group_rows(stops, "path_id").items()
        }

    @pytest.fixture
    def legs(self, data_dir, roads, routes):
        schools = get_first_listing_per_place(data_dir, "school")
        legs = {}
        for path_id, route in routes.items():
            school = schools.get(route[-1]["school_id"])
            waypoints = route + [school] if school and is_valid(school) else route
            legs[path_id] = list(
                pairwise(roads.nearest(waypoint)[0] for waypoint in waypoints)
            )
        return legs

    def test_connected_components(self, run, roads):
        assert_rows_equal(run("road_components"), roads.components())

    def test_leg_paths(self, run, roads, legs):
        paths = collect_dicts(run("route_leg_paths"))
        expected = [
            (path_id, leg_no, *endpoints)
            for path_id in legs
            for leg_no, endpoints in enumerate(legs[path_id], 1)
        ]
        assert sorted(tuple(path.values())[:4] for path in paths) == sorted(expected)
        for path in paths:
            roads.check_path(
                path["from_node"], path["to_node"], path["length_m"], path["nodes"]
            )
            path_nodes = [
                {"node_id": node, **coords}
                for node, coords in zip(path["nodes"] or [], path["coordinates"] or [])
            ]
            assert path_nodes == [roads.nodes[node] for node in path["nodes"] or []]

    def test_map_features_connect_endpoints_of_each_routed_leg(self, run, roads, legs):
        def get_lon_lat(node):
            return [roads.nodes[node]["longitude"], roads.nodes[node]["latitude"]]

        expected = {
            (path_id, leg_no): [get_lon_lat(source), get_lon_lat(target)]
            for path_id in legs
            for leg_no, (source, target) in enumerate(legs[path_id], 1)
            if source != target and target in roads.costs([source], until=target)
        }
        lines = {}
        for row in collect_dicts(run("route_map_features").where("kind LIKE 'leg%'")):
            geometry_type, coordinates = json.loads(row["feature"])["geometry"].values()
            lines[row["path_id"], row["item"]] = (
                coordinates if geometry_type == "MultiLineString" else [coordinates]
            )
        assert {
            leg: [parts[0][0], parts[-1][-1]] for leg, parts in lines.items()
        } == expected
        assert all(
            abs(a[0] - b[0]) <= 180
            for parts in lines.values()
            for part in parts
            for a, b in pairwise(part)
        )

    def test_school_distances(self, run, roads, data_dir):
        schools = get_first_listing_per_place(data_dir, "school").items()
        targets = {
            school_id: roads.nearest(school)[0]
            for school_id, school in schools
            if is_valid(school)
        }
        rows = collect_dicts(run("school_road_distances"))
        assert sorted(row["node_id"] for row in rows) == sorted(roads.nodes)
        actual = {row["node_id"]: (row["distance_m"], row["school_id"]) for row in rows}
        roads.check_nearest_targets(
            targets,
            {
                node: nearest
                for node, nearest in actual.items()
                if nearest != (None, None)
            },
        )

    def test_home_school_routes(self, run, roads, routes, legs, data_dir):
        nearby_pairs = find_pairs_within(
            get_first_listing_per_place(data_dir, "home").values(),
            stored(data_dir, "bus_stops"),
            0.5,
        )
        home_routes = {
            (home["place_id"], stop["path_id"]) for home, stop, _ in nearby_pairs
        }
        leg_lengths = {
            path_id: [roads.costs([a], until=b).get(b) for a, b in legs[path_id]]
            for path_id in legs
        }
        route_stats = {
            path_id: (
                routes[path_id][-1]["school_id"],
                len(lengths),
                lengths.count(None),
                sum(filter(None, lengths), 0.0),
            )
            for path_id, lengths in leg_lengths.items()
        }
        result_df = run("home_school_routes")
        assert_rows_equal(
            result_df.drop("geometry"),
            [
                (house_id, path_id, *route_stats[path_id])
                for house_id, path_id in home_routes
            ],
        )
        for route in collect_dicts(result_df.select("path_id", "geometry").distinct()):
            points_by_leg = group_rows(route["geometry"], "leg_no")
            routed_legs = [
                leg_no
                for leg_no, length in enumerate(leg_lengths[route["path_id"]], 1)
                if length is not None
            ]
            assert [leg_no for (leg_no,) in points_by_leg] == routed_legs
            for (leg_no,), points in points_by_leg.items():
                endpoint_latitudes = [
                    roads.nodes[node]["latitude"]
                    for node in legs[route["path_id"]][leg_no - 1]
                ]
                assert [
                    points[0]["latitude"],
                    points[-1]["latitude"],
                ] == endpoint_latitudes


class TestEstimates:
    def test_approx_quartiles_are_within_rank_error_bound(self, run, clean_trips):
        durations = clean_trips.tpep_dropoff_datetime.dt.floor(
            "s"
        ) - clean_trips.tpep_pickup_datetime.dt.floor("s")
        trips = clean_trips.rename(
            columns={"trip_distance": "miles", "fare_amount": "fare"}
        )
        trips["minutes"] = durations.dt.total_seconds() / 60
        rows = collect_dicts(run("taxi_quartiles_approx"))
        assert len(rows) == 3 * trips.file_month.nunique()
        for row in rows:
            values = np.sort(
                trips[trips.file_month == row["file_month"]][row["measure"]]
            )
            assert (row["n"], row["minimum"], row["maximum"]) == (
                len(values),
                values[0],
                values[-1],
            )
            for name, p in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
                rank_bounds = (
                    np.floor((p - 0.001) * len(values)),
                    np.ceil((p + 0.001) * len(values)) + 1,
                )
                low, high = values[np.clip(rank_bounds, 1, len(values)).astype(int) - 1]
                assert low <= row[name] <= high

    def test_frequent_words_are_all_reported_within_error_bound(self, run, data_dir):
        counts = Counter(
            word
            for document in stored(data_dir, "documents")
            for word in (document["text"] or "").split()
        )
        total = counts.total()
        reported = {
            row["word"]: row for row in collect_dicts(run("frequent_words_approx"))
        }
        assert reported.keys() >= {
            word for word, count in counts.items() if count >= 0.001 * total
        }
        for word, row in reported.items():
            assert row["total_words"] == total and counts[word] >= 0.0009 * total
            assert 0 <= counts[word] - row["estimate"] <= 0.0001 * total

    def test_approx_distinct_reviewers_are_within_5_percent(self, run, data_dir):
        users_by_product = defaultdict(list)
        for row in stored(data_dir, "file_lines"):
            fields = (
                next(csv.reader([row["line"]]), [])
                if row["line"].count('"') % 2 == 0
                else []
            )
            is_valid_rating = (
                len(fields) >= 4
                and fields[1]
                and re.fullmatch(r"\s*\d+(\.\d+)?\s*", fields[2])
            )
            if row["dataset"] == "products" and is_valid_rating:
                users_by_product[fields[1]].append(fields[0])
        rows = collect_dicts(run("product_reviewers_approx"))
        assert {row["prod_id"]: row["ratings"] for row in rows} == {
            prod_id: len(users) for prod_id, users in users_by_product.items()
        }
        for row in rows:
            assert row["reviewers"] == pytest.approx(
                len(set(users_by_product[row["prod_id"]]) - {""}), rel=0.05
            )

    def test_classifier_accuracy_is_at_least_75_percent(self, run, data_dir):
        tweets = [
            tweet
            for tweet in stored(data_dir, "tweets")
            if tweet["sentiment"] in (0, 4)
        ]
        held_out = {
            t["row_no"]: t["sentiment"]
            for t in tweets
            if t["tweet_id"] is not None and t["tweet_id"] % 5 == 0
        }
        rows = collect_dicts(run("sentiment_classifier"))
        assert {row["row_no"]: row["sentiment"] for row in rows} == held_out
        assert all(
            0 <= row["score"] <= 1 and row["predicted"] == 4 * (row["score"] >= 0.5)
            for row in rows
        )
        if len(tweets) - len(held_out) >= 2000:
            assert (
                np.mean([row["predicted"] == row["sentiment"] for row in rows]) >= 0.75
            )
