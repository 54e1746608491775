"""Reference parsers that extract each site's records one page at a time."""

import json
import re
from datetime import datetime
from urllib.parse import urljoin

from tests.models.html import latest, parse_html, build_table_grid

INCIDENT_COUNT_COLS = [
    "victims_killed",
    "victims_injured",
    "suspects_killed",
    "suspects_injured",
    "suspects_arrested",
]
INCIDENT_TABLE_COLS = [
    "incident_id",
    "incident_date",
    "state",
    "city_or_county",
    "address",
    *INCIDENT_COUNT_COLS,
]


def try_parse_date(text, date_format):
    try:
        return datetime.strptime(text, date_format).date()
    except ValueError:
        return None


def try_parse_json(text):
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def packed(node, default=""):
    return node.packed if node else default


def parse_gdp_snapshots(fetches, editions):
    countries_by_continent = {}
    valid_rows = [
        row for row in editions if None not in (row["continent"], row["country"])
    ]
    for edition, continent in sorted(
        {(row["edition"], row["continent"]) for row in valid_rows}
    ):
        edition_rows = [
            row
            for row in valid_rows
            if (row["edition"], row["continent"]) == (edition, continent)
        ]
        countries_by_continent[continent] = [row["country"] for row in edition_rows]
    for fetch in fetches:
        tables = (
            parse_html(fetch["html"] or "").all("table")
            if fetch["site"] == "gdp"
            else []
        )
        for table in [table for table in tables if "Forecast" in table.text][:1]:
            grid = {
                position: cell.text.strip()
                for position, cell in sorted(build_table_grid(table).items())
            }
            country_cols = [
                x
                for (y, x), text in grid.items()
                if y == 1 and text == "Country/Territory"
            ]
            forecast_cols = [
                x for (y, x), text in grid.items() if y == 2 and text == "Forecast"
            ]
            for (y, x), text in grid.items():
                if (
                    y > 2
                    and [x] == forecast_cols[:1]
                    and re.fullmatch("[0-9]+", text.replace(",", ""))
                ):
                    country = grid[y, country_cols[0]]
                    if country != "World":
                        yield {
                            "fetch_id": fetch["fetch_id"],
                            "snapshot_ts": fetch["fetched_at"].replace(
                                second=0, microsecond=0
                            ),
                            "country": country,
                            "gdp_usd_billion": round(
                                int(text.replace(",", "")) / 1000 * 100
                            )
                            / 100,
                            "region": next(
                                (
                                    name
                                    for name in countries_by_continent
                                    if country in countries_by_continent[name]
                                ),
                                "Other",
                            ),
                        }


def weather(fetches):
    pages = latest(fetches, "weather")
    detail_urls = {}
    for index_page in sorted(
        pages.values(),
        key=lambda page: (page["fetched_at"], page["fetch_id"]),
        reverse=True,
    ):
        if url_match := re.search(
            r"/forecast/([^/]+)/(\d{4}-\d\d)/$", index_page["url"]
        ):
            items = [
                li
                for ul in index_page["page"].all("ul", "ww-month")
                for li in ul.all("li", "foreacast-archive")
            ]
            for link in (link for item in items for link in item.all("a")):
                if day := try_parse_date(
                    f"{url_match[2]}-{packed(link.one('div'))}", "%Y-%m-%d"
                ):
                    detail_urls.setdefault(
                        (url_match[1], day),
                        urljoin(index_page["url"], link.get("href")),
                    )
    for (city, day), url in detail_urls.items():
        for day_part in ("Night", "Morning", "Day", "Evening"):
            rows = (
                pages[url]["page"].all("tr", day_part.lower()) if url in pages else []
            )
            spans = [
                span
                for row in rows
                for td in row.all("td", "weather-temperature")
                for span in td.all("span")
            ]
            text = (
                re.sub("[°+]", "", spans[0].text).replace("−", "-").strip()
                if spans
                else ""
            )
            fahrenheit = int(text) if re.fullmatch(r"-?\d+", text) else None
            celsius = None if fahrenheit is None else (fahrenheit - 32) * 5 / 9
            yield {
                "city": city,
                "weather_date": day,
                "day_part": day_part,
                "temp_f": fahrenheit,
                "temp_c": celsius,
            }


def parse_incident_reports(fetches):
    """Yield one record per incident table row. All ``fetches`` must have non-null HTML."""
    for fetch in fetches:
        table = parse_html(fetch["html"]).one("table", "responsive")
        rows = (
            [row.all("td") for row in table.all("tr") if row.all("td")] if table else []
        )
        for row_pos, cells in enumerate(rows, 1):
            links = {
                a.collapsed: urljoin(fetch["url"], a.get("href"))
                for a in reversed(cells[-1].all("a"))
            }
            if len(cells) == 11 and "View Incident" in links:
                yield dict(
                    zip(INCIDENT_TABLE_COLS, (cell.collapsed for cell in cells))
                ) | {
                    "fetch_id": fetch["fetch_id"],
                    "fetched_at": fetch["fetched_at"],
                    "row_pos": row_pos,
                    "incident_link": links["View Incident"],
                    "source_link": links.get("View Source", ""),
                }


def parse_typed_incidents(fetches, coords_by_address):
    for report in parse_incident_reports(fetches):
        numeric_fields = {
            name: (
                int(report[name]) if re.fullmatch("[0-9]{1,18}", report[name]) else None
            )
            for name in ["incident_id", *INCIDENT_COUNT_COLS]
        }
        latitude, longitude = coords_by_address.get(
            "{address}, {city_or_county}, {state}".format(**report), (None, None)
        )
        incident_date = try_parse_date(report["incident_date"], "%B %d, %Y")
        yield report | numeric_fields | {
            "incident_date": incident_date,
            "latitude": latitude,
            "longitude": longitude,
        }


def parse_geocoded_positions(requests):
    coords_by_address = {}
    for request in sorted(
        requests, key=lambda request: (request["requested_at"], request["request_id"])
    ):
        match try_parse_json(request["response"]):
            case [
                {
                    "geometry": {
                        "location": {
                            "lat": float() | int() as lat,
                            "lng": float() | int() as lng,
                        }
                    }
                },
                *_,
            ]:
                coords_by_address[request["address"]] = float(lat), float(lng)
    return coords_by_address


def parse_neighborhoods(fetches):
    for url, fetch in latest(fetches, "hoods").items():
        table = fetch["page"].one("table", "wikitable")
        town = url.rpartition("/")[2]
        for row_pos, row in enumerate(table.all("tr")[1:] if table else [], 1):
            if name := row.one("td") and row.one("td").text.strip():
                slug = (
                    re.sub(r"\.(   | )?", "-", name)
                    .replace(" & ", "-")
                    .replace(" - ", "-")
                    .replace(" ", "-")
                    .lower()
                )
                listing_url = f"https://homes.example.com/{slug}-{town}/"
                yield {
                    "town": town,
                    "row_pos": row_pos,
                    "neighborhood": name,
                    "slug": slug,
                    "listing_url": listing_url,
                }


def listings(fetches, coords_by_address):
    pages = latest(fetches, "listings")
    for town, slug, url in {
        (row["town"], row["slug"], row["listing_url"])
        for row in parse_neighborhoods(fetches)
    }:
        scripts = pages[url]["page"].all("script") if url in pages else []
        blocks = [
            try_parse_json(script.code)
            for script in scripts
            if script.get("type") == "application/ld+json"
        ]
        for block_no, block in enumerate(blocks, 1):
            if (
                isinstance(block, dict)
                and block.get("@type") == "SingleFamilyResidence"
            ):
                string_fields = {
                    key: value for key, value in block.items() if isinstance(value, str)
                }
                coords = zip(
                    ("latitude", "longitude"),
                    coords_by_address.get(string_fields.get("name"), (None, None)),
                )
                listing = {
                    "address": string_fields.get("name"),
                    "detail_url": string_fields.get("url"),
                    **dict(coords),
                }
                yield {"town": town, "slug": slug, "block_no": block_no, **listing}


def extract_forum_links(site, page):
    if site == "forum_a":
        links = [
            row.one("a", "bsubject")
            for row in page.all("tr")
            if row.get("itemtype", "").endswith("/Article")
        ]
    elif site == "forum_b":
        links = [
            row.one("a", "subject") for row in page.all("tr", "ub-content", "us-post")
        ]
    else:
        board_links = [
            link
            for link in page.all("a")
            if link.get("href", "").startswith("/board/view/?id=garage")
        ]
        links = [
            a
            for a in board_links
            if a.parent.is_a("td", "gall_tit")
            and a.parent.parent.is_a("tr", "ub-content")
        ]
    return [link for link in links if link]


def extract_forum_comments(site, page):
    """Return the page's comments as ``(date, text)`` pairs."""
    if site == "forum_a":
        return [
            (None, dd.packed)
            for dd in page.all("dd")
            if dd.get("id", "").startswith("small_cmt_")
        ]
    if site == "forum_b":
        return [(None, div.packed) for div in page.all("div", "comment_txt")]
    items = [
        item
        for ul in page.all("ul", "cmt_list")[:1]
        for item in ul.all("li", "ub-content")
    ]
    node_pairs = [
        (item.one("span", "date_time"), item.one("div", "cmt_txtbox")) for item in items
    ]
    return [
        (date.text.strip(), text.packed) for date, text in node_pairs if date and text
    ]


def forum_posts(fetches, site):
    pages = {url: fetch["page"] for url, fetch in latest(fetches, site).items()}
    for listing_url, listing in pages.items():
        for link in extract_forum_links(site, listing):
            post_url = urljoin(listing_url, link.get("href"))
            if post_url not in pages:
                continue
            page = pages[post_url]
            comments, date_node = extract_forum_comments(site, page), page.one(
                "span", "gall_date"
            )
            post = {
                "title": link.packed,
                "comments": "\n".join(text for _, text in comments),
            }
            if site == "forum_a":
                matches = re.findall(
                    r"(\d{4}\.\d\d\.\d\d)\s*\(\w+\)\s*(\d\d:\d\d)",
                    packed(page.one("span", "countGroup")),
                )
                post["date_text"], post["time_text"] = (
                    matches[0] if matches else ("", "")
                )
                post["body"] = packed(page.one("div", "bodyCont"))
            elif site == "forum_b":
                post["date_text"] = date_node.get("title", "") if date_node else ""
                post["body"] = packed(page.one("div", "write_div"))
            else:
                title = page.one("span", "title_subject")
                post = {
                    "title": title.text.strip() if title else "No title",
                    "date_text": (
                        date_node.get("title") if date_node else "No date_time"
                    ),
                    "body": packed(page.one("div", "write_div"), "No content"),
                    "comments": " | ".join(f"{date}: {text}" for date, text in comments)
                    or None,
                }
            if post["date_text"] is not None:
                yield {"listing_url": listing_url, "post_url": post_url, **post}


def articles(fetches):
    """Return the latest article per site and canonical URL. ``fetches`` must be sorted oldest first."""

    def find_by_attribute(tag, name, value):
        return next((node for node in page.all(tag) if node.get(name) == value), None)

    def extract_text(node):
        return (node and " ".join(node.spaced.split())) or None

    latest_articles = {}
    for fetch in fetches:
        page, site = parse_html(fetch["html"] or ""), fetch["site"]
        meta = find_by_attribute("meta", "property", "article:published_time")
        time = page.one("time")
        title, body = page.one("h1"), page.one("article")
        published = meta and meta.get("content")
        time_format = "%Y-%m-%dT%H:%M:%S"
        if site == "news_b":
            title = page.one("h2", "headline")
            body = find_by_attribute("div", "id", "story")
            time_format = "%Y.%m.%d %H:%M"
            published = extract_text(page.one("span", "published"))
        elif site == "news_c":
            body = page.one("main")
            published = time and time.get("datetime")
            time_format = "%Y-%m-%d %H:%M"
        try:
            published = datetime.strptime(published or "", time_format)
        except ValueError:
            published = None
        if fetch["url"] and extract_text(body):
            link = find_by_attribute("link", "rel", "canonical")
            url = urljoin(fetch["url"], link and link.get("href")).partition("#")[0]
            latest_articles[site, url] = (
                site,
                url,
                fetch["fetch_id"],
                extract_text(title),
                extract_text(body),
                published,
            )
    return latest_articles.values()
