import json
import math
from collections import Counter

import pytest

from gleanery.plans.routes import queries
from gleanery.plans.routes.school_run import build_school_routes
from gleanery.plans.routes.stops import select_homes
from gleanery.sources.landing import read_table
from tests.support import (
    assert_rows_equal,
    with_row_numbers,
    collect_dicts,
    stored,
    collect_tuples,
    read_output_csv,
    read_output_json,
)


def make_rows_on_meridian(columns, *rows):
    """Build rows at longitude 0 from tuples whose last value is a latitude in hundredths of a degree."""
    return [
        dict(zip(columns, row))
        | {"latitude": row[-1] and row[-1] / 100, "longitude": 0.0}
        for row in rows
    ]


@pytest.fixture(scope="module")
def tables(land):
    stops = [
        (1, 9, 0.0),
        (2, 1, 0.1),
        (1, 9, 0.0),
        (1, 1, 1.0),
        (1, 9, None),
        (3, 1, 0.0),
        (3, 1, 4.0),
        (2, 2, math.nan),
    ]
    stops += [(4, 7, 0.2), (5, 2, 0.3), (6, None, 50.0)]
    places = [("home", 1, 0.0), ("home", 1, 50.0), ("home", 7, None), ("home", 7, 0.0)]
    places += [("school", 1, 3.0), ("school", 1, 2.0), ("school", 2, 9100.0)]
    edges = [(0, 1, 100.0), (1, 2, 50.0), (2, 3, 50.0), (1, 3, 101.0), (3, 4, 1.0)]
    return land(
        bus_stops=with_row_numbers(
            make_rows_on_meridian(["path_id", "school_id"], *stops)
        ),
        places=with_row_numbers(make_rows_on_meridian(["kind", "place_id"], *places)),
        road_nodes=make_rows_on_meridian(
            ["node_id"], *[(node_id, float(node_id)) for node_id in range(5)], (8, 0.0)
        ),
        road_edges=[
            {"src": src, "dst": dst, "edge_key": 0, "length_m": length}
            for src, dst, length in edges
        ],
    )


def summary(routes):
    def get_leg_points(route):
        return [
            (point["leg_no"], round(point["latitude"] * 100))
            for point in route["geometry"]
        ]

    return {
        route["path_id"]: (*list(route.values())[2:6], get_leg_points(route))
        for route in collect_dicts(routes)
    }


def test_builds_routes_and_reports_missing_schools_and_paths(spark, tables, tmp_path):
    assert summary(queries.home_school_routes(spark, tables, str(tmp_path))) == {
        1: (1, 3, 0, 200.0, [(1, 0), (2, 0), (2, 1), (3, 1), (3, 2), (3, 3)]),
        2: (1, 1, 0, 200.0, [(1, 0), (1, 1), (1, 2), (1, 3)]),
        3: (1, 2, 1, 201.0, [(1, 0), (1, 1), (1, 2), (1, 3), (1, 4)]),
        4: (7, 0, 0, 0.0, []),
        5: (2, 0, 0, 0.0, []),
    }
    assert sorted(
        row["path_id"]
        for row in read_output_csv(tmp_path / "report/routes_without_school")
    ) == ["4", "6"]
    assert [
        tuple(row.values())
        for row in read_output_csv(tmp_path / "report/legs_without_path")
    ] == [("3", "2", "4", "3")]


def test_preserves_stop_order_and_treats_missing_school_file_as_empty(
    spark, tables, tmp_path
):
    stop_file = tmp_path / "stops.csv"
    stop_file.write_text(
        'path_id,school_id,address,latitude,longitude\n1,1,"z, z",0,0\n1,1,,0.02,0\n1,1,a,0.01,0\n'
    )
    places, nodes, edges = (
        read_table(spark, tables, name)
        for name in ("places", "road_nodes", "road_edges")
    )
    routes = build_school_routes(
        select_homes(places),
        str(stop_file),
        str(tmp_path / "none.csv"),
        nodes,
        edges,
        str(tmp_path / "out"),
    )
    assert summary(routes) == {1: (1, 2, 1, 150.0, [(1, 0), (1, 1), (1, 2)])}


def test_map_features_are_geojson_with_longitude_first(spark, tables, tmp_path):
    queries.route_map_features(spark, tables, str(tmp_path))
    features = read_output_json(tmp_path / "map_features")
    kind_counts = Counter(feature["properties"]["kind"] for feature in features)
    assert kind_counts == {
        "home": 1,
        "school": 1,
        "stop": 9,
        "leg_to_stop": 2,
        "leg_to_school": 2,
    }
    line = {
        "type": "LineString",
        "coordinates": [[0, 0], [0, 0.01], [0, 0.02], [0, 0.03]],
    }
    properties = {
        "kind": "leg_to_school",
        "path_id": 2,
        "item": 1,
        "label": "Route 2",
        "color": "green",
    }
    assert {"type": "Feature", "geometry": line, "properties": properties} in features


def test_map_features_are_labeled_split_at_antimeridian_and_snap_stops_to_roads(
    spark, land
):
    def make_point(latitude, longitude, **fields):
        return {"latitude": latitude, "longitude": longitude, **fields}

    school = make_point(4, 179.5, kind="school", place_name="Oak School")
    home = make_point(0, 179, kind="home", address="1 Elm St")
    tables = land(
        bus_stops=[make_point(0.01, 179.7, row_no=1, path_id=1, school_id=1)],
        places=with_row_numbers([school | {"place_id": 1}, home | {"place_id": 1}]),
        road_nodes=with_row_numbers(
            [
                make_point(0, 179.75),
                make_point(2, -179.25),
                make_point(3, -179.5),
                make_point(4, 179.5),
            ],
            "node_id",
        ),
        road_edges=[
            {"src": node, "dst": node + 1, "length_m": 1.0} for node in (1, 2, 3)
        ],
    )
    features = [
        json.loads(row["feature"])
        for row in collect_dicts(queries.route_map_features(spark, tables))
    ]
    parts = [
        [[179.75, 0], [180, 0.5]],
        [[-180, 0.5], [-179.25, 2], [-179.5, 3], [-180, 3.5]],
        [[180, 3.5], [179.5, 4]],
    ]
    assert {
        feature["properties"]["kind"]: (
            feature["properties"]["label"],
            *feature["geometry"].values(),
        )
        for feature in features
    } == {
        "home": ("1 Elm St", "Point", [179, 0]),
        "school": ("Oak School", "Point", [179.5, 4]),
        "stop": ("Route 1", "Point", [179.75, 0]),
        "leg_to_school": ("Route 1", "MultiLineString", parts),
    }


def test_reuses_persisted_road_network_instead_of_edges(spark, tables, land, tmp_path):
    expected = collect_tuples(queries.school_road_distances(spark, tables))
    assert_rows_equal(
        queries.school_road_distances(spark, tables, str(tmp_path)), expected
    )
    tables_without_edges = land(
        **{name: stored(tables, name) for name in ("places", "road_nodes")}
    )
    assert_rows_equal(
        queries.school_road_distances(spark, tables_without_edges, str(tmp_path)),
        expected,
    )
