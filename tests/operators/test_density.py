import random
from collections import Counter, defaultdict

import pytest

from gleanery.operators.density import DensityClusters, WeightedPointIndex
from tests.models.geography import find_dense_clusters, find_pairs_within
from tests.support import assert_rows_equal, collect_dicts

SCHEMA = "id bigint, latitude double, longitude double, weight bigint"


def generate_points(count, seed):
    """Generate weighted points near the antimeridian, near the North Pole, and in a town with a dense centre."""
    rng = random.Random(seed)
    coordinates = [
        (rng.gauss(60, 0.008), (rng.gauss(0, 0.03) % 360) - 180) for _ in range(count)
    ]
    coordinates += [
        (90 - abs(rng.gauss(0, 0.008)), rng.uniform(-180, 180)) for _ in range(count)
    ]
    coordinates += [
        (rng.gauss(-30, stddev), rng.gauss(20, stddev))
        for stddev in (0.001, 0.02)
        for _ in range(count)
    ]
    return [
        {
            "id": point_id,
            "latitude": latitude,
            "longitude": longitude,
            "weight": rng.choice([1, 1, 4]),
        }
        for point_id, (latitude, longitude) in enumerate(coordinates)
    ]


def test_clusters_match_brute_force(spark):
    points = generate_points(150, "spots")
    query_points = generate_points(30, "visitors")
    clusters = DensityClusters(
        spark.createDataFrame(points, SCHEMA), km=0.5, min_weight=9, fan_out=6
    )
    members_by_cluster = defaultdict(list)
    for member in collect_dicts(clusters.members):
        members_by_cluster[member["cluster"]].append(
            (member["id"], member["nearby_weight"])
        )
    expected = list(find_dense_clusters(points, 0.5, 9))
    assert len(expected) > 4
    assert sorted(map(sorted, members_by_cluster.values())) == sorted(
        sorted((point["id"], point["nearby_weight"]) for point in cluster)
        for cluster in expected
    )

    matches = collect_dicts(clusters.near(spark.createDataFrame(query_points, SCHEMA)))
    assert Counter(
        (row["id"], min(members_by_cluster[row["cluster"]])[0]) for row in matches
    ) == {
        (query_point["id"], min(point["id"] for point in cluster)): 1
        for cluster in expected
        for query_point, _, _ in find_pairs_within(query_points, cluster, 0.5)
    }


def test_aggregates_dense_region_without_enumerating_pairs(spark):
    latitude_expr = "(id div 200) * 1e-6 AS latitude"
    longitude_expr = "(id % 200) * 1e-6 AS longitude"
    dense_df = spark.range(40_000).selectExpr(
        "id", latitude_expr, longitude_expr, "1L AS weight"
    )
    partial_weights_df = WeightedPointIndex(dense_df, km=0.5).near(dense_df)
    assert_rows_equal(
        partial_weights_df.selectExpr("count(*) <= 8 * 40000", "sum(weight)"),
        [(True, 40_000**2)],
    )


def test_rejects_zero_radius(spark):
    with pytest.raises(ValueError):
        WeightedPointIndex(spark.createDataFrame([], SCHEMA), km=0)
