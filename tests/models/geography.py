"""Reference implementations of all-pairs distance calculations and standard graph searches."""

import heapq
import math
from collections import defaultdict
from itertools import pairwise

import numpy as np


def is_valid(point):
    latitude = point["latitude"]
    longitude = point["longitude"]
    return (
        None not in (latitude, longitude)
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )


def to_coordinate_array(points):
    return np.array(
        [(point["latitude"], point["longitude"]) for point in points]
    ).reshape(-1, 2)


def compute_distances_km(point, coordinates):
    """Return the haversine distance from ``point`` to each row of a ``to_coordinate_array`` result."""
    delta_lat, delta_lon = np.radians(
        coordinates - (point["latitude"], point["longitude"])
    ).T
    cos_lat_product = math.cos(math.radians(point["latitude"])) * np.cos(
        np.radians(coordinates[:, 0])
    )
    haversine = np.minimum(
        np.sin(delta_lat / 2) ** 2 + cos_lat_product * np.sin(delta_lon / 2) ** 2, 1
    )
    return 2 * 6371 * np.arctan2(np.sqrt(haversine), np.sqrt(1 - haversine))


def find_pairs_within(origins, points, radius_km):
    points = [point for point in points if is_valid(point)]
    coordinates = to_coordinate_array(points)
    for origin in filter(is_valid, origins):
        distances = compute_distances_km(origin, coordinates)
        for index in np.flatnonzero(distances <= radius_km):
            yield origin, points[index], float(distances[index])


class ReferenceRoadNetwork:
    def __init__(self, nodes, edges):
        self.nodes = {node["node_id"]: node for node in nodes}
        self.located = sorted(filter(is_valid, nodes), key=lambda node: node["node_id"])
        self.where = to_coordinate_array(self.located)
        self.links = [
            edge
            for edge in edges
            if edge["src"] in self.nodes and edge["dst"] in self.nodes
        ]
        self.outgoing = defaultdict(dict)
        self.incoming = defaultdict(dict)
        for edge in self.links:
            if (
                0
                <= edge["length_m"]
                < self.outgoing[edge["src"]].get(edge["dst"], math.inf)
            ):
                self.outgoing[edge["src"]][edge["dst"]] = self.incoming[edge["dst"]][
                    edge["src"]
                ] = edge["length_m"]

    def nearest(self, point):
        distances = compute_distances_km(point, self.where)
        return self.located[distances.argmin()]["node_id"], float(distances.min())

    def costs(self, sources, backward=False, until=None):
        adjacency = self.incoming if backward else self.outgoing
        settled = {}
        queue = sorted((0.0, source) for source in sources)
        while queue and until not in settled:
            cost, node = heapq.heappop(queue)
            if node not in settled:
                settled[node] = cost
                for neighbour, length in adjacency[node].items():
                    heapq.heappush(queue, (cost + length, neighbour))
        return settled

    def components(self):
        """Return the connected components as ``(node ID, minimum node ID in component, component size)`` rows."""
        groups = {node: {node} for node in self.nodes}
        for edge in self.links:
            small, large = sorted((groups[edge["src"]], groups[edge["dst"]]), key=len)
            if small is not large:
                large |= small
                groups.update(dict.fromkeys(small, large))
        min_node_ids = {
            id(group): min(group)
            for group in {id(group): group for group in groups.values()}.values()
        }
        return [
            (node, min_node_ids[id(group)], len(group))
            for node, group in groups.items()
        ]

    def check_path(self, start, goal, length, path):
        """Assert that ``path`` is a simple shortest path, or None if ``goal`` is unreachable."""
        min_cost = self.costs([start], until=goal).get(goal)
        if min_cost is None:
            assert length is None and path is None, (start, goal)
            return
        assert (
            path
            and (path[0], path[-1]) == (start, goal)
            and len(set(path)) == len(path)
        ), (start, goal, path)
        path_cost = sum(self.outgoing[src][dst] for src, dst in pairwise(path))
        assert math.isclose(path_cost, min_cost, abs_tol=1e-6) and math.isclose(
            length, min_cost, abs_tol=1e-6
        ), (start, goal)

    def check_nearest_targets(self, targets, actual):
        """Assert that ``actual`` (``{node: (distance, target)}``) gives the nearest of ``targets`` (``{target: node}``)."""
        min_costs = self.costs(targets.values(), backward=True)
        costs_by_target = {
            target: self.costs([node], backward=True)
            for target, node in targets.items()
        }
        assert actual.keys() == min_costs.keys()
        for node, (distance, target) in actual.items():
            assert math.isclose(distance, min_costs[node], abs_tol=1e-6), node
            assert math.isclose(
                costs_by_target[target][node], min_costs[node], abs_tol=1e-6
            ), node


def find_dense_clusters(points, radius_km, min_weight):
    """Yield each cluster as a list of density-connected core points, with ``nearby_weight`` added to each point."""
    points = [point for point in points if is_valid(point)]
    coordinates = to_coordinate_array(points)
    weights = np.array([point.get("weight", 1) for point in points])
    neighbours = [
        np.flatnonzero(compute_distances_km(point, coordinates) <= radius_km)
        for point in points
    ]
    unassigned = {
        index
        for index, nearby in enumerate(neighbours)
        if weights[nearby].sum() >= min_weight
    }
    while unassigned:
        cluster = [unassigned.pop()]
        for member in cluster:
            reachable = unassigned.intersection(neighbours[member].tolist())
            cluster += reachable
            unassigned -= reachable
        yield [
            points[member] | {"nearby_weight": int(weights[neighbours[member]].sum())}
            for member in cluster
        ]
