"""Exact algorithms on road graphs: ``nodes(node_id, latitude, longitude)`` and ``edges(src, dst, length_m)``.

Road graphs have very long paths, so advancing one edge per join would take thousands of passes. Instead, Spark
partitions the edges into blocks of bounded size, tasks process one block at a time with NumPy, and only data that
crosses block boundaries is shuffled. This is the block-centric model of Yan, Cheng, Lu and Ng (VLDB 2014).
"""

from gleanery.operators.graph.components import connected_components
from gleanery.operators.graph.labels import UnfinishedSearch
from gleanery.operators.graph.paths import (
    distances_to_nearest,
    path_coordinates,
    shortest_paths,
)
from gleanery.operators.graph.tiles import RoadNetwork, stored_network, tile_network

__all__ = [
    "RoadNetwork",
    "UnfinishedSearch",
    "connected_components",
    "distances_to_nearest",
    "path_coordinates",
    "shortest_paths",
    "stored_network",
    "tile_network",
]
