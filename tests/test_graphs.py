"""Test connected components and proximity clustering against a brute-force reference."""

import math
from itertools import combinations, pairwise
from random import Random

from meterflow.operators.components import label_components
from meterflow.operators.proximity import proximity_clusters
from tests.support import assert_rows, make_df


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def test_labels_long_chains_stars_cycles_and_isolated_nodes(spark):
    nodes = list(range(400))
    Random(3).shuffle(nodes)
    edges = [
        *pairwise(nodes[:200]),
        *((nodes[200], leaf) for leaf in nodes[201:350]),
        *pairwise([*nodes[350:360], nodes[350]] * 2),
        (nodes[370], nodes[370]),
    ]
    members_df = make_df(spark, "member int, node int", zip(nodes, nodes))
    components_df = label_components(members_df, make_df(spark, "a int, b int", edges))
    assert_rows(components_df, reference_components(nodes, edges))


def test_proximity_clusters_are_exact_for_dense_and_near_threshold_points(spark):
    rng = Random(4)
    sparse_points = [
        (rng.uniform(-2e3, 2e3), rng.uniform(-2e3, 2e3), 0.0) for _ in range(400)
    ]
    dense_points = [(rng.gauss(0, 15), rng.gauss(0, 15), 5e3) for _ in range(300)] * 2
    # Diagonal lines with overlapping bounding boxes, spaced just over or under the threshold.
    boundary_points = [
        (step + offset / math.sqrt(2), step - offset / math.sqrt(2), height)
        for height, distance in ((1e4, 100.01), (2e4, 99.99))
        for offset in (0, distance)
        for step in range(60)
    ]
    points = dict(enumerate([*sparse_points, *dense_points, *boundary_points]))
    edges = [
        (a, b)
        for a, b in combinations(points, 2)
        if math.dist(points[a], points[b]) <= 100
    ]
    schema = "member int, position struct<x:double, y:double, z:double>"
    points_df = make_df(spark, schema, points.items())
    assert_rows(
        proximity_clusters(points_df, reach=100.0), reference_components(points, edges)
    )
