"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the lowest-hash node among itself and its neighbours as its leader,
and the graph is contracted onto those leaders. It shrinks by a constant factor each time, so even a long
chain takes O(log n) iterations, and a node with millions of edges is just another aggregation key.
Overhead would dominate the final iterations, so once few edges remain, a single task runs union-find.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.operators.frames import explode_rows
from marketstrata.operators.joins import lookup_join
from marketstrata.storage.scratch import materialize, materialize_with_metrics

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINKS_FOR_ONE_TASK = 500_000


def _select_leaders(links: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )

    min_key = F.least(build_sort_key("a"), build_sort_key("b"))
    endpoints = links.select(
        explode_rows({"node": F.col(endpoint), "best": min_key} for endpoint in "ab")
    )
    return endpoints.groupBy("node").agg(F.min("best").node.alias("leader"))


def _contract_edges(links: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        links = lookup_join(
            links, leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint, "inner"
        )
    leader_cols = ("leader_a", "leader_b")
    cross_group_links = links.filter(F.col(leader_cols[0]) != F.col(leader_cols[1]))
    return cross_group_links.select(
        F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b")
    ).distinct()


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over batches of edges, yielding each node ``a`` with its component's root ``b``."""
    parents = {}

    def find_root(node: object) -> object:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    if parents:
        yield pa.record_batch(
            [list(parents), list(map(find_root, parents))], schema=batch.schema
        )


def connected_components(links: DataFrame, stored: bool = False) -> DataFrame:
    """Return each ``node`` with its ``component`` (the lowest node ID in it) and the component's ``size``.

    ``links`` is a two-column edge list. It is read twice, so it is materialized first unless ``stored``
    indicates that it already is.
    """
    links = links.toDF("a", "b") if stored else materialize(links.toDF("a", "b"))
    leader_maps: list[DataFrame] = []
    while True:
        leader_maps.append(materialize(_select_leaders(links, seed=len(leader_maps))))
        links, metrics = materialize_with_metrics(
            _contract_edges(links, leader_maps[-1]), links=F.count("*")
        )
        if metrics["links"] <= _LINKS_FOR_ONE_TASK:
            break
    if metrics["links"]:
        leader_maps.append(
            materialize(links.coalesce(1).mapInArrow(_union_find, links.schema))
        )

    # Resolve leaders backwards from the last and smallest mapping, so only one join runs at full size.
    roots = leader_maps.pop()
    for leaders in reversed(leader_maps):
        resolved = lookup_join(leaders, roots.toDF("leader", "root"), "leader")
        roots = resolved.select("node", F.coalesce("root", "leader").alias("leader"))

    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, components, "leader", "inner").drop("leader")
