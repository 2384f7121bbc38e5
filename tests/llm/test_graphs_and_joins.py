import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabcast.llm.components import connected_components, spanning_edges
from cabcast.llm.joins import salted_join
from tests.comparing import assert_same_rows, table, values
from tests.llm.corpora import find_connected_components


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-20, 40), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(900, 950)),
        (2**62, 2**62 + 1),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(100)]
    degenerate_edges = [edges[0], (7000, 7000), (7001, None), (None, None)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        table(spark, "a bigint, b bigint", edges + degenerate_edges)
    )
    assert sorted(values(components_df)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(table(spark, "a bigint, b bigint", [])).isEmpty()


@given(
    st.permutations(range(12)),
    st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11))),
)
def test_spanning_edges_point_to_smallest_reachable_node(nodes, index_pairs):
    expected = find_connected_components(
        nodes, [(nodes[left], nodes[right]) for left, right in index_pairs]
    )
    edges = spanning_edges(
        np.array(nodes), *np.array(index_pairs, int).reshape(-1, 2).T
    )
    assert dict(edges) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.usefixtures("full_shuffles")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_spreads_skewed_key(spark, how):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "id"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
        .count()
    )
    assert max(values(partition_counts_df, "count")) < 4_000
