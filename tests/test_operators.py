"""Check DataFrame operators against brute-force results, using the code paths for large and skewed tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from scrubline.operators.components import connected_components
from scrubline.operators.dedupe import (
    deduplicate_rows,
    fingerprint,
    first_per_key,
    last_per_key,
)
from scrubline.operators.frames import fill_pivot_grid
from scrubline.operators.joins import even_join, salted_join
from scrubline.operators.quantiles import compute_distribution, quantile_sql
from scrubline.operators.running import (
    SLICE,
    with_running_totals,
    slice_by_range,
    with_rank,
)
from tests.support import assert_same_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_running_totals_split_skewed_key_across_slices(spark):
    rng = random.Random(0)
    records = [
        (rng.choice(["hot", "hot", None, f"k{n % 50}"]), n, rng.randint(-9, 9))
        for n in range(4000)
    ]
    sliced = slice_by_range(
        spark.createDataFrame(records, "key string, n int, amount int"),
        ["key"],
        [desc("n")],
    )

    totals, running_totals = Counter(), {}
    for key, n, amount in reversed(records):
        totals[key] += amount
        running_totals[n] = totals[key]
    actual = collect_tuples(
        with_running_totals(sliced, {"sum": "amount"}), "n", "sum", "sum_total"
    )
    assert actual == [(n, running_totals[n], totals[key]) for key, n, _ in records]
    assert max(Counter(collect_tuples(sliced.rows, SLICE)).values()) < len(records) / 4


def test_rank_without_partition_keys_is_global(spark):
    ranked_df = with_rank(spark.range(500), [], [desc("id")], "place")
    assert collect_tuples(ranked_df) == [(n, 500 - n) for n in range(500)]


def test_quantiles_match_numpy(spark):
    rng = random.Random(0)
    groups = {
        "one": [5.0],
        "two": [1.0, 2.0],
        "ties": [float(rng.choice([1, 1, 1, 2, 7])) for _ in range(300)],
        None: [rng.uniform(-9, 9) for _ in range(1002)],
    }
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    distribution_df = compute_distribution(
        spark.createDataFrame(records, "key string, x double"), ["key"], "x"
    )
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    result_df = distribution_df.groupBy("key").agg(
        *(expr(quantile_sql(probability)) for probability in probabilities)
    )
    expected = [
        (key, *map(float, np.quantile(values, probabilities)))
        for key, values in groups.items()
    ]
    assert_same_rows(collect_tuples(result_df), [*expected, ("none", *[None] * 5)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, how):
    left_df = spark.range(30_000).selectExpr(
        "id AS row_original",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 1000 END AS key",
    )
    right_df = spark.range(1000).selectExpr("int(id DIV 2) AS key", "id AS partner")
    joined_df = even_join(left_df, right_df, ["key"], how)
    assert collect_tuples(joined_df) == collect_tuples(
        left_df.join(right_df, "key", how)
    )
    partition_sizes = Counter(collect_tuples(joined_df.select(spark_partition_id())))
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(
            spark.range(1),
            spark.range(1),
            ["id"],
            "full",
            spread_by=["id"],
            sample=spark.range(1),
        )


def test_connected_components_handles_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(2000, 2600)),
        (7, 7),
        (9000, 9000),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)
    ] * 2
    rng.shuffle(edges)

    component_by_node = defaultdict(set)
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b] | {a, b}
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        collect_tuples(
            connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
        )
        == expected
    )


def test_string_nodes_are_ordered_by_code_point(spark):
    edges_df = spark.createDataFrame(
        [("😀", "\uffee"), ("a", "B"), ("á", "a")], "a string, b string"
    )
    assert collect_tuples(connected_components(edges_df)) == [
        ("a", "B"),
        ("á", "B"),
        ("😀", "\uffee"),
    ]


def test_deduplication_keeps_one_row_per_key(spark):
    df = spark.createDataFrame(
        [(9, "a", None), (2, "a", None), (5, "a", "x"), (7, None, "y"), (3, None, "z")],
        "row_original bigint, id string, cell string",
    )
    assert collect_tuples(deduplicate_rows(df, ["id", "cell"]), "row_original") == [
        (2,),
        (3,),
        (5,),
        (7,),
    ]
    assert collect_tuples(first_per_key(df, "id", ["cell"])) == [
        (None, "z", 2),
        ("a", None, 3),
    ]
    assert collect_tuples(last_per_key(df, "id", ["row_original", "cell"])) == [
        ("a", 9, None)
    ]


def test_fingerprints_do_not_collide_for_similar_rows(spark):
    records = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("-", None),
        (None, None),
        ("1:a", ""),
        ("", "1:a"),
    ]
    digests_df = spark.createDataFrame(records, "x string, y string").select(
        fingerprint(["x", "y"])
    )
    assert digests_df.distinct().count() == len(records)


def test_pivot_grid_fills_missing_combinations_with_zero(spark):
    df = spark.createDataFrame(
        [("a", "x", 1), ("b", "y", None)], "down string, across string, n bigint"
    )
    expected = [("a", "x", 1), ("a", "y", 0), ("b", "x", 0), ("b", "y", None)]
    assert collect_tuples(fill_pivot_grid(df, "down", "across", "n")) == expected
