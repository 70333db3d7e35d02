"""Tests for the generic operators, using brute-force references and skewed keys."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from beatbook.operators.combining import upsert
from beatbook.operators.components import connected_components
from beatbook.operators.numbering import add_row_numbers
from beatbook.operators.ordered_groups import OrderedGroups
from beatbook.operators.selection import top_row_per_key
from beatbook.storage.tables import Table
from tests.support import make_df, settings, values

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_are_consecutive_across_partitions(spark):
    keys = [*range(200), *[50] * 200, None, None]
    random.Random(2).shuffle(keys)
    df = make_df(spark, [{"key": key} for key in keys], "key int").repartition(5)
    with settings(spark, NO_COALESCE_CONF):
        numbered = values(add_row_numbers(df, ["key"], "number", start=11))
    assert numbered == list(
        enumerate(sorted(keys, key=lambda key: (key is None, key)), 11)
    )


def test_add_row_numbers_handles_empty_input(spark):
    assert (
        values(add_row_numbers(make_df(spark, [], "key int"), ["key"], "number")) == []
    )


def test_top_row_per_key_selects_whole_row_and_ranks_nulls_lowest(spark):
    rows = [
        (1, None, "z"),
        (1, 2, None),
        (1, 2, "a"),
        (2, None, None),
        (3, 1, "～"),
        (3, 1, "\U0001f6b2"),
    ]
    candidates_df = make_df(
        spark, [dict(zip("kab", row)) for row in rows], "k int, a int, b string"
    )
    assert values(top_row_per_key(candidates_df, ["k"], ["a", "b"])) == [
        rows[2],
        rows[3],
        rows[5],
    ]


@pytest.mark.parametrize("slice_size", [None, 7])
def test_sliced_windows_match_unsliced_windows(spark, slice_size):
    groups = {"hot": sorted(random.Random(3).sample(range(300), 80)), "lone": [5]}
    df = make_df(
        spark,
        [{"key": key, "at": at} for key, times in groups.items() for at in times],
        "key string, at int",
    )
    ordered = OrderedGroups(
        ["key"], "at", slice_size and F.floor(F.col("at") / slice_size)
    )
    time_col = F.col("at")
    reference_fns = {
        ordered.with_running_total: lambda times: itertools.accumulate(times),
        ordered.with_previous: lambda times: [None, *times],
        ordered.with_next: lambda times: [*times[1:], None],
    }
    for operator, reference_fn in reference_fns.items():
        expected = [
            (key, *pair)
            for key, times in groups.items()
            for pair in zip(times, reference_fn(times))
        ]
        assert (
            values(operator(df, time_col, "result"), "key", "at", "result") == expected
        )


def test_connected_components_handles_long_chains_and_hubs(spark):
    nodes = random.Random(4).sample(range(1000), 500)
    chain = nodes[:300]
    spokes = nodes[300:490]
    ring = nodes[490:499]
    edges = [
        *itertools.pairwise(chain),
        *((max(spokes), spoke) for spoke in spokes),
        *itertools.pairwise(ring * 2),
    ]
    edges_df = make_df(
        spark,
        [{"a": a, "b": b} for a, b in [*edges, (nodes[-1], nodes[-1])]],
        "a bigint, b bigint",
    )
    with settings(spark, NO_COALESCE_CONF):
        actual = values(connected_components(edges_df))
    assert actual == sorted(
        (node, min(group))
        for group in (chain, spokes, ring)
        for node in group
        if node != min(group)
    )


def test_upsert_matches_null_keys_and_preserves_other_partitions(spark, tmp_path):
    def make_batch(*rows):
        return make_df(
            spark, [dict(zip("pkv", row)) for row in rows], "p string, k int, v int"
        )

    table = Table(spark, str(tmp_path))
    upsert(
        table,
        make_batch(("a", None, 1), ("a", 1, 1), ("b", 2, 1)),
        ["k"],
        F.col("p"),
        "first",
    )
    partition_before = table.version().partitions["b"]
    upsert(table, make_batch(("a", None, 2)), ["k"], F.col("p"), "second")
    assert values(table.read()) == [("a", None, 2), ("a", 1, 1), ("b", 2, 1)]
    assert table.version().partitions["b"] == partition_before
