"""Tests for physical plan properties that query results on small inputs cannot reveal."""

import re

import pytest

from beatbook.changes.current import read_current
from beatbook.operators import components
from beatbook.plans.dimensions import crime_type_dimension, location_dimension
from beatbook.plans.marts import compute_daily_mart
from beatbook.plans.staging import read_staged
from beatbook.quality.duplicates import report_clusters
from beatbook.reports import queries as reports
from beatbook.spatial import queries as spatial
from beatbook.storage.scratch import materialize
from tests.support import get_query_plan, settings

# Disable auto-broadcast to simulate large inputs, and AQE so the plan is fixed before execution.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(autouse=True)
def large_inputs(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def data(sample_data) -> str:
    return str(sample_data / "sf0.001")


def get_read_schema_fields(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


def test_daily_mart_shuffles_once_and_reads_eight_columns(spark, data):
    plan = get_query_plan(compute_daily_mart(read_staged(spark, data)))
    assert plan.count("Exchange") == 1
    assert len(get_read_schema_fields(plan)) == 8


def test_staging_codegen_stays_below_jit_method_size_limit(spark, data):
    for df in (read_staged(spark, data), read_current(spark, data, "block")):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < 8000


def test_read_current_deduplicates_before_shuffle_and_prunes_columns(spark, data):
    plan = get_query_plan(read_current(spark, data, "incident_date"))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert get_read_schema_fields(plan) == {
        "id",
        "updated_on",
        "loaded_at",
        "case_number",
        "date",
    }


def test_read_current_uses_one_scan_and_one_shuffle(spark, data):
    plan = get_query_plan(read_current(spark, data, "block"))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize("dimension", [crime_type_dimension, location_dimension])
def test_dimensions_do_not_sort_staged_rows(spark, data, dimension):
    before_first_shuffle = get_query_plan(
        dimension(read_staged(spark, data))
    ).rpartition("Exchange")[2]
    assert "Sort" not in before_first_shuffle


@pytest.mark.parametrize(
    "query",
    [
        reports.area_ranking,
        reports.area_rollup,
        reports.top_categories_per_area,
        reports.arrest_rate_case_mix,
        reports.city_monthly_comparison,
        spatial.kernel_density_surface,
        spatial.block_sprees,
        spatial.block_concentration,
        spatial.sample_map_points,
    ],
)
def test_plan_has_no_single_partition_cross_join_broadcast_or_python_udf(
    spark, data, query
):
    assert not re.search(
        "SinglePartition|Cartesian|Broadcast|Python", get_query_plan(query(spark, data))
    )


def test_skew_join_splits_hot_report_keys_and_hub_nodes(spark, monkeypatch):
    skewed_join_keys = []

    def materialize_spy(df):
        df.collect()
        skewed_join_keys.extend(
            re.findall(r"SortMergeJoin\(skew=true\) \[(\w+)", get_query_plan(df))
        )
        return materialize(df)

    monkeypatch.setattr(components, "materialize", materialize_spy)
    size_conf_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "true"}
        | {f"spark.sql.adaptive.{key}": "2k" for key in size_conf_keys},
    ):
        ids_df = spark.range(6000, numPartitions=4)
        report_exprs = (
            "string(if(id % 10 = 0, id, -1)) AS block",
            "0 AS incident_timestamp",
            "'' AS iucr",
        )
        clusters_df = report_clusters(
            ids_df.selectExpr(
                "string(id)", "string(NULL) AS case_number", *report_exprs
            )
        )
        edges_df = materialize(
            ids_df.selectExpr("id + 10000 AS node", "if(id % 10 = 0, id, 1) AS root")
        )
        materialize_spy(components._large_star(edges_df))
        materialize_spy(components._small_star(edges_df.toDF("root", "node")))
        assert clusters_df.filter("cluster_size = 5400").count() == 5400
    assert {"block", "root", "node"} <= set(skewed_join_keys)
