"""Entity resolution for records that describe the same event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.keys import all_not_null
from beatbook.operators.components import connected_components
from beatbook.storage.scratch import materialize

DUPLICATE_REPORT_KEY = ("block", "incident_timestamp", "iucr")


def report_clusters(current: DataFrame) -> DataFrame:
    """Cluster incidents that are transitively linked by a shared case number or report key.

    Each graph node is a case; an incident without a case number gets its own node. Cases that share a
    report key are linked to their minimum node rather than pairwise, so there is at most one edge per
    incident and only the few ambiguous cases enter the connected components iteration.
    """
    node = F.coalesce(
        F.concat(F.lit("case "), "case_number"), F.concat(F.lit("id "), "id")
    )
    incidents = materialize(
        current.select("id", node.alias("node"), *DUPLICATE_REPORT_KEY)
    )
    reports = incidents.filter(all_not_null(*DUPLICATE_REPORT_KEY)).drop("id")
    node_bounds = reports.groupBy(*DUPLICATE_REPORT_KEY).agg(
        F.min("node").alias("least"), F.max("node").alias("greatest")
    )
    # Materialize the aggregate first: Spark's skew join optimization only applies to a join of two plain shuffles.
    edges = reports.join(
        materialize(node_bounds.filter("least != greatest")), list(DUPLICATE_REPORT_KEY)
    ).select("node", "least")

    members = incidents.join(connected_components(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    clusters = members.groupBy("root").agg(
        F.min("id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count_distinct(
            F.when(F.col("node").startswith("case "), F.col("node"))
        ).alias("cluster_cases"),
        F.min("incident_timestamp").alias("cluster_started_at"),
    )
    # Most clusters are singletons that can use the incident's own values, so only join back the larger ones.
    return members.join(
        materialize(clusters.filter("cluster_size > 1")), "root", "left"
    ).selectExpr(
        "id",
        "coalesce(cluster_id, id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
        "coalesce(cluster_cases, int(startswith(node, 'case '))) AS cluster_cases",
        "coalesce(cluster_started_at, incident_timestamp) AS cluster_started_at",
    )
