"""Column catalog for a built warehouse: data types, descriptions and declared tests."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.operators.combining import union_all
from beatbook.plans.build import MODELS
from beatbook.quality.data_tests import WAREHOUSE_TESTS, Suite
from beatbook.storage.warehouse import TableName, Warehouse

_CATALOG_SCHEMA = """layer string, table_name string, column_name string, position bigint, data_type string, tests string,
    parent_table string, table_description string, column_description string"""


def build_column_catalog(
    warehouse: Warehouse, suite: Suite = WAREHOUSE_TESTS
) -> DataFrame:
    """Return one row per column of the seven built tables. All metadata except the tests comes from storage."""
    return union_all(_describe_table(warehouse, model.table, suite) for model in MODELS)


def _describe_table(
    warehouse: Warehouse, table_name: TableName, suite: Suite
) -> DataFrame:
    table_df = warehouse[table_name].read()
    description = warehouse[table_name].version().description
    entries = []
    for position, field in enumerate(table_df.schema, 1):
        checks = suite.get(table_name, {}).get(field.name, ())
        entries.append(
            {
                "layer": warehouse.layer_of(table_name),
                "table_name": table_name.name,
                "column_name": field.name,
                "position": position,
                "data_type": field.dataType.simpleString(),
                "tests": ",".join(sorted(check.name for check in checks)),
                "parent_table": next(
                    (check.parent.name for check in checks if check.parent), None
                ),
                "table_description": description,
                "column_description": field.metadata.get("comment"),
            }
        )
    catalog_df = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(entries), _CATALOG_SCHEMA
    )
    return catalog_df.withColumn("row_count", table_df.agg(F.count("*")).scalar())
