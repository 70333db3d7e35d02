"""Declarative data tests for warehouse columns. A test passes if it finds no failing rows."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook import catalog
from beatbook.functions.offenses import SEVERITY_LEVELS
from beatbook.operators.combining import union_all
from beatbook.plans.build import select_models
from beatbook.storage.tables import Table
from beatbook.storage.warehouse import TableName, Warehouse

_REPORT_KEY = ("table_name", "column_name", "test_name")


class Check(NamedTuple):
    """A generic column test.

    All checks except ``not_null`` ignore nulls. ``not_null`` and ``relationships`` count failing rows;
    the others count distinct failing values.
    """

    name: str
    accepted: tuple[str, ...] = ()
    parent: TableName | None = None

    @property
    def counts_rows(self) -> bool:
        return self == NOT_NULL or self.parent is not None

    @property
    def allowed_uses(self) -> int:
        return int(self == UNIQUE)

    def concerns(self, column: str) -> Column:
        """Return a predicate matching rows whose value could fail the test."""
        return (
            F.isnull(column)
            if self == NOT_NULL
            else F.isnotnull(column) & ~F.col(column).isin(*self.accepted)
        )

    def offenders(self, df: DataFrame, column: str, warehouse: Warehouse) -> DataFrame:
        filtered = df.filter(self.concerns(column))
        if self.parent:
            filtered = filtered.join(
                warehouse[self.parent].read().select(column), column, "left_anti"
            )
        return (
            filtered
            if self.counts_rows
            else filtered.groupBy(column).count().filter(f"count > {self.allowed_uses}")
        )


NOT_NULL = Check("not_null")
UNIQUE = Check("unique")


def accepted_values(*accepted: str) -> Check:
    """Create a check that reports each distinct value not in ``accepted``."""
    return Check("accepted_values", accepted)


def relationships(parent: TableName) -> Check:
    """Create a referential integrity check that reports rows with no match in the parent's same-named column."""
    return Check("relationships", parent=parent)


class _DataTest(NamedTuple):
    table: TableName
    column: str
    check: Check

    def key(self) -> tuple[str, str, str]:
        return self.table.name, self.column, self.check.name


Suite = Mapping[TableName, Mapping[str, Sequence[Check]]]

WAREHOUSE_TESTS: Suite = {
    catalog.STAGED_INCIDENTS: {
        "id": [NOT_NULL],
        "incident_timestamp": [NOT_NULL],
        "crime_category": [NOT_NULL],
    },
    catalog.DIM_CRIME_TYPE: {
        "crime_type_key": [NOT_NULL, UNIQUE],
        "crime_category": [NOT_NULL],
        "severity_level": [NOT_NULL, accepted_values(*SEVERITY_LEVELS)],
    },
    catalog.DIM_LOCATION: {
        "location_key": [NOT_NULL, UNIQUE],
        "police_district": [NOT_NULL],
        "community_area": [NOT_NULL],
        "ward": [NOT_NULL],
    },
    catalog.DIM_DATE: {
        "date_key": [NOT_NULL, UNIQUE],
        "date": [NOT_NULL],
        "is_weekend": [NOT_NULL],
    },
    catalog.FACT_EVENTS: {
        "crime_event_key": [NOT_NULL, UNIQUE],
        "id": [NOT_NULL],
        "date_key": [NOT_NULL, relationships(catalog.DIM_DATE)],
        "location_key": [relationships(catalog.DIM_LOCATION)],
        "crime_type_key": [relationships(catalog.DIM_CRIME_TYPE)],
    },
    catalog.DAILY_MART: {
        "date_key": [NOT_NULL, relationships(catalog.DIM_DATE)],
        "crime_type_key": [relationships(catalog.DIM_CRIME_TYPE)],
        "total_incidents": [NOT_NULL],
    },
    catalog.YEARLY_MART: {
        "year": [NOT_NULL],
        "police_district": [NOT_NULL],
    },
}


def run_tests(
    warehouse: Warehouse, selection: str | None = None, suite: Suite = WAREHOUSE_TESTS
) -> DataFrame:
    """Run the selected tests and return one row per test with its number of ``failures``.

    Each table is scanned once to count the candidate values for all of its tests. Only these aggregated counts,
    not the individual rows, are then joined to the parent tables' keys.
    """
    tests = dict(enumerate(_select_tests(warehouse, selection, suite)))
    tables = dict.fromkeys(test.table for test in tests.values())
    counts = (
        union_all(_extract_test_values(warehouse, table, tests) for table in tables)
        .groupBy("test", "value")
        .count()
    )
    parent_keys = [
        warehouse[test.check.parent]
        .read()
        .selectExpr(f"{test_id}L AS test", f"string({test.column}) AS value")
        for test_id, test in tests.items()
        if test.check.parent
    ]
    uniqueness_test_ids = [
        test_id for test_id, test in tests.items() if test.check == UNIQUE
    ]
    failing = counts.filter(
        ~F.col("test").isin(uniqueness_test_ids) | (F.col("count") > 1)
    )
    failing = (
        failing.join(union_all(parent_keys), ["test", "value"], "left_anti")
        if parent_keys
        else failing
    )
    failures = failing.groupBy("test").agg(
        F.sum("count").alias("rows"), F.count("*").alias("different")
    )

    metadata = [
        dict(
            zip(_REPORT_KEY, test.key()),
            test=test_id,
            counts_rows=test.check.counts_rows,
        )
        for test_id, test in tests.items()
    ]
    return (
        warehouse.spark.createDataFrame(pa.Table.from_pylist(metadata))
        .join(failures, "test", "left")
        .selectExpr(
            *_REPORT_KEY,
            "coalesce(if(counts_rows, rows, different), 0) AS failures",
            "rows IS NULL AS passed",
        )
    )


def store_failures(
    warehouse: Warehouse, selection: str | None = None, suite: Suite = WAREHOUSE_TESTS
) -> Table:
    """Overwrite the failures table with one row per failure, storing the failing record as JSON in ``offender``."""
    record_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    failures = union_all(
        test.check.offenders(warehouse[test.table].read(), test.column, warehouse)
        .select(*map(F.lit, test.key()), record_json)
        .toDF(*_REPORT_KEY, "offender")
        for test in _select_tests(warehouse, selection, suite)
    )
    return warehouse[catalog.TEST_FAILURES].replace(failures)


def _select_tests(
    warehouse: Warehouse, selection: str | None, suite: Suite
) -> list[_DataTest]:
    tables = (
        [model.table for model in select_models(warehouse, selection)]
        if selection
        else suite
    )
    column_checks = (
        (table, column, checks)
        for table in tables
        for column, checks in suite.get(table, {}).items()
    )
    return [
        _DataTest(table, column, check)
        for table, column, checks in column_checks
        for check in checks
    ]


def _extract_test_values(
    warehouse: Warehouse, table: TableName, tests: Mapping[int, _DataTest]
) -> DataFrame:
    """Unpivot the table to one row per ``value`` (cast to string) and ``test`` that the value could fail."""
    entries = (
        F.when(
            check.concerns(column),
            F.expr(f"struct({test_id}L AS test, string({column}) AS value)"),
        )
        for test_id, (test_table, column, check) in tests.items()
        if test_table == table
    )
    return (
        warehouse[table]
        .read()
        .select(F.inline(F.array(*entries)))
        .filter("test IS NOT NULL")
    )
