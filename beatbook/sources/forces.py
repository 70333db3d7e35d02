"""Source configuration for each police force: its feed and its dedicated tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql.types import StructType

from beatbook import catalog, schemas
from beatbook.storage.warehouse import TableName


class Force(NamedTuple):
    """A police force's feed input table, raw table, and the source fields stored there as strings."""

    name: str
    feed: str
    raw_table: TableName
    fields: Sequence[str]
    id_field: str
    latitude: str

    @property
    def file_pattern(self) -> str:
        """Regex that a file path must fully match to be loaded."""
        return rf".*{self.name}_crime_.*\.csv"

    @property
    def raw_schema(self) -> StructType:
        return schemas.raw_table_schema(self.fields)

    def own(self, table: TableName) -> TableName:
        """Return the force-specific name of a log table. Forces share no tables, so they can load concurrently."""
        return (
            table if self == METRO else table._replace(name=f"{self.name}_{table.name}")
        )


METRO = Force(
    "metro", "feed_records", catalog.RAW_INCIDENTS, schemas.RAW_FIELDS, "id", "latitude"
)
HARBOR = Force(
    "harbor",
    "harbor_complaints",
    catalog.RAW_HARBOR,
    schemas.HARBOR_COMPLAINTS.names,
    "complaint_no",
    "lat",
)
SHIRE = Force(
    "shire",
    "shire_reports",
    catalog.RAW_SHIRE,
    schemas.SHIRE_REPORTS.names,
    "report_id",
    "get_json_object(location, '$.latitude')",
)

FORCES = {force.name: force for force in (METRO, HARBOR, SHIRE)}
