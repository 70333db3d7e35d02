"""The fact table: one row per staged row, with its dimension keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.keys import AREA, CRIME_TYPE, compact_key, expand_key
from beatbook.operators.numbering import add_row_numbers

_COLUMNS = (
    "id",
    "incident_date",
    "incident_year",
    "date_key",
    "location_key",
    "crime_type_key",
    "crime_category",
    "fbi_code",
    "location_description",
    "incident_count",
    "was_arrested",
    "is_domestic",
    "latitude",
    "longitude",
)

# Date, id and category do not uniquely identify a row, so the remaining columns break ties. This keeps
# the surrogate keys deterministic regardless of input order.
_KEY_ORDER = tuple(dict.fromkeys(("incident_date", "id", "crime_category", *_COLUMNS)))


def fact_events(
    staged: DataFrame, dates: DataFrame, locations: DataFrame, types: DataFrame
) -> DataFrame:
    """Look up the three dimension keys and assign the surrogate key ``crime_event_key`` (1 to N).

    A foreign key is null if the dimension has no match or any join column is null, even though the
    crime type dimension has rows for null codes. Persisted dimensions have a known size, so Spark
    broadcasts them when they are small and uses a shuffle join otherwise.
    """
    joined = (
        staged.join(
            dates.select(F.col("date").alias("incident_date"), "date_key"),
            "incident_date",
            "left",
        )
        .join(locations.select(*AREA, compact_key("location_key")), list(AREA), "left")
        .join(
            types.select(*CRIME_TYPE, compact_key("crime_type_key")),
            list(CRIME_TYPE),
            "left",
        )
        .withColumn("incident_count", F.lit(1).cast("bigint"))
    )
    numbered = add_row_numbers(joined.select(*_COLUMNS), _KEY_ORDER, "crime_event_key")
    return numbered.withColumns(
        {key: expand_key(key) for key in ("location_key", "crime_type_key")}
    )
