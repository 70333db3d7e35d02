"""Table and column descriptions for the warehouse, stored with each table on every write."""

from typing import NamedTuple


class TableDescription(NamedTuple):
    table: str
    columns: dict[str, str]


_AREA_DOCS = {
    "police_district": "Number of the police district.",
    "community_area": "Number of the community area, which cuts across districts.",
    "ward": "Number of the electoral ward, which cuts across districts.",
}
_MART_AREA_DOCS = {
    name: f"{text} Null for incidents that lack any of the three area numbers."
    for name, text in _AREA_DOCS.items()
}
_KEY_DOCS = {
    "date_key": "Key into dim_date; null for an incident without a date.",
    "location_key": "Key into dim_location; null unless district, community area and ward are all known.",
    "crime_type_key": "Key into dim_crime_type; null unless category and offense code are both known.",
}
_INCIDENT_DOCS = {
    "id": "The source's record id. It recurs for copies and later versions of a record.",
    "incident_date": "The day on which the incident happened.",
    "incident_year": "The year as the source states it, which can contradict the date.",
    "crime_category": "Offense category, spelt as the source spells it.",
    "fbi_code": "Broad offense code; leading zeros matter.",
    "location_description": "The kind of place, such as a street or a shop.",
    "was_arrested": "Whether someone was arrested; null if unknown.",
    "is_domestic": "Whether the incident was domestic; null if unknown.",
    "latitude": "Latitude in degrees.",
    "longitude": "Longitude in degrees.",
}
_USAGE_DOCS = {
    "total_incidents": "Number of staged rows with this value, repeats included.",
    "first_seen_date": "Earliest incident date among those rows.",
    "last_seen_date": "Latest incident date among those rows.",
}
_CALENDAR_DOCS = {
    "date": "The calendar day.",
    "year": "Calendar year of the date.",
    "month": "Month of the year, from 1 to 12.",
    "year_quarter": "Year and quarter, like 2024-Q4.",
}
_TOTALS_DOCS = {
    "total_incidents": "Incidents in the group, repeats included.",
    "arrests": "Incidents with an arrest.",
    "domestic_incidents": "Incidents marked as domestic.",
    "arrest_rate": "Arrests as a share of all incidents in the group.",
}
_SEVERITY_DOCS = {
    "severity_level": "CRITICAL, HIGH or MEDIUM for the categories that the rules list, otherwise LOW."
}

# Keyed by table name. Columns that are not in the table's schema are ignored.
DESCRIPTIONS = {
    "stg_incidents": TableDescription(
        "Every raw row, renamed and typed. Nothing is removed, and text that does not convert is null.",
        _INCIDENT_DOCS
        | _AREA_DOCS
        | {
            "case_number": "The police case, which several records may share.",
            "incident_timestamp": "When the incident happened, in local time without a zone.",
            "crime_description": "The source's wording of the offense.",
            "updated_on": "When the source last changed the record.",
            "beat": "Number of the patrol beat.",
            "iucr": "Detailed offense code; leading zeros matter.",
            "x_coordinate": "Feet east on the city's flat grid.",
            "y_coordinate": "Feet north on the city's flat grid.",
        },
    ),
    "dim_crime_type": TableDescription(
        "One row per offense category and code that occurs, classified by violence and severity.",
        _INCIDENT_DOCS
        | _USAGE_DOCS
        | _SEVERITY_DOCS
        | {
            "crime_type_key": "Hash of category and code, the same in every build; null without a category.",
            "crime_description": "The type's first wording in text order, as an example.",
            "is_violent_crime": "Whether the rules list the category as violent.",
            "is_property_crime": "Whether the rules list the category as against property. Robbery is both.",
        },
    ),
    "dim_location": TableDescription(
        "One row per combination of district, community area and ward that occurs.",
        _AREA_DOCS
        | _USAGE_DOCS
        | {
            "location_key": "Hash of the three area numbers, the same in every build.",
            "avg_latitude": "Mean latitude of the location's incidents.",
            "avg_longitude": "Mean longitude of the location's incidents.",
        },
    ),
    "dim_date": TableDescription(
        "One row per day from the first incident to the last, without gaps.",
        _CALENDAR_DOCS
        | {
            "date_key": "The date as the number yyyyMMdd.",
            "day_of_month": "Day of the month, from 1 to 31.",
            "iso_year": "The calendar year, even where the ISO week belongs to the year before or after.",
            "day_of_week_us": "From 1 for Sunday to 7 for Saturday.",
            "is_weekend": "Whether the day is a Saturday or a Sunday.",
            "is_month_start": "Whether the day is the first of its month.",
            "is_month_end": "Whether the day is the last of its month.",
        },
    ),
    "fct_crime_events": TableDescription(
        "One row per staged row with its dimension keys, divided by incident_year.",
        _INCIDENT_DOCS
        | _KEY_DOCS
        | {
            "crime_event_key": "Row number in order of date, id and category. It shifts when a build finds new rows.",
            "incident_count": "Always 1, so that summing it counts incidents.",
        },
    ),
    "mart_crime_daily_by_area": TableDescription(
        "Incident totals and rates per day, area and crime type, divided by year.",
        _KEY_DOCS
        | _CALENDAR_DOCS
        | _MART_AREA_DOCS
        | _TOTALS_DOCS
        | _SEVERITY_DOCS
        | {
            "crime_category": "Category of the crime type; null for incidents without a type key.",
            "violent_incidents": "Incidents of a violent type.",
            "property_incidents": "Incidents of a type against property.",
            "violent_incident_rate": "Violent incidents as a share of all incidents in the group.",
        },
    ),
    "mart_crime_area_snapshot": TableDescription(
        "Incident totals and rates per calendar year and area.",
        _CALENDAR_DOCS
        | _MART_AREA_DOCS
        | _TOTALS_DOCS
        | {
            "total_event_rows": "Rows of the fact table in the group.",
            "domestic_rate": "Domestic incidents as a share of all incidents in the group.",
        },
    ),
}
