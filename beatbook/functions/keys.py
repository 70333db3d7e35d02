"""Dimension surrogate keys. Each is derived from the natural key, so it is stable across rebuilds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AREA = ("police_district", "community_area", "ward")
CRIME_TYPE = ("crime_category", "fbi_code")


def all_not_null(*columns: str) -> Column:
    """Check whether all the columns are non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def _hash_key(natural_key: Column) -> Column:
    """Hash to the 64-character key format: the lower-case MD5 hex digest, hex-encoded again."""
    return F.hex(F.md5(natural_key))


def compact_key(key: str) -> Column:
    """Decode a 64-character key to 16 bytes, which preserve sort order and are much cheaper to shuffle."""
    return F.unhex(F.unhex(key).cast("string")).alias(key)


def expand_key(binary_key: str) -> Column:
    """Convert the output of ``compact_key`` back to a 64-character key."""
    return F.hex(F.lower(F.hex(binary_key)))


def id_bucket(num_buckets: int = 64) -> Column:
    """Return the hash partition for lookups by ``id``. Ids issued around the same time mostly share a partition."""
    return F.pmod(
        F.xxhash64(F.expr("left(id, length(id) - 4)")), F.lit(num_buckets)
    ).cast("string")


def crime_type_key() -> Column:
    """Hash ``category|code`` into a key. A null code is treated as empty; a null category gives a null key."""
    return _hash_key(
        F.concat("crime_category", F.lit("|"), F.coalesce("fbi_code", F.lit("")))
    )


def location_key() -> Column:
    """Hash ``district|area|ward`` into a key. Intended for rows where all three are non-null."""
    return _hash_key(F.concat_ws("|", *AREA))


def date_key(date: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return (F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)).cast(
        "bigint"
    )
