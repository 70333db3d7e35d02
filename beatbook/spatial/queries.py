"""Entry points for the spatial analyses, each computed from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from beatbook import catalog
from beatbook.changes.current import read_current
from beatbook.functions.grid import POINT
from beatbook.plans.dimensions import location_dimension
from beatbook.plans.staging import read_staged
from beatbook.sources.inputs import read_input
from beatbook.spatial import blocks, hotspots, maps
from beatbook.spatial.boundaries import locate_in_areas
from beatbook.spatial.centres import geometric_medians
from beatbook.spatial.near_repeats import near_repeats
from beatbook.spatial.nearest import fill_from_nearest
from beatbook.spatial.scan import scan_for_clusters
from beatbook.storage.warehouse import Warehouse


def map_density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map tiles table at three zoom levels."""
    tiles = maps.density_tiles(read_staged(spark, data_dir))
    return Warehouse.temporary(spark)[catalog.MAP_TILES].replace(tiles).read()


def kernel_density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly incident heat map using kernel density estimation."""
    return maps.density_surface(read_current(spark, data_dir, "incident_date", *POINT))


def sample_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted, deterministic sample of incident points, stratified by year and category."""
    columns = ("incident_date", "crime_category", "latitude", "longitude")
    return maps.sample_points(read_current(spark, data_dir, *columns))


def hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each grid cell's neighbourhood against the citywide mean using Getis-Ord Gi*."""
    return hotspots.getis_ord_scores(read_current(spark, data_dir, *POINT))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each year's dense grid cells into contiguous regions."""
    return hotspots.dense_regions(
        read_current(spark, data_dir, "incident_date", *POINT)
    )


def space_time_cluster_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect space-time clusters with significantly more incidents than expected."""
    return scan_for_clusters(read_current(spark, data_dir, "incident_date", *POINT))


def near_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident, count same-category incidents within 500 feet in the preceding week."""
    return near_repeats(
        read_current(spark, data_dir, "incident_timestamp", "crime_category", *POINT)
    )


def block_sprees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incidents by block and category into sprees with only short gaps between incidents."""
    columns = (
        "case_number",
        "incident_timestamp",
        "crime_category",
        "was_arrested",
        "block",
    )
    return blocks.sprees(read_current(spark, data_dir, *columns))


def block_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each category's incidents are across blocks."""
    return blocks.concentration(
        read_current(spark, data_dir, "incident_date", "crime_category", "block")
    )


def area_from_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's community area from the published polygons, alongside the recorded area."""
    current = read_current(spark, data_dir, "community_area", *POINT)
    return locate_in_areas(current, read_input(spark, data_dir, "community_areas"))


def nearest_location_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the nearest matching area for incidents that lack a location key."""
    staged = read_staged(spark, data_dir)
    return fill_from_nearest(staged, location_dimension(staged))


def robust_location_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's geometric median, a centre that is robust to geocoding outliers."""
    return geometric_medians(read_staged(spark, data_dir))
