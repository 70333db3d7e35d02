"""The landing folder, which stores CSV files before they are loaded.

A *delivery* is one arrival of one file, identified by ``file_path`` and ``delivered_at``. It has one of three layouts:

* A plain file ``<file_path>``, whose modification time is its delivery time.
* A folder ``<file_path>/delivered=<time>/`` of part files that each start with the header, used to land a month.
  It is committed once the sibling marker file ``delivered=<time>.done`` exists, and then supersedes earlier
  folders for the same path, as if a file had been overwritten.
* A folder of such part files inside ``bundle=<name>/``, used to restore archived deliveries. A bundle is
  committed atomically by its marker file and does not supersede other deliveries.

Data is written directly to its final location and committed by a marker file, so no file is renamed afterwards.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.periods import from_epoch_micros, utc_now
from beatbook.operators.numbering import POSITION_BITS
from beatbook.sources.csv_files import read_records
from beatbook.storage.files import FileSystem, escape_glob_path
from beatbook.storage.scratch import create_scratch_folder

DELIVERY_KEY = ("file_path", "delivered_at")

_SCHEME_PATTERN = r"^[a-z][a-z0-9+.-]*:(?://[^/]*)?"
_DELIVERY_FOLDER_PATTERN = r"(?:^|/)delivered=([-0-9T_.]+)(?:\.done|/[^/]+)\z"
_BUNDLE_PATTERN = r"(?:^|/)bundle=([0-9a-f]{32})/"
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# CSV writer options for RFC 4180: escape quotes by doubling them and preserve whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_BYTE_ORDER_MARK = "\ufeff"


def _is_first_in_partition() -> Column:
    return F.monotonically_increasing_id() % (1 << POSITION_BITS) == 0


def _parent_path(path: Column) -> Column:
    return F.regexp_replace(path, r"/[^/]*\z", "")


class LandingFolder:
    """Writes, lists and reads the deliveries under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self._files.make_folder(root)
        self.root = self._files.qualified(root).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "LandingFolder":
        """Create an empty landing folder in scratch space."""
        return cls(spark, create_scratch_folder(spark, "landing"))

    def deliver(
        self,
        file_path: str,
        header: Sequence[str],
        records: DataFrame,
        sort_keys: Sequence[str],
    ) -> None:
        """Write the records' ``cells`` to ``file_path``, sorted by ``sort_keys``, superseding earlier deliveries.

        Records are range-partitioned on the sort keys, so large files are written in parallel.
        """
        with_header = F.when(
            _is_first_in_partition(), F.array(F.lit(list(header)), "cells")
        ).otherwise(F.array("cells"))
        sorted_rows = (
            records.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(with_header.alias("rows"))
        )
        csv_rows = sorted_rows.selectExpr("explode(rows) AS row").selectExpr(
            *(f"row[{i}]" for i in range(len(header)))
        )
        folder = f"{self.root}/{file_path}/delivered={utc_now():%Y-%m-%dT%H_%M_%S.%f}"
        csv_rows.write.csv(folder, **_CSV_OPTIONS)
        self._files.publish_text(f"{folder}.done", "complete\n")

    def deliver_bundle(self, lines: DataFrame) -> None:
        """Write any number of deliveries in one job and commit them atomically.

        Each row has its delivery key, the ``header``, a ``line_no`` and a ``line``, which is null for the
        header row.
        """
        encoded_path = F.concat(
            F.lit("_"), F.translate(F.url_encode("file_path"), "%", "~")
        )
        keyed_lines = lines.withColumns(
            {
                "key": encoded_path,
                "delivered": F.translate(
                    F.col("delivered_at").cast("string"), " :", "T_"
                ),
            }
        )
        sort_keys = ("key", "delivered", "line_no")
        # Readers strip one byte order mark, so double it if the header itself starts with one.
        header = F.regexp_replace(
            "header", f"^{_BYTE_ORDER_MARK}", 2 * _BYTE_ORDER_MARK
        )
        text = F.concat_ws(
            "\r\n", F.when(_is_first_in_partition() | F.isnull("line"), header), "line"
        )
        sorted_lines = (
            keyed_lines.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("key", "delivered", text)
        )
        folder = f"{self.root}/bundle={uuid.uuid4().hex}"
        sorted_lines.write.partitionBy("key", "delivered").text(folder, lineSep="\r\n")
        self._files.publish_text(f"{folder}/all.done", "complete\n")

    def deliveries(self, subpaths: Sequence[str] = ("",)) -> DataFrame:
        """List each committed, non-superseded delivery and its ``location`` without opening any files.

        Only the files and folders in ``subpaths`` are listed. They are relative to the root and need not exist.
        """
        candidate_paths = (
            f"{self.root}/{subpath}"
            for subpath in subpaths
            if ".." not in subpath.split("/")
        )
        existing_paths = [
            escape_glob_path(path)
            for path in candidate_paths
            if self._files.exists(path)
        ]
        listing = (
            self.spark.read.format("binaryFile")
            .schema(_LISTING_SCHEMA)
            .load(existing_paths, recursiveFileLookup=True)
        )
        files = self._classify(listing)
        path = F.col("path")
        location = (
            F.when(
                F.col("bundle") != "", F.when(F.col("in_folder"), _parent_path(path))
            )
            .when(F.col("is_marker"), F.regexp_replace(path, r"\.done\z", ""))
            .when(~F.col("in_folder"), path)
        )
        committed_bundles = files.filter("is_marker AND bundle != ''").selectExpr(
            "bundle", "true AS is_published"
        )
        return (
            files.withColumn("location", location)
            .filter("location IS NOT NULL")
            .groupBy(
                "file_path", "bundle", F.expr("if(bundle = '', NULL, delivered_at)")
            )
            .agg(F.max(F.struct("delivered_at", "location")).alias("latest"))
            .join(committed_bundles, "bundle", "left")
            .filter("bundle = '' OR is_published")
            .select("file_path", "latest.*")
        )

    def watch(self, files_per_batch: int) -> DataFrame:
        """Stream the relative paths (``place``) that receive deliveries, regardless of file modification time."""
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": "36500d",
        }
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(_LISTING_SCHEMA)
            .options(**options)
        )
        files = self._classify(reader.load(escape_glob_path(self.root))).filter(
            "is_marker OR NOT in_folder"
        )
        return files.select(
            F.when(F.col("is_marker"), _parent_path(F.col("name")))
            .otherwise(F.col("name"))
            .alias("place")
        )

    def read(self, locations: Sequence[str]) -> DataFrame:
        """Read deliveries as one row per CSV record, with its text as ``line`` and its starting ``line_no``."""
        records = read_records(
            self.spark,
            locations,
            _delivery_columns(self._name_of(F.col("file")), F.col("modified")),
        )
        return records.withColumn("position", F.col("line_no"))

    def _classify(self, listing: DataFrame) -> DataFrame:
        relative_path = F.col("name")
        return (
            listing.select(
                "path",
                "modificationTime",
                self._name_of(F.col("_metadata.file_path")).alias("name"),
            )
            .withColumns(
                {
                    "bundle": F.regexp_extract(relative_path, _BUNDLE_PATTERN, 1),
                    "in_folder": relative_path.rlike(_DELIVERY_FOLDER_PATTERN),
                }
            )
            .withColumn(
                "is_marker",
                F.expr("(in_folder OR bundle != '') AND endswith(name, '.done')"),
            )
            .withColumns(_delivery_columns(relative_path, F.col("modificationTime")))
        )

    def _name_of(self, url: Column) -> Column:
        """Convert a file URL to a path relative to the root."""
        path = F.url_decode(
            F.replace(
                F.regexp_replace(url, _SCHEME_PATTERN, ""), F.lit("+"), F.lit("%2B")
            )
        )
        return F.substr(path, F.lit(len(re.sub(_SCHEME_PATTERN, "", self.root)) + 2))


def _delivery_columns(relative_path: Column, modified_at: Column) -> dict[str, Column]:
    """Derive the delivery key columns for a plain file, part file or marker file."""
    timestamp_text = F.regexp_extract(relative_path, _DELIVERY_FOLDER_PATTERN, 1)
    folder = F.regexp_replace(relative_path, _DELIVERY_FOLDER_PATTERN, "")
    decoded_path = F.url_decode(
        F.translate(F.regexp_replace(folder, f"{_BUNDLE_PATTERN}key=_", ""), "~", "%")
    )
    folder_timestamp = F.translate(timestamp_text, "_", ":").cast("timestamp_ntz")
    return {
        "file_path": F.when(folder.rlike(_BUNDLE_PATTERN), decoded_path).otherwise(
            folder
        ),
        "delivered_at": F.when(
            timestamp_text == "", from_epoch_micros(F.unix_micros(modified_at))
        ).otherwise(folder_timestamp),
    }
