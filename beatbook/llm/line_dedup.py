"""Cross-document line deduplication, using only built-in functions.

Only 128-bit line hashes are shuffled. They are range-partitioned and sorted by document and position, so a single
pass over each group of equal hashes sees the first occurrence before its duplicates. The result is a run-length
encoded bitmap per document, which ``apply_keep_bitmaps`` applies to the text on demand.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.llm.documents import document_key, document_text, to_keyed_documents
from beatbook.llm.staging import materialize
from beatbook.llm.words import WHITESPACE
from beatbook.storage.scratch import short_lived_scratch

_HASH_COLUMNS = ("high", "low")

# A run of equal hashes should not exceed 1/N of an average range partition; more frequent lines are salted.
_RUNS_PER_RANGE = 4


def build_keep_bitmaps(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``key`` (see ``document_key``) and ``keep_flips`` for each document with lines to drop.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A to Z. A normalised
    line with at least ``min_length`` code points that occurs under at least ``min_documents`` ids is kept only in
    the document with the largest id, which retains all its occurrences.

    The bitmap has one bit per line, set if the line is kept. ``keep_flips`` lists the zero-based positions at which
    the bit flips, starting with a flip from set to clear: ``[2, 5]`` drops lines 2, 3 and 4.

    Rows with the same id count as one document. So do all rows with a null id, which sorts below every other id.
    Null or empty text is treated as one empty line. Other columns are ignored.
    """
    with short_lived_scratch(documents.sparkSession) as scratch_dir:
        lines_df = materialize(_hash_lines(documents, min_length), scratch_dir)
        duplicates_df = _find_duplicate_occurrences(
            lines_df, _find_skewed_lines(lines_df, scratch_dir), min_documents
        )
        positions_df = duplicates_df.groupBy("key").agg(
            F.collect_set("position").alias("dropped")
        )
        next_positions = F.transform("dropped", lambda position: position + 1)
        flips = F.concat(
            F.array_except("dropped", next_positions),
            F.array_except(next_positions, "dropped"),
        )
        return materialize(
            positions_df.select("key", F.sort_array(flips).alias("keep_flips"))
        )


def apply_keep_bitmaps(documents: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Return ``document`` (the original row as a struct), ``n_lines``, ``n_dropped`` and ``kept_text`` per row."""
    text = F.coalesce(F.col("document.text").cast("string"), F.lit(""))
    flips = F.coalesce("keep_flips", F.array().cast("array<int>"))
    # Avoid a broadcast join: bitmaps grow with the corpus and compress so well that their size on disk is misleading.
    # A shuffle hash join also avoids sorting the texts.
    joined_df = to_keyed_documents(documents).join(
        bitmaps_df.hint("shuffle_hash"), "key", "left"
    )
    lines_df = joined_df.select(
        "document", "keep_flips", F.split(text, "\n").alias("lines")
    )
    bounds_df = lines_df.withColumn(
        "bounds", F.concat(F.array(F.lit(0)), flips, F.array(F.size("lines")))
    )

    def decode_run(index: Column) -> Column:
        return F.array_repeat(
            index % 2 == 0, F.get("bounds", index + 1) - F.get("bounds", index)
        )

    keep_mask = F.flatten(
        F.transform(F.sequence(F.lit(0), F.size("bounds") - 2), decode_run)
    )
    kept_lines = F.array_compact(
        F.zip_with("lines", keep_mask, lambda line, keep: F.when(keep, line))
    )
    return bounds_df.withColumn("kept", kept_lines).select(
        "document",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.concat_ws("\n", "kept").alias("kept_text"),
    )


def drop_shared_lines(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove the duplicate lines found by ``build_keep_bitmaps`` from each text, preserving all rows and columns."""
    deduped_df = apply_keep_bitmaps(
        documents, build_keep_bitmaps(documents, min_length, min_documents)
    )
    text = F.when(F.col("document.text").isNotNull(), F.col("kept_text"))
    return deduped_df.select(
        F.col("document").withField("text", text).alias("document")
    ).select("document.*")


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    lines_df = documents.select(document_key(), document_text()).select(
        "key", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed_df = lines_df.withColumn(
        "line", F.btrim("line", F.lit(WHITESPACE.decode()))
    )
    # For ASCII text, lower() is equivalent to translate() and much faster.
    lowercased = F.when(
        F.octet_length("line") == F.length("line"), F.lower("line")
    ).otherwise(F.translate("line", string.ascii_uppercase, string.ascii_lowercase))
    normalised_df = trimmed_df.filter(F.length("line") >= min_length).withColumn(
        "line", lowercased
    )
    return normalised_df.select(
        F.xxhash64("line").alias("high"),
        F.xxhash64(F.lit(1), "line").alias("low"),
        "key",
        "position",
    )


def _find_skewed_lines(lines_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Find the lines frequent enough to need salting, of which there are at most ``_RUNS_PER_RANGE`` per partition.

    No salt bucket sees every occurrence of such a line, so its first document and document count are precomputed.
    """
    num_partitions = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_run_length = lines_df.count() // (num_partitions * _RUNS_PER_RANGE) + 1
    line_stats_df = lines_df.groupBy(*_HASH_COLUMNS).agg(
        F.ceil(F.count("*") / max_run_length).alias("stripes"),
        F.max("key.doc_id").alias("known_first"),
    )
    skewed_df = F.broadcast(line_stats_df.filter("stripes > 1"))
    grouped = lines_df.join(skewed_df, list(_HASH_COLUMNS)).groupBy(skewed_df.columns)
    return materialize(
        grouped.agg(F.count_distinct(F.struct("key.doc_id")).alias("known_documents")),
        scratch_dir,
    )


def _find_duplicate_occurrences(
    lines_df: DataFrame, skewed_df: DataFrame, min_documents: int
) -> DataFrame:
    """Return ``key`` and ``position`` for each occurrence of a common line outside its largest-id document."""
    salt = F.coalesce(F.pmod(F.xxhash64("key", "position"), "stripes"), F.lit(0))
    sorted_df = (
        lines_df.join(F.broadcast(skewed_df), list(_HASH_COLUMNS), "left")
        .withColumns({"stripe": salt, "doc_id": F.col("key.doc_id")})
        .repartitionByRange(*_HASH_COLUMNS, "stripe")
        .sortWithinPartitions(*_HASH_COLUMNS, "stripe", F.desc("doc_id"), "position")
    )
    window = Window.partitionBy(*_HASH_COLUMNS, "stripe").orderBy(F.desc("doc_id"))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = sorted_df.withColumns(
        {
            "first": F.coalesce("known_first", F.first("doc_id").over(running_window)),
            "nth": F.dense_rank().over(window),
        }
    ).withColumn(
        "documents", F.coalesce("known_documents", F.max("nth").over(full_window))
    )
    is_duplicate = (F.col("documents") >= min_documents) & ~F.col("doc_id").eqNullSafe(
        F.col("first")
    )
    return ranked_df.filter(is_duplicate).select("key", "position")
