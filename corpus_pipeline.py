"""Five-stage pipeline from raw documents to packed training sequences, materializing each stage before the next.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder that holds the ``labels`` and
``benchmark`` tables. All stages but the last preserve their input columns, regardless of column names,
and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm.decontamination import drop_contaminated
from beatbook.llm.jaccard import drop_near_duplicates
from beatbook.llm.line_dedup import drop_shared_lines
from beatbook.llm.quality import fit_log_ratios, filter_by_quality
from beatbook.llm.queries import read_table, training_pieces, read_trusted_ids
from beatbook.llm.staging import materialize
from beatbook.storage.scratch import short_lived_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or unlike those labelled good. Duplicates get the same result."""
    return filter_by_quality(
        docs, fit_log_ratios(docs, read_trusted_ids(spark, sf_dir))
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by many documents and update ``n_chars``. All rows are kept; null text stays null."""
    cleaned_df = drop_shared_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Texts without words never count as duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or all of a shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences of 1,024, one row per document chunk. A null text yields only the EOS token."""
    return training_pieces(docs)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir)
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with short_lived_scratch(spark) as scratch_dir:
        for stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))
