"""Queries that run each corpus operator on the full ``documents`` table in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm.decontamination import find_benchmark_text
from beatbook.llm.jaccard import link_documents
from beatbook.llm.katz import fit_katz, score_documents
from beatbook.llm.licenses import scan_licenses
from beatbook.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from beatbook.llm.packing import pack_documents
from beatbook.llm.quality import assess_quality, fit_log_ratios
from beatbook.llm.repeats import remove_repeated_passages
from beatbook.llm.token_files import read_tokens, write_tokens
from beatbook.llm.tokens import tokenizer_path
from beatbook.llm.toxicity import fit_toxicity, score_toxicity
from beatbook.sources.inputs import input_path
from beatbook.storage.scratch import create_scratch_folder


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents labelled as high quality."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is similar enough to the trusted documents to keep."""
    documents_df = read_table(spark, data_dir)
    return assess_quality(
        documents_df, fit_log_ratios(documents_df, read_trusted_ids(spark, data_dir))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated passages of at least 50 words and a hash of its deduplicated text."""
    deduped_df = remove_repeated_passages(read_table(spark, data_dir))
    summary_columns = {
        "has_repeat": F.col("n_repeated_words") > 0,
        "kept_sha256": F.sha2("kept_text", 256),
    }
    return deduped_df.withColumns(summary_columns).drop("kept_text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of the corpus."""
    documents_df = read_table(spark, data_dir)
    is_holdout = _is_holdout(folds=7)
    model = fit_katz(
        documents_df.filter(~is_holdout), create_scratch_folder(spark, "language-model")
    )
    return score_documents(documents_df, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.summary.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of frequently duplicated lines dropped from each document and a hash of the remaining text."""
    documents_df = read_table(spark, data_dir).select("doc_id", "text")
    deduped_df = apply_keep_bitmaps(documents_df, build_keep_bitmaps(documents_df))
    return deduped_df.select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the benchmark items found in each document, along with the matching spans."""
    matches_df = find_benchmark_text(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's location and token ID checksum."""
    return training_pieces(read_table(spark, data_dir)).drop("ids")


def training_pieces(documents_df: DataFrame) -> DataFrame:
    """Pack the given documents as in ``packed_pieces``, keeping the ``ids`` column."""
    pieces_df = pack_documents(
        documents_df, tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it directly matches."""
    return link_documents(read_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences, using a model trained on 3/4 of the labels."""
    documents_df = read_table(spark, data_dir)
    is_holdout = _is_holdout(folds=4)
    model = fit_toxicity(
        documents_df, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return score_toxicity(documents_df, model).select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted, "offending"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token IDs, then read it back and summarize each document."""
    output_dir = create_scratch_folder(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir),
        output_dir,
        tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir))


def _is_holdout(folds: int) -> Column:
    """Return a predicate that selects one fixed fold by hashing ``doc_id``. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
