"""Sequence packing: concatenate the token ids of all documents and split them into fixed-length training sequences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.llm.tokens import ID_TYPE, build_token_stream


def pack_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, window: int = 1024
) -> DataFrame:
    """Pack documents into sequences of ``window`` tokens and return one boundary record per document segment.

    * ``doc_id`` and ``doc_tokens``: the document's id and its token count, including ``end_id``.
    * ``start`` and ``length``: the segment's token range within the document.
    * ``sequence_id`` and ``offset``: the segment's location in the output. Both are zero-based with no gaps.
    * ``ids``: the segment's token ids as little-endian unsigned 32-bit integers.

    Every sequence but the last is full. Documents are packed in DataFrame order, so no shuffle is needed; sort or
    shuffle the input first for a different order. Null or empty text yields only ``end_id``, a long text spans as
    many sequences as it needs, and duplicate rows are each packed. Null ids are preserved, and other columns are
    ignored.
    """
    tokens_df = build_token_stream(documents, tokenizer_file, end_id)
    sequence_ids = F.expr(
        f"explode(sequence(position div {window}, (position + n_tokens - 1) div {window}))"
    )
    window_start = F.col("sequence_id") * window - F.col("position")
    start = F.greatest(window_start, F.lit(0))
    length = F.least(window_start + window, F.col("n_tokens")) - start
    first_byte = (start * ID_TYPE.itemsize + 1).cast("int")
    num_bytes = (length * ID_TYPE.itemsize).cast("int")
    return tokens_df.withColumn("sequence_id", sequence_ids).select(
        "doc_id",
        F.col("n_tokens").alias("doc_tokens"),
        start.alias("start"),
        length.alias("length"),
        "sequence_id",
        (start - window_start).alias("offset"),
        F.substring("ids", first_byte, num_bytes).alias("ids"),
    )


def assemble_sequences(
    segments_df: DataFrame, pad_id: int, window: int = 1024
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` padded to ``window``, and ``boundaries``.

    ``boundaries`` lists the ``offset``, ``length``, ``doc_id`` and ``start`` of each segment in order, from which a
    trainer can build its attention mask. Each group has at most ``window`` segments.
    """
    segment_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(segment_struct)).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, segment_ids: F.concat(acc, segment_ids)
    )
    padding = F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, window * ID_TYPE.itemsize, padding).alias("ids"),
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )
