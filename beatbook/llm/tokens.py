"""Tokenize documents into a single stream of token ids, with a global offset for each document."""

import codecs
import os
import re
import string
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beatbook.llm.arrays import to_binary_array, lengths_to_offsets
from beatbook.llm.documents import (
    arrow_schema,
    document_id,
    document_text,
    iter_text_batches,
)
from beatbook.llm.staging import materialize

# Token ids are serialized as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_TOKENIZED_SCHEMA = "doc_id long, ids binary, n_tokens long, part long, inner long"

_BATCH_BYTES = 4 << 20

# Limits of the per-worker token id cache: number of text pieces, and characters per piece.
_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 32

# Latin, Greek and Cyrillic letters lie below this code point.
_ALPHABETS_END = 0x530

# Synthetic text used to detect tokenizers that do not encode each word independently.
_PROBE_TEXT = "It's  a camelCase test, of the\n\n kind:\nwe'll see 12 345 \t émigré ΟΔΟΣ x́ ́y 中文 (done).\n\nEnd "


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def build_token_stream(
    documents: DataFrame, tokenizer_file: str, eos_id: int, workspace: str | None = None
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids`` (terminated by ``eos_id``), ``n_tokens`` and ``position``.

    ``position`` is the number of tokens in all preceding rows, in partition order and then row order. The first
    pass tokenizes and materializes each row with its offset within its partition, so later recomputation cannot
    change the order. Prefix sums of the partition totals then convert these to global offsets.
    """
    spark = documents.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse their copy of a broadcast across tasks, so the empty dict becomes a per-worker cache.
    encoder_state = spark.sparkContext.broadcast((tokenizer, {}))
    schema = arrow_schema(_TOKENIZED_SCHEMA)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordwiseEncoder(*encoder_state.value)
        partition_id = TaskContext.get().partitionId()
        batch_offset = 0
        for batch, texts in iter_text_batches(batches, _BATCH_BYTES):
            ids, offsets = encoder.encode(
                [text.decode(errors="replace") for text in texts]
            )
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            position_columns = [
                np.diff(offsets),
                np.full(len(batch), partition_id),
                batch_offset + offsets[:-1],
            ]
            yield pa.record_batch(
                [batch["doc_id"], to_binary_array(ids, offsets), *position_columns],
                schema,
            )
            batch_offset += len(ids)

    tokenized_df = materialize(
        documents.select(document_id(), document_text()).mapInArrow(
            tokenize, _TOKENIZED_SCHEMA
        ),
        workspace,
    )
    # Collects only one row per partition, regardless of the number of documents.
    totals = (
        tokenized_df.groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
        .toArrow()
        .sort_by("part")
    )
    offsets_df = spark.createDataFrame(
        pa.table(
            {"part": totals["part"], "base": lengths_to_offsets(totals["total"])[:-1]}
        )
    )
    position = (F.col("base") + F.col("inner")).alias("position")
    return tokenized_df.join(F.broadcast(offsets_df), "part").select(
        "doc_id", "ids", "n_tokens", position
    )


class WordwiseEncoder:
    """Produces exactly the tokenizer's ids, several times faster, by encoding each distinct word only once.

    A plain word is a run of letters that the tokenizer is guaranteed to split off. Its pre-tokenized form is
    built from a per-letter mapping derived from the tokenizer, so it can be passed directly to the tokenizer's
    model. Text between plain words goes through the full tokenizer pipeline. Whole texts fall back to that
    pipeline if the tokenizer splits words differently.
    """

    def __init__(self, tokenizer: Tokenizer, memo: dict[bytes, bytes]):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._memo = memo
        self._spelling = {}
        for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
            if match := re.fullmatch(r"a(\S+)a", " ".join(self._split(f"a{letter}a"))):
                self._spelling[ord(letter)] = match[1]
        self._letters = frozenset(map(chr, self._spelling))
        self._is_letter = np.isin(np.arange(_ALPHABETS_END + 1), list(self._spelling))
        self._spelling[ord(" ")] = "".join(self._split(" a"))[:-1]
        self.by_words = (
            self._letters.issuperset(string.ascii_letters)
            and self._splits_like_the_tokenizer()
        )

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        pieces, piece_offsets = self._cut(texts, self.by_words)
        dictionary_array = pieces.dictionary_encode()
        packed_ids = [
            self._memo.get(piece) or self._encode_piece(piece)
            for piece in dictionary_array.dictionary.to_numpy(False)
        ]
        id_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(list(map(len, packed_ids))) // ID_TYPE.itemsize,
            np.frombuffer(b"".join(packed_ids), ID_TYPE),
        )
        ids = id_lists.take(dictionary_array.indices)
        # Evict the newest entries first, since a piece first seen late is probably rare.
        for _ in range(len(self._memo) - _MAX_CACHED_PIECES):
            self._memo.popitem()
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[piece_offsets]

    def _cut(self, texts: list[str], by_words: bool) -> tuple[pa.Array, np.ndarray]:
        """Split the texts into UTF-32 pieces and return them with the offsets that delimit each text's pieces.

        A plain word starts with its leading space or after a single line feed, and is followed by an ASCII character.
        """
        code_points = np.frombuffer(
            "".join([*texts, "\0\0"]).encode("utf-32-le"), "<u4"
        )
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[text_offsets] = True
        if by_words:
            is_letter = self._is_letter.take(code_points, mode="clip")
            starts, ends = (
                np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
            )
            prev_char = code_points[starts - 1]
            line_end = code_points[starts - 2]
            follows_space = prev_char == ord(" ")
            starts_line = (prev_char == ord("\n")) & (
                is_letter[starts - 2] | (ord(" ") < line_end) & (line_end < 0x7F)
            )
            is_plain = (follows_space | starts_line) & (code_points[ends] < 0x80)
            is_boundary[(starts - follows_space)[is_plain]] = is_boundary[
                ends[is_plain]
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(code_points, boundaries), np.searchsorted(
            boundaries, text_offsets
        )

    def _encode_piece(self, piece: bytes) -> bytes:
        text = codecs.utf_32_le_decode(piece)[0]
        if self.by_words and (word := self._spell(text)):
            ids = [token.id for token in self._model.tokenize(word)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(text) <= _MAX_CACHED_PIECE_LENGTH:
            self._memo[piece] = packed
        return packed

    def _spell(self, text: str) -> str | None:
        """Return the pre-tokenized form of a plain word, or None for any other text."""
        letters = text.removeprefix(" ")
        return (
            text.translate(self._spelling)
            if letters and self._letters.issuperset(letters)
            else None
        )

    def _split(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _splits_like_the_tokenizer(self) -> bool:
        for token in self._tokenizer.get_added_tokens_decoder().values():
            if (
                token.lstrip
                or token.rstrip
                or token.single_word
                or not re.fullmatch(r"[<\[]\S+", token.content)
            ):
                return False
        expected = []
        for piece in self._cut([_PROBE_TEXT], by_words=True)[0].to_pylist():
            text = piece.decode("utf-32-le")
            expected += [word] if (word := self._spell(text)) else self._split(text)
        return expected == self._split(_PROBE_TEXT)
