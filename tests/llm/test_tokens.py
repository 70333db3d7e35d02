"""Tests for tokenization, sequence packing and compressed token files."""

import itertools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from beatbook.llm.packing import assemble_sequences, pack_documents
from beatbook.llm.rans import RansCodec, CorruptTokensError, normalize_frequencies
from beatbook.llm.token_files import read_token_range, read_tokens, write_tokens
from beatbook.llm.tokens import ID_TYPE, WordwiseEncoder, tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *"aZéßİΣж 1'.,<\n\t\r ́ 中🙂\x00\x85×",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "\n\n",
]
ROWS = [
    *((doc_id, generate_text(doc_id, 40 * doc_id)) for doc_id in range(20, 0, -1)),
    *make_edge_case_rows(),
]


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, ID_TYPE).tolist()


def compute_expected_tokens(file_name: str, end_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in ROWS
    ]


@pytest.mark.parametrize(
    "file_name, prefix_space",
    [(BYTE_LEVEL, False), (WORD_LEVEL, False), (BYTE_LEVEL, True)],
)
def test_wordwise_encoding_matches_full_text_encoding(file_name, prefix_space):
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    if prefix_space:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = WordwiseEncoder(tokenizer, memo={})
    text_strategy = st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=0x600), max_size=25
    ).map("".join)

    @settings(deadline=None, database=None, max_examples=600)
    @given(st.lists(text_strategy, min_size=1, max_size=4))
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(texts)
        actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer()
    assert encoder.by_words != prefix_space


def test_packing_fills_sequences_and_round_trips_documents(spark):
    pieces_df = pack_documents(
        make_documents_df(spark, ROWS), tokenizer_path(BYTE_LEVEL), end_id=0, window=64
    )
    sequences = sorted(
        assemble_sequences(pieces_df, pad_id=70_000, window=64).collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert all(row.n_tokens == 64 for row in sequences[:-1])
    assert unpack_token_ids(sequences[-1].ids)[sequences[-1].n_tokens :] == [70_000] * (
        64 - sequences[-1].n_tokens
    )

    reconstructed = []
    for sequence in sequences:
        lengths = [piece.length for piece in sequence.boundaries]
        assert [piece.offset for piece in sequence.boundaries] == [
            0,
            *itertools.accumulate(lengths),
        ][:-1]
        for piece in sequence.boundaries:
            if piece.start == 0:
                reconstructed.append((piece.doc_id, []))
            assert (piece.doc_id, piece.start) == (
                reconstructed[-1][0],
                len(reconstructed[-1][1]),
            )
            reconstructed[-1][1].extend(
                unpack_token_ids(sequence.ids)[
                    piece.offset : piece.offset + piece.length
                ]
            )
    assert sort_rows(reconstructed) == sort_rows(compute_expected_tokens(BYTE_LEVEL, 0))


def test_empty_input_packs_and_writes_no_rows(spark, tmp_path):
    assert (
        pack_documents(
            make_documents_df(spark, []), tokenizer_path(BYTE_LEVEL), end_id=0
        ).collect()
        == []
    )
    write_tokens(
        make_documents_df(spark, []),
        str(tmp_path),
        tokenizer_path(WORD_LEVEL),
        end_id=1,
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "size, symbols", [(1, 1), (700, 1), (511, 3), (512, 900), (1_200_000, 50_000)]
)
def test_codec_decodes_from_every_checkpoint_and_approaches_entropy_bound(
    size, symbols
):
    ids = (np.random.default_rng(size).zipf(1.3, size) % symbols).astype(ID_TYPE)
    counts = np.bincount(ids)
    codec = RansCodec(normalize_frequencies(counts))
    payload, checkpoints = codec.encode(ids)
    assert len(checkpoints) == (3 if size > 1000 else 1)
    assert np.array_equal(
        np.concatenate(
            [codec.decode(payload, checkpoint) for checkpoint in checkpoints]
        ),
        ids,
    )
    assert 8 * len(payload) <= 1.01 * -np.log2(counts[ids] / size).sum() + 32


def test_codec_rejects_unknown_ids_and_corrupt_payloads():
    ids = np.arange(3000, dtype=ID_TYPE) % 7 * 2
    codec = RansCodec(normalize_frequencies(np.bincount(ids)))
    payload, (checkpoint,) = codec.encode(ids)
    for corrupt_payload in (
        payload[:40],
        payload[:40] + b"\xff\xff\xff\xff" + payload[44:],
    ):
        with pytest.raises(CorruptTokensError):
            codec.decode(corrupt_payload, checkpoint)
    with pytest.raises(ValueError, match="no frequency"):
        codec.encode(np.ones(1, ID_TYPE))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> Path:
    corpus_dir = tmp_path_factory.mktemp("tokens")
    write_tokens(
        make_documents_df(spark, ROWS),
        str(corpus_dir),
        tokenizer_path(WORD_LEVEL),
        end_id=1,
        block_tokens=3000,
    )
    return corpus_dir


def test_token_files_round_trip_ids_in_document_order(spark, corpus):
    actual = read_tokens(spark, str(corpus)).orderBy("start").collect()
    assert sort_rows(
        (row.doc_id, unpack_token_ids(row.ids)) for row in actual
    ) == sort_rows(compute_expected_tokens(WORD_LEVEL, 1))
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in ROWS if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *itertools.accumulate(row.n_tokens for row in actual),
    ][:-1]
    positions = [
        pos
        for path in sorted(corpus.glob("blocks/*/*.parquet"))
        for pos in pq.read_table(path)["position"].to_pylist()
    ]
    assert len(positions) > 4 and positions == sorted(positions)


def test_reads_token_range_across_blocks(spark, corpus):
    all_ids = b"".join(
        row.ids for row in read_tokens(spark, str(corpus)).orderBy("start").collect()
    )
    chunks = sorted(read_token_range(spark, str(corpus), 2500, 9001).collect())
    assert (
        len(chunks) > 1
        and unpack_token_ids(b"".join(row.ids for row in chunks))
        == unpack_token_ids(all_ids)[2500:9001]
    )


def test_corrupt_block_fails_checksum_on_read(spark, corpus, tmp_path):
    path = next(corpus.glob("blocks/*/*.parquet"))
    blocks = pq.ParquetFile(path).read()
    # Deliberately corrupt the block by shifting its recorded position in the corpus.
    corrupt_blocks = blocks.set_column(
        0, "position", pa.array(blocks["position"].to_numpy() + 1)
    )
    os.makedirs(tmp_path / path.parent.relative_to(corpus))
    pq.write_table(corrupt_blocks, tmp_path / path.relative_to(corpus))
    (tmp_path / "table.json").write_text(
        json.dumps(json.loads((corpus / "table.json").read_text()))
    )
    with pytest.raises(Exception, match="does not match its checksum"):
        read_tokens(spark, str(tmp_path)).collect()
