"""Test encoding and decoding of full texts against the SentencePiece library."""

import hashlib
import os
import struct
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loangauge.llm import queries
from loangauge.llm.agendas import BatchBpeMerger
from loangauge.llm.batches import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY
from loangauge.llm.piece_vocabulary import (
    SPACE_SYMBOL,
    UnsupportedModelError,
    Vocabulary,
    disable_dummy_prefix,
)
from loangauge.llm.pieces import (
    TOKENIZER_DIR_ENV_VAR,
    DEFAULT_MODEL_FILE,
    Decoder,
    Encoder,
    PieceTokenizer,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    to_multiset,
    with_conflicting_columns,
    prose,
    table,
)
from tests.support import values

MODEL_BYTES = Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL_FILE).read_bytes()
VOCABULARY = Vocabulary.parse(MODEL_BYTES)
LIBRARY = SentencePieceProcessor(model_proto=MODEL_BYTES)

FRAGMENTS = [
    " ",
    "  ",
    " " * 19,
    SPACE_SYMBOL,
    *"\n\t\0\r.-a0é中𠀀😀�\xa0",
    "the",
    "ing",
    "<s>",
    "<unk>",
    "<0x41>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=30).map(
    "".join
)
TOKEN_IDS = st.lists(
    st.sampled_from([0, 1, 2, 35, 259, 28705])
    | st.integers(0, 300)
    | st.integers(0, 31_999),
    max_size=8,
)


def encode_protobuf_field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXTS, max_size=5))
def test_encoder_matches_sentencepiece(texts):
    assert Encoder(VOCABULARY)(pa.array(["cut", *texts])[1:]).to_pylist() == list(
        map(LIBRARY.encode, texts)
    )


@settings(max_examples=500, deadline=None)
@given(TOKEN_IDS)
def test_decoder_matches_sentencepiece(ids):
    decoded = Decoder(VOCABULARY)(pa.array([[5], ids], pa.list_(pa.int32()))[1:])
    assert decoded.to_pylist() == [LIBRARY.decode(ids) if ids else ""]


@settings(max_examples=100, deadline=None)
@given(st.lists(TEXTS, max_size=8), st.integers(0, 40))
def test_batch_merge_matches_heap_merge_for_any_max_row_width(words, max_row_width):
    assert BatchBpeMerger(VOCABULARY, max_row_width).merge(words).to_pylist() == list(
        map(VOCABULARY.merge, words)
    )


@settings(max_examples=30, deadline=None)
@given(st.lists(TOKEN_IDS, max_size=20), st.integers(1, 3))
def test_decoder_matches_sentencepiece_for_any_chunk_size(id_lists, chunk_size):
    with patch("loangauge.llm.pieces.PIECES_PER_STRETCH", chunk_size):
        decoded = Decoder(VOCABULARY, MODEL_BYTES)(
            pa.array(id_lists, pa.list_(pa.int32()))
        )
    assert decoded.to_pylist() == [
        LIBRARY.decode(ids) if ids else "" for ids in id_lists
    ]


@pytest.mark.parametrize(
    "text",
    ["今天天气很好，我们去公园。" * 2000, "line\n" * 5000, "1234567890" * 2000],
    ids=range(3),
)
def test_text_without_spaces_is_split_into_short_words_before_merging(text):
    with patch.object(
        BatchBpeMerger, "merge", autospec=True, side_effect=BatchBpeMerger.merge
    ) as merge_spy:
        assert Encoder(VOCABULARY)(pa.array([text])).to_pylist() == [
            LIBRARY.encode(text)
        ]
    assert max(map(len, merge_spy.call_args.args[1])) < 20


@pytest.mark.parametrize(
    "ids", [[197, 1, 131], [197, 131, 2], [1, 259, 197, 2, 2, 131, 197, 131]]
)
def test_control_token_splits_multibyte_character(ids):
    assert Decoder(VOCABULARY)(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        LIBRARY.decode(ids)
    ]


def test_encoding_is_independent_of_previous_batches():
    encoder = Encoder(VOCABULARY, MODEL_BYTES)
    texts = [prose(seed % 3, 40) for seed in range(9)]
    assert [encoder(pa.array([text]))[0].as_py() for text in texts] == LIBRARY.encode(
        texts
    )


@pytest.mark.parametrize(
    "model",
    [
        disable_dummy_prefix(MODEL_BYTES),
        MODEL_BYTES
        + encode_protobuf_field(
            1,
            encode_protobuf_field(1, f"f{SPACE_SYMBOL}".encode())
            + b"\x15"
            + struct.pack("<f", 1),
        ),
    ],
    ids=["no prefix", "a piece across words"],
)
def test_supports_bpe_model_variants(model):
    text = " all of  the half of it"
    vocabulary = Vocabulary.parse(model)
    ids = Encoder(vocabulary, model)(pa.array([text]))
    assert ids.to_pylist() == [SentencePieceProcessor(model_proto=model).encode(text)]
    assert Decoder(vocabulary, model)(ids).to_pylist() == [text]


def test_rejects_unigram_model():
    with pytest.raises(UnsupportedModelError, match="merge type"):
        Vocabulary.parse(MODEL_BYTES + encode_protobuf_field(2, b"\x18\x01"))


def test_sentencepiece_mismatch_fails_batch():
    corrupted_vocabulary = replace(
        VOCABULARY, pairs=VOCABULARY.pairs[:0], surfaces=VOCABULARY.surfaces[::-1]
    )
    with pytest.raises(RuntimeError, match="in sentencepiece"):
        Encoder(corrupted_vocabulary, MODEL_BYTES)(pa.array(["the"]))
    with pytest.raises(RuntimeError, match="in sentencepiece"):
        Decoder(corrupted_vocabulary, MODEL_BYTES)(pa.array([[272]]))


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        prose(1, 200_000),
        "ab" * 100_000,
        " " * 5000,
    ]
    tokenizer = PieceTokenizer(spark)
    decoded_df = tokenizer.decode(
        tokenizer.encode(
            with_conflicting_columns(
                table(spark, "documents", [(None, text) for text in texts])
            )
        )
    )
    rows = decoded_df.collect()
    assert [(row.ids, row.decoded) for row in rows] == [
        (LIBRARY.encode(text or ""), text or "") for text in texts
    ]
    assert_conflicting_columns_preserved(rows)
    ids_df = spark.sql("VALUES (NULL), (array(1, NULL, 272, 2)) AS given(ids)")
    assert values(tokenizer.decode(ids_df), "decoded") == ["", "the"]


def test_piece_encodings_query_matches_sentencepiece(spark, medium_folder):
    def build_expected_row(row):
        ids = LIBRARY.encode(row.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), LIBRARY.decode(ids))
        )
        return row.doc_id, len(ids), *digests

    result_df = queries.piece_encodings(spark, medium_folder)
    assert to_multiset(result_df) == {
        build_expected_row(row): 1
        for row in queries.read_table(spark, medium_folder, "documents").collect()
    }
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("run(") == 2


def test_batch_size_is_set_only_by_named_query_when_unset(spark, small_folder):
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, "12345")
    queries.piece_encodings(spark, small_folder)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "12345"
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    PieceTokenizer(spark).encode(queries.read_table(spark, small_folder, "documents"))
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None
    queries.piece_encodings(spark, small_folder)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == str(BATCH_BYTES)
