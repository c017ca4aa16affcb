"""Tests for the prefix-table codec against the SentencePiece library."""

import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from shelfwise.llm import queries
from shelfwise.llm.pieces import DEFAULT_MODEL, Tokenizer, codec_of
from tests import brute_force
from tests.compare import assert_same_rows
from tests.llm import made_up

MODEL_BYTES = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_proto=MODEL_BYTES)
TOKEN_IDS = st.integers(0, 300) | st.integers(
    0, REFERENCE_TOKENIZER.get_piece_size() - 1
)
REPEATED_CHARS = st.builds(
    str.__mul__, st.sampled_from(" ▁-=*.ae\n"), st.integers(1, 40)
)
TEXTS = st.lists(
    st.text(max_size=4)
    | TOKEN_IDS.map(REFERENCE_TOKENIZER.id_to_piece)
    | REPEATED_CHARS
).map("".join)


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1))
def test_encode_matches_sentencepiece(texts):
    assert codec_of(MODEL_BYTES).encode(
        pa.array(texts)
    ).to_pylist() == REFERENCE_TOKENIZER.encode(texts, num_threads=1)


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.lists(TOKEN_IDS), min_size=1))
@example([[197, 1, 131], [229, 133, 2, 175], [197, 131, 1], [131, 1]])
def test_decode_matches_sentencepiece(id_lists):
    decoded = codec_of(MODEL_BYTES).decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [REFERENCE_TOKENIZER.decode(ids) for ids in id_lists]


def test_prefix_table_stores_last_piece_of_each_prefix():
    text = " uninternationalizable"
    expected = [
        REFERENCE_TOKENIZER.encode(text[1:end], out_type=str)[-1].replace("▁", " ")
        for end in range(2, len(text) + 1)
    ]
    assert codec_of(MODEL_BYTES).last_pieces(text) == [" ", *expected]


def test_tokenizer_handles_edge_cases(spark):
    rows = [
        *enumerate([*made_up.EDGE_CASE_TEXTS, "ab" * 200_000, " " * 5000]),
        (5, "one"),
        (None, "no id"),
    ]
    tokenizer = Tokenizer(spark)
    documents = made_up.documents(spark, rows)
    encoded = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(
        tokenizer.round_trip(documents),
        [(*row, REFERENCE_TOKENIZER.decode(row[1])) for row in encoded],
    )
    assert_same_rows(
        tokenizer.decode(tokenizer.encode(documents)),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert tokenizer.round_trip(made_up.documents(spark, [])).isEmpty()

    edge_case_df = spark.createDataFrame(
        pa.table({"doc_id": [1, 2, 3], "ids": [None, [], [None, -1, 99_999]]})
    )
    assert_same_rows(
        tokenizer.decode(edge_case_df),
        [
            (1, ""),
            (2, ""),
            (3, REFERENCE_TOKENIZER.decode([REFERENCE_TOKENIZER.unk_id()] * 3)),
        ],
    )


def test_rejects_model_with_non_identity_normalisation(spark, tmp_path):
    # Appending these bytes to the model protobuf enables the normaliser's remove_extra_whitespaces option.
    (tmp_path / "other.model").write_bytes(MODEL_BYTES + b"\x1a\x02\x20\x01")
    with pytest.raises(ValueError, match="identity normalisation"):
        Tokenizer(spark, str(tmp_path / "other.model"))


def test_piece_round_trip_matches_sentencepiece(spark, sample_dir):
    expected = []
    for document in brute_force.table(sample_dir, "documents"):
        ids = REFERENCE_TOKENIZER.encode(document["text"] or "")
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids))
        )
        expected.append((document["doc_id"], len(ids), *digests))
    assert_same_rows(queries.piece_round_trip(spark, sample_dir), expected)
