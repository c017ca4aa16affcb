"""Tests that the distributed EOS token scan matches a sequential scan of each file."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.token_counts import document_lengths
from shelfwise.storage import list_files
from tests.compare import assert_same_rows
from tests.llm import made_up

EOS_TOKEN_ID = 2


def expected_chunks(file_name, tokens):
    ends = [offset for offset, token in enumerate(tokens) if token == EOS_TOKEN_ID]
    ends += [len(tokens)] * (tokens[-1:] not in ([], [EOS_TOKEN_ID]))
    starts = [0, *(end + 1 for end in ends)]
    return [
        (file_name, n, start, end - start, end < len(tokens))
        for n, (start, end) in enumerate(zip(starts, ends))
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 8), (">u4", 1), ("<u2", 1 << 20)]
)
def test_computes_document_lengths_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    files = {
        "random 100%.bin": np.random.default_rng(0)
        .choice([EOS_TOKEN_ID, 0, 512, 514, 65_535], 500)
        .tolist(),
        "long.bin": [7] * 300 + [EOS_TOKEN_ID] + [7] * 2 + [EOS_TOKEN_ID],
        "borders.bin": [
            EOS_TOKEN_ID,
            *[7] * 6,
            EOS_TOKEN_ID,
            EOS_TOKEN_ID,
            *[7] * 7,
            EOS_TOKEN_ID,
        ],
        "open.bin": [7, EOS_TOKEN_ID, *[7] * 30],
        "unseparated.bin": [7] * 16,
        "empty.bin": [],
    }
    for file_name, tokens in files.items():
        # The extra trailing byte simulates a file truncated mid-token.
        (tmp_path / file_name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\2" * (file_name == "open.bin")
        )
    listing = list_files(spark, str(tmp_path)).select("path", "length")
    dirty_listing = (
        listing.union(listing)
        .union(listing.select(F.lit(None), "length"))
        .union(listing.select("path", F.lit(None)))
    )
    actual = document_lengths(
        made_up.with_conflicting_columns(dirty_listing),
        EOS_TOKEN_ID,
        dtype,
        block_tokens,
    )
    expected = [
        row
        for file_name, tokens in files.items()
        for row in expected_chunks(file_name, tokens)
    ]
    assert_same_rows(
        actual.withColumn("path", F.substring_index("path", "/", -1)), expected
    )


def test_empty_directory_has_no_documents(spark, tmp_path):
    assert document_lengths(list_files(spark, str(tmp_path)), EOS_TOKEN_ID).isEmpty()
