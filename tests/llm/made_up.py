"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests import brute_force

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "!!!",
    "NULL",
    "one",
    "a\0b",
    "café ÉCOLE no break 書 \U0001f4da",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row found more spans score label origin digest set_id class_id count ids candidate cell url col".split()


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words of two to four syllables."""
    syllables = "ka lo mi nu re sa ti vo wé zu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, with extra columns to test for name collisions."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(name)
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        }
    )


def labels(spark, rows) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("label", pa.int32())])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def check_holdout_rates(
    scored: list[tuple], data_dir: str, label_col: str, threshold: float
) -> list[float]:
    """Validate a classifier's output and return its false and true positive rates on the holdout set."""
    assert sorted(row[0] for row in scored) == sorted(
        row["doc_id"] for row in brute_force.table(data_dir, "documents")
    )
    for doc_id, held_out, score, predicted in scored:
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= threshold)
        )
    ground_truth = {
        row["doc_id"]: row[label_col] for row in brute_force.table(data_dir, "labels")
    }
    predictions = brute_force.group_by_key(
        (ground_truth.get(row[0]), row[3]) for row in scored if row[1]
    )
    return [np.mean(predictions[label]) for label in (0, 1)]
