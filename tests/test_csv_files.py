"""Tests for reading raw review CSV files. All records, valid and malformed, are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from shelfwise.session import session_settings
from shelfwise.sources import delivery, review_csv, tables
from shelfwise.sources.review_csv import HEADER
from tests import brute_force, made_up
from tests.compare import assert_same_rows, collect_rows

# Record 2 is truncated in its review text, and record 8 in its last field.
MALFORMED_CSV_LINES = [
    "1,B1,,5,one,,,,,",
    '2,B2,,5,"breaks off',
    *(f"{review_id},B{review_id},,5,plain,,,,," for review_id in (3, 4, 5)),
    '6,B6,,5,"two\nlines",,,,,',
    "7,B7,,5,last,,,,,",
    '8,B8,,5,cut,,,,,"16',
]


def write(path, records, separator="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(separator.join(records).encode())
    return str(path)


def test_record_boundaries_across_partitions_match_sequential_read(spark, tmp_path):
    rng = random.Random(1)
    contents = {
        "a.csv": ",asin,reviewText\n"
        + "".join(rng.choices([*'"",,\n\na', '""', "\r"], k=20_000)),
        "b.csv": "one,two\n"
        + "".join(rng.choices(['",\n', ',"\n', '"\n', '","\n', "a\n"], k=4000)),
        "c.csv": "one\n" + '"\n' * 501,
    }
    for name, content in contents.items():
        write(tmp_path / name, [content + "\n"])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        records = sorted(
            collect_rows(
                delivery.review_records(spark, str(tmp_path)).select(
                    "record_no", "raw_text"
                )
            )
        )
    expected = [
        record
        for content in contents.values()
        for record in brute_force.split_csv_records(content + "\n")
    ]
    assert [text for _, text in records] == expected


def test_record_validity_depends_on_syntax_not_length(spark, tmp_path):
    long_text = "line\n" * 120_000
    unquoted_records = [
        f"{review_id},B,,5,plain,,,,," for review_id in range(3, 20_000)
    ]
    csv_path = write(
        tmp_path / "all.csv",
        [
            HEADER,
            f'1,B,,5,"{long_text}",,,,,',
            MALFORMED_CSV_LINES[1],
            *unquoted_records,
        ],
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        text_counts = (
            delivery.sound_reviews(delivery.parse_reviews(spark, csv_path))
            .groupBy("review_text")
            .count()
        )
    assert_same_rows(text_counts, [(long_text, 1), ("plain", len(unquoted_records))])


def test_special_characters_round_trip_through_files_and_archives(spark, tmp_path):
    reviews = [
        {"review_id": n, "review_text": text, "summary": text}
        for n, text in enumerate(made_up.CSV_ESCAPING_TEXTS)
    ]
    records = list(map(made_up.csv_record, reviews))
    archive_df = made_up.create_table_df(
        spark,
        "review_records",
        [{"raw_text": text} for text in [*records, MALFORMED_CSV_LINES[-1]]],
    )
    csv_path = write(tmp_path / "all.csv", [HEADER, *records])
    expected = [
        (review_id, text or None, text or None)
        for review_id, text in enumerate(made_up.CSV_ESCAPING_TEXTS)
    ]
    for parsed_df in (
        review_csv.parse_records(archive_df),
        delivery.parse_reviews(spark, csv_path),
    ):
        assert_same_rows(
            delivery.sound_reviews(parsed_df).select(
                "review_id", "review_text", "summary"
            ),
            expected,
        )


def test_parses_crlf_line_endings(spark, tmp_path):
    records = [
        HEADER,
        '1,B,,5,"two\r\nlines",,,,,60',
        "2,B,,5,no time,,,,,",
        '3,B,,5,quoted,,,,,"70"',
        "",
    ]
    parsed_df = delivery.parse_reviews(
        spark, write(tmp_path / "all.csv", records, "\r\n")
    )
    assert_same_rows(
        parsed_df.filter("status != 'skipped'").select(
            "review_text", "unix_review_time"
        ),
        [("two\r\nlines", 60), ("no time", None), ("quoted", 70)],
    )


def test_unpacked_files_and_archive_parse_to_same_rows(spark, data_dir):
    def normalize_rows(parsed_df):
        """Return valid rows plus one row per rejected line, since file reads reject malformed records line by line."""
        lines_df = parsed_df.filter("status != 'skipped'").withColumn(
            "raw_text", F.explode_outer(F.split("raw_text", "\n"))
        )
        return lines_df.filter(r"raw_text IS NULL OR raw_text NOT IN ('', '\r')").drop(
            "record_no", "line_no", "file_name"
        )

    unpacked_dir = delivery.unpack(spark, data_dir)
    for parse in (delivery.parse_reviews, delivery.parse_products):
        assert_same_rows(
            normalize_rows(parse(spark, unpacked_dir)),
            collect_rows(normalize_rows(parse(spark, data_dir))),
        )


@pytest.mark.usefixtures("as_if_large")
def test_outlier_record_number_does_not_skew_part_files(spark, tmp_path):
    rows = [
        {"record_no": n, "file_name": "f", "raw_text": MALFORMED_CSV_LINES[0]}
        for n in [*range(2000), 10**15]
    ]
    archive_dir = made_up.write_tables(tmp_path / "archive", review_records=rows)
    delivery.unpack_reviews(tables.review_records(spark, archive_dir), str(tmp_path))
    parts = [
        part.read_text().splitlines() for part in tmp_path.glob("reviews/*/part-*")
    ]
    assert (
        all(part[0] == HEADER and len(part) < 800 for part in parts)
        and sum(len(part) - 1 for part in parts) == 2001
    )
