"""End-to-end CLI tests, from raw input files to results. All records are synthetic."""

import pytest

from shelfwise import cli
from shelfwise.sources.review_csv import HEADER
from tests.compare import assert_same_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch, caplog):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    caplog.set_level("INFO", "shelfwise")


def write_input_files(input_dir, review_records, product_lines):
    for name, content in (
        ("reviews/1.csv", [HEADER, *review_records]),
        ("products/1.json", product_lines),
    ):
        (input_dir / name).parent.mkdir(parents=True)
        (input_dir / name).write_text("\n".join(content))
    return str(input_dir)


def test_land_merge_and_query(spark, tmp_path, caplog):
    landing_dir = str(tmp_path / "landed")
    output_dir = str(tmp_path / "result")
    initial_dir = write_input_files(
        tmp_path / "first", ["1,A,,5,one,,,,,", "broken"], ["{'asin': 'A', 'price': 1}"]
    )
    incremental_dir = write_input_files(
        tmp_path / "later",
        ['1,A,,5,"now\ntwo words",,,,,'],
        ["{'asin': 'A', 'price': 2}"],
    )

    cli.main(["land", initial_dir, landing_dir])
    assert "landed=1, rejected=1" in caplog.text
    cli.main(["merge", incremental_dir, landing_dir])
    cli.main(["query", "join_price_length", landing_dir, "--output", output_dir])
    assert_same_rows(spark.read.parquet(output_dir), [("A", 2.0, 2.0)])


def test_correlate_accepts_explicit_file_paths(tmp_path, caplog):
    (tmp_path / "r.csv").write_text("reviewText,,asin\none,1,A\ntwo words,2,B\n")
    (tmp_path / "p.json").write_text(
        "{'asin': 'A', 'price': 3}\n{'asin': 'B', 'price': 1}\n"
    )
    cli.main(
        [
            "correlate",
            str(tmp_path / "r.csv"),
            str(tmp_path / "out"),
            "--products",
            str(tmp_path / "p.json"),
        ]
    )
    assert "n=2, r=-1.0" in caplog.text


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.get_named_queries())


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "folder"])
    assert "no query named" in capsys.readouterr().err
