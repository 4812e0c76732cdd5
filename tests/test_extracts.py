"""CSV extracts survive a round trip; their rows are made up for the tests."""

import pytest

from propensity.sources.extracts import EXTRACT_FILES, load_extracts
from propensity.sources.files import NA_TOKENS, write_csv
from propensity.sources.tables import SCHEMAS

TEXTS = ['a "quoted" word', '"', '""', "a,b", "line\nbreak", "cr\r\nlf", "\r", " blanks ", "back\\slash", '\\"', "#x", "ñ 漢字 😀", "'", "na", "\t"]


def _write_all(spark, folder, customers):
    for table, name in EXTRACT_FILES.items():
        rows = customers if table == "customers" else []
        columns = SCHEMAS[table].names[::-1]  # any order will do
        write_csv(spark.createDataFrame(rows, SCHEMAS[table]).select(columns), f"{folder}/{name}", missing="NA")


def test_text_and_numbers_survive(spark, tmp_path):
    numbers = [0.1 + 0.2, 1e-300, -0.0, 12345678901234567.0, 1.0, None]
    rows = [(f"c{i}", t, t, None, t, "", "x", "2020-01-01", "unknown", numbers[i % 6], 7.0, None) for i, t in enumerate(TEXTS)]
    rows += [rows[0], (None, *["y"] * 8, None, None, None)]
    rows += [(f"na{i}", token, *["z"] * 7, None, None, None) for i, token in enumerate(NA_TOKENS)]
    _write_all(spark, tmp_path, rows)
    tables = load_extracts(spark, str(tmp_path), str(tmp_path / "tables"))
    want = [tuple(None if v in NA_TOKENS else v for v in r) for r in rows]
    assert sorted(map(repr, map(tuple, tables["customers"].collect()))) == sorted(map(repr, want))
    for table in EXTRACT_FILES:
        assert spark.read.parquet(f"{tmp_path}/tables/{table}.parquet").schema == SCHEMAS[table]


def test_all_missing_files_are_named_before_any_is_read(spark, tmp_path):
    (tmp_path / "products.csv").write_text("account_id\n1\n")
    with pytest.raises(FileNotFoundError, match="customers.csv, digital_activity.csv, train.csv, eval.csv"):
        load_extracts(spark, str(tmp_path), str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()
