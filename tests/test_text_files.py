"""Tests for reading and writing delimited text files."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError

from firmwatch.sources.schemas import (
    CLIENT_COUNTS,
    CREDIT_ORGS,
    CURATORS,
    FORMS,
    LICENSES,
)
from firmwatch.sources.text_files import load_snapshot, write_text_file
from tests.helpers import bag, configured


def write_and_read(spark, output_dir, table, rows):
    write_text_file(spark.createDataFrame(rows, table.schema), str(output_dir), table)
    return bag(load_snapshot(spark, f"{output_dir}/{table.name}.csv", table))


def test_special_characters_round_trip(spark, tmp_path):
    special_chars = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "я",
        "😀",
    ]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    rows = [
        (index, text, None, text) for index, text in enumerate([*texts, "null", "NaN"])
    ]
    assert write_and_read(spark, tmp_path, CURATORS, rows) == Counter(rows)


def test_extreme_values_and_all_null_rows_round_trip(spark, tmp_path):
    rows = [
        (
            2**63 - 1,
            "a",
            Decimal("999999999999999999.999999"),
            datetime(2022, 3, 13, 2, 30, 0, 1),
        ),
        (-(2**63), "b", Decimal("0.000000"), datetime(202, 1, 1)),
        *[(None, None, None, None)] * 2,
    ]
    assert write_and_read(spark, tmp_path, CLIENT_COUNTS, rows) == Counter(rows)
    assert write_and_read(spark, tmp_path, CREDIT_ORGS, [(None,)] * 3) == {(None,): 3}


def test_columns_are_resolved_by_position(spark, tmp_path):
    path = tmp_path / "counts.csv"
    path.write_bytes(b"dates;clients;x;inn\r\n7;a;1.5;2022-01-31 00:00:00\r\n")
    df = load_snapshot(spark, str(path), CLIENT_COUNTS, delimiter=";")
    assert bag(df) == {(7, "a", Decimal("1.5"), datetime(2022, 1, 31)): 1}


def test_malformed_row_fails_load(spark, tmp_path):
    path = tmp_path / "list.csv"
    # The second row is intentionally malformed.
    path.write_text("inn\n1\n#VALUE!\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        load_snapshot(spark, str(path), CREDIT_ORGS).collect()


@pytest.mark.parametrize(
    ("table", "row"), [(LICENSES, (5, 1, "PT_BR")), (FORMS, (5, 0))]
)
def test_loads_files_with_different_line_endings(spark, tmp_path, table, row):
    lines = [",".join(table.columns), *[",".join(map(str, row))] * 2, ""]
    for name, line_ending in {"unix": "\n", "windows": "\r\n"}.items():
        (tmp_path / f"{name}.csv").write_bytes(line_ending.join(lines).encode())
    assert bag(load_snapshot(spark, str(tmp_path), table)) == {row: 4}


def test_large_file_without_string_columns_is_split_into_partitions(spark, tmp_path):
    path = tmp_path / "forms.csv"
    path.write_text(
        "form_id,version\n" + "".join(f"{form_id},0\n" for form_id in range(20_000))
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        forms = load_snapshot(spark, str(path), FORMS)
        assert len(bag(forms.selectExpr("spark_partition_id()"))) > 5
        assert bag(forms) == Counter((form_id, 0) for form_id in range(20_000))
