"""Tests for parsing CSV lines and registry documents. All malformed input here is synthetic."""

from datetime import date
from pathlib import Path

import pytest

from termcast.runtime import create_small_dataframe
from termcast.sources.deliveries import (
    explode_file_lines,
    read_folder_lines,
    parse_lines,
)
from termcast.sources.registry_documents import parse_documents
from tests.comparing import assert_same_rows
from tests.tables import read_records

REJECTED = object()
VALUES = {
    "year": {
        "12": 12,
        "-12.0": -12,
        '"7"': 7,
        '""': None,
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                "9223372036854775808",
                "12.5",
                "12.",
                " 12",
                "12 ",
                "1e3",
                "12x",
                "\u0661",
                "year",
            ],
            REJECTED,
        ),
    },
    "avg_remaining_credits": {
        "0.1": 0.1,
        "-3": -3.0,
        "1.5E-7": 1.5e-7,
        **dict.fromkeys(
            ["NaN", "inf", "Infinity", "1e999", "1.5d", "0x1p3", " 1.5", "."], REJECTED
        ),
    },
    "term_start_date": {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-2-1",
                "2024-02-01T00",
                "2024",
                "01/02/2024",
                "0000-01-01",
            ],
            REJECTED,
        ),
    },
    "school": {
        " a ": " a ",
        '"a, ""b"""': 'a, "b"',
        '5" disk': '5" disk',
        "a\rb": "a\rb",
        "null": "null",
        '","': ",",
    },
}


def parse_csv_contents(spark, *contents):
    records = [
        {"file_id": index, "file_name": "terms.csv", "content": text}
        for index, text in enumerate(contents)
    ]
    files_df = create_small_dataframe(
        spark, records, "file_id bigint, file_name string, content string"
    )
    return (
        parse_lines(explode_file_lines(files_df))
        .orderBy("file_id", "line_no")
        .collect()
    )


@pytest.mark.parametrize("column", VALUES)
def test_values_are_cast_or_rejected(spark, column):
    lines = parse_csv_contents(spark, "\n".join([column, *VALUES[column]]))
    parsed_values = [
        REJECTED if line.reason == "value" else line[column] for line in lines
    ]
    assert dict(zip(VALUES[column], parsed_values)) == VALUES[column]


def test_reports_rejection_reasons_and_line_numbers(spark):
    lines = parse_csv_contents(
        spark,
        '"year",school\r\n\r\n1,a\r\n1\r\n1,a,\r\nx,"open\r\n1,"a"b\r\n,\r\n \r\nx,a',
        "year,Year\n1\n",
        "year,year\n1,1\n",
        "year,\n1,\n",
        "year\n",
        "",
    )
    assert [(line.file_id, line.line_no, line.reason, line.line) for line in lines] == [
        (0, 3, None, None),
        (0, 4, "field_count", "1"),
        (0, 5, "field_count", "1,a,"),
        (0, 6, "field_count", 'x,"open'),
        (0, 7, "field_count", '1,"a"b'),
        (0, 8, None, None),
        (0, 9, "field_count", " "),
        (0, 10, "value", "x,a"),
        (1, 2, "header", "1"),
        (2, 2, "header", "1,1"),
        (3, 2, "header", "1,"),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    (line,) = parse_csv_contents(spark, 'school,year\n"' + 'a,""' * 100_000 + '",1')
    assert line.school == 'a,"' * 100_000


def test_folder_read_in_small_splits_matches_file_table(
    spark, awkward_data, tmp_path, configure
):
    for record in read_records(awkward_data, "term_files"):
        Path(tmp_path, f"delivery {record['file_id']:03}.csv").write_bytes(
            record["content"].encode()
        )
    from_table = parse_lines(
        explode_file_lines(spark.read.parquet(f"{awkward_data}/term_files.parquet"))
    ).toArrow()
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    from_folder = parse_lines(read_folder_lines(spark, str(tmp_path))).toArrow()
    assert_same_rows(
        from_folder.drop(["file_id", "file_name"]),
        from_table.drop(["file_id", "file_name"]),
    )
    ids_by_name = from_folder.sort_by("file_name")["file_id"].to_pylist()
    assert ids_by_name == sorted(ids_by_name)


def parse_document_bodies(spark, *bodies):
    return parse_documents(
        create_small_dataframe(
            spark, [{"body": body} for body in bodies], "body string"
        )
    ).collect()


def test_document_must_be_single_json_object_with_model_name(spark):
    minimal_body = '{"model_name": "m"}'
    usable = [
        minimal_body,
        f" \n{minimal_body}\n",
        '{"model_name": ""}',
        '{"x": NaN, "seal": 1, "model_name": "m"}',
    ]
    unusable = [
        "",
        " ",
        "null",
        minimal_body[:-1],
        minimal_body + "}",
        minimal_body + minimal_body,
        f"{minimal_body},{minimal_body}",
        f"[{minimal_body}]",
        minimal_body + "]",
    ]
    unusable += [
        '{"model_name": 5}',
        '{"model_name": null}',
        '{"Model_Name": "m"}',
        "{'model_name': 'm'}",
    ]
    unusable += [
        '{"model_name": "m",}',
        '{"model_name": "m", "note": "cut',
        '{"model_name": NaN}',
    ]
    usable_by_body = {
        row.body: row.usable for row in parse_document_bodies(spark, *usable, *unusable)
    }
    assert usable_by_body == dict.fromkeys(usable, True) | dict.fromkeys(
        unusable, False
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    first, second = parse_document_bodies(
        spark,
        '{"metrics": {"mae": "1", "rmse": 2, "r2": NaN, "mape": 1e-3}, "version": 3, "model_name": "caf\\u00e9"}',
        '{"metrics": [1], "algorithms": ["b", "a"], "best_model": ["x"], "model_name": "NaN", "version": "v2"}',
    )
    assert (first.model_name, first.version, tuple(first.metrics)) == (
        "caf\u00e9",
        None,
        (None, 2.0, None, 0.001),
    )
    assert (
        second.model_name,
        second.version,
        second.best_model,
        second.algorithms,
    ) == ("NaN", "v2", None, ["b", "a"])
