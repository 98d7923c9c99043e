"""Builders for small test input tables. All names, numbers and malformed text are synthetic."""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from termcast.schema import (
    HISTORY_SCHEMA,
    POPULATIONS,
    SCENARIO_INPUTS,
    TERM_COLUMNS,
    TERM_SCHEMA,
)

LABELS = ["independence", "festivals", "republic", "colors"]
SKEWED_SCHOOL = "Busy"
SCHOOLS = [
    SKEWED_SCHOOL,
    "busy",
    "Busy ",
    "",
    'North, "Annex"',
    "Caf\u00e9",
    "Cafe\u0301",
    "\U0001f3eb",
    "\uff21",
]
SCHOOLS += [" lead", "back\\slash", "#1", "x" * 400]
NOON = datetime(2026, 9, 1, 12)

_TERM_FIELDS = list(to_arrow_schema(TERM_SCHEMA))
_INT = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
SCHEMAS = {
    "terms_enrollment": pa.schema([("id", _INT), *_TERM_FIELDS]),
    "term_updates": pa.schema([("update_id", _INT), ("sent_at", _TIME), *_TERM_FIELDS]),
    "term_returns": pa.schema(
        [("return_id", _INT), *_TERM_FIELDS[1:8], *_TERM_FIELDS[9:19]]
    ),
    "term_files": pa.schema(
        [
            ("file_id", _INT),
            ("file_name", _TEXT),
            ("received_at", _TIME),
            ("content", _TEXT),
        ]
    ),
    "schools": pa.schema(
        [
            ("school", _TEXT),
            ("compulsory", pa.bool_()),
            ("min_intake", _INT),
            ("max_intake", _INT),
        ]
    ),
    "scenario_requests": pa.schema(
        [("request_id", _INT), ("requested_at", _TIME)]
        + [
            field
            for field in _TERM_FIELDS
            if field.name in ("school", "term_label", *SCENARIO_INPUTS)
        ]
    ),
    "forecast_log": pa.schema(
        [
            ("forecast_id", _INT),
            ("issued_at", _TIME),
            ("history_id", _INT),
            ("model_type", _TEXT),
            ("school", _TEXT),
        ]
        + [("target_date", pa.date32()), ("predicted_enrollment", pa.float64())]
    ),
    "model_history": to_arrow_schema(HISTORY_SCHEMA),
    "registry_docs": pa.schema(
        [("registry_id", _INT), ("saved_at", _TIME), ("body", _TEXT)]
    ),
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for table_name, records in tables.items():
        pq.write_table(
            pa.Table.from_pylist(records, SCHEMAS[table_name]),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_term_start_date(number: int) -> date:
    """Return the start date of term `number`, where term 0 starts in July 2018."""
    years, month = divmod(6 + 3 * number, 12)
    return date(2018 + years, month + 1, 1)


def make_term(
    school: str | None, number: int, enrollment: int | None = 10, **overrides
) -> dict:
    """Build a term record that passes every validation rule, then apply `overrides`."""
    row = dict.fromkeys(TERM_COLUMNS, 0) | dict.fromkeys(POPULATIONS, 25)
    row |= {
        "term_start_date": get_term_start_date(number),
        "year": 2018 + number // 4,
        "term_label": LABELS[number % 4],
    }
    row |= {
        "school": school,
        "total_students_in_school": 100,
        "avg_remaining_credits": 27.5 - 8 * (number % 4),
    }
    return (
        row
        | dict.fromkeys(
            ["enrollment_this_term", "enrolled_year1", "num_elective"], enrollment
        )
        | overrides
    )


def add_sequential_ids(records: list[dict], id_column: str = "id") -> list[dict]:
    return [
        record | {id_column: index} for index, record in enumerate(records, start=1)
    ]


def make_file_records(*contents: str) -> list[dict]:
    return add_sequential_ids(
        [
            {"file_name": "terms.csv", "received_at": NOON, "content": text}
            for text in contents
        ],
        "file_id",
    )


def to_csv(
    records: list[dict], columns=TERM_COLUMNS, line_terminator: str = "\n"
) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, columns, extrasaction="ignore", lineterminator=line_terminator
    )
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def make_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate small versions of all nine tables, covering every kind of data quality issue the inputs may contain."""
    rng = random.Random(seed)
    terms = _generate_term_reports(rng, SCHOOLS, range(24), 150)
    terms += [
        make_term("Leap", 0, count, term_start_date=day)
        for count, day in enumerate(_LEAP_DAY_EDGE_DATES, start=3)
    ]
    terms += [make_term("Once", 3), *[make_term("Silent", n, None) for n in range(5)]]
    terms += [make_term("Zero", n, 0) for n in range(16, 24)]
    terms += [
        make_term("No credits", 9, avg_remaining_credits=math.nan),
        make_term("No trend", 9, recent_trend=None),
    ]
    terms += [
        make_term("No label", 9, term_label=None),
        make_term("Undated", 9, term_start_date=None),
    ]
    rng.shuffle(terms)
    updates = _generate_term_reports(rng, [*SCHOOLS[:8], "Newcomer"], range(19, 28), 40)
    rng.shuffle(updates)
    updates = add_sequential_ids(
        [row | {"sent_at": _generate_timestamp(rng)} for row in updates], "update_id"
    )
    requests = _generate_term_reports(
        rng, [*SCHOOLS[:6], "Silent", "Unheard of"], range(8), 20
    )
    requests = add_sequential_ids(
        [row | {"requested_at": _generate_timestamp(rng)} for row in requests],
        "request_id",
    )
    returns = _generate_term_reports(rng, SCHOOLS[:6], range(16), 40) + [
        make_term("Far", 2, year=year) for year in (1899, 9998, 9999)
    ]
    school_rows = [
        {"school": name, "compulsory": (True, False, None)[index % 3]}
        for index, name in enumerate(SCHOOLS[:-2])
    ]
    enrollment_rows = [row | {"id": 3 * index + 7} for index, row in enumerate(terms)]
    return {
        "terms_enrollment": rng.sample(enrollment_rows, len(enrollment_rows)),
        "term_updates": _add_duplicates(rng, updates),
        "term_returns": add_sequential_ids(returns, "return_id"),
        "term_files": make_file_records(*_generate_csv_files(rng)),
        "schools": [
            row | {"min_intake": rng.choice([20, 40, None]), "max_intake": 80}
            for row in school_rows
        ],
        "scenario_requests": _add_duplicates(rng, requests),
        "forecast_log": _add_duplicates(
            rng,
            add_sequential_ids(
                [_generate_forecast(rng) for _ in range(1500)], "forecast_id"
            ),
        ),
        "model_history": add_sequential_ids([_run(rng) for _ in range(200)]),
        "registry_docs": add_sequential_ids(
            [
                {"saved_at": _generate_timestamp(rng), "body": body}
                for body in _generate_registry_bodies(rng)
            ],
            "registry_id",
        ),
    }


_LEAP_DAY_EDGE_DATES = [
    date(2019, 2, 28),
    date(2020, 2, 28),
    date(2020, 2, 29),
    date(2021, 2, 28),
    date(2023, 11, 30),
]
_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


def _generate_term_reports(
    rng: random.Random, schools: list[str], term_numbers: range, n_skewed_rows: int
) -> list[dict]:
    keys = [
        (school, number)
        for school in schools
        for number in term_numbers
        if rng.random() < 0.9
    ]
    keys += [(SKEWED_SCHOOL, rng.choice(term_numbers)) for _ in range(n_skewed_rows)]
    sizes = {school: 15 + 9 * index for index, school in enumerate(schools)}
    rows = [
        _maybe_inject_fault(
            rng, _generate_valid_term(rng, school, sizes[school], number)
        )
        for school, number in keys
    ]
    return rows + rng.sample(rows, len(rows) // 10)


def _generate_valid_term(
    rng: random.Random, school: str, size: int, number: int
) -> dict:
    populations = {name: size + rng.randint(-5, 5) for name in POPULATIONS}
    enrollment, lag1, lag2 = (
        size * (5 - (number - lag) % 4) // 6 + rng.randint(0, 4) for lag in range(3)
    )
    row = make_term(
        school,
        number,
        enrollment,
        total_students_in_school=sum(populations.values()),
        **populations,
    )
    lags = {
        "prev_term_enrollment": lag1,
        "prev2_term_enrollment": lag2,
        "recent_trend": lag1 - lag2,
    }
    return (
        row
        | lags
        | {"avg_remaining_credits": row["avg_remaining_credits"] + rng.random()}
    )


def _maybe_inject_fault(rng: random.Random, row: dict) -> dict:
    count_columns = [
        name
        for name in TERM_COLUMNS[4:]
        if name not in ("avg_remaining_credits", "enrolled_year3")
    ]
    faults = [
        {rng.choice(TERM_COLUMNS): None},
        {rng.choice(["school", "term_start_date", "enrollment_this_term"]): None},
        {rng.choice(count_columns): rng.randint(-6, 30)},
        {rng.choice(["num_ge", "num_compulsory"]): 2},
        {"avg_remaining_credits": rng.choice(_NON_FINITE_VALUES)},
        {"term_label": rng.choice(["", "bridge", "Colors", "republic "])},
        {
            "term_start_date": row["term_start_date"]
            + timedelta(days=rng.choice([-1, 9]))
        },
        {"year": rng.choice([0, 2031, 10**6])},
    ]
    return row | rng.choice(faults) if rng.random() < 0.3 else row


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 4)


def _generate_timestamp(rng: random.Random) -> datetime:
    return NOON + timedelta(
        hours=12 * rng.randint(0, 5), microseconds=rng.choice([0, -1, 1])
    )


def _generate_csv_files(rng: random.Random) -> list[str]:
    contents = []
    for _ in range(8):
        columns = rng.sample(TERM_COLUMNS, rng.choice([22, 22, 9]))
        rows = _generate_term_reports(rng, SCHOOLS, range(24, 25), 2)
        contents.append(to_csv(rows, columns, rng.choice(["\n", "\r\n"])))
    malformed = [
        "",
        "school\n",
        "school,school\na,b",
        "school,colour\na,b",
        "\nschool\na",
    ]
    malformed += ['year,school\n1.5,a\n\n2,"b\n3']
    return [
        *contents,
        *malformed,
        contents[1],
        contents[2] + contents[2],
        contents[1],
        "",
    ]


def _generate_forecast(rng: random.Random) -> dict:
    target_date = get_term_start_date(rng.randint(17, 28))
    row = {
        "issued_at": datetime(target_date.year, target_date.month, 1)
        + timedelta(microseconds=rng.choice([-9, -1, -1, 0, 1])),
        "history_id": rng.randint(180, 205),
        "model_type": rng.choice(
            ["Random Forest", "Linear Regression", "Guess", "guess"]
        ),
        "school": rng.choice([*SCHOOLS, *[SKEWED_SCHOOL] * 6, "Zero", "Unheard of"]),
        "target_date": target_date,
        "predicted_enrollment": rng.choice(
            [20.0, 20.0, 20.0, 20.0, -3.5, rng.choice(_NON_FINITE_VALUES)]
        ),
    }
    return row | {rng.choice(list(row)[1:]): None} if rng.random() < 0.1 else row


def _run(rng: random.Random) -> dict:
    timestamps = [f"2024-03-{day} 02:30:00" for day in range(10, 20)]
    malformed = [None, "", "2024-02-30 00:00:00", "2024-03-01", "2024-3-01 00:00:00"]
    malformed += ["2024-03-01 24:00:00", timestamps[0] + "\n"]
    return {
        "model_version": rng.choice(
            ["v1", "v1", "v1", "V1", "", None, f"v{rng.randint(2, 20)}"]
        ),
        "model_type": rng.choice(["Random Forest", None]),
        "training_date": rng.choice([*timestamps, *timestamps, *malformed]),
        "mae": rng.choice([4.0, 2.5, 0.0, -1.0, *_NON_FINITE_VALUES]),
        "rmse": rng.random(),
        "r2": rng.choice(
            [
                0.9,
                -0.5,
                round(rng.random(), 1),
                rng.random(),
                rng.choice(_NON_FINITE_VALUES),
            ]
        ),
    }


def _generate_registry_bodies(rng: random.Random) -> list[str]:
    bodies = [
        "",
        "null",
        "[]",
        '"model_name"',
        '[{"model_name": "listed"}]',
        '{"model_name": "twice"} {}',
    ]
    for _ in range(120):
        scores = [
            4.125,
            0.9375,
            3,
            rng.random(),
            "pending",
            "1.5",
            True,
            [1.0],
            *_NON_FINITE_VALUES,
        ]
        metrics = {name: rng.choice(scores) for name in ("mae", "rmse", "r2", "mape")}
        fields = {
            "model_name": rng.choice(
                [*SCHOOLS, *SCHOOLS, f"model {rng.randint(1, 99)}", 7, None]
            ),
            "version": rng.choice(["v1", "NaN", 2, None, {"major": 1}]),
            "best_model": rng.choice(["Random Forest", False]),
            "algorithms": rng.choice(
                [["b", "a", "b"], [], ["a", 1], ["a", None], "a", [["a"]]]
            ),
            "metrics": rng.choice([metrics, metrics, metrics, [metrics], "none"]),
            "tags": {"model_name": "nested"},
        }
        sampled_fields = dict(rng.sample(list(fields.items()), rng.choice([5, 6])))
        body = json.dumps(sampled_fields, indent=rng.choice([None, 2]))
        bodies.append(
            body if rng.random() < 0.85 else body[: rng.choice([-1, len(body) // 2])]
        )
    return bodies
