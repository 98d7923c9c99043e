import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from termcast.llm import queries
from termcast.llm.forest import train_forest
from termcast.llm.secret_candidates import (
    FEATURES,
    find_candidates,
    dictionary_coverage,
    extract_features,
)
from termcast.llm.secret_scan import (
    REDACTED,
    list_candidates,
    scan_secrets,
    train_secret_model,
)
from termcast.llm.starter_findings import FINDING_SCHEMA
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    generate_text,
    collect_records,
    table,
    vocabulary,
)

WORDS = vocabulary(800)


def make_fake_credential(
    length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    """Generate a deterministic fake credential. All credentials in these tests come from this function."""
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX = make_fake_credential(40, "0123456789abcdef")
SECRETS = [
    ('😀 token = "', HEX, '" and so on'),
    ("API_KEY=", make_fake_credential(32), "\nDEBUG=1"),
    (
        "use ",
        "AKIA" + make_fake_credential(16, string.ascii_uppercase + string.digits),
        " to log in",
    ),
    ("", "ghp_" + make_fake_credential(36), ""),
    ("postgres://admin:", make_fake_credential(12), "@db.example.org/main"),
    ("Authorization: Bearer ", make_fake_credential(48), "\n"),
    ("password: ", make_fake_credential(11) + "!", "\n"),
    (
        'password = "',
        f"{make_fake_credential(8)}&{make_fake_credential(7)}",
        '", retries = 3',
    ),
    (
        "{'password': '",
        f"{make_fake_credential(4)};{make_fake_credential(10)}",
        "', 'port': 1}",
    ),
    ("redis://:", make_fake_credential(14), "@cache.example.org:6379"),
    (
        "-----BEGIN PRIVATE KEY-----\n",
        f"{make_fake_credential(64)}\n{make_fake_credential(63)}\nab==\n-----END PRIVATE KEY-----",
        "\nrest",
    ),
    ("filler " * 30_000 + "secret: ", make_fake_credential(33), ""),
]
NON_SECRETS = [
    f"fixed in commit {HEX} last week",
    f'"sha256": "{HEX}"',
    'api_key = "your_api_key_here"',
    "token = os.environ['TOKEN']",
    "password: ${DB_PASSWORD}",
    f"token = {REDACTED}",
    "call DefaultConnectionManagerFactory now",
    "".join(WORDS[:6]),
    "-" * 60,
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    return queries.build_starter_secret_model(
        make_documents(
            spark, [generate_text(rng, WORDS, 200) for _ in range(50)] + EDGE_CASE_TEXTS
        )
    )


def test_redacts_secrets_and_preserves_non_secrets(spark, model):
    rows = collect_records(
        scan_secrets(
            make_documents(spark, [*map("".join, SECRETS), *NON_SECRETS]),
            model,
            path="source",
        )
    )
    for row, (prefix, secret, suffix) in zip(rows, SECRETS):
        assert [(finding["start"], finding["end"]) for finding in row["secrets"]] == [
            (len(prefix), len(prefix + secret))
        ]
        assert row["redacted"] == prefix + REDACTED + suffix
    for row in rows[len(SECRETS) :]:
        assert (row["n_candidates"], row["secrets"], row["redacted"]) == (
            1,
            [],
            row["text"],
        )


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    extra_columns = {"secrets": F.lit(1), "_changed": F.lit(2), "source": F.lit(None)}
    docs_df = make_documents(spark, EDGE_CASE_TEXTS * 2).withColumns(extra_columns)
    scanned_df = scan_secrets(docs_df, model, path="source")
    assert [
        (row["redacted"], row["secrets"], row["_changed"])
        for row in collect_records(scanned_df)
    ] == [(text, [], 2) for text in EDGE_CASE_TEXTS * 2]
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert scan_secrets(docs_df.limit(0), model).collect() == []


def test_trains_custom_model_from_labelled_candidates(spark):
    rows = [
        (
            n,
            f"token={make_fake_credential(20 + n // 2)}",
            "tests/data.py" if n % 2 else "app.py",
        )
        for n in range(60)
    ]
    docs_df = table(spark, rows, "doc_id long, text string, path string")
    labelled_df = list_candidates(docs_df.filter("doc_id < 40")).withColumn(
        "is_secret", F.col("path") == "app.py"
    )
    custom_model = train_secret_model(labelled_df, frozenset(), n_trees=30, max_depth=4)
    held_out_rows = collect_records(
        scan_secrets(docs_df.filter("doc_id >= 40"), custom_model, path="path")
    )
    assert [len(row["secrets"]) for row in held_out_rows] == [1, 0] * 10
    with pytest.raises(ValueError, match="no labelled findings"):
        train_secret_model(table(spark, [], FINDING_SCHEMA), frozenset())


def test_numpy_forest_probabilities_match_spark_ml(spark, tmp_path):
    features = np.random.default_rng(0).random((200, 3))
    rows = [(row, float(row[0] > row[1] * row[2])) for row in features.tolist()]
    train_df = table(spark, rows, "features array<double>, label double")
    forest = train_forest(
        train_df, n_trees=5, max_depth=4, seed=1, folder=f"{tmp_path}/forest"
    )
    spark_model = RandomForestClassificationModel.load(f"{tmp_path}/forest")
    expected = [
        spark_model.predictProbability(Vectors.dense(row))[1] for row in features[:30]
    ]
    assert forest.probability(features[:30]) == pytest.approx(expected)


def test_features_match_hand_computed_example():
    features = dict(
        zip(
            FEATURES,
            extract_features(
                "theCat42_", "pwd = ", "", "conf/a", frozenset({"the", "cat"})
            ),
            strict=True,
        )
    )
    assert (
        features["length"],
        features["dictionary_coverage"],
        features["digit_share"],
    ) == (9, 6 / 9, 2 / 9)
    assert (
        features["case_changes"],
        features["letter_digit_changes"],
        features["symbol_changes"],
    ) == (2 / 8, 1 / 8, 1 / 8)
    assert (
        features["secret_word_adjacent"]
        and features["settings_path"]
        and not features["test_path"]
    )
    assert dictionary_coverage("xabcdex", frozenset({"abc", "cde"})) == 5 / 7


def test_finds_all_candidates_in_text():
    assert [
        candidate.value
        for candidate in find_candidates(pa.array([f"token={HEX} " * 500]))
    ] == [HEX] * 500
