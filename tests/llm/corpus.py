"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame

from termcast.runtime import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two   WORDS ",
    "naïve İstanbul STRAẞE no-break 漢字かな 😀\x00 ▁marker",
    "x" * 30_000,
    "a long text " * 4000,
]


def vocabulary(size: int, seed: int = 0, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return list(
        dict.fromkeys(
            "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(size)
        )
    )


def generate_text(rng: random.Random, words: list[str], n_words: int) -> str:
    return " ".join(
        rng.choices(words, [1 / rank for rank in range(1, len(words) + 1)], k=n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    columns = create_small_dataframe(spark, [], schema).columns
    return create_small_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).coalesce(3)


def make_documents(spark, texts: list[str | None]) -> DataFrame:
    return table(
        spark, [(index, text, f"source{index % 3}") for index, text in enumerate(texts)]
    )


def collect_records(df: DataFrame, *order: str) -> list[dict]:
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in order or ["doc_id"]])
        .to_pylist()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
