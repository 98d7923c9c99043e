"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes the full output of
the previous stage. All stages except the last preserve the input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.llm import queries, toxicity
from termcast.llm.batches import unused_name
from termcast.llm.jaccard_join import drop_near_duplicates
from termcast.llm.mixing import mix_sources, explode_copies, word_count
from termcast.llm.pieces import encode_pieces
from termcast.llm.secret_scan import scan_secrets
from termcast.sources.scratch import new_scratch_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data. Null and empty texts are kept."""
    score_col = unused_name(docs, "toxicity")
    scored = toxicity.score_toxicity(
        docs, queries.build_toxicity_model(spark, sf_dir), name=score_col
    )
    return scored.filter(F.col(score_col) < toxicity.THRESHOLD).drop(score_col)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest `doc_id`. Null and empty texts count as equal."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars` for redacted rows. No rows are dropped."""
    scanned = scan_secrets(
        _pack_rows(docs, "text", "source"),
        queries.build_starter_secret_model(docs),
        path="source",
    )
    redacted = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        redacted = redacted.withField(
            "n_chars", F.length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    return scanned.select(
        F.when(F.size("secrets") > 0, redacted).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the source weights. Copies keep the original `doc_id`."""
    packed = _pack_rows(
        docs,
        "doc_id",
        "source",
        word_count().alias("size"),
        F.xxhash64("text").alias("content"),
    )
    return explode_copies(
        mix_sources(packed, **queries.MIXTURE, key=["doc_id", "content"])
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with token `ids`, `n_tokens` and a `lossless` round-trip flag. Null text is treated as empty."""
    encoded = encode_pieces(docs, queries.load_tokenizer(), round_trip=True)
    stats = {
        "n_tokens": F.size("ids").cast("long"),
        "lossless": F.col("decoded") == F.coalesce("text", F.lit("")),
    }
    return encoded.withColumns(stats).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_of_each_class),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared scratch directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def _pack_rows(docs: DataFrame, *input_cols) -> DataFrame:
    """Pack each row into a struct alongside `input_cols`, so operator output cannot overwrite the original columns."""
    return docs.select(F.struct("*").alias("row"), *input_cols)
