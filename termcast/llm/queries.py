"""Jobs that run the corpus operators with production settings on a directory of NAME.parquet tables.

Where a job has accompanying SQL, it is an independent reference implementation in the DuckDB dialect.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.llm.fingerprints import with_fingerprints
from termcast.llm.jaccard_join import cluster_near_duplicates
from termcast.llm.language_model import fit_and_score
from termcast.llm.mixing import mix_sources, word_count
from termcast.llm.piece_model import PieceModel, load_piece_model
from termcast.llm.pieces import encode_pieces
from termcast.llm.secret_scan import (
    SecretModel,
    build_corpus_dictionary,
    scan_secrets,
    train_secret_model,
)
from termcast.llm.sharding import assign_shards
from termcast.llm.starter_findings import generate_starter_findings
from termcast.llm.top_k import quantize, top_inner_products
from termcast.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from termcast.llm.toxicity_model import ToxicityModel
from termcast.llm.warc import read_warc, write_warc
from termcast.sources.scratch import materialize, new_scratch_path

MIXTURE = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}
N_SHARDS = 16
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` (as a string) modulo `n_folds` equals `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def load_tokenizer(tokenizer_dir: str | None = None) -> PieceModel:
    """Load PIECE_MODEL_FILE from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return load_piece_model(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def build_starter_secret_model(docs: DataFrame) -> SecretModel:
    """Train a secret classifier on the starter findings, with a dictionary covering the languages in `docs`."""
    dictionary = build_corpus_dictionary(docs)
    return train_secret_model(
        generate_starter_findings(docs.sparkSession, dictionary), dictionary
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the `labels` table, holding out a third for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~in_fold(1, 3))
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, using `source` as the path, and return their spans and the redacted text."""
    docs = read_table(spark, data_dir, "documents")
    scanned_df = scan_secrets(docs, build_starter_secret_model(docs), path="source")
    return scanned_df.select(
        "doc_id",
        "n_candidates",
        F.size("secrets").alias("n_secrets"),
        "secrets",
        "redacted",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    model = build_toxicity_model(spark, data_dir)
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), model, name="score"
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", in_fold(1, 3).alias("held_out"), "score", predicted.alias("predicted")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links (Jaccard similarity >= 0.8 on five-word shingles)."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under hidden Markov and unigram models trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(2, 7).alias("held_out"), "text"
    )
    return fit_and_score(docs, ~F.col("held_out"))[1]


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Lempel-Ziv fingerprint."""
    return with_fingerprints(read_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the ids and decoded text."""
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents"),
        load_tokenizer(tokenizer_dir),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC to a new `folder`, deduplicating payloads, then read back the record metadata."""
    folder = folder or new_scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    records = read_warc(spark, folder, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources according to MIXTURE and return the number of words sampled per document, including repeats."""
    doc_sizes = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_sources(doc_sizes, **MIXTURE).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of N_SHARDS shards, balanced by row count and stratified by source.

    `size` is the text length in bytes plus one for a separator. `grown_shard`, the document's assignment if a shard
    were added, is null because shards are balanced by row count.
    """
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        materialize(metadata_df), N_SHARDS, key=["doc_id", "text_crc32"]
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by quantized inner product for each `vec_id` divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    vectors = materialize(vectors)
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
