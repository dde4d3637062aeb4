"""Turn raw documents into training tokens: drop toxic, duplicate and contaminated documents, mask secrets, tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Every stage except the last
preserves its input columns. Null and empty texts, duplicate rows, null ids and empty tables are handled as documented
by each stage's operator, and extra columns are passed through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from webcorpus.llm.decontamination import decontaminate
from webcorpus.llm.near_duplicates import drop_near_duplicates
from webcorpus.llm.pieces import PieceModel, with_pieces
from webcorpus.llm.queries import PIECE_MODEL, train_holdout_toxicity_model
from webcorpus.llm.secret_scans import MASK, redact_secrets
from webcorpus.llm.tables import read_table, read_texts
from webcorpus.llm.tokenizing import resolve_vocabulary_path
from webcorpus.llm.toxicity import drop_toxic
from webcorpus.sources.scratch import create_scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data. Null or empty text is scored with the prior."""
    return drop_toxic(docs, train_holdout_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates. Null, empty and blank texts form a single cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Rows with null or empty text are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute `n_chars` for texts containing the mask. Keeps all rows and preserves nulls."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    updated_n_chars = when(col("text").contains(MASK), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", updated_n_chars)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled piece ids, verified by round-trip decoding. Null or empty text yields no ids."""
    return with_pieces(
        docs, PieceModel.load(resolve_vocabulary_path(PIECE_MODEL))
    ).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on `documents`. Each writes Parquet to a new directory under `output` for the next to read."""
    docs = read_texts(spark, sf_dir)
    output_dir = output or create_scratch_dir(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
