"""Jobs that run each training-data operator on the stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size, to_json

from webcorpus.llm import language_model, toxicity
from webcorpus.llm.batches import MEGABYTE
from webcorpus.llm.decontamination import (
    ContaminationConfig,
    longest_matches,
    with_overlaps,
)
from webcorpus.llm.main_text import BlockModel, label_by_markup, with_main_text
from webcorpus.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from webcorpus.llm.pieces import PieceModel, with_pieces
from webcorpus.llm.quality import score_quality
from webcorpus.llm.secret_scans import BASE_RULES, listed, with_secrets
from webcorpus.llm.sharding import ShardTable, with_shards, write_shards
from webcorpus.llm.tables import read_table, read_texts
from webcorpus.llm.token_files import TokenFiles, ids_crc32
from webcorpus.llm.tokenizing import resolve_vocabulary_path
from webcorpus.operators.frames import get_latest_per_key
from webcorpus.sources.scratch import create_scratch_dir
from webcorpus.sources.tables import get_table_size_bytes

PIECE_MODEL = "piece_bpe_32k.model"
TOKENIZER = "byte_bpe_50k.json"


def benchmark_overlap(
    spark: SparkSession,
    data_dir: str,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Measure each document's verbatim overlap with the benchmark and flag contaminated documents."""
    overlaps_df = with_overlaps(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"), rule
    )
    return overlaps_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        to_json("spans").alias("word_spans"),
    )


def longest_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmark item's longest match in any document, with its location, to identify leaked items."""
    matches_df = longest_matches(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return get_latest_per_key(matches_df, ["item_id"], ["length", "item_word"])


def near_duplicate_classes(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Cluster exact and near duplicates under their minimum doc_id, and mark that document as `kept`."""
    clusters_df = cluster_near_duplicates(read_texts(spark, data_dir), similarity)
    return clusters_df.withColumn("kept", col("doc_id") == col("class_id"))


def shard_placement(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int = 256,
    slots: int = 65_537,
) -> DataFrame:
    """Assign documents to balanced shards by consistent hashing, so that few move when shards are added.

    If `output` is set, also write the documents there, partitioned by shard.
    """
    docs = read_table(spark, data_dir, "documents")
    table = ShardTable.numbered(shards, slots)
    if output:
        write_shards(docs, table, output)
    return with_shards(docs, table).select("doc_id", "shard", "source", "n_chars")


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    training: language_model.TrainingConfig = language_model.TrainingConfig(),
) -> DataFrame:
    """Score every document with a language model trained on 90% of the documents."""
    docs = read_texts(spark, data_dir)
    held_out = _in_fold(0, of=10)
    model = language_model.LanguageModel.train(docs.filter(~held_out), training)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def train_holdout_toxicity_model(
    spark: SparkSession,
    data_dir: str,
    training: toxicity.Training = toxicity.Training(),
) -> toxicity.ToxicityModel:
    """Train a toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    labels_df = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return toxicity.ToxicityModel.train(
        read_table(spark, data_dir, "documents"), labels_df, training
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    training: toxicity.Training = toxicity.Training(),
) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    scored_df = toxicity.with_toxicity(
        read_texts(spark, data_dir),
        train_holdout_toxicity_model(spark, data_dir, training),
    )
    return scored_df.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credential spans in each document, with counts and a digest of the base rules' findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return with_secrets(read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(listed(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        listed(col("secrets")).alias("spans"),
    )


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    shard_bytes: int = 48 * MEGABYTE,
) -> DataFrame:
    """Write token ids as Parquet, then read them back and return each document's offset, token count and checksum.

    Roughly one file is written per `shard_bytes` of the documents table.
    """
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = tokenizer_file or resolve_vocabulary_path(TOKENIZER)
    num_shards = get_table_size_bytes(spark, data_dir, "documents") // shard_bytes + 1
    files = TokenFiles.write(
        docs, output or create_scratch_dir(spark), tokenizer_path, end_id, num_shards
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def sampled_pieces(
    spark: SparkSession,
    data_dir: str,
    model_file: str | None = None,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Encode each document with seeded subword sampling, and check that it decodes to the original text."""
    model = PieceModel.load(model_file or resolve_vocabulary_path(PIECE_MODEL), alpha)
    return with_pieces(read_texts(spark, data_dir), model, seed).select(
        "doc_id", "piece_ids", "n_pieces", "lossless"
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, keep_from: float = 0.5
) -> DataFrame:
    """Score each document from the weighted votes of the quality rules, and mark likely good documents as `kept`."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = score_quality(read_texts(spark, data_dir), keep_from=keep_from)
    failed_rules = array_join("objections", ",").alias("objections")
    return scored_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality", failed_rules
    )


def page_main_texts(
    spark: SparkSession, data_dir: str, sample_pages: int = 1000
) -> DataFrame:
    """Extract each page's main text with a model trained on pages whose markup identifies the main content."""
    pages = read_texts(spark, data_dir, "pages")
    model = BlockModel.train(label_by_markup(pages, sample_pages))
    return with_main_text(pages, model).select("page_id", "url", "text", "n_chars")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
