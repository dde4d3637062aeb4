"""Input tables for the training-data jobs, stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from webcorpus.sources.tables import (
    repartition_if_small,
    get_table_size_bytes,
    get_table_path,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Keep batches small: a task holds several off-heap copies of each one, in the JVM and in Python.
ARROW_BATCH_SIZE = "8m"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, and cap the session's Arrow batch size for transfers to Python."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_SIZE)
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Like `read_table`, but repartition the table if it is too small to give every core an input split."""
    return repartition_if_small(
        read_table(spark, data_dir, name), get_table_size_bytes(spark, data_dir, name)
    )
