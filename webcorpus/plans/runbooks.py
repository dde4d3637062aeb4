"""Jobs that parse Markdown documents."""

from pyspark.sql import DataFrame, SparkSession

from webcorpus.operators import markdown
from webcorpus.sources.outputs import Outputs
from webcorpus.sources.tables import read_table


def _read_runbook_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return markdown.classify_lines(read_table(spark, data_dir, "runbooks"))


def markdown_line_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label each document line with its block type and section for downstream search or rendering.

    Block types are heading, paragraph, list, table, fence, code, rule and blank. Writes `markdown_lines`.
    """
    return (
        Outputs(spark, output)
        .publish("markdown_lines", _read_runbook_lines(spark, data_dir))
        .drop("fences_seen")
    )


def markdown_block_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines by block type and flag unclosed code fences, which turn all remaining lines into code.

    Returns one row per document, including documents with no text.
    """
    return markdown.count_blocks(read_table(spark, data_dir, "runbooks"))


def markdown_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract Markdown tables into queryable rows.

    Returns one row per cell with its header. Short rows are padded, and cells without a header are dropped.
    """
    return markdown.extract_table_rows(_read_runbook_lines(spark, data_dir))


def markdown_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all list items, such as the steps of a procedure.

    Returns one row per item with its list, nesting level and text, stripped of bold and inline code markers.
    """
    return markdown.list_items(_read_runbook_lines(spark, data_dir))


def markdown_inline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split paragraph lines into plain, bold and code runs for styling in a word processor.

    Returns one row per non-empty run, in order.
    """
    return markdown.extract_inline_runs(_read_runbook_lines(spark, data_dir))


def markdown_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's heading tree, for generating a table of contents or finding empty sections.

    Returns one row per heading with its parent and its section's non-blank line count.
    """
    return markdown.build_outline(_read_runbook_lines(spark, data_dir))


def markdown_code_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all fenced code blocks so that the documented commands can be reviewed.

    Returns one row per block with its language hint and its code, both raw and with angle brackets escaped.
    """
    return markdown.extract_code_blocks(_read_runbook_lines(spark, data_dir))
