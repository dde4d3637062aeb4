"""Parse the block structure of Markdown documents (`runbooks`).

Each window partition holds the lines of a single document, which comes from one input row. Documents are shuffled
once, before they are split into lines.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    get,
    instr,
    lag,
    last,
    lead,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from webcorpus.functions.basics import (
    null_if_empty,
    coalesce_empty_array,
    coalesce_false,
    running_totals,
    split_lines,
    trim_blanks,
)
from webcorpus.functions.markdown import (
    escape_angle_brackets,
    strip_inline_markup,
    styled_runs,
    table_cells,
)
from webcorpus.operators.frames import explode_with_position, with_computed

FENCE = "```"
MAX_HEADING_LEVEL = 4

# Maps each line kind to its count column.
KIND_COUNT_COLUMNS = {
    "heading": "headings",
    "paragraph": "paragraphs",
    "list": "list_items",
    "table": "table_lines",
    "code": "code_lines",
    "fence": "fences",
    "rule": "rules",
    "blank": "blanks",
}

_NUMBER_MARKER = r"\A[ \t]*+[0-9]++\.[ \t]++"


def _line_window(*extra_partition_cols: str) -> WindowSpec:
    return Window.partitionBy("runbook_id", *extra_partition_cols).orderBy("line_no")


def _so_far() -> WindowSpec:
    return _line_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _is_line_kind(kind: str) -> Column:
    return col("line_kind") == kind


def _classify_line(
    text: Column,
    stripped: Column,
    fence_count: Column,
    get_stripped_line: Callable[[int], Column],
) -> Column:
    """Classify a line. `get_stripped_line` returns the trimmed line at a given offset from the current one."""
    prev2_has_pipe, prev_has_pipe, next_has_pipe, next2_has_pipe = (
        coalesce_false(get_stripped_line(offset).startswith("|"))
        for offset in (-2, -1, 1, 2)
    )
    return (
        when(stripped.startswith(FENCE), "fence")
        .when(fence_count % 2 == 1, "code")
        .when(text.rlike(rf"\A#{{1,{MAX_HEADING_LEVEL}}} "), "heading")
        .when(
            stripped.startswith("|")
            & (
                (prev2_has_pipe & prev_has_pipe)
                | (prev_has_pipe & next_has_pipe)
                | (next_has_pipe & next2_has_pipe)
            ),
            "table",
        )
        .when(
            stripped.startswith("- ")
            | stripped.startswith("* ")
            | text.rlike(_NUMBER_MARKER),
            "list",
        )
        .when(stripped == "---", "rule")
        .when(stripped == "", "blank")
        .otherwise("paragraph")
    )


def classify_lines(documents: DataFrame) -> DataFrame:
    """Return one row per line with its kind, its section heading's line number and a running count of code fences."""
    text = col("line_text")
    stripped = col("stripped")
    kind = _classify_line(
        text,
        stripped,
        col("fences_seen"),
        lambda offset: lead(stripped, offset).over(_line_window()),
    )
    return (
        documents.filter(col("markdown").isNotNull())
        .repartition("runbook_id")
        .select(
            "runbook_id",
            posexplode(split_lines("markdown")).alias("line_no", "line_text"),
        )
        .withColumns({"line_no": col("line_no") + 1, "stripped": trim_blanks(text)})
        .withColumn("fences_seen", count_if(stripped.startswith(FENCE)).over(_so_far()))
        .withColumn("line_kind", kind)
        .withColumn(
            "section_line",
            F.max(when(_is_line_kind("heading"), col("line_no"))).over(_so_far()),
        )
        .select(
            "runbook_id",
            "line_no",
            "line_kind",
            "line_text",
            "section_line",
            "fences_seen",
        )
    )


def count_blocks(documents: DataFrame) -> DataFrame:
    """Count each document's lines by kind and flag unclosed code fences, without exploding the document into rows."""

    def classify_line_at(text: Column, index: Column) -> Column:
        return _classify_line(
            text,
            get("stripped", index),
            get("fences", index),
            lambda offset: get("stripped", index + offset),
        )

    def count_lines(kind: str) -> Column:
        return size("kinds") - size(array_remove("kinds", kind))

    df = with_computed(documents, lines=coalesce_empty_array(split_lines("markdown")))
    df = with_computed(df, stripped=transform("lines", trim_blanks))
    is_fence = transform("stripped", lambda line: line.startswith(FENCE).cast("int"))
    df = with_computed(df, fences=running_totals(is_fence))
    return with_computed(df, kinds=transform("lines", classify_line_at)).select(
        "runbook_id",
        size("kinds").alias("n_lines"),
        *(count_lines(kind).alias(name) for kind, name in KIND_COUNT_COLUMNS.items()),
        (count_lines("fence") % 2 == 1).alias("unclosed_fence"),
    )


def _group_consecutive_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Group consecutive lines of one kind, adding the group number (`run_no`) and position in the group (`place`)."""
    is_consecutive = coalesce_false(
        lag("line_no").over(_line_window()) == col("line_no") - 1
    )
    run_start = F.max(when(col("starts_run"), col("line_no"))).over(_so_far())
    return (
        lines.filter(_is_line_kind(kind))
        .withColumn("starts_run", ~is_consecutive)
        .withColumns(
            {
                "run_no": count_if("starts_run").over(_so_far()).cast("int"),
                "place": col("line_no") - run_start + 1,
            }
        )
    )


def extract_table_rows(lines: DataFrame) -> DataFrame:
    """Return one row per table data cell, with its header. Short rows are padded and extra cells are dropped."""
    headers = last(when(col("starts_run"), col("cells")), ignorenulls=True).over(
        _so_far()
    )
    data_rows = (
        _group_consecutive_lines(lines, "table")
        .withColumn("cells", table_cells("line_text"))
        .withColumns({"headers": headers, "row_no": col("place") - 2})
        .filter(col("row_no") >= 1)
    )
    cells = explode_with_position(
        data_rows,
        "headers",
        "col_no",
        "header",
        keep=["runbook_id", "run_no", "row_no", "cells"],
    )
    cell = coalesce(try_element_at("cells", col("col_no")), lit("")).alias("cell")
    return cells.select(
        "runbook_id",
        col("run_no").alias("table_no"),
        "row_no",
        "col_no",
        "header",
        cell,
    )


def list_items(lines: DataFrame) -> DataFrame:
    """Return each list item with its list number, nesting depth (two spaces or tabs per level) and plain text."""
    text = col("line_text")
    is_numbered = text.rlike(_NUMBER_MARKER)
    item_text = when(is_numbered, regexp_replace(text, _NUMBER_MARKER, "")).otherwise(
        substr(trim_blanks(text), lit(3))
    )
    return _group_consecutive_lines(lines, "list").select(
        "runbook_id",
        "line_no",
        col("run_no").alias("list_no"),
        col("place").alias("item_no"),
        when(is_numbered, "number").otherwise("bullet").alias("marker"),
        (length(regexp_extract(text, r"\A[ \t]*+", 0)) / 2)
        .cast("int")
        .alias("nesting"),
        strip_inline_markup(item_text).alias("item_text"),
    )


def extract_inline_runs(lines: DataFrame) -> DataFrame:
    """Split paragraph lines into ordered runs of plain, bold and code text."""
    paragraphs = lines.filter(_is_line_kind("paragraph"))
    runs = explode_with_position(
        paragraphs,
        styled_runs("line_text"),
        "run_no",
        "run",
        keep=["runbook_id", "line_no"],
    )
    return runs.select("runbook_id", "line_no", "run_no", "run.*")


def build_outline(lines: DataFrame) -> DataFrame:
    """Return one row per heading, with its parent heading and the number of non-blank lines in its section."""
    level = col("heading_level")
    preceding_window = _line_window().rowsBetween(Window.unboundedPreceding, -1)
    # For each level, the parent is the nearest preceding heading with a lower level number.
    parent_lines = [
        F.max(when(level < child_level, col("line_no"))).over(preceding_window)
        for child_level in range(1, MAX_HEADING_LEVEL + 1)
    ]
    return (
        lines.filter(col("section_line").isNotNull() & ~_is_line_kind("blank"))
        .groupBy("runbook_id", col("section_line").alias("line_no"))
        .agg(
            F.max(when(_is_line_kind("heading"), col("line_text"))).alias("line_text"),
            count("*").alias("filled"),
        )
        .withColumn("heading_level", instr("line_text", " ") - 1)
        .select(
            "runbook_id",
            "line_no",
            level,
            substr("line_text", level + 2).alias("heading"),
            element_at(array(*parent_lines), level).alias("parent_line"),
            (col("filled") - 1).cast("int").alias("section_lines"),
        )
    )


def extract_code_blocks(lines: DataFrame) -> DataFrame:
    """Return each fenced block with its raw and escaped code. An unclosed block extends to the end of the document."""
    is_opening_fence = _is_line_kind("fence") & (col("fences_seen") % 2 == 1)
    info_string = null_if_empty(
        trim_blanks(substr(trim_blanks("line_text"), lit(len(FENCE) + 1)))
    )
    code_lines = sort_array(
        collect_list(when(_is_line_kind("code"), struct("line_no", "line_text")))
    )
    return (
        lines.filter(_is_line_kind("fence") | _is_line_kind("code"))
        .groupBy(
            "runbook_id", ceil(col("fences_seen") / 2).cast("int").alias("block_no")
        )
        .agg(
            F.min("line_no").alias("start_line"),
            F.max(when(is_opening_fence, info_string)).alias("info"),
            array_join(code_lines["line_text"], "\n").alias("code"),
            count_if(_is_line_kind("code")).cast("int").alias("n_lines"),
            (count_if(_is_line_kind("fence")) == 2).alias("closed"),
        )
        .withColumn("escaped", escape_angle_brackets("code"))
    )
