"""Column expressions for parsing inline Markdown."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    flatten,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from webcorpus.functions.basics import ColumnOrName, trim_blanks

# Bold and code spans. The `*_TEXT` patterns require content; the `*_RUN` patterns also match empty spans.
BOLD_TEXT = r"(?s)\*\*(.+?)\*\*"
CODE_TEXT = r"(?s)`(.+?)`"
BOLD_RUN = r"(?s)\*\*(.*?)\*\*"
CODE_RUN = r"(?s)`(.*?)`"


def strip_inline_markup(text: ColumnOrName) -> Column:
    """Remove paired bold delimiters, then paired code delimiters. Unpaired delimiters are preserved."""
    return regexp_replace(regexp_replace(text, BOLD_TEXT, "$1"), CODE_TEXT, "$1")


def escape_angle_brackets(text: ColumnOrName) -> Column:
    """Escape `<` and `>` for embedding in markup. Ampersands are not escaped."""
    return replace(replace(text, lit("<"), lit("&lt;")), lit(">"), lit("&gt;"))


def table_cells(line: ColumnOrName) -> Column:
    """Extract the trimmed cells of a table row. Only cells with a pipe on both sides are included."""
    return transform(
        regexp_extract_all(line, lit(r"\|([^|]*+)(?=\|)"), 1),
        lambda cell: trim_blanks(cell),
    )


def _split_on_matches(text: ColumnOrName, pattern: str) -> Column:
    """Split a line into segments that alternate between unmatched text and text captured by `pattern`."""
    return split(regexp_replace(text, pattern, "\n$1\n"), "\n")


def styled_runs(line: ColumnOrName) -> Column:
    """Parse a line into an array of non-empty `struct<style, run_text>`. Backticks inside bold text are literal."""

    def make_run(style: Column, text: Column) -> Column:
        return struct(style.alias("style"), text.alias("run_text"))

    def split_code_runs(segment: Column) -> Column:
        return transform(
            _split_on_matches(segment, CODE_RUN),
            lambda text, index: make_run(
                when(index % 2 == 1, "code").otherwise("plain"), text
            ),
        )

    segment_runs = transform(
        _split_on_matches(line, BOLD_RUN),
        lambda segment, index: when(
            index % 2 == 1, array(make_run(lit("bold"), segment))
        ).otherwise(split_code_runs(segment)),
    )
    return F.filter(flatten(segment_runs), lambda run: run["run_text"] != "")
