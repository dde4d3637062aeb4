"""Reference implementations of the Markdown parsing jobs."""

import re
from itertools import groupby
from typing import NamedTuple

JOBS = (
    "markdown_line_blocks",
    "markdown_block_counts",
    "markdown_tables",
    "markdown_lists",
    "markdown_inline_runs",
    "markdown_outline",
    "markdown_code_blocks",
)

BLANKS = " \t"
NUMBERED_ITEM = re.compile(r"[ \t]*[0-9]+\.[ \t]+")


class Line(NamedTuple):
    number: int
    kind: str
    text: str


def runs(values, predicate):
    return [list(run) for matches, run in groupby(values, predicate) if matches]


def parse_lines(markdown):
    raw_lines = [] if markdown is None else re.split("\r?\n", markdown)
    stripped = [text.strip(BLANKS) for text in raw_lines]
    candidate_tables = runs(
        range(len(raw_lines)), lambda index: stripped[index].startswith("|")
    )
    table_indices = {
        index for run in candidate_tables if len(run) >= 3 for index in run
    }
    fences = [index for index, text in enumerate(stripped) if text.startswith("```")]
    for index, text in enumerate(raw_lines):
        kinds = {
            "fence": index in fences,
            "code": sum(fence < index for fence in fences) % 2,
            "heading": re.match("#{1,4} ", text),
            "table": index in table_indices,
            "list": stripped[index][:2] in ("- ", "* ") or NUMBERED_ITEM.match(text),
            "rule": stripped[index] == "---",
            "blank": not stripped[index],
            "paragraph": True,
        }
        yield Line(
            index + 1, next(kind for kind, matches in kinds.items() if matches), text
        )


def documents(tables):
    return [
        (row["runbook_id"], list(parse_lines(row["markdown"])))
        for row in tables["runbooks"]
    ]


def markdown_line_blocks(tables):
    for runbook_id, lines in documents(tables):
        headings = [line.number for line in lines if line.kind == "heading"]
        for line in lines:
            yield runbook_id, *line, max(
                (line_no for line_no in headings if line_no <= line.number),
                default=None,
            )


def markdown_block_counts(tables):
    for runbook_id, lines in documents(tables):
        kinds = [line.kind for line in lines]
        counts = map(
            kinds.count,
            ("heading", "paragraph", "list", "table", "code", "fence", "rule", "blank"),
        )
        yield runbook_id, len(lines), *counts, kinds.count("fence") % 2 == 1


def markdown_tables(tables):
    for runbook_id, lines in documents(tables):
        for table_no, run in enumerate(
            runs(lines, lambda line: line.kind == "table"), 1
        ):
            headers, _, *rows = (
                [cell.strip(BLANKS) for cell in line.text.split("|")[1:-1]]
                for line in run
            )
            for row_no, cells in enumerate(rows, 1):
                for col_no, (header, cell) in enumerate(
                    zip(headers, cells + [""] * len(headers)), 1
                ):
                    yield runbook_id, table_no, row_no, col_no, header, cell


def markdown_lists(tables):
    for runbook_id, lines in documents(tables):
        for list_no, run in enumerate(runs(lines, lambda line: line.kind == "list"), 1):
            for item_no, line in enumerate(run, 1):
                number_match = NUMBERED_ITEM.match(line.text)
                text = (
                    line.text[number_match.end() :]
                    if number_match
                    else line.text.strip(BLANKS)[2:]
                )
                for delimiter in (r"\*\*", "`"):
                    text = "".join(re.split(f"{delimiter}(.+?){delimiter}", text))
                depth = re.match("[ \t]*", line.text).end() // 2
                yield runbook_id, line.number, list_no, item_no, (
                    "number" if number_match else "bullet"
                ), depth, text


def split_styled_runs(text, mark, style):
    """Split text into (style, text) runs: `style` between paired `mark` delimiters, and "plain" elsewhere."""
    while (start := text.find(mark)) >= 0 and (
        end := text.find(mark, start + len(mark))
    ) >= 0:
        yield "plain", text[:start]
        yield style, text[start + len(mark) : end]
        text = text[end + len(mark) :]
    yield "plain", text


def markdown_inline_runs(tables):
    for runbook_id, lines in documents(tables):
        for line in (line for line in lines if line.kind == "paragraph"):
            inline_runs = []
            for style, text in split_styled_runs(line.text, "**", "bold"):
                inline_runs += (
                    split_styled_runs(text, "`", "code")
                    if style == "plain"
                    else [(style, text)]
                )
            for run_no, run in enumerate((run for run in inline_runs if run[1]), 1):
                yield runbook_id, line.number, run_no, *run


def markdown_outline(tables):
    for runbook_id, lines in documents(tables):
        levels = {
            line.number: line.text.index(" ")
            for line in lines
            if line.kind == "heading"
        }
        for line_no, level in levels.items():
            parent = max(
                (
                    other
                    for other in levels
                    if other < line_no and levels[other] < level
                ),
                default=None,
            )
            end = min(
                (other for other in levels if other > line_no), default=len(lines) + 1
            )
            non_blank_count = sum(
                line.kind != "blank" for line in lines[line_no : end - 1]
            )
            yield runbook_id, line_no, level, lines[line_no - 1].text[
                level + 1 :
            ], parent, non_blank_count


def markdown_code_blocks(tables):
    for runbook_id, lines in documents(tables):
        fences = [line.number for line in lines if line.kind == "fence"]
        for block_no, (start, end) in enumerate(
            zip(fences[::2], [*fences[1::2], None]), 1
        ):
            code_lines = [line.text for line in lines[start : end and end - 1]]
            info = lines[start - 1].text.strip(BLANKS)[3:].strip(BLANKS) or None
            code = "\n".join(code_lines)
            escaped = code.translate({ord("<"): "&lt;", ord(">"): "&gt;"})
            yield runbook_id, block_no, start, info, code, len(
                code_lines
            ), end is not None, escaped
