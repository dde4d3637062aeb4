"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

Each block is classified using its ancestors' tags and names, its text and links, and its neighbours' labels, so a
short line within an article is kept while a long one in the comment section is dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, length, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from webcorpus.llm.batches import fit_by_averaging, sliced_udf
from webcorpus.llm.crf import NUM_FEATURES, NUM_WEIGHTS, Chain, train_epoch, viterbi
from webcorpus.llm.frames import text_or_empty, with_struct_fields
from webcorpus.llm.html_blocks import Page
from webcorpus.sources.scratch import materialize

BLOCK_SEPARATOR = "\n\n"

# Approximate minimum number of pages per training pass; smaller datasets are repeated.
_MIN_PAGES = 500
_INT_LIST_TYPE = pa.list_(pa.int32())
_EXAMPLE_TYPE = pa.struct(
    {
        "features": pa.list_(_INT_LIST_TYPE),
        "joints": _INT_LIST_TYPE,
        "labels": _INT_LIST_TYPE,
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Parallel tasks train on about `pages_per_task` pages each. Weights are averaged after each of `passes` passes."""

    passes: int = 3
    pages_per_task: int = 1000


@dataclass(frozen=True)
class BlockModel:
    """The weights of a trained CRF."""

    weights: np.ndarray

    @classmethod
    def train(
        cls, labelled_pages: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "BlockModel":
        """Train on all rows of `html` and `main_text`, which holds the target blocks joined by `BLOCK_SEPARATOR`.

        Rows with a null `main_text` or no blocks are skipped. A model trained on no examples drops every block.
        """
        examples_udf = sliced_udf(
            _build_examples, f"array<{from_arrow_type(_EXAMPLE_TYPE).simpleString()}>"
        )
        pages = labelled_pages.select(
            text_or_empty("html").alias("html"), "main_text"
        ).dropna()
        examples = materialize(
            pages.select(inline(examples_udf("html", "main_text"))).where(
                "size(labels) > 0"
            )
        )
        num_examples = examples.count()
        partitioned = examples.repartition(num_examples // config.pages_per_task + 1)
        repeats = _MIN_PAGES // (num_examples + 1) + 1
        return cls(
            fit_by_averaging(
                partitioned,
                np.zeros(NUM_WEIGHTS),
                _train_partition,
                config.passes,
                repeats,
            )
        )

    def main_text(self, html: Column) -> Column:
        """Return the blocks selected by Viterbi decoding, in page order and joined by `BLOCK_SEPARATOR`."""
        return sliced_udf(partial(_extract_main_text, self.weights), "string")(html)


def with_main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """Add or replace `text`, extracted from the full `html`, and its length `n_chars`.

    Character references are decoded, and whitespace within a block, including line breaks, collapses to one space. All
    rows are preserved. Null, empty and boilerplate-only pages yield an empty string; malformed or truncated markup is
    parsed on a best-effort basis.
    """
    extracted = with_struct_fields(
        pages, struct(model.main_text(text_or_empty("html")).alias("text"))
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def label_by_markup(pages: DataFrame, sample_pages: int = 1000) -> DataFrame:
    """Derive training labels from markup when no labelled data is available.

    Samples about `sample_pages` distinct pages by hash, and returns those with explicit article markup, such as
    `<article>` or `class="post"`, with the article as their `main_text`.
    """
    htmls = pages.select(text_or_empty("html").alias("html"))
    sampled = htmls.where(
        pmod(xxhash64("html"), lit(max(pages.count(), 1))) < sample_pages
    ).distinct()
    labelled = with_struct_fields(
        sampled,
        struct(
            sliced_udf(_extract_marked_articles, "string")("html").alias("main_text")
        ),
    )
    return materialize(labelled.where(col("main_text") != ""))


def _parse_pages(htmls: pa.Array, blind: bool = False) -> Iterator[Page]:
    for html in htmls.cast(pa.large_binary()).to_pylist():
        yield Page.of((html or b"").decode(errors="replace"), blind)


def _extract_marked_articles(htmls: pa.Array) -> pa.Array:
    articles = (
        [block.text for block in page.blocks if block.element.region == "main"]
        for page in _parse_pages(htmls)
    )
    return pa.array(map(BLOCK_SEPARATOR.join, articles), pa.string())


def _build_examples(htmls: pa.Array, main_texts: pa.Array) -> pa.Array:
    """Build training examples for each page.

    Pages with article markup yield a second example with that markup masked, so the model generalises to pages
    without it.
    """

    def build_page_examples(
        page: Page, masked_page: Page, main_text: str
    ) -> list[tuple]:
        labels = _label_blocks(page, main_text)
        return [
            (variant.features(NUM_FEATURES), variant.joints(), labels)
            for variant in [page, masked_page][: 1 + page.is_marked()]
        ]

    return pa.array(
        map(
            build_page_examples,
            _parse_pages(htmls),
            _parse_pages(htmls, blind=True),
            main_texts.to_pylist(),
        ),
        pa.list_(_EXAMPLE_TYPE),
    )


def _label_blocks(page: Page, main_text: str) -> list[int]:
    """Label main-text blocks 1. Among duplicates, prefer the main region, then the container with the most prose."""
    indices_by_text = {}
    labels = [0] * len(page.blocks)
    containers = [block.container for block in page.blocks]
    for index in sorted(
        range(len(labels)),
        key=lambda i: (containers[i].region == "main", containers[i].prose),
    ):
        indices_by_text.setdefault(page.blocks[index].text, []).append(index)
    for target_text in main_text.split(BLOCK_SEPARATOR):
        if matches := indices_by_text.get(" ".join(target_text.split())):
            labels[matches.pop()] = 1
    return labels


def _train_partition(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    rng = np.random.default_rng(0)
    pages = (
        page
        for batch in batches
        for page in batch.take(rng.permutation(len(batch))).to_pylist()
    )
    return train_epoch(
        weights,
        (
            (Chain.of(page["features"], page["joints"]), page["labels"])
            for page in pages
        ),
    )


def _extract_main_text(weights: np.ndarray, htmls: pa.Array) -> pa.Array:
    def extract_article(page: Page) -> str:
        labels = viterbi(weights, Chain.of(page.features(NUM_FEATURES), page.joints()))
        return BLOCK_SEPARATOR.join(
            block.text for block in compress(page.blocks, labels)
        )

    return pa.array(map(extract_article, _parse_pages(htmls)), pa.string())
