"""Page change rates between visits, and a model that predicts changes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_diff,
    exp,
    floor,
    lit,
    log,
    struct,
)

from webcorpus.functions import urls
from webcorpus.functions.basics import content_digest, coalesce_zero
from webcorpus.functions.times import DAY, date_of, seconds_between
from webcorpus.operators.fetches import filter_fetched_pages, with_url_keys
from webcorpus.operators.frames import lookup_join, union_by_name
from webcorpus.operators.ordered import SlicedGroups

# Pseudo-counts that smooth each feature value toward the overall rate. Hosts have high cardinality and noisy counts.
PRIOR_EXAMPLES = {"section": 2, "age": 200, "host": 200}
AGE_STEP_DAYS = 30


def _versions(df: DataFrame) -> DataFrame:
    with_body = df.filter(col("html").isNotNull())
    return with_body.select(
        "url_key", "fetched_at", "fetch_id", content_digest("html").alias("digest")
    )


def _get_page_visits(fetches: DataFrame) -> DataFrame:
    return _versions(with_url_keys(filter_fetched_pages(fetches)))


def compute_change_rates(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Compute each host's change rate and mean interval between consecutive page versions."""
    versions = union_by_name(
        _versions(pages).withColumn("is_fetch", lit(False)),
        _get_page_visits(fetches).withColumn("is_fetch", lit(True)),
    ).distinct()
    revisits = (
        SlicedGroups.of(versions, ["url_key"], ["fetched_at", "is_fetch", "fetch_id"])
        .with_preceding(before=struct("fetched_at", "digest"))
        .rows()
        .filter(col("before").isNotNull())
    )
    num_changes = count_if(col("digest") != col("before.digest"))
    return revisits.groupBy(urls.valid_url_host("url_key").alias("host")).agg(
        count_distinct("url_key").alias("pages"),
        count("*").alias("revisits"),
        num_changes.alias("changes"),
        (num_changes / count("*")).alias("change_rate"),
        (avg(seconds_between("before.fetched_at", "fetched_at")) / DAY).alias(
            "mean_gap_days"
        ),
    )


def build_change_examples(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each stored page that was revisited, with the time of its next visit and a `changed` label."""
    visits = _get_page_visits(fetches).select(
        "url_key", struct("fetched_at", "fetch_id", "digest").alias("visit")
    )
    next_visit = F.min("visit")
    return (
        lookup_join(visits, _versions(pages), ["url_key"], "inner")
        .filter(col("visit.fetched_at") > col("fetched_at"))
        .groupBy("url_key", "fetched_at", "digest")
        .agg(
            next_visit["fetched_at"].alias("visited_at"),
            (next_visit["digest"] != col("digest")).alias("changed"),
        )
        .drop("digest")
    )


def _features(as_of: date) -> dict[str, Column]:
    """Return the feature expressions for a stored page: site section, age bucket and host."""
    return {
        "section": urls.first_path_segment("url_key"),
        "age": floor(date_diff(lit(as_of), date_of("fetched_at")) / AGE_STEP_DAYS).cast(
            "string"
        ),
        "host": urls.valid_url_host("url_key"),
    }


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))


def train_change_model(examples: DataFrame, as_of: date) -> DataFrame:
    """Fit a naive Bayes model: a table of `log_odds` per `feature` and `value`, with one row for the `intercept`.

    Only counts are summed, so the model does not depend on partitioning or row order.
    """
    num_examples, num_changed = examples.agg(count("*"), count_if("changed")).first()
    base_rate = lit((num_changed + 0.5) / (num_examples + 1))
    pseudo_count = create_map(
        *(lit(part) for pair in PRIOR_EXAMPLES.items() for part in pair)
    )[col("feature")]
    smoothed_rate = (count_if("changed") + pseudo_count * base_rate) / (
        count("*") + pseudo_count
    )
    features = _features(as_of)
    effects = (
        examples.withColumns(features)
        .unpivot("changed", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            count("*").alias("examples"),
            (_log_odds(smoothed_rate) - _log_odds(base_rate)).alias("log_odds"),
        )
    )
    intercept = examples.sparkSession.range(1, numPartitions=1).select(
        lit("intercept").alias("feature"),
        lit(num_examples).alias("examples"),
        _log_odds(base_rate).alias("log_odds"),
    )
    return union_by_name(effects, intercept)


def score_pages(pages: DataFrame, model: DataFrame, as_of: date) -> DataFrame:
    """Add `score`, the probability that a page has changed by its next visit, using only `url_key` and `fetched_at`."""
    log_odds = lit(model.filter(col("feature") == "intercept").first()["log_odds"])
    scored = pages
    for feature, value in _features(as_of).items():
        join_key = f"_{feature}"
        effect_col = f"_{feature}_effect"
        effects = (
            model.filter(col("feature") == feature)
            .select("value", "log_odds")
            .toDF(join_key, effect_col)
        )
        scored = lookup_join(scored.withColumn(join_key, value), effects, [join_key])
        log_odds += coalesce_zero(effect_col)
    return scored.select(*pages.columns, (1 / (1 + exp(-log_odds))).alias("score"))
