"""Estimate crawl rate limits that keep IP addresses from being blocked.

A burst is the set of fetches from one IP to one domain in one time window. Bursts are bucketed by size into
power-of-two bands. Each band of a domain is evaluated on two signals: refused fetches, and how often its IPs were
flagged for abuse soon afterwards. If an IP fetched only one domain in the window, a flag is attributed entirely to
that domain. Otherwise it is split across the domains, weighted by their flag rates in single-domain windows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    length,
    max_by,
    sqrt,
    try_divide,
    when,
)

from webcorpus.functions.basics import coalesce_zero
from webcorpus.functions.times import MINUTE
from webcorpus.operators.abuse import LOOKBACK_SECONDS, flag_suspect_fetches
from webcorpus.operators.frames import lookup_join
from webcorpus.sources.scratch import materialize

# One-sided 95 percent confidence.
_Z_SCORE = 1.645


def _wilson_bound(hits: Column, trials: Column, z: float) -> Column:
    """Return the Wilson score bound for a proportion: upper for a positive `z`, lower for a negative one."""
    return (hits + z * z / 2 + z * sqrt(hits * (1 - hits / trials) + z * z / 4)) / (
        trials + z * z
    )


def _attribute_flags_to_bursts(
    fetches: DataFrame, events: DataFrame, window: int
) -> DataFrame:
    """Return outcome counts per burst, with `blame`: its weighted count of fetches flagged but not refused."""
    size = col("size")
    refused = col("refused")
    suspect = col("suspect")
    flagged = col("before_abuse")
    outcomes = {
        "refused": refused,
        "before_abuse": suspect,
        "only_flagged": suspect & ~refused,
    }
    bursts = materialize(
        flag_suspect_fetches(fetches.filter(col("ip").isNotNull()), events, window)
        .groupBy("domain", "ip", "slot")
        .agg(
            count("*").alias("size"),
            *(count_if(condition).alias(name) for name, condition in outcomes.items()),
        )
    )

    def with_ip_total(df: DataFrame, total: Column) -> DataFrame:
        return lookup_join(df, df.groupBy("ip", "slot").agg(total), ["ip", "slot"])

    def sum_if_single_domain(amount: Column) -> Column:
        return coalesce_zero(F.sum(when(col("domains") == 1, amount)))

    # Smooth the single-domain flag rate with one pseudo-observation at the domain's overall rate.
    flag_rate = (sum_if_single_domain(flagged) + F.sum(flagged) / F.sum(size)) / (
        sum_if_single_domain(size) + 1
    )
    weights = (
        with_ip_total(bursts, count("*").alias("domains"))
        .groupBy("domain")
        .agg(flag_rate.alias("weight"))
    )
    weighted = lookup_join(bursts, materialize(weights), ["domain"])
    with_totals = with_ip_total(
        weighted, F.sum(when(flagged > 0, col("weight"))).alias("weights")
    )
    return with_totals.withColumn(
        "blame", coalesce_zero(col("only_flagged") * try_divide("weight", "weights"))
    )


def _aggregate_rate_bands(bursts: DataFrame) -> DataFrame:
    """Aggregate fetch counts, outcomes, and min (`slowest`) and max (`fastest`) burst size per domain and band."""
    return bursts.groupBy("domain", length(F.bin("size")).alias("band")).agg(
        F.sum("size").alias("fetches"),
        F.min("size").alias("slowest"),
        F.max("size").alias("fastest"),
        *(F.sum(name).alias(name) for name in ("refused", "before_abuse", "blame")),
    )


def _classify_rate_bands(bands: DataFrame, tolerance: float) -> DataFrame:
    """Mark each band `unsafe` or `safe` where statistically significant. With too little data, both are false."""
    fetches = col("fetches")
    refused = col("refused")
    attributed = col("blame")
    # Discount one flag, because the lower bound is prone to false positives on very small samples.
    unsafe = (
        _wilson_bound(greatest(refused, attributed - 1), fetches, -_Z_SCORE) > tolerance
    )
    return bands.withColumns(
        {
            "unsafe": unsafe,
            "safe": _wilson_bound(refused + attributed, fetches, _Z_SCORE) < tolerance,
        }
    )


def rate_limits(
    fetches: DataFrame,
    events: DataFrame,
    tolerance: float,
    window: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """Recommend a per-IP rate limit for each domain, in fetches per minute. The `advice` is

    - `slow_down` if any band is unsafe: the limit is the fastest burst below the lowest unsafe band, or half that
      band's slowest burst if there is no lower band;
    - `speed_up` if the fastest band is safe: the limit is twice the fastest burst;
    - `hold` otherwise: the limit is the fastest burst observed.
    """
    band = col("band")
    unsafe = col("unsafe")
    minutes = window / MINUTE
    peak = F.max("fastest")
    min_unsafe_size = F.min(when(unsafe, col("slowest")))
    advice = (
        when(min_unsafe_size.isNotNull(), "slow_down")
        .when(max_by("safe", band), "speed_up")
        .otherwise("hold")
    )
    max_size_below_unsafe = F.max(when(band < col("first_unsafe"), col("fastest")))
    limit = coalesce(
        max_size_below_unsafe,
        min_unsafe_size / 2,
        when(advice == "speed_up", 2 * peak),
        peak,
    )
    return (
        _classify_rate_bands(
            _aggregate_rate_bands(_attribute_flags_to_bursts(fetches, events, window)),
            tolerance,
        )
        .withColumn(
            "first_unsafe", F.min(when(unsafe, band)).over(Window.partitionBy("domain"))
        )
        .groupBy("domain")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("fetches", "refused", "before_abuse")
            ),
            (peak / minutes).alias("peak_per_minute"),
            (min_unsafe_size / minutes).alias("trouble_from_per_minute"),
            advice.alias("advice"),
            (limit / minutes).alias("limit_per_minute"),
            (window / limit).alias("delay_s"),
        )
    )
