"""Parse robots.txt files from `site_fetches` and evaluate URLs against their rules (RFC 9309).

Every window partition and collected list covers a single file, so its size is bounded by that of one input row.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    inline,
    left,
    lit,
    lower,
    position,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    when,
)

from webcorpus.functions import urls
from webcorpus.functions.basics import split_lines, trim_blanks
from webcorpus.operators.fetches import is_ok
from webcorpus.operators.frames import (
    explode_with_position,
    get_latest_per_key,
    lookup_join,
)
from webcorpus.sources.scratch import materialize

CRAWLER_AGENT = "quillfetch"
WILDCARD_AGENT = "*"
RULE_DIRECTIVES = ("allow", "disallow")

_BYTE_ORDER_MARK = r"\x{FEFF}"
# Marks the end of the path in both the URL and the rule pattern. Neither can otherwise contain it.
_END_SENTINEL = "\n"
# Up to this many rules, a linear scan is cheaper than a prefix lookup.
_SMALL_POLICY_MAX_RULES = 100


def filter_robots_files(responses: DataFrame) -> DataFrame:
    """Return the successful robots.txt responses."""
    return responses.filter((col("kind") == "robots") & is_ok()).select(
        "response_id", "domain", "fetched_at", "body"
    )


def _file_window(*extra_keys: str) -> WindowSpec:
    return Window.partitionBy("domain", "response_id", *extra_keys)


def _parse_directives(files: DataFrame) -> DataFrame:
    """Parse deduplicated files into supported directives, each with its `group` and lowercase `agent`, if any."""
    text = regexp_replace("body", rf"\A{_BYTE_ORDER_MARK}", "")
    lines = explode_with_position(
        files, split_lines(text), "line_no", "line", keep=["response_id", "domain"]
    )
    parts = split(substring_index("line", "#", 1), ":", 2)
    directive = col("directive")
    is_agent = directive == "user-agent"
    running_window = (
        _file_window()
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        lines.filter(size(parts) == 2)
        .withColumns(
            {
                "directive": lower(trim_blanks(parts[0])),
                "value": trim_blanks(get(parts, 1)),
            }
        )
        .filter(directive.isin("user-agent", "sitemap", *RULE_DIRECTIVES))
        # User-agent lines with no rule between them share a running rule count, which serves as their group ID.
        .withColumn(
            "rules_seen",
            count_if(directive.isin(*RULE_DIRECTIVES)).over(running_window),
        )
        .withColumn(
            "group", F.max(when(is_agent, col("rules_seen"))).over(running_window)
        )
        .withColumn("agent", when(is_agent, lower("value")))
    )


def robots_rules(responses: DataFrame) -> DataFrame:
    """Return one row per non-empty rule and user agent in its group, plus one per sitemap directive."""
    entry = when(
        col("agent").isNull() & (col("value") != ""),
        struct("line_no", "directive", "value"),
    )
    agents = when(col("directive") == "sitemap", array(lit(WILDCARD_AGENT))).otherwise(
        col("agents")
    )
    return (
        _parse_directives(
            filter_robots_files(responses).dropDuplicates(["response_id"])
        )
        .groupBy("domain", "response_id", "group")
        .agg(collect_set("agent").alias("agents"), collect_list(entry).alias("lines"))
        .select("response_id", "domain", "agents", inline("lines"))
        .select(
            "response_id",
            "line_no",
            explode(agents).alias("agent"),
            "domain",
            "directive",
            "value",
        )
    )


def announced_sitemaps(rules: DataFrame) -> DataFrame:
    """Return the distinct sitemap URLs per domain from `robots_rules` output."""
    return (
        rules.filter(col("directive") == "sitemap")
        .select("domain", col("value").alias("sitemap_url"))
        .distinct()
    )


def build_host_policies(responses: DataFrame, agent: str = CRAWLER_AGENT) -> DataFrame:
    """Collect the `rules` for `agent` from each host's latest file, falling back to `*` if no group names the agent.

    A rule is `struct<length, allow, pieces>`, where `pieces` holds the literal segments between wildcards. There is
    one row per `host` and `prefix`. Large policies index each rule by its first segment; small ones use the prefix "".
    """
    value, agent_name = col("value"), agent.lower()

    def has_agent(name: str, *extra_keys: str) -> Column:
        return bool_or(col("agent") == name).over(_file_window(*extra_keys))

    applies = when(has_agent(agent_name), has_agent(agent_name, "group")).otherwise(
        has_agent(WILDCARD_AGENT, "group")
    )
    rule = struct(
        F.length(value).alias("length"),
        (col("directive") == "allow").alias("allow"),
        "pieces",
    )
    return (
        _parse_directives(
            get_latest_per_key(
                filter_robots_files(responses),
                ["domain"],
                ["fetched_at", "response_id"],
            )
        )
        .withColumn("binding", applies)
        .filter(
            col("binding") & col("directive").isin(*RULE_DIRECTIVES) & (value != "")
        )
        .withColumn(
            "pieces", split(regexp_replace(value, r"\$\z", _END_SENTINEL), r"\*")
        )
        .withColumn(
            "prefix",
            when(
                count("*").over(_file_window()) > _SMALL_POLICY_MAX_RULES,
                col("pieces")[0],
            ).otherwise(""),
        )
        .groupBy(col("domain").alias("host"), "prefix")
        .agg(collect_set(rule).alias("rules"))
    )


def _matches(target: Column, segments: Column) -> Column:
    """Check that `target` starts with the first segment and contains the rest in order, without backtracking."""

    def advance_past(start: Column, segment: Column) -> Column:
        match_pos = when(segment == "", start).otherwise(
            position(segment, target, start)
        )
        return when(match_pos > 0, match_pos + F.length(segment)).otherwise(0)

    return target.startswith(segments[0]) & (
        aggregate(segments, lit(1), advance_past) > 0
    )


def apply_policies(urls_df: DataFrame, policies: DataFrame) -> DataFrame:
    """Add `allowed` and the best matching rule's `match_length` to distinct rows with `host` and `url_key`.

    The longest matching rule takes precedence, and ties go to allow. To avoid joining a URL to every rule of its host,
    its path and query are truncated to each of the host's prefix lengths, and those prefixes are used as join keys.
    """
    target = col("target")
    policies = materialize(policies)
    prefix_lengths = policies.groupBy("host").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    url_prefixes = (
        lookup_join(urls_df, prefix_lengths, ["host"])
        .withColumn(
            "target", concat(urls.path_and_query("url_key"), lit(_END_SENTINEL))
        )
        .withColumn(
            "cut",
            explode_outer(
                F.filter("lengths", lambda length: length <= F.length(target))
            ),
        )
        .withColumn("prefix", left(target, "cut"))
    )
    best_match = F.max(
        array_max(F.filter("rules", lambda rule: _matches(target, rule["pieces"])))
    )
    return (
        lookup_join(url_prefixes, policies, ["host", "prefix"])
        .groupBy(*urls_df.columns)
        .agg(best_match.alias("winner"))
        .withColumns(
            {
                "allowed": coalesce("winner.allow", lit(True)),
                "match_length": col("winner.length"),
            }
        )
        .drop("winner")
    )
