"""URL allowlists and blocklists, matched on hashed host-suffix and path-prefix expressions."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from seatlens.functions.nulls import total
from seatlens.llm.columns import let, sanitize_text
from seatlens.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Rule sets up to this size are broadcast. Larger ones use a shuffle join with skewed hosts salted.
BROADCAST_BYTES, BYTES_PER_RULE = 64 * 2**20, 200


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    key: str = "page_id",
    url: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return each page's `key`, `host`, `path`, best matching `rule` and `verdict`.

    `rules` has `host`, `path` and `verdict` columns and can be any size. A rule matches its host
    and all subdomains when its path is a prefix of the URL's path. The longest match wins; ties
    prefer block rules, then the longer host. With no match, `rule` is null and the verdict is
    `default`.

    Each URL is expanded into the host-suffix and path-prefix expressions a rule could match. These
    are joined to the rules on the first `prefix_bytes` of their SHA-256, then verified against the
    full digest.

    A null URL, or one without "://", has an empty host and path. However long a URL is, its
    expression count is bounded by the rules' distinct host depths and path lengths. Rows are
    deduplicated on key, host and path, and null keys are treated like any other key. Other columns
    are ignored, and empty input gives empty output. A null rule path is treated as empty and
    matches every path. Rules without a host or verdict are ignored.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be 1 to 7")
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    ).filter((F.col("host") != "") & F.col("verdict").isNotNull())
    rule_name = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule_name),
        F.col("verdict") == BLOCK,
        F.length("host"),
        rule_name.alias("rule"),
        "verdict",
    )
    hashed_rules = rules.select(
        _digest(F.col("host"), F.col("path")).alias("listed"),
        precedence.alias("precedence"),
    )
    rule_stats = _collect_rule_stats(rules)
    expressions = pages.select(
        F.col(key).alias("page"),
        _ascii_lower(F.regexp_extract(sanitize_text(url), HOST_AND_PATH, 1)).alias(
            "host"
        ),
        F.regexp_extract(sanitize_text(url), HOST_AND_PATH, 2).alias("path"),
    ).withColumn("asked", F.explode_outer(_expression_digests(rule_stats)))

    def with_hash_prefix(df: DataFrame, digest_col: str) -> DataFrame:
        prefix = F.conv(F.substring(digest_col, 1, 2 * prefix_bytes), 16, 10)
        return df.withColumn("prefix", prefix.cast("long"))

    expressions = with_hash_prefix(expressions, "asked")
    hashed_rules = with_hash_prefix(hashed_rules, "listed")
    if rule_stats.bytes <= BROADCAST_BYTES:
        candidates = expressions.join(F.broadcast(hashed_rules), "prefix", "left")
    else:
        candidates = salted_join(expressions, hashed_rules, ["prefix"], "left")
    full_match = F.when(F.col("asked") == F.col("listed"), F.col("precedence"))
    return (
        candidates.groupBy("page", "host", "path")
        .agg(F.max(full_match).alias("best"))
        .select(
            F.col("page").alias(key),
            "host",
            "path",
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def _collect_rule_stats(rules: DataFrame) -> Row:
    """Collect the rules' distinct host `depths`, path lengths and estimated size in `bytes`.

    Path lengths are split into `folders` (trailing slash) and `others`. These sets stay small
    because n distinct lengths require about n * n / 2 characters of rules.
    """
    path_length = F.length("path")
    is_folder = F.col("path").endswith("/")
    return rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("depths"),
        F.collect_set(F.when(is_folder, path_length)).alias("folders"),
        F.collect_set(F.when(~is_folder, path_length)).alias("others"),
        total(
            F.octet_length(F.concat("host", "path", "verdict")) + BYTES_PER_RULE
        ).alias("bytes"),
    ).first()


def _expression_digests(rule_stats: Row) -> Column:
    """Hash a row's (host suffix, path prefix) pairs at the depths and lengths used by the rules."""

    def to_int_array(values: list[int]) -> Column:
        return F.lit(sorted(values)).cast("array<int>")

    path = F.col("path")
    labels = F.split("host", r"\.")
    prefix_lengths = F.array_union(
        F.filter(
            to_int_array(rule_stats.folders),
            lambda length: F.substring(path, length, 1) == "/",
        ),
        F.filter(
            to_int_array(rule_stats.others), lambda length: length <= F.length(path)
        ),
    )
    host_suffixes = let(
        labels,
        lambda parts: F.transform(
            F.filter(
                to_int_array(rule_stats.depths), lambda depth: depth <= F.size(parts)
            ),
            lambda depth: F.array_join(F.slice(parts, -depth, depth), "."),
        ),
    )
    path_prefixes = F.transform(prefix_lengths, lambda length: F.left(path, length))
    return let(
        path_prefixes,
        lambda prefixes: F.flatten(
            F.transform(
                host_suffixes,
                lambda host: F.transform(
                    prefixes, lambda prefix: _digest(host, prefix)
                ),
            )
        ),
    )


def _digest(host: Column, path: Column) -> Column:
    # "#" is a safe delimiter because it cannot appear in a URL's host or path.
    return F.sha2(F.concat(host, F.lit("#"), path), 256)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, CAPITALS, CAPITALS.lower())
