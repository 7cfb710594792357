"""Allow or block URLs using rules and a domain blocklist, in Spark SQL and without a join."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.bloom_cascade import MAX_BYTES, build_cascade
from orderlens.llm.runtime import let

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame,
    into: str = "url_verdict",
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add a struct ``into`` with the ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is a
    prefix of the URL's path. Precedence goes to the longest combined host and path, then the
    longer host, then "block". If no rule matches, ``rule`` is null, and the URL is blocked if its
    host is a blocklisted ``domain`` or a subdomain of one, ignoring userinfo, port and trailing dot.

    The host follows the first "://" and is ASCII-lowercased. A null URL, or one without "://", has
    an empty host and path and is allowed. A null rule path is treated as empty; rules without a
    host or a valid verdict, and null or empty domains, are ignored. Runs Spark jobs to build a
    Bloom filter cascade that is exact for these pages. Rows are not dropped or shuffled.
    """
    entries = _build_rule_entries(rules, blocked_domains)
    max_labels, path_lengths = entries.agg(
        F.max(F.size(F.split("host", r"\."))),
        F.sort_array(
            F.collect_set(F.when(F.col("kind") != "domain", F.length("path")))
        ),
    ).first()
    host = _ascii_lower(_extract_url_part(1))
    path = _extract_url_part(2)
    hostname = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    candidate_rules = _candidate_rules(
        _host_suffixes(host, max_labels or 1), path, path_lengths
    )
    candidate_domains = F.transform(
        _host_suffixes(hostname, max_labels or 1),
        lambda domain: _lookup_key(F.lit("domain"), domain),
    )

    def get_rule_key(rule: Column) -> Column:
        return _lookup_key(rule.verdict, rule.rule)

    keys = F.concat(F.transform(candidate_rules, get_rule_key), candidate_domains)
    cascade = build_cascade(
        entries.select(
            _lookup_key(F.col("kind"), F.concat("host", "path")).alias("key")
        ),
        pages.select(F.explode(keys).alias("key")),
        max_bytes,
    )

    def build_result(best_match: Column) -> Column:
        domain_verdict = F.when(
            F.exists(candidate_domains, cascade.holds), BLOCK
        ).otherwise(ALLOW)
        verdict = F.coalesce(best_match.verdict, domain_verdict).alias("verdict")
        return F.struct(
            host.alias("host"),
            path.alias("path"),
            best_match.rule.alias("rule"),
            verdict,
        )

    matching_rules = F.filter(
        candidate_rules, lambda rule: cascade.holds(get_rule_key(rule))
    )
    return pages.withColumn(into, let(F.array_max(matching_rules), build_result))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Iterable[str]], *columns: str
) -> DataFrame:
    """Create a small DataFrame of string literals, for rules and lists defined in code."""
    values = F.array(*(F.lit(list(row)) for row in rows)).cast("array<array<string>>")
    exploded = spark.range(1, numPartitions=1).select(F.explode(values).alias("row"))
    return exploded.select(
        *(F.col("row")[i].alias(name) for i, name in enumerate(columns))
    )


def _build_rule_entries(rules: DataFrame, blocked_domains: DataFrame) -> DataFrame:
    valid_rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK))
    entries = valid_rules.selectExpr(
        "verdict AS kind", "host", "nvl(path, '') AS path"
    ).union(blocked_domains.selectExpr("'domain'", "domain", "''"))
    # A URL's path is empty or starts with a slash, so rules with any other path can never match.
    valid_entries = entries.filter("host != '' AND (path = '' OR path LIKE '/%')")
    return valid_entries.withColumn("host", _ascii_lower(F.col("host")))


def _candidate_rules(hosts: Column, path: Column, path_lengths: list[int]) -> Column:
    """Generate every rule that could match a URL, as structs that sort by precedence."""

    def build_rules(host: Column, prefix: Column) -> Column:
        rule = F.concat(host, prefix)
        sort_keys = F.length(rule).alias("length"), F.length(host).alias("host_length")
        verdicts = (F.lit(verdict).alias("verdict") for verdict in (ALLOW, BLOCK))
        return F.array(
            *(F.struct(*sort_keys, verdict, rule.alias("rule")) for verdict in verdicts)
        )

    def extract_prefixes(path: Column) -> Column:
        sizes = F.filter(
            F.lit(path_lengths).cast("array<int>"), lambda n: n <= F.length(path)
        )
        return F.transform(sizes, lambda size: F.left(path, size))

    def combine_with_hosts(prefixes: Column) -> Column:
        nested = F.transform(
            hosts, lambda host: F.transform(prefixes, lambda p: build_rules(host, p))
        )
        return F.flatten(F.flatten(nested))

    return let(let(path, extract_prefixes), combine_with_hosts)


def _host_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host's distinct domain suffixes of 1 to ``max_labels`` labels."""
    label_counts = F.sequence(F.lit(1), F.lit(max_labels))

    def extract_suffixes(host: Column) -> Column:
        dot = F.lit(".")
        return F.transform(
            label_counts, lambda n: F.call_function("substring_index", host, dot, -n)
        )

    return F.array_distinct(let(host, extract_suffixes))


def _lookup_key(kind: Column, name: Column) -> Column:
    return F.concat_ws(" ", kind, name)


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())
