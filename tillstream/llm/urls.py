"""Match URLs against allowlists and blocklists of any size using sort-merge range joins.

Reversing a host's labels gives it a common prefix with its subdomains (``com.example.``), just as pages
under a path share a prefix. One prefix sweep finds the listed hosts that cover each address, and a
second finds the longest matching path on each of them. Rules are never broadcast or grouped by host
alone. To avoid skew, hot hosts are split across partitions and duplicate URLs are matched only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.prefix_sweep import find_matching_prefixes
from tillstream.operators.lookup import join_lookup
from tillstream.workspace import materialize, scratch_folder, write_and_reload

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add or replace the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest rule takes precedence; ties go to the longer host, then to ``block``.
    Unmatched URLs get a null ``rule`` and the ``default`` verdict. A null rule path is treated as empty,
    and rules without a host or verdict are ignored. All pages are preserved, including duplicates, and
    either input may be empty.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host")
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path")
    parsed = pages.select(F.struct("*").alias("page"), host, path)
    with scratch_folder(pages.sparkSession, "url-sweeps") as folder:
        addresses = write_and_reload(
            parsed.select("host", "path").distinct(), f"{folder}/addresses"
        )
        rules = write_and_reload(_normalize_rules(rules), f"{folder}/rules")
        host_matches = write_and_reload(
            _match_listed_hosts(addresses, rules), f"{folder}/under-hosts"
        )
        best_rules = materialize(
            _select_longest_rules(host_matches, rules), "url-rules"
        )

    classified = join_lookup(
        parsed.withColumn("address", F.concat("host", "path")),
        best_rules,
        "address",
        "left",
    )
    page = (
        F.col("page").withField("host", F.col("host")).withField("path", F.col("path"))
    )
    page = page.withField("rule", F.col("rule")).withField(
        "verdict", F.coalesce("verdict", F.lit(default))
    )
    return classified.select(page.alias("page")).select("page.*")


def reverse_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``. The last dot keeps ``com.example.`` off ``com.examples.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules to one verdict per host and path. Rules with ``?`` or ``#`` never match and are dropped."""
    rules = rules.select(
        _lower_ascii(F.col("host")).alias("host"),
        F.expr("coalesce(path, '') AS path"),
        "verdict",
    )
    valid_rules = rules.filter(
        "host <> '' AND verdict IS NOT NULL AND NOT concat(host, path) RLIKE '[?#]'"
    )
    return valid_rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))


def _match_listed_hosts(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per address and ``listed_host`` that is its host or a parent domain."""
    key = F.concat(reverse_host(F.col("host")), F.lit("?"), "path")
    points = addresses.select(key.alias("key"), F.struct("host", "path").alias("point"))
    host_prefixes = rules.select(
        reverse_host(F.col("host")).alias("key"), F.col("host").alias("value")
    ).distinct()
    return find_matching_prefixes(points, host_prefixes).select(
        "point.*", F.explode("stack").alias("listed_host")
    )


def _select_longest_rules(host_matches: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each matched ``address``."""
    # Appending the host to the key avoids skew when many hosts share a path.
    points = host_matches.selectExpr(
        "concat(listed_host, '?', path, '#', host) AS key",
        "concat(host, path) AS point",
    )
    path_prefixes = rules.selectExpr(
        "concat(host, '?', path) AS key",
        "struct(length(host) + length(path), length(host), concat(host, path) AS rule, verdict) AS value",
    )
    matches = find_matching_prefixes(points, path_prefixes).filter("size(stack) > 0")
    best_matches = matches.groupBy("point").agg(
        F.max(F.element_at("stack", -1)).alias("best")
    )
    return best_matches.selectExpr("point AS address", "best.rule", "best.verdict")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
