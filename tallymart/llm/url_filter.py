"""Rule-based URL allow/block filtering, backed by a memory-mapped sorted digest array.

A rule has a `host`, a `path` and a `verdict`. It matches URLs on that host or any subdomain whose
path starts with the rule's path. The index has one entry per rule, plus one per rule host listing
the lengths of that host's rule paths. A URL therefore costs one probe per label of its host, plus
one per path length found, and the pages are never shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm import urls
from tallymart.llm.digest_index import DigestIndex, build_index, estimate_index_bytes
from tallymart.operators.joins import skew_safe_join
from tallymart.sources.scratch import discard, stage, stage_with_cleanup

ALLOW, BLOCK = "allow", "block"
# Every executor stores the index on local disk. This limit fits about twenty million rules.
MAX_INDEX_BYTES = 2 << 30

# Delimits host and path in a key; neither can contain this character.
_SEPARATOR = "#"
# Sentinel key that cannot collide with a host. Its value is the length of the longest rule host.
_MAX_HOST_LENGTH_KEY = "?"


def _build_index_entries(rules: DataFrame) -> DataFrame:
    verdict = F.col("verdict")
    verdict_error = F.raise_error(
        F.concat(F.lit("A verdict must be allow or block, not "), verdict)
    )
    deduplicated = stage(
        rules.dropna(subset=["host", "verdict"])
        .fillna("", "path")
        .groupBy(urls.lower_ascii("host").alias("host"), "path")
        .agg(
            F.max(
                F.when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(verdict_error)
            ).alias("value")
        )
    )
    path_lengths = F.concat_ws(
        " ", F.collect_set(F.octet_length("path").cast("string"))
    )
    max_host_length = F.coalesce(F.max(F.octet_length("host")), F.lit(0)).cast("string")
    return (
        deduplicated.select(
            F.concat_ws(_SEPARATOR, "host", "path").alias("key"), "value"
        )
        .union(deduplicated.groupBy("host").agg(path_lengths))
        .union(deduplicated.agg(F.lit(_MAX_HOST_LENGTH_KEY), max_host_length))
    )


def index_rules(
    rules: DataFrame, max_bytes: int = MAX_INDEX_BYTES, digest_bits: int = 64
) -> DigestIndex | DataFrame:
    """Build a rule index that can be reused across calls to `apply_rules`.

    Rules without a valid host or a verdict are ignored, a null path matches every path, and block
    takes precedence when verdicts conflict. An index larger than `max_bytes` is not distributed to
    the executors: its entries remain a DataFrame, which `apply_rules` joins with identical results.
    """
    valid_rules = rules.filter(~F.col("host").rlike("[/?#]"))
    entries = stage_with_cleanup(
        rules.sparkSession, lambda: _build_index_entries(valid_rules)
    )
    size_bytes = estimate_index_bytes(entries)
    if size_bytes > max_bytes:
        return entries
    index = build_index(entries, size_bytes, digest_bits)
    discard(entries)
    return index


def _domain_suffixes(host: bytes, max_length: int) -> Iterator[bytes]:
    """Yield the host and its parent domains, skipping those longer than the longest rule host."""
    if len(host) <= max_length:
        yield host
    suffix = host[-max_length - 1 :]
    while b"." in suffix:
        suffix = suffix.partition(b".")[2]
        yield suffix


def _find_longest_matches(
    hosts: list[bytes], paths: list[bytes], index: DigestIndex
) -> Iterator[tuple]:
    separator = _SEPARATOR.encode()
    (max_host_length,) = map(int, index.probe([_MAX_HOST_LENGTH_KEY.encode()]).values())
    domains = {
        host: list(_domain_suffixes(host, max_host_length)) for host in set(hosts)
    }
    host_entries = index.probe(
        list({domain for suffixes in domains.values() for domain in suffixes})
    )
    path_lengths = {
        domain: list(map(int, value.split())) for domain, value in host_entries.items()
    }
    candidate_keys = [
        [
            domain + separator + path[:length]
            for domain in domains[host]
            for length in path_lengths.get(domain, ())
            if length <= len(path)
        ]
        for host, path in zip(hosts, paths)
    ]
    verdicts = index.probe(list({key for keys in candidate_keys for key in keys}))
    for keys in candidate_keys:
        matches = (key.decode() for key in keys if key in verdicts)
        longest = max(matches, key=len, default=None)
        yield (
            (longest.replace(_SEPARATOR, "", 1), verdicts[longest.encode()])
            if longest
            else (None, None)
        )


def _match_rule(host: Column, path: Column, index: DigestIndex) -> Column:
    @F.arrow_udf("struct<rule: string, verdict: string>")
    def probe_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = list(
            _find_longest_matches(hosts.to_pylist(), paths.to_pylist(), index)
        )
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    return probe_rules(host.cast("binary"), path.cast("binary"))


def _match_rules_by_join(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the same struct as `_match_rule` in a `rule` column, using joins for the two lookups."""
    join_keys = ["host", "path"]
    num_labels = F.size(F.split("host", r"\."))
    max_host_length = int(
        entries.filter(F.col("key") == _MAX_HOST_LENGTH_KEY).first()["value"]
    )
    label_counts = F.explode(
        F.sequence(F.lit(1), F.least(num_labels, F.lit(max_host_length + 1)))
    )
    domains = pages.select(join_keys).distinct().withColumn("labels", label_counts)
    domains = domains.withColumn("key", F.expr("substring_index(host, '.', -labels)"))
    prefixes = (
        skew_safe_join(stage(domains), entries, ["key"])
        .select(
            *join_keys,
            "labels",
            "key",
            F.explode(F.split("value", " ")).alias("length")
        )
        .withColumn("prefix", F.expr("string(substr(binary(path), 1, int(length)))"))
        .withColumn("rule", F.concat("key", "prefix"))
        .withColumn("key", F.concat_ws(_SEPARATOR, "key", "prefix"))
    )
    rule_match = F.struct("rule", F.col("value").alias("verdict"))
    longest_match = F.max_by(rule_match, F.struct(F.length("rule"), "labels")).alias(
        "ruling"
    )
    matches = stage(
        skew_safe_join(prefixes, entries, ["key"]).groupBy(join_keys).agg(longest_match)
    )
    joined = skew_safe_join(
        pages.select(*join_keys, F.struct("*").alias("row")), matches, join_keys, "left"
    )
    return joined.withColumn(
        "row", F.col("row").withField("rule", F.col("ruling"))
    ).select("row.*")


def apply_rules(
    pages: DataFrame,
    index: DigestIndex | DataFrame,
    url: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` columns, replacing any with the same names.

    `rule` is the longest matching rule, as its host and path concatenated; ties are broken by the
    longer host. If no rule matches, as for a null or malformed URL, `rule` is null and the verdict
    is `default`. URLs may be of any length. All rows are preserved, including duplicates, and an
    empty input produces no rows.
    """
    parsed = pages.withColumns({"host": urls.host(url), "path": urls.path(url)})
    if isinstance(index, DigestIndex):
        with_rule = parsed.withColumn(
            "rule", _match_rule(F.col("host"), F.col("path"), index)
        )
    else:
        with_rule = _match_rules_by_join(parsed, index)
    verdict = F.coalesce(F.col("rule")["verdict"], F.lit(default))
    return with_rule.withColumns({"rule": F.col("rule")["rule"], "verdict": verdict})
