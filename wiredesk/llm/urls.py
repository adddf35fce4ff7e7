"""Allow and block lists for URLs, matched by hashes of host suffixes and path prefixes with built-in functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiredesk.llm.joins import join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _HOST_AND_PATH, group
    )


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    return _ascii_lower(_url_part(url, 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("#"), path), 256)


def _digest_prefix(digest: Column | str, prefix_bytes: int) -> Column:
    return F.conv(F.substring(digest, 1, 2 * prefix_bytes), 16, 10).cast("long")


def _candidate_digests(label_counts: list[int], path_lengths: list[int]) -> Column:
    """The digests of a URL's host suffixes combined with its path prefixes, in the shapes that rules have."""
    host, path = F.col("host"), F.col("path")
    suffixes = F.array_distinct(
        F.array(*[F.substring_index(host, ".", -labels) for labels in label_counts])
    )
    lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"), lambda length: length <= F.length(path)
    )
    return F.flatten(
        F.transform(
            suffixes,
            lambda suffix: F.transform(
                lengths, lambda n: _digest(suffix, F.left(path, n))
            ),
        )
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """For every row (``page_id``, ``url``): ``page_id``, ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    A rule (``verdict``, ``host``, ``path``) fits its host and all subdomains, if the URL's path starts with the
    rule's. The longest rule wins; of equally long ones that with the longer host, and then ``block``. Without a
    fitting rule, ``rule`` is null and the verdict is ``default``. A URL that is null or lacks ``://`` has an empty
    host and path, which nothing fits. A rule's null path is empty; rules without a host or a verdict are ignored.
    Repeated rows stay repeated.

    URLs are expanded only into the numbers of labels and the path lengths that some rule has, so a long URL costs
    no more than the list allows. They meet the rules on the first ``prefix_bytes`` (1 to 7) of their SHA-256.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be between 1 and 7")
    host, path = F.col("host"), F.col("path")
    rules = rules.select(
        "verdict",
        _ascii_lower(host).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
    )
    rules = rules.filter((host != "") & F.col("verdict").isNotNull())
    label_counts, path_lengths = rules.agg(
        F.collect_set(F.size(F.split(host, r"\."))), F.collect_set(F.length(path))
    ).first()
    by_precedence = F.struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        "verdict",
    )
    listed = (
        rules.groupBy(_digest(host, path).alias("digest"))
        .agg(F.max(by_precedence).alias("rule"))
        .groupBy(_digest_prefix("digest", prefix_bytes).alias("prefix"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("digest", "rule"))).alias(
                "rules"
            )
        )
    )

    expressions = (
        pages.select(
            "page_id",
            extract_host(F.col("url")).alias("host"),
            path_of(F.col("url")).alias("path"),
        )
        .select(
            "*",
            F.posexplode_outer(_candidate_digests(label_counts, path_lengths)).alias(
                "nth", "digest"
            ),
        )
        .withColumn("prefix", _digest_prefix("digest", prefix_bytes))
    )
    judged = (
        join_lookup(
            expressions,
            listed,
            "prefix",
            "left",
            payload_bytes=160 * F.size("rules"),
            spread_by="page_id",
        )
        .groupBy("page_id", "host", "path")
        .agg(
            F.max(F.try_element_at("rules", F.col("digest"))).alias("best"),
            F.count_if(F.coalesce("nth", F.lit(0)) == 0).alias("copies"),
        )
    )
    host_length = F.col("best.host_length")
    rule = F.concat(
        F.right(host, host_length), F.left(path, F.col("best.length") - host_length)
    )
    return judged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("best").isNotNull(), rule).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
