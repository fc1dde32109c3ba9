"""Allowing and blocking URLs by host and path rules and by a list of URLs.

A blocked Bloom filter of the listed URLs, whose size is bounded whatever the length of the
list, sorts out almost all URLs that are not listed; only the rest is joined with the list
itself, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topup.llm.contamination import LOWER, UPPER

# Verdict of each rule. A rule fits its host and all subdomains of it where the URL's path
# starts with the rule's; the longest rule that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
         "org/fr/": "allow"}

# Listed URLs for each 64-bit block of the filter, and the most blocks it may have (16 MB).
URLS_PER_BLOCK = 5
MOST_BLOCKS = 1 << 20

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host (A-Z in lower case) and path; both are empty without a ``://``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    return (pages.withColumn("host", F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER))
            .withColumn("path", F.regexp_extract(url, PARTS, 2)))


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, fragment, tracking parameters and closing slash,
    with its host in lower case; null if it has no host."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_replace(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER),
                            r"^www\.", "")
    path = F.regexp_replace(F.regexp_extract(url, PARTS, 2), "/+$", "")
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_|ref=|fbclid=|gclid=)"))), "&")
    return F.when(host != "", F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept))
                                       .otherwise("")))


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits host and path, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & \
            F.col("path").startswith(slash + path)
        found = F.when(fits, rule).otherwise(found)
    return found


# Four of a block's 64 bits, chosen by a second hash of the URL.
BITS = " | ".join(f"shiftleft(1L, cast(shiftright(xxhash64(canonical, 1), {k}) & 63 as int))"
                  for k in (0, 6, 12, 18))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Per page: page_id, host, path, rule and verdict.

    The rule that fits decides; without one, URLs whose canonical form is that of a listed
    ``url`` are blocked and all others allowed. Null and malformed URLs are allowed, rows
    that repeat are judged each, and repeated or malformed listed URLs do not matter.
    """
    rules = RULES if rules is None else rules
    listed = listed.select(canonical_url(F.col("url")).alias("canonical")).where(
        "canonical is not null").distinct()
    blocks = 1 << max(listed.count() // URLS_PER_BLOCK, 1).bit_length()
    blocks = min(blocks, MOST_BLOCKS)
    block, bits = F.expr(f"pmod(xxhash64(canonical), {blocks})"), F.expr(BITS)
    bloom = listed.groupBy(block.alias("block")).agg(F.bit_or(bits).alias("held"))
    judged = (with_host_and_path(pages.select("page_id", "url"))
              .withColumn("rule", longest_rule(rules))
              .withColumn("canonical", F.when(F.col("rule").isNull(), canonical_url(F.col("url"))))
              .withColumn("block", block)
              .join(F.broadcast(bloom), "block", "left")
              .withColumn("possible", F.coalesce(
                  F.col("canonical").isNotNull() & (F.col("held").bitwiseAND(bits) == bits),
                  F.lit(False))))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    passed = judged.where("not possible").withColumn(
        "verdict", F.coalesce(by_rule, F.lit("allow")))
    # Filter hits have no rule: the list alone decides.
    checked = judged.where("possible").join(
        listed.withColumn("verdict", F.lit("block")), "canonical", "left").withColumn(
        "verdict", F.coalesce("verdict", F.lit("allow")))
    columns = ["page_id", "host", "path", "rule", "verdict"]
    return passed.select(columns).unionByName(checked.select(columns))
