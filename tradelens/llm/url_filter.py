"""URL filtering by rules for hosts and paths, and by a list of blocked URLs.

The list may be larger than the pages.  A blocked Bloom filter of it, a small table in which each URL
sets bits of a single block, lets most pages pass without a shuffle.  Possible hits go to an exact
join with the list, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.stored import stored

#: A block has four 64-bit words and serves so many URLs.  Of a list with more than BLOCKS * BLOCK_URLS, four million, the
#: filter stays at 16 MB and lets more pages pass to the exact join.
WORDS, BLOCK_URLS, BLOCKS = 4, 8, 1 << 19
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The part after ``://`` up to the path, query or fragment, in small letters; empty if there is none."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """The part after the host up to the query or fragment; empty if there is none."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def canonical_url(url: Column) -> Column:
    """Host, path and query without what doesn't change the page: scheme, ``www.``, last slash, fragment, tracking."""
    query = F.regexp_replace(F.regexp_extract(_after_scheme(url), "\\?([^#]*)", 1), "(^|&)(utm_[^=&]*|ref)=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    page = F.concat(F.regexp_replace(url_host(url), "^www\\.", ""), F.regexp_replace(url_path(url), "/+$", ""))
    return F.when(query == "", page).otherwise(F.concat(page, F.lit("?"), query))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), key), F.lit(blocks)).cast("int")


def _bits(key: Column, word: int) -> Column:
    """The two bits that a URL sets in a word of its block."""
    code = F.xxhash64(F.lit("bits"), key)
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(
        code, 12 * word + 6 * k).bitwiseAND(63).cast("int")) for k in range(2)])


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter of the column ``key``: one row for each of its ``blocks`` that has a bit set."""
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(
        *[F.bit_or(_bits(F.col("key"), w)).alias(f"word{w}") for w in range(WORDS)])


def judge_urls(pages: DataFrame, rules: Mapping[str, str], listed: DataFrame) -> DataFrame:
    """Allow or block every page by its URL.

    ``pages`` needs ``page_id`` and ``url``.  ``rules`` maps a host and path prefix such as ``example.com/news/`` to
    ``allow`` or ``block``; a rule covers the host and its subdomains, and the longest one that fits decides.
    Where none fits, a page is blocked if ``listed`` (column ``url``) has its canonical URL.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null where none fits) and ``verdict``, one row for each row of
    ``pages``.  A URL that is null or has no ``://`` has an empty host and path, fits no rule and is allowed;
    such entries of the list, and repeated ones, count for nothing.  Other columns are ignored.
    """
    keys = stored(listed.select(canonical_url(F.col("url")).alias("key")).where("key <> ''").distinct(), "listed_urls")
    blocks = min(1 + keys.count() // BLOCK_URLS, BLOCKS)
    host, path = F.col("host"), F.col("path")
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for prefix in sorted(rules, key=len):
        domain, _, start = prefix.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, prefix).otherwise(rule), F.when(fits, rules[prefix]).otherwise(verdict)
    judged = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                           canonical_url(F.col("url")).alias("key"))
              .select("page_id", "host", "path", rule.alias("rule"), verdict.alias("ruled"), "key"))
    columns = ["page_id", "host", "path", "rule"]
    # The filter has BLOCKS rows at most, so it may go to every executor.
    looked_up = judged.join(F.broadcast(bloom_blocks(keys, blocks)), _block(F.col("key"), blocks) == F.col("block"), "left")
    possible = F.col("ruled").isNull() & F.coalesce(reduce(Column.__and__, [
        F.col(f"word{w}").bitwiseAND(_bits(F.col("key"), w)) == _bits(F.col("key"), w) for w in range(WORDS)]), F.lit(False))
    passed = looked_up.where(~possible).select(*columns, F.coalesce("ruled", F.lit("allow")).alias("verdict"))
    checked = (looked_up.where(possible).select(*columns, "key").join(keys.withColumn("hit", F.lit(True)), "key", "left")
               .select(*columns, F.when(F.col("hit"), "block").otherwise("allow").alias("verdict")))
    return passed.unionByName(checked)
