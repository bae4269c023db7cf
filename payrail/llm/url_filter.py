"""Judge page addresses by one table of patterns: host rules and signs of spam.

A host rule names a host and the start of a path; it fits the host and all its
subdomains, and the longest fitting rule decides.  Addresses without a fitting rule are
blocked when a spam pattern matches.  Both kinds are regular expressions over the host,
in lower case, and the path.

Every pattern is indexed by the rarest of the words that it needs.  The words of an
address fetch the few patterns to try, and only those run.  The index has one row for
each pattern, so it is sent to all tasks; addresses are not shuffled to find theirs.

Cases: a null address, or one without ``://``, has an empty host and path; nothing
fits it, and it is allowed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.llm.common import stage
from payrail.operators.materialize import broadcast_if_small

#: Words that give a spam host away.
HOST_WORDS = ["adult", "casino", "doubleclick", "escort", "poker", "porn", "viagra", "xxx"]
#: Words that do so one after the other, in the host or the path.
PHRASES = ["ads track", "buy followers", "cheap meds", "cheap pills", "free bets", "free spins", "payday loan",
           "payday loans", "spam farm"]
#: Pattern, and words that every address it matches holds.
SPAM_PATTERNS = ([(rf"(?i)^[^/]*\b{word}\b", [word]) for word in HOST_WORDS]
                 + [(r"(?i)\b{}\W{}\b".format(*phrase.split()), phrase.split()) for phrase in PHRASES])


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    return lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _words(address: Column) -> Column:
    return F.array_distinct(F.split(lower_ascii(address), "[^a-z0-9]+"))


def compiled(spark: SparkSession, rules: list[tuple[str, str]], spam: list[tuple[str, list[str]]]) -> DataFrame:
    """pattern, words, verdict and rule (null for spam) of all patterns."""
    hosts = [(rf"^([^/]*\.)?\Q{rule}\E", re.findall("[a-z0-9]+", rule.lower()), verdict, rule) for verdict, rule in rules]
    return spark.createDataFrame(hosts + [(pattern, words, "block", None) for pattern, words in spam],
                                 "pattern string, words array<string>, verdict string, rule string")


def pattern_index(addresses: DataFrame, patterns: DataFrame) -> DataFrame:
    """The patterns, each with the ``word`` it needs that is rarest in these addresses."""
    needed = patterns.select("*", F.explode("words").alias("word"))
    seen = (addresses.select(F.explode(_words(F.col("_address"))).alias("word"))
            .join(broadcast_if_small(needed.select("word").distinct()), "word").groupBy("word").count())
    rarest = F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word"))
    return needed.join(seen, "word", "left").groupBy("pattern", "verdict", "rule").agg(rarest.alias("word"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], patterns: list[tuple[str, list[str]]] = SPAM_PATTERNS,
               key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, host, path, rule (null when none fits) and verdict for every page.

    ``rules`` are (allow or block, host/path).
    """
    host, path = (F.coalesce(part, F.lit("")) for part in host_and_path(F.col(url)))
    read = pages.select(key, host.alias("_host"), path.alias("_path")).withColumn("_address", F.concat("_host", "_path"))
    index = broadcast_if_small(pattern_index(read, compiled(pages.sparkSession, rules, patterns)))
    # Any rule weighs more than spam patterns, which have no length.
    weight = F.struct(F.coalesce(F.length("rule"), F.lit(0)), "rule")
    matched = stage(read.select(key, "_address", F.explode(_words(F.col("_address"))).alias("word")).join(index, "word")
                    .where(F.expr("_address rlike pattern"))
                    .groupBy(key).agg(F.max_by(F.struct("rule", "verdict"), weight).alias("_best")), "fitting-patterns")
    return read.join(matched, key, "left").select(
        key, F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit("allow")).alias("verdict"))
