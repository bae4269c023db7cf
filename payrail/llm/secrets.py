"""Find credentials in texts, and tell live ones from copied examples.

Three patterns always count: assignments to a secret-like name, cloud access keys
and long hexadecimal runs.  Other long runs of letters and digits are candidates
only.  Every value is hashed and its holders are counted over the whole corpus: a
value that many owners or many documents hold is an example, a checksum or a licence
number, while one that one or two owners use in a few places looks like a live credential
and is added.

Positions come from the text between the matches: ``split`` and
``regexp_extract_all`` with one pattern give gaps and matches in turn, and a running
sum of their lengths gives the starts, in characters.

Cases: a null text is empty; a null owner is an owner of its own; a candidate that
overlaps one of the three patterns is not listed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrail.llm.common import stage

#: Kind, pattern, group that holds the value, least length of the value.
KINDS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
    ("opaque", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}", 0, 24),
]
BASE = [kind for kind, *_ in KINDS[:3]]
#: A text without any of these has no match of any kind.
ANY = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA|(?<![0-9a-f])[0-9a-f]{16}"""
       r"""|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24}""")


def _matches(text: Column, order: int, pattern: str, group: int) -> Column:
    """One struct for each match: kind number, the gap before it, the match, its value."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"), value.alias("value"))
    return F.transform(F.filter(zipped, lambda m: m["hit"].isNotNull()), lambda m, i: F.struct(
        F.lit(order).alias("kind"), i.alias("number"), F.length(m["gap"]).alias("gap"),
        F.length(m["hit"]).alias("length"), m["value"].alias("value")))


def candidates(docs: DataFrame, key: str, owner: str) -> DataFrame:
    """All matches that are long enough: ``key``, owner, kind, start, end, value hash."""
    every = F.concat(*[_matches(F.col("text"), order, pattern, group)
                       for order, (_, pattern, group, _) in enumerate(KINDS)])
    rows = (docs.select(key, F.col(owner).alias("_owner"), "text").where(F.col("text").rlike(ANY))
            .select(key, "_owner", F.inline(every)))
    before = Window.partitionBy(key, "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(before)
    least = F.element_at(F.array(*[F.lit(n) for *_, n in KINDS]), F.col("kind") + 1)
    mixed = (F.col("kind") < len(BASE)) | (F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]"))
    return (rows.withColumn("end", end).where((F.length("value") >= least) & mixed)
            .select(key, "_owner", "kind", (F.col("end") - F.col("length")).alias("start"), "end",
                    F.xxhash64("value").alias("value")))


def ownership(found: DataFrame, key: str) -> DataFrame:
    """In how many documents and with how many owners each value occurs."""
    return (found.groupBy("value", "_owner", key).agg(F.lit(1).alias("_one"))
            .groupBy("value", "_owner").agg(F.count(F.lit(1)).alias("_docs"))
            .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("_docs").alias("documents")))


def find_secrets(docs: DataFrame, key: str = "doc_id", owner: str = "source", max_owners: int = 2,
                 max_documents: int = 6) -> DataFrame:
    """``key`` and ``found`` for every document: its credentials in text order, as
    structs of start, kind (number in ``KINDS``), end, owners, documents and live."""
    matched = stage(candidates(docs, key, owner), "secret-candidates")
    known = matched.join(stage(ownership(matched, key), "secret-owners"), "value")
    near = Window.partitionBy(key).orderBy("start", "kind")
    base = F.col("kind") < len(BASE)
    overlaps = (F.coalesce(F.max(F.when(base, F.col("end"))).over(near), F.lit(0)) > F.col("start")) | F.coalesce(
        F.min(F.when(base, F.col("start"))).over(near.rowsBetween(1, Window.unboundedFollowing)) < F.col("end"), F.lit(False))
    live = (F.col("owners") <= max_owners) & (F.col("documents") <= max_documents)
    listed = (known.withColumn("live", live).withColumn("_overlaps", overlaps)
              .where(base | (F.col("live") & ~F.col("_overlaps")))
              .groupBy(key).agg(F.sort_array(F.collect_list(
                  F.struct("start", "kind", "end", "owners", "documents", "live"))).alias("found")))
    return docs.select(key).join(listed, key, "left").select(key, F.coalesce("found", F.array()).alias("found"))


def span_text(found: Column, kinds: int = len(KINDS)) -> Column:
    """kind:start:end of the first ``kinds`` kinds, comma-joined."""
    names = F.array(*[F.lit(kind) for kind, *_ in KINDS])
    return F.array_join(F.transform(F.filter(found, lambda m: m["kind"] < kinds), lambda m: F.concat_ws(
        ":", F.get(names, m["kind"]), m["start"], m["end"])), ",")
