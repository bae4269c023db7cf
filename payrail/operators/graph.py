"""Connected components, and the user <-> payer-handle groups built on them.

Wallet users are linked when they pay through the same payer handle, directly or
through other users.  ``components`` alternates two rewrites of the edge list
until nothing changes, which takes a number of passes logarithmic in the size of
the largest component:

* large star: every node links its larger neighbours to its smallest neighbour;
* small star: every node links itself and its smaller neighbours to the smallest.

What remains is one star per component around its smallest node.  The minimum
per node is a grouped ``min`` with map-side partial aggregation, and it is
written out before the join, so that adaptive execution can split the edges of a
node that very many others point to.

Payer graph ids put users before handles (prefix 0 and 1), so the smallest node
of a component is its smallest userId in binary order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.functions.money import exact_amount, other_amount, whole_amount
from payrail.operators.materialize import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """``edges`` are (src, dst) with src > dst; so are the returned ones."""
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    # A node that is its own minimum keeps its edges, so it needs no entry here.
    smallest = materialize(both.groupBy("src").agg(F.min("dst").alias("_min"))
                           .where(F.col("_min") < F.col("src")))
    return (both.where(F.col("dst") > F.col("src")).join(smallest, "src", "left")
            .select(F.col("dst").alias("src"), F.coalesce("_min", "src").alias("dst"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("src").agg(F.min("dst").alias("_min"))
    moved = (edges.join(smallest, "src").where(F.col("dst") != F.col("_min"))
             .select(F.col("dst").alias("src"), F.col("_min").alias("dst")))
    return smallest.select("src", F.col("_min").alias("dst")).unionByName(moved).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a pass changed anything."""
    return tuple(edges.agg(F.count(F.lit(1)),
                           F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for an undirected edge list (src, dst).

    ``label`` is the smallest node of the component.  Nodes may be of any ordered
    type.  Edges with a null end are ignored; a node linked only to itself is its
    own component.
    """
    edges = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    links = materialize(edges.select(F.greatest("src", "dst").alias("src"),
                                     F.least("src", "dst").alias("dst")).distinct())
    nodes = links.select(F.col("dst").alias("node"))
    stars = links.where(F.col("src") != F.col("dst"))
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        stars = materialize(_small_star(materialize(_large_star(stars))))
    return (stars.select(F.col("src").alias("node"), F.col("dst").alias("label"))
            .unionByName(nodes.join(stars, F.col("node") == F.col("src"), "left_anti").distinct()
                         .select("node", F.col("node").alias("label"))))


def linked_payer_groups(wallet_valid: DataFrame) -> DataFrame:
    """userId, groupId (smallest userId of its group), groupUsers, groupHandles."""
    links = (wallet_valid.where(F.col("userId").isNotNull() & F.col("paymentReference").isNotNull())
             .select(F.concat(F.lit("0"), F.col("userId")).alias("src"),
                     F.concat(F.lit("1"), F.col("paymentReference")).alias("dst"))
             .distinct())
    labels = components(links)
    sized = labels.groupBy("label").agg(
        F.count(F.when(F.col("node").startswith("0"), 1)).alias("groupUsers"),
        F.count(F.when(F.col("node").startswith("1"), 1)).alias("groupHandles"))
    users = labels.where(F.col("node").startswith("0"))
    return (users.join(sized, "label")
            .select(F.expr("substring(node, 2)").alias("userId"),
                    F.expr("substring(label, 2)").alias("groupId"),
                    "groupUsers", "groupHandles"))


def payer_group_spend(groups: DataFrame, wallet_accepted: DataFrame) -> DataFrame:
    """Accepted wallet spend per linked payer group.

    Spend is first summed per user (partial aggregation absorbs hot users), then
    joined to the user -> group table, which has one row per user.
    """
    per_user = wallet_accepted.groupBy("userId").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(exact_amount(F.col("amount"))).alias("_amt"),
        F.sum(other_amount(F.col("amount"))).alias("_other"))
    joined = groups.join(per_user, "userId", "left")
    return joined.groupBy("groupId").agg(
        F.first("groupUsers").alias("groupUsers"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("txCount"),
        F.coalesce(whole_amount(F.sum("_amt"), F.sum("_other")), F.lit(0.0)).alias("totalAmount"))
