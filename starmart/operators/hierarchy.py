"""Transitive closure of a parent pointer (who reports to whom), breadth first.

Each round joins the current frontier of (node, ancestor, depth, path) rows
with the parent edges, so round k finds every ancestor k steps up. A chain
stops at a null parent, at a parent that is not a known node, and at a
parent already on the chain (cycles, self-loops). The number of rounds is the
longest chain, not the number of nodes; each round's frontier is checkpointed,
so plans stay short. The path array holds only the ids of one chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import MONEY_SUM
from starmart.session import shared_dir


def ancestor_closure(edges: DataFrame, node: str, parent: str) -> DataFrame:
    """All (node, ancestor, depth) pairs reachable by following ``parent``.

    ``edges`` has one row per node with its parent (nullable). Parents that
    are not nodes end a chain and are not output; an ancestor equal to the
    node itself or to any node already on the chain ends it as well.

    The parent links and each round's frontier are stored with a reliable
    checkpoint, so a round reads the previous one instead of recomputing the
    whole chain, and the emptiness test costs one scan of a small table.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    links = (
        edges.where(F.col(parent).isNotNull())
        .select(F.col(node).alias("__from"), F.col(parent).alias("__to"))
        .join(edges.select(F.col(node).alias("__to")), "__to", "left_semi")
        .checkpoint(eager=True)
    )
    frontier = links.select(
        F.col("__from").alias("employeeId"),
        F.col("__to").alias("managerId"),
        F.lit(1).cast("bigint").alias("depth"),
        F.array(F.col("__from")).alias("path"),
    ).where(F.col("managerId") != F.col("employeeId")).checkpoint(eager=True)
    rounds = []
    # Every chain ends (null or unknown parent, or a repeated node), so the
    # frontier empties after at most as many rounds as the longest chain.
    while not frontier.isEmpty():
        rounds.append(frontier.select("employeeId", "managerId", "depth"))
        frontier = (
            frontier.join(links, F.col("managerId") == F.col("__from"))
            .select(
                "employeeId",
                F.col("__to").alias("managerId"),
                (F.col("depth") + 1).alias("depth"),
                F.array_append(F.col("path"), F.col("managerId")).alias("path"),
            )
            .where(~F.array_contains(F.col("path"), F.col("managerId")))
            .checkpoint(eager=True)
        )
    if not rounds:
        return frontier.select("employeeId", "managerId", "depth")
    found = rounds[0]
    for part in rounds[1:]:
        found = found.unionByName(part)
    return found


def reporting_chain(employee: DataFrame) -> DataFrame:
    """Every manager above each employee, with the number of steps up."""
    return ancestor_closure(employee.select("EmployeeId", "ReportsTo"), "EmployeeId", "ReportsTo")


def team_revenue(employee: DataFrame, chain: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue of each employee's own customers and of their whole team below them."""
    direct = fact.where(F.col("employeeId").isNotNull()).groupBy("employeeId").agg(
        F.sum("Total").alias("direct"), F.count(F.lit(1)).alias("n"))
    members = (
        employee.select(F.col("EmployeeId").alias("managerId"),
                        F.col("EmployeeId").alias("employeeId"))
        .unionByName(chain.select("managerId", "employeeId"))
    )
    team = (
        members.join(direct, "employeeId", "left")
        .groupBy("managerId")
        .agg(F.count(F.lit(1)).cast("bigint").alias("team_size"),
             F.sum("direct").cast(MONEY_SUM).alias("team_revenue"))
    )
    return (
        team.join(direct.select(F.col("employeeId").alias("managerId"), "direct"),
                  "managerId", "left")
        .select(F.col("managerId").alias("employeeId"), "team_size",
                F.col("direct").cast(MONEY_SUM).alias("direct_revenue"), "team_revenue")
    )
