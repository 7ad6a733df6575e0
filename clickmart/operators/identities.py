"""Which sessions, user ids and e-mails belong to the same person.

The device feed names up to three identifiers per row.  Those of one row belong
together, and so do all that a chain of rows links.  An identifier is a node
``<rank><value>``, ranked so that the smallest node of a person is the one the
person is named after: a user id before an e-mail before a session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.config import ensure_checkpoint_dir

# In order of preference for a person's name.
KINDS = ("user_domain_id", "user_custom_id", "click_id")


def shared_rows(devices: DataFrame) -> DataFrame:
    """Links ``(a, b)`` from the first identifier of each device row to all of
    the row's identifiers, itself included, so that none is lost."""
    named = [F.when(F.col(kind) != "", F.concat(F.lit(str(rank)), kind)) for rank, kind in enumerate(KINDS)]
    nodes = devices.select(*KINDS).distinct().select(F.array_compact(F.array(*named)).alias("nodes"))
    return nodes.select(F.get("nodes", F.lit(0)).alias("a"), F.explode("nodes").alias("b")).distinct()


def smallest_linked(links: DataFrame) -> DataFrame:
    """``(node, parent)`` for every node of ``links``, where the parent is the
    smallest node that a chain of links reaches.

    Each round, a node and its parent take the smallest grandparent found among
    the node's neighbours, and every node moves up to its own grandparent.  Long
    chains thus close in about the logarithm of their length.  Only minima are
    shuffled, combined in the tasks before, so a node with very many links is
    never gathered.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    parents = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent")).checkpoint()
    while True:
        upper = parents.select(F.col("node").alias("parent"), F.col("parent").alias("up"))
        above = parents.join(upper, "parent")
        near = (
            ends.join(above.select(F.col("node").alias("b"), "up"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("up").alias("up"))
        )
        moves = (
            above.select("node", F.col("up").alias("parent"))
            .unionByName(near.select("node", F.col("up").alias("parent")))
            .unionByName(near.join(parents, "node").select(F.col("parent").alias("node"), F.col("up").alias("parent")))
        )
        moved = moves.groupBy("node").agg(F.min("parent").alias("parent")).checkpoint()
        if moved.join(parents, ["node", "parent"], "left_anti").isEmpty():
            return moved
        parents = moved


def user_identities(devices: DataFrame) -> DataFrame:
    """One row per identifier with the person it belongs to and how many
    sessions that person has."""
    people = smallest_linked(shared_rows(devices))
    rank = F.substring("node", 1, 1).cast("int")
    sessions = people.groupBy("parent").agg(F.count_if(rank == KINDS.index("click_id")).alias("sessions"))
    return people.join(sessions, "parent").select(
        F.get(F.array(*[F.lit(kind) for kind in KINDS]), rank).alias("kind"),
        F.expr("substring(node, 2)").alias("value"),
        F.expr("substring(parent, 2)").alias("person_id"),
        "sessions",
    )
