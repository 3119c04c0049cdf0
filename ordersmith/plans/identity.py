"""A single customer view: which customer ids belong to one person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components


def identity_groups(contacts: DataFrame) -> DataFrame:
    """(customer_id, group_id, group_size) for every customer id of ``contacts``
    (customer_id, email; any number of rows each).

    Ids that have ever had an email in common are in one group, as are ids linked
    through others, however long the chain. Emails are compared without outer
    spaces and in lower case; null and empty ones link nobody. A group is named
    after its least id.
    """
    seen = contacts.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.lower(F.trim("email")).alias("email")
    ).distinct()
    named = seen.where("email <> ''")
    # Every id is linked to the least one of its email: one link per id, however
    # many share a mailbox.
    least = named.groupBy("email").agg(F.min("customer_id").alias("b"))
    links = named.join(least, "email").select(F.col("customer_id").alias("a"), "b")
    roots = connected_components(links).withColumnRenamed("node", "customer_id")
    ids = seen.select("customer_id").distinct()
    grouped = ids.join(roots, "customer_id", "left").select("customer_id", F.coalesce("root", "customer_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_id").select("customer_id", "group_id", "group_size")
