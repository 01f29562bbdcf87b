"""Identity resolution: group users linked by shared session ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clickmart.functions.ratios import money_sum
from clickmart.operators.components import connected_components
from clickmart.operators.joins import lookup_join
from clickmart.sources.scratch import materialize


def linked_user_groups(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Return users transitively linked by shared session ids, with their group's metrics.

    Each user of a session is linked only to its owner (the minimum user id), avoiding pairwise
    edges. A group's sessions are also counted through their owners, so each counts once.
    """
    session_users = events.select(
        "session_id", col("user_pseudo_id").alias("customer_id")
    ).dropna()
    sessions = materialize(
        session_users.groupBy("session_id").agg(
            F.min("customer_id").alias("owner"),
            (F.min("customer_id") != F.max("customer_id")).alias("is_shared"),
        )
    )
    edges = (
        lookup_join(session_users, sessions.filter("is_shared"), ["session_id"])
        .filter(col("customer_id") != col("owner"))
        .select(col("owner").alias("a"), col("customer_id").alias("b"))
        .distinct()
    )
    session_counts = sessions.groupBy(col("owner").alias("customer_id")).agg(
        count("*").alias("owned")
    )
    members = materialize(
        connected_components(edges)
        .withColumnRenamed("node", "customer_id")
        .join(customers.select("customer_id", "lifetime_value"), "customer_id", "left")
        .join(session_counts, "customer_id", "left")
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_users"),
        F.sum("owned").alias("group_sessions"),
        money_sum("lifetime_value").alias("group_value"),
    )
    user_components = members.select("customer_id", "component")
    return lookup_join(user_components, groups, ["component"]).drop("component")
