"""Identity resolution: find client ids that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.operators.components import connected_components
from weirlake.operators.similarity import find_similar_pairs
from weirlake.operators.skew import find_hot_keys, lookup_join, salted_join
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import materialize, materialize_as_parquet

# Emails under this reserved top-level domain are placeholders shared by unrelated people.
PLACEHOLDER_SUFFIX = ".invalid"


def find_identity_clusters(processed: DataFrame) -> DataFrame:
    """Assign each client to a cluster of clients linked directly or transitively by shared emails."""
    email = F.col("email")
    usable_email = F.when((email != "") & ~email.endswith(PLACEHOLDER_SUFFIX), email)
    client_emails = materialize(
        processed.select("client_id", usable_email.alias("email")).distinct()
    )
    addresses = client_emails.filter(email.isNotNull())
    # Linking clients that share an email to their lowest client id connects them with one edge each.
    email_stats = addresses.groupBy("email").agg(
        F.min("client_id").alias("first_user"), F.count("*").alias("users")
    )
    edges = lookup_join(
        addresses,
        email_stats.filter(F.col("users") > 1),
        find_hot_keys(addresses, "email"),
        "inner",
    )
    components = connected_components(
        edges.select(F.col("client_id").alias("a"), F.col("first_user").alias("b"))
    )

    # Each email belongs to one cluster, so attributing it to its lowest client id counts it exactly once.
    email_counts = email_stats.select(
        F.col("first_user").alias("client_id"), F.lit(1).alias("emails")
    )
    clients = (
        client_emails.select("client_id", F.lit(0).alias("emails"))
        .unionByName(email_counts)
        .unionByName(
            components.withColumnRenamed("node", "client_id"), allowMissingColumns=True
        )
        .groupBy("client_id")
        .agg(
            F.sum("emails").alias("emails"),
            F.coalesce(F.max("component"), "client_id").alias("component"),
        )
    )
    members = materialize(clients)
    clusters = members.groupBy("component").agg(
        F.min("client_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.sum("emails").alias("cluster_emails"),
    )
    return lookup_join(
        members, clusters, find_hot_keys(members, "component"), "inner"
    ).drop("component", "emails")


def find_near_duplicates(snapshot: DataFrame, max_distance: int = 2) -> DataFrame:
    """Find client pairs with the same name and an email edit distance of at most `max_distance`."""
    clients = snapshot.filter(~F.col("email").endswith(PLACEHOLDER_SUFFIX)).select(
        "name", "email", "client_id"
    )
    duplicates = clients.groupBy("name", "email").count().filter(F.col("count") > 1)
    exact_pairs = duplicates.select("name", "email", "email", F.lit(0)).toDF(
        "name", "text_a", "text_b", "distance"
    )
    matches = materialize_as_parquet(
        find_similar_pairs(clients, "name", "email", max_distance).unionByName(
            exact_pairs
        )
    )
    with_client_a = salted_join(
        matches, clients.toDF("name", "text_a", "a"), ["name", "text_a"]
    )
    pairs = salted_join(
        with_client_a, clients.toDF("name", "text_b", "b"), ["name", "text_b"]
    )
    pairs = pairs.filter((F.col("distance") > 0) | (F.col("a") < F.col("b")))
    ordered_ids = F.least("a", "b").alias("client_id_a"), F.greatest("a", "b").alias(
        "client_id_b"
    )
    return pairs.select(*ordered_ids, "name", "distance")


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the clients in the processed zone by shared emails, current or historical."""
    return find_identity_clusters(exported_table(spark, data_dir, "client_history"))


def client_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely duplicate registrations in the snapshot: same name and an identical or similar email."""
    return find_near_duplicates(exported_table(spark, data_dir, "client_snapshot"))
