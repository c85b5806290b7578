"""Customer identity resolution: linking raw rows that describe one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions import clean_phone, normalized_email, parse_mixed_date
from martlake.operators.loads import tag_sales
from martlake.session import materialize


def email_variant_groups(raw_customers: DataFrame, stored_customers: DataFrame) -> DataFrame:
    """Normalized emails written in two or more different ways across both tables."""
    emails = raw_customers.select("email", F.lit(1).alias("raw"), F.lit(0).alias("stored")).unionByName(
        stored_customers.select("email", F.lit(0).alias("raw"), F.lit(1).alias("stored"))
    ).filter(F.col("email").isNotNull())
    return (
        emails.groupBy(normalized_email("email").alias("normalized_email"))
        .agg(
            F.count_distinct("email").alias("variants"),
            F.sum("raw").cast("bigint").alias("raw_rows"),
            F.sum("stored").cast("bigint").alias("stored_rows"),
        )
        .filter(F.col("variants") >= 2)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest member id of each member's component in a bipartite member–key graph.

    ``edges`` has columns ``member`` (bigint) and ``key``: members sharing a key are
    linked.  Each round finds the smallest label within reach of every member
    (through its keys), hands it also to the root the member points to, and then
    follows labels once.  Whole groups move at a time, so the number of rounds
    grows with the logarithm of a chain's length, whatever the order of its ids.
    Rounds end when no label changes.  Each one is materialized to the shared scratch
    area, so a lost executor recomputes one round at most; the aggregations combine
    map-side, so a key shared by many members costs one partial minimum per task.
    """
    e = materialize(edges.select("member", "key").distinct(), "cc_edges")
    # Round one needs no labels yet: a member's label is its own id.
    key_label = e.groupBy("key").agg(F.min("member").alias("klabel"))
    labels = materialize(e.join(key_label, "key").groupBy("member").agg(F.min("klabel").alias("label")), "cc_labels")
    while True:
        key_label = e.join(labels, "member").groupBy("key").agg(F.min("label").alias("klabel"))
        reached = e.join(key_label, "key").groupBy("member").agg(F.min("klabel").alias("reached"))
        near = materialize(labels.join(reached, "member"), "cc_near")
        if near.where("reached < label").isEmpty() and labels.join(
                labels.select(F.col("member").alias("label"), F.col("label").alias("up")), "label").where("up < label").isEmpty():
            return labels
        handed = near.groupBy(F.col("label").alias("member")).agg(F.min("reached").alias("handed"))
        step = materialize(near.join(handed, "member", "left").select(
            "member", F.least("label", "reached", "handed").alias("label")), "cc_step")  # least skips missing values
        up = step.select(F.col("member").alias("label"), F.col("label").alias("up"))
        labels = materialize(step.join(up, "label", "left").select("member", F.least("label", "up").alias("label")), "cc_labels")


def customer_identity_clusters(ranked: DataFrame) -> DataFrame:
    """Cluster raw customer rows linked by id, normalized email or cleaned phone.

    ``ranked`` is raw_customers with ``seq``, the row's rank in file order.
    Missing emails and phones link nothing.
    """
    keys = [
        F.concat(F.lit("i:"), F.col("customer_id")),
        F.concat(F.lit("e:"), normalized_email("email")),
        F.concat(F.lit("p:"), clean_phone("phone")),
    ]
    edges = reduce(
        DataFrame.unionByName,
        [ranked.select(F.col("seq").alias("member"), k.alias("key")) for k in keys],
    ).filter(F.col("key").isNotNull())
    # Every row is also linked to itself, so rows without any key form singletons.
    edges = edges.unionByName(ranked.select(F.col("seq").alias("member"), F.concat(F.lit("s:"), F.col("seq").cast("string")).alias("key")))
    labels = connected_components(edges)
    sizes = ranked.select("seq").join(labels.withColumnRenamed("member", "seq"), "seq").groupBy("label").agg(
        F.count(F.lit(1)).alias("cluster_size")
    )
    return (
        ranked.join(labels.withColumnRenamed("member", "seq"), "seq")
        .join(sizes, "label")
        .select("source_file", "line_number", "seq", F.col("label").alias("cluster_id"), "cluster_size")
    )


def person_ids(ranked: DataFrame, clusters: DataFrame) -> DataFrame:
    """The person (``person_id``) behind each ``source_customer_id``, by the clusters of :func:`customer_identity_clusters`."""
    persons = clusters.select("seq", F.col("cluster_id").alias("person_id")).distinct()
    return ranked.join(persons, "seq").select(F.col("customer_id").alias("source_customer_id"), "person_id").distinct()


def merged_customers(ranked: DataFrame, persons: DataFrame) -> DataFrame:
    """One record per person: each attribute's first known value in file order, and the number of source ids."""
    rows = ranked.withColumnRenamed("customer_id", "source_customer_id").join(persons, "source_customer_id").withColumn(
        "phone", clean_phone("phone")).withColumn("registration_date", parse_mixed_date("registration_date"))
    first = lambda name: F.min_by(name, F.when(F.col(name).isNotNull(), F.col("seq"))).alias(name)
    records = rows.groupBy("person_id").agg(
        *map(first, ["first_name", "last_name", "email", "phone", "city", "registration_date"]))
    return persons.groupBy("person_id").agg(F.count("*").alias("source_ids")).join(records, "person_id")


def sales_of_persons(raw_sales: DataFrame, persons: DataFrame, product_map: DataFrame, loaded_customers: DataFrame) -> DataFrame:
    """Valid sales lines and revenue per person, and the part whose customer id isn't among ``loaded_customers``.

    The lines are checked as in the cleaning load, which rejects those of customers it
    removed as duplicates.
    """
    known = persons.withColumnRenamed("person_id", "customer_id")
    kept = tag_sales(raw_sales, known, product_map).where("outcome IS NULL")
    per_id = kept.groupBy(F.col("customer_id").alias("source_customer_id"), F.col("customer_key").alias("person_id")).agg(
        F.count("*").alias("lines"), F.sum("subtotal").alias("revenue"))
    loaded = loaded_customers.select("source_customer_id", F.lit(True).alias("loaded"))
    lost = F.col("loaded").isNull()
    return per_id.join(loaded, "source_customer_id", "left").groupBy("person_id").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"),
        F.sum(F.when(lost, F.col("lines"))).alias("recovered_lines"), F.sum(F.when(lost, F.col("revenue"))).alias("recovered_revenue"))


# SQL restatement of the email variant job (DuckDB dialect), for checking it.
EMAIL_VARIANT_GROUPS_SQL = """
SELECT strip_accents(lower(trim(email, ' \t\n\r'))) AS normalized_email, count(DISTINCT email) AS variants,
       sum(raw) AS raw_rows, sum(stored) AS stored_rows
FROM (SELECT email, 1 AS raw, 0 AS stored FROM raw_customers UNION ALL SELECT email, 0, 1 FROM stored_customers)
WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT email) >= 2"""
