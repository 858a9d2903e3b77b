"""Pattern mining over orders and customers: item pairs, identity clusters, audit samples."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from niaga.operators.joins import left_join_grouped
from niaga.session import scratch_path

# An item pair is frequent when it is in at least this share of the
# baskets holding two or more items, and in at least MIN_PAIR_ORDERS orders.
MIN_PAIR_SUPPORT = 0.0005
MIN_PAIR_ORDERS = 3


def frequent_item_pairs(
    detail: DataFrame, min_support: float = MIN_PAIR_SUPPORT, min_orders: int = MIN_PAIR_ORDERS
) -> DataFrame:
    """Item pairs bought together in at least a given number of orders.

    A basket is an order's set of distinct items. Apriori pruning: a pair
    can only be frequent if both its items are, so baskets are first cut
    down to frequent items, and pairs are formed only from those. Pairs
    come from joining a basket with itself on the order id, so a basket
    of k frequent items gives k(k-1)/2 candidate rows, bounded by the
    catalogue, whatever the order's line count.
    """
    baskets = detail.select("salesorder_id", "item_id").where(F.col("item_id").isNotNull()).distinct()
    multi = baskets.groupBy("salesorder_id").agg(F.count("*").alias("size")).where(F.col("size") >= 2)
    n_baskets = multi.count()
    threshold = max(min_orders, math.ceil(min_support * n_baskets))
    in_multi = baskets.join(multi.select("salesorder_id"), "salesorder_id", "left_semi")
    frequent = in_multi.groupBy("item_id").agg(F.count("*").alias("n")).where(F.col("n") >= threshold)
    pruned = in_multi.join(frequent.select("item_id"), "item_id", "left_semi")
    a = pruned.select("salesorder_id", F.col("item_id").alias("item_a"))
    b = pruned.select("salesorder_id", F.col("item_id").alias("item_b"))
    pairs = a.join(b, "salesorder_id").where(F.col("item_a") < F.col("item_b"))
    counts = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("orders")).where(F.col("orders") >= threshold)
    return counts.select(
        "item_a", "item_b", "orders",
        (F.col("orders").cast("double") / F.lit(float(max(n_baskets, 1)))).alias("support"),
    )


def normal_email() -> Column:
    """A contact's email, trimmed and in lower case; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(F.col("email"))), F.lit(""))


def normal_phone() -> Column:
    """The digits of a contact's phone number; NULL if there are none."""
    return F.nullif(F.regexp_replace(F.col("phone"), "[^0-9]", ""), F.lit(""))


def contact_identity_keys(contact: DataFrame) -> DataFrame:
    """Normalised identity keys of each contact: trimmed lower-case email, phone digits."""
    keys = contact.select(
        "contact_id",
        F.array(
            F.concat(F.lit("e:"), normal_email()),
            F.concat(F.lit("p:"), normal_phone()),
        ).alias("keys"),
    )
    return keys.select("contact_id", F.explode("keys").alias("key")).where(F.col("key").isNotNull()).distinct()


def customer_identity_clusters(contact: DataFrame) -> DataFrame:
    """Group contact ids that are one customer, linked transitively through a shared email or phone.

    Connected components of the contact-key graph by minimum-label
    propagation: every key takes the least label of its contacts, every
    contact the least label of its keys and then the label of that label
    (pointer jumping), until no label changes. The graph is kept as
    contact-key edges, never as contact pairs, so a key shared by many
    contacts costs one row per contact; each step is a grouped minimum
    that combines map-side.

    Each round's labels are written as a table under the session's
    checkpoint folder and read back, so every round plans against a plain
    file scan: the plan and its planning time stay the same however many
    rounds a long chain of contacts needs, and a lost executor costs at
    most the current round.
    """
    spark = contact.sparkSession
    base = scratch_path(spark, "identity-clusters", uuid.uuid4().hex)

    def cut(df: DataFrame, name: str) -> DataFrame:
        path = f"{base}/{name}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    edges = cut(contact_identity_keys(contact), "edges")
    labels = cut(contact.select("contact_id", F.col("contact_id").alias("label")).distinct(), "labels-0")
    rnd = 0
    while True:
        rnd += 1
        key_label = edges.join(labels, "contact_id").groupBy("key").agg(F.min("label").alias("key_label"))
        offered = left_join_grouped(edges, key_label, "key").groupBy("contact_id").agg(F.min("key_label").alias("offer"))
        proposed = labels.join(offered, "contact_id", "left").select(
            "contact_id", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        # A label is a contact of the same cluster, so that contact's own
        # previous label is one too.
        via = labels.select(F.col("contact_id").alias("label"), F.col("label").alias("via"))
        nxt = cut(
            proposed.join(via, "label", "left").select(
                "contact_id", F.least("label", F.coalesce("via", "label")).alias("label")
            ),
            f"labels-{rnd}",
        )
        moved = nxt.join(labels.withColumnRenamed("label", "old"), "contact_id").where(F.col("label") < F.col("old"))
        labels = nxt
        if moved.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return left_join_grouped(labels, sizes, "label").select(
        "contact_id", F.col("label").alias("cluster_id"), "cluster_size"
    )


def customer_master(contact: DataFrame, header: DataFrame) -> DataFrame:
    """One record per customer: all contact ids, the best contact details and the order history.

    Contacts that share an email or phone, directly or in a chain, are one
    customer. Each detail comes from the contact that ordered last among those
    that have it; address and city come from the same contact.
    """
    orders = header.groupBy("contact_id").agg(F.count("*").alias("_orders"), F.max("transaction_date").alias("_last"))
    details = contact.select(
        "contact_id", "contact_name", normal_email().alias("email"), normal_phone().alias("phone"), "s_address", "s_city"
    )
    clusters = customer_identity_clusters(contact).select("contact_id", F.col("cluster_id").alias("customer_id"))
    members = clusters.join(details, "contact_id").join(orders, "contact_id", "left")
    # Contacts without orders rank below all others.
    rank = F.struct("_last", "contact_id")

    def best(value: str | Column, has: Column) -> Column:
        return F.max_by(value, F.when(has, rank))

    address = best(F.struct("s_address", "s_city"), F.trim("s_address") != F.lit(""))
    return members.groupBy("customer_id").agg(
        F.sort_array(F.collect_list("contact_id")).alias("contact_ids"),
        F.max_by("contact_name", rank).alias("contact_name"),
        best("email", F.col("email").isNotNull()).alias("email"),
        best("phone", F.col("phone").isNotNull()).alias("phone"),
        address["s_address"].alias("address"),
        address["s_city"].alias("city"),
        F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"),
        F.max("_last").alias("last_order_at"),
    )


# Equal ranges of draws whose orders are counted to find where a channel's sample ends.
DRAW_RANGES = 1 << 16


def stratified_order_sample(header: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """An audit sample of ``fraction`` of the orders of every channel, at least one from each.

    Each order has a uniform draw from a hash of its id and the seed, and a
    channel of n orders gives its max(1, round(fraction * n)) least draws.
    Orders are counted by channel and range of draws: whole ranges are taken
    up to the target, and only the orders of the last range are ranked.
    """
    bits = F.xxhash64(F.col("salesorder_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    orders = header.select("salesorder_id", "source", "transaction_date", bits.alias("_draw"))
    orders = orders.withColumn("_range", F.floor(F.col("_draw") / F.lit((1 << 53) // DRAW_RANGES)))
    channel = Window.partitionBy("source")
    ranges = orders.groupBy("source", "_range").agg(F.count("*").alias("_n")).select(
        F.col("source").alias("_source"),
        F.col("_range").alias("_last"),
        "_n",
        F.sum("_n").over(channel.orderBy("_range")).alias("_upto"),
        F.greatest(F.lit(1), F.round(F.sum("_n").over(channel) * F.lit(fraction))).cast("bigint").alias("_target"),
    )
    ends = ranges.where("_upto >= _target AND _upto - _n < _target").select(
        "_source", "_last", (F.col("_target") - F.col("_upto") + F.col("_n")).alias("_missing")
    )
    chosen = orders.join(ends, F.col("source").eqNullSafe(F.col("_source"))).where("_range <= _last")
    rank = F.row_number().over(channel.orderBy("_draw", "salesorder_id"))
    last = chosen.where("_range = _last").withColumn("_rank", rank).where("_rank <= _missing").drop("_rank")
    return chosen.where("_range < _last").unionByName(last).select("salesorder_id", "source", "transaction_date")
