"""The storefront tables joined into one row per person, whatever shops they buy from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncbridge.operators.orders import item_counts
from syncbridge.operators.quality import normalised


def _latest_copies(orders: DataFrame) -> DataFrame:
    """Orders stored more than once under (shop, shopify_id) as the row with the largest heroku_id."""
    kept = ["customer_email", "id", "created_at", "currency", "total_price"]
    # A row without a whole key is a copy of nothing.
    alone = F.when(F.col("shop").isNull() | F.col("shopify_id").isNull(), F.col("heroku_id"))
    return orders.groupBy("shop", "shopify_id", alone.alias("_alone")) \
        .agg(F.max_by(F.struct(*kept), "heroku_id").alias("_row")).select("shop", "_row.*")


def _with_person(rows: DataFrame, email: str) -> DataFrame:
    return rows.withColumn("_person", normalised(email)).where(F.col("_person") != "")


def _in_currency_order(values: Column) -> Column:
    """Sorted by currency, NULL last."""
    keyed = F.transform(values, lambda v: F.struct(v["currency"].isNull().alias("unknown"), v["currency"].alias("currency"),
                                                   v["amount"].alias("amount")))
    return F.transform(F.array_sort(keyed), lambda v: F.struct(v["currency"].alias("currency"), v["amount"].alias("amount")))


def overview(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per e-mail address (without case and surrounding blanks) of customers and orders.

    Every side is counted per person or per order before it is joined, so that
    a person with very many orders is one row in each join.
    """
    bought = _with_person(_latest_copies(orders), "customer_email")
    known = _with_person(customers, "email").select("_person", "shop", F.lit(1).alias("customer"))
    placed = bought.select("_person", "shop", F.lit(1).alias("order"), "created_at")
    people = known.unionByName(placed, allowMissingColumns=True).groupBy("_person", "shop").agg(
        F.count("customer").alias("customers"), F.count("order").alias("orders"),
        F.min("created_at").alias("first"), F.max("created_at").alias("last")).groupBy("_person").agg(
        F.sum("customers").alias("n_customers"), F.count("shop").alias("n_shops"), F.sum("orders").alias("n_orders"),
        F.min("first").alias("first_order_at"), F.max("last").alias("last_order_at"))

    # Rows that repeat an item's id are copies of it.
    counts = item_counts(items.select("id", "order_id", "shop").distinct())
    own_orders = bought.select("_person", F.col("id").alias("order_id"), "shop").distinct()
    n_items = own_orders.join(counts, ["order_id", "shop"]).groupBy("_person").agg(F.sum("n_items").alias("n_items"))

    values = bought.groupBy("_person", "currency").agg(F.sum("total_price").cast("decimal(28,2)").alias("amount")) \
        .groupBy("_person").agg(_in_currency_order(F.collect_list(F.struct("currency", "amount"))).alias("order_value"))

    none = F.expr("cast(array() as array<struct<currency:string,amount:decimal(28,2)>>)")
    return people.join(n_items, "_person", "left").join(values, "_person", "left").select(
        F.col("_person").alias("email"), "n_customers", "n_shops", "n_orders",
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"), "first_order_at", "last_order_at",
        F.coalesce("order_value", none).alias("order_value"))
