"""Users with purchase lists and products with stored quantities, both kept as current cells.

A user's ``productid`` cell holds a list (``a;b`` or ``[a, b]``) whose entries become product
row keys after rotating their last three characters to the front. Sales count list entries
across all users (repeats count again); quantities sum a product's ``number`` list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.functions.keys import rotate_key
from cellflow.functions.lists import decode_list
from cellflow.functions.text import strict_bigint
from cellflow.operators.filters import value_contains


def purchases(users: DataFrame, family: str = "userinfo", qualifier: str = "productid",
              rotate: int = 3) -> DataFrame:
    """``(user_key, pos, product_key)``: one row per list entry, in list order, repeats kept."""
    lists = users.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return (lists.select(F.col("row_key").alias("user_key"), F.posexplode(decode_list("value")).alias("pos", "entry"))
            .select("user_key", "pos", rotate_key(F.col("entry"), rotate).alias("product_key")))


def catalogue(products: DataFrame, family: str = "productinfo", text: str | None = None) -> DataFrame:
    """``(product_key, product_name, number)`` for every product row key; the name comes from
    ``name``, else ``product``; ``number`` is the stored list text or null. With ``text``, only
    products having any current cell whose value contains it (ignoring case), decided in the
    same aggregation."""
    def pick(q):
        return F.max(F.when((F.col("family") == family) & (F.col("qualifier") == q), F.col("value")))

    aggs = [pick("name").alias("_name"), pick("product").alias("_product"), pick("number").alias("number")]
    if text is not None:
        aggs.append(F.max(value_contains(text)).alias("_hit"))
    cat = products.groupBy(F.col("row_key").alias("product_key")).agg(*aggs)
    if text is not None:
        cat = cat.where(F.col("_hit"))
    return cat.select("product_key", F.coalesce("_name", "_product").alias("product_name"), "number")


def matching_users(users: DataFrame, text: str, family: str = "userinfo", qualifier: str = "name") -> DataFrame:
    return (users.where((F.col("family") == family) & (F.col("qualifier") == qualifier) & value_contains(text))
            .select(F.col("row_key").alias("user_key")).distinct())


def matching_products(products: DataFrame, text: str) -> DataFrame:
    """Product keys having any current cell whose value contains ``text`` ignoring case."""
    return products.where(value_contains(text)).select(F.col("row_key").alias("product_key")).distinct()


def user_products(users: DataFrame, products: DataFrame, name: str) -> DataFrame:
    """``(user_key, product_key, product_name)`` for every list entry of users whose name
    contains ``name``; entries naming no product drop out."""
    mine = purchases(users).join(matching_users(users, name), "user_key", "left_semi")
    return mine.join(catalogue(products), "product_key").select("user_key", "product_key", "product_name")


def user_product_quantity(users: DataFrame, products: DataFrame, name: str, product_key: str) -> DataFrame:
    """For users matching ``name`` whose list holds ``product_key``: the product's name and its
    stored ``number`` text."""
    holders = (purchases(users).where(F.col("product_key") == product_key)
               .join(matching_users(users, name), "user_key", "left_semi")
               .select("user_key", "product_key").distinct())
    cat = catalogue(products).where(F.col("product_key") == product_key)
    return holders.join(cat, "product_key").select("user_key", "product_key", "product_name",
                                                   F.col("number").alias("quantity"))


def sales_per_product(users: DataFrame) -> DataFrame:
    """``(product_key, sales)`` over all users' lists (partial aggregation per product)."""
    return purchases(users).groupBy("product_key").agg(F.count(F.lit(1)).alias("sales"))


def list_total(number: str = "number") -> Column:
    """Sum of a stored quantity list (0 if none); a non-integer entry fails the job."""
    return F.aggregate(F.transform(F.coalesce(decode_list(number), F.array().cast("array<string>")),
                                   lambda x: strict_bigint(x, "number entry")),
                       F.lit(0).cast("bigint"), lambda a, b: a + b)


def quantity_per_product(products: DataFrame, text: str | None = None) -> DataFrame:
    """``(product_key, quantity)``: the summed ``number`` list of each product (or of those with
    a value containing ``text``)."""
    return catalogue(products, text=text).select("product_key", list_total().alias("quantity"))


def product_report(users: DataFrame, products: DataFrame, text: str | None = None) -> DataFrame:
    """``(product_key, product_name, sales, quantity, total)`` for every product (or those with a
    value containing ``text``); unsold products have sales 0."""
    # One aggregation of the catalogue gives names, the text match and quantities; sales come
    # from one partial aggregation of all purchase lists.
    cat = catalogue(products, text=text).withColumn("quantity", list_total())
    s = sales_per_product(users)
    return (cat.join(s, "product_key", "left")
            .select("product_key", "product_name",
                    F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
                    F.col("quantity").cast("bigint").alias("quantity"))
            .withColumn("total", F.col("sales") * F.col("quantity")))
