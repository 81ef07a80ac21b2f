"""Jobs over user purchase lists (``user_cells``) and the product catalogue (``product_cells``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow.operators import sales
from cellflow.operators.cells import current_cells
from cellflow.session import read_table

USER_NAME_TEXT = "mirela"
PRODUCT_TEXT = "prian"
PRODUCT_KEY = "000000001"


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_cells(read_table(spark, data_dir, "user_cells"))


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_cells(read_table(spark, data_dir, "product_cells"))


def run_user_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """For users whose name contains the search text, the names of the products in their purchase lists."""
    return sales.user_products(_users(spark, data_dir), _products(spark, data_dir), USER_NAME_TEXT)


def run_user_product_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For users matching the name text, one product's name and stored quantity when it is in their list."""
    return sales.user_product_quantity(_users(spark, data_dir), _products(spark, data_dir), USER_NAME_TEXT,
                                       PRODUCT_KEY)


def run_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many times each product found by the search text appears across all users' purchase lists."""
    rep = sales.product_report(_users(spark, data_dir), _products(spark, data_dir), PRODUCT_TEXT)
    return rep.select("product_key", "sales")


def run_product_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the stored quantity list of each product found by the search text."""
    return sales.quantity_per_product(_products(spark, data_dir), PRODUCT_TEXT)


def run_product_total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """For products found by the search text: sales, stored quantity and their product."""
    rep = sales.product_report(_users(spark, data_dir), _products(spark, data_dir), PRODUCT_TEXT)
    return rep.select("product_key", "sales", "quantity", "total")


def run_product_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, stored quantity and their product for every product in the catalogue."""
    return sales.product_report(_users(spark, data_dir), _products(spark, data_dir))
