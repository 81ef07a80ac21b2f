"""Sales reports over made-up users and products, with results worked out by hand."""

import pytest

from cellflow.plans import sales_jobs

from .conftest import as_set

SCHEMA = "row_key string, family string, qualifier string, value string, ts long"


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    # List entries name products by their key with its first three characters moved to the end.
    users = [("u1", "name", "Ann Mirela"), ("u1", "productid", "000001000;000002123;000001000"),
             ("u2", "name", "Bo"), ("u2", "productid", "[000001000, 999999999]"),
             ("u3", "name", "MIRELAX"), ("u3", "productid", "[]")]
    products = [("000000001", "name", "Ciprian lamp"), ("000000001", "number", "3;4"),
                ("123000002", "product", "Desk"), ("123000002", "number", "[10]"), ("000000003", "name", "Prian")]
    old = [("u2", "userinfo", "productid", "000002123;000002123", 1)]          # replaced by a later write
    spark.createDataFrame([(k, "userinfo", q, v, 5) for k, q, v in users] + old, SCHEMA).write.parquet(
        f"{folder}/user_cells.parquet")
    spark.createDataFrame([(k, "productinfo", q, v, 5) for k, q, v in products], SCHEMA).write.parquet(
        f"{folder}/product_cells.parquet")
    return folder


def test_products_of_users(spark, shop):
    assert as_set(sales_jobs.run_user_product_names(spark, shop)) == [
        ("u1", "000000001", "Ciprian lamp"), ("u1", "000000001", "Ciprian lamp"), ("u1", "123000002", "Desk")]
    assert as_set(sales_jobs.run_user_product_quantity(spark, shop)) == [("u1", "000000001", "Ciprian lamp", "3;4")]


def test_sales_of_found_products(spark, shop):
    assert as_set(sales_jobs.run_product_sales(spark, shop)) == [("000000001", 3), ("000000003", 0)]
    assert as_set(sales_jobs.run_product_quantity(spark, shop)) == [("000000001", 7), ("000000003", 0)]
    assert as_set(sales_jobs.run_product_total_sales(spark, shop)) == [("000000001", 3, 7, 21), ("000000003", 0, 0, 0)]


def test_sales_of_all_products(spark, shop):
    assert as_set(sales_jobs.run_product_sales_report(spark, shop)) == [
        ("000000001", "Ciprian lamp", 3, 7, 21), ("000000003", "Prian", 0, 0, 0), ("123000002", "Desk", 1, 10, 10)]
