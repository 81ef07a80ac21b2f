from cellflow.operators import ordering


def test_positions_do_not_depend_on_the_reading_task(spark):
    rows = spark.range(500).selectExpr("lpad(cast((id * 37) % 500 as string), 3, '0') as k").repartition(5)
    placed = ordering.global_positions(rows, ["k"])
    want = [(f"{i:03}", i + 1) for i in range(500)]
    assert sorted(map(tuple, placed.collect())) == want
    assert sorted(map(tuple, placed.coalesce(1).collect())) == want
    assert sorted(map(tuple, placed.union(placed).distinct().collect())) == want
