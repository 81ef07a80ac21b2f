import numpy as np
import pytest
from pyspark.sql import functions as F

from cellflow.operators import graph
from cellflow.plans.graph_jobs import place_hierarchy, run_caller_rank

from .conftest import as_set


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_two_hop_queries(spark):
    e = edges(spark, [("r1", "b1"), ("r1", "b2"), ("r2", "b1"), ("r2", "b3"), ("r3", "b3")])
    seeds = spark.createDataFrame([("b1",)], "id string")
    assert as_set(graph.related_items(e, seeds)) == [("b1", 2, "b1"), ("b1", 2, "b2"), ("b1", 2, "b3")]
    assert as_set(graph.co_occurrence(e, seeds)) == [("b1", "b1", 2), ("b1", "b2", 1), ("b1", "b3", 1)]
    assert as_set(graph.recommendations(e, seeds, 1)) == [("b1", 1, "b2", 1)]
    r1 = spark.createDataFrame([("r1",)], "id string")
    assert as_set(graph.co_readers(e, r1)) == [("r1", 2, "b1", "r1"), ("r1", 2, "b1", "r2"), ("r1", 2, "b2", "r1")]


def test_components_match_union_find(spark):
    pairs = [(f"r{i}", f"b{(i * 7) % 13}") for i in range(40)] + [(f"r{i}", f"b{i + 100}") for i in range(50, 60)]
    # a chain of 200 nodes whose smallest id lies at its far end
    pairs += [(f"z{i:03}", f"z{i + 1:03}") for i in range(1, 200)] + [("z200", "a")]
    pairs += [(f"rc{i}", f"bc{i}") for i in range(30)] + [(f"rc{i + 1}", f"bc{i}") for i in range(29)]
    got = dict((i, c) for i, c in as_set(graph.connected_components(edges(spark, pairs))))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    expect = {n: min(ms) for ms in members.values() for n in ms}
    assert got == expect


def test_hierarchy_layout_and_cycles(spark):
    nodes = spark.createDataFrame(
        [("n1", "Land", "nation", None), ("s1", "North", "state", "n1"), ("c1", "Town", "city", "s1"),
         ("c2", "Town", "city", "ghost")], "id string, name string, level string, parent_id string")
    cells = set(as_set(place_hierarchy(nodes)))
    assert ("c1", "parent", "n1", "nation") in cells and ("c1", "parent", "s1", "state") in cells
    assert ("n1", "child", "s1", "state") in cells and ("c2", "name", "name", "Town") in cells
    assert not [c for c in cells if c[0] == "c2" and c[1] == "parent"]
    assert not [c for c in cells if c[0] == "ghost"]
    cyc = spark.createDataFrame([("a", "A", "x", "b"), ("b", "B", "x", "a"), ("c", "C", "x", "a")],
                                "id string, name string, level string, parent_id string")
    with pytest.raises(graph.HierarchyCycle):
        graph.ancestor_closure(cyc).collect()


def test_deep_hierarchy(spark):
    nodes = spark.createDataFrame([(i, i - 1 if i else None) for i in range(1200)], "id long, parent_id long")
    closure = graph.ancestor_closure(nodes)
    assert closure.count() == 1200 * 1199 // 2
    assert closure.where("distance != id - ancestor").count() == 0


def exact_ranks(links):
    nodes = sorted({n for link in links for n in link})
    place, n = {v: i for i, v in enumerate(nodes)}, len(nodes)
    moves = np.zeros((n, n))
    for a, b in set(links):
        moves[place[b], place[a]] = 1
    out = moves.sum(0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n)), strict=True))


@pytest.mark.parametrize("links", [
    [("a", "b"), ("a", "b"), ("b", "a"), ("c", "a"), ("c", "c"), ("d", "e")],
    [(f"n{i}", "hub") for i in range(30)] + [("hub", f"n{i}") for i in range(30)],   # ranks swing to and fro
    [(f"n{i:02}", f"n{i + 1:02}") for i in range(40)],                               # ends in a node without links
    [(f"n{i}", f"n{i * i * k % 97}") for i in range(97) for k in (1, 2, 5)],
    [("only", "only")],
])
def test_link_rank_matches_the_linear_system(spark, links):
    got = dict(as_set(graph.link_rank(edges(spark, links))))
    want = exact_ranks(links)
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] / want[v] - 1) for v in want) < 1e-3


def test_caller_rank(spark, small_dir):
    lines = [line.split(" ") for line, in spark.read.parquet(f"{small_dir}/call_lines.parquet").select("line").collect()]
    want = exact_ranks([(f[0], f[1]) for f in lines if len(f) > 1 and f[0] and f[1]])
    got = dict(as_set(run_caller_rank(spark, small_dir)))
    assert got.keys() == want.keys() and max(abs(got[v] / want[v] - 1) for v in want) < 1e-3


def test_a_round_of_ranking_does_not_shuffle_the_links(spark, capsys):
    shares = spark.createDataFrame([("a", "b", 0.5), ("a", "c", 0.5), ("b", "a", 1.0)], "id string, dst string, share double")
    nodes = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 0.0)], "id string, moved double")
    dealt = graph._dealt_by_source(shares.checkpoint())
    got = graph._passed_on(dealt, nodes.hint("merge"))
    assert dict(as_set(got)) == {"a": 2.0, "b": 0.5, "c": 0.5}
    dealt.count()
    got.explain()
    plan = capsys.readouterr().out
    dealt.unpersist()
    assert "InMemoryTableScan" in plan and "SortMergeJoin" in plan
    # Between the stored links and the result, only what nodes pass on is shuffled.
    above = [line for line in plan.split("InMemoryRelation")[0].splitlines() if "Exchange" in line]
    assert len(above) == 1


def test_link_rank_of_no_links(spark):
    assert graph.link_rank(edges(spark, [])).count() == 0


def test_co_occurrence_of_a_heavy_reader_is_counted_in_many_cells(spark, monkeypatch):
    monkeypatch.setattr(graph, "TASK_PAIRS", 20)
    read = {("r1", f"b{i}") for i in range(30)} | {("r2", "b1"), ("r2", "b2"), ("r3", "b1"), ("r3", None)}
    expected = {}
    for reader, seed in read:
        for other, item in read:
            if reader == other and seed in ("b1", "b7"):
                expected[seed, item] = expected.get((seed, item), 0) + 1
    got = graph.co_occurrence(edges(spark, sorted(read, key=str)), F.col("dst").isin("b1", "b7"))
    assert got.rdd.getNumPartitions() >= len(read) * 2 // 20
    assert {(s, i): n for s, i, n in got.collect()} == expected and got.count() == len(expected)
