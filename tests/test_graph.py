"""Connected components by label propagation on small made-up graphs."""

from ordersmith.operators.graph import connected_components


def test_chain_and_islands(spark):
    # A chain a0 - a1 - ... - a11 through shared links, an island pair and a loner (made up for the test).
    chain = [(f"a{i:02d}", f"l{i}") for i in range(11)] + [(f"a{i + 1:02d}", f"l{i}") for i in range(11)]
    pair = [("z1", "x"), ("z2", "x")]
    nodes = spark.createDataFrame([(f"a{i:02d}",) for i in range(12)] + [("z1",), ("z2",), ("solo",)], "node string")
    edges = spark.createDataFrame(chain + pair, "node string, link string")
    got = {r.node: r.component for r in connected_components(spark, nodes, edges).collect()}
    assert got == {**{f"a{i:02d}": "a00" for i in range(12)}, "z1": "z1", "z2": "z1", "solo": "solo"}
