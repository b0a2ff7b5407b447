from tillroll.llm.components import components


def test_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (200, 201)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 160)} | {k: 200 for k in (200, 201, 202)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
