"""Connected components of small invented graphs."""

from marketlens.llm.components import connected_components


def test_components(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)]
    links = spark.createDataFrame(chain + star + [(3, 2), (2, 3), (5, 5), (None, 4)], "x long, y long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 230)]} | {2: 2, 3: 2}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
