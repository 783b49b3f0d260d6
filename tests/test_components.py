"""Connected components on shapes that are hard for label passing."""

import random

from gatewatch.operators.components import connected_components


def test_long_chain_star_and_pairs(spark):
    rng = random.Random(4)
    names = rng.sample(range(10_000), 1300)
    chain, star = names[:1000], names[1000:1200]
    links = list(zip(chain, chain[1:])) + [(star[0], other) for other in star[1:]] + [(names[1200], names[1201])] * 2
    links += [(names[1202], names[1202])]
    rng.shuffle(links)
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()))
    expected = {n: min(part) for part in (chain, star, names[1200:1202]) for n in part}
    assert found == expected


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "x string, y string"), "x", "y").collect() == []
