"""Connected components against merging by hand."""

import random

from feedflow.operators.components import components


def test_components(spark):
    r = random.Random(3)
    links = [(i, i + 1) for i in range(100, 140)] + [(r.randrange(60), r.randrange(60)) for _ in range(40)] + [(7, 7), (None, 1)]
    names = {v: v for a, b in links if a is not None and a != b for v in (a, b)}
    for a, b in links * 2:
        if a is not None and a != b and names[a] != names[b]:
            low, high = sorted((names[a], names[b]))
            names = {k: low if v == high else v for k, v in names.items()}
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(names) and {x.node: x.component for x in got} == names
