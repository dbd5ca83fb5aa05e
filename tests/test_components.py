"""Connected components of chains, hubs and random graphs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedsmith.operators.components import connected_components
from feedsmith.plans.approximate import cluster_listings


def plain_components(links):
    label = {x: x for link in links for x in link}
    for _ in label:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if before == label:
            break
    return label


def test_equals_brute_force(spark):
    rng = random.Random(1)
    links = [
        (rng.randrange(300), rng.randrange(300)) for _ in range(170)
    ] + [(400, x) for x in range(401, 460)] + [(7, 7), (999, 999)]
    table = spark.createDataFrame(links + [(None, 3), (5, None)], "a long, b long")
    assert {r.node: r.component for r in connected_components(table).collect()} == plain_components(links)
    assert connected_components(table.limit(0)).count() == 0


def test_a_long_chain_of_listings_is_one_cluster(spark):
    ids = list(range(1000))
    random.Random(2).shuffle(ids)
    rows = [(f"{x:04}", f"slug-{i // 2}", "DE") for i, x in enumerate(ids)] + [
        (f"{x:04}", f"slug-{(i + 1) // 2}", "DE") for i, x in enumerate(ids)
    ]
    table = spark.createDataFrame(rows, "feed_provider_id string, property_slug string, country_code string")
    out = cluster_listings(table)
    assert out.count() == 1000 and out.select(F.col(out.columns[1])).distinct().count() == 1
