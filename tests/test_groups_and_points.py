"""Property groups on long chains, long labels, and the split of search points."""

from __future__ import annotations

import random

import pytest

from listingkit import reports
from listingkit.functions.parse import parse_number_list, parse_string_list
from listingkit.operators import groups
from listingkit.operators.quality import split_search_points


@pytest.mark.parametrize("links_per_task", [groups.LINKS_PER_TASK, 20])
@pytest.mark.parametrize(
    "chain",
    [
        [(i, i + 1) for i in range(200)],
        [(200 - i, 199 - i) for i in range(200)],
        # Descends towards a second small id, away from the smallest.
        [(0, 500)] + [(500 - i, 499 - i) for i in range(200)],
    ],
)
def test_chain_is_one_component(spark, monkeypatch, chain, links_per_task):
    # With few links per task no task sees the whole chain.
    monkeypatch.setattr(groups, "LINKS_PER_TASK", links_per_task)
    edges = spark.createDataFrame(chain, "src long, dst long")
    found = {r.node: r.label for r in groups.connected_components(edges).collect()}
    nodes = {n for edge in chain for n in edge}
    assert found == dict.fromkeys(nodes, min(nodes))


@pytest.mark.parametrize("links_per_task", [groups.LINKS_PER_TASK, 40])
def test_components_of_scattered_links(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(groups, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(12)
    links = [(f"é{rng.randint(0, 400)}", f"é{rng.randint(0, 400)}") for _ in range(260)] + [("alone", "alone")]
    label = {node: node for link in links for node in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    found = groups.connected_components(spark.createDataFrame(links, "src string, dst string")).collect()
    assert len(found) == len(label) and {r.node: r.label for r in found} == label
    assert groups.connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_labels_of_any_length_and_content(spark):
    long = "x" * 1_000_000
    texts = [f'["{long}"]', '["a\tb", "c\nd"]', r"['caf\xe9', 'a\\x41']", "['" + "','".join(["ab"] * 20_000) + "']"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r.x for r in rows.orderBy("i").select(parse_string_list("t").alias("x")).collect()]
    assert found == [[long], ["a\tb", "c\nd"], ["café", "a\\x41"], ["ab"] * 20_000]
    point = spark.createDataFrame([("[14.6,\n121.0]",)], "t string").select(parse_number_list("t").alias("x"))
    assert point.first().x == [14.6, 121.0]


def test_search_points_are_split_unchanged(spark, sf0001):
    points = spark.read.parquet(f"{sf0001}/search_points.parquet")
    accepted, rejected = split_search_points(points)
    assert accepted.columns == points.columns and rejected.columns == [*points.columns, "reason"]
    both = accepted.unionByName(rejected.drop("reason"))
    assert both.exceptAll(points).count() == points.exceptAll(both).count() == 0
    stored = reports.search_point_quarantine(spark, sf0001)
    assert stored.exceptAll(rejected).count() == rejected.exceptAll(stored).count() == 0


def test_stored_notebook_profile_equals_its_build(spark, sf0001):
    stored, built = reports.silver_notebook_store(spark, sf0001), reports.silver_listings_notebook_build(spark, sf0001)
    assert stored.columns == built.columns
    assert stored.exceptAll(built).count() == built.exceptAll(stored).count() == 0
