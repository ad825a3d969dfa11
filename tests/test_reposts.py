"""Reposted flats against a comparison of all pairs, on adverts made up for the test."""

import random

from helpers import listing_rows
from pyspark.sql import functions as F

from medallion_spark.operators.chains import chain
from medallion_spark.plans import reposts
from medallion_spark.plans.reposts import FLAT, reposted_listings


def flats_by_hand(adverts):
    words = {a["listing_id"]: set((a["description"] or "").lower().split()) for a in adverts}
    root = {a["listing_id"]: a["listing_id"] for a in adverts}
    for _ in adverts:
        for a in adverts:
            for b in adverts:
                x, y = words[a["listing_id"]], words[b["listing_id"]]
                if a is not b and all(a[c] is not None and a[c] == b[c] for c in FLAT) and x and y and 5 * len(x & y) >= 4 * len(x | y):
                    root[a["listing_id"]] = min(root[a["listing_id"]], root[b["listing_id"]])
    sizes = {r: list(root.values()).count(r) for r in root.values()}
    return {i: (r, sizes[r]) for i, r in root.items() if sizes[r] > 1}


def test_adverts_of_one_flat_share_most_words(spark):
    rng = random.Random(4)
    place = {"region": "r", "district": "d", "rooms": 2, "total_area_m2": 50, "floor": 3, "total_floors": 9, "listing_type": "Sale"}
    adverts = [{**place, "description": t} for t in [None, "", "  ", "one", "ONE", "Été à\nlouer", "été À louer", "a b c d e", "a b c d f", "a b c d"]]
    for _ in range(90):
        text = [f"word{i}" for i in range(rng.choice([4, 10, 12]))]
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = rng.choice(["new", "Bright", "word3", "quiet"])
        rng.shuffle(text)
        adverts.append({**place, "rooms": rng.choice([2, 2, 3, None]), "description": " ".join(text)})
    for i, advert in enumerate(adverts):
        advert["listing_id"] = f"id{i}"
    got = {r.listing_id: (r.flat_id, r.adverts) for r in reposted_listings(listing_rows(spark, adverts)).collect()}
    assert got == flats_by_hand(adverts) and len({flat for flat, _ in got.values()}) > 2


def test_words_are_not_shuffled_one_by_one(spark, monkeypatch):
    """The search ships at most a fifth of the words of long descriptions, beside whole texts."""
    shipped = []
    similar = reposts._similar_texts

    def watched(texts, words, percent):
        shipped.append((texts.agg(F.sum(F.size("keys"))).first()[0], words.agg(F.sum(F.size("words"))).first()[0]))
        return similar(texts, words, percent)

    monkeypatch.setattr(reposts, "_similar_texts", watched)
    place = {"region": "r", "district": "d", "rooms": 2, "total_area_m2": 50, "floor": 3, "total_floors": 9}
    rows = [{**place, "description": " ".join(f"w{i * 50 + j}" for j in range(100))} for i in range(6)]
    assert {r.adverts for r in reposted_listings(listing_rows(spark, rows + rows[:1])).collect()} == {2}
    keys, words = shipped[0]
    assert keys <= 6 * 21 and words == 700


def test_chains_end_at_the_smallest_node(spark):
    order = list(range(200))
    random.Random(6).shuffle(order)
    links = [(a, b) for a, b in zip(order[:120], order[1:120])] + [(a, b) for a, b in zip(order[120:], order[121:])] * 2
    got = {r.node: r.root for r in chain(spark.createDataFrame(links, "a int, b int")).collect()}
    assert got == {n: min(part) for part in (order[:120], order[120:]) for n in part}


def test_descriptions_are_split_once(spark, monkeypatch):
    split = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def words(description):
        split.add(1)
        return sorted(set((description or "").split()))

    monkeypatch.setattr(reposts, "distinct_words", words)
    place = {"region": "r", "district": "d", "rooms": 2, "total_area_m2": 50, "floor": 3, "total_floors": 9}
    adverts = [{**place, "description": text} for text in ["a b c", "c b a", "x y z", None, "", " \n\t"]]
    assert {r.listing_id for r in reposted_listings(listing_rows(spark, adverts)).collect()} == {"id0", "id1"}
    assert split.value == 3


def test_links_are_found_once(spark):
    found = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def seen(node):
        found.add(1)
        return node

    links = spark.createDataFrame([(1, 2), (2, 3), (5, 4)], "a int, b int").select(seen.asNondeterministic()("a").alias("a"), "b")
    assert {r.node: r.root for r in chain(links).collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}
    assert found.value == 3


def test_links_without_a_node_join_nothing(spark):
    links = spark.createDataFrame([(1, 2), (1, 2), (3, 3), (None, 2), (4, None), (None, None)], "a int, b int")
    assert {r.node: r.root for r in chain(links).collect()} == {1: 1, 2: 1, 3: 3}


def test_no_adverts(spark):
    assert reposted_listings(listing_rows(spark, [{"description": "no place given"}])).collect() == []
