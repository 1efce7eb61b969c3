"""Generic operators against brute-force answers on small invented inputs."""

import itertools
import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from ludoteca.operators.cooccurrence import pair_counts
from ludoteca.operators.links import follow_links
from ludoteca.operators.relational import latest_per_key, new_rows, rows_at_greatest, rows_at_max


def brute_pairs(memberships, min_count):
    by_holder = {}
    for h, i in set(memberships):
        by_holder.setdefault(h, set()).add(i)
    c = Counter()
    for items in by_holder.values():
        for a, b in itertools.combinations(sorted(items), 2):
            c[(a, b)] += 1
    return {k: v for k, v in c.items() if v >= min_count}


def test_pair_counts_match_brute_force_across_blocks_and_tiles(spark):
    rnd = random.Random(7)
    rows = [(h, rnd.choice(range(40)) if rnd.random() < 0.7 else rnd.choice(range(5)))
            for h in range(300) for _ in range(rnd.randint(0, 12))]
    rows += [(h, 1) for h in range(0, 300, 3)]  # a hot item held by a third of holders
    rows += [(5, 2)] * 4  # repeated memberships count once
    df = spark.createDataFrame(rows, "h long, i long")
    for min_count in (1, 3, 25):
        got = pair_counts(df, "h", "i", min_count, block_size=37, tile_size=7).collect()
        assert {(r.item_a, r.item_b): r.n for r in got} == brute_pairs(rows, min_count)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 9)), max_size=60),
       st.integers(1, 4))
def test_pair_counts_property(spark, rows, min_count):
    df = spark.createDataFrame(rows, "h long, i long")
    got = pair_counts(df, "h", "i", min_count, block_size=3, tile_size=2).collect()
    assert {(r.item_a, r.item_b): r.n for r in got} == brute_pairs(rows, min_count)


def test_follow_links_chains_loops_and_self_links(spark):
    links = [(1, 2), (2, 3), (3, 4), (10, 11), (11, 10), (20, 20), (30, 31), (31, 32),
             (32, 31)]
    got = follow_links(spark.createDataFrame(links, "src long, dst long")).collect()
    assert sorted((r.appid, r.terminal_appid, r.hops) for r in got) == [
        (1, 4, 3), (2, 4, 2), (3, 4, 1), (10, None, 2), (11, None, 2), (20, None, 1),
        (30, None, 3), (31, None, 2), (32, None, 2)]


def test_latest_per_key_and_ties(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (1, None, "c"), (2, None, "d"),
                                (3, 1, "x"), (3, 1, "x")], "k long, t long, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t"]).collect())
    assert got == [(1, 7, "b"), (2, None, "d"), (3, 1, "x")]
    ties = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 4, "c"), (2, None, "d")],
                                 "k long, t long, v string")
    assert sorted(r.v for r in rows_at_max(ties, ["k"], "t").collect()) == ["a", "b"]


def test_new_rows_never_matches_null_keys(spark):
    inc = spark.createDataFrame([(1, 1), (2, None), (3, 3)], "a long, b long")
    old = spark.createDataFrame([(1, 1), (2, None)], "a long, b long")
    assert sorted(tuple(r) for r in new_rows(inc, old, ["a", "b"]).collect()) == \
        [(2, None), (3, 3)]


def test_rows_at_greatest_time_then_name(spark):
    rows = [(1, 5, "b", 1), (1, 7, "a", 2), (1, 7, "c", 3), (1, 7, "c", 3), (1, 7, "c", 4), (1, None, "z", 5),
            (2, 1, "x", 6), (3, None, "x", 7)]
    df = spark.createDataFrame(rows, "k long, t long, name string, v long")
    got = sorted((r.k, r.t, r.name, r.v) for r in rows_at_greatest(df, ["k"], "t", "name").collect())
    assert got == [(1, 7, "c", 3), (1, 7, "c", 4), (2, 1, "x", 6)]
