"""Learned preferences: what users play later ranks above most other tracks."""

from __future__ import annotations

import numpy as np

from encore.operators import preferences


def _mean_share(rows, plays):
    """Mean share of tracks that a user scores lower than one played; equal scores count half."""
    tracks = {r.idx: r.factors for r in rows if r.kind == "item"}
    users = {r.idx: np.array(r.factors) for r in rows if r.kind == "user"}
    order, factors = list(tracks), np.array(list(tracks.values()))
    shares = []
    for user, items in plays:
        if user in users:
            scores = factors @ users[user]
            for item in items:
                own = scores[order.index(item)]
                shares.append(((scores < own).sum() + (scores == own).sum() / 2) / len(scores))
    return np.mean(shares), len(shares)


def test_two_tastes_are_told_apart(spark):
    """Users 1 to 20 play tracks 1 to 30, the others tracks 31 to 60; every user keeps ten tracks of their taste for later."""
    draw = np.random.default_rng(4)
    taste = {u: draw.permutation(30) + (1 if u <= 20 else 31) for u in range(1, 41)}
    train = spark.createDataFrame([(u, t[:20].tolist()) for u, t in taste.items()], "user_idx long, item_idxs array<long>")
    items = spark.range(1, 62).toDF("item_idx")
    rows = preferences.train_preferences(train, items).collect()
    assert {(r.kind, r.idx) for r in rows} == {("user", u) for u in taste} | {("item", i) for i in range(1, 62)}
    assert {len(r.factors) for r in rows} == {preferences.FACTORS}
    assert _mean_share(rows, [(u, t[20:].tolist()) for u, t in taste.items()])[0] > 0.65
    nobody = preferences.train_preferences(train.limit(0), items).collect()
    assert len(nobody) == 61 and {r.kind for r in nobody} == {"item"}
