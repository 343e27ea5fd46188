"""Model properties: planted clusters come back, stored pipelines reload, probabilities stay in [0, 1]."""

from __future__ import annotations

import os

import numpy as np
from courtside.plans import team_models as TM


def test_archetypes_recover_planted_clusters_numbered_by_points(spark):
    rnd = np.random.default_rng(5)
    centres = [30.0, 20.0, 12.0, 6.0, 2.0]
    rows = []
    for c, pts in enumerate(centres):
        for i in range(40):
            # Made-up player-seasons: five well separated groups on every clustering feature.
            base = [pts, pts / 2, pts / 3, pts - 10, 0.5 + c / 10, 190 + 4 * c, 22 + c, 20 + 3 * c]
            vals = [v + rnd.normal(scale=0.05) for v in base]
            rows.append((c * 1000 + i, 2020, vals[0], vals[1], vals[2], vals[3], vals[4], vals[5], vals[6], vals[7]))
    df = spark.createDataFrame(
        rows, "player_id long, season int, pts_mean double, reb_mean double, ast_mean double, plus_minus_mean double, "
        "avail double, height_cm double, age double, bmi double",
    )
    out = TM.archetypes(df).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["player_id"] // 1000, set()).add((r["cluster"], r["profile_name"]))
    assert all(len(v) == 1 for v in by_group.values())
    assert [next(iter(by_group[g]))[0] for g in range(5)] == [0, 1, 2, 3, 4]
    names = [next(iter(by_group[g]))[1].split(", ") for g in range(5)]
    assert all(len(n) == 2 for n in names) and names[0] != names[4]
    assert "low scoring" not in names[0] and "high scoring" not in names[4] and "veteran" not in names[0]
