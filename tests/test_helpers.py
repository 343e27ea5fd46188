"""Table helpers, readers and small column functions on made-up rows."""

from __future__ import annotations

import os
import random
import threading

import pytest
from pyspark.sql import functions as F

from courtside.functions import columns as C
from courtside.operators import frames as FR
from courtside.operators import linkage
from courtside.operators import teams as T
from courtside.plans import players as PP
from courtside.plans import reports as PR
from courtside.plans import serving as SV
from courtside.session import side_by_side
from courtside.sources import sinks as K
from courtside.sources import tables as TB


def test_conform_renames_and_fills(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "PLAYER_ID long, Player_Name string, pts double")
    out = FR.conform(df, {"player_id": [], "player_name": ["name"], "ast": ["assists"]}, required=["player_id"])
    assert out.columns == ["player_id", "player_name", "ast"]
    assert out.first()["ast"] is None
    with pytest.raises(ValueError):
        FR.conform(df, {"team_id": []}, required=["team_id"])


def test_filters_coercion_and_labels(spark):
    df = spark.createDataFrame(
        [(1, "00", "2020-01-03", 2020, "Big Man"), (2, "01", "2021-05-01", 2020, None), (1, "02", "2019-12-30", 2019, "guard")],
        "team_id long, game_id string, game_date string, season int, label string",
    ).withColumn("game_date", F.to_date("game_date"))
    assert FR.filter_games(df, team=1, years=(2020, 2021)).count() == 1
    assert FR.filter_games(df, seasons=[2020], ids=["01"]).count() == 1
    assert FR.filter_contains(df, "label", "BIG").count() == 1
    assert FR.filter_contains(df, "label", "big", case=True).count() == 0
    assert FR.filter_contains(df, "label", "^g", regex=True).count() == 1
    raw = spark.createDataFrame([("7.6",), ("n/a",), (None,)], "w string")
    got = [r["w"] for r in FR.coerce_numeric(raw, ["w"], fill=0, to_int=True).collect()]
    assert got == [7, 0, 0]
    lab = df.select(FR.map_labels("label", {"Big Man": "C"}).alias("a"), FR.map_labels("label", {"Big Man": "C"}, True).alias("b"))
    assert [tuple(r) for r in lab.collect()] == [("C", "C"), (None, None), (None, "guard")]


def test_union_dedupe_and_season_index(spark):
    a = spark.createDataFrame([(1, 2000, 5.0)], "player_id long, season int, x double")
    b = spark.createDataFrame([(1, 2002, "z"), (1, 2002, "z")], "player_id long, season int, y string")
    u = FR.union_seasons(a, b)
    assert set(u.columns) == {"player_id", "season", "x", "y"} and u.count() == 3
    assert FR.dedupe(u).count() == 2
    assert FR.dedupe(u, ["player_id"], [F.col("season").desc()]).first()["season"] == 2002
    assert [r["season"] for r in FR.distinct_values(u, "season").collect()] == [2000, 2002]
    tr = {r["season"]: r["season_idx"] for r in FR.season_index(u).collect()}
    sc = {r["season"]: r["season_idx"] for r in FR.season_index(u, "scoring").collect()}
    assert tr == {2000: 0, 2002: 2} and sc == {2000: 0, 2002: 1}


def test_position_group_urls_and_keys(spark):
    df = spark.createDataFrame([("G-F",), ("Center-Forward",), ("Forward-Guard",), ("",), (None,)], "p string")
    got = [r["g"] for r in df.select(C.position_group("p").alias("g")).collect()]
    assert got == ["Guard", "Center", "Forward", None, None]
    one = spark.createDataFrame([(5, "0022")], "id long, game string").select(
        C.entity_url("id", "https://img.example/{}.png").alias("u"), C.team_game_key("game", "id").alias("k")
    ).first()
    assert (one["u"], one["k"]) == ("https://img.example/5.png", "0022_5")


def test_weighted_team_scores(spark):
    prof = spark.createDataFrame(
        [(1, 100.0, 40.0, 20.0, 8.0, 5.0, 14.0, 10.0), (2, 110.0, 45.0, 25.0, 6.0, 4.0, 12.0, 12.0), (3, 95.0, 50.0, 22.0, 9.0, 7.0, 15.0, 8.0)],
        "team_id long, pts double, reb double, ast double, stl double, blk double, tov double, fg3m double",
    )
    out = {r["team_id"]: r for r in T.team_scores_weighted(prof).collect()}
    assert out[1]["off_score"] == pytest.approx(0.5 * 100 + 0.2 * 20 + 0.2 * 10 + 0.1 * 40)
    assert out[1]["def_score"] == pytest.approx(0.3 * 40 + 0.25 * 8 + 0.25 * 5 - 0.2 * 14)
    assert sum(r["off_z"] for r in out.values()) == pytest.approx(0.0, abs=1e-9)


def test_season_reads_and_csv(spark, tmp_root):
    df = spark.createDataFrame([(1, 2000, 1.0), (2, 2001, 2.0)], "player_id long, season int, v double")
    path = os.path.join(tmp_root, "seasons")
    K.publish(df, path)
    assert K.read_published(spark, path, [2001]).count() == 1
    csv = os.path.join(tmp_root, "csv")
    K.write_csv(df, csv)
    back = TB.read_csv(spark, csv, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_projection_trajectory_and_player_comparison(spark):
    m = spark.createDataFrame(
        [(1, 2020, 50.0, None, None, None, None, None), (1, 2021, 60.0, 61.0, 62.0, 63.0, 64.0, 65.0), (2, 2021, 70.0, None, None, None, None, None)],
        "player_id long, season int, score_100 double, proj_1 double, proj_2 double, proj_3 double, proj_4 double, proj_5 double",
    )
    tr = sorted(tuple(r) for r in SV.projection_trajectory(m).collect())
    assert tr == [(1, h, 2021 + h, 60.0 + h) for h in range(1, 6)]
    cmp = sorted(tuple(r) for r in SV.compare_players(m, 1, 2).collect())
    assert cmp == [(2020, 1, "player", 50.0), (2021, 1, "player", 60.0), (2021, 2, "peer", 70.0)]


def test_fuzzy_names_match_a_brute_force(spark):
    """Made-up names with up to three edits or with their words turned round."""
    rng = random.Random(4)
    words = ["marvin", "delacroix", "jo", "van", "oosterhuis", "li", "abernathy", "stone"]
    known = sorted({" ".join(rng.sample(words, rng.randint(1, 3))) for _ in range(60)})
    asked = []
    for name in known * 3:
        letters = list(name)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(letters))
            letters[at : at + rng.randint(0, 1)] = rng.choice(["x", "", "ab"])
        asked.append(" ".join(rng.sample(w := "".join(letters).split(), len(w))))

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    def score(a, b):
        return max(1 - distance(x, y) / max(len(x), len(y)) for x, y in ((a, b), (" ".join(sorted(a.split())), " ".join(sorted(b.split())))))

    want = {}
    for a in filter(None, asked):
        best = max((round(score(a, b), 9), -i) for i, b in enumerate(known))
        if best[0] >= 0.9:
            want[a] = -best[1]
    found = linkage.fuzzy_match(spark.createDataFrame([(a,) for a in asked], "norm string"), spark.createDataFrame(list(enumerate(known)), "player_id long, norm string"))
    assert len(want) > 40 and {r.norm: r.player_id for r in found.collect()} == want


def scan_steps(df) -> list[str]:
    """Of each scan in the plan, what its tasks do before their rows are shuffled."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [part for part in plan.split("Exchange")[1:] if "FileScan" in part]


def test_lines_are_dealt_by_key_before_they_are_sorted(spark, small_dir):
    (steps,) = scan_steps(PP.ingest_player_games(spark, small_dir))
    assert "Sort" not in steps and "WindowGroupLimit" not in steps


def test_copies_are_counted_after_rows_are_dealt_by_key(spark, small_dir):
    steps = [s for s in scan_steps(PR.data_audit(spark, small_dir)) if "player_name" in s]
    assert steps and not any("Aggregate" in s for s in steps)


def test_side_by_side_work_overlaps_and_keeps_its_order():
    both = threading.Barrier(2, timeout=30)
    assert side_by_side(lambda i: (both.wait(), i)[1], range(4), 2) == [0, 1, 2, 3]
