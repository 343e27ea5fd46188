"""Streams give the batch result for any micro-batch split, across a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from courtside.operators import games as G
from courtside.operators import teams as T
from courtside.sources.tables import read_table
from courtside.sources.sinks import read_published
from courtside.streaming import ingest as S

from tests.compare import rows_of, same_rows


def land(table, folder: str, name: str, parts: int, order: str | None) -> list[str]:
    """Write ``table`` as ``parts`` files, in ``order`` when given; returns the file paths."""
    if order:
        table = table.sort_by(order)
    n = table.num_rows
    step = max(1, -(-n // parts))
    paths = []
    for i in range(0, n, step):
        path = os.path.join(folder, f"{name}-{i // step:04d}.parquet")
        pq.write_table(table.slice(i, step), path)
        paths.append(path)
    return paths


def test_player_stream_matches_batch_across_restart(spark, odd_dir):
    raw = pq.read_table(f"{odd_dir}/player_box.parquet")
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    staged = os.path.join(work, "staged")
    os.makedirs(landing)
    os.makedirs(staged)
    # Arrival order: by ingested_at, so late corrections come in late files.
    files = land(raw, staged, "player_box", 6, "ingested_at")
    out = os.path.join(work, "out")
    for f in files[:3]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    S.run_player_games(spark, landing, f"{out}/curated", f"{out}/quarantine", f"{out}/ckpt", max_files=1)
    for f in files[3:]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    S.run_player_games(spark, landing, f"{out}/curated", f"{out}/quarantine", f"{out}/ckpt", max_files=2)
    # A restart with nothing new changes nothing.
    S.run_player_games(spark, landing, f"{out}/curated", f"{out}/quarantine", f"{out}/ckpt", max_files=2)

    got = read_published(spark, f"{out}/curated")
    want = G.ingest_player_games(read_table(spark, odd_dir, "player_box"))
    cols = [c for c in want.columns]
    assert same_rows(rows_of(got.select(*cols)), rows_of(want.select(*cols)))
    versions = read_table(spark, odd_dir, "player_box").groupBy("player_id", "game_id").agg(
        F.countDistinct("ingested_at").alias("version_count")
    )
    want_v = want.select("player_id", "game_id").join(versions, ["player_id", "game_id"])
    assert same_rows(rows_of(got.select("player_id", "game_id", "version_count")), rows_of(want_v))
    want_bad = G.quarantined_player_games(read_table(spark, odd_dir, "player_box")).count()
    got_bad = read_published(spark, f"{out}/quarantine").count()
    assert got_bad == want_bad


def test_standings_stream_counts_copies_once(spark, odd_dir):
    raw = pq.read_table(f"{odd_dir}/team_box.parquet")
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    # Unsorted files: copies of a line can land in different micro-batches.
    land(raw, landing, "team_box", 5, None)
    land(raw.filter(pc.equal(pc.bit_wise_and(pc.cast(raw["team_id"], "int64"), 1), 1)), landing, "team_box-copies", 2, None)
    out = os.path.join(work, "out")
    S.run_team_standings(spark, landing, f"{out}/standings", f"{out}/ckpt", max_files=1)
    got = read_published(spark, f"{out}/standings").select("team_id", F.col("season").cast("int"), "games", "wins", "losses")
    rec = T.team_records(G.clean_team_games(read_table(spark, odd_dir, "team_box")))
    want = rec.select(
        "team_id", F.col("season").cast("int"), "games", "wins", (F.col("decided") - F.col("wins")).alias("losses")
    )
    assert same_rows(rows_of(got), rows_of(want))


def test_small_files_share_a_micro_batch(spark, odd_dir, tmp_path):
    runs = {
        "player_box": lambda source, out: S.run_player_games(spark, source, f"{out}/curated", f"{out}/quarantine", f"{out}/ckpt"),
        "team_box": lambda source, out: S.run_team_standings(spark, source, f"{out}/standings", f"{out}/ckpt"),
    }
    for name, run in runs.items():
        landing, out = tmp_path / f"{name}-landing", tmp_path / f"{name}-out"
        landing.mkdir()
        assert len(land(pq.read_table(f"{odd_dir}/{name}.parquet"), str(landing), name, 6, None)) > 1
        run(str(landing), str(out))
        assert [f for f in os.listdir(out / "ckpt" / "commits") if f.isdigit()] == ["0"]


def test_a_season_that_loses_its_last_row_is_cleared(spark, tmp_root):
    path = os.path.join(tmp_root, "last_row")
    schema = "player_id int, game_id int, season int, pts int"
    keys = ["player_id", "game_id"]

    def put(changed, rows):
        S.replace_keys(spark, path, spark.createDataFrame(changed, schema), spark.createDataFrame(rows, schema), keys)
        return rows_of(read_published(spark, path).select(*keys, "season", "pts"))

    first = [(1, 1, 2000, 5), (2, 1, 2001, 7), (3, 1, None, 9)]
    assert put(first, first) == first
    assert put([(1, 1, 2000, 6)], []) == first[1:]
    assert put([(4, 1, None, 2)], [(4, 1, None, 2)]) == [*first[1:], (4, 1, None, 2)]
    assert put([(2, 1, 2001, 0), (3, 1, None, 0), (4, 1, None, 0)], []) == []
    assert put(first[:1], first[:1]) == first[:1]
