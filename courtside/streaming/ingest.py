"""Structured Streaming ingest: curated player games and running team standings.

Both streams read raw box-score files as they land, with the declared
schema, and keep their state keyed by the table key in the checkpointed
state store, so a restart resumes from the last committed micro-batch and
nothing is counted twice.

* Player games: per (player, game) the state keeps the row with the latest
  ``ingested_at`` and the ``ingested_at`` of every version seen, so copies
  don't count as versions. No row is dropped for
  lateness: a correction arriving months late still replaces the row.
  Each micro-batch upserts the changed keys into a published table,
  rewriting only the seasons it touched; rows failing validation
  go to a quarantine table with the failed rule.
* Team standings: copies of a team line are dropped by (team, game), and
  games, wins and losses are summed per (team, season); each micro-batch
  upserts the changed standings.

Tables change in one step after all files are written, and both upserts are
idempotent. A stop in mid-write leaves the table as it was before the
micro-batch, and the replayed micro-batch writes the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import columns as C
from courtside.operators import games as G
from courtside.session import materialize
from courtside.sources.sinks import publish, read_published
from courtside.sources.tables import SCHEMAS

PLAYER_KEYS = ["player_id", "game_id"]
STANDING_KEYS = ["team_id", "season"]
#: Bytes of the files that one micro-batch reads. Each micro-batch costs a round of state and table updates, however small it is.
BATCH_SIZE = 1 << 30
#: State grows with every key seen, so it is kept on disk with a bounded cache in memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def raw_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Raw lines of ``table`` landing in ``folder`` (declared schema), as single Parquet files or folders of them.

    A micro-batch takes ``max_files`` files, or files of ``BATCH_SIZE`` bytes in all if that is None.
    """
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if max_files is None else ("maxFilesPerTrigger", max_files)
    return spark.readStream.schema(SCHEMAS[table]).option(*limit).parquet(f"{folder}/{table}*.parquet")


def run_to_end(updates: DataFrame, write, checkpoint: str) -> None:
    """Pass the updates of every file now there to ``write`` and stop."""
    conf = updates.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        conf.set(name, value)
    try:
        stream = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
        stream.trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def latest_player_lines(raw: DataFrame) -> DataFrame:
    """Streaming state per (player, game): the latest version and the times of all versions, which are counted."""
    parsed = G.parse_player_lines(raw)
    others = [c for c in parsed.columns if c not in PLAYER_KEYS]
    return parsed.groupBy(*PLAYER_KEYS).agg(
        F.max_by(F.struct(*others), "ingested_at").alias("_row"),
        F.size(F.collect_set("ingested_at")).cast("long").alias("version_count"),
    ).select(*PLAYER_KEYS, *[F.col(f"_row.{c}").alias(c) for c in others], "version_count")


def replace_keys(spark: SparkSession, path: str, changed: DataFrame, rows: DataFrame, keys: list[str]) -> None:
    """In the published table at ``path``, drop the rows of the ``changed`` keys and add ``rows``.

    Only the seasons holding changed keys are read and rewritten.
    """
    seasons = [r.season for r in changed.select("season").distinct().collect()]
    current = read_published(spark, path, seasons)
    if current is not None:
        rows = current.join(changed.select(*keys), keys, "left_anti").unionByName(rows)
    publish(rows, path, replaced=seasons)


def player_games_writer(target: str, quarantine: str):
    """foreachBatch sink: latest valid rows to ``target``, failing ones to ``quarantine``."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        checked = materialize(batch.withColumn("reason", G.validation_reason(batch)))
        changed = checked.select(*PLAYER_KEYS, "season")
        good = checked.where(F.col("reason").isNull()).drop("reason")
        bad = checked.where(F.col("reason").isNotNull())
        replace_keys(spark, target, changed, good, PLAYER_KEYS)
        replace_keys(spark, quarantine, changed, bad, PLAYER_KEYS)

    return write


def run_player_games(
    spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Process every file now in ``source`` and stop; a later call resumes from the checkpoint."""
    lines = latest_player_lines(raw_stream(spark, source, "player_box", max_files))
    run_to_end(lines, player_games_writer(target, quarantine), checkpoint)


def standings_updates(raw: DataFrame) -> DataFrame:
    """Streaming games, wins and losses per (team, season) over distinct regular-season team lines."""
    lines = raw.where(C.is_regular("season_id")).select(
        "team_id", "game_id", C.season_from_id("season_id").alias("season"), C.win_flag("wl").alias("win")
    ).dropDuplicates(["team_id", "game_id"])
    return lines.groupBy(*STANDING_KEYS).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("win") == 1).alias("wins"),
        F.count_if(F.col("win") == 0).alias("losses"),
    )


def standings_writer(target: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        stored = materialize(batch)
        replace_keys(batch.sparkSession, target, stored, stored, STANDING_KEYS)

    return write


def run_team_standings(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None) -> None:
    run_to_end(standings_updates(raw_stream(spark, source, "team_box", max_files)), standings_writer(target), checkpoint)
