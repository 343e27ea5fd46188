"""Shot-chart summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shot_profile(shots: DataFrame) -> DataFrame:
    """Make rate by shot distance and by court zone, in one grouped pass.

    Exact copies are removed first. Every shot feeds two (grouping, value)
    rows, so both groupings come from a single partial aggregate; a NULL zone
    is its own group.
    """
    distinct = shots.dropDuplicates()
    both = distinct.select(
        "shot_made_flag",
        F.stack(
            F.lit(2),
            F.lit("distance"), F.col("shot_distance").cast("string"),
            F.lit("zone"), F.col("shot_zone_basic"),
        ).alias("grouping", "value"),
    )
    out = both.groupBy("grouping", "value").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("shot_made_flag").cast("long").alias("made")
    )
    return out.withColumn("make_rate", F.col("made") / F.col("attempts"))


SHOT_PROFILE_SQL = """
WITH s AS (SELECT DISTINCT * FROM shot_chart)
SELECT 'distance' AS "grouping", CAST(shot_distance AS VARCHAR) AS value, count(*) AS attempts,
  sum(shot_made_flag) AS made, sum(shot_made_flag) / count(*) AS make_rate FROM s GROUP BY shot_distance
UNION ALL
SELECT 'zone', shot_zone_basic, count(*), sum(shot_made_flag), sum(shot_made_flag) / count(*) FROM s GROUP BY shot_zone_basic
"""
