"""Stored pages of every layout, streams over folder tables, and permutations of a whole table.

All rows are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from courtside.operators import linkage
from courtside.plans import team_models, tuning


def test_pages_without_table_or_thead(spark):
    head = "<tr><th>Player</th><th>WS</th><th>VORP</th></tr>"
    row = "<tr><td>{}</td><td>1.5</td><td>0.2</td></tr>"
    pages = [
        (1, 2024, f"<table><thead>{head}</thead><tbody>{row.format('Ann')}</tbody></table>"),
        (2, 2024, "<p>no table</p>"),
        (3, 2024, f"<table>{head}{row.format('Bo')}{row.format('Cy')}</table>"),
    ]
    rows = linkage.extract_stat_table(spark.createDataFrame(pages, "page_id long, end_year int, html string")).collect()
    assert sorted((r["page_id"], r["Player"]) for r in rows) == [(1, "Ann"), (3, "Bo"), (3, "Cy")]


def test_permutation_covers_the_whole_table(spark):
    rows = spark.range(500).select(F.col("id").alias("k"))
    me, partner = tuning.pair_rows(rows, ["k"], repeats=2)
    for numbered in (me, partner):
        got = numbered.groupBy("_rep").agg(F.collect_list("_pos").alias("p")).collect()
        assert all(sorted(r["p"]) == list(range(1, 501)) for r in got)


def test_pairs_of_many_teams(spark):
    teams = spark.range(250).select(F.col("id").alias("team_id"), F.lit(1.0).alias("pts"))
    assert team_models.pair_scores(teams, 0.0, {}, ["pts"]).count() == 250 * 249
