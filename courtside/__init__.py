"""courtside: basketball box-score analytics on Spark.

From raw player and team box scores the package builds curated game tables,
player-season features, 0-100 player ratings, archetypes, team profiles and
styles, career leaderboards, data-quality reports, links to outside advanced
metrics, and MLlib models that project ratings and predict game winners.

Every operator is a ``DataFrame -> DataFrame`` function (or an MLlib
pipeline) so Catalyst plans the whole chain; ``courtside.plans`` wires the
operators to stored tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "ml"]
