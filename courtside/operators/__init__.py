"""DataFrame -> DataFrame operators: cleaning, features, ratings, teams, careers, statistics and linkage."""
