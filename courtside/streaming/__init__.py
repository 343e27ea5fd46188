"""Structured Streaming jobs: curated player games and running team standings from landing box-score files."""
