"""Machine learning on the curated tables: splits, preprocessing, linear
models from distributed sufficient statistics, exact nearest neighbours,
MLlib pipelines and model reports."""
