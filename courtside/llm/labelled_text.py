"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


PARTS = 64


def sample_by_label(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int) -> pd.DataFrame:
    """``text, label`` of up to ``per_label`` documents of each label, the same on every run.

    ``labels`` has ``doc_id, label``. Texts above ``max_chars`` characters and
    repeated texts are left out, so the sample's size is bounded; a label that only
    such long texts have is learnt from their first ``max_chars`` characters. A label's
    documents are dealt into ``PARTS`` parts that give equally many, so no task
    has to sort all documents of a common label.
    """
    code = F.xxhash64("doc_id")
    rank = F.row_number().over(Window.partitionBy("label", F.pmod(code, F.lit(PARTS))).orderBy(code, "doc_id"))
    picked = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label", rank.alias("rank")).where(F.col("rank") <= ceil(per_label / PARTS))
    texts = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    rows = texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label").toPandas()
    missing = {r.label for r in picked.select("label").distinct().collect()} - set(rows["label"])
    if missing:
        excerpts = docs.select("doc_id", F.substring("text", 1, max_chars).alias("text")).where("text <> ''")
        long = picked.where(F.col("label").isin(list(missing)))
        rows = pd.concat([rows, excerpts.join(F.broadcast(long), "doc_id").select("doc_id", "text", "label").toPandas()])
    return rows.sort_values(["doc_id", "text"]).drop_duplicates("text").reset_index(drop=True)
