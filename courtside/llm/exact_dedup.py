"""Exact duplicates by content hash.

Texts are compared after lower-casing A-Z. They are grouped by a 128-bit
digest, and inside a group by the text itself, so that two texts whose digests
collide stay apart. Both groupings happen in one aggregation: each task first
folds its own copies together, so a text copied a billion times reaches the
shuffle as one row per task.

Defined cases: a null text is an empty text; a row that repeats both id and
text is the same document and comes back once; a null id loses against any
other; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column | str = "text") -> Column:
    """The text with A-Z in lower case; ``lower`` does it faster where all characters are ASCII."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def content_digest(text: Column) -> Column:
    """The 128-bit digest that groups texts."""
    return F.unhex(F.md5(text))


def duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] = content_digest) -> DataFrame:
    """For each document the one of its group that stays: the largest id.

    Returns ``doc_id, keep_id, group_size`` (stored rows with this text),
    ``kept`` and ``text_sha256``.
    """
    texts = docs.select("doc_id", normalised().alias("body")).withColumn("digest", digest(F.col("body")))
    groups = (
        texts.groupBy("digest", "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("digest", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = texts.select("doc_id", "digest", F.sha2("body", 256).alias("text_sha256")).distinct()
    return members.join(groups, ["digest", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = content_digest) -> DataFrame:
    """The documents that stay, whole rows, one for each distinct text."""
    row = F.struct(*[docs[c] for c in docs.columns])
    body = normalised(docs["text"])
    groups = docs.select(digest(body).alias("digest"), body.alias("body"), row.alias("row"))
    kept = groups.groupBy("digest", "body").agg(F.max_by("row", F.struct("row.doc_id")).alias("row"))
    return kept.select("row.*")
