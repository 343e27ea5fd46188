"""Corpus jobs over a folder of tables; each takes ``(spark, root)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import compression_lm, exact_dedup, hard_negatives, language_id, license_scan, mixing, near_dedup, nearest_vectors, packing, quality, secret_scan, token_links, toxicity
from courtside.session import materialize


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the one kept of all documents that have its text."""
    return exact_dedup.duplicate_groups(_read(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a training mix takes of each document, in training order."""
    docs = materialize(_read(spark, root, "documents").select("doc_id", "source", mixing.word_count().alias("size")))
    mixed = mixing.mix_documents(docs, size=docs["size"]).select("doc_id", "source", "mix.*")
    return mixed.orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the class of near duplicates it belongs to."""
    return near_dedup.near_duplicate_classes(_read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and defaults to the
    environment variable ``TOKENIZER_DIR``.
    """
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_read(spark, root, "documents"), path.read_text(encoding="utf-8"))


def _remainder(divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log-probability, learnt from six sevenths of the documents."""
    held_out = _remainder(7) == 2
    scored = compression_lm.score_documents(_read(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity, learnt from two thirds of the labelled documents."""
    docs, held_out = _read(spark, root, "documents"), _remainder(3) == 1
    model = toxicity.train(docs, _read(spark, root, "labels").where(~held_out))
    scored = toxicity.score_documents(docs, model)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "spans")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learnt from four fifths of the documents."""
    docs, held_out = _read(spark, root, "documents"), _remainder(5) == 0
    model = language_id.train(docs, docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = _read(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors.nearest(vectors.where(F.col("id") % 20 == 0), vectors)


def license_families(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in each document and their families."""
    docs = _read(spark, root, "documents")
    return license_scan.scan_documents(docs, license_scan.train(docs))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality, with its source as host and the source's languages as paths."""
    docs = _read(spark, root, "documents")
    model = quality.train(docs, _read(spark, root, "labels"))
    return quality.score_documents(docs, model, F.col("source"), F.col("lang"))


def hard_negative_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth embedding and each of its positives, the rows of other labels that score nearly as high.

    Every seventh row counts with the next of the ten labels, which breaks up labels that follow the vectors too closely.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(_read(spark, root, "embeddings"), F.col("id") % 100 == 0, "vec_id", "embedding", label)


def token_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Links between the byte-level and the piece tokens of every document.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` and
    defaults to the environment variable ``TOKENIZER_DIR``.
    """
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    vocabulary, model = (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()
    return token_links.link_documents(_read(spark, root, "documents"), vocabulary, model)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document: how many of each known form, and where all of them stand."""
    found = secret_scan.scan_documents(_read(spark, root, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "other")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(written(known), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
