"""Mixing sources to target weights along a training run.

Every source has a weight and a ramp: its share of the training stream at time
t (0 at the start, 1 at the end) is proportional to ``1 + ramp * (2t - 1)``.
Integrating that schedule gives the words a source has delivered by time t.
Documents of a source are laid end to end in a random but fixed order, and the
inverse of that integral turns the words before a document into its training
position. Sorting by position yields the stream.

A running total over a whole source would meet in one task. Documents are
therefore dealt to ``BUCKETS`` slices per source by the leading bits of their
hash; slice totals give each slice its start, and only the rest of the running
total is summed inside a slice.

Defined cases: a null text has size 0; the null source is a source and comes
last; sources without words get target 0; repeated rows are mixed as separate
documents; reruns give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import materialize

WEIGHTS = (3.0, 1.0, 2.0)
RAMPS = (0.5, 0.0, -0.5)
SHARE = 1.5
REPEATS = 2.0
BUCKETS = 4096


def word_count(text: Column | str = "text") -> Column:
    """Number of words ``[^\\x20\\x09-\\x0D]+``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], ramps: Sequence[float], share: float, repeats: float) -> DataFrame:
    """Words each source owes the mix, from ``mix_source, source, source_size``.

    All targets add up to ``share`` times all words and are in proportion to
    the weights, which repeat over the sources in code-point order. A source
    gives at most ``repeats`` times its own words; what it can't give goes to
    the others by weight. The common factor of the sources below their limit
    is the largest ``(rest of the words) / (rest of the weights)`` met while
    sources reach their limit in order of limit per weight.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1

    def pick(values: Sequence[float]) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (rank % len(values) + 1).cast("int"))

    s = sizes.select("*", pick(weights).alias("weight"), pick(ramps).alias("ramp"), (F.lit(repeats) * F.col("source_size")).alias("limit"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "mix_source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    rest = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    s = s.withColumn("factor", rest / F.sum("weight").over(onward))
    target = F.least("limit", F.max("factor").over(everything) * F.col("weight"))
    return s.select("mix_source", "source_size", "ramp", target.alias("target"))


def mix_documents(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    ramps: Sequence[float] = RAMPS,
    share: float = SHARE,
    repeats: float = REPEATS,
    size: Column | None = None,
) -> DataFrame:
    """Add to each document what the mix takes of it and when.

    ``mix`` is a struct: ``size, source_size, target`` (of its source),
    ``taken`` (words, repeats counted) and ``positions``, one training
    position for each pass over the document. ``size`` replaces the count of
    words in ``text``, for sizes that are known already. Where a source's target ends
    inside a document, ``taken`` counts its leading words up to there.
    """
    code = F.xxhash64("doc_id", "mix_size")
    dealt = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs["doc_id"],
        (word_count(docs["text"]) if size is None else size).alias("mix_size"),
        F.coalesce(F.concat(F.lit("="), docs["source"].cast("string")), F.lit("")).alias("mix_source"),
    ).withColumn("mix_hash", code)
    dealt = dealt.withColumn("mix_slice", F.shiftrightunsigned("mix_hash", 64 - (BUCKETS.bit_length() - 1)).cast("int"))

    slices = materialize(dealt.groupBy("mix_source", "mix_slice").agg(F.sum("mix_size").alias("words")))
    sizes = slices.groupBy("mix_source").agg(F.sum("words").alias("source_size"))
    name = F.when(F.col("mix_source") != "", F.substring("mix_source", 2, 2**31 - 1))
    targets = source_targets(sizes.withColumn("source", name), weights, ramps, share, repeats)
    earlier = Window.partitionBy("mix_source").orderBy("mix_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("mix_source", "mix_slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("slice_start")).join(targets, "mix_source")

    within = Window.partitionBy("mix_source", "mix_slice").orderBy("mix_hash", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.join(starts, ["mix_source", "mix_slice"]).withColumn("mix_start", F.col("slice_start") + F.sum("mix_size").over(within) - F.col("mix_size"))

    size, total, quota = F.col("mix_size"), F.col("source_size"), F.round("target").cast("long")
    passes = F.when(total > 0, F.floor(quota / total)).otherwise(0)
    part = F.greatest(F.lit(0), F.least(size, quota - passes * total - F.col("mix_start")))
    ramp = F.col("ramp")

    def position(turn: Column) -> Column:
        """The time at which the source has delivered the words before this pass."""
        done = (turn * total + F.col("mix_start")) / quota
        root = F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * done)
        return F.when(ramp == 0, done).otherwise((ramp - 1 + root) / (2 * ramp)) + F.lit(0.0)

    turns = (passes + F.when(part > 0, 1).otherwise(0)).cast("int")
    positions = F.when((turns > 0) & (size > 0), F.transform(F.sequence(F.lit(0), turns - 1), position)).otherwise(F.array().cast("array<double>"))
    mix = F.struct(
        size.alias("size"),
        total.alias("source_size"),
        "target",
        (size * passes + part).cast("long").alias("taken"),
        positions.alias("positions"),
    )
    return placed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "mix"], mix.alias("mix"))


def mixed_stream(docs: DataFrame, **how) -> DataFrame:
    """The training stream: whole documents in order of position, repeated ones once per pass.

    The document in which a source's target ends is given whole if at least
    half of it belongs to the mix, and otherwise not in that pass.
    """
    mixed = mix_documents(docs.select("doc_id", "source", "text", F.struct(*[docs[c] for c in docs.columns]).alias("whole")), **how)
    whole = F.slice("mix.positions", F.lit(1), F.round(F.col("mix.taken") / F.col("mix.size")).cast("int"))
    turns = mixed.where(F.col("mix.taken") > 0).withColumn("mix", F.explode(whole))
    return turns.orderBy("mix", "doc_id").select("whole.*")
