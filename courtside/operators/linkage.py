"""Outside advanced metrics: table extraction and name linkage.

Stored pages of an advanced-stats site are parsed with native regular
expression functions (no HTML library, no Python UDF): the first ``<table>``
of each page, its lower header row, and one row per body ``<tr>``. Names are
then linked to player ids by exact, fuzzy and manual-alias matching on the
normalised name key.

The fuzzy step is an edit-distance join by pieces. A score of at least 90 bounds the
edits by a tenth of the longer name, so one of a few pieces of the candidate stands
unchanged in the other name, close to its place. Pairs come from an equi-join on such
pieces, each several letters long, and are verified with ``levenshtein``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import columns as C

LINK_COLUMNS = ["page_id", "row_pos", "season", "player_name", "player_id", "match_method", "win_shares", "vorp"]

_CELL = r"(?s)<t[dh][^>]*>(.*?)</t[dh]>"


def _cell_text(c: F.Column) -> F.Column:
    """Tag-free, entity-decoded, trimmed cell text."""
    t = F.regexp_replace(c, r"<[^>]+>", "")
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        t = F.replace(t, F.lit(ent), F.lit(ch))
    return F.trim(t)


def extract_stat_table(pages: DataFrame, columns: tuple[str, ...] = ("Player", "WS", "VORP")) -> DataFrame:
    """Rows of the first table of each page with the wanted columns.

    Pages whose html repeats an earlier page are dropped (the lowest page id
    is kept). Header names come from the lower header row, falling back to
    the upper cell when the lower one is blank. Repeated header rows inside
    the body are dropped; pages lacking a wanted column are skipped. Output:
    page_id, end_year, row_pos and one text column per wanted header.
    """
    first = pages.groupBy(F.sha2("html", 256).alias("_h")).agg(F.min("page_id").alias("page_id"))
    kept = pages.join(first.select("page_id"), "page_id", "left_semi")
    table = F.regexp_extract("html", r"(?s)<table.*?</table>", 0)
    t = kept.select("page_id", "end_year", table.alias("t"))
    head = F.regexp_extract("t", r"(?s)<thead[^>]*>(.*?)</thead>", 1)
    head_rows = F.regexp_extract_all(head, F.lit(r"(?s)<tr[^>]*>(.*?)</tr>"), 1)
    # Without a <thead>, the rows of header cells that open the table are the header.
    opening = F.regexp_extract("t", r"(?s)^<table[^>]*>\s*(?:<tbody[^>]*>)?((?:\s*<tr[^>]*>(?:\s*<th(?:(?!<td).)*?</th>)+\s*</tr>)+)", 1)
    head_rows = F.when(F.size(head_rows) > 0, head_rows).otherwise(F.regexp_extract_all(opening, F.lit(r"(?s)<tr[^>]*>(.*?)</tr>"), 1))
    body = F.regexp_extract("t", r"(?s)<tbody[^>]*>(.*?)</tbody>", 1)
    body = F.when(body != "", body).otherwise(F.col("t"))
    t = t.select(
        "page_id", "end_year",
        F.transform(F.regexp_extract_all(F.try_element_at(head_rows, F.lit(-1)), F.lit(_CELL), 1), _cell_text).alias("lower"),
        F.transform(
            F.regexp_extract_all(F.when(F.size(head_rows) > 1, F.try_element_at(head_rows, F.lit(-2))).otherwise(F.lit("")), F.lit(_CELL), 1),
            _cell_text,
        ).alias("upper"),
        F.regexp_extract_all(body, F.lit(r"(?s)<tr[^>]*>(.*?)</tr>"), 1).alias("rows"),
    )
    header = F.transform(
        "lower", lambda x, i: F.when(x == "", F.coalesce(F.get(F.col("upper"), i), x)).otherwise(x)
    )
    t = t.withColumn("header", header)
    idx = {c: F.array_position("header", F.lit(c)) for c in columns}
    has_all = None
    for c in columns:
        cond = idx[c] > 0
        has_all = cond if has_all is None else has_all & cond
    t = t.where(has_all).select("page_id", "end_year", *[idx[c].cast("int").alias(f"_i_{c}") for c in columns], F.posexplode("rows").alias("_pos", "row"))
    cells = F.transform(F.regexp_extract_all("row", F.lit(_CELL), 1), _cell_text)
    t = t.withColumn("cells", cells)
    vals = {c: F.get(F.col("cells"), F.col(f"_i_{c}") - 1) for c in columns}
    t = t.select("page_id", "end_year", "_pos", *[v.alias(c) for c, v in vals.items()])
    if "Player" in columns:
        t = t.where(F.coalesce(F.col("Player") != "Player", F.lit(True)))
    w = Window.partitionBy("page_id").orderBy("_pos")
    return t.withColumn("row_pos", F.row_number().over(w)).drop("_pos")


def candidate_names(games: DataFrame) -> DataFrame:
    """Normalised name -> lowest player id, over the clean games' names.

    Names are normalised once per distinct (id, name) pair, not per game.
    """
    pairs = games.where(F.col("player_name").isNotNull()).select("player_id", "player_name").distinct()
    named = pairs.select("player_id", C.normalize_name("player_name").alias("norm"))
    return named.where(F.col("norm") != "").groupBy("norm").agg(F.min("player_id").alias("player_id"))


def _sorted_words(c: F.Column) -> F.Column:
    return F.array_join(F.array_sort(F.split(c, " ")), " ")


def _edits(length: F.Column, cutoff: float) -> F.Column:
    """The most edits between a text of this length and one that scores ``cutoff`` with it."""
    longest = F.floor(length * 100 / cutoff + 1e-9)
    return F.floor(longest * (100 - cutoff) / 100 + 1e-9).cast("int")


def _piece_bounds(df: DataFrame, length: str, cutoff: float) -> DataFrame:
    """One row for each piece ``_i`` of a text of ``length``, which is cut into one more piece than it can have edits."""
    cut = df.withColumn("_k", _edits(F.col(length), cutoff)).withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_k"))))
    at = lambda i: F.floor(i * F.col(length) / (F.col("_k") + 1)).cast("int")
    return cut.withColumn("_from", at(F.col("_i"))).withColumn("_size", at(F.col("_i") + 1) - F.col("_from"))


def _piece_pairs(queries: DataFrame, candidates: DataFrame, cutoff: float) -> DataFrame:
    """``qnorm, cnorm`` of all texts that share a piece where few enough edits would leave it.

    With at most ``k`` edits, one of ``k + 1`` pieces of the candidate stands unchanged in
    the query, moved by at most ``k``. ``queries`` has ``qnorm, qt``, ``candidates`` ``cnorm, ct``.
    """
    held = _piece_bounds(candidates.withColumn("_l", F.length("ct")), "_l", cutoff)
    held = held.select("cnorm", "_l", "_i", F.substring("ct", F.col("_from") + 1, F.col("_size")).alias("_piece"))
    n, k = F.length("qt"), _edits(F.length("qt"), cutoff) + 1
    lengths = F.explode(F.sequence(F.greatest(n - k, F.lit(1)), n + k))
    asked = _piece_bounds(queries.withColumn("_l", lengths), "_l", cutoff).where(F.abs(n - F.col("_l")) <= F.col("_k"))
    asked = asked.withColumn("_moved", F.explode(F.sequence(-F.col("_k"), F.col("_k")))).withColumn("_at", F.col("_from") + F.col("_moved")).where((F.col("_at") >= 0) & (F.col("_at") + F.col("_size") <= n))
    asked = asked.select("qnorm", "_l", "_i", F.substring("qt", F.col("_at") + 1, F.col("_size")).alias("_piece")).distinct()
    return asked.join(held, ["_l", "_i", "_piece"]).select("qnorm", "cnorm")


def fuzzy_match(queries: DataFrame, candidates: DataFrame, cutoff: float = 90.0) -> DataFrame:
    """Best candidate per query name with score >= ``cutoff``; ties to the lowest id.

    score = 100 (1 - levenshtein / longer length), the better of the plain
    and the word-sorted forms. ``queries`` has ``norm``; ``candidates`` has
    ``norm`` and ``player_id``.
    """
    qn = queries.select("norm").where(F.col("norm") != "").distinct()
    forms = []
    for fn in (lambda c: c, _sorted_words):
        qf = qn.select(F.col("norm").alias("qnorm"), fn(F.col("norm")).alias("qt"))
        forms.append(_piece_pairs(qf, candidates.select(F.col("norm").alias("cnorm"), fn(F.col("norm")).alias("ct")), cutoff))
    pairs = forms[0].unionByName(forms[1]).distinct()
    cands = candidates.select(F.col("norm").alias("cnorm"), "player_id")
    scored = pairs.join(cands, "cnorm")

    def score(a, b):
        longer = F.greatest(F.length(a), F.length(b))
        return F.lit(100.0) * (F.lit(1.0) - F.levenshtein(a, b) / longer)

    scored = scored.withColumn(
        "score", F.greatest(score(F.col("qnorm"), F.col("cnorm")), score(_sorted_words(F.col("qnorm")), _sorted_words(F.col("cnorm"))))
    ).where(F.col("score") >= cutoff)
    best = scored.groupBy("qnorm").agg(
        F.max_by("player_id", F.struct(F.col("score"), -F.col("player_id"))).alias("player_id"),
        F.max("score").alias("score"),
    )
    return best.select(F.col("qnorm").alias("norm"), "player_id", "score")


def link_external_metrics(table: DataFrame, games: DataFrame, aliases: DataFrame, cutoff: float = 90.0) -> DataFrame:
    """Attach player ids to extracted rows: exact, else fuzzy, else alias.

    ``table`` comes from ``extract_stat_table``; ``games`` is the clean game
    table; ``aliases`` maps a normalised alias to its target (NULL target:
    not a player).
    """
    rows = table.select(
        "page_id", "row_pos", (F.col("end_year") - 1).alias("season"),
        F.col("Player").alias("player_name"),
        C.normalize_name("Player").alias("norm"),
        F.nullif(F.col("WS"), F.lit("")).try_cast("double").alias("win_shares"),
        F.nullif(F.col("VORP"), F.lit("")).try_cast("double").alias("vorp"),
    )
    cands = candidate_names(games)
    exact = cands.select("norm", F.col("player_id").alias("_exact"))
    linked = rows.join(exact, "norm", "left")
    misses = linked.where(F.col("_exact").isNull()).select("norm").distinct()
    fuzzy = fuzzy_match(misses, cands, cutoff).select("norm", F.col("player_id").alias("_fuzzy"))
    alias = aliases.select(F.col("alias_norm").alias("norm"), F.col("target_norm")).join(
        cands.select(F.col("norm").alias("target_norm"), F.col("player_id").alias("_alias")), "target_norm"
    ).groupBy("norm").agg(F.min("_alias").alias("_alias"))
    linked = linked.join(fuzzy, "norm", "left").join(alias, "norm", "left")
    method = (
        F.when(F.col("_exact").isNotNull(), F.lit("exact"))
        .when(F.col("_fuzzy").isNotNull(), F.lit("fuzzy"))
        .when(F.col("_alias").isNotNull(), F.lit("alias"))
    )
    return linked.select(
        "page_id", "row_pos", "season", "player_name",
        F.coalesce("_exact", "_fuzzy", "_alias").alias("player_id"),
        method.alias("match_method"), "win_shares", "vorp", "norm",
    )


def unmatched_names(linked: DataFrame) -> DataFrame:
    """Distinct outside names left without a player id."""
    return linked.where(F.col("player_id").isNull()).select("player_name", F.col("norm").alias("name_norm")).distinct()


def first_link_per_player_season(linked: DataFrame) -> DataFrame:
    """One matched row per (player, season): the first by (page_id, row_pos)."""
    matched = linked.where(F.col("player_id").isNotNull())
    return matched.groupBy("player_id", "season").agg(
        F.min_by(F.struct("win_shares", "vorp"), F.struct("page_id", "row_pos")).alias("_m")
    ).select("player_id", "season", "_m.win_shares", "_m.vorp")
