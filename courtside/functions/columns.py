"""Column expressions shared by the operators.

All of these are native Spark expressions, so they stay inside whole-stage
code generation. Every ratio goes through ``ratio`` (``try_divide``), which
returns NULL for a zero or NULL denominator instead of raising under ANSI
mode or producing infinity.
"""

from __future__ import annotations

import math
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Games in a full regular season; availability is games played over this.
SEASON_GAMES = 82

# Name suffixes dropped when names are compared across sources.
NAME_SUFFIXES = ("jr", "sr", "ii", "iii", "iv")

# Position codes and their display names.
POSITION_NAMES = {
    "G": "Guard",
    "F": "Forward",
    "C": "Center",
    "G-F": "Guard-Forward",
    "F-G": "Forward-Guard",
    "F-C": "Forward-Center",
    "C-F": "Center-Forward",
}


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as DOUBLE; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col_or(num).cast("double"), col_or(den).cast("double"))


def finite(c: str | Column) -> Column:
    """NaN and infinities become NULL, so averages skip them."""
    c = col_or(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(math.inf)), None).otherwise(c)


def strict_int(c: str | Column) -> Column:
    """Text that is exactly an optionally signed integer, as INT; else NULL."""
    t = F.trim(col_or(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def season_from_id(season_id: str | Column) -> Column:
    """Start year from a season id such as ``22023`` (its last four digits)."""
    s = col_or(season_id)
    return F.substring(s, -4, 4).try_cast("int")


def season_type(season_id: str | Column) -> Column:
    """``regular`` for ids starting with 2, ``playoffs`` for 4, else NULL."""
    first = F.substring(col_or(season_id), 1, 1)
    return F.when(first == "2", F.lit("regular")).when(first == "4", F.lit("playoffs"))


def is_regular(season_id: str | Column) -> Column:
    """Regular-season ids start with 2; written as a prefix test so Parquet scans can skip row groups."""
    return col_or(season_id).startswith("2")


def season_label(year: str | Column) -> Column:
    """1999 -> ``1999-00``."""
    y = col_or(year).cast("int")
    return F.format_string("%d-%02d", y, F.pmod(y + 1, F.lit(100)))


def season_start(label: str | Column) -> Column:
    """``1999-00`` -> 1999 (the first four characters)."""
    return F.substring(col_or(label), 1, 4).try_cast("int")


def game_date(text: str | Column) -> Column:
    """DATE from the first ten characters of ``YYYY-MM-DDT...``; NULL if bad."""
    return F.try_to_date(F.substring(col_or(text), 1, 10), "yyyy-MM-dd")


def is_home(matchup: str | Column) -> Column:
    """1 when the matchup text has ``vs.`` (home game), else 0."""
    return F.coalesce(col_or(matchup).contains("vs.").cast("int"), F.lit(0))


def opponent(matchup: str | Column) -> Column:
    """Trimmed text after ``vs.`` or ``@``; NULL when neither is present."""
    tail = F.regexp_extract(col_or(matchup), r"(?:vs\.|@)(.*)$", 1)
    return F.nullif(F.trim(tail), F.lit(""))


def win_flag(wl: str | Column) -> Column:
    """W -> 1, L -> 0, anything else -> NULL."""
    c = col_or(wl)
    return F.when(c == "W", F.lit(1)).when(c == "L", F.lit(0))


def height_cm(text: str | Column) -> Column:
    """``feet-inches`` -> centimetres; NULL unless exactly two integers."""
    t = F.regexp_replace(col_or(text), r"^\s+|\s+$", "")
    pat = r"^([0-9]+)-([0-9]+)$"
    feet = F.regexp_extract(t, pat, 1).try_cast("double")
    inches = F.regexp_extract(t, pat, 2).try_cast("double")
    return F.when(t.rlike(pat), F.lit(30.48) * feet + F.lit(2.54) * inches)


def weight_kg(text: str | Column) -> Column:
    """Pounds as text -> kilograms; NULL if not a number."""
    return finite(F.trim(col_or(text)).try_cast("double")) / F.lit(2.205)


def bmi(kg: str | Column, cm: str | Column) -> Column:
    metres = col_or(cm) / F.lit(100.0)
    return F.try_divide(col_or(kg), metres * metres)


def experience(text: str | Column, rookie: int | None = 0) -> Column:
    """Years of experience: ``R`` (rookie) -> ``rookie``, else the integer."""
    t = F.trim(col_or(text))
    return F.when(t == "R", F.lit(rookie).cast("int")).otherwise(strict_int(t))


def availability(gp: str | Column, games: int = SEASON_GAMES) -> Column:
    """Games played over a full season; not capped at 1."""
    return col_or(gp).cast("double") / F.lit(float(games))


def age_bucket(age: str | Column) -> Column:
    """Right-closed age bins (18,22], (22,26], (26,30], (30,34], (34,40]."""
    a = col_or(age)
    edges = [18, 22, 26, 30, 34, 40]
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (a > lo) & (a <= hi)
        label = F.lit(f"({lo}, {hi}]")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def position_name(code: str | Column) -> Column:
    """Position code -> display name; unknown codes pass through."""
    c = col_or(code)
    up = F.upper(F.trim(c))
    expr = None
    for k, v in POSITION_NAMES.items():
        expr = F.when(up == k, F.lit(v)) if expr is None else expr.when(up == k, F.lit(v))
    return expr.otherwise(c)


def clip(c: str | Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL."""
    c = col_or(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def rookie_potential(height: str | Column, age: str | Column) -> Column:
    """Fixed prospect formula: 50 + 0.1 (height_cm - 200) + 0.3 (age - 20)."""
    return F.lit(50.0) + F.lit(0.1) * (col_or(height) - 200) + F.lit(0.3) * (col_or(age) - 20)


# --- name normalisation -----------------------------------------------------

# Code point ranges whose compatibility decomposition can fold to ASCII:
# Latin-1 and Latin Extended, combining marks, Latin Extended Additional,
# general punctuation and spaces, letterlike symbols, number forms and the
# Latin ligatures.
_FOLD_RANGES = (
    (0x00A0, 0x036F),
    (0x1E00, 0x1EFF),
    (0x2000, 0x215F),
    (0xFB00, 0xFB06),
)


def _fold(ch: str) -> str:
    decomposed = unicodedata.normalize("NFKD", ch)
    return "".join(c for c in decomposed if not unicodedata.combining(c))


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, str, tuple[tuple[str, str], ...]]:
    """Fold table built once from ``unicodedata``.

    Returns the ``translate`` source and target for single-character folds,
    the characters to delete, and the pairs whose fold is several characters.
    """
    src, dst, delete, multi = [], [], [], []
    for lo, hi in _FOLD_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            out = _fold(ch)
            if out == ch:
                continue
            if out == "":
                delete.append(ch)
            elif len(out) == 1:
                src.append(ch)
                dst.append(out)
            else:
                multi.append((ch, out))
    return "".join(src), "".join(dst), "".join(delete), tuple(multi)


def strip_accents(text: str | Column) -> Column:
    """Compatibility-decompose and drop combining marks, as a native expression."""
    src, dst, delete, multi = _fold_tables()
    c = col_or(text)
    if multi:
        expanded = c
        for ch, out in multi:
            expanded = F.replace(expanded, F.lit(ch), F.lit(out))
        chars = "".join(ch for ch, _ in multi)
        c = F.when(c.rlike("[" + chars + "]"), expanded).otherwise(c)
    return F.translate(c, src + delete, dst)


def fold_text(text: str | Column) -> Column:
    """Accent-free, lower-case form used for case- and accent-blind search."""
    return F.lower(strip_accents(text))


def normalize_name(text: str | Column) -> Column:
    """Player name key used to match names across sources.

    Accents removed, hyphen and en dash to space, lower case, only a-z,
    digits and spaces kept, the suffix words jr, sr, ii, iii, iv dropped,
    spaces collapsed. NULL gives the empty string.
    """
    c = strip_accents(text)
    c = F.regexp_replace(c, "[-–]", " ")
    c = F.regexp_replace(F.lower(c), "[^a-z0-9 ]+", "")
    c = F.trim(c)
    c = F.regexp_replace(c, r"\b(" + "|".join(NAME_SUFFIXES) + r")\b", "")
    c = F.trim(F.regexp_replace(c, r"\s+", " "))
    return F.coalesce(c, F.lit(""))



def position_group(pos: str | Column) -> Column:
    """Broad group: whichever of Guard, Forward, Center appears first in the text, else from the first letter."""
    up = F.upper(F.trim(col_or(pos)))
    idx = {n: F.instr(up, n.upper()) for n in ("Guard", "Forward", "Center")}
    named = None
    for n, i in idx.items():
        cond = i > 0
        for m, j in idx.items():
            if m != n:
                cond = cond & ((j == 0) | (j > i))
        named = F.when(cond, F.lit(n)) if named is None else named.when(cond, F.lit(n))
    first = F.substring(up, 1, 1)
    letter = F.when(first == "G", F.lit("Guard")).when(first == "F", F.lit("Forward")).when(first == "C", F.lit("Center"))
    return F.coalesce(named, letter)


def entity_url(entity_id: str | Column, template: str) -> Column:
    """A photo or logo address from an id, e.g. ``template = "https://host/{}.png"``."""
    head, _, tail = template.partition("{}")
    return F.concat(F.lit(head), col_or(entity_id).cast("string"), F.lit(tail))


def team_game_key(game_id: str | Column, team_id: str | Column) -> Column:
    """Composite ``game_team`` key."""
    return F.concat_ws("_", col_or(game_id).cast("string"), col_or(team_id).cast("string"))
