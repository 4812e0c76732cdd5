"""Placeholder values and keyed draws for de-identified copies of a keyed table.

Every value is an expression of the row key (keyed ``md5`` draws), so a copy
is reproducible, needs no shuffle and survives task retries, and the same
source key always gets the same placeholder in every table it appears in.
Pools are short literal arrays: their size is fixed by the caller, never by
the data.  Placeholders are visibly fake (``fake_`` names, ``(555)`` phones,
``Fake St.`` addresses) so a copy is never mistaken for a real extract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.functions.draws import keyed_uniform

# Word pools for placeholder names, streets, companies and mail domains (made up, not real people).
FIRST_NAMES = ("Alex", "Blair", "Casey", "Dana", "Eli", "Frankie", "Gray", "Harper", "Indy", "Jules", "Kai", "Lee",
               "Morgan", "Noel", "Oakley", "Parker", "Quinn", "Riley", "Sage", "Taylor", "Umi", "Vic", "Wren",
               "Yael", "Zion")
LAST_NAMES = ("Abbott", "Baker", "Carter", "Dalton", "Ellis", "Fischer", "Garcia", "Hughes", "Ibarra", "Jensen",
              "Kowalski", "Lambert", "Moreno", "Novak", "Olsen", "Patel", "Quiroga", "Reyes", "Sato", "Turner",
              "Ueda", "Vargas", "Walsh", "Xu", "Young", "Zimmer")
STREETS = ("Maple", "Oak", "Cedar", "Pine", "Elm", "Birch", "Willow", "Aspen", "Spruce", "Juniper")
COMPANY_WORDS = ("Acme", "Globex", "Initech", "Umbrella", "Vandelay", "Hooli", "Stark", "Wayne", "Tyrell", "Soylent")
COMPANY_SUFFIXES = ("LLC", "Inc", "Group", "Partners", "and Sons")
MAIL_DOMAINS = ("example.com", "example.net", "example.org")

PLACEHOLDER_KINDS = ("email", "name", "first_name", "last_name", "phone", "address", "company", "fake_id", "blank")


def pool_draw(key: str | Column, pool: Sequence, tag: str, seed: int = 42) -> Column:
    """One value drawn uniformly, with replacement, from ``pool``; fixed by seed, tag and key."""
    if not pool:
        raise ValueError("pool is empty")
    idx = F.floor(keyed_uniform(key, tag, seed) * len(pool)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in pool]), idx)


def pool_sample(df: DataFrame, key: str, pool: Sequence, out: str, seed: int = 42) -> DataFrame:
    """Add ``out``, a uniform draw with replacement from ``pool`` for each row key."""
    return df.withColumn(out, pool_draw(key, pool, f"pool:{out}", seed))


def keyed_int(key: str | Column, low: int, high: int, tag: str, seed: int = 42) -> Column:
    """Uniform integer in ``low..high`` inclusive."""
    return (F.lit(low) + F.floor(keyed_uniform(key, tag, seed) * (high - low + 1))).cast("long")


def placeholder(kind: str, key: str | Column, tag: str = "", seed: int = 42) -> Column:
    """A visibly fake value of one kind for each key.

    ``email`` and ``name`` share their name draws, so a row's placeholder name
    and email address agree; ``fake_id`` is ``<10..900>-<1000..90000>`` and may repeat;
    ``blank`` is the empty string.
    """
    first = pool_draw(key, FIRST_NAMES, f"{tag}first", seed)
    last = pool_draw(key, LAST_NAMES, f"{tag}last", seed)
    if kind == "first_name":
        return F.concat(F.lit("fake_"), first)
    if kind == "last_name":
        return last
    if kind == "name":
        return F.concat(F.lit("fake_"), first, F.lit(" "), last)
    if kind == "email":
        return F.concat(F.lit("fake_"), F.lower(first), F.lit("."), F.lower(last), F.lit("@"),
                        pool_draw(key, MAIL_DOMAINS, f"{tag}domain", seed))
    if kind == "phone":
        return F.format_string("(555)%d-%d", keyed_int(key, 100, 999, f"{tag}phone1", seed),
                               keyed_int(key, 1000, 9999, f"{tag}phone2", seed))
    if kind == "address":
        return F.format_string("%d %s Fake St.", keyed_int(key, 1, 9999, f"{tag}building", seed),
                               pool_draw(key, STREETS, f"{tag}street", seed))
    if kind == "company":
        return F.concat_ws(" ", pool_draw(key, COMPANY_WORDS, f"{tag}company", seed),
                           pool_draw(key, COMPANY_SUFFIXES, f"{tag}suffix", seed))
    if kind == "fake_id":
        return F.format_string("%d-%d", keyed_int(key, 10, 900, f"{tag}fakeid1", seed),
                               keyed_int(key, 1000, 90000, f"{tag}fakeid2", seed))
    if kind == "blank":
        return F.lit("")
    raise ValueError(f"unknown placeholder kind {kind!r}; expected one of {PLACEHOLDER_KINDS}")


def placeholder_columns(df: DataFrame, key: str, kinds: dict[str, str], seed: int = 42,
                        keep_nulls: bool = True) -> DataFrame:
    """Replace (or add) each column of ``kinds`` with a placeholder of its kind, keyed on ``key``.

    With ``keep_nulls`` an existing null cell stays null, so the copy keeps the
    source's missing-value pattern.
    """
    cols = {}
    for col, kind in kinds.items():
        value = placeholder(kind, key, "", seed)
        if keep_nulls and col in df.columns:
            value = F.when(F.col(col).isNotNull(), value)
        cols[col] = value
    return df.withColumns(cols)


def draw_date(key: str | Column, first: str, last: str, tag: str, seed: int = 42) -> Column:
    """Uniform date in ``first..last`` inclusive (ISO dates)."""
    days = F.datediff(F.to_date(F.lit(last)), F.to_date(F.lit(first))) + 1
    return F.date_add(F.to_date(F.lit(first)), F.floor(keyed_uniform(key, tag, seed) * days).cast("int"))


def draw_weighted(key: str | Column, choices: Sequence[tuple[str, float]], tag: str, seed: int = 42) -> Column:
    """One of ``choices`` with probability proportional to its weight."""
    total = float(sum(w for _, w in choices))
    if total <= 0:
        raise ValueError("weights must sum to a positive number")
    u = keyed_uniform(key, tag, seed)
    expr = None
    cum = 0.0
    for value, weight in choices[:-1]:
        cum += weight / total
        expr = (F.when(u < F.lit(cum), F.lit(value)) if expr is None
                else expr.when(u < F.lit(cum), F.lit(value)))
    return F.lit(choices[0][0]) if expr is None else expr.otherwise(F.lit(choices[-1][0]))


def draw_columns(df: DataFrame, key: str, dates: dict[str, tuple[str, str]] | None = None,
                 categories: dict[str, Sequence[tuple[str, float]]] | None = None, seed: int = 42) -> DataFrame:
    """Add keyed draws: uniform dates in inclusive ranges and weighted categories."""
    cols = {c: draw_date(key, lo, hi, f"date:{c}", seed) for c, (lo, hi) in (dates or {}).items()}
    cols.update({c: draw_weighted(key, ch, f"category:{c}", seed) for c, ch in (categories or {}).items()})
    return df.withColumns(cols)
