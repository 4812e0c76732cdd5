"""Controlled defects for stress copies of any keyed table.

Each defect is a projection driven by keyed uniform draws (seed, defect tag,
column and row key), so the dirty copy is reproducible, survives retries and
needs no shuffle; only the appended copies need a join between drawn positions
and row positions.  Rates follow the cleaning pipeline's expectations: cell
nulls, case noise, padding, outliers, repeated rows and orphan keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.functions.draws import keyed_uniform
from propensity.operators.ordering import asc, global_positions

# Case and blank variants applied by case noise, in draw order.
CASE_VARIANTS = ("upper", "lower", "title", "leading_space", "trailing_space")


def inject_cell_nulls(df: DataFrame, key: str, pct: float, exclude: Sequence[str] = (), seed: int = 42) -> DataFrame:
    """Null out cells as if int(n * pct) cells were drawn with replacement over the non-excluded columns."""
    cols = [c for c in df.columns if c != key and c not in exclude]
    p = 1.0 - math.exp(-pct / len(cols))
    return df.withColumns({c: F.when(keyed_uniform(key, f"null:{c}", seed) >= p, F.col(c)) for c in cols})


def title_case(text: Column) -> Column:
    """First letter of every word in upper case; underscores part words too, as in ``Credit_Card``."""
    return F.array_join(F.transform(F.split(text, "_"), F.initcap), "_")


def inject_case_noise(df: DataFrame, key: str, cols: Sequence[str], pct: float = 0.10, seed: int = 42) -> DataFrame:
    """With chance ``pct`` per cell: upper, lower or title case, or one leading or trailing blank; nulls kept."""
    out = {}
    for c in cols:
        hit = keyed_uniform(key, f"case:{c}", seed) < pct
        kind = F.floor(keyed_uniform(key, f"case-kind:{c}", seed) * len(CASE_VARIANTS)).cast("int")
        v = F.col(c)
        changed = (F.when(kind == 0, F.upper(v)).when(kind == 1, F.lower(v)).when(kind == 2, title_case(v))
                   .when(kind == 3, F.concat(F.lit(" "), v)).otherwise(F.concat(v, F.lit(" "))))
        out[c] = F.when(hit & v.isNotNull(), changed).otherwise(v)
    return df.withColumns(out)


def inject_padding(df: DataFrame, key: str, cols: Sequence[str], pct: float = 0.05, seed: int = 42) -> DataFrame:
    """With chance ``pct`` per cell, one blank on both sides; nulls kept."""
    return df.withColumns({c: F.when((keyed_uniform(key, f"pad:{c}", seed) < pct) & F.col(c).isNotNull(),
                                     F.concat(F.lit(" "), F.col(c), F.lit(" "))).otherwise(F.col(c)) for c in cols})


def inject_outliers(df: DataFrame, key: str, cols: Sequence[str], pct: float = 0.005, sds: float = 10.0,
                    seed: int = 42) -> DataFrame:
    """With chance ``pct`` per cell (nulls included), the value becomes mean +/- ``sds`` sample deviations.

    Mean and deviation are one aggregate row taken to the driver.
    """
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        m, s = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        sign = F.when(keyed_uniform(key, f"outlier-sign:{c}", seed) < 0.5, -1.0).otherwise(1.0)
        out[c] = F.when(keyed_uniform(key, f"outlier:{c}", seed) < pct, F.lit(m) + sign * F.lit(sds * s)).otherwise(
            F.col(c))
    return df.withColumns(out)


def inject_duplicates(df: DataFrame, key: str, pct: float = 0.01, seed: int = 42) -> DataFrame:
    """Append exactly int(n * pct) copies of rows drawn with replacement.

    Only keys and row hashes are sorted to number the rows; the drawn few then fetch their other columns.
    """
    n = df.count()
    k = int(n * pct)
    if k == 0:
        return df
    row = F.xxhash64(*df.columns).alias("_row")
    positioned = global_positions(df.select(F.col(key).alias("_key"), row), [asc("_key"), asc("_row")], rank_col="_pos")
    draws = df.sparkSession.range(k).select(
        (F.floor(keyed_uniform(F.col("id"), "duplicate", seed) * n) + 1).cast("long").alias("_pos"))
    drawn = draws.join(positioned, "_pos").groupBy("_key", "_row").agg(F.count("*").alias("_times"))
    picked = df.withColumn("_hash", row).join(drawn, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_hash") == F.col("_row")))
    copies = picked.dropDuplicates(["_key", "_row"]).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_times").cast("int"))))
    return df.unionByName(copies.select(*df.columns))


def inject_orphans(df: DataFrame, key: str, fk: str, pct: float = 0.005, seed: int = 42) -> DataFrame:
    """With chance ``pct`` per row, replace the foreign key by a fresh ``ORPHAN-`` id."""
    fresh = F.concat(F.lit("ORPHAN-"), F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key))), 1, 10))
    return df.withColumn(fk, F.when(keyed_uniform(key, "orphan", seed) < pct, fresh).otherwise(F.col(fk)))


def dirty_customers(customers: DataFrame, seed: int = 42) -> DataFrame:
    """A stress copy of clean customers with the extract defects, in order: nulls, case noise, padding,
    outliers, then appended copies."""
    key = "customer_id"
    out = inject_cell_nulls(customers, key, 0.12, seed=seed)
    out = inject_case_noise(out, key, ["state"], 0.10, seed)
    out = inject_padding(out, key, ["first_name", "last_name", "email", "city"], 0.05, seed)
    out = inject_outliers(out, key, ["annual_income", "credit_score"], 0.005, seed=seed)
    return inject_duplicates(out, key, 0.01, seed)


def dirty_products(products: DataFrame, seed: int = 42) -> DataFrame:
    """A stress copy of clean holdings: the extract defects, then holdings that point to unknown customers."""
    key = "account_id"
    out = inject_cell_nulls(products, key, 0.10, exclude=["customer_id"], seed=seed)
    out = inject_case_noise(out, key, ["product_type", "status"], 0.10, seed)
    out = inject_outliers(out, key, ["balance"], 0.005, seed=seed)
    return inject_orphans(inject_duplicates(out, key, 0.01, seed), key, "customer_id", 0.005, seed)


def dirty_digital(digital: DataFrame, seed: int = 42) -> DataFrame:
    """A stress copy of clean activity rows: the extract defects, then rows of unknown customers."""
    key = "customer_id"
    out = inject_cell_nulls(digital, key, 0.10, seed=seed)
    out = inject_case_noise(out, key, ["preferred_channel"], 0.10, seed)
    counts = ["avg_monthly_logins", "mobile_app_sessions_30d", "online_transactions_30d"]
    out = inject_outliers(out, key, counts, 0.005, seed=seed)
    return inject_orphans(inject_duplicates(out, key, 0.01, seed), key, key, 0.005, seed)


# First and second parts of generated ids: {prefix}{100..99998}-{10000..999998}.
ID_FIRST = (100, 99998)
ID_SECOND = (10000, 999998)
ID_SPACE = (ID_FIRST[1] - ID_FIRST[0] + 1) * (ID_SECOND[1] - ID_SECOND[0] + 1)


def _spreading_multiplier(space: int) -> int:
    """The largest integer up to ``space / golden ratio`` coprime to ``space``: consecutive numbers land far apart."""
    m = int(space * 0.6180339887498949)
    while math.gcd(m, space) != 1:
        m -= 1
    return m


ID_MULTIPLIER = _spreading_multiplier(ID_SPACE)


def id_index(number: Column, offset: int = 0) -> Column:
    """``(multiplier * number + offset) mod space``, a bijection of the id space.

    The product reaches about 1e21, past a long, so it is computed in decimal.
    """
    wide = "decimal(38,0)"
    return F.pmod(number.cast(wide) * F.lit(ID_MULTIPLIER).cast(wide) + F.lit(offset).cast(wide),
                  F.lit(ID_SPACE).cast(wide)).cast("long")


def id_map(keys: DataFrame, key: str, prefix: str, out: str = "new_id", seed: int = 42) -> DataFrame:
    """``(key, out)`` with a unique id ``{prefix}{first}-{second}`` for every distinct non-null key.

    Keys are numbered 1..n exactly (bucketed ranking in a keyed order), and
    ``(a * number + b) mod space`` with ``a`` coprime to the id space maps
    distinct numbers to distinct ids without any lookup table; ``a`` near
    ``space / golden ratio`` spreads the ids over the whole space.
    """
    second_n = ID_SECOND[1] - ID_SECOND[0] + 1
    offset = (seed * 104729) % ID_SPACE
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    numbered = global_positions(distinct.withColumn("_u", keyed_uniform(key, "id", seed)),
                                [asc("_u"), asc(key)], rank_col="_n")
    idx = id_index(F.col("_n"), offset)
    new = F.format_string(f"{prefix}%d-%d", (idx / second_n).cast("long") + ID_FIRST[0],
                          F.pmod(idx, F.lit(second_n)) + ID_SECOND[0])
    return numbered.select(key, new.alias(out))


def unique_ids(df: DataFrame, key: str, prefix: str, out: str = "new_id", seed: int = 42) -> DataFrame:
    """``df`` with ``out``, the unique id of its key (null for a null key); see :func:`id_map`."""
    return df.join(id_map(df, key, prefix, out, seed), key, "left")


def inject_row_nulls(df: DataFrame, key: str, pct: float, exclude: Sequence[str] = (), seed: int = 42) -> DataFrame:
    """A share ``pct`` of rows each lose exactly one column, picked by a keyed draw."""
    cols = [c for c in df.columns if c != key and c not in exclude]
    hit = keyed_uniform(key, "row-null", seed) < pct
    pick = F.floor(keyed_uniform(key, "row-null-column", seed) * len(cols)).cast("int")
    return df.withColumns({c: F.when(hit & (pick == i), F.lit(None)).otherwise(F.col(c)).cast(df.schema[c].dataType)
                           for i, c in enumerate(cols)})


def expand_holdings(df: DataFrame, key: str, count: str, types: Sequence[str], signal: str,
                    seed: int = 42) -> DataFrame:
    """One row per held type: the first ``count`` of ``types``, balance = max(0, signal * Normal(1, 0.3)), 2 places."""
    from propensity.functions.draws import keyed_normal

    held = df.select(key, signal, F.posexplode(F.slice(F.array(*[F.lit(t) for t in types]), 1,
                                                     F.greatest(F.col(count).cast("int"), F.lit(0))))
                     .alias("position", "product_type"))
    draw_key = F.concat_ws(":", F.col(key).cast("string"), F.col("position").cast("string"))
    balance = F.greatest(F.lit(0.0), F.col(signal) * (F.lit(1.0) + F.lit(0.3) * keyed_normal(draw_key, "balance", seed)))
    return held.select(key, "position", "product_type", F.round(balance, 2).alias("balance"))
