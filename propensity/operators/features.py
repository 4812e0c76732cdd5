"""Customer-level feature operators: demographics, activity, state rates, bins and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.functions.columns import age_bucket, channel_code, years_since
from propensity.operators.ordering import exact_quantiles

ACTIVITY_COUNTS = ["avg_monthly_logins", "mobile_app_sessions_30d", "online_transactions_30d"]


def demographics(customers: DataFrame, as_of: str) -> DataFrame:
    """Age, tenure and age band per customer at ``as_of``."""
    return customers.select(
        "customer_id",
        years_since("date_of_birth", as_of).alias("age"),
        years_since("account_open_date", as_of).alias("tenure_years"),
    ).withColumn("age_bucket", age_bucket("age"))


def digital_features(digital: DataFrame) -> DataFrame:
    """Activity total, mobile share and fixed channel code per activity row."""
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in ACTIVITY_COUNTS), F.lit(0.0))
    sessions = F.coalesce(F.col("mobile_app_sessions_30d"), F.lit(0.0))
    return digital.select(
        "customer_id", *ACTIVITY_COUNTS,
        total.alias("total_digital_activity"),
        F.when(total != 0, sessions / total).alias("mobile_ratio"),
        channel_code("preferred_channel").alias("channel_encoded"),
    )


def state_rates(customers: DataFrame, labels: DataFrame, label: str = "adopted_new_product") -> DataFrame:
    """Mean training label per non-null state (unsmoothed, a customer's own label included)."""
    return (customers.select("customer_id", "state").where(F.col("state").isNotNull())
            .join(labels.select("customer_id", label), "customer_id", "inner")
            .groupBy("state").agg(F.avg(label).alias("state_adopt_rate")))


def attach_state_rate(customers: DataFrame, rates: DataFrame) -> DataFrame:
    """Every customer with its state's rate; null for a null or unseen state.

    ``rates`` holds one row per state; AQE broadcasts it when its measured size
    is small and falls back to a skew-aware sort-merge join otherwise.
    """
    return customers.join(rates, "state", "left")


def equal_width_band(df: DataFrame, col: str, n_bins: int = 5, out: str = "band") -> DataFrame:
    """Right-closed equal-width bins 1..n over the observed range of ``col``.

    The first bin includes the minimum; a constant column takes the middle bin.
    The range is one global aggregate; only its two numbers reach the driver.
    """
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    x = F.col(col)
    if lo is None:
        band = F.lit(None)
    elif hi == lo:
        band = F.lit(1 + (n_bins + 1) // 2 - 1)
    else:
        raw = F.ceil((x - F.lit(lo)) / F.lit(hi - lo) * n_bins) - 1
        band = F.lit(1) + F.least(F.greatest(raw, F.lit(0)), F.lit(n_bins - 1))
    return df.withColumn(out, F.when(x.isNotNull(), band).cast("int"))


def above_percentile(df: DataFrame, col: str, pct: float = 50.0, out: str = "flag") -> DataFrame:
    """1 when ``col`` is strictly above its linearly interpolated percentile, else 0 (null gives 0)."""
    (cut,) = exact_quantiles(df, col, [pct / 100.0])
    flag = F.lit(0) if cut is None else F.when(F.col(col) > F.lit(cut), 1).otherwise(0)
    return df.withColumn(out, flag.cast("int"))


def _equal_width_bin(x, lo: float, hi: float, n_bins: int):
    """0-based right-closed equal-width bin over [lo, hi]; the middle bin for a constant column."""
    if hi == lo:
        return F.lit((n_bins + 1) // 2 - 1)
    raw = F.ceil((x - F.lit(lo)) / F.lit(hi - lo) * n_bins) - 1
    return F.least(F.greatest(raw, F.lit(0)), F.lit(n_bins - 1))


def _bounds(df: DataFrame, col: str, bounds: tuple | None):
    """The observed ``(min, max)`` of ``col``, unless already known."""
    return bounds if bounds is not None else tuple(df.agg(F.min(col), F.max(col)).first())


def bin_to_category(df: DataFrame, col: str, labels: list[str], out: str | None = None,
                    bounds: tuple | None = None) -> DataFrame:
    """Equal-width bins over the observed range of ``col`` mapped to ``labels`` in order; null stays null."""
    lo, hi = _bounds(df, col, bounds)
    if lo is None:
        return df.withColumn(out or col, F.lit(None).cast("string"))
    b = _equal_width_bin(F.col(col), lo, hi, len(labels))
    label = F.element_at(F.array(*[F.lit(v) for v in labels]), b.cast("int") + 1)
    return df.withColumn(out or col, F.when(F.col(col).isNotNull(), label))


def bin_to_int(df: DataFrame, col: str, low: int, high: int, out: str | None = None,
               bounds: tuple | None = None) -> DataFrame:
    """Equal-width bins over the observed range of ``col`` mapped to the integers ``low..high`` inclusive."""
    lo, hi = _bounds(df, col, bounds)
    if lo is None:
        return df.withColumn(out or col, F.lit(None).cast("long"))
    b = _equal_width_bin(F.col(col), lo, hi, high - low + 1)
    return df.withColumn(out or col, F.when(F.col(col).isNotNull(), (F.lit(low) + b).cast("long")))


def bin_to_range(df: DataFrame, col: str, key: str, low: float, high: float, n_bins: int = 1000,
                 decimals: int = 2, seed: int = 42, out: str | None = None,
                 bounds: tuple | None = None) -> DataFrame:
    """Re-scale ``col`` into [low, high]: equal-width bin, evenly spaced bin value, keyed jitter of at most a
    third of a step, rounding to ``decimals`` and clipping.  Bins are capped at the representable values."""
    from propensity.functions.draws import keyed_uniform

    n = max(1, min(n_bins, int(round((high - low) * 10 ** decimals)) + 1))
    lo, hi = _bounds(df, col, bounds)
    if lo is None:
        return df.withColumn(out or col, F.lit(None).cast("double"))
    step = (high - low) / (n - 1) if n > 1 else 0.0
    b = _equal_width_bin(F.col(col), lo, hi, n)
    jitter = (keyed_uniform(key, f"range:{col}", seed) * 2 - 1) * F.lit(step / 3.0)
    value = F.round(F.lit(low) + b * F.lit(step) + jitter, decimals)
    clipped = F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))
    return df.withColumn(out or col, F.when(F.col(col).isNotNull(), clipped))
