"""Grouped evaluation metrics: one job scores every team (or model) at once.

Inputs are pair tables with the group columns ``by``, a ``score`` and a 0/1
``label`` (``id`` as the tie-breaker where order matters).  Curve metrics
start from :func:`score_curve`: one row per group and distinct score with
running true and false positive counts from bucketed prefix sums, so no group
is sorted in a single task.  Top-k metrics use ``row_number() <= k``, which
Spark plans with a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity.operators.ordering import assign_buckets, buckets_for, desc, running_sums, with_next

INF = float("inf")


def score_curve(pairs: DataFrame, by: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Per group and distinct score (descending): pos, neg, running tp, fp and totals p_total, n_total."""
    by = list(by)
    per_score = pairs.groupBy(*by, "score").agg(
        F.sum(F.col("label")).cast("long").alias("pos"),
        F.sum(F.lit(1) - F.col("label")).cast("long").alias("neg"))
    summed = running_sums(per_score, [desc("score")], ["pos", "neg"], by=by, buckets=buckets)
    return summed.select(*by, "score", "pos", "neg", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
                         F.col("total_pos").alias("p_total"), F.col("total_neg").alias("n_total"))


def auc_from_curve(curve: DataFrame, by: Sequence[str], name: str = "auc_roc") -> DataFrame:
    """ROC area with ties counted one half; null without a positive or a negative."""
    area = F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0))
    p, n = F.first("p_total"), F.first("n_total")
    return curve.groupBy(*by).agg(F.when((p > 0) & (n > 0), area / (p.cast("double") * n)).alias(name))


def auc_pr_from_curve(curve: DataFrame, by: Sequence[str], name: str = "auc_pr") -> DataFrame:
    """Trapezoid area of the precision-recall curve starting at (recall 0, precision 1); null without positives."""
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    prev = F.coalesce(F.try_divide(F.col("tp") - F.col("pos"),
                                   F.col("tp") + F.col("fp") - F.col("pos") - F.col("neg")), F.lit(1.0))
    step = F.try_divide("pos", "p_total") * (prec + prev) / 2.0
    return curve.groupBy(*by).agg(F.when(F.first("p_total") > 0, F.sum(step)).alias(name))


def roc_points(curve: DataFrame, by: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Thinned ROC curve: (0, 0) at threshold +inf, then kept points with 0-based ``point``.

    A point other than the first and last score is dropped when its (pos, neg)
    equal those of the next lower score.
    """
    by = list(by)
    if buckets is None:
        buckets = buckets_for(curve.count())
    b = assign_buckets(curve, [desc("score")], buckets)
    nxt = with_next(b, [desc("score")], ["pos", "neg"], by, single=buckets <= 1)
    ends = curve.groupBy(*by).agg(F.max("score").alias("_hi"), F.min("score").alias("_lo"))
    marked = nxt.join(ends, by, "inner")
    interior = (F.col("score") != F.col("_hi")) & (F.col("score") != F.col("_lo"))
    same_as_next = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
    kept = marked.where(~(interior & F.coalesce(same_as_next, F.lit(False)))).select(
        *by, "_bucket", "score", "tp", "fp", "p_total", "n_total", F.lit(1).alias("_one"))
    numbered = running_sums(kept, [desc("score")], ["_one"], by=by, buckets=buckets)
    points = numbered.select(
        *by, F.col("cum__one").cast("int").alias("point"), F.col("score").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("n_total")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("p_total")).alias("tpr"))
    starts = curve.groupBy(*by).agg(
        F.lit(0).alias("point"), F.lit(INF).alias("threshold"),
        F.when(F.first("n_total") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.first("p_total") > 0, F.lit(0.0)).alias("tpr"))
    return starts.unionByName(points)


def recall_at_fpr(points: DataFrame, by: Sequence[str], target: float = 0.05) -> DataFrame:
    """TPR of the last kept point with FPR at most ``target``; null without negatives."""
    return points.groupBy(*by).agg(F.lit(float(target)).alias("target"),
                                   F.max(F.when(F.col("fpr") <= target, F.col("tpr"))).alias("recall"))


def _bround_finite(c: Column, places: int) -> Column:
    return F.when(F.abs(c) == INF, c).otherwise(F.bround(c, places))


def threshold_table(points: DataFrame, by: Sequence[str], max_fpr: float = 0.1, places: int = 2) -> DataFrame:
    """Rounded curve points; per rounded FPR the highest rounded threshold (earliest on ties), 0 < FPR <= max."""
    by = list(by)
    r = points.select(*by, "point", _bround_finite(F.col("fpr"), places).alias("fpr"),
                      _bround_finite(F.col("tpr"), places).alias("tpr"),
                      _bround_finite(F.col("threshold"), places).alias("threshold"))
    best = r.groupBy(*by, "fpr").agg(F.max_by(F.struct("tpr", "threshold"),
                                              F.struct(F.col("threshold"), -F.col("point"))).alias("b"))
    return best.where((F.col("fpr") > 0) & (F.col("fpr") <= max_fpr)).select(
        *by, "fpr", F.col("b.tpr").alias("tpr"), F.col("b.threshold").alias("threshold"))


def top_ranked(pairs: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """The ``k`` best pairs of each group by score (descending), ties by id, with their 1-based ``rn``."""
    w = Window.partitionBy(*by).orderBy(F.col("score").desc_nulls_last(), F.col("id").asc_nulls_first())
    return pairs.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)


def precision_at_k(pairs: DataFrame, by: Sequence[str], ks: Sequence[int] = (100, 500, 1000)) -> DataFrame:
    """Mean label of the first min(k, n) pairs for each k: columns by, k, precision."""
    top = top_ranked(pairs, by, max(ks))
    wide = top.groupBy(*by).agg(*[F.avg(F.when(F.col("rn") <= k, F.col("label"))).alias(f"p{k}") for k in ks])
    rows = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"p{k}").cast("double").alias("precision")) for k in ks])
    return wide.select(*by, F.inline(rows))


def average_precision(pairs: DataFrame, by: Sequence[str], k: int = 1000) -> DataFrame:
    """Both averages of precision over the first k pairs: ``map_at_k`` (over min(k, P)) and ``ap_at_k`` (over hits)."""
    by = list(by)
    top = top_ranked(pairs, by, k)
    w = Window.partitionBy(*by).orderBy("rn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hits = top.withColumn("hits", F.sum("label").over(w))
    sums = hits.groupBy(*by).agg(
        F.sum(F.when(F.col("label") == 1, F.col("hits") / F.col("rn"))).alias("s"),
        F.sum("label").alias("h"))
    positives = pairs.groupBy(*by).agg(F.sum("label").alias("P"))
    out = positives.join(sums, by, "left")
    s = F.coalesce(F.col("s"), F.lit(0.0))
    return out.select(
        *by,
        F.when(F.col("P") > 0, s / F.least(F.lit(k), F.col("P"))).otherwise(0.0).alias("map_at_k"),
        F.when(F.coalesce(F.col("h"), F.lit(0)) > 0, s / F.col("h")).otherwise(0.0).alias("ap_at_k"))


def f1_counts(pairs: DataFrame, by: Sequence[str], threshold: float | None = 0.5, pred: str = "score") -> DataFrame:
    """tp, fp, fn and positive-class F1 (0 when undefined) of predictions at ``threshold`` (or 0/1 ``pred``)."""
    predicted = (F.col(pred) >= threshold) if threshold is not None else (F.col(pred) == 1)
    actual = F.col("label") == 1
    agg = pairs.groupBy(*by).agg(
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & actual).alias("fn"))
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return agg.withColumn("f1", F.when(den > 0, 2.0 * F.col("tp") / den).otherwise(0.0))


def regression_errors(pairs: DataFrame, by: Sequence[str], pred: str = "prediction", truth: str = "truth") -> DataFrame:
    """rmse, mae and r2 (1 - SSE / SST; 1 or 0 for a constant truth) per group."""
    err = F.col(truth) - F.col(pred)
    agg = pairs.groupBy(*by).agg(
        F.avg(err * err).alias("_mse"), F.avg(F.abs(err)).alias("mae"), F.var_pop(truth).alias("_var"))
    r2 = F.when(F.col("_var") == 0, F.when(F.col("_mse") == 0, 1.0).otherwise(0.0)).otherwise(
        F.lit(1.0) - F.col("_mse") / F.col("_var"))
    return agg.select(*by, F.sqrt("_mse").alias("rmse"), "mae", r2.alias("r2"))


def flag_auc(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """ROC area of hard flags (``score`` holds the flag); 0 when the truth has one class."""
    curve = score_curve(pairs, by)
    auc = auc_from_curve(curve, by, "flag_auc")
    return auc.select(*by, F.coalesce(F.col("flag_auc"), F.lit(0.0)).alias("flag_auc"))


def relative_bin(c: Column, bits: int = 10) -> Column:
    """The score truncated toward zero to ``bits + 1`` significant bits: monotone and scale-free."""
    a = F.abs(c)
    e = F.floor(F.log2(a))
    e = F.when(F.pow(F.lit(2.0), e) > a, e - 1).when(F.pow(F.lit(2.0), e + 1) <= a, e + 1).otherwise(e)
    step = F.pow(F.lit(2.0), e - bits)
    return F.when(c == 0, F.lit(0.0)).otherwise(F.signum(c) * F.floor(a / step) * step)


def approx_auc(pairs: DataFrame, by: Sequence[str], tolerance: float = 0.002, bits: int = 10,
               buckets: int | None = None) -> DataFrame:
    """ROC area from scores binned to ``bits + 1`` significant bits, within ``tolerance`` of the exact area.

    Binning only misjudges (positive, negative) pairs that share a bin but not
    a score, at most half a pair each, so per group the error is at most
    0.5 * sum(pos_b * neg_b over bins holding several scores) / (P * N).  Groups
    whose bound exceeds ``tolerance`` (only their names reach the driver) are
    scored exactly instead.
    """
    by = list(by)
    bins = pairs.groupBy(*by, relative_bin(F.col("score"), bits).alias("_bin")).agg(
        F.sum("label").cast("long").alias("pos"), F.sum(F.lit(1) - F.col("label")).cast("long").alias("neg"),
        (F.min("score") < F.max("score")).alias("_mixed")).withColumnRenamed("_bin", "score")
    summed = running_sums(bins, [desc("score")], ["pos", "neg"], by=by, buckets=buckets)
    area = F.sum(F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") / 2.0))
    slack = F.sum(F.when(F.col("_mixed"), F.col("pos").cast("double") * F.col("neg")).otherwise(0.0))
    p, n = F.first("total_pos"), F.first("total_neg")
    both = (p > 0) & (n > 0)
    est = summed.groupBy(*by).agg(F.when(both, area / (p.cast("double") * n)).alias("auc_roc"),
                                  F.when(both, 0.5 * slack / (p.cast("double") * n)).otherwise(0.0).alias("_bound"))
    loose = [tuple(r) for r in est.where(F.col("_bound") > tolerance).select(*by).collect()]
    if not loose:
        return est.select(*by, "auc_roc")
    cond = None
    for key in loose:
        match = None
        for c, v in zip(by, key):
            m = F.col(c) == F.lit(v)
            match = m if match is None else match & m
        cond = match if cond is None else cond | match
    exact = auc_from_curve(score_curve(pairs.where(cond), by, buckets), by)
    return est.where(~cond).select(*by, "auc_roc").unionByName(exact)
