"""Validate and score every team's submissions and publish the leaderboard.

Plan shape: submission rows are landed into one long table (team, challenge,
id, prediction, flag) and joined once to the union of the four answer keys on
(challenge, id).  Validation, scoring and the leaderboard are grouped
aggregates over that one pair table, so every team and challenge is scored by
the same job and a broken file only yields error rows for its own pair: no
expression below can raise on bad values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensity.operators import metrics
from propensity.operators.ordering import buckets_for
from propensity.operators.spreading import spread
from propensity.sources.files import checkpointed, materialize
from propensity.sources.submissions import BY_NAME, CHALLENGES, answer_keys, land, registered_files, roster
from propensity.sources.tables import read_table

# Why a valid file can't be scored.
ONE_CLASS_MESSAGE = "all matched customers have the same label, so a ranking can't be judged"
NON_BINARY_FLAG_MESSAGE = "predicted flags must be 0 or 1"
NO_FILE_MESSAGE = "no submission file found"

# Primary metric of each challenge, averaged into the composite score.
PRIMARY = {"product_recommendation": "AUC-ROC", "fraud_detection": "AUC-PR",
           "cashflow_shortfall": "R²", "loan_default": "R²"}

# Metric display names per challenge kind and the leaderboard column suffix of each.
METRIC_NAMES = {
    "ranking": [("auc_roc", "AUC-ROC"), ("prec_at_100", "Prec@100"), ("prec_at_500", "Prec@500"),
                ("prec_at_1000", "Prec@1000"), ("map_at_1000", "MAP@1000")],
    "fraud": [("auc_pr", "AUC-PR"), ("f1", "F1"), ("recall_at_5_fpr", "Recall@5%FPR")],
    "amount": [("rmse", "RMSE"), ("mae", "MAE"), ("r2", "R²"), ("flag_auc", "AUC-ROC"), ("flag_f1", "F1")],
}
LEADERBOARD_COLUMNS = ["rank", "team", "composite"] + [
    f"{c.prefix}_{col}" for c in CHALLENGES for col, _ in METRIC_NAMES[c.kind]]


@dataclass
class Submissions:
    files: DataFrame
    rows: DataFrame
    keys: DataFrame
    challenges: list[str] | None = None


def load(spark: SparkSession, root: str, challenges: list[str] | None = None) -> Submissions:
    """Listing, rows and answer keys (of ``challenges`` only, when given)."""
    wanted = [c for c in CHALLENGES if challenges is None or c.name in challenges]
    tables = {c.answers: read_table(spark, root, c.answers) for c in wanted}
    return Submissions(read_table(spark, root, "submission_files"), read_table(spark, root, "submission_rows"),
                       answer_keys(tables, challenges), challenges)


def pairs_of(landed: DataFrame, keys: DataFrame, n_rows: int) -> DataFrame:
    """Every landed row (at most ``n_rows``) whose id equals an answer id of its challenge exactly; repeats stay repeated."""
    return spread(landed.where("id is not null"), ["challenge", "id"], n_rows).join(keys, on=["challenge", "id"], how="inner")


def truncate(c: Column) -> Column:
    """Truncate toward zero without an integer cast (which could overflow)."""
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("double")


def probability_pairs(pairs: DataFrame, challenge: str) -> DataFrame:
    """(team, id, score, label) of a probability challenge, null scores left out."""
    return pairs.where((F.col("challenge") == challenge) & F.col("prediction").isNotNull()).select(
        "team", "id", F.col("prediction").alias("score"), F.col("truth").cast("int").alias("label"))


def amount_pairs(pairs: DataFrame) -> DataFrame:
    """(team, challenge, prediction, truth) of the amount challenges, null predictions left out."""
    amount = [c.name for c in CHALLENGES if c.kind == "amount"]
    return pairs.where(F.col("challenge").isin(amount) & F.col("prediction").isNotNull()).select(
        "team", "challenge", "prediction", "truth")


def flag_pairs(pairs: DataFrame) -> DataFrame:
    """(team, challenge, score = truncated flag, label = true flag) of the amount challenges, null flags left out."""
    amount = [c.name for c in CHALLENGES if c.kind == "amount"]
    return pairs.where(F.col("challenge").isin(amount) & F.col("flag").isNotNull()).select(
        "team", "challenge", "id", truncate(F.col("flag")).alias("score"), F.col("truth_flag").alias("label"))


# ---------------------------------------------------------------- validation

def validation_messages(subs: Submissions, landed: DataFrame | None = None, pairs: DataFrame | None = None) -> DataFrame:
    """Messages per visible registered file: missing columns (then nothing else), missing ids, missing predictions."""
    landed = landed if landed is not None else land(subs.rows)
    wanted = ["team", "challenge", "id"]
    if pairs is None:
        found = pairs_of(landed.select(wanted), subs.keys.select("challenge", "id"), subs.rows.count())
    else:
        found = spread(pairs.select(wanted), ["challenge", "id"], pairs.count())
    reg = registered_files(subs.files)
    required = None
    for c in CHALLENGES:
        arr = F.array(*[F.lit(x) for x in c.required])
        required = F.when(F.col("challenge") == c.name, arr) if required is None else required.when(
            F.col("challenge") == c.name, arr)
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing_cols = F.filter(required, lambda x: ~F.array_contains(header, x))
    answers = subs.keys.groupBy("challenge").agg(F.count_distinct("id").alias("n_answers"))
    matched = found.select(wanted).distinct().groupBy("team", "challenge").agg(
        F.count(F.lit(1)).alias("matched"))
    nulls = landed.groupBy("team", "challenge").agg(
        F.count_if(F.col("prediction").isNull()).alias("m1"), F.count_if(F.col("flag").isNull()).alias("m2"))
    full = (reg.select("team", "challenge", missing_cols.alias("missing"))
            .join(answers, "challenge", "left").join(matched, ["team", "challenge"], "left")
            .join(nulls, ["team", "challenge"], "left"))
    d = F.col("n_answers") - F.coalesce(F.col("matched"), F.lit(0))
    m1, m2 = F.coalesce(F.col("m1"), F.lit(0)), F.coalesce(F.col("m2"), F.lit(0))
    first_pred = None
    second_pred = None
    for c in CHALLENGES:
        first_pred = (F.when(F.col("challenge") == c.name, F.lit(c.predictions[0])) if first_pred is None
                      else first_pred.when(F.col("challenge") == c.name, F.lit(c.predictions[0])))
        if len(c.predictions) > 1:
            second_pred = (F.when(F.col("challenge") == c.name, F.lit(c.predictions[1])) if second_pred is None
                           else second_pred.when(F.col("challenge") == c.name, F.lit(c.predictions[1])))
    checks = F.array(
        F.when(d > 0, F.concat(d.cast("string"), F.lit(" IDs in answer key not found in submission"))),
        F.when(m1 > 0, F.concat(m1.cast("string"), F.lit(" NaN values in '"), first_pred, F.lit("'"))),
        F.when(second_pred.isNotNull() & (m2 > 0),
               F.concat(m2.cast("string"), F.lit(" NaN values in '"), second_pred, F.lit("'"))),
    )
    column_msgs = F.transform("missing", lambda x: F.concat(F.lit("missing column '"), x, F.lit("'")))
    msgs = F.when(F.size("missing") > 0, column_msgs).otherwise(F.filter(checks, lambda x: x.isNotNull()))
    return full.select("team", "challenge", F.explode(msgs).alias("message"))


def scoring_failures(pairs: DataFrame, valid: DataFrame) -> DataFrame:
    """Messages for valid files that cannot be scored: one label class, or flags outside 0 and 1."""
    valid_pairs = pairs.join(valid, ["team", "challenge"], "left_semi")
    ranking = [c.name for c in CHALLENGES if c.kind == "ranking"]
    amount = [c.name for c in CHALLENGES if c.kind == "amount"]
    per = valid_pairs.groupBy("team", "challenge").agg(
        (F.min("truth") < F.max("truth")).alias("both_classes"),
        F.count_if(~truncate(F.col("flag")).isin(0.0, 1.0)).alias("bad_flags"))
    msg = (F.when(F.col("challenge").isin(ranking) & ~F.coalesce("both_classes", F.lit(False)), F.lit(ONE_CLASS_MESSAGE))
           .when(F.col("challenge").isin(amount) & (F.col("bad_flags") > 0), F.lit(NON_BINARY_FLAG_MESSAGE)))
    return per.select("team", "challenge", msg.alias("message")).where(F.col("message").isNotNull())


@dataclass
class Scored:
    """Everything the leaderboard needs, as lazy DataFrames over one pair table."""

    landed: DataFrame
    pairs: DataFrame
    validation: DataFrame
    failures: DataFrame
    scorable: DataFrame
    buckets: int


def landed_pairs(subs: Submissions) -> tuple[DataFrame, DataFrame, int]:
    """The (lazy) landing, the written pair table, and the bucket count its size calls for.

    The pair table is read by validation and by every metric, so it is written
    once; its row count bounds every per-score table derived from it.  The
    landing is a filter and projection of the rows and stays lazy: only the
    per-file null counts read it again.
    """
    landed = land(subs.rows, challenges=subs.challenges)
    pairs = materialize(pairs_of(landed, subs.keys, subs.rows.count()), "submission_pairs")
    return landed, pairs, buckets_for(pairs.count())


def prepare(subs: Submissions) -> Scored:
    landed, pairs, buckets = landed_pairs(subs)
    validation = checkpointed(validation_messages(subs, landed, pairs))
    reg = registered_files(subs.files).select("team", "challenge")
    valid = reg.join(validation.select("team", "challenge"), ["team", "challenge"], "left_anti")
    failures = checkpointed(scoring_failures(pairs, valid))
    scorable = valid.join(failures.select("team", "challenge"), ["team", "challenge"], "left_anti")
    return Scored(landed, pairs, validation, failures, scorable, buckets)


# ---------------------------------------------------------------- scores per challenge

def scorable_pairs(s: Scored, challenge: str) -> DataFrame:
    """The pairs of every file that has a score."""
    ok = s.scorable.where(F.col("challenge") == challenge)
    return s.pairs.where(F.col("challenge") == challenge).join(ok, ["team", "challenge"], "left_semi")


def ranking_scores(s: Scored) -> DataFrame:
    """auc_roc, prec_at_100/500/1000 and map_at_1000 of every scorable ranking file, 4 places."""
    p = probability_pairs(scorable_pairs(s, "product_recommendation"), "product_recommendation")
    auc = metrics.auc_from_curve(metrics.score_curve(p, ["team"], s.buckets), ["team"])
    prec = metrics.precision_at_k(p, ["team"]).groupBy("team").pivot("k", [100, 500, 1000]).agg(F.first("precision"))
    prec = prec.select("team", *[F.col(str(k)).alias(f"prec_at_{k}") for k in (100, 500, 1000)])
    ap = metrics.average_precision(p, ["team"], 1000).select("team", F.col("map_at_k").alias("map_at_1000"))
    out = auc.join(prec, "team", "left").join(ap, "team", "left")
    return out.select("team", *[F.bround(c, 4).alias(c) for c in
                                ["auc_roc", "prec_at_100", "prec_at_500", "prec_at_1000", "map_at_1000"]])


def fraud_scores(s: Scored) -> DataFrame:
    """auc_pr, f1 at 0.5 and recall_at_5_fpr of every scorable fraud file, 4 places."""
    p = probability_pairs(scorable_pairs(s, "fraud_detection"), "fraud_detection")
    curve = metrics.score_curve(p, ["team"], s.buckets)
    pr = metrics.auc_pr_from_curve(curve, ["team"])
    f1 = metrics.f1_counts(p, ["team"]).select("team", "f1")
    rec = metrics.recall_at_fpr(metrics.roc_points(curve, ["team"], s.buckets), ["team"], 0.05).select(
        "team", F.col("recall").alias("recall_at_5_fpr"))
    out = pr.join(f1, "team", "left").join(rec, "team", "left")
    return out.select("team", *[F.bround(c, 4).alias(c) for c in ["auc_pr", "f1", "recall_at_5_fpr"]])


def amount_scores(s: Scored, challenge: str) -> DataFrame:
    """rmse and mae (2 places), r2, flag_auc and flag_f1 (4 places) of every scorable amount file."""
    pairs = scorable_pairs(s, challenge)
    reg = metrics.regression_errors(amount_pairs(pairs), ["team"])
    fp = flag_pairs(pairs)
    fauc = metrics.flag_auc(fp, ["team"])
    ff1 = metrics.f1_counts(fp, ["team"], threshold=None).select("team", F.col("f1").alias("flag_f1"))
    out = reg.join(fauc, "team", "left").join(ff1, "team", "left")
    return out.select("team", F.bround("rmse", 2).alias("rmse"), F.bround("mae", 2).alias("mae"),
                      F.bround("r2", 4).alias("r2"), F.bround("flag_auc", 4).alias("flag_auc"),
                      F.bround("flag_f1", 4).alias("flag_f1"))


def challenge_scores(s: Scored) -> dict[str, DataFrame]:
    """The four score tables (one small row per scorable team), checkpointed since the leaderboard reads them twice."""
    return {"product_recommendation": checkpointed(ranking_scores(s)),
            "fraud_detection": checkpointed(fraud_scores(s)),
            "cashflow_shortfall": checkpointed(amount_scores(s, "cashflow_shortfall")),
            "loan_default": checkpointed(amount_scores(s, "loan_default"))}


def metrics_long(scores: dict[str, DataFrame]) -> DataFrame:
    """Every rounded metric as (team, challenge, metric, value)."""
    parts = []
    for name, df in scores.items():
        kind = BY_NAME[name].kind
        rows = F.array(*[F.struct(F.lit(label).alias("metric"), F.col(col).cast("double").alias("value"))
                         for col, label in METRIC_NAMES[kind]])
        parts.append(df.select("team", F.lit(name).alias("challenge"), F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def composite(files: DataFrame, long: DataFrame) -> DataFrame:
    """Per visible team: n_valid scored challenges and the mean primary metric, 4 places (null if none)."""
    primary = None
    for ch, metric in PRIMARY.items():
        cond = (F.col("challenge") == ch) & (F.col("metric") == metric)
        primary = cond if primary is None else primary | cond
    per = long.where(primary).groupBy("team").agg(
        F.count(F.lit(1)).cast("int").alias("n_valid"), F.avg("value").alias("_mean"))
    return roster(files).join(per, "team", "left").select(
        "team", F.coalesce(F.col("n_valid"), F.lit(0)).alias("n_valid"), F.bround("_mean", 4).alias("composite"))


def leaderboard(files: DataFrame, scores: dict[str, DataFrame]) -> DataFrame:
    """One row per visible team: rank, team, composite and every prefixed metric (null where unscored)."""
    comp = composite(files, metrics_long(scores))
    wide = comp
    for name, df in scores.items():
        c = BY_NAME[name]
        wide = wide.join(df.select("team", *[F.col(col).alias(f"{c.prefix}_{col}") for col, _ in METRIC_NAMES[c.kind]]),
                         "team", "left")
    order = Window.orderBy(F.col("composite").desc_nulls_last(), F.col("team").asc())
    return wide.withColumn("rank", F.row_number().over(order).cast("int")).select(*LEADERBOARD_COLUMNS)


def error_report(subs: Submissions, s: Scored) -> DataFrame:
    """(team, challenge, message) for missing files, validation errors and scoring failures."""
    pairs_of_roster = roster(subs.files).select(
        "team", F.explode(F.array(*[F.lit(c.name) for c in CHALLENGES])).alias("challenge"))
    present = registered_files(subs.files).select("team", "challenge")
    missing = pairs_of_roster.join(present, ["team", "challenge"], "left_anti").withColumn(
        "message", F.lit(NO_FILE_MESSAGE))
    return missing.unionByName(s.validation).unionByName(s.failures).orderBy("team", "challenge", "message")


# ---------------------------------------------------------------- standalone metric jobs

def _pairs(spark: SparkSession, root: str, challenges: list[str] | None = None) -> DataFrame:
    return _pairs_and_buckets(spark, root, challenges)[0]


def _pairs_and_buckets(spark: SparkSession, root: str, challenges: list[str] | None = None) -> tuple[DataFrame, int]:
    _, pairs, buckets = landed_pairs(load(spark, root, challenges))
    return pairs, buckets


def _curve(spark: SparkSession, root: str, challenge: str) -> tuple[DataFrame, int]:
    pairs, buckets = _pairs_and_buckets(spark, root, [challenge])
    return metrics.score_curve(probability_pairs(pairs, challenge), ["team"], buckets), buckets


def score_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return _curve(spark, root, "product_recommendation")[0]


def auc_roc_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.auc_from_curve(_curve(spark, root, "product_recommendation")[0], ["team"])


def roc_points_job(spark: SparkSession, root: str) -> DataFrame:
    curve, buckets = _curve(spark, root, "product_recommendation")
    return metrics.roc_points(curve, ["team"], buckets)


def threshold_table_job(spark: SparkSession, root: str) -> DataFrame:
    curve, buckets = _curve(spark, root, "product_recommendation")
    return metrics.threshold_table(metrics.roc_points(curve, ["team"], buckets), ["team"])


def auc_pr_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.auc_pr_from_curve(_curve(spark, root, "fraud_detection")[0], ["team"])


def precision_at_k_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.precision_at_k(probability_pairs(_pairs(spark, root, ["product_recommendation"]),
                                                    "product_recommendation"), ["team"])


def map_at_k_job(spark: SparkSession, root: str) -> DataFrame:
    p = probability_pairs(_pairs(spark, root, ["product_recommendation"]), "product_recommendation")
    return metrics.average_precision(p, ["team"], 1000).select("team", "map_at_k")


def ap_at_k_job(spark: SparkSession, root: str) -> DataFrame:
    p = probability_pairs(_pairs(spark, root, ["product_recommendation"]), "product_recommendation")
    return metrics.average_precision(p, ["team"], 1000).select("team", "ap_at_k")


def f1_at_threshold_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.f1_counts(probability_pairs(_pairs(spark, root, ["fraud_detection"]), "fraud_detection"),
                             ["team"], 0.5)


def recall_at_fpr_job(spark: SparkSession, root: str) -> DataFrame:
    curve, buckets = _curve(spark, root, "fraud_detection")
    return metrics.recall_at_fpr(metrics.roc_points(curve, ["team"], buckets), ["team"], 0.05)


AMOUNT = ["cashflow_shortfall", "loan_default"]


def regression_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.regression_errors(amount_pairs(_pairs(spark, root, AMOUNT)), ["team", "challenge"])


def flag_auc_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.flag_auc(flag_pairs(_pairs(spark, root, AMOUNT)), ["team", "challenge"])


def attach_truth_job(spark: SparkSession, root: str) -> DataFrame:
    return _pairs(spark, root).select("team", "challenge", "id", "prediction", "flag", "truth", "truth_flag")


def submission_landing_job(spark: SparkSession, root: str) -> DataFrame:
    subs = load(spark, root)
    return materialize(land(subs.rows).select("team", "challenge", "id", "prediction", "flag", "ingested_at"),
                       "submission_landing")


def validate_submissions_job(spark: SparkSession, root: str) -> DataFrame:
    return validation_messages(load(spark, root))


def missing_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Answer ids of each challenge that a visible team's file (with an id column) lacks."""
    subs = load(spark, root)
    with_id = None
    for c in CHALLENGES:
        cond = (F.col("challenge") == c.name) & F.array_contains(F.coalesce("header", F.array().cast("array<string>")),
                                                                  c.id_col)
        with_id = cond if with_id is None else with_id | cond
    files = registered_files(subs.files).where(with_id).select("team", "challenge")
    keys = subs.keys.select("challenge", "id").where("id is not null").distinct()
    present = landed_pairs(subs)[1].select("team", "challenge", "id").distinct()
    # complete files are left out by their count, so that only the others meet the answer ids
    counts = present.join(keys, ["challenge", "id"], "left_semi").groupBy("team", "challenge").agg(F.count("*").alias("n"))
    complete = counts.join(keys.groupBy("challenge").agg(F.count("*").alias("of")), "challenge").where("n = of")
    incomplete = files.join(complete, ["team", "challenge"], "left_anti")
    expected = incomplete.join(keys, "challenge")
    return expected.join(present, ["team", "challenge", "id"], "left_anti").select("team", "challenge", "id")


def score_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return ranking_scores(prepare(load(spark, root, ["product_recommendation"])))


def score_fraud_job(spark: SparkSession, root: str) -> DataFrame:
    return fraud_scores(prepare(load(spark, root, ["fraud_detection"])))


def score_cashflow_job(spark: SparkSession, root: str) -> DataFrame:
    return amount_scores(prepare(load(spark, root, ["cashflow_shortfall"])), "cashflow_shortfall")


def score_loan_job(spark: SparkSession, root: str) -> DataFrame:
    return amount_scores(prepare(load(spark, root, ["loan_default"])), "loan_default")


def team_metrics_long_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics_long(challenge_scores(prepare(load(spark, root))))


def composite_score_job(spark: SparkSession, root: str) -> DataFrame:
    subs = load(spark, root)
    return composite(subs.files, metrics_long(challenge_scores(prepare(subs))))


def submission_error_report_job(spark: SparkSession, root: str) -> DataFrame:
    subs = load(spark, root)
    return materialize(error_report(subs, prepare(subs)), "submission_errors")


def leaderboard_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the error table and the leaderboard; returns the written leaderboard."""
    subs = load(spark, root)
    s = prepare(subs)
    materialize(error_report(subs, s), "submission_errors")
    return materialize(leaderboard(subs.files, challenge_scores(s)), "leaderboard")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent formulations over views named after the tables: the ROC area by
# average ranks (Mann-Whitney), curves and top-k by plain windows.

_PAIRS_SQL = r"""
WITH landed AS (
  SELECT regexp_extract(file_path, '^submissions/([^/]+)/([^/]+)\.csv$', 1) AS team,
    regexp_extract(file_path, '^submissions/([^/]+)/([^/]+)\.csv$', 2) AS challenge, file_path,
    CASE challenge WHEN 'product_recommendation' THEN customer_id WHEN 'fraud_detection' THEN transaction_id
      WHEN 'cashflow_shortfall' THEN business_id WHEN 'loan_default' THEN loan_id END AS id,
    CASE challenge WHEN 'product_recommendation' THEN adoption_probability
      WHEN 'fraud_detection' THEN fraud_probability WHEN 'cashflow_shortfall' THEN predicted_shortfall_amount
      WHEN 'loan_default' THEN predicted_days_to_default END AS pred_raw,
    CASE challenge WHEN 'cashflow_shortfall' THEN predicted_shortfall_flag
      WHEN 'loan_default' THEN predicted_default_flag END AS flag_raw,
    CASE WHEN isnan(pred_raw) THEN NULL ELSE pred_raw END AS prediction,
    CASE WHEN isnan(flag_raw) THEN NULL ELSE flag_raw END AS flag,
    ingested_at
  FROM submission_rows
  WHERE NOT starts_with(submission_rows.team, '.') AND NOT starts_with(file_path, 'submissions/.')
    AND regexp_extract(file_path, '^submissions/([^/]+)/([^/]+)\.csv$', 2)
      IN ('product_recommendation', 'fraud_detection', 'cashflow_shortfall', 'loan_default')),
answer_keys AS (
  SELECT 'product_recommendation' AS challenge, customer_id AS id, adopted_new_product::DOUBLE AS truth,
    NULL::INTEGER AS truth_flag FROM adoption_answers
  UNION ALL SELECT 'fraud_detection', transaction_id, is_fraud::DOUBLE, NULL FROM fraud_answers
  UNION ALL SELECT 'cashflow_shortfall', business_id, cashflow_shortfall_amount, shortfall_flag FROM cashflow_answers
  UNION ALL SELECT 'loan_default', loan_id, days_to_early_default, default_flag FROM loan_answers),
pairs AS (SELECT l.*, k.truth, k.truth_flag FROM landed l JOIN answer_keys k USING (challenge, id)),
pr_pairs AS (SELECT team, id, prediction AS score, truth::INTEGER AS label FROM pairs
  WHERE challenge = 'product_recommendation' AND prediction IS NOT NULL),
fd_pairs AS (SELECT team, id, prediction AS score, truth::INTEGER AS label FROM pairs
  WHERE challenge = 'fraud_detection' AND prediction IS NOT NULL),
amount_pairs AS (SELECT team, challenge, prediction, truth FROM pairs
  WHERE challenge IN ('cashflow_shortfall', 'loan_default') AND prediction IS NOT NULL),
flag_pairs AS (SELECT team, challenge, trunc(flag) AS score, truth_flag AS label FROM pairs
  WHERE challenge IN ('cashflow_shortfall', 'loan_default') AND flag IS NOT NULL)
"""


def _sql_mann_whitney(source: str, by: str, name: str) -> str:
    """ROC area by average ranks over a (by, score, label) CTE."""
    return f"""(SELECT {by}, CASE WHEN P > 0 AND N > 0 THEN (rank_sum - P * (P + 1) / 2.0) / (P * N) END AS {name}
  FROM (SELECT {by}, sum(label) AS P, count(*) - sum(label) AS N,
      sum(CASE WHEN label = 1 THEN avg_rank ELSE 0 END) AS rank_sum
    FROM (SELECT *, rank() OVER (PARTITION BY {by} ORDER BY score)
        + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2.0 AS avg_rank FROM {source})
    GROUP BY {by}))"""


def _sql_curve(source: str) -> str:
    return f"""(SELECT team, score, pos, neg,
    sum(pos) OVER (PARTITION BY team ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (PARTITION BY team ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
    sum(pos) OVER (PARTITION BY team) AS p_total, sum(neg) OVER (PARTITION BY team) AS n_total
  FROM (SELECT team, score, CAST(sum(label) AS BIGINT) AS pos, CAST(count(*) - sum(label) AS BIGINT) AS neg
    FROM {source} GROUP BY team, score))"""


def _sql_points(source: str) -> str:
    return f"""(SELECT team, 0 AS point, 'Infinity'::DOUBLE AS threshold, CASE WHEN max(n_total) > 0 THEN 0.0 END AS fpr,
    CASE WHEN max(p_total) > 0 THEN 0.0 END AS tpr FROM {_sql_curve(source)} GROUP BY team
  UNION ALL
  SELECT team, CAST(row_number() OVER (PARTITION BY team ORDER BY score DESC) AS INTEGER) AS point, score,
    CASE WHEN n_total > 0 THEN fp / n_total END, CASE WHEN p_total > 0 THEN tp / p_total END
  FROM (SELECT *, lead(pos) OVER w AS next_pos, lead(neg) OVER w AS next_neg,
      max(score) OVER (PARTITION BY team) AS hi, min(score) OVER (PARTITION BY team) AS lo
    FROM {_sql_curve(source)} WINDOW w AS (PARTITION BY team ORDER BY score DESC))
  WHERE NOT (score <> hi AND score <> lo AND pos = next_pos AND neg = next_neg))"""


def _sql_topk(source: str, k: int) -> str:
    return f"""(SELECT *, sum(label) OVER (PARTITION BY team ORDER BY rn) AS hits FROM (
  SELECT *, row_number() OVER (PARTITION BY team ORDER BY score DESC, id ASC) AS rn FROM {source}) WHERE rn <= {k})"""


SCORE_CURVE_SQL = _PAIRS_SQL + "SELECT * FROM " + _sql_curve("pr_pairs")
AUC_ROC_SQL = _PAIRS_SQL + "SELECT * FROM " + _sql_mann_whitney("pr_pairs", "team", "auc_roc")
AUC_PR_SQL = _PAIRS_SQL + f"""SELECT team, CASE WHEN max(p_total) > 0 THEN sum(pos / p_total * (tp / (tp + fp)
  + coalesce((tp - pos) / nullif(tp + fp - pos - neg, 0), 1)) / 2) END AS auc_pr FROM {_sql_curve("fd_pairs")} GROUP BY team"""
ROC_POINTS_SQL = _PAIRS_SQL + "SELECT * FROM " + _sql_points("pr_pairs")
RECALL_AT_FPR_SQL = _PAIRS_SQL + f"""SELECT team, 0.05 AS target, max(CASE WHEN fpr <= 0.05 THEN tpr END) AS recall
FROM {_sql_points("fd_pairs")} GROUP BY team"""
THRESHOLD_TABLE_SQL = _PAIRS_SQL + f"""SELECT team, fpr, arg_max(tpr, (threshold, -point)) AS tpr,
  max(threshold) AS threshold FROM (
  SELECT team, point, round_even(fpr, 2) AS fpr, round_even(tpr, 2) AS tpr,
    CASE WHEN isinf(threshold) THEN threshold ELSE round_even(threshold, 2) END AS threshold
  FROM {_sql_points("pr_pairs")}) GROUP BY team, fpr HAVING fpr > 0 AND fpr <= 0.1"""
PRECISION_AT_K_SQL = _PAIRS_SQL + f"""SELECT team, k, avg(CASE WHEN rn <= k THEN label END)::DOUBLE AS precision
FROM {_sql_topk("pr_pairs", 1000)}, (VALUES (100), (500), (1000)) AS ks(k) GROUP BY team, k"""
_AP = f"""(SELECT p.team, coalesce(s.s, 0) AS s, coalesce(s.h, 0) AS h, p.P FROM
  (SELECT team, sum(label) AS P FROM pr_pairs GROUP BY team) p LEFT JOIN
  (SELECT team, sum(CASE WHEN label = 1 THEN hits / rn END) AS s, sum(label) AS h FROM {_sql_topk("pr_pairs", 1000)}
   GROUP BY team) s USING (team))"""
MAP_AT_K_SQL = _PAIRS_SQL + f"SELECT team, CASE WHEN P > 0 THEN s / least(1000, P) ELSE 0 END AS map_at_k FROM {_AP}"
AP_AT_K_SQL = _PAIRS_SQL + f"SELECT team, CASE WHEN h > 0 THEN s / h ELSE 0 END AS ap_at_k FROM {_AP}"
F1_AT_THRESHOLD_SQL = _PAIRS_SQL + """SELECT team, tp, fp, fn,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1 FROM (
  SELECT team, count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
    count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
    count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn FROM fd_pairs GROUP BY team)"""
REGRESSION_METRICS_SQL = _PAIRS_SQL + """SELECT team, challenge, sqrt(avg((truth - prediction) ^ 2)) AS rmse,
  avg(abs(truth - prediction)) AS mae,
  CASE WHEN var_pop(truth) = 0 THEN CASE WHEN sum((truth - prediction) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
    ELSE 1 - avg((truth - prediction) ^ 2) / var_pop(truth) END AS r2
FROM amount_pairs GROUP BY team, challenge"""
FLAG_AUC_SQL = _PAIRS_SQL + "SELECT team, challenge, coalesce(flag_auc, 0.0) AS flag_auc FROM " + _sql_mann_whitney(
    "flag_pairs", "team, challenge", "flag_auc")
ATTACH_TRUTH_SQL = _PAIRS_SQL + "SELECT team, challenge, id, prediction, flag, truth, truth_flag FROM pairs"
SUBMISSION_LANDING_SQL = _PAIRS_SQL + "SELECT team, challenge, id, prediction, flag, ingested_at FROM landed"

_VALIDATION_SQL = _PAIRS_SQL + r""",
registered AS (
  SELECT team, regexp_replace(file_name, '\.csv$', '') AS challenge, coalesce(header, []) AS header FROM submission_files
  WHERE NOT starts_with(team, '.') AND file_name IN
    ('product_recommendation.csv', 'fraud_detection.csv', 'cashflow_shortfall.csv', 'loan_default.csv')),
required AS (
  SELECT * FROM (VALUES ('product_recommendation', 1, 'customer_id'), ('product_recommendation', 2, 'adoption_probability'),
    ('fraud_detection', 1, 'transaction_id'), ('fraud_detection', 2, 'fraud_probability'),
    ('cashflow_shortfall', 1, 'business_id'), ('cashflow_shortfall', 2, 'predicted_shortfall_amount'),
    ('cashflow_shortfall', 3, 'predicted_shortfall_flag'), ('loan_default', 1, 'loan_id'),
    ('loan_default', 2, 'predicted_days_to_default'), ('loan_default', 3, 'predicted_default_flag'))
    AS r(challenge, pos, col)),
missing_cols AS (
  SELECT g.team, g.challenge, 'missing column ''' || r.col || '''' AS message
  FROM registered g JOIN required r USING (challenge) WHERE NOT list_contains(g.header, r.col)),
checked AS (SELECT * FROM registered g WHERE NOT EXISTS (
  SELECT 1 FROM missing_cols m WHERE m.team = g.team AND m.challenge = g.challenge)),
counts AS (
  SELECT c.team, c.challenge,
    (SELECT count(DISTINCT id) FROM answer_keys k WHERE k.challenge = c.challenge)
      - (SELECT count(DISTINCT id) FROM pairs p WHERE p.team = c.team AND p.challenge = c.challenge) AS d,
    (SELECT count(*) FROM landed l WHERE l.team = c.team AND l.challenge = c.challenge AND l.prediction IS NULL) AS m1,
    (SELECT count(*) FROM landed l WHERE l.team = c.team AND l.challenge = c.challenge AND l.flag IS NULL) AS m2
  FROM checked c),
validation AS (
  SELECT team, challenge, message FROM missing_cols
  UNION ALL SELECT team, challenge, d || ' IDs in answer key not found in submission' FROM counts WHERE d > 0
  UNION ALL SELECT c.team, c.challenge, c.m1 || ' NaN values in ''' || r.col || '''' FROM counts c
    JOIN required r ON r.challenge = c.challenge AND r.pos = 2 WHERE c.m1 > 0
  UNION ALL SELECT c.team, c.challenge, c.m2 || ' NaN values in ''' || r.col || '''' FROM counts c
    JOIN required r ON r.challenge = c.challenge AND r.pos = 3 WHERE c.m2 > 0),
valid AS (SELECT team, challenge FROM registered EXCEPT SELECT team, challenge FROM validation),
failures AS (
  SELECT team, challenge, CASE WHEN challenge = 'product_recommendation'
      THEN 'all matched customers have the same label, so a ranking can''t be judged'
    ELSE 'predicted flags must be 0 or 1' END AS message
  FROM pairs JOIN valid USING (team, challenge) GROUP BY team, challenge
  HAVING (challenge = 'product_recommendation' AND count(DISTINCT truth) < 2)
    OR (challenge IN ('cashflow_shortfall', 'loan_default') AND count(*) FILTER (WHERE trunc(flag) NOT IN (0, 1)) > 0)),
scorable AS (SELECT * FROM valid EXCEPT SELECT team, challenge FROM failures),
ok_pairs AS (SELECT p.* FROM pairs p JOIN scorable s USING (team, challenge)),
okpr AS (SELECT team, id, prediction AS score, truth::INTEGER AS label FROM ok_pairs
  WHERE challenge = 'product_recommendation'),
okfd AS (SELECT team, id, prediction AS score, truth::INTEGER AS label FROM ok_pairs WHERE challenge = 'fraud_detection'),
okfl AS (SELECT team, challenge, trunc(flag) AS score, truth_flag AS label FROM ok_pairs
  WHERE challenge IN ('cashflow_shortfall', 'loan_default'))
"""
VALIDATE_SUBMISSIONS_SQL = _VALIDATION_SQL + "SELECT * FROM validation"
MISSING_IDS_SQL = _VALIDATION_SQL + """SELECT DISTINCT g.team, g.challenge, k.id FROM registered g
  JOIN required r ON r.challenge = g.challenge AND r.pos = 1 JOIN answer_keys k ON k.challenge = g.challenge
  WHERE list_contains(g.header, r.col) AND NOT EXISTS (
    SELECT 1 FROM pairs p WHERE p.team = g.team AND p.challenge = g.challenge AND p.id = k.id)"""
_SCORES_SQL = _VALIDATION_SQL + f""",
sr AS (SELECT a.team, round_even(a.auc_roc, 4) AS auc_roc, round_even(p100, 4) AS prec_at_100,
    round_even(p500, 4) AS prec_at_500, round_even(p1000, 4) AS prec_at_1000, round_even(m.map, 4) AS map_at_1000
  FROM {_sql_mann_whitney("okpr", "team", "auc_roc")} a
  JOIN (SELECT team, avg(CASE WHEN rn <= 100 THEN label END) AS p100, avg(CASE WHEN rn <= 500 THEN label END) AS p500,
      avg(label) AS p1000 FROM {_sql_topk("okpr", 1000)} GROUP BY team) t USING (team)
  JOIN (SELECT p.team, CASE WHEN p.P > 0 THEN coalesce(s.s, 0) / least(1000, p.P) ELSE 0 END AS map FROM
      (SELECT team, sum(label) AS P FROM okpr GROUP BY team) p LEFT JOIN
      (SELECT team, sum(CASE WHEN label = 1 THEN hits / rn END) AS s FROM {_sql_topk("okpr", 1000)} GROUP BY team) s
      USING (team)) m USING (team)),
fdc AS {_sql_curve("okfd")},
fdp AS {_sql_points("okfd")},
sf AS (SELECT c.team, round_even(c.auc_pr, 4) AS auc_pr, round_even(f.f1, 4) AS f1,
    round_even(r.recall, 4) AS recall_at_5_fpr
  FROM (SELECT team, sum(pos / p_total * (tp / (tp + fp) + coalesce((tp - pos) / nullif(tp + fp - pos - neg, 0), 1))
      / 2) AS auc_pr FROM fdc GROUP BY team) c
  JOIN (SELECT team, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1 FROM (
      SELECT team, count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
        count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
        count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn FROM okfd GROUP BY team)) f USING (team)
  JOIN (SELECT team, max(CASE WHEN fpr <= 0.05 THEN tpr END) AS recall FROM fdp GROUP BY team) r USING (team)),
sa AS (SELECT e.team, e.challenge, round_even(e.rmse, 2) AS rmse, round_even(e.mae, 2) AS mae, round_even(e.r2, 4) AS r2,
    round_even(coalesce(a.flag_auc, 0), 4) AS flag_auc, round_even(f.f1, 4) AS flag_f1
  FROM (SELECT team, challenge, sqrt(avg((truth - prediction) ^ 2)) AS rmse, avg(abs(truth - prediction)) AS mae,
      CASE WHEN var_pop(truth) = 0 THEN CASE WHEN sum((truth - prediction) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
        ELSE 1 - avg((truth - prediction) ^ 2) / var_pop(truth) END AS r2
    FROM ok_pairs WHERE challenge IN ('cashflow_shortfall', 'loan_default') GROUP BY team, challenge) e
  LEFT JOIN {_sql_mann_whitney("okfl", "team, challenge", "flag_auc")} a USING (team, challenge)
  LEFT JOIN (SELECT team, challenge, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1
    FROM (SELECT team, challenge, count(*) FILTER (WHERE score = 1 AND label = 1) AS tp,
      count(*) FILTER (WHERE score = 1 AND label <> 1) AS fp, count(*) FILTER (WHERE score <> 1 AND label = 1) AS fn
      FROM okfl GROUP BY team, challenge)) f USING (team, challenge)),
long AS (
  SELECT team, 'product_recommendation' AS challenge, m.metric, m.value FROM sr,
    LATERAL (VALUES ('AUC-ROC', auc_roc), ('Prec@100', prec_at_100), ('Prec@500', prec_at_500),
      ('Prec@1000', prec_at_1000), ('MAP@1000', map_at_1000)) AS m(metric, value)
  UNION ALL SELECT team, 'fraud_detection', m.metric, m.value FROM sf,
    LATERAL (VALUES ('AUC-PR', auc_pr), ('F1', f1), ('Recall@5%FPR', recall_at_5_fpr)) AS m(metric, value)
  UNION ALL SELECT team, challenge, m.metric, m.value FROM sa,
    LATERAL (VALUES ('RMSE', rmse), ('MAE', mae), ('R²', r2), ('AUC-ROC', flag_auc), ('F1', flag_f1)) AS m(metric, value)),
teams AS (SELECT DISTINCT team FROM submission_files WHERE NOT starts_with(team, '.')),
comp AS (SELECT t.team, CAST(coalesce(c.n, 0) AS INTEGER) AS n_valid, round_even(c.mean, 4) AS composite
  FROM teams t LEFT JOIN (SELECT team, count(*) AS n, avg(value) AS mean FROM long
    WHERE (challenge = 'product_recommendation' AND metric = 'AUC-ROC') OR (challenge = 'fraud_detection' AND metric = 'AUC-PR')
      OR (challenge IN ('cashflow_shortfall', 'loan_default') AND metric = 'R²') GROUP BY team) c USING (team))
"""
SCORE_RANKING_SQL = _SCORES_SQL + "SELECT * FROM sr"
SCORE_FRAUD_SQL = _SCORES_SQL + "SELECT * FROM sf"
SCORE_CASHFLOW_SQL = _SCORES_SQL + "SELECT * EXCLUDE (challenge) FROM sa WHERE challenge = 'cashflow_shortfall'"
SCORE_LOAN_SQL = _SCORES_SQL + "SELECT * EXCLUDE (challenge) FROM sa WHERE challenge = 'loan_default'"
TEAM_METRICS_LONG_SQL = _SCORES_SQL + "SELECT team, challenge, metric, value::DOUBLE AS value FROM long"
COMPOSITE_SCORE_SQL = _SCORES_SQL + "SELECT * FROM comp"
SUBMISSION_ERROR_REPORT_SQL = _SCORES_SQL + """SELECT t.team, c.challenge, 'no submission file found' AS message
FROM teams t, (VALUES ('product_recommendation'), ('fraud_detection'), ('cashflow_shortfall'), ('loan_default')) c(challenge)
WHERE NOT EXISTS (SELECT 1 FROM registered g WHERE g.team = t.team AND g.challenge = c.challenge)
UNION ALL SELECT * FROM validation UNION ALL SELECT * FROM failures"""
LEADERBOARD_BUILD_SQL = _SCORES_SQL + """SELECT CAST(row_number() OVER (ORDER BY c.composite DESC NULLS LAST, c.team) AS INTEGER)
  AS rank, c.team, c.composite, r.auc_roc AS pr_auc_roc, r.prec_at_100 AS pr_prec_at_100, r.prec_at_500 AS pr_prec_at_500,
  r.prec_at_1000 AS pr_prec_at_1000, r.map_at_1000 AS pr_map_at_1000, f.auc_pr AS fd_auc_pr, f.f1 AS fd_f1,
  f.recall_at_5_fpr AS fd_recall_at_5_fpr, cf.rmse AS cf_rmse, cf.mae AS cf_mae, cf.r2 AS cf_r2, cf.flag_auc AS cf_flag_auc,
  cf.flag_f1 AS cf_flag_f1, ld.rmse AS ld_rmse, ld.mae AS ld_mae, ld.r2 AS ld_r2, ld.flag_auc AS ld_flag_auc,
  ld.flag_f1 AS ld_flag_f1
FROM comp c LEFT JOIN sr r USING (team) LEFT JOIN sf f USING (team)
  LEFT JOIN (SELECT * FROM sa WHERE challenge = 'cashflow_shortfall') cf USING (team)
  LEFT JOIN (SELECT * FROM sa WHERE challenge = 'loan_default') ld USING (team)"""


def approx_auc_roc_job(spark: SparkSession, root: str) -> DataFrame:
    """ROC area per team within 0.002 of the exact value, from binned scores."""
    pairs, buckets = _pairs_and_buckets(spark, root, ["product_recommendation"])
    return metrics.approx_auc(probability_pairs(pairs, "product_recommendation"), ["team"], buckets=buckets)
