"""Baselines and forecasts for the fraud, cashflow and loan challenges, from the feature tables of their ids."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.functions.columns import nan_to_null, normalize_text
from propensity.functions.draws import keyed_uniform
from propensity.operators import metrics
from propensity.operators.cleaning import dedupe_first, fill_missing
from propensity.plans.models import KEEP_NODES
from propensity.session import named_dir
from propensity.sources.files import materialize, write_csv
from propensity.sources.submissions import BY_NAME, answer_keys
from propensity.sources.tables import read_table

# Table with what is known about each id of a challenge.
FEATURE_TABLES = {"fraud_detection": "transactions", "cashflow_shortfall": "businesses", "loan_default": "loans"}
AMOUNTS = ("cashflow_shortfall", "loan_default")
SEED = 42
TREES = 100


def signed_log(name: str):
    """log(1 + |x|) with the sign of x: long tails no longer outweigh the rest."""
    return F.signum(name) * F.log1p(F.abs(F.col(name)))


def challenge_features(spark: SparkSession, root: str, challenge: str) -> DataFrame:
    """(id, truth, truth_flag, features) for every answer id, whether or not its features are known.

    Text is compared without case and outer blanks and becomes one column per
    value.  Numbers enter as they are and as logarithms; missing ones count as
    the mean.  All inputs are scaled to a deviation of 1.  No target is used.
    """
    c = BY_NAME[challenge]
    table = read_table(spark, root, FEATURE_TABLES[challenge])
    texts = [n for n, kind in table.dtypes if kind == "string" and n != c.id_col]
    numbers = [n for n, kind in table.dtypes if kind == "double"]
    clean = table.select(F.col(c.id_col).alias("id"), *[F.nullif(normalize_text(n), F.lit("")).alias(n) for n in texts],
                         *[nan_to_null(n).alias(n) for n in numbers])
    clean = clean.select("*", *[signed_log(n).alias(f"log_{n}") for n in numbers])
    numbers += [f"log_{n}" for n in numbers]
    answers = answer_keys({c.answers: read_table(spark, root, c.answers)}, [challenge]).drop("challenge")
    known = materialize(answers.join(dedupe_first(clean, ["id"]), "id", "left"), f"{challenge}_features")
    means = known.agg(*[F.avg(n).alias(n) for n in numbers]).first().asDict()
    filled = fill_missing(known.na.fill({n: m or 0.0 for n, m in means.items()}), [], texts)
    if known.isEmpty():
        return filled.select("id", "truth", "truth_flag", F.lit(None).alias("features"))
    coded = [StringIndexer(inputCol=n, outputCol=f"{n}_code", stringOrderType="alphabetAsc", handleInvalid="keep") for n in texts]
    stages = [*coded, OneHotEncoder(inputCols=[f"{n}_code" for n in texts], outputCols=[f"{n}_is" for n in texts]),
              VectorAssembler(inputCols=[*numbers, *[f"{n}_is" for n in texts]], outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True)]
    scaled = Pipeline(stages=stages).fit(filled).transform(filled)
    return materialize(scaled.select("id", "truth", "truth_flag", "features"), f"{challenge}_inputs")


@dataclass(frozen=True)
class Baseline:
    """Makes an MLlib estimator of the amount (``truth``) or of the chance of a positive ``label``."""

    name: str
    estimator: Callable
    chance: bool = False

    def forecast(self, train: DataFrame, test: DataFrame) -> DataFrame:
        """``test`` with ``value``, a chance or an amount of at least 0; 0 if there is nothing to learn from."""
        if train.isEmpty():
            return test.withColumn("value", F.lit(0.0))
        scored = self.estimator().fit(train).transform(test)
        value = vector_to_array("probability")[1] if self.chance else F.greatest(F.col("prediction"), F.lit(0.0))
        return scored.select(*test.columns, value.alias("value"))


LINEAR = Baseline("linear", lambda: LinearRegression(labelCol="truth", regParam=0.0, solver="normal"))
FOREST = Baseline("forest", lambda: RandomForestRegressor(labelCol="truth", numTrees=TREES, featureSubsetStrategy="all", maxDepth=8, seed=SEED, **KEEP_NODES))
LOGISTIC = Baseline("logistic", lambda: LogisticRegression(labelCol="label", regParam=0.01, maxIter=200), True)
FOREST_CHANCE = Baseline("forest", lambda: RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=8, seed=SEED, **KEEP_NODES), True)


def held_out(data: DataFrame, baselines: Sequence[Baseline]) -> DataFrame:
    """Forecasts of every baseline for three tenths of the ids, learned from the others."""
    draw = keyed_uniform("id", "held-out", SEED)
    train, test = data.where(draw < 0.7), data.where(draw >= 0.7)
    parts = [b.forecast(train, test).withColumn("model", F.lit(b.name)).drop("features") for b in baselines]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return materialize(out, "held-out-forecasts")


def labelled(data: DataFrame, challenge: str) -> DataFrame:
    """``data`` with the 0/1 ``label`` of the challenge: its flag, or the truth where that is one."""
    return data.withColumn("label", F.col("truth" if BY_NAME[challenge].probability else "truth_flag").cast("double"))


def _melted(table: DataFrame, names: dict[str, str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(shown).alias("metric"), F.col(name).cast("double").alias("value")) for name, shown in names.items()])
    return table.select("model", F.inline(rows))


def amount_report(data: DataFrame, baselines: Sequence[Baseline] = (LINEAR, FOREST)) -> DataFrame:
    """(model, metric, value): RMSE, MAE and R² on held-out ids."""
    scored = held_out(data, baselines).withColumnRenamed("value", "prediction")
    return _melted(metrics.regression_errors(scored, ["model"]), {m: m for m in ("rmse", "mae", "r2")})


def chance_report(data: DataFrame, fraud: bool) -> DataFrame:
    """(model, metric, value) on held-out ids: F1 at 0.5 and the ROC area, or for fraud AUC-PR and recall at 5% FPR."""
    pairs = held_out(data, (LOGISTIC, FOREST_CHANCE)).select("model", "id", F.col("value").alias("score"), F.col("label").cast("int"))
    f1 = _melted(metrics.f1_counts(pairs, ["model"], 0.5), {"f1": "f1"})
    curve = metrics.score_curve(pairs, ["model"])
    if not fraud:
        return _melted(metrics.auc_from_curve(curve, ["model"]), {"auc_roc": "auc_roc"}).unionByName(f1)
    recall = metrics.recall_at_fpr(metrics.roc_points(curve, ["model"]), ["model"], 0.05)
    precision = _melted(metrics.auc_pr_from_curve(curve, ["model"]), {"auc_pr": "auc_pr"})
    return precision.unionByName(f1).unionByName(_melted(recall, {"recall": "recall_at_5_fpr"}))


def cross_forecasts(data: DataFrame, baseline: Baseline, folds: int = 3) -> DataFrame:
    """(id, value) for every id, from a model that learned from the ids of the other folds."""
    fold = F.floor(keyed_uniform("id", "fold", SEED) * folds)
    parts = [baseline.forecast(data.where(fold != k), data.where(fold == k)).select("id", "value") for k in range(folds)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return materialize(out, "cross-forecasts")


# ---------------------------------------------------------------- jobs (spark, root)

def _per_amount_challenge(spark: SparkSession, root: str, report) -> DataFrame:
    parts = [report(labelled(challenge_features(spark, root, c), c)).select(F.lit(c).alias("challenge"), "model", "metric", "value")
             for c in AMOUNTS]
    return parts[0].unionByName(parts[1])


def linear_amount_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Errors of linear regressions of the shortfall amount and of the days to default."""
    return _per_amount_challenge(spark, root, lambda data: amount_report(data, [LINEAR]))


def forest_amount_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Errors of regression forests for the same amounts."""
    return _per_amount_challenge(spark, root, lambda data: amount_report(data, [FOREST]))


def baseline_amount_flag_job(spark: SparkSession, root: str) -> DataFrame:
    """Two regressions of the amount and two classifiers of the flag, per challenge."""
    return _per_amount_challenge(spark, root, lambda data: amount_report(data).unionByName(chance_report(data, fraud=False)))


def baseline_fraud_job(spark: SparkSession, root: str) -> DataFrame:
    """Two fraud classifiers."""
    return chance_report(labelled(challenge_features(spark, root, "fraud_detection"), "fraud_detection"), fraud=True)


def challenge_forecasts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Forecast every id of the three challenges; returns challenge, id, prediction and flag.

    The starter files ``<challenge>.csv`` are written below ``out``, by default
    ``named_dir(spark, "starter_files")``.  An id counts as flagged if its chance
    is above the share of flagged ids.
    """
    out = out or named_dir(spark, "starter_files")
    found = None
    for name in FEATURE_TABLES:
        c, data = BY_NAME[name], labelled(challenge_features(spark, root, name), name)
        chances = cross_forecasts(data, LOGISTIC)
        if c.probability:
            rows = chances.select("id", F.col("value").alias("prediction"), F.lit(None).cast("double").alias("flag"))
        else:
            share = data.agg(F.avg("label")).first()[0] or 0.0
            flags = chances.select("id", (F.col("value") > share).cast("double").alias("flag"))
            rows = cross_forecasts(data, LINEAR).withColumnRenamed("value", "prediction").join(flags, "id")
        columns = [F.col(old).alias(new) for old, new in zip(("id", "prediction", "flag"), c.required)]
        write_csv(rows.select(columns), f"{out}/{name}.csv")
        rows = rows.select(F.lit(name).alias("challenge"), "id", "prediction", "flag")
        found = rows if found is None else found.unionByName(rows)
    return found
