"""MLlib baselines: propensity models on the starter features and a boosted model on the whole master.

Training data stays distributed: features are assembled with
``VectorAssembler`` and fitted by MLlib estimators; every metric is computed
by the grouped metric operators with the model name as a group, so one job
scores all models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensity.functions.draws import keyed_uniform
from propensity.operators import metrics
from propensity.plans.campaign import submission_export
from propensity.plans.master import MASTER_COLUMNS, MODEL_FEATURES, master_from_root, standardized_features
from propensity.operators.ordering import asc, desc, global_positions
from propensity.operators.splits import shuffle_positions, three_way_split
from propensity.operators.spreading import ROWS_PER_TASK, spread
from propensity.session import named_dir
from propensity.sources.files import materialize, write_table
from propensity.sources.tables import read_table

SEED = 42
FOREST_TREES = 100
# Forests have few levels, so the kept nodes needn't be checkpointed on the way.
KEEP_NODES = {"cacheNodeIds": True, "checkpointInterval": -1}


def _assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def _probability(df: DataFrame, col: str = "probability") -> DataFrame:
    return df.withColumn(col, vector_to_array(F.col(col)).getItem(1))


def logistic(train: DataFrame, label: str, features: str = "features") -> LogisticRegression:
    """L2 logistic regression minimising the summed log-loss plus |w|^2 / 2 (intercept free).

    MLlib minimises the mean log-loss plus regParam * |w|^2 / 2, so regParam = 1 / n
    gives the same optimum; inputs are already standardised.
    """
    n = train.count()
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=1000, regParam=1.0 / max(n, 1),
                              elasticNetParam=0.0, standardization=False, tol=1e-10, fitIntercept=True)


def forest_classifier(label: str, features: str = "features", depth: int = 10) -> RandomForestClassifier:
    """100 bootstrap trees, about sqrt(#features) tried per split, seed 42.

    Each row keeps its node in every tree, so that a level doesn't walk all trees from their roots again.
    """
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=FOREST_TREES, maxDepth=depth,
                                  featureSubsetStrategy="sqrt", seed=SEED, bootstrap=True, **KEEP_NODES)


def forest_rows(train: DataFrame, n_rows: int, key: str = "customer_id") -> DataFrame:
    """``train`` (at most ``n_rows``) in equal partitions that follow its number of rows, each in ``key`` order.

    Every level of the trees waits for the largest partition.  Bootstrap draws
    go by a row's place in its partition, so that place must be the same in
    every run.
    """
    return train if n_rows <= ROWS_PER_TASK else spread(train, [key], n_rows).sortWithinPartitions(key)


# ---------------------------------------------------------------- propensity models

def propensity_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(train rows with label, eval rows) of the standardised starter features, assembled."""
    feats = standardized_features(spark, root)
    train = feats.join(read_table(spark, root, "train_labels"), "customer_id", "inner")
    evals = feats.join(read_table(spark, root, "eval_customers").select("customer_id"), "customer_id", "inner")
    return _assemble(train, MODEL_FEATURES), _assemble(evals, MODEL_FEATURES)


def logistic_propensity(spark: SparkSession, root: str) -> DataFrame:
    train, evals = propensity_inputs(spark, root)
    model = logistic(train, "adopted_new_product").fit(train)
    scored = _probability(model.transform(evals))
    return scored.select("customer_id", "probability",
                         (F.col("probability") >= 0.5).cast("int").alias("predicted_class"))


def forest_propensity(spark: SparkSession, root: str) -> DataFrame:
    train, evals = propensity_inputs(spark, root)
    n_rows = read_table(spark, root, "train_labels").count()
    model = forest_classifier("adopted_new_product").fit(forest_rows(train, n_rows))
    return _probability(model.transform(evals)).select("customer_id", "probability")


def ranking_report(scored: DataFrame, answers: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by..., metric, value): auc_roc, prec_at_100/500/1000 and ap_at_1000 against the answers, 4 places."""
    by = list(by)
    pairs = scored.join(answers, "customer_id", "inner").select(
        *by, F.col("customer_id").alias("id"), F.col("probability").alias("score"),
        F.col("adopted_new_product").alias("label"))
    auc = metrics.auc_from_curve(metrics.score_curve(pairs, by), by).select(
        *by, F.lit("auc_roc").alias("metric"), F.col("auc_roc").alias("value"))
    prec = metrics.precision_at_k(pairs, by).select(
        *by, F.concat(F.lit("prec_at_"), F.col("k").cast("string")).alias("metric"), F.col("precision").alias("value"))
    ap = metrics.average_precision(pairs, by, 1000).select(*by, F.lit("ap_at_1000").alias("metric"),
                                                           F.col("ap_at_k").alias("value"))
    return auc.unionByName(prec).unionByName(ap).withColumn("value", F.bround("value", 4))


def baseline_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Logistic and forest on the starter features, compared on the eval answers.

    The share of positive training labels is written to ``named_dir(spark, "training_positive_rate")``.
    """
    labels = read_table(spark, root, "train_labels")
    rate = labels.agg(F.avg("adopted_new_product").alias("positive_rate"))
    write_table(rate, named_dir(spark, "training_positive_rate"))
    train, evals = propensity_inputs(spark, root)
    lr = _probability(logistic(train, "adopted_new_product").fit(train).transform(evals)).withColumn(
        "model", F.lit("logistic"))
    forest = forest_classifier("adopted_new_product").fit(forest_rows(train, labels.count()))
    rf = _probability(forest.transform(evals)).withColumn("model", F.lit("random_forest"))
    scored = lr.select("model", "customer_id", "probability").unionByName(
        rf.select("model", "customer_id", "probability"))
    return ranking_report(scored, read_table(spark, root, "adoption_answers"), ["model"])


def starter_submission(spark: SparkSession, root: str) -> DataFrame:
    """Logistic propensity per eval customer.

    The two-column submission is written to ``named_dir(spark, "starter_submission_csv")`` and its ROC
    area and precisions to ``named_dir(spark, "starter_submission_quality")``.
    """
    probs = logistic_propensity(spark, root).select("customer_id", F.col("probability").alias("adoption_probability"))
    sub = materialize(probs, "starter_probabilities")
    ranked = global_positions(sub, [desc("adoption_probability"), asc("customer_id")], rank_col="campaign_rank")
    submission_export(ranked, named_dir(spark, "starter_submission_csv"))
    report = ranking_report(sub.select("customer_id", F.col("adoption_probability").alias("probability"),
                                       F.lit("starter").alias("model")),
                            read_table(spark, root, "adoption_answers"), ["model"])
    write_table(report, named_dir(spark, "starter_submission_quality"))
    return sub


# ---------------------------------------------------------------- boosted model and attribution

CATEGORICAL = ["state", "age_bucket"]


def boosted_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Labelled master rows with categoricals indexed, split 80/10/10, missing numbers as -1."""
    master = master_from_root(spark, root)
    labelled = master.join(read_table(spark, root, "train_labels"), "customer_id", "inner")
    parts = three_way_split(labelled.select("customer_id"), "customer_id", 0.2, SEED)
    data = labelled.join(parts, "customer_id", "inner")
    numeric = [c for c in MASTER_COLUMNS if c not in ("customer_id", "state_adopt_rate", *CATEGORICAL)]
    data = data.select("customer_id", "part", F.col("adopted_new_product").cast("double").alias("label"),
                       *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in numeric],
                       *[F.coalesce(F.col(c), F.lit("<UNK>")).alias(c) for c in CATEGORICAL])
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
                for c in CATEGORICAL]
    indexed = Pipeline(stages=indexers).fit(data.where(F.col("part") == "train")).transform(data)
    return materialize(indexed, "boosted_inputs"), numeric + [f"{c}_idx" for c in CATEGORICAL]


def boosted_model(data: DataFrame, cols: list[str], rounds: int = 100):
    assembled = _assemble(data, cols).withColumn("is_validation", F.col("part") == "eval")
    gbt = GBTClassifier(labelCol="label", maxIter=rounds, maxDepth=4, seed=SEED, validationIndicatorCol="is_validation",
                        maxBins=max(64, data.select("state_idx").distinct().count() + 1))
    model = gbt.fit(assembled.where(F.col("part").isin("train", "eval")))
    return model, assembled


def boosted_model_report(spark: SparkSession, root: str) -> DataFrame:
    """AUC-ROC of the boosted classifier on its train, eval and test parts."""
    data, cols = boosted_inputs(spark, root)
    model, assembled = boosted_model(data, cols)
    scored = _probability(model.transform(assembled)).select(
        "part", F.col("customer_id").alias("id"), F.col("probability").alias("score"), F.col("label").cast("int"))
    return metrics.auc_from_curve(metrics.score_curve(scored, ["part"]), ["part"])


def numbered_background(background: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """The background rows as (_b, bg), numbered from 0 in a random order fixed by their keys."""
    rows = background.select(F.col(key).alias("_bg_key"), F.array(*[F.col(c).cast("double") for c in cols]).alias("bg"))
    numbered = shuffle_positions(rows, "_bg_key", "background", SEED).select((F.col("_pos") - 1).cast("long").alias("_b"), "bg")
    return materialize(numbered, "attribution-background")


def sampled_shapley(model, rows: DataFrame, background: DataFrame, cols: Sequence[str], key: str,
                    permutations: int = 8, output: str = "probability", first: int = 0) -> DataFrame:
    """Per row and feature, the sampled Shapley value of the model output (Strumbelj and Kononenko).

    Each row is paired with ``permutations`` random feature orders and one
    background row each (keyed draws).  Along an order the features switch from
    the background's values to the row's one at a time; all hybrid points are
    scored by one ``model.transform`` and each consecutive difference is
    credited to the switched feature.  Orders are numbered from ``first``, and
    every number has its own draws.  ``background`` may come from
    :func:`numbered_background`.  Returns (key, feature_index, phi).

    Background rows are brought to the rows they are drawn for, so a key's
    points are made, scored and summed where they are and never move.
    """
    k = len(cols)
    bg = background if background.columns == ["_b", "bg"] else numbered_background(background, cols, key)
    n_bg = bg.count()
    test = rows.select(key, F.array(*[F.col(c).cast("double") for c in cols]).alias("x"))
    trials = test.select(key).distinct().select(
        key, F.explode(F.sequence(F.lit(first), F.lit(first + permutations - 1))).alias("perm"))
    trial_key = F.concat_ws(":", F.col(key).cast("string"), F.col("perm").cast("string"))
    trials = trials.withColumn("_b", F.floor(keyed_uniform(trial_key, "background", SEED) * n_bg).cast("long"))
    trials = trials.join(bg, "_b", "inner").drop("_b").join(test, key).withColumn("_tk", trial_key)
    draws = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.struct(
        keyed_uniform(F.concat_ws(":", F.col("_tk"), i.cast("string")), "order", SEED).alias("u"), i.alias("i")))
    trials = trials.withColumn("order", F.transform(F.array_sort(draws), lambda s: s["i"]))
    # where each feature stands in the order, once per order and not once per step
    rank_of = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.array_position(F.col("order"), i) - 1)
    trials = trials.withColumn("rank_of", rank_of)
    steps = trials.select(key, "x", "bg", "order", "rank_of", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("step"))
    hybrid = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                         lambda i: F.when(F.col("rank_of")[i] < F.col("step"), F.col("x")[i]).otherwise(F.col("bg")[i]))
    points = steps.withColumn("features", array_to_vector(hybrid))
    scored = model.transform(points)
    if output == "probability":
        scored = _probability(scored)
    # a step's output counts for the feature just switched and against the one that is switched next
    out = F.col(output)
    switched = F.struct(F.get("order", F.col("step") - 1).alias("feature_index"), out.alias("part"), F.lit(1).alias("one"))
    following = F.struct(F.get("order", F.col("step")).alias("feature_index"), (-out).alias("part"), F.lit(0).alias("one"))
    credited = scored.select(key, F.inline(F.array(switched, following))).where("feature_index is not null")
    return credited.groupBy(key, "feature_index").agg((F.sum("part") / F.sum("one")).alias("phi"))


def attribution(model, rows: DataFrame, background: DataFrame, cols: Sequence[str], key: str, tolerance: float = 0.05,
                most_rounds: int = 6, permutations: int = 8, output: str = "probability") -> DataFrame:
    """(feature, mean_abs_shap, error): the mean absolute Shapley value per feature, and its sampling error.

    Noise makes the mean of absolute estimates too large.  Estimates that take
    each row's sign from the other rounds come out too small instead, and near 0
    for a feature without effect.  The value is the middle of the two and the
    error half of their distance.  Orders are drawn in rounds until every error
    is at most ``tolerance`` times the largest value, or ``most_rounds`` are done.
    """
    numbered = numbered_background(background, cols, key)
    found = None
    for turn in range(max(2, most_rounds)):
        phi = sampled_shapley(model, rows, numbered, cols, key, permutations, output, first=turn * permutations)
        # one short row per key, with its values in the features' order
        values = F.array_sort(F.collect_list(F.struct("feature_index", "phi")))["phi"]
        phi = materialize(phi.groupBy(key).agg(values.alias("values")), "attribution-round")
        found = phi if found is None else found.unionByName(phi)
        if turn == 0:
            continue
        turns = found.groupBy(key).agg(F.collect_list("values").alias("turns"))
        by_feature = F.transform(F.sequence(F.lit(0), F.lit(len(cols) - 1)), lambda i: F.transform("turns", lambda t: t[i]))
        phis = turns.select(F.posexplode(by_feature).alias("feature_index", "phis"))
        every = F.aggregate("phis", F.lit(0.0), lambda total, x: total + x)
        phis = phis.select("feature_index", every.alias("every"), F.explode("phis").alias("phi"))
        ends = phis.select("feature_index", (F.signum("every") * F.col("phi")).alias("high"),
                           (F.signum(F.col("every") - F.col("phi")) * F.col("phi")).alias("low"))
        high, low = F.avg("high"), F.avg("low")
        result = materialize(ends.groupBy("feature_index").agg(
            ((high + low) / 2).alias("mean_abs_shap"), ((high - low) / 2).alias("error")), "attribution")
        worst = result.agg(F.max("error"), F.max("mean_abs_shap")).first()
        if worst[0] is None or worst[0] <= tolerance * worst[1]:
            break
    names = F.array(*[F.lit(c) for c in cols])
    return result.select(names[F.col("feature_index")].alias("feature"), "mean_abs_shap", "error")


def feature_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Boosted-model features ranked by mean absolute Shapley value over the test rows, with sampling errors."""
    data, cols = boosted_inputs(spark, root)
    model, _ = boosted_model(data, cols)
    out = attribution(model, data.where(F.col("part") == "test"), data.where(F.col("part") == "train"), cols, "customer_id")
    return out.withColumn("position", F.row_number().over(Window.orderBy(F.desc("mean_abs_shap"), "feature")))


# ---------------------------------------------------------------- jobs (spark, root)

def logistic_propensity_job(spark: SparkSession, root: str) -> DataFrame:
    return logistic_propensity(spark, root)


def forest_propensity_job(spark: SparkSession, root: str) -> DataFrame:
    return forest_propensity(spark, root)


def baseline_recommendation_job(spark: SparkSession, root: str) -> DataFrame:
    return baseline_recommendation(spark, root)


def starter_submission_job(spark: SparkSession, root: str) -> DataFrame:
    return starter_submission(spark, root)


def boosted_model_report_job(spark: SparkSession, root: str) -> DataFrame:
    return boosted_model_report(spark, root)


def feature_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_attribution(spark, root)
