"""Profiling and data-health reports over the raw extracts and the submission landing zone.

Every report is one aggregate per table (per-column conditional counts are
fused into a single pass) turned long with ``inline``; the only shuffles are
the distinct counts and the joins against customer ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensity.functions.columns import is_missing, normalize_text, parse_iso_date
from propensity.operators.cleaning import known_keys
from propensity.operators.spreading import spread
from propensity.sources.submissions import CHALLENGES, answer_keys, land, registered_files
from propensity.sources.tables import DATE_COLUMNS, RAW_EXTRACTS, read_table

# The noisy categorical columns of the raw extracts.
CATEGORY_COLUMNS = (("customers", "state"), ("products", "product_type"), ("products", "status"),
                    ("digital_activity", "preferred_channel"))
EXTRACT_KEYS = {"customers": "customer_id", "products": "account_id", "digital_activity": "customer_id"}


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _is_double(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType))


def _dtype(df: DataFrame, col: str) -> str:
    return "double" if _is_double(df, col) else "string"


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows (repeats included) and schema width of each named table."""
    return _union([df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                          F.lit(len(df.columns)).cast("int").alias("n_columns")) for name, df in tables.items()])


def null_counts(name: str, df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN in a double column) per column, in one aggregate."""
    wide = df.agg(*[F.count_if(is_missing(c, _is_double(df, c))).alias(c) for c in df.columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in df.columns])
    return wide.select(F.lit(name).alias("table_name"), F.inline(rows))


def _exact_counts(df: DataFrame) -> DataFrame:
    """(column, total, count, nunique) of every column that has a row.

    Cells become narrow (column, value) rows that are combined before they are
    shuffled, so no task gathers a column's values and no whole row is copied.
    """
    def text(c: str) -> Column:
        value = (F.col(c) + F.lit(0.0)) if _is_double(df, c) else F.col(c)  # -0.0 counts as 0.0
        return F.when(~is_missing(c, _is_double(df, c)), value.cast("string"))

    cells = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("column"), text(c).alias("value"))
                                         for i, c in enumerate(df.columns)])))
    values = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cells"))
    return values.groupBy("column").agg(
        F.sum("cells").alias("total"), F.sum(F.when(F.col("value").isNotNull(), F.col("cells")).otherwise(0)).alias("count"),
        F.count("value").alias("nunique"))


def _approximate_counts(df: DataFrame, rsd: float) -> DataFrame:
    """The same with sketches of the distinct values, in one pass without a shuffle of values."""
    present = [F.when(~is_missing(c, _is_double(df, c)), F.col(c)) for c in df.columns]
    wide = df.agg(F.count(F.lit(1)).alias("total"), *[F.count(v).alias(f"count_{i}") for i, v in enumerate(present)],
                  *[F.approx_count_distinct(v, rsd).alias(f"nunique_{i}") for i, v in enumerate(present)])
    return wide.select("total", F.inline(F.array(*[
        F.struct(F.lit(i).alias("column"), F.col(f"count_{i}").alias("count"), F.col(f"nunique_{i}").alias("nunique"))
        for i in range(len(present))]))).select("column", "total", "count", "nunique")


def column_profile(name: str, df: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Per column: dtype, non-missing count, distinct values, nulls and their shares (4 places, half even)."""
    columns = df.sparkSession.createDataFrame([(i, c, _dtype(df, c)) for i, c in enumerate(df.columns)],
                                              "column int, column_name string, dtype string")
    counts = _approximate_counts(df, rsd) if approximate else _exact_counts(df)
    # one row per column on both sides; a table without rows has no cells to count
    long = columns.join(F.broadcast(counts), "column", "left").na.fill(0, ["total", "count", "nunique"])
    n = F.col("total")
    return long.select(
        F.lit(name).alias("table_name"), "column_name", "dtype", "count", "nunique",
        (n - F.col("count")).alias("null"), F.col("count").alias("not_null"),
        F.bround(F.try_divide(n - F.col("count"), n), 4).alias("null_pct"), F.bround(F.try_divide(F.col("nunique"), n), 4).alias("nunique_pct"))


def quality_gates(profile: DataFrame, limit: float = 0.5) -> DataFrame:
    """'Pass' when the share is at most ``limit``, else '-- Fail --', for null and distinct shares."""
    def gate(c: str) -> Column:
        return F.when(F.col(c) <= limit, F.lit("Pass")).otherwise(F.lit("-- Fail --"))

    return profile.select("table_name", "column_name", "null_pct", "nunique_pct",
                          gate("null_pct").alias("null_check"), gate("nunique_pct").alias("nunique_check"))


def value_counts(tables: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The ``n`` most frequent raw values of each noisy column (ties by value), exactly as stored."""
    parts = [tables[t].where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(
        F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                                 "value", "rows") for t, c in CATEGORY_COLUMNS]
    w = Window.partitionBy("table_name", "column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    ranked = _union(parts).withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("table_name", "column_name", "rank", "value", "rows")


def category_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Every raw spelling of the noisy columns with its count and normalised value."""
    parts = [tables[t].where(F.col(c).isNotNull()).groupBy(F.col(c).alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                                 "raw_value", normalize_text("raw_value").alias("normalized"), "rows")
             for t, c in CATEGORY_COLUMNS]
    return _union(parts)


def label_rates(sources: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows, positives and positive share of each label column."""
    return _union([df.agg(F.lit(name).alias("source"), F.count(F.lit(1)).alias("rows"),
                          F.count_if(F.col(col) == 1).alias("positives"))
                   .withColumn("rate", F.try_divide("positives", "rows")) for name, df, col in sources])


def _flag_known(child: DataFrame, customers: DataFrame) -> DataFrame:
    """Child rows with ``_known`` = 1 when the customer id matches a customer exactly (null otherwise)."""
    return child.join(known_keys(customers, "customer_id").withColumn("_known", F.lit(1)), "customer_id", "left")


def orphan_report(customers: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Rows of each child table whose customer id matches no customer exactly, in one aggregate per child."""
    parts = []
    for name, child in children.items():
        flagged = _flag_known(child.select("customer_id"), customers)
        lost = F.col("_known").isNull()
        parts.append(flagged.agg(
            F.lit(name).alias("child_table"), F.count(F.lit(1)).alias("child_rows"),
            F.count_if(lost).alias("orphan_rows"),
            F.count_distinct(F.when(lost, F.col("customer_id"))).alias("distinct_orphan_ids"),
        ).withColumn("orphan_share", F.try_divide("orphan_rows", "child_rows")))
    return _union(parts)


def duplicate_report(tables: dict[str, tuple[DataFrame, list[Column]]]) -> DataFrame:
    """Rows, distinct keys, repeated-key rows and exact copies (null equals null, NaN equals NaN).

    Whole rows are grouped first (with their copy count), then grouped by key,
    then summed.  Most rows and keys are distinct, so they are spread before they
    are grouped: a task's hash table holds no more than its share of them.
    """
    parts = []
    for name, (df, key) in tables.items():
        n_rows = df.count()
        keys = [f"_k{i}" for i in range(len(key))]
        whole = spread(df, df.columns, n_rows).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        narrow = whole.select(*[k.alias(c) for k, c in zip(key, keys)], "_copies")
        keyed = spread(narrow, keys, n_rows).groupBy(*keys).agg(
            F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
        parts.append(keyed.agg(
            F.lit(name).alias("table_name"), F.sum("_rows").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"), F.sum("_variants").cast("long").alias("_distinct_rows"),
        ).select("table_name", "rows", "distinct_keys", (F.col("rows") - F.col("distinct_keys")).alias(
            "repeated_key_rows"), (F.col("rows") - F.col("_distinct_rows")).alias("exact_copy_rows")))
    return _union(parts)


def extract_health(raw: dict[str, DataFrame], customers: DataFrame) -> DataFrame:
    """One row per raw extract: size, distinct keys, orphans, missing cells, noisy categories, malformed dates."""
    parts = []
    for name, df in raw.items():
        key = EXTRACT_KEYS[name]
        cats = [c for t, c in CATEGORY_COLUMNS if t == name]
        noisy = None
        for c in cats:
            cond = F.col(c).isNotNull() & (F.col(c) != normalize_text(c))
            noisy = cond if noisy is None else noisy | cond
        cells = sum((F.when(is_missing(c, _is_double(df, c)), 1).otherwise(0) for c in df.columns), F.lit(0))
        bad_dates = sum((F.when(F.col(c).isNotNull() & parse_iso_date(c).isNull(), 1).otherwise(0)
                         for c in DATE_COLUMNS.get(name, ())), F.lit(0))
        if name == "customers":
            flagged, lost = df, F.lit(False)
        else:
            flagged, lost = _flag_known(df, customers), F.col("_known").isNull()
        parts.append(flagged.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
            F.count_distinct(key).alias("distinct_keys"), F.count_if(lost).alias("orphan_rows"),
            F.sum(cells).cast("long").alias("null_cells"), F.count_if(noisy).alias("noisy_category_rows"),
            F.sum(bad_dates).cast("long").alias("malformed_dates")))
    return _union(parts)


def submission_profile(files: DataFrame, rows: DataFrame, keys: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per registered file (hidden folders included): size, id coverage, repeats, unknown ids, bad predictions, late rows."""
    reg = registered_files(files, include_hidden=True)
    landed = land(rows, include_hidden=True).join(reg.select("file_path", "modified_at"), "file_path", "inner")
    probability = [c.name for c in CHALLENGES if c.probability]
    per_file = landed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count("id").alias("_id_rows"),
        F.count_if(F.col("prediction").isNull()).alias("null_predictions"),
        F.count_if(F.col("challenge").isin(probability) & ((F.col("prediction") < 0) | (F.col("prediction") > 1)))
        .alias("out_of_range"),
        F.count_if(F.col("ingested_at") > F.col("modified_at") + F.expr(f"INTERVAL {late_hours} HOURS"))
        .alias("late_rows"))
    file_ids = landed.where(F.col("id").isNotNull()).select("file_path", "challenge", "id").distinct()
    matched = file_ids.join(keys.select("challenge", "id"), ["challenge", "id"], "inner").groupBy("file_path").agg(
        F.count(F.lit(1)).alias("_matched"))
    answers = keys.groupBy("challenge").agg(F.count_distinct("id").alias("_answers"))
    out = (reg.join(per_file, "file_path", "left").join(matched, "file_path", "left")
           .join(answers, "challenge", "left"))
    z = F.lit(0).cast("long")
    m = F.coalesce(F.col("_matched"), z)
    return out.select(
        "file_path", "team", "challenge", F.col("team").startswith(".").alias("hidden"),
        F.coalesce("rows", z).alias("rows"), F.coalesce("distinct_ids", z).alias("distinct_ids"),
        (F.coalesce("_id_rows", z) - F.coalesce("distinct_ids", z)).alias("repeated_id_rows"),
        (F.coalesce("distinct_ids", z) - m).alias("unknown_ids"),
        (F.col("_answers") - m).alias("missing_answer_ids"),
        F.coalesce("null_predictions", z).alias("null_predictions"),
        F.coalesce("out_of_range", z).alias("out_of_range"), F.coalesce("late_rows", z).alias("late_rows"))


# ---------------------------------------------------------------- jobs (spark, root)

def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in RAW_EXTRACTS}


def table_shapes_job(spark: SparkSession, root: str) -> DataFrame:
    names = ("customers", "products", "digital_activity", "train_labels", "eval_customers")
    return table_shapes({t: read_table(spark, root, t) for t in names})


def null_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return _union([null_counts(t, df) for t, df in _raw(spark, root).items()])


def value_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(_raw(spark, root))


def column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return _union([column_profile(t, df) for t, df in _raw(spark, root).items()])


def approx_column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return _union([column_profile(t, df, approximate=True) for t, df in _raw(spark, root).items()])


def quality_gates_job(spark: SparkSession, root: str) -> DataFrame:
    return quality_gates(column_profile_job(spark, root))


def label_rate_job(spark: SparkSession, root: str) -> DataFrame:
    sources = [("train_labels.adopted_new_product", "train_labels", "adopted_new_product"),
               ("adoption_answers.adopted_new_product", "adoption_answers", "adopted_new_product"),
               ("fraud_answers.is_fraud", "fraud_answers", "is_fraud"),
               ("cashflow_answers.shortfall_flag", "cashflow_answers", "shortfall_flag"),
               ("loan_answers.default_flag", "loan_answers", "default_flag")]
    return label_rates([(name, read_table(spark, root, t), c) for name, t, c in sources])


def orphan_report_job(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return orphan_report(raw["customers"], {"products": raw["products"], "digital_activity": raw["digital_activity"]})


def duplicate_report_job(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    rows = read_table(spark, root, "submission_rows")
    any_id = F.coalesce(*[F.col(c.id_col) for c in CHALLENGES])
    return duplicate_report({
        "customers": (raw["customers"], [F.col("customer_id")]),
        "products": (raw["products"], [F.col("account_id")]),
        "digital_activity": (raw["digital_activity"], [F.col("customer_id")]),
        "submission_rows": (rows, [F.col("file_path"), any_id]),
    })


def category_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return category_variants(_raw(spark, root))


def extract_health_summary_job(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return extract_health(raw, raw["customers"])


def submission_profile_job(spark: SparkSession, root: str) -> DataFrame:
    tables = {c.answers: read_table(spark, root, c.answers) for c in CHALLENGES}
    return submission_profile(read_table(spark, root, "submission_files"), read_table(spark, root, "submission_rows"),
                              answer_keys(tables))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _sql_missing(table: str, col: str, double: bool) -> str:
    cond = f"({col} IS NULL OR isnan({col}))" if double else f"{col} IS NULL"
    return f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) FILTER (WHERE {cond}) AS missing FROM {table}"


def _sql_profile(table: str, col: str, double: bool) -> str:
    present = f"CASE WHEN NOT isnan({col}) THEN {col} END" if double else col
    dtype = "double" if double else "string"
    return f"""SELECT '{table}' AS table_name, '{col}' AS column_name, '{dtype}' AS dtype, count({present}) AS count,
  count(DISTINCT {present}) AS nunique, count(*) - count({present}) AS null, count({present}) AS not_null,
  round_even((count(*) - count({present})) / count(*), 4) AS null_pct,
  round_even(count(DISTINCT {present}) / count(*), 4) AS nunique_pct FROM {table}"""


_RAW_COLUMNS = {
    "customers": [("customer_id", False), ("first_name", False), ("last_name", False), ("email", False),
                  ("phone", False), ("city", False), ("state", False), ("date_of_birth", False),
                  ("account_open_date", False), ("annual_income", True), ("credit_score", True),
                  ("customer_satisfaction_score", True)],
    "products": [("account_id", False), ("customer_id", False), ("product_type", False), ("balance", True),
                 ("open_date", False), ("status", False)],
    "digital_activity": [("customer_id", False), ("avg_monthly_logins", True), ("mobile_app_sessions_30d", True),
                         ("online_transactions_30d", True), ("preferred_channel", False)],
}

TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS n_columns "
    f"FROM {t}" for t in ("customers", "products", "digital_activity", "train_labels", "eval_customers"))
NULL_COUNTS_SQL = " UNION ALL ".join(_sql_missing(t, c, d) for t, cols in _RAW_COLUMNS.items() for c, d in cols)
COLUMN_PROFILE_SQL = " UNION ALL ".join(_sql_profile(t, c, d) for t, cols in _RAW_COLUMNS.items() for c, d in cols)
QUALITY_GATES_SQL = f"""SELECT table_name, column_name, null_pct, nunique_pct,
  CASE WHEN null_pct <= 0.5 THEN 'Pass' ELSE '-- Fail --' END AS null_check,
  CASE WHEN nunique_pct <= 0.5 THEN 'Pass' ELSE '-- Fail --' END AS nunique_check FROM ({COLUMN_PROFILE_SQL})"""
_CATS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM {t} "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for t, c in CATEGORY_COLUMNS)
VALUE_COUNTS_SQL = f"""SELECT table_name, column_name, rank, value, rows FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY table_name, column_name ORDER BY rows DESC, value) AS INTEGER) AS rank
  FROM ({_CATS})) WHERE rank <= 10"""
CATEGORY_VARIANTS_SQL = f"""SELECT table_name, column_name, value AS raw_value,
  lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS normalized, rows FROM ({_CATS})"""
LABEL_RATE_SQL = " UNION ALL ".join(
    f"SELECT '{t}.{c}' AS source, count(*) AS rows, count(*) FILTER (WHERE {c} = 1) AS positives, "
    f"count(*) FILTER (WHERE {c} = 1) / count(*) AS rate FROM {t}"
    for t, c in (("train_labels", "adopted_new_product"), ("adoption_answers", "adopted_new_product"),
                 ("fraud_answers", "is_fraud"), ("cashflow_answers", "shortfall_flag"),
                 ("loan_answers", "default_flag")))
ORPHAN_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS child_table, count(*) AS child_rows,
  count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers)) AS orphan_rows,
  count(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers))
    AS distinct_orphan_ids,
  count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers)) / count(*) AS orphan_share
FROM {t}""" for t in ("products", "digital_activity"))
DUPLICATE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) AS distinct_keys,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) AS repeated_key_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_copy_rows FROM {t}"""
    for t, k in (("customers", "customer_id"), ("products", "account_id"), ("digital_activity", "customer_id"),
                 ("submission_rows", "file_path, coalesce(customer_id, transaction_id, business_id, loan_id)")))
_DATE_OK = "regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') " \
           "AND try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d') IS NOT NULL"


def _sql_health(t: str) -> str:
    cols = _RAW_COLUMNS[t]
    cells = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if d else ''})" for c, d in cols)
    cats = [c for tt, c in CATEGORY_COLUMNS if tt == t]
    noisy = " OR ".join(f"({c} IS NOT NULL AND {c} <> lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')))" for c in cats)
    dates = DATE_COLUMNS.get(t, ())
    bad = " + ".join(f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT coalesce({_DATE_OK.format(c=c)}, false))"
                     for c in dates) or "0"
    orphan = ("0" if t == "customers" else
              "count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers))")
    return f"""SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT {EXTRACT_KEYS[t]}) AS distinct_keys,
  {orphan} AS orphan_rows, {cells} AS null_cells, count(*) FILTER (WHERE {noisy}) AS noisy_category_rows,
  {bad} AS malformed_dates FROM {t}"""


EXTRACT_HEALTH_SUMMARY_SQL = " UNION ALL ".join(_sql_health(t) for t in RAW_EXTRACTS)
SUBMISSION_PROFILE_SQL = r"""
WITH reg AS (
  SELECT file_path, team, regexp_replace(file_name, '\.csv$', '') AS challenge, modified_at FROM submission_files
  WHERE file_name IN ('product_recommendation.csv', 'fraud_detection.csv', 'cashflow_shortfall.csv', 'loan_default.csv')),
landed AS (
  SELECT r.file_path, r.challenge, r.ingested_at, g.modified_at,
    CASE g.challenge WHEN 'product_recommendation' THEN customer_id WHEN 'fraud_detection' THEN transaction_id
      WHEN 'cashflow_shortfall' THEN business_id ELSE loan_id END AS id,
    CASE g.challenge WHEN 'product_recommendation' THEN adoption_probability WHEN 'fraud_detection' THEN fraud_probability
      WHEN 'cashflow_shortfall' THEN predicted_shortfall_amount ELSE predicted_days_to_default END AS p
  FROM (SELECT *, regexp_extract(file_path, '^submissions/([^/]+)/([^/]+)\.csv$', 2) AS challenge FROM submission_rows
    ) r
  JOIN reg g ON g.file_path = r.file_path),
keys AS (
  SELECT 'product_recommendation' AS challenge, customer_id AS id FROM adoption_answers
  UNION ALL SELECT 'fraud_detection', transaction_id FROM fraud_answers
  UNION ALL SELECT 'cashflow_shortfall', business_id FROM cashflow_answers
  UNION ALL SELECT 'loan_default', loan_id FROM loan_answers),
per AS (
  SELECT file_path, count(*) AS rows, count(DISTINCT id) AS distinct_ids, count(id) AS id_rows,
    count(*) FILTER (WHERE p IS NULL OR isnan(p)) AS null_predictions,
    count(*) FILTER (WHERE challenge IN ('product_recommendation', 'fraud_detection') AND NOT isnan(p)
      AND (p < 0 OR p > 1))
      AS out_of_range,
    count(*) FILTER (WHERE ingested_at > modified_at + INTERVAL 24 HOUR) AS late_rows
  FROM landed GROUP BY file_path),
matched AS (
  SELECT l.file_path, count(DISTINCT l.id) AS m FROM landed l JOIN keys k ON k.challenge = l.challenge AND k.id = l.id
  GROUP BY l.file_path)
SELECT g.file_path, g.team, g.challenge, starts_with(g.team, '.') AS hidden, coalesce(p.rows, 0) AS rows,
  coalesce(p.distinct_ids, 0) AS distinct_ids, coalesce(p.id_rows, 0) - coalesce(p.distinct_ids, 0) AS repeated_id_rows,
  coalesce(p.distinct_ids, 0) - coalesce(m.m, 0) AS unknown_ids,
  (SELECT count(DISTINCT id) FROM keys k WHERE k.challenge = g.challenge) - coalesce(m.m, 0) AS missing_answer_ids,
  coalesce(p.null_predictions, 0) AS null_predictions, coalesce(p.out_of_range, 0) AS out_of_range,
  coalesce(p.late_rows, 0) AS late_rows
FROM reg g LEFT JOIN per p USING (file_path) LEFT JOIN matched m USING (file_path)"""
