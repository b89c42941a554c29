"""Jobs that clean, de-duplicate, split and transform the delivered feature rows.

Every job takes the Spark session and the folder holding the tables and
returns a DataFrame. ``*_SQL`` constants beside a job state the same result
in DuckDB SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.functions.columns import micros
from docrisk.operators import clean, prepare, split, transform
from docrisk.operators.shapes import to_long
from docrisk.plans.sqlparts import LABELLED_CTE, SAMPLES_CTE, feature_list, long_cte, nearest_rank_cte, unit, with_
from docrisk.session import scratch_dir
from docrisk.sources.tables import read_feature_spec, read_samples

FEATS = feature_list()
CUTOFF = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"


def samples(spark: SparkSession, tables: str) -> DataFrame:
    """One row per delivered sample, NaN features as NULL."""
    return prepare.distinct_samples(read_samples(spark, tables))


def select_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """The numeric columns of the delivered rows, as delivered, without the label."""
    return clean.numeric_columns(read_samples(spark, tables).dropDuplicates([S.KEY]), exclude=[S.LABEL])


SELECT_NUMERIC_SQL = f"SELECT DISTINCT sample_id, {feature_list()} FROM pdf_samples"


def labelled_samples(spark: SparkSession, tables: str) -> DataFrame:
    return prepare.labelled(samples(spark, tables))


def training_rows(df: DataFrame) -> DataFrame:
    """Rows collected before the time-based split's cutoff."""
    return df.filter(micros("collected_at") < F.lit(S.TRAIN_CUTOFF_MICROS))


def test_rows(df: DataFrame) -> DataFrame:
    return df.filter(micros("collected_at") >= F.lit(S.TRAIN_CUTOFF_MICROS))


def feature_caps(spark: SparkSession, tables: str) -> dict[str, float]:
    """Stored caps per feature from the preprocessing specification (40 rows)."""
    rows = read_feature_spec(spark, tables).filter(F.col("cap").isNotNull()).collect()
    return {r["feature"]: float(r["cap"]) for r in rows}


def model_spec(spark: SparkSession, tables: str) -> list[tuple[str, float | None]]:
    """(feature, cap) of the model's inputs in model-position order; a missing
    cap (NULL or NaN) is None and leaves that feature uncapped."""
    rows = read_feature_spec(spark, tables).filter(F.col("fate") == "model").orderBy("model_position").collect()
    return [(r["feature"], None if r["cap"] is None or math.isnan(r["cap"]) else float(r["cap"])) for r in rows]


# --- de-duplication ---------------------------------------------------------


def dedup_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Duplicates agree on all 40 features and the label; path and delivery fields are ignored."""
    return prepare.dedup_rows(samples(spark, tables))


DEDUP_ROWS_SQL = with_(SAMPLES_CTE) + f"SELECT min(sample_id) AS sample_id, {FEATS}, label, count(*) AS copies FROM samples GROUP BY {FEATS}, label"


def dedup_on_features(spark: SparkSession, tables: str) -> DataFrame:
    """One row per feature vector; conflicting labels collapse to the smallest key's label."""
    return prepare.dedup_on_features(samples(spark, tables)).select(S.KEY, S.LABEL, "conflicting", "copies")


DEDUP_ON_FEATURES_SQL = with_(SAMPLES_CTE) + (
    f"SELECT min(sample_id) AS sample_id, arg_min_null(label, sample_id) AS label, "
    f"coalesce(bool_or(label = 0), false) AND coalesce(bool_or(label = 1), false) AS conflicting, count(*) AS copies FROM samples GROUP BY {FEATS}"
)


# --- splits -----------------------------------------------------------------


def holdout_split(spark: SparkSession, tables: str) -> DataFrame:
    return split.holdout_split(samples(spark, tables).select(S.KEY), 0.2, 42)


HOLDOUT_SPLIT_SQL = with_(SAMPLES_CTE) + f"SELECT sample_id, CASE WHEN {unit('sample_id', 42)} < 0.2 THEN 'test' ELSE 'train' END AS split FROM samples"


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    return split.stratified_split(labelled_samples(spark, tables).select(S.KEY, S.LABEL), 0.3, 42).select(S.KEY, S.LABEL, "split")


STRATIFIED_SPLIT_SQL = with_(SAMPLES_CTE, LABELLED_CTE) + (
    f"SELECT sample_id, label, CASE WHEN rk < ceil(0.3 * n) THEN 'test' ELSE 'train' END AS split FROM ("
    f"SELECT sample_id, label, row_number() OVER (PARTITION BY label ORDER BY {unit('sample_id', 42)}, sample_id) - 1 AS rk, "
    f"count(*) OVER (PARTITION BY label) AS n FROM labelled)"
)


def assign_folds(spark: SparkSession, tables: str) -> DataFrame:
    """Stratified five-fold assignment for repeats 1 and 2 (seeds 1 and 2)."""
    return split.assign_folds(labelled_samples(spark, tables).select(S.KEY, S.LABEL), k=5, repeats=2)


ASSIGN_FOLDS_SQL = with_(SAMPLES_CTE, LABELLED_CTE) + " UNION ALL ".join(
    f"SELECT sample_id, {r} AS repeat, CAST((row_number() OVER (PARTITION BY label ORDER BY {unit('sample_id', r)}, sample_id) - 1) % 5 AS INTEGER) AS fold FROM labelled"
    for r in (1, 2)
)


def sample_per_class(spark: SparkSession, tables: str) -> DataFrame:
    return split.sample_per_class(labelled_samples(spark, tables).select(S.KEY, S.LABEL), 2000, 42)


SAMPLE_PER_CLASS_SQL = with_(SAMPLES_CTE, LABELLED_CTE) + (
    f"SELECT sample_id, label FROM (SELECT sample_id, label, row_number() OVER (PARTITION BY label ORDER BY {unit('sample_id', 42)}, sample_id) AS rk FROM labelled) WHERE rk <= 2000"
)


def class_weights(spark: SparkSession, tables: str) -> DataFrame:
    return split.class_weights(labelled_samples(spark, tables).select(S.KEY, S.LABEL)).select(S.KEY, S.LABEL, "weight")


CLASS_WEIGHTS_SQL = with_(SAMPLES_CTE, LABELLED_CTE) + (
    "SELECT sample_id, label, (SELECT count(*) FROM labelled) / (2.0 * count(*) OVER (PARTITION BY label)) AS weight FROM labelled"
)


# --- cleaning ----------------------------------------------------------------


def path_stem(spark: SparkSession, tables: str) -> DataFrame:
    return clean.path_stem(samples(spark, tables).select(S.KEY, "file_path"))


PATH_STEM_SQL = with_(SAMPLES_CTE) + (
    "SELECT sample_id, file_path, CASE WHEN regexp_extract(nm, '^(.+)\\.[^.]*$', 1) <> '' THEN regexp_extract(nm, '^(.+)\\.[^.]*$', 1) ELSE nm END AS stem "
    "FROM (SELECT sample_id, file_path, regexp_extract(replace(file_path, '\\', '/'), '[^/]*$') AS nm FROM samples)"
)


def encode_categorical(spark: SparkSession, tables: str) -> DataFrame:
    return clean.encode_categorical(samples(spark, tables).select(S.KEY, "source"), "source").select(S.KEY, "value", "code")


ENCODE_CATEGORICAL_SQL = with_(SAMPLES_CTE) + (
    "SELECT sample_id, value, CAST(dense_rank() OVER (ORDER BY value) - 1 AS INTEGER) AS code FROM (SELECT sample_id, coalesce(source, 'MISSING') AS value FROM samples)"
)


def impute_median(spark: SparkSession, tables: str) -> DataFrame:
    cols = S.IMPUTED_FEATURES
    return clean.impute_median(samples(spark, tables).select(S.KEY, *cols), cols)


IMPUTE_MEDIAN_SQL = with_(SAMPLES_CTE) + (
    "SELECT sample_id, "
    + ", ".join(f"coalesce(CAST({c} AS DOUBLE), (SELECT quantile_cont({c}, 0.5) FROM samples)) AS {c}" for c in S.IMPUTED_FEATURES)
    + " FROM samples"
)


def trim_outliers(spark: SparkSession, tables: str, upper: float = 10_000_000, kept_path: str | None = None) -> DataFrame:
    """Report of rows kept at file_size <= upper; the kept rows are written to ``kept_path``, or else to a folder of their own."""
    kept, report = clean.trim_outliers(samples(spark, tables), "file_size", upper)
    kept.write.mode("overwrite").parquet(kept_path or scratch_dir(spark, f"trimmed-{uuid.uuid4().hex[:12]}"))
    return report


TRIM_OUTLIERS_SQL = with_(SAMPLES_CTE) + (
    "SELECT count(*) AS rows_in, count(*) FILTER (WHERE file_size <= 10000000) AS kept, "
    "count(*) - count(*) FILTER (WHERE file_size <= 10000000) AS removed, "
    "100.0 * (count(*) - count(*) FILTER (WHERE file_size <= 10000000)) / count(*) AS removed_pct FROM samples"
)


def zero_heavy_rows(spark: SparkSession, tables: str) -> DataFrame:
    return clean.zero_heavy_rows(samples(spark, tables))


ZERO_HEAVY_ROWS_SQL = with_(SAMPLES_CTE) + (
    "SELECT sample_id, zero_count, label FROM (SELECT sample_id, label, CAST("
    + " + ".join(f"coalesce(CAST({f} = 0 AS INTEGER), 0)" for f in S.FEATURES)
    + " AS INTEGER) AS zero_count FROM samples) WHERE zero_count > 15"
)


def out_of_range_rows(spark: SparkSession, tables: str) -> DataFrame:
    s = samples(spark, tables)
    return clean.out_of_range_rows(test_rows(s), training_rows(s), S.FEATURES, 50)


OUT_OF_RANGE_ROWS_SQL = with_(
    SAMPLES_CTE,
    "b AS (SELECT " + ", ".join(f"min({f}) AS lo_{f}, max({f}) AS hi_{f}" for f in S.FEATURES) + f" FROM samples WHERE collected_at < {CUTOFF})",
) + (
    "SELECT sample_id, n_outside FROM (SELECT sample_id, CAST("
    + " + ".join(f"coalesce(CAST(({f} < lo_{f} OR {f} > hi_{f}) AS INTEGER), 0)" for f in S.FEATURES)
    + f" AS INTEGER) AS n_outside FROM samples, b WHERE collected_at >= {CUTOFF}) WHERE n_outside > 0 ORDER BY sample_id LIMIT 50"
)


def validate_feature_rows(
    spark: SparkSession, tables: str, accepted_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Checks each delivered row once against the schema rules. Accepted rows
    and rejected rows with their reason are written to tables of their own."""
    raw = read_samples(spark, tables).dropDuplicates([S.KEY])
    checked = clean.validation_reason(raw)
    folder = scratch_dir(spark, f"validated-{uuid.uuid4().hex[:12]}")
    checked.filter("accepted").drop("reason", "accepted").write.mode("overwrite").parquet(accepted_path or f"{folder}/accepted")
    checked.filter(~F.col("accepted")).write.mode("overwrite").parquet(quarantine_path or f"{folder}/quarantine")
    return checked.select(S.KEY, "accepted", "reason")


_FLAG_BAD = " OR ".join(f"coalesce({f} NOT IN (0, 1), false)" for f in S.FLAG_FEATURES)
_NEG = " OR ".join(f"coalesce({f} < 0, false)" for f in S.FEATURES if f not in S.DOUBLE_FEATURES)
VALIDATE_FEATURE_ROWS_SQL = (
    "WITH raw AS (SELECT DISTINCT * FROM pdf_samples) SELECT sample_id, reason IS NULL AS accepted, reason FROM ("
    "SELECT sample_id, CASE WHEN label IS NULL THEN 'missing_label' WHEN label NOT IN (0, 1) THEN 'bad_label' "
    f"WHEN {_FLAG_BAD} THEN 'bad_flag' WHEN {_NEG} THEN 'negative_count' "
    "WHEN coalesce(isnan(entropy_of_streams) OR entropy_of_streams < 0 OR entropy_of_streams > 8, false) THEN 'bad_entropy' END AS reason FROM raw)"
)


# --- transforms -------------------------------------------------------------


def engineered_features(spark: SparkSession, tables: str) -> DataFrame:
    return transform.engineered_features(samples(spark, tables))


def _z(c: str) -> str:
    return f"coalesce({c}, 0)"


ENGINEERED_FEATURES_SQL = with_(SAMPLES_CTE) + (
    "SELECT sample_id, "
    f"{_z('openaction_count')} + {_z('aa_count')} + {_z('launch_count')} AS auto_exec_triggers, "
    f"{_z('submitform_count')} + {_z('acroform_count')} + {_z('xfa_count')} AS form_exploit_indicators, "
    f"{_z('js_count')} + {_z('javascript_count')} AS js_total, "
    f"{_z('endstream_count')} - {_z('stream_count')} AS extra_endstream_count, "
    f"CASE WHEN {_z('object_count')} > 0 THEN {_z('name_obfuscations')} / {_z('object_count')} ELSE 0.0 END AS obfuscation_rate, "
    f"CASE WHEN {_z('stream_count')} > 0 THEN ({_z('js_count')} + {_z('javascript_count')}) / {_z('stream_count')} ELSE 0.0 END AS js_per_stream, "
    f"CASE WHEN {_z('file_size')} > 0 THEN 1 - {_z('text_length')} / {_z('file_size')} ELSE 0.0 END AS non_text_content_ratio, "
    f"CAST({_z('js_count')} > 0 AS INTEGER) AS has_javascript, CAST({_z('openaction_count')} > 0 AS INTEGER) AS has_openaction, "
    f"{_z('stream_count')} / ({_z('object_count')} + 1) AS stream_density, {_z('js_count')} / ({_z('object_count')} + 1) AS js_density, "
    f"coalesce(entropy_of_streams, 0.0) / ({_z('file_size')} + 1) AS entropy_density FROM samples"
)


def log1p_wide_columns(spark: SparkSession, tables: str) -> DataFrame:
    """log1p of the features whose maximum exceeds 50, as (sample_id, feature, value)."""
    s = samples(spark, tables).select(S.KEY, *S.FEATURES).cache()
    wide = transform.wide_features(s, S.FEATURES, 50.0)
    return to_long(s, wide, [S.KEY]).select(S.KEY, "feature", F.log1p("value").alias("value"))


LOG1P_WIDE_COLUMNS_SQL = with_(SAMPLES_CTE, long_cte("lg", "samples", ["sample_id"])) + (
    "SELECT sample_id, feature, ln(1 + value) AS value FROM lg WHERE feature IN (SELECT feature FROM lg GROUP BY feature HAVING max(value) > 50)"
)


def fit_caps(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest-rank 0.99 caps over rows collected before 2026."""
    return transform.fit_caps(training_rows(samples(spark, tables)), S.FEATURES, 0.99)


FIT_CAPS_SQL = with_(
    SAMPLES_CTE,
    long_cte("lg", f"(SELECT * FROM samples WHERE collected_at < {CUTOFF})", []),
    nearest_rank_cte("cap", "lg", ["feature"], 0.99),
) + "SELECT f.feature, cap.value AS cap, coalesce(cap.n, 0) AS n FROM (SELECT DISTINCT feature FROM lg) f LEFT JOIN cap USING (feature)"


def winsorize_log1p(spark: SparkSession, tables: str) -> DataFrame:
    """log1p(min(x, cap)) with the stored caps, NULL kept, as (sample_id, feature, value)."""
    caps = feature_caps(spark, tables)
    return transform.winsorize_log1p(samples(spark, tables), caps)


WINSORIZE_LOG1P_SQL = with_(SAMPLES_CTE, long_cte("lg", "samples", ["sample_id"])) + (
    "SELECT sample_id, lg.feature, ln(1 + CASE WHEN value > cap THEN cap ELSE value END) AS value "
    "FROM lg JOIN feature_spec fs ON lg.feature = fs.feature WHERE fs.cap IS NOT NULL"
)


def preprocess_for_model(spark: SparkSession, tables: str) -> DataFrame:
    """The model's 28-value input vector per sample: cap, log1p, model-position order."""
    return transform.model_vector(samples(spark, tables), model_spec(spark, tables))


PREPROCESS_FOR_MODEL_SQL = with_(SAMPLES_CTE, long_cte("lg", "samples", ["sample_id"])) + (
    "SELECT sample_id, list(ln(1 + least(coalesce(value, 0), cap)) ORDER BY model_position) AS features "
    "FROM lg JOIN feature_spec fs ON lg.feature = fs.feature WHERE fs.fate = 'model' GROUP BY sample_id"
)


def standard_scale(spark: SparkSession, tables: str) -> DataFrame:
    s = samples(spark, tables).select(S.KEY, "collected_at", *S.FEATURES).cache()
    return transform.standard_scale(s, training_rows(s))


STANDARD_SCALE_SQL = with_(
    SAMPLES_CTE,
    long_cte("lg", "samples", ["sample_id", "collected_at"]),
    f"st AS (SELECT feature, avg(value) AS mu, stddev_pop(value) AS sd FROM lg WHERE collected_at < {CUTOFF} GROUP BY feature)",
) + "SELECT sample_id, lg.feature, (value - mu) / CASE WHEN sd = 0 OR sd IS NULL THEN 1 ELSE sd END AS value FROM lg JOIN st USING (feature)"


def robust_scale(spark: SparkSession, tables: str) -> DataFrame:
    s = samples(spark, tables).select(S.KEY, "collected_at", *S.FEATURES).cache()
    return transform.robust_scale(s, training_rows(s))


ROBUST_SCALE_SQL = with_(
    SAMPLES_CTE,
    long_cte("lg", "samples", ["sample_id", "collected_at"]),
    f"st AS (SELECT feature, quantile_cont(value, 0.5) AS med, quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr FROM lg WHERE collected_at < {CUTOFF} GROUP BY feature)",
) + "SELECT sample_id, lg.feature, (value - med) / CASE WHEN iqr = 0 OR iqr IS NULL THEN 1 ELSE iqr END AS value FROM lg JOIN st USING (feature)"


def minmax_scale(spark: SparkSession, tables: str) -> DataFrame:
    return transform.minmax_scale(samples(spark, tables).select(S.KEY, *S.FEATURES).cache())


MINMAX_SCALE_SQL = with_(
    SAMPLES_CTE,
    long_cte("lg", "samples", ["sample_id"]),
    "st AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM lg GROUP BY feature)",
) + "SELECT sample_id, lg.feature, CASE WHEN value IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END AS value FROM lg JOIN st USING (feature)"


def pca_project(spark: SparkSession, tables: str, k: int = 12) -> DataFrame:
    """Centred projection of the log1p'd, zero-filled 32 non-constant features onto 12 components."""
    feats = [f for f in S.FEATURES if f not in S.ZERO_FEATURES]
    s = prepare.zero_filled(samples(spark, tables).select(S.KEY, *feats), feats)
    logged = s.select(S.KEY, *[F.log1p(F.col(f).cast("double")).alias(f) for f in feats]).cache()
    return transform.pca_project(logged, feats, k)
