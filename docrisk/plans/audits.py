"""Audit jobs over the delivered feature rows: profiles, selectors, statistical
tests, leakage and collection-bias reports.

Each job takes the session and the folder holding the tables. ``*_SQL``
constants state the same result in DuckDB SQL where it can be stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.functions.columns import utc_month
from docrisk.operators import audit, clean, information, profile, select, tests
from docrisk.operators.prepare import zero_filled
from docrisk.plans.datasets import CUTOFF, feature_caps, labelled_samples, samples, training_rows
from docrisk.plans.sqlparts import (
    LABELLED_CTE,
    SAMPLES_CTE,
    features_table_cte,
    feature_list,
    long_cte,
    nearest_rank_cte,
    with_,
)
from docrisk.sources.tables import read_samples

FEATS = feature_list()


def _lab(spark, tables):
    return labelled_samples(spark, tables).select(S.KEY, *S.FEATURES, S.LABEL).cache()


# --- profiles ---------------------------------------------------------------


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    return profile.class_balance(samples(spark, tables))


CLASS_BALANCE_SQL = with_(
    SAMPLES_CTE,
    "raw AS (SELECT label, count(*) AS rows FROM samples GROUP BY label)",
    f"dis AS (SELECT label, count(*) AS distinct_rows FROM (SELECT DISTINCT {FEATS}, label FROM samples) GROUP BY label)",
) + (
    "SELECT raw.label, rows, 100.0 * rows / sum(rows) OVER () AS pct, distinct_rows, "
    "100.0 * distinct_rows / sum(distinct_rows) OVER () AS distinct_pct FROM raw JOIN dis ON raw.label IS NOT DISTINCT FROM dis.label"
)


def duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    return profile.duplicate_report(samples(spark, tables))


DUPLICATE_REPORT_SQL = with_(
    SAMPLES_CTE, f"g AS (SELECT label, count(*) AS copies FROM samples GROUP BY {FEATS}, label)"
) + (
    "SELECT scope, label, rows, d AS \"distinct\", rows - d AS duplicates, 100.0 * (rows - d) / rows AS dup_pct FROM ("
    "SELECT 'all' AS scope, CAST(NULL AS BIGINT) AS label, sum(copies) AS rows, count(*) AS d FROM g "
    "UNION ALL SELECT 'class', label, sum(copies), count(*) FROM g GROUP BY label)"
)


def campaign_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return profile.campaign_duplicates(samples(spark, tables).select(S.KEY, "sha256", "file_path", "source", "collected_at", S.LABEL))


CAMPAIGN_DUPLICATES_SQL = with_(SAMPLES_CTE) + (
    "SELECT sha256, count(*) AS rows, count(DISTINCT file_path) AS distinct_paths, count(*) FILTER (WHERE label = 0) AS label_0, "
    "count(*) FILTER (WHERE label = 1) AS label_1, count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0 AS conflicting, "
    "list_sort(list(DISTINCT source)) AS sources, min(collected_at) AS first_seen FROM samples GROUP BY sha256 HAVING count(*) >= 2"
)


def profile_table(spark: SparkSession, tables: str) -> DataFrame:
    """Summary statistics of every feature and of the label."""
    return profile.profile(samples(spark, tables).select(*S.FEATURES, S.LABEL), [*S.FEATURES, S.LABEL])


PROFILE_SQL = with_(
    SAMPLES_CTE,
    long_cte("lg", "samples", [], [*S.FEATURES, S.LABEL]),
    nearest_rank_cte("q1", "lg", ["feature"], 0.25),
    nearest_rank_cte("q2", "lg", ["feature"], 0.5),
    nearest_rank_cte("q3", "lg", ["feature"], 0.75),
    "m AS (SELECT feature, count(value) AS count, count(*) - count(value) AS nulls, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max FROM lg GROUP BY feature)",
) + (
    "SELECT m.feature AS column, count, nulls, mean, std, min, q1.value AS q1, q2.value AS median, q3.value AS q3, max "
    "FROM m LEFT JOIN q1 USING (feature) LEFT JOIN q2 USING (feature) LEFT JOIN q3 USING (feature)"
)


def value_counts_by_class(spark: SparkSession, tables: str) -> DataFrame:
    return profile.value_counts_by_class(samples(spark, tables).select(*S.FEATURES, S.LABEL))


VALUE_COUNTS_BY_CLASS_SQL = with_(SAMPLES_CTE, long_cte("lg", "samples", ["label"])) + (
    "SELECT feature, value, label, count(*) AS rows FROM lg WHERE feature IN "
    "(SELECT feature FROM lg GROUP BY feature HAVING count(DISTINCT value) <= 20) GROUP BY feature, value, label"
)


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    from docrisk.operators.moments import complete_rows, pairwise_pearson

    return pairwise_pearson(complete_rows(samples(spark, tables).select(*S.FEATURES), S.FEATURES).cache(), S.FEATURES)


def class_summary(spark: SparkSession, tables: str) -> DataFrame:
    return profile.class_summary(_lab(spark, tables))


CLASS_SUMMARY_SQL = with_(SAMPLES_CTE, LABELLED_CTE, long_cte("lg", "labelled", ["label"])) + (
    "SELECT feature, label, count(value) AS count, min(value) AS min, max(value) AS max, avg(value) AS mean, "
    "quantile_cont(value, 0.5) AS median, stddev_pop(value) AS std, 100.0 * count(*) FILTER (WHERE value = 0) / count(value) AS pct_zero "
    "FROM lg WHERE value IS NOT NULL GROUP BY feature, label"
)


def log_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return profile.log_histogram(labelled_samples(spark, tables).select("file_size", S.LABEL))


def _bin_sql(v: str, lo: str, hi: str) -> str:
    return f"CASE WHEN {hi} = {lo} THEN 1 ELSE least(greatest(CAST(floor(({v} - {lo}) / ({hi} - {lo}) * 50) AS INTEGER) + 1, 1), 50) END"


LOG_HISTOGRAM_SQL = with_(
    SAMPLES_CTE,
    LABELLED_CTE,
    "v AS (SELECT label, log10(file_size + 1) AS v FROM labelled WHERE file_size IS NOT NULL)",
    "b AS (SELECT label, min(v) AS lo, max(v) AS hi FROM v GROUP BY label)",
    f"c AS (SELECT v.label, {_bin_sql('v', 'lo', 'hi')} AS bin, count(*) AS rows FROM v JOIN b USING (label) GROUP BY 1, 2)",
) + (
    "SELECT b.label, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 50 AS lower, lo + g.bin * (hi - lo) / 50 AS upper, "
    "coalesce(c.rows, 0) AS rows FROM b CROSS JOIN range(1, 51) g(bin) LEFT JOIN c ON c.label = b.label AND c.bin = g.bin"
)


def box_stats(spark: SparkSession, tables: str) -> DataFrame:
    return profile.box_stats(labelled_samples(spark, tables).select("file_size", S.LABEL))


BOX_STATS_SQL = with_(
    SAMPLES_CTE,
    LABELLED_CTE,
    "v AS (SELECT label, log10(file_size + 1) AS v FROM labelled WHERE file_size IS NOT NULL)",
    "q AS (SELECT label, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY label)",
    "w AS (SELECT q.label, q1, median, q3, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low, "
    "max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high FROM v JOIN q USING (label) GROUP BY ALL)",
) + (
    "SELECT w.label, q1, median, q3, whisker_low, whisker_high, count(*) FILTER (WHERE v < whisker_low OR v > whisker_high) AS outliers "
    "FROM v JOIN w USING (label) GROUP BY ALL"
)


def density_grid(spark: SparkSession, tables: str) -> DataFrame:
    return profile.density_grid(samples(spark, tables).select("entropy_of_streams", "file_size", S.LABEL))


DENSITY_GRID_SQL = with_(
    SAMPLES_CTE,
    "p AS (SELECT entropy_of_streams AS x, log10(file_size + 1) AS y, label FROM samples WHERE entropy_of_streams IS NOT NULL AND file_size IS NOT NULL)",
    "b AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM p)",
) + (
    f"SELECT {_bin_sql('x', 'x0', 'x1')} AS x_bin, {_bin_sql('y', 'y0', 'y1')} AS y_bin, count(*) AS rows, "
    "count(*) FILTER (WHERE label = 1) AS malicious FROM p, b GROUP BY 1, 2"
)


def class_centroids(spark: SparkSession, tables: str) -> DataFrame:
    return profile.class_centroids(zero_filled(_lab(spark, tables)))


CLASS_CENTROIDS_SQL = with_(
    SAMPLES_CTE,
    LABELLED_CTE,
    long_cte("lg", "labelled", ["label"], expr="coalesce(CAST(s.{f} AS DOUBLE), 0.0)"),
    "st AS (SELECT feature, avg(value) AS mu, CASE WHEN stddev_pop(value) = 0 THEN 1 ELSE stddev_pop(value) END AS sd FROM lg GROUP BY feature)",
    "c AS (SELECT feature, (avg(value) FILTER (WHERE label = 0) - mu) / sd AS mean_benign, (avg(value) FILTER (WHERE label = 1) - mu) / sd AS mean_malicious FROM lg JOIN st USING (feature) GROUP BY feature, mu, sd)",
) + "SELECT feature, mean_benign, mean_malicious, mean_malicious - mean_benign AS gap, sqrt(sum((mean_malicious - mean_benign) ^ 2) OVER ()) AS distance FROM c"


# --- selectors --------------------------------------------------------------


def drop_all_zero(spark: SparkSession, tables: str) -> DataFrame:
    return select.drop_all_zero(training_rows(samples(spark, tables)))


DROP_ALL_ZERO_SQL = with_(SAMPLES_CTE, long_cte("lg", f"(SELECT * FROM samples WHERE collected_at < {CUTOFF})", [])) + (
    "SELECT feature, coalesce(count(value) > 0 AND count(value) = count(*) FILTER (WHERE value = 0), false) AS all_zero, "
    "NOT coalesce(count(value) > 0 AND count(value) = count(*) FILTER (WHERE value = 0), false) AS kept FROM lg GROUP BY feature"
)


def drop_sparse(spark: SparkSession, tables: str) -> DataFrame:
    return select.drop_sparse(training_rows(samples(spark, tables)), feature_caps(spark, tables), 0.99)


DROP_SPARSE_SQL = with_(SAMPLES_CTE, long_cte("lg", f"(SELECT * FROM samples WHERE collected_at < {CUTOFF})", [])) + (
    "SELECT lg.feature, count(*) FILTER (WHERE CASE WHEN value > cap THEN cap ELSE value END = 0) / count(*) AS zero_share, "
    "count(*) FILTER (WHERE CASE WHEN value > cap THEN cap ELSE value END = 0) / count(*) <= 0.99 AS kept "
    "FROM lg JOIN feature_spec fs ON lg.feature = fs.feature WHERE fs.cap IS NOT NULL GROUP BY lg.feature"
)

CONSTANT_COLUMNS = ["file_path", "sha256", "source", "collected_at", "ingested_at", *S.FEATURES, S.LABEL]


def drop_constant(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct values of every column as delivered: NaN is a value, and repeated deliveries add none."""
    return select.drop_constant(read_samples(spark, tables), CONSTANT_COLUMNS)


DROP_CONSTANT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS n_distinct, "
    f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) = 1 AS constant FROM pdf_samples"
    for c in CONSTANT_COLUMNS
)


def feature_drift_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """How far each feed's features lie from those of the other feeds in the same month."""
    rows = samples(spark, tables).withColumn("month", utc_month("collected_at"))
    return tests.ks_against_others(rows.select("source", "month", *S.FEATURES), S.FEATURES, "source", ["month"])


def variance_report(spark: SparkSession, tables: str) -> DataFrame:
    return select.variance_report(samples(spark, tables).select(*S.FEATURES))


VARIANCE_REPORT_SQL = with_(SAMPLES_CTE, long_cte("lg", "samples", [])) + (
    "SELECT feature, variance, CASE WHEN variance IS NULL OR variance <= 1e-9 THEN 'zero' WHEN variance <= 1e-3 THEN 'low' ELSE 'ok' END AS status, "
    "CAST(row_number() OVER (ORDER BY variance IS NOT NULL, CASE WHEN variance > 0 THEN floor(log10(variance)) END ASC NULLS FIRST, "
    "CASE WHEN variance > 0 THEN round(variance / pow(10.0, floor(log10(variance)) - 11)) ELSE variance END, feature) AS INTEGER) AS rank "
    "FROM (SELECT feature, var_samp(value) AS variance FROM lg GROUP BY feature)"
)


def variance_filter(spark: SparkSession, tables: str) -> DataFrame:
    return select.variance_filter(samples(spark, tables).select(*S.FEATURES))


VARIANCE_FILTER_SQL = with_(SAMPLES_CTE, long_cte("lg", "samples", [])) + (
    "SELECT feature, var_pop(value) AS variance, coalesce(var_pop(value) > 0.01, false) AS kept FROM lg GROUP BY feature"
)


def rare_signal_filter(spark: SparkSession, tables: str) -> DataFrame:
    return select.rare_signal_filter(_lab(spark, tables))


RARE_SIGNAL_FILTER_SQL = with_(
    SAMPLES_CTE,
    LABELLED_CTE,
    long_cte("lg", "labelled", ["label"]),
    "c AS (SELECT feature, value, count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos FROM lg WHERE value IS NOT NULL GROUP BY 1, 2)",
    "m AS (SELECT feature, arg_max(value, n * 1e12 - value) AS mode, max(n) AS mode_n, sum(n) AS nonnull, sum(pos) AS pos_all, "
    "arg_max(pos, n * 1e12 - value) AS mode_pos FROM c GROUP BY feature)",
    "base AS (SELECT avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS b FROM labelled)",
) + (
    "SELECT feature, mode, mode_n / nonnull AS mode_share, nonnull - mode_n AS minority, "
    "CASE WHEN nonnull > mode_n THEN (pos_all - mode_pos) / (nonnull - mode_n) END AS minority_pos_rate, "
    "CASE WHEN nonnull > mode_n THEN (pos_all - mode_pos) / (nonnull - mode_n) END / b AS lift, "
    "CASE WHEN nonnull - mode_n < 10 THEN 'drop_too_few' WHEN (pos_all - mode_pos) / (nonnull - mode_n) >= 0.6 THEN 'keep' ELSE 'drop_weak' END AS decision "
    "FROM m, base WHERE mode_n / nonnull >= 0.99"
)


def class_constant_filter(spark: SparkSession, tables: str) -> DataFrame:
    return select.class_constant_filter(_lab(spark, tables))


CLASS_CONSTANT_FILTER_SQL = with_(
    SAMPLES_CTE,
    LABELLED_CTE,
    long_cte("lg", "labelled", ["label"]),
    "c AS (SELECT feature, label, value, count(*) AS n FROM lg WHERE value IS NOT NULL GROUP BY 1, 2, 3)",
    "m AS (SELECT feature, label, arg_max(value, n * 1e12 - value) AS mode, max(n) / sum(n) AS share FROM c GROUP BY 1, 2)",
    features_table_cte(),
) + (
    "SELECT f.feature, b.share AS share_benign, m.share AS share_malicious, coalesce(b.mode <> m.mode, false) AS modes_differ, "
    "coalesce(b.share > 0.999 AND m.share > 0.999, false) AS dropped FROM feats f "
    "LEFT JOIN (SELECT * FROM m WHERE label = 0) b ON b.feature = f.feature LEFT JOIN (SELECT * FROM m WHERE label = 1) m ON m.feature = f.feature"
)


def drop_correlated(spark: SparkSession, tables: str) -> DataFrame:
    return select.drop_correlated(samples(spark, tables).select(*S.FEATURES).cache())


def drop_rank_correlated(spark: SparkSession, tables: str) -> DataFrame:
    return select.drop_rank_correlated(samples(spark, tables).select(*S.FEATURES).cache())


def drop_weak_target(spark: SparkSession, tables: str) -> DataFrame:
    return select.drop_weak_target(_lab(spark, tables))


def _label_r_sql(src: str) -> str:
    return (
        f"SELECT feature, CASE WHEN stddev_pop(value) > 0 AND stddev_pop(label) > 0 THEN covar_pop(value, label) / (stddev_pop(value) * stddev_pop(label)) END AS r, "
        f"count(*) AS n FROM {src} WHERE value IS NOT NULL GROUP BY feature"
    )


DROP_WEAK_TARGET_SQL = with_(SAMPLES_CTE, LABELLED_CTE, long_cte("lg", "labelled", ["label"])) + (
    f"SELECT feature, r, r IS NULL OR abs(r) >= 0.05 AS kept FROM ({_label_r_sql('lg')})"
)


def feature_selection_job(spark: SparkSession, tables: str) -> DataFrame:
    """Variance, then correlation, then weak-target filter on labelled complete rows."""
    return select.selection_job(_lab(spark, tables))


# --- statistical tests ------------------------------------------------------


def mutual_information(spark: SparkSession, tables: str) -> DataFrame:
    return tests.mutual_information(_lab(spark, tables))


def mutual_information_knn(spark: SparkSession, tables: str) -> DataFrame:
    """Information each feature shares with the label by the 3-nearest-neighbour
    estimator for continuous values; missing values take the feature's median."""
    rows = clean.impute_median(_lab(spark, tables).select(S.KEY, S.LABEL, *S.FEATURES), S.FEATURES)
    return information.knn_mutual_information(rows, S.FEATURES, S.KEY, S.LABEL, k=3)


MUTUAL_INFORMATION_SQL = with_(
    SAMPLES_CTE,
    LABELLED_CTE,
    long_cte("lg", "labelled", ["label"]),
    "c AS (SELECT feature, value, label, count(*) AS n_vl FROM lg WHERE value IS NOT NULL GROUP BY 1, 2, 3)",
    "t AS (SELECT *, sum(n_vl) OVER (PARTITION BY feature, value) AS n_v, sum(n_vl) OVER (PARTITION BY feature, label) AS n_l, sum(n_vl) OVER (PARTITION BY feature) AS n FROM c)",
) + "SELECT feature, greatest(sum(n_vl / n * ln(n_vl * n / (n_v * n_l))), 0.0) AS mi, max(n) AS rows FROM t GROUP BY feature"


def chi2_scores(spark: SparkSession, tables: str) -> DataFrame:
    return tests.chi2_scores(_lab(spark, tables))


def anova_scores(spark: SparkSession, tables: str) -> DataFrame:
    return tests.anova_scores(_lab(spark, tables))


def point_biserial(spark: SparkSession, tables: str) -> DataFrame:
    return tests.point_biserial(_lab(spark, tables))


def _test_scores(rows: DataFrame) -> dict[str, DataFrame]:
    return {
        "mi": tests.mutual_information(rows).select("feature", F.col("mi").alias("score")),
        "chi2": tests.chi2_scores(rows).select("feature", F.col("chi2").alias("score")),
        "anova": tests.anova_scores(rows).select("feature", F.col("f").alias("score")),
        "point_biserial": tests.point_biserial(rows).select("feature", F.abs("r").alias("score")),
    }


def consensus_features(spark: SparkSession, tables: str) -> DataFrame:
    """Features in the top ten of at least two of: mutual information, chi-square, ANOVA F, abs point-biserial r."""
    return tests.consensus_features(_test_scores(_lab(spark, tables)), 10, 2)


def exclude_top_scored(spark: SparkSession, tables: str) -> DataFrame:
    """The 40 features, marking the union of the chi-square and ANOVA top ten as excluded."""
    rows = _lab(spark, tables)
    chi = tests.top_k(tests.chi2_scores(rows), "chi2", 10)
    f = tests.top_k(tests.anova_scores(rows), "f", 10)
    top = {r["feature"] for r in chi.union(f).collect()}
    return spark.createDataFrame([(x, x in top, x not in top) for x in S.FEATURES], "feature string, excluded boolean, kept boolean")


def ks_two_sample(spark: SparkSession, tables: str) -> DataFrame:
    return tests.ks_two_sample(_lab(spark, tables), S.FEATURES).select("feature", "d", "p_value")


def cohort_shift(spark: SparkSession, tables: str) -> DataFrame:
    """Shift between OCR-processed and other samples (all delivered rows, any label)."""
    return tests.cohort_shift(samples(spark, tables).select(*S.FEATURES).cache())


# --- audits -----------------------------------------------------------------


def class_shift_report(spark: SparkSession, tables: str) -> DataFrame:
    return audit.class_shift_report(_lab(spark, tables))


def zero_rate_gap(spark: SparkSession, tables: str) -> DataFrame:
    return audit.zero_rate_gap(_lab(spark, tables))


ZERO_RATE_GAP_SQL = with_(SAMPLES_CTE, LABELLED_CTE, long_cte("lg", "labelled", ["label"])) + (
    "SELECT feature, pct_zero_benign, pct_zero_malicious, pct_zero_malicious - pct_zero_benign AS gap FROM ("
    "SELECT feature, 100.0 * count(*) FILTER (WHERE label = 0 AND value = 0) / count(value) FILTER (WHERE label = 0) AS pct_zero_benign, "
    "100.0 * count(*) FILTER (WHERE label = 1 AND value = 0) / count(value) FILTER (WHERE label = 1) AS pct_zero_malicious FROM lg GROUP BY feature) "
    "WHERE abs(pct_zero_malicious - pct_zero_benign) > 30"
)


def size_ratio(spark: SparkSession, tables: str) -> DataFrame:
    return audit.size_ratio(labelled_samples(spark, tables).select("file_size", S.LABEL))


SIZE_RATIO_SQL = with_(SAMPLES_CTE, LABELLED_CTE) + (
    "SELECT mean_benign, mean_malicious, mean_benign / (mean_malicious + 1) AS ratio, mean_benign / (mean_malicious + 1) > 5 OR mean_benign / (mean_malicious + 1) < 0.2 AS flagged "
    "FROM (SELECT avg(file_size) FILTER (WHERE label = 0) AS mean_benign, avg(file_size) FILTER (WHERE label = 1) AS mean_malicious FROM labelled)"
)


def trivial_features(spark: SparkSession, tables: str) -> DataFrame:
    return audit.trivial_features(_lab(spark, tables))


TRIVIAL_FEATURES_SQL = with_(
    SAMPLES_CTE,
    LABELLED_CTE,
    long_cte("lg", "labelled", ["label"]),
    "d AS (SELECT feature, label, count(DISTINCT value) AS distinct_raw, count(value) AS rows FROM lg WHERE value IS NOT NULL GROUP BY 1, 2)",
    "v AS (SELECT feature, label, least(greatest(trunc(value), 0), 1000) AS v, count(*) AS n FROM lg WHERE value IS NOT NULL GROUP BY 1, 2, 3)",
    "m AS (SELECT d.feature, d.label, distinct_raw, 100.0 * max(n) / max(rows) AS mode_pct FROM d JOIN v USING (feature, label) GROUP BY 1, 2, 3)",
) + (
    "SELECT feature, max(distinct_raw) FILTER (WHERE label = 0) AS distinct_benign, max(distinct_raw) FILTER (WHERE label = 1) AS distinct_malicious, "
    "max(mode_pct) FILTER (WHERE label = 0) AS mode_pct_benign, max(mode_pct) FILTER (WHERE label = 1) AS mode_pct_malicious, "
    "coalesce(max(mode_pct) FILTER (WHERE label = 0) > 90, false) OR coalesce(max(mode_pct) FILTER (WHERE label = 1) > 90, false) AS flagged FROM m GROUP BY feature"
)


def range_overlap(spark: SparkSession, tables: str) -> DataFrame:
    return audit.range_overlap(_lab(spark, tables))


RANGE_OVERLAP_SQL = with_(
    SAMPLES_CTE,
    LABELLED_CTE,
    long_cte("lg", "labelled", ["label"]),
    "b AS (SELECT feature, greatest(min(value) FILTER (WHERE label = 0), min(value) FILTER (WHERE label = 1)) AS lo, "
    "least(max(value) FILTER (WHERE label = 0), max(value) FILTER (WHERE label = 1)) AS hi FROM lg GROUP BY feature)",
    "o AS (SELECT lg.feature, CASE WHEN max(lo) > max(hi) THEN 0.0 ELSE (100.0 * count(*) FILTER (WHERE label = 0 AND value BETWEEN lo AND hi) / count(value) FILTER (WHERE label = 0) "
    "+ 100.0 * count(*) FILTER (WHERE label = 1 AND value BETWEEN lo AND hi) / count(value) FILTER (WHERE label = 1)) / 2 END AS overlap FROM lg JOIN b USING (feature) GROUP BY lg.feature)",
) + "SELECT feature, overlap, overlap < 20 AS suspicious, avg(overlap) OVER () AS average_overlap FROM o"


def low_cardinality_modes(spark: SparkSession, tables: str) -> DataFrame:
    return audit.low_cardinality_modes(_lab(spark, tables))


LOW_CARDINALITY_MODES_SQL = with_(
    SAMPLES_CTE,
    LABELLED_CTE,
    long_cte("lg", "labelled", ["label"]),
    "c AS (SELECT feature, label, value, count(*) AS n FROM lg WHERE value IS NOT NULL AND feature IN (SELECT feature FROM lg GROUP BY feature HAVING count(DISTINCT value) <= 5) GROUP BY 1, 2, 3)",
    "m AS (SELECT feature, label, arg_max(value, n * 1e12 - value) AS mode, 100.0 * max(n) / sum(n) AS share FROM c GROUP BY 1, 2)",
) + (
    "SELECT feature, max(mode) FILTER (WHERE label = 0) AS mode_benign, max(share) FILTER (WHERE label = 0) AS share_benign, "
    "max(mode) FILTER (WHERE label = 1) AS mode_malicious, max(share) FILTER (WHERE label = 1) AS share_malicious, "
    "coalesce(max(mode) FILTER (WHERE label = 0) <> max(mode) FILTER (WHERE label = 1) AND max(share) FILTER (WHERE label = 0) > 80 AND max(share) FILTER (WHERE label = 1) > 80, false) AS flagged "
    "FROM m GROUP BY feature"
)


def pair_separation(spark: SparkSession, tables: str) -> DataFrame:
    return audit.pair_separation(_lab(spark, tables))


def threshold_rule_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    return audit.threshold_rule_accuracy(labelled_samples(spark, tables).select("entropy_of_streams", S.LABEL))


THRESHOLD_RULE_ACCURACY_SQL = with_(SAMPLES_CTE, LABELLED_CTE) + (
    "SELECT count(*) AS rows, count(*) FILTER (WHERE CAST(entropy_of_streams < 4.5 AS BIGINT) = label) AS correct, "
    "count(*) FILTER (WHERE CAST(entropy_of_streams < 4.5 AS BIGINT) = label) / count(*) AS accuracy FROM labelled WHERE entropy_of_streams IS NOT NULL"
)


def leakage_audit(spark: SparkSession, tables: str) -> DataFrame:
    return audit.leakage_screen(_lab(spark, tables), S.FEATURES, 0.95)


LEAKAGE_AUDIT_SQL = with_(SAMPLES_CTE, LABELLED_CTE, long_cte("lg", "labelled", ["label"])) + (
    f"SELECT feature, r, abs(r) AS abs_r FROM ({_label_r_sql('lg')}) WHERE abs(r) > 0.95"
)


def audit_dataset_bias(spark: SparkSession, tables: str) -> DataFrame:
    return audit.bias_risk_score(_lab(spark, tables))
