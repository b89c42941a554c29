"""Jobs about the labels themselves: conflicts, suspects, and what known hashes alone would stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.functions.columns import micros, utc_month
from docrisk.operators import metrics
from docrisk.plans.sqlparts import LABELLED_CTE, SAMPLES_CTE, with_
from docrisk.sources.tables import read_samples, read_scores

_LABELLED = with_(SAMPLES_CTE, LABELLED_CTE)


def _deliveries(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """One row per labelled sample with these columns only."""
    return read_samples(spark, tables).select(S.KEY, S.LABEL, *columns).filter(F.col(S.LABEL).isin(0, 1)).dropDuplicates([S.KEY])


def label_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Contents delivered with both labels: which feed gave which label, and when."""
    rows = _deliveries(spark, tables, "sha256", "source", "collected_at", "ingested_at")
    told = rows.groupBy("sha256", S.LABEL, "source").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("collected_at").alias("first_seen"), F.max("collected_at").alias("last_seen"),
        F.min("ingested_at").alias("first_delivered"), F.max("ingested_at").alias("last_delivered"),
    )
    both = told.groupBy("sha256").agg(F.min(S.LABEL).alias("_low"), F.max(S.LABEL).alias("_high")).filter("_low < _high")
    return told.join(both.select("sha256"), "sha256", "left_semi")


LABEL_CONFLICTS_SQL = _LABELLED + (
    "SELECT sha256, label, source, count(*) AS deliveries, min(collected_at) AS first_seen, max(collected_at) AS last_seen, "
    "min(ingested_at) AS first_delivered, max(ingested_at) AS last_delivered FROM labelled WHERE sha256 IN "
    "(SELECT sha256 FROM labelled GROUP BY sha256 HAVING count(DISTINCT label) = 2) GROUP BY sha256, label, source"
)


def suspect_labels(spark: SparkSession, tables: str, fewest: int = 2, threshold: float = 0.5) -> DataFrame:
    """Samples whose label all of at least ``fewest`` deployed models contradict."""
    rows = _deliveries(spark, tables, "sha256", "source")
    scored = metrics.latest_scores(read_scores(spark, tables), rows).filter(~F.isnan("score"))
    against = (F.col("score") >= threshold) != (F.col(S.LABEL) == 1)
    found = scored.groupBy(S.KEY).agg(F.count(F.lit(1)).alias("models"), F.avg("score").alias("mean_score"), F.min(against).alias("_all"))
    found = found.filter(F.col("_all") & (F.col("models") >= fewest)).drop("_all")
    return rows.join(found, S.KEY).select(S.KEY, "sha256", "source", S.LABEL, "models", "mean_score")


SUSPECT_LABELS_SQL = _LABELLED + (
    "SELECT sample_id, any_value(s.sha256) AS sha256, any_value(s.source) AS source, any_value(s.label) AS label, count(*) AS models, avg(score) AS mean_score FROM ("
    "SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY sample_id, model_name ORDER BY scored_at DESC, score_id DESC) = 1) "
    "JOIN labelled s USING (sample_id) WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY sample_id "
    "HAVING count(*) >= 2 AND bool_and((score >= 0.5) <> (s.label = 1))"
)


def hash_list_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """What a list of the hashes known to be malicious would have stopped, month by month.

    A hash is known from the delivery of its first malicious sample on; a sample
    never blocks itself."""
    rows = _deliveries(spark, tables, "sha256", "collected_at", "ingested_at")
    bad = rows.filter(F.col(S.LABEL) == 1).select("sha256", F.struct("ingested_at", S.KEY).alias("_told"))
    first = bad.groupBy("sha256").agg(F.min("_told").alias("_first"))
    # Only the first sample itself has to look at the second.
    second = bad.join(first, "sha256").filter(F.col("_told") != F.col("_first")).groupBy("sha256").agg(F.min("_told").alias("_second"))
    known = rows.join(first, "sha256", "left").join(second, "sha256", "left")
    since = F.when(F.col(f"_first.{S.KEY}") == F.col(S.KEY), F.col("_second.ingested_at")).otherwise(F.col("_first.ingested_at"))
    blocked, malicious = F.coalesce(micros(since) < micros("collected_at"), F.lit(False)), F.col(S.LABEL) == 1
    months = known.select(utc_month("collected_at").alias("month"), "sha256", malicious.alias("bad"), blocked.alias("blocked"))
    return months.groupBy("month").agg(
        F.count_if("bad").alias("malicious"), F.count_if(F.col("bad") & F.col("blocked")).alias("caught"),
        F.try_divide(F.count_if(F.col("bad") & F.col("blocked")).cast("double"), F.count_if("bad")).alias("caught_share"),
        F.count_distinct(F.when(F.col("bad") & ~F.col("blocked"), F.col("sha256"))).alias("missed_contents"),
        F.count_if(~F.col("bad")).alias("benign"), F.count_if(~F.col("bad") & F.col("blocked")).alias("false_blocks"),
    )


HASH_LIST_BACKTEST_SQL = _LABELLED + (
    "SELECT CAST(date_trunc('month', collected_at) AS DATE) AS month, count(*) FILTER (WHERE label = 1) AS malicious, count(*) FILTER (WHERE label = 1 AND b) AS caught, "
    "count(*) FILTER (WHERE label = 1 AND b) / nullif(count(*) FILTER (WHERE label = 1), 0) AS caught_share, "
    "count(DISTINCT sha256) FILTER (WHERE label = 1 AND NOT b) AS missed_contents, count(*) FILTER (WHERE label = 0) AS benign, "
    "count(*) FILTER (WHERE label = 0 AND b) AS false_blocks FROM (SELECT *, EXISTS (SELECT 1 FROM labelled o WHERE o.sha256 = l.sha256 AND o.label = 1 "
    "AND o.sample_id <> l.sample_id AND o.ingested_at < l.collected_at) AS b FROM labelled l) GROUP BY 1"
)
