"""The screening model bundle: preprocessing fitted on training rows, the
model, its feature order, decision threshold, metrics and the extraction
configuration, saved together and reloaded as one unit.

The preprocessing (cap at the nearest-rank quantile, log1p, standardise) is
one fitted object with a single transform path for tables and streams; using
it before ``fit`` raises. The bundle folder holds the MLlib model and a
one-row JSON manifest, both written through Spark so the folder can live on
any shared file system.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docrisk import schema as S
from docrisk.operators.models import assemble
from docrisk.operators.moments import feature_moments
from docrisk.operators.transform import fit_caps

# Where a model's features come from: our own extraction, or rows that were delivered.
EXTRACTOR = "docrisk.operators.extract:pattern-v2"
DELIVERED = "delivered feature rows"


class NotFittedError(RuntimeError):
    pass


@dataclass
class CapLogScale:
    """Cap each feature at its training quantile, log1p, then standardise with
    the training mean and population std of the transformed values."""

    features: list[str]
    q: float = 0.99
    caps: dict[str, float] | None = None
    means: dict[str, float] | None = None
    stds: dict[str, float] | None = None

    def fit(self, train: DataFrame) -> "CapLogScale":
        filled = train.select(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in self.features])
        caps = {r["feature"]: r["cap"] for r in fit_caps(filled, self.features, self.q).collect()}
        self.caps = {f: float(caps[f]) if caps.get(f) is not None else 0.0 for f in self.features}
        logged = filled.select(*[self._cap_log(f).alias(f) for f in self.features])
        m = {r["feature"]: r for r in feature_moments(logged, self.features).collect()}
        self.means = {f: float(m[f]["mean"] or 0.0) for f in self.features}
        self.stds = {f: float(m[f]["std_pop"] or 0.0) for f in self.features}
        return self

    def _cap_log(self, f: str):
        x = F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        x = F.when(F.isnan(x), F.lit(0.0)).otherwise(x)
        return F.log1p(F.when(x > F.lit(self.caps[f]), F.lit(self.caps[f])).otherwise(x))

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """The model's input columns in feature order, plus the ``keep`` columns."""
        if self.caps is None:
            raise NotFittedError("CapLogScale.transform called before fit")
        cols = []
        for f in self.features:
            sd = self.stds[f] or 1.0
            cols.append(((self._cap_log(f) - F.lit(self.means[f])) / F.lit(sd)).alias(f))
        return df.select(*keep, *cols)

    def to_dict(self) -> dict:
        return {"features": self.features, "q": self.q, "caps": self.caps, "means": self.means, "stds": self.stds}

    @classmethod
    def from_dict(cls, d: dict) -> "CapLogScale":
        return cls(d["features"], d["q"], d["caps"], d["means"], d["stds"])


@dataclass
class Bundle:
    model: GBTClassificationModel
    prep: CapLogScale
    threshold: float = 0.5
    metrics: dict = field(default_factory=dict)
    extractor: str = DELIVERED

    def score(self, df: DataFrame, key: str | list[str]) -> DataFrame:
        """(key columns, prob_malicious) for every row of a feature table or
        stream; a pure projection, so it needs no join and works on streams."""
        keep = [key] if isinstance(key, str) else list(key)
        x = assemble(self.prep.transform(df, keep), self.prep.features, keep=keep)
        out = self.model.transform(x)
        return out.select(*keep, vector_to_array(F.col("probability"))[1].alias("prob_malicious"))

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/model")
        manifest = {
            "preprocessing": self.prep.to_dict(),
            "threshold": self.threshold,
            "metrics": self.metrics,
            "extractor": self.extractor,
            "model_type": type(self.model).__name__,
            "features_used": len(self.prep.features),
        }
        spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/manifest")

    @classmethod
    def load(cls, spark: SparkSession, path: str, extractor: str | None = None) -> "Bundle":
        """Model, preprocessing and order are required; a missing part raises, and
        so does a model whose features come from another ``extractor`` than the one named."""
        rows = spark.read.text(f"{path}/manifest").collect()
        if not rows:
            raise FileNotFoundError(f"no manifest in {path}")
        manifest = json.loads(rows[0]["value"])
        for part in ("preprocessing", "threshold"):
            if part not in manifest:
                raise ValueError(f"bundle manifest lacks {part}")
        if extractor and manifest.get("extractor") != extractor:
            raise ValueError(f"the model was trained on features of {manifest.get('extractor')!r}, not of {extractor!r}")
        model = GBTClassificationModel.load(f"{path}/model")
        return cls(model, CapLogScale.from_dict(manifest["preprocessing"]), manifest["threshold"], manifest.get("metrics", {}), manifest.get("extractor", ""))


def verdicts(bundle: Bundle, features: DataFrame, path_col: str = "file_path", error_col: str = "error") -> DataFrame:
    """One verdict per file: prediction, confidence, both probabilities and
    feature counts, or NULLs and an error for a file that failed."""
    joined = bundle.score(features, [path_col, error_col])
    p = F.col("prob_malicious")
    good = F.col(error_col).isNull()
    return joined.select(
        F.col(path_col).alias("file"),
        F.when(good, F.when(p >= F.lit(bundle.threshold), S.VERDICT_MALICIOUS).otherwise(S.VERDICT_BENIGN)).alias("prediction"),
        F.when(good, F.greatest(p, 1 - p)).alias("confidence"),
        F.when(good, 1 - p).alias("prob_benign"),
        F.when(good, p).alias("prob_malicious"),
        F.when(good, F.lit(S.FEATURES_EXTRACTED)).cast("int").alias("features_extracted"),
        F.when(good, F.lit(len(bundle.prep.features))).cast("int").alias("features_used"),
        F.col(error_col).alias("error"),
    )


def roc_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of (label, score) rows, ties as half (trapezoid)."""
    from docrisk.operators.metrics import roc_curve

    r = roc_curve(scored.withColumn("model_name", F.lit("m"))).select("auc").first()
    return float(r["auc"]) if r and r["auc"] is not None else math.nan
