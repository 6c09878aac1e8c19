"""Per-family boosted-tree churn models: preprocessing, fit, scoring and diagnostics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import SparkContext, StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapselab.config import DEFAULT, ChurnConfig
from lapselab.ml.stages import AlignTypes, CleanFeatures, FillMissing
from lapselab.sources.schemas import ALL_FEATURES, NUMERIC_FEATURES, STRING_FEATURES

ROW_KEYS = ["split", "target", "event_date", "customer_id", "policy_id"]
INDEX_SUFFIX = "__index"
FILLED_SUFFIX = "__filled"
FEATURES_COL = "features_vector"
RAW_PREFIX = "__raw__"
LABEL_COL = "target"
ROWS_PER_PART = 50_000


def preprocessing_stages(cfg: ChurnConfig = DEFAULT) -> list:
    """Type alignment, cleaning and category indices (NULL and unseen share the last index)."""
    return [
        AlignTypes(exclude=ROW_KEYS),
        CleanFeatures(
            district="district",
            districtDefault=cfg.district_default,
            zeroFillPrefix=cfg.zero_fill_prefix,
            zeroFillNames=list(cfg.zero_fill_names),
        ),
        StringIndexer(
            inputCols=list(STRING_FEATURES),
            outputCols=[f + INDEX_SUFFIX for f in STRING_FEATURES],
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
    ]


def fit_preprocessing(training_set: DataFrame, cfg: ChurnConfig = DEFAULT) -> PipelineModel:
    """The preprocessing alone, fitted on the TRAIN rows."""
    return Pipeline(stages=preprocessing_stages(cfg)).fit(training_set.where(F.col("split") == "TRAIN"))


def assembler_stages() -> list:
    """Missing numbers to a far-off stand-in, then one vector of 70 numbers and 7 indices."""
    return [
        FillMissing(inputCols=list(NUMERIC_FEATURES), outputCols=[f + FILLED_SUFFIX for f in NUMERIC_FEATURES]),
        VectorAssembler(inputCols=vector_inputs(), outputCol=FEATURES_COL, handleInvalid="error"),
    ]


def vector_inputs() -> list[str]:
    return [f + FILLED_SUFFIX for f in NUMERIC_FEATURES] + [f + INDEX_SUFFIX for f in STRING_FEATURES]


def vector_sources() -> list[str]:
    """Source feature of each vector slot."""
    return list(NUMERIC_FEATURES) + list(STRING_FEATURES)


def preprocessed_features(pre: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows after the fitted preprocessing, with the 77 features as doubles under their names."""
    out = pre.transform(rows)
    return out.select(
        *ROW_KEYS,
        *[(F.col(n + INDEX_SUFFIX) if n in STRING_FEATURES else F.col(n)).cast("double").alias(n) for n in ALL_FEATURES],
    )


def churn_probability(prob_col: str = "probability") -> Column:
    return vector_to_array(F.col(prob_col))[1]


@dataclass
class FamilyModel:
    """A fitted pipeline for one target: preprocessing stages, assembly and the trees."""

    target: str
    pipeline: PipelineModel

    @property
    def trees(self) -> GBTClassificationModel:
        return self.pipeline.stages[-1]

    @property
    def preprocessing(self) -> PipelineModel:
        return PipelineModel(stages=self.pipeline.stages[:3])

    def score(
        self, rows: DataFrame, score_col: str = "score", keep: list[str] | None = None, further: tuple[Column, ...] = ()
    ) -> DataFrame:
        """Rows with the churn probability; ``keep`` columns (default all input columns) are carried.

        ``further`` columns may read the learner's input, ``features_vector``.

        Kept feature columns come back as they went in: the preprocessing rewrites
        features in place, so raw copies ride through the pipeline under other names.
        """
        keep = keep or rows.columns
        raw = [c for c in keep if c in ALL_FEATURES]
        staged = rows.select("*", *[F.col(c).alias(RAW_PREFIX + c) for c in raw])
        scored = self.pipeline.transform(staged)
        out = [F.col(RAW_PREFIX + c).alias(c) if c in raw else F.col(c) for c in keep]
        return scored.select(*out, churn_probability().alias(score_col), *further)

    def after_rounds(self, rounds: int) -> FamilyModel:
        """The model as it was after its first ``rounds`` boosting rounds."""
        whole, sc = self.trees._java_obj, SparkContext._active_spark_context
        ml = sc._jvm.org.apache.spark.ml
        n = min(rounds, len(self.trees.treeWeights))
        trees = sc._gateway.new_array(ml.regression.DecisionTreeRegressionModel, n)
        weights = sc._gateway.new_array(sc._gateway.jvm.double, n)
        for i in range(n):
            trees[i], weights[i] = whole.trees()[i], whole.treeWeights()[i]
        shorter = GBTClassificationModel(ml.classification.GBTClassificationModel(whole.uid(), trees, weights))
        shorter.setFeaturesCol(FEATURES_COL)
        return FamilyModel(self.target, PipelineModel(stages=[*self.pipeline.stages[:-1], shorter]))

    def importance(self) -> list[tuple[str, float]]:
        """(source feature, share of total split gain), summed over the feature's vector slots."""
        vec = self.trees.featureImportances.toArray()
        shares: dict[str, float] = {n: 0.0 for n in ALL_FEATURES}
        for src, v in zip(vector_sources(), vec):
            shares[src] += float(v)
        return [(n, shares[n]) for n in ALL_FEATURES]


def fit_family_model(train: DataFrame, target: str, cfg: ChurnConfig = DEFAULT) -> FamilyModel:
    """Fits preprocessing and trees on TRAIN rows (``target`` holds the 0/1 label)."""
    rows = train.where(F.col("split") == "TRAIN")
    pre = fit_preprocessing(train, cfg)
    indexer: StringIndexerModel = pre.stages[-1]
    widest = max((len(labels) for labels in indexer.labelsArray), default=0)
    params = dict(cfg.gbt)
    params["maxBins"] = max(int(params["maxBins"]), widest + 1)
    gbt = GBTClassifier(featuresCol=FEATURES_COL, labelCol=LABEL_COL, lossType="logistic", **params)
    ready = [*pre.stages, *assembler_stages()]
    vectors = PipelineModel(stages=ready).transform(rows).select(F.col(LABEL_COL).cast("double").alias(LABEL_COL), FEATURES_COL)
    vectors.persist(StorageLevel.DISK_ONLY)
    try:
        trees = gbt.fit(vectors.coalesce(learner_parts(vectors)))
    finally:
        vectors.unpersist()
    return FamilyModel(target, PipelineModel(stages=[*ready, trees]))


def learner_parts(vectors: DataFrame) -> int:
    """How many parts the learner's rows are dealt into.

    Each part sends its statistics of all features and bins at every level of every tree, however
    few rows it has.  So small sets stay whole, and large ones get one part for each core.
    """
    return max(1, min(-(-vectors.count() // ROWS_PER_PART), vectors.sparkSession.sparkContext.defaultParallelism))


def load_family_model(path: str, target: str) -> FamilyModel:
    return FamilyModel(target, PipelineModel.load(path))
