"""The purchase classifier: input vector, random forest, predictions and tuning.

Training and scoring run on Spark MLlib: the forest grows level by level from
split statistics that executors aggregate, and scoring is a per-row JVM
expression, so batch and streaming frames are scored the same way.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators.split import key_bucket
from sessionflow.schemas import FEATURE_COLUMNS, LABEL, MAX_DEPTH, NUM_TREES, SESSION_KEY

FEATURES_VECTOR = "features"
FOREST_SEED = 42


def assembler() -> VectorAssembler:
    """The model input: the four features in fixed order, unscaled.

    A NULL or NaN feature is an error (the default `handleInvalid`).
    """
    return VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol=FEATURES_VECTOR, handleInvalid="error")


def assemble_features(features: DataFrame) -> DataFrame:
    """Each row's input vector as an array of four doubles, with its label."""
    vec = assembler().transform(features.select(SESSION_KEY, *FEATURE_COLUMNS, LABEL))
    return vec.select(SESSION_KEY, vector_to_array(F.col(FEATURES_VECTOR)).alias("features"), LABEL)


def forest(num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = FOREST_SEED) -> RandomForestClassifier:
    """Random forest with the usual classification defaults.

    Gini impurity, 32 bins, bootstrap samples and square-root feature
    subsets; a fixed seed makes a fit repeatable on the same partitioning.
    """
    return RandomForestClassifier(
        labelCol=LABEL,
        featuresCol=FEATURES_VECTOR,
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        impurity="gini",
        featureSubsetStrategy="auto",
        bootstrap=True,
    )


def purchase_pipeline(num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = FOREST_SEED) -> Pipeline:
    """Assembler then forest, saved and loaded as one model."""
    return Pipeline(stages=[assembler(), forest(num_trees, max_depth, seed)])


def training_input(train: DataFrame, partitions: int | None = None) -> DataFrame:
    """Training rows in a fixed layout.

    A forest's bootstrap samples are drawn per partition, so the same rows in
    a different layout give a different forest.  Hashing on the key and
    sorting within partitions makes a fit repeatable.  Without an explicit
    `partitions`, adaptive execution sizes the partitions from the data, so a
    small table is not spread over hundreds of near-empty tasks that every
    tree level would visit.
    """
    rows = train.select(SESSION_KEY, *FEATURE_COLUMNS, F.col(LABEL).cast("double").alias(LABEL))
    spread = rows.repartition(partitions, SESSION_KEY) if partitions else rows.repartition(SESSION_KEY)
    return spread.sortWithinPartitions(SESSION_KEY)


def fit_forest(
    train: DataFrame,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = FOREST_SEED,
    partitions: int | None = None,
) -> PipelineModel:
    """Fit assembler and forest on the training part."""
    return purchase_pipeline(num_trees, max_depth, seed).fit(training_input(train, partitions))


def forest_stage(model: PipelineModel) -> RandomForestClassificationModel:
    """The fitted forest inside a purchase pipeline."""
    return model.stages[-1]


def tree_summary(model: PipelineModel) -> DataFrame:
    """One row per tree of the fitted forest: index, depth and node count."""
    trees = forest_stage(model).trees
    spark = SparkSession.active()
    return spark.createDataFrame(
        [(i, int(t.depth), int(t.numNodes)) for i, t in enumerate(trees)],
        "tree_index int, depth int, num_nodes int",
    )


def class_one(vector_col: str) -> Column:
    """Element 1 (the purchase class) of an ML vector column."""
    return vector_to_array(F.col(vector_col))[1]


def holdout_predictions(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Class-1 score, probability and predicted class of each test row.

    The raw score is the sum over trees of the purchase share in the leaf the
    row reaches, so it lies between 0 and the number of trees.
    """
    scored = model.transform(test.select(SESSION_KEY, *FEATURE_COLUMNS, LABEL))
    return scored.select(
        SESSION_KEY,
        F.col(LABEL).cast("int").alias(LABEL),
        class_one("rawPrediction").alias("raw_score"),
        class_one("probability").alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def _as_double(c: str) -> Column:
    return F.col(c).cast("double")


def accepted_request(prefix: str = "") -> Column:
    """True when all four features are present and not NaN."""
    cond = F.lit(True)
    for c in FEATURE_COLUMNS:
        v = _as_double(prefix + c)
        cond = cond & v.isNotNull() & ~F.isnan(v)
    return cond


def scoring_input(requests: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Accepted requests with the four features as doubles in model order, and the rejected ones.

    Negative, fractional and huge values are accepted as given.
    """
    typed = requests.select(*keep, *[_as_double(c).alias(c) for c in FEATURE_COLUMNS])
    ok = accepted_request()
    return typed.where(ok), typed.where(~ok)


def score(model: PipelineModel, df: DataFrame, keep: tuple[str, ...] = (SESSION_KEY,)) -> DataFrame:
    """The model's predicted class, an integer 0 or 1, for each row.

    Works on batch and streaming frames; all four features must be valid.
    """
    typed = df.select(*keep, *[_as_double(c).alias(c) for c in FEATURE_COLUMNS])
    return model.transform(typed).select(*keep, F.col("prediction").cast("int").alias("predicted_purchase"))


def score_requests(model: PipelineModel, requests: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Every request with `accepted` and, for accepted ones, the predicted class.

    Rejected requests are given zeros for the model and their prediction is
    then set to NULL, so the whole table is scored in one pass with no union
    or shuffle.
    """
    ok = accepted_request()
    typed = requests.select(*keep, *[_as_double(c).alias(c) for c in FEATURE_COLUMNS]).withColumn("accepted", ok)
    safe = typed.select(
        *keep, "accepted", *[F.when(F.col("accepted"), F.col(c)).otherwise(F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS]
    )
    scored = model.transform(safe)
    return scored.select(
        *keep,
        "accepted",
        F.when(F.col("accepted"), F.col("prediction").cast("int")).alias("predicted_purchase"),
    )


def auc_evaluator() -> BinaryClassificationEvaluator:
    """Exact ROC AUC (no down-sampling) of the raw class-1 score."""
    return BinaryClassificationEvaluator(
        labelCol=LABEL, rawPredictionCol="rawPrediction", metricName="areaUnderROC", numBins=0
    )


def tune_forest(
    train: DataFrame,
    tree_counts: tuple[int, ...] = (10, NUM_TREES),
    depths: tuple[int, ...] = (3, MAX_DEPTH),
    folds: int = 3,
    seed: int = FOREST_SEED,
    parallelism: int = 4,
):
    """Cross-validate a grid of tree counts and depths by mean held-out ROC AUC.

    Folds come from a hash of the session key, so they are disjoint, cover
    the training part and do not depend on partitioning.  The grid is ordered
    by tree count, then depth, and the first best setting wins, so ties go to
    fewer trees and then smaller depth.  The chosen setting is refit on the
    whole training part.  Returns (grid rows, refit model).
    """
    pipeline = purchase_pipeline(seed=seed)
    rf = pipeline.getStages()[-1]
    grid = (
        ParamGridBuilder()
        .addGrid(rf.numTrees, sorted(tree_counts))
        .addGrid(rf.maxDepth, sorted(depths))
        .build()
    )
    grid = sorted(grid, key=lambda m: (m[rf.numTrees], m[rf.maxDepth]))
    data = training_input(train).withColumn("_fold", (key_bucket(SESSION_KEY, seed + 1) % folds).cast("int"))
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=auc_evaluator(),
        foldCol="_fold",
        numFolds=folds,
        seed=seed,
        parallelism=parallelism,
    )
    cv_model = cv.fit(data)
    metrics = list(cv_model.avgMetrics)
    best = max(range(len(grid)), key=lambda i: (metrics[i], -i))
    rows = [
        (int(m[rf.numTrees]), int(m[rf.maxDepth]), int(folds), float(metrics[i]), i == best)
        for i, m in enumerate(grid)
    ]
    return rows, cv_model.bestModel
