"""Churn models: MLlib pipelines of feature assembly and tree ensembles.

* forest: 100 trees on bootstrap samples, 2 of the 5 features tried per
  split, class-balancing row weights, seed 42.  MLlib caps tree depth at 30,
  which stands in for "no depth limit" (a tree on n rows rarely needs more
  than log2(n) levels).
* boosted (tuned): 150 rounds, step 0.05, depth 5, churners weighted 1.5.
* boosted (script): 100 rounds, step 0.3, depth 6, churners weighted 1.5.

Fitting is distributed: executors compute split statistics over their rows
and only the trees come back to the driver.  Long boosting runs checkpoint
their intermediate datasets every ``checkpointInterval`` rounds into the
session's checkpoint folder, cutting lineage.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.session import work_dir

#: Training rows of each class that a forest learns from.  Its trees have no
#: depth limit in practice, so without a bound they grow with the rows, and all
#: trees are held by the driver.
FOREST_ROWS = 10_000
FOREST_PARAMS = dict(num_trees=100, max_depth=30, features_per_split="2", seed=42, max_bins=32)
TUNED_BOOSTED_PARAMS = dict(rounds=150, step=0.05, max_depth=5, seed=42, max_bins=32)
SCRIPT_BOOSTED_PARAMS = dict(rounds=100, step=0.3, max_depth=6, seed=42, max_bins=32)


def forest_pipeline(
    feature_cols: list[str],
    label: str = "is_churn",
    weight: str | None = "weight",
    num_trees: int = 100,
    max_depth: int = 30,
    features_per_split: str = "2",
    seed: int = 42,
    max_bins: int = 32,
) -> Pipeline:
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy=features_per_split,
        bootstrap=True,
        seed=seed,
        maxBins=max_bins,
        cacheNodeIds=True,
        checkpointInterval=10,
    )
    if weight:
        forest.setWeightCol(weight)
    return Pipeline(stages=[VectorAssembler(inputCols=feature_cols, outputCol="features"), forest])


def boosted_pipeline(
    feature_cols: list[str],
    label: str = "is_churn",
    weight: str | None = "weight",
    rounds: int = 150,
    step: float = 0.05,
    max_depth: int = 5,
    seed: int = 42,
    max_bins: int = 32,
) -> Pipeline:
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol=label,
        maxIter=rounds,
        stepSize=step,
        maxDepth=max_depth,
        seed=seed,
        maxBins=max_bins,
        # Node-id caching pays off for deep trees only; boosted trees are
        # shallow, and caching costs about a third of the fit time there.
        cacheNodeIds=max_depth > 10,
        checkpointInterval=10,
    )
    if weight:
        gbt.setWeightCol(weight)
    return Pipeline(stages=[VectorAssembler(inputCols=feature_cols, outputCol="features"), gbt])


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit on ``train``; the session's checkpoint folder must be set first."""
    work_dir(train.sparkSession)
    label = pipeline.getStages()[-1].getLabelCol()
    return pipeline.fit(train.withColumn(label, F.col(label).cast("double")))


def first_rounds(model: PipelineModel, rounds: int) -> PipelineModel:
    """The boosted model as it was after so many rounds: what a shorter fit on the
    same rows with the same seed gives."""
    assembly, boosted = model.stages
    jvm, gateway = boosted._java_obj, SparkContext._gateway
    trees = gateway.new_array(gateway.jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(gateway.jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(jvm.trees()[:rounds], boosted.treeWeights)):
        trees[i], weights[i] = tree, float(weight)
    shorter = gateway.jvm.org.apache.spark.ml.classification.GBTClassificationModel(boosted.uid, trees, weights)
    return PipelineModel([assembly, GBTClassificationModel(shorter)])


def score(model: PipelineModel, rows: DataFrame, prob_col: str = "probability") -> DataFrame:
    """``rows`` plus the probability of class 1 and the 0/1 prediction at > 0.5."""
    scored = model.transform(rows)
    prob = vector_to_array("probability").getItem(1)
    keep = [c for c in rows.columns]
    return scored.select(
        *keep,
        prob.alias(prob_col),
        F.when(prob > 0.5, 1).otherwise(0).cast("int").alias("prediction"),
    )


def _gain_by_feature(java_node, totals: dict[int, float]) -> None:
    stack = [java_node]
    while stack:
        node = stack.pop()
        if node.getClass().getSimpleName() != "InternalNode":
            continue
        feature = node.split().featureIndex()
        gain = float(node.gain()) * float(node.impurityStats().count())
        totals[feature] = totals.get(feature, 0.0) + gain
        stack.append(node.leftChild())
        stack.append(node.rightChild())


def split_gain_shares(model: PipelineModel, feature_cols: list[str]) -> list[tuple[str, float]]:
    """Each feature's share of the ensemble's total split gain.

    The gain of a split is its impurity decrease times the weight of rows it
    splits.  Shares sum to 1; a feature never split on has 0; a model with no
    split gives all 0.  Read from the fitted trees (model-sized, on the driver).
    """
    ensemble = model.stages[-1]
    totals: dict[int, float] = {}
    for tree in ensemble.trees:
        _gain_by_feature(tree._java_obj.rootNode(), totals)
    grand = sum(totals.values())
    return [(c, (totals.get(i, 0.0) / grand) if grand > 0 else 0.0) for i, c in enumerate(feature_cols)]


def feature_importance(model: PipelineModel, feature_cols: list[str], spark: SparkSession) -> DataFrame:
    """One row per feature: its normalised split-gain importance."""
    rows = split_gain_shares(model, feature_cols)
    return spark.createDataFrame(rows, "feature string, importance double")


def rank_features(importance: DataFrame) -> DataFrame:
    """Rank 1 for the least important feature, ties by name (a handful of rows)."""
    rank = F.row_number().over(Window.orderBy("importance", "feature"))
    return importance.select("feature", "importance", rank.cast("int").alias("rank"))
