"""Churn modelling jobs: hold-out split, weights, fits, scores and reports.

Feature rows are per buyer (far fewer than lines).  Each job builds them
once, checkpoints them into the session's checkpoint folder (cutting lineage
so a lost executor does not replay the line scans), and fits on the
training rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import churn_models, features, metrics, profile, retention, sampling
from basketlens.plans.common import clean_lines
from basketlens.session import output_path, work_dir
from basketlens.sources import sinks
from basketlens.sources.csv_exports import read_export_folder, scan_export_lines
from basketlens.sources.tables import read_clean_csv_lines

NOTEBOOK = features.NOTEBOOK_FEATURES
SCRIPT = features.SCRIPT_FEATURES


def split_features(feature_rows: DataFrame) -> DataFrame:
    """Feature rows with ``is_test``, checkpointed for repeated use."""
    work_dir(feature_rows.sparkSession)
    return sampling.holdout_split(feature_rows).checkpoint()


def notebook_split(clean: DataFrame) -> DataFrame:
    return split_features(features.notebook_features(clean))


def fit_forest(split: DataFrame, feature_cols: list[str] = NOTEBOOK, rows_each: int = churn_models.FOREST_ROWS) -> PipelineModel:
    """A class-balanced forest of the training rows, of which at most about
    ``rows_each`` of each class are used."""
    train = sampling.balanced_weights(sampling.label_sample(split.where(~F.col("is_test")), rows_each))
    return churn_models.fit(churn_models.forest_pipeline(feature_cols, **churn_models.FOREST_PARAMS), train)


def fit_boosted(split: DataFrame, feature_cols: list[str] = NOTEBOOK, params: dict | None = None) -> PipelineModel:
    train = sampling.positive_weights(split.where(~F.col("is_test")))
    p = params or churn_models.TUNED_BOOSTED_PARAMS
    return churn_models.fit(churn_models.boosted_pipeline(feature_cols, **p), train)


def holdout_predictions(model: PipelineModel, split: DataFrame) -> DataFrame:
    test = split.where(F.col("is_test"))
    return churn_models.score(model, test).select("customer_id", "is_churn", "probability", "prediction")


def rule_predictions(feature_rows: DataFrame) -> DataFrame:
    """Stand-in churn rule: predict churn when silent for more than 60 days."""
    return feature_rows.select(
        "customer_id", "is_churn", F.when(F.col("recency") > 60, 1).otherwise(0).alias("prediction")
    )


# ------------------------------------------------------------------ jobs
def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of labelled buyers."""
    split = sampling.holdout_split(features.notebook_features(clean_lines(spark, data_dir)))
    return split.select("customer_id", "is_churn", "is_test")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balancing weights of the training rows."""
    split = sampling.holdout_split(features.notebook_features(clean_lines(spark, data_dir)))
    return sampling.balanced_weights(split.where(~F.col("is_test"))).select("customer_id", "is_churn", "weight")


def positive_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight 1.5 for churners, 1 otherwise."""
    rows = features.notebook_features(clean_lines(spark, data_dir))
    return sampling.positive_weights(rows).select("customer_id", "is_churn", "weight")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the stand-in rule over all feature rows."""
    return metrics.classification_report(rule_predictions(features.notebook_features(clean_lines(spark, data_dir))))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the stand-in rule over all feature rows."""
    return metrics.confusion_matrix(rule_predictions(features.notebook_features(clean_lines(spark, data_dir))))


def forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced random forest scored on the hold-out buyers."""
    split = notebook_split(clean_lines(spark, data_dir))
    return holdout_predictions(fit_forest(split), split)


def forest_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(forest_model(spark, data_dir))


def forest_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(forest_model(spark, data_dir))


def tuned_model_path(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, data_dir, "churn_boosted_tuned")


def _fitted_on(clean: DataFrame) -> DataFrame:
    """One row that tells whether lines have changed: the churn cutoff follows
    from the latest one, and a sum of hashes covers the rest."""
    line = F.xxhash64("customer_id", "invoice", "invoice_ts", "quantity", "total_price").cast("decimal(20,0)")
    return clean.agg(F.max("invoice_ts").alias("latest"), F.count(F.lit(1)).alias("lines"), F.sum(line).alias("hashes"))


def fit_tuned_model(clean: DataFrame, path: str, split: DataFrame | None = None) -> PipelineModel:
    """Fit the tuned boosted model and save it with its feature assembly and
    a note of the lines it was fitted on, which is written last."""
    model = fit_boosted(notebook_split(clean) if split is None else split)
    sinks.save_model(model, path)
    sinks.write_parquet(_fitted_on(clean), f"{path}/fitted_on")
    return model


def tuned_model(clean: DataFrame, path: str) -> PipelineModel:
    """The saved tuned model; fitted anew only if there is none for these lines."""
    try:
        saved = clean.sparkSession.read.parquet(f"{path}/fitted_on").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        saved = None
    if saved is not None and saved == _fitted_on(clean).first():
        return sinks.load_model(path)
    return fit_tuned_model(clean, path)


def boosted_model_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned boosted trees scored on the hold-out buyers; the model is saved."""
    clean = clean_lines(spark, data_dir)
    split = notebook_split(clean)
    return holdout_predictions(fit_tuned_model(clean, tuned_model_path(spark, data_dir), split), split)


def boosted_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out report of the tuned boosted model."""
    clean = clean_lines(spark, data_dir)
    model = tuned_model(clean, tuned_model_path(spark, data_dir))
    return metrics.classification_report(holdout_predictions(model, notebook_split(clean)))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-gain share of each feature in the tuned boosted model."""
    model = tuned_model(clean_lines(spark, data_dir), tuned_model_path(spark, data_dir))
    return churn_models.feature_importance(model, NOTEBOOK, spark)


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the tuned boosted model, least important first."""
    return churn_models.rank_features(feature_importance(spark, data_dir))


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the tuned model, load it back, and score the hold-out both ways."""
    split = notebook_split(clean_lines(spark, data_dir))
    model = fit_boosted(split)
    path = output_path(spark, data_dir, "churn_boosted_resaved")
    sinks.save_model(model, path)
    sinks.save_model(model, path)  # saving again over the same path replaces it
    reloaded = sinks.load_model(path)
    before = holdout_predictions(model, split).select(
        "customer_id",
        F.col("probability").alias("probability_fitted"),
        F.col("prediction").alias("prediction_fitted"),
    )
    after = holdout_predictions(reloaded, split).select(
        "customer_id",
        F.col("probability").alias("probability_reloaded"),
        F.col("prediction").alias("prediction_reloaded"),
    )
    return before.join(after, "customer_id")


def boosted_model_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training script's boosted model on four features, hold-out scores."""
    split = split_features(features.script_features(clean_lines(spark, data_dir)))
    model = fit_boosted(split, SCRIPT, churn_models.SCRIPT_BOOSTED_PARAMS)
    return holdout_predictions(model, split)


# ------------------------------------------------------------ CSV inputs
def scan_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice lines from the cleaned CSV exports."""
    return scan_export_lines(read_clean_csv_lines(spark, data_dir))


def csv_script_features(lines: DataFrame) -> DataFrame:
    """Script features from export lines (``total_price`` as read from the file)."""
    return features.script_features(lines)


def script_features_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The script's feature table built from the cleaned CSV exports."""
    return csv_script_features(scan_export_lines(read_clean_csv_lines(spark, data_dir)))


def train_churn_script_model(lines: DataFrame, model_output_path: str) -> DataFrame:
    """Train the script model from export lines and save it; return the report.

    Features before the 90-day cutoff, labels after it; a seeded 80/20 split;
    boosted trees (100 rounds, step 0.3, depth 6, churners weighted 1.5); the
    hold-out report.  The fitted assembly and model are saved together to
    ``model_output_path``, and the churn rate of all feature rows as a one-row
    table in its folder ``churn_rate``.
    """
    rows = csv_script_features(lines)
    split = split_features(rows)
    model = fit_boosted(split, SCRIPT, churn_models.SCRIPT_BOOSTED_PARAMS)
    sinks.save_model(model, model_output_path)
    sinks.write_parquet(profile.churn_rate(split), f"{model_output_path}/churn_rate")
    return metrics.classification_report(holdout_predictions(model, split))


def train_from_exports(spark: SparkSession, data_path: str, model_output_path: str) -> DataFrame:
    """Train the script model from a folder of cleaned CSV exports."""
    return train_churn_script_model(read_export_folder(spark, data_path), model_output_path)


def train_churn_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the script churn model from the cleaned CSV exports."""
    lines = scan_export_lines(read_clean_csv_lines(spark, data_dir))
    return train_churn_script_model(lines, output_path(spark, data_dir, "churn_script_model"))


def compare_models(lines: DataFrame, model_output_path: str) -> DataFrame:
    """Forest vs tuned boosted trees on one hold-out of notebook features."""
    split = split_features(features.notebook_features(lines))
    forest = fit_forest(split)
    boosted = fit_boosted(split)
    sinks.save_model(boosted, model_output_path)
    f = metrics.headline_scores(holdout_predictions(forest, split)).select(F.lit("forest").alias("model"), "*")
    b = metrics.headline_scores(holdout_predictions(boosted, split)).select(F.lit("boosted").alias("model"), "*")
    return f.unionByName(b)


def compare_churn_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest and the tuned boosted trees from the CSV exports."""
    lines = scan_export_lines(read_clean_csv_lines(spark, data_dir))
    return compare_models(lines, output_path(spark, data_dir, "churn_boosted_compared"))


def sliding_window_model(clean: DataFrame, model_output_path: str, params: dict | None = None) -> DataFrame:
    """Train on past monthly snapshots and score the latest one.

    Each snapshot has nine months of history and three of target.  Only
    snapshots whose target ends before the latest cutoff are trained on, so
    nothing that the test looks at is known.  Saves the model to
    ``model_output_path`` and the test's scores in its folder ``test_scores``.
    Raises ``ValueError`` if there is no earlier snapshot."""
    work_dir(clean.sparkSession)
    rows = retention.sliding_snapshots(clean).checkpoint()
    last = rows.agg(F.max("cutoff")).first()[0]
    known = F.add_months(F.col("cutoff").cast("date"), 3).cast("timestamp_ntz") <= F.lit(last)
    train = sampling.positive_weights(rows.where(known))
    if last is None or train.isEmpty():
        raise ValueError("no snapshot ends before the latest one begins")
    pipeline = churn_models.boosted_pipeline(["recency", "frequency", "monetary"], **(params or churn_models.TUNED_BOOSTED_PARAMS))
    model = churn_models.fit(pipeline, train)
    sinks.save_model(model, model_output_path)
    scored = churn_models.score(model, rows.where(F.col("cutoff") == F.lit(last)))
    sinks.write_parquet(metrics.classification_report(scored), f"{model_output_path}/test_scores")
    return scored.select("cutoff", "customer_id", "is_churn", "probability", "prediction")


def train_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn scores of the latest snapshot by a model of earlier ones."""
    return sliding_window_model(clean_lines(spark, data_dir), output_path(spark, data_dir, "churn_sliding_window"))


#: Settings that tuning compares: rounds, learning rate and depth.
TUNING_GRID = list(product((100, 150), (0.05, 0.3), (5, 6)))
TUNING_FOLDS = 3
#: Fits at a time; each is a long chain of short jobs, which leaves executors idle.
FITS_AT_ONCE = 6
#: Training rows of a task.  Every level of every tree is a job of its own, so
#: small tasks would cost more than the work in them.
ROWS_A_TASK = 50_000


def tune_boosted(
    split: DataFrame, model_output_path: str, grid: list[tuple[int, float, int]] = TUNING_GRID, folds: int = TUNING_FOLDS
) -> DataFrame:
    """Compares settings of boosted trees by how well they catch churners.

    Each setting is fitted on all folds of the training buyers but one, which it
    is tested on.  Settings that differ only in their rounds share one fit, as the
    first rounds of a longer fit are those of a shorter one.  The setting of highest
    mean recall is chosen, ties by highest precision, then fewest rounds, lowest
    depth and lowest learning rate.  It is fitted on all training buyers and saved
    to ``model_output_path``, with its scores on the hold-out in the folder
    ``test_scores``.  Returns a row for each setting."""
    spark = split.sparkSession
    train = sampling.with_folds(split.where(~F.col("is_test")), folds).checkpoint()
    tasks = 1 + train.count() // ROWS_A_TASK
    train = train.coalesce(tasks)

    def params(setting: tuple[int, float, int]) -> dict:
        return churn_models.TUNED_BOOSTED_PARAMS | dict(zip(("rounds", "step", "max_depth"), setting))

    longest = {}
    for rounds, *others in grid:
        longest[tuple(others)] = max(rounds, longest.get(tuple(others), 0))

    def fold_scores(task: tuple[tuple[float, int], int]) -> dict[tuple[int, float, int], tuple[float, float]]:
        others, fold = task
        held_out = F.col("fold") == fold
        model = fit_boosted(train.withColumn("is_test", held_out), params=params((longest[others], *others)))
        found = {}
        for setting in (s for s in grid if s[1:] == others):
            tested = churn_models.score(churn_models.first_rounds(model, setting[0]), train.where(held_out))
            scores = metrics.headline_scores(tested).first()
            found[setting] = scores["recall"], scores["precision"]
        return found

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        scores = list(pool.map(fold_scores, product(longest, range(folds))))
    rows = []
    for setting in grid:
        recall, precision = (sum(s) / folds for s in zip(*(found[setting] for found in scores if setting in found)))
        rows.append((*setting, recall, precision))
    best = min(rows, key=lambda r: (-r[3], -r[4], r[0], r[2], r[1]))
    model = fit_boosted(split.coalesce(tasks), params=params(best[:3]))
    sinks.save_model(model, model_output_path)
    sinks.write_parquet(metrics.headline_scores(holdout_predictions(model, split)), f"{model_output_path}/test_scores")
    return spark.createDataFrame(
        [(*r, r is best) for r in rows],
        "rounds int, learning_rate double, depth int, recall double, precision double, chosen boolean",
    )


def tune_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated settings of the churn model; the best one is saved."""
    return tune_boosted(notebook_split(clean_lines(spark, data_dir)), output_path(spark, data_dir, "churn_boosted_best"))
