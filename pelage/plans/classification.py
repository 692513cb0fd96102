"""Classification jobs over a feature store.

Each job reads the source tables from one folder, builds the example table,
and trains and scores linear SVMs with the shared-pass trainer. Jobs that ask
many questions (learning curves, all pairs, every class) train all their
models in the same passes over the data: one Spark job per iteration in total,
not per model.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage import catalog
from pelage.config import FEATURE_LENGTH, ITERATIONS, SPLIT_SEED, TRAIN_SHARE
from pelage.functions.matching import binary_label, selects
from pelage.functions.report import with_report
from pelage.functions.split import split_side
from pelage.operators.examples import ParsedStore, load_examples
from pelage.operators.pairs import every_pair
from pelage.operators.svm import Counts, Fit, Task, TaskBlocks, TrainingError, score, train
from pelage.runtime import SharedTable, fresh_dir, stored
from pelage.sinks.files import write_text_file
from pelage.sources.folder import read_folder
from pelage.sources.tasks import REST_SENTINEL

RESULT_SCHEMA = (
    "positive string, negative string, n_train bigint, n_test bigint, "
    "n_correct bigint, accuracy double"
)

#: Shares of the learning-curve studies.
CURVE_SHARES = (0.1, 0.3, 0.5, 0.7, 0.9)

#: Iteration limits of the iteration sweep.
SWEEP_LIMITS = (1, 10, 50, 100, 200)

#: L2 penalties that cross-validation chooses from.
PENALTIES = (0.001, 0.01, 0.1, 1.0)

#: The default pair: the hot class against another terrier.
POSITIVE = "heath_terrier"
NEGATIVE = "pebble_terrier"


def examples_of(spark: SparkSession, root: str) -> DataFrame:
    return load_examples(catalog.feature_files(spark, root))


def _result_row(fit: Fit, counts: Counts) -> tuple:
    trained = fit.ok
    return (
        fit.task.positive,
        fit.task.negative,
        int(counts.n_train),
        int(counts.n_test),
        counts.n_correct if trained else None,
        counts.accuracy if trained else None,
    )


def task_rows(examples: DataFrame, task: Task) -> DataFrame:
    """The task's rows with ``label`` and ``side``; all rows for one-vs-rest."""
    return examples.where(selects(task.positive, task.negative, "class_name")).select(
        "id",
        "path",
        "class_name",
        "features",
        binary_label(task.positive, "class_name").alias("label"),
        split_side("id", task.seed, task.train_share).alias("side"),
    )


def report_text(spark: SparkSession, row: tuple, style: str = "short") -> str | None:
    """Report text of one result row, rendered by the shared Spark expression."""
    df = spark.createDataFrame([row], RESULT_SCHEMA)
    return with_report(df, "positive", "negative", "accuracy", F.lit(style)).first()["report"]


def classify(files: DataFrame, task: Task, out_dir: str, style: str = "short", strict: bool = True) -> DataFrame:
    """Train one task on feature files, write its report and the quarantine of rejected files, return its result row."""
    spark = files.sparkSession
    with ParsedStore(files, wanted=selects(task.positive, task.negative, "class_name")) as parsed:
        parsed.rejected().write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        fits, counts = train(parsed.examples(), [task], strict=strict)
    row = _result_row(fits[0], counts[0])
    text = report_text(spark, row, style)
    if text is not None:
        write_text_file(spark, f"{out_dir}/resultat.txt", text)
    return spark.createDataFrame([row], RESULT_SCHEMA)


def classify_one_vs_one(spark: SparkSession, root: str, positive: str = POSITIVE,
                        negative: str = NEGATIVE, train_share: float = TRAIN_SHARE,
                        seed: int = SPLIT_SEED, iterations: int = ITERATIONS,
                        out_dir: str | None = None) -> DataFrame:
    """Held-out accuracy of an SVM telling two named classes apart."""
    return classify(catalog.feature_files(spark, root), Task(positive, negative, train_share, seed, iterations),
                    out_dir or fresh_dir(spark, "classify"))


def classify_one_vs_rest(spark: SparkSession, root: str, positive: str = POSITIVE,
                         train_share: float = TRAIN_SHARE, seed: int = SPLIT_SEED,
                         iterations: int = ITERATIONS, out_dir: str | None = None) -> DataFrame:
    """Held-out accuracy of an SVM telling one named class from all other rows."""
    return classify(catalog.feature_files(spark, root), Task(positive, None, train_share, seed, iterations),
                    out_dir or fresh_dir(spark, "classify"))


def classify_folder(spark: SparkSession, folder: str, pairs: list[tuple[str, str | None]], out_dir: str | None = None,
                    dimension: int = FEATURE_LENGTH) -> DataFrame:
    """Held-out accuracy for each ``(positive, negative)`` from the ``.json`` files lying directly in ``folder``.

    A negative of ``None``, as text or value, stands for all other classes. The
    files are parsed once and all models train in the same passes. An example's
    id is its file name. Reports in the long layout go to ``out_dir``/reports,
    numbered as in ``pairs``; files without a valid vector to ``out_dir``/quarantine.
    """
    out_dir = out_dir or fresh_dir(spark, "classify-folder")
    files = read_folder(spark, folder, recursive=False, suffix=".json").select(
        "path", "modification_time", F.col("content").cast("string").alias("value"))
    tasks = [Task(positive, None if negative == REST_SENTINEL else negative) for positive, negative in pairs]
    with ParsedStore(files, dimension) as parsed:
        parsed.rejected().write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        rows = [_result_row(fit, counts) for fit, counts in zip(*run_tasks(parsed.examples(), tasks))]
    for k, row in enumerate(rows, 1):
        if (text := report_text(spark, row, "long")) is not None:
            write_text_file(spark, f"{out_dir}/reports/{k}.txt", text)
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def run_tasks(examples: DataFrame, tasks: list[Task]) -> tuple[list[Fit], list[Counts]]:
    """Train and score tasks together; failed tasks carry an error instead of raising."""
    return train(examples, tasks, strict=False)


def compare_tasks(spark: SparkSession, root: str, tasks: list[Task] | None = None) -> DataFrame:
    """Accuracy of several pairs and one-vs-rest targets, each as if trained alone."""
    if tasks is None:
        tasks = [
            Task("heath_terrier", "pebble_terrier"),
            Task("pug", "nettle_pug"),
            Task("terrier", "hound"),
            Task("Amberline", "Fjordcat"),
            Task("heath_terrier"),
            Task("pug"),
            Task("Kestrel"),
        ]
    fits, counts = run_tasks(examples_of(spark, root), tasks)
    return spark.createDataFrame([_result_row(f, c) for f, c in zip(fits, counts)], RESULT_SCHEMA)


def learning_curve(spark: SparkSession, root: str, positive: str = POSITIVE,
                   negative: str = NEGATIVE, shares=CURVE_SHARES) -> DataFrame:
    """Accuracy as the training share grows, one-vs-one and one-vs-rest on the same class."""
    tasks = [Task(positive, negative, s) for s in shares] + [Task(positive, None, s) for s in shares]
    fits, counts = run_tasks(examples_of(spark, root), tasks)
    rows = []
    for f, c in zip(fits, counts):
        r = _result_row(f, c)
        rows.append((f.task.mode, float(f.task.train_share)) + r[2:])
    return spark.createDataFrame(
        rows,
        "mode string, train_share double, n_train bigint, n_test bigint, n_correct bigint, accuracy double",
    )


def _per_class(spark: SparkSession, root: str, make_tasks) -> list[tuple[Fit, Counts]]:
    """Train and score tasks built from the store's class names, packing the store once.

    Each group of tasks is scored and its weights dropped before the next one trains.
    Large classes come first: they need far more passes over the rows than small ones, so they share them.
    """
    with TaskBlocks(examples_of(spark, root)) as blocks:
        sizes = blocks.class_sizes()
        names = sorted((c for c in blocks.class_names() if c != ""), key=lambda c: -sizes.get(c.lower(), 0))
        found = [(replace(fit, weights=None), counts) for fit, counts in blocks.results(make_tasks(names))]
    return sorted(found, key=lambda f: f[0].task.positive)


def learning_curve_grid(spark: SparkSession, root: str, shares=CURVE_SHARES) -> DataFrame:
    """One-vs-rest learning curves for every class in the store."""
    found = _per_class(spark, root, lambda cs: (Task(c, None, s) for c in cs for s in shares))
    rows = [(f.task.positive, float(f.task.train_share)) + _result_row(f, c)[2:] for f, c in found]
    return spark.createDataFrame(
        rows,
        "positive string, train_share double, n_train bigint, n_test bigint, n_correct bigint, accuracy double",
    )


def one_vs_one_all_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy for every pair of classes, to find which breeds the features confuse.

    The work grows with the square of the number of classes; ``breed_confusion``
    answers the same question in two passes.
    """
    with SharedTable(examples_of(spark, root).select("id", "class_name", "features"), "examples") as examples:
        return stored(every_pair(examples), "pairs")


def one_vs_rest_all_classes(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-rest accuracy for every class at the default split."""
    rows = []
    for f, c in _per_class(spark, root, lambda cs: (Task(c) for c in cs)):
        r = _result_row(f, c)
        rows.append((r[0], r[2], r[3], int(c.n_test_positive), r[4], r[5]))
    return spark.createDataFrame(
        rows,
        "positive string, n_train bigint, n_test bigint, n_positive_test bigint, "
        "n_correct bigint, accuracy double",
    )


def iteration_sweep(spark: SparkSession, root: str, positive: str = POSITIVE,
                    negative: str = NEGATIVE, limits=SWEEP_LIMITS) -> DataFrame:
    """Accuracy as the iteration limit changes; one training run serves every limit."""
    tasks = [Task(positive, negative, iterations=int(t)) for t in limits]
    with TaskBlocks(examples_of(spark, root), tasks) as blocks:
        fits = blocks.fit(tasks, strict=True)
        counts = blocks.evaluate(fits)
    rows = [(int(f.task.iterations), f.iterations_run, c.n_test, c.n_correct, c.accuracy)
            for f, c in zip(fits, counts)]
    return spark.createDataFrame(
        rows, "iterations int, iterations_run int, n_test bigint, n_correct bigint, accuracy double"
    )


def tune_penalty(spark: SparkSession, root: str, positive: str = POSITIVE, penalties=PENALTIES,
                 folds: int = 5) -> DataFrame:
    """Cross-validated accuracy of each L2 penalty on the training side; the test side is not looked at.

    All penalties and folds train in the same passes.
    """
    return penalty_scores(examples_of(spark, root), positive, penalties, folds)


def penalty_scores(examples: DataFrame, positive: str, penalties=PENALTIES, folds: int = 5,
                   train_share: float = TRAIN_SHARE) -> DataFrame:
    tasks = [Task(positive, None, train_share, penalty=p, fold=(k, folds)) for p in penalties for k in range(folds)]
    fits, counts = train(examples, tasks)
    trained = all(f.ok for f in fits)
    rows = []
    for i, penalty in enumerate(penalties):
        of = counts[i * folds:(i + 1) * folds]
        n, right = sum(c.n_test for c in of), sum(c.n_correct for c in of) if trained else None
        rows.append((float(penalty), n, right, right / n if trained else None))
    best = min(rows, key=lambda r: (-r[2], r[0]))[0] if trained else None
    return examples.sparkSession.createDataFrame(
        [(*r, r[0] == best) for r in rows], "penalty double, n_rows bigint, n_correct bigint, accuracy double, best boolean")


def confusion_counts(spark: SparkSession, root: str, positive: str = POSITIVE,
                     negative: str = NEGATIVE) -> DataFrame:
    """True and false positives and negatives, one-vs-one and one-vs-rest on the same class."""
    tasks = [Task(positive, negative), Task(positive)]
    fits, counts = run_tasks(examples_of(spark, root), tasks)
    rows = [(f.task.mode, c.tp, c.fp, c.fn, c.tn) for f, c in zip(fits, counts)]
    return spark.createDataFrame(rows, "mode string, tp bigint, fp bigint, fn bigint, tn bigint")


def accuracy_vs_majority(spark: SparkSession, root: str, positive: str = POSITIVE) -> DataFrame:
    """One-vs-rest accuracy beside the accuracy of always answering the larger side."""
    fits, counts = run_tasks(examples_of(spark, root), [Task(positive)])
    f, c = fits[0], counts[0]
    if not f.ok:
        raise TrainingError(f"{positive!r} vs rest: {f.error}")
    majority = (max(c.n_test_positive, c.n_test - c.n_test_positive) / c.n_test) if c.n_test else None
    return spark.createDataFrame(
        [(c.n_test, c.n_test_positive, c.accuracy, majority)],
        "n_test bigint, n_test_positive bigint, accuracy double, majority_accuracy double",
    )


# ---------------------------------------------------------------------------
# One task, row by row
# ---------------------------------------------------------------------------

def fit_one(examples: DataFrame, task: Task, trace: bool = False) -> Fit:
    with TaskBlocks(examples, [task]) as blocks:
        return blocks.fit([task], strict=True, trace=trace)[0]


def train_svm(spark: SparkSession, root: str, positive: str = POSITIVE,
              negative: str = NEGATIVE, iterations: int = ITERATIONS) -> DataFrame:
    """Weights of one task: ``positive, negative, n_train, iterations_run, weights``."""
    task = Task(positive, negative, iterations=iterations)
    fit = fit_one(examples_of(spark, root), task)
    return spark.createDataFrame(
        [(positive, negative, fit.n_train, fit.iterations_run, [float(x) for x in fit.weights])],
        "positive string, negative string, n_train bigint, iterations_run int, weights array<double>",
    )


def svm_convergence(spark: SparkSession, root: str, positive: str = POSITIVE,
                    negative: str = NEGATIVE, iterations: int = ITERATIONS) -> DataFrame:
    """The trainer step by step: violators, update size, weight size, stop flag."""
    task = Task(positive, negative, iterations=iterations)
    fit = fit_one(examples_of(spark, root), task, trace=True)
    return spark.createDataFrame(
        fit.trace,
        "t int, n_violators bigint, update_norm double, weight_norm double, stopped boolean",
    )


def predictions(spark: SparkSession, root: str, task: Task) -> DataFrame:
    """Test rows of ``task`` scored by its trained weights; the feature files are parsed once."""
    with SharedTable(task_rows(examples_of(spark, root), task), "task-rows") as rows:
        fit = fit_one(rows, task)
        return stored(score(rows.where(F.col("side") == "test").drop("side"), fit.weights), "scores")


def predict_svm(spark: SparkSession, root: str, positive: str = POSITIVE,
                negative: str = NEGATIVE) -> DataFrame:
    """Test rows of the task with ``margin`` and ``prediction``."""
    return predictions(spark, root, Task(positive, negative)).select("id", "label", "margin", "prediction")


def filter_correct(spark: SparkSession, root: str, positive: str = POSITIVE,
                   negative: str = NEGATIVE) -> DataFrame:
    """Test rows whose prediction equals the label."""
    scored = predictions(spark, root, Task(positive, negative))
    return scored.where(F.col("prediction") == F.col("label")).select("id", "label")


def misclassified_rows(spark: SparkSession, root: str, positive: str = POSITIVE,
                       negative: str = NEGATIVE) -> DataFrame:
    """Held-out rows the model gets wrong, for error review."""
    scored = predictions(spark, root, Task(positive, negative))
    return scored.where(F.col("prediction") != F.col("label")).select(
        "id", "path", "class_name", "label", "prediction", "margin"
    )


def accuracy_of(scored: DataFrame) -> DataFrame:
    """``n_test, n_correct, accuracy`` of scored rows in one aggregation pass."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    ).select(
        "n_test",
        "n_correct",
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_test")).alias("accuracy"),
    )


def accuracy(spark: SparkSession, root: str, positive: str = POSITIVE,
             negative: str = NEGATIVE) -> DataFrame:
    """Held-out accuracy of the task with the counts beside it."""
    return accuracy_of(predictions(spark, root, Task(positive, negative)))


def accuracy_by_class(spark: SparkSession, root: str, positive: str = POSITIVE) -> DataFrame:
    """One-vs-rest test results by true class name."""
    scored = predictions(spark, root, Task(positive))
    return scored.groupBy("class_name").agg(
        F.first("label").alias("label"),
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    )


def score_with_weights(spark: SparkSession, root: str, positive: str = POSITIVE,
                       negative: str = NEGATIVE) -> DataFrame:
    """Apply one trained model to every example in the store."""
    with SharedTable(examples_of(spark, root).select("id", "class_name", "features"), "examples") as examples:
        fit = fit_one(examples, Task(positive, negative))
        return stored(score(examples, fit.weights), "scores")
