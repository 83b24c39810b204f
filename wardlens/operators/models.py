"""Likelihood classifier, risk regressor, their evaluation and the saved bundle (Spark MLlib).

Features are assembled into one vector column; the classifier family and
settings are chosen on time-series folds of a stratified tuning sample and then
fitted on every training row. Evaluation is aggregation over the scored test
rows, never a collect of predictions. The bundle stores the fitted pipelines,
the feature list, the fitted statistics and a metrics record, as the current
bundle and under a numbered version.
"""

from __future__ import annotations

import itertools
import json
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators import trial_fits
from wardlens.operators.features import FEATURES
from wardlens.operators.positions import with_running_sum

SEED = 42


@dataclass(frozen=True)
class Candidate:
    family: str
    params: tuple

    @property
    def settings(self) -> str:
        return ", ".join(f"{k}={v}" for k, v in self.params)

    def estimator(self, weight_col: str | None = None, node_memory: int = 64):
        p = dict(self.params)
        common = dict(featuresCol="features", labelCol="label", seed=SEED)
        if weight_col:
            common["weightCol"] = weight_col
        # Deep forests: remembering each row's node saves a walk down every tree for each of its levels.
        forest = dict(cacheNodeIds=True, checkpointInterval=-1, maxMemoryInMB=node_memory, **common)
        if self.family == "random_forest":
            return RandomForestClassifier(numTrees=p["trees"], maxDepth=p["depth"],
                                          minInstancesPerNode=self.min_rows, **forest)
        if self.family == "randomised_trees":
            return RandomForestClassifier(numTrees=p["trees"], maxDepth=p["depth"], bootstrap=False, **forest)
        return GBTClassifier(maxIter=p["trees"], maxDepth=p["depth"], stepSize=p["rate"], **common)

    @property
    def min_rows(self) -> int:
        """Fewest rows in a leaf: half of those that a node needs to be split."""
        return max(1, dict(self.params).get("min_split", 2) // 2)

    @property
    def weighted(self) -> bool:
        return self.family != "gradient_boosting"


# Search space per family (trees, depth, and minimum split or learning rate), as in the portal's tuning.
SEARCH_SPACE = {
    "random_forest": {"trees": (100, 150), "depth": (14, 20), "min_split": (5, 10)},
    "randomised_trees": {"trees": (100,), "depth": (14, 20)},
    "gradient_boosting": {"trees": (100,), "depth": (6, 10), "rate": (0.05, 0.1)},
}


def candidates(space=SEARCH_SPACE, per_family: int | None = 4, seed: int = SEED) -> list[Candidate]:
    """Up to ``per_family`` grid points per family, drawn with ``seed``, or the whole grids."""
    rng = random.Random(seed)
    out = []
    for family, grid in space.items():
        keys = list(grid)
        points = [tuple(zip(keys, combo)) for combo in itertools.product(*(grid[k] for k in keys))]
        if per_family is not None and len(points) > per_family:
            points = rng.sample(points, per_family)
        out.extend(Candidate(family, p) for p in points)
    return out


INPUT_PREFIX = "_in_"


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=[INPUT_PREFIX + c for c in FEATURES], outputCol="features",
                           handleInvalid="keep")


def model_input(df: DataFrame) -> DataFrame:
    """``df`` plus the model's inputs: each feature as a double, a missing value (a year not filed) as 0.
    The original columns keep their types."""
    return df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(INPUT_PREFIX + c)
                            for c in FEATURES])


def _drop_inputs(df: DataFrame) -> DataFrame:
    return df.drop(*[INPUT_PREFIX + c for c in FEATURES])


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights n / (2 x class count), per label."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("_c"))
    total = counts.agg(F.sum("_c").alias("_n"))
    return counts.crossJoin(total).select("label", (F.col("_n") / (F.lit(2.0) * F.col("_c"))).alias("weight"))


def require_two_classes(train: DataFrame) -> None:
    n = train.select("label").distinct().count()
    if n < 2:
        raise ValueError("training labels hold a single class; a likelihood model cannot be fitted")


#: Rows that one task of a fit reads at least, since every task sends statistics of every tree node.
FIT_PARTITION_ROWS = 50_000
#: A forest's tasks read more: deep trees have so many nodes that their statistics outweigh the rows.
FOREST_PARTITION_ROWS = 250_000
#: The risk regressor is fitted beside the search and the forest, one small tree after another. Its tasks are short, so
#: the others leave it some cores: otherwise each level of each tree would wait for a long task to end.
REGRESSOR_PARTITION_ROWS, REGRESSOR_CORES = 100_000, 2
#: Once every core has a task, larger data make the tasks larger, up to so many rows.
MOST_PARTITION_ROWS = 1_000_000


def fit_input(train: DataFrame, task_rows: int = FIT_PARTITION_ROWS) -> DataFrame:
    """The distinct model inputs and targets of ``train``, ``task_rows`` or more in each partition.

    Beyond one partition per core there are as many for each core, so that none waits for a last task.

    ``rows`` says how many rows each stands for; fits use it as a weight, so every row counts. Hours, weekdays, months,
    areas and categories have few values, so a city's incidents repeat them more the longer its history is.
    ``slot_weight`` makes the rows of a slot count as one together. Rows have a fixed place, so the same rows give
    the same model on the same cluster."""
    columns = ["label", "risk_target", "slot_weight", *[INPUT_PREFIX + c for c in FEATURES]]
    weighted = train.withColumn("slot_weight", F.lit(1.0) / F.greatest("density", F.lit(1)))
    distinct = model_input(weighted).groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("rows")).checkpoint()
    n = distinct.count()
    few, cores = max(1, -(-n // task_rows)), train.sparkSession.sparkContext.defaultParallelism
    if few > cores:
        few = cores * -(-n // (cores * MOST_PARTITION_ROWS))
    return distinct.repartition(few, *columns).sortWithinPartitions(*columns)


def cores_beside_regressor(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism - REGRESSOR_CORES)


def node_memory(spark: SparkSession) -> int:
    """MB that each task of a forest's fit may take for statistics of tree nodes: more means fewer passes over the rows."""
    context = spark.sparkContext
    found = context._jsc.sc().getExecutorMemoryStatus().values().iterator()
    room = []
    while found.hasNext():
        room.append(found.next()._1())
    tasks = -(-context.defaultParallelism // max(1, len(room) - 1))  # one of several is the driver
    return max(64, min(512, (min(room) >> 20) // (2 * tasks)))


def fit_forest(est: RandomForestClassifier, data: DataFrame) -> list[RandomForestClassificationModel]:
    """The forest of ``est`` as several smaller ones that are fitted side by side, each on all of ``data``.

    The trees of a forest do not depend on each other. Every task sends statistics of every node of its trees, so
    a few tasks for each of several small forests exchange far less than many tasks for one large forest."""
    trees = est.getNumTrees()
    parts = max(1, min(trees, cores_beside_regressor(data.sparkSession) // data.rdd.getNumPartitions()))
    settings = [{est.numTrees: trees // parts + (i < trees % parts), est.seed: SEED + i,
                 est.probabilityCol: f"part_probability_{i}", est.rawPredictionCol: f"part_raw_{i}",
                 est.predictionCol: f"part_prediction_{i}"} for i in range(parts)]
    with ThreadPoolExecutor(parts) as pool:
        return list(pool.map(lambda own: est.fit(data, own), settings))


def fit_classifier(train: DataFrame, candidate: Candidate) -> PipelineModel:
    """``candidate`` fitted on every row of ``train``; a forest may take several stages (:func:`fit_forest`)."""
    require_two_classes(train)
    if not candidate.weighted:
        return Pipeline(stages=[assembler(), candidate.estimator("rows")]).fit(fit_input(train))
    data = fit_input(train, FOREST_PARTITION_ROWS).join(F.broadcast(class_weights(train)), "label").withColumn(
        "rows", F.col("rows") * F.col("weight"))
    est = candidate.estimator("rows", node_memory(train.sparkSession))
    vectors = assembler().transform(data).select("label", "rows", "features").persist()
    try:
        return PipelineModel([assembler(), *fit_forest(est, vectors)])
    finally:
        vectors.unpersist()


def probability_of_one(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``probability_1``, the mean over all trees of the model's stages."""
    fitted = model.stages[1:]
    scored = model.transform(model_input(rows))
    total = sum(m.getNumTrees * vector_to_array(F.col(m.getProbabilityCol())).getItem(1) for m in fitted)
    made = [c for m in fitted for c in (m.getProbabilityCol(), m.getRawPredictionCol(), m.getPredictionCol())]
    return _drop_inputs(scored.withColumn("probability_1", total / sum(m.getNumTrees for m in fitted))
                        .drop("features", *made))


# ---- evaluation -------------------------------------------------------------------------------

def classification_counts(scored: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    return scored.agg(
        F.count_if((F.col(label) == 1) & (F.col(predicted) == 1)).alias("tp"),
        F.count_if((F.col(label) == 0) & (F.col(predicted) == 1)).alias("fp"),
        F.count_if((F.col(label) == 1) & (F.col(predicted) == 0)).alias("fn"),
        F.count_if((F.col(label) == 0) & (F.col(predicted) == 0)).alias("tn"))


def _ratio(a, b):
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def classification_report(scored: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Per class, macro and weighted averages: precision, recall, f1, support and accuracy."""
    c = classification_counts(scored, label, predicted)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1 = _ratio(2 * p1 * r1, p1 + r1)
    f1_0 = _ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)
    base = c.select(p1.alias("p1"), r1.alias("r1"), f1_1.alias("f1_1"), p0.alias("p0"), r0.alias("r0"),
                    f1_0.alias("f1_0"), s1.alias("s1"), s0.alias("s0"), acc.alias("acc"), n.alias("n"))

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("long").alias("support"))
    pc, rc, fc, sc0, sc1 = F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0"), F.col("s1")
    def wavg(a, b):
        return _ratio(a * sc0 + b * sc1, F.col("n"))
    rows = F.array(
        row("Not Likely", pc, rc, fc, sc0), row("Likely", F.col("p1"), F.col("r1"), F.col("f1_1"), sc1),
        row("macro avg", (pc + F.col("p1")) / 2, (rc + F.col("r1")) / 2, (fc + F.col("f1_1")) / 2, F.col("n")),
        row("weighted avg", wavg(pc, F.col("p1")), wavg(rc, F.col("r1")), wavg(fc, F.col("f1_1")), F.col("n")))
    return base.select(F.explode(rows).alias("r"), "acc").select("r.*", F.col("acc").alias("accuracy"))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve with half credit for ties: (roc_auc, positives, negatives)."""
    by_score = scored.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    ranked = with_running_sum(by_score, [F.col("_s")], "_neg", "_neg_below")
    credit = ranked.agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_c"),
        F.sum("_pos").cast("long").alias("positives"), F.sum("_neg").cast("long").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_c") / (F.col("positives") * F.col("negatives")))
    return credit.select(auc.cast("double").alias("roc_auc"), F.coalesce("positives", F.lit(0)).alias("positives"),
                         F.coalesce("negatives", F.lit(0)).alias("negatives"))


def regression_metrics(scored: DataFrame, target: str = "target", prediction: str = "prediction") -> DataFrame:
    """(rows, mae, r2) with r2 null when the target does not vary."""
    stats = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col(target) - F.col(prediction))).alias("mae"),
        F.sum((F.col(target) - F.col(prediction)) ** 2).alias("_sse"),
        (F.var_pop(F.col(target)) * F.count(F.lit(1))).alias("_sst"))
    return stats.select("rows", "mae", F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"))


# ---- selection --------------------------------------------------------------------------------

def trial_f1(candidate: Candidate, features: np.ndarray, label: np.ndarray, fold: int, n_splits: int) -> float:
    """Class-1 F1 of ``candidate`` on one expanding fold of rows in time order; 0 if its training rows hold one class."""
    size = len(label) // (n_splits + 1)
    start = len(label) - (n_splits - fold) * size
    features, label = features[:start + size], label[:start + size].astype(float)
    train = np.arange(len(label)) < start
    if len(np.unique(label[train])) < 2:
        return 0.0
    bins, p = trial_fits.binned(features, train), dict(candidate.params)
    if candidate.family == "gradient_boosting":
        scores = trial_fits.boosted_scores(bins, label, train, p["trees"], p["depth"], p["rate"], SEED)
    else:
        scores = trial_fits.forest_scores(bins, label, train, p["trees"], p["depth"], candidate.min_rows,
                                          candidate.family == "random_forest", SEED)
    return trial_fits.f1(label[~train], scores[~train] > 0.5)


def select_model(sample: DataFrame, cands: list[Candidate] | None = None, n_splits: int = 3) -> DataFrame:
    """Mean class-1 F1 of each candidate over expanding folds; the best (earliest on ties) is selected.

    ``sample`` carries ``rank`` (0..n-1 in time order), the features and ``label``. Its size is bounded by the caller,
    so every task gets all of it and fits some of the candidates, each on some of the folds."""
    cands = cands or candidates()
    spark = sample.sparkSession
    rows = model_input(sample).select("rank", "label", *[INPUT_PREFIX + c for c in FEATURES]).toPandas()
    rows = rows.sort_values("rank")
    if len(rows) <= n_splits:
        raise ValueError("too few rows for time-series folds")
    shared = spark.sparkContext.broadcast((rows.iloc[:, 2:].to_numpy(float), rows["label"].to_numpy()))

    def cost(job: int) -> int:
        setting = dict(cands[job // n_splits].params)
        return setting["trees"] * setting["depth"] * (job % n_splits + 1)

    jobs = len(cands) * n_splits
    lanes = [[] for _ in range(min(jobs, cores_beside_regressor(spark)))]
    for job in sorted(range(jobs), key=cost, reverse=True):  # the longest first, each to the task with least to do
        min(lanes, key=lambda lane: sum(map(cost, lane))).append(job)

    def run(batches):
        for batch in batches:
            ids = [i for lane in batch["id"] for i in lanes[lane]]
            scores = [trial_f1(cands[i // n_splits], *shared.value, i % n_splits, n_splits) for i in ids]
            yield pd.DataFrame({"id": ids, "f1": scores})

    tasks = spark.range(0, len(lanes), 1, len(lanes))
    found = {r.id: r.f1 for r in tasks.mapInPandas(run, "id bigint, f1 double").collect()}
    means = [sum(found[c * n_splits + k] for k in range(n_splits)) / n_splits for c in range(len(cands))]
    best = max(range(len(cands)), key=lambda i: (means[i], -i))
    table = [(c.family, c.settings, float(m), i == best) for i, (c, m) in enumerate(zip(cands, means))]
    return spark.createDataFrame(table, "family string, settings string, mean_f1 double, selected boolean")


def candidate_from(row) -> Candidate:
    params = []
    for part in row["settings"].split(", "):
        k, v = part.split("=")
        params.append((k, float(v) if "." in v else int(v)))
    return Candidate(row["family"], tuple(params))


# ---- regressor --------------------------------------------------------------------------------

def fit_regressor(train: DataFrame, boosted: bool = True) -> PipelineModel:
    """Risk regressor on ``risk_target``: boosted trees (100, depth 6, rate 0.08), or a forest (120, depth 16).

    Half of a row's target says whether its slot was dense in the training part. Training rows lie in dense slots far
    more often than later rows do, because they make them dense. The boosted trees therefore count each slot once and
    fit the absolute error, by which they are judged."""
    data = fit_input(train, REGRESSOR_PARTITION_ROWS).withColumn("risk_target", F.col("risk_target").cast("double")).withColumn(
        "slot_weight", F.col("slot_weight") * F.col("rows"))
    if boosted:
        est = GBTRegressor(featuresCol="features", labelCol="risk_target", maxIter=100, maxDepth=6, stepSize=0.08,
                           lossType="absolute", weightCol="slot_weight", seed=SEED)
    else:
        est = RandomForestRegressor(featuresCol="features", labelCol="risk_target", numTrees=120, maxDepth=16,
                                    weightCol="rows", seed=SEED)
    return Pipeline(stages=[assembler(), est]).fit(data)


def predict_risk(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return _drop_inputs(model.transform(model_input(rows)).withColumnRenamed("prediction", "predicted_risk")
                        .drop("features"))


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    fitted = [m for m in model.stages if hasattr(m, "featureImportances")]
    if not fitted:
        return []
    each = [m.featureImportances.toArray() for m in fitted]
    return list(zip(FEATURES, np.average(each, axis=0, weights=[m.getNumTrees for m in fitted]).tolist()))


# ---- bundle -----------------------------------------------------------------------------------

@dataclass
class Bundle:
    classifier: PipelineModel
    regressor: PipelineModel | None
    features: list[str]
    statistics: dict[str, DataFrame] = field(default_factory=dict)
    metrics: dict = field(default_factory=dict)


def save_bundle(bundle: Bundle, root: str, version: str) -> str:
    """Write the bundle under ``root/versions/<version>`` and return that folder.

    The current bundle is the most recently saved version (:func:`current_bundle`);
    saving never deletes an earlier version."""
    spark = next(iter(bundle.statistics.values())).sparkSession if bundle.statistics else None
    target = f"{root}/versions/{version}"
    bundle.classifier.write().save(f"{target}/classifier")
    if bundle.regressor is not None:
        bundle.regressor.write().save(f"{target}/regressor")
    with ThreadPoolExecutor(4) as pool:  # small tables: one after another they would leave most cores idle
        list(pool.map(lambda item: item[1].write.parquet(f"{target}/statistics/{item[0]}"), bundle.statistics.items()))
    record = dict(bundle.metrics, features=bundle.features, version=version,
                  has_risk_regressor=bundle.regressor is not None)
    if spark is not None:
        spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.text(f"{target}/metrics")
    return target


def current_bundle(spark, root: str) -> str | None:
    """The folder of the most recently saved version under ``root``, or None.

    The metrics record is written last, so a version without it is unfinished and does not count."""
    from wardlens.session import child_dirs
    from wardlens.sources.tables import table_exists

    done = [(at, path) for path, at in child_dirs(spark, f"{root}/versions")
            if table_exists(spark, f"{path}/metrics/_SUCCESS")]
    return max(done)[1] if done else None


def load_bundle(spark, path: str) -> Bundle:
    """Load a bundle folder; the regressor is optional."""
    from wardlens.sources.tables import table_exists

    classifier = PipelineModel.load(f"{path}/classifier")
    regressor = PipelineModel.load(f"{path}/regressor") if table_exists(spark, f"{path}/regressor") else None
    record = json.loads(spark.read.text(f"{path}/metrics").first()[0])
    stats = {}
    for name in ("encoders", "slots", "threshold", "area_frequency", "reference_year", "monthly", "area_totals",
                 "top_category", "monthly_average", "latest_trend", "gazetteer", "selection"):
        if table_exists(spark, f"{path}/statistics/{name}"):
            stats[name] = spark.read.parquet(f"{path}/statistics/{name}")
    return Bundle(classifier, regressor, record.get("features", list(FEATURES)), stats, record)
