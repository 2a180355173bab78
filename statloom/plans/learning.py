"""Machine-learning baselines with leakage-safe splits, validation and
interpretation.

One split is materialised per job and shared by every model; the
preprocessing is fitted on the training rows only and applied to both
parts as column expressions.
"""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statloom.functions.columns import as_double, c, dtype_of, is_numeric_type, is_time_type
from statloom.functions.frames import local_frame
from statloom.functions.ordering import md5_key, with_position
from statloom.functions.quantiles import medians, quantiles
from statloom.operators import bootstrap, metrics, ml
from statloom.operators.baselines import dealt_evenly
from statloom.operators.clean import mode_value
from statloom.operators.preprocess import Preprocessor, fit_preprocessor
from statloom.operators.runs import append_run, run_record
from statloom.operators.splits import hash_split
from statloom.session import materialize, output_dir
from statloom.sources.tables import read_table

SALES_NUM = ["sales", "marketing_spend", "training_hours"]
SALES_CAT = ["region"]
LEADS_NUM = ["age", "income_score", "visits"]
LEADS_CAT = ["channel"]
SAAS_NUM = ["monthly_usage", "support_tickets", "team_size"]
SAAS_CAT = ["industry"]


class Prepared:
    """Split rows, fitted preprocessing and the encoded frame (f0..fk)."""

    def __init__(self, rows: DataFrame, pre: Preprocessor, enc: DataFrame, id_col: str):
        self.rows, self.pre, self.enc, self.id_col = rows, pre, enc, id_col

    @property
    def fnames(self) -> list[str]:
        return [f"f{i}" for i in range(len(self.pre.feature_names))]

    @property
    def fcols(self):
        return [F.col(n) for n in self.fnames]

    def part(self, name: str) -> DataFrame:
        return self.enc.where(F.col("split") == name)


def _prepare(df: DataFrame, id_col: str, numeric, categorical, scale: bool, strata: str | None = None,
             keep: list[str] | None = None) -> Prepared:
    rows = materialize(hash_split(df, id_col, 42, 0.2, "ceil", strata=strata, clamp=False))
    pre = fit_preprocessor(rows.where(F.col("split") == "train"), numeric, categorical, scale)
    keep = [id_col, "split"] + (keep or [])
    enc = materialize(pre.transform(rows, keep))
    return Prepared(rows, pre, enc, id_col)


def regression_prepared(spark: SparkSession, base_dir: str) -> Prepared:
    df = read_table(spark, base_dir, "sales_performance").where(c("target_score").isNotNull())
    df = df.withColumn("y", as_double(df, "target_score"))
    return _prepare(df, "record_id", SALES_NUM, SALES_CAT, scale=False, keep=["y"])


def binary_prepared(spark: SparkSession, base_dir: str) -> Prepared:
    df = read_table(spark, base_dir, "purchase_leads").where(c("purchased").isNotNull())
    df = df.withColumn("y", (c("purchased") == "yes").cast("double"))
    return _prepare(df, "customer_id", LEADS_NUM, LEADS_CAT, scale=True, strata="y", keep=["y"])


def multiclass_prepared(spark: SparkSession, base_dir: str) -> tuple[Prepared, list[str]]:
    df = read_table(spark, base_dir, "saas_accounts").where(c("plan_type").isNotNull())
    classes = sorted(r[0] for r in df.select("plan_type").distinct().collect())
    code = F.lit(None).cast("double")
    for i, k in enumerate(classes):
        code = F.when(c("plan_type") == k, F.lit(float(i))).otherwise(code)
    df = df.withColumn("y", code)
    return _prepare(df, "account_id", SAAS_NUM, SAAS_CAT, scale=True, strata="plan_type", keep=["y"]), classes


def ml_preprocess(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted preprocessing of the binary baselines (train rows only)."""
    return binary_prepared(spark, base_dir).pre.table(spark)


def feature_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kind, allowed levels and default of each saas_accounts scoring feature."""
    df = read_table(spark, base_dir, "saas_accounts")
    feats = ["monthly_usage", "support_tickets", "team_size", "industry", "created_at"]
    rows = []
    num = [f for f in feats if is_numeric_type(dtype_of(df, f))]
    meds = medians(df, num)
    for f in feats:
        dt = dtype_of(df, f)
        if isinstance(dt, T.BooleanType):
            kind = "boolean"
        elif is_numeric_type(dt):
            kind = "numeric"
        elif is_time_type(dt):
            kind = "datetime"
        else:
            kind = "categorical"
        levels = None
        if kind != "numeric":
            text = F.date_format(c(f), "yyyy-MM-dd HH:mm:ss") if kind == "datetime" else c(f).cast("string")
            vals = [r[0] for r in df.select(text.alias("v")).where(F.col("v").isNotNull()).distinct().limit(51).collect()]
            levels = sorted(vals) if len(vals) <= 50 else None
            mode = mode_value(df.select(text.alias(f)), f)
            default = None if mode is None else str(mode)
        else:
            default = None if meds[f] is None else str(float(meds[f]))
        rows.append((f, kind, levels, default))
    return local_frame(spark, rows, "feature STRING, kind STRING, levels ARRAY<STRING>, default_value STRING")


def linear_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the l2-penalised logistic baseline on encoded features."""
    prep = binary_prepared(spark, base_dir)
    train = prep.part("train")
    model = ml.classifier("logistic", train.count()).setLabelCol("y").setFeaturesCol("features") \
        .fit(ml.assemble(train, prep.fnames))
    terms = ["intercept"] + prep.pre.feature_names
    coefs = [model.intercept] + list(model.coefficients.toArray())
    rows = [(t, float(b), abs(float(b)), math.exp(b)) for t, b in zip(terms, coefs)]
    return local_frame(spark, rows, "term STRING, coefficient DOUBLE, abs_coefficient DOUBLE, odds_ratio DOUBLE")


def tree_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity importance of the random-forest regressor per encoded feature."""
    prep = regression_prepared(spark, base_dir)
    model = ml.regressor("random_forest").setLabelCol("y").setFeaturesCol("features") \
        .fit(ml.assemble(prep.part("train"), prep.fnames))
    imp = model.featureImportances.toArray()
    rows = [(n, float(v)) for n, v in zip(prep.pre.feature_names, imp)]
    return local_frame(spark, rows, "feature STRING, importance DOUBLE")


# ------------------------------------------------------------ validation

def _fit_score_linear(fit_rows: DataFrame, eval_rows: dict[str, DataFrame], kind: str = "linear",
                      alpha: float = 1.0) -> dict:
    """Fit preprocessing and a linear model on ``fit_rows``; score each frame."""
    pre = fit_preprocessor(fit_rows, SALES_NUM, SALES_CAT, scale=False)
    fcols = pre.columns(fit_rows)
    lm = ml.fit_linear(fit_rows, fcols, F.col("y"), kind, alpha)
    out = {}
    for name, d in eval_rows.items():
        pred = lm.predict(pre.columns(d))
        out[name] = metrics.regression_scores(d, F.col("y"), pred)
    return out


def cross_validation_folds(spark: SparkSession, base_dir: str) -> list[tuple]:
    df = read_table(spark, base_dir, "sales_performance").where(c("target_score").isNotNull())
    df = df.withColumn("y", as_double(df, "target_score"))
    rows = materialize(_folds(df, "record_id", 5, one_based=True))
    n = rows.count()
    out = []
    for f in range(1, 6):
        hold = rows.where(F.col("fold") == f)
        if n < 5:
            out.append((f, hold.count(), None, None, None))
            continue
        s = _fit_score_linear(rows.where(F.col("fold") != f), {"v": hold})["v"]
        out.append((f, s["n"], s["rmse"], s["mae"], s["r2"]))
    return out


def _folds(df: DataFrame, id_col: str, k: int, one_based: bool) -> DataFrame:
    work = df.withColumn("__key", md5_key("42:fold:", c(id_col))).withColumn("__id", c(id_col).cast("string"))
    pos = with_position(work, ["__key", "__id"], "__pos")
    return pos.withColumn("fold", (F.col("__pos") % k + (1 if one_based else 0)).cast("int")) \
        .drop("__key", "__id", "__pos")


def cross_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold CV of the linear baseline (preprocessing refitted per fold)."""
    return local_frame(spark, cross_validation_folds(spark, base_dir),
                       "fold INT, n BIGINT, rmse DOUBLE, mae DOUBLE, r2 DOUBLE")


def cv_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    folds = cross_validation_folds(spark, base_dir)
    rows = []
    for i, metric in enumerate(("rmse", "mae", "r2"), start=2):
        vals = [f[i] for f in folds if f[i] is not None]
        if not vals:
            rows.append((metric, None, None, None, "unavailable"))
            continue
        mean = float(np.mean(vals))
        std = float(np.std(vals))
        cv = abs(std / mean) if mean != 0 else None
        status = "unavailable" if cv is None else "unstable" if cv > 0.25 else "stable"
        rows.append((metric, mean, std, cv, status))
    return local_frame(spark, rows, "metric STRING, mean DOUBLE, std DOUBLE, cv DOUBLE, status STRING")


def tune_ridge_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ridge penalty chosen by 5-fold CV on the train split (RMSE)."""
    prep_rows = read_table(spark, base_dir, "sales_performance").where(c("target_score").isNotNull())
    prep_rows = prep_rows.withColumn("y", as_double(prep_rows, "target_score"))
    split = materialize(hash_split(prep_rows, "record_id", 42, 0.2, "ceil", clamp=False))
    train = materialize(_folds(split.where(F.col("split") == "train"), "record_id", 5, one_based=False))
    alphas = [0.1, 1.0, 10.0]
    stats = {a: ([], []) for a in alphas}
    for f in range(5):
        fit_rows, hold = train.where(F.col("fold") != f), train.where(F.col("fold") == f)
        pre = fit_preprocessor(fit_rows, SALES_NUM, SALES_CAT, scale=False)
        g = ml.centred_gram(fit_rows, pre.columns(fit_rows), F.col("y"))
        for a in alphas:
            lm = ml.solve_linear(*g, kind="ridge", alpha=a)
            stats[a][0].append(metrics.regression_scores(hold, F.col("y"), lm.predict(pre.columns(hold)))["rmse"])
            stats[a][1].append(metrics.regression_scores(fit_rows, F.col("y"), lm.predict(pre.columns(fit_rows)))["rmse"])
    table = [(a, float(np.mean(v)), float(np.std(v)), float(np.mean(t))) for a, (v, t) in stats.items()]
    order = sorted(table, key=lambda r: (r[1], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(order)}
    rows = [(a, m, s, t, rank[a], rank[a] == 1) for a, m, s, t in table]
    out = output_dir(spark, "tune_ridge_regression")
    if out:
        best = order[0][0]
        scores = _fit_score_linear(split.where(F.col("split") == "train"),
                                   {"train": split.where(F.col("split") == "train"),
                                    "test": split.where(F.col("split") == "test")}, "ridge", best)
        warn = []
        if order[0][3] and order[0][1] / order[0][3] > 1.5:
            warn.append("validation RMSE exceeds 1.5 times train RMSE")
        append_run(spark, out, run_record(spark, "regression", "machine_learning", f"ridge(alpha={best})",
                                          "target_score", SALES_NUM + SALES_CAT, "hash 0.2 ceil",
                                          {f"{p}_{k}": v for p, s in scores.items() for k, v in s.items()}, warn))
    return local_frame(spark, rows, "alpha DOUBLE, mean_validation_rmse DOUBLE, std_validation_rmse DOUBLE, "
                                    "mean_train_rmse DOUBLE, rank INT, best BOOLEAN")


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistical OLS against the ML linear, ridge and lasso baselines."""
    from statloom.plans.inference import ols_context, ols_metrics
    ols = ols_metrics(ols_context(spark, base_dir))
    prep = regression_prepared(spark, base_dir)

    def level(ratio, gap):
        if (ratio is not None and ratio > 1.5) or (gap is not None and gap > 0.2):
            return "strong"
        if (ratio is not None and ratio > 1.25) or (gap is not None and gap > 0.1):
            return "warning"
        return "none"
    rows = []
    entries = [("ols", "statistical", ols["train"], ols["test"])]
    for m in ("linear_regression", "ridge", "lasso"):
        lm = ml.fit_linear(prep.part("train"), prep.fcols, F.col("y"), {"linear_regression": "linear"}.get(m, m), 1.0)
        res = {r["scope"]: r for r in metrics.regression_metrics(prep.enc, F.col("y"), lm.predict(prep.fcols),
                                                                  scope=F.col("split")).collect()}
        entries.append((m, "machine_learning", res["train"], res["test"]))
    for name, fam, tr, te in entries:
        ratio = te["rmse"] / tr["rmse"] if tr["rmse"] else None
        gap = tr["r2"] - te["r2"] if tr["r2"] is not None and te["r2"] is not None else None
        rows.append((name, fam, tr["rmse"], te["rmse"], te["mae"], te["r2"], ratio, level(ratio, gap)))
    result = local_frame(spark, rows, "model STRING, family STRING, train_rmse DOUBLE, test_rmse DOUBLE, "
                                      "test_mae DOUBLE, test_r2 DOUBLE, rmse_ratio DOUBLE, overfitting STRING")
    out = output_dir(spark, "model_comparison")
    if out:
        result.coalesce(1).write.mode("overwrite").option("header", True).csv(os.path.join(out, "comparison_csv"))
    return result


def learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and validation RMSE at five training sizes (20%..100%) over five
    contiguous folds of the train rows in record_id order."""
    prep_rows = read_table(spark, base_dir, "sales_performance").where(c("target_score").isNotNull())
    prep_rows = prep_rows.withColumn("y", as_double(prep_rows, "target_score"))
    split = hash_split(prep_rows, "record_id", 42, 0.2, "ceil", clamp=False)
    train = split.where(F.col("split") == "train")
    m = train.count()
    pos = materialize(with_position(train, ["record_id"], "pos"))
    k = 5
    sizes_f = [m // k + (1 if i < m % k else 0) for i in range(k)]
    starts = np.concatenate([[0], np.cumsum(sizes_f)]).astype(int)
    fit_len = [m - s for s in sizes_f]
    smallest = min(fit_len)
    sizes = [int(math.floor(f * smallest)) for f in (0.2, 0.4, 0.6, 0.8, 1.0)]
    rows = []
    for size in sizes:
        tr_r, va_r = [], []
        for f in range(k):
            lo, hi = int(starts[f]), int(starts[f + 1])
            hold = pos.where((F.col("pos") >= lo) & (F.col("pos") < hi))
            rank = F.when(F.col("pos") < lo, F.col("pos")).otherwise(F.col("pos") - (hi - lo))
            used = pos.where(((F.col("pos") < lo) | (F.col("pos") >= hi)) & (rank < size))
            s = _fit_score_linear(used, {"train": used, "valid": hold})
            tr_r.append(s["train"]["rmse"])
            va_r.append(s["valid"]["rmse"])
        rows.append((size, float(np.mean(tr_r)), float(np.std(tr_r)), float(np.mean(va_r)), float(np.std(va_r))))
    return local_frame(spark, rows, "train_size BIGINT, train_rmse_mean DOUBLE, train_rmse_std DOUBLE, "
                                    "validation_rmse_mean DOUBLE, validation_rmse_std DOUBLE")


# -------------------------------------------------------- interpretation

def _linear_baseline(spark: SparkSession, base_dir: str):
    prep = regression_prepared(spark, base_dir)
    lm = ml.fit_linear(prep.part("train"), prep.fcols, F.col("y"), "linear")
    return prep, lm


def permutation_importance(spark: SparkSession, base_dir: str, repeats: int = 5) -> DataFrame:
    """Test RMSE increase when one raw feature is permuted, five seeded repeats.

    The permutation is an equi-join of two seeded orderings of the test
    rows (record_id order and an md5 order per repeat), so it is exact and
    partition-independent."""
    prep, lm = _linear_baseline(spark, base_dir)
    raw = prep.rows.where(F.col("split") == "test").select("record_id", "y", *SALES_NUM, *SALES_CAT)
    base_pred = lm.predict(prep.pre.columns(raw))
    base_rmse = metrics.regression_scores(raw, F.col("y"), base_pred)["rmse"]
    target = with_position(raw, ["record_id"], "j")
    feats = SALES_NUM + SALES_CAT
    rows = []
    for r in range(1, repeats + 1):
        donors = raw.select("record_id", *[F.col(f).alias(f"d_{f}") for f in feats]) \
            .withColumn("__k", md5_key(f"42:perm:{r}:", F.col("record_id")))
        donors = with_position(donors.withColumnRenamed("record_id", "__rid"), ["__k", "__rid"], "j") \
            .drop("__k", "__rid")
        joined = target.join(donors, "j")
        elems = []
        for f in feats:
            over = {f: F.col(f"d_{f}")}
            elems.append(F.struct(F.lit(f).alias("feature"),
                                  lm.predict(prep.pre.columns(joined, over)).alias("p")))
        long = joined.select("y", F.explode(F.array(*elems)).alias("e")).select("y", "e.*")
        res = long.groupBy("feature").agg(F.sqrt(F.avg((F.col("y") - F.col("p")) ** 2)).alias("rmse")).collect()
        rows += [(x["feature"], r, x["rmse"] - base_rmse) for x in res]
    out = []
    for f in feats:
        vals = [v for ff, _, v in rows if ff == f]
        out.append((f, float(np.mean(vals)), float(np.std(vals))))
    return local_frame(spark, out, "feature STRING, importance DOUBLE, importance_std DOUBLE")


def feature_grid(df: DataFrame, column: str, points: int) -> list[float]:
    """Distinct values if at most ``points`` of them, else the distinct
    values among interpolated quantiles at evenly spaced probabilities."""
    vals = [r[0] for r in df.select(as_double(df, column).alias("v")).where(F.col("v").isNotNull())
            .distinct().limit(points + 1).collect()]
    if len(vals) <= points:
        return sorted(vals)
    probs = [i / (points - 1) for i in range(points)]
    q = quantiles(df, [column], probs)[column]
    return sorted(set(v for v in q if v is not None))


def partial_dependence(spark: SparkSession, base_dir: str) -> DataFrame:
    prep, lm = _linear_baseline(spark, base_dir)
    train = prep.rows.where(F.col("split") == "train")
    grid = feature_grid(train, "marketing_spend", 20)
    g = F.explode(F.array(*[F.lit(float(v)) for v in grid])).alias("g")
    expanded = train.select("*", g)
    pred = lm.predict(prep.pre.columns(expanded, {"marketing_spend": F.col("g")}))
    return expanded.groupBy(F.col("g").alias("feature_value")).agg(F.avg(pred).alias("average_prediction"))


def two_way_dependence(spark: SparkSession, base_dir: str) -> DataFrame:
    prep, lm = _linear_baseline(spark, base_dir)
    train = prep.rows.where(F.col("split") == "train")
    ga, gb = feature_grid(train, "sales", 10), feature_grid(train, "training_hours", 10)
    pairs = F.explode(F.array(*[F.struct(F.lit(float(a)).alias("a"), F.lit(float(b)).alias("b"))
                                for a in ga for b in gb])).alias("e")
    expanded = train.select("*", pairs).select("*", "e.a", "e.b")
    pred = lm.predict(prep.pre.columns(expanded, {"sales": F.col("a"), "training_hours": F.col("b")}))
    return expanded.groupBy(F.col("a").alias("sales_value"), F.col("b").alias("training_hours_value")) \
        .agg(F.avg(pred).alias("average_prediction"))


def resample(rows: DataFrame, order_cols: list[str], replicates: int, seed: int = 42) -> DataFrame:
    """``replicates`` samples of ``rows``, each as large as the table and drawn with replacement, told apart by ``b`` (from 1)."""
    n = rows.count()
    placed = with_position(rows, order_cols, "__at")
    draw = F.xxhash64(F.lit(seed), F.col("id"))
    draws = rows.sparkSession.range(n * replicates).select((F.floor(F.col("id") / n) + 1).cast("int").alias("b"), F.pmod(draw, F.lit(n)).alias("__at"))
    return placed.join(draws, "__at").drop("__at")


def bootstrap_intervals(spark: SparkSession, base_dir: str, replicates: int = 100) -> DataFrame:
    """Bootstrap intervals of linear-baseline predictions for test rows.

    Each replicate draws as many train rows as there are, with replacement, and
    refits the median fills, the mode fill and the least squares. Draws are
    counts for each row (see :mod:`statloom.operators.bootstrap`), so no row is
    copied. Predictions are then summarised per test row."""
    prep = regression_prepared(spark, base_dir)
    train = prep.rows.where(F.col("split") == "train").select("record_id", "y", *SALES_NUM, *SALES_CAT)
    levels = sorted(r[0] for r in train.select("region").where(F.col("region").isNotNull()).distinct().collect())
    rows = bootstrap.placed(train, ["record_id"])
    draws = bootstrap.Draws(rows.count(), replicates, 42)
    numbers = [as_double(rows, x) for x in SALES_NUM]
    fills = np.nan_to_num(np.stack([bootstrap.sample_medians(rows, x, draws) for x in numbers], 1))
    # what is missing has columns of its own, which each replicate's fills then turn into values
    zero, one, k, p = F.lit(0.0), F.lit(1.0), len(SALES_NUM), len(SALES_NUM) + len(levels)
    shown = [F.coalesce(x, zero) for x in numbers] + [F.coalesce((F.col("region") == lv).cast("double"), zero) for lv in levels]
    missing = [x.isNull().cast("double") for x in [*numbers, F.col("region")]]
    fits = []
    for gram, fill in zip(bootstrap.sample_grams(rows, [one, F.col("y"), *shown, *missing], draws), fills):
        common = int(np.argmax(gram[0, 2 + k:2 + p])) if levels else None
        filled = np.vstack([np.eye(2 + p), np.zeros((k + 1, 2 + p))])
        filled[2 + p + np.arange(k), 2 + np.arange(k)] = fill
        if levels:
            filled[-1, 2 + k + common] = 1.0
        model = bootstrap.linear_fit(filled.T @ gram @ filled)
        fits.append(filled[:, 2:] @ model.coef + np.eye(len(filled))[0] * model.intercept)
    weights = np.delete(np.stack(fits, 1), 1, 0)  # the target has no part in a prediction
    said = bootstrap.predictions(prep.rows.where(F.col("split") == "test"), "record_id", [one, *shown, *missing], weights)
    said = said.groupBy("record_id").agg(F.sort_array(F.flatten(F.collect_list("p"))).alias("p"))
    at = lambda q: (F.size("p") - 1) * F.lit(q)
    value = lambda i: F.get("p", i.cast("int"))
    quantile = lambda q: value(F.floor(at(q))) + (value(F.ceil(at(q))) - value(F.floor(at(q)))) * (at(q) - F.floor(at(q)))
    mean = F.aggregate("p", zero, lambda a, b: a + b) / F.size("p")
    return said.select("record_id", mean.alias("mean_prediction"), quantile(0.025).alias("low"), quantile(0.975).alias("high"))


# ------------------------------------------------------------ tree views

def _binary_tree(spark: SparkSession, base_dir: str):
    from statloom.operators.trees import parse_tree
    prep = binary_prepared(spark, base_dir)
    train = prep.part("train")
    model = ml.classifier("decision_tree", train.count()).setLabelCol("y").setFeaturesCol("features") \
        .fit(ml.assemble(train, prep.fnames))
    return prep, model, parse_tree(model.toDebugString)


def tree_rules(spark: SparkSession, base_dir: str, max_depth: int = 5) -> DataFrame:
    """Split rules of the binary decision tree down to ``max_depth``: one
    row per node with its rule, train support and, for leaves, the
    predicted class and its train share of purchases."""
    from statloom.operators.trees import leaf_expr, nodes, rule_text
    prep, model, root = _binary_tree(spark, base_dir)
    names = prep.pre.feature_names
    leaf = leaf_expr(root, prep.fcols)
    per_leaf = {r["leaf"]: (r["n"], r["pos"]) for r in prep.part("train").groupBy(leaf.alias("leaf"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos")).collect()}
    all_nodes = nodes(root)
    under: dict[int, tuple[int, float]] = {}
    for n in reversed(all_nodes):
        if n.is_leaf:
            under[n.id] = per_leaf.get(n.id, (0, 0.0))
        else:
            a, b = under[n.left.id], under[n.right.id]
            under[n.id] = (a[0] + b[0], a[1] + b[1])
    rows = []
    for n in all_nodes:
        if n.depth > max_depth:
            continue
        sup, pos = under[n.id]
        leaf_here = n.is_leaf
        rows.append((n.id, n.depth, rule_text(n, names), leaf_here or n.depth == max_depth, int(sup),
                     (pos / sup) if sup else None, n.prediction if leaf_here else None))
    return local_frame(spark, rows, "node INT, depth INT, rule STRING, terminal BOOLEAN, support BIGINT, "
                                    "positive_share DOUBLE, prediction DOUBLE")


def decision_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every test row's path from the root to its leaf in the binary tree."""
    from statloom.operators.trees import leaf_expr, nodes, path_steps
    prep, model, root = _binary_tree(spark, base_dir)
    names = prep.pre.feature_names
    leaves = [n for n in nodes(root) if n.is_leaf]
    step_type = "ARRAY<STRUCT<step: INT, node: INT, feature: INT, threshold: DOUBLE, direction: STRING>>"
    mapping = F.create_map(*[x for lf in leaves for x in (
        F.lit(lf.id), F.array(*[F.struct(F.lit(s).alias("step"), F.lit(nd).alias("node"),
                                         F.lit(ft).cast("int").alias("feature"),
                                         F.lit(th).cast("double").alias("threshold"),
                                         F.lit(d).cast("string").alias("direction"))
                                for s, nd, ft, th, d in path_steps(lf)]).cast(step_type))])
    test = prep.part("test").select(prep.id_col, F.array(*prep.fcols).alias("fx"),
                                    leaf_expr(root, prep.fcols).alias("leaf"))
    long = test.select(prep.id_col, "fx", F.explode(mapping[F.col("leaf")]).alias("s")).select(prep.id_col, "fx", "s.*")
    fname = F.array(*[F.lit(n) for n in names])
    return long.select(prep.id_col, F.col("step").cast("int"), F.col("node").cast("int"),
                       F.when(F.col("feature").isNotNull(), fname[F.col("feature")]).alias("feature"),
                       "threshold", F.when(F.col("feature").isNotNull(), F.col("fx")[F.col("feature")]).alias("value"),
                       "direction")


def ice_curves(spark: SparkSession, base_dir: str, points: int = 20) -> DataFrame:
    """Purchase probability of the gradient-boosting classifier for every
    test row as visits moves over its grid (a fixed fan-out per row)."""
    prep = binary_prepared(spark, base_dir)
    train = prep.part("train")
    model = ml.classifier("gradient_boosting", train.count()).setLabelCol("y").setFeaturesCol("features") \
        .fit(ml.assemble(train, prep.fnames))
    test_raw = prep.rows.where(F.col("split") == "test")
    grid = feature_grid(test_raw, "visits", points)
    expanded = test_raw.select("*", F.explode(F.array(*[F.lit(float(g)) for g in grid])).alias("feature_value"))
    enc = prep.pre.transform(expanded, ["customer_id", "feature_value"], {"visits": F.col("feature_value")})
    pred = model.transform(ml.assemble(enc, prep.fnames))
    return pred.select("customer_id", "feature_value", ml.positive_probability(pred).alias("probability"))


# ----------------------------------------------------- randomised search

# Search grids of the tree, forest, boosting and kNN baselines.
TREE_GRID = {"max_depth": [None, 2, 4, 6], "min_samples_leaf": [1, 2, 5], "min_samples_split": [2, 5, 10]}
FOREST_GRID = {"n_estimators": [50, 100], "max_depth": [None, 4, 8], "min_samples_leaf": [1, 2]}
BOOSTING_GRID = {"n_estimators": [50, 100], "learning_rate": [0.05, 0.1], "max_depth": [2, 3]}
KNN_GRID = {"n_neighbors": [1, 3, 5, 7], "weights": ["uniform", "distance"]}
#: Depth of trees without a limit: the most that MLlib allows, and less for forests, whose trees are many.
DEEPEST = {"decision_tree": 30, "random_forest": 16}


def _candidates(grid: dict, n_iter: int, seed: int) -> list[dict]:
    from itertools import product
    keys = list(grid)
    combos = [dict(zip(keys, vals)) for vals in product(*[grid[k] for k in keys])]
    take = min(n_iter, len(combos))
    picks = np.random.default_rng(seed).choice(len(combos), size=take, replace=False)
    return [combos[i] for i in sorted(picks)]


def _mllib_regressor(model: str, params: dict):
    from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
    depth = DEEPEST[model] if params["max_depth"] is None else params["max_depth"]
    leaf = params.get("min_samples_leaf", 1)
    if model == "decision_tree":
        # a split needs enough rows for two children: the split minimum acts
        # through the per-child minimum
        per_child = max(leaf, int(math.ceil(params["min_samples_split"] / 2)))
        return DecisionTreeRegressor(maxDepth=depth, minInstancesPerNode=per_child, maxBins=ml.MAX_BINS, seed=42)
    if model == "random_forest":
        return RandomForestRegressor(numTrees=params["n_estimators"], maxDepth=depth,
                                     minInstancesPerNode=leaf, featureSubsetStrategy="all", maxBins=ml.MAX_BINS,
                                     cacheNodeIds=True, seed=42)
    return GBTRegressor(maxIter=params["n_estimators"], stepSize=params["learning_rate"], maxDepth=depth,
                        maxBins=ml.MAX_BINS, seed=42)


def random_search(spark: SparkSession, base_dir: str, n_iter: int = 10, folds: int = 5,
                  threads: int | None = None) -> DataFrame:
    """Randomised search with k-fold CV on the train split of the regression
    baselines (target_score in sales_performance), scored by RMSE.

    Candidates are a seeded draw of at most ``n_iter`` grid points per
    model; folds come from the seeded md5 order of record_id. Trees without
    a limit of their own grow to :data:`DEEPEST`. Candidates share what they can:
    a boosting fit is scored after each number of stages that is asked for, a
    forest by each number of its trees, and one neighbour search per fold serves every k. Fits
    are independent Spark jobs submitted from ``threads`` threads (as many as
    the cluster runs tasks, 16 at most, unless given), on partitions large
    enough to be worth a task.
    """
    import json
    from concurrent.futures import ThreadPoolExecutor
    prep_rows = read_table(spark, base_dir, "sales_performance").where(c("target_score").isNotNull())
    prep_rows = prep_rows.withColumn("y", as_double(prep_rows, "target_score"))
    split = hash_split(prep_rows, "record_id", 42, 0.2, "ceil", clamp=False)
    train = materialize(_folds(split.where(F.col("split") == "train"), "record_id", folds, one_based=False))
    n = train.count()
    grids = {"decision_tree": TREE_GRID, "random_forest": FOREST_GRID, "gradient_boosting": BOOSTING_GRID,
             "knn": KNN_GRID}
    candidates = {model: list(enumerate(_candidates(grid, n_iter, 42))) for model, grid in grids.items()}

    def encode(fold: int):
        pre = fit_preprocessor(train.where(F.col("fold") != fold), SALES_NUM, SALES_CAT, scale=False)
        names = [f"f{i}" for i in range(len(pre.feature_names))]
        enc = pre.transform(train, ["record_id", "fold", "y"])
        enc = materialize(ml.assemble(dealt_evenly(enc, n), names))
        return enc.where(F.col("fold") != fold), enc.where(F.col("fold") == fold), names

    def run(job):
        model, shared, fold = job
        fit_rows, hold, names = fold_data[fold]
        if model == "knn":
            errors = _knn_errors(fit_rows, hold, names, [params for _, params in shared])
        else:
            most = max((params for _, params in shared), key=lambda params: params.get("n_estimators", 0))
            fitted = _mllib_regressor(model, most).setLabelCol("y").setFeaturesCol("features").fit(fit_rows)
            if model == "gradient_boosting":
                by_stage = fitted.evaluateEachIteration(hold.select("features", F.col("y")), "squared")
                errors = [math.sqrt(by_stage[params["n_estimators"] - 1]) for _, params in shared]
            elif model == "random_forest":
                errors = _forest_errors(fitted, hold, [params["n_estimators"] for _, params in shared])
            else:
                scored = fitted.transform(hold)
                errors = [scored.agg(F.sqrt(F.avg((F.col("y") - F.col("prediction")) ** 2))).first()[0]]
        return [((model, i, json.dumps(params, sort_keys=True)), e) for (i, params), e in zip(shared, errors)]

    jobs = []
    for model, drawn in candidates.items():
        together: dict = {}
        for i, params in drawn:
            key = {"knn": None, "gradient_boosting": (params.get("learning_rate"), params.get("max_depth")),
                   "random_forest": (params.get("max_depth"), params.get("min_samples_leaf"))}.get(model, i)
            together.setdefault(key, []).append((i, params))
        jobs += [(model, shared, fold) for shared in together.values() for fold in range(folds)]
    jobs.sort(key=lambda job: ("gradient_boosting", "random_forest", "knn", "decision_tree").index(job[0]))
    with ThreadPoolExecutor(max_workers=threads or min(16, spark.sparkContext.defaultParallelism)) as pool:
        fold_data = dict(enumerate(pool.map(encode, range(folds))))
        table: dict = {}
        for key, error in (scored for done in pool.map(run, jobs) for scored in done):
            table.setdefault(key, []).append(error)
    rows = []
    for model in grids:
        ranked = sorted(((k, v) for k, v in table.items() if k[0] == model), key=lambda kv: (np.mean(kv[1]), kv[0][1]))
        for rank, ((_, i, params), errors) in enumerate(ranked, start=1):
            rows.append((model, i + 1, params, float(np.mean(errors)), float(np.std(errors)), rank))
    return local_frame(spark, rows, "model STRING, candidate INT, params STRING, mean_validation_rmse DOUBLE, "
                                    "std_validation_rmse DOUBLE, rank INT")


def _forest_errors(forest, hold: DataFrame, sizes: list[int]) -> list[float]:
    """The RMSE on ``hold`` of the first trees of a forest, for each number of trees."""
    trees = forest.trees[:max(sizes)]
    scored = hold.select("features", "y")
    for i, tree in enumerate(trees):
        scored = tree.setPredictionCol(f"t{i}").transform(scored)
    scored = scored.select("y", F.array(*[f"t{i}" for i in range(len(trees))]).alias("t"))
    mean = lambda n: F.aggregate(F.slice("t", 1, n), F.lit(0.0), lambda a, b: a + b) / n
    return list(scored.agg(*[F.sqrt(F.avg((F.col("y") - mean(n)) ** 2)) for n in sizes]).first())


def _knn_errors(fit_rows: DataFrame, hold: DataFrame, names: list[str], candidates: list[dict]) -> list[float]:
    """The RMSE of each kNN candidate on ``hold``, from one search for the largest k."""
    from statloom.operators.neighbors import mean_of_nearest, with_nearest
    refs = fit_rows.select(F.col("record_id").alias("id"), F.col("y").alias("value"), *names)
    scored = with_nearest(hold.select("y", *names), refs, names, max(params["n_neighbors"] for params in candidates))
    errors = []
    for params in candidates:
        near = F.slice("near", 1, params["n_neighbors"])
        mean = mean_of_nearest(near["value"])
        if params["weights"] == "distance":  # rows at distance 0 outweigh all others
            same = F.filter(near, lambda r: r["dist"] == 0)
            total = lambda part: F.aggregate(near, F.lit(0.0), lambda a, r: a + part(r) / r["dist"])
            mean = F.when(F.size(same) > 0, mean_of_nearest(same["value"])) \
                .otherwise(total(lambda r: r["value"]) / total(lambda r: F.lit(1.0)))
        errors.append(F.sqrt(F.avg((F.col("y") - mean) ** 2)))
    return list(scored.agg(*errors).first())
