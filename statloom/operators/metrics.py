"""Evaluation metrics as aggregates over scored tables.

Threshold curves (ROC, precision-recall, best F1) are built from one
grouped count per distinct score and one ordered running sum over those
scores, so every threshold is evaluated in a single pass rather than one
scan per threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.ordering import with_running_sums


def regression_metrics(df: DataFrame, y: Column, pred: Column, scope: Column | None = None,
                       all_label: str = "all") -> DataFrame:
    """n, RMSE, MAE and R-squared (NULL when n < 2 or the target is constant),
    for all rows and, with ``scope``, for each non-missing scope value."""
    base = df.select(y.cast("double").alias("y"), pred.cast("double").alias("p"),
                     (scope.cast("string") if scope is not None else F.lit(None).cast("string")).alias("s"))
    scopes = [F.struct(F.lit(all_label).alias("scope"), "y", "p")]
    if scope is not None:
        scopes.append(F.struct(F.col("s").alias("scope"), "y", "p"))
    long = base.select(F.explode(F.array(*scopes)).alias("e")).select("e.*").where(F.col("scope").isNotNull())
    err = F.col("y") - F.col("p")
    agg = long.groupBy("scope").agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                                    F.avg(F.abs(err)).alias("mae"), F.sum(err * err).alias("sse"),
                                    F.var_pop("y").alias("vy"))
    sst = F.col("vy") * F.col("n")
    r2 = F.when((F.col("n") >= 2) & (sst > 0), F.lit(1.0) - F.col("sse") / sst)
    return agg.select("scope", F.col("n").cast("long"), F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"))


def regression_scores(df: DataFrame, y: Column, pred: Column) -> dict:
    r = regression_metrics(df, y, pred).collect()[0]
    return {"n": r["n"], "rmse": r["rmse"], "mae": r["mae"], "r2": r["r2"]}


def count_metrics(df: DataFrame, y: Column, mu: Column) -> DataFrame:
    """RMSE, MAE and mean Poisson deviance (mu floored at 1e-12)."""
    m = F.greatest(mu.cast("double"), F.lit(1e-12))
    yy = y.cast("double")
    ylog = F.when(yy == 0, F.lit(0.0)).otherwise(yy * F.log(yy / m))
    dev = F.lit(2.0) * (ylog - (yy - m))
    return df.agg(F.count(F.lit(1)).cast("long").alias("n"), F.sqrt(F.avg((yy - m) ** 2)).alias("rmse"),
                  F.avg(F.abs(yy - m)).alias("mae"), F.avg(dev).alias("mean_poisson_deviance"))


def negative_binomial_fit(df: DataFrame, y: Column, mu: Column, alpha: float) -> dict[str, float]:
    """Deviance and Pearson chi-square of counts with mean ``mu`` and variance mu + alpha mu^2."""
    spread = (y + 1 / alpha) * F.log((1 + alpha * y) / (1 + alpha * mu))
    deviance = 2 * (F.when(y > 0, y * F.log(y / mu)).otherwise(0.0) - spread)
    row = df.agg(F.sum(deviance).alias("deviance"), F.sum((y - mu) ** 2 / (mu + alpha * mu * mu)).alias("pearson_chi2")).first()
    return row.asDict()


def _ratio(a, b):
    return a / b if b else 0.0


def confusion_scores(tp: int, fp: int, tn: int, fn: int) -> dict:
    n = tp + fp + tn + fn
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = _ratio(2 * precision * recall, precision + recall)
    return {"tp": tp, "fp": fp, "tn": tn, "fn": fn, "accuracy": _ratio(tp + tn, n),
            "precision": precision, "recall": recall, "f1": f1}


def binary_confusion(df: DataFrame, y: Column, score: Column, threshold: float = 0.5) -> dict:
    """Counts and ratios at ``score >= threshold``; zero division gives 0."""
    pos = score >= F.lit(threshold)
    r = df.agg(F.count_if(pos & (y == 1)), F.count_if(pos & (y == 0)), F.count_if(~pos & (y == 0)),
               F.count_if(~pos & (y == 1))).collect()[0]
    return confusion_scores(int(r[0]), int(r[1]), int(r[2]), int(r[3]))


def binary_metrics(df: DataFrame, y: Column, score: Column, threshold: float = 0.5) -> DataFrame:
    m = binary_confusion(df, y, score, threshold)
    return df.sparkSession.createDataFrame(
        [(m["tp"], m["fp"], m["tn"], m["fn"], m["accuracy"], m["precision"], m["recall"], m["f1"])],
        "tp BIGINT, fp BIGINT, tn BIGINT, fn BIGINT, accuracy DOUBLE, precision DOUBLE, recall DOUBLE, f1 DOUBLE")


def threshold_table(df: DataFrame, y: Column, score: Column) -> tuple[DataFrame, int, int]:
    """One row per candidate threshold (distinct scores plus 0 and 1) with
    TP and FP at ``score >= threshold`` and their values just above it."""
    base = df.select(y.cast("int").alias("y"), score.cast("double").alias("s"))
    per = base.groupBy("s").agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg"))
    totals = per.agg(F.sum("pos"), F.sum("neg")).collect()[0]
    P, N = int(totals[0] or 0), int(totals[1] or 0)
    spark = df.sparkSession
    extra = spark.createDataFrame([(0.0, 0, 0), (1.0, 0, 0)], "s DOUBLE, pos BIGINT, neg BIGINT")
    cands = per.unionByName(extra).groupBy("s").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    cands = cands.withColumn("ns", -F.col("s"))
    run = with_running_sums(cands, ["ns"], {"tp_above": F.col("pos"), "fp_above": F.col("neg")})
    run = run.withColumn("tp", F.col("tp_above") + F.col("pos")).withColumn("fp", F.col("fp_above") + F.col("neg"))
    return run.drop("ns"), P, N


def roc_curve(df: DataFrame, y: Column, score: Column) -> DataFrame:
    t, P, N = threshold_table(df, y, score)
    tpr = F.col("tp") / F.lit(float(P)) if P else F.lit(0.0)
    fpr = F.col("fp") / F.lit(float(N)) if N else F.lit(0.0)
    tpr0 = F.col("tp_above") / F.lit(float(P)) if P else F.lit(0.0)
    fpr0 = F.col("fp_above") / F.lit(float(N)) if N else F.lit(0.0)
    t = t.withColumn("tpr", tpr).withColumn("fpr", fpr) \
        .withColumn("area", (F.col("fpr") - fpr0) * (F.col("tpr") + tpr0) / 2)
    auc = t.agg(F.sum("area")).collect()[0][0] if P and N else None
    return t.select(F.col("s").alias("threshold"), "fpr", "tpr", F.lit(auc).cast("double").alias("auc"))


def roc_auc(df: DataFrame, y: Column, score: Column) -> float | None:
    t, P, N = threshold_table(df, y, score)
    if not P or not N:
        return None
    tpr, fpr = F.col("tp") / P, F.col("fp") / N
    return t.agg(F.sum((fpr - F.col("fp_above") / N) * (tpr + F.col("tp_above") / P) / 2)).collect()[0][0]


def pr_curve(df: DataFrame, y: Column, score: Column) -> DataFrame:
    t, P, N = threshold_table(df, y, score)

    def prec(tp, fp):
        return F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(1.0))
    recall = F.col("tp") / F.lit(float(P)) if P else F.lit(0.0)
    recall0 = F.col("tp_above") / F.lit(float(P)) if P else F.lit(0.0)
    t = t.withColumn("precision", prec(F.col("tp"), F.col("fp"))).withColumn("recall", recall) \
        .withColumn("p0", prec(F.col("tp_above"), F.col("fp_above"))).withColumn("r0", recall0)
    t = t.withColumn("trap", (F.col("recall") - F.col("r0")) * (F.col("precision") + F.col("p0")) / 2) \
        .withColumn("step", (F.col("recall") - F.col("r0")) * F.col("precision"))
    sums = t.agg(F.sum("trap"), F.sum("step")).collect()[0]
    pr_auc = sums[0] if P else None
    ap = sums[1] if P else None
    return t.select(F.col("s").alias("threshold"), "precision", "recall", F.lit(pr_auc).cast("double").alias("pr_auc"),
                    F.lit(ap).cast("double").alias("average_precision"))


def best_f1_threshold(df: DataFrame, y: Column, score: Column) -> tuple[float, float]:
    """Threshold with the highest F1 (lowest wins ties) and that F1."""
    t, P, N = threshold_table(df, y, score)
    f1 = F.when(2 * F.col("tp") + (F.col("fp")) + (F.lit(P) - F.col("tp")) > 0,
                2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + (F.lit(P) - F.col("tp")))).otherwise(0.0)
    best = t.withColumn("f1", f1).agg(F.min_by(F.struct("s", "f1"), F.struct(-F.col("f1"), F.col("s")))).collect()[0][0]
    return float(best["s"]), float(best["f1"])


def multiclass_report(df: DataFrame, actual: Column, predicted: Column, labels: list[str],
                      true_prob: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Per-class precision, recall, F1 and support plus macro, weighted and
    overall rows (accuracy in f1, log loss), and the zero-filled confusion matrix."""
    spark = df.sparkSession
    base = df.select(actual.alias("a"), predicted.alias("p"),
                     (true_prob if true_prob is not None else F.lit(None).cast("double")).alias("q"))
    cells = {(r["a"], r["p"]): int(r["n"]) for r in
             base.groupBy("a", "p").agg(F.count(F.lit(1)).alias("n")).collect()}
    clip = F.least(F.greatest(F.col("q"), F.lit(1e-15)), F.lit(1 - 1e-15))
    r = base.agg(F.count(F.lit(1)), F.avg(-F.log(clip))).collect()[0]
    n, log_loss = int(r[0]), r[1]
    rows, f1s, supports, precs, recs = [], [], [], [], []
    for lab in labels:
        tp = cells.get((lab, lab), 0)
        pred_n = sum(v for (a, p), v in cells.items() if p == lab)
        sup = sum(v for (a, p), v in cells.items() if a == lab)
        prec, rec = _ratio(tp, pred_n), _ratio(tp, sup)
        f1 = _ratio(2 * prec * rec, prec + rec)
        rows.append((lab, prec, rec, f1, sup, None))
        f1s.append(f1); supports.append(sup); precs.append(prec); recs.append(rec)
    k = len(labels)
    tot = sum(supports)
    rows.append(("macro", sum(precs) / k, sum(recs) / k, sum(f1s) / k, n, None))
    rows.append(("weighted", _ratio(sum(p * s for p, s in zip(precs, supports)), tot),
                 _ratio(sum(p * s for p, s in zip(recs, supports)), tot),
                 _ratio(sum(p * s for p, s in zip(f1s, supports)), tot), n, None))
    acc = _ratio(sum(cells.get((lab, lab), 0) for lab in labels), n)
    rows.append(("all", None, None, acc, n, log_loss))
    report = spark.createDataFrame(rows, "label STRING, precision DOUBLE, recall DOUBLE, f1 DOUBLE, support BIGINT, "
                                         "log_loss DOUBLE")
    matrix = spark.createDataFrame([(a, p, cells.get((a, p), 0)) for a in labels for p in labels],
                                   "actual STRING, predicted STRING, count BIGINT")
    return report, matrix


def ordinal_scores(df: DataFrame, actual_code: Column, predicted_code: Column, k: int) -> dict:
    """Accuracy, macro and weighted F1 over all k declared levels, and code MAE."""
    base = df.select(actual_code.alias("a"), predicted_code.alias("p"))
    cells = {(r["a"], r["p"]): int(r["n"]) for r in base.groupBy("a", "p").agg(F.count(F.lit(1)).alias("n")).collect()}
    mae = base.agg(F.avg(F.abs(F.col("a") - F.col("p")))).collect()[0][0]
    n = sum(cells.values())
    f1s, sups = [], []
    for lv in range(k):
        tp = cells.get((lv, lv), 0)
        pn = sum(v for (a, p), v in cells.items() if p == lv)
        sup = sum(v for (a, p), v in cells.items() if a == lv)
        prec, rec = _ratio(tp, pn), _ratio(tp, sup)
        f1s.append(_ratio(2 * prec * rec, prec + rec))
        sups.append(sup)
    acc = _ratio(sum(cells.get((lv, lv), 0) for lv in range(k)), n)
    return {"n": n, "accuracy": acc, "macro_f1": sum(f1s) / k if k else 0.0,
            "weighted_f1": _ratio(sum(f * s for f, s in zip(f1s, sups)), sum(sups)), "mae": mae}


def calibration(df: DataFrame, y: Column, score: Column, bins: int = 10) -> tuple[DataFrame, DataFrame]:
    """Right-closed reliability bins (empty ones omitted) with the Brier score,
    and a left-closed probability histogram that keeps empty bins."""
    spark = df.sparkSession
    base = df.select(y.cast("double").alias("y"), score.cast("double").alias("s"))
    edges = [k / bins for k in range(bins + 1)]
    right = F.lit(1)
    for k in range(1, bins):
        right = right + (F.col("s") > F.lit(edges[k])).cast("int")
    left = F.lit(1)
    for k in range(1, bins):
        left = left + (F.col("s") >= F.lit(edges[k])).cast("int")
    brier = base.agg(F.avg((F.col("s") - F.col("y")) ** 2)).collect()[0][0]
    rel = base.groupBy(right.alias("bin")).agg(F.avg("s").alias("mean_predicted"), F.avg("y").alias("observed_frequency"),
                                               F.count(F.lit(1)).alias("count"))
    edge_arr = F.array(*[F.lit(e) for e in edges])
    rel = rel.select(F.col("bin").cast("int"), edge_arr[F.col("bin") - 1].alias("lower"), edge_arr[F.col("bin")].alias("upper"),
                     "mean_predicted", "observed_frequency", F.col("count").cast("long"),
                     F.lit(brier).cast("double").alias("brier"))
    hist_counts = {r["bin"]: int(r["n"]) for r in base.groupBy(left.alias("bin")).agg(F.count(F.lit(1)).alias("n")).collect()}
    hist = spark.createDataFrame([(k, edges[k - 1], edges[k], hist_counts.get(k, 0)) for k in range(1, bins + 1)],
                                 "bin INT, lower DOUBLE, upper DOUBLE, count BIGINT")
    return rel, hist


def grouped_regression(df: DataFrame, groups: list[str], y: str = "y", predicted: str = "p") -> dict[tuple, dict]:
    """RMSE, MAE and R-squared (None for fewer than two rows or a constant target) for each group."""
    err = F.col(y) - F.col(predicted)
    table = df.groupBy(*groups).agg(F.count("*").alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
                                    F.sum(err * err).alias("sse"), (F.var_pop(y) * F.count("*")).alias("sst")).collect()
    return {tuple(r[g] for g in groups): {"rmse": r["rmse"], "mae": r["mae"], "r2": 1 - r["sse"] / r["sst"] if r["n"] > 1 and r["sst"] else None}
            for r in table}


def grouped_binary(df: DataFrame, groups: list[str], y: str = "y", score: str = "p", threshold: float = 0.5,
                   weight: str | None = None) -> dict[tuple, dict]:
    """Accuracy, precision, recall, F1 and ROC AUC for each group. A row stands for ``weight`` rows.

    The AUC counts the pairs that a positive row wins, ties by half. Running
    counts over the distinct scores of all groups at once give them.
    """
    key = F.concat_ws("\x1f", *[F.col(g).cast("string") for g in groups]).alias("__group")
    positive, above = F.col(y) == 1, F.col(score) >= threshold
    rows_where = lambda cond: F.sum(F.when(cond, F.col(weight) if weight else 1).otherwise(0))
    per = df.groupBy(*groups, key, F.col(score).alias("__score")).agg(
        rows_where(positive).alias("pos"), rows_where(~positive).alias("neg"), rows_where(positive & above).alias("tp"),
        rows_where(~positive & above).alias("fp"))
    run = with_running_sums(per, ["__group", "__score"], {"below": F.col("neg")})
    table = run.groupBy(*groups).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum("tp").alias("tp"), F.sum("fp").alias("fp"),
                                     F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2)).alias("won"), F.min("below").alias("start"))
    out = {}
    for r in table.collect():
        found = confusion_scores(r["tp"], r["fp"], r["neg"] - r["fp"], r["pos"] - r["tp"])
        pairs = r["pos"] * r["neg"]
        out[tuple(r[g] for g in groups)] = {k: found[k] for k in ("accuracy", "precision", "recall", "f1")} | {
            "roc_auc": (r["won"] - r["start"] * r["pos"]) / pairs if pairs else None}
    return out


def label_scores(cells: dict[tuple, int], labels: list) -> tuple[list[tuple], dict]:
    """(label, precision, recall, F1, support) of each label, and accuracy, macro and weighted F1.

    ``cells`` counts the rows of each actual and predicted label.
    """
    rows = []
    for label in labels:
        hit = cells.get((label, label), 0)
        support, said = (sum(n for pair, n in cells.items() if pair[side] == label) for side in (0, 1))
        precision, recall = _ratio(hit, said), _ratio(hit, support)
        rows.append((label, precision, recall, _ratio(2 * precision * recall, precision + recall), support))
    total = sum(cells.values())
    return rows, {"accuracy": _ratio(sum(cells.get((x, x), 0) for x in labels), total), "macro_f1": _ratio(sum(r[3] for r in rows), len(rows)),
                  "weighted_f1": _ratio(sum(r[3] * r[4] for r in rows), total)}
