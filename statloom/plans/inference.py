"""Statistical models with inference, their diagnostics and scoring.

Each job rebuilds its fit from the table (split, design, fit) so it can run
on its own; the split is materialised once per job because the fit, the
metrics and the diagnostics all reuse it.
"""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.columns import all_present, as_double, c
from statloom.functions.distributions import (Z975, norm_ppf_col, normal_two_sided_p, t_ppf,
                                              t_two_sided_p)
from statloom.functions.frames import local_frame
from statloom.functions.ordering import with_position
from statloom.operators import clean, glm, metrics, transform
from statloom.operators.design import build_design, linear_predictor, quadratic_form
from statloom.operators.profile import model_readiness
from statloom.operators.runs import append_run, load_model, run_record, save_model, table_digest
from statloom.operators.splits import hash_split
from statloom.session import materialize, output_dir
from statloom.sources.tables import read_table

SALES_X = ["sales", "marketing_spend", "training_hours"]
LEADS_X = ["age", "income_score", "visits"]
CLAIMS_X = ["risk_score", "vehicle_age", "exposure"]
SAAS_X = ["monthly_usage", "support_tickets", "team_size"]
SURVEY_X = ["response_time_minutes", "issue_count", "agent_experience"]
SATISFACTION = ["low", "medium", "high"]
COEFFICIENTS = "term STRING, estimate DOUBLE, std_error DOUBLE, t_value DOUBLE, p_value DOUBLE, ci_low DOUBLE, ci_high DOUBLE"


class Context:
    """A fitted model with its split rows and design columns."""

    def __init__(self, rows, design, xnames, fit, y):
        self.rows, self.design, self.xnames, self.fit, self.y = rows, design, xnames, fit, y

    @property
    def xcols(self):
        return [F.col(n) for n in self.xnames]

    def part(self, name: str) -> DataFrame:
        return self.rows.where(F.col("split") == name)

    def eta(self):
        return linear_predictor(self.xcols, self.fit.beta)


def _prepare(df: DataFrame, id_col: str, rounding: str, numeric: list[str], categorical: list[str],
             intercept: bool = True, strata: str | None = None, fraction: float = 0.2, whole_ids: bool = False) -> tuple:
    if whole_ids:
        split = materialize(df.join(hash_split(df.select(id_col).distinct(), id_col, 42, fraction, rounding), id_col))
    else:
        split = materialize(hash_split(df, id_col, 42, fraction, rounding, strata=strata))
    train = split.where(F.col("split") == "train")
    design = build_design(train, numeric, categorical, intercept=intercept, drop_first=True)
    rows, xnames = design.with_columns(split)
    return rows, design, xnames


# ------------------------------------------------------------------ OLS

def ols_context(spark: SparkSession, base_dir: str) -> Context:
    return fit_table(read_table(spark, base_dir, "sales_performance"), "target_score", SALES_X, ["region"])


def fit_table(df: DataFrame, target: str, numeric: list[str], categorical: list[str]) -> Context:
    """Least squares of ``target`` on the train part of the complete rows of ``df``."""
    usable = df.where(all_present(df, [target, *numeric, *categorical]))
    rows, design, xnames = _prepare(usable, "record_id", "round", numeric, categorical)
    y = as_double(rows, target)
    train = rows.where(F.col("split") == "train")
    fit = glm.fit_ols(train, [F.col(n) for n in xnames], y, design.terms)
    return Context(rows, design, xnames, fit, y)


def _t_table(fit: glm.Fit, df_resid: int) -> list[tuple]:
    tq = t_ppf(0.975, df_resid)
    out = []
    for term, b, se in zip(fit.terms, fit.beta, fit.std_error):
        t = b / se if se > 0 else math.nan
        out.append((term, float(b), float(se), t, t_two_sided_p(t, df_resid), b - tq * se, b + tq * se))
    return out


def ols_metrics(ctx: Context) -> dict:
    pred = ctx.eta()
    res = metrics.regression_metrics(ctx.rows, ctx.y, pred, scope=F.col("split")).collect()
    return {r["scope"]: r for r in res}


def ols_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """OLS of target_score on sales, marketing_spend, training_hours and
    region (train split): the coefficient table with t inference."""
    ctx = ols_context(spark, base_dir)
    rows = _t_table(ctx.fit, ctx.fit.extra["df_resid"])
    out = output_dir(spark, "ols_report")
    if out:
        df = read_table(spark, base_dir, "sales_performance")
        readiness = materialize(model_readiness(df, "target_score", SALES_X + ["region"]))
        readiness.write.mode("overwrite").parquet(os.path.join(out, "readiness"))
        doubts = [f"{r['check']} is {r['value']}" for r in readiness.where("warn").collect()]
        m = ols_metrics(ctx)
        mets = {f"{s}_{k}": m[s][k] for s in ("train", "test") if s in m for k in ("rmse", "mae", "r2")}
        mets.update({k: ctx.fit.extra[k] for k in ("r2", "adj_r2", "f", "aic", "bic")})
        append_run(spark, out, run_record(spark, "regression", "statistical", "ols", "target_score",
                                          ctx.design.terms, "hash 0.2 round", mets, ctx.fit.warnings + doubts,
                                          data=table_digest(df)))
        influence_table(ctx).write.mode("overwrite").parquet(os.path.join(out, "influence"))
    return local_frame(spark, rows, COEFFICIENTS)


def clean_transform_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """From raw lab readings to a fitted model: fill, derive columns, then fit target_value and report its terms.

    A logarithm that one value doesn't allow is left out as a whole. The table
    as cleaned, a log of all steps, the run record and the model are kept.
    """
    raw = read_table(spark, base_dir, "lab_readings")
    df, steps = raw, []
    for step, column in ((clean.drop_missing_rows, "target_value"), (clean.fill_median, "predictor_b"), (clean.fill_median, "predictor_c")):
        df, audit = step(df, column)
        steps.append(audit)
    df = materialize(df)
    numeric = ["predictor_a", "predictor_b"]
    for method, sources in (("log", ["predictor_c"]), ("interaction", ["predictor_a", "predictor_b"])):
        before = clean.missing_counts(df)
        df, done = transform.apply_transform(df, method, sources)
        if done.status == "applied":
            numeric.append(done.new_column)
        after = clean.missing_counts(df)
        steps.append(clean.AuditRow(f"{method} {done.status}", done.new_column, before[0], after[0], before[1], after[1]))
    ctx = fit_table(df, "target_value", numeric, ["group"])
    out = output_dir(spark, "clean_transform_model")
    if out:
        data = table_digest(raw)
        df.write.mode("overwrite").parquet(f"{out}/cleaned")
        clean.audit_frame(spark, steps).write.mode("overwrite").parquet(f"{out}/steps")
        found = {f"{part}_{k}": m[k] for part, m in ols_metrics(ctx).items() if part != "all" for k in ("rmse", "mae", "r2")}
        append_run(spark, out, run_record(spark, "regression", "statistical", "ols", "target_value", ctx.design.terms, "hash 0.2 round", found,
                                          ctx.fit.warnings, data=data))
        save_model(spark, f"{out}/model/{data}", _model_params(ctx))
    return local_frame(spark, _t_table(ctx.fit, ctx.fit.extra["df_resid"]), COEFFICIENTS)


def influence_table(ctx: Context, with_dfbetas: bool = False) -> DataFrame:
    """Leverage, studentised residuals, Cook's distance and DFFITS of every
    train row in closed form from (X'X)^-1; no refits."""
    fit = ctx.fit
    n, p = fit.n, fit.extra["rank"]
    s2 = fit.extra["sigma2"]
    rss = fit.extra["rss"]
    V = fit.extra["xtx_inv"]
    train = ctx.part("train")
    h = quadratic_form(ctx.xcols, V)
    e = ctx.y - ctx.eta()
    t = train.select("record_id", *ctx.xnames, h.alias("leverage"), e.alias("resid"))
    one_h = F.lit(1.0) - F.col("leverage")
    internal = F.col("resid") / (F.lit(math.sqrt(s2)) * F.sqrt(one_h))
    s_del = F.sqrt((F.lit(rss) - F.col("resid") ** 2 / one_h) / F.lit(float(n - p - 1)))
    external = F.col("resid") / (s_del * F.sqrt(one_h))
    t = t.withColumn("internal", internal).withColumn("external", external)
    t = t.withColumn("cooks_d", F.col("internal") ** 2 * F.col("leverage") / (F.lit(float(p)) * one_h))
    t = t.withColumn("dffits", F.col("external") * F.sqrt(F.col("leverage") / one_h))
    infl = ((F.abs("external") > 3) | (F.col("leverage") > 2.0 * p / n) | (F.col("cooks_d") > 4.0 / n)
            | (F.abs("dffits") > 2 * math.sqrt(p / n)))
    strong = (F.col("leverage") > 3.0 * p / n) | (F.col("cooks_d") > 1)
    cols = ["record_id", "leverage", "internal", "external", "cooks_d", "dffits"]
    if with_dfbetas:
        for j, term in enumerate(fit.terms):
            vx = linear_predictor(ctx.xcols, V[j])
            t = t.withColumn(f"dfbetas_{term}", vx * F.col("resid") / one_h / (s_del * F.lit(math.sqrt(V[j, j]))))
        cols += [f"dfbetas_{term}" for term in fit.terms]
    return t.select(*cols, infl.alias("influential"), strong.alias("strong"))


def ols_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ols_context(spark, base_dir)
    table = influence_table(ctx, with_dfbetas=True)
    out = output_dir(spark, "ols_influence")
    if out:
        dfb = [c for c in table.columns if c.startswith("dfbetas_")]
        table.select("record_id", *dfb).unpivot(["record_id"], dfb, "term", "dfbetas") \
            .withColumn("term", F.regexp_replace("term", "^dfbetas_", "")) \
            .write.mode("overwrite").parquet(os.path.join(out, "dfbetas"))
        table.orderBy(F.desc("cooks_d"), "record_id").limit(10).write.mode("overwrite") \
            .parquet(os.path.join(out, "top_cooks_distance"))
    return table.select("record_id", "leverage", "internal", "external", "cooks_d", "dffits",
                        "influential", "strong")


def influence_filters(spark: SparkSession, base_dir: str, studentized: float = 3.0, leverage: float = 2.0,
                      cooks_distance: float | None = None) -> DataFrame:
    """The train rows of the OLS fit that exceed each influence cut-off, a row for each rule that they break.

    ``studentized`` bounds the size of the external studentised residual,
    ``leverage`` is a multiple of p/n, and ``cooks_distance`` is 4/n unless given.
    """
    ctx = ols_context(spark, base_dir)
    n, p = ctx.fit.n, ctx.fit.extra["rank"]
    rules = [("studentized_residual", "external", studentized), ("leverage", "leverage", leverage * p / n),
             ("cooks_distance", "cooks_d", 4.0 / n if cooks_distance is None else cooks_distance),
             ("dffits", "dffits", 2 * math.sqrt(p / n))]
    broken = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(measure).alias("value"),
                                          F.lit(float(cutoff)).alias("cutoff")) for rule, measure, cutoff in rules]))
    return (influence_table(ctx).select("record_id", broken.alias("b")).where(F.abs("b.value") > F.col("b.cutoff"))
            .select("b.rule", "record_id", "b.value", "b.cutoff"))


def residual_table(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ols_context(spark, base_dir)
    train = ctx.part("train")
    fitted = ctx.eta()
    t = train.select("record_id", fitted.alias("fitted"), (ctx.y - fitted).alias("residual"),
                     quadratic_form(ctx.xcols, ctx.fit.extra["xtx_inv"]).alias("leverage"))
    sd = t.agg(F.stddev_samp("residual")).collect()[0][0]
    return t.select("record_id", "fitted", "residual",
                    F.sqrt(F.abs(F.col("residual") / F.lit(sd))).alias("scale_location"), "leverage")


def normal_qq(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted train residuals against normal quantiles of Filliben positions."""
    ctx = ols_context(spark, base_dir)
    res = ctx.part("train").select((ctx.y - ctx.eta()).alias("sample"))
    n = res.count()
    pos = with_position(res, ["sample"], "__pos")
    i = F.col("__pos") + 1
    mn = 0.5 ** (1.0 / n)
    m = F.when(i == n, F.lit(mn)).when(i == 1, F.lit(1 - mn)).otherwise((i - 0.3175) / F.lit(n + 0.365))
    qq = pos.select(i.cast("long").alias("i"), norm_ppf_col(m).alias("theoretical"), "sample")
    line = qq.agg(F.regr_slope("sample", "theoretical"), F.regr_intercept("sample", "theoretical")).collect()[0]
    return qq.select("i", "theoretical", "sample", F.lit(line[0]).alias("slope"), F.lit(line[1]).alias("intercept"))


def ols_prediction_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ols_context(spark, base_dir)
    fit = ctx.fit
    s = math.sqrt(fit.extra["sigma2"])
    tq = t_ppf(0.975, fit.extra["df_resid"])
    h = quadratic_form(ctx.xcols, fit.extra["xtx_inv"])
    pred = ctx.eta()
    t = ctx.part("test").select("record_id", pred.alias("prediction"), h.alias("h"))
    mh = F.lit(tq * s) * F.sqrt(F.col("h"))
    oh = F.lit(tq * s) * F.sqrt(F.lit(1.0) + F.col("h"))
    return t.select("record_id", "prediction", (F.col("prediction") - mh).alias("mean_ci_low"),
                    (F.col("prediction") + mh).alias("mean_ci_high"), (F.col("prediction") - oh).alias("obs_low"),
                    (F.col("prediction") + oh).alias("obs_high"))


def design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inference design in long form, test rows encoded with train levels."""
    df = read_table(spark, base_dir, "sales_performance")
    usable = df.where(all_present(df, ["target_score"] + SALES_X + ["region"]))
    rows, design, xnames = _prepare(usable, "record_id", "round", SALES_X, ["region"])
    elems = [F.struct(F.lit(t).alias("term"), F.col(x).alias("value")) for t, x in zip(design.terms, xnames)]
    return rows.select("record_id", "split", F.explode(F.array(*elems)).alias("e")) \
        .select("record_id", "split", "e.term", "e.value")


def original_scale_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """OLS of ln(response_time_minutes); scored on the log and the original
    scale (exp of the prediction, no bias correction). All rows of a
    respondent are in one part."""
    df = read_table(spark, base_dir, "survey_responses")
    xs = ["issue_count", "agent_experience"]
    usable = df.where((c("response_time_minutes") > 0) & all_present(df, xs + ["service_channel"]))
    rows, design, xnames = _prepare(usable, "respondent_id", "round", xs, ["service_channel"], whole_ids=True)
    y = F.log(as_double(rows, "response_time_minutes"))
    fit = glm.fit_ols(rows.where(F.col("split") == "train"), [F.col(n) for n in xnames], y, design.terms)
    pred = linear_predictor([F.col(n) for n in xnames], fit.beta)
    scored = rows.select("split", y.alias("y"), pred.alias("p"))
    long = scored.select("split", F.explode(F.array(
        F.struct(F.lit("log").alias("scale"), F.col("y").alias("y"), F.col("p").alias("p")),
        F.struct(F.lit("original").alias("scale"), F.exp("y").alias("y"), F.exp("p").alias("p")))).alias("e")) \
        .select("split", "e.*")
    err = F.col("y") - F.col("p")
    agg = long.groupBy("split", "scale").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
                                             F.avg(F.abs(err)).alias("mae"), F.sum(err * err).alias("sse"),
                                             F.var_pop("y").alias("vy"))
    sst = F.col("vy") * F.col("n")
    return agg.select("split", "scale", F.col("n").cast("long"), "rmse", "mae",
                      F.when((F.col("n") >= 2) & (sst > 0), 1 - F.col("sse") / sst).alias("r2"))


# ------------------------------------------------------------- logistic

def logit_context(spark: SparkSession, base_dir: str) -> Context:
    df = read_table(spark, base_dir, "purchase_leads")
    usable = df.where(all_present(df, ["purchased"] + LEADS_X + ["channel"]))
    rows, design, xnames = _prepare(usable, "customer_id", "round", LEADS_X, ["channel"])
    y = (c("purchased") == "yes").cast("double")
    fit = glm.fit_logistic(rows.where(F.col("split") == "train"), [F.col(n) for n in xnames], y, design.terms)
    return Context(rows, design, xnames, fit, y)


def _probability(ctx: Context):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-ctx.eta()))


def logit_split_metrics(ctx: Context, threshold: float = 0.5) -> dict:
    prob = _probability(ctx)
    out = {}
    for part in ("train", "test"):
        d = ctx.part(part).select(ctx.y.cast("int").alias("y"), prob.alias("s")).cache()
        m = metrics.binary_confusion(d, F.col("y"), F.col("s"), threshold)
        m["roc_auc"] = metrics.roc_auc(d, F.col("y"), F.col("s"))
        d.unpersist()
        out[part] = m
    return out


def logit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpenalised logit of purchased = yes: coefficients, Wald z tests and
    odds ratios with 95% intervals."""
    ctx = logit_context(spark, base_dir)
    rows = []
    for term, b, se in zip(ctx.fit.terms, ctx.fit.beta, ctx.fit.std_error):
        z = b / se if se > 0 else math.nan
        rows.append((term, float(b), float(se), z, normal_two_sided_p(z), math.exp(b),
                     math.exp(b - Z975 * se), math.exp(b + Z975 * se)))
    out = output_dir(spark, "logit_report")
    if out:
        m = logit_split_metrics(ctx)
        mets = {f"{s}_{k}": v for s in m for k, v in m[s].items() if k not in ("tp", "fp", "tn", "fn")}
        mets.update({k: ctx.fit.extra[k] for k in ("aic", "bic", "mcfadden_r2")})
        append_run(spark, out, run_record(spark, "binary", "statistical", "logit", "purchased",
                                          ctx.design.terms, "hash 0.2 round", mets, ctx.fit.warnings,
                                          data=table_digest(read_table(spark, base_dir, "purchase_leads"))))
    return local_frame(spark, rows, "term STRING, estimate DOUBLE, std_error DOUBLE, z_value DOUBLE, "
                                       "p_value DOUBLE, odds_ratio DOUBLE, or_ci_low DOUBLE, or_ci_high DOUBLE")


def logit_probability_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = logit_context(spark, base_dir)
    eta = ctx.eta()
    se = F.sqrt(quadratic_form(ctx.xcols, ctx.fit.cov))

    def sig(z):
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    t = ctx.part("test").select("customer_id", eta.alias("eta"), se.alias("se"))
    prob = sig(F.col("eta"))
    return t.select("customer_id", prob.alias("probability"), sig(F.col("eta") - Z975 * F.col("se")).alias("ci_low"),
                    sig(F.col("eta") + Z975 * F.col("se")).alias("ci_high"),
                    F.when(prob >= 0.5, F.lit("yes")).otherwise(F.lit("no")).alias("predicted"))


def logit_tuned_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision threshold chosen by best train F1, and metrics at it."""
    ctx = logit_context(spark, base_dir)
    prob = _probability(ctx)
    train = ctx.part("train").select(ctx.y.cast("int").alias("y"), prob.alias("s"))
    threshold, _ = metrics.best_f1_threshold(train, F.col("y"), F.col("s"))
    m = logit_split_metrics(ctx, threshold)
    out = output_dir(spark, "logit_tuned_threshold")
    if out:
        append_run(spark, out, run_record(spark, "binary", "statistical", "logit", "purchased",
                                          ctx.design.terms, "hash 0.2 round", {"threshold": threshold}))
    rows = [(s, threshold, m[s]["accuracy"], m[s]["precision"], m[s]["recall"], m[s]["f1"], m[s]["roc_auc"])
            for s in ("train", "test")]
    return local_frame(spark, rows, "split STRING, threshold DOUBLE, accuracy DOUBLE, precision DOUBLE, "
                                       "recall DOUBLE, f1 DOUBLE, roc_auc DOUBLE")


# ---------------------------------------------------------------- counts

def count_context(spark: SparkSession, base_dir: str) -> Context:
    df = read_table(spark, base_dir, "policy_claims")
    usable = df.where(all_present(df, ["claims_count"] + CLAIMS_X + ["region"]) & (c("claims_count") >= 0))
    rows, design, xnames = _prepare(usable, "policy_id", "ceil", CLAIMS_X, ["region"])
    y = as_double(rows, "claims_count")
    pois = glm.fit_poisson(rows.where(F.col("split") == "train"), [F.col(n) for n in xnames], y, design.terms)
    return Context(rows, design, xnames, pois, y)


def _irr_rows(model: str, fit: glm.Fit) -> list[tuple]:
    out = []
    for term, b, se in zip(fit.terms, fit.beta, fit.std_error):
        z = b / se if se > 0 else math.nan
        with np.errstate(over="ignore"):  # a level without claims has an endless interval
            ratios = [float(np.exp(v)) for v in (b, b - Z975 * se, b + Z975 * se)]
        out.append((model, term, float(b), float(se), z, normal_two_sided_p(z), *ratios))
    return out


def count_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Poisson and NB2 regressions of claims_count: incidence-rate ratios."""
    ctx = count_context(spark, base_dir)
    nb = glm.fit_negative_binomial(ctx.part("train"), ctx.xcols, ctx.y, ctx.design.terms, start=ctx.fit.beta)
    rows = _irr_rows("poisson", ctx.fit) + _irr_rows("negative_binomial", nb)
    out = output_dir(spark, "count_report")
    if out:
        data = table_digest(read_table(spark, base_dir, "policy_claims"))
        overdispersion_check(spark, base_dir, ctx).write.mode("overwrite").parquet(os.path.join(out, "overdispersion"))
        for name, fit in (("poisson", ctx.fit), ("negative_binomial", nb)):
            mu = F.exp(linear_predictor(ctx.xcols, fit.beta))
            mets = {f"{part}_{k}": v for part in ("train", "test")
                    for k, v in metrics.count_metrics(ctx.part(part), ctx.y, mu).first().asDict().items()}
            mets.update({k: v for k, v in fit.extra.items() if isinstance(v, (int, float))})
            if name == "negative_binomial":
                mets.update(metrics.negative_binomial_fit(ctx.part("train"), ctx.y, mu, fit.extra["alpha"]))
            append_run(spark, out, run_record(spark, "count", "statistical", name, "claims_count",
                                              ctx.design.terms, "hash 0.2 ceil", mets, fit.warnings, data=data))
        save_model(spark, f"{out}/model/{data}", _model_params(ctx))
    return local_frame(spark, rows, "model STRING, term STRING, estimate DOUBLE, std_error DOUBLE, z_value DOUBLE, "
                                       "p_value DOUBLE, irr DOUBLE, irr_ci_low DOUBLE, irr_ci_high DOUBLE")


def _model_params(ctx: Context) -> dict:
    d = ctx.design
    return {"terms": d.terms, "numeric": d.numeric, "categorical": d.categorical, "levels": d.levels,
            "beta": ctx.fit.beta, "cov": ctx.fit.cov}


def saved_claims_model(spark: SparkSession, base_dir: str, folder: str | None = None) -> dict:
    """The Poisson claims model as :func:`count_report` saved it for the claims
    as they are now, or as kept in ``folder``. It is fitted, and saved there,
    only where none is found."""
    folder = folder or output_dir(spark, "count_report")
    kept = folder and f"{folder}/model/{table_digest(read_table(spark, base_dir, 'policy_claims'))}"
    params = load_model(spark, kept) if kept else None
    if params is None:
        params = _model_params(count_context(spark, base_dir))
        if kept:
            save_model(spark, kept, params)
    return params


def overdispersion_check(spark: SparkSession, base_dir: str, ctx: Context | None = None) -> DataFrame:
    """Variance-to-mean ratio over all counts and the Poisson fit's Pearson
    chi-square per residual degree of freedom on its train rows."""
    df = read_table(spark, base_dir, "policy_claims")
    y = as_double(df, "claims_count")
    r = df.agg(F.avg(y).alias("m"), F.var_samp(y).alias("v"), F.avg((y == 0).cast("double")).alias("z")).collect()[0]
    if ctx is None:
        ctx = count_context(spark, base_dir)
    pr = ctx.fit.extra["pearson_chi2"] / ctx.fit.extra["df_resid"]
    disp = r["v"] / r["m"] if r["m"] else None
    over = (disp is not None and disp > 1.5) or pr > 1.5
    return local_frame(spark, [(r["m"], r["v"], disp, pr, r["z"], bool(over), bool(r["z"] >= 0.3))],
                                 "mean DOUBLE, variance DOUBLE, dispersion_ratio DOUBLE, pearson_ratio DOUBLE, "
                                 "zero_share DOUBLE, overdispersed BOOLEAN, zero_warning BOOLEAN")


def overdispersion_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return overdispersion_check(spark, base_dir)


def score_counts(quotes: DataFrame, params: dict) -> DataFrame:
    """Expected count and 95% interval for each row from saved Poisson
    parameters, encoding with the training levels; rows with a missing
    predictor or an unseen level are marked unscorable, with the reason."""
    from statloom.operators.design import Design
    d = Design(params["terms"], params["numeric"], params["categorical"], params["levels"], True, True)
    xs = d.exprs(quotes)
    beta, cov = np.asarray(params["beta"]), np.asarray(params["cov"])
    faults = [F.when(as_double(quotes, n).isNull(), F.lit(f"{n} is missing")) for n in d.numeric]
    faults += [F.when(c(n).isNull(), F.lit(f"{n} is missing")).when(~c(n).cast("string").isin(*d.levels[n]), F.lit(f"{n} is unknown"))
               for n in d.categorical]
    reason = F.coalesce(*faults)
    ok = reason.isNull()
    eta = linear_predictor(xs, beta)
    se = F.sqrt(quadratic_form(xs, cov))
    return quotes.select("*", F.when(ok, eta).alias("__eta"), F.when(ok, se).alias("__se"),
                         F.when(ok, F.lit("scored")).otherwise(F.lit("unscorable")).alias("status"), reason.alias("reason"))


def score_quote_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every quote version with the saved Poisson model (no refit at
    scoring time: only the saved parameters are used)."""
    params = saved_claims_model(spark, base_dir)
    out = output_dir(spark, "score_quote_batches")
    quotes = read_table(spark, base_dir, "policy_quotes").dropDuplicates(["quote_id", "quoted_at"])
    scored = score_counts(quotes, params)
    result = scored.select("quote_id", "quoted_at", "batch_id", F.exp("__eta").alias("expected_claims"),
                           F.exp(F.col("__eta") - Z975 * F.col("__se")).alias("ci_low"),
                           F.exp(F.col("__eta") + Z975 * F.col("__se")).alias("ci_high"), "status", "reason")
    if out:
        result.write.mode("overwrite").partitionBy("status", "batch_id").parquet(os.path.join(out, "scores"))
    return result.drop("reason")


# ----------------------------------------------------------- multinomial

def multinomial_context(spark: SparkSession, base_dir: str):
    df = read_table(spark, base_dir, "saas_accounts")
    usable = df.where(all_present(df, ["plan_type"] + SAAS_X + ["industry"]))
    rows, design, xnames = _prepare(usable, "account_id", "round", SAAS_X, ["industry"], strata="plan_type")
    classes = sorted(r[0] for r in rows.select("plan_type").distinct().collect())
    reference = "Basic" if "Basic" in classes else classes[0]
    order = [reference] + [k for k in classes if k != reference]
    code = F.lit(None).cast("int")
    for i, k in enumerate(order):
        code = F.when(c("plan_type") == k, F.lit(i)).otherwise(code)
    fit = glm.fit_multinomial(rows.where(F.col("split") == "train"), [F.col(n) for n in xnames], code,
                              design.terms, len(order))
    return Context(rows, design, xnames, fit, code), order


def multinomial_report(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx, order = multinomial_context(spark, base_dir)
    p = len(ctx.design.terms)
    rows = []
    se = ctx.fit.std_error
    for j, k in enumerate(order[1:]):
        for i, term in enumerate(ctx.design.terms):
            b, s = ctx.fit.beta[j * p + i], se[j * p + i]
            z = b / s if s > 0 else math.nan
            rows.append((k, term, float(b), float(s), z, normal_two_sided_p(z), math.exp(b)))
    out = output_dir(spark, "multinomial_report")
    if out:
        mets = {k: ctx.fit.extra[k] for k in ("aic", "bic")}
        mets["loglik"] = ctx.fit.loglik
        for part in ("train", "test"):
            rep, _ = _multiclass_eval(ctx, order, part)
            for r in rep.collect():
                if r["label"] in ("macro", "weighted"):
                    mets[f"{part}_{r['label']}_f1"] = r["f1"]
                if r["label"] == "all":
                    mets[f"{part}_accuracy"], mets[f"{part}_log_loss"] = r["f1"], r["log_loss"]
        append_run(spark, out, run_record(spark, "multiclass", "statistical", "multinomial",
                                          "plan_type", ctx.design.terms, "stratified hash 0.2 round", mets,
                                          ctx.fit.warnings, data=table_digest(read_table(spark, base_dir, "saas_accounts"))))
    return local_frame(spark, rows, "class_label STRING, term STRING, estimate DOUBLE, std_error DOUBLE, "
                                       "z_value DOUBLE, p_value DOUBLE, odds_ratio DOUBLE")


def _class_probabilities(ctx: Context, order: list[str]):
    p = len(ctx.design.terms)
    etas = [F.lit(0.0)] + [linear_predictor(ctx.xcols, ctx.fit.beta[j * p:(j + 1) * p])
                           for j in range(len(order) - 1)]
    top = F.greatest(*etas) if len(etas) > 1 else etas[0]
    exps = [F.exp(e - top) for e in etas]
    total = exps[0]
    for e in exps[1:]:
        total = total + e
    return [e / total for e in exps]


def _argmax_label(probs, labels):
    best = F.lit(labels[-1])
    # earlier labels win ties: walk from the last to the first
    for i in range(len(labels) - 2, -1, -1):
        cond = F.lit(True)
        for j in range(len(labels)):
            if j != i:
                cond = cond & ((probs[i] > probs[j]) if j < i else (probs[i] >= probs[j]))
        best = F.when(cond, F.lit(labels[i])).otherwise(best)
    return best


def _multiclass_eval(ctx: Context, order: list[str], part: str):
    probs = _class_probabilities(ctx, order)
    labels_sorted = sorted(order)
    probs_sorted = [probs[order.index(k)] for k in labels_sorted]
    pred = _argmax_label(probs_sorted, labels_sorted)
    true_p = F.lit(None).cast("double")
    for k, pr in zip(order, probs):
        true_p = F.when(c("plan_type") == k, pr).otherwise(true_p)
    return metrics.multiclass_report(ctx.part(part), c("plan_type"), pred, order, true_p)


def plan_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx, order = multinomial_context(spark, base_dir)
    probs = _class_probabilities(ctx, order)
    named = {k: pr for k, pr in zip(order, probs)}
    labels = sorted(order)
    pred = _argmax_label([named[k] for k in labels], labels)
    return ctx.part("test").select("account_id", *[named[k].alias(f"p_{k.lower()}") for k in labels],
                                   pred.alias("predicted"))


# --------------------------------------------------------------- ordinal

def ordinal_context(spark: SparkSession, base_dir: str) -> Context:
    df = read_table(spark, base_dir, "survey_responses")
    usable = df.where(c("satisfaction_level").isin(*SATISFACTION) & all_present(df, SURVEY_X + ["service_channel"]))
    rows, design, xnames = _prepare(usable, "respondent_id", "round", SURVEY_X, ["service_channel"],
                                    intercept=False, strata="satisfaction_level")
    code = F.lit(None).cast("int")
    for i, k in enumerate(SATISFACTION):
        code = F.when(c("satisfaction_level") == k, F.lit(i)).otherwise(code)
    fit = glm.fit_ordinal(rows.where(F.col("split") == "train"), [F.col(n) for n in xnames], code,
                          design.terms, len(SATISFACTION))
    return Context(rows, design, xnames, fit, code)


def ordinal_report(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ordinal_context(spark, base_dir)
    names = ctx.design.terms + [f"{SATISFACTION[k]}/{SATISFACTION[k + 1]}" for k in range(len(SATISFACTION) - 1)]
    rows = []
    for term, b, se in zip(names, ctx.fit.beta, ctx.fit.std_error):
        z = b / se if se > 0 else math.nan
        rows.append((term, float(b), float(se), z, normal_two_sided_p(z)))
    out = output_dir(spark, "ordinal_report")
    if out:
        probs, pred = _ordinal_probabilities(ctx)
        mets = {}
        for part in ("train", "test"):
            m = metrics.ordinal_scores(ctx.part(part), ctx.y, pred, len(SATISFACTION))
            mets.update({f"{part}_{'ordered_mae' if k == 'mae' else k}": v for k, v in m.items()})
        mets.update({"aic": ctx.fit.extra["aic"], "bic": ctx.fit.extra["bic"], "loglik": ctx.fit.loglik})
        append_run(spark, out, run_record(spark, "ordinal", "statistical", "ordinal",
                                          "satisfaction_level", names, "stratified hash 0.2 round", mets,
                                          ctx.fit.warnings, data=table_digest(read_table(spark, base_dir, "survey_responses"))))
    return local_frame(spark, rows, "term STRING, estimate DOUBLE, std_error DOUBLE, z_value DOUBLE, "
                                       "p_value DOUBLE")


def _ordinal_probabilities(ctx: Context):
    p = len(ctx.design.terms)
    eta = linear_predictor(ctx.xcols, ctx.fit.beta[:p])
    cuts = ctx.fit.extra["cutpoints"]

    def Fz(z):
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    cdf = [Fz(F.lit(float(t)) - eta) for t in cuts]
    probs = [cdf[0]] + [cdf[k] - cdf[k - 1] for k in range(1, len(cuts))] + [F.lit(1.0) - cdf[-1]]
    code = F.lit(len(probs) - 1)
    for i in range(len(probs) - 2, -1, -1):
        cond = F.lit(True)
        for j in range(len(probs)):
            if j != i:
                cond = cond & ((probs[i] > probs[j]) if j < i else (probs[i] >= probs[j]))
        code = F.when(cond, F.lit(i)).otherwise(code)
    return probs, code


def class_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    ctx = ordinal_context(spark, base_dir)
    probs, code = _ordinal_probabilities(ctx)
    labels = F.array(*[F.lit(k) for k in SATISFACTION])
    return ctx.part("test").select("respondent_id", *[pr.alias(f"p_{k}") for pr, k in zip(probs, SATISFACTION)],
                                   labels[code].alias("predicted"))


# ------------------------------------------------------------ diagnostics

def overfitting_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train-versus-test gaps of the OLS and logit fits, rated."""
    ols = ols_context(spark, base_dir)
    m = ols_metrics(ols)
    lg = logit_split_metrics(logit_context(spark, base_dir))

    def level(gap, warn, strong):
        if gap is None or (isinstance(gap, float) and math.isnan(gap)):
            return "none"
        if strong is not None and gap > strong:
            return "strong"
        return "warning" if gap > warn else "none"
    tr, te = m["train"], m["test"]
    ratio = te["rmse"] / tr["rmse"] if tr["rmse"] else None
    r2gap = tr["r2"] - te["r2"] if tr["r2"] is not None and te["r2"] is not None else None
    rows = [("ols", "rmse_ratio", tr["rmse"], te["rmse"], ratio, level(ratio, 1.25, 1.5)),
            ("ols", "r2_gap", tr["r2"], te["r2"], r2gap, level(r2gap, 0.1, 0.2))]
    for metric, key, warn, strong in (("auc_gap", "roc_auc", 0.05, 0.1), ("f1_gap", "f1", 0.05, 0.1),
                                      ("accuracy_gap", "accuracy", 0.1, None)):
        a, b = lg["train"][key], lg["test"][key]
        gap = a - b if a is not None and b is not None else None
        rows.append(("logit", metric, a, b, gap, level(gap, warn, strong)))
    return local_frame(spark, rows, "run STRING, metric STRING, train DOUBLE, test DOUBLE, gap DOUBLE, "
                                       "level STRING")


def vif_table(spark: SparkSession, base_dir: str) -> DataFrame:
    from statloom.operators.diagnostics import vif
    df = read_table(spark, base_dir, "sales_performance")
    return vif(df, SALES_X, ["region"])


def predictor_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The correlated pairs among the encoded predictors of sales performance."""
    from statloom.operators.diagnostics import predictor_correlations as pairs
    return pairs(read_table(spark, base_dir, "sales_performance"), SALES_X, ["region"])


def condition_number(spark: SparkSession, base_dir: str) -> DataFrame:
    from statloom.operators.diagnostics import condition_number as cn
    df = read_table(spark, base_dir, "sales_performance")
    return cn(df, SALES_X, ["region"])
