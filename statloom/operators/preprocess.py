"""Leakage-safe preprocessing fitted on training rows only.

Numeric features: missing values filled with the training median, then
optionally centred and divided by the training population std (1 when
the std is 0). Categorical features: missing values filled with the
training mode (ties to the smallest value), then one indicator per training
level; a level unseen in training encodes as all zeros. Fitting reads
only the rows it is given, so test rows never change a fitted value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import as_double, c
from statloom.functions.frames import local_frame
from statloom.functions.quantiles import medians
from statloom.operators.clean import mode_value
from statloom.operators.design import learn_levels


@dataclass
class Preprocessor:
    numeric: list[str]
    categorical: list[str]
    scale: bool
    fill: dict = field(default_factory=dict)
    center: dict = field(default_factory=dict)
    spread: dict = field(default_factory=dict)
    levels: dict = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        out = list(self.numeric)
        for n in self.categorical:
            out += [f"{n}_{lv}" for lv in self.levels[n]]
        return out

    def columns(self, df: DataFrame, overrides: dict[str, Column] | None = None) -> list[Column]:
        """Encoded feature expressions; ``overrides`` replaces raw inputs."""
        overrides = overrides or {}
        out = []
        for n in self.numeric:
            raw = overrides.get(n, as_double(df, n) if n in df.columns else None)
            v = F.coalesce(raw.cast("double"), F.lit(self.fill[n]).cast("double"))
            if self.scale:
                v = (v - F.lit(self.center[n])) / F.lit(self.spread[n])
            out.append(v)
        for n in self.categorical:
            raw = overrides.get(n, c(n))
            v = F.coalesce(raw.cast("string"), F.lit(self.fill[n]).cast("string"))
            for lv in self.levels[n]:
                out.append((v == F.lit(lv)).cast("double"))
        return out

    def transform(self, df: DataFrame, keep: list[str], overrides: dict[str, Column] | None = None) -> DataFrame:
        cols = self.columns(df, overrides)
        return df.select(*[c(k) for k in keep], *[x.alias(f"f{i}") for i, x in enumerate(cols)])

    def table(self, spark) -> DataFrame:
        rows = []
        for n in self.numeric:
            rows.append((n, "numeric", str(float(self.fill[n])) if self.fill[n] is not None else None,
                         self.center.get(n) if self.scale else 0.0, self.spread.get(n) if self.scale else 1.0, None))
        for n in self.categorical:
            rows.append((n, "categorical", None if self.fill[n] is None else str(self.fill[n]), None, None,
                         list(self.levels[n])))
        return local_frame(spark, rows, "feature STRING, kind STRING, fill_value STRING, center DOUBLE, "
                                        "scale DOUBLE, levels ARRAY<STRING>")


def fit_preprocessor(train: DataFrame, numeric: list[str], categorical: list[str], scale: bool) -> Preprocessor:
    fill = dict(medians(train, numeric)) if numeric else {}
    for n in categorical:
        fill[n] = mode_value(train, n)
    pre = Preprocessor(list(numeric), list(categorical), scale, fill)
    pre.levels = learn_levels(train, categorical, {n: fill[n] for n in categorical})
    if scale and numeric:
        filled = {n: F.coalesce(as_double(train, n), F.lit(fill[n]).cast("double")) for n in numeric}
        r = train.agg(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(filled.values())],
                      *[F.stddev_pop(v).alias(f"s{i}") for i, v in enumerate(filled.values())]).collect()[0]
        for i, n in enumerate(numeric):
            pre.center[n] = float(r[f"m{i}"])
            sd = float(r[f"s{i}"] or 0.0)
            pre.spread[n] = sd if sd > 0 else 1.0
    return pre
