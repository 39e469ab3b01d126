"""Statistical analyses: output trend, rejection anomalies and a risk score.

Each model is fitted from grouped sums (least squares and means need only
sums of x, y, xy and x^2), so the work is a few aggregations whatever the
data size; no group's rows are ever collected.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.dates import quarter_index
from shopfloor.operators.reports import quality_grade
from shopfloor.session import stored

# Quarter index origin: 2023 Q2 is x = 0.
QUARTER_ORIGIN = 8094


def quarterly_output_trend(facts: DataFrame, by: str = "department_name") -> DataFrame:
    """Least-squares line through each group's quarterly produced units.

    x = 4*year + quarter - 8094; quarters without facts are skipped.  Groups
    with fewer than two quarters have no line and are left out.
    """
    q = facts.groupBy(by, (quarter_index(F.col("doc_date")) - QUARTER_ORIGIN).alias("x")).agg(
        F.sum(F.col("produced_qty").cast("long")).cast("double").alias("y")
    )
    x, y = F.col("x").cast("double"), F.col("y")
    s = q.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_quarters"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"),
        F.max("x").alias("xmax"),
    ).where(F.col("n_quarters") >= 2)
    return _trend_columns(s, by)


def _trend_columns(s: DataFrame, by: str) -> DataFrame:
    n = F.col("n_quarters").cast("double")
    slope = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / (n * F.col("sxx") - F.col("sx") * F.col("sx"))
    with_slope = s.withColumn("slope", slope)
    intercept = (F.col("sy") - F.col("slope") * F.col("sx")) / n
    return with_slope.withColumn("intercept", intercept).select(
        by, "n_quarters", "slope", "intercept",
        (F.col("intercept") + F.col("slope") * (F.col("xmax").cast("double") + 1)).alias("forecast_next"),
    )


def machine_rejection_anomalies(facts: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Machine-days whose rejection share is more than ``threshold`` population
    standard deviations above the machine's mean daily share."""
    p = F.col("produced_qty").cast("long")
    rj = F.col("rejected_qty").cast("long")
    days = (
        facts.where(F.col("machine_code").isNotNull())
        .groupBy("machine_code", F.col("doc_date").alias("production_date"))
        .agg(F.sum(rj).alias("_r"), F.sum(p + rj).alias("_t"))
        .where(F.col("_t") > 0)
        .withColumn("daily_rate", F.col("_r").cast("double") / F.col("_t").cast("double"))
    )
    stats = days.groupBy("machine_code").agg(
        F.avg("daily_rate").alias("_mean"), F.stddev_pop("daily_rate").alias("_sd")
    )
    j = days.join(stats, "machine_code").where(F.col("_sd") > 0)
    return j.withColumn("z_score", (F.col("daily_rate") - F.col("_mean")) / F.col("_sd")).where(
        F.col("z_score") > threshold
    ).select("machine_code", "production_date", "daily_rate", "z_score")


RISK_FEATURES = ["machine_code", "operation_code", "emp_code", "item_code"]


def critical_flag(facts: DataFrame) -> DataFrame:
    """Facts that produced or rejected anything, with ``critical`` = grade 'Critical'."""
    return facts.where((F.col("produced_qty") > 0) | (F.col("rejected_qty") > 0)).withColumn(
        "critical", (quality_grade() == "Critical").cast("int")
    )


def fit_risk_model(train: DataFrame, features=RISK_FEATURES, prior_weight: float = 20.0) -> dict[str, DataFrame]:
    """Per feature value, the smoothed log-odds of a critical grade.

    A naive-Bayes style additive model: each value's critical rate is shrunk
    toward the overall rate with ``prior_weight`` pseudo-records, and its
    contribution is the log-odds difference from the overall rate.  Fitting is
    one grouped count per feature.
    """
    overall = train.agg(F.avg("critical").alias("p")).first()["p"] or 0.0
    prior = min(max(overall, 1e-6), 1 - 1e-6)
    model = {"_prior": prior}
    for f in features:
        g = train.groupBy(f).agg(F.count(F.lit(1)).alias("_n"), F.sum("critical").alias("_k"))
        rate = (F.col("_k") + F.lit(prior_weight * prior)) / (F.col("_n") + F.lit(prior_weight))
        logit = F.log(rate / (1 - rate)) - F.lit(float(_logit(prior)))
        model[f] = g.select(f, logit.alias(f"_w_{f}"))
    return model


def _logit(p: float) -> float:
    return math.log(p / (1 - p))


def score_risk(records: DataFrame, model: dict, features=RISK_FEATURES) -> DataFrame:
    """Add ``risk_score``, the model's probability of a critical grade.

    Unknown values and combinations contribute nothing.  Each feature table has
    one row per value, so the joins are lookups the optimizer may broadcast.
    """
    out = records
    base = F.lit(float(_logit(model["_prior"])))
    total = base
    for f in features:
        out = out.join(model[f], f, "left")
        total = total + F.coalesce(F.col(f"_w_{f}"), F.lit(0.0))
    out = out.withColumn("risk_score", 1 / (1 + F.exp(-total)))
    out = out.drop(*[f"_w_{f}" for f in features])
    for pair, effects in model.get("_pairs", {}).items():
        out = _with_effect(out, pair, effects)
    return out


def _score_logit() -> Column:
    p = F.greatest(F.least("risk_score", F.lit(1 - 1e-12)), F.lit(1e-12))
    return F.log(p / (1 - p))


def _pair_effects(scored: DataFrame, pair: tuple[str, str], prior: float, prior_weight: float) -> DataFrame:
    """Per combination of two codes, the log-odds by which its records exceed their ``risk_score``.

    Found and expected critical records are both shrunk toward the overall rate, so a
    rare combination has next to no effect.
    """
    k, n, expected = F.sum("critical"), F.count("*"), F.sum("risk_score")
    odds = lambda found: F.log((found + prior_weight * prior) / (n - found + prior_weight * (1 - prior)))
    known = scored.where(" and ".join(f"{c} is not null" for c in pair))
    return known.groupBy(*pair).agg(n.alias("n_records"), k.alias("n_critical"), (odds(k) - odds(expected)).alias("effect"))


def _with_effect(scored: DataFrame, pair: tuple[str, str], effects: DataFrame) -> DataFrame:
    """``scored`` with the effects of one pair of codes added to ``risk_score``."""
    joined = scored.join(effects.select(*pair, "effect"), list(pair), "left")
    risk = 1 / (1 + F.exp(-(_score_logit() + F.coalesce("effect", F.lit(0.0)))))
    return joined.withColumn("risk_score", F.when(F.col("effect").isNull(), F.col("risk_score")).otherwise(risk)).select(*scored.columns)


def _log_loss(effect: Column | float = 0.0) -> Column:
    """Mean log loss of ``risk_score`` with ``effect`` added to its log-odds."""
    logit = _score_logit() + effect
    return F.avg(F.log1p(F.exp(F.when(F.col("critical") == 1, -logit).otherwise(logit))))


def choose_pairs(
    train: DataFrame, held: DataFrame, features=RISK_FEATURES, prior_weight: float = 20.0, least_gain: float = 1e-4
) -> list[tuple[str, str]]:
    """The pairs of codes whose combinations predict critical grades beyond the single codes.

    Takes, one after another, the pair that lowers the log loss of ``held`` most, and
    stops when none lowers it by the part ``least_gain``.  ``train`` and ``held`` have no
    records in common.
    """
    columns = [*features, "critical"]
    model = fit_risk_model(train, features, prior_weight)
    known = stored(score_risk(train.select(*columns), model, features), "risk-known")
    held = stored(score_risk(held.select(*columns), model, features), "risk-held")
    chosen, left = [], list(combinations(features, 2))
    while left:
        effects = [stored(_pair_effects(known, pair, model["_prior"], prior_weight), "risk-effects") for pair in left]
        tried = held
        for i, (pair, effect) in enumerate(zip(left, effects)):
            tried = tried.join(effect.select(*pair, F.col("effect").alias(f"_e{i}")), list(pair), "left")
        now, *losses = tried.agg(_log_loss(), *[_log_loss(F.coalesce(f"_e{i}", F.lit(0.0))) for i in range(len(left))]).first()
        if now is None or min(losses) > now * (1 - least_gain):
            break
        best = losses.index(min(losses))
        known = stored(_with_effect(known, left[best], effects[best]), "risk-known")
        held = stored(_with_effect(held, left[best], effects[best]), "risk-held")
        chosen.append(left.pop(best))
    return chosen


def fit_pair_risk_model(train: DataFrame, pairs: list[tuple[str, str]], features=RISK_FEATURES, prior_weight: float = 20.0) -> dict:
    """The additive model with effects for the combinations of ``pairs``, each fitted to what the terms before it leave.

    ``model["_pairs"]`` holds, per pair, a readable table: the two codes, ``n_records``,
    ``n_critical`` and ``effect`` in log-odds.
    """
    model = fit_risk_model(train, features, prior_weight) | {"_pairs": {}}
    for pair in pairs:
        scored = score_risk(train.select(*features, "critical"), model, features)
        model["_pairs"][pair] = stored(_pair_effects(scored, pair, model["_prior"], prior_weight), "risk-effects")
    return model


def auc(scored: DataFrame, label: str = "critical", score: str = "risk_score") -> float:
    """Area under the ROC curve from rank sums (ties get average ranks)."""
    ranked = scored.select(label, score).groupBy(score).agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("pos")
    )
    w = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    r = ranked.withColumn("_before", F.coalesce(F.sum("n").over(w), F.lit(0)))
    row = r.agg(
        F.sum(F.col("pos") * (F.col("_before") + (F.col("n") + 1) / 2)).alias("rank_sum"),
        F.sum("pos").alias("P"), F.sum("n").alias("N"),
    ).first()
    pos, n = row["P"] or 0, row["N"] or 0
    neg = n - pos
    if pos == 0 or neg == 0:
        return float("nan")
    return (row["rank_sum"] - pos * (pos + 1) / 2) / (pos * neg)
