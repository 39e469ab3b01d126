"""The risk model finds the combination of codes that leads to critical grades."""

from pyspark.sql import functions as F

from shopfloor.operators import models


def test_finds_a_combination_that_no_single_code_shows(spark):
    # Made up for the test: records are critical where machine and operation are both odd or both even.
    part = lambda n: (F.shiftright(F.xxhash64("id", F.lit(n)), 20) % 4).cast("string")
    rows = spark.range(8000).select(
        *[part(i).alias(c) for i, c in enumerate(models.RISK_FEATURES)], (F.xxhash64("id") % 10 == 0).alias("noise"), "id"
    )
    odd = lambda c: F.abs(F.col(c).cast("int")) % 2
    rows = rows.withColumn("critical", (F.col("noise") != (odd("machine_code") == odd("operation_code"))).cast("int"))
    train, held, test = [rows.where(F.col("id") % 4 == i) if i else rows.where("id % 4 in (0, 3)") for i in range(3)]
    pairs = models.choose_pairs(train, held)
    assert pairs[0] == ("machine_code", "operation_code")
    model = models.fit_pair_risk_model(train, pairs[:1])
    assert models.auc(models.score_risk(test, models.fit_risk_model(train))) < 0.6
    assert models.auc(models.score_risk(test, model)) > 0.85
    effects = model["_pairs"][pairs[0]].collect()
    assert all((r.effect > 0) == ((int(r.machine_code) - int(r.operation_code)) % 2 == 0) for r in effects)


def test_no_records_give_no_pairs(spark):
    none = spark.createDataFrame([], ", ".join(f"{c} string" for c in models.RISK_FEATURES) + ", critical int")
    assert models.choose_pairs(none, none) == []
