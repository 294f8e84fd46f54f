"""How differently feature values are spread in the train and the test candidates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.datasets import ADVANCED_FEATURES_SQL
from basketry.schemas import MODEL_FEATURES


def train_test_feature_drift(advanced: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Values, NULLs and the Kolmogorov-Smirnov distance between train and test, per feature.

    Equal values are counted before they are shuffled. The counts are sorted over all tasks by
    feature and value and stored; a running total inside each task's stretch, raised by the totals of
    the stretches before it, gives both distribution functions without one task per feature.
    A feature without values on either side has a NULL distance.
    """
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    is_train = F.col("eval_set") == "train"
    counts = (advanced.where(F.col("eval_set").isin("train", "test")).select(is_train.alias("is_train"), F.inline(values))
              .groupBy("feature", "value")
              .agg(F.count_if("is_train").alias("train"), F.count_if(~F.col("is_train")).alias("test"))
              .repartitionByRange("feature", "value")
              .withColumn("stretch", F.spark_partition_id()).checkpoint())

    some = F.col("value").isNotNull()
    per_stretch = counts.groupBy("feature", "stretch").agg(
        *[F.coalesce(F.sum(F.when(kept, F.col(side))), F.lit(0)).alias(side + name)
          for side in ("train", "test") for name, kept in (("_n", some), ("_none", ~some))])
    earlier = Window.partitionBy("feature").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    offsets = per_stretch.select(
        "feature", "stretch",
        *[F.coalesce(F.sum(f"{side}_n").over(earlier), F.lit(0)).alias(f"{side}_before") for side in ("train", "test")],
        *[F.sum(side + name).over(whole).alias(side + name) for side in ("train", "test") for name in ("_n", "_none")])

    running = Window.partitionBy("feature", "stretch").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = counts.where(some).select("feature", "stretch", "value",
                                     *[F.sum(side).over(running).alias(side) for side in ("train", "test")])

    def share(side: str):
        return F.try_divide(F.col(side) + F.col(f"{side}_before"), F.col(f"{side}_n"))

    # NaN sorts after all numbers, so no share of numbers includes it.
    gap = F.when(~F.isnan("value"), F.abs(share("train") - share("test")))
    found = (offsets.join(upto, ["feature", "stretch"], "left").groupBy("feature")
             .agg(*[F.max(side + name).alias(side + name) for side in ("train", "test") for name in ("_n", "_none")],
                  F.max(gap).alias("gap")))
    names = advanced.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    both = (F.col("train_n") > 0) & (F.col("test_n") > 0)
    return names.join(found, "feature", "left").select(
        "feature", *[F.coalesce(side + name, F.lit(0)).alias(side + title)
                     for name, title in (("_n", "_values"), ("_none", "_nulls")) for side in ("train", "test")],
        F.when(both, F.coalesce("gap", F.lit(0.0))).alias("distance"))


_FEATURES = ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in MODEL_FEATURES)

TRAIN_TEST_FEATURE_DRIFT_SQL = f"""
WITH a AS (SELECT eval_set, {_FEATURES} FROM ({ADVANCED_FEATURES_SQL}) WHERE eval_set IN ('train', 'test')),
u AS (SELECT * FROM a UNPIVOT INCLUDE NULLS (v FOR feature IN ({', '.join(MODEL_FEATURES)}))),
n AS (SELECT feature, count(v) FILTER (WHERE eval_set = 'train') AS train_values,
             count(v) FILTER (WHERE eval_set = 'test') AS test_values,
             count(*) FILTER (WHERE eval_set = 'train' AND v IS NULL) AS train_nulls,
             count(*) FILTER (WHERE eval_set = 'test' AND v IS NULL) AS test_nulls
      FROM u GROUP BY feature),
r AS (SELECT feature, v, count(*) FILTER (WHERE eval_set = 'train') OVER w AS train,
             count(*) FILTER (WHERE eval_set = 'test') OVER w AS test
      FROM u WHERE v IS NOT NULL WINDOW w AS (PARTITION BY feature ORDER BY v)),
d AS (SELECT r.feature, max(abs(CAST(train AS DOUBLE) / nullif(train_values, 0)
                                - CAST(test AS DOUBLE) / nullif(test_values, 0))) AS distance
      FROM r JOIN n ON r.feature = n.feature GROUP BY r.feature)
SELECT n.*, d.distance FROM n LEFT JOIN d ON n.feature = d.feature
"""
