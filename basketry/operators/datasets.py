"""From the feature matrix to labelled, split model datasets.

``advanced_features`` tags each matrix row with its user's target order,
attaches the label from the ``train`` order and adds the seven derived
ratios. ``model_datasets`` then decides, per row, which dataset it belongs
to with a hash of its keys, so the split is reproducible and independent of
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.derived import DERIVED, SPLIT_SEED, SPLIT_TRAIN_SHARE, in_train_share
from basketry.functions.sizing import together
from basketry.operators.features import FEATURE_MATRIX_SQL
from basketry.operators.history import target_orders, train_lines
from basketry.schemas import (ADVANCED_COLUMNS, LABEL, MODEL_DATASET_COLUMNS,
                              MODEL_FEATURES, TEST_ID_COLUMNS)


def attach_eval_set(matrix: DataFrame, orders: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each matrix row once per target order of its user; users without one drop.

    A user with two target orders gets two copies of each row; see
    ``target_order_check`` for finding such users.
    """
    return matrix.join(together(target_orders(orders), "user_id", tasks), "user_id", "inner")


def attach_label(df: DataFrame, labels: DataFrame, tasks: int | None = None) -> DataFrame:
    """Left join ``reordered`` of the train lines on (user, product); no match gives NULL.

    A user's labels, the lines of one order as a rule, travel as one list. The join is thus by user
    alone, and ``df``, which is far wider than the labels, is not shuffled again when it lies by user.
    """
    lists = (together(labels.where(F.col("product_id").isNotNull()), "user_id", tasks)
             .groupBy("user_id").agg(F.collect_list(F.struct("product_id", LABEL)).alias("_labels")))
    own = F.filter("_labels", lambda line: line["product_id"] == F.col("product_id"))
    return (df.join(lists, "user_id", "left").select(*df.columns, F.explode_outer(own).alias("_label"))
            .select(*df.columns, F.col(f"_label.{LABEL}").alias(LABEL)))


def advanced_features(matrix: DataFrame, orders: DataFrame, lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """The 22-column labelled table: keys, 11 features, eval_set, label, 7 derived ratios.

    When ``matrix`` lies in ``tasks`` partitions by user, targets are brought to it.
    """
    tagged = attach_eval_set(matrix, orders, tasks)
    labelled = attach_label(tagged, train_lines(orders, lines, tasks), tasks)
    derived = [fn().alias(name) for name, fn in DERIVED.items()]
    out = labelled.select("*", *derived)
    return out.select(*[F.col(c) if c != LABEL else F.col(c).cast("bigint").alias(c)
                        for c in ADVANCED_COLUMNS])


def backdated_orders(orders: DataFrame) -> DataFrame:
    """``orders`` as they stood when each user's last prior order was still to come.

    That order becomes the user's ``train`` order; what follows it and any other ``train``
    order go, and so do users without a prior order. Feature tables built from the result know
    nothing that the order could not have known, and its lines are the labels.
    """
    place, prior = F.struct("order_number", "order_id"), F.col("eval_set") == "prior"
    cut = F.max(F.when(prior, place)).over(Window.partitionBy("user_id"))
    return (orders.withColumn("_place", place).withColumn("_cut", cut)
            .where((F.col("_place") <= F.col("_cut")) & ~F.col("eval_set").eqNullSafe(F.lit("train")))
            .withColumn("eval_set", F.when(F.col("_place") == F.col("_cut"), F.lit("train")).otherwise(F.col("eval_set")))
            .drop("_place", "_cut"))


def train_validation_split(df: DataFrame, weights=(SPLIT_TRAIN_SHARE, 1 - SPLIT_TRAIN_SHARE),
                           seed: int = SPLIT_SEED, method: str = "hash"
                           ) -> tuple[DataFrame, DataFrame]:
    """Split rows into (train, validation).

    ``method="hash"`` sends a row to train when the md5 of
    ``seed:user_id:product_id`` falls in the first ``weights[0]`` share, so
    the same keys always land on the same side. ``method="random"`` is
    ``DataFrame.randomSplit``; its result depends on partitioning.
    """
    share = weights[0] / float(sum(weights))
    if method == "random":
        a, b = df.randomSplit(list(weights), seed=seed)
        return a, b
    if method != "hash":
        raise ValueError(f"unknown split method {method!r}")
    cond = in_train_share(seed, share, "user_id", "product_id")
    return df.where(cond), df.where(~cond)


def split_features_label(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(features without the label, the label alone)."""
    return df.drop(LABEL), df.select(LABEL)


def model_datasets(advanced: DataFrame, seed: int = SPLIT_SEED,
                   share: float = SPLIT_TRAIN_SHARE) -> DataFrame:
    """All model rows tagged with ``dataset``: train, validation or test.

    Rows with eval_set exactly 'train' split by key hash and get their NULL
    labels filled with 0; rows with exactly 'test' keep their label; any other
    eval_set lands nowhere. One projection, no shuffle.
    """
    ev = F.col("eval_set")
    kept = advanced.where(ev.isin("train", "test"))
    dataset = (F.when(ev == F.lit("test"), F.lit("test"))
               .when(in_train_share(seed, share, "user_id", "product_id"), F.lit("train"))
               .otherwise(F.lit("validation")))
    label = (F.when(ev == F.lit("train"), F.coalesce(F.col(LABEL), F.lit(0)))
             .otherwise(F.col(LABEL)).cast("int"))
    return kept.select(dataset.alias("dataset"), "user_id", "product_id", "eval_set",
                       label.alias(LABEL), *MODEL_FEATURES).select(*MODEL_DATASET_COLUMNS)


ADVANCED_FEATURES_SQL = f"""
WITH m AS ({FEATURE_MATRIX_SQL}),
t AS (SELECT user_id, eval_set FROM user_orders WHERE eval_set IS NOT NULL AND eval_set <> 'prior'),
lab AS (SELECT o.user_id, l.product_id, CAST(l.reordered AS BIGINT) AS reordered
        FROM order_products l JOIN user_orders o ON l.order_id = o.order_id
        WHERE o.eval_set = 'train')
SELECT m.user_id, m.product_id, number_of_orders, prod_min_order_num, prod_max_order_num,
       seq_add_to_order, max_order_number, sum_days_prior, avg_days_prior,
       num_product_bought, num_distinct_product_bought, reordered_ratio, num_product_ordered,
       t.eval_set, lab.reordered,
       CAST(seq_is_two AS DOUBLE) / NULLIF(seq_is_one, 0) AS prod_reorder_probability,
       1 + CAST(sum_reordered AS DOUBLE) / NULLIF(seq_is_one, 0) AS prod_reorder_times,
       CAST(sum_reordered AS DOUBLE) / NULLIF(num_product_ordered, 0) AS prod_reorder_ratio,
       CAST(num_product_bought AS DOUBLE) / NULLIF(max_order_number, 0) AS user_average_basket,
       CAST(number_of_orders AS DOUBLE) / NULLIF(max_order_number, 0) AS up_order_rate,
       max_order_number - prod_max_order_num AS up_orders_since_last_order,
       CAST(number_of_orders AS DOUBLE)
         / NULLIF(max_order_number - prod_min_order_num + 1, 0) AS up_order_rate_since_first_order
FROM m JOIN t ON m.user_id = t.user_id
LEFT JOIN lab ON m.user_id = lab.user_id AND m.product_id = lab.product_id
"""

BACKDATED_TRAINING_SET_SQL = f"""
WITH cuts AS (SELECT user_id, max(row(order_number, order_id)) AS cut FROM main.user_orders WHERE eval_set = 'prior' GROUP BY user_id),
user_orders AS (
  SELECT o.* REPLACE (CASE WHEN row(o.order_number, o.order_id) = c.cut THEN 'train' ELSE o.eval_set END AS eval_set)
  FROM main.user_orders o JOIN cuts c ON o.user_id = c.user_id
  WHERE row(o.order_number, o.order_id) <= c.cut AND o.eval_set IS DISTINCT FROM 'train')
SELECT * FROM ({ADVANCED_FEATURES_SQL}) WHERE eval_set = 'train'
"""

_FEATURES_SQL = ", ".join(MODEL_FEATURES)

MODEL_DATASETS_SQL = f"""
WITH a AS ({ADVANCED_FEATURES_SQL})
SELECT CASE WHEN eval_set = 'test' THEN 'test'
            WHEN CAST(('0x' || substr(md5('{SPLIT_SEED}:' || user_id || ':' || product_id), 1, 8))
                      AS BIGINT) < {SPLIT_TRAIN_SHARE} * 4294967296 THEN 'train'
            ELSE 'validation' END AS dataset,
       user_id, product_id, eval_set,
       CAST(CASE WHEN eval_set = 'train' THEN coalesce(reordered, 0) ELSE reordered END AS INTEGER)
         AS reordered,
       {_FEATURES_SQL}
FROM a WHERE eval_set IN ('train', 'test')
"""
