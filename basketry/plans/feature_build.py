"""The stored, end-to-end feature and dataset jobs.

Each stage writes its outputs once and the next stage reads them back, so a
lost executor or a failed later stage never forces recomputing an earlier
one, and every table that feeds several outputs is computed once:

1. ``build_feature_tables``: history published to the catalog, then the pair
   aggregate and the four feature tables from the stored history.
2. ``build_feature_matrix``: the four stored tables joined into the matrix,
   published to the catalog.
3. ``build_model_datasets``: the labelled table stored, then train,
   validation, test and test-id CSV files exported from it.

``raw_csv_to_model_datasets`` runs ingest, catalog registration and all
three stages, with the consistency checks as a gate before export;
``refresh_features`` folds newly delivered lines into stored pair state
instead of rebuilding from all history.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.sizing import tasks_for
from basketry.operators import datasets, features, history, quality
from basketry.schemas import LABEL, MODEL_FEATURES, TEST_ID_COLUMNS
from basketry.sources import catalog, csv_ingest, sinks
from basketry.sources.tables import scan_table

FEATURE_TABLES = ("user_cadence", "user_basket", "user_product_features", "product_features")
HISTORY_TABLE = "order_products_prior"
MATRIX_TABLE = "features_aggregation"
ADVANCED_TABLE = "data_features_advanced"
PAIR_STATE_TABLE = "pair_stats"


def build_feature_tables(orders: DataFrame, lines: DataFrame, out: str,
                         database: str) -> dict[str, DataFrame]:
    """Publish history and write the pair state and four feature tables under ``out``.

    History is written once, through the catalog sink, and read back; the
    (user, product) state is aggregated once from it and stored; the user
    and product tables roll up from that state. Returns every stored table,
    read back, keyed by name (history under ``order_products_prior``).
    """
    spark, tasks = orders.sparkSession, tasks_for(lines)
    hist = catalog.publish_table(history.purchase_history(orders, lines, tasks), database,
                                 HISTORY_TABLE, f"{out}/{HISTORY_TABLE}")
    sinks.write_parquet(features.pair_stats(hist, tasks), f"{out}/{PAIR_STATE_TABLE}")
    return _write_features(spark, orders, spark.read.parquet(f"{out}/{PAIR_STATE_TABLE}"), out,
                           extra={HISTORY_TABLE: hist})


def _write_features(spark: SparkSession, orders: DataFrame, pairs: DataFrame, out: str,
                    extra: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    tables = {
        "user_cadence": features.user_cadence(orders),
        "user_basket": features.user_basket_from_pairs(pairs),
        "user_product_features": pairs.select(
            "user_id", "product_id", "number_of_orders", "prod_min_order_num",
            "prod_max_order_num", "seq_add_to_order"),
        "product_features": features.product_features_from_pairs(pairs),
    }
    stored = dict(extra or {})
    stored[PAIR_STATE_TABLE] = pairs
    for name, df in tables.items():
        sinks.write_parquet(df, f"{out}/{name}")
        stored[name] = spark.read.parquet(f"{out}/{name}")
    return stored


def build_feature_tables_from_catalog(spark: SparkSession, database: str,
                                      out: str) -> dict[str, DataFrame]:
    """``build_feature_tables`` over the catalog tables ``orders`` and ``order_products``."""
    return build_feature_tables(scan_table(spark, database, "orders"),
                                scan_table(spark, database, "order_products"), out, database)


def build_feature_matrix(spark: SparkSession, features_dir: str, database: str, out: str,
                         files: int | None = None,
                         product_rows_limit: int = 1_000_000) -> DataFrame:
    """Join the four stored feature tables and publish the matrix at ``out``.

    The stored product table is counted (cheap on Parquet) and broadcast when
    it holds at most ``product_rows_limit`` rows. ``files`` compacts the
    output; ``None`` keeps one file per join partition.
    """
    read = {n: spark.read.parquet(f"{features_dir}/{n}") for n in FEATURE_TABLES}
    matrix = features.feature_matrix(read["user_product_features"], read["user_cadence"],
                                     read["user_basket"], read["product_features"],
                                     product_rows_limit=product_rows_limit,
                                     tasks=tasks_for(read["user_product_features"]))
    if files is not None:
        matrix = matrix.repartition(files)
    return catalog.publish_table(matrix, database, MATRIX_TABLE, out)


def build_model_datasets(advanced: DataFrame, out: str, files: int = 1,
                         gate: Callable[[DataFrame, DataFrame], None] | None = None) -> DataFrame:
    """Store the labelled table, then export the four CSV datasets under ``out``.

    * ``train/``, ``validation/``: label first, then the 18 features;
    * ``test/``: the 18 features; ``test_id/``: product_id, user_id,
      eval_set, reordered; both sorted by user and product and partitioned
      the same way, so they align row by row, file by file.

    ``gate(advanced, datasets)`` runs before any export and should raise to
    block it. Returns all dataset rows tagged with ``dataset``.
    """
    spark = advanced.sparkSession
    sinks.write_compacted(advanced, f"{out}/{ADVANCED_TABLE}", files=None)
    stored = spark.read.parquet(f"{out}/{ADVANCED_TABLE}")
    rows = datasets.model_datasets(stored)
    if gate is not None:
        gate(stored, rows)
    keys = ["user_id", "product_id"]
    labelled = [LABEL] + MODEL_FEATURES
    for name in ("train", "validation"):
        sinks.export_csv(rows.where(F.col("dataset") == name), f"{out}/{name}",
                         labelled, keys, files)
    test = rows.where(F.col("dataset") == "test")
    sinks.export_csv(test, f"{out}/test", MODEL_FEATURES, keys, files)
    sinks.export_csv(test, f"{out}/test_id", TEST_ID_COLUMNS, keys, files)
    return rows


def _csv_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a headerless CSV export with the number of their file and line."""
    rows = spark.read.schema(schema).csv(path).select(
        "*", F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).alias("_file"),
        F.col("_metadata.file_block_start").alias("_from"), F.monotonically_increasing_id().alias("_id"))
    line = F.row_number().over(Window.partitionBy("_file").orderBy("_from", "_id"))
    return rows.withColumn("_line", line).drop("_from", "_id")


def read_model_datasets(spark: SparkSession, out: str) -> DataFrame:
    """The four CSV datasets that ``build_model_datasets`` exported, read back by field position.

    One row per line of ``train``, ``validation`` and ``test``; a test row takes its ids from the
    ``test_id`` line in the same place. Raises when these two differ in length.
    """
    kinds = spark.read.parquet(f"{out}/{ADVANCED_TABLE}").schema
    of = lambda names: T.StructType([T.StructField(n, kinds[n].dataType) for n in names])
    ids, test = (_csv_lines(spark, f"{out}/{name}", of(columns)) for name, columns in
                 (("test_id", TEST_ID_COLUMNS), ("test", MODEL_FEATURES)))
    aligned = test.join(ids, ["_file", "_line"])
    lines = [df.count() for df in (test, ids, aligned)]
    if len(set(lines)) > 1:
        raise ValueError(f"test holds {lines[0]} lines, test_id {lines[1]}, of which {lines[2]} lie in the same place")
    parts = [spark.read.schema(of([LABEL, *MODEL_FEATURES])).csv(f"{out}/{name}").withColumn("dataset", F.lit(name))
             for name in ("train", "validation")]
    rows = (parts[0].unionByName(parts[1])
            .unionByName(aligned.drop("_file", "_line").withColumn("dataset", F.lit("test")), allowMissingColumns=True))
    return rows.select("dataset", "user_id", "product_id", "eval_set", LABEL, *MODEL_FEATURES)


def consistency_checks(stored: Mapping[str, DataFrame], matrix: DataFrame,
                       advanced: DataFrame, rows: DataFrame) -> DataFrame:
    """The invariants of ``quality.feature_consistency_check`` over one build's stored tables."""
    hist = stored[HISTORY_TABLE]
    return quality.feature_consistency_check(
        hist, stored["user_basket"], stored["user_product_features"],
        stored["product_features"], history.purchase_sequence(hist), matrix, rows, advanced)


def consistency_gate(stored: Mapping[str, DataFrame],
                     matrix: DataFrame) -> Callable[[DataFrame, DataFrame], None]:
    """A ``gate`` for ``build_model_datasets`` that raises when any invariant fails."""
    def gate(advanced: DataFrame, rows: DataFrame) -> None:
        quality.require_checks(consistency_checks(stored, matrix, advanced, rows))
    return gate


def raw_csv_to_model_datasets(spark: SparkSession, csv_root: str, out: str, database: str,
                              files: int = 1) -> DataFrame:
    """Raw deliveries under ``csv_root/<table>/`` to the four model datasets under ``out``.

    Ingests the five tables to ``out/data_parquet/<table>``, registers them in
    ``database``, builds features, matrix and datasets. Every write replaces
    its destination, so a rerun over the same files stores one copy of each
    table and gives the same rows.
    """
    locations = {}
    for table, ingest in csv_ingest.INGESTERS.items():
        dst = f"{out}/data_parquet/{table}"
        ingest(spark, f"{csv_root}/{table}", dst)
        locations[table] = dst
    catalog.register_tables(spark, database, locations, f"{out}/{database}.db")
    stored = build_feature_tables_from_catalog(spark, database, f"{out}/features")
    matrix = build_feature_matrix(spark, f"{out}/features", database,
                                  f"{out}/features/{MATRIX_TABLE}")
    advanced = datasets.advanced_features(matrix, spark.table(f"`{database}`.`orders`"),
                                          spark.table(f"`{database}`.`order_products`"))
    return build_model_datasets(advanced, f"{out}/model", files=files,
                                gate=consistency_gate(stored, matrix))


def refresh_features(orders: DataFrame, new_lines: DataFrame, out: str, database: str,
                     previous_state: DataFrame | None = None) -> dict[str, DataFrame]:
    """Fold newly delivered lines into the stored pair state and rewrite the feature tables.

    ``previous_state`` is the ``pair_stats`` table of the last refresh (None
    for the first). Only the new lines are joined and aggregated; the merge
    with the old state is one aggregate over pairs. The new state, the four
    feature tables and the matrix are written under ``out`` (use a new folder
    per refresh) and equal a full rebuild over all lines so far. Orders must
    be complete: a user's cadence covers all their orders.
    """
    spark = orders.sparkSession
    tasks = tasks_for(new_lines)
    delta = features.pair_stats(history.purchase_history(orders, new_lines, tasks), tasks)
    state = delta if previous_state is None else features.merge_pair_stats(previous_state, delta)
    sinks.write_parquet(state, f"{out}/{PAIR_STATE_TABLE}")
    stored = _write_features(spark, orders, spark.read.parquet(f"{out}/{PAIR_STATE_TABLE}"), out)
    stored[MATRIX_TABLE] = build_feature_matrix(spark, out, database, f"{out}/{MATRIX_TABLE}")
    return stored


#: The four stored feature tables side by side, under the names their reports use.
REPORT_NAMES = {"user_cadence": "user_features_1", "user_basket": "user_features_2",
                "user_product_features": "up_features", "product_features": "prd_features"}
_FEATURE_SQL = {"user_cadence": features.USER_CADENCE_SQL, "user_basket": features.USER_BASKET_SQL,
                "user_product_features": features.USER_PRODUCT_FEATURES_SQL, "product_features": features.PRODUCT_FEATURES_SQL}
STORED_FEATURES = ["user_id", "product_id", "max_order_number", "sum_days_prior", "avg_days_prior", "num_product_bought",
                   "num_distinct_product_bought", "reordered_ratio", "number_of_orders", "prod_min_order_num", "prod_max_order_num",
                   "seq_add_to_order", "num_product_ordered", "sum_reordered", "seq_is_one", "seq_is_two"]
ALL_FEATURES_SQL = f"SELECT table_name, {', '.join(STORED_FEATURES)} FROM (" + " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS table_name, * FROM ({_FEATURE_SQL[table]})" for table, name in REPORT_NAMES.items()) + ")"
EXPORTED_DATASETS_SQL = f"""
SELECT dataset, CASE WHEN dataset = 'test' THEN user_id END AS user_id, CASE WHEN dataset = 'test' THEN product_id END AS product_id,
       CASE WHEN dataset = 'test' THEN eval_set END AS eval_set, {LABEL}, {', '.join(MODEL_FEATURES)}
FROM ({datasets.MODEL_DATASETS_SQL})
"""


def all_features(stored: Mapping[str, DataFrame]) -> DataFrame:
    """The four stored feature tables in one frame, ``table_name`` telling them apart; absent columns are NULL."""
    parts = [stored[table].withColumn("table_name", F.lit(name)) for table, name in REPORT_NAMES.items()]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    return whole.select("table_name", *STORED_FEATURES)
