"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every function here reads the tables it needs from ``<folder>/<name>.parquet``
(orders are stored as ``user_orders``), runs one operator chain and returns
the result as a DataFrame without collecting it. Jobs that write tables
write them under a fresh folder in the session's ``spark.checkpoint.dir`` and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.sizing import tasks_for
from basketry.operators import (baskets, datasets, drift, exports, features, graph, history, insights, levels,
                                models, names, quality, reports, repurchase, sequences, similarity, sketches)
from basketry.plans import data_quality, feature_build, model_jobs
from basketry.sources import catalog, landing, sinks
from basketry.sources.tables import TableFolder
from basketry.workspace import new_work_dir


def _history(t: TableFolder) -> DataFrame:
    return history.purchase_history(t.orders, t.order_products, tasks_for(t.order_products))


def purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a prior order joined with its order header."""
    return _history(TableFolder(spark, folder))


def prior_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose eval_set is exactly 'prior', all columns."""
    return history.prior_orders(TableFolder(spark, folder).orders)


def train_orders(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, order_id`` of orders whose eval_set is exactly 'train'."""
    return history.train_orders(TableFolder(spark, folder).orders)


def target_orders(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, eval_set`` of every order whose eval_set is set and not exactly 'prior'."""
    return history.target_orders(TableFolder(spark, folder).orders)


def train_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, product_id, reordered`` of every line of a train order."""
    t = TableFolder(spark, folder)
    return history.train_lines(t.orders, t.order_products)


def user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Cadence and basket features of every user with history."""
    t = TableFolder(spark, folder)
    return features.user_profile(features.user_cadence(t.orders),
                                 features.user_basket_from_pairs(features.pair_stats(_history(t))))


def user_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: last order number, sum and mean of whole-day gaps over all orders."""
    return features.user_cadence(TableFolder(spark, folder).orders)


def user_basket(spark: SparkSession, folder: str) -> DataFrame:
    """Per user with history: lines, distinct products and the reorder ratio."""
    t = TableFolder(spark, folder)
    return features.user_basket_from_pairs(features.pair_stats(_history(t)))


def user_product_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and product in history: lines, first and last order, mean cart position."""
    return features.user_product_features(_history(TableFolder(spark, folder)))


def product_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per product in history: lines, reorder flag sum, buyers and repeat buyers."""
    t = TableFolder(spark, folder)
    return features.product_features_from_pairs(features.pair_stats(_history(t)))


def purchase_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Every history line numbered by how often the user has bought the product so far."""
    return history.purchase_sequence(_history(TableFolder(spark, folder)))


def user_unique_products(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products in the history of every user with a test order."""
    t = TableFolder(spark, folder)
    return history.user_unique_products(_history(t), history.test_users(t.orders))


def _matrix(orders: DataFrame, lines: DataFrame, tasks: int) -> DataFrame:
    """The (user, product) aggregate feeds the pair features, the user roll-up and the product
    roll-up; it is stored once so the history join runs once, and the product table is broadcast
    after a row count. Parquet takes far less room than a checkpoint, and each roll-up reads only its columns."""
    spark = orders.sparkSession
    path = f"{new_work_dir(spark, 'matrix')}/{feature_build.PAIR_STATE_TABLE}"
    sinks.write_parquet(features.pair_stats(history.purchase_history(orders, lines, tasks), tasks), path)
    pairs = spark.read.parquet(path)
    return features.feature_matrix(
        pairs, features.user_cadence(orders), features.user_basket_from_pairs(pairs),
        features.product_features_from_pairs(pairs), tasks=tasks)


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The 16-column matrix without publishing the feature tables."""
    t = TableFolder(spark, folder)
    return _matrix(t.orders, t.order_products, tasks_for(t.order_products))


def advanced_features(spark: SparkSession, folder: str) -> DataFrame:
    """Matrix rows tagged with the target order, labelled, with the seven derived ratios."""
    t = TableFolder(spark, folder)
    tasks = tasks_for(t.order_products)
    return datasets.advanced_features(_matrix(t.orders, t.order_products, tasks), t.orders, t.order_products, tasks)


def backdated_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled table as it stood before each user's last prior order, stored and read back."""
    t, path = TableFolder(spark, folder), f"{new_work_dir(spark, 'backdated')}/training_set"
    orders, tasks = datasets.backdated_orders(t.orders).checkpoint(eager=True), tasks_for(t.order_products)
    labelled = datasets.advanced_features(_matrix(orders, t.order_products, tasks), orders, t.order_products, tasks)
    sinks.write_parquet(labelled.where("eval_set = 'train'"), path)
    return spark.read.parquet(path)


DATABASE = "grocery"


def _build_tables(spark: SparkSession, folder: str) -> tuple[str, dict[str, DataFrame]]:
    t = TableFolder(spark, folder)
    out = new_work_dir(spark, "features")
    stored = feature_build.build_feature_tables(t.orders, t.order_products, out, DATABASE)
    return out, stored


def build_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish history and write the four feature tables; returns the stored history."""
    _, stored = _build_tables(spark, folder)
    return stored[feature_build.HISTORY_TABLE]


def build_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Feature tables, then the published matrix read back from its stored files."""
    out, _ = _build_tables(spark, folder)
    return feature_build.build_feature_matrix(
        spark, out, DATABASE, f"{out}/{feature_build.MATRIX_TABLE}")


def build_model_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """All three stages; returns every dataset row tagged train, validation or test."""
    t, out, stored, matrix = _stored_build(spark, folder)
    advanced = datasets.advanced_features(matrix, t.orders, t.order_products)
    return feature_build.build_model_datasets(
        advanced, f"{out}/model", gate=feature_build.consistency_gate(stored, matrix))


def export_model_datasets_files(spark: SparkSession, folder: str) -> DataFrame:
    """The four exported CSV datasets, several files each, read back by field position."""
    t, out, stored, matrix = _stored_build(spark, folder)
    advanced = datasets.advanced_features(matrix, t.orders, t.order_products)
    feature_build.build_model_datasets(advanced, f"{out}/model", files=4)
    return feature_build.read_model_datasets(spark, f"{out}/model")


def _register_base_tables(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> str:
    """Register the folder's stored tables in a database of their own; returns its name."""
    locations = {t: f"{folder}/{TableFolder.ORDERS_FILE if t == 'orders' else t}.parquet" for t in tables}
    database = f"{DATABASE}_raw"
    catalog.register_tables(spark, database, locations,
                            f"{new_work_dir(spark, 'catalog')}/{database}.db")
    catalog.verify_tables(spark, database, locations)
    return database


def register_catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Register the five stored base tables as external catalog tables, count and describe them."""
    database = _register_base_tables(spark, folder, catalog.CATALOG_TABLES)
    return catalog.describe_tables(spark, database, catalog.CATALOG_TABLES)


def build_feature_tables_from_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The four feature tables built from the catalog's orders and order_products."""
    database = _register_base_tables(spark, folder, ("orders", "order_products"))
    stored = feature_build.build_feature_tables_from_catalog(spark, database, new_work_dir(spark, "features"))
    return feature_build.all_features(stored)


def user_cadence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cadence report: integer sum of raw gaps and mean gap to 2 places, sorted by user."""
    return reports.user_cadence_report(TableFolder(spark, folder).orders)


def user_basket_report(spark: SparkSession, folder: str) -> DataFrame:
    """Basket report with both parts of the reorder ratio, sorted by user."""
    return reports.user_basket_report(_history(TableFolder(spark, folder)))


def user_product_report(spark: SparkSession, folder: str) -> DataFrame:
    """User-product report under the report's names, sorted by user and product."""
    return reports.user_product_report(_history(TableFolder(spark, folder)))


def product_report(spark: SparkSession, folder: str) -> DataFrame:
    """Product report sorted by product."""
    return reports.product_report(_history(TableFolder(spark, folder)))


def product_catalog_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Every product with its aisle and department names."""
    t = TableFolder(spark, folder)
    return insights.product_catalog_enriched(t.products, t.aisles, t.departments)


def reorder_rate_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """History volume, reorders, reorder rate and line share per department."""
    t = TableFolder(spark, folder)
    return insights.reorder_rate_by_department(_history(t), t.products, t.departments)


def reorder_rate_by_aisle(spark: SparkSession, folder: str) -> DataFrame:
    """History volume, reorders, reorder rate and buyers per aisle."""
    t = TableFolder(spark, folder)
    return insights.reorder_rate_by_aisle(_history(t), t.products, t.aisles)


def top_reordered_products_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most reordered products of each department."""
    t = TableFolder(spark, folder)
    return insights.top_reordered_products_per_department(_history(t), t.products)


def order_volume_by_dow_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and ordering users per day of week and hour."""
    return insights.order_volume_by_dow_hour(TableFolder(spark, folder).orders)


def days_since_prior_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per whole-day gap since the previous order."""
    return insights.days_since_prior_histogram(TableFolder(spark, folder).orders)


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per basket size (delivered lines) over prior and train orders."""
    t = TableFolder(spark, folder)
    return insights.basket_size_distribution(t.orders, t.order_products)


def reorder_rate_by_cart_position(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder rate of history lines per cart position."""
    return insights.reorder_rate_by_cart_position(_history(TableFolder(spark, folder)))


def first_order_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty products most often in users' first orders."""
    return insights.first_order_top_products(_history(TableFolder(spark, folder)))


def order_number_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Users reaching each order number, and their share of all users."""
    return insights.order_number_retention(TableFolder(spark, folder).orders)


def reorder_rate_by_days_since_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder rate of history lines per whole-day gap of their order."""
    return insights.reorder_rate_by_days_since_prior(_history(TableFolder(spark, folder)))


def hourly_line_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines and files landed per hour of each file's first notice."""
    t = TableFolder(spark, folder)
    return insights.hourly_line_arrivals(t.order_products, t.landing_files)


def user_order_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Days since the user's first order, for every order."""
    return insights.user_order_timeline(TableFolder(spark, folder).orders)


def product_repurchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days between a user's consecutive purchases of each product."""
    t = TableFolder(spark, folder)
    return insights.product_repurchase_interval(_history(t), t.orders, tasks_for(t.order_products))


def user_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's ten most bought products."""
    return insights.user_top_products(
        features.user_product_features(_history(TableFolder(spark, folder))))


def next_basket_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well each user's most bought products predict the reorders of the train order, by list length."""
    t = TableFolder(spark, folder)
    return repurchase.next_basket_backtest(user_top_products(spark, folder), t.orders, t.order_products)


def products_due_for_reorder(spark: SparkSession, folder: str) -> DataFrame:
    """Products each user is due to buy again, by the user's own rhythm."""
    t = TableFolder(spark, folder)
    return repurchase.products_due_for_reorder(t.orders, _history(t), tasks_for(t.order_products))


def never_reordered_products(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue products never bought or never reordered."""
    t = TableFolder(spark, folder)
    return insights.never_reordered_products(t.products, _history(t))


def duplicate_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose names differ only in case and white space."""
    return insights.duplicate_product_names(TableFolder(spark, folder).products)


def train_order_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per train user, train-order lines already bought in history."""
    t = TableFolder(spark, folder)
    return insights.train_order_coverage(t.orders, t.order_products, _history(t))


def target_order_check(spark: SparkSession, folder: str) -> DataFrame:
    """Users without exactly one target order."""
    return quality.target_order_check(TableFolder(spark, folder).orders)


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Store clean orders and the quarantine; returns the stored quarantine."""
    t = TableFolder(spark, folder)
    _, bad = data_quality.route_orders(t.orders, new_work_dir(spark, "orders-check"))
    return bad


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store clean lines and the quarantine; returns the stored quarantine."""
    t = TableFolder(spark, folder)
    _, bad = data_quality.route_order_lines(t.order_products, t.orders, t.products,
                                            new_work_dir(spark, "lines-check"))
    return bad


def order_line_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines, orphans, NULL products, repeats and late lines."""
    t = TableFolder(spark, folder)
    return quality.order_line_quality_by_file(t.order_products, t.orders, t.landing_files)


def orders_split_across_files(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose lines arrived in more than one file."""
    t = TableFolder(spark, folder)
    return quality.orders_split_across_files(t.order_products, t.orders)


def dedupe_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct delivered line with its first file and copy count."""
    return quality.dedupe_order_lines(TableFolder(spark, folder).order_products)


def route_landing_events(spark: SparkSession, folder: str) -> DataFrame:
    """The table load each arrival notice starts, one row per file."""
    return landing.route_landing_events(TableFolder(spark, folder).landing_files)


def latest_file_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """Newest routed delivery of each replaced-on-arrival table."""
    return landing.latest_file_per_table(TableFolder(spark, folder).landing_files)


def reload_order_lines_from_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the loaded order lines with those of the files the landing folder holds now."""
    t = TableFolder(spark, folder)
    return catalog.publish_table(landing.present_order_lines(t.order_products, t.landing_files), DATABASE,
                                 "order_lines", f"{new_work_dir(spark, 'reload')}/order_lines")


def order_export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders each export of the order headers adds, changes or withdraws."""
    t = TableFolder(spark, folder)
    return exports.order_export_changes(t.table("order_exports"), t.table("order_export_rows"))


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and positive share of the train and validation datasets."""
    return quality.label_balance(datasets.model_datasets(advanced_features(spark, folder)))


def feature_summary_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Count, NULLs, mean, stddev, min and max of each model feature over train candidates."""
    return quality.feature_summary_statistics(advanced_features(spark, folder))


def train_test_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per model feature, how differently train and test candidates are spread."""
    return drift.train_test_feature_drift(advanced_features(spark, folder))


def _stored_build(spark: SparkSession, folder: str):
    t = TableFolder(spark, folder)
    out, stored = _build_tables(spark, folder)
    matrix = feature_build.build_feature_matrix(
        spark, out, DATABASE, f"{out}/{feature_build.MATRIX_TABLE}")
    return t, out, stored, matrix


def feature_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Invariants across the stored feature tables, matrix and split."""
    t, out, stored, matrix = _stored_build(spark, folder)
    advanced = datasets.advanced_features(matrix, t.orders, t.order_products)
    sinks.write_parquet(advanced, f"{out}/{feature_build.ADVANCED_TABLE}")
    advanced = spark.read.parquet(f"{out}/{feature_build.ADVANCED_TABLE}")
    return feature_build.consistency_checks(stored, matrix, advanced,
                                            datasets.model_datasets(advanced))


def _cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    pairs = baskets.product_pair_cooccurrence(_history(TableFolder(spark, folder)))
    return pairs.checkpoint(eager=True)


def product_pair_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs bought together in at least ten history orders, with lift."""
    return baskets.product_pair_cooccurrence(_history(TableFolder(spark, folder)))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of up to three products in at least one percent of history baskets."""
    return baskets.frequent_itemsets(_history(TableFolder(spark, folder)))


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules with confidence of at least 0.2 from the frequent itemsets."""
    sets = baskets.frequent_itemsets(_history(TableFolder(spark, folder))).checkpoint(eager=True)
    return baskets.association_rules(sets)


def product_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of products in the co-purchase graph."""
    return graph.pagerank(graph.undirected_edges(_cooccurrence(spark, folder)))


def product_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected communities of the co-purchase graph."""
    return graph.connected_components(graph.undirected_edges(_cooccurrence(spark, folder)))


def product_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of products bought together more than chance explains; each product is in one."""
    return graph.communities(graph.undirected_edges(_cooccurrence(spark, folder)))


def similar_user_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """User pairs with Jaccard similarity of bought products of at least 0.35 (exact)."""
    return similarity.similar_user_pairs(_history(TableFolder(spark, folder)))


def similar_users_minhash(spark: SparkSession, folder: str) -> DataFrame:
    """Look-alike user pairs found with banded MinHash and verified exactly."""
    return similarity.similar_users_minhash(_history(TableFolder(spark, folder)))


def approx_distinct_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per product."""
    return sketches.approx_distinct_buyers_per_product(_history(TableFolder(spark, folder)))


def approx_distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct user-product pairs in history."""
    return sketches.approx_distinct_pairs(_history(TableFolder(spark, folder)))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least one percent of history lines."""
    return sketches.approx_top_products(_history(TableFolder(spark, folder)))


def basket_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of prior basket sizes."""
    t = TableFolder(spark, folder)
    return sketches.basket_size_quantiles(t.orders, t.order_products)


def _model_rows(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    out = new_work_dir(spark, "models")
    rows = datasets.model_datasets(advanced_features(spark, folder))
    return out, model_jobs.store_rows(rows, f"{out}/model_rows")


def train_reorder_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the train dataset; validation rows with their scores (model and AUC stored)."""
    out, rows = _model_rows(spark, folder)
    _, scored, _ = model_jobs.train_and_validate(rows, out)
    return scored


def score_test_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Test candidates scored by the reorder classifier."""
    out, rows = _model_rows(spark, folder)
    model, _, _ = model_jobs.train_and_validate(rows, out)
    return model_jobs.score_test(model, rows, out)


def recommend_next_basket(spark: SparkSession, folder: str) -> DataFrame:
    """Each test user's predicted reorders at the F1-best score cut."""
    out, rows = _model_rows(spark, folder)
    return model_jobs.recommend(rows, out)


def als_product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unseen products per user from implicit ALS on purchase counts."""
    pairs = features.user_product_features(_history(TableFolder(spark, folder)))
    counts = pairs.select("user_id", "product_id", "number_of_orders")
    return models.als_recommendations(model_jobs.store_rows(counts, f"{new_work_dir(spark, 'purchases')}/counts"))


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """K-means behaviour segments of users with history."""
    t = TableFolder(spark, folder)
    users = features.user_profile(features.user_cadence(t.orders),
                                  features.user_basket_from_pairs(features.pair_stats(_history(t))))
    return models.user_segments(users.checkpoint(eager=True))


def random_train_validation_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train candidates split 80/20 by seeded randomSplit."""
    rows = datasets.model_datasets(advanced_features(spark, folder))
    train = rows.where("eval_set = 'train'").drop("dataset").checkpoint(eager=True)
    return models.random_split(train).select(*rows.columns)


def order_versions_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """For each order's lines in a delivery file, the order header in force when the file landed."""
    t = TableFolder(spark, folder)
    return exports.order_versions_in_force(t.order_products, t.landing_files, t.table("order_exports"), t.table("order_export_rows"))


def reordered_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose reordered flag contradicts what the user bought before."""
    t = TableFolder(spark, folder)
    return quality.reordered_flag_audit(t.orders, t.order_products)


def repurchase_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, how long purchases stay without the next one, users who have not returned included."""
    t = TableFolder(spark, folder)
    return repurchase.repurchase_survival_curve(t.orders, _history(t), tasks_for(t.order_products))


def sales_by_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, orders and buyers by department and aisle, weekday and hour, with all subtotals."""
    t = TableFolder(spark, folder)
    return levels.sales_by_all_levels(_history(t), t.products, 8 + t.order_products.count() // 250_000)


def product_purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of two or three products that at least one in twenty users buys in later and later orders."""
    return sequences.product_purchase_sequences(_history(TableFolder(spark, folder)))


def similar_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products whose names are at most two edits apart: likely double entries."""
    return names.similar_product_names(TableFolder(spark, folder).products)
