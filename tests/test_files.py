"""What files look like: CSV ingest, catalog publishing and the exported datasets."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from basketry.operators import datasets, features, history
from basketry.plans import feature_build
from basketry.sources import  sinks
from tests import fixtures as fx


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_write_compacted_makes_one_file(spark, scratch):
    sinks.write_compacted(spark.range(1000).repartition(7), f"{scratch}/c", files=1)
    assert len(glob.glob(f"{scratch}/c/part-*.parquet")) == 1


def _model_rows(spark):
    orders, lines, *_ = fx.frames(spark)
    hist = history.purchase_history(orders, lines)
    t = features.feature_tables(orders, hist)
    matrix = features.feature_matrix(features.pair_stats(hist), t["user_cadence"],
                                     t["user_basket"], t["product_features"],
                                     product_rows_limit=None)
    return datasets.advanced_features(matrix, orders, lines)


def read_csv_lines(folder: str) -> list[list[str]]:
    out = []
    for path in sorted(glob.glob(f"{folder}/part-*.csv")):
        with open(path, encoding="utf-8") as f:
            out += [line.rstrip("\n").split(",") for line in f if line.strip()]
    return out


def test_exports_have_no_header_label_first_and_aligned_test_ids(spark, scratch):
    rows = feature_build.build_model_datasets(_model_rows(spark), scratch, files=1)
    for name in ("train", "validation", "test", "test_id"):
        assert len(glob.glob(f"{scratch}/{name}/part-*.csv")) <= 1
    train = read_csv_lines(f"{scratch}/train") + read_csv_lines(f"{scratch}/validation")
    assert len(train) == 4 and all(len(r) == 19 for r in train)
    assert sorted(r[0] for r in train) == ["0", "0", "1", "1"]
    test = read_csv_lines(f"{scratch}/test")
    ids = read_csv_lines(f"{scratch}/test_id")
    assert len(test) == len(ids) == 2 and all(len(r) == 18 for r in test)
    assert [r[1] for r in ids] == ["2", "2"] and [r[0] for r in ids] == ["10", "40"]
    assert ids[0][3] == ""
    # The first feature of test rows is number_of_orders, aligned with test_id.
    expected = {(r["user_id"], r["product_id"]): r["number_of_orders"]
                for r in rows.where("dataset = 'test'").collect()}
    assert [int(t[0]) for t in test] == [expected[(int(i[1]), int(i[0]))] for i in ids]


def test_exports_align_across_several_files(spark, scratch):
    big = spark.range(0, 2000).select(
        (F.col("id") % 37).alias("user_id"), F.col("id").alias("product_id"),
        F.lit("test").alias("eval_set"), F.lit(None).cast("int").alias("reordered"),
        *[F.col("id").cast("double").alias(f) for f in datasets.MODEL_FEATURES])
    sinks.export_csv(big, f"{scratch}/test", datasets.MODEL_FEATURES, ["user_id", "product_id"], 4)
    sinks.export_csv(big.repartition(3), f"{scratch}/test_id", datasets.TEST_ID_COLUMNS,
                     ["user_id", "product_id"], 4)
    test_files = sorted(glob.glob(f"{scratch}/test/part-*.csv"))
    id_files = sorted(glob.glob(f"{scratch}/test_id/part-*.csv"))
    assert len(test_files) == len(id_files)
    for a, b in zip(test_files, id_files):
        ta, tb = read_csv_lines_file(a), read_csv_lines_file(b)
        assert [r[0] for r in tb] == [r[0].split(".")[0] for r in ta]


def read_csv_lines_file(path: str) -> list[list[str]]:
    with open(path, encoding="utf-8") as f:
        return [line.rstrip("\n").split(",") for line in f if line.strip()]
