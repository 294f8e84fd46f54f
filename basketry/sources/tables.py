"""Reading stored tables: Parquet by path, by folder of tables, or by catalog name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a table registered in the session catalog."""
    return spark.table(f"{database}.{name}")


class TableFolder:
    """The raw tables of one delivery folder, read lazily by name.

    ``orders`` is stored as ``user_orders``; every other table keeps its name.
    """

    ORDERS_FILE = "user_orders"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def orders(self) -> DataFrame:
        return self.table(self.ORDERS_FILE)

    @property
    def order_products(self) -> DataFrame:
        return self.table("order_products")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def aisles(self) -> DataFrame:
        return self.table("aisles")

    @property
    def departments(self) -> DataFrame:
        return self.table("departments")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")
