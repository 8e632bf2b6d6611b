"""Reading the feed and catalogue tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Tabular deliveries: one row per delivered attribute line."""
    return read_table(spark, folder, "feed_lines")


def feed_json(spark: SparkSession, folder: str) -> DataFrame:
    """Raw JSON Lines deliveries: one row per received line of text."""
    return read_table(spark, folder, "feed_json")


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deliveries")


def catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalogue")


def catalogue_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalogue_updates")


def vocab_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vocab_entries")
