"""Readers for the stored tables: readings, stations and extract lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_lines")
