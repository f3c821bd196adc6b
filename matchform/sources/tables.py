"""Access to the raw tables: ``<root>/<name>.parquet`` per table.

The reader projects nothing itself; Catalyst prunes columns and pushes
filters into the Parquet scan from whatever the job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("page_archive", "team_matches", "fixtures", "player_seasons", "appearances")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """The five raw tables of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def page_archive(self) -> DataFrame:
        return self.read("page_archive")

    def team_matches(self) -> DataFrame:
        return self.read("team_matches")

    def fixtures(self) -> DataFrame:
        return self.read("fixtures")

    def player_seasons(self) -> DataFrame:
        return self.read("player_seasons")

    def appearances(self) -> DataFrame:
        return self.read("appearances")
