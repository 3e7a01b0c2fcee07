"""Readers for the Parquet tables a job receives.

Every reader returns a lazy DataFrame; Catalyst prunes columns and pushes
filters into the Parquet scan, so callers select only what they use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clickcast.schema import Roles, default_roles, roles_from_table


class Tables:
    """The tables of one data folder: ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def impressions(self) -> DataFrame:
        """Labeled impressions: id, click and 22 attributes."""
        return self.read("ad_impressions")

    @property
    def requests(self) -> DataFrame:
        """Unlabeled impressions (scoring rows): the same without click."""
        return self.read("ad_requests")

    @property
    def outcomes(self) -> DataFrame:
        """Outcome reports for requests: id, click, reported_at, feed."""
        return self.read("late_outcomes")

    @property
    def csv_lines(self) -> DataFrame:
        return self.read("csv_lines")

    @property
    def search_grid(self) -> DataFrame:
        return self.read("search_grid")

    @property
    def events(self) -> DataFrame:
        return self.read("events")

    @cached_property
    def roles(self) -> Roles:
        try:
            return roles_from_table(self.read("column_roles"))
        except Exception as exc:  # a folder without a roles table uses the fixed schema
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return default_roles()
            raise
