"""Reading the input tables of a disclosure batch.

A batch folder holds one Parquet dataset per table:

* ``sheet_cells`` - one row per non-absent cell of every sheet of every workbook;
* ``release_manifest`` - one row per delivered file with its review year and unit;
* ``published_budgets`` / ``published_payees`` - the newer, already relational release;
* ``ministries``, ``ministry_aliases``, ``spelling_repairs``, ``column_aliases`` - lookups.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

CELL_COLUMNS = ["review_year", "file", "sheet", "row", "position", "header", "value", "modified_at"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a dataset folder)."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


class Batch:
    """Lazily opened input tables of one batch folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def cells(self) -> DataFrame:
        return self.table("sheet_cells").select(*CELL_COLUMNS)

    @cached_property
    def manifest(self) -> DataFrame:
        return self.table("release_manifest")

    @cached_property
    def ministries(self) -> DataFrame:
        return self.table("ministries")

    @cached_property
    def ministry_aliases(self) -> DataFrame:
        return self.table("ministry_aliases")

    @cached_property
    def spelling_repairs(self) -> DataFrame:
        return self.table("spelling_repairs")

    @cached_property
    def column_aliases(self) -> DataFrame:
        return self.table("column_aliases")

    @cached_property
    def published_budgets(self) -> DataFrame:
        return self.table("published_budgets")

    @cached_property
    def tracked_projects(self) -> DataFrame:
        return self.table("tracked_projects")

    @cached_property
    def published_payees(self) -> DataFrame:
        return self.table("published_payees")


def read_sheets(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Sheets exported as UTF-8 CSV (byte-order mark, header row, quoted multi-line cells).

    Every column is read as a string.  Call once per layout: one read over files
    with different headers would bind their columns by position.
    """
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("encoding", "UTF-8").option("inferSchema", False).csv(paths))
    # The byte-order mark survives in the first header name; drop it.
    return df.toDF(*[c.lstrip("﻿") for c in df.columns])
