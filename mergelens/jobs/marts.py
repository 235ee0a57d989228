"""Build, export and report on the stored star schema."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from mergelens.jobs.stage import staging_table
from mergelens.operators import reports
from mergelens.operators.star import MART_COLUMNS, StarSchema, row_counts
from mergelens.session import run_concurrently
from mergelens.sources.exports import describe_export, read_export, write_export
from mergelens.sources.tables import Table, replace_tables


def read_stored_marts(spark: SparkSession, warehouse_dir: str) -> StarSchema:
    """Read the current marts from the warehouse."""
    return StarSchema(
        *(Table(spark, warehouse_dir, name).read() for name in MART_COLUMNS)
    )


def read_exported_marts(spark: SparkSession, export_dir: str) -> StarSchema:
    """Read the most recently exported marts."""
    return StarSchema(*(read_export(spark, export_dir, name) for name in MART_COLUMNS))


def build_star_schema(registry: DataFrame, warehouse_dir: str) -> DataFrame:
    """Rebuild the three marts from the staging table and return the written row counts."""
    staged = staging_table(registry.sparkSession, warehouse_dir).read()
    return row_counts(
        replace_tables(warehouse_dir, StarSchema.build(staged, registry).tables())
    )


def export_marts(spark: SparkSession, warehouse_dir: str, export_dir: str) -> DataFrame:
    """Export the stored marts as Snappy Parquet and return each export's row count and size."""
    marts = run_concurrently(
        spark, lambda name: Table(spark, warehouse_dir, name).read(), MART_COLUMNS
    )
    write_export(
        {name: df.select(*MART_COLUMNS[name]) for name, df in zip(MART_COLUMNS, marts)},
        export_dir,
    )
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, partial(describe_export, spark, export_dir), MART_COLUMNS
        ),
    )


def run_reports(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """Compute the three reports from the stored marts, write them to the warehouse and return them."""
    report_tables = replace_tables(
        warehouse_dir,
        reports.build_standard_reports(read_stored_marts(spark, warehouse_dir)),
    )
    return {
        **report_tables,
        "weekday_velocity": reports.sort_by_weekday(report_tables["weekday_velocity"]),
    }
