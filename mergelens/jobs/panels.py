"""Precompute all panel data for one dashboard view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mergelens.jobs.marts import read_exported_marts
from mergelens.operators import dashboard
from mergelens.sources.tables import replace_tables


def refresh_dashboard(
    spark: SparkSession,
    export_dir: str,
    panels_dir: str,
    repositories: Sequence[str] | None = None,
    cap_hours: float = dashboard.DEFAULT_CAP_HOURS,
) -> dict[str, DataFrame]:
    """Write the headline metrics and each panel's data to ``panels_dir`` and return them.

    Reads only the exported marts, so it can run while the warehouse is busy or unavailable. Options
    for the two filter controls cover all repositories; all other data is filtered to ``repositories``.
    """
    all_marts = read_exported_marts(spark, export_dir)
    filtered_marts = all_marts.restricted_to(repositories)
    view = dashboard.create_all_repositories_view(spark, cap_hours)
    panels = {
        "available_repositories": dashboard.available_repositories(all_marts),
        "cycle_cap_bounds": dashboard.cycle_cap_bounds(all_marts),
        "headline_figures": dashboard.headline_figures(filtered_marts, cap_hours),
        "cycle_time_points": dashboard.cycle_time_points(filtered_marts, view).drop(
            "view_id"
        ),
        "cycle_time_box": dashboard.cycle_time_box(filtered_marts, cap_hours),
        "pareto_curve": dashboard.pareto_curve(filtered_marts, cap_hours),
        "pareto_threshold": dashboard.pareto_threshold(filtered_marts, cap_hours),
        "weekday_intake": dashboard.weekday_intake(filtered_marts),
        "audit_records": dashboard.audit_records(filtered_marts, view).drop("view_id"),
    }
    return replace_tables(panels_dir, panels)
