"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Each file is named for what it computes and reads the stored tables as views named after
them.  Tests run these statements and compare their rows with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

# Query name -> file holding its reference SQL.
QUERY_FILES = {
    "curate_points": "curated_points.sql",
    "exclude_values": "rows_outside_exclusion_rule.sql",
    "point_quality_report": "coordinate_quality_counts.sql",
    "duplicate_points_report": "repeated_and_corrected_rows.sql",
    "coordinate_summary": "clean_coordinate_summary.sql",
    "cluster_centers": "current_model_centres.sql",
    "cube_side": "cube_side_from_reach.sql",
    "silhouette_score": "pairwise_silhouette.sql",
    "scan_lines": "latest_delivery_lines.sql",
    "ingest_point_lines": "accepted_upload_lines.sql",
    "merge_point_changes": "merged_point_versions.sql",
    "vector_quality_report": "vector_row_classes.sql",
    "select_axes": "clean_vector_axes.sql",
    "stream_curate_points": "curated_points.sql",
    "stream_ingest_point_lines": "accepted_upload_lines.sql",
    "ingest_point_lines_restart": "accepted_upload_lines.sql",
    "stream_merge_point_changes": "merged_point_versions.sql",
    "stream_axis_bounds": "valid_row_axis_bounds.sql",
    "withdraw_batches": "changes_by_withdrawn_batches.sql",
}


def read_sql(file_name: str) -> str:
    """Text of one reference SQL file."""
    return resources.files(__package__).joinpath(file_name).read_text()


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for the files that exist."""
    out = {}
    for name, file_name in QUERY_FILES.items():
        path = resources.files(__package__).joinpath(file_name)
        if path.is_file():
            out[name] = path.read_text()
    return out
