"""SQL stating the result of each job, over the tables registered as views under their own names.

Each file states in plain SQL what one job returns; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Job name -> SQL file stating its result.
JOB_SQL = {
    "latest_order_lines": "latest_line_per_item.sql",
    "file_load_log": "landing_checks.sql",
    "late_arrivals": "late_landed_lines.sql",
    "parse_timestamps": "parsed_line_dates.sql",
    "customer_dimension": "customers_from_first_lines.sql",
    "product_dimension": "products_from_first_lines.sql",
    "distinct_locations": "distinct_geographies.sql",
    "location_dimension": "geographies_numbered_by_first_line.sql",
    "location_lookup": "line_location_ids.sql",
    "new_locations": "unstored_geographies.sql",
    "primary_key_violations": "load_key_violations.sql",
    "foreign_key_orphans": "orphan_references.sql",
    "dimension_conflicts": "conflicting_attributes.sql",
    "delivery_view": "completed_deliveries.sql",
    "cached_delivery_view": "completed_deliveries.sql",
    "default_markets": "first_three_markets.sql",
    "filter_options": "dashboard_filter_options.sql",
    "delivery_report": "default_selection_kpis.sql",
    "mode_days_long": "default_selection_mode_days_long.sql",
    "late_by_region": "default_selection_late_regions.sql",
    "market_region_rollup": "default_selection_sales_risk_rollup.sql",
    "kpi_grid_by_market_mode": "kpis_per_market_and_mode.sql",
    "filter_completed": "completed_items_exact_status.sql",
    "analysis_view": "facts_with_location_and_product.sql",
    "scoring_view": "facts_with_optional_attributes.sql",
    "drop_helper_columns": "stored_facts.sql",
    "fill_unknown": "text_features_filled.sql",
    "fill_mean": "scheduled_days_filled_with_mean.sql",
    "fill_label": "training_label.sql",
    "category_codes": "analysis_codes.sql",
    "label_encode": "scoring_codes.sql",
    "correlation_matrix": "analysis_correlations.sql",
    "train_test_split": "seeded_split.sql",
    "balanced_class_weights": "balanced_label_weights.sql",
    "classification_report": "short_schedule_rule_report.sql",
    "ingest_row_count": "raw_line_count.sql",
    "warehouse_scan": "stored_customers.sql",
    "scenario_params": "shipping_mode_scenarios.sql",
    "create_star_tables": "star_table_columns.sql",
    "etl_star_schema": "first_landing_facts.sql",
    "etl_incremental_upsert": "merged_fact_table.sql",
    "warehouse_append": "first_landing_append_counts.sql",
    "csv_export": "exported_table_sizes.sql",
    "customer_history": "customer_attribute_periods.sql",
    "repeat_customers": "orders_per_customer.sql",
    "retention_report": "customers_returning_by_month.sql",
    "region_lateness_trend": "region_late_share_by_month.sql",
    "delivery_cube": "delivery_sums.sql",
}

# Jobs that return some columns of another job's single-row result.
PROJECTED = {
    "kpi_total_orders": ("delivery_report", "total_orders"),
    "kpi_late_orders": ("delivery_report", "late_orders"),
    "kpi_on_time_rate": ("delivery_report", "on_time_rate, vs_target"),
    "kpi_avg_sales": ("delivery_report", "avg_sales"),
}


def sql_for(job: str) -> str:
    if job in PROJECTED:
        base, columns = PROJECTED[job]
        return f"SELECT {columns} FROM (\n{sql_for(base)}\n)"
    return (_HERE / JOB_SQL[job]).read_text()


def statements() -> dict[str, str]:
    """Job name -> SQL stating its result, for every job whose result SQL can state."""
    return {job: sql_for(job) for job in [*JOB_SQL, *PROJECTED]}
