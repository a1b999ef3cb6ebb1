"""Runnable jobs: each takes a session and the folder holding the tables and returns a DataFrame.

The folder holds ``order_lines`` (raw landed lines) and the stored warehouse tables
``fact_orders``, ``dim_customers``, ``dim_products`` and ``dim_location`` as Parquet.
Jobs that write (loads, exports) write below the session's shared checkpoint folder, never
into the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.operators import customers, features, integrity, landings, metrics, model, ordering, star, views
from freightline.plans import analysis, etl, late_scorer, refresh, scoring
from freightline.plans import delivery_cube as cube
from freightline.plans.dashboard import DeliveryDashboard
from freightline.schemas import CUSTOMER_ATTRIBUTES, LINE_KEY, ORDER_LINES, PRODUCT_ATTRIBUTES
from freightline.session import new_run_dir, shared_dir, stage
from freightline.sources import csv as csv_source
from freightline.sources import export, tables
from freightline.sources.published import PublishedWarehouse
from freightline.sources.warehouse import Warehouse

# Parameter values of the dashboard filter jobs.
SAMPLE_MARKETS = ("Europe", "Asia Pacific")
SAMPLE_MODE = "First Class"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.order_lines(spark, data_dir)


def _facts(spark, data_dir):
    return tables.fact_orders(spark, data_dir)


def _locations(spark, data_dir):
    return tables.dim_location(spark, data_dir)


def _products(spark, data_dir):
    return tables.dim_products(spark, data_dir)


def _delivery_view(spark, data_dir) -> DataFrame:
    return views.delivery_view(_facts(spark, data_dir), _locations(spark, data_dir))


def _dashboard_rows(spark, data_dir, markets=None, mode=views.ALL_MODES) -> DataFrame:
    return views.filter_shipping_mode(views.select_markets(_delivery_view(spark, data_dir), markets), mode)


def _analysis_view(spark, data_dir) -> DataFrame:
    return views.analysis_view(_facts(spark, data_dir), _locations(spark, data_dir), _products(spark, data_dir))


def _scoring_view(spark, data_dir) -> DataFrame:
    return views.scoring_view(_facts(spark, data_dir), _locations(spark, data_dir), _products(spark, data_dir))


# --- raw lines ---------------------------------------------------------------------------


def ingest_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of raw lines read, repeats included; the count is also logged."""
    return export.logged_row_count(_lines(spark, data_dir))


def latest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole latest line of each order item (landing, then source file, then line number)."""
    return ordering.latest_lines(_lines(spark, data_dir), [f.name for f in ORDER_LINES.fields])


def file_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing: lines, distinct lines, repeated items, missing dates, odd statuses, stored items."""
    return landings.file_load_log(_lines(spark, data_dir), _facts(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that landed more than seven days after their order date."""
    return landings.late_arrivals(_lines(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and shipping dates of each distinct line, parsed from M/d/yyyy H:mm."""
    return landings.parse_line_dates(_lines(spark, data_dir))


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.customer_dimension(_lines(spark, data_dir))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.product_dimension(_lines(spark, data_dir))


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.distinct_locations(_lines(spark, data_dir))


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.location_dimension(_lines(spark, data_dir))


def location_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line with the id of its geography in the location dimension."""
    lines = _lines(spark, data_dir)
    locations = star.location_dimension(lines)
    distinct = ordering.distinct_lines(lines.select(*LINE_KEY, "order_item_id", *star.GEOGRAPHY))
    return star.attach_location_ids(distinct, locations).select(*LINE_KEY, "order_item_id", "location_id")


def fact_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line as a fact row, repeats included."""
    lines = _lines(spark, data_dir)
    return star.fact_projection(lines, star.location_dimension(lines))


def new_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geographies on the lines that the stored location dimension lacks, with new ids."""
    stored = _locations(spark, data_dir)
    next_id = (stored.agg(F.max("location_id")).first()[0] or 0) + 1
    return star.new_locations(_lines(spark, data_dir), stored, next_id)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of a load of all lines that repeat in it or are already stored."""
    return integrity.key_violations(
        _lines(spark, data_dir),
        {
            "dim_customers": (tables.dim_customers(spark, data_dir), "customer_id"),
            "dim_products": (_products(spark, data_dir), "product_card_id"),
            "fact_orders": (_facts(spark, data_dir), "order_item_id"),
        },
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts whose customer, product or location has no dimension row."""
    return integrity.foreign_key_orphans(
        _facts(spark, data_dir),
        {
            "customer_id": (tables.dim_customers(spark, data_dir), "customer_id"),
            "product_card_id": (_products(spark, data_dir), "product_card_id"),
            "location_id": (_locations(spark, data_dir), "location_id"),
        },
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and products whose attributes differ between lines."""
    lines = _lines(spark, data_dir)
    return integrity.attribute_conflicts(lines, "customer_id", list(CUSTOMER_ATTRIBUTES), "customer").unionByName(
        integrity.attribute_conflicts(lines, "product_card_id", list(PRODUCT_ATTRIBUTES), "product")
    )


# --- views and filters -------------------------------------------------------------------


def delivery_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivery_view(spark, data_dir)


def analysis_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analysis_view(spark, data_dir)


def scoring_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scoring_view(spark, data_dir)


def filter_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.filter_completed(_facts(spark, data_dir))


def filter_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.filter_markets(_delivery_view(spark, data_dir), SAMPLE_MARKETS)


def filter_shipping_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.filter_shipping_mode(_delivery_view(spark, data_dir), SAMPLE_MODE)


def filter_late(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.filter_late(_delivery_view(spark, data_dir))


def drop_helper_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.drop_helper_columns(_scoring_view(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The five analysis-view rows with the smallest order_item_id (a top-k, not a sort)."""
    return _analysis_view(spark, data_dir).orderBy("order_item_id").limit(n)


# One dashboard per application and data folder, so that its view is reused between calls.
_DASHBOARDS: dict[tuple[str, str], DeliveryDashboard] = {}


def _dashboard(spark: SparkSession, data_dir: str) -> DeliveryDashboard:
    key = spark.sparkContext.applicationId, data_dir
    if key not in _DASHBOARDS:
        _DASHBOARDS[key] = DeliveryDashboard(lambda: _facts(spark, data_dir), lambda: _locations(spark, data_dir))
    return _DASHBOARDS[key]


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the dashboard lets a user choose, from the tables as they are now."""
    return views.filter_options(_delivery_view(spark, data_dir))


def default_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.default_markets(_delivery_view(spark, data_dir))


# --- dashboard figures -------------------------------------------------------------------


def kpi_total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.kpis(_dashboard_rows(spark, data_dir)).select("total_orders")


def kpi_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.kpis(_dashboard_rows(spark, data_dir)).select("late_orders")


def kpi_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.kpis(_dashboard_rows(spark, data_dir)).select("on_time_rate", "vs_target")


def kpi_avg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.kpis(_dashboard_rows(spark, data_dir)).select("avg_sales")


def mode_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.mode_days(_dashboard_rows(spark, data_dir))


def mode_days_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.mode_days_long(metrics.mode_days(_dashboard_rows(spark, data_dir)))


def late_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.late_by_region(_dashboard_rows(spark, data_dir))


def top_late_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_late_regions(metrics.late_by_region(_dashboard_rows(spark, data_dir)))


def market_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.market_region_rollup(_dashboard_rows(spark, data_dir))


def kpi_grid_by_market_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.kpi_grid(_delivery_view(spark, data_dir))


def cached_delivery_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery view, kept for an hour for later dashboard queries."""
    dashboard = _dashboard(spark, data_dir)
    return dashboard.view.get()


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI row of the dashboard for the default markets and all modes; its three breakdowns
    are computed from the same persisted view and logged."""
    dashboard = _dashboard(spark, data_dir)
    report = dashboard.report()
    report.render()
    return report.kpis


def delivery_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sums that all dashboard figures follow from, and return them as stored.

    The report for the default selection is then made from the stored sums alone and logged.
    """
    stored = stage(cube.delivery_cube(_delivery_view(spark, data_dir)), "delivery-cube")
    cube.report(stored).render()
    return stored


def region_lateness_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share of each order region by month, to see where deliveries get worse."""
    return metrics.region_lateness_trend(_facts(spark, data_dir), _locations(spark, data_dir))


# --- features and models -----------------------------------------------------------------


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = features.fill_unknown(_scoring_view(spark, data_dir))
    return filled.select("order_item_id", "shipping_mode", "market", "category_name")


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.fill_mean(_facts(spark, data_dir).select("order_item_id", "days_scheduled"))


def fill_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.fill_label(_facts(spark, data_dir).select("order_item_id", "late_delivery_risk"))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    coded = features.encode_categories(_analysis_view(spark, data_dir))
    return coded.select("order_item_id", "shipping_mode_code", "market_code", "category_code")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    coded = features.encode_categories(features.fill_unknown(_scoring_view(spark, data_dir)))
    return coded.select("order_item_id", "shipping_mode_code", "market_code", "category_code")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = scoring.scoring_features(_scoring_view(spark, data_dir))
    return rows.select("order_item_id", features.feature_array().alias("features"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.correlations(_analysis_view(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.split_rows(_analysis_view(spark, data_dir)).select("order_item_id", "split")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.class_weights(features.fill_label(_facts(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of the rule 'late when scheduled in 1 or 2 days' on the labelled analysis rows."""
    rows = _analysis_view(spark, data_dir).where(F.col("late_delivery_risk").isNotNull())
    predicted = rows.select(
        F.col("late_delivery_risk").alias("label"),
        F.when(F.col("days_scheduled").isin(1, 2), 1).otherwise(0).alias("prediction"),
    )
    return model.classification_report(predicted)


def _delay_forest(spark: SparkSession, data_dir: str):
    """The delay forest, fitted on the tables as they are now, and the rows it was made from."""
    rows = analysis.model_rows(_analysis_view(spark, data_dir))
    return analysis.fitted_forest(rows), rows


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 100-tree forest on the training split; returns a summary of the fitted trees."""
    return analysis.forest_summary(spark, _delay_forest(spark, data_dir)[0])


def predict_late(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.held_out_predictions(*_delay_forest(spark, data_dir))


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.feature_ranking(_delay_forest(spark, data_dir)[0], spark)


def delay_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out report of the 100-tree forest; correlations, ranking and preview are computed
    and logged alongside."""
    result = analysis.delay_analysis(spark, _analysis_view(spark, data_dir))
    result.render()
    return result.report


def train_balanced_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = scoring.training_rows(_scoring_view(spark, data_dir))
    forest = model.train_forest(rows, scoring.NUM_TREES, weight="weight", seed=scoring.SEED)
    return analysis.forest_summary(spark, forest)


def late_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scoring.score_all(_scoring_view(spark, data_dir))
    return scored.select("order_item_id", "Predicted_Late_Delivery", "Prediction_Confidence")


def scored_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every fact and write the five BI tables as headed CSV, replacing the last export."""
    return scoring.scored_export(spark, data_dir, f"{shared_dir(spark)}/bi-export")


def score_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foretell late delivery of landed items that the warehouse does not hold yet.

    The scorer is fitted once for the warehouse as it is and reused until that changes.
    """
    scorer = late_scorer.stored_scorer(_scoring_view(spark, data_dir))
    return late_scorer.new_order_scores(scorer, _lines(spark, data_dir), _facts(spark, data_dir))


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the scorer would have foretold each past quarter from the items before it."""
    return late_scorer.quarterly_backtest(_scoring_view(spark, data_dir))


def what_if_mode_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often stored items would be late if they were sent by another shipping mode."""
    return late_scorer.mode_risk(_scoring_view(spark, data_dir), export.scenario_rows(spark))


# --- warehouse ----------------------------------------------------------------------------


def warehouse_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored customer dimension; a missing warehouse or table is an error naming it."""
    return Warehouse(spark, data_dir).read("dim_customers")


def create_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create those star tables that the stored warehouse lacks and list the columns of all four.

    What is stored stays as it is; tables that are missing are created beside it.
    """
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"), base=Warehouse(spark, data_dir))
    warehouse.create_tables()
    return warehouse.schema_rows()


def etl_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first landing into a new, empty warehouse and return its fact rows.

    The lines are read with their declared schema and their column names cleaned as a CSV
    load cleans headers, so the same load runs on either source.
    """
    lines = csv_source.normalize_columns(_lines(spark, data_dir))
    source_file, loaded_at = etl.first_landing(lines)
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    return etl.load_landing(etl.landing_lines(lines, source_file, loaded_at), warehouse)


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first landing on top of the stored warehouse, skipping stored keys."""
    lines = _lines(spark, data_dir)
    source_file, loaded_at = etl.first_landing(lines)
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"), base=Warehouse(spark, data_dir))
    return etl.append_landing(etl.landing_lines(lines, source_file, loaded_at), warehouse, on_conflict="skip")


def etl_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every landing into the stored warehouse; the result is a new warehouse snapshot."""
    target = Warehouse(spark, new_run_dir(spark, "warehouse"))
    return etl.upsert_landings(_lines(spark, data_dir), Warehouse(spark, data_dir), target)


def verified_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landings that arrived whole into a published copy of the stored warehouse; one row
    per order month tells what changed in it."""
    warehouse = PublishedWarehouse(spark, new_run_dir(spark, "published-warehouse"))
    warehouse.adopt(Warehouse(spark, data_dir))
    return refresh.refresh(_lines(spark, data_dir), tables.landing_manifest(spark, data_dir), warehouse).months


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored dimensions and facts as headed CSV folders; one row per table written."""
    return export.export_star_csv(spark, Warehouse(spark, data_dir), f"{shared_dir(spark)}/csv-export")


def scenario_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The what-if factors per shipping mode, written with the BI export of the stored warehouse."""
    return export.export_scenarios(spark, Warehouse(spark, data_dir), f"{shared_dir(spark)}/bi-export")


# --- reviews and what-ifs -----------------------------------------------------------------


def late_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often items of each category and department are late."""
    return metrics.late_rate_by_category(
        _facts(spark, data_dir), _locations(spark, data_dir), _products(spark, data_dir)
    )


def scenario_cost_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and transit days of completed items under the what-if factors of their mode."""
    return metrics.scenario_cost_by_mode(
        views.filter_completed(_facts(spark, data_dir)), export.scenario_rows(spark)
    )


def landing_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after their order date the lines of each landing arrived."""
    return landings.landing_freshness(_lines(spark, data_dir))


def customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored customers whose latest landed attributes differ from the stored ones."""
    return integrity.customer_changes(_lines(spark, data_dir), tables.dim_customers(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's attributes and when it was valid."""
    return customers.customer_history(_lines(spark, data_dir), tables.dim_customers(spark, data_dir))


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, first and last order date and sales of each customer."""
    return customers.repeat_customers(_facts(spark, data_dir))


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of the customers who first ordered in a month order again in later ones."""
    return customers.retention(_facts(spark, data_dir))


def landing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landings arrived whole, by the sender's manifest."""
    return landings.landing_completeness(_lines(spark, data_dir), tables.landing_manifest(spark, data_dir))
