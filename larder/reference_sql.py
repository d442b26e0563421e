"""Reference SQL (DuckDB dialect) that states what each query returns.

It is used as an independent check of the Spark jobs: tests run each
statement over the same source tables, registered as views under their
names, and compare the results with the job's.  Shared steps (bronze,
silver, dimensions) are written once as named fragments and prepended as
common table expressions.
"""

from __future__ import annotations

from importlib import resources

# Shared fragments in dependency order, each with the fragments it reads.
FRAGMENTS = {
    "bronze_orders": [],
    "order_fact_columns": ["bronze_orders"],
    "fact_orders_all": ["order_fact_columns"],
    "silver_fact_orders": ["fact_orders_all"],
    "order_line_columns": ["order_fact_columns"],
    "fact_order_items_all": ["order_line_columns"],
    "silver_fact_order_items": ["fact_order_items_all"],
    "dim_restaurants": [],
    "dim_customers": [],
    "dim_menu_items": [],
    "valid_reviews": [],
    "gold_sales_summary": ["silver_fact_orders"],
    "menu_log": [],
    "price_periods": ["menu_log"],
    "lines_with_menu": ["silver_fact_order_items", "menu_log"],
}

# Fragments each query statement reads directly.
QUERY_NEEDS = {
    "gold_sales_summary": ["silver_fact_orders"],
    "sales_kpis": ["silver_fact_orders"],
    "daily_sales": ["gold_sales_summary"],
    "best_selling_items": ["silver_fact_order_items"],
    "orders_by_weekday": ["silver_fact_orders"],
    "peak_hour_heatmap": ["silver_fact_orders"],
    "revenue_by_order_type": ["silver_fact_orders"],
    "revenue_by_category": ["silver_fact_order_items"],
    "review_volume": ["valid_reviews"],
    "rating_distribution": ["valid_reviews"],
    "restaurant_rating": ["valid_reviews", "dim_restaurants"],
    "restaurant_scorecard": ["valid_reviews", "dim_restaurants", "silver_fact_orders"],
    "order_quality_rule_counts": ["order_fact_columns"],
    "rejected_orders": ["order_fact_columns"],
    "order_total_reconciliation": ["fact_orders_all"],
    "lines_of_rejected_orders": ["silver_fact_orders", "silver_fact_order_items"],
    "orphan_reviews": ["bronze_orders"],
    "rating_by_order_type": ["valid_reviews", "silver_fact_orders"],
    "city_monthly_sales": ["silver_fact_orders", "dim_restaurants"],
    "restaurant_daily_sales": ["silver_fact_orders"],
    "item_sales_by_restaurant": ["silver_fact_order_items"],
    "nest_order_lines": ["silver_fact_order_items"],
    "load_profile": ["order_fact_columns"],
    "ingest_order_events": ["bronze_orders"],
    "stream_orders_to_silver": ["fact_orders_all"],
    "live_hourly_revenue": ["fact_orders_all"],
    "delivery_rating_gap": ["valid_reviews", "silver_fact_orders"],
    "build_lakehouse": ["silver_fact_orders", "silver_fact_order_items", "valid_reviews", "dim_customers", "dim_menu_items"],
    "stream_rule_counts": ["order_line_columns"],
    "menu_price_history": ["price_periods"],
    "menu_price_compliance": ["lines_with_menu"],
    "ingredient_demand": ["lines_with_menu"],
    "price_change_effect": ["price_periods", "silver_fact_order_items"],
    "dishes_bought_together": ["silver_fact_order_items"],
    "dish_review_mentions": ["valid_reviews", "silver_fact_order_items"],
    "active_customers_rolling": ["silver_fact_orders"],
    "customer_identities": ["dim_customers"],
    "customer_cdc_stream": ["dim_customers"],
    "refresh_sales_summary_incremental": ["gold_sales_summary"],
    "customer_cohort_retention": ["silver_fact_orders"],
    "restaurant_hourly_load": ["silver_fact_orders"],
    "gold_customer_360": ["silver_fact_orders", "silver_fact_order_items", "dim_customers",
                          "dim_restaurants", "valid_reviews"],
}


def _text(name: str) -> str:
    return resources.files("larder.plans").joinpath(f"{name}.sql").read_text()


def _strip(sql: str) -> str:
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The full statement for query ``name``, with the fragments it needs as CTEs."""
    needs = list(QUERY_NEEDS.get(name, FRAGMENTS.get(name, [])))
    closure: set[str] = set()
    while needs:
        dep = needs.pop()
        if dep not in closure:
            closure.add(dep)
            needs.extend(FRAGMENTS[dep])
    ctes = [f"{dep} AS (\n{_strip(_text(dep))}\n)" for dep in FRAGMENTS if dep in closure]
    body = _strip(_text(name))
    if not ctes:
        return body
    if body[:5].upper() == "WITH ":
        return f"WITH {', '.join(ctes)},\n{body[5:]}"
    return f"WITH {', '.join(ctes)}\n{body}"
