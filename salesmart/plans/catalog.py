"""Every runnable job by name, for the command line and for callers that pick jobs by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import dimension_jobs, feed_jobs, history_jobs, load_jobs, mart_jobs, repair_jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
        "feed_ingest": feed_jobs.feed_ingest,
        "rename_columns": feed_jobs.rename_columns,
        "clean_currency": feed_jobs.clean_currency,
        "clean_integer": feed_jobs.clean_integer,
        "clean_percent": feed_jobs.clean_percent,
        "clean_date": feed_jobs.clean_date,
        "conform_types": feed_jobs.conform_types,
        "feed_clean": feed_jobs.feed_clean,
        "feed_validation": feed_jobs.feed_validation,
        "drop_null_keys": feed_jobs.drop_null_keys,
        "dedup_keep_first": feed_jobs.dedup_keep_first,
        "distinct_retailer_keys": feed_jobs.distinct_retailer_keys,
        "stratified_sample": feed_jobs.stratified_sample,
        "unsampled_rows": feed_jobs.unsampled_rows,
        "sample_exact_n": feed_jobs.sample_exact_n,
        "sample_top_up": feed_jobs.sample_top_up,
        "representative_sample": feed_jobs.representative_sample,
        "retailer_dimension_build": dimension_jobs.retailer_dimension_build,
        "product_dimension_build": dimension_jobs.product_dimension_build,
        "location_dimension_build": dimension_jobs.location_dimension_build,
        "retailer_insert_new": dimension_jobs.retailer_insert_new,
        "product_upsert": dimension_jobs.product_upsert,
        "product_upsert_append": dimension_jobs.product_upsert_append,
        "location_upsert": dimension_jobs.location_upsert,
        "surrogate_keys": dimension_jobs.surrogate_keys,
        "latest_key_map": dimension_jobs.latest_key_map,
        "retailer_key_map": dimension_jobs.retailer_key_map,
        "location_key_map": dimension_jobs.location_key_map,
        "resolve_fact_keys": dimension_jobs.resolve_fact_keys,
        "drop_unresolved_facts": dimension_jobs.drop_unresolved_facts,
        "key_violations": dimension_jobs.key_violations,
        "star_first_load": load_jobs.star_first_load,
        "star_full_load": load_jobs.star_full_load,
        "star_incremental_load": load_jobs.star_incremental_load,
        "star_reload_same_feed": load_jobs.star_reload_same_feed,
        "fact_append": load_jobs.fact_append,
        "load_stage_counts": load_jobs.load_stage_counts,
        "feed_to_market_performance": load_jobs.feed_to_market_performance,
        "feed_to_product_lifecycle": load_jobs.feed_to_product_lifecycle,
        "incremental_load_lifecycle": load_jobs.incremental_load_lifecycle,
        "incremental_load_market_view": load_jobs.incremental_load_market_view,
        "sales_with_product": mart_jobs.sales_with_product,
        "sales_with_location_product": mart_jobs.sales_with_location_product,
        "product_totals": mart_jobs.product_totals,
        "product_profit": mart_jobs.product_profit,
        "avg_unit_price_by_product": mart_jobs.avg_unit_price_by_product,
        "avg_unit_price_by_region": mart_jobs.avg_unit_price_by_region,
        "region_totals": mart_jobs.region_totals,
        "avg_unit_margin": mart_jobs.avg_unit_margin,
        "market_share": mart_jobs.market_share,
        "lifecycle_stage": mart_jobs.lifecycle_stage,
        "product_analytics": mart_jobs.product_analytics,
        "market_performance": mart_jobs.market_performance,
        "daily_sales": mart_jobs.daily_sales,
        "product_lifecycle_view": mart_jobs.product_lifecycle_view,
        "market_snapshot_append": mart_jobs.market_snapshot_append,
        "market_penetration_view": mart_jobs.market_penetration_view,
        "market_penetration_history": mart_jobs.market_penetration_history,
        "totals_reconciliation": mart_jobs.totals_reconciliation,
        "refresh_marts": mart_jobs.refresh_marts,
        "daily_sales_incremental": mart_jobs.daily_sales_incremental,
        "daily_sales_incremental_ignore_new": mart_jobs.daily_sales_incremental_ignore_new,
        "daily_sales_stream": mart_jobs.daily_sales_stream,
        "location_upsert_append": dimension_jobs.location_upsert_append,
        "feed_strict_load": load_jobs.feed_strict_load,
        "feed_quarantine_load": load_jobs.feed_quarantine_load,
        "retailer_profitability": mart_jobs.retailer_profitability,
        "monthly_region_sales": mart_jobs.monthly_region_sales,
        "feed_stream_daily_sales": mart_jobs.feed_stream_daily_sales,
        "merge_repeated_products": repair_jobs.merge_repeated_products,
        "remove_repeated_sales": repair_jobs.remove_repeated_sales,
        "market_snapshot_rerun": repair_jobs.market_snapshot_rerun,
        "warehouse_reset_reload": repair_jobs.warehouse_reset_reload,
        "profit_at_sale_price": history_jobs.profit_at_sale_price,
        "misread_amounts": history_jobs.misread_amounts,
        "feed_conformed_load": history_jobs.feed_conformed_load,
        "marts_from_changes": history_jobs.marts_from_changes,
        "market_history_backfill": history_jobs.market_history_backfill,
        "sales_cube": history_jobs.sales_cube,
        "lifecycle_history": history_jobs.lifecycle_history,
        "quarterly_sales_profile": history_jobs.quarterly_sales_profile,
        "products_sold_together": history_jobs.products_sold_together,
}
