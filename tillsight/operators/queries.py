"""Predefined reports. Each runs an operator with the shop's default settings on the tables in a data directory.

Call the operators directly to use different dates, pages, products, thresholds or input DataFrames.
"""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import (
    billing_experiment,
    cross_sell,
    customers,
    extracts,
    funnels,
    lander_experiment,
    margins,
    navigation,
    nesting,
    product_funnels,
    quality,
    refunds,
    robots,
    sales,
    significance,
    sketches,
    tags,
    traffic,
)
from tillsight.sinks.staging import register_temp_view
from tillsight.sources.documents import ORDERS, current_documents
from tillsight.sources.tables import Shop

# Sales and refunds


def order_lines_with_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines joined to their product and any refunds."""
    tables = Shop(spark, data_dir)
    return refunds.order_lines_with_refunds(
        tables.orders, tables.items, tables.products, tables.refunds
    )


def product_revenue_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and margin for each main product and across all products."""
    return sales.product_revenue_margin(Shop(spark, data_dir).items)


def product_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly refund rates for the main products in the June-December seasons of 2013 and 2014."""
    tables = Shop(spark, data_dir)
    return refunds.product_refund_rates(tables.items, tables.refunds)


def product_refund_rates_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly refund rates for the main products, aggregating each season separately."""
    tables = Shop(spark, data_dir)
    return refunds.product_refund_rates(tables.items, tables.refunds, per_window=True)


def refund_rate_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's monthly refund rate with the same month of the prior year."""
    tables = Shop(spark, data_dir)
    return refunds.refund_rate_year_over_year(tables.items, tables.refunds)


def refund_surge_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's sale date range with the most refunds in excess of its baseline rate."""
    tables = Shop(spark, data_dir)
    return refunds.refund_surge_periods(tables.items, tables.refunds)


def margin_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each product's monthly margin change by volume, price and cost."""
    return margins.margin_change_breakdown(Shop(spark, data_dir).items)


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily sales per product, with trailing and cumulative revenue."""
    return sales.daily_sales_trend(Shop(spark, data_dir).items)


def channel_net_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's margin net of refunds, by quarter and the order's marketing channel."""
    tables = Shop(spark, data_dir)
    return sales.channel_net_margin(
        tables.sessions, tables.orders, tables.items, tables.refunds, tables.products
    )


def product_launch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shop-wide conversion and revenue in the 30 days before and after each product launch."""
    tables = Shop(spark, data_dir)
    return sales.product_launch_impact(
        tables.products, tables.items, tables.sessions, tables.orders
    )


def discounted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's price before and after a 10% discount on orders over $48."""
    return sales.discounted_prices(Shop(spark, data_dir).orders)


def discount_margin_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin impact of a 10% discount on orders over $48, by month and primary product."""
    return sales.discount_margin_impact(Shop(spark, data_dir).orders)


# Cross-selling


def primary_orders_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders placed since product 4 became available as a standalone purchase."""
    return cross_sell.primary_orders_since(Shop(spark, data_dir).orders)


def cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders placed since the launch of product 4, with their add-on products."""
    tables = Shop(spark, data_dir)
    return cross_sell.cross_sell_pairs(tables.orders, tables.items)


def cross_sell_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each main product was cross-sold with each primary product since product 4 launched."""
    tables = Shop(spark, data_dir)
    return cross_sell.cross_sell_matrix(tables.orders, tables.items)


def cross_sell_matrix_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-sell matrix, counting each order once regardless of its number of add-ons."""
    tables = Shop(spark, data_dir)
    return cross_sell.cross_sell_matrix(
        tables.orders, tables.items, distinct_orders=True
    )


def cross_sell_attach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attach rate and lift for each observed pair of primary product and add-on."""
    tables = Shop(spark, data_dir)
    return cross_sell.cross_sell_attach_rates(tables.orders, tables.items)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of products that are frequently bought together."""
    return cross_sell.frequent_product_sets(Shop(spark, data_dir).items)


# Customers


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who spent more than $90 and customers who were refunded more than $40."""
    tables = Shop(spark, data_dir)
    return customers.high_value_customers(tables.orders, tables.refunds)


def high_value_customers_refund_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-value customers with a refund count instead of the sum of refund IDs."""
    tables = Shop(spark, data_dir)
    return customers.high_value_customers(
        tables.orders, tables.refunds, refund_items="count"
    )


def customer_net_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime value net of costs and refunds, with their acquisition source."""
    tables = Shop(spark, data_dir)
    return customers.customer_net_value(tables.orders, tables.refunds, tables.sessions)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for each monthly cohort of new customers."""
    return customers.customer_cohort_retention(Shop(spark, data_dir).orders)


def reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each product's orders followed by another order within a month, quarter and year."""
    return customers.reorder_rates(Shop(spark, data_dir).orders)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm_scores(Shop(spark, data_dir).orders)


# Traffic


def top_traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources, campaigns and referers by session count in the shop's first weeks."""
    return traffic.top_traffic_sources(Shop(spark, data_dir).sessions)


def channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly conversion rate of each marketing channel."""
    tables = Shop(spark, data_dir)
    return traffic.channel_conversion(tables.sessions, tables.orders)


def session_order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sessions, orders, conversion rate, and revenue per order and per session."""
    tables = Shop(spark, data_dir)
    return traffic.session_order_trend(tables.sessions, tables.orders)


def session_order_trend_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly sessions, orders, conversion rate, and revenue per order and per session."""
    tables = Shop(spark, data_dir)
    return traffic.session_order_trend(tables.sessions, tables.orders, grain="quarter")


def session_order_trend_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend, counting a session once per order to match the channel report."""
    tables = Shop(spark, data_dir)
    return traffic.session_order_trend(tables.sessions, tables.orders, distinct=False)


def stage_product_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product list pageviews and register them as the ``products_pageviews`` temp view."""
    return register_temp_view(
        traffic.page_views(Shop(spark, data_dir).views), "products_pageviews"
    )


def page_clickthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly sessions that reach the product list, click through and place an order."""
    tables = Shop(spark, data_dir)
    return traffic.page_clickthrough(tables.views, tables.orders)


def landing_page_bounce_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly bounces and conversion for each landing page."""
    tables = Shop(spark, data_dir)
    return traffic.landing_page_bounce_trend(
        tables.sessions, tables.views, tables.orders
    )


def channel_device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sessions, orders and revenue by quarter, channel and device, with subtotals."""
    tables = Shop(spark, data_dir)
    return traffic.channel_device_rollup(tables.sessions, tables.orders)


def weekday_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic and conversion by day of week and hour."""
    tables = Shop(spark, data_dir)
    return traffic.weekday_hour_traffic(tables.sessions, tables.orders)


# Experiments


def billing_views_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing pageviews from the test period, joined to their session's orders."""
    tables = Shop(spark, data_dir)
    return billing_experiment.billing_views_with_orders(tables.views, tables.orders)


def billing_test_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per session for both billing page variants."""
    tables = Shop(spark, data_dir)
    return billing_experiment.billing_test_revenue(tables.views, tables.orders)


def billing_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billing pageviews in the month used to estimate the billing test's value."""
    return billing_experiment.billing_view_count(Shop(spark, data_dir).views)


def billing_test_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly value of the new billing page."""
    tables = Shop(spark, data_dir)
    return billing_experiment.billing_test_value(tables.views, tables.orders)


def billing_test_value_without_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly value of the new billing page after deduplicating page reloads."""
    tables = Shop(spark, data_dir)
    return billing_experiment.billing_test_value(
        tables.views, tables.orders, dedupe_views=True
    )


def first_test_pageview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first pageview of the landing page test."""
    return lander_experiment.first_test_pageview(Shop(spark, data_dir).views)


def session_first_pageview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first pageview of each paid session in the landing page test."""
    tables = Shop(spark, data_dir)
    return lander_experiment.session_first_pageview(tables.sessions, tables.views)


def session_landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session in the landing page test with its landing page."""
    tables = Shop(spark, data_dir)
    return lander_experiment.session_landing_pages(tables.sessions, tables.views)


def landing_sessions_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions in the landing page test with their landing page and orders."""
    tables = Shop(spark, data_dir)
    return lander_experiment.landing_sessions_with_orders(
        tables.sessions, tables.views, tables.orders
    )


def landing_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates for the old and new landing pages during the test."""
    tables = Shop(spark, data_dir)
    return lander_experiment.landing_page_conversion(
        tables.sessions, tables.views, tables.orders
    )


def last_control_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last paid session that viewed the old (control) landing page."""
    tables = Shop(spark, data_dir)
    return lander_experiment.last_control_session(tables.sessions, tables.views)


def sessions_since_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paid sessions since the old landing page was retired."""
    tables = Shop(spark, data_dir)
    return lander_experiment.sessions_since_test(tables.sessions, tables.views)


def lander_test_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental orders from the new landing page."""
    tables = Shop(spark, data_dir)
    return lander_experiment.lander_test_value(
        tables.sessions, tables.views, tables.orders
    )


def lander_test_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental revenue from the new landing page."""
    tables = Shop(spark, data_dir)
    return lander_experiment.lander_test_revenue(
        tables.sessions, tables.views, tables.orders
    )


def ab_test_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the conversion lifts in the landing page and billing tests are statistically significant."""
    tables = Shop(spark, data_dir)
    return significance.ab_test_significance(
        tables.sessions, tables.views, tables.orders
    )


def billing_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the billing test's lift in revenue per session, with a bootstrap confidence interval."""
    tables = Shop(spark, data_dir)
    return significance.billing_lift_interval(tables.views, tables.orders)


# Funnels and navigation


def funnel_pageview_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pageviews from sessions in the landing page test, flagged by funnel page."""
    tables = Shop(spark, data_dir)
    return funnels.funnel_pageview_flags(tables.sessions, tables.views)


def funnel_session_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag funnel pages viewed per landing page test session and register the ``funnel_session_flags`` temp view."""
    tables = Shop(spark, data_dir)
    return register_temp_view(
        funnels.funnel_session_flags(tables.sessions, tables.views),
        "funnel_session_flags",
    )


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that reach each funnel step, by landing page."""
    tables = Shop(spark, data_dir)
    return funnels.funnel_counts(
        funnels.funnel_session_flags(tables.sessions, tables.views)
    )


def funnel_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate into each funnel step, by landing page."""
    tables = Shop(spark, data_dir)
    return funnels.funnel_click_rates(
        funnels.funnel_session_flags(tables.sessions, tables.views)
    )


def funnel_counts_and_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts and click-through rates per funnel step for both landing pages."""
    tables = Shop(spark, data_dir)
    return funnels.funnel_counts_and_rates(
        funnels.funnel_session_flags(tables.sessions, tables.views)
    )


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that complete the checkout steps in sequence, by month and device."""
    tables = Shop(spark, data_dir)
    return funnels.ordered_funnel(tables.sessions, tables.views)


def product_page_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel from each product's page to an order."""
    tables = Shop(spark, data_dir)
    return product_funnels.product_page_funnels(
        tables.products, tables.product_pages, tables.views, tables.orders
    )


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report abandoned carts and their drop-off points by week and device."""
    tables = Shop(spark, data_dir)
    return funnels.cart_abandonment(tables.sessions, tables.views, tables.orders)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report next-page transitions and exits for each page."""
    return navigation.page_transitions(Shop(spark, data_dir).views)


def site_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report site search terms and how often each is followed by an exit or an order."""
    tables = Shop(spark, data_dir)
    return navigation.site_search_terms(tables.views, tables.orders)


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common navigation paths and their conversions."""
    tables = Shop(spark, data_dir)
    return navigation.top_session_paths(tables.views, tables.orders)


def suspected_robot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bot sessions based on pageview count or peak pageview rate."""
    return robots.suspected_robot_sessions(Shop(spark, data_dir).views)


# Approximate aggregations


def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions per page by month, by year and over all time."""
    return sketches.approx_page_reach(Shop(spark, data_dir).views)


def approx_time_on_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of time spent on each page."""
    return sketches.approx_time_on_page(Shop(spark, data_dir).views)


def approx_top_referers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top referers for untagged traffic."""
    return sketches.approx_top_referers(Shop(spark, data_dir).sessions)


def approx_funnel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate union and intersection session counts for each pair of funnel pages."""
    return sketches.approx_funnel_overlap(Shop(spark, data_dir).views)


# Document-style views


def orders_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders from the shop's first six days."""
    return extracts.orders_in_range(Shop(spark, data_dir).orders)


def distinct_utm_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ``utm_source`` values."""
    return extracts.distinct_values(Shop(spark, data_dir).sessions, "utm_source")


def orders_for_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with primary product 1 or 2."""
    return extracts.orders_for_products(Shop(spark, data_dir).orders)


def order_price_and_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and cost of orders with primary product 4."""
    return extracts.order_price_and_cost(Shop(spark, data_dir).orders)


def order_price_and_cost_from_documents(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the price and cost of product 4 orders from the document store, using the store's IDs."""
    return extracts.order_price_and_cost(
        current_documents(Shop(spark, data_dir).order_documents, ORDERS)
    )


def session_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return desktop sessions from paid search."""
    return extracts.session_segment(Shop(spark, data_dir).sessions)


def revenue_by_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue from product 1 orders by number of items purchased."""
    return extracts.revenue_by_basket_size(Shop(spark, data_dir).orders)


def order_count_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per primary product from the shop's second day onward."""
    return extracts.order_count_by_product(Shop(spark, data_dir).orders)


def product_margin_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by lifetime margin."""
    return extracts.product_margin_ranking(Shop(spark, data_dir).items)


def session_count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank traffic sources by all-time session count."""
    return extracts.session_count_by_source(Shop(spark, data_dir).sessions)


def products_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest full order records under their primary product, split into chunks."""
    tables = Shop(spark, data_dir)
    return nesting.products_with_orders(tables.products, tables.orders)


def orders_with_item_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the primary flags of its items."""
    tables = Shop(spark, data_dir)
    return nesting.orders_with_item_flags(tables.orders, tables.items)


def orders_with_primary_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the IDs and products of its primary items, excluding add-ons."""
    tables = Shop(spark, data_dir)
    return nesting.orders_with_primary_items(tables.orders, tables.items)


def primary_item_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's primary item and whether it matches the order's primary product."""
    tables = Shop(spark, data_dir)
    return nesting.primary_item_per_order(tables.orders, tables.items, tables.products)


def uncatalogued_sales_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales of products missing from the catalogue, with the orders that reference them."""
    tables = Shop(spark, data_dir)
    return nesting.uncatalogued_sales(tables.items, tables.products, tables.orders)


# Data quality


def misspelled_traffic_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled source, campaign and device tags, which exact matching treats as separate values."""
    return tags.misspelled_tags(Shop(spark, data_dir).sessions)


def channel_conversion_with_clean_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's quarterly conversion rate after normalizing misspelled tags."""
    tables = Shop(spark, data_dir)
    return traffic.channel_conversion(
        tags.with_clean_tags(tables.sessions), tables.orders
    )


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders stored under a different ID."""
    return quality.duplicate_orders(Shop(spark, data_dir).orders)


def order_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that differ between the orders table and the document store."""
    tables = Shop(spark, data_dir)
    return quality.order_store_reconciliation(tables.orders, tables.order_documents)


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types in the exported documents."""
    tables = Shop(spark, data_dir)
    return quality.document_field_profile(
        orders=tables.order_documents, sessions=tables.session_documents
    )
