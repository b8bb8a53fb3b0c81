"""Conversion funnels from product page to order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tillsight.definitions import CHECKOUT_STEPS
from tillsight.functions.arithmetic import ratio
from tillsight.plans.joins import join_summary
from tillsight.sources.schemas import SESSION_ID, URL, VIEW_ID

# Maps each funnel step after the product page to the column for the click-through rate into that step.
_RATE_COLUMNS = {
    "to_cart": "product_click_rt",
    "to_shipping": "cart_click_rt",
    "to_billing": "shipping_click_rt",
    "to_thankyou": "billing_click_rt",
}


def product_page_funnels(
    products: DataFrame, pages: DataFrame, views: DataFrame, orders: DataFrame
) -> DataFrame:
    """For each product, count the sessions that viewed its pages and how many later reached each step or ordered.

    A step counts as reached if its last view follows the first product page view, which avoids a per-session sort.
    """
    product_urls = pages.select("product_id", col("page_url").alias(URL)).distinct()
    first_product_views = (
        join_summary(views, product_urls, URL)
        .groupBy(SESSION_ID, "product_id")
        .agg(F.min(VIEW_ID).alias("entry"))
    )
    last_step_views = (
        views.filter(
            col(URL).isin(
                [url for step in _RATE_COLUMNS for url in CHECKOUT_STEPS[step]]
            )
        )
        .groupBy(SESSION_ID)
        .agg(
            *(
                F.max(when(col(URL).isin(*CHECKOUT_STEPS[step]), col(VIEW_ID))).alias(
                    step
                )
                for step in _RATE_COLUMNS
            )
        )
    )
    primary_purchases = orders.select(
        SESSION_ID, col("primary_product_id").alias("product_id"), lit(1).alias("chose")
    )
    funnels = (
        first_product_views.join(
            primary_purchases.distinct(), [SESSION_ID, "product_id"], "left"
        )
        .join(last_step_views, SESSION_ID, "left")
        .join(
            orders.select(SESSION_ID, lit(1).alias("ordered")).distinct(),
            SESSION_ID,
            "left",
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("sessions"),
            *(count_if(col(step) > col("entry")).alias(step) for step in _RATE_COLUMNS),
            count("ordered").alias("buyers"),
            count("chose").alias("product_buyers"),
        )
    )
    rates = {
        _RATE_COLUMNS[step]: ratio(step, prev_step)
        for prev_step, step in zip(["sessions", *_RATE_COLUMNS], _RATE_COLUMNS)
    }
    products_with_counts = products.join(funnels, "product_id", "left").fillna(
        0, funnels.columns[1:]
    )
    return products_with_counts.withColumns(
        rates | {"conv_rate": ratio("buyers", "sessions")}
    )
