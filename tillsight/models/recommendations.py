"""Product recommendations per customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    datediff,
    desc,
    explode,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
)

from tillsight.definitions import TRAINING_CUTOFF
from tillsight.functions.arithmetic import zero_if_null
from tillsight.functions.times import created_in_range, date_of, timestamp_literal
from tillsight.plans.lineage import materialize

# Weight of the global popularity prior, as an equivalent number of recent purchases by similar customers.
_SHOP_WEIGHT = 20


def _purchased_products(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    cutoff: str,
    half_life_days: int,
) -> DataFrame:
    """Return one row per customer and product, with the ``first`` purchase and a time-decayed ``weight``."""
    training_orders = orders.filter(
        created_in_range(before=cutoff) & col("user_id").isNotNull()
    )
    age_days = datediff(date_of(timestamp_literal(cutoff)), date_of("first.created_at"))
    return (
        items.select("order_item_id", "order_id", "product_id")
        .join(products, "product_id", "left_semi")
        .join(training_orders.select("order_id", "user_id", "created_at"), "order_id")
        .groupBy("user_id", "product_id")
        .agg(F.min(struct("created_at", "order_item_id")).alias("first"))
        # Decimal sums do not depend on row order, which keeps tie-breaking deterministic.
        .withColumn(
            "weight", F.pow(0.5, age_days / half_life_days).cast("decimal(13,12)")
        )
    )


def _rank_products(
    purchases: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank products (``place``) per ``entry_product``. A null entry product holds the global catalogue ranking."""
    sales_share = try_divide(
        col("weight").cast("double"), purchases.agg(F.sum("weight")).scalar()
    )
    sales = products.join(
        purchases.groupBy("product_id").agg(F.sum("weight").alias("weight")),
        "product_id",
        "left",
    )
    global_scores = sales.select(
        "product_id", (_SHOP_WEIGHT * zero_if_null(sales_share)).alias("score")
    )
    entry_product_scores = (
        purchases.join(customers, "user_id")
        .filter(col("product_id") != col("entry_product"))
        .groupBy("entry_product", "product_id")
        .agg(F.sum("weight").alias("weight"))
        .join(global_scores, "product_id")
        .select(
            "entry_product", "product_id", (col("weight") + col("score")).alias("score")
        )
    )
    rank_window = Window.partitionBy("entry_product").orderBy(
        desc("score"), "product_id"
    )
    scores = entry_product_scores.unionByName(global_scores, allowMissingColumns=True)
    return scores.withColumn("place", row_number().over(rank_window))


def product_recommendations(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    cutoff: str = TRAINING_CUTOFF,
    top_k: int = 3,
    half_life_days: int = 60,
) -> DataFrame:
    """Return each customer's ``top_k`` products, excluding those they bought before the cutoff.

    Customers are similar if their first purchase was the same product (the entry product). A product's score
    is its time-decayed purchases by similar customers plus a global popularity prior, so new products gain
    rank quickly and rare entry products fall back to best sellers. Scores are comparable only within a customer.

    For a customer with n purchased products, only the top n + ``top_k`` rows of the entry product ranking
    and the global ranking are candidates. The cost is therefore linear in the number of purchases, and the
    result is the same as scoring the whole catalogue.
    """
    purchases = materialize(
        _purchased_products(orders, items, products, cutoff, half_life_days)
    )
    customers = purchases.groupBy("user_id").agg(
        min_by("product_id", "first").alias("entry_product"),
        count("*").cast("int").alias("owns"),
    )
    rankings = materialize(_rank_products(purchases, customers, products))
    candidate_ranks = customers.select(
        "user_id", "owns", explode(array("entry_product", lit(None))).alias("ranking")
    ).withColumn("wanted_place", explode(sequence(lit(1), col("owns") + top_k)))
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    same_ranking = col("ranking").eqNullSafe(col("entry_product"))
    return (
        candidate_ranks.join(
            rankings, same_ranking & (col("wanted_place") == col("place"))
        )
        .select("user_id", "product_id", "score")
        .unionByName(
            purchases.select("user_id", "product_id"), allowMissingColumns=True
        )
        .groupBy("user_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            bool_or(col("score").isNull()).alias("is_owned"),
        )
        .filter(~col("is_owned"))
        .select(
            "user_id",
            row_number().over(rank_window).alias("recommendation_rank"),
            "product_id",
            "score",
        )
        .filter(col("recommendation_rank") <= top_k)
    )
