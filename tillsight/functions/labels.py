"""Column expressions that classify sessions by channel and pageviews by funnel step, using exact string matching."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tillsight.definitions import TrafficSegment


def first_match(
    conditions: Mapping[str, Column] | Mapping[int, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    return coalesce(
        *(when(condition, lit(label)) for label, condition in conditions.items()),
        lit(default)
    )


def matches_traffic_segment(segment: TrafficSegment) -> Column:
    """Check whether a session's UTM source and campaign match the segment."""
    return (col("utm_source") == segment.source) & (
        col("utm_campaign") == segment.campaign
    )


def marketing_channels() -> dict[str, Column]:
    """Map each marketing channel to a session predicate. A session may match several channels or none."""
    is_untagged = col("utm_source").isNull()
    return {
        "gsearch_nonbrand": matches_traffic_segment(
            TrafficSegment("gsearch", "nonbrand")
        ),
        "bsearch_nonbrand": matches_traffic_segment(
            TrafficSegment("bsearch", "nonbrand")
        ),
        "brand_search": col("utm_campaign") == "brand",
        "organic_search": is_untagged & col("http_referer").isNotNull(),
        "direct_type_in": is_untagged & col("http_referer").isNull(),
    }


def channel() -> Column:
    """Attribute a session to the first matching channel, defaulting to ``other``."""
    return first_match(marketing_channels(), "other").alias("channel")


def step_number(steps: Iterable[Sequence[str]]) -> Column:
    """Return the 1-based funnel step for a pageview's URL, or null if no step includes it."""
    return first_match(
        {step: col("pageview_url").isin(*urls) for step, urls in enumerate(steps, 1)}
    )
