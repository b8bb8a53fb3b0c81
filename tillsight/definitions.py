"""The shop's business definitions: pages, main products, experiments and the funnel.

Operators use these as defaults. Pass different values to analyze another shop or experiment.
"""

from dataclasses import dataclass
from decimal import Decimal

# URL paths of the pages in the purchase funnel.
HOME = "/home"
LANDER = "/lander-1"
PRODUCT_LIST = "/products"
FLAGSHIP_PRODUCT = "/the-original-mr-fuzzy"
CART = "/cart"
SHIPPING = "/shipping"
BILLING = "/billing"
NEW_BILLING = "/billing-2"
THANK_YOU = "/thank-you-for-your-order"

# URL prefix that precedes the search terms on site search result pages.
SEARCH_PREFIX = "/search?q="

BILLING_PAGES = (BILLING, NEW_BILLING)
FUNNEL_PAGES = (
    HOME,
    LANDER,
    PRODUCT_LIST,
    FLAGSHIP_PRODUCT,
    CART,
    SHIPPING,
    *BILLING_PAGES,
    THANK_YOU,
)

# Maps each main product ID to its report column prefix.
MAIN_PRODUCTS = {1: "mrfuzzy", 2: "lovebear", 3: "birthdaybear", 4: "minibear"}

# Standalone launch date of the fourth product, previously sold only as an add-on.
FOURTH_PRODUCT_LAUNCH = "2014-12-05"

# Models train on data before this date and score the rest.
TRAINING_CUTOFF = "2014-10-01"


@dataclass(frozen=True)
class TrafficSegment:
    """A session segment defined by UTM source and campaign."""

    source: str
    campaign: str


PAID_SEARCH = TrafficSegment("gsearch", "nonbrand")


@dataclass(frozen=True)
class Discount:
    """Prices strictly above ``threshold`` are multiplied by ``factor``."""

    threshold: Decimal = Decimal("48")
    factor: Decimal = Decimal("0.9")


@dataclass(frozen=True)
class PageTest:
    """An A/B test of two page variants. Both date bounds are exclusive."""

    control: str
    treatment: str
    after: str
    before: str

    @property
    def pages(self) -> tuple[str, str]:
        return (self.control, self.treatment)


@dataclass(frozen=True)
class LanderTest(PageTest):
    """A landing page A/B test on a traffic segment, with lift estimated over the ``months`` up to ``valued_before``.

    The test's first pageview ID and the control page's last session ID are inferred from the log unless provided.
    """

    traffic: TrafficSegment
    valued_before: str
    months: int
    first_pageview_id: int | None = None
    last_control_session_id: int | None = None


@dataclass(frozen=True)
class BillingTest(PageTest):
    """A billing page A/B test, with lift estimated over pageviews from ``month_start`` to ``month_end`` inclusive."""

    month_start: str
    month_end: str


TEN_PERCENT_DISCOUNT = Discount()
LANDER_TEST = LanderTest(
    control=HOME,
    treatment=LANDER,
    after="2012-06-19",
    before="2012-07-28",
    traffic=PAID_SEARCH,
    valued_before="2012-11-27",
    months=4,
)
BILLING_TEST = BillingTest(
    control=BILLING,
    treatment=NEW_BILLING,
    after="2012-09-10",
    before="2012-11-10",
    month_start="2012-10-27",
    month_end="2012-11-27",
)


@dataclass(frozen=True)
class FunnelPage:
    """A funnel page, with column names for its pageview-level and session-level flags."""

    url: str
    view_flag: str
    session_flag: str


@dataclass(frozen=True)
class FunnelStep(FunnelPage):
    """A step after the entry page, with column names for its session count and inbound click-through rate."""

    count: str
    rate: str


@dataclass(frozen=True)
class Funnel:
    """A funnel definition: entry pages in priority order, subsequent steps and a label for sessions with no entry."""

    entries: tuple[FunnelPage, ...]
    steps: tuple[FunnelStep, ...]
    no_entry: str

    @property
    def pages(self) -> tuple[FunnelPage, ...]:
        return self.entries + self.steps


# Funnel pages and report column names for the landing page A/B test.
LANDER_FUNNEL = Funnel(
    entries=(
        FunnelPage(HOME, "homepage", "saw_homepage"),
        FunnelPage(LANDER, "custom_lander", "saw_custom_lander"),
    ),
    steps=(
        FunnelStep(
            PRODUCT_LIST,
            "products_page",
            "product_made_it",
            "to_products",
            "lander_click_rt",
        ),
        FunnelStep(
            FLAGSHIP_PRODUCT,
            "mrfuzzy_page",
            "mrfuzzy_made_it",
            "to_mrfuzzy",
            "products_click_rt",
        ),
        FunnelStep(CART, "cart_page", "cart_made_it", "to_cart", "mrfuzzy_click_rt"),
        FunnelStep(
            SHIPPING,
            "shipping_page",
            "shipping_made_it",
            "to_shipping",
            "cart_click_rt",
        ),
        FunnelStep(
            BILLING,
            "billing_page",
            "billing_made_it",
            "to_billing",
            "shipping_click_rt",
        ),
        FunnelStep(
            THANK_YOU,
            "thankyou_page",
            "thankyou_made_it",
            "to_thankyou",
            "billing_click_rt",
        ),
    ),
    no_entry="wrong logic",
)

# Ordered checkout steps, mapping each report column to the pages that count as that step.
CHECKOUT_STEPS = {
    "to_products": (PRODUCT_LIST,),
    "to_cart": (CART,),
    "to_shipping": (SHIPPING,),
    "to_billing": BILLING_PAGES,
    "to_thankyou": (THANK_YOU,),
}

# Pages for each purchase step. The streaming funnel numbers the steps from 1.
PURCHASE_STEPS = (
    (PRODUCT_LIST,),
    (FLAGSHIP_PRODUCT,),
    (CART,),
    (SHIPPING,),
    BILLING_PAGES,
    (THANK_YOU,),
)
