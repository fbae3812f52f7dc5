"""Constants that define the shop's funnel and the business rules around it."""

from decimal import Decimal

# The purchase funnel, in order: the first stage is stage_order 1.
FUNNEL_STAGES = ("visit", "product_view", "add_to_cart", "checkout", "payment")

# Filled in for a missing device type or traffic source.
UNKNOWN = "unknown"
# Filled in for a missing product id on any event.
UNKNOWN_PRODUCT = "UNKNOWN_PRODUCT"

# An event more than this many seconds after the user's previous one is delayed.
MAX_EVENT_GAP_SECONDS = 604_800
# An event more than this many seconds after the user's previous one starts a new session.
SESSION_GAP_SECONDS = 7_200
# Orders above this amount are flagged as anomalous (the amount itself is not).
ANOMALY_THRESHOLD = Decimal("5000.00")

SUCCESS = "success"
FAILED = "failed"

# Width, in hours, of the time slices that split one user's event history so
# that a very active user is spread over many tasks.
USER_SLICE_HOURS = 1

# Weights of the revenue, user and ease scores in the priority score.
PRIORITY_WEIGHTS = (Decimal("0.5"), Decimal("0.3"), Decimal("0.2"))

# Score bands: (lower bound, inclusive?, score), tried from the top; else 1.
REVENUE_SCORE_BANDS = (
    (Decimal("500000"), False, 5),
    (Decimal("150000"), True, 4),
    (Decimal("100000"), True, 3),
    (Decimal("50000"), True, 2),
)
USER_SCORE_BANDS = (
    (20_000, False, 5),
    (10_000, True, 4),
    (5_000, True, 3),
    (1_000, True, 2),
)

# Default size of the country leak report and the quick-win ease threshold.
COUNTRY_LEAK_TOP_K = 5
QUICK_WIN_MIN_EASE = 4
