"""Business parameters of the funnel model.

Values here are part of the data model: stage and type ids, the referral prefix in quote
notes, the ticket and SLA bands, tolerances and the accepted ranges of the source gate.
"""

from __future__ import annotations

import datetime as dt

# Quote types and stages.
SALE_TYPE_ID = 1
OPEN_STAGES = (1, 2, 3, 4, 5)
WON_STAGE = 6
LOST_STAGE = 7
CLOSED_STAGES = (WON_STAGE, LOST_STAGE)

# Channel 9 is "other"; referrals typed into the notes mostly land there.
OTHER_CHANNEL_ID = 9

# Recorded close date used by the source system for "unknown".
SENTINEL_CLOSE = dt.datetime(1900, 1, 1, 0, 0, 0)

# Quote notes that start with this prefix carry a free-text referrer.
REFERRAL_PREFIX = "Indicação:"
# new_value of an audit row written when a quote is created.
CREATION_MARKER = "(criação)"

# Header gross against the sum of its active lines: differences above this are mismatches.
ITEM_TOLERANCE = "0.05"

# Calendar span of the model.
CALENDAR_START = dt.date(2021, 1, 1)
CALENDAR_END = dt.date(2027, 12, 31)
# First month of the funnel snapshot.
SNAPSHOT_START = dt.date(2021, 1, 1)

# Ticket bands on gross value: inclusive upper bounds of bands 1-4; band 5 is above the last.
VALUE_BAND_TOPS = ("20000.00", "70000.00", "200000.00", "400000.00")
VALUE_BAND_LABELS = ("Up to 20k", "20k to 70k", "70k to 200k", "200k to 400k", "Above 400k")

# SLA bands on a percentage: cut points, upper bound inclusive, 0 inside the first band.
SLA_CUTS = (0, 10, 15, 25, 40, 100)
CONVERSION_BAND_LABELS = ("Critical", "Poor", "Fair", "Good", "Excellent")
LOSS_BAND_LABELS = ("Excellent", "Good", "Fair", "Poor", "Critical")

# Channel groups: label and sort order.
CHANNEL_GROUP_LABELS = {
    "ARCHITECTS": ("Architects", 1),
    "BUILDERS": ("Builders", 2),
    "CUSTOMER_REFERRAL": ("Customer referral", 3),
    "OWN": ("Own channels", 4),
}
OTHER_CHANNEL_LABEL = ("Other", 5)
PARTNERSHIP_GROUPS = ("ARCHITECTS", "BUILDERS")

# Roles that appear in the seller dimension.
SELLER_ROLES = ("SELLER", "SUPERVISOR", "DESIGNER")

# Commission kinds and the quote column holding the agreed rate of each.
COMMISSION_RATE_COLUMNS = {
    "SELLER": "seller_rate",
    "PARTNER": "partner_rate",
    "DESIGNER": "designer_rate",
}
SUPERVISOR_KIND = "SUPERVISOR"

# Maturity rules of the gates.
MATURE_DAYS = 180
STEP_GRACE_DAYS = 60
COMMISSION_GRACE_DAYS = 45
LATE_PAYMENT_DAYS = 5

# Simulator rules kept as table jobs.
SELLER_RATE_TIERS = (("0", "1.00"), ("10", "0.75"))  # discount_pct upper bound -> rate
SELLER_RATE_ABOVE = "0.50"
DOWN_PAYMENT_PCT = "30"
FIRST_DUE_DAYS = 3
INSTALLMENT_INTERVAL_DAYS = 30
DESIGNER_RATE = "0.25"
SUPERVISOR_RATE = "0.10"
COMMISSION_PAY_DELAY_DAYS = 30

# Accepted inclusive ranges of the source acceptance gate, calibrated on the full-size
# operational data set (volumes are absolute counts there).
QUOTES_PER_YEAR_RANGES = {
    2021: (1380, 1620),
    2022: (1610, 1890),
    2023: (2160, 2540),
    2024: (2530, 2970),
    2025: (3220, 3780),
    2026: (2350, 2800),
}
LINE_ROWS_RANGE = (150_000, 450_000)
AUDIT_ROWS_RANGE = (250_000, 900_000)
MATURE_CONVERSION_RANGES = {
    2021: (0.075, 0.115),
    2022: (0.115, 0.155),
    2023: (0.165, 0.205),
    2024: (0.215, 0.265),
    2025: (0.285, 0.345),
    2026: (0.40, 0.58),
}
OPEN_SHARE_RANGE = (0.10, 0.36)
ACTIVE_SELLERS_RANGES = {
    2021: (7, 7),
    2022: (8, 9),
    2023: (12, 13),
    2024: (15, 16),
    2025: (19, 20),
    2026: (21, 22),
}
CHANNEL_MIX_RANGES = {
    "architects_first": (0.06, 0.14),
    "architects_current": (0.23, 0.33),
    "own_first": (0.54, 0.69),
    "own_current": (0.34, 0.48),
    "partner_current": (0.27, 0.39),
}
SEASONALITY_RANGE = (2.4, 3.8)
TICKET_RANGES = {
    "gross_median": (55_000, 110_000),
    "gross_p90": (300_000, 650_000),
    "net_median_won": (22_000, 80_000),
}
DISCOUNT_COMMISSION_RANGES = {
    "discount_rate": (0.07, 0.16),
    "commission_rate": (0.005, 0.011),
}
DAYS_TO_CLOSE_RANGES = {
    "won_median_days": (7, 22),
    "lost_median_days": (50, 110),
}
REPEAT_CUSTOMERS_RANGE = (0.08, 0.25)
DEFECT_RATE_RANGES = {
    "sentinel_close": (0.010, 0.035),
    "closed_before_created": (0.0005, 0.008),
    "zero_value": (0.005, 0.030),
    "no_follow_up": (0.15, 0.55),
    "won_without_step": (0.02, 0.20),
}
INTEGRITY_RANGES = {
    "header_vs_items": (0.0, 0.012),
    "no_items": (0.0, 0.001),
    "win_no_receivable": (0.0, 0.03),
    "win_no_commission": (0.0, 0.03),
    "stage_matches_trail": (0.999, 1.0),
    "close_date_coherent": (0.96, 1.0),
}
