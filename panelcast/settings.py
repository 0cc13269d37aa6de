"""Canteen domain constants: labels, prices and reporting rules."""

from datetime import date

# Log column names mapped to the card system's export headers, in reporting order.
EXPORT_HEADERS = {
    "employee_id": "Mã chấm công",
    "department": "Phòng ban",
    "meal_type_raw": "Khẩu phần ăn",
    "bonus_meal_raw": "Khẩu phần ăn bồi dưỡng",
    "shift_raw": "Ca ăn",
    "amount": "Thành tiền",
    "cumulative_raw": "Tổng tích lũy",
    "checkin_time": "Thời gian ăn",
    "status": "Trạng thái",
    "reason": "Lý do",
}

# The status of a swipe for which a meal was served.
VALID_STATUS = "Hợp lệ"

# The bracketed English labels of meals and shifts. They are unaffected by the encoding errors that
# often corrupt the surrounding Vietnamese text.
MEAL_LABELS = {
    "Vietnamese Meal": "viet",
    "Vegetarian Meal": "chay",
    "Western Meal": "au",
}
SHIFT_LABELS = ("Shift 1", "Office Hour Shift", "Shift 2", "Service Shift")
UNKNOWN_SHIFT = "unknown"

# List prices in dong. `n44` counts meals at the standard price and `n70` those at the premium price.
STANDARD_PRICE = 44_000
PREMIUM_PRICE = 70_000
MEAL_PRICES = {"viet": STANDARD_PRICE, "chay": STANDARD_PRICE, "au": PREMIUM_PRICE}
MEAL_TYPES = tuple(MEAL_PRICES)

# Display names of meal types and weekdays in reports.
MEAL_NAMES = {"viet": "Vietnamese", "chay": "Vegetarian", "au": "Western"}
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Every monthly table is keyed by these columns.
PANEL_KEY = ("employee_id", "month")

# The two target columns mapped to their prediction columns.
TARGETS = {"n44": "p44", "n70": "p70"}

# IDs of the learned models. Multi-model tables name their prediction columns `m1_p44`, `m1_p70` and so on.
TREE_MODELS = ("m1", "m2", "m3")
NEURAL_MODELS = ("m4", "m5")
MODELS = TREE_MODELS + NEURAL_MODELS

# Date ranges for the built-in queries. Baselines train from the first month in which three lags can exist.
BASELINE_START = date(2025, 10, 1)
VALIDATION_MONTHS = (date(2026, 5, 1), date(2026, 6, 1))
TEST_MONTHS = (date(2026, 7, 1), date(2026, 8, 1), date(2026, 9, 1))

# Minimum monthly spend per employee, in dong, for the medium and high spend tiers.
MEDIUM_SPEND = 300_000
HIGH_SPEND = 800_000

# Maximum allowed percentage error between a month's company-wide forecast and actual spend.
BUDGET_TOLERANCE_PCT = 10

# Relative tolerance below which scores are tied, so that floating-point noise never decides a comparison.
TIE_MARGIN = 1e-9
