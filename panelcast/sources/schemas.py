"""Schemas for all input and output tables."""

from collections.abc import Iterable, Mapping

from panelcast.functions.numeric import MONEY_TYPE, MONEY_TOTAL_TYPE
from panelcast.settings import EXPORT_HEADERS, NEURAL_MODELS, TARGETS, TREE_MODELS

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def forecast_columns(models: Iterable[str]) -> list[str]:
    """Return the two forecast column names for each model."""
    return [f"{model}_{forecast}" for model in models for forecast in TARGETS.values()]


LOG_FIELDS = dict.fromkeys(EXPORT_HEADERS, "string")
RAW_LOG = {"row_seq": "bigint", "export_date": "date", **LOG_FIELDS}
EXPORT_FILES = {"file_id": "bigint", "file_name": "string", "csv_text": "string"}
EXPORT_RECORDS = {"file_id": "bigint", "record_no": "bigint", **LOG_FIELDS}
HOLIDAYS = {"holiday_date": "date"}

MEALS = {
    "row_seq": "bigint",
    "export_date": "date",
    "employee_id": "bigint",
    "department": "string",
    "checkin_time": "timestamp_ntz",
    "meal_type": "string",
    "shift": "string",
    "amount": MONEY_TYPE,
    "price_mismatch": "boolean",
    "bonus_meal_raw": "string",
    "cumulative_raw": "string",
    "reason": "string",
}
# Clean log columns used in downstream computations; the rest are pass-through columns.
ANALYSED_MEALS = {
    name: dtype
    for name, dtype in MEALS.items()
    if name not in ("export_date", "bonus_meal_raw", "cumulative_raw", "reason")
}
EXPORTED_MEALS = {
    **ANALYSED_MEALS,
    "row_seq": "struct<file_id: bigint, record_no: bigint>",
}

HOURLY_DEMAND = {
    "hour_start": "timestamp_ntz",
    "shift": "string",
    "n_meals": "bigint",
    "n44": "bigint",
    "n70": "bigint",
}
DAILY_PORTIONS = {
    "date": "date",
    "meal_type": "string",
    "n_meals": "bigint",
    "total_amount": MONEY_TOTAL_TYPE,
}

DAILY = {
    "employee_id": "bigint",
    "date": "date",
    "department": "string",
    "total_amount": MONEY_TYPE,
    "n_meals": "bigint",
    "n_viet": "bigint",
    "n_chay": "bigint",
    "n_au": "bigint",
}
GRID = {
    **DAILY,
    "has_checkin": "int",
    "is_weekend": "boolean",
    "is_public_holiday": "boolean",
    "is_workday": "boolean",
}

MONTHLY_TOTALS = {
    "employee_id": "bigint",
    "department": "string",
    "month": "date",
    "n44": "bigint",
    "n70": "bigint",
    "total_meals": "bigint",
    "total_amount": MONEY_TYPE,
    "days_with_meal": "bigint",
    "calendar_days": "bigint",
}

LAG_STEPS = (1, 2, 3)
LAGGED_MEASURES = ("n44", "n70", "total_meals", "days_with_meal", "total_amount")
COUNT_LAGS = {
    f"{target}_lag_{lag}": "bigint" for target in TARGETS for lag in LAG_STEPS
}

PANEL = {
    **MONTHLY_TOTALS,
    "expected_amount": MONEY_TYPE,
    "amount_diff": MONEY_TYPE,
    **COUNT_LAGS,
    "n44_mean_3m": "double",
    "n70_mean_3m": "double",
    "au_share": "double",
    "au_share_3m": "double",
    "tenure_months": "bigint",
}

LAG_FEATURES = {
    f"{measure}_lag_{lag}": MONTHLY_TOTALS[measure]
    for measure in LAGGED_MEASURES
    for lag in LAG_STEPS
}
ROLLING_FEATURES = {
    "n44_mean_3m": "double",
    "n70_mean_3m": "double",
    "total_meals_mean_3m": "double",
    "n44_std_3m": "double",
    "n70_std_3m": "double",
    "total_meals_std_3m": "double",
    "au_share_3m": "double",
}
ATTENDANCE_FEATURES = {
    "working_days": "bigint",
    "tenure_months": "bigint",
    "meal_momentum_1_2": "double",
    "attendance_rate_lag1": "double",
    "au_ratio_lag1": "double",
}
DEPARTMENT_FEATURES = {"dept_enc_n44": "double", "dept_enc_n70": "double"}

# Models use only these columns, which prevents leakage from keys, labels and same-month measures.
MODEL_FEATURES = {
    **LAG_FEATURES,
    **ROLLING_FEATURES,
    **ATTENDANCE_FEATURES,
    **DEPARTMENT_FEATURES,
}
FEATURE_TABLE = {**MONTHLY_TOTALS, **MODEL_FEATURES}

FORECAST_KEY = {"employee_id": "bigint", "month": "date"}
LABELLED_KEY = {**FORECAST_KEY, "n44": "bigint", "n70": "bigint"}
TRAINING_TABLE = {**LABELLED_KEY, **MODEL_FEATURES}
TREE_FORECASTS = {
    **LABELLED_KEY,
    **dict.fromkeys(forecast_columns(TREE_MODELS), "double"),
}
NEURAL_FORECASTS = {
    **FORECAST_KEY,
    **dict.fromkeys(forecast_columns(NEURAL_MODELS), "double"),
}
DEPLOYED_FORECASTS = {
    **FORECAST_KEY,
    "model": "string",
    **dict.fromkeys(TARGETS, "bigint"),
    **dict.fromkeys([*TARGETS.values(), "pred_cost"], "double"),
    "trained_through": "date",
    "n_train_rows": "bigint",
}

METRICS = dict.fromkeys(
    ("mae_cost", "rmse_cost", "wape_pct", "mae_n44", "mae_n70"), "double"
)
MODEL_LEADERBOARD = {"model": "string", **METRICS}
BLEND_LEADERBOARD = {"technique": "string", "members": "string", **METRICS}
BUDGET_REPORT = {
    "month": "date",
    "actual_cost": "bigint",
    "pred_cost": "double",
    "bias_pct": "double",
}

ROLLING_FORECAST = {
    **FORECAST_KEY,
    "department": "string",
    "n_months": "bigint",
    "p44": "double",
    "p70": "double",
    "pred_cost": "double",
}
MONITORED_BUDGET = {
    "month": "date",
    "n_employees": "bigint",
    "actual_cost": "bigint",
    "pred_cost": "double",
    "mae_cost": "double",
    "bias_pct": "double",
    "within_tolerance": "boolean",
}

NETWORK_UNITS = {
    "unit_id": "bigint",
    "input_weights": "array<double>",
    "bias": "double",
    "out44": "double",
    "out70": "double",
}
