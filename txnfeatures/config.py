"""Column roles, fixed word lists and tunable settings of the feature build.

Everything a job needs to know about the shape of the payment tables lives
here, so operators take column names as parameters and never hard-code them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

ID = "TransactionID"
LABEL = "isFraud"
TIME = "TransactionDT"
AMOUNT = "TransactionAmt"
CARD = "card1"

# Categorical columns that receive smoothed-rate and frequency encodings.
ENCODED_COLUMNS = (
    "ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain", "M1", "M2", "M3",
)

# Purchaser e-mail domains of the four large free webmail providers.
FREE_EMAIL_DOMAINS = ("gmail.com", "yahoo.com", "hotmail.com", "outlook.com")

# Browser names counted as common (compared with the lower-cased value).
COMMON_BROWSERS = ("chrome", "safari", "firefox", "edge")

# Screen widths counted as common.
COMMON_SCREEN_WIDTHS = (1920, 1366, 1280, 1024)

# Operating-system substrings, matched case-sensitively: output column -> substring.
OS_SUBSTRINGS = (("is_windows", "Windows"), ("is_ios", "iOS"), ("is_android", "Android"))

# Hour-of-day values counted as peak hours.
PEAK_HOURS = (12, 13, 18, 19, 20)

# Feature category rules, first match wins, on the lower-cased feature name.
CATEGORY_RULES = (
    ("temporal", ("velocity", "time", "hour", "day", "weekend", "night", "business", "cyclical", "sin", "cos")),
    ("amount", ("amt", "amount", "transactionamt", "decimal", "round", "log", "sqrt", "cbrt")),
    ("anomaly", ("anomaly", "outlier", "zscore", "extreme", "isolation")),
    ("frequency", ("frequency", "fraud_rate", "_count", "smooth")),
    ("interaction", ("interaction", "combo", "_x_")),
    ("identity", ("card", "addr", "email", "device", "id")),
    ("statistical", ("mean", "std", "median", "min", "max", "percentile", "rank")),
)
DEFAULT_CATEGORY = "original"

# Importance families for the insight summary; a feature may join several.
INSIGHT_FAMILIES = (
    ("temporal", ("hour", "day", "week", "time", "velocity", "sin", "cos")),
    ("amount", ("amt", "amount", "transaction")),
    ("device", ("device", "browser", "screen", "mobile", "desktop")),
    ("frequency", ("fraud_rate", "frequency")),
    ("interaction", ("interaction", "combo")),
    ("anomaly", ("anomaly", "zscore", "outlier", "consistency")),
)

# Raw columns that do not count as engineered in the insight summary.
RAW_INSIGHT_FEATURES = ("TransactionAmt", "TransactionDT", "card1", "card2", "card3")

# Columns of the landed CSV files, in header order, with their Spark types.
CSV_COLUMNS = (
    ("TransactionID", "bigint"), ("TransactionDT", "bigint"), ("TransactionAmt", "double"),
    ("ProductCD", "string"), ("card1", "bigint"), ("card2", "double"), ("card3", "double"),
    ("card4", "string"), ("card5", "double"), ("card6", "string"), ("addr1", "double"),
    ("addr2", "double"), ("dist1", "double"), ("dist2", "double"), ("P_emaildomain", "string"),
    ("R_emaildomain", "string"), ("C1", "double"), ("C2", "double"), ("D1", "double"),
    ("M1", "string"), ("M2", "string"), ("M3", "string"),
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
SECONDS_PER_WEEK = 604800


@dataclass(frozen=True)
class FeatureConfig:
    """Settings of the feature build; the defaults reproduce the standard feature set."""

    velocity_windows_hours: tuple[int, ...] = (1, 24, 168)
    outlier_threshold: float = 2.0
    smoothing_alpha: float = 10.0
    contamination: float = 0.1
    zscore_threshold: float = 3.0
    seed: int = 42
    min_category_frequency: int = 5
    amount_percentiles: tuple[float, ...] = (0.25, 0.5, 0.75, 0.95)
    encoded_columns: tuple[str, ...] = ENCODED_COLUMNS
    calendar_origin: str = "2017-12-01 00:00:00"
    # Column pairs crossed as "<a>_<b>_combo".
    crosses: tuple[tuple[str, str], ...] = (
        ("ProductCD", "card4"), ("P_emaildomain", "R_emaildomain"), ("addr1", "addr2"))
    epsilon: float = 1e-6
    # Floor hour and day before deriving flags (the default keeps them fractional).
    floor_clock: bool = False
    # Subtract a training row's own label from its category encoding.
    leave_one_out: bool = False
    # Selection thresholds.
    max_missing_share: float = 0.9
    correlation_threshold: float = 0.7
    forest_trees: int = 100
    forest_sample: int = 256
    forest_depth: int = 8
    extra: dict = field(default_factory=dict)
