"""The road-crash recipe: column roles, codes and constants in one place.

The operators are generic; this module names the crash columns they act on
and the code values that the records office uses.
"""

KEY = "accident_no"
VERSION = "load_ts"
LABEL = "severity"

# Severity code of a fatal crash, and the display names of the two classes.
FATAL_CODE = "1"
CLASS_NAMES = {0: "Non-Fatal", 1: "Fatal"}

# Invalid weekday code, removed before any statistic is taken.
DAY_INVALID = "0"
# Speed-zone codes that mean "not known".
SPEED_SENTINELS = ["777", "888", "999"]
# Police-attendance code that means "unknown".
POLICE_UNKNOWN = "9"
# Fill value for missing location categories, and the bucket for rare values.
UNKNOWN = "UNKNOWN"
OTHER = "OTHER"
# How many of the most frequent values bucketing keeps.
TOP_ROAD_TYPES = 10
TOP_DCA_CODES = 25

# Numeric features of the cleaned table, in encoded order.
NUMERIC_FEATURES = [
    "accident_type", "day_of_week", "no_of_vehicles", "police_attended", "road_geometry",
    "light_condition", "speed_zone", "total_vehicles", "max_vehicle_damage", "total_persons",
    "year", "month", "hour",
]
# Categorical features of the cleaned table, in encoded order.
CATEGORICAL_FEATURES = ["dca_code", "node_type", "deg_urban_name", "road_type"]
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Categories by which rates and metrics are broken down.
SEGMENTS = ["speed_zone", "light_condition", "road_geometry", "accident_type", "deg_urban_name",
            "node_type", "road_type"]

# The valid severity and weekday codes.
SEVERITY_CODES = ["1", "2", "3", "4"]
DAY_CODES = ["1", "2", "3", "4", "5", "6", "7"]


# Experiment settings used when none are given.
DEFAULT_SETTINGS = {
    "model": "logistic_regression",
    "class_weight": "balanced",
    "random_state": 42,
    "max_iter": 1000,
    "n_estimators": 100,
    "threshold": 0.5,
    "drop_columns": [],
}

MODEL_NAMES = {
    "logistic_regression": "Logistic Regression",
    "random_forest": "Random Forest",
    "gradient_boosting": "Gradient Boosting",
}
