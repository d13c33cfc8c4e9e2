"""Column names, physical limits and policy thresholds shared by all jobs."""

from datetime import date

# Machine quality classes, from low to high. Each class's index is its type code.
MACHINE_TYPES = ("L", "M", "H")

SENSORS = ("air_temp_k", "process_temp_k", "rpm", "torque_nm", "tool_wear_min")

# Input features, in the order the model expects.
FEATURES = (
    "type_code",
    "air_temp_k",
    "process_temp_k",
    "temp_diff",
    "rpm",
    "torque_nm",
    "tool_wear_min",
    "power_w",
    "tool_wear_torque",
    "osf_risk",
)
CONTINUOUS_FEATURES = FEATURES[1:]

LABEL = "machine_failure"
CLASS_NAMES = ("No Failure", "Failure")

# Tool wear, heat dissipation, power, overstrain and random failure.
FAILURE_MODES = ("twf", "hdf", "pwf", "osf", "rnf")

# Physical failure limits. Heat dissipation fails below both of the first two; overstrain is in min * Nm.
MIN_TEMP_DIFF_K = 8.6
MIN_COOLING_RPM = 1380
MIN_POWER_W = 3500
MAX_POWER_W = 9000
OVERSTRAIN_LIMITS = {"L": 11000, "M": 12000, "H": 13000}

# Training policy: random seed, minimum dataset sizes, and weight multipliers for rare failures.
SEED = 42
MIN_STABLE_ROWS = 20
MIN_ADEQUATE_ROWS = 100
MIN_TRAIN_ROWS = 10
MIN_TEST_ROWS = 5
MIN_FAILURE_EXAMPLES = 50
FAILURE_BOOSTS = {"H": 8.0, "M": 1.2}

# A failure is predicted above this probability.
ALERT_THRESHOLD = 0.5

# Drift policy: significance level, status thresholds (percent of features drifted), and retraining schedule.
DRIFT_SIGNIFICANCE = 0.05
DRIFT_GOOD_PCT = 10
DRIFT_RETRAIN_PCT = 30
RETRAIN_EVERY_MONTHS = 3
BASELINE_END = date(2025, 4, 1)

# Fairness policy: expected machine type distribution, per-type thresholds, and cross-type thresholds.
EXPECTED_TYPE_MIX = {"L": 0.5, "M": 0.3, "H": 0.2}
MAX_BIAS_SCORE = 0.1
MAX_ERROR_RATE_GAP = 0.15
MAX_FNR_DIFFERENCE = 0.05
MAX_FNR_RATIO = 2.0
MAX_FNR = 0.08
PARITY_GOOD = 0.05
PARITY_SIGNIFICANT = 0.10

RETENTION_YEARS = 15
