"""Column definitions and shared settings for the diabetes jobs."""

from fractions import Fraction

from tallgrove.operators.learning.roles import ColumnRoles

# Feature columns, in training order.
FEATURES = (
    "age",
    "bmi",
    "gen_hlth",
    "ment_hlth",
    "phys_hlth",
    "high_bp",
    "high_chol",
    "chol_check",
    "hvy_alcohol_consump",
    "stroke",
    "diff_walk",
    "fruits",
    "veggies",
    "phys_activity",
)
LABEL = "diabetes"
KEY = ("patient_id",)
CARE_GROUP_COLUMN = "care_group_id"
PATIENT_ROLES = ColumnRoles(KEY, LABEL, FEATURES)
STORED_MODEL_NAME = "diabetes"

# Risk factors that always get a partial dependence plot.
CHARTED_FEATURES = ("gen_hlth", "bmi", "age", "high_bp", "high_chol")

# Random seed, test fraction, sample size for partial dependence, and permutations per feature.
SEED = 42
TEST_SIZE = Fraction(1, 3)
SAMPLE_SIZE = 1_000
PERMUTATION_REPEATS = 30
