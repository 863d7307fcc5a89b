"""Schemas, constants and business rules shared by the hiring jobs."""

from __future__ import annotations

from datetime import date, time
from fractions import Fraction

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame

from tallgrove.functions.decisions import label_by_threshold
from tallgrove.operators.learning.classifiers import ModelSize
from tallgrove.operators.learning.roles import ColumnRoles
from tallgrove.operators.records import Field
from tallgrove.operators.sampling import Holdout, stratified_holdout
from tallgrove.operators.schedule import FeedSchedule

# Source file fields, in their usual order, mapped to target columns.
FEATURE_FIELDS = (
    Field("Age", "age", whole=True),
    Field("Gender", "gender", whole=True),
    Field("EducationLevel", "education_level", whole=True),
    Field("ExperienceYears", "experience_years", whole=True),
    Field("PreviousCompanies", "previous_companies", whole=True),
    Field("DistanceFromCompany", "distance_from_company"),
    Field("InterviewScore", "interview_score"),
    Field("SkillScore", "skill_score"),
    Field("PersonalityScore", "personality_score"),
    Field("RecruitmentStrategy", "recruitment_strategy", whole=True),
)
CSV_FIELDS = (*FEATURE_FIELDS, Field("HiringDecision", "hiring_decision", whole=True))
CSV_COLUMNS = tuple(field.column for field in CSV_FIELDS)

LABEL = "hiring_decision"
CATEGORICAL_FEATURES = ("gender", "education_level", "recruitment_strategy")
NUMERIC_FEATURES = tuple(
    field.column for field in FEATURE_FIELDS if field.column not in CATEGORICAL_FEATURES
)
APPLICANT_ROLES = ColumnRoles(
    ("application_id",), LABEL, NUMERIC_FEATURES, CATEGORICAL_FEATURES
)
CSV_LINE_ROLES = ColumnRoles(
    ("file_id", "line_no"), LABEL, NUMERIC_FEATURES, CATEGORICAL_FEATURES
)

REFERENCE_BATCH = "data_1"
UPLOAD_FEED = "uploads"

# Monthly runs start at 15:00 UTC on the 5th. The second feed is effective from November 2024.
MONTHLY_FEEDS = FeedSchedule(
    {"data_1": date.min, "data_2": date(2024, 11, 1)}, deadline=time(15)
)
MANUAL_FEEDS = FeedSchedule({"data_1": date.min})
TRAINING_FEEDS = tuple(MONTHLY_FEEDS.in_force_from)
FIRST_RUN_DATE = date(2024, 10, 5)
LATEST_RUN_DATE = date(2025, 4, 5)

# Random seed, test set fraction, and number of folds for hyperparameter search and calibration.
SEED = 42
TEST_SIZE = Fraction(1, 5)
NUM_FOLDS = 3

# Minimum probability (inclusive) for a hire decision, and the labels and field used in responses.
HIRE_THRESHOLD = 0.4
DECISION_LABELS = ("No contratado", "Contratado")
RESPONSE_FIELD = "Predicción"

STORED_FOREST_NAME = "hiring_forest"
STORED_MODEL_NAMES = (STORED_FOREST_NAME, "hiring_boost_deep", "hiring_boost_light")

# Random forest hyperparameter grid for the manual job. A max_depth of None means unlimited.
FOREST_PARAM_GRID = {
    "trees": (100, 200, 500),
    "max_depth": (None, 5, 10, 20),
    "min_leaf": (1, 2, 5),
    "max_features": ("sqrt", "log2", "0.5"),
}

# Cap the training rows for hyperparameter search: its forests are deep, so model size grows with row count.
MAX_SEARCH_ROWS = 50_000


def build_candidate_classifiers(
    size: ModelSize | str = "validated",
) -> dict[str, Estimator]:
    """Build the three candidate classifiers compared in each monthly run."""
    size = ModelSize.of(size)
    return {
        "forest": size.forest(SEED),
        "boost_deep": size.boosted("deep", SEED),
        "boost_light": size.boosted("light", SEED),
    }


def make_holdout(df: DataFrame, roles: ColumnRoles = APPLICANT_ROLES) -> Holdout:
    """Create a stratified 80/20 train/test split."""
    return stratified_holdout(df, roles.key, roles.label, TEST_SIZE, SEED)


def decision() -> Column:
    """Return the ``decision`` column, derived by applying ``HIRE_THRESHOLD`` to ``probability``."""
    return label_by_threshold("probability", HIRE_THRESHOLD, DECISION_LABELS).alias(
        "decision"
    )
