"""Fixtures that provide a synthetically corrupted copy of the sample tables for the job tests."""

import random
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallgrove.sources.tables import SCHEMAS
from tests.support import INF, NAN

# Maps each table that may be corrupted to (non-nullable columns, whether duplicate rows are allowed).
TABLE_CONSTRAINTS = {
    "applicants": (("application_id", "batch_name"), False),
    "hiring_files": (("file_id", "feed", "delivered_at"), False),
    "water_samples": (("sample_id",), True),
    "water_requests": (("request_id", "received_at"), True),
    "patients": (("patient_id",), False),
    "run_reports": (
        (
            "report_id",
            "run_id",
            "experiment_id",
            "started_at",
            "logged_at",
            "run_status",
        ),
        True,
    ),
    "card_steps": (("episode_id", "step_no", "policy_name", "logged_at"), True),
    "lander_steps": (("episode_id", "step_no", "policy_name", "logged_at"), True),
    "paper_files": (("paper_id", "corpus_id", "file_name", "uploaded_at"), False),
    "questions": (("question_id", "asked_at"), False),
    "search_snippets": (("snippet_id", "source_kind"), False),
    "embeddings": (("vec_id",), False),
}


@pytest.fixture(scope="session")
def dirty_tables(small_tables, tmp_path_factory):
    """Copy the tables with injected nulls, NaNs, infinities and duplicates, each shuffled into three files."""
    root = tmp_path_factory.mktemp("dirty")
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(f"{small_tables}/{name}.parquet")
        rows = table.to_pylist()
        if name in TABLE_CONSTRAINTS:
            required_cols, allows_duplicates = TABLE_CONSTRAINTS[name]
            rows = [
                {
                    k: v if k in required_cols else _corrupt_value(v, rng)
                    for k, v in row.items()
                }
                for row in rows
            ]
            if allows_duplicates:
                key_cols = (
                    required_cols[:2]
                    if "step_no" in required_cols
                    else required_cols[:1]
                )
                rows = list(
                    {tuple(row[key] for key in key_cols): row for row in rows}.values()
                )
                rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * (
                    len(rows) // 2
                )
        rng.shuffle(rows)
        Path(root, f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                root / f"{name}.parquet/{part}.parquet",
            )
    return str(root)


@pytest.fixture(scope="session", params=["small_tables", "dirty_tables"])
def tables(request):
    """Parametrize a test over the sample tables and their corrupted copy."""
    return request.getfixturevalue(request.param)


def _corrupt_value(value, rng: random.Random):
    if rng.random() > 0.02:
        return value
    if isinstance(value, float):
        return rng.choice([None, NAN, INF, -INF])
    if isinstance(value, list):
        return rng.choice([None, [], [None, *value[1:]], value + value[::-1]])
    return None
