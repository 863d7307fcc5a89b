"""Input tables for the built-in jobs, each stored as ``<data_dir>/<name>.parquet``.

A table may be a single file or a folder of files. Schemas are declared explicitly to avoid schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallgrove.sources import filesystem

SCHEMAS = {
    "applicants": """
        application_id bigint, batch_name string, age int, gender int, education_level int,
        experience_years int, previous_companies int, distance_from_company double,
        interview_score double, skill_score double, personality_score double,
        recruitment_strategy int, hiring_decision int""",
    "hiring_files": "file_id bigint, feed string, delivered_at timestamp, body string",
    "water_samples": """
        sample_id bigint, sensor_id bigint, sampled_at timestamp, ph double, hardness double,
        solids double, chloramines double, sulfate double, conductivity double,
        organic_carbon double, trihalomethanes double, turbidity double, potability int""",
    "water_requests": """
        request_id bigint, sensor_id bigint, sent_at timestamp, received_at timestamp, body string""",
    "patients": """
        patient_id bigint, care_group_id bigint, age int, bmi double, gen_hlth int, ment_hlth int,
        phys_hlth int, high_bp int, high_chol int, chol_check int, hvy_alcohol_consump int,
        stroke int, diff_walk int, fruits int, veggies int, phys_activity int, diabetes int""",
    "tree_nodes": """
        model_name string, model_kind string, tree_no int, node_no int, feature string,
        threshold double, left_no int, right_no int, missing_left boolean, leaf_value double,
        gain double, cover bigint""",
    "run_reports": """
        report_id bigint, run_id bigint, experiment_id bigint, run_name string, run_date date,
        started_at timestamp, logged_at timestamp, run_status string,
        params array<struct<k string, v string>>, metrics array<struct<k string, v double>>,
        artifacts array<struct<k string, v string>>""",
    "card_steps": """
        episode_id bigint, step_no int, policy_name string, logged_at timestamp, player_sum int,
        dealer_card int, usable_ace boolean, action_code int, reward double, done boolean,
        truncated boolean""",
    "lander_steps": """
        episode_id bigint, step_no int, policy_name string, logged_at timestamp,
        observation array<double>, thrust array<double>, reward double, done boolean,
        truncated boolean""",
    "paper_files": "paper_id bigint, corpus_id bigint, file_name string, uploaded_at timestamp, body binary",
    "questions": """
        question_id bigint, corpus_id bigint, asked_at timestamp, lang string, question string,
        expected string""",
    "word_vectors": "token string, embedding array<float>",
    "search_snippets": "snippet_id bigint, source_kind string, body string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Limits the input per core in each micro-batch when processing a backlog.
_BATCH_BYTES_PER_CORE = 256 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def compute_table_fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Hash the names, sizes and modification times of the tables' files without opening them."""
    paths = [f"{data_dir}/{name}.parquet" for name in names]
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    digest = F.bit_xor(
        F.xxhash64(F.substring_index("path", "/", -1), "length", "modificationTime")
    )
    return files.select(F.format_string("%d files, %x", F.count("*"), digest)).first()[
        0
    ]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming file source."""
    path = f"{data_dir}/{name}.parquet"
    if filesystem.is_file(spark, path):
        # The file source only accepts folders and globs, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
