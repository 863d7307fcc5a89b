"""Tests for text model calls, routing and supervisors. All questions, responses and API keys are synthetic."""

import io
import json
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from tallgrove.execution import create_local_dataframe
from tallgrove.operators.retrieval.answering import GeneratorConfig, generate_answers
from tallgrove.operators.retrieval.embedding import WordVectors
from tallgrove.operators.retrieval.routing import Route, Router, route_questions
from tallgrove.operators.retrieval.search_agent import KeywordSearch, answer_by_search
from tallgrove.operators.retrieval.supervisor import (
    CoverageSupervisor,
    ModelSupervisor,
    run_supervisor,
)
from tallgrove.operators.retrieval.text_models import (
    HostedModel,
    ModelConfigError,
    Prompt,
)
from tallgrove.plans.papers.answers import answer_questions, load_generator_config
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def embedder(spark):
    words = [("tarifa", [1.0, 0.0]), ("noticias", [0.0, 1.0])]
    return WordVectors(
        create_local_dataframe(spark, words, "token string, embedding array<float>")
    )


def questions(spark, *texts):
    rows = [(question_id, 1, text) for question_id, text in enumerate(texts)]
    return create_local_dataframe(
        spark, rows, "question_id bigint, corpus_id bigint, question string"
    )


def make_stub_route(name, description, answer_col):
    def handler(questions_df):
        return questions_df.withColumns(
            {"answer": answer_col, "error": F.lit(None).cast("string")}
        )

    return Route(name, description, handler)


def test_failed_calls_retry_twice_then_record_error(spark):
    call_counts = {}

    def flaky_model(prompt):
        call_counts[prompt.text] = call_counts.get(prompt.text, 0) + 1
        if call_counts[prompt.text] <= int(prompt.text):
            raise TimeoutError("busy")
        return "done"

    rows = [(failure_count, "", "") for failure_count in ("0", "2", "3", None)]
    prompts_df = create_local_dataframe(
        spark, rows, "prompt string, context string, question string"
    )
    answers_df = generate_answers(
        prompts_df, GeneratorConfig(flaky_model, pause_seconds=0, calls_per_task=2)
    ).drop("context", "question")
    expected = [
        ("0", "done", None, 1),
        ("2", "done", None, 3),
        ("3", None, "TimeoutError: busy", 3),
    ]
    assert_same_rows(answers_df, [*expected, (None, None, None, 0)])


def test_non_text_response_is_recorded_as_row_error(spark):
    responses = {
        "list": ["a"],
        "null": None,
        "half a character": "\ud800",
        "text": "fine",
    }
    prompts_df = create_local_dataframe(
        spark,
        [(kind, "", "") for kind in responses],
        "prompt string, context string, question string",
    )
    answers_df = generate_answers(
        prompts_df,
        GeneratorConfig(lambda prompt: responses[prompt.text], pause_seconds=0),
    )
    expected = [
        (kind, "fine" if kind == "text" else None, kind != "text") for kind in responses
    ]
    assert_same_rows(
        answers_df.select("prompt", "answer", F.col("error").isNotNull()), expected
    )


@pytest.mark.parametrize(
    ("key_variable", "requests"), [("ABSENT_MODEL_KEY", 0), (None, 1)]
)
def test_missing_or_rejected_api_key_is_not_retried(key_variable, requests):
    sent_requests = []

    def raise_unauthorized(request, timeout):
        sent_requests.append(request)
        raise HTTPError(request.full_url, 401, "Unauthorized", None, None)

    model = HostedModel(
        "https://models.example/chat",
        "small",
        key_variable,
        open_url=raise_unauthorized,
    )
    with pytest.raises(ModelConfigError):
        GeneratorConfig(model).ask(Prompt("", "", ""))
    assert len(sent_requests) == requests


def test_reading_persisted_answers_does_not_call_model(spark, embedder, folder):
    call_count = spark.sparkContext.accumulator(0)

    def echo_model(prompt):
        call_count.add(1)
        return prompt.text

    schema = "paper_id bigint, corpus_id bigint, file_name string, body binary"
    files_df = create_local_dataframe(
        spark, [(1, 1, "a.txt", b"tarifa {question} $1 \\")], schema
    )
    template = "{{{language}}} {context} / {question}"
    questions_df = questions(spark, "tarifa {context}", "otra")
    answers_df = answer_questions(
        questions_df, files_df, embedder, folder, template, GeneratorConfig(echo_model)
    )
    for _ in range(2):
        assert_same_rows(
            answers_df.select("answer"),
            [("{español} tarifa {question} $1 \\ / tarifa {context}",), (None,)],
        )
    assert call_count.value == 1


def test_hosted_model_request_uses_temperature_zero(monkeypatch):
    sent_requests = []

    def open_url(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": "sí"}}]}).encode()
        )

    monkeypatch.setenv("MODEL_KEY", "made-up-key")
    model = HostedModel(
        "https://models.example/chat", "small", "MODEL_KEY", open_url=open_url
    )
    assert model(Prompt("¿hola?", "", "")) == "sí"
    message = {"role": "user", "content": "¿hola?"}
    assert json.loads(sent_requests[0].data) == {
        "model": "small",
        "temperature": 0,
        "messages": [message],
    }
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-key"


def test_hosted_model_is_loaded_from_session_config(spark):
    session = spark.newSession()
    assert load_generator_config(session) is None
    session.conf.set("spark.tallgrove.textModel.url", "https://models.example/chat")
    session.conf.set("spark.tallgrove.textModel.name", "small")
    assert load_generator_config(session).model == HostedModel(
        "https://models.example/chat", "small"
    )


def test_routing_picks_one_handler_and_breaks_ties_by_route_order(spark, embedder):
    routes = [
        make_stub_route("rates", "tarifa", F.lit("A")),
        make_stub_route("news", "noticias", F.lit("B")),
    ]
    routed_df = route_questions(
        questions(spark, "NOTICIAS", "noticias tarifa", "otra", None), routes, embedder
    )
    expected = [(0, "news", "B"), (1, "rates", "A"), (2, None, None), (3, None, None)]
    assert_same_rows(routed_df["question_id", "route", "answer"], expected)
    with pytest.raises(ValueError, match="vague"):
        Router(spark, {"vague": "otra"}, embedder)


def test_coverage_supervisor_follows_up_on_uncovered_terms(spark, embedder):
    tools = [
        make_stub_route("rates", "tarifa", F.lit("tarifa alta")),
        make_stub_route("news", "noticias", F.lit("hoy")),
    ]
    supervisor = CoverageSupervisor(
        Router(spark, {tool.name: tool.description for tool in tools}, embedder),
        enough=1,
    )
    questions_df = questions(spark, "tarifa", "¿tarifa hoy?", "noticias ayer", None)
    result_df = run_supervisor(questions_df, tools, supervisor, max_turns=3)
    expected = [
        (0, ["rates"], ["tarifa"], "tarifa alta"),
        (1, ["rates", "news"], ["¿tarifa hoy?", "hoy"], "tarifa alta"),
        (2, ["news", "rates", "news"], ["noticias ayer"] * 3, "hoy"),
        (3, [], [], None),
    ]
    assert_same_rows(
        result_df["question_id", "findings.tool", "findings.query", "answer"], expected
    )
    assert_same_rows(
        result_df["question_id", "stop_reason"].filter("stop_reason != 'finished'"),
        [(2, "turn_limit")],
    )


def test_model_supervisor_answers_calls_tools_and_reports_unknown_tools(spark):
    def planner_model(prompt):
        if prompt.question == "easy":
            return "ANSWER: known"
        if prompt.question == "lost":
            return "ASK nobody: anything"
        return (
            "ANSWER: " + prompt.context
            if prompt.context
            else "ASK news: " + prompt.question
        )

    tools = [make_stub_route("news", "noticias", F.upper("question"))]
    result_df = run_supervisor(
        questions(spark, "easy", "hard", "lost"),
        tools,
        ModelSupervisor(GeneratorConfig(planner_model)),
    )
    expected = [
        (0, [], "known"),
        (1, ["news"], "news, asked 'hard': HARD"),
        (2, [], None),
    ]
    assert_same_rows(result_df["question_id", "findings.tool", "answer"], expected)
    assert_same_rows(
        result_df["question_id", "error"].dropna(),
        [(2, "could not go on to consult nobody")],
    )
    assert_same_rows(
        result_df["question_id", "stop_reason"].filter("stop_reason != 'finished'"),
        [(2, "unknown_tool")],
    )


def test_answer_by_search_accepts_custom_tools_and_agent(spark, embedder, folder):
    bodies = [
        "tarifa zz",
        "tarifa zz",
        "tarifa noticias aa",
        "noticias aa",
        "aa",
        "bb",
        None,
    ]
    keyword_search = KeywordSearch(
        create_local_dataframe(
            spark, enumerate(bodies), "snippet_id bigint, body string"
        ),
        embedder,
        8,
    )
    tools = {
        "keywords": keyword_search,
        "echo": lambda df: df.selectExpr("question_id", "question AS answer").dropna(),
    }

    def select_echo_hits(hits_df, tool_names):
        return hits_df.filter("source_kind = 'echo'")

    questions_df = questions(spark, "zz aa bb TARIFA", "tarifa zz", "aa", None)
    answers_df = answer_by_search(questions_df, tools, folder, select_echo_hits)
    assert_same_rows(
        answers_df["question_id", "answer"], questions_df["question_id", "question"]
    )
    hits_df = spark.read.parquet(f"{folder}/hits").filter("source_kind = 'keywords'")
    expected = [(0, 2, "aa", "tarifa n"), (1, 0, "zz", "tarifa z")]
    assert_same_rows(
        hits_df["question_id", "snippet_id", "keyword", "answer"], expected
    )
