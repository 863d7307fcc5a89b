"""Tests for the document retrieval jobs against a brute-force index and search."""

import io
import json
from collections import defaultdict
from functools import cache, partial
from statistics import fmean

import numpy as np
import pytest

from tallgrove.operators.retrieval.embedding import MAX_BROADCAST_VALUES, WordVectors
from tallgrove.operators.retrieval.index import StaleIndexError
from tallgrove.plans.papers import answers, assistant, indexing, search, sql
from tests import brute_force
from tests.support import (
    assert_same_rows,
    load_rows,
    get_physical_plan,
    run_sql,
    to_sorted_tuples,
)


@cache
def library(tables, size=1000):
    return brute_force.BruteForceIndex(
        load_rows(tables, "paper_files"), load_rows(tables, "word_vectors"), size
    )


def key(chunk):
    return chunk["paper_id"], chunk["page_no"], chunk["chunk_no"]


def questions_with_hits(tables):
    return [
        (question, library(tables).nearest(question, 3))
        for question in load_rows(tables, "questions")
    ]


def test_chunking_matches_brute_force(spark, tables):
    expected = [
        (*key(chunk), chunk["chunk_text"]) for chunk in library(tables).all_chunks
    ]
    assert_same_rows(indexing.paper_chunking(spark, tables), expected)


def test_page_extraction_returns_text_file_pages_from_mixed_input(spark, tables):
    assert_same_rows(
        indexing.pdf_page_extraction(spark, tables), run_sql(tables, sql.PAGES)
    )


def test_rebuild_overwrites_index(spark, tables, tiny_tables, folder):
    indexing.paper_index_build(spark, tiny_tables, folder, chunk_size=300)
    expected = [
        (
            *key(chunk),
            chunk["corpus_id"],
            chunk["chunk_text"],
            chunk["embedding"].tolist(),
        )
        for chunk in library(tables).chunks
    ]
    assert_same_rows(indexing.paper_index_build(spark, tables, folder), expected)


def test_index_refresh_keeps_latest_file_versions(spark, tables):
    files = sorted(
        load_rows(tables, "paper_files"),
        key=lambda file: (file["uploaded_at"], file["paper_id"]),
    )
    latest_ids = {
        (file["corpus_id"], file["file_name"]): file["paper_id"] for file in files
    }.values()
    columns = (
        "corpus_id",
        "file_name",
        "page_no",
        "chunk_no",
        "paper_id",
        "chunk_text",
    )
    expected = [
        (*(chunk[name] for name in columns), chunk["embedding"].tolist())
        for chunk in library(tables).chunks
        if chunk["paper_id"] in latest_ids
    ]
    assert len(latest_ids) < len(files)
    assert_same_rows(indexing.paper_index_refresh_stream(spark, tables), expected)


def test_similarity_search_matches_brute_force(spark, tables):
    expected = [
        (question["question_id"], rank, *key(hit), hit["distance"])
        for question, hits in questions_with_hits(tables)
        for rank, hit in enumerate(hits, start=1)
    ]
    assert_same_rows(search.chunk_similarity_search(spark, tables), expected)


def test_search_reuses_index_only_for_same_files_and_chunk_settings(
    spark, tiny_tables, small_tables, folder
):
    n_chunks = indexing.paper_index_build(
        spark, tiny_tables, folder, chunk_size=50, overlap=0
    ).count()
    prompts = answers.question_prompts(
        spark, tiny_tables, folder, chunk_size=50, overlap=0
    )
    max_length = prompts.selectExpr("max(length(context))").first()[0]
    assert (
        max_length <= 3 * 50 + 4
        and spark.read.parquet(f"{folder}/index/section=accepted").count() == n_chunks
    )
    with pytest.raises(StaleIndexError):
        search.chunk_similarity_search(spark, tiny_tables, folder)
    with pytest.raises(StaleIndexError):
        search.chunk_similarity_search(
            spark, small_tables, folder, chunk_size=50, overlap=0
        )


def test_mmr_search_matches_brute_force(spark, tables):
    expected = [
        (question["question_id"], rank, *key(hit), hit["cosine"])
        for question in load_rows(tables, "questions")
        for rank, hit in enumerate(library(tables).diverse(question, 3), start=1)
    ]
    assert_same_rows(search.chunk_mmr_search(spark, tables), expected)


def test_approximate_search_has_high_recall_and_exact_distances(spark, tables):
    result = search.chunk_search_approx(spark, tables)
    assert "_cell" in get_physical_plan(result)
    actual = to_sorted_tuples(result)
    ground_truth = {
        question["question_id"]: {key(hit): hit["distance"] for hit in hits}
        for question in load_rows(tables, "questions")
        if (
            hits := library(tables).nearest(
                question, len(library(tables).chunks), everywhere=True
            )
        )
    }
    assert {row[:2] for row in actual} == {
        (question_id, rank) for question_id in ground_truth for rank in (1, 2, 3)
    }
    assert len({(row[0], *row[2:5]) for row in actual}) == len(actual)
    assert [row[5] for row in actual] == pytest.approx(
        [ground_truth[row[0]][row[2:5]] for row in actual]
    )
    assert (
        fmean(
            row[5] <= sorted(ground_truth[row[0]].values())[2] + 1e-9 for row in actual
        )
        >= 0.9
    )
    assert to_sorted_tuples(search.chunk_search_approx(spark, tables)) == actual


def test_vector_neighbours_match_brute_force(spark, tables):
    vectors = {
        row["vec_id"]: np.array(row["embedding"] or [], float)
        for row in load_rows(tables, "embeddings")
    }
    vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if len(vector) == 64 and np.isfinite(vector).all()
    }
    expected = []
    for vec_id, vector in vectors.items():
        distances = [
            (other, float(np.sum((vector - vectors[other]) ** 2)))
            for other in vectors
            if other != vec_id
        ]
        nearest = sorted(distances, key=lambda pair: (round(pair[1], 9), pair[0]))[:3]
        expected += [
            (vec_id, rank, *pair) for rank, pair in enumerate(nearest, start=1)
        ]
    assert_same_rows(search.vector_neighbours(spark, tables), expected)


def test_prompts_include_context_question_and_language(spark, tables):
    expected = []
    for question, hits in questions_with_hits(tables):
        if question["question"] is not None:
            context = brute_force.context(hits)
            language = question["lang"] or "español"
            prompt = f"Context: {context}\nQuestion: {question['question']}\nLanguage: {language}\nAnswer:"
            expected.append((question["question_id"], context, prompt))
    assert_same_rows(answers.question_prompts(spark, tables), expected)


def test_answers_match_brute_force(spark, tables):
    expected = []
    for question, hits in questions_with_hits(tables):
        top_page = key(hits[0])[:2] if hits else (None, None)
        expected.append(
            (
                question["question_id"],
                len(hits),
                *top_page,
                brute_force.answer(question, hits),
            )
        )
    assert_same_rows(answers.question_answering_run(spark, tables), expected)


def test_falls_back_to_offline_model_and_reports_it_without_hosted_model(
    spark, small_tables
):
    expected = [
        (
            question["question_id"],
            "offline",
            len(hits),
            brute_force.answer(question, hits),
            int(bool(hits)),
            None,
        )
        for question, hits in questions_with_hits(small_tables)
    ]
    assert_same_rows(answers.hosted_model_answers(spark, small_tables), expected)


def test_hosted_model_uses_transport_and_records_errors_per_row(spark, small_tables):
    # Stub transport: the endpoint and its responses are synthetic.
    def open_url(request, timeout):
        body = json.loads(request.data)
        question = (
            body["messages"][0]["content"]
            .rpartition("\nQuestion: ")[2]
            .rpartition("\nLanguage: ")[0]
        )
        content = (
            ["not text"]
            if question == failing_question
            else f"{body['model']} at {body['temperature']}: {question}"
        )
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": content}}]}).encode()
        )

    question_hits = questions_with_hits(small_tables)
    failing_question = next(
        question["question"] for question, hits in question_hits if hits
    )
    expected = []
    for question, hits in question_hits:
        outcome = (f"small at 0: {question['question']}", 1, None)
        if question["question"] == failing_question:
            outcome = (None, 3, "TypeError: the reply is list, not text")
        expected.append(
            (
                question["question_id"],
                "small",
                len(hits),
                *(outcome if hits else (None, 0, None)),
            )
        )

    session = spark.newSession()
    session.conf.set("spark.tallgrove.textModel.url", "https://models.example/chat")
    session.conf.set("spark.tallgrove.textModel.name", "small")
    assert_same_rows(
        answers.hosted_model_answers(session, small_tables, open_url=open_url), expected
    )


def test_search_agent_matches_brute_force(spark, tables, folder):
    embed = library(tables).vector
    postings = {"web": defaultdict(list), "encyclopedia": defaultdict(list)}
    for snippet in sorted(
        load_rows(tables, "search_snippets"), key=lambda snippet: snippet["snippet_id"]
    ):
        if (
            snippet["source_kind"] in postings
            and (embedding := embed(snippet["body"])) is not None
        ):
            for token in set(brute_force.tokenize(snippet["body"])):
                postings[snippet["source_kind"]][token].append((snippet, embedding))

    all_hits, expected = [], []
    for question in load_rows(tables, "questions"):
        hits, query_vector, tokens = (
            [],
            embed(question["question"]),
            brute_force.tokenize(question["question"]),
        )
        for kind, index in postings.items():
            doc_freqs = [(len(index[token]), token) for token in tokens if index[token]]
            if doc_freqs and query_vector is not None:
                keyword = min(doc_freqs)[1]
                candidates = [
                    (float(np.sum((embedding - query_vector) ** 2)), snippet)
                    for snippet, embedding in index[keyword]
                ]
                distance, best = min(candidates, key=lambda pair: round(pair[0], 9))
                answer = best["body"] if kind == "web" else best["body"][:100]
                hits.append(
                    (
                        question["question_id"],
                        kind,
                        best["snippet_id"],
                        keyword,
                        distance,
                        answer,
                    )
                )
        all_hits += hits
        expected.append(
            min(
                hits,
                key=lambda hit: round(hit[4], 9),
                default=(question["question_id"], *[None] * 5),
            )
        )

    result = assistant.search_agent_answers(spark, tables, folder)
    assert result.columns == [
        "question_id",
        "source_kind",
        "snippet_id",
        "keyword",
        "distance",
        "answer",
    ]
    assert_same_rows(result, expected)
    assert_same_rows(
        spark.read.parquet(f"{folder}/hits").select(*result.columns), all_hits
    )


def test_answer_comparison_matches_brute_force(spark, tables):
    predictions = [
        (question, brute_force.answer(question, hits))
        for question, hits in questions_with_hits(tables)
    ]
    expected = [
        (
            question["question_id"],
            question["expected"],
            answer,
            *brute_force.overlap(question["expected"], answer),
        )
        for question, answer in predictions
        if question["expected"] is not None
    ]
    assert_same_rows(answers.answer_comparison(spark, tables), expected)


def test_settings_sweep_matches_brute_force(spark, tables, folder):
    questions = load_rows(tables, "questions")
    expected = []
    for chunk_size, setting in answers.SWEEP_SETTINGS:
        index = library(tables, chunk_size)
        retrieve = index.diverse if setting.search_type == "mmr" else index.nearest
        question_hits = [
            (question, retrieve(question, setting.k)) for question in questions
        ]
        lengths = [len(brute_force.context(hits)) for _, hits in question_hits if hits]
        overlaps = [
            brute_force.overlap(
                question["expected"], brute_force.answer(question, hits)
            )[2]
            for question, hits in question_hits
            if question["expected"] is not None
        ]
        metrics = (len(index.chunks), len(lengths), fmean(lengths), fmean(overlaps))
        expected.append((chunk_size, setting.k, setting.search_type, *metrics))

    assert_same_rows(answers.retrieval_settings_sweep(spark, tables, folder), expected)
    assert spark.read.parquet(f"{folder}/answers").count() == len(expected) * len(
        questions
    )


@pytest.mark.parametrize("max_broadcast_values", [MAX_BROADCAST_VALUES, 2])
def test_question_stream_assigns_outcomes_by_route(
    spark, tables, folder, monkeypatch, max_broadcast_values
):
    monkeypatch.setattr(
        indexing,
        "WordVectors",
        partial(WordVectors, max_broadcast_values=max_broadcast_values),
    )
    routes = {
        row["question_id"]: row["route"]
        for row in run_sql(tables, sql.QUESTION_ROUTES).to_pylist()
    }
    expected = []
    for question, hits in questions_with_hits(tables):
        route = routes[question["question_id"]]
        outcome = {
            None: "unroutable",
            "agent": "queued",
            "papers": "answered" if hits else "no_context",
        }[route]
        answer = brute_force.answer(question, hits) if route == "papers" else None
        expected.append((question["question_id"], route, outcome, answer))

    assert_same_rows(assistant.question_answer_stream(spark, tables, folder), expected)
    queue = spark.read.parquet(f"{folder}/queue").select("question_id")
    assert_same_rows(queue, [row[:1] for row in expected if row[2] == "queued"])


def test_supervisor_starts_with_routed_tool_and_is_no_worse_than_single_turn(
    spark, small_tables
):
    routes = {
        row["question_id"]: row["route"]
        for row in run_sql(small_tables, sql.QUESTION_ROUTES).to_pylist()
    }
    rows = assistant.supervisor_agent_answers(spark, small_tables).collect()
    results = {row.question_id: row for row in rows}
    assert sorted(row.question_id for row in rows) == sorted(routes)
    assert any(
        row.tools_used.count("papers") == row.tools_used.count("agent") == 2
        for row in rows
    )
    assert any(row.stop_reason == "turn_limit" and row.answer for row in rows)

    for question, hits in questions_with_hits(small_tables):
        result = results[question["question_id"]]
        route = routes[question["question_id"]]
        assert result.turns == len(result.tools_used) <= 4
        assert result.stop_reason == "finished" or (
            result.stop_reason,
            result.turns,
        ) == ("turn_limit", 4)
        assert result.tools_used[:1] == ([route] if route else [])
        if route == "papers":
            assert result.sources[0] == (
                f"corpus {question['corpus_id']}" if hits else None
            )
            baseline_overlap = brute_force.overlap(
                question["question"], brute_force.answer(question, hits)
            )[0]
            assert (
                brute_force.overlap(question["question"], result.answer)[0]
                >= baseline_overlap
            )
