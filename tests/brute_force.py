"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import itertools
import math
import unicodedata
from collections import defaultdict

import numpy as np


class TreeEnsemble:
    """Reference tree ensemble built from one model's rows in a node table."""

    def __init__(self, nodes: list[dict], name: str):
        model_nodes = [node for node in nodes if node["model_name"] == name]
        self.nodes = {(node["tree_no"], node["node_no"]): node for node in model_nodes}
        self.trees = sorted({node["tree_no"] for node in model_nodes})
        self.boosted = model_nodes[0]["model_kind"] == "boosted"
        self.scale = 1 if self.boosted else 1 / len(self.trees)

    def output(self, row: dict, known=None) -> float:
        return self.scale * sum(
            self._value(tree, 0, row, row if known is None else known)
            for tree in self.trees
        )

    def probability(self, row: dict) -> float:
        return (
            1 / (1 + math.exp(-self.output(row))) if self.boosted else self.output(row)
        )

    def shapley(self, row: dict) -> dict[str, float]:
        """Compute exact Shapley values by enumerating all subsets of the features used by each tree."""
        values = defaultdict(float)
        for tree in self.trees:
            features = sorted(
                {node["feature"] for key, node in self.nodes.items() if key[0] == tree}
                - {""}
            )
            n = len(features)
            subsets = [
                frozenset(known)
                for size in range(n + 1)
                for known in itertools.combinations(features, size)
            ]
            subset_values = {
                known: self.scale * self._value(tree, 0, row, known)
                for known in subsets
            }
            for known, feature in itertools.product(subsets, features):
                if feature not in known:
                    marginal_contribution = (
                        subset_values[known | {feature}] - subset_values[known]
                    )
                    values[feature] += marginal_contribution / (
                        n * math.comb(n - 1, len(known))
                    )
        return values

    def _value(self, tree: int, node_no: int, row: dict, known) -> float:
        node = self.nodes[tree, node_no]
        if node["left_no"] == -1:
            return node["leaf_value"]
        children = node["left_no"], node["right_no"]
        if node["feature"] not in known:
            weighted = (
                self.nodes[tree, child]["cover"] * self._value(tree, child, row, known)
                for child in children
            )
            return sum(weighted) / node["cover"]
        value = row[node["feature"]]
        goes_left = (
            node["missing_left"]
            if value is None or math.isnan(value)
            else value <= node["threshold"]
        )
        return self._value(tree, children[0 if goes_left else 1], row, known)


def fit_isotonic(points: list[tuple[float, int]]) -> tuple[list[float], list[float]]:
    """Return the distinct scores and their fitted values, using the pool adjacent violators algorithm."""
    labels = defaultdict(list)
    for score, label in points:
        labels[score].append(label)
    blocks = []
    for score in sorted(labels):
        blocks.append(np.array([sum(labels[score]), len(labels[score]), 1]))
        while (
            len(blocks) > 1
            and blocks[-2][0] * blocks[-1][1] > blocks[-1][0] * blocks[-2][1]
        ):
            blocks.append(blocks.pop() + blocks.pop())
    return sorted(labels), [
        positives / n_rows
        for positives, n_rows, n_scores in blocks
        for _ in range(n_scores)
    ]


def chunks(text: str, size: int, overlap: int) -> list[str]:
    def merge_pieces(pieces):
        window = []
        for piece in pieces:
            if len("".join(window) + piece) > size:
                yield "".join(window)
                while (
                    len("".join(window)) > overlap
                    or len("".join(window) + piece) > size
                ):
                    window.pop(0)
            window.append(piece)
        yield "".join(window)

    def split(part, separators):
        if not separators:
            yield from merge_pieces(part)
        elif separators[0] not in part:
            yield from split(part, separators[1:])
        else:
            head, *rest = part.split(separators[0])
            pieces = [head] + [separators[0] + piece for piece in rest]
            for is_long, group in itertools.groupby(
                pieces, lambda piece: len(piece) >= size
            ):
                if is_long:
                    yield from itertools.chain.from_iterable(
                        split(piece, separators[1:]) for piece in group
                    )
                else:
                    yield from merge_pieces(group)

    return [
        chunk.strip() for chunk in split(text, ["\n\n", "\n", " "]) if chunk.strip()
    ]


def tokenize(text: str | None) -> list[str]:
    groups = itertools.groupby(
        (text or "").lower(), lambda char: unicodedata.category(char)[0] in "LN"
    )
    return ["".join(group) for is_word, group in groups if is_word]


class BruteForceIndex:
    """Reference document index that compares each query against every chunk."""

    def __init__(self, files: list[dict], word_vectors: list[dict], size: int = 1000):
        self.words = {row["token"]: np.array(row["embedding"]) for row in word_vectors}
        self.all_chunks = [
            {
                **file,
                "page_no": page_no,
                "chunk_no": chunk_no,
                "chunk_text": text,
                "embedding": self.vector(text),
            }
            for file in sorted(files, key=lambda file: file["paper_id"])
            for page_no, page in enumerate(self._pages(file["body"]))
            for chunk_no, text in enumerate(chunks(page, size, 200))
        ]
        self.chunks = [
            chunk for chunk in self.all_chunks if chunk["embedding"] is not None
        ]

    def vector(self, text: str | None) -> np.ndarray | None:
        total = sum(
            self.words[token] for token in tokenize(text) if token in self.words
        )
        return total / np.linalg.norm(total) if np.any(total) else None

    def nearest(self, question: dict, k: int, everywhere: bool = False) -> list[dict]:
        query_vector = self.vector(question["question"])
        if query_vector is None:
            return []
        hits = [
            {
                **chunk,
                "distance": float(np.sum((chunk["embedding"] - query_vector) ** 2)),
            }
            for chunk in self.chunks
            if everywhere or chunk["corpus_id"] == question["corpus_id"]
        ]
        return sorted(hits, key=lambda hit: round(hit["distance"], 9))[:k]

    def diverse(self, question: dict, k: int) -> list[dict]:
        query_vector = self.vector(question["question"])
        candidates = [
            {**hit, "cosine": float(hit["embedding"] @ query_vector)}
            for hit in self.nearest(question, 20)
        ]
        selected = [candidates.pop(0)] if candidates else []
        while candidates and len(selected) < k:
            mmr_scores = [
                round(
                    0.5 * hit["cosine"]
                    - 0.5
                    * max(hit["embedding"] @ other["embedding"] for other in selected),
                    9,
                )
                for hit in candidates
            ]
            selected.append(candidates.pop(mmr_scores.index(max(mmr_scores))))
        return selected

    @staticmethod
    def _pages(body: bytes | None) -> list[str]:
        try:
            return [] if body is None else body.decode().split("\f")
        except UnicodeDecodeError:
            return []


def context(hits: list[dict]) -> str:
    return "\n\n".join(hit["chunk_text"] for hit in hits)


def answer(question: dict, hits: list[dict]) -> str | None:
    lines = context(hits).split("\n")
    overlap_counts = [
        len(set(tokenize(line)) & set(tokenize(question["question"]))) for line in lines
    ]
    return lines[overlap_counts.index(max(overlap_counts))] if hits else None


def overlap(expected: str | None, actual: str | None) -> tuple[int, int, float]:
    left = set(tokenize(expected))
    right = set(tokenize(actual))
    return (
        len(left & right),
        len(left | right),
        len(left & right) / max(len(left | right), 1),
    )


def compute_action_values(
    transitions: list[dict], discount: float
) -> dict[tuple, float]:
    outcomes = defaultdict(list)
    for step in transitions:
        next_state = (
            None
            if step["done"] or step["next_state"] is None
            else tuple(step["next_state"])
        )
        outcomes[tuple(step["state"]), step["action_code"]].append(
            (step["reward"], next_state)
        )
    q_values = dict.fromkeys(outcomes, 0.0)
    while True:
        max_q = {}
        for (state, _), value in q_values.items():
            max_q[state] = max(value, max_q.get(state, -math.inf))
        updated = {
            key: sum(
                reward + discount * max_q.get(next_state, 0.0)
                for reward, next_state in samples
            )
            / len(samples)
            for key, samples in outcomes.items()
        }
        if all(abs(updated[key] - q_values[key]) <= 1e-12 for key in q_values):
            return updated
        q_values = updated
