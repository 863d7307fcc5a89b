"""Text models: callables that answer a single prompt. They are sent to executors, so they must be picklable."""

from __future__ import annotations

import json
import os
import re
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

_TOKEN_PATTERN = re.compile(r"[^\W_]+")

# Unauthorized, Forbidden and Not Found indicate a wrong API key or URL.
_CONFIG_ERROR_STATUS_CODES = (401, 403, 404)


class ModelConfigError(RuntimeError):
    """A non-retryable error: the model is misconfigured, so every prompt would fail."""


@dataclass(frozen=True)
class Prompt:
    """A rendered prompt template, with the context and question used to render it."""

    text: str
    context: str
    question: str


TextModel = Callable[[Prompt], str]


def best_matching_line(prompt: Prompt) -> str:
    """Offline model that returns the context line sharing the most distinct tokens with the question (first on ties)."""
    question_tokens = set(_TOKEN_PATTERN.findall(prompt.question.lower()))
    return max(
        prompt.context.split("\n"),
        key=lambda line: len(
            question_tokens.intersection(_TOKEN_PATTERN.findall(line.lower()))
        ),
    )


@dataclass(frozen=True)
class HostedModel:
    """A model served by a chat completions endpoint, called with temperature 0.

    ``key_variable`` is the name of the executor environment variable that holds the API key, which keeps the
    key out of query plans and logs. ``open_url`` can be overridden, for example to add a proxy.
    """

    url: str
    name: str
    key_variable: str | None = None
    timeout_seconds: float = 60.0
    open_url: Callable = urllib.request.urlopen

    def __call__(self, prompt: Prompt) -> str:
        body = {
            "model": self.name,
            "temperature": 0,
            "messages": [{"role": "user", "content": prompt.text}],
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.key_variable is not None:
            if not os.environ.get(self.key_variable):
                raise ModelConfigError(
                    f"the executors' environment has no key in {self.key_variable}"
                )
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.key_variable]}"
            )
        try:
            with self.open_url(request, timeout=self.timeout_seconds) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except urllib.error.HTTPError as exc:
            if exc.code in _CONFIG_ERROR_STATUS_CODES:
                raise ModelConfigError(
                    f"the endpoint of {self.name} answered with status {exc.code}"
                ) from exc
            raise
