"""Text expressions for tokenization, context assembly and prompt rendering."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_SEPARATOR = "\n\n"


def tokenize(text: Column | str) -> Column:
    """Lowercase the text and extract maximal runs of Unicode letters and numbers. Null yields an empty array."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++"), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def join_context(rank: Column | str, text: Column | str) -> Column:
    """Aggregate a question's top hits into one string, ordered by rank and separated by blank lines."""
    hits = F.collect_list(F.named_struct(F.lit("rank"), rank, F.lit("text"), text))
    return F.array_join(F.sort_array(hits)["text"], CONTEXT_SEPARATOR)


def render_prompt(template: str, **values: Column) -> Column:
    """Substitute the ``{placeholders}`` in a template. Use ``{{`` and ``}}`` for literal braces.

    The result is a single concatenation, so placeholder-like text in the data is not substituted.
    """
    parts = []
    for literal, placeholder, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if placeholder is None:
            continue
        if placeholder not in values:
            raise ValueError(
                f"the template asks for {{{placeholder}}}, but only {sorted(values)} are known"
            )
        parts.append(values[placeholder])
    return F.concat(*parts)
