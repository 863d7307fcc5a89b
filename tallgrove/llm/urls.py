"""Column expressions for parsing URLs and extracting lexical features."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) and lowercase A-Z; empty if missing."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def extract_suffix(host: Column) -> Column:
    """Extract the last dot-separated label of a host."""
    return F.substring_index(host, ".", -1)


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a string in bits; 0 for an empty string."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = F.try_divide(
            F.length(text) - F.length(F.replace(text, char)), F.length(text)
        )
        return acc - F.coalesce(probability * F.log2(probability), F.lit(0.0))

    return F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the numeric, non-null lexical features of a URL. A null URL is treated as an empty string."""
    url = F.coalesce(url, F.lit(""))
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "host_depth": F.regexp_count(host, F.lit(r"[^.]+")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "digit_ratio": _count_chars(url, string.digits)
        / F.greatest(F.length(url), F.lit(1)),
        "host_digits": _count_chars(host, string.digits),
        "host_hyphens": _count_chars(host, "-"),
        "escapes": _count_chars(url, "%@"),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": F.regexp_count(query, F.lit("[^&;]+")),
        "suffix_length": F.length(extract_suffix(host)),
        "extension_length": F.length(
            F.regexp_extract(F.substring_index(path, "/", -1), r"\.([^.]*)\z", 1)
        ),
    }


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))


def _count_chars(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))
