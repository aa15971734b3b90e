"""Expressions for '/'-separated relative paths."""

from __future__ import annotations

from rollbook.functions.text import quote

YEAR_FOLDER_PREFIX = "asr_"


def base_name(path: str) -> str:
    """Return the last segment of ``path``."""
    return f"substring_index({path}, '/', -1)"


def parent_path(path: str) -> str:
    """Return ``path`` without its last segment, or an empty string for a single-segment path."""
    return f"left({path}, length({path}) - length({base_name(path)}) - 1)"


def leading_segments(path: str, count: int) -> str:
    """Truncate ``path`` to its first ``count`` segments."""
    return f"substring_index({path}, '/', {count})"


def depth(path: str) -> str:
    """Count the segments in ``path``, including empty ones."""
    return f"(octet_length({path}) - octet_length(replace({path}, '/', '')) + 1)"


def name_contains(path: str, substring: str) -> str:
    """Check whether the last segment of ``path`` contains ``substring``, ignoring case."""
    return f"contains(lower({base_name(path)}), lower({quote(substring)}))"


def year_folder(school_year: str) -> str:
    """Return the folder name for a school year, e.g. 'asr_1112' for the year ending in 2012."""
    pattern = quote(YEAR_FOLDER_PREFIX + "%02d%02d")
    return f"format_string({pattern}, pmod({school_year} - 1L, 100), pmod({school_year}, 100))"
