"""Extract URL hosts and paths, and match them against manually curated allow/block rules."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, ifnull, lit, regexp_extract, struct, when

from wardwatch.llm.text import ascii_lower

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Applies ``verdict`` (allow or block) to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(ifnull(url, lit("")), _HOST_AND_PATH_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``. Empty if ``://`` is absent."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path, excluding the query string and fragment. Empty if ``://`` is absent."""
    return _extract_url_part(url, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null. Block takes precedence on ties."""

    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    return coalesce(
        *map(match_rule, rules_by_priority),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
