"""URL parsing, tokenization and matching against manually curated site rules."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from counterpart.functions.literals import nested_literal
from counterpart.llm.columns import ascii_lower

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULES_TYPE = "array<struct<verdict: string, host: string, path: string>>"
_URL_GROUP_INDICES = {"host": 1, "path": 2, "query": 3}


class SiteRule(NamedTuple):
    """An allow or block rule for a path prefix on a lowercase host and all its subdomains."""

    verdict: str
    host: str
    path: str = ""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first ``://`` and the path; empty if there is no ``://``."""
    return ascii_lower(_part(url, "host"))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return _part(url, "path")


def extract_tokens(url: Column) -> Column:
    """Extract distinct lowercase alphabetic tokens, each prefixed with its URL part, e.g. ``host:casino``."""

    def tokenize_part(part: str) -> Column:
        tokens = F.regexp_extract_all(F.lower(_part(url, part)), F.lit(r"\p{L}+"), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{part}:"), token))

    return F.array_distinct(F.concat(*map(tokenize_part, _URL_GROUP_INDICES)))


def longest_site_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """Return the longest matching rule as a struct, or null if none matches. Block rules win ties."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a verdict must be {ALLOW} or {BLOCK}")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    rules_array = nested_literal([rule._asdict() for rule in sorted_rules], _RULES_TYPE)

    def matches_rule(rule: Column) -> Column:
        in_domain = (host == rule["host"]) | host.endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return in_domain & path.startswith(rule["path"])

    return F.get(F.filter(rules_array, matches_rule), 0)


def _part(url: Column, name: str) -> Column:
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), _URL_PATTERN, _URL_GROUP_INDICES[name]
    )
