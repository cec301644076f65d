"""URL allowlists and blocklists, stored in one trie keyed by reversed host labels followed by path segments.

Each URL is classified in a single trie traversal, regardless of the number of rules. The trie is broadcast, which
avoids a shuffle, so skew (such as one host with a third of the pages) adds no cost.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
)

ALLOW, BLOCK = "allow", "block"
MAX_RULE_CHARACTERS = 20_000_000

# Sentinel key for a host node's paths and a path node's rules. It can't collide: no label or segment contains a slash.
_PATH_TRIE_KEY = "/"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_USERINFO_AND_PORT_PATTERN = r"^.*@|\.?(:\d*)?\z"


def classify_urls(
    pages: DataFrame,
    *,
    allow: Iterable[str] = (),
    block: Iterable[str] = (),
    default: str = ALLOW,
    bare_hosts: bool = True,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (null if none matches) and the ``verdict`` (allow or block).

    A rule is a host with an optional path prefix, like ``example.org/news/``. It matches URLs on that host or its
    subdomains whose path starts with the prefix. The longest match wins, block wins ties, and ``default`` applies
    if nothing matches. Hosts are ASCII case-insensitive; paths are case-sensitive. With ``bare_hosts``, any userinfo,
    port or trailing dot is stripped from the host, so that it can't be used to bypass a rule.

    URLs are never truncated. A URL that is null or lacks ``://`` gets an empty host and path. All rows are preserved,
    including duplicates, and empty input produces empty output. Existing columns with the same names are replaced.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict is {ALLOW} or {BLOCK}")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(allow, block))
    decision_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})

    def classify_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = (
            longest_match(trie.value, *url)
            for url in zip(hosts.to_pylist(), paths.to_pylist())
        )
        return pa.array([match or (None, default) for match in matches], decision_type)

    host, path = _extract_host_and_path(url_column, bare_hosts)
    decision = arrow_udf(classify_batch, "rule string, verdict string")(host, path)
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": decision["rule"],
            "verdict": decision["verdict"],
        }
    )


def build_trie(allow: Iterable[str], block: Iterable[str]) -> dict:
    """Build the rule trie as nested dicts. Reject lists over ``MAX_RULE_CHARACTERS`` as too large to broadcast."""
    trie: dict = {}
    n_characters = 0
    for verdict, rules in ((ALLOW, allow), (BLOCK, block)):
        for rule in rules:
            host, slash, path = rule.partition("/")
            n_characters += len(rule)
            if not host:
                raise ValueError(f"the rule {rule!r} names no host")
            if n_characters > MAX_RULE_CHARACTERS:
                raise ValueError(
                    f"the rules have more than {MAX_RULE_CHARACTERS} characters"
                )
            *segments, segment_prefix = (slash + path).split("/")
            node = trie
            for key in (
                *reversed(host.translate(_ASCII_LOWERCASE_TABLE).split(".")),
                _PATH_TRIE_KEY,
                *segments,
                _PATH_TRIE_KEY,
            ):
                node = node.setdefault(key, {})
            node[segment_prefix] = rule, verdict
    return trie


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the longest matching rule and its verdict, or None if no rule matches. Block wins ties."""
    return max(
        _iter_matching_rules(trie, host, path),
        key=lambda match: (len(match[0]), match[1] == BLOCK),
        default=None,
    )


def _iter_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple[str, str]]:
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            return
        node = trie.get(_PATH_TRIE_KEY)
        for segment in segments:
            if node is None:
                break
            yield from _match_prefix_rules(node.get(_PATH_TRIE_KEY, {}), segment)
            node = node.get(segment)


def _match_prefix_rules(rules_by_prefix: dict, segment: str) -> list[tuple[str, str]]:
    """Return rules whose last segment is a prefix of ``segment``, scanning rules or prefixes, whichever are fewer."""
    prefixes = (
        rules_by_prefix
        if len(rules_by_prefix) <= len(segment)
        else (segment[:end] for end in range(len(segment) + 1))
    )
    return [
        rules_by_prefix[prefix]
        for prefix in prefixes
        if prefix in rules_by_prefix and segment.startswith(prefix)
    ]


def _extract_host_and_path(url_column: str, bare_hosts: bool) -> tuple[Column, Column]:
    url = coalesce(url_column, lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    if bare_hosts:
        host = regexp_replace(host, _USERINFO_AND_PORT_PATTERN, "")
    return host, regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
