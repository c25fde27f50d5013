"""High-recall regex rules that extract candidate secrets with their surrounding context."""

import re
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.texts import map_text_blocks

CONTEXT_CHARS = 48
CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "rule": pa.string(),
            "before": pa.string(),
            "value": pa.string(),
            "after": pa.string(),
        }
    )
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule whose ``pattern`` captures the candidate value.

    ``trigger`` is an RE2 prefilter that must match every text that ``pattern`` matches.
    """

    name: str
    trigger: str
    pattern: str


SECRET_NAME_PATTERN = (
    r"(?i:auth|credential|key|passw|pwd|secret|token)\w{0,20}[\"']? {0,3}[:=]"
)

# In priority order: published credential formats, then heuristics based on context or shape.
RULES = (
    SecretRule(
        "private_key",
        "PRIVATE KEY-----",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+((?:\s*+[A-Za-z0-9+/=]{4,}+)++)",
    ),
    SecretRule("aws_access_key", "A[KS]IA", r"\b(A[KS]IA[0-9A-Z]{16})\b"),
    SecretRule("github_token", "gh[oprsu]_", r"\b(gh[oprsu]_[A-Za-z0-9]{36,})"),
    SecretRule("slack_token", "xox[abprs]-", r"\b(xox[abprs]-[A-Za-z0-9-]{10,})"),
    SecretRule(
        "json_web_token", "eyJ", r"(?<![\w-])(eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,})"
    ),
    SecretRule("url_password", "://", r"://[^\s:/@]++:([^\s/@]{4,}+)@"),
    SecretRule(
        "assignment",
        SECRET_NAME_PATTERN,
        SECRET_NAME_PATTERN + r"[=>]? {0,3}[\"']?([^\s\"',;]{8,})",
    ),
    SecretRule("long_token", "[A-Za-z0-9+/_-]{20}", r"([A-Za-z0-9+/_-]{20,}={0,2})"),
)


def find_candidates(
    docs: DataFrame, text: str = "text", path: str = "path", doc_id: str = "doc_id"
) -> DataFrame:
    """Scan the full text of each document and return one row per candidate secret.

    The output has ``doc_id``, ``path``, ``start`` and exclusive ``end`` offsets in code points,
    ``rule``, ``value`` and the ``before`` and ``after`` context. When matches overlap, the earlier
    rule takes precedence. Null and empty texts produce no rows, and duplicate input rows produce
    duplicate output rows.
    """
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(path).cast("string").alias("path"),
        F.inline_outer(map_text_blocks(_extract_candidates, CANDIDATES_TYPE, text)),
    ).where("start IS NOT NULL")


def _extract_candidates(texts: pa.Array) -> pa.Array:
    candidates: list[list[tuple]] = [[] for _ in range(len(texts))]
    any_trigger = "|".join(rule.trigger for rule in RULES)
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, any_trigger))
    prefiltered = texts.take(rows)
    rule_masks = [
        pc.match_substring_regex(prefiltered, rule.trigger).to_pylist()
        for rule in RULES
    ]
    for row, text, *rule_hits in zip(
        rows.to_pylist(), prefiltered.to_pylist(), *rule_masks
    ):
        candidates[row] = _matches(
            text, [rule for rule, hit in zip(RULES, rule_hits) if hit]
        )
    return pa.array(candidates, CANDIDATES_TYPE)


def _matches(text: str, rules: list[SecretRule]) -> list[tuple]:
    matches, is_matched = [], bytearray(len(text))
    for rule in rules:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span(1)
            if 1 not in is_matched[start:end]:
                is_matched[start:end] = b"\1" * (end - start)
                before = text[max(0, start - CONTEXT_CHARS) : start]
                after = text[end : end + CONTEXT_CHARS]
                matches.append((start, end, rule.name, before, match[1], after))
    return sorted(matches)
