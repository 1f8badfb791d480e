"""Redaction of personal data and secrets in free text.

Five rules run in order, each replacing every non-overlapping match, left to
right, in the text the previous rule left. Character classes follow Python's
Unicode-aware ``re`` semantics: ``\\d`` is any decimal digit, ``\\s`` any white
space (which for Python also covers the separators U+001C..U+001F) and ``\\b``
a word boundary. Java regular expressions need ``(?U)`` for that, and the four
separators added to ``\\s`` explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The redaction rules in application order: (rule name, pattern, replacement).
REDACTION_RULES: list[tuple[str, str, str]] = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", "[redacted-email]"),
    ("phone", r"\b(?:\+?\d{1,3}[-.\s]?)?(?:\(?\d{3}\)?[-.\s]?)?\d{3}[-.\s]?\d{4}\b", "[redacted-phone]"),
    ("ssn", r"\b\d{3}-\d{2}-\d{4}\b", "[redacted-ssn]"),
    ("bearer_token", r"(?i)\bBearer\s+[A-Za-z0-9._-]+", "Bearer [redacted-token]"),
    ("api_key", r"(?i)sk-[A-Za-z0-9]{16,}", "[redacted-api-key]"),
]

RULE_NAMES = [name for name, _, _ in REDACTION_RULES]

_EXTRA_SPACE = r"\x1c-\x1f"


def java_pattern(pattern: str) -> str:
    """Rewrite a Python ``re`` pattern for Java with Python's Unicode classes.

    Adds ``(?U)`` and widens every ``\\s`` by U+001C..U+001F, inside or
    outside a bracketed class.
    """
    out: list[str] = []
    in_class = False
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            pair = pattern[i:i + 2]
            if pair == r"\s":
                out.append(r"\s" + _EXTRA_SPACE if in_class else "[\\s" + _EXTRA_SPACE + "]")
            else:
                out.append(pair)
            i += 2
            continue
        if ch == "[" and not in_class:
            in_class = True
        elif ch == "]" and in_class:
            in_class = False
        out.append(ch)
        i += 1
    body = "".join(out)
    flags = "(?U)"
    if body.startswith("(?i)"):
        flags, body = "(?iU)", body[4:]
    return flags + body


def from_run_start(pattern: str) -> str:
    """The same matches for a pattern that opens with a run of one character class
    followed by a character outside it, tried only where a run begins.

    Java would try every character of a long run as a first one and walk to the
    run's end each time. All these tries end at the same place, so the first one
    decides. ``\\G`` admits the rest of a run whose beginning the previous match took.
    """
    run, rest = pattern.split("]+", 1)
    run += "]"
    return rf"(?:(?<!{run})|\G){run}++{rest}"


JAVA_RULES: list[tuple[str, str, str]] = [
    (name, java_pattern(from_run_start(pattern) if name == "email" else pattern), replacement)
    for name, pattern, replacement in REDACTION_RULES
]


def _guard(name: str, text: Column) -> Column:
    """A cheap test that must hold for the rule to match at all."""
    if name == "email":
        return text.contains("@")
    if name == "bearer_token":
        return F.lower(text).contains("bearer")
    if name == "api_key":
        return F.lower(text).contains("k-")  # the rule's s also matches a long s
    return F.lit(True)


def apply_rule(name: str, text: Column) -> Column:
    pattern, replacement = next((p, r) for n, p, r in JAVA_RULES if n == name)
    return F.when(_guard(name, text), F.regexp_replace(text, F.lit(pattern), F.lit(replacement))).otherwise(text)


def redact(text: Column) -> Column:
    """The fully redacted text; null stays null."""
    out = text
    for name in RULE_NAMES:
        out = apply_rule(name, out)
    return out


def redaction_stages(text: Column) -> list[tuple[str, Column, Column]]:
    """For each rule: (name, text the rule reads, number of matches it replaces)."""
    stages = []
    current = text
    for name, pattern, _ in JAVA_RULES:
        count = F.when(_guard(name, current), F.regexp_count(current, F.lit(pattern))).otherwise(F.lit(0))
        stages.append((name, current, count))
        current = apply_rule(name, current)
    return stages


def matches_rule(name: str, text: Column) -> Column:
    """True when ``text`` holds at least one match of rule ``name`` on its own."""
    pattern = next(p for n, p, _ in JAVA_RULES if n == name)
    return F.coalesce(_guard(name, text) & text.rlike(pattern), F.lit(False)) & text.isNotNull()


def preview(text: Column, n: int = 180) -> Column:
    """Redact first, then keep the first ``n`` code points. No ellipsis."""
    return F.substring(redact(text), 1, n)
