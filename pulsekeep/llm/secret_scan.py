"""Secret detection and redaction, based on known patterns and hard-to-guess credential values.

Three patterns are always reported: `assign`, a value of eight or more characters assigned to a
well-known name; `access`, an access key id; and `hex`, 32 or more hexadecimal digits. Many other
contexts can contain a credential but usually contain a placeholder or an ordinary word. Values in
those contexts are reported as `guess` only if their minimum estimated guess count is high.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekeep.llm.blocks import ColumnBatch, with_batch_columns
from pulsekeep.llm.guess_cost import GuessModel

# Maps each kind to (regex whose only capture group is the secret, minimum secret length).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
PATTERN_KINDS = tuple(_SECRET_PATTERNS)
_GUESS_KIND = "guess"

_CREDENTIAL_NAME_PATTERN = (
    r"pass(?:word|wd|phrase|wort|code)|(?:\b|_)pass|pwd|secret|token|credentials?|auth"
    r"|(?:api|access|private|secret)[_ -]?key|mot de passe|contraseña"
)
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"',.;)]))"""
_CREDENTIAL_CONTEXT_PATTERNS = (
    rf"""(?i:{_CREDENTIAL_NAME_PATTERN})["']?(?:[ \t]*(?:=>|:=|[:=])[ \t]*| is:? ){_VALUE_PATTERN}""",
    rf"(?:--(?i:{_CREDENTIAL_NAME_PATTERN})|\bBearer) +{_VALUE_PATTERN}",
    r"://[^\s:/@]+:([^\s/@]+)@",
)

_FINDINGS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, log_guesses: double, reading: string,"
    " match_start: bigint>>"
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    log_guesses: float
    reading: str
    match_start: int


def scan_secrets(
    docs: DataFrame,
    min_log_guesses: float = 8.0,
    model: GuessModel | None = None,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Scan each full text and add `findings` and `redacted` (null if there are no findings).

    A finding has a `kind`, a `start` and exclusive `end` in code points, the log10 of its estimated
    guess count, and the patterns in its lowest-cost segmentation (`reading`). These describe the
    secret value, which is the part that is redacted; `match_start` includes the preceding context,
    such as `token = "`. Findings are ordered by start and then by kind, and may overlap. A `guess`
    is omitted if known patterns already cover it.

    Null and empty texts have no findings. Rows are processed independently, without a shuffle, so
    ids may be null or duplicated. Existing columns named like an added column are replaced.
    """
    model = model or GuessModel()
    prefilter_pattern = "|".join(
        [
            *(pattern for pattern, _ in _SECRET_PATTERNS.values()),
            *_CREDENTIAL_CONTEXT_PATTERNS,
        ]
    )

    def scan_batch(texts: pa.Array) -> ColumnBatch:
        findings = [[] for _ in range(len(texts))]
        redacted = [None] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter_pattern)
        ).to_pylist():
            text = texts[row].as_py()
            findings[row] = find_secrets(text, model, min_log_guesses)
            if findings[row]:
                redacted[row] = placeholder.join(
                    _iter_non_secret_parts(text, findings[row])
                )
        return {"findings": findings, "redacted": redacted}

    text = F.make_valid_utf8(F.col("text").cast("string"))
    return with_batch_columns(
        docs, [text], scan_batch, f"findings {_FINDINGS_TYPE}, redacted string"
    )


def find_secrets(text: str, model: GuessModel, min_log_guesses: float) -> list[Finding]:
    """Return the findings in one text, sorted by start offset."""

    def build_finding(kind: str, match: re.Match) -> Finding:
        segments = model.cheapest_reading(match[match.lastindex])
        log_guesses = round(sum(segment.cost for segment in segments), 3)
        patterns = ", ".join(dict.fromkeys(segment.pattern for segment in segments))
        return Finding(
            kind, *match.span(match.lastindex), log_guesses, patterns, match.start()
        )

    findings = [
        build_finding(kind, match)
        for kind, (pattern, min_length) in _SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    covered = bytearray(len(text))
    for finding in findings:
        covered[finding.start : finding.end] = b"\1" * (finding.end - finding.start)
    for match in re.finditer("|".join(_CREDENTIAL_CONTEXT_PATTERNS), text, re.ASCII):
        if 0 in covered[slice(*match.span(match.lastindex))] and not _is_prose(match):
            if (
                finding := build_finding(_GUESS_KIND, match)
            ).log_guesses >= min_log_guesses:
                findings.append(finding)
    return sorted(findings, key=lambda finding: finding.start)


def _is_prose(match: re.Match) -> bool:
    """Return whether the match is ordinary prose, such as `the password is forgotten`.

    This avoids false positives on plain words that are missing from the dictionary.
    """
    return re.search(r" is:? [^\W\d_][^\W\d_A-Z]*$", match[0]) is not None


def _iter_non_secret_parts(text: str, findings: list[Finding]) -> Iterator[str]:
    """Yield the text before, between and after the findings, merging any that overlap."""
    yield text[: findings[0].start]
    max_end = findings[0].end
    for finding in findings:
        if finding.start > max_end:
            yield text[max_end : finding.start]
        max_end = max(max_end, finding.end)
    yield text[max_end:]
