"""Find and redact credentials with regular expressions, using a trigram index as a prefilter.

The index is partitioned by document: each task indexes its own texts, so neither texts nor postings are shuffled and a
common trigram never becomes a hot key. Each rule runs only on texts that match its trigram query; rules with no
required trigrams run on all texts.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from adfunnel.llm.arrays import map_texts
from adfunnel.llm.trigram_index import TrigramIndex, build_trigram_query

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for detecting one kind of secret.

    The secret is capture `group` of each leftmost, non-overlapping match, provided it has at least `min_length`
    characters. The reported span covers the group, or the entire match if `whole_match` is set. Character classes and
    case folding are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of other common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{30,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"(?i)authorization: *bearer +([A-Za-z0-9._~+/-]{16,}=*)", group=1
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@\[\]]{6,})@", group=1),
)
RULES = BASE_RULES + FORMAT_RULES


class SecretScanner:
    """Scan texts for secrets using compiled rules and their trigram queries."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self.rules = tuple(rules)
        self.expressions = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.queries = [build_trigram_query(regex) for regex in self.expressions]
        self.trigrams = set().union(*(query.trigrams() for query in self.queries))

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return the (kind, start, end) spans of the secrets in each text, sorted by start and then by rule order."""
        index = TrigramIndex(texts, self.trigrams)
        strings = texts.to_pylist()
        spans_by_text = [[] for _ in strings]
        for rule, regex, query in zip(self.rules, self.expressions, self.queries):
            for text_index in index.search(query).tolist():
                for match in regex.finditer(strings[text_index]):
                    start, end = match.span(rule.group)
                    if end - start >= rule.min_length:
                        spans_by_text[text_index].append(
                            (
                                rule.kind,
                                *match.span(0 if rule.whole_match else rule.group),
                            )
                        )
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]


def find_secrets(text: Column, rules: Sequence[SecretRule] = RULES) -> Column:
    """Scan each full text and return its secrets as an array of `kind`, `start` and `end` structs.

    Offsets are zero-based code points, and `end` is exclusive. Spans are sorted by start, then by rule order, and spans
    of different kinds may overlap. Null and empty texts have no spans. Duplicate rows get identical spans, and empty
    input produces empty output.
    """
    scanner = SecretScanner(rules)
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )
    return map_texts(
        text,
        lambda texts: pa.array(scanner.spans(texts), spans_type),
        "array<struct<kind: string, start: long, end: long>>",
    )


def redact_secrets(
    text: Column, rules: Sequence[SecretRule] = RULES, placeholder: str = PLACEHOLDER
) -> Column:
    """Replace each secret, or group of overlapping secrets, with a single placeholder. Nulls are preserved."""
    scanner = SecretScanner(rules)

    def redact_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, scanner.spans(texts))
        redacted = [
            _mask_spans(text.as_py(), spans, placeholder) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(redacted, pa.string())

    return coalesce(map_texts(text, redact_batch, "string"), text)


def _mask_spans(text: str, spans: list[tuple[str, int, int]], placeholder: str) -> str:
    unmasked_segments, position = [], 0
    for _, start, end in spans:
        if start >= position:
            unmasked_segments.append(text[position:start])
        position = max(position, end)
    return placeholder.join([*unmasked_segments, text[position:]])
