"""Detect and redact secrets using regex rules and a randomness score. Requires no shuffle."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from riskprint.llm.arrays import sizes_to_offsets, pack_binary, concat_ranges
from riskprint.llm.character_models import ALPHABET, CharacterModels
from riskprint.llm.texts import (
    chunks,
    select_id_and_text,
    map_chunks,
    prepare_session,
    split_words,
    clean_text,
)

# Each rule is (kind, regex, capture group containing the secret, minimum length of that group).
SECRET_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
SECRET_KINDS = (*(kind for kind, *_ in SECRET_RULES), "random")

_PATTERNS = [
    (kind, re.compile(pattern), group, min_length)
    for kind, pattern, group, min_length in SECRET_RULES
]
_KEY_BYTES = bytes(chr(byte) in ALPHABET for byte in range(256))
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "bits": pa.float64(),
        }
    )
)

Span = tuple[str, int, int, float]


@dataclass(frozen=True)
class SecretScanner:
    """Scan texts for rule matches and random-looking strings.

    A run of at least ``min_length`` key characters is ``random`` if its log-likelihood ratio meets both thresholds.
    An assignment's span covers its value or, with ``whole_matches``, everything from its name to the end of the value.
    """

    models: CharacterModels
    min_length: int = 16
    min_bits: float = 12.0
    min_bits_per_character: float = 0.4
    whole_matches: bool = False

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's secrets as (kind, start, end, bits), sorted by start and then ``SECRET_KINDS`` order."""
        strings = texts.to_pylist()
        rule_matches = [
            (text_idx, *match)
            for text_idx, text in enumerate(strings)
            for match in _match_secret_rules(text)
        ]
        scores = self.models.score(
            pa.array([match[group] for *_, match, group in rule_matches], pa.string())
        )
        spans_by_text: list[list[Span]] = [[] for _ in strings]
        for (text_idx, kind, match, group), bits in zip(rule_matches, scores.tolist()):
            spans_by_text[text_idx].append(
                (kind, *match.span(0 if self.whole_matches else group), bits)
            )
        for text_idx, *span in self._random_strings(texts):
            spans_by_text[text_idx].append(("random", *span))
        return [list(_drop_covered_spans(spans)) for spans in spans_by_text]

    def _random_strings(self, texts: pa.Array) -> Iterator[tuple[int, int, int, float]]:
        runs = split_words(texts, _KEY_BYTES, fold=lambda x: x)
        candidates = np.flatnonzero(runs.ends - runs.starts >= self.min_length)
        sizes = runs.ends[candidates] - runs.starts[candidates]
        bits = self.models.score(
            pack_binary(
                runs.data[concat_ranges(runs.starts[candidates], sizes)],
                sizes_to_offsets(sizes),
            )
        )
        is_random = bits >= np.maximum(
            self.min_bits, self.min_bits_per_character * sizes
        )
        text_idx = runs.offsets.searchsorted(candidates[is_random], "right") - 1
        run_idx = candidates[is_random] - runs.offsets[text_idx]
        starts, ends = runs.character_spans(text_idx, run_idx, run_idx + 1)
        return zip(
            text_idx.tolist(), starts.tolist(), ends.tolist(), bits[is_random].tolist()
        )


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return each row's ``secrets``: an array of ``kind``, ``start`` and ``end`` (in code points), and ``bits``.

    Each rule is matched left to right without overlaps, and its matches are always reported. A random string is
    reported unless a rule match contains it. Empty and null texts produce an empty array; duplicate rows and null
    ids get no special handling. Texts may be of any length, and other columns are not read.
    """

    def scan_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "secrets": pa.array(scanner.spans(batch["text"]), _SPANS_TYPE),
        }

    schema = "doc_id long, secrets array<struct<kind: string, start: long, end: long, bits: double>>"
    return map_chunks(select_id_and_text(docs), scan_batch, schema)


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each contiguous span of secrets with ``placeholder``, preserving all rows, columns and null texts."""
    prepare_session(docs.sparkSession)

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        """Return the redacted texts, using null for texts without secrets to avoid sending them back to the JVM."""
        redacted = []
        for chunk in (texts[chunk_slice] for chunk_slice in chunks(texts)):
            text_spans = zip(chunk, scanner.spans(chunk))
            redacted += [
                _replaced(text.as_py(), spans, placeholder) if spans else None
                for text, spans in text_spans
            ]
        return pa.array(redacted, pa.string())

    return docs.withColumn("text", coalesce(redact_udf(clean_text()), "text"))


def _match_secret_rules(text: str) -> Iterator[tuple[str, re.Match, int]]:
    for kind, pattern, group, min_length in _PATTERNS:
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield kind, match, group


def _drop_covered_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]))):
        if span[0] != "random" or span[2] > max_end:
            yield span
        max_end = max(max_end, span[2])


def _replaced(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end, _ in spans:
        if start > cursor or not parts:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
