"""PII detection and masking using regular expressions, checksums and context words.

A regex finds candidate spans, a validator filters them, and nearby context words adjust their
scores. Everything runs as one column expression, so it needs no shuffle or Python on the executors
and also works on streaming DataFrames. The patterns never backtrack over long runs of characters,
so runtime is linear in the text length.

Offsets are zero-based code point positions with exclusive ends. Null or empty text has no spans.
Rows are processed independently, so duplicate rows and null ids are preserved.
"""

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.llm.columns import index_range, let, prefix_scan, whole_text

MIN_SCORE = 0.5
POSITIVE_CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.25
# Context window in characters on each side. It never extends past another match of the pattern.
CONTEXT_BEFORE = 40
CONTEXT_AFTER = 20


@dataclass(frozen=True)
class Recognizer:
    """A detector for one PII entity type.

    The Java regex ``pattern`` is matched left to right without overlap. Matches that pass the
    ``confirmed`` validator get the base ``score``. Every match must contain a match of ``hint``, a
    prefilter regex used to skip most texts.
    """

    kind: str
    pattern: str
    score: float
    confirmed: Callable[[Column], Column] = F.isnotnull
    supporting: Sequence[str] = ()
    doubting: Sequence[str] = ()
    hint: str = "[0-9@]"

    def spans(self, text: Column) -> Column:
        """Return validated matches as an array of (``kind``, ``start``, ``end``, ``score``) structs."""

        def build_spans_if_matched(matches: Column) -> Column:
            spans = let(
                F.split(text, self.pattern), lambda gaps: self._located(matches, gaps)
            )
            return F.when(F.size(matches) > 0, spans).otherwise(F.array())

        return let(
            F.regexp_extract_all(text, F.lit(self.pattern), 0), build_spans_if_matched
        )

    def _located(self, matches: Column, gaps: Column) -> Column:
        """Build a scored span for each valid match.

        Gaps and matches alternate, so their cumulative lengths give each match's end offset.
        """

        def build_span(i: Column, end: Column) -> Column:
            return F.struct(
                F.lit(self.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                self._score(gaps[i], gaps[i + 1]).alias("score"),
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        valid_indices = F.filter(
            index_range(F.size(matches)), lambda i: self.confirmed(matches[i])
        )
        return let(
            prefix_scan(segment_lengths, operator.add),
            lambda end_offsets: F.transform(
                valid_indices, lambda i: build_span(i, end_offsets[i + 1])
            ),
        )

    def _score(self, before: Column, after: Column) -> Column:
        context = F.concat_ws(
            " ",
            F.right(before, F.lit(CONTEXT_BEFORE)),
            F.left(after, F.lit(CONTEXT_AFTER)),
        )
        score = F.lit(self.score)
        for words, delta in (
            (self.supporting, POSITIVE_CONTEXT_BONUS),
            (self.doubting, -NEGATIVE_CONTEXT_PENALTY),
        ):
            if words:
                word_pattern = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
                score += F.when(context.rlike(word_pattern), delta).otherwise(0.0)
        return F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 4)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term: Callable[[Column, Column], Column]) -> Column:
    """Sum ``term(digit, position)`` over the digits, with zero-based positions from the right."""
    values = F.split(F.reverse(digits), "").cast("array<int>")
    return F.aggregate(
        F.transform(values, term), F.lit(0), lambda total, value: total + value
    )


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = _extract_digits(match)
    return F.length(digits).between(13, 19) & (_digit_sum(digits, luhn_term) % 10 == 0)


def is_routing_number(match: Column) -> Column:
    """Validate a nine-digit ABA routing number: its 3-7-1 weighted sum must be a multiple of ten."""
    weights_from_right = F.lit([1, 7, 3])
    return (
        _digit_sum(
            match, lambda digit, position: digit * weights_from_right[position % 3]
        )
        % 10
        == 0
    )


def is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 non-space characters and a valid IBAN mod-97 checksum."""
    compact = F.replace(match, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )
    return F.length(compact).between(15, 34) & (remainder == 1)


def is_ip_address(match: Column) -> Column:
    """Check that every octet is at most 255, however many digits it has."""
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return F.length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Reject SSNs with an area, group or serial number that is never issued."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_CATALOGUE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "sku",
    "part",
)

# The first five entity types are reported in any context; the rest need a positive context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting=("email", "mail", "contact", "courriel", "correo"),
        doubting=("placeholder", "dummy", "ssh"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.75,
        is_ip_address,
        supporting=("ip", "address", "client", "host", "login"),
        doubting=("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        is_card_number,
        supporting=(
            "card",
            "visa",
            "mastercard",
            "amex",
            "kreditkarte",
            "carte",
            "tarjeta",
        ),
        doubting=_CATALOGUE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        is_phone_number,
        _PHONE_CONTEXT_WORDS,
        _CATALOGUE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.85,
        is_iban,
        supporting=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.35,
        is_social_security_number,
        supporting=("ssn", "social security", "taxpayer"),
        doubting=_CATALOGUE_CONTEXT_WORDS,
    ),
    Recognizer(
        "routing",
        r"(?<![\w-])[0-9]{9}(?![\w-])",
        0.3,
        is_routing_number,
        supporting=("routing", "aba", "wire"),
        doubting=_CATALOGUE_CONTEXT_WORDS,
    ),
    Recognizer(
        "localphone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.35,
        supporting=_PHONE_CONTEXT_WORDS,
        doubting=_CATALOGUE_CONTEXT_WORDS,
    ),
)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return spans scoring at least ``min_score``, ordered by recognizer and start offset.

    Spans of different entity types may overlap.
    """
    prefilter_pattern = "|".join(
        dict.fromkeys(recognizer.hint for recognizer in recognizers)
    )
    candidate_spans = F.concat(*(recognizer.spans(text) for recognizer in recognizers))
    accepted_spans = F.filter(candidate_spans, lambda span: span["score"] >= min_score)
    return F.when(text.rlike(prefilter_pattern), accepted_spans).otherwise(F.array())


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``<KIND>``. Overlapping spans are merged and take the first one's kind."""

    def replace_spans(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def mask_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            segment = F.concat(slice_text(max_ends[i], span["start"]), placeholder)
            return F.when(span["start"] >= max_ends[i], segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(
            F.array_join(F.transform(sorted_spans, mask_segment), ""), suffix
        )

    def mask_if_matched(sorted_spans: Column) -> Column:
        masked_text = let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: let(
                F.split(text, ""),
                lambda chars: replace_spans(chars, sorted_spans, max_ends),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, masked_text).otherwise(text)

    def to_sort_key(span: Column) -> Column:
        return F.struct(
            *(span[field].alias(field) for field in ("start", "end", "kind"))
        )

    return let(F.sort_array(F.transform(spans, to_sort_key)), mask_if_matched)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, ``spans`` and ``masked_text`` for each row. Empty input yields no rows."""
    spans = find_pii_spans(whole_text(), recognizers, min_score)
    annotated = docs.select("doc_id", whole_text().alias("text"), spans.alias("spans"))
    return annotated.select(
        "doc_id",
        "spans",
        mask_spans(annotated.text, annotated.spans).alias("masked_text"),
    )
