"""PII detection and redaction using only built-in Spark functions, without a shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context words
raise or lower each span's score. Every pattern runs in linear time and constant stack space on any text.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep.functions.arrays import let
from demandprep.llm.expressions import prefix_scan
from demandprep.llm.tables import recounted
from demandprep.operators.tables import record

# IBAN country codes, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
# Context words that suggest a number is a non-personal identifier.
NON_PII_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "part",
    "release",
    "serial",
    "tracking",
    "version",
)
CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
ACCOUNT_CONTEXT_WORDS = ("account", "bank", "cuenta", "iban", "konto")
PHONE_CONTEXT_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)
SECRET_CONTEXT_WORDS = (
    *(
        "access_key",
        "access_token",
        "api_key",
        "apikey",
        "auth_token",
        "bearer",
        "client_secret",
    ),
    *("key", "password", "secret", "secret_key", "token"),
)
UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def passes_luhn(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    digits = _extract_digits(match)
    total = F.aggregate(
        F.transform(_extract_alphanumerics(F.reverse(digits)), weight_digit),
        F.lit(0),
        lambda a, b: a + b,
    )
    return F.length(digits).between(13, 19) & (total % 10 == 0)


def passes_mod97(match: Column) -> Column:
    """Check the IBAN checksum: 1 modulo 97, with the first four characters moved to the end and A-Z as 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(match, F.lit(5)), F.left(match, F.lit(4)))
    return F.aggregate(_extract_alphanumerics(rotated), F.lit(0), update_remainder) == 1


def has_byte_parts(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def has_phone_length(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def is_issuable_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def mixes_letters_and_digits(match: Column) -> Column:
    return match.rlike("[A-Za-z]") & match.rlike("[0-9]")


@dataclass(frozen=True)
class Recognizer:
    """The pattern, validator and scoring settings for one PII type.

    Set ``certain`` if the checksum or format alone is sufficient evidence. Context can then lower the score
    of a validated span, but the span is always reported and masked.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context_words: Sequence[str]
    certain: bool = False


def _build_iban_pattern() -> str:
    alternatives = (
        f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    return f"(?=[A-Z][A-Z][0-9])(?<![A-Za-z0-9])(?:{'|'.join(alternatives)})(?![A-Za-z0-9])"


# The lookbehinds only skip start positions inside a character run that has just failed to match;
# \G still allows a match to start where the previous one ended.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
SSN = r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])"
LOCAL_PHONE_PATTERN = (
    r"(?=[(2-9])(?<![0-9+(])(?<![0-9][ .-])"
    r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
)
# CARD_PATTERN and PHONE_PATTERN greedily consume adjacent numbers and then fail validation. These narrower
# patterns match a card number without separators next to another number, any card number before an expiry
# date, and a phone number in a common format before another number.
ADJACENT_CARD_PATTERN = (
    r"[0-9](?<![0-9]{2})(?:(?<=[0-9][ -][0-9])[0-9]{12,18}+(?![0-9])|[0-9]{12,18}+(?=[ -][0-9])"
    r"|(?<=[2-6])[0-9]{3}(?:[ -]?[0-9]{4}){3}(?= [01][0-9]/[0-9]{2}))"
)
ADJACENT_PHONE_PATTERN = r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?=[ ().-]++[0-9])"
SECRET_PATTERN = r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+"
# Credential prefixes of widely used cloud, code hosting, payment and chat services.
PREFIXED_SECRET_PATTERN = (
    r"(?=[Agsx])(?<![A-Za-z0-9_-])"
    r"(?:A[KS]IA[0-9A-Z]{16}(?![0-9A-Za-z])|(?:gh[oprsu]_|sk_live_|xox[abprs]-)[A-Za-z0-9-]{20,}+)"
)

RECOGNIZERS = (
    Recognizer(
        "email",
        EMAIL_PATTERN,
        F.isnotnull,
        0.9,
        ("contact", "correo", "courriel", "email", "mail"),
        True,
    ),
    Recognizer(
        "ip",
        IP_PATTERN,
        has_byte_parts,
        0.6,
        ("address", "client", "host", "ip", "login"),
        True,
    ),
    Recognizer("card", CARD_PATTERN, passes_luhn, 0.7, CARD_CONTEXT_WORDS, True),
    Recognizer(
        "phone", PHONE_PATTERN, has_phone_length, 0.7, PHONE_CONTEXT_WORDS, True
    ),
    Recognizer(
        "iban", _build_iban_pattern(), passes_mod97, 0.9, ACCOUNT_CONTEXT_WORDS, True
    ),
    Recognizer(
        "ssn", SSN, is_issuable_ssn, 0.4, ("social security", "ssn", "taxpayer")
    ),
    Recognizer(
        "local_phone", LOCAL_PHONE_PATTERN, has_phone_length, 0.4, PHONE_CONTEXT_WORDS
    ),
    Recognizer(
        "adjoining_card",
        ADJACENT_CARD_PATTERN,
        passes_luhn,
        0.7,
        CARD_CONTEXT_WORDS,
        True,
    ),
    Recognizer(
        "adjoining_phone",
        ADJACENT_PHONE_PATTERN,
        has_phone_length,
        0.7,
        PHONE_CONTEXT_WORDS,
        True,
    ),
    Recognizer(
        "secret", SECRET_PATTERN, mixes_letters_and_digits, 0.4, SECRET_CONTEXT_WORDS
    ),
    Recognizer(
        "prefixed_secret",
        PREFIXED_SECRET_PATTERN,
        F.isnotnull,
        0.9,
        SECRET_CONTEXT_WORDS,
        True,
    ),
)


@dataclass(frozen=True)
class PiiRules:
    """PII detection settings: recognizers, minimum span score and context score adjustments.

    The context window extends ``context_chars`` on both sides of a span and may include other matches.
    """

    recognizers: Sequence[Recognizer] = RECOGNIZERS
    min_score: float = 0.5
    context_chars: int = 40
    context_bonus: float = 0.4
    impersonal_penalty: float = 0.3


def detect_pii_spans(text: Column, rules: PiiRules = PiiRules()) -> Column:
    """Return an array of (``kind``, ``start``, ``end``, ``score``), in recognizer order and then by start.

    Offsets are zero-based code points, and the end is exclusive. Each recognizer takes the leftmost
    non-overlapping matches and drops those that fail validation, without retrying. Spans of different kinds
    may overlap.
    """
    text = F.coalesce(text, F.lit(""))
    return F.concat(
        *(
            _find_recognizer_spans(text, recognizer, rules)
            for recognizer in rules.recognizers
        )
    )


def find_pii(documents: DataFrame, rules: PiiRules = PiiRules()) -> DataFrame:
    """Return each document's ``doc_id`` and its `detect_pii_spans` result as ``spans``.

    Produces one row per input row, including duplicates and null ids. Null or empty texts have no spans,
    long texts are not truncated, other columns are ignored, and empty input produces no rows.
    """
    return documents.select(
        "doc_id", detect_pii_spans(F.col("text"), rules).alias("spans")
    )


def redact_documents(documents: DataFrame, rules: PiiRules = PiiRules()) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    The placeholder is the last word of the kind, so ``local_phone`` also becomes ``[PHONE]``. Overlapping
    spans are merged and use the kind of the first. Null texts stay null. An ``n_chars`` column is recomputed
    if it has an integer type, and is otherwise unchanged.
    """
    text = F.col("text")
    masked = let(
        detect_pii_spans(text, rules),
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(
            text
        ),
    )
    return recounted(documents.withColumn("text", masked))


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, rules: PiiRules
) -> Column:
    def build_span(utf32: Column, match: Column, end: Column) -> Column:
        start = end - F.length(match)
        score = _score_span(utf32, start, end, recognizer, rules)
        span = record(kind=recognizer.kind, start=start, end=end, score=score)
        return F.when(recognizer.confirms(match), span)

    def should_report(span: Column) -> Column:
        return (
            span.isNotNull() if recognizer.certain else span["score"] >= rules.min_score
        )

    def locate_spans(matches: Column, gaps: Column) -> Column:
        strides = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        ends = prefix_scan(strides, operator.add)
        spans = let(
            _encode_utf32(text),
            lambda utf32: F.transform(
                ends, lambda end, i: build_span(utf32, matches[i], end)
            ),
        )
        return F.filter(spans, should_report)

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: locate_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _score_span(
    utf32: Column, start: Column, end: Column, recognizer: Recognizer, rules: PiiRules
) -> Column:
    left_context = _slice_utf32(
        utf32, F.greatest(start - rules.context_chars, F.lit(0)), start
    )
    context = F.concat_ws(
        " ", left_context, _slice_utf32(utf32, end, end + rules.context_chars)
    )

    def has_keyword(words: Sequence[str]) -> Column:
        quoted = "|".join(rf"\Q{word}\E" for word in words)
        return (
            context.rlike(rf"(?iU)\b(?:{quoted})\b").cast("int") if words else F.lit(0)
        )

    boosted = recognizer.score + rules.context_bonus * has_keyword(
        recognizer.context_words
    )
    return F.round(
        F.least(
            boosted - rules.impersonal_penalty * has_keyword(NON_PII_CONTEXT_WORDS),
            F.lit(1.0),
        ),
        6,
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(
        utf32: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            mask = F.format_string(
                "[%s]", F.upper(F.substring_index(span["kind"], "_", -1))
            )
            return F.when(
                span["start"] >= prev_end,
                F.concat(_slice_utf32(utf32, prev_end, span["start"]), mask),
            )

        suffix = _slice_utf32(utf32, F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: let(
                _encode_utf32(text),
                lambda utf32: build_masked_text(utf32, sorted_spans, max_ends),
            ),
        )

    sortable_spans = F.transform(
        spans, lambda s: record(start=s["start"], end=s["end"], kind=s["kind"])
    )
    return let(F.sort_array(sortable_spans), mask_sorted_spans)


def _encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 for slicing; in UTF-8, every offset lookup needs a linear scan."""
    return F.encode(text, "UTF-32")


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    slice_bytes = F.substring(utf32, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(F.lit(UTF32_BYTE_ORDER_MARK), slice_bytes), "UTF-32")


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _extract_alphanumerics(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("[0-9A-Z]"), 0)
