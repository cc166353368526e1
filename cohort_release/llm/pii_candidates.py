"""Candidate span generation and feature extraction for PII detection.

Patterns are written so that Java matches them in linear time and constant stack space on any input: quantifiers
are possessive, and a match cannot begin in the middle of a character run that has already failed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    conv,
    forall,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

from cohort_release.llm.spans import select_by_index, find_matches, let

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birth_date", "address")

# Context keywords that precede each kind of PII, in English, German, French and Spanish.
CONTEXT_PATTERNS = {
    "email": "mail|contact|write|reach|kontakt|courriel|correo",
    "ip": r"\bip|host|client|login|server|address",
    "card": r"card|visa|amex|\bcc\b|karte|carte|tarjeta",
    "phone": r"phone|\btel|\btél|call|mobile|\bcell|fax|handy|portable|móvil|llam",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "birth_date": r"\bborn|birth|\bdob\b|geboren|geburt|née? le|naissance|naci",
    "address": "live|address|ship|deliver|resid|wohn|adresse|habite|vive|dirección",
}
# Preceding keywords and trailing units that indicate a number is not PII.
NON_PII_CONTEXT_PATTERN = r"order|invoice|version|build|release|isbn|serial|\bref\b|\bsku\b|ticket|tracking|total|section|published"
UNIT_SUFFIX_PATTERN = r"^ ?(?:[%€$]|(?:usd|eur|kg|km|ms|bytes|units|views)\b)"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _always_valid(value: Column) -> Column:
    return lit(True)


def _is_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_ipv6(value: Column) -> Column:
    return value.rlike(
        r"^(?:\w+:){7}\w+$|^(?:\w+(?::\w+)*)?::\w+(?::\w+)*$"
    ) & value.rlike("[0-9]")


def _is_card(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    return when(length(_extract_digits(value)).between(12, 19), passes_luhn).otherwise(
        False
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_ssn(value: Column) -> Column:
    return _extract_digits(value).rlike("^(?!000|666|9)...(?!00)..(?!0000)")


def _is_iban(value: Column) -> Column:
    """Check the mod-97 checksum: move the first four characters last, map letters to 10-35, and expect remainder 1."""
    characters = split(
        regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1"), ""
    )
    numbers = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97,
        )
        == 1
    )


def _is_date(value: Column) -> Column:
    return value.rlike(
        r"^(?:19|20)..\D[01]?\d\D[0-3]?\d$|^[0-3]?\d\D[0-3]?\d\D(?:19|20)..$"
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates a candidate for each match of ``pattern``, using the much cheaper ``trigger`` regex as a prefilter.

    A ``valid`` match from a ``base`` generator is always PII. For other matches, validity is a model feature.
    """

    kind: str
    trigger: str
    pattern: str
    valid: Callable[[Column], Column] = _always_valid
    base: bool = False


_DIGIT = "[0-9]"
_EMAIL_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_AT = r" ?[\[(](?:at|AT)[\])] ?| AT | @ "
_DOT = r" ?[\[(](?:dot|DOT)[\])] ?| DOT | dot |\."
_OBFUSCATED_AT = r"[\[(A@](?:(?i:at)[\])]|T | )"
_STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Way"

GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        _EMAIL_LOCAL_PART + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4, base=True
    ),
    CandidateGenerator(
        "card", _DIGIT, r"[0-9](?:[ -]?[0-9]){11,}+", _is_card, base=True
    ),
    CandidateGenerator(
        "phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, base=True
    ),
    CandidateGenerator(
        "email",
        _OBFUSCATED_AT,
        rf"{_EMAIL_LOCAL_PART}(?:{_AT})[\w-]++(?:(?:{_DOT})[\w-]++){{1,5}}+",
    ),
    CandidateGenerator(
        "ip",
        ":[0-9A-Fa-f]{0,4}:",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        _is_ipv6,
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"[(0-9](?<![0-9].)[0-9]{1,5}+(?:(?:\) ?|[ ./-])?[0-9]{2,8}+){1,4}+",
        _is_phone,
    ),
    CandidateGenerator(
        "ssn",
        _DIGIT,
        r"[0-9](?<![0-9].)[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
        _is_ssn,
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?",
        _is_iban,
    ),
    CandidateGenerator(
        "birth_date",
        _DIGIT,
        r"[0-9](?<![0-9].)[0-9]{0,3}+([./-])[0-9]{1,2}\1[0-9]{2,4}(?![0-9])",
        _is_date,
    ),
    CandidateGenerator(
        "address",
        _DIGIT,
        rf"[0-9](?<![0-9].)[0-9]{{0,4}}+ (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}(?:{_STREET_SUFFIXES})\b",
    ),
)


def generate_candidates(text: Column) -> Column:
    """Return all generators' matches with their offsets, context, and ``valid`` and ``base`` flags. They may overlap."""
    triggers = list(dict.fromkeys(generator.trigger for generator in GENERATORS))

    def match_patterns(triggered: Column) -> Column:
        enabled = [
            triggered[triggers.index(generator.trigger)] for generator in GENERATORS
        ]
        return find_matches(
            text, [generator.pattern for generator in GENERATORS], enabled
        )

    def build_candidate(match: Column) -> Column:
        is_base = lit([generator.base for generator in GENERATORS])[match["pattern"]]
        rank = lit([PII_KINDS.index(generator.kind) for generator in GENERATORS])[
            match["pattern"]
        ]
        fields = [
            match[name].alias(name)
            for name in ("pattern", "start", "end", "value", "before", "after")
        ]
        fields += [rank.alias("rank"), lit(list(PII_KINDS))[rank].alias("kind")]
        validity = select_by_index(
            match["pattern"],
            [generator.valid(match["value"]) for generator in GENERATORS],
        )
        return let(
            validity,
            lambda valid: struct(
                *fields, valid.alias("valid"), (valid & is_base).alias("base")
            ),
        )

    return transform(
        let(array(*map(text.rlike, triggers)), match_patterns), build_candidate
    )


def extract_features(candidate: Column) -> Column:
    """Return the candidate's format and context features as an array of small non-negative integers."""
    value = candidate["value"]
    before = lower(candidate["before"])
    after = lower(candidate["after"])

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(f"(?:{keywords})[^0-9\n]{{0,20}}\\z")

    features = [
        *(candidate["pattern"] == index for index in range(len(GENERATORS))),
        candidate["valid"],
        least(length(_extract_digits(value)), lit(20)),
        least(regexp_count(value, lit("[0-9]+")), lit(6)),
        value.rlike(r"[\[(]"),
        value.rlike(r"^\(?0"),
        value.rlike(
            r"^\(?[0-9]{3}(?:\) ?|[.-])[0-9]{3}[.-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$"
        ),
        before.rlike(r"(?:[\w#]|[0-9][ .,/-])\z"),
        after.rlike(r"^(?:\w|[.,/-][0-9])"),
        select_by_index(
            candidate["rank"],
            [is_preceded_by(CONTEXT_PATTERNS[kind]) for kind in PII_KINDS],
        ),
        is_preceded_by(NON_PII_CONTEXT_PATTERN),
        after.rlike(UNIT_SUFFIX_PATTERN),
    ]
    return array(*(feature.cast("int") for feature in features))
