"""Synthetic training sentences for the PII detector, for users without their own annotated data.

All values are fictitious: ``#`` is a placeholder for a random digit, and the account numbers are published examples.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    from_json,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

_NEUTRAL_PREFIXES = (
    "",
    "and then ",
    "see ",
    "it was ",
    "und dann ",
    "et puis ",
    "y luego ",
    "(",
)
_NON_PII_PREFIXES = (
    "order ",
    "invoice no. ",
    "version ",
    "build ",
    "ISBN ",
    "serial: ",
    "ref ",
    "tracking ",
    "total ",
    "#",
)
_SUFFIXES = ("", ".", " and more", ", thanks", "\n", ")", " und so", " por favor")
_UNITS = (" USD", " kg", " bytes", " views", "%", "-77", ".5", "x")

_PHONES = ("(2##) ###-####", "4##-###-####", "6##.###.####")
_LOOSE_PHONES = (
    "0## #######",
    "0#### ######",
    "0# ## ## ## ##",
    "6## ### ###",
    "3## ### ####",
    "2#########",
)
_CARDS = (
    "4### #### #### ####",
    "5###-####-####-####",
    "4###############",
    "3### ###### #####",
)
_DATES = ("19##-0#-1#", "1#.0#.19##", "0#/2#/19##", "200#-1#-0#")
_OBFUSCATED_EMAILS = (
    "jo## [at] example [dot] com",
    "al(at)example.org",
    "bo AT example DOT net",
)
_IBANS = ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "BE68539007547034")
_ADDRESSES = ("1## Sample Street", "2# Old Specimen Road", "4### Example Ave")
_NUMBERS = (
    "19##",
    "#####",
    "1## ###",
    "19##-20##",
    "##.##",
    "1#########",
    "#### ####",
    "## ## ##",
    "###.###.###",
)
_CODES = ("1#:##:##", "a#:b#:c#:d#:e#:f#", "face::add", "AB## #### #### ####")

# Each template is (kind, prefixes, values, suffixes). The kind is None for hard negatives that only resemble PII.
TEMPLATES = (
    (
        "email",
        (*_NEUTRAL_PREFIXES, "mail: ", "write to "),
        _OBFUSCATED_EMAILS,
        _SUFFIXES,
    ),
    ("email", ("e-mail ", "contact: ", "correo: "), ("jo## @ example.com",), _SUFFIXES),
    (
        "ip",
        (*_NEUTRAL_PREFIXES, "client ", "IP: "),
        ("2001:db8::#a#:#", "2001:db8:#:#:a#:b#:#c:##", "fe80::##:#f"),
        _SUFFIXES,
    ),
    (
        "card",
        ("card number ", "Visa: ", "Kreditkarte ", "carte ", "tarjeta "),
        _CARDS,
        _SUFFIXES,
    ),
    ("phone", (*_NEUTRAL_PREFIXES, "phone: ", "call "), _PHONES, _SUFFIXES),
    (
        "phone",
        ("Tel. ", "call me on ", "Telefon: ", "portable ", "móvil ", "fax "),
        _LOOSE_PHONES,
        _SUFFIXES,
    ),
    ("ssn", (*_NEUTRAL_PREFIXES, "SSN "), ("1##-4#-###1", "5##-#2-7###"), _SUFFIXES),
    ("ssn", ("SSN: ", "social security no. "), ("1##4####1", "5## #2 7###"), _SUFFIXES),
    ("iban", (*_NEUTRAL_PREFIXES, "IBAN "), _IBANS, _SUFFIXES),
    (
        "iban",
        ("IBAN: ", "Konto ", "transfer to "),
        ("DE## #### #### #### #### ##", "ES" + "#" * 22),
        _SUFFIXES,
    ),
    (
        "birth_date",
        ("born on ", "date of birth: ", "DOB ", "geboren am ", "née le ", "nacido el "),
        _DATES,
        _SUFFIXES,
    ),
    ("address", (*_NEUTRAL_PREFIXES, "lives at ", "ship to "), _ADDRESSES, _SUFFIXES),
    (None, _NON_PII_PREFIXES, (*_PHONES, "1##-4#-###1"), _SUFFIXES),
    (None, _NEUTRAL_PREFIXES, (*_PHONES, "1##-4#-###1", *_LOOSE_PHONES), _UNITS),
    (
        None,
        (*_NEUTRAL_PREFIXES, *_NON_PII_PREFIXES),
        (*_LOOSE_PHONES, "1##4####1", "5## #2 7###"),
        _SUFFIXES,
    ),
    (
        None,
        (*_NEUTRAL_PREFIXES, *_NON_PII_PREFIXES),
        (*_CARDS, "978-#-###-#####-#", "17###########", "#" * 24),
        _SUFFIXES,
    ),
    (
        None,
        (*_NEUTRAL_PREFIXES, "published ", "due on ", "call on "),
        _DATES,
        _SUFFIXES,
    ),
    (None, (*_NEUTRAL_PREFIXES, *_NON_PII_PREFIXES), _NUMBERS, (*_SUFFIXES, *_UNITS)),
    (
        None,
        ("call in ", "phone of ", "card of ", "born in "),
        ("19##", "1## ###", "##.##"),
        _SUFFIXES,
    ),
    (
        None,
        (*_NEUTRAL_PREFIXES, *_NON_PII_PREFIXES, "server "),
        ("3##.#.4##.#", "10.#.####.###", "+# ###", "+##.##"),
        _SUFFIXES,
    ),
    (None, (*_NEUTRAL_PREFIXES, *_NON_PII_PREFIXES, "server "), _CODES, _SUFFIXES),
    (None, _NEUTRAL_PREFIXES, ("## @ #.##", "meet @ noon.Then"), _SUFFIXES),
)


def generate_synthetic_examples(spark: SparkSession, num_rows: int = 6000) -> DataFrame:
    """Generate ``text`` sentences labelled with PII ``spans``: one for a positive example, none for a negative."""

    def random_choice(options: Column, name: str) -> Column:
        return options[
            pmod(xxhash64("id", lit(name)), size(options)).cast("int")
        ].alias(name)

    def fill_placeholder(character: Column, index: Column) -> Column:
        return when(
            character == "#", pmod(xxhash64("id", index), lit(10)).cast("string")
        ).otherwise(character)

    names = ("before", "value", "after")
    schema = "array<struct<kind: string, before: array<string>, value: array<string>, after: array<string>>>"
    templates = from_json(
        lit(json.dumps([dict(zip(("kind", *names), entry)) for entry in TEMPLATES])),
        schema,
    )
    sampled = spark.range(num_rows).select("id", random_choice(templates, "template"))
    parts = sampled.select(
        "id",
        "template.kind",
        *(random_choice(col("template")[name], name) for name in names)
    )
    value = array_join(transform(split("value", ""), fill_placeholder), "")
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    spans = F.filter(array(span), lambda x: x["kind"].isNotNull())
    return parts.select(
        concat("before", value, "after").alias("text"), spans.alias("spans")
    )
