"""PII entity types, their detection patterns, and helpers for parsing and checksums."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    lpad,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
)

from vouchgraph.llm.rows import let, total

# Common given names in lower case, by script and gender.
GIVEN_NAMES = {
    "Latin, female": "alice barbara carmen chloé claire elizabeth emily emma ingrid jane jennifer"
    " julia laura linda lucía maria mary olivia sarah sophie susan ursula".split(),
    "Latin, male": "carlos daniel david françois hans james javier john josé jürgen klaus michael"
    " miguel paul peter pierre richard robert stefan thomas william".split(),
    "Cyrillic, female": "анна екатерина елена ирина мария наталья ольга светлана татьяна".split(),
    "Cyrillic, male": "александр алексей андрей владимир дмитрий иван михаил сергей".split(),
    "Greek, female": "βασιλική δήμητρα ελένη κατερίνα μαρία σοφία".split(),
    "Greek, male": "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης".split(),
}

GivenNames = Mapping[str, Sequence[str]]

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    27: "FR|GR|IT",
    28: "HU|PL",
}


@dataclass(frozen=True)
class EntityType:
    """Regexes for a mention's ``prefix``, ``body`` and ``suffix``. Only the body is PII and replaced."""

    name: str
    body: str
    prefix: str = ""
    suffix: str = ""


_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_IPV6 = f"(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}})"
_IBAN_ACCOUNT = "|".join(
    f"(?<=(?:{countries})..)(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_CAPITALISED = r"(?:O'|Mc|Mac)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Mme|Mlle|Sr|Sra)\.?|Miss|Herr|Frau"
_SECRET_LABEL = r"(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)"

# In priority order: if two types match at the same position, the first takes precedence.
ENTITY_TYPES = (
    EntityType(
        "email",
        prefix=r"(?<![\p{L}\p{N}][._%+-])",
        body=r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,255}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){0,8}",
        suffix=r"\.\p{L}{2,24}",
    ),
    EntityType("secret", prefix="(?:AKIA|ASIA)", body="[0-9A-Z]{16}"),
    EntityType(
        "secret", prefix="(?:gh[pousr]_|sk-|xox[abpr]-)", body="[0-9A-Za-z-]{20,}+"
    ),
    EntityType(
        "secret",
        prefix=_SECRET_LABEL
        + r"""["']? ?(?:= ?["']?|: ?["']|: ?(?=[A-Za-z]{0,40}\d))""",
        body=r"[0-9A-Za-z][0-9A-Za-z_/+.!@#$%&*-]{4,}[0-9A-Za-z]",
    ),
    EntityType(
        "iban", prefix=r"[A-Z]{2}\d\d(?=[A-Z ]{0,7}\d)", body=f"(?:{_IBAN_ACCOUNT})"
    ),
    EntityType(
        "card", body=r"[2-6](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3} \d{6} \d{5})"
    ),
    EntityType(
        "ip",
        prefix=r"(?<!\d\.)",
        body=rf"{_OCTET}(?:\.{_OCTET}){{3}}",
        suffix=r"(?!\.\d)",
    ),
    EntityType("ipv6", body=_IPV6),
    EntityType("mac", body="[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}"),
    EntityType("national_id", body=r"\d{3}-\d{2}-\d{4}"),
    EntityType(
        "phone",
        prefix=r"(?:\+?1[ .-]?)?",
        body=r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}",
    ),
    EntityType(
        "phone", prefix=r"\+(?:[17]|\d{3}(?=\D)|\d\d)", body=r"(?:[ .-]?\(?\d\)?){7,12}"
    ),
)
NAME_ENTITY_TYPE = EntityType("name", body=r"\p{Lu}\p{L}++")

_ANY_ENTITY_PATTERN = "|".join(
    kind.prefix + kind.body + kind.suffix for kind in ENTITY_TYPES
)


def extract_names(text: Column, given_names: GivenNames) -> Column:
    """Return the sorted, distinct person name tokens in a text, in original and upper case.

    A name is detected by a title, or by a known given name followed by a capitalised word.
    """
    given_name_pattern = "|".join(
        rf"\Q{name.title()}\E" for names in given_names.values() for name in names
    )
    prefix_pattern = rf"(?:(?:{_TITLE}) |(?=(?:{given_name_pattern or '(?!)'}) (?:\p{{Lu}}\. )?{_CAPITALISED}))"
    full_name_pattern = (
        rf"(?!(?:{_TITLE}) ){_CAPITALISED}(?: (?:\p{{Lu}}\. )?{_CAPITALISED}){{0,2}}"
    )
    person_pattern = (
        rf"(?=\p{{Lu}}){_WORD_START}{prefix_pattern}({full_name_pattern}){_WORD_END}"
    )
    matched_names = concat_ws(" ", regexp_extract_all(text, lit(person_pattern), 1))
    case_variants = let(
        matched_names, lambda names: concat_ws(" ", names, upper(names))
    )
    return sort_array(
        array_distinct(regexp_extract_all(case_variants, lit(NAME_ENTITY_TYPE.body), 0))
    )


def build_mention_pattern(names: Column) -> Column:
    """Build the regex that matches all PII mentions in a text, given its :func:`extract_names` result.

    If ``names`` is non-empty it matches every capitalised word, and :func:`is_mention` filters them.
    An alternation of the names would take quadratic time on name-heavy text such as a directory.
    """
    with_names = (
        f"{_WORD_START}(?:{_ANY_ENTITY_PATTERN}|{NAME_ENTITY_TYPE.body}){_WORD_END}"
    )
    without_names = f"{_WORD_START}(?:{_ANY_ENTITY_PATTERN}){_WORD_END}"
    return when(size(names) > 0, with_names).otherwise(without_names)


def is_mention(match: Column, names: Column) -> Column:
    """Return whether a match is PII. A token in the sorted ``names`` counts anywhere in its text."""

    def binary_search_step(index: Column, exponent: Column) -> Column:
        next_index = index + F.pow(2, exponent).cast("int")
        return when(get(names, next_index) <= match, next_index).otherwise(index)

    exponents = sequence(F.length(F.bin(size(names))) - 1, lit(0))
    candidate_name = get(names, aggregate(exponents, lit(0), binary_search_step))
    return candidate_name.eqNullSafe(match) | match.rlike(
        f"^(?:{_ANY_ENTITY_PATTERN})$"
    )


def parse_mention(mention: Column) -> Column:
    """Parse a mention into ``(kind, prefix, body, suffix)``; null if a card fails the Luhn check."""

    def extract_fields(kind: EntityType, pattern: str) -> Column:
        groups = enumerate(("prefix", "body", "suffix"), start=1)
        fields = (
            regexp_extract(mention, pattern, group).alias(name)
            for group, name in groups
        )
        parsed = struct(lit(kind.name).alias("kind"), *fields)
        return (
            when(luhn_sum(mention) % 10 == 0, parsed) if kind.name == "card" else parsed
        )

    parsed = when(lit(False), None)
    for kind in (*ENTITY_TYPES, NAME_ENTITY_TYPE):
        pattern = f"^({kind.prefix})({kind.body})({kind.suffix})$"
        parsed = parsed.when(mention.rlike(pattern), extract_fields(kind, pattern))
    return parsed


def extract_digits(text: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return regexp_replace(text, r"\D", "")


def luhn_sum(number: Column) -> Column:
    """Compute the Luhn sum of a number's digits, which is a multiple of 10 for a valid card."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, digit).otherwise(doubled).cast("int")

    return total(transform(split(reverse(extract_digits(number)), ""), weight_digit))


def with_iban_check_digits(iban: Column) -> Column:
    """Return the IBAN with its two check digits recomputed from the country code and account."""

    def mod97_step(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(iban, "^(..)..(.*)$", "$2 $1 00")
    characters = regexp_extract_all(rotated, lit("[0-9A-Z]"), 0)
    check_digits = 98 - aggregate(characters, lit(0), mod97_step)
    return overlay(iban, lpad(check_digits.cast("string"), 2, "0"), 3)
