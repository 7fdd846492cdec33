"""Pseudonymize PII with keyed, realistic surrogates, using only built-in DataFrame functions.

An *entity* is a normalized mention: digits only for numbers, lowercase for everything else. Each
distinct entity in the corpus gets one surrogate, which is then formatted to match each mention.
For example, ``(811) 555-3281`` and ``811.555.3281`` map to the same number, and ``Ms. Smith`` and
``Mary Smith`` map to the same surname.

Surrogates are derived from a keyed hash and regenerated if they collide with a real entity or
another surrogate, so distinct entities stay distinct and no real value is assigned to someone else.
"""

import hashlib
import hmac
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    map_from_arrays,
    min_by,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from vouchgraph.llm.entities import (
    GIVEN_NAMES,
    GivenNames,
    extract_digits,
    is_mention,
    luhn_sum,
    build_mention_pattern,
    extract_names,
    parse_mention,
    with_iban_check_digits,
)
from vouchgraph.llm.rows import (
    document_key,
    let,
    pack_columns,
    checkpoint_rows,
    unpack_columns,
    text_or_empty,
)
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.scratch import get_observed_metric, release

# Each character is replaced from the first alphabet whose pattern it matches: digits, then vowels
# and consonants for scripts that have both, then common letters for other scripts.
_ALPHABETS = {
    r"\d": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстх",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    "[աեէըիոօ]": "աեիո",
    r"\p{IsArmenian}": "բգդզլկհմնպսվտր",
    r"\p{IsHebrew}": "בגדהוזחטלמנסקרשת",
    r"\p{IsArabic}": "بتجحدرسعفقكلمن",
    r"\p{IsDevanagari}": "कगचजतदनपबमयरलवसह",
    r"\p{IsThai}": "กขคงจชดตทนบปมรลส",
    r"\p{IsHangul}": "김이박최정강조윤장임한오서신권황",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそた",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタ",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭",
    r"\p{L}": "bcdfghjklmnprstvwz",
}

# Gendered name suffixes in Latin, Cyrillic and Greek script. Surrogates preserve them.
_NAME_SUFFIXES = (
    "a o ska ski а я ев ева ин ина ов ова ская ский α ας η ης ος ου".split()
)
_GENDERED_SUFFIX_PATTERN = f"(?iu)(?<=..)(?:{'|'.join(_NAME_SUFFIXES)})$"

_NUMERIC_KINDS = ("phone", "card", "iban", "national_id")

_DRAWS_PER_STEP = 3
_MAX_STEPS = 20

# If an entity still collides after this many draws, each further draw adds one character.
_FORMAT_PRESERVING_DRAWS = 12


def replace_personal_data(
    docs: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, adding their count ``n_replaced`` and ``kinds``.

    Detects names, secrets, email, IP and MAC addresses, and phone, card, bank account and national
    id numbers. Surrogates preserve separators, case, script, top-level domains, country codes and
    card networks; cards and accounts get valid check digits. A known given name is replaced from
    the same list in ``given_names``, preserving gender; other names keep any gendered suffix.
    Surrogates are deterministic for a given ``key``, except for the few that are regenerated
    because of corpus-specific collisions.

    Null texts, empty texts and texts without PII are unchanged. Ids may be null or duplicated.
    Other columns pass through unless an output column has the same name. Empty input produces empty
    output. Spark query plans and event logs contain a digest of the key, so protect them as you
    would the key itself.
    """
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    packed_df = pack_columns(
        docs, document=document_key(), names=extract_names(text_or_empty(), given_names)
    )
    matches = regexp_extract_all("row.text", build_mention_pattern(col("names")), 0)
    # Checkpoint the regex scan, which costs far more than a write. Only matching texts are shuffled.
    scanned_df = checkpoint_rows(
        packed_df.withColumn("matches", coalesce(matches, array()))
    )
    mentions_df = checkpoint_rows(_extract_mentions(scanned_df, given_names))
    entities_df = mentions_df.select("kind", "entity").distinct()
    surrogates_df = assign_surrogates(entities_df, key_digest, given_names)

    edit = struct("mention_no", _format_surrogate().alias("text"))
    edits_df = checkpoint_rows(
        skew_join(mentions_df, surrogates_df, ["kind", "entity"], "inner")
        .groupBy("document")
        .agg(
            sort_array(collect_set(edit)).alias("edits"),
            collect_set("kind").alias("kinds"),
        )
    )
    release(mentions_df, surrogates_df)
    has_matches = size("matches") > 0
    matched_df = skew_join(scanned_df.filter(has_matches), edits_df, "document")
    return unpack_columns(
        matched_df.unionByName(
            scanned_df.filter(~has_matches), allowMissingColumns=True
        ),
        text=_apply_edits(col("row.text")),
        n_replaced=coalesce(array_size("edits"), lit(0)).cast("long"),
        kinds=sort_array(coalesce("kinds", array())),
    )


def assign_surrogates(
    entities_df: DataFrame, key: str, given_names: GivenNames
) -> DataFrame:
    """Assign a unique surrogate to each distinct entity, returning ``(kind, entity, surrogate)``.

    Given names are permuted within their lists, since a corpus may use them all. Every other
    surrogate also differs from all real entities of its kind.
    """
    name_map = _permute_given_names(given_names, key)
    map_arrays = [
        lit(list(names)).cast("array<string>")
        for names in (name_map, name_map.values())
    ]
    mapped_name = try_element_at(map_from_arrays(*map_arrays), col("entity"))
    n_pending = count_if(isnull("surrogate"))
    mapping_df = entities_df.withColumn(
        "surrogate", when(col("kind") == "given_name", mapped_name)
    )
    mapping_df = checkpoint_rows(mapping_df, n_pending=n_pending)
    for step in range(_MAX_STEPS):
        if not get_observed_metric(mapping_df, "n_pending"):
            return mapping_df
        joined_df = mapping_df.join(
            _draw_unused_surrogates(mapping_df, key, step, name_map),
            ["kind", "entity"],
            "left",
        )
        updated_df = joined_df.withColumn(
            "surrogate", coalesce("surrogate", "drawn")
        ).drop("drawn")
        previous_df = mapping_df
        mapping_df = checkpoint_rows(updated_df, n_pending=n_pending)
        release(previous_df)
    raise RuntimeError(
        "the corpus leaves too few unused values to draw surrogates from"
    )


def _extract_mentions(scanned_df: DataFrame, given_names: GivenNames) -> DataFrame:
    """Parse each mention and derive its ``entity``, using the stem for unlisted names."""
    pii_matches = transform(
        "matches", lambda match: when(is_mention(match, col("names")), match)
    )
    mentions_df = scanned_df.select(
        "document", posexplode(pii_matches).alias("mention_no", "at")
    )
    parts = inline(array(parse_mention(col("at"))))
    parsed_df = mentions_df.filter(isnotnull("at")).select("*", parts).drop("at")

    kind, body = col("kind"), col("body")
    is_given_name = lower(body).isin(
        [name for names in given_names.values() for name in names]
    )
    has_stem = (kind == "name") & ~is_given_name
    stem = when(has_stem, regexp_replace(body, _GENDERED_SUFFIX_PATTERN, "")).otherwise(
        body
    )
    suffix = when(has_stem, regexp_extract(body, _GENDERED_SUFFIX_PATTERN, 0))
    return parsed_df.filter(kind.isNotNull()).withColumns(
        {
            "kind": when((kind == "name") & is_given_name, "given_name").otherwise(
                kind
            ),
            "body": stem,
            "suffix": coalesce(suffix, "suffix"),
            "entity": when(kind.isin(*_NUMERIC_KINDS), extract_digits(body)).otherwise(
                lower(stem)
            ),
        }
    )


def _permute_given_names(given_names: GivenNames, key: str) -> dict[str, str]:
    """Sort each name list by HMAC and map every name to the next one, wrapping around."""
    name_map = {}
    for names in given_names.values():
        digests = {
            name: hmac.digest(key.encode(), name.encode(), "sha256") for name in names
        }
        shuffled = sorted(digests, key=digests.get)
        if (
            len(shuffled) < 2
            or name_map.keys() & shuffled
            or any(name != name.lower() for name in shuffled)
        ):
            raise ValueError(
                "each list needs two or more lower-case given names of its own"
            )
        name_map |= zip(shuffled, [*shuffled[1:], shuffled[0]])
    return name_map


def _draw_unused_surrogates(
    mapping_df: DataFrame, key: str, step: int, given_names: Iterable[str]
) -> DataFrame:
    """Return ``(kind, entity, drawn)`` with each pending entity's first unused draw in this step.

    Real entities and assigned surrogates are reserved with draw number -1, so they take precedence.
    """
    first_draw = step * _DRAWS_PER_STEP
    draw_no = explode(sequence(lit(first_draw), lit(first_draw + _DRAWS_PER_STEP - 1)))
    pending_df = mapping_df.filter(isnull("surrogate")).select(
        "kind", "entity", draw_no.alias("draw_no")
    )
    seed = sha2(concat_ws("\0", lit(key), "kind", "draw_no", "entity"), 256)
    is_unambiguous = let(
        col("drawn"), lambda stem: _is_unambiguous_stem(stem, given_names)
    )
    candidates_df = pending_df.withColumn("drawn", let(seed, _generate_surrogate))
    candidates_df = candidates_df.filter((col("kind") != "name") | is_unambiguous)
    reserved = explode(array_compact(array("entity", "surrogate"))).alias("drawn")
    combined_df = candidates_df.unionByName(
        mapping_df.select("kind", "entity", lit(-1).alias("draw_no"), reserved)
    )
    resolved_df = combined_df.groupBy("kind", "drawn").agg(
        F.min(struct("draw_no", "entity")).alias("by")
    )
    accepted_df = resolved_df.select("kind", "drawn", "by.*").filter(
        col("draw_no") >= 0
    )
    return accepted_df.groupBy("kind", "entity").agg(
        min_by("drawn", "draw_no").alias("drawn")
    )


def _is_unambiguous_stem(stem: Column, given_names: Iterable[str]) -> Column:
    """Check that a stem, suffixed or not, can't collide with a given name or a shorter stem."""

    def with_stems(words: Iterable[str]) -> list[str]:
        return sorted(
            {
                word.removesuffix(suffix)
                for word in words
                for suffix in ["", *_NAME_SUFFIXES]
            }
            - {""}
        )

    overlaps_suffix = stem.rlike(f"..(?:{'|'.join(with_stems(_NAME_SUFFIXES))})$")
    return ~overlaps_suffix & ~stem.isin(with_stems(given_names))


def _generate_surrogate(seed: Column) -> Column:
    """Generate a candidate surrogate with the same kind and format as the row's entity."""
    kind, entity = col("kind"), col("entity")
    extra_length = greatest(col("draw_no") - _FORMAT_PRESERVING_DRAWS + 1, lit(0))

    def random_below(limit: Column, position: Column) -> Column:
        return pmod(xxhash64(seed, position), limit).cast("int")

    def randomize_chars(template: Column, alphabets: dict[str, str]) -> Column:
        def replace_char(character: Column, position: Column) -> Column:
            choices = (
                when(character.rlike(pattern), chars)
                for pattern, chars in alphabets.items()
            )
            alphabet = coalesce(*choices, character)
            return let(
                alphabet,
                lambda chars: substring(
                    chars, random_below(length(chars), position) + 1, 1
                ),
            )

        return concat_ws("", transform(split(template, ""), replace_char))

    def randomize_octet(octet: Column, position: Column) -> Column:
        low = when(extra_length > 0, 0).otherwise(
            element_at(lit([1, 10, 100]), length(octet))
        )
        high = when(extra_length > 0, 256).otherwise(
            element_at(lit([10, 100, 255]), length(octet))
        )
        return (low + random_below(high - low, position)).cast("string")

    def with_check_digit(number: Column) -> Column:
        return concat(number, pmod(-luhn_sum(concat(number, lit("0"))), lit(10)))

    template = concat(entity, repeat(F.right(entity, lit(1)), extra_length))
    account = randomize_chars(substring(template, 3, length(template)), _ALPHABETS)
    is_hexadecimal = kind.isin("secret", "ipv6", "mac") & entity.rlike("^[0-9a-f:]+$")
    return (
        when(
            kind == "ip",
            concat_ws(".", transform(split(entity, r"\."), randomize_octet)),
        )
        .when(
            kind == "card",
            let(concat(F.left(entity, lit(1)), account), with_check_digit),
        )
        .when(
            is_hexadecimal,
            randomize_chars(template, {r"\d": "0123456789", "[a-f]": "abcdef"}),
        )
        .otherwise(randomize_chars(template, _ALPHABETS))
    )


def _format_surrogate() -> Column:
    """Apply the mention's separators or casing to its surrogate and restore prefix and suffix."""
    body = col("body")
    characters = split("surrogate", "")

    def match_case(new: Column, old: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    with_separators = _interleave(split(body, r"\d"), characters)
    formatted_body = when(col("kind").isin(*_NUMERIC_KINDS), with_separators).otherwise(
        zip_with(characters, split(body, ""), match_case)
    )
    formatted = concat_ws("", "prefix", formatted_body, "suffix")
    return when(
        col("kind") == "iban", let(formatted, with_iban_check_digits)
    ).otherwise(formatted)


def _apply_edits(text: Column) -> Column:
    """Apply the row's ``edits`` to ``text`` by match index, leaving other matches unchanged."""
    edits, matches = col("edits"), col("matches")

    def make_noop_edit(index: Column) -> Column:
        return struct(index.alias("mention_no"), matches[index].alias("text"))

    unedited_indices = array_except(
        sequence(lit(0), size(matches) - 1), edits["mention_no"]
    )
    mentions = sort_array(concat(edits, transform(unedited_indices, make_noop_edit)))[
        "text"
    ]
    segments = split(text, build_mention_pattern(col("names")))
    return when(edits.isNull(), text).otherwise(
        concat_ws("", _interleave(segments, mentions))
    )


def _interleave(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: concat_ws("", x, y))
