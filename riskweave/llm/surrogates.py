"""Column expressions that generate PII surrogates with the same type, script and format as the original.

An *entity* is the canonical form of a value, with case and separators normalised across mentions.
Surrogates are generated per entity and then formatted to match each mention.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    contains,
    conv,
    greatest,
    initcap,
    left,
    length,
    lit,
    lpad,
    map_from_arrays,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from riskweave.llm.pii_patterns import GIVEN_NAMES

GIVEN_NAME, SURNAME = "given name", "surname"
NUMERIC_KINDS = ("phone", "card", "national id", "iban")
CASE_INSENSITIVE_KINDS = ("email", "ipv6", "hex key")

# Consonants and vowels used to generate surrogates, keyed by script.
ALPHABETS = {
    "Latin": ("bcdfghjklmnprstvwz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстфх", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αεηιοω"),
}
# Surname suffixes that indicate gender or descent. These are preserved in the surrogate.
SURNAME_ENDING = (
    "(?<=..)(?:(?:ов|ев|ёв|ин)а?|ск(?:ий|ая)|sk[ia]|ová|dóttir|sson|ος|ου|ης|ας|η|α)$"
)
# After this many collisions a name grows by one part, so an unused surrogate always exists.
ATTEMPTS_PER_LENGTH = 8


def canonicalise(kind: Column, value: Column) -> Column:
    return (
        when(kind.isin(*NUMERIC_KINDS), regexp_replace(value, "[^0-9A-Z]", ""))
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), F.lower(value))
        .otherwise(value)
    )


def generate_surrogate(
    kind: Column, entity: Column, gender: Column, attempt: Column, key: str
) -> Column:
    """Return an entity's candidate surrogate for the given ``attempt``, in canonical form."""
    seed = _keyed_hash(key, kind, entity, attempt)
    return (
        when(kind == "email", _generate_email(entity, seed, attempt, key))
        .when(kind == "card", _generate_card_number(entity, seed))
        .when(kind == "iban", _generate_iban(entity, seed))
        .when(kind == "ipv4", _generate_ipv4(entity, seed, attempt))
        .when(
            kind == GIVEN_NAME, _generate_given_name(entity, gender, seed, attempt, key)
        )
        .when(kind == SURNAME, _generate_surname(entity, attempt, key))
        .otherwise(_randomise_chars(entity, seed))
    )


def apply_original_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply the separators and case of the original mention ``value`` to ``surrogate``."""

    def append_char(acc: Column, char: Column) -> Column:
        is_alphanumeric = char.rlike("[0-9A-Z]")
        output_char = when(
            is_alphanumeric, substr(surrogate, acc["used"] + 1, lit(1))
        ).otherwise(char)
        return struct(
            concat(acc["text"], output_char).alias("text"),
            (acc["used"] + is_alphanumeric.cast("int")).alias("used"),
        )

    def match_case(new_char: Column, old_char: Column) -> Column:
        return when(old_char != F.lower(old_char), upper(new_char)).otherwise(new_char)

    initial = struct(lit("").alias("text"), lit(0).alias("used"))
    return (
        when(
            kind.isin(*NUMERIC_KINDS),
            aggregate(split(value, ""), initial, append_char)["text"],
        )
        .when(
            kind.isin(*CASE_INSENSITIVE_KINDS),
            array_join(
                zip_with(split(surrogate, ""), split(value, ""), match_case), ""
            ),
        )
        .otherwise(surrogate)
    )


def _keyed_hash(key: str, *parts: Column) -> Column:
    """Return an HMAC-style nested SHA-256 hash that cannot be computed without ``key``."""
    inner_key, outer_key = (
        lit(hmac.digest(key.encode(), purpose, "sha256").hex())
        for purpose in (b"inner", b"outer")
    )
    return sha2(concat(outer_key, sha2(concat_ws("\x00", inner_key, *parts), 256)), 256)


def _random_index(seed: Column, position: Column, n_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), n_choices).cast("int")


def _random_char(alphabet: Column, seed: Column, position: Column) -> Column:
    return substr(alphabet, _random_index(seed, position, length(alphabet)) + 1, lit(1))


def _select_by_script(text: Column, choices: dict[str, Column]) -> Column:
    """Select the entry in ``choices`` for the script of ``text``, falling back to Latin."""
    non_latin_scripts = (script for script in choices if script != "Latin")
    return coalesce(
        *(
            when(text.rlike(rf"\p{{Is{name}}}"), choices[name])
            for name in non_latin_scripts
        ),
        choices["Latin"],
    )


def _script_alphabet(text: Column, use_vowels: Column) -> Column:
    return _select_by_script(
        text,
        {name: when(use_vowels, v).otherwise(c) for name, (c, v) in ALPHABETS.items()},
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it in a loop."""
    return transform(array(value), func)[0]


def _randomise_chars(text: Column, seed: Column) -> Column:
    """Replace each digit and letter with a random one of the same class. Hexadecimal input stays hexadecimal."""
    all_vowels = "".join(vowels for _, vowels in ALPHABETS.values())

    def randomise(params: Column) -> Column:
        def replace_char(char: Column, position: Column) -> Column:
            lower = F.lower(char)
            alphabet = (
                when(char.rlike(r"\d"), "0123456789")
                .when(~char.rlike(r"\p{L}"), char)
                .when(params["is_hex"], "abcdef")
                .otherwise(_script_alphabet(char, contains(lit(all_vowels), lower)))
            )
            return _random_char(
                when(char != lower, upper(alphabet)).otherwise(alphabet),
                params["seed"],
                position,
            )

        return array_join(
            transform(regexp_extract_all(text, lit("(?s)."), 0), replace_char), ""
        )

    return _evaluate_once(
        struct(
            seed.alias("seed"), text.rlike(r"^(?=.*\d)[0-9a-fA-F:]+$").alias("is_hex")
        ),
        randomise,
    )


def _generate_email(address: Column, seed: Column, attempt: Column, key: str) -> Column:
    """Generate an address with the same TLD. The domain is seeded separately so shared domains map consistently."""
    local_part = substring_index(address, "@", 1)
    domain = substring_index(address, "@", -1)
    padded_local_part = concat(
        local_part, repeat(lit("0"), (attempt / ATTEMPTS_PER_LENGTH).cast("int"))
    )
    domain_prefix = _randomise_chars(
        regexp_replace(domain, r"[^.]+$", ""), _keyed_hash(key, domain)
    )
    return concat(
        _randomise_chars(padded_local_part, seed),
        lit("@"),
        domain_prefix,
        substring_index(domain, ".", -1),
    )


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number, preserving the first digit (the card network) and the Luhn check result."""

    def luhn_sum(digits: Column) -> Column:
        def luhn_term(digit: Column, position: Column) -> Column:
            return (
                when(position % 2 == 0, digit)
                .otherwise(translate(digit, "0123456789", "0246813579"))
                .cast("int")
            )

        return aggregate(
            transform(split(reverse(digits), ""), luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )

    def append_check_digit(payload: Column) -> Column:
        return concat(
            payload,
            pmod(luhn_sum(number) - luhn_sum(concat(payload, lit("0"))), 10).cast(
                "string"
            ),
        )

    middle_digits = substr(number, lit(2), length(number) - 2)
    return _evaluate_once(
        concat(left(number, lit(1)), _randomise_chars(middle_digits, seed)),
        append_check_digit,
    )


def _generate_iban(number: Column, seed: Column) -> Column:
    """Generate an IBAN with the same mod-97 remainder, preserving validity. ``number`` excludes the country code."""

    def mod97(account: Column) -> Column:
        def update_remainder(acc: Column, char: Column) -> Column:
            return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

        # Pad for the country code and check digits (six digits), which follow the account in the checksum.
        return aggregate(
            split(concat(account, lit("000000")), ""), lit(0), update_remainder
        )

    def prepend_check_digits(account: Column) -> Column:
        check_digits = (
            left(number, lit(2)).cast("int")
            + mod97(substr(number, lit(3)))
            - mod97(account)
        )
        return concat(
            lpad((pmod(check_digits - 2, 97) + 2).cast("string"), 2, "0"), account
        )

    return _evaluate_once(
        _randomise_chars(substr(number, lit(3)), seed), prepend_check_digits
    )


def _generate_ipv4(address: Column, seed: Column, attempt: Column) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless repeated attempts collide."""

    def generate_octet(original: Column, position: Column) -> Column:
        width = when(attempt < 4 * ATTEMPTS_PER_LENGTH, length(original)).otherwise(0)
        return (
            lit([0, 0, 10, 100])[width]
            + _random_index(seed, position, lit([256, 10, 90, 156])[width])
        ).cast("string")

    return array_join(transform(split(address, r"\."), generate_octet), ".")


def _generate_given_name(
    name: Column, gender: Column, seed: Column, attempt: Column, key: str
) -> Column:
    """Generate a given name with the same script and gender.

    Names in ``GIVEN_NAMES`` are mapped by a keyed cyclic permutation, so they never collide.
    """
    successors = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.split(),
            key=lambda known_name: hmac.digest(
                key.encode(), known_name.encode(), "sha256"
            ),
        )
        successors.update(zip(cycle, cycle[1:] + cycle[:1]))
    next_in_cycle = try_element_at(
        map_from_arrays(lit(list(successors)), lit(list(successors.values()))), name
    )

    is_female = when(gender == "female", True).otherwise(
        reduce(
            Column.__or__,
            (
                name.isin(names.split())
                for (_, sex), names in GIVEN_NAMES.items()
                if sex == "female"
            ),
        )
    )
    names_by_script = {
        s: when(is_female, GIVEN_NAMES[s, "female"]).otherwise(GIVEN_NAMES[s, "male"])
        for s in ALPHABETS
    }

    # Single names are reserved for the permutation, so all other names get a hyphenated surrogate.
    def build_compound_name(names: Column) -> Column:
        parts = sequence(lit(0), (attempt / ATTEMPTS_PER_LENGTH).cast("int") + 1)
        return array_join(
            transform(
                parts, lambda part: names[_random_index(seed, part, size(names))]
            ),
            "-",
        )

    return coalesce(
        when(attempt == 0, next_in_cycle),
        _evaluate_once(
            split(_select_by_script(name, names_by_script), " "), build_compound_name
        ),
    )


def _generate_surname(name: Column, attempt: Column, key: str) -> Column:
    """Generate a pronounceable surname of similar length, preserving the suffix.

    The seed excludes the suffix so that variants of a family name share a surrogate stem.
    """
    stem = regexp_replace(name, SURNAME_ENDING, "")
    suffix = regexp_extract(name, SURNAME_ENDING, 0)
    # An odd length makes the stem end in a consonant.
    half_length = (greatest(length(stem), lit(4)) / 2).cast("int") + (
        attempt / ATTEMPTS_PER_LENGTH
    ).cast("int")

    def build_surname(seed: Column) -> Column:
        letters = transform(
            sequence(lit(0), 2 * half_length),
            lambda i: _random_char(_script_alphabet(name, i % 2 == 1), seed, i),
        )
        return concat(initcap(array_join(letters, "")), suffix)

    return _evaluate_once(_keyed_hash(key, lit(SURNAME), stem, attempt), build_surname)
