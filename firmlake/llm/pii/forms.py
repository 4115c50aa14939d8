"""Generate format-preserving surrogates for PII entities, derived from a secret key."""

from __future__ import annotations

import hmac
import re
import string
import unicodedata
from random import Random

from firmlake.llm.pii.checksums import iban_check_digits, luhn_check_digit
from firmlake.llm.pii.detection import (
    CARD,
    EMAIL,
    HEX_ADDRESS,
    IBAN,
    IPV4,
    SEPARATORS_BY_KIND,
    NATIONAL_ID,
    PHONE,
    SECRET,
    STREET_ADDRESS,
)
from firmlake.llm.pii.names import (
    FAMILY,
    FEMALE,
    GENDERED_ENDINGS,
    GIVEN,
    SYNTHETIC_NAME_ENDINGS,
    KNOWN_NAMES,
    MALE,
    TRAILING_STREET_TYPES,
    LEADING_STREET_TYPES,
    STREET_ENDINGS,
)

# Short formats can run out of unused values. After this many collisions, the surrogate is allowed to grow longer.
STRICT_ATTEMPTS = 5

# (vowels, consonants) by script, used to keep synthetic words pronounceable.
_LETTERS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvz"),
    "CYRILLIC": ("аеиоуя", "бвгджзклмнпрстфхчш"),
    "GREEK": ("αεηιουω", "βγδζθκλμνξπρτφχ"),
}
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_STREET_WORD = re.compile(
    rf"(\b(?:{'|'.join(TRAILING_STREET_TYPES + LEADING_STREET_TYPES).lower()})|{'|'.join(STREET_ENDINGS)})\b"
)


def _get_script(letter: str) -> str:
    return unicodedata.name(letter, "UNNAMED").split()[0]


def _get_substitute_chars(char: str) -> str:
    """Return replacement characters with the same script, case and character class as ``char``."""
    if not char.isalnum():
        return char
    script = _get_script(char)
    if script in _LETTERS:
        vowels, consonants = _LETTERS[script]
        letters = (
            vowels
            if unicodedata.normalize("NFD", char)[0].lower() in vowels
            else consonants
        )
        return letters.upper() if char.isupper() else letters
    block_start = ord(char) & ~0x7F
    block_chars = (
        chr(code_point) for code_point in range(block_start, block_start + 0x80)
    )
    category = unicodedata.category(char)
    return "".join(
        other
        for other in block_chars
        if unicodedata.category(other) == category and _get_script(other) == script
    )


def _randomize_chars(text: str, random: Random, extra: int = 0) -> str:
    """Randomize letters and digits, preserving their pattern, and append ``extra`` random digits."""
    alphabets = (
        string.digits if char in string.digits else _get_substitute_chars(char)
        for char in text + "0" * extra
    )
    return "".join(map(random.choice, alphabets))


def _generate_code(value: str, random: Random, extra: int) -> str:
    is_hex = all(char in string.hexdigits for char in value if char.isalnum())
    letter_classes = (
        ("abcdef", "ABCDEF")
        if is_hex
        else (string.ascii_lowercase, string.ascii_uppercase)
    )
    alphabets = {
        char: alphabet
        for alphabet in (*letter_classes, string.digits)
        for char in alphabet
    }
    return "".join(
        random.choice(alphabets.get(char) or _get_substitute_chars(char))
        for char in value + "0" * extra
    )


def _generate_email(value: str, random: Random, extra: int) -> str:
    local_part, _, domain = value.rpartition("@")
    domain_name, _, tld = domain.rpartition(".")
    return f"{_randomize_chars(local_part, random, extra)}@{_randomize_chars(domain_name, random)}.{tld}"


def _generate_phone(value: str, random: Random, extra: int) -> str:
    if value.startswith("+"):
        return value[:3] + _randomize_chars(value[3:], random, extra)
    if value.startswith("0"):
        return value[:2] + _randomize_chars(value[2:], random, extra)
    return f"{random.randint(200, 999)}{random.randint(200, 999)}{_randomize_chars(value[6:], random, extra)}"


def _generate_street_address(value: str, random: Random, extra: int) -> str:
    """Randomize the street name and house number, preserving the street type."""
    prefix, street_type, suffix = _STREET_WORD.split(value, maxsplit=1)
    address = (
        _randomize_chars(prefix, random)
        + street_type
        + _randomize_chars(suffix, random, extra)
    )
    return re.sub(r"\b0", random.choice("123456789"), address)


def _generate_card_number(value: str, random: Random, extra: int) -> str:
    digits = value[0] + _randomize_chars(value[1:-1], random, extra)
    return digits + luhn_check_digit(digits)


def _generate_iban(value: str, random: Random, extra: int) -> str:
    account = _randomize_chars(value[4:], random, extra)
    return value[:2] + iban_check_digits(value[:2], account) + account


def _generate_national_id(value: str, random: Random, extra: int) -> str:
    """Generate a US SSN or a Danish CPR number. A CPR number starts with a date, and its last digit is odd for men."""
    if value.count("-") == 2:
        return f"{random.randint(1, 665):03}-{random.randint(1, 99):02}-{_randomize_chars(value[-4:], random, extra)}"
    day_and_month = f"{random.randint(1, 28):02}{random.randint(1, 12):02}"
    return f"{day_and_month}{_randomize_chars(value[4:-1], random, extra)}{random.randrange(int(value[-1]) % 2, 10, 2)}"


def _generate_ipv4(value: str, random: Random, extra: int) -> str:
    """Generate an IPv4 address, preserving octet widths unless ``extra`` is nonzero.

    Octets can exceed 255 only after repeated collisions, when nearly all addresses are taken.
    """
    fallback_range = range(256 << extra // STRICT_ATTEMPTS)
    return ".".join(
        str(random.choice(fallback_range if extra else _OCTETS[len(octet)]))
        for octet in value.split(".")
    )


def _generate_name(kind: str, value: str, random: Random, extra: int) -> str:
    script = _get_script(value[0])
    if kind == FAMILY:
        ending = next(
            (ending for ending in GENDERED_ENDINGS if value[2:].endswith(ending)), ""
        )
    else:
        ending = SYNTHETIC_NAME_ENDINGS.get(script, {}).get(kind, "")
    vowels, consonants = _LETTERS.get(script) or (_get_substitute_chars(value[-1]),) * 2
    # Alternate vowels and consonants so that the stem ends in a consonant.
    pattern = [
        vowels if i % 2 else consonants
        for i in reversed(range(max(len(value) - len(ending), 3) + extra))
    ]
    while (name := "".join(map(random.choice, pattern)) + ending) in KNOWN_NAMES:
        continue
    return name


def _permute_known_name(value: str, key: bytes) -> str:
    """Map a known name one-to-one to another of the same gender and script, using a keyed cyclic permutation."""
    shuffled_names = sorted(
        KNOWN_NAMES[value][1],
        key=lambda name: hmac.digest(key, name.encode(), "sha256"),
    )
    return shuffled_names[shuffled_names.index(value) - 1]


_SURROGATE_GENERATORS = {
    EMAIL: _generate_email,
    PHONE: _generate_phone,
    CARD: _generate_card_number,
    IBAN: _generate_iban,
    NATIONAL_ID: _generate_national_id,
    IPV4: _generate_ipv4,
    HEX_ADDRESS: _generate_code,
    STREET_ADDRESS: _generate_street_address,
    SECRET: _generate_code,
}


def entity_id(key: bytes, kind: str, value: str) -> str:
    """Return an HMAC-based entity ID that reveals nothing without the key."""
    return hmac.digest(key, f"id\0{kind}\0{value}".encode(), "sha256")[:16].hex()


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate the entity's surrogate for the given attempt, in the same normalized form as ``value``."""
    if value in KNOWN_NAMES and kind not in _SURROGATE_GENERATORS:
        return _permute_known_name(value, key)
    random = Random(hmac.digest(key, f"{attempt}\0{kind}\0{value}".encode(), "sha256"))
    extra = max(0, attempt + 1 - STRICT_ATTEMPTS)
    if kind in (FEMALE, MALE, GIVEN, FAMILY):
        return _generate_name(kind, value, random, extra)
    return _SURROGATE_GENERATORS[kind](value, random, extra)


def format_surrogate(kind: str, surrogate: str, original: str) -> str:
    """Apply the original mention's separators and letter case to the surrogate."""
    if kind == SECRET:
        return surrogate
    if kind not in _SURROGATE_GENERATORS:
        return surrogate.upper() if original.isupper() else surrogate.title()
    remaining = iter(surrogate)
    chars = [
        char if char in SEPARATORS_BY_KIND.get(kind, "") else next(remaining, "")
        for char in original
    ]
    return "".join(
        new.upper() if old.isupper() else new for new, old in zip(chars, original)
    ) + "".join(remaining)
