"""Compute and validate check digits for payment card numbers and IBANs."""

from __future__ import annotations


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to a partial card number."""
    total = sum(
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return str(-total % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits that follow an IBAN's country code."""
    number = "".join(str(int(character, 36)) for character in f"{account}{country}00")
    return f"{98 - int(number) % 97:02}"


def is_card_number(digits: str) -> bool:
    """Return whether ``digits`` meets the minimum card number length and passes the Luhn check."""
    return len(digits) >= 13 and luhn_check_digit(digits[:-1]) == digits[-1]


def is_iban(value: str) -> bool:
    """Return whether ``value`` meets the minimum IBAN length and has valid check digits."""
    return len(value) >= 15 and iban_check_digits(value[:2], value[4:]) == value[2:4]
