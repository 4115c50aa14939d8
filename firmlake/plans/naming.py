"""Output table names."""

from __future__ import annotations

COMPANIES = "virksomhed"
FILINGS = "financial_statements"
STATEMENTS = "companies_all_tags"
TOTALS = "company_totals"

FORMATS = ("parquet", "json")


def with_year_suffix(base: str, year: int | None) -> str:
    """Return the table name for ``year``, or the all-years name ``base`` if ``year`` is None."""
    return base if year is None else f"{base}_{year}"


def validate_choice(option_name: str, value: str, choices: tuple[str, ...]) -> None:
    """Fail fast with ``ValueError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ValueError(
            f"Unknown {option_name} {value!r}; choose {' or '.join(choices)}."
        )
