"""Individual history tables that ``queries.panel`` only returns in a union with related tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators.panel import build_panel_table
from firmlake.sources.landing import read_table


def _read_panel_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return build_panel_table(read_table(spark, folder, "company_hits"), name)


def panel_secondary_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of secondary names."""
    return _read_panel_table(spark, folder, "binavne")


def panel_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of phone numbers."""
    return _read_panel_table(spark, folder, "telefonNummer")


def panel_faxes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of fax numbers."""
    return _read_panel_table(spark, folder, "telefaxNummer")


def panel_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of email addresses."""
    return _read_panel_table(spark, folder, "elektroniskPost")


def panel_websites(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of websites."""
    return _read_panel_table(spark, folder, "hjemmeside")


def panel_business_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of business addresses."""
    return _read_panel_table(spark, folder, "beliggenhedsadresse")


def panel_postal_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of postal addresses."""
    return _read_panel_table(spark, folder, "postadresse")


def panel_main_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of the main industry."""
    return _read_panel_table(spark, folder, "hovedbranche")


def panel_secondary_industry1(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of the first secondary industry."""
    return _read_panel_table(spark, folder, "bibranche1")


def panel_secondary_industry2(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of the second secondary industry."""
    return _read_panel_table(spark, folder, "bibranche2")


def panel_secondary_industry3(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of the third secondary industry."""
    return _read_panel_table(spark, folder, "bibranche3")


def panel_annual_employment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the yearly employment series."""
    return _read_panel_table(spark, folder, "aarsbeskaeftigelse")


def panel_quarterly_employment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarterly employment series."""
    return _read_panel_table(spark, folder, "kvartalsbeskaeftigelse")


def panel_monthly_employment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly employment series."""
    return _read_panel_table(spark, folder, "maanedsbeskaeftigelse")
