"""Company panel queries: the individual tables, in Danish and in English, and the jobs that save them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators.companies import deduplicate_updates, filter_by_update_year
from firmlake.operators.json_profile import flatten_inferred
from firmlake.operators.panel import (
    build_main_table,
    build_panel_table,
    union_histories,
    build_wide_table,
)
from firmlake.operators.translate import translate_to_english
from firmlake.plans.company_panel import (
    YEAR,
    backfill_panels,
    describe_panel,
    save_companies,
)
from firmlake.plans.english_panel import publish_in_english
from firmlake.plans.version_archive import VersionArchive
from firmlake.plans.yearly_panels import merge_yearly_panels
from firmlake.queries.defaults import UPDATE_YEAR
from firmlake.session import set_default_batch_size
from firmlake.sources.landing import read_table
from firmlake.storage.scratch import new_folder


def _read_company_hits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "company_hits")


def company_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save all hits as the 22 panel tables, and count each table's rows and companies."""
    return describe_panel(
        save_companies(_read_company_hits(spark, folder), new_folder(spark, "panel"))
    )


def company_panel_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Save one panel per year of last update, and count the rows and companies per year and table."""
    return describe_panel(
        backfill_panels(
            _read_company_hits(spark, folder), new_folder(spark, "yearly-panels")
        ),
        by=[YEAR],
    )


def company_years_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Save the yearly panels, merge them keeping each company's latest year, and return the row count summary."""
    output = new_folder(spark, "yearly-panels")
    backfill_panels(_read_company_hits(spark, folder), output)
    return merge_yearly_panels(spark, output, output).summary


def english_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save the panel, publish it in English, and return the codebook."""
    output = new_folder(spark, "panel")
    save_companies(_read_company_hits(spark, folder), output)
    return publish_in_english(spark, output, output).codebook


def panel_version_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Save the bitemporal history tables, and count the rows opened and closed by each version."""
    archive = VersionArchive(spark, new_folder(spark, "archive"))
    archive.build(
        _read_company_hits(spark, folder), read_table(spark, folder, "company_updates")
    )
    return archive.revisions()


def company_wide_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save all hits as one wide table, and return it."""
    return save_companies(
        _read_company_hits(spark, folder), new_folder(spark, "wide"), mode="wide"
    )["wide"]


def company_main(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per hit with every non-array field."""
    return build_main_table(_read_company_hits(spark, folder))


def company_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per hit with every declared field, serializing arrays as JSON strings."""
    return build_wide_table(_read_company_hits(spark, folder))


def company_wide_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per parseable update, with a schema inferred from all updates, including undeclared fields."""
    set_default_batch_size(spark)
    return flatten_inferred(
        deduplicate_updates(
            read_table(spark, folder, "company_updates").select("update_no", "hit")
        )
    )


def companies_updated_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main table for the hits last updated in 2024."""
    return build_main_table(
        filter_by_update_year(_read_company_hits(spark, folder), UPDATE_YEAR)
    )


def panel_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of official and secondary names."""
    return union_histories(_read_company_hits(spark, folder), ["navne", "binavne"])


def panel_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status history."""
    return build_panel_table(_read_company_hits(spark, folder), "virksomhedsstatus")


def panel_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of phone numbers, fax numbers, email addresses and websites, including confidential ones."""
    return union_histories(
        _read_company_hits(spark, folder),
        ["telefonNummer", "telefaxNummer", "elektroniskPost", "hjemmeside"],
    )


def panel_registration_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of each company's registration numbers in other registers."""
    return build_panel_table(_read_company_hits(spark, folder), "regNummer")


def panel_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of business and postal addresses, with their municipality."""
    return union_histories(
        _read_company_hits(spark, folder), ["beliggenhedsadresse", "postadresse"]
    )


def panel_industries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of the main industry and the three secondary industries."""
    return union_histories(
        _read_company_hits(spark, folder),
        ["hovedbranche", "bibranche1", "bibranche2", "bibranche3"],
    )


def panel_employment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the yearly, quarterly and monthly head counts, full-time equivalents and size bands."""
    table_names = [
        "aarsbeskaeftigelse",
        "kvartalsbeskaeftigelse",
        "maanedsbeskaeftigelse",
    ]
    return union_histories(_read_company_hits(spark, folder), table_names)


def panel_legal_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of legal forms."""
    return build_panel_table(_read_company_hits(spark, folder), "virksomhedsform")


def panel_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods in which each company existed."""
    return build_panel_table(_read_company_hits(spark, folder), "livsforloeb")


def panel_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Return owners, managers and auditors: one row per member attribute, or per organisation without members."""
    return build_panel_table(_read_company_hits(spark, folder), "deltagerRelation")


def panel_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return capital, purpose, accounting year and other attributes: one row per value."""
    return build_panel_table(_read_company_hits(spark, folder), "attributter")


def translate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Translate the main table to English."""
    return translate_to_english(build_main_table(_read_company_hits(spark, folder)))


def translate_status(spark: SparkSession, folder: str) -> DataFrame:
    """Translate the status history to English."""
    return translate_to_english(
        build_panel_table(_read_company_hits(spark, folder), "virksomhedsstatus")
    )


def translate_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Translate the main industry history to English."""
    return translate_to_english(
        build_panel_table(_read_company_hits(spark, folder), "hovedbranche")
    )


def translate_attribute_type(spark: SparkSession, folder: str) -> DataFrame:
    """Translate the company attributes to English, leaving their values unchanged."""
    return translate_to_english(
        build_panel_table(_read_company_hits(spark, folder), "attributter")
    )
