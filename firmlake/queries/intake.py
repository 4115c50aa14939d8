"""Data ingestion: downloads, raw JSON, and incremental updates to saved tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.concurrency import map_concurrently
from firmlake.functions import company
from firmlake.functions.nested import item_count
from firmlake.operators import filings, scrolls
from firmlake.operators.companies import deduplicate_updates
from firmlake.operators.counts import count_filled_values
from firmlake.operators.hits import company_schema, decode_hits, filing_schema
from firmlake.operators.json_profile import profile_value_types
from firmlake.operators.relational import union_all
from firmlake.operators.scrolls import HIT_ORDER
from firmlake.plans.current import CurrentCompanies, CurrentPanel
from firmlake.plans.download import download_companies, download_filings
from firmlake.plans.export import export_companies, export_filings
from firmlake.plans.ingest import IngestedUpdates
from firmlake.plans.naming import FILINGS
from firmlake.plans.refresh import describe_register, refresh_register
from firmlake.queries.defaults import COMPANY_EXPORT_YEAR, FILING_EXPORT_YEAR
from firmlake.session import set_default_batch_size
from firmlake.sources.landing import read_table
from firmlake.sources.reports import ReportArchive
from firmlake.sources.search_index import COMPANY_INDEX, FILING_INDEX
from firmlake.storage.parquet import table_path
from firmlake.storage.scratch import new_folder


def company_download_job(spark: SparkSession, folder: str) -> DataFrame:
    """Download the company index from its recorded responses, and return every hit read."""
    download = download_companies(
        spark, table_path(folder, "company_pages"), new_folder(spark, "download")
    )
    fields = ("cvrNummer", "sidstOpdateret")
    hits_df = decode_hits(download.hits_read(), company_schema(*fields))
    return hits_df.select(*HIT_ORDER, "_id", *map(company.field, fields), "complete")


def filing_download_job(spark: SparkSession, folder: str) -> DataFrame:
    """Download the filing index from its recorded responses, and return every hit read."""
    download = download_filings(
        spark, table_path(folder, "filing_pages"), new_folder(spark, "download")
    )
    return decode_hits(
        download.hits_read(), filing_schema("cvrNummer", "regnskab", "dokumenter")
    ).select(
        *HIT_ORDER,
        "_id",
        "_source.cvrNummer",
        "_source.regnskab.regnskabsperiode.slutDato",
        item_count("_source.dokumenter").alias("document_count"),
        "complete",
    )


def company_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Download and save the companies last updated in 2025, and report the completeness of each saved column."""
    endpoint = table_path(folder, "company_pages")
    output = new_folder(spark, "export")
    return count_filled_values(
        export_companies(spark, endpoint, output, year=COMPANY_EXPORT_YEAR).tables
    )


def filing_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Download and save the filings whose period starts or ends in 2020, and return them with their report URLs."""
    endpoint = table_path(folder, "filing_pages")
    output = new_folder(spark, "export")
    filings_df = export_filings(
        spark, endpoint, output, year=FILING_EXPORT_YEAR
    ).tables[FILINGS]
    url_columns = [
        "AARSRAPPORT_xml",
        "AARSRAPPORT_pdf",
        "AARSRAPPORT_html",
        "AARSRAPPORT_tiff",
        "HALVAARSRAPPORT_pdf",
    ]
    columns = (
        *(
            *HIT_ORDER,
            "_index",
            "_type",
            "_id",
            "_score",
            "cvrNummer",
            "sagsNummer",
            filings.PUBLISHED,
            "omgoerelse",
        ),
        *(filings.PERIOD_START, filings.PERIOD_END),
    )
    return filings.as_wide(filings_df).summary(columns, url_columns, "link_count")


def download_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the outcome and the page and hit counts of each recorded scroll of the company and filing indexes."""
    set_default_batch_size(spark)
    indexes = {"company": COMPANY_INDEX, "filing": FILING_INDEX}

    def audit_endpoint(endpoint: str) -> DataFrame:
        pages = scrolls.parse_pages(read_table(spark, folder, f"{endpoint}_pages"))
        audit = scrolls.audit_scrolls(pages, indexes[endpoint].attempts)
        return audit.with_distinct_ids().withColumn("endpoint", F.lit(endpoint))

    return union_all(map_concurrently(spark, indexes, audit_endpoint).values()).select(
        "endpoint",
        "scroll_no",
        "outcome",
        "pages_read",
        "hits_read",
        "distinct_ids",
        "reported_total",
    )


def register_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the recorded responses, and count each saved table's rows and companies."""
    tables = refresh_register(
        spark,
        company_endpoint=table_path(folder, "company_pages"),
        filing_endpoint=table_path(folder, "filing_pages"),
        reports=ReportArchive(read_table(spark, folder, "report_files")),
        output=new_folder(spark, "register"),
    )
    return describe_register(tables)


def company_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest or quarantine every update, and return the ingestion result for each."""
    ingested_updates = IngestedUpdates(spark, new_folder(spark, "ingest"))
    ingested_updates.ingest(read_table(spark, folder, "company_updates"))
    return ingested_updates.receipts()


def hit_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON paths and types in the company updates and filing hits, to compare with the declared schemas."""
    sources = {
        "company_updates": deduplicate_updates(
            read_table(spark, folder, "company_updates")
        ),
        "filing_hits": read_table(spark, folder, "filing_hits"),
    }
    return union_all(
        profile_value_types(raw_df).select(F.lit(name).alias("source"), "*")
        for name, raw_df in sources.items()
    )


def company_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Save the bulk download's current hits, upsert the updates, and return each company's record with its source."""
    current_companies = CurrentCompanies(spark, new_folder(spark, "current"))
    current_companies.load(read_table(spark, folder, "company_hits"))
    current_companies.merge(read_table(spark, folder, "company_updates"))
    latest_columns = [
        company.latest_view_field(name).alias(name)
        for name in ("name", "status", "municipality_code")
    ]
    return current_companies.companies().select(
        "cvrNummer", "action", "source_no", "updated_at", *latest_columns
    )


def panel_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Save the panel of the current hits, apply the updates, and return the change counts for each table."""
    panel = CurrentPanel(spark, new_folder(spark, "current"))
    panel.load(read_table(spark, folder, "company_hits"))
    panel.merge(read_table(spark, folder, "company_updates"))
    return panel.last_change()
