"""Individual job steps exposed as queries for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions import company, documents, nested, values
from firmlake.operators import filings, flatten, panel, scrolls, statements, xbrl
from firmlake.operators.companies import deduplicate_updates
from firmlake.operators.hits import decode_hits, filing_schema, decode_readable_hits
from firmlake.operators.supplies import LinkedReportValues
from firmlake.plans import company_panel, filing_index
from firmlake.plans.statements import save_years, union_years
from firmlake.queries.defaults import REPORT_YEAR, STATEMENT_YEARS
from firmlake.schemas import COMPANY_HIT, FILING_HIT
from firmlake.session import set_default_batch_size
from firmlake.sources.landing import read_table
from firmlake.sources.reports import ReportArchive
from firmlake.sources.search_index import COMPANY_INDEX, FILING_INDEX
from firmlake.storage.scratch import new_folder, stage


def _read_filing_hits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "filing_hits")


def _read_company_updates(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicate_updates(read_table(spark, folder, "company_updates"))


def _read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_files")


def _read_report_links(spark: SparkSession, folder: str) -> DataFrame:
    return filings.deduplicate_report_links(
        filings.extract_annual_reports(_read_filing_hits(spark, folder))
    )


def _read_filing_documents(spark: SparkSession, folder: str) -> DataFrame:
    hits_df = decode_readable_hits(
        _read_filing_hits(spark, folder), filing_schema("dokumenter")
    )
    return hits_df.select(
        "hit_no", F.posexplode("_source.dokumenter").alias("document_pos", "document")
    )


def scan_hits_json(spark: SparkSession, folder: str) -> DataFrame:
    """Decode parseable company updates with the declared schema and return them as main table rows."""
    return panel.build_main_table(
        decode_readable_hits(_read_company_updates(spark, folder), COMPANY_HIT),
        carry=["update_no"],
    )


def scan_company_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return hits from completed scrolls of the company index as main table rows."""
    set_default_batch_size(spark)
    pages_df = stage(scrolls.parse_pages(read_table(spark, folder, "company_pages")))
    hits_df = scrolls.audit_scrolls(pages_df, COMPANY_INDEX.attempts).hits()
    return panel.build_main_table(
        decode_hits(hits_df.filter("complete"), COMPANY_HIT), carry=scrolls.HIT_ORDER
    )


def scan_filing_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return flattened hits from completed scrolls of the filing index, excluding their documents."""
    set_default_batch_size(spark)
    pages_df = stage(scrolls.parse_pages(read_table(spark, folder, "filing_pages")))
    hits_df = scrolls.audit_scrolls(pages_df, FILING_INDEX.attempts).hits()
    decoded_df = decode_hits(hits_df.filter("complete"), FILING_HIT)
    return flatten.flatten_structs(
        flatten.unwrap_hits(decoded_df, scrolls.HIT_ORDER), lists="drop"
    )


def scan_filings_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Save the yearly filing tables and read them back as one DataFrame with a merged schema."""
    output_dir = new_folder(spark, "yearly-filings")
    filing_index.backfill_filings(_read_filing_hits(spark, folder), output_dir)
    return filing_index.read_filing_years(spark, output_dir)


def write_panel_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Save a panel directly from the raw JSON updates and return row and company counts per table."""
    tables = company_panel.save_companies(
        _read_company_updates(spark, folder), new_folder(spark, "panel")
    )
    return company_panel.describe_panel(tables)


def write_table_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the flattened filing table, inferring a column for every field in the hits."""
    return filing_index.save_filings(
        _read_filing_hits(spark, folder), new_folder(spark, "filings"), infer=True
    )


def write_raw_json(spark: SparkSession, folder: str) -> DataFrame:
    """Save parseable filing hits as raw JSON and return the saved lines."""
    return filing_index.save_filings(
        _read_filing_hits(spark, folder),
        new_folder(spark, "filings"),
        file_format="json",
    )


def unwrap_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each filing's top-level scalar fields alongside its envelope fields."""
    hits_df = flatten.unwrap_hits(
        decode_readable_hits(_read_filing_hits(spark, folder), FILING_HIT), ["hit_no"]
    )
    return hits_df.drop("regnskab", "dokumenter")


def flatten_structs(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each company hit's latest view (``virksomhedMetadata``) into one column per leaf field."""
    hits_df = read_table(spark, folder, "company_hits")
    return flatten.flatten_structs(
        hits_df.select("hit_no", f"{company.DOCUMENT}.virksomhedMetadata.*")
    )


def explode_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build a custom history table of phone numbers and their confidentiality flags."""
    hits_df = read_table(spark, folder, "company_hits")
    return panel.build_custom_history(
        hits_df, "telefonNummer", ["kontaktoplysning", "hemmelig"]
    )


def first_element(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first listed name of each company hit."""
    first_name = nested.first_item(company.field("navne.navn")).alias("navn")
    return read_table(spark, folder, "company_hits").select("hit_no", first_name)


def array_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each company hit's names to JSON, as stored in the wide table."""
    names_json = nested.array_to_json(company.field("navne")).alias("navne")
    return read_table(spark, folder, "company_hits").select("hit_no", names_json)


def filings_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flattened filing table with all its URL columns."""
    hits_df = decode_readable_hits(_read_filing_hits(spark, folder), FILING_HIT)
    return filings.with_url_columns(stage(filings.with_link_map(hits_df)))


def filing_document_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return only the URL columns of the flattened filing table."""
    hits_df = decode_readable_hits(
        _read_filing_hits(spark, folder), filing_schema("dokumenter")
    )
    return filings.with_url_columns(stage(filings.with_link_map(hits_df)))


def filings_touching_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return filing hits whose accounting period starts or ends in 2023."""
    hits_df = filings.filter_by_period_year(
        decode_readable_hits(
            _read_filing_hits(spark, folder), filing_schema("regnskab")
        ),
        REPORT_YEAR,
    )
    return hits_df.select("hit_no", "_id", "_source.regnskab.regnskabsperiode.*")


def document_format(spark: SparkSession, folder: str) -> DataFrame:
    """Return the short format name of each filing document, including 'unknown'."""
    short_format = documents.document_format(F.col("document")).alias("format")
    return _read_filing_documents(spark, folder).select(
        "hit_no", "document_pos", short_format
    )


def document_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target URL column of each filing document, or null if the document is skipped."""
    document = F.col("document")
    key = documents.document_key(
        documents.document_type(document), documents.document_format(document)
    )
    return _read_filing_documents(spark, folder).select(
        "hit_no", "document_pos", key.alias("document_key")
    )


def lenient_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return each filing hit's period end year, or null if the date is missing or malformed."""
    filings_df = filings.extract_report_columns(_read_filing_hits(spark, folder))
    return filings_df.select(
        "hit_no", values.lenient_year(filings.PERIOD_END).alias("report_year")
    )


def strict_year(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the period end year strictly, flagging malformed dates that would fail a strict run as ``refused``."""
    is_malformed = values.is_malformed_date(filings.PERIOD_END)
    year = F.when(~is_malformed, values.strict_year(filings.PERIOD_END))
    filings_df = filings.extract_report_columns(_read_filing_hits(spark, folder))
    return filings_df.select(
        "hit_no", year.alias("report_year"), is_malformed.alias("refused")
    )


def annual_reports_for_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return filing hits that link to an XML annual report for 2023."""
    reports_df = filings.select_annual_reports(
        filings.extract_report_columns(_read_filing_hits(spark, folder)), [REPORT_YEAR]
    )
    return reports_df.select("hit_no", "url")


def distinct_report_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct URLs per report year, with the ``hit_no`` of the first hit linking to each as its ``rank``."""
    return _read_report_links(spark, folder)


def fetch_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status and size of the archived responses for the linked annual report URLs."""
    responses_df = ReportArchive(read_table(spark, folder, "report_files")).answers(
        _read_report_links(spark, folder)
    )
    return responses_df.selectExpr(
        "url", "http_status", "bigint(length(content)) AS byte_count"
    ).distinct()


def attach_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the successfully fetched URLs per report year, with each file's checksum."""
    responses_df = ReportArchive(
        read_table(spark, folder, "report_files")
    ).with_answers(stage(_read_report_links(spark, folder)))
    fetched_df = responses_df.filter(
        "http_status BETWEEN 200 AND 299 AND length(content) > 0"
    )
    return fetched_df.selectExpr(
        "url", "report_year", "rank", "sha2(content, 256) AS sha256"
    )


def drop_bad_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URLs of the valid reports."""
    return xbrl.read_reports(_read_report_files(spark, folder), tags=()).select("url")


def xbrl_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all facts from the valid reports, without their context columns."""
    return xbrl.extract_long_facts(_read_report_files(spark, folder)).drop(
        "identifier", "start_date", "end_date", "instant"
    )


def clean_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Return each namespace-qualified fact name with its normalized tag."""
    return xbrl.count_facts_by_qualified_name(_read_report_files(spark, folder))


def facts_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candidates for statement cells: facts that have a value and are dated in their report year."""
    contexts_df = statements.own_year_contexts(
        _read_report_links(spark, folder),
        xbrl.read_reports(_read_report_files(spark, folder)),
    )
    return statements.explode_facts_with_values(contexts_df).select(
        "Year", "identifier", "url", "fact_pos", "tag", "value"
    )


def first_fact_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the statements for all report years in long format."""
    return statements.build_statement_cells(
        _read_report_links(spark, folder),
        xbrl.read_reports(_read_report_files(spark, folder)),
    )


def statements_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return the statements for all report years, pivoted to one column per tag."""
    return statements.pivot_tags(
        LinkedReportValues(
            stage(_read_report_links(spark, folder)), _read_report_files(spark, folder)
        ).statements()
    )


def union_fact_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Save the statement tables for 2017 to 2024, each with its own tag columns, and return their union."""
    output_dir = new_folder(spark, "statements")
    filings_df = filings.extract_report_columns(_read_filing_hits(spark, folder))
    run_report = save_years(
        filings_df,
        ReportArchive(_read_report_files(spark, folder)),
        output_dir,
        STATEMENT_YEARS[0],
        STATEMENT_YEARS[-1],
    )
    return union_years(run_report.tables(spark))
