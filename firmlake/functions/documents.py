"""Column expressions for a filing's documents. Each is a map, in which a missing key differs from a null value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.nested import last_item, lookup

# MIME types that get a URL column, mapped to the suffix used in the column name.
FORMATS = {
    "application/xhtml+xml": "html",
    "application/pdf": "pdf",
    "application/xml": "xml",
    "image/tiff": "tiff",
}
UNKNOWN_FORMAT = "unknown"
UNKNOWN_TYPE = "UNKNOWN"
ANNUAL_REPORT = "AARSRAPPORT"


def _get_or_default(document: Column, key: str, default: str) -> Column:
    return F.when(F.map_contains_key(document, key), document[key]).otherwise(default)


def document_format(document: Column) -> Column:
    """Return the short name of the document's MIME type, or 'unknown' if it is missing or unsupported."""
    return F.coalesce(
        lookup(FORMATS, document["dokumentMimeType"]), F.lit(UNKNOWN_FORMAT)
    )


def document_type(document: Column) -> Column:
    """Return the document type: 'UNKNOWN' if the key is missing, null if its value is null or empty."""
    raw_type = _get_or_default(document, "dokumentType", UNKNOWN_TYPE)
    return F.when(raw_type != "", raw_type)


def document_key(doc_type: Column, doc_format: Column) -> Column:
    """Build the URL column name, ``{type}_{format}``. Return null if the type is null or the format is unknown."""
    return F.when(
        doc_format != UNKNOWN_FORMAT, F.concat(doc_type, F.lit("_"), doc_format)
    )


def links(documents: Column | str) -> Column:
    """Return documents that have a key as structs of ``document_type``, ``format``, ``url`` and ``document_key``."""
    link_structs = F.transform(
        documents,
        lambda document: F.struct(
            document_type(document).alias("document_type"),
            document_format(document).alias("format"),
            _get_or_default(document, "dokumentUrl", "").alias("url"),
        ),
    )
    keyed_links = F.transform(
        link_structs,
        lambda link: link.withField(
            "document_key", document_key(link["document_type"], link["format"])
        ),
    )
    return F.filter(keyed_links, lambda link: link["document_key"].isNotNull())


def url_by_key(all_links: Column) -> Column:
    """Map each document key to its URL. For duplicate keys, keep the last document, even if its URL is null."""
    keys = F.array_distinct(all_links["document_key"])
    urls = F.transform(
        keys,
        lambda key: last_item(all_links, lambda link: link["document_key"] == key)[
            "url"
        ],
    )
    return F.map_from_arrays(keys, urls)


def annual_report_url(documents: Column | str) -> Column:
    """Return the XML annual report's URL, as ``url_by_key`` would, without building the full map."""
    reports = F.filter(
        documents,
        lambda document: (document["dokumentType"] == ANNUAL_REPORT)
        & (document_format(document) == "xml"),
    )
    return last_item(
        F.transform(
            reports, lambda document: _get_or_default(document, "dokumentUrl", "")
        )
    )
