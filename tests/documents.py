"""Helpers for building small hand-written test inputs. All data is synthetic."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from firmlake.sources.landing import TABLE_SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named landing table's schema. Omitted fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))
    )


def make_spell(starts: str | None, ends: str | None = None, **fields) -> dict:
    return {**fields, "periode": {"gyldigFra": starts, "gyldigTil": ends}}


def company_hits(spark: SparkSession, *companies: dict) -> DataFrame:
    rows = [
        {"hit_no": hit_no, "_id": str(hit_no), "_source": {"Vrvirksomhed": fields}}
        for hit_no, fields in enumerate(companies)
    ]
    return table(spark, "company_hits", rows)


def make_filing(ends: str, url: str, starts: str | None = None, **fields) -> dict:
    report = {
        "dokumentType": "AARSRAPPORT",
        "dokumentMimeType": "application/xml",
        "dokumentUrl": url,
    }
    return {
        "regnskab": {"regnskabsperiode": {"startDato": starts, "slutDato": ends}},
        "dokumenter": [report],
        **fields,
    }


def filing_hits(spark: SparkSession, *filings: dict) -> DataFrame:
    rows = [
        {"hit_no": hit_no, "hit": json.dumps({"_id": f"f{hit_no}", "_source": source})}
        for hit_no, source in enumerate(filings)
    ]
    return table(spark, "filing_hits", rows)


def report(identifier: str, ends: str, /, **values: str) -> str:
    facts = "".join(
        f'<a:{tag} contextRef="c">{value}</a:{tag}>' for tag, value in values.items()
    )
    return (
        '<xbrl xmlns="http://www.xbrl.org/2003/instance" xmlns:a="urn:example:a"><context id="c">'
        f"<entity><identifier>{identifier}</identifier></entity><period><instant>{ends}</instant></period>"
        f"</context>{facts}</xbrl>"
    )


def report_files(spark: SparkSession, **contents: str | bytes) -> DataFrame:
    rows = [
        {"url": url, "http_status": 200, "content": content}
        for url, content in contents.items()
    ]
    return table(spark, "report_files", rows)


def make_df(spark: SparkSession, rows, *columns: str) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
    )
