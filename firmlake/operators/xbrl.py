"""Extract contexts and facts from XBRL reports.

Spark's XML functions require tag names up front and fail on malformed files, so reports are parsed in a single Python
pass. Parsing runs in the tasks that read the files, so only the extracted data is shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from firmlake.functions.values import clean_tag, day, number
from firmlake.operators.joins import deduplicate_by_key
from firmlake.schemas import FLAG, INT, TEXT, struct_type

# Element names in the namespace of XBRL instance documents.
_INSTANCE_NS = "{http://www.xbrl.org/2003/instance}"
_CONTEXT = _INSTANCE_NS + "context"
_ENTITY = _INSTANCE_NS + "entity"
_IDENTIFIER = _INSTANCE_NS + "identifier"
_PERIOD = _INSTANCE_NS + "period"
_START_DATE = _INSTANCE_NS + "startDate"
_END_DATE = _INSTANCE_NS + "endDate"
_INSTANT = _INSTANCE_NS + "instant"
_UNIT = _INSTANCE_NS + "unit"
_MEASURE = _INSTANCE_NS + "measure"
# Local names of the elements that scope a context to a dimension member, such as a group or segment.
_DIMENSION_MEMBER_TAGS = ("explicitMember", "typedMember")

# Small output batches keep Python memory usage low and let the JVM run concurrently with the parser.
_REPORTS_PER_BATCH = 256
# Approximate size at which a task clears its set of seen URLs. Clearing it only lets extra duplicates through.
_MAX_SEEN_URLS = 200_000
_XML_ENCODING_PATTERN = re.compile(rb"<\?xml[^>]*?encoding\s*=\s*[\"']([\w.-]+)")

_FACT = struct_type(fact_pos=INT, tag=TEXT, value=TEXT)
_FACT_DETAILS = struct_type(
    qualified_name=TEXT, unitRef=TEXT, decimals=TEXT, measure=TEXT
)
_DECLARATION = struct_type(
    identifier=TEXT,
    start_date=TEXT,
    end_date=TEXT,
    instant=TEXT,
    dimensions=TEXT,
    has_dimensions=FLAG,
)


class _ParseOptions(NamedTuple):
    """Options that control what the parser extracts."""

    tags: frozenset[str] | None
    details: bool
    has_dimensions: bool


class _InvalidReportError(Exception):
    """Raised when a report is invalid. The message is the reject reason."""


def _parse_xml(content: bytes) -> ElementTree.Element:
    try:
        try:
            return ElementTree.fromstring(content)
        except ValueError:
            # The parser only supports UTF-8, UTF-16 and single-byte encodings, so decode any others in Python.
            encoding_match = _XML_ENCODING_PATTERN.match(content)
            if encoding_match is None:
                raise
            return ElementTree.fromstring(content.decode(encoding_match[1].decode()))
    except (ElementTree.ParseError, ValueError, LookupError):
        raise _InvalidReportError("malformed") from None


def _format_dimensions(context: ElementTree.Element) -> str:
    members = [
        element
        for element in context.iter()
        if element.tag.rpartition("}")[2] == "explicitMember"
    ]
    return ";".join(
        f"{member.get('dimension', '')}={member.text or ''}" for member in members
    )


def _parse_context_declaration(
    context: ElementTree.Element, options: _ParseOptions
) -> tuple:
    entity = context.find(_ENTITY)
    period = context.find(_PERIOD)
    if entity is None or period is None:
        raise _InvalidReportError("bad_context")
    identifier = entity.find(_IDENTIFIER)
    return (
        "" if identifier is None else identifier.text,
        period.findtext(_START_DATE, ""),
        period.findtext(_END_DATE, ""),
        period.findtext(_INSTANT, ""),
        _format_dimensions(context) if options.details else None,
        (
            any(
                node.tag.rpartition("}")[2] in _DIMENSION_MEMBER_TAGS
                for node in context.iter()
            )
            if options.has_dimensions
            else None
        ),
    )


def _parse_facts_by_context(content: bytes, options: _ParseOptions) -> list[tuple]:
    root = _parse_xml(content)
    tags = options.tags
    detailed = options.details
    declarations = {
        context.get("id"): _parse_context_declaration(context, options)
        for context in root.findall(_CONTEXT)
    }
    measures = (
        {unit.get("id"): unit.findtext(_MEASURE) for unit in root.findall(_UNIT)}
        if detailed
        else {}
    )

    facts = defaultdict(list)
    refs_with_value = set()
    position = 0
    for element in root.iter():
        ref = element.get("contextRef")
        if ref is None:
            continue
        tag = element.tag.rpartition("}")[2]
        value = element.text
        context_facts = facts[ref]
        if value is not None:
            refs_with_value.add(ref)
        if tags is None or tag in tags:
            fact = (position, tag, value)
            if detailed:
                unit = element.get("unitRef", "")
                fact += (
                    element.tag,
                    unit,
                    element.get("decimals", ""),
                    measures.get(unit),
                )
            context_facts.append(fact)
        position += 1
    if not position:
        raise _InvalidReportError("no_facts")
    refs = [ref for ref in declarations | facts if ref is not None]
    return [
        (
            ref,
            declarations.get(ref),
            ref in facts,
            ref in refs_with_value,
            facts.get(ref, ()),
        )
        for ref in refs
    ]


def _parse_batch(
    batch: pa.RecordBatch, options: _ParseOptions, contexts_type: pa.DataType
) -> pa.RecordBatch:
    contents = batch["content"].to_pylist()
    reasons = batch["reason"].to_pylist()
    contexts = [None] * len(batch)
    for i, content in enumerate(contents):
        if reasons[i] is None:
            try:
                contexts[i], contents[i] = (
                    _parse_facts_by_context(content, options),
                    None,
                )
            except _InvalidReportError as exc:
                reasons[i] = str(exc)
    parsed_columns = {
        "content": pa.array(contents, batch["content"].type),
        "reason": pa.array(reasons, batch["reason"].type),
        "contexts": pa.array(contexts, contexts_type),
    }
    return pa.record_batch(
        dict(zip(batch.column_names, batch.columns)) | parsed_columns
    )


def _deduplicate_batches_by_url(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    seen_urls = set()
    for batch in batches:
        if len(seen_urls) > _MAX_SEEN_URLS:
            seen_urls.clear()
        is_first = []
        for url in batch["url"].to_pylist():
            is_first.append(url not in seen_urls)
            seen_urls.add(url)
        yield batch if all(is_first) else batch.filter(pa.array(is_first))


def parse_reports(
    files_df: DataFrame,
    tags: Collection[str] | None = None,
    detailed: bool = False,
    mark_dimensions: bool = False,
) -> DataFrame:
    """Parse a DataFrame of ``url``, ``http_status`` and ``content``, adding ``reason`` and ``contexts`` columns.

    ``reason`` is null for a valid report. Otherwise it is 'fetch_failed', 'empty', 'malformed', 'bad_context' (a
    context is missing its entity or period) or 'no_facts'. ``content`` is retained only for rejected reports.

    ``contexts`` has one element per declared or referenced context ID: ``contextRef``, its last ``declaration`` (null
    if undeclared), ``has_facts``, ``has_value`` (whether any fact has a value) and ``facts``. Spark can't push a
    projection down into Python, so pass ``tags`` if only some are needed. Namespaces, units and dimensions are parsed
    only if ``detailed`` is set, and a declaration's ``has_dimensions`` is populated only if ``mark_dimensions`` is set.

    Each task deduplicates by URL before parsing, so even a file that makes up a third of the archive doesn't skew a
    downstream shuffle. ``get_valid_reports`` and ``get_rejected_reports`` drop the remaining duplicates.
    """
    fact_type = StructType(_FACT.fields + (_FACT_DETAILS.fields if detailed else []))
    element_type = struct_type(
        contextRef=TEXT,
        declaration=_DECLARATION,
        has_facts=FLAG,
        has_value=FLAG,
        facts=ArrayType(fact_type),
    )
    contexts_type = ArrayType(element_type)
    arrow_type = to_arrow_type(contexts_type)
    options = _ParseOptions(
        None if tags is None else frozenset(tags), detailed, mark_dimensions
    )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _deduplicate_batches_by_url(batches):
            for start in range(0, len(batch), _REPORTS_PER_BATCH):
                yield _parse_batch(
                    batch.slice(start, _REPORTS_PER_BATCH), options, arrow_type
                )

    is_http_success = F.col("http_status").between(200, 299).eqNullSafe(True)
    is_empty = F.coalesce(F.length("content"), F.lit(0)) == 0
    flagged_df = files_df.withColumn(
        "reason", F.when(~is_http_success, "fetch_failed").when(is_empty, "empty")
    )
    return flagged_df.mapInArrow(
        parse_partition,
        struct_type(
            **{f.name: f.dataType for f in flagged_df.schema}, contexts=contexts_type
        ),
    )


def get_valid_reports(parsed_df: DataFrame) -> DataFrame:
    """Return the ``url`` and ``contexts`` of valid reports, deduplicated by URL."""
    return (
        parsed_df.where("reason IS NULL")
        .select("url", "contexts")
        .dropDuplicates(["url"])
    )


def with_reject_reason(urls_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Add the parser's reject ``reason`` for each ``url``, or 'missing' if the URL has no file."""
    reasons_df = parsed_df.selectExpr("url", "reason", "true AS has_file").distinct()
    return urls_df.join(reasons_df, "url", "left").selectExpr(
        *urls_df.columns, "if(has_file, reason, 'missing') AS reason"
    )


def read_reports(
    files_df: DataFrame,
    tags: Collection[str] | None = None,
    mark_dimensions: bool = False,
) -> DataFrame:
    """Parse the files and return the valid reports. Full reports are large, so they are deduplicated before parsing."""
    files_df = files_df.select("url", "http_status", "content")
    if tags is not None:
        return get_valid_reports(
            parse_reports(files_df, tags, mark_dimensions=mark_dimensions)
        )
    parsed_df = parse_reports(
        deduplicate_by_key(files_df, ["url"]), mark_dimensions=mark_dimensions
    )
    return parsed_df.where("reason IS NULL").select("url", "contexts")


def get_rejected_reports(files_df: DataFrame) -> DataFrame:
    """Return the rejected files with their ``reason`` and ``byte_count``, deduplicated by URL."""
    rejected_df = (
        parse_reports(files_df, tags=())
        .where("reason IS NOT NULL")
        .drop("contexts")
        .dropDuplicates(["url"])
    )
    return rejected_df.selectExpr("*", "bigint(nvl(length(content), 0)) AS byte_count")


def _extract_contexts(
    files_df: DataFrame, tags: Collection[str] | None = None, detailed: bool = False
) -> DataFrame:
    """Extract the contexts of valid reports. Only files with duplicate URLs are shuffled; facts never are."""
    deduplicated_df = deduplicate_by_key(
        files_df.select("url", "http_status", "content"), ["url"]
    )
    return (
        parse_reports(deduplicated_df, tags, detailed)
        .select("url", F.inline("contexts"))
        .select("*", "declaration.*")
    )


def contexts(files_df: DataFrame) -> DataFrame:
    """Return the entity and period of every declared context as strings."""
    declared_df = _extract_contexts(files_df, tags=()).where("declaration IS NOT NULL")
    return declared_df.select(
        "url", "contextRef", "identifier", "start_date", "end_date", "instant"
    )


def _extract_detailed_facts(files_df: DataFrame) -> DataFrame:
    return _extract_contexts(files_df, detailed=True).select("*", F.inline("facts"))


def extract_long_facts(files_df: DataFrame) -> DataFrame:
    """Return one row per fact, numbered in document order. Context columns are null if the context is undeclared."""
    return _extract_detailed_facts(files_df).select(
        *("url", "fact_pos", "tag", "value", "contextRef", "unitRef", "decimals"),
        *("identifier", "start_date", "end_date", "instant"),
    )


def extract_numeric_facts(files_df: DataFrame) -> DataFrame:
    """Return the facts that have a unit, parsed as numbers. Rows with empty ``dimensions`` are company totals."""
    numeric_facts_df = _extract_detailed_facts(files_df).where(
        "unitRef != '' AND declaration IS NOT NULL"
    )
    return numeric_facts_df.select(
        "url",
        "fact_pos",
        "tag",
        number("value").alias("amount"),
        F.coalesce(day("end_date"), day("instant")).alias("period_end"),
        F.substring_index("measure", ":", -1).alias("unit"),
        "dimensions",
    )


def count_facts_by_qualified_name(files_df: DataFrame) -> DataFrame:
    """Count ``facts`` per ``qualified_name`` and add its normalized ``tag``.

    Names that normalize to the same tag are merged in statements.
    """
    counts_df = (
        _extract_detailed_facts(files_df)
        .groupBy("qualified_name")
        .agg(F.count("*").alias("facts"))
    )
    return counts_df.select(
        "qualified_name", clean_tag("qualified_name").alias("tag"), "facts"
    )
