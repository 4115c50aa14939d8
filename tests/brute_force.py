"""Pure-Python reference implementation that processes a landing folder row by row, independently of the library."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from functools import cached_property
from itertools import count
from typing import NamedTuple
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from firmlake.operators.panel import HISTORY_LISTS

XBRL_INSTANCE_NS = "http://www.xbrl.org/2003/instance"


def parse_date(text):
    try:
        return date.fromisoformat(re.match(r"\d{4}-\d\d-\d\d", text)[0])
    except (TypeError, ValueError):
        return None


def year(text):
    return parse_date(text) and parse_date(text).year


def instant(text):
    try:
        matched = re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", text
        )
        return datetime.fromisoformat(matched[0]).astimezone(UTC).replace(tzinfo=None)
    except (TypeError, ValueError):
        return None


def parse_number(text):
    return (
        float(text)
        if text and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text.strip(" \t\r\n"))
        else None
    )


def get(value, path, expected_type=object):
    """Return the value at a dotted path, or None if the path is missing or the value has an unexpected type."""
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, expected_type) else None


def items(value, path):
    return get(value, path, list) or []


def parse_json_object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def get_company_document(hit):
    return get(hit, "_source.Vrvirksomhed", dict) or {}


def get_company_number(hit):
    return get(get_company_document(hit), "cvrNummer", int)


def version(hit):
    return instant(get_company_document(hit).get("sidstOpdateret")) or datetime.min


def is_valid_on(item, as_of):
    valid_from = parse_date(get(item, "periode.gyldigFra"))
    valid_to = parse_date(get(item, "periode.gyldigTil"))
    return valid_from is not None and valid_from <= as_of <= (valid_to or date.max)


def get_valid_start_dates(spells):
    dated_spells = [
        (parse_date(get(spell, "periode.gyldigFra")), spell) for spell in spells
    ]
    return [
        start for start, spell in dated_spells if start and is_valid_on(spell, start)
    ]


def get_value_as_of(company, history_field, path, as_of):
    valid_items = [
        item for item in items(company, history_field) if is_valid_on(item, as_of)
    ]
    return (
        get(
            sorted(
                valid_items, key=lambda item: parse_date(item["periode"]["gyldigFra"])
            )[-1],
            path,
        )
        if valid_items
        else None
    )


def division(company, as_of):
    code = get_value_as_of(company, "hovedbranche", "branchekode", as_of)
    return "unknown" if code is None else code[:2]


def get_headcount_by_year(company):
    """Return the headcount from the most recently updated entry for each year."""
    entries = [entry for entry in items(company, "aarsbeskaeftigelse") if entry]
    oldest_first = sorted(
        entries, key=lambda entry: instant(entry["sidstOpdateret"]) or datetime.min
    )
    return {entry["aar"]: entry["antalAnsatte"] for entry in oldest_first}


def get_roles_as_of(company, as_of):
    """Return (participant, organisation type, attribute type, value) for each role valid on the given date."""
    return [
        (
            relation["deltager"],
            get(organisation, "hovedtype"),
            get(attribute, "type"),
            value["vaerdi"],
        )
        for relation in items(company, "deltagerRelation")
        if get(relation, "deltager.enhedsNummer") is not None
        for organisation in items(relation, "organisationer")
        for member in items(organisation, "medlemsData")
        for attribute in items(member, "attributter")
        for value in items(attribute, "vaerdier")
        if is_valid_on(value, as_of)
    ]


def count_panel_rows(hit) -> dict[str, int]:
    """Count the rows a hit produces in each panel table."""
    company = get_company_document(hit)
    row_counts = {"main": 1} | {
        name: len(items(company, name)) for name in HISTORY_LISTS
    }
    row_counts["attributter"] = sum(
        len(items(attribute, "vaerdier")) or 1
        for attribute in items(company, "attributter")
    )
    organisations = [
        org
        for relation in items(company, "deltagerRelation")
        for org in items(relation, "organisationer")
    ]
    member_lists = [items(org, "medlemsData") for org in organisations]
    row_counts["deltagerRelation"] = sum(
        sum(len(items(m, "attributter")) for m in members) if members else 1
        for members in member_lists
    )
    return row_counts


def count_panel_rows_and_keys(keyed_hits) -> list[tuple]:
    """Return (name, row count, distinct non-null key count) for each panel table, given (key, hit) pairs."""
    keyed_counts = [(key, count_panel_rows(hit)) for key, hit in keyed_hits]
    return [
        (
            name,
            sum(counts[name] for _, counts in keyed_counts),
            len({key for key, counts in keyed_counts if counts[name]} - {None}),
        )
        for name in count_panel_rows({})
    ]


def get_report_url(hit):
    urls = [
        entry.get("dokumentUrl", "")
        for entry in items(hit, "_source.dokumenter")
        if (get(entry, "dokumentType"), get(entry, "dokumentMimeType"))
        == ("AARSRAPPORT", "application/xml")
    ]
    return urls[-1] if urls else None


def report_link(hit):
    """Return a filing hit's (report year, annual report URL), or None if either is missing."""
    report_year = year(get(hit, "_source.regnskab.regnskabsperiode.slutDato"))
    url = get_report_url(hit)
    return (report_year, url) if report_year and url is not None else None


class Context(NamedTuple):
    identifier: str | None
    start_date: str | None
    end_date: str | None
    instant: str | None
    dimensions: str | None


class Fact(NamedTuple):
    tag: str
    value: str | None
    context_id: str
    unit_id: str
    decimals: str
    context: Context
    namespace: str


class Report(NamedTuple):
    contexts: dict[str, Context]
    facts: list[Fact]
    units: dict[str, str | None]


class ReadResult(NamedTuple):
    outcome: str
    pages: list[list]
    total: int | None


EMPTY_CONTEXT = Context(None, None, None, None, None)


def _find_children(node, name):
    return [
        child
        for child in node.childNodes
        if (child.namespaceURI, child.localName) == (XBRL_INSTANCE_NS, name)
    ]


def _text(node):
    text = ""
    for child in node.childNodes:
        if child.nodeType == child.ELEMENT_NODE:
            break
        text += (
            child.data
            if child.nodeType in (child.TEXT_NODE, child.CDATA_SECTION_NODE)
            else ""
        )
    return text


def _find_child_text(node, name, default):
    return next(map(_text, _find_children(node, name)), default)


def parse_report(file_row) -> Report | str:
    """Parse a ``report_files`` row into a Report, or return the failure reason."""
    if file_row["http_status"] not in range(200, 300):
        return "fetch_failed"
    if not file_row["content"]:
        return "empty"
    try:
        tree = minidom.parseString(file_row["content"])
    except (ExpatError, LookupError):
        return "malformed"

    contexts = {}
    for node in _find_children(tree.documentElement, "context"):
        entities, periods = _find_children(node, "entity"), _find_children(
            node, "period"
        )
        if not entities or not periods:
            return "bad_context"
        identifier = next(
            (
                _text(child) or None
                for child in _find_children(entities[0], "identifier")
            ),
            "",
        )
        dates = [
            _find_child_text(periods[0], name, "")
            for name in ("startDate", "endDate", "instant")
        ]
        members = node.getElementsByTagNameNS("*", "explicitMember")
        if node.hasAttribute("id"):
            dimensions = ";".join(
                f"{member.getAttribute('dimension')}={_text(member)}"
                for member in members
            )
            contexts[node.getAttribute("id")] = Context(identifier, *dates, dimensions)
    facts = [
        Fact(
            node.localName,
            _text(node) or None,
            *(
                node.getAttribute(name)
                for name in ("contextRef", "unitRef", "decimals")
            ),
            contexts.get(node.getAttribute("contextRef"), EMPTY_CONTEXT),
            node.namespaceURI,
        )
        for node in tree.getElementsByTagName("*")
        if node.hasAttribute("contextRef")
    ]
    units = {
        unit.getAttribute("id"): _find_child_text(unit, "measure", None)
        for unit in _find_children(tree.documentElement, "unit")
    }
    return Report(contexts, facts, units) if facts else "no_facts"


def replay_requests(requests, max_attempts) -> ReadResult:
    """Replay one scroll's requests in page order and return its outcome, pages and reported total."""
    pages, total = [], None
    for page_no in count():
        attempts = sorted(
            (r for r in requests if r["page_no"] == page_no),
            key=lambda r: r["request_no"],
        )
        if not attempts:
            return ReadResult("missing_page", pages, total)
        response = next(
            (
                r
                for r in attempts[: max_attempts if page_no else 1]
                if r["http_status"] is not None
            ),
            None,
        )
        if response is None or response["http_status"] != 200:
            return ReadResult(
                "no_answer" if response is None else "http_error", pages, total
            )
        body = parse_json_object(response["body"])
        if get(body, "_scroll_id") is None or get(body, "hits.hits", list) is None:
            return ReadResult("bad_body", pages, total)
        if page_no == 0:
            total = get(
                body,
                "hits.total.value" if get(body, "hits.total", dict) else "hits.total",
                int,
            )
        if not body["hits"]["hits"]:
            return ReadResult(
                (
                    "complete"
                    if total in (None, sum(map(len, pages)))
                    else "count_mismatch"
                ),
                pages,
                total,
            )
        pages.append(body["hits"]["hits"])


class Register:
    """The tables in a landing folder and the expected results derived from them."""

    def __init__(self, folder: str):
        self.folder = folder

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def hits(self):
        return self.table("company_hits")

    @cached_property
    def current_hits(self):
        oldest_first = sorted(self.hits, key=lambda hit: (version(hit), hit["hit_no"]))
        return {
            get_company_number(hit): hit
            for hit in oldest_first
            if get_company_number(hit) is not None
        }

    @cached_property
    def companies(self):
        return {
            key: get_company_document(hit) for key, hit in self.current_hits.items()
        }

    def _readable(self, table_name, key_column):
        decoded = {
            row[key_column]: parse_json_object(row["hit"])
            for row in self.table(table_name)
        }
        return {
            key: decoded[key] for key in sorted(decoded) if decoded[key] is not None
        }

    @cached_property
    def updates(self):
        return self._readable("company_updates", "update_no")

    @cached_property
    def filings(self):
        return self._readable("filing_hits", "hit_no")

    @cached_property
    def files(self):
        return {row["url"]: row for row in self.table("report_files")}

    @cached_property
    def parsed(self):
        return {url: parse_report(file_row) for url, file_row in self.files.items()}

    @cached_property
    def reports(self):
        return {
            url: report
            for url, report in self.parsed.items()
            if isinstance(report, Report)
        }

    def reads(self, endpoint):
        requests_by_scroll = defaultdict(list)
        for request in self.table(f"{endpoint}_pages"):
            requests_by_scroll[request["scroll_no"]].append(request)
        return {
            scroll_no: replay_requests(
                requests_by_scroll[scroll_no], 3 if endpoint == "company" else 1
            )
            for scroll_no in sorted(requests_by_scroll)
        }

    def downloaded(self, endpoint):
        complete_reads = [
            read for read in self.reads(endpoint).values() if read.outcome == "complete"
        ]
        return [hit for read in complete_reads for page in read.pages for hit in page]

    def candidates(self, filing_hits=None, years_back=0, with_dimensions=True):
        """Map each (year, identifier, tag) to its candidate (URL, value) pairs in order of precedence."""
        links = dict.fromkeys(
            filter(
                None,
                map(
                    report_link,
                    self.filings.values() if filing_hits is None else filing_hits,
                ),
            )
        )
        candidates_by_cell = defaultdict(list)
        for report_year, url in links:
            for fact in self.reports[url].facts if url in self.reports else ():
                context = fact.context
                target_year = report_year - years_back
                context_years = (year(context.end_date), year(context.instant))
                passes_dimension_filter = with_dimensions or not context.dimensions
                if (
                    passes_dimension_filter
                    and None not in (fact.value, context.identifier)
                    and target_year in context_years
                ):
                    candidates_by_cell[
                        target_year, context.identifier, fact.tag
                    ].append((url, fact.value))
        return candidates_by_cell

    @cached_property
    def cells(self):
        return [(*cell, values[0][1]) for cell, values in self.candidates().items()]

    @cached_property
    def totals(self):
        return {
            cell: values[0][1]
            for cell, values in self.candidates(with_dimensions=False).items()
        }

    @cached_property
    def current_filings(self):
        return {
            hit["_id"]: hit
            for hit in self.filings.values()
            if hit.get("_id") is not None
        }

    @cached_property
    def statements(self):
        """A tag-to-value mapping for each (identifier, year)."""
        statements = defaultdict(dict)
        for statement_year, identifier, tag, value in self.cells:
            statements[identifier, statement_year][tag] = value
        return dict(statements)

    @cached_property
    def figures(self):
        """``statements`` with values parsed as numbers. Missing or non-numeric tags map to None."""
        return {
            key: defaultdict(
                lambda: None,
                {tag: parse_number(value) for tag, value in values.items()},
            )
            for key, values in self.statements.items()
        }

    def amended_statements(self):
        """Yield (identifier, year, latest report URL, report count, latest report's values by tag) per statement."""
        publication_order = {}
        for hit_no, hit in self.filings.items():
            published_at = (
                instant(get(hit, "_source.offentliggoerelsesTidspunkt")) or datetime.min
            )
            publication_order.setdefault(report_link(hit), (published_at, hit_no))
        reports_by_statement = defaultdict(lambda: defaultdict(dict))
        for (report_year, identifier, tag), pairs in self.candidates().items():
            for url, value in pairs:
                reports_by_statement[identifier, report_year][url].setdefault(
                    tag, value
                )
        for (identifier, report_year), reports in reports_by_statement.items():
            _, url = max((publication_order[report_year, url], url) for url in reports)
            yield identifier, report_year, url, len(reports), reports[url]

    @cached_property
    def by_identifier(self):
        return {str(key): company for key, company in self.companies.items()}


def count_value_types(hits) -> list[tuple]:
    """Return (path, JSON type, value count, hit count) for each path and type found in the hits."""
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def walk(path, value):
        yield path, type_names.get(type(value), "number")
        if isinstance(value, dict):
            for key, member in value.items():
                yield from walk(f"{path}.{key}", member)
        elif isinstance(value, list):
            for item in value:
                yield from walk(f"{path}[]", item)

    counts_per_hit = [
        Counter(
            path_type for key, value in hit.items() for path_type in walk(key, value)
        )
        for hit in hits
    ]
    value_counts, hit_counts = Counter(), Counter()
    for counts in counts_per_hit:
        value_counts.update(counts)
        hit_counts.update(counts.keys())
    return [
        (*path_type, value_counts[path_type], hit_counts[path_type])
        for path_type in value_counts
    ]
