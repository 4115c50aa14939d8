"""A small landing dataset with ties, gaps, invalid values and corrupt files. All data is synthetic.

Values are sampled from small pools so that key collisions and boundary cases occur frequently.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from firmlake.sources.landing import TABLE_SCHEMAS

COMPANY_NUMBERS = list(range(101, 141))
DATES = [
    f"{year}-{day}"
    for year in range(2014, 2026)
    for day in ("01-01", "06-30", "07-01", "12-31")
]
EDGE_CASE_DATES = [
    None,
    "",
    "ukendt",
    "2020",
    "2020-02-30",
    "0000-01-01",
    "01-07-2019",
    "2019-1-1",
    "9999-12-31",
]
EDGE_CASE_DATES += [
    "2020-06-30+02:00",
    "2021-12-31T23:30:00-05:00",
    " 2020-01-01",
    "1500-03-01",
]
TIMESTAMPS = [
    "2021-01-01T00:30:00+01:00",
    "2020-12-31T23:30:00.000Z",
    "2021-01-04T00:10:00+01:00",
]
TIMESTAMPS += [
    "2024-05-05T12:00:00.5+02:00",
    "2024-05-05T10:00:00.25Z",
    "2023-12-31T23:00:00-02:00",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2022-03-04",
    "2022-03-04T10:00:00",
    "2022-03-04 10:00:00Z",
    "2022-02-30T10:00:00Z",
]
NAMES = [
    "Blå Ø Holding ApS",
    "BLA\u030a Ø HOLDING ApS",
    "Blå Ø Holdings ApS",
    "blå-ø holding aps 2",
    "NORMAL",
    "A/S",
]
NAMES += [
    "Nordvestjysk Tømrerforretning",
    "Nordvestjysk Tømrerforretning I/S",
    "abab",
    "baba",
    '😀 "x" \\',
    None,
]
STATUSES = [
    "NORMAL",
    "NORMAL",
    "UNDER KONKURS",
    "UNDER KONKURS",
    "OPLØST EFTER KONKURS",
    "Normal",
    " NORMAL",
    None,
]
INDUSTRY_CODES = ["620100", "620200", "011100", "980000", "7", "", None]
AMOUNTS = [
    "100",
    " 100.0\n",
    "+2500",
    "-3000",
    "0",
    "40000",
    "7.25",
    "1e3",
    "1,5",
    "NaN",
    ".5",
    " ",
    "12 kr",
]
TAGS = [
    "Revenue",
    "GrossProfitLoss",
    "ProfitLoss",
    "Assets",
    "Equity",
    "Liabilities",
    "CurrentAssets",
]
TAGS += [
    "NoncurrentAssets",
    "CurrentLiabilities",
    "assets",
    "ASSETS",
    "Year",
    "identifier",
    "Note.Total",
    "Løn",
]
URLS = [f"https://reports.example/{number}.xml" for number in range(70)] + [""]
START = datetime(2025, 3, 31, 23, 30, tzinfo=UTC)


class DocumentGenerator(random.Random):
    """Generates random source documents."""

    def some(self, item_factory, max_items=4):
        """Generate a list that may be null, be empty or contain null items."""
        if self.random() < 0.06:
            return None
        return [
            None if self.random() < 0.02 else item_factory()
            for _ in range(self.randint(0, max_items))
        ]

    def dated(self, **fields):
        """Generate a record with a validity period that is occasionally invalid or missing."""
        valid_from, valid_to = sorted(
            self.choices(DATES, k=2), reverse=self.random() < 0.08
        )
        period = {
            "gyldigFra": (
                self.choice(EDGE_CASE_DATES) if self.random() < 0.1 else valid_from
            ),
            "gyldigTil": self.choice(
                [valid_to, valid_to, None, None, None, self.choice(EDGE_CASE_DATES)]
            ),
        }
        return {
            **fields,
            "periode": None if self.random() < 0.03 else period,
            "sidstOpdateret": self.instant(),
        }

    def instant(self):
        """Sample an update timestamp that is occasionally malformed or null."""
        return self.choice(EDGE_CASE_TIMESTAMPS if self.random() < 0.15 else TIMESTAMPS)

    def address(self):
        """Generate an address record."""
        municipality = self.choice(
            [
                None,
                {"kommuneKode": None},
                *({"kommuneKode": code} for code in (101, 5, 751)),
            ]
        )
        return self.dated(
            adresseId=self.choice(["a", "a", "b", "A", None]),
            vejnavn=self.choice(["Prøvevej", None]),
            postnummer=self.choice([800, 2100]),
            kommune=municipality,
        )

    def employment(self, years):
        """Generate an employment record."""
        return {
            "aar": self.choice([*years, *years, None, 0, 2_147_483_647]),
            "kvartal": self.choice([1, 1, 1, 2, 5, None]),
            "maaned": self.choice([1, 2, 3, 1, 2, 3, 4, 13, 0, None]),
            "antalAnsatte": self.choice(
                [None, 0, 9, 10, 18, 125, 216, 217, 2_000_000_000]
            ),
            "antalAarsvaerk": self.choice([None, 0.5, 12.25]),
            "sidstOpdateret": self.instant(),
        }

    def attribute(self, values_by_type):
        """Generate an attribute of a random type, with values sampled from that type's pool."""
        attribute_type = self.choice(list(values_by_type))
        values = self.some(
            lambda: self.dated(vaerdi=self.choice(values_by_type[attribute_type])), 3
        )
        return self.dated(
            type=attribute_type,
            vapitype=self.choice([None, "x"]),
            vaerditype="y",
            sekvensnr=0,
            vaerdier=values,
        )

    def relation(self):
        """Generate a relation between a participant and its organisations."""
        cvr_number = self.choice([*COMPANY_NUMBERS, 999])
        person = {
            "enhedsNummer": self.choice(COMPANY_NUMBERS[:6]),
            "enhedstype": "PERSON",
        }
        company = {
            "enhedsNummer": cvr_number + 7000,
            "enhedstype": self.choice(["VIRKSOMHED", None]),
            "forretningsnoegle": cvr_number,
        }
        values_by_type = {
            "FUNKTION": ["DIREKTØR", "FORMAND", None],
            "EJERANDEL_PROCENT": [
                "1",
                "1",
                "0.6",
                " 0.6 ",
                "0.5",
                "0.25",
                "0",
                "1.5",
                "50%",
            ],
        }

        def make_organisation():
            return self.dated(
                hovedtype=self.choice(
                    ["LEDELSESORGAN", "LEDELSESORGAN", "REGISTER", None]
                ),
                organisationsNavn=self.some(lambda: {"navn": self.choice(NAMES)}, 2),
                medlemsData=self.some(
                    lambda: {
                        "attributter": self.some(
                            lambda: self.attribute(values_by_type), 3
                        )
                    },
                    2,
                ),
            )

        participant = self.choice(
            [
                person,
                person,
                company,
                company,
                company,
                None,
                {**company, "enhedsNummer": None},
            ]
        )
        return {
            "deltager": participant,
            "organisationer": self.some(make_organisation, 3),
        }

    def company_hit(self, cvr_numbers=COMPANY_NUMBERS):
        """Generate a company hit whose source document may be missing."""
        metadata = {
            "sammensatStatus": self.choice(STATUSES),
            "stiftelsesDato": self.choice(DATES[:9] + EDGE_CASE_DATES),
            "nyesteNavn": self.dated(navn=self.choice(NAMES)),
            "nyesteVirksomhedsform": self.choice([None, {"kortBeskrivelse": "ApS"}]),
            "nyesteHovedbranche": {"branchekode": self.choice(INDUSTRY_CODES)},
            "nyesteBeliggenhedsadresse": self.address(),
            "nyesteAarsbeskaeftigelse": {"antalAnsatte": self.choice([None, 3])},
        }
        values_by_type = {
            "KAPITAL": [*AMOUNTS, None],
            "FORMÅL": ["At eje", "AT EJE", "", "Drive IT", None],
            "NORMAL": ["KAPITAL"],
        }
        document = {
            "cvrNummer": (
                None
                if self.random() < 0.05
                else self.choice([*cvr_numbers, *[cvr_numbers[0]] * 15])
            ),
            "enhedsNummer": self.choice([None, 4_000_000_001]),
            "reklamebeskyttet": self.choice([True, False, None]),
            "sidstOpdateret": self.instant(),
            "virksomhedMetadata": None if self.random() < 0.05 else metadata,
            "virksomhedsstatus": self.some(
                lambda: self.dated(status=self.choice(STATUSES)), 6
            ),
            "virksomhedsform": self.some(
                lambda: self.dated(
                    kortBeskrivelse=self.choice(["ApS", "A/S", "APS", None])
                )
            ),
            "regNummer": self.some(lambda: self.dated(regnummer="007"), 1),
            "livsforloeb": self.some(self.dated, 3),
            "aarsbeskaeftigelse": self.some(
                lambda: self.employment(range(2013, 2025)), 14
            ),
            "kvartalsbeskaeftigelse": self.some(lambda: self.employment([2020] * 5), 4),
            "maanedsbeskaeftigelse": self.some(lambda: self.employment([2020] * 5), 16),
            "deltagerRelation": self.some(self.relation, 9),
            "attributter": self.some(lambda: self.attribute(values_by_type), 5),
        }
        for field_name in ("navne", "binavne"):
            document[field_name] = self.some(
                lambda: self.dated(navn=self.choice(NAMES))
            )
        for field_name in ("beliggenhedsadresse", "postadresse"):
            document[field_name] = self.some(self.address)
        for field_name in ("hovedbranche", "bibranche1", "bibranche2"):
            document[field_name] = self.some(
                lambda: self.dated(
                    branchekode=self.choice(INDUSTRY_CODES), branchetekst="620100"
                )
            )
        for field_name in (
            "telefonNummer",
            "telefaxNummer",
            "elektroniskPost",
            "hjemmeside",
        ):
            document[field_name] = self.some(
                lambda: self.dated(
                    kontaktoplysning=f"00{self.randint(1, 99)}",
                    hemmelig=self.choice([True, False, None]),
                )
            )
        source = self.choices(
            [{"Vrvirksomhed": document}, {"Vrvirksomhed": None}, None], [30, 1, 1]
        )[0]
        return {
            "_index": "companies",
            "_type": "_doc",
            "_id": str(self.randint(1, 60)),
            "_score": 1.0,
            "_source": source,
        }

    def raw_company_hit(self):
        """Generate a company hit that may have undeclared fields or type mismatches."""
        hit = self.company_hit([*COMPANY_NUMBERS[:20], 201, 202, 203])
        document = (hit["_source"] or {}).get("Vrvirksomhed")
        if document:
            schema_violations = [
                {"navne": "ingen", "hovedbranche": {"branchekode": "1"}},
                {"deltagerRelation": 7, "attributter": ""},
                {"cvrNummer": "101"},
                {
                    "kildeVersion": self.choice([1, "1", 1.5]),
                    "kildeversion": {"a.b": [[1], None]},
                },
                {
                    "virksomhedMetadata": {
                        "nyesteBeliggenhedsadresse": {"kommune": "?"},
                        "sammensatStatus": "NORMAL",
                    }
                },
            ]
            document.update(
                self.choice(schema_violations) if self.random() < 0.4 else {}
            )
        elif self.random() < 0.5:
            hit["_source"] = {"Vrvirksomhed": "slettet"}
        return hit

    def without_some(self, fields, rate=0.07):
        """Return a copy of the fields with some randomly dropped or set to null."""
        return {
            key: None if self.random() < rate else value
            for key, value in fields.items()
            if self.random() > rate
        }

    def filing_hit(self):
        """Generate a filing hit."""

        def make_document():
            document_types = ["AARSRAPPORT"] * 8 + [
                "aarsrapport",
                "HALVAARSRAPPORT",
                "A.B `c` 'd'",
                "",
            ]
            mime_types = ["application/xml"] * 5 + [
                "application/pdf",
                "application/xhtml+xml",
                "image/tiff",
                "text/xml",
            ]
            values_by_field = {
                "dokumentType": document_types,
                "dokumentMimeType": mime_types,
                "dokumentUrl": URLS,
            }
            return self.without_some(
                {key: self.choice(pool) for key, pool in values_by_field.items()}
            )

        period = {
            "startDato": self.choice(DATES[26:40]),
            "slutDato": self.choice(DATES[28:44] * 4 + EDGE_CASE_DATES[:8]),
        }
        source = {
            "cvrNummer": self.choice([*COMPANY_NUMBERS, "x"]),
            "sagsNummer": "S-æ",
            "offentliggoerelsesTidspunkt": self.instant(),
            "omgoerelse": self.choice([True, False, False, "ja"]),
            "regnskab": {"regnskabsperiode": self.without_some(period, 0.02)},
            "dokumenter": self.some(make_document),
        }
        envelope = self.without_some(
            {"_index": "filings", "_id": f"f{self.randint(1, 150)}", "_score": 1}
        )
        return {**envelope, "_source": self.without_some(source, 0.03)}

    def as_text(self, value):
        """Serialize a value to JSON with random formatting, occasionally corrupting it on purpose."""
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, None, 2])
        )
        malformed = [
            None,
            "",
            "42",
            "null",
            f"[{text}]",
            text[:-1],
            text[: len(text) // 2],
            f"{text} x",
            f"{text},{text}",
        ]
        malformed += [f"{text}}}", "{'_id': 'x'}"]
        return (
            self.choice(malformed)
            if self.random() < 0.12
            else self.choice([text, f" \n{text}\r\n"])
        )

    def report(self):
        """Generate an XBRL report as bytes, occasionally corrupting it on purpose."""
        identifier = self.choice(
            [*COMPANY_NUMBERS[:9], *COMPANY_NUMBERS[:9], " 101", "0101", "DK101", 999]
        )
        elements = [
            '<x:unit id="u"><x:measure>iso:EUR</x:measure></x:unit>',
            '<x:unit id="bare"/>',
        ]
        elements.append(
            '<x:unit id="u"><x:measure>a:b:DKK</x:measure><x:measure>other</x:measure></x:unit>'
        )
        for context_id in "abcdea":
            entity = self.choices(
                [f"<x:identifier>{identifier}</x:identifier>", "<x:identifier/>", ""],
                [12, 1, 1],
            )[0]
            dates = [
                self.choice(DATES[26:44] * 3 + EDGE_CASE_DATES[1:]) for _ in range(3)
            ]
            period = self.choice(
                [
                    f"<x:instant>{dates[0]}</x:instant>",
                    f"<x:startDate>{dates[0]}</x:startDate><x:endDate>{dates[1]}</x:endDate>",
                    f"<x:endDate>{dates[0]}</x:endDate><x:endDate>{dates[1]}</x:endDate>"
                    f"<x:instant>{dates[2]}</x:instant>",
                ]
            )
            members = (
                '<x:segment><t:explicitMember dimension="d">g</t:explicitMember></x:segment>'
                * self.randint(0, 2)
            )
            body = (
                f"<x:entity>{entity}{members}</x:entity><x:period>{period}</x:period>"
            )
            elements.append(f'<x:context id="{context_id}">{body}</x:context>')
        elements += [
            "<x:context><x:entity/><x:period/></x:context>",
            '<t:Group><x:context id="deep"/></t:Group>',
        ]
        for _ in range(self.choice([0, *[90] * 15])):
            tag = f"{self.choice('ts')}:{self.choice(TAGS)}"
            value = self.choice(
                [
                    *AMOUNTS[:7] * 4,
                    *AMOUNTS,
                    "",
                    "<![CDATA[1<2]]>&amp;æ",
                    "4<!-- c -->2",
                    "1<t:b/>2",
                ]
            )
            unit = self.choice(
                [
                    "",
                    ' unitRef=""',
                    ' unitRef="u" decimals="-3"',
                    ' unitRef="bare"',
                    ' unitRef="?"',
                ]
            )
            elements.append(
                f'<{tag} contextRef="{self.choice([*"abcde", "deep"])}"{unit}>{value}</{tag}>'
            )
        elements += ['<x:context id="z"><x:entity/></x:context>'] * (
            self.random() < 0.05
        )
        self.shuffle(elements)

        encoding = self.choice(["UTF-8", "UTF-8", "ISO-8859-1", "UTF-16"])
        namespaces = 'xmlns:x="http://www.xbrl.org/2003/instance" xmlns:t="urn:t" xmlns:s="urn:s"'
        text = f'<?xml version="1.0" encoding="{encoding}"?><x:xbrl {namespaces}>{"".join(elements)}</x:xbrl>'
        content = text.encode(encoding)
        return self.choices(
            [content, content[:-9], b"", None, b"\xff\x00"], [30, 1, 1, 1, 1]
        )[0]

    def request_log(self, hit_factory):
        """Generate a log of scroll requests with retries, failures and missing pages."""
        rows = []
        for scroll_no in range(45):
            pages = [
                [hit_factory() for _ in range(self.randint(1, 3))]
                for _ in range(self.randint(0, 3))
            ] + [[]]
            hit_count = sum(map(len, pages))
            total = self.choice(
                [
                    hit_count,
                    hit_count,
                    {"value": hit_count},
                    {"value": hit_count + 1},
                    None,
                    str(hit_count + 1),
                    {},
                ]
            )
            for page_no, hits in [
                *enumerate(pages),
                (len(pages) + 1, [hit_factory()]),
                (-1, [hit_factory()]),
            ]:
                page = {"_scroll_id": "cursor", "hits": {"total": total, "hits": hits}}
                invalid_pages = [
                    {**page, "_scroll_id": None},
                    {**page, "hits": {"hits": "none"}},
                    {"error": "gone"},
                ]
                body = (
                    self.as_text(self.choice(invalid_pages + [page] * 3))
                    if self.random() < 0.15
                    else json.dumps(page)
                )
                status_sequences = [
                    [200],
                    [200, 500],
                    [None, 200],
                    [None, None, 200],
                    [None] * 3 + [200],
                    [503, 200],
                    [204],
                    [],
                ]
                for status in self.choices(status_sequences, [40, 3, 3, 2, 1, 1, 1, 2])[
                    0
                ]:
                    rows.append((len(rows), scroll_no, page_no, START, status, body))
        return rows


def write_table(
    landing_dir: Path, table_name: str, rows: list, file_stem: str = "part-0"
) -> None:
    """Write rows, given as tuples or dicts, to one Parquet file of a landing table."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    (landing_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        landing_dir / f"{table_name}.parquet" / f"{file_stem}.parquet",
    )


def build(landing_dir: Path, seed: int = 7) -> None:
    """Generate all landing tables, writing each as three files with rows in random order."""
    generator = DocumentGenerator(seed)
    updates = [
        (i, START + timedelta(days=i), generator.as_text(generator.raw_company_hit()))
        for i in range(110)
    ]
    report_files = [
        (
            url,
            101,
            START,
            generator.choices([200, 299, 404, None], [30, 2, 1, 1])[0],
            generator.report(),
        )
        for url in URLS[4:]
    ]
    fetch_times = [
        datetime(2021, 1, 1, 23, 30, second, tzinfo=UTC) for second in (0, 1)
    ]
    tables = {
        "company_hits": [
            {"hit_no": i, "fetched_at": START, **generator.company_hit()}
            for i in range(170)
        ],
        "company_updates": updates + updates[:15] + updates[:1] * 30,
        "filing_hits": [
            (
                i,
                None,
                generator.choice(fetch_times),
                generator.as_text(generator.filing_hit()),
            )
            for i in range(400)
        ],
        "report_files": report_files + report_files[:9] + report_files[:1] * 30,
        "company_pages": generator.request_log(generator.raw_company_hit),
        "filing_pages": generator.request_log(generator.filing_hit),
    }
    for table_name, rows in tables.items():
        generator.shuffle(rows)
        for part in range(3):
            write_table(landing_dir, table_name, rows[part::3], f"part-{part}")
