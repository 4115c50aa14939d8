"""Declared schemas for the register's documents and their landing tables. Field names match the source system."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()


def struct_type(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def prune_schema(schema: StructType, *paths: str) -> StructType:
    """Prune ``schema`` to the dotted ``paths`` so that a JSON parser can skip all other fields."""
    selected_fields = []
    for field in schema:
        subpaths = [
            path.partition(".")[2]
            for path in paths
            if path.partition(".")[0] == field.name
        ]
        if subpaths:
            selected_fields.append(
                field
                if "" in subpaths
                else StructField(field.name, prune_schema(field.dataType, *subpaths))
            )
    return StructType(selected_fields)


_ENVELOPE_FIELDS = {"_index": TEXT, "_type": TEXT, "_id": TEXT, "_score": DOUBLE}
_TEMPORAL_FIELDS = {
    "periode": struct_type(gyldigFra=TEXT, gyldigTil=TEXT),
    "sidstOpdateret": TEXT,
}
_HEADCOUNT_WITH_OWNERS_FIELDS = {
    "antalInklusivEjere": INT,
    "intervalKodeAntalInklusivEjere": TEXT,
}
_HEADCOUNT_FIELDS = {
    "antalAarsvaerk": DOUBLE,
    "antalAnsatte": INT,
    "intervalKodeAntalAarsvaerk": TEXT,
    "intervalKodeAntalAnsatte": TEXT,
    "sidstOpdateret": TEXT,
}

_NAME = struct_type(navn=TEXT, **_TEMPORAL_FIELDS)
_CONTACT = struct_type(kontaktoplysning=TEXT, hemmelig=FLAG, **_TEMPORAL_FIELDS)
_INDUSTRY = struct_type(branchekode=TEXT, branchetekst=TEXT, **_TEMPORAL_FIELDS)
_EMPLOYMENT = struct_type(
    aar=INT,
    kvartal=INT,
    maaned=INT,
    **_HEADCOUNT_WITH_OWNERS_FIELDS,
    **_HEADCOUNT_FIELDS,
)
_LEGAL_FORM = struct_type(
    virksomhedsformkode=INT,
    kortBeskrivelse=TEXT,
    langBeskrivelse=TEXT,
    ansvarligDataleverandoer=TEXT,
    **_TEMPORAL_FIELDS,
)
_ADDRESS = struct_type(
    landekode=TEXT,
    fritekst=TEXT,
    vejkode=INT,
    vejnavn=TEXT,
    husnummerFra=INT,
    husnummerTil=INT,
    bogstavFra=TEXT,
    bogstavTil=TEXT,
    etage=TEXT,
    sidedoer=TEXT,
    conavn=TEXT,
    postboks=TEXT,
    postnummer=INT,
    postdistrikt=TEXT,
    bynavn=TEXT,
    adresseId=TEXT,
    sidstValideret=TEXT,
    kommune=struct_type(kommuneKode=INT, kommuneNavn=TEXT, **_TEMPORAL_FIELDS),
    **_TEMPORAL_FIELDS,
)
_ATTRIBUTE = struct_type(
    type=TEXT,
    vapitype=TEXT,
    vaerditype=TEXT,
    sekvensnr=INT,
    vaerdier=ArrayType(struct_type(vaerdi=TEXT, **_TEMPORAL_FIELDS)),
    **_TEMPORAL_FIELDS,
)
_ORGANISATION = struct_type(
    hovedtype=TEXT,
    organisationsNavn=ArrayType(_NAME),
    medlemsData=ArrayType(struct_type(attributter=ArrayType(_ATTRIBUTE))),
    **_TEMPORAL_FIELDS,
)
_RELATION = struct_type(
    deltager=struct_type(enhedsNummer=LONG, enhedstype=TEXT, forretningsnoegle=LONG),
    organisationer=ArrayType(_ORGANISATION),
)
_LATEST_VIEW = struct_type(
    sammensatStatus=TEXT,
    stiftelsesDato=TEXT,
    virkningsDato=TEXT,
    antalPenheder=INT,
    nyesteNavn=_NAME,
    nyesteVirksomhedsform=_LEGAL_FORM,
    nyesteBeliggenhedsadresse=_ADDRESS,
    nyesteHovedbranche=_INDUSTRY,
    nyesteBibranche1=_INDUSTRY,
    nyesteBibranche2=_INDUSTRY,
    nyesteBibranche3=_INDUSTRY,
    nyesteStatus=struct_type(
        statuskode=INT,
        statustekst=TEXT,
        kreditoplysningkode=INT,
        kreditoplysningtekst=TEXT,
        **_TEMPORAL_FIELDS,
    ),
    nyesteAarsbeskaeftigelse=struct_type(
        aar=INT, **_HEADCOUNT_WITH_OWNERS_FIELDS, **_HEADCOUNT_FIELDS
    ),
    nyesteKvartalsbeskaeftigelse=struct_type(aar=INT, kvartal=INT, **_HEADCOUNT_FIELDS),
    nyesteMaanedsbeskaeftigelse=struct_type(aar=INT, maaned=INT, **_HEADCOUNT_FIELDS),
    nyesteErstMaanedsbeskaeftigelse=struct_type(
        aar=INT, maaned=INT, **_HEADCOUNT_FIELDS
    ),
)

COMPANY = struct_type(
    cvrNummer=LONG,
    enhedsNummer=LONG,
    enhedstype=TEXT,
    brancheAnsvarskode=INT,
    reklamebeskyttet=FLAG,
    samtId=LONG,
    dataAdgang=INT,
    fejlRegistreret=FLAG,
    fejlVedIndlaesning=FLAG,
    fejlBeskrivelse=TEXT,
    fortroligBeriget=FLAG,
    virkningsAktoer=TEXT,
    naermesteFremtidigeDato=TEXT,
    sidstIndlaest=TEXT,
    sidstOpdateret=TEXT,
    virksomhedMetadata=_LATEST_VIEW,
    navne=ArrayType(_NAME),
    binavne=ArrayType(_NAME),
    beliggenhedsadresse=ArrayType(_ADDRESS),
    postadresse=ArrayType(_ADDRESS),
    hovedbranche=ArrayType(_INDUSTRY),
    bibranche1=ArrayType(_INDUSTRY),
    bibranche2=ArrayType(_INDUSTRY),
    bibranche3=ArrayType(_INDUSTRY),
    aarsbeskaeftigelse=ArrayType(_EMPLOYMENT),
    kvartalsbeskaeftigelse=ArrayType(_EMPLOYMENT),
    maanedsbeskaeftigelse=ArrayType(_EMPLOYMENT),
    virksomhedsstatus=ArrayType(struct_type(status=TEXT, **_TEMPORAL_FIELDS)),
    telefonNummer=ArrayType(_CONTACT),
    telefaxNummer=ArrayType(_CONTACT),
    elektroniskPost=ArrayType(_CONTACT),
    hjemmeside=ArrayType(_CONTACT),
    virksomhedsform=ArrayType(_LEGAL_FORM),
    regNummer=ArrayType(struct_type(regnummer=TEXT, **_TEMPORAL_FIELDS)),
    livsforloeb=ArrayType(struct_type(**_TEMPORAL_FIELDS)),
    deltagerRelation=ArrayType(_RELATION),
    attributter=ArrayType(_ATTRIBUTE),
)

FILING = struct_type(
    cvrNummer=LONG,
    sagsNummer=TEXT,
    offentliggoerelsesTidspunkt=TEXT,
    omgoerelse=FLAG,
    regnskab=struct_type(regnskabsperiode=struct_type(startDato=TEXT, slutDato=TEXT)),
    # Use maps rather than structs because a missing key and a null value mean different things in a document.
    dokumenter=ArrayType(MapType(TEXT, TEXT)),
)

COMPANY_HIT = struct_type(**_ENVELOPE_FIELDS, _source=struct_type(Vrvirksomhed=COMPANY))
FILING_HIT = struct_type(**_ENVELOPE_FIELDS, _source=FILING)

COMPANY_HITS_TABLE = StructType(
    struct_type(hit_no=LONG, fetched_at=TimestampType()).fields + COMPANY_HIT.fields
)
COMPANY_UPDATES_TABLE = struct_type(
    update_no=LONG, received_at=TimestampType(), hit=TEXT
)
FILING_HITS_TABLE = struct_type(
    hit_no=LONG, filer_key=LONG, fetched_at=TimestampType(), hit=TEXT
)
REPORT_FILES_TABLE = struct_type(
    url=TEXT,
    filer_key=LONG,
    fetched_at=TimestampType(),
    http_status=INT,
    content=BinaryType(),
)
REQUEST_LOG_TABLE = struct_type(
    request_no=LONG,
    scroll_no=LONG,
    page_no=INT,
    requested_at=TimestampType(),
    http_status=INT,
    body=TEXT,
)
