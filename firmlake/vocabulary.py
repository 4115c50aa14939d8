"""English translations of the register's field names and codes."""

# Field names. ``operators.translate`` combines these to name the columns of the flattened main table.
FIELDS = {
    # Unit identifiers.
    "cvrNummer": "cvr_number",
    "enhedsNummer": "unit_number",
    "enhedstype": "unit_type",
    # Dates.
    "gyldigFra": "valid_from",
    "gyldigTil": "valid_to",
    "sidstOpdateret": "last_updated",
    "sidstIndlaest": "last_loaded",
    "stiftelsesDato": "founding_date",
    "virkningsDato": "effective_date",
    "naermesteFremtidigeDato": "nearest_future_date",
    # Addresses.
    "vejnavn": "street_name",
    "vejkode": "road_code",
    "husnummerFra": "house_number_from",
    "husnummerTil": "house_number_to",
    "bogstavFra": "letter_from",
    "bogstavTil": "letter_to",
    "etage": "floor",
    "sidedoer": "side_door",
    "conavn": "care_of_name",
    "postboks": "po_box",
    "postnummer": "postal_code",
    "postdistrikt": "postal_district",
    "bynavn": "city_name",
    "landekode": "country_code",
    "kommune.kommuneKode": "municipality_code",
    "kommune.kommuneNavn": "municipality_name",
    "kommune.periode": "municipality_validity_period",
    "kommuneKode": "municipality_code",
    "kommuneNavn": "municipality_name",
    "adresseId": "address_id",
    "sidstValideret": "last_validated",
    "periode": "validity_period",
    "fritekst": "free_text",
    # Industries.
    "branchekode": "industry_code",
    "branchetekst": "industry_text",
    # Attributes.
    "type": "type",
    "vaerditype": "value_type",
    "vaerdier": "values",
    "vaerdier.vaerdi": "value",
    "vaerdi": "value",
    "sekvensnr": "sequence_number",
    # Employment.
    "aar": "year",
    "kvartal": "quarter",
    "maaned": "month",
    "antalInklusivEjere": "count_including_owners",
    "antalAarsvaerk": "full_time_equivalents",
    "antalAnsatte": "employee_count",
    "intervalKodeAntalInklusivEjere": "interval_code_including_owners",
    "intervalKodeAntalAarsvaerk": "interval_code_fte",
    "intervalKodeAntalAnsatte": "interval_code_employees",
    # Legal forms.
    "virksomhedsformkode": "legal_form_code",
    "kortBeskrivelse": "short_description",
    "langBeskrivelse": "long_description",
    "ansvarligDataleverandoer": "responsible_data_provider",
    # Contacts and names.
    "kontaktoplysning": "contact_info",
    "hemmelig": "secret",
    "navn": "name",
    # Statuses.
    "status": "status",
    "statuskode": "status_code",
    "statustekst": "status_text",
    "sammensatStatus": "composite_status",
    "kreditoplysningkode": "credit_info_code",
    "kreditoplysningtekst": "credit_info_text",
    # Participants.
    "deltagerEnhedsNummer": "participant_unit_number",
    "deltagerCvrNummer": "participant_cvr_number",
    "deltagerNavn": "participant_name",
    "deltagerType": "participant_type",
    "rolle": "role",
    "kontorsteder": "office_locations",
    "organisationer": "organizations",
    # Internal register metadata.
    "regnummer": "registration_number",
    "reklamebeskyttet": "advertising_protected",
    "brancheAnsvarskode": "industry_responsibility_code",
    "dataAdgang": "data_access",
    "fejlRegistreret": "error_registered",
    "fejlVedIndlaesning": "error_on_loading",
    "fejlBeskrivelse": "error_description",
    "samtId": "internal_id",
    "virkningsAktoer": "change_actor",
    "fortroligBeriget": "confidential_enriched",
    "antalPenheder": "number_of_p_units",
    # Search hit metadata.
    "_score": "search_score",
    "_id": "search_id",
    "_type": "search_type",
    "_index": "search_index",
}

# English topic name for each object in the latest view.
LATEST_TOPICS = {
    "nyesteNavn": "name",
    "nyesteVirksomhedsform": "legal_form",
    "nyesteBeliggenhedsadresse": "address",
    "nyesteHovedbranche": "main_industry",
    "nyesteBibranche1": "secondary_industry1",
    "nyesteBibranche2": "secondary_industry2",
    "nyesteBibranche3": "secondary_industry3",
    "nyesteStatus": "status",
    "nyesteAarsbeskaeftigelse": "annual_employment",
    "nyesteKvartalsbeskaeftigelse": "quarterly_employment",
    "nyesteMaanedsbeskaeftigelse": "monthly_employment",
    "nyesteErstMaanedsbeskaeftigelse": "first_monthly_employment",
}

# Field name overrides for the latest view.
LATEST_FIELDS = {
    "sammensatStatus": "company_status",
    "kortBeskrivelse": "short",
    "langBeskrivelse": "long",
    "ansvarligDataleverandoer": "data_provider",
}

# Company statuses.
STATUSES = {
    "NORMAL": "active",
    "UNDER TVANGSOPLØSNING": "under_forced_dissolution",
    "TVANGSOPLØST": "forcibly_dissolved",
    "UNDER FRIVILLIG LIKVIDATION": "under_voluntary_liquidation",
    "OPLØST EFTER FRIVILLIG LIKVIDATION": "dissolved_after_voluntary_liquidation",
    "OPLØST EFTER ERKLÆRING": "dissolved_by_declaration",
    "UNDER KONKURS": "under_bankruptcy",
    "OPLØST EFTER KONKURS": "dissolved_after_bankruptcy",
    "UNDER REKONSTRUKTION": "under_reconstruction",
    "UNDER REASSUMERING": "under_reassumption",
    "OPLØST EFTER FUSION": "dissolved_after_merger",
    "OPLØST EFTER SPALTNING": "dissolved_after_split",
    "SLETTET": "deleted",
    "UDEN RETSVIRKNING": "without_legal_effect",
}

# The industry codes that have an English label.
INDUSTRIES = {
    "949900": "other_organizations_and_associations_nec",
    "980000": "unspecified",
    "620100": "computer_programming",
    "702200": "business_consultancy",
}

# Types of company attributes.
ATTRIBUTE_TYPES = {
    "TEGNINGSREGEL": "signing_rules",
    "VEDTÆGT_SENESTE": "latest_articles_of_association",
    "FORMÅL": "company_purpose",
    "REGNSKABSÅR_START": "financial_year_start",
    "REGNSKABSÅR_SLUT": "financial_year_end",
    "KAPITAL": "share_capital",
    "KAPITALVALUTA": "capital_currency",
    "PSEUDOCVRNR": "pseudo_cvr_number",
    "ARKIV_REGISTRERINGSNUMMER": "archive_registration_number",
}

# Code-to-label mapping for each coded panel column.
CODED_COLUMNS = {
    "status": STATUSES,
    "branchekode": INDUSTRIES,
    "type": ATTRIBUTE_TYPES,
    "Vrvirksomhed_virksomhedMetadata_sammensatStatus": STATUSES,
    **{
        f"Vrvirksomhed_virksomhedMetadata_{view}_branchekode": INDUSTRIES
        for view, topic in LATEST_TOPICS.items()
        if "industry" in topic
    },
}
