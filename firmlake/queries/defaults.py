"""Default dates and years for the predefined queries."""

from datetime import date

STUDY_YEARS = range(2015, 2025)
STUDY_END = date(2024, 12, 31)
SNAPSHOT_DAY = date(2020, 6, 30)
UPDATE_YEAR = 2024
REPORT_YEAR = 2023
STATEMENT_YEARS = range(2017, 2025)
COMPANY_EXPORT_YEAR = 2025
FILING_EXPORT_YEAR = 2020
