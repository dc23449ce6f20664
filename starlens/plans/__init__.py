"""The hospital-encounter star: curation, checks, publishing and the queries
the dashboard, workbook and analysts run over it."""
