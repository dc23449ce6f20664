"""Declared schemas and descriptions of the encounter star.

The raw feed is read with these schemas rather than inferred ones, so a file
with an unexpected type fails at read time instead of changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw encounter feed: column, type, description.
ENCOUNTER_COLUMNS = [
    ("encounter_id", T.StringType(), "Identifies the encounter. The feed repeats it for corrections, the curated table does not."),
    ("patient_id", T.StringType(), "Identifies the patient across encounters."),
    ("provider_id", T.StringType(), "Who treated the patient; joins to dim_provider."),
    ("facility_id", T.StringType(), "Where the patient was treated; joins to dim_facility, and may differ from the provider's home."),
    ("primary_icd10_code", T.StringType(), "Main reason for treatment; joins to dim_diagnosis."),
    ("primary_procedure_code", T.StringType(), "Main intervention; joins to dim_procedure, where NONE stands for no intervention."),
    ("encounter_type", T.StringType(), "How the patient came in. Spelling is unified during curation."),
    ("payer_type", T.StringType(), "Who settles the bill. Spelling is unified during curation."),
    ("admit_date", T.DateType(), "First day of the encounter."),
    ("discharge_date", T.DateType(), "Last day of the encounter, missing until the patient leaves."),
    ("length_of_stay_days", T.IntegerType(), "Nights between first and last day, missing until the patient leaves."),
    ("patient_age", T.IntegerType(), "Completed years of life, normally below 100."),
    ("patient_sex", T.StringType(), "One letter: F, M, or U where unknown."),
    ("total_charges", T.DoubleType(), "What was billed, to the cent."),
    ("total_paid", T.DoubleType(), "What has been received of the bill so far, to the cent."),
    ("readmitted_30d", T.IntegerType(), "Whether a further admission followed in the 30 days after discharge, as 1 or 0; often known only later."),
    ("mortality_flag", T.IntegerType(), "Whether the encounter ended in death, as 1 or 0."),
    ("complication_flag", T.IntegerType(), "Whether anything went wrong during the stay, as 1 or 0; the next column says what."),
    ("complication_type", T.StringType(), "What went wrong, one of eight kinds. It's missing where nothing did."),
    ("ingested_at", T.TimestampType(), "When this version of the row arrived."),
    ("batch_id", T.LongType(), "Load batch the row arrived in."),
]

PROVIDER_COLUMNS = [
    ("provider_id", T.StringType(), "Provider key."),
    ("npi", T.StringType(), "Number under which payers know the provider, ten digits; missing for some."),
    ("provider_name", T.StringType(), "Display name; names can repeat across providers."),
    ("specialty", T.StringType(), "Clinical specialty."),
    ("primary_facility_id", T.StringType(), "The provider's home facility, key into dim_facility."),
]

FACILITY_COLUMNS = [
    ("facility_id", T.StringType(), "Identifies the facility."),
    ("facility_name", T.StringType(), "What the facility is called."),
    ("facility_type", T.StringType(), "One of five kinds, from clinic to medical center."),
    ("city", T.StringType(), "Town of the site."),
    ("state", T.StringType(), "State of the site, abbreviated."),
    ("region", T.StringType(), "One of six groups of sites that results are compared within."),
]

DIAGNOSIS_COLUMNS = [
    ("icd10_code", T.StringType(), "Identifies the diagnosis."),
    ("icd10_description", T.StringType(), "The diagnosis in words."),
    ("clinical_category", T.StringType(), "One of ten groups of related diagnoses."),
]

PROCEDURE_COLUMNS = [
    ("procedure_code", T.StringType(), "Identifies the procedure; NONE is the row for encounters without one."),
    ("procedure_description", T.StringType(), "The procedure in words."),
    ("procedure_category", T.StringType(), "Group of related procedures."),
]


def struct_of(columns, with_comments: bool = False) -> T.StructType:
    return T.StructType([
        T.StructField(n, t, True, {"comment": c} if with_comments else {}) for n, t, c in columns
    ])


ENCOUNTERS = struct_of(ENCOUNTER_COLUMNS)
PROVIDERS = struct_of(PROVIDER_COLUMNS)
FACILITIES = struct_of(FACILITY_COLUMNS)
DIAGNOSES = struct_of(DIAGNOSIS_COLUMNS)
PROCEDURES = struct_of(PROCEDURE_COLUMNS)

# Raw table name -> (schema, primary key)
RAW_TABLES = {
    "encounters": (ENCOUNTERS, "encounter_id"),
    "providers": (PROVIDERS, "provider_id"),
    "facilities": (FACILITIES, "facility_id"),
    "diagnoses": (DIAGNOSES, "icd10_code"),
    "procedures": (PROCEDURES, "procedure_code"),
}

# Declared foreign keys: (child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("encounters", "provider_id", "providers", "provider_id"),
    ("encounters", "facility_id", "facilities", "facility_id"),
    ("encounters", "primary_icd10_code", "diagnoses", "icd10_code"),
    ("encounters", "primary_procedure_code", "procedures", "procedure_code"),
    ("providers", "primary_facility_id", "facilities", "facility_id"),
]

# Published names and descriptions.
PUBLISHED = {
    "fact_encounters": ("encounters", ENCOUNTER_COLUMNS,
                        "Curated hospital encounters: one validated, current row per encounter."),
    "dim_provider": ("providers", PROVIDER_COLUMNS, "Treating providers with specialty and home facility."),
    "dim_facility": ("facilities", FACILITY_COLUMNS, "Facilities with location and region."),
    "dim_diagnosis": ("diagnoses", DIAGNOSIS_COLUMNS, "ICD-10 diagnoses and their clinical categories."),
    "dim_procedure": ("procedures", PROCEDURE_COLUMNS, "Procedures and their categories, including 'NONE'."),
}

ENCOUNTER_TYPES = ["Inpatient", "Outpatient", "Emergency"]
PAYER_TYPES = ["Commercial", "Medicare", "Medicaid", "Self-Pay"]
PAYER_VARIANTS = {"Self Pay": "Self-Pay"}
SEXES = ["F", "M"]
FLAGS = ["readmitted_30d", "mortality_flag", "complication_flag"]
REQUIRED = ["encounter_id", "patient_id", "provider_id", "facility_id", "primary_icd10_code", "admit_date"]
