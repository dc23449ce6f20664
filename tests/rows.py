"""Made-up raw tables for tests that need rows of their own."""

import datetime as dt

from starlens.plans import schema as S
from starlens.plans.curation import RawStar

D = dt.date


def encounter(eid, ts, **kw):
    """A made-up raw encounter row; keyword arguments override fields."""
    row = dict(encounter_id=eid, patient_id="PAT1", provider_id="PRV1", facility_id="FAC1",
               primary_icd10_code="A01.1", primary_procedure_code="NONE", encounter_type="Inpatient",
               payer_type="Medicare", admit_date=D(2024, 1, 1), discharge_date=D(2024, 1, 3),
               length_of_stay_days=2, patient_age=50, patient_sex="F", total_charges=100.0, total_paid=50.0,
               readmitted_30d=0, mortality_flag=0, complication_flag=0, complication_type=None,
               ingested_at=ts, batch_id=1)
    row.update(kw)
    return tuple(row[c] for c, _, _ in S.ENCOUNTER_COLUMNS)


def small_star(encounters):
    """``encounters`` with one row in each dimension."""
    spark = encounters.sparkSession
    prov = spark.createDataFrame([("PRV1 ", "1", "Dr. A", "Cardiology", "FAC1")], S.PROVIDERS)
    fac = spark.createDataFrame([("FAC1", "General", "Hospital", "Town", "CO", "North")], S.FACILITIES)
    dx = spark.createDataFrame([("A01.1", "Something", "Infectious")], S.DIAGNOSES)
    px = spark.createDataFrame([("NONE", "No procedure", "None")], S.PROCEDURES)
    return RawStar(encounters, prov, fac, dx, px)
