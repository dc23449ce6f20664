"""The encounter measures, defined once, and the same definitions spelled
in SQL for the DuckDB test queries."""

from __future__ import annotations

from pyspark.sql import functions as F

from starlens.functions import measures as M
from starlens.functions.measures import Measure, MeasureSet

ENCOUNTER_MEASURES = MeasureSet(
    Measure("encounters", M.rows, "Number of encounters."),
    Measure("readmission_rate", lambda: M.rate("readmitted_30d"), "Percent readmitted within 30 days."),
    Measure("mortality_rate", lambda: M.rate("mortality_flag"), "Percent of encounters ending in death."),
    Measure("complication_rate", lambda: M.rate("complication_flag"), "Percent with a complication."),
    Measure("avg_length_of_stay", lambda: M.mean("length_of_stay_days"), "Mean stay in days, outpatient zeros included."),
    Measure("avg_paid", lambda: M.money_mean("total_paid"), "Mean amount paid."),
    Measure("paid_to_charge", lambda: M.ratio_of_sums("total_paid", "total_charges"), "Sum paid over sum charged."),
    Measure("readmissions", lambda: F.sum("readmitted_30d"), "Readmitted encounters."),
)


def measures(*names: str):
    return ENCOUNTER_MEASURES.columns(names)


# SQL (DuckDB) spellings of the same definitions.
def sql_rate(flag: str) -> str:
    return f"(sum({flag})::DOUBLE * 100.0 / NULLIF(count({flag}), 0))"


def sql_round_ratio(num: str, den: str, digits: int) -> str:
    s = 10 ** digits
    return (f"(CASE WHEN ({den}) <> 0 THEN sign({num}) * sign({den}) * "
            f"((abs({num}) * {2 * s} + abs({den})) // (2 * abs({den})))::DOUBLE / {s} + 0.0 END)")


def sql_rate_rounded(flag: str, digits: int) -> str:
    return sql_round_ratio(f"sum({flag}) * 100", f"count({flag})", digits)


def sql_mean_rounded(col: str, digits: int) -> str:
    return sql_round_ratio(f"sum({col})", f"count({col})", digits)


def sql_money_mean(col: str) -> str:
    return f"(sum({col}::DECIMAL(18,2))::DOUBLE / NULLIF(count({col}), 0))"
