"""Synthetic encounter stars of any size, generated on the cluster.

Encounters are drawn against given provider, facility, diagnosis and
procedure tables. Nothing passes through the driver: each provider is split
into chunks, chunks are spread over tasks, and each chunk expands into rows.
Every random value is a hash of (seed, draw name, encounter id), so the
output does not depend on partitioning and can be reproduced exactly.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.columns import make_id
from starlens.plans import schema as S
from starlens.plans.curation import EncounterStar, RawStar, trim_strings
from starlens.plans.publishing import foreign_key_properties, source_tag, write_checked
from starlens.session import stable_path

log = logging.getLogger(__name__)

# Outcome categories of a complication (the values the feed uses).
COMPLICATION_TYPES = [
    "Wound infection", "Catheter infection", "Venous clot", "Pressure injury",
    "Fall with injury", "Medication reaction", "Bleeding event", "Post-operative delirium",
]


@dataclass(frozen=True)
class Outcome:
    """Log-odds of an outcome for a 60-year-old on the day of admission, what
    ten more years and another day of stay add, and how far diagnoses differ."""

    base: float
    decade: float
    day: float
    spread: float

    def chance(self, diagnosis: Column, age: Column, days: Column) -> Column:
        """``diagnosis`` is a standard normal draw fixed for the diagnosis."""
        odds = self.base + self.spread * diagnosis + self.decade * (age - 60) / 10 + self.day * days
        return 1 / (1 + F.exp(-odds))


@dataclass(frozen=True)
class GeneratorConfig:
    encounters_per_provider: int = 2000
    start: dt.date = dt.date(2023, 1, 1)
    end: dt.date = dt.date(2025, 12, 31)
    seed: int = 42
    chunk_rows: int = 5000
    home_facility_share: float = 0.8
    late_share: float = 0.03
    # Shares of the feed's encounters, as measured in it.
    type_shares: tuple = (("Emergency", 0.201), ("Inpatient", 0.451), ("Outpatient", 0.348))
    # Payers of patients up to 64 and from 65 on, and the share of charges each pays.
    younger_payers: tuple = (("Commercial", 0.65), ("Medicaid", 0.27), ("Self-Pay", 0.08))
    older_payers: tuple = (("Medicare", 0.84), ("Commercial", 0.16))
    paid_shares: tuple = (("Commercial", 0.71), ("Medicare", 0.58), ("Medicaid", 0.5), ("Self-Pay", 0.38))
    readmission: Outcome = Outcome(-1.85, 0.08, 0.0, 0.5)
    death: Outcome = Outcome(-3.5, 0.12, 0.0, 0.5)
    complication: Outcome = Outcome(-2.1, 0.0, 0.035, 0.5)
    # Logarithms of the median stay in days and of median charges, and their spread.
    stay: tuple = (1.25, 0.65)
    visit_charge: tuple = (8.05, 0.8)
    stay_charge: tuple = (9.1, 0.45)
    longest_stay: int = 60


def uniform(seed: int, draw: str, ident: Column) -> Column:
    """A uniform draw in [0, 1) from the first 13 hex digits of an MD5 hash."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(draw), ident))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / float(2 ** 52)


def normal(seed: int, draw: str, ident: Column) -> Column:
    """A standard normal draw (Box-Muller)."""
    u1, u2 = uniform(seed, draw + ".1", ident), uniform(seed, draw + ".2", ident)
    return F.sqrt(-2 * F.log(1 - u1)) * F.cos(2 * math.pi * u2)


def weighted_pick(u: Column, weights) -> Column:
    expr, acc = None, 0.0
    for value, w in weights[:-1]:
        acc += w
        expr = F.when(u < acc, value) if expr is None else expr.when(u < acc, value)
    return expr.otherwise(weights[-1][0])


def indexed(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """A lookup table with a dense 0-based index, and its number of rows."""
    w = Window.partitionBy().orderBy(key)
    return df.withColumn("__i", F.row_number().over(w) - 1), df.count()


def generate(spark: SparkSession, providers: DataFrame, facilities: DataFrame, diagnoses: DataFrame,
             procedures: DataFrame, cfg: GeneratorConfig = GeneratorConfig()) -> DataFrame:
    """Encounter rows in the raw feed's schema, drawn against the given
    dimensions: ``cfg.encounters_per_provider`` per provider on average."""
    seed = cfg.seed
    fac, n_fac = indexed(facilities.select("facility_id"), "facility_id")
    dx, n_dx = indexed(diagnoses.select("icd10_code"), "icd10_code")
    px, n_px = indexed(procedures.select("procedure_code"), "procedure_code")
    per = cfg.encounters_per_provider
    chunk = cfg.chunk_rows
    # provider volume varies from half to one and a half times the mean
    volume = F.floor(F.lit(per) * (0.5 + uniform(seed, "volume", F.col("provider_id")))).cast("long")
    n_providers = providers.count()
    # The chunk table is tiny, so adaptive execution would coalesce its
    # shuffle into one partition and expand every row in one task; an
    # explicit partition count keeps one task per few chunks.
    n_chunks = max(1, n_providers * math.ceil(1.5 * per / chunk))
    tasks = max(spark.sparkContext.defaultParallelism, min(n_chunks, 200_000))
    chunks = (providers.select("provider_id", "primary_facility_id", volume.alias("__m"))
              .withColumn("__c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("__m") - 1) / chunk).cast("long"))))
              .repartition(tasks, "provider_id", "__c"))
    rows = (chunks.withColumn("__j", F.explode(F.sequence(
        F.col("__c") * chunk, F.least(F.col("__m"), (F.col("__c") + 1) * chunk) - 1)))
            .withColumn("encounter_id", F.concat(F.lit("ENC-"), F.col("provider_id"),
                                                 make_id("-", F.col("__j"), 9))))
    df = rows.select(
        "encounter_id", "provider_id", "primary_facility_id", *patients(cfg, per * n_providers),
        *(F.floor(uniform(seed, name, F.col("encounter_id")) * n).cast("int").alias(f"__{name}")
          for name, n in (("dx", n_dx), ("px", n_px), ("fac", n_fac))),
        (uniform(seed, "home", F.col("encounter_id")) < cfg.home_facility_share).alias("__home"))
    df = (df.join(dx, df["__dx"] == dx["__i"]).drop("__i")
          .join(px, df["__px"] == px["__i"]).drop("__i")
          .join(fac.withColumnRenamed("facility_id", "__other_fac"), df["__fac"] == fac["__i"]).drop("__i"))
    facility = F.when(F.col("__home") & F.col("primary_facility_id").isNotNull(), F.col("primary_facility_id")) \
        .otherwise(F.col("__other_fac"))
    return outcomes(df.withColumn("facility_id", facility), cfg)


def patients(cfg: GeneratorConfig, encounters: int) -> list[Column]:
    """Who is treated and how, for each ``encounter_id``; about four encounters
    a patient."""
    def u(draw: str) -> Column:
        return uniform(cfg.seed, draw, F.col("encounter_id"))

    etype = weighted_pick(u("type"), cfg.type_shares)
    stay = F.floor(F.exp(cfg.stay[0] + cfg.stay[1] * normal(cfg.seed, "stay", F.col("encounter_id"))))
    longest = min(cfg.longest_stay, (cfg.end - cfg.start).days)
    # the mean of two even draws: few children and few of the very old
    age = F.floor(15 + 42.5 * (u("age.1") + u("age.2"))).cast("int")
    payer = F.when(age < 65, weighted_pick(u("payer"), cfg.younger_payers)).otherwise(
        weighted_pick(u("payer"), cfg.older_payers))
    return [
        make_id("PAT", F.floor(u("patient") * max(1, encounters // 4)) + 1, 11).alias("patient_id"),
        etype.alias("encounter_type"), payer.alias("payer_type"),
        F.when(etype == "Outpatient", 0).otherwise(F.least(stay, F.lit(longest))).cast("int").alias("length_of_stay_days"),
        age.alias("patient_age"), F.when(u("sex") < 0.5, "F").otherwise("M").alias("patient_sex")]


def outcomes(df: DataFrame, cfg: GeneratorConfig) -> DataFrame:
    """The finished rows of encounters with their patients, facility, diagnosis
    and procedure: dates, outcomes, money and arrival."""
    seed = cfg.seed

    def u(draw: str) -> Column:
        return uniform(seed, draw, F.col("encounter_id"))

    days, code = F.col("length_of_stay_days"), F.col("icd10_code")
    last = F.date_sub(F.lit(cfg.end), days)  # for the discharge to lie within the dates
    admit = F.date_add(F.lit(cfg.start), F.floor(u("admit") * (F.datediff(last, F.lit(cfg.start)) + 1)).cast("int"))

    def happens(name: str, outcome: Outcome) -> Column:
        return (u(name) < outcome.chance(normal(seed, name, code), F.col("patient_age"), days)).cast("int")

    died, comp = happens("death", cfg.death), happens("complication", cfg.complication)
    readmit = F.when(died == 1, 0).otherwise(happens("readmission", cfg.readmission))
    noise = normal(seed, "charge", F.col("encounter_id"))
    visit, bed = (F.exp(F.lit(level) + spread * noise) for level, spread in (cfg.visit_charge, cfg.stay_charge))
    charges = F.when(F.col("encounter_type") == "Outpatient", visit).otherwise(bed * F.sqrt(1 + days))
    charges = F.round(charges * F.when(F.col("procedure_code") == "NONE", 0.7).otherwise(1.2), 2)
    paid_share = F.element_at(F.create_map(*[F.lit(x) for pair in cfg.paid_shares for x in pair]), F.col("payer_type"))
    late = u("late") < cfg.late_share
    delay_hours = F.when(late, 24 * (30 + 365 * u("delay"))).otherwise(6 + 330 * u("delay"))
    out = df.select(
        "encounter_id", "patient_id", "provider_id", "facility_id",
        F.col("icd10_code").alias("primary_icd10_code"), F.col("procedure_code").alias("primary_procedure_code"),
        "encounter_type", "payer_type", admit.alias("admit_date"),
        F.date_add(admit, F.col("length_of_stay_days")).alias("discharge_date"),
        "length_of_stay_days", "patient_age", "patient_sex",
        charges.alias("total_charges"),
        F.round(charges * paid_share * (0.85 + 0.3 * u("paid")), 2).alias("total_paid"),
        readmit.alias("readmitted_30d"), died.alias("mortality_flag"), comp.alias("complication_flag"),
        F.when(comp == 1, F.element_at(F.array(*[F.lit(t) for t in COMPLICATION_TYPES]),
                                       (F.floor(u("ctype") * len(COMPLICATION_TYPES)) + 1).cast("int")))
        .alias("complication_type"),
        delay_hours.alias("__delay_h"),
    )
    ingested = (F.col("discharge_date").cast("timestamp")
                + F.make_dt_interval(F.lit(0), F.floor(F.col("__delay_h")).cast("int"), F.lit(0), F.lit(0)))
    return out.withColumn("ingested_at", ingested).withColumn(
        "batch_id", F.datediff(F.to_date("ingested_at"), F.lit(cfg.start)).cast("long")).drop("__delay_h") \
        .select(*[c for c, _, _ in S.ENCOUNTER_COLUMNS])


def generate_star(spark: SparkSession, folder: str, namespace: str = "starlens_synthetic",
                  cfg: GeneratorConfig = GeneratorConfig()) -> DataFrame:
    """Generate encounters against the dimension tables in ``folder`` and
    write the star (fact and four dimensions) with comments and keys."""
    raw = RawStar.read(spark, folder)
    dims = {n: trim_strings(raw.table(n)) for n in ("providers", "facilities", "diagnoses", "procedures")}
    fact = generate(spark, dims["providers"], dims["facilities"], dims["diagnoses"], dims["procedures"], cfg)
    root = stable_path(spark, "synthetic", source_tag(folder), f"seed{cfg.seed}")
    names = {}
    for table, (source, columns, comment) in S.PUBLISHED.items():
        df = fact if table == "fact_encounters" else dims[source]
        names[table], _ = write_checked(spark, df, root, namespace, table, comment, {c: d for c, _, d in columns},
                                        S.RAW_TABLES[source][1], foreign_key_properties(table))
    return spark.table(names["fact_encounters"])


def generate_encounter_star(spark: SparkSession, folder: str) -> DataFrame:
    return generate_star(spark, folder)


# Name parts for generated providers (invented for synthetic data).
GIVEN_NAMES = [
    "Avery", "Blair", "Casey", "Dana", "Eden", "Finley", "Gray", "Harper", "Indra", "Jules",
    "Kai", "Lane", "Morgan", "Noor", "Oakley", "Parker", "Quinn", "Reese", "Sage", "Tatum",
    "Uma", "Vale", "Wren", "Xan", "Yael", "Zion", "Arden", "Briar",
]
FAMILY_NAMES = [
    "Alder", "Birch", "Cedar", "Dunmore", "Ellery", "Fairbanks", "Garland", "Hale", "Ives", "Jarrow",
    "Keswick", "Larkin", "Marlow", "Northcott", "Oakes", "Pemberton", "Quill", "Radley", "Stroud", "Thorne",
    "Upton", "Vance", "Whitlock", "Yardley", "Ashby", "Brandt", "Calloway", "Draper",
]
# The feed's specialties.
SPECIALTIES = ["Cardiology", "Emergency Medicine", "General Surgery", "Hospital Medicine", "Internal Medicine",
               "Nephrology", "Obstetrics", "Oncology", "Orthopedics", "Pulmonary Medicine"]


def permuted(number: Column, size: int, seed: int) -> Column:
    """A number below ``size`` for each number below ``size``, none twice: they
    are multiplied, modulo ``size``, by a number that has no factor in common
    with it. Unique codes so need no comparison of rows."""
    factor = next(k for k in range(int(size * 0.618) + 2 * seed, 3 * size + 2 * seed + 2) if math.gcd(k, size) == 1) % size
    product = number.cast("decimal(20,0)") * F.lit(factor).cast("decimal(18,0)") + F.lit(seed % size).cast("decimal(18,0)")
    return F.pmod(product, F.lit(size).cast("decimal(38,0)")).cast("long")


def home_facility(seed: int, provider_id: Column, facilities: int) -> Column:
    """The number of a provider's facility, from 0."""
    return F.floor(uniform(seed, "home", provider_id) * facilities).cast("int")


def generate_providers(spark: SparkSession, facilities: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """``n`` providers: ids from PRV000000001, an NPI of ten digits that no
    other has, a 'Dr.' name drawn from the name lists (names can repeat), a
    specialty and a home facility among ``facilities``. Runs on ``spark.range``."""
    fac, n_fac = indexed(facilities.select("facility_id"), "facility_id")
    pid = make_id("PRV", F.col("id") + 1, 9)
    base = spark.range(n).select(
        pid.alias("provider_id"), (permuted(F.col("id"), 9_000_000_000, seed) + 1_000_000_000).cast("string").alias("npi"),
        F.concat_ws(" ", F.lit("Dr."), _pick(GIVEN_NAMES, seed, "given", pid), _pick(FAMILY_NAMES, seed, "family", pid))
        .alias("provider_name"),
        _pick(SPECIALTIES, seed, "specialty", pid).alias("specialty"), home_facility(seed, pid, n_fac).alias("__fac"))
    return base.join(fac, base["__fac"] == fac["__i"]).select(
        "provider_id", "npi", "provider_name", "specialty", F.col("facility_id").alias("primary_facility_id"))


# Category values of the lookup dimensions.
CLINICAL_CATEGORIES = ["Behavioral", "Cardiovascular", "Endocrine", "Gastrointestinal", "Infectious",
                       "Maternity", "Oncology", "Orthopedic", "Renal", "Respiratory"]
# ICD-10 chapter letter of each clinical category.
CHAPTER_LETTERS = {"Behavioral": "F", "Cardiovascular": "I", "Endocrine": "E", "Gastrointestinal": "K",
                   "Infectious": "A", "Maternity": "O", "Oncology": "C", "Orthopedic": "M", "Renal": "N",
                   "Respiratory": "J"}
PROCEDURE_CATEGORIES = ["Abdominal Surgery", "Cancer Treatment", "Cardiac Diagnostic", "Cardiac Intervention",
                        "Critical Care", "Emergency Care", "Hospital Care", "Joint Surgery", "Obstetric Care"]
FACILITY_TYPES = {"General Hospital": "Medical Center", "Community Hospital": "Community Hospital",
                  "Outpatient Clinic": "Family Clinic", "Surgical Center": "Surgery Center",
                  "Specialty Center": "Specialty Institute"}
# Regions and the states they cover.
REGIONS = {"Front Range": "CO", "High Plains": "CO", "Canyon Country": "AZ", "North Basin": "WY",
           "Mesa South": "NM", "Big Sky": "MT"}
# Invented place words for facility names.
PLACE_WORDS = ["Aspen", "Birch", "Cobalt", "Dune", "Ember", "Fallow", "Garnet", "Heron", "Iris", "Juniper",
               "Kestrel", "Linden", "Marble", "Nettle", "Opal", "Pine", "Quarry", "Raven", "Sable", "Thistle"]
PLACE_SUFFIXES = ["Springs", "Valley", "Crossing", "Heights", "Point", "Fork", "Bend", "Hollow"]
SEVERITY = ["Acute", "Chronic", "Early", "Recurrent", "Mild", "Severe"]
KNEE_REPLACEMENT_CODE = "27447"


def _pick(values, seed: int, draw: str, ident: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (F.floor(uniform(seed, draw, ident) * len(values)) + 1).cast("int"))


def diagnosis_code(number: Column, seed: int) -> Column:
    """The code of a diagnosis by its number from 0: the chapter of its category,
    and within it a count that no other has."""
    category = F.element_at(F.array(*map(F.lit, CLINICAL_CATEGORIES)), (number % len(CLINICAL_CATEGORIES) + 1).cast("int"))
    letter = F.element_at(F.create_map(*[F.lit(x) for kv in CHAPTER_LETTERS.items() for x in kv]), category)
    return F.concat(letter, (10 + F.floor(uniform(seed, "dx", number.cast("string")) * 90)).cast("string"), F.lit("."),
                    (F.floor(number / len(CLINICAL_CATEGORIES)) + 1).cast("string"))


def procedure_code(number: Column, seed: int) -> Column:
    """The code of a procedure by its number from 0: NONE, the knee replacement,
    then other codes of five digits."""
    other = permuted(number, 89_999, seed) + 10_000  # all but one of those codes
    other = F.when(other < int(KNEE_REPLACEMENT_CODE), other).otherwise(other + 1)
    return F.when(number == 0, "NONE").when(number == 1, KNEE_REPLACEMENT_CODE).otherwise(other.cast("string"))


def generate_lookups(spark: SparkSession, n_facilities: int = 30, n_diagnoses: int = 43, n_procedures: int = 30,
                     seed: int = 42) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Facilities, diagnoses and procedures built by rule on ``spark.range``:
    keys are unique by construction; the first two procedures are ``NONE``
    (category 'None') and the total knee replacement ``27447``."""
    fid = make_id("FAC", F.col("id") + 1, 3)
    ftype = _pick(list(FACILITY_TYPES), seed, "ftype", fid)
    place = F.concat_ws(" ", _pick(PLACE_WORDS, seed, "place", fid), _pick(PLACE_SUFFIXES, seed, "suffix", fid))
    region = _pick(list(REGIONS), seed, "region", fid)
    facilities = spark.range(n_facilities).select(
        fid.alias("facility_id"),
        F.concat_ws(" ", place, F.element_at(F.create_map(*[F.lit(x) for kv in FACILITY_TYPES.items() for x in kv]),
                                             ftype)).alias("facility_name"),
        ftype.alias("facility_type"), place.alias("city"),
        F.element_at(F.create_map(*[F.lit(x) for kv in REGIONS.items() for x in kv]), region).alias("state"),
        region.alias("region"))
    i = F.col("id")
    category = F.element_at(F.array(*map(F.lit, CLINICAL_CATEGORIES)), (i % len(CLINICAL_CATEGORIES) + 1).cast("int"))
    diagnoses = spark.range(n_diagnoses).select(
        diagnosis_code(i, seed).alias("icd10_code"),
        F.concat_ws(" ", _pick(SEVERITY, seed, "severity", i.cast("string")), F.lower(category),
                    F.lit("condition")).alias("icd10_description"),
        category.alias("clinical_category"))
    kind = F.element_at(F.array(*map(F.lit, PROCEDURE_CATEGORIES)), (i % len(PROCEDURE_CATEGORIES) + 1).cast("int"))
    code = procedure_code(i, seed)
    procedures = spark.range(n_procedures).select(
        code.alias("procedure_code"),
        F.when(i == 0, "No procedure").when(i == 1, "Knee joint replacement, total").otherwise(
            F.concat_ws(" ", F.lit("Procedure"), code, F.lit("-"), F.lower(kind))).alias("procedure_description"),
        F.when(i == 0, "None").when(i == 1, "Joint Surgery").otherwise(kind).alias("procedure_category"))
    return facilities, diagnoses, procedures


@dataclass(frozen=True)
class StarSize:
    """How many rows each table gets."""

    encounters: int
    providers: int
    facilities: int
    diagnoses: int
    procedures: int

    @classmethod
    def of(cls, raw: RawStar) -> StarSize:
        """The numbers of distinct keys in existing tables."""
        return cls(**{name: max(1, raw.table(name).agg(F.countDistinct(key)).first()[0])
                      for name, (_, key) in S.RAW_TABLES.items()})


def whole_star(spark: SparkSession, size: StarSize, cfg: GeneratorConfig = GeneratorConfig()) -> RawStar:
    """A star made from nothing but ``size`` and ``cfg``.

    Everything about an encounter, the keys of its dimension rows included,
    follows from its number, so tasks make their share without reading or
    exchanging anything. A few providers treat many more patients than others.
    """
    seed = cfg.seed
    facilities, diagnoses, procedures = generate_lookups(spark, size.facilities, size.diagnoses, size.procedures, seed)
    providers = generate_providers(spark, facilities, size.providers, seed)
    tasks = max(spark.sparkContext.defaultParallelism, size.encounters // 1_000_000)
    numbered = spark.range(1, size.encounters + 1, 1, tasks).select(make_id("ENC", "id", 8).alias("encounter_id"))
    u = lambda draw, n: F.floor(uniform(seed, draw, F.col("encounter_id")) * n)
    provider = F.floor(F.pow(uniform(seed, "provider", F.col("encounter_id")), F.lit(1.5)) * size.providers)
    rows = numbered.withColumn("provider_id", make_id("PRV", provider + 1, 9)).select(
        "encounter_id", "provider_id", *patients(cfg, size.encounters),
        make_id("FAC", home_facility(seed, F.col("provider_id"), size.facilities) + 1, 3).alias("facility_id"),
        diagnosis_code(u("dx", size.diagnoses), seed).alias("icd10_code"),
        procedure_code(u("px", size.procedures), seed).alias("procedure_code"))
    return RawStar(outcomes(rows, cfg), providers, facilities, diagnoses, procedures)


WHOLE_STAR_COLUMNS = [
    "encounter_id", "patient_id", "provider_id", "npi", "provider_name", "specialty", "facility_id", "facility_name",
    "facility_type", "city", "state", "region", "primary_icd10_code", "icd10_description", "clinical_category",
    "primary_procedure_code", "procedure_description", "procedure_category", "encounter_type", "payer_type", "admit_date",
    "discharge_date", "length_of_stay_days", "patient_age", "patient_sex", "total_charges", "total_paid", "readmitted_30d",
    "mortality_flag", "complication_flag", "complication_type"]


def write_whole_star(spark: SparkSession, size: StarSize, namespace: str = "starlens_generated",
                     cfg: GeneratorConfig = GeneratorConfig()) -> DataFrame:
    """Generate and write all five tables with comments and keys, in place of
    those written before, and return the encounters with their dimensions."""
    made = whole_star(spark, size, cfg)
    root = stable_path(spark, "generated", namespace)
    for table, (source, columns, comment) in S.PUBLISHED.items():
        write_checked(spark, made.table(source), root, namespace, table, comment, {c: d for c, _, d in columns},
                      S.RAW_TABLES[source][1], foreign_key_properties(table))
    star = EncounterStar.published(spark, namespace)
    return star.wide(*[c for c in WHOLE_STAR_COLUMNS if c not in star.fact_columns]).select(WHOLE_STAR_COLUMNS)


def generate_whole_star(spark: SparkSession, folder: str) -> DataFrame:
    """A synthetic star as large as the tables in ``folder``, of which only the
    numbers of keys are used."""
    return write_whole_star(spark, StarSize.of(RawStar.read(spark, folder)))
