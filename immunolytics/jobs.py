"""One function per named query: ``(spark, data_dir) -> DataFrame``.

Each reads the raw extracts in ``data_dir`` and returns the lazy result of one
job. Analyses run over the curated layer (cleaned extracts and dimensions,
materialised once per snapshot of the extracts, see
:mod:`immunolytics.plans.curated`); profiling and ingest read the raw extracts. Jobs that
write (warehouse load, CSV export, staging ingest) write under the session's
warehouse and checkpoint locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immunolytics.plans import (
    analyses, cleaning, code_recovery, constraints, explore, load, measures, named_analyses, outcomes, planning, profile, quarantine, refresh,
    releases, tracking,
)
from immunolytics.plans.curated import curated, kept, snapshot_keys
from immunolytics.schemas import RAW_TABLES
from immunolytics.sources import staging
from immunolytics.sources.raw import read_extract, read_raw, table_path
from immunolytics.sources.warehouse import publish, saved_table, write_version

FACTS, ROLLUPS, RELEASES, ACCEPTED, ANALYSES, REFRESHED, RECOVERED = (
    f"immunolytics_{x}" for x in ("facts", "rollups", "releases", "accepted", "analyses", "refreshed", "recovered")
)


def clean_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned coverage rows."""
    return curated(spark, data_dir).cleaned.coverage


def clean_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned incidence-rate rows."""
    return curated(spark, data_dir).cleaned.incidence


def clean_reported_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reported-case rows."""
    return curated(spark, data_dir).cleaned.cases


def clean_vaccine_introduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned vaccine-introduction status rows."""
    return curated(spark, data_dir).cleaned.introduction


def clean_vaccine_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned vaccine-schedule rows."""
    return curated(spark, data_dir).cleaned.schedule


def rollup_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region, income-group and global rollup rows, kept apart from the star schema.

    Each extract's rollup rows are also written as a catalog table with all raw columns.
    """
    raw = read_raw(spark, data_dir)
    publish(spark, ROLLUPS, write_version(spark, ROLLUPS, load.rollup_tables(raw)))
    return cleaning.rollups_long(raw)


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country dimension."""
    return curated(spark, data_dir).star.dim_country


def dim_antigen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Antigen dimension."""
    return curated(spark, data_dir).star.dim_antigen


def dim_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disease dimension."""
    return curated(spark, data_dir).star.dim_disease


def dim_vaccine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccine dimension."""
    return curated(spark, data_dir).star.dim_vaccine


def fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage fact with dense ids in file order, written as a catalog table."""
    return saved_table(curated(spark, data_dir).star.fact_coverage, FACTS, "fact_coverage")


def fact_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence fact with dense ids in file order, written as a catalog table."""
    return saved_table(curated(spark, data_dir).star.fact_incidence, FACTS, "fact_incidence")


def fact_reported_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported-cases fact with dense ids in file order, written as a catalog table."""
    return saved_table(curated(spark, data_dir).star.fact_reported_cases, FACTS, "fact_reported_cases")


def fact_vaccine_introduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccine-introduction fact with dense ids in file order, written as a catalog table."""
    return saved_table(curated(spark, data_dir).star.fact_vaccine_introduction, FACTS, "fact_vaccine_introduction")


def fact_vaccine_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccine-schedule fact with dense ids in file order, written as a catalog table."""
    return saved_table(curated(spark, data_dir).star.fact_vaccine_schedule, FACTS, "fact_vaccine_schedule")


def _analysis(fn, with_ids: bool = False):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        tables = curated(spark, data_dir)
        return fn(tables.star if with_ids else tables.unnumbered)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


coverage_vs_incidence = _analysis(analyses.coverage_vs_incidence)
dose_dropoff = _analysis(analyses.dose_dropoff)
booster_trend = _analysis(analyses.booster_trend)
coverage_by_target_size = _analysis(analyses.coverage_by_target_size)
incidence_despite_coverage = _analysis(analyses.incidence_despite_coverage)
cases_around_introduction = _analysis(analyses.cases_around_introduction)
cases_first_vs_last = _analysis(analyses.cases_first_vs_last)
pct_target_covered = _analysis(analyses.pct_target_covered)
introduction_timeline = _analysis(analyses.introduction_timeline)
low_coverage_despite_availability = _analysis(analyses.low_coverage_despite_availability)
low_coverage_countries_distinct = _analysis(analyses.low_coverage_countries_distinct, with_ids=True)
priority_gaps = _analysis(analyses.priority_gaps)
incidence_by_region = _analysis(analyses.incidence_by_region)
regional_coverage = _analysis(analyses.regional_coverage)
campaign_trend = _analysis(analyses.campaign_trend)
target_progress = _analysis(analyses.target_progress)
load_sanity = _analysis(analyses.load_sanity)
first_introductions = _analysis(analyses.first_introductions)

dropoff_trend_by_region = _analysis(outcomes.dropoff_trend_by_region)
intro_effect_on_cases = _analysis(outcomes.intro_effect_on_cases)
missed_people = _analysis(outcomes.missed_people)
outbreak_years = _analysis(outcomes.outbreak_years)
vaccine_reach_by_region = _analysis(outcomes.vaccine_reach_by_region)
dashboard_coverage_cube = _analysis(planning.dashboard_coverage_cube)
dose_demand_forecast = _analysis(planning.dose_demand_forecast)
within_country_association = _analysis(planning.within_country_association)

forecast_accuracy = _analysis(tracking.forecast_accuracy)
disease_free_periods = _analysis(tracking.disease_free_periods)
schedule_patterns = _analysis(tracking.schedule_patterns)


def rollup_case_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied regional and global case totals against the countries' own reports."""
    rollups = cleaning.rollup_rows(read_raw(spark, data_dir).cases)
    return planning.rollup_case_reconciliation(rollups, curated(spark, data_dir).star)


def merge_coverage_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coverage fact brought up to date with the later release, written as a catalog table."""
    release = read_extract(spark, table_path(data_dir, "coverage_release_data"), "coverage_data")
    merged = releases.merge_coverage_release(
        curated(spark, data_dir).cleaned.coverage, cleaning.clean_coverage(release, keep_copies=True)
    )
    return saved_table(merged.drop("coverage_category_description"), RELEASES, "fact_coverage")


def coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each coverage value across the extract and the later release, written as a catalog table."""
    raw = [read_extract(spark, table_path(data_dir, t), "coverage_data", spread_rows=True) for t in ("coverage_data", "coverage_release_data")]
    history = releases.coverage_history([cleaning.clean_coverage(df, keep_copies=True) for df in raw])
    return saved_table(history, RELEASES, "coverage_history")


def recover_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without a country code and the code that their name gives; the five cleaned tables are written with it filled in.

    The tables are published together, beside the codes of each name.
    """
    keys = snapshot_keys(spark, data_dir)
    raw, cleaned = read_raw(spark, data_dir, spread_rows=True), curated(spark, data_dir).cleaned
    tables = dict(zip(RAW_TABLES, (
        cleaned.coverage, cleaned.incidence, cleaned.cases,
        kept(spark, "all_introduction", keys["vaccine_introduction_data"], lambda: cleaning.clean_vaccine_introduction(raw.introduction, keep_uncoded=True)),
        kept(spark, "all_schedule", keys["vaccine_schedule_data"], lambda: cleaning.clean_vaccine_schedule(raw.schedule, keep_uncoded=True)),
    )))
    locations = write_version(spark, RECOVERED, {"codes_by_name": code_recovery.codes_by_name(tables)})
    names = spark.read.parquet(locations["codes_by_name"])
    publish(spark, RECOVERED, locations | write_version(spark, RECOVERED, {t: code_recovery.filled(df, names) for t, df in tables.items()}))
    return code_recovery.rows_without_code(tables, names)


def refresh_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star schema brought up to date from the later releases, redoing only what has changed."""
    return refresh.refresh_star_schema(spark, data_dir, REFRESHED)


def denominator_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence rows of the extract and the later release whose rate has an unusual base."""
    release = read_extract(spark, table_path(data_dir, "incidence_release_data"), "incidence_rate_data")
    cleaned = {"incidence_rate_data": curated(spark, data_dir).cleaned.incidence, "incidence_release_data": cleaning.clean_incidence(release)}
    return releases.denominator_check(cleaned)


def load_star_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star without the rows that break its keys or NOT NULL columns; those are set aside."""
    cur = curated(spark, data_dir)
    return quarantine.load_star_with_quarantine(cur.star, cur.cleaned, ACCEPTED)


def publish_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analyses under lasting catalog names, with the size of each result as another session sees it."""
    return named_analyses.publish_analyses(curated(spark, data_dir).star, ANALYSES)


coverage_trend = _analysis(explore.coverage_trend)
global_association_series = _analysis(explore.global_association_series)
global_association_corr = _analysis(explore.global_association_corr)
dropoff_latest_by_country = _analysis(explore.dropoff_latest_by_country)
dropoff_box_by_region = _analysis(explore.dropoff_box_by_region)
dropoff_global_median = _analysis(explore.dropoff_global_median)
worst_dropoff_countries = _analysis(explore.worst_dropoff_countries)
booster_uptake_admin = _analysis(explore.booster_uptake_admin)
region_ranking = _analysis(explore.region_ranking)
lowest_countries = _analysis(explore.lowest_countries)
adoption_curve = _analysis(explore.adoption_curve)
target_coverage_extremes = _analysis(explore.target_coverage_extremes)
priority_comparison = _analysis(explore.priority_comparison)
case_trend = _analysis(explore.case_trend)
country_year_association_pairs = _analysis(explore.country_year_association_pairs)
country_year_association_corr = _analysis(explore.country_year_association_corr)
method_spread = _analysis(explore.method_spread)
top_burden = _analysis(explore.top_burden)
indicator_correlations = _analysis(explore.indicator_correlations)
pair_sample = _analysis(explore.pair_sample)
pair_density = _analysis(explore.pair_density)

coverage_measures = _analysis(measures.coverage_measures)
disease_measures = _analysis(measures.disease_measures)
yoy_coverage_change = _analysis(measures.yoy_coverage_change)
overview_kpis = _analysis(measures.overview_kpis)
country_map = _analysis(measures.country_map)
regions_vs_target = _analysis(measures.regions_vs_target)
country_dropoff = _analysis(measures.country_dropoff)
above_median_despite_coverage = _analysis(measures.above_median_despite_coverage)
coverage_forecast_2030 = _analysis(measures.coverage_forecast)
schedule_detail = _analysis(measures.schedule_detail, with_ids=True)
dashboard_cards = _analysis(measures.dashboard_cards)


def _profile(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(read_raw(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


raw_preview = _profile(profile.raw_preview)
table_overview = _profile(profile.table_overview)
duplicate_count = _profile(profile.duplicate_count)
null_counts = _profile(profile.null_counts)
missingness_map = _profile(profile.missingness_map)
describe_columns = _profile(profile.describe_columns)
distinct_counts = _profile(profile.distinct_counts)


def _scratch(spark: SparkSession, kind: str, data_dir: str) -> str:
    """A per-source folder under the warehouse for a job's written output."""
    import hashlib

    from immunolytics.session import warehouse_dir

    key = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return f"{warehouse_dir(spark)}/immunolytics_{kind}/{key}"


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the star schema's keys, NOT NULL columns, foreign keys and text lengths."""
    return constraints.check_constraints(curated(spark, data_dir).star)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per cleaning stage, written as a table and read back."""
    raw = read_raw(spark, data_dir)
    cur = curated(spark, data_dir)
    path = _scratch(spark, "audit", data_dir)
    load.cleaning_audit(raw, cur.cleaned, cur.star.dim_country).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning and load job; the warehouse is replaced only when the star is valid."""
    cur = curated(spark, data_dir)
    return load.build_star_schema(spark, read_raw(spark, data_dir), prepared=(cur.cleaned, cur.star))


def export_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV round trip of the star and rollup tables."""
    raw = read_raw(spark, data_dir)
    star = curated(spark, data_dir).star
    return load.export_cleaned_csv(spark, star, load.rollup_tables(raw), _scratch(spark, "csv", data_dir))


def ingest_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the five extracts with declared schemas; summary per table and source file."""
    locations = staging.stage_batch(spark, data_dir, _scratch(spark, "staging", data_dir))
    return staging.ingest_summary(staging.read_staged(spark, locations))


def ingest_raw_extracts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage extract files incrementally from ``data_dir`` as a landing folder; summary per source file."""
    from immunolytics.session import checkpoint_dir
    from immunolytics.streaming.ingest import stream_stage

    import hashlib

    staging_root = _scratch(spark, "stream", data_dir)
    # The checkpoint belongs to its staging folder: a new staging location starts a new checkpoint.
    key = hashlib.sha1(staging_root.encode()).hexdigest()[:16]
    locations = stream_stage(spark, data_dir, staging_root, f"{checkpoint_dir(spark)}/immunolytics_stream/{key}")
    return staging.ingest_summary(staging.read_staged(spark, locations), with_range=False)
