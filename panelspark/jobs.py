"""Ready-to-run jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs from that
folder and returns a lazy ``DataFrame``; the caller decides whether to collect,
write or explain it. Jobs that are defined by side effects (landing, loading,
refreshing) perform them in the session's shared work folder and return their
report.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import is_finite
from panelspark.operators import dependencies, quality, revisions, series
from panelspark.operators.panel import dealt_by
from panelspark.plans import clean, comparisons, diagnostics, incremental, ingest, layers, marts, refresh
from panelspark.sources import landed, landing, source_files, tables
from panelspark.sources.tables import read_table
from panelspark.streaming import jobs as stream_jobs


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.stage(read_table(spark, tables_dir, "panel_raw"))


def table_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where the tables built from the input folder ``tables_dir`` are stored, in the shared work folder."""
    place = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{tables.shared_dir(spark)}/tables-{place}"


def _publish(spark: SparkSession, tables_dir: str, name: str, df: DataFrame,
             order: list[str] | None = None) -> DataFrame:
    """Replace the table ``name`` (stored in ``order`` when given) and return it as written.

    Tables lie in one folder for each input folder, so later builds replace them where their
    readers look for them.
    """
    return tables.publish(df, f"{table_folder(spark, tables_dir)}/{name}", order or ())[0]


def stage_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging built from the raw panel (one row per raw row), stored clustered by code and year."""
    return _publish(spark, tables_dir, "staging", _staged(spark, tables_dir), ["country_code", "year"])


def regional_gdp_growth_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense yearly regional GDP, gaps carried forward, edges zero; stored by year and region."""
    return _publish(spark, tables_dir, "growth", marts.regional_gdp_growth(_staged(spark, tables_dir), "forward"),
                    layers.MART_ORDER["growth"])


def regional_gdp_growth_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense yearly regional GDP, gaps filled on straight lines, edges zero; stored by year and region."""
    return _publish(spark, tables_dir, "growth_linear",
                    marts.regional_gdp_growth(_staged(spark, tables_dir), "linear"), layers.MART_ORDER["growth"])


def regional_gdp_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional GDP, world GDP and share per year from 1960; stored by year and region."""
    return _publish(spark, tables_dir, "share", marts.regional_gdp_share(_staged(spark, tables_dir)),
                    layers.MART_ORDER["share"])


def gdp_bubble_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country, per-year total GDP for a map; stored and returned by country and year."""
    order = layers.MART_ORDER["bubble"]
    return _publish(spark, tables_dir, "bubble", marts.gdp_bubble_map(_staged(spark, tables_dir)), order).orderBy(*order)


def country_peak_gdp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak total GDP per country code and name."""
    return marts.country_peak_gdp(_staged(spark, tables_dir))


def densify_region_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region x year grid of summed GDP before gap filling."""
    return marts.densify_region_year(_staged(spark, tables_dir))


def regional_gdp_nearest_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest known regional GDP cell on each side of every grid cell."""
    return marts.regional_gdp_nearest_bounds(_staged(spark, tables_dir))


# --- quality reports ----------------------------------------------------------


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "check_rules")


def _layers(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return layers.build_layers(read_table(spark, tables_dir, "panel_raw"))


def quality_report_from_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw layer's declared rules evaluated over the raw panel."""
    return layers.layer_report(read_table(spark, tables_dir, "panel_raw"), _rules(spark, tables_dir), "raw",
                               ("rule_id", "table_name", "check_name", "column_name", "violations", "passed"))


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-layer check results."""
    return layers.layer_report(read_table(spark, tables_dir, "panel_raw"), _rules(spark, tables_dir), "raw")


def staging_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging-layer check results, with whether each rule blocks later layers."""
    return layers.layer_report(_staged(spark, tables_dir), _rules(spark, tables_dir), "staging",
                               ("rule_id", "check_name", "column_name", "violations", "passed", "blocking"))


def growth_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth-mart check results."""
    return layers.layer_report(_layers(spark, tables_dir)["growth"], _rules(spark, tables_dir), "growth")


def share_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share-mart check results."""
    return layers.layer_report(_layers(spark, tables_dir)["share"], _rules(spark, tables_dir), "share")


def _dealt_bubble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bubble mart of rows dealt by country, so that neither its join nor counts per country sort or hold many rows in a task."""
    return marts.gdp_bubble_map(dealt_by(_staged(spark, tables_dir), "country_code"))


def bubble_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bubble-mart check results."""
    return layers.layer_report(_dealt_bubble(spark, tables_dir), _rules(spark, tables_dir), "bubble")


def invalid_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows breaking at least one raw rule, with the rule ids; written beside the raw table."""
    bad = layers.invalid_rows(read_table(spark, tables_dir, "panel_raw"), _rules(spark, tables_dir), "raw")
    return _publish(spark, tables_dir, "raw_invalid", bad)


def invalid_staging_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows breaking at least one row-level staging rule, with the rule ids; written beside staging."""
    bad = layers.invalid_rows(_staged(spark, tables_dir), _rules(spark, tables_dir), "staging",
                              ("not_null", "positive", "min", "max", "forbidden_value", "pattern"))
    return _publish(spark, tables_dir, "staging_invalid", bad)


def invalid_check_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared rules that cannot be evaluated as written."""
    return quality.invalid_check_rules(_rules(spark, tables_dir))


def mart_key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate grain keys per mart."""
    t = _layers(spark, tables_dir)
    return diagnostics.mart_key_uniqueness(t["growth"], t["share"], _dealt_bubble(spark, tables_dir))


def layer_gate_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which layers a full refresh builds, and the failing rules of each built layer."""
    report, built = layers.gate_report(_layers(spark, tables_dir), _rules(spark, tables_dir), layers.LAYER_ORDER)
    rules = _rules(spark, tables_dir).select("rule_id", "blocking")
    per_layer = report.join(rules, "rule_id").groupBy("table_name").agg(
        F.count_if(~F.col("passed")).alias("failed_rules"),
        F.count_if(~F.col("passed") & F.col("blocking")).alias("failed_blocking"),
    )
    status = spark.createDataFrame([(name, built[name]) for name in layers.LAYER_ORDER], "layer string, built boolean")
    joined = status.join(per_layer, status.layer == per_layer.table_name, "left")
    return joined.select(
        "layer", "built",
        F.when(F.col("built"), F.coalesce("failed_rules", F.lit(0))).cast("long").alias("failed_rules"),
        F.when(F.col("built"), F.coalesce("failed_blocking", F.lit(0))).cast("long").alias("failed_blocking"),
    )


# --- check details and coverage -----------------------------------------------


def code_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes with several names or regions, and the values found."""
    return diagnostics.code_name_conflicts(_staged(spark, tables_dir))


def year_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and entities per year."""
    return diagnostics.year_row_counts(_staged(spark, tables_dir))


def balanced_panel_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every year holds the same number of rows."""
    return diagnostics.balanced_panel_status(_staged(spark, tables_dir))


def share_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the total of regional shares and whether it is about 100."""
    return diagnostics.share_year_totals(marts.regional_gdp_share(_staged(spark, tables_dir)))


def share_sum_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years whose regional shares do not add up to about 100."""
    return diagnostics.share_sum_violations(marts.regional_gdp_share(_staged(spark, tables_dir)))


def duplicate_staging_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging keys held by more than one row."""
    return diagnostics.duplicate_staging_keys(_staged(spark, tables_dir))


def code_pattern_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes that are not three capitals."""
    return diagnostics.code_pattern_violations(_staged(spark, tables_dir))


def fractional_measures_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, rows whose measures are not whole numbers."""
    return diagnostics.fractional_measures_by_run(read_table(spark, tables_dir, "panel_raw"))


def bubble_row_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes whose several names repeat their bubble rows."""
    return diagnostics.bubble_row_multiplicity(_staged(spark, tables_dir))


def panel_year_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar year from the first to the last, with row counts."""
    return diagnostics.panel_year_spine(_staged(spark, tables_dir))


def region_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct regions with row counts."""
    return diagnostics.region_list(_staged(spark, tables_dir))


def entity_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code, its span of years and the gaps inside it."""
    return diagnostics.entity_year_coverage(_staged(spark, tables_dir))


def missing_country_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years missing inside each code's span."""
    return diagnostics.missing_country_years(_staged(spark, tables_dir))


def world_gdp_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """World GDP per year with reporting entities and rows."""
    return diagnostics.world_gdp_by_year(_staged(spark, tables_dir))


def regional_gdp_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population-weighted GDP per capita per region and year."""
    return diagnostics.regional_gdp_per_capita(_staged(spark, tables_dir))


# --- derived series -------------------------------------------------------------


def regional_population_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense yearly regional population, gaps carried forward."""
    return diagnostics.regional_population_forward(_staged(spark, tables_dir))


def regional_population_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional population shares per year from 1960."""
    return diagnostics.regional_population_share(_staged(spark, tables_dir))


def country_share_of_region_gdp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of its region's GDP per year from 1960."""
    return diagnostics.country_share_of_region_gdp(_staged(spark, tables_dir))


def country_gdp_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense yearly GDP per country, gaps carried forward."""
    return diagnostics.country_gdp(_staged(spark, tables_dir), "forward")


def country_gdp_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense yearly GDP per country, gaps filled on straight lines."""
    return diagnostics.country_gdp(_staged(spark, tables_dir), "linear")


def regional_gdp_growth_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of the gap-filled regional GDP level."""
    return diagnostics.regional_gdp_growth_rate(marts.regional_gdp_growth(_staged(spark, tables_dir), "forward"))


def approx_entities_per_region_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate reporting entities per region and year."""
    return diagnostics.approx_entities_per_region_year(_staged(spark, tables_dir))


def approx_gdppc_median_by_region_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median GDP per capita per region and year."""
    return diagnostics.approx_gdppc_median_by_region_year(_staged(spark, tables_dir))


def canonical_entity_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned name and region per code."""
    return diagnostics.canonical_entity_names(_staged(spark, tables_dir))


def region_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw region spellings grouped by the region they stand for."""
    return diagnostics.region_spelling_variants(read_table(spark, tables_dir, "panel_raw"))


def find_column_dependencies(spark: SparkSession, tables_dir: str, max_broken: float = 0.02) -> DataFrame:
    """Which staging columns determine which others, with the rows that break each rule."""
    return dependencies.column_dependencies(_staged(spark, tables_dir), max_broken)


def fill_long_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of all readings per second as one series, with gaps carried forward and filled on straight lines."""
    second = F.expr("timestampdiff(SECOND, timestamp_ntz'1970-01-01 00:00:00', cast(ts as timestamp_ntz))")
    readings = read_table(spark, tables_dir, "events").where(F.col("ts").isNotNull() & is_finite(F.col("value").cast("double")))
    totals = readings.groupBy(second.alias("x")).agg(F.sum(F.col("value").cast("double")).alias("y"))
    return series.fill_gaps(totals).withColumnsRenamed({"x": "second", "y": "total"})


# --- landing and loading --------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "land_runs")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "panel_raw")


def landing_zone(spark: SparkSession, tables_dir: str) -> str:
    """The folder in which every landing and refresh of these tables keeps the files it landed."""
    return f"{table_folder(spark, tables_dir)}-landing"


def land_source_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing path, the kept run and its attempts; lands each kept file once into the shared folder."""
    zone = landing_zone(spark, tables_dir)
    landing.land_new_files(_runs(spark, tables_dir), _lines(spark, tables_dir), zone)
    return landing.land_once_summary(_runs(spark, tables_dir))


def landing_status_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing path, attempts by outcome and the run kept under the write-once rule."""
    return landing.landing_status(_runs(spark, tables_dir))


def retry_unfinished_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths never landed whose latest attempt failed or stopped."""
    return landing.retry_list(_runs(spark, tables_dir))


def load_raw_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows parsed from every landed file; written (replacing) with the quarantine beside it."""
    return ingest.load_raw_table(_lines(spark, tables_dir), table_folder(spark, tables_dir))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that cannot become raw rows, with the reason; written beside the raw table."""
    return _publish(spark, tables_dir, "quarantine", landed.quarantine_malformed(_lines(spark, tables_dir)))


def landed_file_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file's header checked against the raw schema."""
    return landed.file_schemas(_lines(spark, tables_dir))


def load_reconciliation_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, its lines reconciled with loaded, blank and quarantined lines."""
    return landed.reconcile_by_run(_lines(spark, tables_dir))


def load_new_landed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of landed files whose run is not yet in the raw panel, appended once to the raw parts.

    The appended parts and the record of loaded runs live in the shared work
    folder; running this again appends nothing and returns the same rows.
    """
    state = _continued(spark, tables_dir, "append", ("panel_raw", "landed_lines"))
    raw_dir, manifest_dir = f"{state}/raw", f"{state}/loaded_runs"
    ingest.append_new_runs(_lines(spark, tables_dir), raw_dir, manifest_dir, f"{state}/quarantine",
                           loaded_raw=_raw(spark, tables_dir))
    appended = ingest.read_appended_raw(spark, raw_dir, manifest_dir)
    return appended if appended is not None else ingest.new_run_rows(_lines(spark, tables_dir),
                                                                     _raw(spark, tables_dir))


def _landed_source_files(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Land what has not landed yet; returns the verdict on each fetch and the landed files."""
    fetches, zone = read_table(spark, tables_dir, "source_files"), f"{table_folder(spark, tables_dir)}-files"
    judged = source_files.judge_fetches(fetches)
    source_files.land_files(fetches, judged, zone)
    return judged, source_files.landed_files(spark, judged, zone)


def land_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch, whether its path landed with it and why not; the first intact body of each path becomes a file."""
    return _landed_source_files(spark, tables_dir)[0]


def load_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of all landed source files, line breaks in quotes included; written (replacing) with a quarantine."""
    return source_files.load_files(_landed_source_files(spark, tables_dir)[1], table_folder(spark, tables_dir))


# --- clean staging and published report tables -----------------------------------


def stage_clean_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging with one clean row for every country and year; written with a quarantine of invalid raw rows."""
    return clean.stage_clean(_raw(spark, tables_dir), table_folder(spark, tables_dir))


def published_marts(spark: SparkSession) -> str:
    """The folder in which dashboards find the report tables, whatever they were built from."""
    return f"{tables.shared_dir(spark)}/marts"


def publish_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean staging and the three report tables from it, published; returns their rows and GDP per year."""
    clean.publish_marts(stage_clean_panel(spark, tables_dir), published_marts(spark))
    return clean.published_years(spark, published_marts(spark))


def refresh_from_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land, load, clean, check and publish fetched files; returns how much of each reaches the report tables.

    The declared rules judge staging, then the published tables; their report is the table ``source_report``.
    """
    place, rules = table_folder(spark, tables_dir), _rules(spark, tables_dir)
    judged, files = _landed_source_files(spark, tables_dir)
    raw = source_files.load_files(files, place)
    landed_at = read_table(spark, tables_dir, "source_files").select("file_id", "fetched_at")
    staging = clean.stage_clean(clean.as_deliveries(raw, landed_at), f"{place}/from-files")
    report = quality.quality_report(staging, rules, "staging")
    if not report.where("blocking and not coalesce(passed, false)").count():
        clean.publish_marts(staging, published_marts(spark))
        for layer, name in zip(layers.MARTS, clean.MARTS, strict=True):
            report = report.union(quality.quality_report(tables.published(spark, f"{published_marts(spark)}/{name}"), rules, layer))
    tables.publish(report.coalesce(1), f"{place}/source_report")
    unloaded = tables.published(spark, f"{place}/source_quarantine").select("file_id")
    records = raw.select("file_id").union(unloaded).groupBy("file_id").agg(F.count("*").alias("records"))
    return clean.follow_files(judged, records, raw, landed_at)


def _clean_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean staging for readers that don't publish it."""
    return clean.clean_staging(_raw(spark, tables_dir).where(F.size(clean.faults()) == 0))


def regional_gdp_change_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's GDP change, split into codes known both times and codes that start or stop reporting."""
    return comparisons.regional_gdp_change_sources(_clean_panel(spark, tables_dir))


def world_income_inequality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unequal income is between countries in each year, and how much of that lies between regions."""
    return comparisons.world_income_inequality(_clean_panel(spark, tables_dir))


def country_income_setbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each country's GDP per capita fell below its earlier peak, how deep it fell and when it recovered."""
    return comparisons.country_income_setbacks(_clean_panel(spark, tables_dir))


# --- revisions -----------------------------------------------------------------


def merge_panel_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current panel: one row per country and year with its latest loaded version.

    Runs not merged yet are upserted into the stored current table (by year and key bucket);
    runs already merged are skipped, so merging the same rows again changes nothing.
    """
    state = _continued(spark, tables_dir, "current", ("panel_raw",))
    incremental.apply_new_runs(_raw(spark, tables_dir), state, with_share=False)
    return incremental.current_panel(spark, state)


def distinct_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw row once with its number of copies."""
    return revisions.distinct_rows(_raw(spark, tables_dir))


def panel_as_of(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """The current panel as it stood at ``cutoff``.

    Without a cutoff, the panel as it stood just before the latest delivering run
    was loaded: the latest load time of all earlier runs.
    """
    raw = _raw(spark, tables_dir)
    if cutoff is None:
        last_run = raw.agg(F.max("run_id")).first()[0]
        cutoff = raw.where(F.col("run_id") < F.lit(last_run)).agg(F.max("loaded_at")).first()[0]
    if cutoff is None:
        return revisions.panel_as_of(raw.limit(0), F.lit(None).cast("timestamp"))
    return revisions.panel_as_of(raw, cutoff)


def panel_revision_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered in more than one distinct version."""
    return revisions.revision_log(_raw(spark, tables_dir))


def revisions_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, keys brought new, keys revised and late rows."""
    return revisions.revisions_by_run(_raw(spark, tables_dir))


def stage_current_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging built from the merged current panel; written clustered by code and year."""
    staged = marts.stage(revisions.merge_current(_raw(spark, tables_dir)))
    return _publish(spark, tables_dir, "current_staging", staged, ["country_code", "year"])


# --- refreshes ------------------------------------------------------------------


def _continued(spark: SparkSession, tables_dir: str, kind: str, names: tuple[str, ...]) -> str:
    """A state folder that lasts while input files are only added; a changed or removed file starts a new one.

    Each folder records the files that were there whenever it was used.
    """
    base = f"{table_folder(spark, tables_dir)}-{kind}"
    files = tables.file_stamps(spark, *[tables.table_path(tables_dir, n) for n in names])
    used = tables.list_dirs(spark, base) if tables.path_exists(spark, base) else []
    state = f"{base}/{len(used):06d}"
    if used:
        known = {r["file"] for r in spark.read.schema("file string").parquet(f"{used[-1]}/inputs").collect()}
        if known <= set(files):
            state = used[-1]
            files = [f for f in files if f not in known]
    if files:
        spark.createDataFrame([(f,) for f in files], "file string").coalesce(1).write.mode("append").parquet(f"{state}/inputs")
    return state


def _input_tag(spark: SparkSession, tables_dir: str, kind: str, names: tuple[str, ...]) -> str:
    """What marks the tables that a refresh of this kind builds from these input files."""
    return kind + tables.fingerprint(spark, *[tables.table_path(tables_dir, n) for n in names])


def refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full run from landed files to raw, staging and marts, which it replaces; returns the check report."""
    names = ("panel_raw", "landed_lines", "land_runs", "check_rules")
    return refresh.refresh_all(spark, _raw(spark, tables_dir), _lines(spark, tables_dir), _runs(spark, tables_dir),
                               _rules(spark, tables_dir), table_folder(spark, tables_dir),
                               _input_tag(spark, tables_dir, "full", names), zone=landing_zone(spark, tables_dir))


def resume_refresh_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full run that resumes the unfinished attempt over the same input, if any; returns the report."""
    return refresh_all(spark, tables_dir)


def refresh_from_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild staging and the marts from the raw table as it stands; returns their check report."""
    return refresh.refresh_from_staging(spark, _raw(spark, tables_dir), _rules(spark, tables_dir), table_folder(spark, tables_dir),
                                        _input_tag(spark, tables_dir, "staged", ("panel_raw", "check_rules")))


# --- streaming -------------------------------------------------------------------


def _stream_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    # A file source watches a folder: the table's own, or for a table of one file the folder it
    # lies in, where the filter keeps the source to that file. All files that are new make one batch, as
    # each batch rewrites the cells it touches.
    path = tables.table_path(tables_dir, name)
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    if tables.is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stream_load_raw_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines read as a stream and parsed into raw rows; returns all rows loaded so far."""
    out = _continued(spark, tables_dir, "stream-load", ("landed_lines",))
    q = stream_jobs.load_stream(_stream_of(spark, tables_dir, "landed_lines"), out, f"{out}/_checkpoint")
    q.awaitTermination()
    return stream_jobs.read_batches(spark, f"{out}/rows", stream_jobs.RAW_ROW_SCHEMA)


def stream_merge_panel_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current panel kept up to date from raw rows read as a stream."""
    out = _continued(spark, tables_dir, "stream-merge", ("panel_raw",))
    q = stream_jobs.merge_stream(_stream_of(spark, tables_dir, "panel_raw"), out, f"{out}/_checkpoint")
    q.awaitTermination()
    return stream_jobs.current_table(spark, out)


def stream_raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-layer check results kept current from raw rows read as a stream."""
    out = _continued(spark, tables_dir, "stream-checks", ("panel_raw", "check_rules"))
    rules = _rules(spark, tables_dir)
    q = stream_jobs.raw_checks_stream(_stream_of(spark, tables_dir, "panel_raw"), quality.read_rules(rules, "raw"),
                                      out, f"{out}/_checkpoint")
    q.awaitTermination()
    return stream_jobs.raw_checks_report(spark, rules, out)


def incremental_share_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share mart kept current by merging delivering runs step by step.

    At first the runs before the newest one are applied as one step; each later step applies
    the runs that are new and rewrites only the years they touch.
    """
    state = _continued(spark, tables_dir, "share", ("panel_raw",))
    raw = _raw(spark, tables_dir)
    if incremental.latest_step(spark, state) is None:
        newest = raw.agg(F.max("run_id")).first()[0]
        incremental.apply_new_runs(raw.where(F.col("run_id") < F.lit(newest)), state)
    incremental.apply_new_runs(raw, state)
    return incremental.share_mart(spark, state)


def regional_share_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each region's share of world GDP since its previous share year."""
    return diagnostics.regional_share_change(marts.regional_gdp_share(_staged(spark, tables_dir)))


def regional_gdp_growth_yoy_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of the linearly filled regional GDP, beside that of the forward-filled series."""
    staged = _staged(spark, tables_dir)
    return diagnostics.growth_of_both_fills(marts.regional_gdp_growth(staged, "linear"),
                                            marts.regional_gdp_growth(staged, "forward"))


def staging_layer_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of current staging that the newest run adds, removes or changes; no table is replaced."""
    raw = _raw(spark, tables_dir)
    newest = raw.agg(F.max(F.struct("loaded_at", "run_id"))["run_id"]).first()[0]
    old, new = (marts.stage(revisions.merge_current(rows))
                for rows in (raw.where(~F.col("run_id").eqNullSafe(newest)), raw))
    return diagnostics.staging_changes(old, new)


def refresh_one_mart(spark: SparkSession, tables_dir: str, mart: str = "share") -> DataFrame:
    """Rebuild one mart (growth, share or bubble) from stored staging and report its checks.

    Staging is taken as it stands, and built only if there is none yet; all other tables stay.
    """
    version = tables.current_version(spark, f"{table_folder(spark, tables_dir)}/staging")
    staged = spark.read.parquet(version) if version else stage_panel(spark, tables_dir)
    table = _publish(spark, tables_dir, mart, layers.build_marts(staged)[mart], layers.MART_ORDER[mart])
    return layers.layer_report(table, _rules(spark, tables_dir), mart,
                               ("rule_id", "table_name", "check_name", "column_name", "violations", "passed"))
