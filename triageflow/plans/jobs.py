"""The batch jobs that write layers, and queries that exercise sinks and
sources through real writes.

Every run writes under a fresh folder of the shared checkpoint root
(``spark.checkpoint.dir``), and every load into the catalog has a namespace of
its own, so reruns and concurrent runs never collide and nothing machine-local
is used. Each function takes a session and the folder
of delivered tables, runs its job, and returns what it wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triageflow.functions import blank_to_null
from triageflow.plans import ingest, load, model, reconcile, reports, scorecard, standardize, star
from triageflow.session import checkpoint_root, ensure_checkpoint_dir, workspace
from triageflow.sources import catalog, csv_blocks, csv_text
from triageflow.sources.tables import (
    CURATED_FACILITY_COLUMNS,
    FACILITY_COLUMNS,
    GRAIN,
    MEASURE_COLUMNS,
    care_measures,
    extract_files,
    measure_releases,
    table_path,
)
from triageflow.sources.versions import TableStore


def _run_root(spark: SparkSession, purpose: str) -> str:
    ensure_checkpoint_dir(spark)
    return workspace(spark, purpose)


def ingest_job(spark: SparkSession, folder: str, raw_root: str) -> None:
    """Source extract -> landing layer (measure extract, facility reference)."""
    ingest.run_ingest(care_measures(spark, folder), raw_root)


def standardize_job(spark: SparkSession, raw_root: str, curated_root: str) -> standardize.Curated:
    """Landing layer -> curated layer, gated before writing."""
    measures = spark.read.parquet(f"{raw_root}/measure_extract")
    facilities = spark.read.parquet(f"{raw_root}/hospital_reference")
    return standardize.run_standardize(measures, facilities, curated_root)


def model_job(spark: SparkSession, curated_root: str, star_root: str) -> None:
    """Curated layer -> star schema and mart."""
    cur = standardize.Curated(
        facilities=spark.read.parquet(f"{curated_root}/hospital_standardized"),
        measures=spark.read.parquet(f"{curated_root}/ed_throughput_standardized"),
        quarantined=spark.read.parquet(f"{curated_root}/quarantine"),
    )
    star.write_star(star.build_star(spark, cur), star_root)


def refresh(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """End to end from the folder's extract table; see :func:`refresh_from`."""
    return refresh_from(spark, care_measures(spark, folder), root)


def refresh_from_csv(spark: SparkSession, path: str, root: str) -> DataFrame:
    """End to end from source CSV files; see :func:`refresh_from`."""
    return refresh_from(spark, csv_blocks.read_source_csv(spark, path), root)


def refresh_from(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Landing, curated and star layers of a source extract, under ``root``.

    Every stage overwrites its own outputs and reads only what the previous
    stage wrote, and every gate runs before its stage writes, so a rerun
    after a stop at any point leaves the same rows as one clean run, and a
    failed gate leaves that stage's earlier tables unchanged.
    """
    raw_root = catalog.layer_path(root, "raw")
    curated_root = catalog.layer_path(root, "curated")
    star_root = f"{root}/star"
    ingest.run_ingest(source, raw_root)
    standardize_job(spark, raw_root, curated_root)
    model_job(spark, curated_root, star_root)
    return spark.read.parquet(f"{star_root}/mart_ed_control_tower")


# ------------------------------------------------------------ registered


def ingest_ed_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingestion job; return the landing measure extract it wrote."""
    raw_root = catalog.layer_path(_run_root(spark, "ingest"), "raw")
    ingest_job(spark, folder, raw_root)
    return spark.read.parquet(f"{raw_root}/measure_extract").select(*MEASURE_COLUMNS)


def standardize_ed_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingestion and standardization; return the curated measure table."""
    root = _run_root(spark, "standardize")
    raw_root, curated_root = catalog.layer_path(root, "raw"), catalog.layer_path(root, "curated")
    ingest_job(spark, folder, raw_root)
    standardize_job(spark, raw_root, curated_root)
    return spark.read.parquet(f"{curated_root}/ed_throughput_standardized")


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Run the modelling job over freshly curated tables; return the mart."""
    root = _run_root(spark, "model")
    raw_root, curated_root = catalog.layer_path(root, "raw"), catalog.layer_path(root, "curated")
    ingest_job(spark, folder, raw_root)
    standardize_job(spark, raw_root, curated_root)
    model_job(spark, curated_root, f"{root}/star")
    return spark.read.parquet(f"{root}/star/mart_ed_control_tower")


def refresh_control_tower(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end refresh of every layer; return the mart as written."""
    return refresh(spark, folder, _run_root(spark, "refresh"))


def updated_store(spark: SparkSession, folder: str, root: str | None = None) -> TableStore:
    """The model of the folder's extract with all its releases applied, in the store under ``root``."""
    store = TableStore(spark, root or _run_root(spark, "model_store"))
    model.build_model(store, standardize.curated_from_source(care_measures(spark, folder)))
    model.update_model(store, measure_releases(spark, folder))
    return store


def update_control_tower(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bring the whole model up to date with later releases; return the mart.

    With a ``root`` of its own, a job that stopped goes on from the last finished step.
    """
    return updated_store(spark, folder, root).read(model.MART)


def withdraw_release(spark: SparkSession, folder: str, release_id: str | None = None, root: str | None = None) -> DataFrame:
    """The mart after a faulty release, by default the last one, was taken out of the updated model again."""
    store = updated_store(spark, folder, root)
    faulty = release_id if release_id is not None else measure_releases(spark, folder).agg(F.max("release_id")).first()[0]
    if faulty is not None:
        model.withdraw_release(store, faulty)
    return store.read(model.MART)


def mart_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per mart column, what the releases add, remove and change."""
    store = TableStore(spark, _run_root(spark, "model_store"))
    model.build_model(store, standardize.curated_from_source(care_measures(spark, folder)))
    before = store.read(model.MART)
    model.update_model(store, measure_releases(spark, folder))
    return reports.mart_changes(before, store.read(model.MART))


def measure_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Which quality measures move together across facilities."""
    store = TableStore(spark, _run_root(spark, "scorecard"))
    store.commit({"scorecard": store.stage("scorecard", facility_scorecard(spark, folder))})
    return scorecard.measure_correlations(store.read("scorecard"))


def facility_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Write the model of three conditions; return each facility's latest scores beside the medians."""
    store, source = TableStore(spark, _run_root(spark, "quality_store")), care_measures(spark, folder)
    measures, _ = standardize.curate_all_conditions(source)
    scorecard.write_quality_model(store, measures, standardize.curated_from_source(source).facilities)
    latest = scorecard.latest_scores(store.read("fct_quality_measures"), store.read("dim_hospital"))
    return scorecard.facility_scorecard(store.read_version(store.stage("latest_scores", latest)))


def scan_landing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the landing extracts as headed CSV and read both back as text."""
    root = _run_root(spark, "landing_csv")
    land = ingest.landing(care_measures(spark, folder))
    csv_text.write_csv(land.measures, f"{root}/measure_extract")
    facilities = land.facilities.select(*FACILITY_COLUMNS).checkpoint()
    csv_text.write_csv(facilities, f"{root}/hospital_reference")
    back = csv_text.read_csv(spark, f"{root}/hospital_reference", FACILITY_COLUMNS)
    if not facilities.exceptAll(back).unionByName(back.exceptAll(facilities)).isEmpty():
        raise ValueError("the facility reference does not read back as it was written")
    return csv_text.read_csv(spark, f"{root}/measure_extract", MEASURE_COLUMNS)


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the landing measure extract twice to one folder; read it back."""
    root = _run_root(spark, "sink_csv")
    measures = ingest.landing(care_measures(spark, folder)).measures
    csv_text.write_csv(measures, f"{root}/measure_extract")
    csv_text.write_csv(measures, f"{root}/measure_extract")
    return csv_text.read_csv(spark, f"{root}/measure_extract", MEASURE_COLUMNS)


def sink_csv_single(spark: SparkSession, folder: str) -> DataFrame:
    """Export the mart twice as one CSV file; describe the target afterwards."""
    root = _run_root(spark, "export")
    mart = star.build_star(spark, standardize.curated_from_source(care_measures(spark, folder))).mart
    mart = mart.checkpoint()
    target = f"{root}/mart_ed_control_tower"
    csv_text.export_single_csv(mart, target)
    csv_text.export_single_csv(mart, target)
    header = ",".join(mart.columns)
    lines = spark.read.text(target)
    files = lines.select(F.input_file_name().alias("file")).agg(F.countDistinct("file").alias("data_files"))
    back = csv_text.read_csv(spark, target, mart.columns)
    as_text = mart.select(*[F.col(c).cast("string").alias(c) for c in mart.columns])
    differs = as_text.exceptAll(back).unionByName(back.exceptAll(as_text))
    stats = lines.agg(F.count_if(F.col("value") == header).cast("long").alias("header_lines")).crossJoin(
        back.agg(F.count(F.lit(1)).cast("long").alias("records"))
    )
    return stats.crossJoin(files).crossJoin(differs.agg((F.count(F.lit(1)) == 0).alias("roundtrip_equal"))).select(
        "data_files", "header_lines", "records", "roundtrip_equal"
    )


def layer_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the facility reference into both layers; compare what reads back."""
    root = catalog.storage_root("local", _run_root(spark, "layers"))
    facilities = ingest.landing(care_measures(spark, folder)).facilities.checkpoint()
    parts = []
    for layer in catalog.LAYERS:
        catalog.write_layer(facilities, root, layer, "hospital_reference")
        back = catalog.read_layer(spark, root, layer, "hospital_reference")
        differs = facilities.exceptAll(back).unionByName(back.exceptAll(facilities))
        parts.append(
            back.agg(F.count(F.lit(1)).cast("long").alias("rows"))
            .crossJoin(differs.agg((F.count(F.lit(1)) == 0).alias("equal")))
            .select(
                F.lit(layer).alias("layer"),
                F.lit(f"{layer}/hospital_reference").alias("path_suffix"),
                "rows",
                "equal",
            )
        )
    return parts[0].unionByName(parts[1])


def replace_typed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate the typed facility table from the curated rows, twice."""
    namespace = _namespace(spark)
    facilities = standardize.curated_from_source(care_measures(spark, folder)).facilities
    catalog.replace_table(facilities.select(*CURATED_FACILITY_COLUMNS), namespace, "hospital_standardized")
    return catalog.replace_table(facilities.select(*CURATED_FACILITY_COLUMNS), namespace, "hospital_standardized")


def _namespace(spark: SparkSession) -> str:
    """A new catalog namespace, kept in the shared folder's warehouse rather than in a run's own folder."""
    ensure_checkpoint_dir(spark)
    name = f"raw_{uuid.uuid4().hex[:12]}"
    catalog.ensure_namespace(spark, name, f"{checkpoint_root(spark)}/triageflow/warehouse/{name}.db")
    return name


def _warehouse(spark: SparkSession, folder: str) -> tuple[load.LoadResult, str]:
    namespace = _namespace(spark)
    return load.run_load(spark, extract_files(spark, folder), namespace), namespace


def load_curated_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every curated delivery into its typed table; one row per file."""
    result, _ = _warehouse(spark, folder)
    return result.report


def load_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every fault in delivered curated files, by record and field, before anything is loaded."""
    return load.load_errors(extract_files(spark, folder))


def reconcile_load_rows(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every input row of the four measure loads; writes the rows that each sets aside."""
    source, has_condition = care_measures(spark, folder), blank_to_null("condition").isNotNull()
    files = extract_files(spark, folder).where(F.col("kind") == "source")
    loads = {
        "ed_extract": reconcile.extract_fates(source, F.col("condition") == F.lit(ingest.ED_CONDITION), GRAIN),
        "all_conditions": reconcile.extract_fates(source, has_condition, ["condition", *GRAIN]),
        "releases": reconcile.release_fates(measure_releases(spark, folder)),
        "source_files": reconcile.file_fates(csv_text.source_records(files)),
    }
    store = TableStore(spark, _run_root(spark, "set_aside"))
    store.commit({f"{name}_quarantine": store.stage(name, found.quarantined) for name, found in loads.items()})
    return reconcile.reconciliation(loads)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the two typed tables after the warehouse load."""
    _, namespace = _warehouse(spark, folder)
    return load.load_audit(spark, namespace)


def bulk_load_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The typed measure table after a strict load of measure deliveries."""
    result, _ = _warehouse(spark, folder)
    table = result.loaded[load.MEASURE_TARGET.table]
    return table.select("file_name", *[c.name for c in load.MEASURE_TARGET.columns])


def scan_source_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Source-layout deliveries parsed by header into the 16 text columns."""
    files = extract_files(spark, folder).where(F.col("kind") == "source")
    return csv_text.source_records(files)


def scan_csv_null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Curated deliveries in long form, both null tokens mapped to NULL."""
    files = extract_files(spark, folder).where(F.col("kind").isin("hospital_standardized", "ed_throughput_standardized"))
    return csv_text.long_fields(files)


# ------------------------------------------------------------- streaming
#
# Each stream keeps its progress and results under ``root``. Called again with the same
# root, it goes on where it stopped and reads new files only; without one it starts afresh.


def release_arrival_lag(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the release feed; per release, rows received and late rows."""
    from triageflow.streaming import releases as srel

    root = root or _run_root(spark, "arrival_lag")
    stream = srel.read_table_stream(spark, table_path(folder, "measure_releases"))
    return srel.arrival_lag(spark, stream, root)


def release_daily_volume(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the release feed; rows per publish day and release."""
    from triageflow.streaming import releases as srel

    root = root or _run_root(spark, "daily_volume")
    stream = srel.read_table_stream(spark, table_path(folder, "measure_releases"))
    return srel.daily_volume(spark, stream, root)


def stream_release_upserts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the release feed into the curated measure table by grain."""
    from triageflow.streaming import releases as srel

    root = root or _run_root(spark, "release_upserts")
    base = standardize.curated_from_source(care_measures(spark, folder)).measures
    stream = srel.read_table_stream(spark, table_path(folder, "measure_releases"))
    return srel.upsert_releases(spark, stream, base, root)


def stream_source_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream delivered source files into the landing measure extract."""
    from triageflow.streaming import files as sfiles
    from triageflow.streaming import releases as srel

    root = root or _run_root(spark, "source_files")
    stream = srel.read_table_stream(spark, table_path(folder, "extract_files"))
    return sfiles.stream_landing(spark, stream, root).select("file_name", *MEASURE_COLUMNS)


def stream_files_to_mart(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream delivered source files into the finished model; return the mart."""
    from triageflow.streaming import files as sfiles
    from triageflow.streaming import releases as srel

    store = TableStore(spark, root or _run_root(spark, "files_to_mart"))
    model.build_model(store, standardize.curated_from_source(care_measures(spark, folder)))
    return sfiles.stream_to_model(srel.read_table_stream(spark, table_path(folder, "extract_files")), store)
