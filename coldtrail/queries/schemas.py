"""Schema registry queries that ensure archived record values can still be deserialized."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrail.operators import schemas
from coldtrail.operators.restore_checks import (
    extract_record_metadata,
    check_schema_resolution,
)
from coldtrail.plans import schema_transfer
from coldtrail.sources.folder import Folder
from coldtrail.sources.tables import Tables
from coldtrail.workspace import resolve_output_folder


def schema_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export every schema used by a topic's records, with its subjects and versions."""
    export_df = schema_transfer.export_schemas(
        Tables.in_folder(spark, data_dir), resolve_output_folder(spark, out)
    )
    subjects = F.expr(
        "array_join(transform(subjects, s -> s.subject || ':' || s.version), ',')"
    )
    return export_df.withColumn("subjects", subjects).drop("refs")


def schema_import(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Merge the exports in ``exports_dir`` into a copy of the target registry, exporting first if it is omitted."""
    tables = Tables.in_folder(spark, data_dir)
    output_folder = resolve_output_folder(spark, out)
    exports_folder = (
        output_folder / "exports"
        if exports_dir is None
        else Folder.at(spark, exports_dir)
    )
    if exports_dir is None:
        schema_transfer.export_schemas(tables, exports_folder)
    target_df = schemas.registry(tables.registry_schemas, "target")
    return schema_transfer.import_schemas(
        schema_transfer.read_exports(exports_folder),
        target_df,
        output_folder / "merged",
    )


def schema_resolution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each schema ID in the restored data resolves to the same schema in the source and target registries."""
    tables = Tables.in_folder(spark, data_dir)
    return check_schema_resolution(
        extract_record_metadata(tables.restored_records),
        schemas.registry_agreement(tables.registry_schemas),
    )


def schema_reference_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of each topic's schema references, which is required to import its export."""
    tables = Tables.in_folder(spark, data_dir)
    source_df, target_df = (
        schemas.registry(tables.registry_schemas, name) for name in ("source", "target")
    )
    return schemas.reference_closure(
        schemas.used_ids(tables.log_records), source_df, target_df
    )
