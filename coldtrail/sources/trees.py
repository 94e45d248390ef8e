"""Read directory trees into DataFrames matching the ``broker_files`` and ``evidence_files`` schemas."""

from pyspark.sql import DataFrame

from coldtrail.functions.sql import named_columns, string_literal
from coldtrail.functions.text import extract_group, extract_number
from coldtrail.sources.folder import Folder

#: Directory under a job's folder where it writes evidence, with one subfolder per run.
EVIDENCE_FOLDER = "evidence"


def broker_files(log_dir: Folder, stage: str) -> DataFrame:
    """List a broker's log directory. Content is loaded only for time indexes; segments report just their size."""
    listing_df = log_dir.list_files().select(
        "*",
        *named_columns(wanted="if(endswith(file_path, '.timeindex'), file_path, NULL)"),
    )
    files_df = log_dir.with_content(listing_df, "wanted", spread_by="file_path")
    return files_df.select(
        "file_path",
        *named_columns(stage=string_literal(stage)),
        "size_bytes",
        "content",
    )


def evidence_files(folder: Folder, run_id: int | None = None) -> DataFrame:
    """Read the files under each ``folder/RUN_ID/``, or under ``folder`` itself if ``run_id`` is given."""
    run_path_pattern = r"(-?[0-9]+)/(.+)"
    path_columns = named_columns(
        run_id=extract_number("key", run_path_pattern),
        file_path=extract_group("key", run_path_pattern, 2),
    )
    if run_id is not None:
        path_columns = named_columns(run_id=f"bigint({run_id})", file_path="key")
    files_df = (
        folder.list_files()
        .selectExpr("file_path AS key")
        .select("key", *path_columns)
        .where("run_id IS NOT NULL")
    )
    return folder.with_content(files_df, "key").selectExpr(
        "run_id", "file_path", "string(content) AS content"
    )
