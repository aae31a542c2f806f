"""File names, columns and sort order of the shipping outputs for packers and brokers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit

from parcelyard import schemas
from parcelyard.functions.dates import day_stamp
from parcelyard.operators import uploads
from parcelyard.operators.groups import add_row_number
from parcelyard.operators.packing import packing_order, pick_order
from parcelyard.operators.validation import SHOWN_CELLS
from parcelyard.profiles import SHEET_KEYS, Profile
from parcelyard.sinks.batches import BatchOutput
from parcelyard.sinks.files import FileSpec, csv_files, with_extra_columns
from parcelyard.sources.tracking_files import (
    MANIFEST_SUFFIX,
    listed_name,
    manifest_line,
)

PICK_LISTS = "pick_lists"
FINDINGS = "findings"
SPECIAL_UPLOAD = "special_upload"
LABEL_UPLOADS = "label_uploads"
MANIFEST = "manifest"

# The columns of a shared run's findings file.
FINDINGS_HEADERS = {
    name: name for name in ("row_id", "issue", "merchant", *SHOWN_CELLS)
}


def sheet_file_name(suffix: str) -> Column:
    return concat_ws("_", day_stamp(), "merchant", lit(suffix))


def label_upload_headers(profile: Profile) -> dict[str, str]:
    """Return the upload headers, omitting ``rubber_stamp`` and ``merchant`` for single-merchant runs."""
    excluded_columns = () if profile.shared else ("rubber_stamp", "merchant")
    return schemas.exclude_headers(schemas.LABEL_UPLOAD_HEADERS, *excluded_columns)


def pick_list_files(pick_lines: DataFrame) -> FileSpec:
    name = sheet_file_name("pick_list")
    return with_extra_columns(
        csv_files(pick_lines, SHEET_KEYS, name, ["pick_seq"], schemas.PICK_LIST_HEADERS)
    )


def special_upload_files(upload: DataFrame, profile: Profile) -> FileSpec:
    name = concat(lit("usps_order_"), day_stamp())
    return csv_files(
        upload, profile.batch, name, packing_order(), schemas.SPECIAL_UPLOAD_HEADERS
    )


def label_upload_files(upload: DataFrame, profile: Profile) -> FileSpec:
    keys = uploads.upload_keys(profile)
    name = uploads.upload_name(profile)
    return csv_files(upload, keys, name, pick_order(), label_upload_headers(profile))


def manifest_files(upload: DataFrame, profile: Profile) -> FileSpec:
    name = concat(
        concat_ws("_", day_stamp(), lit(profile.file_mark)), lit(MANIFEST_SUFFIX)
    )
    sort_keys = [
        key for key in uploads.upload_keys(profile) if key not in profile.batch
    ]
    label_batches = uploads.build_label_batches(upload, profile)
    return FileSpec(
        label_batches,
        profile.batch,
        name,
        sort_keys,
        manifest_line(col("file_name")),
        costly=True,
    )


def report_files(report: DataFrame, report_type: str, profile: Profile) -> FileSpec:
    """Define one CSV per batch with the report's non-key columns, sorted by them from left to right."""
    columns = [name for name in report.columns if name not in profile.batch]
    name = concat(day_stamp(), lit(f"_{report_type}"))
    return replace(
        csv_files(report, profile.batch, name, columns, dict(zip(columns, columns))),
        costly=True,
    )


def read_expected_replies(output: BatchOutput) -> DataFrame:
    """Read the batch keys and ``file_name`` of each line in a run's manifest files."""
    return output.read_lines(MANIFEST).select(
        *output.batch, listed_name(col("value")).alias("file_name")
    )


def read_output_manifests(output: BatchOutput) -> DataFrame:
    """Read a run's manifest files as batch keys, ``line_no`` and ``file_name``."""
    lines = add_row_number(
        output.read_lines(MANIFEST), output.batch, ["uri", "block", "row"], "line_no"
    )
    return lines.select(
        *output.batch, "line_no", listed_name(col("value")).alias("file_name")
    )
