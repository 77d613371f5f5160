"""Shared loader utilities for exploding responses into entries, validating and storing them.

A loader turns responses into validated entries. Each has the columns of its target table, its
`origin`, its `raw` JSON text, and a rejection `reason`, which is null for accepted entries.
An unparseable body is represented by a single rejected entry with entry number 0.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.functions.documents import (
    is_json_object,
    with_pushdown_barrier,
    parse_object,
    cast_field,
)
from rinkside.session import run_concurrently, materialize, spread
from rinkside.sources.warehouse import ChangeCallback, Warehouse
from rinkside.tables import Table, partition_by_month

ENDPOINTS = ("standings", "schedule", "boxscore", "roster")
BAD_BODY_ENTRY_NO = 0
UNKNOWN_TEAM = "unknown_team"


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for entries rejected while loading `table`."""
    return Table(
        f"{table.name}_quarantine",
        {
            "response_id": "bigint",
            "entry_no": "int",
            "endpoint": "string",
            "reason": "string",
            "request_date": "date",
            "fetched_at": "timestamp_ntz",
            "raw": "string",
        },
        key=("fetched_at", "response_id", "entry_no"),
        divided_by=partition_by_month("fetched_at"),
    )


def filter_by_endpoint(responses: DataFrame, endpoint: str) -> DataFrame:
    return spread(responses.filter(F.col("endpoint") == endpoint))


def explode_entries(
    responses: DataFrame, endpoint: str, schema: Mapping, items: Column
) -> DataFrame:
    """Explode an endpoint's responses into one row per entry, with `entry_no` and `raw` text.

    The body is parsed with `schema` into `document`, from which `items` selects the raw entries.
    """
    document = parse_object(F.col("body"), schema)
    documents = filter_by_endpoint(responses, endpoint).withColumn("document", document)

    def build_entry(raw: Column, entry_no: Column) -> Column:
        return F.struct(entry_no.alias("entry_no"), raw.alias("raw"))

    bad_body_entries = F.array(build_entry(F.col("body"), F.lit(BAD_BODY_ENTRY_NO)))
    numbered_entries = F.transform(
        items, lambda raw, index: build_entry(raw, index + 1)
    )
    return documents.select(
        *(name for name in responses.columns if name != "body"),
        F.inline(
            F.when(F.col("document").isNull(), bad_body_entries).otherwise(
                numbered_entries
            )
        ),
    )


def parse_entries(entries: DataFrame, schema: Mapping) -> DataFrame:
    """Parse each entry's schema fields into `sent` (as received) and `entry` (cast to type)."""
    parsed_df = entries.select(
        "*", with_pushdown_barrier(parse_object(F.col("raw"), schema).alias("sent"))
    )
    return parsed_df.withColumn("entry", cast_field("sent", schema))


def with_team_id(
    entries: DataFrame, team_codes: DataFrame, code_col: str, id_col: str
) -> DataFrame:
    """Add the team id as `id_col` by exact match on the feed code, or null if unmatched."""
    lookup_df = team_codes.select(
        F.col("team_abbrev").alias("_code"), F.col("team_id").alias(id_col)
    )
    return (
        entries.withColumn("_code", F.col(code_col))
        .join(lookup_df, "_code", "left")
        .drop("_code")
    )


def any_null(*columns: str) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def validation_columns(
    missing_field: Column,
    unknown_team: Column,
    bad_value: Column | None = None,
    *,
    by_request_date: bool = False,
) -> list[Column]:
    """Return the columns common to all validated entries; `reason` is the first failed check.

    `origin` sorts by fetch time, or by request date first if `by_request_date` is set.
    """
    reason = (
        F.when(F.col("entry_no") == BAD_BODY_ENTRY_NO, "bad_body")
        .when(missing_field, "missing_field")
        .when(unknown_team, UNKNOWN_TEAM)
    )
    if bad_value is not None:
        reason = reason.when(bad_value, "bad_value")
    request_date = (
        F.col("request_date") if by_request_date else F.lit(None).cast("date")
    )
    origin = F.struct(
        request_date.alias("request_date"), "fetched_at", "response_id", "entry_no"
    )
    return [
        origin.alias("origin"),
        F.col("endpoint"),
        F.col("raw"),
        reason.alias("reason"),
    ]


def validate_bodies(responses: DataFrame) -> DataFrame:
    """Return one rejected entry per unparseable response body, across all endpoints."""
    malformed_df = responses.filter(~is_json_object(F.col("body"))).withColumnRenamed(
        "body", "raw"
    )
    false_col = F.lit(False)
    return malformed_df.withColumn("entry_no", F.lit(BAD_BODY_ENTRY_NO)).select(
        validation_columns(false_col, false_col)
    )


def get_rejected_entries(validated_df: DataFrame) -> DataFrame:
    """Return the rejected entries as quarantine rows."""
    return validated_df.filter("reason IS NOT NULL").select(
        "origin.*", "endpoint", "reason", "raw"
    )


def drop_accepted_raw_text(validated_df: DataFrame) -> DataFrame:
    """Set `raw` to null for accepted entries, since only the quarantine table needs it."""
    return validated_df.withColumn(
        "raw", F.when(F.col("reason").isNotNull(), F.col("raw"))
    )


def store_entries(
    warehouse: Warehouse,
    table: Table,
    validated_df: DataFrame,
    now: datetime,
    on_change: ChangeCallback | None = None,
) -> DataFrame:
    """Merge the accepted entries into `table` and return them; quarantine the rejected ones."""
    validated_df = materialize(drop_accepted_raw_text(validated_df))
    accepted_df = validated_df.filter("reason IS NULL")
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.merge(table, accepted_df, now, on_change),
            lambda: warehouse.merge(
                get_quarantine_table(table), get_rejected_entries(validated_df)
            ),
        ],
    )
    return accepted_df
