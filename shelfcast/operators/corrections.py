"""Upsert exported lines into the sales history by line_id, and roll those changes back."""

from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.periods import timestamp_ntz_literal
from shelfcast.functions.quantities import nan_as_null
from shelfcast.operators.blocks import with_sliding_columns
from shelfcast.operators.cleaning import clean
from shelfcast.operators.features import LABEL, rolling_columns
from shelfcast.operators.history import (
    LINE_ORDER,
    normalize_history,
    filter_dated_lines,
    filter_product_lines,
)
from shelfcast.operators.lookup import join_lookup
from shelfcast.operators.sieve import split_by_key_bitmap, split_by_shared_key_bitmap
from shelfcast.schemas import HISTORY_COLUMNS
from shelfcast.settings import ROLLING_LINES
from shelfcast.sources.scratch import materialize

_LINE_COLUMNS = ["line_id", "pno", "sold_at", "qty"]
_FEATURE_COLUMNS = [
    *_LINE_COLUMNS,
    "sales_last_4w",
    "avg_weekly_sales",
    "next_sold_at",
    LABEL,
    "earlier_qty",
]

# Means that differ by no more than this are reported as unchanged.
_TOLERANCE = 1e-9
# The earliest change is tracked per hash bucket instead of per product to bound the broadcast size.
_PRODUCT_SLOTS = 2**20


def get_latest_versions(exports: DataFrame) -> DataFrame:
    """Clean the exports and deduplicate by line_id, keeping the highest seq as source_seq."""
    version = F.struct(
        "store", "sold_at", "pno", "memo", "qty", F.col("seq").alias("source_seq")
    )
    return (
        clean(exports.where(F.col("line_id").isNotNull()))
        .groupBy("line_id")
        .agg(F.max_by(version, "seq").alias("version"))
        .select("line_id", "version.*")
    )


def get_pending_versions(exports: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest versions, except those already stored with the same or a higher seq."""
    # When exports arrive in order, Parquet statistics let this filter skip nearly all stored lines.
    stored_seqs = stored.where(
        F.col("source_seq") >= exports.agg(F.min("seq")).scalar()
    )
    stored_seqs = stored_seqs.select("line_id", F.col("source_seq").alias("stored_seq"))
    is_newer = F.col("stored_seq").isNull() | (
        F.col("source_seq") > F.col("stored_seq")
    )
    versions = get_latest_versions(exports).join(stored_seqs, "line_id", "left")
    return versions.where(is_newer).drop("stored_seq")


def merged_with_origin(earlier: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert ``versions`` into ``earlier`` and set each row's origin: kept, updated or inserted."""
    values = F.struct(*earlier.columns)
    old = F.col("old")
    new = F.col("new")
    origin = (
        F.when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    return (
        earlier.select("line_id", values.alias("old"))
        .join(versions.select("line_id", values.alias("new")), "line_id", "full")
        .select(F.coalesce(new, old).alias("line"), origin.alias("origin"))
        .select("line.*", "origin")
    )


def prepare_initial_lines(history: DataFrame) -> DataFrame:
    """Prepare the initial history for storage: add a null source_seq and convert NaN qty to null."""
    overrides = {
        "qty": nan_as_null(F.col("qty")),
        "source_seq": F.lit(None).cast("long"),
    }
    return history.select(*HISTORY_COLUMNS).withColumns(overrides)


def filter_exports_by_date_range(
    exports: DataFrame, store: str, first_day: date, last_day: date
) -> DataFrame:
    """Return the rows exported by ``store`` (exact match) within an inclusive date range."""
    is_in_range = F.to_date("exported_at").between(first_day, last_day)
    return exports.where((F.col("store") == store) & is_in_range)


def find_rollback_versions(
    reverted: DataFrame, initial_history: DataFrame, exports: DataFrame
) -> DataFrame:
    """For each stored line being rolled back, return its ``old_qty`` and the ``line`` to restore.

    The line to restore is the latest earlier row in ``exports`` that passes cleaning, falling back
    to the row in the initial history, or null if neither exists.
    """
    line = F.struct(*HISTORY_COLUMNS, "source_seq")
    reverted = reverted.select("line_id", "source_seq", "qty").toDF(
        "line_id", "lost_seq", "old_qty"
    )
    prior_exports = join_lookup(exports, reverted, ["line_id"]).where(
        F.col("seq") < F.col("lost_seq")
    )
    prior_versions = get_latest_versions(prior_exports).select(
        "line_id", line.alias("exported")
    )
    initial_lines = prepare_initial_lines(
        join_lookup(initial_history, reverted, ["line_id"], "left_semi")
    )
    return (
        reverted.join(prior_versions, "line_id", "left")
        .join(
            initial_lines.select("line_id", line.alias("original")), "line_id", "left"
        )
        .select("line_id", "old_qty", F.coalesce("exported", "original").alias("line"))
    )


def build_rollback_report(retained: DataFrame, restored: DataFrame) -> DataFrame:
    """Report each line's rollback action, resulting values and change in quantity."""
    line, zero = F.col("line"), F.lit(0.0)
    values = [line[name].alias(name) for name in [*HISTORY_COLUMNS[1:], "source_seq"]]
    action = F.when(line.isNull(), "removed").otherwise("restored").alias("action")
    qty_change = (F.coalesce(line["qty"], zero) - F.coalesce("old_qty", zero)).alias(
        "qty_change"
    )
    unchanged = retained.withColumns({"action": F.lit("kept"), "qty_change": zero})
    return restored.select("line_id", action, *values, qty_change).unionByName(
        unchanged
    )


def _with_features(lines: DataFrame) -> DataFrame:
    """Add the features, plus the three preceding quantities (earlier_qty) for incremental updates."""
    preceding = ROLLING_LINES - 1

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        lagged_qty = [
            F.lag("qty", offset).over(window) for offset in range(preceding, 0, -1)
        ]
        return {**rolling_columns(window), "earlier_qty": F.array(*lagged_qty)}

    return with_sliding_columns(
        lines, ["pno"], LINE_ORDER, preceding, build_columns, estimate_count=True
    )


def compute_rolling_features(history: DataFrame) -> DataFrame:
    """Compute the four-line features and label for all lines with a date and code, active or not."""
    return _with_features(filter_product_lines(history).select(*_LINE_COLUMNS)).select(
        *_FEATURE_COLUMNS
    )


def _to_old_struct(features: DataFrame) -> DataFrame:
    return features.select(*_LINE_COLUMNS, F.struct(*_FEATURE_COLUMNS).alias("old"))


def _find_affected_lines(features: DataFrame, corrected: DataFrame) -> DataFrame:
    """Return the lines to recompute, starting at the last one before each product's earliest change.

    That line is preceded by undated placeholder rows built from its earlier_qty, so no older lines
    are needed. Products in the same hash bucket start at the bucket's earliest change, which only
    causes extra lines to be recomputed.
    """
    old_keys = corrected.select("old.pno", "old.sold_at")
    changed_keys = filter_product_lines(
        corrected.select("pno", "sold_at").unionByName(old_keys)
    )
    bucket = F.pmod(F.xxhash64("pno"), F.lit(_PRODUCT_SLOTS))
    earliest_changes = changed_keys.groupBy(bucket.alias("slot")).agg(
        F.min("sold_at").alias("changed_from")
    )
    earliest_changes = materialize(earliest_changes)

    def is_affected_from(cutoff: Column) -> Column:
        return F.col("next_sold_at").isNull() | (F.col("next_sold_at") >= cutoff)

    recent = features.where(
        is_affected_from(
            timestamp_ntz_literal(
                earliest_changes.agg(F.min("changed_from")).first()[0]
            )
        )
    )
    lines = recent.join(F.broadcast(earliest_changes), bucket == F.col("slot"))
    lines = lines.where(is_affected_from(F.col("changed_from")))
    # Exploding a line into its placeholders avoids a second scan. The last copy is the line itself.
    copy_index = F.col("copy")
    last_index = ROLLING_LINES - 1
    is_before_change = F.col("sold_at") < F.col("changed_from")
    copy_indexes = F.when(
        is_before_change, F.lit(list(range(ROLLING_LINES)))
    ).otherwise(F.lit([last_index]))
    return lines.withColumn("copy", F.explode(copy_indexes)).select(
        F.when(copy_index == last_index, F.col("line_id"))
        .otherwise(copy_index)
        .alias("line_id"),
        "pno",
        F.when(copy_index == last_index, F.col("sold_at")).alias("sold_at"),
        F.when(copy_index == last_index, F.col("qty"))
        .otherwise(F.get("earlier_qty", copy_index))
        .alias("qty"),
        F.when(copy_index == last_index, F.struct(*_FEATURE_COLUMNS)).alias("old"),
    )


def compute_feature_changes(
    candidates: DataFrame, remaining: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the feature rows changed by new line versions, as ``old`` and ``new`` structs.

    ``old`` is null for an added line, and ``new`` is null for a line whose code was removed. Only
    affected products are recomputed, starting from their earliest change.

    Args:
        candidates: Stored feature rows, including every row whose line_id is in ``versions``.
        remaining: All other stored feature rows, which are never joined on line_id.
        versions: The new line versions.
    """
    incoming = normalize_history(versions).select(*_LINE_COLUMNS)
    possible_matches, unaffected = split_by_shared_key_bitmap(
        candidates, incoming, ["line_id"]
    )
    possible_matches = materialize(possible_matches)
    upserts, inserts = split_by_key_bitmap(incoming, possible_matches, ["line_id"])
    old_features = _to_old_struct(possible_matches).select("line_id", "old")
    upserts = materialize(upserts.join(old_features, "line_id", "left"))
    corrected = upserts.unionByName(inserts, allowMissingColumns=True)
    unmatched = materialize(possible_matches.join(upserts, "line_id", "left_anti"))
    unchanged = unmatched.unionByName(unaffected).unionByName(remaining)
    lines = _find_affected_lines(unchanged, corrected).unionByName(
        filter_product_lines(corrected)
    )
    recomputed = filter_dated_lines(_with_features(lines)).select(
        "line_id", "old", F.struct(*_FEATURE_COLUMNS).alias("new")
    )
    uncoded_lines = corrected.where(F.col("pno").isNull()).select("line_id", "old")
    changes = recomputed.unionByName(uncoded_lines, allowMissingColumns=True)
    return changes.where(~F.col("old").eqNullSafe(F.col("new")))


def build_change_report(changes: DataFrame) -> DataFrame:
    """Report model-relevant changes: added or removed lines and changed codes, means or labels."""
    old, new = F.col("old"), F.col("new")
    old_avg = old["avg_weekly_sales"]
    new_avg = new["avg_weekly_sales"]
    is_changed = (
        (old["pno"] != new["pno"])
        | (old[LABEL] != new[LABEL])
        | (old_avg.isNull() != new_avg.isNull())
        | (F.abs(old_avg - new_avg) > _TOLERANCE)
    )
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(is_changed, "changed")
    )
    return changes.select(
        "line_id",
        change_type.alias("change_type"),
        F.coalesce(new["pno"], old["pno"]).alias("pno"),
        old_avg.alias("old_avg"),
        new_avg.alias("new_avg"),
        old[LABEL].alias("old_label"),
        new[LABEL].alias("new_label"),
    ).where(F.col("change_type").isNotNull())
