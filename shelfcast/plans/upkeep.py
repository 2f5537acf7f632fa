"""Queries that incrementally update stored tables with new exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import history as jobs
from shelfcast.operators.corrections import get_latest_versions
from shelfcast.plans.shared_sql import EXPORTS_CTE, FEATURES_CTE, MERGED_CTE
from shelfcast.sources.scratch import materialize, create_scratch_folder
from shelfcast.sources.tables import read_table

EXPORTS_TO_WITHDRAW = "brinmoor", date(2024, 7, 1), date(2024, 9, 30)
"""The store and inclusive date range of the exports that ``withdraw_exports`` rolls back."""


def merge_exports_into_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the cleaned exports into the history table and return it with each line's origin."""
    initial_df = read_table(spark, sf_dir, "sales_history")
    history_table = jobs.open_history(spark, create_scratch_folder(spark, "history"))
    return jobs.merge_exports(
        history_table, read_table(spark, sf_dir, "export_lines"), initial_df
    )


MERGE_EXPORTS_INTO_HISTORY_SQL = f"""
WITH {MERGED_CTE}
SELECT * EXCLUDE (source_seq),
       CASE WHEN source_seq IS NULL THEN 'kept'
            WHEN line_id IN (SELECT line_id FROM sales_history) THEN 'updated'
            ELSE 'inserted'
       END AS origin
FROM merged
"""


def withdraw_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back one quarter of a store's exports and report the action for each history line."""
    initial_df, exports_df = (
        read_table(spark, sf_dir, name) for name in ("sales_history", "export_lines")
    )
    history_table = jobs.open_history(
        spark, create_scratch_folder(spark, "history"), initial_df
    )
    jobs.upsert_exports(history_table, exports_df)
    return jobs.withdraw_exports(
        spark, history_table.path, *EXPORTS_TO_WITHDRAW, initial_df, exports_df
    )


WITHDRAW_EXPORTS_SQL = f"""
WITH {MERGED_CTE},
withdrawn AS (
    SELECT seq FROM export_lines
    WHERE store = '{EXPORTS_TO_WITHDRAW[0]}'
      AND CAST(exported_at AS DATE) BETWEEN '{EXPORTS_TO_WITHDRAW[1]}' AND '{EXPORTS_TO_WITHDRAW[2]}'
),
afterwards AS (
    FROM (
        SELECT line_id, store, sold_at, pno, memo, qty, seq AS source_seq
        FROM cleaned ANTI JOIN withdrawn USING (seq)
        UNION ALL
        SELECT line_id, store, sold_at, pno, memo, if(isnan(qty), NULL, qty), NULL
        FROM sales_history
    )
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY source_seq DESC NULLS LAST) = 1
)
SELECT merged.line_id,
       CASE WHEN withdrawn.seq IS NULL THEN 'kept'
            WHEN afterwards.line_id IS NULL THEN 'removed'
            ELSE 'restored'
       END AS action,
       afterwards.* EXCLUDE (line_id),
       coalesce(afterwards.qty, 0) - coalesce(merged.qty, 0) AS qty_change
FROM merged
LEFT JOIN withdrawn ON withdrawn.seq = merged.source_seq
LEFT JOIN afterwards ON afterwards.line_id = merged.line_id
"""


def history_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track every version of each sales line with its validity interval (SCD Type 2)."""
    initial_df = read_table(spark, sf_dir, "sales_history")
    versions_table = jobs.open_versions(
        spark, create_scratch_folder(spark, "versions"), initial_df
    )
    return jobs.load_versions(versions_table, read_table(spark, sf_dir, "export_lines"))


HISTORY_VERSIONS_SQL = f"""
WITH {EXPORTS_CTE},
entries AS (
    SELECT line_id, store, sold_at, pno, memo, qty, seq, exported_at
    FROM cleaned
    WHERE line_id IS NOT NULL
    UNION ALL
    SELECT line_id, store, sold_at, pno, memo, if(isnan(qty), NULL, qty), NULL, NULL
    FROM sales_history
),
changed AS (
    FROM entries
    QUALIFY (store, sold_at, pno, memo, qty) IS DISTINCT FROM
            lag((store, sold_at, pno, memo, qty))
                OVER (PARTITION BY line_id ORDER BY seq NULLS FIRST)
)
SELECT line_id, row_number() OVER in_order AS version_no, store, sold_at, pno, memo, qty,
       seq AS source_seq, exported_at AS valid_from, lead(exported_at) OVER in_order AS valid_to,
       lead(seq) OVER in_order IS NULL AS is_current
FROM changed
WINDOW in_order AS (PARTITION BY line_id ORDER BY seq NULLS FIRST)
"""


def refresh_rolling_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the stored four-row rolling features from the exports and return changed lines."""
    history_df = read_table(spark, sf_dir, "sales_history")
    features_table = jobs.open_features(
        spark, create_scratch_folder(spark, "features"), history_df
    )
    latest_versions_df = materialize(
        get_latest_versions(read_table(spark, sf_dir, "export_lines"))
    )
    return jobs.refresh_features(features_table, latest_versions_df)


REFRESH_ROLLING_FEATURES_SQL = f"""
WITH {MERGED_CTE},
sides AS (
    SELECT side, line_id, pno,
           avg(if(isnan(qty), NULL, qty)) OVER last_four AS mean,
           CAST(lead(sold_at) OVER last_four IS NOT NULL AS INT) AS label
    FROM (
        SELECT 'old' AS side, line_id, pno, sold_at, qty FROM sales_history
        UNION ALL
        SELECT 'new', line_id, pno, sold_at, qty FROM merged
    )
    WHERE sold_at IS NOT NULL AND pno <> 'N/A'
    WINDOW last_four AS (PARTITION BY side, pno ORDER BY sold_at, line_id ROWS 3 PRECEDING)
)
SELECT line_id,
       CASE WHEN o.pno IS NULL THEN 'added'
            WHEN n.pno IS NULL THEN 'removed'
            WHEN o.pno <> n.pno OR o.label <> n.label OR abs(o.mean - n.mean) > 1e-9
                 OR (o.mean IS NULL) <> (n.mean IS NULL) THEN 'changed'
       END AS change_type,
       coalesce(n.pno, o.pno) AS pno,
       o.mean AS old_avg, n.mean AS new_avg, o.label AS old_label, n.label AS new_label
FROM (FROM sides WHERE side = 'old') AS o
FULL JOIN (FROM sides WHERE side = 'new') AS n USING (line_id)
WHERE change_type IS NOT NULL
"""


def extend_product_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign IDs to active products, then to new codes in the exports, preserving existing IDs."""
    history_df = read_table(spark, sf_dir, "sales_history")
    dictionary_table = jobs.open_dictionary(
        spark, create_scratch_folder(spark, "dictionary"), history_df
    )
    return jobs.extend_dictionary(
        dictionary_table, read_table(spark, sf_dir, "export_lines")
    )


EXTEND_PRODUCT_DICTIONARY_SQL = f"""
WITH {FEATURES_CTE}, {EXPORTS_CTE}
SELECT pno, row_number() OVER (ORDER BY is_new, pno) - 1 AS pno_encoded, is_new
FROM (
    SELECT pno, false AS is_new FROM active
    UNION
    SELECT pno, true FROM cleaned ANTI JOIN active USING (pno) WHERE pno <> 'N/A'
)
"""
