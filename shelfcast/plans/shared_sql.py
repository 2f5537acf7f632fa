"""DuckDB common table expressions (CTEs) shared by the reference SQL of several queries."""

from shelfcast.functions.text import MISSING_MARKERS

MISSING_MARKERS_SQL_LIST = (
    "(" + ", ".join(f"'{marker}'" for marker in MISSING_MARKERS) + ")"
)

# fields: export rows with missing-value markers replaced by null. checked: the same rows with
# parsed values and validation results. cleaned: the valid rows, as sales lines.
EXPORTS_CTE = rf"""
fields AS (
    SELECT seq, store, exported_at, line_id,
           CASE WHEN doc_no NOT IN {MISSING_MARKERS_SQL_LIST} THEN doc_no END AS doc_no,
           CASE WHEN date_text NOT IN {MISSING_MARKERS_SQL_LIST} THEN date_text END AS date_text,
           CASE WHEN memo NOT IN {MISSING_MARKERS_SQL_LIST} THEN memo END AS memo,
           CASE WHEN item NOT IN {MISSING_MARKERS_SQL_LIST} THEN item END AS item,
           CASE WHEN qty NOT IN {MISSING_MARKERS_SQL_LIST} THEN qty END AS qty,
           CASE WHEN sales_price NOT IN {MISSING_MARKERS_SQL_LIST} THEN sales_price END AS sales_price,
           CASE WHEN amount NOT IN {MISSING_MARKERS_SQL_LIST} THEN amount END AS amount
    FROM export_lines
),
checked AS (
    SELECT *,
           CASE WHEN regexp_full_match(
                         date_text,
                         ' *(\d\d?/\d\d?/\d\d\d\d|\d\d\d\d-\d\d-\d\d)( \d\d:\d\d:\d\d)? *')
                THEN try_strptime(trim(date_text), ['%m/%d/%Y', '%m/%d/%Y %H:%M:%S',
                                                    '%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
           END AS sold_at,
           CASE WHEN regexp_full_match(qty, ' *[+-]?(\d+\.?\d*|\.\d+) *')
                THEN CAST(qty AS DOUBLE)
           END AS units,
           CASE WHEN contains(item, 'TIGIN') THEN 'TIGIN'
                WHEN contains(item, 'TICAR') THEN 'TICAR'
                WHEN contains(item, 'TICHA') THEN 'TICHA'
           END AS exception_code,
           nullif(regexp_extract(item, '[A-Za-z]{{3,5}}\p{{Nd}}+[A-Za-z]*'), '') AS pattern_code,
           coalesce(exception_code, pattern_code, 'N/A') AS pno,
           qty IS NULL OR sales_price IS NULL OR amount IS NULL AS is_incomplete,
           coalesce(regexp_matches(memo, '[cC][rR][eE][dD][iI][tT]'), false) AS is_credit,
           CASE WHEN is_incomplete THEN 'incomplete'
                WHEN is_credit THEN 'credit'
                WHEN sold_at IS NULL THEN 'bad_date'
                ELSE 'kept'
           END AS outcome
    FROM fields
),
cleaned AS (
    SELECT seq, store, exported_at, line_id, doc_no, sold_at, memo, item, units AS qty,
           sales_price, amount, pno
    FROM checked
    WHERE outcome = 'kept'
)"""

# merged: the history after upserting all exports, with the seq of each line's latest export row.
MERGED_CTE = f"""{EXPORTS_CTE},
winners AS (
    SELECT line_id, store, sold_at, pno, memo, qty, seq AS source_seq
    FROM cleaned
    WHERE line_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY line_id)
),
merged AS (
    SELECT * FROM winners
    UNION ALL
    SELECT line_id, store, sold_at, pno, memo, if(isnan(qty), NULL, qty), NULL
    FROM sales_history ANTI JOIN winners USING (line_id)
)"""

# history: all sales lines with N/A and NaN replaced by null, plus the overall and store anchors.
# sold: the lines that have both a sale date and a product code.
HISTORY_CTE = """
history AS (
    SELECT line_id, store, sold_at, nullif(pno, 'N/A') AS pno, memo,
           if(isnan(qty), NULL, qty) AS qty,
           max(sold_at) OVER () AS anchor,
           max(sold_at) OVER (PARTITION BY store) AS store_anchor
    FROM sales_history
),
sold AS (SELECT * FROM history WHERE sold_at IS NOT NULL AND pno IS NOT NULL)"""

# features: the feature table for active products. Requires a preceding sold CTE.
FEATURES_FROM_SOLD_CTE = """
active AS (
    SELECT pno,
           date_sub('day', max(sold_at), max(anchor)) AS days_since_last_sale,
           row_number() OVER (ORDER BY pno) - 1 AS pno_encoded
    FROM sold
    GROUP BY pno
    HAVING max(sold_at) >= max(anchor) - INTERVAL 28 DAY
),
features AS (
    SELECT line_id, pno, sold_at, qty,
           sum(qty) OVER last_four AS sales_last_4w,
           avg(qty) OVER last_four AS avg_weekly_sales,
           days_since_last_sale,
           days_since_last_sale / 7 AS recency_score,
           CAST(weekofyear(sold_at) AS INT) AS iso_week,
           CAST(month(sold_at) AS INT) AS sale_month,
           pno_encoded,
           lead(sold_at) OVER last_four AS next_sold_at,
           CAST(next_sold_at IS NOT NULL AS INT) AS will_sell_next_week
    FROM sold JOIN active USING (pno)
    WINDOW last_four AS (PARTITION BY pno ORDER BY sold_at, line_id ROWS 3 PRECEDING)
)"""

FEATURES_CTE = f"{HISTORY_CTE},{FEATURES_FROM_SOLD_CTE}"

# mondays: features and labels per product for each Monday with a sale in the prior four weeks.
WEEKLY_FEATURES_CTE = f"""{HISTORY_CTE},
product_mondays AS (
    SELECT DISTINCT pno, CAST(date_trunc('week', sold_at) AS DATE) + later AS week_start
    FROM (SELECT *, unnest([7, 14, 21, 28]) AS later FROM sold)
    WHERE week_start + 6 <= CAST(anchor AS DATE)
),
mondays AS (
    SELECT pno, week_start,
           coalesce(sum(qty) FILTER (sold_at >= week_start - 7 AND sold_at < week_start), 0)
               AS qty_last_week,
           coalesce(sum(qty) FILTER (sold_at < week_start), 0) AS qty_last_4w,
           count(*) FILTER (sold_at < week_start) AS lines_last_4w,
           week_start - CAST(max(sold_at) FILTER (sold_at < week_start) AS DATE)
               AS days_since_last_sale,
           CAST(weekofyear(week_start) AS INT) AS iso_week,
           CAST(month(week_start) AS INT) AS sale_month,
           CAST(max(sold_at) >= week_start AS INT) AS will_sell,
           coalesce(sum(qty) FILTER (sold_at >= week_start), 0) AS next_qty
    FROM product_mondays JOIN sold USING (pno)
    WHERE sold_at >= week_start - 28 AND sold_at < week_start + 7
    GROUP BY pno, week_start
)"""

# states: the latest forecast features per store and product. prepared: the baseline quantities.
PRODUCT_STATES_CTE = f"""{HISTORY_CTE},
states AS (
    SELECT store, pno, store_anchor,
           count(*) AS lines,
           max(sold_at) AS last_sold_at,
           sum(qty) FILTER (from_end <= 4) AS sales_last_4w,
           avg(qty) FILTER (from_end <= 4) AS avg_weekly_sales,
           max(qty) AS max_qty,
           first(memo ORDER BY sold_at, line_id) AS product_name
    FROM (
        SELECT *, row_number() OVER (PARTITION BY store, pno ORDER BY sold_at DESC, line_id DESC)
                      AS from_end
        FROM sold
    )
    GROUP BY store, pno, store_anchor
),
prepared AS (
    SELECT store, store_anchor, pno, product_name, ceil(avg_weekly_sales) AS predicted_quantity
    FROM states
    WHERE last_sold_at >= store_anchor - INTERVAL 28 DAY AND avg_weekly_sales > 1
)"""

# store_ranking: each store's top ten products. Must follow HISTORY_CTE or PRODUCT_STATES_CTE.
STORE_RANKING_CTE = """
store_ranking AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY store ORDER BY qty DESC, pno) AS INT)
                  AS sales_rank
    FROM (
        SELECT store, pno, store_anchor AS anchor_at, coalesce(sum(qty), 0) AS qty
        FROM sold
        WHERE sold_at >= store_anchor - INTERVAL 6 MONTH
        GROUP BY ALL
    )
    QUALIFY sales_rank <= 10
)"""

# requests: deduplicated requests, each with its list of Mondays and its validation status.
REQUESTS_CTE = r"""
request_days AS (
    SELECT DISTINCT request_id, submitted_at, store,
           CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(start_date AS DATE) END AS first_day,
           CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(end_date AS DATE) END AS last_day
    FROM forecast_requests LEFT JOIN stores ON store = store_option
),
requests AS (
    SELECT *,
           [CAST(d AS DATE) FOR d IN generate_series(first_day, last_day, INTERVAL 1 DAY)
            IF isodow(d) = 1] AS monday_list,
           CAST(len(monday_list) AS INT) AS mondays,
           CASE WHEN store IS NULL THEN 'unknown_store'
                WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
                WHEN first_day > last_day THEN 'reversed'
                WHEN mondays = 0 THEN 'no_monday'
                ELSE 'ok'
           END AS status
    FROM request_days
)"""
