"""Queries for product codes and names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import catalogue
from shelfcast.plans._inputs import sales_history
from shelfcast.plans.shared_sql import HISTORY_CTE

_NAMED_CTES = f"""{HISTORY_CTE},
named AS (
    SELECT *, translate(nullif(trim(memo, ' '), ''), '{ascii_uppercase}', '{ascii_lowercase}')
                  AS name
    FROM history
),
name_codes AS (
    SELECT name, pno, count(*) AS lines
    FROM named
    WHERE name IS NOT NULL AND pno IS NOT NULL
    GROUP BY name, pno
)"""


def product_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one profile per product: first and latest name, lifetime totals and forecast cap."""
    return catalogue.build_product_profiles(sales_history(spark, sf_dir))


PRODUCT_PROFILES_SQL = f"""
WITH {HISTORY_CTE}
SELECT pno,
       first(memo ORDER BY sold_at, line_id) AS first_name,
       last(memo ORDER BY sold_at, line_id) AS latest_name,
       min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at,
       count(*) AS lines, count(DISTINCT store) AS store_count,
       coalesce(sum(qty), 0) AS total_qty, max(qty) AS max_qty, max(qty) * 1.5 AS forecast_cap
FROM sold
GROUP BY pno
"""


def product_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each product's names with line counts and date ranges, and flag the most frequent."""
    return catalogue.summarize_product_names(sales_history(spark, sf_dir))


PRODUCT_NAMES_SQL = f"""
WITH {HISTORY_CTE}
SELECT pno, memo, count(*) AS lines, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at,
       memo IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY pno ORDER BY memo IS NULL, lines DESC, last_sold_at DESC, memo
       ) AS is_usual
FROM sold
GROUP BY pno, memo
"""


def code_case_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find product codes that differ only by case and therefore split a product's sales."""
    return catalogue.find_case_conflicts(sales_history(spark, sf_dir))


CODE_CASE_CONFLICTS_SQL = f"""
WITH {HISTORY_CTE},
codes AS (
    SELECT pno, translate(pno, '{ascii_lowercase}', '{ascii_uppercase}') AS folded_pno,
           count(*) AS lines, coalesce(sum(qty), 0) AS qty
    FROM history
    WHERE pno IS NOT NULL
    GROUP BY pno
)
SELECT *, count(*) OVER (PARTITION BY folded_pno) AS spellings,
       first_value(pno) OVER (PARTITION BY folded_pno ORDER BY lines DESC, pno) AS main_pno
FROM codes
QUALIFY spellings > 1
"""


def recover_uncoded_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest a product code for each line missing one by matching on normalized product name."""
    return catalogue.suggest_codes(sales_history(spark, sf_dir))


RECOVER_UNCODED_LINES_SQL = f"""
WITH {_NAMED_CTES},
suggestions AS (
    SELECT name, first(pno ORDER BY lines DESC, pno) AS suggested_pno,
           max(lines) AS lines, count(*) AS codes
    FROM name_codes
    GROUP BY name
)
SELECT line_id, store, memo, suggested_pno,
       coalesce(lines, 0) AS supporting_lines, coalesce(codes, 0) AS matching_codes
FROM named LEFT JOIN suggestions USING (name)
WHERE pno IS NULL
"""


def product_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group re-coded or renamed products into families (connected components of shared names)."""
    return catalogue.build_product_families(sales_history(spark, sf_dir))


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE {_NAMED_CTES},
specific AS (FROM name_codes QUALIFY count(*) OVER (PARTITION BY name) <= 10),
links AS (
    SELECT DISTINCT a.pno AS one, b.pno AS other FROM specific a JOIN specific b USING (name)
),
codes AS (SELECT pno, coalesce(sum(qty), 0) AS qty FROM history WHERE pno IS NOT NULL GROUP BY pno),
reach(pno, relative) AS (
    SELECT pno, pno FROM codes
    UNION
    SELECT pno, other FROM reach JOIN links ON one = relative
)
SELECT pno, family_pno,
       count(*) OVER (PARTITION BY family_pno) AS family_codes,
       sum(qty) OVER (PARTITION BY family_pno) AS family_qty
FROM codes JOIN (SELECT pno, min(relative) AS family_pno FROM reach GROUP BY pno) USING (pno)
"""
