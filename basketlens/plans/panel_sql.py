"""Reference SQL for the panel jobs, written the naive way (customer x period x
status grid, left joins, zero fill) as an independent check of the Spark plans,
which aggregate per customer instead.  Views are named after the source tables.
"""

# The standard line columns of each layout: renamed, period 0 read as 3 in the
# second layout, incomplete lines dropped in the second and third, one row per line_id.
DATASET1_LINES_SQL = """
SELECT DISTINCT ON (line_id) line_id, customer_code, period_code, date_code,
       revenue_after_discount_incl_vat AS rev, quantity_sold AS qty, redeemer_latest_ind AS status
FROM purchase_lines
"""

DATASET2_LINES_SQL = """
SELECT DISTINCT ON (line_id) line_id, customer_card_number AS customer_code,
       CASE WHEN period_code = 0 THEN 3 ELSE period_code END AS period_code, date_code,
       revenue_after_discount_incl_vat AS rev, quantity_sold AS qty, Redeemer_ind AS status
FROM card_lines
WHERE line_id IS NOT NULL AND customer_card_number IS NOT NULL AND period_code IS NOT NULL
  AND date_code IS NOT NULL AND revenue_after_discount_incl_vat IS NOT NULL
  AND NOT isnan(revenue_after_discount_incl_vat) AND quantity_sold IS NOT NULL
  AND Redeemer_ind IS NOT NULL AND ingested_at IS NOT NULL
"""

DATASET3_LINES_SQL = """
SELECT DISTINCT ON (line_id) line_id, customer_card_number AS customer_code, period_code, date_code,
       revenue_after_discount_incl_vat AS rev, quantity_sold AS qty, redeemer_latest_ind AS status
FROM basket_lines
WHERE line_id IS NOT NULL AND customer_card_number IS NOT NULL AND period_code IS NOT NULL
  AND date_code IS NOT NULL AND revenue_after_discount_incl_vat IS NOT NULL
  AND NOT isnan(revenue_after_discount_incl_vat) AND quantity_sold IS NOT NULL
  AND redeemer_latest_ind IS NOT NULL AND ingested_at IS NOT NULL
"""

# Steps shared by every panel query: trims by exact type-1 quantiles (rank ceil(0.999 n)),
# customer drop, grid of customers x observed periods x statuses, zero fill, segments.
PANEL_STEPS_SQL = """
raw AS ({lines}),
cal AS (
  SELECT period_code,
         datediff('day', DATE '1970-01-01', max(try_strptime(CAST(date_code AS VARCHAR), '%Y%m%d'))::DATE) AS last_day_number
  FROM raw GROUP BY period_code),
n1 AS (SELECT count(*) AS n FROM raw WHERE rev IS NOT NULL AND NOT isnan(rev)),
q1 AS (
  SELECT min(rev) AS q FROM (
    SELECT rev, row_number() OVER (ORDER BY rev) AS rn FROM raw WHERE rev IS NOT NULL AND NOT isnan(rev)) r, n1
  WHERE rn >= (999 * n + 999) // 1000),
s1 AS (SELECT raw.* FROM raw, q1 WHERE rev < q1.q AND rev > 0),
n2 AS (SELECT count(*) AS n FROM s1),
q2 AS (
  SELECT min(qty) AS q FROM (SELECT qty, row_number() OVER (ORDER BY qty) AS rn FROM s1) r, n2
  WHERE rn >= (999 * n + 999) // 1000),
trimmed AS (SELECT s1.* FROM s1, q2 WHERE s1.qty < q2.q),
clean AS (
  SELECT line_id, customer_code, period_code, date_code, rev,
         CASE WHEN qty < 1 THEN 1.0 ELSE qty END AS qty, status FROM trimmed),
kept_c AS (
  SELECT customer_code FROM clean GROUP BY customer_code
  HAVING count(*) FILTER (WHERE period_code IN (1, 2, 3)) > 0),
kept AS (SELECT * FROM clean WHERE customer_code IN (SELECT customer_code FROM kept_c)),
periods AS (SELECT DISTINCT period_code FROM kept),
cust_status AS (SELECT DISTINCT customer_code, status FROM kept),
grid AS (SELECT c.customer_code, p.period_code, c.status FROM cust_status c CROSS JOIN periods p),
joined AS (
  SELECT g.customer_code, g.period_code, g.status, k.rev, k.qty, k.date_code
  FROM grid g LEFT JOIN kept k ON g.customer_code = k.customer_code AND g.period_code = k.period_code),
past AS (
  SELECT customer_code, round(sum(coalesce(rev, 0)), 6) AS past_revenue
  FROM joined WHERE period_code <> 4 GROUP BY customer_code),
bounds AS (SELECT quantile_cont(past_revenue, 0.8) AS q80, quantile_cont(past_revenue, 0.95) AS q95 FROM past),
seg AS (
  SELECT customer_code, past_revenue, q80, q95,
         CASE WHEN past_revenue < q80 THEN 1 WHEN past_revenue > q95 THEN 3 ELSE 2 END AS lvl
  FROM past, bounds),
agg AS (
  SELECT j.customer_code, j.period_code, avg(s.lvl)::DOUBLE AS lvl, avg(j.status::DOUBLE) AS status,
         sum(coalesce(rev, 0)) AS total_revenue, avg(coalesce(qty, 0)) AS average_quantity_sold,
         sum(coalesce(qty, 0)) AS quantity_sold, count(*) AS n,
         max(datediff('day', DATE '1970-01-01', try_strptime(CAST(date_code AS VARCHAR), '%Y%m%d')::DATE)) AS last_day
  FROM joined j JOIN seg s USING (customer_code) GROUP BY j.customer_code, j.period_code),
panel AS (
  SELECT customer_code, period_code, lvl AS initial_expenditure_level, status AS redeemer_latest_ind,
         total_revenue, average_quantity_sold, quantity_sold,
         CAST(CASE WHEN quantity_sold = 0 THEN 0 ELSE n END AS BIGINT) AS frequency,
         CAST(last_day AS INTEGER) AS recency_last_date,
         CASE WHEN total_revenue = 0 AND quantity_sold = 0 THEN 0 ELSE total_revenue / quantity_sold END AS average_price,
         CAST(lvl = 1 AS INTEGER) AS light_buyer, CAST(lvl = 2 AS INTEGER) AS medium_buyer,
         CAST(lvl = 3 AS INTEGER) AS heavy_buyer, CAST(total_revenue = 0 AS INTEGER) AS churner,
         CAST(CASE WHEN last_day IS NULL THEN 140 ELSE cal.last_day_number - last_day END AS INTEGER) AS recency,
         CAST(period_code = 4 AND status = 1 AS INTEGER) AS sdid_treatment,
         CAST(period_code = 1 AS INTEGER) AS period1, CAST(period_code = 2 AS INTEGER) AS period2,
         CAST(period_code = 3 AS INTEGER) AS period3, CAST(period_code = 4 AS INTEGER) AS period4
  FROM agg LEFT JOIN cal USING (period_code)),
churned AS (
  SELECT customer_code, initial_expenditure_level FROM panel
  WHERE period_code = 4 AND churner = 1 AND redeemer_latest_ind = 1),
study AS (SELECT * FROM panel WHERE customer_code NOT IN (SELECT customer_code FROM churned))
"""

PANEL_DATASET1_SQL = "WITH " + PANEL_STEPS_SQL.format(lines=DATASET1_LINES_SQL) + "SELECT * FROM panel"
PANEL_DATASET2_SQL = "WITH " + PANEL_STEPS_SQL.format(lines=DATASET2_LINES_SQL) + "SELECT * FROM panel"
PANEL_DATASET3_SQL = "WITH " + PANEL_STEPS_SQL.format(lines=DATASET3_LINES_SQL) + "SELECT * FROM panel"


def dataset1_sql(select: str) -> str:
    """A query over the first-layout panel steps, ending in ``select``."""
    return "WITH " + PANEL_STEPS_SQL.format(lines=DATASET1_LINES_SQL) + select
