"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Views are named after the source tables.  The panel steps are those of
``panel_sql``; each constant is named for what it computes.
"""

from basketlens.plans.panel_sql import DATASET1_LINES_SQL, PANEL_STEPS_SQL

_STEPS1 = "WITH " + PANEL_STEPS_SQL.format(lines=DATASET1_LINES_SQL)

CLEAN_LINES_DATASET1_SQL = _STEPS1 + """
SELECT line_id, customer_code, period_code, date_code, rev AS revenue, qty AS quantity, status AS redeemer_latest_ind
FROM kept"""

PERIOD_CALENDAR_DATASET1_SQL = """
SELECT period_code,
       min(try_strptime(CAST(date_code AS VARCHAR), '%Y%m%d'))::DATE AS first_date,
       max(try_strptime(CAST(date_code AS VARCHAR), '%Y%m%d'))::DATE AS last_date,
       CAST(datediff('day', DATE '1970-01-01', max(try_strptime(CAST(date_code AS VARCHAR), '%Y%m%d'))::DATE) AS INTEGER)
         AS last_day_number
FROM purchase_lines GROUP BY period_code"""

NO_HISTORY_CUSTOMERS_DATASET1_SQL = _STEPS1 + """
SELECT customer_code, count(*) FILTER (WHERE period_code = 4) AS lines_period4,
       sum(rev) FILTER (WHERE period_code = 4) AS revenue_period4
FROM clean GROUP BY customer_code
HAVING count(*) FILTER (WHERE period_code IN (1, 2, 3)) = 0 AND count(*) FILTER (WHERE period_code = 4) > 0"""

PURCHASES_BY_PERIOD_DATASET1_SQL = _STEPS1 + """
SELECT customer_code,
       count(*) FILTER (WHERE period_code = 1) AS n_period1, count(*) FILTER (WHERE period_code = 2) AS n_period2,
       count(*) FILTER (WHERE period_code = 3) AS n_period3, count(*) FILTER (WHERE period_code = 4) AS n_period4
FROM clean GROUP BY customer_code"""

CUSTOMER_SEGMENT_DATASET1_SQL = _STEPS1 + """
SELECT customer_code, past_revenue, lvl AS level, q80, q95 FROM seg"""

SEGMENT_REVENUE_DATASET1_SQL = _STEPS1 + """
SELECT lvl AS level, count(*) AS customers, sum(past_revenue) AS past_revenue,
       sum(past_revenue) / sum(sum(past_revenue)) OVER () AS share
FROM seg GROUP BY lvl"""

CHURNED_REDEEMERS_DATASET1_SQL = _STEPS1 + """
SELECT customer_code, initial_expenditure_level FROM churned"""

STATUS_SHARE_DATASET1_SQL = _STEPS1 + """
SELECT redeemer_latest_ind, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM panel GROUP BY redeemer_latest_ind"""

DESCRIPTIVES_DATASET1_SQL = _STEPS1 + """
SELECT period_code, initial_expenditure_level, redeemer_latest_ind,
       avg(total_revenue) AS sum_revenue, avg(average_quantity_sold) AS mean_quantit, avg(frequency) AS sum_frequen,
       avg(average_price) AS mean_price, avg(recency) AS mean_recency, count(*) AS n_total
FROM panel
WHERE total_revenue <> 0 AND average_quantity_sold <> 0 AND frequency <> 0 AND average_price <> 0
GROUP BY period_code, initial_expenditure_level, redeemer_latest_ind
ORDER BY redeemer_latest_ind, initial_expenditure_level, period_code"""

CHART_REVENUE_BY_SEGMENT_DATASET1_SQL = _STEPS1 + """
SELECT initial_expenditure_level, period_code, redeemer_latest_ind, sum(total_revenue) AS revenuesum
FROM panel GROUP BY initial_expenditure_level, period_code, redeemer_latest_ind
UNION ALL
SELECT initial_expenditure_level, period_code, -1.0, sum(total_revenue)
FROM panel GROUP BY initial_expenditure_level, period_code"""

DID_CELL_MEANS_DATASET1_SQL = _STEPS1 + """,
long AS (
  UNPIVOT (SELECT CASE initial_expenditure_level WHEN 1 THEN 'light_' WHEN 2 THEN 'medium_' ELSE 'heavy_' END AS "Group",
                  period_code, redeemer_latest_ind, total_revenue, average_quantity_sold,
                  CAST(frequency AS DOUBLE) AS frequency, average_price, CAST(recency AS DOUBLE) AS recency FROM study)
  ON total_revenue, average_quantity_sold, frequency, average_price, recency
  INTO NAME Dependent_variable VALUE v),
m AS (
  SELECT "Group", Dependent_variable,
         avg(v) FILTER (WHERE period_code IN (1, 2, 3) AND redeemer_latest_ind = 1) AS mean_pre_redeemer,
         avg(v) FILTER (WHERE period_code IN (1, 2, 3) AND redeemer_latest_ind = 0) AS mean_pre_control,
         avg(v) FILTER (WHERE period_code = 4 AND redeemer_latest_ind = 1) AS mean_post_redeemer,
         avg(v) FILTER (WHERE period_code = 4 AND redeemer_latest_ind = 0) AS mean_post_control
  FROM long GROUP BY "Group", Dependent_variable)
SELECT *, (mean_post_redeemer - mean_post_control) - (mean_pre_redeemer - mean_pre_control) AS did FROM m"""

OUTCOMES_LONG_DATASET1_SQL = _STEPS1 + """
SELECT customer_code, period_code, outcome, value, initial_expenditure_level, redeemer_latest_ind FROM (
  UNPIVOT (SELECT customer_code, period_code, initial_expenditure_level, redeemer_latest_ind, total_revenue,
                  average_quantity_sold, CAST(frequency AS DOUBLE) AS frequency, average_price,
                  CAST(recency AS DOUBLE) AS recency FROM panel)
  ON total_revenue, average_quantity_sold, frequency, average_price, recency INTO NAME outcome VALUE value)"""

SDID_PANEL_DATASET1_SQL = _STEPS1 + """,
long AS (
  UNPIVOT (SELECT customer_code, initial_expenditure_level, period_code, sdid_treatment, total_revenue,
                  average_quantity_sold, CAST(frequency AS DOUBLE) AS frequency, average_price,
                  CAST(recency AS DOUBLE) AS recency FROM study)
  ON total_revenue, average_quantity_sold, frequency, average_price, recency INTO NAME Dependent_variable VALUE v)
SELECT CASE initial_expenditure_level WHEN 1 THEN 'light_' WHEN 2 THEN 'medium_' ELSE 'heavy_' END AS "Group",
       Dependent_variable, customer_code,
       max(v) FILTER (WHERE period_code = 1) AS y1, max(v) FILTER (WHERE period_code = 2) AS y2,
       max(v) FILTER (WHERE period_code = 3) AS y3, max(v) FILTER (WHERE period_code = 4) AS y4,
       CAST(coalesce(max(sdid_treatment) FILTER (WHERE period_code = 4), 0) AS INTEGER) AS treated
FROM long GROUP BY ALL"""

SDID_NOISE_LEVEL_DATASET1_SQL = (
    "WITH u AS (" + SDID_PANEL_DATASET1_SQL + """),
d AS (SELECT "Group", Dependent_variable, y2 - y1 AS diff FROM u WHERE treated = 0
      UNION ALL SELECT "Group", Dependent_variable, y3 - y2 FROM u WHERE treated = 0),
c AS (SELECT "Group", Dependent_variable, count(*) FILTER (WHERE treated = 0) AS n_control,
             count(*) FILTER (WHERE treated = 1) AS n_treated FROM u GROUP BY ALL),
s AS (SELECT "Group", Dependent_variable, stddev_samp(diff) AS sd FROM d GROUP BY ALL)
SELECT c."Group", c.Dependent_variable, n_control, n_treated,
       CASE WHEN n_control >= 1 AND n_treated >= 1 THEN sd END AS noise,
       CASE WHEN n_control >= 1 AND n_treated >= 1 THEN pow(n_treated, 0.25) * sd END AS zeta_omega,
       CASE WHEN n_control >= 1 AND n_treated >= 1 THEN 1e-6 * sd END AS zeta_lambda
FROM c LEFT JOIN s USING ("Group", Dependent_variable)""")

SMALL_QUANTITY_PROFILE_DATASET1_SQL = _STEPS1 + """,
small AS (SELECT * FROM trimmed WHERE qty < 1)
SELECT 'revenue_after_discount_incl_vat' AS column_name, count(rev) AS n, min(rev) AS min,
       quantile_cont(rev, 0.25) AS q1, quantile_cont(rev, 0.5) AS median, avg(rev) AS mean,
       quantile_cont(rev, 0.75) AS q3, max(rev) AS max FROM small
UNION ALL
SELECT 'quantity_sold', count(qty), min(qty), quantile_cont(qty, 0.25), quantile_cont(qty, 0.5), avg(qty),
       quantile_cont(qty, 0.75), max(qty) FROM small"""


def _distribution(dataset: str, table: str, column: str) -> str:
    x = f"CAST({column} AS DOUBLE)"
    ok = f"{column} IS NOT NULL AND NOT isnan({x})"
    return (f"SELECT '{dataset}' AS dataset, '{column}' AS column_name, count(*) FILTER (WHERE NOT ({ok})) AS n_missing, "
            f"min({x}) FILTER (WHERE {ok}) AS min, quantile_cont({x}, 0.25) FILTER (WHERE {ok}) AS q1, "
            f"quantile_cont({x}, 0.5) FILTER (WHERE {ok}) AS median, avg({x}) FILTER (WHERE {ok}) AS mean, "
            f"quantile_cont({x}, 0.75) FILTER (WHERE {ok}) AS q3, max({x}) FILTER (WHERE {ok}) AS max FROM {table}")


# the numeric columns of each layout, source names kept
LINE_DISTRIBUTION_SUMMARY_SQL = "\nUNION ALL\n".join(
    _distribution(ds, table, c)
    for ds, table, cols in [
        ("dataset1", "purchase_lines", ["customer_code", "period_code", "date_code", "revenue_after_discount_incl_vat",
                                        "quantity_sold", "redeemer_latest_ind"]),
        ("dataset2", "card_lines", ["customer_card_number", "period_code", "date_code", "revenue_after_discount_incl_vat",
                                    "quantity_sold", "Redeemer_ind"]),
        ("dataset3", "basket_lines", ["customer_card_number", "period_code", "date_code", "revenue_after_discount_incl_vat",
                                      "quantity_sold", "redeemer_latest_ind"]),
    ]
    for c in cols
)

_ALL_LINES = """
all_lines AS (
  SELECT 'dataset1' AS dataset, line_id, customer_code, period_code, date_code, revenue_after_discount_incl_vat,
         quantity_sold, redeemer_latest_ind, ingested_at FROM purchase_lines
  UNION ALL
  SELECT 'dataset2', line_id, customer_card_number, CASE WHEN period_code = 0 THEN 3 ELSE period_code END, date_code,
         revenue_after_discount_incl_vat, quantity_sold, Redeemer_ind, ingested_at FROM card_lines
  UNION ALL
  SELECT 'dataset3', line_id, customer_card_number, period_code, date_code, revenue_after_discount_incl_vat,
         quantity_sold, redeemer_latest_ind, ingested_at FROM basket_lines),
once AS (SELECT DISTINCT ON (dataset, line_id) * FROM all_lines)"""

MIXED_STATUS_CUSTOMERS_SQL = "WITH " + _ALL_LINES + """
SELECT dataset, customer_code, count(*) FILTER (WHERE redeemer_latest_ind = 0) AS lines_status0,
       count(*) FILTER (WHERE redeemer_latest_ind = 1) AS lines_status1,
       min(try_strptime(CAST(date_code AS VARCHAR), '%Y%m%d')::DATE) FILTER (WHERE redeemer_latest_ind = 1)
         AS first_date_status1
FROM once WHERE customer_code IS NOT NULL AND redeemer_latest_ind IS NOT NULL
GROUP BY dataset, customer_code
HAVING count(*) FILTER (WHERE redeemer_latest_ind = 0) > 0 AND count(*) FILTER (WHERE redeemer_latest_ind = 1) > 0"""

LINES_ARRIVAL_PROFILE_SQL = "WITH " + _ALL_LINES + """,
d AS (SELECT dataset, period_code,
             datediff('day', try_strptime(CAST(date_code AS VARCHAR), '%Y%m%d')::DATE, CAST(ingested_at AS DATE)) AS delay
      FROM once WHERE period_code IS NOT NULL AND try_strptime(CAST(date_code AS VARCHAR), '%Y%m%d') IS NOT NULL)
SELECT dataset, period_code, count(*) AS lines, CAST(max(delay) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE delay > 30) AS lines_over_30_days,
       count(*) FILTER (WHERE delay > 30) / count(*) AS share_over_30_days
FROM d GROUP BY dataset, period_code"""

DUPLICATE_LINES_REPORT_SQL = "WITH " + _ALL_LINES + """
SELECT dataset, line_id, count(*) AS copies,
       CAST(count(DISTINCT (customer_code, period_code, date_code, revenue_after_discount_incl_vat, quantity_sold,
                            redeemer_latest_ind, ingested_at)) = 1 AS INTEGER) AS identical,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM all_lines GROUP BY dataset, line_id HAVING count(*) > 1"""

_SHEET = """
norm AS (
  SELECT trim(Dataset) AS Dataset,
         CASE lower(trim(Control_variable)) WHEN 'revenue' THEN 'Revenue' WHEN 'quantity' THEN 'Quantity'
              WHEN 'price' THEN 'Price' WHEN 'frequency' THEN 'Frequency' WHEN 'recency' THEN 'Recency' END AS cv,
         CASE lower(trim(Control_variable)) WHEN 'revenue' THEN 1 WHEN 'quantity' THEN 2 WHEN 'price' THEN 3
              WHEN 'frequency' THEN 4 WHEN 'recency' THEN 5 END AS facet,
         y
  FROM summary_sheet)"""

SUMMARY_BY_DATASET_SQL = "WITH " + _SHEET + """
SELECT cv AS Control_variable, facet, Dataset, sum(y) AS total_y, count(*) AS rows
FROM (SELECT DISTINCT Dataset, cv, facet, y FROM norm WHERE cv IS NOT NULL)
GROUP BY cv, facet, Dataset ORDER BY facet, Dataset"""

SUMMARY_SHEET_LOAD_SQL = "WITH " + _SHEET + """
SELECT DISTINCT Dataset, cv AS Control_variable, y FROM norm WHERE cv IS NOT NULL AND y IS NOT NULL"""

CHURN_CLEAN_TELCO_SQL = """
SELECT customer_id, trim(gender) AS gender, senior_citizen, trim(partner) AS partner, trim(dependents) AS dependents,
       tenure_months, trim(phone_service) AS phone_service, trim(multiple_lines) AS multiple_lines,
       trim(internet_service) AS internet_service, trim(online_security) AS online_security,
       trim(online_backup) AS online_backup, trim(streaming_tv) AS streaming_tv, trim(contract) AS contract,
       trim(paperless_billing) AS paperless_billing, trim(payment_method) AS payment_method, monthly_charges,
       TRY_CAST(NULLIF(trim(total_charges), '') AS DOUBLE) AS total_charges,
       CAST(CASE lower(trim(churn)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS INTEGER) AS label
FROM telco_customers"""

# the twelve text features of the subscriber file
_TEXT = ["gender", "partner", "dependents", "phone_service", "multiple_lines", "internet_service", "online_security",
         "online_backup", "streaming_tv", "contract", "paperless_billing", "payment_method"]

CHURN_PROFILE_SQL = "WITH clean AS (" + CHURN_CLEAN_TELCO_SQL + "),\nlong AS (" + "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS feature, {c} AS category, label FROM clean" for c in _TEXT]
    + ["SELECT 'senior_citizen', CAST(senior_citizen AS VARCHAR), label FROM clean",
       "SELECT 'tenure_band', CASE WHEN tenure_months <= 12 THEN '0-12' WHEN tenure_months <= 24 THEN '13-24' "
       "WHEN tenure_months <= 48 THEN '25-48' ELSE '49-72' END, label FROM clean"]
) + """)
SELECT feature, category, count(*) AS subscribers, count(*) FILTER (WHERE label = 1) AS churners,
       count(*) FILTER (WHERE label = 1) / count(*) AS churn_rate
FROM long GROUP BY feature, category"""

CHURN_ENCODE_SQL = "WITH clean AS (" + CHURN_CLEAN_TELCO_SQL + "),\nlong AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS category FROM clean" for c in _TEXT
) + """),
counts AS (SELECT column_name, category, count(*) AS n FROM long WHERE category IS NOT NULL GROUP BY ALL),
modes AS (SELECT column_name, arg_max(category, n * 1e9 - rank_alpha) AS mode FROM (
  SELECT *, rank() OVER (PARTITION BY column_name ORDER BY category) AS rank_alpha FROM counts) GROUP BY column_name),
filled AS (SELECT l.column_name, coalesce(l.category, m.mode) AS category FROM long l JOIN modes m USING (column_name)),
fc AS (SELECT column_name, category, count(*) AS n FROM filled GROUP BY ALL)
SELECT column_name, category, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) - 1 AS INTEGER) AS idx
FROM fc"""

_PANELS = """
p AS (
  SELECT 'dataset1' AS dataset, * FROM ({d1})
  UNION ALL SELECT 'dataset2', * FROM ({d2})
  UNION ALL SELECT 'dataset3', * FROM ({d3}))"""


def _panels_cte() -> str:
    from basketlens.plans.panel_sql import PANEL_DATASET1_SQL, PANEL_DATASET2_SQL, PANEL_DATASET3_SQL

    return _PANELS.format(d1=PANEL_DATASET1_SQL, d2=PANEL_DATASET2_SQL, d3=PANEL_DATASET3_SQL)


DESCRIPTIVES_REPORT_SQL = "WITH " + _panels_cte() + """,
a AS (SELECT * FROM p WHERE total_revenue <> 0 AND average_quantity_sold <> 0 AND frequency <> 0 AND average_price <> 0)
SELECT dataset,
       CASE GROUPING(initial_expenditure_level) * 2 + GROUPING(redeemer_latest_ind)
            WHEN 0 THEN 'level_status' WHEN 1 THEN 'level' WHEN 2 THEN 'status' ELSE 'period' END AS "grouping",
       period_code, initial_expenditure_level, redeemer_latest_ind,
       avg(total_revenue) AS sum_revenue, avg(average_quantity_sold) AS mean_quantit, avg(frequency) AS sum_frequen,
       avg(average_price) AS mean_price, avg(recency) AS mean_recency, count(*) AS n_total
FROM a
GROUP BY GROUPING SETS ((dataset, period_code, initial_expenditure_level, redeemer_latest_ind),
                        (dataset, period_code, initial_expenditure_level),
                        (dataset, period_code, redeemer_latest_ind), (dataset, period_code))"""

CHART_TABLES_REPORT_SQL = "WITH " + _panels_cte() + """,
s AS (
  SELECT 'all' AS scope, * FROM p
  UNION ALL
  SELECT CASE initial_expenditure_level WHEN 1 THEN 'light' WHEN 2 THEN 'medium' ELSE 'heavy' END, * FROM p),
g AS (
  SELECT dataset, scope, period_code,
         CASE WHEN GROUPING(redeemer_latest_ind) = 1 THEN -1.0 ELSE redeemer_latest_ind END AS status,
         sum(total_revenue) AS revenue, avg(average_quantity_sold) AS quantity, avg(frequency) AS frequency,
         avg(average_price) AS price, avg(recency) AS recency
  FROM s GROUP BY GROUPING SETS ((dataset, scope, period_code, redeemer_latest_ind), (dataset, scope, period_code))),
u AS (UNPIVOT g ON revenue, quantity, frequency, price, recency INTO NAME measure VALUE value)
SELECT dataset, scope, measure, period_code, status,
       CASE status WHEN -1 THEN 'Total' WHEN 0 THEN 'Non-redeemer' WHEN 1 THEN 'Redeemer' END AS status_label, value
FROM u"""

CUSTOMER_BUCKETS_DATASET1_SQL = _STEPS1 + """,
codes AS (SELECT DISTINCT customer_code FROM kept),
b AS (SELECT quantile_cont(customer_code, 0.2) AS b1, quantile_cont(customer_code, 0.4) AS b2,
             quantile_cont(customer_code, 0.6) AS b3, quantile_cont(customer_code, 0.8) AS b4 FROM codes),
k AS (
  SELECT kept.*, CASE WHEN customer_code <= b1 THEN 1 WHEN customer_code <= b2 THEN 2 WHEN customer_code <= b3 THEN 3
                      WHEN customer_code <= b4 THEN 4 ELSE 5 END AS bucket
  FROM kept, b),
per_bucket AS (
  SELECT bucket, count(DISTINCT customer_code) AS customers, count(*) AS lines, sum(rev) AS revenue,
         min(customer_code) AS lowest_code, max(customer_code) AS highest_code
  FROM k GROUP BY bucket)
SELECT CAST(bucket AS INTEGER) AS bucket, customers, lines, revenue,
       sum(revenue) OVER (ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue,
       lowest_code, highest_code
FROM per_bucket"""


def _audit(dataset: str, lines_sql: str, raw_table: str) -> str:
    steps = PANEL_STEPS_SQL.format(lines=lines_sql)
    return f"""SELECT * FROM (WITH {steps}
SELECT '{dataset}' AS dataset,
       (SELECT count(*) FROM {raw_table}) AS raw_lines,
       (SELECT count(DISTINCT line_id) FROM {raw_table}) AS distinct_lines,
       (SELECT count(*) FROM raw) AS complete_lines,
       (SELECT count(*) FROM raw, q1 WHERE rev < q1.q) AS after_revenue_trim,
       (SELECT count(*) FROM s1) AS after_positive,
       (SELECT count(*) FROM trimmed) AS after_quantity_trim,
       (SELECT count(*) FROM kept_c) AS kept_customers,
       (SELECT count(DISTINCT customer_code) FROM clean) - (SELECT count(*) FROM kept_c) AS dropped_no_history,
       (SELECT count(*) FROM panel) AS panel_rows,
       (SELECT count(*) FROM churned) AS churned_redeemers)"""


def _balance(dataset: str, lines_sql: str) -> str:
    steps = PANEL_STEPS_SQL.format(lines=lines_sql)
    return f"""SELECT * FROM (WITH {steps},
m AS (SELECT customer_code, sum(rev) AS r, count(DISTINCT status) AS k FROM kept GROUP BY customer_code)
SELECT '{dataset}' AS dataset, count(DISTINCT customer_code) AS customers, count(DISTINCT period_code) AS periods,
       count(*) AS cells,
       count(DISTINCT customer_code) * count(DISTINCT period_code) - count(DISTINCT (customer_code, period_code))
         AS missing_cells,
       count(*) - count(DISTINCT (customer_code, period_code)) AS duplicate_cells,
       sum(total_revenue) - (SELECT sum(r * k) FROM m) AS revenue_gap
FROM panel)"""


def _layouts():
    from basketlens.plans.panel_sql import DATASET1_LINES_SQL, DATASET2_LINES_SQL, DATASET3_LINES_SQL

    return [("dataset1", DATASET1_LINES_SQL, "purchase_lines"), ("dataset2", DATASET2_LINES_SQL, "card_lines"),
            ("dataset3", DATASET3_LINES_SQL, "basket_lines")]


CLEANING_AUDIT_SQL = "\nUNION ALL\n".join(_audit(ds, sql, table) for ds, sql, table in _layouts())

PANEL_BALANCE_CHECK_SQL = "\nUNION ALL\n".join(_balance(ds, sql) for ds, sql, _ in _layouts())

LINES_STANDARDIZED_SQL = "WITH " + _ALL_LINES.split("),\nonce AS")[0] + """)
SELECT DISTINCT ON (dataset, line_id) dataset, line_id, customer_code, period_code, date_code,
       revenue_after_discount_incl_vat, quantity_sold, redeemer_latest_ind, ingested_at
FROM all_lines
WHERE line_id IS NOT NULL AND customer_code IS NOT NULL AND period_code IS NOT NULL AND date_code IS NOT NULL
  AND revenue_after_discount_incl_vat IS NOT NULL AND NOT isnan(revenue_after_discount_incl_vat)
  AND quantity_sold IS NOT NULL AND redeemer_latest_ind IS NOT NULL AND ingested_at IS NOT NULL
  AND period_code BETWEEN 1 AND 4 AND try_strptime(CAST(date_code AS VARCHAR), '%Y%m%d') IS NOT NULL
  AND redeemer_latest_ind IN (0, 1)"""

CHURN_IMPUTE_SQL = "WITH clean AS (" + CHURN_CLEAN_TELCO_SQL + "),\nlong AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS category FROM clean WHERE {c} IS NOT NULL" for c in _TEXT
) + """),
counts AS (SELECT column_name, category, count(*) AS n FROM long GROUP BY ALL),
modes AS (SELECT column_name, category AS mode FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) AS r FROM counts) WHERE r = 1)
SELECT customer_id, """ + ", ".join(
    f"coalesce({c}, (SELECT mode FROM modes WHERE column_name = '{c}')) AS {c}" if c in _TEXT else
    ("coalesce(total_charges, 0.0) AS total_charges" if c == "total_charges" else c)
    for c in ["gender", "senior_citizen", "partner", "dependents", "tenure_months", "phone_service", "multiple_lines",
              "internet_service", "online_security", "online_backup", "streaming_tv", "contract", "paperless_billing",
              "payment_method", "monthly_charges", "total_charges", "label"]
) + " FROM clean"
