"""Reference SQL (DuckDB dialect) stating what queries return.

Each constant is one SELECT over the raw tables registered as views under
their own names (``sale_rows``, ``stock_snapshots``, ``staff_reviews``). The
tests run them in DuckDB and compare with the Spark queries. They restate
the rules independently of the Spark code: window ``row_number`` for the
first copy, ``quantile_cont`` for quantiles, ``generate_series`` for the
calendar. Queries whose output is not fixed (approximations, principal
components) have no entry here; their tests check bounds and laws instead.
"""

from __future__ import annotations

# Unicode white space trimmed around cells (RE2 syntax).
_WS = ("[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
       "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")
_DIGITS = "[0-9](?:_?[0-9])*"
_LITERAL = f"[+-]?(?:{_DIGITS}(?:\\.(?:{_DIGITS})?)?|\\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _decimal(x: str) -> str:
    s = f"replace({_trim(x)}, ' ', '')"
    marked = (f"(CASE WHEN contains({s}, ',') AND contains({s}, '.') THEN "
              f"(CASE WHEN regexp_matches({s}, ',[^.]*$') "
              f"THEN replace(replace({s}, '.', ''), ',', '.') ELSE replace({s}, ',', '') END) "
              f"ELSE replace({s}, ',', '.') END)")
    # a point after a letter or underscore is never part of a number
    plain = f"regexp_replace({marked}, '\\b\\.([0-9]{{3}})\\b', '\\1', 'g')"
    return (f"(CASE WHEN regexp_matches({marked}, '[A-Za-z_]\\.[0-9]{{3}}\\b') THEN NULL "
            f"WHEN regexp_full_match({plain}, '{_LITERAL}') "
            f"THEN TRY_CAST(replace({plain}, '_', '') AS DOUBLE) END)")


def _num(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x}::DOUBLE END)"


def _ts(x: str) -> str:
    t = _trim(x)
    dt1 = "([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\\.[0-9]{1,6})?"
    d1 = "([0-9]{4})-([0-9]{2})-([0-9]{2})"
    d2 = "([0-9]{2})/([0-9]{2})/([0-9]{4})"
    d3 = "([0-9]{4})/([0-9]{2})/([0-9]{2})"

    def g(p, i):
        return f"regexp_extract({t}, '^{p}$', {i})"

    frac = (f"(CASE WHEN {g(dt1, 7)} = '' THEN 0 ELSE "
            f"CAST(rpad(substr({g(dt1, 7)}, 2, 6), 6, '0') AS BIGINT) END)")
    datetime = (f"try_strptime({g(dt1, 1)} || '-' || {g(dt1, 2)} || '-' || {g(dt1, 3)} || ' ' || "
                f"{g(dt1, 4)} || ':' || {g(dt1, 5)} || ':' || {g(dt1, 6)}, '%Y-%m-%d %H:%M:%S')"
                f" + to_microseconds({frac})")
    return (f"(CASE WHEN regexp_full_match({t}, '{dt1}') THEN {datetime} "
            f"WHEN regexp_full_match({t}, '{d1}') THEN try_strptime({t}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({t}, '{d2}') THEN try_strptime({t}, '%d/%m/%Y') "
            f"WHEN regexp_full_match({t}, '{d3}') THEN try_strptime({t}, '%Y/%m/%d') END)")


def _dedupe(conformed: str, data_columns: list[str]) -> str:
    part = ", ".join(data_columns)
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {part} "
            f"ORDER BY loaded_at, source_file, source_row) AS _rn FROM {conformed}) WHERE _rn = 1")


_SALES_DATA = ["sale_id", "sale_date", "product_id", "customer_id", "store_id", "quantity",
               "unit_price", "discount_percent", "sales_amount", "profit_margin", "Notes"]
_INVENTORY_DATA = ["inventory_id", "snapshot_date", "warehouse_id", "category_id", "product_code",
                   "stock_qty", "reorder_level", "unit_cost", "total_value", "Bin_Location"]
_HR_DATA = ["record_id", "employee_id", "review_date", "department_id", "performance_score",
            "hours_worked", "overtime_hours", "salary", "bonus", "Comments"]

CONFORMED_SALES_SQL = f"""
SELECT Sale_ID AS sale_id, {_ts('Sale_Date')} AS sale_date, Product_ID AS product_id,
       Customer_ID AS customer_id, Store_ID AS store_id, {_num('Quantity')} AS quantity,
       {_decimal('Unit_Price')} AS unit_price, {_decimal('Discount_Percent')} AS discount_percent,
       {_decimal('Sales_Amount')} AS sales_amount, {_decimal('Profit_Margin')} AS profit_margin,
       Notes, source_file, source_row, loaded_at
FROM sale_rows"""

CONFORMED_INVENTORY_SQL = f"""
SELECT Inventory_ID AS inventory_id, {_ts('Date')} AS snapshot_date, Warehouse_ID AS warehouse_id,
       Category_ID AS category_id, Product_Code AS product_code,
       {_decimal('Stock_Quantity')} AS stock_qty, {_num('Reorder_Level')} AS reorder_level,
       {_decimal('Unit_Cost')} AS unit_cost, {_decimal('Total_Value')} AS total_value,
       Bin_Location, source_file, source_row, loaded_at
FROM stock_snapshots"""

CONFORMED_HR_SQL = f"""
SELECT Record_ID AS record_id, Employee_ID AS employee_id, {_ts('Review_Date')} AS review_date,
       Department_ID AS department_id, {_num('Performance_Score')} AS performance_score,
       {_num('Hours_Worked')} AS hours_worked, {_decimal('Overtime_Hours')} AS overtime_hours,
       {_decimal('Salary')} AS salary, {_decimal('Bonus')} AS bonus,
       Comments, source_file, source_row, loaded_at
FROM staff_reviews"""

_STAGING = f"""
WITH stg_sales AS ({_dedupe(f'({CONFORMED_SALES_SQL})', _SALES_DATA)}),
stg_inventory AS ({_dedupe(f'({CONFORMED_INVENTORY_SQL})', _INVENTORY_DATA)}),
stg_hr AS ({_dedupe(f'({CONFORMED_HR_SQL})', _HR_DATA)}),
fact_sales AS (
  SELECT sale_id, CAST(strftime(sale_date, '%Y%m%d') AS INTEGER) AS date_id,
         coalesce(product_id, 0) AS product_key, coalesce(customer_id, 0) AS customer_key,
         coalesce(store_id, 0) AS store_key, 0::BIGINT AS employee_key,
         quantity, unit_price, discount_percent, sales_amount, profit_margin, source_file, source_row
  FROM stg_sales),
fact_inventory_snapshot AS (
  SELECT inventory_id, CAST(strftime(snapshot_date, '%Y%m%d') AS INTEGER) AS date_id,
         coalesce(TRY_CAST(regexp_extract(product_code, '([0-9]+)$', 1) AS BIGINT), 0) AS product_key,
         coalesce(warehouse_id, 0) AS warehouse_key,
         stock_qty, reorder_level, unit_cost, total_value, source_file, source_row
  FROM stg_inventory),
customer_metrics AS (
  SELECT customer_id,
         floor(date_diff('microsecond', max(sale_date),
                         (SELECT max(sale_date) FROM stg_sales) + INTERVAL 1 DAY) / 86400000000.0)::BIGINT
           AS recency_days,
         count(sale_id) AS frequency,
         coalesce(sum(TRY_CAST(sales_amount AS DECIMAL(38,12)))::DOUBLE, 0.0) AS monetary
  FROM stg_sales WHERE customer_id IS NOT NULL GROUP BY customer_id),
cuts AS (
  SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS r,
         quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS f,
         quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS m
  FROM customer_metrics),
scored AS (
  SELECT customer_id, recency_days, frequency, monetary,
    CASE WHEN recency_days <= r[1] THEN 5 WHEN recency_days <= r[2] THEN 4
         WHEN recency_days <= r[3] THEN 3 WHEN recency_days <= r[4] THEN 2 ELSE 1 END AS r_score,
    CASE WHEN frequency <= f[1] THEN 1 WHEN frequency <= f[2] THEN 2
         WHEN frequency <= f[3] THEN 3 WHEN frequency <= f[4] THEN 4 ELSE 5 END AS f_score,
    CASE WHEN monetary <= m[1] THEN 1 WHEN monetary <= m[2] THEN 2
         WHEN monetary <= m[3] THEN 3 WHEN monetary <= m[4] THEN 4 ELSE 5 END AS m_score
  FROM customer_metrics, cuts),
segmented AS (
  SELECT *, r_score + f_score + m_score AS segment_score,
    CASE WHEN r_score + f_score + m_score >= 12 THEN 'VIP'
         WHEN r_score + f_score + m_score >= 9 THEN 'Loyal'
         WHEN r_score + f_score + m_score >= 6 THEN 'Regular' ELSE 'At Risk' END AS segment_label
  FROM scored),
stocked AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(product_code, '([0-9]+)$', 1) AS BIGINT) AS product_id,
         product_code, category_id
  FROM stg_inventory
  WHERE TRY_CAST(regexp_extract(product_code, '([0-9]+)$', 1) AS BIGINT) IS NOT NULL
    AND product_code IS NOT NULL AND category_id IS NOT NULL),
sold AS (SELECT DISTINCT product_id FROM stg_sales WHERE product_id IS NOT NULL),
matched AS (SELECT DISTINCT s.product_id, k.product_code, k.category_id
            FROM sold s LEFT JOIN stocked k ON s.product_id = k.product_id),
monthly_sales AS (
  SELECT date_trunc('month', strptime(date_id::VARCHAR, '%Y%m%d'))::DATE AS month,
         coalesce(sum(TRY_CAST(sales_amount AS DECIMAL(38,12)))::DOUBLE, 0.0) AS sales_amount_total,
         coalesce(sum(TRY_CAST(quantity AS DECIMAL(38,12)))::DOUBLE, 0.0) AS sales_qty_total,
         (sum(TRY_CAST(discount_percent AS DECIMAL(38,12)))::DOUBLE / nullif(count(discount_percent), 0)) AS avg_discount, (sum(TRY_CAST(profit_margin AS DECIMAL(38,12)))::DOUBLE / nullif(count(profit_margin), 0)) AS avg_profit_margin
  FROM fact_sales WHERE date_id IS NOT NULL GROUP BY 1),
monthly_hr AS (
  SELECT date_trunc('month', review_date)::DATE AS month,
         (sum(TRY_CAST(performance_score AS DECIMAL(38,12)))::DOUBLE / nullif(count(performance_score), 0)) AS perf_score_avg, (sum(TRY_CAST(hours_worked AS DECIMAL(38,12)))::DOUBLE / nullif(count(hours_worked), 0)) AS hours_worked_avg,
         (sum(TRY_CAST(overtime_hours AS DECIMAL(38,12)))::DOUBLE / nullif(count(overtime_hours), 0)) / ((sum(TRY_CAST(overtime_hours AS DECIMAL(38,12)))::DOUBLE / nullif(count(overtime_hours), 0)) + 1e-9) AS overtime_ratio,
         (sum(TRY_CAST(salary AS DECIMAL(38,12)))::DOUBLE / nullif(count(salary), 0)) AS salary_avg, (sum(TRY_CAST(bonus AS DECIMAL(38,12)))::DOUBLE / nullif(count(bonus), 0)) AS bonus_avg
  FROM stg_hr WHERE review_date IS NOT NULL GROUP BY 1),
monthly_inventory AS (
  SELECT date_trunc('month', strptime(date_id::VARCHAR, '%Y%m%d'))::DATE AS month,
         (sum(TRY_CAST(stock_qty AS DECIMAL(38,12)))::DOUBLE / nullif(count(stock_qty), 0)) AS inv_stock_avg,
         count(*) FILTER (WHERE stock_qty <= 0)::DOUBLE AS inv_stockouts,
         (sum(TRY_CAST((stock_qty - reorder_level) AS DECIMAL(38,12)))::DOUBLE / nullif(count(stock_qty - reorder_level), 0)) AS inv_reorder_gap_avg,
         (sum(TRY_CAST(unit_cost AS DECIMAL(38,12)))::DOUBLE / nullif(count(unit_cost), 0)) AS unit_cost_avg,
         coalesce(sum(TRY_CAST(total_value AS DECIMAL(38,12)))::DOUBLE, 0.0) AS inv_value_total
  FROM fact_inventory_snapshot WHERE date_id IS NOT NULL GROUP BY 1),
monthly_features AS (
  SELECT coalesce(s.month, h.month, i.month) AS month,
         sales_amount_total, sales_qty_total, avg_discount, avg_profit_margin,
         perf_score_avg, hours_worked_avg, overtime_ratio, salary_avg, bonus_avg,
         inv_stock_avg, inv_stockouts, inv_reorder_gap_avg, unit_cost_avg, inv_value_total
  FROM monthly_sales s
  FULL JOIN monthly_hr h ON s.month = h.month
  FULL JOIN monthly_inventory i ON coalesce(s.month, h.month) = i.month
  WHERE EXISTS (SELECT 1 FROM monthly_sales))
"""

_FEATURES = ["sales_amount_total", "sales_qty_total", "avg_discount", "avg_profit_margin",
             "perf_score_avg", "hours_worked_avg", "overtime_ratio", "salary_avg", "bonus_avg",
             "inv_stock_avg", "inv_stockouts", "inv_reorder_gap_avg", "unit_cost_avg",
             "inv_value_total"]

INGEST_SALES_SQL = _STAGING + "SELECT * FROM stg_sales"
INGEST_INVENTORY_SQL = _STAGING + "SELECT * FROM stg_inventory"
INGEST_HR_SQL = _STAGING + "SELECT * FROM stg_hr"
DROP_DUPLICATE_ROWS_SQL = INGEST_INVENTORY_SQL

INGEST_COUNTS_SQL = _STAGING + """
SELECT 'sales' AS domain, (SELECT count(*) FROM sale_rows) AS raw_rows,
       (SELECT count(*) FROM stg_sales) AS staged_rows,
       (SELECT count(*) FROM sale_rows) - (SELECT count(*) FROM stg_sales) AS repeats_removed
UNION ALL
SELECT 'inventory', (SELECT count(*) FROM stock_snapshots), (SELECT count(*) FROM stg_inventory),
       (SELECT count(*) FROM stock_snapshots) - (SELECT count(*) FROM stg_inventory)
UNION ALL
SELECT 'hr', (SELECT count(*) FROM staff_reviews), (SELECT count(*) FROM stg_hr),
       (SELECT count(*) FROM staff_reviews) - (SELECT count(*) FROM stg_hr)"""

NORMALIZE_COLUMNS_SQL = """
SELECT Sale_ID AS sale_id, Sale_Date AS sale_date, Product_ID AS product_id,
       Customer_ID AS customer_id, Store_ID AS store_id, Quantity AS quantity,
       Unit_Price AS unit_price, Discount_Percent AS discount_percent,
       Sales_Amount AS sales_amount, Profit_Margin AS profit_margin,
       Notes, source_file, source_row, loaded_at
FROM sale_rows"""


def _cells_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, source_file, source_row, '{c}' AS column_name, "
        f"{c} AS raw, {_decimal(c)} AS value FROM {table}" for c in columns)


PARSE_DECIMAL_SQL = "\nUNION ALL\n".join([
    _cells_sql("sale_rows", ["Unit_Price", "Discount_Percent", "Sales_Amount", "Profit_Margin"]),
    _cells_sql("stock_snapshots", ["Stock_Quantity", "Unit_Cost", "Total_Value"]),
    _cells_sql("staff_reviews", ["Overtime_Hours", "Salary", "Bonus"]),
])

COERCE_DATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, source_file, source_row, {c} AS raw, {_ts(c)} AS parsed FROM {t}"
    for t, c in [("sale_rows", "Sale_Date"), ("stock_snapshots", "Date"),
                 ("staff_reviews", "Review_Date")])

COERCE_NUMERIC_SQL = f"""
SELECT Record_ID AS record_id, {_num('Performance_Score')} AS performance_score,
       {_num('Hours_Worked')} AS hours_worked, {_decimal('Overtime_Hours')} AS overtime_hours,
       {_decimal('Salary')} AS salary, {_decimal('Bonus')} AS bonus, source_file, source_row
FROM staff_reviews"""


def _bad_sql(table: str, dates: list[str], texts: list[str], numbers: list[str]) -> list[str]:
    out = []
    for c in dates:
        out.append(f"SELECT '{table}' AS table_name, source_file, source_row, '{c}' AS column_name, "
                   f"{c} AS raw, 'bad_date' AS problem FROM {table} "
                   f"WHERE {c} IS NOT NULL AND {_ts(c)} IS NULL")
    for c in texts:
        out.append(f"SELECT '{table}', source_file, source_row, '{c}', {c}, 'bad_number' FROM {table} "
                   f"WHERE {c} IS NOT NULL AND {_decimal(c)} IS NULL")
    for c in numbers:
        out.append(f"SELECT '{table}', source_file, source_row, '{c}', 'NaN', 'nan' FROM {table} "
                   f"WHERE isnan({c} + 0)")  # an expression keeps DuckDB from pushing isnan into the scan
    return out


QUARANTINE_BAD_CELLS_SQL = "\nUNION ALL\n".join(
    _bad_sql("sale_rows", ["Sale_Date"],
             ["Unit_Price", "Discount_Percent", "Sales_Amount", "Profit_Margin"], ["Quantity"])
    + _bad_sql("stock_snapshots", ["Date"], ["Stock_Quantity", "Unit_Cost", "Total_Value"],
               ["Reorder_Level"])
    + _bad_sql("staff_reviews", ["Review_Date"], ["Overtime_Hours", "Salary", "Bonus"],
               ["Performance_Score", "Hours_Worked"]))

MONTH_FLOOR_SQL = _STAGING + """
SELECT 'sales' AS domain, source_file, source_row, date_trunc('month', sale_date)::DATE AS month FROM stg_sales
UNION ALL SELECT 'inventory', source_file, source_row, date_trunc('month', snapshot_date)::DATE FROM stg_inventory
UNION ALL SELECT 'hr', source_file, source_row, date_trunc('month', review_date)::DATE FROM stg_hr"""

DATE_KEY_SQL = _STAGING + """
SELECT source_file, source_row,
       (year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date))::INTEGER AS date_id
FROM stg_sales"""

DATE_FROM_KEY_SQL = _STAGING + """
SELECT DISTINCT date_id, try_strptime(date_id::VARCHAR, '%Y%m%d')::DATE AS date
FROM fact_sales WHERE date_id IS NOT NULL"""

PRODUCT_ID_FROM_CODE_SQL = _STAGING + """
SELECT DISTINCT product_code, TRY_CAST(regexp_extract(product_code, '([0-9]+)$', 1) AS BIGINT) AS product_id
FROM stg_inventory WHERE product_code IS NOT NULL"""

PRODUCT_CODE_FROM_ID_SQL = _STAGING + """
SELECT DISTINCT product_id, 'PRD_' || lpad(product_id::VARCHAR, greatest(4, length(product_id::VARCHAR))::INTEGER, '0')
       AS product_code
FROM matched WHERE product_code IS NULL"""

DEFAULT_KEYS_SQL = _STAGING + """
SELECT source_file, source_row, coalesce(product_id, 0) AS product_key,
       coalesce(customer_id, 0) AS customer_key, coalesce(store_id, 0) AS store_key
FROM stg_sales"""

RFM_METRICS_SQL = _STAGING + "SELECT * FROM customer_metrics"

QUINTILE_CUTS_SQL = _STAGING + """
SELECT metric, p, cut FROM (
  SELECT 'recency_days' AS metric, unnest([0.2, 0.4, 0.6, 0.8]) AS p, unnest(r) AS cut FROM cuts
  UNION ALL SELECT 'frequency', unnest([0.2, 0.4, 0.6, 0.8]), unnest(f) FROM cuts
  UNION ALL SELECT 'monetary', unnest([0.2, 0.4, 0.6, 0.8]), unnest(m) FROM cuts)"""

QUINTILE_SCORE_SQL = _STAGING + "SELECT customer_id, r_score, f_score, m_score FROM scored"

SEGMENT_LABEL_SQL = _STAGING + "SELECT customer_id, segment_score, segment_label FROM segmented"

DIM_CUSTOMER_SQL = _STAGING + """
SELECT customer_id AS customer_key, recency_days, frequency, monetary, r_score, f_score, m_score,
       segment_score, segment_label FROM segmented
UNION ALL
SELECT 0, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
WHERE NOT EXISTS (SELECT 1 FROM segmented WHERE customer_id = 0)"""

DIM_DATE_SQL = _STAGING + """
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INTEGER AS date_id, d::DATE AS date,
       year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month,
       day(d)::INTEGER AS day_of_month, isodow(d)::INTEGER AS day_of_week, isodow(d) >= 6 AS is_weekend
FROM (SELECT unnest(generate_series(min(sale_date)::DATE, max(sale_date)::DATE, INTERVAL 1 DAY)) AS d
      FROM stg_sales WHERE sale_date IS NOT NULL)"""

DIM_PRODUCT_SQL = _STAGING + """
SELECT DISTINCT product_id AS product_key, product_id,
       coalesce(product_code, 'PRD_' || lpad(product_id::VARCHAR,
                greatest(4, length(product_id::VARCHAR))::INTEGER, '0')) AS product_code, category_id
FROM matched
UNION ALL
SELECT 0, 0, 'UNKNOWN', NULL WHERE NOT EXISTS (SELECT 1 FROM matched WHERE product_id = 0)"""

MATCH_PRODUCTS_SQL = _STAGING + "SELECT * FROM matched"

DISTINCT_MEMBERS_SQL = _STAGING + "SELECT * FROM stocked"

DIM_STORE_SQL = _STAGING + """
SELECT DISTINCT store_id AS store_key, store_id, 'Store ' || store_id::VARCHAR AS store_name,
       'retail' AS store_type
FROM stg_sales WHERE store_id IS NOT NULL
UNION ALL
SELECT 0, 0, 'UNKNOWN', 'UNKNOWN'
WHERE NOT EXISTS (SELECT 1 FROM stg_sales WHERE store_id = 0)"""

ADD_UNKNOWN_ROW_SQL = DIM_STORE_SQL

EMPLOYEE_PROFILE_SQL = _STAGING + """
SELECT e.employee_id, d.department_id, e.salary, e.bonus
FROM (SELECT employee_id, quantile_cont(salary, 0.5) AS salary, quantile_cont(bonus, 0.5) AS bonus
      FROM stg_hr WHERE employee_id IS NOT NULL GROUP BY employee_id) e
LEFT JOIN (SELECT employee_id, department_id FROM (
             SELECT employee_id, department_id, row_number() OVER (
               PARTITION BY employee_id ORDER BY loaded_at, source_file, source_row) AS rn
             FROM stg_hr WHERE employee_id IS NOT NULL AND department_id IS NOT NULL) WHERE rn = 1) d
  ON e.employee_id = d.employee_id"""

DIM_EMPLOYEE_SQL = f"""
WITH profile AS ({EMPLOYEE_PROFILE_SQL})
SELECT employee_id AS employee_key, employee_id, department_id, salary, bonus FROM profile
UNION ALL
SELECT 0, 0, NULL, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM profile WHERE employee_id = 0)"""

FACT_SALES_SQL = _STAGING + "SELECT * FROM fact_sales"
FACT_INVENTORY_SNAPSHOT_SQL = _STAGING + "SELECT * FROM fact_inventory_snapshot"
MONTHLY_SALES_SQL = _STAGING + "SELECT * FROM monthly_sales"
MONTHLY_HR_SQL = _STAGING + "SELECT * FROM monthly_hr"
MONTHLY_INVENTORY_SQL = _STAGING + "SELECT * FROM monthly_inventory"
MONTHLY_FEATURES_SQL = _STAGING + "SELECT * FROM monthly_features ORDER BY month"

ALIGN_MONTHS_SQL = _STAGING + """
SELECT m.month,
       m.month IN (SELECT month FROM monthly_sales) AS in_sales,
       m.month IN (SELECT month FROM monthly_hr) AS in_hr,
       m.month IN (SELECT month FROM monthly_inventory) AS in_inventory
FROM (SELECT month FROM monthly_sales UNION SELECT month FROM monthly_hr
      UNION SELECT month FROM monthly_inventory) m
ORDER BY m.month"""

ZERO_FILL_DOMAIN_SQL = _STAGING + """
SELECT month, 0.0 AS perf_score_avg, 0.0 AS hours_worked_avg, 0.0 AS overtime_ratio,
       0.0 AS salary_avg, 0.0 AS bonus_avg
FROM monthly_sales"""

IMPUTE_MEDIAN_SQL = _STAGING + "SELECT month, " + ", ".join(
    f"coalesce({c}, (SELECT quantile_cont({c}, 0.5) FROM monthly_features)) AS {c}" for c in _FEATURES
) + " FROM monthly_features"

CUSTOMER_COHORTS_SQL = _STAGING + """
, active AS (
  SELECT customer_id, date_trunc('month', sale_date)::DATE AS month, count(*) AS lines,
         sum(TRY_CAST(sales_amount AS DECIMAL(38,12))) AS spent
  FROM stg_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL),
cohort AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id)
SELECT c.cohort_month, date_diff('month', c.cohort_month, a.month)::INTEGER AS months_since,
       (SELECT count(*) FROM cohort k WHERE k.cohort_month = c.cohort_month) AS cohort_size,
       count(*) AS active_customers, sum(a.lines)::BIGINT AS lines,
       coalesce(sum(a.spent)::DOUBLE, 0.0) AS sales_amount_total
FROM active a JOIN cohort c USING (customer_id)
GROUP BY ALL"""


STORE_MONTHLY_SALES_SQL = _STAGING + """
SELECT store_key, date_trunc('month', strptime(date_id::VARCHAR, '%Y%m%d'))::DATE AS month, count(*) AS lines,
       coalesce(sum(TRY_CAST(sales_amount AS DECIMAL(38,12)))::DOUBLE, 0.0) AS sales_amount_total, coalesce(sum(TRY_CAST(quantity AS DECIMAL(38,12)))::DOUBLE, 0.0) AS sales_qty_total,
       count(DISTINCT sale_id) AS receipts
FROM fact_sales WHERE date_id IS NOT NULL GROUP BY ALL"""

TOP_PRODUCTS_MONTHLY_SQL = _STAGING + """
SELECT month, rank::INTEGER AS rank, product_key, sales_amount_total FROM (
  SELECT month, product_key, sales_amount_total,
         row_number() OVER (PARTITION BY month ORDER BY sales_amount_total DESC, product_key) AS rank
  FROM (SELECT date_trunc('month', strptime(date_id::VARCHAR, '%Y%m%d'))::DATE AS month, product_key, coalesce(sum(TRY_CAST(sales_amount AS DECIMAL(38,12)))::DOUBLE, 0.0) AS sales_amount_total
        FROM fact_sales WHERE date_id IS NOT NULL AND product_key <> 0 GROUP BY ALL))
WHERE rank <= 10"""

SALES_ARRIVAL_LAG_SQL = _STAGING + """
SELECT date_trunc('month', sale_date)::DATE AS sale_month, date_trunc('month', loaded_at)::DATE AS loaded_month,
       count(*) AS lines,
       max(floor(date_diff('microsecond', sale_date, loaded_at) / 86400000000.0))::BIGINT AS late_days_max
FROM stg_sales WHERE sale_date IS NOT NULL GROUP BY ALL"""

REPEAT_ROWS_BY_FILE_SQL = _STAGING + """
SELECT r.domain, r.source_file, r.raw_rows, coalesce(k.kept_rows, 0) AS kept_rows,
       r.raw_rows - coalesce(k.kept_rows, 0) AS repeats
FROM (SELECT 'sales' AS domain, source_file, count(*) AS raw_rows FROM sale_rows GROUP BY ALL
      UNION ALL SELECT 'inventory', source_file, count(*) FROM stock_snapshots GROUP BY ALL
      UNION ALL SELECT 'hr', source_file, count(*) FROM staff_reviews GROUP BY ALL) r
LEFT JOIN (SELECT 'sales' AS domain, source_file, count(*) AS kept_rows FROM stg_sales GROUP BY ALL
           UNION ALL SELECT 'inventory', source_file, count(*) FROM stg_inventory GROUP BY ALL
           UNION ALL SELECT 'hr', source_file, count(*) FROM stg_hr GROUP BY ALL) k
  ON r.domain = k.domain AND r.source_file = k.source_file"""

PRODUCT_INVENTORY_COVERAGE_SQL = _STAGING + """
, stocked_ids AS (SELECT DISTINCT TRY_CAST(regexp_extract(product_code, '([0-9]+)$', 1) AS BIGINT) AS id
                  FROM stg_inventory
                  WHERE TRY_CAST(regexp_extract(product_code, '([0-9]+)$', 1) AS BIGINT) IS NOT NULL)
SELECT (SELECT count(*) FROM sold) AS sold_products, (SELECT count(*) FROM stocked_ids) AS stocked_products,
       (SELECT count(*) FROM sold WHERE product_id IN (SELECT id FROM stocked_ids)) AS matched,
       (SELECT count(*) FROM sold WHERE product_id IN (SELECT id FROM stocked_ids))
         / nullif((SELECT count(*) FROM sold), 0) AS coverage"""

WAREHOUSE_MONTHLY_INVENTORY_SQL = _STAGING + """
SELECT warehouse_key, date_trunc('month', strptime(date_id::VARCHAR, '%Y%m%d'))::DATE AS month,
       (sum(TRY_CAST(stock_qty AS DECIMAL(38,12)))::DOUBLE / nullif(count(stock_qty), 0)) AS inv_stock_avg,
       count(*) FILTER (WHERE stock_qty <= 0)::DOUBLE AS inv_stockouts,
       (sum(TRY_CAST((stock_qty - reorder_level) AS DECIMAL(38,12)))::DOUBLE / nullif(count((stock_qty - reorder_level)), 0)) AS inv_reorder_gap_avg,
       (sum(TRY_CAST(unit_cost AS DECIMAL(38,12)))::DOUBLE / nullif(count(unit_cost), 0)) AS unit_cost_avg, coalesce(sum(TRY_CAST(total_value AS DECIMAL(38,12)))::DOUBLE, 0.0) AS inv_value_total
FROM fact_inventory_snapshot WHERE date_id IS NOT NULL GROUP BY ALL"""

DEPARTMENT_MONTHLY_HR_SQL = _STAGING + """
SELECT department_id, date_trunc('month', review_date)::DATE AS month,
       (sum(TRY_CAST(performance_score AS DECIMAL(38,12)))::DOUBLE / nullif(count(performance_score), 0)) AS perf_score_avg, (sum(TRY_CAST(hours_worked AS DECIMAL(38,12)))::DOUBLE / nullif(count(hours_worked), 0)) AS hours_worked_avg,
       (sum(TRY_CAST(overtime_hours AS DECIMAL(38,12)))::DOUBLE / nullif(count(overtime_hours), 0)) / ((sum(TRY_CAST(overtime_hours AS DECIMAL(38,12)))::DOUBLE / nullif(count(overtime_hours), 0)) + 1e-9) AS overtime_ratio,
       (sum(TRY_CAST(salary AS DECIMAL(38,12)))::DOUBLE / nullif(count(salary), 0)) AS salary_avg, (sum(TRY_CAST(bonus AS DECIMAL(38,12)))::DOUBLE / nullif(count(bonus), 0)) AS bonus_avg
FROM stg_hr WHERE review_date IS NOT NULL AND department_id IS NOT NULL GROUP BY ALL"""

SEGMENT_SUMMARY_SQL = _STAGING + """
SELECT segment_label, count(*) AS customers, coalesce(sum(TRY_CAST(monetary AS DECIMAL(38,12)))::DOUBLE, 0.0) AS monetary_total,
       avg(recency_days) AS avg_recency_days, count(*) / (SELECT count(*) FROM segmented) AS share
FROM segmented GROUP BY segment_label"""

MONTHLY_SALES_BY_SEGMENT_SQL = _STAGING + """
SELECT date_trunc('month', strptime(date_id::VARCHAR, '%Y%m%d'))::DATE AS month, s.segment_label, count(*) AS lines, coalesce(sum(TRY_CAST(f.sales_amount AS DECIMAL(38,12)))::DOUBLE, 0.0) AS sales_amount_total
FROM fact_sales f LEFT JOIN segmented s ON f.customer_key = s.customer_id
WHERE f.date_id IS NOT NULL GROUP BY ALL"""

FACT_KEY_ORPHANS_SQL = _STAGING + """
, dim_date AS (SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INTEGER AS k
               FROM (SELECT unnest(generate_series(min(sale_date)::DATE, max(sale_date)::DATE, INTERVAL 1 DAY)) AS d
                     FROM stg_sales WHERE sale_date IS NOT NULL)),
dim_product AS (SELECT product_id AS k FROM matched UNION SELECT 0),
dim_customer AS (SELECT customer_id AS k FROM segmented UNION SELECT 0),
dim_store AS (SELECT store_id AS k FROM stg_sales WHERE store_id IS NOT NULL UNION SELECT 0),
dim_employee AS (SELECT employee_id AS k FROM stg_hr WHERE employee_id IS NOT NULL UNION SELECT 0)
SELECT 'fact_sales' AS fact_table, 'date_id' AS key_column,
       count(*) FILTER (WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT k FROM dim_date)) AS orphan_rows,
       count(*) FILTER (WHERE date_id IS NULL) AS null_keys FROM fact_sales
UNION ALL SELECT 'fact_sales', 'product_key',
       count(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT k FROM dim_product)),
       count(*) FILTER (WHERE product_key IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'customer_key',
       count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT k FROM dim_customer)),
       count(*) FILTER (WHERE customer_key IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'store_key',
       count(*) FILTER (WHERE store_key IS NOT NULL AND store_key NOT IN (SELECT k FROM dim_store)),
       count(*) FILTER (WHERE store_key IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales', 'employee_key',
       count(*) FILTER (WHERE employee_key IS NOT NULL AND employee_key NOT IN (SELECT k FROM dim_employee)),
       count(*) FILTER (WHERE employee_key IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_inventory_snapshot', 'date_id',
       count(*) FILTER (WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT k FROM dim_date)),
       count(*) FILTER (WHERE date_id IS NULL) FROM fact_inventory_snapshot
UNION ALL SELECT 'fact_inventory_snapshot', 'product_key',
       count(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT k FROM dim_product)),
       count(*) FILTER (WHERE product_key IS NULL) FROM fact_inventory_snapshot"""


_STAR_COUNTS = """
, star_counts AS (
  SELECT 'dim_date' AS table_name, (SELECT count(*) FROM (SELECT unnest(generate_series(min(sale_date)::DATE,
           max(sale_date)::DATE, INTERVAL 1 DAY)) FROM stg_sales WHERE sale_date IS NOT NULL)) AS rows
  UNION ALL SELECT 'dim_product', (SELECT count(*) FROM (SELECT DISTINCT product_id, product_code, category_id
           FROM matched)) + (SELECT CASE WHEN EXISTS (SELECT 1 FROM matched WHERE product_id = 0) THEN 0 ELSE 1 END)
  UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM segmented)
           + (SELECT CASE WHEN EXISTS (SELECT 1 FROM segmented WHERE customer_id = 0) THEN 0 ELSE 1 END)
  UNION ALL SELECT 'dim_store', (SELECT count(DISTINCT store_id) FROM stg_sales)
           + (SELECT CASE WHEN EXISTS (SELECT 1 FROM stg_sales WHERE store_id = 0) THEN 0 ELSE 1 END)
  UNION ALL SELECT 'dim_employee', (SELECT count(DISTINCT employee_id) FROM stg_hr)
           + (SELECT CASE WHEN EXISTS (SELECT 1 FROM stg_hr WHERE employee_id = 0) THEN 0 ELSE 1 END)
  UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)
  UNION ALL SELECT 'fact_inventory_snapshot', (SELECT count(*) FROM fact_inventory_snapshot))
"""

BUILD_STAR_SQL = _STAGING + _STAR_COUNTS + "SELECT table_name, rows FROM star_counts"

WRITE_WAREHOUSE_SQL = BUILD_STAR_SQL

STAGE_ROW_COUNTS_SQL = _STAGING + _STAR_COUNTS + """
SELECT 'stg_sales' AS table_name, (SELECT count(*) FROM stg_sales) AS rows, NULL::INTEGER AS columns
UNION ALL SELECT 'stg_inventory', (SELECT count(*) FROM stg_inventory), NULL
UNION ALL SELECT 'stg_hr', (SELECT count(*) FROM stg_hr), NULL
UNION ALL SELECT table_name, rows, NULL FROM star_counts
UNION ALL SELECT 'features_monthly', (SELECT count(*) FROM monthly_features), 15"""

RFM_MONTHLY_SNAPSHOTS_SQL = _STAGING + """
, snap_months AS (
  SELECT unnest(generate_series(min(date_trunc('month', sale_date)), max(date_trunc('month', sale_date)),
                                INTERVAL 1 MONTH))::DATE AS month
  FROM stg_sales WHERE sale_date IS NOT NULL),
snap_metrics AS (
  SELECT m.month, s.customer_id,
         floor(date_diff('microsecond', max(s.sale_date), (m.month + INTERVAL 1 MONTH)::TIMESTAMP)
               / 86400000000.0)::BIGINT AS recency_days,
         count(s.sale_id) AS frequency,
         coalesce(sum(TRY_CAST(s.sales_amount AS DECIMAL(38,12)))::DOUBLE, 0.0) AS monetary
  FROM snap_months m JOIN stg_sales s
    ON s.sale_date < (m.month + INTERVAL 1 MONTH)::TIMESTAMP
  WHERE s.customer_id IS NOT NULL AND s.sale_date IS NOT NULL
  GROUP BY m.month, s.customer_id),
snap_cuts AS (
  SELECT month, quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS r,
         quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS f,
         quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS m
  FROM snap_metrics GROUP BY month),
snap_scored AS (
  SELECT x.month, x.customer_id, recency_days, frequency, monetary,
    CASE WHEN recency_days <= r[1] THEN 5 WHEN recency_days <= r[2] THEN 4
         WHEN recency_days <= r[3] THEN 3 WHEN recency_days <= r[4] THEN 2 ELSE 1 END AS r_score,
    CASE WHEN frequency <= f[1] THEN 1 WHEN frequency <= f[2] THEN 2
         WHEN frequency <= f[3] THEN 3 WHEN frequency <= f[4] THEN 4 ELSE 5 END AS f_score,
    CASE WHEN monetary <= m[1] THEN 1 WHEN monetary <= m[2] THEN 2
         WHEN monetary <= m[3] THEN 3 WHEN monetary <= m[4] THEN 4 ELSE 5 END AS m_score
  FROM snap_metrics x JOIN snap_cuts c ON x.month = c.month)
SELECT month, customer_id AS customer_key, recency_days, frequency, monetary, r_score, f_score, m_score,
  CASE WHEN r_score + f_score + m_score >= 12 THEN 'VIP'
       WHEN r_score + f_score + m_score >= 9 THEN 'Loyal'
       WHEN r_score + f_score + m_score >= 6 THEN 'Regular' ELSE 'At Risk' END AS segment_label
FROM snap_scored"""

SEGMENT_MIGRATION_SQL = f"""
WITH snaps AS ({RFM_MONTHLY_SNAPSHOTS_SQL})
SELECT c.month, coalesce(p.segment_label, 'New') AS from_label, c.segment_label AS to_label,
       count(*) AS customers
FROM snaps c LEFT JOIN snaps p
  ON p.customer_key = c.customer_key AND p.month = (c.month - INTERVAL 1 MONTH)::DATE
WHERE c.month > (SELECT min(month) FROM snaps)
GROUP BY ALL"""

# Queries whose result equals another query's: merges, round trips, streams, refresh counts.
WRITE_STAGING_SQL = INGEST_SALES_SQL
READ_STAGING_SQL = INGEST_HR_SQL
MERGE_SALES_BATCH_SQL = INGEST_SALES_SQL
STREAM_INGEST_SALES_SQL = INGEST_SALES_SQL
STREAM_INGEST_INVENTORY_SQL = INGEST_INVENTORY_SQL
STREAM_MONTHLY_SALES_SQL = MONTHLY_SALES_SQL
STREAM_MONTHLY_FEATURES_SQL = MONTHLY_FEATURES_SQL
REFRESH_STAR_INCREMENTAL_SQL = BUILD_STAR_SQL

STREAM_STOCKOUT_ALERTS_SQL = _STAGING + """
SELECT source_file, source_row, product_code, warehouse_id, snapshot_date, stock_qty
FROM stg_inventory WHERE stock_qty <= 0"""

# the fixed "today" of the streaming RFM query
STREAM_RFM_METRICS_SQL = _STAGING + """
SELECT customer_id,
       floor(date_diff('microsecond', max(sale_date), TIMESTAMP '2026-04-01 00:00:00') / 86400000000.0)::BIGINT
         AS recency_days,
       count(sale_id) AS frequency,
       coalesce(sum(TRY_CAST(sales_amount AS DECIMAL(38,12)))::DOUBLE, 0.0) AS monetary
FROM stg_sales WHERE customer_id IS NOT NULL GROUP BY customer_id"""

SCAN_WAREHOUSE_SQL = _STAGING + """
SELECT 'sales' AS fact, source_file, source_row, try_strptime(date_id::VARCHAR, '%Y%m%d')::DATE AS date,
       quantity AS m1, discount_percent AS m2, sales_amount AS m3, profit_margin AS m4
FROM fact_sales
UNION ALL
SELECT 'inventory', source_file, source_row, try_strptime(date_id::VARCHAR, '%Y%m%d')::DATE,
       stock_qty, reorder_level, unit_cost, total_value
FROM fact_inventory_snapshot"""

WRITE_REPORTS_SQL = _STAGING + """
SELECT 'features_monthly' AS report, (SELECT count(*) FROM monthly_features) AS rows
UNION ALL SELECT 'pca_explained_variance', least(5, (SELECT count(*) FROM monthly_features))
UNION ALL SELECT 'pca_loadings', 14"""

STOCK_COVER_DAYS_SQL = _STAGING + """,
stock AS (
  SELECT *, date_trunc('month', snapshot_date)::DATE AS month,
         TRY_CAST(regexp_extract(product_code, '([0-9]+)$', 1) AS BIGINT) AS product_key
  FROM stg_inventory WHERE stock_qty IS NOT NULL AND snapshot_date IS NOT NULL),
latest AS (
  SELECT * FROM stock WHERE product_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_key, month, warehouse_id
                             ORDER BY snapshot_date DESC, loaded_at DESC, source_file DESC, source_row DESC) = 1),
held AS (SELECT product_key, month, sum(stock_qty) AS stock_qty FROM latest GROUP BY ALL),
sold_units AS (SELECT product_id, date_trunc('month', sale_date)::DATE AS month, coalesce(sum(quantity), 0) AS sold_qty
         FROM stg_sales GROUP BY ALL)
SELECT product_key, held.month, stock_qty, coalesce(sold_qty, 0) AS sold_qty,
       CASE WHEN sold_qty > 0 THEN stock_qty / (sold_qty / day(last_day(held.month))) END AS cover_days
FROM held LEFT JOIN sold_units u ON product_id = product_key AND u.month = held.month"""

PRODUCT_PAIRS_SQL = _STAGING + """,
bought AS (SELECT DISTINCT sale_id, product_id FROM stg_sales WHERE sale_id IS NOT NULL AND product_id IS NOT NULL),
single AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS receipts,
       count(*) * (SELECT count(DISTINCT sale_id) FROM bought)::DOUBLE / (any_value(sa.n)::DOUBLE * any_value(sb.n)) AS lift
FROM bought a JOIN bought b ON a.sale_id = b.sale_id AND a.product_id < b.product_id
JOIN single sa ON sa.product_id = a.product_id JOIN single sb ON sb.product_id = b.product_id
GROUP BY a.product_id, b.product_id"""

MONTHLY_GROSS_PROFIT_SQL = _STAGING + """,
costs AS (
  SELECT TRY_CAST(regexp_extract(product_code, '([0-9]+)$', 1) AS BIGINT) AS product_id, snapshot_date, unit_cost
  FROM stg_inventory WHERE unit_cost IS NOT NULL AND snapshot_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, snapshot_date
                             ORDER BY loaded_at DESC, source_file DESC, source_row DESC) = 1),
lines AS (
  SELECT s.*, date_trunc('month', sale_date)::DATE AS month,
         CASE WHEN quantity IS NOT NULL AND sales_amount IS NOT NULL THEN unit_cost END AS cost
  FROM (SELECT * FROM stg_sales WHERE sale_date IS NOT NULL) s
  ASOF LEFT JOIN costs c ON s.product_id = c.product_id AND s.sale_date >= c.snapshot_date)
SELECT month, count(*) AS lines, count(cost) AS costed_lines,
       coalesce(sum(sales_amount) FILTER (cost IS NOT NULL), 0) AS revenue,
       coalesce(sum(quantity * cost), 0) AS cost_total,
       coalesce(sum(sales_amount - quantity * cost), 0) AS gross_profit
FROM lines GROUP BY month"""

DIM_EMPLOYEE_HISTORY_SQL = _STAGING + """,
reviews AS (
  SELECT *, coalesce(lag(department_id) OVER w <> department_id, true)::INT AS moved
  FROM stg_hr WHERE employee_id IS NOT NULL AND review_date IS NOT NULL AND department_id IS NOT NULL
  WINDOW w AS (PARTITION BY employee_id ORDER BY review_date, loaded_at, source_file, source_row)),
numbered AS (
  SELECT *, sum(moved) OVER (PARTITION BY employee_id ORDER BY review_date, loaded_at, source_file, source_row) AS version
  FROM reviews),
stays AS (
  SELECT employee_id AS employee_key, version::INT AS version, any_value(department_id) AS department_id,
         min(review_date) AS valid_from, median(salary) AS salary, median(bonus) AS bonus
  FROM numbered GROUP BY employee_id, version)
SELECT employee_key, version, department_id, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(version) OVER w IS NULL AS is_current, salary, bonus
FROM stays WINDOW w AS (PARTITION BY employee_key ORDER BY version)"""

_PROFILED = [("stg_sales", _SALES_DATA), ("stg_inventory", _INVENTORY_DATA), ("stg_hr", _HR_DATA)]
_TEXT = ["Notes", "Bin_Location", "Comments", "product_code"]


def _range(column: str, dates: bool) -> str:
    wanted = column not in _TEXT and column.endswith("_date") == dates
    kind = "TIMESTAMP" if dates else "DOUBLE"
    return ", ".join(f"{f}({column})::{kind}" if wanted else f"NULL::{kind}" for f in ("min", "max"))


PROFILE_STAGING_SQL = _STAGING + """,
profile(table_name, column_name, rows, nulls, distinct_values, min_number, max_number, min_date, max_date) AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{table}', '{c}', count(*), count(*) - count({c}), count(DISTINCT {c}), {_range(c, False)}, {_range(c, True)} "
    f"FROM {table}" for table, columns in _PROFILED for c in columns) + """)
SELECT * FROM profile"""

STAR_SQL_REPORT_SQL = _STAGING + """,
known AS (
  SELECT year(d) AS year, quarter(d) AS quarter, segment_label, customer_key, sales_amount
  FROM (SELECT *, strptime(date_id::VARCHAR, '%Y%m%d') AS d FROM fact_sales WHERE date_id IS NOT NULL)
  LEFT JOIN segmented ON customer_id = customer_key),
measured(level, year, quarter, segment_label, customer_key, sales_amount) AS (
  SELECT 'segment', year, quarter, segment_label, customer_key, sales_amount FROM known
  UNION ALL SELECT 'quarter', year, quarter, NULL, customer_key, sales_amount FROM known
  UNION ALL SELECT 'year', year, NULL, NULL, customer_key, sales_amount FROM known
  UNION ALL SELECT 'all', NULL, NULL, NULL, customer_key, sales_amount FROM known)
SELECT level, year, quarter, segment_label, count(*) AS lines,
       count(DISTINCT customer_key) FILTER (customer_key <> 0) AS customers,
       coalesce(sum(sales_amount), 0) AS sales_amount_total
FROM measured GROUP BY ALL"""

_PARTNER_IDS = ["sale_id", "product_id", "customer_id", "store_id"]
_PARTNER_COLUMNS = [c for c in _SALES_DATA if c != "Notes"]


def _partner_value(column: str) -> str:
    cell = f"max(cell) FILTER (column_name = '{column}')"
    if column in _PARTNER_IDS:
        return f"CASE WHEN regexp_full_match({_trim(cell)}, '[0-9]+') THEN TRY_CAST({_trim(cell)} AS BIGINT) END AS {column}"
    return f"{_ts(cell) if column == 'sale_date' else _decimal(cell)} AS {column}"


#: Cells one by one, named by their workbook's header, and put together again row by row.
INGEST_PARTNER_SALES_SQL = f"""
WITH cells AS (
  SELECT source_file, source_row, loaded_at, unnest(cells) AS cell, generate_subscripts(cells, 1) AS n FROM partner_sheets),
headers AS (
  SELECT source_file, n, cell AS header, column_name,
         row_number() OVER (PARTITION BY source_file, column_name ORDER BY n) AS nth
  FROM cells LEFT JOIN partner_headers ON source_header = cell WHERE source_row = 1),
named AS (
  SELECT c.source_file, source_row, loaded_at, cell, header, CASE WHEN nth = 1 THEN column_name END AS column_name
  FROM cells c LEFT JOIN headers h ON h.source_file = c.source_file AND h.n = c.n WHERE source_row <> 1),
rows AS (
  SELECT {", ".join(_partner_value(c) for c in _PARTNER_COLUMNS)},
         coalesce(list_sort(list(header || '=' || cell) FILTER (column_name IS NULL AND header || cell IS NOT NULL)), [])
           AS extras, source_file, source_row, loaded_at
  FROM named GROUP BY source_file, source_row, loaded_at)
{_dedupe("rows", [*_PARTNER_COLUMNS, "extras"])}"""

STOCK_LEDGER_SQL = _STAGING + """
, counted AS (
  SELECT TRY_CAST(regexp_extract(product_code, '([0-9]+)$', 1) AS BIGINT) AS product_key, coalesce(warehouse_id, -1) AS warehouse,
         date_trunc('month', snapshot_date)::DATE AS month, stock_qty,
         row_number() OVER (ORDER BY snapshot_date, loaded_at, source_file, source_row) AS place
  FROM stg_inventory WHERE snapshot_date IS NOT NULL AND stock_qty IS NOT NULL
    AND regexp_extract(product_code, '([0-9]+)$', 1) <> ''),
months AS (
  SELECT product_key, unnest(generate_series(min(month), (SELECT max(month) FROM counted), INTERVAL 1 MONTH))::DATE AS month
  FROM counted GROUP BY product_key),
counted_by AS (
  SELECT m.product_key, m.month, c.warehouse, arg_max(c.stock_qty, c.place) AS qty
  FROM months m JOIN counted c ON c.product_key = m.product_key AND c.month <= m.month GROUP BY ALL),
closing AS (SELECT product_key, month, sum(qty) AS closing_qty FROM counted_by GROUP BY ALL),
sold_in AS (SELECT product_id AS product_key, date_trunc('month', sale_date)::DATE AS month, sum(quantity) AS qty FROM stg_sales GROUP BY ALL),
both_ends AS (SELECT *, coalesce(lag(closing_qty) OVER (PARTITION BY product_key ORDER BY month), 0) AS opening_qty FROM closing)
SELECT b.product_key, b.month, opening_qty, coalesce(s.qty, 0) AS sold_qty,
       closing_qty - opening_qty + coalesce(s.qty, 0) AS received_qty, closing_qty
FROM both_ends b LEFT JOIN sold_in s ON s.product_key = b.product_key AND s.month = b.month"""

REPAIR_MISREAD_SALES_SQL = _STAGING + """
, tried AS (
  SELECT *, abs(quantity * unit_price * (1 - discount_percent / 100) - sales_amount) <= 0.01 AS fits,
         abs(quantity * (unit_price / 1000) * (1 - discount_percent / 100) - sales_amount) <= 0.01 AS by_price,
         abs(quantity * unit_price * (1 - discount_percent / 1000 / 100) - sales_amount) <= 0.01 AS by_discount,
         abs(quantity * unit_price * (1 - discount_percent / 100) - sales_amount / 1000) <= 0.01 AS by_amount
  FROM stg_sales),
judged AS (
  SELECT *, CASE WHEN fits IS NULL THEN 'incomplete' WHEN fits THEN 'agrees'
                 WHEN by_price::INT + by_discount::INT + by_amount::INT = 1 THEN 'repaired' ELSE 'contradictory' END AS status
  FROM tried)
SELECT sale_id, sale_date, product_id, customer_id, store_id, quantity,
       CASE WHEN status = 'repaired' AND by_price THEN unit_price / 1000 ELSE unit_price END AS unit_price,
       CASE WHEN status = 'repaired' AND by_discount THEN discount_percent / 1000 ELSE discount_percent END AS discount_percent,
       CASE WHEN status = 'repaired' AND by_amount THEN sales_amount / 1000 ELSE sales_amount END AS sales_amount,
       profit_margin, Notes, source_file, source_row, loaded_at, status,
       CASE WHEN status <> 'repaired' THEN NULL WHEN by_price THEN 'unit_price'
            WHEN by_discount THEN 'discount_percent' ELSE 'sales_amount' END AS repaired_column
FROM judged"""

RECOMMEND_PRODUCTS_SQL = _STAGING + """
, bought AS (SELECT DISTINCT customer_id, product_id FROM stg_sales WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
shared AS (
  SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL),
neighbours AS (
  SELECT a, b, (s.n * s.n)::DOUBLE / (x.n * y.n) AS similarity
  FROM shared s JOIN buyers x ON x.product_id = a JOIN buyers y ON y.product_id = b),
candidates AS (
  SELECT customer_id, b AS product_id, max(similarity) AS similarity, arg_min(a, (-similarity, a)) AS because_product
  FROM bought JOIN neighbours ON a = product_id GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY similarity DESC, product_id)::INT AS rank
  FROM candidates ANTI JOIN bought USING (customer_id, product_id))
SELECT customer_id, rank, product_id, because_product, similarity FROM ranked WHERE rank <= 10"""

FORGET_CUSTOMERS_SQL = _STAGING + """
, kept AS (SELECT DISTINCT customer_id FROM stg_sales WHERE loaded_at >= TIMESTAMP '2025-01-01')
SELECT s.* REPLACE (k.customer_id AS customer_id,
                    CASE WHEN s.customer_id IS NULL OR k.customer_id IS NOT NULL THEN Notes END AS Notes)
FROM stg_sales s LEFT JOIN kept k ON k.customer_id = s.customer_id"""

SALES_CHANGE_DRIVERS_SQL = _STAGING + """
, dated AS (
  SELECT date_trunc('month', sale_date)::DATE AS month, product_id, quantity, sales_amount,
         product_id IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL AS complete
  FROM stg_sales WHERE sale_date IS NOT NULL),
months AS (SELECT month, coalesce(sum(sales_amount), 0) AS sales, coalesce(sum(sales_amount) FILTER (NOT complete), 0) AS rest
           FROM dated GROUP BY month),
own AS (SELECT month, product_id, sum(quantity) AS q, sum(sales_amount) AS r FROM dated WHERE complete GROUP BY ALL),
paired AS (
  SELECT coalesce(o.month, (b.month + INTERVAL 1 MONTH)::DATE) AS month, coalesce(o.q, 0) AS q, coalesce(o.r, 0) AS r,
         coalesce(b.q, 0) AS q0, coalesce(b.r, 0) AS r0
  FROM own o FULL JOIN own b ON o.product_id = b.product_id AND o.month = (b.month + INTERVAL 1 MONTH)::DATE),
effects AS (
  SELECT month, coalesce(sum((r / q - r0 / q0) * q) FILTER (q > 0 AND q0 > 0), 0) AS price_effect,
         coalesce(sum((q - q0) * r0 / q0) FILTER (q > 0 AND q0 > 0), 0) AS volume_effect,
         coalesce(sum(r) FILTER (NOT (q > 0 AND q0 > 0)), 0) AS added_effect,
         coalesce(-sum(r0) FILTER (NOT (q > 0 AND q0 > 0)), 0) AS dropped_effect
  FROM paired GROUP BY month)
SELECT m.month, m.sales, m.sales - coalesce(b.sales, 0) AS sales_change, coalesce(price_effect, 0) AS price_effect,
       coalesce(volume_effect, 0) AS volume_effect, coalesce(added_effect, 0) AS added_effect,
       coalesce(dropped_effect, 0) AS dropped_effect, m.rest - coalesce(b.rest, 0) AS other_effect
FROM months m LEFT JOIN months b ON m.month = (b.month + INTERVAL 1 MONTH)::DATE LEFT JOIN effects e ON e.month = m.month"""

REFERENCE_SQL = {
    "ingest_sales": INGEST_SALES_SQL,
    "ingest_inventory": INGEST_INVENTORY_SQL,
    "ingest_hr": INGEST_HR_SQL,
    "ingest": INGEST_COUNTS_SQL,
    "normalize_columns": NORMALIZE_COLUMNS_SQL,
    "parse_decimal": PARSE_DECIMAL_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "coerce_dates": COERCE_DATES_SQL,
    "drop_duplicate_rows": DROP_DUPLICATE_ROWS_SQL,
    "quarantine_bad_cells": QUARANTINE_BAD_CELLS_SQL,
    "month_floor": MONTH_FLOOR_SQL,
    "date_key": DATE_KEY_SQL,
    "date_from_key": DATE_FROM_KEY_SQL,
    "product_id_from_code": PRODUCT_ID_FROM_CODE_SQL,
    "product_code_from_id": PRODUCT_CODE_FROM_ID_SQL,
    "default_keys": DEFAULT_KEYS_SQL,
    "rfm_metrics": RFM_METRICS_SQL,
    "quintile_cuts": QUINTILE_CUTS_SQL,
    "quintile_score": QUINTILE_SCORE_SQL,
    "segment_label": SEGMENT_LABEL_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_store": DIM_STORE_SQL,
    "dim_employee": DIM_EMPLOYEE_SQL,
    "employee_profile": EMPLOYEE_PROFILE_SQL,
    "fact_sales": FACT_SALES_SQL,
    "fact_inventory_snapshot": FACT_INVENTORY_SNAPSHOT_SQL,
    "match_products": MATCH_PRODUCTS_SQL,
    "distinct_members": DISTINCT_MEMBERS_SQL,
    "add_unknown_row": ADD_UNKNOWN_ROW_SQL,
    "monthly_sales": MONTHLY_SALES_SQL,
    "monthly_hr": MONTHLY_HR_SQL,
    "monthly_inventory": MONTHLY_INVENTORY_SQL,
    "monthly_features": MONTHLY_FEATURES_SQL,
    "align_months": ALIGN_MONTHS_SQL,
    "zero_fill_domain": ZERO_FILL_DOMAIN_SQL,
    "impute_median": IMPUTE_MEDIAN_SQL,
    "customer_cohorts": CUSTOMER_COHORTS_SQL,
    "store_monthly_sales": STORE_MONTHLY_SALES_SQL,
    "top_products_monthly": TOP_PRODUCTS_MONTHLY_SQL,
    "sales_arrival_lag": SALES_ARRIVAL_LAG_SQL,
    "repeat_rows_by_file": REPEAT_ROWS_BY_FILE_SQL,
    "product_inventory_coverage": PRODUCT_INVENTORY_COVERAGE_SQL,
    "warehouse_monthly_inventory": WAREHOUSE_MONTHLY_INVENTORY_SQL,
    "department_monthly_hr": DEPARTMENT_MONTHLY_HR_SQL,
    "segment_summary": SEGMENT_SUMMARY_SQL,
    "monthly_sales_by_segment": MONTHLY_SALES_BY_SEGMENT_SQL,
    "fact_key_orphans": FACT_KEY_ORPHANS_SQL,
    "build_star": BUILD_STAR_SQL,
    "write_warehouse": WRITE_WAREHOUSE_SQL,
    "stage_row_counts": STAGE_ROW_COUNTS_SQL,
    "rfm_monthly_snapshots": RFM_MONTHLY_SNAPSHOTS_SQL,
    "segment_migration": SEGMENT_MIGRATION_SQL,
    "write_staging": WRITE_STAGING_SQL,
    "read_staging": READ_STAGING_SQL,
    "merge_sales_batch": MERGE_SALES_BATCH_SQL,
    "refresh_star_incremental": REFRESH_STAR_INCREMENTAL_SQL,
    "scan_warehouse": SCAN_WAREHOUSE_SQL,
    "write_reports": WRITE_REPORTS_SQL,
    "stock_cover_days": STOCK_COVER_DAYS_SQL,
    "product_pairs": PRODUCT_PAIRS_SQL,
    "monthly_gross_profit": MONTHLY_GROSS_PROFIT_SQL,
    "dim_employee_history": DIM_EMPLOYEE_HISTORY_SQL,
    "profile_staging": PROFILE_STAGING_SQL,
    "star_sql_report": STAR_SQL_REPORT_SQL,
    "ingest_partner_sales": INGEST_PARTNER_SALES_SQL,
    "stock_ledger": STOCK_LEDGER_SQL,
    "forget_customers": FORGET_CUSTOMERS_SQL,
    "repair_misread_sales": REPAIR_MISREAD_SALES_SQL,
    "sales_change_drivers": SALES_CHANGE_DRIVERS_SQL,
}
