"""DuckDB SQL twins of the jobs, used by the tests to check the Spark versions.

Each constant computes, over views named after the extract tables
(``invoice_lines``, ``customer_master``, ``customer_addresses``, ``divisions``,
``sales_regions``, ``dept_assignments``), what the Spark job of the same name
returns.  They restate the rules in plain, line-by-line SQL with no attention to
plan shape, so they are an independent check of the Spark versions.
"""

from __future__ import annotations

from starloom import SENTINEL
from starloom.plans.sales_model import (
    CUSTOMER_ATTRIBUTES,
    LOCATION_ATTRIBUTES,
    MONEY_COLUMNS,
    UNKNOWN_CUSTOMER_SK,
    UNKNOWN_LOCATION_SK,
    UNKNOWN_TIME_SK,
)
from starloom.sources.extracts import ADDRESS_COLUMNS, CUSTOMER_COLUMNS, SALES_COLUMNS

S = f"'{SENTINEL}'"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR trim({x}, ' ') = '')"


def _clean(x: str, value: str = S) -> str:
    return f"CASE WHEN {_missing(x)} THEN {value} ELSE {x} END"


def _num(x: str, comma: bool = True, zero: bool = False) -> str:
    t = f"replace(trim({x}, ' '), ',', '.')" if comma else f"trim({x}, ' ')"
    parsed = f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(18,6)) END"
    return f"CASE WHEN {_missing(x)} THEN CAST(0 AS DECIMAL(18,6)) ELSE {parsed} END" if zero else parsed


def _date(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END"


def _money(x: str) -> str:
    return f"CAST({x} AS DECIMAL(18,2))"


def _pct(part: str, whole: str) -> str:
    """100 * part / whole, rounded half away from zero to cents, in exact integer arithmetic."""
    p = f"CAST(CAST({part} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    w = f"CAST(CAST({whole} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    cents = f"sign({p}) * sign({w}) * ((20000 * abs({p}) + abs({w})) // (2 * abs({w})))"
    return (
        f"CAST(CASE WHEN {whole} IS NULL OR {whole} = 0 OR {part} IS NULL THEN NULL "
        f"ELSE CAST({cents} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(18,2))"
    )


def _first_by(table: str, key: str, columns: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in columns if c != key)
    return (
        f"SELECT {', '.join(columns)} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
        f"FROM {table}) WHERE rn = 1"
    )


DEDUPE_CUSTOMERS = _first_by("customer_master", "customer_key", CUSTOMER_COLUMNS)
DEDUPE_ADDRESSES = _first_by("customer_addresses", "address_number", ADDRESS_COLUMNS)

_CUST = ", ".join(f"{_clean(a)} AS c_{a}" for a in CUSTOMER_ATTRIBUTES)
_LOC = ", ".join(f"{_clean(a)} AS l_{a}" for a in LOCATION_ATTRIBUTES)
_CUST_SK = " || ".join(f"c_{a}" for a in CUSTOMER_ATTRIBUTES)
_LOC_SK = " || ".join(f"l_{a}" for a in LOCATION_ATTRIBUTES)
_FACT_TEXT = ["actual_delivery_date", "date_key", "invoice_number", "item_class", "item", "order_number",
              "promised_delivery_date", "sales_rep", "u_m"]

# The star, built line by line: deduplicated customers and addresses, outer
# lookups, cleaned attributes hashed without separator, then fact and dimensions.
STAR_PRELUDE = f"""
cust AS ({DEDUPE_CUSTOMERS}),
addr AS ({DEDUPE_ADDRESSES}),
enriched AS (
  SELECT c.*, a.city, a.country, a.customer_address_1, a.customer_address_2, a.customer_address_3,
         a.customer_address_4, a.state, a.zip_code, d.division_name, r.region_name
  FROM cust c
  LEFT JOIN addr a ON c.address_number = a.address_number
  LEFT JOIN divisions d ON c.division = d.division
  LEFT JOIN sales_regions r ON c.region_code = r.region_code),
cleaned AS (SELECT customer_key AS join_key, {_CUST}, {_LOC} FROM enriched),
profile AS (SELECT *, sha256({_CUST_SK}) AS customer_sk, sha256({_LOC_SK}) AS location_sk FROM cleaned),
lines AS (
  SELECT s.*, p.customer_sk, p.location_sk, {_date('s.invoice_date')} AS d
  FROM invoice_lines s LEFT JOIN profile p ON s.customer_key = p.join_key),
fact AS (
  SELECT coalesce(customer_sk, '{UNKNOWN_CUSTOMER_SK}') AS customer_sk,
         CASE WHEN d IS NULL THEN '{UNKNOWN_TIME_SK}'
              ELSE sha256(strftime(d, '%Y-%m-%d') || year(d) || month(d) || day(d) || quarter(d)) END AS time_sk,
         coalesce(location_sk, '{UNKNOWN_LOCATION_SK}') AS location_sk,
         d AS invoice_date,
         {_num('sales_amount', zero=True)} AS amount,
         {_num('sales_quantity', comma=False, zero=True)} AS quantity,
         {", ".join(f"{_num(c, zero=True)} AS {c}" for c in MONEY_COLUMNS if c != "sales_amount")},
         {_clean('item_number', "'0'")} AS item_number, {_clean('line_number', "'0'")} AS line_number,
         {", ".join(f"{_clean(c)} AS {c}" for c in _FACT_TEXT)}
  FROM lines),
dim_time AS (
  SELECT DISTINCT
    CASE WHEN d IS NULL THEN '{UNKNOWN_TIME_SK}'
         ELSE sha256(strftime(d, '%Y-%m-%d') || year(d) || month(d) || day(d) || quarter(d)) END AS time_sk,
    d AS invoice_date, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
    CAST(day(d) AS INT) AS day, CAST(quarter(d) AS INT) AS quarter
  FROM (SELECT {_date('invoice_date')} AS d FROM invoice_lines)),
unmatched AS (
  SELECT 1 AS x FROM invoice_lines s
  WHERE NOT EXISTS (SELECT 1 FROM profile p WHERE p.join_key = s.customer_key) LIMIT 1),
dim_customer AS (
  SELECT DISTINCT customer_sk, {", ".join(f"c_{a} AS {a}" for a in CUSTOMER_ATTRIBUTES)}
  FROM profile WHERE join_key IN (SELECT customer_key FROM invoice_lines)
  UNION
  SELECT '{UNKNOWN_CUSTOMER_SK}', {", ".join([S] * len(CUSTOMER_ATTRIBUTES))} FROM unmatched),
dim_location AS (
  SELECT DISTINCT location_sk, {", ".join(f"l_{a} AS {a}" for a in LOCATION_ATTRIBUTES)}
  FROM profile WHERE join_key IN (SELECT customer_key FROM invoice_lines)
  UNION
  SELECT '{UNKNOWN_LOCATION_SK}', {", ".join([S] * len(LOCATION_ATTRIBUTES))} FROM unmatched)
"""


def _star(select: str, more_ctes: str = "") -> str:
    extra = f",\n{more_ctes}" if more_ctes else ""
    return f"WITH {STAR_PRELUDE}{extra}\n{select}"


FACT_SALES = _star(
    "SELECT customer_sk, time_sk, location_sk, actual_delivery_date, date_key, discount_amount, invoice_date, "
    "invoice_number, item_class, item_number, item, line_number, list_price, order_number, promised_delivery_date, "
    "amount, sales_amount_based_on_list_price, sales_cost_amount, sales_margin_amount, sales_price, quantity, "
    "sales_rep, u_m FROM fact"
)
DIM_TIME = _star("SELECT * FROM dim_time")
DIM_CUSTOMER = _star("SELECT * FROM dim_customer")
DIM_LOCATION = _star("SELECT * FROM dim_location")

TOTAL_REVENUE = _star(f"SELECT {_money('sum(amount)')} AS total_amount FROM fact")
TOTAL_UNITS = _star("SELECT CAST(sum(quantity) AS DOUBLE) AS total_quantity FROM fact")
TOP_ITEMS_BY_UNITS = _star(
    "SELECT item, CAST(sum(quantity) AS DOUBLE) AS total_quantity FROM fact GROUP BY item "
    "ORDER BY sum(quantity) DESC NULLS LAST, item ASC LIMIT 5"
)
BEST_SELLER = _star(
    "SELECT item, CAST(sum(quantity) AS DOUBLE) AS total_quantity FROM fact GROUP BY item "
    "ORDER BY sum(quantity) DESC NULLS LAST, item ASC LIMIT 1"
)
TOP_ITEMS_BY_REVENUE = _star(
    f"SELECT item, {_money('sum(amount)')} AS total_amount FROM fact GROUP BY item "
    "ORDER BY sum(amount) DESC NULLS LAST, item ASC LIMIT 5"
)
SALES_BY_MONTH = _star(
    f"SELECT t.month, CAST(sum(f.quantity) AS DOUBLE) AS total_quantity, {_money('sum(f.amount)')} AS total_amount "
    "FROM fact f JOIN dim_time t ON f.time_sk = t.time_sk GROUP BY t.month ORDER BY t.month ASC NULLS FIRST"
)
REVENUE_BY_YEAR = _star(
    f"SELECT t.year, {_money('sum(f.amount)')} AS total_amount "
    "FROM fact f JOIN dim_time t ON f.time_sk = t.time_sk GROUP BY t.year ORDER BY t.year ASC NULLS FIRST"
)
REVENUE_BY_YEAR_MONTH = _star(
    f"SELECT t.year, t.month, CAST(sum(f.quantity) AS DOUBLE) AS total_quantity, {_money('sum(f.amount)')} AS total_amount "
    "FROM fact f JOIN dim_time t ON f.time_sk = t.time_sk GROUP BY t.year, t.month "
    "ORDER BY t.year ASC NULLS FIRST, t.month ASC NULLS FIRST"
)
COUNTRY_REVENUE_SHARE = _star(
    f"""SELECT l.country, {_money('sum(f.amount)')} AS total_amount,
       {_pct('sum(f.amount)', '(SELECT sum(amount) FROM fact)')} AS pct
FROM fact f JOIN dim_location l ON f.location_sk = l.location_sk
GROUP BY l.country ORDER BY pct DESC NULLS LAST, l.country"""
)
REVENUE_BY_COUNTRY_YEAR = _star(
    f"""SELECT l.country, t.year, count(*) AS lines, {_money('sum(f.amount)')} AS total_amount
FROM fact f JOIN dim_location l ON f.location_sk = l.location_sk JOIN dim_time t ON f.time_sk = t.time_sk
GROUP BY l.country, t.year ORDER BY l.country, t.year NULLS FIRST"""
)
REVENUE_BY_DIVISION_REGION = _star(
    f"""SELECT l.division_name, l.region_name, count(*) AS lines, CAST(sum(f.quantity) AS DOUBLE) AS total_quantity,
       {_money('sum(f.amount)')} AS total_amount
FROM fact f JOIN dim_location l ON f.location_sk = l.location_sk
GROUP BY l.division_name, l.region_name ORDER BY 1, 2"""
)
TOP_CUSTOMERS = _star(
    f"""SELECT c.customer, l.country, {_money('sum(f.amount)')} AS total_amount
FROM fact f JOIN dim_customer c ON f.customer_sk = c.customer_sk JOIN dim_location l ON f.location_sk = l.location_sk
GROUP BY c.customer, l.country ORDER BY sum(f.amount) DESC NULLS LAST, c.customer, l.country LIMIT 10"""
)
TOP_CUSTOMERS_TOTAL = _star(
    f"""SELECT CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_amount FROM (
SELECT {_money('sum(f.amount)')} AS total_amount
FROM fact f JOIN dim_customer c ON f.customer_sk = c.customer_sk JOIN dim_location l ON f.location_sk = l.location_sk
GROUP BY c.customer, l.country ORDER BY sum(f.amount) DESC NULLS LAST, c.customer, l.country LIMIT 10)"""
)
TOP_ITEMS_PER_YEAR = _star(
    f"""SELECT year, CAST(rnk AS INT) AS rank, item, {_money('s')} AS total_amount FROM (
  SELECT t.year, f.item, sum(f.amount) AS s,
         row_number() OVER (PARTITION BY t.year ORDER BY sum(f.amount) DESC NULLS LAST, f.item) AS rnk
  FROM fact f JOIN dim_time t ON f.time_sk = t.time_sk WHERE t.year IS NOT NULL GROUP BY t.year, f.item)
WHERE rnk <= 5 ORDER BY year, rank"""
)
_YEARLY = """SELECT l.country, t.year, CAST(sum(f.amount) AS DECIMAL(18,2)) AS total_amount
FROM fact f JOIN dim_location l ON f.location_sk = l.location_sk JOIN dim_time t ON f.time_sk = t.time_sk
WHERE t.year IS NOT NULL GROUP BY l.country, t.year"""
COUNTRY_REVENUE_GROWTH = _star(
    f"""SELECT y.country, y.year, y.total_amount, p.total_amount AS prev_amount,
       {_pct('(y.total_amount - p.total_amount)', 'p.total_amount')} AS growth_pct
FROM ({_YEARLY}) y LEFT JOIN ({_YEARLY}) p ON y.country = p.country AND p.year = y.year - 1
ORDER BY y.country, y.year"""
)
CUMULATIVE_MONTHLY_REVENUE = _star(
    f"""SELECT year, month, {_money('m')} AS month_amount,
       {_money('sum(m) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS ytd_amount
FROM (SELECT t.year, t.month, sum(f.amount) AS m FROM fact f JOIN dim_time t ON f.time_sk = t.time_sk
      WHERE t.year IS NOT NULL GROUP BY t.year, t.month) ORDER BY year, month"""
)
MARGIN_BY_ITEM_CLASS = _star(
    f"""SELECT item_class, {_money('sum(amount)')} AS total_amount, {_money('sum(sales_cost_amount)')} AS total_cost,
       {_money('sum(sales_margin_amount)')} AS total_margin, {_pct('sum(sales_margin_amount)', 'sum(amount)')} AS margin_pct
FROM fact GROUP BY item_class ORDER BY item_class"""
)
DISCOUNT_BY_SALES_REP = _star(
    f"""SELECT sales_rep, count(*) AS lines, {_money('sum(sales_amount_based_on_list_price)')} AS list_amount,
       {_money('sum(discount_amount)')} AS discount_total,
       {_pct('sum(discount_amount)', 'sum(sales_amount_based_on_list_price)')} AS discount_pct
FROM fact GROUP BY sales_rep ORDER BY sales_rep"""
)
RETURNS_BY_ITEM = _star(
    f"""SELECT item, count(*) AS return_lines, CAST(sum(abs(quantity)) AS DOUBLE) AS units_returned,
       {_money('sum(abs(amount))')} AS amount_returned
FROM fact WHERE quantity < 0 GROUP BY item ORDER BY item"""
)
BASKET_SIZE_BY_MONTH = _star(
    f"""SELECT t.year, t.month, count(DISTINCT f.invoice_number) AS invoices, count(*) AS lines,
       CAST(count(*) AS DOUBLE) / count(DISTINCT f.invoice_number) AS lines_per_invoice
FROM fact f JOIN dim_time t ON f.time_sk = t.time_sk
WHERE t.year IS NOT NULL AND f.invoice_number <> {S} GROUP BY t.year, t.month ORDER BY 1, 2"""
)
CUSTOMER_RFM = _star(
    f"""SELECT c.customer_key, max(t.invoice_date) AS last_invoice,
       CAST(date_diff('day', max(t.invoice_date),
            (SELECT max(t2.invoice_date) FROM fact f2 JOIN dim_time t2 ON f2.time_sk = t2.time_sk
             WHERE t2.invoice_date IS NOT NULL)) AS INT) AS recency_days,
       count(DISTINCT f.invoice_number) AS invoices, {_money('sum(f.amount)')} AS total_amount
FROM fact f JOIN dim_customer c ON f.customer_sk = c.customer_sk JOIN dim_time t ON f.time_sk = t.time_sk
WHERE t.invoice_date IS NOT NULL GROUP BY c.customer_key"""
)
CUSTOMER_REVENUE_DECILES = _star(
    f"""SELECT decile, customers, {_money('s')} AS total_amount, {_pct('s', '(SELECT sum(revenue) FROM rev)')} AS pct,
       {_pct('(SELECT sum(b2.s) FROM bands b2 WHERE b2.decile <= bands.decile)', '(SELECT sum(revenue) FROM rev)')} AS cumulative_pct
FROM bands ORDER BY decile""",
    """rev AS (
  SELECT c.customer_key, coalesce(sum(f.amount), 0) AS revenue
  FROM fact f JOIN dim_customer c ON f.customer_sk = c.customer_sk JOIN dim_time t ON f.time_sk = t.time_sk
  WHERE t.invoice_date IS NOT NULL GROUP BY c.customer_key),
ranked AS (
  SELECT revenue, CAST(ceil(10.0 * row_number() OVER (ORDER BY revenue DESC, customer_key)
                       / (SELECT count(*) FROM rev)) AS INT) AS decile FROM rev),
bands AS (SELECT decile, count(*) AS customers, sum(revenue) AS s FROM ranked GROUP BY decile)""",
)

CUSTOMER_FIRST_PURCHASE_COHORTS = _star(
    f"""SELECT CAST(floor(first_t / 12) AS INT) AS cohort_year, CAST(first_t % 12 + 1 AS INT) AS cohort_month,
       CAST(t - first_t AS INT) AS months_since_first, count(*) AS customers, {_money('sum(amount)')} AS total_amount
FROM (SELECT m.*, min(t) OVER (PARTITION BY customer_key) AS first_t FROM km m)
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3""",
    """km AS (
  SELECT c.customer_key, year(f.invoice_date) * 12 + month(f.invoice_date) - 1 AS t, sum(f.amount) AS amount
  FROM fact f JOIN dim_customer c ON f.customer_sk = c.customer_sk
  WHERE f.invoice_date IS NOT NULL GROUP BY 1, 2)""",
)

REVENUE_BY_ITEM_CLASS_MONTH = _star(
    f"""SELECT f.item_class, t.year, t.month, count(*) AS lines, CAST(sum(f.quantity) AS DOUBLE) AS total_quantity,
       {_money('sum(f.amount)')} AS total_amount
FROM fact f JOIN dim_time t ON f.time_sk = t.time_sk
GROUP BY 1, 2, 3 ORDER BY 1, 2 NULLS FIRST, 3 NULLS FIRST"""
)

_RAW_AMOUNT = _num("sales_amount")
_RAW_QTY = _num("sales_quantity", comma=False)

RAW_TOTAL_REVENUE = f"SELECT {_money(f'sum({_RAW_AMOUNT})')} AS total_amount FROM invoice_lines"
RAW_TOTAL_UNITS = f"SELECT CAST(sum({_RAW_QTY}) AS DOUBLE) AS total_quantity FROM invoice_lines"
RAW_TOP_ITEMS_BY_UNITS = (
    f"SELECT item, CAST(sum({_RAW_QTY}) AS DOUBLE) AS total_quantity FROM invoice_lines GROUP BY item "
    f"ORDER BY sum({_RAW_QTY}) DESC NULLS LAST, item ASC NULLS FIRST LIMIT 5"
)
RAW_BEST_SELLER = RAW_TOP_ITEMS_BY_UNITS.replace("LIMIT 5", "LIMIT 1")
RAW_TOP_ITEMS_BY_REVENUE = (
    f"SELECT item, {_money(f'sum({_RAW_AMOUNT})')} AS total_amount FROM invoice_lines GROUP BY item "
    f"ORDER BY sum({_RAW_AMOUNT}) DESC NULLS LAST, item ASC NULLS FIRST LIMIT 5"
)
RAW_SALES_BY_MONTH = (
    f"SELECT strftime({_date('invoice_date')}, '%m') AS month, CAST(sum({_RAW_QTY}) AS DOUBLE) AS total_quantity, "
    f"{_money(f'sum({_RAW_AMOUNT})')} AS total_amount FROM invoice_lines GROUP BY 1 ORDER BY 1 ASC NULLS FIRST"
)
RAW_REVENUE_BY_YEAR = (
    f"SELECT strftime({_date('invoice_date')}, '%Y') AS year, {_money(f'sum({_RAW_AMOUNT})')} AS total_amount "
    "FROM invoice_lines GROUP BY 1 ORDER BY 1 ASC NULLS FIRST"
)
RAW_COUNTRY_REVENUE_SHARE = f"""SELECT a.country, {_money(f'sum({_RAW_AMOUNT.replace("sales_amount", "s.sales_amount")})')} AS total_amount,
  {_pct(f'sum({_RAW_AMOUNT.replace("sales_amount", "s.sales_amount")})', f'(SELECT sum({_RAW_AMOUNT}) FROM invoice_lines)')} AS pct
FROM invoice_lines s JOIN customer_addresses a ON s.customer_key = a.address_number
GROUP BY a.country ORDER BY pct ASC NULLS FIRST, a.country ASC NULLS FIRST"""
RAW_TOP_CUSTOMERS = f"""SELECT c.customer, a.country, {_money(f'sum({_RAW_AMOUNT.replace("sales_amount", "s.sales_amount")})')} AS total_amount
FROM customer_master c JOIN invoice_lines s ON c.customer_key = s.customer_key
LEFT JOIN customer_addresses a ON c.customer_key = a.address_number
GROUP BY c.customer, a.country
ORDER BY sum({_RAW_AMOUNT.replace("sales_amount", "s.sales_amount")}) DESC NULLS LAST, c.customer ASC NULLS FIRST, a.country ASC NULLS FIRST LIMIT 10"""

RECONCILE_REVENUE_BY_YEAR = _star(
    """SELECT coalesce(s.year, r.year) AS year, s.total_amount AS star_amount, r.total_amount AS raw_amount,
       CAST(coalesce(s.total_amount, 0) - coalesce(r.total_amount, 0) AS DECIMAL(18,2)) AS diff,
       coalesce(s.total_amount, 0) - coalesce(r.total_amount, 0) = 0 AS matched
FROM star_y s FULL JOIN raw_y r ON s.year IS NOT DISTINCT FROM r.year ORDER BY 1 NULLS FIRST""",
    f"""star_y AS (
  SELECT t.year, CAST(sum(f.amount) AS DECIMAL(18,2)) AS total_amount
  FROM fact f JOIN dim_time t ON f.time_sk = t.time_sk GROUP BY t.year),
raw_y AS (SELECT CAST(year AS INT) AS year, total_amount FROM ({RAW_REVENUE_BY_YEAR}))""",
)

ORPHAN_SALES_CUSTOMERS = f"""SELECT customer_key, count(*) AS lines, {_money(f'sum({_RAW_AMOUNT})')} AS total_amount
FROM invoice_lines s WHERE NOT {_missing('customer_key')}
  AND NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_key = s.customer_key)
GROUP BY customer_key"""
CUSTOMERS_WITHOUT_ADDRESS = f"""SELECT customer_key, address_number FROM ({DEDUPE_CUSTOMERS}) c
WHERE NOT EXISTS (SELECT 1 FROM customer_addresses a WHERE a.address_number = c.address_number)"""
DUPLICATE_SALES_LINES = f"""SELECT invoice_number, line_number, item_number, count(*) AS copies FROM invoice_lines
GROUP BY {", ".join(SALES_COLUMNS)} HAVING count(*) > 1"""
INVALID_INVOICE_DATES = f"""SELECT invoice_number, line_number, invoice_date FROM invoice_lines
WHERE NOT {_missing('invoice_date')} AND {_date('invoice_date')} IS NULL"""
PARSE_SALES_MEASURES = f"""SELECT invoice_number, line_number, item_number,
  {", ".join(f"{_num(c, zero=True)} AS {c}" for c in MONEY_COLUMNS)},
  {_num('sales_quantity', comma=False, zero=True)} AS sales_quantity FROM invoice_lines"""
PARSE_INVOICE_DATES = f"""SELECT invoice_number, line_number, invoice_date, d AS invoice_date_parsed,
  CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day,
  CAST(quarter(d) AS INT) AS quarter, strftime(d, '%m') AS month_label, strftime(d, '%Y') AS year_label
FROM (SELECT *, {_date('invoice_date')} AS d FROM invoice_lines)"""
FILL_MISSING_CUSTOMER_TEXT = "SELECT " + ", ".join(f"{_clean(c)} AS {c}" for c in CUSTOMER_COLUMNS) + " FROM customer_master"
ENRICH_SALES_LINES = f"""WITH cust AS ({DEDUPE_CUSTOMERS}), addr AS ({DEDUPE_ADDRESSES})
SELECT s.invoice_number, s.line_number, s.customer_key AS sales_customer_key, c.customer_key, c.customer,
       c.address_number, a.country, d.division_name, r.region_name
FROM invoice_lines s LEFT JOIN cust c ON s.customer_key = c.customer_key
LEFT JOIN addr a ON c.address_number = a.address_number
LEFT JOIN divisions d ON c.division = d.division
LEFT JOIN sales_regions r ON c.region_code = r.region_code"""
LATE_DELIVERY_BY_MONTH = f"""SELECT CAST(year(i) AS INT) AS year, CAST(month(i) AS INT) AS month, count(*) AS lines,
  count(*) FILTER (WHERE p IS NOT NULL AND a IS NOT NULL) AS delivered,
  count(*) FILTER (WHERE p IS NOT NULL AND a IS NOT NULL AND a > p) AS late,
  {_pct('count(*) FILTER (WHERE p IS NOT NULL AND a IS NOT NULL AND a > p)', 'count(*) FILTER (WHERE p IS NOT NULL AND a IS NOT NULL)')} AS late_pct
FROM (SELECT {_date('invoice_date')} AS i, {_date('promised_delivery_date')} AS p, {_date('actual_delivery_date')} AS a FROM invoice_lines)
WHERE i IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
ITEM_PAIRS_SAME_INVOICE = f"""WITH inc AS (
  SELECT DISTINCT invoice_number, item_number FROM invoice_lines
  WHERE NOT {_missing('invoice_number')} AND NOT {_missing('item_number')})
SELECT a.item_number AS item_a, b.item_number AS item_b, count(*) AS invoices
FROM inc a JOIN inc b ON a.invoice_number = b.invoice_number AND a.item_number < b.item_number
GROUP BY 1, 2 ORDER BY invoices DESC, item_a, item_b LIMIT 20"""
CHECK_LOOKUP_KEYS = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, {k} AS code, sum(n) AS rows, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY {k} HAVING sum(n) > 1"""
    .replace("GROUP BY ALL", "GROUP BY " + cols)
    for t, k, cols in [
        ("customer_master", "customer_key", ", ".join(CUSTOMER_COLUMNS)),
        ("customer_addresses", "address_number", ", ".join(ADDRESS_COLUMNS)),
        ("divisions", "division", "division, division_name"),
        ("sales_regions", "region_code", "region_code, region_name"),
    ]
).replace("SELECT customer_key, count(*) AS n FROM customer_master", "SELECT " + ", ".join(CUSTOMER_COLUMNS) + ", count(*) AS n FROM customer_master").replace(
    "SELECT address_number, count(*) AS n FROM customer_addresses", "SELECT " + ", ".join(ADDRESS_COLUMNS) + ", count(*) AS n FROM customer_addresses").replace(
    "SELECT division, count(*) AS n FROM divisions", "SELECT division, division_name, count(*) AS n FROM divisions").replace(
    "SELECT region_code, count(*) AS n FROM sales_regions", "SELECT region_code, region_name, count(*) AS n FROM sales_regions")
LATEST_DEPT_DATES = "SELECT emp_no, max(from_date) AS from_date, max(to_date) AS to_date FROM dept_assignments GROUP BY emp_no"
CURRENT_DEPT_ASSIGNMENTS = f"""SELECT h.emp_no, h.dept_no, h.from_date, h.to_date FROM dept_assignments h
JOIN ({LATEST_DEPT_DATES}) l ON h.emp_no = l.emp_no AND h.from_date = l.from_date AND h.to_date = l.to_date"""


_MEASURES = MONEY_COLUMNS + ["sales_quantity"]


def _profile_rows(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        unparseable = "NULL"
        if table == "invoice_lines" and c in _MEASURES:
            unparseable = f"count(*) FILTER (WHERE NOT {_missing(c)} AND {_num(c, comma=c != 'sales_quantity')} IS NULL)"
        required = "true" if (table, c) == ("invoice_lines", "sales_amount") else "false"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {_missing(c)}) AS missing, CAST({unparseable} AS BIGINT) AS unparseable, "
            f"{required} AS required FROM {table}"
        )
    return " UNION ALL ".join(parts)


CHECK_FILLED = " UNION ALL ".join(
    _profile_rows(t, cols)
    for t, cols in [
        ("invoice_lines", SALES_COLUMNS),
        ("customer_master", CUSTOMER_COLUMNS),
        ("customer_addresses", ADDRESS_COLUMNS),
        ("divisions", ["division", "division_name"]),
        ("sales_regions", ["region_code", "region_name"]),
    ]
)
CHECK_DIMENSION_UNIQUE = _star(
    """SELECT 'dim_time' AS dimension, time_sk AS sk, count(*) AS members FROM dim_time GROUP BY time_sk HAVING count(*) > 1
UNION ALL SELECT 'dim_customer', customer_sk, count(*) FROM dim_customer GROUP BY customer_sk HAVING count(*) > 1
UNION ALL SELECT 'dim_location', location_sk, count(*) FROM dim_location GROUP BY location_sk HAVING count(*) > 1"""
)
CHECK_STAR_INTEGRITY = _star(
    """SELECT s.n AS sales_rows, f.n AS fact_rows, uc.n AS unresolved_customer, ut.n AS unresolved_time,
       ul.n AS unresolved_location,
       s.n = f.n AND uc.n = 0 AND ut.n = 0 AND ul.n = 0 AS ok
FROM (SELECT count(*) AS n FROM invoice_lines) s,
     (SELECT count(*) AS n FROM fact) f,
     (SELECT count(*) AS n FROM fact WHERE customer_sk NOT IN (SELECT customer_sk FROM dim_customer)) uc,
     (SELECT count(*) AS n FROM fact WHERE time_sk NOT IN (SELECT time_sk FROM dim_time)) ut,
     (SELECT count(*) AS n FROM fact WHERE location_sk NOT IN (SELECT location_sk FROM dim_location)) ul"""
)
_STAR_COUNTS = """SELECT 'fact_sales' AS table_name, count(*) AS row_count FROM fact
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_location', count(*) FROM dim_location"""
BUILD_SALES_STAR = _star(_STAR_COUNTS)
EXPORT_STAR_CSV = _star(_STAR_COUNTS)
LAND_RAW_ZONE = """SELECT 'sales' AS entity, count(*) AS row_count, 21 AS column_count FROM invoice_lines
UNION ALL SELECT 'customers', count(*), 12 FROM customer_master
UNION ALL SELECT 'addresses', count(*), 9 FROM customer_addresses
UNION ALL SELECT 'divisions', count(*), 2 FROM divisions
UNION ALL SELECT 'regions', count(*), 2 FROM sales_regions"""
REGISTER_RAW_TABLES = """SELECT 'sales' AS table_name, 21 AS column_count, count(*) AS row_count FROM invoice_lines
UNION ALL SELECT 'customers', 12, count(*) FROM customer_master
UNION ALL SELECT 'addresses', 9, count(*) FROM customer_addresses
UNION ALL SELECT 'divisions', 2, count(*) FROM divisions
UNION ALL SELECT 'regions', 2, count(*) FROM sales_regions"""

_DATA_LINE = "line_no > 0 AND trim(line, ' ') <> ''"
_FIELDS = ", ".join(
    f"CASE WHEN f[{i + 1}] = '\\N' OR f[{i + 1}] = '' THEN NULL ELSE f[{i + 1}] END AS {c}"
    for i, c in enumerate(SALES_COLUMNS)
)


def _parsed(source: str) -> str:
    return (
        f"SELECT file_name, line_no, landed_at, {_FIELDS} "
        f"FROM (SELECT *, string_split(line, ';') AS f FROM ({source}) WHERE {_DATA_LINE})"
    )


_FIRST_LANDINGS = """SELECT l.* FROM landed_lines l
JOIN (SELECT file_name, min(landed_at) AS landed_at FROM landed_lines GROUP BY file_name) m
  ON l.file_name = m.file_name AND l.landed_at = m.landed_at"""
INGEST_SALES_EXTRACT = _parsed("SELECT * FROM landed_lines")
STREAM_INGEST_SALES_FILES = _parsed(_FIRST_LANDINGS)
QUARANTINE_MALFORMED_LINES = f"""SELECT file_name, line_no, landed_at, CAST(n AS INT) AS field_count,
  CASE WHEN n < 21 THEN 'short' ELSE 'long' END AS reason
FROM (SELECT *, len(string_split(line, ';')) AS n FROM landed_lines WHERE {_DATA_LINE}) WHERE n <> 21"""
UPSERT_RELANDED_FILES = f"""SELECT l.file_name, l.line_no, l.landed_at, l.line FROM landed_lines l
JOIN (SELECT file_name, max(landed_at) AS landed_at FROM landed_lines GROUP BY file_name) m
  ON l.file_name = m.file_name AND l.landed_at = m.landed_at
WHERE l.line_no > 0 AND trim(l.line, ' ') <> ''"""
STREAM_DAILY_REVENUE = f"""SELECT {_date('invoice_date')} AS invoice_date, count(*) AS lines,
  {_money(f'sum({_RAW_AMOUNT})')} AS total_amount
FROM ({STREAM_INGEST_SALES_FILES}) GROUP BY 1 ORDER BY 1 NULLS FIRST"""

DASHBOARD_SALES_CUBE = _star(
    f"""SELECT CASE WHEN level = '' THEN 'total' ELSE level END AS level, year, country, item_class, lines, invoices, customers,
       total_quantity, total_amount FROM (
  SELECT concat_ws('+', CASE WHEN grouping(t.year) = 0 THEN 'year' END, CASE WHEN grouping(l.country) = 0 THEN 'country' END,
                   CASE WHEN grouping(f.item_class) = 0 THEN 'item_class' END) AS level,
         t.year, l.country, f.item_class, count(*) AS lines,
         count(DISTINCT nullif(f.invoice_number, {S})) AS invoices, count(DISTINCT nullif(c.customer_key, {S})) AS customers,
         CAST(sum(f.quantity) AS DOUBLE) AS total_quantity, {_money('sum(f.amount)')} AS total_amount
  FROM fact f JOIN dim_time t ON f.time_sk = t.time_sk JOIN dim_location l ON f.location_sk = l.location_sk
       JOIN dim_customer c ON f.customer_sk = c.customer_sk
  GROUP BY CUBE (t.year, l.country, f.item_class))"""
)
EXPORT_STAR_FOR_DASHBOARD = (
    f"SELECT * REPLACE (coalesce(strftime(invoice_date, '%Y-%m-%d'), {S}) AS invoice_date) FROM ({FACT_SALES})"
)


def _prevailing(column: str) -> str:
    return (
        f"(SELECT {column} FROM invoice_lines x WHERE x.item_number = s.item_number AND NOT {_missing('x.' + column)} "
        f"GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"
    )


ITEM_MASTER = f"""SELECT item_number, {_prevailing('item')} AS item, {_prevailing('item_class')} AS item_class,
  count(DISTINCT CASE WHEN NOT {_missing('item')} THEN item END) AS item_spellings, count(*) AS lines,
  min({_date('invoice_date')}) AS first_sale, max({_date('invoice_date')}) AS last_sale
FROM invoice_lines s WHERE NOT {_missing('item_number')} GROUP BY item_number"""

STALE_CUSTOMER_RECORDS = f"""WITH sold AS (SELECT customer_key, max({_date('invoice_date')}) AS last_sale FROM invoice_lines GROUP BY customer_key),
reference AS (SELECT max(last_sale) AS day FROM sold)
SELECT c.customer_key, c.customer, s.last_sale, CAST(r.day - s.last_sale AS INT) AS days_since
FROM ({DEDUPE_CUSTOMERS}) c LEFT JOIN sold s ON c.customer_key = s.customer_key CROSS JOIN reference r
WHERE s.last_sale IS NULL OR r.day - s.last_sale > 365"""

_LOADED = """SELECT d.*, count(l.line_no) AS lines, coalesce(sum(strlen(l.line) + 1), 0) AS bytes,
  count(*) FILTER (WHERE l.line_no > 0 AND trim(l.line, ' ') <> '') AS data_lines
FROM (SELECT file_name, landed_at FROM landed_lines UNION SELECT file_name, landed_at FROM delivery_manifests) d
LEFT JOIN landed_lines l ON d.file_name = l.file_name AND d.landed_at = l.landed_at GROUP BY ALL"""
LOAD_VERIFIED_DELIVERIES = f"""WITH checked AS (
  SELECT a.*, m.line_count AS expected_lines, m.byte_count AS expected_bytes,
    CASE WHEN m.file_name IS NULL THEN 'unannounced' WHEN a.lines = m.line_count AND a.bytes = m.byte_count THEN 'complete'
         ELSE 'mismatched' END AS status
  FROM ({_LOADED}) a LEFT JOIN delivery_manifests m ON a.file_name = m.file_name AND a.landed_at = m.landed_at),
marked AS (
  SELECT *, status = 'complete' AND NOT EXISTS (SELECT 1 FROM checked n WHERE n.file_name = c.file_name
    AND n.status = 'complete' AND n.landed_at > c.landed_at) AS loaded FROM checked c)
SELECT file_name, landed_at, lines, CAST(bytes AS BIGINT) AS bytes, expected_lines, expected_bytes, status, loaded,
  CASE WHEN loaded THEN data_lines ELSE 0 END AS loaded_rows FROM marked"""

# The fact over the latest landing of each file in place of the sales extract.
STREAM_SALES_STAR = (
    FACT_SALES.replace("WITH ", f"WITH invoice_lines AS ({_parsed(UPSERT_RELANDED_FILES)}),", 1)
    .replace("SELECT coalesce(customer_sk,", "SELECT file_name, line_no, coalesce(customer_sk,", 1)
    .replace("SELECT customer_sk, time_sk,", "SELECT file_name, line_no, customer_sk, time_sk,", 1)
)

DELIVERY_BACKLOG_BY_DAY = f"""
WITH l AS (SELECT {_date("invoice_date")} AS o, {_date("actual_delivery_date")} AS c, {_date("promised_delivery_date")} AS p, {_num("sales_amount")} AS a FROM invoice_lines),
d AS (SELECT CAST(unnest(generate_series(min(o), max(o), INTERVAL 1 DAY)) AS DATE) AS day FROM l)
SELECT day, count(o) AS open_lines, count(o) FILTER (WHERE p < day) AS overdue_lines, {_money("coalesce(sum(a), 0)")} AS open_amount
FROM d LEFT JOIN l ON o <= day AND (c IS NULL OR c > day) GROUP BY day
"""

UNBACKED_RETURNS = f"""
WITH l AS (SELECT customer_key AS k, item_number AS i, {_date("invoice_date")} AS d, {_num("sales_quantity", comma=False)} AS q, {_num("sales_amount")} AS a
  FROM invoice_lines WHERE NOT {_missing("customer_key")} AND NOT {_missing("item_number")}),
r AS (SELECT k, i, d, -sum(q) AS units, sum(abs(a)) AS a FROM l WHERE q < 0 AND d IS NOT NULL GROUP BY k, i, d),
b AS (SELECT r.*, (SELECT sum(q) FROM l WHERE l.k = r.k AND l.i = r.i AND l.d <= r.d) AS balance FROM r)
SELECT k AS customer_key, i AS item_number, d AS invoice_date, CAST(units AS DOUBLE) AS units_returned, CAST(balance AS DOUBLE) AS balance, {_money("a")} AS amount_returned
FROM b WHERE balance < 0
"""

REVENUE_RESTATEMENTS = f"""
WITH t AS (SELECT DISTINCT last_day(CAST(landed_at AS DATE)) AS as_of FROM landed_lines),
v AS (SELECT as_of, file_name, max(landed_at) AS landed_at FROM t JOIN landed_lines ON CAST(landed_at AS DATE) <= as_of GROUP BY ALL),
l AS (SELECT as_of, {_date("nullif(string_split(line, ';')[5], '')")} AS d, {_num("string_split(line, ';')[14]")} AS a
  FROM v JOIN landed_lines USING (file_name, landed_at) WHERE line_no > 0 AND trim(line, ' ') <> ''),
m AS (SELECT as_of, year(d) AS year, month(d) AS month, count(*) AS lines, {_money("sum(a)")} AS total_amount FROM l GROUP BY ALL)
SELECT CAST(m.as_of AS DATE) AS as_of, CAST(m.year AS INT) AS year, CAST(m.month AS INT) AS month, m.lines, m.total_amount,
  {_money("coalesce(m.total_amount, 0) - coalesce(b.total_amount, 0)")} AS change
FROM m LEFT JOIN m AS b ON b.as_of = (SELECT max(as_of) FROM t WHERE t.as_of < m.as_of) AND b.year IS NOT DISTINCT FROM m.year AND b.month IS NOT DISTINCT FROM m.month
"""

SQL_TWINS: dict[str, str] = {
    "dedupe_customers": DEDUPE_CUSTOMERS,
    "dedupe_addresses": DEDUPE_ADDRESSES,
    "parse_sales_measures": PARSE_SALES_MEASURES,
    "parse_invoice_dates": PARSE_INVOICE_DATES,
    "fill_missing_customer_text": FILL_MISSING_CUSTOMER_TEXT,
    "enrich_sales_lines": ENRICH_SALES_LINES,
    "dim_time": DIM_TIME,
    "dim_customer": DIM_CUSTOMER,
    "dim_location": DIM_LOCATION,
    "fact_sales": FACT_SALES,
    "total_revenue": TOTAL_REVENUE,
    "total_units": TOTAL_UNITS,
    "best_seller": BEST_SELLER,
    "top_items_by_units": TOP_ITEMS_BY_UNITS,
    "top_items_by_revenue": TOP_ITEMS_BY_REVENUE,
    "sales_by_month": SALES_BY_MONTH,
    "country_revenue_share": COUNTRY_REVENUE_SHARE,
    "revenue_by_year": REVENUE_BY_YEAR,
    "top_customers": TOP_CUSTOMERS,
    "top_customers_total": TOP_CUSTOMERS_TOTAL,
    "revenue_by_year_month": REVENUE_BY_YEAR_MONTH,
    "revenue_by_country_year": REVENUE_BY_COUNTRY_YEAR,
    "revenue_by_division_region": REVENUE_BY_DIVISION_REGION,
    "top_items_per_year": TOP_ITEMS_PER_YEAR,
    "country_revenue_growth": COUNTRY_REVENUE_GROWTH,
    "cumulative_monthly_revenue": CUMULATIVE_MONTHLY_REVENUE,
    "margin_by_item_class": MARGIN_BY_ITEM_CLASS,
    "discount_by_sales_rep": DISCOUNT_BY_SALES_REP,
    "returns_by_item": RETURNS_BY_ITEM,
    "basket_size_by_month": BASKET_SIZE_BY_MONTH,
    "customer_rfm": CUSTOMER_RFM,
    "customer_revenue_deciles": CUSTOMER_REVENUE_DECILES,
    "customer_first_purchase_cohorts": CUSTOMER_FIRST_PURCHASE_COHORTS,
    "revenue_by_item_class_month": REVENUE_BY_ITEM_CLASS_MONTH,
    "raw_total_revenue": RAW_TOTAL_REVENUE,
    "raw_total_units": RAW_TOTAL_UNITS,
    "raw_best_seller": RAW_BEST_SELLER,
    "raw_top_items_by_units": RAW_TOP_ITEMS_BY_UNITS,
    "raw_top_items_by_revenue": RAW_TOP_ITEMS_BY_REVENUE,
    "raw_sales_by_month": RAW_SALES_BY_MONTH,
    "raw_country_revenue_share": RAW_COUNTRY_REVENUE_SHARE,
    "raw_revenue_by_year": RAW_REVENUE_BY_YEAR,
    "raw_top_customers": RAW_TOP_CUSTOMERS,
    "reconcile_revenue_by_year": RECONCILE_REVENUE_BY_YEAR,
    "orphan_sales_customers": ORPHAN_SALES_CUSTOMERS,
    "customers_without_address": CUSTOMERS_WITHOUT_ADDRESS,
    "duplicate_sales_lines": DUPLICATE_SALES_LINES,
    "invalid_invoice_dates": INVALID_INVOICE_DATES,
    "late_delivery_by_month": LATE_DELIVERY_BY_MONTH,
    "item_pairs_same_invoice": ITEM_PAIRS_SAME_INVOICE,
    "check_lookup_keys": CHECK_LOOKUP_KEYS,
    "latest_dept_dates": LATEST_DEPT_DATES,
    "current_dept_assignments": CURRENT_DEPT_ASSIGNMENTS,
    "check_filled": CHECK_FILLED,
    "check_dimension_unique": CHECK_DIMENSION_UNIQUE,
    "check_star_integrity": CHECK_STAR_INTEGRITY,
    "build_sales_star": BUILD_SALES_STAR,
    "export_star_csv": EXPORT_STAR_CSV,
    "land_raw_zone": LAND_RAW_ZONE,
    "register_raw_tables": REGISTER_RAW_TABLES,
    "ingest_sales_extract": INGEST_SALES_EXTRACT,
    "quarantine_malformed_lines": QUARANTINE_MALFORMED_LINES,
    "upsert_relanded_files": UPSERT_RELANDED_FILES,
    "stream_ingest_sales_files": STREAM_INGEST_SALES_FILES,
    "stream_daily_revenue": STREAM_DAILY_REVENUE,
    "dashboard_sales_cube": DASHBOARD_SALES_CUBE,
    "export_star_for_dashboard": EXPORT_STAR_FOR_DASHBOARD,
    "item_master": ITEM_MASTER,
    "stale_customer_records": STALE_CUSTOMER_RECORDS,
    "load_verified_deliveries": LOAD_VERIFIED_DELIVERIES,
    "stream_sales_star": STREAM_SALES_STAR,
    "delivery_backlog_by_day": DELIVERY_BACKLOG_BY_DAY,
    "unbacked_returns": UNBACKED_RETURNS,
    "revenue_restatements": REVENUE_RESTATEMENTS,
}
