"""DuckDB SQL stating the expected result of jobs, at the packaged default
settings, over the stored tables registered as views under their names.

The tests run each job with Spark and the matching SQL with DuckDB and
compare the two results row for row. The SQL is written independently of
the Spark plans (plain joins and aggregates, no shared code path).
"""

from __future__ import annotations

from ledgerspark.functions.text import (
    MERCHANT_ALIASES, MERCHANT_KEY_WORDS, MERCHANT_NOISE_WORDS)
from ledgerspark.operators.taxonomy import DEFAULT_TAXONOMY

AS_OF = "2026-01-15"
AS_OF_MONTH = AS_OF[:7]


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _merchant_sql(col: str) -> str:
    """DuckDB expression of the merchant key of text column ``col``."""
    u = f"upper({col})"
    parts = [f"WHEN {col} IS NULL THEN 'UNKNOWN'"]
    for key, any_of, also in MERCHANT_ALIASES:
        cond = "(" + " OR ".join(f"contains({u}, {_q(n)})" for n in any_of) + ")"
        if also:
            cond += " AND (" + " OR ".join(f"contains({u}, {_q(n)})" for n in also) + ")"
        parts.append(f"WHEN {cond} THEN {_q(key)}")
    step1 = f"regexp_replace({col}, '(?i)null\\s*[X\\d]+|#\\s*\\d+|[*\\d]+', ' ', 'g')"
    noise = "(?i)\\b(" + "|".join(MERCHANT_NOISE_WORDS) + ")\\b"
    step2 = f"regexp_replace({step1}, {_q(noise)}, ' ', 'g')"
    words = f"regexp_extract_all(upper({step2}), '[A-Z]+')"
    parts.append(f"ELSE array_to_string({words}[1:{MERCHANT_KEY_WORDS}], ' ')")
    return "CASE " + " ".join(parts) + " END"


_DEFAULT_ROWS = ", ".join(f"({_q(c)}, {_q(t)})" for t, cats in DEFAULT_TAXONOMY.items() for c in cats)

# Effective taxonomy and per-row flow; shared opening of the report SQL.
FLOWS_CTE = f"""
WITH tax AS (
  SELECT DISTINCT category, type FROM (
    SELECT trim(category) AS category,
           upper(substr(trim(type), 1, 1)) || lower(substr(trim(type), 2)) AS type
    FROM taxonomy
    WHERE category IS NOT NULL AND trim(category) <> '' AND type IS NOT NULL
    UNION ALL
    SELECT * FROM (VALUES {_DEFAULT_ROWS}) v(category, type))
),
cf AS (
  SELECT category, bool_or(type = 'Transfer') AS t, bool_or(type = 'Savings') AS s,
         bool_or(type = 'Income') AS i
  FROM tax GROUP BY category
),
fl AS (
  SELECT l.*, strftime(l.txn_date, '%Y-%m') AS month,
         {_merchant_sql('l.description')} AS merchant,
         CASE WHEN cf.t THEN 'Transfer' WHEN cf.s THEN 'Savings'
              WHEN cf.i OR (l.category = 'Uncategorized' AND l.amount > 0) THEN 'Income'
              ELSE 'Expense' END AS flow
  FROM ledger l LEFT JOIN cf ON l.category = cf.category
),
r AS (SELECT * FROM fl WHERE txn_date IS NOT NULL AND person IS NOT NULL),
obs AS (SELECT DISTINCT person, month FROM r),
cm0 AS (
  SELECT person, month,
         bool_or(month < '{AS_OF_MONTH}') OVER (PARTITION BY person) AS has_c
  FROM obs
),
cm AS (
  SELECT person, month, CAST(row_number() OVER (PARTITION BY person ORDER BY month DESC) AS INTEGER) AS rank
  FROM cm0 WHERE month < '{AS_OF_MONTH}' OR NOT has_c
)
"""

MERCHANT_KEYS_SQL = f"SELECT seq, {_merchant_sql('description')} AS merchant FROM ledger"

TAXONOMY_MERGE_SQL = FLOWS_CTE + "SELECT category, type FROM tax"

FLOW_TYPES_SQL = FLOWS_CTE + "SELECT seq, month, flow FROM fl"

COMPLETE_MONTHS_SQL = FLOWS_CTE + "SELECT person, month, rank FROM cm"

MONTHLY_CASHFLOW_SQL = FLOWS_CTE + """
SELECT person, month,
  CAST(coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Income'), 0) AS DECIMAL(28,2)) AS income,
  CAST(coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Expense'), 0) AS DECIMAL(28,2)) AS expenses,
  CAST(coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Savings'), 0) AS DECIMAL(28,2)) AS savings
FROM r GROUP BY person, month
"""

CASHFLOW_KPIS_SQL = FLOWS_CTE + """
, k AS (
  SELECT person,
    coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Income'), 0) AS income,
    coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Expense'), 0) AS expenses,
    coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Savings'), 0) AS savings,
    coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Transfer'), 0) AS transfers
  FROM r GROUP BY person)
SELECT person, CAST(income AS DECIMAL(28,2)) income, CAST(expenses AS DECIMAL(28,2)) expenses,
  CAST(savings AS DECIMAL(28,2)) savings, CAST(transfers AS DECIMAL(28,2)) transfers,
  CAST(income - expenses AS DECIMAL(28,2)) AS net,
  CASE WHEN income = 0 THEN 0.0
       ELSE CAST(round_even(CAST(savings AS DECIMAL(38,10)) * 100 / income, 1) AS DOUBLE) END AS savings_rate
FROM k
"""

CATEGORY_BREAKDOWN_SQL = FLOWS_CTE + """
, t AS (
  SELECT person, flow, category, sum(abs(amount)) AS total FROM r
  WHERE category IS NOT NULL AND flow IN ('Income', 'Expense', 'Savings')
  GROUP BY person, flow, category)
SELECT person, flow, category, CAST(total AS DECIMAL(28,2)) AS total,
  coalesce(CAST(round_even(CAST(total AS DECIMAL(38,10)) * 100
     / nullif(sum(total) OVER (PARTITION BY person, flow), 0), 1) AS DOUBLE), 0.0) AS share
FROM t
"""

ACCOUNT_BREAKDOWN_SQL = FLOWS_CTE + """
, t AS (
  SELECT person, account, sum(abs(amount)) AS total FROM r
  WHERE flow = 'Expense' AND account IS NOT NULL GROUP BY person, account)
SELECT person, account, CAST(total AS DECIMAL(28,2)) AS total,
  CAST(least(coalesce(round(CAST(total AS DECIMAL(38,10)) * 100
     / nullif(sum(total) OVER (PARTITION BY person), 0), 0), 0), 100) AS INTEGER) AS percent
FROM t
"""

TOP_MERCHANTS_SQL = FLOWS_CTE + """
, t AS (
  SELECT person, CASE WHEN flow = 'Expense' THEN 'expense' ELSE 'income' END AS kind, merchant,
         sum(abs(amount)) AS total
  FROM r WHERE flow IN ('Expense', 'Income') GROUP BY ALL),
k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY person, kind ORDER BY total DESC, merchant) AS INTEGER) AS rank,
         max(total) OVER (PARTITION BY person, kind) AS lead
  FROM t)
SELECT person, kind, rank, merchant, CAST(total AS DECIMAL(28,2)) AS total,
  CASE WHEN rank = 1 THEN 100
       ELSE CAST(coalesce(round(CAST(total AS DECIMAL(38,10)) * 100 / nullif(lead, 0), 0), 0) AS INTEGER) END AS percent
FROM k WHERE rank <= 5
"""

TOP_MERCHANTS_BY_CATEGORY_SQL = FLOWS_CTE + """
, t AS (
  SELECT person, flow, category, merchant, sum(abs(amount)) AS total FROM r
  WHERE category IS NOT NULL AND flow IN ('Income', 'Expense', 'Savings') GROUP BY ALL),
k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY person, flow, category ORDER BY total DESC, merchant) AS INTEGER) AS rank
  FROM t)
SELECT person, flow, category, rank, merchant, CAST(total AS DECIMAL(28,2)) AS total FROM k WHERE rank <= 5
"""

BUDGET_TRACKING_SQL = FLOWS_CTE + """
, e AS (SELECT * FROM r WHERE flow = 'Expense'),
lm AS (SELECT person, max(month) AS month FROM e GROUP BY person),
sp AS (
  SELECT e.person, e.category, sum(abs(amount)) AS actual FROM e JOIN lm USING (person, month)
  WHERE e.category IS NOT NULL GROUP BY ALL),
b AS (SELECT category, coalesce(cap, 0) AS cap FROM caps WHERE kind = 'budget'),
pl AS (SELECT lm.person, b.category, b.cap FROM lm CROSS JOIN b),
j AS (
  SELECT coalesce(pl.person, sp.person) AS person, coalesce(pl.category, sp.category) AS category,
         coalesce(sp.actual, 0) AS actual, coalesce(pl.cap, 0) AS cap
  FROM pl FULL OUTER JOIN sp ON pl.person = sp.person AND pl.category = sp.category)
SELECT j.person, j.category, lm.month, CAST(actual AS DECIMAL(28,2)) AS actual, CAST(cap AS DECIMAL(18,2)) AS cap,
  CASE WHEN cap > 0 THEN CAST(round_even(CAST(actual AS DECIMAL(38,10)) * 100 / cap, 1) AS DOUBLE) ELSE 0.0 END AS percent,
  CAST(greatest(cap - actual, 0) AS DECIMAL(28,2)) AS remaining,
  cap > 0 AND actual >= cap AS breached
FROM j JOIN lm USING (person)
"""

NET_WORTH_TRAJECTORY_SQL = FLOWS_CTE + """
, m AS (
  SELECT person, month,
    coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Income'), 0)
      - coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Expense'), 0) AS net
  FROM r GROUP BY person, month)
SELECT person, month, CAST(net AS DECIMAL(28,2)) AS net,
  CAST(sum(net) OVER (PARTITION BY person ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(28,2)) AS running
FROM m
"""

TRAILING_SERIES_SQL = FLOWS_CTE + """
, el AS (SELECT person FROM cm GROUP BY person HAVING max(rank) >= 2)
SELECT cm.person, cm.month,
  CAST(coalesce(sum(abs(r.amount)) FILTER (WHERE r.flow = 'Expense'), 0) AS DECIMAL(28,2)) AS expenses,
  CAST(coalesce(sum(abs(r.amount)) FILTER (WHERE r.flow = 'Income'), 0) AS DECIMAL(28,2)) AS income
FROM cm JOIN el USING (person) LEFT JOIN r ON r.person = cm.person AND r.month = cm.month
WHERE cm.rank <= 6 GROUP BY cm.person, cm.month
"""

CATEGORY_MOVERS_SQL = FLOWS_CTE + """
, el AS (SELECT person FROM cm GROUP BY person HAVING max(rank) >= 2),
c AS (
  SELECT r.person, r.category,
    coalesce(sum(abs(r.amount)) FILTER (WHERE cm.rank = 1), 0) AS cur,
    coalesce(sum(abs(r.amount)) FILTER (WHERE cm.rank = 2), 0) AS prev
  FROM r JOIN cm ON r.person = cm.person AND r.month = cm.month AND cm.rank <= 2
  JOIN el ON el.person = r.person
  WHERE r.flow = 'Expense' AND r.category IS NOT NULL GROUP BY ALL),
k AS (
  SELECT *, cur - prev AS delta,
    row_number() OVER (PARTITION BY person ORDER BY abs(cur - prev) DESC, category) AS rn
  FROM c WHERE greatest(cur, prev) >= 25)
SELECT person, category, CAST(cur AS DECIMAL(28,2)) AS current, CAST(prev AS DECIMAL(28,2)) AS previous,
  CAST(delta AS DECIMAL(28,2)) AS delta,
  CASE WHEN prev <> 0 THEN CAST(round_even(CAST(delta AS DECIMAL(38,10)) * 100 / prev, 1) AS DOUBLE) END AS change,
  prev = 0 AND cur > 0 AS is_new
FROM k WHERE rn <= 5
"""

CONTRIBUTION_PROGRESS_SQL = f"""
WITH g AS (
  SELECT * FROM (VALUES ('Roth IRA', 7000), ('HSA', 4400)) v(category, dcap)
  CROSS JOIN (SELECT unnest([{int(AS_OF[:4]) - 1}, {int(AS_OF[:4])}, {int(AS_OF[:4]) + 1}]) AS year)),
p AS (SELECT DISTINCT person FROM ledger WHERE person IS NOT NULL),
c AS (SELECT category, cap FROM caps WHERE kind = 'contribution'),
s AS (
  SELECT person, category, CAST(year(txn_date) AS INTEGER) AS year, sum(abs(amount)) AS contributed
  FROM ledger WHERE person IS NOT NULL AND txn_date IS NOT NULL GROUP BY ALL),
x AS (
  SELECT p.person, g.category, CAST(g.year AS INTEGER) AS year,
    coalesce(s.contributed, 0) AS contributed,
    CASE WHEN c.cap IS NULL OR c.cap = 0 THEN g.dcap ELSE c.cap END AS cap
  FROM p CROSS JOIN g LEFT JOIN c ON c.category = g.category
  LEFT JOIN s ON s.person = p.person AND s.category = g.category AND s.year = g.year)
SELECT person, category, year, CAST(contributed AS DECIMAL(28,2)) AS contributed, CAST(cap AS DECIMAL(18,2)) AS cap,
  CAST(greatest(cap - contributed, 0) AS DECIMAL(28,2)) AS remaining,
  CAST(round_even(CAST(contributed AS DECIMAL(38,10)) * 100 / cap, 1) AS DOUBLE) AS percent,
  year = {int(AS_OF[:4])} AS is_current, contributed >= cap AS maxed
FROM x
"""

OPPORTUNITY_COST_SQL = f"""
WITH x AS (
  SELECT person, txn_date, abs(amount) AS a,
    CAST(abs(amount) AS DOUBLE) * pow(1.10, greatest(0.0, (DATE '{AS_OF}' - txn_date) / 365.25)) AS g
  FROM ledger WHERE txn_date IS NOT NULL AND person IS NOT NULL AND amount < 0
    AND category IN ('Dining', 'Shopping', 'Entertainment', 'Fun', 'Subscription'))
SELECT person, round_even(CAST(sum(a) AS DOUBLE), 2) AS principal, round_even(sum(g), 2) AS future_value,
  round_even(sum(g) - CAST(sum(a) AS DOUBLE), 2) AS gain, min(txn_date) AS first_date, count(*) AS count
FROM x GROUP BY person
"""

ACCOUNT_COVERAGE_SQL = """
SELECT person, account, false AS is_total, count(*) AS rows, min(txn_date) AS first_date, max(txn_date) AS last_date
FROM ledger WHERE person IS NOT NULL GROUP BY person, account
UNION ALL
SELECT person, NULL, true, count(*), min(txn_date), max(txn_date)
FROM ledger WHERE person IS NOT NULL GROUP BY person
"""

SCOPED_LEDGER_SQL = """
SELECT seq, strftime(txn_date, '%Y-%m') AS month, person, amount, category FROM ledger
WHERE txn_date IS NOT NULL AND strftime(txn_date, '%Y-%m') BETWEEN '2024-01' AND '2024-06' AND person = 'joint'
"""

LEDGER_DIMENSIONS_SQL = """
SELECT DISTINCT 'month' AS kind, strftime(txn_date, '%Y-%m') AS value FROM ledger WHERE txn_date IS NOT NULL
UNION
SELECT DISTINCT 'person', person FROM ledger WHERE person IS NOT NULL
"""

CARD_ACCOUNTS_SQL = """
SELECT DISTINCT lower(name) AS account_lower FROM declared_accounts WHERE type = 'Credit Card'
UNION
SELECT DISTINCT lower(account) FROM ledger WHERE account IS NOT NULL AND (
  contains(lower(account), 'visa') OR contains(lower(account), 'discover') OR contains(lower(account), 'citi')
  OR contains(lower(account), 'capital one') OR contains(lower(account), 'amex')
  OR contains(lower(account), 'sapphire') OR contains(lower(account), 'savor')
  OR contains(lower(account), 'credit') OR contains(lower(account), 'mastercard'))
"""

_NEWEST = "txn_date DESC NULLS LAST, seq DESC"

CATEGORIZED_SEARCH_SQL = f"""
WITH k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY person ORDER BY {_NEWEST}) AS INTEGER) AS rank FROM ledger
  WHERE person IS NOT NULL AND category IS NOT NULL AND category <> 'Uncategorized'
    AND (contains(lower(description), 'market') OR contains(lower(category), 'market')))
SELECT person, rank, seq, txn_id, category, CASE WHEN amount > 0 THEN 'Income' ELSE 'Expense' END AS type
FROM k WHERE rank <= 150
"""

KEYWORD_SEARCH_SQL = f"""
WITH k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY person ORDER BY {_NEWEST}) AS INTEGER) AS rank FROM ledger
  WHERE person IS NOT NULL AND contains(lower(description), 'venmo'))
SELECT person, rank, seq, txn_id, amount, category FROM k WHERE rank <= 80
"""

KEYWORD_SUMMARY_SQL = """
WITH m AS (SELECT * FROM ledger WHERE person IS NOT NULL AND contains(lower(description), 'venmo')),
p AS (SELECT DISTINCT person FROM ledger WHERE person IS NOT NULL)
SELECT p.person, true AS is_total, CAST(NULL AS VARCHAR) AS category,
  count(m.seq) AS total, count(m.seq) FILTER (WHERE m.amount > 0) AS positive,
  count(m.seq) FILTER (WHERE m.amount < 0) AS negative
FROM p LEFT JOIN m USING (person) GROUP BY p.person
UNION ALL
SELECT person, false, coalesce(category, 'None'), count(*), NULL, NULL FROM m GROUP BY ALL
"""


_RULES_CTE = """
eff AS (
  SELECT merchant, min(rule_order) AS rule_order, arg_max({'v': category}, rule_order).v AS rc
  FROM merchant_rules WHERE merchant IS NOT NULL GROUP BY merchant)
"""

RULES_EXACT_SQL = f"""
WITH k AS (SELECT seq, {_merchant_sql('description')} AS merchant FROM ledger),
""" + _RULES_CTE + """
SELECT k.seq, k.merchant,
  CASE WHEN eff.rc IS NULL OR trim(eff.rc) = '' THEN 'Uncategorized' ELSE eff.rc END AS category
FROM k LEFT JOIN eff USING (merchant)
"""

RULES_SUBSTRING_SQL = f"""
WITH k AS (SELECT seq, {_merchant_sql('description')} AS merchant FROM ledger WHERE category = 'Uncategorized'),
""" + _RULES_CTE + """,
ne AS (SELECT * FROM eff WHERE merchant <> ''),
c AS (SELECT * FROM k WHERE merchant <> '' AND merchant NOT IN (SELECT merchant FROM eff)),
m AS (
  SELECT c.seq, arg_min(ne.rule_order, ne.rule_order) AS rule_order, arg_min(ne.rc, ne.rule_order) AS rc
  FROM c JOIN ne ON contains(c.merchant, ne.merchant) OR contains(ne.merchant, c.merchant)
  GROUP BY c.seq)
SELECT seq, rule_order, CASE WHEN rc IS NULL OR trim(rc) = '' THEN 'Uncategorized' ELSE rc END AS category FROM m
"""

_CARDS_CTE = """
cards AS (
  SELECT DISTINCT lower(name) AS a FROM declared_accounts WHERE type = 'Credit Card'
  UNION
  SELECT DISTINCT lower(account) FROM ledger WHERE account IS NOT NULL AND (
    contains(lower(account), 'visa') OR contains(lower(account), 'discover') OR contains(lower(account), 'citi')
    OR contains(lower(account), 'capital one') OR contains(lower(account), 'amex')
    OR contains(lower(account), 'sapphire') OR contains(lower(account), 'savor')
    OR contains(lower(account), 'credit') OR contains(lower(account), 'mastercard')))
"""

INFLOW_CORRECTION_SQL = "WITH " + _CARDS_CTE + """,
x AS (
  SELECT l.seq, l.category AS c, coalesce(lower(l.description), 'nan') AS d,
    coalesce(lower(trim(l.verified)) IN ('true', '1', '1.0', 'yes'), false) AS v,
    l.amount, cards.a IS NOT NULL AS card
  FROM ledger l LEFT JOIN cards ON lower(l.account) = cards.a)
SELECT seq, CASE WHEN NOT v AND amount > 0 AND NOT card THEN
  CASE WHEN contains(d, 'zelle payment from') OR contains(d, 'zelle from') THEN 'Income'
       WHEN contains(d, 'payroll') OR contains(d, 'direct deposit') OR contains(d, 'direct dep')
         OR contains(d, 'wages') OR contains(d, 'salary') OR contains(d, 'amazon.com servi des:payments') THEN 'Income'
       WHEN contains(d, 'venmo des:cashout') OR contains(d, 'venmo cashout') OR contains(d, 'venmo des:rep') THEN 'Income'
       WHEN contains(d, 'deposit') THEN
         CASE WHEN c IN ('Gas', 'Shopping', 'Dining', 'Groceries', 'Subscription', 'Travel') THEN 'Uncategorized' ELSE c END
       WHEN c IN ('Shopping', 'Gas', 'Dining', 'Groceries', 'Subscription', 'Travel', 'Education') THEN
         CASE WHEN contains(d, 'refund') OR contains(d, 'reward') THEN 'Income' ELSE 'Uncategorized' END
       ELSE c END
  ELSE c END AS category
FROM x
"""

_SMART_PAIRS_CTE = """
sr AS (
  SELECT *, trim(keyword) AS kw FROM smart_rules
  WHERE keyword IS NOT NULL AND trim(keyword) <> '' AND category IS NOT NULL AND trim(category) <> ''),
p AS (
  SELECT l.seq, l.category AS lc, sr.rule_order, sr.category AS rc
  FROM ledger l JOIN sr ON l.description IS NOT NULL AND contains(lower(l.description), lower(sr.kw))
  WHERE (CASE WHEN sr.amount_op = 'positive' THEN l.amount > 0
              WHEN sr.amount_op = 'negative' THEN l.amount < 0
              WHEN sr.amount_op = 'gte' THEN abs(l.amount) >= coalesce(sr.amount_value, 0)
              WHEN sr.amount_op = 'lte' THEN abs(l.amount) <= coalesce(sr.amount_value, 0)
              ELSE true END)
    AND (sr.date_start IS NULL AND sr.date_end IS NULL OR (l.txn_date IS NOT NULL
         AND (sr.date_start IS NULL OR l.txn_date >= sr.date_start)
         AND (sr.date_end IS NULL OR l.txn_date <= sr.date_end)))
    AND (sr.person IS NULL OR sr.person = '' OR sr.person = 'All Users' OR l.person = sr.person))
"""

SMART_RULES_APPLY_SQL = "WITH " + _SMART_PAIRS_CTE + """,
w AS (SELECT seq, arg_max(rc, rule_order) AS rc FROM p GROUP BY seq)
SELECT l.seq, coalesce(w.rc, l.category) AS category FROM ledger l LEFT JOIN w USING (seq)
"""

SMART_RULE_COUNTS_SQL = "WITH " + _SMART_PAIRS_CTE + """,
wk AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY seq ORDER BY rule_order) = 1 THEN lc
                 ELSE lag(rc) OVER (PARTITION BY seq ORDER BY rule_order) END AS before
  FROM p),
c AS (SELECT rule_order, count(*) AS matches, count(*) FILTER (WHERE rc IS DISTINCT FROM before) AS changes
      FROM wk GROUP BY rule_order)
SELECT s.rule_order, s.rule_id, coalesce(c.matches, 0) AS matches, coalesce(c.changes, 0) AS changes
FROM smart_rules s LEFT JOIN c USING (rule_order)
"""

HISTORY_BACKFILL_SQL = f"""
WITH h AS (
  SELECT {_merchant_sql('details')} AS merchant, arg_max(category, seq) AS hc
  FROM history WHERE details IS NOT NULL AND category IS NOT NULL GROUP BY 1),
k AS (SELECT seq, category, {_merchant_sql('description')} AS merchant FROM ledger)
SELECT seq, CASE WHEN category = 'Uncategorized' AND hc IS NOT NULL THEN hc ELSE category END AS category,
  coalesce(category = 'Uncategorized' AND hc IS NOT NULL, false) AS filled
FROM k LEFT JOIN h USING (merchant)
"""

ASSIGN_MERCHANTS_SQL = f"""
WITH a AS (
  SELECT merchant, arg_max(category, rule_order) AS ac FROM merchant_rules
  WHERE merchant IS NOT NULL AND category IS NOT NULL AND trim(category) <> '' AND category <> 'Uncategorized'
  GROUP BY merchant),
k AS (SELECT seq, category, {_merchant_sql('description')} AS merchant FROM ledger)
SELECT seq, coalesce(ac, category) AS category FROM k LEFT JOIN a USING (merchant)
"""

UNCATEGORIZED_GROUPS_SQL = f"""
SELECT {_merchant_sql('description')} AS merchant, CAST(sum(amount) AS DECIMAL(28,2)) AS total, count(*) AS rows
FROM ledger WHERE category = 'Uncategorized' GROUP BY 1
"""


_VERIFIED = "coalesce(lower(trim(verified)) IN ('true', '1', '1.0', 'yes'), false)"

_KEYED_CTE = f"""
k AS (SELECT seq, txn_id, txn_date, category, person, {_VERIFIED} AS v,
             {_merchant_sql('description')} AS merchant FROM ledger)
"""

CONFIRM_PROPAGATE_SQL = "WITH " + _KEYED_CTE + """,
ce AS (SELECT seq AS es, txn_id, trim(category) AS c FROM edits
       WHERE action = 'confirm' AND category IS NOT NULL AND trim(category) <> ''
         AND trim(category) <> 'Uncategorized'),
pairs AS (SELECT k.seq, k.merchant, k.person, ce.es, ce.c FROM ce JOIN k USING (txn_id)),
named AS (SELECT seq, arg_max(c, es) AS nc FROM pairs GROUP BY seq),
grp AS (SELECT merchant, person, arg_min(c, es) AS gc FROM pairs GROUP BY merchant, person),
sw AS (
  SELECT k.seq, grp.gc FROM k JOIN grp ON k.merchant = grp.merchant AND k.person = grp.person
  WHERE k.category = 'Uncategorized' AND k.seq NOT IN (SELECT seq FROM named))
SELECT k.seq, coalesce(named.nc, sw.gc, k.category) AS category,
  named.nc IS NOT NULL OR sw.gc IS NOT NULL OR k.v AS verified
FROM k LEFT JOIN named USING (seq) LEFT JOIN sw USING (seq)
"""

RECATEGORIZE_SCOPE_SQL = "WITH " + _KEYED_CTE + """,
re AS (SELECT seq AS es, txn_id, trim(category) AS c, lower(scope) AS scope FROM edits
       WHERE action = 'recategorize' AND category IS NOT NULL AND trim(category) <> ''),
an AS (SELECT re.*, k.seq AS aseq, k.merchant, k.person, year(k.txn_date) AS y FROM re JOIN k USING (txn_id)),
cov AS (
  SELECT aseq AS seq, es, c FROM an WHERE scope IS NULL OR scope NOT IN ('year', 'all')
  UNION ALL
  SELECT k.seq, an.es, an.c FROM an JOIN k ON k.merchant = an.merchant AND k.person = an.person
  WHERE an.scope = 'all'
  UNION ALL
  SELECT k.seq, an.es, an.c FROM an JOIN k ON k.merchant = an.merchant AND k.person = an.person
    AND year(k.txn_date) = an.y WHERE an.scope = 'year'),
w AS (SELECT seq, arg_max(c, es) AS c FROM cov GROUP BY seq)
SELECT k.seq, coalesce(w.c, k.category) AS category, w.c IS NOT NULL OR k.v AS verified
FROM k LEFT JOIN w USING (seq)
"""

LEARN_RULES_SQL = "WITH " + _KEYED_CTE + """,
ce AS (SELECT seq AS es, txn_id, trim(category) AS c FROM edits
       WHERE action = 'confirm' AND category IS NOT NULL AND trim(category) <> ''
         AND trim(category) <> 'Uncategorized'),
le AS (SELECT k.merchant, arg_max(ce.c, ce.es) AS lc, min(ce.es) AS fs FROM ce JOIN k USING (txn_id) GROUP BY 1),
ex AS (SELECT merchant, min(rule_order) AS ro, arg_max({'v': category}, rule_order).v AS rc
       FROM merchant_rules WHERE merchant IS NOT NULL GROUP BY merchant),
mx AS (SELECT coalesce(max(ro), 0) AS m FROM ex)
SELECT ex.merchant, ex.ro AS rule_order, coalesce(le.lc, ex.rc) AS category FROM ex LEFT JOIN le USING (merchant)
UNION ALL
SELECT le.merchant, (SELECT m FROM mx) + row_number() OVER (ORDER BY le.fs, le.merchant), le.lc
FROM le WHERE le.merchant NOT IN (SELECT merchant FROM ex)
"""

_CATEGORIZED_CTE = f"""
cz AS (SELECT seq, txn_id, category, {_merchant_sql('description')} AS merchant FROM ledger
       WHERE category IS NOT NULL AND category <> 'Uncategorized'),
cnt AS (SELECT merchant, category, count(*) AS rows FROM cz GROUP BY ALL),
bad AS (SELECT merchant FROM cnt GROUP BY merchant HAVING count(*) >= 2
        AND merchant NOT IN (SELECT upper(trim(merchant)) FROM multi_category_merchants))
"""

CATEGORY_CONFLICTS_SQL = "WITH " + _CATEGORIZED_CTE + """
SELECT merchant, category, rows FROM cnt WHERE merchant IN (SELECT merchant FROM bad)
"""

CONFLICT_SAMPLES_SQL = "WITH " + _CATEGORIZED_CTE + """,
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY merchant ORDER BY seq) AS INTEGER) AS rank
      FROM cz WHERE merchant IN (SELECT merchant FROM bad))
SELECT merchant, rank, seq, txn_id, category FROM r WHERE rank <= 8
"""

CONFLICT_RESOLVE_SQL = "WITH " + _CATEGORIZED_CTE + f""",
t AS (SELECT merchant, arg_min(category, (-rows, category)) AS target FROM cnt
      WHERE merchant IN (SELECT merchant FROM bad) GROUP BY merchant),
k AS (SELECT seq, category, {_merchant_sql('description')} AS merchant FROM ledger)
SELECT seq, CASE WHEN t.target IS NOT NULL AND category IS DISTINCT FROM 'Uncategorized' THEN t.target
                 ELSE category END AS category
FROM k LEFT JOIN t USING (merchant)
"""

_DUP_CTE = """
d AS (SELECT * FROM ledger WHERE person IS NOT NULL AND txn_date IS NOT NULL AND description IS NOT NULL
      AND amount <> 0),
g AS (SELECT person, txn_date, amount, description, count(*) AS group_size,
             arg_min(seq, (category IS NULL OR category = 'Uncategorized', seq)) AS keep_seq
      FROM d GROUP BY ALL HAVING count(DISTINCT txn_id) >= 2),
dc AS (SELECT d.seq, d.txn_id, d.person, d.txn_date, d.amount, d.description, d.seq = g.keep_seq AS keep,
              g.group_size FROM d JOIN g USING (person, txn_date, amount, description))
"""

DUPLICATE_CANDIDATES_SQL = "WITH " + _DUP_CTE + "SELECT * FROM dc"

DUPLICATE_REMOVE_SQL = "WITH " + _DUP_CTE + """
SELECT seq, txn_id FROM ledger WHERE txn_id NOT IN (SELECT trim(txn_id) FROM dc WHERE NOT keep)
"""

LEDGER_UPSERT_SQL = """
SELECT txn_id, seq, txn_date, amount, category, person, account FROM ledger
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY seq DESC) = 1
"""

LEDGER_APPEND_NEW_SQL = """
SELECT txn_id, person, seq, count(*) OVER (PARTITION BY txn_id, person) AS rows_in_group FROM ledger
QUALIFY row_number() OVER (PARTITION BY txn_id, person ORDER BY seq) = 1
"""


_CUR_CTE = """
, cur AS (SELECT r.* FROM r JOIN cm ON r.person = cm.person AND r.month = cm.month AND cm.rank = 1)
"""

ALERT_CASH_CUSHION_SQL = FLOWS_CTE + """
, t AS (
  SELECT person,
    coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Income'), 0) AS inc,
    coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Expense'), 0) AS exp,
    coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Savings'), 0) AS sav
  FROM r GROUP BY person),
m AS (SELECT person, abs(sum(amount)) AS spent FROM r WHERE flow = 'Expense' GROUP BY person, month),
a AS (SELECT person, avg(CAST(spent AS DOUBLE)) AS avg_expense FROM m GROUP BY person)
SELECT t.person, CAST(greatest(1000, inc - exp - sav) AS DECIMAL(28,2)) AS cash, a.avg_expense, 'high' AS severity
FROM t JOIN a USING (person)
WHERE a.avg_expense > 0 AND greatest(1000, inc - exp - sav) < 1.5 * a.avg_expense
"""

ALERT_SAVINGS_TARGET_SQL = FLOWS_CTE + _CUR_CTE + """
, t AS (
  SELECT person, month,
    coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Income'), 0) AS inc,
    coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Savings'), 0) AS sav
  FROM cur GROUP BY person, month)
SELECT person, month, CAST(sav AS DOUBLE) / CAST(inc AS DOUBLE) * 100 AS rate,
  CASE WHEN sav * 100 >= inc * 20 THEN 'low' ELSE 'medium' END AS severity,
  CASE WHEN sav * 100 >= inc * 20 THEN NULL ELSE (0.2 * CAST(inc AS DOUBLE) - CAST(sav AS DOUBLE)) / 4.33 END
    AS weekly_top_up
FROM t WHERE inc > 0
"""

ALERT_BUDGET_SQL = FLOWS_CTE + _CUR_CTE + """
, s AS (SELECT person, category, abs(sum(amount)) AS spent FROM cur WHERE flow = 'Expense' GROUP BY ALL),
b AS (SELECT category, cap FROM caps WHERE kind = 'budget' AND cap > 0)
SELECT person, category, CAST(spent AS DECIMAL(28,2)) AS spent, CAST(cap AS DECIMAL(18,2)) AS cap,
  CAST(floor(CAST(spent AS DECIMAL(38,10)) * 100 / cap) AS INTEGER) AS percent,
  CASE WHEN spent >= cap THEN 'high' ELSE 'medium' END AS severity
FROM s JOIN b USING (category) WHERE spent * 100 >= cap * 85
"""

ALERT_SAVINGS_ROUTING_SQL = FLOWS_CTE + _CUR_CTE + """
, t AS (SELECT person, sum(abs(amount)) AS total FROM cur
        WHERE flow = 'Income' AND contains(lower(description), 'zelle') GROUP BY person)
SELECT person, CAST(total AS DECIMAL(28,2)) AS total, CAST(round_even(total / 2, 2) AS DECIMAL(28,2)) AS suggested,
  'medium' AS severity FROM t
"""

ALERT_SPENDING_SPIKE_SQL = FLOWS_CTE + """
, m AS (
  SELECT r.person, r.category, cm.rank, abs(sum(r.amount)) AS spent
  FROM r JOIN cm ON r.person = cm.person AND r.month = cm.month AND cm.rank <= 4
  WHERE r.flow = 'Expense' AND r.category IS NOT NULL GROUP BY ALL),
a AS (
  SELECT person, category, max(spent) FILTER (WHERE rank = 1) AS cur,
    avg(CAST(spent AS DOUBLE)) FILTER (WHERE rank > 1) AS baseline
  FROM m GROUP BY person, category)
SELECT person, category, CAST(cur AS DOUBLE) AS spent, baseline, CAST(cur AS DOUBLE) - baseline AS excess,
  CASE WHEN CAST(cur AS DOUBLE) - baseline > 100 THEN 'high' ELSE 'medium' END AS severity
FROM a WHERE cur IS NOT NULL AND baseline > 40 AND CAST(cur AS DOUBLE) > 1.15 * baseline
"""

ALERT_CATEGORY_THRESHOLDS_SQL = FLOWS_CTE + _CUR_CTE + """
, t AS (
  SELECT person,
    coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Expense' AND category = 'Dining'), 0) AS dining,
    coalesce(sum(abs(amount)) FILTER (WHERE category = 'Uncategorized'), 0) AS leak
  FROM cur GROUP BY person)
SELECT person, 'dining' AS kind, CAST(dining AS DECIMAL(28,2)) AS total, 'medium' AS severity FROM t WHERE dining > 250
UNION ALL
SELECT person, 'leak', CAST(leak AS DECIMAL(28,2)), 'medium' FROM t WHERE leak > 100
"""

_STATUS = "CASE WHEN {s} >= 75 THEN 'good' WHEN {s} >= 45 THEN 'warn' ELSE 'bad' END"

HEALTH_SAVINGS_RATE_SQL = FLOWS_CTE + """
, p AS (SELECT DISTINCT person FROM r),
t AS (
  SELECT r.person,
    coalesce(sum(abs(r.amount)) FILTER (WHERE r.flow = 'Income'), 0) AS inc,
    coalesce(sum(abs(r.amount)) FILTER (WHERE r.flow = 'Savings'), 0) AS sav
  FROM r JOIN cm ON r.person = cm.person AND r.month = cm.month AND cm.rank <= 3 GROUP BY r.person),
x AS (
  SELECT p.person, CASE WHEN coalesce(inc, 0) > 0 THEN CAST(sav AS DOUBLE) / CAST(inc AS DOUBLE) * 100 ELSE 0.0 END AS rate,
    CASE WHEN coalesce(inc, 0) > 0 THEN least(greatest(CAST(sav AS DOUBLE) / CAST(inc AS DOUBLE) * 100 / 20 * 100, 0), 100)
         ELSE 40.0 END AS score
  FROM p LEFT JOIN t USING (person))
SELECT person, rate, score, """ + _STATUS.format(s="score") + """ AS status FROM x
"""

HEALTH_SPENDING_STABILITY_SQL = FLOWS_CTE + """
, p AS (SELECT DISTINCT person FROM r),
m AS (
  SELECT r.person, r.month, CAST(sum(abs(r.amount)) AS DOUBLE) AS spent
  FROM r JOIN cm ON r.person = cm.person AND r.month = cm.month AND cm.rank <= 6
  WHERE r.flow = 'Expense' GROUP BY ALL),
s AS (SELECT person, count(*) AS n, avg(spent) AS mean, stddev_pop(spent) AS sd FROM m GROUP BY person),
x AS (
  SELECT p.person,
    CASE WHEN coalesce(n, 0) >= 2 AND mean > 0 THEN sd / mean ELSE 0.0 END AS cv,
    CASE WHEN coalesce(n, 0) >= 2 AND mean > 0 THEN least(greatest(100 * (1 - (sd / mean - 0.15) / 0.60), 0), 100)
         ELSE 70.0 END AS score
  FROM p LEFT JOIN s USING (person))
SELECT person, cv, score, """ + _STATUS.format(s="score") + """ AS status FROM x
"""

HEALTH_BUDGET_ADHERENCE_SQL = FLOWS_CTE + """
, p AS (SELECT DISTINCT person FROM r),
b AS (SELECT category, cap FROM caps WHERE kind = 'budget' AND cap > 0),
s AS (
  SELECT r.person, r.category, sum(abs(r.amount)) AS spent
  FROM r JOIN cm ON r.person = cm.person AND r.month = cm.month AND cm.rank = 1
  WHERE r.flow = 'Expense' GROUP BY ALL),
g AS (
  SELECT p.person, CAST(coalesce(s.spent, 0) AS DOUBLE) / CAST(b.cap AS DOUBLE) AS ratio
  FROM p CROSS JOIN b LEFT JOIN s ON s.person = p.person AND s.category = b.category),
a AS (SELECT person, avg(least(greatest(100 - 100 * greatest(0, ratio - 1), 0), 100)) AS score,
             count(*) FILTER (WHERE ratio > 1) AS breached FROM g GROUP BY person),
x AS (SELECT p.person, coalesce(a.score, 70.0) AS score, CAST(coalesce(a.breached, 0) AS INTEGER) AS breached
      FROM p LEFT JOIN a USING (person))
SELECT person, score, breached, """ + _STATUS.format(s="score") + """ AS status FROM x
"""

HEALTH_CASH_CUSHION_SQL = FLOWS_CTE + """
, p AS (SELECT DISTINCT person FROM r),
t AS (
  SELECT person,
    coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Income'), 0)
    - coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Expense'), 0)
    - coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Savings'), 0) AS net
  FROM r GROUP BY person),
m AS (
  SELECT r.person, r.month, CAST(sum(abs(r.amount)) AS DOUBLE) AS spent
  FROM r JOIN cm ON r.person = cm.person AND r.month = cm.month AND cm.rank <= 6
  WHERE r.flow = 'Expense' GROUP BY ALL),
a AS (SELECT person, avg(spent) AS av FROM m GROUP BY person),
x AS (SELECT p.person, greatest(0.0, CAST(t.net AS DOUBLE)) AS cash, coalesce(a.av, 0.0) AS av
      FROM p JOIN t USING (person) LEFT JOIN a USING (person))
SELECT person,
  CASE WHEN av > 0 THEN cash / av ELSE 0.0 END AS runway,
  CASE WHEN av > 0 THEN least(greatest(cash / av / 6 * 100, 0), 100) ELSE 60.0 END AS score,
  CASE WHEN av > 0 THEN round_even(av * 6, 2) ELSE 0.0 END AS target,
  CASE WHEN av > 0 THEN greatest(0.0, round_even(av * 6, 2) - cash) ELSE 0.0 END AS gap,
  """ + _STATUS.format(s="CASE WHEN av > 0 THEN least(greatest(cash / av / 6 * 100, 0), 100) ELSE 60.0 END") + """ AS status
FROM x
"""

MONTH_OVER_MONTH_SQL = FLOWS_CTE + """
, el AS (SELECT person FROM cm GROUP BY person HAVING max(rank) >= 2),
ms AS (
  SELECT cm.person, cm.month, cm.rank,
    coalesce(sum(abs(r.amount)) FILTER (WHERE r.flow = 'Expense'), 0) AS e,
    coalesce(sum(abs(r.amount)) FILTER (WHERE r.flow = 'Income'), 0) AS i,
    coalesce(sum(abs(r.amount)) FILTER (WHERE r.flow = 'Savings'), 0) AS s
  FROM cm JOIN el USING (person) LEFT JOIN r ON r.person = cm.person AND r.month = cm.month
  WHERE cm.rank <= 5 GROUP BY cm.person, cm.month, cm.rank),
p AS (
  SELECT person, max(month) FILTER (WHERE rank = 1) AS cur_month,
    max(e) FILTER (WHERE rank = 1) AS ce, max(e) FILTER (WHERE rank = 2) AS pe,
    max(i) FILTER (WHERE rank = 1) AS ci, max(i) FILTER (WHERE rank = 2) AS pi,
    max(s) FILTER (WHERE rank = 1) AS cs, max(s) FILTER (WHERE rank = 2) AS ps,
    count(*) FILTER (WHERE rank BETWEEN 3 AND 5) AS nb,
    sum(e) FILTER (WHERE rank BETWEEN 3 AND 5) AS be, sum(i) FILTER (WHERE rank BETWEEN 3 AND 5) AS bi
  FROM ms GROUP BY person),
q AS (
  SELECT *, ci - ce AS cn, pi - pe AS pn,
    CASE WHEN ci > 0 THEN round_even(CAST(cs AS DECIMAL(38,10)) * 100 / ci, 1) ELSE 0 END AS csr,
    CASE WHEN pi > 0 THEN round_even(CAST(ps AS DECIMAL(38,10)) * 100 / pi, 1) ELSE 0 END AS psr
  FROM p)
SELECT person, 'expenses' AS metric, cur_month, CAST(ce AS DOUBLE) AS current, CAST(pe AS DOUBLE) AS previous,
  CAST(CASE WHEN pe <> 0 THEN round_even(CAST(ce - pe AS DECIMAL(38,10)) * 100 / pe, 1) END AS DOUBLE) AS change,
  CAST(CASE WHEN nb > 0 AND be <> 0 THEN round_even(CAST(ce * nb - be AS DECIMAL(38,10)) * 100 / be, 1) END AS DOUBLE) AS vs_avg,
  CASE WHEN ce < pe THEN 'good' WHEN ce > pe THEN 'bad' ELSE 'neutral' END AS tone FROM q
UNION ALL
SELECT person, 'income', cur_month, CAST(ci AS DOUBLE), CAST(pi AS DOUBLE),
  CAST(CASE WHEN pi <> 0 THEN round_even(CAST(ci - pi AS DECIMAL(38,10)) * 100 / pi, 1) END AS DOUBLE),
  CAST(CASE WHEN nb > 0 AND bi <> 0 THEN round_even(CAST(ci * nb - bi AS DECIMAL(38,10)) * 100 / bi, 1) END AS DOUBLE),
  CASE WHEN ci > pi THEN 'good' WHEN ci < pi THEN 'bad' ELSE 'neutral' END FROM q
UNION ALL
SELECT person, 'net', cur_month, CAST(cn AS DOUBLE), CAST(pn AS DOUBLE),
  CAST(CASE WHEN pn <> 0 THEN round_even(CAST(cn - pn AS DECIMAL(38,10)) * 100 / pn, 1) END AS DOUBLE), NULL,
  CASE WHEN cn > pn THEN 'good' WHEN cn < pn THEN 'bad' ELSE 'neutral' END FROM q
UNION ALL
SELECT person, 'savings_rate', cur_month, CAST(csr AS DOUBLE), CAST(psr AS DOUBLE), CAST(round_even(csr - psr, 1) AS DOUBLE),
  NULL, CASE WHEN csr > psr THEN 'good' WHEN csr < psr THEN 'bad' ELSE 'neutral' END FROM q
"""


def _any(col: str, words) -> str:
    return "(" + " OR ".join(f"contains({col}, {_q(w)})" for w in words) + ")"


def _recurring_cte() -> str:
    from ledgerspark.operators import recurring as rc
    d = "coalesce(lower(fr.d), 'nan')"
    return FLOWS_CTE + f"""
, base AS (
  SELECT seq, txn_id, txn_date, description, amount, category, person, account, merchant, amount < 0 AS is_outflow
  FROM fl WHERE txn_date IS NOT NULL AND person IS NOT NULL),
ser AS (
  SELECT merchant, person, is_outflow, count(*) AS rows, avg(amount) AS mean_amount, min(txn_date) AS first_date,
    max(txn_date) AS last_date, count(DISTINCT txn_date) AS nd,
    arg_min(struct_pack(c := category, d := description), (txn_date, seq)) AS first_row
  FROM base GROUP BY ALL HAVING count(*) >= 2),
ser2 AS (SELECT *, first_row.c AS c, first_row.d AS d,
         CASE WHEN nd > 1 THEN (last_date - first_date) / (nd - 1) ELSE 0.0 END AS mean_gap FROM ser),
fr AS (
  SELECT ser2.*, coalesce(cf.i, false) AS ci, coalesce(cf.s, false) AS cs, coalesce(cf.t, false) AS ct
  FROM ser2 LEFT JOIN cf ON cf.category = ser2.c),
ft AS (
  SELECT fr.*, CASE
    WHEN NOT is_outflow THEN CASE WHEN ci OR {_any(d, rc.INCOME_WORDS)} THEN 'Income Inflow' ELSE 'Other Inflow' END
    WHEN cs OR {_any(d, rc.SAVINGS_WORDS)} THEN 'Savings Transfer'
    WHEN ct OR {_any(d, rc.REPAYMENT_WORDS)} THEN 'Debt / CC Repayment'
    WHEN coalesce(c IN ({", ".join(_q(x) for x in rc.DEBT_CATEGORIES)}), false) OR {_any(d, rc.DEBT_WORDS)}
      THEN 'Debt / CC Repayment'
    ELSE 'Expense (Subscription)' END AS flow_type
  FROM fr),
amt AS (
  SELECT b.merchant, b.person, b.is_outflow, abs(b.amount) AS a, count(*) AS cnt,
    min((b.txn_date, b.seq)) AS first_seen
  FROM base b JOIN ft USING (merchant, person, is_outflow)
  WHERE ft.flow_type = 'Expense (Subscription)' GROUP BY ALL),
md AS (
  SELECT merchant, person, is_outflow, arg_max(a, (cnt, -epoch(first_seen[1]), -first_seen[2])) AS mode_amount,
    max(cnt) AS mode_count FROM amt GROUP BY ALL),
sf AS (
  SELECT ft.merchant, ft.person, ft.is_outflow, md.mode_amount, md.mode_count,
    CASE WHEN coalesce(ft.c IN ({", ".join(_q(x) for x in rc.DISCRETIONARY_CATEGORIES)}), false)
              AND NOT ({_any("coalesce(lower(ft.d), 'nan')", rc.SUBSCRIPTION_WORDS)}
                       OR {_any("lower(ft.merchant)", rc.SUBSCRIPTION_WORDS)}) THEN false
         ELSE (md.mode_count >= 3 AND md.mode_count / ft.rows >= 0.5) OR (md.mode_count >= 2 AND md.mode_count / ft.rows >= 0.75)
              OR ft.merchant IN ({", ".join(_q(x) for x in rc.KNOWN_SERVICES)}) END AS is_subscription
  FROM ft JOIN md USING (merchant, person, is_outflow)),
kept AS (
  SELECT ft.*, sf.mode_amount,
    CASE WHEN ft.flow_type = 'Expense (Subscription)' THEN CAST(sf.mode_amount AS DOUBLE)
         ELSE abs(CAST(ft.mean_amount AS DOUBLE)) END AS amt0
  FROM ft LEFT JOIN sf USING (merchant, person, is_outflow)
  WHERE ft.flow_type <> 'Expense (Subscription)' OR sf.is_subscription),
cad AS (
  SELECT kept.*, CASE
    WHEN mean_gap BETWEEN 5 AND 10 THEN 'Weekly' WHEN mean_gap BETWEEN 11 AND 18 THEN 'Bi-weekly'
    WHEN mean_gap BETWEEN 25 AND 35 THEN 'Monthly' WHEN mean_gap BETWEEN 80 AND 100 THEN 'Quarterly'
    WHEN mean_gap BETWEEN 340 AND 385 THEN 'Annually' WHEN rows >= 3 THEN 'Recurring' END AS frequency
  FROM kept),
cad2 AS (
  SELECT *, round_even(amt0, 2) AS amount, round_even(CASE frequency WHEN 'Weekly' THEN amt0 * 4.33
    WHEN 'Bi-weekly' THEN amt0 * 2.16 WHEN 'Quarterly' THEN amt0 / 3.0 WHEN 'Annually' THEN amt0 / 12.0
    ELSE amt0 END, 2) AS monthly_burden
  FROM cad WHERE frequency IS NOT NULL),
lt AS (SELECT max(txn_date) AS latest FROM ledger)
"""


RECURRING_SERIES_SQL = _recurring_cte() + """
SELECT merchant, person, is_outflow, rows, CAST(mean_amount AS DOUBLE) AS mean_amount, first_date, last_date,
  CAST(mean_gap AS DOUBLE) AS mean_gap FROM ser2
"""

RECURRING_FLOW_TYPES_SQL = _recurring_cte() + "SELECT merchant, person, is_outflow, flow_type FROM ft"

SUBSCRIPTION_FILTER_SQL = _recurring_cte() + """
SELECT merchant, person, CAST(mode_amount AS DECIMAL(18,2)) AS mode_amount, mode_count, is_subscription FROM sf
"""

RECURRING_CADENCE_SQL = _recurring_cte() + """
SELECT merchant, person, is_outflow, frequency, amount, monthly_burden FROM cad2
"""

RECURRING_STATUS_SQL = _recurring_cte() + """
SELECT merchant, person, is_outflow,
  (lt.latest - last_date) <= greatest(45.0, 1.5 * mean_gap) AS is_active,
  CASE WHEN mean_gap > 0 THEN last_date + CAST(round_even(mean_gap, 0) AS INTEGER) END AS next_due,
  round_even(CAST(mean_gap AS DOUBLE), 1) AS interval_days
FROM cad2, lt
"""


_FEED_CTE = """
pg AS (SELECT * FROM feed_pages QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at) = 1),
acc AS (
  SELECT item_id, a.account_id AS account_id,
    arg_min(coalesce(nullif(a.official_name, ''), nullif(a.name, ''), 'Account')
            || CASE WHEN nullif(a.mask, '') IS NOT NULL THEN ' ••' || a.mask ELSE '' END, pos) AS label
  FROM (SELECT item_id, unnest(accounts) AS a, generate_subscripts(accounts, 1) AS pos FROM feed_connections)
  GROUP BY ALL),
ent AS (
  SELECT page_id, item_id, fetched_at, 'added' AS kind, CAST(generate_subscripts(added, 1) - 1 AS INTEGER) AS pos,
         unnest(added) AS t FROM pg
  UNION ALL
  SELECT page_id, item_id, fetched_at, 'modified', CAST(generate_subscripts(modified, 1) - 1 AS INTEGER),
         unnest(modified) FROM pg),
f2l AS (
  SELECT e.page_id, e.kind, e.pos, e.t.transaction_id AS txn_id, coalesce(e.t.authorized_date, e.t.date) AS txn_date,
    coalesce(nullif(e.t.merchant_name, ''), nullif(e.t.name, ''), 'Transaction') AS description,
    CAST(round_even(-e.t.amount, 2) AS DECIMAL(18,2)) AS amount, c.person,
    coalesce(acc.label, nullif(c.institution_name, ''), 'Bank') AS account, 'Uncategorized' AS category,
    e.fetched_at
  FROM ent e JOIN feed_connections c USING (item_id)
  LEFT JOIN acc ON acc.item_id = e.item_id AND acc.account_id = e.t.account_id)
"""

FEED_TO_LEDGER_SQL = "WITH " + _FEED_CTE + """
SELECT page_id, kind, pos, txn_id, txn_date, description, amount, person, account, category FROM f2l
"""

FEED_SYNC_SUMMARY_SQL = "WITH " + _FEED_CTE + """
, cnt AS (SELECT item_id, sum(len(added)) AS a, sum(len(modified)) AS m, sum(len(removed)) AS r FROM pg GROUP BY item_id)
SELECT c.item_id, c.institution_name AS institution, c.person,
  CAST(coalesce(a, 0) AS BIGINT) AS added, CAST(coalesce(m, 0) AS BIGINT) AS modified,
  CAST(coalesce(r, 0) AS BIGINT) AS removed
FROM feed_connections c LEFT JOIN cnt USING (item_id)
"""

FEED_APPLY_CHANGES_SQL = "WITH " + _FEED_CTE + """
, ch AS (
  SELECT txn_id, txn_date, description, amount, category, person, account,
    (1, epoch_us(fetched_at), page_id, CASE WHEN kind = 'added' THEN 0 ELSE 1 END, pos) AS o
  FROM f2l WHERE txn_date >= DATE '2024-01-01'
  UNION ALL
  SELECT txn_id, txn_date, description, amount, category, person, account, (0, seq, 0, 0, 0) FROM ledger),
w AS (SELECT txn_id, arg_max(struct_pack(txn_date, description, amount, category, person, account), o) AS r
      FROM ch GROUP BY txn_id),
rm AS (SELECT DISTINCT unnest(removed) AS txn_id FROM pg)
SELECT txn_id, r.txn_date, r.description, r.amount, r.category, r.person, r.account FROM w
WHERE txn_id NOT IN (SELECT txn_id FROM rm)
"""


_ITEMS_CTE = """
, items AS (
  SELECT merchant, person, flow_type, monthly_burden,
    (lt.latest - last_date) <= greatest(45.0, 1.5 * mean_gap) AS is_active
  FROM cad2, lt)
"""

RECURRING_TOTALS_SQL = _recurring_cte() + _ITEMS_CTE + """
, t AS (
  SELECT person, count(*) FILTER (WHERE is_active) AS active_count,
    coalesce(sum(round_even(monthly_burden, 2)) FILTER (WHERE is_active AND flow_type = 'Income Inflow'), 0) AS inc,
    coalesce(sum(round_even(monthly_burden, 2)) FILTER (WHERE is_active AND flow_type = 'Expense (Subscription)'), 0) AS sub,
    coalesce(sum(round_even(monthly_burden, 2)) FILTER (WHERE is_active AND flow_type = 'Savings Transfer'), 0) AS sav,
    coalesce(sum(round_even(monthly_burden, 2)) FILTER (WHERE is_active AND flow_type = 'Debt / CC Repayment'), 0) AS debt,
    coalesce(sum(round_even(monthly_burden, 2)) FILTER (WHERE is_active AND flow_type = 'Other Inflow'), 0) AS oth
  FROM items GROUP BY person)
SELECT person, active_count, round_even(inc, 2) AS income, round_even(sub, 2) AS subscriptions,
  round_even(sav, 2) AS savings, round_even(debt, 2) AS debt, round_even(oth, 2) AS other,
  round_even(inc, 2) AS monthly_in, round_even(sub + sav, 2) AS monthly_out
FROM t
"""

ALERT_SUBSCRIPTIONS_SQL = _recurring_cte() + _ITEMS_CTE + """
, s AS (SELECT * FROM items WHERE is_active AND flow_type = 'Expense (Subscription)'),
a AS (SELECT person, sum(monthly_burden) AS burden, count(*) AS count,
             list(merchant ORDER BY monthly_burden DESC, merchant)[1:2] AS top FROM s GROUP BY person)
SELECT person, burden, count, burden * 12 AS yearly, top,
  CASE WHEN burden > 150 THEN 'high' ELSE 'medium' END AS severity
FROM a WHERE burden > 75
"""

_SUB_LOAD_CTE = """
, p AS (SELECT DISTINCT person FROM r),
ri AS (
  SELECT r.person, coalesce(sum(abs(r.amount)) FILTER (WHERE r.flow = 'Income'), 0) AS inc
  FROM r JOIN cm ON r.person = cm.person AND r.month = cm.month AND cm.rank <= 3 GROUP BY r.person),
nr AS (SELECT person, count(*) AS n FROM cm WHERE rank <= 3 GROUP BY person),
b AS (SELECT person, sum(monthly_burden) AS burden FROM items
      WHERE is_active AND flow_type = 'Expense (Subscription)' GROUP BY person),
sl AS (
  SELECT p.person, coalesce(b.burden, 0.0) AS burden,
    CASE WHEN coalesce(ri.inc, 0) > 0 THEN coalesce(b.burden, 0.0) / (CAST(ri.inc AS DOUBLE) / greatest(nr.n, 1)) END
      AS ratio
  FROM p LEFT JOIN ri USING (person) LEFT JOIN nr USING (person) LEFT JOIN b USING (person)),
sl2 AS (SELECT *, CASE WHEN ratio IS NOT NULL THEN least(greatest(100 * (1 - (ratio - 0.05) / 0.20), 0), 100)
                       ELSE 70.0 END AS score FROM sl)
"""

HEALTH_SUBSCRIPTION_LOAD_SQL = _recurring_cte() + _ITEMS_CTE + _SUB_LOAD_CTE + """
SELECT person, burden, ratio, score, """ + _STATUS.format(s="score") + """ AS status FROM sl2
"""


HEALTH_SCORE_SQL = f"""
WITH s AS (
  SELECT a.person, round_even(a.score, 0) AS sr, round_even(b.score, 0) AS cc, round_even(c.score, 0) AS ba,
    round_even(d.score, 0) AS sl, round_even(e.score, 0) AS ss
  FROM ({HEALTH_SAVINGS_RATE_SQL}) a JOIN ({HEALTH_CASH_CUSHION_SQL}) b USING (person)
  JOIN ({HEALTH_BUDGET_ADHERENCE_SQL}) c USING (person) JOIN ({HEALTH_SUBSCRIPTION_LOAD_SQL}) d USING (person)
  JOIN ({HEALTH_SPENDING_STABILITY_SQL}) e USING (person)),
t AS (SELECT *, CAST(round_even((30 * sr + 20 * cc + 20 * ba + 15 * sl + 15 * ss) / 100, 0) AS INTEGER) AS score,
             least(sr, cc, ba, sl, ss) AS lo FROM s)
SELECT person, score,
  CASE WHEN score >= 90 THEN 'A' WHEN score >= 80 THEN 'B' WHEN score >= 70 THEN 'C' WHEN score >= 60 THEN 'D'
       ELSE 'F' END AS grade,
  CASE WHEN score >= 90 THEN 'Excellent' WHEN score >= 80 THEN 'Strong' WHEN score >= 70 THEN 'Fair'
       WHEN score >= 60 THEN 'Needs Work' ELSE 'At Risk' END AS label,
  CASE WHEN sr = lo THEN 'savings_rate' WHEN cc = lo THEN 'cash_cushion' WHEN ba = lo THEN 'budget_adherence'
       WHEN sl = lo THEN 'subscription_load' ELSE 'spending_stability' END AS weakest
FROM t
"""

SAVINGS_ADVICE_SQL = f"""
WITH persons AS (SELECT DISTINCT person FROM ledger WHERE txn_date IS NOT NULL AND person IS NOT NULL),
u AS (
  SELECT person, 1 AS o, CAST(NULL AS VARCHAR) AS subject, 'cushion' AS type, severity
  FROM ({ALERT_CASH_CUSHION_SQL})
  UNION ALL SELECT person, 2, NULL, 'target_savings', severity FROM ({ALERT_SAVINGS_TARGET_SQL})
  UNION ALL SELECT person, 3, category, 'budget_breach', severity FROM ({ALERT_BUDGET_SQL})
  UNION ALL SELECT person, 4, NULL, 'savings_routing', severity FROM ({ALERT_SAVINGS_ROUTING_SQL})
  UNION ALL SELECT person, 5, category, 'spike', severity FROM ({ALERT_SPENDING_SPIKE_SQL})
  UNION ALL SELECT person, 6, NULL, 'subscription', severity FROM ({ALERT_SUBSCRIPTIONS_SQL})
  UNION ALL SELECT person, CASE WHEN kind = 'dining' THEN 7 ELSE 8 END, NULL, kind, severity
  FROM ({ALERT_CATEGORY_THRESHOLDS_SQL})),
uf AS (SELECT * FROM u WHERE person IN (SELECT person FROM persons))
SELECT person, CAST(row_number() OVER (PARTITION BY person ORDER BY o, subject NULLS FIRST) AS INTEGER) AS position,
  type, severity, subject FROM uf
UNION ALL
SELECT person, 1, 'info', 'low', NULL FROM persons WHERE person NOT IN (SELECT person FROM uf)
"""

TAXONOMY_MIGRATE_SQL = """
WITH old AS (SELECT DISTINCT trim(category) AS c FROM taxonomy
             WHERE category IS NOT NULL AND trim(category) <> '' AND trim(category) <> 'Uncategorized'),
new AS (SELECT DISTINCT CASE WHEN c = 'Dining' THEN 'Eating Out' ELSE c END AS c FROM old),
rem AS (SELECT c FROM old EXCEPT SELECT c FROM new),
addn AS (SELECT c FROM new EXCEPT SELECT c FROM old),
m AS (SELECT rem.c AS old_c, CASE WHEN (SELECT count(*) FROM rem) = 1 AND (SELECT count(*) FROM addn) = 1
                                  THEN (SELECT min(c) FROM addn) ELSE 'Uncategorized' END AS new_c FROM rem)
SELECT l.seq, coalesce(m.new_c, l.category) AS category FROM ledger l LEFT JOIN m ON l.category = m.old_c
"""


_HISTORY_CTE = """
, hb AS (SELECT b.* FROM base b JOIN cad2 USING (merchant, person, is_outflow)),
ch AS (
  SELECT merchant, person, is_outflow,
    list(struct_pack(id := txn_id, date := txn_date, amount := amount, category := category)
         ORDER BY txn_date DESC, seq DESC) AS charges,
    arg_max(struct_pack(a := account), (txn_date, seq)).a AS card
  FROM hb GROUP BY ALL),
dm AS (SELECT merchant, person, is_outflow, dayofmonth(txn_date) AS dom, count(*) AS n, max((txn_date, seq)) AS seen
       FROM hb GROUP BY ALL),
dd AS (SELECT merchant, person, is_outflow, CAST(arg_max(dom, (n, seen)) AS INTEGER) AS day_of_month FROM dm GROUP BY ALL)
"""

RECURRING_HISTORY_SQL = _recurring_cte() + _HISTORY_CTE + """
SELECT merchant, person, is_outflow, charges, day_of_month, card FROM ch JOIN dd USING (merchant, person, is_outflow)
"""

RECURRING_ITEMS_SQL = _recurring_cte() + _HISTORY_CTE + f"""
, st AS (
  SELECT cad2.*, (lt.latest - last_date) <= greatest(45.0, 1.5 * mean_gap) AS is_active,
    CASE WHEN mean_gap > 0 THEN last_date + CAST(round_even(mean_gap, 0) AS INTEGER) END AS next_due
  FROM cad2, lt)
SELECT merchant, person, flow_type, rows AS count, frequency, amount AS avg_amount, monthly_burden, last_date,
  next_due, round_even(CAST(mean_gap AS DOUBLE), 1) AS interval_days, is_active,
  coalesce(is_active AND next_due < DATE '{AS_OF}', false) AS is_overdue, card, day_of_month, charges
FROM st JOIN ch USING (merchant, person, is_outflow) JOIN dd USING (merchant, person, is_outflow)
"""


_DISMISSED_LIST = """
coalesce(list_filter(p, lambda x, i: list_position(p, x) = i), [])
"""

LEDGER_SCAN_SQL = """
WITH d AS (
  SELECT *, list_filter(list_transform(string_split(dismissed, ','), lambda x: trim(x)),
                        lambda x: x <> '' AND x <> 'nan') AS p
  FROM ledger)
SELECT seq, txn_id, txn_date, description, amount, category, person, account,
  """ + _DISMISSED_LIST + """ AS dismissed,
  coalesce(lower(trim(verified)) IN ('true', '1', '1.0', 'yes'), false) AS verified, confidence
FROM d
"""

DISMISS_SUGGESTION_SQL = """
WITH d AS (
  SELECT seq, txn_id, list_filter(list_transform(string_split(dismissed, ','), lambda x: trim(x)),
                                  lambda x: x <> '' AND x <> 'nan') AS p0
  FROM ledger),
e AS (SELECT txn_id, list(trim(category) ORDER BY seq) AS added FROM edits
      WHERE action = 'dismiss' AND category IS NOT NULL AND trim(category) <> '' GROUP BY txn_id),
j AS (SELECT d.seq, list_concat(coalesce(p0, []), coalesce(e.added, [])) AS p FROM d LEFT JOIN e USING (txn_id))
SELECT seq, """ + _DISMISSED_LIST + """ AS dismissed FROM j
"""


_SCAN_CTE = r"""
sc AS (
  SELECT file_id, path, regexp_extract(path, '^users/([^/]+)/raw/([^/]+)/([^/]+)$', 1) AS person,
    regexp_extract(path, '^users/([^/]+)/raw/([^/]+)/([^/]+)$', 2) AS folder,
    regexp_extract(path, '^users/([^/]+)/raw/([^/]+)/([^/]+)$', 3) AS name
  FROM statement_files WHERE regexp_matches(path, '^users/([^/]+)/raw/([^/]+)/([^/]+)$')),
el AS (
  SELECT *, regexp_replace(regexp_replace(name, '\.[^.]*$', ''), '[_-]', ' ', 'g') AS stem FROM sc
  WHERE folder IN ('banking', 'bank', 'credit_cards', 'credit_card') AND lower(name) LIKE '%.csv')
"""

STATEMENT_SCAN_SQL = "WITH " + _SCAN_CTE + r"""
SELECT file_id, person, folder,
  array_to_string(list_transform(regexp_extract_all(stem, '(\p{L}+|[^\p{L}]+)'),
    lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS account,
  folder IN ('credit_cards', 'credit_card') AS is_card
FROM el
"""

INGEST_GUARD_SQL = "WITH " + _SCAN_CTE + """
SELECT file_id, person FROM el WHERE person IN (SELECT person FROM feed_connections)
"""


def _hits(col: str) -> str:
    return " + ".join(f"CAST(contains(lower({col}), '{w}') AS INTEGER)"
                      for w in ["date", "amount", "description", "debit", "credit", "note"])


STATEMENT_LAYOUTS_SQL = "WITH " + _SCAN_CTE + f""",
ln AS (
  SELECT f.file_id, string_split(regexp_replace(f.content, '^' || chr(65279), ''), chr(10)) AS lines
  FROM statement_files f JOIN el USING (file_id)),
hd AS (
  SELECT file_id, lines,
    coalesce(list_position(list_transform(lines[1:30], lambda l: ({_hits('l')}) >= 2), true) - 1, 0) AS header_line
  FROM ln),
hx AS (
  SELECT file_id, header_line,
    regexp_replace(regexp_replace(lines[header_line + 1], chr(13) || '$', ''), '[\\s,]+$', '') AS h
  FROM hd),
fx AS (
  SELECT file_id, header_line,
    list_transform(regexp_extract_all(h, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: lower(trim(CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                                THEN replace(f[2:-2], '""', '"') ELSE f END))) AS found
  FROM hx),
p1 AS (
  SELECT *, list_position(found, 'date') - 1 AS d1, list_position(found, 'description') - 1 AS s1,
    list_position(found, 'amount') - 1 AS a1, list_position(found, 'debit') - 1 AS debit_col,
    list_position(found, 'credit') - 1 AS credit_col
  FROM fx),
p2 AS (
  SELECT *, coalesce(d1, list_filter(range(len(found)), lambda i: found[i + 1] IN
      ('trans date', 'transaction date', 'posting date', 'datetime', 'trans. date')
      AND NOT list_contains(list_filter([d1, s1, a1, debit_col, credit_col], lambda x: x IS NOT NULL), i))[1])
    AS date_col
  FROM p1),
p3 AS (
  SELECT *, coalesce(s1, list_filter(range(len(found)), lambda i: found[i + 1] IN
      ('payee', 'note', 'name', 'merchant', 'details')
      AND NOT list_contains(list_filter([date_col, s1, a1, debit_col, credit_col], lambda x: x IS NOT NULL), i))[1])
    AS description_col
  FROM p2),
p4 AS (
  SELECT *, coalesce(a1, list_filter(range(len(found)), lambda i: found[i + 1] IN ('amount (total)')
      AND NOT list_contains(list_filter([date_col, description_col, a1, debit_col, credit_col],
                                        lambda x: x IS NOT NULL), i))[1]) AS amount_col
  FROM p3)
SELECT file_id, CAST(header_line AS INTEGER) AS header_line, CAST(date_col AS INTEGER) AS date_col,
  CAST(description_col AS INTEGER) AS description_col, CAST(amount_col AS INTEGER) AS amount_col,
  CAST(debit_col AS INTEGER) AS debit_col, CAST(credit_col AS INTEGER) AS credit_col
FROM p4
"""


STATEMENT_REJECTS_SQL = STATEMENT_LAYOUTS_SQL[:STATEMENT_LAYOUTS_SQL.rindex("SELECT file_id, CAST(header_line")] + """
SELECT p4.file_id, el.path, p4.found FROM p4 JOIN el USING (file_id)
WHERE date_col IS NULL OR description_col IS NULL
   OR (amount_col IS NULL AND (debit_col IS NULL OR credit_col IS NULL))
"""


def _money(expr: str) -> str:
    t = f"trim(replace(replace({expr}, '$', ''), ',', ''))"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
            f"THEN CAST({t} AS DECIMAL(38,10)) END")


def _statement_date(expr: str) -> str:
    t = f"trim({expr})"
    return f"""coalesce(
      CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}')
           THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_matches({t}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}(\\D|$)')
           THEN CAST(try_strptime(regexp_extract({t}, '^(\\d{{1,2}}/\\d{{1,2}}/\\d{{4}})', 1), '%m/%d/%Y') AS DATE) END,
      CASE WHEN regexp_matches({t}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}(\\D|$)')
           THEN CAST(try_strptime(regexp_extract({t}, '^(\\d{{1,2}}/\\d{{1,2}}/\\d{{2}})', 1), '%m/%d/%y') AS DATE) END)"""


STATEMENT_ROWS_SQL = STATEMENT_LAYOUTS_SQL[:STATEMENT_LAYOUTS_SQL.rindex("SELECT file_id, CAST(header_line")] + f""",
ok AS (
  SELECT p4.*, el.path, el.person,
    array_to_string(list_transform(regexp_extract_all(el.stem, '(\\p{{L}}+|[^\\p{{L}}]+)'),
      lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS account
  FROM p4 JOIN el USING (file_id)
  WHERE date_col IS NOT NULL AND description_col IS NOT NULL
    AND (amount_col IS NOT NULL OR (debit_col IS NOT NULL AND credit_col IS NOT NULL))),
lines AS (
  SELECT ok.*, unnest(ln.lines) AS raw, generate_subscripts(ln.lines, 1) - 1 AS line
  FROM ok JOIN ln USING (file_id)),
cl AS (
  SELECT *, regexp_replace(regexp_replace(raw, chr(13) || '$', ''), '[\\s,]+$', '') AS text FROM lines
  WHERE line > header_line),
fl AS (
  SELECT *, list_transform(regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"' THEN replace(f[2:-2], '""', '"')
                     ELSE f END) AS f
  FROM cl WHERE text <> ''),
vals AS (
  SELECT *, f[date_col + 1] AS dtext, nullif(f[description_col + 1], '') AS description,
    CASE WHEN amount_col IS NOT NULL THEN {_money('f[amount_col + 1]')}
         ELSE coalesce({_money('f[credit_col + 1]')}, 0) - coalesce({_money('f[debit_col + 1]')}, 0) END AS a0,
    contains(lower(path), 'credit_cards') AS neg
  FROM fl),
sg AS (
  SELECT *, CASE WHEN neg THEN -a0 ELSE a0 END AS amt, {_statement_date('dtext')} AS txn_date
  FROM vals WHERE dtext IS NOT NULL AND trim(dtext) <> '' AND a0 IS NOT NULL),
hs AS (
  SELECT *, md5(coalesce(strftime(txn_date, '%Y-%m-%d'), 'NaN') || '_' || coalesce(description, 'nan') || '_' ||
                CASE WHEN neg AND amt = 0 THEN '-0.0' ELSE CAST(CAST(amt AS DOUBLE) AS VARCHAR) END) AS txn_id
  FROM sg)
SELECT file_id, CAST(line AS INTEGER) AS line, txn_id, txn_date, description, CAST(amt AS DECIMAL(18,2)) AS amount,
  person, account
FROM hs QUALIFY row_number() OVER (PARTITION BY file_id, txn_id ORDER BY line) = 1
"""


_ROWS_BODY = STATEMENT_ROWS_SQL[:STATEMENT_ROWS_SQL.rindex("SELECT file_id, CAST(line AS INTEGER)")]

STATEMENT_UPLOAD_INGEST_SQL = _ROWS_BODY + f""",
new0 AS (
  SELECT * FROM hs QUALIFY row_number() OVER (PARTITION BY file_id, txn_id ORDER BY line) = 1),
eff AS (
  SELECT merchant, arg_max({{'v': category}}, rule_order).v AS rc
  FROM merchant_rules WHERE merchant IS NOT NULL GROUP BY merchant),
new1 AS (
  SELECT n.txn_id, n.txn_date, n.description,
    CAST(CASE WHEN regexp_extract(n.path, '^users/([^/]+)/raw/([^/]+)/', 2) IN ('credit_cards', 'credit_card')
              THEN -abs(n.amt) ELSE n.amt END AS DECIMAL(18,2)) AS amount,
    CASE WHEN eff.rc IS NULL OR trim(eff.rc) = '' THEN 'Uncategorized' ELSE eff.rc END AS category,
    n.person, n.account, false AS verified, (1, n.file_id, n.line) AS o
  FROM new0 n LEFT JOIN eff ON eff.merchant = {_merchant_sql('n.description')}
  WHERE n.person NOT IN (SELECT person FROM feed_connections)),
allr AS (
  SELECT txn_id, txn_date, description, amount, category, person, account,
    {_VERIFIED} AS verified, (0, seq, 0) AS o FROM ledger
  UNION ALL SELECT * FROM new1),
m AS (
  SELECT txn_id, arg_max(struct_pack(txn_date, description, amount, category, person, account, verified), o) AS r
  FROM allr GROUP BY txn_id),
mm AS (SELECT txn_id, r.* FROM m),
sr AS (
  SELECT *, trim(keyword) AS kw FROM smart_rules
  WHERE keyword IS NOT NULL AND trim(keyword) <> '' AND category IS NOT NULL AND trim(category) <> ''),
p AS (
  SELECT mm.txn_id, sr.rule_order, sr.category AS rc
  FROM mm JOIN sr ON mm.description IS NOT NULL AND contains(lower(mm.description), lower(sr.kw))
  WHERE (CASE WHEN sr.amount_op = 'positive' THEN mm.amount > 0
              WHEN sr.amount_op = 'negative' THEN mm.amount < 0
              WHEN sr.amount_op = 'gte' THEN abs(mm.amount) >= coalesce(sr.amount_value, 0)
              WHEN sr.amount_op = 'lte' THEN abs(mm.amount) <= coalesce(sr.amount_value, 0)
              ELSE true END)
    AND (sr.date_start IS NULL AND sr.date_end IS NULL OR (mm.txn_date IS NOT NULL
         AND (sr.date_start IS NULL OR mm.txn_date >= sr.date_start)
         AND (sr.date_end IS NULL OR mm.txn_date <= sr.date_end)))
    AND (sr.person IS NULL OR sr.person = '' OR sr.person = 'All Users' OR mm.person = sr.person)),
w AS (SELECT txn_id, arg_max(rc, rule_order) AS rc FROM p GROUP BY txn_id)
SELECT mm.txn_id, mm.txn_date, mm.description, mm.amount, coalesce(w.rc, mm.category) AS category, mm.person,
  mm.account, mm.verified
FROM mm LEFT JOIN w USING (txn_id)
"""


STATEMENT_STREAM_INGEST_SQL = (
    STATEMENT_UPLOAD_INGEST_SQL
    .replace("new0 AS (\n  SELECT * FROM hs QUALIFY",
             "new0 AS (\n  SELECT hs.*, sf.received_at FROM hs JOIN statement_files sf USING (file_id) QUALIFY")
    .replace("(1, n.file_id, n.line) AS o", "(1, epoch_us(n.received_at), n.file_id, n.line) AS o")
    .replace("(0, seq, 0) AS o FROM ledger", "(0, seq, 0, 0) AS o FROM ledger"))


_PG_DEF = "pg AS (SELECT * FROM feed_pages QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at) = 1),"

FEED_STREAM_SYNC_SQL = FEED_APPLY_CHANGES_SQL.replace("WITH ", "WITH RECURSIVE ", 1).replace(_PG_DEF, """
pg0 AS (SELECT * FROM feed_pages QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at) = 1),
conn AS (SELECT item_id, cursor AS saved FROM feed_connections),
walk(page_id, item_id, next_cursor) AS (
  SELECT p.page_id, p.item_id, p.next_cursor FROM pg0 p JOIN conn c ON p.item_id = c.item_id
  WHERE c.saved <> '' AND p.cursor = c.saved
  UNION
  SELECT p.page_id, p.item_id, p.next_cursor FROM walk w JOIN pg0 p ON p.item_id = w.item_id
  AND p.cursor = w.next_cursor),
newp AS (
  SELECT page_id FROM walk
  UNION SELECT p.page_id FROM pg0 p JOIN conn c ON p.item_id = c.item_id WHERE c.saved = ''),
pg AS (SELECT * FROM pg0 WHERE page_id IN (SELECT page_id FROM newp)),""")


LEDGER_EXPORT_SQL = """
WITH d AS (
  SELECT *, list_filter(list_transform(string_split(dismissed, ','), lambda x: trim(x)),
                        lambda x: x <> '' AND x <> 'nan') AS p
  FROM ledger)
SELECT CAST(seq AS VARCHAR) AS seq, coalesce(txn_id, '') AS txn_id, coalesce(strftime(txn_date, '%Y-%m-%d'), '') AS date,
  coalesce(description, '') AS description, coalesce(CAST(amount AS VARCHAR), '') AS amount,
  coalesce(category, '') AS category, coalesce(person, '') AS person, coalesce(account, '') AS account,
  array_to_string(""" + _DISMISSED_LIST + """, ',') AS dismissed,
  CASE WHEN coalesce(lower(trim(verified)) IN ('true', '1', '1.0', 'yes'), false) THEN 'true' ELSE 'false' END
    AS verified
FROM d
"""

# Months of the preset periods on 2025-12-15 and the default month range.
PERIOD_DASHBOARDS_SQL = FLOWS_CTE + """,
pers(period, a, b) AS (VALUES ('all_time', '0000-00', '9999-99'), ('last_month', '2025-11', '2025-11'),
  ('last_3_months', '2025-10', '2025-12'), ('last_6_months', '2025-07', '2025-12'), ('ytd', '2025-01', '2025-12'),
  ('custom', '2024-01', '2024-06')),
who AS (SELECT person AS reader, * FROM fl WHERE txn_date IS NOT NULL AND person <> 'All Users'
  UNION ALL SELECT 'All Users', * FROM fl WHERE txn_date IS NOT NULL),
x AS (SELECT reader, period, flow, month, category, account, merchant, abs(amount) AS v
  FROM who JOIN pers ON month BETWEEN a AND b),
fs AS (SELECT reader, period, f.flow, sum(CASE WHEN x.flow = f.flow THEN v ELSE 0 END) AS total FROM x,
  (VALUES ('Income'), ('Expense'), ('Savings'), ('Transfer')) f(flow) GROUP BY ALL),
m AS (SELECT reader, period, flow, merchant, sum(v) AS total FROM x WHERE flow IN ('Income', 'Expense')
  GROUP BY reader, period, flow, merchant
  QUALIFY row_number() OVER (PARTITION BY reader, period, flow ORDER BY sum(v) DESC, merchant) <= 5),
o AS (SELECT reader, period, 'flow' AS section, flow, flow AS name, total FROM fs
UNION ALL SELECT reader, period, 'month', flow, month, sum(v) FROM x WHERE flow <> 'Transfer' GROUP BY ALL
UNION ALL SELECT reader, period, 'category', flow, category, sum(v) FROM x
  WHERE flow <> 'Transfer' AND category IS NOT NULL GROUP BY ALL
UNION ALL SELECT reader, period, 'account', flow, account, sum(v) FROM x
  WHERE flow = 'Expense' AND account IS NOT NULL GROUP BY ALL
UNION ALL SELECT reader, period, 'merchant', flow, merchant, total FROM m)
SELECT reader AS person, period, section, flow, name, CAST(total AS DECIMAL(28,2)) AS total FROM o
"""

RULE_BOOK_SQL = "WITH " + _KEYED_CTE + """,
e AS (SELECT seq AS es, txn_id, trim(category) AS c FROM edits WHERE trim(category) <> ''
  AND ((action = 'confirm' AND trim(category) <> 'Uncategorized') OR (action = 'recategorize' AND lower(scope) = 'all'))),
f AS (SELECT txn_id, merchant FROM k QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY seq) = 1),
d AS (SELECT merchant, arg_max(c, es) AS c, min(es) AS fs FROM e JOIN f USING (txn_id) WHERE merchant <> '' GROUP BY 1),
ex AS (SELECT merchant, min(rule_order) AS ro, arg_max({'v': category}, rule_order).v AS rc
       FROM merchant_rules WHERE merchant IS NOT NULL GROUP BY merchant),
b AS (SELECT ex.merchant, ex.ro, coalesce(d.c, ex.rc) AS category FROM ex LEFT JOIN d USING (merchant)
  UNION ALL SELECT merchant, (SELECT coalesce(max(rule_order), 0) FROM merchant_rules) + row_number() OVER (ORDER BY fs), c
  FROM d WHERE merchant NOT IN (SELECT merchant FROM ex)),
n AS (SELECT merchant, count(*) AS rows, count(*) FILTER (category = 'Uncategorized') AS open FROM k GROUP BY 1)
SELECT merchant, ro AS rule_order, category, coalesce(rows, 0) AS rows, coalesce(open, 0) AS uncategorized
FROM b LEFT JOIN n USING (merchant) WHERE trim(merchant) <> '' AND trim(category) <> ''
"""

CASH_FORECAST_SQL = _recurring_cte() + """
, cash AS (SELECT * FROM (""" + FLOWS_CTE + """
  SELECT person, greatest(1000, coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Income'), 0)
    - coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Expense'), 0)
    - coalesce(sum(abs(amount)) FILTER (WHERE flow = 'Savings'), 0)) AS cash
  FROM r GROUP BY person)),
act AS (
  SELECT cad2.*, CAST(round_even(mean_gap, 0) AS INTEGER) AS g FROM cad2, lt
  WHERE mean_gap > 0 AND (lt.latest - last_date) <= greatest(45.0, 1.5 * mean_gap)),
days AS (SELECT CAST(d AS DATE) AS due_date FROM range(DATE '2026-01-15', DATE '2026-04-16', INTERVAL 1 DAY) t(d)),
due AS (
  SELECT person, merchant, flow_type, due_date, CASE WHEN is_outflow THEN -amt0 ELSE amt0 END AS amount
  FROM act JOIN days ON due_date > last_date AND (due_date - last_date) % g = 0)
SELECT person, merchant, flow_type, due_date, amount, CAST(cash AS DOUBLE) + coalesce(
  sum(amount) FILTER (WHERE flow_type IN ('Income Inflow', 'Expense (Subscription)', 'Savings Transfer'))
    OVER (PARTITION BY person ORDER BY due_date), 0) AS balance
FROM due JOIN cash USING (person)
"""

BUDGET_WATCH_SQL = FLOWS_CTE + """,
w AS (SELECT r.person, r.month, r.category, r.seq, r.txn_date, cap, -sum(coalesce(r.amount, 0)) OVER (
    PARTITION BY r.person, r.month, r.category ORDER BY r.seq) AS spent
  FROM r JOIN (SELECT category, min(cap) AS cap FROM caps WHERE kind = 'budget' AND cap > 0 GROUP BY 1) USING (category)
  WHERE flow = 'Expense')
SELECT person, month, category, level, seq, txn_date, spent
FROM w, (VALUES (85), (100)) v(level) WHERE spent * 100 >= cap * level
QUALIFY row_number() OVER (PARTITION BY person, month, category, level ORDER BY seq) = 1
"""


def load_all() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every job that has one."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str) and not name.startswith("_"):
            out[name[: -len("_SQL")].lower()] = value
    return out
