"""Reference SQL for the audit jobs, written independently of the Spark plans.

Each constant is one DuckDB query over the raw tables registered as views named
``stock_export``, ``group_sheet`` and ``min_stock``; the tests compare every job with its
statement. The audit date is the day after the export's latest stamp.
"""

from __future__ import annotations

_EXPORT_COLUMNS = ("matcode, matname, inventoryid, location_code, lotno, catno, receive_date, "
                   "expire_date, suppcode, status, breakcase, exported_at, comments")


def _parse(column: str) -> str:
    # One strptime per accepted layout, each guarded by a full-match pattern.
    forms = [
        (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
        (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
        (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "%Y-%m-%dT%H:%M:%S"),
        (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
        (r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}", "%m/%d/%Y %H:%M"),
        (r"\d{2}-[A-Za-z]{3}-\d{4}", "%d-%b-%Y"),
    ]
    cases = ",\n        ".join(
        f"CASE WHEN regexp_full_match({column}, '{pattern}') "
        f"THEN try_strptime({column}, '{fmt}') END" for pattern, fmt in forms)
    return f"coalesce(\n        {cases})"


# Shared steps: the audit date, non-blank export rows, the units table, membership pairs and
# threshold rows.
BASE_CTES = f"""
params AS (SELECT CAST(max(exported_at) AS DATE) + 1 AS as_of,
                  CAST(CAST(max(exported_at) AS DATE) + 1 AS TIMESTAMP) AS as_of_ts
           FROM stock_export),
export_rows AS (
    SELECT {_EXPORT_COLUMNS} FROM stock_export
    WHERE NOT (matcode IS NULL AND matname IS NULL AND inventoryid IS NULL
               AND location_code IS NULL AND lotno IS NULL AND catno IS NULL
               AND receive_date IS NULL AND expire_date IS NULL AND suppcode IS NULL
               AND status IS NULL AND breakcase IS NULL AND exported_at IS NULL
               AND comments IS NULL)),
flagged AS (
    SELECT matcode AS material_code, lower(matname) AS material_name,
           inventoryid AS inventory_id, location_code AS location, lotno AS lot_number,
           catno AS catalogue_number, {_parse('receive_date')} AS received_at,
           {_parse('expire_date')} AS expires_at, suppcode AS supplier_code, status,
           CASE WHEN breakcase = 'Y' THEN 'Yes' WHEN breakcase = 'N' THEN 'No'
                ELSE breakcase END AS acceptance_tested,
           exported_at, comments
    FROM export_rows),
flagged_units AS (
    SELECT f.*, CASE WHEN f.expires_at < p.as_of_ts THEN 'Yes' ELSE 'No' END AS expired
    FROM flagged f CROSS JOIN params p),
counts AS (
    SELECT material_name, count(*) AS unit_count FROM flagged_units
    WHERE material_name IS NOT NULL GROUP BY material_name),
units AS (
    SELECT u.material_code, u.material_name, u.inventory_id, u.location, u.lot_number,
           u.catalogue_number, u.received_at, u.expires_at, u.supplier_code, u.status,
           u.acceptance_tested, u.exported_at, u.comments, u.expired,
           c.unit_count AS current_quantity
    FROM flagged_units u LEFT JOIN counts c ON u.material_name = c.material_name),
membership AS (
    SELECT DISTINCT group_name, lower(cell) AS material_name
    FROM (UNPIVOT group_sheet ON COLUMNS(*) INTO NAME group_name VALUE cell)
    WHERE cell IS NOT NULL AND cell <> ''),
thresholds AS (
    SELECT lower(material_name) AS material_name,
           CASE WHEN isnan(min_stock) THEN NULL ELSE min_stock END AS min_stock,
           reorder_qty, notes
    FROM min_stock),
stock_count AS (
    SELECT c.material_name, c.unit_count, t.min_stock, t.reorder_qty, t.notes,
           coalesce(c.unit_count <= t.min_stock, false) AS order_now
    FROM counts c JOIN thresholds t ON c.material_name = t.material_name),
detail AS (
    SELECT m.group_name, u.* FROM units u JOIN membership m ON u.material_name = m.material_name),
detail_ranked AS (
    SELECT d.*, row_number() OVER (
        PARTITION BY group_name
        ORDER BY location ASC NULLS LAST, material_name ASC NULLS LAST,
                 status DESC NULLS LAST, acceptance_tested DESC NULLS LAST,
                 inventory_id ASC NULLS LAST, material_code ASC NULLS LAST,
                 lot_number ASC NULLS LAST, catalogue_number ASC NULLS LAST,
                 received_at ASC NULLS LAST, expires_at ASC NULLS LAST,
                 supplier_code ASC NULLS LAST, exported_at ASC NULLS LAST,
                 comments ASC NULLS LAST, expired ASC NULLS LAST,
                 current_quantity ASC NULLS LAST) AS position
    FROM detail d),
breakdown_rows AS (
    SELECT group_name, 'expired' AS measure, expired AS category FROM detail
    UNION ALL SELECT group_name, 'acceptance', acceptance_tested FROM detail
    UNION ALL SELECT group_name, 'status', status FROM detail
    UNION ALL SELECT group_name, 'acceptance_released', acceptance_tested FROM detail
              WHERE status = 'Released'),
breakdowns AS (
    SELECT group_name, measure, category, count(*) AS unit_count,
           sum(count(*)) OVER (PARTITION BY group_name, measure) AS total,
           count(*) OVER (PARTITION BY group_name, measure) AS categories
    FROM breakdown_rows WHERE category IS NOT NULL
    GROUP BY group_name, measure, category),
stocked_keys AS (SELECT DISTINCT material_name FROM flagged_units),
grouped_keys AS (SELECT DISTINCT material_name FROM membership),
missing AS (
    SELECT s.material_name, 'ungrouped' AS issue FROM stocked_keys s
    WHERE NOT EXISTS (SELECT 1 FROM grouped_keys g WHERE g.material_name = s.material_name)
    UNION ALL
    SELECT g.material_name, 'unstocked' FROM grouped_keys g
    WHERE NOT EXISTS (SELECT 1 FROM stocked_keys s WHERE s.material_name = g.material_name)),
all_groups AS (SELECT column_name AS group_name FROM (DESCRIBE group_sheet))
"""

_UNIT_COLUMNS = ("material_code, material_name, inventory_id, location, lot_number, "
                 "catalogue_number, received_at, expires_at, supplier_code, status, "
                 "acceptance_tested, exported_at, comments, expired, current_quantity")


def _with(body: str) -> str:
    return f"WITH {BASE_CTES}\n{body}"


STOCK_EXPORT_INGEST_SQL = _with("SELECT * FROM units")

GROUP_SHEET_INGEST_SQL = _with("SELECT group_name, material_name FROM membership")

MIN_STOCK_INGEST_SQL = _with("SELECT material_name, min_stock, reorder_qty, notes FROM thresholds")

MATERIAL_COUNTS_SQL = _with("""
SELECT material_name, unit_count,
       row_number() OVER (ORDER BY unit_count DESC, material_name ASC) AS position
FROM counts""")

STOCK_COUNT_SQL = _with("SELECT * FROM stock_count")

LOW_STOCK_SQL = _with("SELECT * FROM stock_count WHERE order_now")

REORDER_RUN_SQL = _with("SELECT *, order_now AS low FROM stock_count")

GROUP_DETAIL_SQL = _with("SELECT * FROM detail_ranked")

GROUP_EXPIRED_SQL = _with("SELECT * FROM detail_ranked WHERE expired = 'Yes'")

GROUP_UNTESTED_SQL = _with("SELECT * FROM detail_ranked WHERE acceptance_tested = 'No'")

RELEASED_UNTESTED_UNITS_SQL = _with(
    "SELECT * FROM detail_ranked WHERE acceptance_tested = 'No' AND status = 'Released'")

GROUP_SUMMARY_SQL = _with("""
SELECT m.group_name, c.material_name, c.unit_count,
       row_number() OVER (PARTITION BY m.group_name
                          ORDER BY c.unit_count DESC, c.material_name ASC) AS position
FROM counts c JOIN membership m ON c.material_name = m.material_name""")

GROUP_LOW_STOCK_SQL = _with("""
SELECT m.group_name, s.material_name, s.unit_count, s.min_stock, s.reorder_qty, s.notes,
       s.order_now
FROM stock_count s JOIN membership m ON s.material_name = m.material_name
WHERE s.order_now""")

GROUP_BREAKDOWNS_SQL = _with("""
SELECT group_name, measure, category, unit_count, CAST(total AS BIGINT) AS total,
       unit_count / total AS share, categories > 1 AS chartable
FROM breakdowns""")

UNCHARTABLE_BREAKDOWNS_SQL = _with("""
SELECT g.group_name, ms.measure, CAST(count(b.category) AS BIGINT) AS categories
FROM all_groups g
CROSS JOIN (VALUES ('expired'), ('acceptance'), ('status'), ('acceptance_released')) ms(measure)
LEFT JOIN breakdowns b ON b.group_name = g.group_name AND b.measure = ms.measure
GROUP BY g.group_name, ms.measure
HAVING count(b.category) < 2""")

MISSING_INVENTORY_SQL = _with("SELECT material_name, issue FROM missing")

RECONCILIATION_RUN_SQL = MISSING_INVENTORY_SQL

RECONCILIATION_STATUS_SQL = _with("""
SELECT count(*) FILTER (WHERE issue = 'ungrouped') + count(*) FILTER (WHERE issue = 'unstocked') = 0 AS all_accounted,
       count(*) FILTER (WHERE issue = 'ungrouped') AS ungrouped_count,
       count(*) FILTER (WHERE issue = 'unstocked') AS unstocked_count
FROM missing""")

SITE_EXPIRED_UNITS_SQL = _with("SELECT * FROM units WHERE expired = 'Yes'")

NAMELESS_UNITS_SQL = _with("SELECT * FROM units WHERE material_name IS NULL")

FUTURE_RECEIPTS_SQL = _with("""
SELECT u.* FROM units u CROSS JOIN params p
WHERE u.received_at >= p.as_of_ts + INTERVAL 1 DAY""")

EXPIRING_SOON_SQL = _with(f"""
SELECT {', '.join('u.' + c for c in _UNIT_COLUMNS.split(', '))},
       CAST(CAST(u.expires_at AS DATE) - p.as_of AS BIGINT) AS days_left
FROM units u CROSS JOIN params p
WHERE u.expires_at >= p.as_of_ts AND u.expires_at < p.as_of_ts + INTERVAL 30 DAY""")

MATERIAL_AUDIT_SUMMARY_SQL = _with("""
SELECT u.material_name, count(*) AS units, count(*) FILTER (WHERE expired = 'Yes') AS expired_units,
       count(*) FILTER (WHERE acceptance_tested = 'No') AS untested_units,
       count(*) FILTER (WHERE status = 'Released') AS released_units,
       coalesce(any_value(g.group_count), 0) AS group_count
FROM units u
LEFT JOIN (SELECT material_name, count(*) AS group_count FROM membership
           GROUP BY material_name) g ON u.material_name = g.material_name
WHERE u.material_name IS NOT NULL
GROUP BY u.material_name""")

LOCATION_MATERIAL_COUNTS_SQL = _with("""
SELECT location, material_name, count(*) AS unit_count FROM units
WHERE material_name IS NOT NULL GROUP BY location, material_name""")

SUPPLIER_EXPIRY_COUNTS_SQL = _with("""
SELECT supplier_code, count(*) AS units, count(*) FILTER (WHERE expired = 'Yes') AS expired_units,
       count(*) FILTER (WHERE expired = 'Yes') / count(*) AS expired_share
FROM units GROUP BY supplier_code""")

LOT_EXPIRY_COUNTS_SQL = _with("""
SELECT material_name, lot_number, count(*) AS units, count(*) FILTER (WHERE expired = 'Yes') AS expired_units
FROM units WHERE material_name IS NOT NULL GROUP BY material_name, lot_number""")

STOCK_OUTS_SQL = _with("""
SELECT t.* FROM thresholds t
WHERE NOT EXISTS (SELECT 1 FROM stock_export s WHERE lower(s.matname) = t.material_name)""")

GROUP_COVERAGE_SQL = _with("""
SELECT g.group_name,
       (SELECT count(*) FROM membership m WHERE m.group_name = g.group_name) AS members,
       (SELECT count(*) FROM membership m WHERE m.group_name = g.group_name
          AND EXISTS (SELECT 1 FROM counts c WHERE c.material_name = m.material_name))
         AS stocked_members,
       (SELECT count(*) FROM detail d WHERE d.group_name = g.group_name) AS units,
       (SELECT count(*) FROM detail d WHERE d.group_name = g.group_name
          AND d.expired = 'Yes') AS expired_units
FROM all_groups g""")

PURCHASE_LIST_BY_SUPPLIER_SQL = _with("""
SELECT l.material_name, s.supplier_code, s.units_from_supplier, l.unit_count, l.min_stock,
       l.reorder_qty
FROM (SELECT * FROM stock_count WHERE order_now) l
LEFT JOIN (SELECT material_name, supplier_code, count(*) AS units_from_supplier
           FROM units WHERE supplier_code IS NOT NULL AND material_name IS NOT NULL
           GROUP BY material_name, supplier_code) s
  ON s.material_name = l.material_name""")

MATERIAL_CODE_CONFLICTS_SQL = """
SELECT lower(matname) AS material_name, count(DISTINCT matcode) AS codes, count(*) AS units
FROM stock_export WHERE matname IS NOT NULL AND matcode IS NOT NULL
GROUP BY lower(matname) HAVING count(DISTINCT matcode) > 1"""

UNTESTED_BACKLOG_AGE_SQL = _with("""
SELECT d.group_name, count(*) AS waiting, count(*) FILTER (WHERE d.received_at IS NULL) AS no_receipt,
       count(*) FILTER (WHERE d.received_at < p.as_of_ts - INTERVAL 30 DAY) AS over_30_days,
       count(*) FILTER (WHERE d.received_at < p.as_of_ts - INTERVAL 90 DAY) AS over_90_days
FROM detail d CROSS JOIN params p
WHERE d.acceptance_tested = 'No'
GROUP BY d.group_name""")

LOCATION_SPELLING_CONFLICTS_SQL = """
WITH spellings AS (
    SELECT location_code AS location,
           lower(regexp_replace(location_code, '^\\s+|\\s+$', '', 'g')) AS normalised,
           count(*) AS units
    FROM stock_export WHERE location_code IS NOT NULL GROUP BY location_code)
SELECT location, normalised, units FROM spellings
WHERE normalised IN (SELECT normalised FROM spellings GROUP BY normalised HAVING count(*) > 1)"""

_ORDERS = """
SELECT q.material_name, o.supplier_code, q.quantity, o.unit_cost, q.quantity * o.unit_cost AS line_cost
FROM (SELECT material_name, max(reorder_qty) AS quantity FROM stock_count WHERE order_now
      GROUP BY material_name) q
LEFT JOIN (SELECT lower(material_name) AS material_name, supplier_code, unit_cost,
                  row_number() OVER (PARTITION BY lower(material_name)
                                     ORDER BY preference NULLS LAST, unit_cost, supplier_code) AS choice
           FROM supplier_offers WHERE unit_cost IS NOT NULL AND NOT isnan(unit_cost)) o
ON o.material_name = q.material_name AND o.choice = 1"""

PURCHASE_ORDER_RUN_SQL = _with(_ORDERS)

GROUP_REORDER_VALUE_SQL = _with(f"""
SELECT m.group_name, count(*) AS materials, sum(coalesce(o.quantity, 0))::BIGINT AS units_to_order,
       sum(coalesce(o.line_cost, 0)) AS order_value,
       count(*) FILTER (WHERE o.line_cost IS NULL) AS unpriced_materials
FROM membership m JOIN ({_ORDERS}) o ON m.material_name = o.material_name
GROUP BY m.group_name""")

# Tries each material's days after an expiry, and the audit date, one by one.
EXPIRY_SHORTAGE_FORECAST_SQL = _with("""
, days AS (
    SELECT DISTINCT material_name, greatest(expires_at::DATE + 1, as_of) AS day FROM flagged_units, params
    WHERE expires_at IS NOT NULL
    UNION SELECT material_name, as_of FROM counts, params),
unexpired AS (
    SELECT d.material_name, d.day, count(u.material_name) AS units
    FROM days d LEFT JOIN flagged_units u
    ON u.material_name = d.material_name AND (u.expires_at IS NULL OR u.expires_at >= d.day)
    GROUP BY d.material_name, d.day)
SELECT s.material_name, s.unit_count, s.min_stock, now.units AS unexpired_units,
       (SELECT min(e.day) FROM unexpired e
        WHERE e.material_name = s.material_name AND e.units <= s.min_stock) AS shortage_date
FROM stock_count s JOIN params p ON true
JOIN unexpired now ON now.material_name = s.material_name AND now.day = p.as_of""")

GROUP_DISPOSAL_SUMMARY_SQL = _with("""
SELECT group_name, material_name, count(*) FILTER (WHERE expired = 'Yes') AS expired_units,
       count(*) AS unit_count, count(*) - count(*) FILTER (WHERE expired = 'Yes') AS remaining
FROM detail GROUP BY group_name, material_name HAVING count(*) FILTER (WHERE expired = 'Yes') > 0""")

DATE_VALIDATION_SQL = f"""
SELECT inventoryid AS inventory_id, 'receive_date' AS "column", receive_date AS value
FROM stock_export WHERE receive_date IS NOT NULL AND {_parse('receive_date')} IS NULL
UNION ALL
SELECT inventoryid, 'expire_date', expire_date
FROM stock_export WHERE expire_date IS NOT NULL AND {_parse('expire_date')} IS NULL"""

EXPIRY_BY_DATE_SERIES_SQL = _with("""
SELECT CAST(day AS DATE) AS as_of, d.group_name, count(*) AS units,
       count(*) FILTER (WHERE d.expires_at < day) AS expired_units
FROM detail d
CROSS JOIN (SELECT unnest(generate_series(CAST(p.as_of - INTERVAL 6 MONTH AS TIMESTAMP),
                                          CAST(p.as_of AS TIMESTAMP), INTERVAL 1 DAY)) AS day
            FROM params p) days
GROUP BY day, d.group_name""")

THRESHOLD_CONFLICTS_SQL = _with("""
SELECT material_name, count(*) AS row_count, count(DISTINCT min_stock) AS distinct_minimums,
       count(DISTINCT min_stock) > 1 OR (bool_or(min_stock IS NULL)
                                         AND bool_or(min_stock IS NOT NULL)) AS conflicting
FROM thresholds GROUP BY material_name HAVING count(*) > 1""")

DUPLICATE_UNIT_ROWS_SQL = _with(f"""
SELECT {_EXPORT_COLUMNS}, count(*) AS copies FROM export_rows
GROUP BY ALL HAVING count(*) > 1""")

DUPLICATE_INVENTORY_IDS_SQL = f"""
SELECT inventoryid AS inventory_id, sum(n) AS row_count, count(*) AS distinct_rows,
       count(*) > 1 AS conflicting
FROM (SELECT {_EXPORT_COLUMNS}, count(*) AS n FROM stock_export
      WHERE inventoryid IS NOT NULL GROUP BY ALL)
GROUP BY inventoryid HAVING sum(n) > 1"""

EXPIRY_BEFORE_RECEIPT_SQL = _with("""
SELECT inventory_id, material_name, received_at, expires_at,
       CAST(CAST(received_at AS DATE) - CAST(expires_at AS DATE) AS BIGINT) AS days_early
FROM flagged WHERE expires_at < received_at""")

UNRECOGNISED_FLAGS_SQL = _with("""
SELECT breakcase, count(*) AS unit_count FROM export_rows
WHERE breakcase IS NULL OR breakcase NOT IN ('Y', 'N') GROUP BY breakcase""")

STATUS_NEAR_MISSES_SQL = """
SELECT status, count(*) AS unit_count FROM stock_export
WHERE status <> 'Released'
  AND lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'released'
GROUP BY status"""

GROUP_OVERLAP_SQL = _with("""
SELECT a.group_name AS group_a, b.group_name AS group_b, count(*) AS shared
FROM membership a JOIN membership b
  ON a.material_name = b.material_name AND a.group_name < b.group_name
GROUP BY a.group_name, b.group_name""")

NEAR_MISS_NAMES_SQL = _with("""
, keys AS (
    SELECT material_name, bool_or(src = 1) AS in_stock, bool_or(src = 2) AS in_group,
           bool_or(src = 3) AS in_threshold
    FROM (SELECT lower(matname) AS material_name, 1 AS src FROM stock_export
          UNION ALL SELECT material_name, 2 FROM membership
          UNION ALL SELECT material_name, 3 FROM thresholds)
    WHERE material_name IS NOT NULL AND material_name <> ''
    GROUP BY material_name),
trimmed AS (
    SELECT *, regexp_replace(material_name, '^\\s+|\\s+$', '', 'g') AS trimmed FROM keys)
SELECT material_name, trimmed,
       list_filter([CASE WHEN in_stock THEN 'stock' END, CASE WHEN in_group THEN 'group' END,
                    CASE WHEN in_threshold THEN 'threshold' END], lambda x: x IS NOT NULL) AS sources
FROM trimmed
WHERE trimmed IN (SELECT trimmed FROM trimmed GROUP BY trimmed HAVING count(*) > 1)""")

STREAM_MATERIAL_COUNTS_SQL = _with("SELECT material_name, unit_count FROM counts")

STREAM_LOW_STOCK_SQL = LOW_STOCK_SQL

STREAM_EXPIRED_UNITS_SQL = _with("""
SELECT inventory_id, material_name, location, lot_number, expires_at
FROM flagged_units WHERE expired = 'Yes'""")

EXPORT_ROWS_PER_WINDOW_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, exported_at) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, exported_at) + INTERVAL 15 MINUTE AS window_end,
       count(*) AS row_count
FROM stock_export WHERE exported_at IS NOT NULL GROUP BY 1"""

_GROUP_REPORT_COUNTS = """
SELECT 'group_detail' AS report, group_name, count(*) AS row_count FROM detail GROUP BY 2
UNION ALL SELECT 'group_summary', m.group_name, count(*)
    FROM counts c JOIN membership m ON c.material_name = m.material_name GROUP BY 2
UNION ALL SELECT 'group_expired', group_name, count(*) FROM detail WHERE expired = 'Yes' GROUP BY 2
UNION ALL SELECT 'group_untested', group_name, count(*) FROM detail
    WHERE acceptance_tested = 'No' GROUP BY 2
UNION ALL SELECT 'group_low_stock', m.group_name, count(*)
    FROM stock_count s JOIN membership m ON s.material_name = m.material_name
    WHERE s.order_now GROUP BY 2
UNION ALL SELECT 'group_breakdowns', group_name, count(*) FROM breakdowns GROUP BY 2"""

GROUP_REPORTS_RUN_SQL = _with(_GROUP_REPORT_COUNTS)

AUDIT_RUN_SQL = _with(_GROUP_REPORT_COUNTS + """
UNION ALL SELECT 'missing_inventory', NULL, count(*) FROM missing
UNION ALL SELECT 'stock_count', NULL, count(*) FROM stock_count
UNION ALL SELECT 'low_stock', NULL, count(*) FROM stock_count WHERE order_now""")


STOCK_EXPORT_REPAIR_SQL = f"""
WITH trimmed AS (
    SELECT * REPLACE (
        nullif(regexp_replace(matname, '^\\s+|\\s+$', '', 'g'), '') AS matname,
        nullif(regexp_replace(location_code, '^\\s+|\\s+$', '', 'g'), '') AS location_code,
        nullif(regexp_replace(status, '^\\s+|\\s+$', '', 'g'), '') AS status,
        nullif(regexp_replace(breakcase, '^\\s+|\\s+$', '', 'g'), '') AS breakcase)
    FROM stock_export),
usable AS (
    SELECT * FROM trimmed WHERE matname IS NOT NULL
      AND (receive_date IS NULL OR {_parse('receive_date')} IS NOT NULL)
      AND (expire_date IS NULL OR {_parse('expire_date')} IS NOT NULL)),
names AS (
    SELECT lower(matname) AS folded, first(matname ORDER BY n DESC, matname) AS spelling
    FROM (SELECT matname, count(*) AS n FROM usable GROUP BY 1) GROUP BY 1),
places AS (
    SELECT lower(location_code) AS folded, first(location_code ORDER BY n DESC, location_code) AS spelling
    FROM (SELECT location_code, count(*) AS n FROM usable WHERE location_code IS NOT NULL GROUP BY 1) GROUP BY 1)
SELECT DISTINCT u.* REPLACE (
    m.spelling AS matname, p.spelling AS location_code,
    CASE WHEN lower(status) = 'released' THEN 'Released' ELSE status END AS status,
    CASE WHEN lower(breakcase) IN ('y', 'yes') THEN 'Y' WHEN lower(breakcase) IN ('n', 'no') THEN 'N'
         ELSE breakcase END AS breakcase)
FROM usable u JOIN names m ON lower(u.matname) = m.folded LEFT JOIN places p ON lower(u.location_code) = p.folded"""

REPORT_CSV_ROUND_TRIP_SQL = GROUP_DETAIL_SQL

GROUP_SHEET_HEADER_CHECK_SQL = """
WITH headers AS (SELECT column_name AS header FROM (DESCRIBE group_sheet))
SELECT header, 'blank' AS problem FROM headers WHERE trim(header) = ''
UNION ALL
SELECT header, 'case_clash' FROM headers
WHERE lower(header) IN (SELECT lower(header) FROM headers GROUP BY 1 HAVING count(*) > 1)"""


STOCK_VALUATION_RUN_SQL = _with("""
, offers AS (
    SELECT lower(material_name) AS material_name, supplier_code, unit_cost FROM supplier_offers
    WHERE unit_cost IS NOT NULL AND NOT isnan(unit_cost)),
priced AS (
    SELECT material_name, expired, coalesce(
        (SELECT min(unit_cost) FROM offers o WHERE o.material_name = u.material_name AND o.supplier_code = u.supplier_code),
        (SELECT min(unit_cost) FROM offers o WHERE o.material_name = u.material_name)) AS price
    FROM flagged_units u WHERE material_name IS NOT NULL)
SELECT material_name, count(*) AS units, count(*) FILTER (price IS NULL) AS unpriced_units,
       coalesce(fsum(price) FILTER (expired = 'No'), 0) AS usable_value,
       coalesce(fsum(price) FILTER (expired = 'Yes'), 0) AS expired_value
FROM priced GROUP BY 1""")

LOT_RECALL_RUN_SQL = _with("""
, noting AS (
    SELECT *, regexp_replace(material_name, '^\\s+|\\s+$', '', 'g') AS folded,
           coalesce(contains(lower(comments), 'lot recalled by supplier'), false) AS noted FROM flagged),
marked AS (
    SELECT *, noted OR EXISTS (SELECT 1 FROM noting o WHERE o.noted AND o.lot_number = n.lot_number
                               AND o.folded = n.folded) AS recalled FROM noting n),
remains AS (SELECT material_name, count(*) FILTER (NOT recalled) AS remaining FROM marked GROUP BY 1)
SELECT inventory_id, material_name, lot_number, location, noted,
       coalesce((SELECT list(group_name ORDER BY group_name) FROM membership m WHERE m.material_name = u.material_name), [])
           AS groups, remaining,
       EXISTS (SELECT 1 FROM thresholds t WHERE t.material_name = u.material_name AND t.min_stock >= remaining) AS low_after
FROM marked u LEFT JOIN remains USING (material_name) WHERE recalled""")

MATERIAL_IDENTITY_RUN_SQL = _with("""
, codes AS (
    SELECT DISTINCT lower(matname) AS name, [matcode] AS code FROM stock_export WHERE matcode <> '' AND matname IS NOT NULL
    UNION SELECT lower(matname), [suppcode, catno] FROM stock_export
    WHERE suppcode <> '' AND catno <> '' AND matname IS NOT NULL),
linked AS (SELECT DISTINCT a.name, b.name AS other FROM codes a JOIN codes b ON a.code = b.code AND a.name <> b.name),
reached AS (
    SELECT material_name AS name, material_name AS other FROM counts
    UNION SELECT r.name, l.other FROM reached r JOIN linked l ON r.other = l.name),
sets AS (
    SELECT name, min(other) AS material, count(*) AS names, sum(c.unit_count)::BIGINT AS material_units,
           max((SELECT max(min_stock) FROM thresholds t WHERE t.material_name = r.other)) AS minimum
    FROM reached r JOIN counts c ON c.material_name = r.other GROUP BY 1)
SELECT c.material_name, material, names, c.unit_count, material_units,
       EXISTS (SELECT 1 FROM stock_count s WHERE s.material_name = c.material_name AND s.order_now)
           AND NOT coalesce(minimum >= material_units, false) AS false_alarm
FROM counts c JOIN sets ON name = c.material_name""").replace("WITH", "WITH RECURSIVE", 1)
