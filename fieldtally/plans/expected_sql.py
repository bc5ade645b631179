"""DuckDB SQL stating what some jobs return, used to test them.

Each statement reads the upload tables as views named after them. The
missing-cell texts are the same list as ``functions.cells.MISSING_TOKENS``.
"""

from fieldtally.functions.cells import MISSING_TOKENS

_MISSING = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

FILE_ROUTING_SQL = """
WITH ranked AS (
  SELECT file_id, sheet_id,
         row_number() OVER (PARTITION BY file_id
                            ORDER BY CASE WHEN selected THEN 0 ELSE 1 END, sheet_index, sheet_id) AS rn
  FROM sheets),
chosen AS (SELECT file_id, sheet_id FROM ranked WHERE rn = 1),
up AS (
  SELECT file_id, batch_id,
         CASE WHEN strpos(file_name, '.') > 0
              THEN lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) ELSE '' END AS ext
  FROM uploads)
SELECT up.file_id, up.batch_id, up.ext,
       CASE WHEN up.ext NOT IN ('csv', 'xlsx', 'xls') THEN 'unsupported'
            WHEN chosen.sheet_id IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
       CASE WHEN up.ext IN ('csv', 'xlsx', 'xls') THEN chosen.sheet_id END AS sheet_id,
       b.mode,
       CASE WHEN b.mode = 'Cover Data' THEN coalesce(b.empty_hit_label, 'NO_HIT') END AS empty_hit_label
FROM up LEFT JOIN chosen USING (file_id) LEFT JOIN batches b USING (batch_id)
"""

SHEET_CATALOG_SQL = """
SELECT s.file_id, s.sheet_index, s.sheet_name,
       count(*) OVER (PARTITION BY s.file_id) AS n_sheets,
       s.sheet_index = min(s.sheet_index) OVER (PARTITION BY s.file_id) AS is_default
FROM sheets s JOIN uploads u USING (file_id)
WHERE strpos(u.file_name, '.') > 0
  AND lower(regexp_extract(u.file_name, '\\.([^.]*)$', 1)) IN ('xlsx', 'xls')
"""

REDELIVERED_ROWS_SQL = """
SELECT sheet_id, row_no, count(*) AS n_deliveries
FROM sheet_rows GROUP BY sheet_id, row_no HAVING count(*) > 1
"""

DROP_EMPTY_ROWS_SQL = f"""
WITH r AS (SELECT sheet_id, row_no, any_value(cells) AS cells FROM sheet_rows GROUP BY sheet_id, row_no)
SELECT sheet_id, row_no, n_filled FROM (
  SELECT sheet_id, row_no,
         CAST(len(list_filter(cells, lambda c: c IS NOT NULL AND c NOT IN ({_MISSING}))) AS INTEGER) AS n_filled
  FROM r)
WHERE n_filled > 0
"""

DROP_EMPTY_COLUMNS_SQL = f"""
WITH r AS (SELECT sheet_id, row_no, any_value(cells) AS cells FROM sheet_rows GROUP BY sheet_id, row_no),
h AS (SELECT DISTINCT sheet_id, pos FROM sheet_headers),
f AS (
  SELECT h.sheet_id, h.pos, count(*) AS n
  FROM r JOIN h ON r.sheet_id = h.sheet_id
  WHERE r.cells[h.pos + 1] IS NOT NULL AND r.cells[h.pos + 1] NOT IN ({_MISSING})
  GROUP BY h.sheet_id, h.pos)
SELECT h.sheet_id, h.pos, CAST(coalesce(f.n, 0) AS BIGINT) AS n_filled, coalesce(f.n, 0) > 0 AS kept
FROM h LEFT JOIN f USING (sheet_id, pos)
"""

LATE_ROWS_SQL = """
WITH r AS (
  SELECT sheet_id, row_no, any_value(entered_at) AS entered_at
  FROM sheet_rows WHERE entered_at IS NOT NULL GROUP BY sheet_id, row_no)
SELECT r.sheet_id, r.row_no, s.file_id, u.uploaded_at, r.entered_at,
       CAST(floor((epoch_us(r.entered_at) - epoch_us(u.uploaded_at)) / 1000000.0) AS BIGINT) AS late_seconds
FROM r JOIN sheets s USING (sheet_id) JOIN uploads u USING (file_id)
WHERE r.entered_at > u.uploaded_at
"""

ORACLE_SQL: dict[str, str] = {
    "file_routing": FILE_ROUTING_SQL,
    "sheet_catalog": SHEET_CATALOG_SQL,
    "redelivered_rows": REDELIVERED_ROWS_SQL,
    "drop_empty_rows": DROP_EMPTY_ROWS_SQL,
    "drop_empty_columns": DROP_EMPTY_COLUMNS_SQL,
    "late_rows": LATE_ROWS_SQL,
}


# ---- the binding chain and the cleaned cover and density rows ------------------------------
# Unicode whitespace as Python's str.isspace() defines it, for TRIM and for RE2 classes.
_WS_CHARS = "".join(chr(cp) for cp in range(0x110000) if chr(cp).isspace())
_WS_TRIM = _WS_CHARS.replace("'", "''")
_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in _WS_CHARS) + "]"
# Every non-ASCII Unicode decimal digit with its ASCII value.
_ND_FROM = "".join(chr(cp) for cp in range(0x80, 0x110000) if __import__("unicodedata").category(chr(cp)) == "Nd")
_ND_TO = "".join(str(__import__("unicodedata").digit(ch)) for ch in _ND_FROM)
_PLAIN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_FLOAT = r"[+-]?([0-9](_?[0-9])*(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?"


def _present(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {c} IN ({_MISSING}) THEN NULL ELSE {c} END)"


def _stripped(c: str) -> str:
    return f"trim({_present(c)}, '{_WS_TRIM}')"


def _code(c: str) -> str:
    u = f"upper({_stripped(c)})"
    return f"(CASE WHEN {u} IN ('', 'NAN') THEN NULL ELSE {u} END)"


def _count_value(c: str) -> str:
    s = f"translate(trim(replace(replace({_present(c)}, '*', ''), ',', ''), '{_WS_TRIM}'), '{_ND_FROM}', '{_ND_TO}')"
    v = (f"(CASE WHEN regexp_full_match({s}, '{_FLOAT}') THEN TRY_CAST(replace({s}, '_', '') AS DOUBLE) "
         f"WHEN regexp_full_match(lower({s}), '[+-]?(inf|infinity|nan)') THEN TRY_CAST({s} AS DOUBLE) END)")
    return f"(CASE WHEN {v} IS NULL OR isnan({v}) THEN 0.0 ELSE {v} END)"


_CHAIN = f"""
WITH
routing AS ({FILE_ROUTING_SQL}),
ok AS (SELECT sheet_id, file_id, batch_id, mode, empty_hit_label FROM routing WHERE status = 'ok'),
fill AS ({DROP_EMPTY_COLUMNS_SQL}),
hdr AS (SELECT sheet_id, pos, any_value(header) AS header FROM sheet_headers GROUP BY sheet_id, pos),
cand AS (
  SELECT h.sheet_id, h.pos,
         regexp_replace(upper(trim(replace(h.header, chr(65279), ''), '{_WS_TRIM}')), '{_WS_CLASS}+', ' ', 'g') AS name
  FROM hdr h JOIN ok USING (sheet_id) JOIN fill f USING (sheet_id, pos)
  WHERE f.kept AND h.header IS NOT NULL),
role_pos AS (
  SELECT sheet_id,
         min(pos) FILTER (WHERE contains(name, 'BLOCK')) AS block,
         min(pos) FILTER (WHERE contains(name, 'PLOT')) AS plot,
         min(pos) FILTER (WHERE contains(name, 'BASAL')) AS basal,
         min(pos) FILTER (WHERE contains(name, '1ST') AND contains(name, 'FOLIAR')) AS foliar_1,
         min(pos) FILTER (WHERE contains(name, '2ND') AND contains(name, 'FOLIAR')) AS foliar_2,
         min(pos) FILTER (WHERE contains(name, '3RD') AND contains(name, 'FOLIAR')) AS foliar_3,
         coalesce(min(pos) FILTER (WHERE contains(name, 'SPECIES')),
                  min(pos) FILTER (WHERE contains(name, 'PLANT'))) AS species,
         min(pos) FILTER (WHERE contains(name, 'TRANSECT')) AS transect,
         min(pos) FILTER (WHERE contains(name, 'YEAR')) AS year,
         min(pos) FILTER (WHERE contains(name, 'DATE')) AS date
  FROM cand GROUP BY sheet_id),
counts AS (
  SELECT sheet_id, pos, name AS header, CAST(name AS INTEGER) AS n,
         CAST(row_number() OVER (PARTITION BY sheet_id ORDER BY CAST(name AS INTEGER), pos) AS INTEGER) AS rank
  FROM cand WHERE regexp_full_match(name, '[0-9]+') AND TRY_CAST(name AS INTEGER) BETWEEN 1 AND 12),
count_list AS (SELECT sheet_id, list(pos ORDER BY rank) AS count_pos FROM counts GROUP BY sheet_id),
checked AS (
  SELECT ok.*, r.block, r.plot, r.basal, r.foliar_1, r.foliar_2, r.foliar_3, r.species, r.year, r.date,
         coalesce(c.count_pos, []) AS count_pos,
         CASE WHEN r.block IS NULL OR r.plot IS NULL THEN 'block_plot'
              WHEN ok.mode = 'Cover Data' AND r.basal IS NULL THEN 'basal'
              WHEN ok.mode = 'Density Data' AND r.species IS NULL THEN 'species'
              WHEN ok.mode = 'Density Data' AND c.count_pos IS NULL THEN 'counts' END AS missing
  FROM ok LEFT JOIN role_pos r USING (sheet_id) LEFT JOIN count_list c USING (sheet_id)),
drows AS (SELECT sheet_id, row_no, any_value(cells) AS cells FROM sheet_rows GROUP BY sheet_id, row_no),
cov AS (
  SELECT d.sheet_id, d.row_no, k.empty_hit_label,
         {_stripped('d.cells[k.block + 1]')} AS b, {_code('d.cells[k.plot + 1]')} AS plot,
         {_code('d.cells[k.foliar_1 + 1]')} AS f1, {_code('d.cells[k.foliar_2 + 1]')} AS f2,
         {_code('d.cells[k.foliar_3 + 1]')} AS f3, {_code('d.cells[k.basal + 1]')} AS ba,
         d.cells[k.year + 1] AS year_cell, d.cells[k.date + 1] AS date_cell
  FROM drows d JOIN checked k USING (sheet_id)
  WHERE k.mode = 'Cover Data' AND k.missing IS NULL),
cov_num AS (
  SELECT *, CASE WHEN regexp_full_match(b, '{_PLAIN}') THEN TRY_CAST(b AS DOUBLE) END AS bv FROM cov),
frac AS (
  SELECT sheet_id, count(*) AS n_fractional, min(row_no) AS first_row_no FROM cov_num
  WHERE bv IS NOT NULL AND NOT (isfinite(bv) AND bv = floor(bv)) GROUP BY sheet_id),
points AS (
  SELECT c.sheet_id, c.row_no,
         CASE WHEN regexp_full_match(c.b, '[+-]?[0-9]+') THEN TRY_CAST(c.b AS BIGINT)
              ELSE TRY_CAST(c.bv AS BIGINT) END AS block,
         c.plot, coalesce(c.f1, c.f2, c.f3, c.ba, c.empty_hit_label) AS hit, c.year_cell, c.date_cell
  FROM cov_num c
  WHERE c.sheet_id NOT IN (SELECT sheet_id FROM frac)
    AND c.bv IS NOT NULL AND isfinite(c.bv) AND c.bv = floor(c.bv)
    AND c.plot IN ('BN', 'BS', 'UN', 'US')),
den AS (
  SELECT d.sheet_id, d.row_no, {_stripped('d.cells[k.block + 1]')} AS b, {_code('d.cells[k.plot + 1]')} AS plot,
         {_stripped('d.cells[k.species + 1]')} AS sp, d.cells[k.date + 1] AS date_cell, d.cells[k.year + 1] AS year_cell,
         list_sum([{_count_value('d.cells[p + 1]')} for p in k.count_pos]) AS row_total
  FROM drows d JOIN checked k USING (sheet_id)
  WHERE k.mode = 'Density Data' AND k.missing IS NULL),
den_clean AS (
  SELECT sheet_id, row_no, plot, row_total, date_cell, year_cell,
         CASE WHEN b IS NULL OR b = '' OR lower(b) = 'nan' THEN NULL
              WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN CAST(TRY_CAST(b AS DECIMAL(38, 0)) AS VARCHAR)
              WHEN regexp_full_match(b, '{_PLAIN}') AND isfinite(TRY_CAST(b AS DOUBLE))
                   AND TRY_CAST(b AS DOUBLE) = floor(TRY_CAST(b AS DOUBLE))
                   THEN CAST(CAST(TRY_CAST(b AS DOUBLE) AS DECIMAL(38, 0)) AS VARCHAR)
              ELSE upper(b) END AS block,
         CASE WHEN sp IN ('', 'nan', 'NAN') THEN NULL ELSE sp END AS species
  FROM den),
tallies AS (
  SELECT sheet_id, row_no, block, plot, species, row_total FROM den_clean
  WHERE block IS NOT NULL AND plot IN ('BN', 'BS', 'UN', 'US') AND species IS NOT NULL)
"""

RESOLVE_ROLES_SQL = _CHAIN + """
SELECT u.sheet_id, u.role, u.pos, c.name AS header FROM (
  UNPIVOT role_pos ON block, plot, basal, foliar_1, foliar_2, foliar_3, species, transect, year, date
  INTO NAME role VALUE pos) u JOIN cand c USING (sheet_id, pos)
"""

COUNT_COLUMNS_SQL = _CHAIN + "SELECT sheet_id, pos, header, n, rank FROM counts"

REQUIRED_ROLES_SQL = _CHAIN + """
SELECT k.sheet_id, k.mode, k.missing,
       coalesce((SELECT string_agg(c.name, ', ' ORDER BY c.pos) FROM cand c WHERE c.sheet_id = k.sheet_id), '') AS headers
FROM checked k WHERE k.missing IS NOT NULL
"""

FRACTIONAL_BLOCK_CHECK_SQL = _CHAIN + "SELECT sheet_id, n_fractional, first_row_no FROM frac"

COVER_POINTS_SQL = _CHAIN + "SELECT sheet_id, row_no, block, plot, hit FROM points"

HIT_COUNTS_SQL = _CHAIN + "SELECT sheet_id, block, plot, hit, count(*) AS n FROM points GROUP BY ALL"

_STAMPS = f"""
, ytexts AS (SELECT sheet_id, row_no, {_stripped('year_cell')} AS ys, {_stripped('date_cell')} AS ds FROM points),
cyear AS (
  SELECT sheet_id, coalesce(
    arg_min(CAST(CAST(trunc(TRY_CAST(ys AS DOUBLE)) AS DECIMAL(38, 0)) AS VARCHAR), row_no)
      FILTER (WHERE regexp_full_match(ys, '{_PLAIN}') AND isfinite(TRY_CAST(ys AS DOUBLE))),
    arg_min(ys, row_no) FILTER (WHERE ys IS NOT NULL),
    arg_min(ds, row_no) FILTER (WHERE ds IS NOT NULL), '') AS year
  FROM ytexts GROUP BY sheet_id),
dtexts AS (SELECT sheet_id, row_no, {_stripped('date_cell')} AS ds, {_stripped('year_cell')} AS ys FROM den),
dfirst AS (
  SELECT sheet_id, coalesce(
    arg_min(ds, row_no) FILTER (WHERE ds IS NOT NULL AND ds <> '' AND lower(ds) <> 'nan'),
    arg_min(ys, row_no) FILTER (WHERE ys IS NOT NULL AND ys <> '' AND lower(ys) <> 'nan')) AS d
  FROM dtexts GROUP BY sheet_id),
ddate AS (
  SELECT k.sheet_id,
         CASE WHEN d IS NULL THEN ''
              WHEN regexp_full_match(d, '[+-]?[0-9]+') THEN CAST(TRY_CAST(d AS DECIMAL(38, 0)) AS VARCHAR)
              WHEN regexp_full_match(d, '{_PLAIN}') AND isfinite(TRY_CAST(d AS DOUBLE))
                   AND TRY_CAST(d AS DOUBLE) = floor(TRY_CAST(d AS DOUBLE))
                   THEN CAST(CAST(TRY_CAST(d AS DOUBLE) AS DECIMAL(38, 0)) AS VARCHAR)
              ELSE d END AS date
  FROM checked k LEFT JOIN dfirst USING (sheet_id)
  WHERE k.mode = 'Density Data' AND k.missing IS NULL)
"""

COVER_YEAR_SQL = _CHAIN + _STAMPS + "SELECT sheet_id, year FROM cyear"

DENSITY_ROW_TOTALS_SQL = _CHAIN + "SELECT sheet_id, row_no, block, plot, species, row_total FROM tallies"

SPECIES_TOTALS_SQL = _CHAIN + """
SELECT sheet_id, block, plot, species, sum(row_total) AS total_count FROM tallies GROUP BY ALL
"""

DENSITY_DATE_SQL = _CHAIN + _STAMPS + "SELECT sheet_id, date FROM ddate"

ORACLE_SQL.update({
    "resolve_roles": RESOLVE_ROLES_SQL,
    "count_columns": COUNT_COLUMNS_SQL,
    "required_roles": REQUIRED_ROLES_SQL,
    "fractional_block_check": FRACTIONAL_BLOCK_CHECK_SQL,
    "cover_points": COVER_POINTS_SQL,
    "hit_counts": HIT_COUNTS_SQL,
    "cover_year": COVER_YEAR_SQL,
    "density_row_totals": DENSITY_ROW_TOTALS_SQL,
    "species_totals": SPECIES_TOTALS_SQL,
    "density_date": DENSITY_DATE_SQL,
})


# ---- reports over the full grid, orders, warnings and issues -------------------------------
_TREATMENT = """
  CASE WHEN plot IN ('BN', 'BS') THEN 'Burned' ELSE 'Unburned' END AS fire,
  CASE WHEN plot IN ('BN', 'UN') THEN 'Excluded' ELSE 'Present' END AS rodents"""

_REPORTS = _CHAIN + _STAMPS + f"""
, hc AS (SELECT sheet_id, block, plot, hit, count(*) AS n FROM points GROUP BY ALL),
pc AS (SELECT sheet_id, block, plot, count(*) AS total_points FROM points GROUP BY ALL),
plots AS (SELECT unnest(['BN', 'BS', 'UN', 'US']) AS plot, unnest([1, 2, 3, 4]) AS plot_rank),
cgrid AS (SELECT DISTINCT p.sheet_id, p.block, pl.plot, pl.plot_rank FROM pc p CROSS JOIN plots pl),
cover_rep AS (
  SELECT g.sheet_id, y.year, g.block, g.plot, {_TREATMENT}, l.hit,
         CAST(coalesce(h.n, 0) AS BIGINT) AS hits, CAST(coalesce(t.total_points, 0) AS BIGINT) AS total_hits,
         CASE WHEN coalesce(t.total_points, 0) > 0 THEN coalesce(h.n, 0) / t.total_points ELSE 0.0 END AS proportion
  FROM cgrid g JOIN (SELECT DISTINCT sheet_id, hit FROM hc) l USING (sheet_id)
  LEFT JOIN hc h USING (sheet_id, block, plot, hit) LEFT JOIN pc t USING (sheet_id, block, plot)
  LEFT JOIN cyear y USING (sheet_id)),
dsheets AS (SELECT sheet_id, CAST(len(count_pos) AS BIGINT) AS n_count_columns
            FROM checked WHERE mode = 'Density Data' AND missing IS NULL),
st AS (SELECT sheet_id, block, plot, species, sum(row_total) AS total_count FROM tallies GROUP BY ALL),
dblocks AS (
  SELECT sheet_id, unnest(['1', '2', '3', '4', '5']) AS block FROM dsheets
  UNION SELECT DISTINCT sheet_id, block FROM tallies),
dgrid AS (SELECT b.sheet_id, b.block, pl.plot, pl.plot_rank FROM dblocks b CROSS JOIN plots pl)
"""

COVER_POINT_COUNTS_SQL = _REPORTS + "SELECT sheet_id, block, plot, total_points FROM pc"

POINT_COUNT_AUDIT_SQL = _REPORTS + """
SELECT sheet_id, block, plot, total_points, total_points - 36 AS diff FROM pc WHERE total_points <> 36
"""

COVER_REPORT_SQL = _REPORTS + """
SELECT sheet_id, coalesce(year, '') AS year, block, plot, fire, rodents, hit, hits, total_hits, proportion,
       proportion * 100 AS percent,
       sum(proportion) OVER (PARTITION BY sheet_id, block, plot) AS row_sum
FROM cover_rep
"""

COVER_ORDER_SQL = _REPORTS + """
SELECT sheet_id, block, plot, row_number() OVER (PARTITION BY sheet_id ORDER BY block, plot_rank) AS position
FROM cgrid
"""

MISSING_PLOTS_SQL = _REPORTS + """
SELECT g.sheet_id, g.block, g.plot, (SELECT count(*) FROM pc p WHERE p.sheet_id = g.sheet_id AND p.block = g.block) AS n_plots_seen
FROM cgrid g ANTI JOIN pc USING (sheet_id, block, plot)
"""

DENSITY_BLOCKS_SQL = _REPORTS + """
SELECT sheet_id, block, block IN ('1', '2', '3', '4', '5') AS is_default FROM dblocks
"""

DENSITY_REPORT_SQL = _REPORTS + f"""
SELECT g.sheet_id, d.date, g.block, g.plot, {_TREATMENT.replace("plot IN", "g.plot IN")}, s.species,
       coalesce(t.total_count, 0.0) AS total_count
FROM dgrid g JOIN (SELECT DISTINCT sheet_id, species FROM st) s USING (sheet_id)
LEFT JOIN st t USING (sheet_id, block, plot, species)
LEFT JOIN ddate d USING (sheet_id)
"""

DENSITY_ORDER_SQL = _REPORTS + """
SELECT sheet_id, block, plot,
       row_number() OVER (PARTITION BY sheet_id ORDER BY plot_rank,
         CASE WHEN block IN ('1', '2', '3', '4', '5') THEN 0 WHEN regexp_full_match(block, '-?[0-9]+') THEN 1 ELSE 2 END,
         CASE WHEN regexp_full_match(block, '-?[0-9]+') THEN TRY_CAST(block AS DECIMAL(38, 0)) END,
         block) AS position
FROM dgrid
"""

DENSITY_WARNINGS_SQL = _REPORTS + """
SELECT sheet_id, code, n_count_columns FROM (
  SELECT s.sheet_id, s.n_count_columns,
         list_filter([CASE WHEN s.n_count_columns <> 12 THEN 'COUNT_COLUMNS' END,
                      CASE WHEN NOT EXISTS (SELECT 1 FROM tallies t WHERE t.sheet_id = s.sheet_id)
                           THEN 'NO_USABLE_ROWS' END], lambda x: x IS NOT NULL) AS codes
  FROM dsheets s), UNNEST(CASE WHEN len(codes) = 0 THEN ['OK'] ELSE codes END) AS u(code)
"""

NARROW_INTEGERS_SQL = _REPORTS + """
SELECT sheet_id, species, bool_and(isfinite(total_count) AND total_count = floor(total_count)) AS integral
FROM st GROUP BY sheet_id, species
"""

TEXT_BLOCKS_SQL = _REPORTS + """
SELECT sheet_id, block, count(*) AS n_rows FROM tallies WHERE NOT regexp_full_match(block, '-?[0-9]+') GROUP BY ALL
"""

LABEL_DOMAINS_SQL = _REPORTS + """
SELECT sheet_id, label, kind, row_number() OVER (PARTITION BY sheet_id ORDER BY label) AS rank FROM (
  SELECT DISTINCT sheet_id, hit AS label, 'hit' AS kind FROM points
  UNION ALL SELECT DISTINCT sheet_id, species, 'species' FROM tallies)
"""

ISSUES_LOG_SQL = _REPORTS + """
SELECT file_id, sheet_id, severity, code FROM (
  SELECT file_id, CAST(NULL AS BIGINT) AS sheet_id, 'error' AS severity,
         CASE WHEN status = 'unsupported' THEN 'UNSUPPORTED_FORMAT' ELSE 'UNREADABLE_FILE' END AS code
  FROM routing WHERE status <> 'ok'
  UNION ALL SELECT file_id, sheet_id, 'error', 'MISSING_ROLE' FROM checked WHERE missing IS NOT NULL
  UNION ALL SELECT k.file_id, k.sheet_id, 'error', 'FRACTIONAL_BLOCK' FROM frac JOIN checked k USING (sheet_id)
  UNION ALL SELECT DISTINCT k.file_id, k.sheet_id, 'warning', 'POINT_COUNT'
            FROM pc JOIN checked k USING (sheet_id) WHERE pc.total_points <> 36
  UNION ALL SELECT k.file_id, k.sheet_id, 'warning', 'COUNT_COLUMNS' FROM dsheets d JOIN checked k USING (sheet_id)
            WHERE d.n_count_columns <> 12
  UNION ALL SELECT k.file_id, k.sheet_id, 'warning', 'NO_USABLE_ROWS' FROM checked k
            WHERE k.missing IS NULL AND k.mode IN ('Cover Data', 'Density Data')
              AND k.sheet_id NOT IN (SELECT sheet_id FROM frac)
              AND k.sheet_id NOT IN (SELECT sheet_id FROM points UNION ALL SELECT sheet_id FROM tallies))
"""

ORACLE_SQL.update({
    "cover_point_counts": COVER_POINT_COUNTS_SQL,
    "point_count_audit": POINT_COUNT_AUDIT_SQL,
    "cover_report": COVER_REPORT_SQL,
    "cover_order": COVER_ORDER_SQL,
    "missing_plots": MISSING_PLOTS_SQL,
    "density_blocks": DENSITY_BLOCKS_SQL,
    "density_report": DENSITY_REPORT_SQL,
    "density_order": DENSITY_ORDER_SQL,
    "density_warnings": DENSITY_WARNINGS_SQL,
    "narrow_integers": NARROW_INTEGERS_SQL,
    "text_blocks": TEXT_BLOCKS_SQL,
    "label_domains": LABEL_DOMAINS_SQL,
    "issues_log": ISSUES_LOG_SQL,
})


# ---- outputs, summaries and row checks ---------------------------------------------------
_OUTPUTS = _REPORTS + """
, errors AS (
  SELECT file_id, min(code) AS error_code FROM (
    SELECT file_id, CASE WHEN status = 'unsupported' THEN 'UNSUPPORTED_FORMAT' ELSE 'UNREADABLE_FILE' END AS code
    FROM routing WHERE status <> 'ok'
    UNION ALL SELECT file_id, 'MISSING_ROLE' FROM checked WHERE missing IS NOT NULL
    UNION ALL SELECT k.file_id, 'FRACTIONAL_BLOCK' FROM frac JOIN checked k USING (sheet_id)) GROUP BY file_id),
warnings AS (
  SELECT file_id, count(*) AS n_warnings FROM (
    SELECT DISTINCT k.file_id, 'POINT_COUNT' AS code FROM pc JOIN checked k USING (sheet_id) WHERE pc.total_points <> 36
    UNION ALL SELECT k.file_id, 'COUNT_COLUMNS' FROM dsheets d JOIN checked k USING (sheet_id) WHERE d.n_count_columns <> 12
    UNION ALL SELECT k.file_id, 'NO_USABLE_ROWS' FROM checked k
      WHERE k.missing IS NULL AND k.mode IN ('Cover Data', 'Density Data')
        AND k.sheet_id NOT IN (SELECT sheet_id FROM frac)
        AND k.sheet_id NOT IN (SELECT sheet_id FROM points UNION ALL SELECT sheet_id FROM tallies))
  GROUP BY file_id),
manifest AS (
  SELECT u.file_id, u.batch_id,
         regexp_replace(u.file_name, '\\.[^.]*$', '')
           || CASE WHEN b.mode = 'Cover Data' THEN '_cover_cleaned' ELSE '_density_cleaned' END AS stem_mode
  FROM uploads u LEFT JOIN batches b USING (batch_id) WHERE u.file_id NOT IN (SELECT file_id FROM errors)),
sizes AS (
  SELECT sheet_id, 4 * count(DISTINCT block) * count(DISTINCT hit) AS report_rows FROM hc GROUP BY sheet_id
  UNION ALL
  SELECT b.sheet_id, 4 * b.nb * s.ns FROM (SELECT sheet_id, count(*) AS nb FROM dblocks GROUP BY sheet_id) b
  JOIN (SELECT sheet_id, count(DISTINCT species) AS ns FROM st GROUP BY sheet_id) s USING (sheet_id)),
status AS (
  SELECT r.file_id, r.batch_id, r.mode, r.sheet_id,
         CASE WHEN e.error_code IS NULL THEN 'ok' ELSE 'error' END AS status, e.error_code,
         CAST(coalesce(w.n_warnings, 0) AS BIGINT) AS n_warnings,
         CASE WHEN e.error_code IS NULL THEN m.stem_mode || '.xlsx' END AS output_name_base,
         CASE WHEN e.error_code IS NULL THEN CAST(coalesce(z.report_rows, 0) AS BIGINT) END AS report_rows
  FROM routing r LEFT JOIN errors e USING (file_id) LEFT JOIN warnings w USING (file_id)
  LEFT JOIN manifest m USING (file_id) LEFT JOIN sizes z USING (sheet_id))
"""

OUTPUT_MANIFEST_SQL = _OUTPUTS + """
SELECT file_id, batch_id, stem_mode || '.xlsx' AS output_name_base,
       CASE WHEN k = 1 THEN stem_mode || '.xlsx' ELSE stem_mode || ' (' || k || ').xlsx' END AS output_name
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, stem_mode ORDER BY file_id) AS k FROM manifest)
"""

OUTPUT_NAME_CLASHES_SQL = _OUTPUTS + """
SELECT batch_id, stem_mode || '.xlsx' AS output_name_base, count(*) AS n_files, min(file_id) AS first_file_id
FROM manifest GROUP BY ALL HAVING count(*) > 1
"""

BATCH_REPORTS_SQL = _OUTPUTS + "SELECT * FROM status"

BATCH_SUMMARY_SQL = _OUTPUTS + """
, used AS (
  SELECT k.batch_id, count(*) AS n FROM (SELECT sheet_id FROM points UNION ALL SELECT sheet_id FROM tallies) x
  JOIN ok k USING (sheet_id) GROUP BY k.batch_id)
SELECT b.batch_id, b.mode,
       CAST(count(s.file_id) AS BIGINT) AS n_files,
       CAST(count(s.file_id) FILTER (WHERE s.status = 'ok') AS BIGINT) AS n_ok,
       CAST(count(s.file_id) FILTER (WHERE s.status = 'error') AS BIGINT) AS n_error,
       CAST(count(s.file_id) FILTER (WHERE s.status = 'ok' AND s.n_warnings > 0) AS BIGINT) AS n_warned,
       CAST(coalesce(any_value(u.n), 0) AS BIGINT) AS n_used_rows
FROM batches b LEFT JOIN status s USING (batch_id) LEFT JOIN used u ON u.batch_id = b.batch_id
GROUP BY b.batch_id, b.mode
"""

UPLOAD_VOLUME_DAILY_SQL = _OUTPUTS + """
SELECT CAST(u.uploaded_at AS DATE) AS day, b.mode, count(*) AS n_files, sum(u.n_bytes) AS n_bytes,
       CAST(count(*) FILTER (WHERE s.status = 'error') AS BIGINT) AS n_error
FROM uploads u LEFT JOIN batches b USING (batch_id) LEFT JOIN status s USING (file_id)
GROUP BY ALL
"""

MODE_MISMATCH_SQL = _CHAIN + """
SELECT k.sheet_id, k.mode AS batch_mode,
       CASE WHEN k.mode = 'Cover Data' THEN 'Density Data' ELSE 'Cover Data' END AS fits_mode
FROM checked k
WHERE k.missing IS NOT NULL AND k.block IS NOT NULL AND k.plot IS NOT NULL
  AND ((k.mode = 'Cover Data' AND k.species IS NOT NULL AND len(k.count_pos) > 0)
       OR (k.mode = 'Density Data' AND k.basal IS NOT NULL))
"""

TREATMENT_COVER_MEANS_SQL = _REPORTS + f"""
, shares AS (
  SELECT y.year, h.plot, h.hit, sum(h.n / p.total_points) AS s
  FROM hc h JOIN pc p USING (sheet_id, block, plot) JOIN cyear y USING (sheet_id) GROUP BY ALL),
nplots AS (SELECT y.year, p.plot, count(*) AS n_plots FROM pc p JOIN cyear y USING (sheet_id) GROUP BY ALL)
SELECT s.year, s.plot, {_TREATMENT.replace("plot IN", "s.plot IN")}, s.hit, n.n_plots, s.s / n.n_plots AS mean_share
FROM shares s JOIN nplots n USING (year, plot)
"""

TREATMENT_DENSITY_TOTALS_SQL = _REPORTS + f"""
SELECT d.date, t.plot, {_TREATMENT.replace("plot IN", "t.plot IN")}, t.species, sum(t.total_count) AS total,
       count(DISTINCT (t.sheet_id, t.block)) AS n_blocks
FROM st t JOIN ddate d USING (sheet_id) GROUP BY d.date, t.plot, t.species
"""

DOMINANT_SPECIES_SQL = _REPORTS + """
SELECT sheet_id, plot, arg_min(species, (-total, species)) AS species, max(total) AS total, count(*) AS n_species
FROM (SELECT sheet_id, plot, species, sum(total_count) AS total FROM st GROUP BY ALL) GROUP BY sheet_id, plot
"""

SPECIES_OCCURRENCE_SQL = _REPORTS + """
SELECT s.species, count(DISTINCT s.sheet_id) AS n_sheets, count(*) AS n_plots,
       (SELECT count(*) FROM tallies t WHERE t.species = s.species) AS n_rows, sum(s.total_count) AS total
FROM st s GROUP BY s.species
"""

HIT_CODE_VOCABULARY_SQL = _REPORTS + """
SELECT p.hit, count(*) AS n_points, count(DISTINCT p.sheet_id) AS n_sheets,
       min(u.uploaded_at) AS first_upload, max(u.uploaded_at) AS last_upload
FROM points p JOIN ok k USING (sheet_id) JOIN uploads u ON u.file_id = k.file_id GROUP BY p.hit
"""

TOP_HITS_PER_TREATMENT_SQL = _REPORTS + """
SELECT plot, CAST(rank AS INTEGER) AS rank, hit, n_points, share FROM (
  SELECT plot, hit, count(*) AS n_points,
         row_number() OVER (PARTITION BY plot ORDER BY count(*) DESC, hit) AS rank,
         count(*) / sum(count(*)) OVER (PARTITION BY plot) AS share
  FROM points GROUP BY plot, hit) WHERE rank <= 5
"""

MULTI_YEAR_SHEETS_SQL = _REPORTS + f"""
SELECT t.sheet_id, count(DISTINCT t.y) AS n_years, min(t.y) AS min_year, max(t.y) AS max_year, any_value(c.year) AS stamp
FROM (SELECT sheet_id, CAST(trunc(TRY_CAST(ys AS DOUBLE)) AS BIGINT) AS y FROM ytexts
      WHERE regexp_full_match(ys, '{_PLAIN}') AND isfinite(TRY_CAST(ys AS DOUBLE))) t
JOIN cyear c USING (sheet_id) GROUP BY t.sheet_id HAVING count(DISTINCT t.y) >= 2
"""

CLEAN_WITH_DEFAULT_SQL = _CHAIN + f"""
SELECT p.sheet_id, p.row_no, l.role,
       coalesce({_code('d.cells[l.pos + 1]')}, '0') AS code
FROM points p JOIN drows d USING (sheet_id, row_no)
JOIN (UNPIVOT (SELECT sheet_id, foliar_1, foliar_2, foliar_3, basal FROM checked)
      ON foliar_1, foliar_2, foliar_3, basal INTO NAME role VALUE pos) l USING (sheet_id)
"""

COUNT_CELL_AUDIT_SQL = _CHAIN + f"""
SELECT t.sheet_id, t.row_no, c.pos, d.cells[c.pos + 1] AS raw, {_count_value('d.cells[c.pos + 1]')} AS value
FROM tallies t JOIN drows d USING (sheet_id, row_no) JOIN counts c USING (sheet_id)
WHERE {_present('d.cells[c.pos + 1]')} IS NOT NULL
  AND NOT regexp_full_match({_stripped('d.cells[c.pos + 1]')}, '[0-9]+')
"""

SHEET_QUALITY_SUMMARY_SQL = _CHAIN + """
SELECT sheet_id, class, count(*) AS n_rows FROM (
  SELECT c.sheet_id,
         CASE WHEN len(list_filter(d.cells, lambda x: x IS NOT NULL AND x NOT IN (""" + _MISSING + """))) = 0 THEN 'blank'
              WHEN c.bv IS NULL OR NOT (isfinite(c.bv) AND c.bv = floor(c.bv)) THEN 'bad_block'
              WHEN c.plot IS NULL OR c.plot NOT IN ('BN', 'BS', 'UN', 'US') THEN 'bad_plot'
              ELSE 'used' END AS class
  FROM cov_num c JOIN drows d USING (sheet_id, row_no) WHERE c.sheet_id NOT IN (SELECT sheet_id FROM frac)
  UNION ALL
  SELECT c.sheet_id,
         CASE WHEN len(list_filter(d.cells, lambda x: x IS NOT NULL AND x NOT IN (""" + _MISSING + """))) = 0 THEN 'blank'
              WHEN c.block IS NULL THEN 'bad_block'
              WHEN c.plot IS NULL OR c.plot NOT IN ('BN', 'BS', 'UN', 'US') THEN 'bad_plot'
              WHEN c.species IS NULL THEN 'no_species'
              ELSE 'used' END
  FROM den_clean c JOIN drows d USING (sheet_id, row_no))
GROUP BY ALL
"""

PREVIEW_ROWS_SQL = _CHAIN + """
SELECT sheet_id, row_no, CAST(rank AS INTEGER) AS rank, cells FROM (
  SELECT d.sheet_id, d.row_no, d.cells, row_number() OVER (PARTITION BY d.sheet_id ORDER BY d.row_no) AS rank
  FROM drows d JOIN ok USING (sheet_id)) WHERE rank <= 10
"""

REPEATED_ENTRY_ROWS_SQL = """
WITH d AS (SELECT sheet_id, row_no, any_value(cells) AS cells FROM sheet_rows GROUP BY sheet_id, row_no)
SELECT sheet_id, min(row_no) AS first_row_no, count(*) AS n_rows, cells FROM d
WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) > 0
GROUP BY sheet_id, cells HAVING count(*) > 1
"""

HEAVY_HITTER_CODES_SQL = _REPORTS + """
SELECT hit, count(*) AS est_points FROM points GROUP BY hit
HAVING count(*) >= 0.01 * (SELECT count(*) FROM points)
"""

APPROX_DISTINCT_CODES_SQL = _REPORTS + """
SELECT y.year, p.plot, count(*) AS n_points, CAST(count(DISTINCT p.hit) AS DOUBLE) AS distinct_est
FROM points p JOIN cyear y USING (sheet_id) GROUP BY y.year, p.plot
"""

ENTRY_SESSIONS_SQL = """
WITH d AS (
  SELECT sheet_id, row_no, any_value(entered_at) AS t FROM sheet_rows
  WHERE entered_at IS NOT NULL GROUP BY sheet_id, row_no),
g AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS start
  FROM d WINDOW w AS (PARTITION BY sheet_id ORDER BY t)),
s AS (SELECT *, sum(start) OVER (PARTITION BY sheet_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT sheet_id, min(t) AS session_start, max(t) AS session_end, count(*) AS n_rows FROM s GROUP BY sheet_id, session
"""

ORACLE_SQL.update({
    "output_manifest": OUTPUT_MANIFEST_SQL,
    "output_name_clashes": OUTPUT_NAME_CLASHES_SQL,
    "batch_reports": BATCH_REPORTS_SQL,
    "batch_summary": BATCH_SUMMARY_SQL,
    "upload_volume_daily": UPLOAD_VOLUME_DAILY_SQL,
    "mode_mismatch": MODE_MISMATCH_SQL,
    "treatment_cover_means": TREATMENT_COVER_MEANS_SQL,
    "treatment_density_totals": TREATMENT_DENSITY_TOTALS_SQL,
    "dominant_species": DOMINANT_SPECIES_SQL,
    "species_occurrence": SPECIES_OCCURRENCE_SQL,
    "hit_code_vocabulary": HIT_CODE_VOCABULARY_SQL,
    "top_hits_per_treatment": TOP_HITS_PER_TREATMENT_SQL,
    "multi_year_sheets": MULTI_YEAR_SHEETS_SQL,
    "clean_with_default": CLEAN_WITH_DEFAULT_SQL,
    "count_cell_audit": COUNT_CELL_AUDIT_SQL,
    "sheet_quality_summary": SHEET_QUALITY_SUMMARY_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "repeated_entry_rows": REPEATED_ENTRY_ROWS_SQL,
    "heavy_hitter_codes": HEAVY_HITTER_CODES_SQL,
    "approx_distinct_codes": APPROX_DISTINCT_CODES_SQL,
    "entry_sessions": ENTRY_SESSIONS_SQL,
})


# ---- headers, trends, variants, entry rate, and streams' final answers -------------------
_NORMALIZED = f"""
, allnorm AS (
  SELECT h.sheet_id, h.pos, h.header,
         regexp_replace(upper(trim(replace(h.header, chr(65279), ''), '{_WS_TRIM}')), '{_WS_CLASS}+', ' ', 'g') AS normalized
  FROM hdr h)
"""

NORMALIZE_HEADERS_SQL = _CHAIN + _NORMALIZED + "SELECT sheet_id, pos, header, normalized FROM allnorm"

HEADER_VARIANTS_SQL = _CHAIN + _NORMALIZED + """
, bound AS (
  SELECT sheet_id, pos, role FROM (
    UNPIVOT role_pos ON block, plot, basal, foliar_1, foliar_2, foliar_3, species, transect, year, date
    INTO NAME role VALUE pos)
  UNION ALL SELECT sheet_id, pos, 'count' FROM counts)
SELECT n.normalized, b.role, count(DISTINCT n.sheet_id) AS n_sheets,
       count(DISTINCT n.header) + max(CASE WHEN n.header IS NULL THEN 1 ELSE 0 END) AS n_raw
FROM allnorm n JOIN ok USING (sheet_id) LEFT JOIN bound b USING (sheet_id, pos)
GROUP BY n.normalized, b.role
"""

ROLE_REPORT_SQL = _CHAIN + """
, names AS (
  SELECT k.sheet_id, k.mode, k.empty_hit_label, u.file_name,
         (SELECT name FROM cand c WHERE c.sheet_id = k.sheet_id AND c.pos = k.block) AS block,
         (SELECT name FROM cand c WHERE c.sheet_id = k.sheet_id AND c.pos = k.plot) AS plot,
         (SELECT name FROM cand c WHERE c.sheet_id = k.sheet_id AND c.pos = r.transect) AS transect,
         (SELECT name FROM cand c WHERE c.sheet_id = k.sheet_id AND c.pos = k.basal) AS basal,
         (SELECT name FROM cand c WHERE c.sheet_id = k.sheet_id AND c.pos = k.foliar_1) AS f1,
         (SELECT name FROM cand c WHERE c.sheet_id = k.sheet_id AND c.pos = k.foliar_2) AS f2,
         (SELECT name FROM cand c WHERE c.sheet_id = k.sheet_id AND c.pos = k.foliar_3) AS f3,
         (SELECT name FROM cand c WHERE c.sheet_id = k.sheet_id AND c.pos = k.species) AS species,
         coalesce((SELECT string_agg(header, ', ' ORDER BY rank) FROM counts n WHERE n.sheet_id = k.sheet_id), '') AS count_cols
  FROM checked k JOIN uploads u USING (file_id) LEFT JOIN role_pos r USING (sheet_id))
SELECT sheet_id, expected_field, coalesce(matched, '') AS matched FROM (
  SELECT sheet_id, unnest(['DATA_TYPE', 'BLOCK', 'PLOT', 'TRANSECT', 'BASAL', '1ST FOLIAR', '2ND FOLIAR', '3RD FOLIAR',
                           'EMPTY_HIT_LABEL']) AS expected_field,
         unnest([mode, block, plot, transect, basal, f1, f2, f3, empty_hit_label]) AS matched
  FROM names WHERE mode = 'Cover Data'
  UNION ALL
  SELECT sheet_id, unnest(['DATA_TYPE', 'SOURCE_FILE', 'BLOCK', 'PLOT', 'TRANSECT', 'SPECIES', 'COUNT_COLUMNS']),
         unnest([mode, file_name, block, plot, transect, species, count_cols])
  FROM names WHERE mode = 'Density Data')
"""

COVER_TREND_SQL = TREATMENT_COVER_MEANS_SQL.replace(
    "SELECT s.year, s.plot,", ", means AS (SELECT s.year, s.plot,", 1) + """)
SELECT plot, hit, year, prev_year, mean_share, change FROM (
  SELECT plot, hit, CAST(year AS BIGINT) AS year,
         lag(CAST(year AS BIGINT)) OVER w AS prev_year, mean_share,
         mean_share - lag(mean_share) OVER w AS change
  FROM means WHERE regexp_full_match(year, '-?[0-9]+')
  WINDOW w AS (PARTITION BY plot, hit ORDER BY CAST(year AS BIGINT)))
WHERE prev_year IS NOT NULL
"""

SPECIES_NAME_VARIANTS_SQL = _CHAIN + """
, per AS (SELECT species, count(*) AS n_rows, count(DISTINCT sheet_id) AS n_sheets, lower(upper(species)) AS folded
          FROM tallies GROUP BY species)
SELECT folded, species, n_rows, n_sheets, n_variants FROM (
  SELECT *, count(*) OVER (PARTITION BY folded) AS n_variants FROM per) WHERE n_variants > 1
"""

DEDUP_SHEET_ROWS_SQL = """
SELECT sheet_id, row_no, any_value(entered_at) AS entered_at, any_value(cells) AS cells
FROM sheet_rows GROUP BY sheet_id, row_no
"""

ENTRY_RATE_HOURLY_SQL = """
SELECT sheet_id, date_trunc('hour', entered_at) AS window_start, count(*) AS n_rows FROM (
  SELECT sheet_id, row_no, any_value(entered_at) AS entered_at FROM sheet_rows
  WHERE entered_at IS NOT NULL GROUP BY sheet_id, row_no)
GROUP BY ALL
"""

REPORT_STORE_MERGE_SQL = _OUTPUTS + """
, files AS (
  SELECT s.file_id, s.sheet_id, s.output_name_base, u.uploaded_at FROM status s JOIN uploads u USING (file_id)
  WHERE s.status = 'ok'),
winners AS (SELECT output_name_base, arg_max(file_id, (uploaded_at, file_id)) AS file_id FROM files GROUP BY ALL),
rep AS (
  SELECT sheet_id, 'cover' AS kind, year AS stamp, CAST(block AS VARCHAR) AS block, plot, hit AS label,
         proportion AS value FROM cover_rep
  UNION ALL
  SELECT g.sheet_id, 'density', d.date, g.block, g.plot, s.species, coalesce(t.total_count, 0.0)
  FROM dgrid g JOIN (SELECT DISTINCT sheet_id, species FROM st) s USING (sheet_id)
  LEFT JOIN st t USING (sheet_id, block, plot, species) LEFT JOIN ddate d USING (sheet_id))
SELECT w.output_name_base, w.file_id, r.kind, coalesce(r.stamp, '') AS stamp, r.block, r.plot, r.label, r.value
FROM winners w JOIN files f USING (file_id) JOIN rep r ON r.sheet_id = f.sheet_id
"""

ORACLE_SQL.update({
    "normalize_headers": NORMALIZE_HEADERS_SQL,
    "header_variants": HEADER_VARIANTS_SQL,
    "role_report": ROLE_REPORT_SQL,
    "cover_trend": COVER_TREND_SQL,
    "species_name_variants": SPECIES_NAME_VARIANTS_SQL,
    "dedup_sheet_rows": DEDUP_SHEET_ROWS_SQL,
    "report_store_merge": REPORT_STORE_MERGE_SQL,
})


HIT_SOURCE_LAYERS_SQL = _CHAIN + """
, src AS (
  SELECT c.sheet_id, CASE WHEN c.f1 IS NOT NULL THEN 'foliar_1' WHEN c.f2 IS NOT NULL THEN 'foliar_2'
                          WHEN c.f3 IS NOT NULL THEN 'foliar_3' WHEN c.ba IS NOT NULL THEN 'basal' ELSE 'empty' END AS layer
  FROM cov_num c JOIN points p USING (sheet_id, row_no))
SELECT sheet_id, layer, count(*) AS n_points, count(*) / sum(count(*)) OVER (PARTITION BY sheet_id) AS share
FROM src GROUP BY sheet_id, layer
"""

ORACLE_SQL["hit_source_layers"] = HIT_SOURCE_LAYERS_SQL
