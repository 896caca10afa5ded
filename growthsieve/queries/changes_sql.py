"""DuckDB reference queries for :mod:`growthsieve.queries.changes`, except for the Shift_JIS export."""

from growthsieve.queries.common_sql import day
from growthsieve.queries.screening_sql import SCREENING_RUN, with_ingested_tables

_RUNS_AND_MEMBERS_CTES = f"""
runs AS (
    SELECT *, lag(snapshot_date) OVER dates AS previous_date, lead(snapshot_date) OVER dates AS next_date
    FROM (
        SELECT * FROM (SELECT *, {day("folder_name")} AS snapshot_date FROM report_folders)
        WHERE snapshot_date IS NOT NULL QUALIFY folder_name = min(folder_name) OVER (PARTITION BY snapshot_date))
    WINDOW dates AS (ORDER BY snapshot_date)),
held AS (SELECT DISTINCT * FROM runs JOIN report_rows USING (folder_name))"""

SNAPSHOT_CATALOGUE = f"""
WITH {_RUNS_AND_MEMBERS_CTES}
SELECT runs.snapshot_date, folder_name, runs.previous_date, count(code) AS members,
    count(code) FILTER (category = '全条件') AS all_conditions,
    count(code) FILTER (category = 'EPS条件のみ') AS eps_only,
    count(code) FILTER (category IS NULL OR category NOT IN ('全条件', 'EPS条件のみ')) AS uncategorised
FROM runs LEFT JOIN held USING (folder_name) GROUP BY ALL"""

COHORT_CHANGES = f"""
WITH {_RUNS_AND_MEMBERS_CTES}
SELECT snapshot_date, previous_date, 'added' AS change_type, code, company_name, sector, category
FROM held WHERE previous_date = snapshot_date - 1
    AND NOT EXISTS (FROM held other WHERE other.snapshot_date = held.previous_date AND other.code = held.code)
UNION ALL
SELECT next_date, snapshot_date, 'removed', code, company_name, sector, category
FROM held WHERE next_date = snapshot_date + 1
    AND NOT EXISTS (FROM held other WHERE other.snapshot_date = held.next_date AND other.code = held.code)"""

COHORT_CHANGE_CHECK = (
    f"SELECT * FROM ({COHORT_CHANGES}) WHERE snapshot_date = DATE '2025-05-14'"
)

COHORT_TURNOVER = f"""
WITH {_RUNS_AND_MEMBERS_CTES},
stayers AS (
    SELECT now.snapshot_date, now.category IS DISTINCT FROM was.category AS moved
    FROM held now JOIN held was ON was.snapshot_date = now.previous_date AND was.code = now.code)
SELECT snapshot_date, previous_date, members, previous_members, members - kept AS added,
    previous_members - kept AS removed, kept, recategorised
FROM (
    SELECT snapshot_date, previous_date,
        (SELECT count(*) FROM held WHERE held.snapshot_date = runs.snapshot_date) AS members,
        (SELECT count(*) FROM held WHERE held.snapshot_date = runs.previous_date) AS previous_members,
        (SELECT count(*) FROM stayers WHERE stayers.snapshot_date = runs.snapshot_date) AS kept,
        (SELECT count(*) FROM stayers WHERE stayers.snapshot_date = runs.snapshot_date AND moved) AS recategorised
    FROM runs WHERE previous_date IS NOT NULL)"""

COHORT_MEMBERSHIP_SPELLS = f"""
WITH {_RUNS_AND_MEMBERS_CTES},
marked AS (
    SELECT *, previous_date IS DISTINCT FROM lag(snapshot_date) OVER (PARTITION BY code ORDER BY snapshot_date)
        AS enters
    FROM held)
SELECT code, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
    last(next_date ORDER BY snapshot_date) AS exit_date, count(*)::INT AS runs,
    (count(*) FILTER (category = '全条件'))::INT AS all_conditions_runs
FROM (SELECT *, sum(enters::INT) OVER (PARTITION BY code ORDER BY snapshot_date) AS spell FROM marked)
GROUP BY code, spell"""

WATCHLIST_ALERTS = f"""
SELECT list_name, snapshot_date,
    count(*) FILTER (change_type = 'added') AS added, count(*) FILTER (change_type = 'removed') AS removed,
    coalesce(string_agg(code, ',' ORDER BY code) FILTER (change_type = 'added'), '') AS added_codes,
    coalesce(string_agg(code, ',' ORDER BY code) FILTER (change_type = 'removed'), '') AS removed_codes
FROM (SELECT DISTINCT * FROM watchlists) JOIN ({COHORT_CHANGES}) USING (code) GROUP BY list_name, snapshot_date"""

CHANGE_DIGESTS = f"""
WITH {_RUNS_AND_MEMBERS_CTES},
sections AS (
    SELECT snapshot_date,
        count(*) FILTER (change_type = 'added') AS added, count(*) FILTER (change_type = 'removed') AS removed,
        flatten(list(lines ORDER BY code) FILTER (change_type = 'added')) AS added_lines,
        flatten(list(lines ORDER BY code) FILTER (change_type = 'removed')) AS removed_lines
    FROM (
        SELECT *, ['• ' || code || ' ' || coalesce(company_name, 'N/A'),
            '  [' || coalesce(sector, 'N/A') || '] ' || coalesce(category, 'N/A')] AS lines
        FROM ({COHORT_CHANGES}))
    GROUP BY snapshot_date),
texts AS (
    SELECT snapshot_date, previous_date, added, removed, array_to_string(
        ['📊 銘柄変動通知', '', '📅 ' || previous_date || ' → ' || snapshot_date, '']
        || if(added > 0, ['🆕 新規追加 (' || added || '銘柄):'] || added_lines || [''], [])
        || if(removed > 0, ['❌ 削除 (' || removed || '銘柄):'] || removed_lines || [''], [])
        || ['🕐 ' || strftime(written_at, '%Y-%m-%d %H:%M:%S')], chr(10)) AS whole
    FROM sections JOIN runs USING (snapshot_date))
SELECT snapshot_date, previous_date, added, removed,
    if(length(whole) > 2000, left(whole, 1900) || repeat(chr(10), 2) || '（メッセージが長いため省略されました）', whole)
        AS message,
    length(whole) > 2000 AS truncated
FROM texts"""

DAILY_RUN = f"""
WITH {_RUNS_AND_MEMBERS_CTES},
today AS (SELECT code, company_name, sector, category FROM ({with_ingested_tables(SCREENING_RUN)})),
yesterday AS (SELECT code, company_name, sector, category FROM held WHERE snapshot_date = DATE '2025-05-14')
SELECT DATE '2025-05-15' AS snapshot_date, DATE '2025-05-14' AS previous_date, *
FROM (
    SELECT 'added' AS change_type, * FROM today ANTI JOIN yesterday USING (code)
    UNION ALL SELECT 'removed', * FROM yesterday ANTI JOIN today USING (code))
WHERE DATE '2025-05-14' IN (SELECT snapshot_date FROM runs)"""
