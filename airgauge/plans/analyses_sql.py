"""DuckDB reference queries for the exact (non-approximate) jobs in :mod:`airgauge.plans.analyses`."""

from airgauge.plans.common_sql import (
    FEED_CTE,
    LAST_TEN_DAYS,
    NAMES_CTE,
    NUMERIC_VERSION,
    SCORECARD_CTE,
    SPACE,
    duration_columns,
    extract_manufacturer,
    raw_score,
    score,
    totals,
    trim_whitespace,
    to_utc,
)
from airgauge.plans.files_sql import DRIVER_SCORECARD_FROM_FILES, SNAPSHOT_FILES_CTE
from airgauge.plans.pages_sql import CATALOG_CTE, RELEASES_CTE

_MINUTES = totals("total_minutes", "critical_minutes")
_SCORE = score("sum(critical_minutes)", "sum(total_minutes)")


def _version_parts(version: str) -> str:
    return f"try_cast(string_split({version}, '.') AS INT[])"


def _normalize_name(name: str) -> str:
    return rf"regexp_replace(lower({name}), '\(r\)|®|{SPACE}', '', 'g')"


ACCOUNT_FETCH_HEALTH = f"""
WITH fetches AS (
    SELECT DISTINCT response_id, account_id, observed_at, landed_at,
           coalesce(status >= 400, true) AS went_wrong
    FROM kpi_responses
),
listed AS (SELECT DISTINCT account_id, true AS is_listed FROM accounts WHERE account_id IS NOT NULL)
SELECT account_id, coalesce(is_listed, false) AS on_roster,
       count(response_id) AS responses, count(*) FILTER (went_wrong) AS failed,
       count(*) FILTER (epoch_us(landed_at) - epoch_us(observed_at) > 86400000000) AS late,
       failed / nullif(responses, 0) * 100 AS failure_pct,
       {to_utc("max(observed_at) FILTER (NOT went_wrong)")} AS last_success_at
FROM fetches FULL JOIN listed USING (account_id)
GROUP BY account_id, is_listed
"""

ACCOUNT_REPORTING_GAPS = f"""
WITH {FEED_CTE},
silent AS (
    SELECT account_id, DATE '2024-06-03' + unnest(range(42))::INT AS day
    FROM accounts WHERE account_id IS NOT NULL
    EXCEPT SELECT account_id, day FROM whole_feed
),
islands AS (
    SELECT *, day - row_number() OVER (PARTITION BY account_id ORDER BY day)::INT AS island
    FROM silent
)
SELECT account_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS days,
       max(day) = DATE '2024-07-14' AS ongoing,
       epoch_ms(min(day)::TIMESTAMP) AS from_ms, epoch_ms((max(day) + 1)::TIMESTAMP) AS to_ms
FROM islands GROUP BY account_id, island
"""

ACCOUNT_CRITICAL_TIME = f"""
WITH {NAMES_CTE},
losses AS (
    SELECT account_name, coalesce(sum(critical_sum), 0)::BIGINT AS total_minutes
    FROM names LEFT JOIN telemetry USING (account_id) GROUP BY account_name
)
SELECT *, {duration_columns("total_minutes")}, rank() OVER (ORDER BY total_minutes DESC) AS loss_rank
FROM losses
"""

ACCOUNT_VERSUS_FLEET = f"""
WITH {FEED_CTE},
cells AS (SELECT account_id, adapter_driver, {_MINUTES} FROM feed GROUP BY ALL),
peers AS (
    SELECT *, sum(total_minutes) OVER fleet - total_minutes AS peer_minutes,
           sum(critical_minutes) OVER fleet - critical_minutes AS peer_critical
    FROM cells WINDOW fleet AS (PARTITION BY adapter_driver)
)
SELECT *, critical_minutes / nullif(expected_minutes, 0) AS excess_ratio
FROM (
    SELECT account_id, count(*) AS drivers, {_MINUTES},
           sum(total_minutes * (peer_critical::DOUBLE / peer_minutes::DOUBLE)) AS expected_minutes
    FROM peers WHERE peer_minutes >= 10000 GROUP BY account_id
)
"""

SIMILAR_ACCOUNT_FLEETS = f"""
WITH {FEED_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS size
    FROM (SELECT DISTINCT account_id, provider, driver FROM feed) QUALIFY size >= 5
)
SELECT a.account_id AS account_a, b.account_id AS account_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b USING (provider, driver)
WHERE a.account_id < b.account_id
GROUP BY a.account_id, b.account_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""

MANUFACTURER_ADAPTER_SUBTOTALS = f"""
WITH {FEED_CTE}
SELECT (3 - bit_count(grouping(manufacturer, adapter, driver)))::INT AS level,
       manufacturer, adapter, driver, count(DISTINCT account_id) AS accounts, {_MINUTES},
       coalesce(sum(good_sum)::DOUBLE / nullif(sum(total_minutes), 0)::DOUBLE * 100, 0) AS good_pct
FROM (SELECT *, {extract_manufacturer("adapter")} AS manufacturer FROM feed)
GROUP BY ROLLUP (manufacturer, adapter, driver)
HAVING count(*) > 0
"""

CRITICAL_MINUTES_PARETO = f"""
WITH {FEED_CTE},
losses AS (
    SELECT account_id, provider, driver, {totals("critical_minutes")}
    FROM feed GROUP BY ALL HAVING sum(critical_minutes) > 0
),
ranked AS (
    SELECT *, row_number() OVER worst_first AS row_no,
           (sum(critical_minutes) OVER worst_first)::BIGINT AS running_minutes
    FROM losses WINDOW worst_first AS (ORDER BY critical_minutes DESC, account_id, provider, driver)
)
SELECT *, running_minutes / max(running_minutes) OVER () * 100 AS running_pct,
       (running_minutes - critical_minutes) < 0.8 * max(running_minutes) OVER () AS in_top_80
FROM ranked
"""

POOR_DRIVER_REACH = f"""
WITH {FEED_CTE},
cells AS (
    SELECT account_id, adapter_driver, {_MINUTES}, {_SCORE} < 99.0 AS poor
    FROM feed WHERE {LAST_TEN_DAYS} GROUP BY account_id, adapter_driver
)
SELECT adapter_driver, count(*) AS accounts, count(*) FILTER (poor) AS poor_accounts,
       (sum(critical_minutes) FILTER (poor))::BIGINT AS poor_critical_minutes,
       first(account_id ORDER BY critical_minutes DESC, account_id) FILTER (poor)
           AS worst_account_id
FROM cells GROUP BY adapter_driver HAVING bool_or(poor)
"""

POOR_DRIVER_EPISODES = f"""
WITH {FEED_CTE},
daily AS (
    SELECT account_id, provider, driver, day, {_MINUTES}, {_SCORE} AS pct
    FROM feed GROUP BY account_id, provider, driver, day
),
islands AS (
    SELECT *, day - row_number() OVER (PARTITION BY account_id, provider, driver ORDER BY day)::INT
               AS island
    FROM daily WHERE pct < 99.0
)
SELECT account_id, provider, driver, min(day) AS first_date, max(day) AS last_date,
       count(*)::INT AS days, {totals("critical_minutes", "total_minutes")}, min(pct) AS worst_pct
FROM islands GROUP BY account_id, provider, driver, island HAVING count(*) >= 3
"""

POOR_THRESHOLD_SWEEP = f"""
WITH {FEED_CTE},
combinations AS (
    SELECT account_id, {_MINUTES}, round({_SCORE} * 10) AS tenths
    FROM feed WHERE {LAST_TEN_DAYS} GROUP BY account_id, provider, driver
),
grid AS (
    SELECT range::INT AS threshold_tenths, unnest([0, 1000, 10000])::BIGINT AS min_minutes
    FROM range(950, 1000)
)
SELECT threshold_tenths, min_minutes, count(account_id) AS flagged,
       count(DISTINCT account_id) AS accounts, {totals("critical_minutes")}
FROM grid LEFT JOIN combinations ON tenths < threshold_tenths AND total_minutes >= min_minutes
GROUP BY threshold_tenths, min_minutes
"""

VERSION_ADOPTION = f"""
WITH {FEED_CTE},
dated AS (
    SELECT *, min(week_start) OVER (PARTITION BY account_id, adapter, driver) AS first_week
    FROM feed
),
weekly AS (
    SELECT week_start, adapter, driver, count(DISTINCT account_id) AS accounts,
           count(DISTINCT account_id) FILTER (week_start = first_week) AS new_accounts,
           {totals("total_minutes")}
    FROM dated GROUP BY week_start, adapter, driver
)
SELECT *, total_minutes / nullif(sum(total_minutes) OVER same_adapter, 0)::DOUBLE * 100 AS share_pct
FROM weekly WINDOW same_adapter AS (PARTITION BY week_start, adapter)
"""

ACCOUNT_VERSION_SWITCHES = f"""
WITH {FEED_CTE},
leaders AS (
    SELECT account_id, adapter, week_start, driver,
           {raw_score("sum(critical_minutes)", "sum(total_minutes)")} AS pct
    FROM feed GROUP BY account_id, adapter, week_start, driver
    QUALIFY row_number() OVER (
        PARTITION BY account_id, adapter, week_start ORDER BY sum(total_minutes) DESC, driver) = 1
)
SELECT account_id, adapter, week_start, lag(driver) OVER weeks AS from_driver, driver AS to_driver,
       lag(pct) OVER weeks AS before_pct, pct AS after_pct,
       list_contains((list(driver) OVER weeks)[:-2], driver) AS returned
FROM leaders
WINDOW weeks AS (PARTITION BY account_id, adapter ORDER BY week_start)
QUALIFY from_driver <> to_driver
"""

OUTDATED_DRIVERS = f"""
WITH {FEED_CTE}, {RELEASES_CTE},
current_pages AS (
    SELECT page_id, split_part(version, ' ', 1) AS offered
    FROM release_pages JOIN page_versions USING (page_id)
    WHERE regexp_full_match(offered, '{NUMERIC_VERSION}')
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
),
offers AS (
    SELECT {_normalize_name("text")} AS fingerprint,
           first(offered ORDER BY {_version_parts("offered")} DESC, offered DESC) AS latest_version
    FROM current_pages JOIN list_items USING (page_id) GROUP BY 1
)
SELECT account_id, adapter, driver, latest_version, {totals("total_minutes")}
FROM feed JOIN offers ON {_normalize_name("adapter")} = fingerprint
WHERE {LAST_TEN_DAYS} AND regexp_full_match(driver, '{NUMERIC_VERSION}')
  AND {_version_parts("driver")} < {_version_parts("latest_version")}
GROUP BY ALL
"""

UPGRADE_PATHS = f"""
WITH RECURSIVE {FEED_CTE},
first_seen AS (
    SELECT account_id, adapter, driver, {_version_parts("driver")} AS numbers, min(observed_at) AS since
    FROM feed WHERE regexp_full_match(driver, '{NUMERIC_VERSION}')
    GROUP BY account_id, adapter, driver
),
upgrades AS (
    SELECT adapter, driver, lead(driver) OVER in_time AS next_driver
    FROM first_seen
    WINDOW in_time AS (PARTITION BY account_id, adapter ORDER BY since, numbers, driver)
    QUALIFY (lead(numbers) OVER in_time, next_driver) > (numbers, driver)
        AND (lead(since) OVER in_time)::DATE > since::DATE
),
favourites AS MATERIALIZED (
    SELECT adapter, driver, next_driver, count(*) AS upgraders
    FROM upgrades GROUP BY adapter, driver, next_driver
    QUALIFY row_number() OVER (
        PARTITION BY adapter, driver
        ORDER BY count(*) DESC, {_version_parts("next_driver")} DESC, next_driver DESC) = 1
),
walk AS (
    SELECT DISTINCT adapter, driver, driver AS reached, 0 AS hops FROM first_seen
    UNION ALL
    SELECT walk.adapter, walk.driver, f.next_driver, hops + 1
    FROM walk JOIN favourites f ON f.adapter = walk.adapter AND f.driver = reached
)
SELECT adapter, driver, next_driver, coalesce(upgraders, 0) AS upgraders,
       arg_max(reached, hops) AS final_driver, max(hops) AS hops
FROM walk LEFT JOIN favourites USING (adapter, driver)
GROUP BY ALL
"""

_PROVIDER_WITHOUT_PUBLISHER = "regexp_replace(provider, '(?s)^.*? - ', '')"

ADAPTER_ALIASES = rf"""
WITH {FEED_CTE},
named AS (
    SELECT provider, account_id, total_minutes, {trim_whitespace(_PROVIDER_WITHOUT_PUBLISHER)} AS name,
           regexp_replace(regexp_replace(lower(name), '#[0-9]+$', ''),
                          '\(r\)|\(tm\)|®|™|{SPACE}', '', 'g') AS identity
    FROM whole_feed WHERE provider IS NOT NULL
),
most_used AS (
    SELECT identity, name AS canonical_name FROM named GROUP BY identity, name
    QUALIFY row_number() OVER (PARTITION BY identity ORDER BY sum(total_minutes) DESC, name) = 1
),
adapters AS (
    SELECT identity, count(DISTINCT provider) AS spellings,
           sum(total_minutes)::BIGINT AS adapter_minutes,
           count(DISTINCT account_id) AS adapter_accounts
    FROM named GROUP BY identity
)
SELECT provider, canonical_name, {totals("total_minutes")},
       spellings, adapter_minutes, adapter_accounts
FROM named JOIN most_used USING (identity) JOIN adapters USING (identity) GROUP BY ALL
"""

DRIVER_QUALITY_SHIFTS = f"""
WITH {SNAPSHOT_FILES_CTE},
key_days AS (
    SELECT adapter_driver, snapshot_date AS day, sum(critical_sum) AS lost, sum(total_sum) AS total
    FROM loaded
    WHERE adapter_driver IS NOT NULL AND day IS NOT NULL AND critical_sum + total_sum IS NOT NULL
    GROUP BY ALL HAVING total > 0
),
sides AS (
    SELECT adapter_driver, split.day AS shift_date,
           (sum(d.total) FILTER (d.day < split.day))::DOUBLE AS minutes_before,
           (sum(d.total) FILTER (d.day >= split.day))::DOUBLE AS minutes_after,
           (sum(d.lost) FILTER (d.day < split.day))::DOUBLE / minutes_before AS was,
           (sum(d.lost) FILTER (d.day >= split.day))::DOUBLE / minutes_after AS became
    FROM key_days split JOIN key_days d USING (adapter_driver)
    GROUP BY adapter_driver, split.day
    HAVING count(*) FILTER (d.day < split.day) >= 7 AND count(*) FILTER (d.day >= split.day) >= 7
),
strongest AS (
    SELECT adapter_driver, shift_date,
           (1 - was) * 100 AS before_pct, (1 - became) * 100 AS after_pct,
           minutes_before * minutes_after / (minutes_before + minutes_after) * pow(became - was, 2)
               AS strength
    FROM sides
    QUALIFY row_number() OVER (PARTITION BY adapter_driver ORDER BY strength DESC, shift_date) = 1
)
SELECT * FROM (SELECT adapter_driver, count(*) AS days FROM key_days GROUP BY ALL)
LEFT JOIN strongest USING (adapter_driver)
"""

VINTAGE_SCORE_TREND = f"""
WITH {CATALOG_CTE},
keys AS (
    SELECT DISTINCT lower({trim_whitespace("adapter")}) AS adapter, adapter_driver, updated_on,
           good_sum / total_sum * 100 AS score, total_sum::DOUBLE AS weight
    FROM ({DRIVER_SCORECARD_FROM_FILES}) LEFT JOIN hits USING (adapter_driver)
    WHERE adapter IS NOT NULL
),
slopes AS (
    SELECT adapter, sum(a.weight * b.weight * (a.updated_on - b.updated_on) * (a.score - b.score))
           / sum(a.weight * b.weight * pow(a.updated_on - b.updated_on, 2)) * 365 AS points_per_year
    FROM keys a JOIN keys b USING (adapter) WHERE a.updated_on > b.updated_on GROUP BY adapter
)
SELECT adapter, count(*) AS drivers, count(updated_on) AS dated_drivers,
       min(updated_on) AS oldest_vintage, max(updated_on) AS newest_vintage, points_per_year
FROM keys LEFT JOIN slopes USING (adapter) GROUP BY adapter, points_per_year
"""

RECOMMENDATION_HISTORY = f"""
WITH {SNAPSHOT_FILES_CTE}, {CATALOG_CTE},
history AS (SELECT * FROM loaded WHERE snapshot_date IS NOT NULL), {SCORECARD_CTE},
calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
               AS day
    FROM history
),
so_far AS (
    SELECT day, adapter_driver, {totals("good_sum", "total_sum")}
    FROM calendar JOIN eligible ON snapshot_date <= day GROUP BY ALL
),
listed AS (
    SELECT *, printf('%.1f', good_sum / total_sum * 100)::DOUBLE AS good_pct
    FROM so_far WHERE total_sum >= 10000 AND good_pct <> 0
),
advised AS (
    SELECT listed.*, good_pct > 99.5 AS recommended, updated_on AS driver_vintage
    FROM listed LEFT JOIN (FROM catalog_rows WHERE position = 1 AND last_updated IS NOT NULL) hit
      ON hit.adapter_driver = listed.adapter_driver AND fetched_at::DATE <= day
    QUALIFY row_number() OVER (
        PARTITION BY listed.adapter_driver, day ORDER BY fetched_at DESC, page_id DESC) = 1
),
runs AS (
    SELECT *, day - (row_number() OVER (
               PARTITION BY adapter_driver, recommended, driver_vintage ORDER BY day))::INT AS run
    FROM advised
)
SELECT adapter_driver, min(day) AS first_date, max(day) AS last_date, recommended, driver_vintage,
       max_by(good_pct, day) AS good_pct, max_by(total_sum, day) AS total_sum
FROM runs GROUP BY adapter_driver, recommended, driver_vintage, run
"""

SCORE_CHANGE_BREAKDOWN = f"""
WITH {FEED_CTE},
periods AS (
    SELECT account_id, provider, driver, {LAST_TEN_DAYS} AS is_after,
           sum(total_minutes) / sum(sum(total_minutes)) OVER own AS w,
           sum(critical_minutes) / sum(total_minutes) AS r,
           (1 - sum(sum(critical_minutes)) OVER own / sum(sum(total_minutes)) OVER own) * 100 AS pct
    FROM feed WHERE total_minutes > 0 AND day BETWEEN DATE '2024-06-24' AND DATE '2024-07-13'
    GROUP BY 1, 2, 3, 4 WINDOW own AS (PARTITION BY account_id, is_after)
),
paired AS (
    SELECT account_id, provider, driver, coalesce(a.w, 0) AS w0, coalesce(b.w, 0) AS w1,
           coalesce(a.r, b.r) AS r0, coalesce(b.r, a.r) AS r1,
           max(a.pct) OVER (PARTITION BY account_id) AS before_pct,
           max(b.pct) OVER (PARTITION BY account_id) AS after_pct
    FROM (FROM periods WHERE NOT is_after) a
    FULL JOIN (FROM periods WHERE is_after) b USING (account_id, provider, driver)
)
SELECT account_id, provider, driver, 100 * (w0 - w1) * (r0 + r1) / 2 AS mix_points,
       100 * (r0 - r1) * (w0 + w1) / 2 AS quality_points, before_pct, after_pct
FROM paired WHERE before_pct IS NOT NULL AND after_pct IS NOT NULL
"""
