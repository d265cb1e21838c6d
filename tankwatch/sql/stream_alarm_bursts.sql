WITH alarms AS (
    SELECT site_id, alarm_id, code, date_time,
           lag(date_time) OVER (PARTITION BY site_id ORDER BY date_time) AS before
    FROM alarm_log WHERE code <> 7112 AND date_time <= TIMESTAMP '2026-03-14 23:59:59'
),
numbered AS (
    SELECT *, count_if(before IS NULL OR date_time > before + INTERVAL 15 MINUTE) OVER (
        PARTITION BY site_id ORDER BY date_time) AS burst
    FROM alarms
)
SELECT site_id, min(date_time) AS burst_start, max(date_time) AS burst_end,
       count(DISTINCT alarm_id) AS alarms, list_sort(list(DISTINCT code)) AS codes
FROM numbered
GROUP BY site_id, burst
HAVING max(date_time) + INTERVAL 15 MINUTE <= (SELECT max(date_time) FROM alarms) - INTERVAL 48 HOUR
