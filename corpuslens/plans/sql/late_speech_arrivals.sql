, d AS (SELECT year, CAST(floor(epoch_us(ingested_at) - epoch_us(CAST(sitting_date AS TIMESTAMP)) ) AS BIGINT) AS us FROM valid),
dd AS (SELECT year, CAST(floor(us / 86400000000.0) AS BIGINT) AS delay_days FROM d)
SELECT year, CASE WHEN delay_days < 0 THEN 'before_sitting' WHEN delay_days <= 7 THEN 'on_time'
                  WHEN delay_days <= 30 THEN 'late' ELSE 'very_late' END AS band,
       count(*) AS speeches, max(delay_days) AS max_delay_days
FROM dd GROUP BY 1, 2
