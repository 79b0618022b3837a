WITH days AS (SELECT DISTINCT date_key, full_date FROM {{pending_rows}})
SELECT date_key, full_date, day(full_date)::SMALLINT AS cal_day, month(full_date)::SMALLINT AS cal_month,
    year(full_date)::INT AS cal_year, date_key NOT IN (SELECT date_key FROM dim_date) AS is_new
FROM days
UNION ALL
SELECT *, false FROM dim_date ANTI JOIN days USING (date_key)
