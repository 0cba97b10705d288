-- The default calendar.
SELECT
    strftime(d, '%Y%m%d')::INTEGER AS date_key,
    d::DATE AS full_date,
    year(d)::SMALLINT AS year,
    quarter(d)::SMALLINT AS quarter,
    month(d)::SMALLINT AS month,
    monthname(d) AS month_name,
    week(d)::SMALLINT AS week_of_year,
    dayname(d) AS day_name,
    isodow(d) > 5 AS is_weekend
FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2031-01-01', INTERVAL 1 DAY) AS days(d)
