-- The daily runs that find a new file, numbered. No other run can change the mart.
SELECT row_number() OVER (ORDER BY run_date) AS run, run_date,
    (run_date - INTERVAL 7 HOUR) AT TIME ZONE 'UTC' AS started_at
FROM (SELECT DISTINCT (make_timestamp(epoch_us(landed_at)) + INTERVAL 31 HOUR)::DATE AS run_date FROM landed_files)
