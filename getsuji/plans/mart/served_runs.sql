SELECT run, started_at::TIMESTAMPTZ AS started_at
FROM (VALUES (1, '2023-06-01 02:00:00+09'), (2, '2023-07-01 02:00:00+09'), (3, 'infinity')) AS times(run, started_at)
