-- Each middle category of the service divisions with its letter.
SELECT large_category, unnest(generate_series(low, high))::INTEGER AS middle_category
FROM (VALUES ('G', 37, 41), ('H', 42, 49), ('K', 68, 70), ('L', 72, 74), ('M', 75, 77),
    ('N', 78, 80), ('O', 82, 82), ('P', 83, 85), ('R', 88, 95)) AS ranges(large_category, low, high)
