-- The leading number of each row of "texts" that has a usable one.
SELECT DISTINCT text, try_cast(regexp_extract(
    text, '^[\s\x0B\p{Z}\x{FEFF}]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1
) AS DOUBLE) AS number
FROM texts
WHERE abs(number) < 1e22
