-- The timestamp that each row of "texts" stands for: every date form is tried in turn.
SELECT text, day + time_of_day AS ts
FROM (
    SELECT
        text,
        coalesce(
            CASE WHEN d SIMILAR TO '\d\d?/\d\d?/\d{4}'
                 THEN try(make_date(c::INT, b::INT, a::INT)) END,
            CASE WHEN d SIMILAR TO '\d{4}/\d\d?/\d\d?'
                 THEN try(make_date(a::INT, b::INT, c::INT)) END,
            CASE WHEN d SIMILAR TO '\d\d?/[A-Z]{3}/\d{4}'
                 THEN try(make_date(c::INT, mon, a::INT)) END,
            CASE WHEN d SIMILAR TO '\d\d?/\d\d?/\d\d'
                 THEN try(make_date(2000 + c::INT, b::INT, a::INT)) END,
            CASE WHEN d SIMILAR TO '\d\d?/[A-Z]{3}/\d\d'
                 THEN try(make_date(2000 + c::INT, mon, a::INT)) END,
            CASE WHEN d SIMILAR TO '\d\d?/\d\d?/\d{4}'
                 THEN try(make_date(c::INT, a::INT, b::INT)) END
        )::TIMESTAMP AS day,
        CASE
            WHEN t = '' THEN INTERVAL 0 SECOND
            WHEN t SIMILAR TO '([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?'
            THEN to_microseconds(epoch_us(try(t::TIME)))
            WHEN t SIMILAR TO '(0?[1-9]|1[0-2]):[0-5]\d(:[0-5]\d)? [AP]M'
            THEN to_microseconds(epoch_us(try_strptime(t, ['%I:%M %p', '%I:%M:%S %p'])::TIME))
        END AS time_of_day
    FROM (
        SELECT
            text,
            regexp_extract(
                upper(text),
                '^ *(\d+[-/.](?:\d+|[A-Z]{3})[-/.]\d+)(?:(?: +|T)(\d.*?))? *$',
                ['d', 't']
            ) AS parts,
            translate(parts['d'], '-.', '//') AS d,
            parts['t'] AS t,
            split_part(d, '/', 1) AS a,
            split_part(d, '/', 2) AS b,
            split_part(d, '/', 3) AS c,
            month(try_strptime(b, '%b')) AS mon
        FROM (SELECT DISTINCT text FROM texts WHERE text IS NOT NULL)
    )
)
WHERE year(day) >= 1 AND time_of_day IS NOT NULL
