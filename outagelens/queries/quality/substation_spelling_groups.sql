-- uses: outages
WITH RECURSIVE spellings AS (
    SELECT division, substation, upper(trim(substation, ' ')) AS folded, count(*) AS n
    FROM outages WHERE division <> '' AND substation <> ''
    GROUP BY ALL
), links AS (
    -- One edit apart: equal before some place, and equal after it once the longer has lost it.
    SELECT division, x.substation AS a, y.substation AS b
    FROM spellings x JOIN spellings y USING (division)
    WHERE abs(length(x.folded) - length(y.folded)) <= 1 AND list_bool_or(list_transform(
        range(0, length(x.folded) + 1),
        lambda i: left(x.folded, i) = left(y.folded, i)
            AND substr(x.folded, i + 1 + (length(x.folded) >= length(y.folded))::INT)
              = substr(y.folded, i + 1 + (length(y.folded) >= length(x.folded))::INT)
    ))
), reached AS (
    SELECT division, substation AS a, substation AS b FROM spellings
    UNION
    SELECT r.division, r.a, l.b FROM reached r JOIN links l ON l.division = r.division AND l.a = r.b
)
SELECT own.division, own.substation, own.n,
    first(other.substation ORDER BY other.n DESC, other.substation) AS canonical,
    count(*) AS spellings, sum(other.n)::BIGINT AS group_n
FROM reached
JOIN spellings own ON own.division = reached.division AND own.substation = a
JOIN spellings other ON other.division = reached.division AND other.substation = b
GROUP BY own.division, own.substation, own.n
