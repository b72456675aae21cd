-- uses: labelled_outages
WITH tripped AS (
    FROM labelled_outages WHERE report = 'trip'
), daily AS (
    SELECT circle, today AS report_date, count(*) FILTER (tripped.report_date = today) AS trips
    FROM tripped, (SELECT DISTINCT report_date AS today FROM tripped)
    GROUP BY circle, today
), centred AS (
    SELECT *, median(trips::DOUBLE) OVER (PARTITION BY circle) AS median_trips FROM daily
)
SELECT *, median(abs(trips - median_trips)) OVER (PARTITION BY circle) AS mad,
    trips - median_trips > 5 * greatest(mad, 1) AS is_spike
FROM centred
