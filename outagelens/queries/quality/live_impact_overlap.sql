-- uses: outages
SELECT report_date,
    sum(all_consumers) AS consumers_shown, sum(most_consumers) AS consumers_once,
    sum(all_load) AS load_shown_mw, sum(most_load) AS load_once_mw,
    count(*) FILTER (reports = 2) AS shared_feeders
FROM (
    SELECT report_date, sum(consumers) AS all_consumers, max(consumers) AS most_consumers,
        sum(load_mw) AS all_load, max(load_mw) AS most_load, count(DISTINCT report) AS reports
    FROM outages
    WHERE is_live
    GROUP BY report_date, feeder,
        CASE WHEN coalesce(feeder, '') = '' THEN (report, source_file, source_row) END
)
GROUP BY report_date
