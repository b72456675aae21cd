-- The select list of the headline figures over a group of outages, which may be one row of nulls.
count(*) FILTER (report = 'permit') AS total_permits,
count(*) FILTER (report = 'permit' AND is_live) AS live_permits,
count(*) FILTER (report = 'trip') AS total_trips,
count(*) FILTER (report = 'trip' AND is_live) AS live_trips,
coalesce(sum(consumers::DECIMAL(38, 9)) FILTER (is_live), 0)::VARCHAR::DOUBLE AS consumers_affected,
coalesce(sum(load_mw::DECIMAL(38, 9)) FILTER (is_live), 0)::VARCHAR::DOUBLE AS load_loss_mw,
coalesce(sum(epoch_us(end_ts) - epoch_us(event_ts)) / (6e7 * count(end_ts)), 0) AS avg_duration_min,
coalesce(list_min(list_transform(
    map_entries(histogram(hour) FILTER (report = 'permit')),
    lambda e: {'less': -e.value::BIGINT, 'label': printf('%02d:00 (%d)', e.key, e.value::BIGINT)}
)).label, 'N/A') AS peak_hour
