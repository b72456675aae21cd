SELECT unnest([no_of_cons_affected, load_mw]) AS text FROM permit_rows
UNION ALL
SELECT unnest([total_connected_consumers, load_mw]) FROM trip_rows
