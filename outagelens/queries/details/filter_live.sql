-- uses: outages
SELECT ${listed_columns} FROM outages outage WHERE is_live
