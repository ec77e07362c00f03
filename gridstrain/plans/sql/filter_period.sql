-- Raw demand rows in the 30 days up to the latest demand reading, bounds included.
SELECT * FROM demand_feed
WHERE "timestamp" BETWEEN (SELECT max("timestamp") FROM demand_feed) - INTERVAL 30 DAY
                      AND (SELECT max("timestamp") FROM demand_feed)
