-- All customers, unchanged by the partitioned Parquet round trip.
SELECT * FROM customers
