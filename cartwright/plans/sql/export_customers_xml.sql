-- All customers, unchanged by the XML round trip.
SELECT * FROM customers
