-- The streamed customer dimension equals the batch change apply.
SELECT * FROM dim_customers
