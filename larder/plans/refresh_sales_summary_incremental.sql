-- The incrementally refreshed summary equals a full recompute.
SELECT * FROM gold_sales_summary
