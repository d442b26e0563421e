-- Daily orders, revenue and mean order value from the sales summary.
SELECT order_date, total_orders, total_revenue, avg_order_value FROM gold_sales_summary
