-- Price periods of every dish.
SELECT restaurant_id, item_id, version, price, effective_from, effective_to FROM price_periods
