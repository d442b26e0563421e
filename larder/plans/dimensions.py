"""Silver dimensions: restaurants copied, customers and menu items change-applied."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.operators.cdc import cdc_apply, changes_as_of

DIM_RESTAURANT_COLUMNS = ["restaurant_id", "name", "city", "country", "address", "opening_date", "phone"]
DIM_CUSTOMER_COLUMNS = ["customer_id", "name", "email", "phone", "city", "join_date", "marketing_opt_in"]
DIM_MENU_COLUMNS = ["restaurant_id", "item_id", "name", "category", "price", "ingredients",
                    "is_vegetarian", "spice_level"]
CUSTOMER_KEYS = ["customer_id"]
MENU_KEYS = ["restaurant_id", "item_id"]


def dim_restaurants(restaurants: DataFrame) -> DataFrame:
    """The restaurant source table as the silver dimension: values and types unchanged."""
    return restaurants.select(*DIM_RESTAURANT_COLUMNS)


def dim_customers(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Current customers: the snapshot with every change applied (marketing_opt_in from changes)."""
    return cdc_apply(customers, changes, CUSTOMER_KEYS, DIM_CUSTOMER_COLUMNS)


def customers_as_of(customers: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """The customer dimension as it stood at commit time ``as_of``."""
    return dim_customers(customers, changes_as_of(changes, as_of))


def dim_menu_items(menu_items: DataFrame, changes: DataFrame) -> DataFrame:
    """Current menu, keyed by (restaurant_id, item_id)."""
    return cdc_apply(menu_items, changes, MENU_KEYS, DIM_MENU_COLUMNS)
