"""Customer classification rules for the customer profile."""

from pyspark.sql import Column, functions as F

# Spend thresholds of the loyalty tiers, highest first.
LOYALTY_TIERS = [("Platinum", 5000), ("Gold", 2000), ("Silver", 500)]
VIP_SPEND = 5000
AT_RISK_DAYS = 90


def loyalty_tier(spend) -> Column:
    """Platinum >= 5000, Gold >= 2000, Silver >= 500, otherwise (and for NULL) Bronze."""
    spend = F.col(spend) if isinstance(spend, str) else spend
    expr = None
    for name, floor in LOYALTY_TIERS:
        cond = spend >= floor
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("Bronze")


def is_vip(spend) -> Column:
    spend = F.col(spend) if isinstance(spend, str) else spend
    return F.coalesce(spend >= VIP_SPEND, F.lit(False))


def is_at_risk(last_order_date, as_of) -> Column:
    """No order for AT_RISK_DAYS days or more before ``as_of``; never-ordered is not at risk."""
    last = F.col(last_order_date) if isinstance(last_order_date, str) else last_order_date
    return F.coalesce(F.datediff(F.lit(as_of).cast("date"), last) >= AT_RISK_DAYS, F.lit(False))
