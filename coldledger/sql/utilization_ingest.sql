SELECT DISTINCT region, primary_customer_no, code, frozen, frozen_capacity, chilled, chilled_capacity, dry, dry_capacity, on_date
FROM daily_utilization
