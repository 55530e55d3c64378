-- The agreed terms that each order breaks, unless it was cancelled.
WITH valued AS (
    SELECT *, (greatest(quantity, 0)::DECIMAL(20, 2) * if(unit_price > 0, unit_price, NULL))
                  ::DECIMAL(38, 4) AS order_value
    FROM reorders JOIN stock_resources USING (res_id) JOIN supplier_terms USING (supplier_id)
    WHERE status <> 'Cancelled'
), summed AS (
    SELECT *, coalesce(sum(order_value) OVER (
                  PARTITION BY supplier_id, floor((order_date::DATE - DATE '2025-12-31') / 7)
                  ORDER BY order_date, order_id
              ), 0) AS week_value
    FROM valued
), checked AS (
    SELECT order_id, res_id, supplier_id, unnest([
               if(order_value < min_order_value, 'BELOW_MINIMUM', NULL),
               if(order_value > 0 AND week_value > weekly_capacity, 'OVER_CAPACITY', NULL),
               if(expected_delivery < order_date + to_weeks(least(greatest(lead_weeks, 0), 520)),
                  'DUE_TOO_EARLY', NULL)
           ]) AS breach, order_value, week_value
    FROM summed
)
SELECT * FROM checked WHERE breach IS NOT NULL
