-- Orders whose stamps or status cannot have come from the order workflow.
SELECT order_id, res_id, 'approval_date' AS column_name,
       if(approval_date IS NULL, 'NOT_STAMPED', 'BEFORE_ORDER') AS rule
FROM reorders WHERE coalesce(approval_date < order_date, status = 'Approved')
UNION ALL
SELECT order_id, res_id, 'actual_delivery', if(actual_delivery IS NULL, 'NOT_STAMPED', 'BEFORE_ORDER')
FROM reorders WHERE coalesce(actual_delivery < order_date, status = 'Delivered')
UNION ALL
SELECT order_id, res_id, 'status', 'OPEN_AFTER_DELIVERY'
FROM reorders WHERE status IN ('Pending', 'Approved', 'Ordered') AND actual_delivery IS NOT NULL
UNION ALL
SELECT order_id, res_id, 'status', 'ALREADY_ON_ORDER'
FROM reorders WHERE status IN ('Pending', 'Approved', 'Ordered')
QUALIFY row_number() OVER (PARTITION BY res_id ORDER BY order_date, order_id) > 1
