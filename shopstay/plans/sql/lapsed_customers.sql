-- Reference result of lapsed_customers, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT s.customer_id, s.first_name, s.last_name FROM shoppers s
WHERE s.deceased_indicator = 'N' AND s.owns_car = TRUE AND s.wealth_segment IS NOT NULL
  AND s.wealth_segment <> 'Mass Customer'
  AND NOT EXISTS (SELECT 1 FROM o WHERE o.customer_id = s.customer_id AND o.order_status = 'Approved'
                  AND o.online_order = TRUE AND o.order_date >= DATE '2018-01-01')
