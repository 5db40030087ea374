-- needs: clean_orders, clean_order_items
WITH pairs AS (
  SELECT i.seller_id, o.order_id, o.order_delivered_carrier_date AS handover, min(i.shipping_limit_date) AS deadline
  FROM clean_orders o JOIN clean_order_items i ON o.order_id = i.order_id
  WHERE o.is_late_delivery GROUP BY ALL
)
SELECT seller_id, count(*) AS late_orders, count(*) FILTER (WHERE handover > deadline) AS seller_caused,
       count(*) FILTER (WHERE handover <= deadline) AS transit_caused,
       count(*) FILTER (WHERE handover IS NULL OR deadline IS NULL) AS unknown_cause,
       avg((epoch(handover) - epoch(deadline)) / 86400.0) FILTER (WHERE handover > deadline) AS avg_handover_delay_days
FROM pairs GROUP BY seller_id
