-- needs: seller_monthly_scorecard, monthly_kpi_summary
WITH scored AS (
  SELECT *, (SELECT min(purchase_month) FROM seller_monthly_scorecard later
             WHERE later.seller_id = s.seller_id AND later.purchase_month > s.purchase_month
               AND later.avg_review_score IS NOT NULL) AS next_month
  FROM seller_monthly_scorecard s WHERE purchase_month IS NOT NULL AND avg_review_score IS NOT NULL
), changes AS (
  SELECT s.seller_id, n.avg_review_score - s.avg_review_score AS change
  FROM scored s JOIN monthly_kpi_summary m ON s.purchase_month = m.purchase_month
  JOIN scored n ON n.seller_id = s.seller_id AND n.purchase_month = s.next_month
  WHERE s.late_delivery_rate > m.late_delivery_rate
), sellers AS (
  SELECT seller_id, count(*) AS high_late_months, round(avg(change), 6) AS avg_score_change FROM changes GROUP BY seller_id
)
SELECT seller_id, high_late_months, avg_score_change, rank() OVER (ORDER BY avg_score_change DESC) AS recovery_rank FROM sellers
