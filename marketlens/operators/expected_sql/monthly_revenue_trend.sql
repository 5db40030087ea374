-- needs: monthly_kpi_summary
SELECT purchase_month, total_revenue FROM monthly_kpi_summary ORDER BY purchase_month ASC NULLS FIRST
