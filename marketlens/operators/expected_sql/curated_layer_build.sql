-- needs: control_totals
SELECT * FROM control_totals
