-- needs: reconciliation_summary
SELECT * FROM reconciliation_summary
