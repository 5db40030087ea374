-- needs: primary_key_checks
SELECT * FROM primary_key_checks
