-- needs: ingested prepared shared_invoices
SELECT * FROM similar_codes
