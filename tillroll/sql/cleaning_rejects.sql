-- needs: ingested prepared rejects
SELECT * FROM rejected
