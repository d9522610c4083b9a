-- needs: ingested prepared
SELECT * FROM prepared
