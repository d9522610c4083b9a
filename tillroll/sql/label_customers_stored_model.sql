-- needs: ingested prepared rfm stored_model
SELECT * FROM labelled
