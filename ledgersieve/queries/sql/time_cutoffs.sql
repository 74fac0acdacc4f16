WITH timed AS {ingest_transactions}
SELECT * FROM {parts/cutoffs}
