-- uses: flatten_json_snapshot
SELECT column_name, json_type, count(*) AS documents, count(DISTINCT poll_id) AS polls,
       min(ingest_timestamp) AS first_seen, max(ingest_timestamp) AS last_seen,
       count(*) / (SELECT sum(documents) FROM poll_ledger) AS fill_rate
FROM flatten_json_snapshot JOIN poll_ledger USING (poll_id)
GROUP BY column_name, json_type
