-- uses: poll_ledger
SELECT poll_id, position, column_name, json_type, value
FROM poll_fields JOIN poll_ledger USING (poll_id)
WHERE outcome = 'stored' AND json_type NOT IN ('object', 'null')
