-- uses: sampled_blocks, stored_snapshots
SELECT *, row_number() OVER (PARTITION BY protocol ORDER BY block DESC) AS queue_position
FROM sampled_blocks ANTI JOIN stored_snapshots USING (protocol, block)
