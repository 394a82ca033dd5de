-- uses: stored_snapshots
SELECT DISTINCT protocol, block FROM stored_snapshots
