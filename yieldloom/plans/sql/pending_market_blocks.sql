-- uses: live_markets, stored_snapshots
SELECT protocol, market, block,
       EXISTS (FROM stored_snapshots s WHERE s.protocol = m.protocol AND s.block = m.block)
           AS hidden
FROM live_markets m ANTI JOIN stored_snapshots USING (protocol, market, block)
WHERE protocol != 'fluid'
