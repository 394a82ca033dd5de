-- uses: sampled_blocks
SELECT * FROM (SELECT DISTINCT * FROM markets) JOIN sampled_blocks USING (protocol)
WHERE protocol IN ('dolomite', 'fluid') OR block_live < block
   OR (protocol = 'aave' AND block_live = block)
