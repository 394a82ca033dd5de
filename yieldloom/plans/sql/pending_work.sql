-- uses: live_markets, missing_blocks
SELECT * FROM live_markets SEMI JOIN missing_blocks USING (protocol, block)
