-- uses: rate_breakdown
SELECT period_start AS hour, protocol, coin, COLUMNS('_index$')
FROM rate_breakdown WHERE period = 'hour'
