-- uses: market_history
SELECT protocol, market_id, hour, borrow_rate_f,
       list_reduce(points, lambda state, point: {
           't': point.t,
           'rate': pow(0.5, (point.t - state.t) / 12) * state.rate
                   + (1 - pow(0.5, (point.t - state.t) / 12)) * point.rate}).rate AS smoothed_rate
FROM (SELECT *, list({'t': epoch(hour) / 3600, 'rate': borrow_rate_f})
                    OVER (PARTITION BY protocol, market_id ORDER BY hour) AS points
      FROM market_history WHERE borrow_rate_f IS NOT NULL)
