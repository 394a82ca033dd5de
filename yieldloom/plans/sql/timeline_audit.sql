SELECT hour, finding, first_block
FROM (SELECT t.hour, t.first_block,
             t.first_block IS NULL AS no_block,
             (SELECT min(o.hour) FROM hourly_blocks o WHERE o.hour > t.hour)
                 > t.hour + INTERVAL 1 HOUR AS gap_after,
             EXISTS (FROM hourly_blocks o WHERE o.hour != t.hour AND o.first_block = t.first_block)
                 AS shared_block,
             EXISTS (FROM hourly_blocks o WHERE o.hour < t.hour AND o.first_block > t.first_block)
                 AS backwards,
             EXISTS (FROM block_headers WHERE block < t.first_block AND ts >= t.hour) AS not_first,
             EXISTS (FROM block_headers WHERE block = t.first_block AND ts < t.hour) AS too_early
      FROM hourly_blocks t)
UNPIVOT (applies FOR finding
         IN (no_block, gap_after, shared_block, backwards, not_first, too_early))
WHERE applies
