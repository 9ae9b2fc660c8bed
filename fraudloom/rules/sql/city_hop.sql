-- label: Different cities into 1 hour
-- No visits are paired. Time is cut into slots as long as the limit, so what lies within the limit
-- before a moment is the start of its own slot and the end of the slot before. If the least or
-- the greatest city in there isn't the visit's own, the person was elsewhere.
-- The bitmap only saves work: it keeps the longer spans of time that a person spent in one city out
-- of the shuffles. It has at most 2^20 words, and a visit that passes by chance changes no alert.
WITH visits AS (
    SELECT *, 3600 AS limit_seconds
    FROM enriched
    WHERE oper_result = 'SUCCESS'
      AND passport_num IS NOT NULL AND terminal_city IS NOT NULL AND trans_date IS NOT NULL
),
spans AS (
    SELECT *, floor(unix_seconds(trans_date) / (12 * limit_seconds)) AS own_span,
           floor((unix_seconds(trans_date) + limit_seconds) / (12 * limit_seconds)) AS last_span
    FROM visits
),
hashed AS (
    SELECT *, xxhash64(passport_num, span) AS digest
    FROM spans LATERAL VIEW explode(sequence(own_span, last_span)) AS span
),
journeys AS (
    SELECT digest FROM hashed GROUP BY ALL HAVING min(terminal_city) < max(terminal_city)
),
bitmap AS (
    SELECT shiftright(digest, 44) AS word, bit_or(shiftleft(1L, int(digest & 63))) AS bits
    FROM journeys
    GROUP BY ALL
),
travelling AS (
    SELECT /*+ BROADCAST(bitmap) */ *
    FROM hashed LEFT SEMI JOIN bitmap
      ON word = shiftright(digest, 44) AND bit_get(bits, int(digest & 63)) = 1
),
moments AS (
    SELECT passport_num, trans_date, limit_seconds * 1000000L AS width,
           min(terminal_city) AS low, max(terminal_city) AS high
    FROM travelling
    GROUP BY ALL
),
slotted AS (
    SELECT *, pmod(unix_micros(trans_date), width) AS place,
           unix_micros(trans_date) - place + if(is_own, 0, width) AS slot
    FROM moments LATERAL VIEW explode(array(true, false)) AS is_own
),
recent AS (
    SELECT passport_num, trans_date, is_own,
           least(min(if(is_own, low, NULL)) OVER own_start,
                 min(if(is_own, NULL, low)) OVER previous_end) AS low,
           greatest(max(if(is_own, high, NULL)) OVER own_start,
                    max(if(is_own, NULL, high)) OVER previous_end) AS high
    FROM slotted
    WINDOW own_start AS (PARTITION BY passport_num, slot ORDER BY place
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           previous_end AS (PARTITION BY passport_num, slot ORDER BY place DESC)
)
SELECT travelling.*
FROM travelling JOIN recent USING (passport_num, trans_date)
WHERE span = own_span AND is_own AND low IS NOT NULL
  AND (low <> terminal_city OR high <> terminal_city)
