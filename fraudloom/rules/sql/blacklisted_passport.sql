-- label: Not valid or blocked passport
-- Rows with the same id and time are one transaction, so any of them can be the blocked one.
WITH entries AS (
    SELECT passport_num, min(entry_dt) AS blocked_since
    FROM blacklist
    WHERE passport_num IS NOT NULL
    GROUP BY passport_num
),
blocked AS (
    -- With <=> the entries are shuffled anew, which lets Spark split a busy passport's rows.
    SELECT DISTINCT trans_id, trans_date
    FROM enriched JOIN entries ON enriched.passport_num <=> entries.passport_num
    WHERE trans_date > blocked_since
),
-- The bitmap only saves work: it keeps other transactions out of the last join's shuffle. It has
-- at most 2^20 words, and a row that passes by chance changes no alert.
bitmap AS (
    SELECT shiftright(digest, 44) AS word, bit_or(shiftleft(1L, int(digest & 63))) AS bits
    FROM (SELECT xxhash64(trans_id, trans_date) AS digest FROM blocked WHERE trans_id IS NOT NULL)
    GROUP BY ALL
),
suspects AS (
    SELECT /*+ BROADCAST(bitmap) */ *
    FROM enriched LEFT SEMI JOIN bitmap
      ON word = shiftright(xxhash64(trans_id, trans_date), 44)
     AND bit_get(bits, int(xxhash64(trans_id, trans_date) & 63)) = 1
)
SELECT *
FROM suspects LEFT SEMI JOIN blocked USING (trans_id, trans_date)
WHERE oper_result = 'SUCCESS'
