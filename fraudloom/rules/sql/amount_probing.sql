-- label: Selection amount
-- Two failures and then a success, with falling amounts, within the limit. Unknown owners count as
-- one person. Each attempt goes into its own time slot and the next, so that a busy passport's
-- attempts are sorted slot by slot.
-- The bitmaps only save work: they keep rows that can't matter out of the shuffles. Each has at
-- most 2^20 words, and a row that passes by chance changes no alert.
WITH dated AS (
    SELECT passport_num, trans_date, trans_id, amt, oper_result, 1200 AS limit_seconds
    FROM enriched
    WHERE trans_date IS NOT NULL
),
slotted AS (
    SELECT *, floor(unix_seconds(trans_date) / limit_seconds) + shift AS slot
    FROM dated LATERAL VIEW explode(array(0, 1)) AS shift
),
hashed AS (
    SELECT *, xxhash64(passport_num, slot) AS digest FROM slotted
),
unequal_failures AS (
    SELECT digest FROM hashed WHERE oper_result <> 'SUCCESS' GROUP BY ALL HAVING min(amt) < max(amt)
),
slot_bitmap AS (
    SELECT shiftright(digest, 44) AS word, bit_or(shiftleft(1L, int(digest & 63))) AS bits
    FROM unequal_failures
    GROUP BY ALL
),
attempts AS (
    SELECT /*+ BROADCAST(slot_bitmap) */ *, count(*) AS copies
    FROM hashed LEFT SEMI JOIN slot_bitmap
      ON word = shiftright(digest, 44) AND bit_get(bits, int(digest & 63)) = 1
    GROUP BY ALL
),
triples AS (
    SELECT *, lag(attempt, 2) OVER in_order AS one, lag(attempt, 1) OVER in_order AS two
    FROM (SELECT *, struct(trans_date, amt, oper_result, copies) AS attempt FROM attempts)
    WINDOW in_order AS (
        PARTITION BY passport_num, slot
        ORDER BY trans_date, trans_id NULLS LAST, amt DESC NULLS LAST, oper_result NULLS LAST)
),
endings AS (
    SELECT trans_id, xxhash64(trans_id) AS digest
    FROM triples
    WHERE shift = 0
      AND one.oper_result <> 'SUCCESS' AND two.oper_result <> 'SUCCESS' AND oper_result = 'SUCCESS'
      -- A repeated second attempt follows a copy of itself, whose amount is no greater.
      AND one.amt > two.amt AND two.amt > amt AND two.copies = 1
      AND unix_micros(trans_date) - unix_micros(one.trans_date)
          BETWEEN 1 AND limit_seconds * 1000000L
),
id_bitmap AS (
    SELECT shiftright(digest, 44) AS word, bit_or(shiftleft(1L, int(digest & 63))) AS bits
    FROM endings
    GROUP BY ALL
),
suspects AS (
    SELECT /*+ BROADCAST(id_bitmap) */ *
    FROM enriched LEFT SEMI JOIN id_bitmap
      ON word = shiftright(xxhash64(trans_id), 44)
     AND bit_get(bits, int(xxhash64(trans_id) & 63)) = 1
)
SELECT *
FROM suspects LEFT SEMI JOIN endings USING (trans_id)
