-- Questions to read, by rising margin of high quality, until each share of the low-quality ones is found.
WITH high AS (SELECT label_index AS h FROM ({{frequency_label_index}}) WHERE label = 'HQ'),
scored AS (
  SELECT label <> 'HQ' AS low,
         round(scores[h + 1] - list_max(list_concat(scores[:h], scores[h + 2:])), 6) AS margin
  FROM ({{score_questions_multinomial}}), high WHERE label IS NOT NULL AND len(scores) > 1
), cuts AS (
  SELECT c.margin AS cut, count(*) AS reviewed, count(*) FILTER (WHERE s.low) AS found
  FROM (SELECT DISTINCT margin FROM scored) c JOIN scored s ON s.margin <= c.margin GROUP BY 1
), totals AS (SELECT count(*) AS n, count(*) FILTER (WHERE low) AS lows FROM scored)
SELECT CAST(share AS INTEGER) AS share_pct, min(cut) AS cut, CAST(min(reviewed) AS BIGINT) AS reviewed, CAST(min(found) AS BIGINT) AS found,
       min_by(found, cut) / min_by(reviewed, cut) AS precision, min(reviewed) / min(n) AS effort
FROM cuts, totals, range(10, 101, 10) AS s(share)
WHERE lows > 0 AND 100 * found >= share * lows GROUP BY share
