WITH t AS (
  SELECT comment_txt AS txt, rtrim(comment_txt, ' ') AS s FROM comment_info WHERE comment_txt IS NOT NULL
), w AS (
  SELECT unnest(CASE WHEN s = '' AND txt <> '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END) AS word FROM t
)
SELECT word, count(*) AS cnt FROM w GROUP BY word
