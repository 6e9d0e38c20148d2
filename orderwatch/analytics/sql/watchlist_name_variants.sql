-- Customer names within one edit of a watchlist name once both are folded. Edits count code points.
WITH folded AS (
    SELECT *, regexp_replace(lower(written), '[^\p{L}\p{Nd}]', '', 'g') AS letters
    FROM (
        SELECT sold_to_party_text AS written, count(*) AS line_count
        FROM order_lines ANTI JOIN watchlist USING (sold_to_party_text)
        GROUP BY sold_to_party_text
        UNION
        SELECT sold_to_party_text, NULL FROM watchlist
    )
), shortened AS (
    SELECT *, if(cut = 0, letters, left(letters, cut - 1) || substr(letters, cut + 1)) AS rest
    FROM (SELECT *, unnest(range(length(letters) + 1)) AS cut FROM folded WHERE letters <> '')
)
SELECT DISTINCT
    c.written AS sold_to_party_text, w.written AS watchlist_name, (c.letters <> w.letters)::INT AS edits, c.line_count
FROM shortened c JOIN shortened w USING (rest)
WHERE c.line_count IS NOT NULL AND w.line_count IS NULL AND (c.cut = w.cut OR c.cut = 0 OR w.cut = 0)
