"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

FILTER_ORDER_AUDIT = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT part, quality, toxic, concat(
        CASE WHEN len(words) < 200 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body) THEN 'C' END,
        CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
    ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), kinds AS (
    SELECT part, quality, toxic, failed, count(*) AS n FROM failures GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order,
        unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT *, filter_order[step] AS letter, contains(failed, filter_order[step]) AS fails,
        translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM kinds, steps
), counted AS (
    SELECT part, filter_order, step, letter,
        sum(if(arrives AND NOT fails, n, 0))::BIGINT AS kept,
        sum(if(arrives AND fails, n, 0))::BIGINT AS removed,
        sum(if(fails AND NOT arrives, n, 0))::BIGINT AS redundant,
        sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
        sum(if(arrives AND fails AND quality = 1, n, 0))::BIGINT AS good_lost,
        sum(if(arrives AND fails AND toxic = 1, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM counted"""
