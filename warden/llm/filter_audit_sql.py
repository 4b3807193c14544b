"""DuckDB SQL that states the filter audit over the tables `documents` and `labels`."""

FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda word: word <> '') AS words
    FROM documents
), failing AS (
    SELECT part, quality, toxic,
           CASE WHEN len(words) < 200 THEN 'A' ELSE '' END
        || CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END
        || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text) THEN 'C' ELSE '' END
        || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
        || CASE WHEN min(doc_id) OVER (PARTITION BY text) < doc_id THEN 'E' ELSE '' END AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), combinations AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
    FROM failing GROUP BY part, failed
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT filter_order, step, filter_order[step] AS letter, left(filter_order, step - 1) AS before
    FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), judged AS (
    SELECT *, contains(failed, letter) AS fails, translate(failed, before, '') <> failed AS gone FROM combinations, steps
), counts AS (
    SELECT part, filter_order, step, letter,
           coalesce(sum(n) FILTER (NOT fails AND NOT gone), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (fails AND NOT gone), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (fails AND gone), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (failed = letter), 0)::BIGINT AS unique_fails,
           coalesce(sum(good) FILTER (fails AND NOT gone), 0)::BIGINT AS good_lost,
           coalesce(sum(toxic) FILTER (fails AND NOT gone), 0)::BIGINT AS toxic_lost
    FROM judged GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counts
"""
