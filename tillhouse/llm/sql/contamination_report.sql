WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
item_window AS (
    SELECT DISTINCT id::VARCHAR AS item_id, width, array_to_string(words[start : start + width - 1], ' ') AS passage
    FROM (SELECT *, least(len(words), 10) AS width, unnest(range(1, greatest(len(words) - 8, 2))) AS start
          FROM worded WHERE is_item AND len(words) > 0)
),
onward AS (
    SELECT id, start, list(word) OVER (PARTITION BY id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM worded WHERE NOT is_item)
),
hit AS (
    SELECT id, item_id, unnest(range(start, start + width)) AS place
    FROM (SELECT id, start, width, array_to_string(words[1 : width], ' ') AS passage
          FROM onward, (SELECT DISTINCT width FROM item_window))
         JOIN item_window USING (width, passage)
),
found AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids FROM hit GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (id) WHERE NOT is_item
