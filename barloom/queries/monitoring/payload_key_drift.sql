-- uses: standing_documents
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS taken
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM standing_documents)
    WHERE json_type(doc) = 'OBJECT'
)
SELECT source, item.key AS member,
       CASE WHEN item.type = 'VARCHAR' THEN 'string'
            WHEN item.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(item.type) END AS json_type,
       count(*) AS document_count, min(fetch_date) AS first_seen, max(fetch_date) AS last_seen,
       count(*) / any_value(taken) AS share
FROM objects, json_each(doc) AS item
GROUP BY ALL
